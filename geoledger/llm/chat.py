"""Format conversations as training text that reads back as the same turns.

A turn is marked by control strings. A text may hold such strings too, so every turn is
written plainly first and read again by the grammar's parser; where the parser does
not return the very same turn, the conflicting strings are escaped and the turn is
read once more, until both are identical. Most texts thus stay as they are.

The grammar of a conversation, where a text ends at the first control string:

    conversation = { turn }
    turn = "[INST] " text " [/INST]" | "<s> " text "</s>" | "[ROLE] " role "[TEXT] " text "[/ROLE]"

The first form is a user's turn, the second an assistant's, the third any other
role's. An escaped control string has one backslash or more after its first character.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoledger.llm.columns import quoted

# No control string holds another's start after its own first character.
CONTROLS = ("[INST]", "[/INST]", "<s>", "</s>", "[ROLE]", "[TEXT]", "[/ROLE]")
FORMS = {"user": ("[INST] ", " [/INST]"), "assistant": ("<s> ", "</s>")}
CONTROL = re.compile("|".join(map(re.escape, CONTROLS)))
REST = "|".join(re.escape(c[1:]) for c in CONTROLS)
ESCAPABLE = re.compile(rf"([\[<])(?=\\*(?:{REST}))")
ESCAPED = re.compile(rf"([\[<])\\(?=\\*(?:{REST}))")


class Unreadable(ValueError):
    """A text that does not follow the grammar."""


def escaped(text: str) -> str:
    return ESCAPABLE.sub(r"\1\\", text)


def unescaped(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def written(role: str, text: str) -> str:
    """One turn in its form of the grammar."""
    if role in FORMS:
        start, end = FORMS[role]
        return start + text + end
    return f"[ROLE] {role}[TEXT] {text}[/ROLE]"


def turns_in(formatted: str) -> Iterator[tuple[str, int, int]]:
    """Role and place of the escaped text of each turn, from left to right."""
    at = 0

    def part(start: str, end: str) -> tuple[int, int]:
        """The place of what stands between two marks, which start at ``at``."""
        nonlocal at
        first = at + len(start)
        mark = CONTROL.search(formatted, first)
        last = mark.end() - len(end) if mark and formatted.startswith(start, at) else -1
        if last < first or not formatted.startswith(end, last):
            raise Unreadable(f"no {end!r} follows at {first}")
        at = last + len(end)
        return first, last

    while at < len(formatted):
        for role, (start, end) in FORMS.items():
            if formatted.startswith(start, at):
                yield role, *part(start, end)
                break
        else:
            if not formatted.startswith("[ROLE] ", at):
                raise Unreadable(f"no turn starts at {at}")
            first, last = part("[ROLE] ", "[TEXT]")
            role = unescaped(formatted[first:last])
            yield role, *part(" ", "[/ROLE]")


def reads_back(formatted: str, role: str, text: str) -> bool:
    try:
        return [(r, unescaped(formatted[a:b])) for r, a, b in turns_in(formatted)] == [(role, text)]
    except Unreadable:
        return False


def formatted_turn(role: str, text: str) -> str:
    """The turn with no more escapes than it needs to read back as it was."""
    for said, name in ((text, role), (escaped(text), role), (escaped(text), escaped(role))):
        if reads_back(found := written(name, said), role, text):
            return found
    raise Unreadable(f"no form of the grammar holds a turn of role {role!r}")


def format_turns(
    turns: DataFrame, *, role: str = "role", text: str = "text", into: str = "formatted"
) -> DataFrame:
    """Add to each turn its piece of training text and the part of it to learn from.

    The column ``into`` holds ``text``, ``loss_start`` and ``loss_chars``, counted in
    characters from 0: an assistant's words without marks, and nothing of other turns.
    The pieces of a conversation, joined in the order of its turns, are its training text.

    Null texts and roles count as empty. Texts of any length and with any characters
    read back unchanged. Repeated rows are formatted each on its own. All columns stay;
    one named ``into`` is replaced.
    """
    kind = pa.struct([("text", pa.string()), ("loss_start", pa.int64()), ("loss_chars", pa.int64())])

    @F.arrow_udf("struct<text: string, loss_start: bigint, loss_chars: bigint>")
    def write(roles: pa.Array, texts: pa.Array) -> pa.Array:
        rows = []
        for who, said in zip(roles, texts, strict=True):
            piece = formatted_turn(who.as_py(), said.as_py())
            [(name, first, last)] = turns_in(piece)
            learned = (first, last - first) if name == "assistant" else (0, 0)
            rows.append({"text": piece, "loss_start": learned[0], "loss_chars": learned[1]})
        return pa.array(rows, kind)

    def known(column: str) -> Column:
        return F.coalesce(F.col(quoted(column)).cast("string"), F.lit(""))

    kept = [quoted(c) for c in turns.columns if c.lower() != into.lower()]
    return turns.select(*kept, write(known(role), known(text)).alias(into))


def read_conversations(
    turns: DataFrame, *, conversation: str = "conv_id", turn: str = "turn", formatted: str = "formatted"
) -> DataFrame:
    """Read formatted conversations back and sum up what each one says.

    Returns per conversation: its id, ``n_turns``, ``turns_sha256`` (hex digest of role,
    line feed, text and line feed of each turn), ``loss_chars`` and ``loss_sha256``
    (length and hex digest of the text to learn from, without escapes) and
    ``formatted_chars`` (length of the training text).

    Turns are read in the order of ``turn``, nulls first, equal ones in the order of their
    pieces. Rows without a conversation id make one conversation. A conversation passes
    through one task turn by turn, and only running digests are held, so it may be of any length.
    """
    piece = F.col(quoted(formatted))
    rows = turns.select(
        F.col(quoted(conversation)).alias("id"),
        F.col(quoted(turn)).alias("turn"),
        piece["text"].alias("text"),
        piece["loss_start"].alias("start"),
        piece["loss_chars"].alias("chars"),
    )
    rows = rows.repartition("id").sortWithinPartitions("id", "turn", "text").drop("turn")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, kind = None, None
        for batch in batches:
            kind, done = pa.schema([batch.schema.field("id"), *Reading.FIELDS]), []
            for row in zip(*map(batch.column, ("id", "text", "start", "chars")), strict=True):
                key, text, start, chars = (value.as_py() for value in row)
                if current is None or key != current.key:
                    done += [current.row()] if current else []
                    current = Reading(key)
                current.add(text, text[start : start + chars])
            yield pa.RecordBatch.from_pylist(done, kind)
        if current:
            yield pa.RecordBatch.from_pylist([current.row()], kind)

    schema = (
        f"id {rows.schema['id'].dataType.simpleString()}, n_turns bigint, turns_sha256 string,"
        " loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )
    return rows.mapInArrow(read, schema).withColumnRenamed("id", conversation)


class Reading:
    """Running digests of a conversation that is read turn by turn."""

    FIELDS = [
        pa.field("n_turns", pa.int64()),
        pa.field("turns_sha256", pa.string()),
        pa.field("loss_chars", pa.int64()),
        pa.field("loss_sha256", pa.string()),
        pa.field("formatted_chars", pa.int64()),
    ]

    def __init__(self, key: object):
        self.key, self.turns, self.learned, self.chars = key, 0, 0, 0
        self.said, self.loss = sha256(), sha256()

    def add(self, formatted: str, masked: str) -> None:
        for role, first, last in turns_in(formatted):
            self.turns += 1
            self.said.update(f"{role}\n{unescaped(formatted[first:last])}\n".encode())
        words = unescaped(masked)
        self.learned += len(words)
        self.loss.update(words.encode())
        self.chars += len(formatted)

    def row(self) -> dict:
        return {
            "id": self.key,
            "n_turns": self.turns,
            "turns_sha256": self.said.hexdigest(),
            "loss_chars": self.learned,
            "loss_sha256": self.loss.hexdigest(),
            "formatted_chars": self.chars,
        }
