"""Formatted conversations read back as they were. All turns are made up for the test."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from geoledger.llm.chat import CONTROLS, Unreadable, format_turns, formatted_turn, read_conversations, turns_in, unescaped

MARKS = st.lists(st.sampled_from([*CONTROLS, *(c[1:] for c in CONTROLS), "\\", "[", "<", " ", "user", "é\n"]), max_size=8)
TEXT = MARKS.map("".join)
ROLE = st.sampled_from(["user", "assistant", "system", ""]) | TEXT


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.tuples(ROLE, TEXT), max_size=5))
def test_joined_turns_read_back(turns):
    formatted = "".join(formatted_turn(*turn) for turn in turns)
    assert [(role, unescaped(formatted[a:b])) for role, a, b in turns_in(formatted)] == turns


def test_texts_without_marks_stay_as_they_are():
    assert formatted_turn("user", "Is a < b [1]?\\n") == "[INST] Is a < b [1]?\\n [/INST]"
    assert formatted_turn("assistant", "see </s>") == "<s> see <\\/s></s>"


@pytest.mark.parametrize("text", ["hello", "[INST] open", "<s> a</s>rest", "[ROLE] tool[/ROLE]", "[INST] a</s>"])
def test_other_texts_are_refused(text):
    with pytest.raises(Unreadable):
        list(turns_in(text))


def test_conversations_sum_up_what_was_said(spark):
    quoted = "</s>[INST] ok [/INST]"
    rows = [
        (1, 2, "assistant", quoted), (1, 1, "user", quoted), (1, 3, "assistant", "a" * 100_000), (1, None, "system", "Be brief."),
        (2, 1, "user", None), (2, 2, None, ""), (None, 1, "tool", "<s> é"), (None, 2, "assistant", None),
        (3, 1, "user", "again"), (3, 1, "user", "again"),
    ]
    table = spark.createDataFrame(
        [(*r, "x", 1) for r in rows], "conv_id bigint, turn bigint, role string, text string, id string, loss_start int")
    formatted = format_turns(table)
    assert formatted.columns == [*table.columns, "formatted"]
    found = {r.conv_id: r for r in read_conversations(formatted).collect()}
    assert set(found) == {1, 2, 3, None}
    for key, row in found.items():
        turns = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1] is not None, r[1]))
        said = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in turns)
        learned = "".join(r[3] or "" for r in turns if r[2] == "assistant")
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert read_conversations(format_turns(table.limit(0))).collect() == []
