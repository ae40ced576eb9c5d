"""Remove long passages that occur more than once in a corpus.

A text is a sequence of bytes or of words. Every window of ``length`` of them has an
anchor: the least hash of the short sequences in it. Equal windows have equal anchors at equal places, so windows that
share an anchor form a segment, and segments with the same text repeat as a whole.
Where segments share an anchor but differ, for instance where a copied passage ends,
their suffixes are sorted. Two suffixes are compared through prefix hashes: a binary
search finds how far they agree, so a comparison takes logarithmic time. Neighbours in
sorted order that agree over the whole length repeat, once their bytes, or the hashes of
their words, are verified one by one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from geoledger.llm.columns import binary_text, free_name, give_memory_back, quoted, slices
from geoledger.llm.hashing import BYTE_VALUES, POWER, mixed
from geoledger.session import new_run_dir
from geoledger.sources.tables import read_table

# Characters of scripts written without spaces: Thai, Lao, Burmese, Khmer, Chinese and Japanese.
UNSPACED = (
    rb"(?:\xe0[\xb8-\xbb]|\xe1[\x80-\x82\x9e\x9f]|[\xe3-\xe9][\x80-\xbf]|\xf0[\xa0-\xb3][\x80-\xbf])[\x80-\xbf]"
)
WORD = re.compile(UNSPACED + rb"|(?:[^\s\xe0\xe1\xe3-\xe9\xf0]++|(?!" + UNSPACED + rb")\S)++")
# Anchors with more different texts than this are dealt to several tasks.
HOT_TEXTS = 1000
INVERSE = np.uint64(pow(int(POWER), -1, 1 << 64))
CUT = "struct<n_bytes: bigint, n_removed: bigint, spans: array<struct<start: bigint, end: bigint>>>"
CUT_ARROW = pa.struct(
    [
        ("n_bytes", pa.int64()),
        ("n_removed", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ]
)


def symbols(data: bytes, in_words: bool) -> np.ndarray:
    """A text as an array of its bytes, or of 64-bit hashes of its words."""
    if not in_words:
        return np.frombuffer(data, np.uint8)
    words = WORD.findall(data)
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def geometric(base: np.uint64, count: int) -> np.ndarray:
    values = np.full(count, base, np.uint64)
    values[0] = 1
    return np.multiply.accumulate(values)


class PrefixHashes:
    """Polynomial hashes of all prefixes; the hash of any substring follows from two."""

    def __init__(self, data: np.ndarray):
        self.data = data
        self.sums = np.zeros(len(data) + 1, np.uint64)
        values = BYTE_VALUES[data] if data.dtype == np.uint8 else data.copy()
        values *= geometric(POWER, len(data) + 1)[:-1]
        np.cumsum(values, out=self.sums[1:])
        self.shift = geometric(INVERSE, len(data) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.shift[start]

    def common(self, one: np.ndarray, two: np.ndarray, length: int) -> np.ndarray:
        """Length of the common start of suffix pairs, up to ``length``, by binary search."""
        low, high = np.zeros(len(one), np.int64), np.full(len(one), length, np.int64)
        first, second = self.sums[one], self.sums[two]
        scale, other = self.shift[one], self.shift[two]
        for _ in range(length.bit_length()):
            middle = (low + high + 1) >> 1
            same = (self.sums[one + middle] - first) * scale == (self.sums[two + middle] - second) * other
            low = np.where(same, middle, low)
            high = np.where(same, high, np.maximum(middle - 1, low))
        return low


def segments(texts: list[np.ndarray], length: int, gram: int) -> dict[str, np.ndarray]:
    """Runs of windows with the same anchor: text number, first and last window, anchor.

    ``key`` is a hash of the anchor and ``content`` one of all text in the windows.
    """
    data = np.concatenate(texts)
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    windows, width = len(data) - length + 1, length - gram + 1
    if windows < 1:
        return {}
    hashes = PrefixHashes(data)
    grams = mixed((hashes.sums[gram:] - hashes.sums[:-gram]) * hashes.shift[: len(data) - gram + 1])
    # High bits order the grams, low bits hold their place: the leftmost least one wins.
    grams &= np.uint64(0xFFFFFFFF00000000)
    grams |= np.arange(len(grams), dtype=np.uint64)
    blocks = np.concatenate([grams, np.full(-len(grams) % width, ~np.uint64(0))]).reshape(-1, width)
    before = np.minimum.accumulate(blocks, 1).ravel()[width - 1 : width - 1 + windows]
    after = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()[:windows]
    anchor = (np.minimum(before, after) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), sizes)[:windows]
    anchor[np.arange(windows) + length > ends[owner]] = -1  # reaches into the next text
    change = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(np.concatenate([[True], change]))
    last = np.append(first[1:], windows) - 1
    inside = anchor[first] >= 0
    first, last = first[inside], last[inside]
    anchor, text = anchor[first], owner[first]
    base = (ends - sizes)[text]
    return {
        "text": text,
        "first": first - base,
        "last": last - base,
        "anchor": anchor - base,
        "key": mixed(hashes.of(anchor, anchor + gram)).view(np.int64),
        "content": mixed(hashes.of(first, last + length) + (last - first).astype(np.uint64)).view(np.int64),
    }


def sorted_suffixes(
    hashes: PrefixHashes, suffixes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, length: int
) -> np.ndarray:
    """Sort suffixes within groups by merging, comparing at most ``length`` symbols.

    All merges of one round happen at once: each suffix finds its place in the run
    next to its own by binary search.
    """
    order = suffixes.copy()
    start, end = np.repeat(starts, sizes), np.repeat(starts + sizes, sizes)
    padded = np.append(hashes.data, hashes.data[:1])
    run = 1
    while run < sizes.max(initial=0):
        live = np.flatnonzero(end - start > run)
        own = (live - start[live]) // run
        low = start[live] + (own ^ 1) * run
        high = np.minimum(low + run, end[live])
        low = np.minimum(low, high)
        begin, right = low.copy(), own & 1 == 1
        while True:
            open_ = np.flatnonzero(low < high)
            if not len(open_):
                break
            middle = (low[open_] + high[open_]) >> 1
            mine, other = order[live[open_]], order[middle]
            agree = hashes.common(mine, other, length)
            equal = agree == length
            less = padded[other + agree] < padded[mine + agree]
            passed = np.where(equal, right[open_], less)  # equal suffixes keep their order
            low[open_] = np.where(passed, middle + 1, low[open_])
            high[open_] = np.where(passed, high[open_], middle)
        place = start[live] + (own & ~1) * run + (live - start[live]) % run + low - begin
        merged = order.copy()
        merged[place] = order[live]
        order, run = merged, 2 * run
    return order


def verified(data: np.ndarray, one: np.ndarray, two: np.ndarray, length: int) -> np.ndarray:
    """Do the symbols of these window pairs really agree?

    If the pair one place earlier is listed too, only the last symbol is new.
    """
    pair = one * len(data) + two
    follows = np.isin(pair - len(data) - 1, pair)
    good = data[one + length - 1] == data[two + length - 1]
    full = np.flatnonzero(~follows)
    for part in np.array_split(full, len(full) // 5_000 + 1):
        reach = np.arange(length)
        good[part] = (data[one[part, None] + reach] == data[two[part, None] + reach]).all(1)
    order = np.argsort(one - two, kind="stable")
    order = order[np.lexsort((one[order], (one - two)[order]))]
    chain = np.cumsum(~follows[order])
    broken = np.zeros(len(chain) + 1, np.int64)
    np.add.at(broken, chain, ~good[order])
    result = np.empty(len(good), bool)
    result[order] = broken[chain] == 0
    return result


def repeated_windows(
    texts: list[np.ndarray], groups: np.ndarray, anchors: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Text number and start of each window that also starts in another text of its group.

    Only windows with the anchor at the same place can be equal; each such set of
    suffixes is sorted, and neighbours are compared.
    """
    data = np.concatenate(texts)
    sizes = np.array([len(t) for t in texts], np.int64)
    base, counts = np.cumsum(sizes) - sizes, sizes - length + 1
    text = np.repeat(np.arange(len(texts)), counts)
    start = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    bucket = groups[text] * np.int64(2 * length) + anchors[text] - start
    order = np.argsort(bucket, kind="stable")
    first = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    many = np.diff(np.append(first, len(order)))
    order = order[np.repeat(many > 1, many)]
    many = many[many > 1]
    if not len(many):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = PrefixHashes(data)
    suffixes = (base[text] + start)[order]
    ordered = sorted_suffixes(hashes, suffixes, np.cumsum(many) - many, many, length)
    same_set = np.repeat(np.arange(len(many)), many)
    near = np.flatnonzero(same_set[1:] == same_set[:-1])
    one, two = ordered[near], ordered[near + 1]
    equal = hashes.common(one, two, length) == length
    one, two = one[equal], two[equal]
    good = verified(data, one, two, length)
    found = np.unique(np.concatenate([one[good], two[good]]))
    owner = np.searchsorted(base, found, side="right") - 1
    return owner, found - base[owner]


def runs(text: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join consecutive starts of a text into runs: text, first, last."""
    new = np.flatnonzero(np.concatenate([[True], (np.diff(text) != 0) | (np.diff(start) != 1)])[: len(text)])
    last = np.append(new[1:], len(text))[: len(new)] - 1
    return text[new], start[new], start[last]


def sides(text: np.ndarray, place: dict, length: int, gram: int) -> Iterator[dict]:
    """Part the windows around an anchor by the side of it on which they hold more.

    Equal windows hold the same on that side, so a hash of what all of them hold there
    joins the key, and windows that differ there need not be compared.
    """
    half, anchor = (length - gram) // 2, place["anchor"]
    before, after = text[max(anchor - half, 0) : anchor], text[anchor + gram : anchor + gram + half]
    left = (place["first"], min(place["last"], anchor - half), before)
    right = (max(place["first"], anchor - half + 1), place["last"], after)
    for side, (first, last, shared) in enumerate((left, right)):
        if first <= last:
            key = xxh3_64_intdigest(shared.tobytes() + bytes([side]), place["key"] % (1 << 64))
            yield place | {"first": first, "last": last, "key": key - (1 << 63)}


def repeated_starts(
    docs: DataFrame,
    number: str,
    mark: str,
    data: str,
    *,
    length: int,
    in_words: bool = False,
    sort_windows: int = 100_000,
) -> DataFrame:
    """Runs of repeated windows: ``id``, ``mark``, ``first`` and ``last`` start.

    ``number``, ``mark`` (a hash that tells rows with one id apart) and ``data`` (the bytes
    of the text) name columns of ``docs``. Starts and ``length`` count bytes, or words. Its other columns are carried along, so that
    Spark shuffles the texts once for this step and the caller's own join.
    """
    gram, piece = (8, 1 << 16) if in_words else (64, 1 << 19)  # a piece is some 0.5 MB of text
    rows = docs.select(F.col(number).alias("id"), F.col(mark).alias("mark"), F.col(data).alias("body"))
    rows = rows.where(F.octet_length("body") >= length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            held: list[np.ndarray] = []
            where: list[tuple[int, int]] = []
            size = 0

            def found(held=held, where=where, batch=batch) -> Iterator[pa.RecordBatch]:
                seen = segments(held, length, gram)
                if seen:
                    row, offset = np.array(where, np.int64)[seen.pop("text")].T
                    places = {c: pa.array(seen[c] + offset) for c in ("first", "last", "anchor")}
                    taken = batch.select(["id", "mark"]).take(pa.array(row))
                    columns = [*taken.columns, *places.values(), pa.array(seen["key"]), pa.array(seen["content"])]
                    yield pa.record_batch(columns, [*taken.schema.names, *places, "key", "content"])
                held.clear()
                where.clear()

            for row, body in enumerate(batch.column("body").to_pylist()):
                text = symbols(body or b"", in_words)
                for offset in range(0, len(text) - length + 1, piece):
                    held.append(text[offset : offset + piece + length - 1])
                    where.append((row, offset))
                    size += len(held[-1])
                    if size >= piece:
                        yield from found()
                        size = 0
            if held:
                yield from found()

    place = "first bigint, last bigint, anchor bigint"
    folder = new_run_dir(rows.sparkSession, "segments")
    rows.mapInArrow(cut, f"id bigint, mark bigint, {place}, key bigint, content bigint").write.parquet(folder)
    found = docs.sparkSession.read.parquet(folder)
    # Most anchors stand in one place only, so they go before whole segments are grouped by text.
    # Their number grows with the corpus, so the keys are merged and never sent to every task.
    again = found.groupBy("key").count().where("count > 1").select("key").hint("merge")
    folder = new_run_dir(rows.sparkSession, "segments")
    found.join(again, "key", "left_semi").write.parquet(folder)
    found = docs.sparkSession.read.parquet(folder)

    texts = found.groupBy("key", "content").agg(
        F.count("*").alias("times"), F.min(F.struct("id", "mark", "first", "last", "anchor")).alias("at")
    )
    whole = found.join(texts.where("times > 1").select("key", "content"), ["key", "content"]).select(
        "id", "mark", "first", "last"
    )
    # Anchors with several texts: one example of each text is compared with the others.
    mixed_keys = texts.groupBy("key").agg(F.count("*").alias("texts")).where("texts > 1")
    open_ = texts.join(mixed_keys, "key").select(
        "at.*", "key", (F.col("times") == 1).alias("single"), (F.col("texts") > HOT_TEXTS).alias("hot")
    )
    places = free_name(docs.columns, "places")
    wanted = (
        open_.groupBy("id", "mark")
        .agg(F.collect_list(F.struct("first", "last", "anchor", "key", "single", "hot")).alias(places))
        .select(F.col("id").alias(number), F.col("mark").alias(mark), places)
    )

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 200):
            columns = (batch.column(c).to_pylist() for c in (number, mark, data, places))
            for row, tag, body, cuts in zip(*columns, strict=True):
                text = symbols(body, in_words)
                cuts = [part for p in cuts for part in (sides(text, p, length, gram) if p.pop("hot") else [p])]
                for p in cuts:
                    p |= {"id": row, "mark": tag, "body": text[p["first"] : p["last"] + length].tobytes()}
                yield pa.RecordBatch.from_pylist(cuts, schema=PIECES)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_keys(batches, sort_windows):
            kind = np.uint64 if in_words else np.uint8
            texts = [np.frombuffer(t, kind) for t in group.column("body").to_pylist()]
            first = group.column("first").to_numpy()
            keys = np.unique(group.column("key").to_numpy(), return_inverse=True)[1]
            anchors = group.column("anchor").to_numpy() - first
            text, start, last = runs(*repeated_windows(texts, keys, anchors, length))
            single = group.column("single").to_numpy()[text]
            text, start, last = text[single], start[single], last[single]
            taken = group.select(["id", "mark"]).take(pa.array(text)).combine_chunks()
            taken = taken.append_column("first", pa.array(start + first[text]))
            yield from taken.append_column("last", pa.array(last + first[text])).to_batches()
            give_memory_back()

    pieces = docs.join(wanted, [number, mark]).mapInArrow(
        fetch, f"id bigint, mark bigint, {place}, key bigint, single boolean, body binary"
    )
    edges = (
        pieces.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(sort, "id bigint, mark bigint, first bigint, last bigint")
    )
    return whole.unionByName(edges)


PIECES = pa.schema(
    [(c, pa.int64()) for c in ("id", "mark", "first", "last", "anchor", "key")]
    + [("single", pa.bool_()), ("body", pa.binary())]
)


def whole_keys(batches: Iterator[pa.RecordBatch], windows: int) -> Iterator[pa.Table]:
    """Join sorted batches into tables of about so many windows, never parting a key."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        keys = batch.column("key").to_numpy()
        counts = batch.column("last").to_numpy() - batch.column("first").to_numpy() + 1
        begin = 0
        for start in np.flatnonzero(np.diff(keys, prepend=keys[:1] + 1)).tolist():
            if size + counts[begin:start].sum() >= windows:
                held.append(batch.slice(begin, start - begin))
                if any(b.num_rows for b in held):
                    yield pa.Table.from_batches(held)
                held, size, begin = [], 0, start
        held.append(batch.slice(begin))
        size += counts[begin:].sum()
    if any(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def covered(runs: str, length: int) -> Column:
    """How many places the windows of ``length`` cover that start in these sorted runs."""

    def add(seen: Column, run: Column) -> Column:
        end = run["last"] + length
        new = F.greatest(end - F.greatest(run["first"], seen["end"]), F.lit(0))
        return F.struct((seen["n"] + new).alias("n"), F.greatest(seen["end"], end).alias("end"))

    none = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("end"))
    return F.coalesce(F.aggregate(runs, none, add, lambda seen: seen["n"]), F.lit(0).cast("bigint"))


def without_repeats(
    docs: DataFrame,
    *,
    text: str = "text",
    id_column: str = "doc_id",
    length: int = 400,
    in_words: bool = False,
    keep: list[str] | None = None,
    body: str = "kept",
    into: str = "cut",
    passage_words: int | None = None,
    passages_into: str = "n_repeated_words",
) -> DataFrame:
    """Cut out of each document every byte of a repeated string of ``length`` bytes or words.

    A string repeats if it also starts at any other place, in the same document or
    another; overlaps count, and all strings are judged on the input. Texts are
    UTF-8 bytes. With ``in_words``, white space parts words but is not compared, and in
    scripts written without spaces each character is a word. Returns the columns ``keep`` (all by default), the remaining bytes in
    ``body`` and, in ``into``, ``n_bytes``, ``n_removed`` and the removed ``spans``
    (start and end byte, as long as possible).

    With ``passage_words``, the column ``passages_into`` counts the words of each document
    that stand in a passage of at least so many words that repeats likewise. They are
    only counted: what is cut out depends on ``length`` alone.

    Null, empty and short texts lose nothing; a null text has no bytes left. Repeated
    rows are copies of each other and lose what copies lose. Columns named ``body``,
    ``into`` or, if it is counted, ``passages_into`` are replaced.
    """
    made = [body, into] if passage_words is None else [body, into, passages_into]
    new = {c.lower() for c in made}
    keep = [c for c in (docs.columns if keep is None else keep) if c.lower() not in new]
    number, mark, data = (free_name([*keep, *made], n) for n in ("id", "mark", "bytes"))
    raw = F.coalesce(binary_text(docs, text), F.lit(b""))
    known = F.coalesce(F.col(quoted(id_column)).cast("bigint"), F.lit(0))
    full = docs.select(
        *map(quoted, keep), known.alias(number), F.xxhash64(raw).alias(mark), raw.alias(data)
    )
    runs, passages = (free_name([*full.columns, *made], n) for n in ("runs", "passages"))
    found = repeated_starts(full, number, mark, data, length=length, in_words=in_words)
    found = found.withColumn("counted", F.lit(False))
    if passage_words is not None:
        others = repeated_starts(full, number, mark, data, length=passage_words, in_words=True)
        found = found.unionByName(others.withColumn("counted", F.lit(True)))
    run = F.struct("first", "last")
    spans = (
        found.groupBy("id", "mark")
        .agg(
            F.array_sort(F.collect_set(F.when(~F.col("counted"), run))).alias(runs),
            F.array_sort(F.collect_set(F.when(F.col("counted"), run))).alias(passages),
        )
        .select(F.col("id").alias(number), F.col("mark").alias(mark), runs, passages)
    )
    joined = full.join(spans, [number, mark], "left")

    @F.arrow_udf(f"struct<body: binary, cut: {CUT}>")
    def remove(values: pa.Array, found: pa.Array) -> pa.Array:
        rest, cuts = [], []
        for value, starts in zip(values, found, strict=True):
            value, spans = value.as_py(), []
            for run in starts.as_py() or ():
                if spans and run["first"] <= spans[-1]["end"]:
                    spans[-1]["end"] = max(spans[-1]["end"], run["last"] + length)
                else:
                    spans.append({"start": run["first"], "end": run["last"] + length})
            if spans and in_words:
                places = [w.span() for w in WORD.finditer(value)]
                spans = [{"start": places[s["start"]][0], "end": places[s["end"] - 1][1]} for s in spans]
            edges = [0, *(e for s in spans for e in (s["start"], s["end"])), len(value)]
            rest.append(b"".join(value[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            cuts.append({"n_bytes": len(value), "n_removed": len(value) - len(rest[-1]), "spans": spans})
        give_memory_back()
        return pa.StructArray.from_arrays([pa.array(rest, pa.binary()), pa.array(cuts, CUT_ARROW)], ["body", "cut"])

    result = free_name([*full.columns, *made], "result")
    counts = [] if passage_words is None else [covered(passages, passage_words).alias(passages_into)]
    return joined.select(*map(quoted, keep), remove(data, runs).alias(result), *counts).select(
        *map(quoted, keep),
        F.col(f"{result}.body").alias(body),
        F.col(f"{result}.cut").alias(into),
        *(quoted(c) for c in made[2:]),
    )


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document keeps when repeated passages of 400 bytes are cut out.

    ``n_repeated_words`` also counts words in repeated passages of over 50 words, which may be shorter.
    """
    cut = without_repeats(read_table(spark, data_dir, "documents"), keep=["doc_id"], passage_words=51)
    return cut.select(
        "doc_id",
        "cut.n_bytes",
        "cut.n_removed",
        F.size("cut.spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "n_repeated_words",
    )
