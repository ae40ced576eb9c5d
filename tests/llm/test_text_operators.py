"""Corpus operators against plain versions, on made-up rows with odd ones among them."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import one_of_each_group, repeats_cut
from geoledger.llm import repeats
from geoledger.llm.decontaminate import benchmark_overlap, words_of
from geoledger.llm.language import identify_language, labelled_sample, train
from geoledger.llm.likelihood import text_likelihood
from geoledger.llm.packing import pack_sequences
from geoledger.llm.repeats import repeated_passages_job, without_repeats
from geoledger.llm.shingles import similar_documents
from geoledger.llm.toxicity import GRAMMAR, score_toxicity
from geoledger.llm.toxicity import train as train_toxicity

# Columns whose names the operators use themselves.
CLASHING = "doc_id bigint, text string, id string, mark string, body string, runs string, places string"


def words(rng: random.Random, count: int, size: int = 400) -> str:
    return " ".join(f"w{rng.randrange(size)}" for _ in range(count))


def corpus() -> list[tuple[int, str | None]]:
    rng = random.Random(3)
    base, passage = words(rng, 120), words(rng, 150)
    near = base.split()
    near[60] = "changed"
    return [
        (0, None), (1, ""), (2, " \n\t"), (3, base), (4, base), (5, " ".join(near)), (6, base.upper()),
        (7, words(rng, 90) + " " + passage + " " + words(rng, 70)), (8, "é " + passage + " ü"),
        (9, words(rng, 3)), (10, words(rng, 30_000)), (11, "ab" * 900), (4, base),
    ]


def components(ids, links):
    label = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def shingles(text):
    parts = (text or "").encode().lower().split()
    return {tuple(parts[i : i + 5]) for i in range(max(1, len(parts) - 4))} if parts else set()


@pytest.mark.parametrize("block", [2, 1024])
def test_similar_documents_match_all_pairs(documents, block):
    rows = corpus()
    sets = {i: shingles(t) for i, t in rows}
    links = [(a, b) for a in sets for b in sets
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = components(sets, links)
    found = similar_documents(documents(rows), block=block).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), want[i]) for i, s in sets.items()}


def test_large_groups_of_near_copies_lose_no_link(documents):
    rng = random.Random(11)
    base = words(rng, 300, 10_000).split()

    def changed(*places: int) -> str:
        return " ".join(f"{w}-new" if i in places else w for i, w in enumerate(base))

    # 60 near copies; a chain leads from them to versions too far from most of them.
    rows = [(i, changed(i)) for i in range(60)]
    rows += [(100 + n, changed(*range(100, 100 + 10 * n, 10))) for n in range(1, 15)]
    rows += [(200, words(rng, 300, 10_000))]
    sets = {i: shingles(t) for i, t in rows}
    links = [(a, b) for a in sets for b in sets if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    found = similar_documents(documents(rows), block=4).collect()
    assert {r.doc_id: r.component_id for r in found} == components(sets, links)


@pytest.mark.parametrize("hot", [0, 1000])
def test_repeated_passages_match_every_window(documents, monkeypatch, hot):
    monkeypatch.setattr(repeats, "HOT_TEXTS", hot)
    rows = [(i, t, "x", "x", "x", "x", "x") for i, t in corpus()]
    seen = defaultdict(int)
    texts = [(i, (t or "").encode()) for i, t, *_ in rows]
    for _, t in texts:
        for at in range(len(t) - 399):
            seen[t[at : at + 400]] += 1
    want = []
    for i, t in texts:
        cut = np.zeros(len(t), bool)
        for at in range(len(t) - 399):
            if seen[t[at : at + 400]] > 1:
                cut[at : at + 400] = True
        spans = int((np.diff(np.append(0, cut.astype(int))) == 1).sum())
        want.append((i, int(cut.sum()), spans, bytes(np.frombuffer(t, np.uint8)[~cut])))
    found = without_repeats(documents(rows, CLASHING)).collect()
    assert sorted((r.doc_id, r.cut.n_removed, len(r.cut.spans), bytes(r.kept)) for r in found) == sorted(want)
    assert {r.body for r in found} == {"x"}


def test_texts_around_a_common_anchor_are_dealt_apart():
    rng = np.random.default_rng(1)
    place = {"first": 300, "last": 636, "anchor": 636, "key": -5}
    texts = rng.integers(0, 256, (50, 1200), np.uint8)
    texts[:, 636:700] = 7
    assert len({part["key"] for t in texts for part in repeats.sides(t, place, 400, 64)}) == 100


@pytest.mark.parametrize("hot", [0, 1000])
def test_repeated_passages_in_words(documents, monkeypatch, hot):
    monkeypatch.setattr(repeats, "HOT_TEXTS", hot)
    rng = random.Random(8)
    short, fifty, han = words(rng, 51), words(rng, 50), "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(60))
    assert len(short) < 400
    spaced = short.replace(" ", "\n ", 9)
    rows = [*corpus(), (20, f"one {short} é"), (21, f"ü {spaced} two"), (22, f"a {fifty} b"), (23, f"c {fifty} d"),
            (24, f"x {han}y"), (25, f"z{han}")]
    parts = {i: (t or "").encode().split() for i, t in rows if i < 24}
    seen = defaultdict(int)
    for i, _ in rows:
        for at in range(len(parts.get(i, [])) - 50):
            seen[tuple(parts[i][at : at + 51])] += 1
    want = {24: [b"x", b"y"], 25: [b"z"]}
    for i, p in parts.items():
        cut = {at + k for at in range(len(p) - 50) if seen[tuple(p[at : at + 51])] > 1 for k in range(51)}
        want[i] = [w for k, w in enumerate(p) if k not in cut]
    found = without_repeats(documents(rows), length=51, in_words=True).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: bytes(r.kept).split() for r in found} == want
    assert want[20] == [b"one", "é".encode()] and len(want[22]) == 52
    counted = without_repeats(documents(rows), passage_words=51).collect()
    sizes = {i: len(p) for i, p in parts.items()} | {24: 62, 25: 61}
    assert {r.doc_id: r.n_repeated_words for r in counted} == {i: sizes[i] - len(want[i]) for i in want}
    plain = without_repeats(documents(rows)).collect()
    assert sorted((r.doc_id, r.kept, r.cut) for r in counted) == sorted((r.doc_id, r.kept, r.cut) for r in plain)


def test_short_passages_of_many_words_are_counted_but_kept(documents, spark, tmp_path):
    passage = words(random.Random(11), 55)
    assert len(passage) < 400
    rows = [(1, f"first {passage}"), (2, f"{passage} second"), (3, "third"), (4, None)]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in repeated_passages_job(spark, str(tmp_path)).collect()}
    assert {i: r.n_repeated_words for i, r in found.items()} == {1: 55, 2: 55, 3: 0, 4: 0}
    assert {r.n_removed for r in found.values()} == {0}


def test_corpus_loses_short_passages_of_many_words(documents, spark):
    rng = random.Random(9)
    passage = words(rng, 55)
    assert len(passage) < 400
    rows = [(1, f"first {passage}"), (2, f"{passage} second"), (3, passage)]
    found = repeats_cut(spark, documents(rows), "").collect()
    assert {r.doc_id: r.text.strip() for r in found} == {1: "first", 2: "second"}


def test_documents_that_share_an_id_are_judged_apart(documents, spark):
    rng = random.Random(10)
    copied, other = words(rng, 60), words(rng, 60)
    rows = [(1, copied), (2, copied), (2, other), (3, "x"), (None, "y")]
    found = one_of_each_group(spark, documents(rows), "").collect()
    assert {(r.doc_id, r.text) for r in found} == {(1, copied), (2, other), (3, "x"), (None, "y")}
    assert len(found) == 4


@pytest.mark.parametrize("part", [1 << 20, 60])
def test_benchmark_windows_match_a_plain_search(documents, spark, part):
    rng = random.Random(5)
    long, short = words(rng, 40), words(rng, 4)
    items = [(1, long), (2, short), (2, short), (10, long), (None, words(rng, 14)), (4, None), (5, "...")]
    rows = [*corpus(), (20, "x " + " ".join(long.split()[5:30]) + " y " + short.upper()), (21, short), (22, long * 2)]
    windows = defaultdict(set)
    for item, text in items:
        parts = words_of((text or "").encode().lower())
        for at in range(max(1, len(parts) - 12) if parts else 0):
            windows[tuple(parts[at : at + 13])].add(item)
    want = []
    for i, text in rows:
        parts, hit, names = words_of((text or "").encode()), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(parts) - size + 1):
                if tuple(parts[at : at + size]) in windows:
                    hit |= set(range(at, at + size))
                    names |= windows[tuple(parts[at : at + size])]
        want.append((i, len(parts), len(hit), sorted(str(n) for n in names if n is not None)))
    found = benchmark_overlap(
        documents(rows), spark.createDataFrame(items, "item_id bigint, text string"), benchmark_bytes=part
    ).collect()
    assert sorted((r.doc_id, r.overlap.n_words, r.overlap.n_hit, r.overlap["items"]) for r in found) == sorted(want)
    for r in found:
        assert sum(s["last"] - s["first"] + 1 for s in r.overlap.spans) == r.overlap.n_hit


def test_likelihood_matches_a_direct_context_tree(documents):
    depth, texts = 2, ["abab abab", "abba", "aab é x", "", "abab abab", None, "zzz"]
    learn = {0, 1, 3, 5}
    counts = defaultdict(lambda: [0, 0])

    def bits(text):
        data = bytes(depth) + (text or "").encode() + b"\0"
        for i in range(depth, len(data)):
            for k in range(8):
                yield data[i - depth : i][::-1], (k, data[i] >> (8 - k)), data[i] >> (7 - k) & 1

    for i in learn:
        for context, node, bit in bits(texts[i]):
            for d in range(depth + 1):
                counts[context[:d], node][bit] += 1

    def estimate(zeros, ones):
        return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)

    def weighted(context, node):
        if (context, node) not in counts:
            return 0.0
        own = estimate(*counts[context, node])
        if len(context) == depth:
            return own
        return np.logaddexp(own, sum(weighted(context + bytes([b]), node) for b in range(256))) - math.log(2)

    def chance(context, node, d=0):
        zeros, ones = counts.get((context[:d], node), (0, 0))
        own = (ones + 0.5) / (zeros + ones + 1)
        if d == depth:
            return own
        share = math.exp(estimate(zeros, ones) - math.log(2) - weighted(context[:d], node))
        return share * own + (1 - share) * chance(context, node, d + 1)

    found = text_likelihood(
        documents(list(enumerate(texts))), F.col("doc_id").isin(*learn), depth=depth, chunk_bytes=9
    ).collect()
    for r in found:
        parts = [chance(c, n) if bit else 1 - chance(c, n) for c, n, bit in bits(texts[r.doc_id])]
        assert r.score == pytest.approx(sum(map(math.log10, parts)), abs=1e-4)
    assert {r.train_tokens for r in found} == {7}


def test_packed_pieces_fill_bins_without_overlap(documents):
    rng = random.Random(1)
    sizes = [None, 0, 5, 64, 65, 1000, *(rng.randrange(1, 64) for _ in range(3000))]
    docs = documents(list(enumerate(sizes)), "doc_id bigint, piece int")
    found = pack_sequences(docs, F.col("piece"), capacities=(16, 32, 64), overhead=1).collect()
    bins, totals = defaultdict(list), defaultdict(int)
    for r in found:
        bins[r.bin_id, r.bin_capacity].append((r.bin_offset, r.length))
        totals[r.doc_id] += r.length
    assert totals == {i: n for i, n in enumerate(sizes) if n}
    used = 0
    for (_, capacity), pieces in bins.items():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity and (capacity == 16 or end > capacity / 2)
        used += end
    assert used / sum(c for _, c in bins) > 0.95


def test_language_on_held_out_texts(documents):
    rng = random.Random(2)
    parts = {"aa": ["the", "ing", "and", "wh"], "bb": ["sch", "ung", "ein", "ö"]}
    make = lambda kind: " ".join("".join(rng.choices(parts[kind], k=2)) for _ in range(30))
    model = train([(make(kind).encode(), kind) for kind in parts for _ in range(40)], epochs=2)
    rows = [(i, make("aa" if i % 2 else "bb")) for i in range(20)] + [(90, None), (91, ""), (92, "12 ...")]
    found = {r.doc_id: r.guess for r in identify_language(documents(rows), model).collect()}
    assert all(found[i].language == ("aa" if i % 2 else "bb") and not found[i].rejected for i in range(20))
    assert all(found[i].language == "und" and found[i].score == 0 and found[i].rejected for i in (90, 91, 92))


def test_copies_of_a_text_are_one_training_text(documents):
    rows = [("many copies", "aa")] * 50 + [("one", "bb"), ("two", "bb")]
    found = labelled_sample(documents(rows, "text string, lang string"), 2)
    assert found == [(b"many copies", "aa"), (b"one", "bb"), (b"two", "bb")]


def test_toxic_clauses(documents):
    assert GRAMMAR.run("TI.NI.RTI.H.T.NTRH.") == "It.i.Irt.H.hrt."
    rng = random.Random(4)
    # Made-up texts; "blorg" and "snark" play the insults.
    plain = lambda count: " ".join("".join(rng.choices("aeklmn", k=4)) for _ in range(count))
    texts = [(f"{plain(20)} {rng.choice(['blorg', 'snark'])} {plain(5)}", 1) for _ in range(60)]
    texts += [(plain(25), 0) for _ in range(120)]
    rows = [(1, "You snark!"), (2, plain(9)), (3, None), (4, "")]
    found = {r.doc_id: r.toxicity.score for r in score_toxicity(documents(rows), train_toxicity(texts)).collect()}
    assert found[1] > 0.5 > found[2] == found[3] == found[4]


def test_empty_tables(documents, spark):
    empty = documents([])
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert similar_documents(empty).count() == 0
    assert without_repeats(empty).count() == 0
    assert benchmark_overlap(documents([(1, "a b")]), items).first().overlap.n_hit == 0
    assert text_likelihood(empty, F.lit(True)).count() == 0
    assert pack_sequences(empty, F.length("text")).count() == 0
    assert identify_language(documents([(1, "a b")]), train([])).first().guess.rejected


def test_languages_with_few_texts_are_learned():
    # Texts made up for the test, of which any may come eighth in the sample.
    common = [(f"the cat and the dog number {i} went home".encode(), "en") for i in range(12)]
    rare = ("żółć gęśl jaźń ".encode() * 150, "pl")
    for place in range(9):
        model = train([*common[:place], rare, *common[place:]])
        assert model.predict(rare[0])[0] == "pl"
