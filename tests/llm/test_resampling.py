"""Importance resampling against a plain version, on made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from geoledger.llm.resampling import feature_buckets, lowest_drawn, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def features(text: str | None, longest: int, buckets: int) -> list[int]:
    words = WORD.findall((text or "").translate(UPPER))
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return [zlib.crc32(r.encode()) % buckets for r in runs]


def expected(docs, target, longest, buckets, percent, least_words):
    found = {i: features(t, longest, buckets) for i, t in docs}
    corpus = Counter(b for i, t in docs for b in features(t, longest, buckets))
    wanted = Counter(b for _, t in target for b in features(t, longest, buckets))
    s, t = sum(corpus.values()) + buckets, sum(wanted.values()) + buckets
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in range(buckets)]
    rows = {}
    for doc, _ in docs:
        h = int(hashlib.sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found[doc])
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc] = [len(found[doc]), weight, score, None]
    texts = dict(docs)
    entered = [d for d in rows if len(features(texts[d], 1, buckets)) >= least_words]
    entered.sort(key=lambda d: (-rows[d][2], d))
    for place, doc in enumerate(entered[: len(entered) * percent // 100]):
        rows[doc][3] = place + 1
    return rows


def made_up() -> tuple[list, list]:
    rng = random.Random(5)
    words = [f"Wort{i}" for i in range(60)] + ["é", "İx", "a1", "don't"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(60)))) for i in range(400)]
    docs += [(400, None), (401, ""), (402, " \n.,"), (403, "x" * 5000), (404, docs[0][1])]
    return docs, [(i, " ".join(rng.choices(words[:20], k=40))) for i in range(20)] + [(20, None)]


@pytest.mark.parametrize(("longest", "percent", "least_words"), [(1, 10, 20), (3, 50, 0), (2, 100, 1), (1, 0, 20)])
def test_draw_matches_plain_version(documents, longest, percent, least_words):
    docs, target = made_up()
    # Columns whose names the operator uses itself.
    rows = documents(docs).withColumn("row", F.lit("x")).withColumn("words", F.lit(1)).withColumn("RANK", F.lit(2))
    options = {"longest": longest, "buckets": 100, "percent": percent, "least_words": least_words}
    found = resample(rows, documents(target), **options).collect()
    want = expected(docs, target, longest, 100, percent, least_words)
    assert len(found) == len(docs)
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in found} == want


def test_long_texts_are_read_in_pieces():
    text = " ".join(made_up()[0][i][1] for i in range(40))
    whole = Counter(features(text, 3, 1000))
    for piece in (1, 50, 10**6):
        parts = [found for _, found in feature_buckets(text.encode(), 3, 1000, piece)]
        assert Counter(np.concatenate(parts).tolist()) == whole


def test_repeated_and_missing_ids_and_empty_tables(documents):
    text = "the same words in every row of this table, often enough to take part in the draw, twenty at the very least"
    rows = documents([(None, text)] * 30 + [(1, text)] * 30 + [(2, text)] * 40)
    found = resample(rows, documents([]), percent=65).collect()
    assert len(found) == 100
    assert sorted(r["rank"] for r in found if r["rank"]) == list(range(1, 66))
    assert resample(documents([]), documents([(1, text)])).collect() == []


@pytest.mark.parametrize("accuracy", [2, 100])
def test_bracket_widens_until_it_holds_the_place(spark, accuracy):
    rows = spark.range(1, 2001).select("id", F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("score"))
    order = [F.col("score").desc(), F.col("id").asc()]
    plain = sorted(((r.score, r.id) for r in rows.collect()), key=lambda r: (-r[0], r[1]))
    # The stated share is far off for most places, as it may be in a small table.
    for place in (1, 700, 1500, 2000):
        last = lowest_drawn(rows, 0.1, place, order, accuracy)
        assert (last.score, last.id) == plain[place - 1]
