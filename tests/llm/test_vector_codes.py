"""Vector codes against a plain version, on made-up vectors with odd ones among them."""

from __future__ import annotations

import math
import random
from collections import defaultdict

from geoledger.llm.vectorcodes import codebooks_digest, compress_vectors, part_ranges

# ``code``, ``error`` and ``values`` are names that the operator uses itself.
COLUMNS = "vec_id bigint, embedding array<float>, label string, code int, error string, values int"


def table(spark, rows):
    return spark.createDataFrame([(*r, 1, "x", 2) for r in rows], COLUMNS)


def plain(rows, parts, entries, rounds, scale):
    usable = [r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])]
    usable.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    cuts = part_ranges(len(usable[0][1]), parts)
    usable = [r for r in usable if len(r[1]) == len(usable[0][1])]
    whole = [[math.floor(scale * x) for x in r[1]] for r in usable]
    books = [[v[c.start : c.stop] for v in whole[:entries]] for c in cuts]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for number, cut in enumerate(cuts):
            groups = defaultdict(list)
            for v in whole:
                groups[nearest(v[cut.start : cut.stop], books[number])[1]].append(v[cut.start : cut.stop])
            for entry, found in groups.items():
                books[number][entry] = [sum(c) // len(found) for c in zip(*found, strict=True)]
    result, by_label = [], defaultdict(int)
    for row, v in zip(usable, whole, strict=True):
        found = [nearest(v[c.start : c.stop], b) for c, b in zip(cuts, books, strict=True)]
        error = sum(d for d, _ in found)
        by_label[row[2]] += error
        result.append((row[0], "".join(f"{i:02x}" for _, i in found), error, row[2]))
    return sorted(((i, c, e, by_label[l]) for i, c, e, l in result), key=repr), books


def compare(spark, rows, parts=4, entries=5, rounds=4, scale=64):
    codes, books = compress_vectors(
        table(spark, rows), parts=parts, entries=entries, rounds=rounds, scale=scale)
    want, plain_books = plain(rows, parts, entries, rounds, scale)
    assert sorted((tuple(r) for r in codes.collect()), key=repr) == want
    assert [b.tolist() for b in books] == plain_books


def test_codes_match_plain_version(spark):
    rng = random.Random(4)
    rows = [(i, [rng.randrange(-64, 65) / 64 for _ in range(8)], rng.choice(["a", "b", None])) for i in range(300)]
    rows += [(300, None, "a"), (301, [], "a"), (302, [0.5] * 7 + [None], "a"), (303, [0.5] * 7 + [math.nan], "a"),
             (304, [math.inf] * 8, None), (305, [0.5] * 9, "a"), (None, [0.25] * 8, "b"), rows[3], rows[3]]
    compare(spark, rows)


def test_few_vectors_and_parts_of_unequal_length(spark):
    compare(spark, [(2, [0.5, 0.25, -0.5, 1.0, 0.0, -0.25], "a"), (7, [0.5, 0.0, -0.5, 1.0, 0.0, 0.75], None)])


def test_without_vectors_there_are_no_codes(spark):
    codes, books = compress_vectors(table(spark, [(1, None, "a")]))
    assert codes.collect() == []
    assert len(codebooks_digest(books)) == 64


def test_components_without_bound_are_held(spark):
    codes, _ = compress_vectors(table(spark, [(i, [3e38, -3e38, float(i), 0.0] * 2, None) for i in range(40)]))
    assert codes.count() == 40
