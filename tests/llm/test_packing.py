"""Packing into training sequences, on made-up lengths and texts."""

from __future__ import annotations

import numpy as np
import pytest

from geoledger.llm.packing import ATTENTION_LENGTH, CAPACITIES, byte_tokens, pack_lengths, pack_sequences, training_sequences


@pytest.mark.parametrize("most", [600, 3000, 8192])
def test_several_sizes_cost_less_than_one(most):
    lengths = np.random.default_rng(most).integers(1, most + 1, 20_000)
    bins, offsets, sizes = pack_lengths(lengths, CAPACITIES, 64.0)
    held = np.bincount(bins, lengths)
    assert (held <= sizes).all() and held.sum() == lengths.sum()
    order = np.lexsort((offsets, bins))
    same = np.diff(bins[order]) == 0
    assert (offsets[order][1:][same] == (offsets + lengths)[order][:-1][same]).all()
    _, _, fixed = pack_lengths(lengths, CAPACITIES[-1:], 64.0)
    cost, cost_of_one = (int(s.sum()) + 64 * len(s) + float(s @ s) / ATTENTION_LENGTH for s in (sizes, fixed))
    assert cost <= cost_of_one
    assert sizes.sum() <= 1.001 * fixed.sum()
    if most > CAPACITIES[0]:
        assert len(np.unique(sizes)) > 1


def test_sequences_hold_every_document(spark, documents):
    texts = {1: "é" * 30, 2: "", 3: "short", 4: "x" * 100, 5: None, 6: "short"}
    docs = documents(list(texts.items()))
    placed = pack_sequences(docs, byte_tokens(), capacities=(16, 32)).checkpoint()
    found, pieces = training_sequences(docs, placed).collect(), {}
    for row in found:
        ends = [*row.starts[1:], row.n_tokens]
        assert row.n_tokens == len(row.tokens) <= row.bin_capacity
        for doc, start, end in zip(row.doc_ids, row.starts, ends, strict=True):
            pieces.setdefault(doc, []).append(bytes(row.tokens[start:end]))
    assert set(pieces) == {1, 2, 3, 4, 6}
    for doc, parts in pieces.items():
        whole = (texts[doc].encode() + b"\xff")
        assert sorted(parts) == sorted(whole[i : i + 32] for i in range(0, len(whole), 32))
    assert training_sequences(docs.limit(0), placed.limit(0)).count() == 0
