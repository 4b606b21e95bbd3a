"""Order-preserving packing: exact pieces, and the cheapest cuts."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from parcelsight.llm import ordered_packing
from parcelsight.llm.byte_bpe import tokenizer_file
from tests.llm.rows import corpus, frame, with_unique_ids


def padding(length, capacity):
    return 0 if length & (length - 1) == 0 else capacity - length


def test_cuts_are_the_cheapest():
    draw = random.Random(1)
    for _ in range(100):
        capacity = draw.choice([8, 16])
        places = np.array([0, *sorted(draw.sample(range(1, 90), 60)), 90])
        places = np.union1d(places, np.arange(0, 90, capacity))
        costs = np.array(draw.choices([0, 1, 3], k=len(places)))
        least = [0] + [None] * (len(places) - 1)
        for j in range(1, len(places)):
            least[j] = costs[j] + min(least[i] + padding(int(places[j] - places[i]), capacity)
                                      for i in range(j) if places[j] - places[i] <= capacity)
        cuts = ordered_packing.cheapest_cuts(places, costs, capacity)
        lengths = np.diff(cuts)
        assert cuts[0] == 0 and cuts[-1] == 90 and lengths.max() <= capacity
        found = sum(padding(int(n), capacity) for n in lengths) + costs[np.searchsorted(places, cuts[1:])].sum()
        assert found == least[-1]


def test_pieces_hold_every_token_once_and_in_order(spark):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    rows, capacity = with_unique_ids(), 128
    found = ordered_packing.packed_in_order(frame(spark, rows).coalesce(1), tokenizer_file(), capacity).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for p in found:
        pieces[p["doc_id"]].append(p)
        sequences[p["sequence_id"]].append(p)
    for doc_id, text in rows:
        ids, at = tokenizer.encode(text or "", add_special_tokens=False).ids + [ordered_packing.END_ID], 0
        for p in sorted(pieces[doc_id], key=lambda p: p["start"]):
            assert (p["start"], p["doc_tokens"]) == (at, len(ids))
            at += p["length"]
            assert p["ids_crc32"] == zlib.crc32(np.array(ids[p["start"]:at], "<u4").tobytes())
        assert at == len(ids)
    order, total, padded = [], 0, 0
    for _, parts in sorted(sequences.items()):
        end = 0
        for p in sorted(parts, key=lambda p: p["offset"]):
            assert p["offset"] == end
            end += p["length"]
            order.append(p["doc_id"])
        assert end <= capacity
        total, padded = total + end, padded + padding(end, capacity)
    assert order == sorted(order) and padded < 0.05 * total


def test_repeated_rows_and_ids_are_all_packed(spark):
    found = ordered_packing.packed_in_order(frame(spark, corpus()), tokenizer_file()).collect()
    assert sum(p["start"] == 0 for p in found) == len(corpus())


def test_empty_table(spark):
    assert ordered_packing.packed_in_order(frame(spark, []), tokenizer_file()).count() == 0
