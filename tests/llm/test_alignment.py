"""Alignment of two tokenizers' tokens, against the libraries and plain loops."""

from __future__ import annotations

import os
import random
from collections import Counter
from functools import reduce

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parcelsight.llm import alignment
from parcelsight.llm.byte_bpe import tokenizer_file
from tests.llm.rows import corpus, frame

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], alignment.DEFAULT_PIECES)


@pytest.fixture(scope="module")
def expected_groups():
    """A function that gives a text's groups from the two libraries' own results."""
    byte_level = Tokenizer.from_file(tokenizer_file())
    byte_level.no_truncation()
    byte_level.no_padding()
    byte_level.encode_special_tokens = True
    names = alignment.byte_tokens(tokenizer_file()).token_bytes
    pieces = sentencepiece.SentencePieceProcessor(model_file=PIECES)

    def piece_bytes(i):
        piece = pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def groups(text):
        if not text:
            return []
        sides = []
        for ids, token in ((byte_level.encode(" " + text, add_special_tokens=False).ids, names.__getitem__),
                           (pieces.encode(text), piece_bytes)):
            if b"".join(map(token, ids)) != (" " + text).encode():
                return []
            at, ends = 0, {}
            for i in ids:
                at += len(token(i))
                ends[at] = i
            sides.append(ends)
        found, last = [], 0
        for end in sorted(sides[0].keys() & sides[1].keys()):
            found.append(tuple([i for at, i in side.items() if last < at <= end] for side in sides))
            last = end
        return found
    return groups


def written(groups):
    return ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)


@pytest.mark.parametrize("range_chars", [1 << 16, 50])
def test_groups_equal_those_of_the_libraries(spark, expected_groups, range_chars):
    rows = corpus() + [(900, "a▁b"), (901, "lines\nwithout\nblanks" * 20), (902, "ﬁ ﻿　x  y \n z"),
                       (903, "half ▁ altered " * 30), (904, "中文，没有空格。" * 40)]
    found = alignment.aligned_documents(frame(spark, rows), tokenizer_file(), PIECES, range_chars).collect()
    expected = []
    for doc_id, text in rows:
        groups = expected_groups(text)
        links = tuple(a[-1] << 32 | b[-1] for a, b in groups)
        expected.append((doc_id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), written(groups), links))
    assert Counter((r["doc_id"], r["n_a"], r["n_b"], r["groups"], tuple(r["links"])) for r in found) == Counter(expected)


def test_joining_fragments_is_associative():
    draw = random.Random(2)
    for _ in range(200):
        text_end = 40
        a_ends = np.array(sorted(draw.sample(range(1, text_end), 12)) + [text_end])
        b_ends = np.array(sorted(draw.sample(range(1, text_end), 9)) + [text_end])
        tokens = alignment.Tokens(np.arange(13), a_ends, np.arange(10) + 100, b_ends)
        # Each vocabulary's tokens are cut at places of their own.
        a_cuts, b_cuts = ([0, *sorted(draw.choices(range(n + 1), k=4)), n] for n in (13, 10))
        parts = [alignment.aligned(tokens.part(slice(*a), slice(*b)), n == 0)
                 for n, (a, b) in enumerate(zip(zip(a_cuts, a_cuts[1:]), zip(b_cuts, b_cuts[1:])))]
        whole = alignment.aligned(tokens, True)
        for split in range(1, len(parts)):
            joined = alignment.joined(reduce(alignment.joined, parts[:split]), reduce(alignment.joined, parts[split:]))
            assert joined.groups == whole.groups and joined.links.tolist() == whole.links.tolist()
            assert (joined.n_a, joined.n_b, len(joined.tail.a)) == (13, 10, 0)


def test_link_totals_against_plain_counts(spark, expected_groups):
    rows = corpus()
    found = alignment.aligned_documents(frame(spark, rows), tokenizer_file(), PIECES)
    totals = alignment.with_link_totals(found, F.col("links")).select("doc_id", "totals.*").collect()
    links = [[(a[-1], b[-1]) for a, b in expected_groups(text)] for _, text in rows]
    counts = Counter(link for part in links for link in part)
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    expected = Counter((doc_id, sum(counts[x] == most[x[1]] for x in part), sum(counts[x] for x in part))
                       for (doc_id, _), part in zip(rows, links))
    assert Counter(map(tuple, totals)) == expected


def test_empty_table(spark):
    found = alignment.aligned_documents(frame(spark, []), tokenizer_file(), PIECES)
    assert alignment.with_link_totals(found, F.col("links")).count() == 0
