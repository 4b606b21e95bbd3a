"""Tokenising, packing and language-model scores."""

from __future__ import annotations

import hashlib
import math
import random
import struct
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parcelsight.llm import byte_bpe, language_model, packing
from parcelsight.session import shared_dir
from tests.llm.rows import corpus, frame, lower, with_unique_ids, words


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(byte_bpe.tokenizer_file())
    found.no_truncation()
    found.no_padding()
    return found


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def test_ids_equal_those_of_the_tokenizers_library(tokenizer):
    draw, bpe = random.Random(9), byte_bpe.ByteBpe(byte_bpe.tokenizer_file())
    signs = "aabcdeehilnorstt  \n\t\r'.,!0123Aéß中हि\U0001f600  \x00\x1f"
    texts = ["".join(draw.choices(signs, k=draw.randint(0, 60))) for _ in range(3000)] + [t or "" for _, t in corpus()]
    for text, ids in zip(texts, bpe.encode_batch(texts)):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert ids == packed(expected), repr(text)
        assert bpe.decode(ids) == tokenizer.decode(expected, skip_special_tokens=False)


def test_every_row_has_its_digests(spark, tokenizer):
    rows = byte_bpe.token_digests(frame(spark, corpus()), byte_bpe.tokenizer_file()).collect()
    expected = Counter()
    for doc_id, text in corpus():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected[doc_id, len(ids), hashlib.sha256(packed(ids)).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()] += 1
    assert Counter(map(tuple, rows)) == expected


def test_pieces_fill_sequences_without_gaps(spark, tokenizer):
    rows = with_unique_ids()
    places = packing.packed_documents(frame(spark, rows), byte_bpe.tokenizer_file(), capacity=256).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for p in places:
        pieces[p["doc_id"]].append(p)
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for doc_id, text in rows:
        ids, at = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID], 0
        for n, p in enumerate(sorted(pieces[doc_id], key=lambda p: p["piece"])):
            assert (p["piece"], p["start"]) == (n, at) and (n == 0 or p["length"] == 256)
            assert p["ids_crc32"] == zlib.crc32(packed(ids[at:at + p["length"]]))
            at += p["length"]
        assert at == len(ids)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256


@pytest.mark.parametrize("low, high, most", [(1, 1024, 1.03), (1, 60, 1.03), (513, 1024, 1.0),
                                             (300, 420, 11 / 9)])  # the worst that best-fit decreasing can do
def test_groups_exchange_pieces_and_stay_near_the_bound(spark, low, high, most):
    draw = random.Random(low)
    lengths = [draw.randint(low, high) for _ in range(3000)]
    pieces = spark.createDataFrame([(i, 0, n) for i, n in enumerate(lengths)], "row long, piece int, length long")
    placed = packing.place(pieces, group_pieces=400).collect()
    assert sorted(p["row"] for p in placed) == list(range(3000))
    used = Counter()
    for p in placed:
        used[p["sequence_id"]] += lengths[p["row"]]
    bound = packing.sequences_needed(Counter(lengths))
    assert max(used.values()) <= 1024 and bound <= len(used) <= most * bound + 1


def test_small_tables_reach_the_bound_by_exchanges(spark):
    draw, lengths = random.Random(0), []
    for _ in range(60):  # sixty full sequences, cut at random; best fit alone needs 61
        cuts = sorted(draw.sample(range(1, 1024), draw.randint(1, 4)))
        lengths += [b - a for a, b in zip([0, *cuts], [*cuts, 1024])]
    assert len(packing.best_fit(lengths)[2]) == 61
    pieces = spark.createDataFrame([(i, 0, n) for i, n in enumerate(lengths)], "row long, piece int, length long")
    placed = packing.place(pieces).collect()
    assert len(placed) == len(lengths) and len({p["sequence_id"] for p in placed}) == 60


def test_lower_bound_never_exceeds_a_known_packing():
    draw = random.Random(4)
    for _ in range(200):
        lengths = []
        for _ in range(20):  # twenty full sequences, cut at random
            cuts = sorted(draw.sample(range(1, 100), draw.randint(0, 6)))
            lengths += [b - a for a, b in zip([0, *cuts], [*cuts, 100])]
        assert packing.sequences_needed(Counter(lengths), 100) == 20


def test_scores_against_plain_counts(spark):
    rows = with_unique_ids()
    held = lambda i: i % 5 == 0
    tokens = {i: words(lower(t)) + [None] for i, t in rows}
    counts = Counter(w for i, ws in tokens.items() if not held(i) for w in ws)
    total = sum(counts.values())
    found = language_model.text_scores(frame(spark, rows), F.col("doc_id") % 5 == 0).collect()
    assert len(found) == len(rows)
    for r in found:
        mine = tokens[r["doc_id"]]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in mine)
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            held(r["doc_id"]), len(mine), sum(counts[w] > 0 for w in mine), total)
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0


def test_model_beats_word_shares_on_held_out_texts(spark):
    draw = random.Random(3)
    follow = {w: draw.sample(range(120), 3) for w in range(120)}  # made-up grammar: three words may follow each word
    rows = []
    for i in range(400):
        word, text = draw.randrange(120), []
        for _ in range(80):
            text.append(f"w{word}{'abcdefghij'[word % 10] * 3}")
            word = draw.choice(follow[word])
        rows.append((i, " ".join(text)))
    scores = language_model.text_scores(frame(spark, rows), F.col("doc_id") % 4 == 0).where("held_out")
    base, score = scores.agg(F.sum("base_score"), F.sum("score")).first()
    assert score > 0.85 * base


@pytest.mark.parametrize("distance", [1, 2])
def test_word_order_counts_within_a_class(spark, distance):
    draw = random.Random(4)
    follow = {w: draw.sample(range(120), 3) for w in range(120)}  # made-up grammar over words of one ending, so of one class
    rows = []
    for i in range(400):
        text = [draw.randrange(120) for _ in range(distance)]
        while len(text) < 80:
            text.append(draw.choice(follow[text[-distance]]))
        rows.append((i, " ".join(f"w{w}same" for w in text)))
    scores = language_model.text_scores(frame(spark, rows), F.col("doc_id") % 4 == 0).where("held_out")
    base, score = scores.agg(F.sum("base_score"), F.sum("score")).first()
    assert score > 0.7 * base


def test_empty_tables(spark):
    empty, path = frame(spark, []), byte_bpe.tokenizer_file()
    assert byte_bpe.token_digests(empty, path).count() == packing.packed_documents(empty, path).count() == 0
    assert language_model.text_scores(empty, F.lit(False)).count() == 0
    only_held_out = language_model.text_scores(frame(spark, [(1, "a b"), (2, None)]), F.lit(True)).collect()
    assert [r["n_known"] for r in only_held_out] == [0, 0]


def test_scores_do_not_depend_on_how_rows_are_dealt(spark):
    rows = frame(spark, with_unique_ids())
    one, many = ({r["doc_id"]: r for r in language_model.text_scores(rows.repartition(n), F.col("doc_id") % 5 == 0).collect()}
                 for n in (1, 7))
    assert one.keys() == many.keys()
    for i, r in one.items():
        assert (r["n_tokens"], r["n_known"]) == (many[i]["n_tokens"], many[i]["n_known"])
        assert r["base_score"] == pytest.approx(many[i]["base_score"]) and r["score"] == pytest.approx(many[i]["score"])


def test_scoring_stores_little_more_than_the_texts(spark):
    draw = random.Random(6)
    rows = [(i, " ".join(f"w{draw.randrange(3000)}" for _ in range(400))) for i in range(800)]
    stored = lambda: sum(f.stat().st_size for f in Path(shared_dir(spark)).glob("corpus-*/*.parquet"))
    before = stored()
    language_model.text_scores(frame(spark, rows), F.col("doc_id") % 10 == 0).collect()
    assert stored() - before < 2.5 * sum(len(text) for _, text in rows)
