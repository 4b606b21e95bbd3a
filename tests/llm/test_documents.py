"""Quality, fingerprints, shards, page text and the whole pipeline."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from parcelsight.llm import html_text, piecewise_hash, quality, sharding
from tests.llm.rows import corpus, frame, with_unique_ids, words


def plain_measures(text):
    text = text or ""
    found, seen, duplicates = words(text), set(), 0
    windows = Counter(tuple(found[i:i + 8]) for i in range(len(found) - 7))
    covered = {i + k for i in range(len(found) - 7) if windows[tuple(found[i:i + 8])] > 1 for k in range(8)}
    for line in text.split("\n"):
        duplicates += bool(words(line)) and line in seen
        seen.add(line)
    failed = len(found) < 20 or 100 * len(covered) > 30 * len(found)
    return len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text), duplicates, len(covered), failed


def test_measures_equal_plain_counts(spark):
    rows = quality.with_rules(frame(spark, corpus())).select("document.doc_id", "document.text", "rules").collect()
    assert len(rows) == len(corpus())
    for r in rows:
        found = r["rules"]
        assert tuple(found[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")) == plain_measures(r["text"])
        assert not (found["kept"] and found["base_failed"])


def test_fences_follow_the_group(spark):
    draw = random.Random(1)
    prose = lambda: " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(60))
    junk = prose() + " ####" * 40  # made-up junk: far more symbols than its group
    table = prose().replace(" ", " | ")
    rows = [(i, prose(), "en", "web") for i in range(50)] + [(50, junk, "en", "web")]
    rows += [(100 + i, table, "en", "tables") for i in range(50)]
    found = quality.with_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    rejected = [r[0] for r in found.where("not rules.kept").select("document.doc_id").collect()]
    assert rejected == [50]  # symbols are normal where every text has them


def test_small_and_junk_heavy_groups_cannot_lift_their_fence(spark):
    draw = random.Random(2)
    prose = lambda: " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(60))
    junk = lambda: prose() + " ####" * 20  # made-up junk
    rows = [(i, prose(), "en", "web") for i in range(100)]
    rows += [(200 + i, junk() if i < 40 else prose(), "en", "forum") for i in range(100)] + [(300, junk(), "en", "lone")]
    found = quality.with_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    rejected = {r[0] for r in found.where("not rules.kept").select("document.doc_id").collect()}
    assert rejected == {*range(200, 240), 300}


def labelled(spark):
    """Made-up prose and junk; labels name two thirds of both."""
    draw = random.Random(8)
    good = lambda: " ".join("".join(draw.choices("abcdefghijklm", k=6)) for _ in range(draw.randint(40, 90)))
    bad = lambda: " ".join(draw.choices(["BUY", "NOW!!!", "$$$", "free", "###", "CLICK"], k=draw.randint(40, 90)))
    rows = [(i, bad() if i % 4 == 0 else good()) for i in range(400)] + [(None, None), (1000, ""), (1000, "")]
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(400) if i % 3] + [(None, 1), (5, None)], "doc_id long, quality int")
    return frame(spark, rows), labels


def test_classifier_on_held_out_texts(spark):
    documents, labels = labelled(spark)
    weights = quality.train(documents, labels)
    scored = documents.select("doc_id", quality.quality_score(F.col("text"), weights).alias("score")).collect()
    assert len(scored) == 403 and all(0 <= r["score"] <= 1 for r in scored)
    held_out = [((r["score"] >= quality.KEEP_SCORE) == (r["doc_id"] % 4 != 0)) for r in scored if r["doc_id"] is not None and r["doc_id"] % 3 == 0 and r["doc_id"] < 400]
    assert np.mean(held_out) > 0.95


def test_classifier_without_labels_scores_one_half(spark):
    documents, labels = labelled(spark)
    weights = quality.train(documents, labels.limit(0))
    assert {r[0] for r in documents.select(quality.quality_score(F.col("text"), weights)).collect()} == {0.5}


@pytest.mark.parametrize("range_rows", [7, 20_000])
def test_fingerprints_of_edited_texts(spark, range_rows):
    rows = with_unique_ids()
    found = {r["doc_id"]: r for r in piecewise_hash.compared(frame(spark, rows).repartition(3), range_rows).collect()}
    assert len(found) == len(rows)
    for (doc_id, text), (next_id, following) in zip(rows, rows[1:] + rows[:1]):
        text, following, r = text or "", following or "", found[doc_id]
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert r["fingerprint"] == piecewise_hash.fingerprint(text) and r["edited_fingerprint"] == piecewise_hash.fingerprint(edited)
        assert r["near_next"] == piecewise_hash.likeness(r["fingerprint"], found[next_id]["fingerprint"])
    assert piecewise_hash.compared(frame(spark, corpus()), range_rows).count() == len(corpus())


def test_likeness_falls_with_edits():
    draw = random.Random(6)
    text, other = ("".join(draw.choices("abcdefgh ", k=4000)) for _ in range(2))
    steps = [piecewise_hash.likeness(*map(piecewise_hash.fingerprint, (text, text[:4000 - n] + other[:n]))) for n in (0, 400, 2000, 4000)]
    assert steps[0] == 1 and steps == sorted(steps, reverse=True) and steps[1] > 0.75 and steps[3] < 0.2


def test_shards_are_gapless_and_grow_only_into_the_new_one(spark):
    rows = sharding.sharded(spark.range(8000).select(F.col("id").alias("doc_id"), F.lit("a").alias("text"))).collect()
    sizes = Counter(r["shard"] for r in rows)
    assert set(sizes) == set(range(8)) and max(sizes.values()) < 1.2 * min(sizes.values())
    assert {(r["shard"], r["slot"]) for r in rows} == {(s, i) for s, n in sizes.items() for i in range(n)}
    moved = [r for r in rows if r["grown_shard"] != r["shard"]]
    assert {r["grown_shard"] for r in moved} == {8} and 700 < len(moved) < 1100


def test_changed_weight_moves_rows_only_through_its_subtree(spark):
    heavier = [[{0: 1.0, 1: 1.0}, {2: 1.0, 3: 2.0}], sharding.FULL_CLUSTER[1]]
    moves = spark.range(8000).select(sharding.shard_of(F.col("id")).alias("a"), sharding.shard_of(F.col("id"), heavier).alias("b")).where("a <> b")
    pairs = {tuple(r) for r in moves.distinct().collect()}
    # Into the heavier region, inside it into the heavier rack, there into the shard.
    assert pairs == {(a, b) for a in range(4, 8) for b in range(4)} | {(0, 2), (0, 3), (1, 2), (1, 3), (2, 3)}


def test_shards_of_odd_rows(spark):
    rows = sharding.sharded(frame(spark, corpus())).collect()
    assert Counter((r["doc_id"], r["size"]) for r in rows) == Counter((i, len((t or "").encode()) + 1) for i, t in corpus())
    assert len({(r["shard"], r["slot"]) for r in rows}) == len(rows)


def test_main_text_of_pages(spark):
    page = ("<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav><div class=ad>Buy this now</div>"
            "<article><h1>A &amp; B</h1><p>First\n <b>bo</b>ld   words.<p>Second &lt;part&gt; &#233;.</p><script>x('</p>')</script>"
            "<div class='comments'><p>I agree with all of this, and more.</p></div></article><footer>&copy; Someone</footer></body></html>")
    deep = "<div>" * 3000 + "<article><p>Deep words</p></article>"
    pages = spark.createDataFrame([(1, "u", page, 1), (1, "u", page, 1), (2, None, None, 1), (3, "u", "", 1), (None, "u", "<nav>Menu</nav>", 1), (4, "u", deep, 1)],
                                  "page_id long, url string, html string, text int")
    found = [(r["page_id"], r["text"]) for r in html_text.extracted(pages, html_text.train(html_text.labelled_pages())).collect()]
    text = "A & B First bold words. Second <part> é."
    assert found[:5] == [(1, text), (1, text), (2, ""), (3, ""), (None, "")] and found[5][0] == 4


@pytest.mark.parametrize("start", [
    "<html><head><meta charset=utf-8><title>T</title><style>p{}</style><body>",
    "<html><head><title>T</title><link rel=icon href=x>",
    "<html><head><title>T</title></head><body><svg class='icon' viewBox=\"0 0 1 1\" />",
    "<html><head><title>T</title></head><body><svg><path d='M0'/><text>Drawn</text></svg>"])
def test_main_text_after_open_heads_and_empty_drawings(start):
    page = start + "<nav><a href=/>Home</a></nav><article><h1>Title</h1><p>First words of it.</p></article><footer>Someone</footer>"
    assert html_text.main_text(page, *html_text.train(html_text.labelled_pages())) == "Title First words of it."


@pytest.mark.parametrize("tag", ['<a href="x"">link</a>', "<a title=it's>link</a>", '<img alt="5" 6" src="a">link', "<a href = '>'>link</a>"])
def test_stray_quotes_in_tags_lose_no_text(tag):
    page = f"<html><body><nav><a href=/>Home</a></nav><article><h1>Title</h1><p>First words {tag} of it.</p><p>Last words.</p></article></body></html>"
    assert html_text.main_text(page, *html_text.train(html_text.labelled_pages())) == "Title First words link of it. Last words."


def test_marginals_equal_enumeration():
    draw = np.random.default_rng(3)
    parents, scores, pair = [-1, 0, 0, 1, 1, 2], draw.normal(size=6), draw.normal(size=(2, 2))
    weight, share = 0.0, np.zeros(6)
    for state in np.ndindex(*[2] * 6):
        w = np.exp(np.dot(scores, state) + sum(pair[state[parents[i]], state[i]] for i in range(1, 6)))
        weight, share = weight + w, share + w * np.array(state)
    belief, joint = html_text.marginals(parents, scores, pair)
    assert np.allclose(belief, share / weight) and joint.sum() == pytest.approx(5)


def test_pipeline_stages_keep_columns_and_take_effect(spark, tmp_path):
    documents, labels = labelled(spark)
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, documents, str(tmp_path))
        assert kept.columns == documents.columns, name
        assert stage(spark, documents.limit(0), str(tmp_path)).count() == 0, name
        assert stage(spark, frame(spark, corpus()), str(tmp_path)).count() <= len(corpus()), name
    packed = corpus_pipeline.run(spark, str(tmp_path))
    ids = {r[0] for r in packed.select("doc_id").distinct().collect()}
    assert 280 <= len(ids) <= 300 and all(i % 4 for i in ids)


def test_empty_tables(spark):
    empty = frame(spark, [])
    assert quality.with_rules(empty).count() == sharding.sharded(empty).count() == piecewise_hash.compared(empty).count() == 0
