"""Near-duplicate groups and repeated passages against plain loops."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from parcelsight.llm import common, simhash, substrings
from tests.llm.rows import corpus, frame, lower, with_unique_ids, words


def plain_fingerprint(text):
    found = words(lower(text))
    shingles = [" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values):
    """The smallest index connected to each value over at most two bits."""
    root = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= 2 and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def test_groups_equal_plain_comparison(spark):
    rows = with_unique_ids()
    prints = [plain_fingerprint(t) for _, t in rows]
    expected = {i: (f"{p:016x}", rows[g][0]) for (i, _), p, g in zip(rows, prints, plain_groups(prints))}
    found = simhash.near_duplicates(frame(spark, rows)).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == expected and len(found) == len(rows)


def test_index_finds_every_near_pair(spark):
    draw = random.Random(2)
    values = {0, (1 << 64) - 1}
    for _ in range(60):
        value = draw.getrandbits(64)
        for _ in range(4):
            values.add(value)
            value ^= sum(1 << b for b in draw.sample(range(64), draw.randint(1, 3)))
    values = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    roots = {r["node"]: r["root"] for r in simhash.connected(simhash.near_links(prints)).collect()}
    plain = plain_groups([v & (1 << 64) - 1 for v in values])
    assert [roots.get(v, v) for v in values] == [values[g] for g in plain]


def test_one_document_of_each_group_stays(spark):
    documents = frame(spark, corpus())
    kept = simhash.keep_one_of_each(documents)
    assert kept.schema == documents.schema
    texts = list(dict.fromkeys(sorted(corpus(), key=lambda r: (r[0] is None, r[0] or 0))))
    groups = plain_groups([plain_fingerprint(t) for _, t in texts])
    rows = [(r["doc_id"], r["text"]) for r in kept.collect()]
    assert len(rows) == len(set(groups))
    assert Counter(i for i, _ in rows) == Counter(texts[g][0] for g in set(groups))


def plain_removal(rows):
    """The kept words of each document, earlier documents first."""
    seen, kept = set(), {}
    for doc_id, text in rows:
        found = words(text)
        gone = [False] * len(found)
        for i in range(len(found) - 19):
            window = tuple(found[i:i + 20])
            if window in seen:
                gone[i:i + 20] = [True] * 20
            seen.add(window)
        kept[doc_id] = [w for w, g in zip(found, gone) if not g]
    return kept


def test_repeated_windows_equal_plain_removal(spark):
    rows = with_unique_ids()
    expected = plain_removal(rows)
    found = substrings.without_repeats(frame(spark, rows).repartition(5)).select("document.*", F.col("removal").alias("cut")).collect()
    assert len(found) == len(rows)
    for row in found:
        kept, cut = expected[row["doc_id"]], row["cut"]
        assert words(cut["kept_text"]) == kept
        assert cut["n_removed"] == len(words(row["text"])) - len(kept)
        assert (cut["kept_text"] is None) == (row["text"] is None)
    assert sum(r["cut"]["n_removed"] for r in found) > 300


def test_repeated_rows_are_one_document(spark):
    found = substrings.without_repeats(frame(spark, corpus())).select("document.doc_id", "removal.*").collect()
    assert len(found) == len(corpus())
    assert [r["n_removed"] for r in found if r["doc_id"] == 1] == [0, 0, 0]


def test_corpus_folder_digests(spark, tmp_path):
    rows = with_unique_ids()
    frame(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    digests = {r["doc_id"]: r["kept_sha256"] for r in substrings.documents_without_repeats(spark, str(tmp_path)).collect()}
    assert digests == {i: hashlib.sha256(" ".join(k).encode()).hexdigest() for i, k in plain_removal(rows).items()}


def test_empty_tables(spark):
    empty = frame(spark, [])
    assert simhash.near_duplicates(empty).count() == simhash.keep_one_of_each(empty).count() == 0
    assert substrings.without_repeats(empty).count() == 0


def test_words_hash_alike_in_every_block_of_a_long_text():
    draw = random.Random(6)
    known = ["a", "of", "naïve", "\u4e2d\u6587", "x" * 300, "word"]
    text = [draw.choice(known) for _ in range(20_000)]
    text[9_000] = "y" * (common.HASH_BLOCK + 5)  # longer than a block by itself
    raw = " \n".join(text).encode()
    assert len(raw) > 3 * common.HASH_BLOCK
    alone = {w: int(common.word_hashes(w.encode())[0]) for w in set(text)}
    assert len(set(alone.values())) == len(alone)
    assert common.word_hashes(raw).tolist() == [alone[w] for w in text]


def test_long_texts_lose_their_repeated_passages(spark):
    draw = random.Random(7)
    passage = [f"p{i}" for i in range(60)]
    fresh = lambda n: [f"w{draw.randrange(1 << 40)}" for _ in range(n)]
    long_text = fresh(30_000) + passage + fresh(30_000)  # over two blocks of hashed text
    rows = [(1, " ".join(fresh(30) + passage)), (2, " ".join(long_text))]
    assert len(rows[1][1]) > 2 * common.HASH_BLOCK
    found = {r["document"]["doc_id"]: r["removal"] for r in substrings.without_repeats(frame(spark, rows)).collect()}
    assert (found[1]["n_removed"], found[2]["n_removed"]) == (0, 60)
    assert words(found[2]["kept_text"]) == [w for w in long_text if w not in passage]


def test_prefilter_grows_with_the_repeated_passages(spark):
    draw = random.Random(8)
    text = lambda n: " ".join(f"w{draw.randrange(1 << 40)}" for _ in range(n))
    sizes = []
    for copies in (20, 200):
        rows = [(i, text(400)) for i in range(copies)]
        known = substrings.repeated_anchors(frame(spark, rows + [(i + copies, t) for i, t in rows]).repartition(4))
        sizes.append(known[0].nbytes)
        anchors = lambda t: substrings._anchors(common.word_hashes(t.encode()))[1]
        assert all(substrings._may_repeat(anchors(t), known).all() for _, t in rows)
        fresh = [substrings._may_repeat(anchors(text(400)), known).mean() for _ in range(100)]
        assert sum(fresh) / len(fresh) < 0.06
    assert sizes[0] < sizes[1] < 1 << 18
