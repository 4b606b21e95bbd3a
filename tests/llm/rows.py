"""Small made-up corpora for the tests, odd rows included."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Columns that the operators do not know, some named like ones they add.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, document string, rules int, m string,"
          " row long, digest string, root int, runs string, removal string, held_out string")


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def corpus() -> list[tuple[int | None, str | None]]:
    """(doc_id, text): prose, exact and near copies, shared passages, null, empty
    and blank texts, a long text, repeated rows, and rows that lack or share an id."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdefghijklmnoprstuvwy", k=draw.randint(2, 9))) for _ in range(400)]
    prose = lambda n: " ".join(draw.choices(vocabulary, k=n))
    passage = prose(60)
    texts = [prose(draw.randint(30, 200)) for _ in range(40)]
    texts += [f"{prose(25)}\n{passage}  {prose(10)}", f"{passage}\t{prose(30)}", passage + " " + passage]
    texts += [texts[3], texts[3].upper(), texts[4] + " tail", prose(1500) + " end", prose(1500)]
    texts += [None, "", " \n\t ", "one", "Two words", " nbsp wide  café \U0001f600\U0001f600\r\n\r\n\x00 12345 it's <|endoftext|> # * $",
              "same line\nsame line\n\nother\nsame line", "lone " * 300, "x" * 5000]
    rows = [(7 * i + 1, text) for i, text in enumerate(texts)]
    return rows + [rows[0], rows[0], (None, prose(50)), (None, prose(50)), (rows[5][0], prose(40))]


def frame(spark: SparkSession, rows: list[tuple[int | None, str | None]]) -> DataFrame:
    data = [(i, t, (None, "en", "de")[(i or 0) % 3], (None, "web")[(i or 0) % 2], len(t or ""), "d", 1, "m", 2, "x", 3, "r", None, "h")
            for i, t in rows]
    return spark.createDataFrame(data, SCHEMA)


def with_unique_ids() -> list[tuple[int, str | None]]:
    return sorted({i: t for i, t in reversed(corpus()) if i is not None}.items())
