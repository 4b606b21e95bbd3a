"""Building blocks shared by the analyses: ranked top-k per group, changes
between consecutive periods, equal-width histograms, and one-row statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keys_present(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose group key has no null part (a null key forms no group)."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)


def top_k_per_group(df: DataFrame, group: str, score: str, tie_keys: list[str], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows with the ``k`` highest ``score`` in each ``group``, ranked 1..k.

    Ties go to ``tie_keys`` ascending; null scores rank last. The window's
    row-number filter lets Spark plan a per-partition group limit before the
    shuffle, so each task forwards at most k rows per group.
    """
    order = [F.col(score).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_keys]
    w = Window.partitionBy(group).orderBy(*order)
    cols = [c for c in df.columns if c != group]
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k)
            .select(group, rank_col, *cols))


def top_k(df: DataFrame, score: str, tie_keys: list[str], k: int, rank_col: str = "rank",
          ascending: bool = False) -> DataFrame:
    """Global top-k by ``score`` (ties by ``tie_keys``), ranked 1..k.

    ``orderBy().limit()`` plans a TakeOrderedAndProject: each task keeps k rows
    and only k rows per task reach the final merge.
    """
    first = F.col(score).asc_nulls_last() if ascending else F.col(score).desc_nulls_last()
    order = [first] + [F.col(c).asc_nulls_last() for c in tie_keys]
    limited = df.orderBy(*order).limit(k)
    # At most k rows remain, so this window runs over k rows only.
    return limited.select(F.row_number().over(Window.orderBy(*order)).alias(rank_col),
                          *df.columns)


def consecutive_changes(per_period: DataFrame, period: str = "period",
                        diffs: dict[str, str] | None = None,
                        extra: dict[str, Column] | None = None) -> DataFrame:
    """Pair each period with the one before it (periods sorted as text).

    ``per_period`` holds one row per period — a per-month aggregate, so the
    single-partition window below runs over a handful of rows whatever the
    size of the data behind it.
    """
    w = Window.orderBy(period)
    prev_cols = {c: F.lag(c).over(w) for c in [period, *(diffs or {}).keys()]}
    staged = per_period.select(
        F.col(period).alias("current_period"),
        prev_cols[period].alias("previous_period"),
        *[F.col(c).alias(f"cur__{c}") for c in (diffs or {})],
        *[prev_cols[c].alias(f"prev__{c}") for c in (diffs or {})])
    out = [F.concat(F.col("previous_period"), F.lit("_to_"), F.col("current_period"))
           .alias("period_change"), "previous_period", "current_period"]
    out += [(F.col(f"cur__{c}") - F.col(f"prev__{c}")).alias(name)
            for c, name in (diffs or {}).items()]
    result = staged.where(F.col("previous_period").isNotNull())
    if extra:
        result = result.select("*", *[expr.alias(name) for name, expr in extra.items()])
        out += list(extra.keys())
    return result.select(*out)


def percentiles(df: DataFrame, value: str, points: list[int]) -> DataFrame:
    """Exact percentiles (linear interpolation between order statistics) of a
    column, nulls dropped: one row (percentile, value) per point; none when
    the column has no values. One global aggregate; its state is a
    value → count map, so its size follows the number of distinct values."""
    fractions = F.array(*[F.lit(p / 100) for p in points])
    values = (df.where(F.col(value).isNotNull())
              .agg(F.percentile(F.col(value).cast("double"), fractions).alias("v"),
                   F.count(F.lit(1)).alias("n"))
              .where(F.col("n") > 0))
    labels = F.array(*[F.lit(p) for p in points])
    return (values.select(F.posexplode("v").alias("i", "value"))
            .select(F.element_at(labels, F.col("i") + 1).cast("int").alias("percentile"),
                    "value"))


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row global aggregate to every row of ``df``.

    The aggregate (one row by construction, or none) is evaluated once and its
    values are inlined as typed literals: no join and no shuffle of ``df``,
    and a chain of such steps (features → fill means → split cut) runs each
    aggregate once instead of re-deriving it inside every later step. An
    empty ``one_row`` gives nulls.
    """
    row = one_row.first()
    return df.select("*", *[
        F.lit(None if row is None else row[f.name]).cast(f.dataType).alias(f.name)
        for f in one_row.schema.fields])


def histogram(values: DataFrame, value: str, max_bins: int = 15, count_col: str = "count",
              mean_col: str = "mean") -> DataFrame:
    """Equal-width histogram of ``value`` with min(max_bins, n) bins.

    Bin i covers [lower, upper), the last bin also holds the maximum.  If all
    values are equal, the bins span 1 around the value and the middle one holds them
    all. No rows below two values. Empty bins are kept.
    """
    v = F.col(value)
    stats = (values.agg(F.count(v).alias("n"), F.min(v).alias("lo"), F.max(v).alias("hi"),
                        F.avg(v).alias(mean_col))
             .where(F.col("n") >= 2)
             .withColumn("b", F.least(F.lit(max_bins), F.col("n")).cast("int"))
             .withColumn("equal", F.col("lo") == F.col("hi"))
             .withColumn("lo", F.when(F.col("equal"), F.col("lo") - 0.5).otherwise(F.col("lo")))
             .withColumn("w", F.when(F.col("equal"), 1 / F.col("b"))
                         .otherwise((F.col("hi") - F.col("lo")) / F.col("b"))))
    bins = stats.select(F.explode(F.sequence(F.lit(1), F.col("b"))).alias("bin"),
                        "lo", "w", "b", mean_col)
    idx = F.when(F.col("equal"), F.floor(F.col("b") / 2).cast("int") + 1).otherwise(
        F.least(F.floor((v - F.col("lo")) / F.col("w")).cast("int") + 1, F.col("b")))
    counts = (attach_scalars(values.where(v.isNotNull()).select(value),
                             stats.select("lo", "w", "b", "equal"))
              .select(idx.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias(count_col)))
    return (bins.join(counts, "bin", "left")
            .select(F.col("bin").cast("int").alias("bin"),
                    (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
                    (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
                    F.coalesce(F.col(count_col), F.lit(0)).cast("bigint").alias(count_col),
                    F.col(mean_col)))
