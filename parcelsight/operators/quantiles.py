"""Exact percentiles of groups of any size.

Values are counted first.  Counts of coarse value ranges then show in which range
each wanted place lies, and only the values of that range are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ranges for each doubling of a value (plus one).
RANGES_PER_DOUBLING = 256


def _range(value: Column) -> Column:
    """The number of the range a value lies in; it never falls as values rise."""
    return (F.signum(value) * F.floor(F.log2(F.abs(value) + 1) * RANGES_PER_DOUBLING)).cast("long")


def group_percentiles(df: DataFrame, keys: list[str], value: str, points: dict[str, float]) -> DataFrame:
    """For each group, the percentiles of ``value`` under the names in ``points``,
    interpolated between neighbours; nulls and NaN are skipped.

    Groups without values are left out; so are those with a null key, as for every
    grouped figure here.  Without ``keys`` all rows are one group.
    """
    number = F.col(value).cast("double")
    counts = (df.where(number.isNotNull() & ~F.isnan(number)).groupBy(*keys, number.alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_range", _range(F.col("_value"))))

    group = Window.partitionBy(*keys)
    so_far = F.sum("_n").over(group.orderBy("_range"))
    places = F.array(*[(F.col("_total") - 1) * F.lit(p) for p in points.values()])
    neighbours = F.array_distinct(F.flatten(F.transform(places, lambda x: F.array(F.floor(x), F.ceil(x)))))
    ranges = (counts.groupBy(*keys, "_range").agg(F.sum("_n").alias("_n"))
              .select(*keys, "_range", (so_far - F.col("_n")).alias("_before"), so_far.alias("_until"),
                      F.sum("_n").over(group).alias("_total"))
              .withColumn("_places", F.filter(neighbours, lambda x: (x >= F.col("_before")) & (x < F.col("_until"))))
              .where(F.size("_places") > 0).drop("_until"))

    within = F.sum("_n").over(Window.partitionBy(*keys, "_range").orderBy("_value")) + F.col("_before")
    found = (counts.join(ranges, [*keys, "_range"])
             .select(*keys, "_value", "_total", "_places", (within - F.col("_n")).alias("_first"), within.alias("_end")))
    holds = lambda place: (place >= F.col("_first")) & (place < F.col("_end"))

    def percentile(p: float) -> Column:
        place = (F.max("_total") - 1) * F.lit(p)
        at = (F.col("_total") - 1) * F.lit(p)
        low, high = (F.max(F.when(holds(side(at)), F.col("_value"))) for side in (F.floor, F.ceil))
        share = place - F.floor(place)
        return F.when(share == 0, low).otherwise((1 - share) * low + share * high)

    return found.groupBy(*keys).agg(*[percentile(p).alias(name) for name, p in points.items()])
