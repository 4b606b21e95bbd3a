"""Measures of periodic rows, over single rows or over rows that stand for several."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelsight.functions.columns import EXACT_DECIMAL

TOTAL_KEYS = ["department_id", "parcel_type_id", "transport_body_type_id", "start_period_id", "end_period_id"]

# Measures whose means are taken over rows, and how many rows a row stands for: in
# all, and with a usable value of each measure.
MEAN_MEASURES = ["processing_time_hours", "deliveries_share_percentage"]
ROW_COUNTS = ["row_count", *[f"{m}_rows" for m in MEAN_MEASURES]]


def measures() -> dict[str, Column]:
    """The measures with null → 0."""
    return {"deliveries_count": F.coalesce("deliveries_count", F.lit(0)).cast("bigint"),
            **{m: F.coalesce(m, F.lit(0.0)) for m in MEAN_MEASURES}}


def totals(rows: DataFrame) -> DataFrame:
    """One row per department, parcel type, transport and period: summed measures
    (null → 0), the newest delivery_id and the counts of summed rows."""
    filled = measures()
    exact = {m: filled[m].try_cast(EXACT_DECIMAL) for m in MEAN_MEASURES}
    return rows.groupBy(*TOTAL_KEYS).agg(
        F.max("delivery_id").alias("delivery_id"), F.sum(filled["deliveries_count"]).alias("deliveries_count"),
        *[F.sum(value).alias(m) for m, value in exact.items()],
        F.count(F.lit(1)).alias("row_count"), *[F.count(value).alias(f"{m}_rows") for m, value in exact.items()])


def row_mean(measure: str) -> Column:
    """Mean of a measure over the rows that DP′ rows stand for."""
    rows = F.sum(f"{measure}_rows")
    return F.when(rows > 0, F.sum(F.col(measure).try_cast(EXACT_DECIMAL)).cast("double") / rows)
