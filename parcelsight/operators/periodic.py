"""Preparation of periodic rows for the period analyses.

Adds the ``YYYY-MM`` period key and the inclusive period length in days, and
turns missing measures into zeros so that they enter means (the period
analyses count a missing measure as 0; the efficiency analytics skip nulls
and read the extract directly).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelsight.functions import sqltext
from parcelsight.functions.columns import EXACT_DECIMAL, date_from_parts, inclusive_days, period_key
from parcelsight.functions.measures import MEAN_MEASURES, measures

PREPARED_COLUMNS = ["delivery_id", "department_id", "parcel_type_id", "transport_body_type_id",
                    "period", "period_duration_days", "deliveries_count",
                    "processing_time_hours", "deliveries_share_percentage"]


def _with_period(dp: DataFrame) -> DataFrame:
    start = date_from_parts("start_year", "start_month", "start_day")
    end = date_from_parts("end_year", "end_month", "end_day")
    return dp.select("*", period_key("start_year", "start_month").alias("period"),
                     inclusive_days(start, end).cast("int").alias("period_duration_days"))


def prepare(dp: DataFrame) -> DataFrame:
    """DP′: every extract column plus ``period`` and ``period_duration_days``,
    with deliveries, processing time and share null → 0; each row counts once."""
    rows = _with_period(dp.withColumns(measures()))
    usable = {f"{m}_rows": F.col(m).try_cast(EXACT_DECIMAL).isNotNull().cast("bigint") for m in MEAN_MEASURES}
    return rows.withColumns({"row_count": F.lit(1).cast("bigint"), **usable})


def prepare_totals(totalled: DataFrame) -> DataFrame:
    """DP′ of summed rows: figures that rest on sums, means, counts or distinct values
    are the same as over single rows."""
    return _with_period(totalled)


def prepared_view(dpz: DataFrame) -> DataFrame:
    """The published columns of the prepared rows."""
    return dpz.select(*PREPARED_COLUMNS)


PERIODIC_PREPARED_SQL = sqltext.with_dp(
    "SELECT " + ", ".join(PREPARED_COLUMNS) + " FROM dpz")
