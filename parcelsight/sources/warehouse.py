"""The parcel-delivery warehouse: table schemas and a reader.

The warehouse is a star schema: two fact tables (courier deliveries and
periodic department deliveries) and their dimensions. Every table is read
with an explicit schema so that a drifting file never changes the types a
job sees; Parquet column pruning and filter pushdown still apply.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    "courier_delivery_fact": _schema(
        ("courier_delivery_id", LongType()), ("courier_id", LongType()),
        ("location_id", IntegerType()), ("parcel_id", LongType()),
        ("delivery_duration", IntegerType()), ("previous_delta_delivery_duration", IntegerType()),
        ("recive_date_id", IntegerType()), ("issue_date_id", IntegerType()),
        ("loaded_at", TimestampNTZType())),
    "delivery_periodic_fact": _schema(
        ("delivery_id", LongType()), ("department_id", LongType()),
        ("parcel_type_id", IntegerType()), ("transport_body_type_id", IntegerType()),
        ("start_period_id", IntegerType()), ("end_period_id", IntegerType()),
        ("deliveries_count", LongType()), ("average_dwell_parcel_type", DoubleType()),
        ("deliveries_share_percentage", DoubleType()), ("loaded_at", TimestampNTZType())),
    "courier_dim": _schema(
        ("courier_id", LongType()), ("full_name", StringType()), ("phone", StringType())),
    "parcel_dim": _schema(
        ("parcel_id", LongType()), ("description", StringType()), ("weight", DoubleType()),
        ("size", StringType())),
    "department_dim": _schema(
        ("department_id", LongType()), ("number", StringType()), ("address", StringType()),
        ("department_type", StringType()), ("department_location_id", IntegerType())),
    "location_dim": _schema(
        ("location_id", IntegerType()), ("city_name", StringType()), ("region_name", StringType()),
        ("country_name", StringType())),
    "parcel_type_dim": _schema(
        ("parcel_type_id", IntegerType()), ("name", StringType()), ("max_size", StringType()),
        ("max_weight", DoubleType())),
    "transport_body_dim": _schema(
        ("transport_body_id", IntegerType()), ("name", StringType())),
    "date_dim": _schema(
        ("date_id", IntegerType()), ("full_date", DateType()), ("date_year", IntegerType()),
        ("date_month", IntegerType()), ("date_day", IntegerType()), ("day_of_week", IntegerType())),
}

COURIER_TABLES = ("courier_delivery_fact", "courier_dim", "location_dim", "parcel_dim")
PERIODIC_TABLES = ("delivery_periodic_fact", "department_dim", "location_dim", "parcel_type_dim",
                   "transport_body_dim", "date_dim")

# Dimensions whose row count does not grow with the data (a city list, a
# handful of parcel classes and vehicle bodies, an eight-year calendar).
FIXED_DIMENSIONS = ("location_dim", "parcel_type_dim", "transport_body_dim", "date_dim")

# A fixed dimension is broadcast only after its row count is checked against
# this bound; growing dimensions (couriers, parcels, departments) are left to
# the planner, which broadcasts them only under the size threshold and
# otherwise shuffles, with adaptive execution switching to a broadcast at run
# time when the measured side is small and splitting skewed join keys.
FIXED_ROW_LIMIT = 100_000


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one warehouse table stored as ``{root}/{name}.parquet`` (a file or a
    folder of part files), or else as a folder ``{root}/{name}``."""
    base = root.rstrip("/")
    reader = spark.read.schema(SCHEMAS[name])
    try:
        return reader.parquet(f"{base}/{name}.parquet")
    except AnalysisException:
        return reader.parquet(f"{base}/{name}")


@dataclass
class Warehouse:
    """Lazily read tables of one warehouse folder."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def dimension(self, name: str, *columns) -> DataFrame:
        """A dimension projected to ``columns``; broadcast when it is a fixed
        dimension whose row count (read from Parquet footers) is within bound."""
        df = self.table(name)
        if columns:
            df = df.select(*columns)
        if name in FIXED_DIMENSIONS and _bounded_rows(self.spark, self.root, name,
                                                      FIXED_ROW_LIMIT):
            return F.broadcast(df)
        return df


_ROW_COUNTS: dict[tuple[str, str], int] = {}


def _bounded_rows(spark: SparkSession, root: str, name: str, max_rows: int) -> bool:
    key = (root, name)
    if key not in _ROW_COUNTS:
        _ROW_COUNTS[key] = read_table(spark, root, name).limit(max_rows + 1).count()
    return _ROW_COUNTS[key] <= max_rows
