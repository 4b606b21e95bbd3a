"""Header-CSV exchange of the courier extract.

Writes the extract as RFC-4180 style CSV (fields with commas, quotes or line
breaks quoted, quotes doubled, blanks kept) and reads it back with a fixed
schema, never an inferred one. Loose numeric columns are read as text and
coerced: a plain decimal number becomes a double, anything else null. Empty
texts read as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from parcelsight.functions.columns import plain_number

LOOSE_NUMERIC = ["parcel_weight", "parcel_size", "delivery_time_minutes", "improvement_minutes"]
ID_COLUMNS = ["courier_delivery_id", "courier_id", "location_id", "parcel_id",
              "recive_date_id", "issue_date_id"]

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_schema(columns: list[str]) -> StructType:
    return StructType([StructField(c, LongType() if c in ID_COLUMNS else StringType(), True)
                       for c in columns])


def write_csv(cd: DataFrame, path: str) -> None:
    """Write the extract as gzipped header CSV; doubles as plain decimals (no exponent)."""
    out = cd.select(*[F.col(c).try_cast("decimal(38,10)").cast("string").alias(c)
                      if dict(cd.dtypes)[c] in ("double", "float") else F.col(c)
                      for c in cd.columns])
    out.write.options(**CSV_OPTIONS, compression="gzip").mode("errorifexists").csv(path)


def read_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    raw = spark.read.options(**CSV_OPTIONS).schema(read_schema(columns)).csv(path)
    cols = []
    for c in columns:
        if c in LOOSE_NUMERIC:
            cols.append(plain_number(c).alias(c))
        elif c in ID_COLUMNS:
            cols.append(F.col(c))
        else:
            cols.append(F.when(F.col(c) != "", F.col(c)).alias(c))
    return raw.select(*cols)


# Reference statement for the tests: the courier extract as the CSV round trip
# returns it (DuckDB over the warehouse tables).
def _csv_sql() -> str:
    from parcelsight.functions.sqltext import plain_number
    from parcelsight.sources.extracts import COURIER_DELIVERY_SQL
    text = ["courier_name", "courier_phone", "city_name", "region_name", "country_name",
            "parcel_description"]
    cols = []
    for c in ["courier_delivery_id", "courier_id", "courier_name", "courier_phone", "location_id",
              "city_name", "region_name", "country_name", "parcel_id", "parcel_description",
              "parcel_weight", "parcel_size", "delivery_time_minutes", "improvement_minutes",
              "recive_date_id", "issue_date_id"]:
        if c in text:
            cols.append(f"nullif({c}, '') AS {c}")
        elif c == "parcel_size":
            cols.append(f"{plain_number(c)} AS {c}")
        elif c in LOOSE_NUMERIC:
            cols.append(f"CAST({c} AS DOUBLE) AS {c}")
        else:
            cols.append(f"CAST({c} AS BIGINT) AS {c}")
    return f"SELECT {', '.join(cols)} FROM ({COURIER_DELIVERY_SQL})"


CSV_EXTRACT_COERCED_SQL = _csv_sql()
