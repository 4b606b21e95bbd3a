"""Number codes for text columns, so that a model can take them as inputs.

A column's codes follow the order of its training labels.  They are kept in a table
and joined, since offices and addresses grow with the warehouse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The text columns of periodic rows, by the key that determines them.
TEXT_COLUMNS = {
    "department_id": ["department_number", "department_address", "department_type", "department_city",
                      "department_region", "department_country"],
    "parcel_type_id": ["parcel_type_name", "parcel_max_size"],
    "transport_body_type_id": ["transport_type_name"],
}
ALL_TEXT_COLUMNS = [c for columns in TEXT_COLUMNS.values() for c in columns]

# The label of a missing text, and the code of labels that training never saw.
MISSING = "nan"
UNSEEN_CODE = 0


def _label(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(MISSING))


def label_counts(rows: DataFrame, is_new: Column) -> DataFrame:
    """(column_name, label, training_rows, new_rows) for every label in the text columns."""
    # Rows are first counted per office, parcel type and transport, so that only these
    # combinations are spread over the nine columns.
    combined = rows.groupBy(*TEXT_COLUMNS, *ALL_TEXT_COLUMNS).agg(
        F.count_if(~is_new).alias("training_rows"), F.count_if(is_new).alias("new_rows"))
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), _label(c).alias("label")) for c in ALL_TEXT_COLUMNS])
    return (combined.select(F.inline(pairs), "training_rows", "new_rows").groupBy("column_name", "label")
            .agg(F.sum("training_rows").alias("training_rows"), F.sum("new_rows").alias("new_rows")))


def with_codes(counts: DataFrame) -> DataFrame:
    """``counts`` with each label's ``code``: the number of training labels of its
    column before it in code-point order; labels without training rows get 0.

    Labels are sorted in ranges and numbered within each, so that no task holds a
    whole column.
    """
    known = (counts.where("training_rows > 0").repartitionByRange("column_name", "label")
             .withColumn("part", F.spark_partition_id()).checkpoint())
    sizes = known.groupBy("column_name", "part").agg(F.count("*").alias("size"))
    before = Window.partitionBy("column_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("column_name", "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("column_name", "part").orderBy("label"))
    codes = known.withColumn("place", place).join(starts, ["column_name", "part"]).select(
        "column_name", "label", "training_rows", "new_rows", (F.col("start") + F.col("place") - 1).cast("int").alias("code"))
    unseen = counts.where("training_rows = 0").withColumn("code", F.lit(UNSEEN_CODE))
    return codes.unionByName(unseen)


def encoded(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """``rows`` with every text column replaced by its label's code, as a double.

    Labels are looked up once per office, parcel type and transport, whose codes are
    then joined to the rows.
    """
    for key, columns in TEXT_COLUMNS.items():
        looked_up = rows.select(key, *columns).distinct()
        for column in columns:
            of_column = codes.where(F.col("column_name") == column).select(F.col("label").alias("_label"), F.col("code").alias("_code"))
            looked_up = (looked_up.join(of_column, _label(column) == F.col("_label"), "left")
                         .withColumn(column, F.coalesce("_code", F.lit(UNSEEN_CODE)).cast("double")).drop("_label", "_code"))
        rows = rows.drop(*columns).join(looked_up, key)
    return rows


TEXT_LABELS_SQL = """
WITH dp AS (
  SELECT d.number AS department_number, d.address AS department_address, d.department_type,
         l.city_name AS department_city, l.region_name AS department_region, l.country_name AS department_country,
         pt.name AS parcel_type_name, pt.max_size AS parcel_max_size, tb.name AS transport_type_name,
         sd.date_year AS start_year
  FROM delivery_periodic_fact f
  JOIN department_dim d ON f.department_id = d.department_id
  JOIN location_dim l ON d.department_location_id = l.location_id
  JOIN parcel_type_dim pt ON f.parcel_type_id = pt.parcel_type_id
  JOIN transport_body_dim tb ON f.transport_body_type_id = tb.transport_body_id
  JOIN date_dim sd ON f.start_period_id = sd.date_id
  JOIN date_dim ed ON f.end_period_id = ed.date_id
  WHERE f.deliveries_count IS NOT NULL),
marked AS (SELECT *, start_year = (SELECT max(start_year) FROM dp) AS is_new FROM dp),
long AS (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, coalesce({c}, '{MISSING}') AS label, is_new FROM marked" for c in ALL_TEXT_COLUMNS) + """),
counts AS (
  SELECT column_name, label, count(*) FILTER (NOT is_new) AS training_rows, count(*) FILTER (is_new) AS new_rows
  FROM long GROUP BY column_name, label)
SELECT column_name, label,
       CASE WHEN training_rows = 0 THEN 0 ELSE CAST(row_number() OVER (
         PARTITION BY column_name, training_rows > 0 ORDER BY label COLLATE "binary") - 1 AS INTEGER) END AS code,
       training_rows > 0 AS is_known, training_rows, new_rows
FROM counts WHERE EXISTS (SELECT 1 FROM marked WHERE NOT is_new)
"""
