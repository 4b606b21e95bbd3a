"""Upkeep of the warehouse: an audit of the fact tables and cleaned master data.

Both runs store what they find beside the other results and return a summary.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelsight.sources.store import Store, new_stamp
from parcelsight.sources.warehouse import Warehouse

# For each fact table: its id, its references (check, column, dimension, key)
# and its other checks as conditions that a bad row meets.
AUDITS = {
    "courier_delivery_fact": (
        "courier_delivery_id",
        [("courier", "courier_id", "courier_dim", "courier_id"),
         ("location", "location_id", "location_dim", "location_id"),
         ("parcel", "parcel_id", "parcel_dim", "parcel_id")],
        {"duration": "delivery_duration IS NULL OR delivery_duration < 0",
         "dates": "issue_date_id < recive_date_id"}),
    "delivery_periodic_fact": (
        "delivery_id",
        [("department", "department_id", "department_dim", "department_id"),
         ("parcel_type", "parcel_type_id", "parcel_type_dim", "parcel_type_id"),
         ("transport", "transport_body_type_id", "transport_body_dim", "transport_body_id"),
         ("start_date", "start_period_id", "date_dim", "date_id"),
         ("end_date", "end_period_id", "date_dim", "date_id")],
        {"measures": "deliveries_count IS NULL OR average_dwell_parcel_type IS NULL"
                     " OR deliveries_share_percentage IS NULL",
         "dates": "end_period_id < start_period_id"}),
}


def _known(wh: Warehouse, dimension: str, key: str, name: str) -> DataFrame:
    """The distinct keys of a dimension, with a marker column.  For departments
    the marker tells whether their location is known too."""
    if dimension != "department_dim":
        return wh.dimension(dimension, F.col(key).alias(f"_{name}")).distinct().withColumn(f"_has_{name}", F.lit(True))
    places = wh.dimension("location_dim", "location_id").distinct().withColumn("_place", F.lit(True))
    return (wh.table(dimension).join(places, F.col("department_location_id") == F.col("location_id"), "left")
            .groupBy(F.col(key).alias(f"_{name}"))
            .agg(F.coalesce(F.bool_or("_place"), F.lit(False)).alias(f"_has_{name}")))


def audited(wh: Warehouse, table: str) -> DataFrame:
    """The rows of a fact table with ``failed``: a flag for each check."""
    row_id, references, conditions = AUDITS[table]
    rows, flags = wh.table(table), {}
    columns = rows.columns
    for name, column, dimension, key in references:
        rows = rows.join(_known(wh, dimension, key, name), F.col(column) == F.col(f"_{name}"), "left")
        flags[name] = F.col(f"_has_{name}").isNull()
        if dimension == "department_dim":
            flags["location"] = F.col(f"_has_{name}").eqNullSafe(F.lit(False))
    dropped = reduce(Column.__or__, flags.values())
    flags |= {name: F.coalesce(F.expr(condition), F.lit(False)) for name, condition in conditions.items()}
    return rows.select(*columns, F.struct(*(flag.alias(name) for name, flag in flags.items()),
                                          dropped.alias("dropped")).alias("failed"))


def quality_run(spark: SparkSession, root: str) -> DataFrame:
    """Audit both fact tables: rows checked and failing for each check.

    Rows that the extracts drop, because a reference is unknown, are written to a
    quarantine table with the names of the checks they failed.  Of rows with one
    id, each beyond the first counts as a repeat."""
    wh, summaries = Warehouse(spark, root), []
    for table, (row_id, _, _) in AUDITS.items():
        rows = audited(wh, table)
        checks = rows.schema["failed"].dataType.names
        names = F.filter(F.array(*(F.when(F.col(f"failed.{c}"), F.lit(c)) for c in checks if c != "dropped")),
                         lambda c: c.isNotNull())
        (rows.where("failed.dropped").withColumn("failed_checks", names).drop("failed")
         .write.parquet(f"{Store(spark, root).root}/quarantine/{table}/run_ts={new_stamp()}"))
        counts = rows.agg(F.count("*").alias("n"), *(F.count_if(F.col(f"failed.{c}")).alias(c) for c in checks))
        repeats = wh.table(table).groupBy(row_id).count().agg(
            F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("repeat"))
        # Both sides are a single row.
        lines = F.array(*(F.struct(F.lit(c).alias("check_name"), F.col("n").alias("rows_checked"),
                                   F.col(c).alias("rows_failing")) for c in [*checks, "repeat"]))
        summaries.append(counts.withColumn("_one", F.lit(1)).join(repeats.withColumn("_one", F.lit(1)), "_one")
                         .select(F.lit(table).alias("table_name"), F.inline(lines)))
    return summaries[0].unionByName(summaries[1])


def tidy_text(column: str) -> Column:
    """Single spaces inside, none at the ends; null if nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(column, r"[ \t\r\n]+", " ")), F.lit(""))


def office_number(column: str) -> Column:
    """'No. ' and the first digits without leading zeros, if there are any."""
    digits = F.regexp_replace(F.regexp_extract(column, "[0-9]+", 0), "^0+(?=[0-9])", "")
    return F.when(digits != "", F.concat(F.lit("No. "), digits)).otherwise(tidy_text(column))


CLEANED = {
    "courier_dim": ("courier_id", {"full_name": tidy_text}),
    "department_dim": ("department_id", {"number": office_number,
                                         "department_type": lambda column: F.initcap(tidy_text(column))}),
}


def cleaned(table: DataFrame, name: str) -> DataFrame:
    """A master table with its texts cleaned; all rows and other columns stay."""
    return table.withColumns({column: clean(column) for column, clean in CLEANED[name][1].items()})


def changed_values(table: DataFrame, name: str) -> DataFrame:
    """A row for each value of a master table that cleaning changes."""
    key, columns = CLEANED[name]
    values = F.array(*(F.struct(F.lit(column).alias("column_name"), F.col(column).alias("old_value"),
                                clean(column).alias("new_value")) for column, clean in columns.items()))
    return (table.select(F.lit(name).alias("table_name"), F.col(key).alias("id"), F.inline(values))
            .where("NOT old_value <=> new_value"))


def cleanup_run(spark: SparkSession, root: str) -> DataFrame:
    """Write cleaned courier and department tables; return every changed value."""
    wh, stamp, changes = Warehouse(spark, root), new_stamp(), []
    for name in CLEANED:
        cleaned(wh.table(name), name).write.parquet(f"{Store(spark, root).root}/cleaned/{name}/run_ts={stamp}")
        changes.append(changed_values(wh.table(name), name))
    return changes[0].unionByName(changes[1])


# ---------------------------------------------------------------------------
# Reference statement for the tests (DuckDB over the warehouse tables).

def _audit_sql(table: str) -> str:
    row_id, references, conditions = AUDITS[table]
    fails = {name: f"NOT coalesce({column} IN (SELECT {key} FROM {dimension}), false)"
             for name, column, dimension, key in references}
    if table == "delivery_periodic_fact":
        fails["location"] = ("department_id IN (SELECT department_id FROM department_dim) AND department_id NOT IN"
                             " (SELECT department_id FROM department_dim JOIN location_dim"
                             " ON department_location_id = location_id WHERE department_id IS NOT NULL)")
    dropped = " OR ".join(f"({fail})" for fail in fails.values())
    counts = [f"SELECT '{table}' AS table_name, '{name}' AS check_name, count(*) AS rows_checked,"
              f" count(*) FILTER ({fail}) AS rows_failing FROM {table}"
              for name, fail in (fails | conditions | {"dropped": dropped}).items()]
    repeats = (f"SELECT '{table}', 'repeat', CAST(coalesce(sum(n), 0) AS BIGINT), CAST(coalesce(sum(n - 1), 0) AS BIGINT)"
               f" FROM (SELECT count(*) AS n FROM {table} GROUP BY {row_id})")
    return " UNION ALL ".join([*counts, repeats])


QUALITY_SQL = " UNION ALL ".join(map(_audit_sql, AUDITS))
