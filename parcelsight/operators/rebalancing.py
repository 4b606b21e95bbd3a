"""How many deliveries busy departments should hand to less busy ones of their kind in
the same city."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelsight.operators.planning import NATURAL_KEY

GROUP = ["month", "department_location_id", "department_type"]


def monthly_loads(facts: DataFrame) -> DataFrame:
    """(department_id, month, load): deliveries of the current rows, null or negative as 0."""
    newest = F.max_by("deliveries_count", F.struct("loaded_at", "delivery_id"))
    return (facts.groupBy(*NATURAL_KEY).agg(F.greatest(F.coalesce(newest, F.lit(0)), F.lit(0)).alias("load"))
            .groupBy("department_id", F.expr("CAST(start_period_id DIV 100 AS INT)").alias("month"))
            .agg(F.sum("load").alias("load")))


def moves(loads: DataFrame, departments: DataFrame) -> DataFrame:
    """Deliveries to hand over per month and pair of departments, so that the departments
    of one location and type share their load evenly.

    Surplus and missing deliveries are numbered in the order of departments.  Every
    number at which a surplus or a gap ends closes one move, so that no department is
    compared with all others."""
    group = Window.partitionBy(*GROUP)
    ordered = group.orderBy("department_id")
    rows = loads.join(departments.select("department_id", "department_location_id", "department_type"), "department_id")
    total, count = F.sum("load").over(group), F.count("*").over(group)
    target = F.floor(total / count) + (F.row_number().over(ordered) <= total % count).cast("int")
    over = rows.withColumn("over", F.col("load") - target).where("over <> 0")
    is_surplus = F.col("over") > 0
    ends = over.select(
        *GROUP, F.when(is_surplus, F.col("department_id")).alias("giver"), F.when(~is_surplus, F.col("department_id")).alias("taker"),
        F.sum(F.abs("over")).over(Window.partitionBy(*GROUP, is_surplus).orderBy("department_id")).alias("end"))
    ends = ends.groupBy(*GROUP, "end").agg(F.max("giver").alias("giver"), F.max("taker").alias("taker"))
    by_end = group.orderBy("end")
    onwards = by_end.rowsBetween(0, Window.unboundedFollowing)
    return ends.select(
        "month", F.first("giver", ignorenulls=True).over(onwards).alias("from_department_id"),
        F.first("taker", ignorenulls=True).over(onwards).alias("to_department_id"),
        (F.col("end") - F.coalesce(F.lag("end").over(by_end), F.lit(0))).alias("deliveries"))
