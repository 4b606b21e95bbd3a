"""Planning figures over months: couriers that stay, late handovers, vehicle
load per region, unusual department volumes, and how totals get revised.

Courier inputs are rows of the courier extract; periodic inputs are the stored
fact rows, of which each natural key counts through its current row: the one
loaded last, then the one with the larger id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelsight.functions.columns import exact_sum
from parcelsight.functions.sqltext import xsum
from parcelsight.sources.extracts import COURIER_DELIVERY_SQL

NATURAL_KEY = ["department_id", "parcel_type_id", "transport_body_type_id", "start_period_id"]

# Months of history an alert looks at, how many of them it needs, and how many
# standard deviations are unusual.
PAST_MONTHS = 12
LEAST_MONTHS = 6
ALERT_DEVIATIONS = 3

# Three plain numbers with * or x between them.
_NUMBER = r" *([0-9]+(?:\.[0-9]+)?) *"
VOLUME_PATTERN = rf"^{_NUMBER}[*xX]{_NUMBER}[*xX]{_NUMBER}\z"


def _month(date_id: str) -> Column:
    return F.expr(f"CAST({date_id} DIV 100 AS INT)")


def _month_number(month: str) -> Column:
    """Months since year 0 of a yyyymm month."""
    return F.expr(f"CAST({month} DIV 100 * 12 + {month} % 100 AS INT)")


def cohort_retention(cd: DataFrame) -> DataFrame:
    """Couriers of each starting month that are active in each later month.

    A courier's months are gathered in one set (at most one entry a month), so
    the deliveries are shuffled once, already reduced to (courier, month)."""
    months = (cd.where("issue_date_id IS NOT NULL AND courier_id IS NOT NULL")
              .select("courier_id", _month("issue_date_id").alias("month"))
              .groupBy("courier_id").agg(F.collect_set("month").alias("months")))
    active = (months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
              .groupBy("cohort_month", "month").agg(F.count("*").alias("active_couriers")))
    # All couriers of a cohort are active in its first month.
    size = F.max("active_couriers").over(Window.partitionBy("cohort_month"))
    return active.select(
        "cohort_month", (_month_number("month") - _month_number("cohort_month")).alias("months_since"),
        size.alias("cohort_size"), "active_couriers", (F.col("active_couriers") / size).alias("retention"))


def region_delay(cd: DataFrame) -> DataFrame:
    """Share of deliveries handed over after the day they were received."""
    received, issued = (F.try_to_date(F.col(c).cast("string"), "yyyyMMdd")
                        for c in ("recive_date_id", "issue_date_id"))
    return (cd.where("region_name IS NOT NULL AND issue_date_id IS NOT NULL")
            .groupBy("region_name", _month("issue_date_id").alias("month"))
            .agg(F.count("*").alias("deliveries"),
                 F.count_if(F.col("issue_date_id") > F.col("recive_date_id")).alias("delayed"),
                 F.avg(F.datediff(issued, received)).alias("avg_gap_days"))
            .select("region_name", "month", "deliveries", "delayed",
                    (F.col("delayed") / F.col("deliveries")).alias("delayed_share"), "avg_gap_days"))


def region_parcel_load(cd: DataFrame) -> DataFrame:
    """Known weight and volume of the parcels delivered per region and month,
    each delivery once."""
    once = (cd.where("region_name IS NOT NULL AND issue_date_id IS NOT NULL")
            .groupBy("courier_delivery_id")
            .agg(F.min(F.struct("region_name", _month("issue_date_id").alias("month"),
                                "parcel_weight", "parcel_size")).alias("d"))
            .select("d.*"))
    weight = F.when((F.col("parcel_weight") > 0) & (F.col("parcel_weight") < float("inf")), F.col("parcel_weight"))
    sides = [F.regexp_extract("parcel_size", VOLUME_PATTERN, i).try_cast("double") for i in (1, 2, 3)]
    measured = once.select("region_name", "month", weight.alias("weight"),
                           (sides[0] * sides[1] * sides[2]).alias("volume"))
    return measured.groupBy("region_name", "month").agg(
        F.count("*").alias("deliveries"),
        F.count("weight").alias("weighed"), exact_sum("weight").alias("total_weight"),
        F.count("volume").alias("measured"), exact_sum("volume").alias("total_volume"))


def _newest(value: str) -> Column:
    return F.coalesce(F.max_by(value, F.struct("loaded_at", "delivery_id")), F.lit(0))


def volume_alerts(facts: DataFrame) -> DataFrame:
    """Departments whose deliveries in a month depart from their own past year.

    Rows without a start date belong to no month and are left out."""
    per_month = (facts.where("start_period_id IS NOT NULL")
                 .groupBy(*NATURAL_KEY).agg(_newest("deliveries_count").alias("n"))
                 .groupBy("department_id", _month("start_period_id").alias("month"))
                 .agg(F.sum("n").alias("deliveries")))
    past = (Window.partitionBy("department_id").orderBy(_month_number("month"))
            .rangeBetween(-PAST_MONTHS, -1))
    n = F.col("deliveries")
    seen = per_month.select(
        "department_id", "month", "deliveries", F.count(n).over(past).cast("int").alias("past_months"),
        F.avg(n).over(past).alias("expected"), F.stddev_samp(n).over(past).alias("spread"),
        (F.min(n).over(past) < F.max(n).over(past)).alias("varies"))
    deviation = F.when((F.col("past_months") >= LEAST_MONTHS) & F.col("varies"),
                       (n - F.col("expected")) / F.col("spread"))
    return (seen.withColumn("deviation", deviation)
            .select("department_id", "month", "deliveries", "past_months", "expected", "deviation",
                    F.coalesce(F.abs("deviation") > ALERT_DEVIATIONS, F.lit(False)).alias("is_alert")))


def revision_history(facts: DataFrame) -> DataFrame:
    """Each period's total at the end of every month in which rows of it arrived.

    A key's newest row of a month replaces its newest of the months before, so
    only differences are summed."""
    loaded = F.date_format("loaded_at", "yyyyMM").cast("int")
    versions = (facts.where("start_period_id IS NOT NULL")
                .groupBy(*NATURAL_KEY, loaded.alias("loaded_month")).agg(_newest("deliveries_count").alias("n")))
    before = F.lag("n").over(Window.partitionBy(*NATURAL_KEY).orderBy("loaded_month"))
    changes = (versions.select(_month("start_period_id").alias("period"), "loaded_month",
                               (F.col("n") - F.coalesce(before, F.lit(0))).alias("change"),
                               before.isNull().cast("int").alias("new_key"))
               .groupBy("period", "loaded_month")
               .agg(F.sum("change").alias("revision"), F.sum("new_key").alias("new_keys")))
    so_far = Window.partitionBy("period").orderBy("loaded_month").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select("period", "loaded_month", F.sum("revision").over(so_far).alias("deliveries"),
                          F.sum("new_keys").over(so_far).alias("natural_keys"), "revision")


# ---------------------------------------------------------------------------
# Reference statements for the tests (DuckDB over the warehouse tables).

COHORT_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT courier_id, issue_date_id // 100 AS m FROM ({COURIER_DELIVERY_SQL})
           WHERE issue_date_id IS NOT NULL),
f AS (SELECT courier_id, min(m) AS c FROM a GROUP BY courier_id),
s AS (SELECT c, count(*) AS size FROM f GROUP BY c)
SELECT CAST(f.c AS INTEGER) AS cohort_month,
       CAST((m // 100 - f.c // 100) * 12 + m % 100 - f.c % 100 AS INTEGER) AS months_since,
       any_value(size) AS cohort_size, count(*) AS active_couriers, count(*) / any_value(size) AS retention
FROM a JOIN f USING (courier_id) JOIN s ON s.c = f.c GROUP BY f.c, m
"""

REGION_DELAY_SQL = f"""
SELECT region_name, CAST(issue_date_id // 100 AS INTEGER) AS month, count(*) AS deliveries,
       count(*) FILTER (issue_date_id > recive_date_id) AS delayed,
       count(*) FILTER (issue_date_id > recive_date_id) / count(*) AS delayed_share,
       avg(date_diff('day', try_strptime(CAST(recive_date_id AS VARCHAR), '%Y%m%d'),
                     try_strptime(CAST(issue_date_id AS VARCHAR), '%Y%m%d'))) AS avg_gap_days
FROM ({COURIER_DELIVERY_SQL}) WHERE region_name IS NOT NULL AND issue_date_id IS NOT NULL
GROUP BY region_name, issue_date_id // 100
"""

_SIDES = "string_split(replace(lower(parcel_size), 'x', '*'), '*')"
REGION_PARCEL_LOAD_SQL = f"""
WITH once AS (
  SELECT *, issue_date_id // 100 AS m FROM ({COURIER_DELIVERY_SQL})
  WHERE region_name IS NOT NULL AND issue_date_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY courier_delivery_id ORDER BY region_name NULLS FIRST, m NULLS FIRST,
                             parcel_weight NULLS FIRST, parcel_size NULLS FIRST) = 1),
v AS (SELECT region_name, m, CASE WHEN parcel_weight > 0 THEN parcel_weight END AS w,
             CASE WHEN len({_SIDES}) = 3 AND len(list_filter({_SIDES}, lambda s: regexp_full_match(s, ' *[0-9]+(\\.[0-9]+)? *'))) = 3
                  THEN CAST(trim({_SIDES}[1]) AS DOUBLE) * CAST(trim({_SIDES}[2]) AS DOUBLE)
                       * CAST(trim({_SIDES}[3]) AS DOUBLE) END AS vol FROM once)
SELECT region_name, CAST(m AS INTEGER) AS month, count(*) AS deliveries, count(w) AS weighed,
       {xsum('w')} AS total_weight, count(vol) AS measured, {xsum('vol')} AS total_volume
FROM v GROUP BY region_name, m
"""

VOLUME_ALERTS_SQL = """
WITH cur AS (
  SELECT * FROM delivery_periodic_fact WHERE start_period_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY department_id, parcel_type_id, transport_body_type_id, start_period_id
                             ORDER BY loaded_at DESC NULLS LAST, delivery_id DESC NULLS LAST) = 1),
d AS (SELECT department_id, start_period_id // 100 AS m, sum(coalesce(deliveries_count, 0)) AS n
      FROM cur GROUP BY department_id, start_period_id // 100),
p AS (SELECT d.department_id, d.m, any_value(d.n) AS n, count(o.n) AS k, avg(o.n) AS mean,
             CASE WHEN count(o.n) >= 6 AND min(o.n) < max(o.n) THEN stddev_samp(o.n) END AS sd
      FROM d LEFT JOIN d o ON d.department_id IS NOT DISTINCT FROM o.department_id
       AND (d.m // 100 - o.m // 100) * 12 + d.m % 100 - o.m % 100 BETWEEN 1 AND 12
      GROUP BY d.department_id, d.m)
SELECT department_id, CAST(m AS INTEGER) AS month, CAST(n AS BIGINT) AS deliveries, CAST(k AS INTEGER) AS past_months,
       mean AS expected, (n - mean) / sd AS deviation, coalesce(abs((n - mean) / sd) > 3, false) AS is_alert FROM p
"""

REVISION_HISTORY_SQL = """
WITH f AS (SELECT *, start_period_id // 100 AS p, year(loaded_at) * 100 + month(loaded_at) AS lm
           FROM delivery_periodic_fact WHERE start_period_id IS NOT NULL),
listed AS (SELECT DISTINCT p, lm FROM f),
cur AS (
  SELECT listed.p, listed.lm, coalesce(deliveries_count, 0) AS n FROM listed JOIN f ON f.p = listed.p AND f.lm <= listed.lm
  QUALIFY row_number() OVER (PARTITION BY listed.lm, department_id, parcel_type_id, transport_body_type_id, start_period_id
                             ORDER BY loaded_at DESC, delivery_id DESC) = 1),
t AS (SELECT p, lm, CAST(sum(n) AS BIGINT) AS d, count(*) AS k FROM cur GROUP BY p, lm)
SELECT CAST(p AS INTEGER) AS period, CAST(lm AS INTEGER) AS loaded_month, d AS deliveries, k AS natural_keys,
       d - lag(d, 1, 0) OVER (PARTITION BY p ORDER BY lm) AS revision FROM t
"""
