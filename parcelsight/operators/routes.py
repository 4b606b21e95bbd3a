"""Planning figures by day: parcels waiting in each region, and cities that the same
courier serves together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelsight.sources.extracts import COURIER_DELIVERY_SQL


def daily_backlog(cd: DataFrame, calendar: DataFrame) -> DataFrame:
    """Parcels received, handed over and still waiting per region and day, without gaps
    from the first receipt to the last handover.  ``calendar`` has (date_id, full_date);
    rows with other dates, or handed over before they were received, don't count.

    Each delivery becomes two changes, which are summed per region and day before
    anything is put in order."""
    day = lambda name: F.broadcast(calendar.select(F.col("date_id").alias(f"{name}_date_id"), F.col("full_date").alias(name)))
    once = (cd.where("region_name IS NOT NULL").join(day("recive"), "recive_date_id").join(day("issue"), "issue_date_id")
            .where("issue >= recive").select("courier_delivery_id", "region_name", "recive", "issue")
            .dropDuplicates(["courier_delivery_id"]))
    changes = F.array(F.struct(F.col("recive").alias("day"), F.lit(1).alias("received"), F.lit(0).alias("handed_over")),
                      F.struct(F.col("issue").alias("day"), F.lit(0).alias("received"), F.lit(1).alias("handed_over")))
    changed = (once.select("region_name", F.inline(changes)).groupBy("region_name", "day")
               .agg(F.sum("received").alias("received"), F.sum("handed_over").alias("handed_over")))
    days = changed.groupBy("region_name").agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    so_far = Window.partitionBy("region_name").orderBy("day")
    return (days.join(changed, ["region_name", "day"], "left").fillna(0, ["received", "handed_over"])
            .withColumn("waiting", F.sum(F.col("received") - F.col("handed_over")).over(so_far)))


def city_pairs(cd: DataFrame) -> DataFrame:
    """Pairs of locations that a courier serves on the same day: on how many courier-days,
    and their share of the days on which at least one of the two is served.

    A courier-day holds each location once, so the fixed list of locations bounds
    its pairs, and tasks sum equal pairs before they are shuffled."""
    days = (cd.where("issue_date_id IS NOT NULL").groupBy("courier_id", "issue_date_id")
            .agg(F.array_sort(F.collect_set("location_id")).alias("locations")))
    later = lambda a, i: F.transform(F.slice("locations", i + 2, F.size("locations")),
                                     lambda b: F.struct(a.alias("location_a"), b.alias("location_b")))
    shared = (days.select(F.inline(F.flatten(F.transform("locations", later))))
              .groupBy("location_a", "location_b").agg(F.count("*").alias("shared_days")))
    served = days.select(F.explode("locations").alias("location_id")).groupBy("location_id").agg(F.count("*").alias("days"))
    cities = cd.groupBy("location_id").agg(F.min("city_name").alias("city"))
    known = served.join(cities, "location_id")
    side = lambda s: F.broadcast(known.select(*[F.col(c).alias(f"{c.split('_')[0]}_{s}") for c in known.columns]))
    return (shared.join(side("a"), "location_a").join(side("b"), "location_b")
            .select("location_a", "location_b", "city_a", "city_b", "shared_days",
                    (F.col("shared_days") / (F.col("days_a") + F.col("days_b") - F.col("shared_days"))).alias("overlap")))


DAILY_BACKLOG_SQL = f"""
WITH once AS (
  SELECT DISTINCT courier_delivery_id, region_name, r.full_date AS recive, i.full_date AS issue
  FROM ({COURIER_DELIVERY_SQL}) cd JOIN date_dim r ON r.date_id = recive_date_id JOIN date_dim i ON i.date_id = issue_date_id
  WHERE region_name IS NOT NULL AND i.full_date >= r.full_date),
days AS (SELECT region_name, CAST(unnest(generate_series(min(recive), max(issue), INTERVAL 1 DAY)) AS DATE) AS day
         FROM once GROUP BY region_name),
came AS (SELECT region_name, recive AS day, count(*) AS received FROM once GROUP BY ALL),
went AS (SELECT region_name, issue AS day, count(*) AS handed_over FROM once GROUP BY ALL)
SELECT region_name, day, coalesce(received, 0) AS received, coalesce(handed_over, 0) AS handed_over,
       CAST(sum(coalesce(received, 0) - coalesce(handed_over, 0)) OVER (PARTITION BY region_name ORDER BY day) AS BIGINT) AS waiting
FROM days LEFT JOIN came USING (region_name, day) LEFT JOIN went USING (region_name, day)
"""

CITY_PAIRS_SQL = f"""
WITH served AS (
  SELECT DISTINCT courier_id, issue_date_id, location_id, city_name FROM ({COURIER_DELIVERY_SQL}) WHERE issue_date_id IS NOT NULL),
days AS (SELECT location_id, count(*) AS days FROM served GROUP BY location_id)
SELECT a.location_id AS location_a, b.location_id AS location_b, a.city_name AS city_a, b.city_name AS city_b,
       count(*) AS shared_days, count(*) / (any_value(x.days) + any_value(y.days) - count(*)) AS overlap
FROM served a JOIN served b ON a.courier_id = b.courier_id AND a.issue_date_id = b.issue_date_id AND a.location_id < b.location_id
JOIN days x ON x.location_id = a.location_id JOIN days y ON y.location_id = b.location_id
GROUP BY ALL
"""
