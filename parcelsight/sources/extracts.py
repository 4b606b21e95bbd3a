"""The two working tables every analysis starts from.

``courier_delivery`` (16 columns) joins each courier delivery to its courier,
location and parcel; ``delivery_periodic`` (25 columns) joins each periodic
row to its department, the department's location, parcel type, transport and
both period dates. Joins are inner: a null or unmatched reference drops the
row, repeated fact rows stay repeated, and values are kept as stored.

Fixed dimensions (cities, parcel classes, vehicle bodies, calendar) are
broadcast after a row-count check; growing ones (couriers, parcels,
departments) are broadcast by the planner only while under its size
threshold, else joined by shuffle with adaptive skew-join splitting (one
courier may carry a large share of all deliveries).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelsight.functions.columns import plain_number
from parcelsight.functions.measures import ROW_COUNTS, totals
from parcelsight.sources.warehouse import Warehouse

COURIER_DELIVERY_COLUMNS = [
    "courier_delivery_id", "courier_id", "courier_name", "courier_phone", "location_id",
    "city_name", "region_name", "country_name", "parcel_id", "parcel_description",
    "parcel_weight", "parcel_size", "delivery_time_minutes", "improvement_minutes",
    "recive_date_id", "issue_date_id",
]

DELIVERY_PERIODIC_COLUMNS = [
    "delivery_id", "department_id", "department_number", "department_address",
    "department_type", "department_city", "department_region", "department_country",
    "parcel_type_id", "parcel_type_name", "parcel_max_size", "parcel_max_weight",
    "transport_body_type_id", "transport_type_name", "start_period_id", "start_year",
    "start_month", "start_day", "end_period_id", "end_year", "end_month", "end_day",
    "deliveries_count", "processing_time_hours", "deliveries_share_percentage",
]


def courier_delivery(wh: Warehouse, size_as_number: bool = False) -> DataFrame:
    """Courier deliveries joined to courier, location and parcel (16 columns).

    With ``size_as_number`` the parcel size text is parsed to a number (plain
    decimal, else null) on the parcel dimension, once per parcel, before the
    join — instead of once per delivery afterwards.
    """
    fact = wh.table("courier_delivery_fact").select(
        "courier_delivery_id", "courier_id", "location_id", "parcel_id",
        F.col("delivery_duration").alias("delivery_time_minutes"),
        F.col("previous_delta_delivery_duration").alias("improvement_minutes"),
        "recive_date_id", "issue_date_id")
    courier = wh.dimension("courier_dim", "courier_id", "full_name", "phone")
    location = wh.dimension("location_dim", "location_id", "city_name", "region_name",
                            "country_name")
    parcel = wh.dimension("parcel_dim", "parcel_id", "description", "weight",
                          plain_number("size").alias("size") if size_as_number else "size")
    # Places come last, so that their names do not pass through the shuffles.
    joined = (fact.join(courier, "courier_id")
              .join(parcel, "parcel_id")
              .join(location, "location_id"))
    return joined.select(
        "courier_delivery_id", "courier_id",
        F.col("full_name").alias("courier_name"), F.col("phone").alias("courier_phone"),
        "location_id", "city_name", "region_name", "country_name", "parcel_id",
        F.col("description").alias("parcel_description"),
        F.col("weight").alias("parcel_weight"), F.col("size").alias("parcel_size"),
        "delivery_time_minutes", "improvement_minutes", "recive_date_id", "issue_date_id")


def _periodic_fact(wh: Warehouse) -> DataFrame:
    return wh.table("delivery_periodic_fact").select(
        "delivery_id", "department_id", "parcel_type_id", "transport_body_type_id",
        "start_period_id", "end_period_id", "deliveries_count",
        F.col("average_dwell_parcel_type").alias("processing_time_hours"),
        "deliveries_share_percentage")


def delivery_periodic(wh: Warehouse) -> DataFrame:
    """Periodic deliveries joined to department, location, parcel type, transport
    and the start and end dates (25 columns)."""
    # Fixed dimensions come last, so that their names do not pass through a shuffle.
    return _with_fixed_dimensions(wh, with_departments(wh, _periodic_fact(wh))).select(*DELIVERY_PERIODIC_COLUMNS)


def periodic_totals(wh: Warehouse) -> DataFrame:
    """The periodic extract with one row for each department, parcel type, transport
    and period, as :func:`parcelsight.functions.measures.totals` sums them up.

    The facts are summed before they meet the departments, so that a department with
    very many rows brings few to that join.
    """
    return with_departments(wh, _with_fixed_dimensions(wh, totals(_periodic_fact(wh)))).select(
        *DELIVERY_PERIODIC_COLUMNS, *ROW_COUNTS)


def periodic_without_departments(wh: Warehouse) -> DataFrame:
    """The periodic rows before they are joined to their departments."""
    return _with_fixed_dimensions(wh, _periodic_fact(wh))


def with_departments(wh: Warehouse, rows: DataFrame) -> DataFrame:
    """``rows`` joined to their department and its location."""
    department = wh.dimension("department_dim", "department_id",
                              F.col("number").alias("department_number"),
                              F.col("address").alias("department_address"),
                              "department_type", "department_location_id")
    location = wh.dimension("location_dim",
                            F.col("location_id").alias("department_location_id"),
                            F.col("city_name").alias("department_city"),
                            F.col("region_name").alias("department_region"),
                            F.col("country_name").alias("department_country"))
    return rows.join(department, "department_id").join(location, "department_location_id")


def _with_fixed_dimensions(wh: Warehouse, fact: DataFrame) -> DataFrame:
    parcel_type = wh.dimension("parcel_type_dim", "parcel_type_id",
                               F.col("name").alias("parcel_type_name"),
                               F.col("max_size").alias("parcel_max_size"),
                               F.col("max_weight").alias("parcel_max_weight"))
    transport = wh.dimension("transport_body_dim",
                             F.col("transport_body_id").alias("transport_body_type_id"),
                             F.col("name").alias("transport_type_name"))
    start = wh.dimension("date_dim", F.col("date_id").alias("start_period_id"),
                         F.col("date_year").alias("start_year"),
                         F.col("date_month").alias("start_month"),
                         F.col("date_day").alias("start_day"))
    end = wh.dimension("date_dim", F.col("date_id").alias("end_period_id"),
                       F.col("date_year").alias("end_year"),
                       F.col("date_month").alias("end_month"),
                       F.col("date_day").alias("end_day"))
    return (fact.join(parcel_type, "parcel_type_id")
            .join(transport, "transport_body_type_id")
            .join(start, "start_period_id")
            .join(end, "end_period_id"))


# The same two extracts as SQL over the warehouse tables, used by the tests to
# check the Spark jobs against an independent engine.
COURIER_DELIVERY_SQL = """
SELECT f.courier_delivery_id, f.courier_id, c.full_name AS courier_name, c.phone AS courier_phone,
       f.location_id, l.city_name, l.region_name, l.country_name, f.parcel_id,
       p.description AS parcel_description, p.weight AS parcel_weight, p.size AS parcel_size,
       f.delivery_duration AS delivery_time_minutes,
       f.previous_delta_delivery_duration AS improvement_minutes,
       f.recive_date_id, f.issue_date_id
FROM courier_delivery_fact f
JOIN courier_dim c ON f.courier_id = c.courier_id
JOIN location_dim l ON f.location_id = l.location_id
JOIN parcel_dim p ON f.parcel_id = p.parcel_id
"""

DELIVERY_PERIODIC_SQL = """
SELECT f.delivery_id, f.department_id, d.number AS department_number,
       d.address AS department_address, d.department_type,
       l.city_name AS department_city, l.region_name AS department_region,
       l.country_name AS department_country,
       f.parcel_type_id, pt.name AS parcel_type_name, pt.max_size AS parcel_max_size,
       pt.max_weight AS parcel_max_weight,
       f.transport_body_type_id, tb.name AS transport_type_name,
       f.start_period_id, sd.date_year AS start_year, sd.date_month AS start_month,
       sd.date_day AS start_day,
       f.end_period_id, ed.date_year AS end_year, ed.date_month AS end_month,
       ed.date_day AS end_day,
       f.deliveries_count, f.average_dwell_parcel_type AS processing_time_hours,
       f.deliveries_share_percentage
FROM delivery_periodic_fact f
JOIN department_dim d ON f.department_id = d.department_id
JOIN location_dim l ON d.department_location_id = l.location_id
JOIN parcel_type_dim pt ON f.parcel_type_id = pt.parcel_type_id
JOIN transport_body_dim tb ON f.transport_body_type_id = tb.transport_body_id
JOIN date_dim sd ON f.start_period_id = sd.date_id
JOIN date_dim ed ON f.end_period_id = ed.date_id
"""
