"""Small builders for the reference SQL kept beside each job.

Every job that plain SQL can state also carries that statement (for DuckDB,
over the warehouse tables registered as views under their own names). The
tests run both and compare. These helpers keep the shared pieces — the two
extracts, the prepared periodic rows, half-to-even rounding, number parsing —
identical across statements.
"""

from __future__ import annotations

from parcelsight.sources.extracts import COURIER_DELIVERY_SQL, DELIVERY_PERIODIC_SQL


def r2(expr: str) -> str:
    """Half-to-even rounding to two decimals on ``x * 100``."""
    return f"(round_even(({expr}) * 100, 0) / 100)"


def plain_number(expr: str) -> str:
    """Text → double when it is a plain decimal number, else NULL."""
    return (f"(CASE WHEN regexp_full_match(CAST({expr} AS VARCHAR), "
            f"' *[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+) *') "
            f"THEN CAST(trim(CAST({expr} AS VARCHAR)) AS DOUBLE) END)")


# Courier deliveries with the loose numbers coerced and nulls as zero.
COURIER_NUMERIC_SQL = f"""
SELECT courier_delivery_id, courier_id, courier_name, courier_phone, location_id,
       city_name, region_name, country_name, parcel_id, parcel_description,
       coalesce(CAST(parcel_weight AS DOUBLE), 0) AS parcel_weight,
       coalesce({plain_number('parcel_size')}, 0) AS parcel_size,
       coalesce(CAST(delivery_time_minutes AS DOUBLE), 0) AS delivery_time_minutes,
       coalesce(CAST(improvement_minutes AS DOUBLE), 0) AS improvement_minutes,
       recive_date_id, issue_date_id
FROM ({COURIER_DELIVERY_SQL}) cd_raw
"""

# Periodic rows with period key, inclusive length and zero-filled measures.
PERIODIC_PREPARED_SQL = f"""
SELECT dp.*,
       printf('%04d-%02d', start_year, start_month) AS period,
       CAST(coalesce(
           date_diff('day',
                     try_strptime(printf('%04d-%02d-%02d', start_year, start_month, start_day), '%Y-%m-%d'),
                     try_strptime(printf('%04d-%02d-%02d', end_year, end_month, end_day), '%Y-%m-%d')) + 1,
           30) AS INTEGER) AS period_duration_days,
       coalesce(deliveries_count, 0) AS deliveries_count_z,
       coalesce(processing_time_hours, 0) AS processing_time_hours_z,
       coalesce(deliveries_share_percentage, 0) AS deliveries_share_percentage_z
FROM ({DELIVERY_PERIODIC_SQL}) dp
"""


def with_cd(body: str) -> str:
    """A statement over ``cd``: the courier extract with numbers coerced."""
    return f"WITH cd AS ({COURIER_NUMERIC_SQL}),\ncd_raw AS ({COURIER_DELIVERY_SQL})\n{body}"


def with_dp(body: str) -> str:
    """A statement over ``dp`` (as extracted) and ``dpz`` (prepared, nulls as 0)."""
    return (f"WITH dp AS ({DELIVERY_PERIODIC_SQL}),\n"
            f"dpp AS ({PERIODIC_PREPARED_SQL}),\n"
            "dpz AS (SELECT * EXCLUDE (deliveries_count, processing_time_hours, "
            "deliveries_share_percentage, deliveries_count_z, processing_time_hours_z, "
            "deliveries_share_percentage_z), deliveries_count_z AS deliveries_count, "
            "processing_time_hours_z AS processing_time_hours, "
            "deliveries_share_percentage_z AS deliveries_share_percentage FROM dpp)\n"
            f"{body}")


def xsum(expr: str) -> str:
    """Exact (decimal) sum of a fractional column, as a double."""
    return f"CAST(sum(TRY_CAST({expr} AS DECIMAL(38,10))) AS DOUBLE)"


def xavg(expr: str) -> str:
    """Exact (decimal) mean of a fractional column, as a double."""
    d = f"TRY_CAST({expr} AS DECIMAL(38,10))"
    return f"(CASE WHEN count({d}) > 0 THEN CAST(sum({d}) AS DOUBLE) / count({d}) END)"
