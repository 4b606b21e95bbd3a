"""End-to-end runs: extract snapshots, analyses, data-science components,
report tables and the full cycle.

Each run reads the newest committed snapshot of its inputs (a materialised
table, so lineage stops there), shares it between its result tables, stores
every result under one run stamp and
returns a small summary table. A failing result or component is recorded and
the others still run.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelsight.operators import (courier, department, efficiency, isolation, periodic,
                                   processing, reports, series, transport)
from parcelsight.plans import forecasting
from parcelsight.sources import extracts
from parcelsight.sources.result_files import read_result_files, write_result_file
from parcelsight.sources.store import EmptyExtractError, Store, new_stamp, stored_copy
from parcelsight.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

COURIER_EXTRACT = "courier_delivery"
PERIODIC_EXTRACT = "delivery_periodic"
EXPECTED_COLUMNS = {COURIER_EXTRACT: len(extracts.COURIER_DELIVERY_COLUMNS),
                    PERIODIC_EXTRACT: len(extracts.DELIVERY_PERIODIC_COLUMNS)}

Results = dict[str, Callable[[DataFrame], DataFrame]]


def _courier_results() -> Results:
    return {
        "courier_performance": courier.courier_performance,
        "courier_top_performers": courier.top_performers,
        "courier_by_region": courier.by_region,
        "courier_by_city": courier.by_city,
        "courier_general_stats": courier.general_stats,
    }


def _department_results() -> Results:
    return {
        "dept_period_workload": department.period_workload,
        "dept_trends": department.trends,
        "dept_period_summary": department.period_summary,
        "dept_top_busy": department.top_busy,
        "dept_type_by_period": department.type_by_period,
        "dept_region_by_period": department.region_by_period,
        "dept_period_comparison": department.period_comparison,
        "dept_city_by_period": department.city_by_period,
        "dept_general_stats": department.general_stats,
    }


def _processing_results() -> Results:
    return {
        "proc_period_parcel": processing.period_parcel,
        "proc_trends": processing.trends,
        "proc_period_comparison": processing.period_comparison,
        "proc_complex_parcels": processing.complex_parcels,
        "proc_dept_efficiency": processing.dept_efficiency,
        "proc_efficient_depts": processing.efficient_depts,
        "proc_region_by_period": processing.region_by_period,
        "proc_period_changes": processing.period_changes,
        "proc_general_stats": processing.general_stats,
    }


def _transport_results() -> Results:
    return {
        "transport_period_usage": transport.period_usage,
        "transport_trends": transport.trends,
        "transport_efficiency": transport.efficiency,
        "transport_efficient_by_period": transport.efficient_by_period,
        "transport_parcel_by_period": transport.parcel_by_period,
        "transport_region_by_period": transport.region_by_period,
        "transport_dept_by_period": transport.dept_by_period,
        "transport_changes": transport.changes,
        "transport_most_used": transport.most_used,
        "transport_general_stats": transport.general_stats,
    }


# Results that are built from another one instead of the prepared rows.
BUILT_FROM = {
    "courier_top_performers": "courier_performance", "dept_top_busy": "dept_period_workload",
    "dept_period_comparison": "dept_period_summary", "proc_complex_parcels": "proc_period_parcel",
    "proc_efficient_depts": "proc_dept_efficiency", "proc_period_changes": "proc_period_comparison",
    "transport_efficient_by_period": "transport_efficiency", "transport_most_used": "transport_period_usage",
}

# (analysis name, analysis_type tag, extract it reads, prepare the periodic rows?, results)
ANALYSES = [
    ("courier", "courier_performance", COURIER_EXTRACT, False, _courier_results),
    ("department", "department_workload", PERIODIC_EXTRACT, True, _department_results),
    ("processing_time", "processing_time", PERIODIC_EXTRACT, True, _processing_results),
    ("transport", "transport_usage", PERIODIC_EXTRACT, True, _transport_results),
]

RUN_SCHEMA = "result string, analysis_type string, rows bigint"


# --- extracts -------------------------------------------------------------------

def extract(spark: SparkSession, root: str, name: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return (extracts.courier_delivery(wh) if name == COURIER_EXTRACT
            else extracts.delivery_periodic(wh))


def write_extract(spark: SparkSession, root: str, name: str, stamp: str | None = None) -> str:
    """Build one extract and publish it as a new snapshot (refused when empty)."""
    return Store(spark, root).write_snapshot(name, extract(spark, root, name), stamp)


def newest_extract(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The newest committed snapshot of an extract; one is written if none exists."""
    store = Store(spark, root)
    df = store.latest_snapshot(name)
    if df is None:
        try:
            write_extract(spark, root, name)
        except EmptyExtractError:
            return None
        df = store.latest_snapshot(name)
    return df


def validate_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Per extract: records and columns of its newest snapshot, and whether that
    is complete. A missing snapshot has no records and is not valid."""
    store, rows = Store(spark, root), []
    for name, expected in EXPECTED_COLUMNS.items():
        snapshot = store.latest_snapshot(name)
        records = 0 if snapshot is None else snapshot.count()
        columns = expected if snapshot is None else len(snapshot.columns)
        rows.append((name, records, columns, records > 0 and columns == expected))
    return spark.createDataFrame(rows, "extract string, records bigint, columns int, is_valid boolean")


# --- analyses -------------------------------------------------------------------

def _run_results(store: Store, analysis_type: str, source: DataFrame, results: Results,
                 stamp: str) -> list[tuple[str, str, int | None]]:
    """Store every result; one that is built from another reads the stored one."""
    out = []
    for name, build in results.items():
        try:
            base = BUILT_FROM.get(name)
            rows = store.write_result(name, analysis_type, build(
                source if base is None else store.result(base, stamp)), stamp)
            out.append((name, analysis_type, rows))
        except Exception:
            log.exception("result %s failed", name)
            out.append((name, analysis_type, None))
    return out


def _prepared_source(spark: SparkSession, root: str, source_name: str) -> DataFrame | None:
    """The newest snapshot of an extract, ready for its analyses; None when there is
    no input.

    Many results read the periodic rows, so these are prepared and stored once, without
    the columns that none of them reads.  Courier rows are read off the snapshot: each
    result converts the few numbers that it needs, which costs less than a copy.
    """
    source = newest_extract(spark, root, source_name)
    if source is None or source.isEmpty():
        return None
    if source_name == COURIER_EXTRACT:
        return source
    return stored_copy(periodic.prepare(source.drop("department_address", "department_country")), f"prepared-{source_name}")


def run_analyses(spark: SparkSession, root: str, names: list[str],
                 stamp: str | None = None) -> dict[str, list[tuple[str, str, int | None]]]:
    """Run the named analyses; each extract is read and prepared once and
    shared by every analysis that reads it. One entry per result table."""
    stamp = stamp or new_stamp()
    store = Store(spark, root)
    out: dict[str, list[tuple[str, str, int | None]]] = {}
    for source_name in (COURIER_EXTRACT, PERIODIC_EXTRACT):
        wanted = [a for a in ANALYSES if a[0] in names and a[2] == source_name]
        if not wanted:
            continue
        source = _prepared_source(spark, root, source_name)
        for name, tag, _, _, results in wanted:
            out[name] = [] if source is None else _run_results(store, tag, source, results(),
                                                               stamp)
    return out


def analysis_run(spark: SparkSession, root: str, analysis: str) -> DataFrame:
    done = run_analyses(spark, root, [analysis])[analysis]
    return spark.createDataFrame([r for r in done if r[2] is not None], RUN_SCHEMA)


def run_all_analyses(spark: SparkSession, root: str, stamp: str | None = None) -> DataFrame:
    """The four analyses on shared inputs; a failing result or analysis is
    recorded and the others still run."""
    names = [a[0] for a in ANALYSES]
    stamp = stamp or new_stamp()
    try:
        done = run_analyses(spark, root, names, stamp)
    except Exception:
        log.exception("analyses failed")
        done = {}
    summary = []
    for name in names:
        results = done.get(name, [])
        stored = [r for r in results if r[2] is not None]
        summary.append((name, bool(results) and len(stored) == len(results), len(stored),
                        sum(r[2] for r in stored)))
    table = spark.createDataFrame(
        summary, "analysis string, succeeded boolean, results bigint, rows bigint")
    try:
        Store(spark, root).write_result("analyses_run_summary", "run_summary", table, stamp)
    except Exception:
        log.exception("run summary not stored")
    return table


# --- data science -----------------------------------------------------------------

def _science_results(dp: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """Builders of the efficiency results over one periodic snapshot.

    Each builder constructs its own plan when called, so a failure while
    building one (some steps evaluate a one-row statistic eagerly) stays
    within that component.
    """
    @cache
    def performance() -> DataFrame:
        return stored_copy(efficiency.dept_performance(dp), "department-performance")

    @cache
    def transport_types() -> DataFrame:
        return stored_copy(efficiency.transport_efficiency(dp), "transport-efficiency")

    @cache
    def seasons() -> DataFrame:
        return stored_copy(efficiency.seasonal(dp), "seasons")

    def category() -> DataFrame:
        return efficiency.dept_category(performance())

    return {
        "eff_dept_category": lambda: category().select(
            *efficiency.DEPT_KEYS, "efficiency_score", "performance_category"),
        "eff_dept_anomaly": lambda: isolation.isolation_forest(
            efficiency.dept_standardized(performance()),
            efficiency.DEPT_KEYS,
            ["z_avg_deliveries", "z_avg_processing_time", "z_avg_market_share"]),
        "eff_transport": transport_types,
        "eff_monthly": lambda: efficiency.monthly(dp),
        "eff_seasonal": seasons,
        "eff_recommendations": lambda: efficiency.recommendations(category(), transport_types(), seasons()),
    }


def efficiency_run(spark: SparkSession, root: str, stamp: str | None = None) -> DataFrame:
    """Efficiency components on the newest periodic snapshot, failures isolated."""
    stamp = stamp or new_stamp()
    store = Store(spark, root)
    dp = newest_extract(spark, root, PERIODIC_EXTRACT)
    rows = []
    if dp is not None:
        for name, build in _science_results(dp).items():
            try:
                rows.append((name, store.write_result(name, "efficiency", build(), stamp), True))
            except Exception:
                log.exception("component %s failed", name)
                rows.append((name, None, False))
    table = spark.createDataFrame(rows, "result string, rows bigint, succeeded boolean")
    try:
        store.write_result("efficiency_run_summary", "run_summary", table, stamp)
    except Exception:
        log.exception("run summary not stored")
    return table


SCIENCE_COMPONENTS = {
    "department_efficiency": ["eff_dept_category", "eff_dept_anomaly"],
    "transport_efficiency": ["eff_transport"],
    "seasonal": ["eff_monthly", "eff_seasonal"],
    "recommendations": ["eff_recommendations"],
}


def run_all_science(spark: SparkSession, root: str, as_of: dt.date,
                    stamp: str | None = None) -> DataFrame:
    """Run the six data-science components; one row each, failures isolated.

    The success ratio of the run is committed with the stamp as well.
    """
    stamp = stamp or new_stamp()
    store = Store(spark, root)
    rows = []
    dp = newest_extract(spark, root, PERIODIC_EXTRACT)
    built = _science_results(dp) if dp is not None else {}
    for component, names in SCIENCE_COMPONENTS.items():
        try:
            if not built:
                raise EmptyExtractError("no periodic snapshot")
            total = sum(store.write_result(n, "efficiency", built[n](), stamp) for n in names)
            rows.append((component, True, total))
        except Exception:
            log.exception("component %s failed", component)
            rows.append((component, False, None))
    for component, action in [
            ("forecast_training", lambda: forecasting.train(spark, root)[1]),
            ("forecast", lambda: forecasting.next_month_run(spark, root, as_of))]:
        try:
            result = action()
            store.write_result(component, "forecast", result, stamp)
            rows.append((component, True, result.count()))
        except Exception:
            log.exception("component %s failed", component)
            rows.append((component, False, None))
    ok = sum(1 for r in rows if r[1])
    summary = spark.createDataFrame([(ok / len(rows),)], "success_ratio double")
    store.write_result("science_run_summary", "science", summary, stamp)
    return spark.createDataFrame(rows, "component string, succeeded boolean, rows bigint")


# --- reports ----------------------------------------------------------------------

REPORT_INPUTS = {
    "report_executive_kpis": (["courier_general_stats", "dept_general_stats",
                               "proc_general_stats", "transport_general_stats"],
                              reports.executive_kpis),
    "report_executive_top": (["courier_top_performers", "transport_most_used"],
                             reports.executive_top),
    "report_alerts": (["proc_general_stats", "courier_top_performers"], reports.alerts),
    "report_courier_regions": (["courier_by_region"], reports.courier_regions),
    "report_detailed_periods": (["dept_period_summary", "dept_top_busy", "proc_period_changes"],
                                reports.detailed_periods),
    "report_transport_usage": (["transport_period_usage"], reports.transport_usage),
    "report_transport_efficiency": (["transport_efficiency"], reports.transport_efficiency),
    "report_performance": (["courier_general_stats", "dept_general_stats",
                            "transport_general_stats", "dept_trends"], reports.performance),
    "report_comparison": (["dept_period_summary", "proc_period_comparison"],
                          reports.comparison),
}


def report_build(spark: SparkSession, root: str, stamp: str | None = None) -> DataFrame:
    """Build every report table from the newest stored analysis results."""
    stamp = stamp or new_stamp()
    store = Store(spark, root)
    rows = []
    for name, (inputs, build) in REPORT_INPUTS.items():
        try:
            tables = [store.latest_result(n) for n in inputs]
            if any(t is None for t in tables):
                raise LookupError(f"{name}: a stored analysis result is missing")
            rows.append((name, store.write_result(name, "report", build(*tables), stamp)))
        except Exception:
            log.exception("report %s failed", name)
            rows.append((name, None))
    return spark.createDataFrame(rows, "result string, rows bigint")


def series_from_store(spark: SparkSession, root: str) -> DataFrame:
    """The direct chart series, read off the newest stored results."""
    store = Store(spark, root)
    names = ["courier_top_performers", "courier_by_region", "dept_period_summary",
             "proc_period_comparison", "proc_period_changes", "dept_period_comparison",
             "transport_trends", "transport_efficiency", "transport_changes", "dept_top_busy",
             "transport_most_used", "proc_efficient_depts"]
    return series.direct({n: store.latest_result(n) for n in names})


# --- full cycle ---------------------------------------------------------------------

STAGES = ["extract", "analyses", "science", "reports"]


def full_cycle(spark: SparkSession, root: str, as_of: dt.date,
               resume: bool = True) -> DataFrame:
    """Extract → analyses → data science → reports, one row per stage.

    Completed stages are committed under the cycle's stamp; with ``resume`` a
    cycle that stopped part-way continues from its first unfinished stage.
    A stage fails when the one before it produced nothing it needs, and every
    later stage then reports failure.
    """
    store = Store(spark, root)
    commits = store.commits().where(F.col("kind") == "stage")
    done: dict[str, int] = {}
    cycle = None
    if resume:
        open_cycles = (commits.groupBy("analysis_type")
                       .agg(F.count_distinct("name").alias("n"))
                       .where(F.col("n") < len(STAGES))
                       .orderBy(F.col("analysis_type").desc()).limit(1).collect())
        if open_cycles:
            cycle = open_cycles[0]["analysis_type"]
            done = {r["name"]: r["rows"] for r in
                    commits.where(F.col("analysis_type") == cycle).collect()}
    cycle = cycle or new_stamp()

    def extract_stage() -> int:
        total = 0
        for name in (COURIER_EXTRACT, PERIODIC_EXTRACT):
            write_extract(spark, root, name)
        for name in (COURIER_EXTRACT, PERIODIC_EXTRACT):
            total += store.latest_snapshot(name).count()
        return total

    def analyses_stage() -> int:
        summary = run_all_analyses(spark, root, cycle).collect()
        if not all(r["succeeded"] for r in summary):
            raise RuntimeError("an analysis failed")
        return sum(r["rows"] for r in summary)

    def science_stage() -> int:
        summary = run_all_science(spark, root, as_of, cycle).collect()
        if not any(r["succeeded"] for r in summary):
            raise RuntimeError("no data-science component succeeded")
        return sum(r["rows"] or 0 for r in summary)

    def reports_stage() -> int:
        summary = report_build(spark, root, cycle).collect()
        if not all(r["rows"] is not None for r in summary):
            raise RuntimeError("a report table failed")
        return sum(r["rows"] for r in summary)

    actions = dict(zip(STAGES, [extract_stage, analyses_stage, science_stage, reports_stage]))
    out = []
    failed = False
    for stage in STAGES:
        if stage in done:
            out.append((stage, True, done[stage]))
            continue
        if failed:
            out.append((stage, False, None))
            continue
        try:
            rows = actions[stage]()
            store.commit("stage", stage, cycle, cycle, rows, 0)
            out.append((stage, True, rows))
        except Exception:
            log.exception("stage %s failed", stage)
            failed = True
            out.append((stage, False, None))
    return spark.createDataFrame(out, "stage string, succeeded boolean, rows bigint")


def latest_results(spark: SparkSession, root: str) -> DataFrame:
    """Per stored result, its newest committed run (read from the commit log)."""
    commits = Store(spark, root).commits().where(F.col("kind") == "result")
    newest = commits.groupBy("name").agg(
        F.max_by(F.struct("analysis_type", "run_ts", "rows"), "run_ts").alias("_c"))
    return newest.select(F.col("name").alias("result"), "_c.analysis_type", "_c.run_ts",
                         "_c.rows")


def export_latest_results(spark: SparkSession, root: str, out: str, fmt: str = "json",
                          names: list[str] | None = None) -> DataFrame:
    """Write the newest stored run of each result (or of ``names``) to
    ``{out}/{result}`` in ``fmt`` (JSON lines by default, for consumers that
    read result files rather than tables). Returns (result, rows) written."""
    store = Store(spark, root)
    wanted = names or [r["result"] for r in latest_results(spark, root).collect()]
    rows = []
    for name in sorted(wanted):
        df = store.latest_result(name)
        if df is None:
            continue
        df.write.mode("errorifexists").format(fmt).save(f"{out.rstrip('/')}/{name}")
        rows.append((name, spark.read.format(fmt).load(f"{out.rstrip('/')}/{name}").count()))
    return spark.createDataFrame(rows, "result string, rows bigint")


# Results that hold a short list for every period.
PERIOD_LISTS = {"dept_top_busy", "proc_complex_parcels", "proc_efficient_depts",
                "transport_efficient_by_period", "transport_most_used"}


def export_result_files(spark: SparkSession, root: str, out: str) -> list[str]:
    """Write the newest run of every analysis result as a nested JSON file below
    ``out``, running the analyses first if one has never been stored."""
    store = Store(spark, root)
    names = [name for *_, results in ANALYSES for name in results()]
    if any(store.newest_stamp("result", name) is None for name in names):
        run_all_analyses(spark, root)
    for name in names:
        write_result_file(store.latest_result(name), f"{out.rstrip('/')}/{name}", name, store.newest_stamp("result", name),
                          one_row=name.endswith("_general_stats"), per="period" if name in PERIOD_LISTS else None)
    return names


def import_result_files(spark: SparkSession, root: str, path: str) -> DataFrame:
    """All values of the JSON result files in ``path``, as one table.  Damaged files
    are listed in the stored result ``damaged_result_files``, with their fault."""
    values, faults = read_result_files(spark, path)
    Store(spark, root).write_result("damaged_result_files", "import", faults, new_stamp())
    return values
