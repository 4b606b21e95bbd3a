"""Analysis results as nested JSON files, one file for each result.

A file names its analysis and time; its ``data`` has column → value for one-row
statistics, row → column → value for tables, and period → row → column → value for
lists per period.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_SCHEMA = "analysis_type string, analysis_timestamp string, data string, damaged string"

# The first line of a file that has a line for every member of its data, as written here.
_TEXT = r'"(?:[^"\\]|\\.)*"'
_FIRST_LINE = rf'^(\{{"analysis_type": {_TEXT}, "analysis_timestamp": {_TEXT}, "data": \{{)(.*)$'

# An object whose first member is an object itself.
_NESTED = r'^\s*\{\s*"([^"\\]|\\.)*"\s*:\s*\{'


def _file_lines(header: dict[str, str]):
    """One JSON object from its data's members, a line each."""
    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = json.dumps(header)[:-1] + ', "data": {'
        for batch in batches:
            texts = []
            for member in batch.column("member").to_pylist():
                texts.append(start + member)
                start = ","
            yield pa.RecordBatch.from_pydict({"value": pa.array(texts, pa.string())})
        yield pa.RecordBatch.from_pydict({"value": ["}}" if start == "," else start + "}}"]})
    return lines


def _json(value: Column) -> Column:
    return F.to_json(value, {"ignoreNullFields": "false"})


def _member(key: Column, text: Column) -> Column:
    """``"key": text``; keys are numbers or periods, which need no escapes."""
    return F.concat(F.lit('"'), key.cast("string"), F.lit('": '), text).alias("member")


def write_result_file(table: DataFrame, path: str, name: str, timestamp: str,
                      one_row: bool = False, per: str | None = None) -> None:
    """Write ``table`` as one JSON file into the new folder ``path``: statistics if
    ``one_row``, lists of few rows if ``per`` names a column, otherwise a table.

    The rows pass through one task, as they make one file, but are never held there.
    """
    row = F.struct(*table.columns)
    if one_row:
        # The object's members, without its braces.
        members = table.select(_json(row).alias("object")).selectExpr("substr(object, 2, length(object) - 2) AS member")
    elif per:
        numbered = F.transform(F.array_sort(F.collect_list(row)), lambda value, i: F.struct((i + 1).cast("string"), value))
        members = table.groupBy(per).agg(_json(F.map_from_entries(numbered)).alias("rows")).select(_member(F.col(per), F.col("rows")))
    else:
        members = table.select(_member(F.monotonically_increasing_id(), _json(row)))
    header = {"analysis_type": name, "analysis_timestamp": timestamp}
    members.coalesce(1).mapInArrow(_file_lines(header), "value string").write.text(path)


def _members(objects: DataFrame) -> DataFrame:
    """The members of the JSON objects in ``object``; their keys extend ``entry``."""
    return objects.select("result", "entry", F.explode(F.from_json("object", "map<string,string>"))).select(
        "result", F.concat_ws("/", "entry", "key").alias("entry"), F.col("value").alias("object"))


def _lines(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    """(result, entry, object) for every line of the files that have a line for each
    member, and the names of all other files.  So a large file is read by many tasks."""
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), "value")
    is_first, is_last = F.col("value").rlike(_FIRST_LINE), F.col("value") == "}}"
    member = F.when(is_first, F.regexp_extract("value", _FIRST_LINE, 2)).when(F.col("value").startswith(","), F.substr("value", F.lit(2)))
    lines = lines.select("file", "value", is_first.alias("is_first"), is_last.alias("is_last"),
                         F.concat(F.lit("{"), member, F.lit("}")).alias("object"))
    name = F.get_json_object(F.concat(F.regexp_extract("value", _FIRST_LINE, 1), F.lit("}}")), "$.analysis_type")
    found = lines.groupBy("file").agg(
        F.max(F.when(F.col("is_first"), name)).alias("result"), F.count_if("is_first").alias("first"), F.count_if("is_last").alias("last"),
        F.count_if(~F.col("is_last") & F.try_parse_json("object").isNull()).alias("faulty")).collect()
    names = {r["file"]: r["result"] for r in found if (r["first"], r["last"], r["faulty"]) == (1, 1, 0) and r["result"] is not None}
    results = spark.createDataFrame(list(names.items()), "file string, result string")
    return lines.where(~F.col("is_last")).join(F.broadcast(results), "file").select(
        "result", F.lit(None).cast("string").alias("entry"), "object"), [r["file"] for r in found if r["file"] not in names]


def read_result_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The values of all result files in ``path`` (which may be a pattern), and the
    damaged files.

    Values: (result, entry, metric, number, label), one row for each column of each
    result row; ``entry`` tells the rows of a result apart.  Numbers and texts keep
    their type; a null leaves both null.  Damaged files, (file, fault), give no values.
    Files that are laid out otherwise than :func:`write_result_file` does are parsed whole.
    """
    by_line, others = _lines(spark, path)
    files = (spark.read.schema(FILE_SCHEMA).option("multiLine", True).option("columnNameOfCorruptRecord", "damaged")
             .json(path).where(F.col("_metadata.file_path").isin(others)).withColumn("file", F.col("_metadata.file_path")))
    fault = (F.when(F.col("damaged").isNotNull(), "no valid JSON").when(F.col("analysis_type").isNull(), "no analysis_type")
             .when(F.col("data").isNull(), "no data").when(~F.col("data").startswith("{"), "data is no object"))
    files = files.withColumn("fault", fault)
    whole = files.where(F.col("fault").isNull()).select(
        F.col("analysis_type").alias("result"), F.lit(None).cast("string").alias("entry"), F.col("data").alias("object")).unionByName(by_line)
    nested = F.col("object").rlike(_NESTED)
    first = _members(whole.where(nested))
    rows = whole.where(~nested).unionByName(first.where(~nested)).unionByName(_members(first.where(nested)))
    values = rows.select("result", F.coalesce("entry", F.lit("")).alias("entry"),
                         F.explode(F.from_json("object", "map<string,variant>")).alias("metric", "value"))
    is_text = F.schema_of_variant("value") == "STRING"
    return values.select(
        "result", "entry", "metric",
        F.when(~is_text, F.try_variant_get("value", "$", "double")).alias("number"),
        F.when(is_text, F.try_variant_get("value", "$", "string")).alias("label")), files.where(
        F.col("fault").isNotNull()).select("file", "fault")
