"""The report sink: one headered tab-separated file with a dated name.

Spark writes from the executors into a staging folder that this run creates
next to the target; the single part file is then moved to
``<root>/output/<yyyy-MM-dd>_<name>.tab`` with Hadoop's FileSystem API (so it
works on any Hadoop-compatible store), replacing the file of an earlier run
for the same date, and the staging folder is removed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Revenue as written: exact sum rounded half away from zero to two decimals.
FILE_REVENUE_TYPE = "decimal(38,2)"

_CSV_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "quoteAll": "false",
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def report_file_name(run_date: dt.date, report_name: str) -> str:
    return f"{run_date:%Y-%m-%d}_{report_name}.tab"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_report_file(
    report: DataFrame, root: str, run_date: dt.date, report_name: str, *, exact_col: str = "_exact"
) -> str:
    """Write report rows in report order as one file; return its path.

    ``report`` holds search_engine_domain, search_keyword and the exact sum in
    ``exact_col``. A field with a tab, a double quote or a line break is
    quoted, inner quotes doubled. An empty report gives a header-only file.
    """
    spark = report.sparkSession
    out_dir = f"{root.rstrip('/')}/output"
    target = f"{out_dir}/{report_file_name(run_date, report_name)}"
    staging = f"{out_dir}/.staging-{uuid.uuid4().hex}"
    rows = ["search_engine_domain", "search_keyword", F.col(exact_col).cast(FILE_REVENUE_TYPE).cast("string").alias("revenue")]
    order = [F.col(exact_col).desc(), F.col("search_engine_domain"), F.col("search_keyword")]
    one_file = report.repartition(1).sortWithinPartitions(*order).select(*rows)
    one_file.write.options(**_CSV_OPTIONS, maxRecordsPerFile=0).mode("errorifexists").csv(staging)

    jvm = spark.sparkContext._jvm
    staging_path, fs = _fs(spark, staging)
    parts = [s.getPath() for s in fs.listStatus(staging_path) if s.getPath().getName().startswith("part-")]
    target_path, _ = _fs(spark, target)
    if len(parts) > 1:
        raise RuntimeError(f"the report was written as {len(parts)} files in {staging}")
    if not parts:
        parts = [jvm.org.apache.hadoop.fs.Path(f"{staging}/header")]
        out = fs.create(parts[0], True)
        out.write(bytearray("search_engine_domain\tsearch_keyword\trevenue\n", "utf-8"))
        out.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.makeQualified(target_path).toUri(), spark.sparkContext._jsc.hadoopConfiguration()
    )
    files.rename(fs.makeQualified(parts[0]), fs.makeQualified(target_path), options)
    fs.delete(staging_path, True)
    return target


def read_report_file(spark: SparkSession, path: str) -> DataFrame:
    """Data lines of a report file as written: line_no and three string fields."""
    raw = (
        spark.read.options(**{k: v for k, v in _CSV_OPTIONS.items() if k not in ("nullValue", "emptyValue")})
        .option("multiLine", "true")
        .schema("search_engine_domain string, search_keyword string, revenue string")
        .csv(path)
    )
    # A multi-line file is read by one task in file order. Report fields are
    # never NULL, so an empty field is the empty string.
    return raw.select(
        (F.monotonically_increasing_id() + 1).cast("int").alias("line_no"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("search_engine_domain", "search_keyword", "revenue")],
    )
