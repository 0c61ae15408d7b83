"""Readers for the hit log and its lookup tables, and the typed-hits scan.

The hit log may come as the landed Parquet table or as the raw tab-separated
export; both are read by column name and turned into typed hits the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchcredit.functions.text import blank_to_null, parse_epoch_seconds

# The twelve columns of the web-analytics export, in file order.
EXPORT_COLUMNS = [
    "hit_time_gmt",
    "date_time",
    "user_agent",
    "ip",
    "event_list",
    "geo_city",
    "geo_region",
    "geo_country",
    "pagename",
    "page_url",
    "product_list",
    "referrer",
]

# Columns the report cannot run without.
REQUIRED_COLUMNS = ["hit_time_gmt", "ip", "event_list", "referrer", "product_list"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def require_columns(df: DataFrame, columns: list[str] = REQUIRED_COLUMNS) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"hit data lacks required column(s): {', '.join(missing)}")


def holds_tsv(spark: SparkSession, path: str) -> bool:
    """Whether a path names a tab-separated export, or a folder or pattern of them."""
    jvm = spark.sparkContext._jvm
    for pattern in (path, f"{path.rstrip('/')}/*"):
        p = jvm.org.apache.hadoop.fs.Path(pattern)
        found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p) or []
        if any(f.isFile() and f.getPath().getName().lower().endswith((".tsv", ".tab")) for f in found):
            return True
    return False


def read_hit_tsv(spark: SparkSession, path: str, *, multi_line: bool = False) -> DataFrame:
    """Read headered tab-separated hit exports by column name.

    Quoted fields and CRLF line ends are handled; every column is text. Each
    row gets ``hit_id``, ascending by file path and then by place in the file, and
    ``source_file`` from the file's path, as the landed table has them. All files
    must have the same header; one that has not fails the read.
    Files are split across tasks; pass ``multi_line`` only when quoted
    fields may hold line breaks, which makes every file a single task.
    """
    raw = (
        spark.read.option("sep", "\t")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", False)
        .csv(path)
    )
    require_columns(raw)
    split = [F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_start")]
    placed = raw.select("*", *split, F.monotonically_increasing_id().alias("_id"))
    # One row per file split: its place in order, and the first id given in it.
    firsts = placed.groupBy("_path", "_start").agg(F.min("_id").alias("_first"))
    splits = firsts.withColumn("_split", F.row_number().over(Window.orderBy("_path", "_start")).cast("bigint"))
    placed = placed.join(splits, ["_path", "_start"])
    return placed.select(
        (F.shiftleft("_split", 33) + F.col("_id") - F.col("_first")).alias("hit_id"),
        F.col("_path").alias("source_file"),
        *[F.col(c) if c in raw.columns else F.lit(None).cast("string").alias(c) for c in EXPORT_COLUMNS],
    )


def scan_hits(hits: DataFrame) -> DataFrame:
    """Raw hit rows -> typed hits.

    '' becomes NULL in every text column (no other trimming or case change);
    ``hit_time_gmt`` becomes a bigint or NULL when it is not a plain integer.
    ``hit_id``, ``source_file`` and any further columns are copied. Fails
    clearly when a required column is missing.
    """
    require_columns(hits)
    cols = [F.col("hit_id"), F.col("source_file")]
    for c in EXPORT_COLUMNS:
        if c == "hit_time_gmt":
            cols.append(parse_epoch_seconds(c).alias(c))
        elif c in hits.columns:
            cols.append(blank_to_null(c).alias(c))
        else:
            cols.append(F.lit(None).cast("string").alias(c))
    known = {"hit_id", "source_file", *EXPORT_COLUMNS}
    cols += [F.col(c) for c in hits.columns if c not in known]
    return hits.select(*cols)
