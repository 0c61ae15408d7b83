"""Row numbers over a total order without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
``global_row_number`` instead range-partitions and sorts the rows across the
cluster, materialises that sorted layout once (reliable checkpoint in the
session's checkpoint folder, or a cached table where there is none), and adds
to each row's position in its partition the number of rows in all earlier
partitions. The per-partition counts have one row per partition, so their
broadcast is bounded by the partition count, not by the data. The layout must
be materialised because a second range partitioning may draw other boundaries.

Top-k reports use ``top_n`` instead: a distributed take-ordered (each task
keeps only its best k rows) followed by numbering those k rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchcredit.config import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_row_number(df: DataFrame, order: list[Column], out: str = "rank_no") -> DataFrame:
    """Add ``out``: 1-based position of each row in ``order`` (which must be total)."""
    laid_out = materialize(
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), _ROW_BITS))
    )
    sizes = laid_out.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    ranked = laid_out.join(F.broadcast(offsets), "_pid")
    return ranked.withColumn(out, (F.col("_off") + F.col("_local") + 1).cast("int")).drop(
        "_pid", "_local", "_off"
    )


def top_n(df: DataFrame, order: list[Column], n: int, out: str = "rank_no") -> DataFrame:
    """The first ``n`` rows in ``order`` with ``out`` numbering them from 1."""
    best = df.orderBy(*order).limit(n)
    return best.withColumn(out, F.row_number().over(Window.orderBy(*order)).cast("int"))
