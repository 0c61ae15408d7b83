"""Session-level helpers shared by the jobs: bounded collection of lookup
tables and the shared work folder for checkpoints and written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

def collect_small(df: DataFrame, max_rows: int = 10_000) -> list:
    """Collect a lookup table that must stay small, failing clearly otherwise."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"lookup table has more than {max_rows} rows")
    return rows


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that cut lineage or keep written state put it here. The setting must
    name a folder every executor can reach; it is never invented here.
    """
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example with SparkContext.setCheckpointDir)"
        )
    return d.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    This cuts the lineage: later steps reread the files, also after executors
    are lost. The files stay there like other checkpoint data.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def has_checkpoint_dir(spark: SparkSession) -> bool:
    if spark.sparkContext.getCheckpointDir():
        return True
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        spark.sparkContext.setCheckpointDir(d)
    return bool(d)


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder;
    without one, cache the result instead."""
    if has_checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    cached = df.cache()
    cached.count()
    return cached
