"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlens.session import scratch_path


def write_shared(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` as Parquet under ``spark.checkpoint.dir`` and return a frame that reads it.

    Later steps neither repeat the work nor lose it with an executor.
    """
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
