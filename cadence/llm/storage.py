"""Intermediate tables of a job, written where every executor can read them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from cadence.session import work_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared folder and read it back.

    This cuts the lineage: later steps, and the recovery of lost executors,
    start from the written table instead of computing ``df`` again.
    """
    spark = df.sparkSession
    path = work_path(spark, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
