"""Readers for the Parquet tables a job starts from.

A data folder holds one ``<name>.parquet`` per table. Readers return lazy
DataFrames so that Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def listen_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed listen log: one row per page event, repeats and late rows included."""
    return read_table(spark, data_dir, "listen_events")


def fresh_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw JSON Lines of a later period: (source_file, line_no, line)."""
    return read_table(spark, data_dir, "fresh_event_lines")


def feature_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring requests: (record_id, received_at, userId, body JSON)."""
    return read_table(spark, data_dir, "feature_records")


def prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores written by past scoring runs, with outcomes observed later."""
    return read_table(spark, data_dir, "prediction_log")


def model_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata of stored model packages."""
    return read_table(spark, data_dir, "model_packages")
