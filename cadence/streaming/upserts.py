"""A table of keyed rows that a stream keeps current.

Each micro-batch hands over the whole new rows of the keys it changed. They go
to the next of a fixed ring of folders. After every ``MERGE_EVERY`` batches the
latest row of each key is merged into one of two folders, so the files kept
follow the number of keys and not of batches. A replayed batch writes its own
folder again, and of several rows under one key the latest batch's counts, so
no stop leaves anything lost or counted twice.

A query on the table may take as long as ``MERGE_EVERY`` batches do: until then
every file that it needs is still there.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from cadence.session import read_if_exists

MERGE_EVERY = 8


def _latest(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    values = F.struct(*[c for c in rows.columns if c not in key])
    return rows.groupBy(*key).agg(F.max_by(values, "_batch").alias("_row")).select(*key, "_row.*")


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    # Files that go missing during a query were replaced, so its other files hold later rows.
    return read_if_exists(spark, path, schema + ", _batch bigint", ignoreMissingFiles=True).drop("turn")


def upsert_handler(spark: SparkSession, table: str, schema: str, key: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that puts changed rows in place of earlier ones with the same key."""

    def handle(changed: DataFrame, batch_id: int) -> None:
        rows = changed.withColumn("_batch", F.lit(batch_id).cast("bigint"))
        rows.write.mode("overwrite").parquet(posixpath.join(table, "changes", f"turn={batch_id % (2 * MERGE_EVERY)}"))
        if (batch_id + 1) % MERGE_EVERY == 0:
            turn = batch_id // MERGE_EVERY % 2
            merged = _read(spark, posixpath.join(table, "merged", f"turn={1 - turn}"), schema)
            changes = _read(spark, posixpath.join(table, "changes"), schema)
            both = _latest(merged.unionByName(changes), key)
            both.write.mode("overwrite").parquet(posixpath.join(table, "merged", f"turn={turn}"))

    return handle


def current_rows(spark: SparkSession, table: str, schema: str, key: Sequence[str]) -> DataFrame:
    """The latest row of each key."""
    parts = [_read(spark, posixpath.join(table, part), schema) for part in ("merged", "changes")]
    return _latest(parts[0].unionByName(parts[1]), key).drop("_batch")
