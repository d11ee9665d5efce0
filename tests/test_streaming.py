import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cadence.operators import features
from cadence.operators.cleaning import clean_events
from cadence.streaming import jobs, silences, upserts
from tests.oracle import assert_same


def _split_into_files(spark, df, folder, name, parts):
    """Write ``df`` as ``parts`` files named ``<name>-<i>.parquet`` in ``folder``."""
    with_part = df.withColumn("_k", F.abs(F.xxhash64(*df.columns)) % parts)
    for i in range(parts):
        with_part.where(F.col("_k") == i).drop("_k").coalesce(1).write.parquet(os.path.join(folder, f"tmp{i}"))
        src = [f for f in os.listdir(os.path.join(folder, f"tmp{i}")) if f.endswith(".parquet")][0]
        os.replace(os.path.join(folder, f"tmp{i}", src), os.path.join(folder, f"{name}-{i}.parquet"))


def test_stream_user_features_equals_batch_across_restart(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-")
    staged = os.path.join(work, "staged")
    src = os.path.join(work, "src")
    os.makedirs(staged)
    os.makedirs(src)
    events = spark.read.parquet(os.path.join(sf001, "listen_events.parquet"))
    _split_into_files(spark, events, staged, "listen_events", 4)
    out = os.path.join(work, "out")
    stream = spark.readStream.schema(events.schema).option("maxFilesPerTrigger", 1).parquet(src)
    # first run sees two delivered files, then stops; two more arrive before the restart
    for i in range(2):
        os.replace(os.path.join(staged, f"listen_events-{i}.parquet"), os.path.join(src, f"listen_events-{i}.parquet"))
    first = jobs.stream_user_features_from(spark, stream, out)
    assert first.count() > 0
    for i in range(2, 4):
        os.replace(os.path.join(staged, f"listen_events-{i}.parquet"), os.path.join(src, f"listen_events-{i}.parquet"))
    got = jobs.stream_user_features_from(spark, stream, out)
    want = features.user_features(clean_events(events))
    assert sorted(got.collect()) == sorted(want.collect())


def test_upserted_table_keeps_latest_rows_in_a_fixed_number_of_folders(spark, tmp_path):
    schema, table = "k long, v long", str(tmp_path)
    handle = upserts.upsert_handler(spark, table, schema, ["k"])
    want = {}
    for batch in range(3 * upserts.MERGE_EVERY + 2):
        rows = [(0, batch), (batch % 5 + 1, -batch), (100 + batch, batch)]
        want.update(rows)
        for _ in range(2 if batch % 7 == 0 else 1):  # a batch may be replayed after a failure
            handle(spark.createDataFrame(rows, schema).coalesce(1), batch)
    assert dict(upserts.current_rows(spark, table, schema, ["k"]).collect()) == want
    assert len(os.listdir(tmp_path / "changes")) + len(os.listdir(tmp_path / "merged")) == 2 * upserts.MERGE_EVERY + 2


def test_silences_in_any_order_of_arrival(spark, tmp_path):
    day = 86_400_000
    start = 19_000 * day + 5
    schema = "ts long, userId string, page string"
    # Made-up deliveries: "a" is silent twice until a late event moves the first alert, "" exactly 30 days.
    deliveries = [
        [(start, "a"), (start + 70 * day, "a"), (start + 100 * day + 1, "a"), (start + 70 * day, ""), (None, "b")],
        [(start + 31 * day, "a"), (start, "c"), (start, "c"), (start + 100 * day, "")],
        [(start + 30 * day, "c"), (start + 60 * day, "c"), (start + 131 * day, "d"), (start + 29 * day, "a")],
    ]
    source, out = tmp_path / "in", str(tmp_path / "out")
    source.mkdir()
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(source))
    for rows in deliveries:
        spark.createDataFrame([(t, u, "Home") for t, u in rows], schema).coalesce(1).write.mode("append").parquet(str(source))
        got = silences.watch_silences(spark, stream, out)
    seen = {}
    for rows in deliveries:
        for t, u in rows:
            if t is not None:
                seen.setdefault(u, set()).add(t)
    latest = max(max(times) for times in seen.values())
    want = set()
    for user, times in seen.items():
        for t in times:
            after = min((x for x in times if x > t), default=None)
            if (after or latest) - t > 30 * day:
                want.add((user, t, t + 30 * day, after))
    columns = ["userId", *[F.unix_millis(c) for c in ("last_activity", "alert_at", "returned_at")]]
    assert sorted(map(tuple, got.select(*columns).collect()), key=str) == sorted(want, key=str)
    assert len(want) == 5


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_inactivity_alerts_of_the_listen_log(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    assert_same(silences.inactivity_alerts(spark, folder), folder, silences.INACTIVITY_ALERTS_SQL)
