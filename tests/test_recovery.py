"""Jobs over changing inputs: folder tables, reruns, strict JSON and stored packages."""

import datetime as dt
import os
from cadence.functions.ordering import exact_quantiles
from cadence.plans import events
from cadence.sources.tables import read_table
from cadence.streaming import jobs


def test_streams_read_a_table_stored_as_a_folder(spark, sf0001, tmp_path):
    for name in ("fresh_event_lines", "listen_events"):
        read_table(spark, sf0001, name).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    lines = jobs.ingest_event_stream(spark, str(tmp_path))
    assert lines.count() == jobs.ingest_event_stream(spark, sf0001).count() > 0
    users = jobs.stream_user_features(spark, str(tmp_path))
    assert users.count() == events.user_features(spark, sf0001).count() > 0


def test_an_earlier_result_outlives_a_rerun_on_changed_input(spark, sf0001, tmp_path):
    log = read_table(spark, sf0001, "listen_events")
    log.write.parquet(str(tmp_path / "listen_events.parquet"))
    before = events.build_training_table(spark, str(tmp_path))
    users = before.count()
    some = [r.userId for r in before.select("userId").orderBy("userId").limit(users // 2).collect()]
    log.where(log.userId.isin(some)).write.mode("overwrite").parquet(str(tmp_path / "listen_events.parquet"))
    assert events.build_training_table(spark, str(tmp_path)).count() < users
    assert before.count() == users


# Made-up lines: each with whether it is one whole JSON object with an integer ts.
LINES = {
    '{"ts": 1}': True,
    '\t{"ts": 1} \r': True,
    '{"ts": 1} {"ts": 2}': False,
    '{"ts": 1}, {"ts": 2}': False,
    '{"ts": 1}{"x":}': False,
    '{"ts": 1} x': False,
    '[{"ts": 1}]': False,
    '{"ts": "1"}': False,
    "": False,
}


def test_quantile_at_a_whole_position_is_that_value(spark):
    values = spark.range(91).selectExpr("cast(id as double) as v")
    assert exact_quantiles(values, [], "v", [0.7]).first()["quantiles"] == [63.0]
