"""Extending the event log by delivered files."""

import uuid

import pytest
from cadence.session import publish, published, work_path

LOG = f"test_event_log/{uuid.uuid4().hex}"  # the shared folder keeps what earlier runs wrote


def deliver(folder, name, text):
    folder.mkdir(exist_ok=True)
    (folder / name).write_bytes(text.encode())


def test_the_current_version_is_the_last_complete_one(spark):
    name = f"{LOG}/versions"
    with pytest.raises(LookupError):
        published(spark, name)
    publish(spark, spark.range(3), name)
    publish(spark, spark.range(5), name)
    spark.range(9).write.parquet(work_path(spark, "tables", name, "99999999_broken_off"))
    assert published(spark, name).count() == 5
