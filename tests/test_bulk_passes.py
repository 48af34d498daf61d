"""Tests for bulk processing of full extracts in an untuned Spark session."""

from wardstat.session import BULK_DEFAULTS
from wardstat.sources.buckets import Bucketing
from wardstat.sources.registry import Registry
from wardstat.sources.staging import ingest
from wardstat.sources.store import Store


def test_staging_uses_concurrent_writers_and_restores_session_conf(
    spark, odd_delivery, monkeypatch
):
    original_write = Bucketing.write
    writer_limits = []

    def spy_write(*args):
        writer_limits.append(
            int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        )
        original_write(*args)

    monkeypatch.setattr(Bucketing, "write", spy_write)
    original_conf = {key: spark.conf.get(key, None) for key in BULK_DEFAULTS}
    ingest(Registry(spark, odd_delivery), Store(spark), ["labs"])
    assert min(writer_limits) > 1
    assert {key: spark.conf.get(key, None) for key in BULK_DEFAULTS} == original_conf
