"""Tests for the Bloom filter that drops non-matching rows before a join."""

import pytest

from tests.support import day, rows_of
from wardstat.operators.bloom import (
    FILTER_BYTES_CONFIG_KEY,
    compute_num_blocks,
    apply_bloom_filter,
)
from wardstat.session import settings_in_force

NUM_ABSENT_KEYS = 200_000


def keyed(spark, start, stop):
    day_expr = "date_add(DATE '2021-01-01', int(id % 7)) AS day"
    return spark.range(start, stop).selectExpr(
        "id AS number", "'patient ' || (id DIV 7) AS id", day_expr
    )


def measure_bloom_filter(spark, num_keys, **options):
    """Return the number of true positives and the false positive rate."""
    filtered_df = apply_bloom_filter(
        keyed(spark, 0, num_keys + NUM_ABSENT_KEYS),
        keyed(spark, 0, num_keys),
        ["id", "day"],
        **options,
    )
    true_positives, false_positives = filtered_df.selectExpr(
        f"count_if(number < {num_keys})", f"count_if(number >= {num_keys})"
    ).first()
    return true_positives, false_positives / NUM_ABSENT_KEYS


@pytest.mark.parametrize(
    ("keys", "rate"),
    [(3000, 0.01), (100_000, 0.01), (5_000_000, 0.01), (100_000, 0.001)],
)
def test_meets_false_positive_rate_without_false_negatives(spark, keys, rate):
    assert measure_bloom_filter(spark, keys, rate=rate) == (
        keys,
        pytest.approx(rate, rel=0.6),
    )


def test_filter_too_large_to_broadcast_is_sharded_or_skipped(spark):
    filter_bytes = 64 * compute_num_blocks(100_000, 0.01)
    assert 8 * filter_bytes / 100_000 < 11
    with settings_in_force(spark, {FILTER_BYTES_CONFIG_KEY: str(filter_bytes // 3)}):
        assert measure_bloom_filter(spark, 100_000) == (
            100_000,
            pytest.approx(0.01, rel=0.6),
        )
    with settings_in_force(spark, {FILTER_BYTES_CONFIG_KEY: str(filter_bytes // 9)}):
        assert measure_bloom_filter(spark, 100_000) == (100_000, 1)


def test_handles_null_and_duplicate_keys_and_rejects_type_mismatch(table):
    schema = "id string, day date"
    probe_df = table(
        [("a", day(0)), ("a", day(0)), ("a", None), (None, None), ("b", day(0))], schema
    )
    build_df = table([("a", day(0)), ("a", None), ("a", None), (None, None)], schema)
    assert rows_of(apply_bloom_filter(probe_df, build_df, ["id", "day"])) == rows_of(
        probe_df.filter("NOT id <=> 'b'")
    )
    assert apply_bloom_filter(probe_df, table([], schema), ["id", "day"]).isEmpty()
    with pytest.raises(ValueError, match="same types"):
        apply_bloom_filter(
            probe_df, build_df.selectExpr("id", "string(day) AS day"), ["id", "day"]
        )
