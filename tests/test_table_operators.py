"""Tests for reshaping, key comparisons, audits, safe joins and distributed matrix sums."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import day, rows_of
from wardstat.operators import joins, shaping
from wardstat.operators.blocks import RowBlocks


def test_select_and_rename_sorts_pattern_matches_and_skips_missing_columns(table):
    wide_df = table([], "lab_b int, key int, lab_a int, lab_c int, other int")
    result_df = shaping.select_and_rename_columns(
        wide_df, ["id", "absent", "lab_*"], without=["lab_c"], rename={"key": "id"}
    )
    assert result_df.columns == ["id", "lab_a", "lab_b"]


def test_cast_and_fill_nulls_by_pattern_then_round(table):
    raw_df = table(
        [("1.125", "1"), (".", None), ("", "0")], "lab_a string, pmhx_a string"
    )
    typed_df = shaping.cast_by_pattern(raw_df, {"*": "int", "lab_*": "double"})
    cleaned_df = shaping.round_float_columns(
        shaping.fill_nulls_by_pattern(typed_df, "pmhx_*"), 2
    )
    assert rows_of(cleaned_df) == [(1.12, 1), (None, 0), (None, 0)]


def test_union_aligns_columns_by_name(table):
    union_df = shaping.union_tables(
        [table([(1, 2)], "a int, b int"), table([(3,)], "b int")]
    )
    assert rows_of(union_df) == [(1, 2), (None, 3)]


def test_preview_sorts_nulls_last_and_keeps_duplicates(table):
    df = table([(None,), ("b",), ("B",), ("b",)], "x string")
    assert rows_of(shaping.preview(df, ["x"], 3)) == [(1, "B"), (2, "b"), (3, "b")]


@pytest.mark.usefixtures("any_size")
def test_membership_is_false_for_null_keys(table):
    df = table([(1, "it's"), (2, "b"), (3, None)], "n int, key string")
    flagged_df = joins.with_membership(
        df, table([("it's",)], "key string"), "key", "member"
    )
    assert rows_of(flagged_df) == [(1, "it's", True), (2, "b", False), (3, None, False)]


@pytest.mark.parametrize(("rows", "hinted"), [(10, True), (300_000, False)])
def test_only_small_lookup_tables_are_broadcast(spark, tmp_path, capsys, rows, hinted):
    path = str(tmp_path / "a name with spaces, 100%")
    spark.range(rows).selectExpr("md5(string(id)) AS entry").write.parquet(path)
    joins.broadcast_lookup_table(spark.read.parquet(path)).explain("extended")
    assert ("strategy=broadcast" in capsys.readouterr().out) == hinted


def test_salted_join_spreads_identical_hot_key_rows_across_partitions(spark):
    skewed_df = spark.range(0, 6000, numPartitions=12).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key"
    )
    settings = {
        joins.TASK_ROWS_CONFIG_KEY: "200",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        joined_df = joins.salted_join(
            skewed_df, skewed_df.groupBy("key").count(), ["key"], "count"
        )
        result_pdf = joined_df.withColumn("task", F.spark_partition_id()).toPandas()
    finally:
        for key in settings:
            spark.conf.unset(key)
    hot_key_pdf = result_pdf[result_pdf["key"] == -1]
    assert len(result_pdf) == 6000
    assert set(hot_key_pdf["count"]) == {2000}
    assert hot_key_pdf["task"].value_counts().max() < 1000


def test_block_sums_tree_reduce_across_many_partitions(spark):
    df = spark.range(0, 400_000, numPartitions=20)
    with RowBlocks.cached(df, ["1", "id % 50000"], rows=400_000) as blocks:
        (gram,) = blocks.reduce(lambda block: (block.T @ block,))
        spark.catalog.clearCache()
        (recomputed_gram,) = blocks.reduce(lambda block: (block.T @ block,))
    matrix = np.column_stack([np.ones(400_000), np.arange(400_000) % 50_000])
    assert np.array_equal(gram, matrix.T @ matrix)
    assert np.array_equal(gram, recomputed_gram)
    assert (
        RowBlocks.of(df.limit(0), ["id"]).reduce(lambda block: (block.sum(axis=0),))
        is None
    )


def test_cached_block_payloads_are_small_and_lossless(spark):
    df = spark.range(0, 90_000, numPartitions=2)
    with RowBlocks.cached(
        df, ["id % 2", "id / 4", "nullif(id % 3, 0)"], rows=90_000
    ) as blocks:
        (max_payload_bytes,) = blocks._source.selectExpr("max(length(payload))").first()
        (sums,) = blocks.reduce(
            lambda block: (np.append(np.nansum(block, axis=0), np.isnan(block).sum()),)
        )
    assert (
        max_payload_bytes
        * int(spark.conf.get("spark.sql.inMemoryColumnarStorage.batchSize"))
        < 16 << 20
    )
    assert sums.tolist() == [45_000, 89_999 * 90_000 / 8, 90_000, 30_000]
