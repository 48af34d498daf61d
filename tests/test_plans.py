"""Tests for the physical plan properties that let jobs scale to large, skewed inputs."""

import re

import pytest

from tests.support import (
    LOW_THRESHOLD_CONF,
    assert_same_rows,
    day,
    connect_duckdb,
    rows_of,
)
from wardstat.jobs import audits, centers, cohort, cohort_sql, labs, stays, survival
from wardstat.operators import correlation
from wardstat.operators.joins import TASK_ROWS_CONFIG_KEY
from wardstat.operators.stays import join_persons_skewed, join_persons
from wardstat.operators.transfers import resolve_transfers
from wardstat.plans import cohort as cohort_plan
from wardstat.plans.cohort import Cohort, build_candidates
from wardstat.session import scratch_table, settings_in_force
from wardstat.sources.buckets import Bucketing
from wardstat.sources.registry import Registry
from wardstat.sources.staging import build_staged_registry, prepare_staged_rows
from wardstat.sources.store import Store

NO_AQE_CONF = LOW_THRESHOLD_CONF | {"spark.sql.adaptive.enabled": "false"}


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_cohort_scans_each_table_once_and_uses_only_equi_joins(
    spark, odd_delivery, plan
):
    plan_text = plan(build_candidates(Registry(spark, odd_delivery), with_labs=True))
    scans = re.findall(r"(\w+)\.parquet\]", plan_text)
    assert len(scans) == len(set(scans)) == 11
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython|SinglePartition", plan_text
    )


@pytest.mark.parametrize(
    ("job", "unread"),
    [
        (labs.approx_lab_quantiles, "id|sample_date"),
        (audits.key_reconciliation, r"\w+_date|analyte|value_text|description"),
        (stays.comorbidity_flags, r"\w+_date|code"),
        (labs.admission_labs_wide, "center|discharge_date|birth_date"),
    ],
)
def test_scans_prune_unused_columns(spark, odd_delivery, plan, job, unread):
    columns = re.findall(
        r"(\w+):",
        " ".join(re.findall("ReadSchema: (.*)", plan(job(spark, odd_delivery)))),
    )
    assert columns
    assert not [name for name in columns if re.fullmatch(unread, name)]


@pytest.mark.usefixtures("any_size")
def test_cohort_matches_sql_regardless_of_broadcast_threshold(spark, odd_delivery):
    with connect_duckdb(odd_delivery) as conn:
        expected = conn.sql(cohort_sql.COHORT_WITH_LABS).to_arrow_table()
    assert_same_rows(
        Cohort.read(spark, odd_delivery, with_labs=True).table.toArrow(), expected
    )


@pytest.mark.parametrize(
    "job",
    [cohort.attrition_funnel, centers.center_scorecard, survival.kaplan_meier_curves],
)
def test_job_materialises_only_requested_columns(
    spark, odd_delivery, plan, monkeypatch, job
):
    written_dfs = []
    monkeypatch.setattr(
        cohort_plan,
        "scratch_table",
        lambda df: written_dfs.append(df) or scratch_table(df),
    )
    job(spark, odd_delivery)
    (candidates_df,) = written_dfs
    assert not {"id", "history", "lab_crp"} & set(candidates_df.columns)
    assert "min(lab_value" not in plan(candidates_df)


def test_staging_shuffles_labs_once(spark, odd_delivery, plan):
    labs_df = Registry(spark, odd_delivery).checked("labs")
    staged_df = prepare_staged_rows(
        labs_df, "labs", Bucketing.for_tables([labs_df], "id")
    )
    assert len(re.findall(r"\(\d+\) Exchange", plan(staged_df))) == 1
    with settings_in_force(spark, NO_AQE_CONF):
        split_df = prepare_staged_rows(
            labs_df, "labs", Bucketing.for_tables([labs_df], "id")
        )
        assert rows_of(split_df) == rows_of(staged_df)
        assert (
            split_df.where("id = 'hot'")
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
            > 4
        )


def test_cohort_build_does_not_shuffle_bucketed_staging_tables(
    spark, odd_delivery, tmp_path, plan
):
    store_dir = str(tmp_path / "a 100% odd name")
    build_staged_registry(Registry(spark, odd_delivery), Store(spark, store_dir))
    new_session = spark.newSession()
    with settings_in_force(new_session, NO_AQE_CONF):
        reused_registry = build_staged_registry(
            Registry(new_session, odd_delivery), Store(new_session, store_dir)
        )
        candidates_df = build_candidates(reused_registry, with_labs=True)
        plan_text = plan(candidates_df)
        assert rows_of(candidates_df) == rows_of(
            build_candidates(Registry(spark, odd_delivery), with_labs=True)
        )
    assert plan_text.count("Bucketed: true") == 5
    assert not re.search(r"hashpartitioning\(_?id#", plan_text)
    assert not spark.catalog.listTables()


def test_hot_key_is_staged_and_read_across_multiple_tasks(
    spark, small_delivery, tmp_path, plan
):
    labs_df = Registry(spark, small_delivery).raw("labs")
    hot_key, row_count = (
        labs_df.groupBy("id").count().orderBy("count", ascending=False).first()
    )
    with settings_in_force(
        spark, NO_AQE_CONF | {TASK_ROWS_CONFIG_KEY: str(row_count - 1)}
    ):
        staged_registry = build_staged_registry(
            Registry(spark, small_delivery), Store(spark, str(tmp_path))
        )
        regular_part, hot_part = staged_registry.parts
        tasks_pdf = (
            hot_part["labs"].selectExpr("id", "spark_partition_id() AS task").toPandas()
        )
        assert (
            set(tasks_pdf["id"]) == {hot_key}
            and tasks_pdf["task"].value_counts().max() < row_count / 2
        )
        assert not re.search(
            r"hashpartitioning\(_?id#",
            plan(build_candidates(regular_part, with_labs=True)),
        )
        assert f"Not(EqualTo(id,{hot_key}))" in plan(regular_part["labs"])
        actual = rows_of(build_candidates(staged_registry, with_labs=True))
    assert actual == rows_of(
        build_candidates(Registry(spark, small_delivery), with_labs=True)
    )


def test_sampling_detects_all_hot_keys_just_above_threshold(spark):
    hot_df = spark.range(20 * 20_001).selectExpr("id % 20 AS key")
    regular_df = spark.range(20 * 14_000).selectExpr("20 + id % 20 AS key")
    with settings_in_force(spark, {TASK_ROWS_CONFIG_KEY: "20000"}):
        assert sorted(Bucketing.for_tables([hot_df, regular_df], "key").hot) == list(
            range(20)
        )


@pytest.mark.parametrize("hot_key", ["it's", None])
def test_bucketing_preserves_all_rows_for_any_hot_key(spark, table, tmp_path, hot_key):
    df = table(
        [(key, 1) for key in (*"abcd", "it's", None, *[hot_key] * 50)],
        "id string, n int",
    )
    with settings_in_force(spark, LOW_THRESHOLD_CONF):
        bucketing = Bucketing.for_tables([df], "id")
    bucketing.write(bucketing.deal(df), str(tmp_path))
    regular_df, hot_df = bucketing.open(
        spark.read.parquet(str(tmp_path)), str(tmp_path)
    )
    assert rows_of(hot_df) == [(hot_key, 1)] * 51
    assert rows_of(regular_df.union(hot_df)) == rows_of(df)


def test_labs_are_filtered_to_nearest_day_before_shuffle(spark, odd_delivery, plan):
    plan_tree = plan(labs.admission_labs_nearest(spark, odd_delivery)).split("\n\n")[0]
    semi_join_to_scan = plan_tree[
        plan_tree.index("BroadcastHashJoin LeftSemi") :
    ].split("Scan parquet")[0]
    assert "Exchange" not in semi_join_to_scan


def test_transfer_resolution_splits_hot_key_across_tasks(spark, table):
    schema = "id string, center string, admission_date date, discharge_date date"
    stays_df = table(
        [("hot", "North", day(3 * n), day(3 * n + 1)) for n in range(800)], schema
    )
    persons_df = table([("hot", None)], "id string, death_date date")
    with settings_in_force(spark, NO_AQE_CONF):
        resolved = (
            resolve_transfers(stays_df, persons_df)
            .selectExpr("*", "spark_partition_id() AS task")
            .toPandas()
        )
    assert len(resolved) == 800 and set(resolved["resolution"]) == {"none"}
    assert resolved["task"].value_counts().max() < 400


def test_skewed_persons_join_splits_hot_key_across_tasks(spark, table):
    patient_ids = [*["hot"] * 800, "cold", "unregistered", None]
    admissions_df = table(
        [(patient_id, day(0)) for patient_id in patient_ids],
        "id string, admission_date date",
    )
    demographics = [
        (patient_id, 1, day(-9000), None)
        for patient_id in ("hot", "cold", "never admitted")
    ]
    persons_df = table(
        demographics, "id string, sex int, birth_date date, death_date date"
    )
    with settings_in_force(spark, NO_AQE_CONF):
        joined_df = join_persons_skewed(admissions_df.repartition(8), persons_df)
        assert (
            joined_df.selectExpr("spark_partition_id() AS task")
            .toPandas()["task"]
            .value_counts()
            .max()
            < 400
        )
        assert rows_of(joined_df) == rows_of(join_persons(admissions_df, persons_df))


def test_spearman_does_not_shuffle_frequent_values(spark, monkeypatch):
    df = spark.range(900).selectExpr(
        "id", "id % 3 DIV 2 AS shots", "least(id * 7 % 900, 600) AS clipped"
    )
    expected = correlation.spearman(df, ["shots", "clipped"]).first()
    rare_cells, shuffled = correlation._rare_cells, []
    monkeypatch.setattr(correlation, "MAX_BROADCAST_RANKS", 20)
    monkeypatch.setattr(
        correlation,
        "_rare_cells",
        lambda *args: shuffled.append(rare_cells(*args)) or shuffled[0],
    )
    with settings_in_force(spark, NO_AQE_CONF):
        assert correlation.spearman(df, ["shots", "clipped"]).first()[
            2:
        ] == pytest.approx(expected[2:])
    assert rows_of(
        shuffled[0].groupBy("variable", "value").count().select("count").distinct()
    ) == [(1,)]
