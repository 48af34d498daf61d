"""Tests for the outputs that jobs write and for resuming the study from them."""

import dataclasses
from pathlib import Path

import pytest

from tests.support import note, report, rows_of
from wardstat import cli
from wardstat.jobs import (
    centers,
    cohort,
    descriptive,
    labs,
    models,
    stays,
)
from wardstat.plans.protocol import DEFAULT_PROTOCOL, LABS
from wardstat.sources.store import Store


def get_computed_stages(stages_df) -> set[str]:
    return {row.stage for row in stages_df.collect() if row.action == "computed"}


def test_variants_sharing_an_output_dir_do_not_overwrite_each_other(
    spark, small_delivery, tmp_path
):
    model_jobs = (
        models.cox_vaccination_model,
        models.cox_lab_model,
        models.cox_imputed_lab_model,
    )
    table_jobs = (descriptive.table_one, descriptive.table_one_with_labs)
    base_model_df, lab_model_df, imputed_model_df, *table_dfs = [
        job(spark, small_delivery, str(tmp_path)) for job in model_jobs + table_jobs
    ]
    assert [base_model_df.count(), lab_model_df.count(), imputed_model_df.count()] == [
        19,
        41,
        41,
    ]
    assert lab_model_df.first().patients < imputed_model_df.first().patients
    assert 0 < table_dfs[0].count() < table_dfs[1].count()

    expected = rows_of(base_model_df.selectExpr("term", "round(hazard_ratio, 2)"))
    ratios_df = models.hazard_ratio_tables(spark, small_delivery, str(tmp_path))
    assert rows_of(ratios_df.where("table_no = 6"), "term", "hazard_ratio") == expected
    assert rows_of(ratios_df.groupBy("table_no").count()) == [
        (n, 19) for n in (6, 8, 9, 10, 11, 12)
    ] + [(13, 20)]


def test_center_filters_save_retained_patients(spark, odd_delivery, tmp_path):
    store = Store(spark, str(tmp_path))
    coverage_pdf = centers.center_coverage_gate(
        spark, odd_delivery, store.root
    ).toPandas()
    retained_centers = store.load("covered_patients").toPandas()["center"]
    assert coverage_pdf["dropped"].any()
    assert retained_centers.value_counts().to_dict() == dict(
        coverage_pdf.query("not dropped")[["center", "patients"]].values
    )

    protocol = dataclasses.replace(DEFAULT_PROTOCOL, min_center_patients=30)
    sizes_df = centers.center_size_gate(spark, odd_delivery, store.root, protocol)
    retained_counts_df = store.load("large_center_cohort").groupBy("center").count()
    assert (
        rows_of(retained_counts_df)
        == rows_of(sizes_df.where("kept"), "center", "patients")
        != []
    )


def test_winsorised_history_preserves_all_rows(spark, odd_delivery, tmp_path):
    limits_pdf = (
        labs.lab_history_winsorised(spark, odd_delivery, str(tmp_path))
        .toPandas()
        .set_index("lab")
    )
    history_pdf = Store(spark, str(tmp_path)).load("winsorised_lab_history").toPandas()
    assert len(history_pdf) == labs.lab_results_clean(spark, odd_delivery).count()
    stats_pdf = history_pdf.groupby("lab")["lab_value"].agg(["count", "min", "max"])
    assert (
        stats_pdf.values
        == limits_pdf.loc[stats_pdf.index, ["n", "lower_limit", "upper_limit"]].values
    ).all()


def test_only_patients_with_over_two_stays_are_exported_for_review(
    spark, odd_delivery, tmp_path
):
    repeat_stays_df = stays.repeat_stays(spark, odd_delivery, str(tmp_path))
    review_df = Store(spark, str(tmp_path)).read_export(
        "stays_to_review", repeat_stays_df.schema
    )
    assert rows_of(review_df) == rows_of(repeat_stays_df.where("stay_count > 2")) != []


def test_imputed_cohort_is_rounded_and_preserves_non_lab_nulls(
    spark, small_delivery, tmp_path
):
    store = Store(spark, str(tmp_path / "imputed_labs"))
    imputed_pdf = (
        cohort.cohort_impute_labs(spark, small_delivery, str(tmp_path))
        .toPandas()
        .set_index("id")
    )
    stored_df = store.load("imputed_cohort")
    null_counts = note(tmp_path / "imputed_labs", "imputation")
    assert rows_of(store.read_export("imputed_cohort", stored_df.schema)) == rows_of(
        stored_df
    )
    assert (
        stored_df.toPandas()
        .set_index("id")
        .loc[imputed_pdf.index, list(LABS)]
        .equals(imputed_pdf[list(LABS)].round(2))
    )
    assert null_counts["nulls_after"] == {
        column: n
        for column, n in null_counts["nulls_before"].items()
        if column not in LABS
    }
    assert imputed_pdf["cells_imputed"].sum() == sum(
        null_counts["nulls_before"][lab] for lab in LABS
    )
    assert null_counts["nulls_after"]["death_date"] > 0


def test_upsert_from_newer_delivery_replaces_stored_cohort(
    spark, odd_delivery, small_delivery, tmp_path
):
    initial_changes = cohort.cohort_refresh_upsert(
        spark, odd_delivery, str(tmp_path)
    ).toPandas()
    refresh_changes = cohort.cohort_refresh_upsert(
        spark, small_delivery, str(tmp_path)
    ).toPandas()
    deleted = refresh_changes.query("change_type == 'deleted'")
    assert set(initial_changes["change_type"]) == {"inserted"}
    assert set(deleted["id"]) == set(initial_changes["id"])
    assert deleted["admission_date"].isna().all()


def test_study_resumes_from_imported_cohort(spark, tmp_path):
    (tmp_path / "older.csv").write_text(
        ",NUHSA_ENCRIPTADO,centro,provincia,type_center,num_shots,periodo_2,periodo_4,pmhx_htn,lab_crp\n"
        '0,a,"North, upper",Uplands,Hospital regional,2.0,0,1,,.\n'
        "1,b,South,Coast,Hospital comarcal,0,1,0,1,high\n"
    )
    output_dir = str(tmp_path / "output")
    cohort.cohort_csv_import(spark, str(tmp_path / "older.csv"), output_dir)
    cohort_df = cohort.study_cohort(
        spark, str(tmp_path / "no such delivery"), output_dir
    )
    columns = (
        "id",
        "type_center",
        "num_shots",
        "vaccinated",
        "wave_3",
        "wave_4",
        "pmhx_htn",
        "lab_crp",
    )
    assert rows_of(cohort_df, *columns) == [
        ("a", "Regional Hospital", 2, 1, 0, 1, 0, None)
    ]
    assert note(tmp_path / "output", "import") == {"discarded_cells": {"lab_crp": 1}}


def test_cli_runs_job_with_protocol_overrides(spark, odd_delivery, tmp_path):
    output_path = str(tmp_path / "result")
    cli.main(
        [
            "stay_outcomes",
            "--data-dir",
            odd_delivery,
            "--protocol",
            "outcome_days=7",
            "--save",
            output_path,
        ]
    )
    assert (
        spark.read.parquet(output_path)
        .where("hospital_outcome = 1")
        .agg({"gap_days": "max"})
        .first()[0]
        <= 7
    )
    assert "kaplan_meier_curves" in cli.build_parser().format_help()
    args = cli.build_parser().parse_args(
        ["run_study", "--data-dir", "d", "--no-impute", "--paths", "labs=/a=b.dat"]
    )
    assert (args.impute, args.with_labs, args.paths) == (
        False,
        False,
        [("labs", "/a=b.dat")],
    )
