"""Tests for streaming jobs: late data, duplicates across batches, restarts and batch replay."""

from collections.abc import Callable
from functools import partial
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import day, day_text, rows_of, write_delivery, write_table
from wardstat.operators.joins import TASK_ROWS_CONFIG_KEY
from wardstat.session import settings_in_force
from wardstat.streaming import admissions, doses


@pytest.fixture
def deliver(tmp_path: Path) -> Callable:
    file_counter = count()

    def write(table_name, *rows):
        write_table(
            tmp_path / "inbox" / table_name / f"{next(file_counter)}.parquet",
            table_name,
            rows,
        )

    return write


@pytest.fixture
def folders(tmp_path: Path) -> dict[str, str]:
    return {"inbox": str(tmp_path / "inbox"), "output_dir": str(tmp_path / "output")}


@pytest.fixture
def dictionaries(tmp_path: Path) -> str:
    return write_delivery(
        tmp_path / "dictionaries",
        periods=[("Ola 4", day(0), day(99))],
        center_provinces=[("North", "Uplands")],
        analyte_names=[("PCR", "lab_crp"), ("Urea", "lab_urea")],
    )


def make_admission(patient_id, admission_day, center="North", icu=0):
    return (
        patient_id,
        None,
        center,
        "-1" if admission_day is None else day_text(admission_day),
        None,
        icu,
        None,
    )


def test_late_arriving_older_stay_only_updates_reinfection(spark, deliver, folders):
    deliver("admissions", make_admission("a", 60, None), make_admission("b", None))
    deliver("admissions", make_admission("a", 10))
    latest_df = admissions.stream_latest_stay_upsert(
        spark, **folders, files_per_batch=1
    )
    assert rows_of(latest_df) == [("a", None, day(60), None, 0, None, day(10), 1)]


def test_dose_ledger_deduplicates_within_and_across_runs(spark, deliver, folders):
    run_stream = partial(doses.stream_dose_ledger, spark, **folders)
    deliver("doses", ("a", day_text(200)), ("a", day_text(200)), ("b", "20210230"))
    run_stream()
    deliver("doses", ("a", day_text(200)), ("a", day_text(0)))
    assert rows_of(run_stream()) == [("a", 2, day(0), day(200))]
    quarantined_df = spark.read.parquet(f"{folders['output_dir']}/tables/undated_doses")
    assert rows_of(quarantined_df) == [("b", "20210230")]
