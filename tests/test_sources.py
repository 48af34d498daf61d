"""Tests for delimited files, staging, the output store and upserts."""

import os
import shutil
from pathlib import Path

import pytest

from tests.support import day, note, rows_of, write_table
from wardstat.jobs.cohort import (
    cohort_build,
    cohort_csv_import,
    cohort_impute_labs,
    cohort_refresh_upsert,
    study_cohort,
)
from wardstat.session import settings_in_force
from wardstat.sources import files
from wardstat.sources.delimited import get_file_name, write_delimited
from wardstat.sources.registry import Registry
from wardstat.sources.schemas import EXTRACTS, SCHEMAS
from wardstat.sources.staging import ingest, stage_extracts, staged_name
from wardstat.sources.store import Store

# Synthetic strings that cover CSV parsing edge cases.
EDGE_CASE_TEXTS = [
    " padded\t",
    'a "b" | c; d,',
    "back\\slash\\",
    '\\"',
    "#1",
    "two\nlines",
    "cr\r\nlf",
    "Écija" * 2000,
]

FILES = {
    "persons.txt": "id|birth_date|sex|sex_label|death_date\na|19500229|1||-1\nb|19600101||Man|20210601\n",
    "admissions.txt": "id|center_code|center|admission_date|discharge_date|icu|icu_days\n"
    + 'a||" H | ""N"" "|20210601|2021-06-09|1|2.5\n' * 2,
    "conditions.txt": "id|code|description|start_date|end_date\na||Asthma|-1|\na||Asthma|junk|-1\n",
    "labs.txt": 'id|sample_date|analyte|value_text\na|20210601|PCR|""\na|20210601|PCR|\nb|20210601|PCR|1,5\n',
    "doses.txt": "id|dose_date\n",
    "periods.csv": 'period_name;start_date;end_date\n"Ola 1; spring";2020-02-01;2020-05-24\n',
}


@pytest.fixture
def text_delivery(tmp_path: Path) -> str:
    delivery_dir = tmp_path / "delivery"
    delivery_dir.mkdir()
    for name, content in FILES.items():
        (delivery_dir / name).write_text(content, encoding="utf-8")
    return str(delivery_dir)


@pytest.fixture
def store(spark, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "output"))


def simulate_partial_write(store: Store, table_name: str) -> None:
    table_dir = Path(store.path("tables", table_name))
    table_dir.mkdir(parents=True)
    (table_dir / "part-00000.parquet").write_bytes(b"PAR1")


def test_delimited_round_trip_preserves_text(spark, table, tmp_path):
    labs_df = table(
        [("a", "20210601", None, text) for text in EDGE_CASE_TEXTS], SCHEMAS["labs"]
    )
    path = str(tmp_path / "any name")
    write_delimited(labs_df, path, "labs")
    assert rows_of(Registry(spark, paths={"labs": path}).raw("labs")) == rows_of(
        labs_df
    )


def test_cohort_matches_across_parquet_delimited_and_exported_inputs(
    spark, odd_delivery, tmp_path
):
    expected = rows_of(cohort_build(spark, odd_delivery, str(tmp_path / "output")))
    assert (
        rows_of(
            cohort_csv_import(spark, str(tmp_path / "output" / "exports" / "cohort"))
        )
        == expected
    )
    for subdir, line_sep in (("lf", "\n"), ("crlf", "\r\n")):
        for name in SCHEMAS:
            path = f"{tmp_path}/{subdir}/{get_file_name(name)}"
            write_delimited(
                Registry(spark, odd_delivery).raw(name), path, name, line_sep
            )
        assert rows_of(cohort_build(spark, f"{tmp_path}/{subdir}")) == expected


def test_malformed_rows_are_retained_and_counted(spark, tmp_path, store):
    header = FILES["admissions.txt"].splitlines()[0]
    (tmp_path / "stays").write_text(
        f"{header}\na|||||1.0|3,5\nb|||||yes|\nc|||||1.5|2\nd|1\n"
    )
    (staged,) = ingest(
        Registry(spark, paths={"admissions": tmp_path / "stays"}), store, ["admissions"]
    ).values()
    actual = rows_of(staged.table, "id", "icu", "icu_days")
    assert actual == [
        ("a", 1, 3.5),
        ("b", None, None),
        ("c", None, 2),
        ("d", None, None),
    ]
    assert note(Path(store.root), "ingest") == {
        "admissions": {"rows_read": 4, "bad_date_rows": 0, "malformed_rows": 3}
    }


def test_columns_are_resolved_by_registry_header_names(spark, tmp_path):
    (tmp_path / "doses.txt").write_text(
        "FEC_VACUNACION|LOTE|NUHSA_ENCRIPTADO\r\n20210601|7|a\r\n"
    )
    (tmp_path / "labs.txt").write_text("id|sample_date|analyte\n")
    registry = Registry(spark, str(tmp_path))
    assert rows_of(registry["doses"]) == [("a", day(0))]
    with pytest.raises(ValueError, match="no header for value_text"):
        registry.raw("labs")


def test_staging_reingests_after_partial_write_then_reuses_tables(
    spark, text_delivery, store, monkeypatch
):
    registry = Registry(spark, text_delivery)
    ingest(registry, store, ["persons", "admissions"])
    simulate_partial_write(store, staged_name("conditions"))

    ingested = stage_extracts(registry, store)
    monkeypatch.setattr(
        Registry, "as_delivered", lambda *_: pytest.fail("an extract was read again")
    )
    reused = stage_extracts(registry, store)
    assert (ingested.action, reused.action) == ("ingested", "reused")
    for name in EXTRACTS:
        assert reused.tables[name].dtypes == ingested.tables[name].dtypes
        assert rows_of(reused.tables[name]) == rows_of(ingested.tables[name])


@pytest.mark.parametrize(
    "job", [study_cohort, cohort_impute_labs, cohort_refresh_upsert]
)
def test_downstream_cohort_jobs_accept_extract_path_overrides(
    spark, odd_delivery, empty_delivery, job
):
    assert job(
        spark,
        odd_delivery,
        paths={"admissions": f"{empty_delivery}/admissions.parquet"},
    ).isEmpty()


def test_fingerprint_py4j_calls_do_not_grow_with_file_count(
    spark, tmp_path, monkeypatch
):
    for name, file_count in (("few", 3), ("many", 1500)):
        for i in range(file_count):
            (tmp_path / name / f"day={i % 50}").mkdir(parents=True, exist_ok=True)
            (tmp_path / name / f"day={i % 50}" / f"{i}.txt").write_text("row")
    client = spark.sparkContext._gateway._gateway_client
    commands = []
    send = client.send_command
    monkeypatch.setattr(
        client,
        "send_command",
        lambda text, **kwargs: commands.append(text) or send(text, **kwargs),
    )

    def count_py4j_calls(name):
        commands.clear()
        files.fingerprints(spark, [str(tmp_path / name)])
        return sum(command.startswith("c\n") for command in commands)

    assert 0 < count_py4j_calls("few") >= count_py4j_calls("many")


def test_fingerprint_detects_file_changes_and_ignores_listing_order(spark, tmp_path):
    def get_fingerprint():
        (digest,) = files.fingerprints(spark, [str(tmp_path)])
        return digest

    def write_file(name, text, mtime):
        (tmp_path / name).write_text(text)
        os.utime(tmp_path / name, (mtime, mtime))

    (tmp_path / "late").mkdir()
    digests = [get_fingerprint()]
    for change in (
        ("a", "x", 1),
        ("late/b", "y", 2),
        ("late/b", "yy", 2),
        ("late/b", "zz", 3),
    ):
        write_file(*change)
        digests.append(get_fingerprint())
    (tmp_path / "a").rename(tmp_path / "c")
    digests.append(get_fingerprint())
    assert None not in digests and len(set(digests)) == len(digests)
    write_file("_SUCCESS", "done", 4)
    with settings_in_force(spark, {"spark.sql.files.maxPartitionBytes": "1"}):
        paths = [
            f"{tmp_path}/absent",
            f"{tmp_path}/[cl]*",
            str(tmp_path),
            f"{tmp_path}/x*",
        ]
        assert files.fingerprints(spark, paths) == [
            None,
            digests[-1],
            digests[-1],
            None,
        ]


def test_replacing_one_source_file_triggers_reingestion(spark, tmp_path, store):
    registry = Registry(spark, paths={"doses": tmp_path / "doses"})

    def run_staging():
        staging = stage_extracts(registry, store, ["doses"])
        return staging.action, staging.tables["doses"].count()

    (tmp_path / "doses").mkdir()
    for i in range(40):
        (tmp_path / "doses" / f"{i}.txt").write_text(f"id|dose_date\n{i}|20210601\n")
    assert [run_staging(), run_staging()] == [("ingested", 40), ("reused", 40)]
    (tmp_path / "doses" / "17.txt").write_text("id|dose_date\n18|20210601\n")
    assert [run_staging(), run_staging()] == [("ingested", 39), ("reused", 39)]


def test_store_is_deleted_on_exit_only_without_explicit_root(spark, store):
    def cancel_delete_on_exit(directory):
        path = spark._jvm.org.apache.hadoop.fs.Path(directory)
        return path.getFileSystem(spark._jsc.hadoopConfiguration()).cancelDeleteOnExit(
            path
        )

    store.note("anything", {})
    assert cancel_delete_on_exit(Store(spark).root)
    assert not cancel_delete_on_exit(store.root)


def test_load_rejects_partially_written_tables(store):
    simulate_partial_write(store, "cohort")
    with pytest.raises(FileNotFoundError):
        store.load("cohort")


def test_export_round_trips_and_overwrites_previous_export(table, store):
    texts = [*EDGE_CASE_TEXTS, None, "", "NA", "\\NA", "NA\n"]
    rows = [(text, 0.1 + 0.2, day(0), 1) for text in texts] + [(None, None, None, None)]
    df = table(rows, "text string, number double, day date, flag int")
    store.export("values", df.limit(3))
    assert rows_of(store.export("values", df)) == rows_of(df)


def test_reports_are_written_as_single_sorted_csv_and_read_by_name(table, store):
    report_df = table([("b", 2), ("a", 3), ("c", 1)], "term string, _place int")
    for name in ("Table_1_Model 100%+", "Table_2_model"):
        store.report(name, report_df, ["_place"])
    (file,) = Path(store.path("reports", "Table_2_model")).glob("*.csv")
    assert file.read_text() == "term\nc\nb\na\n"
    assert rows_of(store.read_reports("Model", "term string")) == [
        ("Table_1_Model 100%+", t) for t in "abc"
    ]
    assert store.read_reports("Absent", "term string").isEmpty()
