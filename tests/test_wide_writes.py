"""Tests for writing wide tables in a session with the default codegen method limit."""

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import rows_of
from wardstat.sources.store import Store

METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"


@pytest.mark.parametrize(
    ("step", "file_format"), [(Store.save, "parquet"), (Store.export, "csv")]
)
def test_writes_temporarily_set_codegen_huge_method_limit(
    spark, tmp_path, monkeypatch, step, file_format
):
    session, observed_limits = spark.newSession(), []
    session.conf.unset(METHOD_LIMIT_SETTING)
    original_write = getattr(DataFrameWriter, file_format)

    def spy_write(*args, **kwargs):
        observed_limits.append(session.conf.get(METHOD_LIMIT_SETTING))
        original_write(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, file_format, spy_write)
    wide_df = session.range(20).selectExpr(
        *(f"least(greatest(id / {n + 1}, 0.5D), 9D) AS lab_{n}" for n in range(60))
    )
    assert rows_of(step(Store(session, str(tmp_path)), "wide", wide_df)) == rows_of(
        wide_df
    )
    assert observed_limits == ["8000"]
    assert session.conf.get(METHOD_LIMIT_SETTING, None) is None
