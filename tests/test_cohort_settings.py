"""Tests for building the cohort in an untuned Spark session."""

from wardstat.plans import cohort
from wardstat.sources.registry import Registry

METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"


def test_cohort_build_temporarily_limits_codegen_method_size(
    spark, odd_delivery, monkeypatch
):
    session, method_limits = spark.newSession(), []
    session.conf.unset(METHOD_LIMIT_SETTING)
    monkeypatch.setattr(
        cohort,
        "scratch_table",
        lambda df: method_limits.append(session.conf.get(METHOD_LIMIT_SETTING)) or df,
    )
    cohort.Cohort.build(Registry(session, odd_delivery), with_labs=True)
    assert method_limits == ["8000"]
    assert session.conf.get(METHOD_LIMIT_SETTING, None) is None
