"""Tests for preparing the imputed-lab model inputs in an untuned Spark session."""

from wardstat.jobs.models import cox_imputed_lab_model
from wardstat.plans import analysis
from wardstat.plans.protocol import LABS
from wardstat.session import scratch_table

METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
BATCH_LIMIT_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_prunes_unused_columns_and_temporarily_sets_codegen_and_arrow_limits(
    spark, odd_delivery, monkeypatch
):
    session, calls = spark.newSession(), []
    session.conf.unset(METHOD_LIMIT_SETTING)

    def get_limits() -> list[str | None]:
        return [
            session.conf.get(key, None)
            for key in (METHOD_LIMIT_SETTING, BATCH_LIMIT_SETTING)
        ]

    monkeypatch.setattr(
        analysis,
        "scratch_table",
        lambda df: calls.append((df.columns, get_limits())) or scratch_table(df),
    )
    assert cox_imputed_lab_model(session, odd_delivery).count() == 41
    ((columns, active_limits),) = calls
    assert set(LABS) <= set(columns)
    assert not {"id", "center", "province", "wave", "wave_3", "stay_count"} & set(
        columns
    )
    assert active_limits == ["8000", str(2**31 - 1)]
    assert get_limits() == [None, None]
