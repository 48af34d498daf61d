"""Tests for how much data model fitting collects to the driver. All patient data is synthetic."""

from wardstat.operators.survival.cox import fit_cox


def test_wide_fit_collects_one_summary_per_pass_regardless_of_task_count(
    spark, monkeypatch
):
    terms = [f"x{n}" for n in range(30)]
    outcome_exprs = "id % 100 AS day", "pmod(hash(id), 2) AS died"
    term_exprs = (f"pmod(hash(id, '{term}'), 5) AS {term}" for term in terms)
    patients_df = spark.range(0, 80_000, numPartitions=4).selectExpr(
        *outcome_exprs, *term_exprs
    )
    to_arrow = type(patients_df).toArrow
    collected = []
    monkeypatch.setattr(
        type(patients_df),
        "toArrow",
        lambda df: collected.append(to_arrow(df)) or collected[-1],
    )
    assert fit_cox(patients_df, terms, time="day", event="died").converged
    assert {
        len(arrow_table)
        for arrow_table in collected
        if arrow_table.column_names == ["payload"]
    } == {1}
