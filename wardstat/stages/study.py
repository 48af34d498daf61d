"""Stage definitions for the study pipeline, with the tables each stage reads and writes."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from wardstat.operators.doses import with_doses
from wardstat.plans.analysis import Analysis
from wardstat.plans.models import Models
from wardstat.plans.protocol import STUDY_LABS, Protocol
from wardstat.session import scratch_table
from wardstat.sources.registry import Registry
from wardstat.sources.staging import staged_name
from wardstat.sources.store import Store
from wardstat.stages import cohort, models, tables

_ANALYSIS_TABLE = "analysis_table"
_DOSES_TABLE = staged_name("doses")
_FULL_MODEL = "cox_vaccination_model"
_REFINED_MODEL = "cox_refined_model"


class Stage(NamedTuple):
    """A pipeline stage whose ``run`` takes the ``inputs`` tables and writes ``outputs`` (main output listed first)."""

    name: str
    inputs: Sequence[str]
    outputs: Sequence[str]
    run: Callable[..., object]

    def complete(self, store: Store, settings: tuple) -> str:
        """Run the stage unless its stored outputs are up to date, and return ``reused`` or ``computed``."""
        if store.is_sealed(self.name, settings, [*self.inputs, *self.outputs]):
            return "reused"
        self.run(*map(store.load, self.inputs))
        store.seal(self.name, settings)
        return "computed"


def _build_preparation_stages(
    registry: Registry,
    store: Store,
    protocol: Protocol,
    with_labs: bool,
    impute_labs: bool,
) -> list[Stage]:
    def write_analysis_table(study_cohort: DataFrame, annex: DataFrame) -> None:
        cohort.store_analysis_table(store, Analysis(study_cohort, protocol), annex)

    write_cohort = partial(
        cohort.store_cohort, store, registry, protocol, with_labs=with_labs
    )
    write_imputed_cohort = partial(cohort.store_imputed_cohort, store)
    write_study_cohort = partial(cohort.store_study_cohort, store)
    return [
        Stage("cohort_build", [], ["cohort", _DOSES_TABLE], write_cohort),
        *(
            [
                Stage(
                    "cohort_impute_labs",
                    ["cohort"],
                    ["imputed_cohort"],
                    write_imputed_cohort,
                )
            ]
            if impute_labs
            else []
        ),
        Stage(
            "study_cohort",
            ["imputed_cohort" if impute_labs else "cohort"],
            ["study_cohort", "annex"],
            write_study_cohort,
        ),
        Stage(
            "analysis_table",
            ["study_cohort", "annex"],
            [_ANALYSIS_TABLE, "analysis_annex"],
            write_analysis_table,
        ),
    ]


def _build_table_stage(
    store: Store, name: str, write: Callable, source: str = _ANALYSIS_TABLE
) -> Stage:
    return Stage(name, [source], [name], partial(write, store))


def _build_model_stage(
    store: Store, protocol: Protocol, name: str, write: Callable, *further: str
) -> Stage:
    """Build a model stage that reads the analysis table and any ``further`` input tables.

    Models adjust for all available study labs, or only for those in the refined model if it is an input.
    """

    def run(patients: DataFrame, *extra_dfs: DataFrame) -> None:
        extra_inputs = dict(zip(further, extra_dfs, strict=True))
        if _DOSES_TABLE in extra_inputs:
            patients = scratch_table(
                with_doses(
                    patients,
                    extra_inputs[_DOSES_TABLE],
                    lag_days=protocol.dose_lag_days,
                )
            )
        available_terms = patients.columns
        if _REFINED_MODEL in extra_inputs:
            available_terms = [
                row.term for row in extra_inputs[_REFINED_MODEL].collect()
            ]
        write(
            store,
            Models(
                patients,
                protocol,
                [lab for lab in STUDY_LABS if lab in available_terms],
            ),
        )

    return Stage(name, [_ANALYSIS_TABLE, *further], [name], run)


def build_study_phases(
    registry: Registry,
    store: Store,
    protocol: Protocol,
    with_labs: bool,
    impute_labs: bool,
) -> list[list[Stage]]:
    """Return the study's stages grouped into sequential phases. Stages within a phase are independent.

    If ``with_labs`` is set, the vaccination model is refined and all later models adjust for the labs it
    retains. ``impute_labs`` adds a stage that imputes missing lab values.
    """

    def write_refined_model(patients: DataFrame, full_model: DataFrame) -> None:
        all_lab_models = Models(patients, protocol, STUDY_LABS)
        models.store_refined_model(
            store, all_lab_models, models.refine_models(all_lab_models, full_model)
        )

    table_stage = partial(_build_table_stage, store)
    model_stage = partial(_build_model_stage, store, protocol)
    refined_inputs = [_REFINED_MODEL] if with_labs else []
    primary_stages = [
        table_stage("table_one", tables.store_table_one),
        table_stage("wave_tables", tables.store_wave_tables),
        table_stage(
            "center_province_tables", tables.store_place_tables, "analysis_annex"
        ),
        model_stage(_FULL_MODEL, models.store_vaccination_model),
    ]
    secondary_stages = [
        model_stage(
            "adjusted_curves_by_vaccination",
            models.store_vaccination_curves,
            *refined_inputs
        ),
        model_stage(
            "cox_subcohort_models", models.store_subcohort_models, *refined_inputs
        ),
        model_stage(
            "adjusted_curves_by_subcohort",
            models.store_subcohort_curves,
            *refined_inputs
        ),
        model_stage(
            "cox_immunisation_model",
            models.store_immunisation_model,
            _DOSES_TABLE,
            *refined_inputs
        ),
        model_stage(
            "adjusted_curves_by_immunisation",
            models.store_immunisation_curves,
            _DOSES_TABLE,
            *refined_inputs
        ),
        model_stage(
            "risk_tables", models.store_risk_tables, _DOSES_TABLE, *refined_inputs
        ),
    ]
    preparation_phases = [
        [stage]
        for stage in _build_preparation_stages(
            registry, store, protocol, with_labs, impute_labs
        )
    ]
    if not with_labs:
        return [*preparation_phases, primary_stages + secondary_stages]
    refinement_stage = Stage(
        _REFINED_MODEL,
        [_ANALYSIS_TABLE, _FULL_MODEL],
        [_REFINED_MODEL],
        write_refined_model,
    )
    return [*preparation_phases, primary_stages, [refinement_stage], secondary_stages]
