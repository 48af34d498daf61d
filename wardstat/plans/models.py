"""Cox models and adjusted survival curves for the study."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.functions.coding import recode
from wardstat.operators.doses import DOSE_HISTORY_COLUMNS, UNCLASSIFIED
from wardstat.operators.shaping import union_tables
from wardstat.operators.survival.adjusted import (
    compute_adjusted_curves,
    compute_adjusted_curves_by_model,
)
from wardstat.operators.survival.cox import fit_cox, fit_cox_models
from wardstat.operators.survival.design import is_complete, with_dummies
from wardstat.operators.survival.fits import CoxFit
from wardstat.operators.survival.life_table import (
    EVENT_COLUMN,
    TIME_COLUMN,
    build_risk_table,
)
from wardstat.operators.survival.prediction import (
    predict_curves_with_ci,
    build_reference_covariates,
)
from wardstat.plans.analysis import Analysis, assign_age_subcohorts, with_immunisation
from wardstat.plans.labels import VACCINATION_STRATA
from wardstat.plans.protocol import (
    DEFAULT_PROTOCOL,
    STUDY_CONDITIONS,
    STUDY_LABS,
    Protocol,
)
from wardstat.session import run_concurrently

# County hospitals and unprotected patients are the reference categories.
_CENTER_TERMS = {
    "type_regional": "Regional Hospital",
    "type_specialized": "Specialized Hospital",
}
_IMMUNISATION_TERMS = {"protected": "Protected", "incomplete": "Incomplete"}

CONFOUNDERS = ("sex", "age", *_CENTER_TERMS, "icu", *STUDY_CONDITIONS)

_RISK_TABLE_STEP = 10


class Models:
    """Cox models for one analysis population, adjusted for ``CONFOUNDERS`` and ``labs``.

    The immunisation models require the columns added by ``with_doses``, which ``Analysis.patients`` includes.
    """

    def __init__(
        self,
        patients: DataFrame,
        protocol: Protocol = DEFAULT_PROTOCOL,
        labs: Sequence[str] = (),
    ):
        self.patients = patients
        self.protocol = protocol
        self.labs = tuple(labs)
        self.adjusters = (*CONFOUNDERS, *labs)
        self.days = range(protocol.horizon_days + 1)
        self.design = (
            with_dummies(patients, "type_center", _CENTER_TERMS)
            .withColumn("vaccination", recode("vaccinated", VACCINATION_STRATA))
            .filter(is_complete(self.adjusters))
        )

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        protocol: Protocol = DEFAULT_PROTOCOL,
        labs: Sequence[str] = (),
        also: Sequence[str] = (),
    ) -> "Models":
        """Build models for the cohort that ``Cohort.read`` loads from ``data_dir``; ``also`` lists extra columns."""
        required_columns = (
            "sex",
            "icu",
            "history",
            *DOSE_HISTORY_COLUMNS,
            *labs,
            *also,
        )
        analysis = Analysis.read(
            spark, data_dir, protocol, with_labs=bool(labs), needing=required_columns
        )
        return cls(analysis.patients, protocol, labs)

    @classmethod
    def read_imputed(
        cls, spark: SparkSession, data_dir: str, protocol: Protocol = DEFAULT_PROTOCOL
    ) -> "Models":
        """Build models adjusted for all ``STUDY_LABS``, imputing missing values. Omits ``id`` and ``center``."""
        columns = (
            "sex",
            "age",
            "type_center",
            "icu",
            "history",
            *STUDY_CONDITIONS,
            "vaccinated",
            *DOSE_HISTORY_COLUMNS,
        )
        return cls(
            Analysis.read_imputed(spark, data_dir, protocol, needing=columns).patients,
            protocol,
            STUDY_LABS,
        )

    @property
    def _age_groups(self) -> DataFrame:
        return assign_age_subcohorts(self.design, self.protocol)

    @property
    def _classified(self) -> DataFrame:
        strata = with_immunisation(self.design, self.protocol)
        return strata.filter(f"immunisation <> '{UNCLASSIFIED}'")

    @property
    def _terms_within_center(self) -> list[str]:
        return [
            "vaccinated",
            *(term for term in self.adjusters if term not in _CENTER_TERMS),
        ]

    def vaccination_fit(self) -> CoxFit:
        """Estimate the effect of at least one effective dose on the hazard of death."""
        return fit_cox(self.design, ("vaccinated", *self.adjusters))

    def matched_fit(self) -> CoxFit:
        """Fit the vaccination model stratified by hospital and admission week."""
        matched = self.design.withColumn(
            "peers", F.expr("trunc(admission_date, 'week') || ' ' || center")
        )
        return fit_cox(matched, self._terms_within_center, strata="peers")

    def untied_fit(self) -> CoxFit:
        """Fit the vaccination model, breaking tied deaths by a hash of ``id``. Survivors are censored at end of day."""
        time_of_day = f"IF({EVENT_COLUMN} = 1, double(conv(left(md5(id), 8), 16, 10)), {2**32}) / {2**32 + 1}"
        jittered = self.design.withColumn(
            "followup", F.expr(f"{TIME_COLUMN} + {time_of_day}")
        )
        return fit_cox(jittered, ("vaccinated", *self.adjusters), time="followup")

    def subcohort_fits(self) -> dict[str, CoxFit]:
        """Fit the vaccination model for each age group, sharing passes over the data."""
        return fit_cox_models(
            self._age_groups, ("vaccinated", *self.adjusters), "subcohort"
        )

    def immunisation_fit(self) -> CoxFit:
        """Fit a model comparing protected and incompletely protected patients with those never vaccinated."""
        design = with_dummies(self._classified, "immunisation", _IMMUNISATION_TERMS)
        return fit_cox(design, (*_IMMUNISATION_TERMS, *self.adjusters))

    def stratified_fit(self) -> CoxFit:
        """Fit a model stratified by vaccination status, with coefficients shared across strata."""
        return fit_cox(self.design, self.adjusters, strata="vaccination")

    def stratified_immunisation_fit(self) -> CoxFit:
        """Fit a model on classified patients, stratified by immunisation status, with shared coefficients."""
        return fit_cox(self._classified, self.adjusters, strata="immunisation")

    def survival_limits(self) -> DataFrame:
        """Predict curves and confidence intervals per stratified ``analysis``, at mean age with all other terms 0."""
        spark = self.patients.sparkSession
        fits = run_concurrently(
            spark, self.stratified_fit, self.stratified_immunisation_fit
        )
        return union_tables(
            predict_curves_with_ci(
                spark, fit, build_reference_covariates(fit, ["age"])
            ).selectExpr(f"'{name}' AS analysis", "*")
            for name, fit in zip(("vaccination", "immunisation"), fits, strict=True)
        )

    def vaccination_curves(self) -> DataFrame:
        """Compute the cohort's expected survival if everyone were vaccinated, and if nobody were."""
        return compute_adjusted_curves(self.design, self.stratified_fit(), self.days)

    def center_curves(self) -> DataFrame:
        """Compute the cohort's expected survival under each hospital's baseline hazard."""
        fit = fit_cox(self.design, self._terms_within_center, strata="center")
        return compute_adjusted_curves(self.design, fit, self.days)

    def subcohort_curves(self) -> DataFrame:
        """Compute ``vaccination_curves`` for each age group, using a separate model per group."""
        subcohorts = self._age_groups
        fits = fit_cox_models(
            subcohorts, self.adjusters, "subcohort", strata="vaccination"
        )
        curves = compute_adjusted_curves_by_model(
            subcohorts, fits, "subcohort", self.days
        )
        return curves.withColumnRenamed("model", "subcohort")

    def immunisation_curves(self) -> DataFrame:
        """Compute the expected survival of classified patients under each immunisation stratum."""
        return compute_adjusted_curves(
            self._classified, self.stratified_immunisation_fit(), self.days
        )

    def risk_tables(self) -> DataFrame:
        """Count modelled patients at risk every ten days, by vaccination and by immunisation status."""
        strata = with_immunisation(self.design, self.protocol).selectExpr(
            "stack(2, 'vaccination', vaccination, 'immunisation', immunisation)"
            " AS (analysis, stratum)",
            "followup_days",
        )
        classified = strata.filter(f"stratum <> '{UNCLASSIFIED}'")
        return build_risk_table(
            classified, ["analysis", "stratum"], self.days[::_RISK_TABLE_STEP]
        )
