"""Row-level validation of a delivery, so that invalid rows can be returned to the registry."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.functions.dates import is_blank_date, parse_registry_date
from wardstat.operators.joins import keys_fit_broadcast, salted_join
from wardstat.session import scratch_table

ACCEPTED = "accepted"


def with_validation_status(
    df: DataFrame,
    date_cols: Sequence[str],
    persons_df: DataFrame | None,
    *,
    tolerated_days: int = 365
) -> DataFrame:
    """Replace a raw extract's ``malformed`` flag with a ``verdict`` column naming the first failed check.

    The checks are ``malformed_row``, ``malformed_date`` and ``no_person``, followed for stays by
    ``no_admission_date``, ``discharge_before_admission`` and ``faulty_death``. Valid rows are ``accepted``.
    ``date_cols`` are the extract's date columns. ``persons_df`` is None when validating the persons extract.
    """
    has_malformed_date = F.lit(False)
    for column in date_cols:
        has_malformed_date |= parse_registry_date(column).isNull() & ~is_blank_date(
            column
        )
    status = F.when(F.col("malformed"), "malformed_row").when(
        has_malformed_date, "malformed_date"
    )
    enriched_df = df
    if persons_df is not None:
        enriched_df = _with_registration_status(
            df, persons_df, with_death="admission_date" in date_cols
        )
        status = status.when(F.col("_registered").isNull(), "no_person")
    if "admission_date" in date_cols:
        admission_date = parse_registry_date("admission_date")
        discharge_date = parse_registry_date("discharge_date")
        status = (
            status.when(admission_date.isNull(), "no_admission_date")
            .when(discharge_date < admission_date, "discharge_before_admission")
            .when(F.datediff(discharge_date, "_death") > tolerated_days, "faulty_death")
        )
    return enriched_df.select(
        *df.drop("malformed").columns, status.otherwise(ACCEPTED).alias("verdict")
    )


def _with_registration_status(
    df: DataFrame, persons_df: DataFrame, *, with_death: bool
) -> DataFrame:
    """Add ``_registered``, and ``_death`` if requested. An empty id is treated as a regular join key.

    Checking registration only requires the ids with no matching person, so ``df`` is not shuffled if those
    are small enough to broadcast. Otherwise a salted join spreads the catch-all id over many tasks.
    """
    join_key = F.expr("coalesce(id, '') AS _key")
    registered_df = persons_df.groupBy(join_key).agg(
        F.min(parse_registry_date("death_date")).alias("_death"),
        F.lit(True).alias("_registered"),
    )
    id_summary_df = (
        df.groupBy(join_key)
        .agg(F.expr("count(*) AS _rows"))
        .join(registered_df, "_key", "left")
    )
    keyed_df = df.select("*", join_key)
    if not with_death:
        unmatched_ids_df = scratch_table(
            id_summary_df.filter("_registered IS NULL").selectExpr(
                "_key", "TRUE AS _stranger"
            )
        )
        if keys_fit_broadcast(unmatched_ids_df):
            flagged_df = keyed_df.join(F.broadcast(unmatched_ids_df), "_key", "left")
            return flagged_df.withColumn(
                "_registered", F.expr("IF(_stranger, NULL, TRUE)")
            )
    return salted_join(keyed_df, id_summary_df, ["_key"], "_rows")
