"""Panel regressions on the scored history and on the kitchen audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenscope.models.bootstrap import bootstrap_standard_errors
from kitchenscope.models.dummies import compare_covariances, build_sparse_design_matrix
from kitchenscope.models.fixed_effects import fit_within
from kitchenscope.models.grouped import fit_by_group
from kitchenscope.models.instrumented import InstrumentedModel
from kitchenscope.models.panel import (
    HYGIENE_TREND_MODEL,
    PanelSpec,
    demean,
    validate_panel_input,
    decompose_variation,
)
from kitchenscope.models.saved import predict, save_model
from kitchenscope.models.two_way import fit_two_way
from kitchenscope.operators.establishments import (
    compute_first_differences,
    get_reinspections,
)
from kitchenscope.operators.history import add_sequence
from kitchenscope.plans.outputs import write_instrumented_model, write_model
from kitchenscope.queries.inputs import read_table, load_scored_inspections
from kitchenscope.sources.scratch import materialize, create_scratch_dir

AUDIT_MODEL = PanelSpec(
    outcome="demerits",
    regressors=("cooler_temp", "staff_on_duty", "meals_served", "days_since_cleaning"),
    time="visit_time",
)
GAP_MODEL = PanelSpec("hygiene_index", ("days_since_prev", "prev_hygiene_index"))
PERSISTENCE_MODEL = InstrumentedModel(
    outcome="hygiene_index",
    regressors=("prev_hygiene_index", "days_since_prev"),
    instruments=("earliest_index", "earlier_gap"),
)


def _load_audits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "audit_panel")


def _load_history(spark: SparkSession, data_dir: str, *value_cols: str) -> DataFrame:
    return add_sequence(load_scored_inspections(spark, data_dir, *value_cols))


def panel_fixed_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an establishment fixed-effects model with clustered standard errors."""
    return write_model(
        _load_history(spark, data_dir), f"{create_scratch_dir(spark)}/models"
    )


def dummy_ols_hc3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fixed-effects slopes with HC3 errors, an intercept and establishment dummies."""
    history_df = materialize(
        _load_history(spark, data_dir).select("camis", *HYGIENE_TREND_MODEL.variables)
    )
    return write_model(history_df, f"{create_scratch_dir(spark)}/models", errors="HC3")


def model_fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sample size and goodness of fit for the hygiene index fixed-effects model."""
    fit = fit_within(_load_history(spark, data_dir), HYGIENE_TREND_MODEL)
    fit.require_freedom()
    return fit.statistics()


def panel_fit_by_borough(
    spark: SparkSession, data_dir: str, group: str = "boro"
) -> DataFrame:
    """Fit the hygiene index fixed-effects model separately for each group (borough by default)."""
    return fit_by_group(
        _load_history(spark, data_dir, group), HYGIENE_TREND_MODEL, group
    )


def inspection_gap_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of the time between inspections on the hygiene index."""
    reinspections_df = get_reinspections(
        load_scored_inspections(spark, data_dir), "hygiene_index"
    )
    return fit_within(reinspections_df, GAP_MODEL).coefficients()


def instrumented_panel_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hygiene persistence and the inspection gap effect with instrumental variables.

    The gap is endogenous because poor results lead to earlier reinspection.
    """
    differences_df = compute_first_differences(load_scored_inspections(spark, data_dir))
    return write_instrumented_model(
        differences_df, f"{create_scratch_dir(spark)}/models", PERSISTENCE_MODEL
    )


def panel_input_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report the audit values that a fit would drop or a strict cast would reject."""
    return validate_panel_input(
        _load_audits(spark, data_dir), AUDIT_MODEL, "audit_id", strict
    )


def panel_demean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demean each audit variable by establishment, using complete cases only."""
    within_cols = [f"{name}_within" for name in AUDIT_MODEL.variables]
    demeaned_df = demean(_load_audits(spark, data_dir), AUDIT_MODEL)
    return demeaned_df.select("audit_id", "camis", "entity_rows", *within_cols)


def regressor_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each audit variable's variation within and between establishments."""
    return decompose_variation(
        _load_audits(spark, data_dir), [*AUDIT_MODEL.variables, "seats"]
    )


def audit_panel_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the fixed-effects model of audit demerits with clustered standard errors."""
    return fit_within(_load_audits(spark, data_dir), AUDIT_MODEL).coefficients()


def slope_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit model's clustered and HC3 covariance matrices, for joint tests of slopes."""
    audits_df = _load_audits(spark, data_dir)
    return compare_covariances(audits_df, fit_within(audits_df, AUDIT_MODEL))


def entity_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the audits' dummy-variable design matrix in sparse long format."""
    return build_sparse_design_matrix(
        _load_audits(spark, data_dir), AUDIT_MODEL, "audit_id"
    )


def predict_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the audit model, then return predicted demerits and residuals."""
    audits_df = _load_audits(spark, data_dir)
    model_dir = f"{create_scratch_dir(spark)}/models"
    fit = fit_within(audits_df, AUDIT_MODEL)
    fit.require_freedom()
    save_model(fit, model_dir)
    predictions_df = predict(audits_df, model_dir)
    return predictions_df.select(
        "audit_id", "camis", "entity_effect", "predicted", "residual"
    )


def cluster_bootstrap_errors(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Estimate the audit model's standard errors with a cluster bootstrap over establishments."""
    return bootstrap_standard_errors(
        fit_within(_load_audits(spark, data_dir), AUDIT_MODEL), seed=seed
    )


def two_way_fixed_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the audit model with added month fixed effects to control for seasonality and trend."""
    fit = fit_two_way(_load_audits(spark, data_dir), AUDIT_MODEL)
    n_obs = F.lit(fit.n_obs).cast("long").alias("n_obs")
    return fit.coefficients().select("term", "estimate", "std_error", n_obs)
