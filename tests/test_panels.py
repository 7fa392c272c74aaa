"""Validate the panel models against dense least squares with explicit dummy variables."""

import math
from dataclasses import replace
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from kitchenscope.errors import InputError, ModelError
from kitchenscope.functions.dates import month_index, parse_date
from kitchenscope.functions.distributions import (
    student_t_critical_value,
    student_t_p_value,
)
from kitchenscope.models.bootstrap import bootstrap_standard_errors
from kitchenscope.models.dummies import hc3_coefficients
from kitchenscope.models.fixed_effects import fit_within
from kitchenscope.models.grouped import fit_by_group
from kitchenscope.models.panel import (
    HYGIENE_TREND_MODEL,
    PanelSpec,
    validate_panel_input,
)
from kitchenscope.models.two_way import fit_two_way
from kitchenscope.queries import panels
from kitchenscope.queries.panels import AUDIT_MODEL, GAP_MODEL
from kitchenscope.sources.files import create_small_dataframe
from tests.helpers import (
    assert_same_rows,
    load_table,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)

TREND_SCHEMA = (
    "camis string, inspection_number int, critical_violations int, hygiene_index double"
)

# (critical_violations, hygiene_index) pairs for each establishment, in inspection order.
EXAMPLE_PANEL = {
    "a": [(2, 50), (0, 22), (1, 33), (0, 15)],
    "b": [(3, 80), (1, 49), (2, 66)],
    "c": [(0, 12), (2, 41), (1, 20)],
}


def create_trend_df(spark, histories):
    rows = [
        (c, n, *obs)
        for c, history in histories.items()
        for n, obs in enumerate(history, 1)
    ]
    return create_small_dataframe(spark, rows, TREND_SCHEMA)


@pytest.fixture(scope="module")
def audits(spark, small_data):
    return spark.read.parquet(f"{small_data}/audit_panel.parquet")


def fit_dense_model(pdf, spec, *extra_effects):
    """Partial out the fixed-effect dummies, fit OLS, and return coefficient rows and residuals."""
    entity_dummies = pd.get_dummies(pdf[spec.entity]).to_numpy(float)
    dummies = np.hstack(
        [entity_dummies, *[pd.get_dummies(pdf[name]) for name in extra_effects]]
    )
    values = pdf[spec.variables].to_numpy(float)
    residualized = values - dummies @ np.linalg.lstsq(dummies, values)[0]
    y, x = residualized[:, 0], residualized[:, 1:]
    slopes = np.linalg.lstsq(x, y)[0]
    residuals = y - x @ slopes
    influence = entity_dummies.T @ (x * residuals[:, None]) @ np.linalg.inv(x.T @ x)
    std_errors = np.sqrt((influence**2).sum(axis=0) * len(x) / (len(x) - len(slopes)))
    dof = len(x) - len(slopes) - entity_dummies.shape[1]
    rows = [
        compute_inference_stats(
            term,
            slope,
            std_error,
            student_t_p_value(slope / std_error, dof),
            student_t_critical_value(dof),
        )
        for term, slope, std_error in zip(
            spec.regressors, slopes, std_errors, strict=True
        )
    ]
    return rows, residuals


def compute_inference_stats(term, estimate, std_error, p_value, critical_value):
    return {
        "term": term,
        "estimate": estimate,
        "std_error": std_error,
        "statistic": estimate / std_error,
        "p_value": p_value if p_value >= 1e-9 else 0.0,
        "ci_low": estimate - critical_value * std_error,
        "ci_high": estimate + critical_value * std_error,
    }


def fit_dense_hc3(pdf):
    entity_counts = pdf["camis"].value_counts()
    reference_entity, *other_entities = sorted(entity_counts.index)
    columns = {
        "const": np.ones(len(pdf)),
        **{n: pdf[n] for n in HYGIENE_TREND_MODEL.regressors},
    }
    columns |= {f"ent_{camis}": pdf["camis"] == camis for camis in other_entities}
    x = np.column_stack(list(columns.values())).astype(float)
    y = pdf["hygiene_index"].to_numpy()
    x_pinv = np.linalg.pinv(x)
    one_minus_leverage = 1 - np.einsum("ij,ji->i", x, x_pinv)
    weights = (
        np.divide(
            y - x @ x_pinv @ y,
            one_minus_leverage,
            out=np.zeros(len(y)),
            where=one_minus_leverage > 1e-10,
        )
        ** 2
    )
    std_errors = np.sqrt(x_pinv**2 @ weights)
    critical_value = NormalDist().inv_cdf(0.975)
    for term, estimate, std_error in zip(columns, x_pinv @ y, std_errors, strict=True):
        term_entities = (
            []
            if term in HYGIENE_TREND_MODEL.regressors
            else [reference_entity, term.removeprefix("ent_")]
        )
        if any(entity_counts.get(camis) == 1 for camis in term_entities):
            yield dict.fromkeys(compute_inference_stats(term, 0, 1, 0, 0)) | {
                "term": term,
                "estimate": estimate,
            }
        else:
            yield compute_inference_stats(
                term,
                estimate,
                std_error,
                math.erfc(abs(estimate / std_error) / 2**0.5),
                critical_value,
            )


def test_example_panel_matches_known_estimates(spark):
    df = create_trend_df(spark, EXAMPLE_PANEL)
    fit = fit_within(df, HYGIENE_TREND_MODEL)
    assert fit.slopes == pytest.approx([-1.839450, 14.577982], abs=1e-6)
    assert np.diag(fit.clustered_covariance()) ** 0.5 == pytest.approx(
        [0.722793, 0.468738], abs=1e-6
    )
    uncorrected_std_errors = (
        np.diag(fit.clustered_covariance(small_sample=False)) ** 0.5
    )
    assert uncorrected_std_errors == pytest.approx([0.646486, 0.419252], abs=1e-6)
    expected_stats = ("clustered", 10, 3, 5, 29.643731, 0.981799, 0.993591)
    assert tuple(fit.statistics().first()) == pytest.approx(expected_stats, abs=1e-6)
    expected = [
        ("const", 23.665138, 3.690974),
        ("critical_violations", 14.577982, 1.186902),
        ("ent_b", 15.857798, 2.809841),
        ("ent_c", -10.230887, 2.628004),
        ("inspection_number", -1.839450, 1.137734),
    ]
    actual = collect_sorted_tuples(
        hc3_coefficients(df, fit), "term", "estimate", "std_error"
    )
    assert actual == [pytest.approx(row, abs=1e-6) for row in expected]


def test_hygiene_index_models_match_reference(spark, any_data):
    history = pd.DataFrame(run_sql("scored_history", any_data))
    coefficients, residuals = fit_dense_model(history, HYGIENE_TREND_MODEL)
    assert_same_rows(panels.panel_fixed_effects(spark, any_data), coefficients, 1e-7)
    assert_same_rows(
        panels.dummy_ols_hc3(spark, any_data), list(fit_dense_hc3(history)), 1e-6
    )

    y = history["hygiene_index"]
    n_entities = history["camis"].nunique()
    deviations = y - y.groupby(history["camis"]).transform("mean"), y - y.mean()
    r_squared = [
        1 - residuals @ residuals / (deviation @ deviation) for deviation in deviations
    ]
    counts = len(y), n_entities, len(y) - n_entities - 2
    actual = panels.model_fit_statistics(spark, any_data).first()
    assert actual[:4] == ("clustered", *counts)
    assert actual[4:] == pytest.approx((residuals @ residuals, *r_squared), 1e-9)


def test_inspection_gap_effect_matches_reference(spark, any_data):
    history = pd.DataFrame(run_sql("scored_history", any_data)).sort_values(
        "inspection_date"
    )
    history["prev_hygiene_index"] = history.groupby("camis")["hygiene_index"].shift()
    repeat_inspections = history[history["prev_inspection_date"] > "1900-01-01"]
    expected, _ = fit_dense_model(repeat_inspections, GAP_MODEL)
    assert_same_rows(panels.inspection_gap_effect(spark, any_data), expected, 1e-7)


def expected_group_fits(pdf, spec, group_col):
    for group_key, group in pdf.groupby(group_col):
        counts = {"n_obs": len(group), "n_entities": group[spec.entity].nunique()}
        fits = [{"term": term} for term in spec.regressors]
        x = group[list(spec.regressors)]
        rank = np.linalg.matrix_rank(
            x - x.groupby(group[spec.entity]).transform("mean")
        )
        if rank == len(fits) < counts["n_obs"] - counts["n_entities"]:
            fits, _ = fit_dense_model(group, spec)
        for fit in fits:
            yield {
                group_col: group_key,
                **counts,
                **{n: fit.get(n) for n in ("term", "estimate", "std_error")},
            }


def test_fits_per_borough(spark, any_data):
    history = pd.DataFrame(run_sql("described_history", any_data))
    expected = list(expected_group_fits(history, HYGIENE_TREND_MODEL, "boro"))
    assert_same_rows(panels.panel_fit_by_borough(spark, any_data), expected, 1e-7)


def test_fits_per_group_with_four_regressors(spark, small_data, audits):
    cases = pd.DataFrame(run_sql("complete_audits", small_data))
    expected = list(
        expected_group_fits(
            cases.assign(end=cases["camis"].str[-1]), AUDIT_MODEL, "end"
        )
    )
    actual = fit_by_group(
        audits.withColumn("end", F.substring("camis", -1, 1)), AUDIT_MODEL, "end"
    )
    assert_same_rows(actual, expected, 1e-7)


def test_degenerate_groups_do_not_block_other_fits(spark):
    histories = {
        "collinear": [(n, n * n) for n in range(6)],
        "constant": [(1, n * n) for n in range(6)],
        "fine": EXAMPLE_PANEL["a"],
        "short": EXAMPLE_PANEL["b"],
    }
    df = create_trend_df(spark, histories).withColumn("kind", F.col("camis"))
    fits = collect_dicts(fit_by_group(df, HYGIENE_TREND_MODEL, "kind"))
    assert len(fits) == 8
    assert {
        fit["kind"]
        for fit in fits
        if (fit["estimate"], fit["std_error"]) != (None, None)
    } == {"fine"}


@pytest.mark.parametrize("single", ["0", "z"])
def test_hc3_with_singleton_entity(spark, single):
    df = create_trend_df(spark, {**EXAMPLE_PANEL, single: [(1, 30)]})
    actual = hc3_coefficients(df, fit_within(df, HYGIENE_TREND_MODEL))
    assert_same_rows(actual, list(fit_dense_hc3(pd.DataFrame(collect_dicts(df)))))


def test_audit_coefficients_and_predictions_match_reference(spark, any_data):
    cases = pd.DataFrame(run_sql("complete_audits", any_data))
    coefficients, _ = fit_dense_model(cases, AUDIT_MODEL)
    assert_same_rows(panels.audit_panel_fit(spark, any_data), coefficients, 1e-7)

    def apply_slopes(pdf):
        return sum(pdf[row["term"]] * row["estimate"] for row in coefficients)

    audits_pdf = pd.DataFrame(load_table(any_data, "audit_panel")).replace(
        [np.inf, -np.inf], np.nan
    )
    effects = (cases["demerits"] - apply_slopes(cases)).groupby(cases["camis"]).mean()
    expected = audits_pdf[["audit_id", "camis"]].assign(
        entity_effect=audits_pdf["camis"].map(effects)
    )
    expected["predicted"] = expected["entity_effect"] + apply_slopes(audits_pdf)
    expected["residual"] = audits_pdf["demerits"] - expected["predicted"]
    expected = expected.replace({np.nan: None}).to_dict("records")
    assert_same_rows(panels.predict_with_saved_model(spark, any_data), expected, 1e-7)


def test_full_covariance_matrices_match_reference(spark, any_data):
    cases = pd.DataFrame(run_sql("complete_audits", any_data))
    terms = list(AUDIT_MODEL.regressors)
    entity_dummies = pd.get_dummies(cases["camis"]).to_numpy(float)
    x = np.hstack([cases[terms], entity_dummies])
    y = cases["demerits"].to_numpy()
    x_pinv = np.linalg.pinv(x)
    influence = x_pinv[: len(terms)] * (y - x @ x_pinv @ y)
    one_minus_leverage = 1 - np.einsum("ij,ji->i", x, x_pinv)
    row_influence = (
        influence[:, one_minus_leverage > 1e-10]
        / one_minus_leverage[one_minus_leverage > 1e-10]
    )
    entity_influence = (
        influence @ entity_dummies * math.sqrt(len(y) / (len(y) - len(terms)))
    )
    actual = pd.DataFrame(collect_dicts(panels.slope_covariance(spark, any_data)))
    for cov_type, contributions in {
        "clustered": entity_influence,
        "hc3": row_influence,
    }.items():
        matrix = actual.pivot(index="term", columns="other_term", values=cov_type).loc[
            terms, terms
        ]
        assert matrix.to_numpy() == pytest.approx(contributions @ contributions.T, 1e-7)


def test_coefficients_are_invariant_to_shifts_and_ordering(spark, audits):
    shifted_df = audits.withColumns(
        {
            "demerits": F.col("demerits") + F.hash("camis") % 1000,
            "meals_served": F.col("meals_served") + 10**9,
        }
    )
    reordered_spec = replace(AUDIT_MODEL, regressors=AUDIT_MODEL.regressors[::-1])
    actual = fit_within(shifted_df.repartition(5), reordered_spec).coefficients()
    assert_same_rows(actual, fit_within(audits, AUDIT_MODEL).coefficients(), 1e-6)


def test_degenerate_models_raise_descriptive_errors(spark, audits):
    with pytest.raises(ModelError, match="constant within every entity: seats"):
        fit_within(
            audits.withColumn("seats", F.col("seats") / 7),
            PanelSpec("demerits", ["seats"]),
        )
    with pytest.raises(ModelError, match="collinear"):
        collinear_df = audits.withColumn("celsius", (F.col("cooler_temp") - 32) / 1.8)
        fit_within(collinear_df, PanelSpec("demerits", ["cooler_temp", "celsius"]))
    with pytest.raises(ModelError, match="no complete cases"):
        fit_within(audits.where("camis IS NULL"), AUDIT_MODEL)
    with pytest.raises(ModelError, match="no degrees of freedom"):
        fit_within(
            create_trend_df(spark, {"b": EXAMPLE_PANEL["b"]}), HYGIENE_TREND_MODEL
        ).coefficients()
    with pytest.raises(InputError, match="only one part"):
        PanelSpec("demerits", ["demerits"])


def test_constant_outcome_has_null_test_statistics(spark, audits):
    fit = fit_within(audits.withColumn("demerits", F.lit(0.1)), AUDIT_MODEL)
    assert {row[1:] for row in collect_sorted_tuples(fit.coefficients())} == {
        (0, 0, None, None, 0, 0)
    }
    assert fit.statistics().first()[-3:] == (0, None, None)


def test_input_validation_reports_invalid_columns(spark, audits):
    with pytest.raises(InputError, match="columns: demerits, visit_time"):
        invalid_df = audits.withColumns(
            {"demerits": F.lit(math.inf), "visit_time": F.lit("noon")}
        )
        validate_panel_input(invalid_df, AUDIT_MODEL, "audit_id", strict=True)
    with pytest.raises(
        SparkRuntimeException, match="cooler_temp holds a value that is not a number"
    ):
        fit_within(audits.withColumn("cooler_temp", F.col("visit_time")), AUDIT_MODEL)


def load_dated_audits(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/audit_panel.parquet")
    months = dict(
        df.select("audit_id", month_index(parse_date(F.col("visit_time")))).collect()
    )
    cases = pd.DataFrame(run_sql("complete_audits", data_dir))
    return cases.assign(month=cases["audit_id"].map(months)).dropna(subset="month")


def test_two_way_fixed_effects_match_reference(spark, any_data):
    cases = load_dated_audits(spark, any_data)
    expected = [
        {name: row[name] for name in ("term", "estimate", "std_error")}
        | {"n_obs": len(cases)}
        for row in fit_dense_model(cases, AUDIT_MODEL, "month")[0]
    ]
    assert_same_rows(panels.two_way_fixed_effects(spark, any_data), expected)


@pytest.mark.parametrize("dense_months", [0, 100])
def test_two_way_fit_handles_disconnected_panel(spark, dense_months):
    rng = np.random.default_rng(8)
    rows = [
        (entity, f"{2000 + entity % 2}-0{rng.integers(1, 4)}-15", *rng.normal(size=2))
        for entity in rng.integers(0, 20, 150).tolist()
    ]
    df = create_small_dataframe(
        spark,
        [*rows, (99, "2030-01-01", 1, 1)],
        "id int, day string, y double, x double",
    )
    spec = PanelSpec("y", ["x"], "id", "day")
    [expected], _ = fit_dense_model(pd.DataFrame(collect_dicts(df)), spec, "day")
    actual = fit_two_way(df, spec, dense_months).coefficients().first()
    assert actual[1:3] == pytest.approx(
        (expected["estimate"], expected["std_error"]), 1e-9
    )


def test_two_way_fit_raises_on_non_convergence_or_absorbed_regressor(spark, audits):
    with pytest.raises(ModelError, match="did not converge"):
        fit_two_way(audits, AUDIT_MODEL, max_iterations=2)
    age = F.year(parse_date(F.col("visit_time"))) - F.col("seats") / 3
    with pytest.raises(ModelError, match="absorb age"):
        fit_two_way(
            audits.withColumn("age", age),
            replace(AUDIT_MODEL, regressors=["cooler_temp", "age"]),
        )


def test_bootstrap_matches_entity_resampling(spark, medium_data):
    cases = pd.DataFrame(run_sql("complete_audits", medium_data))
    groups = [
        group[AUDIT_MODEL.variables].astype(float)
        for _, group in cases.groupby("camis")
    ]
    demeaned = [(group - group.mean()).to_numpy() for group in groups]
    rng, slopes = np.random.default_rng(0), []
    for sampled_entities in rng.integers(0, len(demeaned), (2000, len(demeaned))):
        sample = np.vstack([demeaned[entity] for entity in sampled_entities])
        slopes.append(np.linalg.lstsq(sample[:, 1:], sample[:, 0])[0])

    actual = collect_dicts(panels.cluster_bootstrap_errors(spark, medium_data))
    assert [row["bootstrap_std_error"] for row in actual] == pytest.approx(
        np.std(slopes, axis=0), 0.1
    )
    assert {(row["n_entities"], row["replicates"]) for row in actual} == {
        (len(groups), 1000)
    }
    repartitioned_df = spark.read.parquet(
        f"{medium_data}/audit_panel.parquet"
    ).repartition(7)
    fit = fit_within(repartitioned_df, AUDIT_MODEL)
    assert_same_rows(
        bootstrap_standard_errors(replace(fit, entities=fit.entities.repartition(3))),
        actual,
    )
    assert collect_dicts(bootstrap_standard_errors(fit, seed=1))[0] != pytest.approx(
        actual[0]
    )


def test_bootstrap_discards_singular_replicates(spark):
    fit = fit_within(create_trend_df(spark, EXAMPLE_PANEL), HYGIENE_TREND_MODEL)
    assert 900 < bootstrap_standard_errors(fit).first().replicates < 990
