"""Save a fixed-effects model and generate predictions from it without refitting."""

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchenscope.errors import InputError
from kitchenscope.functions.columns import snap_to_zero, finite_or_null, number
from kitchenscope.models.fixed_effects import WithinFit, dot
from kitchenscope.models.panel import PanelSpec, cast_model_variable
from kitchenscope.operators.skew import broadcast_or_salted_join
from kitchenscope.schemas import require_columns
from kitchenscope.sources.files import read_json, write_json, write_parquet


def save_model(fit: WithinFit, model_dir: str) -> None:
    """Write the entity effects as Parquet and the slopes as JSON.

    The JSON is cleared first and written last, so slopes are never paired with another fit's effects.
    """
    spark = fit.entities.sparkSession
    write_json(spark, f"{model_dir}/model.json", None)
    effects_df = fit.entities.select(
        fit.panel.entity, fit.effect().alias("entity_effect")
    )
    write_parquet(effects_df, f"{model_dir}/entity_effects")
    model = {"panel": asdict(fit.panel), "slopes": fit.slopes.tolist()}
    write_json(spark, f"{model_dir}/model.json", model)


def predict(df: DataFrame, model_dir: str) -> DataFrame:
    """Add `entity_effect`, `predicted` and `residual`, each null where its inputs are missing."""
    spark = df.sparkSession
    model = read_json(spark, f"{model_dir}/model.json")
    if model is None:
        raise InputError(f"no finished model in {model_dir}")
    panel = PanelSpec(**model["panel"])
    require_columns(df, [panel.entity, *panel.regressors], "a prediction")
    regressors = [cast_model_variable(df, name) for name in panel.regressors]
    predicted = F.col("entity_effect") + dot(model["slopes"], regressors)
    outcome = (
        cast_model_variable(df, panel.outcome)
        if panel.outcome in df.columns
        else number(None)
    )
    effects_df = spark.read.parquet(f"{model_dir}/entity_effects")
    return broadcast_or_salted_join(df, effects_df, [panel.entity], "left").withColumns(
        {
            "predicted": predicted,
            "residual": snap_to_zero(finite_or_null(outcome - predicted)),
        }
    )
