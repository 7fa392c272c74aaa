"""Specify, validate and demean panel data: repeated observations of the same entities."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from kitchenscope.errors import InputError
from kitchenscope.functions.columns import (
    all_not_null,
    snap_to_zero,
    finite_or_null,
    named,
)
from kitchenscope.functions.dates import column_as_timestamp
from kitchenscope.functions.text import parse_number
from kitchenscope.operators.skew import broadcast_or_salted_join
from kitchenscope.schemas import require_columns
from kitchenscope.sources.scratch import materialize


@dataclass(frozen=True)
class PanelSpec:
    """The outcome, regressor, entity and time columns of a panel regression.

    The time column is used for month effects and input validation, but not for entity effects.
    """

    outcome: str
    regressors: Sequence[str]
    entity: str = "camis"
    time: str = "inspection_date"

    def __post_init__(self) -> None:
        if not self.regressors or len({self.entity, *self.variables}) <= len(
            self.variables
        ):
            raise InputError(
                "a panel needs regressors, and each column can play only one part"
            )

    @property
    def variables(self) -> list[str]:
        """The outcome column name, followed by the regressor column names."""
        return [self.outcome, *self.regressors]


# Trend in an establishment's hygiene index across inspections, controlling for critical violations.
HYGIENE_TREND_MODEL = PanelSpec(
    "hygiene_index", ("inspection_number", "critical_violations")
)


def _is_string_column(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, StringType)


def _try_cast_double(df: DataFrame, name: str) -> Column:
    column = named(name)
    return (
        parse_number(column)
        if _is_string_column(df, name)
        else finite_or_null(column.cast("double"))
    )


def cast_model_variable(df: DataFrame, name: str) -> Column:
    """Cast a column to a finite double or null. A non-numeric string fails the job."""
    value = _try_cast_double(df, name)
    if not _is_string_column(df, name):
        return value
    error_message = F.concat(
        F.lit(f"column {name} holds a value that is not a number: "), named(name)
    )
    return F.when(
        named(name).isNotNull(), F.coalesce(value, F.raise_error(error_message))
    )


def filter_complete_cases(df: DataFrame, panel: PanelSpec) -> DataFrame:
    """Keep rows with a non-null entity and finite variables, cast to double. Time is not checked."""
    required_cols = [panel.entity, *panel.variables]
    require_columns(df, required_cols, "a panel model")
    numeric_cols = {name: cast_model_variable(df, name) for name in panel.variables}
    return df.withColumns(numeric_cols).filter(all_not_null(required_cols))


def validate_panel_input(
    df: DataFrame, panel: PanelSpec, row_id_col: str, strict: bool = False
) -> DataFrame:
    """Return one row per missing or invalid value, flagging whether a fit would drop its row.

    With `strict`, invalid values raise an `InputError` that lists the affected columns.
    """
    require_columns(
        df, [row_id_col, panel.entity, panel.time, *panel.variables], "a panel check"
    )
    parsed_cols = {
        panel.entity: named(panel.entity),
        panel.time: column_as_timestamp(df, panel.time),
        **{name: _try_cast_double(df, name) for name in panel.variables},
    }
    dtypes = dict(df.dtypes)

    def validate_column(name: str) -> Column:
        is_missing = named(name).isNull()
        if dtypes[name] in ("float", "double"):
            is_missing |= F.isnan(named(name))
        issue = F.struct(
            F.lit(name).alias("column_name"),
            F.when(is_missing, "missing").otherwise("invalid").alias("problem"),
            F.lit(name != panel.time).alias("drops_row"),
        )
        return F.when(parsed_cols[name].isNull(), issue)

    checks_df = df.select(
        row_id_col, F.inline(F.array(*map(validate_column, parsed_cols)))
    )
    issues_df = checks_df.dropna(subset=["problem"])
    if strict:
        invalid_df = issues_df.filter(F.col("problem") == "invalid")
        invalid_cols = invalid_df.agg(
            F.sort_array(F.collect_set("column_name"))
        ).first()[0]
        if invalid_cols:
            raise InputError(
                f"invalid values in these panel columns: {', '.join(invalid_cols)}"
            )
    return issues_df


def demean(df: DataFrame, panel: PanelSpec) -> DataFrame:
    """Return the complete cases with `entity_rows` and entity-demeaned `<name>_within` columns."""
    complete_df = filter_complete_cases(df, panel)
    means_df = complete_df.groupBy(panel.entity).agg(
        F.count("*").alias("entity_rows"),
        F.array(*[F.avg(named(name)) for name in panel.variables]).alias("_means"),
    )
    demeaned_cols = {
        f"{name}_within": snap_to_zero(named(name) - F.col("_means")[index])
        for index, name in enumerate(panel.variables)
    }
    joined_df = broadcast_or_salted_join(
        complete_df, materialize(means_df), [panel.entity]
    )
    return joined_df.withColumns(demeaned_cols).drop("_means")


def decompose_variation(
    df: DataFrame, variables: Sequence[str], entity_col: str = "camis"
) -> DataFrame:
    """Compute within- and between-entity standard deviations over each variable's finite values.

    A variable that is constant within every entity is flagged as `absorbed` by the entity effects.
    """
    require_columns(df, [entity_col, *variables], "a variation report")

    def profile_column(column: Column) -> Column:
        varies = F.min(column) < F.max(column)
        return F.struct(
            F.count(column).alias("rows"),
            F.avg(column).alias("mean"),
            varies.alias("varies"),
            F.when(varies, F.var_pop(column)).otherwise(0.0).alias("variance"),
        )

    profiles = F.array(
        *[profile_column(cast_model_variable(df, name)) for name in variables]
    ).alias("profiles")
    entity_stats_df = materialize(
        df.dropna(subset=[entity_col]).groupBy(entity_col).agg(profiles)
    )

    def weighted_mean(index: int, value: Column) -> Column:
        row_count = F.col("profiles")[index].rows
        return F.try_divide(F.sum(row_count * value), F.sum(row_count))

    stats_cols = [F.col("profiles")[index] for index in range(len(variables))]
    means = entity_stats_df.agg(
        *[weighted_mean(index, stats["mean"]) for index, stats in enumerate(stats_cols)]
    ).first()
    reports = [
        F.struct(
            F.lit(variables[index]).alias("variable"),
            F.coalesce(F.sum(stats.rows), F.lit(0)).alias("n_obs"),
            F.count_if(stats.rows > 0).alias("n_entities"),
            F.count_if(stats.varies).alias("varying_entities"),
            (F.count_if(stats.varies) == 0).alias("absorbed"),
            weighted_mean(index, stats["mean"]).alias("mean"),
            F.sqrt(weighted_mean(index, stats.variance)).alias("within_sd"),
            F.sqrt(weighted_mean(index, (stats["mean"] - means[index]) ** 2)).alias(
                "between_sd"
            ),
        )
        for index, stats in enumerate(stats_cols)
    ]
    return entity_stats_df.agg(F.array(*reports).alias("reports")).select(
        F.inline("reports")
    )
