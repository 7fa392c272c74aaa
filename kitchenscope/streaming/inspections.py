"""Incrementally update the history, status and ZIP summary tables from out-of-order cleaned rows.

Each job aggregates rows in Spark's state store, without a watermark because late data must never
be dropped. A micro-batch therefore emits the complete aggregates of the affected inspections, so
rewriting them after a failure is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kitchenscope.functions.dates import month_index
from kitchenscope.operators.establishments import get_current_status
from kitchenscope.operators.history import (
    add_sequence,
    compute_history_upserts,
    aggregate_inspections,
)
from kitchenscope.operators.scoring import (
    COMPONENTS,
    DEFAULT_WEIGHTS,
    IndexScale,
    Weights,
    fit_scale,
)
from kitchenscope.operators.skew import broadcast_or_salted_join
from kitchenscope.operators.summaries import summarize_by_area
from kitchenscope.schemas import INSPECTION_KEY
from kitchenscope.sources.files import write_json
from kitchenscope.sources.keyed_table import KeyedTable
from kitchenscope.sources.scratch import materialize
from kitchenscope.streaming.runtime import StreamJob


def history_table(spark: SparkSession, job: StreamJob) -> KeyedTable:
    """Return the table maintained by `keep_history`."""
    return KeyedTable(spark, f"{job.folder}/history", INSPECTION_KEY)


def status_table(spark: SparkSession, job: StreamJob) -> KeyedTable:
    """Return the table maintained by `keep_status`."""
    return KeyedTable(spark, f"{job.folder}/status", ["camis"])


def summary_table(spark: SparkSession, job: StreamJob) -> KeyedTable:
    """Return the table maintained by `keep_summary`."""
    return KeyedTable(spark, f"{job.folder}/summary", ["period"])


def _get_inspections_table(spark: SparkSession, job: StreamJob) -> KeyedTable:
    return KeyedTable(spark, f"{job.folder}/inspections", INSPECTION_KEY)


def _read_affected_establishments(table: KeyedTable, batch_df: DataFrame) -> DataFrame:
    keys_df = batch_df.select("camis").distinct()
    return table.read(
        lambda df: broadcast_or_salted_join(df, keys_df, ["camis"], "left_semi")
    )


def keep_history(cleaned: DataFrame, job: StreamJob) -> StreamingQuery:
    """Maintain each establishment's history, resequencing from the date of any late inspection."""
    history = history_table(cleaned.sparkSession, job)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        if history.exists():
            history.upsert(
                compute_history_upserts(
                    _read_affected_establishments(history, batch_df), batch_df
                )
            )
        else:
            history.replace(add_sequence(batch_df))

    return job.for_each_batch(aggregate_inspections(cleaned), process_batch)


def keep_status(cleaned: DataFrame, job: StreamJob) -> StreamingQuery:
    """Maintain one current status record per establishment.

    A late row can invalidate the current letter grade, so the status is recomputed from the
    establishment's stored inspections rather than from its previous status.
    """
    inspections = _get_inspections_table(cleaned.sparkSession, job)
    status = status_table(cleaned.sparkSession, job)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        inspections.upsert(batch_df)
        status.upsert(
            get_current_status(_read_affected_establishments(inspections, batch_df))
        )

    return job.for_each_batch(aggregate_inspections(cleaned), process_batch)


def keep_summary(
    cleaned: DataFrame, job: StreamJob, weights: Weights = DEFAULT_WEIGHTS
) -> StreamingQuery:
    """Publish the exact monthly ZIP summary after each micro-batch.

    Inspections are partitioned by month, and the index scale is fitted from monthly counts. A
    batch therefore reads and writes only the affected months, unless it changes the scale.
    """
    spark = cleaned.sparkSession
    scale_path = f"{job.folder}/scale.json"
    inspections = KeyedTable(
        spark, f"{job.folder}/inspections", INSPECTION_KEY, partition="month"
    )
    monthly_counts = KeyedTable(spark, f"{job.folder}/tallies", ["month"])
    summary = summary_table(spark, job)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        batch_df = batch_df.withColumn("month", month_index(F.col("inspection_date")))
        inspections.upsert(batch_df)
        # Safe to collect to the driver: four-digit years span fewer than 120,000 months.
        months = batch_df.agg(F.collect_set("month")).first()[0]
        affected_df = materialize(
            inspections.read(lambda df: df.filter(df.month.isin(months)))
        )
        monthly_counts.upsert(affected_df.groupBy("month", *COMPONENTS).count())
        scale = fit_scale(monthly_counts.read(), weights, times="count")
        if scale == IndexScale.load(spark, scale_path):
            # An inspection never loses its ZIP, so the upsert always replaces a month's old rows.
            summary.upsert(summarize_by_area(scale.apply(affected_df)))
            return
        # Invalidate the saved scale until the rebuilt summary is committed.
        write_json(spark, scale_path, None)
        summary.replace(summarize_by_area(scale.apply(inspections.read())))
        scale.save(spark, scale_path)

    return job.for_each_batch(
        aggregate_inspections(cleaned, ["score", "action", "zipcode"]), process_batch
    )
