"""Resumable pipeline that runs the download, cleaning, history and summary stages in order.

On completion, each stage writes a checkpoint to its output directory, recording its settings and
the upstream stage's run ID. A stage is skipped only if it already completed with the same input
and settings. Overwriting an output also deletes its checkpoint.
"""

import logging
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession

from kitchenscope.operators.cleaning import DEFAULT_RULES, CleaningRules
from kitchenscope.operators.scoring import DEFAULT_WEIGHTS, Weights
from kitchenscope.plans.analysis import HISTORY, SUMMARY
from kitchenscope.plans.boundaries import BoundarySource
from kitchenscope.plans.cleaning import write_cleaned
from kitchenscope.plans.download import download, read_download
from kitchenscope.plans.history import write_history
from kitchenscope.plans.outputs import write_summary
from kitchenscope.sources.feed import Pull, load_feed_responses
from kitchenscope.sources.files import exists, read_json, write_json

log = logging.getLogger(__name__)

CHECKPOINT_FILE = "_receipt.json"


@dataclass(frozen=True)
class StageCheckpoint:
    """Completion record for a stage, with its inputs and result counts."""

    stage: str
    run_id: str
    inputs: str
    counts: dict[str, int]


@dataclass
class _StageRunner:
    spark: SparkSession
    receipts: list[StageCheckpoint] = field(default_factory=list)

    def run(
        self, stage: str, path: str, settings: object, work: Callable[[], dict]
    ) -> None:
        inputs = repr(
            (settings, [checkpoint.run_id for checkpoint in self.receipts[-1:]])
        )
        saved_checkpoint = read_json(self.spark, f"{path}/{CHECKPOINT_FILE}")
        if saved_checkpoint and saved_checkpoint["inputs"] == inputs:
            checkpoint, status = StageCheckpoint(**saved_checkpoint), "kept"
        else:
            write_json(self.spark, f"{path}/{CHECKPOINT_FILE}", None)
            checkpoint, status = (
                StageCheckpoint(stage, uuid.uuid4().hex, inputs, work()),
                "finished",
            )
            write_json(self.spark, f"{path}/{CHECKPOINT_FILE}", asdict(checkpoint))
        log.info("%s the %s stage: %s", status, stage, checkpoint.counts)
        self.receipts.append(checkpoint)


def run_pipeline(
    spark: SparkSession,
    feed: Pull | str,
    folder: str,
    boundaries: BoundarySource | None = None,
    max_rows: int | None = None,
    rules: CleaningRules = DEFAULT_RULES,
    weights: Weights = DEFAULT_WEIGHTS,
) -> tuple[DataFrame, list[StageCheckpoint]]:
    """Run stages with no valid checkpoint in `folder`; return the summary and all checkpoints.

    `feed` is a live pull or a path to recorded responses. Each folder holds a single download, so
    use a new folder to fetch the same feed again.
    """
    raw_path = f"{folder}/raw"
    cleaned_path = f"{folder}/cleaned.parquet"
    history_path = f"{folder}/{HISTORY}.parquet"
    summary_path = f"{folder}/{SUMMARY}.parquet"

    def run_download() -> dict:
        return asdict(
            download(load_feed_responses(spark, feed, max_rows), raw_path, max_rows)
        )

    def run_cleaning() -> dict:
        result = write_cleaned(
            read_download(spark, raw_path), cleaned_path, boundaries, rules
        )
        return {"rows_in": result.rows_loaded, "rows_out": result.table.count()}

    def run_history() -> dict:
        cleaned_df = spark.read.parquet(cleaned_path)
        return {
            "rows_in": cleaned_df.count(),
            "rows_out": write_history(cleaned_df, history_path, weights).count(),
        }

    def run_summary() -> dict:
        scored_df = spark.read.parquet(history_path)
        return {
            "rows_in": scored_df.count(),
            "rows_out": write_summary(scored_df, summary_path).count(),
        }

    has_boundaries = boundaries is not None and exists(spark, boundaries.path)
    runner = _StageRunner(spark)
    runner.run("download", raw_path, (feed, max_rows), run_download)
    runner.run(
        "cleaning", cleaned_path, (boundaries, has_boundaries, rules), run_cleaning
    )
    runner.run("history", history_path, weights, run_history)
    runner.run("summary", summary_path, None, run_summary)
    return spark.read.parquet(summary_path), runner.receipts
