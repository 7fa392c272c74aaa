"""Command-line interface. Run `python -m kitchenscope <command> --help` for details on a job."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from kitchenscope.errors import InputError, KitchenscopeError
from kitchenscope.functions.dates import FREQUENCIES
from kitchenscope.functions.text import CRITICAL_KEYWORDS, MISSING_MARKERS
from kitchenscope.models import saved
from kitchenscope.models.instrumented import InstrumentedModel
from kitchenscope.models.panel import HYGIENE_TREND_MODEL, PanelSpec
from kitchenscope.operators.cleaning import CleaningRules, clean
from kitchenscope.operators.scoring import Weights
from kitchenscope.plans import cleaning, history, learning, outputs, refresh
from kitchenscope.plans.analysis import analyze
from kitchenscope.plans.attributes import summarize_by_attributes
from kitchenscope.plans.boundaries import (
    BoundarySource,
    import_boundaries,
    load_if_present,
)
from kitchenscope.plans.download import download
from kitchenscope.plans.end_to_end import run_pipeline
from kitchenscope.queries.catalog import discover_queries
from kitchenscope.schemas import (
    FEED_RESPONSES_SCHEMA,
    PULLED_ROWS_SCHEMA,
    RAW_ROWS_SCHEMA,
)
from kitchenscope.session import start_session
from kitchenscope.sources.csv_files import read_raw
from kitchenscope.sources.feed import (
    DEFAULT_PAGE_SIZE,
    Endpoint,
    Pull,
    load_feed_responses,
)
from kitchenscope.sources.files import is_subpath, write_parquet
from kitchenscope.sources.keyed_table import read_current_rows, stored_table
from kitchenscope.streaming import inspections, landing, pulls
from kitchenscope.streaming.runtime import StreamJob, read_file_stream

log = logging.getLogger(__name__)

Handler = Callable[[SparkSession, Namespace], None]

_INSPECTION_STREAMS = {
    "history": inspections.keep_history,
    "status": inspections.keep_status,
    "summary": inspections.keep_summary,
}
_TRAINERS = {
    "critical-text": learning.learn_critical_text,
    "closure-risk": learning.forecast_closures,
    "next-score": learning.forecast_scores,
}

_OPTIONS = {
    "--in": {"dest": "source", "required": True, "help": "input path"},
    "--out": {
        "required": True,
        "metavar": "TABLE",
        "help": "Parquet table to write or replace",
    },
    "--out FOLDER": {
        "required": True,
        "metavar": "FOLDER",
        "help": "folder for the job's tables",
    },
    "--feed": {
        "required": True,
        "help": "URL of a paged CSV endpoint, or a table of its answers",
    },
    "--page-size": {
        "type": int,
        "default": DEFAULT_PAGE_SIZE,
        "help": "records per request",
    },
    "--parallel-requests": {"type": int, "default": Pull.parallel_requests},
    "--max-rows": {"type": int, "help": "records to keep per pull; 0 keeps all"},
    "--keywords": {
        "nargs": "+",
        "default": CRITICAL_KEYWORDS,
        "help": "what counts as critical",
    },
    "--missing-markers": {
        "nargs": "*",
        "default": MISSING_MARKERS,
        "help": "texts read as null",
    },
    "--date-formats": {
        "nargs": "+",
        "default": (),
        "help": "further Spark datetime patterns",
    },
    "--single-line": {
        "action": "store_true",
        "help": "no CSV cell spans lines; split large files",
    },
    "--boundaries": {"help": "GeoJSON files or a Parquet table of ZIP areas"},
    "--crs": {"help": "EPSG code or PROJ string of boundaries that declare none"},
    "--boundary-zip": {
        "help": "the boundaries' ZIP attribute, if it has an unusual name"
    },
    "--skip-unknown-crs": {
        "action": "store_true",
        "help": "report such files instead of failing",
    },
    "--attributes": {
        "nargs": "+",
        "required": True,
        "help": "boundary attributes to summarise by",
    },
    "--weights": {
        "nargs": 3,
        "type": float,
        "default": (),
        "help": "of score, critical, count",
    },
    "--entity": {"default": "camis", "help": "column that identifies an establishment"},
    "--date": {"default": "inspection_date", "help": "column that holds the time"},
    "--carry": {
        "nargs": "+",
        "default": (),
        "help": "further columns to keep per inspection",
    },
    "--archive": {"required": True, "help": "cleaned table of the older records"},
    "--area": {"default": "zipcode", "help": "column that names the area"},
    "--frequency": {"default": "M", "choices": list(FREQUENCIES)},
    "--outcome": {"default": HYGIENE_TREND_MODEL.outcome},
    "--regressors": {"nargs": "+", "default": HYGIENE_TREND_MODEL.regressors},
    "--instruments": {"nargs": "+", "required": True, "help": "one for each regressor"},
    "--errors": {"default": "clustered", "choices": outputs.COVARIANCE_TYPES},
    "--save-effects": {
        "action": "store_true",
        "help": "also save what `predict` needs",
    },
    "--models": {"required": True, "help": "folder of saved models"},
    "--measure": {"default": "mean_hygiene_index", "help": "summary column to show"},
    "--zipcode": {"help": "the ZIP to chart; the first by default"},
    "--base": {"help": "cleaned table from which to start the stored table afresh"},
    "--baseline": {
        "required": True,
        "help": "cleaned table that fixes the index's scale",
    },
    "--format": {"default": "parquet", "choices": ["parquet", "csv"]},
    "--interval": {
        "help": "keep running and look for files this often, such as '5 minutes'"
    },
    "--files-per-batch": {"type": int},
    "--cutoff": {
        "required": True,
        "help": "train on what lies before this day, as yyyy-MM-dd",
    },
    "--keep": {"required": True, "choices": list(_INSPECTION_STREAMS)},
    "--model": {"required": True, "choices": list(_TRAINERS)},
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}

_TABLE_IO_OPTIONS = ("--in", "--out")
_FOLDER_IO_OPTIONS = ("--in", "--out FOLDER")
_FEED_OPTIONS = (
    "--feed",
    "--out FOLDER",
    "--page-size",
    "--parallel-requests",
    "--max-rows",
)
_CELL_CLEANING_OPTIONS = ("--keywords", "--missing-markers", "--date-formats")
_CLEANING_OPTIONS = (*_CELL_CLEANING_OPTIONS, "--single-line")
_BOUNDARY_FILE_OPTIONS = ("--crs", "--boundary-zip", "--skip-unknown-crs")
_BOUNDARY_OPTIONS = ("--boundaries", *_BOUNDARY_FILE_OPTIONS)
_PANEL_OPTIONS = ("--outcome", "--regressors", "--entity", "--date")
_STREAM_OPTIONS = (*_FOLDER_IO_OPTIONS, "--format", "--interval", "--files-per-batch")

_commands: dict[str, tuple[Handler, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _commands[name] = handler, options
        return handler

    return register


def _build_feed_source(args: Namespace) -> Pull | str:
    if not args.feed.startswith(("http://", "https://")):
        return args.feed
    endpoint = Endpoint(args.feed)
    return Pull(
        endpoint, page_size=args.page_size, parallel_requests=args.parallel_requests
    )


def _build_cleaning_rules(args: Namespace) -> CleaningRules:
    return CleaningRules(args.missing_markers, args.keywords, args.date_formats)


def _raw(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_raw(spark, args.source, not args.single_line)


def _read_input_stream(spark: SparkSession, args: Namespace, schema: str) -> DataFrame:
    read_options = args.format, args.files_per_batch, not args.single_line
    return read_file_stream(spark, args.source, schema, *read_options)


def _build_boundary_source(
    args: Namespace, path: str | None = None
) -> BoundarySource | None:
    path = path or args.boundaries
    settings = (args.crs, args.boundary_zip, args.skip_unknown_crs)
    return BoundarySource(path, *settings) if path else None


def _build_panel(args: Namespace) -> PanelSpec:
    return PanelSpec(args.outcome, args.regressors, args.entity, args.date)


@_register_command("download", *_FEED_OPTIONS)
def _download(spark: SparkSession, args: Namespace) -> None:
    """Download a paginated feed and save each complete pull as CSV."""
    report = download(
        load_feed_responses(spark, _build_feed_source(args), args.max_rows),
        args.out,
        args.max_rows,
    )
    if report.failed_pulls:
        raise InputError(
            f"{report.failed_pulls} pulls are incomplete and were not saved"
        )


@_register_command("clean", *_TABLE_IO_OPTIONS, *_BOUNDARY_OPTIONS, *_CLEANING_OPTIONS)
def _clean(spark: SparkSession, args: Namespace) -> None:
    """Clean raw CSV rows, with an optional spatial join to ZIP boundaries."""
    cleaning.write_cleaned(
        _raw(spark, args),
        args.out,
        _build_boundary_source(args),
        _build_cleaning_rules(args),
    )


@_register_command("clean-exports", *_TABLE_IO_OPTIONS, *_CELL_CLEANING_OPTIONS)
def _clean_exports(spark: SparkSession, args: Namespace) -> None:
    """Clean a directory of CSV files with different headers."""
    cleaning.write_cleaned_exports(
        spark, args.source, args.out, _build_cleaning_rules(args)
    )


@_register_command("quarantine", *_TABLE_IO_OPTIONS, *_CLEANING_OPTIONS)
def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Quarantine the raw rows that the analysis would drop."""
    cleaning.write_quarantine(_raw(spark, args), args.out, _build_cleaning_rules(args))


@_register_command("boundaries", *_FOLDER_IO_OPTIONS, *_BOUNDARY_FILE_OPTIONS)
def _import_boundaries(spark: SparkSession, args: Namespace) -> None:
    """Import GeoJSON or projected geometries into a longitude/latitude boundary table."""
    import_boundaries(spark, _build_boundary_source(args, args.source), args.out)


@_register_command(
    "history", *_TABLE_IO_OPTIONS, "--weights", "--entity", "--date", "--carry"
)
def _build_history(spark: SparkSession, args: Namespace) -> None:
    """Build the scored inspection history from a cleaned table."""
    cleaned_df = read_current_rows(spark, args.source)
    weights = Weights(*args.weights)
    history.write_history(
        cleaned_df, args.out, weights, args.entity, args.date, args.carry
    )


@_register_command("backfill", *_TABLE_IO_OPTIONS, "--archive", "--weights")
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Build a scored history from a cleaned feed, backfilled from a cleaned archive."""
    feed_df = read_current_rows(spark, args.source)
    archive_df = read_current_rows(spark, args.archive)
    history.write_backfilled_history(
        feed_df, archive_df, args.out, Weights(*args.weights)
    )


@_register_command("scale", *_FOLDER_IO_OPTIONS, "--weights")
def _publish_scale(spark: SparkSession, args: Namespace) -> None:
    """Publish the hygiene index scaling statistics for a cleaned table."""
    history.publish_scale(
        read_current_rows(spark, args.source), args.out, Weights(*args.weights)
    )


@_register_command("summary", *_TABLE_IO_OPTIONS, "--area", "--date", "--frequency")
def _summarize(spark: SparkSession, args: Namespace) -> None:
    """Aggregate a scored history by area and period."""
    scored_df = read_current_rows(spark, args.source)
    outputs.write_summary(scored_df, args.out, args.area, args.date, args.frequency)


@_register_command(
    "model", *_FOLDER_IO_OPTIONS, *_PANEL_OPTIONS, "--errors", "--save-effects"
)
def _fit_fixed_effects(spark: SparkSession, args: Namespace) -> None:
    """Fit an entity fixed-effects model to a scored history or other panel data."""
    panel_df = read_current_rows(spark, args.source)
    outputs.write_model(
        panel_df, args.out, _build_panel(args), args.errors, args.save_effects
    ).show()


@_register_command(
    "instrumented",
    *_FOLDER_IO_OPTIONS,
    "--outcome",
    "--regressors",
    "--instruments",
    "--entity",
)
def _fit_iv_model(spark: SparkSession, args: Namespace) -> None:
    """Fit an instrumental-variable model to any table, with standard errors clustered by entity."""
    model = InstrumentedModel(
        args.outcome, args.regressors, args.instruments, args.entity
    )
    outputs.write_instrumented_model(
        read_current_rows(spark, args.source), args.out, model
    ).show()


@_register_command("predict", *_TABLE_IO_OPTIONS, "--models")
def _predict(spark: SparkSession, args: Namespace) -> None:
    """Generate predictions from a model saved with `model --save-effects`."""
    write_parquet(
        saved.predict(read_current_rows(spark, args.source), args.models), args.out
    )


@_register_command(
    "map", *_FOLDER_IO_OPTIONS, *_BOUNDARY_OPTIONS, "--area", "--measure"
)
def _export_map(spark: SparkSession, args: Namespace) -> None:
    """Write the map table, GeoJSON features and map centre for a summary."""
    if not args.boundaries:
        raise InputError("a map needs --boundaries")
    boundaries_df = _build_boundary_source(args).load(
        spark, f"{args.out}/boundary_files"
    )
    summary_df = read_current_rows(spark, args.source)
    map_df = outputs.write_map(
        boundaries_df, summary_df, args.out, args.measure, summary_zip=args.area
    )
    outputs.write_web_map(map_df, args.out)


@_register_command("series", *_FOLDER_IO_OPTIONS, "--zipcode", "--measure")
def _export_series(spark: SparkSession, args: Namespace) -> None:
    """Write the time series for one ZIP code from a summary."""
    outputs.write_series(
        read_current_rows(spark, args.source), args.out, args.zipcode, args.measure
    )


@_register_command("analyze", *_FOLDER_IO_OPTIONS, *_BOUNDARY_OPTIONS, "--weights")
def _analyze(spark: SparkSession, args: Namespace) -> None:
    """Write the history, summary, model, map and time series for a cleaned table."""
    cleaned_df = read_current_rows(spark, args.source)
    analyze(
        cleaned_df, args.out, _build_boundary_source(args), Weights(*args.weights)
    ).show(truncate=False)


@_register_command(
    "attributes",
    *_FOLDER_IO_OPTIONS,
    "--attributes",
    *_BOUNDARY_OPTIONS,
    *_CLEANING_OPTIONS,
    "--weights",
)
def _summarize_by_attributes(spark: SparkSession, args: Namespace) -> None:
    """Aggregate raw rows by attributes of the boundaries that contain them."""
    if not args.boundaries:
        raise InputError("a summary by attributes needs --boundaries")
    settings = args.attributes, _build_cleaning_rules(args), Weights(*args.weights)
    summarize_by_attributes(
        _raw(spark, args), _build_boundary_source(args), args.out, *settings
    )


@_register_command(
    "run", *_FEED_OPTIONS, *_BOUNDARY_OPTIONS, *_CELL_CLEANING_OPTIONS, "--weights"
)
def _run_pipeline(spark: SparkSession, args: Namespace) -> None:
    """Download, clean, score and aggregate, skipping stages that already completed."""
    settings = (
        _build_boundary_source(args),
        args.max_rows,
        _build_cleaning_rules(args),
        Weights(*args.weights),
    )
    run_pipeline(spark, _build_feed_source(args), args.out, *settings)


@_register_command("refresh-rows", *_FOLDER_IO_OPTIONS, "--base", *_CLEANING_OPTIONS)
def _refresh_rows(spark: SparkSession, args: Namespace) -> None:
    """Merge raw pulls into a stored table of cleaned rows."""
    table = refresh.open_keyed_table(spark, args.out)
    if args.base:
        refresh.overwrite_rows(read_current_rows(spark, args.base), table)
    refresh.merge_rows(clean(_raw(spark, args), _build_cleaning_rules(args)), table)


@_register_command(
    "refresh-history", *_FOLDER_IO_OPTIONS, "--base", *_CLEANING_OPTIONS, "--weights"
)
def _refresh_history(spark: SparkSession, args: Namespace) -> None:
    """Update a stored scored history from raw pulls."""
    table = refresh.open_keyed_table(spark, args.out)
    weights = Weights(*args.weights)
    if args.base:
        refresh.overwrite_history(read_current_rows(spark, args.base), table, weights)
    refresh.merge_history(
        clean(_raw(spark, args), _build_cleaning_rules(args)), table, weights
    )


@_register_command("compact", "--in")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a refreshed table into one directory and print the directories safe to delete."""
    for obsolete_dir in stored_table(spark, args.source).purge():
        print(obsolete_dir)


@_register_command("stream-pages", *_STREAM_OPTIONS, "--single-line")
def _stream_pages(spark: SparkSession, args: Namespace) -> None:
    """Ingest a stream of feed pages."""
    pages_df = _read_input_stream(spark, args, FEED_RESPONSES_SCHEMA)
    landing.ingest_pages(
        pages_df, StreamJob(args.out, args.interval)
    ).awaitTermination()


@_register_command(
    "stream-clean", *_STREAM_OPTIONS, *_BOUNDARY_OPTIONS, *_CLEANING_OPTIONS
)
def _stream_clean(spark: SparkSession, args: Namespace) -> None:
    """Clean a stream of raw rows."""
    raw_df = _read_input_stream(spark, args, RAW_ROWS_SCHEMA)
    job = StreamJob(args.out, args.interval)
    boundaries_df = load_if_present(
        spark, _build_boundary_source(args), f"{args.out}/boundary_files"
    )
    landing.clean_raw_stream(
        raw_df, job, boundaries_df, _build_cleaning_rules(args)
    ).awaitTermination()


@_register_command("stream-inspections", "--keep", *_STREAM_OPTIONS, *_CLEANING_OPTIONS)
def _stream_inspections(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update histories, statuses or the ZIP summary from a stream of raw rows."""
    raw_df = _read_input_stream(spark, args, RAW_ROWS_SCHEMA)
    job = StreamJob(args.out, args.interval)
    _INSPECTION_STREAMS[args.keep](
        clean(raw_df, _build_cleaning_rules(args)), job
    ).awaitTermination()


@_register_command("stream-alerts", *_STREAM_OPTIONS, *_CLEANING_OPTIONS)
def _stream_alerts(spark: SparkSession, args: Namespace) -> None:
    """Emit one alert per closure from a stream of pulls."""
    raw_df = _read_input_stream(spark, args, PULLED_ROWS_SCHEMA)
    job = StreamJob(args.out, args.interval)
    pulls.emit_closure_alerts(
        clean(raw_df, _build_cleaning_rules(args)), job
    ).awaitTermination()


@_register_command(
    "stream-scores", *_STREAM_OPTIONS, "--baseline", *_CLEANING_OPTIONS, "--weights"
)
def _stream_scores(spark: SparkSession, args: Namespace) -> None:
    """Score inspections from a stream of pulls using fixed baseline statistics."""
    raw_df = _read_input_stream(spark, args, PULLED_ROWS_SCHEMA)
    job = StreamJob(args.out, args.interval)
    baseline_df = read_current_rows(spark, args.baseline)
    weights = Weights(*args.weights)
    pulls.score_pulls(
        clean(raw_df, _build_cleaning_rules(args)), job, baseline_df, weights
    ).awaitTermination()


@_register_command("learn", "--model", *_TABLE_IO_OPTIONS, "--models", "--cutoff")
def _train(spark: SparkSession, args: Namespace) -> None:
    """Train a model on a cleaned table, save it and write its predictions."""
    cleaned_df = read_current_rows(spark, args.source)
    write_parquet(_TRAINERS[args.model](cleaned_df, args.models, args.cutoff), args.out)


@_register_command("segment", *_TABLE_IO_OPTIONS, "--models")
def _segment(spark: SparkSession, args: Namespace) -> None:
    """Segment the establishments in a cleaned table by hygiene profile."""
    cleaned_df = read_current_rows(spark, args.source)
    write_parquet(learning.segment_establishments(cleaned_df, args.models), args.out)


@_register_command("query", "name", *_TABLE_IO_OPTIONS)
def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query against a data directory."""
    write_parquet(discover_queries()[args.name](spark, args.source), args.out).show()


def _validate_output_path(spark: SparkSession, args: Namespace) -> None:
    """Raise `InputError` if overwriting the output would delete a path the command needs."""
    for arg_name in ("source", "boundaries", "archive", "models"):
        path = getattr(args, arg_name, None)
        if path and is_subpath(spark, path, args.out):
            raise InputError(
                f"{path} lies in the output {args.out}; choose another output"
            )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subparser for each registered command."""
    parser = argparse.ArgumentParser(prog="kitchenscope", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="<command>")
    for name, (handler, options) in _commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler, replaces_out="--out" in options)
        for option in options:
            subparser.add_argument(option.split()[0], **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or start_session()
    try:
        if args.replaces_out:
            _validate_output_path(spark, args)
        args.handler(spark, args)
    except KitchenscopeError as error:
        log.error("%s", error)
        return 1
    return 0
