"""Command-line interface with one subcommand per job. Each prints the first rows of its result."""

import argparse
import inspect
import time
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from gradeloom.jobs import intake, lists, loading, reporting
from gradeloom.jobs.matrices import write_score_matrices
from gradeloom.plans.catalogue import discover_queries
from gradeloom.reports import layout
from gradeloom.session import build_session
from gradeloom.sources.folders import read_export_folder
from gradeloom.sources.store import ExamStore, compute_reconciliation_totals
from gradeloom.sources.warehouse import Warehouse
from gradeloom.streaming import monitors
from gradeloom.streaming.ingest import UploadIngest
from gradeloom.streaming.mark_history import MarkHistory
from gradeloom.streaming.watch import FILES_PER_BATCH, FolderWatch
from gradeloom.workspace import exists, new_unique_path

_MONITORS = {
    "item-scores": monitors.ItemScores,
    "choice-counts": monitors.ChoiceCounts,
    "pass-rates": monitors.PassRates,
    "marking-progress": monitors.MarkingProgress,
    "mark-history": MarkHistory,
    "uploads": UploadIngest,
}
_STREAMING_JOBS = {**_MONITORS, "watch": FolderWatch}


def validate(
    spark: SparkSession, source: str, output: str, encoding: str | None
) -> DataFrame:
    """Validate exports against the format and quarantine those that cannot be loaded."""
    return (
        intake.validate_and_quarantine(_uploads(spark, source, encoding), output)
        .groupBy("verdict")
        .count()
    )


def load(
    spark: SparkSession,
    source: str,
    store: str,
    cut: float | None,
    encoding: str | None,
) -> DataFrame:
    """Load exports into a store. Exams that already exist are fully replaced."""
    return loading.load_exports(_uploads(spark, source, encoding), store, cut)


def recover(
    spark: SparkSession, source: str, store: str, encoding: str | None
) -> DataFrame:
    """Load rejected exports that are valid in another encoding, and report why the rest fail."""
    return loading.recover_exports(_uploads(spark, source, None), store, encoding)


def report(
    spark: SparkSession,
    source: str,
    output: str,
    cut: float | None,
    sections: list[str] | None,
    plot: bool,
    encoding: str | None,
) -> DataFrame:
    """Write a Markdown analysis of every export."""
    uploads = _uploads(spark, source, encoding)
    report_options = _get_report_options(sections, plot)
    return reporting.report_exports(uploads, output, cut, report_options).drop(
        "markdown"
    )


def report_store(
    spark: SparkSession,
    store: str,
    output: str,
    cut: float | None,
    sections: list[str] | None,
    plot: bool,
    exam_id: str | None,
    watched: bool,
) -> DataFrame:
    """Write a Markdown analysis of every exam in a store, or of a single exam."""
    read_tables = (
        FolderWatch(spark, store).exams if watched else ExamStore(spark, store).read
    )
    tables = read_tables(exam_id)
    tables = replace(tables, exams=intake.override_cut_pct(tables.exams, cut))
    return reporting.report_exams(tables, output, _get_report_options(sections, plot))


def convert(
    spark: SparkSession, source: str, output: str, encoding: str | None
) -> DataFrame:
    """Store each upload under its content hash, along with the report requested for it."""
    converted = reporting.convert_uploads(_uploads(spark, source, encoding), output)
    return converted.select("digest", "upload_id", "n_uploads", "printed")


def grades(
    spark: SparkSession,
    source: str,
    output: str,
    cut: float | None,
    encoding: str | None,
) -> DataFrame:
    """Write a ranked grade list for every exam."""
    return lists.write_grade_lists(_uploads(spark, source, encoding), output, cut)


def roster(
    spark: SparkSession,
    source: str,
    output: str,
    mail_domain: str,
    encoding: str | None,
) -> DataFrame:
    """Write the roster for every exam's review session."""
    return lists.write_rosters(_uploads(spark, source, encoding), output, mail_domain)


def matrices(spark: SparkSession, data: str, output: str) -> DataFrame:
    """Write each exam's points as a CSV matrix of attempts by questions."""
    tables = Warehouse(spark, data)
    return write_score_matrices(tables.attempts, tables.items, tables.responses, output)


def watch(
    spark: SparkSession,
    inbox: str,
    output: str,
    every: str | None,
    files_per_batch: int,
    encoding: str | None,
) -> DataFrame:
    """Keep OUTPUT/store in sync with a folder of exports, and report the status of each file."""
    watcher = FolderWatch(spark, output)
    poll_interval = every and spark.sql(f"SELECT INTERVAL {every}").first()[0]
    watcher.look(inbox, files_per_batch, encoding)
    while poll_interval:
        time.sleep(poll_interval.total_seconds())
        watcher.look(inbox, files_per_batch, encoding)
    return watcher.read()


def monitor(
    spark: SparkSession, figures: str, data: str, output: str, every: str | None
) -> DataFrame:
    """Update metrics incrementally as files are added to the table folders."""
    job = _MONITORS[figures](spark, output)
    job.follow(Warehouse(spark, data), every).awaitTermination()
    return job.read()


def upsert(spark: SparkSession, data: str, output: str) -> DataFrame:
    """Upsert the attempts table into the stored candidate and form tables."""
    candidates, _ = loading.upsert_attempts(Warehouse(spark, data).attempts, output)
    return candidates.read()


def compact(spark: SparkSession, store: str, job: str | None) -> DataFrame:
    """Compact the batches of a store, or of a streaming job's tables, into a single batch."""
    if job is None:
        exam_store = ExamStore(spark, store)
        exam_store.compact()
        return compute_reconciliation_totals(exam_store.read())
    streaming_job = _STREAMING_JOBS[job](spark, store)
    for table in streaming_job.tables:
        table.compact()
    return streaming_job.read()


def query(
    spark: SparkSession,
    name: str,
    data: str,
    save: str | None,
    output_dir: str | None,
    sections: list[str] | None,
    plot: bool,
    candidate_id: str | None,
    item_id: str | None,
    unit: str | None,
) -> DataFrame:
    """Run a named query over a folder of tables. Each takes only the options that apply to it."""
    query_fn = discover_queries()[name]
    query_params = inspect.signature(query_fn).parameters
    if "output" in query_params and output_dir is None:
        output_dir = new_unique_path(spark, name)
        print(f"Writing to {output_dir}")
    options = {
        "output": output_dir,
        "sections": _get_report_options(sections, plot) if sections or plot else None,
        "candidate_id": candidate_id,
        "item_id": item_id,
        "unit": unit,
    }
    query_kwargs = {
        option: value for option, value in options.items() if value is not None
    }
    if unsupported := query_kwargs.keys() - query_params.keys():
        raise SystemExit(f"{name} takes no {', '.join(sorted(unsupported))}")
    result = query_fn(spark, data, **query_kwargs)
    if save is None:
        return result
    result.write.parquet(save)
    return spark.read.schema(result.schema).parquet(save)


_COMMANDS = (
    validate,
    load,
    recover,
    report,
    report_store,
    convert,
    grades,
    roster,
    matrices,
    watch,
    monitor,
    upsert,
    compact,
    query,
)

# The argparse definition of each command parameter.
_ARGUMENTS = {
    "source": dict(
        help="a CSV export, a folder of them, or a folder with uploads.parquet"
    ),
    "inbox": dict(help="the folder in which CSV exports arrive"),
    "store": dict(help="the folder of the exam store"),
    "output": dict(help="the folder to write to"),
    "name": dict(
        help="one of: %(choices)s", choices=sorted(discover_queries()), metavar="name"
    ),
    "figures": dict(help="one of: %(choices)s", choices=_MONITORS, metavar="figures"),
    "data": dict(help="the folder with the Parquet tables"),
    "--save": dict(help="a new folder to save the whole result in, as Parquet"),
    "--output-dir": dict(help="the folder for the files that the query writes"),
    "--watched": dict(
        help="the store is the OUTPUT of watch: go by file", action="store_true"
    ),
    "--exam-id": dict(help="read only this exam"),
    "--candidate-id": dict(help="look up only this person"),
    "--item-id": dict(help="look up only this item"),
    "--unit": dict(help="look up only this teaching unit"),
    "--encoding": dict(
        help="how to read files that are not UTF-8, such as windows-1252"
    ),
    "--cut": dict(help="the percentage of the maximum that just passes", type=float),
    "--sections": dict(
        help="the sections to print, all by default: %(choices)s",
        nargs="+",
        choices=layout.SECTION_NAMES,
        metavar="SECTION",
    ),
    "--plot": dict(help="add charts", action="store_true"),
    "--mail-domain": dict(
        help="what follows the @ in the mail addresses", required=True
    ),
    "--every": dict(help="keep running and look this often, such as '1 minute'"),
    "--files-per-batch": dict(
        help="the most to take at once", type=int, default=FILES_PER_BATCH
    ),
    "--job": dict(
        help="the job that keeps the folder, if it is no store", choices=_STREAMING_JOBS
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in ``argv``, in the active Spark session or a new one."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    command(SparkSession.getActiveSession() or build_session(), **options).show(
        truncate=60
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "gradeloom", description="Analyse exam results with Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    flags = {flag.lstrip("-").replace("-", "_"): flag for flag in _ARGUMENTS}
    for command in _COMMANDS:
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters)[1:]:
            subparser.add_argument(flags[parameter], **_ARGUMENTS[flags[parameter]])
    return parser


def _uploads(spark: SparkSession, source: str, encoding: str | None) -> DataFrame:
    tables = Warehouse(spark, source)
    has_uploads_table = exists(spark, tables.path("uploads"))
    uploads = tables.uploads if has_uploads_table else read_export_folder(spark, source)
    return intake.transcode_uploads(uploads, encoding)


def _get_report_options(sections: Sequence[str] | None, plot: bool) -> list[str]:
    return [*(sections or layout.SECTION_NAMES), *[layout.CHARTS] * plot]
