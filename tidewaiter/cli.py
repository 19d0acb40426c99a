"""Run the customs jobs on Spark."""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewaiter.catalogue import all_queries
from tidewaiter.clearance.templates import Templates
from tidewaiter.plans import (
    audit,
    clearance,
    delivery,
    dispatch,
    exports,
    fetch,
    resumable,
)
from tidewaiter.schemas import INPUT_SCHEMAS, SchemaError
from tidewaiter.session import build_session
from tidewaiter.sinks import outbox
from tidewaiter.sinks.store import Snapshot, Store
from tidewaiter.sinks.xlsx import Stationery
from tidewaiter.sources.services import (
    PAGE_LOOKUP,
    STATISTICS_LOOKUP,
    TRANSLATION_LOOKUP,
    WebLookupService,
)
from tidewaiter.sources.tables import load, load_all, load_if_present
from tidewaiter.sources.tariff_files import load_tariff_folder
from tidewaiter.sources.workbooks import workbook_folder
from tidewaiter.streaming import lines, lookups, uploads
from tidewaiter.streaming.runner import arrivals
from tidewaiter.tariff.enrichment import Lookups

# Each streaming job, the tables that it reads as streams and those that it reads as they are.
STREAMS = {
    "workbooks": (uploads.keep_current_lines, ["manifest_files"], []),
    "alerts": (lines.raise_alerts, ["manifest_lines"], ["tariff"]),
    "consignments": (lines.keep_consignments, ["manifest_lines"], ["manifest_params"]),
    "intake": (lines.keep_daily_intake, ["manifest_lines"], []),
    "deliveries": (lines.keep_deliveries, ["manifest_lines"], []),
    "duties": (lookups.keep_current_duties, ["tariff_pages"], []),
    "lookups": (lookups.keep_lookup_pairs, ["tariff_pages", "trade_stats"], []),
}


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(options.master)
    try:
        status = options.run(spark, options)
    except SchemaError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if options.output and options.run not in (
        _show,
        _find,
        _changes,
        _verify,
        _restore,
    ):
        _print_summary(Store(spark, options.output).snapshot())
    return status or 0


def _print_summary(published: Snapshot) -> None:
    print(f"{published.store.root} now holds:")
    for table, rows in published.read_all().items():
        print(f"{rows.count():>15,} {table}")
    if "run_report" in published:
        print("Control totals:")
        published.read("run_report").drop("sender_address").orderBy(
            "manifest_id"
        ).show()
    if outbox.has_files(published):
        print(f"The files are in {outbox.folder_of(published.store)}")


def _requests(spark: SparkSession, options: Namespace) -> None:
    """Run the audits and clearances that the clerks' requests ask for."""
    dispatch.run_requests(spark, options.input, options.output, options.as_of)


def _audit(spark: SparkSession, options: Namespace) -> None:
    """Audit all loaded manifests."""
    loaded, tariff = load_all(spark, options.input, "manifest_lines", "tariff")
    store = Store(spark, options.output)
    report = audit.run_audit(
        loaded, tariff, _load_lookups(spark, options), options.as_of, store
    )
    if options.files:
        outbox.export(
            store, loaded, audit_workbooks=exports.audit_workbooks(report.read_all())
        )


def _audit_files(spark: SparkSession, options: Namespace) -> None:
    """Audit a folder of manifest workbooks, and write each one's report as a workbook."""
    files = workbook_folder(spark, options.workbooks, options.manifest_pattern)
    tariff = _load_optional_table(spark, options, "tariff")
    updates = load_tariff_folder(spark, options.tariff_files)
    store = Store(spark, options.output)
    report = audit.run_audit_from_files(
        files, tariff, updates, _load_lookups(spark, options), options.as_of, store
    )
    outbox.export(
        store, files, audit_workbooks=exports.audit_workbooks(report.read_all())
    )


def _clearance(spark: SparkSession, options: Namespace) -> None:
    """Make the clearance documents of all loaded manifests."""
    inputs = load_all(
        spark, options.input, "manifest_lines", "manifest_params", "senders"
    )
    store = Store(spark, options.output)
    if options.waves:
        pack = resumable.ResumableClearance(*inputs, options.as_of, store).run(
            options.waves
        )
    else:
        pack = clearance.run_clearance(*inputs, options.as_of, store)
    if options.files:
        delivery.deliver(
            pack, inputs[0], store, _load_latest_template(spark, options), csv=True
        )


def _clearance_files(spark: SparkSession, options: Namespace) -> None:
    """Make the documents of a folder of manifest workbooks, as files, for one sender."""
    files = workbook_folder(spark, options.workbooks, options.manifest_pattern)
    requests = files.select(
        F.col("file_id").alias("request_id"),
        "manifest_id",
        F.col("received_at").alias("entered_at"),
        F.lit("2").alias("job_option"),
        F.lit(options.sender).cast("long").alias("sender_code"),
        F.lit(options.freight).cast("string").alias("eu_freight"),
    )
    books = workbook_folder(spark, options.address_books)
    store = Store(spark, options.output)
    pack = clearance.run_clearance_from_files(
        files, requests, books, options.as_of, store
    )
    delivery.deliver(
        pack, files, store, _load_latest_template(spark, options), csv=True
    )


def _fetch(spark: SparkSession, options: Namespace) -> None:
    """Fetch the page, statistics and translation of each code that the tariff lacks."""
    urls = {
        PAGE_LOOKUP.table: options.page_url,
        STATISTICS_LOOKUP.table: options.statistics_url,
        TRANSLATION_LOOKUP.table: options.translation_url,
    }
    fetcher = fetch.Fetcher(
        WebLookupService(urls), Store(spark, options.output), options.retry_failures
    )
    fetcher.fetch_missing(*load_all(spark, options.input, "manifest_lines", "tariff"))


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Keep a table current from the Parquet files that arrive in ARRIVALS/<table>."""
    job, streamed, fixed = STREAMS[options.job]
    inputs = [
        arrivals(spark, f"{options.arrivals}/{table}", table) for table in streamed
    ]
    inputs += load_all(spark, options.input or options.arrivals, *fixed)
    job(*inputs, Store(spark, options.output), options.interval).awaitTermination()


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run one ready-made query, and show its first rows or publish them all."""
    result = all_queries()[options.name](spark, options.input)
    if options.output:
        Store(spark, options.output).publish({options.name: result})
    else:
        result.show()


def _show(spark: SparkSession, options: Namespace) -> None:
    """Print one manifest's published audit or, given a VAT number, one consignment's documents."""
    published = Store(spark, options.output).snapshot()
    if options.vat_no is None:
        tables = audit.get_manifest_report(published, options.manifest)
    else:
        tables = clearance.get_consignment_pack(
            published, options.manifest, options.vat_no
        )
    for name, rows in tables.items():
        print(name)
        rows.show(options.rows)


def _find(spark: SparkSession, options: Namespace) -> None:
    """Print the paths of the delivered workbooks of a master bill or a house bill."""
    files = delivery.files_of_bill(_get_exported_snapshot(spark, options), options.bill)
    for file in files.orderBy("path").toLocalIterator():
        print(file.path)


def _changes(spark: SparkSession, options: Namespace) -> None:
    """Print the files that the newest export added, replaced or superseded."""
    files = outbox.changes(_get_exported_snapshot(spark, options)).filter(
        "change != 'unchanged'"
    )
    for file in files.orderBy("path").toLocalIterator():
        print(f"{file.change:<10} {file.path}")


def _verify(spark: SparkSession, options: Namespace) -> int:
    """Print the files that are not as delivered, and fail if a current one is altered or gone."""
    files = outbox.check_files(_get_exported_snapshot(spark, options))
    failed = False
    for file in files.filter("status != 'current'").orderBy("path").toLocalIterator():
        print(f"{file.status:<10} {file.path}")
        failed |= file.status in outbox.DAMAGED
    return int(failed)


def _restore(spark: SparkSession, options: Namespace) -> int:
    """Put back a clearance's altered and missing files as delivered, and fail if any cannot be."""
    files = delivery.restore(
        _get_exported_snapshot(spark, options), _load_latest_template(spark, options)
    )
    failed = False
    for file in files.orderBy("path").toLocalIterator():
        print(f"{'restored' if file.restored else file.status:<10} {file.path}")
        failed |= not file.restored
    return int(failed)


def _get_exported_snapshot(spark: SparkSession, options: Namespace) -> Snapshot:
    published = Store(spark, options.output).snapshot()
    if not outbox.has_files(published):
        raise SchemaError(f"no files were exported to {options.output}")
    return published


def _load_optional_table(
    spark: SparkSession, options: Namespace, table: str
) -> DataFrame:
    """An input table, or an empty one if the command was given no input folder."""
    if options.input:
        return load(spark, options.input, table)
    return spark.createDataFrame([], INPUT_SCHEMAS[table])


def _load_latest_template(spark: SparkSession, options: Namespace) -> Stationery | None:
    """The newest usable blank form in the folder of forms, or else among the input tables."""
    if options.forms:
        return Templates(workbook_folder(spark, options.forms)).form()
    return Templates(load_if_present(spark, options.input, "template_files")).form()


def _load_lookups(spark: SparkSession, options: Namespace) -> Lookups:
    if options.fetched:
        return fetch.load_fetched_lookups(Store(spark, options.fetched).snapshot())
    questions = (PAGE_LOOKUP, STATISTICS_LOOKUP, TRANSLATION_LOOKUP)
    return Lookups(
        *(
            _load_optional_table(spark, options, question.table)
            for question in questions
        )
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("tidewaiter", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not give one"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable[..., int | None], needs: Sequence[str] = ("input", "output")
    ):
        name = run.__name__.strip("_").replace("_", "-")
        summary = inspect.getdoc(run)
        added = commands.add_parser(name, help=summary, description=summary)
        added.set_defaults(run=run)
        added.add_argument(
            "--input", required="input" in needs, help="folder of input tables"
        )
        added.add_argument(
            "--output", required="output" in needs, help="folder to publish to"
        )
        return added

    requests, audit_tables, clear_tables = map(command, (_requests, _audit, _clearance))
    audit_files = command(_audit_files, ["output"])
    clear_files = command(_clearance_files, ["output"])
    for job in (requests, audit_tables, clear_tables, audit_files, clear_files):
        job.add_argument(
            "--as-of", type=date.fromisoformat, default=date.today(), metavar="DATE"
        )
    for job in (audit_tables, clear_tables):
        job.add_argument(
            "--files", action="store_true", help="also write workbooks and CSV files"
        )
    for job in (audit_tables, audit_files):
        job.add_argument(
            "--fetched", help="output of the fetch command, to resolve codes from"
        )
    for job in (audit_files, clear_files):
        job.add_argument(
            "--workbooks", required=True, help="folder of manifest workbooks"
        )
        job.add_argument(
            "--manifest-pattern", help="regex for the manifest number in file names"
        )
    for job in (clear_tables, clear_files, command(_restore, ["output"])):
        job.add_argument(
            "--forms", help="folder of blank invoice forms; the newest usable counts"
        )
    audit_files.add_argument(
        "--tariff-files", required=True, help="folder of tariff files"
    )
    clear_tables.add_argument(
        "--waves", type=int, help="commit in parts, and resume after a stop"
    )
    clear_files.add_argument(
        "--address-books", required=True, help="folder of sender workbooks"
    )
    clear_files.add_argument(
        "--sender", type=int, required=True, help="the sender's code"
    )
    clear_files.add_argument(
        "--freight", type=float, help="European freight per manifest, in EUR"
    )

    fetching = command(_fetch)
    for service in ("page", "statistics", "translation"):
        fetching.add_argument(
            f"--{service}-url", required=True, help="with {} for what is asked"
        )
    fetching.add_argument("--retry-failures", action="store_true")

    streaming = command(_stream, ["output"])
    streaming.add_argument("job", choices=STREAMS)
    streaming.add_argument("--arrivals", required=True)
    streaming.add_argument(
        "--interval", help='such as "1 minute"; by default stop when caught up'
    )

    showing = command(_show, ["output"])
    showing.add_argument("manifest", type=int)
    showing.add_argument("--vat-no")
    showing.add_argument(
        "--rows", type=int, default=20, help="rows to print of each table"
    )

    command(_find, ["output"]).add_argument("bill")
    command(_changes, ["output"])
    command(_verify, ["output"])
    command(_query, ["input"]).add_argument(
        "name", choices=all_queries(), metavar="NAME"
    )
    return parser
