"""The command line: ``python -m shelfproof <command>``, or the same through ``spark-submit``."""

import argparse
import inspect
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfproof.catalog import Catalog
from shelfproof.dismissals.store import IgnoreStore
from shelfproof.operators.hierarchy import ROOT_UNIT
from shelfproof.plans.audit import DEFAULT_CAP, Audit
from shelfproof.plans.custom import load_reports
from shelfproof.publish.links import LinkPaths
from shelfproof.publish.outputs import FORMATS
from shelfproof.publish.run import export_findings, run_audit, run_custom_reports
from shelfproof.publish.site import SiteOptions
from shelfproof.queries import discover_queries
from shelfproof.session import session_builder
from shelfproof.sources.database import SOURCE_TABLES, Database, extract_catalog
from shelfproof.sources.snapshot import SnapshotStore
from shelfproof.sources.tables import SCHEMAS
from shelfproof.streaming import dismissals, edits, worklists
from shelfproof.streaming.job import read_parquet_stream

PASSWORD_ENV_VAR = "SHELFPROOF_DB_PASSWORD"
FOLDER_HELP = {
    "catalog": "folder of the seven catalog tables, and any others that SQL reports read",
    "ignore": "folder of the ignore store",
    "output": "folder to publish to",
    "snapshots": "folder that holds the snapshots",
    "submissions": "folder of form posts, as Parquet files",
    "copy_edits": "folder of copy edits, as Parquet files",
    "reports": "local folder of reports, one SQL file each",
    "scripts": "folder of insert scripts",
    "state": "folder for the job's checkpoint and tables",
    "tables": "folder of the catalog tables, the ignore list and the feeds",
    "result": "new folder to store the result in, instead of showing its first rows",
}
# Each stream job with the folders that it reads.
STREAM_JOBS = {
    "ingest": (dismissals.SubmissionIngest, ["submissions", "ignore"]),
    "worklists": (worklists.LiveWorklists, ["submissions", "catalog", "ignore"]),
    "activity": (dismissals.DismissalActivity, ["submissions"]),
    "edits-after-dismissal": (
        dismissals.EditsAfterDismissal,
        ["submissions", "copy_edits"],
    ),
    "copy-states": (edits.CopyStates, ["copy_edits"]),
    "alerts": (edits.EditAlerts, ["copy_edits", "catalog", "ignore"]),
    "sessions": (edits.EditSessions, ["copy_edits"]),
}


def audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run all reports and publish the site, the per-system tables and the row counts."""
    run_audit(
        Catalog.from_folder(spark, args.catalog, args.root_id),
        args.ignore,
        args.output,
        args.cap,
        sql_reports=load_reports(args.reports) if args.reports else (),
        site=SiteOptions(
            LinkPaths(args.bib_url, args.copy_url, args.patron_url), args.form_action
        ),
    )
    _show_row_counts(spark, args.output)


def own_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Snapshot every table of a folder, run SQL reports on it, and write all their findings."""
    folders = args.catalog, args.reports, args.ignore, args.output
    run_custom_reports(spark, *folders, args.cap, args.snapshots, args.root_id)
    _show_row_counts(spark, args.output)


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write every system's complete findings, without a cap."""
    export_findings(_audit(spark, args), args.output, args.formats)


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add posts of the dismissal form to the ignore store."""
    posts = spark.read.schema(SCHEMAS["submissions"]).parquet(args.submissions)
    IgnoreStore(spark, args.ignore).ingest(posts)


def follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a stream job on the feeds, resuming where it last stopped."""
    job_class, needs = STREAM_JOBS[args.job]
    if "catalog" in needs:
        job = job_class(_audit(spark, args), args.state)
    elif "ignore" in needs:
        job = job_class(spark, args.state, IgnoreStore(spark, args.ignore))
    else:
        job = job_class(spark, args.state)
    feeds = [
        read_parquet_stream(spark, getattr(args, name), name)
        for name in needs
        if name in SCHEMAS
    ]
    job.start(*feeds, every=args.every).awaitTermination()
    _write_or_show(job.result(), args.result)


def import_scripts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add dismissals stored as SQL insert scripts to the ignore store."""
    store = IgnoreStore(spark, args.ignore)
    store.import_scripts(args.scripts, dict(args.rename))
    print(f"{store.invalid_statements().count()} invalid statements are set aside")


def snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate a folder of catalog tables, store it as a snapshot and print that one's folder."""
    store = SnapshotStore(spark, args.snapshots)
    print(store.take_from_folder(args.catalog, whole=not args.catalog_only))


def extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Pull the catalog from its database into a snapshot and print that one's folder."""
    login = {"user": args.user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    options = {name: value for name, value in login.items() if value is not None}
    tables = SOURCE_TABLES | dict(args.table)
    database = Database(args.url, options, tables, args.readers, args.all_columns)
    print(extract_catalog(spark, database, SnapshotStore(spark, args.snapshots)))


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the ready-made queries, and show its first rows or store all of them."""
    _write_or_show(discover_queries()[args.name](spark, args.tables), args.result)


def _audit(spark: SparkSession, args: argparse.Namespace) -> Audit:
    catalog = Catalog.from_folder(spark, args.catalog, args.root_id)
    return Audit(catalog, IgnoreStore(spark, args.ignore).load())


def _show_row_counts(spark: SparkSession, output: str) -> None:
    counts = spark.read.parquet(f"{output}/row_counts").orderBy("report_name")
    counts.show(counts.count(), truncate=False)


def _write_or_show(result: DataFrame, folder: str | None) -> None:
    if folder:
        result.write.parquet(folder)
    else:
        result.show(truncate=60)


def _add_command(commands, name: str, described: object, folders: Sequence[str]):
    """Add a command that requires the ``folders``, with the first line of a docstring as help."""
    parser = commands.add_parser(name, help=_get_docstring_summary(described))
    for folder in folders:
        parser.add_argument(
            f"--{folder.replace('_', '-')}", required=True, help=FOLDER_HELP[folder]
        )
    if "catalog" in folders:
        parser.add_argument(
            "--root-id", type=int, default=ROOT_UNIT, help="the consortium's unit"
        )
    return parser


def _get_docstring_summary(described: object) -> str:
    return inspect.getdoc(described).splitlines()[0]


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfproof",
        description="Audit a library consortium's catalog. @FILE reads arguments from a file.",
        fromfile_prefix_chars="@",
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(run, *folders: str):
        added = _add_command(commands, run.__name__.replace("_", "-"), run, folders)
        added.set_defaults(run=run)
        return added.add_argument

    option = command(audit, "catalog", "ignore", "output")
    option(
        "--cap", type=int, default=DEFAULT_CAP, help="findings per report and system"
    )
    option("--reports", help="local folder of further reports, one SQL file each")
    option(
        "--bib-url", default=LinkPaths.bib, help="a bib's link after https://<system>."
    )
    option(
        "--copy-url",
        default=LinkPaths.copy,
        help="a copy's link after https://<system>.",
    )
    option(
        "--patron-url",
        default=LinkPaths.patron,
        help="a user's link after https://<system>.",
    )
    option(
        "--form-action",
        default=SiteOptions.form_action,
        help="where dismissals are posted",
    )

    option = command(own_reports, "catalog", "reports", "ignore", "output")
    option("--cap", type=int, help="findings per report and system; by default all")
    option(
        "--snapshots", help="folder to keep the snapshot in; by default the shared one"
    )

    option = command(export, "catalog", "ignore", "output")
    option("--formats", nargs="+", choices=FORMATS, default=["csv", "json"])

    command(ingest, "submissions", "ignore")

    option = command(import_scripts, "scripts", "ignore")
    option("--rename", nargs=2, metavar=("OLD", "NEW"), action="append", default=[])

    option = command(snapshot, "catalog", "snapshots")
    option(
        "--catalog-only",
        action="store_true",
        help="only what the standard reports read",
    )

    option = command(extract, "snapshots")
    option("--url", required=True, help="JDBC URL of the database")
    option(
        "--user", help=f"database user; the password is read from ${PASSWORD_ENV_VAR}"
    )
    option(
        "--readers",
        type=int,
        default=Database.readers_per_table,
        help="connections per table",
    )
    option(
        "--table", nargs=2, metavar=("NAME", "IN_DATABASE"), action="append", default=[]
    )
    option(
        "--all-columns",
        action="store_true",
        help="also those the standard reports do not read",
    )

    option = command(query, "tables")
    option(
        "name",
        choices=discover_queries(),
        metavar="NAME",
        help="see the command 'list'",
    )
    option("--result", help=FOLDER_HELP["result"])

    jobs = _add_command(commands, "follow", follow, []).add_subparsers(
        dest="job", required=True
    )
    for name, (job_class, needs) in STREAM_JOBS.items():
        job = _add_command(jobs, name, job_class, [*needs, "state"])
        job.add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )
        job.add_argument("--result", help=FOLDER_HELP["result"])
        job.set_defaults(run=follow)

    commands.add_parser("list", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given by ``argv``, by default the process's arguments."""
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, function in discover_queries().items():
            print(f"{name:32}{_get_docstring_summary(function)}")
    else:
        args.run(session_builder().getOrCreate(), args)
