"""Clean and georeference registers from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopadron.functions.projections import (
    COORDINATE_SYSTEMS,
    Projection,
    TransverseMercator,
)
from geopadron.jobs.recleaning import recleaning_job
from geopadron.jobs.recovery import recovery_job
from geopadron.jobs.refresh import refresh_job
from geopadron.jobs.registry import REGISTRY_TABLE, registry_job
from geopadron.jobs.workbooks import workbook_job
from geopadron.operators.answers import AnswerStore
from geopadron.operators.calls import DEFAULT_PROVIDER, TIMEOUT_SECONDS
from geopadron.operators.columns import with_working_names
from geopadron.operators.gazetteer_index import GazetteerIndex
from geopadron.operators.ordering import preview
from geopadron.operators.resolvers import (
    GazetteerResolver,
    LogResolver,
    Resolver,
    ServiceResolver,
    get_provider,
)
from geopadron.plans.catalog import QUERIES
from geopadron.rules import DEFAULT_RULES, Rules
from geopadron.session import build_session
from geopadron.sources.commits import OutputFolder, publish
from geopadron.sources.geojson import read_zones
from geopadron.sources.workbooks import preview_workbooks
from geopadron.streaming.inbox import watch_inbox

MAX_ROWS_SHOWN = 200


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Input that a job refuses ends the program with its reason."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("geopadron").setLevel(logging.INFO)
    try:
        arguments.run(arguments)
    except (ValueError, FileNotFoundError) as refusal:
        parser.exit(2, f"{parser.prog}: {refusal}\n")


def _build_parser() -> argparse.ArgumentParser:
    job = argparse.ArgumentParser(add_help=False)
    job.add_argument("input")
    job.add_argument("output")
    job.add_argument(
        "--rules",
        type=_rules_file,
        default=DEFAULT_RULES,
        help="JSON file with other cleaning settings",
    )

    geo = _build_georeference_parser(required=False)
    service = _build_georeference_parser(required=True)

    parser = argparse.ArgumentParser(prog="geopadron", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(run, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), parents=parents, help=run.__doc__
        )
        added.set_defaults(run=run)
        return added

    copied = {
        "action": "append",
        "default": [],
        "metavar": "HEADER",
        "help": "also export this column uncleaned",
    }
    command(_workbooks, job, geo).add_argument("--original", **copied)
    command(_registry, job, geo)
    refresh = command(_refresh, job, service)
    refresh.add_argument(
        "--answers",
        required=True,
        help="folder that keeps the service's answers between runs",
    )
    refresh.add_argument("--provider", default=DEFAULT_PROVIDER)
    refresh.add_argument(
        "--timeout",
        type=float,
        default=TIMEOUT_SECONDS,
        help="seconds after which a call fails",
    )
    command(_recover, job, service).add_argument(
        "--gazetteer", required=True, help="Parquet address directory"
    )
    command(_reclean, job).add_argument(
        "tables", nargs="*", help="rule tables: Parquet, or .csv with a header"
    )
    index = command(_index)
    index.add_argument("gazetteer")
    index.add_argument("output")
    command(_inbox, job).add_argument(
        "--every", help='keep watching at this interval, such as "1 minute"'
    )
    shown = command(_preview)
    shown.add_argument("input")
    shown.add_argument("--rows", type=int, default=10)
    command(_list)
    query = command(_query)
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("data_dir")
    query.add_argument("--output", help="folder to commit the result to")
    return parser


def _build_georeference_parser(required: bool) -> argparse.ArgumentParser:
    """The options of a job that always asks providers, or of one that may georeference in any way."""
    options = argparse.ArgumentParser(add_help=False)
    add = options.add_argument
    add(
        "--zones",
        required=required,
        help="the sections: a GeoJSON file or folder, or for tables also .parquet",
    )
    add(
        "--utm-zone",
        type=int,
        action="append",
        default=[],
        help="also accept this northern UTM zone",
    )
    add(
        "--providers",
        required=required,
        help="Parquet table of the providers that may be used, and their limits",
    )
    source = options.add_mutually_exclusive_group(required=required)
    source.add_argument("--replies", help="geocode by replaying this Parquet call log")
    source.add_argument(
        "--service",
        metavar="MODULE:FUNCTION",
        help="geocode with a live service that this connects",
    )
    if not required:
        source.add_argument(
            "--gazetteer", help="geocode against this Parquet address directory"
        )
        source.add_argument(
            "--gazetteer-index",
            help="geocode against the directory that index stored in this folder",
        )
        add(
            "--georeference",
            action="store_true",
            help="add coordinates and electoral sections",
        )
        add("--provider", default=DEFAULT_PROVIDER)
    return options


def _workbooks(arguments: argparse.Namespace) -> None:
    """Turn a folder of XLSX files into a folder of cleaned ones."""
    spark = build_session()
    own = {
        "zone_folder": arguments.zones,
        "systems": _get_coordinate_systems(arguments),
        "originals": arguments.original,
    }
    run = workbook_job(
        spark,
        arguments.input,
        arguments.output,
        **own,
        **_build_job_options(spark, arguments),
    )
    run.rejected.show(truncate=False)
    preview(run.records, order=["workbook_id", "source_row"]).show()
    print(f"The cleaned workbooks are in {run.folder}")


def _registry(arguments: argparse.Namespace) -> None:
    """Clean a register that is stored as a Parquet table."""
    spark = build_session()
    zones = _load_zones(spark, arguments) if arguments.zones else None
    run = registry_job(
        spark.read.parquet(arguments.input),
        arguments.output,
        zones=zones,
        **_build_job_options(spark, arguments),
    )
    run.records.show(10)


def _refresh(arguments: argparse.Namespace) -> None:
    """Georeference a register again, asking a provider only about new addresses and failed ones."""
    spark = build_session()
    providers = spark.read.parquet(arguments.providers)
    get_provider(providers, arguments.provider)
    inputs = (
        spark.read.parquet(arguments.input),
        _build_service_resolver(spark, arguments, timed=True),
        providers,
    )
    options = {
        "provider": arguments.provider,
        "timeout_seconds": arguments.timeout,
        "rules": arguments.rules,
    }
    answers = AnswerStore(OutputFolder.at(spark, arguments.answers, "answers"))
    refresh_job(
        *inputs, _load_zones(spark, arguments), answers, arguments.output, **options
    ).records.show(10)


def _recover(arguments: argparse.Namespace) -> None:
    """Place the records that a stored, georeferenced register has no section for."""
    spark = build_session()
    tables = (
        spark.read.parquet(arguments.providers),
        spark.read.parquet(arguments.gazetteer),
        _load_zones(spark, arguments),
    )
    placed = _read_committed_registry(spark, arguments.input)
    run = recovery_job(
        placed,
        _build_service_resolver(spark, arguments),
        *tables,
        arguments.output,
        arguments.rules,
    )
    run.records.groupBy("placed_by").count().show()


def _reclean(arguments: argparse.Namespace) -> None:
    """Apply tables of rules to a stored, cleaned register."""
    spark = build_session()
    tables = [
        (
            spark.read.csv(path, header=True)
            if path.endswith(".csv")
            else spark.read.parquet(path)
        )
        for path in arguments.tables
    ]
    stored = recleaning_job(
        _read_committed_registry(spark, arguments.input),
        tables,
        arguments.output,
        rules=arguments.rules,
    )
    stored.groupBy("changed").count().show()


def _index(arguments: argparse.Namespace) -> None:
    """Store an index of a Parquet address directory, for jobs that match against it again and again."""
    GazetteerIndex.build(
        build_session().read.parquet(arguments.gazetteer), arguments.output
    )


def _inbox(arguments: argparse.Namespace) -> None:
    """Keep a cleaned table up to date with the XLSX files that arrive in a folder."""
    output = OutputFolder(build_session(), arguments.output)
    watch_inbox(
        arguments.input, output, rules=arguments.rules, every=arguments.every
    ).awaitTermination()


def _preview(arguments: argparse.Namespace) -> None:
    """Show the first rows of an XLSX file, or of those in a folder, as they were sent."""
    cells, unreadable = preview_workbooks(
        build_session(), arguments.input, arguments.rows
    )
    in_order = "sort_array(collect_list(struct(column_no, coalesce(header, '') || ': ' || cell_text AS shown))).shown"
    rows = cells.groupBy("file_path", "source_row").agg(
        F.expr(f"array_join({in_order}, ' | ') AS cells")
    )
    rows.orderBy("file_path", "source_row").show(MAX_ROWS_SHOWN, truncate=False)
    unreadable.show(truncate=False)


def _list(arguments: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in QUERIES.items():
        print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")


def _query(arguments: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of tables and show its first rows."""
    query = QUERIES[arguments.name]
    spark = build_session()
    if "output" in inspect.signature(query).parameters:
        result = query(spark, arguments.data_dir, output=arguments.output)
    else:
        result = query(spark, arguments.data_dir)
        result = (
            publish(result, arguments.output, arguments.name)
            if arguments.output
            else result
        )
    result.show()


def _build_job_options(spark: SparkSession, arguments: argparse.Namespace) -> dict:
    """The options that both batch jobs take."""
    return {
        "rules": arguments.rules,
        "georeference": arguments.georeference,
        "resolver": _build_resolver(spark, arguments),
        "provider": arguments.provider,
        "providers": (
            spark.read.parquet(arguments.providers) if arguments.providers else None
        ),
    }


def _build_resolver(
    spark: SparkSession, arguments: argparse.Namespace
) -> Resolver | None:
    if arguments.gazetteer:
        return GazetteerResolver(spark.read.parquet(arguments.gazetteer))
    if arguments.gazetteer_index:
        return GazetteerIndex(OutputFolder(spark, arguments.gazetteer_index))
    return _build_service_resolver(spark, arguments)


def _build_service_resolver(
    spark: SparkSession, arguments: argparse.Namespace, timed: bool = False
) -> Resolver | None:
    if arguments.replies:
        return LogResolver(spark.read.parquet(arguments.replies), timed=timed)
    return (
        ServiceResolver(pkgutil.resolve_name(arguments.service))
        if arguments.service
        else None
    )


def _load_zones(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    if arguments.zones.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(arguments.zones)
    delivery = read_zones(
        spark, arguments.zones, systems=_get_coordinate_systems(arguments)
    )
    delivery.rejected.show(truncate=False)
    if delivery.zones.isEmpty():
        raise ValueError(f"there are no GeoJSON sections in {arguments.zones}")
    return delivery.zones


def _read_committed_registry(spark: SparkSession, folder: str) -> DataFrame:
    """The register that an earlier job has committed to its output folder."""
    return with_working_names(OutputFolder(spark, folder).read(REGISTRY_TABLE))


def _get_coordinate_systems(arguments: argparse.Namespace) -> dict[str, Projection]:
    utm = {
        f"EPSG:{32_600 + zone}": TransverseMercator(6.0 * zone - 183)
        for zone in arguments.utm_zone
    }
    return COORDINATE_SYSTEMS | utm


def _rules_file(path: str) -> Rules:
    return Rules.from_json(Path(path).read_text(encoding="utf-8"))
