"""Command-line interface. Each command is a function whose keyword-only parameters become its CLI options."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import SparkSession

from meterflow.jobs import (
    backfill,
    dead_letters,
    file_sync,
    lake_maintenance,
    site_registry,
)
from meterflow.operators.formats import Registry
from meterflow.plans.catalog import discover_queries
from meterflow.session import build_session
from meterflow.sources.inputs import Pace, read_path
from meterflow.sources.serving import ServingTable
from meterflow.sources.tables import FILE_BYTES
from meterflow.streaming.alarms import start_metric_alarms
from meterflow.streaming.batches import await_all_streams
from meterflow.streaming.enrich import replay_rejects, start_enrichment
from meterflow.streaming.ingest import IngestOutput, start_ingest
from meterflow.streaming.logger_load import start_logger_load
from meterflow.streaming.routing import routes_from_control_documents
from meterflow.streaming.site_switch import SiteStreamRouter


def query(
    spark: SparkSession, *, name: str, data: str, output: str | None = None
) -> None:
    """Run a named query on a data folder, and write its result as Parquet or show the first rows."""
    queries = discover_queries()
    if name not in queries:
        raise SystemExit(f"there is no query named {name}; see 'meterflow list'")
    result = queries[name](spark, data)
    if output:
        result.write.parquet(output)
    else:
        result.show()


def ingest(
    spark: SparkSession,
    *,
    formats: str,
    source: str,
    output: str,
    checkpoint: str,
    routes: str | None = None,
    publish: str | None = None,
    database: str | None = None,
    every: str | None = None,
) -> None:
    """Ingest raw device messages into the lake and dead-letter table, and publish all tables or the listed ones."""
    start_ingest(
        spark,
        _registry(spark, formats),
        source,
        output,
        checkpoint,
        Pace(every),
        routes=routes_from_control_documents(spark, routes) if routes else None,
        publish=publish.split(",") if publish else None,
        database=database,
    ).awaitTermination()


def recover(
    spark: SparkSession, *, formats: str, output: str, database: str | None = None
) -> None:
    """Load batches saved as CSV into the ingest lake, and replay dead letters that the registry now accepts."""
    registry = _registry(spark, formats)
    ingest_output = IngestOutput(spark, output, registry, database)
    for table in ingest_output.lake.tables.values():
        table.recover()
    dead_letters.replay_dead_letters(
        ingest_output.dead_letters, registry, ingest_output.lake
    )


def enrich(
    spark: SparkSession,
    *,
    gateways: str,
    source: str,
    serving: str,
    audit: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Enrich the parsed stream and write it to the serving table."""
    load_gateways = partial(read_path, spark, gateways, "gateways")
    start_enrichment(
        spark, load_gateways, source, serving, audit, checkpoint, Pace(every)
    ).awaitTermination()


def replay(spark: SparkSession, *, gateways: str, serving: str, audit: str) -> None:
    """Reprocess readings that enrichment rejected because their gateway had no rating."""
    replay_rejects(
        read_path(spark, gateways, "gateways"), ServingTable(spark, serving), audit
    )


def update_sites(
    spark: SparkSession, *, registry: str, requests: str, first: str | None = None
) -> None:
    """Apply update requests to the stored site registry. Use --first to seed a new registry with its initial sites."""
    if first:
        site_registry.RegistryVersions(spark, registry).initialise(
            read_path(spark, first, "sites")
        )
    site_registry.update_registry(
        read_path(spark, requests, "config_documents"), registry
    )


def follow_sites(
    spark: SparkSession,
    *,
    registry: str,
    routes: str,
    rules: str,
    messages: str,
    samples: str,
    output: str,
    every: str | None = None,
) -> None:
    """Route device messages and deliver alerts by site tier, tracking changes to the stored registry."""
    versions = site_registry.RegistryVersions(spark, registry)
    load_rules = partial(read_path, spark, rules, "alarm_rules")
    router = SiteStreamRouter(
        versions, routes_from_control_documents(spark, routes), load_rules, output
    )
    await_all_streams(router.start(messages, samples, Pace(every)))


def sync_files(
    spark: SparkSession,
    *,
    sites: str,
    remote: str,
    landing: str,
    tier: str | None = None,
) -> None:
    """Fetch pending logger files into the landing folder, optionally for a single tier."""
    file_sync.sync_folders(read_path(spark, sites, "sites"), tier, remote, landing)


def load_files(
    spark: SparkSession,
    *,
    gateways: str,
    landing: str,
    serving: str,
    quarantine: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Load logger files from the landing folder into the serving table."""
    load_gateways = partial(read_path, spark, gateways, "gateways")
    start_logger_load(
        spark, load_gateways, landing, serving, quarantine, checkpoint, Pace(every)
    ).awaitTermination()


def alarms(
    spark: SparkSession,
    *,
    rules: str,
    source: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Evaluate alarm rules on a stream of metric samples and persist the alarm events."""
    load_rules = partial(read_path, spark, rules, "alarm_rules")
    start_metric_alarms(
        spark, load_rules, source, output, checkpoint, Pace(every)
    ).awaitTermination()


def adopt(spark: SparkSession, *, readings: str, serving: str) -> None:
    """Bootstrap a serving table from an export of an existing one."""
    ServingTable(spark, serving).adopt(read_path(spark, readings, "serving_readings"))


def pause(spark: SparkSession, *, serving: str, state: str) -> None:
    """Save the resume point for a backfill. Run this after stopping enrichment."""
    backfill.pause(ServingTable(spark, serving), state).show()


def resume(
    spark: SparkSession,
    *,
    serving: str,
    lake: str,
    state: str,
    snapshots: str,
    now: str | None = None,
) -> None:
    """Backfill the serving table from the lake, from the resume point until now or an ISO timestamp with an offset."""
    end_time = datetime.fromisoformat(now) if now else datetime.now(timezone.utc)
    backfill.resume(
        ServingTable(spark, serving),
        read_path(spark, lake, "lake_readings"),
        state,
        snapshots,
        end_time,
    )


def compact_lake(spark: SparkSession, *, lake: str, output: str) -> None:
    """Write a deduplicated copy of the lake, keeping the latest arrival of each reading."""
    lake_maintenance.compact(read_path(spark, lake, "lake_readings"), output)


def compact_serving(
    spark: SparkSession, *, serving: str, megabytes: str | None = None
) -> None:
    """Compact the serving table's revisions into files of about the given size. Safe to run with active writers."""
    ServingTable(spark, serving).fold(
        file_bytes=int(megabytes) << 20 if megabytes else FILE_BYTES
    )


COMMANDS = (
    query,
    ingest,
    recover,
    enrich,
    replay,
    update_sites,
    follow_sites,
    sync_files,
    load_files,
    alarms,
    adopt,
    pause,
    resume,
    compact_lake,
    compact_serving,
)


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if command is None:
        for name, query_fn in discover_queries().items():
            print(f"{name:29}{inspect.getdoc(query_fn)}")
        return
    logging.basicConfig(format="%(asctime)s [%(levelname)s] %(message)s")
    logging.getLogger("meterflow").setLevel(logging.INFO)
    command(
        SparkSession.getActiveSession()
        or build_session(f"meterflow {command.__name__}"),
        **options,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "meterflow", description="Smart-meter telemetry jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )
    for command in COMMANDS:
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for param in inspect.signature(command).parameters.values():
            if param.kind is param.KEYWORD_ONLY:
                subparser.add_argument(
                    f"--{param.name}", required=param.default is param.empty
                )
    return parser


def _registry(spark: SparkSession, path: str) -> Registry:
    return Registry.from_table(read_path(spark, path, "message_formats"))
