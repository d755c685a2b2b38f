"""Ingest the raw stream into typed lake tables, the parsed stream and the dead-letter table."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterflow.functions.serials import base_name
from meterflow.jobs.dead_letters import dead_letter_table
from meterflow.jobs.publishing import parsed_stream_table
from meterflow.operators.columns import move_columns_first, union_by_name
from meterflow.operators.formats import Registry
from meterflow.operators.frames import encode_frames
from meterflow.operators.messages import select_dead_letters, parse_typed_messages
from meterflow.operators.routes import with_route
from meterflow.session import cached, run_concurrently
from meterflow.sources.inputs import Pace, Source, read_stream
from meterflow.sources.lake import Lake
from meterflow.sources.reports import clear_accepted_payloads
from meterflow.sources.tables import BatchTable
from meterflow.streaming.batches import start_foreach_batch
from meterflow.streaming.routing import RoutesProvider


class IngestOutput:
    """The tables that ingest writes under its output folder."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        registry: Registry,
        database: str | None = None,
    ):
        self.lake = Lake(spark, f"{folder}/lake", registry, database)
        self.parsed = parsed_stream_table(spark, f"{folder}/parsed")
        self.dead_letters = dead_letter_table(spark, f"{folder}/dead_letters")
        self.unrouted = BatchTable(
            spark, f"{folder}/unrouted", "topic string, messages bigint"
        )


def start_ingest(
    spark: SparkSession,
    registry: Registry,
    source: Source,
    output: str,
    checkpoint: str,
    pace: Pace = Pace(),
    *,
    routes: RoutesProvider | None = None,
    publish: Collection[str] | None = None,
    database: str | None = None,
) -> StreamingQuery:
    """Decode each message once, and write it to its format's lake table and the parsed stream, or to the dead letters.

    If a lake write fails, the batch is saved as CSV and the stream fails. Nothing is published before it is stored.

    :param routes: if given, only routed messages are ingested, and the others are counted by topic.
    :param publish: the target tables whose rows go to the parsed stream; by default all.
    :param database: if given, the catalog database in which the lake tables are registered and kept up to date.
    """
    tables = IngestOutput(spark, output, registry, database)
    for table in tables.lake.tables.values():
        table.declare()
    published_tables = [
        name for name in registry.tables if publish is None or name in publish
    ]

    def write_to_lake(typed_messages: DataFrame, table_name: str, label: str) -> None:
        tables.lake.tables[table_name].append_or_save(
            _filter_accepted_for_table(typed_messages, table_name), label
        )

    def process_batch(messages: DataFrame, label: str) -> None:
        if routes:
            messages = _drop_unrouted(messages, routes, tables.unrouted, label)
        with cached(
            clear_accepted_payloads(parse_typed_messages(messages, registry))
        ) as typed_messages:
            # Write dead letters first, so that a batch retried with a more permissive registry can't lose a message.
            tables.dead_letters.append(select_dead_letters(typed_messages), label)
            run_concurrently(
                spark,
                *(
                    partial(write_to_lake, typed_messages, name, label)
                    for name in registry.tables
                ),
            )
            if published_tables:
                tables.parsed.append(
                    union_by_name(
                        _build_parsed_frames(typed_messages, registry, name)
                        for name in published_tables
                    ),
                    label,
                )

    return start_foreach_batch(
        read_stream(spark, source, "device_messages", pace, spread=True),
        process_batch,
        checkpoint,
        pace,
    )


def _drop_unrouted(
    messages: DataFrame, routes: RoutesProvider, unrouted_table: BatchTable, label: str
) -> DataFrame:
    """Drop unrouted messages. Their topics are persisted first, so a retry after a route change keeps the same messages."""
    topic_counts = messages.groupBy("topic").agg(F.count("*").alias("messages"))
    unrouted_batch = unrouted_table.append(
        lambda: with_route(topic_counts, routes()).filter("stream_key is null"), label
    )
    return messages.join(
        unrouted_table.read_batch(unrouted_batch), "topic", "left_anti"
    )


def _filter_accepted_for_table(typed_messages: DataFrame, table_name: str) -> DataFrame:
    return typed_messages.filter(
        F.col("reject_reason").isNull() & (F.col("target_table") == table_name)
    )


def _build_parsed_frames(
    typed_messages: DataFrame, registry: Registry, table_name: str
) -> DataFrame:
    """Encode accepted rows as frames. A row with no serial is keyed by its topic's device, so enrichment can count it."""
    stream_key = F.coalesce("gateway_serial", base_name(F.col("topic")))
    keyed = move_columns_first(
        _filter_accepted_for_table(typed_messages, table_name), ["gateway_serial"]
    ).withColumn("stream_key", stream_key)
    return encode_frames(
        keyed, [field.name for field in registry.columns_of(table_name)]
    )
