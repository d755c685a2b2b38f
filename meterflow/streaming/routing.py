"""Route messages from device topics to the raw stream."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meterflow.operators.control_documents import extract_rule_names
from meterflow.operators.routes import with_route
from meterflow.schemas import INPUT_SCHEMAS
from meterflow.sources.inputs import Pace, Source, read_path, read_stream
from meterflow.sources.tables import BatchTable
from meterflow.streaming.batches import start_foreach_batch

# Returns the current rule names. It is called for every batch, so route changes don't require a restart.
RoutesProvider = Callable[[], DataFrame]


def routes_from_control_documents(spark: SparkSession, path: str) -> RoutesProvider:
    """Return a provider that reads the routes from a table of control documents."""
    return lambda: extract_rule_names(read_path(spark, path, "config_documents"))


def raw_message_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the table of routed messages, keyed by device. Ingest can use its folder as a source."""
    return BatchTable(
        spark, path, f"{INPUT_SCHEMAS['device_messages']}, stream_key string"
    )


def start_routing(
    spark: SparkSession,
    routes: RoutesProvider,
    source: Source,
    output_path: str,
    checkpoint: str,
    trigger: Pace = Pace(),
) -> StreamingQuery:
    """Forward messages from devices that have a route, without parsing their payloads."""
    raw_table = raw_message_table(spark, output_path)

    def process_batch(messages: DataFrame, label: str) -> None:
        raw_table.append(
            with_route(messages, routes()).filter("stream_key is not null"), label
        )

    return start_foreach_batch(
        read_stream(spark, source, "device_messages", trigger),
        process_batch,
        checkpoint,
        trigger,
    )
