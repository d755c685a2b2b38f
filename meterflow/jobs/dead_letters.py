"""Store messages rejected during ingest in a dead-letter table, and replay them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.clock import utc_date
from meterflow.functions.flat_records import LEAF_SCHEMA
from meterflow.operators.columns import conform_to_schema
from meterflow.operators.formats import Registry
from meterflow.operators.messages import (
    select_dead_letters,
    select_rejected,
    parse_typed_messages,
)
from meterflow.schemas import INPUT_SCHEMAS
from meterflow.session import cached, checkpoint_dataframe
from meterflow.sources.lake import Lake
from meterflow.sources.tables import KeyedTable


def dead_letter_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the dead-letter table, keyed by sequence number and partitioned by UTC arrival date."""
    schema = (
        "seq bigint, reject_reason string, topic string, arrived_at timestamp, payload string, key_count int, "
        f"flat_record map<string, {LEAF_SCHEMA}>"
    )
    return KeyedTable(spark, path, schema, ["seq"], day=utc_date(F.col("arrived_at")))


def write_dead_letters(
    messages: DataFrame, registry: Registry, dead_letters: KeyedTable
) -> None:
    """Insert messages rejected by the registry into the dead-letter table, skipping any that are already present."""
    # Validation and flattening each use a Python worker. Caching between them means no task needs both at once.
    with cached(select_rejected(parse_typed_messages(messages, registry))) as rejected:
        dead_letters.insert_new(select_dead_letters(rejected))


def replay_dead_letters(
    dead_letters: KeyedTable,
    registry: Registry,
    lake: Lake,
    reasons: Sequence[str] = ("no_format", "no_time"),
) -> DataFrame:
    """Reprocess dead letters with the given reject reasons against an updated registry and return the recovered rows.

    Rows are written to the lake before their dead letters are deleted, and only if the lake lacks their sequence
    number, so the replay is idempotent and safe to retry after a partial failure.
    """
    messages = conform_to_schema(
        dead_letters.read().filter(F.col("reject_reason").isin(*reasons)),
        INPUT_SCHEMAS["device_messages"],
    )
    recovered = checkpoint_dataframe(
        parse_typed_messages(messages, registry)
        .filter("reject_reason is null")
        .drop("payload")
    )
    for table_name, days in (
        recovered.groupBy("target_table").agg(F.collect_set("date_extracted")).collect()
    ):
        lake.tables[table_name].append_new(
            recovered.filter(F.col("target_table") == table_name),
            ["reading_id"],
            days=days,
        )
    dead_letters.append(recovered.withColumn("change", F.lit("delete")))
    return recovered
