"""Test data builders. All serials, names and readings are synthetic."""

import base64
import json
import os
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from meterflow.operators.columns import to_struct_type
from meterflow.operators.formats import FieldMapping, MessageFormat, Registry
from meterflow.schemas import INPUT_SCHEMAS, PHASE_VALUES, VOLTAGES

NAN, INF = float("nan"), float("inf")
NOON = datetime(2025, 3, 5, 12)

HEALTHY_PHASE_VALUES = dict(
    zip(
        PHASE_VALUES,
        map(
            float, [220, 230, 240, 80, 100, 120, 10, -20, 30, 1, -2, 3, 0.9, -0.9, 0.9]
        ),
    )
)
ZERO_VOLTAGES = dict.fromkeys(VOLTAGES, 0.0)

METER_FORMAT = MessageFormat(
    "meter",
    1,
    "readings",
    (
        FieldMapping("sent", "ts", "timestamp", "ms"),
        FieldMapping("gw", "gateway_serial", "string"),
        FieldMapping("phases_v", "volts", "float"),
        FieldMapping("hertz", "frequency", "float"),
        FieldMapping("hz", "frequency", "float", default_value="50"),
    ),
    has_columns=("gw", "phases_v"),
)
PING_FIELDS = (
    FieldMapping("t", "ts", "timestamp", "s"),
    FieldMapping("up", "uptime", "integer"),
)
PING_FORMAT = MessageFormat("ping", 2, "status", PING_FIELDS, num_columns=2)
REGISTRY = Registry([PING_FORMAT, METER_FORMAT])
SAMPLE_READING = {"gw": "AN1", "sent": 1662135190, "phases": [{"v": 230}]}


def utc_datetime(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after noon UTC."""
    return NOON.replace(tzinfo=timezone.utc) + timedelta(minutes=minutes)


def local(minutes: float) -> datetime:
    """Return ``at(minutes)`` as a naive datetime in Lagos local time."""
    return NOON + timedelta(minutes=60 + minutes)


def payload(document) -> str:
    """Base64-encode a document, serializing it as JSON first unless it is already bytes or text."""
    text = document if isinstance(document, (str, bytes)) else json.dumps(document)
    return base64.b64encode(text.encode() if isinstance(text, str) else text).decode()


def make_arrow_table(schema: str, rows: list[dict | tuple]) -> pa.Table:
    """Build an Arrow table from rows. ``schema`` is an input table name or a DDL string. Missing fields are null."""
    arrow_schema = to_arrow_schema(to_struct_type(INPUT_SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def table(spark: SparkSession, schema: str, rows: list[dict | tuple]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows),
        to_struct_type(INPUT_SCHEMAS.get(schema, schema)),
    )


def make_message_rows(
    documents: list, first_seq: int = 0, topic: str = "meters/AN1"
) -> list[tuple]:
    """Build device or parsed message rows with the documents as payloads, all arriving at noon."""
    return [
        (seq, topic, at(0), payload(document))
        for seq, document in enumerate(documents, first_seq)
    ]


def frame(*readings: dict) -> dict:
    """Build a frame with one row per reading. Unspecified phase values default to healthy ones."""
    columns: dict = {}
    for row_index, reading in enumerate(readings):
        record = {"gateway_serial": "AN1", **HEALTHY_PHASE_VALUES, **reading}
        if isinstance(record.get("timestamp"), datetime):
            record["timestamp"] = int(record["timestamp"].timestamp() * 1000)
        for name, value in record.items():
            columns.setdefault(name, {})[str(row_index)] = value
    return columns


def lake_row(reading_id: int, minutes: float | None, **values) -> dict:
    ts = None if minutes is None else at(minutes)
    key_fields = {
        "reading_id": reading_id,
        "gateway_serial": "AN1",
        "ts": ts,
        "reading_date": ts and ts.date(),
    }
    return {
        **key_fields,
        "timestamp_extracted": at(600),
        "date_extracted": "20250305",
        **HEALTHY_PHASE_VALUES,
        **values,
    }


def serving_row(minutes: float, **values) -> dict:
    return {
        "row_id": int(minutes * 60),
        "gateway_serial": "AN1",
        "local_ts": local(minutes),
        **HEALTHY_PHASE_VALUES,
        **values,
    }


def write_stream_file(folder: Path, arrow_table: pa.Table) -> None:
    """Add a Parquet file to a streaming source folder, with a later modification time than the existing files."""
    folder.mkdir(parents=True, exist_ok=True)
    file_index = len(list(folder.iterdir()))
    temp_path = folder / ".partial"
    pq.write_table(arrow_table, temp_path)
    os.utime(temp_path, (1_700_000_000 + file_index,) * 2)
    temp_path.rename(folder / f"part-{file_index}.parquet")
