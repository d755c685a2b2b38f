"""Append-only data lake stored as Snappy Parquet and partitioned by UTC ingest date. Readings are not deduplicated."""

import json
import logging
import uuid
from collections.abc import Callable, Mapping
from datetime import datetime, timezone
from hashlib import sha256

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from meterflow.operators.columns import (
    to_struct_type,
    conform_to_schema,
    quoted,
    union_by_name,
)
from meterflow.operators.formats import AUDIT_SCHEMA, Registry
from meterflow.session import checkpoint_dataframe
from meterflow.sources.csv_archive import (
    read_csv_header,
    new_dated_folder,
    read_csv,
    write_csv,
)
from meterflow.sources.tables import BatchTable

log = logging.getLogger(__name__)

PARTITION_COLUMN = "date_extracted"


class LakeWriteError(RuntimeError):
    """Raised when a batch could not be written to the lake. Its rows are saved in ``fallback_path``."""

    def __init__(self, label: str, fallback_path: str):
        super().__init__(
            f"batch {label} was not written to the lake; it is saved in {fallback_path}"
        )
        self.fallback_path = fallback_path


class SchemaChangeError(ValueError):
    """Raised when a batch would change the data type of an existing column."""


class LakeTable(BatchTable):
    """A lake table, with a sibling CSV fallback directory for batches that fail to write.

    :param name: if given, the table is registered in the catalog under this name, with ``batch`` as its last column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        name: str | None = None,
    ):
        super().__init__(spark, path, schema, PARTITION_COLUMN)
        self.name, self.fallback_root = name, f"{self.path}_fallback"
        self._is_declared = False

    def declare(self) -> None:
        """Record the schema and create or evolve the catalog table. New columns read as null in existing files.

        Raises ``SchemaChangeError`` if a column's type differs from its type in any previously recorded schema.
        """
        if self._is_declared:
            return
        schemas_dir = f"{self.path}/_schemas"
        schema_hash = sha256(self.schema.json().encode()).hexdigest()
        for digest in (known_hashes := self._files.find(schemas_dir, "*")):
            old_schema = StructType.fromJson(
                json.loads(self._files.read_text(f"{schemas_dir}/{digest}/schema.json"))
            )
            _check_no_type_changes(self.path, old_schema, self.schema)
        if self.name:
            self._catalogue()
        if schema_hash not in known_hashes:
            staging_dir = f"{self.path}/_staging/{uuid.uuid4().hex}"
            self._files.write_text(f"{staging_dir}/schema.json", self.schema.json())
            self._files.move(staging_dir, f"{schemas_dir}/{schema_hash}")
        self._is_declared = True

    def append(
        self,
        data: DataFrame | Callable[[], DataFrame],
        label: str | None = None,
        **options,
    ) -> int:
        """Append a batch and register its partitions. Replaying a label only adds missing catalog partitions."""
        self.declare()
        batch_id = super().append(data, label, **options)
        if self.name and (days := self.days_in(batch_id)):
            partitions = " ".join(
                f"PARTITION ({PARTITION_COLUMN} = '{day}', batch = {batch_id})"
                for day in days
            )
            self._sql(f"ALTER TABLE IDENTIFIER(:name) ADD IF NOT EXISTS {partitions}")
            self.spark.catalog.refreshTable(self.name)
        return batch_id

    def append_or_save(self, df: DataFrame, label: str) -> int:
        """Append a batch. On failure, save it as CSV in a timestamped directory and raise ``LakeWriteError``."""
        try:
            return self.append(df, label)
        except Exception as error:
            fallback_path = f"{new_dated_folder(self.fallback_root, datetime.now(timezone.utc))}@{label}"
            write_csv(conform_to_schema(df, self.schema), fallback_path)
            raise LakeWriteError(label, fallback_path) from error

    def recover(self) -> list[str]:
        """Append the fallback batches that are still missing from the lake and return their labels.

        Each batch keeps its label, so it is written exactly once even if a restarted stream also replays it.
        """
        recovered_labels = []
        for marker in self._files.find(self.fallback_root, "*/*/*/_SUCCESS"):
            batch_dir = f"{self.fallback_root}/{marker.removesuffix('/_SUCCESS')}"
            label = batch_dir.rpartition("@")[2]
            if self.batch_of(label) is None:
                # The table may have gained columns since the batch was saved.
                csv_schema = StructType(
                    [
                        self.schema[name]
                        for name in read_csv_header(self.spark, batch_dir)
                    ]
                )
                self.append(read_csv(self.spark, batch_dir, csv_schema), label)
                recovered_labels.append(label)
                log.info("recovered batch %s from %s", label, batch_dir)
        return recovered_labels

    def _gather(self, df: DataFrame) -> DataFrame:
        """Skip rebalancing: rows in a batch share an ingest date, so no shuffle is needed."""
        return df

    def _catalogue(self) -> None:
        if not self.spark.catalog.tableExists(self.name):
            self._files.make_folder(self.path)
            self._sql(
                f"CREATE TABLE IDENTIFIER(:name) ({self.schema.toDDL()}, batch BIGINT) USING parquet "
                f"PARTITIONED BY ({PARTITION_COLUMN}, batch) LOCATION :location"
            )
        catalog_schema = self.spark.table(self.name).schema
        _check_no_type_changes(self.name, catalog_schema, self.schema)
        if new_fields := [
            f
            for f in self.schema
            if f.name.lower() not in map(str.lower, catalog_schema.names)
        ]:
            self._sql(
                f"ALTER TABLE IDENTIFIER(:name) ADD COLUMNS ({StructType(new_fields).toDDL()})"
            )
        # Jobs configured without the catalog name may have written unregistered partitions.
        if self._publish():
            self.spark.catalog.recoverPartitions(self.name)

    def _sql(self, statement: str) -> None:
        self.spark.sql(
            statement, {"name": self.name, "location": self._files.qualified(self.path)}
        )


class Lake:
    """The tables defined by a format registry, stored under one root directory.

    :param database: if given, each table is registered in this catalog database.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        registry: Registry,
        database: str | None = None,
    ):
        self.spark = spark
        self.tables = {
            name: LakeTable(
                spark,
                f"{root}/{name}",
                registry.table_schema(name),
                database and f"{database}.{name}",
            )
            for name in registry.tables
        }

    def read(self) -> DataFrame:
        """Return the union of all tables with a ``target_table`` column. Missing columns are filled with null."""
        empty_df = conform_to_schema(
            self.spark.range(0), f"{AUDIT_SCHEMA}, target_table string"
        ).limit(0)
        table_dfs = (
            table.read().withColumn("target_table", F.lit(name))
            for name, table in self.tables.items()
        )
        return union_by_name([empty_df, *table_dfs])


def append_to_catalog(
    df: DataFrame,
    table_name: str,
    location: str,
    comments: Mapping[str, str] | None = None,
    label: str | None = None,
) -> None:
    """Append to a lake table in the catalog, creating the table or adding columns as needed."""

    def add_comment(field: StructField) -> StructField:
        metadata = (
            {"comment": comments[field.name]}
            if field.name in (comments or {})
            else field.metadata
        )
        return StructField(field.name, field.dataType, metadata=metadata)

    LakeTable(
        df.sparkSession,
        location,
        StructType(list(map(add_comment, df.schema))),
        table_name,
    ).append(df, label)


def build_data_dictionary(spark: SparkSession, database: str) -> DataFrame:
    """Return the data type, comment, row count and non-null count of each mapped column in a lake database."""
    schema = "target_table string, column_name string, data_type string, column_comment string"
    schema += ", table_rows bigint, filled_rows bigint"
    stats_dfs = [conform_to_schema(spark.range(0), schema)]
    excluded_cols = {*to_struct_type(AUDIT_SCHEMA).names, "batch"}
    for table in (
        table.name
        for table in spark.catalog.listTables(database)
        if not table.isTemporary
    ):
        entries = [
            F.struct(
                *map(F.lit, (table, c.name, c.dataType, c.description)),
                F.count("*"),
                F.count(quoted(c.name)),
            )
            for c in spark.catalog.listColumns(f"{database}.{table}")
            if c.name not in excluded_cols
        ]
        stats = F.array(
            *(entry.cast(to_struct_type(schema)) for entry in entries)
        ).cast(ArrayType(to_struct_type(schema)))
        stats_dfs.append(
            spark.table(f"{database}.{table}")
            .agg(stats.alias("entries"))
            .select(F.inline("entries"))
        )
    return union_by_name(stats_dfs)


def query_lake(
    lake_df: DataFrame,
    statement: str,
    parameters: Mapping | None = None,
    name: str = "lake_readings",
) -> tuple[DataFrame, int]:
    """Register the lake as a temp view, run SQL with ``:named`` parameters once, and return the rows and row count."""
    lake_df.createOrReplaceTempView(name)
    query_df = lake_df.sparkSession.sql(statement, dict(parameters or {}))
    observation = Observation()
    result_df = checkpoint_dataframe(
        query_df.observe(observation, F.count("*").alias("rows"))
    )
    row_count = observation.get["rows"]
    log.info("retrieved %d rows from %s", row_count, name)
    return result_df, row_count


def _check_no_type_changes(
    table: str, old_schema: StructType, new_schema: StructType
) -> None:
    old_types = {field.name.lower(): field.dataType for field in old_schema}
    if changed_cols := [
        f.name
        for f in new_schema
        if old_types.get(f.name.lower(), f.dataType) != f.dataType
    ]:
        raise SchemaChangeError(
            f"{table}: the type of {', '.join(changed_cols)} would change"
        )
