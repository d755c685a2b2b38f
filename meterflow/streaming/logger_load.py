"""Load incoming logger files into the serving table, inserting new readings and repairing existing all-zero ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterflow.functions.clock import calendar_parts
from meterflow.operators.logger_csv import LoggerDialect, accepted_lines, parse_lines
from meterflow.operators.repair import compute_repair_changes
from meterflow.session import cached, new_workspace_path
from meterflow.sources.folders import IncrementalFileProcessor
from meterflow.sources.inputs import Dimension, Pace, Source, resolve_dimension
from meterflow.sources.serving import ServingTable
from meterflow.sources.tables import BatchTable
from meterflow.streaming.batches import start_foreach_batch

LINE_ORDER_COLUMNS = ("modified_at", "file_path", "row_no")


class QuarantineTable(BatchTable):
    """Stores rejected lines verbatim. A rejected file is recorded with ``row_no`` -1."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "file_path string, row_no int, reject_reason string, gateway_serial string, line_text string"
        super().__init__(spark, path, schema)

    def keep_refused(self, parsed: DataFrame, label: str | None = None) -> None:
        """Append the rows from ``parse_lines`` that have a reject reason."""
        rejected = parsed.filter("reject_reason is not null").withColumnRenamed(
            "rejected_line", "line_text"
        )
        self.append(rejected.fillna({"row_no": -1}), label)


def start_logger_load(
    spark: SparkSession,
    gateways: Dimension,
    source: Source,
    serving_path: str,
    quarantine_path: str,
    checkpoint: str,
    trigger: Pace = Pace(),
    dialect: LoggerDialect = LoggerDialect(),
) -> StreamingQuery:
    """Load every file that appears in a watched folder, or in a stream of ``(file_path, modified_at, body)``.

    Available files are applied in order of modification time and path, in batches sized by ``trigger``. The
    result doesn't depend on the batch size.
    """
    serving = ServingTable(spark, serving_path)
    quarantine = QuarantineTable(spark, quarantine_path)

    def process_batch(files: DataFrame, label: str) -> None:
        load_files(
            files, resolve_dimension(gateways), serving, quarantine, label, dialect
        )

    processor = IncrementalFileProcessor(
        spark, f"{checkpoint}/files", process_batch, trigger
    )
    if isinstance(source, DataFrame):
        return start_foreach_batch(
            source,
            lambda files, _label: processor.from_rows(files),
            f"{checkpoint}/stream",
            trigger,
        )
    # The rate stream only triggers polling. The file processor tracks which files have been loaded.
    ticks = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return start_foreach_batch(
        ticks,
        lambda _tick, _label: processor.from_folder(source),
        new_workspace_path(spark, "ticks"),
        trigger,
    )


def load_files(
    files: DataFrame,
    gateways: DataFrame,
    serving: ServingTable,
    quarantine: QuarantineTable,
    label: str | None = None,
    dialect: LoggerDialect = LoggerDialect(),
) -> None:
    """Apply files in order of modification time as a single batch, so that each file is loaded atomically."""
    with cached(parse_lines(files, dialect)) as parsed:
        quarantine.keep_refused(parsed, label)
        lines = accepted_lines(parsed)

        def compute_changes() -> DataFrame:
            changes = compute_repair_changes(
                serving.matching(lines), lines, dialect.measures, LINE_ORDER_COLUMNS
            ).drop("company_id")
            origin = F.coalesce("origin", F.lit("logger"))
            return changes.join(
                gateways.select("gateway_serial", "company_id"),
                "gateway_serial",
                "left",
            ).withColumns(
                {
                    "origin": origin,
                    "repaired": origin != "logger",
                    **calendar_parts(F.col("local_ts")),
                }
            )

        serving.append(compute_changes, label)
