"""The end-to-end streaming pipeline: device topics, lake, parsed stream, serving table."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterflow.operators.columns import union_by_name
from meterflow.operators.formats import Registry
from meterflow.sources.files import FileSystem
from meterflow.sources.inputs import Dimension, Pace, Source
from meterflow.sources.serving import ServingTable
from meterflow.streaming.enrich import (
    batch_report_table,
    reject_table,
    start_enrichment,
)
from meterflow.streaming.ingest import IngestOutput, start_ingest
from meterflow.streaming.routing import RoutesProvider

READINGS_TABLE = "meter_readings"
END_STATES = (
    "unrouted",
    "dead_letter",
    "other_table",
    "rejected",
    "duplicate",
    "inserted",
)


class LivePipeline:
    """Runs ingest and enrichment, coupled only by the parsed stream, so each can stop and restart independently.

    ``folder`` holds the lake, the parsed stream, dead letters, rejects and both checkpoints.
    """

    def __init__(
        self,
        spark: SparkSession,
        registry: Registry,
        routes: RoutesProvider,
        gateways: Dimension,
        source: Source,
        serving_path: str,
        folder: str,
    ):
        self.spark = spark
        self.registry = registry
        self.routes = routes
        self.gateways = gateways
        self.source, self.folder = source, folder
        self.ingested = IngestOutput(spark, folder, registry)
        self.serving = ServingTable(spark, serving_path)

    def start(self, trigger: Pace = Pace()) -> tuple[StreamingQuery, StreamingQuery]:
        """Start both stages. With an available-now trigger, enrichment waits for ingest to finish."""
        ingest_query = self.start_ingest(trigger)
        if not trigger.every:
            ingest_query.awaitTermination()
        return ingest_query, self.start_enrichment(trigger)

    def start_ingest(self, trigger: Pace = Pace()) -> StreamingQuery:
        checkpoint = f"{self.folder}/checkpoints/ingest"
        options = {"routes": self.routes, "publish": [READINGS_TABLE]}
        return start_ingest(
            self.spark,
            self.registry,
            self.source,
            self.folder,
            checkpoint,
            trigger,
            **options,
        )

    def start_enrichment(self, trigger: Pace = Pace()) -> StreamingQuery:
        parsed_path = self.ingested.parsed.path
        checkpoint = f"{self.folder}/checkpoints/enrich"
        FileSystem(self.spark, parsed_path).make_folder(parsed_path)
        return start_enrichment(
            self.spark,
            self.gateways,
            parsed_path,
            self.serving.path,
            self.folder,
            checkpoint,
            trigger,
        )

    def end_states(self) -> dict[str, int]:
        """Count the messages in each end state, assuming that no other stream writes to the serving table.

        Once both stages have caught up, the counts add up to the number of input messages.
        """
        other_table_dfs = [
            table.read()
            for name, table in self.ingested.lake.tables.items()
            if name != READINGS_TABLE
        ]
        unit_weight = F.lit(1).cast("bigint")
        count_specs = [
            ("unrouted", self.ingested.unrouted.read(), F.col("messages")),
            ("dead_letter", self.ingested.dead_letters.read(), unit_weight),
            *(("other_table", df, unit_weight) for df in other_table_dfs),
            ("rejected", reject_table(self.spark, self.folder).read(), unit_weight),
            (
                "enriched",
                batch_report_table(self.spark, self.folder).read(),
                F.col("messages"),
            ),
            ("inserted", self.serving.read().filter("origin = 'stream'"), unit_weight),
        ]
        weighted = union_by_name(
            df.select(F.lit(state).alias("state"), weight.alias("n"))
            for state, df, weight in count_specs
        )
        totals = dict(weighted.groupBy("state").sum("n").collect())
        totals["duplicate"] = (
            totals.get("enriched", 0)
            - totals.get("rejected", 0)
            - totals.get("inserted", 0)
        )
        return {state: totals.get(state, 0) for state in END_STATES}
