"""Score the parsed stream with a user-supplied model."""

from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meterflow.operators.columns import conform_to_schema
from meterflow.operators.dedupe import has_non_null_key
from meterflow.operators.frames import frame_rows
from meterflow.schemas import CORE_MEASURES, INPUT_SCHEMAS, LAKE_KEY
from meterflow.sources.inputs import Pace, Source, read_stream
from meterflow.sources.tables import BatchTable
from meterflow.streaming.batches import start_foreach_batch


class Transformer(Protocol):
    def transform(self, dataset: DataFrame) -> DataFrame: ...


# A Spark ML model or pipeline, or any function from readings to scored rows, such as one built on ``mapInPandas``.
Model = Transformer | Callable[[DataFrame], DataFrame]


class StreamScorer:
    """Applies the model to every reading with a gateway and a timestamp, and appends the output to ``scores``.

    :param measures: the measures that the model needs. No others are converted.
    """

    def __init__(
        self,
        spark: SparkSession,
        model: Model,
        output: str,
        measures: Sequence[str] = CORE_MEASURES,
    ):
        self.spark, self.measures = spark, measures
        self._apply = getattr(model, "transform", model)
        empty_messages = conform_to_schema(
            spark.range(0), INPUT_SCHEMAS["parsed_messages"]
        )
        self.scores = BatchTable(spark, output, self.score(empty_messages).schema)

    def score(self, messages: DataFrame) -> DataFrame:
        """Score a DataFrame of parsed messages."""
        return self._apply(
            frame_rows(messages, self.measures).where(has_non_null_key(LAKE_KEY))
        )

    def start(
        self, source: Source, checkpoint: str, trigger: Pace = Pace()
    ) -> StreamingQuery:
        """Start scoring the parsed stream."""

        def process_batch(messages: DataFrame, label: str) -> None:
            self.scores.append(self.score(messages), label)

        stream = read_stream(
            self.spark, source, "parsed_messages", trigger, spread=True
        )
        return start_foreach_batch(stream, process_batch, checkpoint, trigger)
