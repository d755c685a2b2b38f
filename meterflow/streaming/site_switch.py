"""Routing and alerting streams that pick up site registry changes while running.

A registry change is effective from the time it was requested. Each message or window is therefore evaluated against
the registry as of its own timestamp, regardless of when it is processed.
"""

from decimal import Decimal
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterflow.jobs.alerting import AlarmWindowAggregates, DailySummaries, event_table
from meterflow.jobs.site_registry import RegistryVersions, route_table, sync_routes
from meterflow.operators.columns import union_by_name
from meterflow.operators.routes import TOPIC_PREFIX, with_route
from meterflow.operators.sites import (
    CRITICAL,
    NON_CRITICAL,
    is_active_in_tier,
    with_site_as_of,
)
from meterflow.session import cached, stored
from meterflow.sources.inputs import (
    Dimension,
    Pace,
    Source,
    resolve_dimension,
    read_stream,
)
from meterflow.sources.tables import BatchTable
from meterflow.streaming.batches import start_foreach_batch
from meterflow.streaming.routing import RoutesProvider, raw_message_table


class SiteStreamRouter:
    """Runs both streams, writing ``raw`` messages, ``immediate`` alerts and ``daily`` summaries under ``output``.

    :param routes: the broker's rules, used as a fallback for devices that aren't in the registry.
    """

    def __init__(
        self,
        registry: RegistryVersions,
        routes: RoutesProvider,
        alarm_rules: Dimension,
        output: str,
    ):
        spark = registry.spark
        self._registry = registry
        self._routes = routes
        self._alarm_rules = alarm_rules
        self._output = output
        self.raw = raw_message_table(spark, f"{output}/raw")
        self.blocked = BatchTable(
            spark, f"{output}/blocked", "seq bigint, gateway_serial string"
        )
        self.synced_routes = route_table(spark, f"{output}/routes")
        self.immediate = event_table(spark, f"{output}/immediate")
        self.daily = DailySummaries(spark, f"{output}/daily")
        self._windows = AlarmWindowAggregates(spark, f"{output}/totals")
        self._followed: tuple[Decimal, DataFrame] | None = None
        self._following = Lock()

    def start(
        self, messages: Source, samples: Source, trigger: Pace = Pace()
    ) -> list[StreamingQuery]:
        """Sync the routes with the registry, and start the routing and alerting streams."""
        self._site_periods()
        streams = {
            "device_messages": (messages, self._route),
            "metric_samples": (samples, self._alert),
        }
        spark = self._registry.spark
        checkpoint_root = f"{self._output}/checkpoints"
        return [
            start_foreach_batch(
                read_stream(spark, source, name, trigger),
                process_batch,
                f"{checkpoint_root}/{name}",
                trigger,
            )
            for name, (source, process_batch) in streams.items()
        ]

    def tallies(self) -> DataFrame:
        """Return per-gateway counts of passed and blocked messages, and of firing windows by delivery mode."""
        counts = {
            "passed_messages": self.raw.read().select("stream_key", F.lit(1)),
            "blocked_messages": self.blocked.read().select("gateway_serial", F.lit(1)),
            "immediate_windows": self.immediate.read().select(
                "gateway_serial", F.lit(1)
            ),
            "daily_windows": self.daily.read().select(
                "gateway_serial", "firing_windows"
            ),
        }
        combined = union_by_name(
            df.toDF("gateway_serial", name) for name, df in counts.items()
        )
        return (
            combined.groupBy("gateway_serial")
            .agg(*(F.sum(name).alias(name) for name in counts))
            .fillna(0)
        )

    def _site_periods(self) -> DataFrame:
        """Return the site history. It is computed, and the routes are synced, once per registry version."""
        with self._following:
            version = self._registry.current_version()
            if not self._followed or self._followed[0] != version:
                sync_routes(
                    self._registry.read(version), self._routes(), self.synced_routes
                )
                self._followed = version, stored(self._registry.history())
            return self._followed[1]

    def _route(self, messages: DataFrame, label: str) -> None:
        serial = F.substr("topic", F.lit(len(TOPIC_PREFIX) + 1))
        device_messages = messages.filter(
            F.col("topic").startswith(TOPIC_PREFIX)
        ).withColumn("gateway_serial", serial)
        annotated = with_route(
            with_site_as_of(device_messages, self._site_periods(), "arrived_at"),
            self._routes(),
        )
        is_allowed = F.when(F.col("listed"), is_active_in_tier(CRITICAL)).otherwise(
            F.col("stream_key").isNotNull()
        )
        # Persist the blocked messages first, so that a batch retried after a change neither loses nor duplicates any.
        blocked = self.blocked.read_batch(
            self.blocked.append(annotated.filter(~is_allowed), label)
        )
        self.raw.append(
            device_messages.join(blocked, "seq", "left_anti").withColumnRenamed(
                "gateway_serial", "stream_key"
            ),
            label,
        )

    def _alert(self, samples: DataFrame, label: str) -> None:
        evaluated, time_range = self._windows.judge(
            samples, resolve_dimension(self._alarm_rules), label
        )
        is_firing = F.col("fires")
        is_daily = F.col("tier").eqNullSafe(NON_CRITICAL)
        with cached(
            with_site_as_of(evaluated, self._site_periods(), "window_start")
        ) as tiered:
            self.immediate.merge(
                tiered, label, keep=is_firing & ~is_daily, span=time_range
            )
            self.daily.update(
                tiered.withColumn("fires", is_firing & is_daily), time_range, label
            )
