"""Keyed topics backed by a Kafka broker or a directory.

Both accept messages with a ``counter``, ``msg_key`` and ``msg_value``, and both are consumed as a
stream of ``message_id``, ``msg_key``, ``msg_value`` and ``broker_ts``.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from offermill.folders import Folder
from offermill.schemas import ddl
from offermill.sinks.appends import AppendTable
from offermill.sinks.split import write_partitioned

# Optional producer metadata. It is hidden from consumers but available to their tests.
HEADERS = {"payload_kind": "string", "clock": "timestamp", "fault": "string"}

# Upper bound on the per-message framing overhead in a broker request.
_RECORD_OVERHEAD_BYTES = 100


@dataclass(frozen=True)
class SendResult:
    """The messages with their ``error_text``, the send metrics, and whether the commit was new."""

    outcomes: DataFrame
    figures: dict
    is_new: bool


class Topic(ABC):
    def send(
        self, messages_df: DataFrame, commit_id: str, *metrics: Column
    ) -> SendResult:
        """Attempt to send every message. A rejected message does not affect the others.

        The ``metrics`` aggregates are computed over the outcomes while the messages are written.
        """
        error = F.when(F.isnull("msg_value"), "the payload has no encoding")
        outcomes_df = messages_df.withColumn(
            "error_text", error.otherwise(self._refusal())
        )
        observation = Observation()
        valid_df = (
            outcomes_df.observe(observation, *metrics)
            .filter("error_text IS NULL")
            .drop("error_text")
        )
        is_new = self.publish(valid_df, commit_id)
        metric_values = (
            observation.get if is_new else outcomes_df.agg(*metrics).first().asDict()
        )
        return SendResult(outcomes_df, metric_values, is_new)

    @abstractmethod
    def publish(self, messages_df: DataFrame, commit_id: str) -> bool:
        """Write the messages. Return ``False`` if this commit is known to be already published."""

    @abstractmethod
    def stream(self) -> DataFrame:
        """Subscribe to the topic."""

    @abstractmethod
    def _refusal(self) -> Column:
        """Return each message's rejection reason, or null if the topic accepts it."""


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic with at-least-once delivery. Requires Spark's Kafka connector.

    ``options`` are passed to the connector: ``maxOffsetsPerTrigger`` limits the micro-batch size,
    and ``minPartitions`` splits a hot partition across several tasks.
    """

    connector: ClassVar[str] = "kafka"

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages_df: DataFrame, commit_id: str) -> bool:
        records_df = messages_df.selectExpr("msg_key AS key", "msg_value AS value")
        options = self._options(topic=self.name)
        records_df.write.format(self.connector).mode("append").options(**options).save()
        return True

    def stream(self) -> DataFrame:
        options = self._options(
            subscribe=self.name,
            startingOffsets="latest",
            maxOffsetsPerTrigger="10000000",
        )
        records_df = (
            self.spark.readStream.format(self.connector).options(**options).load()
        )
        return records_df.selectExpr(
            "shiftleft(bigint(`partition`), 48) + `offset` AS message_id",
            "key AS msg_key",
            "value AS msg_value",
            "timestamp AS broker_ts",
        )

    def _refusal(self) -> Column:
        max_bytes = int(self.options.get("kafka.max.request.size", 2**20))
        size = (
            F.length("msg_value")
            + F.coalesce(F.length("msg_key"), F.lit(0))
            + _RECORD_OVERHEAD_BYTES
        )
        return F.when(size > max_bytes, f"the message exceeds {max_bytes} bytes")

    def _options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


@dataclass(frozen=True)
class FolderTopic(Topic):
    """A topic stored as Parquet under ``<path>/<commit>/partition=<n>/``, with idempotent commits.

    Messages with the same key share a partition. Each task writes its own file to the partition
    directory, so publishing needs no shuffle and a hot key causes no stragglers. Any ``HEADERS``
    are stored with the message. To simulate send failures, set ``refuses`` to a predicate that
    matches the messages to reject.
    """

    schema: ClassVar[str] = (
        f"counter bigint, msg_key binary, msg_value binary, broker_ts timestamp, {ddl(HEADERS)}"
    )

    spark: SparkSession
    path: str
    partitions: int = 3
    refuses: Column | None = None

    def publish(self, messages_df: DataFrame, commit_id: str) -> bool:
        key_hash = F.when(F.isnull("msg_key"), F.xxhash64("counter")).otherwise(
            F.xxhash64("msg_key")
        )
        records_df = messages_df.withColumns(
            {
                "broker_ts": F.current_timestamp(),
                "partition": F.pmod(key_hash, self.partitions),
            }
        )
        write = partial(write_partitioned, records_df, "partition")
        return Folder(self.spark, self.path).publish(commit_id, write) is not None

    def read(self) -> DataFrame:
        """Return all messages published so far."""
        return AppendTable(self.spark, self.path, self.schema).read()

    def stream(self) -> DataFrame:
        records_df = AppendTable(self.spark, self.path, self.schema).stream()
        return records_df.selectExpr(
            "counter AS message_id", "msg_key", "msg_value", "broker_ts"
        )

    def _refusal(self) -> Column:
        is_rejected = F.lit(False) if self.refuses is None else self.refuses
        return F.when(is_rejected, "refused by the topic")
