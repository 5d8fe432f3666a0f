"""Producer that generates offers, injects faults and gaps, and publishes or exports the result."""

import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.faults.ground_truth import format_fault_log_lines
from offermill.faults.injection import (
    apply_fault_rules,
    assign_faults,
    copy_from_previous_normal_row,
    drop_gap_rows,
    is_duplicate,
)
from offermill.faults.profile import FaultProfile
from offermill.faults.rules import FaultRule, build_offer_rules
from offermill.folders import Folder
from offermill.functions.draws import DEFAULT_SEED, SeededRandom
from offermill.functions.labels import format_record_id
from offermill.functions.times import SECOND, format_iso_timestamp
from offermill.operators.encoding import (
    RECORD,
    encode_messages,
    has_payload_kind,
    sanitize_utf8_records,
    with_envelope,
)
from offermill.operators.ordering import SlicedOrdering
from offermill.operators.synthesis import Market, take_first_emitted, synthesize_offers
from offermill.schemas import DUPLICATE_SUFFIX
from offermill.sinks.appends import AppendTable
from offermill.sinks.exports import WRITERS
from offermill.sources.files import count_exported
from offermill.sources.tables import SCHEMAS
from offermill.sources.topics import HEADERS, SendResult, Topic
from offermill.workspace import cached

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SendReport:
    """Send counts. ``failed`` covers unencodable and rejected records; a failed write raises."""

    sent: int
    failed: int


@dataclass(frozen=True)
class RunTotals:
    """Cumulative send counts for a run, with the first and last send times in microseconds."""

    sent: int = 0
    failed: int = 0
    first_at: int | None = None
    last_at: int | None = None

    def __add__(self, other: "RunTotals") -> "RunTotals":
        timestamps = {self.first_at, self.last_at, other.first_at, other.last_at} - {
            None
        }
        time_range = min(timestamps, default=None), max(timestamps, default=None)
        return RunTotals(
            self.sent + other.sent, self.failed + other.failed, *time_range
        )

    def __str__(self) -> str:
        counts = f"{self.sent} sent and {self.failed} failed"
        return f"{counts} in {self.elapsed_seconds:.1f} s, {self.per_second:.1f} per second"

    @property
    def elapsed_seconds(self) -> float:
        return 0.0 if self.first_at is None else (self.last_at - self.first_at) / SECOND

    @property
    def per_second(self) -> float:
        return self.sent / self.elapsed_seconds if self.elapsed_seconds else 0.0


@dataclass(frozen=True)
class LogPaths:
    """Optional directories for a run's fault log (including gaps) and delivery log."""

    faults: str | None = None
    deliveries: str | None = None
    run_id: int = 1

    def read_deliveries(self, spark: SparkSession) -> DataFrame:
        """Read logged sends with the ``delivery_log`` schema. ``sent_at`` is the slot's ``clock``."""
        return AppendTable(spark, self.deliveries, SCHEMAS["delivery_log"]).read()


@dataclass(frozen=True)
class ExportReport:
    """Export counts. ``written`` is read from the files; ``skipped`` payloads don't fit the format."""

    file_format: str
    emitted: int
    written: int
    skipped: int


@dataclass(frozen=True)
class Generator:
    """Generates faulty test records. The profile may reference built-in and ``custom_rules``."""

    market: Market
    profile: FaultProfile = FaultProfile.built_in()
    seed: int = DEFAULT_SEED
    custom_rules: Mapping[str, FaultRule] = field(default_factory=dict)

    def at_rate(self, fault_rate: float | None) -> "Generator":
        """Return a copy with equally likely faults at an overall ``fault_rate``, or self if None."""
        if fault_rate is None:
            return self
        return replace(self, profile=self.profile.at_rate(fault_rate))

    def draw_faults(self, slots: DataFrame) -> DataFrame:
        return assign_faults(
            slots, self.profile, SeededRandom(seed=self.seed), gaps=True
        )

    def schedule(
        self, slots: DataFrame, ordering: SlicedOrdering | None = None
    ) -> DataFrame:
        """Assign each slot a ``fault`` and the ``origin`` slot that its offer is generated from.

        Offers are deterministic given their slot, so a duplicate only needs its source slot. The
        run's only shuffle therefore moves a few numbers per row instead of whole offers.
        """
        schedule_df = self.draw_faults(slots).withColumn(
            "origin", F.struct("counter", "clock")
        )
        if not self.profile.has_duplicates:
            return schedule_df
        return copy_from_previous_normal_row(
            schedule_df, ["origin"], ordering=ordering
        ).drop("source_counter")

    def records(self, schedule: DataFrame) -> DataFrame:
        """Build a sanitized record with faults applied for each scheduled slot, including gaps."""
        rng = SeededRandom(seed=self.seed)
        origins = schedule.select(
            F.struct("counter", "clock").alias("slot"),
            "origin.*",
            "fault",
            "fault_rule",
        )
        offers = synthesize_offers(origins, self.market, rng).withColumns(
            {
                "counter": F.col("slot.counter"),
                "clock": F.col("slot.clock"),
                "timestamp": format_iso_timestamp("timestamp"),
            }
        )
        faulty_df = apply_fault_rules(
            with_envelope(offers.drop("slot")), self.profile, self._rules, rng
        )
        return sanitize_utf8_records(faulty_df)

    def record_ids(self, schedule: DataFrame) -> DataFrame:
        """Add ``record_id``, generating full offers only if a custom rule might change the id."""
        if self.custom_rules:
            return self.records(schedule)
        suffix = F.when(is_duplicate(), DUPLICATE_SUFFIX).otherwise("")
        original_id = format_record_id(F.col("origin.counter"))
        return schedule.withColumn("record_id", F.concat(original_id, suffix))

    @cached_property
    def _rules(self) -> dict[str, FaultRule]:
        """Fault rules, memoized so that a stream does not rebuild their expressions every batch."""
        return {
            name: cache(rule)
            for name, rule in {**build_offer_rules(), **self.custom_rules}.items()
        }


def publish(
    records: DataFrame, topic: Topic, commit_id: str | None = None
) -> SendReport:
    """Encode sanitized records as keyed messages, send them, and return the send counts."""
    send_result = _send_records(records, topic, commit_id or uuid.uuid4().hex)
    totals = RunTotals(**send_result.figures) if send_result.is_new else RunTotals()
    log.info("%d records sent, %d failed", totals.sent, totals.failed)
    return SendReport(totals.sent, totals.failed)


def publish_schedule(
    schedule: DataFrame,
    generator: Generator,
    topic: Topic,
    logs: LogPaths,
    commit_id: str,
) -> RunTotals:
    """Send the scheduled records and add a ``commit_id`` subdirectory to each log.

    Idempotent: a retry completes any missing steps and returns the same totals.
    """
    if logs.faults is None:
        return _send_and_log(
            generator.records(drop_gap_rows(schedule)), topic, logs, commit_id
        )
    with cached(schedule):
        log_lines = format_fault_log_lines(generator.record_ids(schedule))
        Folder(schedule.sparkSession, logs.faults).publish(
            commit_id, log_lines.write.text
        )
        return _send_and_log(
            generator.records(drop_gap_rows(schedule)), topic, logs, commit_id
        )


def generate_and_publish(
    slots: DataFrame,
    generator: Generator,
    topic: Topic,
    logs: LogPaths = LogPaths(),
    count: int | None = None,
) -> RunTotals:
    """Publish a record for each non-gap slot, limited to the first ``count`` records if given."""
    schedule = generator.schedule(_limit_slots(slots, count))
    totals = publish_schedule(schedule, generator, topic, logs, uuid.uuid4().hex)
    log.info("%s", totals)
    return totals


def generate_files(
    slots: DataFrame,
    generator: Generator,
    path: str,
    formats: Sequence[str],
    fault_rate: float | None = None,
    count: int | None = None,
) -> list[ExportReport]:
    """Write the same dataset to ``<path>/<format>`` for each format.

    If given, ``fault_rate`` overrides the profile's weights and makes its faults equally likely.
    """
    if unknown_formats := set(formats) - set(WRITERS):
        raise ValueError(f"unknown format: {', '.join(sorted(unknown_formats))}")
    generator = generator.at_rate(fault_rate)
    reports = []
    schedule = drop_gap_rows(generator.schedule(_limit_slots(slots, count)))
    with cached(generator.records(schedule)) as records:
        emitted = records.count()
        for file_format in formats:
            WRITERS[file_format](records, f"{path}/{file_format}")
            written = count_exported(
                slots.sparkSession, file_format, f"{path}/{file_format}"
            )
            reports.append(
                ExportReport(file_format, emitted, written, emitted - written)
            )
    return reports


def _send_and_log(
    records: DataFrame, topic: Topic, logs: LogPaths, commit_id: str
) -> RunTotals:
    if logs.deliveries is None:
        return RunTotals(**_send_records(records, topic, commit_id).figures)
    with cached(records):
        send_result = _send_records(records, topic, commit_id)
        log_entries = send_result.outcomes.select(
            "counter",
            F.lit(logs.run_id).cast("long").alias("run_id"),
            F.when(has_payload_kind(RECORD), F.col("record_id")).alias("record_id"),
            F.col("msg_key").cast("string").alias("routing_key"),
            F.col("clock").alias("sent_at"),
            F.isnull("error_text").alias("ok"),
            "error_text",
        )
        Folder(records.sparkSession, logs.deliveries).publish(
            commit_id, log_entries.write.parquet
        )
    return RunTotals(**send_result.figures)


def _send_records(records: DataFrame, topic: Topic, commit_id: str) -> SendResult:
    metadata_cols = [
        name for name in (*HEADERS, "record_id") if name in records.columns
    ]
    messages = encode_messages(records).select(
        "counter", "msg_key", "msg_value", *metadata_cols
    )
    metrics = {
        "sent": F.count_if(F.isnull("error_text")),
        "failed": F.count("error_text"),
    }
    if "clock" in metadata_cols:
        clock_micros = F.unix_micros("clock")
        metrics |= {"first_at": F.min(clock_micros), "last_at": F.max(clock_micros)}
    return topic.send(
        messages, commit_id, *[metric.alias(name) for name, metric in metrics.items()]
    )


def _limit_slots(slots: DataFrame, count: int | None) -> DataFrame:
    """Return the slots up to the ``count``-th emitted one, including any gaps among them."""
    if count is None:
        return slots
    max_counter = take_first_emitted(slots, count).agg(F.max("counter")).first()[0]
    return slots.filter(F.col("counter") <= F.lit(max_counter))
