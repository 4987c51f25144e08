"""Tables maintained incrementally from the log stream, with exact metrics despite late or duplicate entries.

Each micro-batch is reduced to compact intermediate state (``notes``) and appended to a date-partitioned journal.
Overlapping or duplicate state rows do not change the results, so redelivered entries and replayed micro-batches
are handled idempotently. Only the rows affected by a micro-batch are recomputed, from the journal rather than the
logs, and upserted. Executors hold no state between micro-batches.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import timedelta
from fractions import Fraction
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    expr,
    lit,
    max_by,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from turnfold.functions.labels import derive_channel, has_slot, is_fallback, is_transfer
from turnfold.functions.text import empty_to_null
from turnfold.functions.times import (
    HOUR,
    to_micros,
    period_start,
    shift_timestamp,
    utc_day,
)
from turnfold.operators.figures import (
    Metric,
    summarize_blocks,
    earliest,
    entry_count,
    greatest,
    latest,
    tally_summaries,
)
from turnfold.operators.joins import salted_join
from turnfold.operators.skew import materialize_if_large
from turnfold.operators.timeline import Timeline, last_non_null, running_total
from turnfold.schema import (
    BIGINT,
    BOOLEAN,
    DATE,
    INSTANT,
    SESSION_KEYS,
    TEXT,
    TURN_ORDER,
    build_schema,
)
from turnfold.sessions.summaries import time_bound_metrics
from turnfold.sources.journal import Journal, without_copies
from turnfold.sources.keyed_table import KeyedTable
from turnfold.sources.logs import extract_log_entries
from turnfold.sources.tables import collect_load_dates
from turnfold.streaming.feed import Feed


class LiveTable(ABC):
    fields: ClassVar[tuple[str, ...]]
    """The log fields the table is built from. Entries where the first field is null are dropped."""
    schema: ClassVar[StructType]
    keys: ClassVar[tuple[str, ...]]

    def prepare(self, entries_df: DataFrame) -> DataFrame:
        """Filter to the relevant entries and add any key columns required by ``notes`` and ``scope``."""
        return entries_df

    @abstractmethod
    def notes(self, entries_df: DataFrame) -> DataFrame:
        """Return the intermediate state to store for the entries, including ``load_date``."""

    @abstractmethod
    def scope(self, entries_df: DataFrame) -> DataFrame:
        """Return the distinct keys and ``load_date`` of all state rows needed to recompute the affected rows."""

    @abstractmethod
    def derive(self, state_df: DataFrame) -> DataFrame:
        """Recompute the affected rows from the state rows joined to the result of ``scope``."""

    def maintain(self, spark: SparkSession, feed: Feed, output: str) -> None:
        """Incrementally update the table under ``output`` from the feed."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            scope_df = materialize_if_large(self.scope(batch_df))
            new_state_df = self.notes(batch_df)
            journal = Journal(f"{output}/notes", new_state_df.schema)
            if load_dates := collect_load_dates(scope_df):
                journal.add(new_state_df, batch_id, load_dates)
                join_keys = [
                    name for name in scope_df.columns if name in new_state_df.columns
                ]
                state_df = salted_join(
                    journal.read(spark, load_dates).drop("delivery"),
                    scope_df,
                    join_keys,
                    "inner",
                )
                self.table(output).upsert(self.derive(state_df), batch_id, load_dates)
            if feed.is_compaction_due(batch_id):
                journal.compact(spark, batch_id, without_copies)
                self.table(output).compact(spark, batch_id)

        entries_df = extract_log_entries(feed.read(spark)).dropna(
            subset=[self.fields[0], "timestamp"]
        )
        feed.run(
            self.prepare(entries_df.select("load_date", *TURN_ORDER, *self.fields)),
            process_batch,
        )

    def table(self, output: str) -> KeyedTable:
        return KeyedTable(f"{output}/rows", self.schema, self.keys)

    def read(self, spark: SparkSession, output: str) -> DataFrame:
        return self.table(output).read(spark)


class SessionState(LiveTable):
    """One row per session with its turn count, time bounds, last intent, first national id and current outcome."""

    fields = ("sessionid", "intent_name", "curp", "slot_type")
    keys = SESSION_KEYS
    schema = build_schema(
        load_date=DATE,
        sessionid=TEXT,
        turns=BIGINT,
        started_at=INSTANT,
        ended_at=INSTANT,
        last_intent=TEXT,
        curp=TEXT,
        has_slot=BOOLEAN,
        transferred=BOOLEAN,
    )

    def notes(self, entries_df: DataFrame) -> DataFrame:
        return summarize_blocks(entries_df, self.keys, **self._figures())

    def scope(self, entries_df: DataFrame) -> DataFrame:
        return entries_df.select(*self.keys).distinct()

    def derive(self, state_df: DataFrame) -> DataFrame:
        sessions_df = tally_summaries(state_df, self.keys, **self._figures())
        return sessions_df.withColumns(
            {name: col(f"{name}.value") for name in ("last_intent", "curp")}
        )

    def _figures(self) -> dict[str, Metric]:
        return {
            "turns": entry_count(),
            **time_bound_metrics(),
            "last_intent": latest(empty_to_null("intent_name")),
            "curp": earliest("curp"),
            "has_slot": greatest(has_slot()),
            "transferred": greatest(is_transfer()),
        }


class HourlyTraffic(LiveTable):
    """Turns, active sessions, fallbacks and transfers per hour and channel."""

    fields = ("sessionid", "intent_name")
    keys = ("hour_start", "canal")
    schema = build_schema(
        hour_start=INSTANT,
        canal=TEXT,
        turns=BIGINT,
        sessions=BIGINT,
        fallbacks=BIGINT,
        transfers=BIGINT,
        load_date=DATE,
    )

    def prepare(self, entries_df: DataFrame) -> DataFrame:
        return entries_df.withColumns(
            {"hour_start": period_start("timestamp", HOUR), "canal": derive_channel()}
        )

    def notes(self, entries_df: DataFrame) -> DataFrame:
        """Union the partial counts (with a null session id) and the distinct sessions for each hour and channel."""
        counts_df = summarize_blocks(
            entries_df, ["load_date", *self.keys], **self._figures()
        )
        return counts_df.unionByName(
            entries_df.select(*SESSION_KEYS, *self.keys).distinct(),
            allowMissingColumns=True,
        )

    def scope(self, entries_df: DataFrame) -> DataFrame:
        return entries_df.select("load_date", *self.keys).distinct()

    def derive(self, state_df: DataFrame) -> DataFrame:
        metrics = self._figures()
        merged_df = tally_summaries(state_df, [*SESSION_KEYS, *self.keys], **metrics)
        totals = [F.sum(name).alias(name) for name in metrics]
        return merged_df.groupBy("load_date", *self.keys).agg(
            count("sessionid").alias("sessions"), *totals
        )

    def read(self, spark: SparkSession, output: str) -> DataFrame:
        return super().read(spark, output).drop("load_date")

    def _figures(self) -> dict[str, Metric]:
        return {
            "turns": entry_count(),
            "fallbacks": entry_count(is_fallback()),
            "transfers": entry_count(is_transfer()),
        }


@dataclass(frozen=True)
class FallbackAlerts(LiveTable):
    """Sliding windows in which a bot's fallback count and rate both reach their thresholds.

    An alert invalidated by later entries is soft-deleted: it is stored with ``standing`` false and excluded on read.
    """

    step: timedelta = timedelta(minutes=15)
    steps_per_window: int = 4
    min_fallbacks: int = 3
    min_share: Fraction = Fraction(3, 10)

    fields = ("configuration_name", "intent_name")
    keys = ("configuration_name", "window_start")
    schema = build_schema(
        configuration_name=TEXT,
        window_start=INSTANT,
        entries=BIGINT,
        fallbacks=BIGINT,
        standing=BOOLEAN,
        load_date=DATE,
    )

    def prepare(self, entries_df: DataFrame) -> DataFrame:
        return entries_df.withColumn(
            "period", period_start("timestamp", to_micros(self.step))
        )

    def notes(self, entries_df: DataFrame) -> DataFrame:
        return summarize_blocks(
            entries_df, ["load_date", "configuration_name", "period"], **self._figures()
        )

    def scope(self, entries_df: DataFrame) -> DataFrame:
        return _expand_to_nearby_periods(
            entries_df,
            "configuration_name",
            self.step,
            reach=self.steps_per_window - 1,
            affects=0,
        )

    def derive(self, state_df: DataFrame) -> DataFrame:
        metrics = self._figures()
        periods_df = tally_summaries(
            state_df, ["configuration_name", "period", "affected"], **metrics
        )
        window_starts = [
            shift_timestamp("period", -offset * self.step)
            for offset in range(self.steps_per_window)
        ]
        windows_df = (
            periods_df.withColumn("window_start", explode(array(*window_starts)))
            .groupBy(*self.keys)
            .agg(
                *[F.sum(name).alias(name) for name in metrics],
                bool_or("affected").alias("affected"),
            )
        )
        is_active = (
            col("fallbacks") * self.min_share.denominator
            >= col("entries") * self.min_share.numerator
        )
        # Fallback counts never decrease, so any window that previously raised an alert still meets the minimum.
        candidates_df = windows_df.where(
            col("affected") & (col("fallbacks") >= self.min_fallbacks)
        )
        return candidates_df.withColumns(
            {"standing": is_active, "load_date": utc_day("window_start")}
        )

    def read(self, spark: SparkSession, output: str) -> DataFrame:
        return (
            super().read(spark, output).where("standing").drop("standing", "load_date")
        )

    def _figures(self) -> dict[str, Metric]:
        return {"entries": entry_count(), "fallbacks": entry_count(is_fallback())}


@dataclass(frozen=True)
class TransferContext(LiveTable):
    """Each transfer with the fallbacks in its lookback window, showing the agent what the bot failed to understand."""

    lookback: timedelta = timedelta(minutes=10)

    fields = ("sessionid", "intent_name", "inputTranscript")
    keys = ("row_id",)
    schema = build_schema(
        row_id=BIGINT,
        sessionid=TEXT,
        transferred_at=INSTANT,
        fallbacks=BIGINT,
        last_fallback_row_id=BIGINT,
        last_utterance=TEXT,
        load_date=DATE,
    )

    def prepare(self, entries_df: DataFrame) -> DataFrame:
        period = period_start("timestamp", to_micros(self.lookback))
        return entries_df.where(is_fallback() | is_transfer()).withColumn(
            "period", period
        )

    def notes(self, entries_df: DataFrame) -> DataFrame:
        utterance = when(is_fallback(), col("inputTranscript")).alias("utterance")
        return entries_df.select(
            *SESSION_KEYS,
            *TURN_ORDER,
            "period",
            is_fallback().alias("fallback"),
            utterance,
        )

    def scope(self, entries_df: DataFrame) -> DataFrame:
        return _expand_to_nearby_periods(
            entries_df, "sessionid", self.lookback, reach=1, affects=1
        )

    def derive(self, state_df: DataFrame) -> DataFrame:
        """Count fallbacks as the change in their running total over each lookback window, avoiding a range join.

        Both bounds are inclusive: on timestamp ties, ``edge`` sorts the start before fallbacks and the end after them.
        """
        edges = expr("explode(if(fallback, array(0), array(-1, 1)))")
        event_time = when(
            col("edge") < 0, shift_timestamp("timestamp", -self.lookback)
        ).otherwise(col("timestamp"))
        events_df = (
            state_df.where("fallback OR affected")
            .withColumn("edge", edges)
            .withColumn("at", event_time)
        )
        timeline = Timeline.of(
            materialize_if_large(events_df), ["sessionid"], ["at", "edge", "row_id"]
        ).add(
            so_far=running_total("fallback"),
            latest=last_non_null(when(col("fallback"), struct("row_id", "utterance"))),
        )
        transfers_df = timeline.where(~col("fallback")).aggregate(
            expr("sum(edge * so_far) AS fallbacks"),
            max_by("latest", "edge").alias("latest"),
            by=["row_id", "load_date", col("timestamp").alias("transferred_at")],
        )
        return transfers_df.selectExpr(
            "*",
            "if(fallbacks > 0, latest.row_id, NULL) AS last_fallback_row_id",
            "if(fallbacks > 0, latest.utterance, NULL) AS last_utterance",
        )

    def read(self, spark: SparkSession, output: str) -> DataFrame:
        return super().read(spark, output).drop("load_date")


def _expand_to_nearby_periods(
    df: DataFrame, key: str, interval: timedelta, reach: int, affects: int
) -> DataFrame:
    """Return each key's periods within ``reach`` periods of an entry. Offsets 0 to ``affects`` are ``affected``."""
    exploded_df = df.select(
        key, "period", explode(sequence(lit(-reach), lit(reach))).alias("offset")
    )
    period = timestamp_micros(
        unix_micros("period") + col("offset").cast("long") * to_micros(interval)
    )
    affected = bool_or(col("offset").between(0, affects)).alias("affected")
    return (
        exploded_df.groupBy(key, period.alias("period"))
        .agg(affected)
        .withColumn("load_date", utc_day("period"))
    )
