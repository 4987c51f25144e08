"""Audits of data missed or duplicated by on-demand loads. A request loads the data received so far for its UTC day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, expr, lag

from turnfold.functions.times import utc_day
from turnfold.operators.figures import entry_count, greatest, least, summarize, tally
from turnfold.operators.joins import salted_join
from turnfold.operators.skew import materialize_if_large
from turnfold.operators.timeline import Timeline, running_total
from turnfold.schema import SESSION_KEYS

SUCCESS_STATUS = 200


def count_missed_entries(turns: DataFrame, calls: DataFrame) -> DataFrame:
    """Count turns received after each day's last successful request, and the resulting lost or incomplete sessions."""
    is_missed = expr("last_success IS NULL OR received_at > last_success")
    with_cutoff = _with_last_success(turns, calls)
    turn_counts = tally(
        with_cutoff,
        ["load_date", "last_success"],
        turns=entry_count(),
        missed_turns=entry_count(is_missed),
    )
    sessions = summarize(
        with_cutoff,
        SESSION_KEYS,
        all_missed=least(is_missed),
        any_missed=greatest(is_missed),
    )
    session_counts = sessions.groupBy("load_date").agg(
        expr("count_if(all_missed) AS lost_sessions"),
        expr("count_if(any_missed AND NOT all_missed) AS incomplete_sessions"),
    )
    return turn_counts.join(session_counts, "load_date")


def count_appended_duplicates(turns: DataFrame, calls: DataFrame) -> DataFrame:
    """Count the sessions appended by each successful request and how many duplicate an earlier append.

    Session arrivals and requests are unioned into one timeline per day to avoid joining sessions to requests.
    """
    first_seen = (
        turns.groupBy(*SESSION_KEYS).agg(F.min("received_at").alias("at")).dropna()
    )
    arrivals = first_seen.groupBy("load_date", "at").agg(count("*").alias("arrived"))
    requests = _get_successful_calls(calls).selectExpr(
        "load_date", "called_at AS at", "0 AS arrived", "true AS is_call", "call_id"
    )
    events = arrivals.selectExpr("*", "false AS is_call", "0 AS call_id").unionByName(
        requests
    )
    timeline = Timeline.of(
        materialize_if_large(events), ["load_date"], ["at", "is_call", "call_id"]
    )
    request_totals = (
        timeline.add(sessions=running_total("arrived")).rows().where("is_call")
    )
    # The window partitions are small because only a few request rows remain per day.
    previous_total = lag("sessions", default=0).over(
        Window.partitionBy("load_date").orderBy("at", "call_id")
    )
    return request_totals.withColumn("duplicates", previous_total).selectExpr(
        "call_id",
        "load_date",
        "sessions",
        "sessions - duplicates AS new_sessions",
        "duplicates",
    )


def find_orphaned_files(records: DataFrame, calls: DataFrame) -> DataFrame:
    """Find staging files from unsuccessful requests, marked ``superseded`` if a later request succeeded that day."""
    files = records.groupBy("file_id", "call_id").agg(
        count_if(col("record_no") != 0).alias("records")
    )
    orphaned = salted_join(materialize_if_large(files), calls, ["call_id"]).where(
        ~col("status").eqNullSafe(SUCCESS_STATUS)
    )
    return _with_last_success(
        orphaned.withColumn("load_date", utc_day("called_at")), calls
    ).selectExpr(
        "file_id",
        "call_id",
        "called_at",
        "status",
        "records",
        "(last_success > called_at) IS TRUE AS superseded",
    )


def _get_successful_calls(calls: DataFrame) -> DataFrame:
    return calls.where(col("status") == SUCCESS_STATUS).withColumn(
        "load_date", utc_day("called_at")
    )


def _with_last_success(df: DataFrame, calls: DataFrame) -> DataFrame:
    last_success_by_day = (
        _get_successful_calls(calls)
        .groupBy("load_date")
        .agg(F.max("called_at").alias("last_success"))
    )
    return df.join(broadcast(last_success_by_day), "load_date", "left")
