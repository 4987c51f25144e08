"""Audit queries that run on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from turnfold.audits import contacts, late_entries, logs, requests, target
from turnfold.sources.data_folder import read_entries, read_table, read_turns


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input entries, duplicates, entries without a session id and output sessions per day."""
    return logs.load_audit(read_entries(spark, data_dir))


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, empty and populated values of each report input field per day."""
    return logs.compute_field_completeness(read_entries(spark, data_dir))


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile log arrival delays per day."""
    return logs.profile_arrival_delays(read_entries(spark, data_dir))


def late_entry_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report changes caused by entries that arrived after midnight."""
    return late_entries.audit_late_entry_changes(read_turns(spark, data_dir))


def missed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the turns and sessions that no request loaded, per day."""
    return requests.count_missed_entries(
        read_turns(spark, data_dir), read_table(spark, data_dir, "load_calls")
    )


def append_duplicates_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate sessions that each successful load request appended to the target."""
    return requests.count_appended_duplicates(
        read_turns(spark, data_dir), read_table(spark, data_dir, "load_calls")
    )


def stranded_staging_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staging files orphaned by failed or unanswered requests and check whether they still need loading."""
    records, calls = (
        read_table(spark, data_dir, name) for name in ("staged_records", "load_calls")
    )
    return requests.find_orphaned_files(records, calls)


def validate_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the target rows that violate each validation rule."""
    return target.validate_target(read_table(spark, data_dir, "loaded_sessions"))


def reconcile_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the target with the logs, classifying each session as missing, orphaned, outdated or current."""
    return target.reconcile_target(
        read_turns(spark, data_dir), read_table(spark, data_dir, "loaded_sessions")
    )


def contact_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count empty, valid and invalid values for each contact field."""
    return contacts.audit_contact_quality(read_turns(spark, data_dir))


def contact_exposure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions whose transcript would leak contact details into the target."""
    return contacts.audit_contact_exposure(read_turns(spark, data_dir))
