"""Recover loads that failed after staging. Staged files may be the only source for a day whose logs no longer exist."""

from pyspark.sql import DataFrame

from turnfold.audits.requests import find_orphaned_files
from turnfold.ingest.staged_files import (
    parse_records,
    get_rejected_records,
    get_valid_records,
)
from turnfold.operators.joins import salted_join
from turnfold.operators.skew import materialize_if_large
from turnfold.plans.upkeep import deduplicate_sessions
from turnfold.schema import SESSION_KEYS, TARGET_COLUMNS
from turnfold.sources.tables import Table
from turnfold.sources.target import get_session_rows
from turnfold.workspace import materialize


def load_stranded_files(
    records: DataFrame, calls: DataFrame, target: Table, quarantine: Table
) -> DataFrame:
    """Append and return the most complete row of each session that is in an orphaned file but not in the target.

    Files superseded by a later successful request are skipped. A rerun appends nothing to the target.
    """
    spark = records.sparkSession
    file_keys = ["file_id", "call_id"]
    pending_files = materialize_if_large(
        find_orphaned_files(records, calls).where("NOT superseded").select(*file_keys)
    )
    data_records = salted_join(
        records.where("record_no != 0"), pending_files, file_keys, "semi"
    )
    parsed_df = materialize(
        parse_records(data_records.unionByName(records.where("record_no = 0")))
    )
    quarantine.append(get_rejected_records(parsed_df))

    existing_keys_df = (
        get_session_rows(target.read(spark)).select(*SESSION_KEYS).distinct()
    )
    missing_df = materialize(
        deduplicate_sessions(get_valid_records(parsed_df)).join(
            existing_keys_df, list(SESSION_KEYS), "anti"
        )
    )
    recovered_df = missing_df.select(*TARGET_COLUMNS)
    target.append(recovered_df)
    return recovered_df
