from collections import Counter

import pytest

from tests.support.rows import records
from turnfold.audits.late_entries import audit_late_entry_changes
from turnfold.functions.labels import is_late
from turnfold.schema import REPORT_COLUMNS, SESSION_KEYS
from turnfold.sessions.report import report_rows
from turnfold.sources.data_folder import read_turns


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_change_feed_matches_report_diff(spark, request, tiny_slices, folder):
    turns_df = read_turns(spark, request.getfixturevalue(folder))
    before, after = (
        {(row.load_date, row.sessionid): row for row in report_rows(df).collect()}
        for df in (turns_df.where(~is_late()), turns_df)
    )
    late_counts = Counter(
        row[:2]
        for row in set(records(turns_df.where(is_late()), *SESSION_KEYS, "row_id"))
    )
    expected = []
    for session_key, late_count in late_counts.items():
        new_row = after[session_key]
        changed_columns = [
            name
            for name in REPORT_COLUMNS
            if before.get(session_key, new_row)[name] != new_row[name]
        ]
        change_type = (
            "inserted"
            if session_key not in before
            else "updated" if changed_columns else "unchanged"
        )
        expected.append(
            (*session_key, late_count, change_type, ",".join(changed_columns))
        )
    assert {row[3] for row in expected} == {"inserted", "updated", "unchanged"}
    assert records(audit_late_entry_changes(turns_df)) == sorted(expected)
