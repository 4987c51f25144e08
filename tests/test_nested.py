import pytest
from pyspark.sql.functions import to_json

from tests.support.compare import assert_tables_equal, run_sql_definition
from tests.support.rows import records
from turnfold.ingest.flat_logs import flatten_logs
from turnfold.operators.nested import (
    flatten,
    rename_existing_columns,
    select_or_null,
    select_existing_columns,
    strip_from_column_names,
)
from turnfold.steps import reshaping


@pytest.fixture
def nested(spark):
    inner = "named_struct('deep', named_struct('l', array(3)))"
    return spark.sql(f"SELECT 1 AS id, named_struct('x.y', 2, 'in', {inner}) AS r")


def test_flatten_expands_structs_without_exploding_arrays(nested):
    assert flatten(nested).first().asDict() == {"id": 1, "r.x.y": 2, "r.in.deep.l": [3]}
    assert flatten_logs(nested).columns == ["id", "x.y", "l"]


def test_flatten_logs_rejects_duplicate_leaf_names(spark):
    with pytest.raises(ValueError, match="Curp, curp"):
        flatten_logs(
            spark.sql(
                "SELECT named_struct('curp', 1) AS a, named_struct('Curp', 2) AS b"
            )
        )


def test_rename_and_select_ignore_missing_columns(nested):
    flat_df = strip_from_column_names(flatten(nested), "r.")
    renamed_df = rename_existing_columns(flat_df, {"X.Y": "z", "absent": "other"})
    assert select_existing_columns(
        renamed_df, ["z", "absent", "in.deep.l"]
    ).columns == ["z", "in.deep.l"]


def test_missing_paths_become_null_string_columns(nested):
    selected_df = select_or_null(
        nested, {"found": ("R", "in", "deep", "l"), "lacking": ("r", "x.y", "more")}
    )
    assert (records(selected_df), selected_df.dtypes) == (
        [("[3]", None)],
        [("found", "string"), ("lacking", "string")],
    )


def test_flattening_steps_preserve_all_values(spark, odd_dir):
    flat_df = reshaping.flatten_nested(spark, odd_dir)
    expected = run_sql_definition("flatten_logs", odd_dir)
    assert "resource__labels__location" in flat_df.columns
    assert_tables_equal(flat_df.toDF(*expected.column_names), expected)

    stripped_df = reshaping.strip_column_prefix(spark, odd_dir)
    expected = run_sql_definition("map_payload_fields", odd_dir)
    assert stripped_df.columns[:3] == [
        "row_id",
        "slot_type",
        "intent_information__intent_name",
    ]
    assert_tables_equal(stripped_df.toDF(*expected.column_names), expected)


def test_selects_only_fields_present_in_older_logs(spark, odd_dir):
    selected_df = reshaping.select_existing(spark, odd_dir).withColumn(
        "telefonos", to_json("telefonos")
    )
    assert {"phoneNumber", "slot_type", "knowledge_domain"} & set(
        selected_df.columns
    ) == {"phoneNumber"}
    assert_tables_equal(
        selected_df,
        run_sql_definition("alias_or_null", odd_dir).select(selected_df.columns),
    )
