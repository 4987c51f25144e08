"""Edge-case tests for column expressions. All text and contact details are synthetic."""

import pytest
from pyspark.sql.functions import (
    col,
    expr,
    raise_error,
    timestamp_micros,
    transform,
    when,
)

from tests.support.rows import at
from turnfold.functions import contacts, csv_records, json_values, text, times
from turnfold.functions.columns import string_array_literal
from turnfold.functions.json_values import with_json_leaves, with_json_record
from turnfold.schema import BIGINT, TEXT, build_schema
from turnfold.sources.small_tables import create_local_df


def assert_maps(spark, column_fn, cases, data_type=TEXT, prepare=lambda df: df):
    df = prepare(
        create_local_df(
            spark, [(value,) for value in cases], build_schema(value=data_type)
        )
    )
    results = (
        df.select("value", column_fn("value").alias("result")).toArrow().to_pylist()
    )
    assert {row["value"]: row["result"] for row in results} == cases


def assert_parses_records(spark, cases, loose=None):
    def parse_json(df):
        return with_json_record(
            df, "value", build_schema("a", b=build_schema("c")), "read", loose
        )

    assert_maps(spark, lambda _: col("read"), cases, prepare=parse_json)


def assert_finds_leaves(spark, cases):
    formatted_leaves = expr(
        "sort_array(nvl(transform(leaves, it -> concat_ws(' ', it.path, it.kind, it.value)), array()))"
    )
    assert_maps(
        spark,
        lambda _: formatted_leaves,
        cases,
        prepare=lambda df: with_json_leaves(df, "value", "leaves", "p"),
    )


def test_format_duration_does_not_wrap_or_truncate_hours(spark):
    cases = {
        0: "00:00:00",
        59: "00:00:59",
        3600: "01:00:00",
        90_061: "25:01:01",
        360_000: "100:00:00",
        None: None,
    }
    assert_maps(spark, times.format_duration, cases, BIGINT)


def test_parse_log_time_accepts_only_valid_timestamps(spark):
    invalid_values = [None, "", "2024-01-15", "1705312800"]
    invalid_values += [
        "2023-02-29T10:00:00",
        "2024-01-15T25:00:00",
        "2024-01-15t10:00:00",
    ]
    invalid_values += [
        f"2024-01-15T10:00:00{suffix}"
        for suffix in (" ", "\n", "z", "+0600", "+18:01", "+05:60", ".1234567890")
    ]
    valid_cases = {
        "2024-01-15 10:00:00": at("10:00:00"),
        "2024-01-15T10:00:00.999999999Z": at("10:00:00.999999"),
        "2024-01-14T22:00:00.5-06:00": at("04:00:00.5"),
        "2024-01-16T04:00:00+18:00": at("10:00:00"),
    }
    assert_maps(
        spark, times.parse_log_time, dict.fromkeys(invalid_values) | valid_cases
    )


def test_utc_day_handles_pre_epoch_timestamps(spark):
    cases = {
        -1: "1969-12-31",
        0: "1970-01-01",
        -times.DAY: "1969-12-31",
        -times.DAY - 1: "1969-12-30",
    }
    assert_maps(
        spark,
        lambda micros: times.utc_day(timestamp_micros(micros)).cast("string"),
        cases,
        BIGINT,
    )


def test_format_timestamp_keeps_microseconds_and_ignores_dst_gap(spark):
    cases = {
        "2024-03-10 02:30:00": "2024-03-10 02:30:00.000000",
        "2024-01-15 10:00:00.05": "2024-01-15 10:00:00.050000",
    }
    assert_maps(
        spark,
        lambda value: times.format_timestamp(col(value).cast("timestamp_ntz")),
        cases,
    )


def test_phrase_normalizes_only_case_and_ascii_whitespace(spark):
    assert_maps(
        spark,
        text.phrase,
        {" QUÉ\t\r\n tal ": "qué tal", "a\u00a0b": "a\u00a0b", " \n": None, None: None},
    )


def test_words_strips_accents_and_masks_digits(spark):
    assert_maps(
        spark,
        text.words,
        {"El DÍA 25, di\u0301a": ["el", "dia", "00", "dia"], "🙏": []},
    )


def test_normalizes_phone_numbers_and_emails(spark):
    phone_cases = {
        "+52 (555) 000-0001": "5550000001",
        "555000001": None,
        "\u0665" * 10: None,
    }
    assert_maps(spark, contacts.national_number, phone_cases)
    assert_maps(
        spark,
        contacts.canonical_email,
        {" Ana@Example.com ": "ana@example.com", "ana": None},
    )


def test_string_array_literal_preserves_special_characters(spark):
    values = ["it's", "a\\b", "${x}", "${spark.app.name}", "`", "\n"]
    assert spark.range(1).select(string_array_literal(values)).first()[0] == values


def test_csv_parsing_follows_rfc_4180(spark):
    long_field = 'a""' * 50_000
    cases = {
        "": [""],
        'a,"b,""c""",': ["a", 'b,"c"', ""],
        '"x\r\ny", z\\': ["x\r\ny", " z\\"],
        '""': [""],
    }
    cases[f'"{long_field}"'] = ['a"' * 50_000]
    assert_maps(
        spark,
        lambda value: transform(csv_records.split_fields(value), csv_records.unquote),
        cases,
    )
    malformed_cases = dict.fromkeys(['"a', 'a"b', '"a"b', ' "a"', '"a""'], False)
    assert_maps(
        spark, csv_records.is_well_quoted, dict.fromkeys(cases, True) | malformed_cases
    )


def test_json_record_requires_single_valid_object(spark):
    invalid_values = [
        "",
        "[]",
        "null",
        '"a"',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": 1} x',
        "{}{}",
    ]
    invalid_values += ['{"a": "\n"}', '{"a": 1', '{"a":' * 100_000]
    valid_cases = {
        " {} ": {"a": None, "b": None},
        '{"A": [1, "é"], "b": "text"}': {"a": '[1,"é"]', "b": None},
        '{"a": 1, "a": true, "\\u0042": {"c": {"z": 1, "y": null}}}': {
            "a": "true",
            "b": {"c": '{"z":1,"y":null}'},
        },
        '{"a": [{"Tipo": "Casa"}]}': {"a": '[{"Tipo":"Casa"}]', "b": None},
        '{"a": "\\ud83d"}': {"a": "?", "b": None},
    }
    assert_parses_records(spark, dict.fromkeys(invalid_values) | valid_cases)


def test_extracts_json_leaves_at_any_depth(spark):
    cases = {
        '{"p": {"a": {"x": 1}, "a": {"Y": null}, "e": {}, "l": [{"k": 1}]}}': [
            "a.Y null",
            'l array [{"k":1}]',
        ],
        '{"p": {"a.b": 0.5, "a": {"b": false}}}': [
            "a.b boolean false",
            "a.b number 0.5",
        ],
        '{"p": ' + '{"d": ' * 60 + '"x"' + "}" * 61: [".".join("d" * 60) + " string x"],
        '{"P": {"a": 1}, "p": "text"}': [],
        "{": [],
    }
    assert_finds_leaves(spark, cases)


def test_json_parsing_preserves_extreme_numbers_and_deep_nesting(spark):
    numbers = ["5215512345678901234.5", "1e-999", "1e999", "7" * 5000]
    arrays = ["[1e999,0.10]", "[" * 100_000 + "]" * 100_000]
    assert_parses_records(
        spark,
        {f'{{"a": {value}}}': {"a": value, "b": None} for value in numbers + arrays},
    )
    json_types = dict.fromkeys(numbers, "number") | dict.fromkeys(arrays, "array")
    assert_finds_leaves(
        spark,
        {
            f'{{"p": {{"a": {value}}}}}': [f"a {json_type} {value}"]
            for value, json_type in json_types.items()
        },
    )


def test_json_parsing_rejects_trailing_content(spark):
    invalid_values = [
        '{"a": "1", "p": {"a": 1}}' + suffix
        for suffix in (", {}", "]}", ', {}], "x": [{}', " {}", ",")
    ]
    assert_parses_records(
        spark, dict.fromkeys([*invalid_values, "null", '"a"', "[]", " "])
    )
    assert_finds_leaves(
        spark, {value: [] for value in [*invalid_values, "null", '"a"', "[]", " "]}
    )


def test_typical_json_skips_python_fallback(spark, monkeypatch):
    def make_failing_parser(parser):
        return lambda value, *args: parser(
            when(value.isNotNull(), raise_error(value)).cast("string"), *args
        )

    for name in ("exact_record", "exact_leaves"):
        monkeypatch.setattr(
            json_values, name, make_failing_parser(getattr(json_values, name))
        )
    typical_json = '{"a": ["x", 55], "b": {"c": "10:00:00.5 \\"Sí\\"\\n"}, "newKey": 0.5, "p": {"q": {"r": 0.5}}}'
    assert_parses_records(
        spark, {typical_json: {"a": '["x",55]', "b": {"c": '10:00:00.5 "Sí"\n'}}}
    )
    assert_finds_leaves(spark, {typical_json: ["q.r number 0.5"]})
    with pytest.raises(Exception, match="recased"):
        assert_parses_records(spark, {'{"A": "recased"}': None})


def test_lenient_field_accepts_stringified_prefixed_and_wrapped_json(spark):
    variants = [
        '{"b": "{\\"C\\": \\"x\\"}"}',
        '{"b": {"b.c": "x"}}',
        '{"b": {"b": {"c": "x"}}}',
        '{"b": {"c": "x"}}',
    ]
    assert_parses_records(
        spark,
        {variant: {"a": None, "b": {"c": "x"}} for variant in variants},
        loose="b",
    )
