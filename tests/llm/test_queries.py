"""Test corpus queries and the pipeline on edge-case and empty tables, and against reference SQL where available."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.conftest import COLLIDING_COLUMN_NAMES
from tests.support.compare import assert_tables_equal, run_sql_definition
from turnfold.llm import queries
from turnfold.llm.secret_scan import REDACTED
from turnfold.operators.joins import BROADCAST_BYTES_SETTING
from turnfold.sources.data_folder import read_table
from turnfold.workspace import materialize

SQL_DEFINITIONS = {
    "quality_rules": "quality_counts",
    "decontamination": "benchmark_overlap",
    "warc_round_trip": "archived_payloads",
    "license_scan": "license_mentions",
}
QUERIES_WITHOUT_SQL = [
    "perplexity_quality",
    "secret_scan",
    "simhash_dedup",
    "piece_round_trip",
    "target_likeness",
]


def through_the_stages(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        results.append(docs.toArrow())
    return results


@pytest.fixture(scope="module")
def folders(sample_dir, odd_corpus, empty_corpus):
    return {"sample": sample_dir, "odd": odd_corpus, "empty": empty_corpus}


@pytest.fixture(scope="module")
def results(spark, folders):
    """Run the cases concurrently and yield their futures. Edge-case queries run with broadcast joins disabled."""
    no_broadcast_session = spark.newSession()
    for name in (BROADCAST_BYTES_SETTING, "spark.sql.autoBroadcastJoinThreshold"):
        no_broadcast_session.conf.set(name, "-1")

    def run_query(query, dataset):
        return query(
            no_broadcast_session if dataset == "odd" else spark, folders[dataset]
        ).toArrow()

    def wrap_stage(stage):
        return lambda session, data_dir: stage(
            session, read_table(session, data_dir, "documents"), data_dir
        )

    cases = {
        (name, dataset): getattr(queries, name)
        for name in [*SQL_DEFINITIONS, *QUERIES_WITHOUT_SQL]
        for dataset in ("odd", "empty")
    }
    cases |= {(name, "sample"): getattr(queries, name) for name in SQL_DEFINITIONS}
    cases |= {
        (stage, "odd"): wrap_stage(stage) for _, stage in corpus_pipeline.STAGES[1:4]
    }
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = {"stages": pool.submit(through_the_stages, spark, folders["odd"])}
        futures["no stages"] = pool.submit(run_query, corpus_pipeline.run, "empty")
        yield futures | {
            case: pool.submit(run_query, query, case[1])
            for case, query in cases.items()
        }
        pool.shutdown(cancel_futures=True)


def count_doc_ids(table):
    return Counter(table["doc_id"].to_pylist())


def get_row_by_doc_id(table, doc_id):
    return next(row for row in table.to_pylist() if row["doc_id"] == doc_id)


@pytest.mark.parametrize("data", ["odd", "empty", "sample"])
@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_query_matches_sql_definition(results, folders, name, data):
    expected = run_sql_definition(SQL_DEFINITIONS[name], folders[data])
    assert_tables_equal(
        results[name, data].result().select(expected.column_names), expected
    )


@pytest.mark.parametrize("data", ["odd", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_returns_one_row_per_input_row(results, folders, name, data):
    assert count_doc_ids(results[name, data].result()) == count_doc_ids(
        pq.read_table(f"{folders[data]}/documents.parquet")
    )


@pytest.mark.parametrize("doc_id", [30, 31])
def test_null_and_empty_texts_return_documented_results(results, doc_id):
    names = [*QUERIES_WITHOUT_SQL, "quality_rules", "license_scan"]
    rows = {
        name: get_row_by_doc_id(results[name, "odd"].result(), doc_id) for name in names
    }
    assert (
        rows["perplexity_quality"]["perplexity"],
        rows["perplexity_quality"]["kept"],
    ) == (None, False)
    assert (
        rows["simhash_dedup"]["fingerprint"],
        rows["simhash_dedup"]["component_id"],
    ) == ("0" * 16, 30)
    assert (
        rows["piece_round_trip"]["ids"],
        rows["secret_scan"]["spans"],
        rows["quality_rules"]["kept"],
    ) == ([], "", False)
    assert (rows["license_scan"]["terms"], rows["license_scan"]["score"]) == (None, 0)
    assert (
        rows["target_likeness"]["n_tokens"] == 0
        and rows["target_likeness"]["score"] is not None
    )


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_identical_texts_produce_identical_results(results, name):
    table = results[name, "odd"].result()
    assert get_row_by_doc_id(table, 34) | {"doc_id": 0} == get_row_by_doc_id(table, 0)


def test_edge_case_texts_round_trip(results):
    assert all(results["piece_round_trip", "odd"].result()["round_trip"].to_pylist())


def test_each_stage_processes_previous_stage_output(results, odd_corpus):
    raw = pq.read_table(f"{odd_corpus}/documents.parquet")
    filtered, deduplicated, decontaminated, redacted, encoded = results[
        "stages"
    ].result()
    assert set(count_doc_ids(raw) - count_doc_ids(filtered)) == {
        None,
        30,
        31,
        32,
        33,
        37,
        38,
        39,
    }
    assert count_doc_ids(filtered) - count_doc_ids(deduplicated) == {
        34: 1,
        2: 2,
        None: 1,
    }
    assert count_doc_ids(deduplicated) - count_doc_ids(decontaminated) == {41: 1}
    assert (
        count_doc_ids(decontaminated)
        == count_doc_ids(redacted)
        == count_doc_ids(encoded)
    )
    redacted_row = get_row_by_doc_id(redacted, 42)
    assert f"token = '{REDACTED}' MIT" in redacted_row["text"] and redacted_row[
        "n_chars"
    ] == len(redacted_row["text"])
    assert redacted.schema.names == raw.schema.names and get_row_by_doc_id(
        redacted, 100
    ) == get_row_by_doc_id(raw, 100)
    assert all(encoded["round_trip"].to_pylist())


def test_intermediate_stages_accept_unfiltered_input(results, odd_corpus):
    raw_counts = count_doc_ids(pq.read_table(f"{odd_corpus}/documents.parquet"))
    deduplicated, decontaminated, redacted = (
        results[stage, "odd"].result() for _, stage in corpus_pipeline.STAGES[1:4]
    )
    assert raw_counts - count_doc_ids(deduplicated) == {
        34: 1,
        2: 2,
        None: 2,
        31: 1,
        32: 1,
    }
    assert raw_counts - count_doc_ids(decontaminated) == {33: 1, 38: 1, 41: 1}
    assert (
        count_doc_ids(redacted) == raw_counts
        and get_row_by_doc_id(redacted, 30)["text"] is None
    )
    assert all(
        set(table[name].to_pylist()) == {name}
        for table in (deduplicated, decontaminated, redacted)
        for name in COLLIDING_COLUMN_NAMES
    )


def test_pipeline_handles_empty_input(results):
    assert results["no stages"].result().num_rows == 0
