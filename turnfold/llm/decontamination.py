"""Detect benchmark contamination in training documents by searching a positional index for benchmark windows.

A *window* is 13 consecutive words of a benchmark item, or the whole item if it is shorter. A document word is a *hit*
if it falls within an exact match of a window, and a document is *contaminated* if at least 5% of its words are hits.
Near matches with a few inserted words are reported separately for review. Only built-in Spark functions are used.

Edge cases: a null text has no words, so such a document is clean and such an item has no windows. Every input row
produces its own result, even if its id is null or duplicated. Items that share an id count once. An item with a null
id produces hits but is not listed. Texts are never truncated. Empty input produces empty output. Other columns are
ignored, regardless of their names.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    transform,
    when,
)

from turnfold.llm.documents import identity, materialize_lookup, without
from turnfold.llm.expressions import let, sanitize_text
from turnfold.llm.phrase_index import (
    WORD_PATTERN,
    find_phrases,
    build_inverted_index,
    tokenize_words,
)
from turnfold.workspace import materialize, setting

WINDOW_WORDS = 13
WORDS_PER_HIT = 20


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    index: DataFrame | None = None,
    window_words: int = WINDOW_WORDS,
    slop: int = 2,
) -> DataFrame:
    """Return each window match: the document's ``identity``, ``item_id``, ``start``, ``end`` and ``extra_words``.

    Pass the materialized output of ``build_inverted_index`` as ``index`` to check more benchmarks without reindexing.
    """

    def build_windows(words: Column) -> Column:
        starts = sequence(lit(0), greatest(size(words) - window_words, lit(0)))
        return transform(
            starts,
            lambda start: array(
                *[get(words, start + offset) for offset in range(window_words)]
            ),
        )

    windows = benchmark.select(
        "item_id",
        explode(let(tokenize_words(sanitize_text()), build_windows)).alias("phrase"),
    )
    windows = materialize_lookup(
        windows.withColumn("phrase", array_compact("phrase")).distinct()
    )
    matches = find_phrases(
        docs, _materialize_index(docs) if index is None else index, windows, slop
    )
    return matches.join(windows, "phrase").select(
        "identity", "item_id", "start", "end", "extra_words"
    )


def summarize_contamination(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Aggregate the output of ``find_benchmark_matches`` per document.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``items`` (sorted ids of the items with an exact match), ``near_items``
    (those that match only with extra words) and ``contaminated``.
    """
    empty_items = array().cast(
        f"array<{matches.schema['item_id'].dataType.simpleString()}>"
    )
    return _with_hits(docs, matches, "left").select(
        "identity.doc_id",
        "n_words",
        "n_hit",
        *[coalesce(name, empty_items).alias(name) for name in ("items", "near_items")],
        "contaminated",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Filter out contaminated documents, preserving all columns."""
    matches = find_benchmark_matches(docs, benchmark, window_words=window_words, slop=0)
    return without(docs, _with_hits(docs, matches, "inner").where("contaminated"))


def _materialize_index(docs: DataFrame) -> DataFrame:
    # Use zstd: the index is by far the job's largest table, and Snappy compresses hashes in text order poorly.
    with setting(docs.sparkSession, "spark.sql.parquet.compression.codec", "zstd"):
        return materialize(build_inverted_index(docs))


def _with_hits(docs: DataFrame, matches: DataFrame, how: str) -> DataFrame:
    is_exact = col("extra_words") == 0
    hit_positions = array_distinct(
        flatten(collect_set(when(is_exact, sequence("start", col("end") - 1))))
    )
    exact_items = collect_set(when(is_exact, col("item_id")))
    hits = matches.groupBy("identity").agg(
        size(hit_positions).cast("long").alias("n_hit"),
        sort_array(exact_items).alias("items"),
        sort_array(array_except(collect_set("item_id"), exact_items)).alias(
            "near_items"
        ),
    )
    return (
        docs.select(identity().alias("identity"), "text")
        .select(
            "identity",
            regexp_count(sanitize_text(), lit(WORD_PATTERN))
            .cast("long")
            .alias("n_words"),
        )
        .join(materialize_lookup(hits), "identity", how)
        .fillna({"n_hit": 0})
        .withColumn(
            "contaminated",
            (col("n_hit") > 0) & (WORDS_PER_HIT * col("n_hit") >= col("n_words")),
        )
    )
