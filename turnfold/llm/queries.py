"""Run the corpus operators on a data folder with ``documents``, ``benchmark``, ``labels`` and ``pages`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    expr,
    format_string,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from turnfold.llm.cross_entropy import compute_cross_entropy_difference
from turnfold.llm.decontamination import find_benchmark_matches, summarize_contamination
from turnfold.llm.expressions import sha256_concat
from turnfold.llm.license_scan import scan_licenses
from turnfold.llm.perplexity import (
    classify_by_perplexity,
    train_quality_model,
    select_trusted_documents,
)
from turnfold.llm.piece_encoding import encode_documents
from turnfold.llm.piece_model import load_piece_model
from turnfold.llm.quality_rules import evaluate_quality
from turnfold.llm.reply_trees import (
    DEFAULT_TEMPLATE,
    format_conversations,
    build_reply_chains,
)
from turnfold.llm.secret_scan import PATTERN_KINDS, scan_secrets
from turnfold.llm.simhash import cluster_by_simhash
from turnfold.llm.web_archive import archive_pages, read_pages
from turnfold.sources.data_folder import read_table
from turnfold.workspace import create_scratch_folder

# Licenses whose individual mentions are counted in the license report.
BASE_NOTICES = ("gnu general public license", "apache license", "cc by", "mit license")


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format each conversation, parse it back, and summarize the recovered turns and the text in its loss spans."""
    parsed = format_conversations(build_reply_chains(turns)).select(
        col("tree_id").alias("conv_id"),
        DEFAULT_TEMPLATE.read_turns(col("text")).alias("turns"),
        array_join(
            DEFAULT_TEMPLATE.read_trained_texts(col("text"), col("loss_spans")), ""
        ).alias("trained"),
        length("text").cast("long").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    return parsed.select(
        "conv_id",
        _array_size(col("turns")).alias("n_turns"),
        sha256_concat(lines).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify documents by perplexity within each language, using a model trained on all documents labeled good."""
    docs = read_table(spark, data_dir, "documents")
    trusted = select_trusted_documents(docs, read_table(spark, data_dir, "labels"))
    return classify_by_perplexity(docs, train_quality_model(trusted))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps with the benchmark, and which items it matches."""
    docs = read_table(spark, data_dir, "documents")
    return summarize_contamination(
        docs, find_benchmark_matches(docs, read_table(spark, data_dir, "benchmark"))
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size(col("items")).alias("n_items"),
        sha256_concat(sort_array(col("items").cast("array<string>")), ",").alias(
            "items_sha256"
        ),
        "contaminated",
        _array_size(col("near_items")).alias("n_near_items"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secret spans in each document, with counts and a digest of those detected by pattern alone."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[_array_size(filter_spans(kind)).alias(f"n_{kind}") for kind in PATTERN_KINDS],
        sha256_concat(format_spans(filter_spans(*PATTERN_KINDS)), ",").alias(
            "base_sha256"
        ),
        array_join(format_spans(col("spans")), ",").alias("spans"),
        array_max("spans.guess_bits").alias("most_guess_bits"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a WARC archive, read them back, and return the size and digest of each payload."""
    archive_dir = create_scratch_folder(spark, "archive")
    archive_pages(read_table(spark, data_dir, "pages"), archive_dir)
    payload_stats = expr(
        "struct(bigint(length(payload)) AS payload_bytes, sha2(payload, 256) AS payload_digest)"
    )
    pages = read_pages(spark, archive_dir, payload_stats)
    return pages.selectExpr(
        "bigint(page_id) AS page_id",
        "content.*",
        "record_type",
        "bigint(refers_to) AS refers_to",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses and resulting terms, with the first and last ``BASE_NOTICES`` match positions."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.withColumn(
        "base", F.filter("findings", lambda match: match["phrase"].isin(*BASE_NOTICES))
    ).select(
        "doc_id",
        "n_words",
        _array_size(col("base")).alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        array_join(sort_array(array_distinct("base.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
        "expression",
        "terms",
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its near-duplicate cluster."""
    clusters = cluster_by_simhash(read_table(spark, data_dir, "documents"))
    return clusters.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def piece_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether decoding them restores its text."""
    encoded = encode_documents(
        read_table(spark, data_dir, "documents"), load_piece_model(model_path)
    )
    return encoded.withColumn("n_tokens", _array_size(col("ids")))


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cross-entropy difference between the documents labeled good and the full corpus."""
    docs = read_table(spark, data_dir, "documents")
    return compute_cross_entropy_difference(
        docs, select_trusted_documents(docs, read_table(spark, data_dir, "labels"))
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the fixed rules and those for its language and source."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    violations = array_join("broken_rules", ",").alias("broken_rules")
    evaluated = evaluate_quality(read_table(spark, data_dir, "documents"))
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", violations)


def _array_size(items: Column) -> Column:
    return size(items).cast("long")
