"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the data
directory. Every stage except the last preserves its input columns, including any extra ones.

Edge cases: null and empty texts fail the quality rules. Rows with a null or duplicate ID are evaluated on their own
text, and deduplication keeps one row from each set of exact duplicates. Texts are never truncated. Every stage
accepts an empty table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from turnfold.llm.decontamination import drop_contaminated
from turnfold.llm.piece_encoding import encode_documents
from turnfold.llm.piece_model import load_piece_model
from turnfold.llm.quality_rules import filter_quality
from turnfold.llm.secret_scan import REDACTED, redact_secrets
from turnfold.llm.simhash import drop_near_duplicates
from turnfold.sources.data_folder import read_table
from turnfold.workspace import materialize_with_cleanup


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or outliers within their language and source."""
    return filter_quality(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the one with the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words are covered by matches against the benchmark table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` for redacted documents. No rows are dropped."""
    n_chars = when(col("text").contains(REDACTED), length("text")).otherwise(
        col("n_chars")
    )
    return redact_secrets(docs).withColumn("n_chars", n_chars)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token IDs and whether they decode back to the original text."""
    return encode_documents(docs, load_piece_model())


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_dedup", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", redact),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each output as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs
