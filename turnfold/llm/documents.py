"""Identify and join document rows whose ids may be null or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct, xxhash64

from turnfold.operators.joins import broadcast_if_small
from turnfold.workspace import materialize


def identity() -> Column:
    """Return a null-safe join key made of the document id and a hash of its text. Only duplicate rows share a key."""
    return struct("doc_id", xxhash64("text").alias("digest"))


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame for use in a join, broadcasting it only if its measured size is small."""
    return broadcast_if_small(materialize(df))


def without(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded`` on ``identity``, preserving all columns of ``docs``."""
    excluded_keys = materialize_lookup(excluded.select("identity").distinct())
    return docs.join(excluded_keys, identity() == excluded_keys["identity"], "anti")
