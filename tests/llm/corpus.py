"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from turnfold.schema import BIGINT, TEXT, build_schema
from turnfold.sources.small_tables import create_local_df

_SYLLABLES = "ka lo mi ren tas vo el ün dor pe si qua".split()


def prose(seed: object, words: int = 60) -> str:
    """Generate seeded random text with ten words per line."""
    rng = random.Random(seed)
    random_words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(words)
    ]
    return "\n".join(
        " ".join(random_words[start : start + 10]) for start in range(0, words, 10)
    )


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    lang: str = "en",
    source: str = "web",
) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    schema = build_schema(doc_id=BIGINT, text=TEXT, lang=TEXT, source=TEXT)
    return create_local_df(
        spark,
        [(doc_id, text, lang, source) for doc_id, text in enumerate(texts)],
        schema,
    )


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [
        value
        for _, value in sorted(
            df.select("doc_id", column).collect(), key=lambda row: row[0]
        )
    ]
