"""Detect and redact credentials in documents.

Three kinds of span are detected by pattern alone: values assigned to a password, secret, token or API key
(``assign``), cloud access key ids (``access``) and long hexadecimal strings (``hex``). Looser contexts, such as
other field names, URLs, command lines and "my password is", also match placeholders and ordinary words. These values
are reported as ``credential`` spans only if they have a high guess cost under a dictionary built from the corpus.

Edge cases: a null text has no spans and stays null when redacted. Every input row gets a result, regardless of its id.
Spans of different kinds may overlap; they are ordered by start, then by kind, and are merged for redaction. Texts and
values are never truncated. Empty input produces empty output. Other columns are ignored, regardless of their
names.
"""

import re
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    inline,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, IntegerType

from turnfold.llm.batches import apply_arrow_udf
from turnfold.llm.documents import materialize_lookup
from turnfold.llm.expressions import extract_spans, let, sanitize_text
from turnfold.llm.guess_cost import (
    COMMON_WORDS,
    STEM_LENGTH,
    build_dictionary,
    build_automaton,
    estimate_guess_cost,
    stems,
)
from turnfold.llm.vocabulary import Vocabulary, count_tokens, build_full_vocabulary
from turnfold.schema import DOUBLE, TEXT, build_schema

PATTERN_KINDS = ("assign", "access", "hex")
MIN_GUESS_BITS = 30.0
REDACTED = "[REDACTED]"

# Every task builds an automaton from the hot words, which takes many times more memory than the words themselves.
HOT_WORD_BYTES = 256 << 10

_MAX_STEMS_IN_MEMORY = 100_000

_IGNORE_CASE_FLAGS = re.ASCII | re.IGNORECASE
_ASSIGNMENT_PATTERN = (
    r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
)

# Maps each kind to its regex, whose only capture group is the span, and the minimum length of that group.
_SECRET_PATTERNS = {
    "assign": (re.compile(_ASSIGNMENT_PATTERN, _IGNORE_CASE_FLAGS), 6),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile("([0-9a-f]{24,})"), 24),
}

_FIELD_PATTERN = (
    "pass(?:word|wd|wort|phrase)|pwd|contraseña|mot de passe|secret|token|credentials?"
    "|(?:api|access|private|secret)[_ -]?key"
)
# A value ends at whitespace or a quote, excludes trailing punctuation and is not a variable or template placeholder.
_VALUE_PATTERN = r"""(?![<\[{]|[$%][({A-Z])([^\s"'`]*[^\s"'`,;.)])"""
_CONTEXT_PATTERNS = [
    re.compile(pattern, _IGNORE_CASE_FLAGS)
    for pattern in (
        rf"""(?:{_FIELD_PATTERN})["']?(?:[ \t]*+(?:=>|:=|[:=])| is )[ \t]*+["'`]?{_VALUE_PATTERN}""",
        rf"""--(?:{_FIELD_PATTERN}) ["']?{_VALUE_PATTERN}""",
        r"(?:authorization: (?:basic|bearer) |bearer (?=[a-z]*+\d))([a-z0-9+/_.=-]*[a-z0-9=])",
        r"://[^\s/:@]*+:(?![<\[{$])([^\s/@]++)@",
    )
]

# A superset of all the patterns, run by Arrow's linear-time regex engine. Only matching texts are scanned in Python.
_PREFILTER_PATTERN = rf"(?i:{_FIELD_PATTERN}|bearer |: basic )|://[^\s/:@]*:[^\s/@]+@|AKIA|[0-9a-f]{{24}}"

_SPANS_TYPE = ArrayType(
    build_schema(
        "kind",
        start=IntegerType(),
        end=IntegerType(),
        guess_bits=DOUBLE,
        segments=ArrayType(TEXT),
    )
)


def build_guessing_dictionary(
    docs: DataFrame, hot_bytes: int = HOT_WORD_BYTES
) -> Vocabulary:
    """Build a vocabulary of all repeated words, skipping documents that may contain a secret.

    This keeps widely duplicated secrets out of the dictionary. Words rank after ``COMMON_WORDS``, which are excluded.
    """
    return build_full_vocabulary(
        count_tokens(docs, unless=_PREFILTER_PATTERN).where(
            ~col("item").isin(COMMON_WORDS)
        ),
        hot_bytes,
    )


def scan_secrets(
    docs: DataFrame, min_bits: float = MIN_GUESS_BITS, hot_bytes: int = HOT_WORD_BYTES
) -> DataFrame:
    """Return each ``doc_id`` with the ``spans`` of its secrets.

    Up to ``hot_bytes`` of the dictionary are broadcast and the rest is joined, so the setting does not affect results.
    """
    return _with_spans(docs.select("doc_id", "text"), min_bits, hot_bytes).select(
        "doc.doc_id", "spans"
    )


def redact_secrets(
    docs: DataFrame,
    min_bits: float = MIN_GUESS_BITS,
    mark: str = REDACTED,
    hot_bytes: int = HOT_WORD_BYTES,
) -> DataFrame:
    """Replace each secret in ``text`` with ``mark``, preserving all rows and columns."""

    def redact_spans(spans: Column) -> Column:
        # With starts and ends sorted independently, text between an end and the next start is outside every span.
        starts = concat(array(lit(0)), sort_array(spans["end"]))
        ends = concat(sort_array(spans["start"]), array(length(sanitize_text())))
        gaps = zip_with(
            starts,
            ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )
        retained = F.filter(
            gaps,
            lambda gap, i: (gap["start"] < gap["end"]) | (i == 0) | (i == size(spans)),
        )
        return when(
            size(spans) > 0, array_join(extract_spans(sanitize_text(), retained), mark)
        ).otherwise(col("text"))

    doc = col("doc").withField("text", let(col("spans"), redact_spans))
    return _with_spans(docs, min_bits, hot_bytes).select(inline(array(doc)))


def _with_spans(docs: DataFrame, min_bits: float, hot_bytes: int) -> DataFrame:
    """Return each row's ``text``, its other columns as a ``doc`` struct, and its secret ``spans``.

    A span has a ``kind``, ``start`` and ``end`` offsets in code points, ``guess_bits`` and ``segments``.
    """
    dictionary = build_guessing_dictionary(docs, hot_bytes)
    rows = docs.select("text", struct("*").withField("text", lit("")).alias("doc"))
    if dictionary.cold is None:
        rows = rows.withColumn(
            "cold", lit(None).cast("array<struct<rank: long, item: string>>")
        )
    else:
        cold_lookup = materialize_lookup(_look_up_cold_words(docs, dictionary.cold))
        rows = rows.withColumn("digest", xxhash64("text")).join(
            cold_lookup, "digest", "left"
        )
    inputs = struct(sanitize_text().alias("text"), "cold")
    return rows.select(
        "text",
        "doc",
        apply_arrow_udf(
            _Scanner(dictionary.words, min_bits), inputs, _SPANS_TYPE
        ).alias("spans"),
    )


def _look_up_cold_words(docs: DataFrame, cold_words: DataFrame) -> DataFrame:
    """Return, per text ``digest``, the ``cold`` words whose stems occur in its candidate values. Extras are harmless."""
    texts = docs.select(xxhash64("text").alias("digest"), sanitize_text().alias("text"))
    value_stems = texts.mapInArrow(
        _extract_value_stems, "digest long, stem string"
    ).distinct()
    matches = value_stems.join(
        cold_words.withColumn("stem", substring("item", 1, STEM_LENGTH)), "stem"
    )
    return matches.groupBy("digest").agg(
        collect_list(struct("rank", "item")).alias("cold")
    )


def _extract_value_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"digest": pa.int64(), "stem": pa.string()})
    for batch in batches:
        digests, value_stems = [], []
        for row in batch.filter(
            pc.match_substring_regex(batch["text"], _PREFILTER_PATTERN)
        ).to_pylist():
            values = {
                row["text"][start:end]
                for _, start, end in _find_candidates(row["text"])
            }
            for stem_chunk in chain.from_iterable(map(stems, values)):
                digests += [row["digest"]] * len(stem_chunk)
                value_stems += stem_chunk
                if len(value_stems) >= _MAX_STEMS_IN_MEMORY:
                    yield pa.record_batch([digests, value_stems], schema=schema)
                    digests, value_stems = [], []
        yield pa.record_batch([digests, value_stems], schema=schema)


def _find_candidates(text: str) -> list[tuple[str, int, int]]:
    pattern_spans = [
        (kind, *match.span(1))
        for kind, (pattern, min_length) in _SECRET_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    context_spans = {
        match.span(1)
        for pattern in _CONTEXT_PATTERNS
        for match in pattern.finditer(text)
    }
    return pattern_spans + [
        ("credential", *span)
        for span in sorted(context_spans - {span[1:] for span in pattern_spans})
    ]


class _Scanner:
    def __init__(self, words: Broadcast, min_bits: float):
        self.words, self.min_bits = words, min_bits

    @cached_property
    def dictionary(self):
        return build_dictionary(self.words.value.to_pylist())

    def __call__(self, rows: pa.StructArray) -> pa.Array:
        texts, cold_words = rows.flatten()
        spans = [[] for _ in range(len(texts))]
        # Select by index: masking non-matching texts with Arrow's if_else would corrupt a slice with a nonzero offset.
        for i in pc.indices_nonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN)
        ).to_pylist():
            spans[i] = self.scan(texts[i].as_py(), cold_words[i].as_py() or [])
        return pa.array(spans, to_arrow_type(_SPANS_TYPE))

    def scan(self, text: str, cold_words: list[dict]) -> list[tuple]:
        cold_automaton = build_automaton(
            (len(COMMON_WORDS) + word["rank"] + 1, word["item"]) for word in cold_words
        )
        scored = [
            (
                *span,
                *estimate_guess_cost(
                    text[span[1] : span[2]], self.dictionary, cold_automaton
                ),
            )
            for span in _find_candidates(text)
        ]
        secret_spans = [
            span
            for span in scored
            if span[0] in PATTERN_KINDS or span[3] >= self.min_bits
        ]
        return sorted(secret_spans, key=lambda span: span[1])
