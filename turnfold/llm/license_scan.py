"""Detect the licenses mentioned in documents and resolve the license category (``terms``) that applies.

A single Aho-Corasick pass over each text finds all notice phrases and SPDX identifier tags, ignoring case, punctuation
and line breaks between words. Each tag is followed by a license expression. Notices joined by "or" also form an
expression, and all of a document's expressions are combined with ``AND``. No shuffle is required.

Edge cases: a null text has no words or findings, so its expression and terms are null and its score is zero. Every
input row produces a result regardless of its id. All phrases that start at the same word are reported as findings, but
only the longest affects the terms. Malformed tags are ignored. Texts are never truncated. Empty input produces empty
output. Other columns are ignored, regardless of their names.
"""

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    lit,
    regexp_count,
    sort_array,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from turnfold.llm.batches import apply_arrow_udf
from turnfold.llm.expressions import sanitize_text
from turnfold.llm.license_expressions import (
    LicenseExpression,
    parse_expression,
    most_restrictive,
)
from turnfold.schema import BIGINT, TEXT, build_schema

# License names and distinctive notice phrases, mapped to their license family.
NOTICES = {
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "apache license": "apache",
    "apache org licenses": "apache",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc0 1 0": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": "proprietary",
}
SPDX_TAG = "spdx license identifier"

_MAX_WORDS_BETWEEN_ALTERNATIVES = 8
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else 32 for byte in range(256)
).lower()
_TAG_SEPARATOR_PATTERN = re.compile(rb"""["']?[ \t]*[:=]?[ \t]*["']?""")

_FINDING_SCHEMA = build_schema(word=BIGINT, phrase=TEXT, label=TEXT)
_RESULT_SCHEMA = build_schema(
    n_words=BIGINT, findings=ArrayType(_FINDING_SCHEMA), expression=TEXT, terms=TEXT
)

PhraseMatch = tuple[int, str]


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``findings``, their sorted ``labels``, ``expression``, ``terms`` and ``score``.

    Each finding holds the index of its first ``word``, the matched ``phrase`` and the license family as ``label``. The
    score is a confidence from 0 to 1: an SPDX tag scores 1, and each word of a distinct phrase halves the uncertainty.
    """
    automaton = ahocorasick.Automaton()
    for phrase in (*NOTICES, SPDX_TAG):
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_scan_text(text, automaton) for text in texts.to_pylist()],
            to_arrow_type(_RESULT_SCHEMA),
        )

    matched_phrases = array_distinct("findings.phrase")
    num_matched_words = regexp_count(array_join(matched_phrases, " "), lit(r"\S+"))
    uncertainty = when(array_contains(matched_phrases, SPDX_TAG), 0.0).otherwise(
        F.pow(0.5, num_matched_words)
    )
    return (
        docs.select(
            "doc_id",
            apply_arrow_udf(
                scan_batch, sanitize_text().cast("binary"), _RESULT_SCHEMA
            ).alias("scan"),
        )
        .select("doc_id", "scan.*")
        .withColumns(
            {
                "labels": sort_array(array_distinct("findings.label")),
                "score": 1 - uncertainty,
            }
        )
    )


def _scan_text(text: bytes, automaton: ahocorasick.Automaton) -> tuple:
    normalized = text.translate(_NORMALIZATION_TABLE)
    words = normalized.split()
    matches = sorted(
        _find_phrase_matches(b" ".join([b"", *words, b""]).decode("latin-1"), automaton)
    )
    findings = [
        (word_idx, phrase, NOTICES[phrase])
        for word_idx, phrase in matches
        if phrase != SPDX_TAG
    ]
    word_ends = (
        [match.end() for match in re.finditer(rb"\S+", normalized)]
        if len(findings) < len(matches)
        else None
    )

    expressions, notices, tag_end = [], {}, 0
    for word_idx, phrase in matches:
        if tag_end and word_ends[word_idx] <= tag_end:
            continue
        if phrase != SPDX_TAG:
            notices[word_idx] = phrase
        elif spdx_expr := parse_expression(
            text,
            _TAG_SEPARATOR_PATTERN.match(
                text, word_ends[word_idx + SPDX_TAG.count(" ")]
            ).end(),
        ):
            expressions.append(spdx_expr)
            findings += [
                (word_idx, SPDX_TAG, family) for family in set(spdx_expr.families)
            ]
            tag_end = spdx_expr.end
    expressions += _build_notice_expressions(list(notices.items()), words)
    # "All rights reserved" often precedes an open license grant, so it only applies if no other license is found.
    applicable = {
        expr.text: expr.terms for expr in expressions if expr.text != "proprietary"
    }
    applicable = applicable or {expr.text: expr.terms for expr in expressions}
    if not applicable:
        return len(words), sorted(findings), None, None
    clauses = [
        f"({clause})" if " OR " in clause and len(applicable) > 1 else clause
        for clause in applicable
    ]
    return (
        len(words),
        sorted(findings),
        " AND ".join(clauses),
        most_restrictive(*applicable.values()),
    )


def _find_phrase_matches(
    padded_text: str, automaton: ahocorasick.Automaton
) -> Iterator[PhraseMatch]:
    prev_end, word_count = 0, 0
    for match_end, phrase in automaton.iter(padded_text):
        word_count += padded_text.count(" ", prev_end, match_end)
        prev_end = match_end
        yield word_count - len(phrase.split()), phrase


def _build_notice_expressions(
    notices: list[PhraseMatch], words: list[bytes]
) -> list[LicenseExpression]:
    or_groups, prev_end = [], 0
    for word_idx, phrase in notices:
        if not (
            or_groups
            and word_idx - prev_end <= _MAX_WORDS_BETWEEN_ALTERNATIVES
            and b"or" in words[prev_end:word_idx]
        ):
            or_groups.append({})
        or_groups[-1][NOTICES[phrase]] = None
        prev_end = word_idx + len(phrase.split())
    return [parse_expression(" OR ".join(families).encode()) for families in or_groups]
