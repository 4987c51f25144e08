"""Test secret detection, guess cost estimation and redaction. All credentials are fake."""

import random
import re
from math import log2

import pytest

from tests.llm.corpus import collect_by_doc_id, documents
from turnfold.llm.guess_cost import build_dictionary, estimate_guess_cost
from turnfold.llm.secret_scan import (
    PATTERN_KINDS,
    MIN_GUESS_BITS,
    redact_secrets,
    scan_secrets,
)

DICTIONARY = build_dictionary(["horse", "battery"])


def plain_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [(assignment_pattern, 2, 6), ("AKIA[A-Z0-9]+", 0, 20), ("[0-9a-f]+", 0, 24)]
    matches = [
        (match.start(group), rule_index, match.end(group))
        for rule_index, (pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [
        (PATTERN_KINDS[rule_index], start, end)
        for start, rule_index, end in sorted(matches)
    ]


@pytest.mark.parametrize(
    ("value", "kinds", "is_cheap"),
    [
        ("P@ssw0rd", ["word"], True),
        ("horse1987-03-21", ["word", "date"], True),
        ("batterybatterybattery", ["word", "repeat"], True),
        ("zxcvfr", ["walk"], True),
        ("x" * 20_000, ["brute", "repeat"], True),
        ("Tq8#mZ2kBattery", ["brute", "word"], False),
    ],
    ids=lambda value: str(value)[:24],
)
def test_finds_minimum_cost_segmentation(value, kinds, is_cheap):
    bits, actual_kinds = estimate_guess_cost(value, DICTIONARY)
    assert (actual_kinds, bits < MIN_GUESS_BITS) == (kinds, is_cheap)


def test_guess_cost_is_bounded_by_brute_force_and_sum_of_parts():
    rng = random.Random(1)
    for _ in range(200):
        parts = rng.sample(["horse", "asdf", "mqz", "admin", "p", "kuv"], 3)
        bits, _ = estimate_guess_cost("".join(parts), DICTIONARY)
        assert bits <= log2(5) + len("".join(parts)) * log2(26) + 1e-9
        assert (
            bits
            <= sum(estimate_guess_cost(part, DICTIONARY)[0] for part in parts) + 1e-9
        )


def test_pattern_spans_match_reference_regexes(spark):
    fragments = [
        "Token",
        "api_key",
        "paſſwd",
        "secret=",
        "'",
        " ",
        ": ",
        "=",
        "AKIA",
        "X7" * 4,
        "0a" * 6,
        "😀",
        "\n",
        "ab",
    ]
    rng = random.Random(2)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(400)]
    spans_per_doc = collect_by_doc_id(scan_secrets(documents(spark, texts)), "spans")
    assert [
        [span[:3] for span in spans if span.kind in PATTERN_KINDS]
        for spans in spans_per_doc
    ] == list(map(plain_spans, texts))
    assert {span.kind for spans in spans_per_doc for span in spans} == {
        *PATTERN_KINDS,
        "credential",
    }


def test_redacts_only_hard_to_guess_values_in_ambiguous_contexts(spark):
    clean_texts = [
        "pwd: changeme",
        "pwd=${DB_PASSWORD}",
        "the secret is flumberwick.",
        "flumberwick " * 3,
        "",
        None,
    ]
    expected_redactions = {
        "😀 my password is k9!Vz#q2Lm.": "😀 my password is *.",
        "db://app:Zq7&xk1Wpv@host pwd=qwerty123": "db://app:*@host pwd=qwerty123",
        "Authorization: Bearer eyJhbGc.x9Qk2": "Authorization: Bearer *",
        "token=0123456789abcdef01234567!Zq and secret: changeme": "token=* and secret: *",
        "AKIA" + "Q7" * 8: "*",
    }
    duplicates = ["pwd: vkqzjxwmpl"] * 50
    redacted = collect_by_doc_id(
        redact_secrets(
            documents(spark, [*clean_texts, *expected_redactions, *duplicates]),
            mark="*",
        ),
        "text",
    )
    assert redacted == [*clean_texts, *expected_redactions.values(), *["pwd: *"] * 50]


def test_rare_word_in_large_corpus_is_not_redacted(spark):
    # Synthetic texts: 240,000 common tokens, a word that occurs twice, and one credential.
    clean_texts = ["ka lo mi " * 1000] * 80 + [
        "flumberwick " * 2,
        "the secret is flumberwick.",
    ]
    redacted = collect_by_doc_id(
        redact_secrets(
            documents(spark, [*clean_texts, "the secret is vkqzjxwmpl."]), mark="*"
        ),
        "text",
    )
    assert redacted == [*clean_texts, "the secret is *."]


def test_guess_costs_are_independent_of_hot_bytes(spark):
    # Synthetic words in descending frequency order, and fake credentials built from them.
    words = [
        "zor",
        "admin",
        "flumberwick",
        "flumberwock",
        "grünzelbär",
        "n".join(map(str, range(100, 130))),
    ]
    credentials = [
        "Flumb3rw1ck",
        "zorflumberwock!admin",
        "x9grünzelbär",
        words[-1],
        "vkqzjxwmpl",
        "zor",
    ]
    texts = [f"pwd: {value}" for value in credentials] + [
        f"{word} " * (9 - rank) for rank, word in enumerate(words)
    ]
    expected = [
        estimate_guess_cost(value, build_dictionary(words)) for value in credentials
    ]
    for hot_bytes in (0, 25, 10**6):
        spans_per_doc = collect_by_doc_id(
            scan_secrets(
                documents(spark, [*texts, None]), min_bits=0, hot_bytes=hot_bytes
            ),
            "spans",
        )
        assert [span[3:] for spans in spans_per_doc for span in spans] == expected


def test_detects_spans_in_every_slice_of_large_batch(spark):
    # Fake credentials. The last text is long enough to force its batch to be split into slices.
    secret_texts = [
        f"{'é ' * i}token=k9Vzq2Lm AKIA{'Q7' * 8} {'0a' * 12}" for i in range(6)
    ]
    texts = [*secret_texts, "nothing here", f"{'ka lo mi ' * 800_000}{secret_texts[0]}"]
    spans_per_doc = collect_by_doc_id(
        scan_secrets(documents(spark, texts).coalesce(1)), "spans"
    )
    assert [[span[:3] for span in spans] for spans in spans_per_doc] == list(
        map(plain_spans, texts)
    )
