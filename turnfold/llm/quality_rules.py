"""Filter out documents that are quality outliers within their language and source.

A fixed threshold tuned for English news rejects German compounds and every page of a programming forum. Only two
rules are therefore fixed: a document needs at least 20 words, and at most 30% of them may be in repeated passages. All
other limits are derived from the interquartile range (IQR) of the document's group. The quartiles come from mergeable
sketches, so no group is ever collected into a single task. Only built-in functions are used.

Edge cases: a null text has no words and fails the fixed rules. A null language or source forms a regular group.
Every input row is evaluated regardless of its id, but texts are deduplicated within each group's sketch so that
duplicates cannot skew the limits. Limits are inclusive. Texts are never truncated. Empty input produces empty output.
Other columns are ignored, regardless of their names.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    map_from_entries,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from turnfold.llm.documents import materialize_lookup
from turnfold.llm.expressions import let, total, sanitize_text
from turnfold.llm.quantiles import estimate_quantiles, build_sketch
from turnfold.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_stutters",
)


@dataclass(frozen=True)
class Rule:
    name: str
    signal: str
    """A non-negative SQL expression over ``COUNT_COLUMNS``."""
    least_spread: float
    """Lower bound on the IQR, so that a mostly zero signal does not make every nonzero value an outlier."""
    two_sided: bool = False


RULES = (
    Rule("word_length", "word_chars / n_words", least_spread=0.75, two_sided=True),
    Rule("symbols", "n_symbols / n_words", least_spread=0.04),
    Rule("duplicate_lines", "n_dup_lines / n_lines", least_spread=0.15),
    Rule("stutters", "n_stutters / n_words", least_spread=0.08),
)


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, limits: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and the ``broken_rules`` names per document.

    Limits are computed from ``docs`` unless the output of ``compute_adaptive_limits`` is passed as ``limits``. Groups
    missing from ``limits`` are checked against the fixed rules only.
    """
    return _apply_rules(docs, col("doc_id"), rules, limits).withColumnRenamed(
        "carried", "doc_id"
    )


def filter_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, limits: DataFrame | None = None
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all columns."""
    return (
        _apply_rules(docs, struct("*"), rules, limits).where("kept").select("carried.*")
    )


def build_quality_sketches(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Build one quantile sketch per ``group`` and ``rule``. Sketches from several shards can be combined by union."""
    return _sketch_signals(_compute_text_metrics(docs, col("doc_id")), rules)


def compute_adaptive_limits(
    sketches: DataFrame,
    rules: Sequence[Rule] = RULES,
    iqr_multiplier: float = 3.0,
    min_docs: int = 30,
) -> DataFrame:
    """Return a ``limits`` map for each ``group``, from rule name to its ``low`` and ``high`` bounds.

    Bounds lie ``iqr_multiplier`` IQRs beyond the quartiles. A group with fewer than ``min_docs`` distinct texts falls
    back to the quartiles of its language, so that a source with three junk pages does not set its own baseline.
    """
    sketches = materialize(sketches).withColumn("language", struct("group.lang"))
    group_quartiles = estimate_quantiles(
        sketches, ["group", "language", "rule"], {"q1": 0.25, "q3": 0.75}
    )
    prior = estimate_quantiles(
        sketches, ["language", "rule"], {"prior_q1": 0.25, "prior_q3": 0.75}
    ).drop("weight")
    q1, q3 = (
        expr(f"if(weight >= {min_docs}, {name}, prior_{name})") for name in ("q1", "q3")
    )

    def compute_bounds(rule: Rule) -> Column:
        margin = iqr_multiplier * greatest(q3 - q1, lit(rule.least_spread))
        return struct(
            (q1 - margin if rule.two_sided else lit(0.0)).alias("low"),
            (q3 + margin).alias("high"),
        )

    rule_bounds = coalesce(
        *[when(col("rule") == rule.name, compute_bounds(rule)) for rule in rules]
    )
    return (
        group_quartiles.join(prior, ["language", "rule"])
        .groupBy("group")
        .agg(
            map_from_entries(collect_list(struct("rule", rule_bounds))).alias("limits")
        )
    )


def _apply_rules(
    docs: DataFrame,
    passthrough: Column,
    rules: Sequence[Rule],
    limits: DataFrame | None,
) -> DataFrame:
    metrics = materialize(_compute_text_metrics(docs, passthrough))
    if limits is None:
        limits = compute_adaptive_limits(_sketch_signals(metrics, rules), rules)

    def name_if_violated(rule: Rule) -> Column:
        bounds = try_element_at("limits", lit(rule.name))
        return when(
            ~_signal_column(rule).between(bounds["low"], bounds["high"]), rule.name
        )

    violations = array_compact(array(*map(name_if_violated, rules)))
    passed = ~col("base_failed") & (size("broken_rules") == 0)
    evaluated = metrics.join(materialize_lookup(limits), "group", "left").withColumn(
        "broken_rules", violations
    )
    return evaluated.select(
        "carried", *COUNT_COLUMNS, "base_failed", passed.alias("kept"), "broken_rules"
    )


def _signal_column(rule: Rule) -> Column:
    return when(~col("base_failed"), expr(rule.signal).cast("double"))


def _sketch_signals(metrics: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    signals = metrics.select(
        "group", "digest", *[_signal_column(rule).alias(rule.name) for rule in rules]
    ).distinct()
    return build_sketch(
        signals.unpivot("group", [rule.name for rule in rules], "rule", "value"),
        ["group", "rule"],
        "value",
    )


def _compute_text_metrics(docs: DataFrame, passthrough: Column) -> DataFrame:
    text = col("text")
    word_stats = let(regexp_extract_all(text, lit(WORD_PATTERN), 0), _word_counts)
    line_stats = let(
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)), _line_counts
    )
    failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )
    group = struct(
        *[col(name).cast("string").alias(name) for name in ("lang", "source")]
    )
    return (
        docs.select(
            passthrough.alias("carried"),
            group.alias("group"),
            sanitize_text().alias("text"),
        )
        .withColumns(
            {
                "of_words": word_stats,
                "of_lines": line_stats,
                "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            }
        )
        .select(
            "carried",
            "group",
            xxhash64(text).alias("digest"),
            "n_symbols",
            "of_words.*",
            "of_lines.*",
        )
        .withColumns({name: col(name).cast("long") for name in COUNT_COLUMNS})
        .withColumn("base_failed", failed)
    )


def _line_counts(lines: Column) -> Column:
    duplicate_count = size(lines) - size(array_distinct(lines))
    return struct(size(lines).alias("n_lines"), duplicate_count.alias("n_dup_lines"))


def _word_counts(words: Column) -> Column:
    # Equal n-grams have equal hashes, so the n-gram strings are only built for texts that contain a duplicate hash.
    distinct_hashes = size(
        array_distinct(
            _sliding_windows(words, lambda left, right: xxhash64(left, right))
        )
    )
    ngrams = _sliding_windows(words, lambda left, right: concat(left, lit(" "), right))
    repeated_word_count = (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(distinct_hashes == size(words) - REPEAT_WINDOW + 1, 0)
        .otherwise(_count_words_in_repeats(ngrams))
    )
    return struct(
        size(words).alias("n_words"),
        length(array_join(words, "")).alias("word_chars"),
        repeated_word_count.alias("n_repeat_words"),
        size(F.filter(words, lambda word, i: word == get(words, i - 1))).alias(
            "n_stutters"
        ),
    )


def _sliding_windows(
    ngrams: Column, combine: Callable[[Column, Column], Column], width: int = 1
) -> Column:
    """Return one value per window of ``REPEAT_WINDOW`` words by combining n-grams, doubling their width up to that size."""
    step = min(width, REPEAT_WINDOW - width)
    merged = zip_with(
        F.slice(ngrams, 1, size(ngrams) - step),
        F.slice(ngrams, step + 1, size(ngrams)),
        combine,
    )
    return (
        merged
        if width + step == REPEAT_WINDOW
        else let(merged, lambda bound: _sliding_windows(bound, combine, width + step))
    )


def _count_words_in_repeats(ngrams: Column) -> Column:
    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                get(sorted_ngrams, i - 1)["words"], get(sorted_ngrams, i + 1)["words"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return total(
            transform(
                starts,
                lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
            )
        )

    indexed_ngrams = transform(
        ngrams, lambda words, start: struct(words.alias("words"), start.alias("start"))
    )
    return let(
        let(sort_array(indexed_ngrams), find_duplicate_starts), count_covered_words
    )
