"""Estimate how hard a value is to guess from its minimum-cost segmentation (based on Wheeler, USENIX Security 2016).

Costs are measured in bits, the log2 of the number of guesses. A segment is a dictionary word, a date, a repeat of the
preceding characters, a keyboard walk or a brute-force span. Runtime is linear in the length of the value.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from math import inf, log2
from operator import ne
from string import ascii_lowercase, ascii_uppercase

import ahocorasick

# Common passwords and placeholder words, in roughly descending order of frequency.
COMMON_WORDS = """
    password 123456 qwerty admin secret test example changeme your here token key api none null true false default
    letmein welcome monkey dragon iloveyou master login pass root user guest sample dummy placeholder redacted todo
    string value required optional hidden insert replace enter with the summer winter sunshine football princess
""".split()

# Length of the prefix (stem) used as a word's lookup key.
STEM_LENGTH = 8

# QWERTY keyboard rows (unshifted and shifted) and common leetspeak substitutions.
_KEYBOARD_ROWS = (
    ("1234567890-=", "!@#$%^&*()_+"),
    ("qwertyuiop[]", "QWERTYUIOP{}"),
    ("asdfghjkl;'", 'ASDFGHJKL:"'),
    ("zxcvbnm,./", "ZXCVBNM<>?"),
)
_LEET_TABLE = str.maketrans("4@31!05$7", "aaeiiosst")

_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)
_KEY_POSITIONS = {
    key: (row, column)
    for row, layers in enumerate(_KEYBOARD_ROWS)
    for keys in layers
    for column, key in enumerate(keys)
}
_ADJACENT_KEY_OFFSETS = {(0, 1), (0, -1), (1, 0), (1, -1), (-1, 0), (-1, 1)}
_CHARSET_SIZES = {"[a-z]": 26, "[A-Z]": 26, "[0-9]": 10, "[^a-zA-Z0-9]": 33}

_YEAR = r"(?:19|20)?\d\d"
_MONTH = "(?:0[1-9]|1[0-2])"
_DAY = r"(?:0[1-9]|[12]\d|3[01])"
_DATE_ORDERS = ((_YEAR, _MONTH, _DAY), (_DAY, _MONTH, _YEAR), (_MONTH, _DAY, _YEAR))
_DATE_PATTERN = re.compile(
    "|".join([r"(?:19|20)\d\d", *map("[-/._]?".join, _DATE_ORDERS)]), re.ASCII
)
_NUM_YEARS = 200

_MIN_WORD_LENGTH = 3
_MAX_REPEAT_UNIT_LENGTH = 16
_MAX_KEYBOARD_WALK_LENGTH = 16
_MAX_SEGMENT_LENGTH = 1 << 16
_SEGMENT_TYPE_BITS = log2(5)

Segment = tuple[int, int, float, str]


def build_dictionary(ranked_words: Iterable[str]) -> ahocorasick.Automaton:
    """Build an automaton mapping each word to its length and log2 rank. ``COMMON_WORDS`` are ranked first."""
    return build_automaton(
        enumerate(dict.fromkeys([*COMMON_WORDS, *ranked_words]), start=1)
    )


def build_automaton(entries: Iterable[tuple[int, str]]) -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton from only the given ``(rank, word)`` pairs. Ranks are 1-based."""
    automaton = ahocorasick.Automaton()
    for rank, word in entries:
        if len(word) >= _MIN_WORD_LENGTH:
            automaton.add_word(word, (len(word), log2(rank)))
    automaton.make_automaton()
    return automaton


def stems(value: str) -> Iterator[set[str]]:
    """Yield the stems of all candidate words in the value, in sets of bounded size."""
    lengths = range(_MIN_WORD_LENGTH, STEM_LENGTH + 1)
    for chunk in _split_into_chunks(value):
        for variant in _get_normalized_variants(chunk):
            yield {
                variant[start : start + length]
                for length in lengths
                for start in range(len(variant) - length + 1)
            }


def estimate_guess_cost(
    value: str, *dictionaries: ahocorasick.Automaton
) -> tuple[float, list[str]]:
    """Return the cost in bits of the minimum-cost segmentation, and its segment types in order.

    A segment boundary is forced every 65,536 characters to bound memory usage on very large values.
    """
    segmentations = [
        _find_min_cost_segmentation(chunk, dictionaries)
        for chunk in _split_into_chunks(value)
    ]
    return sum(bits for bits, _ in segmentations), [
        kind for _, kinds in segmentations for kind in kinds
    ]


def _split_into_chunks(value: str) -> Iterator[str]:
    return (
        value[start : start + _MAX_SEGMENT_LENGTH]
        for start in range(0, len(value), _MAX_SEGMENT_LENGTH)
    )


def _get_normalized_variants(value: str) -> set[str]:
    lowercased = value.translate(_LOWERCASE_TABLE)
    return {lowercased, lowercased.translate(_LEET_TABLE)}


def _find_min_cost_segmentation(
    value: str, dictionaries: Sequence[ahocorasick.Automaton]
) -> tuple[float, list[str]]:
    word_matches = [
        match
        for dictionary in dictionaries
        if len(dictionary)
        for match in _match_words(value, dictionary)
    ]
    segments_by_end = [[] for _ in range(len(value) + 1)]
    for start, end, bits, kind in (
        *word_matches,
        *_match_dates(value),
        *_match_repeats(value),
        *_match_keyboard_walks(value),
    ):
        segments_by_end[end].append((start, bits, kind))
    bits_per_char = log2(
        sum(
            size
            for charset, size in _CHARSET_SIZES.items()
            if re.search(charset, value)
        )
        or 1
    )

    best, brute_force = [(0.0, 0, "")], (inf, 0)
    for end in range(1, len(value) + 1):
        bits, start = min(brute_force, (best[-1][0] + _SEGMENT_TYPE_BITS, end - 1))
        brute_force = (bits + bits_per_char, start)
        candidates = [
            (best[start][0] + _SEGMENT_TYPE_BITS + bits, start, kind)
            for start, bits, kind in segments_by_end[end]
        ]
        best.append(min([(*brute_force, "brute"), *candidates]))

    kinds, end = [], len(value)
    while end:
        _, end, kind = best[end]
        kinds.append(kind)
    return best[-1][0], kinds[::-1]


def _match_words(value: str, dictionary: ahocorasick.Automaton) -> Iterator[Segment]:
    for variant in _get_normalized_variants(value):
        for last, (length, bits) in dictionary.iter(variant):
            start, end = last + 1 - length, last + 1
            original = value[start:end]
            word = variant[start:end]
            substitutions = sum(map(ne, original, word))
            yield start, end, bits + (
                min(substitutions, 1) if original == word.upper() else substitutions
            ), "word"


def _match_dates(value: str) -> Iterator[Segment]:
    for match in re.finditer(r"\d(?=\d)", value):
        start = match.start()
        for end in range(start + 4, min(start + 10, len(value)) + 1):
            if _DATE_PATTERN.fullmatch(value, start, end):
                yield start, end, log2(
                    _NUM_YEARS if end - start == 4 else _NUM_YEARS * 365
                ), "date"


def _match_repeats(value: str) -> Iterator[Segment]:
    for period in range(1, _MAX_REPEAT_UNIT_LENGTH + 1):
        start = period
        for end in range(period + 1, len(value) + 1):
            if value[end - 1] != value[end - 1 - period]:
                start = end
            elif (
                end - start >= max(period, 2)
                and value[end : end + 1] != value[end - period]
            ):
                yield start, end, log2(period * (end - start)), "repeat"


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    positions = [_KEY_POSITIONS.get(key, (-9, -9)) for key in value]
    for start in range(len(value)):
        turns, direction = 0, None
        for last in range(
            start + 1, min(start + _MAX_KEYBOARD_WALK_LENGTH, len(value))
        ):
            step = (
                positions[last][0] - positions[last - 1][0],
                positions[last][1] - positions[last - 1][1],
            )
            if step not in _ADJACENT_KEY_OFFSETS:
                break
            turns = turns + (step != direction)
            direction = step
            if last - start >= 2:
                yield start, last + 1, log2(
                    len(_KEY_POSITIONS) * (last - start)
                ) + turns * log2(len(_ADJACENT_KEY_OFFSETS)), "walk"
