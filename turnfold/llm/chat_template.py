"""Chat template that defines the turn delimiters in training text and parses that text back into turns.

A message may contain the template's control strings, either by accident or to inject a fake turn. Escaping inserts a
backslash after the first character of each control string and doubles existing backslashes, which neutralizes every
control string and is fully reversible.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    zip_with,
)

from turnfold.llm.expressions import extract_spans


@dataclass(frozen=True)
class ChatTemplate:
    before_role: str = "<|"
    after_role: str = "|>\n"
    after_text: str = "</s>\n"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    """Additional strings that a tokenizer might treat as special tokens."""
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string needs two characters besides white space, and no backslash"
            )

    @property
    def controls(self) -> list[str]:
        return [
            marker.strip()
            for marker in (
                self.before_role,
                self.after_role,
                self.after_text,
                *self.reserved,
            )
        ]

    def escape(self, text: Column) -> Column:
        first_char_patterns = [
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        ]
        return regexp_replace(text, "|".join([r"\\", *first_char_patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into turns with their original ``role`` and ``text``."""
        turn_pattern = lit(
            "(?s)"
            + "(.*?)".join(
                map(re.escape, (self.before_role, self.after_role, self.after_text))
            )
        )
        return zip_with(
            regexp_extract_all(formatted, turn_pattern, 1),
            regexp_extract_all(formatted, turn_pattern, 2),
            lambda role, text: struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )

    def read_trained_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract and unescape the texts covered by the loss mask."""
        return transform(
            extract_spans(formatted, loss_spans), lambda text: self.unescape(text)
        )
