"""Chat template for serializing conversation turns to text and parsing them back."""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_replace,
    split,
    struct,
    transform,
)

# Control tokens used by other common chat templates and tokenizers.
RESERVED_TOKENS = (
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
    "<|endoftext|>",
)

_ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``opening``, role, ``separator``, text and ``closing``.

    These delimiters and the ``reserved`` tokens are escaped in roles and texts by inserting a
    backslash after their first character; literal backslashes are doubled. This prevents message
    text from injecting a turn, and is fully reversible.
    """

    opening: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    reserved: tuple[str, ...] = RESERVED_TOKENS

    def __post_init__(self) -> None:
        if any(len(token) < 2 or _ESCAPE in token for token in self.controls):
            raise ValueError("A control string needs two characters and no backslash")
        delimiters = self.controls[:3]
        if len(set(delimiters)) < 3 or any(
            _can_overlap(*pair) for pair in product(delimiters, repeat=2)
        ):
            raise ValueError(
                "The three marks must differ, and none may overlap or hold another"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control tokens: the three delimiters, followed by the reserved tokens."""
        return self.opening, self.separator, self.closing, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape all control tokens and backslashes in ``text``."""
        pattern = "|".join(map(re.escape, (_ESCAPE, *self.controls)))
        return regexp_replace(text, f"(?s)(?={pattern}).", r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape``, restoring the original text."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def head(self, role: Column) -> Column:
        """Build the turn header: the opening delimiter, escaped role and separator."""
        return concat(lit(self.opening), self.escape(role), lit(self.separator))

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into the ``role`` and ``text`` of each turn."""

        def parse_turn(turn: Column) -> Column:
            parts = split(
                turn, f"{re.escape(self.separator)}|{re.escape(self.closing)}"
            )
            role = self.unescape(parts[0])
            text = self.unescape(parts[1])
            return struct(role.alias("role"), text.alias("text"))

        return transform(
            array_remove(split(formatted, re.escape(self.opening)), ""), parse_turn
        )

    def read_spans(self, formatted: Column, spans: Column) -> Column:
        """Extract the unescaped text of each span from a formatted conversation."""

        def extract_span(span: Column) -> Column:
            return self.unescape(
                formatted.substr(span["start"] + 1, span["end"] - span["start"])
            )

        return transform(spans, extract_span)


def _can_overlap(first: str, second: str) -> bool:
    """Return whether ``second`` can start inside ``first``, other than as an exact match."""
    is_substring = second != first and second in first
    return is_substring or any(
        second.startswith(first[offset:]) for offset in range(1, len(first))
    )
