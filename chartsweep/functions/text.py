"""Text normalization for manually edited files and manually entered names."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, regexp_replace, translate

# Whitespace in notices and description files: space, tab, CR and no-break space.
WHITESPACE_CHARS = " \t\r\N{NO-BREAK SPACE}"


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing ``WHITESPACE_CHARS`` from ``text``."""
    return btrim(text, lit(WHITESPACE_CHARS))


def collapse_newlines(text: Column) -> Column:
    """Replace each run of CR and LF characters in ``text`` with a single space."""
    return regexp_replace(text, r"[\r\n]+", " ")


def ascii_upper(text: Column) -> Column:
    """Uppercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return translate(text, ascii_lowercase, ascii_uppercase)
