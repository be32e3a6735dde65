"""Data augmentation for the quality scorer, covering kinds of text that a corpus may lack.

The scorer only learns from its training data, and a sample may contain no gibberish and no scripts
written without spaces. Variants are unlabelled: the labellers rate them like any other text.
"""

from __future__ import annotations

import string
from random import Random
from zlib import crc32

_LETTERS = string.ascii_lowercase
_CYRILLIC = "абцдефгхийклмнопщрстувшжыз"
_TO_CYRILLIC = str.maketrans(_LETTERS + _LETTERS.upper(), _CYRILLIC + _CYRILLIC.upper())
_IDEOGRAPHS = range(0x4E00, 0x9FA0)
_SYLLABLES = range(0x3042, 0x3094)
_FULLWIDTH_PUNCTUATION = {".": "。", ",": "，"}


def make_variant(text: str) -> str:
    """Apply a random transformation to ``text``, seeded by the text so it is deterministic."""
    words = text.split()
    random = Random(crc32(text.encode()))
    transform = random.choice(
        [
            _to_gibberish,
            _to_short_text,
            _to_repetitive_text,
            _to_ideographic,
            _to_cyrillic,
        ]
    )
    return transform(words, random) if words else text


def _to_gibberish(words: list[str], random: Random) -> str:
    alphabet = random.choice([_LETTERS, _LETTERS, string.ascii_letters + string.digits])
    separator = random.choice(["", " ", " ", " "])
    extra_chars = random.randrange(4)
    return separator.join(
        "".join(random.choices(alphabet, k=len(word) + extra_chars)) for word in words
    )


def _to_short_text(words: list[str], random: Random) -> str:
    return random.choice(
        [random.choice(words)[:2], random.choice(string.printable.strip())]
    )


def _to_repetitive_text(words: list[str], random: Random) -> str:
    unit = (
        chr(random.choice(_IDEOGRAPHS))
        if random.random() < 0.3
        else _to_short_text(words, random)
    )
    return unit * sum(map(len, words))


def _to_ideographic(words: list[str], random: Random) -> str:
    """Map each word to one CJK character, with no spaces and optional newlines between sentences."""
    short_word_charset = random.choice([_IDEOGRAPHS, _SYLLABLES])
    sentence_sep = random.choice(["", "", "\n"])

    def convert_word(word: str) -> str:
        charset = _IDEOGRAPHS if len(word) > 3 else short_word_charset
        return chr(
            charset[crc32(word.encode()) % len(charset)]
        ) + _FULLWIDTH_PUNCTUATION.get(word[-1], "")

    return "".join(map(convert_word, words)).replace("。", f"。{sentence_sep}")


def _to_cyrillic(words: list[str], random: Random) -> str:
    return " ".join(words).translate(_TO_CYRILLIC)
