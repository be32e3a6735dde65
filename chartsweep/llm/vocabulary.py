"""Load byte-level BPE tokenizer files, and normalise and pre-tokenize text for merging."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from chartsweep.llm.words import EncodingCache, split_words

# Byte-level tokens use code points below U+0200. End-of-word symbols are offset by that amount,
# and each special token is assigned a single code point above both ranges.
_WORD_END = 0x200
_FIRST_SPECIAL = 0x400

# Whitespace runs in varied contexts, used to check that words can be encoded independently.
_PROBE_TEXT = "It's  a,\n\nb. \t12   c!\r\n 'd　 e \n"


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Validate a tokenizer file and broadcast its contents, so executors need no local copy."""
    tokenizer_json = Path(path).read_text("utf-8")
    Vocabulary(tokenizer_json)
    return spark.sparkContext.broadcast(tokenizer_json)


class Vocabulary:
    """Tokens and merges parsed from the JSON format of the ``tokenizers`` library.

    ``merges`` holds ``(left, right, merged)`` token ids in rank order. ``symbols`` maps each
    pre-token character to its id. Raises ``ValueError`` if the tokenizer is not plain byte-level
    BPE, or if its tokens can span a word and the whitespace after it.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        _require_plain_bpe(config)
        model = config["model"]
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.tokens = {
            token_id: token for token, token_id in (vocab | added_tokens).items()
        }
        self.merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self.decodes_to_bytes = config["decoder"] is not None
        self._end = _WORD_END if suffix else 0
        self._specials = {
            text: chr(_FIRST_SPECIAL + index) for index, text in enumerate(added_tokens)
        }
        self.symbols = {
            self._specials[text]: token_id for text, token_id in added_tokens.items()
        }
        for char in build_byte_alphabet():
            self.symbols[char] = vocab[char]
            self.symbols[chr(ord(char) + self._end)] = vocab[char + suffix]
        special_patterns = map(re.escape, sorted(added_tokens, key=len, reverse=True))
        self._around_specials = re.compile(f"({'|'.join(special_patterns) or '(?!)'})")
        # Use the library's normaliser and pre-tokenizer: its Unicode tables differ from Python's.
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        preprocessor = Tokenizer.from_str(json.dumps(config | empty_model))
        self._normalise = (
            preprocessor.normalizer.normalize_str if config["normalizer"] else str
        )
        self._split = preprocessor.pre_tokenizer.pre_tokenize_str
        self._require_ordered_merges()
        self._require_separable_words()

    def pre_tokens(self, text: str) -> list[str]:
        """Split ``text`` into pre-tokens, which merges never cross. A special token is one symbol."""
        pre_tokens = []
        for segment in self._around_specials.split(text):
            if segment in self._specials:
                pre_tokens.append(self._specials[segment])
                continue
            for piece, _ in self._split(self._normalise(segment)):
                pre_tokens.append(piece[:-1] + chr(ord(piece[-1]) + self._end))
        return pre_tokens

    def _require_ordered_merges(self) -> None:
        known_ids = set(self.symbols.values())
        for left, right, merged in self.merges:
            if left not in known_ids or right not in known_ids or merged in known_ids:
                raise ValueError(
                    "Every token must be made by one merge, after both of its parts"
                )
            known_ids.add(merged)

    def _require_separable_words(self) -> None:
        probe = " ".join([_PROBE_TEXT, *self._specials])
        words = split_words(pa.array([probe])).values.to_pylist()
        if [
            piece for word in words for piece in self.pre_tokens(word)
        ] != self.pre_tokens(probe):
            raise ValueError("The tokenizer does not split before white space")


class TextEncoder:
    """Encodes texts using ``merge_fn``, which maps a batch of pre-tokens to their token ids."""

    def __init__(
        self, vocabulary: Vocabulary, merge_fn: Callable[[list[str]], pa.ListArray]
    ):
        self._vocabulary = vocabulary
        self._pre_tokens = EncodingCache(merge_fn)
        self._words = EncodingCache(self._encode_words, portion=1 << 17)

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each text."""
        return self._words.encode_lists(split_words(texts))

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        pre_tokens = [self._vocabulary.pre_tokens(word) for word in words]
        return self._pre_tokens.encode_lists(
            pa.array(pre_tokens, pa.list_(pa.string()))
        )


def build_byte_alphabet() -> dict[str, int]:
    """Map each character of the byte-level alphabet to the byte it represents.

    Printable bytes represent themselves. Space and unprintable bytes use code points from U+0100.
    """
    unprintable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    printable = {chr(byte): byte for byte in range(256) if byte not in unprintable}
    return printable | {
        chr(256 + index): byte for index, byte in enumerate(unprintable)
    }


def _require_plain_bpe(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"] or {"type": "ByteLevel"}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip") + ("normalized",) * bool(
        config["normalizer"]
    )
    if (
        model.get("type") != "BPE"
        or decoder["type"] != "ByteLevel"
        or '"ByteLevel"' not in json.dumps(config["pre_tokenizer"])
        or any(model.get(name) for name in unsupported_options)
        or any(
            token[name]
            for token in config["added_tokens"]
            for name in unsupported_flags
        )
    ):
        raise ValueError(
            "Only plain byte-level BPE with literal special tokens is supported"
        )
