"""Backtracking byte-pair encoding (BPE), and decoding through an offset table.

A token sequence is a valid BPE encoding if and only if every adjacent pair is *compatible*:
encoding the pair's text on its own yields the same two tokens. Every prefix of a word therefore
has exactly one valid encoding. The encoder tries the longest token first, falls back to shorter
ones, and never revisits a dead-end position, so it runs in time linear in the word length.

Encoding and decoding each take a single pass over the table, with no shuffle.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from chartsweep.llm.tasks import (
    lengths_to_offsets,
    apply_text_udf,
    resident,
    ship_library,
    make_struct_array,
)
from chartsweep.llm.vocabulary import (
    TextEncoder,
    Vocabulary,
    build_byte_alphabet,
    broadcast_tokenizer,
)
from chartsweep.llm.words import ID_LISTS

_PAIR_CACHE_SIZE = 1 << 18

# Keep slices small: building token ids and decoded text takes many times the input's memory.
_SLICE_BYTES = 2 << 20


def encode_documents(
    documents: DataFrame, tokenizer: str, decode: bool = False
) -> DataFrame:
    """Tokenize each document with the given tokenizer file, returning ``doc_id`` and ``ids``.

    The ids match the ``tokenizers`` library with no added special tokens, truncation or padding;
    special tokens that appear literally in the text are recognised. Null and empty texts produce
    no ids. If ``decode`` is set, a ``decoded`` column holds the ids decoded back to text.
    """
    definition = broadcast_tokenizer(documents.sparkSession, tokenizer)

    def encode_batch(texts: pa.StringArray) -> pa.StructArray:
        ids = resident(_build_encoder, definition.value).encode(texts)
        decoded = (
            {"decoded": resident(_build_decoder, definition.value).decode(ids)}
            if decode
            else {}
        )
        return make_struct_array(ids=ids, **decoded)

    schema = "ids array<int>, decoded string" if decode else "ids array<int>"
    encoded = apply_text_udf(documents.sparkSession, encode_batch, schema, _SLICE_BYTES)
    return documents.select("doc_id", encoded.alias("encoded")).select(
        "doc_id", "encoded.*"
    )


def decode_documents(encoded_df: DataFrame, tokenizer: str) -> DataFrame:
    """Decode each row's ``ids``, including special tokens, returning ``doc_id`` and ``text``.

    Null and unknown ids are skipped, and a null list decodes to an empty string.
    """
    definition = broadcast_tokenizer(encoded_df.sparkSession, tokenizer)
    ship_library(encoded_df.sparkSession)
    decode_udf = arrow_udf(
        lambda ids: resident(_build_decoder, definition.value).decode(ids), "string"
    )
    return encoded_df.select("doc_id", decode_udf("ids").alias("text"))


class TokenPairCache(dict[tuple[int, int], bool]):
    """Bounded cache of token pair compatibility; the full table would have billions of entries."""

    def __init__(self, merges: list[tuple[int, int, int]]):
        super().__init__()
        self._merges = merges
        self._rank_of_pair = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._rank_of_token = {
            merged: rank for rank, (_, _, merged) in enumerate(merges)
        }

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= _PAIR_CACHE_SIZE:
            self.clear()
        self[pair] = compatible = self.stay_apart(*pair, until=len(self._merges))
        return compatible

    def stay_apart(self, left: int, right: int, until: int) -> bool:
        """Return whether no merge ranked below ``until`` crosses the boundary between two tokens.

        The merges that built the tokens are undone in reverse order. At each step, the two
        sub-tokens at the boundary must not merge before the merge that was just undone. On equal
        ranks, the leftmost merge applies first.
        """
        while self._rank_of_pair.get((left, right), until) >= until:
            left_rank = self._rank_of_token.get(left, -1)
            right_rank = self._rank_of_token.get(right, -1)
            if left_rank > right_rank:
                left = self._merges[left_rank][1]
                until = left_rank
            elif right_rank >= 0:
                right = self._merges[right_rank][0]
                until = right_rank + 1
            else:
                return True
        return False


class BacktrackingEncoder:
    """Encodes a pre-token as its unique sequence of compatible tokens."""

    def __init__(self, symbols: dict[str, int], merges: list[tuple[int, int, int]]):
        self._compatible = TokenPairCache(merges)
        token_texts = {token: symbol for symbol, token in symbols.items()}
        for rank, (left, right, merged) in enumerate(merges):
            # Skip unreachable tokens: one whose own text does not merge into it is never emitted.
            if {left, right} <= token_texts.keys() and self._compatible.stay_apart(
                left, right, rank
            ):
                token_texts[merged] = token_texts[left] + token_texts[right]
        self._length = {token: len(text) for token, text in token_texts.items()}
        self._automaton = ahocorasick.Automaton()
        for token, text in token_texts.items():
            self._automaton.add_word(text, (token, len(text) - 1))
        self._automaton.make_automaton()
        self._shorter = {
            token: self._longest_matches(text[:-1]).get(0)
            for token, text in token_texts.items()
        }

    def encode(self, word: str) -> list[int]:
        """Return the token ids of a pre-token, which must be non-empty."""
        longest = self._longest_matches(word)
        length = self._length
        shorter = self._shorter
        compatible = self._compatible
        tokens = []
        dead_ends = set()
        start = 0
        token = longest[0]
        while True:
            end = start + length[token]
            if end not in dead_ends and (not tokens or compatible[tokens[-1], token]):
                tokens.append(token)
                if end == len(word):
                    return tokens
                start, token = end, longest[end]
                continue
            while shorter[token] is None:
                dead_ends.add(start)
                token = tokens.pop()
                start -= length[token]
            token = shorter[token]

    def encode_all(self, words: list[str]) -> pa.ListArray:
        """Return the token ids of each pre-token."""
        return pa.array([self.encode(word) for word in words], ID_LISTS)

    def _longest_matches(self, word: str) -> dict[int, int]:
        """Map each start position to its longest token; relies on matches arriving in end order."""
        return {
            end - offset: token for end, (token, offset) in self._automaton.iter(word)
        }


class OffsetTable:
    """Stores the decoded bytes of all tokens in one buffer, indexed by per-token offsets."""

    def __init__(self, vocabulary: Vocabulary):
        self._raw = vocabulary.decodes_to_bytes
        alphabet = build_byte_alphabet() if self._raw else {}
        tokens = (
            vocabulary.tokens.get(token_id, "")
            for token_id in range(max(vocabulary.tokens) + 1)
        )
        outputs = [
            (
                bytes(map(alphabet.get, token))
                if set(token) <= alphabet.keys()
                else token.encode()
            )
            for token in tokens
        ]
        offsets = lengths_to_offsets(np.array([len(output) for output in outputs]))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(b"".join(outputs))]
        self._outputs = pa.Array.from_buffers(pa.binary(), len(outputs), buffers)
        self._known = np.append(np.diff(offsets) > 0, False)

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each id list as bytes, or join its tokens with spaces if there is no decoder."""
        ids = id_lists.values.fill_null(-1).to_numpy()
        offsets = id_lists.offsets.to_numpy()
        is_known = self._known[np.clip(ids, -1, len(self._outputs))]
        if not is_known.all():
            ids = ids[is_known]
            offsets = lengths_to_offsets(is_known)[offsets]
        parts = pa.ListArray.from_arrays(offsets, self._outputs.take(ids))
        if not self._raw:
            return pc.binary_join(parts, pa.scalar(b" ")).view(pa.string())
        joined = pc.binary_join(parts, pa.scalar(b"")).to_pylist()
        return pa.array(
            [content.decode(errors="replace") for content in joined], pa.string()
        )


def _build_encoder(definition: str) -> TextEncoder:
    vocabulary = Vocabulary(definition)
    return TextEncoder(
        vocabulary,
        BacktrackingEncoder(vocabulary.symbols, vocabulary.merges).encode_all,
    )


def _build_decoder(definition: str) -> OffsetTable:
    return OffsetTable(Vocabulary(definition))
