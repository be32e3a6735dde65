"""Exact token counts using vectorised BPE merges over batches of pre-tokens.

A batch is a flat array of symbols plus a parallel array that maps each symbol to its pre-token.
In each iteration, every pre-token merges all occurrences of its lowest-ranked pair, and those with
no mergeable pair leave the batch. The iteration count is set by the pre-token with the most
distinct merges, so very long pre-tokens are first split at verified token boundaries. The table is
scanned once, with no shuffle.
"""

from __future__ import annotations

from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from chartsweep.llm.documents import text_or_empty
from chartsweep.llm.tasks import lengths_to_offsets, apply_text_udf, resident
from chartsweep.llm.vocabulary import TextEncoder, Vocabulary, broadcast_tokenizer

_STALE = -1

# Length in symbols above which a pre-token is split, and maximum attempts to verify the splits.
_LONG = 256
_PROOFS = 3


def count_tokens(documents: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and an ``over_limit`` flag per row.

    Counts match the ``tokenizers`` library on the full text with no special tokens added. A special
    token that appears literally in the text counts as one token. Null and empty texts count as 0.
    """
    definition = broadcast_tokenizer(documents.sparkSession, tokenizer)

    def count_batch_tokens(texts: pa.StringArray) -> pa.Array:
        return (
            resident(_build_encoder, definition.value)
            .encode(texts)
            .value_lengths()
            .cast(pa.int64())
        )

    return documents.select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        apply_text_udf(documents.sparkSession, count_batch_tokens, "long").alias(
            "n_tokens"
        ),
    ).withColumn("over_limit", col("n_tokens") > limit)


class ArrayMerger:
    """Applies a vocabulary's BPE merges to ragged arrays of symbols."""

    def __init__(self, symbol_ids: dict[str, int], merges: list[tuple[int, int, int]]):
        left_ids, right_ids, self._merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(left_ids << 32 | right_ids)
        self._no_merge = len(merges)
        self._ids = np.zeros(max(map(ord, symbol_ids)) + 1, np.int64)
        self._ids[list(map(ord, symbol_ids))] = list(symbol_ids.values())
        self._width = dict.fromkeys(symbol_ids.values(), 1)
        for left_id, right_id, merged_id in merges:
            self._width[merged_id] = self._width[left_id] + self._width[right_id]

    def surviving_symbols(self, words: list[str]) -> pa.ListArray:
        """Return the token IDs of each pre-token after applying all merges."""
        pieces = [
            self._pieces(word) if len(word) > _LONG else (word,) for word in words
        ]
        merged = self._merge(list(chain.from_iterable(pieces)))
        offsets = merged.offsets.take(lengths_to_offsets(list(map(len, pieces))))
        return pa.ListArray.from_arrays(offsets, merged.values)

    def _pieces(self, word: str) -> list[str]:
        """Split a word into pieces that can be tokenized independently with the same result.

        Candidate split points are token boundaries near the middle of short chunks. They are valid
        if re-tokenizing just the two tokens around each split point yields the same two tokens.
        """
        starts = range(0, len(word), _LONG)
        chunks = zip(
            starts, self._widths([word[start : start + _LONG] for start in starts])
        )
        splits = [
            start + sum(widths[: len(widths) // 2])
            for start, widths in chunks
            if len(widths) > 1
        ]
        for _ in range(_PROOFS):
            pieces = [
                word[start:end] for start, end in pairwise([0, *splits, len(word)])
            ]
            expected_widths = [
                [before[-1], after[0]]
                for before, after in pairwise(self._widths(pieces))
            ]
            boundary_pairs = [
                word[split - left : split + right]
                for split, (left, right) in zip(splits, expected_widths)
            ]
            actual_widths = self._widths(boundary_pairs) if boundary_pairs else []
            if actual_widths == expected_widths:
                return pieces
            splits = [
                split
                for split, expected, actual in zip(
                    splits, expected_widths, actual_widths
                )
                if expected == actual
            ]
        return [word]

    def _widths(self, words: list[str]) -> list[list[int]]:
        return [
            [self._width[token] for token in ids]
            for ids in self._merge(words).to_pylist()
        ]

    def _merge(self, words: list[str]) -> pa.ListArray:
        symbols = self._ids[np.frombuffer("".join(words).encode("utf-32-le"), "<u4")]
        word_ids = np.repeat(
            np.arange(len(words), dtype=np.int32), list(map(len, words))
        )
        ranks = np.full(len(symbols), _STALE, np.int32)
        finished = []
        while len(symbols):
            self._refresh(ranks, symbols, word_ids)
            starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
            min_ranks = np.minimum.reduceat(ranks, starts).repeat(
                np.diff(starts, append=len(ranks))
            )
            is_active = min_ranks != self._no_merge
            finished.append((word_ids[~is_active], symbols[~is_active]))
            positions = _drop_overlapping_positions(
                np.flatnonzero((ranks == min_ranks) & is_active)
            )
            symbols[positions] = self._merged[ranks[positions]]
            ranks[positions] = ranks[positions - 1] = _STALE
            is_active[positions + 1] = False
            symbols = symbols[is_active]
            word_ids = word_ids[is_active]
            ranks = ranks[is_active]
        word_ids, symbols = map(np.concatenate, zip(*finished))
        ordered_symbols = symbols[np.argsort(word_ids, kind="stable")].astype(np.int32)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(word_ids)), ordered_symbols
        )

    def _refresh(
        self, ranks: np.ndarray, symbols: np.ndarray, word_ids: np.ndarray
    ) -> None:
        """Update stale ranks in place. A pair's rank is stored at the index of its left symbol."""
        positions = np.flatnonzero(ranks[:-1] == _STALE)
        pair_ranks = self._pairs.get_indexer(
            symbols[positions] << 32 | symbols[positions + 1]
        )
        is_mergeable = (pair_ranks >= 0) & (
            word_ids[positions] == word_ids[positions + 1]
        )
        ranks[positions] = np.where(is_mergeable, pair_ranks, self._no_merge)
        ranks[-1] = self._no_merge


def _drop_overlapping_positions(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run (e.g. a repeated letter), from the left."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) % 2 == 0]


def _build_encoder(definition: str) -> TextEncoder:
    vocabulary = Vocabulary(definition)
    merger = ArrayMerger(vocabulary.symbols, vocabulary.merges)
    return TextEncoder(vocabulary, merger.surviving_symbols)
