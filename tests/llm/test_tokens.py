"""Tests for token encoding, counting and packing, using ``tokenizers`` as the reference."""

from __future__ import annotations

import json
import zlib
from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from chartsweep.llm import packing, stored_rows, token_counts, words
from chartsweep.llm.bpe import BacktrackingEncoder, decode_documents, encode_documents
from chartsweep.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, packed_sequences
from chartsweep.llm.token_counts import ArrayMerger, count_tokens
from chartsweep.llm.vocabulary import Vocabulary, get_tokenizer_path
from chartsweep.sources.scratch import pin
from tests.llm.corpora import EDGE_CASE_ROWS, documents, noting_shuffles, sample_rows
from tests.support import (
    NO_PARTITION_COALESCING,
    to_multiset,
    configured,
    create_df,
    get_physical_plan,
)

BOTH_TOKENIZERS = pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])

FRAGMENTS = [
    *(
        "a",
        "aa",
        "the",
        "Ing",
        "'s",
        "'LL",
        "'",
        "1",
        "٣",
        "!",
        "...",
        "</w>",
        "\0",
        "\x1c",
        "é",
    ),
    *(" ", " ", "  ", "\n", "\r\n", "\t", "\x85", "\xa0", " ", " ", "　", "’"),
    *("é", "́", "İ", "ΑΣ", "ß", "Ɤ", "౜", "中", "🙂", "ᄀ", "ᅡ"),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|endof"),
]


def tricky_rows():
    rng = Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(6000)]
    texts += [
        "a" * 5001,
        "ab" * 3000,
        "".join(rng.choices("etaoinshr", k=8000)),
        " " * 3000,
    ]
    return [*EDGE_CASE_ROWS, *enumerate(texts, start=100)]


def reference_token_ids(name, rows):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]


@BOTH_TOKENIZERS
def test_encoding_and_decoding_match_reference_tokenizer(spark, data_dir, name):
    rows = tricky_rows() + sample_rows(data_dir)
    path = get_tokenizer_path(name)
    tokenizer = Tokenizer.from_file(path)
    expected = Counter(
        (doc_id, tuple(ids), tokenizer.decode(ids, skip_special_tokens=False))
        for (doc_id, _), ids in zip(rows, reference_token_ids(name, rows))
    )
    encoded = encode_documents(documents(spark, rows), path, decode=True)
    assert to_multiset(encoded) == expected
    assert get_physical_plan(encoded).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(encoded)


def test_byte_level_encoding_round_trips(spark):
    path = get_tokenizer_path(BYTE_TOKENIZER)
    decoded = decode_documents(
        encode_documents(documents(spark, EDGE_CASE_ROWS), path), path
    )
    assert to_multiset(decoded) == Counter(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )


def test_decoding_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    rows = [(1, None), (2, []), (3, [64, None, -5, 999_999, 65]), (4, [127, 64])]
    encoded = create_df(spark, "doc_id long, ids array<int>", rows)
    decoded = decode_documents(encoded, get_tokenizer_path(BYTE_TOKENIZER))
    assert dict(decoded.collect()) == {1: "", 2: "", 3: "ab", 4: "�a"}


@BOTH_TOKENIZERS
def test_token_counts_match_reference_tokenizer(spark, data_dir, name):
    rows = tricky_rows() + sample_rows(data_dir)
    expected = Counter(
        (doc_id, len((text or "").encode()), len(ids), len(ids) > 7)
        for (doc_id, text), ids in zip(rows, reference_token_ids(name, rows))
    )
    counts = count_tokens(documents(spark, rows), get_tokenizer_path(name), limit=7)
    assert to_multiset(counts) == expected
    assert get_physical_plan(counts).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(counts)


def reference_bpe_merge(tokens, merges):
    ranks = {(left, right): rank for rank, (left, right, _) in enumerate(merges)}
    while candidates := [
        (ranks[pair], i) for i, pair in enumerate(pairwise(tokens)) if pair in ranks
    ]:
        rank, i = min(candidates)
        tokens[i : i + 2] = [merges[rank][2]]
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_both_encoders_match_reference_bpe_on_random_vocabularies(seed, monkeypatch):
    monkeypatch.setattr(token_counts, "_LONG", 2 + 3 * seed)
    rng = Random(seed)
    symbols = {"a": 0, "b": 1}
    merged_ids = {}
    while len(merged_ids) < 40:
        pair = tuple(int((2 + len(merged_ids)) * rng.random() ** 3) for _ in range(2))
        merged_ids.setdefault(pair, 2 + len(merged_ids))
    merges = [(*pair, merged_id) for pair, merged_id in merged_ids.items()]
    texts = ["".join(rng.choices("aab", k=rng.randint(1, 40))) for _ in range(200)]
    expected = [
        reference_bpe_merge([symbols[char] for char in text], merges) for text in texts
    ]
    assert (
        BacktrackingEncoder(symbols, merges).encode_all(texts).to_pylist() == expected
    )
    assert ArrayMerger(symbols, merges).surviving_symbols(texts).to_pylist() == expected


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(words, "_MEMO_STRINGS", 8)
    cache = words.EncodingCache(
        lambda misses: pa.array(
            [list(word.encode()) for word in misses], words.ID_LISTS
        )
    )
    rng = Random(0)
    for _ in range(30):
        texts = [" ".join(map(str, rng.sample(range(40), size))) for size in (0, 3, 9)]
        ids = cache.encode_lists(words.split_words(pa.array(texts)))
        assert ids.to_pylist() == [list(text.encode()) for text in texts]


@pytest.mark.parametrize(
    ("part", "setting", "value"),
    [("model", "dropout", 0.1), ("pre_tokenizer", "add_prefix_space", True)],
)
def test_rejects_unsupported_tokenizer_settings(part, setting, value):
    settings = json.loads(
        Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER)).to_str()
    )
    settings[part][setting] = value
    with pytest.raises(ValueError):
        Vocabulary(json.dumps(settings))


def expected_chunks(rows, max_length):
    for (doc_id, _), ids in zip(rows, reference_token_ids(BYTE_TOKENIZER, rows)):
        ids, start = np.array([*ids, 1], "<u4"), 0
        while start < len(ids):
            length = min(max_length, 1 << (len(ids) - start).bit_length() - 1)
            yield doc_id, start, length, len(ids), ids[start : start + length].tobytes()
            start += length


def test_documents_are_split_into_power_of_two_chunks(spark, tmp_path):
    rows = tricky_rows()
    packed = packing.pack_documents(
        documents(spark, rows), get_tokenizer_path(BYTE_TOKENIZER), 64
    )
    packing.write_buckets(packed, f"{tmp_path}/sequences")
    written_df = spark.read.parquet(f"{tmp_path}/sequences")
    actual = to_multiset(written_df, "doc_id", "start", "length", "doc_tokens", "ids")
    assert actual == Counter(expected_chunks(rows, 64))
    sequence_ids, buckets, lengths, offsets = zip(
        *sorted(
            to_multiset(
                written_df, "sequence_id", "bucket", "length", "offset"
            ).elements()
        )
    )
    assert sequence_ids == tuple(range(actual.total()))
    assert list(lengths) == [2**bucket for bucket in sorted(buckets)] and set(
        offsets
    ) == {0}


def test_sequence_ids_are_independent_of_row_order_and_partitioning(spark, data_dir):
    rows = sample_rows(data_dir)
    report = packed_sequences(spark, str(data_dir / "sf0.001"))
    expected = Counter(
        (*rest, zlib.crc32(ids)) for *rest, ids in expected_chunks(rows, 2048)
    )
    assert (
        to_multiset(report, "doc_id", "start", "length", "doc_tokens", "ids_crc32")
        == expected
    )
    with configured(spark, NO_PARTITION_COALESCING):
        chunks = packing.decompose_documents(
            documents(spark, rows[::-1]), get_tokenizer_path(BYTE_TOKENIZER)
        )
        reordered_df = packing.bucket_chunks(chunks)
    id_columns = ("doc_id", "start", "sequence_id")
    assert to_multiset(reordered_df, *id_columns) == to_multiset(report, *id_columns)


@pytest.mark.parametrize("allowance", [stored_rows.BROADCAST_BYTES, 2000])
def test_assigns_sequence_ids_without_shuffling_tokens(spark, monkeypatch, allowance):
    monkeypatch.setattr(stored_rows, "BROADCAST_BYTES", allowance)
    chunks = spark.range(0, 150_000, numPartitions=3).selectExpr(
        "id AS doc_id",
        "0 AS start",
        "shiftleft(1, int(id % 5)) AS length",
        "string(id) AS ids",
    )
    with noting_shuffles() as shuffled:
        bucketed_df = pin(packing.bucket_without_shuffle(chunks))
    assert "bucket" in shuffled and "ids" not in shuffled
    has_expected_ids = (
        "sequence_id = doc_id % 5 * 30000 + doc_id div 5 AND ids = string(doc_id)"
    )
    assert to_multiset(bucketed_df.selectExpr(has_expected_ids)) == {True: 150_000}


def test_narrow_dtype_preserves_token_ids_and_checksum(spark):
    rows = tricky_rows()
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER)
    chunks = packing.decompose_documents(
        documents(spark, rows), tokenizer_path, id_type=packing.NARROW_IDS
    )
    assert to_multiset(chunks) == Counter(
        (*rest, zlib.crc32(ids), np.frombuffer(ids, "<u4").astype("<u2").tobytes())
        for *rest, ids in expected_chunks(rows, 2048)
    )


def test_rejects_dtype_too_small_for_token_ids(spark):
    for settings in (
        {"id_type": "<i2"},
        {"id_type": packing.NARROW_IDS, "end_id": 2**16},
    ):
        with pytest.raises(ValueError, match="fit"):
            packing.decompose_documents(
                documents(spark, []), get_tokenizer_path(BYTE_TOKENIZER), **settings
            )


def test_max_length_must_be_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        packing.decompose_documents(
            documents(spark, []), get_tokenizer_path(BYTE_TOKENIZER), 1000
        )
