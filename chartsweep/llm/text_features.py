"""Feature extraction for the quality model: metrics for labelling functions, and hashed features."""

from __future__ import annotations

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh32_intdigest

from chartsweep.llm.tasks import lengths_to_offsets, make_struct_array, get_utf8_buffers

FEATURE_BITS = 16
FEATURES_SCHEMA = "array<struct<feature: int, value: float>>"
METRICS_SCHEMA = (
    "words long, plain double, letterless double, decorated double, capitals double, "
    "function_words double, non_latin double, top_word double, repeated_pairs double, "
    "echoes double, size long, entropy double, letter_entropy double, consonant_runs double"
)

_PUNCTUATION = ".,;:!?\"'()[]«»“”„‘’¿¡…-–—"
PUNCTUATION_CHARS = _PUNCTUATION + string.punctuation
_FIRST_NON_LATIN_CHAR = "\u0370"

# The most common function words in English, German, French and Spanish.
FUNCTION_WORDS = tuple("""
    the of and to a in is that it for was on with as be by at this are from have not or but
    der die das und den von zu mit sich des auf für ist im dem nicht ein eine als auch
    le la les de et un une du en est que qui dans pour par au sur pas ne il
    el los las y del se por con no su para es al lo como más
    """.split())

# Character class of each byte. Non-ASCII characters are classified by their leading UTF-8 byte, and
# accented Latin letters are treated as vowels.
_AUDIBLE = 6
_BLANK, _VOWEL, _CONSONANT, _DIGIT, _MARK, _FOREIGN, _SILENT = range(_AUDIBLE + 1)
_BYTE_CLASSES = np.repeat(
    np.uint8([_MARK, _SILENT, _VOWEL, _FOREIGN]), [0x80, 0x40, 0x0D, 0x33]
)
_BYTE_CLASSES[list(string.whitespace.encode())] = _BLANK
_BYTE_CLASSES[list(string.digits.encode())] = _DIGIT
_BYTE_CLASSES[list(string.ascii_letters.encode())] = _CONSONANT
_BYTE_CLASSES[list(b"aeiouyAEIOUY")] = _VOWEL


class WordBatch:
    """A batch of texts split into words. Word-level properties are computed once per unique word."""

    def __init__(self, texts: pa.StringArray):
        self._texts = texts
        word_lists = pc.ascii_split_whitespace(texts)
        encoded_words = word_lists.flatten().dictionary_encode()
        self._distinct = encoded_words.dictionary
        codes = encoded_words.indices.to_numpy()
        is_nonempty = pc.binary_length(self._distinct).to_numpy()[codes] > 0
        self._codes = codes[is_nonempty].astype(np.int64)
        self._owners = np.repeat(
            np.arange(len(texts)), word_lists.value_lengths().to_numpy()
        )[is_nonempty]
        self._counts = np.bincount(self._owners, minlength=len(texts))
        self._cores = pc.utf8_trim(self._distinct, PUNCTUATION_CHARS)

    def measures(self) -> pa.StructArray:
        """Return each text's word count and the fraction of its words in each category.

        A ``plain`` word is alphabetic with at most one surrounding punctuation mark. A
        ``decorated`` word has at least three marks or ends in a doubled one. ``repeated_pairs``
        covers words that complete a bigram seen earlier in the text, and ``echoes`` covers words
        that match one of the previous three.

        ``size`` is the total byte length of the words. ``entropy`` is computed over the text's
        bytes and ``letter_entropy`` over its letters A-Z, ignoring case; both are in bits.
        ``consonant_runs`` is the fraction of Latin letter trigrams that contain no vowel.
        """
        is_alpha = _values(pc.utf8_is_alpha(self._cores))
        is_function_word = pc.is_in(
            pc.utf8_lower(self._cores), pa.array(FUNCTION_WORDS)
        )
        first_chars = pc.utf8_slice_codeunits(self._cores, 0, 1)
        is_non_latin = pc.greater_equal(first_chars, _FIRST_NON_LATIN_CHAR)
        word_masks = {
            "plain": is_alpha & (self._marks <= 1),
            "letterless": _values(pc.binary_length(self._cores)) == 0,
            "decorated": (self._marks >= 3) | (self._marks >= 2) & self._ends_doubled,
            "capitals": _values(pc.utf8_is_upper(self._cores)),
            "function_words": _values(is_function_word),
            "non_latin": _values(pc.and_(pc.utf8_is_alpha(first_chars), is_non_latin)),
        }
        keys, term_counts = np.unique(
            self._owners << 32 | self._codes, return_counts=True
        )
        top_word_counts = np.zeros(len(self._counts), np.int64)
        np.maximum.at(top_word_counts, keys >> 32, term_counts)
        return make_struct_array(
            words=self._counts,
            **{
                name: self._share(self._owners[mask[self._codes]])
                for name, mask in word_masks.items()
            },
            top_word=top_word_counts / np.maximum(self._counts, 1),
            repeated_pairs=self._share(self._repeated_pair_owners),
            echoes=self._share(self._owners[self._echo_distances > 0]),
            **self._spelling,
        )

    def features(self) -> pa.ListArray:
        """Return each text's hashed features, weighted by the square root of relative frequency.

        Word features are the word itself, its shape, the distance to a recent occurrence and bigram
        repetition. Character features are character-class trigrams. Texts with at least one word
        also get bucketed features for size, mean word length and both entropies.
        """
        word_bytes = self._distinct.view(pa.binary()).to_pylist()
        word_hashes = np.fromiter(
            map(xxh32_intdigest, word_bytes), np.int64, len(word_bytes)
        )
        repeat_text_ids = self._repeated_pair_owners
        word_features = [
            (self._owners, word_hashes[self._codes]),
            (self._owners, self._shapes[self._codes]),
            (self._owners, self._echo_distances),
            (
                repeat_text_ids,
                (10 * self._share(repeat_text_ids)).astype(np.int64)[repeat_text_ids],
            ),
        ]
        feature_groups = [
            (text_ids, values, 1 / self._counts[text_ids])
            for text_ids, values in word_features
        ]
        trigram_counts = (
            self._sound_triples.reshape(len(self._counts), -1)
            * (self._counts > 0)[:, None]
        )
        text_ids, trigram_ids = np.nonzero(trigram_counts)
        feature_groups.append(
            (
                text_ids,
                trigram_ids,
                trigram_counts[text_ids, trigram_ids]
                / trigram_counts.sum(axis=1)[text_ids],
            )
        )
        text_ids = np.flatnonzero(self._counts)
        size, entropy, letter_entropy, _ = (
            metric[text_ids] for metric in self._spelling.values()
        )
        scaled_metrics = (
            np.log2(size),
            np.log2(size / self._counts[text_ids]),
            entropy,
            2 * letter_entropy,
        )
        feature_groups += [
            (text_ids, np.int64(metric + 1e-9), np.ones(len(metric)))
            for metric in scaled_metrics
        ]
        keys = [
            text_ids << FEATURE_BITS
            | _multiplicative_hash(values << 4 | group_id, FEATURE_BITS)
            for group_id, (text_ids, values, _) in enumerate(feature_groups)
        ]
        keys, inverse_indices = np.unique(np.concatenate(keys), return_inverse=True)
        weights = np.bincount(
            inverse_indices, np.concatenate([weights for *_, weights in feature_groups])
        )
        text_ids = keys >> FEATURE_BITS
        entries = make_struct_array(
            feature=(keys % 2**FEATURE_BITS).astype(np.int32),
            value=np.sqrt(weights).astype(np.float32),
        )
        offsets = lengths_to_offsets(np.bincount(text_ids, minlength=len(self._counts)))
        return pa.ListArray.from_arrays(offsets, entries)

    def _share(self, text_ids: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, minlength=len(self._counts)) / np.maximum(
            self._counts, 1
        )

    @cached_property
    def _spelling(self) -> dict[str, np.ndarray]:
        data, offsets = get_utf8_buffers(self._texts)
        byte_counts = _count_symbols(data, np.diff(offsets), 256)
        letter_counts = (
            byte_counts[:, ord("A") : ord("Z") + 1]
            + byte_counts[:, ord("a") : ord("z") + 1]
        )
        latin_classes = slice(_VOWEL, _CONSONANT + 1)
        latin_trigram_counts = self._sound_triples[
            :, latin_classes, latin_classes, latin_classes
        ]
        return {
            "size": byte_counts @ (_BYTE_CLASSES != _BLANK),
            "entropy": _entropy(byte_counts),
            "letter_entropy": _entropy(letter_counts),
            "consonant_runs": latin_trigram_counts[:, 1, 1, 1]
            / np.maximum(latin_trigram_counts.sum(axis=(1, 2, 3)), 1),
        }

    @cached_property
    def _sound_triples(self) -> np.ndarray:
        """Character-class trigram counts per text, after left-padding each with two spaces."""
        char_classes = _BYTE_CLASSES[
            get_utf8_buffers(pc.binary_join_element_wise("  ", self._texts, ""))[0]
        ]
        char_classes = char_classes[char_classes != _SILENT]
        lengths = _values(pc.utf8_length(self._texts))
        trigrams = (
            char_classes[:-2] * _AUDIBLE + char_classes[1:-1]
        ) * _AUDIBLE + char_classes[2:]
        text_ends = np.cumsum(lengths + 2)[:-1]
        within_text_trigrams = np.delete(
            trigrams, np.concatenate([text_ends - 2, text_ends - 1])
        )
        return _count_symbols(within_text_trigrams, lengths, _AUDIBLE**3).reshape(
            -1, *[_AUDIBLE] * 3
        )

    @cached_property
    def _marks(self) -> np.ndarray:
        return _values(pc.utf8_length(self._distinct)) - _values(
            pc.utf8_length(self._cores)
        )

    @cached_property
    def _ends_doubled(self) -> np.ndarray:
        data, offsets = get_utf8_buffers(self._distinct)
        last_positions = offsets[1:] - 1
        padded = np.append(data, [0, 0])
        return (np.diff(offsets) > 1) & (
            padded[last_positions] == padded[last_positions - 1]
        )

    @cached_property
    def _shapes(self) -> np.ndarray:
        """Bit-packed word shapes encoding case, character types and surrounding punctuation."""
        predicates = (
            pc.utf8_is_alpha,
            pc.utf8_is_upper,
            pc.utf8_is_title,
            pc.utf8_is_alnum,
        )
        shapes = np.minimum(self._marks, 3).astype(np.int64) << 1 | self._ends_doubled
        for predicate in predicates:
            shapes = shapes << 1 | _values(predicate(self._cores))
        return shapes << 1 | (_values(pc.binary_length(self._cores)) == 0)

    @cached_property
    def _echo_distances(self) -> np.ndarray:
        """Distance to each word's previous occurrence, or 0 if there is none within three words."""
        keys = self._owners << 32 | self._codes
        distances = np.zeros(len(self._codes), np.int64)
        for distance in (3, 2, 1):
            distances[distance:][keys[distance:] == keys[:-distance]] = distance
        return distances

    @cached_property
    def _repeated_pair_owners(self) -> np.ndarray:
        """The text index of each word bigram that already occurred earlier in the same text."""
        bigram_hashes = _multiplicative_hash(
            self._codes[:-1] << 32 | self._codes[1:], 40
        )
        keys = np.sort(
            (self._owners[1:] << 40 | bigram_hashes)[
                self._owners[1:] == self._owners[:-1]
            ]
        )
        return keys[1:][keys[1:] == keys[:-1]] >> 40


def _values(array: pa.Array) -> np.ndarray:
    return array.to_numpy(zero_copy_only=False)


def _count_symbols(
    symbols: np.ndarray, lengths: np.ndarray, alphabet_size: int
) -> np.ndarray:
    """Count the occurrences of each symbol in consecutive segments of the given ``lengths``."""
    flat_indices = np.repeat(np.arange(len(lengths)) * alphabet_size, lengths) + symbols
    return np.bincount(flat_indices, minlength=len(lengths) * alphabet_size).reshape(
        -1, alphabet_size
    )


def _entropy(counts: np.ndarray) -> np.ndarray:
    rows, columns = np.nonzero(counts)
    probabilities = counts[rows, columns] / counts.sum(axis=1)[rows]
    return np.bincount(
        rows, probabilities * np.log2(1 / probabilities), len(counts)
    ).astype(float)


def _multiplicative_hash(values: np.ndarray, num_bits: int) -> np.ndarray:
    """Apply two rounds of Fibonacci hashing so that every input bit affects the result."""
    golden_ratio = np.uint64(0x9E3779B97F4A7C15)
    product = (values.view(np.uint64) + 1) * golden_ratio
    return ((product ^ product >> 32) * golden_ratio >> 64 - num_bits).view(np.int64)
