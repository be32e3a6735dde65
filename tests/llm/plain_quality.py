"""Pure-Python reference implementations of the labeling functions, label model and scorer."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import pairwise

from xxhash import xxh32_intdigest

from chartsweep.llm.text_features import FUNCTION_WORDS, PUNCTUATION_CHARS


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text)


def count_edge_punctuation(word):
    return len(word) - len(word.strip(PUNCTUATION_CHARS))


def ends_with_repeated_byte(word):
    return word.encode()[-1:] == word.encode()[-2:-1]


def echoes(words):
    return [
        next((lag for lag in (1, 2, 3) if lag <= i and words[i - lag] == word), 0)
        for i, word in enumerate(words)
    ]


def repeated_pairs(words):
    return len(words) - 1 - len(set(pairwise(words)))


def compute_entropies(text):
    for symbols in (text.encode(), re.sub(rb"[^a-z]", b"", text.encode().lower())):
        probabilities = [count / len(symbols) for count in Counter(symbols).values()]
        yield -sum(p * math.log2(p) for p in probabilities)


def count_phonetic_trigrams(text):
    patterns = (
        r"[ \t-\r]",
        "[aeiouyAEIOUY\x80-̿]",
        "[a-zA-Z]",
        "[0-9]",
        "[\0-\x7f]",
        "(?s).",
    )
    char_classes = {
        char: [bool(re.match(pattern, char)) for pattern in patterns].index(1)
        for char in set(text)
    }
    encoded = "00" + "".join(str(char_classes[char]) for char in text)
    return Counter(encoded[i : i + 3] for i in range(len(text)))


def votes(text):
    words = split_words(text)
    if not words:
        return (0,) * 12

    def word_ratio(predicate):
        return sum(
            bool(predicate(word, word.strip(PUNCTUATION_CHARS))) for word in words
        ) / len(words)

    num_words, num_bytes, (byte_entropy, letter_entropy) = (
        len(words),
        len("".join(words).encode()),
        compute_entropies(text),
    )
    is_latin = (
        word_ratio(lambda _, stripped: stripped[:1].isalpha() and stripped >= "Ͱ") < 0.3
    )
    letter_trigrams = {
        key: count
        for key, count in count_phonetic_trigrams(text).items()
        if set(key) <= set("12")
    }
    alpha_ratio = word_ratio(
        lambda word, stripped: stripped.isalpha() and count_edge_punctuation(word) < 2
    )
    punctuated_ratio = word_ratio(
        lambda word, _: count_edge_punctuation(word)
        >= 3 - ends_with_repeated_byte(word)
    )
    rules = [
        (num_words >= 3 and is_latin, alpha_ratio < 0.7),
        (num_words >= 3, word_ratio(lambda _, stripped: not stripped) > 0.2),
        (num_words >= 2, punctuated_ratio > 0.25),
        (num_words >= 5, word_ratio(lambda _, stripped: stripped.isupper()) > 0.5),
        (
            num_words >= 30 and is_latin,
            word_ratio(lambda _, stripped: stripped.lower() in FUNCTION_WORDS) < 0.04,
        ),
        (num_words >= 25, max(Counter(words).values()) / num_words > 0.25),
        (num_words >= 12, repeated_pairs(words) / num_words > 0.7),
        (num_words >= 8, sum(map(bool, echoes(words))) / num_words > 0.35),
        (True, num_bytes < 4),
        (is_latin, num_bytes > 40 * num_words and byte_entropy < 5),
        (num_bytes >= 12, byte_entropy < 2 or letter_entropy > 4.5),
        (
            num_bytes >= 60 and is_latin,
            letter_trigrams.get("222", 0) > 0.4 * sum(letter_trigrams.values()),
        ),
    ]
    return tuple((-1 if rejects else 1) if applies else 0 for applies, rejects in rules)


def estimate_label_model(vote_vectors):
    """Estimate P(good) and each labeling function's accuracy on good and bad texts using EM."""

    def accuracy(weights, lf_index, label, prior):
        weighted_votes = [
            (vector[lf_index], weight)
            for vector, weight in weights.items()
            if vector[lf_index]
        ]
        correct_weight = sum(weight for vote, weight in weighted_votes if vote == label)
        return (correct_weight + 20 * prior) / (
            sum(weight for _, weight in weighted_votes) + 20
        )

    def likelihood(vector, accuracies, label):
        non_abstains = ((vote, p) for vote, p in zip(vector, accuracies) if vote)
        return math.prod(p if vote == label else 1 - p for vote, p in non_abstains)

    good_weights, bad_weights = Counter(), Counter()
    for _ in range(500):
        good_prior = (good_weights.total() + 20 * 0.8) / (
            good_weights.total() + bad_weights.total() + 20
        )
        good_accuracies = [
            accuracy(good_weights, lf_index, 1, 0.99) for lf_index in range(12)
        ]
        bad_accuracies = [
            accuracy(bad_weights, lf_index, -1, 0.4) for lf_index in range(12)
        ]
        for vector, count in Counter(vote_vectors).items():
            joint_good = good_prior * likelihood(vector, good_accuracies, 1)
            joint_bad = (1 - good_prior) * likelihood(vector, bad_accuracies, -1)
            good_weights[vector] = count * joint_good / (joint_good + joint_bad)
            bad_weights[vector] = count - good_weights[vector]
    return good_prior, good_accuracies, bad_accuracies


def score(text, weights):
    words, features = split_words(text), Counter()
    if not words:
        return 0

    def add_feature(family, value, frequency):
        hashed = ((value << 4 | family) + 1) * 0x9E3779B97F4A7C15 % 2**64
        features[
            (hashed ^ hashed >> 32) * 0x9E3779B97F4A7C15 % 2**64 >> 48
        ] += frequency

    for word, repeat_distance in zip(words, echoes(words)):
        stripped = word.strip(PUNCTUATION_CHARS)
        flags = (
            ends_with_repeated_byte(word),
            stripped.isalpha(),
            stripped.isupper(),
            stripped.istitle(),
            stripped.isalnum(),
        )
        shape = f"{min(count_edge_punctuation(word), 3):b}" + "".join(
            f"{bit:d}" for bit in (*flags, not stripped)
        )
        for family, value in enumerate(
            [xxh32_intdigest(word.encode()), int(shape, 2), repeat_distance]
        ):
            add_feature(family, value, 1 / len(words))
    repeat_ratio = repeated_pairs(words) / len(words)
    num_bytes = len("".join(words).encode())
    add_feature(3, int(10 * repeat_ratio), repeat_ratio)
    for trigram, count in count_phonetic_trigrams(text).items():
        add_feature(4, int(trigram, 6), count / len(text))
    byte_entropy, letter_entropy = compute_entropies(text)
    text_stats = (
        math.log2(num_bytes),
        math.log2(num_bytes / len(words)),
        byte_entropy,
        2 * letter_entropy,
    )
    for family, value in enumerate(text_stats, start=5):
        add_feature(family, int(value + 1e-9), 1)
    logit = weights[-1] + sum(
        weights[index] * math.sqrt(frequency) for index, frequency in features.items()
    )
    return 1 / (1 + math.exp(-logit))
