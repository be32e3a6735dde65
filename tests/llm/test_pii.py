"""All names, addresses, numbers and credentials in these tests are synthetic."""

from __future__ import annotations

import inspect
import re
import time
from collections import Counter
from importlib import import_module
from pydoc_data.topics import topics
from random import Random

import pyarrow as pa
import pytest

from chartsweep.llm.pii import default_span_model, detect_pii, fit_span_model, redact
from chartsweep.llm.pii_examples import generate_synthetic_examples
from chartsweep.llm.pii_rules import BASE_KINDS, find_base_spans
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sample_rows
from tests.support import to_multiset


@pytest.fixture(scope="module")
def model(spark):
    return default_span_model(spark)


def is_luhn_valid(digits):
    doubled = "".join(str(2 * int(digit)) for digit in digits[-2::-2])
    return sum(map(int, digits[::-2] + doubled)) % 10 == 0


def reference_pii_search(text):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+){3}",
        "card": r"[0-9]([ -]?[0-9])+",
        "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }
    for kind, pattern in patterns.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (
                    kind == "card" and 13 <= len(digits) <= 19 and is_luhn_valid(digits)
                )
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


def test_base_spans_match_reference_search():
    rng, kind_counts = Random(0), Counter()
    fragments = [
        *"@@...+- ()%é٣a",
        "b.c",
        *"07",
        "1.2.",
        "255",
        "256",
        "0099",
        "4111 1111",
        "+4",
    ]
    for _ in range(30_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(25)))
        actual = list(find_base_spans(text))
        assert actual == list(reference_pii_search(text)), text
        kind_counts.update(kind for kind, _, _ in actual)
    assert all(kind_counts[kind] > 20 for kind in BASE_KINDS)


def test_precision_recall_and_calibration_on_held_out_examples(spark, model):
    examples = generate_synthetic_examples(spark, 3000, seed=99).collect()
    predictions = model.spans(pa.array([row.text for row in examples]))
    ground_truth = {
        (i, *span)
        for i, row in enumerate(examples)
        for span in row.spans
        if not any(
            start <= span.start and span.end <= end
            for _, start, end in find_base_spans(row.text)
        )
    }
    probabilities = {
        (i, kind, start, end): probability
        for i, spans in enumerate(predictions)
        for kind, start, end, probability in spans
        if kind not in BASE_KINDS
    }
    true_positives = len(ground_truth & probabilities.keys())
    assert true_positives >= 0.97 * len(probabilities) and true_positives >= 0.95 * len(
        ground_truth
    )
    assert abs(sum(probabilities.values()) - true_positives) < 0.02 * true_positives


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("You can reach the office on (212) 555-0147 after nine.", "telephone"),
        ("Her phone: 2125550147", "telephone"),
        ("Your order 2125550147 has been shipped.", None),
        ("The form lists 078-05-1120 under her name.", "ssn"),
        ("He was born on 1984-03-17 in a small town.", "birthdate"),
        ("She was born on March 3, 1984 in a small town.", "birthdate"),
        ("Er wurde geboren am 17. März 1979 in Ulm.", "birthdate"),
        ("The bridge opened on March 3, 1984 to traffic.", None),
        ("The meeting moved to 1984-03-17 at short notice.", None),
        ("Pay into DE89 3704 0044 0532 0130 00 by Friday.", "iban"),
        ("Write to jane.doe [at] example [dot] org please.", "mailbox"),
        ('api_key = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"', "secret"),
        ("Fixed in commit 9f86d081884c7d659a2feaa0c55ad015a3bf4f1b yesterday.", None),
        (
            "The war of 1914-1918 cost 1 200 000 lives. Note: nothing else at 10:30:00.",
            None,
        ),
    ],
)
def test_context_disambiguates_identical_formats(model, text, expected):
    (spans,) = model.spans(pa.array([text]))
    assert [kind for kind, *_ in spans] == ([expected] if expected else [])


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Seen today by Prof. Dr. Anna van der Berg.", {"name": "Anna van der Berg"}),
        ("Hello, my name is Sean O'Neil and I write poems.", {"name": "Sean O'Neil"}),
        ("Veuillez appeler Mme Éloïse Lefèvre demain.", {"name": "Éloïse Lefèvre"}),
        (
            "Patient: Jo Q. Doe, 12B Elm Street",
            {"name": "Jo Q. Doe", "street": "12B Elm Street"},
        ),
        ("Sie wohnt in der Lindenstraße 14 am Fluss.", {"street": "Lindenstraße 14"}),
        (
            "Il habite au 8 rue de la Source depuis mai.",
            {"street": "8 rue de la Source"},
        ),
        ("Vive en la Calle del Olmo, 27 desde mayo.", {"street": "Calle del Olmo, 27"}),
        ("Dear Customer, the product name is Garden Helper.", {}),
        ("Nobody knew the name. The rest took 5 ms. Then it ended.", {}),
    ],
)
def test_detects_street_addresses_and_names_with_context_cues(model, text, expected):
    (spans,) = model.spans(pa.array([text]))
    assert {kind: text[start:end] for kind, start, end, _ in spans} == expected


INJECTED_PII = [
    ("birthdate", "Our tester, born on {}, agreed.", "September 21, 1968"),
    ("birthdate", "Date of birth: {}", "04/11/1990"),
    ("telephone", "If it breaks, call {} and ask.", "(415) 555-0188"),
    ("ssn", "His number {} was on the form.", "219-09-9999"),
    ("iban", "Refunds go to {} within days.", "GB82 WEST 1234 5698 7654 32"),
    ("mailbox", "Patches to {} are welcome.", "kim at example dot net"),
    ("secret", 'DB_PASSWORD = "{}"', "Tr0ub4dor&3"),
    ("secret", "export API_TOKEN={}", "xq7Lm2Vb9Rt4Kc8Zp1Ws6Hn3"),
    ("device", "The laptop {} joined the network.", "3c:22:fb:91:0e:7d"),
    ("name", "Reported by Dr. {} last week.", "Miriam Okafor"),
    ("street", "Send it to {} by post.", "482 Maple Avenue"),
]


def test_precision_and_recall_on_pii_injected_into_real_prose_and_code(model):
    modules = (
        "argparse",
        "configparser",
        "dataclasses",
        "inspect",
        "logging",
        "netrc",
        "tokenize",
    )
    texts = [
        *topics.values(),
        *(inspect.getsource(import_module(name)) for name in modules),
    ]
    ground_truth = set()
    for i, text in enumerate(texts):
        kind, template, value = INJECTED_PII[i % len(INJECTED_PII)]
        offset = text.find("\n", len(text) // 2) + 1
        texts[i] = f"{text[:offset]}{template.format(value)}\n{text[offset:]}"
        ground_truth.add((i, kind, value))
    predictions = [
        (i, kind, texts[i][start:end])
        for i, spans in enumerate(model.spans(pa.array(texts)))
        for kind, start, end, _ in spans
        if kind not in BASE_KINDS
    ]
    true_positives = len(ground_truth.intersection(predictions))
    assert true_positives >= 0.95 * len(predictions) and true_positives >= 0.95 * len(
        ground_truth
    ), ground_truth ^ set(predictions)


def test_detects_adjacent_numbers_missed_by_base_rules(model):
    text = "Noted down +1 (202) 555-0143 4111111111111111 and left."
    assert not list(find_base_spans(text))
    (spans,) = model.spans(pa.array([text]))
    actual = [(kind, text[start:end]) for kind, start, end, _ in spans]
    assert actual == [
        ("telephone", "+1 (202) 555-0143"),
        ("payment", "4111111111111111"),
    ]


def test_no_false_positives_in_prose(model, data_dir):
    texts = [text for _, text in sample_rows(data_dir, "sf0.01")]
    for text, spans in zip(texts, model.spans(pa.array(texts))):
        base_spans = list(reference_pii_search(text))
        tokens = re.finditer(r'(?i)token = "(\w+)"', text)
        cards_missed_by_rules = [
            ("payment", *card.span())
            for card in re.finditer(r"[0-9]{16}", text)
            if is_luhn_valid(card[0])
            and not any(
                start <= card.start() and card.end() <= end
                for _, start, end in base_spans
            )
        ]
        secrets = [("secret", *token.span(1)) for token in tokens]
        assert [
            span[:3] for span in spans
        ] == base_spans + cards_missed_by_rules + secrets


def test_long_repetitive_inputs_take_linear_time(model):
    fragments = [
        "a",
        "1",
        "1.",
        "a@",
        "+1 ",
        "a.",
        "=",
        "1:",
        "a at ",
        "a-",
        "Dr. ",
        "Ab",
        "1 Ab ",
    ]
    texts = pa.array(
        [fragment * (100_000 // len(fragment)) + " @ 1 :" for fragment in fragments]
    )
    start_time = time.process_time()
    model.spans(texts)
    assert time.process_time() - start_time < 30


def test_redaction_changes_only_pii_spans(spark, model):
    pii_row = (
        9,
        "🙂 ann@example.org, +1 202 555 0143 and 10.0.0.1@example.org; 999.1.1.1",
    )
    df = documents(spark, [*EDGE_CASE_ROWS, pii_row, pii_row])
    redacted_row = (9, "🙂 [EMAIL], [PHONE] and [EMAIL]; 999.1.1.1")
    assert to_multiset(redact(df, model)) == to_multiset(
        documents(spark, [*EDGE_CASE_ROWS, redacted_row, redacted_row])
    )
    detections_df = detect_pii(df, model)
    assert to_multiset(detections_df, "doc_id", "spans.start") == Counter(
        [*((doc_id, ()) for doc_id, _ in EDGE_CASE_ROWS), *[(9, (2, 39, 39, 19))] * 2]
    )


def test_fit_requires_candidate_spans(spark):
    with pytest.raises(ValueError, match="too few"):
        fit_span_model(generate_synthetic_examples(spark, 0))
