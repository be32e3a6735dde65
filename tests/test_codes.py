"""Tests for code-set maintenance. All notices and description files, valid or not, are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta
from itertools import product

import pytest

from chartsweep.codes import changes, claims, descriptions, lookup, notices
from chartsweep.codes.lookup import CODE_COLUMN
from chartsweep.codes.release import Lookup, ReleaseOutOfStep, release_codes
from chartsweep.codes.suggestions import suggest_codes
from chartsweep.operators.asof import join_nearest
from chartsweep.operators.joins import distinct_keys
from chartsweep.sources import text_files
from tests.support import to_multiset, create_df

START, APRIL = date(2022, 1, 21), date(2022, 4, 1)
ANNOUNCED_SCHEMA = f"{CODE_COLUMN} string, description string"

NOTICE = (
    "These take effect April 1, 2022.\r\n"
    "Z28.310\xa0\xa0\xa0 Unvaccinated for COVID-19\r\n"
    "Z28.311\xa0\xa0\xa0 Partially vaccinated for COVID-19\r\n"
    "Z28.39\xa0\xa0\xa0\xa0\xa0Other underimmunization status\r\n"
    "Z28.4: not a code line\r\n"
    "A00 Known already"
)


def code_row(code, description=None, start=None, end=None, invalid=0, cc_type=0):
    return code, description, description, 0, cc_type, start, end, invalid


@pytest.fixture
def text_file(tmp_path):
    def write(name, text):
        (tmp_path / name).write_bytes(text.encode())
        return str(tmp_path / name)

    return write


def test_active_codes_differ_from_codes_valid_asof_date(spark):
    past, future = date(2020, 1, 1), date(2099, 1, 1)
    rows = [
        code_row("T01", start=APRIL),
        code_row("T02", start=future),
        code_row("T03", start=past, end=future),
        code_row("T04", start=past, end=APRIL),
        code_row("T05", start=past, invalid=1),
        code_row("T06", start=past, invalid=None),
    ]
    codes = create_df(spark, "diagnosis_codes", rows)
    facts = create_df(
        spark, f"{CODE_COLUMN} string, day date", [(row[0], APRIL) for row in rows]
    )
    valid_df = claims.validate_codes_asof(facts, codes, "day").filter(
        "verdict = 'valid'"
    )
    assert to_multiset(lookup.filter_active_codes(codes), CODE_COLUMN) == Counter(
        ["T01", "T02"]
    )
    assert to_multiset(valid_df, CODE_COLUMN) == Counter(["T01", "T03"])


@pytest.mark.parametrize(
    "periods", [12, 400], ids=["short histories", "long histories"]
)
def test_lookups_by_date_match_brute_force(spark, periods):
    rng = random.Random(periods)
    days = [date(1969, 12, 1) + timedelta(days=offset) for offset in range(2 * periods)]
    version_starts = [
        (rng.choice("AB"), rng.choice("xyz"), rng.choice(days)) for _ in range(periods)
    ]
    rows = [
        (*row, row[2] + timedelta(days=rng.randint(-1, 9))) for row in version_starts
    ]
    codes = create_df(spark, "diagnosis_codes", [code_row(*row) for row in rows])
    facts = create_df(
        spark, f"{CODE_COLUMN} string, day date", list(product("AB", days)) * 2
    )
    expected_descriptions = Counter()
    expected_verdicts = Counter()
    expected_nearest = Counter()
    for code, day in product("AB", days):
        versions = [
            (start, text, end)
            for row_code, text, start, end in rows
            if row_code == code
        ]
        effective_versions = [
            (start, text) for start, text, end in versions if start <= day < end
        ]
        expected_descriptions[
            code, day, *max(effective_versions, default=(None, None))
        ] = 2
        expected_verdicts[
            code, day, "valid" if effective_versions else "not_in_effect"
        ] = 2
        expected_nearest[
            code, day, min((abs(start - day), start) for start, _, _ in versions)[1]
        ] = 2
    assert (
        to_multiset(claims.describe_codes_asof(facts, codes, "day"))
        == expected_descriptions
    )
    assert (
        to_multiset(claims.validate_codes_asof(facts, codes, "day"))
        == expected_verdicts
    )
    assert (
        to_multiset(
            join_nearest(
                facts,
                distinct_keys(codes, CODE_COLUMN, "start_date"),
                CODE_COLUMN,
                "day",
            )
        )
        == expected_nearest
    )


def test_export_uses_unicode_uppercase_and_no_quoting(spark):
    rows = [
        code_row("A00.1", 'ﬁß | "x"\r\n\r\ny ', APRIL),
        code_row("A00.1", "older", START),
    ]
    lines = descriptions.export_descriptions(create_df(spark, "diagnosis_codes", rows))
    assert to_multiset(lines) == Counter(['A00.1|FISS | "X" Y '])


def test_merge_quarantines_malformed_lines_and_is_idempotent(
    spark, tmp_path, text_file
):
    original_text = "A00|OLD\r\nno pipe\n|no code\n B00 | first\nB00|a|b\nC00|\n"
    paths = [text_file("codes.txt", original_text), text_file("empty.txt", "")]
    announced = create_df(spark, ANNOUNCED_SCHEMA, [("A00", "new")])
    merged = descriptions.merge_files(paths, announced, f"{tmp_path}/one")
    remerged = descriptions.merge_files([merged.path], announced, f"{tmp_path}/two")

    expected_lines = [("codes.txt", text) for text in ("A00|NEW", "B00|a|b", "C00|")]
    expected_lines.append(("empty.txt", "A00|NEW"))
    assert to_multiset(merged.read(), "file_name", "line_text") == Counter(
        expected_lines
    )
    assert to_multiset(merged.changes, "action") == Counter(["changed", "added"])
    rejected_df = text_files.read_lines(spark, [f"{tmp_path}/one/rejected"])
    assert to_multiset(rejected_df, "line_text") == Counter(["no pipe", "|no code"])
    assert (to_multiset(remerged.read()), remerged.changes.count()) == (
        to_multiset(merged.read()),
        0,
    )
    assert (tmp_path / "codes.txt").read_bytes() == original_text.encode()


@pytest.mark.parametrize(
    ("change", "actions"),
    [
        (changes.upsert_descriptions, {"updated": 2, "inserted": 1, "unchanged": 2}),
        (changes.revise_versions, {"closed": 2, "opened": 2, "unchanged": 2}),
    ],
)
def test_applying_notices_is_idempotent(spark, change, actions):
    rows = [
        code_row("A", "old"),
        code_row("A"),
        code_row("B", "same"),
        code_row("C", end=START),
    ]
    announced = create_df(
        spark, ANNOUNCED_SCHEMA, [("A", "new"), ("B", "same"), ("C", "back")]
    )
    first_run_df = change(create_df(spark, "diagnosis_codes", rows), announced, APRIL)
    second_run_df = change(first_run_df.drop("action"), announced, APRIL)
    assert to_multiset(first_run_df, "action") == actions
    assert to_multiset(
        second_run_df.filter("action = 'unchanged'").drop("action")
    ) == to_multiset(first_run_df.drop("action"))


@pytest.mark.parametrize(
    ("prose", "day"),
    [
        ("From April 1, 2022 or May 2, 2022", APRIL),
        ("From April 01, 2022", APRIL),
        ("From February 29, 2021 or May 2, 2022", None),
        ("From February 29, 1500", None),
        ("From April 31, 2022", None),
    ],
)
def test_effective_date_is_first_date_in_prose_or_null_if_invalid(spark, prose, day):
    texts = ["A00 Since March 3, 2003", prose, "Or June 6, 2006"]
    lines = create_df(
        spark,
        "code_file_lines",
        [(i, "notice", "f", text) for i, text in enumerate(texts)],
    )
    assert to_multiset(notices.extract_effective_dates(lines)) == Counter([("f", day)])


def test_suggestions_match_brute_force_edit_distance(spark):
    input_codes = [
        "".join(chars) for length in range(6) for chars in product("AB1", repeat=length)
    ]
    active_codes = random.Random(5).sample(input_codes, 40)

    def edit_distance(left, right):
        shorter, longer = sorted((left, right), key=len)
        if len(shorter) == len(longer):
            return sum(a != b for a, b in zip(left, right))
        return (
            1
            if any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))
            else 2
        )

    expected = Counter()
    for input_code in input_codes:
        min_distance = min(edit_distance(input_code, code) for code in active_codes)
        nearest = [
            code
            for code in active_codes
            if edit_distance(input_code, code) == min_distance
        ]
        suggestion = (
            (min(nearest), min_distance, len(nearest))
            if min_distance <= 1
            else (None, None, 0)
        )
        expected[f"{input_code.lower()}.", 1, *suggestion] += 1
    lines = create_df(
        spark,
        f"{CODE_COLUMN} string",
        [f"{input_code.lower()}." for input_code in input_codes],
    )
    codes = create_df(
        spark, "diagnosis_codes", [code_row(code) for code in active_codes * 2]
    )
    assert to_multiset(suggest_codes(lines, codes)) == expected
