"""Small test databases. All rows and texts, including the malformed ones, are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

LOWEST, HIGHEST = -(2**63), 2**63 - 1

FIXED_TIMESTAMP = datetime(2021, 6, 1, 12)

# Five documents, with one row for each case that a purge of documents 2 and 3 must distinguish.
SMALL_TABLES = {
    "doc_master": [(1, 1), (2, 1, "set-a"), (3, None, "set-b"), (4, 1), (7, 1)],
    "doc_icd": [(100, 1), (101, 2), (102, 2), (103, 4), (104, 6), (105, None)],
    "doc_cpt": [(10, 1), (20, 2), (30, 3), (60, 6)],
    "doc_code_map": [
        (10, 101),
        (20, 101),
        (20, 101),
        (30, 100),
        (99, 102),
        (None, 101),
        (60, 104),
    ],
    "doc_gsp": [
        (1, 2, None),
        (1, 2, 1, None, FIXED_TIMESTAMP),
        (2, 4, 2),
        (3, 7, 4),
        (3, 7, 2, None, FIXED_TIMESTAMP),
        (4, 2, 3),
        (5, 3, 3, None, FIXED_TIMESTAMP),
    ],
    "audit_result": [(2, 50), (3, 51), (4, 51)],
    "audit_batch": [(50, 9), (51, 9), (52, None)],
    "archive_log": [
        (2, FIXED_TIMESTAMP),
        (2, FIXED_TIMESTAMP, FIXED_TIMESTAMP),
        (4, FIXED_TIMESTAMP),
        (None, FIXED_TIMESTAMP),
    ],
}

# Includes times in New York's DST gap and overlap, and times before the Unix epoch.
_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 900_000),
    datetime(2019, 12, 31, 23, 59, 59, 999_999),
    datetime(2020, 2, 14, 23, 59, 59),
    datetime(2020, 2, 15),
    datetime(2021, 3, 14, 2, 30, 0, 100_000),
    datetime(2021, 11, 7, 1, 50),
    datetime(2022, 11, 5, 12, 4, 59),
]
_DATES = [
    date(1900, 1, 1),
    date(2019, 12, 31),
    date(2020, 1, 1),
    date(2021, 4, 1),
    date(2022, 1, 21),
    date(2022, 4, 1),
]
_CODES = [
    "A00",
    "A00.0",
    "A00.00",
    "A01",
    "B15.X",
    "B15.1X",
    "Z28.39",
    "Z28.310",
    "C20",
    "C25.5",
]
_MALFORMED_CODES = [
    "a00",
    " A00",
    "A000",
    "A0",
    "",
    ".",
    "B151",
    "Z2831",
    "é",
    "A00.0" * 50,
    "N10",
    "N11.1",
]
_TEXTS = [
    "Größe",
    "mild | acute",
    "two\r\nlines",
    ' "quoted" ',
    "",
    "Émile",
    "plain",
    "PLAIN",
    "😀",
]
_WHITESPACE = [" ", "\t", "\xa0\xa0 ", "\r "]
_NOTICE_SENTENCES = [
    "Effective April 1, 2022, not May 2, 2022.",
    "From February 30, 2021",
    "from january 21, 2022",
    "By January 01, 2020\r",
    "By April 0, 2021",
    "Entry A00 is new.",
    "A00: with a colon",
    "a00 lower case",
    "A00.00000 too long",
    "A01 \xa0\r",
    "",
]


def awkward(seed):
    """Generate a random database of edge cases that satisfies only the guaranteed constraints.

    IDs span the full 64-bit range, foreign keys are skewed so that a third reference the same row,
    and values have low cardinality, so ties, duplicates, overlaps and cycles are common.
    """
    rng = random.Random(seed)

    def nullable(value):
        return None if rng.random() < 0.1 else value

    def unique_ids(count):
        clusters = (LOWEST, -20, 3_000_000_000, 2**53, HIGHEST - 63)
        ids = {rng.choice(clusters) + rng.randrange(64) for _ in range(count)}
        return rng.sample(sorted(ids | {LOWEST, HIGHEST}), len(ids | {LOWEST, HIGHEST}))

    def foreign_key(ids):
        return nullable(
            rng.choices([ids[0], rng.choice(ids), rng.choice(ids) ^ 1], [3, 5, 1])[0]
        )

    def random_timestamp():
        return rng.choice(_TIMESTAMPS) + timedelta(
            seconds=rng.choice([0, 0, 0.2, 600, 1200, 1801])
        )

    def random_date():
        return rng.choice(_DATES) + timedelta(days=rng.choice([-2, -1, 0, 0, 0, 1, 2]))

    def rows_with_duplicates(count, make_row):
        rows = [make_row() for _ in range(count)]
        return rng.sample(rows + rows[: count // 8], count + count // 8)

    def pick(*values):
        return nullable(rng.choice(values))

    doc_ids, cpt_ids, icd_ids, audit_ids, group_ids = map(
        unique_ids, (150, 120, 400, 25, 70)
    )

    def random_id_range():
        low = rng.choice(doc_ids) ^ rng.randrange(2)
        nearby_id = min(low + rng.choice([0, 0, 1, 5, 17]), HIGHEST)
        return low, rng.choices([nearby_id, rng.choice(doc_ids)], [12, 1])[0]

    batches = [
        (rng.choice(["Normal", "Archive", "normal"]), *random_id_range())
        for _ in range(8)
    ]

    def make_failure_row():
        name, low, high = rng.choice(batches)
        size = 1 if name == "Archive" else rng.randrange(1, 100)
        return (
            name,
            size,
            low,
            high,
            random_timestamp(),
            pick(0, 3, 40),
            rng.choice(_TEXTS),
        )

    def make_notice_line():
        if rng.random() < 0.4:
            return rng.choice(_NOTICE_SENTENCES)
        code = rng.choice(_CODES + _MALFORMED_CODES[-2:])
        text = rng.choice(_TEXTS).replace("\n", "")
        return (
            rng.choice(["", "\xa0"])
            + code
            + rng.choice(_WHITESPACE)
            + text
            + rng.choice(["", "\r"])
        )

    def make_description_line():
        code = rng.choice(_CODES + _MALFORMED_CODES)
        text = rng.choice(_TEXTS).replace("\n", "")
        return (
            code
            + rng.choice(["|", "|", " \t| ", "||", " "])
            + rng.choice([text, text.upper()])
        )

    requests = [
        (
            request_id,
            random_timestamp(),
            *map(nullable, random_id_range()),
            pick(1, 1, 2, 0, -3),
            pick(1, 3, 100, 0, -5),
        )
        + (pick(0, 1, 1, 2), pick(0, 1, 1, 2), pick(*_TEXTS))
        for request_id in unique_ids(70)
    ]
    lines = [
        ("notice", f"notice {rng.randrange(9)}.txt", make_notice_line())
        for _ in range(70)
    ]
    for file_name in ("007", "codes+more 100%.txt", "a/b=c", ""):
        lines += [
            ("descriptions", file_name, make_description_line()) for _ in range(16)
        ]
    lines += [
        ("descriptions", "rejects only", "no pipe"),
        ("other", "x", "A00 elsewhere"),
    ]
    case_sets = (
        "urgent-2021",
        " URGENT-2021 ",
        "urgent-2021\t",
        "imaging-2019",
        "IMAGING-2019",
    )
    return {
        "doc_master": [
            (
                doc_id,
                pick(1, 1, 9, -28, -25, -1),
                pick(*case_sets),
                nullable(random_timestamp()),
                nullable(random_date()),
            )
            + (pick(*_TEXTS),)
            for doc_id in doc_ids
        ],
        "doc_icd": [
            (
                icd_id,
                foreign_key(doc_ids),
                pick(*_CODES, *_CODES, *_MALFORMED_CODES),
                pick(1, 2, -(2**31), 2**31 - 1),
            )
            + (foreign_key(cpt_ids), nullable(random_timestamp()), pick(*_TEXTS))
            for icd_id in icd_ids
        ],
        "doc_cpt": [
            (cpt_id, foreign_key(doc_ids), "0001X", 1, Decimal("-1.25"))
            for cpt_id in cpt_ids
        ],
        "doc_code_map": rows_with_duplicates(
            300, lambda: (foreign_key(cpt_ids), foreign_key(icd_ids), pick(1, 2))
        ),
        "doc_gsp": rows_with_duplicates(
            140,
            lambda: (
                foreign_key(group_ids) or 0,
                nullable(rng.choice(doc_ids)),
                foreign_key(doc_ids),
                nullable(random_timestamp()),
            )
            + (rng.choice([None, None, None, random_timestamp()]),),
        ),
        "audit_result": rows_with_duplicates(
            50, lambda: (foreign_key(doc_ids), foreign_key(audit_ids), "agreed")
        ),
        "audit_batch": [
            (audit_id, pick(*range(12)), "random", nullable(random_timestamp()))
            for audit_id in audit_ids
        ],
        "archive_log": rows_with_duplicates(
            90,
            lambda: (
                foreign_key(doc_ids),
                nullable(random_timestamp()),
                rng.choice([None, random_timestamp()]),
            ),
        ),
        "failure_log": rows_with_duplicates(150, make_failure_row),
        "purge_requests": requests + requests[:9],
        "diagnosis_codes": rows_with_duplicates(
            45,
            lambda: (
                rng.choice(_CODES + ["A", "a01"]),
                pick(*_TEXTS),
                pick(*_TEXTS),
                pick(0, 1),
            )
            + (
                pick(-1, 0, 2),
                nullable(random_date()),
                rng.choice([None, random_date()]),
                pick(0, 0, 0, 0, 1),
            ),
        ),
        "code_file_lines": [(index - 5, *line) for index, line in enumerate(lines)][
            ::-1
        ],
        "customer": [(key, pick(-1.5, -0.0, 2.0, float("nan"))) for key in audit_ids],
        "orders": [(order_id, foreign_key(audit_ids)) for order_id in group_ids],
        "lineitem": rows_with_duplicates(99, lambda: (foreign_key(group_ids) or 0, 1)),
        "events": rows_with_duplicates(
            40, lambda: (rng.randrange(30), foreign_key(audit_ids))
        ),
        "audit_params": [
            (key, 10, "random", nullable(random_timestamp())) for key in range(2, 20)
        ],
        "doc_details": [
            (
                row_index,
                number,
                foreign_key(doc_ids),
                pick(*range(12)),
                pick(*range(12)),
                foreign_key(audit_ids),
            )
            for number in range(1, 78)
            for row_index in range(10)
        ],
    }
