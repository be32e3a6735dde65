"""Synthetic sentences with labelled PII spans, for training when no labelled text is available.

Each example contains one value or two adjacent values. A value is either PII or a similar-looking
hard negative, often modelled on source code or markup. In the format templates, ``#`` is any digit,
``%`` a hexadecimal digit, ``?`` a letter or digit, ``^`` an uppercase letter or digit, ``!`` a
symbol, ``&`` a month, ``~`` a lowercase word, ``*`` a capitalised word and ``$`` an uppercase word.
"""

from __future__ import annotations

import string
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from chartsweep.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    MONTHS,
    PASSWORD_SYMBOLS,
    NON_NAME_WORDS,
    STRONG_KEYWORDS,
    iban_remainder,
)
from chartsweep.llm.pii_rules import is_card
from chartsweep.llm.tasks import ship_library
from chartsweep.sources.scratch import pin

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
_EXAMPLE_TYPE = pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})

# Formats that are PII unless a preceding keyword indicates otherwise.
_UNAMBIGUOUS_FORMATS = {
    "mailbox": (
        "~ at ~ dot com",
        "~.~ [at] ~ [dot] org",
        "~(at)~.net",
        "~## AT ~ DOT co DOT uk",
    ),
    "telephone": (
        *("(###) ###-####", "###-###-####", "###.###.####", "0# ## ## ## ##"),
        *(
            "+# (###) ###-####",
            "+#-###-###-####",
            "+## ## #### ####",
            "+## ### #######",
        ),
    ),
    "payment": (
        "4" + "#" * 15,
        "5### #### #### ####",
        "4###-####-####-####",
        "3### ###### #####",
    ),
    "ssn": ("###-##-####",),
    "iban": ("DE" + "#" * 18, "FR" + "#" * 23, "GB^^^^" + "#" * 14, "ES" + "#" * 20),
    "device": (":".join(["%%%%"] * 8), "2001:%%%::%%%%:%%", ":".join(["%%"] * 6)),
    "secret": ("AKIA" + "^" * 16, "ghp_" + "?" * 36, "sk_live_" + "?" * 24),
    "street": (
        *(
            "## * Street",
            "###B * * Road",
            "#### * Avenue",
            "# * Lane",
            "### #th Ave",
            "*weg #",
        ),
        *(
            "## rue de la *",
            "#, avenue * *",
            "*straße ##",
            "Calle * ##",
            "Avenida de *, ###",
        ),
    ),
}

# Formats that are PII only after a context keyword for their kind.
_AMBIGUOUS_FORMATS = {
    "telephone": ("#" * 10, "###-####", "0### ######", "0## ########", "### ### ###"),
    "ssn": ("#" * 9, "### ## ####"),
    "birthdate": (
        *(
            "19##-0#-1#",
            "20##-1#-2#",
            "1#.0#.19##",
            "0#/2#/19##",
            "#/#/200#",
            "& #, 19##",
        ),
        *("& 1#th, 200#", "2# & 19##", "#. & 19##", "1# de & de 19##", "#th of & 19##"),
    ),
    "secret": (
        "%" * 32,
        "%" * 40,
        "%" * 64,
        "?" * 12,
        "?" * 24,
        "~##!~",
        "~####",
        "*#~!#",
        "*!##",
    ),
}

# Formats that are never PII.
_NON_PII_FORMATS = (
    *(
        "~",
        "~ ~",
        "~.",
        "~,",
        "~-~-~-~-20##",
        "~_~_~_v#_~",
        "https://~.com/~/~/####",
        "~ at ~.~",
    ),
    *(
        "19##-20##",
        "#.##.####",
        "# ### ###",
        "### ### ###.##",
        "1#:3#:0#",
        "##-##-##",
        "#.#######",
    ),
    *(
        "978-#-###-#####-#",
        "#" * 8,
        "#" * 13,
        "#### #### ####",
        "## ## ## ##",
        "PO##" + "#" * 12,
    ),
    *("1##.##.#.1##", "##.1##.##.##", "#" * 16, "#### #### #### ####"),
    *(
        "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
        "AB## ^^^^ ^^^^ ^^^^",
        "CE## ^^^^ ^^^^ ^^^^ ^^^^",
    ),
)

# Formats found in source code and markup, which are not PII regardless of the preceding keyword.
_CODE_FORMATS = (
    *(
        "~",
        "~,",
        "~_~",
        "~_~)",
        "_~_~_~",
        "~.~",
        "~.~_~.~",
        "~(~)",
        "~.~(~,",
        "~[#]",
        "~(##",
        "*",
    ),
    *(
        "**",
        "_***",
        "*[~],",
        "~.~**(",
        "~.~([(#,",
        "*.$##_$",
        "$",
        "$_$,",
        "$_$_$_$",
        "+$_$_$",
    ),
    *(
        "~##.~(",
        "~.~##",
        "~##_~_~_~_~",
        "~#[~]",
        "$##_$_$_$",
        "<~>",
        "{~}",
        "-~=~",
        "0x%%%%",
    ),
    *(
        "=======",
        "-" * 30,
        "......",
        "~:`~.*`",
        "~/~/~#",
        "/~/~#.#/~",
        "~-#.#.#",
        "~-##",
        "#.####",
    ),
    *(
        "https://~.com/*/~_~/~/#.#",
        "https://~.org/~/" + "%" * 40,
        "~ @~.~",
        "~ @~.~.~",
        "~ at ~.~",
    ),
    *(
        "#:##:##",
        "##:##:##-0#:00",
        "0:00:00",
        ":".join(["00"] * 6),
        ":".join(["ffff"] * 4),
    ),
)
_STATEMENT_TEMPLATES = (
    "{} = {}",
    "{}={}",
    "{}: {}",
    '{} = "{}"',
    "'{}': '{}'",
    "{} == {}",
    "{} {}",
)

# Name formats, and context templates in which the name does or does not refer to a person.
_NAME_FORMATS = (
    "*",
    "* *",
    "* *",
    "* * *",
    "*-* *",
    "* J. *",
    "* O'*",
    "* van der *",
    "* Mc*",
)
_PERSON_NAME_TEMPLATES = (
    *(
        "Mr. {}",
        "Mrs {}",
        "Ms. {}",
        "Dr. {}",
        "Herr {}",
        "Mme {}",
        "Sra. {}",
        "Dear {}",
    ),
    *("my name is {}", "Name: {}", 'last_name = "{}"', "Patient: {}", "signed by {}"),
)
_NON_PERSON_NAME_TEMPLATES = (
    *("{} name: {}", "{} name is {}", '{}_name = "{}"', '"{}_name": "{}"'),
    *(
        "name = {1}",
        "name={1}(",
        "name: {1}[",
        "name: {1})",
        "name: {1} =",
        "name='{1}ID'",
    ),
)

_ALPHABETS = {
    "#": string.digits,
    "!": PASSWORD_SYMBOLS,
    "%": string.digits + "abcdef",
    "?": string.digits + string.ascii_letters,
    "^": string.digits + string.ascii_uppercase,
}
_CASE_CONVERTERS = {"~": str.lower, "*": str.title, "$": str.upper}
_KEYWORD_VALUE_TEMPLATES = (
    "{} {}",
    "{}: {}",
    "{} is {}",
    "{} number {}",
    '{} = "{}"',
    "{}={}",
    "{}. {}",
)


def generate_synthetic_examples(
    spark: SparkSession, count: int = 20_000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` and ground-truth ``spans``, deterministic per seed."""
    ship_library(spark)

    def generate_batch(ids: pa.Array) -> pa.Array:
        return pa.array(
            [_generate_example(Random(f"{seed} {n}")) for n in ids.to_pylist()],
            _EXAMPLE_TYPE,
        )

    return_type = "text string, spans array<struct<kind: string, start: int, end: int>>"
    example = arrow_udf(generate_batch, return_type)("id").alias("example")
    # Materialise, or a downstream Python step would start extra workers that never exit.
    return pin(spark.range(count).select(example).select("example.*"))


def _generate_example(random: Random) -> dict:
    text = _random_filler_text(random)
    spans = []
    separator = ""
    for _ in range(random.choice([1, 1, 2])):
        (sampler,) = random.choices(
            [_sample_case, _sample_name_case, _sample_code_case], [62, 12, 26]
        )
        kind, template, context = sampler(random)
        value = _generate_value(kind, template, random)
        text += separator + context.format(value)
        separator = (
            ", " if template.endswith("*") or template in NON_NAME_WORDS else " "
        )
        if kind:
            start = text.rindex(value)
            spans.append({"kind": kind, "start": start, "end": start + len(value)})
    punctuation = "" if kind == "secret" else random.choice(["", "", ".", ","])
    return {
        "text": text
        + punctuation
        + random.choice("  \n")
        + _random_filler_text(random),
        "spans": spans,
    }


def _generate_value(kind: str | None, template: str, random: Random) -> str:
    """Generate a value from ``template``, with a valid checksum only if ``kind`` requires one."""
    value = _fill_template(template, random)
    if kind == "iban":
        return _with_check_digits(value, spaced=random.random() < 0.5)
    while is_card(value) != (kind == "payment"):
        value = _fill_template(template, random)
    return value


def _sample_name_case(random: Random) -> tuple[str | None, str, str]:
    """Like ``_sample_case``, but for a person's name, a non-person name or a generic role."""
    template = random.choice(_NAME_FORMATS)
    person_context = random.choice(_PERSON_NAME_TEMPLATES)
    non_person_context = random.choice(_NON_PERSON_NAME_TEMPLATES).format(
        random.choice(NON_PII_KEYWORDS.split()), "{}"
    )
    negatives = [
        (None, template, non_person_context),
        (None, random.choice(NON_NAME_WORDS), person_context),
    ]
    return random.choice([("name", template, person_context)] * 3 + negatives)


def _sample_code_case(random: Random) -> tuple[str | None, str, str]:
    """Like ``_sample_case``, but for a code statement. 5% assign a quoted, letters-only password."""
    if random.random() < 0.05:
        return (
            "secret",
            random.choice(["~~", "**"]),
            f'{random.choice(STRONG_KEYWORDS)} = "{{}}"',
        )
    statement = random.choice(_STATEMENT_TEMPLATES)
    word = _random_word(random)
    keywords = set(CONTEXT_KEYWORDS["secret"].split()) - set(
        STRONG_KEYWORDS if statement[-1] in "\"'" else ()
    )
    keyword = random.choice(sorted(keywords))
    name = random.choice(
        [
            word,
            keyword,
            f"{word}_{keyword}",
            f"{keyword}_{word}",
            f"{keyword} {word} {word}",
        ]
    )
    return None, random.choice(_CODE_FORMATS), statement.format(name, "{}")


def _sample_case(random: Random) -> tuple[str | None, str, str]:
    """Sample a PII kind (``None`` for a negative), a value template and a context template."""
    non_pii_keyword = random.choice(NON_PII_KEYWORDS.split())
    neutral_word = random.choice(["", "", _random_word(random)])
    formats = random.choice(
        [_UNAMBIGUOUS_FORMATS, _AMBIGUOUS_FORMATS, _AMBIGUOUS_FORMATS, None]
    )
    if formats is None:
        return (
            None,
            random.choice(_NON_PII_FORMATS),
            random.choice([non_pii_keyword, neutral_word, neutral_word]),
        )
    kind = random.choice(list(formats))
    template = random.choice(formats[kind])
    pii_keyword = random.choice(CONTEXT_KEYWORDS[kind].split())
    if formats is _AMBIGUOUS_FORMATS:
        cases = [
            (kind, pii_keyword),
            (kind, pii_keyword),
            (None, neutral_word),
            (None, non_pii_keyword),
        ]
    else:
        cases = [(kind, pii_keyword), (kind, neutral_word), (kind, neutral_word)]
        cases += [(None, non_pii_keyword)] if kind in ("telephone", "ssn") else []
        # Hard negatives that differ from card numbers only in their check digit.
        cases += [(None, neutral_word)] * 2 if kind == "payment" else []
    kind, keyword = random.choice(cases)
    keyword = keyword and random.choice(
        [
            keyword,
            keyword,
            keyword.title(),
            keyword.upper(),
            f"{_random_word(random)}_{keyword}",
        ]
    )
    return (
        kind,
        template,
        (
            random.choice(_KEYWORD_VALUE_TEMPLATES).format(keyword, "{}")
            if keyword
            else "{}"
        ),
    )


def _fill_template(template: str, random: Random) -> str:
    def expand_placeholder(char: str) -> str:
        if char == "&":
            month = (
                random.choice(MONTHS.split())
                + _random_word(random)[: random.randrange(7)]
            )
            return random.choice([month, month.title()])
        if char in _CASE_CONVERTERS:
            return _CASE_CONVERTERS[char](_random_word(random))
        return random.choice(_ALPHABETS.get(char, char))

    return "".join(map(expand_placeholder, template))


def _with_check_digits(account: str, spaced: bool) -> str:
    country, bban = account[:2], account[2:]
    iban = f"{country}{98 - iban_remainder(f'{country}00{bban}'):02d}{bban}"
    return " ".join(iban[i : i + 4] for i in range(0, len(iban), 4)) if spaced else iban


def _random_word(random: Random) -> str:
    return "".join(random.choices(string.ascii_lowercase, k=random.randint(3, 9)))


def _random_filler_text(random: Random) -> str:
    fragments = random.choices(
        ["~ ", "~, ", "~. ", "## ~ "], [12, 1, 1, 1], k=random.randint(0, 8)
    )
    return _fill_template("".join(fragments), random)
