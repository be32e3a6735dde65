"""Candidate PII spans, and the format and context features used to classify them.

The generators are tuned for recall only: they overlap, and most candidates are not PII. They also
propose the card and phone numbers that the rules miss because of an adjacent number. Names are
proposed only after a title, a greeting or a label; bare names in prose are not detected.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

from chartsweep.llm.pii_rules import extract_digits, is_card

_AT = r"(?: ?[\[({<]at[\])}>] ?| at | ?@ ?)"
_DOT = r"(?: ?[\[({<]dot[\])}>] ?| dot |\.)"
_ACCOUNT = r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}"
_PHONE_PREFIX = r"(?:\+\d{1,3}[ .-])?(?:\(\d{2,5}\) ?|\+?\b\d{1,5}[ ./-]?)\d{2,8}"

_UPPER = "[A-ZÀ-ÖØ-Þ]"
_LOWER = "[a-zß-öø-ÿ]"
_PROPER_NOUN = (
    rf"{_UPPER}(?:'{_UPPER})?{_LOWER}{{1,30}}+(?:-?{_UPPER}{_LOWER}{{1,30}}+)?"
)
_ORDINAL = r"\d{1,3}[a-z]{2}"
_PARTICLES = "(?: (?:de|del|der|des|du|la|van|von)){0,2}"
_FULL_NAME = rf"{_PROPER_NOUN}(?:(?: {_UPPER}\.|{_PARTICLES}) {_PROPER_NOUN}){{0,2}}"

# Prefixes of a person's name, and street types grouped by their position in the address.
_TITLES = r"(?:Mrs?|Ms|Mx|Dr|Prof|Mme|Mlle|Sra?)\.?|Miss|Herrn?|Frau|Monsieur|Madame|Señora?|Dear"
_NAME_LABELS = (
    "(?i:(?:sur|vor|nach)?name|nom|nombre|patient|signed by)(?: is| ist| est| es)?"
)
_NAME_PREFIX = f"""(?:(?:{_TITLES}) |{_NAME_LABELS}[ :="']{{1,4}})"""
_STREET_TYPES_AFTER_NAME = (
    "Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Blvd|Court|Place|Terrace|Way"
)
_STREET_TYPES_AFTER_NUMBER = "rue|avenue|boulevard|place|chemin|allée"
_STREET_TYPES_BEFORE_NAME = "Calle|Avenida|Plaza|Paseo"
_STREET_SUFFIXES = r"straße|strasse|str\.|weg|platz|gasse|allee"

# English month name prefixes, plus the German, French and Spanish ones that differ.
MONTHS = (
    "jan feb mar apr may jun jul aug sep oct nov dec "
    "mär mai okt dez fév avr jui aoû déc ene abr ago dic"
)
_MONTH = rf"(?i:{MONTHS.replace(' ', '|')}){_LOWER}{{0,7}}\.?"
_DAY = r"\d\d?(?:st|nd|rd|th|er|\.)?"
_WRITTEN_DATE = rf"(?:{_MONTH} {_DAY},?|{_DAY} (?:of |de )?{_MONTH}(?: de|,)?) \d{{4}}"

# Matches every text that contains a candidate or a base span, so other texts can be skipped.
PREFILTER_PATTERN = (
    r"(?i:[0-9@:=]|[\[({<]at|[\[({< ]dot[\])}> ])|" + _NAME_PREFIX + _UPPER
)

# (kind, pattern, prefilter): group 1 is the span; the pattern runs only if the prefilter matches.
_CANDIDATE_PATTERNS = [
    (kind, re.compile(pattern, re.ASCII), re.compile(prefilter, re.ASCII))
    for kind, pattern, prefilter in (
        (
            "mailbox",
            rf"(?i)\b([\w.+-]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[a-z]{{2,63}}+){{1,3}})",
            r"(?i)@|[\[({<]at|[\[({< ]dot[\])}> ]",
        ),
        *(
            ("telephone", rf"({_PHONE_PREFIX}(?:[ .-]\d{{2,8}}){{{n}}})\b", r"\d")
            for n in range(4)
        ),
        (
            "payment",
            r"\b(?=(\d{13,19}|\d{4}(?:[ .-]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})\b)",
            r"\d",
        ),
        ("ssn", r"\b(\d{3}[ -]?\d{2}[ -]?\d{4})\b", r"\d"),
        ("iban", rf"\b({_ACCOUNT})\b", r"\d"),
        ("iban", rf"\b({_ACCOUNT} ?\d[A-Z0-9]{{0,2}})\b", r"\d"),
        ("device", r"(?i)\b([0-9a-f]{1,4}(?:(?:::?|-)[0-9a-f]{1,4}){2,7})\b", r"[\d:]"),
        ("birthdate", r"\b(\d{4}-\d\d-\d\d|\d\d?[./-]\d\d?[./-]\d{4})\b", r"\d"),
        ("birthdate", rf"\b({_WRITTEN_DATE})\b", r"\d"),
        ("secret", r"(?<![\w+/-])((?=[A-Za-z_+/-]*+\d)[\w+/-]{20,}={0,2})", r"\d"),
        (
            "secret",
            r"(?<![\w!])(?=[A-Za-z!]*+\d)(?=[\d!]*+[A-Za-z])([\w!]{6,19}+)\b",
            r"\d",
        ),
        ("secret", r"""[:=] ?["']?([^\s"']{6,}+)""", r"[:=]"),
        ("name", rf"(?<![A-Za-z]){_NAME_PREFIX}{{1,3}}({_FULL_NAME})", _UPPER),
        *(
            ("street", rf"(?<!\w)({address})(?!\w)", r"\d")
            for address in (
                rf"\d{{1,5}}[A-Za-z]? (?:{_PROPER_NOUN} |{_ORDINAL} ){{1,3}}(?:{_STREET_TYPES_AFTER_NAME})",
                rf"\d{{1,4}},? (?:{_STREET_TYPES_AFTER_NUMBER}){_PARTICLES} {_FULL_NAME}",
                rf"(?:{_STREET_TYPES_BEFORE_NAME}){_PARTICLES} {_FULL_NAME},? \d{{1,4}}",
                rf"{_UPPER}{_LOWER}{{2,30}}?(?:{_STREET_SUFFIXES}) \d{{1,4}}[a-z]?",
            )
        ),
    )
]

_PREFILTERS = {prefilter for _, _, prefilter in _CANDIDATE_PATTERNS}

LEARNED_KINDS = tuple(dict.fromkeys(kind for kind, _, _ in _CANDIDATE_PATTERNS))

# Context keywords that indicate each kind of PII, or a non-PII value, in four languages.
CONTEXT_KEYWORDS = {
    "mailbox": "email mail contact write kontakt courriel correo",
    "telephone": "phone tel call mobile cell fax telefon handy téléphone portable teléfono móvil",
    "payment": "card visa mastercard amex karte kreditkarte carte tarjeta",
    "ssn": "ssn social security taxpayer",
    "iban": "iban account bank konto compte cuenta",
    "device": "ip ipv6 mac host client address",
    "birthdate": "born dob birth birthday geboren geburtsdatum naissance née nacimiento nacido",
    "secret": "password passwd pwd token secret key apikey bearer passwort passe contraseña",
    "name": "mr mrs ms mx miss dr prof dear herr frau mme monsieur madame sr sra surname patient",
    "street": "address lives resides deliver adresse anschrift wohnt habite dirección domicilio",
}
NON_PII_KEYWORDS = (
    "order invoice isbn serial sku version build commit checksum sha md5 uuid ticket total "
    "page published updated expires bestellung rechnung commande facture pedido factura "
    "file product company project brand"
)

# Roles and placeholders that can appear in place of a name but do not identify a person.
NON_NAME_WORDS = (
    *(
        "Sir",
        "Madam",
        "Customer",
        "Colleagues",
        "Friends",
        "Team",
        "All",
        "Reader",
        "President",
    ),
    *(
        "None",
        "Null",
        "Unknown",
        "True",
        "False",
        "Any",
        "Optional",
        "String",
        "The",
        "Name",
    ),
)

# Keywords that indicate a secret even in source code, where "key" and "token" usually do not.
STRONG_KEYWORDS = ("password", "passwd", "passwort", "contraseña")
PASSWORD_SYMBOLS = "!@#$%^&?+"

_KEYWORD_SETS = {
    kind: frozenset(words.split()) for kind, words in CONTEXT_KEYWORDS.items()
}
_NON_PII_KEYWORD_SET = frozenset(NON_PII_KEYWORDS.split())
_CONTEXT_CHARS = 48
_WORD = re.compile(r"[^\W_]+")
_ADJACENT_NUMBER = re.compile(r" ?([0-9.+-]*)")
_COUNTED_CHARS = " -./:(@_"
_CODE_SYMBOLS = "()[]{}<>,;`\\*|"
_ALPHABETIC_WORD = re.compile("[A-Z]?[a-z]{3,}|[A-Z]{3,}")


def candidates(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield ``(kind, start, end)`` for every candidate span in ``text``."""
    matched_prefilters = {
        prefilter for prefilter in _PREFILTERS if prefilter.search(text)
    }
    for kind, pattern, prefilter in _CANDIDATE_PATTERNS:
        if prefilter in matched_prefilters:
            for match in pattern.finditer(text):
                if kind != "telephone" or len(extract_digits(match[1])) >= 7:
                    yield kind, *match.span(1)


def features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Return a candidate's feature vector: one-hot kind, format features and context features."""
    before = text[max(0, start - _CONTEXT_CHARS) : start]
    after = text[end : end + _CONTEXT_CHARS]
    kind_one_hot = (kind == learned_kind for learned_kind in LEARNED_KINDS)
    return [
        *map(
            float,
            (
                *kind_one_hot,
                *_format_features(text[start:end]),
                *_context_features(kind, before, after),
            ),
        )
    ]


def iban_remainder(value: str) -> int:
    """Return the mod-97 checksum of an IBAN, which is 1 if the IBAN is valid."""
    return int("".join(str(int(char, 36)) for char in value[4:] + value[:4])) % 97


def _format_features(value: str) -> list[float]:
    char_counts, length = Counter(value), len(value)
    token_lengths = [len(token) for token in _WORD.findall(value)] or [0]
    char_classes = [_char_class(char) for char in value]
    compact = value.replace(" ", "")
    is_iban_like = 15 <= len(compact) <= 34 and compact.isascii() and compact.isalnum()
    return [
        length,
        char_classes.count("9"),
        *(char_classes.count(char_class) / length for char_class in "9aA-"),
        sum(char_counts[digit] for digit in string.hexdigits) / length,
        -sum(
            count / length * math.log2(count / length) for count in char_counts.values()
        ),
        sum(1 for _ in groupby(char_classes)) / length,
        *(char_counts[char] for char in _COUNTED_CHARS),
        *(
            len(token_lengths),
            token_lengths[0],
            token_lengths[-1],
            min(token_lengths),
            max(token_lengths),
        ),
        *(value[0] == prefix for prefix in "0+"),
        is_card(value),
        value.lower().count("dot"),
        is_iban_like and iban_remainder(compact) == 1,
        value.rpartition(" ")[2] in NON_NAME_WORDS,
        sum(char_counts[symbol] for symbol in _CODE_SYMBOLS),
        sum(map(len, _ALPHABETIC_WORD.findall(value))) / length,
        max(char_counts.values()) / length,
        " @" in value and "@ " not in value,
    ]


def _context_features(kind: str, before: str, after: str) -> list[float]:
    words_nearest_first = _WORD.findall(before.lower())[::-1]
    keyword_distances = [
        next(
            (i for i, word in enumerate(words_nearest_first) if word in keywords),
            _CONTEXT_CHARS,
        )
        for keywords in (_KEYWORD_SETS[kind], _NON_PII_KEYWORD_SET)
    ]
    return [
        *keyword_distances,
        keyword_distances[0] < keyword_distances[1],
        before.rstrip(" \"'").endswith((":", "=")),
        before.endswith(('"', "'")),
        before.endswith(tuple("-./#$€£_")),
        after[:1] in tuple("-./,:") and after[1:2].isalnum(),
        after[:1] in tuple(PASSWORD_SYMBOLS) and after[1:2].isalnum(),
        before[-1:] in tuple(PASSWORD_SYMBOLS) and before[-2:-1].isalnum(),
        before.endswith(") "),
        before.rstrip(" ").endswith("="),
        before.endswith(("name: ", "name : "))
        and after.lstrip(" ").startswith(tuple(",)=|")),
        after[:1].isalnum() or after.startswith(tuple("([_")),
        "://" in before.rpartition(" ")[2],
        any(word in STRONG_KEYWORDS for word in words_nearest_first[:2]),
        *(len(_ADJACENT_NUMBER.match(context)[1]) for context in (before[::-1], after)),
    ]


def _char_class(char: str) -> str:
    if char.isalpha():
        return "A" if char.isupper() else "a"
    return "9" if char.isdigit() else "-"
