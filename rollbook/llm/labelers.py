"""Candidate PII span detection and weak labeling functions that vote 1 (PII), -1 (not PII) or 0 (abstain).

Every search runs in time linear in the text length, even on adversarial input.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

# Valid matches of these kinds are PII regardless of the votes. Listed in tie-breaking order.
BASE_KINDS = ("email", "ip", "card", "phone")

_CONTEXT_CHARS = 40
_CONTEXT_WORDS = 4

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_CAPITALISED = r"[A-ZÀ-Þ][a-zß-ÿ]{1,24}+(?!\w)"
_CAPITALISED_RUN = re.compile(
    rf"[A-ZÀ-Þ](?<!\w.)[a-zß-ÿ]{{1,24}}+(?: (?:[A-Z]\. )?{_CAPITALISED}){{1,3}}"
)
_TITLED_NAME = re.compile(rf"(?:Mr|Mrs|Ms|Dr|Prof)\. ({_CAPITALISED})(?! [A-ZÀ-Þ])")
_NUMERIC_PATTERNS = [
    (kind, is_base, re.compile(pattern))
    for kind, is_base, pattern in (
        ("ip", True, r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}"),
        ("card", True, r"[0-9](?:[ -]?[0-9]){11,}+"),
        ("phone", True, r"\+[0-9][ ().0-9-]+[0-9]"),
        (
            "phone",
            False,
            r"(?<![\w.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![\w-])",
        ),
        ("national_id", False, r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        (
            "iban",
            False,
            r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        ),
        (
            "secret",
            False,
            r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}+",
        ),
        (
            "birth_date",
            False,
            r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
        ),
        ("address", False, rf"\b[0-9]{{1,5}}(?: {_CAPITALISED}){{2,4}}"),
    )
]
_DIGIT = re.compile("[0-9]")
_LETTERS = re.compile(r"[^\W\d_]+")

# Common formats for each kind.
_FORMAT_PATTERNS = {
    kind: re.compile(pattern)
    for kind, pattern in {
        "email": r"[^@]{1,64}@.{1,250}\.[A-Za-z]{2,24}",
        "ip": r"[1-9][0-9]{1,2}(\.(0|[1-9][0-9]{0,2})){3}",
        "card": r"[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}",
        "phone": r"(\+[0-9]{1,3} )?(\([0-9]{3}\) |[0-9]{3}-)[0-9]{3}-[0-9]{4}",
        "secret": r"(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9_]{32,128}",
    }.items()
}


def _words(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Gazetteers: common English, German, French and Spanish names, plus street and non-person keywords.
_GIVEN_NAMES = _words("""
    alice ana andrea anna anne antonio barbara carlos carmen charles claire daniel david elena elizabeth emily emma
    hans isabel james jane javier jean jennifer jessica john jorge josé joseph juan julia karen klaus laura linda
    louis lucas luis maria marie mark mary michael miguel nicolas olivia patricia paul peter pierre richard robert
    sabine sarah sophie stefan susan thomas ursula william wolfgang""")
_SURNAMES = _words("""
    anderson bauer becker bernard brown clark davis doe dubois dupont durand fernández fischer garcia garcía gonzález
    harris hernández hoffmann jackson johnson jones laurent lee lefebvre lewis lópez martin martínez meyer miller
    moore moreau müller pérez robinson rodríguez sánchez schmidt schneider smith taylor thompson wagner walker weber
    williams wilson""")
_STREET_WORDS = _words(
    "ave avenida avenue blvd boulevard calle court drive lane place rd road rue st street way"
)
_NON_PERSON_WORDS = _STREET_WORDS | _words("""
    all bank city college commons company corporation county department east foundation general group inc institute
    kingdom lake licence license ltd national new north public reserved rights river school south states the united
    university west""")

# Gazetteer of issuers: top-level domains, card networks, calling codes, bank countries and key prefixes.
_ISSUER_PATTERNS = {
    kind: re.compile(pattern)
    for kind, pattern in {
        "email": r"(?i).*\.(com|de|edu|es|fr|gov|io|net|org|uk)$",
        "card": r"3[47]|4|5[1-5]|6011",
        "phone": r"\+(1|33|34|39|44|49|52|55|61|81|86|91)",
        "iban": r"AT|BE|CH|DE|ES|FR|GB|IE|IT|NL",
        "secret": r"AIza|AKIA|gh[opsu]_|sk[_-]|xox[bp]-",
    }.items()
}

# Keywords that typically precede each kind, and negative cues that indicate a non-personal number or code.
_CONTEXT_CUES = {
    "email": _words("contact correo courriel email mail mailto write"),
    "ip": _words("address client host ip login"),
    "card": _words("amex card carte credit karte mastercard tarjeta visa"),
    "phone": _words("call cell fax mobile phone tel telefon teléfono téléphone"),
    "national_id": _words("security social ssn taxpayer"),
    "iban": _words("account compte cuenta iban konto transfer"),
    "secret": _words("apikey bearer credential key passwd password secret token"),
    "birth_date": _words("birth birthday born dob geboren nacimiento naissance"),
    "address": _words("address adresse dirección lives resides ship"),
    "name": _words(
        "contact dear dr frau herr madame monsieur mr mrs ms name prof regards señor señora sincerely"
    ),
}
_NEGATIVE_CUES = _words(
    "build checksum commit hash invoice isbn order published release serial sha sku updated version"
)


class Candidate(NamedTuple):
    """A candidate PII span, in code points, with its context. `base` marks a valid match of a base pattern."""

    kind: str
    start: int
    end: int
    base: bool
    value: str
    before: str
    after: str

    @property
    def words(self) -> list[str]:
        return _LETTERS.findall(self.value.lower())

    @property
    def words_before(self) -> list[str]:
        return _LETTERS.findall(self.before.lower())[-_CONTEXT_WORDS:]

    @property
    def words_after(self) -> list[str]:
        return _LETTERS.findall(self.after.lower())[:_CONTEXT_WORDS]


def candidates(text: str) -> Iterator[Candidate]:
    """Yield all candidate PII spans in `text`. Each pattern's matches are leftmost and non-overlapping."""
    for kind, is_base, start, end in _find_matches(text):
        value = text[start:end]
        before = text[max(start - _CONTEXT_CHARS, 0) : start]
        after = text[end : end + _CONTEXT_CHARS]
        yield Candidate(
            kind, start, end, is_base and _VALIDATORS[kind](value), value, before, after
        )


def _find_matches(text: str) -> Iterator[tuple[str, bool, int, int]]:
    if "@" in text:
        yield from (("email", True, *span) for span in _find_email_spans(text))
    if any(digit in text for digit in string.digits):
        for kind, is_base, pattern in _NUMERIC_PATTERNS:
            yield from (
                (kind, is_base, *match.span()) for match in pattern.finditer(text)
            )
    for match in _CAPITALISED_RUN.finditer(text):
        first_word = match[0].partition(" ")[0]
        yield "name", False, match.start() + (len(first_word) + 1) * (
            first_word.lower() in _CONTEXT_CUES["name"]
        ), match.end()
    yield from (
        ("name", False, *match.span(1)) for match in _TITLED_NAME.finditer(text)
    )


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by scanning from each @, since matching the local part first is quadratic on long words."""
    scan_start = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = scan_start + len(
            text[scan_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
        scan_start = domain.end() if start < domain.start() else start


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = [int(digit) for digit in reversed(_DIGIT.findall(value))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def _is_national_id(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


_VALIDATORS: dict[str, Callable[[str], bool]] = {
    "email": bool,
    "ip": _is_ip,
    "card": _is_card,
    "phone": lambda value: 10 <= len(_DIGIT.findall(value)) <= 15,
    "iban": _is_iban,
    "national_id": _is_national_id,
}


def regex_validity(span: Candidate) -> int:
    return 2 * _VALIDATORS[span.kind](span.value) - 1 if span.kind in _VALIDATORS else 0


def regex_layout(span: Candidate) -> int:
    return int(
        span.kind in _FORMAT_PATTERNS
        and bool(_FORMAT_PATTERNS[span.kind].fullmatch(span.value))
    )


def regex_placeholder(span: Candidate) -> int:
    tokens = span.words if span.kind == "name" else re.findall(r"\w", span.value)
    return -(len(set(tokens)) < min(len(tokens), 3))


def gazetteer_given_name(span: Candidate) -> int:
    return int(span.kind == "name" and not _GIVEN_NAMES.isdisjoint(span.words))


def gazetteer_surname(span: Candidate) -> int:
    return int(span.kind == "name" and not _SURNAMES.isdisjoint(span.words))


def gazetteer_place(span: Candidate) -> int:
    if span.kind == "address":
        return -1 if _STREET_WORDS.isdisjoint(span.words) else 1
    return -(span.kind == "name" and not _NON_PERSON_WORDS.isdisjoint(span.words))


def gazetteer_issuer(span: Candidate) -> int:
    return int(
        span.kind in _ISSUER_PATTERNS
        and bool(_ISSUER_PATTERNS[span.kind].match(span.value))
    )


def context_cue(span: Candidate) -> int:
    return int(not _CONTEXT_CUES[span.kind].isdisjoint(span.words_before))


def context_counter_cue(span: Candidate) -> int:
    return -(not _NEGATIVE_CUES.isdisjoint(span.words_before[-2:]))


LABELERS = (
    regex_validity,
    regex_layout,
    regex_placeholder,
    gazetteer_given_name,
    gazetteer_surname,
    gazetteer_place,
    gazetteer_issuer,
    context_cue,
    context_counter_cue,
)


def votes(span: Candidate) -> list[int]:
    return [labeler(span) for labeler in LABELERS]
