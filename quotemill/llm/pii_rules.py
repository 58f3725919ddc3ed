"""Candidate span extraction and labeling functions for PII detection."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

# PII kinds that are recognised by format alone, in output order.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national_id", "birth_date", "address", "name")

# Group 1 captures the match. The second alternative, where present, consumes the rest of a
# non-matching run, which keeps the search linear on very long runs.
_BASE_PATTERNS = {
    "email": re.compile(
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+"
    ),
    "ip": re.compile(r"([0-9]++(?:\.[0-9]++){3})|[0-9]+"),
    "card": re.compile(r"([0-9](?:[ -]?[0-9])++)"),
    "phone": re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
}

_CAPITALISED = r"[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]++"
_STREET_TYPES = r"Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Blvd|Court|Way"
_NUMBER_PATTERNS = re.compile(
    rf"""(?<![\w.+-])(?:
        (?P<iban>[A-Z]{{2}}[0-9]{{2}}(?:\ ?[A-Z0-9]{{4}}){{2,7}}(?:\ ?[0-9]{{1,3}})?)
      | (?P<national_id>[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}})
      | (?P<birth_date>[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}|[0-9]{{1,2}}[./][0-9]{{1,2}}[./][0-9]{{4}})
      | (?P<card>[0-9](?:[\ -]?[0-9]){{12,18}}+)
      | (?P<phone>\(?[0-9]{{3}}\)?[\ .-][0-9]{{3}}[\ .-][0-9]{{4}}|0[0-9](?:[\ ./-]?[0-9]){{7,10}})
      | (?P<ip>(?:[0-9a-fA-F]{{1,4}}::?){{3,7}}[0-9a-fA-F]{{1,4}})
      | (?P<address>[0-9]{{1,5}}\ (?:{_CAPITALISED}\ ){{1,3}}(?:{_STREET_TYPES}))
    )(?![\w-])""",
    re.VERBOSE,
)
_OBFUSCATED_EMAIL = re.compile(
    r"(?<![\w.+-])[\w.+-]++(?: at | ?[\[(]at[\])] ?)[\w-]++"
    r"(?:(?: dot | ?[\[(]dot[\])] ?|\.)[\w-]++){1,5}"
)
_OBFUSCATED_SEPARATORS = ("[at]", "(at)", " dot ", "[dot]", "(dot)")
_CAPITALISED_RUN = re.compile(rf"{_CAPITALISED}(?: {_CAPITALISED})++")
_TITLED_NAME = re.compile(
    rf"(?:Mrs?|Ms|Mme|Dr|Prof|Sra?)\. ({_CAPITALISED})(?! {_CAPITALISED})"
)
_WORD = re.compile(r"[^\W\d_]+")
_CONTEXT_CHARS, _CONTEXT_WORDS = 48, 4

# Gazetteers: common given names and surnames in English, German, French and Spanish, keywords
# for places and organisations, and personal email providers.
_GIVEN_NAMES = frozenset(
    "alice ana andreas anna antonio barbara bob carlos carmen charles claire daniel david "
    "elizabeth emily emma françois george hans isabel jacques james jane javier jean jennifer "
    "jessica john josé joseph juan julia jürgen karen klaus laura linda lisa lucía luis manuel "
    "maria maría marie mary michael michel miguel monika nathalie nicolas patricia paul pedro "
    "peter petra philippe pierre richard robert sabine sarah sophie stefan susan thomas ursula "
    "william wolfgang".split()
)
_SURNAMES = frozenset(
    "anderson becker bernard brown clark davis doe dubois dupont durand fernández fischer garcia "
    "garcía gómez gonzález harris hernández hoffmann jackson johnson jones laurent lee lefebvre "
    "leroy lewis lopez lópez martin martinez martínez meyer miller moore moreau müller pérez petit "
    "robinson rodriguez rodríguez sánchez schmidt schneider schulz smith taylor thompson wagner "
    "walker weber williams wilson".split()
)
_NON_PERSON_WORDS = frozenset(
    "airport avenue bank church city college company corporation county court foundation gmbh "
    "hospital inc institute licence license ltd museum park river road school street "
    "university".split()
)
_MAIL_PROVIDERS = frozenset(
    "aol gmail gmx hotmail icloud mail outlook proton yahoo".split()
)

# Context cues: words that typically precede each PII kind, and words that precede non-PII numbers.
_TITLES = frozenset(
    "dear dr frau herr madame miss mme monsieur mr mrs ms prof señor señora sr sra".split()
)
_CUES = {
    "email": frozenset("contact correo courriel email mail reach write".split()),
    "ip": frozenset("address client host ip login".split()),
    "card": frozenset(
        "amex card carte karte kreditkarte mastercard tarjeta visa".split()
    ),
    "phone": frozenset(
        "call cell fax mobile phone tel telefon teléfono téléphone".split()
    ),
    "iban": frozenset("account compte cuenta iban konto transfer".split()),
    "national_id": frozenset("security social ssn taxpayer".split()),
    "birth_date": frozenset(
        "birth birthday born dob geboren nacida nacido né née".split()
    ),
    "address": frozenset("address live lives living resides send ship".split()),
    "name": _TITLES
    | frozenset("contact name named nom nombre patient regards signed".split()),
}
_TECHNICAL_CUES = frozenset(
    "build invoice isbn order part release released serial sku ticket tracking version".split()
)


class Candidate(NamedTuple):
    """A candidate PII span with its code point offsets, text, lower-case words and left context."""

    kind: str
    start: int
    end: int
    is_base: bool
    text: str
    words: list[str]
    before: list[str]


def find_candidates(text: str) -> Iterator[Candidate]:
    """Yield base matches, which always count as PII, and ambiguous spans to be classified."""
    for kind, start, end, is_base in _find_spans(text):
        span_text = text[start:end]
        left_context = text[max(0, start - _CONTEXT_CHARS) : start]
        context_words = _WORD.findall(left_context.lower())[-_CONTEXT_WORDS:]
        yield Candidate(
            kind,
            start,
            end,
            is_base,
            span_text,
            _WORD.findall(span_text.lower()),
            context_words,
        )


def _find_spans(text: str) -> Iterator[tuple[str, int, int, bool]]:
    has_digits = any(digit in text for digit in "0123456789")
    for kind, pattern in _BASE_PATTERNS.items():
        if "@" in text if kind == "email" else has_digits:
            for match in pattern.finditer(text):
                if match[1] and _is_valid_base(kind, match[1]):
                    yield kind, *match.span(), True
    if has_digits:
        for match in _NUMBER_PATTERNS.finditer(text):
            yield match.lastgroup, *match.span(), False
    if any(separator in text for separator in _OBFUSCATED_SEPARATORS):
        for match in _OBFUSCATED_EMAIL.finditer(text):
            yield "email", *match.span(), False
    for start, end in _find_name_spans(text):
        yield "name", start, end, False


def _find_name_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield offsets of pairs of distinct capitalised words, and of single ones after a title."""
    for run in _CAPITALISED_RUN.finditer(text):
        words, start = run[0].split(), run.start()
        for first, second in zip(words, words[1:]):
            second_start = start + len(first) + 1
            if first.lower() in _TITLES:
                if (
                    second_start + len(second) == run.end()
                    and second.lower() not in _TITLES
                ):
                    yield second_start, run.end()
            elif first != second and second.lower() not in _TITLES:
                yield start, second_start + len(second)
            start = second_start
    for match in _TITLED_NAME.finditer(text):
        yield match.span(1)


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _passes_luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _is_valid_base(kind: str, text: str) -> bool:
    if kind == "ip":
        octets = [octet.lstrip("0").zfill(3) for octet in text.split(".")]
        return all(len(octet) == 3 and octet <= "255" for octet in octets)
    if kind == "card":
        return 16 <= len(digits := _extract_digits(text)) <= 19 and _passes_luhn(digits)
    return kind == "email" or 8 <= len(_extract_digits(text)) <= 15


def _to_vote(is_pii: bool) -> int:
    return 1 if is_pii else -1


def _regex_format(span: Candidate) -> int:
    """Vote for distinctive PII formats, and against a host name after the plain word "at"."""
    if span.is_base or span.kind in ("address", "national_id"):
        return 1
    if span.kind == "email":
        return _to_vote(
            any(separator in span.text for separator in _OBFUSCATED_SEPARATORS)
        )
    if span.kind == "ip":
        return _to_vote("::" in span.text or span.text.count(":") == 7)
    return int(span.kind == "phone" and not span.text.replace(" ", "").isdigit())


def _regex_checksum(span: Candidate) -> int:
    """Vote on cards and IBANs by checksum, and against national ids with an invalid prefix."""
    if span.kind == "card":
        return _to_vote(_passes_luhn(_extract_digits(span.text)))
    if span.kind == "iban":
        iban = span.text.replace(" ", "")
        return _to_vote(
            int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
        )
    return -(span.kind == "national_id" and span.text.startswith(("000", "666", "9")))


def _regex_plain_number(span: Candidate) -> int:
    """Vote against digit-only spans other than base matches, as they could be any number."""
    return -(not span.is_base and span.text.isdigit())


def _gazetteer_given_name(span: Candidate) -> int:
    return int(bool(span.words) and span.words[0] in _GIVEN_NAMES)


def _gazetteer_surname(span: Candidate) -> int:
    words = span.words[-1:] if span.kind == "name" else span.words
    return int(not _SURNAMES.isdisjoint(words))


def _gazetteer_mail_provider(span: Candidate) -> int:
    return int(span.kind == "email" and not _MAIL_PROVIDERS.isdisjoint(span.words))


def _gazetteer_organisation(span: Candidate) -> int:
    return -(span.kind == "name" and not _NON_PERSON_WORDS.isdisjoint(span.words))


def _context_cue(span: Candidate) -> int:
    return int(
        not _CUES[span.kind].isdisjoint(span.before[-2 if span.kind == "name" else 0 :])
    )


def _context_title(span: Candidate) -> int:
    return int(span.kind == "name" and not _TITLES.isdisjoint(span.before[-1:]))


def _context_technical(span: Candidate) -> int:
    return -(span.kind != "name" and not _TECHNICAL_CUES.isdisjoint(span.before[-2:]))


def _context_missing_cue(span: Candidate) -> int:
    """Vote against dates and unknown names that have no preceding context cue."""
    is_unknown_name = span.kind == "name" and not _gazetteer_given_name(span)
    requires_cue = is_unknown_name or span.kind == "birth_date"
    return -(requires_cue and not _context_cue(span))


# Each labeler returns 1 for PII, -1 for non-PII, or 0 to abstain.
LABELERS: dict[str, Callable[[Candidate], int]] = {
    "regex_layout": _regex_format,
    "regex_checksum": _regex_checksum,
    "regex_plain_number": _regex_plain_number,
    "gazetteer_given_name": _gazetteer_given_name,
    "gazetteer_surname": _gazetteer_surname,
    "gazetteer_mail_provider": _gazetteer_mail_provider,
    "gazetteer_organisation": _gazetteer_organisation,
    "context_cue": _context_cue,
    "context_title": _context_title,
    "context_technical": _context_technical,
    "context_unannounced": _context_missing_cue,
}
