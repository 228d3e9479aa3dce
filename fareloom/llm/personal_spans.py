"""Rule-based PII detection, candidate span generation and labeling functions for a single text."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

# PII kinds detected by validated patterns, followed by those that require labeler votes.
RULE_BASED_KINDS = ("email", "ip", "card", "phone")
KINDS = (
    *RULE_BASED_KINDS,
    *(
        "account",
        "identifier",
        "telephone",
        "birthdate",
        "address",
        "secret",
        "mailbox",
        "name",
    ),
)

# These patterns are written so that a scan takes linear time on any text.
_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED_QUAD = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_DIGIT_RUN = re.compile(r"[0-9][0-9]*(?:[ -][0-9]+)*")
_INTERNATIONAL = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_WORD = re.compile(r"[^\W\d_]+")
_CAPITALISED = r"[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]+"
_CAPITALISED_RUN = re.compile(
    rf"{_CAPITALISED}(?:(?<=Mr|Ms|Dr)\.|(?<=Mrs)\.)?(?: {_CAPITALISED})+"
)
_COUNTRY_CODE = r"(?:\+[0-9]{1,3}[ .-])?"

# A cheap prefilter regex and a loose candidate regex for each kind.
# These also match adjacent numbers, which the validated patterns treat as a single number.
_CANDIDATE_PATTERNS = {
    "identifier": (r"-[0-9]{2}-", r"\b([0-9]{3}-[0-9]{2}-[0-9]{4})\b"),
    "telephone": (
        r"[0-9]{4}",
        rf"({_COUNTRY_CODE}\(?\b[0-9]{{3}}\)?[ .-][0-9]{{3}}[ .-][0-9]{{4}}"
        r"|\b0[0-9]{2,4}[ /-][0-9]{5,8})\b",
    ),
    "account": (
        r"[0-9]{4}",
        # Allow overlapping matches: the last group of one number can look like the start of another.
        r"\b(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?"
        r"|[0-9](?<![0-9]\.[0-9])[0-9]{12,18}|[0-9]{4}(?:[ -][0-9]{4}){3})\b)",
    ),
    "birthdate": (
        r"[0-9]{4}",
        r"\b([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
    ),
    "address": (r"[0-9] [A-Z]", rf"\b([0-9]{{1,5}}(?: {_CAPITALISED}){{2,4}})"),
    "secret": (
        r"[0-9=:]|AKIA",
        r"""((?:(?<=[=:])|(?<=[=:][ "'])|(?<=[=:] ["']))[\w+!#$%-]{6,}"""
        r"|\b(?:AKIA|ghp_|sk-|xoxb-)[A-Za-z0-9_-]{16,})",
    ),
    "mailbox": (
        r"[\[(]at[\])]",
        r"([\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]{1,64}(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]{1,64})+)",
    ),
}

# Strict format of a valid value for each kind.
_FORMATS = {
    "account": r"(?:4[0-9]|5[1-5]|60|65)(?:[ -]?[0-9]){14}|3[47](?:[ -]?[0-9]){13}|[A-Z]{2}.*",
    "identifier": r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}",
    "telephone": r"\+.*|(?:\([2-9][0-9]{2}\) |[2-9][0-9]{2}[.-])[2-9][0-9]{2}[.-][0-9]{4}",
    "secret": r"(?:AKIA|ghp_|sk-|xoxb-).*|(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9+]{16,}",
    "mailbox": r".*\b(?:com|org|net|edu|gov|[a-z]{2})",
}
_PLACEHOLDER = r"(.)(?:[ .-]?\1)+|.*(?:xxxx|changeme|example|redacted|your_).*"

# Gazetteers: common given names, surnames, street types, and capitalised words that indicate
# non-person entities.
_GIVEN_NAMES = frozenset(
    """ahmed alice ana andreas anna antonio barbara carlos carmen charles daniel david elizabeth
    emily emma fatima hans james jane jean jennifer john jose josé joseph juan julia laura linda
    lucas luis maria marie mary maría michael mohammed olivia patricia paul peter pierre priya
    richard robert sarah sophie susan thomas wei william""".split()
)
_SURNAMES = frozenset(
    """anderson brown chen davis doe dubois fernández fischer garcia garcía gonzález johnson jones
    khan kim lee lópez martin martínez miller müller nguyen patel rodríguez schmidt schneider singh
    smith taylor wang williams wilson""".split()
)
_STREETS = frozenset(
    "ave avenida avenue boulevard calle drive lane rd road rue straße street way weg".split()
)
_NON_PERSON_WORDS = frozenset(
    """airport bank city college company corporation foundation hotel inc institute license ltd
    museum public school states university version""".split()
)
_GAZETTEERS = {"name": _GIVEN_NAMES | _SURNAMES, "address": _STREETS}

# Context cues: words that precede each kind of PII, and words that precede non-PII values.
_TITLES = frozenset("dear dr frau herr madame monsieur mr mrs ms señor señora".split())
_CUES = {
    "account": {"account", "card", "iban", "mastercard", "visa"},
    "identifier": {"security", "ssn", "taxpayer"},
    "telephone": {"call", "fax", "mobile", "phone", "tel", "telefon"},
    "birthdate": {"birth", "birthday", "born", "dob", "geboren"},
    "address": {"address", "live", "lives", "resides"},
    "secret": {"apikey", "key", "passwd", "password", "pwd", "secret", "token"},
    "mailbox": {"contact", "email", "mail", "write"},
    "name": _TITLES | {"name", "regards", "signed", "sincerely"},
}
_NEGATIVE_CUES = frozenset(
    "checksum commit invoice isbn md order serial sha sku tracking".split()
)
_CONTEXT_CHARACTERS = 40
_CONTEXT_WORDS = 3
# Ignore cues that are separated from the span by an intervening clause.
_CLAUSE_END = re.compile(r"[,;!?](?=\W*\w)")


class Span(NamedTuple):
    """A text span with offsets in code points; `end` is exclusive."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class Candidate:
    """A candidate span with its original text, lowercased words and lowercased context words."""

    span: Span
    value: str
    words: list[str]
    before: list[str]
    after: list[str]


def find_rule_based_spans(text: str) -> list[Span]:
    """Find each kind's leftmost non-overlapping matches and return those that pass validation."""
    spans = list(_find_emails(text))
    if not _DIGIT.search(text):
        return spans
    for match in _DOTTED_QUAD.finditer(text):
        octets = (octet.lstrip("0") for octet in match[0].split("."))
        if all((len(octet), octet) <= (3, "255") for octet in octets):
            spans.append(Span("ip", *match.span()))
    for match in _find_card_candidates(text):
        if _passes_luhn(_DIGIT.findall(match[0])):
            spans.append(Span("card", *match.span()))
    for match in _INTERNATIONAL.finditer(text):
        if 9 <= len(_DIGIT.findall(match[0])) <= 15:
            spans.append(Span("phone", *match.span()))
    return spans


def find_candidates(text: str, rule_spans: list[Span]) -> Iterator[Candidate]:
    """Yield candidates to label, skipping any that overlap `rule_spans` or an earlier candidate."""
    span_mask = bytearray(len(text))
    for _, start, end in rule_spans:
        span_mask[start:end] = b"\x01" * (end - start)
    for span in _propose_spans(text):
        _, start, end = span
        if span_mask.find(1, start, end) < 0:
            span_mask[start:end] = b"\x01" * (end - start)
            clause = _CLAUSE_END.split(
                text[max(0, start - _CONTEXT_CHARACTERS) : start]
            )[-1]
            before = _words(clause)[-_CONTEXT_WORDS:]
            after = _words(text[end : end + _CONTEXT_CHARACTERS])[:_CONTEXT_WORDS]
            yield Candidate(
                span, text[start:end], _words(text[start:end]), before, after
            )


def well_formed(candidate: Candidate) -> int:
    pattern = _FORMATS.get(candidate.span.kind)
    return 1 if pattern and re.fullmatch(pattern, candidate.value) else 0


def placeholder(candidate: Candidate) -> int:
    return -1 if re.fullmatch(_PLACEHOLDER, candidate.value.lower()) else 0


def listed_word(candidate: Candidate) -> int:
    return (
        1 if set(candidate.words) & _GAZETTEERS.get(candidate.span.kind, set()) else 0
    )


def listed_thing(candidate: Candidate) -> int:
    return -1 if _NON_PERSON_WORDS.intersection(candidate.words) else 0


def announced(candidate: Candidate) -> int:
    return 1 if _CUES[candidate.span.kind].intersection(candidate.before) else 0


def announced_as_impersonal(candidate: Candidate) -> int:
    return -1 if _NEGATIVE_CUES.intersection(candidate.before) else 0


# Labeling functions (two each for regex, gazetteer and context) and their prior reliabilities.
# Each votes 1 (PII), -1 (not PII) or 0 (abstain).
LABELERS = {
    well_formed: 0.85,
    placeholder: 0.97,
    listed_word: 0.85,
    listed_thing: 0.97,
    announced: 0.85,
    announced_as_impersonal: 0.97,
}


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain first, then scan left, to avoid testing every word as a local part."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(text[min_start : domain.start()].rstrip(_LOCAL_PART))
        min_start = domain.start()
        if start < domain.start():
            min_start = domain.end()
            yield Span("email", start, domain.end())


def _propose_spans(text: str) -> Iterator[Span]:
    prefilter_matches = {
        regex: re.search(regex, text)
        for regex in {regex for regex, _ in _CANDIDATE_PATTERNS.values()}
    }
    for kind, (prefilter, pattern) in _CANDIDATE_PATTERNS.items():
        if prefilter_matches[prefilter]:
            yield from (
                Span(kind, *match.span(1)) for match in re.finditer(pattern, text)
            )
    if _DIGIT.search(text):
        yield from (
            Span("account", *match.span()) for match in _find_card_candidates(text)
        )
    yield from map(_extract_name_span, _CAPITALISED_RUN.finditer(text))


def _extract_name_span(run: re.Match) -> Span:
    """Trim a run of capitalised words to start at its first given name or after its title."""
    follows_title = False
    for word in _WORD.finditer(run[0]):
        if word[0].lower() in _TITLES:
            follows_title = True
        elif follows_title or word[0].lower() in _GIVEN_NAMES:
            return Span("name", run.start() + word.start(), run.end())
    return Span("name", *run.span())


def _find_card_candidates(text: str) -> Iterator[re.Match]:
    return (
        run
        for run in _DIGIT_RUN.finditer(text)
        if 12 <= len(_DIGIT.findall(run[0])) <= 19
    )


def _passes_luhn(digits: list[str]) -> bool:
    undoubled = map(int, digits[-1::-2])
    doubled = (2 * int(digit) for digit in digits[-2::-2])
    return (
        sum(undoubled) + sum(value // 10 + value % 10 for value in doubled)
    ) % 10 == 0


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower())
