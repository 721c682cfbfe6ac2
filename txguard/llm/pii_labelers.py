"""PII candidate span generation and the labelers that vote on each candidate.

Every pattern runs in time linear in the text length, even on long runs of letters or digits.
"""

import ipaddress
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import regex

from txguard.llm import pii_names, secret_scan
from txguard.llm.spans import Span

LABELERS = ("format", "validity", "boundary", "gazetteer", "cue", "decoy")
CONTEXT_CHARS = 40

# Gazetteers: email providers, street suffixes, card issuer prefixes and IBAN country codes.
MAIL_HOSTS = "gmail gmx hotmail icloud outlook proton yahoo".split()
STREET_WORDS = "Avenue Boulevard Drive Lane Road Street".split()
CARD_PREFIXES = tuple("34 35 37 4 51 52 53 54 55 6011 65".split())
IBAN_COUNTRIES = tuple("AT BE CH DE DK ES FI FR GB IE IT NL NO PL PT SE".split())

_AT = r" ?[\[(]at[\])] ?"
_DOT = r"(?: ?[\[(]dot[\])] ?|\.)"
_NEGATIVE_CUE_PATTERN = (
    r"(?i)\b(?:version|build|release|isbn|serial|order|invoice|tracking|section)\b"
)
_NON_PHONE_PATTERN = re.compile(
    r"[0-9]{1,4}([./-])[0-9]{1,2}\1[0-9]{1,4}(?: .*)?|[12][0-9]{3}-[12][0-9]{3}"
    r"|[0-9]+\.[0-9]+|[0-9]{1,3}(?:\.[0-9]{1,3}){3}"
)
# Exclude the hex rule: a bare hex string is far more likely to be a checksum than a credential.
_CREDENTIAL_PATTERNS = [
    (re.compile(rule.pattern, re.ASCII), rule.min_value_chars)
    for rule in secret_scan.RULES
    if rule.kind != "hex"
]
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_PART_REVERSE_PATTERN = regex.compile(r"(?r)[A-Za-z0-9._%+-]+")

SpanFinder = Callable[[str], Iterator[tuple[int, int]]]


@dataclass(frozen=True)
class PiiKind:
    """Detection and labeling rules for one kind of PII.

    ``hint`` is an RE2 prefilter that must match every text containing a candidate. ``base``
    matches that pass ``valid`` are always reported; ``loose`` matches are scored by the classifier
    and reported if their probability is at least ``threshold``. ``valid`` returns None to abstain.
    ``cues`` and ``decoys`` (negative cues) are searched for in the text before a span, and
    ``later_cues`` is matched immediately after it.
    """

    name: str
    hint: str
    loose: SpanFinder
    canonical: str
    cues: str
    base: SpanFinder | None = None
    valid: Callable[[str], bool | None] = lambda value: None
    known: Callable[[str], bool] = lambda value: False
    later_cues: str | None = None
    decoys: str = _NEGATIVE_CUE_PATTERN
    threshold: float = 0.9

    def candidates(self, text: str) -> list[Span]:
        """Return valid base spans and the loose matches that do not overlap them, in text order."""
        base_matches = self.base(text) if self.base else ()
        base_spans = [
            Span(self.name, start, end, True)
            for start, end in base_matches
            if self.valid(text[start:end])
        ]
        base_index, loose_spans = 0, []
        for start, end in self.loose(text):
            while base_index < len(base_spans) and base_spans[base_index].end <= start:
                base_index += 1
            if base_index == len(base_spans) or base_spans[base_index].start >= end:
                loose_spans.append(Span(self.name, start, end, False))
        return sorted(base_spans + loose_spans)

    def votes(self, text: str, span: Span) -> tuple[int, ...]:
        """Return one vote per labeler in ``LABELERS``: +1 for PII, -1 for not PII, 0 to abstain.

        The cue labeler abstains on invalid values, and a negative cue suppresses the format vote.
        """
        value = text[span.start : span.end]
        left_context = text[max(span.start - CONTEXT_CHARS, 0) : span.start]
        right_context = text[span.end : span.end + CONTEXT_CHARS]
        is_partial_token = re.search(r"\w[./-]?\Z", left_context) or re.match(
            r"[./-]?\w", right_context
        )
        has_cue = (
            re.search(self.cues, left_context)
            or self.later_cues
            and re.match(self.later_cues, right_context)
        )
        is_valid = self.valid(value)
        has_negative_cue = not has_cue and re.search(self.decoys, left_context)
        return (
            int(not has_negative_cue and bool(re.fullmatch(self.canonical, value))),
            {True: 1, False: -1, None: 0}[is_valid],
            -1 if is_partial_token else 0,
            int(self.known(value)),
            int(bool(has_cue) and is_valid is not False),
            -1 if has_negative_cue else 0,
        )


def _make_regex_finder(pattern: str) -> SpanFinder:
    """Build a finder that yields the span of each match, or of its last matched group if any."""
    compiled = re.compile(pattern)
    return lambda text: (
        match.span(match.lastindex or 0) for match in compiled.finditer(text)
    )


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by matching each ``@domain``, then scanning backwards for the local part."""
    last_end = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        if local_part := _LOCAL_PART_REVERSE_PATTERN.match(
            text, last_end, domain.start()
        ):
            last_end = domain.end()
            yield local_part.start(), last_end


def _find_credentials(text: str) -> Iterator[tuple[int, int]]:
    """Return spans matched by the secret scan rules. For assignments, only the value is covered."""
    spans = {
        match.span(match.lastindex or 0)
        for pattern, min_length in _CREDENTIAL_PATTERNS
        for match in pattern.finditer(text)
        if len(match[match.lastindex or 0]) >= min_length
    }
    return iter(sorted(spans))


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_valid_card(value: str) -> bool:
    digits = _extract_digits(value)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def _is_valid_phone(value: str) -> bool | None:
    """Validate a phone number. National numbers have no distinctive prefix, so return False or None."""
    num_digits = len(_extract_digits(value))
    if value.startswith("+"):
        return 8 <= num_digits <= 15
    return (
        None
        if 7 <= num_digits <= 12 and not _NON_PHONE_PATTERN.fullmatch(value)
        else False
    )


def _is_valid_ip(value: str) -> bool:
    if ":" not in value:
        octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
        return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
    try:
        return bool(ipaddress.IPv6Address(value))
    except ValueError:
        return False


def _is_valid_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _is_valid_ssn(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


KINDS = (
    PiiKind(
        "email",
        hint=r"@|[\[(]at[\])]",
        base=_find_emails,
        loose=_make_regex_finder(rf"(?<![\w.+-])[\w.+-]++{_AT}[\w-]+(?:{_DOT}[\w-]+)+"),
        canonical=r"(?s).{1,254}(?:\W[a-z]{2,6})",
        valid=lambda value: True,
        known=lambda value: any(host in value for host in MAIL_HOSTS),
        cues=r"(?i)\b(?:e-?mail|contact|write|correo|courriel)",
    ),
    PiiKind(
        "ip",
        hint=r"[0-9]\.[0-9]+\.[0-9]|:[0-9a-fA-F]*:",
        base=_make_regex_finder(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"),
        loose=_make_regex_finder(
            r"(?<![\w:])[0-9a-fA-F]{4}(?::[0-9a-fA-F]{0,4}){2,7}(?![\w:])"
        ),
        canonical=r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}|2[0-9a-f]{3}:.*",
        valid=_is_valid_ip,
        cues=r"(?i)\b(?:ip|ipv[46]|address|host|client|server)\b",
    ),
    PiiKind(
        "card",
        hint=r"[0-9](?:[ -]?[0-9]){12}",
        base=_make_regex_finder(r"[0-9](?:[ -]?[0-9]){15,}+"),
        loose=_make_regex_finder(
            r"\b[0-9]{4}(?:(?:[ -]?[0-9]{4}){3}|[ -]?[0-9]{6}[ -]?[0-9]{3,5})\b"
        ),
        canonical=r"[0-9]{4}([ -])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{4,5})",
        valid=_is_valid_card,
        known=lambda value: value.startswith(CARD_PREFIXES)
        and passes_luhn(_extract_digits(value)),
        cues=r"(?i)\b(?:card|visa|mastercard|amex|carte|karte|tarjeta)",
    ),
    PiiKind(
        "phone",
        hint=r"\+[0-9]|[0-9](?:[ ./-]?[0-9]){6}",
        base=_make_regex_finder(r"\+[0-9][ ().0-9-]+[0-9]"),
        loose=_make_regex_finder(
            r"(?:\+1 )?(?:\([0-9]{3}\) ?|\b[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b"
            r"|(?:\([0-9]{2,5}\) ?|\b)[0-9](?:[ ./-]?[0-9]){6,}+"
        ),
        canonical=(
            r"\+.*|\([2-9][0-9]{2}\) ?[0-9]{3}-[0-9]{4}|[2-9][0-9]{2}-[0-9]{3}-[0-9]{4}"
            r"|(?=(?:\D*[0-9]){10,11}\Z)\(?0[1-9][0-9]{0,3}\)?(?: [0-9]{2,8})+"
        ),
        valid=_is_valid_phone,
        cues=r"(?i)\b(?:t[eé]l(?:\b|[eé](?:f|ph)on)|phone|call\b|mobile|fax)",
        threshold=0.7,
    ),
    PiiKind(
        "ssn",
        hint=r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
        loose=_make_regex_finder(r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b"),
        canonical=r".*",
        valid=_is_valid_ssn,
        cues=r"(?i)\b(?:ssn|social security|taxpayer)",
    ),
    PiiKind(
        "iban",
        hint=r"[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}",
        loose=_make_regex_finder(
            r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b"
        ),
        canonical=r"\w{4}(?: \w{1,4})+",
        valid=_is_valid_iban,
        known=lambda value: value.startswith(IBAN_COUNTRIES),
        cues=r"(?i)\b(?:iban|account|konto|compte|cuenta)",
    ),
    PiiKind(
        "name",
        hint=pii_names.HINT,
        loose=pii_names.candidates,
        canonical=pii_names.DISTINCTIVE_FORM,
        valid=pii_names.is_possible,
        known=pii_names.is_listed,
        cues=pii_names.PRECEDING_CUES,
        later_cues=pii_names.FOLLOWING_CUES,
        decoys=pii_names.NEGATIVE_CUES,
        threshold=0.7,
    ),
    PiiKind(
        "address",
        hint=r"[0-9] [A-Z][a-z]+ [A-Z]",
        loose=_make_regex_finder(
            rf"\b[0-9]{{1,5}} (?:[A-Z][a-z]+ ){{1,3}}(?:{'|'.join(STREET_WORDS)}|Ave|Rd|St)\b"
        ),
        canonical=r"[1-9][0-9]{0,3} \w+ \w+",
        known=lambda value: value.split()[-1] in STREET_WORDS,
        cues=r"(?i)\b(?:address|lives? (?:at|on)|resid|ship to|deliver)",
    ),
    PiiKind(
        "credential",
        hint=(
            r"(?i:password|passwd|secret|token|api_?key)|AKIA|-----BEGIN|gh[pousr]_|xox[abprs]-"
            r"|k_live_|AIza|eyJ|Bearer |://[^\s/]+@"
        ),
        loose=_find_credentials,
        canonical=r"(?s).*",
        cues=r"(?i)key|pass|secret|token",
        threshold=0.0,
    ),
)
BASE_KINDS = tuple(kind.name for kind in KINDS if kind.base)
