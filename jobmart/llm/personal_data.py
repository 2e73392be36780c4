"""Detect personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass finds all anchors in a text: at signs, URL schemes, digits and identifier keywords. A small
matcher then expands each anchor to the boundaries of the candidate and validates it. Each PII kind resumes after its
previous candidate, valid or not, so matches of the same kind never overlap and runtime is linear in the text length.
"""

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from jobmart.llm.tasks import Worker, map_texts


class _Anchor(NamedTuple):
    text: str
    start: int
    end: int
    floor: int

    def run_start(self, characters: frozenset[str]) -> int:
        """Return the start of the run of ``characters`` before the anchor, stopping at this kind's previous candidate."""
        start = self.start
        while start > self.floor and self.text[start - 1] in characters:
            start -= 1
        return start

    def begins_word(self) -> bool:
        """Return True unless the anchor is immediately preceded by a letter or digit."""
        return not self.text[self.start - 1 : self.start].isalnum()


# (start, end, is_valid), or None if there is no candidate at the anchor.
_CandidateMatch = tuple[int, int, bool] | None

_DIGITS = frozenset(string.digits)
_EMAIL_LOCAL_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_HEX_DIGITS = frozenset(string.hexdigits)
_DOMAIN_RE = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IPV4_SUFFIX_RE = re.compile(r"(?:\.[0-9]++){3}")
_DIGIT_GROUPS_RE = re.compile(r"(?:[ -]?[0-9])++")
_PHONE_SUFFIX_RE = re.compile(r"[ ().0-9-]+[0-9]")
_HEX_GROUPS_RE = re.compile(r"[0-9A-Fa-f:]*+")
_URL_SUFFIX_RE = re.compile(r"""[^\s<>"']*[^\s<>"'.,;:!?)\]]""")
_PERSONAL_URL_RE = re.compile(
    r"^[^/@]+@|/(?:~|(?:users?|profiles?|people|u|in)/)\w|[?&](?:e?mail|user\w*|token|key|password|session\w*)=",
    re.I,
)
_HANDLE_RE = re.compile(r"[A-Za-z_][A-Za-z0-9_]{2,29}+(?![\w@]|\.\w)")
_LABEL_SUFFIX_PATTERN = (
    r"""\b(?:\s(?:number|no|id)\b)?["'.]?\s{0,3}[:=#]?\s{0,3}["']?"""
)
_IBAN_RE = re.compile(
    rf"(?i:{_LABEL_SUFFIX_PATTERN})([A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?)\b"
)
_ACCOUNT_RE = re.compile(
    rf"(?i:{_LABEL_SUFFIX_PATTERN})([A-Z]{{0,3}}[0-9](?:[ -]?[0-9])*+)"
)
_SECRET_RE = re.compile(r"""["']?\s{0,3}[:=]\s{0,3}["']?([^\s"',;]++)""")
_STREET_PREFIX_RE = re.compile(
    r"(?<![\w.,-])[0-9]{1,5}[A-Z]?(?: (?:[A-Z][\w'.-]*|[0-9]{1,3}(?:st|nd|rd|th))){1,4}\Z"
)
_ADDRESS_UNIT_RE = re.compile(
    r"(?:,? (?:Apartment|Apt\.?|Flat|Suite|Unit) [0-9]{1,5}[A-Z]?)?\b"
)
_MAX_STREET_PREFIX_CHARS = 100


def _match_email(anchor: _Anchor) -> _CandidateMatch:
    start = anchor.run_start(_EMAIL_LOCAL_CHARS)
    domain = _DOMAIN_RE.match(anchor.text, anchor.end)
    return (start, domain.end(), True) if domain and start < anchor.start else None


def _match_ipv4(anchor: _Anchor) -> _CandidateMatch:
    start = anchor.run_start(_DIGITS)
    suffix = _IPV4_SUFFIX_RE.match(anchor.text, anchor.start)
    if not suffix or start == anchor.start:
        return None
    octets = [
        part.lstrip("0") or "0" for part in anchor.text[start : suffix.end()].split(".")
    ]
    return (
        start,
        suffix.end(),
        all(len(octet) <= 3 and int(octet) <= 255 for octet in octets),
    )


def _match_card_number(anchor: _Anchor) -> _CandidateMatch:
    if not (suffix := _DIGIT_GROUPS_RE.match(anchor.text, anchor.end)):
        return None
    digits = _extract_digits(anchor.text[anchor.start : suffix.end()])
    return anchor.start, suffix.end(), 16 <= len(digits) <= 19 and _passes_luhn(digits)


def _match_phone_number(anchor: _Anchor) -> _CandidateMatch:
    suffix = _PHONE_SUFFIX_RE.match(anchor.text, anchor.end)
    return suffix and (
        anchor.start,
        suffix.end(),
        8 <= 1 + len(_extract_digits(suffix[0])) <= 15,
    )


def _match_ipv6(anchor: _Anchor) -> _CandidateMatch:
    start = anchor.run_start(_HEX_DIGITS)
    end = _HEX_GROUPS_RE.match(anchor.text, anchor.end).end()
    address = anchor.text[start:end]
    adjacent_chars = anchor.text[start - 1 : start] + anchor.text[end : end + 1]
    is_standalone = sum(map(bool, address.split(":"))) >= 3 and not any(
        map(str.isalnum, adjacent_chars)
    )
    return start, end, is_standalone and _is_ipv6(address)


def _match_personal_url(anchor: _Anchor) -> _CandidateMatch:
    suffix = _URL_SUFFIX_RE.match(anchor.text, anchor.end)
    return suffix and (
        anchor.start,
        suffix.end(),
        bool(_PERSONAL_URL_RE.search(suffix[0])),
    )


def _match_handle(anchor: _Anchor) -> _CandidateMatch:
    handle = _HANDLE_RE.match(anchor.text, anchor.end)
    return handle and (
        anchor.start,
        handle.end(),
        anchor.begins_word() and anchor.run_start(_EMAIL_LOCAL_CHARS) == anchor.start,
    )


def _match_street_address(anchor: _Anchor) -> _CandidateMatch:
    search_start = max(anchor.floor, anchor.start - _MAX_STREET_PREFIX_CHARS)
    prefix = _STREET_PREFIX_RE.search(anchor.text, search_start, anchor.start)
    unit = _ADDRESS_UNIT_RE.match(anchor.text, anchor.end)
    return (
        prefix
        and unit
        and (prefix.start(), unit.end(), anchor.text[anchor.start + 1].isupper())
    )


def _match_iban(anchor: _Anchor) -> _CandidateMatch:
    if not (match := _IBAN_RE.match(anchor.text, anchor.end)):
        return None
    iban = match[1].replace(" ", "")
    numeric_iban = "".join(str(int(character, 36)) for character in iban[4:] + iban[:4])
    return *match.span(1), int(numeric_iban) % 97 == 1


def _match_account_number(anchor: _Anchor) -> _CandidateMatch:
    match = _ACCOUNT_RE.match(anchor.text, anchor.end)
    return match and (
        *match.span(1),
        anchor.begins_word() and 6 <= len(_extract_digits(match[1])) <= 20,
    )


def _match_secret(anchor: _Anchor) -> _CandidateMatch:
    match = _SECRET_RE.match(anchor.text, anchor.end)
    return match and (
        *match.span(1),
        len(match[1]) >= 8 and not match[1].rstrip(".!?").isalpha(),
    )


def _extract_digits(text: str) -> str:
    return "".join(filter(_DIGITS.__contains__, text))


def _passes_luhn(digits: str) -> bool:
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def _is_ipv6(address: str) -> bool:
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return False
    return True


# Maps each PII kind to its matcher and lowercase anchors. Output spans follow this order.
_PII_MATCHERS = {
    "email": (_match_email, ["@"]),
    "ip": (_match_ipv4, [f".{digit}" for digit in string.digits]),
    "card": (_match_card_number, list(string.digits)),
    "phone": (_match_phone_number, [f"+{digit}" for digit in string.digits]),
    "ipv6": (_match_ipv6, [":"]),
    "url": (
        _match_personal_url,
        [
            "http://",
            "https://",
            "ftp://",
            "sftp://",
            "ssh://",
            "postgres://",
            "postgresql://",
            "mysql://",
        ],
    ),
    "handle": (_match_handle, ["@"]),
    "street": (
        _match_street_address,
        [" street", " road", " avenue", " boulevard", " lane", " drive"],
    ),
    "iban": (_match_iban, ["iban"]),
    "account": (
        _match_account_number,
        ["account", "acct", "ssn", "passport", "customer id", "routing"],
    ),
    "secret": (
        _match_secret,
        [
            "password",
            "passwd",
            "secret",
            "token",
            "api_key",
            "api-key",
            "apikey",
            "access_key",
        ],
    ),
}
PII_KINDS = tuple(_PII_MATCHERS)
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def find_personal_data(
    docs: DataFrame,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
    redact: bool = False,
) -> DataFrame:
    """Return each row's ``keep`` columns and its PII ``spans``, an array of ``kind``, ``start`` and ``end`` structs.

    Offsets are 0-based code point indices with exclusive ends. Spans are ordered by ``PII_KINDS``, then by start, and
    spans of different kinds may overlap. URLs match only if they contain a login, a profile path or a personal query
    parameter. Street addresses must use the English format: a house number, a capitalised name and an optional unit.
    If ``redact`` is set, a ``redacted`` column holds the text with PII replaced by ``<kind>`` placeholders.

    Null and empty texts have no spans, texts are never truncated, and duplicate rows are preserved. Other columns are
    ignored. No shuffle is required.
    """

    def create_worker() -> Worker:
        automaton = _build_automaton()

        def scan_batch(batch: list[bytes]) -> list[list]:
            texts = [encoded.decode(errors="replace") for encoded in batch]
            spans = [_find_spans(decoded, automaton) for decoded in texts]
            return (
                [spans, list(map(_redact_spans, texts, spans))] if redact else [spans]
            )

        return scan_batch

    return map_texts(
        docs,
        text,
        keep,
        {"spans": _SPANS_TYPE} | ({"redacted": pa.string()} if redact else {}),
        create_worker,
    )


def _build_automaton() -> ahocorasick.Automaton:
    kinds_by_anchor = defaultdict(list)
    for kind, (_, anchors) in _PII_MATCHERS.items():
        for anchor in anchors:
            kinds_by_anchor[anchor].append(kind)
    automaton = ahocorasick.Automaton()
    for anchor, kinds in kinds_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), kinds))
    automaton.make_automaton()
    return automaton


def _find_spans(
    text: str, automaton: ahocorasick.Automaton
) -> list[tuple[str, int, int]]:
    spans_by_kind = defaultdict(list)
    resume_offsets = defaultdict(int)
    for last_index, (length, kinds) in automaton.iter(text.encode().lower().decode()):
        first_index = last_index + 1 - length
        for kind in kinds:
            if first_index >= resume_offsets[kind] and (
                candidate := _PII_MATCHERS[kind][0](
                    _Anchor(text, first_index, last_index + 1, resume_offsets[kind])
                )
            ):
                start, resume_offsets[kind], is_valid = candidate
                if is_valid:
                    spans_by_kind[kind].append((kind, start, resume_offsets[kind]))
    return [span for kind in PII_KINDS for span in spans_by_kind.get(kind, ())]


def _redact_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, offset = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= offset:
            parts += [text[offset:start], f"<{kind}>"]
        offset = max(offset, end)
    return "".join(parts) + text[offset:]
