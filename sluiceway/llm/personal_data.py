"""Finding and masking personal data by anchor expansion.

One Aho-Corasick pass over a text finds anchors: at-signs, digits, URL schemes and the words that
announce an identifier. A small parser for each kind of anchor then grows it into a span and
validates it. Text without anchors is never looked at a second time.

The four base kinds are exactly the leftmost non-overlapping matches of these patterns that pass
the test beside them. A match that fails is skipped whole.

========= =================================================== =========================
``email`` ``[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)+``
``ip``    ``[0-9]+(\\.[0-9]+){3}``                              parts up to 255
``card``  ``[0-9]([ -]?[0-9])+``                              16 to 19 digits, Luhn sum
``phone`` ``\\+[0-9][ ().0-9-]+[0-9]``                          8 to 15 digits
========= =================================================== =========================

The other kinds add to those. ``number`` is a card or phone number that runs into other digits,
``url`` an address that names or logs in a person, ``account`` an announced bank, customer or
social security number, and ``secret`` a password or key. ``mailbox`` is an e-mail address that the
base pattern misses or cuts short: one with accented, Greek or Cyrillic letters, or one that is
spelled out as ``name [at] host [dot] org``.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterable
from itertools import accumulate

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.llm.batches import make_text_udf

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "number", "url", "account", "secret", "mailbox")

SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)

# Anchors. Schemes and keywords are matched in lowercase, uppercase and capitalized forms.
OBFUSCATED_AT_SIGNS = ("[at]", "(at)", "{at}")
URL_SCHEME_MARKERS = ("://", "mailto:", "tel:")
ACCOUNT_KEYWORDS = ("account", "acct", "iban", "ssn", "passport", "customer")
SECRET_KEYWORDS = (
    "password",
    "passwd",
    "pwd",
    "secret",
    "token",
    "api_key",
    "api-key",
    "apikey",
)
API_KEY_PREFIXES = ("AKIA", "ASIA", "ghp_", "gho_", "xoxb-", "xoxp-", "sk_live_")

LOCAL_PART_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
# Letters from Latin-1 through Cyrillic. Scripts without spaces have no clear address boundary.
UNICODE_LETTERS = "".join(filter(str.isalpha, map(chr, range(0xC0, 0x530))))
UNICODE_LOCAL_PART_CHARACTERS = LOCAL_PART_CHARACTERS | frozenset(UNICODE_LETTERS)
SCHEME_CHARACTERS = frozenset(string.ascii_letters + string.digits + "+")

# Patterns for the text following an anchor. Each is tried at one position only.
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
UNICODE_DOMAIN = re.compile(
    rf"(?:[A-Za-z0-9{UNICODE_LETTERS}-]++(?:\.| ?[\[({{](?i:dot)[\])}}] ?))+"
    rf"[A-Za-z{UNICODE_LETTERS}]{{2,}}+"
)
DIGITS = re.compile(r"[0-9]+")
DOTTED_NUMBER = re.compile(r"[0-9]++(?:\.[0-9]++){0,3}")
GROUPED_NUMBER = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
PHONE_NUMBER = re.compile(r"\+[0-9][ ().0-9-]*")
URL_BODY = re.compile(r"""[^\s<>"']*""")
PERSONAL_URL = re.compile(
    r"\A[^/?#@]++@|/(?:~|@|users?/|profiles?/|people/)\w"
    r"|[?&](?:e?mail|user(?:name|_?id)?|uid|phone|session(?:_?id)?)=[^&]",
    re.IGNORECASE,
)
ACCOUNT_NUMBER = re.compile(
    r"(?i:[ _-]?(?:number|no\.?|nr\.?|id)(?: is)?)? ?[:#=]? ?(?P<value>"
    r"(?P<iban>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)"
    r"|[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{0,2}[0-9]{6,17})\b"
)
SECRET_ASSIGNMENT = re.compile(
    r"""["']?(?: ?= ?|: ?(?=["']|[^\s0-9]{0,64}[0-9]))["']?([^\s"']{6,})"""
)
IBAN_GROUP = re.compile(r"[A-Z0-9]+")
API_KEY_BODY = re.compile(r"(?<=IA)[A-Z0-9]{16}\b|(?<=[_-])[A-Za-z0-9-]{20,}")

MIN_IBAN_LENGTH = 15

Span = tuple[str, int, int]

# A parser takes the text, the anchor's start and end, and the offset where its previous scan ended.
# It returns the spans it found and its new scan offset.
Parser = Callable[[str, int, int, int], tuple[list[Span], int]]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start`` and ``end`` of all personal data in ``text``.

    Positions count code points and ends are exclusive. Spans are ordered as in ``KINDS`` and then
    by start, and those of different kinds may overlap. A null or empty text has none.
    """

    def find_spans(texts: pa.Array) -> pa.Array:
        automaton = _build_anchor_automaton()
        return pa.array(
            [_find_pii_spans(text, automaton) for text in texts.to_pylist()], SPANS_TYPE
        )

    return docs.withColumn("spans", make_text_udf(find_spans, SPANS_TYPE)("text"))


def mask_pii(text: Column) -> Column:
    """Replace each PII span with a placeholder such as ``<EMAIL>``, preserving nulls.

    Overlapping spans are merged into one placeholder, named after the span that starts first.
    """

    def mask_batch(texts: pa.Array) -> pa.Array:
        automaton = _build_anchor_automaton()
        return pa.array(
            [
                _mask_spans(value, _find_pii_spans(value, automaton))
                for value in texts.to_pylist()
            ],
            pa.string(),
        )

    return F.when(text.isNotNull(), make_text_udf(mask_batch, pa.string())(text))


def _build_anchor_automaton() -> ahocorasick.Automaton:
    def get_case_variants(keywords: Iterable[str]) -> list[str]:
        return [
            variant
            for keyword in keywords
            for variant in (keyword, keyword.upper(), keyword.capitalize())
        ]

    automaton = ahocorasick.Automaton()
    for anchors, parsers in [
        ("@", (_parse_email, _parse_unicode_mailbox)),
        (get_case_variants(OBFUSCATED_AT_SIGNS), (_parse_obfuscated_mailbox,)),
        ("+", (_parse_phone,)),
        (string.digits, (_parse_ip, _parse_card)),
        (get_case_variants(URL_SCHEME_MARKERS), (_parse_url,)),
        (get_case_variants(ACCOUNT_KEYWORDS), (_parse_account,)),
        (get_case_variants(SECRET_KEYWORDS), (_parse_secret_assignment,)),
        (API_KEY_PREFIXES, (_parse_api_key,)),
    ]:
        for anchor in anchors:
            automaton.add_word(anchor, (len(anchor), parsers))
    automaton.make_automaton()
    return automaton


def _find_pii_spans(text: str, automaton: ahocorasick.Automaton) -> list[Span]:
    spans: set[Span] = set()
    scan_offsets: dict[Parser, int] = {}
    for last_index, (length, parsers) in automaton.iter(text):
        start = last_index + 1 - length
        for parser in parsers:
            if start >= (floor := scan_offsets.get(parser, 0)):
                new_spans, scan_offsets[parser] = parser(
                    text, start, last_index + 1, floor
                )
                spans.update(new_spans)
    return sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1:]))


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _scan_backward(
    characters: frozenset[str], text: str, position: int, floor: int
) -> int:
    while position > floor and text[position - 1] in characters:
        position -= 1
    return position


def _parse_email(text: str, at: int, after: int, floor: int) -> tuple[list[Span], int]:
    start = _scan_backward(LOCAL_PART_CHARACTERS, text, at, floor)
    domain = DOMAIN.match(text, after)
    if start == at or not domain:
        return [], after
    return [("email", start, domain.end())], domain.end()


def _parse_unicode_mailbox(
    text: str, at: int, after: int, floor: int
) -> tuple[list[Span], int]:
    def matches_base_email(start: int, end: int) -> bool:
        return text[start:at].isascii() and bool(DOMAIN.fullmatch(text, after, end))

    spans, scan_offset = _parse_mailbox(text, at, after, floor)
    return [span for span in spans if not matches_base_email(*span[1:])], scan_offset


def _parse_obfuscated_mailbox(
    text: str, at: int, after: int, floor: int
) -> tuple[list[Span], int]:
    space_before = text.endswith(" ", 0, at)
    space_after = text.startswith(" ", after)
    return _parse_mailbox(text, at - space_before, after + space_after, floor)


def _parse_mailbox(
    text: str, at: int, after: int, floor: int
) -> tuple[list[Span], int]:
    start = _scan_backward(UNICODE_LOCAL_PART_CHARACTERS, text, at, floor)
    domain = start < at and UNICODE_DOMAIN.match(text, after)
    return ([("mailbox", start, domain.end())], domain.end()) if domain else ([], after)


def _parse_ip(
    text: str, start: int, _after: int, _floor: int
) -> tuple[list[Span], int]:
    match = DOTTED_NUMBER.match(text, start)
    octets = [octet.lstrip("0").zfill(3) for octet in match[0].split(".")]
    is_valid = len(octets) == 4 and all(
        len(octet) == 3 and octet <= "255" for octet in octets
    )
    return [("ip", *match.span())] if is_valid else [], match.end()


def _parse_card(
    text: str, start: int, _after: int, _floor: int
) -> tuple[list[Span], int]:
    end = GROUPED_NUMBER.match(text, start).end()
    if end - start < 16:
        return [], end
    groups = list(DIGITS.finditer(text, start, end))
    if _is_valid_card("".join(group[0] for group in groups)):
        return [("card", start, end)], end
    # Within a longer digit sequence, accept a card only as one block or four blocks of four.
    embedded_spans = []
    for index, group in enumerate(groups):
        blocks = groups[index : index + 4] if len(group[0]) == 4 else [group]
        has_equal_lengths = all(len(block[0]) == len(group[0]) for block in blocks)
        if has_equal_lengths and _is_valid_card("".join(block[0] for block in blocks)):
            embedded_spans.append(("number", group.start(), blocks[-1].end()))
    return embedded_spans, end


def _is_valid_card(digits: str) -> bool:
    if not 16 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _parse_phone(
    text: str, start: int, after: int, _floor: int
) -> tuple[list[Span], int]:
    match = PHONE_NUMBER.match(text, start)
    if not match:
        return [], after
    groups = list(DIGITS.finditer(text, *match.span()))
    cumulative_digits = accumulate(len(group[0]) for group in groups)
    ends = [
        group.end()
        for group, count in zip(groups, cumulative_digits)
        if 8 <= count <= 15
    ]
    digits_end = groups[-1].end()
    return [
        ("phone" if end == digits_end else "number", start, end) for end in ends[-1:]
    ], digits_end


def _parse_url(text: str, at: int, after: int, floor: int) -> tuple[list[Span], int]:
    start = _scan_backward(SCHEME_CHARACTERS, text, at, floor)
    has_host = text[at] == ":"
    # "://" needs a scheme before it, whereas "tel:" must not be the end of "hotel:".
    if has_host != (start < at):
        return [], after
    address = URL_BODY.match(text, after)[0].rstrip(".,;:!?)]}")
    if has_host:
        is_personal = PERSONAL_URL.search(address)
    else:
        is_personal = "@" in address or len("".join(DIGITS.findall(address))) >= 7
    end = after + len(address)
    return [("url", start, end)] if is_personal else [], end


def _parse_account(
    text: str, start: int, after: int, _floor: int
) -> tuple[list[Span], int]:
    match = not text[start - 1 : start].isalpha() and ACCOUNT_NUMBER.match(text, after)
    if not match:
        return [], after
    value_start = match.start("value")
    ends = [match.end()]
    if match["iban"]:
        # A trailing word such as BIC looks like another group, so use the checksum to find the end.
        group_ends = (
            group.end() for group in IBAN_GROUP.finditer(text, value_start, match.end())
        )
        ends = [
            end
            for end in group_ends
            if _is_valid_iban(text[value_start:end].replace(" ", ""))
        ]
    return ([("account", value_start, ends[-1])], ends[-1]) if ends else ([], after)


def _is_valid_iban(iban: str) -> bool:
    digits = "".join(str(int(character, 36)) for character in iban[4:] + iban[:4])
    return len(iban) >= MIN_IBAN_LENGTH and int(digits) % 97 == 1


def _parse_secret_assignment(
    text: str, _start: int, after: int, _floor: int
) -> tuple[list[Span], int]:
    match = SECRET_ASSIGNMENT.match(text, after)
    return ([("secret", *match.span(1))], match.end()) if match else ([], after)


def _parse_api_key(
    text: str, start: int, after: int, _floor: int
) -> tuple[list[Span], int]:
    match = not text[start - 1 : start].isalnum() and API_KEY_BODY.match(text, after)
    return ([("secret", start, match.end())], match.end()) if match else ([], after)
