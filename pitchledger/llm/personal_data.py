"""PII detection and masking for email addresses, IP addresses, card numbers and phone numbers.

Each text is scanned in its original form and again after deobfuscation. Detection is linear in the
text length and requires no shuffle.
"""

import re
import string
from bisect import bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from pitchledger.functions import ColumnOrName
from pitchledger.llm.disguises import OBFUSCATION_PATTERN, Span, deobfuscate
from pitchledger.llm.words import map_texts

_RESULT_SCHEMA = "spans array<struct<kind string, start bigint, end bigint, disguised boolean>>, masked string"

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"


class Finding(NamedTuple):
    """A PII match at code point offsets ``[start, end)`` in the original text."""

    kind: str
    start: int
    end: int
    disguised: bool


def with_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``spans`` and ``masked_text`` columns using :func:`detect_personal_data`."""
    detection = detect_personal_data()
    masked = coalesce(detection["masked"], "text")
    return docs.withColumns({"spans": detection["spans"], "masked_text": masked})


def detect_personal_data(text: ColumnOrName = "text") -> Column:
    """Return a struct of PII ``spans`` and the ``masked`` text, which is null if there are no spans.

    Spans are sorted by start, kind and end. Spans of different kinds may overlap, as may a plain
    span and an obfuscated one that extends beyond it. Overlapping spans are masked together, with a
    tag such as ``[EMAIL]`` for the first finding. Null and empty texts have no spans. Texts are
    never truncated, and each row's result depends only on its own text.
    """
    result_type = to_arrow_type(DataType.fromDDL(_RESULT_SCHEMA))

    def detect_batch(batch: list[bytes]) -> pa.Array:
        texts = [text.decode(errors="replace") for text in batch]
        # Prefilter with one fast regex pass each for possible plain and obfuscated PII.
        maybe_plain, maybe_obfuscated = (
            pc.match_substring_regex(
                pa.array(texts, pa.large_string()), pattern
            ).to_pylist()
            for pattern in ("[0-9@]", OBFUSCATION_PATTERN)
        )
        findings = map(_collect_findings, texts, maybe_plain, maybe_obfuscated)
        results = [
            (spans, _mask_findings(t, spans) if spans else None)
            for t, spans in zip(texts, findings)
        ]
        return pa.array(results, result_type)

    return map_texts(detect_batch, _RESULT_SCHEMA, text)


def _collect_findings(text: str, plain: bool, suspect: bool) -> list[Finding]:
    deobfuscated, to_source_span = deobfuscate(text) if suspect else (text, None)
    findings = []
    for kind, detect in _DETECTORS.items():
        plain_spans = list(detect(text)) if plain else []
        findings += (Finding(kind, *span, False) for span in plain_spans)
        if deobfuscated != text:
            source_spans = (to_source_span(*span) for span in detect(deobfuscated))
            findings += (
                Finding(kind, *s, True)
                for s in source_spans
                if not _is_span_covered(s, plain_spans)
            )
    return sorted(
        findings,
        key=lambda finding: (finding.start, PII_KINDS.index(finding.kind), finding.end),
    )


def _is_span_covered(span: Span, sorted_spans: list[Span]) -> bool:
    index = bisect_right(sorted_spans, span[0], key=lambda other: other[0])
    return index > 0 and span[1] <= sorted_spans[index - 1][1]


def _mask_findings(text: str, findings: list[Finding]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in findings:
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _find_email_spans(text: str) -> Iterator[Span]:
    """Yield email spans, scanning back from each domain for its local part to avoid quadratic time."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            yield start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start()


def _make_regex_detector(
    pattern: str, is_valid: Callable[[str], bool]
) -> Callable[[str], Iterator[Span]]:
    """Build a detector that finds leftmost non-overlapping matches and yields the valid spans."""
    find_matches = re.compile(pattern).finditer
    return lambda text: (
        match.span() for match in find_matches(text) if is_valid(match[0])
    )


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def _is_ip_address(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card_number(text: str) -> bool:
    digits = _extract_digits(text)
    luhn_doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 14 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(luhn_doubled)) % 10 == 0


_DETECTORS = {
    "email": _find_email_spans,
    "ip": _make_regex_detector(
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address
    ),
    "card": _make_regex_detector(r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": _make_regex_detector(
        r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 10 <= len(_extract_digits(text)) <= 15
    ),
}
PII_KINDS = tuple(_DETECTORS)
