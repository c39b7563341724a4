"""Transducers that reverse common identifier obfuscations while tracking source offsets.

They run in order: homoglyphs, spelled-out digits, then spelled-out or bracketed "at" and "dot". A
span of the normalized text can be mapped back through each step to the original characters.
"""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass

# Maps Cyrillic and Greek letters and some punctuation to the ASCII characters they resemble.
# Compatibility forms (e.g. full-width) and digits from other scripts are handled via unicodedata.
_HOMOGLYPHS = str.maketrans(
    "АВСЕНІЈКМОРЅТХУасԁеһіјорԛѕԝхуΑΒΕΗΙΚΜΝΟΡΤΧΥΖαικορυν。·−",
    "ABCEHIJKMOPSTXYacdehijopqswxyABEHIKMNOPTXYZaikopuv..-",
)
_DIGIT_NAMES = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)
_DIGIT_NAMES_PATTERN = "|".join(_DIGIT_NAMES)

# RE2 prefilter that matches every text in which a transducer could reveal an identifier.
OBFUSCATION_PATTERN = (
    r"[^\x00-\x7FÀ-ÿ]"
    rf"|(?i:\b(?:{_DIGIT_NAMES_PATTERN}|dot)\b|plus ?[0-9]|[\[({{<] ?at|\sat [a-z0-9-]+\.[a-z0-9])"
    r"|[ \[({<]@|@ |[\[({<] ?\.|\b[0-9][ -][0-9]\b"
)

Span = tuple[int, int]


@dataclass(frozen=True)
class RewriteResult:
    """A transducer's output text, with the output and input span of each replacement."""

    text: str
    new_spans: list[Span]
    old_spans: list[Span]

    def source_of(self, start: int, end: int) -> Span:
        """Map a non-empty output span back to its input span."""
        return (
            self._source_of_character(start)[0],
            self._source_of_character(end - 1)[1],
        )

    def _source_of_character(self, offset: int) -> Span:
        span_index = bisect_right(self.new_spans, offset, key=lambda span: span[0]) - 1
        if span_index >= 0:
            if offset < self.new_spans[span_index][1]:
                return self.old_spans[span_index]
            offset += self.old_spans[span_index][1] - self.new_spans[span_index][1]
        return offset, offset + 1


@dataclass(frozen=True)
class Transducer:
    """Replaces the matches of a pattern in a single left-to-right pass."""

    pattern: re.Pattern
    replace: Callable[[re.Match], str]

    def apply(self, text: str) -> RewriteResult:
        """Rewrite the text and record the spans of each replacement."""
        parts = []
        new_spans = []
        old_spans = []
        cursor = 0
        shift = 0
        for match in self.pattern.finditer(text):
            if (replacement := self.replace(match)) != match[0]:
                start, end = match.span()
                parts += text[cursor:start], replacement
                old_spans.append((start, end))
                new_spans.append((start + shift, start + shift + len(replacement)))
                cursor = end
                shift = shift + len(replacement) - (end - start)
        return RewriteResult("".join(parts) + text[cursor:], new_spans, old_spans)


def _normalize_character(match: re.Match) -> str:
    char = match[0]
    category = unicodedata.category(char)
    if category == "Nd":
        return str(unicodedata.digit(char))
    normalized = {"Cf": "", "Pd": "-", "Zs": " "}.get(category)
    if normalized is None:
        normalized = unicodedata.normalize("NFKC", char).translate(_HOMOGLYPHS)
    return normalized if normalized.isascii() and len(normalized) <= 1 else char


def _replace_at_if_email(match: re.Match) -> str:
    """Replace "at" with "@" only after a username-like word or before an obfuscated dot.

    A bare "at" is usually prose, as in "look at example.org".
    """
    local_part = re.split(
        r"[^\w.+-]", match.string[max(match.start() - 64, 0) : match.start()]
    )[-1]
    looks_like_username = re.search(r"[A-Za-z][0-9._+]|[0-9][A-Za-z]", local_part)
    return "@" if match["spelled"] or looks_like_username else match[0]


def _bracketed_pattern(word: str, symbol: str) -> str:
    return rf" ?[\[({{<] ?(?:{word}|{re.escape(symbol)}) ?[\])}}>] ?"


def _compile_pattern(pattern: str) -> re.Pattern:
    return re.compile(pattern, re.IGNORECASE | re.ASCII)


_DOT = rf"(?:{_bracketed_pattern('dot', '.')}| dot )"
_TRANSDUCERS = (
    Transducer(re.compile(r"[^\x00-\x7FÀ-ÿ]"), _normalize_character),
    Transducer(
        _compile_pattern(rf"(?u:\b)(?:{_DIGIT_NAMES_PATTERN})(?u:\b)"),
        lambda match: str(_DIGIT_NAMES.index(match[0].lower())),
    ),
    Transducer(_compile_pattern(r"\bplus ?(?=[0-9])"), lambda match: "+"),
    # Join single digits separated by spaces or hyphens into one number.
    Transducer(_compile_pattern(r"[ -](?<=\b[0-9].)(?=[0-9]\b)"), lambda match: ""),
    Transducer(
        _compile_pattern(rf"\b(?:{_bracketed_pattern('at', '@')}| @ )\b"),
        lambda match: "@",
    ),
    Transducer(
        _compile_pattern(rf"\b at (?=[a-z0-9-]++(?:\.[a-z]|(?P<spelled>{_DOT})[a-z]))"),
        _replace_at_if_email,
    ),
    Transducer(_compile_pattern(rf"\b{_DOT}\b"), lambda match: "."),
)


def deobfuscate(text: str) -> tuple[str, Callable[[int, int], Span]]:
    """Return the normalized text and a function that maps its spans back to the original."""
    steps = []
    for transducer in _TRANSDUCERS:
        steps.append(transducer.apply(text))
        text = steps[-1].text

    def to_source_span(start: int, end: int) -> Span:
        for step in reversed(steps):
            start, end = step.source_of(start, end)
        return start, end

    return text, to_source_span
