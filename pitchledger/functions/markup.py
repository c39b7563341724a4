"""Extract text from HTML elements selected by tag and class.

Finding the end of an element requires tracking nested tags, which no built-in Spark function can
do. Each page is therefore tokenized once in Python, and its start and end tags are matched with a
stack. Pages are passed to Python in Arrow batches, and parsing time is linear in page length.
"""

import html
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import lru_cache
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from pitchledger.functions import ColumnOrName

# Comments, scripts and style sheets are each matched as one token, so markup inside them is never
# parsed as an element. An unterminated token extends to the end of the page.
_MARKUP = re.compile(
    r"""(<(?:
        !--.*?(?:-->|\Z)
      | script(?=[\s/>]).*?(?:</script\s*+>|\Z)
      | style(?=[\s/>]).*?(?:</style\s*+>|\Z)
      | /?[a-z](?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+>?
      | [!?][^>]*+>?
    ))""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_TAG_NAME = re.compile(r"<(/?)([A-Za-z][^\s/>]*)")
_ATTRIBUTE = re.compile(
    r"""([^\s/>][^\s/>=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?"""
)
_TAG_CACHE_SIZE = 1024
_PAGE_BATCH_SIZE = 64


def select_records(
    page: ColumnOrName, record_selector: str, fields: Mapping[str, Sequence[str]]
) -> Column:
    """Return one struct of strings per element matching ``record_selector``, in document order.

    A selector is a tag and one exact, case-sensitive class name, such as ``div.name``. Each field
    is a path of selectors, each taking the first match inside the previous one. The field's value
    is the element's text content with tags removed, entities decoded and surrounding whitespace
    stripped, or null if any selector in the path has no match.
    """
    paths = dict(fields)
    arrow_type = pa.list_(pa.struct([(name, pa.string()) for name in paths]))

    @arrow_udf(f"array<struct<{', '.join(f'{name}: string' for name in paths)}>>")
    def read_records(pages: pa.Array) -> pa.Array:
        # Use a bounded LRU cache: a site's pages repeat a few tags, mixed with many unique links.
        parse_tag = lru_cache(_TAG_CACHE_SIZE)(_parse_tag)
        page_indexes = (_PageIndex(markup.as_py() or "", parse_tag) for markup in pages)
        records = (
            index.records(record_selector, paths.values()) for index in page_indexes
        )
        # Convert in small batches because Python objects use far more memory than Arrow arrays.
        chunks = [
            pa.array(batch, arrow_type) for batch in batched(records, _PAGE_BATCH_SIZE)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return read_records(page)


class _PageIndex:
    """Index of a page's text nodes and each element's start and end positions among them."""

    def __init__(self, markup: str, parse_tag: Callable):
        tokens = _MARKUP.split(markup)
        self._texts = tokens[::2]
        self._starts = defaultdict(list)
        self._ends = {}
        stack, depths = [], defaultdict(int)
        for position, (name, is_closing, selectors) in enumerate(
            map(parse_tag, tokens[1::2]), 1
        ):
            if selectors is not None:
                stack.append((name, position))
                depths[name] += 1
                for selector in selectors:
                    self._starts[selector].append(position)
            # An end tag implicitly closes any unclosed elements nested inside its element.
            while is_closing and depths[name]:
                innermost, start = stack.pop()
                depths[innermost] -= 1
                self._ends[start] = position
                is_closing = innermost != name
        self._ends.update((start, len(self._texts)) for _, start in stack)

    def records(self, selector: str, paths) -> list[tuple]:
        return [
            tuple([self._text(pos, path) for path in paths])
            for pos in self._starts[selector]
        ]

    def _text(self, start: int, path: Sequence[str]) -> str | None:
        for selector in path:
            candidates = self._starts[selector]
            first = bisect_right(candidates, start)
            if first == len(candidates) or candidates[first] >= self._ends[start]:
                return None
            start = candidates[first]
        return "".join(map(_decode, self._texts[start : self._ends[start]])).strip()


def _decode(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # A numeric character reference with thousands of digits must not fail the whole job.
        return text


def _parse_tag(token: str) -> tuple[str | None, bool, set[str] | None]:
    """Return a token's tag name, whether it closes an element, and selectors if it opens one."""
    tag = _TAG_NAME.match(token)
    if not tag or (name := tag[2].lower()) in ("script", "style"):
        return None, False, None
    if tag[1] or not token.endswith(">"):
        return name, bool(tag[1]), None
    attributes = list(_ATTRIBUTE.finditer(token, tag.end()))
    classes = next(
        ("".join(a.groups("")[1:]) for a in attributes if a[1].lower() == "class"), ""
    )
    # A trailing slash in an unquoted value, as in href=/a/>, is part of that value.
    is_self_closing = token.endswith("/>", attributes[-1].end() if attributes else 0)
    return (
        name,
        is_self_closing,
        {f"{name}.{css_class}" for css_class in _decode(classes).split()},
    )
