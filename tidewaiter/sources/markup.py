"""Extract text from HTML elements by selector.

Matching nested tags requires a stack, which column expressions do not support, so this step runs
in Python workers.
"""

import re
from collections.abc import Sequence
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<script>script|style)(?=[\s/>]){_ATTRIBUTES}>(?P<code>.*?)(?:</(?P=script)\s*>|\Z)
      | (?P<closing>/)?(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")


def extract_element_texts(html: Column, selectors: Sequence[str]) -> Column:
    """Return an array of matching element texts per selector (e.g. `div.a.b`), in document order.

    An element's text includes its descendants' text, with entities decoded and comments removed.
    An unclosed element extends to the end of the page.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        texts = [select_texts(page or "", selectors) for page in pages.to_pylist()]
        return pa.array(texts, pa.list_(pa.list_(pa.string())))

    # Mark the UDF as non-deterministic so the optimizer does not duplicate it into filters.
    return F.arrow_udf(
        extract_batch, ArrayType(ArrayType(StringType()))
    ).asNondeterministic()(html)


def select_texts(page: str, selectors: Sequence[str]) -> list[list[str]]:
    """Extract the matching element texts from a single page. See `extract_element_texts`."""
    parsed_selectors = [selector.split(".") for selector in selectors]
    open_spans: dict[str, list[list]] = {tag: [] for tag, *_ in parsed_selectors}
    spans: list[list[list]] = [[] for _ in parsed_selectors]
    fragments, offset = [], 0
    for token in _MARKUP.finditer(page):
        if token.start() > offset:
            fragments.append(unescape(page[offset : token.start()]))
        offset = token.end()
        tag = (token["tag"] or "").lower()
        if tag not in open_spans:
            if token["code"]:
                fragments.append(token["code"])
        elif not token["closing"]:
            span = [len(fragments), None]
            classes = _parse_classes(token["attributes"])
            open_spans[tag].append(span)
            for (selector_tag, *selector_classes), matches in zip(
                parsed_selectors, spans
            ):
                if tag == selector_tag and classes.issuperset(selector_classes):
                    matches.append(span)
            if token[0].endswith("/>"):
                open_spans[tag].pop()[1] = len(fragments)
        elif open_spans[tag]:
            open_spans[tag].pop()[1] = len(fragments)
    fragments.append(unescape(page[offset:]))
    return [
        ["".join(fragments[start:end]) for start, end in matches] for matches in spans
    ]


def _parse_classes(attributes: str) -> set[str]:
    for name, *value_groups in _ATTRIBUTE.findall(attributes):
        if name.lower() == "class":
            return set(unescape("".join(value_groups)).split())
    return set()
