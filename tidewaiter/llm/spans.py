"""Column expressions for finding, formatting and redacting text spans.

A span is a struct of `kind`, `start` and `end`. Offsets count code points; the end is exclusive.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewaiter.llm.columns import bind, or_empty, prefix_scan

SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"
BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")

Slicer = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class Rule:
    """A rule that finds the leftmost non-overlapping matches of `pattern` that pass `accepts`.

    Rejected matches are dropped and not searched for nested matches. Texts that do not contain
    the substring `needs` are skipped.
    """

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] = lambda match: F.lit(True)
    needs: str = ""

    def find(self, text: Column) -> Column:
        """Return the matching spans in order, or an empty array for a null text."""

        def locate_matches(matches: Column) -> Column:
            # Spark does not return match offsets, so derive them from the gap and match lengths.
            gaps = F.slice(F.split(text, self.pattern), 1, F.size(matches))
            lengths = F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
            spans = F.zip_with(
                matches, prefix_scan(lengths, add), self._span_if_accepted
            )
            return F.when(F.size(matches) > 0, F.array_compact(spans))

        matches = F.regexp_extract_all(text, F.lit(self.pattern), 0)
        return or_empty_spans(
            F.when(text.contains(self.needs), bind(matches, locate_matches))
        )

    def _span_if_accepted(self, match: Column, end: Column) -> Column:
        return F.when(
            self.accepts(match), span(F.lit(self.kind), end - F.length(match), end)
        )


def span(kind: Column, start: Column, end: Column) -> Column:
    return F.struct(kind.alias("kind"), start.alias("start"), end.alias("end"))


def or_empty_spans(spans: Column) -> Column:
    return F.coalesce(spans, F.array().cast(SPANS_TYPE))


def find_all(text: Column, rules: Sequence[Rule]) -> Column:
    """Return the spans of all rules, sorted by start offset and then by rule order."""
    return sort_by_start(F.concat(*(rule.find(text) for rule in rules)))


def sort_by_start(spans: Column) -> Column:
    """Sort spans by start offset. The sort is stable."""
    return F.array_sort(spans, lambda a, b: a["start"] - b["start"])


def filter_by_kind(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` entries."""
    entries = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(entries, ",")


def bind_slicer(text: Column, func: Callable[[Slicer], Column]) -> Column:
    """Return `func(slice_text)`, where `slice_text(start, end)` extracts a substring of `text`.

    `substring` scans UTF-8 from the start on every call. A UTF-32 slice costs only its own length.
    """

    def apply_with_slicer(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            slice_bytes = F.substring(utf32_bytes, start * 4 + 1, (end - start) * 4)
            return F.decode(F.concat(F.lit(BYTE_ORDER_MARK), slice_bytes), "UTF-32")

        return func(slice_text)

    return bind(F.encode(text, "UTF-32"), apply_with_slicer)


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with its kind in brackets, such as `[EMAIL]`.

    Spans must be sorted by start offset. Overlapping spans merge into one placeholder, named after
    the first. Texts without spans, including nulls, are returned unchanged.
    """

    def build_redacted_text(slice_text: Slicer, offsets: Column) -> Column:
        def build_segment(current_span: Column, index: Column) -> Column:
            placeholder = F.format_string("[%s]", F.upper(current_span["kind"]))
            segment = F.concat(
                slice_text(offsets[index], current_span["start"]), placeholder
            )
            return or_empty(F.when(current_span["start"] >= offsets[index], segment))

        head = F.array_join(F.transform(spans, build_segment), "")
        return F.concat(head, slice_text(F.element_at(offsets, -1), F.length(text)))

    max_ends = prefix_scan(F.array_prepend(spans["end"], 0), F.greatest)
    redacted = bind_slicer(
        text,
        lambda slice_text: bind(
            max_ends, lambda offsets: build_redacted_text(slice_text, offsets)
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)
