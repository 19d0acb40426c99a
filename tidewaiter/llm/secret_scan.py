"""Credential detection using known patterns and sliding-window entropy, in pure Spark SQL.

A key in an unknown format is still a near-random string over some alphabet. Each long run of
characters from an alphabet is a candidate, and is reported if any window has high Shannon entropy.
Windows catch keys that padding or a long low-entropy prefix would mask in a whole-run score.
"""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewaiter.llm.columns import bind
from tidewaiter.llm.spans import Rule, find_all

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KNOWN_SECRET_RULES = (
    Rule(
        "assign",
        ASSIGNMENT_PATTERN,
        lambda text: F.length(F.regexp_extract(text, ASSIGNMENT_PATTERN, 2)) >= 12,
    ),
    Rule("access", "AKIA[A-Z0-9]{14,}", needs="AKIA"),
    Rule("hex", "[0-9a-f]{16,}"),
)

# High-entropy false positives: UUIDs, integrity checksums, placeholders,
# alphabets, plain numbers, and words, identifiers or paths made of words.
ALLOWLIST_PATTERNS = (
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^sha(1|256|384|512)-",
    r"(?i)example|placeholder|changeme",
    r"(?i)abcdefgh|01234567",
    r"^[0-9]++$",
    r"^(?:[A-Z]?[a-z]{2,}+|[/_+-][0-9]*+)++$",
    r"^[A-Z/_-]++$",
)

# Fixed-point unit for sums of count * log2(count), to avoid rounding drift as the window slides.
ENTROPY_UNIT = 1e-9


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet with its `window` size and entropy threshold in bits per character."""

    alphabet: str
    window: int
    min_entropy: float

    def peak_entropy(self, candidate: Column) -> Column:
        """Return the maximum window entropy of a candidate that is at least one window long.

        A window's entropy is log2(w) - sum(c * log2(c)) / w over its character counts c. Each
        step changes two counts, so the sum is updated incrementally.
        """
        terms = [
            round(c * math.log2(max(c, 1)) / ENTROPY_UNIT)
            for c in range(self.window + 1)
        ]
        deltas = F.lit([high - low for low, high in zip(terms, terms[1:])]).cast(
            "array<long>"
        )

        def make_state(counts: Column, total: Column, min_total: Column) -> Column:
            return F.struct(
                counts.alias("counts"), total.alias("total"), min_total.alias("least")
            )

        def slide_window(acc: Column, step: Column) -> Column:
            counts = acc["counts"]
            incoming = step["enters"]
            outgoing = step["leaves"]
            decrement = F.coalesce(deltas[counts[outgoing] - 1], F.lit(0))
            total = acc["total"] - decrement + deltas[counts[incoming]]
            new_counts = F.transform(
                counts,
                lambda n, i: F.when(i == incoming, n + 1)
                .when(i == outgoing, n - 1)
                .otherwise(n),
            )
            min_total = F.when(outgoing.isNull(), total).otherwise(
                F.least(acc["least"], total)
            )
            return F.when(incoming == outgoing, acc).otherwise(
                make_state(new_counts, total, min_total)
            )

        def build_steps(symbols: Column) -> Column:
            return F.transform(
                symbols,
                lambda symbol, i: F.struct(
                    symbol.alias("enters"),
                    F.get(symbols, i - self.window).alias("leaves"),
                ),
            )

        alphabet = F.lit(self.alphabet)
        symbols = F.transform(
            F.split(candidate, ""), lambda c: F.instr(alphabet, c) - 1
        )
        initial_state = make_state(
            F.array_repeat(F.lit(0), len(self.alphabet)), F.lit(0), F.lit(0)
        )
        initial_state = initial_state.cast(
            "struct<counts:array<int>,total:long,least:long>"
        )
        min_total = F.aggregate(
            bind(symbols, build_steps), initial_state, slide_window
        )["least"]
        return math.log2(self.window) - min_total * ENTROPY_UNIT / self.window

    def rule(self, allowed: Sequence[str]) -> Rule:
        def is_secret(candidate: Column) -> Column:
            is_high_entropy = self.peak_entropy(candidate) >= self.min_entropy
            is_allowlisted = candidate.rlike(
                "|".join(f"(?:{pattern})" for pattern in allowed)
            )
            return ~is_allowlisted & is_high_entropy if allowed else is_high_entropy

        return Rule(
            "entropy", f"[{re.escape(self.alphabet)}]{{{self.window},}}", is_secret
        )


# Hexadecimal, base32, and base64 with its URL-safe variant. About 95% of random windows reach
# the threshold, and a key longer than one window has several chances to be detected.
CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, 24, 3.15),
    CharacterClass(string.ascii_uppercase + "234567", 20, 3.5),
    CharacterClass(string.ascii_letters + string.digits + "+/_-", 20, 3.8),
)


def find_secrets(
    docs: DataFrame,
    *,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: Sequence[str] = ALLOWLIST_PATTERNS,
) -> DataFrame:
    """Add `spans`, the secrets in each row's `text` sorted by start offset, without a shuffle.

    The kinds are `assign`, `access` and `hex`, which are always reported, and `entropy` for a
    high-entropy run that matches no `allowed` pattern. Spans of different kinds may overlap, and
    ties on the start offset follow the order above. Use `spans.redact` to remove them from a text.

    Null and empty texts have no spans, and long texts are scanned in full. All rows are preserved,
    including those with null or duplicate ids, and empty input returns no rows. Other columns are
    preserved, but an existing `spans` column is overwritten.
    """
    return docs.withColumn("spans", secret_spans(F.col("text"), classes, allowed))


def secret_spans(
    text: Column,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: Sequence[str] = ALLOWLIST_PATTERNS,
) -> Column:
    """Return the same spans as `find_secrets` for any text column."""

    def deduplicate(spans: Column) -> Column:
        # A run may match several character classes. `array_distinct` is quadratic on structs.
        return F.filter(
            spans,
            lambda span, i: ~F.array_contains(
                F.slice(spans, i + 2, len(classes)), span
            ),
        )

    rules = [*KNOWN_SECRET_RULES, *(char_class.rule(allowed) for char_class in classes)]
    return bind(find_all(text, rules), deduplicate)
