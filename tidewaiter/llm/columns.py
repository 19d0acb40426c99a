"""Column expressions over texts and arrays. None of them is quadratic in the length of a text."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Tokenize text, by default on ASCII whitespace. Null text yields an empty array."""
    return F.regexp_extract_all(or_empty(text), F.lit(pattern), 0)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` references it inside a loop."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def drop_first(items: Column, count: int) -> Column:
    """Drop the first `count` elements of an array."""
    return F.slice(items, count + 1, F.size(items))


def iterate_doubling(items: Column, step: Callable[[Column, Column], Column]) -> Column:
    """Apply `step(items, stride)` with strides 1, 2, 4 and so on, until they span the array."""
    exponents = F.sequence(F.lit(0), F.floor(F.log2(F.size(items) + 1)).cast("int"))
    strides = F.transform(
        exponents, lambda exponent: F.pow(F.lit(2), exponent).cast("int")
    )
    return F.aggregate(strides, items, step)


def prefix_scan(items: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, such as running sums or maxima, in O(n log n)."""

    def scan_step(totals: Column, stride: Column) -> Column:
        return F.transform(
            totals,
            lambda total, index: F.when(index < stride, total).otherwise(
                combine(totals[index - stride], total)
            ),
        )

    return bind(
        items.cast("array<int>"), lambda bound: iterate_doubling(bound, scan_step)
    )


def ngram_hash(*word_hashes: Column) -> Column:
    """Compute a cheap n-gram hash by combining the `xxhash64` of each word."""
    return reduce(
        lambda acc, word_hash: F.shiftleft(acc, 1).bitwiseXOR(word_hash), word_hashes
    )


def explode_ngrams(docs_df: DataFrame, tokens: Column, *keep_cols: str) -> DataFrame:
    """Return one row per unigram or bigram occurrence, with `keep_cols` and its hash as `ngram`."""
    word = F.col("word")
    next_word = F.col("following")
    bigrams = F.arrays_zip(word, drop_first(word, 1).alias("following"))
    bigram_hash = F.when(
        next_word.isNotNull(), ngram_hash(F.xxhash64(word), F.xxhash64(next_word))
    )
    return (
        docs_df.select(*keep_cols, tokens.alias("word"))
        .select(*keep_cols, F.inline(bigrams))
        .select(
            *keep_cols, F.explode(F.array(F.xxhash64(word), bigram_hash)).alias("ngram")
        )
        .dropna(subset=["ngram"])
    )
