"""Predict a product's four-digit HS heading from its names and material.

Each term (a word or n-gram) casts a weighted vote for the headings it was most often declared
under. The model is a DataFrame of those votes, so neither the vocabulary nor the set of headings
has to fit on one machine.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewaiter.functions.codes import heading
from tidewaiter.functions.text import ngrams
from tidewaiter.operators.joins import lookup
from tidewaiter.schemas import LINE_KEY

TEXT_COLUMNS = ["name_en", "name_zh", "material"]

# A term votes for its most frequent heading and for any with at least this share of its weight.
MIN_SHARE = 0.1

# Pseudo-count added to each term's total weight, which reduces the influence of rare terms.
SMOOTHING = 1.0

# Fallback term added to every text, so out-of-vocabulary texts get the most frequent heading.
_ANY_TEXT = "*"


def fit(lines: DataFrame) -> DataFrame:
    """Fit the model, returning a `vote` weight for each retained (`term`, `heading`) pair."""
    # Log-scale the counts: a thousand shipments of a product are little more evidence than ten.
    term_weights = (
        lines.groupBy(*TEXT_COLUMNS, heading("hs_code").alias("heading"))
        .agg(F.log1p(F.count("*")).cast("decimal(18,6)").alias("weight"))
        .select(F.explode(_extract_terms()).alias("term"), "heading", "weight")
        .groupBy("term", "heading")
        .agg(F.sum("weight").alias("weight"))
    )
    # Headings have four digits, which bounds the size of each window partition.
    term_window = Window.partitionBy("term")
    weight = F.col("weight")
    return (
        term_weights.withColumns(
            {
                "share": weight / (F.sum(weight).over(term_window) + SMOOTHING),
                "place": F.row_number().over(
                    term_window.orderBy(weight.desc(), "heading")
                ),
            }
        )
        .filter((F.col("place") == 1) | (F.col("share") >= MIN_SHARE))
        .select(
            "term", "heading", F.pow("share", 2).cast("decimal(18,16)").alias("vote")
        )
    )


def score(model: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each line's declared and suggested heading. Each distinct text is scored once."""
    terms = (
        lines.select(TEXT_COLUMNS)
        .distinct()
        .withColumn("term", F.explode(_extract_terms()))
    )
    votes = F.col("votes")
    suggestions = (
        lookup(terms, model, ["term"], "inner")
        .groupBy(*TEXT_COLUMNS, "heading")
        .agg(F.sum("vote").alias("votes"))
        .groupBy(TEXT_COLUMNS)
        .agg(
            F.min_by("heading", F.struct(-votes, "heading")).alias("suggested_heading"),
            (F.max(votes) / (F.sum(votes) + MIN_SHARE)).alias("confidence"),
        )
    )
    declared = heading("hs_code")
    return lookup(lines, suggestions, TEXT_COLUMNS, "inner").select(
        *LINE_KEY,
        declared.alias("declared_heading"),
        "suggested_heading",
        "confidence",
        (declared != F.col("suggested_heading")).alias("disagrees"),
    )


def quality(scores: DataFrame) -> dict[str, float]:
    """Return accuracy: the fraction of lines whose suggested and declared headings match."""
    is_match = (~F.col("disagrees")).cast("int")
    return scores.agg(F.avg(is_match).alias("accuracy")).first().asDict()


def _extract_terms() -> Column:
    english_name = F.lower("name_en")
    return F.array_distinct(
        F.concat(
            F.regexp_extract_all(english_name, F.lit(r"\p{L}+"), 0),
            F.regexp_extract_all(
                english_name, F.lit(r"(?<!\p{L})(?=(\p{L}+ \p{L}+))"), 1
            ),
            ngrams(F.concat("name_zh", F.lit("$")), 2),
            ngrams(F.concat("name_zh", F.lit("$")), 3),
            F.array(
                F.concat(F.lit("material:"), F.lower("material")), F.lit(_ANY_TEXT)
            ),
        )
    )
