"""Compare declared prices with other declarations, without requiring an official benchmark."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewaiter.audit.report import ITEM_KEYS
from tidewaiter.functions.dates import utc_day
from tidewaiter.functions.numbers import safe_divide, sum_columns
from tidewaiter.manifests.lines import deduplicate_lines, value_per_kg
from tidewaiter.operators.clipping import clip_outliers
from tidewaiter.operators.joins import lookup
from tidewaiter.operators.medians import compute_medians
from tidewaiter.operators.skew import HotKeys
from tidewaiter.schemas import LINE_KEY
from tidewaiter.sinks.scratch import checkpoint
from tidewaiter.tariff.table import HS_CODE_KEY

MIN_PEER_LINES = 20
OUTLIER_DEVIATIONS = 5
CLIP_DEVIATIONS = 3
TRAILING_DAYS = 30

# The relative rank error of a price percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def get_priced_lines(lines: DataFrame) -> DataFrame:
    """Filter to lines with a non-zero gross weight and add a `value_per_kg` column."""
    return lines.filter(F.col("gross_kg") != 0).withColumn(
        "value_per_kg", value_per_kg()
    )


def get_importer_purchases(accepted_df: DataFrame) -> DataFrame:
    """Filter to lines with a VAT number, a positive declared value and a positive gross weight."""
    return accepted_df.filter(
        (F.col("vat_no") != "")
        & (F.col("declared_value") > 0)
        & (F.col("gross_kg") > 0)
    )


def peer_price_outliers(valid_df: DataFrame) -> DataFrame:
    """Find value-per-kilogram outliers within each code using median absolute deviation (MAD)."""
    lines = get_priced_lines(valid_df)
    histogram = checkpoint(
        deduplicate_lines(lines).groupBy(*HS_CODE_KEY, "value_per_kg").count()
    )
    hot_keys = HotKeys.find(histogram, HS_CODE_KEY)
    median = F.col("median").cast("decimal(28,4)")
    code_medians = (
        compute_medians(histogram, HS_CODE_KEY, "value_per_kg", hot_keys)
        .filter(F.col("count") >= MIN_PEER_LINES)
        .select(*HS_CODE_KEY, median.alias("median_value"))
    )
    difference = F.col("value_per_kg") - F.col("median_value")
    histogram_with_medians = lookup(histogram, code_medians, HS_CODE_KEY, "inner")
    deviations = histogram_with_medians.withColumn("deviation", F.abs(difference))
    median_deviations = checkpoint(
        compute_medians(
            deviations, [*HS_CODE_KEY, "median_value"], "deviation", hot_keys
        )
        .filter(median > 0)
        .select(*HS_CODE_KEY, "median_value", median.alias("median_deviation"))
    )
    outliers = lookup(lines, median_deviations, HS_CODE_KEY, "inner").filter(
        F.abs(difference) > OUTLIER_DEVIATIONS * F.col("median_deviation")
    )
    direction = F.when(difference < 0, "low").otherwise("high").alias("direction")
    return deduplicate_lines(outliers).select(
        *LINE_KEY,
        *HS_CODE_KEY,
        "value_per_kg",
        "median_value",
        "median_deviation",
        direction,
    )


def trailing_price_drops(accepted_df: DataFrame) -> DataFrame:
    """Compute daily prices per importer and code, flagging those below half the trailing price."""
    series_key = ["vat_no", *HS_CODE_KEY]
    # Each series has one row per day, so window partitions stay small.
    trailing_window = (
        Window.partitionBy(series_key)
        .orderBy(F.unix_date("day"))
        .rangeBetween(-TRAILING_DAYS, -1)
    )
    value = F.col("declared_value")
    weight = F.col("gross_kg")
    trailing_value = F.col("past_value")
    trailing_weight = F.col("past_kg")
    daily_price = safe_divide(value, weight)
    trailing_price = safe_divide(trailing_value, trailing_weight)
    is_price_drop = F.coalesce(
        _exact_product(value * 2, trailing_weight)
        < _exact_product(trailing_value, weight),
        daily_price * 2 < trailing_price,
        F.lit(False),
    )
    return (
        get_importer_purchases(accepted_df)
        .groupBy(*series_key, utc_day("received_at").alias("day"))
        .agg(*sum_columns("declared_value", "gross_kg"))
        .withColumns(
            {
                "past_value": F.sum(value).over(trailing_window),
                "past_kg": F.sum(weight).over(trailing_window),
                "trailing_days": F.count("*").over(trailing_window),
            }
        )
        .select(
            *series_key,
            "day",
            daily_price.alias("day_eur_kg"),
            trailing_price.alias("trailing_eur_kg"),
            "trailing_days",
            is_price_drop.alias("dropped"),
        )
    )


def _exact_product(value: Column, weight_kg: Column) -> Column:
    """Multiply euros by weight in grams, avoiding the decimal rounding Spark applies with kilograms.

    Returns null in the unlikely case that the product overflows 34 digits.
    """
    return F.try_multiply(value, (weight_kg * 1000).cast("decimal(38,0)"))


def price_bands(accepted_df: DataFrame) -> DataFrame:
    """Compute the approximate 10th, 50th and 90th percentiles of value per kilogram by code."""
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    percentiles = F.percentile_approx(
        "value_per_kg", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        get_priced_lines(accepted_df)
        .groupBy(HS_CODE_KEY)
        .agg(
            F.count("*").alias("line_count"),
            *(percentiles[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def clipped_peer_benchmarks(valid_df: DataFrame) -> DataFrame:
    """Compute the geometric mean item price per code after iteratively removing all outliers."""
    items = get_priced_lines(valid_df).select(ITEM_KEYS).distinct()
    log_prices = items.groupBy(*HS_CODE_KEY, F.log("value_per_kg").alias("x")).count()
    return (
        clip_outliers(checkpoint(log_prices).dropna(), HS_CODE_KEY, CLIP_DEVIATIONS)
        .withColumn("mean", F.exp("mean"))
        .withColumnsRenamed({"passes": "rounds", "mean": "peer_eur_kg"})
    )
