"""Import volumes and prices by product and destination."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewaiter.functions.codes import cn8
from tidewaiter.functions.dates import utc_month
from tidewaiter.functions.numbers import safe_divide, sum_columns
from tidewaiter.functions.text import non_blank, plain_name
from tidewaiter.operators.joins import lookup
from tidewaiter.sinks.scratch import checkpoint
from tidewaiter.tariff.statistics import CN8_KEY, import_benchmarks, sum_amounts

ALL_MONTHS = "ALL"

# Commodity code prefix lengths to aggregate by, from all goods (0) to the full code (10).
CODE_LEVELS = [0, 2, 4, 6, 8, 10]

# A product is frequent if it appears on at least 1 / FREQUENT_ONE_IN of the lines.
FREQUENT_ONE_IN = 500


def trade_rollup(accepted_df: DataFrame) -> DataFrame:
    """Aggregate imports by month, destination and commodity code level, with all subtotals."""
    measure_columns = ["line_count", "quantity", "declared_value", "gross_kg"]
    is_all_countries = F.col("all_countries")
    # Intermediate aggregations stay at importer grain to keep the distinct importer count exact.
    by_code = (
        accepted_df.withColumns(
            {"month": utc_month("received_at"), "line_count": F.lit(1)}
        )
        .groupBy("month", "dest_country", "hs_code", "vat_no")
        .agg(*sum_columns(*measure_columns))
    )
    by_level = (
        by_code.withColumn("code_level", F.explode(F.lit(CODE_LEVELS)))
        .withColumn("code_prefix", F.left("hs_code", "code_level"))
        .groupBy("month", "dest_country", "code_level", "code_prefix", "vat_no")
        .agg(*sum_columns(*measure_columns))
    )
    return (
        by_level.withColumn("month", F.explode(F.array("month", F.lit(ALL_MONTHS))))
        .withColumn("all_countries", F.explode(F.lit([False, True])))
        .withColumn(
            "dest_country",
            F.when(is_all_countries, "").otherwise(F.col("dest_country")),
        )
        .groupBy("month", "all_countries", "dest_country", "code_level", "code_prefix")
        .agg(
            *sum_columns(*measure_columns),
            F.count_distinct(non_blank("vat_no")).alias("importers"),
        )
        .withColumn("gross_kg", F.col("gross_kg").cast("decimal(28,3)"))
    )


def destination_price_gap(accepted_df: DataFrame, stats: DataFrame) -> DataFrame:
    """Compare the declared price per CN8 code and destination with that country's import price."""
    declared_totals = (
        accepted_df.filter(F.col("gross_kg") > 0)
        .groupBy(cn8("hs_code").alias("cn8"), "dest_country")
        .agg(*sum_columns("gross_kg", "declared_value"))
    )
    benchmarks = import_benchmarks(stats).select(
        *CN8_KEY,
        F.col("import_eur_kg").alias("overall_eur_kg"),
        F.when(F.col("status") == "ok", F.col("entries")).alias("entries"),
    )
    dest_entries = F.filter(
        "entries", lambda entry: entry.country == F.col("dest_country")
    )
    return (
        lookup(declared_totals, benchmarks, CN8_KEY)
        .select(
            *CN8_KEY,
            "dest_country",
            "gross_kg",
            safe_divide(F.col("declared_value"), F.col("gross_kg")).alias(
                "declared_eur_kg"
            ),
            "overall_eur_kg",
            safe_divide(
                sum_amounts(dest_entries.import_value_eur),
                sum_amounts(dest_entries.import_kg),
            ).alias("country_eur_kg"),
        )
        .withColumn(
            "price_ratio",
            safe_divide(F.col("declared_eur_kg"), F.col("country_eur_kg")),
        )
    )


def frequent_products(
    accepted_df: DataFrame, one_in_n: int = FREQUENT_ONE_IN
) -> DataFrame:
    """Find product names that appear on at least `1 / one_in_n` of lines, ignoring spacing and case.

    Partial aggregation before the shuffle makes it cheap enough to compute exact counts.
    """
    counts = checkpoint(
        accepted_df.groupBy("name_en")
        .count()
        .groupBy(plain_name("name_en").alias("product"))
        .agg(F.sum("count").alias("estimated_lines"))
    ).filter(F.col("product") != "")
    return counts.withColumn(
        "total_lines", counts.agg(F.sum("estimated_lines")).scalar()
    ).filter(F.col("estimated_lines") * one_in_n >= F.col("total_lines"))
