"""Undervaluation exposure in euros, aggregated by consignment, waybill and importer."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewaiter.functions.dates import utc_month
from tidewaiter.functions.numbers import safe_divide, sum_or_zero, sum_columns
from tidewaiter.functions.text import importer_key, remove_substring
from tidewaiter.manifests.lines import value_per_kg
from tidewaiter.schemas import CONSIGNMENT_KEY, MANIFEST_KEY
from tidewaiter.tariff.table import (
    HS_CODE_KEY,
    is_anti_dumping,
    is_undervalued,
    with_tariff,
)

TOP_WAYBILLS = 20


def value_shortfall() -> Column:
    """Return benchmark price times gross weight minus declared value, in euros, floored at 0."""
    return F.greatest(
        F.col("import_eur_kg") * F.col("gross_kg") - F.col("declared_value"), F.lit(0)
    )


def parse_ad_valorem_rate(duty: Column | str) -> Column:
    """Parse a plain percentage duty into a fraction. Return null for any other duty."""
    percent = F.regexp_extract(
        remove_substring(duty, " "), r"^([0-9]+(?:\.[0-9]+)?)%\z", 1
    )
    return percent.try_cast("double") / 100


def compute_duty_exposure(accepted_lines: DataFrame, tariff: DataFrame) -> DataFrame:
    """Compute duty per consignment and the extra duty if revalued at benchmark prices."""
    rate = F.col("rate")
    value = F.col("declared_value")
    return (
        with_tariff(accepted_lines, tariff, "duty", "import_eur_kg")
        .withColumn("rate", parse_ad_valorem_rate("duty"))
        .groupBy(CONSIGNMENT_KEY)
        .agg(
            sum_or_zero(F.when(rate.isNotNull(), value)).alias("rated_value"),
            sum_or_zero(F.when(rate.isNull(), value)).alias("unrated_value"),
            sum_or_zero(rate * value).alias("duty_eur"),
            sum_or_zero(rate * value_shortfall()).alias("extra_duty_eur"),
        )
    )


def top_undervalued_waybills(
    accepted_lines: DataFrame, tariff: DataFrame, top_n: int = TOP_WAYBILLS
) -> DataFrame:
    """Return the top waybills per month by shortfall, which overvalued lines do not offset."""
    # Spark applies the `top_n` limit per month within each task before the shuffle.
    rank_window = Window.partitionBy("month").orderBy(
        F.desc("shortfall_eur"), *MANIFEST_KEY, "waybill_no"
    )
    return (
        with_tariff(
            accepted_lines.filter(F.col("waybill_no") != ""), tariff, "import_eur_kg"
        )
        .groupBy(*MANIFEST_KEY, "waybill_no")
        .agg(
            utc_month(F.min("received_at")).alias("month"),
            F.sum(value_shortfall()).cast("decimal(38,2)").alias("shortfall_eur"),
            *sum_columns("declared_value"),
        )
        .filter(F.col("shortfall_eur") > 0)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "month",
            "place",
            *MANIFEST_KEY,
            "waybill_no",
            "shortfall_eur",
            "declared_value",
        )
    )


def build_importer_risk_profile(
    accepted_lines: DataFrame, tariff: DataFrame
) -> DataFrame:
    """Aggregate volume and audit findings across manifests by normalized importer VAT number."""
    lines = accepted_lines.withColumns(
        {"importer": importer_key("vat_no"), "value_per_kg": value_per_kg()}
    ).filter(F.col("importer") != "")
    return (
        with_tariff(lines, tariff, "import_eur_kg", "anti_dumping")
        .groupBy("importer")
        .agg(
            F.count_distinct(*MANIFEST_KEY).alias("manifests"),
            F.count_distinct(*HS_CODE_KEY).alias("codes"),
            F.count("*").alias("line_count"),
            *sum_columns("declared_value"),
            F.count(is_undervalued()).alias("judged_lines"),
            F.count_if(is_undervalued()).alias("undervalued_lines"),
            undervalued_share().alias("undervalued_share"),
            sum_or_zero(F.when(is_anti_dumping(), F.col("declared_value"))).alias(
                "antidumping_value"
            ),
            F.count_if(~F.col("is_listed")).alias("unlisted_lines"),
        )
    )


def undervalued_share() -> Column:
    """Aggregate the undervalued fraction of lines that have a verdict; null if none do."""
    return safe_divide(F.count_if(is_undervalued()), F.count(is_undervalued()))
