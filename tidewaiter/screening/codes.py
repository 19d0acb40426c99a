"""Detect commodity codes that suggest data entry errors or duty evasion."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewaiter.functions.codes import heading
from tidewaiter.functions.text import extract_product_url
from tidewaiter.manifests.lines import deduplicate_lines
from tidewaiter.operators import windows
from tidewaiter.operators.joins import lookup
from tidewaiter.operators.similarity import edit_distance_join
from tidewaiter.operators.windows import Windows
from tidewaiter.schemas import LINE_KEY
from tidewaiter.sinks.scratch import checkpoint
from tidewaiter.tariff.enrichment import filter_unlisted_codes
from tidewaiter.tariff.table import (
    HS_CODE_KEY,
    is_anti_dumping,
    get_listed_codes,
    with_tariff,
)

MAX_EDIT_DISTANCE = 2
MAX_SUGGESTIONS = 3


def product_code_conflicts(accepted_df: DataFrame) -> DataFrame:
    """For products declared under multiple codes, return each code with the most frequent one."""
    code_counts = checkpoint(
        accepted_df.withColumn("product", extract_product_url(F.col("product_url")))
        .dropna(subset=["product"])
        .groupBy("product", *HS_CODE_KEY)
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("vat_no").alias("importers"),
        )
    )
    most_frequent_codes = (
        code_counts.groupBy("product")
        .agg(
            F.min_by("hs_code", F.struct(-F.col("line_count"), "hs_code")).alias(
                "usual_code"
            ),
            F.count("*").alias("codes"),
        )
        .filter(F.col("codes") > 1)
        .drop("codes")
    )
    return lookup(code_counts, most_frequent_codes, ["product"], "inner").withColumn(
        "same_heading", heading("hs_code") == heading("usual_code")
    )


def nearest_known_codes(valid_df: DataFrame, tariff: DataFrame) -> DataFrame:
    """Suggest the closest tariff codes by edit distance as corrections for each unlisted code."""
    unlisted_codes = filter_unlisted_codes(
        valid_df.select(HS_CODE_KEY).distinct(), tariff
    )
    rank_window = Window.partitionBy(HS_CODE_KEY).orderBy(
        "distance", F.desc("common_prefix"), "candidate"
    )
    return (
        edit_distance_join(
            unlisted_codes,
            get_listed_codes(tariff).toDF("candidate"),
            MAX_EDIT_DISTANCE,
        )
        .withColumn("common_prefix", _common_prefix_length("hs_code", "candidate"))
        .withColumn("choice_no", F.row_number().over(rank_window))
        .filter(F.col("choice_no") <= MAX_SUGGESTIONS)
        .select(*HS_CODE_KEY, "choice_no", "candidate", "distance", "common_prefix")
    )


def antidumping_code_switches(valid_df: DataFrame, tariff: DataFrame) -> DataFrame:
    """Find lines where an importer switches a product from an anti-dumping to an unflagged code."""
    importer_product_key = ["vat_no", "product"]
    identified_lines = valid_df.withColumn(
        "product", extract_product_url(F.col("product_url"))
    ).filter((F.col("vat_no") != "") & F.col("product").isNotNull())
    lines = with_tariff(identified_lines, tariff, "anti_dumping").select(
        *LINE_KEY,
        *importer_product_key,
        "received_at",
        *HS_CODE_KEY,
        is_anti_dumping().alias("flagged"),
    )
    # Few importer-product pairs are ever flagged, so filter to those before the window sort.
    flagged_keys = checkpoint(
        lines.filter("flagged").select(importer_product_key).distinct()
    )
    histories = checkpoint(
        deduplicate_lines(
            lookup(lines, flagged_keys, importer_product_key, "left_semi")
        )
    )
    history_windows = Windows(
        importer_product_key,
        ["received_at", *LINE_KEY],
        {
            "line": F.struct(*HS_CODE_KEY, "received_at", "flagged"),
            "flag": F.when(F.col("flagged"), True),
        },
        {"before": windows.lag("line"), "later_flag": windows.fill_up("flag")},
    )
    return (
        history_windows.apply(histories)
        .filter(F.col("before.flagged") & ~F.col("flagged"))
        .select(
            *LINE_KEY,
            *importer_product_key,
            "received_at",
            F.col("hs_code").alias("new_code"),
            F.col("before.hs_code").alias("old_code"),
            F.col("before.received_at").alias("old_received_at"),
            F.col("later_flag").isNotNull().alias("switched_back"),
        )
    )


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    return F.length(
        F.regexp_extract(
            F.concat_ws(" ", left_col, right_col), r"^([0-9]*)[0-9]* \1", 1
        )
    )
