"""Aggregate lines into consignments: one per manifest and VAT number, each with a house bill.

VAT numbers are not normalized, because clerks add a suffix like "-1" to split an importer's goods.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewaiter.clearance.requests import with_settings
from tidewaiter.functions.numbers import safe_divide, sum_columns
from tidewaiter.functions.text import join_sorted
from tidewaiter.manifests.cargo import LINE_ORDER, PARTY_FIELDS, Cargo
from tidewaiter.operators import windows
from tidewaiter.operators.skew import HotKeys
from tidewaiter.operators.windows import Windows
from tidewaiter.schemas import CONSIGNMENT_KEY, MANIFEST_KEY

# Maximum number of lines that fit on the invoice form.
MAX_INVOICE_LINES = 1980

AMOUNT_COLUMNS = ["quantity", "declared_value", "net_kg", "gross_kg"]
FOOTER_FIELDS = ["line_count", "cartons", "hs_count", *AMOUNT_COLUMNS, "descriptions"]

# Manifest-level totals, denormalized onto weighed lines and the aggregates built from them.
MANIFEST_TOTAL_COLUMNS = ["manifest_gross_kg", "manifest_cartons"]


def first_line() -> Column:
    """Return an aggregate for the sort keys and `PARTY_FIELDS` of the first line in document order."""
    return F.min(F.struct(*LINE_ORDER, *PARTY_FIELDS)).alias("first_line")


def _collect_master_bills() -> Column:
    return F.collect_set("master_bill").alias("bills")


def get_consignment_parties(cargo: Cargo) -> DataFrame:
    """Return each consignment's house bill, with the importer and terms from its first line."""
    return _with_parties(
        cargo.valid.groupBy(CONSIGNMENT_KEY).agg(first_line(), _collect_master_bills()),
        cargo.giants,
    )


def _with_parties(
    consignments: DataFrame, hot_keys: HotKeys, *extra_columns: str
) -> DataFrame:
    """Number the house bills, flatten `first_line` and concatenate `bills` into `master_bill`."""
    house_bill_windows = Windows(
        MANIFEST_KEY,
        ["vat_no"],
        {"house_no": windows.row_number(), "bills": windows.collect_distinct("bills")},
        {"master_bill": join_sorted("bills")},
    )
    house_bill = F.format_string("%s-HBL-%s", "master_bill", "house_no")
    return (
        house_bill_windows.apply(consignments, hot_keys)
        .withColumn("house_bill", house_bill)
        .select(
            *CONSIGNMENT_KEY,
            "house_no",
            "master_bill",
            "house_bill",
            "first_line.*",
            *extra_columns,
        )
        .drop(*LINE_ORDER)
        .withColumn(
            "full_address",
            F.concat_ws(" ,", "street", "postcode", "city", "country_name"),
        )
    )


def code_totals(weighed: DataFrame) -> DataFrame:
    """Aggregate amounts, product names and the first line by consignment and HS code."""
    return weighed.groupBy(*CONSIGNMENT_KEY, "hs_code").agg(
        *sum_columns(*AMOUNT_COLUMNS),
        join_sorted(F.collect_set("name_en")).alias("descriptions"),
        first_line(),
    )


def _footer_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute `FOOTER_FIELDS` from prepared lines."""
    return [
        F.count("*").alias("line_count"),
        F.count_if(F.col("position") == F.col("carton_id_start")).alias("cartons"),
        # The set is bounded by the HS nomenclature and avoids the second pass of a distinct count.
        F.size(F.collect_set("hs_code")).cast("long").alias("hs_count"),
        *sum_columns(*AMOUNT_COLUMNS),
        join_sorted(F.collect_set("name_en")).alias("descriptions"),
    ]


def consignment_totals(prepared_lines: DataFrame) -> DataFrame:
    """Compute the document footer fields for each consignment."""
    return prepared_lines.groupBy(CONSIGNMENT_KEY).agg(*_footer_aggregates())


def house_bills(prepared_lines: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Aggregate `Cargo.prepared_with_parties` into parties, footers and manifest totals per consignment."""
    consignments = prepared_lines.groupBy(
        *CONSIGNMENT_KEY, *MANIFEST_TOTAL_COLUMNS
    ).agg(first_line(), _collect_master_bills(), *_footer_aggregates())
    return _with_parties(
        consignments, hot_keys, *FOOTER_FIELDS, *MANIFEST_TOTAL_COLUMNS
    )


def compute_consignment_weights(weighed: DataFrame) -> DataFrame:
    """Return the consignment and manifest gross weights needed to allocate freight."""
    return weighed.groupBy(*CONSIGNMENT_KEY, "manifest_gross_kg").agg(
        *sum_columns("gross_kg")
    )


def manifest_totals(weighed: DataFrame) -> DataFrame:
    """Return each manifest's master bill, control totals and invoice line limit flag."""
    return weighed.groupBy(MANIFEST_KEY).agg(
        join_sorted(F.collect_set("master_bill")).alias("master_bill"),
        F.count_distinct("vat_no").alias("consignments"),
        F.max("manifest_cartons").alias("cartons"),
        F.count("*").alias("line_count"),
        *sum_columns("gross_kg", "net_kg", "declared_value"),
        (F.count("*") >= MAX_INVOICE_LINES).alias("over_limit"),
    )


def with_freight(consignments: DataFrame, settings: DataFrame) -> DataFrame:
    """Add the settings and `freight_eur`, the consignment's share of the freight by gross weight.

    Shares are rounded to whole euros independently, so their sum may differ slightly from the fee.
    """
    weight_share = safe_divide(F.col("gross_kg"), F.col("manifest_gross_kg"))
    freight = F.rint(F.col("eu_freight") * weight_share).try_cast("long")
    return with_settings(consignments, settings).withColumn("freight_eur", freight)


def freight_allocation(consignments: DataFrame, settings: DataFrame) -> DataFrame:
    """Return each invoice's freight charge and the inputs used to calculate it."""
    return with_freight(consignments, settings).select(
        *CONSIGNMENT_KEY, "gross_kg", "manifest_gross_kg", "eu_freight", "freight_eur"
    )
