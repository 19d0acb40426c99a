"""Build the clearance documents as tables, with columns in the same order as on each form."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewaiter.clearance.consignments import AMOUNT_COLUMNS, MAX_INVOICE_LINES
from tidewaiter.clearance.requests import with_settings
from tidewaiter.functions.numbers import sum_columns
from tidewaiter.operators import windows
from tidewaiter.operators.skew import HotKeys
from tidewaiter.operators.windows import Windows
from tidewaiter.schemas import CONSIGNMENT_KEY, MANIFEST_KEY

# Fixed values printed on the forms.
EXPORTER_MARK = "---"
CURRENCY = "EUR"
ORIGIN = "CN"
PACKAGE_TYPE = "PC"
TOTAL_LABEL = "共计"

# A regime with deferred VAT ("GVR") is declared as release for free circulation.
DEFERRED_VAT = "GVR"
FREE_CIRCULATION = "4000"

# Carton IDs of this length or shorter do not count as separate cartons on the packing list.
SHORT_CARTON_ID_LENGTH = 6

# Bill summary fields left blank for the carrier to fill in.
CARRIER_FIELDS = [
    "cbm",
    "place_of_receipt",
    "port_of_loading",
    "ocean_vessel",
    "port_of_discharge",
    "seal_no",
    "shipment_type",
    "rate",
    "prepaid_at",
    "place_date_issue",
]


def invoice_headers(parties: DataFrame, settings: DataFrame, as_of: date) -> DataFrame:
    """Build each consignment's invoice header: exporter, references, date, importer and terms."""
    return with_settings(parties, settings).select(
        *CONSIGNMENT_KEY,
        F.lit(EXPORTER_MARK).alias("exporter_mark"),
        "sender_name",
        "sender_street",
        "sender_postcode",
        "sender_city",
        "sender_country",
        F.format_string("%s - %s", "master_bill", "house_no").alias("reference_no"),
        F.format_string("HBL - %s - %s", "master_bill", "house_no").alias("invoice_no"),
        F.lit(f"{as_of:%d/%m/%Y}").alias("invoice_date"),
        "consignee",
        _blank_column("phone"),
        "street",
        "postcode",
        "city",
        "country_code",
        "dest_country",
        "eori",
        F.lit(CURRENCY).alias("currency"),
        "incoterm",
        "incoterm_city",
        "regime",
        _blank_column("email"),
    )


def invoice_lines(prepared_lines: DataFrame) -> DataFrame:
    """Build the invoice line items. Lines from `run_start` to `run_end` share one waybill cell."""
    return prepared_lines.select(
        *CONSIGNMENT_KEY,
        "position",
        "name_en",
        "hs_code",
        "unit_price",
        "name_zh",
        "material",
        "carton_id",
        "quantity",
        "declared_value",
        "net_kg",
        "gross_kg",
        "product_url",
        "waybill_no",
        F.col("waybill_no_start").alias("run_start"),
        F.col("waybill_no_end").alias("run_end"),
    )


def packing_list(prepared_lines: DataFrame) -> DataFrame:
    """Build the packing list lines. Each carton is marked on its first line only."""
    carton_start = F.col("carton_id_start")
    carton_end = F.col("carton_id_end")
    is_carton_start = F.col("position") == carton_start
    carton_mark = (F.length("carton_id") > SHORT_CARTON_ID_LENGTH).cast("int")
    return prepared_lines.select(
        *CONSIGNMENT_KEY,
        "position",
        "name_en",
        "unit_price",
        "name_zh",
        "carton_id",
        "unit_net_kg",
        F.when(is_carton_start, carton_mark).alias("carton_mark"),
        F.when(is_carton_start, carton_end - carton_start + 1).alias("carton_lines"),
        "quantity",
        "net_kg",
        "gross_kg",
    )


def hs_summary(code_totals: DataFrame, stored: bool = False) -> DataFrame:
    """Return each consignment's totals by HS code, plus a total row without descriptions.

    Spark does not know the partitioning of `stored` input, so only its partial sums are shuffled.
    """
    is_total = F.col("is_total")
    group_keys = [*CONSIGNMENT_KEY, "hs_code", "is_total", "descriptions"]

    def with_total_flag(total_flag: Column) -> DataFrame:
        return (
            code_totals.withColumn("is_total", total_flag)
            .withColumn("hs_code", F.when(is_total, "").otherwise(F.col("hs_code")))
            .withColumn("descriptions", F.when(~is_total, F.col("descriptions")))
        )

    # Unlike `rollup`, `explode` preserves the partitioning and avoids an extra shuffle.
    grouping_flag = F.lit(True) if stored else F.explode(F.lit([False, True]))
    summary = (
        with_total_flag(grouping_flag)
        .groupBy(group_keys)
        .agg(*sum_columns(*AMOUNT_COLUMNS))
    )
    if stored:
        summary = with_total_flag(F.lit(False)).select(summary.columns).union(summary)
    return summary.withColumn(
        "gross_kg", F.col("gross_kg").cast("decimal(28,3)")
    ).select(*CONSIGNMENT_KEY, "hs_code", "is_total", *AMOUNT_COLUMNS, "descriptions")


def item_numbering_windows() -> Windows:
    """Return windows that number a consignment's HS code totals and add its first line to each."""
    return Windows(
        CONSIGNMENT_KEY,
        ["hs_code"],
        {
            "track_trace": windows.row_number(),
            "first_line": windows.smallest("first_line"),
        },
    )


def declaration_items(
    code_totals: DataFrame, settings: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Build the customs declaration, with one numbered item per consignment and HS code.

    Input already numbered by `item_numbering_windows` is not renumbered.
    """
    if "track_trace" not in code_totals.columns:
        code_totals = item_numbering_windows().apply(code_totals, hot_keys)
    items = code_totals.select("*", "first_line.*")
    regime = F.col("regime")
    procedure_code = F.when(regime.contains(DEFERRED_VAT), FREE_CIRCULATION).otherwise(
        regime
    )
    return with_settings(items, settings).select(
        *CONSIGNMENT_KEY,
        F.col("hs_code").alias("hscode"),
        F.col("descriptions").alias("gooddescription"),
        F.lit(PACKAGE_TYPE).alias("typeofpackages"),
        F.col("quantity").alias("numberofpackages"),
        _blank_column("brand_marks"),
        F.col("net_kg").alias("netweight"),
        F.col("gross_kg").alias("grossweight"),
        F.col("declared_value").alias("value"),
        F.lit(ORIGIN).alias("countryoforigin"),
        F.col("sender_name").alias("nameofsender"),
        F.col("sender_street").alias("streetsender"),
        F.col("sender_city").alias("citysender"),
        F.col("sender_postcode").alias("senderzipcode"),
        F.col("sender_country").alias("sendercountrycode"),
        _blank_column("eorisender"),
        F.col("consignee").alias("nameofconsignee"),
        F.col("street").alias("streetconsignee"),
        F.col("city").alias("cityofconsignee"),
        F.col("postcode").alias("zipcodeconsignee"),
        F.col("country_code").alias("countrycodeconsignee"),
        "track_trace",
        _blank_column("codeadditionnel"),
        F.lit(CURRENCY).alias("invoicecurrency"),
        "incoterm",
        F.col("dest_country").alias("countrycodeofdestination"),
        F.col("eori").alias("consigneeid"),
        procedure_code.alias("or_4000_4200"),
    )


def bill_summary(house_bills: DataFrame, settings: DataFrame) -> DataFrame:
    """Return each manifest's house bills, plus a total row that counts shared cartons once."""
    detail_rows = with_settings(house_bills, settings).select(
        *MANIFEST_KEY,
        F.lit(False).alias("is_total"),
        "master_bill",
        "house_bill",
        "vat_no",
        "cartons",
        "net_kg",
        "gross_kg",
        "hs_count",
        "declared_value",
        "descriptions",
        "sender_name",
        F.col("sender_street").alias("sender_address_1"),
        _format_city_line("sender_city", "sender_postcode", "sender_country").alias(
            "sender_address_2"
        ),
        "consignee",
        F.col("street").alias("consignee_address_1"),
        _format_city_line("city", "postcode", "country_name").alias(
            "consignee_address_2"
        ),
        *map(_blank_column, CARRIER_FIELDS),
    )
    grand_totals = house_bills.groupBy(MANIFEST_KEY).agg(
        F.lit(True).alias("is_total"),
        F.lit(TOTAL_LABEL).alias("master_bill"),
        _blank_column("house_bill"),
        _blank_column("vat_no"),
        F.max("manifest_cartons").alias("cartons"),
        F.max("manifest_gross_kg").alias("gross_kg"),
        *sum_columns("net_kg", "declared_value"),
    )
    return detail_rows.unionByName(grand_totals, allowMissingColumns=True)


def invoice_pages(
    prepared_lines: DataFrame,
    hot_keys: HotKeys | None = None,
    page_lines: int = MAX_INVOICE_LINES,
) -> DataFrame:
    """Paginate each invoice and compute the amounts carried forward to each page."""
    pages = (
        prepared_lines.withColumn("page", F.ceil(F.col("position") / page_lines))
        .groupBy(*CONSIGNMENT_KEY, "page")
        .agg(
            F.lit(1).alias("pages"),
            F.min("position").alias("first_position"),
            F.max("position").alias("last_position"),
            *sum_columns("declared_value", "gross_kg"),
        )
    )
    running_total_windows = Windows(
        CONSIGNMENT_KEY,
        ["page"],
        {
            "pages": windows.total("pages"),
            "value_so_far": windows.running_sum("declared_value"),
            "gross_so_far": windows.running_sum("gross_kg"),
        },
    )
    return running_total_windows.apply(pages, hot_keys).select(
        *pages.columns,
        (F.col("value_so_far") - F.col("declared_value")).alias("carried_value"),
        (F.col("gross_so_far") - F.col("gross_kg"))
        .cast("decimal(28,3)")
        .alias("carried_gross_kg"),
    )


def _blank_column(name: str) -> Column:
    return F.lit("").alias(name)


def _format_city_line(city: str, postcode: str, country: str) -> Column:
    return F.concat_ws(" ", city, postcode, country)
