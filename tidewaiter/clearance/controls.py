"""Checks that a broker runs on the documents before filing them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewaiter.clearance.consignments import get_consignment_parties, with_freight
from tidewaiter.clearance.requests import with_settings
from tidewaiter.functions.numbers import sum_or_zero, sum_columns
from tidewaiter.functions.text import importer_key, non_blank, remove_substring
from tidewaiter.manifests.cargo import LINE_ORDER, PARTY_FIELDS, Cargo
from tidewaiter.manifests.lines import accepted_lines, valid_lines
from tidewaiter.manifests.uploads import Uploads
from tidewaiter.operators import windows
from tidewaiter.operators.joins import lookup, filter_by_keys
from tidewaiter.operators.windows import Windows
from tidewaiter.schemas import CONSIGNMENT_KEY, MANIFEST_KEY
from tidewaiter.tariff.table import HS_CODE_KEY, is_anti_dumping, is_undervalued

# Default sampling rate: one in this many cartons is inspected.
INSPECT_ONE_IN = 20


def reconcile_documents(cargo: Cargo, settings: DataFrame) -> DataFrame:
    """Reconcile each manifest's house bill totals against its master bill."""
    consignments = cargo.weighed.groupBy(
        *CONSIGNMENT_KEY, "manifest_gross_kg", "manifest_cartons"
    ).agg(
        F.count_distinct("carton_id").alias("house_cartons"),
        _count_invalid_net_weights(),
        *sum_columns("gross_kg", "net_kg"),
    )
    manifests = (
        with_freight(consignments, settings)
        .groupBy(*MANIFEST_KEY, "manifest_gross_kg", "manifest_cartons", "eu_freight")
        .agg(
            *sum_columns("house_cartons", "bad_net_lines", "net_kg"),
            sum_or_zero("freight_eur").alias("allocated_freight"),
        )
    )
    shared_carton_counts = cargo.summarise(_count_shared_cartons)
    total_tare_kg = F.col("manifest_cartons") * cargo.tare_kg
    unexplained_kg = F.col("manifest_gross_kg") - F.col("net_kg") - total_tare_kg
    return manifests.join(shared_carton_counts, MANIFEST_KEY).select(
        *MANIFEST_KEY,
        F.col("manifest_cartons").alias("cartons"),
        "house_cartons",
        "shared_cartons",
        unexplained_kg.cast("decimal(28,3)").alias("unexplained_kg"),
        "bad_net_lines",
        "allocated_freight",
        (F.col("eu_freight") - F.col("allocated_freight")).alias("freight_remainder"),
    )


def check_release_readiness(
    cargo: Cargo, audit_tariff: DataFrame, settings: DataFrame
) -> DataFrame:
    """Flag whether each consignment is `ready` to file and report any blocking findings.

    `audit_tariff` is `Audit.tariff`. If an HS code has multiple rows, the strictest values apply.
    """
    strictest_tariff = audit_tariff.groupBy(HS_CODE_KEY).agg(
        F.max("import_eur_kg").alias("import_eur_kg"),
        F.bool_or(is_anti_dumping()).alias("flagged"),
    )
    findings = (
        lookup(cargo.weighed, strictest_tariff, HS_CODE_KEY)
        .groupBy(CONSIGNMENT_KEY)
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(is_undervalued()).alias("undervalued_lines"),
            F.count_if("flagged").alias("antidumping_lines"),
            F.count_if(F.col("flagged").isNull()).alias("unresolved_lines"),
            _count_invalid_net_weights(),
            F.min_by(F.struct("consignee", "eori"), F.struct(*LINE_ORDER)).alias(
                "printed"
            ),
        )
    )
    required_fields = ["vat_no", "printed.consignee", "printed.eori", "sender_name"]
    parties_complete = F.forall(F.array(*map(non_blank, required_fields)), F.isnotnull)
    max_finding_count = F.greatest(
        "undervalued_lines", "antidumping_lines", "unresolved_lines", "bad_net_lines"
    )
    return with_settings(findings, settings).select(
        *findings.drop("printed").columns,
        parties_complete.alias("parties_complete"),
        (parties_complete & (max_finding_count == 0)).alias("ready"),
    )


def field_conflicts(accepted: DataFrame) -> DataFrame:
    """Find importer details and terms that have conflicting values within a consignment."""
    aggregates = [*sum_columns("lines"), F.min("first_line").alias("first_line")]
    field_values = [
        F.struct(F.lit(name).alias("field"), F.col(name).alias("value"))
        for name in PARTY_FIELDS
    ]
    return (
        accepted.withColumns({"lines": F.lit(1), "first_line": F.struct(*LINE_ORDER)})
        .groupBy(*CONSIGNMENT_KEY, *PARTY_FIELDS)
        .agg(*aggregates)
        .select(
            *CONSIGNMENT_KEY, "lines", "first_line", F.inline(F.array(*field_values))
        )
        .groupBy(*CONSIGNMENT_KEY, "field", "value")
        .agg(*aggregates)
        .groupBy(*CONSIGNMENT_KEY, "field")
        .agg(
            F.count("*").alias("distinct_values"),
            F.min_by("value", "first_line").alias("printed_value"),
            (F.sum("lines") - F.min_by("lines", "first_line")).alias("differing_lines"),
            F.min_by("value", F.struct(-F.col("lines"), "value")).alias(
                "commonest_value"
            ),
        )
        .filter(F.col("distinct_values") > 1)
    )


def find_vat_corrections(cargo: Cargo) -> DataFrame:
    """Find consignments whose VAT number must be corrected before filing, with the reason.

    `house_bills` counts the manifest's consignments that are filed under the same VAT number.
    """
    raw_vat_no = F.col("vat_no")
    filing_vat_no = F.col("filing_vat_no")
    parties = get_consignment_parties(cargo).select(
        *CONSIGNMENT_KEY,
        "master_bill",
        "house_bill",
        importer_key(raw_vat_no).alias("filing_vat_no"),
        F.lit(1).alias("house_bills"),
    )
    bill_count_windows = Windows(
        [*MANIFEST_KEY, "filing_vat_no"],
        ["vat_no"],
        {"house_bills": windows.total("house_bills")},
    )
    has_split_suffix = F.length(filing_vat_no) < F.length(
        remove_substring(raw_vat_no, " ")
    )
    return (
        bill_count_windows.apply(parties, cargo.giants)
        .filter((filing_vat_no != "") & (filing_vat_no != raw_vat_no))
        .withColumn("reason", F.when(has_split_suffix, "split").otherwise("spelling"))
        .select(*parties.columns[:-1], "reason", "house_bills")
    )


def find_declaration_amendments(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Find declaration items that differ between a loaded manifest and its corrected workbook.

    Only uploads for manifests that are already loaded are parsed.
    """
    common_manifests = files.select(MANIFEST_KEY).intersect(
        lines.select(MANIFEST_KEY).distinct()
    )
    uploads = Uploads(filter_by_keys(files, common_manifests, "manifest_id"))
    item_key = [*CONSIGNMENT_KEY, *HS_CODE_KEY]
    measures = {
        "quantity": "quantity",
        "value": "declared_value",
        "gross_kg": "gross_kg",
    }

    def aggregate_items(accepted: DataFrame, version: str) -> DataFrame:
        aggregates = [F.sum(column).alias(name) for name, column in measures.items()]
        return accepted.groupBy(item_key).agg(F.struct(*aggregates).alias(version))

    loaded_lines = filter_by_keys(lines, uploads.current, "manifest_id")
    corrected_lines = filter_by_keys(uploads.current_lines, loaded_lines, "manifest_id")
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    comparison_columns = [
        F.col(version)[name].alias(f"{version}_{name}")
        for name in measures
        for version in ("old", "new")
    ]
    return (
        aggregate_items(accepted_lines(loaded_lines), "old")
        .join(aggregate_items(valid_lines(corrected_lines), "new"), item_key, "full")
        .filter(~old.eqNullSafe(new))
        .select(*item_key, change_type.alias("change"), *comparison_columns)
    )


def inspection_sample(
    cargo: Cargo, sampling_interval: int = INSPECT_ONE_IN, seed: int = 0
) -> DataFrame:
    """Sample one in `sampling_interval` cartons per consignment for inspection, rounding up.

    Cartons are ranked by a hash of the seed and their key, so the same seed gives the same sample.
    """
    carton_key = [*CONSIGNMENT_KEY, "carton_id"]
    amount_columns = ["gross_kg", "declared_value"]

    def aggregate_cartons(accepted: DataFrame) -> DataFrame:
        totals = accepted.groupBy(carton_key).agg(
            F.lit(1).alias("consignment_cartons"),
            F.count("*").alias("line_count"),
            *sum_columns(*amount_columns),
        )
        return totals.withColumn("lot", F.xxhash64(F.lit(seed), *carton_key))

    sampling_windows = Windows(
        CONSIGNMENT_KEY,
        ["lot", "carton_id"],
        {
            "turn": windows.row_number(),
            "consignment_cartons": windows.total("consignment_cartons"),
        },
    )
    return (
        cargo.summarise(aggregate_cartons, sampling_windows)
        .filter((F.col("turn") - 1) * sampling_interval < F.col("consignment_cartons"))
        .select(*carton_key, "consignment_cartons", "line_count", *amount_columns)
    )


def _count_shared_cartons(accepted: DataFrame) -> DataFrame:
    return (
        accepted.groupBy(*MANIFEST_KEY, "carton_id")
        .agg(F.count_distinct("vat_no").alias("importers"))
        .groupBy(MANIFEST_KEY)
        .agg(F.count_if(F.col("importers") > 1).alias("shared_cartons"))
    )


def _count_invalid_net_weights() -> Column:
    return F.count_if(F.col("net_kg").isNull() | (F.col("net_kg") <= 0)).alias(
        "bad_net_lines"
    )
