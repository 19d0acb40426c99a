"""Parse the requests entered by clerks, which set a manifest's job type, sender and freight."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewaiter.functions.numbers import is_number
from tidewaiter.functions.text import before_dot, remove_substring
from tidewaiter.operators.joins import lookup
from tidewaiter.operators.picks import get_first_per_key, get_last_per_key
from tidewaiter.schemas import MANIFEST_KEY, SENDER_FIELDS, enforce_schema

AUDIT = "audit"
CLEARANCE = "clearance"

DEFAULT_EU_FREIGHT = 1300.0

REQUEST_ORDER = ["entered_at", "request_id"]


def parse_requested_job() -> Column:
    """Map the user-entered `job_option` to a job name, or null if it is not recognized."""
    option = remove_substring("job_option", " ")
    return F.when(option == "1", AUDIT).when(option == "2", CLEARANCE)


def get_latest_requests(params: DataFrame) -> DataFrame:
    """Return the latest request per manifest and `job`, which fully supersedes earlier ones."""
    requests = enforce_schema(params, "manifest_params").withColumn(
        "job", parse_requested_job()
    )
    return get_last_per_key(
        requests.dropna(subset=["job"]), [*MANIFEST_KEY, "job"], REQUEST_ORDER
    )


def get_clearance_settings(
    params: DataFrame, senders: DataFrame | None = None
) -> DataFrame:
    """Return the freight from each manifest's latest clearance request, joined to `senders` if given.

    Unknown senders get null fields. For duplicate sender codes, the first address book row is used.
    """
    freight = F.col("eu_freight")
    requests = (
        enforce_schema(params, "manifest_params")
        .filter(parse_requested_job() == CLEARANCE)
        .withColumn(
            "eu_freight", F.when(is_number(freight), freight.try_cast("double"))
        )
        .select(*MANIFEST_KEY, *REQUEST_ORDER, "sender_code", "eu_freight")
    )
    if senders is not None:
        sender_lookup = (
            get_first_per_key(
                enforce_schema(senders, "senders"), ["sender_code"], ["row_no"]
            )
            .withColumn("sender_postcode", before_dot("sender_postcode"))
            .select("sender_code", *SENDER_FIELDS, F.lit(True).alias("sender_known"))
        )
        requests = lookup(requests, sender_lookup, ["sender_code"])
    # Deduplicate last so the result stays partitioned by manifest for downstream joins.
    return get_last_per_key(requests, MANIFEST_KEY, REQUEST_ORDER).drop("entered_at")


def with_settings(
    df: DataFrame, settings: DataFrame, default_freight: float = DEFAULT_EU_FREIGHT
) -> DataFrame:
    """Join the output of `get_clearance_settings`, filling missing freight with the default.

    `df` usually holds totals already partitioned by manifest, and the join preserves that.
    """
    return df.join(settings, MANIFEST_KEY, "left").fillna(
        {"eu_freight": default_freight}
    )
