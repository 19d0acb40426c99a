"""Fetch data from external services for codes missing from the tariff, once per code."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewaiter.functions.codes import cn8
from tidewaiter.manifests.lines import valid_lines
from tidewaiter.operators.joins import lookup
from tidewaiter.schemas import enforce_schema
from tidewaiter.sinks.scratch import checkpoint, temporary_checkpoints
from tidewaiter.sinks.store import Snapshot, Store
from tidewaiter.sources.services import (
    PAGE_LOOKUP,
    STATISTICS_LOOKUP,
    TRANSLATION_LOOKUP,
    LookupType,
    LookupService,
)
from tidewaiter.tariff.enrichment import Lookups, filter_unlisted_codes
from tidewaiter.tariff.pages import parse_pages
from tidewaiter.tariff.statistics import CN8_KEY
from tidewaiter.tariff.table import HS_CODE_KEY

# Approximate number of responses per commit, which limits how many an interrupted run can lose.
ANSWERS_PER_COMMIT = 20_000


class Fetcher:
    """Caches a service's responses and failures in a store, using the input table names.

    Keys with a cached response are never requested again. Keys with a cached failure are retried
    only if `retry_failures` is set.
    """

    def __init__(
        self,
        service: LookupService,
        store: Store,
        retry_failures: bool = False,
        answers_per_commit: int = ANSWERS_PER_COMMIT,
    ):
        self._service = service
        self._store = store
        self._retry_failures = retry_failures
        self._answers_per_commit = answers_per_commit

    @temporary_checkpoints()
    def fetch_missing(self, lines: DataFrame, tariff: DataFrame) -> Snapshot:
        """Fetch each unlisted code's page, then translations and statistics for usable pages."""
        declared_codes = (
            valid_lines(enforce_schema(lines, "manifest_lines"))
            .select(HS_CODE_KEY)
            .distinct()
        )
        self._fetch(PAGE_LOOKUP, filter_unlisted_codes(declared_codes, tariff))
        pages = parse_pages(self._store.read(PAGE_LOOKUP.table))
        descriptions = checkpoint(
            pages.filter("usable").select(*HS_CODE_KEY, "description_en")
        )
        self._fetch(TRANSLATION_LOOKUP, descriptions.select("description_en"))
        self._fetch(STATISTICS_LOOKUP, descriptions.select(cn8("hs_code")))
        return self._store.snapshot()

    def _fetch(self, lookup_type: LookupType, keys: DataFrame) -> None:
        keys = keys.toDF(lookup_type.key).distinct()
        snapshot = self._store.snapshot()
        if lookup_type.table in snapshot:
            cached_responses = snapshot.read(lookup_type.table)
            if self._retry_failures:
                cached_responses = cached_responses.filter(F.col("error").isNull())
            keys = keys.join(cached_responses, lookup_type.key, "left_anti")
        keys = checkpoint(keys)
        num_batches = math.ceil(keys.count() / self._answers_per_commit)
        if lookup_type.table not in snapshot:
            num_batches = max(num_batches, 1)
        response_id = F.shiftrightunsigned(F.xxhash64(lookup_type.key), 1)
        for batch in (
            keys.randomSplit([1.0] * num_batches, seed=0) if num_batches else []
        ):
            responses = self._service.ask(lookup_type, batch).withColumns(
                {lookup_type.id: response_id, "fetched_at": F.current_timestamp()}
            )
            with self._store.change() as change:
                change.upsert(lookup_type.table, responses, [lookup_type.key])


def load_fetched_lookups(snapshot: Snapshot) -> Lookups:
    """Load the responses cached by a `Fetcher` as lookup tables for the audit."""
    return Lookups(
        *(
            snapshot.read(lookup_type.table)
            for lookup_type in (PAGE_LOOKUP, STATISTICS_LOOKUP, TRANSLATION_LOOKUP)
        )
    )


def build_fetch_report(snapshot: Snapshot, resolutions: DataFrame) -> DataFrame:
    """Report the resolution status and any request errors for each code from `Lookups.resolve`.

    A failed step with no error means the service responded but returned no usable data.
    """

    def read_errors(lookup_type: LookupType, key_col: str, error_col: str) -> DataFrame:
        return (
            snapshot.read(lookup_type.table)
            .select(lookup_type.key, "error")
            .toDF(key_col, error_col)
        )

    translation_key = ["description_en"]
    return (
        resolutions.withColumn("cn8", cn8("hs_code"))
        .join(read_errors(PAGE_LOOKUP, *HS_CODE_KEY, "page_error"), HS_CODE_KEY, "left")
        .transform(
            lookup,
            read_errors(TRANSLATION_LOOKUP, *translation_key, "translation_error"),
            translation_key,
        )
        .join(
            read_errors(STATISTICS_LOOKUP, *CN8_KEY, "statistics_error"),
            CN8_KEY,
            "left",
        )
        .select(
            *HS_CODE_KEY,
            *CN8_KEY,
            F.col("failed_step").isNull().alias("resolved"),
            "failed_step",
            "page_error",
            "translation_error",
            "statistics_error",
        )
    )
