"""Lookup services for unknown codes, backed by HTTP endpoints or archived responses."""

import time
from collections.abc import Mapping
from dataclasses import dataclass
from http import HTTPStatus
from http.client import HTTPException
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewaiter.operators.expand import flat_map_column
from tidewaiter.operators.picks import get_latest_ids, select_rows_by_id
from tidewaiter.schemas import INPUT_SCHEMAS, build_schema, text_columns
from tidewaiter.sinks.scratch import checkpoint


@dataclass(frozen=True)
class LookupType:
    """The input table that stores a lookup's responses, and its ID, key and response columns."""

    table: str
    id: str
    key: str
    answer: str


PAGE_LOOKUP = LookupType("tariff_pages", "page_id", "hs_code", "html")
STATISTICS_LOOKUP = LookupType("trade_stats", "response_id", "cn8", "body")
TRANSLATION_LOOKUP = LookupType("translations", "translation_id", "text_en", "segments")


class LookupService(Protocol):
    def ask(self, lookup_type: LookupType, keys_df: DataFrame) -> DataFrame:
        """Return one row per key, with the response or an `error` if the lookup failed."""


@dataclass(frozen=True)
class ArchiveLookupService:
    """Serves the latest archived response for each key. `tables` is keyed by table name."""

    tables: Mapping[str, DataFrame]

    def ask(self, lookup_type: LookupType, keys_df: DataFrame) -> DataFrame:
        archive_df = self.tables[lookup_type.table]
        order_by = [
            name
            for name in ("fetched_at", lookup_type.id)
            if name in archive_df.columns
        ]
        error = F.when(F.col(lookup_type.id).isNull(), "not in the archive").when(
            F.col(lookup_type.answer).isNull(), "empty answer"
        )
        latest_ids = checkpoint(
            keys_df.join(
                get_latest_ids(archive_df, [lookup_type.key], order_by), lookup_type.key
            )
        )
        return keys_df.join(
            select_rows_by_id(archive_df, latest_ids, lookup_type.id),
            lookup_type.key,
            "left",
        ).select(lookup_type.key, lookup_type.answer, error.alias("error"))


@dataclass(frozen=True)
class WebLookupService:
    """Fetches responses over HTTP, with at most `connections` concurrent requests.

    `urls` maps each table name to a URL template with a `{}` placeholder for the key. The
    translation service must return JSON with a list of `src` and `dst` pairs at `segments_path`.
    """

    urls: Mapping[str, str]
    segments_path: str = "$.segments"
    connections: int = 4
    attempts: int = 3
    timeout_seconds: float = 30.0
    pause_seconds: float = 1.0

    def ask(self, lookup_type: LookupType, keys_df: DataFrame) -> DataFrame:
        url_template = self.urls[lookup_type.table]
        responses_df = flat_map_column(
            keys_df.repartition(self.connections).withColumn(
                "_asked", F.col(lookup_type.key)
            ),
            "_asked",
            lambda key: [self.get(url_template.replace("{}", quote(key, safe="")))],
            build_schema(**text_columns([lookup_type.answer, "error"])),
        )
        if lookup_type != TRANSLATION_LOOKUP:
            return responses_df
        segments = F.get_json_object(lookup_type.answer, self.segments_path)
        data_type = INPUT_SCHEMAS[lookup_type.table][lookup_type.answer].dataType
        return responses_df.withColumn(
            lookup_type.answer, F.from_json(segments, data_type)
        )

    def get(self, url: str) -> tuple[str | None, str | None]:
        """Fetch a URL, retrying with exponential backoff, and return the body or the last error."""
        error = None
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.pause_seconds * 2 ** (attempt - 1))
            try:
                with urlopen(url, timeout=self.timeout_seconds) as response:
                    encoding = response.headers.get_content_charset("utf-8")
                    return response.read().decode(encoding, "replace"), None
            except HTTPError as exc:
                error = f"HTTP {exc.code}"
                if exc.code < 500 and exc.code != HTTPStatus.TOO_MANY_REQUESTS:
                    break
            except (OSError, HTTPException, LookupError) as exc:
                error = type(exc).__name__
        return None, error
