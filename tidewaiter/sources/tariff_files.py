"""Parse tab-separated tariff files.

Each file has its own header and column order, which Spark's CSV source does not support. The files
are therefore split into lines and fields with column expressions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewaiter.functions.codes import clean_hs_code
from tidewaiter.functions.numbers import parse_decimal
from tidewaiter.functions.text import non_blank
from tidewaiter.operators.parallel import prevent_inlining, repartition_if_small
from tidewaiter.schemas import TARIFF_COLUMNS, TARIFF_HEADERS, enforce_schema

_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD_AND_TAB = rf"({_QUOTED}|[^\t]*)\t"
_ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def load_tariff_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively load the text files under a folder into the `tariff_files` schema."""
    return spark.read.text(folder, wholetext=True, recursiveFileLookup=True).select(
        F.shiftrightunsigned(F.xxhash64("_metadata.file_path"), 1).alias("file_id"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("_metadata.file_name"),
        F.col("value").alias("content"),
    )


def read_tariff_files(files_df: DataFrame) -> DataFrame:
    """Parse data lines into typed rows, with `raw_line` and the first parse error in `problem`."""
    text = F.regexp_replace("content", "^\N{BYTE ORDER MARK}", "")
    positions = {
        name: _find_header_position(F.col("header"), TARIFF_HEADERS[name])
        for name in TARIFF_COLUMNS
    }
    fields_df = (
        repartition_if_small(enforce_schema(files_df, "tariff_files"))
        .withColumn("lines", F.array_remove(F.split(text, r"\r?\n"), ""))
        .withColumn("header", F.transform(_split_fields(F.get("lines", 0)), _unquote))
        .withColumn(
            "at", F.struct(*(column.alias(name) for name, column in positions.items()))
        )
        .select(
            "file_id",
            "received_at",
            "at",
            F.posexplode("lines").alias("row_no", "raw_line"),
        )
        .filter(F.col("row_no") > 0)
        .withColumn("fields", prevent_inlining(_split_fields(F.col("raw_line"))))
        .withColumns(
            {name: F.try_element_at("fields", f"at.{name}") for name in TARIFF_COLUMNS}
        )
        .withColumns(
            {name: non_blank(_unquote(F.col(name))) for name in TARIFF_COLUMNS}
        )
    )
    raw_price = F.col("import_eur_kg")
    raw_date = F.col("date_search")
    typed_cols = {
        "row_no": F.col("row_no").cast("long"),
        "hs_code": clean_hs_code(F.col("hs_code")),
        "import_eur_kg": parse_decimal(raw_price, 18, 4),
        "date_search": F.when(raw_date.rlike(_ISO_DATE), raw_date.try_cast("date")),
    }
    parse_error = (
        F.when(typed_cols["hs_code"].isNull(), "bad_code")
        .when(raw_price.isNotNull() & typed_cols["import_eur_kg"].isNull(), "bad_price")
        .when(raw_date.isNotNull() & typed_cols["date_search"].isNull(), "bad_date")
    )
    return fields_df.withColumns(typed_cols | {"problem": parse_error}).select(
        "file_id", "row_no", *TARIFF_COLUMNS, "problem", "received_at", "raw_line"
    )


def _split_fields(line: Column) -> Column:
    return F.regexp_extract_all(F.concat(line, F.lit("\t")), F.lit(_FIELD_AND_TAB), 1)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.rlike(rf"^{_QUOTED}\z"), unquoted).otherwise(field)


def _find_header_position(header: Column, aliases: tuple[str, ...]) -> Column:
    """Return the 1-based position of the first header field in `aliases`, or null if none match."""
    positions = F.array(*(F.array_position(header, alias) for alias in aliases))
    return F.array_min(F.array_remove(positions, 0)).cast("int")
