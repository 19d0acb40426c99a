"""Input table schemas and the mappings from column names to source file headers."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Manifest workbook headers, keyed by column name.
MANIFEST_HEADERS = {
    "carton_id": "货箱编号",
    "unit_price": "产品申报单价",
    "quantity": "产品申报数量",
    "gross_kg": "货箱重量(KG)",
    "tracking_no": "跟踪号",
    "hs_code": "产品海关编码",
    "name_en": "产品英文品名",
    "name_zh": "产品中文品名",
    "waybill_no": "运单号",
    "vat_no": "VAT号",
    "master_bill": "提单号",
    "incoterm": "交货条款",
    "incoterm_city": "交货城市",
    "dest_country": "收件人国家",
    "regime": "清关方式",
    "consignee": "收件人",
    "eori": "EORI",
    "street": "地址",
    "postcode": "邮编",
    "city": "城市",
    "country_code": "国家代码",
    "country_name": "国家全称",
    "material": "材质（须填写英文）",
    "product_url": "产品销售链接",
}

# Headers of the address book's sender sheet, keyed by column name.
SENDER_HEADERS = {
    "sender_code": "发件人代码",
    "sender_name": "发件人英文",
    "sender_address": "完整地址",
    "sender_country": "国家代码",
    "sender_street": "地址",
    "sender_city": "城市",
    "sender_postcode": "邮编",
}

# Tariff file headers, keyed by column name. Reads accept any alias; writes use the first.
TARIFF_HEADERS = {
    "hs_code": ("hscode",),
    "duty": ("Duty",),
    "import_eur_kg": ("import_euro_kg",),
    "anti_dumping": ("anti-dumping", "anti_dumping"),
    "description_en": ("description_hscode",),
    "description_zh": ("description_en_chinois",),
    "date_search": ("date_search",),
    "link": ("lien",),
}

CELL_COLUMNS = list(MANIFEST_HEADERS)
SENDER_FIELDS = [name for name in SENDER_HEADERS if name != "sender_code"]
TARIFF_COLUMNS = list(TARIFF_HEADERS)

MANIFEST_KEY = ["manifest_id"]
LINE_KEY = ["manifest_id", "line_no"]
CONSIGNMENT_KEY = ["manifest_id", "vat_no"]


class SchemaError(ValueError):
    """Raised when an input table or required column is missing, or a column has the wrong type."""


def build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def text_columns(names: Iterable[str]) -> dict[str, DataType]:
    return dict.fromkeys(names, StringType())


INPUT_SCHEMAS = {
    "manifest_lines": build_schema(
        manifest_id=LongType(),
        line_no=LongType(),
        received_at=TimestampType(),
        **text_columns(CELL_COLUMNS),
    ),
    "manifest_files": build_schema(
        file_id=LongType(),
        manifest_id=LongType(),
        received_at=TimestampType(),
        file_name=StringType(),
        content=BinaryType(),
    ),
    "manifest_params": build_schema(
        request_id=LongType(),
        manifest_id=LongType(),
        entered_at=TimestampType(),
        job_option=StringType(),
        sender_code=LongType(),
        eu_freight=StringType(),
    ),
    "senders": build_schema(
        row_no=LongType(), sender_code=LongType(), **text_columns(SENDER_FIELDS)
    ),
    "sender_files": build_schema(
        file_id=LongType(),
        received_at=TimestampType(),
        file_name=StringType(),
        content=BinaryType(),
    ),
    "template_files": build_schema(
        file_id=LongType(),
        received_at=TimestampType(),
        file_name=StringType(),
        content=BinaryType(),
    ),
    "tariff": build_schema(
        row_no=LongType(),
        hs_code=StringType(),
        duty=StringType(),
        import_eur_kg=DecimalType(18, 4),
        anti_dumping=StringType(),
        description_en=StringType(),
        description_zh=StringType(),
        date_search=DateType(),
        link=StringType(),
    ),
    "tariff_files": build_schema(
        file_id=LongType(),
        received_at=TimestampType(),
        file_name=StringType(),
        content=StringType(),
    ),
    "tariff_pages": build_schema(
        page_id=LongType(),
        hs_code=StringType(),
        fetched_at=TimestampType(),
        html=StringType(),
    ),
    "trade_stats": build_schema(
        response_id=LongType(),
        cn8=StringType(),
        fetched_at=TimestampType(),
        body=StringType(),
    ),
    "translations": build_schema(
        translation_id=LongType(),
        text_en=StringType(),
        segments=ArrayType(build_schema(src=StringType(), dst=StringType())),
    ),
}


def enforce_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the columns declared for `table`, or raise a `SchemaError` listing every mismatch."""
    actual_types = dict(df.dtypes)
    errors = []
    for field in INPUT_SCHEMAS[table]:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, expected {expected_type}"
            )
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    return (
        df
        if list(actual_types) == INPUT_SCHEMAS[table].names
        else df.selectExpr(INPUT_SCHEMAS[table].names)
    )
