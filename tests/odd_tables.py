"""Small synthetic tables with frequent edge cases and heavily skewed keys."""

import random
from pathlib import Path

from tests import build

_CODES = [
    "0901210000",
    "6109100010",
    "6109100090",
    "8712003000",
    "9503007000",
    "9503007010",
    "8471",
]
_TEXTS = [None, "", " ", "Toy", "toy ", "Men's [XL]", 'a,"b"\n', "é", "é", "😀", "ｚ"]
_NUMBERS = [
    "1",
    "2.5",
    " 12.0 ",
    "0.335",
    "40",
    "7",
    "5E-2",
    "0",
    "-1.2",
    "6.75",
    "2,50",
    None,
]


def write(path: Path) -> str:
    rng = random.Random(11)

    def pick_skewed(*values):
        return rng.choices(values, [len(values)] + [1] * (len(values) - 1))[0]

    def pick_timestamp():
        return build.at(
            days=rng.choice([0, 1, 30, 31]), minutes=rng.choice([0, 1, 30, 61])
        )

    def generate_fields() -> dict:
        return {
            "received_at": pick_timestamp(),
            "carton_id": pick_skewed(
                "CTN0001", "10", "2", "箱子箱子箱子", "CTN0002", "CTN0003", "", None
            ),
            "unit_price": rng.choice(_NUMBERS),
            "quantity": rng.choice(_NUMBERS),
            "gross_kg": rng.choice(_NUMBERS),
            "hs_code": pick_skewed(
                *_CODES, "901210000.0", "871200300099", "8471.30.00"
            ),
            "waybill_no": pick_skewed("WB1", "WB2", "", None),
            "vat_no": pick_skewed("BE01", "be 01-1", "FR02", "DE/03", "", None),
            "master_bill": pick_skewed("784-1", "784-2", None),
            "regime": pick_skewed("4200", "GVR deferred", "gvr", None),
            "consignee": pick_skewed(
                "Example Trading BV", "EXAMPLE Tradng BV ", "example trading b", None
            ),
            "postcode": pick_skewed("1000.0", "1000", None),
            "dest_country": pick_skewed("BE", "FR", "", None),
            "product_url": pick_skewed(
                "https://a.example/1?x", "https://a.example/1", "http://b#", None
            ),
        } | {
            name: rng.choice(_TEXTS)
            for name in ("name_en", "name_zh", "eori", "street", "city")
        }

    lines = [
        build.line(n, pick_skewed(1, 2, 3, 4), **generate_fields()) for n in range(700)
    ]
    lines += [row | {"manifest_id": 12} for row in lines if row["manifest_id"] == 2]
    lines += [
        build.line(1, 5, gross_kg="0"),
        build.line(1, 6, carton_id=None),
        build.line(1, 7),
    ]
    lines += [lines[0]] * 200 + lines[:50]
    rng.shuffle(lines)
    pages = [
        build.page(
            n,
            pick_skewed(*_CODES),
            pick_timestamp(),
            description=pick_skewed("Toys", "Dolls &amp; kites"),
            duty=pick_skewed("4.70 %", "0.00 %", None),
            china=rng.random() < 0.3,
        )
        for n in range(80)
    ]
    pages += [build.page(80, "8471", build.at(days=40), html=None)]
    pages += [build.page(81, "9503007000", build.at(days=40), china=True)]
    figures = [
        ("BE", 12.5, 2.5),
        ("FR", "7.125", 0),
        ("BE", 1, 1),
        (None, 3, 3),
        ("NL", None, 1),
    ]
    stats = [
        build.response(
            n,
            pick_skewed(*_CODES)[:8],
            build.import_statistics_body(*figures[: n % 6]),
            pick_timestamp(),
        )
        for n in range(60)
    ] + [
        build.response(
            60,
            "95030070",
            build.import_statistics_body(*figures[:3]),
            build.at(days=40),
        )
    ]
    header = "import_euro_kg\thscode\tanti_dumping\tdate_search\r\n"
    return build.folder(
        path,
        manifest_lines=lines,
        manifest_params=[
            build.request_row(
                n,
                rng.randint(1, 8),
                pick_skewed("2", " 1", "3", None),
                entered_at=pick_timestamp(),
                sender_code=pick_skewed(1, 2, 9, None),
                eu_freight=rng.choice(["950.5", "5", "", "1,300", None]),
            )
            for n in range(40)
        ],
        senders=[
            {"row_no": 2, "sender_code": 1, "sender_name": "Later Ltd"},
            {
                "row_no": 1,
                "sender_code": 1,
                "sender_name": "First Ltd",
                "sender_postcode": "518.0",
            },
            {"row_no": 3, "sender_code": 2, "sender_city": "Town"},
            {"row_no": 4, "sender_name": "No code"},
        ],
        tariff=[
            build.tariff_row(
                1, "901210000.0", "3", duty="4.70 %", description_zh="咖啡"
            ),
            build.tariff_row(
                2, "0901210000", "9.5", duty="2 %  ", description_zh="咖啡"
            ),
            build.tariff_row(
                3, "6109100010", None, duty="1 EUR / kg", description_zh=""
            ),
            build.tariff_row(4, "8712003000", "0", anti_dumping="anti-dumping"),
            build.tariff_row(5, "n/a", "1", anti_dumping="Anti-Dumping"),
        ],
        tariff_files=[
            build.upload_row(
                1, header + '1\t901210000\t\t2022-02-30\n\n"30"\t6109100010\n2\t8471'
            ),
            build.upload_row(
                2, header + "x\t8471\n0.5\t8712003000\t\t2022-01-31\tmore\n\t\t"
            ),
            build.upload_row(3, None),
        ],
        tariff_pages=pages + pages[:30],
        trade_stats=stats + stats[:30],
        translations=[
            build.translation(1, "Toys", "旧"),
            build.translation(2, "Toys", "玩具", "2"),
        ],
    )
