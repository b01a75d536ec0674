"""Edge-case test data with ties, blanks, duplicates, extreme values and inconsistent records.

All data is synthetic, including the corrupted text. Values are sampled from short lists so that
collisions are frequent.
"""

from datetime import timedelta
from decimal import Decimal
from random import Random

from tests.builders import (
    CSV_HEADER,
    parse_datetime,
    make_delivery,
    make_fact_line,
    make_raw_line,
    make_star_rows,
)
from tillwise.schemas import FACT_TABLE, RAW_FIELDS
from tillwise.sources.tables import STAGED_NAMES

# Two of these fall in a daylight saving gap or overlap in the test session's time zone.
EDGE_CASE_TIMESTAMPS = (
    "2022-11-06 01:30:00",
    "2022-12-31 23:59:59",
    "2023-01-01 00:00:00",
    "2023-01-01 00:59:59",
    "2023-03-12 01:45:00",
    "2023-03-12 02:30:00",
    "2023-03-12 03:30:00",
    "2023-07-01 00:00:00",
    "2023-07-29 12:00:00",
    "2024-02-29 08:00:00",
)
RAW_VALUES = {
    "invoiceno": ["1", " 1", "2", "3", "4", "5", "c6", "C6\t", "", "A\n7"],
    "stockcode": [
        "007",
        "007.0",
        "7",
        " ab",
        "AB",
        "a1.0",
        "POST",
        "9",
        "\N{EM SPACE}",
    ],
    "description": [
        "Mug",
        "mug",
        " Mug\N{NO-BREAK SPACE}",
        'Jug, "large" L\\R',
        "Two\r\nlines",
        "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
        "\N{TEACUP WITHOUT HANDLE}",
        "#1",
        " ",
        None,
        None,
    ],
    "quantity": [
        "1",
        "1.0",
        "+1",
        "2",
        "2e0",
        "3",
        "-1",
        "-2",
        "0",
        "1.5",
        "3000000000",
    ],
    "invoicedate": [
        *EDGE_CASE_TIMESTAMPS,
        "2023-01-01",
        "2023-07-29T12:00",
        "2023-02-30",
    ],
    "unitprice": [
        "125",
        "1.25E2",
        "250",
        "2.5",
        "2.50004",
        "0.00005",
        "0",
        "-1",
        "NaN",
    ],
    "customerid": [
        *map(str, range(1, 12)),
        "1.0",
        "9223372036854775807",
        "guest",
        None,
        None,
    ],
    "country": [
        "eire",
        "EIRE ",
        "ostrel-vanne",
        "C\xd4TE  DAMBRE",
        "l'orrance",
        "rnv",
        " ",
    ],
}


def generate_edge_case_tables() -> dict[str, list[dict]]:
    rng = Random(20240229)
    stored = _generate_stored_star(rng)
    return {
        "invoice_lines": _generate_raw_lines(rng),
        "invoice_files": _generate_deliveries(rng),
        **stored,
        **{
            STAGED_NAMES[name]: rows
            for name, rows in _generate_staged_star(rng, stored).items()
        },
    }


def _generate_raw_fields(rng: Random) -> dict:
    fields = {
        name: None if rng.random() < 0.02 else rng.choice(values)
        for name, values in RAW_VALUES.items()
    }
    if fields["stockcode"] == "9":
        fields["description"] = None
    return fields


def _generate_raw_lines(rng: Random) -> list[dict]:
    rows = [_generate_raw_fields(rng) for _ in range(400)]
    rows += rng.choices(rows, k=60)
    rows += [
        {**row, "country": f" {row['country']}"} for row in rng.choices(rows, k=30)
    ]
    rows.append(make_raw_line(stockcode="KETTLE", invoicedate="2023-05-06"))
    rows += [
        make_raw_line(quantity="80995", unitprice=price)
        for price in ("5012345678900", "5e12") * 2
    ]
    rows.append(
        make_raw_line(invoiceno="C8", quantity="-80995", unitprice="5012345678900")
    )
    rng.shuffle(rows)
    positions = rng.sample(range(-5_000, 50_000), len(rows))
    delays = [timedelta(hours=48), timedelta(hours=48, seconds=1), timedelta(0)]
    return [
        {
            **row,
            "source_row": position,
            "received_at": parse_datetime(rng.choice(EDGE_CASE_TIMESTAMPS))
            + rng.choice(delays),
        }
        for position, row in zip(positions, rows)
    ]


def _generate_deliveries(rng: Random) -> list[dict]:
    def generate_csv_line(columns: list[str]) -> str:
        fields = _generate_raw_fields(rng)
        values = [fields.get(column.lower()) or "" for column in columns]
        return ",".join(
            (
                '"' + value.replace('"', '""') + '"'
                if "," in value or rng.random() < 0.1
                else value
            )
            for value in values
        )

    standard = CSV_HEADER.split(",")
    headers = [
        standard,
        standard,
        standard[::-1],
        [*standard, "Channel", "", "Channel"],
        ["Country", *standard],
    ]
    headers += [standard[1:], list(RAW_FIELDS)]
    malformed_lines = [
        "",
        "a,b",
        '1,2,x"y,1,2023-01-01,1,1,X',
        '1,2,"x,1,2023-01-01,1,1,X',
        '"a"b,,,,,,,',
    ]
    csv_texts = [
        None,
        "",
        "\n" + CSV_HEADER,
        CSV_HEADER,
        CSV_HEADER + "\r",
        CSV_HEADER + "\n,,,,,,,\r",
    ]
    for _ in range(24):
        columns = rng.choice(headers)
        lines = [generate_csv_line(columns) for _ in range(8)] + rng.sample(
            malformed_lines, 2
        )
        lines += rng.sample(lines, 2)
        rng.shuffle(lines)
        bom = rng.choice(["", "\N{ZERO WIDTH NO-BREAK SPACE}"])
        csv_texts.append(
            bom + rng.choice(["\n", "\r\n"]).join([",".join(columns), *lines])
        )
    return [
        make_delivery(
            delivery_id,
            f"till-{rng.randrange(12)}.csv",
            text,
            rng.choice(EDGE_CASE_TIMESTAMPS[3:]),
        )
        for delivery_id, text in enumerate(csv_texts)
    ]


def _generate_fact_line(rng: Random) -> dict:
    line = make_fact_line(
        invoice=rng.choice(["C1", "C2", "C3", "c4", *map(str, range(12))]),
        product=rng.choice(["007", "7", "ab", "AB", "AB ", f"P{rng.randrange(40)}"]),
        quantity=rng.choice([1, 1, 1, 2, 2, 4, 0, -1, -1, -3]),
        price=rng.choice(
            ["125", "125", "125", "25", "625", "24.9999", "625.0001", "0", "-1"]
        ),
        when=rng.choice([*EDGE_CASE_TIMESTAMPS, "2023-03-12 02:30:00.250"]),
        customer=rng.choice([1, 1, 1, 2, 2**63 - 1, None, rng.randrange(30)]),
        country=rng.choice(["Vessland", "Vessland", "vessland", "\xc9mbria"]),
    )
    if rng.random() < 0.1:
        flag = rng.choice(["is_cancelled", "is_return", "revenue_eligible"])
        line[flag] = not line[flag]
    if rng.random() < 0.05:
        line["line_revenue_gbp"] = Decimal("-250.0001")
    return line


def _generate_stored_star(rng: Random) -> dict[str, list[dict]]:
    lines = [_generate_fact_line(rng) for _ in range(400)] + [
        make_fact_line(),
        make_fact_line(),
    ]
    lines.append(
        make_fact_line(
            "RETURNS ONLY", quantity=-(2**31), price="0.0001", when="2023-09-09"
        )
    )
    ids = rng.sample(range(1, 100_000), len(lines))
    star = make_star_rows(
        {**line, "sale_line_id": line_id} for line_id, line in zip(ids, lines)
    )
    for name in ("dim_date", "dim_product", "dim_customer"):
        del star[name][1]
    return star


def _generate_staged_star(
    rng: Random, stored: dict[str, list[dict]]
) -> dict[str, list[dict]]:
    staged = {
        name: rng.choices(rows, k=len(rows) // 2) for name, rows in stored.items()
    }
    ids = [line["sale_line_id"] for line in stored[FACT_TABLE][:40]] + list(
        range(100_000, 100_040)
    )
    staged[FACT_TABLE] += [
        {**_generate_fact_line(rng), "sale_line_id": rng.choice(ids)} for _ in range(80)
    ]
    staged["dim_date"].append(
        {**stored["dim_date"][0], "quarter": 5, "month": 0, "day_of_week": 8}
    )
    staged["dim_product"] += [
        {"product_code": code, "product_description": rng.choice(["b", "a", "B", ""])}
        for code in rng.choices(["007", "AB", "NEW", "new"], k=12)
    ]
    return {
        name: [
            {k: None if rng.random() < 0.03 else v for k, v in row.items()}
            for row in rows
        ]
        + [dict.fromkeys(rows[0])]
        for name, rows in staged.items()
    }
