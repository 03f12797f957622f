"""Small versions of all tables, consisting mostly of edge cases. All names and malformed values are synthetic."""

import csv
import io
from datetime import timedelta
from random import Random

from tests.support import NOON, page
from wagemill.schema import CLEAN_AMOUNTS, FACT_AMOUNTS

NAMES = [
    *["Withheld"] * 8,
    *[
        "O'BRIEN,MARY-ANN",
        " o'brien,mary-ann　",
        "Doe,Jo",
        "Doe,Joe",
        "Doe,Ja",
        "doe,jo\t",
        "Deo,Jo",
    ],
    *[
        "PEÑA,JOSÉ",
        "Peña,José",
        "ИВАНОВ,ия",
        "タナカ",
        "タナ",
        "A😀b",
        "A😁b",
        'Say "hi"\\',
        "Two\nlines",
    ],
    *[
        "Cr\rand\r\nlf",
        "#hash",
        "x" * 400,
        "x" * 399 + "y",
        "N/A",
        " N/A",
        "",
        "  ",
        None,
    ],
]
DEPARTMENTS = [
    "Police",
    "Police",
    "POLICE ",
    "Fire",
    "Library",
    'Parks, "East"',
    "Éco",
    "zoo",
    "",
    "NULL",
    None,
]
TITLES = ["Clerk", "Clerk", "clerk", "1ST deputy", "Officer  II", "", None]
GOOD_AMOUNTS = [
    "100",
    "1,234.50",
    "-100.005",
    "0.005",
    "+75",
    ".5",
    "300.",
    "1e3",
    "2.5E-1",
    " 7 ",
    "",
    " ",
    None,
]
MALFORMED_AMOUNTS = [
    "$1,200",
    "$ 5",
    "-$4",
    "(250.00)",
    "-",
    "1d",
    "inf",
    "N/A",
    "1.2.3",
    "٣",
    "1e",
    "1e36",
    "5 5",
]
LARGE_AMOUNTS = ["9999999999.994", "9999999999.995", "-10000000000", "9e35"]
YEARS = [2019, 2021, 2022, 2023, 2024]

HEADERS = {
    2021: [
        *[
            "Name",
            "Department",
            "Job Title (as of 12/31/21)",
            "Job Title Code",
            "Base Pay",
            "Total Cash Compensation",
        ],
        *[
            "Retirement Contributions (Normal Cost) - City Paid",
            "Long Term Disability, Life, Medicare",
            "Src Row",
        ],
    ],
    2022: [
        "DEPARTMENT",
        "NAME",
        "JOB TITLE",
        " BASE  PAY ",
        "Defined Contribution (City Paid)",
        "Notes",
        "#",
    ],
    2024: ["Name", "Over-time", "Total Cash Compensation ($)", 'A "dotted.`name`"'],
}


def _random_amount(rng: Random, invalid_rate: float) -> str | None:
    return rng.choice(
        MALFORMED_AMOUNTS + LARGE_AMOUNTS
        if rng.random() < invalid_rate
        else GOOD_AMOUNTS
    )


def _random_record(rng: Random, invalid_rate: float) -> dict:
    text_fields = {
        "name": rng.choice(NAMES),
        "department": rng.choice(DEPARTMENTS),
        "job_title": rng.choice(TITLES),
    }
    return text_fields | {
        column: _random_amount(rng, invalid_rate) for column in CLEAN_AMOUNTS
    }


def _random_source_record(rng: Random, year: int) -> dict:
    pools_by_prefix = {
        "name": NAMES,
        "depa": DEPARTMENTS,
        "job ": TITLES,
        "job ": TITLES,
        "note": NAMES,
    }
    return {
        header: (
            rng.choice(pool)
            if (pool := pools_by_prefix.get(header[:4].lower()))
            else _random_amount(rng, 0.2)
        )
        for header in HEADERS[year]
    }


def _assign_source_row_numbers(rng: Random, rows: list[dict]) -> list[dict]:
    """Duplicate some rows, then assign non-contiguous `src_row` numbers in random order."""
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    row_numbers = rng.sample(range(-50, 5000), len(rows))
    return [row | {"src_row": row_number} for row, row_number in zip(rows, row_numbers)]


def _csv_line(fields) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def _generate_feed_pages(rng: Random) -> list[tuple]:
    def make_records(count: int, year: int = 2021) -> list[dict]:
        return [_random_source_record(rng, year) for _ in range(count)]

    typed_record = {
        "Name": "Typed",
        "Base Pay": 12345678.9,
        "Total Cash Compensation": -5,
        "Src Row": True,
        "fiscal_year": 1,
    }
    return [
        page(1, make_records(1000)),
        page(7, make_records(3), skip=1000),
        page(2, make_records(9), skip=1000),
        page(8, '{"value":[{"Name":"Cut', skip=1000),
        page(3, make_records(2), skip=2000),
        page(4, make_records(2), skip=500),
        page(5, make_records(2), skip=-1000),
        page(10, [typed_record, {}], resource=-(2**62)),
        page(11, make_records(4), resource=2**62),
        page(12, make_records(1000, 2024), year=2024),
        page(13, make_records(5, 2024), year=2024, skip=2000),
        page(14, make_records(20, 2024), year=2024, resource=2),
        page(15, make_records(30, 2022), year=2022),
        page(16, "{}", year=2022, resource=2),
        page(17, '{"value": null}', year=2023),
        page(18, make_records(2, 2022), year=2022, resource=3, status=500),
        page(19, None, year=2022, resource=4, status=None),
        page(20, [{"NAME": {"nested": 1}}], year=2022, resource=5),
        page(21, make_records(2, 2022), year=2022, resource=6, skip=1000),
        page(22, [{}], year=2019),
    ]


def _generate_raw_lines(rng: Random) -> list[dict]:
    lines = [
        (year, _csv_line([*_random_source_record(rng, year).values(), year]))
        for year in list(HEADERS) * 80
    ]
    malformed_lines = [
        None,
        "",
        'a,1,2,"open,2024',
        "a,1,2,3,2024,more",
        "a,1,2,2024",
        'a"b,1,2,3,2024',
        "a,1\n,2,3,2024",
    ]
    lines += [
        (2024, line)
        for line in (*malformed_lines, "Al,1,2,3,2024", "Al,1,2,3,20", ",,,,")
    ] + [(2023, "no,header")]
    return _assign_source_row_numbers(
        rng, [{"fiscal_year": year, "csv_line": line} for year, line in lines]
    )


def _generate_raw_pay(rng: Random) -> list[dict]:
    rows = [
        _random_record(rng, 0.15)
        | {"fiscal_year": rng.choice(YEARS), "notes": rng.choice([None, *NAMES[-12:]])}
        for _ in range(400)
    ]
    return [
        row | {"received_at": NOON + timedelta(hours=rng.randrange(-60, 60))}
        for row in _assign_source_row_numbers(rng, rows)
    ]


def _generate_load_rows(rng: Random) -> list[dict]:
    valid_years = [
        ("2024", None),
        ("2021", "2022"),
        ("", " 2023 "),
        (None, "+2025"),
        ("-32768", ""),
    ]
    invalid_years = [("2021.0", None), (" ", "2021"), ("32768", None), (None, None)]
    rows = []
    for file_id in rng.choices(range(8), k=400):
        inject_errors = file_id < 3
        year, legacy_year = rng.choice(
            valid_years + invalid_years if inject_errors else valid_years
        )
        rows.append(
            _random_record(rng, 0.08 * inject_errors)
            | {"file_id": file_id, "fiscal_year": year, "fiscalyear": legacy_year}
        )
    return _assign_source_row_numbers(rng, rows)


def _random_fact_amounts(rng: Random) -> dict:
    if rng.random() < 0.3:
        return {
            "total_cash_compensation": rng.choice(
                [None, 0, 2.5, 3.5, -0.01, 10_000, 500_000, 500_000.01]
            )
        }
    pool = [None, 0, 0, -1234.5, 0.25, 25_000, 100_000, rng.randrange(10**6) / 100]
    return {column: rng.choice(pool) for column in FACT_AMOUNTS}


def _generate_warehouse_tables(rng: Random) -> dict:
    departments = list(
        enumerate(
            ["Police", "Fire", "Library", 'Parks, "East"', "Éco", "zoo", "", "Archive"],
            1,
        )
    )
    names = [name for name in NAMES if name is not None]
    employees = [
        (
            employee_id,
            rng.choice(names),
            rng.choice([1, 1, 1, 2, 3, 4, 5, 6, 7, 12]),
            rng.choice([1, 1, 1, 2, 3, 9]),
        )
        for employee_id in [*range(-3, 250), 2**40]
    ]
    fact_keys = [
        (employee_id, year)
        for employee_id in [*(row[0] for row in employees), 2**40 + 5]
        for year in YEARS
    ]
    facts = [
        {"id": fact_id, "employee_id": employee_id, "fiscal_year": year}
        | _random_fact_amounts(rng)
        for fact_id, (employee_id, year) in zip(
            [2**55, *range(-9, 2000, 3)], rng.sample(fact_keys, 600)
        )
    ]
    facts[1] |= dict.fromkeys(FACT_AMOUNTS, "9999999999.99")

    staged_employees = [
        (
            rng.choice([None, 5, *range(300, 360)]),
            rng.choice(NAMES),
            rng.choice([1, 2, 2, 40, None]),
            title_id,
        )
        for title_id in rng.choices([1, 2, 3, 3, 40, None], k=50)
    ]
    staged_facts = [
        {
            "id": rng.choice([None, 0, *range(3000, 3400)]),
            "employee_id": rng.choice([None, *range(230, 360)]),
            "fiscal_year": rng.choice([None, *YEARS]),
        }
        | _random_fact_amounts(rng)
        for _ in range(150)
    ]
    return {
        "departments": departments,
        "job_titles": [(1, "Clerk"), (2, ""), (3, "1ST deputy")],
        "fiscal_years": [(year,) for year in YEARS[1:]],
        "employees": employees,
        "compensation": facts,
        "staged_employees": staged_employees + staged_employees[:9] + [(), ()],
        "staged_compensation": staged_facts + staged_facts[:20],
    }


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    rng = Random(seed)
    return {
        "feed_pages": _generate_feed_pages(rng),
        "raw_files": [
            (f"{year}.csv", year, _csv_line([*headers, "fiscal_year"]))
            for year, headers in HEADERS.items()
        ],
        "raw_lines": _generate_raw_lines(rng),
        "raw_pay": _generate_raw_pay(rng),
        "load_rows": _generate_load_rows(rng),
        **_generate_warehouse_tables(rng),
    }
