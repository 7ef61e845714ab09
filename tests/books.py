"""Small banking datasets for tests. All names, IDs and corrupted values are synthetic.

`generate_edge_case_rows` samples from small value pools so that ties, duplicates, nulls and
boundary values are common.
"""

from __future__ import annotations

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from tillbook.schemas import FILE_KINDS, STAGING

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
EM_SPACE = "\N{EM SPACE}"

SPELLINGS = {
    "account_type": {"Savings": ["sav"], "Current": [], "Credit Card": ["cc"]},
    "category": {
        "Groceries": ["grocery"],
        "Rent": [],
        "Salary": [],
        "Fuel & Transport": ["fuel"],
    },
    "city": {"Sérovane": [], "Port Ilvane": ["pt ilvane"]},
    "payment_mode": {"UPI": [], "Card": [], "Cash": []},
    "status": {"Success": [], "Failed": [], "Pending": []},
}
SPELLING_ROWS = [
    {"field_name": field, "spelling": spelling, "canonical": canonical}
    for field, canonicals in SPELLINGS.items()
    for canonical, variants in canonicals.items()
    for spelling in [canonical.lower(), *variants]
]
CATEGORY_ROWS = [
    {
        "category": "Groceries",
        "transaction_type": "Debit",
        "payment_modes": ["UPI", "Card"],
    },
    {"category": "Rent", "transaction_type": "Debit", "payment_modes": ["UPI"]},
    {"category": "Travel", "transaction_type": "Debit", "payment_modes": ["Card"]},
    {"category": "Salary", "transaction_type": "Credit", "payment_modes": ["Cash"]},
]
BRANCH_ROWS = [
    {
        "branch_code": "B1",
        "branch_name": 'The "Old", Gate',
        "city": "Sérovane",
        "region": "North",
    },
    {
        "branch_code": "B2",
        "branch_name": " Harbour ",
        "city": "Port Ilvane",
        "region": "South",
    },
    {
        "branch_code": "B3",
        "branch_name": "Unused",
        "city": "Port Ilvane",
        "region": "East",
    },
]

_DAYS = [
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 2, 29),
    date(2024, 3, 1),
    date(2024, 8, 10),
    date(2024, 12, 1),
]
_TIMES = [
    None,
    "00:00:00",
    "00:00:29",
    "00:01:00",
    "00:01:01",
    "01:00:00",
    "01:00:01",
    "23:59:30",
]
_TYPES = ["Debit"] * 7 + ["Credit", "Deposit", "Transfer", "Withdrawal", "debit", None]
_CATEGORIES = [
    "Groceries",
    "Groceries",
    "GROCERIES",
    "Rent",
    "Salary",
    "Uncategorized",
    "",
    None,
]
_AMOUNTS = [
    None,
    "0",
    "-0.01",
    "0.01",
    "100",
    "100",
    "100",
    "250.55",
    "1000000",
    "1000000.01",
]
_RAW_AMOUNTS = [
    *[
        "100",
        "250.555",
        "-0.004",
        "-0.005",
        "+7.",
        ".5",
        "1000000.004",
        "1000000.005",
        "-12.30",
    ],
    *[
        "₹1,23,456.70",
        " ₹ 5,000\t",
        f"{EM_SPACE}42{NO_BREAK_SPACE}",
        "9999999999.994",
        "-₹3",
    ],
    *[
        "9999999999.995",
        "1e3",
        "NaN",
        "4 750",
        "₹",
        ",",
        ".",
        "12.4.0",
        "१२",
        "",
        "  ",
        "\t",
        None,
    ],
]
_VALID_RAW_DATES = [
    *["2024-02-29", "03/05/2024", "03-05-2024", "05-jAn-2024"],
    *[" 2024-12-01\r", "04/04/2024"],
]
_RAW_VALUES = {
    "customer_id": [
        "C1",
        "C1",
        "C1",
        "C2",
        " C3\t",
        "C4",
        "C5",
        "c1",
        "c4",
        "C404",
        "",
        None,
    ],
    "customer_name": [
        *["asha  RAO", f"d'élu-van{NO_BREAK_SPACE}\tkor", "r2d2 jr.", "Ö", "Asha"],
        *[" ", None],
    ],
    "account_type": [
        *["Savings", "SAV ", "cc", "CREDIT CARD", "Credit Card", "fixed  deposit"],
        *["\t", None],
    ],
    "transaction_date": [
        *_VALID_RAW_DATES * 3,
        *[
            "13/05/2024",
            "2023-02-29",
            "31-Apr-2024",
            "5/1/2024",
            "0000-01-01",
            "2024-01-01x",
        ],
        *["2024-01-01\n", "01-Sept-2024", "14-25-2023", "2024/01/01", "", None],
    ],
    "transaction_time": ["10:00:00", " 25:61:00 ", "", None],
    "transaction_type": [
        "Debit",
        " dEBIT ",
        "debit",
        "credit",
        "charge-back",
        "",
        None,
    ],
    "category": [
        *["grocery", " GROCERIES", "rent", "FUEL"],
        *["grocerie", "rnet", "café", "x" * 3000, "", None],
    ],
    "amount": _RAW_AMOUNTS,
    "balance_after_transaction": _RAW_AMOUNTS,
    "city": [
        "SÉROVANE",
        "serovane",
        "pt ilvane",
        "stow-on-the  wold",
        'a, "note"',
        "\r",
        None,
    ],
    "payment_mode": ["upi", "UPI", "CARD ", "cars", "wallet", "  ", "", None],
    "status": ["success", f"FAILED{NO_BREAK_SPACE}", "Pending", "succes", "", None],
}


def money(text: str | int | None) -> Decimal | None:
    return None if text is None else Decimal(text).quantize(Decimal("0.01"))


def make_customer(customer_id: str = "C1", **changes) -> dict:
    return {
        "customer_id": customer_id,
        "customer_name": "Asha Rao",
        "age": 34,
        "gender": "F",
        "city": "Sérovane",
        "branch_code": "B1",
        "account_type": "Savings",
        "opening_balance": money(1000),
    } | changes


def transaction(
    transaction_id: str | None, amount: str | int | None = 100, **changes
) -> dict:
    return {
        "transaction_id": transaction_id,
        "customer_id": "C1",
        "customer_name": "Asha Rao",
        "account_type": "Savings",
        "transaction_date": date(2024, 1, 15),
        "transaction_time": "12:00:00",
        "transaction_type": "Debit",
        "category": "Groceries",
        "amount": money(amount),
        "balance_after_transaction": money(0),
        "city": "Sérovane",
        "payment_mode": "UPI",
        "status": "Success",
        "is_outlier": 0,
    } | changes


def make_arrival(
    arrival_id: int, transaction_id: str | None, amount=100, **changes
) -> dict:
    metadata = {
        "arrival_id": arrival_id,
        "received_at": datetime(2024, 1, 15, 12, arrival_id),
    }
    return metadata | transaction(transaction_id, amount, **changes)


def make_raw_row(transaction_id: str | None, **changes) -> dict:
    typed = transaction(transaction_id)
    raw_row = {
        name: None if typed[name] is None else str(typed[name])
        for name in STAGING.columns
    }
    return raw_row | changes


def _random_transaction(rng: random.Random, transaction_id: str | None) -> dict:
    choice = rng.choice
    return transaction(
        transaction_id,
        choice(_AMOUNTS),
        customer_id=choice(["C1", "C1", "C1", "C2", "C3", "C4", "c4", "C5"]),
        customer_name=choice(["Asha Rao"] * 5 + ["asha rao"]),
        account_type=choice(["Savings"] * 5 + ["Current"]),
        transaction_date=choice(_DAYS),
        transaction_time=choice(_TIMES),
        transaction_type=choice(_TYPES),
        category=choice(_CATEGORIES),
        balance_after_transaction=money(choice([None, 0, 100, 200])),
        city=choice(["Sérovane", "Port Ilvane", "all", 'a "b", c', None]),
        payment_mode=choice(["UPI", "UPI", "Card", "Unknown", " Card", None]),
        status=choice(
            ["Success"] * 6 + ["Failed", "Failed", "FAILED", "Pending", "Unknown", None]
        ),
        is_outlier=choice([0] * 12 + [1, 2]),
    )


def _random_arrival(rng: random.Random, arrival_id: int) -> dict:
    ids = ["N0", f"N{rng.randrange(70)}", f"T{rng.randrange(40)}"]
    row = _random_transaction(rng, rng.choice(ids))
    row["status"] = rng.choice(
        ["Pending", "Pending", "Success", "Success", "Failed", None]
    )
    row["customer_id"] = rng.choice([row["customer_id"]] * 9 + ["C404"])
    event_time = datetime.combine(
        row["transaction_date"], time.fromisoformat(row["transaction_time"] or "00:00")
    )
    delay = rng.choice([-60, 0, 0, 0.4, 1.3, 86_400, 86_400.000001, 300_000])
    row |= {
        "arrival_id": arrival_id,
        "received_at": event_time + timedelta(seconds=delay),
    }
    for name in FILE_KINDS["transactions"].required:
        if rng.random() < 0.04:
            row[name] = None
    return row


def _random_raw_row(rng: random.Random) -> dict:
    ids = [f"R{rng.randrange(200)}"] * 6 + [
        f" R{rng.randrange(20)}",
        f"T{rng.randrange(20)}",
    ]
    row = {name: rng.choice(values) for name, values in _RAW_VALUES.items()}
    return {"transaction_id": rng.choice([*ids, rng.choice(["", " ", None])])} | row


def _random_csv_lines(rng: random.Random, kind: str, file_name: str) -> list[dict]:
    choice = rng.choice

    def generate_record() -> dict:
        if kind == "branches":
            return choice(BRANCH_ROWS) | {
                "branch_code": choice(["B1", "B7", "B8", " B8", ""])
            }
        if kind == "customers":
            return make_customer(
                choice(["C1", *(f"D{i}" for i in range(12))]),
                age=choice(["34", "34", "+7", "", "", "34.0", " 34", "2147483648"]),
                branch_code=choice(["B1", "B7", "B404", ""]),
                opening_balance=choice(["", "5", "0.005", "-.5", "7.", "1,000", "1e3"]),
            )
        if kind == "transactions":
            ids = ["T1", "L1", "L2", f"L{rng.randrange(99)}", ""]
            dates = ["2024-02-29"] * 8 + ["2023-02-29", "2024-2-9", "29/02/2024"]
            return _random_transaction(rng, choice(ids)) | {
                "customer_id": choice(["C1", "C1", "D1", "D2", "D3", "C404"]),
                "transaction_date": choice(dates),
                "amount": choice(["12.345"] * 4 + ["", "₹5", " 5"]),
                "is_outlier": choice(["0", "0", "1", "", "", "yes"]),
            }
        return _random_raw_row(rng)

    def generate_line() -> str:
        values = map(generate_record().get, FILE_KINDS[kind].columns)
        cells = [
            "" if value is None else str(value).replace("\n", "") for value in values
        ]
        quote_all = rng.random() < 0.3
        text = ",".join(
            (
                '"' + cell.replace('"', '""') + '"'
                if quote_all or set(cell) & set('",\r')
                else cell
            )
            for cell in cells
        )
        malformed = [
            text + ",",
            text.rpartition(",")[0],
            f'"{text}',
            f'x"y{text}',
            f'"a"b{text}',
        ]
        return choice([text] * 25 + malformed + [" ", ""]) + choice(["", "\r"])

    lines = [
        "\N{ZERO WIDTH NO-BREAK SPACE}any,header",
        *(generate_line() for _ in range(60)),
    ]
    return [
        {
            "file_name": file_name,
            "line_no": line_no,
            "file_kind": kind,
            "line_text": text,
        }
        for line_no, text in enumerate(lines, start=1)
    ]


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all tables, keyed by name. Only declared constraints are guaranteed."""
    rng = random.Random(seed)
    customers = [
        make_customer("C1"),
        make_customer(
            "C2", account_type="Current", age=None, gender=None, branch_code="B2"
        ),
        make_customer(
            "C3", account_type="Credit Card", opening_balance=money(0), branch_code=None
        ),
        make_customer(
            "C4", customer_name="Upper", age=39, opening_balance=money("499.99")
        ),
        make_customer("c4", customer_name="Lower", age=40),
        make_customer("C5", customer_name="Élu, D'Or", age=-1),
        make_customer("C6", branch_code=None),
        make_customer("C7"),
        make_customer("C8"),
        make_customer("C9"),
    ]
    transactions = [_random_transaction(rng, f"T{i}") for i in range(700)] + [
        transaction(
            "U1",
            None,
            customer_id="C7",
            category="Travel",
            transaction_date=date(2024, 4, 2),
        ),
        transaction(
            "U2", 5, customer_id="C8", category=None, transaction_date=date(2024, 6, 2)
        ),
        transaction("U3", 5, customer_id="C9", transaction_date=date(2023, 1, 7)),
        transaction("U4", 0, customer_id="C9", transaction_date=date(2024, 7, 2)),
    ]
    staging = [_random_raw_row(rng) for _ in range(400)]
    staging += [make_raw_row("R900", category="locker fee", amount="")] * 150
    staging += [
        {name: value or None for name, value in row.items()} for row in staging[:40]
    ]
    lines = [
        line
        for kind in FILE_KINDS
        for suffix in "ab"
        for line in _random_csv_lines(rng, kind, f"{kind}_{suffix}")
    ]
    lines.append(
        {"file_name": "bare", "line_no": 1, "file_kind": "staging", "line_text": "\r"}
    )
    return {
        "bank_branches": BRANCH_ROWS,
        "bank_customers": customers,
        "bank_transactions": transactions,
        "raw_transactions_staging": rng.sample(staging, len(staging)),
        "incoming_transactions": [
            _random_arrival(rng, arrival_id) for arrival_id in range(400)
        ],
        "csv_lines": rng.sample(lines, len(lines)),
        "spelling_rules": SPELLING_ROWS,
        "category_rules": CATEGORY_ROWS,
    }
