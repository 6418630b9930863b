"""Test export generators. All customers, events and texts are synthetic, and many are intentionally invalid."""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from holdfast.sources.exports import (
    CUSTOMERS,
    EVENTS,
    EXPORT_LINES,
    FEEDS,
    PRICE_LISTS,
    SCHEMAS,
    USAGE,
)

PLANS = ["Starter", "Growth", "Pro", "Enterprise"]
DIRTY_PLANS = [
    "PRO",
    "starter",
    " Growth\u00a0",
    "Pro\t",
    "",
    " ",
    None,
    "team  plus",
    "Legacy",
]
DIRTY_DATES = [
    None,
    "",
    "2024-02-30",
    "13/01/2024",
    "04/15/23",
    "2024-05-06 x",
    "2024-05-06\n",
    "1999-12-31",
    "1/1/2031",
]
DIRTY_MONTHS = [
    None,
    "2024-13",
    "2024-1",
    " 2024-01",
    "2024-01\n",
    "n/a",
    "2021-11",
    "2025-07",
    "2025-09",
    "1999-01",
]
REASONS = [
    None,
    "",
    " ",
    "Too costly",
    "TOO COSTLY",
    'Said "no", twice\r\nthen left',
    "価格が高い 😞",
    "a\\b",
    "ﬁn",
]
HOT_CUSTOMER_ID = "C-0"


def make_export_table(name: str, rows) -> pa.Table:
    schema = to_arrow_schema(SCHEMAS[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_exports(output_dir: Path, **tables) -> str:
    """Write each export's row tuples to Parquet. Omitted exports are written as empty tables."""
    output_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_export_table(name, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def make_follow_up_rows(
    file_name: str, kind: str, day: int, *lines: str
) -> list[tuple]:
    """Build ``export_lines`` rows for a file with a valid header, exported on the given day of July 2025."""
    exported_at = datetime(2025, 7, day, tzinfo=UTC)
    csv_lines = [",".join(SCHEMAS[kind].names), *lines]
    return [
        (file_name, line_no, kind, exported_at, text)
        for line_no, text in enumerate(csv_lines, 1)
    ]


class _DirtyDataGenerator:
    """Generates rows from low-cardinality values so that ties, duplicates and conflicts are common."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.ids = [f"C-{i}" for i in range(60)] + ["c-1", "C-1 ", "Ç-é"]
        self.signups = {
            customer_id: date(2021, 9, 1) + timedelta(self.random.randrange(1400))
            for customer_id in self.ids
        }
        self.signups[HOT_CUSTOMER_ID] = date(2022, 1, 31)

    def mostly(self, default, alternatives: list, replace_prob: float = 0.12):
        return (
            self.random.choice(alternatives)
            if self.random.random() < replace_prob
            else default
        )

    def spelled(self, day: date) -> str | None:
        variants = [
            f"{day}",
            f"{day:%m/%d/%Y}",
            f"{day:%d-%b-%Y}".upper(),
            f"\u3000{day.month}/{day.day}/{day.year} ",
        ]
        return self.mostly(self.random.choice(variants), DIRTY_DATES, 0.08)

    def plan(self) -> str | None:
        return self.mostly(self.random.choice(PLANS), DIRTY_PLANS)

    def someone(self) -> str | None:
        customer_id = self.mostly(
            self.random.choice(self.ids), [None, "NEW-1", "NEW-2", "ghost"]
        )
        return self.mostly(customer_id, [HOT_CUSTOMER_ID], 0.33)

    def customer(self, customer_id: str | None) -> tuple:
        return (
            customer_id,
            self.spelled(self.signups.get(customer_id, date(2025, 3, 9))),
            self.plan(),
            self.mostly(
                self.random.choice(["Web", "Partner"]), ["web", " Web", "", None], 0.3
            ),
            self.mostly("Retail", ["Food, Drink", "Café", "", None], 0.4),
            self.mostly(10, [None, 0, -1]),
        )

    def event(self) -> tuple:
        customer_id = self.someone()
        event_date = self.signups.get(customer_id, date(2024, 1, 1)) + timedelta(
            30 * self.random.randrange(-1, 18)
        )
        is_cancellation = self.random.random() < (
            0.005 if customer_id == HOT_CUSTOMER_ID else 0.12
        )
        event_type = (
            "cancellation"
            if is_cancellation
            else self.random.choice(["upgrade", "downgrade"])
        )
        return (
            f"E{self.random.randrange(1500)}",
            customer_id,
            self.spelled(event_date),
            self.mostly(event_type, [f" {event_type.upper()} ", None, "", "pause"]),
            self.plan(),
            self.mostly(None, PLANS) if is_cancellation else self.plan(),
            self.random.choice(REASONS),
        )

    def reading(self, customer_id: str | None, months_since_signup: int) -> tuple:
        signup = self.signups.get(customer_id, date(2025, 1, 1))
        year, month = divmod(
            min(
                signup.year * 12 + signup.month - 1 + months_since_signup, 2025 * 12 + 5
            ),
            12,
        )
        return (
            customer_id,
            self.mostly(f"{year}-{month + 1:02}", DIRTY_MONTHS, 0.02),
            self.mostly(self.random.randrange(10, 40), [None, 0, 0, -1], 0.25),
            self.mostly(self.random.randrange(1, 6), [None, 0, -1, 2**31 - 1]),
            self.mostly(self.random.randrange(4), [None, -2, 2**31 - 1]),
        )

    def line(self, kind: str) -> str:
        record = {
            CUSTOMERS: lambda: self.customer(self.someone()),
            EVENTS: self.event,
            USAGE: lambda: self.reading(self.someone(), self.random.randrange(30)),
        }[kind]()
        fields = ["" if value is None else str(value) for value in record]
        quoted = ['"' + field.replace('"', '""') + '"' for field in fields]
        line = ",".join(
            q if set(f) & set(',"') else self.mostly(f, [q])
            for f, q in zip(fields, quoted)
        )
        corrupted = [
            "",
            line[:9],
            line + ",",
            line + ".0",
            line + "99999999999",
            '"' + line,
            line + " ",
            line + '"',
        ]
        return self.mostly(line, corrupted)

    def file(self, file_no: int) -> list[tuple]:
        kind = FEEDS[file_no % 3]
        exported_at = datetime(2025, 6, 30, 12, tzinfo=UTC) + timedelta(
            hours=12 * self.random.randrange(7)
        )
        csv_lines = [
            ",".join(SCHEMAS[kind].names),
            *(self.line(kind) for _ in range(self.random.choice([3, 10, 70]))),
        ]
        return [
            (
                f"file-{file_no}.csv",
                line_no,
                self.mostly(kind, ["invoices", USAGE], 0.03),
                exported_at,
                text,
            )
            for line_no, text in enumerate(csv_lines, 1)
            if (file_no, line_no) != (4, 1)
        ]

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.random.choices(rows, k=len(rows) // 10)
        self.random.shuffle(rows)
        return rows


def generate_dirty_exports(seed: int) -> dict[str, list[tuple]]:
    """Generate all five exports: small, much dirtier than real data, and skewed (a third of rows on one customer)."""
    gen = _DirtyDataGenerator(seed)
    usage_keys = [
        (customer_id, age)
        for customer_id in gen.ids[:55]
        for age in range(-1, gen.random.randrange(3, 30))
    ]
    resent_keys = [(gen.someone(), gen.random.randrange(-2, 20)) for _ in range(900)]
    return {
        CUSTOMERS: [gen.customer(customer_id) for customer_id in gen.ids],
        EVENTS: gen.with_copies([gen.event() for _ in range(450)]),
        USAGE: gen.with_copies(
            [
                gen.reading(*key)
                for key in usage_keys + resent_keys
                if gen.random.random() < 0.9
            ]
        ),
        EXPORT_LINES: gen.with_copies(
            [line for file_no in range(15) for line in gen.file(file_no)]
        ),
        PRICE_LISTS: [
            *[
                ("inverted", plan, price)
                for plan, price in zip(PLANS, (400, 300, 200, 0))
            ],
            *[
                ("patchy", "Pro", 5),
                ("patchy", "Pro", 7),
                ("patchy", "PRO", 2**31 - 1),
                ("patchy", "Legacy", 3),
            ],
            ("blank", "Starter", None),
        ],
    }
