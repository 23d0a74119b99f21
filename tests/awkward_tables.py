"""Generate a small data folder full of edge cases that are rare in real batches.

All data is synthetic, including the malformed text. The tables are skewed: one product, one sales
order number and one duplicated row each account for a large share of their table. ``row_no`` is
uncorrelated with the batch month.
"""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fillrate.sources.schemas import SOURCE_SCHEMAS

MONTHS = [date(2024, month, 1) for month in range(1, 11)]
BLANKS = [None, "", " ", "\t", "\N{NO-BREAK SPACE}", "\N{IDEOGRAPHIC SPACE}\n"]
EDGE_CASE_NAMES = [
    'Gauze 4"',
    '"Quoted"',
    "Tablets, coated",
    "two\nlines",
    "return\r\nand feed",
    "back\\slash\\",
    " padded\t",
    "#hash",
    "NA",
    "UNKNOWN",
    "it's ${name} __THIS__ 100%s",
    "Caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "Cafe\N{COMBINING ACUTE ACCENT}",
    "\N{PILL}",
    "\N{FULLWIDTH TILDE}",
    "long " * 400,
]
EDGE_CASE_NUMBERS = [
    "1,200",
    "2f",
    "1d",
    "NaN",
    "Infinity",
    "1e999",
    "0x1p3",
    "-",
    "-3",
    "0",
    "+.5e1",
    "7.",
]
EDGE_CASE_DATES = [
    "31/02/2024",
    "2024-02-30",
    "5/6/24",
    " 2024-01-05",
    "2024-1-5",
    "1/2/2024",
    "0000-01-01",
]
PRODUCTS = [f"Product {i}" for i in range(14)] + EDGE_CASE_NAMES


def write_edge_case_tables(folder: Path, seed: int = 7) -> None:
    """Write all eight input tables as Parquet files."""
    generator = _EdgeCaseGenerator(random.Random(seed))
    tables = {
        "product_inventory": generator.with_copies(
            [generator.stock_record() for _ in range(150)]
        ),
        "purchase_orders": generator.numbered(
            [generator.purchase(i) for i in range(260)]
        ),
        "sales_invoiced": generator.numbered([generator.sale(i) for i in range(700)]),
        "score_requests": generator.with_copies(
            [generator.request(i) for i in range(90)]
        ),
        "prediction_log": generator.with_copies(
            [generator.prediction(i) for i in range(500)]
        ),
        "review_decisions": generator.with_copies(
            [generator.form(i) for i in range(200)]
        ),
        "model_registry": [generator.model(version) for version in range(1, 9)],
    }
    # Add a batch that contains only inventory records.
    tables["product_inventory"].append(
        generator.stock_record() | {"batch_month": date(2024, 12, 1)}
    )
    tables["csv_uploads"] = [generator.upload(i, tables) for i in range(90)]
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), folder / f"{name}.parquet")


class _EdgeCaseGenerator:
    def __init__(self, rng: random.Random) -> None:
        self.chance = rng
        self.pick = rng.choice

    def mostly(self, default, alternatives, odds=0.06):
        return self.pick(alternatives) if self.chance.random() < odds else default

    def name(self, default: str):
        return self.mostly(default, [*BLANKS, f"{default} ", default.upper()])

    def number(self, default: float):
        return self.mostly(
            str(default), [*BLANKS, *EDGE_CASE_NUMBERS, f"\N{NO-BREAK SPACE}{default} "]
        )

    def product(self):
        return self.name(self.mostly("Best seller", PRODUCTS, odds=0.66))

    def vendor(self):
        return self.name(
            self.pick(
                [
                    "Vendor A",
                    "Vendor B",
                    "Vendor, Ltd",
                    "vendor a",
                    *EDGE_CASE_NAMES[:3],
                ]
            )
        )

    def line(self, index: int):
        return self.name(
            self.mostly(
                f"SO-{index}", ["SO-1", "SO-1", *EDGE_CASE_NAMES[index % 20 :][:1]], 0.3
            )
        )

    def day(self, month: date) -> date:
        return month + timedelta(days=self.pick([0, 3, 9, 27]))

    def moment(self) -> datetime:
        month_start = datetime.combine(
            self.pick([*MONTHS, date(2025, 2, 1)]), datetime.min.time()
        )
        return month_start + timedelta(minutes=self.pick([-1, 0, 600]))

    def numbered(self, rows: list[dict]) -> list[dict]:
        row_numbers = self.chance.sample(range(-(10**17), 10**18), len(rows))
        return [{"row_no": row_no} | row for row_no, row in zip(row_numbers, rows)]

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = (
            rows
            + self.chance.sample(rows, len(rows) // 10)
            + rows[:1] * (len(rows) // 2)
        )
        self.chance.shuffle(rows)
        return rows

    def stock_record(self) -> dict:
        month = self.pick(MONTHS)
        qty_on_hand = self.pick([0, 0, 0, 8, 40])
        return {
            "product_name": self.name(
                self.mostly("Best seller", PRODUCTS[14:], odds=0.66)
            ),
            "product_category": self.name(self.pick(EDGE_CASE_NAMES[9:15])),
            "sales_price": self.number(self.pick([0, 12.5, 80])),
            "cost": self.number(self.pick([10, 95])),
            "qty_on_hand": self.number(qty_on_hand),
            "lagos": self.number(qty_on_hand // 2),
            "ibadan": self.number(self.mostly(qty_on_hand // 2, [99])),
            "vendors": self.name(self.pick(["Vendor A", "Vendor B", "Vendor, Ltd"])),
            "class": self.pick([*BLANKS, "Fast"]),
            "responsible": self.name("Desk"),
            "date_added": self.mostly(
                f"{self.day(month)}", [*BLANKS, *EDGE_CASE_DATES]
            ),
            "batch_month": month,
        }

    def purchase(self, index: int) -> dict:
        month = self.pick(MONTHS)
        qty_received = self.pick([0, 1, 3, 7, 9, 10, 11])
        unit_price = self.pick([1.015, 100])
        order_date = self.day(month)
        delivery_date = order_date + timedelta(
            days=self.mostly(self.pick([0, 3, 6]), [-2])
        )
        return {
            "po_number": self.name(self.mostly(f"PO-{index}", ["PO-1"], odds=0.2)),
            "order_date": self.mostly(
                f"{order_date:%d/%m/%Y}", [*BLANKS, *EDGE_CASE_DATES], odds=0.02
            ),
            "delivery_date": self.mostly(
                f"{delivery_date:%d/%m/%Y}", EDGE_CASE_DATES, odds=0.02
            ),
            "vendor": self.vendor(),
            "product_name": self.product(),
            "qty_ordered": self.number(10),
            "qty_received": self.number(qty_received),
            "unit_price": self.number(unit_price),
            "total": self.number(
                round(
                    qty_received * unit_price + self.mostly(0, [0.01, 5], odds=0.2), 3
                )
            ),
            "batch_month": month,
        }

    def sale(self, index: int) -> dict:
        month = self.pick(MONTHS)
        qty_ordered = self.pick([0.5, 4, 8, 100])
        return {
            "so_number": self.line(index),
            "pharmacy_name": self.name(
                self.pick(["Chain", "Chain", *EDGE_CASE_NAMES[:6]])
            ),
            "product": self.product(),
            "quantity_ordered": self.number(qty_ordered),
            "quantity_invoiced": self.number(
                qty_ordered * self.pick([0, 0.25, 0.5, 0.75, 0.99, 1, 1.25])
            ),
            "unit_price": self.number(self.pick([0, 2.675, 1000, 20000])),
            "sales_order_date": self.mostly(
                f"{self.day(month)}", [*BLANKS, *EDGE_CASE_DATES, "9999-12-31"]
            ),
            "batch_month": month,
        }

    def request(self, request_id: int) -> dict:
        edge_case_values = [None, "", " ", 7, -1, 0, True, [], {"a": 1}, " 12 ", "1,2"]
        fields = {
            "SO_Number": self.line(request_id),
            "Product": self.product(),
            "Pharmacy_Name": self.pick(EDGE_CASE_NAMES),
            "Quantity_Ordered": self.pick([3, 0.5, 1e3]),
            "Unit_Price": self.pick([0, 19.99, 1e5]),
        }
        body = json.dumps(
            {
                self.mostly(name, [name.lower()], 0.02): self.mostly(
                    value, edge_case_values
                )
                for name, value in fields.items()
            },
            ensure_ascii=request_id % 2 == 0,
        )
        malformed_bodies = [
            None,
            "",
            "null",
            "12",
            f"[{body}]",
            body[:-1],
            f"{body} and more",
            body * 2,
        ]
        return {
            "request_id": request_id,
            "received_at": self.moment(),
            "body": self.mostly(body, malformed_bodies, 0.2),
        }

    def prediction(self, prediction_id: int) -> dict:
        missing_values = [None, float("nan")]
        return {
            "prediction_id": prediction_id,
            "so_number": self.line(self.chance.randrange(200)),
            "product": self.product(),
            "pharmacy_name": self.name("Chain"),
            "quantity_ordered": self.mostly(self.pick([1.0, 100.0]), missing_values),
            "unit_price": self.mostly(
                self.pick([0.0, 0.25, 5.35, 2000.0, 10000.0, 1e13 + 0.125]),
                missing_values,
            ),
            "raw_score": self.pick(
                [*missing_values, -0.2, 0.0, 0.25, 0.4, 0.5, 0.75, 0.99, 0.1234565, 1.3]
            ),
            "model_version": self.pick([1, 2, 3, 4, 5, 99]),
            "prediction_timestamp": self.moment(),
        }

    def form(self, decision_id: int) -> dict:
        return {
            "decision_id": decision_id,
            "so_number": self.mostly(self.line(self.chance.randrange(200)), [None]),
            "human_decision": self.name(
                self.pick(["approved", "adjusted", "Rejected", "aproved"])
            ),
            "adjusted_quantity": self.number(3),
            "reviewer": self.name("desk-1"),
            "review_notes": self.pick([None, *EDGE_CASE_NAMES]),
            "review_timestamp": self.mostly(self.moment(), [None], odds=0.15),
            "final_outcome": self.name(
                self.pick(["fulfilled", "short", "cancelled", "unknown"])
            ),
            "vendor_follow_up": self.pick([True, False, None]),
            "data_issue": self.pick([True, False, None]),
        }

    def model(self, version: int) -> dict:
        mae_values = [0.5, 0.45, 0.2, 0.0, None, float("nan")]
        return {
            "model_version": version,
            "model_type": "tree",
            "trained_at": self.moment(),
            "deployment_stage": ["production", "staging", "Production"][
                (version - 1) % 3
            ],
            "baseline_mae": mae_values[(version // 2) * 3 % 5 if version < 8 else 5],
            "holdout_mae": mae_values[version % 6],
            "approved_by": self.pick([*BLANKS, "lead", "lead", "lead"]),
        }

    def upload(self, file_id: int, tables: dict[str, list[dict]]) -> dict:
        schema = self.pick(SOURCE_SCHEMAS)
        headers = self.chance.sample(
            [*schema.headers, "Remarks"], len(schema.headers) + 1
        )
        rows = [
            self.pick(tables[schema.name]) for _ in range(self.pick([0, 1, 1, 2, 6]))
        ]
        buffer = io.StringIO()
        line_ending = self.pick(["\n", "\r\n"])
        writer = csv.writer(
            buffer,
            lineterminator=line_ending,
            quoting=self.pick([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        )
        buffer.write(self.mostly("", [line_ending]))
        writer.writerow(
            self.mostly(name, [f"{name} ", name.lower()], odds=0.02) for name in headers
        )
        for row in rows + self.mostly([], [rows[:1]], odds=0.15):
            cells = [
                row.get(name.lower(), self.pick(EDGE_CASE_NAMES)) for name in headers
            ]
            writer.writerow(
                self.mostly(cells, [cells[:2], [*cells, "surplus"], [""]], odds=0.15)
            )
            buffer.write(self.mostly("", [line_ending], odds=0.2))
        content = self.mostly(
            buffer.getvalue(),
            ["", buffer.getvalue().removesuffix(line_ending)],
            odds=0.2,
        )
        return {
            "file_id": file_id,
            "source_name": self.mostly(schema.name, ["returns"]),
            "file_name": "upload.csv",
            "uploaded_at": self.moment(),
            "content": self.mostly("", ["\N{BYTE ORDER MARK}"], odds=0.3) + content,
        }
