"""Synthetic shop data that covers edge cases, including malformed CSV records.

Values are drawn from small pools to produce duplicates, ties, orphan rows and boundary values.
"""

import csv
import io
from datetime import datetime, timedelta
from random import Random

from martlet.schemas import SOURCES, raw_name

# 02:30 on this date falls in the daylight saving gap of the tests' time zone.
DST_GAP_TIMESTAMP = datetime(2023, 3, 12, 2, 30)

# The last two sort differently by code point than by UTF-16 code unit.
LABELS = [
    None,
    "",
    " ",
    "AA",
    "aa",
    "AA ",
    "Unknown",
    "all",
    "é",
    "e\u0301",
    "Ａ",
    "😀",
]
TEXTS = [
    *LABELS,
    "NULL",
    'a, "b"',
    '"',
    '""',
    "back\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "a\r",
    "#",
    "\t",
]
STATUSES = ["delivered"] * 12 + [
    None,
    "",
    "canceled",
    "CANCELED",
    "Delivered",
    "created",
]
AMOUNTS = [
    None,
    "0",
    "0.01",
    "-7.01",
    "10",
    "10",
    "19.99",
    "100",
    "9999999999999999.99",
]
INTEGERS = [None, -1, 0, 1, 1, 2, 3, 4, 5, 6, 120, 121, 2**31 - 1, -(2**31)]
COORDINATES = [
    None,
    float("nan"),
    float("inf"),
    0.0,
    -0.0,
    1.5,
    -23.25,
    45.0,
    90.0,
    90.5,
    -180.0,
]
ZIP_PREFIXES = [None, "", "00100", "100", "20000", "30000"]
TIME_OFFSETS = [
    timedelta(days) for days in (-30, -0.5, 0, 0, 1, 2, 3, 7, 14, 30, 60, 90)
]
MALFORMED_VALUES = [
    *(
        "n/a",
        "12,50",
        " 1",
        "+1",
        "1.",
        ".5",
        "1e3",
        "1.234",
        "-",
        "٣",
        "NaN",
        "2147483648",
    ),
    *(
        "007",
        "-0",
        "1\n",
        "10000000000000000",
        "2024-02-30 00:00:00",
        "2024-01-01 24:00:00",
    ),
    *("2024-01-01", "2024-01-01T00:00:00", "2024-1-1 0:00:00", "2024-01-01 00:00:60"),
]


def tables(seed=0):
    gen = _ShopDataGenerator(seed)
    rows_by_table = {
        "raw_orders": [gen.order(f"o{i}") for i in range(240)],
        "raw_customers": [
            (f"c{i}", gen.some("u", 40), *gen.address()) for i in range(150)
        ],
        "raw_order_items": gen.many(700, gen.item),
        "raw_payments": gen.many(300, gen.payment),
        "raw_order_reviews": gen.many(400, gen.review),
        "raw_products": [gen.product(f"p{i}") for i in range(60)],
        "raw_sellers": [(f"s{i}", *gen.address()) for i in (0, 1, 2, 3, 4, 99)],
        "raw_geolocation": gen.many(120, gen.point),
        "category_map": gen.many(9, lambda: tuple(gen.choices(LABELS + TEXTS, k=3))),
        "order_changes": gen.with_copies([gen.change(i) for i in range(260)]),
    }
    return {**rows_by_table, "csv_records": gen.export(rows_by_table)}


class _ShopDataGenerator(Random):
    def many(self, count, make_row):
        return self.with_copies([make_row() for _ in range(count)])

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows

    def one_of(self, prefix, count):
        """Return a random ID, skewed toward low numbers."""
        return f"{prefix}{int(count * self.random() ** 2)}"

    def some(self, prefix, count):
        return (
            self.choice([None, ""])
            if self.random() < 0.08
            else self.one_of(prefix, count)
        )

    def after(self, base_ts):
        return (
            base_ts
            + self.choice(TIME_OFFSETS)
            + timedelta(microseconds=self.choice([0, 0, 0, 1, -1]))
        )

    def moment(self):
        return DST_GAP_TIMESTAMP + timedelta(self.choice([0, 30, 60, 150, 240, 270]))

    def mostly(self, value):
        return value if self.random() < 0.92 else None

    def address(self):
        state = self.choice([*LABELS, *"ABCDEFG"])
        return self.choice(ZIP_PREFIXES), self.choice([*TEXTS, "long " * 1000]), state

    def order(self, order_id):
        purchase_ts = self.after(self.moment())
        timestamps = [purchase_ts, *(self.after(purchase_ts) for _ in range(4))]
        return (
            order_id,
            self.some("c", 160),
            self.choice(STATUSES),
            *map(self.mostly, timestamps),
        )

    def item(self):
        ids = (
            self.one_of("o", 250),
            self.choice(INTEGERS),
            self.some("p", 150),
            self.some("s", 6),
        )
        return *ids, self.mostly(self.moment()), *self.choices(AMOUNTS, k=2)

    def payment(self):
        sequence_no, installments = self.choices(INTEGERS, k=2)
        payment_type = self.choice(LABELS)
        amount = self.choice(AMOUNTS)
        return self.one_of("o", 250), sequence_no, payment_type, installments, amount

    def review(self):
        created_ts = self.after(self.moment())
        timestamps = map(self.mostly, (created_ts, self.after(created_ts)))
        ids = self.one_of("r", 200), self.some("o", 250)
        return *ids, self.choice(INTEGERS), self.choice(TEXTS), *timestamps

    def product(self, product_id):
        return product_id, self.choice(LABELS + TEXTS), *self.choices(INTEGERS, k=7)

    def point(self):
        zip_prefix, city, state = self.address()
        return zip_prefix, *self.choices(COORDINATES, k=2), city, state

    def change(self, change_id):
        operation = self.choice(["upsert"] * 5 + ["delete", "DELETE"])
        event_ts = self.after(self.after(DST_GAP_TIMESTAMP))
        order_id, customer_id, status, *timestamps = self.order(
            f"o{self.randrange(200, 260)}"
        )
        status = self.choice([status, status, "processing", "shipped", "deleted"])
        metadata = change_id, operation, event_ts, self.after(event_ts)
        return *metadata, order_id, customer_id, status, *timestamps

    def export(self, rows_by_table):
        records = [
            ("orders", "only_a_header.csv", 0, "a,b"),
            ("returns", "returns.csv", 1, "a,b"),
        ]
        for source in SOURCES:
            source_rows = rows_by_table[raw_name(source)]
            texts = [
                'any "header',
                *(self.record(self.choice(source_rows)) for _ in range(70)),
            ]
            records += [
                (source, f"{source}_{n % 2}.csv", n, text)
                for n, text in enumerate(texts)
            ]
        return [(record_id, *record) for record_id, record in enumerate(records)]

    def record(self, row):
        fields = [
            str(value)[:19] if isinstance(value, datetime) else value for value in row
        ]
        if self.random() < 0.4:
            fields[self.randrange(len(fields))] = self.choice(
                [*MALFORMED_VALUES, "", "new"]
            )
        buffer = io.StringIO()
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting).writerow(fields)
        text = buffer.getvalue().removesuffix("\r\n")
        corrupted = [
            "",
            text + ",",
            text + "\n",
            text[1:],
            f'"{text}',
            f"{text} ",
            f'{text}"x"',
        ]
        return self.choice(corrupted) if self.random() < 0.2 else text
