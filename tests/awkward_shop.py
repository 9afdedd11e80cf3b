"""Generate a small shop dataset with frequent data quality issues and a hot key in a third of each table's rows.

All names, addresses and malformed lines are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta, timezone

from tests.support import FEED_START, file_lines, write_shop
from tillmart import schemas

CUSTOMER_IDS = [f"C{i:02}" for i in range(60)] + [
    "",
    " C01",
    "c02",
    "Ç03",
    "\U0001f600",
    "Ａ",
]
PRODUCT_IDS = [f"P{i:02}" for i in range(14)] + ["", "p01", "\U0001f600", "Ａ"]
PRICES = [
    0.0,
    0.125,
    1.005,
    2.675,
    5.0,
    5.0,
    9.99,
    19.99,
    66.735,
    0.001,
    23.995434698854805,
    1511.99,
]
QUANTITIES = [1] * 6 + [2, 2, 3, 7, 0, -1, -3]
STATUSES = (
    ["completed"] * 14
    + ["pending"] * 4
    + ["cancelled"] * 4
    + ["Completed", " completed", ""]
)
OUTLIER_DATES = [
    date(1970, 1, 1),
    date(1969, 12, 31),
    date(2099, 12, 31),
    date(2023, 12, 31),
    date(2025, 7, 1),
]


class _ShopDataGenerator(random.Random):
    def skewed(self, values):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def with_nulls(self, *values):
        return tuple(None if self.random() < 0.04 else value for value in values)

    def day(self):
        if self.random() < 0.04:
            return self.choice(OUTLIER_DATES)
        week = self.choice([*range(20), *range(40, 78)])
        return date(2024, 1, 1) + timedelta(weeks=week, days=self.choice([0, 0, 1]))

    def order(self, order_ids):
        quantity = 100_000 if self.random() < 0.003 else self.choice(QUANTITIES)
        ids = (
            self.skewed(order_ids),
            self.skewed(CUSTOMER_IDS),
            self.skewed(PRODUCT_IDS),
        )
        return self.with_nulls(
            *ids, quantity, self.choice(PRICES), self.day(), self.choice(STATUSES)
        )

    def customer(self, customer_ids):
        address = f"user{self.randrange(260)}@shop.example"
        email = self.choice(
            [address] * 5 + [f" {address.upper()} ", "none@unknown.invalid", "n/a", ""]
        )
        name = self.choice(
            ["Ada", "Zoë", "Doe, Sam", 'Kim "K" Lee', "Ａ", "\U0001f600"]
        )
        region = self.skewed([*schemas.REGIONS, "north", "West ", ""])
        return self.with_nulls(
            self.skewed(customer_ids), name, email, region, self.day()
        )

    def product(self):
        name = self.choice(["Laptop", "Mouse", "Hub, USB", ""])
        category = self.choice(["Electronics", "Storage", ""])
        return self.with_nulls(
            self.choice(PRODUCT_IDS[:-1]), name, self.choice(PRICES), category
        )

    def feed(self, rows, start, interval, num_intervals):
        updates = []
        for update_id, row in enumerate(rows):
            changed_at = (
                start
                + interval * self.randrange(num_intervals)
                + timedelta(microseconds=self.choice([0, 0, 0, 1]))
            )
            delay = self.choice(
                [timedelta(hours=hours) for hours in (0, 0, 0, 1, 24, 24.001, 140)]
            )
            updates.append((update_id, changed_at, changed_at + delay, *row))
        return self.with_copies(updates)

    def with_copies(self, rows):
        rows = (
            rows
            + self.sample(rows, len(rows) // 10)
            + [self.choice(rows)] * (len(rows) // 8)
        )
        self.shuffle(rows)
        return rows

    def depot_day(self):
        """Return a random (depot product id, date) pair. Either value may be None."""
        days = [
            datetime(2024, 1, 1).date() + timedelta(days=offset)
            for offset in range(120)
        ]
        return self.choice([1, 1, 2, 3, 4, None]), self.choice([*days, None])

    def depot_order(self, order_id):
        product_id, order_date = self.depot_day()
        quantity = self.choice([1, 2, 5, 0, -1, None])
        price = self.choice([9.99, 20.0, 0.0, None])
        return (
            order_id,
            product_id,
            quantity,
            price,
            order_date,
            self.choice(["completed"] * 5 + ["Completed", None]),
        )

    def stock_count(self, count_id):
        return (count_id, *self.depot_day(), self.choice([7] * 8 + [0, 0, -2, None]))

    def line(self, row, header):
        def format_field(value):
            if value is None:
                return self.choice(["", "\\N"])
            if not isinstance(value, str):
                return (
                    self.choice(["two", "$5", "1,5", "2024-02-30"])
                    if self.random() < 0.05
                    else str(value)
                )
            return (
                '"' + value.replace('"', '""') + '"'
                if set(value) & set(',"')
                else value
            )

        fields = [format_field(value) for value in row]
        return self.choice(
            [",".join(fields)] * 25
            + [fields[0], ",".join([*fields, "extra"]), "", "  ", header]
        )

    def archive(self, rows, schema):
        header = ",".join(schema.names)
        lines = [self.line(row, header) for row in rows]
        large_batch, small_batch = lines[::2], lines[1::8]
        files = {
            "big.csv": [header, *large_batch],
            "big again.csv": [header.upper(), "", *large_batch, " "],
            "reversed.csv": [header, *reversed(large_batch)],
            "_marked+%41=#.csv": ["\N{BYTE ORDER MARK}" + header, *small_batch],
            "ü/small.csv.gz": [header, *small_batch],
            "headless.csv": lines[3::8],
            "blank start.csv": ["", header, *lines[5::8]],
            "header only.csv": [header],
            "also header only.csv": [header],
        }
        arrival_times = [
            datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(hours=hours)
            for hours in (-4000, -1, 0, 900)
        ]
        return [
            line
            for name, content in files.items()
            for line in file_lines(
                name,
                content,
                self.choice(arrival_times),
                first_number=self.choice([0, 1, 7]),
            )
        ]


def write_edge_case_shop(output_dir, seed=7):
    generator = _ShopDataGenerator(seed)
    order_ids = [f"O{i:03}" for i in range(900)] + [""] * 10
    updated_order_ids = order_ids[:60] + [f"N{i}" for i in range(60)] + [""] * 3
    orders = generator.with_copies([generator.order(order_ids) for _ in range(1500)])
    customers = generator.with_copies(
        [generator.customer(CUSTOMER_IDS[:45] + CUSTOMER_IDS[-6:]) for _ in range(100)]
    )
    products = generator.with_copies([generator.product() for _ in range(30)])
    customer_changes = [generator.customer(CUSTOMER_IDS) for _ in range(240)]
    return write_shop(
        output_dir,
        raw_orders=orders,
        raw_customers=customers,
        raw_products=products,
        order_updates=generator.feed(
            [generator.order(updated_order_ids) for _ in range(600)],
            FEED_START,
            timedelta(hours=6),
            40,
        ),
        customer_updates=generator.feed(
            customer_changes,
            datetime(2024, 1, 1, tzinfo=timezone.utc),
            timedelta(hours=84),
            150,
        ),
        order_file_lines=generator.archive(orders[:800], schemas.ORDERS_SCHEMA),
        customer_file_lines=generator.archive(customers, schemas.CUSTOMERS_SCHEMA),
        product_file_lines=generator.archive(products, schemas.PRODUCTS_SCHEMA),
        depot_orders=[generator.depot_order(order_id) for order_id in range(900)],
        depot_stock=generator.with_copies(
            [generator.stock_count(count_id) for count_id in range(700)]
        ),
    )
