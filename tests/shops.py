"""Raw test tables. All people, places, reviews and invalid values are synthetic."""

import csv
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillwright.sources.raw import EXPORTED_TABLES, RAW_COLUMNS

RawRows = Mapping[str, Sequence[tuple]]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "timestamp_ntz": pa.timestamp("us"),
}


def build_arrow_table(table: str, rows: Sequence[tuple]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in RAW_COLUMNS[table].items()}
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_parquet(tables: RawRows, output_dir: Path) -> str:
    """Write all raw tables as Parquet. Missing tables are empty; short rows are null-padded."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table in RAW_COLUMNS:
        pq.write_table(
            build_arrow_table(table, tables.get(table, [])),
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)


def write_stream_file(source_dir: Path, table: str, rows: Sequence[tuple]) -> None:
    """Atomically add a Parquet file to a streaming source directory."""
    source_dir.mkdir(exist_ok=True)
    file_index = len(list(source_dir.iterdir()))
    pq.write_table(build_arrow_table(table, rows), source_dir / "_arriving")
    (source_dir / "_arriving").rename(source_dir / f"delivery-{file_index}.parquet")


def write_csv(tables: RawRows, output_dir: Path) -> str:
    """Write the nine exported tables as CSV, with a writer that is independent of Spark."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table in EXPORTED_TABLES:
        with open(
            output_dir / f"{table}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.DictWriter(file, list(RAW_COLUMNS[table]))
            writer.writeheader()
            writer.writerows(
                build_arrow_table(table, tables.get(table, [])).to_pylist()
            )
    return str(output_dir)


def order(
    order_id,
    customer_id,
    purchased_at,
    delivered_at=None,
    estimated_delivery=None,
    status="delivered",
) -> tuple:
    return (
        order_id,
        customer_id,
        status,
        purchased_at,
        None,
        None,
        delivered_at,
        estimated_delivery,
    )


def order_line(
    order_id, product_id, price, freight=None, seller="s1", number=1
) -> tuple:
    amounts = (
        None if amount is None else Decimal(amount) for amount in (price, freight)
    )
    return order_id, number, product_id, seller, None, *amounts


TINY_TABLES = {
    "raw_customers": [
        ("c1", "u1", "01037", "port elm", " vl"),
        ("c2", "u1", "01037", "PORT ELM", "VL"),
        ("c3", "u1", "13450", "val d'arnel", "vl"),
        ("c4", "u2", "13840", "ash-on-sea", "VL"),
        ("c5", "u2", "13840", "ash-on-sea", "VL"),
        ("c6", "u3", "20000", "north quay", "kt"),
        ("c7", "u4", "30000", "high mill", "FO"),
        ("c8", "u5", "40000", "saltby", "GY"),
        ("c9", "u6", "50000", "reedham", "ZM"),
    ],
    "raw_orders": [
        order(
            "o1",
            "c1",
            "2018-01-01 21:00:00",
            "2018-01-02 00:30:00",
            "2018-01-10 00:00:00",
        ),
        order(
            "o2",
            "c2",
            "2018-01-15 10:00:00",
            "2018-01-20 10:00:00",
            "2018-01-25 00:00:00",
        ),
        order(
            "o3",
            "c3",
            "2018-02-03 10:00:00",
            "2018-02-08 10:00:00",
            "2018-02-12 00:00:00",
        ),
        order(
            "o4",
            "c4",
            "2018-01-20 18:00:00",
            "2018-01-25 12:00:00",
            "2018-01-30 00:00:00",
        ),
        order(
            "o5",
            "c5",
            "2018-01-20 09:00:00",
            "2018-01-28 12:00:00",
            "2018-01-26 00:00:00",
        ),
        order("o6", "c6", "2018-02-10 12:00:00", "not a date", "2018-02-20 00:00:00"),
        order(
            "o7",
            "c7",
            "2018-02-11 12:00:00",
            "2018-02-14 08:00:00",
            "2018-02-20 00:00:00",
        ),
        order(
            "o8",
            "c8",
            "2018-03-01 08:00:00",
            None,
            "2018-03-15 00:00:00",
            status="canceled",
        ),
        order(
            "o9",
            "c9",
            "2018-02-12 12:00:00",
            "2018-02-15 12:00:00",
            "2018-02-20 00:00:00",
        ),
    ],
    "raw_order_items": [
        order_line("o1", "p1", "10.00", "1.00"),
        order_line("o1", "p1", "10.00", "1.00", number=2),
        order_line("o1", "p2", "30.00", "3.00", seller="s2", number=3),
        order_line("o2", "p1", "20.00", "2.00"),
        order_line("o3", "p2", "40.00", "4.00"),
        order_line("o4", "p3", "5.00", "0.00"),
        order_line("o5", "p4", "15.00", "1.50", seller="s2"),
        order_line("o6", "p1", "25.00", "2.50"),
        order_line("o7", "p2", "45.00", "4.50", seller="s2"),
        order_line("o8", "p1", "99.00", "9.00"),
        order_line("o9", "p1", "0.00", "1.00"),
    ],
    "raw_products": [
        ("p1", "lorvu"),
        ("p2", "jabra"),
        ("p3", None),
        ("p4", "untranslated"),
    ],
    "raw_translations": [("lorvu", "trail_running"), ("jabra", "toys")],
    "raw_sellers": [
        ("s1", "01000", "millbrook", "vl"),
        ("s2", "20000", "ferry end", "kt"),
    ],
    "raw_reviews": [("r1", "o1", 5), ("r2", "o1", 4), ("r3", "o7", 1)],
}

_INVALID_TIMESTAMPS = [
    None,
    "",
    "pending",
    "2023-02-30 10:15:00",
    "2023-06-11 24:00:00",
    "2023-06-11 10:00:60",
    "2023-6-1 10:00:00",
    "2023-06-01T10:00:00",
    "2023-06-01",
    " 2023-06-01 10:00:00",
    "2023-06-01 10:00:00\n",
    "2023-06-01 10:00:00.5",
    "0000-01-01 00:00:00",
]
# Local times in the DST gap and overlap of the test session's time zone.
_DST_TIMESTAMPS = ["2023-03-12 02:30:00", "2023-11-05 01:30:00"]
_CITIES = [
    "são véu",
    "SÃO VÉU\xa0",
    "\td'arnel-sul",
    "2a  gleba",
    "end\nline",
    "",
    " ",
    None,
]
_STATES = ["vl", " VL", "VL ", "kt", "fo\r\n", "", None]
_ZIP_CODES = ["00001", "00002", "10003", " 00001", "", None]
_COMMENTS = [
    None,
    None,
    "",
    "NA",
    " NA ",
    'so "good", really',
    "two\r\nlines\n",
    "back\\",
    "👍",
]
_TRANSLATIONS = [
    ("a", "tea_ware"),
    ("b", "Tea_Ware"),
    ("c", " 3d_printing_"),
    ("d", None),
    ("e", "men's_hats"),
    ("f", "hi-fi_USB"),
    ("g", "café"),
    ("h", "_"),
    *((f"k{n}", f"kind_{n}") for n in range(18)),
]


class _DirtyShopGenerator:
    """Sample rows from low-cardinality value sets so that key collisions and ties are frequent."""

    def __init__(self, seed: int, orders: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.orders = orders

    def some_id(self, prefix: str, count: int) -> str | None:
        """Return a random existing ID, or occasionally the hot key, an unknown ID or null."""
        existing_id = f"{prefix}{self.random.randrange(count)}"
        edge_case_ids = [f"{prefix}0", f"{prefix}0", existing_id.upper(), None]
        return self.pick(edge_case_ids) if self.random.random() < 0.2 else existing_id

    def time(
        self, base_date: datetime, day_offsets: Sequence[int] = (0,)
    ) -> str | None:
        if self.random.random() < 0.1:
            return self.pick(_INVALID_TIMESTAMPS + _DST_TIMESTAMPS * 2)
        return str(
            base_date
            + timedelta(days=self.pick(day_offsets), hours=self.pick([0, 0, 9, 23]))
        )

    def amount(self) -> Decimal | None:
        cents = self.pick(
            [None, 0, -250, 1, 1, 1005, 1005, 1005, 1990, 1990, 4500, 123456789]
        )
        return None if cents is None else Decimal(cents).scaleb(-2)

    def order(self, order_id: str) -> tuple:
        purchase_date = datetime(2022, 11, 1) + timedelta(
            self.pick([*range(0, 50, 7), *range(95, 520, 9)])
        )
        status = self.pick(
            ["delivered"] * 16 + ["Delivered", "delivered ", "canceled", None]
        )
        offsets_per_column = [
            (0,),
            (-1, 0, 1),
            (0, 2),
            (-2, 0, 3, 5, 9, 30),
            (3, 5, 12),
        ]
        timestamps = (
            self.time(purchase_date, day_offsets) for day_offsets in offsets_per_column
        )
        return order_id, self.some_id("c", self.orders), status, *timestamps

    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.random.choices(rows, k=len(rows) // 5)
        return self.random.sample(rows, len(rows))

    def tables(self) -> dict[str, list[tuple]]:
        pick = self.pick
        sample_id = self.some_id
        n_orders = self.orders
        base_date = datetime(2023, 5, 1)
        float_values = [None, float("nan"), 0.0, -1.5, 2.25, 7.0, 300.0]
        category_names = [name for name, _ in _TRANSLATIONS] + [None, "A", " a"]

        def make_address() -> tuple:
            return pick(_ZIP_CODES), pick(_CITIES), pick(_STATES)

        def make_order_item() -> tuple:
            ids = (
                sample_id("o", n_orders + 20),
                pick([None, 1, 2, 3]),
                sample_id("p", 60),
                sample_id("s", 12),
            )
            return *ids, self.time(base_date), self.amount(), self.amount()

        def make_review() -> tuple:
            ids = sample_id("r", n_orders), sample_id("o", n_orders)
            score = pick([None, 0, 1, 2, 4, 5, 5, 10])
            timestamps = self.time(base_date), self.time(base_date, range(4))
            return *ids, score, pick(_COMMENTS), pick(_COMMENTS), *timestamps

        def make_payment() -> tuple:
            return (
                sample_id("o", n_orders),
                pick([None, 1, 2]),
                pick(["card", None]),
                1,
                self.amount(),
            )

        def make_geolocation() -> tuple:
            return (
                pick(_ZIP_CODES[1:]),
                pick(float_values),
                pick(float_values),
                pick(["a", "A", None]),
                "VL",
            )

        def make_order_update(update_id: int) -> tuple:
            order_id = f"o{self.random.randrange(n_orders - 40, n_orders + 20)}"
            return (
                update_id,
                base_date + timedelta(pick(range(3))),
                *self.order(order_id),
            )

        return {
            "raw_customers": [
                (f"c{n}", sample_id("u", n_orders), *make_address())
                for n in range(n_orders)
            ],
            "raw_orders": [self.order(f"o{n}") for n in range(n_orders)],
            "raw_products": [
                (f"p{n}", pick(category_names), *self.random.choices(float_values, k=7))
                for n in range(60)
            ],
            "raw_sellers": [(f"s{n}", *make_address()) for n in range(12)],
            "raw_translations": _TRANSLATIONS,
            "raw_order_items": self.with_repeats(
                [make_order_item() for _ in range(3 * n_orders)]
            ),
            "raw_reviews": self.with_repeats([make_review() for _ in range(n_orders)]),
            "raw_payments": self.with_repeats(
                [make_payment() for _ in range(n_orders)]
            ),
            "raw_geolocation": self.with_repeats(
                [make_geolocation() for _ in range(n_orders // 3)]
            ),
            "raw_order_updates": self.with_repeats(
                [make_order_update(n) for n in range(n_orders // 3)]
            ),
        }


def generate_dirty_tables(seed: int = 7, orders: int = 400) -> dict[str, list[tuple]]:
    return _DirtyShopGenerator(seed, orders).tables()
