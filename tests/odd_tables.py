"""Generate a small shop dataset covering edge cases and data quality issues.

All values, including the malformed strings, are synthetic. Timestamps and ids are sampled from small sets,
so ties, shared boundaries and duplicate keys are common. Product 7 is a hot key with a third of each table's rows.
"""

import math
from datetime import date, datetime, timedelta
from random import Random

from priceloom.schemas import FEATURES
from priceloom.shop.trades import TRADE_HEADERS
from tests.tables import (
    DAY,
    NOW,
    make_price_update,
    make_promotion,
    random_model,
    make_saved_model,
)

HOT_PRODUCT = 7
MICROSECOND = timedelta(microseconds=1)

NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
EDGE_CASE_NUMBER_STRINGS = [
    "",
    " ",
    " 4.5 ",
    "+3",
    "-1",
    "50",
    "45e-1",
    "NaN",
    "inf",
    "4d",
    "0x4",
    ".5",
    "5.",
    "1e999",
    "４",
]
EDGE_CASE_TIME_STRINGS = [
    None,
    "",
    "2025-03-05",
    " 2025-03-09 ",
    "2025-02-30",
    "0000-01-01",
    "2025-3-5",
    "09mAR2025:02:30:00.25",
    "29Feb2024:00:00:00.000001",
    "29Feb2025:00:00:00.0",
    "05Mar0000:14:30:00.0",
    "05Mar2025:24:00:00.0",
    "05Mar2025:14:30:60.0",
    "05Mar2025:14:30:00",
    "05Mar2025:14:30:00.1234567",
    "05Xyz2025:14:30:00.0",
    "05Mär2025:14:30:00.0",
]
EDGE_CASE_MODEL_KEYS = [None, "", "0", "00000", " 0000", "7 ", "007", "unknown"]


class _RandomDataGenerator(Random):
    def mostly(self, default, edge_cases: list, edge_case_rate: float = 0.1):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def product_id(self) -> int:
        """Return a random product id. Ids from 40 up are not in the catalogue, and ids below 3 are never returned."""
        return self.mostly(self.randrange(3, 44), [HOT_PRODUCT], 1 / 3)

    def time(self) -> datetime:
        timestamp = (
            NOW
            - self.randrange(0, 150, 6) * DAY
            + self.choice([-1, 0, 0, 0, 1]) * MICROSECOND
        )
        # The second edge case falls in New York's daylight saving time gap.
        return self.mostly(timestamp, [NOW, datetime(2025, 3, 9, 2, 30)])

    def price(self) -> float:
        return self.randrange(20, 100) / 2

    def number_text(self, edge_case_rate: float = 0.1) -> str:
        return self.mostly(
            str(self.randrange(51) / 10), EDGE_CASE_NUMBER_STRINGS, edge_case_rate
        )

    def example(self) -> list[float]:
        price, *ratios = self.price(), *(self.random() for _ in range(4))
        return [
            price,
            *ratios,
            price * self.uniform(0.5, 0.9),
            price * (1.3 - abs(ratios[0] - 0.5)),
        ]

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5) + rows[:1] * 20
        self.shuffle(rows)
        return rows


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    return {
        "products": [_generate_product(rng, i) for i in range(40)],
        "product_orders": rng.with_copies([_order(rng, i) for i in range(300)]),
        "promotions": [_generate_promotion(rng, i) for i in range(120)],
        "promotion_feed": rng.with_copies(
            [_generate_feed_row(rng, i) for i in range(120)]
        ),
        "price_updates": rng.with_copies(
            [_generate_price_update(rng, i) for i in range(150)]
        ),
        "saved_models": _generate_models(rng),
        "price_requests": rng.with_copies(
            [_generate_request(rng, i) for i in range(80)]
        ),
        "training_rows": [_generate_training_row(rng, 3 * i - 200) for i in range(700)],
        "training_lines": _generate_training_lines(rng),
        "trade_lines": _generate_trade_lines(rng),
        "pay_counts": rng.with_copies(
            [_generate_daily_count(rng, "pay_count") for _ in range(60)]
        ),
        "view_counts": rng.with_copies(
            [_generate_daily_count(rng, "view_count") for _ in range(60)]
        ),
    }


def _generate_product(rng: _RandomDataGenerator, product_id: int) -> dict:
    prices = {
        name: rng.mostly(rng.price(), [None, 0.0, 5000.0])
        for name in ("initial", "cost", "current")
    }
    seller_id = rng.choice([1, 1, 1, 2, 3, None])
    return {
        "product_id": product_id,
        "user_id": seller_id,
        **{f"{name}_price": value for name, value in prices.items()},
    }


def _order(rng: _RandomDataGenerator, order_id: int) -> dict:
    order_time = rng.time()
    product_id = rng.product_id()
    return {
        "order_id": order_id,
        "product_id": rng.mostly(product_id, [None], 0.05),
        "order_time": None if product_id == 3 else rng.mostly(order_time, [None], 0.05),
        "inventory_rate": rng.mostly(rng.random(), [None, -0.5, 0.0, 1.0, 1.5]),
        "product_score": rng.mostly(
            rng.number_text(), [None, "4,5", "4\n", "\t4"], 0.04
        ),
        "vendor_score": rng.mostly(rng.number_text(), [None], 0.02),
        "effect_time_left": rng.mostly(rng.random(), [None, -0.1, 0.0], 0.3),
        "logged_at": order_time
        + rng.mostly(timedelta(), [DAY, 40 * DAY, 90 * DAY], 0.3),
    }


def _generate_promotion(rng: _RandomDataGenerator, promotion_id: int) -> dict:
    start = rng.time() + rng.mostly(timedelta(), [30 * DAY], 0.2)
    end = rng.mostly(
        start + rng.randrange(0, 40, 6) * DAY,
        [None, NOW, start - DAY, datetime(2099, 12, 31)],
        0.3,
    )
    min_price, max_price = (
        rng.mostly(rng.price() + offset, [None]) for offset in (-8.2, 2.3)
    )
    product_id = rng.mostly(rng.product_id(), [None], 0.03)
    return make_promotion(
        promotion_id,
        product_id,
        min_price,
        max_price,
        rng.mostly(start, [None], 0.05),
        end,
    )


def _generate_feed_row(rng: _RandomDataGenerator, feed_id: int) -> dict:
    effect_text, expire_text = (
        rng.mostly(f"{rng.time():%d%b%Y:%H:%M:%S.%f}", EDGE_CASE_TIME_STRINGS, 0.4)
        for _ in range(2)
    )
    promotion = _generate_promotion(
        rng, rng.mostly(rng.randrange(100, 140), [None, 5], 0.3)
    )
    return {
        "feed_id": feed_id,
        **promotion,
        "effect_text": effect_text,
        "expire_text": expire_text,
    }


def _generate_price_update(rng: _RandomDataGenerator, update_id: int) -> dict:
    price = rng.mostly(
        rng.choice([22.5, 23.5, 30.0]), [*NON_FINITE_VALUES, 0.0, -3.0, 2500.0], 0.3
    )
    return make_price_update(update_id, rng.product_id(), price, rng.time())


def _generate_models(rng: _RandomDataGenerator) -> list[dict]:
    versions = [
        int((NOW - days * DAY - datetime(1970, 1, 1)).total_seconds())
        for days in range(0, 120, 3)
    ]
    version_counts = {
        "0000": 20,
        "7": 3,
        "8": 1,
        "9": 2,
        "0": 2,
        " 0000": 1,
        "010": 2,
        "999": 1,
    }
    return [
        make_saved_model(random_model(rng.randrange(10_000)), model_key, version)
        for model_key, count in version_counts.items()
        for version in rng.sample(versions, count)
    ]


def _generate_request(rng: _RandomDataGenerator, request_id: int) -> dict:
    items = [rng.example() for _ in range(rng.choice([0, 1, 1, 2, 5, 12]))]
    *feature_arrays, prices = (
        [rng.mostly(item[i], [*NON_FINITE_VALUES, 9000.0], 0.04) for item in items]
        for i in range(7)
    )
    feature_arrays = [
        rng.mostly(values, [None, values[1:]], 0.03) for values in feature_arrays
    ]
    return {
        "request_id": request_id,
        "model_key": rng.mostly(
            rng.choice(["0000", "0000", "7", "8"]), EDGE_CASE_MODEL_KEYS, 0.3
        ),
        "requested_at": rng.time(),
        "features": rng.mostly(
            dict(zip(FEATURES, feature_arrays, strict=True)), [None], 0.05
        ),
        "caller_prices": rng.mostly(
            prices, [None, [], prices[:1], [*prices, 1.0]], 0.4
        ),
    }


def _generate_training_row(rng: _RandomDataGenerator, row_id: int) -> dict:
    model_key = rng.mostly(
        rng.choice(["0000", "0000", "7", "8"]), EDGE_CASE_MODEL_KEYS, 0.04
    )
    values = rng.example()
    if model_key == "8":
        values[3] = 0.1
    numeric_fields = zip(
        (*FEATURES, "target_price"),
        (rng.mostly(value, NON_FINITE_VALUES, 0.01) for value in values),
        strict=True,
    )
    split = rng.mostly(rng.choice(["train", "test"]), [None, "Train", "test "], 0.05)
    return {
        "row_id": row_id,
        "model_key": model_key,
        "split_name": split,
        **dict(numeric_fields),
    }


def _generate_csv_line(rng: _RandomDataGenerator, values: list[str]) -> str:
    fields = [
        rng.mostly(
            value,
            [
                *EDGE_CASE_NUMBER_STRINGS,
                f'"{value}"',
                f' " {value} " ',
                f'"{value}',
                '""',
                '"',
                '" "',
            ],
            0.06,
        )
        for value in values
    ]
    return ",".join(
        rng.mostly(
            fields,
            [[], ["  "], fields[:3], [*fields, ""], [*fields, "1"], [""] * len(fields)],
        )
    )


def _numbered(lines_by_file: dict[str, list[str]]) -> list[dict]:
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, 2 if "headless" in name else 1)
    ]


def _generate_training_lines(rng: _RandomDataGenerator) -> list[dict]:
    file_names = [
        "a_all.csv",
        "a_train.csv",
        "a_test.csv",
        "headless_all.csv",
        "b_TRAIN.csv",
        "c_train.csv.bak",
        "xall.csv",
    ]
    lines_by_file = {
        name: [
            _generate_csv_line(rng, [f"{value:.3f}" for value in rng.example()])
            for _ in range(60)
        ]
        for name in file_names
    }
    return _numbered({**lines_by_file, "header only_test.csv": ["\ufeffa,b,c"]})


def _generate_trade_lines(rng: _RandomDataGenerator) -> list[dict]:
    default_headers = list(TRADE_HEADERS.values())
    headers_by_file = {
        "usual.csv": default_headers,
        "shuffled.csv": [
            f' "{name}"' for name in rng.sample(default_headers, len(default_headers))
        ],
        "short.csv": default_headers[:4],
        "twice.csv": ["total_pay", "Total_Pay", *default_headers, "Note"],
        "headless.csv": default_headers,
    }

    def generate_field(header: str) -> str:
        if "Date" in header:
            edge_case_dates = [
                "2025-03-05",
                "2025-02-30",
                "2025-03-05T01:00:00",
                "2025-03-05 24:00:00",
            ]
            return rng.mostly(f"{rng.time():%Y-%m-%d %H:%M:%S}", edge_case_dates, 0.4)
        return rng.choice(
            [
                "12",
                "12.0",
                "1.2e1",
                "-0.0",
                "12.5",
                "0.25",
                "9007199254740993",
                "9223372036854775808",
            ]
        )

    lines_by_file = {
        name: [
            ",".join(headers),
            *(
                _generate_csv_line(rng, [generate_field(header) for header in headers])
                for _ in range(40)
            ),
        ]
        for name, headers in headers_by_file.items()
    }
    return _numbered(
        {
            **lines_by_file,
            "header only.csv": [",".join(default_headers)],
            "headless and blank.csv": [" "],
        }
    )


def _generate_daily_count(rng: _RandomDataGenerator, count_column: str) -> dict:
    count_date = rng.mostly(date(2025, 3, rng.randrange(1, 12)), [None])
    count = rng.mostly(rng.randrange(1, 30), [None, 0, -2], 0.25)
    return {"user_id": rng.randrange(4), "count_date": count_date, count_column: count}
