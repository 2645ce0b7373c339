"""Test tables sampled from small pools of adversarial values, so ties, gaps and edge cases occur together.

All data is synthetic, including the malformed numbers and dates.
"""

from datetime import UTC, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from adgauge.sources.schemas import RESULT_METRICS, UPLOAD_MEASURES
from tests.rows import make_arrow_table, timestamp_at, day

SELLERS = ["SL_7001", "SL_7001", "SL_7001 ", "sl_7001", "", "SL_7001' OR '1'='1"]
SKUS = [-3, 0, 1, 2, 5, 2**33, 2**53 + 1, 2**53 + 2]
CODES = [
    "007",
    "7",
    "NA",
    "null",
    "",
    " x",
    "x",
    "X",
    "é",
    "é",
    "￮",
    "😀",
    *"abcdefghij",
]
TITLES = [
    "",
    " ",
    'a "b", c',
    "back\\slash\\",
    "one\r\ntwo\n",
    "\r",
    "#tag\t",
    "\\N",
    "Чайник",
    "long " * 2000,
]
DATES = [
    "2026-01-05 10:00",
    "2026-01-06Tnoon",
    "2026-02-30",
    "2026-1-5",
    " 2026-01-05",
    "2026-01-05\n",
    "",
    None,
]
NUMBERS = [
    "0",
    "1",
    "0.25",
    ".5",
    "5.",
    " +12.00005 ",
    "-0.00005",
    "3e2",
    "1.5E-2",
    "40",
    "900",
]
INVALID_NUMBERS = [
    "NaN",
    "inf",
    "1e999",
    "1,5",
    "1d",
    "0x1F",
    "5\n",
    "\t5",
    "٥",
    ".",
    "",
    None,
]
RUN_IDS = [
    "a b",
    "a  b",
    "a/b",
    "..",
    "",
    "local",
    "007",
    "пуск 1",
    "_x",
    *(f"run-{n}" for n in range(25)),
]


def write_edge_case_tables(folder: Path, seed: int = 0) -> None:
    for name, rows in generate_edge_case_rows(Random(seed)).items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")


def generate_edge_case_rows(rng: Random) -> dict[str, list[dict]]:
    def sample(count: int, **choices: list) -> list[dict]:
        return [
            {name: rng.choice(options) for name, options in choices.items()}
            for _ in range(count)
        ]

    days = [
        day(n)
        for n in (-40, -10, 1, 2, 3, 8, 9, 10, 11, 12, 20, 21, 22, 23, 24, 25, 31, 32)
    ]
    timestamps = [
        timestamp_at(n, hour) for n in (1, 22, 25, 26, 33) for hour in (0, 0.5, 23.75)
    ]
    timestamps += [
        timestamp_at(1, 1) + timedelta(microseconds=1),
        timestamp_at(26) - timedelta(microseconds=1),
    ]
    valid_dates = [str(day(n)) for n in range(1, 20)]
    rates = [None, 0, "0.005", 1, 1, 2, "12.345", 40, 150, -2]
    ad_rows = sample(
        700,
        customer_key=SELLERS,
        models_sku=SKUS[1:],
        date_period=days,
        date_load=timestamps,
        expences=[0, 1, 1, 3, -1, "0.04", "2.5", 12],
        revenue=[0, -8, 8, 8, 40, 200, "33.3333"],
    )
    recommendation_keys = rng.sample([(d, sku) for d in days for sku in SKUS], 60)
    return {
        "sales_funnel": sample(
            1100,
            customer_key=SELLERS,
            sku=SKUS,
            date_period=days,
            date_load=timestamps,
            name=TITLES,
            revenue=[0, "10.5", "-10.5", "0.03", 900, 900, "4999.99", 20000, 2**31],
            ordered_units=[-1, 0, 1, 1, 2, 3, 3, 7],
            position_category=[None, 1, 1, "2.005", 50, 50, "99.5", 140, 12000, 0],
            hits_view_search=[0, 1, 40, 700, 1000, 90000],
            hits_tocart=[0, 1, 9, 30, 5000, -2],
            hits_tocart_pdp=[0, 2, 11],
            conv_tocart=rates,
            conv_tocart_pdp=rates,
            conv_tocart_search=rates,
        ),
        "ad_stats": ad_rows + ad_rows[:50],
        "price_history": sample(
            120,
            customer_key=SELLERS,
            product_id=SKUS[:4],
            offer_id=CODES,
            price=[0, 5, 5, -1],
            created_at=timestamps,
        ),
        "unit_costs": sample(
            50,
            customer_key=SELLERS,
            marketplace_product_id=SKUS,
            sku=CODES,
            self_cost=[0, -5, 2, 40, 40, 9000],
            date_load=timestamps,
        ),
        "products": [
            {
                "sku": sku,
                **sample(
                    1,
                    customer_key=SELLERS[:3],
                    offer_id=CODES[:6],
                    type_id=[1, 2, 3, 9],
                )[0],
            }
            for sku in [*SKUS[1:], 77]
        ],
        "categories": [
            {
                "type_id": type_id,
                "category_1_name": category,
                "category_2_name": "Tea",
                "type_name": "",
            }
            for type_id, category in enumerate(["Food", "food ", "Food"], 1)
        ],
        "sellers": [{"customer_key": seller} for seller in ("SL_7001", "", "idle")],
        "recommendations": [
            {
                "id": 3 * n,
                "stats_date": d,
                "sku": sku,
                **sample(1, offer_id=["007", None], optimal_pressure=[0, 13])[0],
            }
            for n, (d, sku) in enumerate(recommendation_keys)
        ],
        "metric_uploads": sample(
            250,
            sku=[None, *SKUS],
            stats_date=DATES + valid_dates,
            **dict.fromkeys(UPLOAD_MEASURES, NUMBERS + INVALID_NUMBERS),
        ),
        "result_uploads": sample(
            110,
            run_id=RUN_IDS,
            sent_at=[timestamp.replace(tzinfo=UTC) for timestamp in timestamps[:3]],
            sku=[None, *SKUS[:4] * 8],
            stats_date=DATES + valid_dates[:9] * 9,
            offer_id=[None, *CODES[:6]],
            **dict.fromkeys(
                RESULT_METRICS,
                NUMBERS * 90 + INVALID_NUMBERS + ["999.9999999995", "1e15"],
            ),
        ),
    }
