"""Small synthetic test tables covering ties, duplicates, nulls, hot keys and edge-case strings."""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from millrace.sources.tables import SUBSCRIBER_CATEGORIES, WEATHER_READINGS

EDGE_CASE_TEXTS = (
    "",
    " ",
    "  padded\t",
    'say "hi"; ok, bye',
    "back\\slash\\",
    "two\nlines\r\nthree\rfour\n\n",
    "Привет 😀😀😀 é e\u0301 \uffff",
    "a - b - c: d",
    "Dr. Who ((([]{})))",
    "([)] 12Mr.X zzzzzzzzzzzz",
    'nul\0 "inside" \u2028 #',
    "one two one three_3 two",
)
NON_FINITE_VALUES = (None, math.nan, math.inf, -math.inf)
START_TIME = datetime(2025, 3, 8, 22, 0)


def user_actions() -> list[tuple]:
    """Generate skewed actions, with about a third of the rows belonging to user 1.

    Timestamps include duplicates and exact boundary values, and span a daylight saving transition.
    """
    rng = random.Random(1)
    texts = ["answer"] * 14 + [
        "start",
        "help",
        "answer ",
        "Question: no",
        "error: oops\nline",
        "error:",
        "",
        "question:",
    ]
    texts += [f"question: {text}" for text in EDGE_CASE_TEXTS]
    rows = []
    for action_id in rng.sample(range(-50, 5000), 700):
        user_id = rng.choice([1] * 12 + [-2, 2**62, *range(3, 25)])
        timestamp = START_TIME + timedelta(
            days=rng.choice([0, 0, 1, 2, 9, 10]),
            minutes=30 * rng.choice([0, 1, 2, 4, 9, 24, 33]),
            microseconds=rng.choice([0, 0, 0, 1, 4_999_999, 5_000_000, 7_250_000]),
        )
        country = rng.choice([None, None, "", " Velmora", "Зарвения", "Quorrin"])
        rows.append(
            (
                action_id,
                user_id,
                None if rng.random() < 0.04 else timestamp,
                rng.choice(texts),
                country,
            )
        )
    return [
        *rows,
        (9001, 99, None, "start", "Nowhere"),
        (9002, 98, START_TIME, "question: alone", None),
    ]


def user_info() -> list[tuple]:
    rng = random.Random(2)
    return [
        (
            user_id,
            rng.choice([None, "", "Ostrevia"]),
            rng.choice([None, "", "EN", "ru"]),
            rng.choice([None, START_TIME]),
        )
        for user_id in (1, -2, 500, *range(3, 18))
    ]


def qa_pairs() -> list[tuple]:
    rng = random.Random(3)
    answers = [*EDGE_CASE_TEXTS, "Long line of verse,\n" * 40]
    return [
        (
            qa_id,
            rng.choice([1, 1, 3, 4, 20, 777]),
            rng.choice(EDGE_CASE_TEXTS),
            answers[qa_id % 13],
            rng.choice([None, START_TIME]),
        )
        for qa_id in range(-25, 35)
    ]


def shop_customers() -> list[dict]:
    rng = random.Random(4)
    birth_dates = ["1980-02-29", "1982-12-31", "1983-01-01", "2017-12-31"] * 3
    return [
        {
            "customer_id": customer_id,
            "first_name": rng.choice(["Ana", "Bo", "", "Ké"] * 3 + [None]),
            "last_name": rng.choice(["Lo", "Mu"] * 5 + [None]),
            "gender": rng.choice(["Female", "Male", "Female", "F", "", None]),
            "dob": rng.choice(
                [
                    *birth_dates,
                    "2018-01-01",
                    "1981-02-29",
                    "1980-2-3",
                    "1980-02-03\n",
                    "",
                    None,
                ]
            ),
            "job_title": rng.choice(
                ["Senior Dev", "Senior", "senior ", "Seniority É", "Cook", None]
            ),
            "job_industry_category": rng.choice(
                ["IT", "IT", "IT ", "Health", "Financial Services", "n/a", "", None]
            ),
            "wealth_segment": rng.choice(
                ["Basic", "Basic", "Comfort", "Premium", "Premium", "basic", None]
            ),
            "postcode": rng.choice(["2000", "20x0", "", None]),
            "state_name": rng.choice(["North", "South", "", None]),
        }
        for customer_id in range(1, 61)
    ]


def shop_transactions() -> list[tuple]:
    rng = random.Random(5)
    valid_dates = [
        "01.04.2017",
        "09.04.2017",
        "10.04.2017",
        "07.07.2017",
        "17.07.2017",
        "01.01.2017",
        "29.02.2016",
        "05.04.2018",
    ]
    invalid_dates = [
        "29.02.2017",
        "1.04.2017",
        "01.04.17",
        " 01.04.2017",
        "01.04.2017\n",
        "2017-04-01",
        "01.01.0000",
        "",
        None,
    ]
    amounts = [
        None,
        *map(
            Decimal,
            (
                "0.00",
                "-5.10",
                "10.00",
                "20.00",
                "120.50",
                "1500.00",
                "1500.01",
                "99999999.99",
            ),
        ),
    ]
    rows = [
        (
            transaction_id,
            rng.choice([None, -1, *range(1, 12)]),
            rng.choice([1] * 25 + [None, 404, *range(2, 50)]),
            rng.choice(valid_dates * 4 + invalid_dates),
            rng.choice(["True", "False"] * 4 + ["true", "", None]),
            rng.choice(["Approved"] * 4 + ["approved", "Cancelled", None]),
            rng.choice(
                [
                    "Korvane Cycles",
                    "Brisko Wheels",
                    'Émile, "Jr"',
                    "zeta",
                    "😀",
                    "\uffff",
                    "",
                    None,
                ]
            ),
            rng.choice(EDGE_CASE_TEXTS),
            rng.choice(["entry", None]),
            rng.choice(["S", "L"]),
            rng.choice(amounts),
            rng.choice(amounts),
        )
        for transaction_id in rng.sample(range(2000), 500)
    ]
    unique_brand_row = (
        3000,
        77,
        55,
        "02.02.2017",
        "True",
        "Approved",
        "Lone",
        None,
        None,
        None,
        None,
        None,
    )
    return [*rows, *rows[:30], *[rows[0]] * 40, unique_brand_row]


def station_weather() -> list[dict]:
    rng = random.Random(6)
    edge_case_readings = [
        "M",
        "m",
        "-",
        "",
        None,
        "T",
        "  T",
        "t ",
        "0",
        "-0.0",
        "1e3",
        "NaN",
        ".5",
        "5.",
        "7\n",
        " +12.25 ",
    ]
    rows = []
    for station, num_days in ((1, 200), (2, 150), (3, 2), (4, 40)):
        for offset in rng.sample(range(210), num_days):
            report = {
                name: (
                    rng.choice(edge_case_readings)
                    if rng.random() < 0.3
                    else str(rng.randint(-9, 90))
                )
                for name in WEATHER_READINGS
            }
            report.update(
                sealevel=rng.choice(["29.91", "M"]),
                cool="M",
                wetbulb=report["dewpoint"],
            )
            report["codesum"] = rng.choice(
                [None, " ", "RA", "FG FG+  FG", "fg RA", "FG- `a.b`"] * 30 + ["RARE"]
            )
            if station == 2:
                report.update(tavg="M", sunrise="-", sunset="-")
            rows.append(
                {
                    "station_nbr": station,
                    "obs_date": date(2011, 12, 20) + timedelta(days=offset),
                    **report,
                }
            )
    return rows


def store_units() -> list[tuple]:
    """Generate sales series that are all zero, sum to zero, are constant, start late or barely fill a window."""
    rng = random.Random(7)

    def make_series(store: int, item: int, offsets, units_fn) -> list[tuple]:
        return [
            (date(2011, 12, 20) + timedelta(days=offset), store, item, units_fn(offset))
            for offset in offsets
        ]

    def sample_units(offset: int) -> int | None:
        return rng.choice([None, 0, 0, 1, 2, 5, 9, -1])

    return [
        *make_series(1, 1, range(2, 200), sample_units),
        *make_series(1, 2, rng.choices(range(2, 200), k=400), sample_units),
        *make_series(1, 3, range(200), lambda offset: 0),
        *make_series(2, 1, range(2, 190), lambda offset: 3),
        *make_series(2, 2, range(10, 150), lambda offset: (-1) ** offset),
        *make_series(3, 4, range(2, 190), lambda offset: 3),
        *make_series(4, 1, range(125, 200), sample_units),
        *make_series(4, 5, (20, 85), lambda offset: 2_000_000_000),
        *make_series(5, 1, range(30, 150), sample_units),
        *make_series(6, 6, [50] * 300, lambda offset: 1),
    ]


def learning_log() -> list[tuple]:
    rng = random.Random(8)
    elapsed_times = [
        *NON_FINITE_VALUES,
        0.0,
        30000.0,
        300000.0,
        17333.334,
        *[15000.0, 18000.0, 21000.0] * 4,
    ]
    events = [
        (
            rng.choice([0, 5, 5, 2**40]),
            rng.choice([7] * 12 + list(range(25))),
            rng.randint(-3, 20),
            rng.choice([0] * 8 + [1, 2]),
            rng.choice([0, 1, 32767]),
            rng.randint(-1, 3),
            rng.choice([0, 1, 1, 1, -1]),
            rng.choice(elapsed_times),
            rng.choice([True, False, None]),
        )
        for _ in range(500)
    ]
    return [
        (row_id, *event)
        for row_id, event in zip(rng.sample(range(10_000), 560), events + events[:60])
    ]


def subscribers() -> list[dict]:
    rng = random.Random(9)
    return [
        {
            "subscriber_id": f"s{i}",
            **{
                name: rng.choice(["Yes", "No", "no", "É"] * 20 + ["", "?", None])
                for name in SUBSCRIBER_CATEGORIES
            },
            "partner": "Yes",
            "tenure": rng.choice([None, *range(12)]),
            "monthly_charges": rng.choice(
                [*NON_FINITE_VALUES, *[-3.0, 0.0, 9.9, 20.0, 49.5, 100.0] * 4]
            ),
            "total_charges": rng.choice(
                [None, " ", "1_0", "1e2", *[" 12.5 ", "-4", "+300.25", "77"] * 5]
            ),
            "churn": rng.choice(["Yes", "No", "No", "yes", None]),
        }
        for i in range(240)
    ]


def wells() -> list[tuple]:
    rng = random.Random(10)

    def sample_measurements() -> list:
        porosity = round(rng.gauss(15, 0.8), 2)
        brittleness = round(rng.gauss(0, 1.2), 2)
        permeability = rng.choice(
            [-1.0, -7.5, -0.99, 400.0, *[0.0, 3.5, 4.25, 5.0] * 30]
        )
        values = [
            porosity,
            permeability,
            rng.gauss(3, 0.5),
            brittleness,
            rng.gauss(1, 0.4),
            rng.gauss(2, 0.3),
        ]
        values.append(round(330 * porosity + 40 * brittleness**2 + rng.gauss(0, 80), 3))
        return [
            rng.choice(NON_FINITE_VALUES) if rng.random() < 0.02 else value
            for value in values
        ]

    rows = [sample_measurements() for _ in range(240)] + [
        [15.5, 4.0, 3.0, 0.25, 1.0, 2.0, 5100.0 + i] for i in range(120)
    ]
    return [
        (well_id, *row)
        for well_id, row in zip([2**62 + 1, *rng.sample(range(-100, 900), 359)], rows)
    ]


def image_files() -> list[tuple]:
    rng = random.Random(11)

    def make_pixels(num_pixels: int, brightness: int) -> list[int]:
        return [200] + [brightness + rng.randint(0, 60) for _ in range(num_pixels - 1)]

    rows = []
    for tile_index in range(150):
        label, brightness = rng.choice(
            [("wildfire", 130), ("forest", 110), ("Water", 100), ("ё", 104)]
        )
        folder = rng.choice(
            [f"train/{label}"] * 5 + [f"test/{label}"] * 2 + [f"valid/{label}", "inbox"]
        )
        rows.append(
            (f"{folder}/tile {tile_index},a.png", 12, 12, make_pixels(144, brightness))
        )
    rows += [
        (
            f"{('train/forest', 'train/Water', 'test/forest')[i % 3]}/copy{i}",
            *rows[0][1:],
        )
        for i in range(70)
    ]
    return [
        *rows,
        ("test/unseen/a.png", 12, 12, make_pixels(144, 10)),
        ("train/stray.png", 12, 12, make_pixels(144, 50)),
        ("train/forest/deep/a.png", 12, 12, make_pixels(144, 50)),
        ("loose.png", 2, 2, [0, 255, 255, 0]),
        ("train/forest/wide.png", 40, 3, make_pixels(120, 80)),
        ("test/wildfire/large.png", 32, 32, make_pixels(1024, 130)),
        ("valid/forest/flat.png", 12, 12, [9] * 144),
        ("train/forest/line.png", 1, 5, [1, 2, 3, 4, 5]),
        ("train/forest/short.png", 12, 12, make_pixels(100, 80)),
        ("train/forest/hole.png", 12, 12, [None, *make_pixels(143, 80)]),
        ("train/forest/huge.png", 2**20, 2**20, []),
        ("inbox/broken.png", None, None, None),
    ]


def embeddings() -> list[tuple]:
    vectors = [
        ([3.0, 4.0], 0),
        ([-3.0, -4.0], 0),
        ([0.0, 0.0], 1),
        ([0.1, 2.5], 1),
        ([1.0, 2.0, 3.0], 1),
        ([1.5, -2.0], None),
        ([0.5, 7.0], None),
        ([], 1),
        (None, 1),
        ([1.0, None], 1),
        ([math.nan, 1.0], 1),
        ([math.inf, 1.0], None),
    ]
    return [(vec_id, *row) for vec_id, row in enumerate(vectors)]


def documents() -> list[dict]:
    texts = [
        None,
        *EDGE_CASE_TEXTS,
        "WIN a Prize now",
        "win_win 100 prize PRIZE",
        "see you at lunch",
        "Привет привет",
    ]
    return [
        {"doc_id": doc_id, "text": texts[doc_id % len(texts)]} for doc_id in range(70)
    ]


def build_tables() -> dict[str, list]:
    return {
        "user_actions": user_actions(),
        "user_info": user_info(),
        "qa_pairs": qa_pairs(),
        "shop_customers": shop_customers(),
        "shop_transactions": shop_transactions(),
        "station_weather": station_weather(),
        "store_stations": [(1, 1), (2, 2), (3, 2), (4, 1), (6, 9), (7, 4)],
        "store_units": store_units(),
        "learning_log": learning_log(),
        "subscribers": subscribers(),
        "wells": wells(),
        "image_files": image_files(),
        "embeddings": embeddings(),
        "documents": documents(),
        "labels": [
            (doc_id, 1, {3: None, 4: 2}.get(doc_id, int(doc_id % 17 in (13, 14))))
            for doc_id in range(2, 75)
        ],
    }
