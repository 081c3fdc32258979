"""A small data folder full of odd rows and corrupted lines, all made up for the tests."""

import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import write_table

NAN, INF = float("nan"), float("inf")
USERS = [-3, 0, *range(1, 130), 5_000_000_001, 2**62]
ITEMS = [-2, 0, *range(1, 70), 6_000_000_000]
HOT_ITEM = 55
VALID_RATING_VALUES = [step / 2 for step in range(1, 11)] + [5.0] * 3
EDGE_CASE_RATING_VALUES = [None, NAN, INF, -INF, 0.0, -1.0, 10.0]

EDGE_CASE_RATING_LINES = [
    *(
        None,
        "",
        " \t\r",
        "1::2",
        "1,2,3,4",
        "user::item::rating::timestamp",
        "1::x::3::4",
    ),
    *(
        "1::2::nan::4",
        "1::2::3,5::4",
        "1::2::1e999",
        "1::2::3d",
        "1::2::0x1p1",
        "1::2::::4",
    ),
    *("1::2::3::", "1::2::3::4.0", "1234567890123456789::2::3", "1:::2::3", "١::2::3"),
    *(
        "1::2::\x0b3",
        " 7 :: 8 ::\t4. :: -3\r",
        "+007::08::.5e1",
        "9::9::4::1::a::b",
        "9::9::0::2",
    ),
]
EDGE_CASE_TITLE_LINES = [
    *(
        None,
        " ",
        "12",
        "m3::Title",
        '1::"Quoted" Tale: Part 2, The (1999)::A|B',
        "2::",
        "3:::x",
    ),
    *(" 4 :: padded \r", "5::Café", "6::Café", "7::First", "7::Second", "900::New"),
]
EDGE_CASE_FEATURE_LINES = [
    *(
        None,
        "\t",
        "x 1:1",
        "1.5 1:1",
        ".0 1:1",
        "1.00 1:1",
        "80 1",
        "80 1:",
        "80 :1",
        "80 1:2:3",
    ),
    *(
        "80 1:nan",
        "80 1:1e999",
        "80 0:1",
        "80 2:1 1:1",
        "80 1:1 1:1",
        "80 2147483648:1",
    ),
    *(
        "80 2:1 1:x",
        "81",
        " 82.0\t1:2001   3:0 \r",
        "83 1:1999 12:4",
        "83 2:1",
        "+84 +1:+2e3",
    ),
]
EDGE_CASE_VECTORS = [
    *(None, [], [None], [(None, 1.0)], [(1, None)], [(1, NAN)], [(1, INF)], [(0, 1.0)]),
    *(
        [(2, 1.0), (1, 1.0)],
        [(2, 1.0), (2, 1.0)],
        [(3, 0.0), (9, 0.0)],
        [(40, 1.0), (4, 1.0)],
    ),
]


def _random_rating(rng: random.Random) -> tuple:
    user = USERS[int(len(USERS) * rng.random() ** 2) - 3]
    item = HOT_ITEM if rng.random() < 0.3 else rng.choice(ITEMS)
    rating = rng.choice(
        EDGE_CASE_RATING_VALUES if rng.random() < 0.08 else VALID_RATING_VALUES
    )
    return (
        user,
        item,
        rating,
        rng.choice([None, -3, 0, 7, 7, *rng.sample(range(1000), 8)]),
    )


def _random_vector(rng: random.Random) -> list[tuple]:
    tags = [
        (dim, round(rng.uniform(-1, 1), 3)) for dim in (4, 6, 7) if rng.random() < 0.6
    ]
    return [
        (1, float(rng.randrange(1950, 2025))),
        (2, round(rng.gauss(100, 20), 1)),
        *tags,
    ]


def _with_line_numbers(lines: list) -> list[tuple]:
    return [(3 * i + 1, line) for i, line in enumerate(lines)][::-1]


def generate_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    ratings = [_random_rating(rng) for _ in range(1100)] + [
        (200, 500, 4.0, 1),
        (201, 1, 0.0, 1),
    ]
    ratings += [(202, item, 3.0, 1) for item in range(1, 7)]
    start = datetime(2025, 1, 1)
    feed = []
    for event_id in range(250):
        user, item, rating, ts = _random_rating(rng)
        offset = rng.randrange(3 * 86_400)
        ts = rng.choice(
            [ts, *(1_735_689_600 + offset - lateness for lateness in (5, 3600, 3601))]
        )
        user, item = rng.choice([user] * 8 + [None, 300]), rng.choice(
            [item] * 9 + [None]
        )
        feed.append(
            (event_id, user, item, rating, ts, start + timedelta(seconds=offset + 0.75))
        )
    request_users = [None, 200, 201, 202, 300, 999, *USERS[:12], *USERS[-12:]]
    valid_ratings = [row for row in ratings if row[2] in VALID_RATING_VALUES]
    rating_lines = [
        "::".join(str(field) for field in row if field is not None)
        for row in valid_ratings
    ]
    vectors = {item: _random_vector(rng) for item in [*ITEMS[:-10], 600, 601]}
    vectors[601] = vectors[600]
    feature_lines = [
        " ".join([str(i), *(f"{n}:{w}" for n, w in v)]) for i, v in vectors.items()
    ]
    user_centers = [
        (cluster, item, rng.randrange(-4, 40) / 16)
        for cluster in (-1, 4, 9, 2**40)
        for item in rng.sample(ITEMS + [700], 12)
    ]
    item_centers = [
        (cluster, dim, round(rng.uniform(-1, 5), 2))
        for cluster in (3, 8, 20)
        for dim in (1, 2, rng.choice([4, 6]), 11)
    ]
    # Add edge-case cluster centers: duplicates, a distant outlier and one at the origin.
    item_centers += [(5, dim, coord) for _, dim, coord in item_centers[:4]] + [
        (30, 1, 99.0)
    ]
    user_centers += [(7, item, coord) for _, item, coord in user_centers[:12]] + [
        (11, 1, 0.0)
    ]
    return {
        "ratings": ratings + ratings[:60],
        "rating_feed": feed + feed[:30],
        "item_titles": [(1, None), (2, ""), (3, " \t"), (5, "Café"), (6, "Café")]
        + [(item, f"Film {item}") for item in [*range(8, 60), 800]],
        "item_features": [*vectors.items(), *enumerate(EDGE_CASE_VECTORS, 61)],
        "rating_lines": _with_line_numbers(rating_lines + EDGE_CASE_RATING_LINES),
        "title_lines": _with_line_numbers(
            [f"{i}::Film {i}::Drama" for i in range(40)] + EDGE_CASE_TITLE_LINES
        ),
        "feature_lines": _with_line_numbers(feature_lines + EDGE_CASE_FEATURE_LINES),
        "rec_requests": [
            (
                i,
                request_users[i % len(request_users)],
                rng.choice([None, HOT_ITEM, 3, 999]),
                start,
            )
            for i in range(120)
        ],
        "test_users": [(1,), (1,), (-3,), (200,), (300,), (999,), (2**62,)],
        "item_centers": item_centers,
        "user_centers": user_centers,
    }


def write(data_dir: Path) -> None:
    for name, rows in generate_tables().items():
        write_table(data_dir / f"{name}.parquet", name, rows)
