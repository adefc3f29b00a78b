"""A small test dataset of edge cases.

All names, URLs and malformed lines are synthetic. Ratings are skewed, with one account holding a
third of them. Ids can be negative or exceed 32 bits, and most columns contain nulls and duplicates.
"""

from __future__ import annotations

import itertools
import math
import random
from collections.abc import Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tastemill.queries.profiles import EXAMPLE_PROFILE_URL
from tastemill.sources.datasets import DATASETS, dataset_path

_ODD_NAMES = ["twin", "twin", "Twin", " twin", "null", "NA", "007", "é", "é", "", None]
_NAMES = ["bot", *_ODD_NAMES, *[f"user{i}" for i in range(48)]]
_USER_IDS = [3, -7, 0, 2**40, 2**62, 9, 10, *range(100, 138)]
_TITLES = [-3, 0, 9, 10, 2**33, 2**33 + 1, *range(20, 90, 2)]
_ODD_SCORES = [
    7.9,
    -0.5,
    -3.7,
    0.0,
    11.0,
    2.0**31,
    -(2.0**31) - 1,
    math.nan,
    math.inf,
    None,
]
_STATUSES = [
    *["completed"] * 15,
    "plan_to_watch",
    "plan_to_watch",
    "Completed",
    "",
    None,
]
_GENRES = [
    "A, B",
    "B",
    "A,B",
    "B, B",
    "C, ",
    "a,  B",
    "NONE",
    "\U0001f600, Ａ",
    "",
    None,
]
_DATES = ["2024-03-01 10:00:00", "2023-12-31 23:59:59", "Now", "01/02/2024", "", None]

_SHARD_FILES = {
    "user_anime_1.csv": [
        "user_id\tanime_id\tscore\tstatus",
        "twin\t9\t7.0\tcompleted",
        "twin\t9\t7.0\tcompleted",
        "user_id\tanime_id\tscore\tstatus",
        "",
        " \t ",
        "null\t-3\t-7.9\tcompleted\tsurplus",
        "007\t10\t8\tcompleted\t",
        "bot\t10",
        "bot\t1234567890123456789\t8\tcompleted",
        "bot\t 10\t8\tcompleted",
        "bot\t10\t1e1\tcompleted",
        "\t10\t8\tcompleted",
        'stranger\t"10"\t""\tcompleted',
    ],
    "user_anime_2.tsv": [
        'status\treview\t"score"\tanime_id\tuser_id',
        'completed\t"a\t""quoted"" tab"\t9\t8589934592\tstranger',
        f'completed\t"{"long, " * 5000}"\t3\t0\tuser1',
        "dropped\tback\\\t3\t0\tuser1",
    ],
    "user_anime_3.csv": ["user_id\tanime_id\tscore", "bot\t9\t5"],
    "user_anime_4.csv": ["score\tstatus\tuser_id\tanime_id"],
    "USER_ANIME_5.csv": ["user_id\tanime_id\tscore\tstatus", "bot\t9\t5\tcompleted"],
}
_USER_FILE = [
    "user_url\tuser_id",
    "u\ttwin",
    " ",
    '"a\tb"\t"twin"\tsurplus',
    "short",
    "\t007",
]
_CATALOG_FILE = [
    "title\tanime_id\tmain_pic\tanime_url",
    '"a\t""b"""\t9',
    "",
    "x\tnine\t\t\t",
]
_EXPORT_FILES = {
    "title_list_1.csv": [
        "anime_id,title,type,episodes,airing,genre,score",
        *[f'{anime_id},"A, ""B""",TV,12,True,"A, B, ",7.5' for anime_id in range(12)],
        "20,null,NA,x,true,,7.",
        "21,short",
        "22,long,TV,1,False,A,7,",
        "\t",
        ",,,,,,",
    ],
    "title_list_2.csv": ["genre,anime_id,airing", '"A,B",1,FALSE', " C,-2,False"],
    "title_list_cleaned.csv": ["genre", "D"],
    "title_list_3.CSV": ["genre", "E"],
    "members_Cleaned.csv": ["id,blank,huge", "1,,1234567890123456789", ",,2"],
    "only_header.csv": ["a,b"],
    "filtered_cleaned.csv": ["a"],
    "lists_filtered.csv": ["a", "1"],
}


def build_odd_tables() -> dict[str, list[tuple]]:
    """Generate deterministic edge-case rows for every input table."""
    rng = random.Random(5)
    choice = rng.choice

    def sample_skewed_user(users: list) -> object:
        return users[0] if rng.random() < 1 / 3 else choice(users)

    def sample_fetch_time() -> datetime | None:
        return choice(
            [
                None,
                *[datetime(2024, 3, 9, 23) + timedelta(hours=9 * n) for n in range(6)],
            ]
        )

    def make_rating_row() -> tuple:
        score = choice(_ODD_SCORES) if rng.random() < 0.1 else float(rng.randint(1, 10))
        username = sample_skewed_user([*_NAMES, "stranger"])
        anime_id = choice([*_TITLES, 999, None])
        review = choice([None, "", 'a\t"b"\nc'])
        return (
            username,
            anime_id,
            score,
            choice(_STATUSES),
            review,
            sample_fetch_time(),
            f"s{rng.randrange(4)}",
        )

    def make_profile_row(index: int, username: str | None) -> tuple:
        url = choice(
            [f"https://ratings.example/{index}"] * 9 + [EXAMPLE_PROFILE_URL, "", None]
        )
        counts = (
            choice([-1, 3, None]),
            choice([0, 40, -(2**31), None]),
            choice([5, 80, 2**31, None]),
        )
        means = choice([0.1, 2.5, math.inf, None]), choice(
            [rng.random(), math.nan, None]
        )
        joined_on = choice([date(2020, 2, 29), None])
        clubs = choice(["", "1|2"])
        account_fields = None, choice([True, False, None]), joined_on, clubs
        return (
            7 * index - 20,
            username,
            url,
            choice(_DATES),
            *counts,
            *means,
            *account_fields,
        )

    def make_line_rows(files: Mapping[str, list[str]]) -> list[tuple]:
        return [
            (file_name, line_no, line)
            for first_line_no, (file_name, lines) in enumerate(files.items(), start=-1)
            for line_no, line in zip(itertools.count(first_line_no, 3), lines)
        ]

    stored_ratings = [
        (
            sample_skewed_user([*_USER_IDS[:-3], None]),
            choice(_TITLES),
            rng.randint(0, 11),
        )
        for _ in range(900)
    ]
    # A user with one rating, one whose rows are all held out, and one who has rated everything.
    stored_ratings += [(_USER_IDS[-2], 2**50, 0), *[(_USER_IDS[-3], 9, 8)] * 5]
    stored_ratings += [(555, anime_id, 6) for anime_id in [*_TITLES, 2**50]]
    anime_names = ["Ko", " Ko\t", 'a "b" \\', "\U0001f600", "Ａ", "", None]
    tables = {
        "rating_dump": [make_rating_row() for _ in range(1500)]
        + [(*[None] * 6, "unusable")],
        "user_dump": [
            make_profile_row(index, username)
            for index, username in enumerate(reversed(_NAMES))
        ],
        "anime_dump": [
            (
                anime_id,
                choice(["u", "", None]),
                choice(anime_names),
                None,
                "TV",
                1,
                "two\nlines",
            )
            for anime_id in [*_TITLES[2:], 9, 9, 777, None]
        ],
        "anime_genres": [
            (anime_id, None, choice(_GENRES))
            for anime_id in [*_TITLES[1:], 9, 9, 777, None]
        ],
        "stored_users": [
            (user_id, username, choice(["old", EXAMPLE_PROFILE_URL, "", None]))
            for user_id, username in zip(
                _USER_IDS, [*_NAMES[: len(_USER_IDS) - 1], "gone"]
            )
        ],
        "stored_ratings": stored_ratings,
        "shard_lines": make_line_rows(_SHARD_FILES),
        "export_lines": make_line_rows(_EXPORT_FILES),
        "user_lines": make_line_rows({"user.csv": _USER_FILE}),
        "anime_lines": make_line_rows({"anime.csv": _CATALOG_FILE}),
        "lineitem": [
            (
                order_key,
                None if n == 3 else part_key,
                {4: None, 5: math.nan}.get(n, n / 2),
            )
            for order_key, part_key, n in stored_ratings
        ],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def write_table(path: str | Path, name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the named dataset's schema."""
    schema = to_arrow_schema(DATASETS[name])
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_data_folder(data_dir: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write every dataset to `data_dir`. Datasets missing from `tables` are written empty."""
    for name in DATASETS:
        write_table(dataset_path(str(data_dir), name), name, tables.get(name, []))
    return str(data_dir)
