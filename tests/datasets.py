"""Small test datasets. All data, including the malformed lines, is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_ID = pa.int64()
_VECTOR = pa.list_(pa.float32())
SCHEMAS = {
    "activity": {
        "user_key": _TEXT,
        "played_at": _TEXT,
        "song_id": _TEXT,
        "play_date": _TEXT,
    },
    "song_artist": {"song_id": _TEXT, "artist_id": _ID},
    "notification_clicks": {
        "notification_id": _ID,
        "user_key": _TEXT,
        "click_date": _TEXT,
    },
    "notification_artist": {"notification_id": _ID, "artist_id": _ID},
    "notification_sends": {"notification_id": _ID, "user_key": _TEXT, "sent_at": _TEXT},
    "model_users": {"user_id": _ID, "user_key": _TEXT},
    "user_factors": {"user_id": _ID, "features": _VECTOR},
    "artist_factors": {"artist_id": _ID, "features": _VECTOR},
    "delivery_lines": {
        "folder": _TEXT,
        "file_name": _TEXT,
        "line_no": _ID,
        "line_text": _TEXT,
    },
}

# Small enough to verify by hand. Covers a repeated play, an unknown song, a missing timestamp, a
# two-artist song, an invalid artist ID, a repeated click, two click-only users and an unplayed artist.
SMALL_DATASET = {
    "activity": [
        "u1,1533115844,s1,20180801",
        "u1,1533115900,s1,20180801",
        "u1,1533116000,s2,20180801",
        "u1,1533202244,s3,20180802",
        "u2,1533115950,s1,20180801",
        "u2,1533202300,s3,20180802",
        "u2,1533202400,s9,20180802",
        "u3,1533116100,s2,20180801",
        "u3,,s3,20180802",
        "u4,1533116200,s4,20180801",
    ],
    "newmetadata": ["s1,10", "s2,20", "s2,21", "s3,30", "s4,abc"],
    "notification_clicks": [
        "100,u3,20180826",
        "100,u3,20180827",
        "100,u5,20180826",
        "101,u3,20180826",
        "101,u1,20180826",
        "102,u3,20180826",
        "102,u5,20180826",
        "102,u1,20180826",
        "102,u6,20180826",
        "103,u5,20180826",
    ],
    "notification_actor": ["100,10", "101,10", "102,20", "102,21", "103,99"],
}

EDGE_CASE_KEYS = [
    *(
        "",
        " ",
        "key",
        "Key",
        "key ",
        " key",
        "a,b",
        'say "hi"',
        '"',
        "back\\",
        "#hash",
        "null",
    ),
    *("gäst", "gäst", "ｕser", "\U0001f3a7", "two\nlines", "tab\t", "k" * 1600),
]
_BAD_TIMES = [
    "0",
    "-1",
    "n/a",
    "1.7093E9",
    "1709251200000",
    "4102444800",
    "1709251200\n",
    "",
]
_BAD_DATES = [
    "2024-03-05",
    "20240230",
    "19700101",
    "unknown",
    "00000101",
    "15821010",
    "2024031",
]
_BAD_IDS = ["007", " 7 ", "+7", "-7", "1.5", "3000000000", "-2147483648", "१२", "null"]
_MARCH_START_EPOCH = 1_709_251_200


def table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from `rows` using the schema of table `name`."""
    schema = pa.schema(SCHEMAS[name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table to `folder` as Parquet. Omitted tables are written with no rows."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(table(name, tables.get(name, [])), folder / f"{name}.parquet")
    return str(folder)


def write_csv_folders(
    folder: Path, lines_by_feed: dict[str, list[str]], name: str = "part.csv"
) -> str:
    """Write one CSV file per feed, each in its own subdirectory of `folder`."""
    for feed, lines in lines_by_feed.items():
        (folder / feed).mkdir(parents=True, exist_ok=True)
        (folder / feed / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate skewed random tables.

    One hot user, song and notification each account for a third of the rows in an event log.
    """
    rng = random.Random(seed)
    users = [*EDGE_CASE_KEYS, *(f"user-{i}" for i in range(110))]
    songs = ["", "s,1", " s2", "S3", *(f"s{i}" for i in range(60))]
    artists = [-(2**62), -7, 0, 2**31, 2**53 + 1, 2**63 - 1, *range(1, 30)]
    notifications = [-1, 0, 2**40, *range(1, 20)]

    def skewed_choice(values: list):
        return values[-1] if rng.random() < 1 / 3 else rng.choice(values)

    def add_nulls_and_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = [
            tuple(None if rng.random() < 0.03 else value for value in row)
            for row in rows
        ]
        return rng.sample(
            rows + rng.choices(rows, k=len(rows) // 8), len(rows) + len(rows) // 8
        )

    def random_timestamp() -> str:
        valid_timestamp = str(
            _MARCH_START_EPOCH + rng.randrange(28 * 24) * 3600 - rng.randrange(2)
        )
        return rng.choice(_BAD_TIMES) if rng.random() < 0.05 else valid_timestamp

    def random_date() -> str:
        valid_date = f"202403{rng.randint(1, 28):02d}"
        return rng.choice(_BAD_DATES) if rng.random() < 0.05 else valid_date

    def random_vector() -> list[float]:
        random_value = rng.random()
        if random_value < 0.2:
            return [0.0] * 5 if random_value < 0.06 else [0.5, -0.25, 0.0, 1.0, 0.125]
        return [rng.gauss(0, 0.5) for _ in range(5)]

    activity = add_nulls_and_duplicates(
        [
            (
                skewed_choice(users[:100]),
                random_timestamp(),
                skewed_choice(songs),
                random_date(),
            )
            for _ in range(1500)
        ]
    )
    song_artists = add_nulls_and_duplicates(
        [(rng.choice(songs[6:]), rng.choice(artists[:28])) for _ in range(70)]
    )
    song_artists += [
        (songs[-1], 1),
        (songs[-1], 2),
        ("", 3),
        ("s,1", 2**31),
        ("s0", None),
    ]
    clicks = add_nulls_and_duplicates(
        [
            (skewed_choice(notifications), skewed_choice(users), random_date())
            for _ in range(500)
        ]
    )
    notification_artists = add_nulls_and_duplicates(
        [(rng.choice(notifications[:-3]), rng.choice(artists)) for _ in range(24)]
    )
    notification_artists += [
        (19, 1),
        (19, 2**31),
        (19, 777),
        (18, 555),
        (18, 556),
        (None, 29),
        (99, 1),
    ]
    # Add artists with identical song sets, and artists that are only connected transitively.
    song_artists += [
        (song, artist) for song in ("s7", "s8") for artist in (554, 555, 556)
    ]
    song_artists += [(f"chain{i}", 600 + i) for i in range(9)]
    activity += [
        (users[i + j], "0", f"chain{i}", "x") for i in range(9) for j in range(3)
    ]
    user_ids = rng.sample([-5, 2**31, 2**53 + 1, *range(0, 400, 3)], 110)
    return {
        "activity": activity,
        "song_artist": song_artists,
        "notification_clicks": clicks,
        "notification_artist": notification_artists,
        "model_users": list(zip(user_ids[:104], rng.sample(users, 104))),
        "user_factors": [(user_id, random_vector()) for user_id in user_ids[6:]],
        "artist_factors": [
            (artist, random_vector()) for artist in [*artists[:-10], 29, 555, 556, 900]
        ],
        "delivery_lines": _generate_edge_case_delivery(rng, users, songs),
        "notification_sends": add_nulls_and_duplicates(
            [
                (
                    skewed_choice(notifications[1:]),
                    skewed_choice(users[3:]),
                    random_timestamp(),
                )
                for _ in range(1200)
            ]
        ),
    }


def _generate_edge_case_delivery(
    rng: random.Random, users: list[str], songs: list[str]
) -> list[tuple]:
    users = [key for key in users if "\n" not in key and '"' not in key]

    def random_id(max_id: int) -> str:
        return (
            rng.choice(_BAD_IDS) if rng.random() < 0.15 else str(rng.randint(1, max_id))
        )

    def make_csv_line(*fields: str) -> str:
        fields = ["" if rng.random() < 0.03 else field for field in fields]
        fields = [f'"{f}"' if "," in f or rng.random() < 0.1 else f for f in fields]
        line = ",".join(fields)
        malformed_lines = [
            "",
            "  ",
            "\t",
            ",,,",
            fields[0],
            f"{line},",
            f"{line},retry",
            f"{line}," * 40,
        ]
        return rng.choice(malformed_lines) if rng.random() < 0.12 else line

    line_factories = {
        "activity": lambda: make_csv_line(
            rng.choice(users),
            rng.choice(["1711700000"] * 9 + _BAD_TIMES[:5]),
            rng.choice(songs),
            rng.choice(["20240329", "20240330"] * 9 + _BAD_DATES),
        ),
        "newmetadata": lambda: make_csv_line(
            rng.choice(songs[:30] + ["new"]), random_id(12)
        ),
        "notification_clicks": lambda: make_csv_line(
            random_id(24), rng.choice(users), "20240329"
        ),
        "notification_actor": lambda: make_csv_line(random_id(24), random_id(12)),
        "stray": lambda: make_csv_line("a", "b"),
    }
    lines_per_file = {"activity": 120, "newmetadata": 25, "notification_clicks": 80}
    return [
        (folder, name, line_index + 1, make_line())
        for folder, make_line in line_factories.items()
        for name in ("batch-0.csv", "batch-1.csv")
        for line_index in range(lines_per_file.get(folder, 15))
    ]
