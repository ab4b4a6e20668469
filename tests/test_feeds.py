"""Tests for parsing raw feed lines. All malformed lines and values here are synthetic."""

import csv
import io
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from earshot.functions.fields import parse_day, parse_epoch_seconds, parse_id
from earshot.sources import feeds
from earshot.sources.delivery import read_delivery
from earshot.sources.outputs import write_csv
from tests.compare import assert_same_rows, rows
from tests.datasets import EDGE_CASE_KEYS, write_csv_folders

ID_PARSING_CASES = {
    "007": 7,
    " +7 ": 7,
    "-2147483648": -(2**31),
    "2147483647": 2**31 - 1,
    "0" * 40 + "1": 1,
    **dict.fromkeys(["2147483648", "1.5", "1.0", "1e3", "१२", "null", "", "-"]),
    **dict.fromkeys(["+ 7", "\t7", "7\n"]),
}
DATE_PARSING_CASES = {
    "20240229": date(2024, 2, 29),
    "00010101": date(1, 1, 1),
    "15821010": date(1582, 10, 10),
    **dict.fromkeys(
        ["20230229", "20241301", "00000101", "2024-03-05", "2024031", " 20240301"]
    ),
}
EPOCH_SECONDS_PARSING_CASES = {
    "0": 0,
    "0000000001": 1,
    "4102444800": 4102444800,
    **dict.fromkeys(
        ["-1", "+1", "1709251200000", "1.7093E9", "n/a", "12\n", "12 ", ""]
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("parse", "cases"),
    [
        (parse_id, ID_PARSING_CASES),
        (parse_day, DATE_PARSING_CASES),
        (parse_epoch_seconds, EPOCH_SECONDS_PARSING_CASES),
    ],
)
def test_malformed_values_parse_to_null(spark, parse, cases, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    df = session.createDataFrame([(text,) for text in cases], "text string")
    assert dict(rows(df.select("text", parse(F.col("text"))))) == cases


def test_parse_lines_handles_csv_writer_output(spark):
    rng = random.Random(1)
    records = [
        [
            "".join(rng.choices('ab ,"\\;é', k=rng.randrange(4)))
            for _ in range(rng.randint(2, 6))
        ]
        for _ in range(2000)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines_df = spark.createDataFrame(
        [(x,) for x in buffer.getvalue().splitlines()], "line_text string"
    )
    expected = [
        [field or None for field in (record + ["", ""])[:4]] for record in records
    ]
    assert_same_rows(feeds.parse_lines(lines_df, feeds.ACTIVITY), expected)


def test_read_tolerates_malformed_lines(spark, tmp_path):
    lines = [
        "",
        "   ",
        "\t",
        ",,,",
        "a;b;c;d",
        '"open,1,s,d',
        "#a,1,s,d",
        "x," * 100_000,
    ]
    write_csv_folders(tmp_path, {"activity": lines})
    assert_same_rows(
        feeds.read_activity(spark, tmp_path / "activity"),
        [
            ("\t", None, None, None),
            (None, None, None, None),
            ("a;b;c;d", None, None, None),
            ('"open', "1", "s", "d"),
            ("#a", "1", "s", "d"),
            ("x", "x", "x", "x"),
        ],
    )


def test_reads_single_file_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "credits.csv").write_bytes(b"s1,10\r\ns2,abc\r\n")
    credits = feeds.read_song_artist(spark, tmp_path / "credits.csv")
    assert rows(credits) == [("s1", 10), ("s2", None)]


def test_notification_ids_can_be_read_as_strings(spark, tmp_path):
    write_csv_folders(tmp_path, {"clicks": ["007,u,20240301"], "links": ["007,08"]})
    clicks_dir = tmp_path / "clicks"
    links_dir = tmp_path / "links"
    assert rows(feeds.read_notification_clicks(spark, clicks_dir)) == [
        (7, "u", "20240301")
    ]
    assert rows(feeds.read_notification_clicks(spark, clicks_dir, True)) == [
        ("007", "u", "20240301")
    ]
    assert rows(feeds.read_notification_artist(spark, links_dir, True)) == [("007", 8)]


def test_line_numbers_are_sequential_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "200")
    lines_by_folder = {
        "activity": [f"line {i}" for i in range(150)],
        "stray": ["", "only"],
    }
    write_csv_folders(tmp_path, lines_by_folder, name="day 1+2.csv")
    expected = [
        (folder, "day 1+2.csv", line_number, line)
        for folder, lines in lines_by_folder.items()
        for line_number, line in enumerate(lines, 1)
    ]
    assert_same_rows(read_delivery(session, tmp_path), expected)


def test_write_csv_round_trips_edge_case_keys(spark, tmp_path):
    keys = [
        (i, key) for i, key in enumerate([*EDGE_CASE_KEYS, "cr\r\nlf", "\\N", "﻿mark"])
    ]
    df = spark.createDataFrame(keys, "id bigint, key string not null")
    assert_same_rows(write_csv(df, tmp_path / "keys"), keys)
