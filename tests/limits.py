"""Test helpers for lowering size limits and injecting mid-job failures."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from earshot.sources import files

_LIMIT_OVERRIDES = {
    "catalogue.ARTISTS_PER_BLOCK": 7,
    "catalogue.USERS_PER_BLOCK": 40,
    "clicks._NUMBERED_BYTES": 1_000,
    "distributions.SCORES_PER_BLOCK": 25,
    "distributions.SCORES_PER_PIECE": 6,
    "distributions.MERGE_WIDTH": 3,
    "least_squares.MAX_HELD_TERMS": 50,
    "overlap.ARTISTS_PER_BLOCK": 4,
    "overlap.ROWS_PER_GROUP": 100,
    "similarity.LIGHT_DEGREE": 2,
    "sizing.MAX_HASHED_BYTES": 200,
    "sizing.MIN_TASK_BYTES": 100,
    "skew.MAX_COPIES": 3,
    "top_k.MAX_TRIMMED": 5,
}


@contextmanager
def shrunk(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable auto-broadcast joins and lower size limits so test data exceeds them."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with pytest.MonkeyPatch.context() as monkeypatch:
            for name, limit in _LIMIT_OVERRIDES.items():
                monkeypatch.setattr(f"earshot.operators.{name}", limit)
            yield
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def fail_at_commit(monkeypatch, commit_number: int) -> None:
    """Make a job fail after writing the given commit's data but before writing its manifest."""
    fail_before_file(monkeypatch, f"{commit_number:010d}.json")


def fail_before_file(monkeypatch, file_name: str) -> None:
    """Make a job fail just before it creates a text file whose path ends with `file_name`."""
    original_create_text = files.create_text

    def failing_create_text(spark, path, text):
        if path.endswith(file_name):
            raise InterruptedError
        original_create_text(spark, path, text)

    monkeypatch.setattr(files, "create_text", failing_create_text)
