"""Fixtures that expose the sample corpus as DuckDB views and as plain Python values."""

import duckdb
import pytest


@pytest.fixture(scope="session")
def database(sample) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in ("documents", "embeddings", "labels", "benchmark"):
        connection.read_parquet(f"{sample}/{name}.parquet").create_view(name)
    return connection


@pytest.fixture(scope="session")
def sample_texts(database) -> dict[int, str]:
    return dict(
        database.sql("SELECT doc_id, text FROM documents ORDER BY doc_id").fetchall()
    )
