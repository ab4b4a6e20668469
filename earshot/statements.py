"""Reference SQL for each query, used to validate results against DuckDB.

Each statement is stored next to its query as ``<query name>.sql`` and refers to the input tables by
name. Shared CTEs, such as training rows and click triples, are defined in ``terms.sql``.
"""

from pathlib import Path

_PACKAGE = Path(__file__).parent
_SHARED_CTES_PATH = _PACKAGE / "plans" / "terms.sql"
# Alternative implementations of another query, which reuse its reference SQL.
_STATEMENT_ALIASES = {
    "approx_top_artists_for_users": "top_artists_for_users",
    "cluster_ctr_columnar": "cluster_ctr",
    "stream_pushed_ctr": "pushed_ctr",
}


def with_shared_ctes(sql: str) -> str:
    """Wrap `sql` in a self-contained statement that defines the shared CTEs."""
    return f"{_SHARED_CTES_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{sql}\n)"


def all_statements() -> dict[str, str]:
    """Return all self-contained reference SQL statements, keyed by query name."""
    paths = (
        path for path in sorted(_PACKAGE.rglob("*.sql")) if path != _SHARED_CTES_PATH
    )
    statements = {
        path.stem: with_shared_ctes(path.read_text(encoding="utf-8")) for path in paths
    }
    return statements | {
        alias: statements[target] for alias, target in _STATEMENT_ALIASES.items()
    }
