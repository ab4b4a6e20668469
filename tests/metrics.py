"""Helpers for reading scan and shuffle metrics from a query's executed physical plan."""

from collections.abc import Iterator

from pyspark.sql import DataFrame


class QueryRun:
    """Collect a DataFrame into `rows` and expose the metrics of its executed plan."""

    def __init__(self, df: DataFrame):
        self.rows = [tuple(row) for row in df.collect()]
        self._paths = list(_paths(df._jdf.queryExecution().executedPlan()))

    def rows_read(self, folder: str) -> int:
        """Count the rows output by Parquet scans whose root path contains `folder`."""
        return sum(
            _get_metric(path[0], "numOutputRows") for path in self._scans(folder)
        )

    def rows_shuffled(self, folder: str) -> int:
        """Count the rows written by the first shuffle downstream of each scan of `folder`."""
        first_exchanges = (
            _find_first_node(path, "Exchange") for path in self._scans(folder)
        )
        return sum(
            _get_metric(node, "shuffleRecordsWritten")
            for node in first_exchanges
            if node
        )

    def times_shuffled(self, folder: str, least_rows: int) -> int:
        """Count the shuffles downstream of `folder` scans that wrote at least `least_rows` rows."""
        nodes = {
            node.id(): node for path in self._scans(folder) for node in path
        }.values()
        shuffles = (node for node in nodes if node.nodeName() == "Exchange")
        return sum(
            _get_metric(node, "shuffleRecordsWritten") >= least_rows
            for node in shuffles
        )

    def bytes_shuffled(self) -> int:
        """Return the total uncompressed size of all shuffled rows, in bytes."""
        nodes = {node.id(): node for path in self._paths for node in path}.values()
        return sum(
            _get_metric(node, "dataSize")
            for node in nodes
            if node.nodeName() == "Exchange"
        )

    def stays_in_place(self, folder: str, until: str = "Join") -> bool:
        """Check that `folder` is scanned and reaches a node matching `until` without an exchange."""
        nodes = [
            _find_first_node(path, "Exchange", until) for path in self._scans(folder)
        ]
        return bool(nodes) and all(node and until in node.nodeName() for node in nodes)

    def steps(self) -> set[str]:
        """Return the names of all nodes in the plan."""
        return {node.nodeName() for path in self._paths for node in path}

    def _scans(self, folder: str) -> list[list]:
        scans = (
            path
            for path in self._paths
            if path[0].nodeName().startswith("Scan parquet")
        )
        return [
            p
            for p in scans
            if folder in p[0].relation().location().rootPaths().toString()
        ]


def get_hash_shuffle_schemas(df: DataFrame) -> list[dict[str, str]]:
    """Return the column names and types of each hash-partitioned shuffle in the plan of `df`."""
    paths = _paths(df._jdf.queryExecution().executedPlan())
    return [
        {
            field.name(): field.dataType().simpleString()
            for field in node.schema().fields()
        }
        for node in {node.id(): node for path in paths for node in path}.values()
        if node.nodeName() == "Exchange"
        and node.outputPartitioning().toString().startswith("hash")
    ]


def _paths(node) -> Iterator[list]:
    """Yield the list of plan nodes from each leaf up to `node`."""
    if node.nodeName() == "AdaptiveSparkPlan":
        children = [node.executedPlan()]
    elif node.nodeName().endswith("QueryStage"):
        children = [node.plan()]
    else:
        children = [node.children().apply(i) for i in range(node.children().size())]
    if not children:
        yield [node]
    for child in children:
        yield from ([*path, node] for path in _paths(child))


def _find_first_node(path: list, *names: str):
    return next(
        (node for node in path if any(name in node.nodeName() for name in names)), None
    )


def _get_metric(node, name: str) -> int:
    return node.metrics().apply(name).value()
