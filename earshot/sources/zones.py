"""Key-sorted Parquet folders with zone maps, so that key lookups read few files and pages.

A zone map stored next to the data records each file's min and max key and is used for file pruning.
Within the remaining files, Parquet's page index skips pages for filters on the key.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.sources import files

ROWS_PER_FILE = 4_000_000
ROWS_PER_PAGE = 2_000
# Subfolders of a sorted folder, holding the data and the zone map.
ROWS, _ZONES = "rows", "zones"


def small_page_options() -> dict[str, int]:
    """Return writer options for small Parquet pages, so key lookups read little extra data."""
    return {"parquet.page.row.count.limit": ROWS_PER_PAGE}


def write_sorted(
    rows: DataFrame, base_path: str, name: str, sort_cols: Sequence[str]
) -> None:
    """Write sorted `rows` and their zone map to the new folder `name` under `base_path`.

    The first of `sort_cols` is the key; the others spread a hot key across tasks and files. Input
    that is already range-partitioned by `sort_cols` is not shuffled again.
    """
    path = files.join_path(base_path, name, ROWS)
    writer = rows.orderBy(*sort_cols).write
    writer.options(maxRecordsPerFile=ROWS_PER_FILE, **small_page_options()).parquet(
        path
    )
    file_col = F.concat(F.lit(f"{name}/{ROWS}/"), "_metadata.file_name").alias("file")
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    zone_map = written_df.groupBy(file_col).agg(
        F.min(sort_cols[0]).alias("low"), F.max(sort_cols[0]).alias("high")
    )
    zone_map.dropna().write.parquet(files.join_path(base_path, name, _ZONES))


def find_files_for_keys(
    keys_df: DataFrame, base_path: str, names: Sequence[str]
) -> list[str]:
    """Return the files in the named sorted folders whose key range contains a key in `keys_df`.

    `keys_df` must have a single column. The zone maps (one row per file) are sent to the executors,
    so the keys are never collected to the driver.
    """
    (key_field,) = keys_df.schema
    schema = "file string, low {0}, high {0}".format(key_field.dataType.simpleString())
    zone_map_paths = (files.join_path(base_path, name, _ZONES) for name in names)
    zone_map = (
        keys_df.sparkSession.read.schema(schema).parquet(*zone_map_paths).toArrow()
    )
    min_keys = zone_map["low"].to_numpy()
    max_keys = zone_map["high"].to_numpy()

    def find_matching_zones(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        has_match = np.zeros(len(min_keys), bool)
        for batch in batches:
            sorted_keys = batch.column(0).sort().to_numpy(zero_copy_only=False)
            has_match |= np.searchsorted(sorted_keys, min_keys) < np.searchsorted(
                sorted_keys, max_keys, "right"
            )
        yield pa.record_batch({"zone": np.flatnonzero(has_match)})

    zone_indices = (
        keys_df.dropna()
        .mapInArrow(find_matching_zones, "zone long")
        .distinct()
        .toArrow()["zone"]
    )
    return sorted(
        files.join_path(base_path, file)
        for file in zone_map["file"].take(zone_indices).to_pylist()
    )
