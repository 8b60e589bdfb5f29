"""A topic archive laid out for lookups of single keys.

Records are sorted by key over all files, in small row groups that carry the range and a Bloom filter of
their keys.  A lookup reads only the row groups that may hold one of its keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POSITION = ["topic", "partition", "offset"]
COLUMNS = [*POSITION, "timestamp", "key", "value"]
ROW_GROUP_BYTES = 8 << 20
KEYS_PER_GROUP = 100_000  # distinct keys a Bloom filter is sized for
LISTED_KEYS = 10  # up to so many keys are pushed down to the files one by one


def write_key_archive(records: DataFrame, path: str, row_group_bytes: int = ROW_GROUP_BYTES) -> None:
    """Write all records with a key, sorted by it.  Ranges are cut by position, too, so a key may hold most records."""
    order = ["key", *POSITION]
    keyed = records.where("key is not null").select(*COLUMNS).repartitionByRange(*order).sortWithinPartitions(*order)
    (
        keyed.write.option("parquet.bloom.filter.enabled#key", "true")
        .option("parquet.bloom.filter.expected.ndv#key", KEYS_PER_GROUP)
        .option("parquet.block.size", row_group_bytes)
        .parquet(path)
    )


def find_records(archive: DataFrame, keys: list[bytes]) -> DataFrame:
    """All records with one of ``keys``, compared byte for byte, each position once.

    A long list is joined instead, with the range of its keys pushed down.
    """
    wanted = sorted(set(keys))
    key = F.col("key")
    if len(wanted) <= LISTED_KEYS:
        condition = F.lit(False)
        for one in wanted:
            condition = condition | (key == F.lit(one))
        found = archive.where(condition)
    else:
        listed = archive.sparkSession.createDataFrame([(k,) for k in wanted], "key binary")
        found = archive.where(key.between(F.lit(wanted[0]), F.lit(wanted[-1]))).join(listed, "key", "left_semi")
    return found.select(*COLUMNS).dropDuplicates(POSITION)
