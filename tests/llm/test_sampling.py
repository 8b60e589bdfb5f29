"""The bounded choice of rows against an ordering of all of them."""

import pytest
import xxhash

from streamrelay.llm.sampling import smallest_hashes


@pytest.mark.parametrize(("rows", "limit"), [(0, 10), (7, 10), (3000, 1), (3000, 250), (3000, 3000)])
def test_same_rows_as_ordering_all(spark, rows, limit):
    def signed(i):
        code = xxhash.xxh64_intdigest(i.to_bytes(8, "little"), 42)
        return code - (code >> 63 << 64)

    got = smallest_hashes(spark.range(rows), "id", limit)
    assert {r.id for r in got.collect()} == set(sorted(range(rows), key=signed)[:limit])
