"""Shards: equal sizes, gapless slots and every source in proportion, on made-up rows."""

import zlib
from collections import Counter

from pricebars.llm.shards import mixed_shards

SCHEMA = "doc_id long, text string, source string, shard string, rank int"


def test_every_shard_has_the_mixture(spark):
    rows = [(i, f"té{i % 50}", "big" if i % 3 else f"s{i % 7}", "x", 1) for i in range(1, 2004)]
    rows += [(None, None, None, None, None), (5, "", None, None, 2), (5, "", None, None, 2)]
    found = mixed_shards(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted((r.doc_id or 0, r.size, r.text_crc32) for r in found) == sorted(
        (i or 0, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    sizes = Counter(r.shard for r in found)
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in found} == {(s, i) for s, n in sizes.items() for i in range(n)}
    source = {i: s for i, _, s, *_ in rows}
    whole = Counter(source.values())
    for shard in range(8):
        own = Counter(source[r.doc_id] for r in found if r.shard == shard)
        assert all(abs(own[s] - n / 8) <= 2 + len(whole) * n / len(rows) for s, n in whole.items())


def test_seed_fixes_the_result_and_few_rows_work(spark):
    rows = spark.createDataFrame([(i, "a", "s", "", 0) for i in range(5)], SCHEMA)
    first = sorted(map(tuple, mixed_shards(rows).collect()))
    assert first == sorted(map(tuple, mixed_shards(rows.repartition(3)).collect()))
    assert len({r[3] for r in first}) == 5
    assert mixed_shards(rows.limit(0)).count() == 0


def test_many_small_sources_spread_over_all_shards(spark):
    rows = [(i, "a", f"only {i}" if i % 3 == 0 else f"big {i % 2}", "", 0) for i in range(6_000)]
    found = mixed_shards(spark.createDataFrame(rows, SCHEMA)).collect()
    small = Counter(r.shard for r in found if r.doc_id % 3 == 0)
    assert all(abs(small[shard] - 250) < 75 for shard in range(8)), small
