"""Ranks, prefixes and shards without a global sort, against brute force."""

import random
from collections import Counter

import pytest

from inkwell.operators import ordering as O


def test_dense_ordinal_with_gaps_and_repeats(spark):
    rng = random.Random(4)
    ids = sorted(rng.sample(range(10**9), 3000))
    rows = ids + rng.choices(ids, k=500) + [ids[7]] * 400  # one id repeated very often
    df = spark.createDataFrame([(i,) for i in rows], "sample_id bigint")
    got = {r["sample_id"]: r["rank"] for r in O.dense_ordinal(df, "sample_id", n_buckets=7).collect()}
    assert got == {i: k for k, i in enumerate(ids)}


def test_assign_batches_last_batch_short(spark):
    df = spark.createDataFrame([(i * 3,) for i in range(1201)], "sample_id bigint")
    rows = O.assign_batches(df, 500, n_buckets=3).collect()
    sizes = {}
    for r in rows:
        sizes[r["batch_no"]] = sizes.get(r["batch_no"], 0) + 1
        assert r["position"] == (r["sample_id"] // 3) % 500
    assert sizes == {0: 500, 1: 500, 2: 201}


def test_nth_smallest_distinct_and_take(spark):
    df = spark.createDataFrame([(i % 50,) for i in range(1000)], "sample_id bigint").repartition(5)
    assert O.nth_smallest_distinct(df, "sample_id", 10) == 9
    assert O.nth_smallest_distinct(df, "sample_id", 500) == 49


def test_take_more_than_available(spark):
    rows = [(i, None if i == 3 else i % 10, 28, 28, [0] * 784, __import__("datetime").datetime(2026, 1, 1, 0, 0, i))
            for i in range(20)]
    rows += [(5, 5, 28, 28, [0] * 784, __import__("datetime").datetime(2026, 1, 2))]
    df = spark.createDataFrame(rows, "sample_id bigint, label int, height int, width int, pixels array<smallint>, received_at timestamp")
    got = O.take_samples(df, 500).collect()
    assert sorted(r["sample_id"] for r in got) == list(range(20))
    got = O.take_samples(df, 7).collect()
    assert sorted(r["sample_id"] for r in got) == list(range(7))


@pytest.mark.parametrize("stride", [1, 12, 7])
def test_shards_are_even_for_any_ids_and_any_partitioning(spark, stride):
    rows = [(i * stride, 28, 28, [0] * 784, i % 10) for i in range(1200)]
    df = spark.createDataFrame(rows, "sample_id long, height int, width int, pixels array<int>, label int")
    bad = df.limit(5).selectExpr("-sample_id - 1 as sample_id", "height", "width", "pixels", "99 as label")
    shards = {r.sample_id: r.shard for r in O.assign_shards(df.union(bad)).collect()}
    assert shards == {r.sample_id: r.shard for r in O.assign_shards(df.union(df).repartition(9), n_buckets=3).collect()}
    assert len(shards) == 1200 and Counter(shards.values()) == dict.fromkeys(range(12), 100)


def test_shard_sizes_with_no_rows(spark):
    empty = spark.createDataFrame([], "shard int")
    rows = O.shard_sizes(empty, 4).collect()
    assert sorted((r["shard"], r["n_rows"], r["total_rows"]) for r in rows) == [(s, 0, 0) for s in range(4)]


def test_positions_in_group_split_a_hot_group(spark):
    import datetime as dt

    rng = random.Random(2)
    base = dt.datetime(2026, 3, 1)
    rows = []
    for i in range(3000):
        src = "hot" if i % 3 else rng.choice(["a", "b", "c b", "C"])  # one sender holds two thirds
        t = base + dt.timedelta(seconds=rng.randint(0, 500))  # many equal arrival times
        rows.append((i, src, t))
    df = spark.createDataFrame(rows, "sample_id bigint, source_id string, received_at timestamp")
    start = spark.createDataFrame([("a", 5), ("hot", 1000)], "source_id string, seen bigint")
    got = {r["sample_id"]: (r["chunk_no"], r["row_in_chunk"]) for r in O.count_windows(df, 100, start=start).collect()}
    seen = {"a": 5, "hot": 1000}
    want = {}
    for sid, src, _ in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        k = seen.get(src, 0)
        want[sid] = (k // 100, k % 100)
        seen[src] = k + 1
    assert got == want
