"""Range operators against brute-force statements over small generated block sets."""

from __future__ import annotations

import datetime as dt
import ipaddress
import random
import time

import pytest
from pyspark.sql import functions as F

from geoweft.operators.ranges import build_block_index, cidr_cover, complement_ranges, containing_ranges, materialize, maximal_runs

D = dt.date(2026, 12, 1)
SCHEMA = "ord bigint, snapshot_date date, network string, geoname_id bigint, latitude double, longitude double, accuracy_radius int"


def random_blocks(seed: int, n: int = 60):
    """Nested, duplicated and coarse blocks, some malformed (generated for the test)."""
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        kind = rnd.random()
        if kind < 0.1:
            length = rnd.choice([0, 1, 4, 7, 8, 12, 15, 16])
            base = rnd.randrange(0, 2**32)
        elif kind < 0.2 and out:
            _o, net, *_ = rnd.choice(out)
            out.append((i, net, rnd.choice([None, 0, 5, 6]), None, None, None))
            continue
        else:
            length = rnd.randint(17, 32)
            base = rnd.choice([0x0A000000, 0x0A00FF00, 0xC0A80000, 0xFFFFFF00, 0x0AFFFF00]) + rnd.randrange(0, 2**16)
            base %= 2**32
        net = f"{ipaddress.IPv4Address(base)}/{length}"
        if rnd.random() < 0.05:
            net = " " + net
        out.append((i, net, rnd.choice([None, 0, 1, 2, 3]), 1.0, 2.0, 10))
    rnd.shuffle(out)
    return [(o, D, net, g, la, lo, acc) for o, net, g, la, lo, acc in out]


def parsed(rows):
    res = []
    for o, _d, net, g, *_ in rows:
        try:
            if net != net.strip():
                continue
            addr, _, length = net.partition("/")
            if length and (length.startswith("0") and length != "0"):
                continue
            n = ipaddress.IPv4Network(f"{addr}/{length or 32}", strict=False)
        except ValueError:
            continue
        res.append((int(n.network_address), int(n.broadcast_address), o, g))
    return res


def brute_runs(rows):
    blocks = parsed(rows)
    pts = sorted({b[0] for b in blocks} | {b[1] + 1 for b in blocks})
    runs = []
    for p, q in zip(pts, pts[1:]):
        owners = [b[2] for b in blocks if b[0] <= p <= b[1]]
        if not owners:
            continue
        w = min(owners)
        if runs and runs[-1][1] + 1 == p and runs[-1][2] == w:
            runs[-1][1] = q - 1
        else:
            runs.append([p, q - 1, w])
    return [tuple(r) for r in runs]


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_index_is_first_block_runs(spark, seed):
    rows = random_blocks(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r.range_lo, r.range_hi, r.w.ord) for r in build_block_index(df).collect())
    assert got == brute_runs(rows)


def test_index_is_partitioning_independent(spark):
    rows = random_blocks(9)
    df = spark.createDataFrame(rows, SCHEMA)
    a = sorted(tuple(r) for r in build_block_index(df.repartition(1)).select("range_lo", "range_hi").collect())
    b = sorted(tuple(r) for r in build_block_index(df.repartition(7)).select("range_lo", "range_hi").collect())
    assert a == b


def test_maximal_runs_cross_bucket_edges(spark):
    # Adjacent ranges across /16 and /8 edges with equal and different keys.
    rows = [(0, 65535, "a"), (65536, 131071, "a"), (131072, 131072, "b"), (131073, 2**24 - 1, "b"), (2**24, 2**25, "b"),
            (2**25 + 5, 2**25 + 9, "b"), (2**32 - 10, 2**32 - 1, None), (2**32 - 20, 2**32 - 11, None)]
    df = spark.createDataFrame(rows, "range_lo bigint, range_hi bigint, k string")
    got = sorted({(r.run_lo, r.run_hi) for r in maximal_runs(df, ["k"]).collect()})
    assert got == [(0, 131071), (131072, 2**25), (2**25 + 5, 2**25 + 9), (2**32 - 20, 2**32 - 1)]


def test_complement_is_the_uncovered_space(spark):
    covered = [(5, 9), (10, 70000), (2**24, 2**24 + 3), (2**32 - 1, 2**32 - 1)]
    df = spark.createDataFrame(covered, "range_lo bigint, range_hi bigint")
    got = sorted(tuple(r) for r in complement_ranges(df).collect())
    assert got == [(0, 4), (70001, 2**24 - 1), (2**24 + 4, 2**32 - 2)]


def test_complement_of_nothing_is_everything(spark):
    df = spark.createDataFrame([], "range_lo bigint, range_hi bigint")
    assert [tuple(r) for r in complement_ranges(df).collect()] == [(0, 2**32 - 1)]


@pytest.mark.parametrize("lo,hi", [(0, 2**32 - 1), (1, 254), (10, 10), (167772160, 167772415), (3, 2**31 + 7)])
def test_cidr_cover_is_minimal_and_exact(spark, lo, hi):
    df = spark.createDataFrame([(lo, hi)], "range_lo bigint, range_hi bigint")
    got = sorted((r.cidr_lo, r.cidr_len) for r in cidr_cover(df).collect())
    expected = sorted(
        (int(n.network_address), n.prefixlen)
        for n in ipaddress.summarize_address_range(ipaddress.IPv4Address(lo), ipaddress.IPv4Address(hi))
    )
    assert got == expected


def test_index_of_several_snapshots_at_once(spark):
    """Snapshots are resolved independently when built together."""
    a, b = random_blocks(5), random_blocks(6)
    d2 = dt.date(2026, 12, 2)
    rows = a + [(o, d2, *rest) for o, _d, *rest in b]
    got = build_block_index(spark.createDataFrame(rows, SCHEMA)).collect()
    per = {}
    for r in got:
        per.setdefault(r.snapshot_date, []).append((r.range_lo, r.range_hi, r.w.ord))
    assert sorted(per[D]) == brute_runs(a)
    assert sorted(per[d2]) == brute_runs(b)


def test_points_under_a_short_prefix_are_not_shuffled_by_it(spark):
    """Every point lies in the /0 range; the /24 and the repeated /8 hold some of them."""
    blocks = spark.createDataFrame([(1, 0, 0), (2, 9 << 24, 8), (3, 9 << 24, 8), (4, 9 << 24, 24)], "ord bigint, range_lo bigint, prefix_len int")
    addresses = [5, (9 << 24) + 7, (9 << 24) + 70_000]
    pairs = containing_ranges(spark.createDataFrame([(a,) for a in addresses], "address bigint"), blocks, "address")
    got = sorted((r.address, r.ord) for r in pairs.collect())
    assert got == [(addresses[0], 1), *[(addresses[1], o) for o in (1, 2, 3, 4)], *[(addresses[2], o) for o in (1, 2, 3)]]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = containing_ranges(spark.createDataFrame([(5,)], "address bigint"), blocks, "address")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" in plan


def test_stored_results_leave_no_shuffle_files(spark):
    def shuffle_files() -> set[str]:
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
        return {f for f in files.split("\n") if "/shuffle_" in f}

    before = shuffle_files()
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    stored = materialize(counts)
    end = time.time() + 20
    while shuffle_files() - before and time.time() < end:
        time.sleep(0.2)
    assert not shuffle_files() - before
    assert sorted(stored.collect()) == sorted(counts.collect())
