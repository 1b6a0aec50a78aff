"""Plan shape and brute-force checks of the pair and neighbour jobs."""

from __future__ import annotations

import ipaddress


from geoweft.operators.graph import connected_components
from geoweft.plans import address_space, geolocation, quality
from geoweft.sources.tables import on_date, read_blocks
from geoweft.plans.common import date_or_newest


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_has_no_nested_loop_or_python(spark, sf0001):
    plan = _plan(geolocation.geolocate_lookups(spark, sf0001))
    for bad in ("NestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan


def test_lookup_scan_is_pruned(spark, sf0001):
    plan = _plan(geolocation.lookups_by_status(spark, sf0001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "ip_lookups" in line]
    assert scans and all("user_agent" not in s for s in scans)


def _blocks(spark, folder):
    d = date_or_newest(spark, folder)
    rows = on_date(read_blocks(spark, folder), d).select("ord", "network").collect()
    out = []
    for r in rows:
        try:
            if r.network is None or r.network != r.network.strip() or "\n" in r.network:
                continue
            addr, _, length = r.network.partition("/")
            if length and length.startswith("0") and length != "0":
                continue
            if any(len(o) > 1 and o.startswith("0") for o in addr.split(".")):
                continue
            n = ipaddress.IPv4Network(f"{addr}/{length or 32}", strict=False)
        except ValueError:
            continue
        out.append((r.ord, int(n.network_address), int(n.broadcast_address), r.network))
    return out


def test_overlapping_pairs_brute_force(spark, sf0001):
    blocks = _blocks(spark, sf0001)
    expected = set()
    for a in blocks:
        for b in blocks:
            if a[0] < b[0] and a[1] <= b[2] and b[1] <= a[2]:
                rel = "same" if (a[1], a[2]) == (b[1], b[2]) else ("a_contains_b" if a[1] <= b[1] and b[2] <= a[2] else "b_contains_a")
                expected.add((a[0], b[0], a[3], b[3], rel))
    got = {tuple(r) for r in quality.overlapping_block_pairs(spark, sf0001).collect()}
    assert got == expected


def test_nearest_block_brute_force(spark, sf0001):
    blocks = _blocks(spark, sf0001)
    got = address_space.nearest_block_for_misses(spark, sf0001).select("address", "block_ord", "distance").distinct().collect()
    assert got
    for r in got:
        assert not any(lo <= r.address <= hi for _o, lo, hi, _n in blocks)
        below = [(r.address - hi, o) for o, lo, hi, _n in blocks if hi < r.address]
        above = [(lo - r.address, o) for o, lo, hi, _n in blocks if lo > r.address]
        best_below = min(below) if below else None
        best_above = min(above) if above else None
        if best_below and (not best_above or best_below[0] <= best_above[0]):
            assert (r.distance, r.block_ord) == best_below
        else:
            assert (r.distance, r.block_ord) == best_above


def test_connected_components_brute_force(spark):
    members = [("g1", 5), ("g1", 3), ("g2", 3), ("g2", 9), ("g3", 9), ("g3", 11), ("g4", 20), ("g4", 21), ("g5", 30), ("g6", 11), ("g6", 1)]
    df = spark.createDataFrame(members, "grp string, node bigint")
    got = {r.node: r.component_id for r in connected_components(df, "grp", "node").collect()}
    assert got == {5: 1, 3: 1, 9: 1, 11: 1, 1: 1, 20: 20, 21: 20, 30: 30}


def test_covered_addresses_around_a_miss_take_one_step_a_row(spark):
    pieces = spark.createDataFrame([(0, 10, 20), (0, 30, 30), (1, 65536, 65540)], "bucket bigint, piece_lo bigint, piece_hi bigint")
    misses = spark.createDataFrame([(0, 5), (0, 25), (0, 40), (1, 65541), (2, 131072)], "bucket bigint, address bigint")
    around = address_space.ends_around(pieces, misses)
    got = {r.address: (r._below, r._above) for r in around.collect()}
    assert got == {5: (None, 10), 25: (20, 30), 40: (30, None), 65541: (65540, None), 131072: (None, None)}
    # A frame that reaches to the end is computed anew for every row.
    assert "unboundedfollowing" not in around._jdf.queryExecution().toString().lower()


def test_an_address_is_shuffled_once_to_find_its_blocks(spark):
    networks = [("1.2.3.0", 24, 0), ("1.2.3.4", 32, 1), ("1.2.0.0", 20, 2), ("1.2.3.0", 24, 3), ("1.2.4.0", 24, 4), ("1.0.0.0", 8, 5), ("0.0.0.0", 0, 6)]
    number = lambda ip: sum(int(octet) << shift for octet, shift in zip(ip.split("."), (24, 16, 8, 0)))
    rows = [(number(ip), number(ip) + (1 << (32 - n)) - 1, n, i) for ip, n, i in networks]
    blocks = spark.createDataFrame(rows, "range_lo bigint, range_hi bigint, prefix_len int, block_ord bigint")
    looked_up = [number(ip) for ip in ("1.2.3.4", "1.2.4.255", "1.2.16.0", "9.9.9.9")]
    addresses = spark.createDataFrame([(a, 2) for a in looked_up], "address bigint, lookups bigint")
    expected = sorted((a, i, 2) for a in looked_up for lo, hi, _, i in rows if lo <= a <= hi)
    assert sorted(map(tuple, address_space.blocks_of_addresses(addresses, blocks).collect())) == expected
    long = address_space.blocks_of_addresses(addresses, blocks.filter("prefix_len > 16"))
    assert "_probe" not in long._jdf.queryExecution().toString()
