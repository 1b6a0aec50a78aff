"""Hand-written lookup cases: each row is one rule of the answer (all rows invented for the test)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from geoweft.functions.address import add_address_column
from geoweft.operators.lookup import answer_index, geolocate, index_pieces
from geoweft.operators.places import first_places

D = dt.date(2026, 12, 2)

BLOCKS = [
    # ord, network, geoname_id
    (1, "10.0.0.0/24", 100),
    (2, "10.0.0.128/25", 200),
    (3, "10.1.1.0/24", 200),
    (4, "10.1.0.0/16", 100),
    (5, "10.2.0.0/24", None),
    (6, "10.2.0.0/16", 100),
    (7, "10.3.0.0/24", 0),
    (8, "10.4.0.0/24", 999),
    (9, "192.0.2.77/24", 300),
    (10, "255.255.255.255/32", 400),
    (11, "10.5.0.0/33", 100),
    (12, "198.51.100.7", 200),
    (13, "172.0.0.0/8", 400),
    (14, " 10.6.0.0/24", 100),
    (15, "10.7.0.0/24", 100),
    (16, "10.7.0.0/24", 200),
]
PLACES = [
    # ord, geoname_id, continent, country, subdivision, city
    (1, 100, "Europa", "Deutschland", "Nordrhein-Westfalen", "Köln"),
    (2, 200, "Europa", "Deutschland", "Bayern", "München"),
    (3, 300, "Ozeanien", "Australien", None, None),
    (4, 400, "Asien", "Japan", "Tokio, Präfektur", "Tokio"),
    (5, 200, "Europa", "Deutschland", "Bayern", "Duplikat"),
    (6, 0, "Nirgendwo", "Nirgendwo", "Nirgendwo", "Nirgendwo"),
]
CASES = [
    # ip, block_ord, status, city
    ("10.0.0.0", 1, "found", "Köln"),
    ("10.0.0.255", 1, "found", "Köln"),
    ("10.0.1.0", None, "no_block", "not found"),
    ("9.255.255.255", None, "no_block", "not found"),
    ("10.1.1.1", 3, "found", "München"),
    ("10.1.2.1", 4, "found", "Köln"),
    ("10.2.0.1", 5, "no_geoname", "not found"),
    ("10.2.1.1", 6, "found", "Köln"),
    ("10.3.0.1", 7, "no_geoname", "not found"),
    ("10.4.0.1", 8, "no_location", None),
    ("192.0.2.1", 9, "found", None),
    ("255.255.255.255", 10, "found", "Tokio"),
    ("10.5.0.1", None, "no_block", "not found"),
    ("198.51.100.7", 12, "found", "München"),
    ("172.200.1.1", 13, "found", "Tokio"),
    ("10.6.0.1", None, "no_block", "not found"),
    ("10.7.0.9", 15, "found", "Köln"),
    ("::ffff:10.0.0.1", 1, "found", "Köln"),
    ("172.175.84.456", None, "invalid_ip", "not found"),
    ("010.0.0.1", None, "invalid_ip", "not found"),
    ("10.0.1", None, "invalid_ip", "not found"),
    ("2001:db8::1", None, "invalid_ip", "not found"),
    ("10.0.0.1\n", None, "invalid_ip", "not found"),
    (" 10.0.0.1", None, "invalid_ip", "not found"),
    ("", None, "invalid_ip", "not found"),
    (None, None, "invalid_ip", "not found"),
    ("10.0.0.0", 1, "found", "Köln"),
]


@pytest.fixture(scope="module")
def pieces(spark):
    blocks = spark.createDataFrame(
        [(o, D, n, g, 1.0, 2.0, 10) for o, n, g in BLOCKS],
        "ord bigint, snapshot_date date, network string, geoname_id bigint, latitude double, longitude double, accuracy_radius int",
    )
    places = spark.createDataFrame(
        [(o, D, g, "de", "EU", c, "XX", n, s, t, 0) for o, g, c, n, s, t in PLACES],
        "ord bigint, snapshot_date date, geoname_id bigint, locale_code string, continent_code string, continent_name string, "
        "country_iso_code string, country_name string, subdivision_1_name string, city_name string, is_in_european_union int",
    )
    return index_pieces(answer_index(blocks, first_places(places, group_cols=["snapshot_date"])), ["snapshot_date"]).drop("snapshot_date")


def _probes(spark):
    rows = [(i, ip) for i, (ip, *_rest) in enumerate(CASES)]
    return add_address_column(spark.createDataFrame(rows, "request_id bigint, ip string"))


@pytest.mark.parametrize("broadcast_rows", [1_000_000, 0])
def test_golden_cases(spark, pieces, broadcast_rows):
    got = geolocate(_probes(spark), pieces, broadcast_rows=broadcast_rows, hot_key_rows=2).orderBy("request_id").collect()
    assert len(got) == len(CASES)
    for row, (ip, block_ord, status, city) in zip(got, CASES):
        assert (row.block_ord, row.status, row.city_name) == (block_ord, status, city), ip
        if status in ("invalid_ip", "no_block", "no_geoname"):
            assert row.country_name == "not found"


def test_empty_probes(spark, pieces):
    empty = add_address_column(spark.createDataFrame([], "request_id bigint, ip string"))
    assert geolocate(empty, pieces).count() == 0


def test_whole_space_block(spark):
    blocks = spark.createDataFrame(
        [(1, D, "0.0.0.0/0", 7, None, None, None), (2, D, "10.0.0.0/8", 8, None, None, None)],
        "ord bigint, snapshot_date date, network string, geoname_id bigint, latitude double, longitude double, accuracy_radius int",
    )
    places = spark.createDataFrame([(1, D, 7, "de", "X", "Welt", "WW", "Welt", None, "Überall", 0)],
        "ord bigint, snapshot_date date, geoname_id bigint, locale_code string, continent_code string, continent_name string, "
        "country_iso_code string, country_name string, subdivision_1_name string, city_name string, is_in_european_union int")
    pcs = index_pieces(answer_index(blocks, first_places(places, group_cols=["snapshot_date"])), ["snapshot_date"]).drop("snapshot_date")
    probes = add_address_column(spark.createDataFrame([(1, "10.1.2.3"), (2, "200.1.1.1"), (3, "0.0.0.0")], "request_id bigint, ip string"))
    got = {r.request_id: (r.block_ord, r.status) for r in geolocate(probes, pcs).collect()}
    assert got == {1: (1, "found"), 2: (1, "found"), 3: (1, "found")}
    assert pcs.filter(F.col("_ix_w.ord") == 1).count() == 1 << 8


def test_large_blocks_stay_whole_in_the_index(spark):
    """Pieces of mixed size give the answers of the runs they were cut from, and whole networks are not cut."""
    runs = [(1 << 24, (3 << 24) - 1), (5 << 24, (5 << 24) + 99), ((5 << 24) + 300, (6 << 24) + (3 << 16) + 700), ((9 << 24) + 70_000, (9 << 24) + 400_000)]
    rows = [(lo, hi, (i, f"n{i}", i, None, None, None), None, "no_location") for i, (lo, hi) in enumerate(runs)]
    winner = "struct<ord:bigint,network:string,geoname_id:bigint,latitude:double,longitude:double,accuracy_radius:int>"
    place = "struct<continent_name:string,country_name:string,subdivision_1_name:string,city_name:string,country_iso_code:string,continent_code:string,is_in_european_union:int,ord:bigint>"
    index = spark.createDataFrame(rows, f"range_lo bigint, range_hi bigint, w {winner}, place {place}, status string")
    pieces = index_pieces(index, []).collect()
    assert [(p["_ix_lo"], p["_ix_hi"]) for p in pieces if p["_ix_w"].ord == 0] == [(n << 24, (n + 1 << 24) - 1) for n in (1, 2)]
    assert sum(p["_ix_hi"] - p["_ix_lo"] + 1 for p in pieces) == sum(hi - lo + 1 for lo, hi in runs)
    assert len(pieces) < 2_000
    near = sorted({max(0, x + d) for run in runs for x in run for d in (-70_000, -256, -1, 0, 1, 255, 70_000)})
    probes = spark.createDataFrame([(a,) for a in near] + [(None,)], "address bigint")
    for limit in (1_000_000, 0):
        found = {r.address: r.block_ord for r in geolocate(probes, index_pieces(index, []), broadcast_rows=limit).collect()}
        assert found == {a: next((i for i, (lo, hi) in enumerate(runs) if lo <= a <= hi), None) for a in near} | {None: None}


def test_probes_are_read_once_beside_a_large_index(spark, pieces):
    probes = spark.range(1234).withColumn("address", F.col("id") + (10 << 24))
    plan = geolocate(probes, pieces, broadcast_rows=0, hot_key_rows=2)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Range (0, 1234") == 1
