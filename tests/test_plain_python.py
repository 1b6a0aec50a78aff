"""Place, coverage and answer jobs against plain Python over the table folder with irregular rows."""

from __future__ import annotations

import datetime as dt
import ipaddress
import json
import re
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from geoweft.plans import address_space, geolocation, history, place_jobs
from geoweft.sources.tables import BLOCK_TYPES, NAME_COLUMNS, PLACE_TYPES, read_blocks, read_places

from .conftest import assert_same_rows

DAY = dt.date(2026, 12, 2)
NOT_FOUND = ["not found"] * 4


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def places(spark, odd):
    return sorted((r for r in read_places(spark, odd).collect() if r.snapshot_date == DAY and r.locale_code == "de"), key=lambda r: r.ord)


@pytest.fixture(scope="module")
def blocks(spark, odd):
    return sorted((r for r in read_blocks(spark, odd).collect() if r.snapshot_date == DAY), key=lambda r: r.ord)


def names(row):
    return [row[c] for c in NAME_COLUMNS]


def first_by_id(places):
    found = {}
    for r in places:
        found.setdefault(r.geoname_id, r)
    found.pop(None, None)
    return found


def network(text):
    """First and last address of a well-formed block, else None."""
    octet = r"(?:0|[1-9]\d?|1\d\d|2[0-4]\d|25[0-5])"
    if not re.fullmatch(rf"(?:::ffff:)?{octet}(?:\.{octet}){{3}}(?:/(?:[0-9]|[12][0-9]|3[0-2]))?", text or ""):
        return None
    net = ipaddress.ip_network(text.removeprefix("::ffff:"), strict=False)
    return int(net[0]), int(net[-1])


@pytest.fixture(scope="module")
def runs(blocks):
    """(lo, hi, winning block) of every maximal run, by trying all blocks at all edges."""
    nets = [(n, b) for b in blocks if (n := network(b.network))]
    edges = sorted({e for (lo, hi), _ in nets for e in (lo, hi + 1)})
    found = []
    for lo, after in zip(edges, edges[1:]):
        winner = next((b for (a, z), b in nets if a <= lo <= z), None)
        if winner and found and found[-1][2] is winner and found[-1][1] == lo - 1:
            found[-1][1] = after - 1
        elif winner:
            found.append([lo, after - 1, winner])
    return found


def test_places_by_ids(spark, odd, places):
    ids = [r.geoname_id for r in places[::3] if r.geoname_id is not None] + [0, 123_456_789]
    expected = [(r.ord, r.geoname_id, *names(r)) for r in places if r.geoname_id in set(ids)]
    for given in (ids + ids, spark.createDataFrame([(i,) for i in [*ids, *ids, None]], "geoname_id bigint")):
        assert_same_rows([tuple(r) for r in place_jobs.places_by_ids(spark, odd, given, DAY).collect()], expected)
    assert len(expected) > len(set(ids)) - 2


def test_answers_as_json(spark, odd):
    first = first_by_id([r for r in read_places(spark, odd).collect() if r.snapshot_date == DAY and r.locale_code == "de"])
    answered = geolocation.geolocate_with_block(spark, odd, DAY).select("request_id", "status", "geoname_id").collect()
    expected = []
    for r in answered:
        values = names(first[r.geoname_id]) if r.status == "found" else [None] * 4 if r.status == "no_location" else NOT_FOUND
        expected.append((r.request_id, tuple(zip(NAME_COLUMNS, values))))
    got = geolocation.answer_json_export(spark, odd, date=DAY).collect()
    assert_same_rows([(r.request_id, tuple(json.loads(r.answer).items())) for r in got], expected)
    assert {r.status for r in answered} >= {"found", "no_block", "invalid_ip"}


def test_attached_places(spark, odd, places, blocks):
    first = first_by_id(places)
    expected = []
    for b in blocks:
        p = first.get(b.geoname_id)
        expected.append((b.ord, b.geoname_id, *((p.ord, *names(p)) if p else [None] * 5)))
    assert_same_rows([tuple(r) for r in place_jobs.attach_places(spark, odd, DAY).collect()], expected)


def test_normalized_names(spark, odd):
    expected = []
    for r in read_places(spark, odd).collect():
        clean = [" ".join(unicodedata.normalize("NFC", v).split()) or None if v is not None else None for v in names(r)]
        expected.append((r.ord, *clean, clean != names(r)))
    assert_same_rows([tuple(r) for r in place_jobs.normalized_place_names(spark, odd).collect()], expected)
    assert {r[-1] for r in expected} == {True, False}


def test_near_duplicate_places(spark, tmp_path):
    cities = ["Köln", "KÖLN ", "koln", "Straße  1", "STRASSE 1", "Ulm", None, " ", "ulm"]
    rows = [(i, DAY, 100 + i, "de", "DE" if i < 8 else None, c) for i, c in enumerate(cities)] + [(50, DAY, 105, "de", "DE", "ULM")]
    made = spark.createDataFrame(rows, "ord bigint, snapshot_date date, geoname_id bigint, locale_code string, country_iso_code string, city_name string")
    made = made.select("*", *[F.lit(None).cast(t).alias(c) for c, t in PLACE_TYPES.items() if c not in made.columns])
    made.write.parquet(f"{tmp_path}/geo_places.parquet")
    block = spark.createDataFrame([(1, DAY)], "ord bigint, snapshot_date date").select("*", *[F.lit(None).cast(t).alias(c) for c, t in BLOCK_TYPES.items()])
    block.write.parquet(f"{tmp_path}/ip_blocks.parquet")
    got = {(r.country_iso_code, r.name_key, tuple(r.ids), r.places) for r in place_jobs.near_duplicate_places(spark, str(tmp_path), DAY).collect()}
    assert got == {("DE", "koln", (100, 101, 102), 3), ("DE", "strasse 1", (103, 104), 2)}


def test_ranges_for_place(spark, odd, runs):
    counts = defaultdict(int)
    for *_, b in runs:
        counts[b.geoname_id] += 1
    wanted = max((g for g in counts if g), key=lambda g: (counts[g], -g))
    expected = [(lo, hi, b.ord, b.network) for lo, hi, b in runs if b.geoname_id == wanted]
    assert_same_rows([tuple(r) for r in address_space.ranges_for_place(spark, odd, wanted, DAY).collect()], expected)
    assert expected


def test_coverage_by_country(spark, odd, runs, places):
    first = first_by_id(places)
    addresses, winners = defaultdict(int), defaultdict(set)
    for lo, hi, b in runs:
        place = first.get(b.geoname_id) if b.geoname_id else None
        country = place.country_iso_code if place else None
        addresses[country] += hi - lo + 1
        winners[country].add(b.ord)
    expected = [(c, n, len(winners[c])) for c, n in addresses.items()]
    assert_same_rows([tuple(r) for r in address_space.coverage_by_country(spark, odd, DAY).collect()], expected)


def test_point_in_time_answers_equal_those_of_each_day(spark, odd):
    """Each lookup has the answer that its own snapshot date gives."""
    got = history.geolocate_point_in_time(spark, odd).select("request_id", "snapshot_date", "status", "city_name").collect()
    expected = defaultdict(set)
    for day in {r.snapshot_date for r in got} - {None}:
        for r in geolocation.geolocated(spark, odd, day).select("request_id", "status", "city_name").collect():
            expected[r.request_id, day].add((r.status, r.city_name))
    assert got and all((r.status, r.city_name) in expected[r.request_id, r.snapshot_date] for r in got if r.snapshot_date)
