"""Index differences and the guarded switch, compared with plain Python over the same rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from geoweft.plans import ingest, switching
from geoweft.plans.geolocation import geolocated
from geoweft.sources.tables import BLOCK_COLUMNS

DAYS = [dt.date(2026, 1, d) for d in (1, 2, 3)]


def _index(spark, runs):
    return spark.createDataFrame(runs, "range_lo bigint, range_hi bigint, network string, geoname_id bigint")


def test_index_changes_equal_a_comparison_address_by_address(spark):
    # Runs cross the edge of a /16 bucket at 65536; a network may hold several runs.
    a = [(65500, 65540, "0.0.255.0/16", 1), (65541, 65550, "0.1.0.5", None), (65560, 65569, "0.1.0.0/24", 2)]
    b = [(65490, 65545, "0.0.0.0/16", 1), (65546, 65550, "0.1.0.5/32", None), (65551, 65565, "0.1.0.0/24", 0)]
    got = {tuple(r) for r in switching.index_changes(_index(spark, a), _index(spark, b)).collect()}
    plain = {"0.0.255.0/16": "0.0.0.0/16", "0.1.0.5": "0.1.0.5/32"}

    def at(runs, n):
        return next(((plain.get(net, net), g) for lo, hi, net, g in runs if lo <= n <= hi), (None, None))

    expected = []
    for n in range(65480, 65600):
        (na, ga), (nb, gb) = at(a, n), at(b, n)
        if (na, ga) == (nb, gb):
            continue
        if expected and expected[-1][1] == n - 1 and expected[-1][2:] == [na, nb, ga, gb]:
            expected[-1][1] = n
        else:
            expected.append([n, n, na, nb, ga, gb])
    assert got == {tuple(r) for r in expected}
    assert switching.index_changes(_index(spark, a), _index(spark, a)).count() == 0


def test_stored_indexes_are_built_once(spark, sf0001, tmp_path, monkeypatch):
    first = switching.index_refresh_diff(spark, sf0001, index_root=f"{tmp_path}/index").collect()
    monkeypatch.setattr(switching, "publish_block_index", lambda *_: pytest.fail("built again"))
    again = switching.index_refresh_diff(spark, sf0001, index_root=f"{tmp_path}/index").collect()
    assert first and sorted(map(tuple, first), key=repr) == sorted(map(tuple, again), key=repr)


def _tables(spark, root, covered: dict[dt.date, int]):
    """One /32 block per address; on each date the first ``covered`` of 20 addresses have one."""
    blocks = [(d.toordinal() * 100 + i, d, f"9.0.0.{i}", 7) for d, n in covered.items() for i in range(n)]
    blocks = spark.createDataFrame(blocks, "ord bigint, snapshot_date date, network string, geoname_id bigint")
    types = ingest.BLOCK_TYPES
    blocks = blocks.select("*", *[F.lit(None).cast(types[c]).alias(c) for c in BLOCK_COLUMNS if c not in blocks.columns])
    blocks.write.mode("overwrite").parquet(f"{root}/ip_blocks.parquet")
    types = ingest.PLACE_TYPES
    places = spark.createDataFrame([(d.toordinal(), d, 7, "de") for d in covered], "ord bigint, snapshot_date date, geoname_id bigint, locale_code string")
    places = places.select("*", *[F.lit(None).cast(types[c]).alias(c) for c in ingest.PLACE_COLUMNS if c not in places.columns])
    places.write.mode("overwrite").parquet(f"{root}/geo_places.parquet")
    spark.createDataFrame([(i, f"9.0.0.{i}") for i in range(20)], "request_id bigint, ip string").write.mode("overwrite").parquet(f"{root}/ip_lookups.parquet")


def test_lost_answers_equal_two_full_lookups(spark, data_root):
    odd = f"{data_root}/odd"
    days = [dt.date(2026, 12, 1), dt.date(2026, 12, 2)]
    found = [{tuple(r) for r in geolocated(spark, odd, d).filter("status = 'found'").select("address").distinct().collect()} for d in days]
    asked = [(r.address,) for r in geolocated(spark, odd, days[0]).select("address").collect()]
    gone = found[0] - found[1]
    expected = (sum(a in found[0] for a in asked), sum(a in gone for a in asked))
    assert switching.lost_answers(spark, odd, *days) == expected
