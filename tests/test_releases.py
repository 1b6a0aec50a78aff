"""Lookups answered from published releases, raw landing and interrupted refreshes."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from geoweft.operators.store import file_signature
from geoweft.plans import ingest, raw_types
from geoweft.sources.tables import BLOCK_COLUMNS, PLACE_COLUMNS, read_archives

DAY = dt.date(2026, 12, 1)


def _archive(spark, number, blocks, places, date=DAY, extra=False):
    """A small release made up for these tests."""
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as z:
        head = ",".join(BLOCK_COLUMNS + (["extra"] if extra else []))
        z.writestr("r/A-Blocks-IPv4.csv", "\r\n".join([head, *blocks]) + "\r\n")
        z.writestr("r/A-Locations-de.csv", "\n".join([",".join(PLACE_COLUMNS), *places]) + "\n")
    return (number, f"a{number}.zip", date, "A", data.getvalue())


def _table(spark, folder, archives, ips):
    spark.createDataFrame(archives, "archive_id bigint, archive_name string, release_date date, edition string, content binary").write.mode("overwrite").parquet(f"{folder}/release_archives.parquet")
    now = dt.datetime(2026, 12, 1)
    rows = [(i, now, now, ip, "api", None) for i, ip in enumerate(ips)]
    spark.createDataFrame(rows, "request_id bigint, event_time timestamp, ingest_time timestamp, ip string, channel string, user_agent string").write.mode("overwrite").parquet(f"{folder}/ip_lookups.parquet")


BLOCK = "10.0.0.0/24,{id},,,0,0,null,1.5,2.5,10"
PLACE = '{id},DE,EU,Europa,XX,{name},,,,,"Stadt, {name}",,,0'


def test_answers_come_from_the_published_store(spark, tmp_path, monkeypatch):
    root, store = str(tmp_path / "in"), str(tmp_path / "store")
    first = _archive(spark, 1, [BLOCK.format(id=7)], [PLACE.format(id=7, name="Alt")])
    _table(spark, root, [first], ["10.0.0.9", "10.0.1.9", "x"])
    job = lambda: [tuple(r)[2:] for r in ingest.geolocate_from_releases(spark, root, f"{store}/raw", store).orderBy("request_id").collect()]
    miss = ("not found",) * 4
    assert job() == [(DAY, "10.0.0.0/24", "found", "Europa", "Alt", None, "Stadt, Alt"), (DAY, None, "no_block", *miss), (DAY, None, "invalid_ip", *miss)]
    with monkeypatch.context() as m:
        m.setattr(ingest, "refresh", lambda *a: pytest.fail("nothing is new"))
        assert job()[0][2] == "found"
    later = _archive(spark, 2, [BLOCK.format(id=8)], [PLACE.format(id=8, name="Neu")], DAY + dt.timedelta(1))
    _table(spark, root, [first, later], ["10.0.0.9"])
    assert job()[0][0] == DAY + dt.timedelta(1) and "Neu" in job()[0]


def _refresh(spark, root, store, *archives):
    _table(spark, root, list(archives), ["10.0.0.9"])
    return {r.snapshot_date: r for r in ingest.refresh(spark, read_archives(spark, root), f"{store}/raw", store).collect()}


def test_signature_sees_rewritten_tables(spark, tmp_path):
    path = f"file://{tmp_path}/t"
    spark.range(3).write.parquet(path)
    before = file_signature(path)
    spark.range(3).withColumn("x", F.lit(1)).write.mode("overwrite").parquet(path)
    assert file_signature(path) != before == before


def test_archives_of_one_name_stay_apart(spark, tmp_path):
    place = [PLACE.format(id=7, name="A")]
    one = _archive(spark, 1, [BLOCK.format(id=7)], place)
    other = _archive(spark, 2, [BLOCK.format(id="x"), BLOCK.format(id=8)], place, DAY + dt.timedelta(1))
    _table(spark, str(tmp_path), [one, (2, one[1], *other[2:])], [])
    drift = raw_types.raw_column_type_drift(spark, str(tmp_path)).filter("dataset = 'ipv4' and column_name = 'geoname_id'")
    assert sorted((r.release_date, r.inferred_type, r.previous_type, r.filled) for r in drift.collect()) == [(DAY, "bigint", None, 1), (other[2], "string", "bigint", 2)]
    landed = ingest.land_raw_snapshot(spark, str(tmp_path), str(tmp_path / "raw")).filter("dataset = 'ipv4'").collect()
    assert sorted(r.records for r in landed) == [1, 2]
    assert ingest.validate_release_archives(spark, str(tmp_path)).count() == 2
