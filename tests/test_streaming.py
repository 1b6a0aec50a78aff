"""Streaming and incremental jobs equal their batch counterparts, also across a restart."""

from __future__ import annotations

import datetime as dt
import statistics
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from geoweft.operators.places import newest_complete_date
from geoweft.plans.address_space import nearest_block_for_misses
from geoweft.plans.geolocation import geolocate_lookups, geolocated, lookups_by_status
from geoweft.plans.traffic import dedupe_lookups
from geoweft.sources.tables import on_date, read_blocks, read_lookups, read_places
from geoweft.streaming import jobs as S
from geoweft.streaming import lookups as L

from .conftest import assert_same_rows


def _table_copy(spark, sf0001: str) -> tuple[str, list]:
    """A copy of the table folder without lookups, and the lookup rows cut into four ingest-ordered parts."""
    root = tempfile.mkdtemp(prefix="geoweft-stream-")
    for t in ("ip_blocks", "geo_places", "release_archives"):
        spark.read.parquet(f"{sf0001}/{t}.parquet").write.parquet(f"{root}/{t}.parquet")
    lk = read_lookups(spark, sf0001).withColumn("_part", F.ntile(4).over(Window.orderBy("ingest_time", "request_id")))
    return root, [lk.filter(F.col("_part") == i).drop("_part") for i in range(1, 5)]


def _land(parts, root: str) -> None:
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(f"{root}/ip_lookups.parquet")


def test_stream_equals_batch(spark, sf0001):
    got = S.geolocate_stream(spark, sf0001)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in geolocate_lookups(spark, sf0001).collect()])


def test_dedupe_stream_restart(spark, sf0001):
    root, parts = _table_copy(spark, sf0001)
    work = tempfile.mkdtemp(prefix="geoweft-dedupe-")

    def run():
        L.run_batches(L.lookup_stream(spark, root, files_per_batch=1), L.dedupe_batches(f"{work}/unique"), f"{work}/ck")

    _land(parts[:2], root)
    run()  # the job stops with half of the records delivered
    first = L.first_deliveries(spark, f"{work}/unique").count()
    _land(parts[2:], root)
    run()  # restarted from its checkpoint
    got = L.first_deliveries(spark, f"{work}/unique")
    assert 0 < first < got.count()
    assert got.count() == got.select("request_id").distinct().count()
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in dedupe_lookups(spark, sf0001).collect()])


def test_window_counts_equal_a_batch_count_across_a_restart(spark, data_root):
    odd = f"{data_root}/odd"
    answers = geolocated(spark, odd).filter("status = 'found'")
    hour = F.date_trunc("hour", "event_time").alias("window_start")
    expected = answers.groupBy(hour, "country_name").agg(F.countDistinct("request_id").alias("n"))
    expected = [tuple(r) for r in expected.collect()]
    root, parts = _table_copy(spark, odd)
    work = tempfile.mkdtemp(prefix="geoweft-windows-")
    _land(parts[:2], root)
    S.stream_country_window_counts(spark, root, work)
    _land(parts[2:], root)
    spark.read.parquet(f"{root}/ip_lookups.parquet").write.parquet(f"{root}/ip_lookups.parquet_old")  # a sibling is not the table
    for got in (S.stream_country_window_counts(spark, root, work), S.stream_country_window_counts(spark, odd)):
        assert_same_rows([tuple(r) for r in got.select("window_start", "country_name", "requests").collect()], expected)


def test_a_missing_earlier_batch_is_an_error(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        L.earlier_batches(spark, str(tmp_path), 3, L.DEDUPE_SCHEMA)


def test_expired_windows_leave_the_state(spark, data_root, tmp_path):
    odd = f"{data_root}/odd"
    answered = geolocated(spark, odd).filter("status = 'found'").select("ip").first().ip
    schema = read_lookups(spark, odd).schema
    start = dt.datetime(2026, 12, 1)

    def land(*requests):
        rows = [(i, start + dt.timedelta(days=day), start, answered, "api", None) for i, day in requests]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")

    def run():
        stream = L.window_stream(spark.readStream.schema(schema).parquet(f"{tmp_path}/in"), L.SnapshotIndex(spark, odd).current())
        query = L.run_batches(stream, L.window_batches(f"{tmp_path}/out"), f"{tmp_path}/ck")
        counts = {(r.window_start - start).days: r.requests for r in L.window_counts(spark, f"{tmp_path}/out").collect()}
        return counts, sum(s.numRowsTotal for s in query.lastProgress.stateOperators)

    land(*[(i, 0) for i in range(50)], (1, 0), (100, 3))
    assert run() == ({0: 50, 3: 1}, 51)
    land((200, 0), (7, 0), (101, 4))  # four days late still counts, a request seen before does not
    assert run() == ({0: 51, 3: 1, 4: 1}, 53)
    land((102, 20))
    assert run() == ({0: 51, 3: 1, 4: 1, 20: 1}, 1)
    land((201, 0), (103, 17))
    assert run() == ({0: 51, 3: 1, 4: 1, 17: 1, 20: 1}, 2)


def test_status_totals_are_complete_after_each_batch(spark, sf0001, tmp_path):
    root, parts = _table_copy(spark, sf0001)
    _land(parts, root)
    totals = L.status_batches(L.SnapshotIndex(spark, root), f"{tmp_path}/totals")
    L.run_batches(L.lookup_stream(spark, root, files_per_batch=1), totals, f"{tmp_path}/ck")
    after = [sum(r.rows for r in spark.read.parquet(f"{tmp_path}/totals/batch_id={i}").collect()) for i in range(4)]
    assert after == sorted(after) and after[0] > 0 and after[3] == read_lookups(spark, sf0001).count()


def test_status_totals_equal_batch(spark, sf0001):
    got = S.stream_status_totals(spark, sf0001)
    expected = lookups_by_status(spark, sf0001).select("status", "rows")
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])


def test_incremental_runs_add_each_row_once(spark, sf0001):
    got = S.incremental_geolocate(spark, sf0001, runs=3)
    expected = geolocate_lookups(spark, sf0001)
    assert got.count() == expected.count()
    a = [(r.request_id, r.status, r.city_name) for r in got.collect()]
    b = [(r.request_id, r.status, r.city_name) for r in expected.collect()]
    assert_same_rows(a, b)


def test_coverage_alerts_equal_plain_python_across_a_restart(spark, data_root):
    odd = f"{data_root}/odd"
    names = {r.ord: r.country_name for r in geolocate_countries(spark, odd)}
    nearest = {r.address: r.block_ord for r in nearest_block_for_misses(spark, odd).collect()}
    counts = {}
    for r in geolocated(spark, odd).filter("address IS NOT NULL").select("address", "status", "block_ord", F.date_trunc("hour", "event_time").alias("h")).collect():
        missed = r.status == "no_block"
        cell = counts.setdefault((names.get(nearest[r.address] if missed else r.block_ord), r.h), [0, 0])
        cell[0] += 1
        cell[1] += missed
    expected = []
    for (country, hour), (answers, missed) in counts.items():
        hours = [counts.get((country, hour - dt.timedelta(hours=i))) for i in range(1, 25)]
        shares = [c[1] / c[0] for c in hours if c]
        if shares and missed / answers > statistics.median(shares) + 1e-9:
            expected.append((hour, country, answers, missed, missed / answers, statistics.median(shares)))
    root, parts = _table_copy(spark, odd)
    work = tempfile.mkdtemp(prefix="geoweft-alerts-")
    _land(parts[:2], root)
    S.coverage_alerts(spark, root, work)
    _land(parts[2:], root)
    assert_same_rows([tuple(r) for r in S.coverage_alerts(spark, root, work).collect()], expected)
    # Following the changes batch by batch leads to the same alerts.
    standing = {}
    for r in spark.read.parquet(f"{work}/changes").orderBy("batch_id").collect():
        standing[r.hour, r.country_name] = None if r.change == "withdrawn" else tuple(r)[3:7]
    assert_same_rows([(*k, *v) for k, v in standing.items() if v], expected)


def geolocate_countries(spark, root):
    """Country name of every block of the newest complete date, by its ``ord``."""
    date = newest_complete_date(read_blocks(spark, root), read_places(spark, root))
    places = on_date(read_places(spark, root), date).filter("locale_code = 'de' AND geoname_id <> 0")
    first = places.groupBy("geoname_id").agg(F.min_by("country_name", "ord").alias("country_name"))
    return on_date(read_blocks(spark, root), date).join(first, "geoname_id").select("ord", "country_name").collect()
