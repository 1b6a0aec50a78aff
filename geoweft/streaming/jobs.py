"""Streaming and incremental jobs run over a table folder until its input is used up.

Each job reads the lookup table as a file stream, runs with an
``availableNow`` trigger (every file once, in as many micro-batches as the
source gives) and returns the output table it wrote.  Output, state and
progress live in a new folder under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_folder
from ..sources.tables import read_lookups
from . import alerts as A
from . import lookups as L


def geolocate_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Answer every lookup record as it arrives; returns the appended answers."""
    work = work or work_folder(spark, "geolocate_stream")
    q = L.geolocate_stream(spark, L.lookup_stream(spark, root), root, f"{work}/answers", f"{work}/checkpoint")
    q.awaitTermination()
    return L.read_answers(spark, f"{work}/answers")


def stream_dedupe_lookups(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Pass each lookup request on once, at its first delivery."""
    work = work or work_folder(spark, "stream_dedupe")
    L.run_batches(L.lookup_stream(spark, root), L.dedupe_batches(f"{work}/unique"), f"{work}/checkpoint")
    return L.first_deliveries(spark, f"{work}/unique")


def stream_status_totals(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Running totals of delivered lookup records per answer status."""
    work = work or work_folder(spark, "stream_status_totals")
    index = L.SnapshotIndex(spark, root)
    L.run_batches(L.lookup_stream(spark, root), L.status_batches(index, f"{work}/totals"), f"{work}/checkpoint")
    return L.status_totals(spark, f"{work}/totals")


def stream_country_window_counts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Distinct found requests per hour of event time and country, late records included."""
    work = work or work_folder(spark, "stream_window_counts")
    index = L.SnapshotIndex(spark, root)
    requests = L.window_stream(L.lookup_stream(spark, root), index.current())
    L.run_batches(requests, L.window_batches(f"{work}/counts"), f"{work}/checkpoint")
    return L.window_counts(spark, f"{work}/counts")


def coverage_alerts(spark: SparkSession, root: str, work: str | None = None, hours: int = 24) -> DataFrame:
    """Hours in which a country's share of uncovered lookups exceeds its median of the ``hours`` before."""
    work = work or work_folder(spark, "coverage_alerts")
    L.run_batches(L.lookup_stream(spark, root), A.alert_batches(root, f"{work}/counts", f"{work}/changes", hours), f"{work}/checkpoint")
    return A.alerts(A.all_counts(spark, f"{work}/counts"), hours)


def incremental_geolocate(spark: SparkSession, root: str, work: str | None = None, runs: int = 3) -> DataFrame:
    """Scheduled incremental runs over the whole table, one repeated; returns the appended table.

    Cut-offs split the ingest-time range into ``runs`` equal spans; the last
    run is executed twice to show that a repeated run adds nothing.
    """
    work = work or work_folder(spark, "incremental_geolocate")
    lookups = read_lookups(spark, root)
    lo, hi = lookups.agg(F.min("ingest_time"), F.max("ingest_time")).first()
    if lo is None:
        return spark.createDataFrame([], "request_id bigint, ingest_time timestamp, status string, country_name string, city_name string")
    step = (hi - lo) / runs
    cutoffs = [lo + step * (i + 1) for i in range(runs - 1)] + [hi]
    for cutoff in cutoffs + [hi]:
        L.incremental_run(spark, lookups, root, f"{work}/output", cutoff)
    return L.incremental_output(spark, f"{work}/output")
