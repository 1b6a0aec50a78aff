"""The daily refresh, the cleaning command line and curated publishing, end to end on small inputs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from geoweft.plans import ingest
from geoweft.sources.tables import read_archives, read_blocks, read_places


@pytest.fixture(scope="module")
def refreshed(spark, data_root):
    folder = os.path.join(data_root, "odd")
    raw, curated = tempfile.mkdtemp(prefix="raw-"), tempfile.mkdtemp(prefix="curated-")
    summary = {r.snapshot_date: r for r in ingest.refresh(spark, read_archives(spark, folder), raw, curated).collect()}
    return folder, raw, curated, summary


def test_clean_job_command_line(spark, refreshed):
    _folder, raw, _curated, summary = refreshed
    d = min(summary)
    target = tempfile.mkdtemp(prefix="served-")
    args = ["clean", "blocks", "--year", f"{d.year}", "--month", f"{d.month:02d}", "--day", f"{d.day:02d}", "--source-root", raw, "--target", target]
    assert ingest.main(args) == 0
    served = spark.read.parquet(f"{target}/ipv4_table")
    assert served.columns == ["network", "geoname_id", "latitude", "longitude"]
    assert served.count() == summary[d].block_rows
    with pytest.raises(Exception):
        ingest.main(["clean", "blocks", "--year", "1999", "--month", "01", "--day", "01", "--source-root", raw, "--target", target])


def test_publish_replaces_only_its_date(spark, sf0001):
    curated = tempfile.mkdtemp(prefix="curated-")
    blocks, places = read_blocks(spark, sf0001), read_places(spark, sf0001)
    ingest.publish_snapshot(blocks, places, curated, dt.date(2026, 12, 1))
    ingest.publish_snapshot(blocks, places, curated, dt.date(2026, 12, 2))
    ingest.publish_snapshot(blocks, places, curated, dt.date(2026, 12, 2))
    counts = {(r.table_name, r.snapshot_date): r.row_count for r in ingest.curated_counts(spark, curated).collect()}
    for d in (dt.date(2026, 12, 1), dt.date(2026, 12, 2)):
        assert counts[("blocks", d)] == blocks.filter(F.col("snapshot_date") == d).count()
    with pytest.raises(ValueError):
        ingest.publish_snapshot(blocks, places, curated, dt.date(2026, 12, 4))
    assert ("blocks", dt.date(2026, 12, 4)) not in {(r.table_name, r.snapshot_date) for r in ingest.curated_counts(spark, curated).collect()}
