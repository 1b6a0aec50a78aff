"""Histories, the place dimension and the block quarantine, compared with plain Python over the same rows."""

from __future__ import annotations

import ipaddress
import re

import pytest
from pyspark.sql import functions as F

from geoweft.plans import history, quality
from geoweft.sources.tables import NAME_COLUMNS, read_blocks, read_places

from .conftest import assert_same_rows

OCTET = r"(?:0|[1-9][0-9]{0,2})"
NETWORK = re.compile(rf"{OCTET}(?:\.{OCTET}){{3}}(?:/(?:0|[1-9][0-9]?))?")


def canonical(text):
    if text is None or not NETWORK.fullmatch(text):
        return None
    try:
        return str(ipaddress.IPv4Network(text, strict=False))
    except ValueError:
        return None


def states(rows, key, values):
    """Per snapshot date: key -> values of its first row in source order."""
    out = {r.snapshot_date: {} for r in rows}
    for r in sorted(rows, key=lambda r: r.ord):
        if key(r) is not None:
            out[r.snapshot_date].setdefault(key(r), tuple(r[v] for v in values))
    return out


def intervals(by_date):
    done, current = [], {}
    for d, state in sorted(by_date.items()):
        for k in [k for k, (_, v) in current.items() if state.get(k) != v]:
            start, v = current.pop(k)
            done.append((*k, start, d, *v))
        for k, v in state.items():
            current.setdefault(k, (d, v))
    return done + [(*k, start, None, *v) for k, (start, v) in current.items()]


def block_intervals(rows):
    return intervals(states(rows, lambda r: canonical(r.network) and (canonical(r.network),), ["geoname_id", "latitude", "longitude"]))


def place_key(r):
    return None if r.geoname_id is None else (r.geoname_id, r.locale_code)


def dimension(rows):
    table = {}
    for d, state in sorted(states(rows, place_key, NAME_COLUMNS).items()):
        locales = {k[1] for k in state}
        table = {k: v for k, v in table.items() if k[1] not in locales or k in state}
        for k, names in state.items():
            old = table.get(k)
            table[k] = (names, old[1] if old else d, old[2] if old and old[0] == names else d)
    return [(*k, *names, first, changed) for k, (names, first, changed) in table.items()]


@pytest.fixture
def growing(spark, data_root, tmp_path):
    """A table folder and a function that lets it hold only some of the three snapshots."""
    odd = f"{data_root}/odd"

    def hold(*which: int):
        for name, read in (("ip_blocks", read_blocks), ("geo_places", read_places)):
            table = read(spark, odd)
            dates = sorted(r[0] for r in table.select("snapshot_date").distinct().collect())
            table.filter(F.col("snapshot_date").isin([dates[i] for i in which])).write.mode("overwrite").parquet(f"{tmp_path}/{name}.parquet")

    return str(tmp_path), hold


JOBS = {
    "blocks": (history.block_history_intervals, read_blocks, block_intervals),
    "places": (history.place_history_intervals, read_places, lambda rows: intervals(states(rows, place_key, NAME_COLUMNS))),
    "dimension": (history.merge_place_dimension, read_places, dimension),
}


@pytest.mark.parametrize("name", JOBS)
def test_new_and_late_snapshots_extend_what_is_stored(spark, growing, name, monkeypatch):
    root, hold = growing
    job, read, expected = JOBS[name]
    applied = []
    mark = history.mark_date
    monkeypatch.setattr(history, "mark_date", lambda s, t, d, done, n: (done and applied.append(d), mark(s, t, d, done, n)))
    # The middle snapshot arrives last, so the newest is applied again; then nothing is left to do.
    for which, runs in (((0, 2), 2), ((0, 1, 2), 2), ((0, 1, 2), 0)):
        hold(*which)
        applied.clear()
        got = job(spark, root, f"{root}/{name}").collect()
        assert_same_rows([tuple(r) for r in got], expected(read(spark, root).collect()))
        assert len(applied) == runs


def test_blocks_without_network_problems_go_on_to_cleaning(spark, data_root, tmp_path):
    odd = f"{data_root}/odd"
    found = quality.quarantine_bad_blocks(spark, odd, str(tmp_path)).collect()
    rows = read_blocks(spark, odd).collect()
    good = {r.ord for r in rows if canonical(r.network)}
    assert {r.ord for r in spark.read.parquet(f"{tmp_path}/blocks").collect()} == good
    assert {r.ord for r in found if r.reason.startswith("network_")} == {r.ord for r in rows} - good
    assert {r.ord for r in found if r.reason == "geoname_missing"} == {r.ord for r in rows if not r.geoname_id}
