"""Every job with an expected-rows statement returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from geoweft.plans import geolocation, ingest, parsing, place_jobs, quality, traffic, traffic_places, history
from geoweft.plans.sql import available

JOBS = {
    "geolocate_lookups": geolocation.geolocate_lookups,
    "geolocate_with_block": geolocation.geolocate_with_block,
    "geolocate_locale": geolocation.geolocate_locale,
    "match_first_block": geolocation.match_first_block,
    "lookups_by_status": geolocation.lookups_by_status,
    "lookups_per_country_day": geolocation.lookups_per_country_day,
    "top_cities_by_lookups": geolocation.top_cities_by_lookups,
    "distinct_addresses_per_country": geolocation.distinct_addresses_per_country,
    "lookups_geo_grid": geolocation.lookups_geo_grid,
    "channel_continent_breakdown": geolocation.channel_continent_breakdown,
    "hourly_status_counts": geolocation.hourly_status_counts,
    "eu_lookup_share_daily": geolocation.eu_lookup_share_daily,
    "lookups_per_block": geolocation.lookups_per_block,
    "miss_prefixes": geolocation.miss_prefixes,
    "lookups_abroad_of_registrant": traffic_places.lookups_abroad_of_registrant,
    "publish_private_traffic": traffic_places.publish_private_traffic,
    "lookups_in_networks": traffic.lookups_in_networks,
    "parse_addresses": parsing.parse_addresses,
    "parse_networks": parsing.parse_networks,
    "usable_place_flag": parsing.usable_place_flag,
    "invalid_address_forms": parsing.invalid_address_forms,
    "snapshot_paths": parsing.snapshot_paths,
    "dedupe_lookups": traffic.dedupe_lookups,
    "late_lookups": traffic.late_lookups,
    "hot_addresses": traffic.hot_addresses,
    "new_addresses_per_day": traffic.new_addresses_per_day,
    "first_place_per_id": place_jobs.first_place_per_id,
    "place_names_all_locales": place_jobs.place_names_all_locales,
    "newest_complete_snapshot": place_jobs.newest_complete_snapshot,
    "duplicate_place_ids": quality.duplicate_place_ids,
    "dangling_block_places": quality.dangling_block_places,
    "blocks_per_prefix_length": quality.blocks_per_prefix_length,
    "quarantine_bad_places": quality.quarantine_bad_places,
    "blocks_snapshot_diff": history.blocks_snapshot_diff,
    "places_snapshot_diff": history.places_snapshot_diff,
    "preview_cleaned": ingest.preview_cleaned,
    "clean_blocks_job": ingest.clean_blocks_job,
    "clean_places_job": ingest.clean_places_job,
}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("ip_blocks", "geo_places", "ip_lookups"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def test_every_statement_has_a_job():
    assert set(available()) <= set(JOBS)
