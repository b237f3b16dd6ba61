"""Declared schemas of the landed inputs and the column lists of the models.

Inputs are always read with these schemas, never inferred: site and county codes
are zero-padded text and would lose their leading zeros if typed as numbers.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampType()
DEC = T.DecimalType(18, 2)

# The 13 business columns of the source site table, in its DDL order.
SITE_COLUMNS = [
    "id", "state", "state_abb", "state_id", "county", "county_id",
    "ref", "operator", "name", "sqft", "lon", "lat", "type",
]
SITE_KEY = ["id", "county_id"]

# Site attributes compared between consecutive versions of one key.
SITE_ATTRIBUTES = [
    "state", "state_abb", "state_id", "county", "ref", "operator",
    "name", "sqft", "lon", "lat", "type",
]

SITE_FIELDS = [
    T.StructField("id", S), T.StructField("state", S), T.StructField("state_abb", S),
    T.StructField("state_id", S), T.StructField("county", S), T.StructField("county_id", S),
    T.StructField("ref", S), T.StructField("operator", S), T.StructField("name", S),
    T.StructField("sqft", DEC), T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()), T.StructField("type", S),
]

# Decoded change records as landed by the replication connector, all streams.
SITE_CHANGES = T.StructType(
    [T.StructField("change_seq", T.LongType()), T.StructField("stream", S), T.StructField("op", S)]
    + SITE_FIELDS
    + [
        T.StructField("_ab_cdc_updated_at", TS),
        T.StructField("_ab_cdc_deleted_at", TS),
        T.StructField("_airbyte_extracted_at", TS),
    ]
)

# Text export of the source table; every field is a string, `operator` before `ref`.
SNAPSHOT_COLUMNS = [
    "id", "state", "state_abb", "state_id", "county", "county_id",
    "operator", "ref", "name", "sqft", "lon", "lat", "type",
]
SITE_SNAPSHOT = T.StructType([T.StructField(c, S) for c in SNAPSHOT_COLUMNS])

# Landed API records of the annual state energy profile, values as text.
PROFILE_VALUE_COLUMNS = [
    "period", "stateid", "state_description",
    "direct_use", "direct_use_rank", "direct_use_units",
    "average_retail_price", "average_retail_price_rank", "average_retail_price_units",
]
PROFILE_LANDED = T.StructType(
    [
        T.StructField("_airbyte_raw_id", S),
        T.StructField("_airbyte_extracted_at", TS),
        T.StructField("sync_id", T.LongType()),
    ]
    + [T.StructField(c, S) for c in PROFILE_VALUE_COLUMNS]
)

# Raw responses of API page requests.
PROFILE_PAGES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("fetched_at", TS),
        T.StructField("url", S),
        T.StructField("page_offset", T.IntegerType()),
        T.StructField("page_length", T.IntegerType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", S),
    ]
)

INPUT_SCHEMAS = {
    "site_changes": SITE_CHANGES,
    "site_snapshot": SITE_SNAPSHOT,
    "profile_landed": PROFILE_LANDED,
    "profile_pages": PROFILE_PAGES,
}

# Columns of the decoded, distinct change feed of the site table.
FEED_COLUMNS = SITE_COLUMNS + ["change_seq", "op", "_ab_cdc_updated_at", "_ab_cdc_deleted_at"]

# Current-state replica: the site row of each live key plus its version.
REPLICA_COLUMNS = SITE_COLUMNS + ["_ab_cdc_updated_at", "change_seq"]

# Append-only history, tombstones kept.
HISTORY_COLUMNS = SITE_COLUMNS + ["_ab_cdc_deleted_at", "_ab_cdc_updated_at", "change_seq"]

# Staged history with derived operator key and synthetic start date.
STAGED_HISTORY_COLUMNS = [
    "id", "state", "state_abb", "state_id", "county", "county_id", "ref",
    "operator", "operator_key", "name", "sqft", "lon", "lat", "type",
    "service_start_date", "_ab_cdc_deleted_at", "_ab_cdc_updated_at", "change_seq",
]

# Staged annual state metrics.
METRIC_COLUMNS = [
    "year", "state_abb", "state", "direct_use", "direct_use_units", "direct_use_rank",
    "average_retail_price", "average_retail_price_rank", "average_retail_price_units",
]
METRIC_KEY = ["year", "state_abb"]

SITES_WIDE_COLUMNS = [
    "id", "county", "county_id", "state", "state_abb", "state_id",
    "second_county", "second_county_id", "second_state", "second_state_abb", "second_state_id",
    "ref", "operator", "name", "sqft", "lon", "lat", "type",
]

FACT_NEW_SITES_COLUMNS = [
    "id", "state_key", "state_id", "ref", "operator_key", "name", "sqft",
    "lon", "lat", "type", "service_start_date", "_ab_cdc_updated_at",
]
