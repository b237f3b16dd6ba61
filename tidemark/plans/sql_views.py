"""Plain SQL (DuckDB dialect) of the models, as named views over the landed tables.

Each job has an equivalent SQL statement written against the landed tables
``site_changes``, ``site_snapshot``, ``profile_landed`` and ``profile_pages``. The
models they build on are defined here once, as common table expressions, and
``with_views`` prefixes a query with the views it needs. Tests run these queries in
DuckDB over the same Parquet files and compare the results with the Spark jobs.
"""

from __future__ import annotations

from collections.abc import Iterable

# name -> (views it reads, SELECT defining it). Insertion order is dependency order.
VIEWS: dict[str, tuple[tuple[str, ...], str]] = {}


def _view(name: str, deps: tuple[str, ...], sql: str) -> None:
    VIEWS[name] = (deps, sql.strip())


_view("feed", (), """
SELECT id, state, state_abb, state_id, county, county_id, ref, operator, name, sqft, lon, lat, type,
       change_seq, op, _ab_cdc_updated_at, _ab_cdc_deleted_at
FROM site_changes
WHERE stream = 'public.sites'
QUALIFY row_number() OVER (PARTITION BY change_seq ORDER BY _airbyte_extracted_at) = 1
""")

_view("latest", ("feed",), """
SELECT * FROM feed
QUALIFY row_number() OVER (PARTITION BY id, county_id ORDER BY _ab_cdc_updated_at DESC, change_seq DESC) = 1
""")

_view("replica", ("latest",), """
SELECT id, state, state_abb, state_id, county, county_id, ref, operator, name, sqft, lon, lat, type,
       _ab_cdc_updated_at, change_seq
FROM latest WHERE op <> 'd'
""")

_view("staged", ("feed",), """
SELECT id, state, state_abb, state_id, county, county_id, ref,
       coalesce(operator, 'Unknown') AS operator,
       ('0x' || substr(md5(coalesce(operator, 'Unknown')), 1, 15))::BIGINT AS operator_key,
       name, sqft, lon, lat, type,
       CAST(DATE '2008-01-01' + CAST(('0x' || substr(md5(id), 1, 15))::BIGINT % 6210 AS INTEGER) AS DATE)
           AS service_start_date,
       _ab_cdc_deleted_at, _ab_cdc_updated_at, change_seq
FROM feed
""")

_view("mapped", (), """
SELECT TRY_CAST(period AS INTEGER) AS year, stateid AS state_abb, state_description AS state,
       TRY_CAST(direct_use AS DECIMAL(18,2)) AS direct_use, direct_use_units,
       TRY_CAST(direct_use_rank AS INTEGER) AS direct_use_rank,
       TRY_CAST(average_retail_price AS DECIMAL(18,2)) AS average_retail_price,
       TRY_CAST(average_retail_price_rank AS INTEGER) AS average_retail_price_rank,
       average_retail_price_units, sync_id, _airbyte_extracted_at, _airbyte_raw_id
FROM profile_landed
WHERE stateid IS NOT NULL AND stateid <> 'US'
""")

_view("sync_rows", ("mapped",), """
SELECT * FROM mapped
QUALIFY row_number() OVER (PARTITION BY sync_id, year, state_abb
                           ORDER BY _airbyte_extracted_at DESC, _airbyte_raw_id DESC) = 1
""")

_view("accepted", ("sync_rows",), """
SELECT r.* FROM sync_rows r
WHERE NOT EXISTS (SELECT 1 FROM sync_rows p WHERE p.sync_id < r.sync_id)
   OR r.year >= (SELECT max(p.year) FROM sync_rows p WHERE p.sync_id < r.sync_id)
""")

_view("metrics", ("accepted",), """
SELECT year, state_abb, state, direct_use, direct_use_units, direct_use_rank,
       average_retail_price, average_retail_price_rank, average_retail_price_units
FROM accepted
QUALIFY row_number() OVER (PARTITION BY year, state_abb ORDER BY sync_id DESC) = 1
""")

_view("wide_metrics", ("metrics",), """
SELECT * FROM metrics WHERE state_abb <> 'US'
""")

_view("sites_wide", ("replica",), """
SELECT id, county, county_id, state, state_abb, state_id,
       second_county, second_county_id, second_state, second_state_abb, second_state_id,
       ref, operator, name, sqft, lon, lat, type
FROM (
  SELECT *,
         row_number() OVER w AS rn,
         lead(county) OVER w AS second_county, lead(county_id) OVER w AS second_county_id,
         lead(state) OVER w AS second_state, lead(state_abb) OVER w AS second_state_abb,
         lead(state_id) OVER w AS second_state_id
  FROM replica
  WINDOW w AS (PARTITION BY id ORDER BY county_id)
) WHERE rn = 1
""")

_view("sites_with_metrics", ("sites_wide", "wide_metrics"), """
SELECT s.id, s.county, s.county_id, s.state, s.state_abb, s.state_id,
       s.county AS second_county, s.county_id AS second_county_id, s.state AS second_state,
       s.state_abb AS second_state_abb, s.state_id AS second_state_id,
       s.ref, s.operator, s.name, s.sqft, s.lon, s.lat, s.type,
       m.state_abb || '-' || CAST(m.year AS VARCHAR) AS eia_sep_state_year,
       m.direct_use AS eia_sep_direct_use, m.direct_use_units AS eia_sep_direct_use_units,
       m.direct_use_rank AS eia_sep_direct_use_rank, m.average_retail_price AS eia_sep_retail_price,
       m.average_retail_price_rank AS eia_sep_average_retail_price_rank,
       m.average_retail_price_units AS eia_sep_average_retail_price_units
FROM sites_wide s
JOIN wide_metrics m ON s.state_abb = m.state_abb AND m.year = (SELECT max(year) FROM wide_metrics)
""")

_view("site_states", ("staged",), """
SELECT DISTINCT TRY_CAST(state_id AS INTEGER) AS state_id, state_abb, state FROM staged WHERE state IS NOT NULL
""")

_view("dim_state", ("site_states", "metrics"), """
SELECT ('0x' || substr(md5('[' || CAST(state_id AS VARCHAR) || ']'), 1, 15))::BIGINT AS state_key,
       state_id, state_abb, state
FROM (
  SELECT state_id, state_abb, state FROM site_states
  UNION ALL
  SELECT CAST((SELECT coalesce(max(state_id), 0) FROM site_states)
              + row_number() OVER (ORDER BY state_abb, state) AS INTEGER),
         state_abb, state
  FROM (SELECT DISTINCT state_abb, state FROM metrics WHERE state IS NOT NULL)
  WHERE state_abb NOT IN (SELECT state_abb FROM site_states)
)
""")

_view("fact", ("staged", "dim_state"), """
SELECT id, state_key, dim_state_id AS state_id, ref, operator_key, name, sqft, lon, lat, type,
       service_start_date, _ab_cdc_updated_at, state_abb
FROM (
  SELECT s.*, d.state_key, d.state_id AS dim_state_id
  FROM staged s LEFT JOIN dim_state d ON s.state_abb = d.state_abb
  WHERE s._ab_cdc_deleted_at IS NULL
)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY service_start_date, _ab_cdc_updated_at,
                           county_id NULLS LAST, change_seq, state_key NULLS LAST) = 1
""")

_view("switches", ("staged",), """
SELECT id, operator_key, operator, _ab_cdc_updated_at AS operator_modified_at
FROM (
  SELECT *, lag(operator_key) OVER w AS prev_key, row_number() OVER w AS rn
  FROM staged WHERE _ab_cdc_deleted_at IS NULL
  WINDOW w AS (PARTITION BY id ORDER BY _ab_cdc_updated_at, change_seq)
) WHERE rn = 1 OR prev_key IS DISTINCT FROM operator_key
""")

_view("operator_firsts", ("staged",), """
SELECT operator_key, operator, _ab_cdc_updated_at AS operator_modified_at
FROM (
  SELECT *, lag(operator) OVER w AS prev_operator, row_number() OVER w AS rn
  FROM staged WHERE _ab_cdc_deleted_at IS NULL
  WINDOW w AS (PARTITION BY operator_key ORDER BY _ab_cdc_updated_at, change_seq)
) WHERE rn = 1 OR prev_operator IS DISTINCT FROM operator
""")

_view("scd", ("staged",), """
WITH versions AS (
  SELECT id, county_id, _ab_cdc_updated_at AS t, change_seq, _ab_cdc_deleted_at IS NULL AS live, operator
  FROM staged
), times AS (
  SELECT DISTINCT id, t FROM versions
), key_state AS (
  SELECT tm.id, tm.t, v.county_id, v.live, v.operator
  FROM times tm JOIN versions v ON v.id IS NOT DISTINCT FROM tm.id AND v.t <= tm.t
  QUALIFY row_number() OVER (PARTITION BY tm.id, tm.t, v.county_id ORDER BY v.t DESC, v.change_seq DESC) = 1
), site_at AS (
  SELECT id, t, bool_or(live) AS present, arg_min(operator, coalesce('0' || county_id, '1')) FILTER (WHERE live) AS operator
  FROM key_state GROUP BY id, t
), points AS (
  SELECT * FROM (
    SELECT id, t, present, CASE WHEN present THEN operator END AS value,
           lag(CASE WHEN present THEN operator END) OVER (PARTITION BY id ORDER BY t) AS prev,
           row_number() OVER (PARTITION BY id ORDER BY t) AS rn
    FROM site_at
  ) WHERE rn = 1 OR prev IS DISTINCT FROM value
)
SELECT id, ('0x' || substr(md5(value), 1, 15))::BIGINT AS operator_key, value AS operator,
       t AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM (SELECT *, lead(t) OVER (PARTITION BY id ORDER BY t) AS valid_to FROM points)
WHERE present
""")


def _closure(names: Iterable[str]) -> list[str]:
    needed: set[str] = set()

    def visit(n: str) -> None:
        if n in needed:
            return
        for d in VIEWS[n][0]:
            visit(d)
        needed.add(n)

    for n in names:
        visit(n)
    return [n for n in VIEWS if n in needed]


def with_views(view: str | None, body: str, extra: Iterable[str] = ()) -> str:
    """``body`` prefixed with the definitions of ``view``, ``extra`` and their inputs."""
    names = ([view] if view else []) + list(extra)
    if not names:
        return body.strip()
    ctes = ",\n".join(f"{n} AS (\n{VIEWS[n][1]}\n)" for n in _closure(names))
    body = body.strip()
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def view_sql(view: str) -> str:
    """A query returning the rows of one view."""
    return with_views(view, f"SELECT * FROM {view}")
