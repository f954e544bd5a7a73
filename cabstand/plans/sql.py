"""Independent DuckDB reference queries that define the load jobs' expected results for tests."""

from cabstand.functions.sql import (
    INT32_RANGE_PREDICATE,
    LOADED_TRIPS_CTE,
    MONTHLY_FILENAME_PATTERN,
    STANDARD_PAYMENTS,
    VENDOR_NAME,
    build_calendar_query,
    round_to_cents,
    clean_label,
    is_finite,
)
from cabstand.schemas import AMOUNTS, CALENDAR_PARTS, TRIP_KEYS

FILE_MANIFEST = f"""
SELECT object_key, string_split(object_key, '/')[-1] AS file_name, size_bytes,
    CASE WHEN regexp_full_match(lower(file_name), {MONTHLY_FILENAME_PATTERN}) AND file_name[17:20] <> '0000'
        THEN try_cast(file_name[17:23] || '-01' AS DATE) END AS source_month
FROM landed_objects WHERE ends_with(lower(object_key), '.parquet')"""

_MONTHS = f"""
months AS (
    SELECT file_name, published_at, try_cast(file_name[17:23] || '-01' AS DATE) AS source_month,
        file_name IN (SELECT object_key FROM landed_objects) AS listed,
        (SELECT count(*) FROM yellow_trips WHERE source_file = file_name) AS trips
    FROM published_files WHERE regexp_full_match(file_name, {MONTHLY_FILENAME_PATTERN})
)"""

BACKFILLED_MONTHS = f"""
WITH {_MONTHS},
available AS (
    SELECT * FROM months WHERE published_at <= '2025-01-09' AND source_month < '2025-01-01'
)
SELECT source_month, file_name, if(listed, 'held', 'landed') AS action,
    if(listed, 0, trips) AS rows_written
FROM available
WHERE year(source_month) = 2024 OR source_month = (SELECT max(source_month) FROM available)"""

MONTHLY_LANDINGS = f"""
WITH {_MONTHS},
picks AS (
    SELECT run::DATE AS run_date, months.*
    FROM generate_series(DATE '2024-10-01', DATE '2025-03-01', INTERVAL 1 MONTH) AS runs(run)
    LEFT JOIN months ON published_at <= run AND source_month < run
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY source_month DESC) = 1
),
actions AS (
    SELECT *, CASE WHEN file_name IS NULL THEN 'none'
        WHEN listed OR run_date > min(run_date) OVER (PARTITION BY file_name) THEN 'held'
        ELSE 'landed' END AS action
    FROM picks
)
SELECT run_date, file_name, action, if(action = 'landed', trips, 0) AS rows_written FROM actions"""

CATCH_UP_FILES = """
SELECT source_file, if(listed, 'held', 'landed') AS action, count(*) AS source_rows,
    count(*) FILTER (NOT listed) AS rows_written
FROM (SELECT *, source_file IN (SELECT object_key FROM landed_objects) AS listed FROM yellow_trips)
GROUP BY source_file, listed"""

REPLACED_FILES = """
WITH held(source_file, pickup, action) AS (
    SELECT source_file, tpep_pickup_datetime,
        if(source_file IN (SELECT source_file FROM yellow_trips_early), 'replaced', 'added')
    FROM yellow_trips
    UNION ALL
    SELECT source_file, tpep_pickup_datetime, 'kept'
    FROM yellow_trips_early ANTI JOIN yellow_trips USING (source_file)
)
SELECT source_file, action, count(*) AS row_count,
    min(pickup) AS first_pickup, max(pickup) AS last_pickup
FROM held GROUP BY ALL"""

FILES_AFTER_NAMED_MONTH = """
WITH named AS (SELECT * FROM yellow_trips WHERE source_file = 'yellow_tripdata_2024-08.parquet')
SELECT source_file, true AS published, count(*) AS row_count FROM named GROUP BY source_file
UNION ALL
SELECT source_file, false, count(*)
FROM yellow_trips_early ANTI JOIN named USING (source_file) GROUP BY source_file"""


def _csv_field(name: str) -> str:
    raw_field = f"fields[list_position(names, '{name}')]"
    if name in AMOUNTS:
        value = f"try_cast({raw_field} AS DOUBLE)"
        pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
        is_valid = f"regexp_full_match({raw_field}, '{pattern}') AND isfinite({value})"
    elif name.endswith("datetime"):
        value = f"try_strptime({raw_field}, '%Y-%m-%d %H:%M:%S')"
        is_valid = f"strftime({value}, '%Y-%m-%d %H:%M:%S') = {raw_field} AND year({value}) >= 1"
    else:
        value = f"try_cast({raw_field} AS BIGINT)"
        is_valid = f"regexp_full_match({raw_field}, '[+-]?[0-9]+')"
    return f"CASE WHEN {is_valid} THEN {value} END AS {name}"


CONVERTED_CSV_TRIPS = f"""
WITH parts AS (
    SELECT source_file, line_no, [trim(f, ' ') FOR f IN string_split(line_text, ',')] AS fields
    FROM trip_csv_lines
),
headers AS (SELECT source_file, [lower(f) FOR f IN fields] AS names FROM parts WHERE line_no = 1)
SELECT source_file, line_no, {", ".join(map(_csv_field, TRIP_KEYS + AMOUNTS))}
FROM parts JOIN headers USING (source_file)
WHERE line_no <> 1 AND len(fields) = len(names)"""

REJECTED_CSV_LINES = """
SELECT body.*, if(header.line_no IS NULL, 'no_header', 'field_count') AS reason
FROM (FROM trip_csv_lines WHERE line_no <> 1) body
LEFT JOIN (FROM trip_csv_lines WHERE line_no = 1) header ON header.source_file = body.source_file
WHERE len(string_split(body.line_text, ','))
    IS DISTINCT FROM len(string_split(header.line_text, ','))"""

DATABASE_FILES = f"""
SELECT source_file, count(*) AS row_count,
    count(*) FILTER {is_finite("total_amount")} AS total_count,
    min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM yellow_trips GROUP BY source_file"""

EXTRACTED_TRIPS = f"""
SELECT {", ".join(TRIP_KEYS)}, {", ".join(f"{round_to_cents(name, 20)} AS {name}" for name in AMOUNTS)}
FROM yellow_trips"""

CREATED_COLUMNS = f"""
WITH layouts(table_name, names) AS (VALUES
    ('dimension_vendor', ['id_vendor', 'vendor_name']),
    ('dimension_time', ['id_time'] || {list(CALENDAR_PARTS)}),
    ('dimension_zone', ['id_zone', 'borough', 'name_zone', 'service_zone']),
    ('dimension_payment', ['id_payment_type', 'payment_method']),
    ('fact_yellow_taxi', ['id_vendor', 'id_time_pickup', 'id_time_dropoff', 'id_zone_pickup',
        'id_zone_dropoff', 'id_payment_type'] || {list(AMOUNTS)})
)
SELECT table_name, column_name, list_position(names, column_name)::INT AS ordinal,
    CASE WHEN starts_with(column_name, 'id_') THEN 'bigint'
        WHEN table_name = 'dimension_time' THEN 'int'
        WHEN table_name = 'fact_yellow_taxi' THEN 'decimal(10,2)' ELSE 'string' END AS data_type,
    if(table_name = 'dimension_vendor', (SELECT count(*) FROM dimension_vendor), 0) AS row_count
FROM (SELECT *, unnest(names) AS column_name FROM layouts)"""

BUILT_STAR = f"""
WITH {LOADED_TRIPS_CTE}
SELECT 'fact_yellow_taxi' AS table_name, count(*) AS row_count,
    coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue
FROM facts
UNION ALL SELECT 'dimension_vendor', count(DISTINCT vendorid), NULL FROM yellow_trips
UNION ALL SELECT 'dimension_time', count(*), NULL FROM instants
UNION ALL SELECT 'dimension_zone', count(*), NULL FROM zone_lookup
UNION ALL SELECT 'dimension_payment', 6, NULL
UNION ALL SELECT 'quarantine', count(*), NULL FROM screened WHERE rejected"""

RECONCILED_FILES = f"""
WITH {LOADED_TRIPS_CTE}
SELECT source_file, count(*) AS trips, count(*) FILTER (NOT rejected) AS facts,
    count(*) FILTER (rejected) AS rejects, true AS balanced
FROM screened GROUP BY source_file"""

STAR_GROWTH = f"""
WITH {LOADED_TRIPS_CTE},
zones AS (SELECT id_zone FROM dimension_zone UNION SELECT locationid FROM zone_lookup),
codes AS (SELECT id_payment_type FROM dimension_payment UNION SELECT * FROM range(6)),
growth(table_name, rows_before, rows_added) AS (
    SELECT 'dimension_vendor', (SELECT count(*) FROM dimension_vendor), count(DISTINCT vendorid)
    FROM yellow_trips ANTI JOIN dimension_vendor ON vendorid = id_vendor
    UNION ALL SELECT 'dimension_time', (SELECT count(*) FROM dimension_time), count(*)
    FROM instants ANTI JOIN dimension_time USING (id_time)
    UNION ALL SELECT 'dimension_zone', (SELECT count(*) FROM dimension_zone), count(*)
    FROM zone_lookup ANTI JOIN dimension_zone ON locationid = id_zone
    UNION ALL SELECT 'dimension_payment', (SELECT count(*) FROM dimension_payment), count(*)
    FROM {STANDARD_PAYMENTS} ANTI JOIN dimension_payment USING (id_payment_type)
    UNION ALL SELECT 'fact_yellow_taxi', (SELECT count(*) FROM fact_yellow_taxi), count(*)
    FROM flagged
    WHERE NOT (null_key OR time_overflow OR amount_overflow) AND payment_type IN (FROM codes)
        AND pulocationid IN (FROM zones) AND dolocationid IN (FROM zones)
)
SELECT *, rows_before + rows_added AS rows_after FROM growth"""

STRICT_LOAD_ATTEMPTS = f"""
WITH {LOADED_TRIPS_CTE}
SELECT 1 AS attempt, count(*) AS offered_rows, count(*) FILTER (null_key) AS null_key_rows,
    count(*) FILTER (unknown_payment OR unknown_zone) AS unknown_key_rows,
    count(*) FILTER (time_overflow OR amount_overflow) AS overflow_rows,
    count(*) FILTER (rejected) = 0 AS committed, if(committed, count(*), 0) AS facts_after
FROM screened
UNION ALL SELECT 2, count(*), 0, 0, 0, true, count(*) FROM facts"""

RELOADED_MONTHS = f"""
WITH editions AS (
    SELECT * FROM yellow_trips
    UNION ALL BY NAME SELECT * FROM yellow_trips_early ANTI JOIN yellow_trips USING (source_file)
),
{LOADED_TRIPS_CTE.replace("FROM yellow_trips", "FROM editions")}
SELECT source_file, count(*) AS fact_count,
    coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue,
    source_file IN (
        SELECT source_file FROM yellow_trips INTERSECT SELECT source_file FROM yellow_trips_early
    ) AS replaced
FROM facts GROUP BY source_file"""

REVENUE_FROM_FILES = f"""
WITH {LOADED_TRIPS_CTE}
SELECT {VENDOR_NAME} AS vendor_name, payment_method, count(*) AS trip_count,
    count(*) FILTER (total_amount = 0) AS cancelled_count,
    coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue
FROM (SELECT id_vendor AS vendorid, * FROM facts) JOIN {STANDARD_PAYMENTS} USING (id_payment_type)
GROUP BY 1, 2"""

LOADED_FACTS = f"WITH {LOADED_TRIPS_CTE} SELECT * EXCLUDE (source_file) FROM facts"

QUARANTINED_TRIPS = f"""
WITH {LOADED_TRIPS_CTE}
SELECT source_file, {", ".join(TRIP_KEYS)}, total_amount,
    null_key, unknown_payment, unknown_zone, time_overflow, amount_overflow
FROM screened WHERE rejected"""

RECOVERED_TRIPS = f"""
WITH {LOADED_TRIPS_CTE},
outdated AS (SELECT id_zone FROM dimension_zone),
updated AS (FROM outdated UNION SELECT locationid FROM zone_lookup),
judged AS (
    SELECT source_file, {round_to_cents("total_amount")} AS total,
        NOT (null_key OR unknown_payment OR time_overflow OR amount_overflow) AS sound,
        (sound AND pulocationid IN (FROM outdated) AND dolocationid IN (FROM outdated)) IS TRUE
            AS at_first,
        (sound AND pulocationid IN (FROM updated) AND dolocationid IN (FROM updated)) IS TRUE
            AS at_last
    FROM flagged
)
SELECT source_file, count(*) FILTER (at_first) AS loaded_count,
    count(*) FILTER (at_last AND NOT at_first) AS recovered_count,
    count(*) FILTER (NOT at_last) AS rejected_count,
    coalesce(sum(total) FILTER (at_last AND NOT at_first), 0)::DECIMAL(20, 2) AS recovered_revenue
FROM judged GROUP BY source_file"""

ADDED_TIMES = f"""
WITH {LOADED_TRIPS_CTE}
{build_calendar_query("instants ANTI JOIN dimension_time USING (id_time)")}"""

MERGED_VENDORS = f"""
SELECT *, false AS added FROM dimension_vendor
UNION ALL
SELECT DISTINCT vendorid, {VENDOR_NAME}, true
FROM yellow_trips ANTI JOIN dimension_vendor ON vendorid = id_vendor WHERE vendorid IS NOT NULL"""

ZONE_MEMBERS = f"""
SELECT locationid AS id_zone, {clean_label("borough")} AS borough,
    {clean_label("zone")} AS name_zone, {clean_label("service_zone")} AS service_zone
FROM zone_lookup"""

ZONE_DIFFERENCES = f"""
SELECT coalesce(held.id_zone, offered.id_zone) AS id_zone,
    CASE WHEN count(held.id_zone) = 0 THEN 'added'
        WHEN count(offered.id_zone) = 0 THEN 'retired'
        WHEN bool_or(held.borough IS DISTINCT FROM offered.borough
            OR held.name_zone IS DISTINCT FROM offered.name_zone
            OR held.service_zone IS DISTINCT FROM offered.service_zone) THEN 'differs'
        ELSE 'same' END AS status,
    count(*) AS rows_after, any_value(offered.name_zone) AS lookup_name
FROM (SELECT * FROM dimension_zone WHERE id_zone IS NOT NULL) held
FULL JOIN ({ZONE_MEMBERS}) offered ON held.id_zone = offered.id_zone
GROUP BY 1"""

MERGED_PAYMENTS = f"""
WITH members AS (
    SELECT *, false AS added FROM dimension_payment
    UNION ALL
    SELECT *, true FROM {STANDARD_PAYMENTS} ANTI JOIN dimension_payment USING (id_payment_type)
)
SELECT *, (SELECT count(*) FROM yellow_trips WHERE payment_type = id_payment_type) AS trip_count
FROM members"""

FACTS_AFTER_CASCADE = """
WITH vendors AS (
    SELECT id_vendor FROM dimension_vendor SEMI JOIN dimension_deletes USING (id_vendor)
),
times AS (SELECT id_time FROM dimension_time SEMI JOIN dimension_deletes USING (id_time)),
zones AS (SELECT id_zone FROM dimension_zone SEMI JOIN dimension_deletes USING (id_zone))
SELECT * FROM fact_yellow_taxi
WHERE (id_vendor IN (FROM vendors)
    OR id_time_pickup IN (FROM times) OR id_time_dropoff IN (FROM times)
    OR id_zone_pickup IN (FROM zones) OR id_zone_dropoff IN (FROM zones)) IS NOT TRUE"""

FACTS_WITH_CLEARED_PAYMENTS = """
WITH removed AS (
    SELECT id_payment_type
    FROM dimension_payment SEMI JOIN dimension_deletes USING (id_payment_type)
)
SELECT * REPLACE (CASE WHEN NOT cleared THEN id_payment_type END AS id_payment_type)
FROM (SELECT *, (id_payment_type IN (FROM removed)) IS TRUE AS cleared FROM fact_yellow_taxi)"""

REPAIRED_TIMES = f"""
WITH usable AS (SELECT DISTINCT id_time FROM dimension_time WHERE id_time {INT32_RANGE_PREDICATE})
SELECT truth.*, count(*) AS stored_rows,
    count(*) FILTER (
        {" OR ".join(f"held.{part} IS DISTINCT FROM truth.{part}" for part in CALENDAR_PARTS)}
    ) AS wrong_rows
FROM ({build_calendar_query("usable")}) truth JOIN dimension_time held ON held.id_time = truth.id_time
GROUP BY ALL HAVING stored_rows > 1 OR wrong_rows > 0"""

UNUSED_TIMES = """
SELECT id_time, count(*) AS rows_removed
FROM dimension_time
ANTI JOIN fact_yellow_taxi starts ON id_time = starts.id_time_pickup
ANTI JOIN fact_yellow_taxi ends ON id_time = ends.id_time_dropoff
WHERE id_time IS NOT NULL GROUP BY id_time"""
