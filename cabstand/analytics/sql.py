"""The analyses stated independently in DuckDB SQL. The tests compare the two."""

from cabstand.functions.sql import TRIP_MICROS, VENDOR_NAME

PICKUPS_CTE = """
pickups AS (
    SELECT pulocationid, tpep_pickup_datetime AS pickup, total_amount
    FROM yellow_trips WHERE pulocationid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
)"""

ROUTES_CTE = """
routes AS (
    SELECT pulocationid, dolocationid, count(*) AS trip_count
    FROM yellow_trips WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL GROUP BY ALL
)"""

TOP_ZONES_BY_HOUR = f"""
WITH {PICKUPS_CTE},
counts AS (
    SELECT isodow(pickup)::INT AS weekday, hour(pickup)::INT AS hour, pulocationid,
        count(*) AS trip_count
    FROM pickups GROUP BY ALL
)
SELECT weekday, hour,
    row_number() OVER (slot ORDER BY trip_count DESC, pulocationid)::INT AS place,
    pulocationid, trip_count, trip_count / sum(trip_count) OVER slot AS share
FROM counts WINDOW slot AS (PARTITION BY weekday, hour)
QUALIFY place <= 10"""

DEMAND_SPIKES = f"""
WITH {PICKUPS_CTE},
daily AS (
    SELECT pulocationid, pickup::DATE AS pickup_date, count(*) AS trip_count
    FROM pickups GROUP BY ALL
)
SELECT own.pulocationid, own.pickup_date, own.trip_count,
    coalesce(sum(other.trip_count), 0) / 8 AS baseline
FROM (
    SELECT *, pickup_date + unnest([-28, -21, -14, -7, 7, 14, 21, 28]) AS compared
    FROM daily WHERE trip_count >= 5
) own
LEFT JOIN daily other ON other.pulocationid = own.pulocationid AND other.pickup_date = compared
GROUP BY 1, 2, 3 HAVING own.trip_count > 4 * baseline"""

ZONE_HOURLY_BALANCE = """
WITH events(zone_id, moment, change) AS (
    SELECT pulocationid, tpep_pickup_datetime, -1 FROM yellow_trips
    UNION ALL SELECT dolocationid, tpep_dropoff_datetime, 1 FROM yellow_trips
),
hourly AS (
    SELECT zone_id, moment::DATE + to_hours(hour(moment)) AS hour_start,
        count(*) FILTER (change < 0) AS pickups, count(*) FILTER (change > 0) AS dropoffs
    FROM events WHERE zone_id IS NOT NULL AND moment IS NOT NULL GROUP BY ALL
)
SELECT *,
    sum(dropoffs - pickups) OVER (PARTITION BY zone_id, hour_start::DATE ORDER BY hour_start)
        ::BIGINT AS day_balance
FROM hourly"""

ZONE_FLOW_MATRIX = f"""
WITH {ROUTES_CTE}
SELECT r.pulocationid, r.dolocationid, origin.zone AS zone_pickup, destination.zone AS zone_dropoff,
    r.trip_count,
    r.trip_count / sum(r.trip_count) OVER (PARTITION BY r.pulocationid) AS origin_share,
    coalesce(back.trip_count, 0) AS return_count
FROM routes r
JOIN zone_lookup origin ON origin.locationid = r.pulocationid
JOIN zone_lookup destination ON destination.locationid = r.dolocationid
LEFT JOIN routes back ON back.pulocationid = r.dolocationid
    AND back.dolocationid = r.pulocationid"""

ZONE_CATCHMENTS = f"""
WITH RECURSIVE {ROUTES_CTE},
main AS (
    SELECT pulocationid AS zone_id,
        first(dolocationid ORDER BY trip_count DESC, dolocationid) AS main_destination
    FROM routes WHERE pulocationid <> dolocationid GROUP BY 1
),
links(a, b) AS (FROM main UNION SELECT main_destination, zone_id FROM main),
reach(zone_id, other) AS (
    SELECT DISTINCT zone_id, zone_id
    FROM (SELECT unnest([pulocationid, dolocationid]) AS zone_id FROM routes)
    UNION SELECT zone_id, b FROM reach JOIN links ON a = other
)
SELECT zone_id, main_destination, min(other) AS catchment_id, count(*) AS catchment_size
FROM reach LEFT JOIN main USING (zone_id) GROUP BY ALL"""

OBSERVED_LEGS = f"""
SELECT pulocationid AS source, dolocationid AS target,
    list_sort(list({TRIP_MICROS} // 1000000))[(count(*) + 1) // 2] AS cost
FROM yellow_trips WHERE pulocationid <> dolocationid AND {TRIP_MICROS} >= 1000000
GROUP BY 1, 2 HAVING count(*) >= 3"""

VENDOR_TRIP_DURATIONS = f"""
SELECT {VENDOR_NAME} AS vendor_name, hour(tpep_pickup_datetime)::INT AS hour,
    count(*) AS trip_count, sum(micros) / 1000000 / count(*) AS mean_seconds,
    list_sort(list(micros))[(count(*) + 1) // 2] / 1000000 AS median_seconds,
    list_sort(list(micros))[(count(*) * 9 + 9) // 10] / 1000000 AS p90_seconds
FROM (SELECT *, {TRIP_MICROS} AS micros FROM yellow_trips) WHERE micros > 0 GROUP BY 1, 2"""

PEAK_CONCURRENT_TRIPS = """
WITH events AS (
    SELECT vendorid, unnest([tpep_pickup_datetime, tpep_dropoff_datetime]) AS moment,
        unnest([1, -1]) AS change
    FROM yellow_trips WHERE vendorid IS NOT NULL AND tpep_dropoff_datetime > tpep_pickup_datetime
)
SELECT vendorid, moment::DATE AS pickup_date, count(*) AS trip_count,
    max(under_way)::BIGINT AS peak_trips, first(moment ORDER BY under_way DESC, moment) AS peak_at
FROM (SELECT *, sum(change) OVER (PARTITION BY vendorid ORDER BY moment) AS under_way FROM events)
WHERE change = 1 GROUP BY 1, 2"""

VENDOR_WAIT_GAPS = """
WITH pickups AS (
    SELECT vendorid, pulocationid AS zone_id, epoch_us(tpep_pickup_datetime) AS moment
    FROM yellow_trips WHERE vendorid IS NOT NULL AND zone_id IS NOT NULL AND moment IS NOT NULL
),
dropoffs AS (
    SELECT vendorid, dolocationid AS zone_id, epoch_us(tpep_dropoff_datetime) AS moment
    FROM yellow_trips WHERE vendorid IS NOT NULL AND zone_id IS NOT NULL AND moment IS NOT NULL
),
gaps AS (
    SELECT p.vendorid, p.zone_id,
        CASE WHEN p.moment - d.moment <= 3600000000 THEN p.moment - d.moment END AS gap
    FROM pickups p ASOF LEFT JOIN dropoffs d
        ON p.vendorid = d.vendorid AND p.zone_id = d.zone_id AND p.moment > d.moment
)
SELECT vendorid, zone_id, count(*) AS pickup_count, count(gap) AS matched_count,
    sum(gap) / 1000000 / count(gap) AS mean_gap_seconds, max(gap) / 1000000 AS max_gap_seconds
FROM gaps GROUP BY ALL"""

FREQUENT_ROUTES = f"""
WITH {ROUTES_CTE}
SELECT pulocationid, dolocationid, trip_count AS estimated_trips
FROM routes QUALIFY trip_count * 1000 >= sum(trip_count) OVER ()"""
