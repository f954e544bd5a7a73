"""The reports stated independently in DuckDB SQL. The tests compare the two."""

TRIPS = """
trips AS (
    SELECT fact.*, vendor_name, payment_method, pickup.year, origin.borough,
        origin.name_zone AS zone_pickup, destination.name_zone AS zone_dropoff,
        ifnull(pickup.month, dropoff.month) AS month, ifnull(pickup.week, dropoff.week) AS week,
        ifnull(pickup.day, dropoff.day) AS day, ifnull(pickup.hour, dropoff.hour) AS hour
    FROM fact_yellow_taxi fact
    JOIN dimension_vendor USING (id_vendor)
    JOIN dimension_time pickup ON pickup.id_time = id_time_pickup
    JOIN dimension_time dropoff ON dropoff.id_time = id_time_dropoff
    JOIN dimension_zone origin ON origin.id_zone = id_zone_pickup
    JOIN dimension_zone destination ON destination.id_zone = id_zone_dropoff
    JOIN dimension_payment USING (id_payment_type)
)"""

REVENUE_AGGREGATES = """count(*) AS trip_count, count(*) FILTER (total_amount = 0) AS cancelled_count,
    coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue"""

TRIP_VIEW = f"""
WITH {TRIPS}
SELECT vendor_name, month, week, day, hour, zone_pickup, zone_dropoff, total_amount, payment_method
FROM trips"""

ZERO_AMOUNT_TRIPS = f"{TRIP_VIEW} WHERE total_amount = 0"

DASHBOARD_KPIS = f"""
WITH {TRIPS},
figures AS (
    SELECT {REVENUE_AGGREGATES}, cancelled_count / nullif(trip_count, 0) * 100 AS cancellation_rate FROM trips
)
SELECT *, format('{{:,}}$', round_even(revenue::DOUBLE, 0)::BIGINT) AS revenue_text,
    printf('%.2f%%', cancellation_rate) AS rate_text
FROM figures"""

TOP_ZONES = f"""
WITH {TRIPS},
visits AS (
    SELECT 'pickup' AS zone_role, zone_pickup AS name_zone FROM trips
    UNION ALL SELECT 'dropoff', zone_dropoff FROM trips
)
SELECT zone_role,
    row_number() OVER (PARTITION BY zone_role ORDER BY count(*) DESC, name_zone)::INT AS place,
    name_zone, count(*) AS trip_count
FROM visits WHERE name_zone IS NOT NULL
GROUP BY zone_role, name_zone
QUALIFY place <= 10"""

_WEEKDAYS = "['Lun', 'Mar', 'Mer', 'Jeu', 'Ven', 'Sam', 'Dim']"
_MONTHS = "['Jan', 'Fév', 'Mar', 'Avr', 'Mai', 'Juin', 'Juil', 'Aoû', 'Sep', 'Oct', 'Nov', 'Déc']"

TIME_TRENDS = f"""
WITH {TRIPS},
points AS (
    SELECT 'month' AS series, month AS ordinal, {_MONTHS}[month] AS label
    FROM trips WHERE month BETWEEN 1 AND 12
    UNION ALL SELECT 'week', week, {_WEEKDAYS}[week] FROM trips WHERE week BETWEEN 1 AND 7
    UNION ALL SELECT 'day', day, day::VARCHAR FROM trips WHERE day IS NOT NULL
    UNION ALL SELECT 'hour', hour, hour || 'h' FROM trips WHERE hour BETWEEN 0 AND 23
)
SELECT series, ordinal, label, count(*) AS trip_count,
    row_number() OVER (PARTITION BY series ORDER BY ordinal)::INT AS place
FROM points GROUP BY series, ordinal, label"""

TRIPS_BY_WEEKDAY = f"""
WITH {TRIPS}
SELECT weekday, {_WEEKDAYS}[weekday] AS label, count(*) AS trip_count
FROM (SELECT isodow(make_timestamp(id_time_pickup % 604800 * 1000000))::INT AS weekday FROM trips)
GROUP BY weekday"""

PAYMENT_MIX = f"""
WITH {TRIPS}
SELECT payment_method, count(*) AS trip_count,
    row_number() OVER (ORDER BY count(*) DESC, payment_method)::INT AS place
FROM trips WHERE payment_method IS NOT NULL GROUP BY payment_method"""

VENDOR_COMPARISON = f"""
WITH {TRIPS},
vendors AS (
    SELECT vendor_name, count(*) AS trip_count, count(*) >= 200000 AS significant,
        sum(total_amount)::DOUBLE / count(total_amount) AS avg_amount
    FROM trips WHERE vendor_name IS NOT NULL GROUP BY vendor_name
)
SELECT *, printf('%.2f', avg_amount) AS avg_text, vendor_name || ': ' || avg_text AS label
FROM vendors"""

DASHBOARD_SERIES = f"""
SELECT series, ordinal, label, trip_count, place FROM ({TIME_TRENDS})
UNION ALL SELECT zone_role || '_zone', NULL, name_zone, trip_count, place FROM ({TOP_ZONES})
UNION ALL SELECT 'payment', NULL, payment_method, trip_count, place FROM ({PAYMENT_MIX})
UNION ALL SELECT 'vendor', NULL, vendor_name, trip_count,
    row_number() OVER (ORDER BY trip_count DESC, vendor_name)::INT
FROM ({VENDOR_COMPARISON})"""

SERIES_PEAKS = f"""
WITH points AS (SELECT series, trip_count AS n FROM ({DASHBOARD_SERIES}))
SELECT series, count(n) AS group_count, coalesce(sum(n), 0)::BIGINT AS trip_count, max(n) AS peak
FROM unnest(['month', 'week', 'day', 'hour', 'pickup_zone', 'dropoff_zone', 'payment', 'vendor'])
    AS charted(series)
LEFT JOIN points USING (series)
GROUP BY series"""

TRIP_SUMMARY_CUBE = f"""
WITH {TRIPS}
SELECT grouping(year, borough, vendor_name, payment_method)::INT AS rolled_up,
    year, borough, vendor_name, payment_method, {REVENUE_AGGREGATES}
FROM trips
GROUP BY CUBE (year, borough, vendor_name, payment_method)
HAVING count(*) > 0"""

DAILY_REVENUE_TREND = """
WITH daily AS (
    SELECT make_timestamp(id_time_pickup * 1000000)::DATE AS pickup_date,
        count(*) AS n, sum(total_amount) AS total
    FROM fact_yellow_taxi WHERE id_time_pickup BETWEEN -2147483648 AND 2147483647
    GROUP BY ALL
),
calendar AS (
    SELECT unnest(generate_series(min(pickup_date), max(pickup_date), INTERVAL 1 DAY))::DATE
        AS pickup_date
    FROM daily
),
days AS (
    SELECT pickup_date, coalesce(n, 0) AS trip_count, coalesce(total, 0)::DECIMAL(20, 2) AS revenue
    FROM calendar LEFT JOIN daily USING (pickup_date)
)
SELECT *,
    sum(revenue) OVER (ORDER BY pickup_date ROWS 6 PRECEDING)::DECIMAL(20, 2) AS revenue_7d,
    sum(revenue) OVER (PARTITION BY year(pickup_date) ORDER BY pickup_date)::DECIMAL(20, 2)
        AS revenue_ytd
FROM days"""

PAYMENT_SHARE_TREND = f"""
WITH {TRIPS},
shares AS (
    SELECT year, borough, payment_method, count(*) AS trip_count,
        count(*) / sum(count(*)) OVER (PARTITION BY year, borough) AS share,
        (sum(tip_amount) FILTER (fare_amount > 0))::DOUBLE
            / (sum(fare_amount) FILTER (fare_amount > 0 AND tip_amount IS NOT NULL))::DOUBLE
            AS tip_rate
    FROM trips WHERE year IS NOT NULL AND borough IS NOT NULL AND payment_method IS NOT NULL
    GROUP BY year, borough, payment_method
)
SELECT s.year, s.borough, s.payment_method, s.trip_count, s.share,
    earlier.share AS previous_share, s.tip_rate
FROM shares s
LEFT JOIN shares earlier ON earlier.year = s.year::BIGINT - 1
    AND earlier.borough = s.borough AND earlier.payment_method = s.payment_method"""

TABLE_ROW_COUNTS = """
SELECT 'dimension_vendor' AS table_name, count(*) AS row_count FROM dimension_vendor
UNION ALL SELECT 'dimension_time', count(*) FROM dimension_time
UNION ALL SELECT 'dimension_zone', count(*) FROM dimension_zone
UNION ALL SELECT 'dimension_payment', count(*) FROM dimension_payment
UNION ALL SELECT 'fact_yellow_taxi', count(*) FROM fact_yellow_taxi"""

QUARTERLY_REVENUE = """
SELECT year, trimester, borough, count(*) AS trip_count,
    sum(fare_amount)::DECIMAL(20, 2) AS fares, sum(tip_amount)::DECIMAL(20, 2) AS tips,
    sum(tolls_amount)::DECIMAL(20, 2) AS tolls, sum(total_amount)::DECIMAL(20, 2) AS revenue
FROM fact_yellow_taxi
JOIN dimension_time ON id_time = id_time_pickup
JOIN dimension_zone ON id_zone = id_zone_pickup
GROUP BY ALL"""
