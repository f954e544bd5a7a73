"""The checks and audits stated independently in DuckDB SQL. The tests compare the two."""

from cabstand.functions.sql import (
    INT32_RANGE_PREDICATE,
    MONTHLY_FILENAME_PATTERN,
    is_finite,
    is_nan,
    overflows_decimal,
    time_key,
    unknown_zone,
)
from cabstand.schemas import (
    AMOUNTS,
    DIMENSION_KEYS,
    FOREIGN_KEYS,
    STAR_SCHEMAS,
    TRIP_KEYS,
)

_RIDE_KEYS = (
    "vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid"
)
_FACT_KEYS = ", ".join(FOREIGN_KEYS)
_UNION = "\nUNION ALL "

_UNIQUE_COLUMNS = {
    "dimension_vendor": ("id_vendor", "vendor_name"),
    "dimension_time": ("id_time",),
    "dimension_zone": ("id_zone",),
    "dimension_payment": ("id_payment_type", "payment_method"),
}
_NOT_NULL_COLUMNS = {
    "dimension_vendor": ("id_vendor", "vendor_name"),
    "dimension_time": ("id_time", "year", "month", "day", "week", "trimester"),
    "dimension_zone": ("id_zone", "borough", "name_zone", "service_zone"),
    "dimension_payment": ("id_payment_type", "payment_method"),
    "fact_yellow_taxi": (
        "id_time_pickup",
        "id_time_dropoff",
        "id_zone_pickup",
        "id_zone_dropoff",
    ),
}
_VALUE_TYPES = {"dimension_time": "%INT%", "fact_yellow_taxi": "DECIMAL%"}
_STAR_METRICS = [
    *(
        f"SELECT '{table}', 'row_count', '*', count(*) FROM {table}"
        for table in STAR_SCHEMAS
    ),
    *(
        f"""SELECT '{table}', 'schema', '*', {len(schema)} - count(*) FROM (DESCRIBE {table})
        WHERE column_name IN {tuple(schema.names)} AND column_type LIKE CASE
            WHEN column_name = 'id_zone_dropoff' THEN '%'
            WHEN starts_with(column_name, 'id_') THEN '%INT%'
            ELSE '{_VALUE_TYPES.get(table, "VARCHAR")}' END"""
        for table, schema in STAR_SCHEMAS.items()
    ),
    *(
        f"""SELECT '{table}', 'duplicate_count', '{column}', count({column})
        FROM (SELECT {column} FROM {table} GROUP BY 1 HAVING count(*) > 1)"""
        for table, columns in _UNIQUE_COLUMNS.items()
        for column in columns
    ),
    *(
        f"SELECT '{table}', 'missing_count', '{column}', count(*) - count({column}) FROM {table}"
        for table, columns in _NOT_NULL_COLUMNS.items()
        for column in columns
    ),
    *(
        f"""SELECT 'dimension_time', 'invalid_count', '{column}', count(*)
        FROM dimension_time WHERE {column} NOT BETWEEN 1 AND {highest}"""
        for column, highest in (("month", 12), ("day", 31))
    ),
]

QUALITY_REPORT = f"""
WITH metrics(table_name, check_name, column_name, metric) AS ({_UNION.join(_STAR_METRICS)})
SELECT *, CASE
    WHEN (metric = 0) <> (check_name = 'row_count') THEN 'pass'
    WHEN check_name = 'duplicate_count' AND column_name IN ('vendor_name', 'payment_method')
        OR check_name = 'missing_count'
            AND column_name IN ('payment_method', 'borough', 'service_zone') THEN 'warn'
    ELSE 'fail' END AS outcome
FROM metrics"""

SCHEMA_FINDINGS = f"""
WITH required(column_name, expected_type, form) AS (
    SELECT unnest(['vendorid', 'pulocationid', 'dolocationid', 'payment_type', 'passenger_count']),
        'integer', '.*INT(EGER)?'
    UNION ALL
    SELECT unnest(['tpep_pickup_datetime', 'tpep_dropoff_datetime']), 'timestamp', 'TIMESTAMP.*'
    UNION ALL SELECT unnest({list(AMOUNTS)}), 'numeric', '.*INT(EGER)?|DOUBLE|FLOAT|DECIMAL.*'
),
wanted AS (
    SELECT unnest(['yellow_trips', 'yellow_trips_early', 'absent_trips']) AS table_name, *
    FROM required
),
held(table_name, column_name, column_type) AS (
    SELECT 'yellow_trips', lower(column_name), column_type FROM (DESCRIBE yellow_trips)
    UNION ALL
    SELECT 'yellow_trips_early', lower(column_name), column_type FROM (DESCRIBE yellow_trips_early)
)
SELECT table_name, column_name, expected_type,
    CASE WHEN table_name = 'absent_trips' THEN 'table_missing'
        WHEN column_type IS NULL THEN 'column_missing'
        WHEN regexp_full_match(column_type, form) THEN 'ok' ELSE 'wrong_type' END AS finding,
    if(finding = 'ok', 'pass', 'fail') AS outcome
FROM wanted LEFT JOIN held USING (table_name, column_name)"""

_FILE_VIOLATION_CONDITIONS = [
    *(("missing_count", key, f"{key} IS NULL") for key in TRIP_KEYS),
    ("missing_count", "total_amount", f"{is_nan('total_amount')} IS NOT FALSE"),
    ("invalid_count", "payment_type", "payment_type NOT BETWEEN 0 AND 5"),
    *(
        ("invalid_count", zone, unknown_zone(zone))
        for zone in ("pulocationid", "dolocationid")
    ),
]
_FILE_METRICS = [
    f"""SELECT source_file, '{check}', '{column}', count(*) FILTER ({fault})
    FROM yellow_trips GROUP BY source_file"""
    for check, column, fault in _FILE_VIOLATION_CONDITIONS
]

FILE_CHECK_RESULTS = f"""
WITH metrics(source_file, check_name, column_name, metric) AS ({_UNION.join(_FILE_METRICS)})
SELECT *, CASE WHEN metric = 0 THEN 'pass' WHEN column_name = 'total_amount' THEN 'warn'
    ELSE 'fail' END AS outcome
FROM metrics"""

DUPLICATE_KEYS = _UNION.join(
    f"""SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS row_count,
        count(DISTINCT member) AS version_count
    FROM {table} member WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1"""
    for table, key in DIMENSION_KEYS.items()
)

ORPHAN_CONDITIONS = {
    key: f"""({key} IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM {table} member WHERE member.{DIMENSION_KEYS[table]} = fact.{key}))"""
    for key, table in FOREIGN_KEYS.items()
}

FACTS_WITH_NULL_KEYS = f"""
SELECT {_FACT_KEYS}, total_amount,
    concat_ws(',', {", ".join(f"if({key} IS NULL, '{key}', NULL)" for key in FOREIGN_KEYS)})
        AS null_keys
FROM fact_yellow_taxi WHERE null_keys <> ''"""

ORPHAN_FACTS = f"""
SELECT * FROM (
    SELECT {_FACT_KEYS}, total_amount,
        concat_ws(',', {", ".join(f"if({test}, '{key}', NULL)" for key, test in ORPHAN_CONDITIONS.items())})
            AS orphan_keys
    FROM fact_yellow_taxi fact
) WHERE orphan_keys <> ''"""

_DOMAINS = [
    *(
        (
            "yellow_trips",
            key,
            "int32",
            f"{time_key(key) if 'datetime' in key else key} NOT {INT32_RANGE_PREDICATE}",
        )
        for key in TRIP_KEYS
    ),
    *(
        ("yellow_trips", amount, "money", overflows_decimal(amount))
        for amount in AMOUNTS
    ),
    *(
        (table, label, "length", f"length({label}) > 255")
        for table, name in (("zone_lookup", "zone"), ("dimension_zone", "name_zone"))
        for label in ("borough", name, "service_zone")
    ),
]

DOMAIN_VIOLATIONS = _UNION.join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule,
        count(*) AS violation_count
    FROM {table} WHERE {fault}""" for table, column, rule, fault in _DOMAINS
)

DUPLICATE_TRIPS = f"""
SELECT {_RIDE_KEYS}, total_amount, copies, file_count, first_file
FROM (
    SELECT * EXCLUDE (source_file), count(*) AS copies, count(DISTINCT source_file) AS file_count,
        min(source_file) AS first_file
    FROM yellow_trips GROUP BY ALL
) WHERE copies > 1"""

LATE_TRIPS = f"""
SELECT source_file, lag_months, count(*) AS trip_count,
    count(*) / sum(count(*)) OVER (PARTITION BY source_file) AS share
FROM (
    SELECT source_file, date_diff('month', tpep_pickup_datetime::DATE,
        try_cast(source_file[17:23] || '-01' AS DATE))::INT AS lag_months
    FROM yellow_trips
    WHERE regexp_full_match(source_file, {MONTHLY_FILENAME_PATTERN}) AND tpep_pickup_datetime IS NOT NULL
) GROUP BY source_file, lag_months"""

AMOUNT_RECONCILIATION = f"""
SELECT id_vendor, count(*) AS checked_count, count(*) FILTER (gap <> 0) AS mismatch_count,
    count(*) FILTER (gap <> 0 AND gap + congestion_surcharge = 0) AS surcharge_omitted_count,
    sum(gap)::DECIMAL(24, 2) AS net_gap, max(abs(gap))::DECIMAL(24, 2) AS largest_gap
FROM (
    SELECT *, 2 * total_amount::DECIMAL(24, 2) - list_sum([{", ".join(AMOUNTS)}]) AS gap
    FROM fact_yellow_taxi WHERE total_amount IS NOT NULL
) GROUP BY id_vendor"""

MATCHED_REFUNDS = f"""
WITH numbered AS (
    SELECT {_RIDE_KEYS}, total_amount, abs(total_amount) AS amount, source_file,
        row_number() OVER (PARTITION BY {_RIDE_KEYS}, total_amount ORDER BY source_file) AS k
    FROM yellow_trips WHERE {is_finite("total_amount")}
)
SELECT {_RIDE_KEYS}, refund.total_amount,
    refund.source_file AS refund_file, charge.source_file AS charge_file
FROM (FROM numbered WHERE total_amount < 0) refund
LEFT JOIN (FROM numbered WHERE total_amount > 0) charge USING ({_RIDE_KEYS}, amount, k)"""

FILE_VERSION_DIFFERENCES = f"""
SELECT source_file, {_RIDE_KEYS}, payment_type, total_amount,
    count(*) FILTER (edition = 1) AS old_count, count(*) FILTER (edition = 2) AS new_count
FROM (
    SELECT *, 1 AS edition FROM yellow_trips_early SEMI JOIN yellow_trips USING (source_file)
    UNION ALL BY NAME
    SELECT *, 2 AS edition FROM yellow_trips SEMI JOIN yellow_trips_early USING (source_file)
) GROUP BY ALL HAVING old_count <> new_count"""

COLUMN_PROFILE = _UNION.join(
    f"""SELECT source_file, '{column}' AS column_name, count(*) - count(raw) AS null_count,
        count(raw) - count(v) AS non_finite_count, count(*) FILTER (v < 0) AS negative_count,
        count(DISTINCT v) AS distinct_count,
        min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value
    FROM (
        SELECT source_file, {column}::DOUBLE AS raw, if({is_finite(column)}, raw + 0, NULL) AS v
        FROM yellow_trips
    ) GROUP BY source_file"""
    for column in ("passenger_count", "trip_distance", *AMOUNTS)
)

CLEANING_SUMMARY = f"""
WITH verdicts AS (
    SELECT source_file, CASE
        WHEN {" OR ".join(f"{key} IS NULL" for key in TRIP_KEYS)}
            OR {is_finite("total_amount")} IS NOT TRUE THEN 'missing'
        WHEN payment_type NOT BETWEEN 0 AND 5
            OR {unknown_zone("pulocationid")} OR {unknown_zone("dolocationid")} THEN 'unknown_code'
        WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 'bad_times'
        WHEN row_number() OVER (PARTITION BY trip) > 1 THEN 'repeat'
        ELSE 'kept' END AS verdict
    FROM yellow_trips trip
)
SELECT source_file, verdict, count(*) AS row_count FROM verdicts GROUP BY ALL"""
