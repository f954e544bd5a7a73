"""DuckDB counterparts of the column expressions, shared by the packages' `sql` modules."""

from cabstand.schemas import AMOUNTS

INT32_RANGE_PREDICATE = "BETWEEN -2147483648 AND 2147483647"
MONTHLY_FILENAME_PATTERN = r"'yellow_tripdata_[0-9]{4}-(0[1-9]|1[0-2])\.parquet'"
VENDOR_NAME = """CASE vendorid WHEN 1 THEN 'Creative Mobile Technologies, LLC'
    WHEN 2 THEN 'VeriFone Inc.' ELSE 'Unknown Vendor' END"""
STANDARD_PAYMENTS = """(VALUES (0, 'Voided trip'), (1, 'Credit card'), (2, 'Cash'),
    (3, 'No charge'), (4, 'Dispute'), (5, 'Unknown')) standard(id_payment_type, payment_method)"""
TRIP_MICROS = "(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime))"


def time_key(column: str) -> str:
    """Seconds since 1970, rounded half to even in integer arithmetic."""
    fraction = f"((epoch_us({column}) % 1000000 + 1000000) % 1000000)"
    whole = f"((epoch_us({column}) - {fraction}) // 1000000)"
    return f"({whole} + ({fraction} + abs({whole} % 2) > 500000)::BIGINT)"


def is_nan(column: str) -> str:
    """Tested on text, as DuckDB may answer `isnan` from Parquet statistics, which omit NaN."""
    return f"({column}::VARCHAR LIKE '%nan')"


def is_finite(column: str) -> str:
    """Neither NaN nor infinite, also tested on text."""
    return f"({column}::VARCHAR NOT IN ('nan', '-nan', 'inf', '-inf'))"


def round_to_cents(column: str, precision: int = 10) -> str:
    """An amount rounded from its shortest decimal form; null if it is NaN or doesn't fit."""
    return f"try_cast({column}::VARCHAR AS DECIMAL({precision}, 2))"


def overflows_decimal(column: str) -> str:
    """Whether an amount is a number that decimal(10,2) can't hold."""
    return f"coalesce(NOT {is_nan(column)} AND {round_to_cents(column)} IS NULL, false)"


def unknown_zone(column: str) -> str:
    """Whether a zone id is given but absent from the lookup."""
    return f"({column} IS NOT NULL AND {column} NOT IN (SELECT locationid FROM zone_lookup))"


def clean_label(column: str) -> str:
    """A zone label, or null for a missing-value token."""
    return f"CASE WHEN {column} NOT IN ('', 'N/A', 'NA', 'NaN', 'NULL', 'null') THEN {column} END"


# Common table expressions: every trip with its flags, the accepted facts, and all valid time keys.
LOADED_TRIPS_CTE = f"""
keyed AS (
    SELECT *, {time_key("tpep_pickup_datetime")} AS id_time_pickup,
        {time_key("tpep_dropoff_datetime")} AS id_time_dropoff
    FROM yellow_trips
),
flagged AS (
    SELECT *,
        vendorid IS NULL OR id_time_pickup IS NULL OR id_time_dropoff IS NULL
            OR pulocationid IS NULL OR dolocationid IS NULL OR payment_type IS NULL AS null_key,
        coalesce(payment_type NOT BETWEEN 0 AND 5, false) AS unknown_payment,
        {unknown_zone("pulocationid")} OR {unknown_zone("dolocationid")} AS unknown_zone,
        coalesce(id_time_pickup NOT {INT32_RANGE_PREDICATE} OR id_time_dropoff NOT {INT32_RANGE_PREDICATE}, false) AS time_overflow,
        {" OR ".join(overflows_decimal(amount) for amount in AMOUNTS)} AS amount_overflow
    FROM keyed
),
screened AS (
    SELECT *, null_key OR unknown_payment OR unknown_zone OR time_overflow OR amount_overflow
        AS rejected
    FROM flagged
),
facts AS (
    SELECT source_file, vendorid AS id_vendor, id_time_pickup, id_time_dropoff,
        pulocationid AS id_zone_pickup, dolocationid AS id_zone_dropoff,
        payment_type AS id_payment_type,
        {", ".join(f"{round_to_cents(amount)} AS {amount}" for amount in AMOUNTS)}
    FROM screened WHERE NOT rejected
),
instants AS (
    SELECT id_time
    FROM (SELECT id_time_pickup AS id_time FROM keyed UNION SELECT id_time_dropoff FROM keyed)
    WHERE id_time {INT32_RANGE_PREDICATE}
)"""


def build_calendar_query(keys: str) -> str:
    """A query for the true calendar values of the `id_time` column of a table."""
    return f"""
    SELECT id_time, year(t)::INT AS year, month(t)::INT AS month, day(t)::INT AS day,
        hour(t)::INT AS hour, minute(t)::INT AS minute, second(t)::INT AS seconde,
        weekofyear(t)::INT AS week, quarter(t)::INT AS trimester
    FROM (SELECT id_time, make_timestamp(id_time * 1000000) AS t FROM {keys})"""
