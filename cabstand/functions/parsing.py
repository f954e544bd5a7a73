"""Strict string parsers that return null for malformed input instead of coercing or failing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabstand.functions.numbers import finite_or_null
from cabstand.schemas import DOUBLE, LONG, TIMESTAMP_NTZ

# Possessive quantifiers prevent backtracking, so matching stays linear on long malformed fields.
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(LONG))


def parse_number(text: Column) -> Column:
    """Parse a finite double from ASCII digits with an optional sign, decimal point and exponent."""
    return F.when(text.rlike(_NUMBER_PATTERN), finite_or_null(text))


def parse_timestamp(text: Column) -> Column:
    """Parse a valid timezone-naive timestamp in the exact format YYYY-MM-DD HH:MM:SS."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast(TIMESTAMP_NTZ))


PARSERS = {LONG: parse_integer, DOUBLE: parse_number, TIMESTAMP_NTZ: parse_timestamp}
