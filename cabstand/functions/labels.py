"""Display labels for vendors, payment codes and calendar values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vendor (meter provider) and payment labels used in the dimension tables.
VENDOR_NAMES = {1: "Creative Mobile Technologies, LLC", 2: "VeriFone Inc."}
UNKNOWN_VENDOR = "Unknown Vendor"
PAYMENT_METHODS = {
    0: "Voided trip",
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
}
CREDIT_CARD, NO_CHARGE, DISPUTE = 1, 3, 4

# French month and weekday abbreviations used by the dashboard.
MONTH_LABELS = {
    1: "Jan",
    2: "Fév",
    3: "Mar",
    4: "Avr",
    5: "Mai",
    6: "Juin",
    7: "Juil",
    8: "Aoû",
    9: "Sep",
    10: "Oct",
    11: "Nov",
    12: "Déc",
}
WEEKDAY_LABELS = {1: "Lun", 2: "Mar", 3: "Mer", 4: "Jeu", 5: "Ven", 6: "Sam", 7: "Dim"}

# Placeholders for missing values in the zone file.
MISSING_TOKENS = ("", "N/A", "NA", "NaN", "NULL", "null")


def _decode(code: Column, labels: Mapping[int, str]) -> Column:
    entries = [F.lit(item) for pair in labels.items() for item in pair]
    return F.try_element_at(F.create_map(*entries), code)


def vendor_name(vendor_id: Column) -> Column:
    """Map a vendor ID to its name, using `UNKNOWN_VENDOR` for null or unrecognized IDs."""
    return F.coalesce(_decode(vendor_id, VENDOR_NAMES), F.lit(UNKNOWN_VENDOR))


def is_standard_payment(code: Column) -> Column:
    """Check whether a payment code is one of the six standard codes."""
    return code.isin(*PAYMENT_METHODS)


def month_label(month: Column) -> Column:
    """Return the label for a month (1 to 12), or null if out of range."""
    return _decode(month, MONTH_LABELS)


def weekday_label(weekday: Column) -> Column:
    """Return the label for a weekday (1 to 7), or null if out of range."""
    return _decode(weekday, WEEKDAY_LABELS)


def hour_label(hour: Column) -> Column:
    """Format an hour as '0h' to '23h', or return null if out of range."""
    return F.when(hour.between(0, 23), F.concat(hour.cast("string"), F.lit("h")))


def null_if_missing_token(
    label: Column, tokens: Sequence[str] = MISSING_TOKENS
) -> Column:
    """Replace a label with null if it exactly matches a missing-value token."""
    return F.when(~label.isin(*tokens), label)
