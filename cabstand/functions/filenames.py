"""Column expressions for parsing the names and paths of monthly trip files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Monthly files are named yellow_tripdata_YYYY-MM.parquet.
MONTHLY_FILENAME_PATTERN = r"\Ayellow_tripdata_([0-9]{4}-(?:0[1-9]|1[0-2]))\.parquet\z"
PARQUET_SUFFIX = ".parquet"


def file_month(name: Column) -> Column:
    """Parse the month start date from a filename (case-sensitive); null if it doesn't match."""
    return F.regexp_extract(name, MONTHLY_FILENAME_PATTERN, 1).try_cast("date")


def has_parquet_suffix(name: Column) -> Column:
    """Check whether a filename ends in .parquet (case-insensitive)."""
    return F.lower(name).endswith(PARQUET_SUFFIX)


def base_name(path: Column) -> Column:
    """Return the part of a path after its last slash."""
    return F.substring_index(path, "/", -1)


def relative_path(uri: Column, root: str) -> Column:
    """Return the URL-decoded path of a file URI, relative to the absolute directory `root`."""
    path = F.regexp_replace(uri, r"\A[^/]*(//[^/]*)?", "")
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.substr(decoded, F.lit(len(root.rstrip("/")) + 2))
