"""Exceptions raised when a job's input fails validation."""

from collections.abc import Iterable, Mapping


class RefusedInput(Exception):
    """The input is invalid and can't be processed. No data has been written."""


class ConstraintViolation(RefusedInput):
    """Rows violate constraints. `counts` maps each failed rule to its violation count."""

    def __init__(self, dataset_name: str, counts: Mapping[str, int]):
        self.counts = {rule: count for rule, count in counts.items() if count}
        violations = ", ".join(
            f"{rule} ({count})" for rule, count in self.counts.items()
        )
        super().__init__(f"{dataset_name} refused: {violations}")


class MissingTablesError(RefusedInput):
    """One or more required tables don't exist."""

    def __init__(self, names: Iterable[str]):
        self.names = sorted(names)
        super().__init__(f"missing tables: {', '.join(self.names)}")


class ColumnCollisionError(RefusedInput):
    """Column names collide after lowercasing, or a column uses a reserved name."""


class InvalidParquetError(RefusedInput):
    """Objects with Parquet file names can't be read as Parquet."""

    def __init__(self, keys: Iterable[str]):
        self.keys = sorted(keys)
        super().__init__(f"not readable as Parquet: {', '.join(self.keys)}")
