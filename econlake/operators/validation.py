"""Row-level validation that separates valid rows from rejected rows and records the rejection reason."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    coalesce,
    col,
    expr,
    isnull,
    json_object_keys,
    lit,
    size,
    when,
)


class ValidationResult(NamedTuple):
    """Valid and rejected rows. Every input row appears in exactly one of the two."""

    valid: DataFrame
    rejected: DataFrame


def first_failed_rule(**rules: Column) -> Column:
    """Return the name of the first rule whose condition is false or null, or null if all rules pass."""
    return coalesce(
        *(
            when(~condition.eqNullSafe(True), reason)
            for reason, condition in rules.items()
        )
    )


def split_by_reason(rows: DataFrame) -> ValidationResult:
    """Split rows into valid (null `reason`) and rejected (non-null `reason`)."""
    is_valid = col("reason").isNull()
    return ValidationResult(
        rows.filter(is_valid).drop("reason"), rows.filter(~is_valid)
    )


def validate(rows: DataFrame, **rules: Column) -> ValidationResult:
    """Validate rows against named rules. A rejected row's `reason` is the name of the first rule it fails."""
    return split_by_reason(rows.withColumn("reason", first_failed_rule(**rules)))


def null_columns(required_cols: Sequence[str]) -> Column:
    """Return an array with the names of the required columns that are null in each row."""
    return array_compact(array(*(when(isnull(name), name) for name in required_cols)))


def all_not_null(required_cols: Sequence[str]) -> Column:
    """Check that all required columns are non-null."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in required_cols))


def validate_required_keys(
    records: DataFrame, required_keys: Sequence[str], column: str = "record"
) -> ValidationResult:
    """Validate that JSON records have all required top-level keys. A key with a null value counts as present.

    Adds `missing_keys` to both outputs. A record that is not a JSON object is missing every key.
    """
    expected_keys = lit(list(required_keys)).cast("array<string>")
    missing_keys = coalesce(
        array_except(expected_keys, json_object_keys(column)), expected_keys
    )
    checked = records.withColumn("missing_keys", missing_keys)
    has_all_keys = size("missing_keys") == 0
    return ValidationResult(checked.filter(has_all_keys), checked.filter(~has_all_keys))
