"""Completeness and range checks on typed track fields."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracksieve.rules import ENFORCED_RANGES, UNIT_RANGE
from tracksieve.schema import REQUIRED_FIELDS


def within_range_sql(field: str) -> str:
    """Return a SQL predicate that checks whether a numeric field is within its valid range."""
    bounds = ENFORCED_RANGES.get(field, UNIT_RANGE)
    lower_check = f"{field} {'>' if bounds.low_open else '>='} {bounds.low}"
    return (
        f"({lower_check})"
        if bounds.high is None
        else f"({lower_check} AND {field} <= {bounds.high})"
    )


_NOT_NULL_CHECKS = {field: f"{field} IS NOT NULL" for field in REQUIRED_FIELDS}
_RANGE_CHECKS = {field: within_range_sql(field) for field in ENFORCED_RANGES}


def is_complete() -> Column:
    """Check that the track name, popularity and all audio features are non-null."""
    return F.expr(" AND ".join(_NOT_NULL_CHECKS.values()))


def is_in_range() -> Column:
    """Check that every field with an enforced range is within it."""
    return F.expr(" AND ".join(_RANGE_CHECKS.values()))


def first_missing_field() -> Column:
    """Return the name of the first required field that is null, if any."""
    return _first_failed_check(_NOT_NULL_CHECKS)


def first_out_of_range_field() -> Column:
    """Return the name of the first field outside its enforced range, if any."""
    return _first_failed_check(_RANGE_CHECKS)


def _first_failed_check(checks: Mapping[str, str]) -> Column:
    branches = " ".join(
        f"WHEN NOT ({check}) THEN '{field}'" for field, check in checks.items()
    )
    return F.expr(f"CASE {branches} END")
