"""Column expressions for ages from self-reported birth years or dates, age groups and campaign age ranges."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    datediff,
    floor,
    get,
    lit,
    split,
    struct,
    substring_index,
    when,
)

from reachmill.functions.text import parse_date, parse_if

DAYS_PER_YEAR = 365.2425

# Inclusive upper bounds of the standard and coarse age groups. A final open-ended group covers older ages.
AGE_GROUP_BOUNDS = (17, 24, 34, 44, 54)
COARSE_GROUP_BOUNDS = (17, 29, 40, 54)

# Campaign age range bounds have at most three digits.
RANGE_BOUND_PATTERN = "[0-9]{1,3}"
MAX_RANGE_BOUND = 999


def age_from_year(birth: Column, as_of: date) -> Column:
    """Return the age as a difference in calendar years, or null if `birth` is not a four-digit year."""
    return lit(as_of.year) - parse_if(birth, "[0-9]{4}", "int")


def age_from_birth_date(birth: Column, as_of: date) -> Column:
    """Return the age in whole years, or null if `birth` is not a date.

    Uses the average year length, so the result can be one year too low on a birthday.
    """
    return floor(datediff(lit(as_of), parse_date(birth)) / DAYS_PER_YEAR).cast("int")


def age_as_of(birth: Column, as_of: date) -> Column:
    """Return the age from a birth year or birth date, detected per row, or null if `birth` is neither."""
    return coalesce(age_from_year(birth, as_of), age_from_birth_date(birth, as_of))


def birth_kind(birth: Column) -> Column:
    """Classify the format of `birth` as 'year', 'date' or 'invalid'."""
    return (
        when(parse_if(birth, "[0-9]{4}", "int").isNotNull(), "year")
        .when(parse_date(birth).isNotNull(), "date")
        .otherwise("invalid")
    )


def age_group(age: Column, bounds: Sequence[int] = AGE_GROUP_BOUNDS) -> Column:
    """Return the age group index (the number of bounds that `age` exceeds), or null for a null age."""
    return sum(((age > bound).cast("int") for bound in bounds), lit(0))


def in_age_range(age: Column, low_age: int, high_age: int | None = None) -> Column:
    """Return 1 if `age` is in the inclusive range, else 0. Omit `high_age` for an open-ended range."""
    in_range = age >= low_age if high_age is None else age.between(low_age, high_age)
    return in_range.cast("int")


def parse_range_bounds(low: Column, high: Column) -> Column:
    """Parse two strings into a `(low_age, high_age)` struct. Both fields are null if either fails to parse."""
    low_age = parse_if(low, RANGE_BOUND_PATTERN, "int")
    high_age = parse_if(high, RANGE_BOUND_PATTERN, "int")
    return struct(
        when(high_age.isNotNull(), low_age).alias("low_age"),
        when(low_age.isNotNull(), high_age).alias("high_age"),
    )


def parse_age_range(entry: Column) -> Column:
    """Parse a `[prefix:]lo-hi` condition into a `(low_age, high_age)` struct."""
    bounds = split(substring_index(entry, ":", -1), "-", 2)
    return parse_range_bounds(get(bounds, 0), get(bounds, 1))
