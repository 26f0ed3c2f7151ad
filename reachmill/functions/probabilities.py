"""Column expressions over arrays of probabilities."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    expr,
    get,
    lit,
    size,
    try_divide,
    when,
)

from reachmill.defaults import FOLD_COUNT


def _sum_over_valid(column: str, term_template: str, zero_literal: str) -> Column:
    """Apply the SQL `term_template` to each array element in [0, 1] and sum the results.

    Spark interprets higher-order functions, so arrays of up to `FOLD_COUNT` elements use an unrolled
    expression that supports code generation.
    """

    def build_term(element: str) -> str:
        return f"if({element} >= 0D and {element} <= 1D, {term_template.format(element)}, {zero_literal})"

    unrolled_sql = " + ".join(
        build_term(f"get(`{column}`, {index})") for index in range(FOLD_COUNT)
    )
    fallback_sql = f"aggregate(`{column}`, {zero_literal}, (total, entry) -> total + {build_term('entry')})"
    return expr(f"if(size(`{column}`) > {FOLD_COUNT}, {fallback_sql}, {unrolled_sql})")


def valid_count(column: str) -> Column:
    """Count the valid probabilities in the named array column. Null and NaN are invalid."""
    return _sum_over_valid(column, "1", "0")


def valid_mean(column: str) -> Column:
    """Return the mean of the valid probabilities in the named array column, or null if there are none."""
    return try_divide(_sum_over_valid(column, "{}", "0D"), valid_count(column))


def is_probability_vector(probs: Column, length: Column) -> Column:
    """Check that the array has exactly `length` elements, all in [0, 1].

    NaN sorts above every number, so the `array_max` check rejects it. For an absent value, `array_contains`
    returns null instead of false if the array contains a null, which rejects nulls without an interpreted lambda.
    """
    in_range = (array_min(probs) >= 0) & (array_max(probs) <= 1)
    return (size(probs) == length) & in_range & ~array_contains(probs, -1.0)


def most_probable(probs: Column) -> Column:
    """Return the 0-based index of the highest probability (argmax), breaking ties by lowest index."""
    return (array_position(probs, array_max(probs)) - 1).cast("int")


def decide(probability: Column, threshold: Column | float) -> Column:
    """Return 1 if the probability is strictly above the threshold, else 0."""
    return (probability > threshold).cast("int")


def count_above(probs: Column, thresholds: Iterable[float]) -> Column:
    """Count the classes whose probability is strictly above their per-class threshold."""
    return sum(
        (
            decide(get(probs, class_index), threshold)
            for class_index, threshold in enumerate(thresholds)
        ),
        lit(0),
    )


def any_flag_set(flags: Column, indices: Iterable[int]) -> Column:
    """Check whether the flag at any of the given indices is 1. Missing flags count as unset."""
    return reduce(
        or_, (get(flags, index).eqNullSafe(1) for index in indices), lit(False)
    )


def value_for_task(values_by_task: Mapping[str, Any]) -> Column:
    """Look up the literal or column for each row's `task`, returning null for an unknown task."""
    cases = [
        when(col("task") == task, lit(value)) for task, value in values_by_task.items()
    ]
    return coalesce(*cases, lit(None))
