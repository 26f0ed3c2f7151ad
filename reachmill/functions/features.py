"""The feature columns of a snapshot, and expressions that span hundreds of them.

Wide expressions are written as SQL text: one call to the JVM instead of several per column.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    coalesce,
    expr,
    get,
    isnan,
    lit,
    size,
    split,
    transform,
    unwrap_udt,
)


@dataclass(frozen=True)
class FeatureFamily:
    """Summed features, and the counter of the events they were summed over."""

    counter: str
    columns: tuple[str, ...]


# The supplier's feature families, in the order of its files.
TOPICS = FeatureFamily("td_read_doc", tuple(f"td_t_{topic}" for topic in range(256)))
GENDER_AFFINITY = FeatureFamily("aff_num_g", ("aff_mal", "aff_fem"))
AGE_AFFINITY = FeatureFamily(
    "aff_num_a", tuple(f"aff_a_{age}" for age in range(10, 86))
)
FEATURE_FAMILIES = (TOPICS, GENDER_AFFINITY, AGE_AFFINITY)

FEATURES = tuple(
    name for family in FEATURE_FAMILIES for name in (family.counter, *family.columns)
)
LABEL_COLUMNS = ("gender", "age_group")
SNAPSHOT_KEY = ("snapshot_date", "snapshot_role")


def quoted(name: str) -> str:
    """A column name as it is written in SQL text."""
    return "`" + name.replace("`", "``") + "`"


def nan_as_null(name: str) -> str:
    """SQL for a feature in which NaN has become null."""
    return f"nanvl({quoted(name)}, null)"


def missing_as_zero(name: str) -> str:
    """SQL for a feature in which null and NaN have become 0."""
    return f"nanvl(coalesce({quoted(name)}, 0D), 0D)"


def feature_array(features: Sequence[str] = FEATURES) -> Column:
    """The features of a row as one array, missing values included."""
    return expr(f"array({', '.join(map(quoted, features))})")


def feature_name(position: Column, features: Sequence[str] = FEATURES) -> Column:
    """The name of the feature at a position of `feature_array`."""
    return get(split(lit("\n".join(features)), "\n"), position)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _nonzero_entries(features: Sequence[str]) -> Column:
    """Array lambdas are interpreted, so compiled code first drops the zeros, which are most of a row."""
    return array_remove(feature_array(features), 0.0)


def feature_sum(features: Sequence[str] = FEATURES) -> Column:
    """The sum of a row's present features."""
    return _array_sum(
        F.filter(
            _nonzero_entries(features), lambda cell: cell.isNotNull() & ~isnan(cell)
        )
    )


def missing_count(features: Sequence[str] = FEATURES) -> Column:
    """How many of a row's features are null or NaN."""
    return size(
        F.filter(_nonzero_entries(features), lambda cell: cell.isNull() | isnan(cell))
    )


def dense_values(vector: Column) -> Column:
    """The array inside a dense vector. Unlike `vector_to_array` it converts nothing, which halves scoring time."""
    return unwrap_udt(vector)["values"]


def vector_checksums(vector: Column) -> tuple[Column, Column]:
    """The sum of a vector's values, and the sum of each value times its position counted from 1."""
    stored = unwrap_udt(vector)
    placed = transform(
        stored["values"],
        lambda value, i: value * (coalesce(stored["indices"][i], i) + 1),
    )
    return _array_sum(stored["values"]), _array_sum(placed)
