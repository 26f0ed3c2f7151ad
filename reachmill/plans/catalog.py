"""Plan discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from reachmill.plans import (
    audiences,
    campaign_quality,
    campaigns,
    class_quality,
    clicks,
    decisions,
    features,
    labels,
    models,
    monitoring,
    reach,
    staged_files,
    streams,
)

MODULES = (
    audiences,
    staged_files,
    campaigns,
    labels,
    features,
    decisions,
    campaign_quality,
    class_quality,
    models,
    monitoring,
    reach,
    clicks,
    streams,
)


def get_all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
