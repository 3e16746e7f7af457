"""Every model, report and job as a function of ``(spark, source)`` that returns a DataFrame.

``source`` is a directory of raw tables. Analyses also accept the output of a build, which skips
the cleaning step. Jobs write their tables to ``output`` or, if it is omitted, to a scratch
directory that exists for the lifetime of the application.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillmark.queries import (
    behaviour,
    campaigns,
    customers,
    faults,
    jobs,
    models,
    predictions,
    promotions,
    quality,
)

_QUERY_MODULES = (
    models,
    jobs,
    customers,
    promotions,
    campaigns,
    behaviour,
    predictions,
    quality,
    faults,
)


def catalogue() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
