"""Registry of all queries over the exported tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pricetrail.analytics import queries as analytics
from pricetrail.catalog import queries as catalog
from pricetrail.estimation import queries as estimation
from pricetrail.history import queries as history
from pricetrail.ingest import queries as ingest
from pricetrail.loads import queries as loads
from pricetrail.plans import queries as plans
from pricetrail.quality import queries as quality
from pricetrail.streaming import queries as streaming
from pricetrail.warehouse import queries as warehouse

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    plans,
    ingest,
    warehouse,
    history,
    loads,
    quality,
    catalog,
    analytics,
    estimation,
    streaming,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
