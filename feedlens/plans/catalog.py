"""Registry of all queries, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from feedlens.plans import (
    consumer,
    estimates,
    line_feed,
    maintenance,
    models,
    producer,
    quality,
    scores,
    titles,
)

_QUERY_MODULES = (
    producer,
    consumer,
    line_feed,
    maintenance,
    quality,
    scores,
    titles,
    estimates,
    models,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in _QUERY_MODULES for name in module.__all__
}
