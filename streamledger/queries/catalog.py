"""Registry of queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from streamledger.queries import (
    backlog,
    commits,
    feeds,
    log_layout,
    maintenance,
    minutes,
    positions,
    publishing,
    records,
    result_files,
    sliding,
    store,
)

AREAS = (
    sliding,
    minutes,
    publishing,
    records,
    store,
    positions,
    maintenance,
    backlog,
    commits,
    feeds,
    log_layout,
    result_files,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in AREAS
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and inspect.getmodule(function) is module
    and not name.startswith("_")
}


def statement_of(query_name: str) -> str | None:
    """Return a query's reference SQL, or None if its result is approximate or clock-dependent."""
    return getattr(
        inspect.getmodule(QUERIES[query_name]), f"{query_name.upper()}_SQL", None
    )
