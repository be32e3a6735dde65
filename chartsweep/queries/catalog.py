"""Registry of all queries by function name, used by the CLI."""

from __future__ import annotations

import inspect

from chartsweep.queries import (
    claims,
    code_sets,
    deletes,
    integrity,
    logs,
    planning,
    purges,
    recovery,
    requests,
    storage,
    streams,
    work_lists,
)

_QUERY_MODULES = (
    work_lists,
    requests,
    deletes,
    purges,
    recovery,
    planning,
    integrity,
    logs,
    code_sets,
    claims,
    storage,
    streams,
)

QUERIES = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters) == ["spark", "location"]
}
