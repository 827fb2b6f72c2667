"""Registry of all predefined queries, keyed by name."""

from __future__ import annotations

import inspect

from lakequay.queries import curated, inbox, messages, raw, requests, versions

QUERIES = {
    name: query
    for module in (inbox, raw, versions, curated, requests, messages)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
