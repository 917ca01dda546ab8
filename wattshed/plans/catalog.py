"""Registry of the predefined queries, keyed by name."""

import inspect

from wattshed.plans import (
    facts,
    ingestion,
    models,
    publishing,
    quality,
    reports,
    streams,
    studies,
)

QUERIES = {
    name: function
    for module in (
        ingestion,
        facts,
        quality,
        reports,
        publishing,
        studies,
        models,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
