"""Registry of predefined queries by name, built from the query modules' public functions."""

import inspect

from herdflow.queries import (
    clustering,
    features,
    ingest,
    monitoring,
    predictions,
    readings,
)

QUERIES = {
    name: function
    for module in (ingest, readings, features, clustering, predictions, monitoring)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
