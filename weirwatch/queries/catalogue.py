"""Catalogue of built-in queries: the public functions of the query modules, keyed by name."""

import inspect

from weirwatch.queries import (
    drift,
    evaluation,
    monitoring,
    preparation,
    serving,
    training,
)

QUERIES = {
    name: function
    for module in (preparation, training, evaluation, serving, drift, monitoring)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
