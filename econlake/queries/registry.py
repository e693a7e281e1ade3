"""Registry of built-in queries, keyed by function name, for the CLI."""

import importlib
import inspect

_QUERY_MODULES = "ingestion warehouse audits serving analytics corpus embeddings search questions streams".split()

QUERIES = {
    name: function
    for module in (
        importlib.import_module(f"{__package__}.{module_name}")
        for module_name in _QUERY_MODULES
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
