"""Expected rows for queries with exact results, computed from reference SQL if available, otherwise by brute force."""

from functools import cache
from importlib import import_module
from importlib.util import find_spec

from gleanery.queries import QUERIES
from tests.brute_force import BruteForceReference
from tests.support import run_duckdb_query

_get_reference = cache(BruteForceReference)


def get_reference_sql(query_name: str) -> str | None:
    module = f"{QUERIES[query_name].__module__}_sql"
    return (
        getattr(import_module(module), query_name.upper(), None)
        if find_spec(module)
        else None
    )


def compute_expected_rows(query_name: str, data_dir: str) -> list[dict]:
    statement = get_reference_sql(query_name)
    return (
        run_duckdb_query(data_dir, statement)
        if statement
        else getattr(_get_reference(data_dir), query_name)()
    )


EXACT_QUERIES = [
    name
    for name in QUERIES
    if get_reference_sql(name) or hasattr(BruteForceReference, name)
]
