"""Every job and report as a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` holds the input tables and is never modified. Jobs write to a scratch archive in the
shared checkpoint folder, which makes these functions a safe way to dry-run a job.
Functions that depend on deployment configuration also take ``settings``.

Each ``*_sql`` module holds DuckDB reference SQL for the matching query module, and the tests compare the results.
"""

from inspect import getmembers, isfunction

from gleanery.queries import catalog, downloads, harvest, models, reports, search

QUERIES = {
    name: function
    for module in (harvest, search, downloads, catalog, reports, models)
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
