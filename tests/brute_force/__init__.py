"""Brute-force Python reference implementations of jobs that are hard to express in SQL.

Each takes the input tables and yields the expected output rows of its job.
"""

import inspect

from tests.brute_force import catalog, files, installs, pages, runs

EXPECTED_ROWS = {
    name: function
    for module in (catalog, files, installs, pages, runs)
    for name, function in inspect.getmembers(module, inspect.isgeneratorfunction)
}
