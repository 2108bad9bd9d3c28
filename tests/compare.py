"""Helpers for comparing job output with expected rows, ignoring row order."""

import inspect
import math
import pkgutil
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pyarrow as pa

import siftwell.plans
from siftwell.streaming import feeds
from tests.brute_force import calls, contents, lookups, searches, writes


def _collect_functions(modules):
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
    }


_PLAN_MODULES = [
    import_module(f"siftwell.plans.{module.name}")
    for module in pkgutil.iter_modules(siftwell.plans.__path__)
]
JOBS = _collect_functions([*_PLAN_MODULES, feeds])
SQL_STATEMENTS = {
    name.removesuffix("_SQL").lower(): statement
    for module in [*_PLAN_MODULES, feeds]
    for name, statement in vars(module).items()
    if name.endswith("_SQL")
}
_REFERENCE_FUNCTIONS = _collect_functions([calls, contents, lookups, searches, writes])
BRUTE_FORCE = {
    name: function for name, function in _REFERENCE_FUNCTIONS.items() if name in JOBS
}


def run_concurrently(function, arguments):
    """Return a completed future for each argument. Small Spark jobs mostly wait, so they run well concurrently."""
    with ThreadPoolExecutor(4) as pool:
        return {argument: pool.submit(function, argument) for argument in arguments}


def collect_rows(result):
    """Collect the rows of a DataFrame or Arrow table as tuples of native Python values."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _split_off_floats(row):
    return repr([float if isinstance(v, float) else v for v in row]), [
        v for v in row if isinstance(v, float)
    ]


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, comparing floats with a tolerance and all other values exactly."""
    actual, expected = sorted(map(_split_off_floats, actual)), sorted(
        map(_split_off_floats, expected)
    )
    actual_counts = Counter(key for key, _ in actual)
    expected_counts = Counter(key for key, _ in expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} extra, as {extra[:3]}; {len(missing)} missing, as {missing[:3]}"
    for (row, actual_floats), (_, expected_floats) in zip(actual, expected):
        all_close = all(
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            for a, b in zip(actual_floats, expected_floats)
        )
        assert all_close, f"{row}: {actual_floats} instead of {expected_floats}"


def assert_matches_brute_force(job_name, result, tables):
    """Assert that a job's result matches its brute-force reference, and return the row count.

    Newly assigned docids only need to be unique and greater than all existing ones.
    """
    result = result if isinstance(result, pa.Table) else result.toArrow()
    rows = collect_rows(result)
    if "docid" in result.column_names:
        docid_idx = result.column_names.index("docid")
        max_docid = max((o["docid"] for o in tables.indexed_objects), default=0)
        new_docids = [row[docid_idx] for row in rows if row[docid_idx] > max_docid]
        assert len(new_docids) == len(set(new_docids))
        rows = [
            (
                (*row[:docid_idx], writes.NEW_DOCID, *row[docid_idx + 1 :])
                if row[docid_idx] > max_docid
                else row
            )
            for row in rows
        ]
    assert_same_rows(rows, BRUTE_FORCE[job_name](tables))
    return len(rows)
