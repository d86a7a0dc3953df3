"""Test that every query with a plain SQL equivalent returns exactly the same rows as that SQL."""

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from pathlib import Path

import pytest

import wattshed
from tests.builders import nothing_is_small
from tests.comparison import assert_same_rows, run_sql
from wattshed.plain_sql import statement


def _find_queries_with_sql() -> dict:
    queries = {}
    for module_info in pkgutil.walk_packages(wattshed.__path__, "wattshed."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_query = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]
            if (
                is_query
                and Path(module.__file__)
                .with_name("sql")
                .joinpath(f"{name}.sql")
                .exists()
            ):
                queries[name] = function
    return queries


QUERIES = _find_queries_with_sql()


@pytest.fixture(
    scope="module", params=["sample tables", "awkward tables under large plans"]
)
def comparisons(request, spark, sample_dir, awkward_dir):
    """Run the selected comparisons concurrently, since query planning dominates their runtime."""
    is_sample = request.param == "sample tables"
    data_dir = sample_dir if is_sample else awkward_dir
    selected_queries = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == "test_query_returns_what_its_sql_returns"
    }

    def compare_with_sql(name: str) -> None:
        assert_same_rows(
            QUERIES[name](spark, data_dir), run_sql(statement(name), data_dir)
        )

    with nullcontext() if is_sample else nothing_is_small(spark), ThreadPoolExecutor(
        4
    ) as pool:
        return {
            name: pool.submit(compare_with_sql, name)
            for name in sorted(selected_queries)
        }


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_returns_what_its_sql_returns(comparisons, name):
    comparisons[name].result()
