"""Tests that each predefined query matches its reference SQL."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from ebbline import plans
from ebbline.sources import tables
from tests.odd_tables import build_edge_case_tables, write_tables
from tests.support import assert_rows_equal, to_sorted_rows, run_sql


def discover_queries_with_sql():
    for module_info in pkgutil.iter_modules(plans.__path__):
        members = vars(importlib.import_module(f"{plans.__name__}.{module_info.name}"))
        for name, query in members.items():
            if not name.startswith("_") and f"{name.upper()}_SQL" in members:
                yield pytest.param(query, members[f"{name.upper()}_SQL"], id=name)


@pytest.fixture(scope="module", params=["sample", "odd"])
def data_dir(request, spark, data_root, tmp_path_factory):
    if request.param == "sample":
        return data_root / "sf0.001"
    return write_tables(tmp_path_factory.mktemp("odd"), build_edge_case_tables())


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries concurrently to simulate several jobs sharing one session."""
    selected = [item for item in request.session.items if item.module is request.module]
    queries = dict.fromkeys(item.callspec.params["query"] for item in selected)
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=4
    ) as pool:
        # Force one file per micro-batch for queries that read their input incrementally.
        patch.setattr(tables, "PORTION_BYTES_PER_CORE", 1)
        yield {
            query: pool.submit(
                lambda query_fn: query_fn(spark, str(data_dir)).toArrow(), query
            )
            for query in queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "sql"), list(discover_queries_with_sql()))
def test_query_matches_reference_sql(data_dir, results, query, sql):
    result = results[query].result()
    expected = run_sql(sql, data_dir)
    assert expected.num_rows > 0
    assert result.column_names == expected.column_names
    assert result.schema.types == expected.schema.types
    assert_rows_equal(result, to_sorted_rows(expected))
