"""Compare each query with its reference SQL in DuckDB on the supplied data, edge cases and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from marquee import catalog
from marquee.plain_sql import has_sql, sql_for
from marquee.runtime.workspace import run_concurrently
from marquee.sources.dataset import INPUT_TABLES
from tests import odd_tables
from tests.support import assert_matches_sql


def get_input_tables(name: str) -> list[str]:
    return (
        sorted(INPUT_TABLES.keys() & re.findall(r"\w+", sql_for(name)))
        if has_sql(name)
        else []
    )


QUERIES = catalog.queries()
CASES = [
    (dataset_name, name)
    for dataset_name in ("odd_dir", "supplied_dir", "empty_dir")
    for name in QUERIES
    if has_sql(name) or dataset_name == "empty_dir"
]
CASES += [
    (f"no_{table}", name)
    for name in QUERIES
    if len(tables := get_input_tables(name)) > 1
    for table in tables
]


@pytest.fixture(scope="module")
def checks(request, spark, tmp_path_factory):
    """Run the selected checks concurrently, since a single query on tables this small leaves most cores idle."""
    edge_case_tables = odd_tables.build_tables()
    empty_table_dirs = {
        f"no_{name}": odd_tables.write(
            tmp_path_factory.mktemp("gap"), edge_case_tables | {name: []}
        )
        for name in INPUT_TABLES
    }

    def check_query(name: str, data_dir: str) -> None:
        result_df = QUERIES[name](spark, data_dir)
        if has_sql(name):
            assert_matches_sql(result_df, sql_for(name), data_dir)
        else:
            result_df.collect()

    def check_in_thread(name: str, data_dir: str) -> None:
        run_concurrently(spark, lambda: check_query(name, data_dir))

    selected = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.originalname == "test_result"
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (dataset_name, name): pool.submit(
            check_in_thread,
            name,
            empty_table_dirs.get(dataset_name) or request.getfixturevalue(dataset_name),
        )
        for dataset_name, name in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_result(checks, case):
    checks[case].result()
