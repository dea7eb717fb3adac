"""Check that each query with a SQL definition matches its output and has a scalable physical plan."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import DEFINITIONS, assert_same_table, run_sql_definition
from tests.plans import physical_plan
from trackside import queries

FORBIDDEN_PLAN_PATTERN = (
    r"CartesianProduct|NestedLoopJoin|EvalPython|Sort .*\n.*Exchange SinglePartition"
)


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Run the selected cases concurrently, since query planning dominates runtime on small tables."""

    def run_query(name: str, data_dir: str) -> tuple:
        result = getattr(queries, name)(spark, data_dir)
        return physical_plan(result), result.toArrow()

    with ThreadPoolExecutor(max_workers=5) as pool:
        futures = {}
        for item in request.session.items:
            if item.module is request.module:
                params = item.callspec.params
                case = params["name"], request.getfixturevalue(params["tables"])
                futures[case] = pool.submit(run_query, *case)
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in queries.__all__ if name in DEFINITIONS]
)
def test_query_matches_sql_definition(outcomes, tables, name):
    plan, result = outcomes[name, tables].result()
    assert not re.search(FORBIDDEN_PLAN_PATTERN, plan)
    assert_same_table(result, run_sql_definition(name, tables))
