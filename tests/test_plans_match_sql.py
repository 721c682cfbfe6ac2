"""Check that every plan expressible in SQL returns exactly the rows of its reference query."""

import pytest

from tests.support import assert_plan_matches_sql, side_by_side, get_sql_by_plan


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir, empty_dir):
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}

    def compare(plan, tables):
        assert_plan_matches_sql(spark, plan, data_dirs[tables])

    with side_by_side(request, compare) as futures:
        yield futures


@pytest.mark.parametrize("plan", get_sql_by_plan())
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_plan_matches_its_sql(request, comparisons, plan, tables):
    comparisons[request.node.nodeid].result()
