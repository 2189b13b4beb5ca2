"""Plan shape: batch jobs stay in the JVM and never window over an unpartitioned frame."""

import re

import pytest

from vaultline.plans import queries as q

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    q.stage_customer, q.stage_orders, q.orders_by_region_tier, q.orders_by_region_tier_as_of,
    q.dim_customer, q.dim_order, q.current_rows, q.first_seen, q.pit_customer_range, q.check_unique,
])
def test_batch_jobs_have_no_python_and_only_partitioned_windows(spark, data_dir, job):
    plan = physical(job(spark, f"{data_dir}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES)
    for spec in re.findall(r"windowspecdefinition\(([^)]*)", plan):
        assert not spec.startswith("specifiedwindowframe"), spec


def test_loader_deltas_reach_the_scan_with_pruned_columns(spark, data_dir):
    from vaultline.model import SAT_ORDER
    from vaultline.operators.raw_vault import sat_delta

    staged = q.stage_orders(spark, f"{data_dir}/sf0.001")
    plan = physical(sat_delta(staged, SAT_ORDER))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert scans and all("o_orderkey" in s and "filename" not in s and "o_custkey" not in s for s in scans)
    assert "PushedFilters: [IsNotNull(ldts)]" in plan
