"""Physical plans: no row-at-a-time Python, filters reach the scan, one exchange before the silver window."""

import re

from pregao.operators.snapshots import merged_snapshots
from pregao.queries import quotes as Qq
from pregao.queries import snapshots as Qs
from pregao.sources import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_status_filter_is_pushed_to_the_scan(spark, sf_dir):
    plan = _plan(Qq.filter_valid_quotes(spark, sf_dir))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(status_code,200\)", plan)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_flagship_has_no_python_and_no_cartesian_product(spark, sf_dir):
    plan = _plan(Qs.daily_quantity_change(spark, sf_dir))
    for op in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert op not in plan


def test_copies_are_combined_before_the_merge_shuffle(spark, sf_dir):
    plan = _plan(merged_snapshots(read_table(spark, sf_dir, "snapshot_history"), read_table(spark, sf_dir, "landing_rows")))
    # The partial aggregation of the merge sits below (before) its exchange.
    assert re.search(r"Exchange hashpartitioning\(indice#\d+, data#\d+, codigo#\d+[^\n]*\n[^\n]*"
                     r"(Sort|Hash|ObjectHash)Aggregate\(keys?=\[indice#\d+, data#\d+, codigo#\d+\], "
                     r"functions=\[partial_max", plan)
