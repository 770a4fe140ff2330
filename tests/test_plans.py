"""Physical-plan checks: no Cartesian products, no Python in report plans, pruned scans."""

import pytest

from tillgraph.operators import audits, graph
from tillgraph.operators.clean import clean_rows
from tillgraph.plans import graph_reports, raw_rows
from tillgraph.sources.tables import read_purchase_rows


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


REPORT_JOBS = [
    graph_reports.total_spent, graph_reports.purchase_counts, graph_reports.average_spend,
    graph_reports.purchase_frequency, graph_reports.top_products, graph_reports.top_customers,
    graph_reports.spend_by_variant, graph_reports.spend_by_status_channel, graph_reports.monthly_spend,
    graph_reports.customer_product_matrix, graph_reports.customer_rfm, graph_reports.cohort_retention,
    graph_reports.dangling_edges_check, raw_rows.build_bought_edges, raw_rows.raw_total_spent,
    raw_rows.variant_fanout_audit, raw_rows.transaction_id_conflicts, raw_rows.duplicate_row_report,
    raw_rows.late_rows_report, raw_rows.new_customers_report, raw_rows.new_products_report,
]


@pytest.mark.parametrize("job", REPORT_JOBS, ids=[j.__name__ for j in REPORT_JOBS])
def test_no_cartesian_product_and_no_python(spark, sf001, job):
    plan = physical(job(spark, sf001))
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert operator not in plan, operator


def test_total_spent_reads_only_needed_columns(spark, sf001):
    plan = physical(graph_reports.total_spent(spark, sf001))
    assert "transaction_date" not in plan and "list_price" not in plan


def test_customer_check_runs_after_aggregation(spark, sf001):
    plan = graph_reports.total_spent(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    join_line = next(i for i, line in enumerate(plan.splitlines()) if "Join Inner" in line)
    aggregate_line = next(i for i, line in enumerate(plan.splitlines()) if "Aggregate" in line and "sum" in line)
    assert join_line < aggregate_line


def _aggregates_before_shuffle(df):
    """Whether the plan counts rows on the scan's side of the exchange."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "HashAggregate" in plan[plan.rindex("Exchange hashpartitioning(") :]


def test_rows_that_hardly_repeat_are_shuffled_before_they_are_counted(spark, sf001):
    rows = read_purchase_rows(spark, sf001)
    assert not _aggregates_before_shuffle(audits.duplicate_rows(rows))
    assert not _aggregates_before_shuffle(graph.bought_edges(clean_rows(rows), None, match="variant"))
