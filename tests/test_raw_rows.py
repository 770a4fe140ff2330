import pytest

from tests.oracle import assert_same_rows, duck, rows_of_spark, rows_of_sql
from tillgraph.plans import loads
from tillgraph.plans import raw_rows as jobs

CASES = [
    (jobs.clean_rows, jobs.CLEAN_ROWS_SQL, False),
    (jobs.current_sales, jobs.CURRENT_SALES_SQL, False),
    (jobs.fill_cost, jobs.FILL_COST_SQL, False),
    (jobs.fill_online_order, jobs.FILL_ONLINE_ORDER_SQL, False),
    (jobs.fill_text, jobs.FILL_TEXT_SQL, False),
    (jobs.build_customer_nodes, jobs.BUILD_CUSTOMER_NODES_SQL, False),
    (jobs.build_product_nodes, jobs.BUILD_PRODUCT_NODES_SQL, False),
    (jobs.build_bought_edges, jobs.BUILD_BOUGHT_EDGES_SQL, False),
    (jobs.build_bought_edges_variant, jobs.BUILD_BOUGHT_EDGES_VARIANT_SQL, False),
    (jobs.match_customers, jobs.MATCH_CUSTOMERS_SQL, False),
    (jobs.match_products, jobs.MATCH_PRODUCTS_SQL, False),
    (jobs.raw_total_spent, jobs.RAW_TOTAL_SPENT_SQL, False),
    (jobs.raw_average_spend_variant, jobs.RAW_AVERAGE_SPEND_VARIANT_SQL, False),
    (jobs.raw_top_products, jobs.RAW_TOP_PRODUCTS_SQL, True),
    (jobs.variant_fanout_audit, jobs.VARIANT_FANOUT_AUDIT_SQL, False),
    (jobs.duplicate_row_report, jobs.DUPLICATE_ROW_REPORT_SQL, False),
    (jobs.transaction_id_conflicts, jobs.TRANSACTION_ID_CONFLICTS_SQL, False),
    (jobs.redelivered_sales, jobs.REDELIVERED_SALES_SQL, False),
    (jobs.late_rows_report, jobs.LATE_ROWS_REPORT_SQL, False),
    (jobs.brand_text_conflicts, jobs.BRAND_TEXT_CONFLICTS_SQL, False),
    (jobs.new_products_report, jobs.NEW_PRODUCTS_REPORT_SQL, False),
    (jobs.new_customers_report, jobs.NEW_CUSTOMERS_REPORT_SQL, False),
    (loads.graph_full_load, loads.GRAPH_FULL_LOAD_SQL, False),
    (loads.graph_variant_load, loads.GRAPH_VARIANT_LOAD_SQL, False),
    (loads.graph_incremental_load, loads.GRAPH_INCREMENTAL_LOAD_SQL, False),
    (loads.incremental_load_delta, loads.INCREMENTAL_LOAD_DELTA_SQL, False),
    (loads.incremental_average_spend, loads.INCREMENTAL_AVERAGE_SPEND_SQL, False),
    (loads.merge_customer_nodes, loads.MERGE_CUSTOMER_NODES_SQL, False),
    (loads.merge_product_nodes, loads.MERGE_PRODUCT_NODES_SQL, False),
    (loads.merge_bought_edges, loads.MERGE_BOUGHT_EDGES_SQL, False),
    (loads.graph_store_round_trip, loads.GRAPH_STORE_ROUND_TRIP_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, request, folder, job, sql, ordered):
    base = request.getfixturevalue(folder)
    got = rows_of_spark(job(spark, base))
    want = rows_of_sql(duck(base), sql)
    assert_same_rows(got, want, ordered=ordered)
