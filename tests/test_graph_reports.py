import pytest

from tests.oracle import assert_same_rows, duck, rows_of_spark, rows_of_sql
from tillgraph.plans import graph_reports as jobs

CASES = [
    (jobs.match_purchases, jobs.MATCH_PURCHASES_SQL, False),
    (jobs.purchases_projection, jobs.PURCHASES_PROJECTION_SQL, False),
    (jobs.dangling_edges_check, jobs.DANGLING_EDGES_SQL, False),
    (jobs.total_spent, jobs.TOTAL_SPENT_SQL, False),
    (jobs.purchase_frequency, jobs.PURCHASE_FREQUENCY_SQL, False),
    (jobs.average_spend, jobs.AVERAGE_SPEND_SQL, False),
    (jobs.purchase_counts, jobs.PURCHASE_COUNTS_SQL, False),
    (jobs.top_products, jobs.TOP_PRODUCTS_SQL, True),
    (jobs.top_customers, jobs.TOP_CUSTOMERS_SQL, True),
    (jobs.spend_by_variant, jobs.SPEND_BY_VARIANT_SQL, False),
    (jobs.spend_by_status_channel, jobs.SPEND_BY_STATUS_CHANNEL_SQL, False),
    (jobs.monthly_spend, jobs.MONTHLY_SPEND_SQL, False),
    (jobs.spend_by_store_month, jobs.SPEND_BY_STORE_MONTH_SQL, False),
    (jobs.customer_product_matrix, jobs.CUSTOMER_PRODUCT_MATRIX_SQL, False),
    (jobs.customer_rfm, jobs.CUSTOMER_RFM_SQL, False),
    (jobs.cohort_retention, jobs.COHORT_RETENTION_SQL, False),
    (jobs.purchase_reports, jobs.AVERAGE_SPEND_SQL, False),
    (jobs.report_console_output, jobs.TOTAL_SPENT_SQL, False),
    (jobs.graph_sql_query, jobs.GRAPH_SQL_QUERY_SQL, False),
    (jobs.spend_by_brand, jobs.SPEND_BY_BRAND_SQL, False),
    (jobs.lapsed_customers, jobs.LAPSED_CUSTOMERS_SQL, False),
    (jobs.repeat_buyers_by_product, jobs.REPEAT_BUYERS_BY_PRODUCT_SQL, False),
    (jobs.basket_size_by_channel, jobs.BASKET_SIZE_BY_CHANNEL_SQL, False),
    (jobs.customer_lifetime_value, jobs.CUSTOMER_LIFETIME_VALUE_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, request, folder, job, sql, ordered):
    base = request.getfixturevalue(folder)
    got = rows_of_spark(job(spark, base))
    want = rows_of_sql(duck(base), sql)
    assert_same_rows(got, want, ordered=ordered)
