"""Loads that replace corrected sales, features from earlier sales, and repurchase chances."""

import datetime as dt

import pytest

from tests.oracle import assert_same_rows, duck, rows_of_spark, rows_of_sql
from tillgraph.operators.history import sale_history
from tillgraph.operators.retention import repurchase_chances
from tillgraph.plans import analytics, loads
from tillgraph.session import new_work_folder
from tillgraph.sources.graph_store import GraphStore
from tillgraph.sources.tables import read_purchase_rows, read_stored_graph


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_corrected_load_matches_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    found = rows_of_spark(loads.corrected_graph_load(spark, base))
    assert_same_rows(found, rows_of_sql(duck(base), loads.CORRECTED_GRAPH_LOAD_SQL))


def test_corrections_survive_a_stop_and_a_repeat(spark, sf001, monkeypatch):
    store = loads.copy_graph(spark, read_stored_graph(spark, sf001), "test-corrections")
    before = rows_of_spark(store.read().bought)
    rows = read_purchase_rows(spark, sf001)

    def stop(store, table, rows):
        # A version that was being written when the job stopped has no completion mark.
        rows.limit(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{store.path}/bought_edges-v1")
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(GraphStore, "replace_table", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            loads.load_corrections(store, rows)
    assert_same_rows(rows_of_spark(store.read().bought), before)
    for _ in range(2):
        loads.load_corrections(store, rows)
        assert_same_rows(rows_of_spark(store.read().bought), rows_of_sql(duck(sf001), loads.CORRECTED_GRAPH_LOAD_SQL))


def test_corrections_into_an_empty_store(spark, sf001):
    store = GraphStore(spark, new_work_folder(spark, "test-empty-corrections"))
    rows = read_purchase_rows(spark, sf001)
    loads.load_corrections(store, rows.limit(0))
    assert store.read().bought.count() == 0
    loads.load_corrections(store, rows)
    assert store.read().bought.select("transaction_id").distinct().count() == rows.select("transaction_id").distinct().count()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_sale_history_matches_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    found = rows_of_spark(analytics.sale_history_features(spark, base))
    assert_same_rows(found, rows_of_sql(duck(base), analytics.SALE_HISTORY_FEATURES_SQL))


def test_sale_history_looks_back_only(spark):
    # Made-up sales of one customer: two on one day, one 90 days later, one after that, one undated.
    sales = [(1, "2018-01-01"), (2, "2018-01-01"), (3, "2018-04-01"), (4, "2018-04-02"), (5, "nan")]
    columns = "transaction_id long, customer_id long, product_id long, transaction_date string, standard_cost double"
    table = spark.createDataFrame([(i, 7, i % 2, day, 1.5) for i, day in sales], columns)
    assert sorted(tuple(row) for row in sale_history(table).collect()) == [
        (1, 0, None, 0.0, 0, False),
        (2, 0, None, 0.0, 0, False),
        (3, 2, 90, 3.0, 1, True),
        (4, 3, 1, 1.5, 0, True),
        (5, None, None, None, None, None),
    ]
    assert sale_history(table.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "sf01", "odd"])
def test_repurchase_chances_on_held_out_sales(spark, request, folder):
    base = request.getfixturevalue(folder)
    found = dict(analytics.repurchase_model(spark, base).collect())
    outcomes = duck(base).execute(
        """WITH r AS (SELECT customer_id, try_cast(transaction_date AS DATE) AS day FROM purchase_rows
                      WHERE regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')),
        l AS (SELECT max(day) AS last FROM r)
        SELECT customer_id, max(day) > min(last) - 90 FROM r, l WHERE day IS NOT NULL
        GROUP BY 1 HAVING min(day) <= min(last) - 90"""
    ).fetchall()
    assert found.keys() == {customer for customer, _ in outcomes} and all(0 <= chance <= 1 for chance in found.values())
    share = sum(bought for _, bought in outcomes) / len(outcomes)
    error = sum((found[customer] - bought) ** 2 for customer, bought in outcomes) / len(outcomes)
    assert error <= 0.85 * share * (1 - share)


def test_repurchase_chances_ignore_the_future(spark):
    # Made-up visits: too short a past to learn from, one customer known only later, one without a date.
    start = dt.date(2018, 1, 1)
    rows = [(1, "2017-12-31"), (1, "2018-01-05"), (2, "2018-01-01"), (3, None)]
    visits = spark.createDataFrame(rows, "customer_id long, transaction_date string")
    found = repurchase_chances(visits, start).collect()
    assert [row[0] for row in found] == [1] and 0 <= found[0][1] <= 1
    assert repurchase_chances(visits.limit(0), start).count() == 0
