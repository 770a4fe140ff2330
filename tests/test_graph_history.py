"""Reports kept up to date by loads, demand forecasts, shortest paths and filtered merges."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.oracle import duck
from tillgraph.operators.forecast import demand_forecast
from tillgraph.operators.graph import match_purchases, maybe_among
from tillgraph.plans import analytics, maintained_reports
from tillgraph.plans.loads import copy_graph
from tillgraph.sources.tables import PurchaseGraph, read_purchase_rows, read_stored_graph


def recomputed(graph):
    found = {}
    purchases = match_purchases(graph)
    for kind, node, partner in (("customer", "customer_id", "product_id"), ("product", "product_id", "customer_id")):
        sums = purchases.groupBy(node).agg(
            F.count("*"), F.sum(F.col("standard_cost").cast("decimal(18,6)")).cast("double"), F.count_distinct(partner)
        )
        found |= {(kind, row[0]): tuple(row[1:]) for row in sums.collect()}
    return found


def assert_reports(rows, expected):
    found = {(row[0], row[1]): tuple(row[2:]) for row in rows}
    assert len(rows) == len(found) and {k: v[:2] for k, v in found.items()} == {k: v[:2] for k, v in expected.items()}
    off = [abs(found[k][2] - expected[k][2]) / max(1, expected[k][2]) for k in expected]
    assert sum(off) / len(off) <= 0.03
    assert all(abs(found[k][2] - expected[k][2]) <= max(1, 0.1 * expected[k][2]) for k in expected)


def test_reports_follow_every_load(spark, sf001):
    stored = read_stored_graph(spark, sf001)
    # Edges wait for customers that only a later load brings.
    known = stored.customers.where("customer_id % 3 > 0")
    store = copy_graph(spark, PurchaseGraph(known, stored.products, stored.bought), "test-reports")
    reports = maintained_reports.MaintainedReports(store, f"{store.path}/reports")
    reports.start()
    rows = read_purchase_rows(spark, sf001)
    batches = [rows.where("transaction_id % 2 = 0"), rows.where("transaction_id % 2 = 1")]
    for number, batch in enumerate(batches, 1):
        reports.load(number, batch)
        assert_reports(reports.read(number).collect(), recomputed(store.read()))
    edges = store.read().bought.count()
    reports.load(2, batches[1])
    assert store.read().bought.count() == edges
    assert_reports(reports.read(2).collect(), recomputed(store.read()))
    reports.load(3, batches[0])
    assert_reports(reports.read(3).collect(), recomputed(store.read()))


def test_only_a_repeated_load_compares_its_edges_with_the_store_again(spark, sf001, monkeypatch):
    compared, insert_absent = [], maintained_reports.graph_ops.insert_absent
    monkeypatch.setattr(
        maintained_reports.graph_ops, "insert_absent",
        lambda stored, *rest, **options: compared.append(len(stored.columns)) or insert_absent(stored, *rest, **options))
    store = copy_graph(spark, read_stored_graph(spark, sf001), "test-first-load")
    reports = maintained_reports.MaintainedReports(store, f"{store.path}/reports")
    reports.start()
    rows = read_purchase_rows(spark, sf001)
    reports.load(1, rows)
    assert compared.count(len(store.read().bought.columns)) == 1
    edges = store.read().bought.count()
    reports.load(1, rows)
    assert compared.count(len(store.read().bought.columns)) == 2 and store.read().bought.count() == edges


@pytest.mark.parametrize("folder", ["sf001", "sf01", "odd"])
def test_forecast_beats_the_last_period(spark, request, folder):
    base = request.getfixturevalue(folder)
    found = dict(analytics.product_demand_forecast(spark, base).collect())
    dated = """SELECT product_id, transaction_id, try_cast(transaction_date AS DATE) AS day FROM purchase_rows
               WHERE regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')"""
    sold = duck(base).execute(
        f"""WITH r AS ({dated}), l AS (SELECT max(day) AS last FROM r)
        SELECT product_id, count(DISTINCT transaction_id) FILTER (day > last - 90),
               count(DISTINCT transaction_id) FILTER (day > last - 180 AND day <= last - 90), min(day) <= min(last) - 90
        FROM r, l WHERE day IS NOT NULL GROUP BY 1"""
    ).fetchall()
    sold = {product: (actual, before) for product, actual, before, known in sold if known}
    assert found.keys() == sold.keys() and all(value >= 0 for value in found.values())
    error = sum(abs(found[p] - actual) for p, (actual, _) in sold.items())
    assert error <= 0.9 * sum(abs(before - actual) for actual, before in sold.values())


def test_forecast_follows_trends_and_ignores_the_future(spark):
    # Made-up sales: product 1 doubles every 90 days, the last of them in the forecast's own time.
    start = dt.date(2018, 1, 1)
    rows = [(1, f"{p}-{i}", str(start - dt.timedelta(90 * p - 5))) for p in range(7) for i in range(2 ** (8 - p))]
    rows += [(2, "x", "2017-12-31"), (2, "x", "2017-12-31"), (3, "y", "2018-01-01"), (4, "z", None), (5, "w", "2017-02-30")]
    sales = spark.createDataFrame(rows, "product_id long, transaction_id string, transaction_date string")
    found = dict(demand_forecast(sales, start).collect())
    assert found.keys() == {1, 2} and found[1] > 90 and 0 < found[2] <= 1
    assert demand_forecast(sales.limit(0), start).count() == 0


def test_paths_equal_a_breadth_first_search(spark, sf001):
    found = {(r[0], r[1]): (r[2], r[3]) for r in analytics.purchase_paths(spark, sf001).collect()}
    neighbours = defaultdict(set)
    for row in match_purchases(read_stored_graph(spark, sf001)).where("customer_id <> 1").collect():
        ends = ("customer", row["customer_id"]), ("product", row["product_id"])
        neighbours[ends[0]].add(ends[1])
        neighbours[ends[1]].add(ends[0])
    start = min(node for node in neighbours if node[0] == "customer")
    expected, level = {start: (0, [start[1]])}, [start]
    for step in range(1, 7):
        ahead = {}
        for node in level:
            for other in neighbours[node] - expected.keys():
                path = expected[node][1] + [other[1]]
                ahead[other] = min(path, ahead.get(other, path))
        expected |= {node: (step, path) for node, path in ahead.items()}
        level = list(ahead)
    assert found == expected


def test_paths_without_purchases(spark):
    from tillgraph.operators.paths import purchase_paths

    links = spark.createDataFrame([(5, 7)], "customer_id long, product_id long")
    assert purchase_paths(links.limit(0), None, 6).count() == 0
    assert purchase_paths(links, 4, 6).count() == 0
    assert sorted(purchase_paths(links, 5, 6).collect()) == [("customer", 5, 0, [5]), ("product", 7, 1, [5, 7])]


def test_filter_loses_no_row_of_the_batch(spark, monkeypatch):
    stored, batch = spark.range(20_000), spark.range(0, 20_000, 37)
    kept = {row[0] for row in maybe_among(stored, batch, "id", 541).collect()}
    assert {row[0] for row in batch.collect()} <= kept and len(kept) < 5000
    monkeypatch.setattr("tillgraph.operators.graph.MOST_FILTER_WORDS", 2)
    assert maybe_among(batch, stored, "id", 20_000).count() == batch.count()


def test_misspelt_brands_are_mended_within_a_product(spark):
    from tillgraph.operators.spelling import brand_repairs, repair_brands

    # Made-up sales: typing errors join their brand, short and truly different texts stay apart.
    texts = [(1, "Velora", 5), (1, "Veloa", 1), (1, " velora ", 1), (1, "Velo", 1), (1, "Solex", 2), (1, "abc", 1), (1, "abd", 1), (2, "Veloa", 1)]
    rows = spark.createDataFrame([(p, f"{t}-{i}", t) for p, t, n in texts for i in range(n)], "product_id long, transaction_id string, brand string")
    repairs = brand_repairs(rows)
    assert {(r[0], r[1]): r[2] for r in repairs.collect()} == {
        (1, "Velora"): "Velora", (1, "Veloa"): "Velora", (1, " velora "): "Velora", (1, "Velo"): "Velora",
        (1, "Solex"): "Solex", (1, "abc"): "abc", (1, "abd"): "abd", (2, "Veloa"): "Veloa",
    }
    assert repair_brands(rows, repairs).where("brand = 'Velora'").count() == 8
