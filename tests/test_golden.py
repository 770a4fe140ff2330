"""Hand-worked batches: variant fan-out, fills, duplicates and load order."""

import pytest

from tillgraph.operators import reports
from tillgraph.operators.clean import LoadValidationError
from tillgraph.operators.graph import build_graph
from tillgraph.plans.loads import load_batch
from tillgraph.schema import PURCHASE_ROWS_SCHEMA
from tillgraph.sources.graph_store import GraphStore
from tillgraph.sources.tables import empty_graph

NAN = float("nan")
# Made-up sales for the test. Columns: transaction_id, product_id, customer_id,
# date, online flag, status, brand, line, list price, cost.
BATCH_A = [
    (1, 10, 100, "2017-01-05", True, "Approved", "Acme", "Road", 100.0, 60.0),
    (2, 10, 101, "2017-01-06", False, "Approved", "Zephyr", "Road", 120.0, 70.0),
    (3, 20, 100, "2017-02-01", None, "Cancelled", "Acme", "Touring", 50.0, 30.0),
    (3, 20, 100, "2017-02-01", False, "Cancelled", "Acme", "Touring", 50.0, 30.0),
    (3, 20, 100, "2017-02-01", False, "Approved", "Acme", "Touring", 50.0, 30.0),
    (4, 30, 102, "2017-02-02", True, "Approved", None, None, 80.0, None),
    (5, 20, 102, None, True, None, "Acme", "Touring", 50.0, 30.0),
    (6, 30, 101, "2017-03-01", False, "Approved", "nan", "nan", 80.0, 40.0),
]
BATCH_B = [(7, 20, 103, "2017-04-01", True, "Approved", "Zephyr", "Touring", 55.0, 35.0)]


def rows(spark, data):
    full = [(*r[:8], None, None, *r[8:], "f.csv", None) for r in data]
    return spark.createDataFrame(full, PURCHASE_ROWS_SCHEMA)


@pytest.mark.parametrize(
    "match,edges,totals,counts",
    [
        ("product_id", 9, {100: (180.0, 4, 45.0), 101: (180.0, 3, 60.0), 102: (30.0, 2, 15.0)}, {10: 4, 20: 3, 30: 2}),
        ("variant", 7, {100: (120.0, 3, 40.0), 101: (110.0, 2, 55.0), 102: (30.0, 2, 15.0)}, {10: 2, 20: 3, 30: 2}),
    ],
)
def test_batch_a_reports(spark, match, edges, totals, counts):
    graph = build_graph(rows(spark, BATCH_A), match=match)
    assert graph.customers.count() == 3
    assert sorted(tuple(r) for r in graph.products.collect()) == [
        (10, "Acme", "Road"), (10, "Zephyr", "Road"), (20, "Acme", "Touring"), (30, "nan", "nan")]
    assert graph.bought.count() == edges
    got = {r.Customer_ID: (r.Total_Spent, r.Transaction_Count, r.Average_Spend) for r in reports.average_spend(graph).collect()}
    assert got == totals
    assert {r.Product_ID: r.Purchase_Count for r in reports.purchase_counts(graph).collect()} == counts
    top = [r.Product_ID for r in reports.top_products(graph, k=2).collect()]
    assert top == ([10, 20] if match == "product_id" else [20, 10])


@pytest.mark.parametrize(
    "sequence,products,edges",
    [(["A"], 4, 9), (["A", "A"], 4, 9), (["A", "B"], 5, 11), (["B", "A"], 5, 13), (["A", "B", "A"], 5, 14), (["AB"], 5, 14)],
)
def test_load_sequences(spark, tmp_path, sequence, products, edges):
    batches = {"A": BATCH_A, "B": BATCH_B, "AB": BATCH_A + BATCH_B}
    store = GraphStore(spark, str(tmp_path / "graph"))
    for name in sequence:
        graph = load_batch(store, rows(spark, batches[name]))
    assert graph.products.count() == products
    assert graph.bought.count() == edges


def test_empty_input_gives_typed_empty_reports(spark, tmp_path):
    store = GraphStore(spark, str(tmp_path / "graph"))
    graph = load_batch(store, rows(spark, []))
    assert graph.bought.count() == 0
    result = reports.purchase_reports(graph, show=False)
    assert result["average_spend"].count() == 0
    assert result["average_spend"].schema.simpleString() == (
        "struct<Customer_ID:bigint,Total_Spent:double,Transaction_Count:bigint,Average_Spend:double>")
    assert reports.purchase_counts(empty_graph(spark)).schema.simpleString() == "struct<Product_ID:bigint,Purchase_Count:bigint>"


@pytest.mark.parametrize("bad,column", [
    ((8, 10, 100, "2017-01-05", True, "Approved", "Acme", "Road", None, 1.0), "list_price"),
    ((8, 10, None, "2017-01-05", True, "Approved", "Acme", "Road", 5.0, 1.0), "customer_id"),
    ((8, 10, 100, "2017-01-05", True, "Approved", "Acme", "Road", 5.0, float("inf")), "standard_cost"),
])
def test_validation_fails_before_any_write(spark, tmp_path, bad, column):
    store = GraphStore(spark, str(tmp_path / "graph"))
    with pytest.raises(LoadValidationError, match=column):
        load_batch(store, rows(spark, BATCH_A + [bad]))
    assert not (tmp_path / "graph").exists()


def test_report_printing(spark, capsys):
    reports.purchase_reports(build_graph(rows(spark, BATCH_A)))
    out = capsys.readouterr().out
    for title in reports.REPORT_TITLES.values():
        assert title in out


def test_nan_cost_counts_as_zero(spark):
    graph = build_graph(rows(spark, [(9, 40, 104, "2017-01-01", False, "Approved", "A", "Road", 5.0, NAN)]))
    assert [tuple(r) for r in reports.total_spent(graph).collect()] == [(104, 0.0)]


def test_lazy_merge_equals_stored_load(spark, tmp_path):
    from tillgraph.operators.graph import merge_graph

    store = GraphStore(spark, str(tmp_path / "graph"))
    load_batch(store, rows(spark, BATCH_B))
    stored = load_batch(store, rows(spark, BATCH_A))
    merged = merge_graph(build_graph(rows(spark, BATCH_B)), rows(spark, BATCH_A))
    for name in ("customers", "products", "bought"):
        assert sorted(map(tuple, getattr(merged, name).collect()), key=repr) == sorted(
            map(tuple, getattr(stored, name).collect()), key=repr)
    assert merged.bought.count() == 13
