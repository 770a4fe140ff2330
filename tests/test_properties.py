"""Laws of the loader and reports on generated batches, including odd rows."""

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.oracle import rows_of_spark
from tillgraph.operators import reports
from tillgraph.operators.graph import build_graph
from tillgraph.plans.loads import load_batch
from tillgraph.schema import PURCHASE_ROWS_SCHEMA
from tillgraph.sources.graph_store import GraphStore

# Made-up field values for generated test rows, odd ones included (spaces, case, the text nan, NaN).
ROW = st.tuples(
    st.integers(1, 6),
    st.integers(1, 3),
    st.integers(1, 4),
    st.sampled_from(["2017-01-05", None, "nan", "2017-02-30"]),
    st.sampled_from([True, False, None]),
    st.sampled_from(["Approved", "Cancelled", None]),
    st.sampled_from(["Acme", "acme", " Acme", None, "nan"]),
    st.sampled_from(["Road", None]),
    st.sampled_from([10.0, 12.5]),
    st.sampled_from([None, float("nan"), 0.0, 3.25, -1.0]),
)
BATCH = st.lists(ROW, min_size=0, max_size=25)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def frame(spark, data, partitions=1):
    full = [(*r[:8], None, None, *r[8:], "f.csv", None) for r in data]
    return spark.createDataFrame(full, PURCHASE_ROWS_SCHEMA).repartition(partitions)


def sorted_rows(df):
    return sorted(rows_of_spark(df), key=repr)


@SETTINGS
@given(BATCH)
def test_loading_twice_equals_loading_once(spark, tmp_path_factory, data):
    store = GraphStore(spark, str(tmp_path_factory.mktemp("graph")))
    once = sorted_rows(load_batch(store, frame(spark, data)).bought)
    twice = sorted_rows(load_batch(store, frame(spark, data)).bought)
    assert once == twice


@SETTINGS
@given(BATCH, st.integers(1, 5), st.randoms())
def test_row_order_and_partitions_do_not_matter(spark, data, partitions, rng):
    shuffled = list(data)
    rng.shuffle(shuffled)
    for match in ("product_id", "variant"):
        first = build_graph(frame(spark, data), match)
        second = build_graph(frame(spark, shuffled, partitions), match)
        assert sorted_rows(first.bought) == sorted_rows(second.bought)
        assert sorted_rows(reports.average_spend(first)) == sorted_rows(reports.average_spend(second))


@SETTINGS
@given(BATCH)
def test_counts_add_up_and_reports_agree(spark, data):
    graph = build_graph(frame(spark, data))
    edges = graph.bought.count()
    assert sum(r.Purchase_Count for r in reports.purchase_counts(graph).collect()) == edges
    assert sum(r.Transaction_Count for r in reports.purchase_frequency(graph).collect()) == edges
    totals = {r.Customer_ID: r.Total_Spent for r in reports.total_spent(graph).collect()}
    counts = {r.Customer_ID: r.Transaction_Count for r in reports.purchase_frequency(graph).collect()}
    for r in reports.average_spend(graph).collect():
        assert r.Total_Spent == totals[r.Customer_ID] and r.Transaction_Count == counts[r.Customer_ID]
        assert r.Average_Spend == r.Total_Spent / r.Transaction_Count


@SETTINGS
@given(BATCH)
def test_match_modes_agree_with_one_variant_per_product(spark, data):
    one_variant = [(*r[:6], "Acme", "Road", *r[8:]) for r in data]
    default = build_graph(frame(spark, one_variant))
    variant = build_graph(frame(spark, one_variant), match="variant")
    assert sorted_rows(default.bought) == sorted_rows(variant.bought)


def test_variant_edges_never_exceed_default_edges(spark):
    rng = random.Random(7)
    data = [
        (rng.randint(1, 9), rng.randint(1, 3), rng.randint(1, 4), "2017-01-05", None, "Approved",
         rng.choice(["A", "a", None]), "Road", 10.0, 1.0) for _ in range(60)]
    default = build_graph(frame(spark, data)).bought.count()
    variant = build_graph(frame(spark, data), match="variant").bought.count()
    assert variant <= default
