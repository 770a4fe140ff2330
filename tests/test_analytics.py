import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duck, rows_of_spark, rows_of_sql
from tillgraph.operators import learning
from tillgraph.plans import analytics
from tillgraph.plans.graph_reports import PURCHASES_SQL
from tillgraph.schema import BOUGHT_SCHEMA, CUSTOMERS_SCHEMA, PRODUCTS_SCHEMA
from tillgraph.sources.tables import PurchaseGraph, read_purchase_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_co_purchase_and_jaccard_match_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    con = duck(base)
    assert_same_rows(rows_of_spark(analytics.co_purchase_pairs(spark, base)),
                     rows_of_sql(con, analytics.CO_PURCHASE_PAIRS_SQL))
    assert_same_rows(rows_of_spark(analytics.product_jaccard_neighbours(spark, base)),
                     rows_of_sql(con, analytics.PRODUCT_JACCARD_NEIGHBOURS_SQL))


def _buyer_pairs(base):
    return duck(base).execute(
        f"SELECT customer_id, product_id, COUNT(*) FROM ({PURCHASES_SQL}) p GROUP BY 1, 2").fetchall()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_components_match_union_find(spark, request, folder):
    base = request.getfixturevalue(folder)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for customer, product, _ in _buyer_pairs(base):
        ra, rb = find(("c", customer)), find(("p", product))
        if ra != rb:
            parent[ra] = rb
    members = {}
    for customer, _, _ in _buyer_pairs(base):
        members.setdefault(find(("c", customer)), set()).add(customer)
    want = [(c, min(group), len(group)) for group in members.values() for c in group]
    got = rows_of_spark(analytics.customer_components(spark, base))
    assert_same_rows(got, want)


def test_components_with_several_communities(spark):
    from tillgraph.operators.network import customer_components
    from tillgraph.sources.tables import PurchaseGraph

    # Made-up graph: customers 5-6-7 share products in a chain, 9 is alone, 8 shares with nobody else.
    edges = [(5, 1), (6, 1), (6, 2), (7, 2), (9, 3), (8, 4), (8, 4)]
    bought = spark.createDataFrame(
        [(c, p, "b", "l", i, "2017-01-01", False, "Approved", 1.0, 1.0) for i, (c, p) in enumerate(edges)],
        "customer_id long, product_id long, brand string, product_line string, transaction_id long, "
        "transaction_date string, online_order boolean, order_status string, list_price double, standard_cost double")
    graph = PurchaseGraph(spark.createDataFrame([(c,) for c in [5, 6, 7, 8, 9]], "customer_id long"),
                          spark.createDataFrame([(p, "b", "l") for p in [1, 2, 3, 4]], "product_id long, brand string, product_line string"),
                          bought)
    got = sorted(tuple(r) for r in customer_components(graph).collect())
    assert got == [(5, 5, 3), (6, 5, 3), (7, 5, 3), (8, 8, 1), (9, 9, 1)]


def test_pagerank_matches_dense_power_iteration(spark, sf001):
    pairs = _buyer_pairs(sf001)
    customers = sorted({c for c, _, _ in pairs})
    products = sorted({p for _, p, _ in pairs})
    nodes = [("customer", c) for c in customers] + [("product", p) for p in products]
    index = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for c, p, n in pairs:
        w[index[("customer", c)], index[("product", p)]] += n
        w[index[("product", p)], index[("customer", c)]] += n
    transition = w / w.sum(axis=1, keepdims=True)
    rank = np.full(len(nodes), 1.0 / len(nodes))
    for _ in range(1000):
        rank = 0.15 / len(nodes) + 0.85 * transition.T @ rank
    got = {(r.node_type, r.node_id): r.rank for r in analytics.product_pagerank(spark, sf001).collect()}
    assert len(got) == len(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for node, i in index.items():
        assert abs(got[node] - rank[i]) <= 1e-6 * rank[i]


def test_sketches_within_their_bounds(spark, sf01):
    con = duck(sf01)
    exact = dict(con.execute("SELECT product_id, COUNT(DISTINCT customer_id) FROM purchase_rows GROUP BY 1").fetchall())
    got = {r.product_id: r.approx_customers for r in analytics.approx_distinct_customers_per_product(spark, sf01).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[p] - exact[p]) / exact[p] for p in exact]
    assert max(errors) <= 0.10 and sum(errors) / len(errors) <= 0.03

    months = {r.month: (r.approx_customers, r.rows) for r in analytics.approx_distinct_customers_per_month(spark, sf01).collect()}
    exact_m = con.execute("""SELECT CASE WHEN try_strptime(transaction_date, '%Y-%m-%d') IS NOT NULL
                                   AND regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                   THEN substr(transaction_date, 1, 7) END, COUNT(DISTINCT customer_id), COUNT(*)
                             FROM purchase_rows GROUP BY 1""").fetchall()
    assert len(months) == len(exact_m)
    for month, distinct, rows in exact_m:
        assert months[month][1] == rows
        assert abs(months[month][0] - distinct) <= 0.10 * distinct

    top = [(r.product_id, r.approx_rows) for r in analytics.approx_top_products(spark, sf01).collect()]
    counts = dict(con.execute("SELECT product_id, COUNT(*) FROM purchase_rows GROUP BY 1").fetchall())
    total = sum(counts.values())
    kth = sorted(counts.values(), reverse=True)[19]
    assert len(top) == 20
    for product, approx in top:
        assert abs(approx - counts[product]) <= 0.001 * total
        assert counts[product] >= kth - 0.002 * total
    returned = {p for p, _ in top}
    assert all(p in returned for p, n in counts.items() if n > kth + 0.002 * total)


def test_cost_quantiles_within_rank_error(spark, odd):
    con = duck(odd)
    got = {r.product_line: r for r in analytics.approx_cost_quantiles(spark, odd).collect()}
    groups = {}
    for line, cost in con.execute(
            "SELECT product_line, standard_cost FROM purchase_rows WHERE standard_cost IS NOT NULL AND NOT isnan(standard_cost)").fetchall():
        groups.setdefault(line, []).append(cost)
    assert set(got) == set(groups)
    for line, values in groups.items():
        values = sorted(values)
        n = len(values)
        assert got[line].n == n
        for q, value in ((0.5, got[line].p50), (0.9, got[line].p90), (0.99, got[line].p99)):
            first = values.index(value) + 1
            last = n - values[::-1].index(value)
            assert first - 0.01 * n <= q * n <= last + 0.01 * n


def test_cancellation_model_beats_threshold(spark, sf01):
    scores = analytics.cancellation_model(spark, sf01)
    labels = learning.sale_labels_and_features(read_purchase_rows(spark, sf01)).where(F.col("label").isNotNull())
    held_out = labels.where(F.col("transaction_id") % 5 == 0)
    assert scores.count() == held_out.count()
    assert scores.where((F.col("cancel_probability") < 0) | (F.col("cancel_probability") > 1)).count() == 0
    assert learning.holdout_auc(scores, held_out) >= 0.58


def test_recommendations_skip_bought_products(spark, sf001):
    recs = analytics.product_recommendations(spark, sf001)
    bought = duck(sf001).execute(
        f"SELECT DISTINCT customer_id, product_id FROM ({PURCHASES_SQL}) p "
        "UNION SELECT customer_id, product_id FROM purchase_rows").fetchall()
    bought = set(bought)
    rows = recs.collect()
    assert rows
    assert not any((r.customer_id, r.product_id) in bought for r in rows)
    per_customer = {}
    for r in rows:
        per_customer.setdefault(r.customer_id, []).append((r.rank, r.score))
    for ranks in per_customer.values():
        ranks.sort()
        assert [r for r, _ in ranks] == list(range(1, len(ranks) + 1)) and len(ranks) <= 10
        assert all(a[1] >= b[1] for a, b in zip(ranks, ranks[1:]))


def test_recommendations_do_not_depend_on_blocks(spark, sf001, monkeypatch):
    whole = {(r[0], r[1]): r[2] for r in analytics.product_recommendations(spark, sf001).collect()}
    monkeypatch.setattr("tillgraph.operators.learning.BLOCK_ROWS", 50)
    assert {(r[0], r[1]): r[2] for r in analytics.product_recommendations(spark, sf001).collect()} == whole


def test_segments_cover_every_customer(spark, sf001):
    segments = analytics.customer_segments(spark, sf001)
    customers = duck(sf001).execute(f"SELECT COUNT(DISTINCT customer_id) FROM ({PURCHASES_SQL}) p").fetchall()[0][0]
    rows = segments.collect()
    assert len(rows) == customers == len({r.customer_id for r in rows})
    assert {r.segment for r in rows} <= set(range(4))


@pytest.mark.parametrize("diagonal,upper_only", [(False, True), (True, False), (False, False)])
def test_block_product_matches_pairwise_sums(monkeypatch, diagonal, upper_only):
    import pandas as pd

    from tillgraph.operators import network

    # Small tiles and chunks force the tiled, chunked path on made-up entries.
    monkeypatch.setattr(network, "TILE", 64)
    monkeypatch.setattr(network, "CHUNK_CELLS", 500)
    rng = np.random.default_rng(1)
    entries = pd.DataFrame({"customer_id": rng.integers(0, 400, 3000), "product_id": rng.integers(0, 300, 3000)})
    entries = entries.drop_duplicates().reset_index(drop=True)
    entries["l"], entries["r"] = rng.random(len(entries)), rng.random(len(entries))
    got = network._block_products(entries, "l", "r", diagonal, upper_only)
    pairs = entries.merge(entries, on="customer_id")
    pairs["value"] = pairs["l_x"] * pairs["r_y"]
    want = pairs.groupby(["product_id_x", "product_id_y"])["value"].sum().reset_index()
    want.columns = ["a", "b", "value"]
    if upper_only:
        want = want[want.a < want.b]
    elif not diagonal:
        want = want[want.a != want.b]
    merged = want.merge(got, on=["a", "b"], how="outer")
    assert len(merged) == len(want) == len(got)
    assert np.allclose(merged.value_x, merged.value_y)


def test_heavy_hitter_summary_error_bound_with_small_capacity(spark):
    from collections import Counter

    from tillgraph.operators.sketches import approx_top_values

    # Made-up skewed stream for the test: one value holds a third of the rows.
    rng = np.random.default_rng(3)
    values = np.concatenate([np.full(3000, 7), rng.zipf(1.5, 6000) % 500]).astype("int64")
    rng.shuffle(values)
    df = spark.createDataFrame([(int(v),) for v in values], "product_id long").repartition(4)
    capacity = 50
    top = approx_top_values(df, "product_id", k=5, capacity=capacity).collect()
    exact = Counter(values.tolist())
    assert top[0].product_id == 7
    for row in top:
        assert 0 <= exact[row.product_id] - row.approx_rows <= len(values) / (capacity + 1)


def test_pagerank_solves_its_equation(spark, sf001):
    from tillgraph.operators import network
    from tillgraph.sources.tables import read_stored_graph

    graph = read_stored_graph(spark, sf001)
    found = {(r.node_type, r.node_id): r.rank for r in network.pagerank(graph).collect()}
    place = {node: i for i, node in enumerate(found)}
    weights = np.zeros((len(place), len(place)))
    for r in network.buyer_pairs(graph).collect():
        a, b = place["customer", r.customer_id], place["product", r.product_id]
        weights[a, b] = weights[b, a] = r.weight
    steps = weights / weights.sum(axis=1)[:, None]
    exact = np.linalg.solve(np.eye(len(place)) - 0.85 * steps.T, np.full(len(place), 0.15 / len(place)))
    assert np.allclose(list(found.values()), exact, rtol=1e-5)


def test_components_of_a_long_chain(spark):
    from tillgraph.operators.components import connected_components

    links = spark.createDataFrame([(i, i + 1) for i in range(10, 510)] + [(1, 2), (3, None), (4, 4)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {1: 1, 2: 1} | {i: 10 for i in range(10, 511)}
    assert connected_components(links.limit(0)).count() == 0


def test_recommendations_for_ids_beyond_32_bits(spark):
    far = 1 << 40
    bought = [(far + c, far + p, "b", "l", 10 * c + p, "2020-01-01", True, "Approved", 2.0, 1.0) for c in range(8) for p in range(6) if (c + p) % 3]
    graph = PurchaseGraph(
        spark.createDataFrame([(far + c,) for c in range(8)], CUSTOMERS_SCHEMA),
        spark.createDataFrame([(far + p, "b", "l") for p in range(6)], PRODUCTS_SCHEMA),
        spark.createDataFrame(bought, BOUGHT_SCHEMA),
    )
    found = {(r["customer_id"], r["product_id"]) for r in learning.recommend_products(graph).collect()}
    assert found == {(far + c, far + p) for c in range(8) for p in range(6) if (c + p) % 3 == 0}
