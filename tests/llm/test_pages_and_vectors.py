"""Operators on web pages and vectors, on small made-up rows."""

import numpy as np
import pytest

from tillgraph.llm import page_text, vector_duplicates, vector_search

PAGE = """<html><body><nav><ul><li><a href="/a">Home</a><li><a href="/b">Shop</a></ul></nav>
<article><h1>Title {0} &amp; more</h1><p>First   paragraph<br>goes <b>on</b> here.<p>Second paragraph of page {0}.
<div class="comments"><p>I do not agree at all.</p></div></article><script>var a = "</p>";</script>
<footer>All rights reserved</footer></body></html>"""
VECTORS = "vec_id long, embedding array<float>, n_links long"


@pytest.fixture
def vectors(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(40, 8))
    rows = np.vstack([base, base[:10] + draw.normal(0, 0.1, (10, 8)), np.repeat(base[:1], 30, axis=0)]).astype("float32")
    odd = [None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [float("inf")] + [1.0] * 7, [None] + [1.0] * 7]
    values = [r.tolist() for r in rows] + odd
    return spark.createDataFrame([(i, v, 1) for i, v in enumerate(values)], VECTORS), rows.astype(float)


def test_page_text(spark):
    labeller = page_text.train([page_text.blocks(PAGE.format(i)) for i in range(20)])
    pages = spark.createDataFrame([(1, PAGE.format("x")), (2, None), (3, ""), (4, "<p")], "page_id long, html string")
    found = [r["main_text"] for r in page_text.extract_text(pages, labeller).orderBy("page_id").collect()]
    assert found[0] == "Title x & more\n\nFirst paragraph goes on here.\n\nSecond paragraph of page x."
    assert found[1:3] == ["", ""]
    assert page_text.extract_text(pages.limit(0), page_text.fit(pages.limit(0))).count() == 0


def test_hidden_elements_end_where_they_should():
    def texts(page: str) -> list[str]:
        return [block.text for block in page_text.blocks(page)]

    assert texts('<p>One</p><svg width="1"/><p>two</p><svg><text>no</text></svg><p>three</p>') == ["One", "two", "three"]
    assert texts("<template-card><p>One</p></template-card><object-view>two</object-view>") == ["One", "two"]
    assert texts("<p>One</p><iframe src=x><p>two</p><select><p>three</p><iframe>") == ["One", "two", "three"]
    assert texts("<p>One</p><SCRIPT>no</SCRIPT ><p>two</p><script>var no = '<p>no</p>'") == ["One", "two"]


def test_labeller_gradients_match_differences():
    labeller = page_text.BlockLabeller.new(hidden=3)
    labeller.weights = {k: v.astype(np.float64) for k, v in labeller.weights.items()}
    rows, mask = page_text.padded([page_text.features(page_text.blocks(PAGE.format(i)))[: 3 + i] for i in range(2)])
    labels = (np.arange(mask.size).reshape(mask.shape) % 2).astype(float)

    def loss() -> float:
        p = labeller.scores(rows, mask)
        return float(-((labels * np.log(p) + (1 - labels) * np.log(1 - p)) * mask).sum() / mask.sum())

    for name, gradient in labeller.gradients(rows, mask, labels).items():
        place = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        before = labeller.weights[name][place]
        labeller.weights[name][place] = before + 1e-3
        up = loss()
        labeller.weights[name][place] = before - 1e-3
        assert gradient[place] == pytest.approx((up - loss()) / 2e-3, rel=0.05, abs=1e-4)
        labeller.weights[name][place] = before


def test_nearest_matches_brute_force(vectors):
    table, rows = vectors
    found = vector_search.nearest(table, table.where("vec_id % 5 = 0"), k=7).orderBy("query_id", "rank").collect()
    expected = []
    for query in range(0, len(rows), 5):
        scores = [((rows[query] * row).sum(), i) for i, row in enumerate(rows) if i != query]
        expected += [(query, r + 1, i) for r, (_, i) in enumerate(sorted(scores, key=lambda s: (-s[0], s[1]))[:7])]
    assert [(r["query_id"], r["rank"], r["vec_id"]) for r in found] == expected
    assert vector_search.nearest(table.limit(0), table).count() == 0


@pytest.mark.parametrize("kind", ["signs", "one long vector"])
def test_nearest_with_ties_and_outliers(spark, kind):
    draw = np.random.default_rng(3)
    rows = draw.choice([-1.0, 1.0], (1500, 12)) if kind == "signs" else draw.normal(size=(1500, 12))
    if kind != "signs":
        rows[77] *= 1e8
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "vec_id long, embedding array<double>")
    found = vector_search.nearest(table, table.where("vec_id % 50 = 0"), k=20).orderBy("query_id", "rank").collect()
    expected = []
    for query in range(0, len(rows), 50):
        scores = (rows * rows[query]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(len(rows)), -scores)) if i != query][:20]
        expected += [(query, i) for i in order]
    assert [(r["query_id"], r["vec_id"]) for r in found] == expected


def test_nearest_over_several_shards_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 50)
    spread = {"spark.sql.shuffle.partitions": "7", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in spread}
    rows = np.random.default_rng(4).normal(size=(400, 6))
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "vec_id long, embedding array<double>")
    try:
        for key, value in spread.items():
            spark.conf.set(key, value)
        found = vector_search.nearest(table, table.where("vec_id % 4 = 0"), k=5).orderBy("query_id", "rank").collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    scores = rows[::4] @ rows.T
    scores[np.arange(100), np.arange(0, 400, 4)] = -np.inf
    assert [r["vec_id"] for r in found] == np.argsort(-scores, axis=1)[:, :5].ravel().tolist()


def test_training_does_not_depend_on_partitions(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(page_text, "train", lambda pages: seen.append([own[0].text for own in pages]))
    rows = [(i, PAGE.format(i)) for i in range(40)] + [(None, PAGE.format(40)), (41, None)]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    for partitions in (1, 9):
        page_text.fit(pages.repartition(partitions), sample=5)
    assert seen[0] == seen[1] and len(seen[0]) == 5


def test_relaxed_search_still_finds_most():
    points = np.random.default_rng(1).normal(size=(4000, 3))
    tree = vector_search.VantageTree(points)
    exact, _ = tree.search(points[:100], 10)
    relaxed, _ = tree.search(points[:100], 10, relax=1.5)
    distances = ((points[:100, None] - points) ** 2).sum(axis=2)
    assert (np.sort(exact, axis=1) == np.sort(np.argsort(distances, axis=1)[:, :10], axis=1)).all()
    assert np.mean([len(set(a) & set(b)) for a, b in zip(exact, relaxed, strict=True)]) >= 9


@pytest.mark.parametrize("cell_rows", [16, 16_384])
def test_vector_duplicates_match_brute_force(vectors, monkeypatch, cell_rows):
    monkeypatch.setattr(vector_duplicates, "CELL_ROWS", cell_rows)
    table, rows = vectors
    found = vector_duplicates.vector_duplicates(table).orderBy("vec_id").collect()
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    label = np.arange(len(rows))
    for _ in rows:
        label = np.where(near, label, len(rows)).min(axis=1)
    assert [r["n_links"] for r in found] == [*(near.sum(axis=1) - 1), *[0] * 6]
    assert [r["component_id"] for r in found] == [*label, *range(len(rows), len(rows) + 6)]
    assert vector_duplicates.vector_duplicates(table.limit(0)).count() == 0
