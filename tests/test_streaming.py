import os

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.landing import land_in_order
from tests.oracle import assert_same_rows, rows_of_spark
from tillgraph.operators import audits, reports
from tillgraph.operators import graph as graph_ops
from tillgraph.operators.clean import clean_rows
from tillgraph.plans.loads import load_batch
from tillgraph.sources.graph_store import GraphStore
from tillgraph.sources.tables import read_purchase_rows, read_stored_graph
from tillgraph.streaming import ingest, monitors
from tillgraph.streaming.batch_log import run_until_drained


@pytest.fixture()
def landing(spark, odd, tmp_path):
    """The odd raw rows landed as eight files, first half visible before a restart."""
    rows = read_purchase_rows(spark, odd)
    folder = str(tmp_path / "landing")
    hidden = str(tmp_path / "later")
    paths = land_in_order(rows, folder, 8)
    os.makedirs(hidden)
    for p in paths[4:]:
        os.link(p, os.path.join(hidden, os.path.basename(p)))
        os.unlink(p)
    return rows, folder, hidden, tmp_path


def release_rest(folder, hidden):
    for name in sorted(os.listdir(hidden)):
        os.link(os.path.join(hidden, name), os.path.join(folder, name))
        mtime = os.stat(os.path.join(hidden, name)).st_mtime
        os.utime(os.path.join(folder, name), (mtime, mtime))


def run_twice(start, folder, hidden):
    """Run a stream over the first files, stop, land the rest and resume from the checkpoint."""
    for query in start():
        run_until_drained(query)
    release_rest(folder, hidden)
    for query in start():
        run_until_drained(query)


def test_variant_load_survives_restart(spark, landing):
    rows, folder, hidden, tmp = landing
    store = GraphStore(spark, str(tmp / "graph"))
    run_twice(lambda: [ingest.stream_graph_load(
        monitors.purchase_row_stream(spark, folder, 2), store, str(tmp / "ck"), match="variant")], folder, hidden)
    expected = graph_ops.build_graph(rows, match="variant")
    graph = store.read()
    assert_same_rows(rows_of_spark(graph.bought), rows_of_spark(expected.bought))
    assert_same_rows(rows_of_spark(graph.customers), rows_of_spark(expected.customers))
    assert_same_rows(rows_of_spark(graph.products), rows_of_spark(expected.products))


def test_totals_and_counts_count_each_sale_once(spark, landing):
    rows, folder, hidden, tmp = landing
    out_t, out_c = str(tmp / "totals"), str(tmp / "counts")
    run_twice(lambda: [
        monitors.stream_total_spent(monitors.purchase_row_stream(spark, folder, 1), out_t, str(tmp / "ck_t")),
        monitors.stream_purchase_counts(monitors.purchase_row_stream(spark, folder, 3), out_c, str(tmp / "ck_c")),
    ], folder, hidden)
    edges = graph_ops.build_graph(rows, match="variant").bought
    want_t = reports.customer_spend(edges).select("Customer_ID", "Total_Spent", "Transaction_Count")
    assert_same_rows(rows_of_spark(monitors.total_spent_result(spark, out_t)), rows_of_spark(want_t))
    want_c = reports.product_purchase_counts(edges)
    assert_same_rows(rows_of_spark(monitors.purchase_counts_result(spark, out_c)), rows_of_spark(want_c))


def test_seen_sales_are_kept_in_tables_not_in_stream_state(spark, landing):
    _, folder, _, tmp = landing
    rows = monitors.purchase_row_stream(spark, folder, 2)
    for query in (
        monitors.stream_total_spent(rows, str(tmp / "totals"), str(tmp / "ck_t")),
        monitors.stream_purchase_counts(rows, str(tmp / "counts"), str(tmp / "ck_c")),
        *monitors.stream_daily_spend(rows, str(tmp / "daily"), str(tmp / "ck_d")),
    ):
        run_until_drained(query)
        assert query.recentProgress and not any(progress["stateOperators"] for progress in query.recentProgress)


def test_a_batch_is_compared_with_stored_rows_in_one_shuffle_without_caching(spark, landing, monkeypatch):
    rows, _, _, tmp = landing
    monkeypatch.setattr(DataFrame, "persist", lambda *_: pytest.fail("a batch was cached"))
    store = GraphStore(spark, str(tmp / "graph"))
    for batch in (rows.where("transaction_id % 3 = 0"), rows.where("transaction_id % 3 < 2")):
        load_batch(store, batch, match="variant")
    expected = graph_ops.build_graph(rows.where("transaction_id % 3 < 2"), match="variant").bought
    assert_same_rows(rows_of_spark(store.read().bought), rows_of_spark(expected))


def test_tasks_that_compare_sales_hold_a_bounded_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(graph_ops, "ROWS_PER_TASK", 100)
    stored = spark.range(500).selectExpr("id as transaction_id", "'a' as brand")
    # Null ids meet as equal; sale 1 has another brand, so it is another row.
    batch = spark.range(250, 1250).selectExpr("id as transaction_id", "'a' as brand").union(
        spark.createDataFrame([(1, "b"), (1, "b"), (None, "a")], "transaction_id long, brand string"))
    stored = stored.union(spark.createDataFrame([(None, "a")], "transaction_id long, brand string"))
    found = graph_ops.insert_absent(stored, batch, narrow_on="transaction_id")
    assert found.rdd.getNumPartitions() == 11
    assert sorted(map(tuple, found.collect())) == [(1, "b"), *((i, "a") for i in range(500, 1250))]
    assert graph_ops.insert_absent(None, batch, narrow_on="transaction_id").count() == 1002


def test_daily_spend_and_late_arrivals(spark, landing):
    rows, folder, hidden, tmp = landing
    out_d, out_l = str(tmp / "daily"), str(tmp / "late")
    run_twice(lambda: [
        *monitors.stream_daily_spend(monitors.purchase_row_stream(spark, folder, 1), out_d, str(tmp / "ck_d")),
        monitors.stream_late_arrivals(monitors.purchase_row_stream(spark, folder, 2), out_l, str(tmp / "ck_l")),
    ], folder, hidden)
    edges = graph_ops.build_graph(rows, match="variant").bought
    want_d = edges.groupBy("transaction_date").agg(
        F.count(F.lit(1)), F.countDistinct("customer_id"), F.sum(F.col("standard_cost").cast("decimal(18,6)")).cast("double"))
    assert_same_rows(rows_of_spark(monitors.daily_spend_result(spark, out_d)), rows_of_spark(want_d))
    delayed = audits.with_delay_days(rows).withColumn("arrival_date", audits.utc_date("loaded_at"))
    want_l = audits.late_rows(delayed, group="arrival_date")
    assert_same_rows(rows_of_spark(monitors.late_arrivals_result(spark, out_l)), rows_of_spark(want_l))


def test_first_arrivals_and_alerts_fire_once(spark, landing, odd):
    rows, folder, hidden, tmp = landing
    out_f, out_a = str(tmp / "first"), str(tmp / "alerts")
    customers = read_stored_graph(spark, odd).customers
    run_twice(lambda: [
        monitors.stream_first_arrivals(monitors.purchase_row_stream(spark, folder, 2), out_f, str(tmp / "ck_f")),
        monitors.stream_new_customer_alerts(
            monitors.purchase_row_stream(spark, folder, 2), customers, out_a, str(tmp / "ck_a")),
    ], folder, hidden)
    filled = clean_rows(rows.select("*")).columns
    first = audits.fill_all(rows).groupBy(*filled).agg(F.min(F.struct("loaded_at", "source_file")).alias("m"))
    want_f = first.select(*filled, "m.loaded_at", "m.source_file")
    assert_same_rows(rows_of_spark(monitors.first_arrivals_result(spark, out_f)), rows_of_spark(want_f))
    unknown = rows.join(customers, "customer_id", "left_anti").groupBy("customer_id").agg(
        F.min(F.struct("loaded_at", "source_file")).alias("m"))
    want_a = unknown.select("customer_id", "m.loaded_at", "m.source_file")
    assert_same_rows(rows_of_spark(monitors.new_customer_alerts_result(spark, out_a)), rows_of_spark(want_a))


def test_emit_once_streams_call_no_python_per_key(spark, landing, odd, capsys):
    _, folder, _, tmp = landing
    rows = monitors.purchase_row_stream(spark, folder)
    customers = read_stored_graph(spark, odd).customers
    for query in (
        monitors.stream_first_arrivals(rows, str(tmp / "first"), str(tmp / "ck_f")),
        monitors.stream_new_customer_alerts(rows, customers, str(tmp / "alerts"), str(tmp / "ck_a")),
    ):
        run_until_drained(query)
        query.explain()
        plan = capsys.readouterr().out
        assert "StateStoreSave" in plan and "Pandas" not in plan


def test_default_load_lies_between_variant_and_full_fan_out(spark, landing):
    rows, folder, hidden, tmp = landing
    store = GraphStore(spark, str(tmp / "graph"))
    run_twice(lambda: [ingest.stream_graph_load(
        monitors.purchase_row_stream(spark, folder, 2), store, str(tmp / "ck"), match="product_id")], folder, hidden)
    got = set(rows_of_spark(store.read().bought))
    assert len(got) == store.read().bought.count()
    assert set(rows_of_spark(graph_ops.build_graph(rows, match="variant").bought)) <= got
    assert got <= set(rows_of_spark(graph_ops.build_graph(rows).bought))


def test_workbook_stream_reports_bad_files_and_converts_each_once(spark, tmp_path):
    from tests.xlsx_writer import workbook
    from tillgraph.schema import EXPORT_COLUMNS

    landing = tmp_path / "landing"
    landing.mkdir()
    # Made-up workbooks for the test, and one corrupt upload.
    good = workbook([("Transactions", [["note"], EXPORT_COLUMNS, [1, 10, 100, ("date", 42740), True, "Approved",
                                                                  "Acme", "Road", "low", "small", 5.0, 1.0]])])
    (landing / "w1.xlsx").write_bytes(good)
    (landing / "w2.xlsx").write_bytes(b"corrupt")
    (landing / "w3.xlsx").write_bytes(good)
    out, errors, ck = str(tmp_path / "rows"), str(tmp_path / "errors"), str(tmp_path / "ck")
    for _ in range(2):
        run_until_drained(ingest.stream_workbook_ingest(ingest.workbook_file_stream(spark, str(landing), 1), out, errors, ck))
    rows = ingest.workbook_rows_result(spark, out).collect()
    assert len(rows) == 2 and {r.transaction_date for r in rows} == {"2017-01-05"}
    bad = ingest.workbook_errors_result(spark, errors).collect()
    assert len(bad) == 1 and bad[0].path.endswith("w2.xlsx")
