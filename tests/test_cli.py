import pytest

from tests.xlsx_writer import workbook
from tillgraph.cli import main
from tillgraph.operators.clean import LoadValidationError
from tillgraph.sources.graph_store import GraphStore

# Made-up sales for the test; the last one has no customer.
HEADER = (
    "transaction_id,product_id,customer_id,transaction_date,online_order,order_status,"
    "brand,product_line,list_price,standard_cost\n"
)
SALES = "1,7,5,2017-01-02,True,Approved,Solex,Road,10.5,4\n2,7,6,2017-01-03,,Approved,Solex,Road,10.5,\n"
INVALID = "3,7,,2017-01-04,True,Approved,Solex,Road,10.5,4\n"


def test_run_writes_output(spark, sf001, tmp_path):
    target = str(tmp_path / "out")
    main(["run", "top_products", "--data", sf001, "--output", target])
    assert spark.read.parquet(target).count() == 20


def test_loading_exports_twice_leaves_the_same_graph(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "sales.csv").write_text(HEADER + SALES)
    graph = str(tmp_path / "graph")
    for _ in range(2):
        main(["load", "--graph", graph, "--exports", str(tmp_path / "landing")])
        edges = GraphStore(spark, graph).read_table("bought").orderBy("transaction_id").collect()
        assert [(e["transaction_id"], e["customer_id"], e["online_order"], e["standard_cost"]) for e in edges] == [
            (1, 5, True, 4.0),
            (2, 6, False, 0.0),
        ]


def test_an_invalid_export_stops_the_load_unless_it_is_quarantined(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "sales.csv").write_text(HEADER + SALES + INVALID)
    store = GraphStore(spark, str(tmp_path / "graph"))
    load = ["load", "--graph", store.path, "--exports", str(tmp_path / "landing")]
    with pytest.raises(LoadValidationError):
        main(load)
    assert not store.has_table("customers")
    main([*load, "--quarantine", str(tmp_path / "quarantine")])
    assert store.read_table("bought").count() == 2
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 1


def test_loading_rows_of_a_data_folder(spark, sf001, tmp_path):
    main(["load", "--graph", str(tmp_path / "graph"), "--data", sf001, "--match", "variant"])
    assert GraphStore(spark, str(tmp_path / "graph")).read_table("bought").count() > 0


def test_exports_and_workbooks_load_as_one_batch(spark, tmp_path):
    # Made-up sales: a workbook brings a second variant of product 7 and an id too large for its type.
    (tmp_path / "sales.csv").write_text(HEADER + SALES + INVALID)
    header = HEADER.strip().split(",")
    rows = [["note"], header, [4, 7, 8, ("date", 42740), True, "N/A", "Solex", "Touring", 9.5, 3], ["9" * 20, 7, 8, None, None, None, None, None, 1, 1]]
    (tmp_path / "sales.xlsx").write_bytes(workbook([("Transactions", rows)]))
    graph, quarantine = str(tmp_path / "graph"), str(tmp_path / "quarantine")
    load = ["load", "--graph", graph, "--exports", str(tmp_path / "*.csv"), "--workbooks", str(tmp_path / "*.xlsx")]
    with pytest.raises(SystemExit):
        main(load)
    store = GraphStore(spark, graph)
    for _ in range(2):
        main([*load, "--quarantine", quarantine])
        tables = [sorted(map(tuple, store.read_table(name).collect())) for name in ("customers", "products", "bought")]
        assert tables[:2] == [[(5,), (6,), (8,)], [(7, "Solex", "Road"), (7, "Solex", "Touring")]]
        assert [(e[4], e[3], e[7]) for e in tables[2]] == [
            (1, "Road", "Approved"), (1, "Touring", "Approved"), (2, "Road", "Approved"), (2, "Touring", "Approved"),
            (4, "Road", "nan"), (4, "Touring", "nan"),
        ]
        problems = spark.read.parquet(quarantine).collect()
        assert sorted((p["path"][-4:], p["record_number"], p["column"], p["problem"]) for p in problems) == [
            (".csv", 3, "customer_id", "missing"),
            ("xlsx", 4, "transaction_id", "not_whole_number"),
        ]


def test_erasing_customers_of_a_data_folder(spark, sf001, tmp_path):
    (tmp_path / "ids.txt").write_text("1\n\n -7 \n")
    erase = ["erase", "--data", sf001, "--requests", str(tmp_path / "ids.txt"), "--output"]
    main([*erase, str(tmp_path / "kept")])
    (row,) = spark.read.parquet(str(tmp_path / "kept" / "erasure_report.parquet")).collect()
    assert row.customer_id == 1 and row.raw_rows > 0
    (tmp_path / "ids.txt").write_text("1\nseven\n")
    with pytest.raises(Exception, match="seven"):
        main([*erase, str(tmp_path / "again")])
