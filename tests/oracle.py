"""Comparing a Spark result with the same question asked of DuckDB."""

import math
import os

import duckdb

TABLES = [
    "purchase_rows",
    "product_nodes",
    "customer_nodes",
    "bought_edges",
    "csv_files",
    "workbook_files",
    "sale_stores",
]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(spark_rows, sql_rows, ordered=False):
    if not ordered:
        spark_rows = sorted(spark_rows, key=_key)
        sql_rows = sorted(sql_rows, key=_key)
    assert len(spark_rows) == len(sql_rows), (len(spark_rows), len(sql_rows))
    for a, b in zip(spark_rows, sql_rows):
        assert a == b, (a, b)
