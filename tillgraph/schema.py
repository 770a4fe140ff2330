"""Table schemas, key lists and the missing-value tokens of the purchase graph."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten columns the loader keeps from a transaction row, in loader order.
LOADER_COLUMNS = [
    "transaction_id",
    "product_id",
    "customer_id",
    "transaction_date",
    "online_order",
    "order_status",
    "brand",
    "product_line",
    "list_price",
    "standard_cost",
]

# Text columns whose missing values the graph stores as the text "nan".
FILLED_TEXT_COLUMNS = ["transaction_date", "order_status", "brand", "product_line"]
MISSING_TEXT = "nan"

# Columns every row must carry for a load to succeed.
REQUIRED_COLUMNS = ["transaction_id", "product_id", "customer_id", "list_price"]

CUSTOMER_KEY = ["customer_id"]
PRODUCT_KEY = ["product_id", "brand", "product_line"]

# A BOUGHT edge: customer end, product end, then the six sale properties.
EDGE_COLUMNS = [
    "customer_id",
    "product_id",
    "brand",
    "product_line",
    "transaction_id",
    "transaction_date",
    "online_order",
    "order_status",
    "list_price",
    "standard_cost",
]
# Edge columns that come from the sale itself, not from the product variant.
SALE_COLUMNS = [c for c in EDGE_COLUMNS if c not in ("brand", "product_line")]

CUSTOMERS_SCHEMA = T.StructType([T.StructField("customer_id", T.LongType())])

PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("brand", T.StringType()),
        T.StructField("product_line", T.StringType()),
    ]
)

_EDGE_TYPES = {
    "customer_id": T.LongType(),
    "product_id": T.LongType(),
    "brand": T.StringType(),
    "product_line": T.StringType(),
    "transaction_id": T.LongType(),
    "transaction_date": T.StringType(),
    "online_order": T.BooleanType(),
    "order_status": T.StringType(),
    "list_price": T.DoubleType(),
    "standard_cost": T.DoubleType(),
}
BOUGHT_SCHEMA = T.StructType([T.StructField(c, _EDGE_TYPES[c]) for c in EDGE_COLUMNS])

CLEAN_SCHEMA = T.StructType([T.StructField(c, _EDGE_TYPES[c]) for c in LOADER_COLUMNS])

# Raw transaction rows as they land: the loader columns, two descriptive extras
# the loader ignores, and where and when the row arrived.
PURCHASE_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("transaction_date", T.StringType()),
        T.StructField("online_order", T.BooleanType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("product_line", T.StringType()),
        T.StructField("product_class", T.StringType()),
        T.StructField("product_size", T.StringType()),
        T.StructField("list_price", T.DoubleType()),
        T.StructField("standard_cost", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
PURCHASE_ROW_COLUMNS = [f.name for f in PURCHASE_ROWS_SCHEMA.fields]

# Columns a CSV export or workbook sheet may carry, as raw text.
EXPORT_COLUMNS = [
    "transaction_id",
    "product_id",
    "customer_id",
    "transaction_date",
    "online_order",
    "order_status",
    "brand",
    "product_line",
    "product_class",
    "product_size",
    "list_price",
    "standard_cost",
]
CSV_SCAN_COLUMNS = EXPORT_COLUMNS + ["note"]

# Field texts read as missing, the default missing-value tokens of the
# pandas CSV reader (the empty field is handled separately).
MISSING_TOKENS = [
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# Texts accepted for the online_order flag.
TRUE_FLAGS = ["True", "true", "1", "1.0"]
FALSE_FLAGS = ["False", "false", "0", "0.0"]
