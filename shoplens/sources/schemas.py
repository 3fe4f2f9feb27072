"""Explicit schemas of the raw inputs.

Reading with a declared schema keeps every scan cheap (no inference pass) and
makes a drifting export fail at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)

PAYMENTS_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("purchased_at", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("order_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_type", T.StringType()),
    T.StructField("product_group", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("payment_status", T.StringType()),
])

# One landed response of the shop interface (orders or products).
PAGES_SCHEMA = T.StructType([
    T.StructField("extract_id", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("request_cursor", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

CORRUPT_FIELD = "_corrupt_record"


def _money_set() -> T.StructType:
    return T.StructType([T.StructField("shopMoney", T.StructType([
        T.StructField("amount", T.StringType()),
        T.StructField("currencyCode", T.StringType()),
    ]))])


def _connection(node: T.StructType) -> T.StructType:
    return T.StructType([T.StructField("edges", T.ArrayType(
        T.StructType([T.StructField("node", node)])))])


_PAGE_INFO = T.StructType([
    T.StructField("hasNextPage", T.BooleanType()),
    T.StructField("endCursor", T.StringType()),
])

_ERRORS = T.ArrayType(T.StructType([T.StructField("message", T.StringType())]))

DISCOUNT_NODE = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("value", T.StructType([
        T.StructField("amount", T.StringType()),
        T.StructField("currencyCode", T.StringType()),
        T.StructField("percentage", T.StringType()),
    ])),
])

# quantity is decoded as text on purpose: a numeric field would turn an
# unreadable value such as "x" into null, and the pack-size fallback for
# unreadable quantities could never apply.
LINE_ITEM_NODE = T.StructType([
    T.StructField("sku", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("quantity", T.StringType()),
    T.StructField("originalUnitPriceSet", _money_set()),
])

ORDER_NODE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("createdAt", T.StringType()),
    T.StructField("cancelledAt", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("totalPriceSet", _money_set()),
    T.StructField("customer", T.StructType([T.StructField("email", T.StringType())])),
    T.StructField("discountApplications", _connection(DISCOUNT_NODE)),
    T.StructField("lineItems", _connection(LINE_ITEM_NODE)),
])

ORDER_BODY_SCHEMA = T.StructType([
    T.StructField("data", T.StructType([T.StructField("orders", T.StructType([
        T.StructField("edges", T.ArrayType(T.StructType([T.StructField("node", ORDER_NODE)]))),
        T.StructField("pageInfo", _PAGE_INFO),
    ]))])),
    T.StructField("errors", _ERRORS),
    T.StructField(CORRUPT_FIELD, T.StringType()),
])

VARIANT_NODE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("barcode", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("compareAtPrice", T.StringType()),
    T.StructField("inventoryQuantity", T.StringType()),
    T.StructField("inventoryItem", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("unitCost", T.StructType([
            T.StructField("amount", T.StringType()),
            T.StructField("currencyCode", T.StringType()),
        ])),
    ])),
])

PRODUCT_NODE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("productType", T.StringType()),
    T.StructField("vendor", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("createdAt", T.StringType()),
    T.StructField("updatedAt", T.StringType()),
    T.StructField("publishedAt", T.StringType()),
    T.StructField("variants", _connection(VARIANT_NODE)),
])

PRODUCT_BODY_SCHEMA = T.StructType([
    T.StructField("data", T.StructType([T.StructField("products", T.StructType([
        T.StructField("edges", T.ArrayType(T.StructType([T.StructField("node", PRODUCT_NODE)]))),
        T.StructField("pageInfo", _PAGE_INFO),
    ]))])),
    T.StructField("errors", _ERRORS),
    T.StructField(CORRUPT_FIELD, T.StringType()),
])

# List sizes at which the shop interface stops returning elements.
ORDER_DISCOUNT_CAP = 10
ORDER_LINE_CAP = 100
PRODUCT_VARIANT_CAP = 100
