"""Landed responses of the shop interface: decode, classify, audit.

A landing table holds one row per HTTP response as it arrived.  Bodies are
decoded with ``from_json`` against an explicit schema (an unparsable body
lands in a corrupt-record field instead of failing the job), so decoding is
a narrow, per-row step with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.columns import parse_api_timestamp, product_tags, to_currency
from shoplens.session import materialize
from shoplens.sources.schemas import (
    CORRUPT_FIELD,
    ORDER_BODY_SCHEMA,
    ORDER_DISCOUNT_CAP,
    ORDER_LINE_CAP,
    PRODUCT_BODY_SCHEMA,
    PRODUCT_VARIANT_CAP,
)

ORDERS = "orders"
PRODUCTS = "products"
_SCHEMAS = {ORDERS: ORDER_BODY_SCHEMA, PRODUCTS: PRODUCT_BODY_SCHEMA}
PAGE_KEY = ("extract_id", "page_no")


def decode_pages(pages: DataFrame, source: str) -> DataFrame:
    """Parse every body; add ``doc``, ``connection`` (data.<source>) and ``good``.

    ``good`` means the body is JSON and carries ``data.<source>``.  A field of an
    unexpected type is null, and the rest of its page stays.  The parsed body leaves a
    generator, so filters and projections above read it instead of parsing again.
    """
    doc = F.from_json("body", _SCHEMAS[source], {"columnNameOfCorruptRecord": CORRUPT_FIELD})
    out = pages.select("*", F.explode(F.array(doc)).alias("doc"))
    whole = F.col(f"doc.{CORRUPT_FIELD}").isNull() | F.try_parse_json("body").isNotNull()
    parsed = F.col("doc").isNotNull() & whole
    connection = F.col("doc.data").getField(source)
    return (out.withColumn("parsed", F.col("body").isNotNull() & parsed)
            .withColumn("connection", F.when(F.col("parsed"), connection))
            .withColumn("good", F.col("connection").isNotNull()))


def problem(status: Column | None = None) -> Column:
    """Why a decoded response holds no usable data; null for a good one."""
    bad_http = (F.col("status_code") != 200) | F.col("body").isNull()
    has_errors = F.col("doc.errors").isNotNull()
    return (F.when(F.col("good"), F.lit(None).cast("string"))
            .when(bad_http, "http_error")
            .when(~F.col("parsed"), "unparsable")
            .when(has_errors & F.col("doc.data").isNull(), "graphql_error")
            .otherwise("no_data"))


def bad_responses(decoded: DataFrame, source: str) -> DataFrame:
    """Responses without a good body, and whether a later good re-fetch exists.

    The latest good fetch per page is found with a window over the page key;
    a page has only a handful of responses, so the groups stay tiny.
    """
    page = Window.partitionBy(*PAGE_KEY)
    last_good = F.max(F.when(F.col("good"), F.col("fetched_at"))).over(page)
    return (decoded.select(*PAGE_KEY, "fetched_at", "status_code", problem().alias("problem"), "good")
            .withColumn("last_good", last_good)
            .where(~F.col("good"))
            .select(F.lit(source).alias("source"), "extract_id", "page_no", "fetched_at",
                    "status_code", "problem",
                    F.coalesce(F.col("last_good") > F.col("fetched_at"), F.lit(False)).alias("refetched")))


def latest_good_pages(decoded: DataFrame) -> DataFrame:
    """Per (extract_id, page_no) the latest response that is good.

    Whole repeated landings tie on ``fetched_at`` and are identical, so any of
    them may stand for the page.
    """
    w = Window.partitionBy(*PAGE_KEY).orderBy(F.col("fetched_at").desc())
    return (decoded.where("good").withColumn("_k", F.row_number().over(w))
            .where("_k = 1").drop("_k"))


def page_chain_audit(decoded: DataFrame, source: str) -> DataFrame:
    """Per extraction run: pages, responses, gaps, cursor-chain check, capped lists.

    Consecutive pages are linked by an equi-join on (extract_id, page_no - 1)
    rather than a window over the run, so one huge run is still spread over
    many tasks; the per-run results are plain combinable aggregates.
    """
    # One narrow row per response (no body): the JSON is parsed once, and both
    # per-run aggregates below read this small table.
    narrow = materialize(decoded.select(
        *PAGE_KEY, "fetched_at", "request_cursor", "good",
        F.col("connection.pageInfo.endCursor").alias("end_cursor"),
        F.col("connection.pageInfo.hasNextPage").alias("has_next"),
        F.when(F.col("good"), capped_lists(F.col("connection"), source)).alias("capped")),
        f"{source}-responses")
    chosen = latest_good_pages(narrow).select(*PAGE_KEY, "request_cursor", "end_cursor", "has_next",
                                              "capped")
    prev = chosen.select("extract_id", (F.col("page_no") + 1).alias("page_no"),
                         F.col("end_cursor").alias("prev_cursor"))
    linked = chosen.join(prev, list(PAGE_KEY), "left")
    link_ok = F.when(F.col("page_no") == 1, F.col("request_cursor").isNull()).otherwise(
        F.col("prev_cursor").isNotNull() & (F.col("request_cursor") == F.col("prev_cursor")))
    per_run_good = linked.groupBy("extract_id").agg(
        F.count_if(F.col("page_no") >= 1).alias("good_pages"),
        F.bool_and(F.coalesce(link_ok, F.lit(False))).alias("links_ok"),
        F.max_by("has_next", "page_no").alias("last_has_next"),
        F.max("page_no").alias("last_good_page"),
        F.sum("capped").alias("capped_lists"))
    landed = narrow.groupBy("extract_id").agg(
        F.count_distinct("page_no").alias("pages"),
        F.count(F.lit(1)).alias("responses"),
        F.count_if(~F.col("good")).alias("bad_responses"),
        F.max("page_no").alias("max_page"))
    runs = landed.join(per_run_good, "extract_id", "left")
    good_pages = F.coalesce(F.col("good_pages"), F.lit(0))
    missing = (F.col("max_page") - good_pages).cast("long")
    chain_ok = ((missing == 0) & F.coalesce(F.col("links_ok"), F.lit(False))
                & (F.col("last_good_page") == F.col("max_page"))
                & (F.col("last_has_next") == F.lit(False)))
    return runs.select(
        F.lit(source).alias("source"), "extract_id", "pages", "responses", "bad_responses",
        missing.alias("missing_pages"),
        F.coalesce(chain_ok, F.lit(False)).alias("chain_ok"),
        F.coalesce(F.col("capped_lists"), F.lit(0)).cast("long").alias("capped_lists"))


def capped_lists(connection: Column, source: str) -> Column:
    """Number of nested lists in a page that sit exactly at the request cap."""
    nodes = connection["edges"]
    if source == ORDERS:
        def per_order(e):
            d = F.coalesce(F.size(e["node"]["discountApplications"]["edges"]), F.lit(0))
            n = F.coalesce(F.size(e["node"]["lineItems"]["edges"]), F.lit(0))
            return (d == ORDER_DISCOUNT_CAP).cast("int") + (n == ORDER_LINE_CAP).cast("int")
        counts = F.transform(nodes, per_order)
    else:
        counts = F.transform(nodes, lambda e: (F.coalesce(
            F.size(e["node"]["variants"]["edges"]), F.lit(0)) == PRODUCT_VARIANT_CAP).cast("int"))
    return F.aggregate(F.coalesce(counts, F.array().cast(T.ArrayType(T.IntegerType()))),
                       F.lit(0), lambda acc, x: acc + x)


def _list_size(col: Column) -> Column:
    return F.coalesce(F.size(col), F.lit(0)).cast("int")


def order_nodes(decoded_good: DataFrame) -> DataFrame:
    """One row per order node of good responses, with page provenance."""
    return (decoded_good.select(*PAGE_KEY, "fetched_at",
                                F.posexplode("connection.edges").alias("position", "edge"))
            .select(*PAGE_KEY, "fetched_at", "position", F.col("edge.node").alias("node")))


def order_header(node: Column | None = None) -> list[Column]:
    """Typed order-level fields of an order node."""
    node = F.col("node") if node is None else node
    return [
        node["id"].alias("id"),
        node["name"].alias("name"),
        parse_api_timestamp(node["createdAt"]).alias("created_at"),
        parse_api_timestamp(node["cancelledAt"]).alias("cancelled_at"),
        to_currency(node["totalPriceSet"]["shopMoney"]["amount"]).alias("total_amount"),
        node["totalPriceSet"]["shopMoney"]["currencyCode"].alias("currency"),
        node["customer"]["email"].alias("customer_email"),
        _list_size(node["discountApplications"]["edges"]).alias("n_discounts"),
        _list_size(node["lineItems"]["edges"]).alias("n_lines"),
    ]


def decode_order_pages(decoded: DataFrame) -> DataFrame:
    """Every order of every good order response, as landed (repeats included)."""
    nodes = order_nodes(decoded.where("good"))
    return nodes.select(*PAGE_KEY, "fetched_at", F.col("position").cast("int"), *order_header())


def product_nodes(decoded_good: DataFrame) -> DataFrame:
    return (decoded_good.select(*PAGE_KEY, "fetched_at",
                                F.posexplode("connection.edges").alias("position", "edge"))
            .select(*PAGE_KEY, "fetched_at", "position", F.col("edge.node").alias("node")))


def product_header(node: Column | None = None) -> list[Column]:
    """Typed product-level fields of a product node."""
    node = F.col("node") if node is None else node
    return [
        node["id"].alias("product_id"),
        node["title"].alias("product_title"),
        node["status"].alias("product_status"),
        node["productType"].alias("product_type"),
        node["vendor"].alias("vendor"),
        product_tags(node["tags"]).alias("tags"),
        parse_api_timestamp(node["createdAt"]).alias("created_at"),
        parse_api_timestamp(node["updatedAt"]).alias("updated_at"),
        parse_api_timestamp(node["publishedAt"]).alias("published_at"),
    ]


def decode_product_pages(decoded: DataFrame) -> DataFrame:
    """Every product of every good product response, as landed (repeats included)."""
    nodes = product_nodes(decoded.where("good"))
    return nodes.select(*PAGE_KEY, "fetched_at", F.col("position").cast("int"), *product_header(),
                        _list_size(F.col("node.variants.edges")).alias("n_variants"))
