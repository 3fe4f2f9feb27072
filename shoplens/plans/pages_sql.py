"""Reference SQL (DuckDB dialect) for decoding landed shop responses.

Independent, single-node statements of what ``shoplens.plans.pages`` and
``shoplens.plans.orders`` return; used only to check the Spark plans.
"""

_ORDER_NODES = r"""
WITH good AS (
    SELECT extract_id, page_no, fetched_at, json_extract(body, '$.data.orders.edges') AS edges
    FROM order_pages
    WHERE CASE WHEN json_valid(body) THEN json_type(json_extract(body, '$.data.orders')) = 'OBJECT' END
),
slots AS (
    SELECT extract_id, page_no, fetched_at, edges,
           unnest(range(coalesce(json_array_length(edges), 0)::BIGINT)) AS position
    FROM good
),
nodes AS (
    SELECT extract_id, page_no, fetched_at, position::INTEGER AS position,
           json_extract(edges, '$[' || position || '].node') AS node
    FROM slots
),
decoded AS (
    SELECT extract_id, page_no, fetched_at, position,
           node ->> 'id' AS id,
           node ->> 'name' AS name,
           (node ->> 'createdAt')::TIMESTAMPTZ::TIMESTAMP AS created_at,
           (node ->> 'cancelledAt')::TIMESTAMPTZ::TIMESTAMP AS cancelled_at,
           (json_extract_string(node, '$.totalPriceSet.shopMoney.amount'))::DECIMAL(19, 4) AS total_amount,
           json_extract_string(node, '$.totalPriceSet.shopMoney.currencyCode') AS currency,
           json_extract_string(node, '$.customer.email') AS customer_email,
           coalesce(json_array_length(json_extract(node, '$.discountApplications.edges')), 0)::INTEGER AS n_discounts,
           coalesce(json_array_length(json_extract(node, '$.lineItems.edges')), 0)::INTEGER AS n_lines,
           node
    FROM nodes
)"""

DECODE_ORDER_PAGES_SQL = _ORDER_NODES + """
SELECT extract_id, page_no, fetched_at, position, id, name, created_at, cancelled_at, total_amount,
       currency, customer_email, n_discounts, n_lines
FROM decoded
"""

LATEST_ORDERS_SQL = _ORDER_NODES + """
, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS k,
           count(DISTINCT fetched_at) OVER (PARTITION BY id) AS versions
    FROM decoded WHERE id IS NOT NULL
)
SELECT id, name, created_at, cancelled_at, cancelled_at IS NOT NULL AS cancelled, total_amount,
       currency, customer_email, n_discounts, n_lines, fetched_at, versions::BIGINT AS versions
FROM ranked WHERE k = 1
"""

DECODE_PRODUCT_PAGES_SQL = r"""
WITH good AS (
    SELECT extract_id, page_no, fetched_at, json_extract(body, '$.data.products.edges') AS edges
    FROM product_pages
    WHERE CASE WHEN json_valid(body) THEN json_type(json_extract(body, '$.data.products')) = 'OBJECT' END
),
slots AS (
    SELECT extract_id, page_no, fetched_at, edges,
           unnest(range(coalesce(json_array_length(edges), 0)::BIGINT)) AS position
    FROM good
),
nodes AS (
    SELECT extract_id, page_no, fetched_at, position::INTEGER AS position,
           json_extract(edges, '$[' || position || '].node') AS node
    FROM slots
)
SELECT extract_id, page_no, fetched_at, position,
       node ->> 'id' AS product_id,
       node ->> 'title' AS product_title,
       node ->> 'status' AS product_status,
       node ->> 'productType' AS product_type,
       node ->> 'vendor' AS vendor,
       CASE WHEN json_type(json_extract(node, '$.tags')) = 'ARRAY'
            THEN array_to_string(json_extract_string(node, '$.tags[*]'), ', ') END AS tags,
       (node ->> 'createdAt')::TIMESTAMPTZ::TIMESTAMP AS created_at,
       (node ->> 'updatedAt')::TIMESTAMPTZ::TIMESTAMP AS updated_at,
       (node ->> 'publishedAt')::TIMESTAMPTZ::TIMESTAMP AS published_at,
       coalesce(json_array_length(json_extract(node, '$.variants.edges')), 0)::INTEGER AS n_variants
FROM nodes
"""

# Current order versions (latest fetch per id over every good response).
_CURRENT_ORDERS = _ORDER_NODES + """,
current AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS k
        FROM decoded WHERE id IS NOT NULL
    ) WHERE k = 1
)"""

ORDER_LINE_ITEMS_SQL = _CURRENT_ORDERS + r""",
lines AS (
    SELECT id AS order_id, node, unnest(range(n_lines::BIGINT)) AS i FROM current
),
items AS (
    SELECT order_id, (i + 1)::INTEGER AS line_no, json_extract(node, '$.lineItems.edges[' || i || '].node') AS l
    FROM lines
),
typed AS (
    SELECT order_id, line_no, l ->> 'sku' AS sku, l ->> 'title' AS title,
           json_extract_string(l, '$.quantity') AS quantity_text,
           round_even(TRY_CAST(json_extract_string(l, '$.quantity') AS DOUBLE), 0)::BIGINT AS quantity,
           coalesce(TRY_CAST(regexp_extract(l ->> 'sku', '-([0-9]+)\z', 1) AS BIGINT), 1) AS pack,
           json_extract_string(l, '$.originalUnitPriceSet.shopMoney.amount')::DECIMAL(19, 4) AS unit_price,
           json_extract_string(l, '$.originalUnitPriceSet.shopMoney.currencyCode') AS currency
    FROM items
)
SELECT order_id, line_no, sku, title, quantity_text, quantity, pack,
       CASE WHEN quantity_text IS NULL THEN NULL ELSE pack * coalesce(quantity, 1) END AS total_quantity,
       unit_price, currency
FROM typed
"""

ORDER_DISCOUNTS_SQL = _CURRENT_ORDERS + r""",
discount_slots AS (
    SELECT id AS order_id, node, unnest(range(n_discounts::BIGINT)) AS i FROM current
),
items AS (
    SELECT order_id, i::INTEGER AS position,
           json_extract(node, '$.discountApplications.edges[' || i || '].node') AS d
    FROM discount_slots
)
SELECT order_id, position,
       CASE WHEN json_extract(d, '$.value.percentage') IS NOT NULL
                 AND json_type(json_extract(d, '$.value.percentage')) <> 'NULL' THEN 'percentage'
            WHEN json_extract_string(d, '$.value.amount') IS NOT NULL THEN 'fixed'
            ELSE 'automatic' END AS kind,
       d ->> 'code' AS code,
       json_extract_string(d, '$.value.amount')::DECIMAL(19, 4) AS amount,
       json_extract_string(d, '$.value.currencyCode') AS currency,
       TRY_CAST(json_extract_string(d, '$.value.percentage') AS DOUBLE) AS percentage
FROM items
"""

ORDER_DISCOUNT_ROWS_CHECK_SQL = _CURRENT_ORDERS + """
SELECT id AS order_id, n_discounts AS discounts, n_lines AS lines,
       (greatest(n_discounts, 1) * greatest(n_lines, 1))::BIGINT AS rows
FROM current WHERE created_at >= TIMESTAMP '2025-01-01 00:00:00'
"""

# Variants of the newest catalog run, per page its latest good response.
_LATEST_RUN_VARIANTS = r"""
WITH runs AS (
    SELECT extract_id FROM product_pages GROUP BY extract_id
    ORDER BY max(fetched_at) DESC, extract_id DESC LIMIT 1
),
good AS (
    SELECT p.extract_id, page_no, fetched_at, json_extract(body, '$.data.products.edges') AS edges,
           row_number() OVER (PARTITION BY p.extract_id, page_no ORDER BY fetched_at DESC) AS k
    FROM product_pages p JOIN runs USING (extract_id)
    WHERE CASE WHEN json_valid(body) THEN json_type(json_extract(body, '$.data.products')) = 'OBJECT' END
),
products AS (
    SELECT extract_id, page_no, fetched_at, edges,
           unnest(range(coalesce(json_array_length(edges), 0)::BIGINT)) AS pos
    FROM good WHERE k = 1
),
nodes AS (
    SELECT extract_id, page_no, fetched_at, json_extract(edges, '$[' || pos || '].node') AS node
    FROM products
),
variant_slots AS (
    SELECT extract_id, page_no, fetched_at, node,
           unnest(range(coalesce(json_array_length(json_extract(node, '$.variants.edges')), 0)::BIGINT)) AS vpos
    FROM nodes
),
variants AS (
    SELECT node ->> 'id' AS product_id,
           node ->> 'title' AS product_title,
           node ->> 'status' AS product_status,
           node ->> 'productType' AS product_type,
           node ->> 'vendor' AS vendor,
           CASE WHEN json_type(json_extract(node, '$.tags')) = 'ARRAY'
                THEN array_to_string(json_extract_string(node, '$.tags[*]'), ', ') END AS tags,
           (node ->> 'createdAt')::TIMESTAMPTZ::TIMESTAMP AS created_at,
           (node ->> 'updatedAt')::TIMESTAMPTZ::TIMESTAMP AS updated_at,
           (node ->> 'publishedAt')::TIMESTAMPTZ::TIMESTAMP AS published_at,
           json_extract(node, '$.variants.edges[' || vpos || '].node') AS v,
           fetched_at, page_no
    FROM variant_slots
),
all_variants AS (
    SELECT product_id, product_title, product_status, product_type, vendor, tags, created_at,
           updated_at, published_at,
           v ->> 'id' AS variant_id, v ->> 'title' AS variant_title, v ->> 'sku' AS sku,
           v ->> 'barcode' AS barcode,
           (v ->> 'price')::DECIMAL(19, 4) AS price,
           (v ->> 'compareAtPrice')::DECIMAL(19, 4) AS compare_at_price,
           json_extract_string(v, '$.inventoryItem.unitCost.amount')::DECIMAL(19, 4) AS cost_amount,
           json_extract_string(v, '$.inventoryItem.unitCost.currencyCode') AS cost_currency,
           round_even(TRY_CAST(v ->> 'inventoryQuantity' AS DOUBLE), 0)::BIGINT AS inventory_quantity,
           v ->> 'price' AS price_text, v ->> 'compareAtPrice' AS compare_at_price_text,
           json_extract_string(v, '$.inventoryItem.unitCost.amount') AS cost_amount_text,
           row_number() OVER (PARTITION BY v ->> 'id' ORDER BY fetched_at DESC, page_no DESC) AS vk
    FROM variants
),
latest_variants AS (SELECT * EXCLUDE (vk) FROM all_variants WHERE vk = 1),
catalog AS (
    SELECT * FROM latest_variants
    WHERE published_at >= TIMESTAMP '2025-01-01' AND published_at < TIMESTAMP '2026-01-01'
)"""

PRODUCT_CATALOG_SQL = _LATEST_RUN_VARIANTS + """
SELECT product_id, product_title, product_status, product_type, vendor, tags, created_at, updated_at,
       published_at, variant_id, variant_title, sku, barcode, price, compare_at_price, cost_amount,
       cost_currency, inventory_quantity
FROM catalog
"""

CATALOG_EXPORT_SQL = _LATEST_RUN_VARIANTS + """
SELECT variant_id, sku, replace(price_text, '.', ',') AS price,
       replace(compare_at_price_text, '.', ',') AS compare_at_price,
       replace(cost_amount_text, '.', ',') AS cost_amount, cost_currency, inventory_quantity
FROM catalog
"""

INVENTORY_QUANTITY_SQL = _LATEST_RUN_VARIANTS + """
SELECT product_id, sum(inventory_quantity)::BIGINT AS inventory_quantity, count(*)::BIGINT AS variants,
       count(*) FILTER (WHERE inventory_quantity < 0)::BIGINT AS negative_variants
FROM catalog GROUP BY product_id
"""

DUPLICATE_SKUS_SQL = _LATEST_RUN_VARIANTS + """
SELECT sku, count(DISTINCT variant_id)::BIGINT AS variants, list_sort(list(DISTINCT variant_id)) AS variant_ids,
       count(DISTINCT product_id)::BIGINT AS products
FROM latest_variants WHERE sku IS NOT NULL
GROUP BY sku HAVING count(DISTINCT variant_id) >= 2
"""

_RESPONSES = r"""
WITH responses AS (
    SELECT 'orders' AS source, extract_id, page_no, request_cursor, fetched_at, status_code, body,
           json_valid(body) AS parsed,
           CASE WHEN json_valid(body) THEN json_type(json_extract(body, '$.data.orders')) = 'OBJECT' ELSE false END AS good,
           CASE WHEN json_valid(body) THEN json_extract(body, '$.data.orders') END AS conn
    FROM order_pages
    UNION ALL
    SELECT 'products', extract_id, page_no, request_cursor, fetched_at, status_code, body,
           json_valid(body),
           CASE WHEN json_valid(body) THEN json_type(json_extract(body, '$.data.products')) = 'OBJECT' ELSE false END,
           CASE WHEN json_valid(body) THEN json_extract(body, '$.data.products') END
    FROM product_pages
)"""

BAD_PAGE_RESPONSES_SQL = _RESPONSES + r"""
SELECT b.source, b.extract_id, b.page_no, b.fetched_at, b.status_code,
       CASE WHEN b.status_code <> 200 OR b.body IS NULL THEN 'http_error'
            WHEN NOT coalesce(b.parsed, false) THEN 'unparsable'
            WHEN json_extract(b.body, '$.errors') IS NOT NULL
                 AND coalesce(json_type(json_extract(b.body, '$.data')), 'NULL') = 'NULL' THEN 'graphql_error'
            ELSE 'no_data' END AS problem,
       EXISTS (SELECT 1 FROM responses g WHERE g.good AND g.source = b.source AND g.extract_id = b.extract_id
               AND g.page_no = b.page_no AND g.fetched_at > b.fetched_at) AS refetched
FROM responses b WHERE NOT coalesce(b.good, false)
"""

PAGE_CHAIN_AUDIT_SQL = _RESPONSES + r""",
chosen AS (
    SELECT * FROM (
        SELECT source, extract_id, page_no, request_cursor, conn,
               row_number() OVER (PARTITION BY source, extract_id, page_no ORDER BY fetched_at DESC) AS k
        FROM responses WHERE good
    ) WHERE k = 1
),
pages AS (
    SELECT source, extract_id, page_no, request_cursor,
           json_extract_string(conn, '$.pageInfo.endCursor') AS end_cursor,
           TRY_CAST(json_extract_string(conn, '$.pageInfo.hasNextPage') AS BOOLEAN) AS has_next,
           CASE WHEN source = 'orders' THEN
               (SELECT count(*) FROM unnest(range(coalesce(json_array_length(json_extract(conn, '$.edges')), 0)::BIGINT)) t(i)
                WHERE coalesce(json_array_length(json_extract(conn, '$.edges[' || i || '].node.discountApplications.edges')), 0) = 10)
             + (SELECT count(*) FROM unnest(range(coalesce(json_array_length(json_extract(conn, '$.edges')), 0)::BIGINT)) t(i)
                WHERE coalesce(json_array_length(json_extract(conn, '$.edges[' || i || '].node.lineItems.edges')), 0) = 100)
           ELSE
               (SELECT count(*) FROM unnest(range(coalesce(json_array_length(json_extract(conn, '$.edges')), 0)::BIGINT)) t(i)
                WHERE coalesce(json_array_length(json_extract(conn, '$.edges[' || i || '].node.variants.edges')), 0) = 100)
           END AS capped
    FROM chosen
),
linked AS (
    SELECT p.*, q.end_cursor AS prev_cursor,
           CASE WHEN p.page_no = 1 THEN p.request_cursor IS NULL
                ELSE q.end_cursor IS NOT NULL AND p.request_cursor = q.end_cursor END AS link_ok
    FROM pages p LEFT JOIN pages q
      ON q.source = p.source AND q.extract_id = p.extract_id AND q.page_no = p.page_no - 1
),
per_good AS (
    SELECT source, extract_id, count(*) AS good_pages, bool_and(coalesce(link_ok, false)) AS links_ok,
           arg_max(has_next, page_no) AS last_has_next, max(page_no) AS last_good_page,
           sum(capped) AS capped_lists
    FROM linked GROUP BY 1, 2
),
landed AS (
    SELECT source, extract_id, count(DISTINCT page_no) AS pages, count(*) AS responses,
           count(*) FILTER (WHERE NOT coalesce(good, false)) AS bad_responses, max(page_no) AS max_page
    FROM responses GROUP BY 1, 2
)
SELECT l.source, l.extract_id, l.pages::BIGINT AS pages, l.responses::BIGINT AS responses,
       l.bad_responses::BIGINT AS bad_responses,
       (l.max_page - coalesce(g.good_pages, 0))::BIGINT AS missing_pages,
       coalesce(l.max_page - coalesce(g.good_pages, 0) = 0 AND g.links_ok AND g.last_good_page = l.max_page
                AND g.last_has_next = false, false) AS chain_ok,
       coalesce(g.capped_lists, 0)::BIGINT AS capped_lists
FROM landed l LEFT JOIN per_good g USING (source, extract_id)
"""

# Every variant of every good product response, as landed.
_ALL_VARIANTS = r"""
WITH good AS (
    SELECT fetched_at, json_extract(body, '$.data.products.edges') AS edges FROM product_pages
    WHERE CASE WHEN json_valid(body) THEN json_type(json_extract(body, '$.data.products')) = 'OBJECT' END
),
products AS (
    SELECT fetched_at, edges, unnest(range(coalesce(json_array_length(edges), 0)::BIGINT)) AS pos FROM good
),
nodes AS (SELECT fetched_at, json_extract(edges, '$[' || pos || '].node') AS node FROM products),
vslots AS (
    SELECT fetched_at, node,
           unnest(range(coalesce(json_array_length(json_extract(node, '$.variants.edges')), 0)::BIGINT)) AS vpos
    FROM nodes
),
variants AS (
    SELECT fetched_at, node ->> 'id' AS product_id, node ->> 'status' AS product_status,
           (node ->> 'publishedAt')::TIMESTAMPTZ::TIMESTAMP AS published_at,
           json_extract(node, '$.variants.edges[' || vpos || '].node') AS v
    FROM vslots
),
typed AS (
    SELECT fetched_at, v ->> 'id' AS variant_id, product_id, v ->> 'sku' AS sku, product_status, published_at,
           (v ->> 'price')::DECIMAL(19, 4) AS price,
           json_extract_string(v, '$.inventoryItem.unitCost.amount')::DECIMAL(19, 4) AS cost_amount,
           round_even(TRY_CAST(v ->> 'inventoryQuantity' AS DOUBLE), 0)::BIGINT AS inventory_quantity
    FROM variants
),
upserted AS (
    SELECT variant_id,
           arg_max(product_id, fetched_at) AS product_id, arg_max(sku, fetched_at) AS sku,
           arg_max(product_status, fetched_at) AS product_status,
           arg_max(published_at, fetched_at) AS published_at, arg_max(price, fetched_at) AS price,
           arg_max(cost_amount, fetched_at) AS cost_amount,
           arg_max(inventory_quantity, fetched_at) AS inventory_quantity,
           min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
    FROM typed GROUP BY variant_id
)"""

CATALOG_UPSERT_SQL = _ALL_VARIANTS + """
SELECT variant_id, product_id, sku, product_status, published_at, price, cost_amount, inventory_quantity,
       first_seen, last_seen
FROM upserted
"""

PRODUCT_STREAM_CATALOG_SQL = _ALL_VARIANTS + """
SELECT variant_id, product_id, sku, price, inventory_quantity, last_seen FROM upserted
"""

# Variant states of every catalog run: per page its latest good response,
# per variant its latest appearance within the run.
_RUN_STATES = r"""
WITH good AS (
    SELECT extract_id, page_no, fetched_at, json_extract(body, '$.data.products.edges') AS edges,
           row_number() OVER (PARTITION BY extract_id, page_no ORDER BY fetched_at DESC) AS k
    FROM product_pages
    WHERE CASE WHEN json_valid(body) THEN json_type(json_extract(body, '$.data.products')) = 'OBJECT' END
),
products AS (
    SELECT extract_id, page_no, fetched_at, edges,
           unnest(range(coalesce(json_array_length(edges), 0)::BIGINT)) AS pos
    FROM good WHERE k = 1
),
nodes AS (SELECT extract_id, page_no, fetched_at, json_extract(edges, '$[' || pos || '].node') AS node FROM products),
vslots AS (
    SELECT extract_id, page_no, fetched_at, node,
           unnest(range(coalesce(json_array_length(json_extract(node, '$.variants.edges')), 0)::BIGINT)) AS vpos
    FROM nodes
),
variants AS (
    SELECT extract_id, page_no, fetched_at, node ->> 'status' AS product_status,
           json_extract(node, '$.variants.edges[' || vpos || '].node') AS v
    FROM vslots
),
states AS (
    SELECT * EXCLUDE (sk) FROM (
        SELECT extract_id, fetched_at, v ->> 'id' AS variant_id, v ->> 'sku' AS sku, product_status,
               (v ->> 'price')::DECIMAL(19, 4) AS price,
               (v ->> 'compareAtPrice')::DECIMAL(19, 4) AS compare_at_price,
               json_extract_string(v, '$.inventoryItem.unitCost.amount')::DECIMAL(19, 4) AS cost_amount,
               round_even(TRY_CAST(v ->> 'inventoryQuantity' AS DOUBLE), 0)::BIGINT AS inventory_quantity,
               row_number() OVER (PARTITION BY extract_id, v ->> 'id' ORDER BY fetched_at DESC, page_no DESC) AS sk
        FROM variants
    ) WHERE sk = 1
)"""

INVENTORY_HISTORY_SQL = _RUN_STATES + """
SELECT extract_id, variant_id, fetched_at, sku, inventory_quantity,
       inventory_quantity - lag(inventory_quantity) OVER (PARTITION BY variant_id ORDER BY fetched_at) AS change
FROM states
"""

VARIANT_PRICE_HISTORY_SQL = _RUN_STATES + """
, marked AS (
    SELECT *,
           lag(fetched_at) OVER w IS NULL
           OR price IS DISTINCT FROM lag(price) OVER w
           OR compare_at_price IS DISTINCT FROM lag(compare_at_price) OVER w
           OR cost_amount IS DISTINCT FROM lag(cost_amount) OVER w AS starts
    FROM states WINDOW w AS (PARTITION BY variant_id ORDER BY fetched_at)
),
versions AS (SELECT * FROM marked WHERE starts)
SELECT variant_id, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY variant_id ORDER BY fetched_at) AS valid_to,
       price, compare_at_price, cost_amount,
       lead(fetched_at) OVER (PARTITION BY variant_id ORDER BY fetched_at) IS NULL AS is_current
FROM versions
"""

CATALOG_CHANGES_SQL = _RUN_STATES + """
, runs AS (
    SELECT extract_id, row_number() OVER (ORDER BY max(fetched_at) DESC, extract_id DESC) AS run_rank
    FROM product_pages GROUP BY extract_id
),
newer AS (SELECT s.* FROM states s JOIN runs r USING (extract_id) WHERE r.run_rank = 1),
older AS (SELECT s.* FROM states s JOIN runs r USING (extract_id) WHERE r.run_rank = 2),
both_runs AS (
    SELECT coalesce(n.variant_id, o.variant_id) AS variant_id,
           CASE WHEN o.variant_id IS NULL THEN 'added' WHEN n.variant_id IS NULL THEN 'removed'
                ELSE 'changed' END AS change,
           o.price AS price_before, n.price AS price_after,
           o.inventory_quantity AS stock_before, n.inventory_quantity AS stock_after,
           n.variant_id IS NOT NULL AND o.variant_id IS NOT NULL
           AND n.price IS NOT DISTINCT FROM o.price AND n.cost_amount IS NOT DISTINCT FROM o.cost_amount
           AND n.inventory_quantity IS NOT DISTINCT FROM o.inventory_quantity
           AND n.product_status IS NOT DISTINCT FROM o.product_status AS same
    FROM newer n FULL OUTER JOIN older o ON n.variant_id = o.variant_id
)
SELECT variant_id, change, price_before, price_after, stock_before, stock_after
FROM both_runs WHERE NOT same
"""
