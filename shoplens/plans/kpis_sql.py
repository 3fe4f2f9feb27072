"""Reference SQL (DuckDB dialect) for the sales table and the launch measures.

Independent single-node statements of what ``shoplens.plans.orders`` and
``shoplens.plans.kpis`` return; used only to check the Spark plans.
"""

from shoplens.plans.customers_sql import _SCORED
from shoplens.plans.pages_sql import _LATEST_RUN_VARIANTS, VARIANT_PRICE_HISTORY_SQL

# Orders as the order-lines job sees them: per order id its latest fetch over all good
# responses, created since 2025-01-01, not cancelled.
_SALES = _LATEST_RUN_VARIANTS + r""",
o_good AS (
    SELECT extract_id, page_no, fetched_at, json_extract(body, '$.data.orders.edges') AS edges
    FROM order_pages
    WHERE CASE WHEN json_valid(body) THEN json_type(json_extract(body, '$.data.orders')) = 'OBJECT' END
),
o_slots AS (
    SELECT fetched_at, edges, unnest(range(coalesce(json_array_length(edges), 0)::BIGINT)) AS pos
    FROM o_good
),
o_nodes AS (
    SELECT fetched_at, json_extract(edges, '$[' || pos || '].node') AS node FROM o_slots
),
o_current AS (
    SELECT * FROM (
        SELECT node ->> 'id' AS order_id, node, fetched_at,
               (node ->> 'createdAt')::TIMESTAMPTZ::TIMESTAMP AS created_at,
               (node ->> 'cancelledAt')::TIMESTAMPTZ::TIMESTAMP AS cancelled_at,
               json_extract_string(node, '$.totalPriceSet.shopMoney.currencyCode') AS currency,
               row_number() OVER (PARTITION BY node ->> 'id' ORDER BY fetched_at DESC) AS ok
        FROM o_nodes WHERE node ->> 'id' IS NOT NULL
    ) WHERE ok = 1
),
o_live AS (
    SELECT * FROM o_current
    WHERE created_at >= TIMESTAMP '2025-01-01 00:00:00' AND cancelled_at IS NULL
),
d_slots AS (
    SELECT order_id, node,
           unnest(range(coalesce(json_array_length(json_extract(node, '$.discountApplications.edges')), 0)::BIGINT)) AS i
    FROM o_live
),
d_values AS (
    SELECT order_id,
           TRY_CAST(json_extract_string(node, '$.discountApplications.edges[' || i || '].node.value.percentage') AS DECIMAL(20, 4)) AS pct,
           json_extract_string(node, '$.discountApplications.edges[' || i || '].node.value.amount')::DECIMAL(38, 4) AS amount
    FROM d_slots
),
d_order AS (
    SELECT order_id, least(100, coalesce(sum(pct), 0))::DECIMAL(20, 4) AS pct,
           coalesce(sum(amount) FILTER (WHERE pct IS NULL), 0)::DECIMAL(38, 4) AS fixed
    FROM d_values GROUP BY order_id
),
l_slots AS (
    SELECT order_id, created_at, currency, node,
           unnest(range(coalesce(json_array_length(json_extract(node, '$.lineItems.edges')), 0)::BIGINT)) AS i
    FROM o_live
),
l_rows AS (
    SELECT order_id, created_at, currency, (i + 1)::INTEGER AS line_no,
           json_extract(node, '$.lineItems.edges[' || i || '].node') AS l
    FROM l_slots
),
l_typed AS (
    SELECT order_id, created_at, currency, line_no, l ->> 'sku' AS sku,
           json_extract_string(l, '$.quantity') AS qt,
           round_even(TRY_CAST(json_extract_string(l, '$.quantity') AS DOUBLE), 0)::BIGINT AS quantity,
           coalesce(TRY_CAST(regexp_extract(l ->> 'sku', '-([0-9]+)\z', 1) AS BIGINT), 1) AS pack,
           json_extract_string(l, '$.originalUnitPriceSet.shopMoney.amount')::DECIMAL(19, 4) AS unit_price
    FROM l_rows
),
l_gross AS (
    SELECT *, CASE WHEN qt IS NULL THEN NULL ELSE pack * coalesce(quantity, 1) END AS total_quantity,
           (coalesce(quantity, 0) * unit_price)::DECIMAL(38, 4) AS gross
    FROM l_typed
),
o_gross AS (
    SELECT order_id, coalesce(sum(gross), 0)::DECIMAL(38, 4) AS order_gross FROM l_gross GROUP BY order_id
),
cat AS (
    SELECT sku, arg_min(variant_id, variant_id) AS variant_id, arg_min(product_id, variant_id) AS product_id,
           arg_min(published_at, variant_id) AS published_at, arg_min(cost_amount, variant_id) AS cost_amount,
           arg_min(product_type, variant_id) AS product_type
    FROM catalog WHERE sku IS NOT NULL GROUP BY sku
),
sales AS (
    SELECT l.order_id, l.line_no, l.created_at, l.currency, l.sku, c.product_id, c.variant_id,
           c.published_at, l.quantity, l.total_quantity, l.gross,
           greatest(0, l.gross - l.gross * (coalesce(d.pct, 0) * 0.01::DECIMAL(3, 2))
                    - CASE WHEN g.order_gross > 0
                           THEN CAST(coalesce(d.fixed, 0) * l.gross / g.order_gross AS DECIMAL(38, 12))
                           ELSE 0 END)::DECIMAL(38, 4) AS net,
           (l.quantity * c.cost_amount)::DECIMAL(38, 4) AS cost,
           c.product_type
    FROM l_gross l
    JOIN cat c USING (sku)
    JOIN o_gross g USING (order_id)
    LEFT JOIN d_order d USING (order_id)
)"""

NET_ORDER_LINES_SQL = _SALES + """
SELECT order_id, line_no, created_at, currency, sku, product_id, variant_id, published_at, quantity,
       total_quantity, gross, net, cost
FROM sales
"""

NET_REVENUE_SQL = _SALES + """
SELECT product_id, currency, sum(net)::DECIMAL(38, 4) AS net_revenue,
       sum(gross)::DECIMAL(38, 4) AS gross_revenue, count(*)::BIGINT AS lines
FROM sales GROUP BY product_id, currency
"""

COST_OF_GOODS_SOLD_SQL = _SALES + """
SELECT product_id, currency, coalesce(sum(cost), 0)::DECIMAL(38, 4) AS cogs,
       count(*) FILTER (WHERE cost IS NULL)::BIGINT AS lines_without_cost
FROM sales GROUP BY product_id, currency
"""

GROSS_MARGIN_SQL = _SALES + """
, m AS (
    SELECT product_id, currency, coalesce(sum(net), 0)::DECIMAL(38, 4) AS net_revenue,
           coalesce(sum(cost), 0)::DECIMAL(38, 4) AS cogs
    FROM sales GROUP BY product_id, currency
)
SELECT product_id, currency, net_revenue, cogs, (net_revenue - cogs)::DECIMAL(38, 4) AS gross_margin,
       CASE WHEN net_revenue <> 0 THEN (net_revenue - cogs)::DOUBLE / net_revenue::DOUBLE END AS gross_margin_pct
FROM m
"""

QUANTITY_SOLD_SQL = _SALES + """
SELECT product_id, currency, sum(total_quantity)::BIGINT AS quantity_sold,
       sum(quantity)::BIGINT AS ordered_quantity
FROM sales GROUP BY product_id, currency
"""

LAUNCH_PERFORMANCE_SQL = _SALES + """
, h AS (SELECT unnest([30, 60, 90]) AS horizon),
d AS (SELECT *, date_diff('day', published_at::DATE, created_at::DATE) AS days FROM sales)
SELECT product_id, currency, horizon::INTEGER AS horizon,
       coalesce(sum(net) FILTER (WHERE days >= 0 AND days < horizon), 0)::DECIMAL(38, 4) AS net_revenue,
       coalesce(sum(cost) FILTER (WHERE days >= 0 AND days < horizon), 0)::DECIMAL(38, 4) AS cogs,
       (coalesce(sum(net) FILTER (WHERE days >= 0 AND days < horizon), 0)
        - coalesce(sum(cost) FILTER (WHERE days >= 0 AND days < horizon), 0))::DECIMAL(38, 4) AS gross_margin,
       coalesce(sum(total_quantity) FILTER (WHERE days >= 0 AND days < horizon), 0)::BIGINT AS quantity_sold
FROM d, h GROUP BY product_id, currency, horizon
"""

KPIS_BY_PRODUCT_TYPE_SQL = _SALES + """
SELECT product_type, currency, coalesce(sum(net), 0)::DECIMAL(38, 4) AS net_revenue,
       coalesce(sum(cost), 0)::DECIMAL(38, 4) AS cogs,
       (coalesce(sum(net), 0) - coalesce(sum(cost), 0))::DECIMAL(38, 4) AS gross_margin,
       sum(total_quantity)::BIGINT AS quantity_sold, count(DISTINCT product_id)::BIGINT AS products
FROM sales WHERE product_type IN ('Tee', 'Becher') GROUP BY product_type, currency
"""

ORDER_LINES_SQL = _SALES + r""",
ol_orders AS (SELECT * FROM o_current WHERE created_at >= TIMESTAMP '2025-01-01 00:00:00'),
ol_disc AS (
    SELECT order_id,
           unnest(range(greatest(coalesce(json_array_length(json_extract(node, '$.discountApplications.edges')), 0), 1)::BIGINT)) AS di
    FROM ol_orders
),
ol_line AS (
    SELECT order_id,
           unnest(range(greatest(coalesce(json_array_length(json_extract(node, '$.lineItems.edges')), 0), 1)::BIGINT)) AS li
    FROM ol_orders
),
ol_rows AS (
    SELECT o.order_id, o.node, o.created_at, o.cancelled_at, o.currency,
           json_extract(o.node, '$.discountApplications.edges[' || d.di || '].node') AS d,
           json_extract(o.node, '$.lineItems.edges[' || l.li || '].node') AS l
    FROM ol_orders o JOIN ol_disc d USING (order_id) JOIN ol_line l USING (order_id)
),
ol_typed AS (
    SELECT order_id AS id, node ->> 'name' AS name, created_at, cancelled_at,
           CASE WHEN json_type(json_extract(node, '$.tags')) = 'ARRAY'
                THEN array_to_string(json_extract_string(node, '$.tags[*]'), '') END AS tags,
           json_extract_string(node, '$.totalPriceSet.shopMoney.amount')::DECIMAL(19, 4) AS total_amount,
           currency AS total_currency_code,
           d ->> 'code' AS discount_code,
           json_extract_string(d, '$.value.amount')::DECIMAL(19, 4) AS discount_amount,
           json_extract_string(d, '$.value.currencyCode') AS discount_currency_code,
           round_even(TRY_CAST(json_extract_string(d, '$.value.percentage') AS DOUBLE), 0)::BIGINT AS discount_percentage,
           l ->> 'sku' AS sku, l ->> 'title' AS title,
           round_even(TRY_CAST(json_extract_string(l, '$.quantity') AS DOUBLE), 0)::BIGINT AS quantity,
           json_extract_string(l, '$.originalUnitPriceSet.shopMoney.amount')::DECIMAL(19, 4) AS line_item_amount,
           json_extract_string(l, '$.originalUnitPriceSet.shopMoney.currencyCode') AS line_item_currency_code,
           json_extract_string(node, '$.customer.email') AS customer_email,
           CASE WHEN json_extract_string(l, '$.quantity') IS NULL THEN NULL
                ELSE coalesce(TRY_CAST(regexp_extract(l ->> 'sku', '-([0-9]+)\z', 1) AS BIGINT), 1)
                     * coalesce(round_even(TRY_CAST(json_extract_string(l, '$.quantity') AS DOUBLE), 0)::BIGINT, 1)
           END AS total_quantity
    FROM ol_rows
)
SELECT t.id, t.name, t.created_at, t.cancelled_at, t.tags, t.total_amount, t.total_currency_code,
       t.discount_code, t.discount_amount, t.discount_currency_code, t.discount_percentage, t.sku,
       t.title, t.quantity, t.line_item_amount, t.line_item_currency_code, t.customer_email,
       t.total_quantity, c.product_title AS products_product_title,
       c.product_type AS products_product_type, c.created_at AS products_created_at,
       c.published_at AS products_published_at, c.variant_title AS products_variant_title,
       c.price AS products_price, c.cost_amount AS products_cost_amount,
       c.inventory_quantity AS products_inventory_quantity
FROM ol_typed t JOIN catalog c USING (sku)
"""

PERIOD_COMPARISON_SQL = _SALES + """
, monthly AS (
    SELECT product_id, currency, date_trunc('month', created_at)::DATE AS month,
           coalesce(sum(net), 0)::DECIMAL(38, 4) AS net_revenue,
           (coalesce(sum(net), 0) - coalesce(sum(cost), 0))::DECIMAL(38, 4) AS gross_margin,
           coalesce(sum(total_quantity), 0)::BIGINT AS quantity_sold
    FROM sales GROUP BY 1, 2, 3
)
SELECT m.product_id, m.currency, m.month, m.net_revenue, m.gross_margin, m.quantity_sold,
       coalesce(p.net_revenue, 0)::DECIMAL(38, 4) AS prev_net_revenue,
       coalesce(p.gross_margin, 0)::DECIMAL(38, 4) AS prev_gross_margin,
       coalesce(p.quantity_sold, 0)::BIGINT AS prev_quantity_sold,
       CASE WHEN coalesce(p.net_revenue, 0) <> 0
            THEN (m.net_revenue - p.net_revenue)::DOUBLE / p.net_revenue::DOUBLE END AS net_change_pct
FROM monthly m LEFT JOIN monthly p
  ON p.product_id = m.product_id AND p.currency = m.currency AND p.month = m.month - INTERVAL 1 MONTH
"""

# Current orders over every good response as landed (the current-orders table).
_CURRENT_ORDER_CTES = r"""
a_good AS (
    SELECT fetched_at, json_extract(body, '$.data.orders.edges') AS edges FROM order_pages
    WHERE CASE WHEN json_valid(body) THEN json_type(json_extract(body, '$.data.orders')) = 'OBJECT' END
),
a_slots AS (
    SELECT fetched_at, edges, unnest(range(coalesce(json_array_length(edges), 0)::BIGINT)) AS pos FROM a_good
),
a_current AS (
    SELECT * FROM (
        SELECT node ->> 'id' AS id, node, fetched_at,
               (node ->> 'createdAt')::TIMESTAMPTZ::TIMESTAMP AS created_at,
               (node ->> 'cancelledAt')::TIMESTAMPTZ::TIMESTAMP AS cancelled_at,
               json_extract_string(node, '$.totalPriceSet.shopMoney.amount')::DECIMAL(19, 4) AS total_amount,
               json_extract_string(node, '$.totalPriceSet.shopMoney.currencyCode') AS currency,
               json_extract_string(node, '$.customer.email') AS customer_email,
               row_number() OVER (PARTITION BY node ->> 'id' ORDER BY fetched_at DESC) AS ak
        FROM (SELECT fetched_at, json_extract(edges, '$[' || pos || '].node') AS node FROM a_slots)
        WHERE node ->> 'id' IS NOT NULL
    ) WHERE ak = 1
)"""

_ALL_CURRENT = _SALES + ",\n" + _CURRENT_ORDER_CTES

ORDER_STREAM_INGEST_SQL = _ALL_CURRENT + """
SELECT id, created_at, cancelled_at, total_amount, currency, customer_email, fetched_at FROM a_current
"""

DAILY_REVENUE_STREAM_SQL = _ALL_CURRENT + """
SELECT created_at::DATE AS day, currency, count(*)::BIGINT AS orders,
       sum(total_amount)::DECIMAL(38, 4) AS order_value
FROM a_current WHERE cancelled_at IS NULL GROUP BY 1, 2
"""

DISCOUNT_CODE_PERFORMANCE_SQL = _ALL_CURRENT + r""",
a_live AS (
    SELECT * FROM a_current WHERE cancelled_at IS NULL AND created_at >= TIMESTAMP '2025-01-01 00:00:00'
),
a_disc AS (
    SELECT id, currency, node,
           unnest(range(coalesce(json_array_length(json_extract(node, '$.discountApplications.edges')), 0)::BIGINT)) AS i
    FROM a_live
),
a_kinds AS (
    SELECT id, currency, json_extract(node, '$.discountApplications.edges[' || i || '].node') AS d FROM a_disc
),
a_typed AS (
    SELECT id, currency, d ->> 'code' AS code,
           CASE WHEN TRY_CAST(json_extract_string(d, '$.value.percentage') AS DOUBLE) IS NOT NULL THEN 'percentage'
                WHEN json_extract_string(d, '$.value.amount') IS NOT NULL THEN 'fixed'
                ELSE 'automatic' END AS kind,
           json_extract_string(d, '$.value.amount')::DECIMAL(19, 4) AS amount
    FROM a_kinds
)
SELECT code, currency, count(DISTINCT id)::BIGINT AS orders,
       count(*) FILTER (WHERE kind = 'percentage')::BIGINT AS percentage_uses,
       count(*) FILTER (WHERE kind = 'fixed')::BIGINT AS fixed_uses,
       sum(amount) FILTER (WHERE kind = 'fixed')::DECIMAL(38, 4) AS fixed_amount
FROM a_typed GROUP BY code, currency
"""

UNMATCHED_ORDER_SKUS_SQL = _ALL_CURRENT + r""",
u_lines AS (
    SELECT id, node,
           unnest(range(coalesce(json_array_length(json_extract(node, '$.lineItems.edges')), 0)::BIGINT)) AS i
    FROM a_current WHERE created_at >= TIMESTAMP '2025-01-01 00:00:00'
),
u_items AS (
    SELECT id, json_extract(node, '$.lineItems.edges[' || i || '].node') AS l FROM u_lines
),
u_typed AS (
    SELECT id, l ->> 'sku' AS sku,
           CASE WHEN json_extract_string(l, '$.quantity') IS NULL THEN NULL
                ELSE coalesce(TRY_CAST(regexp_extract(l ->> 'sku', '-([0-9]+)\z', 1) AS BIGINT), 1)
                     * coalesce(round_even(TRY_CAST(json_extract_string(l, '$.quantity') AS DOUBLE), 0)::BIGINT, 1)
           END AS total_quantity
    FROM u_items
),
u_skus AS (SELECT DISTINCT sku FROM catalog WHERE sku IS NOT NULL)
SELECT t.sku, count(*)::BIGINT AS lines, count(DISTINCT t.id)::BIGINT AS orders,
       sum(t.total_quantity)::BIGINT AS quantity,
       coalesce(bool_or(lower(t.sku) IN (SELECT lower(sku) FROM u_skus)), false) AS case_match
FROM u_typed t WHERE t.sku IS NULL OR t.sku NOT IN (SELECT sku FROM u_skus)
GROUP BY t.sku
"""

TOP_SELLING_SKUS_SQL = _SALES + """
, per_sku AS (
    SELECT sku, sum(total_quantity)::BIGINT AS quantity_sold, sum(net)::DECIMAL(38, 4) AS net_revenue
    FROM sales GROUP BY sku
),
ranked AS (
    SELECT row_number() OVER (ORDER BY quantity_sold DESC NULLS LAST, sku ASC)::INTEGER AS rank, p.*
    FROM per_sku p
)
SELECT r.rank, r.sku, r.quantity_sold, r.net_revenue, c.inventory_quantity AS stock
FROM ranked r LEFT JOIN (
    SELECT sku, arg_min(inventory_quantity, variant_id) AS inventory_quantity FROM catalog
    WHERE sku IS NOT NULL GROUP BY sku
) c USING (sku)
WHERE r.rank <= 20
"""

SELL_THROUGH_SQL = _SALES + """
, stock AS (
    SELECT product_id, sum(greatest(coalesce(inventory_quantity, 0), 0))::BIGINT AS stock
    FROM catalog GROUP BY product_id
),
sold AS (SELECT product_id, sum(total_quantity) AS q FROM sales GROUP BY product_id)
SELECT s.product_id, coalesce(d.q, 0)::BIGINT AS quantity_sold, s.stock,
       CASE WHEN coalesce(d.q, 0) + s.stock <> 0
            THEN coalesce(d.q, 0)::DOUBLE / (coalesce(d.q, 0) + s.stock)::DOUBLE END AS sell_through
FROM stock s LEFT JOIN sold d USING (product_id)
"""

LAUNCH_DASHBOARD_REFRESH_SQL = _SALES + """
, stock AS (
    SELECT product_id, coalesce(sum(inventory_quantity), 0)::BIGINT AS inventory_quantity
    FROM catalog GROUP BY product_id
),
d AS (SELECT *, date_diff('day', published_at::DATE, created_at::DATE) AS days FROM sales),
m AS (
    SELECT product_id, currency, coalesce(sum(net), 0)::DECIMAL(38, 4) AS net_revenue,
           coalesce(sum(cost), 0)::DECIMAL(38, 4) AS cogs,
           count(*) FILTER (WHERE cost IS NULL)::BIGINT AS lines_without_cost,
           coalesce(sum(total_quantity), 0)::BIGINT AS quantity_sold,
           coalesce(sum(net) FILTER (WHERE days >= 0 AND days < 30), 0)::DECIMAL(38, 4) AS net_30,
           coalesce(sum(net) FILTER (WHERE days >= 0 AND days < 60), 0)::DECIMAL(38, 4) AS net_60,
           coalesce(sum(net) FILTER (WHERE days >= 0 AND days < 90), 0)::DECIMAL(38, 4) AS net_90
    FROM d GROUP BY product_id, currency
)
SELECT s.product_id, m.currency,
       coalesce(m.net_revenue, 0)::DECIMAL(38, 4) AS net_revenue,
       coalesce(m.cogs, 0)::DECIMAL(38, 4) AS cogs,
       coalesce(m.lines_without_cost, 0)::BIGINT AS lines_without_cost,
       (coalesce(m.net_revenue, 0) - coalesce(m.cogs, 0))::DECIMAL(38, 4) AS gross_margin,
       CASE WHEN coalesce(m.net_revenue, 0) <> 0
            THEN (m.net_revenue - m.cogs)::DOUBLE / m.net_revenue::DOUBLE END AS gross_margin_pct,
       coalesce(m.quantity_sold, 0)::BIGINT AS quantity_sold, s.inventory_quantity,
       coalesce(m.net_30, 0)::DECIMAL(38, 4) AS net_30, coalesce(m.net_60, 0)::DECIMAL(38, 4) AS net_60,
       coalesce(m.net_90, 0)::DECIMAL(38, 4) AS net_90
FROM stock s LEFT JOIN m USING (product_id)
"""

SEGMENT_ORDER_REVENUE_SQL = _SCORED + ",\n" + _CURRENT_ORDER_CTES + r""",
s_orders AS (
    SELECT c.id, c.currency, c.total_amount,
           lower(regexp_replace(c.customer_email, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g')) AS email
    FROM a_current c WHERE c.cancelled_at IS NULL
)
SELECT p.rfm_segment, o.currency, count(*)::BIGINT AS orders,
       count(DISTINCT CASE WHEN p.rfm_segment IS NOT NULL THEN o.email END)::BIGINT AS customers,
       sum(o.total_amount)::DECIMAL(38, 4) AS revenue
FROM s_orders o LEFT JOIN profile p ON p.email = o.email
GROUP BY p.rfm_segment, o.currency
"""

PERFORMANCE_OVER_TIME_SQL = _SALES + """
, levels AS (
    SELECT 'shop' AS level, NULL::VARCHAR AS name, * FROM sales
    UNION ALL SELECT 'type', product_type, * FROM sales
    UNION ALL SELECT 'product', product_id, * FROM sales
),
grains AS (SELECT unnest(['week', 'month', 'quarter']) AS grain),
sums AS (
    SELECT level, name, currency, grain, date_trunc(grain, created_at)::DATE AS period,
           sum(net) AS net, sum(cost) AS cost, sum(total_quantity) AS quantity
    FROM levels, grains GROUP BY ALL
),
spans AS (
    SELECT level, name, currency, s.grain, min(period) AS first, any_value(l.last) AS last
    FROM sums s JOIN (SELECT grain, max(period) AS last FROM sums GROUP BY grain) l ON l.grain = s.grain GROUP BY ALL
),
days AS (SELECT level, name, currency, grain, unnest(generate_series(first, last, INTERVAL 1 DAY))::DATE AS day FROM spans),
periods AS (SELECT DISTINCT level, name, currency, grain, day AS period FROM days WHERE date_trunc(grain, day) = day),
filled AS (
    SELECT p.*, coalesce(net, 0)::DECIMAL(38, 4) AS net_revenue,
           (coalesce(net, 0) - coalesce(cost, 0))::DECIMAL(38, 4) AS gross_margin, coalesce(quantity, 0)::BIGINT AS quantity_sold
    FROM periods p LEFT JOIN sums s ON s.level = p.level AND s.name IS NOT DISTINCT FROM p.name
     AND s.currency IS NOT DISTINCT FROM p.currency AND s.grain = p.grain AND s.period = p.period
),
compared AS (
    SELECT *, coalesce(lag(net_revenue) OVER (PARTITION BY level, name, currency, grain ORDER BY period), 0)::DECIMAL(38, 4)
              AS prev_net_revenue
    FROM filled
)
SELECT level, name, currency, grain, period, net_revenue, gross_margin, quantity_sold, prev_net_revenue,
       CASE WHEN prev_net_revenue <> 0 THEN (net_revenue - prev_net_revenue)::DOUBLE / prev_net_revenue::DOUBLE END AS net_change_pct
FROM compared
"""

INVENTORY_VALUE_SQL = _LATEST_RUN_VARIANTS + """
, levels AS (
    SELECT 'shop' AS level, NULL::VARCHAR AS name, * FROM catalog
    UNION ALL SELECT 'vendor', vendor, * FROM catalog
    UNION ALL SELECT 'type', product_type, * FROM catalog
    UNION ALL SELECT 'product', product_id, * FROM catalog
)
SELECT level, name, cost_currency, count(*)::BIGINT AS variants, sum(inventory_quantity)::BIGINT AS inventory_quantity,
       coalesce(sum(inventory_quantity * cost_amount), 0)::DECIMAL(38, 4) AS stock_value
FROM levels GROUP BY ALL
"""

# The second shop's lines, each with the last cost version that had started by then.
MARGIN_AT_SALE_SQL = ("WITH history AS (" + VARIANT_PRICE_HISTORY_SQL + "), lines AS (" + NET_ORDER_LINES_SQL + """),
firsts AS (SELECT variant_id, arg_min(struct_pack(c := cost_amount), valid_from) AS v FROM history GROUP BY variant_id),
costed AS (
    SELECT l.*, CASE WHEN h.variant_id IS NULL THEN f.v.c ELSE h.cost_amount END AS unit_cost
    FROM lines l ASOF LEFT JOIN history h ON l.variant_id = h.variant_id AND l.created_at >= h.valid_from::TIMESTAMP
    LEFT JOIN firsts f ON f.variant_id = l.variant_id
)
SELECT product_id, currency, coalesce(sum(net), 0)::DECIMAL(38, 4) AS net_revenue,
       coalesce(sum(quantity * unit_cost), 0)::DECIMAL(38, 4) AS cogs_at_sale,
       count(*) FILTER (WHERE unit_cost IS NULL)::BIGINT AS lines_without_cost,
       (coalesce(sum(net), 0) - coalesce(sum(quantity * unit_cost), 0))::DECIMAL(38, 4) AS margin_at_sale,
       coalesce(sum(cost), 0)::DECIMAL(38, 4) AS cogs_today
FROM costed GROUP BY product_id, currency
""").replace("order_pages", "launch_order_pages").replace("product_pages", "launch_product_pages")
