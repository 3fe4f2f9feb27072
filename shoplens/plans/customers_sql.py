"""Reference SQL (DuckDB dialect) for the customer queries.

Each constant states, as one declarative query over the raw ``payments``
table, what the matching Spark plan in ``shoplens.plans.customers`` returns.
They are written for a single-node engine and serve as an independent check
of the distributed plans; they are not used by the jobs themselves.
"""

# Shared steps: normalise, parse, drop incomplete rows, exact 0.99 cut.
_CLEAN = r"""
WITH norm AS (
    SELECT row_id,
           lower(regexp_replace(email, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g')) AS email,
           try_strptime(regexp_replace(purchased_at, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g'),
                        ['%d.%m.%Y', '%d.%m.%Y %H:%M', '%d.%m.%Y %H:%M:%S', '%d/%m/%Y',
                         '%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) AS purchased_at,
           amount, order_id, product_name, product_type, product_group,
           last_name, first_name, country, payment_status
    FROM payments
),
complete AS (
    SELECT * FROM norm
    WHERE email IS NOT NULL AND purchased_at IS NOT NULL AND amount IS NOT NULL
),
cut AS (SELECT quantile_cont(amount::DOUBLE, 0.99) AS threshold FROM complete),
clean AS (
    SELECT complete.* FROM complete, cut WHERE amount::DOUBLE <= threshold
)"""

CLEAN_PAYMENTS_SQL = _CLEAN + """
SELECT row_id, email, purchased_at, amount, order_id, product_name, product_type,
       product_group, last_name, first_name, country, payment_status
FROM clean
"""

PAYMENT_OUTLIER_THRESHOLD_SQL = _CLEAN + """
SELECT threshold, (SELECT count(*) FROM complete)::BIGINT AS rows_in,
       (SELECT count(*) FROM complete WHERE amount::DOUBLE > threshold)::BIGINT AS rows_above
FROM cut
"""

PAYMENT_REJECTS_SQL = r"""
SELECT * FROM (
    SELECT row_id, email, purchased_at, amount, order_id,
           CASE WHEN email IS NULL THEN 'missing_email'
                WHEN purchased_at IS NULL THEN 'missing_date'
                WHEN try_strptime(regexp_replace(purchased_at, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g'),
                                  ['%d.%m.%Y', '%d.%m.%Y %H:%M', '%d.%m.%Y %H:%M:%S', '%d/%m/%Y',
                                   '%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) IS NULL THEN 'unreadable_date'
                WHEN amount IS NULL THEN 'missing_amount' END AS reason
    FROM payments
) WHERE reason IS NOT NULL
"""

# Per-customer measures, snapshot, recency.
_RFM = _CLEAN + """,
agg AS (
    SELECT email,
           min(purchased_at) AS first_purchase_date,
           max(purchased_at) AS last_purchase_date,
           count(DISTINCT order_id) AS frequency,
           sum(amount) AS monetary,
           count(*) AS n_rows,
           arg_min(product_name, (purchased_at, row_id)) FILTER (WHERE product_name IS NOT NULL) AS first_product,
           max(CASE WHEN product_group IN ('Akademie1990', 'AKADEMIE', 'Akademie 3750') THEN 1 ELSE 0 END) AS bought_akademie,
           string_agg(coalesce(product_type, ''), ' > ' ORDER BY purchased_at, row_id) AS product_sequence,
           count(*) AS sequence_length,
           arg_min(last_name, (purchased_at, row_id)) FILTER (WHERE last_name IS NOT NULL) AS last_name,
           arg_min(first_name, (purchased_at, row_id)) FILTER (WHERE first_name IS NOT NULL) AS first_name,
           arg_min(country, (purchased_at, row_id)) FILTER (WHERE country IS NOT NULL) AS country,
           arg_min(payment_status, (purchased_at, row_id)) FILTER (WHERE payment_status IS NOT NULL) AS payment_status
    FROM clean GROUP BY email
),
snap AS (SELECT max(last_purchase_date) + INTERVAL 1 DAY AS snapshot FROM agg),
rfm AS (
    SELECT agg.*, snapshot,
           CAST(floor(epoch(snapshot - last_purchase_date) / 86400) AS INTEGER) AS recency
    FROM agg, snap
)"""

CUSTOMER_RFM_SQL = _RFM + """
SELECT email, snapshot, recency, frequency::BIGINT AS frequency, monetary FROM rfm
"""

# Scores: recency quartiles, global frequency rank, repeated monetary bins.
_SCORED = _RFM + """,
n AS (SELECT count(*) AS n FROM rfm),
rq AS (
    SELECT quantile_cont(recency::DOUBLE, 0.25) AS r1, quantile_cont(recency::DOUBLE, 0.5) AS r2,
           quantile_cont(recency::DOUBLE, 0.75) AS r3
    FROM rfm
),
mq AS (
    SELECT quantile_cont(monetary::DOUBLE, 0.0) AS q0, quantile_cont(monetary::DOUBLE, 0.25) AS q25,
           quantile_cont(monetary::DOUBLE, 1.0 / 3) AS q33, quantile_cont(monetary::DOUBLE, 0.5) AS q50,
           quantile_cont(monetary::DOUBLE, 2.0 / 3) AS q67, quantile_cont(monetary::DOUBLE, 0.75) AS q75,
           quantile_cont(monetary::DOUBLE, 1.0) AS q100
    FROM rfm
),
mk AS (
    SELECT *, len(list_distinct([q0, q25, q50, q75, q100])) - 1 AS k FROM mq
),
medges AS (
    SELECT k, list_sort(list_distinct(CASE k WHEN 1 THEN [q0, q100]
                                            WHEN 2 THEN [q0, q50, q100]
                                            WHEN 3 THEN [q0, q33, q67, q100]
                                            WHEN 4 THEN [q0, q25, q50, q75, q100]
                                            ELSE [q0] END)) AS edges
    FROM mk
),
ranked AS (
    SELECT rfm.*, row_number() OVER (ORDER BY frequency, email) AS rank FROM rfm
),
scored AS (
    SELECT ranked.*,
           (4 - (CASE WHEN r1 < recency THEN 1 ELSE 0 END) - (CASE WHEN r2 < recency THEN 1 ELSE 0 END)
              - (CASE WHEN r3 < recency THEN 1 ELSE 0 END))::INTEGER AS r_score,
           (CASE WHEN n = 1 THEN 1
                 ELSE greatest(1, CAST(ceil(4.0 * (rank - 1) / (n - 1)) AS INTEGER)) END)::INTEGER AS f_score,
           (CASE WHEN k = 0 THEN 1
                 ELSE greatest(1, len(list_filter(edges, lambda e: e < monetary::DOUBLE))) END)::INTEGER AS m_score
    FROM ranked, rq, n, medges
),
seg AS (
    SELECT scored.*,
           r_score::VARCHAR || f_score::VARCHAR || m_score::VARCHAR AS rfm_score,
           CASE WHEN recency <= 71 AND frequency = 1 THEN 'New Customers'
                WHEN frequency > 4 AND r_score = 4 AND f_score = 4 AND m_score >= 3 THEN 'Champions'
                WHEN frequency >= 4 AND r_score >= 3 AND f_score >= 3 AND m_score >= 2 THEN 'Loyal Customers'
                WHEN frequency >= 2 AND r_score >= 2 AND f_score >= 2 AND m_score >= 2 THEN 'Potential Loyalist'
                WHEN frequency >= 1 AND r_score <= 2 AND f_score >= 2 AND m_score >= 2 THEN 'Needs Attention'
                WHEN r_score = 1 AND f_score <= 2 AND m_score <= 2 THEN 'At Risk'
                ELSE 'Others' END AS rfm_segment,
           CASE WHEN recency > 90 THEN 1 ELSE 0 END AS churn_flag,
           monetary::DOUBLE / n_rows AS aov
    FROM scored
),
profile AS (
    SELECT seg.*, frequency AS frequency_count,
           CASE WHEN churn_flag = 0 THEN 1.5 ELSE 0.5 END AS expected_lifespan_years,
           aov * frequency::DOUBLE * (CASE WHEN churn_flag = 0 THEN 1.5 ELSE 0.5 END) AS clv
    FROM seg
)"""

RFM_SCORES_SQL = _SCORED + """
SELECT email, recency, frequency::BIGINT AS frequency, monetary, r_score, f_score, m_score,
       rfm_score, rfm_segment
FROM profile
"""

FREQUENCY_RANK_SQL = _SCORED + """
SELECT email, frequency::BIGINT AS frequency, rank::BIGINT AS rank FROM ranked
"""

MONETARY_BINS_SQL = _SCORED + """
, bins AS (
    SELECT CASE WHEN k = 0 THEN [q0] ELSE edges END AS e, k FROM medges, mq
),
slots AS (SELECT e, k, unnest(range(len(e))) AS j FROM bins)
SELECT j::INTEGER AS bin, e[j + 1] AS edge, k::INTEGER AS k,
       (SELECT count(*) FROM profile WHERE m_score = j)::BIGINT AS customers
FROM slots
"""

CUSTOMER_JOURNEY_SQL = _RFM + """
SELECT email, first_purchase_date, first_product, last_purchase_date, product_sequence,
       sequence_length::BIGINT AS sequence_length, bought_akademie::INTEGER AS bought_akademie
FROM agg
"""

CUSTOMER_ATTRIBUTES_SQL = _RFM + """
SELECT email, last_name, first_name, country, payment_status FROM agg
"""

CUSTOMER_VALUE_SQL = _SCORED + """
SELECT email, aov, frequency_count::BIGINT AS frequency_count, churn_flag::INTEGER AS churn_flag,
       expected_lifespan_years::DOUBLE AS expected_lifespan_years, clv
FROM profile
"""

CUSTOMER_PROFILE_SQL = _SCORED + """
SELECT email, recency, frequency::BIGINT AS frequency, monetary, r_score, f_score, m_score,
       rfm_score, rfm_segment, churn_flag::INTEGER AS churn_flag, aov,
       frequency_count::BIGINT AS frequency_count,
       expected_lifespan_years::DOUBLE AS expected_lifespan_years, clv, first_purchase_date,
       first_product, last_purchase_date, product_sequence, bought_akademie::INTEGER AS bought_akademie,
       last_name, first_name, country, payment_status
FROM profile
"""

SEGMENT_SUMMARY_SQL = _SCORED + """
SELECT rfm_segment, count(*)::BIGINT AS customers, sum(monetary)::DECIMAL(38, 4) AS monetary,
       avg(clv) AS avg_clv, avg(churn_flag::DOUBLE) AS churn_rate,
       count(*) / (SELECT count(*) FROM profile)::DOUBLE AS share
FROM profile GROUP BY rfm_segment
"""

COUNTRY_SUMMARY_SQL = _SCORED + """
SELECT country, count(*)::BIGINT AS customers, sum(monetary)::DECIMAL(38, 4) AS monetary,
       avg(clv) AS avg_clv, avg(churn_flag::DOUBLE) AS churn_rate
FROM profile GROUP BY country
"""

FIRST_PRODUCT_VALUE_SQL = _SCORED + """
SELECT first_product, count(*)::BIGINT AS customers, avg(clv) AS avg_clv,
       avg(churn_flag::DOUBLE) AS churn_rate, avg(bought_akademie::DOUBLE) AS akademie_rate,
       avg(frequency::DOUBLE) AS avg_frequency
FROM profile GROUP BY first_product
"""

EMAIL_VARIANTS_SQL = r"""
SELECT lower(regexp_replace(email, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g')) AS email,
       count(DISTINCT email)::BIGINT AS variants, count(*)::BIGINT AS rows,
       list_sort(list(DISTINCT email)) AS spellings
FROM payments WHERE email IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT email) >= 2
"""

PAYMENT_DUPLICATES_SQL = r"""
SELECT row_id, count(*)::BIGINT AS copies,
       count(DISTINCT (email, purchased_at, amount, order_id, product_name, product_type,
                       product_group, last_name, first_name, country, payment_status)) = 1 AS identical,
       min(amount) AS amount
FROM payments GROUP BY row_id HAVING count(*) > 1
"""

COHORT_RETENTION_SQL = _CLEAN + """,
active AS (SELECT DISTINCT email, date_trunc('month', purchased_at)::DATE AS month FROM clean),
firsts AS (SELECT email, min(month) AS cohort FROM active GROUP BY email),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY cohort)
SELECT f.cohort, date_diff('month', f.cohort, a.month)::INTEGER AS months_since,
       count(*)::BIGINT AS active, any_value(s.cohort_size)::BIGINT AS cohort_size,
       count(*) / any_value(s.cohort_size)::DOUBLE AS retention
FROM active a JOIN firsts f USING (email) JOIN sizes s USING (cohort)
GROUP BY 1, 2
"""

JOURNEY_TRANSITIONS_SQL = _CLEAN + """,
steps AS (
    SELECT email, coalesce(product_type, '') AS to_type,
           lag(coalesce(product_type, '')) OVER (PARTITION BY email ORDER BY purchased_at, row_id) AS from_type,
           row_number() OVER (PARTITION BY email ORDER BY purchased_at, row_id) AS k
    FROM clean
)
SELECT from_type, to_type, count(*)::BIGINT AS transitions, count(DISTINCT email)::BIGINT AS customers
FROM steps WHERE k > 1 GROUP BY 1, 2
"""

APPROX_MONTHLY_CUSTOMERS_EXACT_SQL = _CLEAN + """
SELECT date_trunc('month', purchased_at)::DATE AS month, count(DISTINCT email)::BIGINT AS customers,
       count(*)::BIGINT AS rows
FROM clean GROUP BY 1
"""

PAYMENT_STREAM_PROFILE_SQL = _SCORED + """
SELECT email, recency, frequency::BIGINT AS frequency, monetary, rfm_segment,
       churn_flag::INTEGER AS churn_flag, clv
FROM profile
"""

CHURN_ALERTS_SQL = _CLEAN + """,
bought AS (SELECT DISTINCT email, purchased_at FROM complete),
followed AS (
    SELECT email, purchased_at, lead(purchased_at) OVER (PARTITION BY email ORDER BY purchased_at) AS next FROM bought
)
SELECT email, purchased_at AS silent_since, purchased_at + INTERVAL 90 DAY AS alert_at, next AS returned_at
FROM followed
WHERE purchased_at + INTERVAL 90 DAY <= (SELECT max(purchased_at) FROM bought)
  AND (next IS NULL OR next > purchased_at + INTERVAL 90 DAY)
"""
