"""SQL statements (DuckDB dialect) of what the shop event jobs return, used by the tests."""

E = "e AS (SELECT DISTINCT ON (msg_id) * FROM shop_events)"

WINDOW_TUMBLING_SQL = f"""WITH {E}
SELECT time_bucket(INTERVAL 1 HOUR, timezone('UTC', event_time)) AS window_start,
       time_bucket(INTERVAL 1 HOUR, timezone('UTC', event_time)) + INTERVAL 1 HOUR AS window_end,
       event_type, count(*) AS events, count(DISTINCT user_id) AS users
FROM e GROUP BY 1, 2, 3"""

WINDOW_SLIDING_SQL = f"""WITH {E},
s AS (SELECT e.*, time_bucket(INTERVAL 15 MINUTE, timezone('UTC', event_time)) - k * INTERVAL 15 MINUTE AS ws
      FROM e, range(0, 4) r(k))
SELECT ws AS window_start, ws + INTERVAL 1 HOUR AS window_end, event_type,
       count(*) AS events, count(DISTINCT user_id) AS users
FROM s GROUP BY 1, 2, 3"""

WINDOW_SESSION_SQL = f"""WITH {E},
f AS (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                       OR event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
      FROM e WHERE user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY event_time, msg_id)),
g AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY event_time, msg_id) AS sid FROM f)
SELECT user_id, min(event_time) AS session_start, max(event_time) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS events, count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM g GROUP BY user_id, sid"""

INTERVAL_JOIN_SQL = f"""WITH {E}
SELECT v.user_id, v.product_id, v.msg_id AS view_msg_id, p.msg_id AS purchase_msg_id,
       v.event_time AS view_time, p.event_time AS purchase_time
FROM e v JOIN e p ON v.user_id = p.user_id AND v.product_id = p.product_id
 AND p.event_time BETWEEN v.event_time AND v.event_time + INTERVAL 1 HOUR
WHERE v.event_type = 'view' AND p.event_type = 'purchase'"""

CART_TO_PURCHASE_SQL = f"""WITH {E},
c AS (SELECT * FROM e WHERE event_type = 'cart' AND user_id IS NOT NULL),
m AS (SELECT c.msg_id, arg_min({{'m': p.msg_id, 't': p.event_time}}, (p.event_time, p.msg_id)) AS x
      FROM c JOIN e p ON p.event_type = 'purchase' AND p.user_id = c.user_id
       AND p.product_id = c.product_id
       AND p.event_time BETWEEN c.event_time AND c.event_time + INTERVAL 30 MINUTE
      GROUP BY c.msg_id)
SELECT c.msg_id AS cart_msg_id, c.user_id, c.product_id, c.event_time AS cart_time,
       m.x.m AS purchase_msg_id, m.x.t AS purchase_time
FROM c LEFT JOIN m USING (msg_id)"""

SESSIONS = f"""{E},
s AS (SELECT user_session, min(user_id) AS user_id, min(event_time) AS first_event,
  max(event_time) AS last_event,
  count(*) FILTER (WHERE event_type = 'view') AS views,
  count(*) FILTER (WHERE event_type = 'cart') AS carts,
  count(*) FILTER (WHERE event_type = 'remove_from_cart') AS removes,
  count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
  sum(CAST(price AS DECIMAL(38,2))) FILTER (WHERE event_type = 'cart' AND price >= 0) AS cart_value
  FROM e WHERE user_session IS NOT NULL GROUP BY user_session)"""

SESSION_FUNNEL_SQL = f"""WITH {SESSIONS}
SELECT user_session, user_id, first_event, last_event, views, carts, removes, purchases,
  CASE WHEN purchases > 0 THEN 'purchase' WHEN carts > 0 THEN 'cart'
       WHEN views > 0 THEN 'view' ELSE 'other' END AS stage
FROM s"""

CART_ABANDONMENT_SQL = f"""WITH {SESSIONS}
SELECT user_session, user_id, carts, CAST(cart_value AS DECIMAL(38,2)) AS cart_value, last_event
FROM s WHERE carts > 0 AND purchases = 0"""

CONVERSION_BY_CATEGORY_SQL = f"""WITH {E}
SELECT category_code,
  count(DISTINCT user_id) FILTER (WHERE event_type = 'view') AS viewers,
  count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS buyers,
  CASE WHEN count(DISTINCT user_id) FILTER (WHERE event_type = 'view') > 0 THEN
    CAST(count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS DOUBLE)
    / count(DISTINCT user_id) FILTER (WHERE event_type = 'view') END AS conversion
FROM e WHERE user_id IS NOT NULL GROUP BY category_code"""

TOP_PRODUCTS_PER_DAY_SQL = f"""WITH {E},
d AS (SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, product_id, count(*) AS purchases
      FROM e WHERE event_type = 'purchase' GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY purchases DESC, product_id) AS INTEGER) AS rank FROM d)
SELECT day, rank, product_id, purchases FROM r WHERE rank <= 10"""

PURCHASE_REVENUE_HOURLY_SQL = f"""WITH {E}
SELECT date_trunc('hour', timezone('UTC', event_time)) AS window_start, category_code,
  count(*) AS purchases, count(DISTINCT user_id) AS buyers,
  CAST(sum(CAST(price AS DECIMAL(38,2))) AS DECIMAL(38,2)) AS revenue
FROM e WHERE event_type = 'purchase' AND price >= 0 GROUP BY 1, 2"""

REPEAT_BUYERS_SQL = f"""WITH {E}
SELECT user_id, count(DISTINCT CAST(timezone('UTC', event_time) AS DATE)) AS purchase_days,
  count(*) AS purchases, min(event_time) AS first_purchase, max(event_time) AS last_purchase
FROM e WHERE event_type = 'purchase' AND user_id IS NOT NULL GROUP BY user_id
HAVING count(DISTINCT CAST(timezone('UTC', event_time) AS DATE)) >= 2"""
