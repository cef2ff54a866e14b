"""SQL statements (DuckDB dialect) of what the enrichment jobs return, over views named after the
shop tables.  Each lookup is stated by brute force: join every version of the key
that arrived no later than the order, and keep the greatest (publish_time, msg_id).
Used by the tests to check the Spark plans."""

USER_STRUCT = (
    "{'id': d.id, 'first_name': d.first_name, 'last_name': d.last_name, "
    "'email_address': d.email_address, 'created_at': d.created_at, "
    "'deleted_at': d.deleted_at, 'merged_at': d.merged_at, 'parent_user_id': d.parent_user_id}"
)
ITEM_STRUCT = (
    "{'id': d.id, 'created_at': d.created_at, 'adjective': d.adjective, "
    "'category': d.category, 'modifier': d.modifier, 'name': d.name, 'price': d.price}"
)
USER_TYPE = (
    "STRUCT(id BIGINT, first_name VARCHAR, last_name VARCHAR, email_address VARCHAR, "
    "created_at BIGINT, deleted_at BIGINT, merged_at BIGINT, parent_user_id BIGINT)"
)
ITEM_TYPE = (
    "STRUCT(id BIGINT, created_at BIGINT, adjective VARCHAR, category VARCHAR, "
    "modifier VARCHAR, name VARCHAR, price DOUBLE)"
)

# Every order row (rid numbers the copies apart) with its user and item as of arrival,
# status and missing_key.
ROUTED_ORDERS = f"""
o AS (SELECT *, row_number() OVER () AS rid FROM order_lines),
u AS (
  SELECT o.rid, arg_max({USER_STRUCT}, (d.publish_time, d.msg_id)) AS usr
  FROM o JOIN user_updates d ON d.id = o.user_id AND d.publish_time <= o.publish_time
  GROUP BY o.rid),
i AS (
  SELECT o.rid, arg_max({ITEM_STRUCT}, (d.publish_time, d.msg_id)) AS itm
  FROM o JOIN item_updates d ON d.id = o.item_id AND d.publish_time <= o.publish_time
  GROUP BY o.rid),
r AS (
  SELECT o.*, u.usr, i.itm,
    CASE WHEN u.usr IS NULL THEN 'missing_user'
         WHEN i.itm IS NULL THEN 'missing_item' ELSE 'enriched' END AS status,
    CASE WHEN u.usr IS NULL THEN o.user_id
         WHEN i.itm IS NULL THEN o.item_id END AS missing_key
  FROM o LEFT JOIN u USING (rid) LEFT JOIN i USING (rid))
"""

ENRICHED_ORDERS_SQL = f"""WITH {ROUTED_ORDERS}
SELECT invoice_id, line_item_id, usr AS "user", itm AS item, created_at, paid_at
FROM r WHERE status = 'enriched'"""

ORDERS_WITH_USER_SQL = f"""WITH {ROUTED_ORDERS}
SELECT msg_id, publish_time, invoice_id, line_item_id, user_id, item_id, item_name,
       item_category, price, created_at, paid_at, usr AS "user" FROM r"""

ORDERS_WITH_ITEM_SQL = f"""WITH {ROUTED_ORDERS}
SELECT msg_id, publish_time, invoice_id, line_item_id, user_id, item_id, item_name,
       item_category, price, created_at, paid_at, itm AS item FROM r"""

ROUTED_ORDERS_SQL = f"""WITH {ROUTED_ORDERS}
SELECT msg_id, publish_time, invoice_id, line_item_id, user_id, item_id, created_at,
       paid_at, status, missing_key FROM r"""

DEAD_LETTERS_SQL = f"""WITH {ROUTED_ORDERS}
SELECT invoice_id, line_item_id, CAST(NULL AS {USER_TYPE}) AS "user",
       CAST(NULL AS {ITEM_TYPE}) AS item, created_at, paid_at, status, missing_key
FROM r WHERE status <> 'enriched'"""

MISSING_USERS_SQL = f"""WITH {ROUTED_ORDERS}
SELECT msg_id, invoice_id, line_item_id, created_at, paid_at, user_id AS missing_key
FROM r WHERE usr IS NULL"""

MISSING_ITEMS_SQL = f"""WITH {ROUTED_ORDERS}
SELECT msg_id, invoice_id, line_item_id, created_at, paid_at, missing_key
FROM r WHERE status = 'missing_item'"""

MISS_REPORT_SQL = f"""WITH {ROUTED_ORDERS}
SELECT status, missing_key, count(*) AS orders, min(publish_time) AS first_seen,
       max(publish_time) AS last_seen
FROM r WHERE status <> 'enriched' GROUP BY status, missing_key"""

LATEST = """
lu AS (SELECT id, arg_max({USER}, (publish_time, msg_id)) AS usr FROM user_updates d GROUP BY id),
li AS (SELECT id, arg_max({ITEM}, (publish_time, msg_id)) AS itm FROM item_updates d GROUP BY id)
"""
LATEST = LATEST.replace("{USER}", USER_STRUCT).replace("{ITEM}", ITEM_STRUCT)

ENRICHED_AGAINST_SNAPSHOT_SQL = f"""WITH {LATEST}
SELECT o.invoice_id, o.line_item_id, lu.usr AS "user", li.itm AS item, o.created_at, o.paid_at
FROM order_lines o JOIN lu ON lu.id = o.user_id JOIN li ON li.id = o.item_id"""

ENRICHED_AS_OF_CREATION_SQL = """WITH
o AS (SELECT *, row_number() OVER () AS rid FROM order_lines),
u AS (SELECT o.rid, arg_max(d.msg_id, (d.publish_time, d.msg_id)) AS umsg
      FROM o JOIN user_updates d ON d.id = o.user_id AND d.publish_time <= o.created_at
      GROUP BY o.rid),
i AS (SELECT o.rid, arg_max(d.msg_id, (d.publish_time, d.msg_id)) AS imsg
      FROM o JOIN item_updates d ON d.id = o.item_id AND d.publish_time <= o.created_at
      GROUP BY o.rid)
SELECT o.msg_id, o.invoice_id, o.line_item_id,
  CASE WHEN u.umsg IS NULL THEN 'missing_user' WHEN i.imsg IS NULL THEN 'missing_item'
       ELSE 'enriched' END AS status,
  u.umsg AS user_msg_id, CASE WHEN u.umsg IS NOT NULL THEN i.imsg END AS item_msg_id
FROM o LEFT JOIN u USING (rid) LEFT JOIN i USING (rid)"""

ROUTED_FROM_POSITION_SQL = f"""WITH {ROUTED_ORDERS}
SELECT msg_id, publish_time, invoice_id, line_item_id, user_id, item_id, created_at,
       paid_at, status, missing_key FROM r
WHERE publish_time > TIMESTAMPTZ '2024-05-15 00:00:00+00'"""

RETRY_CANDIDATES_SQL = f"""WITH {ROUTED_ORDERS}
SELECT r.msg_id, r.line_item_id, r.status, r.missing_key, r.publish_time AS order_arrival,
       min(d.publish_time) AS key_arrival,
       (epoch_us(min(d.publish_time)) - epoch_us(r.publish_time)) // 1000 AS wait_ms
FROM r JOIN (SELECT 'missing_user' AS dim, id, publish_time FROM user_updates
             UNION ALL SELECT 'missing_item', id, publish_time FROM item_updates) d
  ON d.dim = r.status AND d.id = r.missing_key AND d.publish_time > r.publish_time
GROUP BY r.rid, r.msg_id, r.line_item_id, r.status, r.missing_key, r.publish_time"""

REPROCESSED_DEAD_LETTERS_SQL = f"""WITH {ROUTED_ORDERS}, {LATEST},
x AS (
  SELECT r.msg_id, r.invoice_id, r.line_item_id, r.status AS first_status,
    CASE WHEN lu.usr IS NULL THEN 'missing_user' WHEN li.itm IS NULL THEN 'missing_item'
         ELSE 'enriched' END AS status_now, lu.usr, li.itm
  FROM r LEFT JOIN lu ON lu.id = r.user_id LEFT JOIN li ON li.id = r.item_id
  WHERE r.status <> 'enriched')
SELECT msg_id, invoice_id, line_item_id, first_status, status_now,
  CASE WHEN status_now = 'enriched' THEN usr END AS "user",
  CASE WHEN status_now = 'enriched' THEN itm END AS item
FROM x"""

PRICE_MISMATCH_SQL = f"""WITH {ROUTED_ORDERS}
SELECT msg_id, line_item_id, item_id, price AS order_price, itm.price AS catalogue_price,
       price - itm.price AS diff
FROM r WHERE status = 'enriched' AND price IS NOT NULL AND itm.price IS NOT NULL
  AND abs(price - itm.price) > 0.005"""

DELETED_USER_ORDERS_SQL = f"""WITH {ROUTED_ORDERS}
SELECT msg_id, line_item_id, user_id, usr.deleted_at AS deleted_at,
       usr.merged_at AS merged_at, usr.parent_user_id AS parent_user_id
FROM r WHERE status = 'enriched' AND (usr.deleted_at IS NOT NULL OR usr.merged_at IS NOT NULL)"""

REVENUE_BY_CATEGORY_DAY_SQL = f"""WITH {ROUTED_ORDERS}
SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, itm.category AS category,
       count(*) AS lines, count(DISTINCT usr.id) AS buyers,
       CAST(sum(CAST(itm.price AS DECIMAL(38,2))) AS DECIMAL(38,2)) AS amount
FROM r WHERE status = 'enriched' GROUP BY 1, 2"""

ORDER_LATENESS_SQL = """
SELECT date_trunc('hour', timezone('UTC', created_at)) AS hour, count(*) AS orders,
  count(*) FILTER (WHERE epoch_us(publish_time) - epoch_us(created_at) > 5000000) AS late_orders,
  count(*) FILTER (WHERE publish_time < created_at) AS early_orders,
  max((epoch_us(publish_time) - epoch_us(created_at)) // 1000) AS max_lateness_ms
FROM order_lines GROUP BY 1"""

NEVER_ARRIVED_KEYS_SQL = """
SELECT 'user' AS dimension, user_id AS key_id, count(*) AS orders FROM order_lines
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM user_updates) GROUP BY user_id
UNION ALL
SELECT 'item', item_id, count(*) FROM order_lines
WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT id FROM item_updates) GROUP BY item_id"""

EVENTS_WITH_ITEM_SQL = """WITH
e AS (SELECT DISTINCT ON (msg_id) * FROM shop_events),
m AS (SELECT e.msg_id, arg_max({'msg_id': d.msg_id, 'name': d.name, 'category': d.category,
                               'price': d.price}, (d.publish_time, d.msg_id)) AS itm
      FROM e JOIN item_updates d ON d.id = e.product_id AND d.publish_time <= e.publish_time
      GROUP BY e.msg_id)
SELECT e.msg_id, e.event_type, e.product_id, m.itm.msg_id AS item_msg_id, m.itm.name AS item_name,
       m.itm.category AS item_category, m.itm.price AS catalogue_price
FROM e LEFT JOIN m USING (msg_id)"""

EVENTS_WITH_USER_SQL = """WITH
e AS (SELECT DISTINCT ON (msg_id) * FROM shop_events),
m AS (SELECT e.msg_id, arg_max({'msg_id': d.msg_id, 'email_address': d.email_address,
                               'deleted_at': d.deleted_at}, (d.publish_time, d.msg_id)) AS usr
      FROM e JOIN user_updates d ON d.id = e.user_id AND d.publish_time <= e.publish_time
      GROUP BY e.msg_id)
SELECT e.msg_id, e.user_id, m.usr.msg_id AS user_msg_id, m.usr.email_address AS email_address,
       m.usr.deleted_at AS deleted_at
FROM e LEFT JOIN m USING (msg_id)"""
