"""SQL statements (DuckDB dialect) of what the dimension jobs return, used by the tests."""

LATEST_USERS_SQL = """
SELECT UNNEST(arg_max(u, (publish_time, msg_id)))
FROM (SELECT id, publish_time, msg_id,
             {'msg_id': msg_id, 'publish_time': publish_time, 'id': id, 'first_name': first_name,
              'last_name': last_name, 'email_address': email_address, 'created_at': created_at,
              'deleted_at': deleted_at, 'merged_at': merged_at,
              'parent_user_id': parent_user_id} AS u FROM user_updates)
GROUP BY id"""

LATEST_ITEMS_SQL = """
SELECT UNNEST(arg_max(i, (publish_time, msg_id)))
FROM (SELECT id, publish_time, msg_id,
             {'msg_id': msg_id, 'publish_time': publish_time, 'id': id, 'created_at': created_at,
              'adjective': adjective, 'category': category, 'modifier': modifier, 'name': name,
              'price': price} AS i FROM item_updates)
GROUP BY id"""

USER_HISTORY_SQL = """WITH d AS (SELECT DISTINCT ON (msg_id) * FROM user_updates)
SELECT msg_id, publish_time AS valid_from,
  lead(publish_time) OVER (PARTITION BY id ORDER BY publish_time, msg_id) AS valid_to,
  lead(publish_time) OVER (PARTITION BY id ORDER BY publish_time, msg_id) IS NULL AS is_current,
  id, first_name, last_name, email_address, created_at, deleted_at, merged_at, parent_user_id
FROM d"""

ITEM_HISTORY_SQL = """WITH d AS (SELECT DISTINCT ON (msg_id) * FROM item_updates)
SELECT msg_id, publish_time AS valid_from,
  lead(publish_time) OVER (PARTITION BY id ORDER BY publish_time, msg_id) AS valid_to,
  lead(publish_time) OVER (PARTITION BY id ORDER BY publish_time, msg_id) IS NULL AS is_current,
  id, created_at, adjective, category, modifier, name, price
FROM d"""

USER_FIELD_CHANGES_SQL = """WITH d AS (SELECT DISTINCT ON (msg_id) * FROM user_updates),
p AS (SELECT id, msg_id, publish_time,
  first_name, lag(first_name) OVER w AS p_first_name,
  last_name, lag(last_name) OVER w AS p_last_name,
  email_address, lag(email_address) OVER w AS p_email_address,
  created_at, lag(created_at) OVER w AS p_created_at,
  deleted_at, lag(deleted_at) OVER w AS p_deleted_at,
  merged_at, lag(merged_at) OVER w AS p_merged_at,
  parent_user_id, lag(parent_user_id) OVER w AS p_parent_user_id,
  row_number() OVER w AS rn
  FROM d WINDOW w AS (PARTITION BY id ORDER BY publish_time, msg_id))
SELECT id, msg_id, publish_time, field, old_value, new_value FROM (
  SELECT id, msg_id, publish_time, 'first_name' AS field, p_first_name AS old_value, first_name AS new_value, rn,
         p_first_name IS DISTINCT FROM first_name AS ch FROM p
  UNION ALL SELECT id, msg_id, publish_time, 'last_name', p_last_name, last_name, rn,
         p_last_name IS DISTINCT FROM last_name FROM p
  UNION ALL SELECT id, msg_id, publish_time, 'email_address', p_email_address, email_address, rn,
         p_email_address IS DISTINCT FROM email_address FROM p
  UNION ALL SELECT id, msg_id, publish_time, 'created_at', CAST(p_created_at AS VARCHAR),
         CAST(created_at AS VARCHAR), rn, p_created_at IS DISTINCT FROM created_at FROM p
  UNION ALL SELECT id, msg_id, publish_time, 'deleted_at', CAST(p_deleted_at AS VARCHAR),
         CAST(deleted_at AS VARCHAR), rn, p_deleted_at IS DISTINCT FROM deleted_at FROM p
  UNION ALL SELECT id, msg_id, publish_time, 'merged_at', CAST(p_merged_at AS VARCHAR),
         CAST(merged_at AS VARCHAR), rn, p_merged_at IS DISTINCT FROM merged_at FROM p
  UNION ALL SELECT id, msg_id, publish_time, 'parent_user_id', CAST(p_parent_user_id AS VARCHAR),
         CAST(parent_user_id AS VARCHAR), rn, p_parent_user_id IS DISTINCT FROM parent_user_id FROM p
) WHERE rn > 1 AND ch"""

DEDUPE_REDELIVERIES_SQL = "SELECT DISTINCT ON (msg_id) * FROM order_lines"

DEDUPE_ORDER_LINES_SQL = """
SELECT UNNEST(arg_min(o, (publish_time, msg_id)))
FROM (SELECT *, {'msg_id': msg_id, 'publish_time': publish_time, 'invoice_id': invoice_id,
  'line_item_id': line_item_id, 'user_id': user_id, 'item_id': item_id, 'item_name': item_name,
  'item_category': item_category, 'price': price, 'created_at': created_at,
  'paid_at': paid_at} AS o FROM order_lines)
GROUP BY invoice_id, line_item_id, user_id, item_id, item_name, item_category, price,
         created_at, paid_at"""

# Walk merge chains by recursion, remembering the path to detect cycles.
MERGE_CHAIN_ROOTS_SQL = """WITH RECURSIVE
l AS (SELECT id, arg_max({'p': parent_user_id}, (publish_time, msg_id)).p AS parent
      FROM user_updates GROUP BY id),
walk(start, cur, hops, path, stop, cyc) AS (
  SELECT id, id, 0, [id], parent IS NULL, false FROM l
  UNION ALL
  SELECT w.start, l0.parent, w.hops + 1, list_append(w.path, l0.parent),
         (l1.id IS NULL OR l1.parent IS NULL) OR list_contains(w.path, l0.parent),
         list_contains(w.path, l0.parent)
  FROM walk w JOIN l l0 ON l0.id = w.cur LEFT JOIN l l1 ON l1.id = l0.parent
  WHERE NOT w.stop)
SELECT start AS id, CASE WHEN cyc THEN NULL ELSE cur END AS root_id,
       CAST(CASE WHEN cyc THEN NULL ELSE hops END AS INTEGER) AS hops
FROM walk WHERE stop"""

ITEM_FIELD_CHANGES_SQL = """WITH d AS (SELECT DISTINCT ON (msg_id) * FROM item_updates),
p AS (SELECT id, msg_id, publish_time,
  created_at, lag(created_at) OVER w AS p_created_at,
  adjective, lag(adjective) OVER w AS p_adjective,
  category, lag(category) OVER w AS p_category,
  modifier, lag(modifier) OVER w AS p_modifier,
  name, lag(name) OVER w AS p_name,
  price, lag(price) OVER w AS p_price,
  row_number() OVER w AS rn
  FROM d WINDOW w AS (PARTITION BY id ORDER BY publish_time, msg_id))
SELECT id, msg_id, publish_time, field, old_value, new_value FROM (
  SELECT id, msg_id, publish_time, 'created_at' AS field, CAST(p_created_at AS VARCHAR) AS old_value,
         CAST(created_at AS VARCHAR) AS new_value, rn, p_created_at IS DISTINCT FROM created_at AS ch FROM p
  UNION ALL SELECT id, msg_id, publish_time, 'adjective', p_adjective, adjective, rn,
         p_adjective IS DISTINCT FROM adjective FROM p
  UNION ALL SELECT id, msg_id, publish_time, 'category', p_category, category, rn,
         p_category IS DISTINCT FROM category FROM p
  UNION ALL SELECT id, msg_id, publish_time, 'modifier', p_modifier, modifier, rn,
         p_modifier IS DISTINCT FROM modifier FROM p
  UNION ALL SELECT id, msg_id, publish_time, 'name', p_name, name, rn,
         p_name IS DISTINCT FROM name FROM p
  UNION ALL SELECT id, msg_id, publish_time, 'price', p_price::VARCHAR, price::VARCHAR, rn,
         p_price IS DISTINCT FROM price FROM p
) WHERE rn > 1 AND ch"""
