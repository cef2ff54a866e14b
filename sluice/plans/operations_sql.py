"""SQL statements (DuckDB dialect) of what the operational reports return, used by the
tests."""

_SHARES = """
SELECT day, '{dim}' AS dimension, CAST(rank AS INTEGER) AS rank, key, rows, share FROM (
  SELECT day, key, rows, rows / sum(rows) OVER (PARTITION BY day) AS share,
         row_number() OVER (PARTITION BY day ORDER BY rows DESC, key) AS rank
  FROM (SELECT CAST(timezone('UTC', publish_time) AS DATE) AS day, CAST({key} AS VARCHAR) AS key,
               count(*) AS rows
        FROM {src} WHERE {key} IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10"""

_EVENTS = "(SELECT DISTINCT ON (msg_id) * FROM shop_events)"

HOT_KEYS_SQL = "\nUNION ALL\n".join([
    _SHARES.format(dim="order_user", key="user_id", src="order_lines"),
    _SHARES.format(dim="order_item", key="item_id", src="order_lines"),
    _SHARES.format(dim="event_user", key="user_id", src=_EVENTS),
    _SHARES.format(dim="event_product", key="product_id", src=_EVENTS),
    _SHARES.format(dim="session", key="user_session", src=_EVENTS),
])

DIMENSION_STALENESS_SQL = """WITH
o AS (SELECT *, row_number() OVER () AS rid FROM order_lines),
u AS (SELECT o.rid, arg_max({'m': d.msg_id, 't': d.publish_time}, (d.publish_time, d.msg_id)) AS v
      FROM o JOIN user_updates d ON d.id = o.user_id AND d.publish_time <= o.publish_time GROUP BY o.rid),
i AS (SELECT o.rid, arg_max({'m': d.msg_id, 't': d.publish_time}, (d.publish_time, d.msg_id)) AS v
      FROM o JOIN item_updates d ON d.id = o.item_id AND d.publish_time <= o.publish_time GROUP BY o.rid)
SELECT o.msg_id, o.line_item_id, u.v.m AS user_msg_id,
       (epoch_us(o.publish_time) - epoch_us(u.v.t)) // 1000 AS user_age_ms,
       i.v.m AS item_msg_id, (epoch_us(o.publish_time) - epoch_us(i.v.t)) // 1000 AS item_age_ms
FROM o JOIN u USING (rid) JOIN i USING (rid)"""
