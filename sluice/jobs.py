"""The catalogue of batch jobs: each name maps to a function of (spark, base_dir)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sluice.plans import active_users, baskets, compaction, customers, dimensions, enriched_topic, enrichment, erasure, events
from sluice.plans import export_sync, forecast, ingest, invoices, operations, propensity, recommendations, topics

Job = Callable[[SparkSession, str], DataFrame]

BATCH_JOBS: dict[str, Job] = {
    # Enrichment of order lines against the user and item changelogs.
    "enrich_orders": enrichment.enrich_orders,
    "lookup_users": enrichment.lookup_users,
    "lookup_items": enrichment.lookup_items,
    "route_orders": enrichment.route_orders,
    "dead_letters": enrichment.dead_letters,
    "missing_users": enrichment.missing_users,
    "missing_items": enrichment.missing_items,
    "miss_report": enrichment.miss_report,
    "enrich_snapshot": enrichment.enrich_snapshot,
    "enrich_as_of_event_time": enrichment.enrich_as_of_event_time,
    "enrich_from_position": enrichment.enrich_from_position,
    "retry_candidates": enrichment.retry_candidates,
    "reprocess_dead_letters": enrichment.reprocess_dead_letters,
    "price_mismatch": enrichment.price_mismatch,
    "deleted_user_orders": enrichment.deleted_user_orders,
    "revenue_by_category_day": enrichment.revenue_by_category_day,
    "order_lateness_report": enrichment.order_lateness_report,
    "never_arrived_keys": enrichment.never_arrived_keys,
    "enrich_events_items": enrichment.enrich_events_items,
    "enrich_events_users": enrichment.enrich_events_users,
    "assemble_invoices": invoices.assemble_invoices,
    "publish_enriched_orders": enriched_topic.publish_enriched_orders,
    "bought_together": baskets.bought_together,
    "demand_forecast": forecast.demand_forecast,
    # Dimension changelogs.
    "latest_users": dimensions.latest_users,
    "latest_items": dimensions.latest_items,
    "user_history": dimensions.user_history,
    "item_history": dimensions.item_history,
    "user_field_changes": dimensions.user_field_changes,
    "item_field_changes": dimensions.item_field_changes,
    "dedupe_redeliveries": dimensions.dedupe_redeliveries,
    "dedupe_order_lines": dimensions.dedupe_order_lines,
    "merge_chain_roots": dimensions.merge_chain_roots,
    "user_identity_clusters": dimensions.user_identity_clusters,
    "customer_profiles": customers.customer_profiles,
    # Shop event analytics.
    "window_tumbling": events.window_tumbling,
    "window_sliding": events.window_sliding,
    "window_session": events.window_session,
    "interval_join": events.interval_join_views_purchases,
    "cart_to_purchase": events.cart_to_purchase,
    "session_funnel": events.session_funnel,
    "cart_abandonment": events.cart_abandonment,
    "conversion_by_category": events.conversion_by_category,
    "top_products_per_day": events.top_products_per_day,
    "purchase_revenue_hourly": events.purchase_revenue_hourly,
    "repeat_buyers": events.repeat_buyers,
    "approx_distinct_users_per_window": events.approx_distinct_users_per_window,
    "rolling_active_users": active_users.rolling_active_users,
    "approx_price_percentiles": events.approx_price_percentiles,
    "purchase_propensity": propensity.purchase_propensity,
    "product_recommendations": recommendations.product_recommendations,
    # CSV exports and topic messages.
    "ingest_orders": ingest.ingest_orders,
    "ingest_users": ingest.ingest_users,
    "ingest_items": ingest.ingest_items,
    "ingest_rejects": ingest.ingest_rejects,
    "load_lookup_files": ingest.load_lookup_files,
    "load_order_file": ingest.load_order_file,
    "sync_lookup_exports": export_sync.sync_lookup_exports,
    "publish_counts": ingest.publish_counts,
    "publish_keyed": ingest.publish_keyed,
    "publish_orders": ingest.publish_orders,
    "backfill_from_files": ingest.backfill_from_files,
    "read_orders_topic": topics.read_orders_topic,
    "read_users_topic": topics.read_users_topic,
    "read_items_topic": topics.read_items_topic,
    "decode_rejects": topics.decode_rejects,
    "topic_stats": topics.topic_stats,
    "erase_deleted_users": erasure.erase_deleted_users,
    "compact_topics": compaction.compact_topics,
    # Operations.
    "hot_keys": operations.hot_keys,
    "dimension_staleness": operations.dimension_staleness,
}
