"""Reference SQL of each report, for DuckDB over the raw tables as views web_<table>.

Each statement says what its report returns in plain SQL - many-to-many joins and all - so comparing it with the distributed operators checks their rewrites.
"""

from basketry.operators import (campaigns, clickstream, funnel, journeys, loyalty, profit, quality,
                                revenue, reviews, sales)

REFERENCE_SQL = {
    "event_type_counts": funnel.EVENT_TYPE_COUNTS_SQL,
    "completed_order_count": funnel.COMPLETED_ORDER_COUNT_SQL,
    "funnel_stages": funnel.FUNNEL_STAGES_SQL,
    "funnel_conversion": funnel.FUNNEL_CONVERSION_SQL,
    "funnel_distinct_users": funnel.FUNNEL_DISTINCT_USERS_SQL,
    "category_performance": sales.CATEGORY_PERFORMANCE_SQL,
    "category_performance_natural": sales.CATEGORY_PERFORMANCE_NATURAL_SQL,
    "top_products": sales.TOP_PRODUCTS_SQL,
    "top_products_natural": sales.TOP_PRODUCTS_NATURAL_SQL,
    "category_revenue_share": sales.CATEGORY_REVENUE_SHARE_SQL,
    "monthly_category_sales": sales.MONTHLY_CATEGORY_SALES_SQL,
    "category_return_rate": sales.CATEGORY_RETURN_RATE_SQL,
    "product_review_stats": reviews.PRODUCT_REVIEW_STATS_SQL,
    "product_review_stats_natural": reviews.PRODUCT_REVIEW_STATS_NATURAL_SQL,
    "product_rating_bands": reviews.PRODUCT_RATING_BANDS_SQL,
    "rating_band_sales": reviews.RATING_BAND_SALES_SQL,
    "rating_band_sales_natural": reviews.RATING_BAND_SALES_NATURAL_SQL,
    "return_rate_by_band": reviews.RETURN_RATE_BY_BAND_SQL,
    "return_rate_by_band_natural": reviews.RETURN_RATE_BY_BAND_NATURAL_SQL,
    "review_impact": reviews.REVIEW_IMPACT_SQL,
    "data_quality_report": quality.DATA_QUALITY_REPORT_SQL,
    "constraint_audit": quality.CONSTRAINT_AUDIT_SQL,
    "quarantine_bad_rows": quality.QUARANTINE_BAD_ROWS_SQL,
    "order_total_mismatch": quality.ORDER_TOTAL_MISMATCH_SQL,
    **{f"dq_{name}": sql for name, sql in quality.DQ_SQL.items()},
    "product_conversion_rates": clickstream.PRODUCT_CONVERSION_RATES_SQL,
    "bought_together": campaigns.BOUGHT_TOGETHER_SQL,
    "return_review_words": campaigns.RETURN_REVIEW_WORDS_SQL,
    "monthly_category_profit": profit.MONTHLY_CATEGORY_PROFIT_SQL,
    "revenue_change_drivers": revenue.REVENUE_CHANGE_DRIVERS_SQL,
    "category_repeat_purchases": loyalty.CATEGORY_REPEAT_PURCHASES_SQL,
    "customer_journey_paths": journeys.CUSTOMER_JOURNEY_PATHS_SQL,
    "stream_abandoned_carts": campaigns.ABANDONED_CARTS_SQL,
    "stream_ingest_events": "SELECT * FROM web_events",
    "stream_event_type_counts": funnel.EVENT_TYPE_COUNTS_SQL,
    "stream_event_dedup": clickstream.FIRST_DELIVERY_SQL,
    "stream_daily_active_users": clickstream.DAILY_ACTIVE_USERS_SQL,
    "stream_hourly_event_counts": clickstream.HOURLY_EVENT_COUNTS_SQL,
    "stream_daily_product_views": clickstream.DAILY_PRODUCT_VIEWS_SQL,
    "stream_user_sessions": clickstream.USER_SESSIONS_SQL,
    "stream_rolling_product_views": clickstream.ROLLING_PRODUCT_VIEWS_SQL,
}
