"""Ready-made reports: one function per question, each taking (spark, root).

``root`` is the folder holding the raw shop tables as ``web_<table>.parquet``. Every
function returns a lazy DataFrame over the whole tables; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry import schema as S
from basketry.operators import approx as A
from basketry.operators import campaigns as CA
from basketry.operators import clickstream as K
from basketry.operators import customers as CU
from basketry.operators import models as M
from basketry.operators import cohort as C
from basketry.operators import funnel as FN
from basketry.operators import journeys as J
from basketry.operators import loyalty as L
from basketry.operators import profit as PR
from basketry.operators import quality as Q
from basketry.operators import recommendations as RC
from basketry.operators import revenue as RV
from basketry.operators import reviews as V
from basketry.operators import rfm as R
from basketry.operators import sales as P
from basketry.session import run_dir
from basketry.sources import ingest as I
from basketry.sources.tables import read_one, read_shop_tables, read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_one(spark, root, name)


# Funnel -----------------------------------------------------------------------------

def event_type_counts(spark, root):
    return FN.event_counts(_t(spark, root, "events"))


def completed_order_count(spark, root):
    return FN.completed_orders(_t(spark, root, "orders"))


def funnel_stages(spark, root):
    return FN.funnel_stages(_t(spark, root, "events"), _t(spark, root, "orders"))


def funnel_conversion(spark, root):
    return FN.funnel_conversion(_t(spark, root, "events"), _t(spark, root, "orders"))


def funnel_distinct_users(spark, root):
    return FN.funnel_distinct_users(_t(spark, root, "events"), _t(spark, root, "orders"))


# RFM --------------------------------------------------------------------------------

def rfm_reference_date(spark, root):
    return R.reference_date(_t(spark, root, "orders"))


def rfm_metrics(spark, root):
    return R.rfm_metrics(_t(spark, root, "orders"))


def rfm_scores(spark, root):
    return R.rfm_scores(R.rfm_metrics(_t(spark, root, "orders")))


def rfm_segments(spark, root):
    return R.rfm_segments(rfm_scores(spark, root))


def rfm_segment_summary(spark, root):
    return R.rfm_summary(R.customer_segments(_t(spark, root, "orders")))


def rfm_segment_share(spark, root):
    return R.rfm_segment_share(R.customer_segments(_t(spark, root, "orders")))


# Cohorts ----------------------------------------------------------------------------

def cohort_assignment(spark, root):
    return C.cohort_assignment(_t(spark, root, "orders"))


def cohort_activity(spark, root):
    return C.cohort_activity(_t(spark, root, "orders"))


def cohort_sizes(spark, root):
    return C.cohort_sizes(C.cohort_assignment(_t(spark, root, "orders")))


def cohort_active_users(spark, root):
    return C.cohort_active_users(_t(spark, root, "orders"))


def cohort_retention(spark, root):
    return C.cohort_retention(_t(spark, root, "orders"))


def cohort_retention_matrix(spark, root):
    return C.cohort_matrix(C.cohort_retention(_t(spark, root, "orders")))


def cohort_revenue_retention(spark, root):
    return C.cohort_revenue_retention(_t(spark, root, "orders"))


def repeat_purchase_interval(spark, root):
    return C.repeat_purchase_intervals(_t(spark, root, "orders"))


# Sales --------------------------------------------------------------------------------


def _sales_inputs(spark, root):
    return (_t(spark, root, "order_items"), _t(spark, root, "products"),
            _t(spark, root, "reviews"))


def category_performance(spark, root):
    return P.category_performance(*_sales_inputs(spark, root), weighting="joined")


def category_performance_natural(spark, root):
    return P.category_performance(*_sales_inputs(spark, root), weighting="natural")


def top_products(spark, root):
    return P.top_products(*_sales_inputs(spark, root), weighting="joined")


def top_products_natural(spark, root):
    return P.top_products(*_sales_inputs(spark, root), weighting="natural")


def category_revenue_share(spark, root):
    return P.category_revenue_share(category_performance(spark, root))


def monthly_category_sales(spark, root):
    return P.monthly_category_sales(_t(spark, root, "orders"), _t(spark, root, "order_items"),
                                    _t(spark, root, "products"))


def monthly_category_profit(spark, root):
    costs = read_table(spark, f"{root.rstrip('/')}/web_product_costs.parquet", S.PRODUCT_COSTS,
                       "product_costs")
    return PR.monthly_category_profit(_t(spark, root, "orders"), _t(spark, root, "order_items"),
                                      _t(spark, root, "products"), costs)


def revenue_change_drivers(spark, root):
    return RV.revenue_change_drivers(_t(spark, root, "orders"), _t(spark, root, "order_items"),
                                     _t(spark, root, "products"))


def category_repeat_purchases(spark, root):
    return L.category_repeat_purchases(_t(spark, root, "orders"), _t(spark, root, "order_items"),
                                       _t(spark, root, "products"))


def bought_together(spark, root):
    return CA.bought_together(_t(spark, root, "order_items"))


def category_return_rate(spark, root):
    return P.category_return_rate(_t(spark, root, "order_items"), _t(spark, root, "products"),
                                  _t(spark, root, "orders"))


# Reviews ------------------------------------------------------------------------------

def _review_inputs(spark, root):
    return (_t(spark, root, "products"), _t(spark, root, "reviews"),
            _t(spark, root, "order_items"))


def product_review_stats(spark, root):
    return V.product_review_stats(*_review_inputs(spark, root), weighting="joined")


def product_review_stats_natural(spark, root):
    return V.product_review_stats(*_review_inputs(spark, root), weighting="natural")


def product_rating_bands(spark, root):
    return V.product_rating_bands(_t(spark, root, "products"), _t(spark, root, "reviews"))


def rating_band_sales(spark, root):
    return V.rating_band_sales(product_review_stats(spark, root))


def rating_band_sales_natural(spark, root):
    return V.rating_band_sales(product_review_stats_natural(spark, root))


def return_rate_by_band(spark, root):
    return V.return_rate_by_band(_t(spark, root, "reviews"), _t(spark, root, "orders"),
                                 weighting="joined")


def return_rate_by_band_natural(spark, root):
    return V.return_rate_by_band(_t(spark, root, "reviews"), _t(spark, root, "orders"),
                                 weighting="natural")


def return_review_words(spark, root):
    return CA.return_review_words(_t(spark, root, "reviews"), _t(spark, root, "orders"))


def review_impact(spark, root):
    return V.review_impact(rating_band_sales(spark, root), return_rate_by_band(spark, root))


# Data quality -------------------------------------------------------------------------

def dq_null_order_user(spark, root):
    return Q.dq_null_order_user(_t(spark, root, "orders"))


def dq_null_item_product(spark, root):
    return Q.dq_null_item_product(_t(spark, root, "order_items"))


def dq_duplicate_orders(spark, root):
    return Q.dq_duplicate_orders(_t(spark, root, "orders"))


def dq_duplicate_users(spark, root):
    return Q.dq_duplicate_users(_t(spark, root, "users"))


def dq_orphan_orders(spark, root):
    return Q.dq_orphan_orders(_t(spark, root, "orders"), _t(spark, root, "users"))


def dq_orphan_items(spark, root):
    return Q.dq_orphan_items(_t(spark, root, "order_items"), _t(spark, root, "orders"))


def dq_orphan_reviews(spark, root):
    return Q.dq_orphan_reviews(_t(spark, root, "reviews"), _t(spark, root, "orders"))


def dq_negative_item_total(spark, root):
    return Q.dq_negative_item_total(_t(spark, root, "order_items"))


def dq_rating_range(spark, root):
    return Q.dq_rating_range(_t(spark, root, "reviews"))


def data_quality_report(spark, root):
    return Q.quality_report(_t(spark, root, "users"), _t(spark, root, "orders"),
                            _t(spark, root, "order_items"), _t(spark, root, "reviews"))


def constraint_audit(spark, root):
    return Q.constraint_audit(read_shop_tables(spark, root).as_dict())


def quarantine_bad_rows(spark, root):
    """Writes clean and quarantined rows below a fresh folder of the shared directory."""
    return Q.quarantine_bad_rows(read_shop_tables(spark, root).as_dict(),
                                 run_dir(spark, "quarantine"))


def order_total_mismatch(spark, root):
    return Q.order_total_mismatch(_t(spark, root, "orders"), _t(spark, root, "order_items"))


# Ingest -------------------------------------------------------------------------------

def normalize_review_dates(spark, root):
    reviews = _t(spark, root, "reviews")
    return I.normalize_dates(reviews).select("review_id", "review_date")


def ingest_shop_tables(spark, root):
    """Stores the tables below the shared directory, in a folder fixed per source."""
    return I.ingest_tables(read_shop_tables(spark, root), I.store_dir(spark, root))


def load_and_check_shop_data(spark, root):
    """Stores the tables and their row counts (in the store's log of loads), then reports
    the nine checks on the stored copy."""
    store = I.store_dir(spark, root)
    I.ingest_tables(read_shop_tables(spark, root), store)
    t = I.read_stored(spark, store)
    return Q.quality_report(t.users, t.orders, t.order_items, t.reviews)


# Click stream -------------------------------------------------------------------------

def product_conversion_rates(spark, root):
    return K.product_conversion_rates(_t(spark, root, "events"))


def customer_journey_paths(spark, root):
    return J.customer_journey_paths(_t(spark, root, "events"))


def approx_daily_active_users(spark, root):
    return A.approx_daily_active_users(_t(spark, root, "events"))


def approx_order_value_quantiles(spark, root):
    return A.approx_order_value_quantiles(_t(spark, root, "orders"))


def approx_top_viewed_products(spark, root):
    return A.top_viewed_products(_t(spark, root, "events"))


# Customers and models -------------------------------------------------------------------

def customer_360(spark, root):
    orders = _t(spark, root, "orders")
    return CU.customer_360(_t(spark, root, "users"), orders, _t(spark, root, "reviews"),
                           _t(spark, root, "events"),
                           R.customer_segments(orders), C.cohort_assignment(orders))


def product_recommendations(spark, root):
    return RC.recommend_products(_t(spark, root, "orders"), _t(spark, root, "order_items"),
                                 _t(spark, root, "events"), _t(spark, root, "products"))


def win_back_campaign(spark, root):
    orders = _t(spark, root, "orders")
    return CA.win_back_campaign(R.customer_segments(orders), _t(spark, root, "users"), orders,
                                _t(spark, root, "order_items"), _t(spark, root, "products"))


def rfm_kmeans_segments(spark, root):
    return M.rfm_kmeans_segments(R.rfm_metrics(_t(spark, root, "orders")))


def return_risk_model(spark, root):
    return M.return_risk_model(_t(spark, root, "orders"), _t(spark, root, "reviews"),
                               _t(spark, root, "order_items"))
