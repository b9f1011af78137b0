"""Runnable reports and jobs over a folder of raw exports.

Every function here takes a Spark session and the folder holding the raw
Parquet tables (``raw_orders.parquet`` and so on), builds what it needs from
them and returns the result as a DataFrame. Jobs that write put their output
in a fresh folder under the session's checkpoint root.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.operators import (
    activity,
    baskets,
    categories,
    cleaning,
    customers,
    history,
    operations,
    pareto,
    persons,
    places,
    prediction,
    profile,
    quality,
    reconciliation,
    revenue,
    rfm,
    sellers,
    subtotals,
)
from marketstar.plans import jobs
from marketstar.runtime import checkpoint_root, scratch_folder
from marketstar.sources import upkeep
from marketstar.sources.raw import RAW_SCHEMAS, read_raw_table, read_raw_tables
from marketstar.sources.warehouse import busiest_id, lookup_order_lines, write_lines_for_lookup


def _star(spark: SparkSession, tables_dir: str) -> cleaning.Star:
    return cleaning.build_star(read_raw_tables(spark, tables_dir))


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.build_fact_orders(read_raw_table(spark, tables_dir, "raw_orders"),
                                      read_raw_table(spark, tables_dir, "raw_payments"))


def _items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.build_fact_order_items(read_raw_table(spark, tables_dir, "raw_order_items"))


def _products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.build_dim_products(read_raw_table(spark, tables_dir, "raw_products"),
                                       read_raw_table(spark, tables_dir, "category_translation"))


def _customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.build_dim_customers(read_raw_table(spark, tables_dir, "raw_customers"))


# Star tables and cleaning steps

def run_build_fact_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _orders(spark, tables_dir)


def run_build_fact_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _items(spark, tables_dir)


def run_build_dim_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _customers(spark, tables_dir)


def run_build_dim_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _products(spark, tables_dir)


def run_payments_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.payments_per_order(read_raw_table(spark, tables_dir, "raw_payments"))


def run_fact_orders_as_of(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Order facts as of ``as_of``; by default halfway through the export period, in whole seconds."""
    raw_orders = read_raw_table(spark, tables_dir, "raw_orders")
    if as_of is None:
        lo, hi = F.min("extracted_at"), F.max("extracted_at")
        half = F.timestamp_diff("SECOND", lo, hi) / 2
        as_of = raw_orders.agg(F.timestamp_add("SECOND", F.floor(half), lo)).scalar()
    return cleaning.fact_orders_as_of(raw_orders, read_raw_table(spark, tables_dir, "raw_payments"), as_of)


def run_table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.table_row_counts(_star(spark, tables_dir))


def run_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the star into a fresh folder, counting each table's rows as they are written."""
    return jobs.load_and_audit(spark, _star(spark, tables_dir), scratch_folder(spark, "star-audit"))


def run_raw_dedup_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.raw_dedup_summary(read_raw_tables(spark, tables_dir))


def run_timestamp_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.timestamp_parse_failures(read_raw_table(spark, tables_dir, "raw_orders"))


# Revenue

def run_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.monthly_revenue(_orders(spark, tables_dir))


def run_monthly_aov(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.monthly_aov(_orders(spark, tables_dir))


def run_monthly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.monthly_kpis(_orders(spark, tables_dir))


def run_executive_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.executive_totals(_orders(spark, tables_dir))


def run_revenue_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.revenue_by_state(_orders(spark, tables_dir), _customers(spark, tables_dir))


# Categories and freight

def run_category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return categories.category_revenue(_items(spark, tables_dir), _products(spark, tables_dir))


def run_top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return categories.top_categories(_items(spark, tables_dir), _products(spark, tables_dir))


def run_category_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return categories.category_share(_items(spark, tables_dir), _products(spark, tables_dir))


def run_monthly_freight(spark: SparkSession, tables_dir: str) -> DataFrame:
    return categories.monthly_freight(_orders(spark, tables_dir), _items(spark, tables_dir))


def run_freight_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return categories.freight_share(_items(spark, tables_dir))


# Delivery and status

def run_delivery_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return operations.delivery_summary(_orders(spark, tables_dir))


def run_approx_delivery_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return operations.approx_delivery_percentiles(_orders(spark, tables_dir))


def run_delivery_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return operations.delivery_by_state(_orders(spark, tables_dir), _customers(spark, tables_dir))


def run_order_status_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return operations.order_status_breakdown(_orders(spark, tables_dir))


# Customers

def run_repeat_purchase_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.repeat_purchase_rate(_orders(spark, tables_dir))


def run_top_customers_by_clv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.top_customers_by_clv(_orders(spark, tables_dir))


def run_clv_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.clv_distribution(_orders(spark, tables_dir))


def run_new_vs_repeat_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.new_vs_repeat_monthly(_orders(spark, tables_dir))


def run_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.cohort_retention(_orders(spark, tables_dir))


def run_approx_monthly_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.approx_monthly_active_customers(_orders(spark, tables_dir))


def run_approx_clv_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.approx_clv_deciles(_orders(spark, tables_dir))


def run_rfm_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.rfm_base(_orders(spark, tables_dir))


def run_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.rfm_scores(_orders(spark, tables_dir))


def run_rfm_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.rfm_segments(rfm.rfm_scores(_orders(spark, tables_dir)))


def run_rfm_segment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.rfm_segment_summary(rfm.rfm_segments(rfm.rfm_scores_exact(_orders(spark, tables_dir))))


def run_customer_pareto(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pareto.customer_pareto(_orders(spark, tables_dir))


def run_pareto_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pareto.pareto_concentration(_orders(spark, tables_dir))


# Data quality

def run_duplicate_order_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_order_ids(read_raw_table(spark, tables_dir, "raw_orders"))


def run_duplicate_customer_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_customer_ids(_customers(spark, tables_dir))


def run_duplicate_product_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_product_ids(_products(spark, tables_dir))


def run_missing_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.missing_customers(_orders(spark, tables_dir), _customers(spark, tables_dir))


def run_missing_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.missing_products(_items(spark, tables_dir), _products(spark, tables_dir))


def run_missing_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.missing_orders(_items(spark, tables_dir), _orders(spark, tables_dir))


def run_null_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_payments(_orders(spark, tables_dir))


def run_negative_delivery_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.negative_delivery_days(_orders(spark, tables_dir))


def run_check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_constraints(_star(spark, tables_dir))


def run_constraint_violation_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.constraint_violation_rows(_star(spark, tables_dir))


def run_quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = jobs.materialize(_star(spark, tables_dir))
    return quality.quality_checks(read_raw_table(spark, tables_dir, "raw_orders"), star)


# Whole jobs

def run_analysis_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean once, then write the whole batch of reports."""
    star = jobs.materialize(_star(spark, tables_dir))
    return jobs.run_analysis_reports(spark, star, scratch_folder(spark, "reports"))


def run_register_report_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return jobs.register_report_views(spark, _orders(spark, tables_dir).checkpoint())


def run_seller_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sellers.seller_revenue(_items(spark, tables_dir))


def run_delivery_vs_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return operations.delivery_vs_estimate(
        read_raw_table(spark, tables_dir, "raw_orders"),
        cleaning.build_dim_customers(read_raw_table(spark, tables_dir, "raw_customers")))


def run_clean_raw_to_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.clean_raw_to_star(spark, read_raw_tables(spark, tables_dir), scratch_folder(spark, "star"))


def run_export_star_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.export_star_csv(spark, _star(spark, tables_dir), scratch_folder(spark, "star-csv"))


def run_write_star_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.write_layout(spark, _star(spark, tables_dir), scratch_folder(spark, "star-layout"))


def run_lookup_order_lines(
    spark: SparkSession, tables_dir: str, product_ids: Sequence[str] | None = None, seller_ids: Sequence[str] | None = None
) -> DataFrame:
    """Store the order lines for lookup, then fetch those of the given ids (by default the busiest product and seller)."""
    folder = scratch_folder(spark, "order-lines")
    write_lines_for_lookup(_items(spark, tables_dir), folder)
    if product_ids is None and seller_ids is None:
        product_ids, seller_ids = (busiest_id(spark.read.parquet(f"{folder}/by_{key}"), key) for key in ("product_id", "seller_id"))
    return lookup_order_lines(spark, folder, product_ids or (), seller_ids or ())


def run_refresh_star_tables(spark: SparkSession, tables_dir: str, database: str = "marketstar_warehouse") -> DataFrame:
    """Clean into a fresh star folder, then refresh the warehouse tables from it."""
    star_folder = scratch_folder(spark, "star")
    jobs.clean_raw_to_star(spark, read_raw_tables(spark, tables_dir), star_folder).collect()
    return jobs.refresh_star_tables(spark, star_folder, database, scratch_folder(spark, "warehouse"))


def run_predict_customer_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prediction.predict_customer_lifetime_value(_orders(spark, tables_dir))


# Order history, baskets, payments and persons

def run_order_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.order_status_history(read_raw_table(spark, tables_dir, "raw_orders"))


def run_products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.products_bought_together(_items(spark, tables_dir))


def run_reconcile_order_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines are dealt by order once, which serves the de-duplication, the sums and the join."""
    items = read_raw_table(spark, tables_dir, "raw_order_items").repartition("order_id")
    payments = cleaning.payments_per_order(read_raw_table(spark, tables_dir, "raw_payments"))
    return reconciliation.reconcile_order_payments(cleaning.build_fact_order_items(items), payments)


def run_build_person_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return persons.build_person_profiles(read_raw_table(spark, tables_dir, "raw_customers"), _orders(spark, tables_dir))


def run_revenue_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = _star(spark, tables_dir)
    return subtotals.revenue_subtotals(star.fact_orders, star.fact_order_items, star.dim_customers, star.dim_products)


def run_load_star_with_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.load_star_with_quarantine(spark, _star(spark, tables_dir), scratch_folder(spark, "star-quarantine"))


def run_rolling_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.rolling_active_customers(_orders(spark, tables_dir))


def run_approx_best_sellers_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.best_sellers_monthly(_orders(spark, tables_dir), _items(spark, tables_dir))


# Profiles, places and upkeep of what is stored

def run_profile_raw_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the declared columns of the six raw tables."""
    return profile.profile_tables(
        {name: read_raw_table(spark, tables_dir, name).select(*schema.names) for name, schema in RAW_SCHEMAS.items()})


def run_merge_place_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return places.merge_place_spellings(read_raw_table(spark, tables_dir, "raw_customers"))


def run_erase_persons(spark: SparkSession, tables_dir: str, person_ids: Sequence[str] | None = None) -> DataFrame:
    """Store customers and orders, then erase the given persons (by default those with four accounts or more)."""
    folder, raw_customers = scratch_folder(spark, "star-erasure"), read_raw_table(spark, tables_dir, "raw_customers")
    _customers(spark, tables_dir).write.parquet(f"{folder}/dim_customers")
    _orders(spark, tables_dir).write.parquet(f"{folder}/fact_orders")
    if person_ids is None:
        erased = upkeep.persons_with_accounts(raw_customers)
    else:
        erased = spark.createDataFrame([(person,) for person in person_ids], "customer_unique_id string")
    return upkeep.erase_persons(spark, folder, raw_customers, erased)


def run_refresh_changed_months(spark: SparkSession, tables_dir: str, since: str = "2024-01-01 00:00:00") -> DataFrame:
    """Store the monthly revenue as it was at ``since``, then bring it up to date with all exports."""
    folder = scratch_folder(spark, "monthly-revenue")
    upkeep.refresh_monthly_report(spark, folder, revenue.monthly_revenue(run_fact_orders_as_of(spark, tables_dir, since)))
    return upkeep.refresh_monthly_report(spark, folder, revenue.monthly_revenue(_orders(spark, tables_dir)))
