"""Sinks and whole jobs: round trips, reruns, refusals, layout and views."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fixture_tables import fixture_raw
from marketstar.operators.cleaning import Star, build_star
from marketstar.plans import jobs
from marketstar.sources.raw import RAW_SCHEMAS, read_raw_csv


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def star(spark):
    return build_star(fixture_raw(spark))


def test_raw_csv_reader_binds_by_name_and_nulls_tokens(spark, scratch):
    path = scratch / "customers.csv"
    # Made-up export with reordered columns, an extra column and missing-value tokens.
    path.write_text('customer_state,customer_city,extra,customer_zip_code_prefix,customer_unique_id,customer_id\n'
                    'PE,"recife, old",1,1000.0,u1,c1\nNA,,2,NULL,u2,c2\n')
    df = read_raw_csv(spark, str(path), "raw_customers")
    assert df.columns[:5] == RAW_SCHEMAS["raw_customers"].fieldNames()
    assert [tuple(r)[:5] for r in df.orderBy("customer_id").collect()] == [
        ("c1", "u1", 1000, "recife, old", "PE"), ("c2", "u2", None, None, None)]


def test_refresh_loads_valid_star_and_refuses_invalid(spark, scratch):
    raw = fixture_raw(spark)
    good = str(scratch / "good")
    jobs.clean_raw_to_star(spark, raw, good).collect()
    loaded = {r.table_name: (r.status, r.rows_loaded) for r in jobs.refresh_star_tables(spark, good, "wh_test").collect()}
    assert loaded == {"dim_customers": ("loaded", 10), "dim_products": ("loaded", 4),
                      "fact_orders": ("loaded", 12), "fact_order_items": ("loaded", 8)}
    again = {r.table_name: r.rows_loaded for r in jobs.refresh_star_tables(spark, good, "wh_test").collect()}
    assert again == {k: v[1] for k, v in loaded.items()}

    bad_customers = raw.customers.unionByName(
        spark.createDataFrame([("c2", "u-other", 1, "other city", "SP")], RAW_SCHEMAS["raw_customers"]))
    bad = str(scratch / "bad")
    jobs.clean_raw_to_star(spark, raw.__class__(**{**raw.__dict__, "customers": bad_customers}), bad).collect()
    refused = {r.table_name: (r.status, r.rows_loaded) for r in jobs.refresh_star_tables(spark, bad, "wh_test").collect()}
    assert set(refused.values()) == {("refused", 0)}
    assert spark.table("wh_test.dim_customers").count() == 10

    with pytest.raises(Exception):
        jobs.refresh_star_tables(spark, str(scratch / "missing"), "wh_test")
    assert spark.table("wh_test.fact_orders").count() == 12


def test_layout_partitions_orders_by_month(spark, star, scratch):
    out = str(scratch / "layout")
    counts = {r.order_month: r.rows for r in jobs.write_layout(spark, star, out).collect()}
    assert counts == {"2021-01": 3, "2021-02": 3, "2021-03": 5, None: 1}
    orders = spark.read.parquet(f"{out}/fact_orders")
    pruned = orders.where(F.col("order_month") == "2021-02")
    pruned.createOrReplaceTempView("february_orders")
    plan = spark.sql("EXPLAIN FORMATTED SELECT * FROM february_orders").first()[0]
    assert "PartitionFilters: [isnotnull(order_month" in plan and "(order_month#" in plan
    assert pruned.count() == 3
    assert multiset(spark.read.parquet(f"{out}/fact_order_items")) == multiset(star.fact_order_items)


def test_views_answer_sql(spark, star):
    counts = dict(jobs.register_report_views(spark, star.fact_orders).collect())
    assert counts == {"rfm_segments_summary": 5, "vw_monthly_kpis": 4, "vw_customer_pareto": 8}
    top = spark.sql("SELECT customer_id FROM vw_customer_pareto WHERE customer_rank = 1").first()[0]
    assert top == "c1"


def test_analysis_batch_writes_every_report(spark, star, scratch):
    counts = dict(jobs.run_analysis_reports(spark, star, str(scratch)).collect())
    for name, report in jobs.analysis_reports(star).items():
        written = spark.read.parquet(f"{scratch}/{name}")
        assert multiset(written) == multiset(report)
        assert counts[name] == written.count()
    assert len(counts) == 17
    assert counts["monthly_revenue"] == 4 and counts["rfm_base"] == 8 and counts["table_row_counts"] == 4


def test_csv_exports_clean_like_parquet(spark, scratch):
    from marketstar.sources.raw import read_raw_csv_tables

    raw = fixture_raw(spark)
    paths = {}
    for name, df in raw.__dict__.items():
        table = {"orders": "raw_orders", "order_items": "raw_order_items", "payments": "raw_payments",
                 "customers": "raw_customers", "products": "raw_products",
                 "category_translation": "category_translation"}[name]
        path = str(scratch / f"{table}.csv")
        df.write.mode("overwrite").option("header", True).option("escape", '"').csv(path)
        paths[table] = path
    from_csv = build_star(read_raw_csv_tables(spark, paths))
    for name, df in build_star(raw).tables().items():
        assert multiset(from_csv.tables()[name]) == multiset(df), name


def test_load_audit_counts_rows_as_written(spark, star, scratch):
    audit = {r.table_name: (r.rows, r.columns) for r in jobs.load_and_audit(spark, star, str(scratch / "a")).collect()}
    assert audit == {"dim_customers": (10, 3), "dim_products": (4, 6), "fact_orders": (12, 7),
                     "fact_order_items": (8, 5)}


def test_raw_csv_never_breaks_a_row_silently(spark, scratch):
    header = ",".join(RAW_SCHEMAS["raw_customers"].fieldNames())
    (scratch / "customers.csv").write_text(f'{header}\nc1,u1,1234,"two\nlines",SP\n')
    row = read_raw_csv(spark, str(scratch / "customers.csv"), "raw_customers", multi_line=True).collect()
    assert [r["customer_city"] for r in row] == ["two\nlines"]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_raw_csv(spark, str(scratch / "customers.csv"), "raw_customers").collect()
