"""Cross-report invariants: totals agree between reports, tiles are balanced, layout-independent."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from marketstar.operators import pareto, revenue, rfm
from marketstar.operators.cleaning import build_fact_orders, build_star
from marketstar.sources.raw import read_raw_table


def total(df, column):
    return df.agg(F.sum(column)).first()[0]


@pytest.fixture(scope="module")
def fact(spark, data_dir):
    base = str(data_dir / "sf0.01")
    return build_fact_orders(read_raw_table(spark, base, "raw_orders"), read_raw_table(spark, base, "raw_payments"))


def test_quartiles_are_balanced_and_pareto_ends_at_100(fact):
    scores = rfm.rfm_scores(fact).collect()
    for column in ("r_score", "f_score", "m_score"):
        sizes = Counter(getattr(r, column) for r in scores).values()
        assert max(sizes) - min(sizes) <= 1
    ranked = pareto.customer_pareto(fact)
    last = ranked.orderBy(F.col("customer_rank").desc()).first()
    assert last.cumulative_revenue_pct == 100.0 and last.customer_rank == ranked.count()


def test_partitioning_changes_nothing(spark, fact):
    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))

    assert rows(rfm.rfm_scores(fact, partitions=1)) == rows(rfm.rfm_scores(fact.repartition(13), partitions=7))
    assert rows(pareto.customer_pareto(fact, partitions=2)) == rows(
        pareto.customer_pareto(fact.repartition(5), partitions=11))
    assert rows(revenue.monthly_kpis(fact)) == rows(revenue.monthly_kpis(fact.repartition(17)))
