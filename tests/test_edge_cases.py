"""Edge cases of ranking ties and segment rules, on rows built here."""

from collections import Counter

from pyspark.sql import functions as F

from marketstar.operators import rfm


def test_segment_rules_over_all_score_triples(spark):
    scores = spark.range(64).select(
        (F.col("id") % 4 + 1).cast("int").alias("r_score"),
        (F.floor(F.col("id") / 4) % 4 + 1).cast("int").alias("f_score"),
        (F.floor(F.col("id") / 16) + 1).cast("int").alias("m_score"))
    counts = Counter(r.segment for r in rfm.rfm_segments(scores).collect())
    assert counts == {"Champions": 8, "Loyal / Active": 16, "New Customers": 8,
                      "Potential Loyalists": 12, "At Risk": 12, "Others": 8}
