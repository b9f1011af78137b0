"""Property checks against plain Python: exact rounding and global ranking."""

from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketstar.functions import rounded_ratio
from marketstar.operators.ranking import global_rank, tile_of_rank

big = st.integers(min_value=-(10**15), max_value=10**15)


def expected_ratio(n: int, d: int, places: int):
    """n / d to ``places`` decimals, ties away from zero, from an 80-digit quotient."""
    if d == 0:
        return None
    with localcontext() as ctx:
        ctx.prec = 80
        quotient = Decimal(n) / Decimal(d)
        return float(quotient.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(big, big), min_size=1, max_size=40), st.sampled_from([0, 2, 4]))
def test_rounded_ratio_matches_decimal_arithmetic(spark, pairs, places):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(rounded_ratio(F.col("n"), F.col("d"), places)).collect()]
    assert got == [expected_ratio(n, d, places) for n, d in pairs]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.text(alphabet="abc", min_size=1, max_size=3)),
                min_size=1, max_size=60, unique_by=lambda t: t[1]),
       st.integers(1, 6))
def test_global_rank_and_tiles_match_sorting(spark, rows, partitions):
    df = spark.createDataFrame(rows, "metric int, id string")
    ranked = global_rank(df, [F.col("metric").desc(), F.col("id")], rank_col="r", count_col="n",
                         partitions=partitions)
    got = {r.id: (r.r, r.tile) for r in ranked.select("id", "r", tile_of_rank("r", "n", 4).alias("tile")).collect()}
    ordered = sorted(rows, key=lambda t: (-t[0], t[1]))
    n = len(rows)
    q, rem = divmod(n, 4)
    expected = {}
    for i, (_, ident) in enumerate(ordered):
        tile = i // (q + 1) + 1 if i < rem * (q + 1) else rem + (i - rem * (q + 1)) // q + 1
        expected[ident] = (i + 1, tile)
    assert got == expected
