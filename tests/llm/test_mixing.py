import re

import pytest

from marketstar.llm.mixing import mix_sources, mixed_shares


def _expected_targets(sizes):
    """Targets worked out source by source."""
    total, open_, targets = 1.5 * sum(sizes.values()), dict(zip(sizes, [3, 1, 2] * len(sizes))), {}
    while open_:
        each = (total - sum(targets.values())) / sum(open_.values())
        full = [s for s, w in open_.items() if w * each > 2 * sizes[s]]
        if not full:
            return targets | {s: w * each for s, w in open_.items()}
        targets |= {s: 2 * sizes[s] for s in full}
        open_ = {s: w for s, w in open_.items() if s not in full}
    return targets


@pytest.fixture(scope="module")
def texts():
    made = [(("word " * (1 + i * 7 % 40)).strip(), f"s{i % 5}" if i % 3 else "hot") for i in range(900)]
    return [*made, ("", "empty"), (None, "hot"), ("a b\x1cc\td", None), ("x y", None), *made[:20]]


def test_sources_meet_their_targets(documents, texts):
    rows = mixed_shares(documents(texts)).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    sizes = {}
    for text, source in texts:
        sizes[source] = sizes.get(source, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    targets = _expected_targets({s: sizes[s] for s in sorted(sizes, key=lambda s: (s is None, s))})
    taken = dict.fromkeys(sizes, 0)
    for row in rows:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        taken[row["source"]] += row["taken"]
    for source in sizes:
        assert abs(taken[source] - targets[source]) <= 40


def test_reruns_agree_and_rows_repeat_as_taken(documents, texts):
    docs = documents(texts).withColumnRenamed("n_chars", "copies")
    first = {r["doc_id"]: r["copies"] for r in mixed_shares(docs).collect()}
    again = {r["doc_id"]: r["copies"] for r in mixed_shares(docs.repartition(9)).collect()}
    assert first == again
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    counts = {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert counts == {i: n for i, n in first.items() if n}


def test_preferred_documents_are_drawn_more_often(documents):
    from pyspark.sql import functions as F

    docs = documents([("one two three", s) for s in "ab" for _ in range(600)])
    liked = mixed_shares(docs, weights=(1, 1), total_share=0.5, preference=F.when(F.col("doc_id") % 2 == 0, 9.0))
    taken = {r["even"]: r["n"] for r in liked.groupBy((F.col("doc_id") % 2 == 0).alias("even")).agg(F.sum("copies").alias("n")).collect()}
    assert taken[True] > 2 * taken[False] and taken[True] + taken[False] == 600


def test_empty_tables(documents):
    assert mixed_shares(documents([])).count() == 0
    assert [r["taken"] for r in mixed_shares(documents(["", None])).collect()] == [0, 0]
