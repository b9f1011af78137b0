import random

import corpus_pipeline


def _prose(rng, words):
    return " ".join("".join(rng.choices(["ka", "to", "mi", "ra", "lo"], k=rng.randint(1, 5))) for _ in range(words))


def test_stages_keep_clean_documents_and_drop_the_rest(spark, documents, scratch):
    rng = random.Random(4)
    clean = [(_prose(rng, 60), f"s{i % 3}") for i in range(60)]
    near = [(clean[i][0].rsplit(" ", 1)[0] + " other", "s0") for i in range(5)]
    passage = _prose(rng, 50)
    shared = [(f"{_prose(rng, 30)}\n{passage}", "s1") for _ in range(4)]
    docs = documents([*clean, *near, *shared, (clean[9][0], "s2"), ("", "s1"), (None, None), ("?! 12", "s2")])
    columns, kept = docs.columns, []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, "").write.parquet(str(scratch / str(i)))
        docs = spark.read.parquet(str(scratch / str(i)))
        kept.append({r["doc_id"]: r.asDict() for r in docs.collect()})
        if i < 4:
            assert docs.columns == columns
    languages, lines, groups, mixed, encoded = kept
    assert set(languages) == set(range(70))  # blank documents and one of signs alone are gone
    assert set(lines) == set(range(69))  # a whole copy too
    assert sum(passage in r["text"] for r in lines.values()) == 1
    assert set(groups) == set(range(60)) | set(range(65, 69))
    assert set(mixed) == set(encoded) <= set(groups)
    assert all(r["ids"] and r["decoded"] for r in encoded.values())


def test_no_documents(spark, documents, scratch):
    docs = documents([])
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, "").write.parquet(str(scratch / str(i)))
        docs = spark.read.parquet(str(scratch / str(i)))
    assert docs.count() == 0
