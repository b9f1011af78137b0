import hashlib
import random

import numpy as np
import pyarrow as pa

from marketstar.llm.fingerprints import compare_edited, fingerprint_texts, likeness, text_fingerprints


def _prose(seed, words=400):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(words))


def test_equal_texts_have_equal_fingerprints_beside_any_others(documents):
    texts = ["abc" * 100, _prose(1), "abc" * 100, "", None, "x", _prose(1), "x", "aaaa" * 50, _prose(2)]
    found = {r["doc_id"]: r["fingerprint"] for r in fingerprint_texts(documents(texts)).collect()}
    same = [(0, 2), (1, 6), (3, 4), (5, 7)]
    assert all(found[a] == found[b] for a, b in same)
    assert len(set(found.values())) == 6


def test_a_shared_passage_counts_wherever_it_stands():
    passage = _prose(3)
    texts = pa.array([passage, "Shifted by this. " + passage, passage[200:], _prose(4), passage[: len(passage) // 2] + _prose(5, 200)])
    prints = text_fingerprints(texts)
    near = likeness(np.repeat(prints[:1], 5, 0), prints)
    assert near[1] > 0.8 and near[2] > 0.75 and near[3] < 0.1 and 0.15 < near[4] < 0.55


def test_each_text_is_compared_with_the_next_document(documents):
    texts = [_prose(i, 30 + 40 * (i % 4)) for i in range(40)] + ["", None, "ab", "äöü" * 9]
    for partitions in (1, 5):
        found = {r["doc_id"]: r for r in compare_edited(documents(texts, 7).repartition(6), partitions).collect()}
        assert len(found) == len(texts)
        prints = text_fingerprints(pa.array(texts))
        for i, text in enumerate(texts):
            text, after = text or "", texts[i - 1] or ""
            edited = text[: len(text) - len(text) // 3] + after[: len(text) // 3]
            row = found[i + 7]
            assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
            assert row["n_chars"] == len(text)
            assert row["near_next"] == likeness(prints[i : i + 1], prints[i - 1 :][:1])[0]


def test_one_document_no_document_and_null_ids(documents, spark):
    assert compare_edited(documents([]), 4).count() == 0
    alone = compare_edited(documents(["abcdef"]), 4).first()
    assert alone["edited_sha256"] == hashlib.sha256(b"abcdab").hexdigest() and alone["near_next"] == 1
    repeated = spark.createDataFrame([(None, "a b c"), (1, "x"), (1, "x"), (None, "d e f")], "doc_id long, text string")
    assert compare_edited(repeated, 3).count() == 4
