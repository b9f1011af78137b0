import random

import pytest

from marketstar.llm.components import connected_components
from marketstar.llm.near_duplicates import near_duplicate_groups


def _words(rng, count):
    return ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(count)]


def _shingles(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def _brute_force(texts):
    """Groups by plain Jaccard similarity of all pairs; shingles that are rare weigh alike."""
    sets, group = [_shingles(t) for t in texts], list(range(len(texts)))
    for i, one in enumerate(sets):
        for j in range(i):
            if len(one & sets[j]) / len(one | sets[j]) >= 0.8 and group[i] != group[j]:
                least, most = sorted((group[i], group[j]))
                group = [least if g == most else g for g in group]
    return group


def test_groups_equal_brute_force(documents):
    rng = random.Random(8)
    texts = [" ".join(_words(rng, rng.randint(3, 300))) for _ in range(250)]
    for i in range(60):  # lightly edited copies are near, heavily edited ones are not
        words = texts[i].split()
        for _ in range(max(1, len(words) // (80 if i % 2 else 8))):
            words[rng.randrange(len(words))] = _words(rng, 1)[0]
        texts.append(" ".join(words))
    texts += [texts[3], texts[3].upper(), texts[3].replace(" ", "\n ")]
    found = {r["doc_id"]: r["group_id"] for r in near_duplicate_groups(documents(texts)).collect()}
    expected = _brute_force(texts)
    differ = [i for i in range(len(texts)) if found[i] != expected[i]]
    assert len(differ) <= 2, differ  # a similarity within a hair of the threshold may fall on either side
    assert found[310] == found[311] == found[312] == 3


def test_a_large_group_of_near_copies_is_one_group(documents, monkeypatch):
    from marketstar.llm import near_duplicates

    monkeypatch.setattr(near_duplicates, "PIECE", 60)
    rng = random.Random(9)
    base = _words(rng, 240)
    texts = [" ".join(_words(rng, 120)) for _ in range(300)]
    for _ in range(400):
        copy = list(base)
        for _ in range(2):
            copy[rng.randrange(len(copy))] = _words(rng, 1)[0]
        texts.append(" ".join(copy))
    found = {r["doc_id"]: r["group_id"] for r in near_duplicate_groups(documents(texts)).collect()}
    assert [found[i] for i in range(300)] == list(range(300))
    assert {found[i] for i in range(300, 700)} == {300}


def test_near_copies_meet_beside_an_earlier_document_that_is_less_alike(documents):
    rng, texts = random.Random(10), []
    for _ in range(80):
        first = _words(rng, 200)
        copy = list(first)
        for place in range(20, 200, 40):  # a similarity of about 0.78
            copy[place] = "edited" + _words(rng, 1)[0]
        texts += [" ".join(first), " ".join(copy), " ".join([*copy[:-1], "end"])]
    found = {r["doc_id"]: r["group_id"] for r in near_duplicate_groups(documents(texts)).collect()}
    assert found == {i: i - (i % 3 == 2) for i in range(len(texts))}


@pytest.mark.parametrize("piece", [4000, 2])
def test_documents_that_follow_a_leader_that_is_not_near_are_compared(documents, monkeypatch, piece):
    from marketstar.llm import near_duplicates

    monkeypatch.setattr(near_duplicates, "PIECE", piece)
    rng, texts = random.Random(11), []
    for _ in range(250):
        first = _words(rng, 200)
        one, other = list(first), list(first)
        for place in range(20, 200, 40):  # both are about 0.77 similar to the first, and 0.85 to each other
            one[place] = other[place] = "edited" + _words(rng, 1)[0]
        for place in (20, 60, 100):
            other[place] = "again" + _words(rng, 1)[0]
        texts += [" ".join(first), " ".join([*one[:-1], "end"]), " ".join([*other[:-1], "close"])]
    found = {r["doc_id"]: r["group_id"] for r in near_duplicate_groups(documents(texts)).collect()}
    assert found == {i: i - (i % 3 == 2) for i in range(len(texts))}


@pytest.mark.parametrize("piece", [4000, 40])
def test_a_family_of_less_similar_documents_hands_on_few_links(documents, monkeypatch, piece):
    from marketstar.llm import near_duplicates

    monkeypatch.setattr(near_duplicates, "PIECE", piece)
    written, components = [], near_duplicates.connected_components
    monkeypatch.setattr(near_duplicates, "connected_components", lambda links: written.append(links.count()) or components(links))
    rng = random.Random(12)
    base, texts = _words(rng, 200), []
    for _ in range(300):  # any two are about 0.7 similar
        copy = list(base)
        for place in rng.sample(range(5, 195), 4):
            copy[place] = "edited" + _words(rng, 1)[0]
        texts.append(" ".join(copy))
    found = {r["doc_id"]: r["group_id"] for r in near_duplicate_groups(documents(texts)).collect()}
    expected = _brute_force(texts)
    assert sum(found[i] != expected[i] for i in range(len(texts))) <= 3
    assert max(written) <= near_duplicates.BANDS * len(texts)


def test_odd_rows(documents, spark):
    texts = ["", None, " \n", "one", "one", "One two", "x " * 50000, "x " * 50001]
    found = near_duplicate_groups(documents(texts).withColumnRenamed("n_chars", "group_id")).collect()
    assert {r["doc_id"]: r["group_id"] for r in found} == {0: 0, 1: 1, 2: 2, 3: 3, 4: 3, 5: 5, 6: 6, 7: 6}
    assert near_duplicate_groups(documents([])).count() == 0
    rows = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (2, "a b c d e f")], "doc_id long, text string")
    assert sorted(near_duplicate_groups(rows).collect(), key=str) == sorted([(None, None), (4, 2), (4, 2), (2, 2)], key=str)


@pytest.mark.parametrize("links", [[], [(1, 2)], [(i, i + 1) for i in range(40)] + [(50, 60), (60, 55)], [(7, i) for i in range(8, 90)]])
def test_components(spark, links):
    expected = {}
    for a, b in links * 50:
        least = min(a, b, expected.get(a, a), expected.get(b, b))
        expected[a] = expected[b] = least
    assert dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect()) == expected
