import random

import pytest

from marketstar.llm.line_chunks import remove_repeated_chunks


def _lines(seed, count, words):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefg", k=4)) + " " + " ".join(rng.choices(["of", "the", "sea", "ship"], k=words - 1)) for _ in range(count)]


def test_shared_passages_stay_once_and_other_lines_stay(documents):
    paragraph = _lines(1, 1, 60)[0]
    passage = _lines(2, 30, 9)
    own = [_lines(10 + i, 6, 8) for i in range(12)]
    texts = ["\n".join([*mine[:i % 4], paragraph, *mine[i % 4 :], *passage, *mine[:1]]) for i, mine in enumerate(own)]
    found = {r["doc_id"]: r for r in remove_repeated_chunks(documents(texts).repartition(5)).collect()}
    assert found[0]["text"] == texts[0] and found[0]["removed_lines"] == 0
    for i in range(1, 12):
        left = found[i]["text"].split("\n")
        assert paragraph not in left
        assert set(own[i]) <= set(left)
        assert len(left) <= 7 + 12  # the passage's ends may be cut with lines beside them
        assert found[i]["removed_lines"] == len(texts[i].split("\n")) - len(left)


@pytest.mark.parametrize(("count", "words"), [(6, 10), (10, 6), (10, 10), (30, 2)])
def test_passages_of_short_lines_go_from_first_line_to_last(documents, count, words):
    passages = [_lines(100 + i, count, words) for i in range(20)]
    own = [_lines(200 + i, 2, 8) for i in range(40)]
    texts = ["\n".join([own[i][0], *passages[i % 20], own[i][1]]) for i in range(40)]
    found = {r["doc_id"]: r["text"] for r in remove_repeated_chunks(documents(texts)).collect()}
    assert found == {i: texts[i] if i < 20 else "\n".join(own[i]) for i in range(40)}


def test_a_passage_that_overlaps_itself_stays_once(documents):
    line = _lines(5, 1, 12)[0]
    assert remove_repeated_chunks(documents(["\n".join([line] * 9)])).first()["text"] == f"{line}\n{line}"


def test_short_repeated_lines_and_odd_rows_stay(documents, spark):
    texts = ["Yes.\nNo.", "Yes.\nNo.", "", None, "\n\n\n", " ".join(["x"] * 100000), "a\r\nb"]
    docs = documents(texts).withColumnRenamed("n_chars", "removed_lines")
    found = remove_repeated_chunks(docs)
    assert set(found.columns) == set(docs.columns)
    rows = {r["doc_id"]: r for r in found.collect()}
    assert [rows[i]["text"] for i in range(len(texts))] == texts
    assert all(r["removed_lines"] == 0 and r["source"] == "one" for r in rows.values())
    long = _lines(3, 1, 30)[0]
    repeated = spark.createDataFrame([(None, long), (None, long), (1, long), (1, long), (2, long)], "doc_id long, text string")
    left = [(r["doc_id"], r["text"]) for r in remove_repeated_chunks(repeated).collect()]
    assert sorted(left, key=str) == sorted([(None, long), (None, long), (1, long), (1, long), (2, "")], key=str)
    assert remove_repeated_chunks(documents([])).count() == 0


def test_a_repeated_paragraph_in_one_document_goes_too(documents):
    long = _lines(4, 1, 30)[0]
    assert remove_repeated_chunks(documents([f"{long}\nmiddle\n{long}"])).first()["text"] == f"{long}\nmiddle"


def _repeats(texts, min_words):
    """Lines, as (text, line), of runs with so many words that an earlier place holds as well."""
    runs = {}
    for i, text in enumerate(texts):
        lines = text.split("\n")
        for first in range(len(lines)):
            for end in range(first + 1, len(lines) + 1):
                if sum(len(line.split()) for line in lines[first:end]) >= min_words:
                    runs.setdefault(tuple(lines[first:end]), []).append((i, first))
    return {(i, line) for run, places in runs.items() for i, first in places[1:] for line in range(first, first + len(run))}


@pytest.mark.parametrize("widest", [3, 12, 30])
def test_removed_lines_lie_between_the_repeats_of_40_and_of_20_words(documents, widest):
    rng = random.Random(widest)
    lines = [f"{i} " + "w " * rng.randint(0, widest - 1) for i in range(150)]
    texts = []
    for _ in range(60):
        parts = []
        for _ in range(rng.randint(1, 4)):
            start = rng.randrange(len(lines))
            parts += lines[start : start + rng.randint(1, 25)]
        texts.append("\n".join(f"{line}#{len(texts)}" if rng.random() < 0.05 else line for line in parts))
    found = {r["doc_id"]: r["text"].split("\n") for r in remove_repeated_chunks(documents(texts)).collect()}
    must, may = _repeats(texts, 40), _repeats(texts, 20)
    assert must
    for i, text in enumerate(texts):
        before, left = text.split("\n"), iter(found[i])
        assert all(line in left for j, line in enumerate(before) if (i, j) not in may)  # in order
        assert len(found[i]) <= max(1, sum((i, j) not in must for j in range(len(before))))
