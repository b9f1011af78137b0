import random

import pytest
from pyspark.sql import functions as F

from marketstar.llm.languages import fit_trigrams, identify_languages, page_parts

#: Syllables of three invented languages.
SYLLABLES = {"aa": ["ka", "to", "mi", "ra", "lo"], "bb": ["sch", "ung", "eit", "der", "ver"], "cc": ["eau", "oix", "ent", "que", "iè"]}


def _text(rng, language, words):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(_text(rng, language, 30), language) for language in SYLLABLES for _ in range(60)]
    return fit_trigrams(spark.createDataFrame([*rows, (None, "aa"), ("x", None)], "text string, language string"))


def _identified(spark, model, rows):
    table = spark.createDataFrame(rows, "id long, text string, declared string, host string")
    found = identify_languages(table, model, F.col("id"), F.col("text"), F.col("declared"), F.col("host"))
    return {r["key"]: r for r in found.collect()}


def test_accuracy_on_held_out_texts(spark, model):
    rng = random.Random(2)
    truth = [rng.choice(list(SYLLABLES)) for _ in range(300)]
    found = _identified(spark, model, [(i, _text(rng, l, rng.randint(2, 40)), None, None) for i, l in enumerate(truth)])
    assert sum(found[i]["language"] == l for i, l in enumerate(truth)) >= 294
    assert all(r["accepted"] for r in found.values())


def test_a_rare_language_is_known_among_many_texts_of_another(spark):
    rng = random.Random(5)
    rows = [(_text(rng, "aa", 20), "aa") for _ in range(3000)] + [(_text(rng, "bb", 20), "bb") for _ in range(4)]
    model = fit_trigrams(spark.createDataFrame(rows, "text string, language string"), sample_texts=30)
    assert model.languages == ["aa", "bb"]
    assert _identified(spark, model, [(0, _text(rng, "bb", 30), None, None)])[0]["language"] == "bb"


def test_markup_and_host_decide_where_the_text_does_not(spark, model):
    rng = random.Random(3)
    rows = [(i, _text(rng, l, 20), l, f"{l}.site.{l}") for i, l in enumerate(["aa", "bb", "cc"] * 60)]
    rows += [(1000, "x", "bb", None), (1001, "x", None, "cc.site.cc"), (1002, "x", None, "new.site.aa"), (1003, rows[0][1], "bb", "x.site.bb")]
    found = _identified(spark, model, rows)
    assert [found[i]["language"] for i in range(1000, 1004)] == ["bb", "cc", "aa", "aa"]


def test_odd_texts(spark, model):
    rows = [(0, None, "aa", None), (1, "", None, ""), (2, "12 34 !?", "aa", "a.b"), (3, "日本語のテキストです。これは長い文章です。" * 5, None, None),
            (4, "ka", None, None), (5, "kato mira " * 50000, "zz", "host")]
    found = _identified(spark, model, rows)
    assert [found[i]["accepted"] for i in range(6)] == [False, False, False, False, True, True]
    assert found[0]["language"] == "und" and found[5]["language"] == "aa"
    assert _identified(spark, model, []) == {}


def test_parts_of_a_page(spark):
    page = '<!DOCTYPE html><html class="x" lang="de-AT"><script>var x="<p>no</p>"</script><p>Guten&nbsp;Tag, Ren&eacute; &#8211; &lt;b&gt;</p><!-- no --></html>'
    rows = page_parts(spark.createDataFrame([(1, "https://user@www.Example.org:80/a?b", page), (2, None, None)],
                                            "page_id long, url string, html string")).orderBy("page_id").collect()
    assert (rows[0]["declared"], rows[0]["host"], rows[0]["text"].split()) == ("de", "www.Example.org", ["Guten", "Tag,", "René", "–", "<b>"])
    assert rows[1]["declared"] is rows[1]["host"] is rows[1]["text"] is None
