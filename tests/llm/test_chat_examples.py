import hashlib
import random

from marketstar.llm.chat_examples import chat_examples, read_examples
from marketstar.llm.queries import formatted_conversations

SCHEMA = "conv_id long, turn long, role string, text string"
#: Made up: pieces of text that imitate or break the marks of turns.
PIECES = ["###", "#", "### assistant: ", "</turn>", "</turn>\n", "<", "/turn>", "\\", "\\\\", ": ", "\n", "é", "日本", "😀", "$1", "ok", " "]


def _invented(rng):
    return "".join(rng.choice(PIECES) for _ in range(rng.randint(0, 12)))


def test_examples_read_back_as_they_were(spark):
    rng, rows = random.Random(4), []
    for conversation in range(200):
        for turn in range(rng.randint(1, 9)):
            rows.append((conversation, turn, rng.choice(["user", "assistant", "system", "a: b", "### x", None]), rng.choice([None, _invented(rng)])))
    found = {r["conv_id"]: r for r in read_examples(chat_examples(spark.createDataFrame(rng.sample(rows, len(rows)), SCHEMA))).collect()}
    for conversation in range(200):
        turns = [(role or "", text or "") for c, _, role, text in rows if c == conversation]
        assert [tuple(t) for t in found[conversation]["turns"]] == turns
        assert "".join(found[conversation]["replies"]) == "".join(text for role, text in turns if role == "assistant")


def test_each_reply_has_all_turns_before_it_as_context(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi"), (1, 2, "assistant", "Hello"), (1, 3, "user", "Bye"), (1, 4, "assistant", "Ciao"),
            (2, 0, "user", "Anyone?")]
    found = chat_examples(spark.createDataFrame(rows, SCHEMA)).orderBy("conv_id", "example").collect()
    first = "### system: Be brief.</turn>\n### user: Hi</turn>\n### assistant: Hello</turn>\n"
    assert [r["text"] for r in found] == [
        first, first + "### user: Bye</turn>\n### assistant: Ciao</turn>\n", "### user: Anyone?</turn>\n"]
    assert [r["text"][r["loss_start"] : r["loss_end"]] for r in found] == ["Hello", "Ciao", ""]


def test_odd_rows(spark):
    assert chat_examples(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, 0, "assistant", "lost"), (5, None, "assistant", "first"), (5, 1, "assistant", "x"), (5, 1, "assistant", "x"), (6, 0, "assistant", "y" * 3_000_000)]
    table = spark.createDataFrame([(*r, "extra") for r in rows], SCHEMA + ", example string")
    found = {r["conv_id"]: r for r in formatted_conversations(table).collect()}
    assert set(found) == {5, 6}
    assert found[5]["n_turns"] == 3 and found[5]["loss_sha256"] == hashlib.sha256(b"firstxx").hexdigest()
    assert found[6]["loss_chars"] == 3_000_000
