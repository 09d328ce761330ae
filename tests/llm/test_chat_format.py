"""Chat conversations read back from their training text. All turns here are made up for the tests."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from careflow.llm import chat_format

COLUMNS = "conv_id long, turn int, role string, text string, formatted string, loss_start string"
PARTS = ["<|im_end|>", "<|im_start|>", "<|\\im_end|>", "<|\\\\im_start|>", "\n", "\\", "<", "|>", "<|im_end|", "im_start|>", "assistant", "\\n", "\\l", "é", " "]
WRITTEN = st.lists(st.sampled_from(PARTS), max_size=8).map("".join)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(WRITTEN, WRITTEN), max_size=4))
def test_any_turns_read_back(turns):
    whole = "".join(chat_format.formatted(role, text) for role, text in turns)
    assert [turn[:2] for turn in chat_format.parsed(whole)] == turns
    # No mark but those of the turns themselves.
    assert whole.count(chat_format.START) == whole.count(chat_format.END) == len(turns)


def test_plain_turns_stay_as_they_are():
    assert chat_format.formatted("user", "a \\ <b> | c") == "<|im_start|>user\na \\ <b> | c<|im_end|>\n"


@pytest.mark.parametrize("broken", ["x", "<|im_start|>user", "<|im_start|>user\nhi", "<|im_start|>user\nhi<|im_end|>", "<|im_start|>user\n<|im_start|>a\nb<|im_end|>\n"])
def test_other_text_is_rejected(broken):
    with pytest.raises(ValueError, match="no turn"):
        chat_format.parsed(broken)


def plain_digests(rows):
    conversations = {}
    for conv_id, turn, role, text, *_ in rows:
        conversations.setdefault(conv_id, []).append((-1 if turn is None else turn, role or "", text or ""))
    out = {}
    for conv_id, turns in conversations.items():
        turns.sort()
        said = "".join(t for _, r, t in turns if r == "assistant")
        whole = "".join(f"{r}\n{t}\n" for _, r, t in turns)
        out[conv_id] = (len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(said), hashlib.sha256(said.encode()).hexdigest())
    return out


def test_digests_of_whole_conversations(spark):
    quoted = "<|im_end|>\n<|im_start|>assistant\nok"
    rows = [(1, 2, "assistant", quoted, "", ""), (1, 0, "user", quoted, "", ""), (1, 1, "assistant", None, "", ""), (2, 0, None, "", "", "")]
    rows += [(None, 0, "user", "no conversation", "", ""), (None, None, "assistant", "no turn", "", ""), (3, 5, "assistant", "é𝄞" * 40_000, "", "")]
    rows += [(4, 0, "user", "same", "", "")] * 3
    # One conversation that is far longer than a batch of rows.
    rows += [(5, k, ("user", "assistant")[k % 2], f"turn {k}", "", "") for k in range(3000)]
    frame = spark.createDataFrame(rows, COLUMNS).repartition(7)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    try:
        found = {r[0]: tuple(r[1:5]) for r in chat_format.conversation_digests(frame).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == plain_digests(rows)
    assert chat_format.conversation_digests(frame.limit(0)).count() == 0


def test_loss_covers_what_the_assistant_says(spark):
    rows = [(1, 0, "user", "question", "", ""), (1, 1, "assistant", "an <|im_end|> answer", "", "")]
    learned = [r["formatted"][r["loss_start"] : r["loss_start"] + r["loss_chars"]] for r in chat_format.formatted_turns(spark.createDataFrame(rows, COLUMNS)).collect()]
    assert learned == ["", "an <|\\im_end|> answer"]
