"""Conversations logged after every turn, made up for the test."""

from almacen.llm.chat_snapshots import format_conversations


def test_only_the_longest_snapshots_stay(spark):
    turns = [("user", "hi"), ("assistant", "hello <|im_end|>"), ("user", None)]
    rows = [(conv, n, *turns[n]) for conv, length in ((1, 1), (2, 3), (3, 2), (4, 3)) for n in range(length)]
    rows += [(5, 0, "user", "other"), (5, 0, "user", "other"), (6, 0, None, "hi")]
    chats = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r["conv_id"]: r for r in format_conversations(chats).collect()}
    assert {i: (r["n_turns"], r["n_snapshots"]) for i, r in found.items()} == {2: (3, 2), 5: (1, 1), 6: (1, 1)}
    assert found[2]["chat"] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello < |im_end|><|im_end|>\n<|im_start|>user\n<|im_end|>\n"
    assert format_conversations(chats.where("false")).count() == 0
