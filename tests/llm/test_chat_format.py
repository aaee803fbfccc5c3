import random

from tarmac.llm.chat_format import format_chats, read_chat, unescaped


def test_round_trip(spark):
    # Made-up turns, with the template's own control strings and backslashes inside.
    bits = ["</s>", "[INST]", "[/INST]", "<s>", "\\", "<", "[", "/", "s>", "INST]", "ok", "é🤗", "\n", " ", "[\\INST]", "<\\\\/s>"]
    rng = random.Random(3)
    rows, want = [], {}
    for conv in range(300):
        for turn in range(rng.randrange(1, 7)):
            text = rng.choice([None, "", "".join(rng.choices(bits, k=rng.randrange(9)))])
            role = rng.choice(["user", "assistant", "system", "", None, "a [INST] b"])
            rows.append((conv, turn, role, text, "x"))
            want.setdefault(conv, []).append((role or "", text or ""))
    rows.append((1000, 0, "user", "long " * 50000, "x"))
    want[1000] = [("user", "long " * 50000)]
    rng.shuffle(rows)
    got = format_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, formatted string")).collect()
    assert {r["conv_id"]: read_chat(r["formatted"]) for r in got} == want
    for r in got:
        raw = r["formatted"].encode()
        loss = [unescaped(raw[a:b].decode()) for a, b in r["loss_spans"]]
        assert loss == [text for role, text in want[r["conv_id"]] if role == "assistant"]


def test_repeated_turns_and_empty_table(spark):
    schema = "conv_id long, turn int, role string, text string"
    twice = spark.createDataFrame([(1, 0, "user", "a"), (1, 0, "user", "a"), (None, None, None, None)], schema)
    assert sorted(len(read_chat(r["formatted"])) for r in format_chats(twice).collect()) == [1, 2]
    assert format_chats(spark.createDataFrame([], schema)).collect() == []
