"""The conversations here are made up for the tests."""

import hashlib
import os

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stratiform.llm.chat import conversation_digests, escape, pack_conversations, parse, template, unescape, unpack_conversations

CONTROL = st.lists(st.sampled_from(["<", "[", "\\", "/", "s>", "INST]", "ROLE]", "a", "\n"]), max_size=12).map("".join)


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "", "[INST]"]), CONTROL), max_size=5))
def test_any_turns_are_read_back(turns):
    formatted = "".join(part for turn in turns for part, _ in template(*turn))
    assert [(t["role"], t["text"]) for t in parse(formatted)] == turns
    assert all(unescape(escape(text)) == text for _, text in turns)


def conversations(spark):
    rows = []
    for conv in range(60):
        rows += [(conv, 0, "system", "be kind"), (conv, 1, "user", f"question {conv % 5}"), (conv, 2, "assistant", f"answer {conv % 20} é</s>")]
    rows += [(100, 0, "user", None), (100, 1, None, "x"), (101, None, "assistant", ""), (102, 0, "user", "long " * 3_000), (102, 1, "assistant", "ok")]
    rows += [(103, 0, "user", "same"), (103, 0, "user", "same")]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("tokens", F.lit(1))


def test_digests_match_the_source(spark):
    df = conversations(spark)
    want = {}
    for r in sorted(df.collect(), key=lambda r: (r["conv_id"], r["turn"] or 0)):
        want.setdefault(r["conv_id"], []).append((r["role"] or "", r["text"] or ""))
    got = {r["conv_id"]: r for r in conversation_digests(df).collect()}
    assert got.keys() == want.keys()
    for conv, turns in want.items():
        trained = "".join(text for role, text in turns if role == "assistant")
        assert got[conv]["n_turns"] == len(turns)
        assert got[conv]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (got[conv]["loss_chars"], got[conv]["loss_sha256"]) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())


def test_shared_turns_are_written_once_and_positions_run_on(spark):
    df = conversations(spark)
    packed = pack_conversations(df.coalesce(1), max_tokens=2_000).collect()
    assert sum(len(r["members"]) for r in packed) == df.select("conv_id").distinct().count()
    for row in packed:
        n = len(row["tokens"])
        assert n == len(row["position_ids"]) == len(row["loss_mask"])
        assert n <= 2_000 or len(row["members"]) == 1
        for turn in row["turns"]:
            before = sum(s["last"] - s["first"] for s in turn["attends"])
            assert row["position_ids"][turn["first"] : turn["last"]] == list(range(before, before + turn["last"] - turn["first"]))
    alone = sum(len(r["tokens"]) for r in pack_conversations(df, max_tokens=1).collect())
    assert sum(len(r["tokens"]) for r in packed) < 0.8 * alone


def test_empty_table_and_other_vocabulary(spark):
    df = conversations(spark)
    assert conversation_digests(df.limit(0)).count() == 0
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    one = df.filter("conv_id = 3")
    assert unpack_conversations(pack_conversations(one, path), path).head()["trained"] == "answer 3 é</s>"
