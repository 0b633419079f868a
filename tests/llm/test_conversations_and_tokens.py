"""Token counts, prefix tries and conversation repair against plain versions on made-up rows."""

import os
import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from firecell.llm.chat_repair import cheapest_edits, repair_conversations, repair_report
from firecell.llm.prefix_trie import SpillingQueue, conversation_paths, ending_digests, prefix_trie
from firecell.llm.token_counts import TokenCounter, count_tokens, load_tokenizer, whole_tokens

TURNS = "conv_id bigint, turn bigint, role string, text string, node string, depth int"


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR does not name a folder of tokenizers")
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_counts_equal_the_tokenizers_own(spark, vocabulary):
    # Made-up texts with control strings, odd white space and characters of many scripts.
    texts = [None, "", " ", "It's   here.\n\n It'S", "<|endoftext|> a<|endoftext|>\n", "x  \x1c\x85 y", "日本語のテスト １２３ ½",
             "\U0001fae8\U00011f02", "word " * 300_000, "é" * 3000, "It's here."]
    rng = random.Random(2)
    texts += ["".join(chr(rng.choice([rng.randrange(128), rng.randrange(0xD800), 32, 10])) for _ in range(30)) for _ in range(300)]
    docs = spark.createDataFrame([(i // 2, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, n_bytes int")
    own = Tokenizer.from_str(vocabulary)
    want = sorted((i // 2, len((t or "").encode()), len(own.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts))
    assert sorted(map(tuple, count_tokens(docs, vocabulary).collect())) == want
    assert count_tokens(docs.limit(0), vocabulary).count() == 0


def test_most_vocabulary_strings_are_proven_whole(vocabulary):
    tokenizer = load_tokenizer(vocabulary)
    whole = whole_tokens(tokenizer)
    assert len(whole) > 49_000 and " the" in whole
    counter = TokenCounter(vocabulary, whole)
    assert counter.count("the cat") == 2 and not counter.merged


def test_spilling_queue_is_ordered_while_it_grows():
    rng, queue, held = random.Random(4), SpillingQueue(limit=7), []
    for _ in range(3000):
        if rng.random() < 0.6 or not held:
            item = (rng.randrange(50), rng.randrange(50))
            queue.push(item)
            held.append(item)
        else:
            assert queue.smallest() == min(held)
            held.remove(queue.pop())
    assert queue.smallest() == min(held)


def _plain_trie(chats):
    members, children, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for c, turns in chats.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = leaves[node] or 1
        if node:
            saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode())
            up = node[:-1]
            children[up], leaves[up], saved[up] = children[up] + 1, leaves[up] + leaves[node], saved[up] + saved[node]
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), children[n], leaves[n], saved[n]) for n, m in members.items())


@pytest.mark.parametrize("top_nodes", [3, 40, 10_000])
def test_prefix_trie_equals_a_plain_one(spark, top_nodes):
    # Made-up conversations of few distinct turns, so that many begin alike; two thirds are copies.
    rng = random.Random(6)
    chats = {c: [(rng.choice(["user", ""]), rng.choice(["é", "", "three"])) for _ in range(rng.randrange(9))] for c in range(200)}
    chats |= {c: [("user", "same"), ("assistant", "same")] for c in range(200, 600)}
    chats[600] = [("user", "on and on")] * 400
    rows = [(c, i, role or None, text or None, "x", 1) for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 0, "user", "nobody's", "x", 1)], TURNS)
    paths = conversation_paths(turns, spark.createDataFrame([(c,) for c in chats], "conv_id bigint"))
    trie = prefix_trie(paths, top_nodes).cache()
    got = trie.select("conv_id", "depth", F.coalesce("parent_conv_id", F.lit(-1)), "n_convs", "n_children", "n_leaves", "saved_bytes")
    assert sorted(map(tuple, got.collect())) == _plain_trie(chats)
    same = trie.join(ending_digests(paths), "node").where("depth = 2").select("ends_sha256").collect()
    assert sha256(",".join(map(str, range(200, 600))).encode()).hexdigest() in {r[0] for r in same}


def test_prefix_trie_of_nothing(spark):
    paths = conversation_paths(spark.createDataFrame([], TURNS))
    assert prefix_trie(paths).count() == 0 and ending_digests(paths).count() == 0


def _letters(runs):
    return "".join(letter for letter, _, _ in cheapest_edits(runs))


def test_long_runs_are_repaired_like_short_ones():
    assert _letters([]) == ""
    assert _letters([("s-", 1)]) == "D"
    assert _letters([("u-", 2)]) == "KR"
    # Of equal costs the alphabetically first: 2,500 pairs need every second turn renamed.
    assert _letters([("u-", 5000)]) == "KR" * 2500
    assert _letters([("ux", 3000), ("a-", 1)]) == "D" * 3000 + "IK"


def test_repaired_conversations_are_sound(spark):
    # Made-up turns: blank, repeated, cut short, with roles out of order, null or unknown.
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hi."), (1, 5, "assistant", "Hi."), (1, 6, "user", " \n"),
            (2, None, None, None), (2, 0, "tool", "Done!"), (2, 0, "tool", "Done!"), (3, 0, "system", "Be kind"), (3, 1, "assistant", "Yes?"),
            (None, 0, "user", "Lost.")]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], TURNS)
    edited = repair_conversations(turns)
    report = {r.conv_id: r for r in repair_report(edited).collect()}
    assert sorted(report) == [1, 2, 3]
    assert report[1][1:8] == (3, 1, 1, 0, 1, 8, "KKDD")
    assert report[2][1:8] == (0, 1, 1, 0, 2, 12, "DDD")
    assert report[3][1:8] == (0, 0, 0, 1, 1, 6, "KIK")
    kept = [(r.role, r.text) for r in edited.where("conv_id = 3 AND edit <> 'D'").collect()]
    assert kept == [("system", "Be kind"), ("user", ""), ("assistant", "Yes?")]
    assert report[3].repaired_sha256 == sha256(b"system:Be kind\nuser:\nassistant:Yes?").hexdigest()
    assert repair_report(repair_conversations(turns.limit(0))).count() == 0
