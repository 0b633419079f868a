"""Corpus operators against brute-force versions on small made-up tables with odd rows."""

import random
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from firecell.llm import repeated_passages
from firecell.llm.chat_format import format_chats, learned_text, read_back, text_part
from firecell.llm.components import components
from firecell.llm.contamination import find_contamination
from firecell.llm.domain_score import _ngrams, cross_entropy_difference
from firecell.llm.labelled_urls import labelled_addresses, labelled_urls
from firecell.llm.language_id import identify_language, train
from firecell.llm.mixing import mix_sources, shard_rows
from firecell.llm.near_duplicates import near_duplicates
from firecell.llm.repeated_passages import cut_repeated_passages
from firecell.llm.toxicity import score_toxicity, train_chain
from firecell.llm.url_filter import judge_urls
from firecell.llm.vector_links import link_vectors

DOCS = "doc_id bigint, text string, source string, band string, id string"


def _words(rng, n, vocabulary=4000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages, null, empty, short and long ones."""
    rng = random.Random(3)
    passage, base, out = _words(rng, 30), _words(rng, 120), []
    for i in range(60):
        words = _words(rng, rng.randrange(5, 200))
        if i % 3 == 0:
            words = list(base)
            for _ in range(i // 6):
                words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
        if i % 5 == 0:
            words[10:10] = passage
        out.append(" ".join(words))
    out += [None, "", "  \t\n", "one", "one", "One two", "ä\u00a0b c", out[1], out[1], " ".join(_words(rng, 30_000)), "a b " * 40]
    return list(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Extra columns carry names the operators use inside.
    return spark.createDataFrame([(i, t, f"s{i % 4}" if i % 7 else None, "x", "y") for i, t in texts], DOCS)


def _groups(ids, links):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = {}
    for i, text in texts:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    links = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    got = near_duplicates(docs, 3, 85).collect()
    assert {r.doc_id: r.component_id for r in got} == _groups(sets, links) and len(links) > 5
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.doc_id == r.component_id) for r in got)


def test_repeated_passages_match_a_scan(docs, texts):
    seen, want = set(), {}
    for i, text in texts:
        w = (text or "").encode().split()
        gone = [False] * len(w)
        for k in range(len(w) - 19):
            key = tuple(w[k:k + 20])
            if key in seen:
                gone[k:k + 20] = [True] * 20
            seen.add(key)
        want[i] = (len(w), sum(gone), [x for x, g in zip(w, gone) if not g])
    rows = cut_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, (r.text or "").encode().split()) for r in rows} == want
    assert all(r.text == dict(texts)[r.doc_id] for r in rows if not r.n_removed)


@pytest.mark.parametrize("counters", [1 << 20, 64])
def test_sketch_of_passages_never_underestimates(docs, counters):
    marked = docs.select("doc_id", "text").withColumn("first_of_text", F.lit(True))
    rows = repeated_passages._cell_rows(marked, 20, 7)
    places = Counter()
    for row in rows.where(f"purpose <> {repeated_passages.COUNT}").collect():
        places.update(row.cells)
    estimated = {r.cell for r in repeated_passages._estimated_repeats(rows, counters).collect()}
    truth = {cell for cell, n in places.items() if n > 1}
    assert truth and truth <= estimated
    if counters > 64:
        assert len(estimated - truth) < len(places) / 100


def test_contamination_finds_whole_and_nearly_whole_items(spark, docs, texts):
    item = texts[1][1].split()[:40] if len(texts[1][1].split()) >= 40 else texts[7][1].split()[:40]
    items = [(1, " ".join(item)), (2, "never seen anywhere in these texts at all"), (3, None), (4, "")]
    planted = [(900, "start " + " ".join(item).upper().replace("W", "w") + " end", None, "", ""),
               (901, "\u00a0".join(item[:-1]) + " other", None, "", ""), (902, " ".join(item[:20]), None, "", "")]
    found = find_contamination(docs.unionByName(spark.createDataFrame(planted, DOCS)),
                               spark.createDataFrame(items, "item_id bigint, text string")).collect()
    whole = {i for i, t in texts if " ".join(item) in (t or "")}
    assert {r.doc_id for r in found} == whole | {900, 901} and {r.item_id for r in found} == {1}


def test_contamination_finds_items_cut_short(spark):
    rng = random.Random(8)
    items = [(n, " ".join(_words(rng, n))) for n in (15, 59)]
    cut = [(n, text.rpartition(" ")[0]) for n, text in items] + [(100, " ".join(items[1][1].split()[:40]))]
    found = find_contamination(spark.createDataFrame(cut, "doc_id bigint, text string"),
                               spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert {(r.doc_id, r.item_id, r.first_word, r.n_words, round(r.similarity, 2)) for r in found} == {
        (15, 15, 0, 14, 0.91), (59, 59, 0, 58, 0.98)}


def test_contamination_finds_rearranged_items(spark):
    rng = random.Random(9)
    items = {n: _words(rng, n) for n in (3, 25, 59, 60, 90)}
    rows = []
    for n, item in items.items():
        for cut in (1, n // 3, n // 2):
            rows.append(_words(rng, 40, 10**6) + item[cut:] + item[:cut] + _words(rng, 40, 10**6))
            rows.append(item[cut:] + item[:cut])
            rows.append(item[:n - cut] + _words(rng, cut, 10**6) + item)
    want = {}
    for doc, words in enumerate(rows):
        for n, item in items.items():
            k, size = min(5, n), min(n, len(words))
            a = Counter(tuple(item[i:i + k]) for i in range(n - k + 1))
            for begin in range(len(words) - size + 1):
                b = Counter(tuple(words[i:i + k]) for i in range(begin, begin + size - k + 1))
                alike = (a & b).total() / (a | b).total()
                if alike >= 0.8 and alike > want.get((doc, n), (0,))[0]:
                    want[doc, n] = alike, begin, size
    found = find_contamination(spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(rows)], "doc_id bigint, text string"),
                               spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()], "item_id bigint, text string"))
    assert {(r.doc_id, r.item_id): (r.similarity, r.first_word, r.n_words) for r in found.collect()} == want
    # The 59-word item with its halves swapped, inside a longer text.
    assert rows[24][40:-40] == items[59][29:] + items[59][:29] and (24, 59) in want


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(8, 24))
    rows = [(i, (centres[i % 8] + 0.25 * rng.normal(size=24)).tolist(), i % 3) for i in range(120)]
    rows += [(200, rows[0][1], 0), (201, rows[0][1], None), (202, None, 0), (203, [0.0] * 24, 0), (204, [None] + [1.0] * 23, 0),
             (205, [float("nan")] * 24, 0), (206, [], 0)]
    sound = [(i, np.float32(v).astype(float), g) for i, v, g in rows if i <= 200]
    links = [(a, b) for (a, x, g), (b, y, h) in combinations(sound, 2)
             if g == h and x @ y / (np.linalg.norm(x) * np.linalg.norm(y)) >= 0.93]
    got = link_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int"), 0.93).collect()
    assert {r.vec_id: r.component_id for r in got} == _groups([r[0] for r in rows], links) and links
    assert {r.vec_id: r.n_links for r in got} == {r[0]: sum(r[0] in pair for pair in links) for r in rows}


def test_components_follow_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(1, 60)] + [(100, 99), (None, 3), (7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()}
    assert got == {**{i: 1 for i in range(2, 61)}, 100: 99}


def test_chats_come_back_exactly(spark):
    # Made-up chat turns full of control strings.
    turns = [(1, 0, "user", r"<|end|> <\|x <\\| \### Assistant: </turn>"), (1, 1, "assistant", "<|start|>a<"), (1, 2, "assistant", None),
             (2, None, None, "alone"), (2, 1, "assistant", "\n|> ok"), (2, 1, "assistant", "\n|> ok")]
    rows = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    chats = format_chats(rows.withColumn("parts", text_part(F.col("text"))))
    got = {r.conv_id: (r.t, r.l) for r in chats.select("conv_id", read_back(F.col("formatted")).alias("t"),
                                                       learned_text(F.col("formatted"), F.col("loss")).alias("l")).collect()}
    for conv, (read, learned) in got.items():
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        assert [tuple(t) for t in read] == own and learned == "".join(t for r, t in own if r == "assistant")


def test_attachments_become_ordered_placeholders(spark):
    parts = [("text", "look ", None, None), ("image", None, "a.png", 256), ("audio", None, "b.wav", 2), ("text", " <|image|>", None, None)]
    rows = spark.createDataFrame([(1, 0, "user", parts)], "conv_id bigint, turn bigint, role string, "
                                 "parts array<struct<kind: string, text: string, ref: string, units: bigint>>")
    chat = format_chats(rows).first()
    assert r"look <|image|><|audio|> <\|image|>" in chat.formatted
    assert [(a.ref, a.tokens) for a in chat.attachments] == [("a.png", 256), ("b.wav", 50)] and chat.attachment_tokens == 306


def test_control_strings_across_text_parts_stay_text(spark):
    # Made-up parts that form a control string only when joined.
    parts = [("text", "a<", None, None), ("text", None, None, None), ("text", "|end|>b<", None, None),
             ("image", None, "c.png", 1), ("text", "|end|>", None, None)]
    rows = spark.createDataFrame([(1, 0, "user", parts)], "conv_id bigint, turn bigint, role string, "
                                 "parts array<struct<kind: string, text: string, ref: string, units: bigint>>")
    chat = format_chats(rows)
    assert chat.first().formatted.count("<|end|>") == 1
    assert chat.select(read_back(F.col("formatted")).alias("t")).first().t[0].text == "a<|end|>b<<|image|>|end|>"


def _plain_targets(sizes, weights, most):
    """Share all words by weight; what a full source cannot take goes to the others."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, left, free = {}, sum(sizes.values()), set(sizes)
    while free:
        level = left / sum(weight[s] for s in free)
        over = [s for s in free if level * weight[s] > most * sizes[s]]
        if not over:
            return full | {s: level * weight[s] for s in free}
        for s in over:
            full[s] = most * sizes[s]
            left -= full[s]
            free.remove(s)
    return full


def test_mix_meets_the_targets_of_many_uneven_sources(spark):
    # Made-up texts: one source of 20,000 documents and 1,000 sources of one to three.
    rows = [(i, "w " * (1 + i % 9), "bulk", "x", "y") for i in range(20_000)]
    rows += [(20_000 + i, "w " * (1 + i % 40), f"s{i % 1000}" if i % 1000 else None, "x", "y") for i in range(2_500)]
    got = mix_sources(spark.createDataFrame(rows, DOCS), [1, 2, 3]).collect()
    size, taken, largest, target = Counter(), Counter(), Counter(), {}
    for r in got:
        size[r.source] += r.size
        taken[r.source] += r.size * len(r.shards)
        largest[r.source] = max(largest[r.source], r.size)
        target[r.source] = r.target
        assert len(r.shards) <= 3
    assert len(got) == len(rows) and target == pytest.approx(_plain_targets(size, [1, 2, 3], 3))
    assert all(abs(taken[s] - target[s]) <= largest[s] / 2 + 1e-6 for s in target)
    assert taken["bulk"] > 0


def test_mix_meets_targets_and_deals_evenly(spark):
    rows = [(i, "w " * (5 + i % 11), None if i % 10 == 0 else f"s{i % 3}", "", "") for i in range(3000)] + [(9000, None, "tiny", "", "")]
    mixed = mix_sources(spark.createDataFrame(rows, DOCS), [1, 2, 3], shards=5)
    got = mixed.collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, mixed.collect()), key=repr) and len(got) == len(rows)
    total = sum(r.size for r in got)
    targets = {r.source: r.target for r in got}
    assert sum(targets.values()) == pytest.approx(total)
    for source, target in targets.items():
        own = [r for r in got if r.source == source]
        assert target <= 3 * own[0].source_size + 1e-6 and all(len(r.shards) <= 3 for r in own)
        assert sum(r.size * len(r.shards) for r in own) == pytest.approx(target, rel=0.02)
    shards = [r["count"] for r in shard_rows(mixed).groupBy("shard").count().collect()]
    assert len(shards) == 5 and max(shards) < 1.3 * min(shards)


def test_urls_follow_the_longest_rule(spark):
    urls = ["HTTP://WWW.Site.COM/en/x?q#f", "https://site.com/en/", "http://site.com", "nothing", None, "http://a.net?x://b/c", "x://casino-win.example.org/en/5"]
    rules = [("allow", "com", "/"), ("block", "site.com", "/en/"), ("allow", "www.site.com", "/en/")]
    got = [tuple(r)[1:4] for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string"), rules, labelled_urls(spark))
           .orderBy("page_id").collect()]
    assert got[:6] == [("www.site.com", "/en/x", "www.site.com/en/"), ("site.com", "/en/", "site.com/en/"), ("site.com", "", None),
                       ("", "", None), ("", "", None), ("a.net", "", None)]


def test_url_model_on_held_out_addresses(spark):
    rows = labelled_addresses()
    # Of every subject, two addresses in eight are kept from the model.
    held = spark.createDataFrame([(i, *r) for i, r in enumerate(rows) if i % 8 in (2, 5)], "page_id bigint, url string, label int")
    known = spark.createDataFrame([r for i, r in enumerate(rows) if i % 8 not in (2, 5)], "url string, label int")
    got = judge_urls(held, [], known).join(held, "page_id").groupBy("label").agg(F.avg((F.col("verdict") == "block").cast("int"))).collect()
    shares = dict(map(tuple, got))
    assert shares[1] > 0.8 and shares[0] < 0.05, shares
    assert judge_urls(held.where("false"), [], known).count() == 0


def test_language_by_character_ngrams_equals_plain_bayes(spark):
    # Made-up texts of four scripts; the plain version keeps every n-gram apart.
    rng, letters = random.Random(9), {"el": "αβγδεζηθ", "ru": "абвгдежз", "en": "ABCdefgh", "ja": "日本語のテスト文"}
    rows = [(i, "".join(rng.choice(letters[lang] + " ") for _ in range(rng.randrange(2, 40))), lang) for i, lang in enumerate([*letters] * 30)]
    rows += [(900, "é", None), (901, "本 b", None), (902, None, "en"), (903, "абв", "ru"), (903, "абв", "ru")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")

    def grams(text):
        text = "".join(c.lower() if c.isascii() else c for c in text)
        return [text[i:i + n] for n in (2, 3) for i in range(len(text) - n + 1)]

    seen = {lang: Counter(g for _, t, own in rows if own == lang for g in grams(t or "")) for lang in letters}
    names, buckets = sorted(letters), 1 << 15
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_language(docs, *train(docs)).collect()}
    for i, text, _ in rows:
        if text and any(map(str.isalpha, text)):
            logs = np.array([sum(np.log((seen[n][g] + 1) / (sum(seen[n].values()) + buckets)) for g in grams(text)) for n in names])
            share = np.exp(logs - logs.max()) / np.exp(logs - logs.max()).sum()
            assert got[i][0] == names[int(share.argmax())] and got[i][1] == pytest.approx(share.max(), abs=0.02)
        else:
            assert got[i] == ("und", 0.0)


def test_language_and_toxicity_on_held_out_rows(spark, data_root):
    tables = {t: spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels")}
    docs = tables["documents"]
    guess = identify_language(docs.where("doc_id % 4 = 1"), *train(docs.where("doc_id % 4 <> 1"))).join(docs, "doc_id")
    assert guess.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !")], "doc_id bigint, text string")
    assert {(r.lang_pred, r.score) for r in identify_language(odd, *train(docs)).collect()} == {("und", 0.0)}
    docs, tables["labels"] = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    categories = ["poor", "toxic"]
    labelled = docs.join(tables["labels"], "doc_id").withColumn("poor", 1 - F.col("quality"))
    scored = score_toxicity(docs, train_chain(labelled.where("doc_id % 3 > 0"), categories), categories)
    right = scored.withColumnRenamed("toxic", "p").join(labelled.where("doc_id % 3 = 0"), "doc_id")
    assert right.agg(F.avg(((F.col("p") > 0.5).cast("int") == F.col("toxic")).cast("int"))).first()[0] > 0.98


def test_domain_difference_prefers_the_target(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choice("abcdef" if i % 2 else "uvwxyz") for _ in range(50)), i % 2 == 1 if i < 150 else None)
            for i in range(200)] + [(500, None, None), (501, " ", False)]
    got = {r.doc_id: r.difference for r in cross_entropy_difference(
        spark.createDataFrame(rows, "doc_id bigint, text string, good boolean"), marked="good").collect()}
    assert max(got[i] for i in range(151, 200, 2)) < min(got[i] for i in range(150, 200, 2)) and got[500] is None is got[501]


def test_domain_ngrams_take_little_memory():
    words = np.random.default_rng(0).integers(0, 50000, 1 << 20).astype(str)
    texts = pa.chunked_array([[" ".join(words[i:i + 1000]) for i in range(0, len(words), 1000)]])
    tracemalloc.start()
    try:
        _ngrams(texts)
        assert tracemalloc.get_traced_memory()[1] < 18 * texts.nbytes
    finally:
        tracemalloc.stop()


def test_domain_losses_follow_exact_counts(spark, docs, texts):
    target = {i for i, _ in texts if i % 3 == 1}
    counts = [Counter(), Counter()]
    for i, text in texts:
        w = (text or "").encode().lower().split()
        for model in counts[i not in target:]:
            model.update(w + list(zip(w, w[1:])))
    totals = [sum(n for x, n in model.items() if isinstance(x, bytes)) for model in counts]
    distinct = sum(isinstance(x, bytes) for x in counts[1])
    got = {r.doc_id: r for r in cross_entropy_difference(docs.withColumn("good", F.expr("doc_id % 3 = 1")), marked="good").collect()}
    assert len(got) == len(texts)
    for i, text in texts:
        w, losses = (text or "").encode().lower().split(), []
        for model, weight in zip(counts, (1, totals[0] / totals[1])):
            chances = [(weight * model[x] + 1) / (totals[0] + distinct) for x in w]
            for k, pair in enumerate(zip(w, w[1:]), 1):
                if model[pair[0]]:
                    chances[k] = (weight * model[pair] / max(weight * model[pair[0]], 1) + chances[k]) / 2
            losses.append(-np.log(chances).mean() if w else None)
        assert [got[i].target_loss, got[i].background_loss] == (pytest.approx(losses, rel=1e-9) if w else losses)
    listed = cross_entropy_difference(docs.withColumn("in_target", F.lit(True)), docs.where("doc_id % 3 = 1").select("doc_id")).collect()
    assert {r.doc_id: r for r in listed} == got


def test_ngram_exchange_grows_with_the_text(spark):
    from firecell.llm.domain_score import _count_chunks
    nobody = spark.createDataFrame([], "chunk bigint, doc_id bigint")
    rows = []
    for chunks, range_bits in ((20, 12), (80, 14)):
        docs = spark.range(chunks).selectExpr("id AS chunk", "id AS doc_id", "concat_ws(' ', sequence(id * 50, id * 50 + 49)) AS text", "false AS in_target")
        rows.append(_count_chunks(docs, nobody, range_bits).count())
    assert rows[0] <= 20 * 99 and rows[1] <= 4.2 * rows[0]


def test_empty_tables(spark, docs):
    none = docs.where("false")
    assert not near_duplicates(none).count() and not cut_repeated_passages(none).count() and not mix_sources(none, [1]).count()
    assert not find_contamination(none, docs.selectExpr("doc_id item_id", "text").where("false")).count()
    assert not cross_entropy_difference(none).count()
    assert not identify_language(none, *train(none.withColumn("lang", F.lit("en")))).count()
    assert not link_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")).count()
    assert not score_toxicity(none, train_chain(none.withColumn("toxic", F.lit(1)), ["toxic"]), ["toxic"]).count()
