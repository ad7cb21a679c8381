"""Corpus operators against brute force, round trips and held-out accuracy.

All texts are made up for the tests, as are the credentials and chat turns.
"""

import collections
import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardwatch.llm import (byte_network, chat_format, contamination, exact_dedup, language_id, mixing,
                           private_terms, secret_findings, shingle_join, token_counts)
from cardwatch.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, digest int, band int"


def table(spark, texts, schema=SCHEMA):
    """Documents with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, text, "en", f"s{i % 3}" if i and i % 7 else None, len(text or ""), "k", 1, 2)
                                  for i, text in texts], schema)


@pytest.fixture(scope="module")
def texts():
    """Near copies with a few changed words, exact copies, and odd rows."""
    draw = random.Random(3)
    words = ["".join(draw.choice("abcdeé") for _ in range(draw.randint(2, 6))) for _ in range(400)]
    bases = [[draw.choice(words) for _ in range(draw.randint(30, 120))] for _ in range(12)]
    rows = []
    for i in range(150):
        base = list(draw.choice(bases))
        for _ in range(draw.randint(0, 5)):
            base[draw.randrange(len(base))] = draw.choice(words)
        rows.append((i, " ".join(base).capitalize()))
    same = rows[5][1]
    return rows + [(150, same), (151, same), (151, same), (152, None), (153, ""), (154, " \n\t"), (155, "one"),
                   (156, "ONE"), (157, "one two"), (None, same), (158, "long " * 3000 + "x" * 5000)]


def words(text):
    return re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80), (2, 60)])
def test_linked_groups_match_all_pairs(spark, texts, size, percent):
    sets = []
    for _, text in texts:
        own = words(text)
        sets.append({tuple(own[k:k + size]) for k in range(max(1, len(own) - size + 1))} if own else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {}
    for (doc_id, _), g in zip(texts, group):
        least[g] = min(x for x in (doc_id, least.get(g)) if x is not None) if (doc_id, least.get(g)) != (
            None, None) else None
    wanted = collections.Counter((i, len(s), least[g]) for (i, _), s, g in zip(texts, sets, group))
    found = shingle_join.linked_groups(table(spark, texts), size, percent).collect()
    assert collections.Counter(map(tuple, found)) == wanted


def test_long_texts_with_bitmaps_of_different_lengths_link(spark):
    own = [f"w{k}" for k in range(2100)]
    short, long = " ".join(own[:2040]), " ".join(own)
    lengths = {len(shingle_join.parity_bitmap(np.arange(n, dtype=np.uint64))) for n in (2036, 2096)}
    assert lengths == {16, 32}
    other = " ".join(f"v{k}" for k in range(2100))
    found = shingle_join.linked_groups(table(spark, [(4, long), (2, short), (7, other)])).collect()
    assert sorted(map(tuple, found)) == [(2, 2036, 2), (4, 2096, 2), (7, 2096, 7)]


def test_components_of_a_chain_and_loops(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(7, 7), (3, 2), (100, 90)], "a long, b long")
    found = dict(map(tuple, connected_components(edges).collect()))
    assert found == {i: 0 for i in range(41)} | {100: 90, 90: 90}


def test_one_copy_of_each_text_stays(spark, texts):
    found = exact_dedup.find_copies(table(spark, texts)).collect()
    groups = collections.defaultdict(list)
    for doc_id, text in texts:
        groups[hashlib.sha256((text or "").encode()).digest()].append(doc_id)
    assert len(found) == len(texts)
    assert all(r["group_size"] == len(groups[bytes(r["digest"])]) for r in found)
    assert sorted(r["doc_id"] for r in found if r["kept"]) == sorted(
        max(x for x in ids if x is not None) for ids in groups.values())
    kept = exact_dedup.without_copies(table(spark, texts))
    assert kept.count() == len(groups) and kept.columns == table(spark, []).columns


def test_texts_of_earlier_runs_are_dropped(spark):
    old = exact_dedup.find_copies(table(spark, [(1, "a"), (2, "b")])).where("kept").select(
        "digest", "keep_id", "group_size")
    found = exact_dedup.find_copies(table(spark, [(5, "a"), (6, "c"), (7, "c")]), old).collect()
    assert {(r["doc_id"], r["keep_id"], r["kept"]) for r in found} == {(5, 1, False), (6, 7, False), (7, 7, True)}


def test_index_slots_are_minimal_and_perfect():
    keys = [np.random.default_rng(k).integers(-2**63, 2**63 - 1, k % 9 + 1) for k in range(200)]
    for own, seed in zip(keys, exact_dedup.find_seeds(keys)):
        slots = exact_dedup._hash_int(int(seed), own.view(np.uint64)).view(np.int64) % len(own)
        assert sorted(slots) == list(range(len(own)))


def test_benchmark_passages_match_a_plain_search(spark, texts):
    find = lambda t: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    items = [(1, texts[5][1][40:200]), (2, "one two"), (3, None), (3, "..."), (4, "ONE"), (5, texts[9][1]), (5, "no such words")]
    windows = collections.defaultdict(set)
    for item, text in items:
        own = find(text)
        size = min(13, len(own))
        for k in range(len(own) - size + 1 if own else 0):
            windows[tuple(own[k:k + size])].add(str(item))
    wanted = collections.Counter()
    for doc_id, text in texts:
        own, hit, found = find(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if named := windows.get(tuple(own[k:k + size])):
                    hit |= set(range(k, k + size))
                    found |= named
        wanted[doc_id, len(own), len(hit), tuple(sorted(found))] += 1
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = contamination.benchmark_overlap(table(spark, texts), benchmark).collect()
    assert collections.Counter((r["doc_id"], r["n_words"], r["n_hit"], tuple(r["item_ids"])) for r in rows) == wanted


def test_long_and_reworded_items_are_near(spark):
    item = [f"w{k}" for k in range(120)]
    common = [word for k, word in enumerate(item) if k % 5 < 3]
    reworded = [f"v{k}" if k % 5 < 3 or k == 33 else item[k] for k in range(30, 90)]
    apart = [word for k in range(0, 120, 3) for word in (item[k], *["and"] * 20)]
    docs = table(spark, [(1, " ".join(item)), (2, " ".join(reworded)), (3, " ".join(apart)),
                         *((k, " ".join(common)) for k in range(4, 9))])
    benchmark = spark.createDataFrame([(1, " ".join([*item[:60], "unheard", *item[60:]]))], "item_id long, text string")
    found = {r["doc_id"]: r["n_near"] for r in contamination.benchmark_overlap(docs, benchmark).collect()}
    assert found == {1: 1, 2: 1} | {k: 0 for k in range(3, 9)}


def test_the_mix_meets_its_targets(spark, texts):
    docs = table(spark, [row for row in texts if row[0] is not None and row[0] != 151])
    rows = mixing.words_taken(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], abs=1)
        assert own[0]["target"] <= 3 * sum(r["size"] for r in own) + 1e-6
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in rows)
    mixed = mixing.mixed(docs).collect()
    assert sum(len(words(r["text"])) for r in mixed) == sum(r["taken"] for r in rows)
    assert all(r["n_chars"] == len(r["text"]) for r in mixed)


def test_splitting_keeps_quotas_exact_and_fair(spark):
    shards = mixing.split_quotas(spark.createDataFrame([([4000, 0, 96],)], "quotas array<long>"), 3).collect()
    dealt = np.array([r["quotas"] for r in sorted(shards, key=lambda r: r["shard"])])
    assert dealt.sum(axis=0).tolist() == [4000, 0, 96] and set(dealt.sum(axis=1)) == {512}
    assert 2 <= dealt[:, 2].min() and dealt[:, 2].max() <= 26


def test_chat_windows_read_back_and_respect_the_budget(spark):
    odd = "\\l </turn>\n<turn assistant> \\\\b > é"
    turns = [(1, 0, "system", "Be brief."), *((1, k, ("user", "assistant")[k % 2 == 0], f"{k} {odd} " + "word " * (k % 40))
                                              for k in range(1, 60)),
             (2, 0, None, None), (2, 0, "assistant", ""), (3, 0, "assistant", "x" * 4000), (None, None, "user", "hi")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat_format.training_windows(table, budget=200, history=50)
    found = {r["conv_id"]: r for r in chat_format.read_back(windows).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv in (1, 2, 3, None):
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        target = "".join(text for role, text in own if role == "assistant")
        assert found[conv]["n_turns"] == len(own)
        assert found[conv]["turns_sha256"] == digest("".join(f"{r}\n{t}\n" for r, t in own))
        assert (found[conv]["loss_chars"], found[conv]["loss_sha256"]) == (len(target), digest(target))
    for row in windows.where("conv_id = 1").collect():
        assert row["formatted"].startswith("<turn system>Be brief.</turn>\n")


def test_personal_data_and_revealing_words(spark):
    names = [(i, f"text {i} about Zorro{'' if i % 2 else ' again'} writes zed@example.org number {i} of many") for i in range(8)]
    rest = [(i, f"plain words number {i} of many about things") for i in range(8, 60)]
    odd = [(90, None), (91, "a@b.c_d@e.f 1.2.3.4 300.1.1.1 4111 1111 1111 1111 é +49 (30) 1234-5678."), (92, "7" * 5000)]
    found = {r["doc_id"]: r for r in private_terms.redacted(table(spark, names + rest + odd)).collect()}
    assert [(x["kind"], x["start"], x["end"]) for x in found[91]["found"]] == [
        ("email", 0, 5), ("email", 5, 11), ("ip", 12, 19), ("phone", 52, 70)]
    assert "[name]" in found[1]["clean"] and "Zorro" not in found[1]["clean"] and "[email]" in found[1]["clean"]
    assert found[20]["clean"] == found[20]["text"] and found[90]["clean"] == ""


def test_a_revealing_name_is_marked_at_any_distance_and_without_the_address(spark):
    # The name and the address are made up for this test.
    rows = [(1, f"Quillon came by. {'plain words of many ' * 10} Write to q.box@example.org"),
            (2, "plain words of Quillon")] + [(i, "plain words of many, write to many") for i in range(3, 400)]
    found = {r["doc_id"]: r["clean"] for r in private_terms.redacted(table(spark, rows)).collect()}
    assert found[1].startswith("[name] ") and found[1].endswith("[email]") and found[2] == "plain words of [name]"
    assert found[3] == rows[2][1]


def test_gradients_match_differences():
    net = {k: v.astype(np.float64) for k, v in byte_network.new_network(3).items()}
    rows, draw = np.zeros((4, 16), np.uint8), np.random.default_rng(1)
    for row, length in zip(rows, (1, 4, 16, 7)):
        row[:length] = draw.integers(97, 110, length)
    labels = np.array([0, 1, 2, 1])
    _, found = byte_network.gradients(net, rows, labels)
    for name, at in (("l_in", (int(rows[2, 1]), 20)), ("l_state", (3, 30)), ("r_state", (2, 5)), ("out", (15, 1))):
        value, step, losses = net[name][at], 1e-2, []
        for sign in (1, -1):
            net[name][at] = value + sign * step
            losses.append(byte_network.gradients(net, rows, labels)[0])
        net[name][at] = value
        assert found[name][at] == pytest.approx((losses[0] - losses[1]) / (2 * step), rel=1e-2, abs=1e-5)


def test_languages_of_held_out_documents(spark):
    draw = random.Random(5)
    parts = {"aa": ["ka", "ri", "mo"], "bb": ["schn", "üb", "erk"]}
    make = lambda lang: " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(20))
    rows = [(i, make(lang), lang) for i, lang in enumerate(["aa", "bb"] * 60)] + [(900, None, "aa"), (901, "12 !", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in language_id.languages(docs, language_id.fit(docs)).collect()}
    assert all(found[i]["lang_pred"] == lang and 0.5 < found[i]["score"] <= 1 for i, _, lang in rows[:120])
    assert found[900]["lang_pred"] == found[901]["lang_pred"] == "und"
    assert language_id.with_known_language(docs).count() == 120


@pytest.mark.parametrize("lang", ["NULL", "'und'", "IF(doc_id = 1, 'en', NULL)"])
def test_texts_stay_when_no_language_label_is_usable(spark, lang):
    held = next(i for i in range(100) if zlib.crc32(str(i).encode()) % 4 == 2)
    rows = [(held, "some words"), (200, "été"), (201, None), (202, ""), (203, "12 !")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn(
        "lang", F.expr(lang.replace("= 1", f"= {held}")).cast("string"))
    assert {r["doc_id"] for r in language_id.with_known_language(docs).collect()} == {held, 200}


def test_secrets_are_told_from_checksums(spark):
    draw = random.Random(8)
    code = lambda: "".join(draw.choices("0123456789abcdef", k=40))
    findings = spark.createDataFrame(
        [("the password=", code(), " and", 1) for _ in range(80)] + [("see commit ", code(), " and", 0) for _ in range(80)],
        "before string, value string, after string, is_secret int")
    docs = table(spark, [(1, f"set password={code()} now"), (2, f"in commit {code()} now"), (3, None), (4, "plain")])
    found = {r["doc_id"]: r["is_secret"] for r in secret_findings.find_secrets(docs, findings).collect()}
    assert found == {1: True, 2: False}


def test_token_files_are_counted_across_blocks(spark, tmp_path):
    wanted, draw = [], np.random.default_rng(0)
    for k, size in enumerate((5, 4001, 1000)):
        tokens = draw.integers(0, 4, size).astype("<u2")
        tokens.tofile(tmp_path / f"{k}.bin")
        start = 0
        for end in [*np.flatnonzero(tokens == 0), *([size] if tokens[-1] else [])]:
            wanted.append((k, start, int(end) - start))
            start = int(end) + 1
    rows = token_counts.count_tokens(spark, str(tmp_path), 0, block_bytes=64).orderBy("file", "document").collect()
    assert [(int(r["file"][-5]), r["start"], r["n_tokens"]) for r in rows] == wanted


def test_repetitive_text_is_searched_at_every_place(spark):
    same = "again " * 40
    docs = table(spark, [(1, "again " * 20000 + "end"), (2, "again " * 12), (3, "start " + "again " * 13)])
    items = spark.createDataFrame([("a", same), ("b", "again again end")], "item_id string, text string")
    found = {r["doc_id"]: (r["n_hit"], r["item_ids"]) for r in contamination.benchmark_overlap(docs, items).collect()}
    assert found == {1: (20001, ["a", "b"]), 2: (0, []), 3: (13, ["a"])}
