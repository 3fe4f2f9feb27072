"""Corpus operators against brute force, round trips and held-out text, with odd rows."""

from __future__ import annotations

import hashlib
import itertools
import json
import math
import os
import random
import re
import tempfile
import time
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from shoplens.llm import chat, packing, perplexity, secrets, token_counts, url_rules, warc
from shoplens.llm.components import connected_components
from shoplens.llm.decontamination import benchmark_hits
from shoplens.llm.near_duplicates import Similarity, near_duplicates
from shoplens.llm.repetition import repetition_measures
from shoplens.llm.tokens import encode
from shoplens.session import SHUFFLE_CLEANUP_CONF, checkpoint_root

DOCS = "doc_id long, text string, lang string, source string, n_chars int, spans string"
WORD = re.compile("[^\x20\x09-\x0D]+")
# Made up for the tests, none of them real.
KEY = "AKIA" + "Z9" * 9
HEX = "0123456789abcdef" * 2


def table(spark, texts, sources=("web", None, "books")):
    rows = [(i, t, "en", sources[i % len(sources)], len(t or ""), "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def prose(seed, n=120):
    pick = random.Random(seed)
    return [f"{pick.choice('abcdefg')}{pick.randrange(3000)}" for _ in range(n)]


def near_texts():
    texts = [None, "", " \n ", "Two words", "two WORDS"]
    for seed in range(12):
        base = prose(seed)
        texts.append(" ".join(base))
        for edits in range(1, 9):
            other = list(base)
            for k in range(edits):
                other[(7 * k * edits + 3) % len(other)] = f"edit{seed}{edits}{k}"
            texts.append(" ".join(other))
    return texts


def shingles(text, width):
    words = WORD.findall((text or "").lower())
    width = min(width, len(words))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set()


@pytest.mark.parametrize("tile", [2_000_000, 300])
def test_near_duplicates_match_all_pairs(spark, tile):
    texts = near_texts()
    sets = [shingles(t, 5) for t in texts]
    group = list(range(len(texts)))
    for x in range(len(texts)):
        for y in range(x):
            shared = len(sets[x] & sets[y])
            if shared and 100 * shared >= 80 * (len(sets[x]) + len(sets[y]) - shared):
                low, high = sorted((group[x], group[y]))
                group = [low if g == high else g for g in group]
    found = near_duplicates(table(spark, texts).union(table(spark, texts[:6])), rule=Similarity(tile_shingles=tile))
    assert {r.id: (r.n_shingles, r.component_id, r.kept) for r in found.collect()} == {
        i: (len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a int, b int"), "a", "b").collect()))
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


def test_repetition_matches_counted_windows(spark):
    phrase = " ".join(prose(1, 12))
    texts = [None, "", "a " * 300, f"{phrase}\n{' '.join(prose(2))}\n{phrase}\n", " ".join(prose(3)), "x\n\nx\n \nx # <é>"]
    for row in repetition_measures(table(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        words, seen, covered = WORD.findall(text), defaultdict(list), set()
        for i in range(len(words) - 7):
            seen[tuple(words[i:i + 8])].append(i)
        for places in seen.values():
            covered |= {i + k for i in places for k in range(8)} if len(places) > 1 else set()
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))
    kept = {r.doc_id for r in repetition_measures(table(spark, texts)).where("kept").collect()}
    assert kept == {3, 4}


def test_short_items_are_found_in_long_documents(spark):
    items = {1: " ".join(prose(50, 30)), 2: "only three words", 3: " ".join(prose(51, 500)), 4: None, 5: ""}
    cut = items[1].split()
    texts = [" ".join(prose(60, 4000) + cut + prose(61, 4000)), " ".join(prose(62, 300) + cut[:20] + prose(63, 90)),
             "here are Only Three words again", " ".join(prose(64, 77)) + " " + items[3], None, ""]
    found = benchmark_hits(table(spark, texts), spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, 1), (2, 2), (3, 3)}


def test_only_unseen_contents_are_scanned(spark):
    texts = [f'é password: "{"a" * 12}" and {KEY}', f"token=token: {HEX}", None, f"token=token: {HEX}", "short=1"]
    found, ledger = secrets.find_secrets(table(spark, texts))
    rows = found.select("doc_id", secrets.label(F.col("spans")).alias("s"),
                        secrets.masked(F.col("text"), F.col("spans"), "*").alias("m")).collect()
    got = {r.doc_id: (r.s, r.m) for r in rows}
    assert got[0] == ("assign:2:25,access:31:53", 'é *" and *')
    assert got[1] == got[3] == ("hex:13:45", "token=token: *") and got[2] == ("", None) and got[4] == ("", "short=1")
    assert ledger.count() == 4
    assert secrets.scan_new(table(spark, [*texts, "new"]), ledger=ledger).count() == 1
    assert secrets.scan_new(table(spark, texts), ledger=ledger, rule_version="next").count() == 4


def test_packing_places_every_token_once(spark):
    texts = [None, "", *[" ".join(prose(i, 10 + 40 * (i % 9))) for i in range(60)]]
    mix = packing.Mixture(sequence=256, window=4, queues=2)
    rows = packing.pack(table(spark, texts).repartition(3), mix=mix).collect()
    folder, pieces, filled = os.environ["TOKENIZER_DIR"], defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, r.length, r.ids_crc32))
        filled[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids, at = np.append(encode(folder, text), 1).astype("<u4"), 0
        for start, length, check in sorted(pieces[i]):
            assert start == at and check == zlib.crc32(ids[at:at + length].tobytes())
            at += length
        assert at == len(ids)
    for number, parts in filled.items():
        assert sum(n for _, n in parts) == 256 or number == max(filled)
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(parts), sorted(parts)[1:], strict=False))
    assert packing.pack(table(spark, texts).limit(0)).count() == 0


def test_windows_hold_the_target_mixture():
    runs = packing.deficit_rounds([700_000, 100_000, 200_001], [0.5, 0.25, 0.25], 1000)
    taken = np.zeros(3, dtype=int)
    for run in runs:
        assert tuple(taken) == run.start
        taken += run.windows * np.array(run.quota)
    assert tuple(taken) == (700_000, 100_000, 200_001) and runs[0].quota == (500, 250, 250) and len(runs) < 12


def test_sources_without_a_queue_keep_their_share(spark):
    names = [f"site{i:02}" for i in range(12)]
    docs = table(spark, [" ".join(prose(i, 60)) for i in range(240)], names).coalesce(1).sortWithinPartitions("source")
    mix = packing.Mixture(sequence=64, window=32, queues=2)
    rows = packing.pack(docs, mix=mix).collect()
    sizes, half = defaultdict(int), defaultdict(int)
    middle = max(r.sequence_id for r in rows) // 64 * 32
    for r in rows:
        sizes[r.doc_id % 12] += r.length
        half[r.doc_id % 12] += r.length * (r.sequence_id < middle)
    part = sum(half.values()) / sum(sizes.values())
    assert len(sizes) == 12 and all(abs(half[s] - part * sizes[s]) < 3 * 64 for s in sizes)
    places = sorted((r.sequence_id * 64 + r.offset, r.length) for r in rows)
    assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:], strict=False))

    aimed = packing.pack(docs, mix=packing.Mixture(sequence=64, window=32, queues=2, targets={"site07": 1.0})).collect()
    last = max(r.sequence_id for r in aimed if r.doc_id % 12 == 7)
    assert all(r.doc_id % 12 == 7 for r in aimed if r.sequence_id < last // 32 * 32)


def test_archives_round_trip(spark):
    page = "<p>" + "é" * 80
    rows = [(5, "http://a/", page), (2, None, page), (9, "http://b/ c\r\nX: 1", page), (1, "u", "x"), (3, "u", "x"), (4, "u", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("first", F.lit(1))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    found = warc.read_archives(warc.write_archives(pages, folder)).collect()
    assert {(r.page_id, r.record_type, r.refers_to) for r in found} == {
        (2, "response", None), (5, "revisit", 2), (9, "revisit", 2), (1, "response", None), (3, "response", None),
        (4, "response", None)}
    html = {i: (h or "").encode() for i, _, h in rows}
    assert all(r.intact and (r.payload_bytes, r.payload_digest) == (
        len(html[r.page_id]), hashlib.sha256(html[r.page_id]).hexdigest()) for r in found)


def test_limits_follow_from_lengths(spark):
    rows = [("en", 5, 2), ("en", 3000, 1), ("en", 70, 4), (None, 0, 3)]
    found = token_counts.context_limits(spark.createDataFrame(rows, "lang string, tokens long, n_docs long"))
    assert {(r.lang, r.context_limit): (r.n_longer, r.kept_tokens) for r in found.collect()} == {
        ("en", 5): (5, 35), ("en", 70): (1, 360), ("en", 3000): (0, 3290), (None, 0): (0, 0)}


def test_good_text_is_told_from_noise(spark):
    def good(seed):
        pick = random.Random(seed)
        return " ".join(f"{pick.choice(('the', 'a', 'one'))} {pick.choice(('cat', 'dog', 'bird'))} "
                        f"{pick.choice(('sees', 'likes'))} w{pick.randrange(900)}" for _ in range(30))

    texts = [good(i) for i in range(300)] + [" ".join(prose(i)) for i in range(60)] + [None, ""]
    trusted = spark.range(200).withColumnRenamed("id", "doc_id")
    found = {r.doc_id: r.kept for r in perplexity.classify_quality(table(spark, texts), trusted).collect()}
    assert sum(found[i] for i in range(200, 300)) >= 97 and not any(found[i] for i in range(300, 360))
    assert all(r.kept for r in perplexity.classify_quality(table(spark, texts), trusted.limit(0)).collect())


def test_every_trusted_document_teaches(spark):
    ids = spark.range(300_000).withColumnRenamed("id", "doc_id")
    last = [r.doc_id for r in ids.orderBy(F.xxhash64("doc_id").desc()).limit(60).collect()]
    rare = " ".join(prose(1, 40))
    text = F.when(F.col("doc_id").isin(last), rare).when(F.col("doc_id") < 0, " ".join(prose(2, 40))).otherwise("a b c")
    docs = ids.union(spark.createDataFrame([(-1,)], "doc_id long")).select("doc_id", text.alias("text"), F.lit("en").alias("lang"))
    scores = {r.doc_id: r.perplexity for r in perplexity.classify_quality(docs, ids).where(
        F.col("doc_id").isin([-1, *last])).collect()}
    assert len(scores) == 61 and max(scores[i] for i in last) < scores[-1] / 10


def test_every_trusted_document_sets_the_threshold_of_its_language(spark):
    texts = [" ".join(prose(i % 50)[:40] + prose(i)[:20]) for i in range(120)]
    docs = table(spark, texts).withColumn("lang", F.when(F.col("doc_id") < 7, "de").otherwise("en"))
    found = perplexity.classify_quality(docs, docs.where("doc_id < 100").select("doc_id")).toPandas()
    for _, rows in found.groupby("lang"):
        expected = 1.25 * np.quantile(rows.perplexity[rows.doc_id < 100], 0.99)
        assert rows.threshold.to_numpy() == pytest.approx(expected)


def kneser_ney(taught):
    """Perplexity of a text, straight from the formulas of the interpolated modified model of word pairs."""
    def discounts(counts):
        n = [list(counts).count(i) or 1 for i in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1])
        return [min(max(i + 1 - (i + 2) * y * n[i + 1] / n[i], 0.05), i + 0.95) for i in range(3)]

    def sequence(text):
        return [*WORD.findall(text or ""), None]

    pairs = Counter(pair for text in taught for pair in itertools.pairwise(sequence(text)))
    before, after = Counter(w for _, w in pairs), defaultdict(dict)
    for (v, w), count in pairs.items():
        after[v][w] = count
    low, high = discounts(before.values()), discounts(pairs.values())
    spare = sum(min(n, low[min(n, 3) - 1]) for n in before.values()) / len(pairs) / (len(before) + 1)

    def single(w):
        return spare + (before[w] - low[min(before[w], 3) - 1] if before[w] else 0) / len(pairs)

    def double(v, w):
        if v not in after:
            return single(w)
        seen, every = after[v].get(w, 0), sum(after[v].values())
        left = sum(high[min(n, 3) - 1] for n in after[v].values()) / every
        return (seen - high[min(seen, 3) - 1] if seen else 0) / every + left * single(w)

    def perplexity_of(text):
        words = sequence(text)
        logs = [math.log(single(words[0])), *(math.log(double(v, w)) for v, w in itertools.pairwise(words))]
        return math.exp(-sum(logs) / len(words))

    return perplexity_of


@pytest.mark.parametrize("common", [10**6, 50, 0])
def test_perplexity_follows_the_formulas(spark, common):
    texts = [" ".join(prose(i % 40)[:60] + prose(1000 + i)[:60]) for i in range(120)] + [None, "", "one", "a0 " * 500]
    docs = table(spark, texts + texts[:3]).union(table(spark, ["no id"]).withColumn("doc_id", F.lit(None).cast("long")))
    weights, unknown = perplexity.train(docs.where("doc_id < 80"))
    expected = kneser_ney(texts[:80])
    found = perplexity.perplexities(docs, weights, unknown, common).collect()
    assert len(found) == len(texts) + 4
    for r in found:
        text = "no id" if r.doc_id is None else (texts + texts[:3])[r.doc_id]
        assert r.n_words == len(WORD.findall(text or "")) and r.perplexity == pytest.approx(expected(text), rel=1e-4)


def test_finished_steps_leave_the_disks(spark):
    manager = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        files = manager.getAllFiles()
        return {(f := files.apply(i)).getPath(): f.length() for i in range(files.size()) if "shuffle_" in files.apply(i).getName()}

    def tables():
        found = Path(checkpoint_root(spark).removeprefix("file:"), "tables")
        return {p.name for p in found.iterdir()} if found.exists() else set()

    docs = table(spark, [" ".join(prose(i, 600)) for i in range(200)])
    files, folders = set(shuffled()), tables()
    perplexity.classify_quality(docs, docs.select("doc_id")).collect()
    for _ in range(40):   # Spark removes the files in the background
        left = sum(size for path, size in shuffled().items() if path not in files)
        if left < 100_000:
            break
        time.sleep(0.25)
    assert left < 100_000
    assert not [name for name in tables() - folders if name.startswith(("word", "contexts", "language-model"))]
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == "false"


def test_public_layouts_are_mapped(spark):
    # Chat turns made up for the test.
    chats = [({"id": "x", "source": None, "conversations": [
                  {"from": "human", "value": "Hi", "weight": 1}, {"from": "gpt", "value": "Yes", "weight": 0.5}]}, "Hi"),
             ({"instruction": "Add", "input": "1 2", "output": "Yes"}, "Add\n\n1 2"),
             ({"instruction": "Hi", "input": "", "output": "Yes", "my score": 3, "a": True}, "Hi"),
             ({"a": 1, "messages": [{"role": "user", "content": "Hi", "name": "n"}, {"role": "assistant", "content": "Yes"}]}, "Hi")]
    records = spark.createDataFrame([(i, json.dumps(c)) for i, (c, _) in enumerate(chats)], "id int, record string")
    rows = chat.format_chats(records).select("id", chat.read_turns(F.col("formatted")).alias("turns"),
                                             chat.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    for r in rows.collect():
        assert [tuple(t) for t in r.turns] == [("user", chats[r.id][1]), ("assistant", "Yes")] and r.learned == "Yes"


def test_layouts_become_the_same_turns(spark):
    odd = "\\### a </turn>\n\\h \\\\ ####"         # made-up text with control strings
    chats = [{"messages": [{"role": "user", "content": odd}, {"role": "assistant", "content": odd}]},
             {"conversations": [{"from": "user", "value": odd}, {"from": "assistant", "value": odd}]},
             {"prompt": odd, "completion": odd}, {"instruction": odd, "output": odd}, {"unknown": odd}]
    records = spark.createDataFrame([(i, json.dumps(c)) for i, c in enumerate(chats)] + [(5, None), (6, "{")],
                                    "id int, record string")
    rows = chat.format_chats(records).select("id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
                                             chat.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    for r in rows.collect():
        if r.id < 4:
            assert [tuple(t) for t in r.turns] == [("user", odd), ("assistant", odd)] and r.learned == odd
        else:
            assert r.formatted is None


def test_verdicts_reach_aliases(spark):
    link = '<link href="http://shop.net/es/1" rel="canonical">'
    rows = [(1, "http://x.org/a", link), (2, "http://y.org/b?q", None), (3, "http://z.org/c", None), (4, None, link),
            (5, "http://www.example.com/en/1", ""), (6, "http://EXAMPLE.com/en/2", ""), (7, "http://shop.net/es/1", ""),
            (8, "http://w.org/d", '<link rel="canonical" href="http://ok.com/1">'), (9, "http://ok.com/1", None)]
    redirects = spark.createDataFrame([("http://y.org/b?q", "http://x.org/a"), ("http://w.org/d", "http://v.org/"),
                                       ("http://v.org/", "http://shop.fr/x")], "source string, target string")
    found = url_rules.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), redirects=redirects)
    assert {r.page_id: (r.rule, r.verdict) for r in found.collect()} == {
        1: (None, "block"), 2: (None, "block"), 3: (None, "allow"), 4: (None, "allow"), 5: ("www.example.com/en/", "allow"),
        6: ("example.com/en/", "block"), 7: ("net/es/", "block"), 8: (None, "allow"), 9: ("com/", "allow")}


def test_relative_links_reach_aliases(spark):
    canonical, refresh = '<link rel="canonical" href="{}">', '<meta http-equiv="refresh" content="0; url={}">'
    links = [canonical.format("/es/a"), refresh.format("/es/a"), canonical.format("//shop.net/es/a"), canonical.format("../es/./a#q"),
             '<base href="//shop.net/es/">' + refresh.format("a"), canonical.format("a"), canonical.format("mailto:a@shop.net/es/a")]
    hosts = ["shop.net", "shop.net", "x.org", "shop.net", "y.org", "shop.net", "z.org"]
    rows = [(i, f"http://{host}/old/{i}", link) for i, (host, link) in enumerate(zip(hosts, links, strict=True))]
    rows += [(7, "http://shop.net/es/a", None), (8, "http://shop.net/moved", None)]
    redirects = spark.createDataFrame([("http://shop.net/moved", "es/a")], "source string, target string")
    found = url_rules.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), redirects=redirects)
    assert {r.page_id for r in found.collect() if r.verdict == "block"} == {0, 1, 2, 3, 4, 7, 8}


def test_pages_differ_by_their_query(spark):
    pages = [(1, "http://a.org/view?id=1", '<link rel="canonical" href="http://example.com/en/x">'),
             (2, "http://a.org/view?id=2", None), (3, "http://b.org/", '<link rel=canonical href="http://a.org/view?id=1#top">'),
             (4, "http://a.org/other", '<link rel=canonical href="view?id=1">'), (5, "http://example.com/en/x", ""),
             (6, "http://www.a.org/view?id=1", None)]
    found = url_rules.judge_urls(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()
    assert {r.page_id: r.verdict for r in found} == {1: "block", 2: "allow", 3: "block", 4: "block", 5: "block", 6: "block"}


def test_millions_of_blanks_are_encoded(spark):
    # Made up for the test.
    folder = os.environ["TOKENIZER_DIR"]
    plain = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    text = "a" + " " * 3_000_000 + "b"
    ids = plain.encode(text, add_special_tokens=False).ids
    assert encode(folder, text).tolist() == ids
    counted = token_counts.length_histogram(table(spark, [text, "b"])).collect()
    assert {(r.tokens, r.n_docs) for r in counted} == {(len(ids), 1), (1, 1)}


def test_pipeline_keeps_clean_documents(spark):
    item = " ".join(prose(900, 30))
    clean, folder = [" ".join(prose(i)) for i in range(100, 110)], tempfile.mkdtemp(prefix="run-", dir="/tmp")
    texts = [*clean, clean[0], " ".join([*prose(200), item]), "a b " * 90, None, f"{clean[1]} x {' '.join(prose(7))} {KEY}"]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = table(spark, texts)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == [c.split()[0] for c in DOCS.split(", ")], name
    rows = {r.doc_id: r.text for r in docs.collect()}
    assert set(rows) == {*range(10), 14} and rows[14].endswith(" [secret]")
