"""Operations on texts against plain Python versions. All texts, credentials and chat turns here are made up."""

import itertools
import math
import os
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kiranalytics.llm import chat_format, gated_network, jobs, language_model, packing, quality_model, secret_scan, shingle_join, source_mix, url_filter
from kiranalytics.llm import words as word_hashes
from kiranalytics.llm.words import words_of

TEXTS = [
    None, "", " \n\t ", "one", "one two three four", "The cat sat on the mat and the dog lay on the rug today",
    "the cat sat on the mat and the dog lay on the rug today", "Ünïcode wörter über straße " * 3, "a b c\x0bd\x0ce\rf g",
    "word " * 3000, "the cat sat on the mat and the dog lay on the rug", "cat " * 4,
]


def documents(spark, texts=TEXTS):
    rows = [(i, t, ("s1", "s2", None)[i % 3], "mine") for i, t in enumerate([*texts, *texts[-2:]])]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string")


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


def test_secrets_match_the_patterns_and_entropy_adds_more(spark):
    texts = [
        'password = "hunter42x" é token:abc', "x AKIA" + "A1B2" * 4 + " y", "deadbeef" * 4, "secret: token=abcdef",
        "k q7Zp3LxV9bTn5RwY2mKd8JcF end", "id 123e4567-e89b-12d3-a456-426614174000 end", None, "", "Passwd='short'",
    ]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    spans = {r.doc_id: r.s for r in secret_scan.scan_secrets(docs).select("doc_id", secret_scan.span_list(F.col("secrets")).alias("s")).collect()}
    assert spans[0] == "assign:0:21"
    assert spans[1] == "access:2:22" and spans[2] == "hex:0:32" and spans[3] == "assign:0:20"
    assert spans[4] == "entropy_text:2:26" and spans[5] == "" and spans[6] == spans[7] == "" and spans[8] == ""
    clean = {r.doc_id: r.text for r in secret_scan.redact_secrets(docs).collect()}
    assert clean[1] == "x [secret] y" and clean[5] == texts[5] and clean[6] is None


def test_lower_case_keys_behind_a_word_are_secrets(spark):
    """The keys are made up."""
    texts = ["k key-3ax6xnjp29jd6fds4gc373sgvjxteol0 end", "k sk-q7w8zr2m4k9x1v5t3b6n0hpy end", "see /blog/quick-brown-fox-jumps/20481 now"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in secret_scan.redact_secrets(docs).collect()}
    assert clean == {0: "k [secret] end", 1: "k [secret] end", 2: texts[2]}


def test_only_addresses_of_junk_are_blocked(spark, tmp_path):
    """Made-up pages: a clean one met under two spellings, one that repeats itself and one full of marks."""
    clean = "<p>" + " ".join(f"word{i}" for i in range(80)) + "</p>"
    rows = [("a/en/7", clean), ("a/en/7/#top", clean), ("b/en/8", "<p>buy now " * 60), ("c/en/9", "<p>so%%% many### marks***"), ("d/en/1", None)]
    pages = [(i, f"http://{u}", html) for i, (u, html) in enumerate(rows)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    found = {r.page_id: r.verdict for r in jobs.judged_pages(spark, str(tmp_path)).collect()}
    assert found == {0: "allow", 1: "allow", 2: "block", 3: "block", 4: "allow"}


def test_near_duplicates_match_brute_force(spark):
    base = [f"w{i}" for i in range(60)]
    copies = [" ".join(base[:i] + ["new"] + base[i + 1 :]) for i in range(0, 60, 6)]
    rows = documents(spark, [*TEXTS, " ".join(base), *copies, " ".join(base[:45])]).collect()
    sets = []
    for r in rows:
        w = words(r.text)
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    root = list(range(len(rows)))
    for _ in rows:
        for a, b in itertools.combinations(range(len(rows)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    got = shingle_join.near_duplicates(documents(spark, [*TEXTS, " ".join(base), *copies, " ".join(base[:45])])).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_packing_keeps_every_token(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, docs = Tokenizer.from_file(path), documents(spark)
    pieces = packing.pack_documents(docs.coalesce(1), path, window=64).collect()
    for r in docs.collect():
        own = sorted((p for p in pieces if p.doc_id == r.doc_id), key=lambda p: p.start)
        want = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        assert b"".join(bytes(p.ids) for p in own) == want and own[0].doc_tokens == len(want) // 4
    lengths = []
    for _, group in itertools.groupby(sorted(pieces, key=lambda p: (p.sequence_id, p.offset)), lambda p: p.sequence_id):
        at = 0
        for p in group:
            assert p.offset == at
            at += p.length
        lengths.append(at)
    assert sum(n != 64 for n in lengths) <= 6 and all(n & (n - 1) == 0 for n in lengths)


def test_word_frequencies_count_every_document(spark):
    texts = [f"Common common only{i}" for i in range(100)] + [None, "", "other"]
    frequency, size = packing.word_frequencies(spark.createDataFrame([(t,) for t in texts], "text string"), "text")
    slot = lambda word: int(words_of(pa.array([word])).hashes[0] % packing.SLOTS)
    assert frequency[slot("common")] == 100
    assert frequency.sum() == 201
    assert size == sum(len(t or "") for t in texts)


def test_short_texts_take_little_memory_to_hash(monkeypatch):
    tables = {}
    monkeypatch.setattr(word_hashes, "_TABLES", tables)
    words_of(pa.array(["some words"]))
    assert tables and all(len(t) <= 32 for t in tables.values())


def test_forgotten_words_keep_their_tokens(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED", 20)
    tokens = packing.WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for i in range(20):
        text = " ".join(["always", *(f"word{j}" for j in range(5 * i, 5 * i + 12))])
        words = words_of(pa.array([text]))
        found = tokens.of(words, *np.unique(words.hashes, return_index=True, return_inverse=True))
        assert found == [np.array(tokens.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()]
        assert len(tokens.hashes) <= 20 + 13


def test_words_of_one_document_take_little_memory_in_the_index():
    texts = [" ".join([f"shared{i % 100}", *(f"own{i}x{j}" for j in range(300))]) for i in range(600)]
    shard = packing.Shard()
    for i in range(0, len(texts), 100):
        words = words_of(pa.array(texts[i : i + 100]))
        hashes, inverse = np.unique(words.hashes, return_inverse=True)
        shard.add(list(range(i, i + 100)), [b""] * 100, hashes, inverse, words)
    tracemalloc.start()
    index = shard.neighbours()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.flatnonzero(index.scores(5)).tolist() == list(range(5, 600, 100))
    assert peak < 50 * 600 * 300


def test_related_documents_share_sequences_wherever_they_lie(spark):
    """Made-up texts about 40 subjects; the two of each lie megabytes and partitions apart."""
    rng = np.random.default_rng(4)
    subject = lambda i: " ".join(f"s{i}x{int(x)}" for x in rng.permutation(30))
    filler = [" ".join(f"w{int(x)}" for x in rng.integers(0, 5000, 40_000)) for _ in range(12)]
    texts = [*map(subject, range(40)), *filler, *map(subject, range(40))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartitionByRange(2, "doc_id")
    pieces = packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), window=512).collect()
    at = {}
    for p in pieces:
        at.setdefault(p.doc_id, set()).update((p.sequence_id, p.sequence_id + 1))
    assert sum(bool(at[i] & at[i + 52]) for i in range(40)) >= 38


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "w " * (1 + i % 17), f"s{i % 4}" if i % 4 else None) for i in range(2000)] + [(9999, None, "s1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = source_mix.mix_sources(docs).collect()
    assert len(mixed) == len(rows)
    total = sum(r.size for r in mixed)
    for source, weight in zip(("s1", "s2", "s3", None), (5, 2, 1, 5)):
        own = [r for r in mixed if r.source == source]
        target = min(3 * own[0].source_size, total * weight / 13)
        assert own[0].target == pytest.approx(target)
        assert sum(r.copies * r.size for r in own) == pytest.approx(target, rel=0.02)
        assert max(r.copies for r in own) <= 3
    assert source_mix.mix_sources(docs.limit(0)).count() == 0
    assert source_mix.mixed_documents(docs).columns == docs.columns


def test_few_long_documents_keep_every_source_near_its_target(spark):
    sizes = [9000, 7000, 5200, 3100, 2500, 1900, 900, 870, 640, 500, 410, 330, 250, 180, 120, 70, 40, 25, 10, 5, 1]
    rows = [(i * 100 + j, "w " * (n + i), f"s{i}" if i else None) for i in range(7) for j, n in enumerate(sizes)]
    docs = spark.createDataFrame([*rows, (None, "", "s1"), (5, "alone " * 10, "t")], "doc_id long, text string, source string")
    mixed = source_mix.mix_sources(docs).collect()
    assert len(mixed) == len(rows) + 2
    for source in {r.source for r in mixed} - {"t"}:
        own = [r for r in mixed if r.source == source]
        assert sum(r.copies * r.size for r in own) == pytest.approx(own[0].target, rel=0.02)
    assert all(0 <= r.copies <= 3 for r in mixed)
    again = source_mix.mix_sources(docs.repartition(5)).collect()
    assert Counter((r.doc_id, r.copies) for r in again) == Counter((r.doc_id, r.copies) for r in mixed)


def test_base_scores_and_held_out_likelihood(spark):
    texts = [*TEXTS, *(f"{a} likes {b} because {a} is kind" for a in ("ann", "bob", "cid") for b in ("dan", "eve", "flo", "gus"))]
    docs = documents(spark, texts)
    got = {r.doc_id: r for r in language_model.score_documents(docs, F.col("doc_id") % 7 != 2).collect()}
    rows = docs.collect()
    counts = Counter(w for r in rows if r.doc_id % 7 != 2 for w in [*words(r.text), None])
    total, distinct = sum(counts.values()), len(counts)
    for r in rows:
        tokens = [*words(r.text), None]
        want = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens)
        assert got[r.doc_id].base_score == pytest.approx(want)
        assert (got[r.doc_id].n_tokens, got[r.doc_id].n_known) == (len(tokens), sum(w in counts for w in tokens))
        assert got[r.doc_id].score < 0


def test_every_window_is_learned_from():
    """Words that occur in one window alone change their own weights; the first window only moves the outputs."""
    weights = gated_network.initial_weights(np.ones(gated_network.CLASS_WORDS + 32), 1)
    words = np.repeat(np.arange(20), gated_network.STEPS)
    streams, gated_network.STREAMS = gated_network.STREAMS, 1
    try:
        trainer = gated_network.Trainer(weights)
        trainer.learn(words)
    finally:
        gated_network.STREAMS = streams
    changed = np.abs(trainer.weights["inputs"] - weights["inputs"]).max(axis=1) > 0
    assert changed[1:20].all() and not changed[20:].any()


def test_gradients_equal_differences_of_the_loss():
    rng = np.random.default_rng(4)
    weights = gated_network.initial_weights(rng.integers(1, 9, 2 * gated_network.CLASS_WORDS + 32), 2)
    weights = {k: w + rng.normal(size=w.shape).astype(np.float32) * 0.1 for k, w in weights.items()}
    words = rng.integers(0, 2 * gated_network.CLASS_WORDS + 32, (8, 6))
    start = np.zeros((8, gated_network.HIDDEN), np.float32)
    grads, _ = gated_network._gradients(weights, words, start)

    def loss(weights):
        """Mean surprise at every word but the first, which opens its text."""
        total = 0.0
        for text in words:
            bounds = np.array([0, len(text) - 1])
            total -= gated_network.score_texts(weights, text[1:], bounds, int(text[0])).sum()
        return total / (len(words) * (words.shape[1] - 1))

    for name, grad in grads.items():
        direction = grad / np.linalg.norm(grad)
        up, down = ({**weights, name: weights[name] + sign * np.float32(0.02) * direction} for sign in (1, -1))
        assert (loss(up) - loss(down)) / 0.04 == pytest.approx(np.linalg.norm(grad), rel=0.02)


def test_rows_are_summed_for_every_word():
    rng = np.random.default_rng(3)
    words, rows = rng.integers(0, 40, 300) ** 2 // 40, rng.normal(size=(300, 5))
    present, sums = gated_network._sums_by_word(words, rows)
    assert present.tolist() == sorted(set(words.tolist()))
    assert np.allclose(sums, [rows[words == w].sum(axis=0) for w in present])


def test_quality_separates_repetition_from_prose(spark):
    rng = np.random.default_rng(3)
    prose = [" ".join(f"w{int(x)}" for x in rng.integers(0, 500, 80)) for _ in range(150)]
    junk = [" ".join([f"w{int(x)}"] * 80) for x in rng.integers(0, 500, 150)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*prose, *junk, None])], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") < 150).cast("int").alias("quality")).where("doc_id < 300")
    model = quality_model.fit_quality(docs, labels.where("doc_id % 5 <> 0"), F.col("doc_id") % 4 == 1)
    scored = docs.select("doc_id", quality_model.quality_score(model, F.col("text")).alias("s")).collect()
    held_out = [(r.s >= 0.3) == (r.doc_id < 150) for r in scored if r.doc_id % 5 == 0 and r.doc_id < 300]
    assert np.mean(held_out) > 0.95 and all(0 <= r.s <= 1 for r in scored)
    empty = quality_model.fit_quality(docs, labels.limit(0), F.col("doc_id") % 4 == 1)
    assert docs.select(quality_model.quality_score(empty, F.col("text"))).first()[0] == 0.5


def cheapest(roles):
    """Least cost of a repair, by trying all sequences of steps."""
    best = {0: 0.0}
    for role in roles:
        costs = chat_format.step_costs(role)
        after = {}
        for step, cost in zip(chat_format.STEPS, costs):
            if step[0] in best:
                after[step[1]] = min(after.get(step[1], 9e9), best[step[0]] + cost)
        best = after
    return min(best.values())


def test_chats_are_legal_and_cheapest_however_they_are_cut(spark):
    known = ["system", "user", "assistant", "tool", None]
    rng = np.random.default_rng(1)
    rows = [(c, t, known[int(rng.integers(5))], f"<|user|> {t}") for c in range(12) for t in range(int(rng.integers(1, 9)))]
    rows += [(99, t, "user", None) for t in range(25)] + [(None, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    whole, cut = (chat_format.format_chats(turns, run_rows=n).orderBy("place").collect() for n in (10_000, 4))
    for result in (whole, cut):
        for conv, group in itertools.groupby(result, lambda r: r.conv_id):
            group, cost = list(group), 0.0
            for r in group:
                cost += {"merge": 1.0, "insert": 3.0}.get(r.action, 0.0) + (2.0 if r.new_role != r.role else 0.0)
            roles = [known.index(r.role) + 1 if r.role in known[:3] else 0 for r in group]
            assert cost == cheapest(roles)
            shown = re.findall(r"<\|(\w+)\|>", "".join(r.rendered for r in group))
            shown = shown[1:] if shown[0] == "system" else shown
            assert shown == [("user", "assistant")[i % 2] for i in range(len(shown))]
    assert len(whole) == len(cut) == len(rows)


def test_longest_rule_decides_and_the_list_blocks_the_rest(spark):
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "allow", "com/de/": "block"}
    urls = [
        "http://example.org/es/x", "https://Sub.Example.ORG/es/", "http://example.org/en/12?q=1", "http://notexample.org/es/", "x.com/de/",
        "http://a.com/de/#top", "http://a.com/fr", "http://b.net/bad?b=2&a=1", "http://b.net/bad?a=1&b=2", "http://com/de/1", "", None, "http://", "http://b.net/good",
    ]
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate([*urls, urls[0]])], "page_id long, url string, best string")
    listed = spark.createDataFrame([("http://b.net/bad?b=2&a=1",), ("http://example.org/en/12?q=1",), (None,)], "url string")
    table = spark.createDataFrame(list(rules.items()), "rule string, verdict string")
    got = url_filter.judge_urls(pages, table, listed).collect()
    assert len(got) == len(urls) + 1 and all(r.best == "mine" for r in got)
    for r in got:
        after = (r.url or "").split("://", 1)[1] if "://" in (r.url or "") else ""
        host = re.split("[/?#]", after)[0]
        path = re.split("[?#]", after[len(host):])[0]
        host = host.lower()
        fitting = [k for k in rules if f".{host}".endswith("." + k.split("/")[0]) and path.startswith(k[k.index("/"):])]
        rule = max(fitting, key=len, default=None)
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == (rules[rule] if rule else "block" if "/bad" in path else "allow")
    assert url_filter.judge_urls(pages.limit(0), table, listed).count() == 0
