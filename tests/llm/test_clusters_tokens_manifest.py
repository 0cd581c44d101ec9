"""Clusters, token counts and hash trees against plain Python versions, on small made-up rows."""

import hashlib
import os

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from kiranalytics.llm import jobs, merkle_manifest, orchard_clusters, token_counts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
DOCS = "doc_id long, source string, lang string, n_chars long, text string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def brute_nearest(rows, centroids):
    far = ((rows[:, None] - centroids[None]) ** 2).sum(-1)
    return far.argmin(1), far.min(1)


def test_search_finds_the_nearest_centroid_and_ties_go_to_the_smaller_number():
    rng = np.random.default_rng(3)
    for width, spread in ((1, 3), (2, 4), (8, 50), (64, 40)):  # small spreads give many ties
        rows, centroids = rng.integers(-spread, spread, (500, width)), rng.integers(-spread, spread, (23, width))
        centroids[7] = centroids[2]
        got = orchard_clusters.nearest_centroids(rows, centroids)
        for a, b in zip(got, brute_nearest(rows, centroids)):
            assert (a == b).all()


def test_clusters_equal_a_plain_version_with_odd_rows(spark, tmp_path):
    rng = np.random.default_rng(5)
    good = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(0, 0.3, (300, 64)))]
    good += [good[4], (4, good[9][1]), (900, [0.0] * 64), (901, good[9][1])]  # repeated rows, ids and vectors
    odd = [(910, None), (911, []), (912, [1.0] * 63), (913, [float("nan")] * 64), (914, [None] * 64), (915, [float("inf")] * 64)]
    spark.createDataFrame(good + odd, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("x")).write.parquet(
        str(tmp_path / "embeddings.parquet"))
    rows = np.floor(np.array([v for _, v in good]) * 256).astype(int)
    order = sorted(range(len(good)), key=lambda i: (sha(f"2:{good[i][0]}"), rows[i].tolist()))
    centroids = rows[order[:40]]
    for _ in range(5):
        cluster, _ = brute_nearest(rows, centroids)
        centroids = np.array([rows[cluster == c].sum(0) // (cluster == c).sum() if (cluster == c).any() else centroids[c] for c in range(40)])
    cluster, distance = brute_nearest(rows, centroids)
    want = sorted((good[i][0], int(c), int(d), int(distance[cluster == c].sum()), int(distance.sum()), sha(",".join(map(str, centroids[c]))))
                  for i, (c, d) in enumerate(zip(cluster, distance)))
    assert sorted(map(tuple, jobs.clustered_embeddings(spark, str(tmp_path)).collect())) == want


def test_clusters_of_no_vectors(spark, tmp_path):
    spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    assert jobs.clustered_embeddings(spark, str(tmp_path)).count() == 0


TEXTS = [
    None, "", " ", "  ", "a", "a ", " a", "a  b   c", "\ta\nb\r\n", "\n", "▁", "a▁b ▁▁c", "<s> x </s> <unk> <0x0A>", "\x00a", "ﬁ Ａ é é",
    "漢字 かな交じり文", "😀😀 👩‍👩‍👧", "　x y", "the quick brown fox", "x" * 5000, "ab " * 5000, " " * 70, "Don't  stop-me 12345 3.14159",
]


def test_token_counts_equal_the_tokenizer(spark):
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rng = np.random.default_rng(1)
    letters = np.array(list("aetno  \n.▁é9漢"))
    texts = TEXTS + ["".join(rng.choice(letters, 60)) for _ in range(300)]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    got = dict(rows.select("i", token_counts.count_tokens(F.col("text"), MODEL)).collect())
    assert got == {i: len(tokenizer.encode(t or "")) for i, t in enumerate(texts)}
    assert rows.limit(0).select(token_counts.count_tokens(F.col("text"), MODEL)).count() == 0


def test_only_proved_words_are_looked_up():
    counter = token_counts.TokenCounter(MODEL)
    assert " the" in counter.whole and " " in counter.whole and " \n" not in counter.whole
    assert all(len(counter._tokenizer.encode(w[1:])) == 1 for w in counter.whole if w != " ")


def plain_proofs(docs):
    """Whole trees in memory: leaf, subroot, root, proof, folded root and result per document."""
    def field(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"

    def climb(nodes):
        levels = [nodes]
        while len(levels[-1]) > 1:
            levels.append([sha("".join(levels[-1][i : i + 2])) for i in range(0, len(levels[-1]), 2)])
        return levels

    def steps(levels, i):
        for level in levels[:-1]:
            yield i & 1, (level[i ^ 1 : (i ^ 1) + 1] or [""])[0]
            i >>= 1

    groups = {}
    for d in docs:
        groups.setdefault(d[2], []).append(("".join(map(field, d)) and sha("".join(map(field, d))), d))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    for g in names:
        groups[g].sort(key=lambda x: (x[1][0] is not None, x[1][0] or 0, x[0]))
    trees = [climb([leaf for leaf, _ in groups[g]]) for g in names]
    top = climb([t[-1][0] for t in trees])
    for n, g in enumerate(names):
        for i, (leaf, d) in enumerate(groups[g]):
            path = [*steps(trees[n], i), *steps(top, n)]
            shown = list(d)
            if d[0] is not None and jobs_crc(d[0]) % 7 == 0 and d[3] is not None:
                shown[3] += 1
            node = sha("".join(map(field, shown)))
            for is_right, other in path:
                node = sha(other + node if is_right else node + other)
            yield d[0], leaf, trees[n][-1][0], top[-1][0], sha("".join(o for _, o in path)), node, node == top[-1][0]


def jobs_crc(doc_id):
    import zlib

    return zlib.crc32(str(doc_id).encode())


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 700, None: 3, "é": 1, "de": 257, "z": 2, "fr": 256}])
def test_proofs_equal_whole_trees(spark, tmp_path, sizes):
    docs = []
    for lang, n in sizes.items():
        docs += [(len(docs) * 3 + i, "s" if i % 5 else None, lang, i if i % 4 else None, f"text é {i}" if i % 6 else None) for i in range(n)]
    if len(docs) > 1:
        docs += [docs[5], (docs[6][0], "other", "en", 1, ""), (None, None, "en", 2, "x"), (None, None, "en", 3, "y")]
    spark.createDataFrame(docs, DOCS).withColumn("tree", F.lit(1)).write.parquet(str(tmp_path / "documents.parquet"))
    got = jobs.sealed_documents(spark, str(tmp_path)).select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified").collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, plain_proofs(docs)))
    assert len(docs) == 1 or {r.verified for r in got} == {True, False}


def test_no_rows_have_no_proofs(spark):
    none = spark.createDataFrame([], "group string, key long, digest string, claimed string")
    assert merkle_manifest.prove_rows(none).count() == 0
