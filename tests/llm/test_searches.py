"""Searches and URL rules against brute force, on small made-up rows."""

import numpy as np
import pytest

from kiranalytics.llm import hamming_search, search_blocks, url_filter, vantage_search


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(2)
    data = rng.normal(size=(700, 24))
    data[300:340] = data[7]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)]
    odd = [(1000, None), (1001, [0.0] * 24), (1002, [float("nan")] * 24), (1003, [None] * 24), (None, rows[0][1]), rows[5]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    return data, search_blocks.usable_vectors(table, "vec_id", "embedding")


def expected(scores, queries, k):
    ids = np.arange(scores.shape[1])
    return {q: [int(i) for i in np.lexsort((ids, row)) if i != q][:k] for q, row in zip(queries, scores)}


def found(result):
    out = {}
    for r in result.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append(r.vec_id)
    return out


def test_vantage_trees_are_exact_and_relaxed_ones_near(vectors):
    data, table = vectors
    queries = np.arange(0, 700, 20)
    want = expected(-np.einsum("ij,kj->ik", data[queries], data), queries, 20)
    asked = table.where("id % 20 = 0")
    assert found(vantage_search.nearest_vectors(table, asked, 20)) == want
    near = found(vantage_search.nearest_vectors(table, asked, 20, relax=1.5))
    assert np.mean([len(set(near[q]) & set(want[q])) / 20 for q in want]) > 0.5
    assert vantage_search.nearest_vectors(table.limit(0), asked.limit(0), 20).count() == 0


def test_binary_codes_are_exact(vectors):
    data, table = vectors
    queries, bits = np.arange(0, 700, 20), data > 0
    codes = hamming_search.sign_codes(table, 24)
    got = found(hamming_search.nearest_codes(codes, codes.where("id % 20 = 0"), 24, 20))
    assert got == expected((bits[queries][:, None] != bits[None]).sum(axis=2), queries, 20)


def test_longest_rule_decides_and_listed_addresses_are_blocked(spark):
    urls = {
        1: "https://A.Example.org/en/17", 2: "http://example.org/en/2", 3: "http://notexample.net/x?utm_source=a", 4: None,
        5: "no address", 6: "http://x.com/de/1#top", 7: "http://notexample.net/y", 8: "ftp://org", 9: "http://www.notexample.net:80/x/",
    }
    pages = spark.createDataFrame([(k, u, "mine") for k, u in urls.items()], "page_id long, url string, host string")
    rules = spark.createDataFrame([("org/", "allow"), ("example.org/en/1", "block"), ("com/de/", "block")], "rule string, verdict string")
    listed = spark.createDataFrame([("http://notexample.net/x",), (None,)], "url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules, listed).collect()}
    assert got == {
        1: ("a.example.org", "/en/17", "example.org/en/1", "block"), 2: ("example.org", "/en/2", "org/", "allow"),
        3: ("notexample.net", "/x", None, "block"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
        6: ("x.com", "/de/1", "com/de/", "block"), 7: ("notexample.net", "/y", None, "allow"), 8: ("org", "", None, "allow"),
        9: ("www.notexample.net:80", "/x/", None, "block"),
    }
