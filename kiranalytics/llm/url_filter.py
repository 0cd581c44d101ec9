"""Judge URLs by host and path rules and by a list of unwanted addresses.

Every rule or listed address is a text key. The keys are put into a blocked
Bloom filter: a key sets one bit in each of the eight words of one block. A URL
is taken apart into the keys that could fit it (each parent domain with each
path prefix as long as some rule's path, and its canonical form). Only keys
whose bits are all set go on to a hash join with the real keys, which removes
the filter's false positives. The filter has a fixed number of blocks, so it
is broadcast at any size of list; a longer list only passes more false hits.

A URL without ``://`` or a null one has an empty host and path: no rule fits
it, and it is listed only if its text is. Repeated rows are judged alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiranalytics.llm.bloom import bloom_filter, possible_hits

#: Query parameters that name a referrer or campaign and not the page.
TRACKING = r"(?i)^(utm_[a-z]+|ref|fbclid|gclid)(=|$)"


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return _lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _lower(c: Column) -> Column:
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def canonical_url(url: Column) -> Column:
    """Host without ``www.`` and port, path without a closing slash, and the sorted query without tracking parts."""
    host = F.regexp_replace(F.regexp_replace(host_of(url), r"^www\.", ""), r":(80|443)$", "")
    path = F.regexp_replace(path_of(url), r"/+$", "")
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    parts = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING)))
    whole = F.concat(host, path, F.when(F.size(parts) > 0, F.concat(F.lit("?"), F.array_join(parts, "&"))).otherwise(""))
    return F.when(url.contains("://"), whole).otherwise(url)


def junk_addresses(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Canonical addresses (column ``url``) of which every page met is junk.

    Junk repeats itself (50 words or more, and under half of the pairs of neighbouring
    words are distinct) or is full of marks (three in a row, three times in ten words).
    """
    text = F.trim(F.regexp_replace(html, r"(?s)<(script|style|nav|footer)\b.*?</\1>|<[^>]*>|\s+", " "))
    words = pages.select(canonical_url(F.col(url)).alias("url"), text.alias("text")).withColumn("words", F.split("text", " +"))
    pairs = F.zip_with("words", F.slice("words", F.lit(2), F.size("words")), lambda a, b: F.concat_ws(" ", a, b))
    repeats = (F.size("words") >= 50) & (F.size(F.array_distinct(pairs)) < 0.5 * F.size("words"))
    marked = F.regexp_count("text", F.lit(r"([\p{P}\p{S}])\1\1")) >= 0.3 * F.size("words")
    judged = words.select("url", F.coalesce(repeats | marked, F.lit(False)).alias("junk"))
    return judged.groupBy("url").agg(F.bool_and("junk").alias("junk")).where("junk").select("url")


def judge_urls(pages: DataFrame, rules: DataFrame, listed: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``listed`` and ``verdict`` to every row.

    ``rules`` has ``rule`` (a domain and a path prefix, like ``net/``) and
    ``verdict``; of the rules that fit, the longest decides. Elsewhere a URL is
    blocked if ``listed`` (column ``url``, any spelling) has its canonical form.
    Rules are few and written by hand; the list may be of any length.
    """
    columns = [c for c in pages.columns if c not in {"host", "path", "rule", "listed", "verdict"}]
    parts = pages.select(*columns, host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    named = rules.select("rule", F.col("verdict").alias("rule_verdict")).where(F.col("rule").isNotNull()).dropDuplicates(["rule"])

    places = parts.select("host", "path").where(F.col("host") != "").distinct()
    lengths = named.select(F.collect_set(F.length("rule") - F.instr("rule", "/") + 1).alias("lengths"))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = (
        places.crossJoin(F.broadcast(lengths))
        .withColumn("length", F.explode(F.filter("lengths", lambda n: n <= F.length("path"))))
        .select("host", "path", F.explode(domains).alias("domain"), F.substring(F.col("path"), F.lit(1), F.col("length")).alias("prefix"))
        .select("host", "path", F.concat("domain", "prefix").alias("key"))
    )
    ruled = (
        possible_hits(fitting, "key", bloom_filter(named, "rule"))
        .join(named, F.col("key") == F.col("rule"))
        .groupBy("host", "path")
        .agg(F.max_by(F.struct("rule", "rule_verdict"), F.length("rule")).alias("__best"))
    )

    addresses = listed.select(canonical_url(F.col("url")).alias("address")).where(F.col("address").isNotNull()).distinct()
    seen = parts.select(F.col(url).alias("__spelling"), canonical_url(F.col(url)).alias("address")).distinct()
    on_list = (
        possible_hits(seen, "address", bloom_filter(addresses, "address"))
        .join(addresses, "address", "left_semi")
        .select("__spelling", F.lit(True).alias("listed"))
    )
    judged = parts.join(ruled, ["host", "path"], "left").join(on_list, F.col(url) == F.col("__spelling"), "left")
    hit = F.coalesce("listed", F.lit(False))
    return judged.select(
        *columns, "host", "path", F.col("__best.rule").alias("rule"), hit.alias("listed"),
        F.coalesce("__best.rule_verdict", F.when(hit, F.lit("block")).otherwise(F.lit("allow"))).alias("verdict"),
    )
