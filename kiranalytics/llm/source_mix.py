"""Mix sources of documents to target weights by systematic sampling.

Weights are dealt to the sources in code-point order, null last, and turned
into target sizes in words. No target exceeds ``most`` times its source; what a
capped source leaves over goes to the others by weight. Within a source every
document expects target / source size copies. These expectations are summed up
over the documents, shorter ones first, one random offset is added, and a
document is taken once for every whole number that its part of the sum crosses.
So counts differ from expectation by less than one copy anywhere along the
sizes. Of a number of random offsets each source takes the one that brings its
words nearest to the target.

Where a few long documents weigh much, one copy more or less would miss the target.
So a document that is long against its source's target expects a whole number of
copies, which no offset changes: from the longest on, the number that keeps the words
taken nearest to the source's share. The shorter documents then make up the difference.

The running sum is exact without ordering a whole source in one task: documents
are numbered within chunks of similar size, and a chunk starts where the counts
of the chunks before it end.

A null or empty text has size 0 and is sampled like any other. Repeated rows
count separately. An empty table gives an empty result.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiranalytics.sources.storage import cut_lineage

#: Chunks of equal size class into which the documents of one source are dealt.
SALTS = 32

#: Random offsets tried for each source.
OFFSETS = 32

#: Size classes for each doubling of a document's words.
CLASSES = 8

#: A document is long if it has more than about this part of its source's target.
LONG = 0.02


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """One row per source: ``source``, ``source_size`` and ``target``.

    ``sizes`` has ``source`` and ``size`` per document. A level L is found for
    which min(most * size, L * weight) adds up to the size of everything: it is
    the largest of the levels that follow from taking the first sources, by the
    level at which they are full, as capped and the others as not.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("place"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    limit = F.col("source_size") * F.lit(float(most))
    filled = Window.orderBy("full_at", F.asc_nulls_last("source"))
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    after = filled.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return (
        per_source.withColumn("place", (place % len(weights) + 1).cast("int"))
        .withColumn("weight", weight)
        .withColumn("full_at", limit / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least(limit, F.coalesce(F.col("level") * F.col("weight"), limit)).alias("target"))
    )


def size_class(size: Column) -> Column:
    """Classes of similar sizes, the longest documents in the highest."""
    return F.floor(F.log2(size + 1) * CLASSES).cast("int")


def _whole_copies(most: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Function that gives every long document of one source a whole number of copies."""
    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "number"], ascending=False)
        wanted, copies = 0.0, []
        for size, share in zip(rows["size"].tolist(), rows["share"].tolist()):
            wanted += share * size
            copies.append(min(max(round(wanted / size), 0), int(most)))
            wanted -= copies[-1] * size
        return rows[["source", "number", "size"]].assign(whole=copies)

    return choose


def mix_sources(
    docs: DataFrame,
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    most: float = 3.0,
    seed: int = 1,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to every document.

    The same input gives the same copies again. Columns of these names are
    replaced, and names that start with two underscores are used in between.
    """
    columns = [c for c in docs.columns if c not in {"size", "source_size", "target", "copies"}]
    order = [c for c in ("doc_id",) if c in columns] + ["__tie"]
    sized = docs.select(*columns, word_count(F.col(text)).alias("size"), F.xxhash64(text).alias("__tie")).withColumns({
        "__class": size_class(F.col("size")),
        "__salt": F.pmod(F.xxhash64(*order), F.lit(SALTS)).cast("int"),
    })
    chunk = ["__source", "__class", "__salt"]
    counts = cut_lineage(
        sized.groupBy(F.col(source).alias("__source"), "__class", "__salt").agg(F.count(F.lit(1)).alias("__rows"), F.sum("size").alias("size")),
        "mix-chunks",
    )
    earlier = Window.partitionBy("__source").orderBy("__class", "__salt").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(counts.select(F.col("__source").alias("source"), "size"), weights, most)
    starts = counts.withColumn("__before", F.coalesce(F.sum("__rows").over(earlier), F.lit(0))).drop("size", "__rows")
    starts = cut_lineage(starts.join(targets, F.col("__source").eqNullSafe(F.col("source"))).drop("source"), "mix-starts")

    same = F.col(f"docs.{source}").eqNullSafe(F.col("starts.__source"))
    same = same & (F.col("docs.__class") == F.col("starts.__class")) & (F.col("docs.__salt") == F.col("starts.__salt"))
    joined = sized.alias("docs").join(starts.alias("starts"), same).select(
        *[f"docs.{c}" for c in [*columns, "size", "__tie", "__class", "__salt"]], "starts.__source", "__before", "source_size", "target"
    )
    number = F.col("__before") + F.row_number().over(Window.partitionBy(*chunk).orderBy("size", *order))
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    is_long = (F.col("size") > 0) & (F.col("__class") > size_class(F.col("target") * LONG))
    numbered = joined.withColumns({"__number": number, "__share": share, "__long": is_long})

    slim = cut_lineage(numbered.select("__source", "__number", "__share", "__long", "size", "target", "source_size"), "mix-sizes")
    long = slim.where("__long").select(
        F.col("__source").alias("source"), F.col("__number").alias("number"), "size", F.col("__share").alias("share")
    )
    source_type = long.schema["source"].dataType.simpleString()
    whole = cut_lineage(
        long.groupBy("source").applyInPandas(_whole_copies(most), f"source {source_type}, number long, size long, whole long"),
        "long-documents",
    )
    settled = whole.groupBy("source").agg(F.sum("size").alias("long_size"), F.sum(F.col("whole") * F.col("size")).alias("long_taken"))
    short_size = F.col("source_size") - F.coalesce("long_size", F.lit(0))
    missing = F.col("target") - F.coalesce("long_taken", F.lit(0))
    rest = F.when(short_size > 0, F.greatest(F.lit(0.0), F.least(F.lit(float(most)), missing / short_size))).otherwise(0.0)
    shares = cut_lineage(
        targets.join(settled.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left").select(
            F.col("source").alias("__of"), rest.alias("__rest"), missing.alias("__missing")
        ),
        "mix-shares",
    )

    offsets = [random.Random(seed * OFFSETS + i).random() for i in range(OFFSETS)]
    misses = [
        F.struct(F.abs(F.sum(F.col("size") * _copies(F.lit(u))) - F.first("__missing")).alias("miss"), F.lit(u).alias("offset"))
        for u in offsets
    ]
    of_source = F.col("__source").eqNullSafe(F.col("__of"))
    best = slim.where("not __long").join(shares, of_source).groupBy("__of", "__rest").agg(
        F.array_min(F.array(*misses))["offset"].alias("__offset")
    )
    best = cut_lineage(best, "mix-offsets")
    chosen = whole.select(F.col("source").alias("__long_source"), F.col("number").alias("__long_number"), F.col("whole").alias("__whole"))
    is_chosen = F.col("__source").eqNullSafe(F.col("__long_source")) & (F.col("__number") == F.col("__long_number"))
    return (
        numbered.join(best, of_source, "left")
        .join(chosen, is_chosen, "left")
        .withColumn("copies", F.when(F.col("__long"), F.col("__whole")).otherwise(_copies(F.col("__offset"))))
        .select(*columns, "size", "source_size", "target", "copies")
    )


def _copies(offset: Column) -> Column:
    """Whole numbers crossed between the running sums before and after a document."""
    def upto(n):
        return F.floor(n * F.col("__rest") + offset)

    return upto(F.col("__number")) - upto(F.col("__number") - 1)


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as it is taken, in the columns of ``docs``."""
    mixed = mix_sources(docs.select(F.struct("*").alias("__row"), "text", "source", "doc_id"), **options)
    return mixed.select(F.col("__row"), F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select("__row.*")
