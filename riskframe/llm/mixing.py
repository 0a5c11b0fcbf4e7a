"""Mix sources to target weights by capped water-filling.

Every source gets a share of the word budget in proportion to its weight. A
source may be repeated only so often; what it cannot supply goes to the other
sources by weight, until no source is above its limit. Each source is then
taken a whole number of times, plus a seeded part of it for the rest.

Only one row per source enters the water-filling, and each of its steps is a
one-row aggregate. Documents are put in a seeded order across many tasks, so
a source with a third of all documents is no burden for one of them.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.texts import count_words, map_texts, read_corpus, utf8
from riskframe.operators.ordering import running_totals
from riskframe.session import cut_lineage

WEIGHTS = (5, 2, 1)
MOST_EPOCHS = 3
MOST_BROADCAST_SOURCES = 50_000


def _seeded(seed: int, name: Column | str = "doc_id") -> Column:
    return F.xxhash64(F.lit(seed), name)


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and number of words of every document (NULL text: 0)."""
    def work(batches):
        for batch in batches:
            sizes = count_words(utf8(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("source"), pa.array(sizes, pa.int64())],
                ["doc_id", "source", "size"])

    return map_texts(docs.select("doc_id", "source", "text"), work,
                     "doc_id bigint, source string, size bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   most_epochs: float = MOST_EPOCHS) -> DataFrame:
    """One row per source: rank, source_size, target.

    Sources in code-point order (NULL last) take ``weights`` in turn. All
    sources together get as many words as the corpus holds, none more than
    ``most_epochs`` times its own.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = running_totals(totals, [F.col("source").asc_nulls_last()], position="rank")
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                        ((F.col("rank") - 1) % len(weights) + 1).cast("int"))
    sources = cut_lineage(ranked.select(
        "source", "rank", "source_size", turn.alias("weight"),
        (F.col("source_size") * F.lit(float(most_epochs))).alias("most")))

    level, clamped = 0.0, -1
    while True:
        above = F.col("most") < F.col("weight") * F.lit(level)
        row = sources.agg(
            F.sum("source_size").alias("budget"),
            F.count_if(above).alias("clamped"),
            F.sum(F.when(above, F.col("most"))).alias("given"),
            F.sum(F.when(~above, F.col("weight"))).alias("weight")).first()
        if row["clamped"] == clamped or not row["weight"]:
            break
        clamped = row["clamped"]
        level = (row["budget"] - (row["given"] or 0.0)) / row["weight"]
    return sources.select("source", "rank", "source_size",
                          F.least(F.col("most"), F.col("weight") * F.lit(level)).alias("target"))


def words_taken(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                most_epochs: float = MOST_EPOCHS, seed: int = 0) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Adds source_size, target and taken to ``sizes``. The part of a source
    that is taken once more is the start of its documents in seeded order;
    the last of them counts in part, so a source's words meet its target to
    the word. Documents with the same id are neighbours in that order. An
    empty document takes nothing; an empty table gives an empty result.
    """
    sizes = cut_lineage(sizes.select("doc_id", "source", "size"))
    targets = source_targets(sizes, weights, most_epochs)
    known = sizes.alias("s").join(
        targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        "s.*", "rank", "source_size", "target", _seeded(seed).alias("_key"))
    ordered = running_totals(known, ["_key", "doc_id", "size"], by=["rank"],
                             sums={"_upto": F.col("size")}, position="_position")
    whole = F.floor(F.try_divide("target", "source_size"))
    rest = F.round(F.col("target") - whole * F.col("source_size"))
    once_more = F.greatest(F.lit(0), F.least(F.col("size"), rest - (F.col("_upto") - F.col("size"))))
    return ordered.select(
        "doc_id", "size", "source_size", "target",
        F.coalesce(whole * F.col("size") + once_more, F.lit(0)).cast("bigint").alias("taken"),
        "source", "_key")


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS,
                  most_epochs: float = MOST_EPOCHS, seed: int = 0) -> DataFrame:
    """The mixed corpus: rows of ``docs``, all columns kept, each as often as the mix takes it.

    Documents stay whole: the last one of a source's extra part comes along
    if at least half of it is due. Documents without words are left out only
    if their source is. Different texts are chosen one by one, even if their
    ids are missing or equal; rows equal in both are taken alike.
    """
    name = F.xxhash64("doc_id", "text")
    taken = words_taken(document_sizes(docs.withColumn("doc_id", name)), weights, most_epochs, seed)
    whole = F.floor(F.try_divide("target", "source_size"))
    extra = F.col("taken") - whole * F.col("size")
    repeats = cut_lineage(taken.groupBy("source").agg(
        F.max(F.coalesce(whole, F.lit(1))).cast("int").alias("whole"),
        F.max(F.when((extra > 0) & (extra * 2 >= F.col("size")), F.col("_key"))).alias("last_key")))
    # One row for each source: small enough to send to every task, unless almost every document has its own.
    known = F.broadcast(repeats) if repeats.count() <= MOST_BROADCAST_SOURCES else repeats
    times = F.col("r.whole") + F.coalesce((_seeded(seed, name) <= F.col("r.last_key")).cast("int"), F.lit(0))
    names = [F.col(f"d.`{c}`") for c in docs.columns]
    return (docs.alias("d")
            .join(known.alias("r"), F.col("d.source").eqNullSafe(F.col("r.source")))
            .where(times > 0)
            .select(*names, F.explode(F.array_repeat(F.lit(0), times)).alias("_copy_of_row"))
            .drop("_copy_of_row"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a 5 : 2 : 1 mix of at most three epochs takes from every document."""
    taken = words_taken(document_sizes(read_corpus(spark, data_dir)))
    return taken.select("doc_id", "size", "source_size", "target", "taken")
