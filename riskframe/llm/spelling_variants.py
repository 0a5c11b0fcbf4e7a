"""Group words that differ by one letter and name the common spelling of each.

Every word gets a terminator, and all its rotations are written down: ``word$``,
``ord$w``, ``rd$wo``, ... A rotation that puts the edited letter last leaves the
same prefix whatever that letter is. So two words that differ in one letter have
rotations with the same prefix. If one word lacks the letter, the prefix is a
whole rotation of it. Sorting the rotations by prefix brings near words
together, and one pass over the sorted groups finds them.

All words of a group differ in the same letter, so a group is never larger than
the alphabet.
"""

from __future__ import annotations

import math

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.plans.base import write_table
from riskframe.session import ship_package

LETTERS = "A-Za-zÀ-ÿ"
LEAST_LETTERS = 6
LEAST_COUNT = 5
DOMINANCE = 5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_WHOLE, _LAST_OF_ITS_KIND, _OTHER = 0, 1, 2


def count_words(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """word and n for every run of letters in the texts that is long and frequent enough; A-Z count as a-z."""
    found = F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(f"[{LETTERS}]{{{least_letters},}}"), F.lit(0))
    return (docs.select(F.explode(found).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= least_count))


def rotations(words: DataFrame) -> DataFrame:
    """prefix, kind, word and n: all rotations, without their last letter or whole.

    Leaving out any letter of a row of equal ones gives the same word. So that
    two words meet once only, just the last of them counts as left out.
    """
    shortened = """transform(sequence(1, length(word)), i -> struct(
        concat(substring(word, i + 1), '$', left(word, i - 1)) AS prefix,
        IF(substring(word, i, 1) = substring(word, i + 1, 1), {other}, {last}) AS kind))"""
    whole = """transform(sequence(0, length(word)), i -> struct(
        concat(substring(word, i + 1), '$', left(word, i)) AS prefix, {whole} AS kind))"""
    both = f"concat({shortened}, {whole})".format(other=_OTHER, last=_LAST_OF_ITS_KIND, whole=_WHOLE)
    return words.select(F.explode(F.expr(both)).alias("r"), "word", "n").select("r.prefix", "r.kind", "word", "n")


def _near_in_group(rows: list[tuple[int, str, int]]) -> list[tuple[str, int, int, str]]:
    """For each word of a group: the word, how many are near, and the most frequent of them with its count."""
    found = []
    for kind, word, n in rows:
        near = [(-m, other) for k, other, m in rows
                if other != word and (k + kind == _LAST_OF_ITS_KIND if _WHOLE in (k, kind) else True)]
        if near:
            found.append((word, len(near), -min(near)[0], min(near)[1]))
    return found


def near_words(words: DataFrame) -> DataFrame:
    """word, n_near, near and near_n: the number of words one letter away, and the most frequent one.

    Of equally frequent words the first in code-point order counts. Words
    without a near word are left out.
    """
    def scan(batches):
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if held is not None:
                batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            if batch.num_rows < 2:
                held = batch
                continue
            prefix = batch.column("prefix")
            edges = [0, *(i + 1 for i in pc.indices_nonzero(pc.not_equal(prefix[1:], prefix[:-1])).to_pylist())]
            held = batch.slice(edges[-1])  # the last group may go on in the next batch
            yield group_rows(batch, edges)
        if held is not None:
            yield group_rows(held, [0, held.num_rows])

    def group_rows(batch: pa.RecordBatch, edges: list[int]) -> pa.RecordBatch:
        several = [(a, b) for a, b in zip(edges, edges[1:]) if b - a > 1]
        members = batch.select(["kind", "word", "n"]).take(pa.array([i for a, b in several for i in range(a, b)], pa.int64()))
        rows, at, found = list(zip(*(c.to_pylist() for c in members.columns))), 0, []
        for a, b in several:
            found += _near_in_group(rows[at:at + b - a])
            at += b - a
        columns = list(zip(*found)) or [()] * 4
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.string()))],
            ["word", "n_near", "near_n", "near"])

    ship_package(words.sparkSession)
    found = (rotations(words).repartition("prefix").sortWithinPartitions("prefix")
             .mapInArrow(scan, "word string, n_near bigint, near_n bigint, near string"))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.order")).alias("near_n")))


def with_roots(forms: DataFrame, folder: str, dominance: int) -> DataFrame:
    """Adds root, the end of each word's chain of forms, to (word, form, n, ...).

    Counts grow at least ``dominance`` times with each step, so chains are
    short. Each join doubles the distance that is covered.
    """
    most = forms.agg(F.max("n")).first()[0] or 1
    steps = int(math.log(most, dominance)) + 1
    roots = write_table(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")), f"{folder}/roots_0")
    for step in range(1, steps.bit_length() + 1):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = write_table(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")),
                            f"{folder}/roots_{step}")
    return forms.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(docs: DataFrame, folder: str, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT,
                      dominance: int = DOMINANCE) -> DataFrame:
    """word, form, root, n, n_near and form_n for every frequent word of the texts.

    A word's form is the most frequent word one letter away (more, less or
    another), if it is at least ``dominance`` times as frequent; its root is where
    the chain of forms ends. NULL and empty texts have no words; rows are counted
    as they come, whatever their ids.
    """
    if dominance < 2:
        raise ValueError("a form must be at least twice as frequent as its variant")
    words = write_table(count_words(docs, least_letters, least_count), f"{folder}/words")
    formed = F.col("near_n") >= dominance * F.col("n")
    forms = write_table(words.join(near_words(words), "word", "left").select(
        "word", F.when(formed, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(formed, F.col("near_n")).alias("form_n")), f"{folder}/forms")
    return with_roots(forms, folder, dominance).select("word", "form", "root", "n", "n_near", "form_n")
