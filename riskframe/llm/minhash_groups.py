"""Find near copies (Jaccard similarity of 0.85 or more) with circulant MinHash signatures.

A document is the set of its five-word shingles. Classic MinHash needs one
random permutation for each signature coordinate. Here two do for all: the
first scatters the shingles, the second ranks them, and for each further
coordinate the second one is shifted by one place.

Four coordinates make a band. Documents that agree in one of 20 bands are
candidates; two documents at the threshold are missed with a chance of 4 in
10 million, more similar ones less often. Candidates are confirmed on their
full sets.

A band may hold thousands of variants of one text, so its documents are not all
compared with each other. First, each meets one centre per band, and
each band draws its own. Only documents that are still in different groups after
that meet in pairs, if a bound on the difference of their sets allows a link.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.components import connected_components
from riskframe.llm.similar_documents import Shingles, parities, verified_links
from riskframe.llm.texts import map_texts, mix, read_corpus, utf8
from riskframe.plans.base import write_table
from riskframe.session import cut_lineage, run_folder

WIDTH = 5
PERCENT = 85
BANDS = 20
ROWS = 4
PARITY_WORDS = 16


def scatter(values: np.ndarray) -> np.ndarray:
    """The first permutation of the 32-bit numbers."""
    values = values * np.uint32(0x9E3779B1)
    return values ^ (values >> np.uint32(15))


def rank(values: np.ndarray) -> np.ndarray:
    """The second permutation of the 32-bit numbers (the finaliser of MurmurHash3)."""
    values = (values ^ (values >> np.uint32(16))) * np.uint32(0x85EBCA6B)
    values = (values ^ (values >> np.uint32(13))) * np.uint32(0xC2B2AE35)
    return values ^ (values >> np.uint32(16))


def signatures(sets: list[np.ndarray], size: int = BANDS * ROWS) -> np.ndarray:
    """One row of ``size`` coordinates for each set of 64-bit hashes; sets are not empty."""
    found = np.empty((len(sets), size), np.uint32)
    if sets:
        places = scatter((np.concatenate(sets) >> np.uint64(32)).astype(np.uint32))
        starts = np.cumsum([0, *map(len, sets[:-1])])
        for shift in range(size):
            found[:, shift] = np.minimum.reduceat(rank(places + np.uint32(shift)), starts)
    return found


def band_keys(found: np.ndarray, rows: int = ROWS) -> np.ndarray:
    """One 64-bit key for each band of ``rows`` coordinates; bands never share keys on purpose."""
    bands = found.reshape(len(found), -1, rows).astype(np.uint64)
    keys = np.broadcast_to(mix(np.arange(1, bands.shape[1] + 1, dtype=np.uint64)), bands.shape[:2])
    for row in range(rows):
        keys = mix(keys ^ bands[:, :, row])
    return keys.view(np.int64)


def fixed_parities(shingles: np.ndarray) -> np.ndarray:
    """For each of 1024 hash slots one bit: whether an odd number of shingles fall into it.

    Sets differ in at least as many shingles as these bits differ.
    """
    slots = (shingles >> np.uint64(11)).astype(np.int64) % (64 * PARITY_WORDS)
    return np.packbits((np.bincount(slots, minlength=64 * PARITY_WORDS) & 1).astype(np.uint8)).view(np.int64)


def signed_sets(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, set_key (a hash of the set), parities and band keys of every document."""
    def work(batches):
        shingles = Shingles(width)
        for batch in batches:
            sets = shingles(utf8(batch.column("text")))
            filled = [i for i, s in enumerate(sets) if len(s)]
            keys = dict(zip(filled, band_keys(signatures([sets[i] for i in filled]))))
            none = np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets], pa.uint64()).view(pa.int64()),
                 pa.array([parities(s) for s in sets], pa.binary()),
                 pa.array([fixed_parities(s) for s in sets], pa.list_(pa.int64())),
                 pa.array([keys.get(i, none) for i in range(len(sets))], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "parities", "slots", "bands"])

    return map_texts(docs.select("doc_id", "text"), work, "doc_id bigint, n_shingles bigint, set_key bigint, "
                                                          "parities binary, slots array<bigint>, bands array<bigint>")


def shared_bands(sets: DataFrame) -> DataFrame:
    """band, set_key and centre of every band that several sets have.

    The centre is drawn by a hash of band and set. The largest band is no burden
    for one task: tasks find the centre together, and the join splits it.
    """
    entries = sets.select("set_key", F.explode("bands").alias("band"))
    drawn = F.min(F.struct(F.xxhash64("band", "set_key").alias("draw"), "set_key"))["set_key"]
    # Stored, because adaptive execution splits a large band only if both sides of the join are plain tables.
    centres = cut_lineage(entries.groupBy("band").agg(drawn.alias("centre"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    return entries.join(centres.drop("n"), "band")


def crossing_pairs(shared: DataFrame, sets: DataFrame, reached: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that share a band, lie in different groups and may be similar, as distinct pairs (a, b)."""
    members = (sets.select("set_key", "doc_id", "n_shingles", "slots")
               .join(shared.select("set_key").distinct(), "set_key", "left_semi")
               .join(reached, F.col("doc_id") == F.col("id"), "left")
               .select("set_key", "n_shingles", "slots", F.coalesce("component", "doc_id").alias("component")))
    placed = shared.select("band", "set_key").join(members.select("set_key", "component"), "set_key")
    several = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    rows = cut_lineage(placed.drop("component").join(several.where("low < high").select("band"), "band")
                       .join(members, "set_key"))
    x, y = rows.alias("x"), rows.alias("y")
    return (x.join(y, (F.col("x.band") == F.col("y.band")) & (F.col("x.component") < F.col("y.component"))
                   & _may_link("x", "y", percent))
            .select(F.least("x.set_key", "y.set_key").alias("a"), F.greatest("x.set_key", "y.set_key").alias("b")).distinct())


def _may_link(x: str, y: str, percent: int) -> Column:
    """Whether the sizes of two sets and the difference of their parities allow a link."""
    total = F.col(f"{x}.n_shingles") + F.col(f"{y}.n_shingles")
    differ = reduce(add, [F.bit_count(F.col(f"{x}.slots")[i].bitwiseXOR(F.col(f"{y}.slots")[i])) for i in range(PARITY_WORDS)])
    smaller, larger = (f(f"{x}.n_shingles", f"{y}.n_shingles") for f in (F.least, F.greatest))
    return (100 * smaller >= percent * larger) & ((100 + percent) * (total - differ) >= 2 * percent * total)


def near_copies(docs: DataFrame, folder: str, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    component_id is the smallest doc_id that links reach, the document's own
    included. A text of fewer than ``width`` words is one shingle. A text
    without words, or NULL, has an empty set and no links. Rows that repeat a
    doc_id count as linked. A row without doc_id takes part only if another row
    has the same set. The number of bands suits thresholds of 0.85 and above.
    """
    documents = write_table(signed_sets(docs, width), f"{folder}/documents")
    first = F.min(F.struct("doc_id", "n_shingles", "parities", "slots", "bands"))
    sets = write_table(documents.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_key").agg(first.alias("first"))
                       .select("set_key", "first.*"), f"{folder}/sets")

    shared = write_table(shared_bands(sets), f"{folder}/shared")
    central = write_table(shared.where("set_key != centre").select(
        F.least("set_key", "centre").alias("a"), F.greatest("set_key", "centre").alias("b")).distinct(), f"{folder}/central")
    links = verified_links(central, sets, docs, f"{folder}/central_links", width, percent)
    crossing = write_table(crossing_pairs(shared, sets, cut_lineage(connected_components(links)), percent)
                           .join(central, ["a", "b"], "left_anti"), f"{folder}/crossing")
    more = verified_links(crossing, sets, docs, f"{folder}/crossing_links", width, percent)

    groups = connected_components(links.union(more))
    member = documents.join(sets.select("set_key", F.col("doc_id").alias("first_id")), "set_key", "left").join(
        groups, F.col("first_id") == F.col("id"), "left")
    own = F.when(F.col("n_shingles") > 0, F.coalesce("component", "first_id"))
    return member.select("doc_id", "n_shingles", F.coalesce(own, "doc_id").alias("component_id"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-copy group of every document, and whether the document is the one that stays."""
    found = near_copies(read_corpus(spark, data_dir), run_folder(spark, "near_copies"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
