"""Link documents that share most of their five-word shingles (Jaccard similarity of 0.75 or more).

The join follows the prefix-filtering principle. Shingles have one global
order, rare ones first. Two similar sets must share a shingle among the first
quarter of each, so only these prefixes are shuffled and joined. Pairs are
then dropped if their lengths, the positions of the shared shingle, or a bound
on the difference of the whole sets rule out a link. What is left is verified
on the texts, once per pair.

Only linked groups are asked for, not all pairs within them. So every shingle
first links its documents to one centre, the document with the fewest rarer
shingles. Pairs whose documents that already connects need no look; all
others are joined in a second step. Thousands of variants of one text thus
cost thousands of comparisons, not millions, and no link between groups is
lost.

Documents with equal sets count as one in all of this.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.components import connected_components
from riskframe.llm.sorted_groups import Leaders
from riskframe.llm.texts import WordHashes, Windows, hash_words, map_texts, read_corpus, split_all, utf8
from riskframe.plans.base import write_table
from riskframe.session import cut_lineage, run_folder, ship_package

WIDTH = 5
PERCENT = 75
COUNTER_BITS = 22
COUNTER_PARTS = 16
REMEMBERED_SETS = 1_000_000


class Shingles:
    """Sorted distinct shingle hashes of each text; A-Z count as a-z."""

    def __init__(self, width: int) -> None:
        self.width, self.memory, self.windows = width, WordHashes(), Windows()

    def __call__(self, texts: list[bytes]) -> list[np.ndarray]:
        words, starts = split_all([t.lower() for t in texts])
        hashes = hash_words(words, int(starts[-1]), self.memory)
        joined, found = self.windows(hashes, self.width), []
        for start, end in zip(starts.tolist(), starts[1:].tolist()):
            if end - start >= self.width:
                found.append(np.unique(joined[start:end - self.width + 1]))
            else:  # too short for a shingle: the whole text is one
                found.append(self.windows(hashes[start:end], end - start)[:1] if end > start else joined[:0])
        return found


def _signed(value: int) -> int:
    return value - (value >> 63 << 64)


def parities(shingles: np.ndarray) -> bytes:
    """One bit for each hash slot: whether an odd number of shingles fall into it.

    Each shingle that only one of two sets has flips one bit, so two sets
    differ in at least as many shingles as their parities differ in bits.
    """
    bits = max(64, 1 << int(len(shingles) - 1).bit_length())
    odd = np.bincount((shingles >> np.uint64(11)).astype(np.int64) & (bits - 1), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """Lower bound for the number of shingles that only one of two sets has."""
    if len(a) < len(b):
        a, b = b, a
    x = int.from_bytes(a, "little")
    while len(a) > len(b):  # fold to the coarser slots
        half = len(a) * 4
        x, a = (x >> half) ^ (x & ((1 << half) - 1)), a[:len(a) // 2]
    return (x ^ int.from_bytes(b, "little")).bit_count()


def document_sets(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, set_key (a hash of the set) and parities; also shingle counts.

    Each task adds rows without n_shingles: its counts of shingles by hash
    slot, in ``COUNTER_PARTS`` parts.
    """
    def work(batches):
        shingles, counts = Shingles(width), np.zeros(1 << COUNTER_BITS, np.uint32)
        for batch in batches:
            sets = shingles(utf8(batch.column("text")))
            np.add.at(counts, (np.concatenate(sets) >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), 1)
            n = len(sets)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_signed(xxhash.xxh3_64_intdigest(s.tobytes())) for s in sets], pa.int64()),
                 pa.array([parities(s) for s in sets], pa.binary()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())],
                ["doc_id", "n_shingles", "set_key", "parities", "part", "counts"])
        pack = zstandard.ZstdCompressor(level=1).compress
        parts = [pack(p.tobytes()) for p in np.split(counts, COUNTER_PARTS)] if counts.any() else []
        n = len(parts)
        yield pa.RecordBatch.from_arrays(
            [*[pa.nulls(n, pa.int64())] * 3, pa.nulls(n, pa.binary()), pa.array(range(n), pa.int32()),
             pa.array(parts, pa.binary())],
            ["doc_id", "n_shingles", "set_key", "parities", "part", "counts"])

    return map_texts(docs.select("doc_id", "text"), work, "doc_id bigint, n_shingles bigint, set_key bigint, "
                                                          "parities binary, part int, counts binary")


def frequency_levels(counts: DataFrame) -> np.ndarray:
    """How common the shingles of each hash slot are, from 0 to 255; a table of fixed size."""
    def add(batches):
        sums: dict[int, np.ndarray] = {}
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for part, data in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(unpack(data), np.uint32).astype(np.uint64)
        levels = [np.minimum(6 * np.log2(s + 1.0), 255).astype(np.uint8).tobytes() for s in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array(levels, pa.binary())],
                                         ["part", "levels"])

    ship_package(counts.sparkSession)
    rows = counts.select("part", "counts").repartition(COUNTER_PARTS, "part").mapInArrow(
        add, "part int, levels binary").collect()
    empty = bytes((1 << COUNTER_BITS) // COUNTER_PARTS)
    found = {r["part"]: bytes(r["levels"]) for r in rows}
    return np.frombuffer(b"".join(found.get(p, empty) for p in range(COUNTER_PARTS)), np.uint8)


def prefixes(docs: DataFrame, levels: np.ndarray, width: int, percent: int) -> DataFrame:
    """token, set_key, place (position and size) for the prefix of every set, rare shingles first.

    A token holds its level in the high byte, so the order of tokens is the
    global order. A task reports equal sets once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(levels)

    def work(batches):
        shingles, level, seen = Shingles(width), shared.value, set()
        for batch in batches:
            tokens, keys, places = [], [], []
            for s in shingles(utf8(batch.column("text"))):
                key = _signed(xxhash.xxh3_64_intdigest(s.tobytes()))
                if not len(s) or key in seen:
                    continue
                if len(seen) >= REMEMBERED_SETS:
                    seen.clear()
                seen.add(key)
                order = np.sort(level[(s >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)].astype(np.uint64)
                                << np.uint64(56) | s >> np.uint64(8))
                n = len(s) - -(-percent * len(s) // 100) + 1
                tokens.append(order[:n].view(np.int64))
                keys.append(np.full(n, key, np.int64))
                places.append((np.arange(n, dtype=np.int64) << 32) + len(s))
            if tokens:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in (tokens, keys, places)], ["token", "set_key", "place"])

    return map_texts(docs.select("text"), work, "token bigint, set_key bigint, place bigint")


def with_centres(entries: DataFrame) -> DataFrame:
    """Entries whose token another set has too, with that token's centre: the set where it stands first.

    Sorted partitions are streamed, so the largest group takes no memory. The
    centre itself is left out.
    """
    def work(batches):
        leaders = Leaders()
        for batch in batches:
            if batch.num_rows:
                tokens, keys, places = (c.to_numpy() for c in batch.columns)
                centres = leaders(tokens, keys, places)
                more = keys != centres[0]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c[more]) for c in (tokens, keys, places, *centres)],
                    ["token", "set_key", "place", "centre", "centre_place"])

    return (entries.repartition("token").sortWithinPartitions("token", "place", "set_key")
            .mapInArrow(work, "token bigint, set_key bigint, place bigint, centre bigint, centre_place bigint"))


def _may_link(a: Column, b: Column, percent: int) -> Column:
    """Length and positional filter for two places of a shared token."""
    size = lambda place: place.bitwiseAND(F.lit(0xFFFFFFFF))
    left = lambda place: size(place) - F.shiftright(place, 32)
    least = percent * (size(a) + size(b))
    return ((100 * F.least(size(a), size(b)) >= percent * F.greatest(size(a), size(b)))
            & ((100 + percent) * F.least(left(a), left(b)) >= least))


def verified_links(pairs: DataFrame, sets: DataFrame, docs: DataFrame, folder: str, width: int,
                   percent: int) -> DataFrame:
    """The pairs (a, b) of set keys that are links, as pairs of their documents' ids."""
    def possible(batches):
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("n_a", "n_b", "p_a", "p_b")))
            # |A - B| + |B - A| = |A| + |B| - 2 |A & B|
            keep = [(100 + percent) * (n - least_difference(p, q)) >= 2 * percent * n
                    for n, p, q in ((a + b, p, q) for a, b, p, q in rows)]
            yield batch.select(["id_a", "id_b"]).filter(pa.array(keep, pa.bool_()))

    def similar(batches):
        shingles, last, known = Shingles(width), None, None
        for batch in batches:
            keep = []
            texts = utf8(batch.column("text_a")), utf8(batch.column("text_b"))
            others = shingles(texts[1])
            for text, other in zip(texts[0], others):
                if text != last:
                    last, known = text, shingles([text])[0]
                common = len(np.intersect1d(known, other, assume_unique=True))
                keep.append((100 + percent) * common >= percent * (len(known) + len(other)))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda s: sets.select(F.col("set_key").alias(s), F.col("doc_id").alias(f"id_{s}"),
                                 F.col("n_shingles").alias(f"n_{s}"), F.col("parities").alias(f"p_{s}"))
    left = write_table(map_texts(pairs.join(side("a"), "a").join(side("b"), "b")
                                 .select("id_a", "id_b", "n_a", "n_b", "p_a", "p_b"), possible,
                                 "id_a bigint, id_b bigint"), f"{folder}/pairs")
    ids = write_table(left.select(F.col("id_a").alias("doc_id")).union(left.select("id_b")).distinct(), f"{folder}/ids")
    texts = write_table(docs.select("doc_id", "text").join(ids, "doc_id"), f"{folder}/texts")
    text = lambda s: texts.select(F.col("doc_id").alias(f"id_{s}"), F.col("text").alias(f"text_{s}"))
    both = left.join(text("b"), "id_b").join(text("a"), "id_a").select(
        F.col("id_a").alias("a"), F.col("id_b").alias("b"), "text_a", "text_b")
    return write_table(map_texts(both, similar, "a bigint, b bigint"), f"{folder}/links")


def similar_groups(docs: DataFrame, folder: str, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    component_id is the smallest doc_id that links reach, the document's own
    included. A text of fewer than ``width`` words is one shingle. A text
    without words, or NULL, has an empty set and no links. Rows that repeat a
    doc_id count as linked.
    """
    found = write_table(document_sets(docs, width), f"{folder}/sets")
    levels = frequency_levels(found.where("counts IS NOT NULL"))
    documents = found.where("counts IS NULL").drop("part", "counts")
    first = documents.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
        F.first("parities").alias("parities"))
    sets = write_table(first, f"{folder}/distinct_sets")
    entries = write_table(with_centres(prefixes(docs, levels, width, percent)), f"{folder}/shared")

    ordered = lambda a, b: [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]
    central = write_table(
        entries.where(_may_link(F.col("place"), F.col("centre_place"), percent))
        .select(*ordered("set_key", "centre")).distinct(), f"{folder}/central")
    links = verified_links(central, sets, docs, f"{folder}/central_links", width, percent)
    reached = cut_lineage(connected_components(links))

    known = (entries.select("token", "set_key", "place").distinct()
             .join(sets.select("set_key", "doc_id"), "set_key")
             .join(reached, F.col("doc_id") == F.col("id"), "left")
             .select("token", "set_key", "place", F.coalesce("component", "doc_id").alias("component")))
    mixed = known.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).where(
        "low < high").select("token")
    open_entries = write_table(known.join(mixed, "token"), f"{folder}/open")
    x, y = open_entries.alias("x"), open_entries.alias("y")
    crossing = (x.join(y, (F.col("x.token") == F.col("y.token")) & (F.col("x.component") < F.col("y.component"))
                       & _may_link(F.col("x.place"), F.col("y.place"), percent))
                .select(*ordered("x.set_key", "y.set_key")).distinct().join(central, ["a", "b"], "left_anti"))
    more = verified_links(crossing, sets, docs, f"{folder}/crossing_links", width, percent)

    groups = connected_components(links.union(more))
    member = documents.join(sets.select("set_key", F.col("doc_id").alias("first_id")), "set_key", "left").join(
        groups, F.col("first_id") == F.col("id"), "left")
    own = F.when(F.col("n_shingles") > 0, F.coalesce("component", "first_id"))
    return member.select("doc_id", "n_shingles", F.coalesce(own, "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document of the corpus."""
    return similar_groups(read_corpus(spark, data_dir), run_folder(spark, "similar_documents"))
