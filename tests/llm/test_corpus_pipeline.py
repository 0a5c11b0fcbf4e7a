"""Stages of the corpus pipeline on documents with missing and repeated ids.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, source string"


def prose(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeinorstl", k=6)) for _ in range(n))


def test_quality_stage_drops_only_rejected_texts(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    good = [(None, prose(1), "a"), (None, prose(2), "a"), (7, prose(3), "a"), (8, prose(4), None)]
    bad = [(None, "too short", "a"), (None, None, "a"), (7, "short too", "a"), (7, "", "a"), (9, "short", "a")]
    docs = spark.createDataFrame(good + bad, SCHEMA)
    kept = corpus_pipeline.apply_quality_rules(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(good, key=str)


def test_similar_stage_keeps_one_near_copy_whatever_the_ids(spark):
    near = lambda seed, word: f"{prose(seed)} {word}"
    docs = spark.createDataFrame(
        [(None, near(1, w), "a") for w in "bcd"]  # a group without ids
        + [(None, near(2, "b"), "a"), (9, near(2, "c"), "a"), (4, near(2, "d"), "a")]
        + [(4, prose(3), "a"), (4, prose(4), "a"), (None, prose(5), "a"), (None, "", "a")], SCHEMA)
    kept = corpus_pipeline.drop_similar_documents(spark, docs, "")
    assert kept.columns == docs.columns
    rows = [(r["doc_id"], r["text"]) for r in kept.collect()]
    alone = [(4, near(2, "d")), (4, prose(3)), (4, prose(4)), (None, prose(5)), (None, "")]
    assert len(rows) == 6 and set(alone) < set(rows)
    assert len({(None, near(1, w)) for w in "bcd"} & set(rows)) == 1
