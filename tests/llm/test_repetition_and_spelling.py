"""Near copies, periodic runs and spelling variants against brute force.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from riskframe.llm import minhash_groups, periodic_runs, spelling_variants
from riskframe.llm.texts import Windows, hash_words

SCHEMA = "doc_id bigint, text string, source string, n bigint, word string, component_id string, band string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def table(spark, texts: list, ids: list | None = None):
    """Documents with further columns whose names the operators use too."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, None, 3, "w", "c", "b") for i, t in zip(ids, texts)], SCHEMA).repartition(3)


def variants(count: int) -> list[str | None]:
    """Groups of edited copies at every distance, plus short, empty and missing texts."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("aeinorstl", k=rng.randint(2, 7))) for _ in range(500)]
    texts: list[str | None] = [None, "", " \n", "one", "One", "a b c d", "a b c d", "w " * 3000]
    for group in range(6):
        base = rng.choices(vocabulary, k=rng.randint(40, 120))
        for _ in range(count):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy).upper() if rng.random() < 0.1 else " ".join(copy))
    return texts


def similar_sets(texts: list[str | None]) -> dict[int, tuple[int, int]]:
    """Number of shingles and smallest linked position, by comparing all pairs."""
    sets = []
    for text in texts:
        w = WORD.findall((text or "").lower())
        sets.append({tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = [new if g == old else g for g in group]
    return {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_near_copies_equal_a_comparison_of_all_pairs(spark, tmp_path):
    texts = variants(30)
    want = similar_sets(texts)
    got = minhash_groups.near_copies(table(spark, texts), f"{tmp_path}/a").collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == want and len(got) == len(texts)
    groups = {g for _, g in want.values()}
    assert 50 < len(groups) < len(texts) - 50


def test_near_copies_with_missing_and_repeated_ids(spark, tmp_path):
    text, other = "a b c d e f g h", "p q r s t u v w"
    got = minhash_groups.near_copies(table(spark, [text, text, other, text, other, None],
                                           [None, 5, None, 5, 7, None]), f"{tmp_path}/a")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(None, 4, 5), (5, 4, 5), (5, 4, 5), (None, 4, 7), (7, 4, 7), (None, 0, None)], key=str)
    assert minhash_groups.near_copies(table(spark, []), f"{tmp_path}/b").count() == 0


def test_shifted_permutation_estimates_similarity():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 1 << 63, 3000).astype(np.uint64)
    for common in (500, 1500, 2500):
        a, b = values[:common + (3000 - common) // 2], np.concatenate([values[:common], values[common + (3000 - common) // 2:]])
        found = minhash_groups.signatures([a, b], 2000)
        assert (found[0] == found[1]).mean() == pytest.approx(common / 3000, abs=0.06)
    everything = np.arange(1 << 16, dtype=np.uint32)
    for permutation in (minhash_groups.scatter, minhash_groups.rank):
        assert len(np.unique(permutation(everything * np.uint32(65537)))) == 1 << 16


def runs_by_definition(words: list) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(6, 4 * q):
                found.setdefault((i, j - i + q), q)
            i = max(j, i + 1)
    return sorted((start, length, q) for (start, length), q in found.items())


def repetitive(rng: random.Random, letters: int) -> list[int]:
    words: list[int] = []
    for _ in range(rng.randint(0, 6)):
        unit = [rng.randrange(letters) for _ in range(rng.choice([1, 2, 3, 5, 8, 13]))]
        words += (unit * 9)[:rng.randint(1, len(unit) * 7)]
    return words


def test_runs_equal_their_definition():
    rng, n = random.Random(8), 0
    for trial in range(3000):
        words = repetitive(rng, trial % 4 + 1)
        catcher = periodic_runs.RunCatcher()
        for word in words:
            catcher.append(word)
        want = runs_by_definition(words)
        assert catcher.runs() == want
        hashes = np.array([(w + 1) * 0x9E3779B97F4A7C15 % 2**64 for w in words], np.uint64)
        places = periodic_runs.repetitive_places(hashes, np.array([0, len(words)]), Windows())
        assert all(any(low <= start and start + length <= high for _, low, high in places) for start, length, _ in want)
        n += len(want)
    assert n > 3000


def test_words_that_return_from_far_back_are_not_read():
    far = [*range(1, 400), *range(1, 200), *[500, 501] * 4]
    hashes = np.array([w * 0x9E3779B97F4A7C15 % 2**64 for w in far], np.uint64)
    [(text, low, high)] = periodic_runs.repetitive_places(hashes, np.array([0, len(far)]), Windows())
    assert text == 0 and 590 < low <= 598 and high == len(far)


def test_long_repetitive_texts_stay_fast():
    for words in ([7] * 60_000, ([1] * 999 + [2]) * 60):
        catcher = periodic_runs.RunCatcher()
        for word in words:
            catcher.append(word)
        assert max(length for _, length, _ in catcher.runs()) == len(words)


def test_a_long_run_is_found_only_once(monkeypatch):
    same, compared = periodic_runs.RunCatcher._same, []
    monkeypatch.setattr(periodic_runs.RunCatcher, "_same", lambda *given: compared.append(1) or same(*given))
    for unit in ([7], [1, 2, 3]):
        catcher = periodic_runs.RunCatcher()
        for word in unit * 6000:
            catcher.append(word)
        assert catcher.runs() == [(0, 6000 * len(unit), len(unit))]
    assert len(compared) < 300


def test_collapsed_texts_and_summary(spark):
    rng = random.Random(5)
    texts = [" ".join(f"w{w}" for w in repetitive(rng, 3)) for _ in range(60)]
    texts += [None, "", "\t\n", "é é é é é é", "x\ty " * 500 + "end", "plain words only, once each"]
    collapsed = {r["doc_id"]: r for r in periodic_runs.collapse_runs(table(spark, texts)).collect()}
    summary = {r["doc_id"]: tuple(r)[1:] for r in periodic_runs.run_summary(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        runs = runs_by_definition(words)
        gone = {at for start, length, q in runs for at in range(start + q, start + length)}
        kept = " ".join(w for at, w in enumerate(words) if at not in gone)
        assert ([tuple(r) for r in collapsed[i]["runs"]], collapsed[i]["text"]) == (runs, kept)
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
        shown = (*longest, 1000 * longest[1] // longest[2]) if longest else (None,) * 4
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in ("".join(f"{s},{n},{q}\n" for s, n, q in runs), kept)]
        assert summary[i] == (len(runs), *shown, *digests)
    assert periodic_runs.run_summary(table(spark, [])).count() == 0


def test_only_repetitive_places_are_hashed_for_good(monkeypatch):
    hashed, jobs = [], []

    def recorded(words, total, memory):
        hashed.extend(words)
        return hash_words(words, total, memory)

    monkeypatch.setattr(periodic_runs, "hash_words", recorded)
    monkeypatch.setattr(periodic_runs, "map_texts", lambda docs, work, schema: jobs.append(work))
    periodic_runs.collapse_runs(Mock())
    plain = " ".join(f"w{i}" for i in range(500))
    rows = pa.RecordBatch.from_pydict({"doc_id": [1, 2, 2, None, None, 3], "text": [
        plain, f"{plain} a\tb a b  a b a b {plain.upper()}", "a b " * 4, "a b " * 4, None, ""]})
    found = [r for batch in jobs[0](iter([rows])) for r in batch.to_pylist()]
    run = {"length": 8, "period": 2}
    assert found == [
        {"doc_id": 1, "runs": [], "text": plain},
        {"doc_id": 2, "runs": [{"start": 500, **run}], "text": f"{plain} a b {plain.upper()}"},
        {"doc_id": 2, "runs": [{"start": 0, **run}], "text": "a b"},
        {"doc_id": None, "runs": [{"start": 0, **run}], "text": "a b"},
        {"doc_id": None, "runs": [], "text": ""}, {"doc_id": 3, "runs": [], "text": ""}]
    assert sum(map(len, hashed)) < 50


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_variants_equal_a_comparison_of_all_words(spark, tmp_path):
    rng = random.Random(6)
    words = list({"".join(rng.choices("abé", k=rng.randint(3, 6))) for _ in range(300)})
    texts = [f"{w.upper() if i % 5 == 0 and w.isascii() else w}-{w}9{w}_" * rng.choice([1, 3, 3, 3, 16, 90])
             for i, w in enumerate(words)] + [None, "", "12 ab"]
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= 4 and n >= 5}
    best, want = {}, {}
    for w, n in counts.items():
        others = [v for v in counts if near(w, v)]
        top = min(others, key=lambda v: (-counts[v], v), default=None)
        best[w] = top if top and counts[top] >= 5 * n else None
        want[w] = [best[w], None, n, len(others), counts[top] if best[w] else None]
    for w in want:
        root = w
        while best[root]:
            root = best[root]
        want[w][1] = root
    got = spelling_variants.spelling_variants(table(spark, texts), f"{tmp_path}/a", least_letters=4).collect()
    assert {r["word"]: list(r)[1:] for r in got} == want and len(got) == len(want)
    assert sum(w[1] not in (k, w[0]) for k, w in want.items()) > 3
    assert spelling_variants.spelling_variants(table(spark, [None]), f"{tmp_path}/b").count() == 0
