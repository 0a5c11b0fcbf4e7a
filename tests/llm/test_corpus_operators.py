"""Every corpus operator against a brute-force version, an exact round trip or held-out labels.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
import zstandard

from riskframe.llm import (exact_copies, mixing, packing, personal_data, quality_rules, quality_scores,
                           repeated_passages, similar_documents, token_planes, web_archives)
from riskframe.llm.components import connected_components
from riskframe.llm.files import new_file
from riskframe.llm.text_statistics import text_statistics
from riskframe.llm.tokenizing import MARKS, WordIds, vocabulary_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, key string"
END = 2


def corpus() -> list[tuple]:
    """Prose with exact and near copies, a shared passage, junk, odd characters, empty and missing values."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("aeinorstl", k=rng.randint(2, 9))) for _ in range(900)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage, texts = prose(70), []
    for i in range(60):
        texts.append(f"{prose(rng.randint(5, 150))}\n{passage if i % 7 == 0 else prose(10)}\n{prose(30)}.")
    near = texts[3].split(" ")
    for at in (2, 9):
        near[at] = "changed"
    texts += [texts[0]] * 5 + [" ".join(near), texts[3].upper(), None, "", " \t\n", "one", "a b c d", "a b c d",
                               "x " * 4000, "É, éß! \x1c \x85 \U0001F600\U0001F600, it's don't.",
                               "Mail a@b.co, call +1 (555) 555-0100.",
                               "same line\nsame line\nsame line\n" * 9]
    return [(i, t, None if i % 9 == 0 else "en", None if i % 11 == 0 else f"s{i % 4}", len(t or ""), "z", "k")
            for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def by_id(df) -> dict:
    return {r[0]: r for r in df.collect()}


def test_token_ids_equal_the_tokenizer(tmp_path):
    ids = WordIds(vocabulary_file())
    for row in corpus():
        text = row[1] or ""
        want = ids._tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids.encode(text.encode()), "<u4").tolist() == want


def test_token_ids_of_every_letter_before_every_mark():
    ids = WordIds(vocabulary_file())
    letters = [c for c in map(chr, range(0x110000)) if c.isalpha()]
    for mark in MARKS:
        for before in ("", "n"):
            text = " ".join(before + letter + mark for letter in letters)
            want = ids._tokenizer.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(ids.encode(text.encode()), "<u4").tolist() == want


@pytest.mark.parametrize("planes", ["byte", "bit"])
def test_token_files_round_trip(docs, empty, tmp_path, planes):
    files = token_planes.write_token_files(docs, f"{tmp_path}/a", vocabulary_file(), END, planes, block=1000)
    got, ids, start = by_id(token_planes.read_token_files(files)), WordIds(vocabulary_file()), 0
    for row in corpus():
        want = ids.encode((row[1] or "").encode()) + END.to_bytes(4, "little")
        assert (got[row[0]]["start"], bytes(got[row[0]]["ids"])) == (start, want)
        start += len(want) // 4
    assert token_planes.read_token_files(
        token_planes.write_token_files(empty, f"{tmp_path}/b", vocabulary_file(), END)).count() == 0


def test_exact_copies(docs, empty, tmp_path):
    repeated = docs.union(docs.where("doc_id = 7"))
    kept = exact_copies.drop_copies(repeated, f"{tmp_path}/a")
    last = {row[1] or "": row[0] for row in corpus()}
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(last.values())
    assert kept.columns == docs.columns
    assert exact_copies.drop_copies(empty, f"{tmp_path}/b").count() == 0


def test_index_splits_buckets_and_chains_collisions(tmp_path):
    pack = zstandard.ZstdCompressor().compress
    for limits in ({"bucket_keys": 3}, {"bucket_bytes": 60}, {}):
        out, path = new_file(str(tmp_path), ".arrow")
        index = exact_copies.IndexWriter(out, **limits)
        keys = {xxhash.xxh3_64_intdigest(b"%d" % i): b"%d" % i for i in range(300)}
        order = exact_copies.reversed_bits(np.array(list(keys), np.uint64))
        for key in (list(keys)[i] for i in np.argsort(order)):
            index.add(key, pack(keys[key]), (int(keys[key]), 1, 1))
            index.add(key, pack(b"same key, other text"), (99, 1, 1))
            index.add(key, pack(keys[key]), (-1, 1, 1))
        assert index.close() == 600 and (index.most_keys <= 4) == bool(limits)
        assert all(exact_copies.find_text(path, text)["keep_id"] == int(text) for text in keys.values())
        assert exact_copies.find_text(path, b"7")["group_size"] == 2 and exact_copies.find_text(path, b"not there") is None


def test_exact_copy_groups(spark, docs, empty, tmp_path):
    repeated = docs.union(docs.where("doc_id IN (7, 61)"))
    repeated.write.parquet(f"{tmp_path}/documents.parquet")
    rows = [r for row in corpus() for r in [row] * (1 + (row[0] in (7, 61)))]
    groups = defaultdict(list)
    for row in rows:
        groups[row[1] or ""].append(row[0])
    want = Counter()
    for text, ids in groups.items():
        for i, doc_id in enumerate(sorted(ids, reverse=True)):
            want[doc_id, max(ids), len(ids), i == 0, hashlib.sha256(text.encode()).hexdigest()] += 1
    assert Counter(map(tuple, exact_copies.exact_copy_groups(spark, str(tmp_path)).collect())) == want


def test_similar_documents(docs, empty, tmp_path):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for i, text, *_ in corpus():
        w = words((text or "").translate(lower))
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {i: new if g == old else g for i, g in group.items()}
    got = by_id(similar_documents.similar_groups(docs, f"{tmp_path}/a"))
    assert {i: tuple(r)[1:] for i, r in got.items()} == {i: (len(sets[i]), group[i]) for i in sets}
    assert len(set(group.values())) < len(group) - 5
    assert similar_documents.similar_groups(empty, f"{tmp_path}/b").count() == 0


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a bigint, b bigint")
    got = {r[0]: r[1] for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_repeated_passages(docs, empty, tmp_path):
    first, cut = {}, 0
    repeated = docs.union(docs.where("doc_id IN (0, 7)")).coalesce(1)
    assert repeated_passages.without_repeats(repeated, f"{tmp_path}/c").count() == len(corpus()) + 2
    got = by_id(repeated_passages.without_repeats(repeated, f"{tmp_path}/a"))
    for i, text, *_ in corpus():
        w = words(text)
        gone = [False] * len(w)
        for k in range(len(w) - 49):
            if first.setdefault(tuple(w[k:k + 50]), i) != i:
                gone[k:k + 50] = [True] * 50
        kept = " ".join(x for x, g in zip(w, gone) if not g)
        assert tuple(got[i])[1:4] == (len(w), sum(gone), hashlib.sha256(kept.encode()).hexdigest())
        cut += any(gone)
    assert cut > 8
    assert repeated_passages.without_repeats(empty, f"{tmp_path}/b").count() == 0


def test_mix_meets_targets_and_repeats_itself(docs, empty):
    taken = mixing.words_taken(mixing.document_sizes(docs), seed=5)
    rows = taken.collect()
    assert sorted(rows) == sorted(mixing.words_taken(mixing.document_sizes(docs), seed=5).collect())
    sums = defaultdict(int)
    for r in rows:
        assert r["size"] == len(words(corpus()[r["doc_id"]][1])) and 0 <= r["taken"] <= 3 * r["size"]
        sums[r["source"], r["target"], r["source_size"]] += r["taken"]
    assert all(abs(n - target) <= 1 and target <= 3 * size for (_, target, size), n in sums.items())
    assert sum(t for _, t, _ in sums) == pytest.approx(sum(s for *_, s in sums))
    assert mixing.mix_documents(docs).columns == docs.columns
    assert mixing.mix_documents(empty).count() == 0


def test_mix_takes_part_of_a_source_without_ids(spark):
    rows = [(None, f"ten words of text {i} " + "w " * 5, "a") for i in range(100)]
    rows += [(i % 3, f"ten words of text {i} " + "w " * 5, "b") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    taken = Counter(r["source"] for r in mixing.mix_documents(docs, weights=(1, 4)).collect())
    assert taken == {"a": 40, "b": 160}


def test_packing_places_every_id_once(docs, empty, tmp_path):
    got, ids = defaultdict(dict), WordIds(vocabulary_file())
    rows = packing.pack_documents(docs, f"{tmp_path}/a", vocabulary_file(), capacity=512).collect()
    sequences = defaultdict(list)
    for r in rows:
        got[r["doc_id"]][r["start"]] = (r["length"], r["ids_crc32"])
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for row in corpus():
        data = ids.encode((row[1] or "").encode()) + b"\1\0\0\0"
        assert got[row[0]] == {at // 4: (len(data[at:at + 2048]) // 4, zlib.crc32(data[at:at + 2048]))
                               for at in range(0, len(data), 2048)}
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 512
    counts = np.bincount([r["length"] for r in rows], minlength=513)
    assert len(sequences) <= packing.lower_bound(counts, 512) + 1
    assert packing.pack_documents(empty, f"{tmp_path}/b", vocabulary_file()).count() == 0


def test_bin_completion_beats_best_fit():
    lengths = np.random.default_rng(0).integers(1200, 1500, 3000)
    counts = np.bincount(lengths, minlength=4097)
    found = packing.pack_lengths(lengths)
    assert sorted(sum(found, [])) == sorted(lengths.tolist()) and max(map(sum, found)) <= 4096
    assert packing.lower_bound(counts, 4096) <= len(found) < len(packing.best_fit(counts, 4096))


def test_bin_completion_tries_sequences_of_many_pieces():
    found = packing.pack_lengths(np.array([1100, 1090, 1020, 1015, 1003, 1000, 988, 976]))
    assert sorted(map(sum, found)) == [4096, 4096]


@pytest.mark.parametrize("long", [4000, 4096])
def test_bin_completion_gets_past_many_long_pieces(long):
    short = np.random.default_rng(0).integers(1200, 1500, 3000)
    assert len(packing.pack_lengths(np.append(np.full(21_000, long), short))) == 22_000


def test_undominated_fillings_are_complete():
    rng = random.Random(2)
    for _ in range(30):
        lengths = [rng.randint(1, 20) for _ in range(8)]
        search = packing.Search(np.bincount(lengths, minlength=41), 40, 10**6, rng.random())
        got = [tuple(sorted(f)) for f in search.fillings(30, 0)]
        ways = {tuple(sorted(x for i, x in enumerate(lengths) if chosen >> i & 1)) for chosen in range(256)}
        want = set()
        for way in ways:
            left = Counter(lengths) - Counter(way)
            parts = [[x for i, x in enumerate(way) if chosen >> i & 1] for chosen in range(1 << len(way))]
            better = any(sum(part) <= x <= sum(part) + 30 - sum(way) and part != [x] for x in left for part in parts)
            if sum(way) <= 30 and not better:
                want.add(way)
        assert len(got) == len(set(got)) and set(got) == want
        assert [sum(f) for f in got] == sorted(map(sum, got), reverse=True)


def test_archives_round_trip_and_reject_damage(spark, tmp_path):
    pages = [(1, "http://a/\r\nb", "é" * 200), (2, None, "é" * 200), (3, "u", None), (4, "u", ""), (5, "u", "short"),
             (6, "u", "short"), (None, "u", "w" * 300), (8, "u", "<p>" * 90_000)]
    files = web_archives.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), str(tmp_path))
    got = by_id(web_archives.read_archives(files))
    for page_id, _, html in pages:
        row, payload = got[page_id], (html or "").encode()
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (row["record_type"], row["refers_to"]) == (("revisit", 1) if page_id == 2 else ("response", None))
    record = web_archives.record(1, "u", b"payload", hashlib.sha256(b"payload").hexdigest(), None, "2000-01-01T00:00:00Z")
    with pytest.raises(ValueError):
        web_archives.parse_record(record.replace(b"payload\r\n", b"pay\r\n"))
    with pytest.raises(ValueError):
        web_archives.parse_record(record.replace(b"payload\r\n", b"pAyload\r\n"))


def test_text_statistics(docs, empty):
    got = by_id(text_statistics(docs))
    for i, text, *_ in corpus():
        w, seen, again = words(text), set(), 0
        for line in (text or "").split("\n"):
            if WORD.search(line):
                again += line in seen
                seen.add(line)
        windows = Counter(tuple(w[k:k + 8]) for k in range(len(w) - 7))
        covered = {j for k in range(len(w) - 7) if windows[tuple(w[k:k + 8])] > 1 for j in range(k, k + 8)}
        symbols = sum(map((text or "").count, "#*$%&|<>"))
        assert tuple(got[i])[1:6] == (len(w), sum(map(len, w)), symbols, again, len(covered))
    assert text_statistics(empty).count() == 0


def labelled(spark):
    """Half plain prose, half prose full of symbols, with labels."""
    rng = random.Random(1)
    rows = [(i, " ".join("".join(rng.choices("aeiorst", k=5)) + ("$%" if i % 2 and rng.random() < 0.7 else "")
                         for _ in range(60)), 100) for i in range(600)]
    return (spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint"),
            spark.createDataFrame([(i, 1 - i % 2) for i in range(500)], "doc_id bigint, quality int"))


def test_quality_rules_and_scores_on_held_out_labels(spark, docs, tmp_path):
    texts, labels = labelled(spark)
    judged = quality_rules.judge_documents(texts, labels, f"{tmp_path}/a")
    assert {r["doc_id"] for r in judged.where("kept").collect()} == set(range(0, 600, 2))
    model = quality_scores.fit(*quality_scores.labelled_features(texts, labels))
    scores = by_id(quality_scores.score_documents(texts, model))
    assert all((scores[i]["score"] > 0.5) == (i % 2 == 0) for i in range(500, 600))
    assert quality_rules.judge_documents(docs, labels.limit(0), f"{tmp_path}/b").where("kept").count() > 0
    assert all(0 <= r["score"] <= 1 for r in quality_scores.score_documents(docs, model).collect())


def test_factorisation_identity():
    rng = np.random.default_rng(0)
    model = quality_scores.Machine(0.5, rng.normal(size=quality_scores.SLOTS), rng.normal(size=(quality_scores.SLOTS, 3)))
    slots, x = np.array([3, 8, 20, 5]), np.array([1.0, 2.0, 0.5, 1.5])
    pairs = sum(model.factors[slots[i]] @ model.factors[slots[j]] * x[i] * x[j] for i in range(4) for j in range(i))
    assert model.margin(slots, x, np.array([0, 4]))[0][0] == pytest.approx(0.5 + model.linear[slots] @ x + pairs)


def test_personal_data(spark, tmp_path):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
                "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
                "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    # Invented addresses, numbers and a token.
    texts = ["a@b.c_x@d.e a@b.c@d.e", "1.2.3.4.5.6.7.8 999.1.1.1 0001.2.3.004", "4111 1111 1111 1111 4111111111111112",
             "\U0001F600 +1 (555) 555-0100.+44 20 7946 0958+1 2", 'token = "0123456789abcdef0123456789abcdef01234567"',
             "a." * 5000 + "@b.c" + ".c" * 9000, "1" * 30_000, None, "",
             "\n".join(str(i * i) for i in range(90_000)), "; ".join(f"10.{i % 300}.7.{i % 11}" for i in range(70_000))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert "Python" not in personal_data.candidate_spans(df)._jdf.queryExecution().toString()
    got = by_id(personal_data.private_spans(df, f"{tmp_path}/a"))

    def valid(kind: str, match: str) -> bool:
        digits = re.sub("[^0-9]", "", match)
        luhn = sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(digits[::-1])) % 10 == 0
        return {"email": True, "ip": all(int(p) < 256 for p in match.split(".")) if kind == "ip" else False,
                "card": 13 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]

    for i, text in enumerate(texts):
        want = [(k, m.start(), m.end()) for k, p in patterns.items() for m in re.finditer(p, text or "") if valid(k, m[0])]
        assert [(s["kind"], s["start"], s["end"]) for s in got[i]["private"] if s["base"]] == want
    assert ("secret", 9, 49) in [(s["kind"], s["start"], s["end"]) for s in got[4]["private"]]
