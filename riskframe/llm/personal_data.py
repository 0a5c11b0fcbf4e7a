"""Find personal data in texts: fixed patterns, plus what weak supervision adds.

Four kinds have an exact definition: e-mail and IP addresses, payment cards
and phone numbers. They are always reported. Other candidates are long mixed
strings (access tokens and the like) and numbers that fail their check. Three
labelers vote on every candidate, each for, against or not at all:

- pattern: does it pass the check of its kind?
- gazetteer: does a telling word stand just before it?
- context: is it assigned or quoted, or part of a path or name?

Expectation-maximisation estimates how reliable each labeler is and how likely
each pattern of votes means personal data. With these as soft labels, a
logistic classifier of spans is trained and applied to every candidate.

Everything runs as Spark SQL expressions. The driver sees counts per
combination of votes and features only, whose number is fixed.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.texts import read_corpus
from riskframe.plans.base import write_table
from riskframe.session import run_folder

_LOCAL, _OCTET = "A-Za-z0-9._%+-", "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9][0-9]?)"
_DIGITS = "regexp_replace(m, '[^0-9]', '')"

# Kind -> what a text must contain to be searched, pattern, check of a match ``m``.
# Possessive quantifiers and the condition on the character before keep the
# search linear in the text; they find the same matches as the plain patterns.
KINDS = {
    "email": ("contains(text, '@')",
              rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "true"),
    "ip": ("text RLIKE '[0-9][.][0-9]'", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
           f"m RLIKE '^{_OCTET}([.]{_OCTET}){{3}}$'"),
    "card": ("text RLIKE '[0-9][ -]?[0-9]'", r"[0-9](?:[\x20-]?[0-9])++",
             f"length({_DIGITS}) BETWEEN 13 AND 19 AND luhn_check({_DIGITS})"),
    "phone": ("contains(text, '+')", r"\+[0-9][\x20().0-9-]+[0-9]", f"length({_DIGITS}) BETWEEN 9 AND 15"),
    "secret": ("text RLIKE '[0-9]'",
               r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{20,}+",
               "m RLIKE '^[^A-Za-z]*+[A-Za-z][^0-9]*+[0-9][^A-Za-z]*+[A-Za-z][^0-9]*+[0-9]'"),
}
BASE_KINDS = ("email", "ip", "card", "phone")
# Words that announce personal data or credentials, in lower case.
TELLING = ("account", "address", "api", "bearer", "call", "card", "contact", "email", "iban", "key", "mail", "passwd",
           "password", "phone", "secret", "ssn", "tel", "token", "visa")
CONTEXT = 24
BLOCK = 500
LABELERS = ("pattern", "gazetteer", "context")
FEATURES = (*LABELERS, "kind", "size", "before", "after")
_SPAN = "struct<kind:string,start:bigint,end:bigint,base:boolean,pattern:int,gazetteer:int,context:int,size:int,before:int,after:int>"


def _character_class(character: str) -> str:
    return (f"CASE WHEN {character} = '' THEN 0 WHEN {character} RLIKE '[\\\\s]' THEN 1 "
            f"WHEN {character} RLIKE '[=:\"\\']' THEN 2 WHEN {character} RLIKE '[A-Za-z0-9/_]' THEN 3 ELSE 4 END")


def _quoted(pattern: str) -> str:
    return "r'" + pattern + "'"


def _bound(name: str, value: str, expression: str) -> str:
    """``expression`` with ``name`` for ``value``, which is evaluated once."""
    return f"transform(array({value}), {name} -> {expression})[0]"


def _spans(kind: str) -> Column:
    """All matches of a kind with position, votes and features, from column ``found`` and the text around them."""
    _, pattern, check = KINDS[kind]
    base = "true" if kind in BASE_KINDS else "false"
    telling = "|".join(TELLING)
    check = check.replace("m RLIKE", "s.m RLIKE").replace("(m,", "(s.m,")
    # One part for each match: the gap before it, the match, and the character that the part begins with.
    # The last part is the rest of the text and has no match.
    parts = f"""
      transform(zip_with({kind}, split(text, {_quoted(pattern)}, -1), (m, gap) -> struct(m, gap)), x -> struct(
        x.m AS m, CAST(length(x.gap) AS bigint) AS gap, length(x.gap) + coalesce(length(x.m), 0) AS length,
        right(x.gap, {CONTEXT}) AS left_text, left(concat(x.gap, coalesce(x.m, '')), 1) AS first))"""
    # Positions are summed up in blocks, because appending to an array copies it.
    blocks = f"transform(sequence(0, (size(parts) - 1) DIV {BLOCK}), b -> slice(parts, b * {BLOCK} + 1, {BLOCK}))"
    starts = """
      aggregate(blocks, struct(0L AS at, CAST(array() AS array<bigint>) AS starts),
        (a, block) -> struct(a.at + aggregate(block, 0L, (n, x) -> n + x.length) AS at, array_append(a.starts, a.at) AS starts),
        a -> a.starts)"""
    placed = f"""
      flatten(zip_with(blocks, {starts}, (block, start) -> aggregate(block,
        struct(start AS at, CAST(array() AS array<bigint>) AS starts),
        (a, x) -> struct(a.at + x.length AS at, array_append(a.starts, a.at + x.gap) AS starts), a -> a.starts)))"""
    described = f"""
      transform(slice(zip_with(parts, {_bound("blocks", blocks, placed)}, (x, start) -> struct(x, start)), 1, size(parts) - 1),
        (p, i) -> struct(p.x.m AS m, p.start AS start, p.start + length(p.x.m) AS end, lower(p.x.left_text) AS near,
                         right(rtrim(p.x.left_text), 1) AS opening, right(p.x.left_text, 1) AS touching,
                         parts[i + 1].first AS next))"""
    voted = f"""
      transform({_bound("parts", parts, described)},
        s -> struct('{kind}' AS kind, s.start AS start, s.end AS end, {base} AND {check} AS base,
          IF({check}, 1, -1) AS pattern,
          IF(s.near RLIKE '\\\\b({telling})\\\\b', 1, 0) AS gazetteer,
          CASE WHEN s.opening RLIKE '[=:"\\']' THEN 1 WHEN s.touching RLIKE '[A-Za-z0-9/_]' THEN -1 ELSE 0 END AS context,
          CAST(least(7, (s.end - s.start) DIV 8) AS int) AS size,
          {_character_class("s.touching")} AS before, {_character_class("s.next")} AS after))"""
    return F.when(F.size(kind) > 0, F.expr(voted)).otherwise(F.array()).cast(f"array<{_SPAN}>")


def candidate_spans(docs: DataFrame) -> DataFrame:
    """doc_id and all candidates of every document, ordered by kind and start; a NULL text has none."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = texts.withColumns({
        kind: F.expr(f"IF({needed}, regexp_extract_all(text, {_quoted(pattern)}, 0), CAST(array() AS array<string>))")
        for kind, (needed, pattern, _) in KINDS.items()})
    return found.select("doc_id", F.concat(*[_spans(kind) for kind in KINDS]).alias("spans"))


def labeler_posteriors(counts: dict[tuple[int, ...], int], rounds: int = 100) -> dict[tuple[int, ...], float]:
    """For each pattern of votes (1, 0 or -1 per labeler) the probability of personal data.

    Labelers err independently given the truth. They start out as better than
    chance, which settles which of the two classes is which.
    """
    width = len(next(iter(counts), ()))
    chance = [[{1: 0.6, 0: 0.3, -1: 0.1} for _ in range(width)], [{1: 0.1, 0: 0.3, -1: 0.6} for _ in range(width)]]
    prior, posterior = 0.5, {}
    for _ in range(rounds):
        for votes in counts:
            yes, no = (p * math.prod(c[j][v] for j, v in enumerate(votes))
                       for p, c in zip((prior, 1 - prior), chance))
            posterior[votes] = yes / (yes + no)
        total = sum(counts.values()) + 2
        prior = (1 + sum(n * posterior[v] for v, n in counts.items())) / total
        for c, share in enumerate((lambda v: posterior[v], lambda v: 1 - posterior[v])):
            for j in range(width):
                seen = {value: 0.5 + sum(n * share(v) for v, n in counts.items() if v[j] == value)
                        for value in (1, 0, -1)}
                chance[c][j] = {value: s / sum(seen.values()) for value, s in seen.items()}
    return posterior


def train_classifier(counts: Sequence[Row], rounds: int = 200) -> dict[tuple, float]:
    """Logistic weights by (feature, value), the bias under ``()``; counts have FEATURES and ``count``.

    The labels are the posteriors of each row's votes. AdaGrad steps over the
    counts, which number a few thousand at most, whatever the corpus.
    """
    votes: dict[tuple[int, ...], int] = defaultdict(int)
    for row in counts:
        votes[tuple(row[x] for x in LABELERS)] += row["count"]
    posterior, total = labeler_posteriors(votes), sum(votes.values())
    rows = [([(), *((f, row[f]) for f in FEATURES)], row["count"] / total, posterior[tuple(row[x] for x in LABELERS)])
            for row in counts]
    weight: dict[tuple, float] = defaultdict(float)
    seen: dict[tuple, float] = defaultdict(lambda: 1e-9)
    for _ in range(rounds):
        step: dict[tuple, float] = defaultdict(float)
        for keys, share, target in rows:
            error = share * (1 / (1 + math.exp(-sum(weight[k] for k in keys))) - target)
            for k in keys:
                step[k] += error
        for k, s in step.items():
            seen[k] += s * s
            weight[k] -= 0.3 * s / math.sqrt(seen[k])
    return dict(weight)


def _log_odds(span: Column, model: dict[tuple, float]) -> Column:
    score = F.lit(model.get((), 0.0))
    for feature in FEATURES:
        value = F.lit(0.0)
        for key, weight in model.items():
            if key and key[0] == feature:
                value = F.when(span[feature] == key[1], weight).otherwise(value)
        score += value
    return score


def private_spans(docs: DataFrame, folder: str) -> DataFrame:
    """doc_id and private: spans (kind, start, end, base) ordered by kind and start.

    Positions count characters; ``end`` is exclusive. ``base`` marks spans that
    meet the definition of their kind; the classifier can add others but never
    removes these. Texts are read once.
    """
    found = write_table(candidate_spans(docs), f"{folder}/candidates")
    counts = (found.select(F.explode("spans").alias("s")).select("s.*").groupBy(*FEATURES).count().collect())
    model = train_classifier(counts)
    return found.select("doc_id", F.filter("spans", lambda s: s["base"] | (_log_odds(s, model) > 0)).alias("private"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = private_spans(read_corpus(spark, data_dir), run_folder(spark, "personal_data"))
    text = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    base = F.filter("private", lambda s: s["base"])
    counts = [F.expr(f"size(filter(private, s -> s.base AND s.kind = '{kind}'))").cast("bigint").alias(f"n_{kind}")
              for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(F.array_join(F.transform(base, text), ","), 256).alias("base_sha256"),
                        F.array_join(F.transform("private", text), ",").alias("spans"))
