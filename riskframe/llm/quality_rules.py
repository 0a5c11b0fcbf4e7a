"""Learn readable quality rules from labelled documents.

A decision list is grown by sequential covering. Each rule is a conjunction of
thresholds on text statistics. It grows, condition by condition, until it
covers (almost) no good document of the growing part; it is then pruned on
documents it has not seen, and kept only if it is right often enough there.
The documents it covers are set aside, and the next rule is grown on the rest.
The list becomes an ordered Spark ``CASE WHEN``.

Learning uses the statistics of about ``MOST_LABELLED`` labelled documents,
chosen by a hash of their ids; the rules then judge every document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.text_statistics import text_statistics
from riskframe.llm.texts import hashed_sample, read_corpus
from riskframe.plans.base import write_table
from riskframe.session import run_folder

MOST_LABELLED = 20_000
MOST_RULES = 12
MOST_CONDITIONS = 4
CUTS = 40
LEAST_PRECISION = 0.9
LEAST_COVERED = 5

# Name -> numerator, denominator, factor. A text without words has 0 everywhere.
RATIOS = {
    "characters_per_word": ("word_chars", "n_words"),
    "symbols_per_character": ("n_symbols", "word_chars"),
    "capitals_per_character": ("n_capitals", "word_chars"),
    "marks_per_word": ("n_marks", "n_words"),
    "digits_per_character": ("n_digits", "word_chars"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


@dataclass(frozen=True)
class Condition:
    """``feature > cut`` or ``feature <= cut``."""

    feature: str
    above: bool
    cut: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return (values[self.feature] > self.cut) == self.above

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.cut if self.above else value <= self.cut


Rule = tuple[Condition, ...]


def with_ratios(statistics: DataFrame) -> DataFrame:
    """Add the features of ``RATIOS`` and ``words`` to text statistics."""
    ratio = lambda a, b: F.coalesce(F.try_divide(F.col(a).cast("double"), F.col(b)), F.lit(0.0))
    return statistics.withColumns({k: ratio(*v) for k, v in RATIOS.items()} | {"words": F.col("n_words").cast("double")})


FEATURES = (*RATIOS, "words")


def _covered(rule: Rule, values: dict[str, np.ndarray]) -> np.ndarray:
    found = np.ones(len(next(iter(values.values()))), bool)
    for condition in rule:
        found &= condition.holds(values)
    return found


def _grow(values: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray) -> Rule:
    """Add the condition with the highest information gain until no good row is covered."""
    rule: list[Condition] = []
    while len(rule) < MOST_CONDITIONS and (~bad[rows]).any() and bad[rows].any():
        wrong, n = bad[rows], len(rows)
        before = np.log2(wrong.mean())
        best, choice = 1e-9, None
        for feature in values:
            x = values[feature][rows]
            for cut in np.unique(np.quantile(x, np.linspace(0, 1, CUTS), method="lower")):
                over = x > cut
                for above in (True, False):
                    inside = over if above else ~over
                    caught = int((inside & wrong).sum())
                    if caught < LEAST_COVERED or inside.sum() == n:
                        continue
                    gain = caught * (np.log2(caught / inside.sum()) - before)
                    if gain > best:
                        best, choice = gain, Condition(feature, above, float(cut))
        if choice is None:
            break
        rule.append(choice)
        rows = rows[choice.holds({choice.feature: values[choice.feature][rows]})]
    return tuple(rule)


def _prune(rule: Rule, values: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """The start of the rule that does best on unseen rows."""
    def worth(part: Rule) -> float:
        hit = bad[_covered(part, values)]
        return (2 * hit.sum() - len(hit)) / (len(hit) + 1)

    return max((rule[:n] for n in range(len(rule), 0, -1)), key=worth, default=())


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray) -> list[Rule]:
    """An ordered list of rules that reject bad rows; empty if there is nothing to learn."""
    part = np.arange(len(bad)) % 3 == 2
    grow, held = np.flatnonzero(~part), {k: v[part] for k, v in values.items()}
    unseen, rules = bad[part], []
    while len(rules) < MOST_RULES and bad[grow].sum() >= LEAST_COVERED:
        rule = _prune(_grow(values, bad, grow), held, unseen)
        if not rule:
            break
        grow = grow[~_covered(rule, {k: v[grow] for k, v in values.items()})]
        hit = unseen[_covered(rule, held)]
        if len(hit) < LEAST_COVERED or hit.mean() < LEAST_PRECISION:
            continue
        rules.append(rule)
        rest = ~_covered(rule, held)
        held, unseen = {k: v[rest] for k, v in held.items()}, unseen[rest]
    return rules


def rejecting_rule(rules: list[Rule]) -> Column:
    """Number of the first rule that rejects a row (1 for the first), NULL if none does."""
    chosen = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        condition = F.lit(True)
        for c in rule:
            condition &= c.column()
        chosen = F.when(condition, number).otherwise(chosen)
    return chosen


def labelled_rules(statistics: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> list[Rule]:
    """Rules from the statistics of labelled documents; a document with any label 0 is bad."""
    marks = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(
        F.min("quality").alias("quality"))
    rows = (with_ratios(statistics).join(hashed_sample(marks, "doc_id", most), "doc_id")
            .select("doc_id", "quality", *FEATURES).toPandas().sort_values(["doc_id", *FEATURES]))
    return learn_rules({f: rows[f].to_numpy(float) for f in FEATURES}, rows["quality"].to_numpy() == 0)


def judge(statistics: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add base_failed, rejected_by (a rule's number) and kept to text statistics.

    Texts of fewer than 20 words, or with over 30% of their words in repeated
    8-word windows, fail whatever the rules say. That includes empty texts.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = with_ratios(statistics).withColumns({"base_failed": failed, "rejected_by": rejecting_rule(rules)})
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull()).drop(*FEATURES)


def judge_documents(docs: DataFrame, labels: DataFrame, folder: str,
                    keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Columns ``keys`` (doc_id among them), statistics and verdict of every document; the texts are read once."""
    statistics = write_table(text_statistics(docs, keys), f"{folder}/statistics")
    return judge(statistics, labelled_rules(statistics, labels))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the learned rules keep it."""
    judged = judge_documents(read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels"),
                             run_folder(spark, "quality_rules"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "rejected_by")
