"""Aggregations: table profiles, default rates, roll rates, model metrics, returns.

Each operator is one ``groupBy``/``agg`` (or a global ``agg``) so Spark can
combine partially on the map side before shuffling; none gathers a group's
rows into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField, StructType

from riskframe.functions.scalar import safe_div
from riskframe.operators.joins import latest_per_key
from riskframe.operators.labels import CHARGED_OFF, DELINQUENT_STATES

_FLOATING = ("double", "float")


def _missing(df: DataFrame, c: str) -> Column:
    m = F.col(c).isNull()
    if df.schema[c].dataType.typeName() in _FLOATING:
        m = m | F.isnan(c)
    return m


def _unpivot_struct(pairs: list[tuple[str, Column]], name: str = "column_name",
                    value: str = "value") -> Column:
    return F.explode(F.array(*[F.struct(F.lit(n).alias(name), v.alias(value)) for n, v in pairs]))


def missing_profile(df: DataFrame) -> DataFrame:
    """Missing values per column (NULL, or NaN in a floating column); only columns with any.

    One global aggregate with a ``count_if`` per column, then an unpivot of
    its single row.
    """
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(df.columns)])
    pairs = [(c, F.col(f"_m{i}")) for i, c in enumerate(df.columns)]
    long = counts.select("_rows", _unpivot_struct(pairs, value="n_missing").alias("p"))
    return (long.select(F.col("p.column_name").alias("column_name"),
                        F.col("p.n_missing").cast("bigint").alias("n_missing"),
                        safe_div(F.col("p.n_missing"), F.col("_rows")).alias("share"))
            .filter(F.col("n_missing") > 0))


def _family(field: StructField) -> str:
    t = field.dataType
    if isinstance(t, NumericType):
        return "numeric"
    return t.typeName()


def _same(a, b) -> bool:
    """Equality as in Spark, where NaN equals NaN."""
    return a == b or (a != a and b != b)


def redundancy_profile(df: DataFrame) -> DataFrame:
    """All-NULL, constant, copied and fixed-offset columns, one row per finding.

    Pass one aggregates a few statistics per column. Only pairs those
    statistics cannot rule out (same NULL count and, for copies, the same
    range; for offsets, equal range differences) go to pass two, a single
    aggregate of pairwise tests. Only column names and statistics reach the
    driver.
    """
    spark = df.sparkSession
    fields = df.schema.fields
    names = [f.name for f in fields]
    fam = {f.name: _family(f) for f in fields}
    comparable = {c for c in names if fam[c] in ("numeric", "string", "date", "timestamp", "boolean")}

    stats_exprs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(names):
        stats_exprs.append(F.count(c).alias(f"n{i}"))
        if c in comparable:
            stats_exprs += [F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
    stats = df.agg(*stats_exprs).first()
    rows = stats["_rows"]

    findings: list[tuple] = []
    for i, c in enumerate(names):
        n = stats[f"n{i}"]
        if n == 0:
            findings.append((c, "all_null", None, None))
        elif c in comparable and n == rows and _same(stats[f"lo{i}"], stats[f"hi{i}"]):
            findings.append((c, "constant", None, None))

    candidates: list[tuple[int, int, str]] = []
    for j, b in enumerate(names):
        for i, a in enumerate(names[:j]):
            if a not in comparable or b not in comparable or fam[a] != fam[b]:
                continue
            if stats[f"n{i}"] != stats[f"n{j}"]:
                continue
            if stats[f"n{i}"] == 0:
                # Both entirely NULL: equal in every row, NULL matching NULL.
                findings.append((b, "copy", a, None))
                continue
            if all(_same(stats[f"{end}{i}"], stats[f"{end}{j}"]) for end in ("lo", "hi")):
                candidates.append((i, j, "copy"))
            if fam[a] == "numeric":
                d_lo = stats[f"lo{j}"] - stats[f"lo{i}"]
                d_hi = stats[f"hi{j}"] - stats[f"hi{i}"]
                if d_lo == d_hi:
                    candidates.append((i, j, "offset"))

    if candidates:
        tests = []
        for k, (i, j, kind) in enumerate(candidates):
            a, b = F.col(names[i]), F.col(names[j])
            if kind == "copy":
                tests.append(F.bool_and(a.eqNullSafe(b)).alias(f"t{k}"))
            else:
                both = a.isNotNull() & b.isNotNull()
                diff = F.when(both, b.cast("double") - a.cast("double"))
                tests += [F.bool_and(a.isNull() == b.isNull()).alias(f"t{k}"),
                          F.min(diff).alias(f"dmin{k}"), F.max(diff).alias(f"dmax{k}")]
        res = df.agg(*tests).first()
        copies = {(i, j) for k, (i, j, kind) in enumerate(candidates)
                  if kind == "copy" and res[f"t{k}"]}
        for k, (i, j, kind) in enumerate(candidates):
            if kind == "copy" and (i, j) in copies:
                findings.append((names[j], "copy", names[i], None))
            elif kind == "offset" and (i, j) not in copies and res[f"t{k}"] \
                    and res[f"dmin{k}"] is not None and res[f"dmin{k}"] == res[f"dmax{k}"]:
                findings.append((names[j], "offset", names[i], float(res[f"dmin{k}"])))

    schema = StructType.fromJson({"type": "struct", "fields": [
        {"name": "column_name", "type": "string", "nullable": False, "metadata": {}},
        {"name": "finding", "type": "string", "nullable": False, "metadata": {}},
        {"name": "other_column", "type": "string", "nullable": True, "metadata": {}},
        {"name": "offset", "type": "double", "nullable": True, "metadata": {}},
    ]})
    return spark.createDataFrame(findings, schema)


def level_counts(df: DataFrame, cols: Sequence[str], name: str = "column_name",
                 level: str = "level") -> DataFrame:
    """Rows per level of each column (long form); NULL is its own level."""
    long = df.select(_unpivot_struct([(c, F.col(c).cast("string")) for c in cols],
                                     name=name, value=level).alias("p"))
    return long.groupBy(F.col(f"p.{name}").alias(name), F.col(f"p.{level}").alias(level)) \
        .agg(F.count(F.lit(1)).alias("n"))


def levels(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL values of a column."""
    return df.select(column).filter(F.col(column).isNotNull()).distinct()


def default_rate(df: DataFrame, label: str = "bad", by: Sequence[str] = (),
                 with_total: bool = False) -> DataFrame:
    """Number and share of bad rows per group (rows with a NULL label left out).

    ``with_total`` adds a row with NULL group values for all labelled rows
    (a rollup, computed in the same aggregation).
    """
    labelled = df.filter(F.col(label).isNotNull())
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(label).cast("bigint").alias("n_bad")]
    if with_total and by:
        grouped = labelled.rollup(*by).agg(*aggs, F.grouping_id().alias("_gid"))
        keep = (F.col("_gid") == 0) | (F.col("_gid") == (1 << len(by)) - 1)
        grouped = grouped.filter(keep).drop("_gid")
    else:
        grouped = labelled.groupBy(*by).agg(*aggs)
    return grouped.withColumn("default_rate", safe_div("n_bad", "n"))


def roll_rates(history: DataFrame, key: str = "loan_id", order: str = "period",
               status: str = "period_end_lstat", states: Sequence[str] = DELINQUENT_STATES,
               target: str = CHARGED_OFF, weight: str = "period") -> DataFrame:
    """For each state: of its rows (or loans) whose loan ended elsewhere, the share charged off.

    ``weight="period"`` counts history rows, repeats included;
    ``weight="loan"`` counts distinct loans. The loan's last status is its
    status on the row with the largest ``order``. Every state gets a row.
    """
    if weight not in ("period", "loan"):
        raise ValueError(f"weight must be 'period' or 'loan', not {weight!r}")
    spark = history.sparkSession
    last = latest_per_key(history.select(key, order, status), key, order) \
        .select(key, F.col(status).alias("_last_status"))
    # Rows per (loan, state) before the join: repeated rows of one loan
    # collapse on the map side instead of meeting the join as one hot key.
    in_state = history.filter(F.col(status).isin(list(states))) \
        .groupBy(key, F.col(status).alias("state")).agg(F.count(F.lit(1)).alias("_rows"))
    weight_col = F.col("_rows") if weight == "period" else F.lit(1)
    moved = in_state.join(last, key, "inner").filter(
        F.col("_last_status").isNotNull() & (F.col("_last_status") != F.col("state")))
    counts = moved.groupBy("state").agg(
        F.sum(weight_col).alias("n"),
        F.sum(F.when(F.col("_last_status") == target, weight_col).otherwise(0)).alias("n_charged_off"))
    all_states = spark.createDataFrame([(s,) for s in states], "state string")
    n_name = "n_rows" if weight == "period" else "n_loans"
    return (all_states.join(counts, "state", "left")
            .select("state",
                    F.coalesce("n", F.lit(0)).cast("bigint").alias(n_name),
                    F.coalesce("n_charged_off", F.lit(0)).cast("bigint").alias("n_charged_off"))
            .withColumn("roll_rate", safe_div("n_charged_off", n_name)))


def confusion_metrics(df: DataFrame, label: str, pred: str, by: Sequence[str] = ()) -> DataFrame:
    """TP, TN, FP, FN, accuracy, sensitivity and specificity in one aggregate (positive = 1)."""
    y, p = F.col(label), F.col(pred)
    out = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
    )
    return out.withColumns({
        "accuracy": safe_div(F.col("tp") + F.col("tn"), F.col("n")),
        "sensitivity": safe_div("tp", F.col("tp") + F.col("fn")),
        "specificity": safe_div("tn", F.col("tn") + F.col("fp")),
    })


def portfolio_return(df: DataFrame, pred: str | None = None, by: Sequence[str] = (),
                     amount: str = "loan_amnt", with_total: bool = False) -> DataFrame:
    """Capital, gains, losses, profit and return for all rows, and for rows predicted good.

    Expects ``gain``, ``loss`` and ``profit`` columns (see ``loan_profit``).
    With ``pred`` the screened columns cover rows whose prediction is 0.
    ``with_total`` adds subtotals up to the whole book (a rollup over ``by``).
    """
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(amount).alias("capital"),
            F.sum("gain").alias("gains"), F.sum("loss").alias("losses"),
            F.sum("profit").alias("profit")]
    if pred is not None:
        ok = F.col(pred) == 0
        aggs += [F.sum(F.when(ok, F.col(amount))).alias("capital_screened"),
                 F.sum(F.when(ok, F.col("profit"))).alias("profit_screened")]
    grouped = df.rollup(*by).agg(*aggs, F.grouping_id()).where("n > 0") if with_total else df.groupBy(*by).agg(*aggs)
    out = grouped.withColumn("ret", safe_div("profit", "capital"))
    if pred is not None:
        out = out.withColumn("return_screened", safe_div("profit_screened", "capital_screened"))
    return out


def return_stats(df: DataFrame, gross: str, by: Sequence[str] = ()) -> DataFrame:
    """Geometric mean, population sd and (geo_mean - 1)/sd of gross returns.

    The geometric mean is NULL when any return is not positive (a logarithm
    would otherwise silently skip it); the ratio is NULL when sd is 0.
    """
    r = F.col(gross)
    out = df.filter(r.isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(r).alias("_min"),
        F.avg(F.log(F.when(r > 0, r))).alias("_mlog"),
        F.stddev_pop(r).alias("sd"),
    )
    out = out.withColumn("geo_mean", F.when(F.col("_min") > 0, F.exp("_mlog")))
    out = out.withColumn("ratio", safe_div(F.col("geo_mean") - 1.0, F.col("sd")))
    return out.select(*by, "n", "geo_mean", "sd", "ratio")


def column_range(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Minimum and maximum of each column, skipping NULL and NaN."""
    aggs = []
    for c in cols:
        v = F.col(c)
        if df.schema[c].dataType.typeName() in _FLOATING:
            v = F.when(~F.isnan(c), v)
        aggs += [F.min(v).alias(f"min_{c}"), F.max(v).alias(f"max_{c}")]
    return df.groupBy(*by).agg(*aggs)


def score_profile(df: DataFrame, column: str, score: str, label: str | None = None) -> DataFrame:
    """Count and mean predicted score per level (and the observed rate of ``label``)."""
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(score).alias("mean_p")]
    if label is not None:
        aggs.append(F.avg(F.col(label).cast("double")).alias("observed_rate"))
    return df.groupBy(column).agg(*aggs)


def returns_by_year(df: DataFrame, date: str, gross: str, signal: str,
                    by: Sequence[str] = ()) -> DataFrame:
    """Count, min, mean and max of ``gross - 1`` per group and calendar year, for all rows and signal rows."""
    cohorts = F.when(F.col(signal), F.array(F.lit("all"), F.lit("signal"))).otherwise(F.array(F.lit("all")))
    tagged = df.filter(F.col(gross).isNotNull()).select(
        *by, F.year(date).alias("year"), F.explode(cohorts).alias("cohort"),
        (F.col(gross) - 1.0).alias("r"))
    return tagged.groupBy(*by, "year", "cohort").agg(
        F.count(F.lit(1)).alias("n"), F.min("r").alias("min_r"),
        F.avg("r").alias("mean_r"), F.max("r").alias("max_r"))
