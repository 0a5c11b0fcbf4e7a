"""How loans perform over time: charge-offs to expect, returns earned, default rates tracked, records reconciled."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.scalar import nan_to_null
from riskframe.operators.distributions import beta_interval
from riskframe.operators.labels import CHARGED_OFF, LOAN_STATUSES
from riskframe.plans.base import job_folder, load, write_table
from riskframe.plans.history import by_period, latest_records, status_moves
from riskframe.plans.tape import prepared

FINAL = (CHARGED_OFF, "Fully Paid")
HORIZON = 60
KEPT_WEIGHT = 0.95


def absorption(counts: Mapping[tuple[str, str], int], states: Sequence[str], final: Sequence[str], target: str,
               horizon: int) -> tuple[np.ndarray, np.ndarray]:
    """Chances of being in ``target`` after 1 to ``horizon`` steps (a row each), and ever, for every state.

    ``counts`` holds the moves between states. States in ``final`` and states
    without moves are never left.
    """
    moves = np.array([[0.0 if a in final else counts.get((a, b), 0) for b in states] for a in states])
    stuck = moves.sum(axis=1) == 0
    moves[stuck, stuck] = 1.0
    chance = moves / moves.sum(axis=1, keepdims=True)
    now = np.array([float(s == target) for s in states])
    steps = []
    for _ in range(horizon):
        now = np.maximum(now, chance @ now)  # the target is never left, so only rounding could lower a chance
        steps.append(now)
    # Only states that can reach the target take part in the limit; from them, every path ends somewhere.
    reach = now > 0
    for _ in states:
        reach = reach | (chance @ reach > 0)
    inner = reach & (np.array(states) != target)
    ever = np.array([float(s == target) for s in states])
    ever[inner] = np.linalg.solve(np.eye(inner.sum()) - chance[np.ix_(inner, inner)], chance[inner] @ ever)
    return np.array(steps), ever


def charge_off_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """What share of the live loans' balance will be charged off within 1 to 60 months, per status today.

    Past monthly moves between the known statuses form an absorbing Markov
    chain; only its move counts, one number per pair of statuses, reach the
    Spark driver.
    """
    history = load(spark, data_dir, "loan_history")
    known = F.col("from_status").isin(*LOAN_STATUSES) & F.col("to_status").isin(*LOAN_STATUSES)
    counts = {(r["from_status"], r["to_status"]): r["n_transitions"] for r in status_moves(history).where(known).collect()}
    steps, ever = absorption(counts, LOAN_STATUSES, FINAL, CHARGED_OFF, HORIZON)
    chances = spark.createDataFrame(
        [(s, h + 1, float(steps[h, i]), float(ever[i])) for i, s in enumerate(LOAN_STATUSES) if s not in FINAL
         for h in range(HORIZON)], "status string, horizon int, p_charged_off double, p_ever double")
    live = latest_records(history).groupBy(F.col("last_status").alias("status")).agg(
        F.count(F.lit(1)).alias("n_loans"), F.sum("last_balance").alias("exposure"))
    return (chances.join(live, "status", "left").fillna({"n_loans": 0, "exposure": 0.0})
            .select("status", "horizon", "n_loans", "exposure", "p_charged_off", "p_ever",
                    (F.col("exposure") * F.col("p_charged_off")).alias("expected_loss")))


def monthly_rate(flows: Column) -> Column:
    """The rate at which the present value of ``flows`` (month, flow; ordered by month) is zero.

    NULL unless the flows, without zeros, change sign exactly once. Seen from
    the month of that change, earlier flows gain weight with the rate and later
    ones lose it, so the rate is found by halving.
    """
    paid = F.filter(flows, lambda f: f["flow"] != 0)
    sign = lambda f: F.signum(f["flow"])
    later = F.filter(paid, lambda f: sign(f) != sign(paid[0]))
    turn = F.array_min(F.transform(later, lambda f: f["month"]))
    once = (F.size(later) > 0) & ~F.exists(paid, lambda f: (f["month"] > turn) & (sign(f) == sign(paid[0])))
    # log(1 + rate) lies between the middle of the range and one of its ends.
    value = lambda log_rate, rows, month: F.aggregate(
        rows, F.lit(0.0), lambda total, f: total + f["flow"] * F.exp(-log_rate * (f["month"] - month)))

    def halve(s: Column, _: Column) -> Column:
        middle = (s["lo"] + s["hi"]) / 2
        low = F.signum(value(middle, s["paid"], s["turn"])) != F.signum(s["paid"][0]["flow"])
        return F.struct(F.when(low, middle).otherwise(s["lo"]).alias("lo"), F.when(low, s["hi"]).otherwise(middle).alias("hi"),
                        s["paid"].alias("paid"), s["turn"].alias("turn"))

    whole = F.struct(F.lit(-40.0).alias("lo"), F.lit(40.0).alias("hi"), paid.alias("paid"), turn.alias("turn"))
    return F.when(once, F.aggregate(F.sequence(F.lit(1), F.lit(70)), whole, halve, lambda s: F.expm1((s["lo"] + s["hi"]) / 2)))


def realised_return_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly return that finished loans earned, per issue year and grade (NULL: all grades of the year).

    Flows are the amount lent in month 0, payments in their period's month, and
    recoveries after fees in the calendar month of receipt.
    """
    loans = load(spark, data_dir, "loan_tape").where(F.col("loan_status").isin(*FINAL)).select(
        "loan_id", "issue_d", F.year("issue_d").alias("issue_year"), "grade", "loan_amnt")
    amount = lambda c: F.coalesce(nan_to_null(c), F.lit(0.0))
    payments = load(spark, data_dir, "loan_history").select("loan_id", "period", "amount_paid").dropDuplicates(["loan_id", "period"])
    recovered = load(spark, data_dir, "loan_recoveries").dropDuplicates(["recovery_id"])
    months = lambda c: 12 * F.year(c) + F.month(c)
    group, key = ["issue_year", "grade"], ["issue_year", "grade", "month"]
    lent = loans.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), F.sum("loan_amnt").alias("invested"))
    flows = (loans.join(payments, "loan_id").select(*group, F.col("period").alias("month"), amount("amount_paid").alias("flow"))
             .unionByName(loans.join(recovered, "loan_id").select(
                 *group, (months("received_d") - months("issue_d")).cast("bigint").alias("month"),
                 (amount("recovered") - amount("collection_fee")).alias("flow")))
             .groupBy(*key).agg(F.sum("flow").alias("flow")))
    every = lambda df: df.withColumn("grade", F.explode(F.array("grade", F.lit(None))))  # each grade, and all together
    lent = every(lent).groupBy(*group).agg(F.sum("n").alias("n"), F.sum("invested").alias("invested"))
    received = every(flows).groupBy(*group).agg(F.sum("flow").alias("received"))
    all_flows = every(flows).unionByName(lent.select(*group, F.lit(0).cast("bigint").alias("month"), (-F.col("invested")).alias("flow")))
    series = all_flows.groupBy(*key).agg(F.sum("flow").alias("flow")).groupBy(*group).agg(
        F.array_sort(F.collect_list(F.struct("month", "flow"))).alias("flows"))
    same = lambda a, b: F.col(f"{a}.issue_year").eqNullSafe(F.col(f"{b}.issue_year")) & F.col(f"{a}.grade").eqNullSafe(F.col(f"{b}.grade"))
    return (lent.alias("l").join(series.alias("s"), same("l", "s")).join(received.alias("r"), same("l", "r"), "left")
            .select("l.issue_year", "l.grade", "n", "invested", F.coalesce("received", F.lit(0.0)).alias("received"),
                    (F.pow(1 + monthly_rate(F.col("flows")), 12) - 1).alias("irr")))


def track_rate(months: DataFrame, by: str, kept: float = KEPT_WEIGHT) -> DataFrame:
    """Beta posterior after every month from (by, issue_month, n, n_bad), older months weighing less.

    Each month's posterior is the next one's prior, moved towards the uniform
    one: its counts keep the share ``kept``. Every group gets all months between
    the first and the last of the table.
    """
    span = months.agg(F.min("issue_month").alias("first"), F.max("issue_month").alias("last"))
    groups = months.groupBy(by).agg(F.map_from_entries(F.collect_list(F.struct("issue_month", F.struct("n", "n_bad")))).alias("seen"))
    tracked = F.expr(f"""aggregate(sequence(first, last, INTERVAL 1 MONTH),
        CAST(array() AS array<struct<issue_month: date, n: bigint, n_bad: bigint, a: double, b: double>>),
        (done, month) -> array_append(done, named_struct(
            'issue_month', month, 'n', coalesce(seen[month].n, 0L), 'n_bad', coalesce(seen[month].n_bad, 0L),
            'a', 1 + {kept}D * coalesce(try_element_at(done, -1).a - 1, 0D) + coalesce(seen[month].n_bad, 0L),
            'b', 1 + {kept}D * coalesce(try_element_at(done, -1).b - 1, 0D) + coalesce(seen[month].n - seen[month].n_bad, 0L))))""")
    rows = groups.join(F.broadcast(span)).select(by, F.inline(tracked))
    return rows.withColumn("posterior_mean", F.col("a") / (F.col("a") + F.col("b")))


def default_rate_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each grade's default rate from issue month to issue month, with its 0.1% and 99.9% quantiles."""
    month = F.trunc("issue_d", "month").alias("issue_month")
    months = prepared(spark, data_dir).groupBy("grade", month).agg(
        F.count(F.lit(1)).alias("n"), F.sum("defaulted").cast("bigint").alias("n_bad"))
    return beta_interval(track_rate(months, "grade"))


def reconcile_tape_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every loan of the tape or the history, and whether the two agree about it.

    Writes ``loans`` (returned) and ``findings``: the loans that one side
    lacks, or with contradicting statuses, missing periods or a rising balance.
    """
    out = job_folder(spark, "reconcile_tape_history", out_dir)
    rows, periods = by_period(load(spark, data_dir, "loan_history").select("loan_id", "period", "period_end_lstat", "balance"))
    balance = nan_to_null("balance")
    rose = F.when(F.lag("balance").over(periods).isNotNull() & ~F.isnan(F.lag("balance").over(periods)),
                  balance > F.lag("balance").over(periods))
    seen = rows.withColumn("_rose", rose).groupBy("loan_id").agg(
        F.max_by("period_end_lstat", "period").alias("last_status"), F.count(F.lit(1)).alias("n_periods"),
        (F.max("period") - F.min("period") + 1 - F.count(F.lit(1))).alias("n_gaps"), F.count_if("_rose").alias("n_rises"),
        F.lit(True).alias("in_history"))
    tape = load(spark, data_dir, "loan_tape").select("loan_id", F.col("loan_status").alias("tape_status"), F.lit(True).alias("on_tape"))
    absent = {"on_tape": False, "in_history": False, "n_periods": 0, "n_gaps": 0, "n_rises": 0}
    loans = write_table(tape.join(seen, "loan_id", "full").fillna(absent).select(
        "loan_id", "on_tape", "in_history", "tape_status", "last_status",
        (F.col("tape_status") == F.col("last_status")).alias("status_agrees"), "n_periods", "n_gaps", "n_rises"), f"{out}/loans")
    write_table(loans.where("NOT on_tape OR NOT in_history OR NOT status_agrees OR n_gaps > 0 OR n_rises > 0"), f"{out}/findings")
    return loans
