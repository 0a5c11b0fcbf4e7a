"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Each constant is named for the query it checks and runs over the input
tables registered as views under their table names. Tests compare every
query with its statement here. The shared prefixes below restate the
labelling, preparation and cleaning rules in SQL, independently of the
DataFrame code.
"""

from __future__ import annotations

from riskframe.sources.tables import SCHEMAS

# Percent text to number: strip '%' and blanks at both ends, accept a plain decimal.
_PERCENT = (
    "CASE WHEN regexp_full_match(trim({c}, '% '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
    "THEN CAST(trim({c}, '% ') AS DOUBLE) END"
)
_STATUSES = ("'Current', 'Fully Paid', 'Charged Off', 'Default', 'In Grace Period', "
             "'Late (16-30 days)', 'Late (31-120 days)'")
_BAD = "'Charged Off', 'Default', 'Late (16-30 days)', 'Late (31-120 days)'"
_GOOD = "'Current', 'Fully Paid', 'In Grace Period'"
_DROPPED = "'Late (16-30 days)', 'Late (31-120 days)', 'In Grace Period', 'Default'"

PREPARED_CTE = f"""
WITH parsed AS (
  SELECT *, {_PERCENT.format(c='revol_util')} AS revol_num FROM loan_tape
), kept AS (
  SELECT * FROM parsed
  WHERE dti IS NOT NULL AND NOT isnan(dti) AND revol_num IS NOT NULL
    AND num_rev_accts IS NOT NULL AND NOT isnan(num_rev_accts)
    AND loan_status IN ({_STATUSES})
), bounds AS (
  SELECT min(earliest_cr_line) AS lo, max(earliest_cr_line) AS hi FROM kept
), prepared AS (
  SELECT loan_id,
    CAST(CASE WHEN loan_status IN ({_BAD}) THEN 1 ELSE 0 END AS INTEGER) AS defaulted,
    grade,
    CASE WHEN home_ownership = 'ANY' THEN 'MORTGAGE' ELSE home_ownership END AS home_ownership,
    CASE WHEN verification_status = 'Source Verified' THEN 'Verified' ELSE verification_status END
      AS verification_status,
    CASE WHEN emp_length = 'n/a' THEN 'Flag' WHEN emp_length <> 'n/a' THEN 'No_Flag' END AS emp_flag,
    CASE WHEN purpose = 'other' THEN 'Flag' WHEN purpose <> 'other' THEN 'No_Flag' END AS purpose_flag,
    CASE WHEN earliest_cr_line IS NULL THEN NULL
         WHEN b.hi = b.lo THEN 'Early'
         ELSE ['Early', 'Middle', 'Recent'][CAST(least(greatest(floor(
              3.0 * date_diff('day', b.lo, earliest_cr_line) / date_diff('day', b.lo, b.hi)) + 1, 1), 3)
              AS INTEGER)] END AS cr_bin,
    CASE WHEN percent_bc_gt_75 > 99 THEN 'Flag' ELSE 'No_Flag' END AS bc75_flag,
    annual_inc_joint IS NOT NULL AS joint_inc_present,
    dti_joint IS NOT NULL AS joint_dti_present,
    revol_num AS revol_util,
    coalesce(bc_open_to_buy, 0.0) AS bc_open_to_buy,
    coalesce(bc_util, 0.0) AS bc_util,
    loan_amnt / nullif(installment, 0) AS loan_inst_ratio,
    int_rate * int_rate AS int_rate_sq,
    num_sats / nullif(open_acc, 0) AS curr_acc_status,
    num_accts_ever_120_pd / nullif(total_acc, 0) AS hist_acc_status
  FROM kept CROSS JOIN bounds b
)"""

GRADE_SCORES_CTE = PREPARED_CTE + """, rates AS (
  SELECT grade, avg(defaulted) AS p_default FROM prepared GROUP BY grade
), scores AS (
  SELECT p.loan_id, p.grade, p.defaulted, r.p_default FROM prepared p JOIN rates r USING (grade)
)"""

CLEAN_SERIES_CTE = """
WITH clean AS (
  SELECT series_id, trade_date, CASE WHEN isnan(vol) THEN NULL ELSE vol END AS vol, price
  FROM market_daily WHERE vol IS NULL OR isnan(vol) OR vol <> 0
)"""

SCORED_SERIES_CTE = CLEAN_SERIES_CTE + """, feat AS (
  SELECT *, vol - lag(vol, 21) OVER w AS d21, lead(price, 252) OVER w / nullif(price, 0) AS fwd
  FROM clean WINDOW w AS (PARTITION BY series_id ORDER BY trade_date)
), roll AS (
  SELECT *, CASE WHEN count(d21) OVER r = 252 THEN max(d21) OVER r END AS mx,
            CASE WHEN count(d21) OVER r = 252 THEN min(d21) OVER r END AS mn
  FROM feat WINDOW r AS (PARTITION BY series_id ORDER BY trade_date
                         ROWS BETWEEN 251 PRECEDING AND CURRENT ROW)
), scored AS (
  SELECT *, 1 + (d21 - mn) / nullif(mx - mn, 0) * 49 AS score FROM roll
)"""

SCREEN_CTE = f"""
WITH labelled AS (
  SELECT * FROM loan_tape WHERE loan_status IS NULL OR loan_status NOT IN ({_DROPPED})
), kept AS (
  SELECT * FROM labelled WHERE loan_id NOT IN (SELECT loan_id FROM bad_loan_ids WHERE loan_id IS NOT NULL)
    AND {_PERCENT.format(c='revol_util')} >= 0
), feat AS (
  SELECT loan_id, loan_amnt, int_rate,
    CASE WHEN loan_status = 'Charged Off' THEN 1 ELSE 0 END AS bad,
    CASE WHEN loan_status IN ('Current', 'Fully Paid') THEN 1 ELSE 0 END AS good,
    annual_inc, loan_amnt / nullif(installment, 0) AS loan_inst_ratio, dti, inq_last_6mths,
    CASE WHEN emp_length = 'n/a' THEN 1 ELSE 0 END AS emp_na,
    CASE WHEN home_ownership = 'OTHER' THEN 1 ELSE 0 END AS home_other, pub_rec
  FROM kept
), rows AS (
  SELECT * FROM feat WHERE annual_inc IS NOT NULL AND loan_inst_ratio IS NOT NULL AND dti IS NOT NULL
    AND inq_last_6mths IS NOT NULL AND pub_rec IS NOT NULL
), sums AS (
  SELECT bad AS class_label, sum(annual_inc) AS s1, sum(loan_inst_ratio) AS s2, sum(dti) AS s3,
    sum(inq_last_6mths) AS s4, CAST(sum(emp_na) AS DOUBLE) AS s5, CAST(sum(home_other) AS DOUBLE) AS s6,
    sum(pub_rec) AS s7
  FROM rows GROUP BY bad
), theta AS (
  SELECT class_label, s1, s2, s3, s4, s5, s6, s7,
    ln((s1 + 1) / (s1 + s2 + s3 + s4 + s5 + s6 + s7 + 7)) AS t1,
    ln((s2 + 1) / (s1 + s2 + s3 + s4 + s5 + s6 + s7 + 7)) AS t2,
    ln((s3 + 1) / (s1 + s2 + s3 + s4 + s5 + s6 + s7 + 7)) AS t3,
    ln((s4 + 1) / (s1 + s2 + s3 + s4 + s5 + s6 + s7 + 7)) AS t4,
    ln((s5 + 1) / (s1 + s2 + s3 + s4 + s5 + s6 + s7 + 7)) AS t5,
    ln((s6 + 1) / (s1 + s2 + s3 + s4 + s5 + s6 + s7 + 7)) AS t6,
    ln((s7 + 1) / (s1 + s2 + s3 + s4 + s5 + s6 + s7 + 7)) AS t7,
    CASE class_label WHEN 0 THEN ln(0.999 / 1.009) ELSE ln(0.01 / 1.009) END AS log_prior
  FROM sums
)"""

REVOL_UTIL_PARSE = f"SELECT loan_id, {_PERCENT.format(c='revol_util')} AS revol_util_pct FROM loan_tape"

CREDIT_RATIOS = """
SELECT loan_id, loan_amnt / nullif(installment, 0) AS loan_inst_ratio, int_rate * int_rate AS int_rate_sq,
  num_sats / nullif(open_acc, 0) AS curr_acc_status,
  num_accts_ever_120_pd / nullif(total_acc, 0) AS hist_acc_status
FROM loan_tape"""

EXCLUDE_BAD_LOANS = """
SELECT loan_id FROM loan_tape
WHERE loan_id NOT IN (SELECT loan_id FROM bad_loan_ids WHERE loan_id IS NOT NULL)"""

LOAN_LABELS_DELINQUENT = f"""
SELECT loan_id, CAST(CASE WHEN loan_status IN ({_BAD}) THEN 1 WHEN loan_status IN ({_GOOD}) THEN 0 END
  AS INTEGER) AS bad
FROM loan_tape"""

_CHARGED_OFF_ROWS = f"""
SELECT loan_id, grade, loan_amnt, int_rate,
  CAST(CASE WHEN loan_status IN ('Current', 'Fully Paid') THEN 1 ELSE 0 END AS INTEGER) AS good,
  CAST(CASE WHEN loan_status = 'Charged Off' THEN 1 ELSE 0 END AS INTEGER) AS bad
FROM loan_tape WHERE loan_status IS NULL OR loan_status NOT IN ({_DROPPED})"""

LOAN_LABELS_CHARGED_OFF = f"SELECT loan_id, good, bad FROM ({_CHARGED_OFF_ROWS})"

LOAN_PROFIT = f"""
SELECT loan_id, loan_amnt * int_rate * good AS gain, 0.0 - loan_amnt * bad AS loss,
  loan_amnt * int_rate * good + (0.0 - loan_amnt * bad) AS profit
FROM ({_CHARGED_OFF_ROWS})"""

PORTFOLIO_RETURN_BY_GRADE = f"""
SELECT grade, CAST(count(*) AS BIGINT) AS n, sum(loan_amnt) AS capital, sum(gain) AS gains,
  sum(loss) AS losses, sum(profit) AS profit, sum(profit) / nullif(sum(loan_amnt), 0) AS ret
FROM (SELECT grade, loan_amnt, loan_amnt * int_rate * good AS gain, 0.0 - loan_amnt * bad AS loss,
        loan_amnt * int_rate * good + (0.0 - loan_amnt * bad) AS profit FROM ({_CHARGED_OFF_ROWS}))
GROUP BY ROLLUP (grade)"""

DEFAULT_RATE_BY_GRADE = f"""
WITH l AS (
  SELECT grade, CASE WHEN loan_status IN ({_BAD}) THEN 1 WHEN loan_status IN ({_GOOD}) THEN 0 END AS bad
  FROM loan_tape
)
SELECT grade, CAST(count(*) AS BIGINT) AS n, CAST(sum(bad) AS BIGINT) AS n_bad,
  sum(bad) / count(*) AS default_rate
FROM l WHERE bad IS NOT NULL GROUP BY ROLLUP (grade)"""

_CATEGORICALS = ("grade", "sub_grade", "loan_status", "emp_length", "home_ownership",
                 "verification_status", "purpose", "initial_list_status", "application_type", "pymnt_plan")

LEVEL_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS level, CAST(count(*) AS BIGINT) AS n FROM loan_tape GROUP BY {c}"
    for c in _CATEGORICALS)

CATEGORY_LEVELS = (
    "SELECT column_name, level, CAST(row_number() OVER (PARTITION BY column_name ORDER BY level) - 1 "
    "AS INTEGER) AS level_index FROM (\n"
    + "\nUNION\n".join(f"SELECT DISTINCT '{c}' AS column_name, {c} AS level FROM loan_tape "
                       f"WHERE {c} IS NOT NULL" for c in _CATEGORICALS)
    + "\n)")

PREPARE_TAPE = PREPARED_CTE + "\nSELECT * FROM prepared"

CREDIT_LINE_VINTAGE_DEFAULT = PREPARED_CTE + """
SELECT cr_bin, CAST(count(*) AS BIGINT) AS n, CAST(sum(defaulted) AS BIGINT) AS n_bad,
  sum(defaulted) / count(*) AS default_rate
FROM prepared GROUP BY cr_bin"""

GRADE_LOGIT_SCORES = GRADE_SCORES_CTE + "\nSELECT loan_id, grade, defaulted, p_default FROM scores"

GRADE_LOGIT_COEFFICIENTS = GRADE_SCORES_CTE + """, base AS (
  SELECT grade, p_default AS p FROM rates ORDER BY grade LIMIT 1
)
SELECT CASE WHEN r.grade = b.grade THEN 'intercept' ELSE 'grade_' || r.grade END AS term,
  CASE WHEN r.grade = b.grade THEN
         CASE WHEN r.p_default > 0 AND r.p_default < 1 THEN ln(r.p_default / (1 - r.p_default)) END
       WHEN r.p_default > 0 AND r.p_default < 1 AND b.p > 0 AND b.p < 1
         THEN ln(r.p_default / (1 - r.p_default)) - ln(b.p / (1 - b.p)) END AS estimate
FROM rates r CROSS JOIN base b"""

GRADE_CONFUSION = GRADE_SCORES_CTE + """, c AS (
  SELECT CAST(count(*) AS BIGINT) AS n,
    CAST(count(*) FILTER (WHERE defaulted = 1 AND p_default > 0.5) AS BIGINT) AS tp,
    CAST(count(*) FILTER (WHERE defaulted = 0 AND NOT p_default > 0.5) AS BIGINT) AS tn,
    CAST(count(*) FILTER (WHERE defaulted = 0 AND p_default > 0.5) AS BIGINT) AS fp,
    CAST(count(*) FILTER (WHERE defaulted = 1 AND NOT p_default > 0.5) AS BIGINT) AS fn
  FROM scores
)
SELECT n, tp, tn, fp, fn, (tp + tn) / nullif(n, 0) AS accuracy, tp / nullif(tp + fn, 0) AS sensitivity,
  tn / nullif(tn + fp, 0) AS specificity FROM c"""

GRADE_ROC = GRADE_SCORES_CTE + """, per_score AS (
  SELECT p_default AS score, sum(defaulted) AS pos, sum(1 - defaulted) AS neg FROM scores GROUP BY p_default
), totals AS (SELECT sum(pos) AS p, sum(neg) AS q FROM per_score)
SELECT score,
  sum(pos) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) / nullif(t.p, 0) AS tpr,
  sum(neg) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) / nullif(t.q, 0) AS fpr
FROM per_score CROSS JOIN totals t"""

GRADE_ROC_PER_ROW = GRADE_SCORES_CTE + """, totals AS (
  SELECT sum(defaulted) AS p, sum(1 - defaulted) AS q FROM scores
)
SELECT loan_id, CAST(row_number() OVER o AS BIGINT) AS position, p_default AS score,
  sum(defaulted) OVER (o ROWS UNBOUNDED PRECEDING) / nullif(t.p, 0) AS tpr,
  sum(1 - defaulted) OVER (o ROWS UNBOUNDED PRECEDING) / nullif(t.q, 0) AS fpr
FROM scores CROSS JOIN totals t
WINDOW o AS (ORDER BY p_default DESC, loan_id)"""

GRADE_LIFT_TABLE = GRADE_SCORES_CTE + """, b AS (
  SELECT defaulted, CAST(ntile(10) OVER (ORDER BY p_default, loan_id) AS INTEGER) AS bucket FROM scores
), book AS (SELECT avg(defaulted) AS rate FROM scores)
SELECT bucket, CAST(count(*) AS BIGINT) AS n, CAST(sum(defaulted) AS BIGINT) AS n_bad,
  sum(defaulted) / count(*) AS default_rate, (sum(defaulted) / count(*)) / nullif(any_value(book.rate), 0) AS lift
FROM b CROSS JOIN book GROUP BY bucket"""

LOAN_RISK_RANK = GRADE_SCORES_CTE + """
SELECT loan_id, p_default, CAST(row_number() OVER (ORDER BY p_default DESC, loan_id) AS BIGINT) AS rank
FROM scores"""

BETA_POSTERIOR_BY_GRADE = PREPARED_CTE + """
SELECT grade, 1 + CAST(sum(defaulted) AS DOUBLE) AS a, 1 + CAST(sum(1 - defaulted) AS DOUBLE) AS b,
  (1 + CAST(sum(defaulted) AS DOUBLE)) / (2 + CAST(count(*) AS DOUBLE)) AS posterior_mean
FROM prepared GROUP BY grade"""

_LAST = """last AS (
  SELECT loan_id, arg_max_null(period_end_lstat, period) AS last_status FROM loan_history GROUP BY loan_id
)"""

HISTORY_WITH_LATEST = """
WITH last AS (
  SELECT loan_id, max(period) AS period_last, arg_max_null(period_end_lstat, period) AS period_end_lstat_last,
    arg_max_null(balance, period) AS balance_last
  FROM loan_history GROUP BY loan_id
)
SELECT h.loan_id, h.period, h.period_end_lstat, l.period_last, l.period_end_lstat_last, l.balance_last,
  CASE WHEN h.period_end_lstat IS NOT NULL AND l.period_end_lstat_last IS NOT NULL
       THEN h.period_end_lstat <> l.period_end_lstat_last END AS moved_on
FROM loan_history h LEFT JOIN last l USING (loan_id)"""

_STATES = "('In Grace Period'), ('Late (16-30 days)'), ('Late (31-120 days)')"

ROLL_RATE_REPORT = f"""
WITH {_LAST}, states(state) AS (VALUES {_STATES}), moved AS (
  SELECT h.period_end_lstat AS state, l.last_status FROM loan_history h JOIN last l USING (loan_id)
  WHERE l.last_status IS NOT NULL AND l.last_status <> h.period_end_lstat
)
SELECT s.state, CAST(count(m.state) AS BIGINT) AS n_rows,
  CAST(count(*) FILTER (WHERE m.last_status = 'Charged Off') AS BIGINT) AS n_charged_off,
  count(*) FILTER (WHERE m.last_status = 'Charged Off') / nullif(count(m.state), 0) AS roll_rate
FROM states s LEFT JOIN moved m ON m.state = s.state GROUP BY s.state"""

ROLL_RATES_BY_LOAN = f"""
WITH {_LAST}, states(state) AS (VALUES {_STATES}), moved AS (
  SELECT DISTINCT h.loan_id, h.period_end_lstat AS state, l.last_status
  FROM loan_history h JOIN last l USING (loan_id)
  WHERE l.last_status IS NOT NULL AND l.last_status <> h.period_end_lstat
)
SELECT s.state, CAST(count(m.state) AS BIGINT) AS n_loans,
  CAST(count(*) FILTER (WHERE m.last_status = 'Charged Off') AS BIGINT) AS n_charged_off,
  count(*) FILTER (WHERE m.last_status = 'Charged Off') / nullif(count(m.state), 0) AS roll_rate
FROM states s LEFT JOIN moved m ON m.state = s.state GROUP BY s.state"""

LOAN_STATUS_SNAPSHOT = """
SELECT loan_id, max(period) AS last_period, arg_max_null(period_end, period) AS last_period_end,
  arg_max_null(period_end_lstat, period) AS last_status, arg_max_null(balance, period) AS last_balance
FROM loan_history GROUP BY loan_id"""

STREAM_HISTORY_SNAPSHOT = LOAN_STATUS_SNAPSHOT

INGEST_LOAN_HISTORY = """
WITH p AS (
  SELECT loan_id, period, count(*) AS copies, max(period_end_lstat) AS status
  FROM loan_history GROUP BY loan_id, period
)
SELECT loan_id, CAST(sum(copies) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_periods,
  max(period) AS last_period, arg_max_null(status, period) AS last_status
FROM p GROUP BY loan_id"""

INGEST_LOAN_TAPE = f"""
SELECT loan_id, reason IS NULL AS accepted, reason FROM (
  SELECT loan_id,
    CASE WHEN loan_id IN (SELECT loan_id FROM bad_loan_ids WHERE loan_id IS NOT NULL) THEN 'bad_record'
         WHEN loan_status IS NULL OR loan_status NOT IN ({_STATUSES}) THEN 'unknown_status'
         WHEN installment IS NULL OR installment = 0 THEN 'zero_installment'
         WHEN loan_amnt IS NULL OR NOT loan_amnt > 0 THEN 'bad_amount' END AS reason
  FROM loan_tape)"""

SERIES_RANGES = """
WITH v AS (
  SELECT series_id, CASE WHEN isnan(vol) THEN NULL ELSE vol END AS vol,
    CASE WHEN isnan(price) THEN NULL ELSE price END AS price FROM market_daily
)
SELECT series_id, min(vol) AS min_vol, max(vol) AS max_vol, min(price) AS min_price, max(price) AS max_price
FROM v GROUP BY series_id"""

RESCALE_SERIES = CLEAN_SERIES_CTE + """, r AS (
  SELECT series_id, min(vol) AS lo, max(vol) AS hi FROM clean GROUP BY series_id
)
SELECT c.series_id, c.trade_date, 1 + (c.vol - r.lo) / nullif(r.hi - r.lo, 0) * 49 AS vol_scaled
FROM clean c JOIN r USING (series_id)"""

SERIES_RETURNS = CLEAN_SERIES_CTE + """
SELECT series_id, trade_date, price / nullif(lag(price, 1) OVER w, 0) AS ret_1,
  lead(price, 60) OVER w / nullif(price, 0) AS fwd_60, lead(price, 252) OVER w / nullif(price, 0) AS fwd_252,
  vol - lag(vol, 1) OVER w AS dvol_1, vol - lag(vol, 21) OVER w AS dvol_21
FROM clean WINDOW w AS (PARTITION BY series_id ORDER BY trade_date)"""

VOLATILITY_SCORE = SCORED_SERIES_CTE + """
SELECT series_id, trade_date, d21, mx AS roll_max, mn AS roll_min, mx - mn AS spread, score
FROM scored WHERE score IS NOT NULL"""

VOLATILITY_SIGNALS = SCORED_SERIES_CTE + """
SELECT series_id, trade_date, d21, fwd AS fwd_252 FROM scored WHERE score = 50"""

VOLATILITY_STUDY = SCORED_SERIES_CTE + """, r AS (
  SELECT series_id, fwd, coalesce(score = 50, false) AS signal FROM scored WHERE fwd IS NOT NULL
), tagged AS (
  SELECT series_id, 'all' AS cohort, fwd FROM r
  UNION ALL SELECT series_id, 'signal' AS cohort, fwd FROM r WHERE signal
), stats AS (
  SELECT series_id, cohort, CAST(count(*) AS BIGINT) AS n,
    CASE WHEN min(fwd) > 0 THEN exp(avg(ln(CASE WHEN fwd > 0 THEN fwd END))) END AS geo_mean,
    stddev_pop(fwd) AS sd
  FROM tagged GROUP BY series_id, cohort
)
SELECT series_id, cohort, n, geo_mean, sd, (geo_mean - 1) / nullif(sd, 0) AS ratio FROM stats"""

VOLATILITY_TRADES = SCORED_SERIES_CTE.replace("WITH", "WITH RECURSIVE", 1) + """, days AS (
  SELECT series_id, trade_date, coalesce(score = 50, false) AS signal, row_number() OVER w AS day,
    CASE WHEN NOT isnan(price) THEN price END AS entry, lead(trade_date, 252) OVER w AS exit_date,
    lead(CASE WHEN NOT isnan(price) THEN price END, 252) OVER w AS exit
  FROM scored WINDOW w AS (PARTITION BY series_id ORDER BY trade_date)
), spikes AS (
  SELECT *, exit / entry AS gross FROM days WHERE signal AND entry > 0
), following AS (
  SELECT a.series_id, a.day, min(b.day) AS next_day
  FROM spikes a JOIN spikes b ON a.series_id = b.series_id AND b.day >= a.day + 252 GROUP BY a.series_id, a.day
), chain AS (
  SELECT series_id, min(day) AS day, 1 AS trade_no FROM spikes GROUP BY series_id
  UNION ALL SELECT series_id, next_day, trade_no + 1 FROM chain JOIN following USING (series_id, day)
)
SELECT series_id, trade_no, trade_date AS entry_date, exit_date, gross,
  coalesce(product(gross) OVER (PARTITION BY series_id ORDER BY trade_no), 1) AS wealth
FROM chain JOIN spikes USING (series_id, day)"""

RETURNS_BY_YEAR = SCORED_SERIES_CTE + """, r AS (
  SELECT series_id, CAST(year(trade_date) AS INTEGER) AS year, fwd - 1 AS r, score = 50 AS signal
  FROM scored WHERE score IS NOT NULL AND fwd IS NOT NULL
), tagged AS (
  SELECT series_id, year, 'all' AS cohort, r FROM r
  UNION ALL SELECT series_id, year, 'signal' AS cohort, r FROM r WHERE signal
)
SELECT series_id, year, cohort, CAST(count(*) AS BIGINT) AS n, min(r) AS min_r, avg(r) AS mean_r,
  max(r) AS max_r
FROM tagged GROUP BY series_id, year, cohort"""

INGEST_MARKET_SERIES = """
WITH k AS (SELECT DISTINCT * FROM market_daily)
SELECT series_id, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(*) FILTER (WHERE vol = 0) AS BIGINT) AS n_placeholder,
  CAST(count(*) FILTER (WHERE vol IS NULL OR isnan(vol)) AS BIGINT) AS n_missing_vol,
  CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) AS n_missing_price,
  min(trade_date) AS first_date, max(trade_date) AS last_date
FROM k GROUP BY series_id"""

_TICKETS = """
WITH d AS (SELECT DISTINCT * FROM order_log), tickets AS (
  SELECT seq, account, CAST(row_number() OVER (PARTITION BY account ORDER BY seq) AS BIGINT) AS order_id,
    symbol, sec_type, exch, prim_exch, curr, action, order_type, quantity, price, time_in_force,
    coalesce(sec_type IN ('STK', 'CASH'), false) AS accepted,
    CASE WHEN NOT coalesce(sec_type IN ('STK', 'CASH'), false) THEN 'unsupported sec_type' END AS reject_reason
  FROM d WHERE type_name = 'Place'
)"""

ORDER_TICKETS = _TICKETS + "\nSELECT * FROM tickets"
STREAM_ORDER_TICKETS = ORDER_TICKETS

OPEN_ORDERS = _TICKETS + """, cancels AS (
  SELECT account, max(seq) AS cancel_seq FROM order_log WHERE type_name = 'GlobalCancel' GROUP BY account
)
SELECT t.account, t.seq, t.order_id, t.symbol, t.sec_type, t.action, t.quantity, t.price
FROM tickets t LEFT JOIN cancels c USING (account)
WHERE t.accepted AND (c.cancel_seq IS NULL OR t.seq > c.cancel_seq)"""
STREAM_OPEN_ORDERS = OPEN_ORDERS

RECONCILE_ORDERS = _TICKETS + """, m AS (SELECT DISTINCT * FROM broker_messages), counts AS (
  SELECT order_ref, count(*) AS n_messages, count(*) FILTER (type_name = 'Error') AS n_errors FROM m GROUP BY order_ref
), latest AS (
  SELECT order_ref, type_name, payload, code,
    row_number() OVER (PARTITION BY order_ref, type_name ORDER BY ts DESC, msg_id DESC) AS age FROM m
)
SELECT t.seq, t.account, t.order_id, coalesce(c.n_messages, 0) AS n_messages, coalesce(c.n_errors, 0) AS n_errors,
  s.payload AS last_status, e.code AS last_error_code
FROM tickets t LEFT JOIN counts c ON c.order_ref = t.seq
LEFT JOIN latest s ON s.order_ref = t.seq AND s.type_name = 'OrderStatus' AND s.age = 1
LEFT JOIN latest e ON e.order_ref = t.seq AND e.type_name = 'Error' AND e.age = 1
WHERE t.accepted"""

NEXT_ORDER_IDS = """
WITH d AS (SELECT DISTINCT seq, account, type_name FROM order_log)
SELECT account, CAST(count(*) FILTER (WHERE type_name = 'Place') AS BIGINT) AS n_requests,
  max(seq) FILTER (WHERE type_name = 'Place') AS last_seq,
  CAST(count(*) FILTER (WHERE type_name = 'Place') + 1 AS BIGINT) AS next_order_id,
  CAST(count(*) FILTER (WHERE type_name = 'GlobalCancel') AS BIGINT) AS n_cancels
FROM d GROUP BY account HAVING count(*) FILTER (WHERE type_name = 'Place') > 0"""

ORDER_GAP_EXPONENTIAL = """
WITH p AS (SELECT DISTINCT seq, account, ts FROM order_log WHERE type_name = 'Place'),
g AS (
  SELECT account, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY account ORDER BY ts, seq) AS gap FROM p
), s AS (
  SELECT account, CAST(count(*) AS BIGINT) AS n_gaps, avg(CAST(gap AS DOUBLE)) / 1e6 AS scale_s,
    avg(CASE WHEN gap > 3600000000 THEN 1.0 ELSE 0.0 END) AS p_observed
  FROM g WHERE gap IS NOT NULL GROUP BY account
)
SELECT account, n_gaps, scale_s, CASE WHEN scale_s > 0 THEN exp(-3600 / scale_s) END AS p_model, p_observed
FROM s"""

ROUTE_MESSAGES = """
SELECT 'all' AS channel, msg_id, ts, account, type_name, code, payload FROM broker_messages
UNION ALL
SELECT 'error' AS channel, msg_id, ts, account, type_name, code, payload FROM broker_messages
WHERE type_name = 'Error'"""
STREAM_MESSAGE_ROUTING = ROUTE_MESSAGES

ERROR_MESSAGE_COUNTS = """
WITH d AS (SELECT DISTINCT msg_id, account, code, ts FROM broker_messages WHERE type_name = 'Error')
SELECT account, code, CAST(count(*) AS BIGINT) AS n_errors, min(ts) AS first_ts, max(ts) AS last_ts
FROM d GROUP BY account, code"""

CURVE_GRID = """
WITH g AS (
  SELECT *, unnest(range(0, points)) AS i FROM curve_params
  WHERE lo IS NOT NULL AND hi IS NOT NULL AND points IS NOT NULL AND points >= 1
)
SELECT curve_id, i AS point_index, family, param_1, param_2,
  CASE WHEN points = 1 THEN lo WHEN i = points - 1 THEN hi ELSE lo + i * (hi - lo) / (points - 1) END AS x
FROM g"""

FIRST_LATE_GEOMETRIC = """
WITH f AS (
  SELECT loan_id, min(period) AS k FROM loan_history
  WHERE period_end_lstat IN ('Late (16-30 days)', 'Late (31-120 days)') GROUP BY loan_id
), s AS (SELECT 1.0 / avg(k) AS p FROM f)
SELECT k, CAST(count(*) AS BIGINT) AS n_loans, any_value(p) AS p,
  any_value(p) * pow(1 - any_value(p), k - 1) AS mass, 1 - pow(1 - any_value(p), k) AS cumulative
FROM f CROSS JOIN s GROUP BY k"""

NAIVE_BAYES_MODEL = SCREEN_CTE + """
SELECT class_label, feature, feature_sum, theta, log_prior FROM (
  SELECT class_label, 'annual_inc' AS feature, s1 AS feature_sum, t1 AS theta, log_prior FROM theta
  UNION ALL SELECT class_label, 'loan_inst_ratio', s2, t2, log_prior FROM theta
  UNION ALL SELECT class_label, 'dti', s3, t3, log_prior FROM theta
  UNION ALL SELECT class_label, 'inq_last_6mths', s4, t4, log_prior FROM theta
  UNION ALL SELECT class_label, 'emp_na', s5, t5, log_prior FROM theta
  UNION ALL SELECT class_label, 'home_other', s6, t6, log_prior FROM theta
  UNION ALL SELECT class_label, 'pub_rec', s7, t7, log_prior FROM theta)"""

LOAN_SCREEN = SCREEN_CTE + """, scored AS (
  SELECT r.*,
    (SELECT log_prior + r.annual_inc * t1 + r.loan_inst_ratio * t2 + r.dti * t3 + r.inq_last_6mths * t4
            + r.emp_na * t5 + r.home_other * t6 + r.pub_rec * t7 FROM theta WHERE class_label = 1) AS s_bad,
    (SELECT log_prior + r.annual_inc * t1 + r.loan_inst_ratio * t2 + r.dti * t3 + r.inq_last_6mths * t4
            + r.emp_na * t5 + r.home_other * t6 + r.pub_rec * t7 FROM theta WHERE class_label = 0) AS s_good
  FROM rows r
), p AS (
  SELECT *, CASE WHEN s_bad > s_good THEN 1 ELSE 0 END AS pred,
    loan_amnt * int_rate * good + (0.0 - loan_amnt * bad) AS profit FROM scored
), c AS (
  SELECT CAST(count(*) AS BIGINT) AS n,
    CAST(count(*) FILTER (WHERE bad = 1 AND pred = 1) AS BIGINT) AS tp,
    CAST(count(*) FILTER (WHERE bad = 0 AND pred = 0) AS BIGINT) AS tn,
    CAST(count(*) FILTER (WHERE bad = 0 AND pred = 1) AS BIGINT) AS fp,
    CAST(count(*) FILTER (WHERE bad = 1 AND pred = 0) AS BIGINT) AS fn,
    sum(loan_amnt) AS capital_all, sum(profit) AS profit_all,
    sum(loan_amnt) FILTER (WHERE pred = 0) AS capital_screened,
    sum(profit) FILTER (WHERE pred = 0) AS profit_screened
  FROM p
)
SELECT n, tp, tn, fp, fn, (tp + tn) / nullif(n, 0) AS accuracy, tp / nullif(tp + fn, 0) AS sensitivity,
  tn / nullif(tn + fp, 0) AS specificity, capital_all, profit_all,
  profit_all / nullif(capital_all, 0) AS return_all, capital_screened, profit_screened,
  profit_screened / nullif(capital_screened, 0) AS return_screened
FROM c"""


_BOTH_TABLES = [f for f in SCHEMAS["loan_tape"] if f.name in SCHEMAS["loan_applications"].names]
_GIVEN = "{c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE))"
_NUMBER_DRIFT = f"""
SELECT '{{c}}' AS column_name,
  (SELECT 1 - avg(CAST({_GIVEN} AS INTEGER)) FROM loan_tape) AS null_share_tape,
  (SELECT 1 - avg(CAST({_GIVEN} AS INTEGER)) FROM loan_applications) AS null_share_new,
  (SELECT max(abs(a / nullif(sa, 0) - b / nullif(sb, 0))) FROM (
    SELECT sum(a) OVER (ORDER BY x) AS a, sum(b) OVER (ORDER BY x) AS b, sum(a) OVER () AS sa, sum(b) OVER () AS sb
    FROM (SELECT {{c}} AS x, 1 AS a, 0 AS b FROM loan_tape WHERE {_GIVEN}
          UNION ALL SELECT {{c}}, 0, 1 FROM loan_applications WHERE {_GIVEN}))) AS distance"""
_LEVEL_DRIFT = """
SELECT '{c}', (SELECT 1 - count({c}) / count(*) FROM loan_tape), (SELECT 1 - count({c}) / count(*) FROM loan_applications),
  (SELECT sum(abs(a / nullif(sa, 0) - b / nullif(sb, 0))) / 2 FROM (
    SELECT sum(a) AS a, sum(b) AS b, sum(sum(a)) OVER () AS sa, sum(sum(b)) OVER () AS sb
    FROM (SELECT {c} AS x, 1 AS a, 0 AS b FROM loan_tape WHERE {c} IS NOT NULL
          UNION ALL SELECT {c}, 0, 1 FROM loan_applications WHERE {c} IS NOT NULL) GROUP BY x))"""
APPLICATION_DRIFT = "\nUNION ALL".join(
    [_NUMBER_DRIFT.format(c=f.name) for f in _BOTH_TABLES if f.dataType.typeName() in ("double", "long")]
    + [_LEVEL_DRIFT.format(c=c) for c in _CATEGORICALS if c != "loan_status"])

EXPECTED_LOSS_BY_GRADE = f"""
WITH r AS (
  SELECT loan_id, sum(recovered - coalesce(collection_fee, 0)) AS net
  FROM (SELECT DISTINCT * FROM loan_recoveries) GROUP BY loan_id
), l AS (
  SELECT grade, loan_amnt, net, bad = 1 AS bad FROM ({_CHARGED_OFF_ROWS}) LEFT JOIN r USING (loan_id)
), g AS (
  SELECT grade, count(*) AS n, count(*) FILTER (bad) AS n_bad, sum(loan_amnt) AS exposure,
    coalesce(sum(net) FILTER (bad), 0) AS recovered_net, sum(loan_amnt) FILTER (bad) AS lost
  FROM l GROUP BY ROLLUP (grade)
)
SELECT grade, n, n_bad, n_bad / n AS p_default, exposure, recovered_net, 1 - recovered_net / lost AS lgd,
  coalesce(n_bad / n * (1 - recovered_net / lost) * exposure, 0) AS expected_loss
FROM g WHERE n > 0"""

STATUS_TRANSITION_MATRIX = """
WITH r AS (
  SELECT DISTINCT loan_id, period, period_end_lstat FROM loan_history WHERE period_end_lstat IS NOT NULL
), pairs AS (
  SELECT a.period_end_lstat AS from_status, b.period_end_lstat AS to_status
  FROM r a JOIN r b ON a.loan_id = b.loan_id AND b.period = a.period + 1
), c AS (
  SELECT from_status, to_status, CAST(count(*) AS BIGINT) AS n_transitions FROM pairs GROUP BY ALL
)
SELECT from_status, to_status, n_transitions,
  n_transitions / sum(n_transitions) OVER (PARTITION BY from_status) AS share
FROM c"""

VINTAGE_CHARGE_OFF_CURVES = """
WITH first AS (
  SELECT loan_id, min(period) AS m FROM loan_history WHERE period_end_lstat = 'Charged Off' GROUP BY loan_id
), loans AS (
  SELECT t.loan_id, t.issue_d, f.m FROM loan_tape t LEFT JOIN first f USING (loan_id)
), cohorts AS (
  SELECT issue_d, CAST(count(*) AS BIGINT) AS n_loans,
    (SELECT max(period) FROM loan_history h JOIN loan_tape t USING (loan_id) WHERE t.issue_d = l.issue_d) AS months
  FROM loans l GROUP BY issue_d
), grid AS (
  SELECT issue_d, n_loans, unnest(range(1, months + 1)) AS m FROM cohorts WHERE months >= 1
)
SELECT g.issue_d AS issue_month, g.m AS months_on_book, g.n_loans,
  CAST((SELECT count(*) FROM loans l WHERE l.issue_d = g.issue_d AND l.m <= g.m) AS BIGINT) AS n_charged_off,
  (SELECT count(*) FROM loans l WHERE l.issue_d = g.issue_d AND l.m <= g.m) / g.n_loans AS cum_rate
FROM grid g"""

RECONCILE_TAPE_HISTORY = """
WITH h AS (SELECT DISTINCT ON (loan_id, period) * FROM loan_history), moved AS (
  SELECT *, lag(balance) OVER (PARTITION BY loan_id ORDER BY period) AS before FROM h
), seen AS (
  SELECT loan_id, count(*) AS n_periods, max(period) - min(period) + 1 - count(*) AS n_gaps,
    count(*) FILTER (balance > before AND NOT isnan(balance) AND NOT isnan(before)) AS n_rises FROM moved GROUP BY loan_id
), latest AS (
  SELECT loan_id, period_end_lstat AS last_status FROM h
  QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY period DESC) = 1
)
SELECT coalesce(t.loan_id, s.loan_id) AS loan_id, t.loan_id IS NOT NULL AS on_tape, s.loan_id IS NOT NULL AS in_history,
  t.loan_status AS tape_status, last_status, t.loan_status = last_status AS status_agrees,
  coalesce(n_periods, 0) AS n_periods, coalesce(n_gaps, 0) AS n_gaps, coalesce(n_rises, 0) AS n_rises
FROM loan_tape t FULL JOIN (seen s JOIN latest USING (loan_id)) ON t.loan_id = s.loan_id"""


ACCOUNT_POSITIONS = """
WITH o AS (
  SELECT DISTINCT ON (seq) * FROM order_log WHERE type_name = 'Place' AND sec_type IN ('STK', 'CASH')
), f AS (
  SELECT order_ref, min(ts) AS filled FROM broker_messages
  WHERE type_name = 'OrderStatus' AND payload = 'status=Filled' GROUP BY order_ref
), m AS (
  SELECT account, upper(trim(symbol)) AS symbol, sec_type, curr, filled, seq, price,
    CASE WHEN action = 'BUY' THEN coalesce(quantity, 0) ELSE 0 END AS b,
    CASE WHEN action = 'SELL' THEN coalesce(quantity, 0) ELSE 0 END AS s
  FROM o JOIN f ON seq = order_ref
), r AS (
  SELECT *, sum(b - s) OVER (PARTITION BY account, symbol, sec_type, curr ORDER BY filled, seq) AS held FROM m
)
SELECT account, symbol, sec_type, curr, count(*) AS n_orders, CAST(sum(b) AS BIGINT) AS bought,
  CAST(sum(s) AS BIGINT) AS sold, CAST(sum(b - s) AS BIGINT) AS position, CAST(max(abs(held)) AS BIGINT) AS peak,
  coalesce(sum((s - b) * price), 0) AS cash, count(*) FILTER (price IS NULL) AS n_unpriced
FROM r GROUP BY ALL"""

STREAM_VOLATILITY_SIGNALS = VOLATILITY_SIGNALS


def reference_sql() -> dict[str, str]:
    """Query name to reference SQL, for every query that has one."""
    return {name.lower(): value for name, value in globals().items()
            if name.isupper() and not name.startswith("_") and not name.endswith("_CTE")
            and isinstance(value, str)}
