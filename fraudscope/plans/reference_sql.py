"""Reference SQL (DuckDB dialect) stating what the history and target jobs return.

Each constant is a complete query over the raw tables, registered as views under their
table names. The tests run them in DuckDB and compare with the Spark jobs; they are a
plain restatement of each definition, written for clarity rather than speed.
"""

# The clean labelled history H: usable rows, operation normalised, one row per id.
CLEAN_HISTORY = """
h AS (
  SELECT DISTINCT ON (id) id, period, lower(trim(operation)) AS operation, amount, origin_account,
         origin_balance_before, origin_balance_after, destination_account,
         destination_balance_before, destination_balance_after, fraud_flag
  FROM ledger_train
  WHERE period IS NOT NULL AND origin_account IS NOT NULL AND destination_account IS NOT NULL
    AND lower(trim(operation)) IN ('op_01', 'op_02', 'op_03', 'op_04', 'op_05')
),
t AS (
  SELECT id, period, lower(trim(operation)) AS operation, amount, origin_account,
         origin_balance_before, origin_balance_after, destination_account,
         destination_balance_before, destination_balance_after
  FROM ledger_test WHERE lower(trim(operation)) = 'op_03'
),
pmax AS (SELECT max(period) AS p_max FROM h)
"""


def _with(body: str) -> str:
    return "WITH " + CLEAN_HISTORY.strip() + "\n" + body


def _std(x: str) -> str:
    return f"CASE WHEN count({x}) >= 2 THEN stddev_samp({x}) ELSE 0 END"


HISTORY_SCALARS = _with("""
SELECT quantile_cont(amount, 0.5) AS med, max(period) AS p_max,
       avg(CASE WHEN operation = 'op_03' THEN fraud_flag END)::DOUBLE AS prior
FROM h
""")

FOLD_HISTORY_SCALARS = _with("""
, f AS (SELECT c.cut, h.* FROM h, (VALUES (75), (85), (95)) c(cut) WHERE h.period < c.cut - 15)
SELECT cut, quantile_cont(amount, 0.5) AS med, max(period) AS p_max,
       avg(CASE WHEN operation = 'op_03' THEN fraud_flag END)::DOUBLE AS prior
FROM f GROUP BY cut
""")

LEDGER_OVERVIEW = _with("""
, u AS (SELECT lower(trim(operation)) AS operation, period FROM ledger_test)
SELECT (SELECT count(*) FROM h) AS train_rows, (SELECT count(*) FROM u) AS test_rows,
       (SELECT count(*) FROM h WHERE operation = 'op_03') AS train_risk_rows,
       (SELECT count(*) FROM u WHERE operation = 'op_03') AS test_risk_rows,
       (SELECT avg(fraud_flag)::DOUBLE FROM h WHERE operation = 'op_03') AS train_risk_fraud_rate,
       (SELECT min(period) FROM h) AS train_period_min, (SELECT max(period) FROM h) AS train_period_max,
       (SELECT min(period) FROM u) AS test_period_min, (SELECT max(period) FROM u) AS test_period_max
""")

LEDGER_INGEST = _with("SELECT * FROM h")

UNLABELLED_INGEST = """
SELECT id, period, lower(trim(operation)) AS operation, origin_account, destination_account,
       coalesce(lower(trim(operation)) = 'op_03', false) AS risk,
       (period IS NOT NULL AND operation IS NOT NULL AND origin_account IS NOT NULL
        AND destination_account IS NOT NULL) AS complete
FROM ledger_test
"""

SPLIT_BY_OPERATION = _with("SELECT id, operation, operation = 'op_03' AS risk FROM h")

TEMPORAL_FOLDS = _with("""
SELECT c.cut, id, period,
       CASE WHEN period < c.cut - 15 THEN 'fit' WHEN period < c.cut THEN 'stop' ELSE 'validate' END AS role
FROM h, (VALUES (75), (85), (95)) c(cut)
""")

TRAILING_WINDOW = _with("""
SELECT w.w, id, period, operation = 'op_03' AS risk
FROM h, pmax, (VALUES (20), (10), (5)) w(w) WHERE period >= p_max - w.w + 1
""")

ORIGIN_CLEAN_PROFILE = _with(f"""
SELECT origin_account, count(amount) AS orig_clean_n, avg(amount) AS orig_clean_mean,
       {_std('amount')} AS orig_clean_std, max(amount) AS orig_clean_max,
       quantile_cont(amount, 0.75) AS orig_clean_q75, avg(origin_balance_before) AS orig_clean_bal_mean,
       {_std('origin_balance_before')} AS orig_clean_bal_std
FROM h WHERE operation <> 'op_03' GROUP BY origin_account
""")

DEST_CLEAN_PROFILE = _with(f"""
SELECT destination_account, count(amount) AS dest_clean_n, avg(amount) AS dest_clean_mean,
       {_std('amount')} AS dest_clean_std, avg(destination_balance_before) AS dest_clean_bal_mean
FROM h WHERE operation <> 'op_03' GROUP BY destination_account
""")

ORIGIN_PROFILE = _with(f"""
SELECT origin_account, count(amount) AS orig_all_n, avg(amount) AS orig_all_mean, {_std('amount')} AS orig_all_std,
       coalesce(sum(amount), 0) AS orig_all_sum, coalesce(sum(amount * amount), 0) AS orig_all_sumsq,
       max(period) - min(period) AS orig_tenure
FROM h GROUP BY origin_account
""")

DEST_PROFILE = _with(f"""
SELECT destination_account, count(amount) AS dest_all_n, avg(amount) AS dest_all_mean,
       {_std('amount')} AS dest_all_std, coalesce(sum(amount), 0) AS dest_all_sum,
       coalesce(sum(amount * amount), 0) AS dest_all_sumsq,
       avg(destination_balance_before) AS dest_all_bal_mean, {_std('destination_balance_before')} AS dest_all_bal_std,
       coalesce(sum(destination_balance_before), 0) AS dest_all_bal_sum,
       coalesce(sum(destination_balance_before * destination_balance_before), 0) AS dest_all_bal_sumsq
FROM h GROUP BY destination_account
""")

COUNTERPARTY_DEGREE = _with("""
SELECT origin_account AS account, 'origin' AS role, count(DISTINCT destination_account) AS n_counterparties,
       NULL::BIGINT AS n_counterparties_op03
FROM h GROUP BY origin_account
UNION ALL
SELECT destination_account, 'destination', count(DISTINCT origin_account),
       count(DISTINCT CASE WHEN operation = 'op_03' THEN origin_account END)
FROM h GROUP BY destination_account
""")

ORIGIN_RISK_PROFILE = _with(f"""
SELECT origin_account, count(amount) AS orig_op03_n, avg(amount) AS orig_op03_mean, {_std('amount')} AS orig_op03_std,
       coalesce(sum(amount), 0) AS orig_op03_sum, coalesce(sum(amount * amount), 0) AS orig_op03_sumsq,
       max(amount) AS orig_op03_max, quantile_cont(amount, 0.75) AS orig_op03_q75,
       count(DISTINCT period) AS orig_op03_active_periods
FROM h WHERE operation = 'op_03' GROUP BY origin_account
""")

DEST_RISK_PROFILE = _with(f"""
SELECT destination_account, count(amount) AS dest_op03_n, avg(amount) AS dest_op03_mean,
       {_std('amount')} AS dest_op03_std, coalesce(sum(amount), 0) AS dest_op03_sum,
       coalesce(sum(amount * amount), 0) AS dest_op03_sumsq, avg(destination_balance_before) AS dest_op03_bal_mean
FROM h WHERE operation = 'op_03' GROUP BY destination_account
""")

DEST_OUTFLOW_PROFILE = _with("""
SELECT origin_account AS destination_account, count(amount) AS dest_as_orig_n,
       coalesce(sum(amount), 0) AS dest_as_orig_sum
FROM h GROUP BY origin_account
""")

ORIGIN_VELOCITY_LONG = _with("""
SELECT origin_account, count(amount) AS orig_vel_n, count(DISTINCT operation) AS orig_vel_n_ops,
       coalesce(sum(amount), 0) AS orig_vel_amt_sum,
       count(CASE WHEN operation = 'op_03' THEN amount END) AS orig_vel_op03_n,
       coalesce(sum(CASE WHEN operation = 'op_03' THEN amount END), 0) AS orig_vel_op03_sum
FROM h, pmax WHERE period >= p_max - 19 GROUP BY origin_account
""")

ORIGIN_VELOCITY_SHORT = _with("""
SELECT origin_account, count(amount) AS orig_vel5_op03_n
FROM h, pmax WHERE period >= p_max - 4 AND operation = 'op_03' GROUP BY origin_account
""")

DEST_VELOCITY_LONG = _with("""
SELECT destination_account, count(amount) AS dest_vel_n, coalesce(sum(amount), 0) AS dest_vel_amt_sum,
       count(CASE WHEN operation = 'op_03' THEN amount END) AS dest_vel_op03_n
FROM h, pmax WHERE period >= p_max - 19 GROUP BY destination_account
""")

DEST_VELOCITY_MID = _with("""
SELECT destination_account, coalesce(sum(amount), 0) AS dest_vel10_amt_sum,
       count(CASE WHEN operation = 'op_03' THEN amount END) AS dest_vel10_op03_n
FROM h, pmax WHERE period >= p_max - 9 GROUP BY destination_account
""")

DEST_VELOCITY_SHORT = _with("""
SELECT destination_account, count(amount) AS dest_vel5_n, coalesce(sum(amount), 0) AS dest_vel5_amt_sum,
       count(CASE WHEN operation = 'op_03' THEN amount END) AS dest_vel5_op03_n
FROM h, pmax WHERE period >= p_max - 4 GROUP BY destination_account
""")

PAIR_PROFILE = _with(f"""
SELECT origin_account, destination_account, count(amount) AS pair_n, avg(amount) AS pair_amt_mean,
       {_std('amount')} AS pair_amt_std, coalesce(sum(amount), 0) AS pair_amt_sum,
       coalesce(sum(amount * amount), 0) AS pair_amt_sumsq, max(amount) AS pair_amt_max
FROM h WHERE operation = 'op_03' GROUP BY origin_account, destination_account
""")

DEST_LABEL_COUNTS = _with("""
SELECT destination_account, sum(fraud_flag)::BIGINT AS dest_fraud_count_op03, count(*) AS dest_fraud_n_op03
FROM h WHERE operation = 'op_03' GROUP BY destination_account
""")

KNOWN_ACCOUNTS = _with("""
SELECT origin_account AS account, 'origin' AS role, bool_or(operation <> 'op_03') AS has_clean
FROM h GROUP BY origin_account
UNION ALL
SELECT destination_account, 'destination', bool_or(operation <> 'op_03') FROM h GROUP BY destination_account
""")

CLASS_WEIGHTS = _with("""
, f AS (SELECT c.cut, id, fraud_flag FROM h, (VALUES (75), (85), (95)) c(cut)
        WHERE operation = 'op_03' AND period < c.cut - 15),
r AS (SELECT cut, avg(fraud_flag) AS r FROM f GROUP BY cut)
SELECT f.cut, id, fraud_flag, CASE WHEN fraud_flag = 1 THEN (1 - r) / r ELSE 1.0 END AS weight
FROM f JOIN r USING (cut)
""")

_RATE = """
, lc AS (SELECT destination_account, sum(fraud_flag) AS c, count(*) AS n FROM h
         WHERE operation = 'op_03' GROUP BY destination_account),
pr AS (SELECT avg(fraud_flag)::DOUBLE AS prior FROM h WHERE operation = 'op_03')
"""

RECEIVER_FRAUD_RATE = _with(_RATE + """
SELECT t.id, coalesce(lc.c, 0)::BIGINT AS dest_fraud_count_op03, coalesce(lc.n, 0)::BIGINT AS dest_fraud_n_op03,
       (coalesce(lc.c, 0) + 10 * prior) / (coalesce(lc.n, 0) + 10) AS dest_fraud_rate_op03,
       ln(1 + greatest(coalesce(lc.c, 0), 0)) AS dest_fraud_count_log
FROM t LEFT JOIN lc USING (destination_account), pr
""")

RECEIVER_FRAUD_RATE_LOO = _with(_RATE + """
SELECT h.id, h.fraud_flag, (lc.c - h.fraud_flag)::BIGINT AS dest_fraud_count_op03, (lc.n - 1)::BIGINT AS dest_fraud_n_op03,
       (lc.c - h.fraud_flag + 10 * prior) / (lc.n - 1 + 10) AS dest_fraud_rate_op03,
       ln(1 + greatest(lc.c - h.fraud_flag, 0)) AS dest_fraud_count_log
FROM h JOIN lc USING (destination_account), pr WHERE h.operation = 'op_03'
""")

RISKIEST_RECEIVERS_NEW_ROWS = _with(_RATE + """
SELECT t.id, t.destination_account, (coalesce(lc.c, 0) + 10 * prior) / (coalesce(lc.n, 0) + 10) AS dest_fraud_rate_op03,
       coalesce(lc.n, 0)::BIGINT AS dest_fraud_n_op03
FROM t LEFT JOIN lc USING (destination_account), pr
ORDER BY dest_fraud_rate_op03 DESC, id LIMIT 20
""")

SCORE_BY_RECEIVER_RATE = _with(_RATE + """
SELECT u.id, CASE WHEN lower(trim(u.operation)) = 'op_03'
                  THEN (coalesce(lc.c, 0) + 10 * prior) / (coalesce(lc.n, 0) + 10) ELSE 0 END AS target
FROM ledger_test u LEFT JOIN lc USING (destination_account), pr
""")

PREVIEW_SCORES = f"SELECT * FROM ({SCORE_BY_RECEIVER_RATE}) ORDER BY id LIMIT 6"

ENRICH_PAIR = _with(f"""
, p AS (SELECT origin_account, destination_account, count(amount) AS pair_n,
        avg(amount) AS pair_amt_mean, {_std('amount')} AS pair_amt_std, coalesce(sum(amount), 0) AS pair_amt_sum,
        coalesce(sum(amount * amount), 0) AS pair_amt_sumsq, max(amount) AS pair_amt_max
        FROM h WHERE operation = 'op_03' GROUP BY origin_account, destination_account)
SELECT t.id, pair_n, pair_amt_mean, pair_amt_std, pair_amt_sum, pair_amt_sumsq, pair_amt_max
FROM t LEFT JOIN p USING (origin_account, destination_account)
""")

NOVELTY_FLAGS = _with("""
, s AS (SELECT origin_account, bool_or(operation <> 'op_03') AS clean FROM h GROUP BY origin_account),
r AS (SELECT destination_account, bool_or(operation <> 'op_03') AS clean FROM h GROUP BY destination_account)
SELECT t.id, CASE WHEN s.origin_account IS NULL THEN 1 ELSE 0 END AS orig_is_new,
       CASE WHEN r.destination_account IS NULL THEN 1 ELSE 0 END AS dest_is_new,
       CASE WHEN coalesce(s.clean, false) THEN 0 ELSE 1 END AS orig_no_clean_hist,
       CASE WHEN coalesce(r.clean, false) THEN 0 ELSE 1 END AS dest_no_clean_hist
FROM t LEFT JOIN s USING (origin_account) LEFT JOIN r USING (destination_account)
""")

_ROW_VARS = """
, v AS (SELECT id, amount AS a, origin_balance_before AS ob, origin_balance_after AS oa,
               destination_balance_before AS db, destination_balance_after AS da FROM t)
"""

BALANCE_RECONCILIATION = _with(_ROW_VARS + """
SELECT id, abs(ob - oa - a) AS mismatch_orig,
       CASE WHEN abs(ob - oa - a) > -1 THEN ln(1 + abs(ob - oa - a)) END AS mismatch_orig_log,
       abs(da - db - a) AS mismatch_dest,
       CASE WHEN a + 1e-6 <> 0 THEN ((oa - ob) + (da - db)) / (a + 1e-6) END AS net_flow_norm
FROM v
""")

BALANCE_FLAGS = _with(_ROW_VARS + """
SELECT id, CASE WHEN oa < 0 THEN 1 ELSE 0 END AS orig_neg_after, CASE WHEN db = 0 THEN 1 ELSE 0 END AS dest_zero_before,
       CASE WHEN oa = 0 THEN 1 ELSE 0 END AS orig_zero_after, CASE WHEN da < 1 THEN 1 ELSE 0 END AS dest_zero_after,
       CASE WHEN oa < 0.01::DOUBLE * abs(ob) + 1e-6 THEN 1 ELSE 0 END AS orig_drained,
       CASE WHEN da < db THEN 1 ELSE 0 END AS dest_bal_decrease, CASE WHEN a > ob THEN 1 ELSE 0 END AS exceeds_orig
FROM v
""")

LOG_MAGNITUDES = _with(_ROW_VARS + """
SELECT id, CASE WHEN a > -1 THEN ln(1 + a) END AS amount_log, sign(ob) * ln(1 + abs(ob)) AS orig_bal_log,
       ln(1 + abs(db)) AS dest_bal_log
FROM v
""")

BALANCE_RATIOS = _with(_ROW_VARS + """
SELECT id, CASE WHEN x1 < 0 THEN 0 WHEN x1 > 10 THEN 10 ELSE x1 END AS amt_ratio_orig,
       CASE WHEN x2 < 0 THEN 0 WHEN x2 > 10 THEN 10 ELSE x2 END AS amt_ratio_dest,
       CASE WHEN x3 < -10 THEN -10 WHEN x3 > 10 THEN 10 ELSE x3 END AS balance_ratio
FROM (SELECT id, a / (abs(ob) + 1e-6) AS x1, a / (abs(db) + 1e-6) AS x2, db / (abs(ob) + 1e-6) AS x3 FROM v)
""")

COLD_START_COVERAGE = _with("""
, s AS (SELECT DISTINCT origin_account AS acct FROM h), r AS (SELECT DISTINCT destination_account AS acct FROM h),
p AS (SELECT DISTINCT origin_account, destination_account, true AS known FROM h WHERE operation = 'op_03')
SELECT count(*) AS risk_rows,
       count(*) FILTER (WHERE s.acct IS NULL) AS new_sender,
       count(*) FILTER (WHERE r.acct IS NULL) AS new_receiver,
       count(*) FILTER (WHERE p.known) AS known_pair,
       count(*) FILTER (WHERE rs.acct IS NOT NULL) AS receiver_also_sends,
       count(*) FILTER (WHERE origin_balance_after < 0) AS overdrawn_sender,
       count(*) FILTER (WHERE origin_balance_after = 0) AS emptied_sender,
       count(*) FILTER (WHERE destination_balance_before = 0) AS receiver_from_zero,
       count(*) FILTER (WHERE destination_balance_after < destination_balance_before) AS shrinking_receiver,
       count(*) FILTER (WHERE abs(origin_balance_before - origin_balance_after - amount) > 0.005) AS sender_mismatch
FROM t LEFT JOIN s ON s.acct = t.origin_account LEFT JOIN r ON r.acct = t.destination_account
LEFT JOIN s rs ON rs.acct = t.destination_account
LEFT JOIN p ON p.origin_account = t.origin_account AND p.destination_account = t.destination_account
""")

FOLD_RECEIVER_RATE = _with("""
, c AS (SELECT * FROM (VALUES (75), (85), (95)) c(cut)),
fit AS (SELECT c.cut, h.* FROM h, c WHERE h.period < c.cut - 15 AND operation = 'op_03'),
pr AS (SELECT cut, avg(fraud_flag)::DOUBLE AS prior FROM fit GROUP BY cut),
lc AS (SELECT cut, destination_account, sum(fraud_flag) AS k, count(*) AS n FROM fit GROUP BY cut, destination_account)
SELECT c.cut, h.id, h.fraud_flag, coalesce(lc.n, 0)::BIGINT AS dest_fraud_n_op03,
       (coalesce(lc.k, 0) + 10 * pr.prior) / (coalesce(lc.n, 0) + 10) AS dest_fraud_rate_op03
FROM h JOIN c ON h.period >= c.cut JOIN pr ON pr.cut = c.cut
LEFT JOIN lc ON lc.cut = c.cut AND lc.destination_account = h.destination_account
WHERE h.operation = 'op_03'
""")

# Validation rows of every cut with both learners' scores (0 without a score).
_SCORED_VALIDATION = """
, c AS (SELECT * FROM (VALUES (75), (85), (95)) c(cut)),
fs AS (SELECT DISTINCT ON (cut, id) cut, id, score_a, score_b FROM fold_scores),
sv AS (SELECT c.cut, h.id, h.fraud_flag, coalesce(fs.score_a, 0) AS score_a, coalesce(fs.score_b, 0) AS score_b
       FROM h JOIN c ON h.period >= c.cut LEFT JOIN fs ON fs.cut = c.cut AND fs.id = h.id)
"""


def _ap(scored: str, groups: str) -> str:
    """Step-wise average precision of `scored(groups..., score, fraud_flag)` per group."""
    return f"""
, per AS (SELECT {groups}, score, count(*) AS n, sum(fraud_flag) AS tp FROM {scored} GROUP BY {groups}, score),
run AS (SELECT *, sum(n) OVER w AS cn, sum(tp) OVER w AS ctp, sum(tp) OVER (PARTITION BY {groups}) AS p
        FROM per WINDOW w AS (PARTITION BY {groups} ORDER BY score DESC ROWS UNBOUNDED PRECEDING)),
ap AS (SELECT {groups}, sum(n)::BIGINT AS n_rows, sum(tp)::BIGINT AS n_frauds,
              CASE WHEN sum(tp) > 0 THEN sum(tp / p * (ctp / cn)) END AS ap FROM run GROUP BY {groups})
"""


AVERAGE_PRECISION = _with(_SCORED_VALIDATION + """
, lv AS (SELECT cut, 'a' AS learner, score_a AS score, fraud_flag FROM sv
         UNION ALL SELECT cut, 'b', score_b, fraud_flag FROM sv)
""" + _ap("lv", "cut, learner") + "SELECT cut, learner, n_rows, n_frauds, ap FROM ap")

SCATTER_SCORES = _with(_SCORED_VALIDATION + """
SELECT cut, id, fraud_flag, CASE WHEN score_a < 0 THEN 0 WHEN score_a > 1 THEN 1 ELSE score_a END AS target FROM sv
""")

_BLEND = _SCORED_VALIDATION + """
, bl AS (SELECT cut, w.w, w.w * score_a + (1.0 - w.w) * score_b AS score, fraud_flag
         FROM sv, (VALUES (0.0::DOUBLE), (0.1::DOUBLE), (0.2::DOUBLE), (0.3::DOUBLE), (0.4::DOUBLE), (0.5::DOUBLE)) w(w))
""" + _ap("bl", "cut, w") + """
, best AS (SELECT cut, w, ap, row_number() OVER (PARTITION BY cut ORDER BY ap DESC NULLS LAST, w) AS rk FROM ap),
blend AS (SELECT cut, CASE WHEN coalesce(ap, 0) > 0 THEN w ELSE 0.5 END AS best_weight,
                 CASE WHEN coalesce(ap, 0) > 0 THEN ap ELSE 0 END AS best_ap FROM best WHERE rk = 1)
"""

BLEND_WEIGHT_SEARCH = _with(_BLEND + "SELECT cut, best_weight, best_ap FROM blend")

# The patience rule over logged stop-window curves (100 counts without a strict gain).
_EARLY_STOP = """
, m AS (SELECT *, max(stop_ap) OVER (PARTITION BY cut, learner ORDER BY trees
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM stop_curves),
r AS (SELECT *, max(CASE WHEN prev IS NULL OR stop_ap > prev THEN trees END)
               OVER (PARTITION BY cut, learner ORDER BY trees ROWS UNBOUNDED PRECEDING) AS best,
               max(trees) OVER (PARTITION BY cut, learner) AS last FROM m),
e AS (SELECT cut, learner, min(trees) AS end_t FROM r WHERE trees - best >= 100 OR trees = last GROUP BY cut, learner),
es AS (SELECT r.cut, r.learner, r.best AS best_trees FROM r JOIN e ON r.cut = e.cut AND r.learner = e.learner
       AND r.trees = e.end_t),
stops AS (SELECT es.cut, es.learner, es.best_trees, s.stop_ap FROM es JOIN stop_curves s
          ON s.cut = es.cut AND s.learner = es.learner AND s.trees = es.best_trees)
"""

EARLY_STOP_FROM_CURVES = "WITH x AS (SELECT 1)" + _EARLY_STOP + "SELECT cut, learner, best_trees, stop_ap FROM stops"

BACKTEST_SUMMARY = _with(_BLEND + _EARLY_STOP + """
SELECT (SELECT avg(best_ap) FROM blend) AS mean_ap, (SELECT avg(best_weight) FROM blend) AS mean_weight,
       (SELECT greatest(50, floor(1.3 * median(best_trees)))::INT FROM stops WHERE learner = 'a') AS trees_a,
       (SELECT greatest(50, floor(1.3 * median(best_trees)))::INT FROM stops WHERE learner = 'b') AS trees_b
""")

BLEND_SCORES = _with(_BLEND + """
, mw AS (SELECT avg(best_weight) AS w FROM blend)
SELECT cut, id, w * score_a + (1.0 - w) * score_b AS p FROM fold_scores, mw
""")

QUALITY_GATE = _with(_BLEND + """
SELECT avg(best_ap) AS mean_ap, 0.361::DOUBLE AS bar, coalesce(avg(best_ap) >= 0.361, false) AS publish FROM blend
""")

SCORE_SUMMARY = """
WITH l AS (SELECT cut, 'a' AS learner, score_a AS score FROM fold_scores
           UNION ALL SELECT cut, 'b', score_b FROM fold_scores)
SELECT cut, learner, count(*) AS n_scored, avg(score) AS mean_score, max(score) AS max_score,
       avg(CASE WHEN score > 0.5 THEN 1.0 ELSE 0.0 END)::DOUBLE AS share_above_half
FROM l GROUP BY cut, learner
"""

VALIDATE_SCORES = """
WITH s AS (SELECT id, target FROM draft_scores), tm AS (SELECT id FROM score_template)
SELECT 'row_count' AS "check", abs((SELECT count(*) FROM s) - (SELECT count(*) FROM tm))::BIGINT AS violations
UNION ALL SELECT 'columns', 0
UNION ALL SELECT 'duplicate_ids', (SELECT count(*) - count(DISTINCT id) FROM s)
UNION ALL SELECT 'null_scores', (SELECT count(*) FROM s WHERE target IS NULL)
UNION ALL SELECT 'out_of_range', (SELECT count(*) FROM s WHERE target < 0 OR target > 1)
UNION ALL SELECT 'missing_ids', (SELECT count(*) FROM (SELECT DISTINCT id FROM tm) WHERE id NOT IN (SELECT id FROM s))
UNION ALL SELECT 'extra_ids', (SELECT count(*) FROM (SELECT DISTINCT id FROM s) WHERE id NOT IN (SELECT id FROM tm))
"""

SCORED_OPERATION_COUNTS = """
SELECT lower(trim(t.operation)) AS operation, count(*) AS n
FROM draft_scores d JOIN ledger_test t USING (id) WHERE d.target > 0 GROUP BY 1
"""

FOLD_RECEIVER_RATE_AP = _with("""
, c AS (SELECT * FROM (VALUES (75), (85), (95)) c(cut)),
fit AS (SELECT c.cut, h.* FROM h, c WHERE h.period < c.cut - 15 AND operation = 'op_03'),
pr AS (SELECT cut, avg(fraud_flag)::DOUBLE AS prior FROM fit GROUP BY cut),
lc AS (SELECT cut, destination_account, sum(fraud_flag) AS k, count(*) AS n FROM fit GROUP BY cut, destination_account),
sc AS (SELECT c.cut, h.fraud_flag,
              CASE WHEN h.operation = 'op_03' THEN (coalesce(lc.k, 0) + 10 * pr.prior) / (coalesce(lc.n, 0) + 10)
                   ELSE 0 END AS score
       FROM h JOIN c ON h.period >= c.cut JOIN pr ON pr.cut = c.cut
       LEFT JOIN lc ON lc.cut = c.cut AND lc.destination_account = h.destination_account)
""" + _ap("sc", "cut") + "SELECT cut, n_rows AS valid_rows, n_frauds AS valid_frauds, ap FROM ap")

# The clean live feed: the first arrival of every id, kept when usable.
_CLEAN_FEED = """
, fa AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at) AS rn
                                     FROM ledger_feed) WHERE rn = 1),
cf AS (SELECT id, period, lower(trim(operation)) AS operation, amount, origin_account, origin_balance_before,
              origin_balance_after, destination_account, destination_balance_before, destination_balance_after,
              received_at,
              (epoch_us(received_at) / 1e6 - (epoch(TIMESTAMPTZ '2026-01-01 00:00:00+00') + (period + 1) * 21600))
                / 3600.0 AS hours_late
       FROM fa WHERE period IS NOT NULL AND origin_account IS NOT NULL AND destination_account IS NOT NULL
         AND lower(trim(operation)) IN ('op_01', 'op_02', 'op_03', 'op_04', 'op_05'))
"""

STREAM_FEED_INGEST = _with(_CLEAN_FEED + """
SELECT id, period, operation, amount, origin_account, origin_balance_before, origin_balance_after,
       destination_account, destination_balance_before, destination_balance_after, received_at FROM cf
""")

STREAM_SCORE_FEED = _with(_RATE + _CLEAN_FEED + """
SELECT cf.id, cf.received_at, CASE WHEN cf.operation = 'op_03'
       THEN (coalesce(lc.c, 0) + 10 * prior) / (coalesce(lc.n, 0) + 10) ELSE 0 END AS target
FROM cf LEFT JOIN lc USING (destination_account), pr
""")

STREAM_LATE_ROWS = _with(_CLEAN_FEED + "SELECT id, period, received_at, hours_late FROM cf WHERE hours_late > 24")

STREAM_SENDER_BURST = _with(_CLEAN_FEED + """
, ot AS (SELECT id, origin_account, period FROM cf WHERE operation = 'op_03' AND hours_late <= 24)
SELECT a.id, a.origin_account, a.period, count(*) AS burst_n
FROM ot a JOIN ot b ON a.origin_account = b.origin_account AND b.period BETWEEN a.period - 4 AND a.period
GROUP BY a.id, a.origin_account, a.period
""")

STREAM_RECEIVER_PERIOD_COUNTS = _with(_CLEAN_FEED + """
SELECT destination_account, period, count(*) AS n_rows, count(*) FILTER (WHERE operation = 'op_03') AS n_op03,
       coalesce(sum(amount), 0) AS amount_sum
FROM cf WHERE hours_late <= 24 GROUP BY destination_account, period
""")

PROFILE_UPSERT = _with(_CLEAN_FEED + f"""
, al AS (SELECT destination_account, amount FROM h UNION ALL SELECT destination_account, amount FROM cf)
SELECT destination_account, count(amount) AS dest_all_n, coalesce(sum(amount), 0) AS dest_all_sum,
       coalesce(sum(amount * amount), 0) AS dest_all_sumsq, avg(amount) AS dest_all_mean, {_std('amount')} AS dest_all_std
FROM al GROUP BY destination_account
""")


FRAUD_BY_OPERATION = _with("""
SELECT operation, count(*) AS n_rows, sum(fraud_flag)::BIGINT AS n_frauds, avg(fraud_flag)::DOUBLE AS fraud_rate
FROM h GROUP BY operation
""")

# Every profile column of the new risky transfers, from the profiles' own definitions.
_DEGREE = "SELECT account AS {key}, n_counterparties AS {all}, n_counterparties_op03 AS {risk} FROM ({sql}) WHERE role = '{role}'"
_OUT_DEGREE = _DEGREE.format(key="origin_account", all="orig_n_unique_dests", risk="unused", sql=COUNTERPARTY_DEGREE, role="origin")
_IN_DEGREE = _DEGREE.format(key="destination_account", all="dest_n_unique_origs", risk="dest_n_unique_origs_op03",
                            sql=COUNTERPARTY_DEGREE, role="destination")
_ORIGIN_PARTS = (ORIGIN_CLEAN_PROFILE, ORIGIN_PROFILE, _OUT_DEGREE, ORIGIN_RISK_PROFILE, ORIGIN_VELOCITY_LONG, ORIGIN_VELOCITY_SHORT)
_DEST_PARTS = (DEST_CLEAN_PROFILE, DEST_PROFILE, _IN_DEGREE, DEST_RISK_PROFILE, DEST_OUTFLOW_PROFILE, DEST_VELOCITY_LONG,
               DEST_VELOCITY_MID, DEST_VELOCITY_SHORT, DEST_LABEL_COUNTS)


def _enriched(key: str, parts: tuple[str, ...]) -> str:
    joins = "\n".join(f"LEFT JOIN ({part}) USING ({key})" for part in parts)
    return _with(f"SELECT * FROM (SELECT id, {key} FROM t) {joins}")


ENRICH_ORIGIN = f"SELECT * EXCLUDE (unused) FROM ({_enriched('origin_account', _ORIGIN_PARTS)})"
ENRICH_DEST = _enriched("destination_account", _DEST_PARTS)

# Profile columns that a missing value turns into the median amount; all others turn into 0.
_MEDIAN = ("orig_clean_mean", "orig_clean_max", "orig_clean_q75", "dest_clean_mean", "orig_all_mean", "dest_all_mean",
           "orig_op03_mean", "dest_op03_mean", "pair_amt_mean")
FILLED_PROFILES = f"""
WITH s AS ({HISTORY_SCALARS}),
p AS (SELECT * EXCLUDE (origin_account, destination_account) FROM ({ENRICH_ORIGIN}) JOIN ({ENRICH_DEST}) USING (id)
      JOIN ({ENRICH_PAIR}) USING (id)),
m AS (SELECT id, {", ".join(f"coalesce({name}, med) AS {name}" for name in _MEDIAN)} FROM p, s),
z AS (SELECT id, coalesce(COLUMNS(p.* EXCLUDE (id, {", ".join(_MEDIAN)})), 0) FROM p)
SELECT * FROM m JOIN z USING (id)
"""


# The same as one list per transfer, in order of the columns' names.
FILL_COLD_START = f"""
SELECT id, array_agg(value ORDER BY name) AS profile
FROM (UNPIVOT (SELECT id, CAST(COLUMNS(* EXCLUDE (id)) AS DOUBLE) FROM ({FILLED_PROFILES})) ON COLUMNS(* EXCLUDE (id)) INTO NAME name VALUE value)
GROUP BY id
"""


def _clip(x: str, low: float, high: float) -> str:
    return f"CASE WHEN {x} < {low} THEN {low} WHEN {x} > {high} THEN {high} ELSE {x} END"


def _ratio(x: str, y: str, high: float) -> str:
    return _clip(f"({x}) / ({y} + 1e-6)", 0, high)


def _z(x: str, mean: str, std: str) -> str:
    return _clip(f"({x} - {mean}) / ({std} + 1e-6)", -5, 5)


def _log(x: str) -> str:
    return f"CASE WHEN {x} > -1 THEN ln(1 + {x}) END"


def _flag(condition: str) -> str:
    return f"CASE WHEN {condition} THEN 1 ELSE 0 END"


def _features(source: str, **columns: str) -> str:
    return f"SELECT id, {', '.join(f'{sql} AS {name}' for name, sql in columns.items())} FROM ({source})"


_TARGETS = _with(f"SELECT t.amount, t.origin_balance_before, f.* FROM t JOIN ({FILLED_PROFILES}) f USING (id)")

PROFILE_ZSCORES = _features(
    _TARGETS,
    amt_z_clean_orig=_z("amount", "orig_clean_mean", "orig_clean_std"), amt_z_all_orig=_z("amount", "orig_all_mean", "orig_all_std"),
    amt_z_all_dest=_z("amount", "dest_all_mean", "dest_all_std"), amt_z_op03_orig=_z("amount", "orig_op03_mean", "orig_op03_std"),
    bal_z_clean_orig=_z("origin_balance_before", "orig_clean_bal_mean", "orig_clean_bal_std"))

PROFILE_EXCEEDANCE = _features(
    _TARGETS,
    amt_pct_clean_max=_ratio("amount", "orig_clean_max", 5), amt_pct_op03_max=_ratio("amount", "orig_op03_max", 5),
    amt_vs_q75_clean=_flag("amount > orig_clean_q75"), amt_vs_q75_op03=_flag("amount > orig_op03_q75"))

ACTIVITY_VOLUME = _features(
    _TARGETS,
    orig_vol_clean_log=_log("orig_clean_n"), dest_vol_clean_log=_log("dest_clean_n"), orig_vol_op03_log=_log("orig_op03_n"),
    dest_vol_op03_log=_log("dest_op03_n"), orig_tenure_log=_log("orig_tenure"), orig_net_log=_log("orig_n_unique_dests"),
    dest_net_log=_log("dest_n_unique_origs"))

PAIR_ANOMALY = _features(
    _TARGETS,
    pair_is_new=_flag("pair_n = 0"), pair_amt_z=_z("amount", "pair_amt_mean", "pair_amt_std"),
    pair_exceeds_max=_flag("amount > pair_amt_max"))

RECENT_ACTIVITY = _features(
    _TARGETS,
    orig_vel_op03_log=_log("orig_vel_op03_n"), dest_vel_op03_log=_log("dest_vel_op03_n"),
    orig_vel_ratio=_ratio("orig_vel_op03_n", "orig_op03_n", 1), dest_vel_ratio=_ratio("dest_vel_op03_n", "dest_op03_n", 1),
    orig_vel_active=_flag("orig_vel_op03_n > 0"), dest_vel_active=_flag("dest_vel_op03_n > 0"),
    orig_vel_amt_log=_log("orig_vel_amt_sum"))

BURST_ACCELERATION = _features(
    _TARGETS,
    orig_vel5_op03_log=_log("orig_vel5_op03_n"), dest_vel5_amt_log=_log("dest_vel5_amt_sum"),
    dest_vel5_op03_log=_log("dest_vel5_op03_n"), orig_burst_accel=_ratio("orig_vel5_op03_n", "orig_vel_op03_n / 4.0", 10),
    dest_burst_accel=_ratio("dest_vel5_op03_n", "dest_vel_op03_n / 4.0", 10),
    dest_recv_accel=_ratio("dest_vel5_amt_sum", "dest_vel_amt_sum / 4.0", 10))

_PER_PERIOD = _ratio("orig_op03_n", "orig_op03_active_periods", 20)
ACTIVITY_DENSITY = _features(
    _TARGETS,
    orig_op03_per_period=_PER_PERIOD, orig_op03_burst_ratio=_ratio("orig_vel5_op03_n", f"({_PER_PERIOD})", 10))

MULE_SIGNALS = _features(
    _TARGETS,
    dest_as_orig_log=_log("dest_as_orig_n"), dest_mule_ratio=_ratio("dest_as_orig_n", "dest_as_orig_n + dest_all_n", 1),
    dest_as_orig_sum_log=_log("dest_as_orig_sum"), dest_relay_score=_clip("ln(1 + dest_as_orig_n) * ln(1 + dest_op03_n)", 0, 25))

COLLECTOR_SIGNALS = _features(
    _TARGETS,
    dest_origs_op03_log=_log("dest_n_unique_origs_op03"),
    dest_avg_op03_per_orig=_ratio("dest_op03_n", "dest_n_unique_origs_op03", 20))

INFLOW_ACCELERATION = _features(
    _TARGETS,
    dest_vel10_amt_log=_log("dest_vel10_amt_sum"), dest_vel10_op03_log=_log("dest_vel10_op03_n"),
    dest_accel_10_20=_ratio("dest_vel10_amt_sum", "dest_vel_amt_sum / 2.0", 4),
    dest_accel_5_10=_ratio("dest_vel5_amt_sum", "dest_vel10_amt_sum / 2.0", 4))

_SIGNALS = f"""
SELECT * FROM ({FILLED_PROFILES}) JOIN ({NOVELTY_FLAGS}) USING (id) JOIN ({BALANCE_FLAGS}) USING (id)
JOIN ({BALANCE_RATIOS}) USING (id) JOIN ({PROFILE_ZSCORES}) USING (id) JOIN ({PAIR_ANOMALY}) USING (id)
JOIN ({RECENT_ACTIVITY}) USING (id) JOIN ({BURST_ACCELERATION}) USING (id) JOIN ({MULE_SIGNALS}) USING (id)
"""
_BIG_SHARE = f"({_flag('amt_ratio_orig > 0.5')})"
RISK_INTERACTIONS = _features(
    _SIGNALS,
    drain_to_new="orig_drained * dest_is_new", drain_to_newpair="orig_drained * pair_is_new",
    high_ratio_newdest=f"{_BIG_SHARE} * dest_is_new", exceed_and_newpair="pair_exceeds_max * pair_is_new",
    bal_z_x_ratio=_clip("bal_z_clean_orig * amt_ratio_orig", -10, 10), vel_x_drain="orig_vel_op03_n * orig_drained",
    new_dest_vel_burst="dest_is_new * orig_vel_op03_log", large_to_mule=f"{_BIG_SHARE} * dest_mule_ratio",
    burst_drain="orig_vel5_op03_n * orig_drained", new_dest_burst5="dest_is_new * orig_vel5_op03_log")
