"""Independent SQL (DuckDB dialect) for the analyses in ``queries``.

Each constant computes one analysis over the raw tables registered as views
named acct_transaction, acct_alert and acct_predict. They restate the
definitions independently of the Spark code and serve as its test oracle.
Shared steps are common table expressions composed below.
"""

# Unicode white space (as Java's (?U)\s) for trimming keys; RE2 syntax.
_WS = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _strip(col: str) -> str:
    return f"nullif(regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g'), '')"


def _unknown(col: str) -> str:
    return f"coalesce(CASE WHEN {col} <> 'UNK' THEN {col} END, '-1')"


_AMOUNT_OK = ("regexp_full_match(txn_amt, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
              "AND isfinite(TRY_CAST(txn_amt AS DOUBLE))")
_TIME_OK = "coalesce(regexp_full_match(txn_time, '[0-9]{2}:[0-5][0-9]:[0-5][0-9]'), false)"
_TS = (f"CASE WHEN {_TIME_OK} THEN TIMESTAMP '2020-01-01 00:00:00' + to_seconds("
       "CAST(txn_date AS BIGINT) * 86400 + CAST(substr(txn_time, 1, 2) AS BIGINT) * 3600 "
       "+ CAST(substr(txn_time, 4, 2) AS BIGINT) * 60 + CAST(substr(txn_time, 7, 2) AS BIGINT)) END")

CLEAN_CTE = f"""
clean0 AS (
  SELECT {_strip('from_acct')} AS from_acct,
         {_strip('to_acct')} AS to_acct,
         {_unknown('from_acct_type')} AS from_acct_type,
         {_unknown('to_acct_type')} AS to_acct_type,
         {_unknown('currency_type')} AS currency_type,
         {_unknown('channel_type')} AS channel_type,
         coalesce(CASE WHEN {_AMOUNT_OK} THEN TRY_CAST(txn_amt AS DOUBLE) END, 0.0) AS txn_amt,
         CAST(txn_date AS INTEGER) AS txn_date,
         {_TS} AS txn_ts,
         CASE WHEN {_TIME_OK} AND CAST(substr(txn_time, 1, 2) AS INTEGER) <= 23
              THEN CAST(substr(txn_time, 1, 2) AS INTEGER) END AS txn_hour
  FROM acct_transaction),
clean AS (
  SELECT *,
         CASE WHEN txn_hour >= 22 OR txn_hour < 6 THEN 1 ELSE 0 END AS is_night,
         CASE WHEN channel_type = '-1' THEN 1 ELSE 0 END AS is_channel_unk,
         CASE WHEN to_acct_type = '-1' THEN 1 ELSE 0 END AS is_toacct_unk
  FROM clean0)"""

LEGS_CTE = CLEAN_CTE + """,
legs AS (
  SELECT from_acct AS acct_id, to_acct AS counterparty, 'from' AS role, txn_amt AS amount,
         txn_ts, txn_hour AS hour, is_night, channel_type AS channel, to_acct_type AS to_type,
         is_channel_unk, is_toacct_unk
  FROM clean WHERE from_acct IS NOT NULL
  UNION ALL
  SELECT to_acct, from_acct, 'to', txn_amt, txn_ts, txn_hour, is_night, channel_type,
         to_acct_type, is_channel_unk, is_toacct_unk
  FROM clean WHERE to_acct IS NOT NULL)"""


def _features_cte(self_expr: str) -> str:
    return LEGS_CTE + f""",
agg AS (
  SELECT acct_id, count(*) AS txn_count, sum(amount) AS total_amt, avg(amount) AS avg_amt,
         max(amount) AS max_amt, min(amount) AS min_amt,
         coalesce(stddev_samp(amount), 0.0) AS std_amt,
         min(txn_ts) AS first_txn, max(txn_ts) AS last_txn,
         avg(is_night) AS night_txn_ratio, {self_expr} AS self_txn_ratio,
         count(DISTINCT channel) AS channel_nunique,
         avg(is_channel_unk) AS is_channel_unk, avg(is_toacct_unk) AS is_toacct_unk
  FROM legs GROUP BY acct_id),
features AS (
  SELECT acct_id, txn_count, total_amt, avg_amt, max_amt, min_amt, std_amt, first_txn, last_txn,
         CASE WHEN first_txn IS NULL THEN 0
              ELSE CAST(floor((epoch(last_txn) - epoch(first_txn)) / 86400) AS BIGINT) + 1
         END AS active_days,
         CASE WHEN first_txn IS NULL THEN 0.0
              ELSE txn_count / (CAST(floor((epoch(last_txn) - epoch(first_txn)) / 86400) AS BIGINT) + 1)
         END AS txn_per_day,
         night_txn_ratio, self_txn_ratio,
         max_amt / (avg_amt + 0.00001) AS max_to_avg,
         std_amt / (avg_amt + 0.00001) AS amount_cv,
         CAST(channel_nunique AS BIGINT) AS channel_nunique, is_channel_unk, is_toacct_unk
  FROM agg)"""


FEATURES_CTE = _features_cte("avg(CASE WHEN acct_id = counterparty THEN 1 ELSE 0 END)")
LEGACY_FEATURES_CTE = _features_cte("0.0")

ALERT_KEYS_CTE = f"""
alert_keys AS (
  SELECT k AS acct, count(*) AS n_rows
  FROM (SELECT {_strip('acct')} AS k FROM acct_alert) WHERE k IS NOT NULL GROUP BY k)"""

LABELED_CTE = FEATURES_CTE + "," + ALERT_KEYS_CTE + """,
labeled AS (
  SELECT f.*, CASE WHEN a.acct IS NULL THEN 0 ELSE 1 END AS alert_flag
  FROM features f LEFT JOIN alert_keys a ON f.acct_id = a.acct)"""

TRAINING_SET_CTE = LABELED_CTE + """,
pos AS (SELECT * FROM labeled WHERE alert_flag = 1),
neg AS (
  SELECT *, row_number() OVER (ORDER BY md5('42:undersample:' || acct_id), acct_id) AS pick
  FROM labeled WHERE alert_flag = 0),
balanced AS (
  SELECT * FROM pos
  UNION ALL
  SELECT * EXCLUDE (pick) FROM neg WHERE pick <= (SELECT count(*) FROM pos))"""

LIST_CTE = FEATURES_CTE + f""",
list_rows AS (SELECT req_id, {_strip('acct')} AS acct, label FROM acct_predict),
list_keys AS (SELECT acct, count(*) AS n_rows FROM list_rows WHERE acct IS NOT NULL GROUP BY acct)"""

_MODEL_FEATURES = ["txn_count", "total_amt", "avg_amt", "max_amt", "min_amt", "std_amt",
                   "active_days", "txn_per_day", "night_txn_ratio", "self_txn_ratio",
                   "max_to_avg", "amount_cv", "channel_nunique", "is_channel_unk",
                   "is_toacct_unk"]
_F_COLS = ", ".join(["acct_id"] + _MODEL_FEATURES[:6] + ["first_txn", "last_txn"]
                    + _MODEL_FEATURES[6:])

CLEAN_TRANSACTIONS_SQL = "WITH " + CLEAN_CTE + " SELECT * FROM clean"

ACCOUNT_LEGS_SQL = ("WITH " + LEGS_CTE + " SELECT acct_id, counterparty, role, amount, txn_ts, "
                    "hour, is_night, channel, to_type FROM legs")

TRANSACTION_QUALITY_SQL = "WITH " + CLEAN_CTE + f""",
raw AS (SELECT * FROM acct_transaction),
counts AS (
  SELECT count(*) AS rows_,
         count(*) FILTER (WHERE {_strip('from_acct')} IS NULL) AS from_missing,
         count(*) FILTER (WHERE {_strip('to_acct')} IS NULL) AS to_missing,
         count(*) FILTER (WHERE (from_acct IS NOT NULL AND from_acct <> coalesce({_strip('from_acct')}, ''))
                             OR (to_acct IS NOT NULL AND to_acct <> coalesce({_strip('to_acct')}, ''))) AS padded,
         count(*) FILTER (WHERE NOT coalesce({_AMOUNT_OK}, false)) AS amount_invalid,
         count(*) FILTER (WHERE ({_TS}) IS NULL) AS time_invalid,
         count(*) FILTER (WHERE ({_TS}) IS NOT NULL AND TRY_CAST(substr(txn_time, 1, 2) AS INTEGER) > 23) AS over_23,
         count(*) FILTER (WHERE {_unknown('channel_type')} = '-1') AS channel_unknown,
         count(*) FILTER (WHERE {_unknown('to_acct_type')} = '-1') AS to_type_unknown,
         count(*) FILTER (WHERE {_strip('from_acct')} IS NOT NULL AND {_strip('from_acct')} = {_strip('to_acct')}) AS self_transfer
  FROM raw),
dups AS (SELECT CAST(coalesce(sum(c - 1), 0) AS BIGINT) AS repeated
         FROM (SELECT count(*) AS c FROM raw GROUP BY ALL_COLS))
SELECT 'rows' AS "check", CAST(rows_ AS BIGINT) AS n FROM counts
UNION ALL SELECT 'from_acct_missing', from_missing FROM counts
UNION ALL SELECT 'to_acct_missing', to_missing FROM counts
UNION ALL SELECT 'key_padded', padded FROM counts
UNION ALL SELECT 'amount_invalid', amount_invalid FROM counts
UNION ALL SELECT 'time_invalid', time_invalid FROM counts
UNION ALL SELECT 'hour_over_23', over_23 FROM counts
UNION ALL SELECT 'channel_unknown', channel_unknown FROM counts
UNION ALL SELECT 'to_type_unknown', to_type_unknown FROM counts
UNION ALL SELECT 'self_transfer', self_transfer FROM counts
UNION ALL SELECT 'repeated_row', repeated FROM dups""".replace(
    "GROUP BY ALL_COLS",
    "GROUP BY from_acct, from_acct_type, to_acct, to_acct_type, txn_amt, txn_date, txn_time, "
    "currency_type, channel_type")

ACCOUNT_FEATURES_SQL = "WITH " + FEATURES_CTE + " SELECT * FROM features"
LEGACY_ACCOUNT_FEATURES_SQL = "WITH " + LEGACY_FEATURES_CTE + " SELECT * FROM features"

AMOUNT_STATS_SQL = ("WITH " + FEATURES_CTE + " SELECT acct_id, txn_count, total_amt, avg_amt, "
                    "max_amt, min_amt, std_amt FROM features")
ACTIVITY_SPAN_SQL = ("WITH " + FEATURES_CTE + " SELECT acct_id, first_txn, last_txn, active_days, "
                     "txn_per_day FROM features")
NIGHT_RATIO_SQL = "WITH " + FEATURES_CTE + " SELECT acct_id, night_txn_ratio FROM features"
SELF_TXN_RATIO_SQL = "WITH " + FEATURES_CTE + " SELECT acct_id, self_txn_ratio FROM features"
CHANNEL_DIVERSITY_SQL = "WITH " + FEATURES_CTE + " SELECT acct_id, channel_nunique FROM features"
UNKNOWN_RATIOS_SQL = ("WITH " + FEATURES_CTE + " SELECT acct_id, is_channel_unk, is_toacct_unk "
                      "FROM features")
COUNTERPARTY_DIVERSITY_SQL = "WITH " + LEGS_CTE + """
SELECT acct_id,
       count(DISTINCT CASE WHEN counterparty <> acct_id THEN counterparty END) AS counterparty_count
FROM legs GROUP BY acct_id"""

BUSIEST_ACCOUNTS_SQL = "WITH " + FEATURES_CTE + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY txn_count DESC, acct_id) AS INTEGER) AS rank,
         acct_id, txn_count, total_amt,
         txn_count / sum(txn_count) OVER () AS leg_share
  FROM features) WHERE rank <= 20"""

UNUSUAL_LARGEST_TRANSFER_SQL = "WITH " + FEATURES_CTE + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY max_to_avg DESC, acct_id) AS INTEGER) AS rank,
         acct_id, max_to_avg, max_amt, avg_amt, txn_count, night_txn_ratio
  FROM features) WHERE rank <= 100"""

RESOLVE_ALERT_KEYS_SQL = "WITH " + ALERT_KEYS_CTE + " SELECT acct, n_rows FROM alert_keys"
LABEL_ACCOUNTS_SQL = "WITH " + LABELED_CTE + " SELECT acct_id, alert_flag FROM labeled"
ALERT_CLASS_COUNTS_SQL = ("WITH " + LABELED_CTE + " SELECT alert_flag, count(*) AS n_accounts "
                          "FROM labeled GROUP BY alert_flag")
UNMATCHED_ALERTS_SQL = "WITH " + FEATURES_CTE + "," + ALERT_KEYS_CTE + """
SELECT acct, n_rows FROM alert_keys a
WHERE NOT EXISTS (SELECT 1 FROM features f WHERE f.acct_id = a.acct)"""

UNDERSAMPLE_NORMALS_SQL = ("WITH " + TRAINING_SET_CTE
                           + " SELECT acct_id, alert_flag FROM balanced")
BUILD_TRAINING_SET_SQL = ("WITH " + TRAINING_SET_CTE + f" SELECT {_F_COLS}, alert_flag "
                          "FROM balanced")
SHUFFLE_TRAINING_SET_SQL = "WITH " + TRAINING_SET_CTE + """
SELECT acct_id, alert_flag,
       row_number() OVER (ORDER BY md5('42:shuffle:' || acct_id), acct_id) AS shuffle_pos
FROM balanced"""
TRAINING_SET_CLASS_COUNTS_SQL = ("WITH " + TRAINING_SET_CTE + " SELECT alert_flag, count(*) AS "
                                 "n_accounts FROM balanced GROUP BY alert_flag")

ALERTED_VS_NORMAL_SQL = "WITH " + LABELED_CTE + " SELECT alert_flag, count(*) AS n_accounts, " + \
    ", ".join(f"avg(CAST({c} AS DOUBLE)) AS mean_{c}" for c in _MODEL_FEATURES) + \
    " FROM labeled GROUP BY alert_flag"

FEATURE_MEANS_SQL = "WITH " + FEATURES_CTE + " SELECT count(*) AS n_accounts, " + \
    ", ".join(f"avg(CAST({c} AS DOUBLE)) AS {c}" for c in _MODEL_FEATURES) + " FROM features"

RESOLVE_PREDICT_KEYS_SQL = "WITH " + LIST_CTE + """
SELECT req_id, acct, label,
       EXISTS (SELECT 1 FROM features f WHERE f.acct_id = l.acct) AS has_features
FROM list_rows l"""

COLD_START_ACCOUNTS_SQL = "WITH " + LIST_CTE + """
SELECT acct, n_rows FROM list_keys k
WHERE NOT EXISTS (SELECT 1 FROM features f WHERE f.acct_id = k.acct)"""

LIST_COVERAGE_SQL = "WITH " + LIST_CTE + """
SELECT (SELECT count(*) FROM list_rows) AS list_rows,
       (SELECT count(*) FROM list_rows WHERE acct IS NULL) AS null_keys,
       (SELECT count(*) FROM list_keys) AS distinct_keys,
       (SELECT count(*) FROM list_keys k WHERE EXISTS
          (SELECT 1 FROM features f WHERE f.acct_id = k.acct)) AS matched_keys,
       (SELECT count(*) FROM list_keys k WHERE NOT EXISTS
          (SELECT 1 FROM features f WHERE f.acct_id = k.acct)) AS cold_start_keys"""

UNMATCHED_PREVIEW_SQL = "WITH " + LIST_CTE + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY acct) AS INTEGER) AS rank, acct
  FROM list_keys k WHERE NOT EXISTS (SELECT 1 FROM features f WHERE f.acct_id = k.acct))
WHERE rank <= 5"""

SCORING_FEATURE_ROWS_SQL = "WITH " + LIST_CTE + """,
means AS (SELECT """ + ", ".join(f"avg(CAST({c} AS DOUBLE)) AS {c}" for c in _MODEL_FEATURES) + \
    """ FROM features)
SELECT f.acct_id, """ + ", ".join(f"CAST(f.{c} AS DOUBLE) AS {c}" for c in _MODEL_FEATURES) + \
    """, false AS imputed
FROM features f WHERE f.acct_id IN (SELECT acct FROM list_keys)
UNION ALL
SELECT k.acct, """ + ", ".join(f"m.{c}" for c in _MODEL_FEATURES) + """, true
FROM list_keys k, means m
WHERE NOT EXISTS (SELECT 1 FROM features f WHERE f.acct_id = k.acct)"""

ALIGN_MODEL_FEATURES_SQL = "WITH " + FEATURES_CTE + " SELECT acct_id, " + \
    ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _MODEL_FEATURES) + \
    ", 0.0 AS counterparty_count FROM features"

ALERT_LEAD_TIME_SQL = f"""WITH days AS (
  SELECT {_strip('from_acct')} AS acct, txn_date FROM acct_transaction
  UNION SELECT {_strip('to_acct')}, txn_date FROM acct_transaction),
raised AS (SELECT DISTINCT {_strip('acct')} AS acct, event_date FROM acct_alert),
last_days AS (
  SELECT acct, event_date, (SELECT max(txn_date) FROM days d
    WHERE d.acct = r.acct AND d.txn_date < r.event_date) AS last_txn_date
  FROM raised r WHERE acct IS NOT NULL)
SELECT acct, event_date, last_txn_date, event_date - last_txn_date AS lead_days FROM last_days"""

ALERT_EXPOSURE_SQL = "WITH " + LEGS_CTE + "," + ALERT_KEYS_CTE + """
SELECT acct_id, CAST(acct_id IN (SELECT acct FROM alert_keys) AS INTEGER) AS alert_flag,
       count(DISTINCT counterparty) AS alerted_counterparties,
       count(*) FILTER (WHERE role = 'from') AS sent_count,
       coalesce(sum(amount) FILTER (WHERE role = 'from'), 0) AS sent_amt,
       count(*) FILTER (WHERE role = 'to') AS received_count,
       coalesce(sum(amount) FILTER (WHERE role = 'to'), 0) AS received_amt
FROM legs WHERE counterparty <> acct_id AND counterparty IN (SELECT acct FROM alert_keys)
GROUP BY acct_id"""

ACTIVITY_EPOCH_SECONDS_SQL = "WITH " + FEATURES_CTE + """
SELECT acct_id, CAST(floor(epoch(first_txn)) AS BIGINT) AS first_txn,
       CAST(floor(epoch(last_txn)) AS BIGINT) AS last_txn FROM features"""

POST_ALERT_TRANSFERS_SQL = "WITH " + CLEAN_CTE + f""",
days AS (SELECT {_strip('acct')} AS acct, min(event_date) AS alert_day FROM acct_alert GROUP BY 1),
ends AS (
  SELECT from_acct AS acct_id, to_acct AS counterparty, 'from' AS role, txn_amt, txn_date FROM clean
  UNION ALL SELECT to_acct, from_acct, 'to', txn_amt, txn_date FROM clean)
SELECT acct_id, counterparty, role, txn_amt AS amount, txn_date, alert_day,
       txn_date - alert_day AS days_after
FROM ends JOIN days ON acct_id = acct WHERE txn_date > alert_day"""
