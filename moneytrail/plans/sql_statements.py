"""Plain-SQL statements of what the staging jobs compute, for checking them.

Each constant is a complete DuckDB query over the input tables registered as
views under their own names (``transfers``, ``bank_accounts``,
``pattern_log``, ``typology_notes``). They restate the job definitions in a
second engine; the test suite runs both and compares the results.
"""

from __future__ import annotations

from moneytrail.functions.cleaning import TIME_PATTERN, WHITESPACE

_WS = "'" + WHITESPACE.replace("'", "''") + "'"


def _strip(x: str) -> str:
    return f"trim({x}, {_WS})"


def _bank(x: str) -> str:
    return f"CAST(CAST({x} AS BIGINT) AS VARCHAR)"


def _time(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '{TIME_PATTERN[1:-1]}') THEN try_strptime({x}, '%Y/%m/%d %H:%M') END"


def _key(*parts: str) -> str:
    joined = " || '|' || ".join(f"coalesce(CAST({p} AS VARCHAR), '')" for p in parts)
    return f"CAST(('0x' || substr(md5({joined}), 1, 15)) AS BIGINT)"


def _tid(prefix: str = "") -> str:
    p = prefix
    return _key(
        f"{p}Timestamp",
        _bank(f"{p}From_Bank"),
        _strip(f"{p}Account"),
        _bank(f"{p}To_Bank"),
        _strip(f"{p}Account_4"),
        f"CAST(CAST(CAST({p}Amount_Paid AS VARCHAR) AS DECIMAL(24,6)) AS VARCHAR)",
    )


# Common table expressions: blocks of the log, flat rows, staged patterns,
# survivors, staged ledger, attempts, typologies and the report.
STAGING_CTES = f"""
lines AS (
  SELECT risk_type, line_no, {_strip('line')} AS text FROM pattern_log
  WHERE {_strip('line')} <> ''
), marked AS (
  SELECT *,
    CASE WHEN starts_with(text, 'BEGIN LAUNDERING ATTEMPT') THEN 1
         WHEN starts_with(text, 'END LAUNDERING ATTEMPT') THEN 2 END AS kind
  FROM lines
), blocked AS (
  SELECT *,
    sum(CASE WHEN kind = 1 THEN 1 ELSE 0 END) OVER w_incl AS attack_n,
    last_value(kind IGNORE NULLS) OVER w_prev AS prev_kind,
    last_value(CASE WHEN kind = 1 THEN text END IGNORE NULLS) OVER w_prev AS prev_header
  FROM marked
  WINDOW w_incl AS (PARTITION BY risk_type ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w_prev AS (PARTITION BY risk_type ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), block_lines AS (
  SELECT risk_type, line_no, text, CAST(attack_n AS BIGINT) AS attack_n,
    CASE WHEN strpos(prev_header, '-') = 0 THEN 'Unknown Pattern'
         ELSE {_strip("split_part(substr(prev_header, strpos(prev_header, '-') + 1), ':', 1)")} END AS pattern_name,
    CASE WHEN strpos(prev_header, '-') = 0 THEN 'N/A'
         WHEN strpos(substr(prev_header, strpos(prev_header, '-') + 1), ':') = 0 THEN 'No details provided'
         ELSE {_strip("substr(substr(prev_header, strpos(prev_header, '-') + 1), strpos(substr(prev_header, strpos(prev_header, '-') + 1), ':') + 1)")}
    END AS attack_details,
    string_split(text, ',') AS f
  FROM blocked WHERE kind IS NULL AND prev_kind = 1
), flat AS (
  SELECT risk_type, line_no,
    nullif(f[1], '') AS Timestamp, nullif(f[2], '') AS From_Bank, nullif(f[3], '') AS Account,
    nullif(f[4], '') AS To_Bank, nullif(f[5], '') AS Account_4,
    TRY_CAST(nullif(f[6], '') AS DOUBLE) AS Amount_Received, nullif(f[7], '') AS Receiving_Currency,
    TRY_CAST(nullif(f[8], '') AS DOUBLE) AS Amount_Paid, nullif(f[9], '') AS Payment_Currency,
    nullif(f[10], '') AS Payment_Format, TRY_CAST(nullif(f[11], '') AS BIGINT) AS Is_Laundering,
    attack_n, pattern_name, attack_details
  FROM block_lines
  WHERE len(f) = 11
    AND (f[6] = '' OR TRY_CAST(f[6] AS DOUBLE) IS NOT NULL)
    AND (f[8] = '' OR TRY_CAST(f[8] AS DOUBLE) IS NOT NULL)
    AND (f[11] = '' OR TRY_CAST(f[11] AS BIGINT) IS NOT NULL)
), stg_patterns AS (
  SELECT risk_type, line_no, 'Small' AS dataset_size, {_tid()} AS transaction_id,
    {_time('Timestamp')} AS Timestamp, {_bank('From_Bank')} AS From_Bank, {_strip('Account')} AS Account,
    {_bank('To_Bank')} AS To_Bank, {_strip('Account_4')} AS Account_4,
    Amount_Received, Receiving_Currency, Amount_Paid, Payment_Currency, Payment_Format, Is_Laundering,
    {_key('attack_n', 'risk_type', "'Small'")} AS attack_id, attack_n, pattern_name, attack_details
  FROM flat
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY Timestamp, From_Bank, Account, To_Bank, Account_4, Amount_Paid
    ORDER BY risk_type ASC NULLS LAST, Is_Laundering DESC NULLS LAST, Amount_Received ASC NULLS LAST,
             Receiving_Currency ASC NULLS LAST, Payment_Currency ASC NULLS LAST, Payment_Format ASC NULLS LAST
  ) AS copy_rank
  FROM transfers
), survivors AS (
  SELECT risk_type, 'Small' AS dataset_size, {_tid()} AS transaction_id,
    {_time('Timestamp')} AS Timestamp, {_bank('From_Bank')} AS From_Bank, {_strip('Account')} AS Account,
    {_bank('To_Bank')} AS To_Bank, {_strip('Account_4')} AS Account_4,
    Amount_Received, Receiving_Currency, Amount_Paid, Payment_Currency, Payment_Format, Is_Laundering
  FROM ranked WHERE copy_rank = 1
), stg_trans AS (
  SELECT s.*, p.attack_id FROM survivors s
  LEFT JOIN stg_patterns p ON s.transaction_id = p.transaction_id AND s.risk_type = p.risk_type
), stg_attacks AS (
  SELECT any_value(attack_id) AS attack_id, attack_n, any_value(pattern_name) AS pattern_name,
    any_value(attack_details) AS attack_details, risk_type, any_value(dataset_size) AS dataset_size
  FROM stg_patterns GROUP BY risk_type, attack_n
), ref_attack_patterns AS (
  SELECT n.pattern_name, t.pattern_description
  FROM (SELECT DISTINCT pattern_name FROM stg_attacks) n
  LEFT JOIN typology_notes t ON n.pattern_name = t.pattern_name
), all_transactions AS (
  SELECT s.Timestamp AS transaction_timestamp, s.From_Bank, s.Account, s.To_Bank, s.Account_4,
    s.Amount_Received, s.Receiving_Currency, s.Amount_Paid, s.Payment_Currency, s.Payment_Format,
    s.Is_Laundering, s.transaction_id, s.risk_type, s.dataset_size, a.attack_id, a.pattern_name,
    a.attack_details, r.pattern_description,
    CASE WHEN s.Is_Laundering = 1 THEN 'High Alert' ELSE 'Normal' END AS status
  FROM stg_trans s
  LEFT JOIN stg_attacks a ON s.attack_id = a.attack_id
  LEFT JOIN ref_attack_patterns r ON a.pattern_name = r.pattern_name
), master AS (
  SELECT Entity_Name, Entity_ID, Bank_Name, {_bank('Bank_ID')} AS Bank_ID,
    {_strip('Account_Number')} AS Account_Number, risk_type
  FROM bank_accounts
), out_stats AS (
  SELECT From_Bank AS Bank_ID, Account AS Account_Number, sum(CAST(CAST(Amount_Paid AS VARCHAR) AS DECIMAL(38,6))) AS total_debited,
    count(*) AS sent_count, count(DISTINCT attack_id) AS outgoing_attack_count,
    coalesce(sum(CAST(CAST(Amount_Paid AS VARCHAR) AS DECIMAL(38,6))) FILTER (WHERE Is_Laundering = 1), 0) AS laundering_out_value
  FROM stg_trans GROUP BY 1, 2
), in_stats AS (
  SELECT To_Bank AS Bank_ID, Account_4 AS Account_Number, sum(CAST(CAST(Amount_Received AS VARCHAR) AS DECIMAL(38,6))) AS total_credited,
    count(*) AS received_count, count(DISTINCT attack_id) AS incoming_attack_count,
    coalesce(sum(CAST(CAST(Amount_Received AS VARCHAR) AS DECIMAL(38,6))) FILTER (WHERE Is_Laundering = 1), 0) AS laundering_in_value
  FROM stg_trans GROUP BY 1, 2
), stg_accounts AS (
  SELECT m.Entity_Name, m.Entity_ID, m.Bank_Name, m.Bank_ID, m.Account_Number, m.risk_type,
    CAST(coalesce(i.total_credited, 0) - coalesce(o.total_debited, 0) AS DOUBLE) AS current_balance,
    CAST(coalesce(o.outgoing_attack_count, 0) + coalesce(i.incoming_attack_count, 0) AS BIGINT) AS used_in_attacks,
    CAST(coalesce(o.sent_count, 0) + coalesce(i.received_count, 0) AS BIGINT) AS total_transactions,
    CAST(coalesce(o.laundering_out_value, 0) + coalesce(i.laundering_in_value, 0) AS DOUBLE) AS total_laundering_value
  FROM master m
  LEFT JOIN out_stats o ON m.Bank_ID = o.Bank_ID AND m.Account_Number = o.Account_Number
  LEFT JOIN in_stats i ON m.Bank_ID = i.Bank_ID AND m.Account_Number = i.Account_Number
)
"""


def with_staging(select: str) -> str:
    """A full query: the staging CTEs followed by ``select``."""
    return f"WITH {STAGING_CTES}\n{select}"


FLAT_PATTERN_ROWS = with_staging("SELECT * FROM flat")
STAGED_PATTERN_ROWS = with_staging("SELECT * FROM stg_patterns")
STAGED_LEDGER = with_staging("SELECT * FROM stg_trans")
ATTEMPTS = with_staging("SELECT * FROM stg_attacks")
TYPOLOGIES = with_staging("SELECT * FROM ref_attack_patterns")
REPORT_ROWS = with_staging("SELECT * FROM all_transactions")
STAGED_ACCOUNTS = with_staging("SELECT * FROM stg_accounts")
ORPHAN_TRANSFERS = with_staging(
    """SELECT transaction_id, risk_type, transaction_timestamp, From_Bank, Account, To_Bank, Account_4,
  Amount_Paid, Payment_Currency, Payment_Format
FROM all_transactions WHERE Is_Laundering = 1 AND attack_id IS NULL"""
)
OUTGOING_TOTALS = with_staging(
    """SELECT Bank_ID, Account_Number, CAST(total_debited AS DOUBLE) AS total_debited, sent_count,
  outgoing_attack_count, CAST(laundering_out_value AS DOUBLE) AS laundering_out_value
FROM out_stats"""
)
INCOMING_TOTALS = with_staging(
    """SELECT Bank_ID, Account_Number, CAST(total_credited AS DOUBLE) AS total_credited, received_count,
  incoming_attack_count, CAST(laundering_in_value AS DOUBLE) AS laundering_in_value
FROM in_stats"""
)

# Legs of the staged ledger: payer ('out') and payee ('in') side of every row.
_LEGS = """
legs AS (
  SELECT From_Bank AS bank, Account AS account, 'out' AS role, To_Bank AS cp_bank, Account_4 AS cp_account,
    Amount_Paid AS amount, Payment_Currency AS currency, Timestamp, Is_Laundering, attack_id,
    coalesce(From_Bank = To_Bank AND Account = Account_4, false) AS is_self
  FROM stg_trans
  UNION ALL
  SELECT To_Bank, Account_4, 'in', From_Bank, Account, Amount_Received, Receiving_Currency, Timestamp,
    Is_Laundering, attack_id, coalesce(From_Bank = To_Bank AND Account = Account_4, false)
  FROM stg_trans
), known_legs AS (
  SELECT * FROM legs WHERE bank IS NOT NULL AND account IS NOT NULL
), master_keys AS (
  SELECT DISTINCT Bank_ID AS bank, Account_Number AS account FROM master
  WHERE Bank_ID IS NOT NULL AND Account_Number IS NOT NULL
)
"""


def _extra(text: str) -> str:
    """Staging and leg CTEs, then extra CTEs and a final SELECT given together as ``text``."""
    ctes, select = text.split("\n)\nSELECT", 1)
    return f"WITH {STAGING_CTES}, {_LEGS}, {ctes}\n)\nSELECT{select}"


def with_legs(select: str) -> str:
    return f"WITH {STAGING_CTES}, {_LEGS}\n{select}"


HIGH_ALERT_TOP_AMOUNTS = with_staging(
    """SELECT * FROM (
  SELECT CAST(rank() OVER (ORDER BY Amount_Paid DESC NULLS LAST) AS BIGINT) AS amount_rank,
    transaction_id, attack_id, transaction_timestamp, From_Bank, Account, To_Bank, Account_4,
    Amount_Paid, Payment_Currency, pattern_name
  FROM all_transactions
  WHERE status = 'High Alert' AND transaction_timestamp >= TIMESTAMP '2022-09-01 00:00:00'
    AND transaction_timestamp < TIMESTAMP '2022-10-01 00:00:00'
) WHERE amount_rank <= 1000"""
)
FLAGGED_ACCOUNT_FLOWS = with_staging(
    """SELECT From_Bank, Account, To_Bank, Account_4, Payment_Currency, count(*) AS transfers,
  CAST(sum(CAST(CAST(Amount_Paid AS VARCHAR) AS DECIMAL(38,6))) AS DOUBLE) AS amount_paid
FROM all_transactions WHERE status = 'High Alert'
GROUP BY From_Bank, Account, To_Bank, Account_4, Payment_Currency"""
)
BANK_FLOWS = with_staging(
    """SELECT From_Bank, To_Bank, Payment_Currency, count(*) AS transfers, CAST(sum(CAST(CAST(Amount_Paid AS VARCHAR) AS DECIMAL(38,6))) AS DOUBLE) AS amount_paid,
  count(*) FILTER (WHERE status = 'High Alert') AS flagged_transfers,
  CAST(sum(CAST(CAST(Amount_Paid AS VARCHAR) AS DECIMAL(38,6))) FILTER (WHERE status = 'High Alert') AS DOUBLE) AS flagged_amount_paid
FROM all_transactions GROUP BY From_Bank, To_Bank, Payment_Currency"""
)
TYPOLOGY_TOTALS = with_staging(
    """SELECT CASE WHEN attack_id IS NOT NULL THEN pattern_name ELSE 'ORPHAN' END AS pattern_name, Payment_Currency,
  count(DISTINCT attack_id) AS attacks, count(*) AS transfers,
  count(*) FILTER (WHERE status = 'High Alert') AS flagged_transfers, CAST(sum(CAST(CAST(Amount_Paid AS VARCHAR) AS DECIMAL(38,6))) AS DOUBLE) AS amount_paid
FROM all_transactions WHERE attack_id IS NOT NULL OR status = 'High Alert'
GROUP BY 1, 2"""
)
MONTHLY_TOTALS = with_staging(
    """SELECT strftime(transaction_timestamp, '%Y-%m') AS month, risk_type, count(*) AS transfers,
  count(*) FILTER (WHERE status = 'High Alert') AS alerts,
  count(*) FILTER (WHERE status = 'High Alert' AND attack_id IS NULL) AS orphans,
  count(DISTINCT attack_id) AS attacks, coalesce(CAST(sum(CAST(CAST(Amount_Paid AS VARCHAR) AS DECIMAL(38,6))) AS DOUBLE), 0) AS amount_paid,
  coalesce(CAST(sum(CAST(CAST(Amount_Paid AS VARCHAR) AS DECIMAL(38,6))) FILTER (WHERE status = 'High Alert') AS DOUBLE), 0) AS alert_amount_paid
FROM all_transactions GROUP BY 1, 2"""
)
DAILY_ALERTS = _extra(
    """daily AS (
  SELECT CAST(transaction_timestamp AS DATE) AS day, count(*) AS transfers,
    count(*) FILTER (WHERE status = 'High Alert') AS alerts
  FROM all_transactions WHERE transaction_timestamp IS NOT NULL GROUP BY 1
), days AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM daily
)
SELECT d.day, coalesce(x.transfers, 0) AS transfers, coalesce(x.alerts, 0) AS alerts,
  CAST(sum(coalesce(x.alerts, 0)) OVER (ORDER BY d.day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS alerts_7d
FROM days d LEFT JOIN daily x USING (day)"""
)
LEDGER_ACCOUNT_LIST = with_legs(
    """SELECT l.bank, l.account, count(*) FILTER (WHERE role = 'out') AS as_payer,
  count(*) FILTER (WHERE role = 'in') AS as_payee, bool_or(m.bank IS NOT NULL) AS in_master
FROM known_legs l LEFT JOIN master_keys m ON l.bank = m.bank AND l.account = m.account
GROUP BY l.bank, l.account"""
)
UNKNOWN_ACCOUNT_VOLUME = with_legs(
    """SELECT bank, account, count(*) FILTER (WHERE role = 'out') AS sent, count(*) FILTER (WHERE role = 'in') AS received,
  coalesce(CAST(sum(CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,6))) FILTER (WHERE role = 'out') AS DOUBLE), 0) AS amount_out,
  coalesce(CAST(sum(CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,6))) FILTER (WHERE role = 'in') AS DOUBLE), 0) AS amount_in,
  count(*) FILTER (WHERE Is_Laundering = 1 AND (role = 'out' OR NOT is_self)) AS flagged
FROM known_legs l WHERE NOT EXISTS (SELECT 1 FROM master_keys m WHERE m.bank = l.bank AND m.account = l.account)
GROUP BY bank, account"""
)
DORMANT_ACCOUNTS = with_legs(
    """SELECT Bank_ID AS bank, Account_Number AS account, count(DISTINCT risk_type) AS groups, min(Entity_ID) AS entity_id
FROM master m WHERE Bank_ID IS NOT NULL AND Account_Number IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM known_legs l WHERE l.bank = m.Bank_ID AND l.account = m.Account_Number)
GROUP BY 1, 2"""
)
SELF_TRANSFER_TOTALS = with_staging(
    """SELECT From_Bank AS bank, Account AS account, count(*) AS transfers,
  count(*) FILTER (WHERE Is_Laundering = 1) AS flagged, CAST(sum(CAST(CAST(Amount_Paid AS VARCHAR) AS DECIMAL(38,6))) AS DOUBLE) AS amount_paid,
  coalesce(list_sort(list_distinct(list(Payment_Format) FILTER (WHERE Payment_Format IS NOT NULL))), []) AS formats
FROM stg_trans WHERE From_Bank IS NOT NULL AND Account IS NOT NULL AND From_Bank = To_Bank AND Account = Account_4
GROUP BY 1, 2"""
)
CURRENCY_BALANCES = with_legs(
    """SELECT bank, account, currency, coalesce(CAST(sum(CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,6))) FILTER (WHERE role = 'out') AS DOUBLE), 0) AS debited,
  coalesce(CAST(sum(CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,6))) FILTER (WHERE role = 'in') AS DOUBLE), 0) AS credited,
  coalesce(CAST(sum(CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,6))) FILTER (WHERE role = 'in') AS DOUBLE), 0) - coalesce(CAST(sum(CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,6))) FILTER (WHERE role = 'out') AS DOUBLE), 0) AS net,
  count(*) AS legs
FROM legs GROUP BY bank, account, currency"""
)
ATTEMPT_EXPOSURE = with_legs(
    """SELECT bank, account, count(DISTINCT attack_id) AS attempts,
  coalesce(CAST(sum(CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,6))) FILTER (WHERE Is_Laundering = 1 AND role = 'out') AS DOUBLE), 0) AS flagged_value_out,
  coalesce(CAST(sum(CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,6))) FILTER (WHERE Is_Laundering = 1 AND role = 'in') AS DOUBLE), 0) AS flagged_value_in
FROM known_legs GROUP BY bank, account HAVING count(attack_id) > 0"""
)
ACTIVITY_SPANS = with_legs(
    """SELECT bank, account, min(Timestamp) AS first_time, max(Timestamp) AS last_time,
  count(DISTINCT CAST(Timestamp AS DATE)) AS active_days,
  count(DISTINCT CASE WHEN cp_bank IS NOT NULL AND cp_account IS NOT NULL
    AND NOT (cp_bank = bank AND cp_account = account) THEN cp_bank || '|' || cp_account END) AS counterparties
FROM known_legs GROUP BY bank, account"""
)
HUB_ACCOUNTS = _extra(
    """act AS (
  SELECT bank, account, count(*) AS legs, count(*) FILTER (WHERE Is_Laundering = 1) AS flagged_legs,
    count(DISTINCT CASE WHEN cp_bank IS NOT NULL AND cp_account IS NOT NULL
      AND NOT (cp_bank = bank AND cp_account = account) THEN cp_bank || '|' || cp_account END) AS counterparties
  FROM known_legs GROUP BY bank, account
)
SELECT * FROM (
  SELECT CAST(rank() OVER (ORDER BY counterparties DESC) AS BIGINT) AS hub_rank, a.bank, a.account, counterparties, legs,
    flagged_legs, m.bank IS NOT NULL AS in_master
  FROM act a LEFT JOIN master_keys m ON a.bank = m.bank AND a.account = m.account
) WHERE hub_rank <= 100"""
)
BANK_EXPOSURE = _extra(
    """sides AS (
  SELECT From_Bank AS bank, true AS out, Amount_Paid AS amount, Is_Laundering FROM stg_trans
  UNION ALL SELECT To_Bank, false, Amount_Received, Is_Laundering FROM stg_trans
)
SELECT bank, count(*) FILTER (WHERE out) AS sent, count(*) FILTER (WHERE NOT out) AS received,
  count(*) FILTER (WHERE out AND Is_Laundering = 1) AS flagged_sent,
  count(*) FILTER (WHERE NOT out AND Is_Laundering = 1) AS flagged_received,
  coalesce(CAST(sum(CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,6))) FILTER (WHERE out AND Is_Laundering = 1) AS DOUBLE), 0) AS flagged_value_out,
  coalesce(CAST(sum(CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,6))) FILTER (WHERE NOT out AND Is_Laundering = 1) AS DOUBLE), 0) AS flagged_value_in,
  (count(*) FILTER (WHERE Is_Laundering = 1)) / count(*) AS flagged_share
FROM sides WHERE bank IS NOT NULL GROUP BY bank"""
)
FORMAT_TOTALS = with_staging(
    """SELECT risk_type, Payment_Format, count(*) AS transfers, count(*) FILTER (WHERE Is_Laundering = 1) AS flagged,
  (count(*) FILTER (WHERE Is_Laundering = 1)) / count(*) AS flagged_rate, coalesce(CAST(sum(CAST(CAST(Amount_Paid AS VARCHAR) AS DECIMAL(38,6))) AS DOUBLE), 0) AS amount_paid,
  coalesce(CAST(sum(CAST(CAST(Amount_Paid AS VARCHAR) AS DECIMAL(38,6))) FILTER (WHERE Is_Laundering = 1) AS DOUBLE), 0) AS flagged_amount_paid
FROM stg_trans GROUP BY 1, 2"""
)
REPEATED_PAIRS = with_staging(
    """SELECT From_Bank AS from_bank, Account AS from_account, To_Bank AS to_bank, Account_4 AS to_account,
  count(*) AS transfers, count(*) FILTER (WHERE Is_Laundering = 1) AS flagged, CAST(sum(CAST(CAST(Amount_Paid AS VARCHAR) AS DECIMAL(38,6))) AS DOUBLE) AS amount_paid,
  min(Timestamp) AS first_time, max(Timestamp) AS last_time
FROM stg_trans WHERE From_Bank IS NOT NULL AND Account IS NOT NULL AND To_Bank IS NOT NULL AND Account_4 IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2"""
)
CONVERSION_RATES = with_staging(
    """SELECT Payment_Currency, Receiving_Currency, count(*) AS transfers, CAST(sum(CAST(CAST(Amount_Paid AS VARCHAR) AS DECIMAL(38,6))) AS DOUBLE) AS paid,
  CAST(sum(CAST(CAST(Amount_Received AS VARCHAR) AS DECIMAL(38,6))) AS DOUBLE) AS received, count(*) FILTER (WHERE Is_Laundering = 1) AS flagged,
  median(CASE WHEN Amount_Received IS NOT NULL AND Amount_Paid > 0 THEN Amount_Received / Amount_Paid END) AS median_rate
FROM stg_trans WHERE Payment_Currency IS NOT NULL AND Receiving_Currency IS NOT NULL
  AND Payment_Currency <> Receiving_Currency
GROUP BY 1, 2"""
)
UNFLAGGED_ATTEMPT_ROWS = with_staging(
    """SELECT transaction_id, attack_id, risk_type, Timestamp, From_Bank, Account, To_Bank, Account_4, Amount_Paid, Is_Laundering
FROM stg_trans WHERE attack_id IS NOT NULL AND Is_Laundering IS DISTINCT FROM 1"""
)
DUPLICATE_KEYS = with_staging(
    """SELECT Timestamp, From_Bank, Account, To_Bank, Account_4, Amount_Paid, count(*) AS copies,
  count(DISTINCT risk_type) AS groups,
  count(DISTINCT coalesce(CAST(Is_Laundering AS VARCHAR), 'null')) > 1 AS flag_conflict,
  max(risk_type) FILTER (WHERE copy_rank = 1) AS survivor_risk_type,
  max(Is_Laundering) FILTER (WHERE copy_rank = 1) AS survivor_flag
FROM ranked GROUP BY Timestamp, From_Bank, Account, To_Bank, Account_4, Amount_Paid HAVING count(*) >= 2"""
)
CROSS_GROUP_KEYS = _extra(
    f"""keyed AS (
  SELECT Timestamp, count(*) FILTER (WHERE risk_type = 'HI') AS hi, count(*) FILTER (WHERE risk_type = 'LI') AS li,
    count(*) FILTER (WHERE risk_type = 'HI' AND Is_Laundering = 1) AS hf,
    count(*) FILTER (WHERE risk_type = 'LI' AND Is_Laundering = 1) AS lf
  FROM transfers GROUP BY Timestamp, From_Bank, Account, To_Bank, Account_4, Amount_Paid
)
SELECT strftime({_time('Timestamp')}, '%Y-%m') AS month, count(*) AS keys,
  count(*) FILTER (WHERE hf > 0 AND lf = 0) AS flagged_in_hi_only,
  count(*) FILTER (WHERE hf = 0 AND lf > 0) AS flagged_in_li_only,
  count(*) FILTER (WHERE hf > 0 AND lf > 0) AS flagged_in_both
FROM keyed WHERE hi > 0 AND li > 0 GROUP BY 1"""
)
SHARED_TRANSACTION_IDS = with_staging(
    f"""SELECT {_tid()} AS transaction_id, count(*) AS survivors, count(DISTINCT risk_type) AS groups,
  count(DISTINCT coalesce(From_Bank, '<null>') || '/' || coalesce(To_Bank, '<null>')) AS raw_bank_spellings
FROM ranked WHERE copy_rank = 1 GROUP BY 1 HAVING count(*) >= 2"""
)
ATTEMPT_TOTALS = _extra(
    """arows AS (
  SELECT s.*, a.attack_n, a.pattern_name FROM stg_trans s JOIN stg_attacks a ON s.attack_id = a.attack_id
), accts AS (
  SELECT attack_id, count(DISTINCT k) AS accounts FROM (
    SELECT attack_id, From_Bank || '|' || Account AS k FROM arows UNION ALL SELECT attack_id, To_Bank || '|' || Account_4 FROM arows
  ) WHERE k IS NOT NULL GROUP BY 1
)
SELECT r.attack_id, risk_type, attack_n, pattern_name, count(*) AS transfers, coalesce(any_value(c.accounts), 0) AS accounts,
  CAST(sum(CAST(CAST(Amount_Paid AS VARCHAR) AS DECIMAL(38,6))) AS DOUBLE) AS amount_paid, min(Timestamp) AS first_time, max(Timestamp) AS last_time,
  CAST(date_diff('minute', min(Timestamp), max(Timestamp)) AS BIGINT) AS duration_minutes
FROM arows r LEFT JOIN accts c ON r.attack_id = c.attack_id GROUP BY r.attack_id, risk_type, attack_n, pattern_name"""
)
ATTEMPT_ACCOUNT_ROLES = _extra(
    """arows AS (
  SELECT s.*, a.attack_n FROM stg_trans s JOIN stg_attacks a ON s.attack_id = a.attack_id
), l AS (
  SELECT attack_id, risk_type, attack_n, From_Bank AS bank, Account AS account, 1 AS s, 0 AS r FROM arows
  UNION ALL SELECT attack_id, risk_type, attack_n, To_Bank, Account_4, 0, 1 FROM arows
)
SELECT attack_id, risk_type, attack_n, bank, account, sum(s) AS sent, sum(r) AS received,
  CASE WHEN sum(r) = 0 THEN 'source' WHEN sum(s) = 0 THEN 'sink' ELSE 'intermediary' END AS role
FROM l WHERE bank IS NOT NULL AND account IS NOT NULL GROUP BY 1, 2, 3, 4, 5"""
)
REPEATED_LISTINGS = with_staging(
    """SELECT risk_type, transaction_id, count(*) AS listings, count(DISTINCT attack_n) AS attempts,
  list_sort(list_distinct(list(attack_n))) AS attack_ns
FROM stg_patterns GROUP BY 1, 2 HAVING count(*) >= 2"""
)
UNMATCHED_LOG_ROWS = with_staging(
    """SELECT risk_type, line_no, attack_n, pattern_name, transaction_id, Timestamp, From_Bank, Account, To_Bank,
  Account_4, Amount_Paid
FROM stg_patterns p WHERE NOT EXISTS (
  SELECT 1 FROM survivors s WHERE s.transaction_id = p.transaction_id AND s.risk_type = p.risk_type)"""
)
FLAGGED_TWO_HOP_PAIRS = with_staging(
    """SELECT a.To_Bank AS via_bank, a.Account_4 AS via_account, a.transaction_id AS first_id, a.Timestamp AS first_time,
  a.Amount_Paid AS first_amount, b.transaction_id AS second_id, b.Timestamp AS second_time, b.Amount_Paid AS second_amount
FROM stg_trans a JOIN stg_trans b ON a.To_Bank = b.From_Bank AND a.Account_4 = b.Account
WHERE a.Is_Laundering = 1 AND b.Is_Laundering = 1 AND a.Timestamp < b.Timestamp"""
)

# Brute-force statements of the shape and graph queries: direct self-joins and
# recursive paths, feasible on small tables only.
_SHAPE_ROWS = """
shape_rows AS (
  SELECT *, From_Bank || '|' || Account AS src, To_Bank || '|' || Account_4 AS dst,
    row_number() OVER () AS rid
  FROM stg_trans
  WHERE Timestamp IS NOT NULL AND From_Bank IS NOT NULL AND Account IS NOT NULL
    AND To_Bank IS NOT NULL AND Account_4 IS NOT NULL AND NOT (From_Bank = To_Bank AND Account = Account_4)
)
"""


def _shape(text: str) -> str:
    ctes, select = text.split("\n)\nSELECT", 1)
    return f"WITH {STAGING_CTES}, {_SHAPE_ROWS}, {ctes}\n)\nSELECT{select}"


def _fan(me_bank: str, me_acct: str, cp_bank: str, cp_acct: str, out_col: str) -> str:
    return _shape(
        f"""n AS (
  SELECT r.{me_bank} AS bank, r.{me_acct} AS account, r.Timestamp AS t,
    count(DISTINCT q.{cp_bank} || '|' || q.{cp_acct}) AS n
  FROM shape_rows r JOIN shape_rows q ON q.{me_bank} = r.{me_bank} AND q.{me_acct} = r.{me_acct}
    AND q.Timestamp > r.Timestamp - INTERVAL 24 HOUR AND q.Timestamp <= r.Timestamp
  GROUP BY 1, 2, 3
), peak AS (
  SELECT bank, account, max(n) AS mx FROM n GROUP BY 1, 2
), flagged AS (
  SELECT {me_bank} AS bank, {me_acct} AS account, count(*) FILTER (WHERE Is_Laundering = 1) AS flagged_rows
  FROM shape_rows GROUP BY 1, 2
)
SELECT p.bank, p.account, p.mx AS {out_col}, min(n.t) AS first_reached, any_value(f.flagged_rows) AS flagged_rows
FROM peak p JOIN n ON n.bank = p.bank AND n.account = p.account AND n.n = p.mx
JOIN flagged f ON f.bank = p.bank AND f.account = p.account
WHERE p.mx >= 5 GROUP BY p.bank, p.account, p.mx"""
    )


FAN_OUT_PEAKS = _fan("From_Bank", "Account", "To_Bank", "Account_4", "max_distinct_payees")
FAN_IN_PEAKS = _fan("To_Bank", "Account_4", "From_Bank", "Account", "max_distinct_payers")

PASS_THROUGH_CREDITS = _shape(
    """pass_rows AS (
  SELECT * FROM stg_trans WHERE Timestamp IS NOT NULL
    AND NOT (From_Bank IS NOT DISTINCT FROM To_Bank AND Account IS NOT DISTINCT FROM Account_4)
), credits AS (
  SELECT To_Bank AS bank, Account_4 AS account, Receiving_Currency AS cur, Timestamp AS t, Amount_Received AS amt
  FROM pass_rows WHERE Amount_Received > 0 AND To_Bank IS NOT NULL AND Account_4 IS NOT NULL
), judged AS (
  SELECT c.bank, c.account,
    coalesce((SELECT sum(CAST(CAST(o.Amount_Paid AS VARCHAR) AS DECIMAL(38,6))) FROM pass_rows o
      WHERE o.From_Bank = c.bank AND o.Account = c.account AND o.Payment_Currency = c.cur
        AND o.Timestamp > c.t AND o.Timestamp <= c.t + INTERVAL 24 HOUR), 0)
      >= CAST(0.9 AS DECIMAL(38,6)) * CAST(CAST(c.amt AS VARCHAR) AS DECIMAL(38,6)) AS passes
  FROM credits c
)
SELECT bank, account, count(*) AS credits, count(*) FILTER (WHERE passes) AS passed,
  (count(*) FILTER (WHERE passes)) / count(*) AS pass_ratio
FROM judged GROUP BY 1, 2 HAVING count(*) FILTER (WHERE passes) >= 3"""
)


def _paths(forward: bool) -> str:
    src, dst = ("src", "dst") if forward else ("dst", "src")
    cmp_ = ">" if forward else "<"
    best = "min" if forward else "max"
    names = ("seed", "first_arrival") if forward else ("target", "last_departure")
    return f"""WITH RECURSIVE {STAGING_CTES}, e AS (
  SELECT DISTINCT From_Bank || '|' || Account AS src, To_Bank || '|' || Account_4 AS dst, transaction_timestamp AS t
  FROM all_transactions
  WHERE status = 'High Alert' AND transaction_timestamp IS NOT NULL AND From_Bank IS NOT NULL AND Account IS NOT NULL
    AND To_Bank IS NOT NULL AND Account_4 IS NOT NULL
), paths(seed, node, t, hops) AS (
  SELECT {src}, {dst}, t, 1 FROM e
  UNION
  SELECT p.seed, e.{dst}, e.t, p.hops + 1 FROM paths p JOIN e ON e.{src} = p.node AND e.t {cmp_} p.t WHERE p.hops < 4
)
SELECT split_part(seed, '|', 1) AS {names[0]}_bank, substr(seed, strpos(seed, '|') + 1) AS {names[0]}_account,
  split_part(node, '|', 1) AS bank, substr(node, strpos(node, '|') + 1) AS account,
  CAST(min(hops) AS INTEGER) AS hops, {best}(t) AS {names[1]}
FROM paths GROUP BY seed, node"""


FLAGGED_REACH_FORWARD = _paths(True)
FLAGGED_REACH_BACKWARD = _paths(False)

CYCLES_BRUTE_FORCE = _shape(
    """r AS (
  SELECT From_Bank || '|' || Account AS src, To_Bank || '|' || Account_4 AS dst, Timestamp AS t,
    Is_Laundering AS f, transaction_id AS id
  FROM survivors
  WHERE Timestamp IS NOT NULL AND From_Bank IS NOT NULL AND Account IS NOT NULL
    AND To_Bank IS NOT NULL AND Account_4 IS NOT NULL AND NOT (From_Bank = To_Bank AND Account = Account_4)
)
SELECT [a.src, b.src] AS accounts, 2 AS hops, a.t AS start_time, b.t AS end_time,
  CAST(coalesce(a.f = 1, false) AS INT) + CAST(coalesce(b.f = 1, false) AS INT) AS flagged_hops, [a.id, b.id] AS ids
FROM r a JOIN r b ON a.dst = b.src AND b.dst = a.src
WHERE a.t < b.t AND b.t <= a.t + INTERVAL 72 HOUR
UNION ALL
SELECT [a.src, b.src, c.src], 3, a.t, c.t,
  CAST(coalesce(a.f = 1, false) AS INT) + CAST(coalesce(b.f = 1, false) AS INT) + CAST(coalesce(c.f = 1, false) AS INT),
  [a.id, b.id, c.id]
FROM r a JOIN r b ON a.dst = b.src JOIN r c ON b.dst = c.src AND c.dst = a.src
WHERE a.t < b.t AND b.t < c.t AND c.t <= a.t + INTERVAL 72 HOUR AND a.src <> b.dst
UNION ALL
SELECT [a.src, b.src, c.src, d.src], 4, a.t, d.t,
  CAST(coalesce(a.f = 1, false) AS INT) + CAST(coalesce(b.f = 1, false) AS INT) + CAST(coalesce(c.f = 1, false) AS INT)
    + CAST(coalesce(d.f = 1, false) AS INT),
  [a.id, b.id, c.id, d.id]
FROM r a JOIN r b ON a.dst = b.src JOIN r c ON b.dst = c.src JOIN r d ON c.dst = d.src AND d.dst = a.src
WHERE a.t < b.t AND b.t < c.t AND c.t < d.t AND d.t <= a.t + INTERVAL 72 HOUR
  AND a.src <> c.src AND b.src <> d.src"""
)

SCATTER_GATHER_BRUTE_FORCE = f"""WITH {STAGING_CTES}, legs AS (
  SELECT From_Bank || '|' || Account AS src, To_Bank || '|' || Account_4 AS dst, Timestamp AS t,
    Is_Laundering = 1 AS flag, row_number() OVER () AS rid
  FROM stg_trans
  WHERE Timestamp IS NOT NULL AND From_Bank IS NOT NULL AND Account IS NOT NULL AND To_Bank IS NOT NULL
    AND Account_4 IS NOT NULL
), links AS (
  SELECT a.src AS s, b.dst AS d, a.dst AS m, a.rid AS r1, a.flag AS f1, b.rid AS r2, b.flag AS f2
  FROM legs a JOIN legs b ON a.dst = b.src
  WHERE a.t < b.t AND b.t <= a.t + INTERVAL 72 HOUR AND a.src <> b.dst AND a.dst <> a.src AND a.dst <> b.dst
), pairs AS (
  SELECT s, d, count(DISTINCT m) AS intermediaries FROM links GROUP BY 1, 2 HAVING count(DISTINCT m) >= 3
), used AS (
  SELECT l.s, l.d, l.r1 AS rid, l.f1 AS flag FROM links l JOIN pairs USING (s, d)
  UNION SELECT l.s, l.d, l.r2, l.f2 FROM links l JOIN pairs USING (s, d)
)
SELECT split_part(p.s, '|', 1) AS source_bank, substr(p.s, strpos(p.s, '|') + 1) AS source_account,
  split_part(p.d, '|', 1) AS sink_bank, substr(p.d, strpos(p.d, '|') + 1) AS sink_account,
  p.intermediaries, (SELECT count(*) FROM used u WHERE u.s = p.s AND u.d = p.d AND u.flag) AS flagged_legs
FROM pairs p"""

FLAGGED_RINGS = f"""WITH RECURSIVE {STAGING_CTES}, e AS (
  SELECT From_Bank || '|' || Account AS u, To_Bank || '|' || Account_4 AS v FROM stg_trans
  WHERE Is_Laundering = 1 AND From_Bank IS NOT NULL AND Account IS NOT NULL AND To_Bank IS NOT NULL
    AND Account_4 IS NOT NULL
), und AS (
  SELECT u, v FROM e UNION SELECT v, u FROM e
), reach(node, other) AS (
  SELECT u, u FROM und UNION SELECT u, v FROM und
  UNION
  SELECT r.node, und.v FROM reach r JOIN und ON und.u = r.other
), comp AS (
  SELECT node, min(other) AS component FROM reach GROUP BY node
), sizes AS (
  SELECT component, count(*) AS component_accounts FROM comp GROUP BY 1
), rows_in AS (
  SELECT c.component, count(*) AS component_transfers FROM e JOIN comp c ON c.node = e.u GROUP BY 1
)
SELECT split_part(c.node, '|', 1) AS bank, substr(c.node, strpos(c.node, '|') + 1) AS account, c.component,
  s.component_accounts, coalesce(r.component_transfers, 0) AS component_transfers
FROM comp c JOIN sizes s USING (component) LEFT JOIN rows_in r USING (component)"""

BLOCK_AUDIT = with_staging(
    """SELECT b.risk_type, CAST(b.attack_n AS BIGINT) AS attack_n, b.line_no AS first_line_no, b.text AS header,
  CASE WHEN strpos(b.text, '-') = 0 THEN 'Unknown Pattern'
       ELSE trim(split_part(substr(b.text, strpos(b.text, '-') + 1), ':', 1)) END AS pattern_name,
  (SELECT count(*) FROM block_lines d WHERE d.risk_type = b.risk_type AND d.attack_n = b.attack_n) AS data_lines,
  (SELECT count(*) FROM flat f WHERE f.risk_type = b.risk_type AND f.attack_n = b.attack_n) AS valid_rows,
  (SELECT count(*) FROM block_lines d WHERE d.risk_type = b.risk_type AND d.attack_n = b.attack_n)
    - (SELECT count(*) FROM flat f WHERE f.risk_type = b.risk_type AND f.attack_n = b.attack_n) AS quarantined,
  EXISTS (SELECT 1 FROM blocked x WHERE x.risk_type = b.risk_type AND x.attack_n = b.attack_n AND x.kind = 2
    AND x.prev_kind = 1) AS has_end
FROM blocked b WHERE b.kind = 1"""
)

ENTITY_TOTALS = with_staging(
    """SELECT Entity_ID, (SELECT min(Entity_Name) FROM stg_accounts x WHERE x.Entity_ID = d.Entity_ID) AS entity_name,
  count(*) AS accounts, CAST(sum(CAST(CAST(current_balance AS VARCHAR) AS DECIMAL(38,6))) AS DOUBLE) AS balance, CAST(sum(CAST(CAST(total_laundering_value AS VARCHAR) AS DECIMAL(38,6))) AS DOUBLE) AS laundering_value,
  sum(total_transactions) AS transactions
FROM (SELECT DISTINCT ON (Entity_ID, Bank_ID, Account_Number) * FROM stg_accounts WHERE Entity_ID IS NOT NULL) d
GROUP BY Entity_ID"""
)
TOP_LAUNDERING_MASTER_ACCOUNTS = with_staging(
    """SELECT * FROM (
  SELECT risk_type, CAST(rank() OVER (PARTITION BY risk_type ORDER BY total_laundering_value DESC) AS BIGINT) AS value_rank,
    Bank_ID, Account_Number, Entity_ID, Entity_Name, total_laundering_value, used_in_attacks, total_transactions
  FROM (SELECT DISTINCT * FROM stg_accounts) WHERE total_laundering_value > 0
) WHERE value_rank <= 100"""
)
DEFECTIVE_LEDGER_ROWS = f"""SELECT * FROM (
  SELECT risk_type, Timestamp, From_Bank, Account, To_Bank, Account_4, Amount_Received, Amount_Paid, Is_Laundering,
    list_filter([
      CASE WHEN ({_time('Timestamp')}) IS NULL THEN 'bad_time' END,
      CASE WHEN From_Bank IS NULL OR TRY_CAST(From_Bank AS BIGINT) IS NULL OR To_Bank IS NULL
        OR TRY_CAST(To_Bank AS BIGINT) IS NULL THEN 'bad_bank' END,
      CASE WHEN Account IS NULL OR {_strip('Account')} = '' OR Account_4 IS NULL OR {_strip('Account_4')} = ''
        THEN 'no_account' END,
      CASE WHEN Amount_Received IS NULL OR Amount_Paid IS NULL THEN 'no_amount' END,
      CASE WHEN Amount_Received < 0 OR Amount_Paid < 0 THEN 'negative_amount' END,
      CASE WHEN Is_Laundering IS NULL THEN 'no_flag' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM transfers
) WHERE len(reasons) > 0"""

MASTER_DEFECTS = with_staging(
    f"""SELECT 'null_bank' AS check_name, count(*) FILTER (WHERE Bank_ID IS NULL) AS violations FROM master
UNION ALL SELECT 'null_account', count(*) FILTER (WHERE Account_Number IS NULL) FROM master
UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM bank_accounts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_accounts))
UNION ALL SELECT 'padded_account', count(*) FILTER (WHERE Account_Number <> {_strip('Account_Number')}) FROM bank_accounts
UNION ALL SELECT 'in_both_groups', count(*) FROM (
  SELECT Bank_ID, Account_Number FROM master WHERE Bank_ID IS NOT NULL AND Account_Number IS NOT NULL
  GROUP BY 1, 2 HAVING count(*) FILTER (WHERE risk_type = 'HI') > 0 AND count(*) FILTER (WHERE risk_type = 'LI') > 0)
UNION ALL SELECT 'owner_conflict', count(*) FROM (
  SELECT Bank_ID, Account_Number FROM master WHERE Bank_ID IS NOT NULL AND Account_Number IS NOT NULL
  GROUP BY 1, 2 HAVING count(DISTINCT Entity_ID) >= 2)"""
).replace("SELECT 'null_bank'", "SELECT * , violations = 0 AS passed FROM (SELECT 'null_bank'", 1) + ")"

DECLARED_CHECK_RESULTS = with_staging(
    """SELECT *, violations = 0 AS passed FROM (
  SELECT 'stg_patterns' AS table_name, 'transaction_id' AS column_name, 'not_null' AS check_name,
    count(*) FILTER (WHERE transaction_id IS NULL) AS violations FROM stg_patterns
  UNION ALL SELECT 'stg_patterns', 'Amount_Received', 'non_negative', count(*) FILTER (WHERE Amount_Received < 0) FROM stg_patterns
  UNION ALL SELECT 'stg_patterns', 'Amount_Paid', 'non_negative', count(*) FILTER (WHERE Amount_Paid < 0) FROM stg_patterns
  UNION ALL SELECT 'stg_trans', 'transaction_id', 'not_null', count(*) FILTER (WHERE transaction_id IS NULL) FROM stg_trans
  UNION ALL SELECT 'stg_trans', 'Is_Laundering', 'not_null', count(*) FILTER (WHERE Is_Laundering IS NULL) FROM stg_trans
  UNION ALL SELECT 'stg_trans', 'Amount_Received', 'non_negative', count(*) FILTER (WHERE Amount_Received < 0) FROM stg_trans
  UNION ALL SELECT 'stg_trans', 'Amount_Paid', 'non_negative', count(*) FILTER (WHERE Amount_Paid < 0) FROM stg_trans
  UNION ALL SELECT 'stg_attacks', 'attack_id', 'not_null', count(*) FILTER (WHERE attack_id IS NULL) FROM stg_attacks
  UNION ALL SELECT 'stg_attacks', 'pattern_name', 'not_null', count(*) FILTER (WHERE pattern_name IS NULL) FROM stg_attacks
  UNION ALL SELECT 'stg_attacks', 'attack_id', 'unique', count(attack_id) - count(DISTINCT attack_id) FROM stg_attacks
  UNION ALL SELECT 'ref_attack_patterns', 'pattern_name', 'not_null', count(*) FILTER (WHERE pattern_name IS NULL) FROM ref_attack_patterns
  UNION ALL SELECT 'ref_attack_patterns', 'pattern_name', 'unique', count(pattern_name) - count(DISTINCT pattern_name) FROM ref_attack_patterns
  UNION ALL SELECT 'stg_accounts', 'Account_Number', 'not_null', count(*) FILTER (WHERE Account_Number IS NULL) FROM stg_accounts
  UNION ALL SELECT 'stg_accounts', 'used_in_attacks', 'non_negative', count(*) FILTER (WHERE used_in_attacks < 0) FROM stg_accounts
  UNION ALL SELECT 'stg_accounts', 'total_transactions', 'non_negative', count(*) FILTER (WHERE total_transactions < 0) FROM stg_accounts
)"""
)

GROUP_ACCOUNTS = _extra(
    """per_group AS (
  SELECT bank, account, risk_type,
    CAST(coalesce(sum(CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,6))) FILTER (WHERE role = 'in'), 0)
      - coalesce(sum(CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,6))) FILTER (WHERE role = 'out'), 0) AS DOUBLE) AS current_balance,
    count(DISTINCT role || '/' || CAST(attack_id AS VARCHAR)) AS used_in_attacks,
    count(*) AS total_transactions,
    CAST(coalesce(sum(CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,6))) FILTER (WHERE Is_Laundering = 1), 0) AS DOUBLE)
      AS total_laundering_value
  FROM (
    SELECT From_Bank AS bank, Account AS account, risk_type, 'out' AS role, Amount_Paid AS amount, attack_id, Is_Laundering
    FROM stg_trans
    UNION ALL
    SELECT To_Bank, Account_4, risk_type, 'in', Amount_Received, attack_id, Is_Laundering FROM stg_trans
  ) WHERE bank IS NOT NULL AND account IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT m.Entity_Name, m.Entity_ID, m.Bank_Name, m.Bank_ID, m.Account_Number, m.risk_type,
  coalesce(g.current_balance, 0) AS current_balance, coalesce(g.used_in_attacks, 0) AS used_in_attacks,
  coalesce(g.total_transactions, 0) AS total_transactions, coalesce(g.total_laundering_value, 0) AS total_laundering_value
FROM (SELECT DISTINCT * FROM master) m
LEFT JOIN per_group g ON g.bank = m.Bank_ID AND g.account = m.Account_Number AND g.risk_type = m.risk_type"""
)

ATTEMPT_DURATIONS = _extra(
    """arows AS (
  SELECT s.*, a.attack_n, a.pattern_name FROM stg_trans s JOIN stg_attacks a ON s.attack_id = a.attack_id
), summary AS (
  SELECT attack_id, risk_type, attack_n, pattern_name, count(*) AS transfers,
    CAST(sum(CAST(CAST(Amount_Paid AS VARCHAR) AS DECIMAL(38,6))) AS DOUBLE) AS amount_paid,
    CAST(date_diff('minute', min(Timestamp), max(Timestamp)) AS BIGINT) AS duration_minutes
  FROM arows GROUP BY 1, 2, 3, 4
)
SELECT risk_type, pattern_name, count(*) AS attacks, min(transfers) AS min_transfers, max(transfers) AS max_transfers,
  avg(transfers) AS mean_transfers, min(duration_minutes) AS min_minutes, max(duration_minutes) AS max_minutes,
  avg(duration_minutes) AS mean_minutes,
  CAST(sum(CAST(CAST(amount_paid AS VARCHAR) AS DECIMAL(38,6))) AS DOUBLE) AS total_amount
FROM summary GROUP BY 1, 2"""
)

ATTEMPT_PAIRS = _extra(
    """aa AS (
  SELECT DISTINCT a.risk_type, a.attack_n, l.bank, l.account
  FROM stg_trans s JOIN stg_attacks a ON s.attack_id = a.attack_id
  JOIN LATERAL (SELECT s.From_Bank AS bank, s.Account AS account UNION ALL SELECT s.To_Bank, s.Account_4) l ON true
  WHERE l.bank IS NOT NULL AND l.account IS NOT NULL
), sizes AS (
  SELECT risk_type, attack_n, count(*) AS n FROM aa GROUP BY 1, 2
)
SELECT x.risk_type AS risk_type_a, x.attack_n AS attack_n_a, y.risk_type AS risk_type_b, y.attack_n AS attack_n_b,
  count(*) AS shared_accounts, any_value(sa.n) AS accounts_a, any_value(sb.n) AS accounts_b,
  count(*) / (any_value(sa.n) + any_value(sb.n) - count(*)) AS jaccard
FROM aa x JOIN aa y ON x.bank = y.bank AND x.account = y.account
  AND (x.risk_type < y.risk_type OR (x.risk_type = y.risk_type AND x.attack_n < y.attack_n))
JOIN sizes sa ON sa.risk_type = x.risk_type AND sa.attack_n = x.attack_n
JOIN sizes sb ON sb.risk_type = y.risk_type AND sb.attack_n = y.attack_n
GROUP BY 1, 2, 3, 4"""
)

ORPHAN_LEADS = _extra(
    """o AS (
  SELECT transaction_id, risk_type, transaction_timestamp, From_Bank, Account, To_Bank, Account_4
  FROM all_transactions WHERE Is_Laundering = 1 AND attack_id IS NULL
), acc AS (
  SELECT DISTINCT s.attack_id, l.bank, l.account
  FROM stg_trans s JOIN LATERAL (SELECT s.From_Bank AS bank, s.Account AS account UNION ALL SELECT s.To_Bank, s.Account_4) l ON true
  WHERE s.attack_id IS NOT NULL AND l.bank IS NOT NULL AND l.account IS NOT NULL
), hits AS (
  SELECT o.*, a.attack_id,
    EXISTS (SELECT 1 FROM acc p WHERE p.attack_id = a.attack_id AND p.bank = o.From_Bank AND p.account = o.Account) AS by_payer,
    EXISTS (SELECT 1 FROM acc q WHERE q.attack_id = a.attack_id AND q.bank = o.To_Bank AND q.account = o.Account_4) AS by_payee
  FROM o JOIN (SELECT DISTINCT attack_id FROM acc) a ON true
)
SELECT h.transaction_id, h.risk_type, h.transaction_timestamp, h.From_Bank, h.Account, h.To_Bank, h.Account_4,
  h.attack_id, t.attack_n, t.risk_type AS attack_risk_type, t.pattern_name,
  CASE WHEN by_payer AND by_payee THEN 'both' WHEN by_payer THEN 'payer' ELSE 'payee' END AS shared_role
FROM hits h JOIN stg_attacks t ON t.attack_id = h.attack_id WHERE by_payer OR by_payee"""
)
