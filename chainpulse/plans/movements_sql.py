"""Reference SQL (DuckDB dialect) for the jobs in ``movements``, one constant for each job.

The plain shapes used here (recursion, as-of joins, a row for every wallet and month) check
the forms that the jobs use instead.
"""

from __future__ import annotations

from ..config import DEFAULT_CONFIG as _C

_ZERO = "from_hex('" + "00" * 20 + "')"
_EXCHANGES = ", ".join(f"from_hex('{address}')" for _, address in _C.exchanges)


def _address(topic: str) -> str:
    return f"from_hex(right(hex({topic}), 40))"


def _month(time: str) -> str:
    return f"date_trunc('month', {time} AT TIME ZONE 'UTC')::DATE"


_RECIPIENTS = f"""recipients AS (
  SELECT {_address('topic2')} AS wallet, min(block_time) AS since FROM logs
  WHERE contract_address = from_hex('{_C.token}') AND tx_from = from_hex('{_C.deployer}')
    AND tx_to = from_hex('{_C.executor}') AND topic2 IS NOT NULL
  GROUP BY 1
)"""

RECIPIENT_FUNDING_ROOTS = f"""
WITH RECURSIVE {_RECIPIENTS},
funding AS (
  SELECT "to" AS wallet, "from" AS funder, block_time AS paid FROM chain_transactions
  WHERE success AND value > 0 AND "from" <> "to"
  QUALIFY row_number() OVER (PARTITION BY "to" ORDER BY block_time, hash) = 1
),
steps AS (
  SELECT r.wallet, f.funder AS root, 1 AS hops, f.paid FROM recipients r JOIN funding f USING (wallet)
  UNION ALL
  SELECT s.wallet, f.funder, s.hops + 1, f.paid FROM steps s JOIN funding f ON f.wallet = s.root AND f.paid < s.paid
),
traced AS (
  SELECT r.wallet, coalesce(max_by(s.root, s.hops), r.wallet) AS root, coalesce(max(s.hops), 0)::INT AS hops
  FROM recipients r LEFT JOIN steps s USING (wallet) GROUP BY r.wallet
)
SELECT wallet, root, hops, count(*) OVER (PARTITION BY root) AS root_recipients FROM traced
"""

RECIPIENT_EXCHANGE_OUTFLOW = f"""
WITH {_RECIPIENTS},
sent AS (
  SELECT {_address('topic1')} AS wallet, block_time,
         CASE WHEN octet_length(data) > 0 THEN ('0x' || substr(lpad(hex(data), 64, '0'), 33))::UHUGEINT::DECIMAL(38,0) ELSE 0 END AS units
  FROM (SELECT DISTINCT * FROM logs UNION ALL SELECT DISTINCT * FROM wallet_token_logs)
  WHERE contract_address = from_hex('{_C.token}') AND {_address('topic2')} IN ({_EXCHANGES})
)
SELECT {_month('since')} AS month, count(DISTINCT r.wallet) AS recipients,
       count(DISTINCT s.wallet) AS exchange_senders, coalesce(sum(s.units), 0)::DECIMAL(38,0) AS units_sent
FROM recipients r LEFT JOIN sent s ON s.wallet = r.wallet AND s.block_time > r.since
GROUP BY 1
"""

DAILY_VOLUME_USD = f"""
WITH series AS (
  SELECT minute, avg(DISTINCT price) AS price FROM prices
  WHERE blockchain = '{_C.price_chain}' AND symbol = '{_C.price_symbol}' AND price > 0 AND isfinite(price)
  GROUP BY 1
),
moved AS (SELECT DISTINCT hash, date_trunc('minute', block_time) AS moved_at, value FROM chain_transactions WHERE success AND value > 0)
SELECT (moved_at AT TIME ZONE 'UTC')::DATE AS tx_date, count(*) AS transactions, sum(value)::DECIMAL(38,0) AS volume_wei,
       coalesce(sum(value::DOUBLE / 1e18 * price), 0) AS volume_usd,
       count(*) FILTER (WHERE minute < moved_at) AS carried, count(*) FILTER (WHERE minute IS NULL) AS unpriced
FROM moved ASOF LEFT JOIN series ON minute <= moved_at
GROUP BY 1
"""

_LEDGER = f"""moves AS (
  SELECT "from", "to", value, evt_block_time AS moved_at
  FROM (SELECT DISTINCT ON (evt_tx_hash, evt_index) * FROM transfer_single) WHERE contract_address = from_hex('{_C.nft}')
  UNION ALL
  SELECT "from", "to", unnest("values"), evt_block_time
  FROM (SELECT DISTINCT ON (evt_tx_hash, evt_index) * FROM transfer_batch) WHERE contract_address = from_hex('{_C.nft}')
),
ledger AS (
  SELECT coalesce("to", ''::BLOB) AS wallet, value AS amount, moved_at FROM moves
  UNION ALL
  SELECT coalesce("from", ''::BLOB), -value, moved_at FROM moves
)"""

BADGE_BALANCE_HISTORY = f"""
WITH {_LEDGER},
days AS (SELECT wallet, (moved_at AT TIME ZONE 'UTC')::DATE AS valid_from, sum(amount) AS change FROM ledger GROUP BY ALL HAVING sum(amount) <> 0)
SELECT wallet, valid_from, lead(valid_from) OVER w AS valid_to, (sum(change) OVER w)::DECIMAL(38,0) AS nfts
FROM days WINDOW w AS (PARTITION BY wallet ORDER BY valid_from)
"""

BADGE_HOLDER_RETENTION = f"""
WITH {_LEDGER},
bounds AS (SELECT min({_month('moved_at')}) AS first, max({_month('moved_at')}) AS last FROM ledger),
months AS (SELECT unnest(generate_series(first, last, INTERVAL 1 MONTH))::DATE AS month FROM bounds),
holding AS (
  SELECT wallet, month FROM months JOIN ledger ON {_month('moved_at')} <= month
  WHERE wallet <> {_ZERO} GROUP BY ALL HAVING sum(amount) > 0
),
cohorts AS (SELECT wallet, min(month) AS cohort_month FROM holding GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT cohort_month, month, date_diff('month', cohort_month, month)::INT AS months_since, cohort_size,
       (SELECT count(*) FROM cohorts c JOIN holding h USING (wallet) WHERE c.cohort_month = s.cohort_month AND h.month = m.month) AS holders
FROM sizes s JOIN months m ON month >= cohort_month
"""

WALLET_GROWTH_ACCOUNTING = f"""
WITH active AS (SELECT DISTINCT "from" AS wallet, {_month('block_time')} AS month FROM chain_transactions),
months AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM active),
firsts AS (SELECT wallet, min(month) AS first FROM active GROUP BY 1),
states AS (
  SELECT m.month, f.first, a.wallet IS NOT NULL AS now, b.wallet IS NOT NULL AS before
  FROM months m JOIN firsts f ON f.first <= m.month
  LEFT JOIN active a ON a.wallet = f.wallet AND a.month = m.month
  LEFT JOIN active b ON b.wallet = f.wallet AND b.month = m.month - INTERVAL 1 MONTH
)
SELECT month, count(*) FILTER (WHERE now) AS active, count(*) FILTER (WHERE first = month) AS new_wallets,
       count(*) FILTER (WHERE now AND before) AS retained, count(*) FILTER (WHERE now AND NOT before AND first < month) AS returned,
       count(*) FILTER (WHERE before AND NOT now) AS lost
FROM states GROUP BY 1
"""

CATEGORY_USAGE_MONTHLY = f"""
WITH sent AS (
  SELECT DISTINCT hash, {_month('block_time')} AS month, "from" AS wallet, lower(trim(category)) AS category,
         gas_price * gas_used::DECIMAL(20,0) AS fee
  FROM chain_transactions JOIN address_labels ON "to" = address
)
SELECT month, category, count(*) AS transactions, count(DISTINCT wallet) AS users,
       count(DISTINCT wallet) FILTER (WHERE NOT EXISTS (
         SELECT 1 FROM sent e WHERE e.wallet = s.wallet AND e.category = s.category AND e.month < s.month)) AS new_users,
       sum(fee)::DECIMAL(38,0) AS fee_wei
FROM sent s GROUP BY 1, 2
"""


def _accounts(table: str, time: str, keys: str, valid: str) -> str:
    return f"""
  SELECT '{table}' AS table_name, ({time} AT TIME ZONE 'UTC')::DATE AS day, count(*) AS rows_read,
         count(*) FILTER (WHERE NOT valid) AS rows_quarantined,
         count(*) FILTER (WHERE valid) - count(DISTINCT {keys}) FILTER (WHERE valid) AS copies_dropped,
         count(DISTINCT {keys}) FILTER (WHERE valid) AS rows_stored
  FROM (SELECT *, coalesce({valid}, false) AS valid FROM {table}) t GROUP BY 2"""


_ADDRESSES = "({0} IS NULL OR octet_length({0}) = {1})"
_LOG_VALID = " AND ".join(
    ["block_date = (block_time AT TIME ZONE 'UTC')::DATE AND octet_length(contract_address) = 20 AND octet_length(tx_from) = 20 AND octet_length(tx_hash) = 32"]
    + ["block_number IS NOT NULL", '"index" IS NOT NULL', _ADDRESSES.format("tx_to", 20)]
    + [_ADDRESSES.format(column, 32) for column in ("block_hash", "topic0", "topic1", "topic2", "topic3")]
)
_TX_VALID = " AND ".join(
    ["block_date = (block_time AT TIME ZONE 'UTC')::DATE AND octet_length(hash) = 32 AND octet_length(\"from\") = 20 AND block_number IS NOT NULL"]
    + ["success IS NOT NULL", "gas_price >= 0 AND gas_used >= 0 AND coalesce(value, 0) >= 0", _ADDRESSES.format('"to"', 20)]
)
_PRICE_VALID = "blockchain IS NOT NULL AND minute = date_trunc('minute', minute) AND price > 0 AND isfinite(price)"

LOAD_RECONCILIATION = " UNION ALL ".join(
    [
        _accounts("logs", "block_time", '(block_number, "index")', _LOG_VALID),
        _accounts("chain_transactions", "block_time", "hash", _TX_VALID),
        _accounts("prices", "minute", "(minute, blockchain, contract_address, symbol, decimals, price)", _PRICE_VALID),
        _accounts("transfer_single", "evt_block_time", "(evt_tx_hash, evt_index)", "true"),
        _accounts("transfer_batch", "evt_block_time", "(evt_tx_hash, evt_index)", "true"),
    ]
)

AIRDROP_VALUE_USD = f"""
WITH series AS (
  SELECT minute, avg(DISTINCT price) AS price FROM token_prices
  WHERE contract_address = from_hex('{_C.token}') AND price > 0 AND isfinite(price) GROUP BY 1
),
dropped AS (
  SELECT date_trunc('month', block_date)::DATE AS month, date_trunc('minute', block_time) AS sent_at,
         coalesce((('0x' || substr(lpad(hex(data), 64, '0'), 33))::UHUGEINT // 1000000000000000000)::DECIMAL(38,0), 0) AS tokens
  FROM (SELECT DISTINCT * FROM logs)
  WHERE contract_address = from_hex('{_C.token}') AND tx_from = from_hex('{_C.deployer}') AND tx_to = from_hex('{_C.executor}')
)
SELECT month, sum(tokens)::DECIMAL(38,0) AS tokens, coalesce(sum(tokens) FILTER (WHERE price IS NOT NULL), 0)::DECIMAL(38,0) AS priced_tokens,
       coalesce(sum(tokens::DOUBLE * price), 0) AS value_usd, sum(tokens)::DOUBLE * (SELECT max_by(price, minute) FROM series) AS latest_value_usd
FROM dropped ASOF LEFT JOIN series ON minute <= sent_at
GROUP BY 1
"""

AIRDROP_ACTIVITY_EFFECT = f"""
WITH {_RECIPIENTS},
active AS (SELECT DISTINCT "from" AS wallet, {_month('block_time')} AS month FROM chain_transactions),
months AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM active),
drops AS (SELECT wallet, {_month('since')} AS airdrop_month FROM recipients),
members AS (
  SELECT DISTINCT d.airdrop_month, a.wallet, o.wallet IS NOT NULL AS got
  FROM (SELECT DISTINCT airdrop_month FROM drops) d JOIN active a ON a.month < d.airdrop_month
  LEFT JOIN drops o ON o.wallet = a.wallet
  WHERE o.wallet IS NULL OR o.airdrop_month = d.airdrop_month
),
counted AS (
  SELECT d.airdrop_month, m.month, count(g.wallet) FILTER (WHERE got) AS recipients, count(a.wallet) FILTER (WHERE got) AS recipients_active,
         count(g.wallet) FILTER (WHERE NOT got) AS others, count(a.wallet) FILTER (WHERE NOT got) AS others_active
  FROM (SELECT DISTINCT airdrop_month FROM drops) d CROSS JOIN months m
  LEFT JOIN members g USING (airdrop_month) LEFT JOIN active a ON a.wallet = g.wallet AND a.month = m.month
  GROUP BY 1, 2
),
shares AS (SELECT *, recipients_active / nullif(recipients, 0) - others_active / nullif(others, 0) AS apart FROM counted)
SELECT s.* EXCLUDE (apart), s.apart - b.apart AS effect
FROM shares s LEFT JOIN shares b ON b.airdrop_month = s.airdrop_month AND b.month = s.airdrop_month - INTERVAL 1 MONTH
"""

LOOKALIKE_RECIPIENTS = f"""
WITH {_RECIPIENTS},
steps AS (SELECT DISTINCT "from" AS wallet, "to" AS target, {_month('block_time')} AS month FROM chain_transactions WHERE "to" IS NOT NULL AND "from" IN (SELECT wallet FROM recipients)),
sizes AS (SELECT wallet, count(*) AS n FROM steps GROUP BY 1 HAVING count(*) >= 3),
shared AS (
  SELECT a.wallet AS wallet_a, b.wallet AS wallet_b, count(*) AS shared_steps
  FROM steps a JOIN steps b ON a.target = b.target AND a.month = b.month AND a.wallet < b.wallet GROUP BY 1, 2
)
SELECT wallet_a, wallet_b, shared_steps, shared_steps / (a.n + b.n - shared_steps) AS similarity
FROM shared JOIN sizes a ON a.wallet = wallet_a JOIN sizes b ON b.wallet = wallet_b
WHERE shared_steps / (a.n + b.n - shared_steps) >= 0.5
"""
