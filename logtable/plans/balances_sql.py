"""DuckDB SQL stating what the balance jobs return, over views named after the
tables. Used by the tests as an independent statement of each result."""

# Decoding of one transaction payload, shared by the statements below.
_DECODE = """
    j AS (
        SELECT *, try_cast(value AS JSON) AS doc FROM {src}
    ), typed AS (
        SELECT *, json_type(doc -> 'amount') AS amount_type, json_type(doc -> 'time') AS time_type,
               doc ->> 'amount' AS amount_text, doc ->> 'time' AS time_text
        FROM j
    ), parsed AS (
        SELECT *,
               CASE WHEN time_type = 'VARCHAR' AND regexp_full_match(
                         time_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?Z')
                    THEN try_strptime(substr(time_text, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS base_ts,
               CAST(rpad(substr(regexp_extract(coalesce(time_text, ''), '\\.([0-9]+)Z', 1), 1, 3), 3, '0')
                    AS BIGINT) AS ms
        FROM typed
    ), {name} AS (
        SELECT *,
               CASE WHEN doc IS NULL OR json_type(doc) <> 'OBJECT' THEN 'bad_json'
                    WHEN amount_type IS NULL THEN 'missing_amount'
                    WHEN time_type IS NULL THEN 'missing_time'
                    WHEN base_ts IS NULL THEN 'bad_time' END AS reject_reason,
               CASE WHEN amount_type = 'BOOLEAN' THEN CASE WHEN amount_text = 'true' THEN 1 ELSE 0 END
                    WHEN amount_type IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
                    THEN coalesce(try_cast(trunc(try_cast(amount_text AS DECIMAL(38, 18))) AS BIGINT), 0)
                    ELSE 0 END AS amount0,
               CAST(base_ts + ms * INTERVAL 1 MILLISECOND AS TIMESTAMPTZ) AS time0
        FROM parsed
    )"""

# Accepted transactions: copies dropped, null keys and values skipped, first
# delivery per producer sequence kept, payload decoded and rejects removed.
ACCEPTED = """
WITH recs AS (
    SELECT DISTINCT ON (topic_partition, record_offset) *
    FROM transaction_records WHERE key IS NOT NULL AND value IS NOT NULL
), firsts AS (
    SELECT * FROM recs
    QUALIFY producer_id < 0 OR row_number() OVER (
        PARTITION BY producer_id, producer_seq ORDER BY record_ts, topic_partition, record_offset) = 1
), """ + _DECODE.format(src="firsts", name="decoded") + """, acc AS (
    SELECT topic_partition, record_offset, record_ts, key, amount0 AS amount, time0 AS event_time
    FROM decoded WHERE reject_reason IS NULL
)
"""

BALANCES = ACCEPTED.rstrip() + """, balances AS (
    SELECT key, count(*) AS txn_count, CAST(sum(amount) AS BIGINT) AS balance,
           greatest(max(event_time), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS last_time
    FROM acc GROUP BY key
)
"""

BANK_BALANCE = BALANCES + "SELECT * FROM balances"

TRANSACTION_DECODE = """
WITH recs AS (
    SELECT DISTINCT ON (topic_partition, record_offset) *
    FROM transaction_records WHERE key IS NOT NULL AND value IS NOT NULL
), """ + _DECODE.format(src="recs", name="decoded") + """
SELECT topic_partition, record_offset, key,
       CASE WHEN reject_reason IS NULL THEN amount0 END AS amount,
       CASE WHEN reject_reason IS NULL THEN time0 END AS event_time, reject_reason
FROM decoded
"""

BANK_BALANCE_CHANGELOG = ACCEPTED + """
SELECT topic_partition, record_offset, key,
       count(*) OVER w AS txn_count, CAST(sum(amount) OVER w AS BIGINT) AS balance,
       greatest(max(event_time) OVER w, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS last_time
FROM acc
WINDOW w AS (PARTITION BY key ORDER BY record_ts, topic_partition, record_offset
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

DEDUPE_RETRIES = """
SELECT topic, topic_partition, record_offset, record_ts, key, value, producer_id, producer_seq
FROM (SELECT DISTINCT ON (topic_partition, record_offset) * FROM transaction_records)
QUALIFY producer_id < 0 OR row_number() OVER (
    PARTITION BY producer_id, producer_seq ORDER BY record_ts, topic_partition, record_offset) = 1
"""

LATE_TRANSACTIONS = ACCEPTED + """
SELECT topic_partition, record_offset, key, event_time, prior_max,
       epoch_ms(prior_max) - epoch_ms(event_time) AS lateness_ms
FROM (SELECT *, max(event_time) OVER (PARTITION BY key ORDER BY record_ts, topic_partition, record_offset
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
      FROM acc)
WHERE event_time < prior_max
"""

BALANCE_AS_OF = BANK_BALANCE.replace(
    "WHERE key IS NOT NULL AND value IS NOT NULL",
    "WHERE key IS NOT NULL AND value IS NOT NULL AND record_ts < TIMESTAMPTZ '2026-05-15 00:00:00+00'")

DAILY_CLOSING_BALANCES = ACCEPTED + """
SELECT key, day,
       CAST(sum(n) OVER w AS BIGINT) AS txn_count, CAST(sum(s) OVER w AS BIGINT) AS balance,
       greatest(max(t) OVER w, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS last_time
FROM (SELECT key, CAST(record_ts AS DATE) AS day, count(*) AS n, sum(amount) AS s, max(event_time) AS t
      FROM acc GROUP BY 1, 2)
WINDOW w AS (PARTITION BY key ORDER BY day)
"""

LOWEST_RUNNING_BALANCE = ACCEPTED + """
SELECT key, CAST(running AS BIGINT) AS min_balance, record_ts AS first_reached
FROM (SELECT key, record_ts, running,
             row_number() OVER (PARTITION BY key ORDER BY running, record_ts, topic_partition,
                                record_offset) AS rn
      FROM (SELECT *, sum(amount) OVER (PARTITION BY key ORDER BY record_ts, topic_partition, record_offset
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
            FROM acc))
WHERE rn = 1
"""

TOP_BALANCES = BALANCES + """
SELECT CAST(row_number() OVER (ORDER BY balance DESC, encode(key)) AS INTEGER) AS rank, key, balance
FROM balances QUALIFY rank <= 100
"""

DAILY_TRANSACTION_TOTALS = ACCEPTED + """
SELECT CAST(event_time AS DATE) AS day, count(*) AS txn_count, CAST(sum(amount) AS BIGINT) AS amount_sum,
       count(DISTINCT key) AS customers
FROM acc GROUP BY 1
"""

BALANCE_PAYLOADS = BALANCES + """
SELECT key, '{"count":' || txn_count || ',"balance":' || balance || ',"time":"'
       || strftime(last_time, '%Y-%m-%dT%H:%M:%S')
       || CASE WHEN epoch_ms(last_time) % 1000 <> 0
               THEN '.' || lpad(CAST(((epoch_ms(last_time) % 1000) + 1000) % 1000 AS VARCHAR), 3, '0')
               ELSE '' END
       || 'Z"}' AS value
FROM balances
"""

PRODUCER_SEQUENCE_AUDIT = """
SELECT producer_id, count(*) AS records, count(DISTINCT producer_seq) AS distinct_seqs,
       min(producer_seq) AS first_seq, max(producer_seq) AS last_seq,
       count(*) - count(DISTINCT producer_seq) AS retries,
       CAST(max(producer_seq) AS BIGINT) - min(producer_seq) + 1 - count(DISTINCT producer_seq) AS missing
FROM (SELECT DISTINCT ON (topic_partition, record_offset) * FROM transaction_records)
WHERE producer_id <> -1
GROUP BY producer_id
"""

TRANSACTION_REJECT_DAILY = """
SELECT CAST(d.record_ts AS DATE) AS day, t.reject_reason, count(*) AS records
FROM (""" + TRANSACTION_DECODE + """) t
JOIN (SELECT DISTINCT topic_partition, record_offset, record_ts FROM transaction_records) d
  USING (topic_partition, record_offset)
WHERE t.reject_reason IS NOT NULL
GROUP BY 1, 2
"""

CUSTOMER_ACTIVITY_SUMMARY = """
WITH recs AS (
    SELECT DISTINCT ON (topic_partition, record_offset) *
    FROM transaction_records WHERE key IS NOT NULL AND value IS NOT NULL
), marked AS (
    SELECT *, producer_id >= 0 AND row_number() OVER (
        PARTITION BY producer_id, producer_seq ORDER BY record_ts, topic_partition, record_offset) > 1
        AS is_retry
    FROM recs
), """ + _DECODE.format(src="marked", name="decoded") + """, ok AS (
    SELECT *, (NOT is_retry AND reject_reason IS NULL) AS accepted,
           CASE WHEN NOT is_retry AND reject_reason IS NULL THEN time0 END AS t
    FROM decoded
), flagged AS (
    SELECT *, max(t) OVER (PARTITION BY key ORDER BY record_ts, topic_partition, record_offset
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
    FROM ok
)
SELECT key,
       count(*) FILTER (WHERE accepted) AS accepted,
       count(*) FILTER (WHERE NOT is_retry AND reject_reason IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE is_retry) AS retries,
       count(*) FILTER (WHERE accepted AND time0 < prior) AS late
FROM flagged GROUP BY key
"""

TRANSACTION_DEDUPE_STREAM = """
WITH recs AS (
    SELECT DISTINCT ON (topic_partition, record_offset) * FROM transaction_records
), firsts AS (
    SELECT *, first_value(record_ts) OVER w AS first_ts,
           first_value(topic_partition) OVER w AS first_part,
           first_value(record_offset) OVER w AS first_off
    FROM recs
    WINDOW w AS (PARTITION BY producer_id, producer_seq
                 ORDER BY record_ts, topic_partition, record_offset)
)
SELECT topic_partition, record_offset, record_ts, key, value, producer_id, producer_seq
FROM firsts
WHERE producer_id < 0
   OR (topic_partition = first_part AND record_offset = first_off)
   OR record_ts - first_ts > INTERVAL 10 MINUTE
"""

BALANCE_RESTART = """
WITH recs AS (
    SELECT DISTINCT ON (topic_partition, record_offset) * FROM transaction_records
), commits AS (
    SELECT topic_partition, committed_offset FROM consumer_offsets
    WHERE group_id = 'balance-agg' AND topic = 'txn-inbound'
    QUALIFY row_number() OVER (PARTITION BY topic_partition
                               ORDER BY commit_ts DESC, committed_offset DESC) = 1
), pos AS (
    SELECT r.topic_partition,
           greatest(coalesce(any_value(c.committed_offset), min(r.record_offset)), min(r.record_offset))
               AS position
    FROM recs r LEFT JOIN commits c USING (topic_partition)
    GROUP BY r.topic_partition
), fresh AS (
    SELECT r.* FROM recs r JOIN pos USING (topic_partition)
    WHERE r.record_offset >= pos.position AND r.key IS NOT NULL AND r.value IS NOT NULL
), firsts AS (
    SELECT * FROM fresh
    QUALIFY producer_id < 0 OR row_number() OVER (
        PARTITION BY producer_id, producer_seq ORDER BY record_ts, topic_partition, record_offset) = 1
), """ + _DECODE.format(src="firsts", name="decoded") + """, acc AS (
    SELECT key, amount0 AS amount, time0 AS event_time FROM decoded WHERE reject_reason IS NULL
), state AS (
    SELECT key, CAST(json_extract(value, '$.count') AS BIGINT) AS txn_count,
           CAST(json_extract(value, '$.balance') AS BIGINT) AS balance,
           CAST(try_strptime(substr(json_extract_string(value, '$.time'), 1, 19), '%Y-%m-%dT%H:%M:%S')
                + CAST(rpad(substr(regexp_extract(json_extract_string(value, '$.time'),
                                                  '\\.([0-9]+)Z', 1), 1, 3), 3, '0') AS BIGINT)
                  * INTERVAL 1 MILLISECOND AS TIMESTAMPTZ) AS last_time
    FROM balance_state
), merged AS (
    SELECT key, txn_count, balance, last_time FROM state
    UNION ALL
    SELECT key, 1, amount, event_time FROM acc
)
SELECT key, CAST(sum(txn_count) AS BIGINT) AS txn_count, CAST(sum(balance) AS BIGINT) AS balance,
       greatest(max(last_time), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS last_time
FROM merged GROUP BY key
"""

BALANCE_DAILY_ACTIVITY = ACCEPTED + """
SELECT key, CAST(record_ts AS DATE) AS day, count(*) AS txn_count, CAST(sum(amount) AS BIGINT) AS net_amount
FROM acc GROUP BY 1, 2
"""

TRANSACTION_QUARANTINE_REPLAY = ACCEPTED + """
, usable AS (
    SELECT key, amount0 AS amount, reject_reason IS NOT NULL AS late,
           CASE WHEN reject_reason IS NULL THEN time0 ELSE date_trunc('milliseconds', record_ts) END AS event_time
    FROM decoded WHERE reject_reason IS NULL OR reject_reason IN ('missing_time', 'bad_time')
)
SELECT key, count(*) FILTER (late) AS repaired, CAST(sum(amount) FILTER (late) AS BIGINT) AS amount_added,
       count(*) AS txn_count, CAST(sum(amount) AS BIGINT) AS balance,
       greatest(max(event_time), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS last_time
FROM usable GROUP BY key HAVING count(*) FILTER (late) > 0
"""

CLOSING_BALANCE_RESTATEMENTS = ACCEPTED + """
, issued AS (SELECT DISTINCT key, CAST(record_ts AS DATE) AS day FROM acc)
SELECT i.key, i.day,
       CAST(coalesce(sum(a.amount) FILTER (WHERE CAST(a.record_ts AS DATE) <= i.day), 0) AS BIGINT) AS issued_balance,
       count(*) FILTER (WHERE CAST(a.record_ts AS DATE) > i.day) AS late_txns,
       CAST(sum(a.amount) AS BIGINT) AS restated_balance
FROM issued i JOIN acc a ON a.key = i.key
    AND (CAST(a.record_ts AS DATE) <= i.day OR CAST(a.event_time AS DATE) <= i.day)
GROUP BY i.key, i.day
HAVING late_txns > 0
"""

OVERDRAFT_PERIODS = ACCEPTED + """
, run AS (
    SELECT a.*, coalesce(TRY_CAST(b.value ->> '$.balance' AS BIGINT), 0) + sum(a.amount) OVER w AS balance
    FROM acc a LEFT JOIN balance_state b USING (key)
    WINDOW w AS (PARTITION BY key ORDER BY record_ts, topic_partition, record_offset ROWS UNBOUNDED PRECEDING)
), stepped AS (
    SELECT *, coalesce(lag(balance) OVER w < 0, false) AS was_below
    FROM run WINDOW w AS (PARTITION BY key ORDER BY record_ts, topic_partition, record_offset)
), numbered AS (
    SELECT *, count(*) FILTER (WHERE balance < 0 AND NOT was_below) OVER w AS period
    FROM stepped WINDOW w AS (PARTITION BY key ORDER BY record_ts, topic_partition, record_offset ROWS UNBOUNDED PRECEDING)
)
SELECT arg_min(topic_partition, (record_ts, topic_partition, record_offset)) AS topic_partition,
       arg_min(record_offset, (record_ts, topic_partition, record_offset)) AS record_offset, key,
       min(record_ts) AS start_ts, max(record_ts) FILTER (WHERE balance >= 0) AS end_ts,
       CAST(min(balance) AS BIGINT) AS lowest_balance
FROM numbered WHERE balance < 0 OR was_below GROUP BY key, period
"""
