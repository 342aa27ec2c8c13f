"""DuckDB SQL stating what the operational reports return, over views named
after the tables. Used by the tests as an independent statement of each result."""

_ALL_RECORDS = """
WITH raw AS (
    SELECT topic, topic_partition, record_offset, record_ts, key FROM line_records
    UNION ALL SELECT topic, topic_partition, record_offset, record_ts, key FROM vote_records
    UNION ALL SELECT topic, topic_partition, record_offset, record_ts, key FROM transaction_records
    UNION ALL SELECT topic, topic_partition, record_offset, record_ts, key FROM profile_records
    UNION ALL SELECT topic, topic_partition, record_offset, record_ts, key FROM purchase_records
), recs AS (
    SELECT DISTINCT ON (topic, topic_partition, record_offset) * FROM raw
)
"""

OFFSET_AUDIT = _ALL_RECORDS + """
, per_part AS (
    SELECT topic, topic_partition, count(*) AS rows FROM raw GROUP BY 1, 2
), ordered AS (
    SELECT *, lag(record_ts) OVER (PARTITION BY topic, topic_partition ORDER BY record_offset) AS prev_ts
    FROM recs
)
SELECT o.topic, o.topic_partition, any_value(p.rows) AS rows, count(*) AS records,
       any_value(p.rows) - count(*) AS copies,
       min(record_offset) AS first_offset, max(record_offset) AS last_offset,
       max(record_offset) - min(record_offset) + 1 - count(*) AS gaps,
       min(record_ts) AS first_ts, max(record_ts) AS last_ts,
       count(*) FILTER (WHERE record_ts < prev_ts) AS ts_regressions
FROM ordered o JOIN per_part p USING (topic, topic_partition)
GROUP BY 1, 2
"""

HOT_KEYS = _ALL_RECORDS + """
, per_key AS (
    SELECT topic, key, count(*) AS records FROM recs WHERE key IS NOT NULL GROUP BY 1, 2
), totals AS (
    SELECT topic, sum(records) AS n FROM per_key GROUP BY 1
)
SELECT topic, key, records, records / n AS share
FROM per_key JOIN totals USING (topic)
WHERE records >= 0.01 * n
"""

CONSUMER_LAG = _ALL_RECORDS + """
, groups(group_id, topic) AS (
    VALUES ('word-agg', 'text-lines'), ('colour-agg', 'colour-votes'),
           ('balance-agg', 'txn-inbound'), ('enricher', 'purchase-events')
), commits AS (
    SELECT group_id, topic, topic_partition, committed_offset FROM consumer_offsets
    QUALIFY row_number() OVER (PARTITION BY group_id, topic, topic_partition
                               ORDER BY commit_ts DESC, committed_offset DESC) = 1
), parts AS (
    SELECT topic, topic_partition, min(record_offset) AS log_start, max(record_offset) + 1 AS log_end
    FROM recs GROUP BY 1, 2
), pos AS (
    SELECT g.group_id, p.topic, p.topic_partition, c.committed_offset, p.log_start, p.log_end,
           greatest(coalesce(c.committed_offset, p.log_start), p.log_start) AS position
    FROM groups g JOIN parts p USING (topic)
    LEFT JOIN commits c ON c.group_id = g.group_id AND c.topic = p.topic
                       AND c.topic_partition = p.topic_partition
)
SELECT pos.group_id, pos.topic, pos.topic_partition, pos.committed_offset, pos.log_start, pos.log_end,
       count(*) FILTER (WHERE r.record_offset >= pos.position) AS lag
FROM pos JOIN recs r ON r.topic = pos.topic AND r.topic_partition = pos.topic_partition
GROUP BY ALL
"""
