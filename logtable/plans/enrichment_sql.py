"""DuckDB SQL stating what the enrichment and profile jobs return, over views
named after the tables. Used by the tests as an independent statement of each
result."""

# De-duplicated purchases and profile records, and the final profile table.
_LOGS = """
WITH purchases AS (
    SELECT DISTINCT ON (topic_partition, record_offset) topic_partition, record_offset, record_ts, key, value
    FROM purchase_records WHERE key IS NOT NULL AND value IS NOT NULL
), profiles AS (
    SELECT DISTINCT ON (topic_partition, record_offset) * FROM profile_records
), last_profile AS (
    SELECT * FROM profiles WHERE key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY key
                               ORDER BY record_ts DESC, topic_partition DESC, record_offset DESC) = 1
), profile_table AS (
    SELECT key, value, record_ts AS updated_ts FROM last_profile WHERE value IS NOT NULL
)
"""

# Each purchase with the profile record live when it arrived: the latest
# profile record of its key in the shared order (time, profiles first,
# partition, offset).
_ASOF = _LOGS.rstrip() + """, merged AS (
    SELECT key, record_ts, 0 AS side, topic_partition, record_offset, value AS profile,
           NULL AS pvalue, TRUE AS is_profile
    FROM profiles WHERE key IS NOT NULL
    UNION ALL
    SELECT key, record_ts, 1, topic_partition, record_offset, NULL, value, FALSE FROM purchases
), seen AS (
    SELECT *, last_value(CASE WHEN is_profile THEN struct_pack(v := profile) END IGNORE NULLS)
                  OVER (PARTITION BY key ORDER BY record_ts, side, topic_partition, record_offset
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS live
    FROM merged
), asof_rows AS (
    SELECT topic_partition, record_offset, record_ts, key, pvalue AS value, live.v AS profile
    FROM seen WHERE side = 1
)
"""


def _enriched(value: str, profile: str) -> str:
    return (f"'Purchase=' || {value} || ',UserInfo=' || "
            f"CASE WHEN {profile} IS NULL THEN 'null' ELSE '[' || {profile} || ']' END")


PURCHASE_ENRICHMENT_LEFT = _LOGS + f"""
SELECT p.topic_partition, p.record_offset, p.key, {_enriched('p.value', 't.value')} AS enriched
FROM purchases p LEFT JOIN profile_table t USING (key)
"""

PURCHASE_ENRICHMENT_INNER = _LOGS + f"""
SELECT p.topic_partition, p.record_offset, p.key, {_enriched('p.value', 't.value')} AS enriched
FROM purchases p JOIN profile_table t USING (key)
"""

PURCHASE_ENRICHMENT_ASOF_LEFT = _ASOF + f"""
SELECT topic_partition, record_offset, key, {_enriched('value', 'profile')} AS enriched FROM asof_rows
"""

PURCHASE_ENRICHMENT_ASOF_INNER = _ASOF + f"""
SELECT topic_partition, record_offset, key, {_enriched('value', 'profile')} AS enriched
FROM asof_rows WHERE profile IS NOT NULL
"""

PROFILE_TABLE = _LOGS + "SELECT * FROM profile_table"

COMPACT_PROFILE_LOG = _LOGS + """
SELECT topic, topic_partition, record_offset, record_ts, key, value FROM last_profile
"""

PROFILE_UPSERT_MERGE = PROFILE_TABLE

PROFILE_HISTORY = _LOGS + """
SELECT topic_partition, record_offset, key, value, valid_from, valid_to
FROM (SELECT *, record_ts AS valid_from,
             lead(record_ts) OVER (PARTITION BY key ORDER BY record_ts, topic_partition, record_offset)
                 AS valid_to
      FROM profiles WHERE key IS NOT NULL)
WHERE value IS NOT NULL
"""

PROFILE_CHURN = _LOGS + """
SELECT p.key, count(p.value) AS versions, count(*) FILTER (WHERE p.value IS NULL) AS deletes,
       min(p.record_ts) AS first_ts, max(p.record_ts) AS last_ts,
       bool_or(l.value IS NOT NULL) AS live
FROM profiles p JOIN last_profile l USING (key)
GROUP BY p.key
"""

ORPHAN_PURCHASES = _LOGS + """
SELECT p.key, count(*) AS purchases,
       EXISTS (SELECT 1 FROM profiles q WHERE q.key = p.key) AS ever_profiled
FROM purchases p
WHERE p.key NOT IN (SELECT key FROM profile_table)
GROUP BY p.key
"""

BUYER_SUMMARY = _LOGS + """
SELECT p.key, count(*) AS purchases, min(p.record_ts) AS first_ts, max(p.record_ts) AS last_ts,
       any_value(t.value) AS profile
FROM purchases p LEFT JOIN profile_table t USING (key)
GROUP BY p.key
"""

PURCHASE_SESSIONS = _LOGS + """
SELECT key, min(record_ts) AS session_start, max(record_ts) AS session_end, count(*) AS purchases
FROM (SELECT *, sum(CASE WHEN prev IS NULL OR record_ts - prev >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                    OVER (PARTITION BY key ORDER BY record_ts, topic_partition, record_offset) AS session
      FROM (SELECT *, lag(record_ts) OVER (PARTITION BY key
                                           ORDER BY record_ts, topic_partition, record_offset) AS prev
            FROM purchases))
GROUP BY key, session
"""

ENRICHMENT_MATCH_DAILY = _ASOF + """
SELECT CAST(a.record_ts AS DATE) AS day, count(*) AS purchases,
       count(*) FILTER (WHERE a.profile IS NOT NULL) AS matched_asof,
       count(t.key) AS matched_final
FROM asof_rows a LEFT JOIN profile_table t USING (key)
GROUP BY 1
"""

PURCHASE_ENRICHMENT_STREAM = _ASOF + f"""
SELECT topic_partition, record_offset, key, {_enriched('value', 'profile')} AS enriched,
       profile IS NOT NULL AS matched
FROM asof_rows
"""

PURCHASE_ENRICHMENT_REPLAY_STREAM = _LOGS + f"""
SELECT p.topic_partition, p.record_offset, p.key, {_enriched('p.value', 't.value')} AS enriched,
       t.key IS NOT NULL AS matched
FROM purchases p LEFT JOIN profile_table t USING (key)
"""

PURCHASES_HOURLY = _LOGS + """
SELECT date_trunc('hour', record_ts) AS window_start, count(*) AS purchases,
       count(DISTINCT key) AS buyers
FROM purchases GROUP BY 1
"""

PROFILE_TABLE_AS_OF = """
SELECT key, value, record_ts AS updated_ts
FROM (SELECT DISTINCT ON (topic_partition, record_offset) * FROM profile_records
      WHERE record_ts < TIMESTAMPTZ '2026-05-15 00:00:00+00' AND key IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY key
                           ORDER BY record_ts DESC, topic_partition DESC, record_offset DESC) = 1
    AND value IS NOT NULL
"""

PURCHASE_ENRICHMENT_BACKFILL = """
WITH profiles AS (SELECT DISTINCT * FROM profile_records WHERE key IS NOT NULL),
purchases AS (SELECT DISTINCT * FROM purchase_records WHERE key IS NOT NULL AND value IS NOT NULL),
bare AS (
    SELECT p.* FROM purchases p
    WHERE (SELECT max_by(f.value IS NOT NULL, (f.record_ts, f.topic_partition, f.record_offset))
           FROM profiles f WHERE f.key = p.key AND f.record_ts <= p.record_ts) IS DISTINCT FROM true
)
SELECT b.topic_partition, b.record_offset, b.key,
       'Purchase=' || b.value || ',UserInfo=[' || min_by(f.value, (f.record_ts, f.topic_partition, f.record_offset)) || ']' AS enriched,
       min(f.record_ts) AS profile_ts
FROM bare b JOIN profiles f ON f.key = b.key AND f.value IS NOT NULL AND f.record_ts > b.record_ts
GROUP BY b.topic_partition, b.record_offset, b.key, b.value
"""

PROFILE_ERASURE = _ASOF + f"""
, gone AS (SELECT key, max(record_ts) AS deleted FROM profiles WHERE key IS NOT NULL AND value IS NULL GROUP BY key),
marked AS (
    SELECT a.*, a.profile IS NOT NULL AND coalesce(g.deleted > a.record_ts, false) AS erased
    FROM asof_rows a LEFT JOIN gone g USING (key)
)
SELECT topic_partition, record_offset, key, {_enriched('value', 'CASE WHEN NOT erased THEN profile END')} AS enriched, erased
FROM marked
"""
