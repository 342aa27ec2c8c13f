"""DuckDB SQL stating what the favourite-colour jobs return, over views named
after the tables. Used by the tests as an independent statement of each result."""

# Votes parsed into user, colour and reject reason. Trailing empty fields are
# dropped before counting fields; 'İ' is spelled out as 'i' + U+0307.
PARSED_VOTES = """
WITH recs AS (
    SELECT DISTINCT ON (topic_partition, record_offset) topic_partition, record_offset, record_ts, value
    FROM vote_records
), fields AS (
    SELECT topic_partition, record_offset, record_ts, value,
           value IS NOT NULL AND strpos(regexp_replace(value, ',+$', ''), ',') > 0 AS two,
           lower(replace(split_part(value, ',', 1), 'İ', 'i' || chr(775))) AS u,
           lower(replace(split_part(value, ',', 2), 'İ', 'i' || chr(775))) AS c
    FROM recs
), parsed AS (
    SELECT topic_partition, record_offset, record_ts,
           CASE WHEN two THEN u END AS "user",
           CASE WHEN two THEN c END AS colour,
           CASE WHEN value IS NULL THEN 'null_value'
                WHEN strpos(value, ',') = 0 THEN 'no_comma'
                WHEN NOT two THEN 'missing_colour'
                WHEN c NOT IN ('red', 'green', 'blue') THEN 'colour_not_allowed' END AS reason
    FROM fields
), acc AS (
    SELECT topic_partition, record_offset, record_ts, "user", colour FROM parsed WHERE reason IS NULL
), with_old AS (
    SELECT *, lag(colour) OVER (PARTITION BY "user"
                                ORDER BY record_ts, topic_partition, record_offset) AS old,
           row_number() OVER (PARTITION BY "user"
                              ORDER BY record_ts DESC, topic_partition DESC, record_offset DESC) AS back
    FROM acc
), signed AS (
    SELECT topic_partition, record_offset, record_ts, 0 AS sub, old AS colour, -1 AS weight
    FROM with_old WHERE old IS NOT NULL AND old <> colour
    UNION ALL
    SELECT topic_partition, record_offset, record_ts, 1 AS sub, colour,
           CASE WHEN old = colour THEN 0 ELSE 1 END AS weight
    FROM with_old
)
"""

VOTE_PARSE = PARSED_VOTES + """
SELECT topic_partition, record_offset, "user", colour, reason FROM parsed
"""

USER_COLOURS = PARSED_VOTES + """
SELECT "user", colour, record_ts AS updated_ts FROM with_old WHERE back = 1
"""

FAVOURITE_COLOUR = PARSED_VOTES + """
SELECT v.colour, count(l."user") AS count
FROM (SELECT DISTINCT colour FROM acc) v
LEFT JOIN (SELECT * FROM with_old WHERE back = 1) l ON l.colour = v.colour
GROUP BY v.colour
"""

COLOUR_RETRACTION_ROWS = PARSED_VOTES + """
SELECT topic_partition, record_offset, CAST(sub AS INTEGER) AS sub, colour,
       CAST(weight AS INTEGER) AS weight
FROM signed
"""

FAVOURITE_COLOUR_CHANGELOG = PARSED_VOTES + """
SELECT topic_partition, record_offset, CAST(sub AS INTEGER) AS sub, colour,
       CAST(sum(weight) OVER (PARTITION BY colour
                              ORDER BY record_ts, topic_partition, record_offset, sub
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS count
FROM signed
"""

COLOUR_CHANGELOG_HOURLY = PARSED_VOTES + """
SELECT window_start, colour,
       CAST(sum(delta) OVER (PARTITION BY colour ORDER BY window_start) AS BIGINT) AS count
FROM (SELECT date_trunc('hour', record_ts) AS window_start, colour, sum(weight) AS delta
      FROM signed GROUP BY 1, 2)
"""

COLOUR_COUNTS_DAILY = PARSED_VOTES + """
, days AS (
    SELECT CAST(d AS DATE) AS day
    FROM generate_series(TIMESTAMP '2026-05-01', TIMESTAMP '2026-05-28', INTERVAL 1 DAY) AS t(d)
)
SELECT day, colour, CAST(sum(weight) AS BIGINT) AS count
FROM days JOIN signed ON signed.record_ts < CAST(day + 1 AS TIMESTAMPTZ)
GROUP BY day, colour
"""

COLOUR_SWITCHES = PARSED_VOTES + """
SELECT "user", count(*) AS votes,
       count(*) FILTER (WHERE old IS NOT NULL AND old <> colour) AS switches,
       max(CASE WHEN back = 1 THEN colour END) AS colour
FROM with_old GROUP BY "user"
"""

VOTE_REJECT_DAILY = PARSED_VOTES + """
SELECT CAST(record_ts AS DATE) AS day, reason, count(*) AS records
FROM parsed WHERE reason IS NOT NULL GROUP BY 1, 2
"""

COLOUR_VOTE_LATENCY = PARSED_VOTES + """
, delays AS (
    SELECT v.record_ts, (SELECT min(published_ts) FROM colour_updates u
                         WHERE u.topic_partition = v.topic_partition AND u.next_offset > v.record_offset) AS published
    FROM acc v
)
SELECT date_trunc('hour', record_ts) AS window_start, count(*) AS votes, count(*) - count(published) AS pending,
       avg((epoch_us(published) - epoch_us(record_ts)) / 1000) AS avg_delay_ms,
       max((epoch_us(published) - epoch_us(record_ts)) / 1000) AS max_delay_ms
FROM delays GROUP BY 1
"""
