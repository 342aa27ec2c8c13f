"""DuckDB SQL stating what the word-count jobs return, over views named after
the tables. Used by the tests as an independent statement of each result."""

# Lines of the log as lower-cased words. 'İ' is spelled out as 'i' + U+0307,
# which is how the JVM lower-cases it; an empty line is one empty word, and a
# line starting with a non-word character before its first word adds one
# empty word at position 0.
LINE_WORDS = """
WITH recs AS (
    SELECT DISTINCT ON (topic_partition, record_offset) topic_partition, record_offset, record_ts, value
    FROM line_records
), low AS (
    SELECT topic_partition, record_offset, record_ts, lower(replace(value, 'İ', 'i' || chr(775))) AS v
    FROM recs WHERE value IS NOT NULL
), pieces AS (
    SELECT topic_partition, record_offset, record_ts, v,
           list_filter(regexp_split_to_array(v, '[^A-Za-z0-9_]+'), lambda x: x <> '') AS words
    FROM low
), tokens AS (
    SELECT topic_partition, record_offset, record_ts,
           CASE WHEN v = '' THEN ['']
                WHEN regexp_matches(v, '^[^A-Za-z0-9_]') AND len(words) > 0 THEN list_concat([''], words)
                ELSE words END AS words
    FROM pieces
), word_rows AS (
    SELECT topic_partition, record_offset, record_ts, CAST(g.i - 1 AS INTEGER) AS pos, words[g.i] AS word
    FROM tokens, LATERAL (SELECT unnest(range(1, len(words) + 1)) AS i) AS g
)
"""

WORD_COUNT = LINE_WORDS + """
SELECT word, count(*) AS count FROM word_rows GROUP BY word
"""

TOKENIZE_LINES = LINE_WORDS + """
SELECT topic_partition, record_offset, pos, word FROM word_rows
"""

WORD_COUNT_CHANGELOG = LINE_WORDS + """
SELECT topic_partition, record_offset, pos, word,
       count(*) OVER (PARTITION BY word ORDER BY record_ts, topic_partition, record_offset, pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM word_rows
"""

WORD_COUNT_BY_HOUR = LINE_WORDS + """
SELECT date_trunc('hour', record_ts) AS window_start, word, count(*) AS count
FROM word_rows GROUP BY 1, 2
"""

TOP_WORDS = LINE_WORDS + """
SELECT CAST(row_number() OVER (ORDER BY count DESC, encode(word) ASC) AS INTEGER) AS rank, word, count
FROM (SELECT word, count(*) AS count FROM word_rows GROUP BY word)
QUALIFY rank <= 100
"""

WORD_COUNT_WIRE_ENCODE = LINE_WORDS + """
SELECT encode(word) AS key, from_hex(lpad(to_hex(count(*)), 16, '0')) AS value
FROM word_rows GROUP BY word
"""
