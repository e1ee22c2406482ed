"""Reference SQL (DuckDB dialect) stating what several jobs return, over tables registered
as views under their own names. Tests run these next to the Spark jobs and compare."""

# Class of each distinct export record under the linear model (classify_posts).
# Lower-casing follows the full Unicode mapping, where capital I with dot above becomes
# 'i' plus a combining dot (a mark, so it ends a letter run); DuckDB's lower() maps it to
# a plain 'i', so the SQL spells that one mapping out first.
CLASSIFY_POSTS_SQL = r"""
WITH p AS (
  SELECT source_file, line_no, any_value(post_id) AS post_id, any_value(body) AS body
  FROM posts GROUP BY source_file, line_no),
t AS (
  SELECT source_file, line_no,
         unnest(regexp_extract_all(lower(replace(coalesce(body, ''), 'İ', 'i̇')),
                                   '\p{L}+')[1:510]) AS token
  FROM p),
s AS (
  SELECT t.source_file, t.line_no, w.class_id, sum(w.weight) AS w
  FROM t JOIN class_weights w ON w.token = t.token GROUP BY ALL),
sc AS (
  SELECT p.source_file, p.line_no, p.post_id, c.class_id, c.class_name,
         c.bias + coalesce(s.w, 0) AS score
  FROM p CROSS JOIN emotion_classes c
  LEFT JOIN s ON s.source_file = p.source_file AND s.line_no = p.line_no
             AND s.class_id = c.class_id)
SELECT source_file, line_no, trim(any_value(post_id)) AS post_id,
       first(class_id ORDER BY score DESC, class_id) AS sentiment,
       first(class_name ORDER BY score DESC, class_id) AS class_name
FROM sc GROUP BY source_file, line_no
"""

# The ten accounts with the most distinct records, case-folded (top_posters).
TOP_POSTERS_SQL = r"""
WITH p AS (SELECT DISTINCT source_file, line_no, lower(user_name) AS user_key
           FROM posts WHERE user_name IS NOT NULL),
c AS (SELECT user_key, count(*) AS posts FROM p GROUP BY user_key)
SELECT CAST(row_number() OVER (ORDER BY posts DESC, user_key) AS INTEGER) AS rank, user_key, posts
FROM c QUALIFY rank <= 10
"""

# Gold class per post by majority of annotators' latest votes (annotation_majority_label).
ANNOTATION_MAJORITY_SQL = r"""
WITH l AS (SELECT DISTINCT * FROM post_labels),
latest AS (SELECT post_id, annotator, first(class_id ORDER BY labelled_at DESC) AS class_id
           FROM l GROUP BY post_id, annotator),
v AS (SELECT post_id, class_id, count(*) AS n FROM latest WHERE class_id IS NOT NULL
      GROUP BY post_id, class_id)
SELECT post_id, first(class_id ORDER BY n DESC, class_id) AS gold_class, sum(n)::BIGINT AS votes,
       max(n) / sum(n) AS agreement
FROM v GROUP BY post_id
"""

# Per topic partition: counts, offset and time ranges, share (topic_partition_skew).
TOPIC_PARTITION_SKEW_SQL = r"""
SELECT topic, "partition", count(*) AS messages, min("offset") AS min_offset,
       max("offset") AS max_offset, min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       count(*) / sum(count(*)) OVER (PARTITION BY topic) AS share
FROM topic_log GROUP BY topic, "partition"
"""

# Offset ranges with no retained message inside each partition (offset_gap_report).
OFFSET_GAP_SQL = r"""
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_log),
g AS (SELECT topic, "partition", "offset",
             lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev
      FROM o)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end,
       "offset" - prev - 1 AS missing
FROM g WHERE "offset" - prev > 1
"""

# Messages more than 10 minutes behind their partition's newest earlier time (late_message_report).
LATE_MESSAGES_SQL = r"""
WITH m AS (
  SELECT topic, "partition", "offset", "timestamp",
         max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM topic_log)
SELECT topic, "partition", "offset", "timestamp", seen,
       epoch_us(seen) - epoch_us("timestamp") AS lateness_us
FROM m WHERE epoch_us(seen) - epoch_us("timestamp") > 600000000
"""

# Ids whose distinct records differ in label or body (post_id_conflicts).
POST_ID_CONFLICTS_SQL = r"""
WITH r AS (SELECT DISTINCT source_file, line_no, trim(post_id) AS post_id, label, body
           FROM posts WHERE post_id IS NOT NULL AND trim(post_id) <> '')
SELECT post_id, count(*) AS "rows",
       count(DISTINCT label) + max(CASE WHEN label IS NULL THEN 1 ELSE 0 END) AS labels,
       count(DISTINCT body) + max(CASE WHEN body IS NULL THEN 1 ELSE 0 END) AS bodies
FROM r GROUP BY post_id
HAVING count(DISTINCT label) + max(CASE WHEN label IS NULL THEN 1 ELSE 0 END) > 1
    OR count(DISTINCT body) + max(CASE WHEN body IS NULL THEN 1 ELSE 0 END) > 1
"""

# Raw messages by how often they were relayed, and orphan tagged messages (relay_completeness).
RELAY_COMPLETENESS_SQL = r"""
WITH raw AS (SELECT topic, "partition", "offset", value FROM topic_log
             WHERE topic = 'raw_posts' AND value IS NOT NULL),
tagged AS (SELECT topic, "partition", "offset", value FROM topic_log
           WHERE topic = 'tagged_posts' AND value IS NOT NULL),
c AS (SELECT value, count(*) AS copies FROM tagged GROUP BY value)
SELECT r.topic, r."partition", r."offset", coalesce(c.copies, 0) AS copies,
       CASE WHEN coalesce(c.copies, 0) = 0 THEN 'missing'
            WHEN c.copies = 1 THEN 'once' ELSE 'repeated' END AS status
FROM raw r LEFT JOIN c ON c.value = 'Processed: '::BLOB || r.value
UNION ALL
SELECT t.topic, t."partition", t."offset", 0 AS copies, 'orphan' AS status
FROM tagged t
WHERE NOT EXISTS (SELECT 1 FROM raw r WHERE 'Processed: '::BLOB || r.value = t.value)
"""

# Messages read and offsets reached per committed batch and partition (batch_progress_report).
BATCH_PROGRESS_SQL = r"""
WITH b AS (SELECT DISTINCT * FROM batch_log),
c AS (SELECT run_name, batch_id, "partition", arg_max(topic, logged_at) AS topic,
             arg_max(start_offset, logged_at) AS s, arg_max(end_offset, logged_at) AS e
      FROM b WHERE committed GROUP BY run_name, batch_id, "partition")
SELECT c.run_name, c.batch_id, c."partition", count(t."offset") AS "rows",
       min(t."offset") AS min_offset, max(t."offset") AS max_offset
FROM c LEFT JOIN topic_log t
  ON t.topic = c.topic AND t."partition" = c."partition" AND t."offset" >= c.s AND t."offset" < c.e
GROUP BY c.run_name, c.batch_id, c."partition"
"""

# Committed position, log end and lag per run and partition (consumer_lag_report).
CONSUMER_LAG_SQL = r"""
WITH b AS (SELECT DISTINCT * FROM batch_log),
p AS (SELECT run_name, topic, "partition",
             max(CASE WHEN committed THEN end_offset END) AS committed_offset
      FROM b GROUP BY run_name, topic, "partition"),
e AS (SELECT topic, "partition", max("offset") + 1 AS log_end FROM topic_log GROUP BY ALL)
SELECT p.run_name, p.topic, p."partition", p.committed_offset, e.log_end,
       (SELECT count(*) FROM topic_log t
        WHERE t.topic = p.topic AND t."partition" = p."partition"
          AND (p.committed_offset IS NULL OR t."offset" >= p.committed_offset)) AS lag_messages
FROM p LEFT JOIN e ON e.topic = p.topic AND e."partition" = p."partition"
"""
