"""DuckDB restatements of the training-data queries (see ``modsift.plans.dataset``).

Which rows a seeded split or downsample picks is not fixed, so only the
queries whose result is fully determined by the data are restated; sizes of
the split are (they follow from the class counts alone).
"""

from modsift.plans.feedback_sql import EVENTS_CTE
from modsift.plans.sql_parts import WS, blank, strip

LABEL = f"""CASE WHEN lower({strip('lable')}) IN ('1','true','yes','y','scam','phishing','phish','malicious') THEN 1
   WHEN lower({strip('lable')}) IN ('0','false','no','n','not scam','not_scam','safe','ham','benign','normal') THEN 0
   END"""
DEDUP_KEY = f"trim(regexp_replace(lower(coalesce(msg_content, '')), '{WS}+', ' ', 'g'))"

PREP_CTE = f"""
cleaned AS (
  SELECT row_id, msg_content AS text, CAST({LABEL} AS INTEGER) AS label, msg_timestamp, usr_joined_at,
    time_since_join, message_length, word_count, has_link, has_mention, num_roles, {DEDUP_KEY} AS k
  FROM labelled_messages
  WHERE msg_content IS NOT NULL AND ({LABEL}) IS NOT NULL AND NOT {blank('msg_content')}
),
deduped AS (SELECT * FROM cleaned QUALIFY row_number() OVER (PARTITION BY k ORDER BY row_id) = 1),
class_n AS (SELECT label, count(*) AS n FROM deduped GROUP BY label),
total AS (SELECT sum(n) AS n, CAST(floor(sum(n) * 0.7 + 1e-9) AS BIGINT) AS n_train FROM class_n),
train_alloc AS (
  SELECT c.label, c.n, t.n_train * c.n / t.n AS exact, floor(t.n_train * c.n / t.n) AS base FROM class_n c, total t
),
train_sizes AS (
  SELECT label, n, CAST(base + CASE WHEN row_number() OVER (ORDER BY exact - base DESC, label)
                                  <= (SELECT n_train FROM total) - sum(base) OVER () THEN 1 ELSE 0 END AS BIGINT)
    AS n_tr
  FROM train_alloc
),
hold AS (SELECT label, n - n_tr AS h, n_tr FROM train_sizes),
val_total AS (SELECT CAST(floor(sum(h) / 2) AS BIGINT) AS v, sum(h) AS hsum FROM hold),
val_alloc AS (
  SELECT h.label, h.h, h.n_tr, v.v * h.h / v.hsum AS exact, floor(v.v * h.h / v.hsum) AS base FROM hold h, val_total v
),
split_sizes AS (
  SELECT label, n_tr, h,
    CAST(base + CASE WHEN row_number() OVER (ORDER BY exact - base DESC, label)
                      <= (SELECT v FROM val_total) - sum(base) OVER () THEN 1 ELSE 0 END AS BIGINT) AS n_val
  FROM val_alloc
)"""

LOAD_LABELLED_DATASET_SQL = """
SELECT row_id, msg_content AS text, lable AS label, msg_timestamp, usr_joined_at, time_since_join, message_length,
  word_count, has_link, has_mention, num_roles
FROM labelled_messages
"""

LABEL_TO_BINARY_SQL = f"SELECT row_id, CAST({LABEL} AS INTEGER) AS binary_label FROM labelled_messages"

DEDUP_KEY_SQL = f"SELECT row_id, {DEDUP_KEY} AS dedup_key FROM labelled_messages"

CLEAN_DATASET_SQL = f"WITH {PREP_CTE} SELECT * EXCLUDE (k) FROM cleaned"

DEDUP_FIRST_SQL = f"WITH {PREP_CTE} SELECT * EXCLUDE (k) FROM deduped"

DATASET_STATS_SQL = f"""
WITH {PREP_CTE}
SELECT (SELECT count(*) FROM labelled_messages) AS total_rows_before_cleaning,
  (SELECT count(*) FROM deduped) AS total_rows_after_cleaning,
  (SELECT count(*) FROM cleaned) - (SELECT count(*) FROM deduped) AS duplicate_rows_removed,
  (SELECT count(*) FROM deduped WHERE label = 1) AS positive_count,
  (SELECT count(*) FROM deduped WHERE label = 0) AS negative_count,
  CASE WHEN (SELECT count(*) FROM deduped) = 0 THEN 0.0
       ELSE round_even(100.0 * (SELECT count(*) FROM deduped WHERE label = 1) / (SELECT count(*) FROM deduped), 4)
       END AS positive_percentage,
  CASE WHEN (SELECT count(*) FROM deduped) = 0 THEN 0.0
       ELSE round_even(100.0 * (SELECT count(*) FROM deduped WHERE label = 0) / (SELECT count(*) FROM deduped), 4)
       END AS negative_percentage
"""

SPLIT_CLASS_COUNTS_SQL = f"""
WITH {PREP_CTE}
SELECT 'train' AS split, label, n_tr AS rows FROM split_sizes WHERE n_tr > 0
UNION ALL SELECT 'validation', label, n_val FROM split_sizes WHERE n_val > 0
UNION ALL SELECT 'test', label, h - n_val FROM split_sizes WHERE h - n_val > 0
"""

CLASS_WEIGHTS_SQL = f"""
WITH {PREP_CTE}
SELECT label, n_tr AS rows, (SELECT sum(n_tr) FROM split_sizes) / (2.0 * n_tr) AS weight FROM split_sizes
"""

TRAINING_FRAME_SQL = f"""
WITH {PREP_CTE}
SELECT row_id, coalesce(text, '') AS text, label,
  CASE WHEN isnan(TRY_CAST({strip('time_since_join')} AS DOUBLE)) THEN NULL
       ELSE TRY_CAST({strip('time_since_join')} AS DOUBLE) END AS time_since_join,
  CAST(message_length AS DOUBLE) AS message_length, CAST(word_count AS DOUBLE) AS word_count,
  CAST(has_link AS DOUBLE) AS has_link, CAST(has_mention AS DOUBLE) AS has_mention,
  CAST(num_roles AS DOUBLE) AS num_roles
FROM deduped
"""

WORD_NGRAMS_SQL = f"""
WITH {PREP_CTE},
toks AS (SELECT row_id, regexp_extract_all(lower(coalesce(text, '')), '[\\pL\\pN_]{{2,}}') AS t FROM deduped),
grams AS (
  SELECT row_id, unnest(t) AS gram FROM toks
  UNION ALL
  SELECT row_id, unnest(list_transform(range(2, len(t) + 1), lambda i: t[i - 1] || ' ' || t[i])) FROM toks
)
SELECT row_id, gram, count(*) AS count FROM grams GROUP BY row_id, gram
"""

CHAR_NGRAMS_SQL = f"""
WITH {PREP_CTE},
s AS (SELECT row_id, regexp_replace(lower(coalesce(text, '')), '{WS}{WS}+', ' ', 'g') AS s FROM deduped),
grams AS (
  SELECT row_id, unnest(list_transform(range(1, length(s) - n + 2), lambda i: substring(s, i, n))) AS gram
  FROM s, (VALUES (3), (4), (5)) v(n) WHERE length(s) >= n
)
SELECT row_id, gram, count(*) AS count FROM grams GROUP BY row_id, gram
"""

FEEDBACK_AUGMENTED_DATASET_SQL = f"""
WITH {PREP_CTE}, {EVENTS_CTE},
rows_in AS (
  SELECT 'corpus' AS source, row_id AS origin_id, text, label, 0 AS source_rank FROM cleaned
  UNION ALL
  SELECT 'feedback', id, text, label, 1 FROM records
  WHERE label_source = 'moderator_confirmed' AND review_status = 'confirmed' AND label IS NOT NULL
),
keyed AS (
  SELECT *, trim(regexp_replace(lower(coalesce(text, '')), '{WS}+', ' ', 'g')) AS key FROM rows_in
  WHERE NOT {blank('text')}
)
SELECT source, origin_id, text, label FROM keyed
QUALIFY row_number() OVER (PARTITION BY key ORDER BY source_rank, origin_id) = 1
"""
