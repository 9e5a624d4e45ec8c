"""DuckDB restatements of the template queries (see ``modsift.plans.templates``).

``template_match`` is computed literally: for every message, document
frequencies are counted over that message plus all templates, vectors are
weighted and normalised, and cosines are taken.
"""

from modsift.plans.sql_parts import MESSAGES, normalize

DOCS_CTE = f"""
docs AS (
  SELECT 'message' AS source, message_id AS doc_id, {normalize('content')} AS nz FROM ({MESSAGES})
  UNION ALL
  SELECT 'template', CAST(template_idx AS BIGINT), {normalize('text')} FROM scam_templates
),
words AS (
  SELECT source, doc_id, ' ' || w || ' ' AS p FROM (SELECT source, doc_id, unnest(string_split(nz, ' ')) AS w FROM docs)
  WHERE w <> ''
),
grams AS (
  SELECT source, doc_id, unnest(list_transform(range(1, length(p) - n + 2), lambda i: substring(p, i, n))) AS g
  FROM words, (VALUES (3), (4), (5)) v(n) WHERE length(p) > n
  UNION ALL
  SELECT source, doc_id, p FROM words WHERE length(p) <= 5
),
tf AS (SELECT source, doc_id, g, count(*) AS c FROM grams GROUP BY ALL)"""

TEMPLATE_CATALOG_SQL = f"SELECT template_idx, category, text, {normalize('text')} AS normalized FROM scam_templates"

CHAR_WB_NGRAMS_SQL = f"WITH {DOCS_CTE} SELECT source, doc_id, g AS ngram, c AS count FROM tf"

TEMPLATE_MATCH_SQL = f"""
WITH {DOCS_CTE},
nt AS (SELECT count(*) AS t FROM scam_templates),
ttf AS (SELECT doc_id AS tid, g, c FROM tf WHERE source = 'template'),
mtf AS (SELECT doc_id AS mid, g, c FROM tf WHERE source = 'message'),
df_t AS (SELECT g, count(*) AS df FROM ttf GROUP BY g),
msgs AS (SELECT doc_id AS mid, nz FROM docs WHERE source = 'message'),
active AS (SELECT DISTINCT mid FROM mtf),
mvec AS (
  SELECT m.mid, m.g, m.c * (ln((2.0 + nt.t) / (1 + coalesce(d.df, 0) + 1)) + 1) AS w
  FROM mtf m LEFT JOIN df_t d USING (g), nt
),
mnorm AS (SELECT mid, sqrt(sum(w * w)) AS norm FROM mvec GROUP BY mid),
tvec AS (
  SELECT a.mid, t.tid, t.g,
    t.c * (ln((2.0 + nt.t) / (1 + d.df + CASE WHEN m.g IS NULL THEN 0 ELSE 1 END)) + 1) AS w
  FROM active a CROSS JOIN ttf t JOIN df_t d USING (g) LEFT JOIN mtf m ON m.mid = a.mid AND m.g = t.g, nt
),
tnorm AS (SELECT mid, tid, sqrt(sum(w * w)) AS norm FROM tvec GROUP BY mid, tid),
dots AS (
  SELECT tv.mid, tv.tid, sum(tv.w * mv.w) AS dot
  FROM tvec tv JOIN mvec mv ON mv.mid = tv.mid AND mv.g = tv.g GROUP BY tv.mid, tv.tid
),
sims AS (
  SELECT a.mid, s.template_idx AS tid,
    round(coalesce(d.dot / (mn.norm * tn.norm), 0.0), 6) AS sim
  FROM active a CROSS JOIN scam_templates s
  LEFT JOIN dots d ON d.mid = a.mid AND d.tid = s.template_idx
  LEFT JOIN tnorm tn ON tn.mid = a.mid AND tn.tid = s.template_idx
  JOIN mnorm mn ON mn.mid = a.mid
),
best AS (SELECT * FROM sims QUALIFY row_number() OVER (PARTITION BY mid ORDER BY sim DESC, tid) = 1)
SELECT m.mid AS message_id, coalesce(b.sim, 0.0) AS max_similarity, CAST(b.tid AS INTEGER) AS matched_template_idx,
  s.category AS matched_category,
  CASE WHEN coalesce(b.sim, 0) >= 0.24 THEN ['similar_to_known_scam_template', 'highly_similar_to_known_scam_template']
       WHEN coalesce(b.sim, 0) >= 0.18 THEN ['similar_to_known_scam_template'] ELSE []::VARCHAR[] END AS reasons
FROM msgs m LEFT JOIN best b ON b.mid = m.mid LEFT JOIN scam_templates s ON s.template_idx = b.tid
"""
