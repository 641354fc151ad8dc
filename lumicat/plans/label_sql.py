"""Reference SQL (DuckDB dialect) for the label-file and stored-score jobs.

Each constant states what one job returns, over tables registered under
their own names; tests compare the Spark jobs with them.
"""

CLASS_ASSIGNMENTS_SQL = r"""
WITH l AS (
  SELECT DISTINCT file_name, line_no, regexp_replace(line, '\r$', '') AS t FROM class_map_lines
), p AS (
  SELECT file_name, line_no,
    CASE WHEN regexp_matches(t, '^\s*target_class:\s*(-?[0-9]+)\s*$')
         THEN CAST(regexp_extract(t, '^\s*target_class:\s*(-?[0-9]+)\s*$', 1) AS INTEGER) END AS set_node,
    CASE WHEN regexp_matches(t, '^\s*target_class_string:\s*"([^"]*)"\s*$')
         THEN regexp_extract(t, '^\s*target_class_string:\s*"([^"]*)"\s*$', 1) END AS uid
  FROM l WHERE NOT regexp_matches(t, '^\s*(#.*)?$')
), c AS (
  SELECT file_name, line_no, uid,
    last_value(set_node IGNORE NULLS) OVER (PARTITION BY file_name ORDER BY line_no
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS node_id
  FROM p
)
SELECT file_name, line_no, node_id, uid FROM c WHERE uid IS NOT NULL AND node_id IS NOT NULL
"""

LABEL_LINES_SQL = r"""
SELECT line_no,
  CASE WHEN strpos(line, chr(9)) > 0 THEN split_part(line, chr(9), 1) ELSE regexp_replace(line, '\r$', '') END AS uid,
  CASE WHEN strpos(line, chr(9)) > 0 THEN regexp_extract(line, '^[^\t]*\t([^\t\r]*)', 1) ELSE '' END AS label
FROM (SELECT DISTINCT file_name, line_no, line FROM label_text_lines) d
WHERE NOT regexp_matches(line, '^\s*$')
"""


def class_map_sql(file_name: str = "classes_v1.pbtxt") -> str:
    return f"""
SELECT CAST(node_id AS INTEGER) AS node_id, arg_max(uid, line_no) AS uid
FROM ({CLASS_ASSIGNMENTS_SQL}) a WHERE file_name = '{file_name}' GROUP BY node_id
"""


LABEL_TEXT_SQL = f"SELECT uid, arg_max(label, line_no) AS label FROM ({LABEL_LINES_SQL}) x GROUP BY uid"

CLASS_MAP_SCAN_SQL = class_map_sql("classes_v1.pbtxt")

CLASS_MAP_CONFLICTS_SQL = f"""
SELECT file_name, CAST(node_id AS INTEGER) AS node_id, CAST(count(*) AS INTEGER) AS n_assignments,
  CAST(count(DISTINCT uid) AS INTEGER) AS n_uids, arg_max(uid, line_no) AS kept_uid
FROM ({CLASS_ASSIGNMENTS_SQL}) a GROUP BY file_name, node_id HAVING count(*) >= 2
"""

LABEL_TEXT_CONFLICTS_SQL = f"""
SELECT uid, CAST(count(*) AS INTEGER) AS n_lines, CAST(count(DISTINCT label) AS INTEGER) AS n_labels,
  arg_max(label, line_no) AS kept_label
FROM ({LABEL_LINES_SQL}) x GROUP BY uid HAVING count(*) >= 2
"""

DICTIONARY_SQL = f"""
SELECT m.node_id, t.label AS tag FROM ({class_map_sql()}) m JOIN ({LABEL_TEXT_SQL}) t ON m.uid = t.uid
"""

LABEL_INTEGRITY_V2_SQL = f"""
SELECT m.node_id, m.uid FROM ({class_map_sql('classes_v2.pbtxt')}) m
WHERE m.uid NOT IN (SELECT uid FROM ({LABEL_TEXT_SQL}) t)
"""

# Scores ranked inside each row: NaN highest, then higher score, ties to the higher node.
RANKED_SCORES_SQL = """
SELECT s.image_url, s.model_version, s.scored_at, u.pos - 1 AS node_id, u.v AS score,
  row_number() OVER (PARTITION BY s.image_url, s.model_version, s.scored_at
                     ORDER BY CASE WHEN isnan(u.v) THEN 1 ELSE 0 END DESC, u.v DESC, u.pos DESC) AS rank
FROM (SELECT DISTINCT image_url, model_version, scored_at, scores FROM image_scores WHERE scores IS NOT NULL) s,
  LATERAL (SELECT unnest(s.scores) AS v, generate_subscripts(s.scores, 1) AS pos) u
"""

TOP1_LABEL_SQL = f"""
SELECT r.image_url, r.model_version, r.scored_at, CAST(r.node_id AS INTEGER) AS node_id, r.score,
  coalesce(d.tag, '') AS tag
FROM ({RANKED_SCORES_SQL}) r LEFT JOIN ({DICTIONARY_SQL}) d ON d.node_id = r.node_id
WHERE r.rank = 1
"""

TOPK_LABELS_SQL = f"""
SELECT r.image_url, r.model_version, r.scored_at, CAST(r.rank AS INTEGER) AS rank,
  CAST(r.node_id AS INTEGER) AS node_id, r.score, coalesce(d.tag, '') AS tag
FROM ({RANKED_SCORES_SQL}) r LEFT JOIN ({DICTIONARY_SQL}) d ON d.node_id = r.node_id
WHERE r.rank <= 5
"""

LATEST_V1_SQL = """
SELECT image_url, arg_max(scores, scored_at) AS scores, max(scored_at) AS scored_at
FROM (SELECT DISTINCT image_url, model_version, scored_at, scores FROM image_scores) s
WHERE model_version = 'v1' AND scores IS NOT NULL AND len(scores) > 0
GROUP BY image_url
"""

LATEST_V1_TAG_SQL = f"""
SELECT t.image_url, t.tag FROM ({TOP1_LABEL_SQL}) t JOIN ({LATEST_V1_SQL}) l
  ON t.image_url = l.image_url AND t.scored_at = l.scored_at AND t.model_version = 'v1'
"""

TOPK_LABELS_FOR_CATALOG_SQL = f"""
WITH ranked AS (
  SELECT r.image_url, r.rank, r.node_id, r.score, coalesce(d.tag, '') AS tag
  FROM ({RANKED_SCORES_SQL}) r
  JOIN ({LATEST_V1_SQL}) l ON r.image_url = l.image_url AND r.scored_at = l.scored_at AND r.model_version = 'v1'
  LEFT JOIN ({DICTIONARY_SQL}) d ON d.node_id = r.node_id
  WHERE r.rank <= 3
)
SELECT c.id, CAST(r.rank AS INTEGER) AS rank, CAST(r.node_id AS INTEGER) AS node_id, r.score, r.tag
FROM (SELECT DISTINCT id, image_url FROM product_images) c JOIN ranked r ON c.image_url = r.image_url
"""

LABEL_DISTRIBUTION_SQL = f"""
SELECT t.tag, count(*) AS catalog_rows, count(DISTINCT c.image_url) AS images
FROM product_images c JOIN ({LATEST_V1_TAG_SQL}) t ON c.image_url = t.image_url
GROUP BY t.tag
"""

TOP1_LABEL_BY_CATEGORY_SQL = f"""
WITH ids AS (SELECT DISTINCT id, image_url, category_name FROM product_images),
counts AS (
  SELECT i.category_name, t.tag, count(*) AS ids FROM ids i JOIN ({LATEST_V1_TAG_SQL}) t ON i.image_url = t.image_url
  WHERE t.tag <> '' GROUP BY i.category_name, t.tag
)
SELECT category_name, tag, ids FROM (
  SELECT *, row_number() OVER (PARTITION BY category_name ORDER BY ids DESC, tag) AS rn FROM counts
) WHERE rn = 1
"""

UNMAPPED_TOP_NODES_SQL = f"""
SELECT t.model_version, t.node_id, count(DISTINCT t.image_url) AS images
FROM ({TOP1_LABEL_SQL}) t WHERE t.node_id NOT IN (SELECT node_id FROM ({DICTIONARY_SQL}) d)
GROUP BY t.model_version, t.node_id
"""

MODEL_VERSION_COMPARE_SQL = f"""
WITH ok AS (
  SELECT DISTINCT image_url, model_version, scored_at, scores FROM image_scores
  WHERE scores IS NOT NULL AND len(scores) = 256 AND model_version IN ('v1', 'v2')
), latest AS (
  SELECT image_url, model_version, max(scored_at) AS scored_at FROM ok GROUP BY image_url, model_version
), best AS (
  SELECT r.image_url, r.model_version, r.node_id, r.score FROM ({RANKED_SCORES_SQL}) r
  JOIN latest l USING (image_url, model_version, scored_at) WHERE r.rank = 1
)
SELECT a.image_url, CAST(a.node_id AS INTEGER) AS v1_node, a.score AS v1_score,
  CAST(b.node_id AS INTEGER) AS v2_node, b.score AS v2_score, a.node_id = b.node_id AS agree
FROM best a JOIN best b ON a.image_url = b.image_url AND a.model_version = 'v1' AND b.model_version = 'v2'
"""

SCORE_VECTOR_VALIDATION_SQL = """
SELECT image_url, model_version, scored_at,
  CAST(CASE WHEN scores IS NULL THEN NULL ELSE len(scores) END AS INTEGER) AS n_scores,
  CASE WHEN scores IS NULL THEN 'null_scores'
       WHEN len(scores) <> 256 THEN 'wrong_length'
       WHEN list_bool_or(list_transform(scores, lambda x: isnan(x))) THEN 'nan_score'
       WHEN list_bool_or(list_transform(scores, lambda x: x < 0)) THEN 'negative_score'
       WHEN abs(list_sum(list_transform(scores, lambda x: CAST(x AS DOUBLE))) - 1.0) > 0.001 THEN 'bad_sum'
  END AS problem
FROM (SELECT DISTINCT image_url, model_version, scored_at, scores FROM image_scores) s
"""

EMBEDDING_VALIDATION_SQL = """
SELECT image_url, model_version, scored_at,
  CASE WHEN problem IS NULL THEN sqrt(list_sum(list_transform(features, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE)))) END AS norm,
  problem
FROM (
  SELECT *, CASE WHEN features IS NULL THEN 'null_features'
       WHEN len(features) <> 64 THEN 'wrong_length'
       WHEN list_bool_or(list_transform(features, lambda x: isnan(x) OR isinf(x))) THEN 'non_finite' END AS problem
  FROM (SELECT DISTINCT image_url, model_version, scored_at, features FROM image_scores) s
) t
"""

LABEL_CONFIDENCE_PROFILE_SQL = f"""
SELECT model_version,
  CAST(CASE WHEN isnan(score) THEN NULL ELSE least(greatest(floor(CAST(score AS DOUBLE) * 10), 0), 9) END AS INTEGER) AS bucket,
  count(*) AS rows
FROM ({TOP1_LABEL_SQL}) t GROUP BY ALL
"""

SEARCH_VECTORS_SQL = """
WITH s AS (
  SELECT DISTINCT image_url, model_version, scored_at, features FROM image_scores
  WHERE model_version = 'v1' AND features IS NOT NULL AND len(features) = 64
    AND NOT list_bool_or(list_transform(features, lambda x: x IS NULL OR isnan(x) OR isinf(x)))
    AND list_sum(list_transform(features, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE))) > 0
)
SELECT image_url, CAST(arg_max(features, scored_at) AS DOUBLE[]) AS f FROM s GROUP BY image_url
"""

COSINE_PAIRS_SQL = f"""
SELECT a.image_url, b.image_url AS neighbour_url,
  list_dot_product(a.f, b.f) / (sqrt(list_dot_product(a.f, a.f)) * sqrt(list_dot_product(b.f, b.f))) AS cosine
FROM ({SEARCH_VECTORS_SQL}) a JOIN ({SEARCH_VECTORS_SQL}) b ON a.image_url <> b.image_url
"""

SIMILAR_PRODUCTS_EXACT_SQL = f"""
SELECT image_url, CAST(rank AS INTEGER) AS rank, neighbour_url, cosine FROM (
  SELECT *, row_number() OVER (PARTITION BY image_url ORDER BY cosine DESC, neighbour_url) AS rank
  FROM ({COSINE_PAIRS_SQL}) p
) r WHERE rank <= 5
"""

NEAR_DUPLICATE_IMAGES_SQL = f"""
SELECT image_url AS url_a, neighbour_url AS url_b, cosine FROM ({COSINE_PAIRS_SQL}) p
WHERE image_url < neighbour_url AND cosine >= 0.999
"""
