"""Reference SQL (DuckDB dialect) for catalog, change-feed, enriched-table and transport jobs."""

REMOTE = "(starts_with({c}, 'http://') OR starts_with({c}, 'https://'))"
FILE_URI = (
    "CASE WHEN starts_with({c}, 'file:///') THEN 'file:/' || substr({c}, 9) "
    "WHEN starts_with({c}, 'file:/') THEN {c} WHEN starts_with({c}, '/') THEN 'file:' || {c} END"
)
HOST = "CASE WHEN strpos({c}, '://') > 0 THEN lower(regexp_extract({c}, '://([^/?#]*)', 1)) END"


def remote(c: str) -> str:
    return REMOTE.format(c=c)


def file_uri(c: str) -> str:
    return FILE_URI.format(c=c)


def host(c: str) -> str:
    return HOST.format(c=c)


DISTINCT_IMAGE_WORK_UNITS_SQL = f"""
SELECT image_url, {remote('image_url')} AS is_remote, count(*) AS catalog_rows, count(DISTINCT product_id) AS products
FROM product_images WHERE image_url IS NOT NULL GROUP BY image_url
"""

IMAGE_SOURCE_ROUTE_SQL = f"""
SELECT DISTINCT image_url, {remote('image_url')} AS is_remote FROM product_images WHERE image_url IS NOT NULL
"""

VALIDATE_CATALOG_ROWS_SQL = r"""
SELECT id, image_url, reason IS NULL AS valid, reason FROM (
  SELECT id, image_url,
    CASE WHEN image_url IS NULL THEN 'null_location'
         WHEN regexp_matches(image_url, '^\s*$') THEN 'blank_location'
         WHEN strpos(image_url, '://') > 0 AND NOT (starts_with(image_url, 'http://') OR starts_with(image_url, 'https://')
              OR starts_with(image_url, 'file:')) THEN 'unsupported_scheme'
         WHEN strpos(image_url, '://') = 0 AND NOT starts_with(image_url, '/') AND NOT starts_with(image_url, 'file:')
              THEN 'relative_path'
    END AS reason
  FROM product_images
) t
"""

LOCATION_ALLOW_LIST_SQL = f"""
SELECT id, image_url, coalesce(
  ({remote('image_url')} AND {host('image_url')} IN ('img.shopcdn.example', 'img1.shopcdn.example',
     'img2.shopcdn.example', 'img3.shopcdn.example', 'img4.shopcdn.example', 'img5.shopcdn.example'))
  OR (NOT {remote('image_url')} AND starts_with({file_uri('image_url')}, 'file:/mnt/catalog/images/')
      AND NOT list_contains(string_split({file_uri('image_url')}, '/'), '..')),
  false) AS allowed
FROM (SELECT DISTINCT id, image_url FROM product_images) c
"""

PRODUCT_IMAGE_ROLLUP_SQL = r"""
SELECT product_id, count(DISTINCT id) AS ids,
  count(DISTINCT CASE WHEN image_url IS NOT NULL AND NOT regexp_matches(image_url, '^\s*$') THEN image_url END) AS locations,
  count(DISTINCT CASE WHEN image_url IS NULL OR regexp_matches(image_url, '^\s*$') THEN id END) AS missing_location_ids,
  count(DISTINCT category_name) AS categories
FROM product_images GROUP BY product_id
"""

LATEST_CHANGE_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) AS rn
  FROM (SELECT DISTINCT * FROM image_changes) d
) t WHERE rn = 1
"""

CHANGE_FEED_LATEST_STATE_SQL = f"""
SELECT id, change_id, changed_at, image_url, product_id, product_name, product_url, category_name
FROM ({LATEST_CHANGE_SQL}) l WHERE op <> 'D'
"""

LATE_CHANGE_REPORT_SQL = """
SELECT change_id, id, changed_at, ingested_at,
  CAST(floor((epoch_us(ingested_at) - epoch_us(changed_at)) / 1000000.0) AS BIGINT) AS delay_seconds
FROM (SELECT DISTINCT * FROM image_changes) d
WHERE epoch_us(ingested_at) - epoch_us(changed_at) > CAST(86400 AS BIGINT) * 1000000
"""

STALE_ENRICHMENT_REPORT_SQL = """
WITH cat AS (SELECT DISTINCT id, image_url FROM product_images),
st AS (SELECT id, image_url FROM enriched_images),
ids AS (SELECT id FROM cat UNION SELECT id FROM st)
SELECT ids.id,
  CASE WHEN ids.id NOT IN (SELECT id FROM st) THEN 'new'
       WHEN ids.id NOT IN (SELECT id FROM cat) THEN 'removed'
       WHEN NOT EXISTS (SELECT 1 FROM cat c JOIN st s ON c.id = s.id AND c.image_url IS NOT DISTINCT FROM s.image_url
                        WHERE c.id = ids.id) THEN 'location_changed'
       ELSE 'current' END AS status
FROM ids
"""

REENRICH_CHANGED_FILES_SQL = f"""
SELECT c.id, c.image_url, f.path, f.modified_at
FROM (SELECT DISTINCT id, image_url FROM product_images) c
JOIN image_files f ON f.path = {file_uri('c.image_url')}
WHERE NOT coalesce({remote('c.image_url')}, false) AND f.modified_at > TIMESTAMPTZ '2026-04-01 00:00:00+00'
"""

ENRICHED_DUPLICATES_REPORT_SQL = """
SELECT id, sum(n) AS copies, count(*) AS versions FROM (
  SELECT id, image_url, product_id, product_name, product_url, category_name, palette, features, image_labels, count(*) AS n
  FROM enriched_images GROUP BY ALL
) v GROUP BY id HAVING sum(n) >= 2
"""

DEDUPE_ENRICHED_TABLE_SQL = """
SELECT DISTINCT id, image_url, product_id, product_name, product_url, category_name, palette, features, image_labels
FROM enriched_images
"""

# A request chain: at most five redirects are followed, the sixth answer is final.
REDIRECTS_SQL = f"""
WITH RECURSIVE req AS (
  SELECT DISTINCT image_url, image_url AS url, 0 AS hops FROM product_images
  WHERE image_url IS NOT NULL AND {remote('image_url')}
), chain(image_url, url, hops) AS (
  SELECT image_url, url, hops FROM req
  UNION ALL
  SELECT c.image_url, w.location, c.hops + 1 FROM chain c JOIN web_objects w ON w.url = c.url
  WHERE w.status BETWEEN 300 AND 399 AND w.location IS NOT NULL AND c.hops < 5
), last AS (
  SELECT image_url, arg_max(url, hops) AS final_url, max(hops) AS hops FROM chain GROUP BY image_url
)
SELECT l.image_url, l.final_url, CAST(l.hops AS INTEGER) AS hops, w.status AS final_status,
  coalesce(w.status BETWEEN 300 AND 399 AND w.location IS NOT NULL, false) AS too_many, w.body
FROM last l LEFT JOIN web_objects w ON w.url = l.final_url
"""

REDIRECT_RESOLUTION_SQL = f"SELECT image_url, final_url, hops, final_status FROM ({REDIRECTS_SQL}) r"

IMAGE_FETCH_HTTP_SQL = f"""
SELECT image_url, final_status AS status, CASE WHEN error IS NULL THEN body END AS content, error FROM (
  SELECT *, CASE WHEN final_status IS NULL THEN 'no_response'
       WHEN too_many THEN 'too_many_redirects'
       WHEN final_status NOT BETWEEN 200 AND 299 THEN 'http_' || CAST(final_status AS VARCHAR)
       WHEN body IS NULL OR octet_length(body) = 0 THEN 'empty_body'
       WHEN octet_length(body) > 100000 THEN 'too_large' END AS error
  FROM ({REDIRECTS_SQL}) r
) t
"""

IMAGE_READ_FILES_SQL = f"""
SELECT l.image_url, l.path, CASE WHEN f.path IS NOT NULL AND octet_length(f.content) > 0 THEN f.content END AS content,
  CASE WHEN f.path IS NULL THEN 'missing_file' WHEN f.content IS NULL OR octet_length(f.content) = 0 THEN 'empty_file' END AS error
FROM (SELECT DISTINCT image_url, {file_uri('image_url')} AS path FROM product_images
      WHERE image_url IS NOT NULL AND NOT {remote('image_url')}) l
LEFT JOIN image_files f ON f.path = l.path
"""

FETCH_STATUS_SUMMARY_SQL = f"""
WITH f AS (SELECT image_url, {host('image_url')} AS host, coalesce(error, 'ok') AS outcome FROM ({IMAGE_FETCH_HTTP_SQL}) x),
n AS (SELECT image_url, count(*) AS catalog_rows FROM product_images GROUP BY image_url)
SELECT f.host, f.outcome, count(DISTINCT f.image_url) AS locations, CAST(sum(n.catalog_rows) AS BIGINT) AS catalog_rows
FROM f LEFT JOIN n ON n.image_url = f.image_url GROUP BY f.host, f.outcome
"""

COLOUR_SEARCH_SQL = """
WITH p AS (
  SELECT id, CAST(json(palette) AS INTEGER[][]) AS pal FROM enriched_images
  WHERE palette IS NOT NULL AND json_valid(palette)
    AND json_type(palette) = 'ARRAY'
), c AS (
  SELECT id, unnest(pal) AS col FROM p
  WHERE list_bool_and(list_transform(pal, lambda x: len(x) = 3 AND list_bool_and(list_transform(x, lambda v: v IS NOT NULL))))
)
SELECT id, min(d) AS distance FROM (
  SELECT id, sqrt(pow(col[1] - 200.0, 2) + pow(col[2] - 40.0, 2) + pow(col[3] - 40.0, 2)) AS d FROM c
) x WHERE d <= 40 GROUP BY id
"""
