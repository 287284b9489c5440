"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a standalone query over the input tables registered as
views under their table names, with the default run parameters (window
2024-09-01 00:00:00 to 2025-01-15 12:00:00 UTC).  The test suite runs them
with DuckDB and compares the results with the Spark jobs.

DuckDB's regex engine has no look-around and an ASCII ``\\b``, so the
watchlist patterns are rewritten for it: a ``\\b`` at the edge of a pattern
becomes "text edge or a character that is not a letter, digit or
underscore", a ``\\b`` between two word characters (which can never match)
becomes an impossible match, and ``\\s`` also covers Unicode space
separators.
"""

_NEWS = """
n AS (
  SELECT id, source, title, url, published_at AT TIME ZONE 'UTC' AS published_at,
         content, politician, sentiment
  FROM news
),
w AS (
  SELECT * FROM n
  WHERE published_at BETWEEN TIMESTAMP '2024-09-01 00:00:00' AND TIMESTAMP '2025-01-15 12:00:00'
)"""

_PEOPLE = """
people AS (SELECT name AS politician, entity_pos AS pos FROM watchlist)"""

_LABELS = """
labels AS (
  SELECT name AS politician, entity_pos AS pos FROM watchlist
  UNION ALL
  SELECT 'Mixed', (SELECT count(*) FROM watchlist) + 1
)"""

_DAYS = """
days AS (SELECT DISTINCT CAST(published_at AS DATE) AS day FROM w),
c AS (SELECT CAST(published_at AS DATE) AS day, politician, count(*) AS n FROM w GROUP BY 1, 2),
grid AS (
  SELECT d.day, p.politician, p.pos, coalesce(c.n, 0) AS n
  FROM days d CROSS JOIN people p
  LEFT JOIN c ON c.day = d.day AND c.politician = p.politician
)"""

DATE_WINDOW = "WITH" + _NEWS + "\nSELECT * FROM w"

SCAN_NEWS = "WITH" + _NEWS + "\nSELECT * FROM n"

UNSCORED_ARTICLES = "SELECT id, title, content FROM news WHERE sentiment IS NULL"

DAILY_MENTIONS = (
    "WITH"
    + _NEWS
    + ","
    + _LABELS
    + """,
days AS (SELECT DISTINCT CAST(published_at AS DATE) AS day FROM w),
c AS (SELECT CAST(published_at AS DATE) AS day, politician, count(*) AS n FROM w GROUP BY 1, 2)
SELECT d.day, l.politician, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM days d CROSS JOIN labels l
LEFT JOIN c ON c.day = d.day AND c.politician = l.politician"""
)

_TIMELINE = (
    "WITH"
    + _NEWS
    + ","
    + _PEOPLE
    + ","
    + _DAYS
    + """,
tl AS (
  SELECT day, politician, pos,
         CAST(CASE WHEN count(*) OVER w3 = 3 THEN avg(n) OVER w3 END AS DOUBLE) AS mean
  FROM grid
  WINDOW w3 AS (PARTITION BY politician ORDER BY day ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
)"""
)

MENTIONS_TIMELINE = _TIMELINE + "\nSELECT day, politician, mean FROM tl"

STACKED_MENTIONS = (
    _TIMELINE
    + """,
st AS (
  SELECT day, politician, mean,
         CASE WHEN mean IS NOT NULL THEN coalesce(sum(mean) OVER (
           PARTITION BY day ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) END AS lower
  FROM tl
)
SELECT day, politician, mean, lower, lower + mean AS upper FROM st"""
)

CUMULATIVE_MENTIONS = (
    "WITH"
    + _NEWS
    + ","
    + _PEOPLE
    + ","
    + _DAYS
    + """
SELECT day, politician,
       CAST(sum(n) OVER (PARTITION BY politician ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total
FROM grid"""
)

SENTIMENT_TIMELINE = (
    "WITH"
    + _NEWS
    + """,
pn AS (
  SELECT CAST(published_at AS DATE) AS day,
         count(*) FILTER (WHERE sentiment = 'positive') AS p,
         count(*) FILTER (WHERE sentiment = 'negative') AS q
  FROM w WHERE sentiment IN ('positive', 'negative') GROUP BY 1
)
SELECT day,
       CAST(CASE WHEN count(*) OVER w3 = 3 THEN avg(p) OVER w3 END AS DOUBLE) AS positive,
       CAST(CASE WHEN count(*) OVER w3 = 3 THEN avg(q) OVER w3 END AS DOUBLE) AS negative
FROM pn
WINDOW w3 AS (ORDER BY day ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)"""
)

SENTIMENT_SHARE = (
    "WITH"
    + _NEWS
    + """,
s AS (
  SELECT politician, sentiment, count(*) AS n FROM w
  WHERE politician IN (SELECT name FROM watchlist) AND sentiment IS NOT NULL
  GROUP BY 1, 2
)
SELECT politician, sentiment, CAST(n AS BIGINT) AS n,
       CAST(100.0 AS DOUBLE) * n / sum(n) OVER (PARTITION BY politician) AS pct
FROM s"""
)

MONTHLY_MENTIONS = (
    "WITH"
    + _NEWS
    + ","
    + _PEOPLE
    + """,
months AS (SELECT DISTINCT strftime(published_at, '%Y-%m') AS month FROM w),
c AS (SELECT strftime(published_at, '%Y-%m') AS month, politician, count(*) AS n FROM w GROUP BY 1, 2)
SELECT m.month, p.politician, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM months m CROSS JOIN people p
LEFT JOIN c ON c.month = m.month AND c.politician = p.politician"""
)

RECENT_HEATMAP = (
    "WITH"
    + _NEWS
    + ","
    + _PEOPLE
    + """,
r AS (SELECT * FROM w WHERE published_at >= TIMESTAMP '2025-01-15 12:00:00' - INTERVAL 30 DAY),
days AS (SELECT DISTINCT CAST(published_at AS DATE) AS day FROM r),
c AS (SELECT CAST(published_at AS DATE) AS day, politician, count(*) AS n FROM r GROUP BY 1, 2)
SELECT p.politician, d.day, strftime(d.day, '%m-%d') AS day_label, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM days d CROSS JOIN people p
LEFT JOIN c ON c.day = d.day AND c.politician = p.politician"""
)

WEEKDAY_PATTERN = (
    "WITH"
    + _NEWS
    + ","
    + _LABELS
    + """,
wd AS (SELECT CAST(i AS INTEGER) AS weekday_no, dayname(DATE '2024-01-01' + CAST(i - 1 AS INTEGER)) AS weekday
       FROM range(1, 8) t(i)),
c AS (SELECT isodow(published_at) AS weekday_no, politician, count(*) AS n FROM w GROUP BY 1, 2)
SELECT wd.weekday_no, wd.weekday, l.politician, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM wd CROSS JOIN labels l
LEFT JOIN c ON c.weekday_no = wd.weekday_no AND c.politician = l.politician"""
)

HOURLY_PATTERN = (
    "WITH"
    + _NEWS
    + ","
    + _PEOPLE
    + """,
hours AS (SELECT DISTINCT hour(published_at) AS hour FROM w),
c AS (SELECT hour(published_at) AS hour, politician, count(*) AS n FROM w GROUP BY 1, 2)
SELECT CAST(h.hour AS INTEGER) AS hour, p.politician, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM hours h CROSS JOIN people p
LEFT JOIN c ON c.hour = h.hour AND c.politician = p.politician"""
)

TOP_SOURCES = (
    "WITH"
    + _NEWS
    + ","
    + _LABELS
    + """,
t AS (SELECT source, count(*) AS total FROM w GROUP BY 1),
r AS (SELECT source, total, row_number() OVER (ORDER BY total DESC, source) AS rk FROM t),
k AS (SELECT * FROM r WHERE rk <= 20),
c AS (SELECT source, politician, count(*) AS n FROM w GROUP BY 1, 2)
SELECT k.source, CAST(k.rk AS INTEGER) AS rank, CAST(k.total AS BIGINT) AS total, l.politician,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM k CROSS JOIN labels l
LEFT JOIN c ON c.source = k.source AND c.politician = l.politician"""
)

TOP_SOURCES_BY_SENTIMENT = (
    "WITH"
    + _NEWS
    + """,
t AS (
  SELECT source,
         count(*) FILTER (WHERE sentiment = 'positive') AS positive,
         count(*) FILTER (WHERE sentiment = 'negative') AS negative,
         count(*) AS total
  FROM w WHERE sentiment IN ('positive', 'negative') GROUP BY 1
),
r AS (SELECT *, row_number() OVER (ORDER BY total DESC, source) AS rk FROM t)
SELECT source, CAST(rk AS INTEGER) AS rank, CAST(positive AS BIGINT) AS positive,
       CAST(negative AS BIGINT) AS negative, CAST(total AS BIGINT) AS total
FROM r WHERE rk <= 15"""
)

# -- dates -------------------------------------------------------------

NORMALIZE_DATES = """
WITH r AS (SELECT DISTINCT seq, published_raw FROM raw_articles),
s1 AS (SELECT seq, published_raw, regexp_replace(published_raw, 'Z+$', '') AS s FROM r),
s2 AS (SELECT seq, published_raw, CASE WHEN strpos(s, '+') > 0 THEN split_part(s, '+', 1) ELSE s END AS s FROM s1),
s3 AS (SELECT seq, published_raw, CASE WHEN strpos(s, '.') > 0 THEN split_part(s, '.', 1) ELSE s END AS s FROM s2),
p AS (
  SELECT seq, published_raw,
         CASE WHEN published_raw IS NOT NULL AND published_raw <> ''
               AND regexp_full_match(s, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
              THEN try_strptime(s, '%Y-%m-%dT%H:%M:%S') END AS ts
  FROM s3
)
SELECT seq, published_raw, coalesce(ts, TIMESTAMP '2025-01-15 12:00:00') AS published_at, ts IS NULL AS used_fallback
FROM p"""

NORMALIZE_DATES_UTC = """
WITH r AS (SELECT DISTINCT seq, published_raw FROM raw_articles),
m AS (
  SELECT seq, published_raw,
         regexp_full_match(published_raw,
           '([0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})(\\.[0-9]+)?(Z|([+-])([0-9]{2}):([0-9]{2}))?') AS ok,
         regexp_extract(published_raw,
           '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})(\\.[0-9]+)?(Z|([+-])([0-9]{2}):([0-9]{2}))?$',
           ['wall', 'frac', 'zone', 'sign', 'hh', 'mm']) AS g
  FROM r
),
p AS (
  SELECT seq, published_raw,
         CASE WHEN ok THEN try_strptime(g.wall, '%Y-%m-%dT%H:%M:%S')
              - to_seconds((CASE WHEN g.sign = '-' THEN -1 ELSE 1 END)
                  * (coalesce(TRY_CAST(nullif(g.hh, '') AS INTEGER), 0) * 3600
                     + coalesce(TRY_CAST(nullif(g.mm, '') AS INTEGER), 0) * 60)) END AS ts
  FROM m
)
SELECT seq, published_raw, coalesce(ts, TIMESTAMP '2025-01-15 12:00:00') AS published_at, ts IS NULL AS used_fallback
FROM p"""

# -- detection, classification and the append step ---------------------

_WATCHLIST_RE = r"""
wl AS (
  SELECT entity_pos, name,
    '(?i)' || regexp_replace(regexp_replace(regexp_replace(regexp_replace(pattern,
      '([A-Za-z0-9_])\\b([A-Za-z0-9_])', '\1(?:x^)\2', 'g'),
      '(^|[|(])\\b', '\1(?:^|[^\\pL\\pN_])', 'g'),
      '\\b($|[|)])', '(?:$|[^\\pL\\pN_])\1', 'g'),
      '\\s', '[\\s\\p{Z}\\x{85}]', 'g') AS re
  FROM watchlist
),
nwl AS (SELECT count(*) AS k FROM watchlist)"""

_CLASSIFIED = (
    "WITH"
    + _WATCHLIST_RE
    + """,
r AS (SELECT DISTINCT * FROM raw_articles),
t AS (SELECT seq, lower(coalesce(title, '')) || ' ' || lower(coalesce(content, '')) AS text FROM r),
h AS (
  SELECT t.seq, coalesce(list(wl.name ORDER BY wl.entity_pos) FILTER (WHERE regexp_matches(t.text, wl.re)),
                         CAST([] AS VARCHAR[])) AS hits
  FROM t CROSS JOIN wl GROUP BY t.seq
),
cl AS (
  SELECT r.*, h.hits,
         CASE WHEN len(h.hits) = 1 THEN h.hits[1] WHEN len(h.hits) > 1 THEN 'Mixed' END AS label
  FROM r JOIN h USING (seq)
),
k AS (
  SELECT cl.*, CAST(CASE WHEN label = 'Mixed' THEN (SELECT k FROM nwl) + 1
                    ELSE (SELECT entity_pos FROM wl WHERE wl.name = cl.label) END AS INTEGER) AS bucket_rank
  FROM cl WHERE label IS NOT NULL
)"""
)

DETECT_ENTITIES = _CLASSIFIED + "\nSELECT seq, hits FROM h"

CLASSIFY_ARTICLES = _CLASSIFIED + (
    "\nSELECT seq, label, bucket_rank FROM k"
)

CLASSIFY_SEARCH_RESULTS = _CLASSIFIED + (
    "\nSELECT seq, searched AS politician, label AS bucket, bucket_rank FROM k WHERE origin = 'api'"
)

DEDUPE_URLS = _CLASSIFIED + """
SELECT seq, url, label, bucket_rank FROM k
WHERE url IS NULL
   OR seq = (SELECT min_by(k2.seq, (k2.bucket_rank, k2.seq)) FROM k k2 WHERE k2.url = k.url)"""

NEW_ARTICLES = """
SELECT DISTINCT seq, url FROM raw_articles
WHERE url IS NULL OR url NOT IN (SELECT url FROM news WHERE url IS NOT NULL)"""

_LANDED_CANDIDATES = (
    _CLASSIFIED
    + """,
d1 AS (SELECT k.*, regexp_replace(published_raw, 'Z+$', '') AS s FROM k),
d2 AS (SELECT d1.* REPLACE (CASE WHEN strpos(s, '+') > 0 THEN split_part(s, '+', 1) ELSE s END AS s) FROM d1),
d3 AS (SELECT d2.* REPLACE (CASE WHEN strpos(s, '.') > 0 THEN split_part(s, '.', 1) ELSE s END AS s) FROM d2),
cand AS (
  SELECT d3.*,
         coalesce(CASE WHEN published_raw IS NOT NULL AND published_raw <> ''
                        AND regexp_full_match(s, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
                       THEN try_strptime(s, '%Y-%m-%dT%H:%M:%S') END,
                  TIMESTAMP '2025-01-15 12:00:00') AS published_at,
         CASE WHEN origin = 'api' THEN searched ELSE label END AS politician
  FROM d3
)"""
)

_APPEND_BASE = (
    _LANDED_CANDIDATES
    + """,
win AS (
  SELECT * FROM cand
  WHERE url IS NULL
     OR seq = (SELECT min_by(c2.seq, (c2.bucket_rank, c2.seq)) FROM cand c2 WHERE c2.url = cand.url)
),
keep AS (SELECT * FROM win WHERE url IS NULL OR url NOT IN (SELECT url FROM news WHERE url IS NOT NULL))"""
)

APPEND_ARTICLES = (
    _APPEND_BASE
    + """
SELECT CAST((SELECT max(id) FROM news) + row_number() OVER (ORDER BY bucket_rank, seq) AS BIGINT) AS id,
       source, title, url, published_at, content, politician, CAST(NULL AS VARCHAR) AS sentiment
FROM keep"""
)

INGEST_REJECTIONS = (
    _APPEND_BASE
    + """
SELECT seq, url, 'no_person' AS reason FROM r WHERE seq NOT IN (SELECT seq FROM k)
UNION ALL
SELECT seq, url, 'duplicate_in_batch' FROM cand WHERE url IS NOT NULL AND seq NOT IN (SELECT seq FROM win)
UNION ALL
SELECT seq, url, 'already_stored' FROM win
WHERE url IS NOT NULL AND url IN (SELECT url FROM news WHERE url IS NOT NULL)"""
)

STORE_INTEGRITY_CHECK = """
WITH d AS (SELECT url FROM news WHERE url IS NOT NULL GROUP BY url HAVING count(*) > 1),
p AS (
  SELECT id, 'duplicate_url' AS problem FROM news WHERE url IN (SELECT url FROM d)
  UNION
  SELECT id, 'bad_label' FROM news
  WHERE politician IS NOT NULL AND politician NOT IN (SELECT name FROM watchlist) AND politician <> 'Mixed'
  UNION
  SELECT id, 'bad_sentiment' FROM news
  WHERE sentiment IS NOT NULL AND sentiment NOT IN ('positive', 'neutral', 'negative')
  UNION
  SELECT id, 'null_field' FROM news
  WHERE source IS NULL OR title IS NULL OR published_at IS NULL OR content IS NULL OR politician IS NULL
)
SELECT id, problem FROM p"""

# -- search windows, API results and the archive -----------------------

BACKFILL_WINDOWS = """
SELECT name AS entity, entity_pos, query, CAST(m AS DATE) AS month_start, last_day(CAST(m AS DATE)) AS month_end
FROM watchlist, generate_series(TIMESTAMP '2024-09-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) g(m)"""

KEYWORD_SEARCH = """
WITH wl AS (
  SELECT name AS entity, entity_pos,
         lower(CASE WHEN length(query) >= 2 AND starts_with(query, '"') AND ends_with(query, '"')
                    THEN substr(query, 2, length(query) - 2) ELSE query END) AS phrase
  FROM watchlist
),
a AS (
  SELECT seq, published_at AT TIME ZONE 'UTC' AS ts, lower(title) AS lt, lower(content) AS lc
  FROM archive WHERE lang IN ('en', 'ru')
),
m AS (
  SELECT wl.entity, CAST(date_trunc('month', a.ts) AS DATE) AS month_start, a.ts, a.seq
  FROM a JOIN wl
    ON regexp_matches(a.lt, '(?:^|[^\\pL\\pN_])' || regexp_escape(wl.phrase) || '(?:$|[^\\pL\\pN_])')
    OR regexp_matches(a.lc, '(?:^|[^\\pL\\pN_])' || regexp_escape(wl.phrase) || '(?:$|[^\\pL\\pN_])')
  WHERE a.ts >= TIMESTAMP '2024-09-01' AND a.ts < TIMESTAMP '2025-02-01'
),
r AS (SELECT *, row_number() OVER (PARTITION BY entity, month_start ORDER BY ts DESC, seq) AS rank FROM m)
SELECT entity, month_start, CAST(rank AS INTEGER) AS rank, seq FROM r WHERE rank <= 100"""

_API_CTES = """
ok AS (
  SELECT response_id, entity, month_start, CAST(body AS JSON) AS j FROM api_responses
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'
),
e AS (
  SELECT response_id, entity, month_start, j, CAST(unnest(range(CAST(json_array_length(j, '$.data') AS BIGINT))) AS INTEGER) AS pos
  FROM ok
),
a AS (
  SELECT response_id, entity, month_start, pos,
         json_extract_string(j, '$.data[' || pos || '].source') AS source,
         json_extract_string(j, '$.data[' || pos || '].title') AS title,
         json_extract_string(j, '$.data[' || pos || '].url') AS url,
         json_extract_string(j, '$.data[' || pos || '].description') AS description,
         json_extract_string(j, '$.data[' || pos || '].published_at') AS published_at,
         json_extract_string(j, '$.data[' || pos || '].language') AS language
  FROM e
)"""

_API_ARTICLES = "WITH" + _API_CTES

API_ARTICLES = _API_ARTICLES + "\nSELECT * FROM a"

NORMALIZE_API = _API_ARTICLES + """
SELECT response_id, pos, coalesce(source, '') AS source, coalesce(title, '') AS title, url,
       published_at AS published_raw, coalesce(description, '') AS content, entity AS politician
FROM a"""

# Queries whose result is the report window's rows.
EXPORT_CSV = DATE_WINDOW
REPORT_RUN = DATE_WINDOW

ARCHIVE_BACKFILL_INGEST = (
    "WITH"
    + _WATCHLIST_RE
    + """,
kw AS (
  SELECT name AS entity, entity_pos,
         lower(CASE WHEN length(query) >= 2 AND starts_with(query, '"') AND ends_with(query, '"')
                    THEN substr(query, 2, length(query) - 2) ELSE query END) AS phrase
  FROM watchlist
),
a AS (
  SELECT seq, source, title, url, published_at AT TIME ZONE 'UTC' AS published_at, content,
         lower(title) AS lt, lower(content) AS lc
  FROM archive WHERE lang IN ('en', 'ru')
),
m AS (
  SELECT kw.entity, kw.entity_pos, CAST(date_trunc('month', a.published_at) AS DATE) AS month_start, a.*
  FROM a JOIN kw
    ON regexp_matches(a.lt, '(?:^|[^\\pL\\pN_])' || regexp_escape(kw.phrase) || '(?:$|[^\\pL\\pN_])')
    OR regexp_matches(a.lc, '(?:^|[^\\pL\\pN_])' || regexp_escape(kw.phrase) || '(?:$|[^\\pL\\pN_])')
  WHERE a.published_at >= TIMESTAMP '2024-09-01' AND a.published_at < TIMESTAMP '2025-02-01'
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY entity, month_start ORDER BY published_at DESC, seq) AS rnk FROM m
),
ks AS (SELECT * FROM ranked WHERE rnk <= 100),
t AS (SELECT ks.*, lower(coalesce(title, '')) || ' ' || lower(coalesce(content, '')) AS text FROM ks),
h AS (
  SELECT t.entity, t.month_start, t.rnk,
         list(wl.name ORDER BY wl.entity_pos) FILTER (WHERE regexp_matches(t.text, wl.re)) AS hits
  FROM t CROSS JOIN wl GROUP BY 1, 2, 3
),
k AS (
  SELECT t.*, CAST(CASE WHEN len(h.hits) > 1 THEN (SELECT k FROM nwl) + 1
                        ELSE (SELECT entity_pos FROM wl WHERE wl.name = h.hits[1]) END AS INTEGER) AS bucket_rank
  FROM t JOIN h USING (entity, month_start, rnk)
  WHERE len(h.hits) > 0
),
win AS (
  SELECT * FROM k
  QUALIFY row_number() OVER (
    PARTITION BY coalesce(url, ''), CASE WHEN url IS NULL THEN seq END
    ORDER BY bucket_rank, entity_pos, month_start, rnk) = 1
),
keep AS (SELECT * FROM win WHERE url IS NULL OR url NOT IN (SELECT url FROM news WHERE url IS NOT NULL))
SELECT CAST((SELECT max(id) FROM news)
            + row_number() OVER (ORDER BY bucket_rank, entity_pos, month_start, rnk) AS BIGINT) AS id,
       source, title, url, published_at, content, entity AS politician, CAST(NULL AS VARCHAR) AS sentiment
FROM keep"""
)

BACKFILL_COVERAGE = (
    "WITH"
    + _WATCHLIST_RE
    + """,
win AS (
  SELECT name AS entity, CAST(m AS DATE) AS month_start
  FROM watchlist, generate_series(TIMESTAMP '2024-09-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) g(m)
),
r AS (
  SELECT response_id, entity, month_start,
         status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
           AND coalesce(json_type(body, '$.data') = 'ARRAY', false) AS usable,
         body
  FROM api_responses
),
n AS (
  SELECT response_id, entity, month_start, usable,
         CASE WHEN usable THEN json_array_length(body, '$.data') ELSE 0 END AS n
  FROM r
),
e AS (
  SELECT response_id, CAST(unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))) AS INTEGER) AS pos, body
  FROM r WHERE usable
),
t AS (
  SELECT response_id, pos,
         lower(coalesce(json_extract_string(body, '$.data[' || pos || '].title'), '')) || ' '
         || lower(coalesce(json_extract_string(body, '$.data[' || pos || '].description'), '')) AS text
  FROM e
),
hit AS (
  SELECT t.response_id, t.pos
  FROM t JOIN wl ON regexp_matches(t.text, wl.re)
  GROUP BY 1, 2
),
per_response AS (
  SELECT n.*, (SELECT count(*) FROM hit WHERE hit.response_id = n.response_id) AS m FROM n
)
SELECT win.entity, win.month_start,
       CAST(count(p.response_id) AS BIGINT) AS calls,
       CAST(count(p.response_id) FILTER (WHERE NOT p.usable) AS BIGINT) AS failed,
       CAST(coalesce(sum(p.n), 0) AS BIGINT) AS articles,
       CAST(count(p.response_id) FILTER (WHERE p.n = 100) AS BIGINT) AS capped,
       CAST(coalesce(sum(p.m), 0) AS BIGINT) AS matched
FROM win LEFT JOIN per_response p ON p.entity = win.entity AND p.month_start = win.month_start
GROUP BY 1, 2"""
)

_LANDING_DELAYS = """
WITH r AS (SELECT DISTINCT seq, batch_id, source, landed_at AT TIME ZONE 'UTC' AS landed_at, published_raw FROM raw_articles),
m AS (
  SELECT seq, batch_id, source, landed_at,
         regexp_full_match(published_raw,
           '([0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})(\\.[0-9]+)?(Z|([+-])([0-9]{2}):([0-9]{2}))?') AS ok,
         regexp_extract(published_raw,
           '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})(\\.[0-9]+)?(Z|([+-])([0-9]{2}):([0-9]{2}))?$',
           ['wall', 'frac', 'zone', 'sign', 'hh', 'mm']) AS g
  FROM r
),
p AS (
  SELECT batch_id, source, landed_at,
         CASE WHEN ok THEN try_strptime(g.wall, '%Y-%m-%dT%H:%M:%S')
              - to_seconds((CASE WHEN g.sign = '-' THEN -1 ELSE 1 END)
                  * (coalesce(TRY_CAST(nullif(g.hh, '') AS INTEGER), 0) * 3600
                     + coalesce(TRY_CAST(nullif(g.mm, '') AS INTEGER), 0) * 60)) END AS pub
  FROM m
)"""

LANDING_LATENESS = _LANDING_DELAYS + """
SELECT batch_id,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE pub IS NULL) AS BIGINT) AS undated,
       CAST(count(*) FILTER (WHERE pub < landed_at - INTERVAL 20 DAY) AS BIGINT) AS late,
       CAST(count(*) FILTER (WHERE pub > landed_at) AS BIGINT) AS future,
       avg(CAST(epoch(landed_at) - epoch(pub) AS BIGINT)) FILTER (WHERE pub <= landed_at) / 3600.0 AS mean_delay_hours
FROM p GROUP BY batch_id"""

SOURCE_LATENESS = _LANDING_DELAYS + """,
c AS (
  SELECT source, count(*) AS articles, count(*) - count(pub) AS undated,
         count(*) FILTER (WHERE pub < landed_at - INTERVAL 20 DAY) AS late,
         count(*) FILTER (WHERE pub > landed_at) AS future, nullif(count(pub), 0) AS dated
  FROM p GROUP BY source
)
SELECT source, articles, undated, late, future, late / dated AS late_share, future / dated AS future_share FROM c"""

TRENDING_TERMS = (
    "WITH"
    + _NEWS
    + """,
a AS (
  SELECT id, politician, published_at >= TIMESTAMP '2024-12-16 12:00:00' AS recent,
         lower(title || ' ' || content) AS text
  FROM w WHERE politician IN (SELECT name FROM watchlist)
),
t AS (
  SELECT politician, count(*) FILTER (WHERE recent) AS r, count(*) FILTER (WHERE NOT recent) AS e
  FROM a GROUP BY politician
),
words AS (SELECT DISTINCT id, politician, recent, unnest(regexp_extract_all(text, '\\pL+')) AS word FROM a),
c AS (
  SELECT politician, word, count(*) FILTER (WHERE recent) AS recent, count(*) FILTER (WHERE NOT recent) AS earlier
  FROM words GROUP BY politician, word
),
x AS (
  SELECT c.*, CAST(recent AS HUGEINT) * greatest(e, 1) - CAST(earlier AS HUGEINT) * greatest(r, 1) AS exact,
         recent / greatest(r, 1) - earlier / greatest(e, 1) AS rise
  FROM c JOIN t USING (politician)
),
k AS (
  SELECT *, row_number() OVER (PARTITION BY politician ORDER BY exact DESC, word) AS rank FROM x WHERE exact > 0
)
SELECT politician, CAST(rank AS INTEGER) AS rank, word, recent, earlier, rise FROM k WHERE rank <= 20"""
)

CO_MENTIONS = (
    "WITH"
    + _NEWS
    + ","
    + _WATCHLIST_RE
    + """,
h AS (
  SELECT w.id, strftime(published_at, '%Y-%m') AS month, wl.name
  FROM w JOIN wl ON regexp_matches(lower(title || ' ' || content), wl.re)
),
b AS (
  SELECT a.month, a.name AS person_a, b.name AS person_b, count(*) AS n
  FROM h a JOIN h b USING (id) GROUP BY ALL
)
SELECT m.month, p.name AS person_a, q.name AS person_b, coalesce(b.n, 0) AS n
FROM (SELECT DISTINCT strftime(published_at, '%Y-%m') AS month FROM w) m
JOIN wl p ON true JOIN wl q ON p.entity_pos < q.entity_pos
LEFT JOIN b ON b.month = m.month AND b.person_a = p.name AND b.person_b = q.name"""
)

# Landed batches applied one after another: a URL goes to its earliest batch,
# ids run in (batch_id, bucket_rank, seq) order.
_INCREMENTAL = (
    _LANDED_CANDIDATES
    + """,
win AS (
  SELECT * FROM cand
  WHERE url IS NULL
     OR seq = (SELECT min_by(c2.seq, (c2.batch_id, c2.bucket_rank, c2.seq)) FROM cand c2 WHERE c2.url = cand.url)
),
keep AS (SELECT * FROM win WHERE url IS NULL OR url NOT IN (SELECT url FROM news WHERE url IS NOT NULL)),
inc AS (
  SELECT CAST((SELECT max(id) FROM news) + row_number() OVER (ORDER BY batch_id, bucket_rank, seq) AS BIGINT) AS id,
         source, title, url, published_at, content, politician, CAST(NULL AS VARCHAR) AS sentiment
  FROM keep
)"""
)

INCREMENTAL_INGEST = _INCREMENTAL + "\nSELECT * FROM inc"

LIVE_DAILY_MENTIONS = (
    _INCREMENTAL
    + ","
    + _LABELS
    + """,
allrows AS (
  SELECT published_at AT TIME ZONE 'UTC' AS published_at, politician FROM news
  UNION ALL
  SELECT published_at, politician FROM inc
),
w AS (
  SELECT * FROM allrows
  WHERE published_at BETWEEN TIMESTAMP '2024-09-01 00:00:00' AND TIMESTAMP '2025-01-15 12:00:00'
),
days AS (SELECT DISTINCT CAST(published_at AS DATE) AS day FROM w),
c AS (SELECT CAST(published_at AS DATE) AS day, politician, count(*) AS n FROM w GROUP BY 1, 2)
SELECT d.day, l.politician, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM days d CROSS JOIN labels l
LEFT JOIN c ON c.day = d.day AND c.politician = l.politician"""
)

# Search-API articles naming a tracked person, labelled with the person
# searched, dated by the store rule, with arrival order columns.
_API_CANDIDATES = (
    "WITH"
    + _WATCHLIST_RE
    + ","
    + _API_CTES
    + """,
ra AS (
  SELECT a.*, r.fetched_at, r.batch_id,
         coalesce((SELECT entity_pos FROM wl WHERE wl.name = a.entity), (SELECT k FROM nwl) + 1) AS entity_pos,
         coalesce(a.source, '') AS src, coalesce(a.title, '') AS ttl, coalesce(a.description, '') AS body_text
  FROM a JOIN api_responses r USING (response_id)
),
t AS (SELECT ra.*, lower(ttl) || ' ' || lower(body_text) AS text FROM ra),
h AS (
  SELECT t.response_id, t.pos,
         list(wl.name ORDER BY wl.entity_pos) FILTER (WHERE regexp_matches(t.text, wl.re)) AS hits
  FROM t CROSS JOIN wl GROUP BY 1, 2
),
k AS (
  SELECT t.*, CAST(CASE WHEN len(h.hits) > 1 THEN (SELECT k FROM nwl) + 1
                        ELSE (SELECT entity_pos FROM wl WHERE wl.name = h.hits[1]) END AS INTEGER) AS bucket_rank
  FROM t JOIN h USING (response_id, pos)
  WHERE len(h.hits) > 0
),
d1 AS (SELECT k.*, regexp_replace(published_at, 'Z+$', '') AS s FROM k),
d2 AS (SELECT d1.* REPLACE (CASE WHEN strpos(s, '+') > 0 THEN split_part(s, '+', 1) ELSE s END AS s) FROM d1),
d3 AS (SELECT d2.* REPLACE (CASE WHEN strpos(s, '.') > 0 THEN split_part(s, '.', 1) ELSE s END AS s) FROM d2),
cand AS (
  SELECT d3.*,
         coalesce(CASE WHEN published_at IS NOT NULL AND published_at <> ''
                        AND regexp_full_match(s, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
                       THEN try_strptime(s, '%Y-%m-%dT%H:%M:%S') END,
                  TIMESTAMP '2025-01-15 12:00:00') AS ts
  FROM d3
)"""
)


def _api_append(order: str) -> str:
    return (
        _API_CANDIDATES
        + f""",
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY {order}) AS rn FROM cand
),
keep AS (
  SELECT * FROM ranked
  WHERE url IS NULL OR (rn = 1 AND url NOT IN (SELECT url FROM news WHERE url IS NOT NULL))
)
SELECT CAST((SELECT max(id) FROM news) + row_number() OVER (ORDER BY {order}) AS BIGINT) AS id,
       src AS source, ttl AS title, url, ts AS published_at, body_text AS content, entity AS politician,
       CAST(NULL AS VARCHAR) AS sentiment
FROM keep"""
    )


API_BACKFILL_INGEST = _api_append("bucket_rank, fetched_at, entity_pos, month_start, response_id, pos")

# Landing batches in order: an earlier batch wins a URL.
API_STREAM_INGEST = _api_append("batch_id, bucket_rank, fetched_at, entity_pos, month_start, response_id, pos")

COVERAGE_SPIKES = (
    "WITH"
    + _NEWS
    + """,
a AS (SELECT politician, CAST(published_at AS DATE) AS day, source FROM w WHERE politician IN (SELECT name FROM watchlist)),
d AS (
  SELECT p.name AS politician, CAST(g.t AS DATE) AS day
  FROM watchlist p, generate_series(TIMESTAMP '2024-09-01', TIMESTAMP '2025-01-15', INTERVAL 1 DAY) g(t)
),
c AS (
  SELECT d.politician, d.day, count(a.day) AS n FROM d LEFT JOIN a ON a.politician = d.politician AND a.day = d.day GROUP BY ALL
),
u AS (
  SELECT c.politician, c.day, any_value(c.n) AS n, CAST(sum(b.n) AS HUGEINT) AS s, CAST(sum(b.n * b.n) AS HUGEINT) AS q
  FROM c JOIN c b ON b.politician = c.politician AND b.day BETWEEN c.day - 28 AND c.day - 1
  WHERE c.day >= DATE '2024-09-29' GROUP BY ALL
),
t AS (
  SELECT politician, day, source, count(*) AS source_n,
         row_number() OVER (PARTITION BY politician, day ORDER BY count(*) DESC, source) AS place
  FROM a GROUP BY politician, day, source
)
SELECT politician, day, n, s / 28.0::DOUBLE AS usual, source, source_n
FROM u JOIN t USING (politician, day)
WHERE place = 1 AND 28 * n > s AND (28 * n - s) * (28 * n - s) > 9 * (28 * q - s * s)"""
)
