"""DuckDB SQL equivalents of the queries in ``queries.collection``."""

from shelfscore.queries.shared_sql import LANDED_PAGES, STORE_RESPONSES, WILSON_SCORE

DATE_FORMAT_EXPR = r"""CASE
    WHEN regexp_full_match(trim(date_text, ' '), '\d\d? [A-Za-z]{3}, \d{4}') THEN 'day_first'
    WHEN regexp_full_match(trim(date_text, ' '), '[A-Za-z]{3} \d\d?, \d{4}') THEN 'month_first'
    WHEN regexp_full_match(trim(date_text, ' '), '\d{4}-\d\d?-\d\d?') THEN 'iso' END"""

STORE_DATE_EXPR = f"""CASE WHEN {DATE_FORMAT_EXPR} IS NOT NULL
    THEN try_strptime(trim(date_text, ' '), ['%d %b, %Y', '%b %d, %Y', '%Y-%m-%d'])::DATE END"""

LISTING_INTEGER_TEMPLATE = (
    r"try_cast(regexp_extract(listing ->> '{}', '^-?\d+$') AS BIGINT)"
)

JOINED_SOURCES = f"""{LANDED_PAGES}, {STORE_RESPONSES},
wanted AS (
    SELECT * FROM listings WHERE appid >= 1500000
    QUALIFY row_number() OVER (PARTITION BY appid ORDER BY fetched_at, page_id) = 1),
joined AS (
    SELECT appid, listing ->> 'name' AS name, listing ->> 'developer' AS developer_x,
        listing ->> 'publisher' AS publisher_x, (listing ->> 'positive')::BIGINT AS positive,
        (listing ->> 'negative')::BIGINT AS negative, listing ->> 'owners' AS owners,
        coalesce(store_price, try_cast(listing ->> 'price' AS DOUBLE), 0) AS price,
        {LISTING_INTEGER_TEMPLATE.format("initialprice")} AS initialprice, store_name, {STORE_DATE_EXPR} AS release_date, genres,
        developer AS developer_y, publisher AS publisher_y, is_free
    FROM wanted JOIN first_usable USING (appid))"""

COLLECT_RAW_GAMES_SQL = f"""
WITH {JOINED_SOURCES}
SELECT *, year(release_date) AS year FROM joined WHERE year(release_date) BETWEEN 2022 AND 2026"""

REBUILD_FROM_LANDING_SQL = f"""
WITH {JOINED_SOURCES}
SELECT appid, name, coalesce(developer_y, developer_x) AS developer, release_date, initialprice / 100 AS price,
    n AS total_ratings, {WILSON_SCORE} AS wilson_score, genres
FROM (SELECT *, positive + negative AS n FROM joined)
WHERE year(release_date) BETWEEN 2022 AND 2026 AND positive >= 0 AND negative >= 0 AND n > 100
  AND initialprice >= 0 AND initialprice < 100000"""

INGEST_STATS_PAGES_SQL = f"""
WITH {LANDED_PAGES}
SELECT page_id, app_key, crawl_id, page_no, appid, listing ->> 'name' AS name, listing ->> 'developer' AS developer,
    listing ->> 'publisher' AS publisher, listing ->> 'owners' AS owners,
    (listing ->> 'positive')::BIGINT AS positive, (listing ->> 'negative')::BIGINT AS negative,
    (listing ->> 'average_forever')::BIGINT AS average_forever,
    (listing ->> 'median_forever')::BIGINT AS median_forever,
    (listing ->> 'ccu')::BIGINT AS ccu, {LISTING_INTEGER_TEMPLATE.format("price")} AS price,
    {LISTING_INTEGER_TEMPLATE.format("initialprice")} AS initialprice, {LISTING_INTEGER_TEMPLATE.format("discount")} AS discount
FROM listings"""

CRAWL_STATUS_SQL = f"""
WITH {LANDED_PAGES}
SELECT crawl_id, count(*) AS pages_landed, min(page_no) FILTER (problem IS NOT NULL) AS stop_page_no,
    first(problem ORDER BY page_no, page_id) FILTER (problem IS NOT NULL) AS stop_reason,
    count(*) FILTER (counts) AS pages_used,
    (SELECT count(*) FROM listings l WHERE l.crawl_id = p.crawl_id) AS listings,
    (SELECT count(DISTINCT app_key) FROM listings l WHERE l.crawl_id = p.crawl_id) AS distinct_keys
FROM judged_pages p GROUP BY crawl_id"""

EXTRACT_STORE_DETAILS_SQL = (
    f"WITH {STORE_RESPONSES} SELECT * EXCLUDE (app_key, fetched_at) FROM usable"
)

PARSE_RELEASE_DATES_SQL = f"""
WITH {STORE_RESPONSES},
texts AS (
    SELECT date_text, count(*) AS responses, {STORE_DATE_EXPR} AS release_date
    FROM usable WHERE date_text IS NOT NULL GROUP BY date_text)
SELECT date_text, responses, CASE WHEN release_date IS NOT NULL THEN {DATE_FORMAT_EXPR} END AS layout, release_date,
    year(release_date) AS year
FROM texts"""

UNENRICHED_KEYS_SQL = f"""
WITH {JOINED_SOURCES},
requests AS (
    SELECT app_key, count(DISTINCT response_id) AS attempts,
        last(http_status ORDER BY fetched_at, response_id) AS last_status
    FROM store_responses GROUP BY app_key)
SELECT appid, coalesce(attempts, 0) AS attempts, last_status,
    CASE WHEN requests.attempts IS NULL THEN 'not_requested' WHEN last_status = 200 THEN 'no_data'
         ELSE 'http_error' END AS reason
FROM wanted LEFT JOIN requests USING (app_key) ANTI JOIN usable USING (app_key)"""

COLLECTION_FUNNEL_SQL = f"""
WITH {JOINED_SOURCES},
steps(step_no, step_name, row_count) AS (
    SELECT 1, 'listings', count(*) FROM listings
    UNION ALL SELECT 2, 'unique_keys', count(DISTINCT app_key) FROM listings
    UNION ALL SELECT 3, 'recent_ids', count(*) FROM wanted
    UNION ALL SELECT 4, 'enriched', count(*) FROM joined
    UNION ALL SELECT 5, 'dated', count(release_date) FROM joined
    UNION ALL SELECT 6, 'in_period', count(*) FROM joined WHERE year(release_date) BETWEEN 2022 AND 2026)
SELECT *, coalesce(lag(row_count) OVER (ORDER BY step_no) - row_count, 0) AS dropped FROM steps"""
