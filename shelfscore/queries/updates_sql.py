"""DuckDB SQL equivalents of ``queries.updates``. For streams, they give the result after all input is processed."""

from shelfscore.queries.shared_sql import (
    LANDED_PAGES,
    RAW_GAMES,
    STORE_RESPONSES,
    WILSON_SCORE,
)

# latest: each game's latest valid reading, with its Wilson score.
LATEST_READINGS = f"""
latest AS (
    SELECT *, {WILSON_SCORE} AS wilson_score, count(*) OVER (PARTITION BY appid) AS valid_readings
    FROM (SELECT DISTINCT *, positive + negative AS n FROM stats_readings)
    WHERE positive >= 0 AND negative >= 0 AND n > 100 AND initialprice >= 0 AND initialprice < 100000
    QUALIFY row_number() OVER (PARTITION BY appid ORDER BY fetched_at DESC, reading_id DESC) = 1)"""

# earliest: each game's earliest listing from a valid page.
EARLIEST_LISTINGS = f"""{LANDED_PAGES},
earliest AS (
    SELECT *, count(*) OVER (PARTITION BY appid) AS times_listed FROM all_listings WHERE appid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY appid ORDER BY fetched_at, page_id) = 1)"""

DEDUPE_FIRST_READING_SQL = """
SELECT appid, reading_id, name, positive, negative, owners, initialprice, discount, ccu,
    count(*) OVER (PARTITION BY appid) - 1 AS rows_dropped
FROM stats_readings QUALIFY row_number() OVER (PARTITION BY appid ORDER BY reading_id) = 1"""

REFRESH_RATINGS_UPSERT_SQL = f"""
WITH {LATEST_READINGS},
target AS (
    SELECT * FROM published_games WHERE appid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY appid ORDER BY row_no) = 1)
SELECT appid, 'kept' AS merge_action, NULL::BIGINT AS reading_id, name, developer, positive_ratings, negative_ratings,
        if(isnan(price), NULL, price) AS price, if(isnan(wilson_score), NULL, wilson_score) AS wilson_score
    FROM target ANTI JOIN latest USING (appid)
UNION ALL SELECT appid, 'updated', reading_id, target.name, developer, positive, negative, initialprice / 100,
        latest.wilson_score
    FROM target JOIN latest USING (appid)
UNION ALL SELECT appid, 'inserted', reading_id, name, NULL, positive, negative, initialprice / 100, wilson_score
    FROM latest ANTI JOIN target USING (appid)"""

STREAM_FIRST_LISTINGS_SQL = f"""
WITH {EARLIEST_LISTINGS}
SELECT appid, page_id, listing ->> 'name' AS name, listing ->> 'developer' AS developer, listing ->> 'owners' AS owners,
    (listing ->> 'positive')::BIGINT AS positive, (listing ->> 'negative')::BIGINT AS negative, times_listed
FROM earliest"""

STREAM_ENRICH_LISTINGS_SQL = f"""
WITH {EARLIEST_LISTINGS}, {STORE_RESPONSES}
SELECT appid, page_id, response_id, if(response_id IS NULL, 'pending', 'enriched') AS status,
    listing ->> 'name' AS name, coalesce(first_usable.developer, listing ->> 'developer') AS developer, store_price
FROM earliest LEFT JOIN first_usable USING (appid) WHERE appid >= 1500000"""

STREAM_CURATE_GENRE_SCORES_SQL = f"""
WITH {RAW_GAMES}
SELECT genre, count(*) AS games, sum(n)::BIGINT AS total_ratings, sum(wilson_score * n) / sum(n) AS weighted_wilson,
    avg(initialprice / 100) AS avg_price
FROM (SELECT *, unnest(list_distinct(labels)) AS genre FROM kept) GROUP BY genre HAVING count(*) >= 30"""

STREAM_LATEST_RATINGS_SQL = f"""
WITH {LATEST_READINGS}
SELECT appid, reading_id, n AS total_ratings, initialprice / 100 AS price, wilson_score, valid_readings FROM latest"""

STREAM_QUALITY_MONITOR_SQL = """
WITH days AS (
    SELECT fetched_at::DATE AS fetch_date, count(*) AS readings,
        count(*) FILTER ((initialprice BETWEEN 0 AND 99999) IS NOT TRUE) AS price,
        count(*) FILTER ((positive >= 0 AND negative >= 0) IS NOT TRUE) AS counts,
        count(*) FILTER (positive + negative < 100) AS min_ratings,
        count(*) FILTER (r.discount NOT BETWEEN 0 AND 100) AS discount,
        count(*) FILTER (coalesce(r.name, '') = '') AS name
    FROM (SELECT DISTINCT * FROM stats_readings) r GROUP BY fetch_date)
SELECT fetch_date, rule_name, readings, violations, if(violations = 0, 'PASS', 'FAIL') AS status
FROM days UNPIVOT (violations FOR rule_name IN (price, counts, min_ratings, discount, name))"""

PRICE_HISTORY_SQL = """
WITH marked AS (
    SELECT *, (lag(initialprice) OVER in_time IS DISTINCT FROM initialprice
               OR lag(discount) OVER in_time IS DISTINCT FROM discount) AS starts
    FROM (SELECT DISTINCT * FROM stats_readings)
    WHERE initialprice >= 0 AND initialprice < 100000 AND discount BETWEEN 0 AND 100 AND positive >= 0 AND negative >= 0
    WINDOW in_time AS (PARTITION BY appid ORDER BY fetched_at, reading_id)),
numbered AS (
    SELECT *, (sum(starts::INT) OVER (PARTITION BY appid ORDER BY fetched_at, reading_id))::BIGINT AS period_no
    FROM marked),
periods AS (
    SELECT appid, period_no, initialprice, discount, min(fetched_at) AS valid_from, count(*) AS readings,
        list(positive ORDER BY fetched_at, reading_id) AS ups, list(negative ORDER BY fetched_at, reading_id) AS downs
    FROM numbered GROUP BY ALL)
SELECT appid, period_no, valid_from, lead(valid_from) OVER in_order AS valid_to, initialprice / 100 AS price,
    discount, readings, coalesce(lead(ups[1]) OVER in_order, ups[-1]) - ups[1] AS positive_gained,
    coalesce(lead(downs[1]) OVER in_order, downs[-1]) - downs[1] AS negative_gained
FROM periods WINDOW in_order AS (PARTITION BY appid ORDER BY period_no)"""
