"""DuckDB CTEs and SQL expressions shared by the other ``*_sql`` modules."""

WILSON_SCORE = """CASE WHEN positive = 0 THEN 0.0 ELSE
    (positive / n + 1.96 * 1.96 / (2 * n)
     - 1.96 * sqrt(positive / n * (1 - positive / n) / n + 1.96 * 1.96 / (4 * n::DOUBLE * n)))
    / (1 + 1.96 * 1.96 / n) END"""

RELEASE_DATE_EXPR = r"""CASE WHEN regexp_full_match(release_date, '\d{4}-\d\d-\d\d') AND release_date NOT LIKE '0000%'
    THEN try_cast(release_date AS DATE) END"""

QUOTED_LABEL_PATTERN = r"""(?:''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*")"""

# Unescapes quotes and backslashes, but not escape sequences such as \n or \x41.
GENRE_LIST_EXPR = rf"""CASE
    WHEN regexp_full_match(genres, '\s*\[\s*(?:{QUOTED_LABEL_PATTERN}\s*(?:,\s*{QUOTED_LABEL_PATTERN}\s*)*,?\s*)?\]\s*')
    THEN [regexp_replace(label[2:-2], '\\([''"\\])', '\1', 'g')
          FOR label IN regexp_extract_all(genres, '{QUOTED_LABEL_PATTERN}')] END"""

# raw: raw games with parsed release dates and genres. kept: those that pass the cleaning filters, with Wilson scores.
RAW_GAMES = f"""
raw AS (
    SELECT *, positive + negative AS n, {RELEASE_DATE_EXPR} AS day, coalesce({GENRE_LIST_EXPR}, []) AS labels FROM raw_games),
kept AS (
    SELECT *, {WILSON_SCORE} AS wilson_score FROM raw
    WHERE initialprice >= 0 AND initialprice < 100000 AND positive >= 0 AND negative >= 0 AND n > 100
      AND year(day) BETWEEN 2022 AND 2026)"""

# games: published games with total ratings, owner tier, and price p, ratio r and score w (null unless finite).
# flags: one row per game and genre flag. genre_games: one row per game and genre whose flag is set.
PUBLISHED_GAMES = """
games AS (
    SELECT *, positive_ratings + negative_ratings AS total_ratings,
        CASE WHEN isfinite(price) THEN price END AS p,
        CASE WHEN isfinite(rating_ratio) THEN rating_ratio END AS r,
        CASE WHEN isfinite(wilson_score) THEN wilson_score END AS w,
        CASE WHEN owners_min_known IS FALSE OR owners_midpoint IS NULL THEN 1 WHEN owners_midpoint <= 75000 THEN 2
             WHEN owners_midpoint <= 350000 THEN 3 WHEN owners_midpoint <= 1500000 THEN 4 ELSE 5 END AS tier
    FROM published_games),
stored_columns AS (
    SELECT column_name, row_number() OVER ()::INT AS column_no,
        CASE WHEN column_type LIKE '%[]' THEN 'list' WHEN column_type LIKE '%INT%' THEN 'int'
             WHEN column_type = 'DOUBLE' THEN 'float' WHEN column_type = 'BOOLEAN' THEN 'bool'
             WHEN column_type = 'DATE' THEN 'date' ELSE 'string' END AS kind
    FROM (DESCRIBE published_games) WHERE column_name <> 'row_no'),
genre_names AS (SELECT column_name[7:] AS genre FROM stored_columns WHERE starts_with(column_name, 'genre_')),
flags AS (
    SELECT row_no, flag_name, flag_name[7:] AS genre, flag
    FROM (SELECT row_no, COLUMNS('^genre_') FROM published_games)
    UNPIVOT INCLUDE NULLS (flag FOR flag_name IN (COLUMNS('^genre_')))),
genre_games AS (SELECT genre, games.* FROM flags JOIN games USING (row_no) WHERE flag = 1)"""

# matches: one row per saved filter and matching game.
FILTER_MATCHES = f"""{PUBLISHED_GAMES},
chosen_genres AS (
    SELECT filter_id, genre FROM (SELECT filter_id, unnest(genres) AS genre FROM saved_filters)
    SEMI JOIN genre_names USING (genre)),
genre_hits AS (SELECT DISTINCT filter_id, row_no FROM chosen_genres JOIN genre_games USING (genre)),
matches AS (
    SELECT f.filter_id, g.* FROM saved_filters f JOIN games g
      ON (coalesce(len(f.years), 0) = 0 OR list_contains(f.years, g.year))
     AND (f.chart_year IS NULL OR g.year = f.chart_year)
     AND (f.price_min IS NULL OR (g.price >= f.price_min AND NOT isnan(g.price)))
     AND (f.price_max IS NULL OR g.price <= f.price_max)
    LEFT JOIN genre_hits h ON h.filter_id = f.filter_id AND h.row_no = g.row_no
    WHERE h.row_no IS NOT NULL OR f.filter_id NOT IN (SELECT filter_id FROM chosen_genres))"""

# faceted: one row per finite Wilson score and facet (price group, free or paid, and owner tier).
FACETED_SCORES = f"""{PUBLISHED_GAMES},
faceted AS (
    SELECT facet, label, w
    FROM (SELECT w, price_group, CASE is_free WHEN 1 THEN 'free' WHEN 0 THEN 'paid' END AS is_free,
                 tier::VARCHAR AS tier FROM games WHERE w IS NOT NULL)
    UNPIVOT (label FOR facet IN (price_group, is_free, tier)))"""

WEIGHTED_WILSON = """sum(w * total_ratings) FILTER (total_ratings > 0)
    / sum(total_ratings) FILTER (total_ratings > 0 AND w IS NOT NULL)"""

SCORE_DESC_ORDER = "round(weighted_wilson, 12) DESC NULLS LAST"

WEIGHTED_RATING = """sum(r * total_ratings) FILTER (total_ratings > 0)
    / sum(total_ratings) FILTER (total_ratings > 0 AND r IS NOT NULL)"""

PRICE_GROUP_AGGREGATES = """price_group, list_position(['Free', '<$10', '$10-30', '>$30'], price_group) AS group_no,
    count(name) AS games, round_even(avg(r), 3) AS avg_rating, round_even(avg(w), 3) AS avg_wilson,
    round_even(stddev_samp(w), 3) AS std_wilson, round_even(avg(p), 3) AS avg_price"""

# landed_pages: deduplicated pages with their error type, if any. all_listings: the entries of valid pages.
# listings: entries from the pages that precede their crawl's first invalid page.
LANDED_PAGES = r"""
landed_pages AS (
    SELECT *, CASE WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
                   WHEN document::VARCHAR IN ('{}', '[]') THEN 'empty'
                   WHEN json_type(document) = 'OBJECT' THEN NULL ELSE 'malformed' END AS problem
    FROM (SELECT DISTINCT *, json(CASE WHEN json_valid(body) THEN body END) AS document FROM stats_pages)),
judged_pages AS (
    SELECT *, page_no < coalesce(min(page_no) FILTER (problem IS NOT NULL) OVER (PARTITION BY crawl_id), 2147483648)
        AS counts
    FROM landed_pages),
all_listings AS (
    SELECT page_id, crawl_id, page_no, fetched_at, counts, member.key AS app_key, member.value AS listing,
        CASE WHEN regexp_full_match(member.key, '\d+') THEN try_cast(member.key AS BIGINT) END AS appid
    FROM (SELECT page_id, crawl_id, page_no, fetched_at, counts,
                 unnest(map_entries(document::MAP(VARCHAR, JSON))) AS member
          FROM judged_pages WHERE problem IS NULL)),
listings AS (SELECT * FROM all_listings WHERE counts)"""

# usable: deduplicated valid responses with parsed game details. first_usable: the earliest of these per app_key.
STORE_RESPONSES = r"""
answers AS (
    SELECT response_id, app_key, fetched_at,
        try_cast(json(CASE WHEN json_valid(body) THEN body END) AS MAP(VARCHAR, JSON))[app_key] AS answer
    FROM (SELECT DISTINCT * FROM store_responses) WHERE http_status = 200),
usable AS (
    SELECT response_id, app_key, fetched_at,
        CASE WHEN regexp_full_match(app_key, '\d+') THEN try_cast(app_key AS BIGINT) END AS appid,
        answer ->> '$.data.name' AS store_name,
        answer ->> '$.data.release_date.date' AS date_text,
        answer ->> '$.data.genres[*].description' AS genres,
        answer ->> '$.data.developers[0]' AS developer,
        answer ->> '$.data.publishers[0]' AS publisher,
        (answer ->> '$.data.price_overview.final')::BIGINT / 100 AS store_price,
        coalesce((answer ->> '$.data.is_free')::BOOLEAN, false) AS is_free
    FROM answers WHERE (answer ->> '$.success') = 'true' AND len(json_keys(answer, '$.data')) > 0),
first_usable AS (
    SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY app_key ORDER BY fetched_at, response_id) = 1)"""
