"""DuckDB SQL equivalents of the queries in ``queries.curation``."""

from shelfscore.queries.shared_sql import SCORE_DESC_ORDER, RAW_GAMES, WILSON_SCORE

RANGE_BOUND_TEMPLATE = r"""try_cast(
    regexp_extract(trim(replace(string_split(owners, ' .. ')[{}], ',', ''), ' '), '^-?\d+$') AS BIGINT)"""

OWNER_COLUMNS = f"""CASE WHEN owners <> '0 .. 20,000' THEN {RANGE_BOUND_TEMPLATE.format(1)} END AS owners_min,
    {RANGE_BOUND_TEMPLATE.format(2)} AS owners_max, floor((owners_min + owners_max) / 2)::BIGINT AS owners_midpoint,
    owners IS DISTINCT FROM '0 .. 20,000' AS owners_min_known"""

DIAGNOSE_RAW_GAMES_SQL = f"""
WITH {RAW_GAMES},
prices AS (
    SELECT 'price' AS subject, price AS x FROM raw WHERE isfinite(price)
    UNION ALL SELECT 'initialprice', initialprice FROM raw
    UNION ALL VALUES ('price', NULL), ('initialprice', NULL)),
spread AS (
    SELECT subject, count(x)::DOUBLE AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
        quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
    FROM prices GROUP BY subject),
playtime AS (
    SELECT year(day)::VARCHAR AS subject, avg(average_forever) AS average_forever, avg(median_forever) AS median_forever
    FROM raw WHERE day IS NOT NULL GROUP BY subject),
credits AS (SELECT count(*) - count(COLUMNS('^(developer|publisher)_')) FROM raw)
SELECT 'price' AS topic, * FROM spread
    UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(* EXCLUDE subject)))
UNION ALL SELECT 'playtime', * FROM playtime
    UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (average_forever, median_forever))
UNION ALL SELECT 'playtime', 'all', 'zero_pct', 100 * avg(coalesce(average_forever = 0, false)::INT) FROM raw
UNION ALL (
    SELECT 'owners', owners, 'count', count(*) FROM raw WHERE owners IS NOT NULL
    GROUP BY owners ORDER BY count(*) DESC, owners LIMIT 5)
UNION ALL SELECT 'ratings', 'all', 'small_sample', count(*) FROM raw WHERE n < 10
UNION ALL SELECT 'credits', subject, 'nulls', gaps FROM credits UNPIVOT (gaps FOR subject IN (COLUMNS(*)))"""

PLAYTIME_BY_YEAR_SQL = f"""
WITH {RAW_GAMES}
SELECT year(day) AS year, count(*) AS games, avg(average_forever) AS avg_playtime,
    avg(median_forever) AS avg_median_playtime,
    100 * count(*) FILTER (average_forever = 0) / count(*) AS zero_playtime_pct,
    100 * count(*) FILTER (ccu = 0) / count(*) AS zero_ccu_pct, bool_and(coalesce(average_forever, 0) = 0) AS untracked
FROM raw WHERE day IS NOT NULL GROUP BY year(day)"""

PARSE_OWNER_RANGES_SQL = f"""
SELECT owners, count(*) AS games, 100 * count(*) / (SELECT count(*) FROM raw_games) AS share_pct, {OWNER_COLUMNS}
FROM raw_games WHERE owners IS NOT NULL GROUP BY owners"""

SMALL_SAMPLE_GAMES_SQL = """
SELECT row_no, appid, name, positive, negative, positive / nullif(positive + negative, 0) AS raw_ratio
FROM raw_games WHERE positive + negative < 10"""

CURATE_GAMES_SQL = f"""
WITH {RAW_GAMES}
SELECT row_no, appid, name, day AS release_date, year(day) AS year, coalesce(developer_y, developer_x) AS developer,
    coalesce(publisher_y, publisher_x) AS publisher, initialprice / 100 AS price, (initialprice = 0)::INT AS is_free,
    discount,
    CASE WHEN initialprice = 0 THEN 'Free' WHEN initialprice <= 1000 THEN '<$10' WHEN initialprice <= 3000 THEN '$10-30'
         ELSE '>$30' END AS price_group,
    positive AS positive_ratings, negative AS negative_ratings, positive / n AS rating_ratio, wilson_score,
    {OWNER_COLUMNS}, ccu, labels AS genres
FROM kept"""

CURATION_FUNNEL_SQL = f"""
WITH {RAW_GAMES},
priced AS (SELECT * FROM raw WHERE initialprice BETWEEN 0 AND 99999),
survivors AS (
    SELECT 1 AS step_no, appid, initialprice FROM raw
    UNION ALL SELECT 2, appid, initialprice FROM priced
    UNION ALL SELECT 3, appid, initialprice FROM priced WHERE positive >= 0 AND negative >= 0
    UNION ALL SELECT 4, appid, initialprice FROM priced WHERE positive >= 0 AND negative >= 0 AND n > 100
    UNION ALL SELECT 5, appid, initialprice FROM kept),
steps(step_no, step_name) AS (
    VALUES (1, 'raw'), (2, 'valid_price'), (3, 'valid_counts'), (4, 'enough_ratings'), (5, 'in_period'))
SELECT step_no, step_name, count(appid) AS row_count, count(DISTINCT appid) AS games,
    coalesce(lag(count(appid)) OVER (ORDER BY step_no) - count(appid), 0) AS dropped,
    min(initialprice) / 100 AS min_price, max(initialprice) / 100 AS max_price
FROM steps LEFT JOIN survivors USING (step_no) GROUP BY step_no, step_name"""

CURATION_GATE_SQL = f"""
WITH {RAW_GAMES},
checked AS (
    SELECT 'price_non_negative' AS check_name, row_no, initialprice IS NULL OR initialprice < 0 AS broken FROM raw
    UNION ALL SELECT 'price_below_1000', row_no, initialprice >= 100000 FROM raw
    UNION ALL SELECT 'ratio_in_bounds', row_no, positive / n NOT BETWEEN 0 AND 1 FROM raw
        WHERE n > 100 AND year(day) BETWEEN 2022 AND 2026
    UNION ALL SELECT unnest(['price_non_negative', 'price_below_1000', 'ratio_in_bounds']), NULL, NULL)
SELECT *, violations = 0 AS passed, sum(violations) OVER () = 0 AS publish_allowed
FROM (SELECT check_name, count(row_no) AS rows_checked, count(*) FILTER (broken) AS violations,
             min(row_no) FILTER (broken) AS first_row_no
      FROM checked GROUP BY check_name)"""

RATING_SCORES_SQL = f"""
SELECT row_no, appid, n AS total_ratings, CASE WHEN scored THEN positive / n END AS rating_ratio,
    CASE WHEN scored THEN {WILSON_SCORE} END AS wilson_score
FROM (SELECT *, positive + negative AS n, positive >= 0 AND negative >= 0 AND n > 0 AS scored FROM raw_games)"""

GENRE_VOCABULARY_SQL = f"""
WITH {RAW_GAMES}
SELECT label, row_number() OVER (ORDER BY label)::INT AS label_no, 'genre_' || label AS column_name,
    count(DISTINCT row_no) AS games
FROM (SELECT row_no, unnest(labels) AS label FROM raw) GROUP BY label"""

GENRE_ONE_HOT_SQL = f"""
WITH {RAW_GAMES},
vocabulary AS (
    SELECT coalesce(list(DISTINCT label ORDER BY label), []) AS known FROM (SELECT unnest(labels) AS label FROM raw))
SELECT row_no, appid, labels AS genres, [list_contains(labels, label)::INT FOR label IN known] AS flags,
    len(labels) = 0 AS no_genre
FROM (SELECT *, (SELECT known FROM vocabulary) AS known FROM raw)"""

TOP_DEVELOPERS_FROM_RAW_SQL = f"""
WITH {RAW_GAMES},
developers AS (
    SELECT coalesce(developer_y, developer_x) AS developer, count(*) AS games, sum(n)::BIGINT AS total_ratings,
        sum(wilson_score * n) / sum(n) AS weighted_wilson, avg(initialprice / 100) AS avg_price
    FROM kept WHERE coalesce(developer_y, developer_x) IS NOT NULL GROUP BY 1 HAVING count(*) >= 3)
SELECT developer, row_number() OVER (ORDER BY {SCORE_DESC_ORDER}, developer)::INT AS rank_no, games, total_ratings,
    weighted_wilson, avg_price
FROM developers QUALIFY rank_no <= 15"""

RESOLVE_DEVELOPER_ALIASES_SQL = """
WITH RECURSIVE
named AS (
    SELECT DISTINCT row_no, spelling FROM (SELECT row_no, unnest([developer_x, developer_y]) AS spelling FROM raw_games)
    WHERE trim(spelling, ' ') <> ''),
spellings AS (SELECT spelling, count(*) AS mentions FROM named GROUP BY spelling),
links AS (SELECT DISTINCT a.spelling AS origin, b.spelling AS target FROM named a JOIN named b USING (row_no)),
reached(spelling, other) AS (
    SELECT spelling, spelling FROM spellings
    UNION SELECT spelling, target FROM reached JOIN links ON other = origin)
SELECT own.spelling, own.mentions, first(other ORDER BY theirs.mentions DESC, other) AS canonical_name,
    count(*) AS firm_spellings
FROM reached JOIN spellings own USING (spelling) JOIN spellings theirs ON theirs.spelling = other
GROUP BY own.spelling, own.mentions"""

REPAIR_COLUMN_TYPES_SQL = r"""
WITH numbers AS (
    SELECT row_no, appid, name, trim(release_date, ' ') AS day, lower(trim(is_free, ' ')) AS free_text,
        try_cast(regexp_extract(trim(COLUMNS(* EXCLUDE (row_no, appid, name, release_date)), ' '),
                                '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)
    FROM legacy_games),
counts AS (
    SELECT *, [CASE WHEN x = floor(x) THEN try_cast(x AS BIGINT) END
        FOR x IN [year, discount, positive_ratings, negative_ratings, total_ratings, owners_min, owners_max, ccu]]
        AS whole
    FROM numbers)
SELECT row_no, appid, name,
    CASE WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
         THEN try_cast(day[:10] AS DATE) END AS release_date,
    whole[1] AS year, CASE WHEN isfinite(price) THEN price END AS price,
    CASE free_text WHEN 'true' THEN 1 WHEN 'false' THEN 0 ELSE (is_free <> 0)::INT END AS is_free,
    whole[2] AS discount, whole[3] AS positive_ratings, whole[4] AS negative_ratings, whole[5] AS total_ratings,
    whole[6] AS owners_min, whole[7] AS owners_max, whole[8] AS ccu, coalesce(COLUMNS('^genre_') >= 1, false)::INT
FROM counts"""

RECONCILE_SOURCES_SQL = """
WITH texts AS (
    SELECT row_no, 'name' AS field, appid, name AS stats, store_name AS store FROM raw_games
    UNION ALL SELECT row_no, 'developer', appid, developer_x, developer_y FROM raw_games
    UNION ALL SELECT row_no, 'publisher', appid, publisher_x, publisher_y FROM raw_games),
prices AS (SELECT row_no, appid, price, initialprice * (100 - discount::HUGEINT) / 100 AS cents FROM raw_games),
compared AS (
    SELECT row_no, field, appid,
        CASE WHEN stats IS NULL AND store IS NULL THEN 'both_missing' WHEN stats IS NULL THEN 'stats_missing'
             WHEN store IS NULL THEN 'store_missing' WHEN stats = store THEN NULL
             WHEN lower(trim(stats, ' ')) = lower(trim(store, ' ')) THEN 'spelling' ELSE 'conflict' END AS finding
    FROM texts
    UNION ALL SELECT row_no, 'price', appid,
        CASE WHEN abs(round_even(100 * price, 0) - cents) < 1 THEN NULL
             WHEN abs(price - cents) < 1 THEN 'cents' ELSE 'conflict' END
    FROM prices WHERE isfinite(price) AND cents IS NOT NULL
    UNION ALL SELECT row_no, 'is_free', appid, 'conflict' FROM raw_games WHERE is_free <> (initialprice = 0))
FROM compared WHERE finding IS NOT NULL"""

RELEASE_DRIFT_SQL = f"""
WITH {RAW_GAMES},
sides AS (
    SELECT true AS is_new, initialprice / 100 AS price, n, wilson_score, labels FROM kept
    UNION ALL SELECT false, price, positive_ratings + negative_ratings, wilson_score, coalesce(genres, [])
    FROM published_games),
vocabulary AS (SELECT DISTINCT label FROM (SELECT unnest(labels) AS label FROM sides) WHERE label IS NOT NULL),
observed AS (
    SELECT is_new, 'price' AS variable, price AS x FROM sides
    UNION ALL SELECT is_new, 'total_ratings', n FROM sides
    UNION ALL SELECT is_new, 'wilson_score', round(wilson_score, 9) FROM sides
    UNION ALL SELECT is_new, 'genre_' || label, list_contains(labels, label)::INT FROM sides, vocabulary),
steps AS (
    SELECT *, abs(sum(is_new::INT) OVER so_far / nullif(sum(is_new::INT) OVER whole, 0)
                  - sum(1 - is_new::INT) OVER so_far / nullif(sum(1 - is_new::INT) OVER whole, 0)) AS gap
    FROM observed WHERE isfinite(x)
    WINDOW whole AS (PARTITION BY variable), so_far AS (PARTITION BY variable ORDER BY x)),
variable_names AS (
    SELECT unnest(['price', 'total_ratings', 'wilson_score']) AS variable
    UNION ALL SELECT 'genre_' || label FROM vocabulary)
SELECT variable, count(x) FILTER (is_new) AS n_new, count(x) FILTER (NOT is_new) AS n_old,
    avg(x) FILTER (is_new) AS mean_new, avg(x) FILTER (NOT is_new) AS mean_old, max(gap) AS ks_distance
FROM variable_names LEFT JOIN steps USING (variable) GROUP BY variable"""
