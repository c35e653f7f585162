"""DuckDB SQL equivalents of ``queries.quality``, excluding free-text columns."""

from shelfscore.queries.shared_sql import FILTER_MATCHES, PUBLISHED_GAMES
from shelfscore.schemas import RELEASE_CORE

# mismatches: games whose genre flags do not match their genre list.
FLAG_MISMATCHES = f"""{PUBLISHED_GAMES},
sides AS (
    SELECT row_no, appid, list_distinct(coalesce(genres, [])) AS listed, coalesce(flagged, []) AS flagged
    FROM games LEFT JOIN (SELECT row_no, list(genre) AS flagged FROM genre_games GROUP BY row_no) USING (row_no)),
mismatches AS (
    SELECT row_no, appid, list_sort([x FOR x IN listed IF NOT list_contains(flagged, x)]) AS only_listed,
        list_sort([x FOR x IN flagged IF NOT list_contains(listed, x)]) AS only_flagged
    FROM sides WHERE list_sort(listed) <> list_sort(flagged))"""

# offences: one row per game and violated consistency rule.
RULE_VIOLATIONS = """
offences AS (
    SELECT 'Free but price > 0' AS rule_name, row_no FROM games WHERE is_free = 1 AND price > 0 AND NOT isnan(price)
    UNION ALL SELECT 'Paid but price == 0', row_no FROM games WHERE is_free = 0 AND price = 0
    UNION ALL SELECT 'Total ratings < 100', row_no FROM games WHERE total_ratings < 100
    UNION ALL SELECT 'Year out of range', row_no FROM games WHERE year NOT BETWEEN 2022 AND 2026
    UNION ALL SELECT 'owners_min > owners_max', row_no FROM games WHERE owners_min > owners_max
    UNION ALL SELECT 'owners_midpoint mismatch', row_no FROM games
        WHERE owners_midpoint <> floor((owners_min + owners_max) / 2)
    UNION ALL SELECT 'Invalid one-hot values in ' || flag_name, row_no FROM flags WHERE (flag IN (0, 1)) IS NOT TRUE)"""

# code_book: each stored column joined to its data dictionary entry.
CODE_BOOK = """
entries AS (
    SELECT c.*, d.* EXCLUDE (column_name), lower(doc_type) AS documented FROM stored_columns c LEFT JOIN column_docs d
      ON d.column_name = c.column_name
      OR (starts_with(c.column_name, 'genre_') AND starts_with(d.column_name, 'genre_X'))
    QUALIFY row_number() OVER (PARTITION BY c.column_name ORDER BY d.column_name <> c.column_name, entry_no) = 1),
code_book AS (
    SELECT column_name, column_no, kind AS actual_kind, doc_type, origin, description, qa_rule,
        CASE WHEN coalesce(doc_type, '') = '' THEN 'undocumented'
             WHEN kind = CASE WHEN documented LIKE '%int%' THEN 'int' WHEN documented LIKE '%float%' THEN 'float'
                              WHEN documented LIKE '%bool%' THEN 'bool' WHEN documented LIKE '%date%' THEN 'date'
                              WHEN documented LIKE '%categorical%' THEN 'string'
                              WHEN documented LIKE '%list%' THEN 'list' ELSE documented END THEN 'match'
             ELSE 'mismatch' END AS type_status
    FROM entries)"""

# filled: completeness statistics per column, treating null and NaN as missing.
COLUMN_COMPLETENESS = f"""{PUBLISHED_GAMES},
cells AS (
    SELECT COLUMNS(*)::VARCHAR FROM (
        SELECT * EXCLUDE (row_no, p, r, w, tier) REPLACE (
            if(isnan(price), NULL, price) + 0 AS price, if(isnan(rating_ratio), NULL, rating_ratio) + 0 AS rating_ratio,
            if(isnan(wilson_score), NULL, wilson_score) + 0 AS wilson_score, to_json(genres) AS genres)
        FROM games)),
counted AS (
    SELECT column_name, kind, count(cell) AS non_null, count(DISTINCT cell) AS distinct_values,
        (SELECT count(*) FROM games) - count(cell) AS missing
    FROM (SELECT column_name, kind FROM stored_columns UNION SELECT 'total_ratings', 'int')
    LEFT JOIN (FROM cells UNPIVOT (cell FOR column_name IN (COLUMNS(*)))) USING (column_name)
    GROUP BY column_name, kind),
filled AS (
    SELECT *, round_even(10000 * missing / nullif(missing + non_null, 0), 0) / 100 AS missing_pct FROM counted)"""

# chart_prices: raw and published prices, capped at $200 for charting.
CHART_PRICES = f"""{PUBLISHED_GAMES},
chart_prices AS (
    SELECT 'raw' AS stage, least(initialprice, 20000) / 100 AS x FROM raw_games WHERE initialprice IS NOT NULL
    UNION ALL SELECT 'published', least(p, 200) FROM games WHERE p IS NOT NULL)"""

RELEASE_CHECKLIST_SQL = f"""
WITH {FLAG_MISMATCHES},
counts AS (
    SELECT count(*) AS rows_checked, count(*) - count(DISTINCT appid) AS "AppID Uniqueness",
        count(*) FILTER (price IS NULL OR isnan(price) OR price < 0) AS "Price Non-Negativity",
        count(*) FILTER ((r BETWEEN 0 AND 1) IS NOT TRUE) AS "Rating Ratio Bounds",
        count(*) FILTER ((w BETWEEN 0 AND 1) IS NOT TRUE) AS "Wilson Score Bounds",
        count(*) FILTER ((year BETWEEN 2022 AND 2026) IS NOT TRUE) AS "Year Range",
        count(*) FILTER ((total_ratings >= 100) IS NOT TRUE) AS "Min Ratings Threshold",
        (SELECT count(*) FROM stored_columns WHERE column_name IN
            ('owners', 'total_ratings', 'initialprice', 'store_name', 'developer_x', 'publisher_x'))
            AS "Redundant Columns",
        count(owners_min) FILTER (NOT owners_min_known) AS "MNAR owners_min",
        count(*) FILTER (is_free = 1 AND price > 0 AND NOT isnan(price)) AS "is_free/price Consistency",
        (SELECT count(*) FROM mismatches) AS "Genre Encoding"
    FROM games)
SELECT check_name, if(violations = 0, 'PASS', 'FAIL') AS status, violations, rows_checked
FROM counts UNPIVOT (violations FOR check_name IN (COLUMNS(* EXCLUDE rows_checked)))"""

RELEASE_INTEGRITY_SQL = f"""
WITH {PUBLISHED_GAMES},
header AS (SELECT list(column_name ORDER BY column_no) AS stored FROM stored_columns),
counts AS (
    SELECT count(*) AS rows_checked, count(*) - count(appid) AS appid_present, count(*) - count(name) AS name_present,
        (SELECT count(*) FROM header
         WHERE stored <> {list(RELEASE_CORE)} || list_sort([x FOR x IN stored IF starts_with(x, 'genre_')]))
            AS column_order
    FROM games)
SELECT check_name, if(violations = 0, 'PASS', 'FAIL') AS status, violations, rows_checked
FROM counts UNPIVOT (violations FOR check_name IN (COLUMNS(* EXCLUDE rows_checked)))"""

AUDIT_FINDINGS_SQL = f"""
WITH {PUBLISHED_GAMES}, {RULE_VIOLATIONS}, {CODE_BOOK},
findings AS (
    SELECT 'type_mismatch' AS category, column_name AS detail, doc_type AS documented, NULL::BIGINT AS violations
    FROM code_book WHERE type_status = 'mismatch'
    UNION ALL SELECT 'logic', rule_name, NULL, count(*) FROM offences GROUP BY rule_name)
SELECT * FROM findings
UNION ALL SELECT 'summary', 'All checks passed', NULL, NULL WHERE NOT EXISTS (FROM findings)"""

FIRST_OFFENDERS_SQL = f"""
WITH {PUBLISHED_GAMES}, {RULE_VIOLATIONS}
SELECT rule_name, row_number() OVER (PARTITION BY rule_name ORDER BY row_no)::INT AS sample_no,
    count(*) OVER (PARTITION BY rule_name) AS violations, row_no, appid, name
FROM offences JOIN games USING (row_no) QUALIFY sample_no <= if(rule_name LIKE 'Invalid%', 2, 3)"""

CODEBOOK_QUARANTINE_SQL = f"""
WITH {PUBLISHED_GAMES},
judged AS (
    SELECT row_no, appid AS id, appid > 0 AND count(*) OVER (PARTITION BY appid) = 1 AS appid,
        length(name) <= 255 AS name, developer IS NOT NULL AS developer,
        year(release_date) BETWEEN 2022 AND 2026 AND year = year(release_date) AS period,
        g.price >= 0 AND NOT isnan(g.price) AS price,
        (g.is_free = 1 AND g.price = 0) OR (g.is_free = 0 AND g.price <> 0 AND NOT isnan(g.price)) AS is_free,
        coalesce(discount BETWEEN 0 AND 100, true) AS discount,
        price_group IN ('Free', '<$10', '$10-30', '>$30') AS price_group,
        positive_ratings >= 0 AND negative_ratings >= 0 AND total_ratings >= 100 AS ratings,
        r BETWEEN 0 AND 1 AND w BETWEEN 0 AND 1 AS scores,
        CASE owners_min_known WHEN false THEN owners_min IS NULL
             WHEN true THEN owners_min BETWEEN 0 AND owners_max END AS owners,
        coalesce(ccu >= 0, true) AS ccu,
        row_no NOT IN (SELECT row_no FROM flags WHERE (flag IN (0, 1)) IS NOT TRUE) AS flags
    FROM games g)
SELECT row_no, id AS appid, list(rule_name ORDER BY rule_name) AS failed
FROM judged UNPIVOT INCLUDE NULLS (met FOR rule_name IN (COLUMNS(* EXCLUDE (row_no, id))))
WHERE met IS NOT TRUE GROUP BY row_no, id"""

DATA_DICTIONARY_SQL = f"WITH {PUBLISHED_GAMES}, {CODE_BOOK} SELECT * FROM code_book"

DATA_QUALITY_OVERVIEW_SQL = f"""
WITH {CHART_PRICES},
gaps AS (
    SELECT subject, gap::DOUBLE AS nulls,
        round_even(10000 * gap / (SELECT count(*) FROM raw_games), 0) / 100 AS null_pct
    FROM (SELECT count(*) - count(COLUMNS(*))
          FROM (SELECT * REPLACE (if(isnan(price), NULL, price) AS price) FROM raw_games))
    UNPIVOT (gap FOR subject IN (COLUMNS(*))) WHERE gap > 0),
spread AS (
    SELECT stage, count(x)::DOUBLE AS count, min(x) AS min, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
        quantile_cont(x, 0.75) AS q75, max(x) AS max
    FROM (FROM chart_prices UNION ALL VALUES ('raw', NULL), ('published', NULL)) GROUP BY stage)
SELECT 'missing' AS topic, * FROM gaps UNPIVOT (metric_value FOR metric IN ("nulls", null_pct))
UNION ALL SELECT 'price', * FROM spread UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(* EXCLUDE stage)))
UNION ALL SELECT 'summary', 'raw', 'records', count(*) FROM raw_games
UNION ALL SELECT 'summary', 'published', 'records', count(*) FROM games
UNION ALL SELECT 'summary', 'published', 'avg_price', avg(p) FROM games
UNION ALL SELECT 'summary', 'published', 'avg_wilson', avg(w) FROM games"""

PRICE_BOX_STATS_SQL = f"""
WITH {CHART_PRICES},
boxes AS (
    SELECT stage, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75
    FROM chart_prices GROUP BY stage)
SELECT stage, count(*) AS n, q25, q50, q75, min(x) FILTER (fenced) AS whisker_low,
    max(x) FILTER (fenced) AS whisker_high, count(*) FILTER (NOT fenced) AS outliers
FROM (SELECT *, x BETWEEN q25 - 1.5 * (q75 - q25) AND q75 + 1.5 * (q75 - q25) AS fenced
      FROM chart_prices JOIN boxes USING (stage))
GROUP BY stage, q25, q50, q75"""

QUALITY_CHECKS_BY_FILTER_SQL = f"""
WITH {FILTER_MATCHES},
counts AS (
    SELECT filter_id, count(*) - count(DISTINCT appid) AS appid_unique,
        count(*) FILTER (m.price IS NULL OR isnan(m.price) OR m.price < 0) AS price,
        count(*) FILTER ((r BETWEEN 0 AND 1) IS NOT TRUE) AS rating_ratio,
        count(*) FILTER ((w BETWEEN 0 AND 1) IS NOT TRUE) AS wilson_score,
        count(*) FILTER (m.year NOT BETWEEN 2022 AND 2026) AS year,
        count(*) FILTER (m.total_ratings < 100) AS total_ratings,
        count(owners_min) FILTER (NOT owners_min_known) AS owners_masked,
        count(*) FILTER (is_free = 1 AND m.price > 0 AND NOT isnan(m.price)) AS free_price,
        (SELECT count(*) FROM stored_columns WHERE regexp_full_match(column_name,
            'owners|total_ratings|initialprice|store_name|temp_total|(developer|publisher|price)_(spy|store)'))
            AS redundant_columns
    FROM matches m GROUP BY filter_id)
SELECT *, if(violations = 0, 'PASS', 'FAIL') AS status
FROM counts UNPIVOT (violations FOR check_name IN (COLUMNS(* EXCLUDE filter_id)))"""

REDUNDANCY_AUDIT_SQL = f"""
WITH {PUBLISHED_GAMES}
SELECT count(*) AS row_count, 'total_ratings' IN (SELECT column_name FROM stored_columns) AS has_total_ratings,
    'owners' IN (SELECT column_name FROM stored_columns) AS has_owners_text,
    count(*) - count(total_ratings) AS totals_underivable,
    count(*) FILTER ((year = year(release_date)) IS NOT TRUE) AS year_mismatches, year_mismatches = 0 AS year_redundant,
    count(*) FILTER (total_ratings > 0 AND (r IS NULL OR abs(r - positive_ratings / total_ratings) > 1e-9))
        AS ratio_mismatches,
    nullif(corr(r, w), 'NaN') AS score_correlation
FROM games"""

GENRE_FLAG_MISMATCHES_SQL = f"WITH {FLAG_MISMATCHES} SELECT * FROM mismatches"

COLUMN_GAPS_SQL = f"""
WITH {COLUMN_COMPLETENESS}
SELECT column_name, missing, missing_pct, if(column_name = 'owners_min', 'MNAR', 'MCAR') AS mechanism,
    row_number() OVER (ORDER BY missing DESC, column_name)::INT AS rank_no
FROM filled SEMI JOIN stored_columns USING (column_name) WHERE missing > 0"""

COLUMN_PROFILE_SQL = f"""
WITH {COLUMN_COMPLETENESS} SELECT column_name, kind, non_null, missing_pct AS null_pct, distinct_values FROM filled"""
