"""DuckDB SQL equivalents of the queries in ``queries.exports``."""

from shelfscore.queries.shared_sql import FILTER_MATCHES
from shelfscore.schemas import RELEASE_CORE

NAN_TO_NULL_COLUMNS = """* REPLACE (
    if(isnan(price), NULL, price) AS price, if(isnan(rating_ratio), NULL, rating_ratio) AS rating_ratio,
    if(isnan(wilson_score), NULL, wilson_score) AS wilson_score)"""

FILTERED_EXPORT_SQL = f"""
SELECT row_no, row_number() OVER (ORDER BY wilson_score DESC NULLS LAST, row_no) AS rank_no, name, price, price_group,
    rating_ratio, wilson_score, year, developer, genres, positive_ratings + negative_ratings AS total_ratings
FROM (SELECT {NAN_TO_NULL_COLUMNS} FROM published_games)
WHERE year IN (2023, 2024, 2025) AND price BETWEEN 5 AND 30 AND (genre_puzzle = 1 OR genre_tactics = 1)"""

SEARCH_EXPORT_SQL = f"""
WITH {FILTER_MATCHES}
SELECT filter_id, row_no,
    row_number() OVER (PARTITION BY filter_id ORDER BY wilson_score DESC NULLS LAST, row_no) AS rank_no,
    appid, name, m.developer, price, year, total_ratings, rating_ratio, wilson_score
FROM (SELECT {NAN_TO_NULL_COLUMNS} FROM matches) m JOIN saved_filters f USING (filter_id)
WHERE (name_pattern <> '' OR f.developer NOT IN ('', 'All'))
  AND (coalesce(name_pattern, '') = '' OR try(regexp_matches(name, name_pattern, 'i')))
  AND (coalesce(f.developer, '') IN ('', 'All') OR m.developer = f.developer)"""

CSV_ROUND_TRIP_SQL = f"""
SELECT row_no, appid, name, release_date, developer, publisher, price, wilson_score, owners_min, owners_min_known,
    genres, genre_arcade
FROM (SELECT {NAN_TO_NULL_COLUMNS} FROM published_games)"""

VERIFY_EXPORT_FILES_SQL = rf"""
WITH files AS (
    SELECT file_id, coalesce(content, '') AS body, string_split_regex(body, '\r?\n')[1] AS line,
        if(line = '', [], string_split(line, ',')) AS header, {list(RELEASE_CORE)} AS core
    FROM export_files)
SELECT file_id, sha256(body)[:16] AS checksum, strlen(body) AS size_bytes, len(header)::INT AS column_count,
    [x FOR x IN core IF NOT list_contains(header, x)] AS missing_columns,
    [x FOR x IN header IF NOT list_contains(core, x) AND NOT starts_with(x, 'genre_')] AS extra_columns,
    header = core || list_sort([x FOR x IN header IF starts_with(x, 'genre_')]) AS layout_ok
FROM files"""
