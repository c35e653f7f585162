"""DuckDB SQL equivalents of the queries in ``queries.exploration``."""

from shelfscore.queries.shared_sql import (
    SCORE_DESC_ORDER,
    PRICE_GROUP_AGGREGATES,
    PUBLISHED_GAMES,
    WEIGHTED_RATING,
    WEIGHTED_WILSON,
)

EXPLORATION_REPORT_SQL = f"""
WITH {PUBLISHED_GAMES},
members AS (
    SELECT 'genre' AS facet, genre AS label, 30 AS needed, row_no FROM genre_games
    UNION ALL SELECT 'price_group', price_group, 1, row_no FROM games
    UNION ALL SELECT 'tier', tier::VARCHAR, 1, row_no FROM games
    UNION ALL SELECT 'developer', developer, 3, row_no FROM games)
SELECT facet, label, count(*) AS games, avg(p) AS avg_price, avg(r) AS avg_rating, avg(w) AS avg_wilson,
    {WEIGHTED_WILSON} AS weighted_wilson
FROM members JOIN games USING (row_no) WHERE label IS NOT NULL
GROUP BY facet, label, needed HAVING count(*) >= needed"""

POPULARITY_TIERS_SQL = f"""
WITH {PUBLISHED_GAMES}
SELECT row_no, appid, owners_midpoint, tier AS tier_no,
    ['1. Very Low (<20k)', '2. Low (20k-100k)', '3. Medium (100k-500k)', '4. High (500k-2M)',
     '5. Very High (>2M)'][tier] AS popularity_tier
FROM games"""

PRICE_GROUP_SUMMARY_SQL = f"""
WITH {PUBLISHED_GAMES} SELECT {PRICE_GROUP_AGGREGATES} FROM games GROUP BY price_group HAVING group_no > 0"""

GENRE_COUNTS_SQL = f"""
WITH {PUBLISHED_GAMES}
SELECT genre, count(row_no) AS games, row_number() OVER (ORDER BY count(row_no) DESC, genre)::INT AS rank_no
FROM genre_names LEFT JOIN genre_games USING (genre) GROUP BY genre QUALIFY rank_no <= 15"""

GENRE_PERFORMANCE_SQL = f"""
WITH {PUBLISHED_GAMES}
SELECT *, row_number() OVER (ORDER BY {SCORE_DESC_ORDER}, genre)::INT AS rank_no
FROM (SELECT genre, count(*) AS games, avg(w) AS avg_wilson, {WEIGHTED_RATING} AS weighted_rating,
             {WEIGHTED_WILSON} AS weighted_wilson, avg(p) AS avg_price
      FROM genre_games GROUP BY genre HAVING count(*) >= 30)"""

GENRE_COOCCURRENCE_SQL = f"""
WITH {PUBLISHED_GAMES},
together AS (
    SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS games
    FROM genre_games a JOIN genre_games b USING (row_no) GROUP BY ALL)
SELECT a.genre AS genre_a, b.genre AS genre_b, coalesce(games, 0) AS games
FROM genre_names a JOIN genre_names b ON a.genre >= b.genre
LEFT JOIN together ON genre_a = a.genre AND genre_b = b.genre"""

GENRE_TRENDS_SQL = f"""
WITH {PUBLISHED_GAMES},
yearly AS (
    SELECT genre, year, count(*) AS games,
        100 * count(*) / (SELECT count(*) FROM games other WHERE other.year = g.year) AS share_pct,
        avg(p) AS avg_price, {WEIGHTED_WILSON} AS weighted_wilson
    FROM genre_games g WHERE year BETWEEN 2022 AND 2026 GROUP BY genre, year)
SELECT this.*, CASE WHEN this.year > 2022 THEN this.games - coalesce(earlier.games, 0) END AS games_change
FROM yearly this LEFT JOIN yearly earlier ON earlier.genre = this.genre AND earlier.year = this.year - 1"""

DEVELOPER_RANKING_SQL = f"""
WITH {PUBLISHED_GAMES},
developers AS (
    SELECT developer, count(*) AS games, {WEIGHTED_RATING} AS weighted_rating, {WEIGHTED_WILSON} AS weighted_wilson,
        avg(p) AS avg_price
    FROM games WHERE developer IS NOT NULL GROUP BY developer HAVING count(*) >= 3)
SELECT developer, row_number() OVER (ORDER BY {SCORE_DESC_ORDER}, developer)::INT AS rank_no, games,
    weighted_rating, weighted_wilson, avg_price
FROM developers QUALIFY rank_no <= 20"""
