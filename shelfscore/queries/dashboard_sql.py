"""DuckDB SQL equivalents of the queries in ``queries.dashboard``."""

from shelfscore.queries.shared_sql import (
    SCORE_DESC_ORDER,
    FILTER_MATCHES,
    PRICE_GROUP_AGGREGATES,
    PUBLISHED_GAMES,
    WEIGHTED_RATING,
    WEIGHTED_WILSON,
)

DASHBOARD_OVERVIEW_SQL = f"""
WITH {FILTER_MATCHES}
SELECT filter_id, count(row_no) AS games, (SELECT count(*) FROM published_games) AS games_total,
    coalesce(avg(p), 0) AS avg_price, coalesce(avg(w), 0) AS avg_wilson,
    coalesce(sum(total_ratings), 0)::BIGINT AS total_ratings
FROM saved_filters LEFT JOIN matches USING (filter_id) GROUP BY filter_id"""

FILTER_DOMAINS_SQL = f"""
WITH {PUBLISHED_GAMES}
SELECT 'year' AS setting, row_number() OVER (ORDER BY year) AS choice_no, year::VARCHAR AS choice,
        NULL::DOUBLE AS amount
    FROM games WHERE year IS NOT NULL GROUP BY year
UNION ALL SELECT 'genre', row_number() OVER (ORDER BY genre), genre, NULL FROM genre_names
UNION ALL SELECT 'developer', row_number() OVER (ORDER BY developer), developer, NULL
    FROM games WHERE developer IS NOT NULL GROUP BY developer
UNION ALL SELECT 'price_max', 1, NULL, max(p) FROM games"""

GAMES_BY_YEAR_SQL = f"""
WITH {FILTER_MATCHES}
SELECT filter_id, year, count(*) AS games FROM matches WHERE year IS NOT NULL GROUP BY filter_id, year"""

GENRE_METRICS_LONG_SQL = f"""
WITH {FILTER_MATCHES},
scores AS (
    SELECT filter_id, genre, count(*) AS games, {WEIGHTED_RATING} AS "Weighted Rating",
        {WEIGHTED_WILSON} AS "Weighted Wilson"
    FROM matches JOIN flags USING (row_no) WHERE flag = 1 GROUP BY filter_id, genre HAVING count(*) >= 30)
SELECT filter_id, genre, metric, games, score
FROM scores UNPIVOT INCLUDE NULLS (score FOR metric IN ("Weighted Rating", "Weighted Wilson"))"""

DEVELOPER_TREEMAP_SQL = f"""
WITH {FILTER_MATCHES},
developers AS (
    SELECT filter_id, developer, count(*) AS games, {WEIGHTED_WILSON} AS weighted_wilson
    FROM matches WHERE developer IS NOT NULL GROUP BY filter_id, developer HAVING count(*) >= 3)
SELECT filter_id,
    row_number() OVER (PARTITION BY filter_id ORDER BY {SCORE_DESC_ORDER}, developer)::INT AS rank_no,
    developer, left(developer, 30) AS developer_short, games, weighted_wilson
FROM developers QUALIFY rank_no <= 30"""

PRICE_GROUPS_BY_FILTER_SQL = f"""
WITH {FILTER_MATCHES}
SELECT filter_id, {PRICE_GROUP_AGGREGATES} FROM matches GROUP BY filter_id, price_group HAVING group_no > 0"""

# Defines the `analysable` CTE: matching rows for filters with at least five matches.
ELIGIBLE_MATCHES = f"""{FILTER_MATCHES},
analysable AS (FROM matches QUALIFY count(*) OVER (PARTITION BY filter_id) >= 5)"""

EXPLORATION_PANELS_BY_FILTER_SQL = f"""
WITH {ELIGIBLE_MATCHES},
shown AS (SELECT DISTINCT filter_id FROM analysable),
pair_counts AS (
    SELECT filter_id, a.genre AS subject, b.genre AS metric, count(*) AS games
    FROM analysable JOIN flags a USING (row_no) JOIN flags b USING (row_no) WHERE a.flag = 1 AND b.flag = 1
    GROUP BY ALL),
pairs AS (
    SELECT filter_id, a.genre AS subject, b.genre AS metric FROM shown, genre_names a, genre_names b
    WHERE a.genre >= b.genre),
extremes AS (
    SELECT filter_id, min(p) - if(min(p) = max(p), 0.5, 0) AS lo, max(p) + if(min(p) = max(p), 0.5, 0) AS hi
    FROM analysable GROUP BY filter_id),
bin_counts AS (
    SELECT filter_id, least(39, floor((p - lo) / (hi - lo) * 40))::BIGINT AS bin_no, count(*) AS games
    FROM analysable JOIN extremes USING (filter_id) WHERE p IS NOT NULL GROUP BY ALL),
bins AS (SELECT filter_id, unnest(range(40)) AS bin_no FROM shown),
quartiles AS (
    SELECT filter_id, tier, quantile_cont(w, 0.25) AS q25, quantile_cont(w, 0.5) AS q50, quantile_cont(w, 0.75) AS q75
    FROM analysable WHERE w IS NOT NULL GROUP BY ALL),
boxes AS (
    SELECT filter_id, tier, q25, q50, q75, count(w)::DOUBLE AS n,
        min(w) FILTER (w >= q25 - 1.5 * (q75 - q25)) AS whisker_low,
        max(w) FILTER (w <= q75 + 1.5 * (q75 - q25)) AS whisker_high
    FROM analysable JOIN quartiles USING (filter_id, tier) GROUP BY filter_id, tier, q25, q50, q75)
SELECT filter_id, 'genres' AS panel, subject, metric, coalesce(games, 0)::DOUBLE AS metric_value
    FROM pairs LEFT JOIN pair_counts USING (filter_id, subject, metric)
UNION ALL SELECT filter_id, 'price', bin_no::VARCHAR, 'games', coalesce(games, 0)
    FROM bins LEFT JOIN bin_counts USING (filter_id, bin_no)
UNION ALL SELECT filter_id, 'tier', tier::VARCHAR, metric, figure
    FROM boxes UNPIVOT (figure FOR metric IN (n, q25, q50, q75, whisker_low, whisker_high))"""

SCATTER_FEED_BY_FILTER_SQL = f"""
WITH {ELIGIBLE_MATCHES},
fits AS (
    SELECT filter_id, price_group, regr_slope(w, p) AS slope, regr_intercept(w, p) AS intercept
    FROM analysable WHERE w IS NOT NULL AND p IS NOT NULL GROUP BY filter_id, price_group HAVING min(p) < max(p))
SELECT filter_id, row_no, name, year, if(isnan(price), NULL, price) AS price, price_group,
    if(isnan(rating_ratio), NULL, rating_ratio) AS rating_ratio, wilson_score, total_ratings,
    owners_min, owners_max, owners_midpoint, intercept + slope * p AS trend_score
FROM matches LEFT JOIN fits USING (filter_id, price_group) WHERE w IS NOT NULL"""

DEVELOPER_CHOICES_BY_FILTER_SQL = f"""
WITH {FILTER_MATCHES}
SELECT filter_id, row_number() OVER (PARTITION BY filter_id ORDER BY developer) AS choice_no, developer AS choice
    FROM matches WHERE developer IS NOT NULL GROUP BY filter_id, developer
UNION ALL SELECT filter_id, 0, 'All' FROM saved_filters"""
