"""DuckDB SQL equivalents of the queries in ``queries.inference``, where expressible in SQL."""

from shelfscore.queries.shared_sql import PUBLISHED_GAMES

TREND_LINES_SQL = f"""
WITH {PUBLISHED_GAMES},
points AS (
    SELECT 'price' AS line_name, 'all' AS label, p AS x, w FROM games
    UNION ALL SELECT 'price_by_group', price_group, p, w FROM games WHERE price_group IS NOT NULL
    UNION ALL SELECT 'log_owners', 'all', log10(greatest(owners_midpoint, 1)), w FROM games
        WHERE owners_min_known AND owners_midpoint > 0)
SELECT line_name, label, count(x) AS n, CASE WHEN min(x) < max(x) THEN regr_slope(w, x) END AS slope,
    CASE WHEN min(x) < max(x) THEN regr_intercept(w, x) END AS intercept,
    CASE WHEN min(x) < max(x) AND min(w) < max(w) THEN regr_r2(w, x) END AS r_squared
FROM (FROM points WHERE x IS NOT NULL AND w IS NOT NULL
      UNION ALL VALUES ('price', 'all', NULL, NULL), ('log_owners', 'all', NULL, NULL))
GROUP BY line_name, label"""
