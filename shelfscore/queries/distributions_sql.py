"""DuckDB SQL equivalents of the queries in ``queries.distributions``."""

from shelfscore.queries.shared_sql import FACETED_SCORES, PUBLISHED_GAMES

# Defines the `variables` CTE: the finite values of every numeric column in long format.
VARIABLES = f"""{PUBLISHED_GAMES},
numbers AS (
    SELECT year, price, discount, positive_ratings, negative_ratings, rating_ratio, wilson_score, owners_min,
        owners_max, owners_midpoint, ccu, total_ratings
    FROM games),
variable_names AS (SELECT column_name FROM (SELECT count(COLUMNS(*)) FROM numbers) UNPIVOT (n FOR column_name IN (*))),
variables AS (FROM (SELECT COLUMNS(*)::DOUBLE FROM numbers) UNPIVOT (x FOR column_name IN (*)) WHERE isfinite(x))"""

SUMMARY_STATS = """count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value, quantile_cont(x, 0.25) AS q25,
    quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max_value"""

HISTOGRAM_TEMPLATE = """
used AS (SELECT * FROM variables WHERE {condition}),
extremes AS (
    SELECT column_name, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM used GROUP BY column_name),
binned AS (
    SELECT column_name, least(floor((x - lo) / (hi - lo) * {bins}), {bins} - 1)::INT AS bin_no, count(*) AS games
    FROM used JOIN extremes USING (column_name) GROUP BY ALL),
histogram AS (
    SELECT column_name, bin_no, lo + (hi - lo) * bin_no / {bins} AS bin_low,
        lo + (hi - lo) * (bin_no + 1) / {bins} AS bin_high, coalesce(games, 0) AS games
    FROM (SELECT *, unnest(range({bins}))::INT AS bin_no FROM extremes) LEFT JOIN binned USING (column_name, bin_no))"""

DESCRIBE_COLUMNS_SQL = f"""
WITH {VARIABLES}
SELECT column_name, {SUMMARY_STATS} FROM variable_names LEFT JOIN variables USING (column_name) GROUP BY column_name"""

DESCRIBE_FREE_VS_PAID_SQL = f"""
WITH {FACETED_SCORES}
SELECT label, {SUMMARY_STATS} FROM (SELECT label, w AS x FROM faceted WHERE facet = 'is_free') GROUP BY label"""

PRICE_HISTOGRAM_SQL = f"""
WITH {VARIABLES}, {HISTOGRAM_TEMPLATE.format(bins=40, condition="column_name = 'price' AND x < 60")}
SELECT * EXCLUDE (column_name) FROM histogram"""

SCORE_HISTOGRAMS_SQL = f"""
WITH {VARIABLES}, {HISTOGRAM_TEMPLATE.format(bins=50, condition="column_name IN ('rating_ratio', 'wilson_score')")}
SELECT * FROM histogram"""

VARIABLE_HISTOGRAMS_SQL = f"""
WITH {VARIABLES}, {HISTOGRAM_TEMPLATE.format(bins=30, condition="column_name IN ('rating_ratio', 'price', 'wilson_score')")}
SELECT * FROM histogram"""

SCORE_BOX_STATS_SQL = f"""
WITH {FACETED_SCORES},
boxes AS (
    SELECT facet, label, quantile_cont(w, 0.25) AS q25, quantile_cont(w, 0.5) AS q50, quantile_cont(w, 0.75) AS q75
    FROM faceted GROUP BY facet, label)
SELECT facet, label, count(*) AS n, q25, q50, q75, min(w) FILTER (fenced) AS whisker_low,
    max(w) FILTER (fenced) AS whisker_high, count(*) FILTER (NOT fenced) AS outliers
FROM (SELECT *, w BETWEEN q25 - 1.5 * (q75 - q25) AND q75 + 1.5 * (q75 - q25) AS fenced
      FROM faceted JOIN boxes USING (facet, label))
GROUP BY facet, label, q25, q50, q75"""

SCORE_DIVERGENCE_SQL = f"""
WITH {PUBLISHED_GAMES},
scored AS (SELECT *, abs(r - w) AS gap FROM games WHERE r IS NOT NULL AND w IS NOT NULL)
SELECT 0 AS digits, count(*) AS n, max(gap) AS max_gap, avg(gap) AS mean_gap, nullif(corr(r, w), 'NaN') AS correlation
    FROM scored
UNION ALL SELECT length(total_ratings::VARCHAR)::INT, count(*), max(gap), avg(gap), nullif(corr(r, w), 'NaN')
    FROM scored WHERE total_ratings > 0 GROUP BY 1"""

MOMENT_PROFILE_SQL = f"""
WITH {VARIABLES}
SELECT column_name, count(x) AS n,
    CASE WHEN count(x) >= 3 THEN if(min(x) = max(x), 0, skewness(centred)) END AS skewness,
    CASE WHEN count(x) >= 4 THEN if(min(x) = max(x), 0, kurtosis(centred)) END AS kurtosis
FROM variable_names
LEFT JOIN (SELECT *, x - avg(x) OVER (PARTITION BY column_name) AS centred FROM variables) USING (column_name)
WHERE column_name IN ('rating_ratio', 'price', 'wilson_score', 'total_ratings') GROUP BY column_name"""
