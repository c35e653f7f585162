"""Thresholds for including games in a release and for comparing groups of games."""

FIRST_YEAR = 2022
LAST_YEAR = 2026

# Lower app ids were assigned before the study period, so they are never requested from the store.
MIN_APPID = 1_500_000

# With 100 ratings, the standard error of a rating proportion is at most 0.05. This lower bound is
# exclusive during cleaning but inclusive during release validation.
MIN_RATINGS = 100

# List prices of 1000 dollars or more are treated as unit errors.
PRICE_LIMIT_CENTS = 100_000

# Minimum number of games required to score a genre or developer.
MIN_GENRE_GAMES = 30
MIN_DEVELOPER_GAMES = 3

# Minimum number of selected games required for charts and statistical tests.
MIN_GAMES_TO_ANALYSE = 5
