"""DataFrame-to-DataFrame operators: feed joins, profiles, statistics, models, report data."""
