"""DataFrame operators: parsing, merging, summaries, series, statistics, health and locations."""
