"""DataFrame-in, DataFrame-out operators that process all stations at once.

A *series* has the columns `location_id`, `ts` and `value`. Raw rows can be arbitrarily skewed by
station, so they only go through aggregations with a map-side combine. Per-station windows and
grouped functions run after hourly aggregation, which limits a station to 8,784 rows a year
regardless of how many readings it sent.
"""
