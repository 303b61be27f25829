"""DataFrame operators: readings, rollups, reports, quality checks, zones and statistics.

Each operator is a function from DataFrames to a DataFrame, built from
built-in expressions, aggregations, joins and windows so that Catalyst plans
it and the work is spread over the cluster.
"""
