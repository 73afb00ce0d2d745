"""countymart: checked, incrementally maintained county election marts on Spark.

Reads landed election-return lines and census survey extracts, repairs county
codes, collapses vote modes without double counting, joins votes to
demographics, grades data-quality checks and publishes the mart by safe,
idempotent replace or merge. See README.md for the jobs.
"""

__version__ = "0.1.0"
