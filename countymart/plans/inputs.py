"""Reading the landed tables from a folder of Parquet files.

Every job takes the folder as an argument, so the same code runs on a test
folder or on the production landing zone. Reads are lazy: only the columns a
job selects are decoded and its filters are pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countymart.functions.text import UNICODE_WHITESPACE

RETURNS = "county_returns"
SURVEY = "acs_county"
PAYLOADS = "acs_payloads"
PRIOR_MART = "prior_mart"

# The snapshot file that supersedes the older one; streaming jobs replay it.
NEWEST_SNAPSHOT_FILE = "countypres_2000-2024.csv"

# The survey vintage joined to every election year.
DEFAULT_VINTAGE = 2023

# The same white-space set as `trim_text`, for the DuckDB statements of the same results.
SQL_WHITESPACE = "(" + " || ".join(f"chr({ord(c)})" for c in UNICODE_WHITESPACE) + ")"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def returns_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RETURNS)


def survey_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SURVEY)


def payloads_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PAYLOADS)


def prior_mart_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PRIOR_MART)
