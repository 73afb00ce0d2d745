"""Joining and merging without moving the tables: bucketed copies that meet in place.

A table that is joined on the same column again and again can be stored cut by that column.
Spark then joins bucket by bucket and shuffles neither side. Staged returns and demographics
are cut by county code, and the mart by its key, so that a merge moves only the new rows.
How a table is cut stands in Spark's catalog, so later sessions need a catalog that lasts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from countymart.operators.merge import high_watermark_filter, merge_upsert
from countymart.plans.inputs import prior_mart_table, returns_table, survey_table
from countymart.plans.mart import MART_KEY, build_mart
from countymart.plans.pipeline import Warehouse
from countymart.plans.staging import stage_demographics, stage_returns
from countymart.session import new_run_dir


def save_bucketed(wh: Warehouse, df: DataFrame, name: str, key: str) -> DataFrame:
    """Store `df` cut by `key` and let the SQL name `name` of the warehouse show it; returns the stored table.

    There are as many buckets as the session has shuffle partitions: with fewer, Spark would
    rather shuffle. The rows are complete in a folder of their own before the name changes.
    An earlier table's files stay. Rows should come dealt by `key`, or every task writes a
    file for every bucket.
    """
    buckets = int(wh.spark.conf.get("spark.sql.shuffle.partitions"))
    new, table = f"`{wh.namespace}`.`{name}_{uuid.uuid4().hex[:12]}`", f"`{wh.namespace}`.`{name}`"
    path = f"{wh.location}/{name}/{uuid.uuid4().hex}"
    df.write.format("parquet").bucketBy(buckets, key).option("path", path).saveAsTable(new)
    wh.spark.sql(f"DROP TABLE IF EXISTS {table}")
    wh.spark.sql(f"ALTER TABLE {new} RENAME TO {table}")
    return wh.spark.table(table)


def merge_in_place(wh: Warehouse, batch: DataFrame, name: str) -> DataFrame:
    """Merge mart rows into the bucketed mart `name` by key. The mart's own rows stay in their buckets."""
    current = wh.spark.table(f"`{wh.namespace}`.`{name}`")
    return save_bucketed(wh, merge_upsert(current, batch.repartition(MART_KEY), [MART_KEY]), name, MART_KEY)


def colocated_mart_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The earlier mart after the newest elections were joined and merged bucket by bucket."""
    wh = Warehouse(spark, new_run_dir(spark, "colocated"))
    by_county = lambda df, name: save_bucketed(wh, df.repartition("county_fips"), name, "county_fips")
    staged = by_county(stage_returns(returns_table(spark, folder)), "returns_by_county")
    demographics = by_county(stage_demographics(survey_table(spark, folder)), "demographics_by_county")
    mart = save_bucketed(wh, prior_mart_table(spark, folder).repartition(MART_KEY), "mart_by_key", MART_KEY)
    return merge_in_place(wh, build_mart(high_watermark_filter(staged, mart, "election_year"), demographics), "mart_by_key")
