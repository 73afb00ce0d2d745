"""The yearly switch of the mart to a new survey vintage.

The vintage's responses are loaded, typed and checked together with the returns. Only if all is
well is the mart rebuilt for every election year, so that it never mixes two vintages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countymart.operators.merge import sync_schema
from countymart.operators.quality import has_error, report_frame
from countymart.plans.inputs import PRIOR_MART, payloads_table, returns_table
from countymart.plans.mart import build_mart
from countymart.plans.pipeline import Warehouse, record_checks, replace_checked, run_staging_gate
from countymart.plans.staging import stage_demographics, stage_returns
from countymart.plans.survey import SURVEY_COLUMNS, SURVEY_SCHEMA, UnusablePayloadError, load_payloads
from countymart.session import new_run_dir

NEW_VINTAGE = 2024


class RefusedSwitch(ValueError):
    """The mart can't change to the new vintage; the message says why."""


def typed_survey(responses: DataFrame) -> DataFrame:
    """Survey responses as the survey table: every value as its column's type.

    Raises `RefusedSwitch` naming the columns in which a value doesn't fit.
    """
    kinds = {c: "string" if c == "name" else "double" if c == "b01002_001e" else "long" for c in SURVEY_COLUMNS}
    typed = {c: F.col(c).try_cast(kind) for c, kind in kinds.items()}
    misfits = responses.agg(*(F.count_if(F.col(c).isNotNull() & typed[c].isNull()).alias(c) for c in SURVEY_COLUMNS)).first().asDict()
    wrong = [f"{c} ({n})" for c, n in misfits.items() if n]
    if wrong:
        raise RefusedSwitch(f"values that don't fit their type: {', '.join(wrong)}")
    return responses.select(*(typed[c].alias(c) for c in SURVEY_COLUMNS))


def switch_vintage(spark: SparkSession, wh: Warehouse, payloads: DataFrame, raw_returns: DataFrame, vintage: int) -> None:
    """Rebuild the warehouse's mart on `vintage`, or raise `RefusedSwitch` and leave it as it is.

    The staging checks are recorded before the mart is touched and the orphan rows are kept in
    the audit table. The raw survey table is replaced only if every response can be used.
    """
    if payloads.where(F.col("vintage") == vintage).isEmpty():
        raise RefusedSwitch(f"no response of vintage {vintage}")
    try:
        responses = load_payloads(spark, payloads, wh.root, vintage, wh.namespace)
    except UnusablePayloadError as error:
        raise RefusedSwitch(str(error)) from error
    wh.raw_survey.replace(typed_survey(responses))
    rows, staged, demographics = run_staging_gate(spark, wh, raw_returns, wh.raw_survey.read(), vintage)
    record_checks(wh, report_frame(spark, rows, {"stage": "staging"}))
    if has_error(rows):
        raise RefusedSwitch(f"failed checks: {', '.join(r['check_name'] for r in rows if r['status'] == 'error')}")
    record_checks(wh, report_frame(spark, replace_checked(wh.mart, build_mart(staged, demographics)).collect(), {"stage": "mart"}))


def roll_over(spark: SparkSession, wh: Warehouse, payloads: DataFrame, raw_returns: DataFrame, vintage: int = NEW_VINTAGE) -> str | None:
    """`switch_vintage`, with its outcome kept in the warehouse's `vintage_switches`; returns why it was refused, or None."""
    reason = None
    try:
        switch_vintage(spark, wh, payloads, raw_returns, vintage)
    except RefusedSwitch as refused:
        reason = str(refused)
    outcome = spark.createDataFrame([(vintage, reason is None, reason)], "vintage long, switched boolean, reason string")
    wh.table("vintage_switches", name="vintage_switches").replace_piece(vintage, outcome)
    return reason


def survey_vintage_rollover(spark: SparkSession, folder: str, vintage: int = NEW_VINTAGE) -> DataFrame:
    """The mart after a switch from the earlier run's vintage was tried."""
    wh, returns = Warehouse(spark, new_run_dir(spark, "vintage_rollover")), returns_table(spark, folder)
    wh.mart.adopt(f"{folder.rstrip('/')}/{PRIOR_MART}.parquet")
    roll_over(spark, wh, payloads_table(spark, folder), returns, vintage)
    mart = build_mart(stage_returns(returns), stage_demographics(spark.createDataFrame([], SURVEY_SCHEMA)))
    return sync_schema(wh.mart.read(), mart.schema)
