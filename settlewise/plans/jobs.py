"""Runnable jobs: one function per query, each taking a session and a landing root.

``root`` is a folder holding the landed tables as Parquet (``card_feed``,
``bank_feed``, ``account_list``, ``settlement_docs``, ``landed_files``,
``account_versions``, ``version_log``). Jobs that must write (loads, the
build, history changes) write below the session's shared checkpoint folder
and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlewise.operators import (approximate, audits, checks, matching, payment_analysis, profiling, scoring,
                                  settlement_analysis, staging)
from settlewise.operators.marts import fct_settlements as build_fct_settlements
from settlewise.plans import incremental, refresh
from settlewise.plans.build import build_marts as run_build
from settlewise.plans.graph import Landing
from settlewise.session import cut_lineage, run_dir
from settlewise.sources import history, landing, loaders, tables

AS_OF_DEFAULT = dt.datetime(2026, 2, 10, 14, 5, 0, tzinfo=dt.timezone.utc)     # read_accounts_as_of default
RESTORE_TS_DEFAULT = dt.datetime(2026, 1, 6, 0, 0, 0, tzinfo=dt.timezone.utc)  # restore_accounts_as_of default


# Sources and loads.

def landed_file_manifest(spark: SparkSession, root: str) -> DataFrame:
    return landing.landed_file_manifest(Landing(spark, root).landed_files)


def _load_and_write(spark: SparkSession, root: str, job: str, table: str) -> DataFrame:
    """Write one raw table and its rejects, return the raw table read back."""
    src = Landing(spark, root)
    out = run_dir(spark, job)
    raw = {"card": src.raw_card, "bank": src.raw_bank, "accounts": src.raw_accounts,
           "settlements": loaders.load_settlement_docs(src.settlement_lines)}[table]
    lines = {"card": dict(card_lines=src.card_lines), "bank": dict(bank_lines=src.bank_lines),
             "accounts": dict(account_lines=src.account_lines),
             "settlements": dict(doc_lines=src.settlement_lines)}[table]
    tables.write_new(raw, f"{out}/raw")
    tables.write_new(loaders.load_rejects(**lines), f"{out}/rejects")
    return tables.read_table(spark, f"{out}/raw")


def load_card_feed(spark: SparkSession, root: str) -> DataFrame:
    return _load_and_write(spark, root, "load_card_feed", "card")


def load_bank_feed(spark: SparkSession, root: str) -> DataFrame:
    return _load_and_write(spark, root, "load_bank_feed", "bank")


def load_account_list(spark: SparkSession, root: str) -> DataFrame:
    return _load_and_write(spark, root, "load_account_list", "accounts")


def load_settlement_docs(spark: SparkSession, root: str) -> DataFrame:
    return _load_and_write(spark, root, "load_settlement_docs", "settlements")


def load_rejects(spark: SparkSession, root: str) -> DataFrame:
    return Landing(spark, root).rejects


# Staged models and marts.

def stg_accounts(spark: SparkSession, root: str) -> DataFrame:
    return Landing(spark, root).stg_accounts


def stg_card_payments(spark: SparkSession, root: str) -> DataFrame:
    return Landing(spark, root).stg_card_payments


def stg_bank_payments(spark: SparkSession, root: str) -> DataFrame:
    return Landing(spark, root).stg_bank_payments


def stg_settlements(spark: SparkSession, root: str) -> DataFrame:
    return Landing(spark, root).stg_settlements


def int_payments_unioned(spark: SparkSession, root: str) -> DataFrame:
    return Landing(spark, root).int_payments_unioned


def dim_accounts(spark: SparkSession, root: str) -> DataFrame:
    return Landing(spark, root).dim_accounts


def dim_dates(spark: SparkSession, root: str) -> DataFrame:
    return Landing(spark, root).dim_dates


def fct_payments(spark: SparkSession, root: str) -> DataFrame:
    return Landing(spark, root).fct_payments


def fct_settlements(spark: SparkSession, root: str) -> DataFrame:
    return Landing(spark, root).fct_settlements


def fct_settlement_reasons(spark: SparkSession, root: str) -> DataFrame:
    return Landing(spark, root).fct_settlement_reasons


def fct_data_quality_log(spark: SparkSession, root: str) -> DataFrame:
    return Landing(spark, root).fct_data_quality_log


# Data tests: they read every model, so the costly ones are staged once.

def _staged_landing(spark: SparkSession, root: str, job: str, read_once: tuple[str, ...] = ()) -> Landing:
    return Landing(spark, root, stage_dir=run_dir(spark, job), read_once=read_once)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_not_null(_staged_landing(spark, root, "check_not_null").models())


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    # Only the defect register reads the payment fact here.
    return checks.check_unique(_staged_landing(spark, root, "check_unique", ("fct_payments",)).models())


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_accepted_values(_staged_landing(spark, root, "check_accepted_values").models())


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    src = Landing(spark, root)
    return checks.check_relationships(src.int_payments_unioned, src.dim_accounts)


def check_row_conservation(spark: SparkSession, root: str) -> DataFrame:
    src = Landing(spark, root)
    return checks.check_row_conservation(src.fct_payments, src.int_payments_unioned,
                                         src.stg_card_payments, src.stg_bank_payments)


def check_report(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_report_rows(_staged_landing(spark, root, "check_report").models())


# Profiling of the raw tables.

def settlement_preview(spark: SparkSession, root: str) -> DataFrame:
    return profiling.settlement_preview(Landing(spark, root).raw_settlements)


def raw_checks(spark: SparkSession, root: str) -> DataFrame:
    src = Landing(spark, root)
    return profiling.raw_checks(src.raw_card, src.raw_bank, src.raw_accounts, src.raw_settlements)


def currency_frequency(spark: SparkSession, root: str) -> DataFrame:
    return profiling.currency_frequency(Landing(spark, root).raw_card)


def monthly_volume(spark: SparkSession, root: str) -> DataFrame:
    return profiling.monthly_volume(Landing(spark, root).raw_card)


def unreconciled_rate(spark: SparkSession, root: str) -> DataFrame:
    return profiling.unreconciled_rate(Landing(spark, root).raw_settlements)


def unreconciled_value(spark: SparkSession, root: str) -> DataFrame:
    return profiling.unreconciled_value(Landing(spark, root).raw_settlements)


def processor_failure_rate(spark: SparkSession, root: str) -> DataFrame:
    return profiling.processor_failure_rate(Landing(spark, root).raw_settlements)


def top_stuck_accounts(spark: SparkSession, root: str) -> DataFrame:
    return profiling.top_stuck_accounts(Landing(spark, root).raw_settlements)


def failed_reason_codes(spark: SparkSession, root: str) -> DataFrame:
    return profiling.failed_reason_codes(Landing(spark, root).raw_settlements)


def reason_code_share(spark: SparkSession, root: str) -> DataFrame:
    return profiling.reason_code_share(Landing(spark, root).raw_settlements)


def contradictory_settlements(spark: SparkSession, root: str) -> DataFrame:
    return profiling.contradictory_settlements(Landing(spark, root).raw_settlements)


# Settlement analyses.

def processor_z_test(spark: SparkSession, root: str) -> DataFrame:
    return settlement_analysis.processor_z_test(Landing(spark, root).fct_settlements)


def account_concentration(spark: SparkSession, root: str) -> DataFrame:
    return settlement_analysis.account_concentration(Landing(spark, root).fct_settlements)


def chase_worklist(spark: SparkSession, root: str) -> DataFrame:
    return settlement_analysis.chase_worklist(Landing(spark, root).fct_settlements)


def reason_code_prevalence(spark: SparkSession, root: str) -> DataFrame:
    return settlement_analysis.reason_code_prevalence(Landing(spark, root).fct_settlements)


def ageing_summary(spark: SparkSession, root: str) -> DataFrame:
    return settlement_analysis.ageing_summary(Landing(spark, root).fct_settlements)


def daily_unreconciled_trend(spark: SparkSession, root: str) -> DataFrame:
    return settlement_analysis.daily_unreconciled_trend(Landing(spark, root).fct_settlements)


def failure_rate_by_band_processor(spark: SparkSession, root: str) -> DataFrame:
    return settlement_analysis.failure_rate_by_band_processor(Landing(spark, root).fct_settlements)


def reconciliation_overview(spark: SparkSession, root: str) -> DataFrame:
    return settlement_analysis.reconciliation_overview(Landing(spark, root).fct_settlements)


def settlement_ageing_as_of(spark: SparkSession, root: str) -> DataFrame:
    return settlement_analysis.settlement_ageing_as_of(Landing(spark, root).stg_settlements)


def risk_band_mismatch(spark: SparkSession, root: str) -> DataFrame:
    src = Landing(spark, root)
    return settlement_analysis.risk_band_mismatch(src.fct_settlements, src.stg_accounts)


def stratified_audit_sample(spark: SparkSession, root: str) -> DataFrame:
    src = Landing(spark, root)
    staged = staging.settlement_fields(src.raw_settlements, keep=["file_path", "line_no"])
    return approximate.stratified_audit_sample(build_fct_settlements(staged))


def approx_distinct_accounts_by_day(spark: SparkSession, root: str) -> DataFrame:
    return approximate.approx_distinct_accounts_by_day(Landing(spark, root).raw_card)


def approx_gross_quantiles_by_processor(spark: SparkSession, root: str) -> DataFrame:
    return approximate.approx_gross_quantiles_by_processor(Landing(spark, root).raw_settlements)


def approx_heavy_accounts(spark: SparkSession, root: str) -> DataFrame:
    return approximate.heavy_accounts(Landing(spark, root).raw_card)


def settlement_arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    src = Landing(spark, root)
    return audits.settlement_arrival_lag(src.raw_settlements, src.landed_files)


def settlement_doc_paths(spark: SparkSession, root: str) -> DataFrame:
    return audits.settlement_doc_paths(Landing(spark, root).raw_settlements)


# Payment analyses and audits.

def payments_monthly_rollup(spark: SparkSession, root: str) -> DataFrame:
    return payment_analysis.payments_monthly_rollup(Landing(spark, root).fct_payments)


def payments_account_rollup(spark: SparkSession, root: str) -> DataFrame:
    return payment_analysis.payments_account_rollup(Landing(spark, root).fct_payments)


def payments_weekday_rollup(spark: SparkSession, root: str) -> DataFrame:
    src = Landing(spark, root)
    return payment_analysis.payments_weekday_rollup(src.fct_payments, src.dim_dates)


def account_payment_summary(spark: SparkSession, root: str) -> DataFrame:
    src = Landing(spark, root)
    return payment_analysis.account_payment_summary(src.fct_payments, src.dim_accounts)


def out_of_period_payments(spark: SparkSession, root: str) -> DataFrame:
    return payment_analysis.out_of_period_payments(Landing(spark, root).fct_payments)


def unknown_account_exposure(spark: SparkSession, root: str) -> DataFrame:
    src = Landing(spark, root)
    return payment_analysis.unknown_account_exposure(src.raw_card, src.raw_bank, src.stg_accounts)


def duplicate_txn_report(spark: SparkSession, root: str) -> DataFrame:
    return audits.duplicate_txn_report(Landing(spark, root).raw_card)


def negative_amount_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.negative_amount_audit(Landing(spark, root).raw_card)


def status_mapping_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.status_mapping_audit(Landing(spark, root).raw_bank)


def defects_by_file(spark: SparkSession, root: str) -> DataFrame:
    return audits.defects_by_file(Landing(spark, root).card_lines)


def feed_arrival_by_day(spark: SparkSession, root: str) -> DataFrame:
    src = Landing(spark, root)
    return audits.feed_arrival_by_day(src.landed_files, src.card_lines, src.bank_lines, src.account_lines,
                                      src.settlement_lines)


# Account history.

def _account_history(spark: SparkSession, root: str, job: str) -> history.VersionedTable:
    src = Landing(spark, root)
    return history.VersionedTable.create(spark, f"{run_dir(spark, job)}/accounts",
                                         src.table("account_versions"), src.table("version_log"))


def read_accounts_as_of(spark: SparkSession, root: str, ts: dt.datetime = AS_OF_DEFAULT) -> DataFrame:
    src = Landing(spark, root)
    return history.read_as_of(src.table("account_versions"), src.table("version_log"), ts)


def delete_accounts_where(spark: SparkSession, root: str, predicate=None) -> DataFrame:
    predicate = predicate if predicate is not None else F.col("region") == F.lit("Scotland")
    return _account_history(spark, root, "delete_accounts_where").delete_where(predicate)


def restore_accounts_as_of(spark: SparkSession, root: str, ts: dt.datetime = RESTORE_TS_DEFAULT,
                           new_ts: dt.datetime | None = None) -> DataFrame:
    return _account_history(spark, root, "restore_accounts_as_of").restore_as_of(ts, new_ts)


def account_version_counts(spark: SparkSession, root: str) -> DataFrame:
    src = Landing(spark, root)
    return history.version_counts(src.table("account_versions"), src.table("version_log"))


def dim_accounts_history(spark: SparkSession, root: str) -> DataFrame:
    src = Landing(spark, root)
    return history.attribute_periods(src.table("account_versions"), src.table("version_log"))


# The nightly build.

def build_marts(spark: SparkSession, root: str) -> DataFrame:
    return run_build(spark, root, run_dir(spark, "build_marts")).row_counts


# Incremental maintenance.

def resume_feed_loading(spark: SparkSession, root: str) -> DataFrame:
    src = Landing(spark, root)
    feeds = {"card": src.card_lines, "bank": src.bank_lines, "accounts": src.account_lines,
             "settlements": src.settlement_lines}
    load = incremental.ResumableLoad(spark, src.landed_files, feeds, run_dir(spark, "resume_feed_loading"))
    load.run()
    return load.summary().select("file_path", "feed", "lines", "loaded", "rejected", "skipped")


def refresh_marts_incrementally(spark: SparkSession, root: str) -> DataFrame:
    """Rows and pounds of each mart after each month's newly landed files went in."""
    src = Landing(spark, root)
    feeds = {feed: src.table(table) for feed, table in incremental.FEED_TABLES.items()}
    return refresh.refresh_marts(spark, run_dir(spark, "refresh_marts"), src.landed_files, feeds)


def merge_card_payments(spark: SparkSession, root: str) -> DataFrame:
    src = Landing(spark, root)
    return incremental.merge_card_payments(spark, src.landed_files, src.card_lines, src.stg_accounts,
                                           run_dir(spark, "merge_card_payments"))


def merge_settlement_updates(spark: SparkSession, root: str) -> DataFrame:
    src = Landing(spark, root)
    return incremental.merge_settlement_updates(spark, src.landed_files, src.settlement_lines,
                                                run_dir(spark, "merge_settlement_updates"))


# Reports on what was known when.

def settlement_resolution_times(spark: SparkSession, root: str) -> DataFrame:
    src = Landing(spark, root)
    arrived = incremental.arrived_settlements(src.settlement_lines, src.landed_files).select(
        "settlement_id", "processor", "account_id", "gross_gbp", "is_reconciled", *incremental.SETTLEMENT_ARRIVAL_ORDER)
    return settlement_analysis.settlement_resolution_times(cut_lineage(arrived), incremental.SETTLEMENT_ARRIVAL_ORDER)


def quarter_close_restatement(spark: SparkSession, root: str) -> DataFrame:
    src = Landing(spark, root)
    return payment_analysis.quarter_close_restatement(src.raw_card, src.raw_bank, src.landed_files)


def takings_vs_settlements(spark: SparkSession, root: str) -> DataFrame:
    src = Landing(spark, root)
    return payment_analysis.takings_vs_settlements(
        staging.first_copy_per_txn(src.raw_card), incremental.latest_settlements(src.settlement_lines, src.landed_files))


# Matching, anomalies and scoring.

def duplicate_payment_clusters(spark: SparkSession, root: str) -> DataFrame:
    return matching.duplicate_payment_clusters(Landing(spark, root).int_payments_unioned)


def cross_feed_payment_match(spark: SparkSession, root: str) -> DataFrame:
    src = Landing(spark, root)
    return matching.cross_feed_payment_match(src.raw_card, src.raw_bank)


def payment_amount_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return payment_analysis.payment_amount_anomalies(Landing(spark, root).fct_payments)


def settlement_failure_scores(spark: SparkSession, root: str) -> DataFrame:
    src = Landing(spark, root)
    return scoring.settlement_failure_scores(incremental.latest_settlements(src.settlement_lines, src.landed_files))


def fee_rate_by_processor(spark: SparkSession, root: str) -> DataFrame:
    return settlement_analysis.fee_rate_by_processor(Landing(spark, root).stg_settlements)
