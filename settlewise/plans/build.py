"""The nightly build: load the feeds, rebuild the star schema, run every data test.

Each raw table and mart is published once as a new version (which replaces
the earlier contents for every reader) and read back by its dependants, so
every stage reads compact Parquet instead of recomputing its inputs. A rerun
after a stop publishes complete new versions; half-written ones are never
read. The build is failed when an error-severity test fails.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from typing import Callable, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlewise.operators import checks, marts, staging
from settlewise.plans.graph import Landing, MART_NAMES
from settlewise.sources import loaders
from settlewise.sources.folder import import_landing_folder
from settlewise.sources.tables import publish as publish_table

Result = TypeVar("Result")


@dataclass
class BuildResult:
    target: str
    passed: bool
    row_counts: DataFrame
    report: DataFrame


def in_parallel(jobs: dict[str, Callable[[], Result]]) -> dict[str, Result]:
    """Run independent jobs as concurrent Spark jobs from driver threads."""
    with ThreadPoolExecutor(max_workers=max(1, len(jobs))) as pool:
        futures = {name: pool.submit(job) for name, job in jobs.items()}
        return {name: future.result() for name, future in futures.items()}


def load_landing_folder(spark: SparkSession, folder: str, target: str) -> dict[str, DataFrame]:
    """Load a folder of real files into typed raw tables below ``target``; returns them by feed, and ``rejects``.

    The landed lines stay in ``target/landed``, where every other job can read them.
    """
    landed = f"{target.rstrip('/')}/landed"
    broken = import_landing_folder(spark, folder, landed)
    src = Landing(spark, landed)

    def publish(df: DataFrame, name: str) -> Callable[[], DataFrame]:
        return lambda: publish_table(df, f"{target.rstrip('/')}/raw/{name}")

    return in_parallel({
        "card": publish(src.raw_card, "card_payments"), "bank": publish(src.raw_bank, "bank_payments"),
        "accounts": publish(src.raw_accounts, "accounts"),
        "settlements": publish(loaders.load_settlement_docs(src.settlement_lines), "settlements"),
        "rejects": publish(src.rejects.unionByName(broken), "rejects")})


def typed_records(tables: dict[str, DataFrame]) -> DataFrame:
    """All records of loaded feeds in one table, to compare loads: feed, and the values as text in file order."""
    parts = []
    for feed in ("card", "bank", "accounts", "settlements"):
        fields = loaders.CSV_FEEDS[feed].fields if feed in loaders.CSV_FEEDS else ("payload",)
        parts.append(tables[feed].select(F.lit(feed).alias("feed"),
                                         F.array(*[F.col(f).cast("string") for f in fields]).alias("fields")))
    return reduce(DataFrame.unionByName, parts)


def build_marts(spark: SparkSession, root: str, target: str) -> BuildResult:
    """Rebuild everything from the landed tables under ``root`` into ``target``.

    Tables are published in dependency waves; the tables of one wave are
    independent and are written as concurrent Spark jobs.
    """
    src = Landing(spark, root)
    target = target.rstrip("/")

    def publish(df: DataFrame, name: str) -> Callable[[], DataFrame]:
        return lambda: publish_table(df, f"{target}/{name}")

    raw = in_parallel({
        "rejects": publish(src.rejects, "raw/rejects"),
        "card": publish(src.raw_card, "raw/card_payments"),
        "bank": publish(src.raw_bank, "raw/bank_payments"),
        "accounts": publish(src.raw_accounts, "raw/accounts"),
        "settlements": publish(loaders.load_settlement_docs(src.settlement_lines), "raw/settlements"),
    })
    stg_accounts = staging.stg_accounts(raw["accounts"])
    stg_bank = staging.stg_bank_payments(raw["bank"])
    staged = in_parallel({  # marts and data tests read these again
        "card": publish(staging.stg_card_payments(raw["card"], stg_accounts), "staging/stg_card_payments"),
        "settlements": publish(staging.stg_settlements(raw["settlements"]), "staging/stg_settlements"),
    })
    stg_card, stg_settlements = staged["card"], staged["settlements"]

    built = in_parallel({
        "int_payments_unioned": publish(staging.int_payments_unioned(stg_card, stg_bank),
                                        "staging/int_payments_unioned"),
        "dim_accounts": publish(marts.dim_accounts(stg_accounts), "marts/dim_accounts"),
        "fct_settlements": publish(marts.fct_settlements(stg_settlements), "marts/fct_settlements"),
    })
    unioned = built.pop("int_payments_unioned")
    built.update(in_parallel({
        "dim_dates": publish(marts.dim_dates(unioned, src.period_end), "marts/dim_dates"),
        "fct_payments": publish(marts.fct_payments(unioned, built["dim_accounts"]), "marts/fct_payments"),
        "fct_settlement_reasons": publish(marts.fct_settlement_reasons(built["fct_settlements"]),
                                          "marts/fct_settlement_reasons"),
    }))
    built["fct_data_quality_log"] = publish(
        marts.fct_data_quality_log(raw["card"], built["fct_payments"], built["fct_settlements"], src.period_end),
        "marts/fct_data_quality_log")()

    models = dict(built, stg_accounts=stg_accounts, stg_card_payments=stg_card, stg_bank_payments=stg_bank,
                  stg_settlements=stg_settlements, int_payments_unioned=unioned)
    report = publish(checks.check_report_rows(models), "checks/check_report")()
    passed = report.filter(F.col("result") == "error").isEmpty()
    publish_table(spark.range(1).select(F.lit("passed" if passed else "failed").alias("status")),
                  f"{target}/checks/build_status")

    counts = [built[name].agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name in MART_NAMES]
    row_counts = counts[0]
    for part in counts[1:]:
        row_counts = row_counts.unionByName(part)
    return BuildResult(target, passed, row_counts, report)
