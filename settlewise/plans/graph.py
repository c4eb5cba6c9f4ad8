"""The model graph over one landing area, as lazy DataFrame plans.

``Landing`` wires loads, staging and marts together once, so every job and
the nightly build share the same definitions. Properties return plans, not
data: nothing runs until a job writes or returns a result.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from settlewise.operators import marts, staging
from settlewise.session import cut_lineage
from settlewise.sources import loaders
from settlewise.sources.landing import read_table
from settlewise.sources.tables import write_new

MART_NAMES = ("dim_accounts", "dim_dates", "fct_payments", "fct_settlements",
              "fct_settlement_reasons", "fct_data_quality_log")
MODEL_NAMES = ("stg_accounts", "stg_card_payments", "stg_bank_payments", "stg_settlements",
               "int_payments_unioned") + MART_NAMES


class Landing:
    """Loads, staged models and marts of the landed tables under ``root``.

    With ``stage_dir``, the tables that cost a parse, a shuffle or a join
    (the typed raw feeds, staged settlements, de-duplicated card payments
    and both facts) are written there once and read back, so a job
    that evaluates many models, such as the data tests, computes each of
    them only once. Those named in ``read_once`` aren't written, as the job reads
    them a single time.
    """

    def __init__(self, spark: SparkSession, root: str, period_end: dt.date = marts.PERIOD_END,
                 stage_dir: str | None = None, read_once: tuple[str, ...] = ()):
        self.spark = spark
        self.root = root
        self.period_end = period_end
        self.read_once = read_once
        self.stage_dir = stage_dir.rstrip("/") if stage_dir else None

    def _staged(self, df: DataFrame, name: str) -> DataFrame:
        if self.stage_dir is None or name in self.read_once:
            return df
        path = f"{self.stage_dir}/{name}"
        write_new(df, path)
        return self.spark.read.parquet(path)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    # Landed lines.
    @cached_property
    def landed_files(self) -> DataFrame:
        return self.table("landed_files")

    @cached_property
    def card_lines(self) -> DataFrame:
        return self.table("card_feed")

    @cached_property
    def bank_lines(self) -> DataFrame:
        return self.table("bank_feed")

    @cached_property
    def account_lines(self) -> DataFrame:
        return self.table("account_list")

    @cached_property
    def settlement_lines(self) -> DataFrame:
        return self.table("settlement_docs")

    # Raw (typed) tables.
    @cached_property
    def raw_card(self) -> DataFrame:
        return self._staged(loaders.load_card_feed(self.card_lines), "raw_card")

    @cached_property
    def raw_bank(self) -> DataFrame:
        return self._staged(loaders.load_bank_feed(self.bank_lines), "raw_bank")

    @cached_property
    def raw_accounts(self) -> DataFrame:
        return self._staged(loaders.load_account_list(self.account_lines), "raw_accounts")

    @cached_property
    def raw_settlements(self) -> DataFrame:
        """Loaded documents with the parsed variant kept for path reads."""
        return loaders.load_settlement_docs(self.settlement_lines, keep_document=True)

    @cached_property
    def rejects(self) -> DataFrame:
        return loaders.load_rejects(self.card_lines, self.bank_lines, self.account_lines,
                                    self.settlement_lines)

    # Staging.
    @cached_property
    def stg_accounts(self) -> DataFrame:
        return staging.stg_accounts(self.raw_accounts)

    @cached_property
    def stg_card_payments(self) -> DataFrame:
        return self._staged(staging.stg_card_payments(self.raw_card, self.stg_accounts), "stg_card_payments")

    @cached_property
    def stg_bank_payments(self) -> DataFrame:
        return staging.stg_bank_payments(self.raw_bank)

    @cached_property
    def stg_settlements(self) -> DataFrame:
        return self._staged(staging.stg_settlements(self.raw_settlements), "stg_settlements")

    @cached_property
    def int_payments_unioned(self) -> DataFrame:
        return staging.int_payments_unioned(self.stg_card_payments, self.stg_bank_payments)

    # Marts.
    @cached_property
    def dim_accounts(self) -> DataFrame:
        return marts.dim_accounts(self.stg_accounts)

    @cached_property
    def dim_dates(self) -> DataFrame:
        return marts.dim_dates(self.int_payments_unioned, self.period_end)

    @cached_property
    def fct_payments(self) -> DataFrame:
        return self._staged(marts.fct_payments(self.int_payments_unioned, self.dim_accounts), "fct_payments")

    @cached_property
    def fct_settlements(self) -> DataFrame:
        # The typed documents give the latest batch date, then the rows: parsed and saved once.
        staged = self.stg_settlements if self.stage_dir else cut_lineage(self.stg_settlements)
        return self._staged(marts.fct_settlements(staged), "fct_settlements")

    @cached_property
    def fct_settlement_reasons(self) -> DataFrame:
        return marts.fct_settlement_reasons(self.fct_settlements)

    @cached_property
    def fct_data_quality_log(self) -> DataFrame:
        return marts.fct_data_quality_log(self.raw_card, self.fct_payments, self.fct_settlements,
                                          self.period_end)

    def models(self) -> dict[str, DataFrame]:
        """Every staged model and mart by name, as the data tests address them."""
        return {name: getattr(self, name) for name in MODEL_NAMES}
