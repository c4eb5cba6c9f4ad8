"""Approximate and sampled answers for feeds too large to scan exactly for every question."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlewise.functions.text import trim_spaces
from settlewise.operators.staging import settlement_fields


def approx_distinct_accounts_by_day(raw_card: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and a HyperLogLog++ estimate of distinct trimmed accounts per posting day."""
    return (raw_card.filter(F.col("posted_date").isNotNull())
            .groupBy("posted_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct(trim_spaces(F.col("account_id")), rsd).cast("double").alias("accounts_est"))
            .orderBy("posted_date"))


def approx_gross_quantiles_by_processor(raw_settlements: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Median, 90th and 99th percentile of gross per processor from a mergeable quantile sketch."""
    f = settlement_fields(raw_settlements, trim_account=False).filter(
        F.col("processor").isNotNull() & F.col("gross_gbp").isNotNull())
    q = F.percentile_approx(F.col("gross_gbp").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (f.groupBy("processor").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("processor", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))
            .orderBy("processor"))


def heavy_accounts(raw_card: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Accounts holding at least ``threshold`` of all card rows.

    Counted exactly: a grouped count is partially aggregated in every task,
    so even an account holding a third of the rows ships one partial count
    per task, and the result is exact rather than estimated.
    """
    acc = raw_card.select(trim_spaces(F.col("account_id")).alias("account_id"))
    total = acc.agg(F.count(F.lit(1)).alias("_total"))
    per = acc.filter(F.col("account_id").isNotNull()).groupBy("account_id").agg(F.count(F.lit(1)).alias("_n"))
    return (per.crossJoin(F.broadcast(total))
            .select("account_id", (F.col("_n") / F.col("_total")).alias("share"))
            .filter(F.col("share") >= F.lit(threshold))
            .orderBy(F.col("share").desc(), "account_id"))


_MASK53 = (1 << 53) - 1


def uniform_hash(seed: int, *cols: str):
    """A repeatable pseudo-random number in [0, 1) from a seed and a row's identity."""
    return (F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]).bitwiseAND(F.lit(_MASK53))
            / F.lit(float(1 << 53)))


def stratified_sample(population: DataFrame, stratum: str, fraction: float, seed: int,
                      identity: list[str]) -> DataFrame:
    """Exactly max(1, round(n * fraction)) rows of each stratum of n rows, repeatable by seed.

    Rows get a hash-derived uniform number u. Per stratum, u is binned on a
    grid of about sqrt(n / fraction) cells below a cap set well above the
    fraction (cells above it collapse into one overflow cell); a grouped count
    per cell and a running sum over the cells of a stratum find the cell where
    the target count is reached. Rows of lower cells are taken whole, and only
    the rows of that one boundary cell are ranked by u. No stratum is ever
    sorted or collected in full, however large it is.
    """
    f = float(fraction)
    u = uniform_hash(seed, *identity)
    pop = population.withColumn("_u", u)
    sizes = pop.groupBy(stratum).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n").cast("double")
    cells = F.greatest(F.lit(1.0), F.ceil(F.sqrt(n / F.lit(f)))).cast("long")
    cap = F.least(F.lit(1.0), F.lit(f) + F.lit(8.0) * F.sqrt(F.lit(f) / n) + F.lit(8.0) / n)
    target = F.greatest(F.lit(1), F.round(n * F.lit(f))).cast("long")
    sizes = sizes.select(F.col(stratum).alias("_s"), cells.alias("_cells"), cap.alias("_cap"),
                         target.alias("_target"))
    joined = pop.join(sizes, pop[stratum].eqNullSafe(sizes["_s"]))
    cell = F.when(F.col("_u") < F.col("_cap"), F.floor(F.col("_u") * F.col("_cells"))).otherwise(F.col("_cells"))
    joined = joined.withColumn("_cell", cell.cast("long"))
    hist = joined.groupBy("_s", "_cell", "_target").agg(F.count(F.lit(1)).alias("_k"))
    upto = Window.partitionBy("_s").orderBy("_cell").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("_cum", F.sum("_k").over(upto))
    boundary = (hist.filter(F.col("_cum") >= F.col("_target"))
                .groupBy("_s").agg(F.min(F.struct("_cell", "_cum", "_k", "_target")).alias("b"))
                .select(F.col("_s").alias("_bs"), F.col("b._cell").alias("_bcell"),
                        (F.col("b._target") - (F.col("b._cum") - F.col("b._k"))).alias("_need")))
    marked = joined.join(boundary, joined["_s"].eqNullSafe(boundary["_bs"]))
    below = marked.filter(F.col("_cell") < F.col("_bcell"))
    edge = marked.filter(F.col("_cell") == F.col("_bcell"))
    rank = F.row_number().over(Window.partitionBy("_s").orderBy("_u", *identity))
    edge = edge.withColumn("_r", rank).filter(F.col("_r") <= F.col("_need")).drop("_r")
    return below.unionByName(edge).select(*population.columns)


def stratified_audit_sample(fct_settlements_with_lineage: DataFrame, fraction: float = 0.01,
                            seed: int = 20260331) -> DataFrame:
    """A repeatable sample of failed settlements per processor for manual audit."""
    failed = fct_settlements_with_lineage.filter(F.col("is_reconciled") == F.lit(False))
    sample = stratified_sample(failed, "processor", fraction, seed, ["file_path", "line_no"])
    return sample.select("settlement_id", "processor", "account_id", "gross_gbp", "days_outstanding",
                         "ageing_bucket").orderBy(F.col("processor").asc_nulls_last(), "settlement_id")

