"""Verdicts on URLs: a hand-written rule list, extended by association rules mined from what it decides.

A listed rule names a host and the beginning of a path. URLs that it decides
are labelled examples. FP-growth finds the combinations of URL tokens that
almost always come with a block; pruned by support, confidence and their odds
against the URLs without them, they decide the remaining URLs. An inverted index from tokens to rules finds the rules
whose tokens a URL all has.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlewise.session import cut_lineage

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BLOCK, ALLOW = "block", "allow"
LEAST_SUPPORT = 0.01      # of the labelled URLs that have the tokens and are blocked
LEAST_CONFIDENCE = 0.9    # of the labelled URLs with the tokens that are blocked
LEAST_ODDS = 2.0          # times the odds of a block without the tokens, as the lower bound of the odds ratio
DEVIATIONS = 1.64         # from the estimate down to that bound (95 %)
MOST_BROADCAST = 100_000  # rows of a join's smaller side sent to every task; a larger one is shuffled


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, UPPER.lower())


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(rules: list[tuple[str, str, str]]) -> Column:
    """The longest of ``rules`` (host, path, verdict) that fits columns host and path: (rule, verdict), or null.

    A rule fits its host and all subdomains where the path begins with the
    rule's. Of rules of equal length the one with the longer host wins.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for host, path, verdict in sorted(rules, key=lambda r: (len(r[0] + r[1]), len(r[0]), r)):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        found = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens() -> Column:
    """Distinct parts of columns host, path and url: host labels, path segments and query keys."""
    def tagged(kind: str, parts: Column) -> Column:
        return F.transform(F.filter(parts, lambda x: x != ""), lambda x: F.concat(F.lit(f"{kind}:"), x))

    query = F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^[^?#]*\?([^#]*)", 1)
    keys = F.transform(F.split(query, "&"), lambda x: F.substring_index(x, "=", 1))
    return F.array_distinct(F.concat(tagged("host", F.split("host", r"\.")), tagged("path", F.split("path", "/")),
                                     tagged("query", keys)))


def inseparable_tokens(labelled: DataFrame, least: float) -> DataFrame:
    """(item, members): tokens of at least ``least`` rows, grouped where they are in exactly the same rows.

    Equal row counts and equal sums of the rows' hashes stand for equal rows. ``item`` is a group's first token.
    """
    rows = labelled.select(F.xxhash64("tokens").cast("decimal(20,0)").alias("row"), F.explode("tokens").alias("token"))
    return (rows.groupBy("token").agg(F.count("*").alias("n"), F.sum("row").alias("rows")).filter(F.col("n") >= least)
            .groupBy("n", "rows").agg(F.sort_array(F.collect_list("token")).alias("members"))
            .select(F.col("members")[0].alias("item"), "members"))


def mine_rules(labelled: DataFrame, support: float = LEAST_SUPPORT, confidence: float = LEAST_CONFIDENCE) -> DataFrame:
    """Token sets that come with a block, from ``labelled`` (tokens, verdict), as an index from tokens to rules.

    A row (rule_id, n, item, token) says that ``token`` meets ``item``, one of the rule's n conditions.
    Tokens that always occur together are mined as one item, as k of them would make 2 ** k equal rules;
    each of them meets the condition. The odds of a block with the tokens are compared with those without
    them, which a rule can pass however many of all URLs are blocked.
    """
    n = {row["verdict"]: row["count"] for row in labelled.groupBy("verdict").count().collect()}
    n_blocked, n_allowed = n.get(BLOCK, 0), n.get(ALLOW, 0)
    groups = cut_lineage(inseparable_tokens(labelled, support * (n_blocked + n_allowed)))
    items = groups.agg(F.collect_set("item")).scalar()
    label = F.concat(F.lit("verdict:"), F.col("verdict"))
    baskets = labelled.select(F.array_append(F.array_intersect("tokens", items), label).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    blocked = F.round(F.col("support") * (n_blocked + n_allowed))
    allowed = F.round(blocked / F.col("confidence")) - blocked
    # Half a URL is added to each count, so that none is zero.
    with_block, with_allow, no_block, no_allow = (
        x + 0.5 for x in (blocked, allowed, n_blocked - blocked, n_allowed - allowed))
    ratio = F.log(with_block * no_allow / (with_allow * no_block))
    error = F.sqrt(1 / with_block + 1 / with_allow + 1 / no_block + 1 / no_allow)
    rules = (model.associationRules
             .filter((F.col("consequent")[0] == f"verdict:{BLOCK}") & (ratio - DEVIATIONS * error >= math.log(LEAST_ODDS)))
             .select(F.array_sort("antecedent").alias("items")))
    return (rules.select(F.xxhash64("items").alias("rule_id"), F.size("items").alias("n"), F.explode("items").alias("item"))
            .join(groups, "item").select("rule_id", "n", "item", F.explode("members").alias("token")))


def _small_side(table: DataFrame) -> DataFrame:
    """``table`` (already saved) for a join: sent to every task up to MOST_BROADCAST rows, else shuffled."""
    return F.broadcast(table) if table.count() <= MOST_BROADCAST else table


def matched_sets(sets: DataFrame, index: DataFrame) -> DataFrame:
    """Distinct token sets of ``sets`` (known) that meet all conditions of a rule in ``index`` (already saved)."""
    return (sets.distinct().select("known", F.explode("known").alias("token")).join(_small_side(index), "token")
            .groupBy("known", "rule_id").agg(F.size(F.collect_set("item")).alias("found"), F.first("n").alias("n"))
            .filter("found = n").select("known").distinct())


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """``pages`` (page_id, url) with host, path, rule and verdict (allow or block).

    ``rule`` is the listed rule that decides, host and path together; where it
    is null the mined rules decide, and what none of them matches is allowed. A null url, or one without ``://``, has
    an empty host and path. Rows may repeat; other columns are ignored. Without
    any listed decision nothing is mined.
    """
    parsed = (pages.select("page_id", F.col("url").cast("string")).withColumn("host", host_of(F.col("url")))
              .withColumn("path", path_of(F.col("url"))).withColumn("listed", listed_rule(rules)))
    parsed = parsed.withColumn("tokens", url_tokens())
    mined = cut_lineage(mine_rules(parsed.filter("listed is not null").select("tokens", "listed.verdict")))
    # Only tokens that rules name can decide. Their least support bounds their number, and the many
    # URLs that share the same ones are matched once.
    in_rules = mined.agg(F.collect_set("token")).scalar()
    parsed = parsed.withColumn("known", F.when(F.col("listed").isNull(),
                                               F.sort_array(F.array_intersect("tokens", in_rules))))
    blocked = cut_lineage(matched_sets(parsed.select("known"), mined).withColumn("mined", F.lit(BLOCK)))
    return parsed.join(_small_side(blocked), "known", "left").select(
        "page_id", "host", "path", F.col("listed.rule").alias("rule"),
        F.coalesce("listed.verdict", "mined", F.lit(ALLOW)).alias("verdict"))
