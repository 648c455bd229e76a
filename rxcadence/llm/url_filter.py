"""Classify URLs using explicit rules and association rules mined from labelled URLs.

Everything here runs in the JVM: DataFrame functions and Spark's FP-growth.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxcadence.operators.skew import LookupTable
from rxcadence.sources.workspace import (
    materialize,
    materialize_with_total,
    materialize_and_cleanup,
)

ALLOW, BLOCK = "allow", "block"

# Captures the host, path and query after the first "://".
_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"

# FP-growth enumerates every subset of a frequent basket, so long baskets are split to this size.
_TOKENS_PER_PART = 9


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class MiningSettings:
    """Thresholds for association rule mining.

    A rule must match at least `min_count` unwanted URLs and a `min_support` fraction of all
    unwanted URLs. At least a `min_confidence` fraction of the labelled URLs it matches must be
    unwanted. It combines up to `rule_length` tokens, regardless of position or URL length.
    """

    min_count: int = 20
    min_support: float = 0.001
    min_confidence: float = 0.8
    rule_length: int = 3

    def __post_init__(self):
        if self.rule_length < 1:
            raise ValueError("a rule needs a token")


def filter_urls(
    pages: DataFrame, rules: Sequence[UrlRule], mined_rules: DataFrame | None = None
) -> DataFrame:
    """Classify each `url`, returning `page_id`, `host`, `path`, `rule`, `verdict` and the mined rule.

    The longest matching explicit rule takes precedence, with ties broken by input order. If none
    matches, the URL is blocked when it contains all tokens of any rule in `mined_rules`, and allowed
    otherwise. `mined_rule` and `confidence` describe the highest-confidence mined match, with ties
    broken by name, or are null if there is none.

    A URL that is null or lacks "://" has an empty host and path, matches no rule and is allowed.
    Duplicate rows are preserved, and other columns are not read.
    """
    pages = pages.select("page_id", "url")
    if mined_rules is None:
        mined_col_types = {"mined_rule": "string", "confidence": "double"}
        scored = pages.withColumns(
            {name: F.lit(None).cast(dtype) for name, dtype in mined_col_types.items()}
        )
    else:
        scored = _with_best_mined_rule(pages, mined_rules)
    parsed = scored.withColumns({"host": url_host("url"), "path": url_path("url")})
    mined_verdict = F.when(F.col("mined_rule").isNull(), ALLOW).otherwise(BLOCK)
    return parsed.withColumn("fit", _longest_matching_rule(rules)).select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        F.coalesce("fit.verdict", mined_verdict).alias("verdict"),
        "mined_rule",
        "confidence",
    )


def mine_block_rules(
    examples: DataFrame, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Mine combinations of `url` tokens that predict the boolean label `unwanted`.

    Returns each rule's `tokens` (rarest first), `support` (unwanted URL count) and `confidence`.
    Only redundant rules are pruned: supersets of another rule, and combinations that replace a token
    with one that sorts later and occurs in exactly the same labelled URLs.

    Each row is one example, so duplicates add weight. Rows with a null URL or label are ignored.
    Empty input produces no rules.
    """

    def mine_rules() -> DataFrame:
        baskets, n_unwanted = materialize_with_total(
            _build_baskets(examples), F.col("unwanted")
        )
        min_count = math.ceil(
            max(settings.min_count, settings.min_support * n_unwanted, 1)
        )
        is_frequent = F.col("support") >= min_count
        is_confident = F.col("confidence") >= settings.min_confidence
        postings = baskets.withColumn("token", F.explode("basket"))
        frequent_tokens = materialize(
            _aggregate_rule_metrics(postings, "token").filter(is_frequent)
        )
        single_token_rules = frequent_tokens.filter(is_confident).withColumn(
            "tokens", F.array("token")
        )
        low_confidence_groups = frequent_tokens.filter(~is_confident).groupBy(
            "n_urls", "baskets_hash"
        )
        candidate_tokens = LookupTable(
            low_confidence_groups.agg(F.min("token").alias("token")), ["token"]
        )
        candidates = _candidate_itemsets(
            baskets, candidate_tokens, min_count, settings.rule_length
        )
        multi_token_rules = materialize(
            _aggregate_rule_metrics(_matches(baskets, candidates), "tokens").filter(
                is_frequent & is_confident
            )
        )
        supersets = _matches(
            multi_token_rules.select(F.col("tokens").alias("basket")), multi_token_rules
        )
        redundant = supersets.filter("size(tokens) < size(basket)").selectExpr(
            "basket AS tokens"
        )
        rules = multi_token_rules.join(redundant, "tokens", "left_anti").unionByName(
            single_token_rules.drop("token")
        )
        return rules.select("tokens", "support", "confidence")

    return materialize_and_cleanup(examples.sparkSession, mine_rules)


def url_host(url_col: str) -> Column:
    """Extract the host, including any user name and port, and lowercase its ASCII letters."""
    return F.translate(
        _url_part(url_col, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url_col: str) -> Column:
    return _url_part(url_col, 2)


def url_tokens(url_col: str) -> Column:
    """Extract distinct host, path and query tokens, such as `host:casino`, ignoring numbers."""

    def tokenize_part(part: str, group: int) -> Column:
        words = F.regexp_extract_all(
            F.lower(_url_part(url_col, group)), F.lit(r"\p{L}+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{part}:"), word))

    tokens = F.concat(
        tokenize_part("host", 1), tokenize_part("path", 2), tokenize_part("query", 3)
    )
    return F.sort_array(F.array_distinct(tokens))


def _url_part(url_col: str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url_col, _URL_PARTS, group), F.lit(""))


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(
            f"a verdict is {ALLOW} or {BLOCK}, not {invalid_verdicts.pop()}"
        )
    dotted_host = F.concat(F.lit("."), "host")
    match_exprs = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _build_baskets(examples: DataFrame) -> DataFrame:
    """Count the `labelled` and `unwanted` URLs for each distinct `basket` of tokens."""
    return (
        examples.filter("url IS NOT NULL AND unwanted IS NOT NULL")
        .select(url_tokens("url").alias("basket"), "unwanted")
        .groupBy("basket")
        .agg(F.count("*").alias("labelled"), F.count_if("unwanted").alias("unwanted"))
        .withColumn("basket_no", F.xxhash64("basket"))
    )


def _aggregate_rule_metrics(baskets: DataFrame, group_col: str) -> DataFrame:
    return baskets.groupBy(group_col).agg(
        F.sum("unwanted").alias("support"),
        (F.sum("unwanted") / F.sum("labelled")).alias("confidence"),
        F.sum("labelled").alias("n_urls"),
        F.bit_xor("basket_no").alias("baskets_hash"),
    )


def _candidate_itemsets(
    baskets: DataFrame, candidate_tokens: LookupTable, min_count: int, rule_length: int
) -> DataFrame:
    """Return candidate `tokens`, rarest first, covering all itemsets with support >= `min_count`."""
    postings = baskets.filter("unwanted > 0").select(
        "basket_no", "unwanted", F.explode("basket").alias("token")
    )
    transactions = materialize(
        candidate_tokens.attach(postings, salt_by="basket_no")
        .groupBy("basket_no", "unwanted")
        .agg(F.expr("sort_array(collect_list(struct(n_urls, token))) AS items"))
        .filter("size(items) > 1")
    )
    transactions, adjusted_min_count = _prune_longest_baskets(transactions, min_count)
    # Cap each chunk's weight at the threshold, since exact support is computed afterwards.
    weight = F.least(F.sum("unwanted"), F.lit(adjusted_min_count)).alias("unwanted")
    chunks, total_weight = materialize_with_total(
        _split_long_baskets(transactions, rule_length).groupBy("items").agg(weight),
        F.col("unwanted"),
    )
    if total_weight < adjusted_min_count:
        return chunks.selectExpr("items.token AS tokens").limit(0)
    # FP-growth takes support as a fraction. Subtract 0.5 so rounding cannot raise the threshold.
    model = FPGrowth(minSupport=(adjusted_min_count - 0.5) / total_weight).fit(
        _expand_weighted_baskets(chunks)
    )
    itemsets = model.freqItemsets.filter(F.size("items").between(2, rule_length))
    return materialize(itemsets.selectExpr("sort_array(items).token AS tokens"))


def _prune_longest_baskets(
    transactions: DataFrame, min_count: int
) -> tuple[DataFrame, int]:
    """Drop the few longest baskets to avoid splitting them, assuming they contain every itemset.

    Returns the remaining baskets and the support an itemset needs in them to possibly reach
    `min_count` overall.
    """
    length = F.size("items")
    counts_by_length = (
        transactions.filter(length > _TOKENS_PER_PART)
        .groupBy(length)
        .agg(F.sum("unwanted"))
    )
    adjusted_min_count = min_count
    for n_tokens, n_urls in sorted(counts_by_length.collect(), reverse=True):
        if 2 * (adjusted_min_count - n_urls) < min_count:
            return transactions.filter(length <= n_tokens), adjusted_min_count
        adjusted_min_count -= n_urls
    return transactions.filter(length <= _TOKENS_PER_PART), adjusted_min_count


def _split_long_baskets(transactions: DataFrame, rule_length: int) -> DataFrame:
    """Split long `items` arrays into chunks so that any `rule_length` items co-occur in a chunk.

    Items are divided into groups, and each combination of `rule_length` groups forms a chunk.
    """
    group_size = max(1, _TOKENS_PER_PART // rule_length)
    n_groups = F.greatest(
        F.ceil(F.size("items") / group_size), F.lit(rule_length)
    ).cast("int")
    chunks = transactions.withColumns(
        {"part": F.slice("items", 1, 0), "group": F.lit(-1)}
    )
    for n_remaining in range(rule_length, 0, -1):
        next_groups = F.sequence(F.col("group") + 1, n_groups - n_remaining)
        chunks = chunks.withColumn("group", F.explode(next_groups)).withColumn(
            "part",
            F.concat(
                "part", F.slice("items", F.col("group") * group_size + 1, group_size)
            ),
        )
    return chunks.selectExpr("part AS items", "unwanted")


def _expand_weighted_baskets(
    transactions: DataFrame, batch_size: int = 10_000
) -> DataFrame:
    """Replicate baskets by weight, in rebalanced batches, since FP-growth does not take weights."""
    batches = transactions.selectExpr(
        "items",
        "unwanted",
        f"explode(sequence(0L, unwanted - 1, {batch_size})) AS dealt",
    )
    repeat_expr = f"explode(sequence(1L, least(unwanted - dealt, {batch_size})))"
    return batches.hint("rebalance").selectExpr("items", repeat_expr).select("items")


def _matches(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose `tokens` are a subset of its `basket`.

    The inverted index keys each rule by its rarest token only, so a common token such as
    `host:com` yields few candidates, and each match is found exactly once.
    """
    index = LookupTable(rules.withColumn("token", F.get("tokens", 0)), ["token"])
    postings = baskets.withColumn("row_hash", F.xxhash64(*baskets.columns))
    candidates = index.attach(
        postings.withColumn("token", F.explode("basket")), salt_by="row_hash"
    )
    return candidates.filter("size(array_except(tokens, basket)) = 0").drop(
        "token", "row_hash"
    )


def _with_best_mined_rule(pages: DataFrame, mined_rules: DataFrame) -> DataFrame:
    pages = pages.withColumn("page", F.struct("page_id", "url"))
    baskets = pages.select("page", url_tokens("url").alias("basket"))
    sort_key = "struct(-confidence, array_join(sort_array(tokens), ' ') AS mined_rule, confidence)"
    best_rules = (
        _matches(baskets, mined_rules.select("tokens", "confidence"))
        .groupBy("page")
        .agg(F.expr(f"min({sort_key}) AS best"))
    )
    return pages.join(
        best_rules.select("page", "best.mined_rule", "best.confidence"), "page", "left"
    )
