"""Allow or block URLs using a host/path list, falling back to association rules mined from labelled URLs.

FP-growth finds token itemsets that are frequent in blocked URLs and rare elsewhere; itemsets that occur in long URLs
are mined with a level-wise search instead. Rules are matched through an inverted index keyed on each rule's rarest
token. All processing runs in the JVM.
"""

from __future__ import annotations

import math
import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    get,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    startswith,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from rosterdock.operators.joins import broadcast_if_small, join_lookup
from rosterdock.sources.tables import Materializer, materialize, scratch_tables

MIN_SUPPORT = 0.002
MIN_EXAMPLES = 5
MIN_CONFIDENCE = 0.9
# FP-growth enumerates every subset of a frequent itemset, so its cost doubles with each token of a repeated URL.
# Longer baskets use a level-wise search, which finds the same rules.
MAX_SHORT_BASKET_SIZE = 10

_BLOCKED_TOKEN = "=blocked"
_URL_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


def _ascii_lower(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group_index)


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to the next ``/``, ``?`` or ``#``; empty if absent."""
    return _ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host to the next ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def tokenize_url(url: Column) -> Column:
    """Split a URL into distinct alphabetic tokens, each prefixed with ``host:``, ``path:`` or ``query:``."""

    def tokenize_part(group_index: int, prefix: str) -> Column:
        tokens = regexp_extract_all(
            lower(_extract_url_part(url, group_index)), lit(r"\p{L}+"), 0
        )
        return transform(tokens, lambda token: concat(lit(prefix), token))

    return array_distinct(
        concat(
            tokenize_part(1, "host:"),
            tokenize_part(2, "path:"),
            tokenize_part(3, "query:"),
        )
    )


def mine_rules(
    labelled_df: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine the minimal sets of ``tokens`` that predict a block, with ``support``, ``confidence`` and ``anchor``.

    Uses all tokens of every distinct, non-null pair of ``url`` and boolean ``blocked`` in ``labelled_df``. A rule's
    support is the fraction of those rows that it correctly blocks, and must cover at least five rows.
    """
    with scratch_tables(labelled_df.sparkSession) as materialize_temp:
        observation = Observation()
        urls = (
            labelled_df.select("url", "blocked")
            .dropna()
            .distinct()
            .observe(observation, count("*").alias("urls"))
        )
        urls = materialize_temp(urls.withColumn("url_tokens", tokenize_url(col("url"))))
        n_urls = max(observation.get["urls"], MIN_EXAMPLES)
        min_count = max(math.ceil(min_support * n_urls), MIN_EXAMPLES)
        url_tokens = urls.select("url", "blocked", explode("url_tokens").alias("token"))
        token_stats = url_tokens.groupBy("token").agg(
            *_count_aggregates(), bit_xor(xxhash64("url", "blocked")).alias("urls_hash")
        )
        token_stats = materialize_temp(
            token_stats.filter(col("n_blocked") >= min_count)
        )
        # Tokens that occur in exactly the same URLs are equivalent, so mine with one representative per group.
        token_groups = token_stats.groupBy("n", "n_blocked", "urls_hash").agg(
            collect_list("token").alias("twins")
        )
        token_groups = materialize_temp(
            token_groups.select(array_min("twins").alias("token"), "twins")
        )
        baskets = url_tokens.join(
            broadcast_if_small(token_groups.select("token")), "token"
        ).groupBy("url", "blocked")
        baskets = baskets.agg(sort_array(collect_list("token")).alias("url_tokens"))
        minimal_rules = materialize_temp(
            _filter_minimal_rules(
                materialize_temp(
                    _find_candidate_rules(
                        baskets,
                        token_stats,
                        min_count,
                        min_confidence,
                        materialize_temp,
                    )
                ),
                token_stats,
                materialize_temp,
            )
        )
        rule_index = materialize_temp(
            _assign_anchor_tokens(
                _expand_equivalent_tokens(minimal_rules, token_groups), token_stats
            )
        )
        rule_counts = (
            _match_rules(urls, rule_index)
            .groupBy("tokens", "anchor")
            .agg(*_count_aggregates())
        )
        metric_exprs = f"n_blocked / {n_urls} AS support", "n_blocked / n AS confidence"
        return materialize(
            rule_counts.selectExpr("tokens", "anchor", *metric_exprs), "url-rules"
        )


def _count_aggregates() -> tuple[Column, Column]:
    return count("*").alias("n"), count_if("blocked").alias("n_blocked")


def _find_candidate_rules(
    baskets: DataFrame,
    token_stats: DataFrame,
    min_count: int,
    min_confidence: float,
    materialize_temp: Materializer,
) -> DataFrame:
    """Find itemsets that meet the support and confidence thresholds, including all minimal ones."""
    baskets = materialize_temp(
        baskets.withColumn("is_long", size("url_tokens") > MAX_SHORT_BASKET_SIZE)
    )
    n_short, n_long = baskets.selectExpr(
        "count_if(NOT is_long)", "count_if(is_long)"
    ).first()
    fp_rules = _mine_with_fp_growth(
        baskets.filter("NOT is_long"), n_short, min_count, min_confidence
    )
    if not n_long:
        return fp_rules
    fp_rules = materialize_temp(fp_rules)
    baskets = materialize_temp(
        baskets.groupBy("url_tokens", "is_long").agg(*_count_aggregates())
    )
    # FP-growth counts are complete only for itemsets that occur in no long basket.
    undercounted_rules = (
        _match_rules(
            baskets.filter("is_long"), _assign_anchor_tokens(fp_rules, token_stats)
        )
        .select("tokens")
        .distinct()
    )
    return fp_rules.join(undercounted_rules, "tokens", "left_anti").union(
        _mine_levelwise(baskets, min_count, min_confidence, materialize_temp)
    )


def _mine_with_fp_growth(
    baskets: DataFrame, n_baskets: int, min_count: int, min_confidence: float
) -> DataFrame:
    """Mine all itemsets that meet the rule thresholds, counting only the given baskets."""
    if n_baskets < min_count:
        return baskets.selectExpr("url_tokens AS tokens").limit(0)
    label = when(col("blocked"), array(lit(_BLOCKED_TOKEN))).otherwise(array())
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / n_baskets, minConfidence=min_confidence
    )
    fp_growth.setNumPartitions(_shuffle_partitions(baskets))
    rules = fp_growth.fit(
        baskets.select(concat("url_tokens", label).alias("items"))
    ).associationRules
    return rules.filter(col("consequent")[0] == _BLOCKED_TOKEN).select(
        sort_array("antecedent").alias("tokens")
    )


def _mine_levelwise(
    baskets: DataFrame,
    min_count: int,
    min_confidence: float,
    materialize_temp: Materializer,
) -> DataFrame:
    """Mine the minimal rules found in long baskets, adding one token per level and counting over all distinct baskets.

    An itemset is pruned only if no minimal rule can contain it: it is infrequent, a subset is already a rule, none of
    its baskets reaches the minimum confidence, or one of its tokens is redundant because it excludes no allowed URL.
    """
    rules = baskets.selectExpr("url_tokens AS tokens").limit(0)
    # A few baskets can expand into a huge number of itemsets, so input size is no guide to the partition count.
    occurrences = baskets.repartition(_shuffle_partitions(baskets), "url_tokens")
    occurrences = occurrences.withColumns(
        {"tokens": array().cast("array<string>"), "rest": col("url_tokens")}
    )
    confidence = col("n_blocked") / col("n")
    stat_cols = ("n", "n_blocked", "is_long")
    frontier = None
    is_low_confidence = col("confidence") < min_confidence
    while True:
        occurrences = occurrences.select(
            *stat_cols, "tokens", "rest", posexplode("rest")
        ).selectExpr(
            *stat_cols,
            "concat(tokens, array(col)) AS tokens",
            "slice(rest, pos + 2, size(rest)) AS rest",
        )
        candidates = occurrences.groupBy("tokens").agg(
            F.sum("n").alias("n"),
            F.sum("n_blocked").alias("n_blocked"),
            (bool_or("is_long") & bool_or(confidence >= min_confidence)).alias(
                "is_promising"
            ),
        )
        candidates = candidates.filter(
            col("is_promising") & (col("n_blocked") >= min_count)
        )
        candidates = candidates.select(
            "tokens", expr("n - n_blocked AS n_allowed"), confidence.alias("confidence")
        )
        level_itemsets = materialize_temp(
            candidates if frontier is None else _prune_candidates(candidates, frontier)
        )
        rules = rules.union(level_itemsets.filter(~is_low_confidence).select("tokens"))
        frontier = level_itemsets.filter(is_low_confidence).select(
            "tokens", "n_allowed"
        )
        if frontier.isEmpty():
            return rules
        occurrences = occurrences.join(
            broadcast_if_small(frontier.select("tokens")), "tokens"
        )


def _prune_candidates(candidates: DataFrame, frontier: DataFrame) -> DataFrame:
    """Keep the k-itemsets whose (k-1)-subsets are all in the frontier and each match more allowed URLs."""
    subsets = _explode_subsets(candidates).join(
        frontier.toDF("shorter", "allowed_without"), "shorter"
    )
    subsets = (
        subsets.filter("n_allowed < allowed_without")
        .groupBy(*candidates.columns)
        .count()
    )
    return subsets.filter(col("count") == size("tokens")).drop("count")


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _explode_subsets(itemsets: DataFrame) -> DataFrame:
    return itemsets.selectExpr(
        "*", "explode(transform(tokens, one -> array_remove(tokens, one))) AS shorter"
    )


def _filter_minimal_rules(
    rules: DataFrame, token_stats: DataFrame, materialize_temp: Materializer
) -> DataFrame:
    """Drop rules that are supersets of another rule. An equi-join first removes the many with just one extra token."""
    supersets = _explode_subsets(rules).join(
        rules.toDF("shorter"), "shorter", "left_semi"
    )
    rules = materialize_temp(rules.join(supersets, "tokens", "left_anti"))
    supersets = _match_rules(
        rules.toDF("url_tokens"), _assign_anchor_tokens(rules, token_stats)
    ).filter("size(tokens) < size(url_tokens)")
    return rules.join(
        supersets.selectExpr("url_tokens AS tokens"), "tokens", "left_anti"
    )


def _expand_equivalent_tokens(rules: DataFrame, token_groups: DataFrame) -> DataFrame:
    """Expand each rule into one rule per combination of equivalent tokens."""
    rule_tokens = rules.withColumn("token", explode("tokens")).join(
        token_groups, "token"
    )
    choices = rule_tokens.groupBy("tokens").agg(collect_list("twins").alias("choices"))
    choice_cols = [
        f"choice_{i}" for i in range(rules.agg(F.max(size("tokens"))).first()[0] or 1)
    ]
    for i, name in enumerate(choice_cols):
        choices = choices.withColumn(name, explode_outer(get("choices", i)))
    return choices.select(
        sort_array(array_compact(array(*choice_cols))).alias("tokens")
    )


def _assign_anchor_tokens(rules: DataFrame, token_stats: DataFrame) -> DataFrame:
    rule_tokens = rules.withColumn("token", explode("tokens")).join(
        token_stats, "token"
    )
    return rule_tokens.groupBy("tokens").agg(
        F.min(struct("n", "token"))["token"].alias("anchor")
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose tokens are a subset of the row's ``url_tokens``."""
    candidates = urls.withColumn("anchor", explode("url_tokens")).join(
        broadcast_if_small(rules), "anchor"
    )
    return candidates.filter(
        "forall(tokens, token -> array_contains(url_tokens, token))"
    )


def match_url_list(pages: DataFrame, url_list: DataFrame) -> DataFrame:
    """Return each distinct ``url`` that matches a list entry, with that entry as ``rule`` and its ``verdict``.

    An entry has a ``host``, which also matches subdomains, a ``path`` prefix and a ``verdict``. The longest matching
    entry takes precedence; ties go to the longer host, then to ``block``.
    """
    entries = url_list.filter(
        "host IS NOT NULL AND verdict IN ('allow', 'block')"
    ).select(
        _ascii_lower("host").alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
        "verdict",
    )
    max_labels = entries.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    urls = pages.select(
        "url",
        extract_host(col("url")).alias("host"),
        extract_path(col("url")).alias("path"),
    )
    domains = array(
        *[
            substring_index("host", ".", -n_labels)
            for n_labels in range(1, max_labels + 1)
        ]
    )
    rule = concat("domain", "prefix")
    return (
        urls.withColumn("domain", explode(domains))
        .join(broadcast_if_small(entries), "domain")
        .filter(startswith("path", "prefix"))
        .groupBy("url")
        .agg(
            F.max(
                struct(length(rule), length("domain"), "verdict", rule.alias("rule"))
            ).alias("best")
        )
        .select("url", "best.rule", "best.verdict")
    )


def classify_urls(pages: DataFrame, url_list: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the ``host`` and ``path`` of each row's ``url``, the matching list entry as ``rule``, and a ``verdict``.

    ``mined_rule`` holds the tokens of the highest-confidence match in ``rules``; ties go to the last in sort order.
    A list match takes precedence; otherwise a URL is blocked if it matches a mined rule. A null URL, or one without
    ``://``, has an empty host and path and is allowed. Duplicate rows are preserved, existing columns with the same
    names are replaced, and empty input produces empty output.
    """
    urls = pages.select("url").distinct()
    best_rule = array_join(
        F.max(struct("confidence", "support", "tokens"))["tokens"], " "
    ).alias("mined_rule")
    mined_matches = (
        _match_rules(urls.withColumn("url_tokens", tokenize_url(col("url"))), rules)
        .groupBy("url")
        .agg(best_rule)
    )
    verdicts = match_url_list(urls, url_list).join(mined_matches, "url", "full")
    added_cols = {
        "host": extract_host(col("url")),
        "path": extract_path(col("url")),
        "rule": col("rule"),
        "verdict": coalesce(
            "verdict", expr("if(mined_rule IS NULL, 'allow', 'block')")
        ),
        "mined_rule": col("mined_rule"),
    }
    joined_df = join_lookup(
        pages.drop(*added_cols).select(struct("*").alias("row"), "url"),
        verdicts,
        ["url"],
    )
    return joined_df.select(
        "row.*", *[column.alias(name) for name, column in added_cols.items()]
    )
