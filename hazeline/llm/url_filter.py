"""URL filtering with association rules, using only DataFrame functions and Spark's FP-growth.

FP-growth finds sets of URL tokens associated with the "blocked" label. Itemsets that meet the
support and confidence thresholds become rules, which are matched to URLs through an inverted
index. Manually defined site rules take precedence over mined rules.
"""

from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.frames import nest_columns, unnest_columns
from hazeline.llm.urls import extract_host, extract_path, extract_query
from hazeline.operators.joins import broadcast_if_small, join_summary, union_by_name
from hazeline.session import checkpoint

_TOKENS_PER_RUN = 3

# Maximum itemset size taken from FP-growth. Larger itemsets are generated level by level.
_LISTED_TOKENS = 3


class SiteRule(NamedTuple):
    """A verdict for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def tokenize_url(url: Column) -> Column:
    """Return distinct lowercase URL tokens as ``host:word``, ``path:word`` or ``query:word``."""

    def tokenize_part(name: str, part: Column) -> Column:
        words = F.regexp_extract_all(F.lower(part), F.lit(r"[\p{L}\p{N}]+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{name}:"), word))

    parts = {
        "host": extract_host(url),
        "path": extract_path(url),
        "query": extract_query(url),
    }
    return F.array_distinct(
        F.concat(*(tokenize_part(name, part) for name, part in parts.items()))
    )


def mine_rules(
    labelled: DataFrame,
    min_support: float = 0.002,
    min_confidence: float = 0.9,
    min_urls: int = 8,
    max_tokens: int | None = None,
) -> DataFrame:
    """Mine blocking rules from (url, blocked) rows.

    Returns (tokens, confidence, support, index_token) for each itemset whose blocked URL count is
    at least ``min_urls``, at least ``min_support`` of all labelled URLs, and at least
    ``min_confidence`` of the URLs containing it. Supersets of another rule are dropped as
    redundant. Rule length is unbounded unless ``max_tokens`` is given.

    URLs are deduplicated and count as blocked if any of their rows is labelled blocked. Rows with
    a null URL or label are ignored. Input without labels produces no rules.
    """
    urls = checkpoint(
        labelled.select("url", "blocked")
        .dropna()
        .groupBy("url")
        .agg(F.bool_or("blocked").alias("blocked"))
        .withColumn("words", tokenize_url(F.col("url")))
    )
    num_urls = urls.count()
    min_count = max(ceil(min_support * num_urls), min_urls, 1)
    counts = F.count("*").alias("urls"), F.count_if("blocked").alias("hits")
    url_tokens = urls.select("url", "blocked", F.explode("words").alias("token"))
    frequent = checkpoint(
        url_tokens.groupBy("token").agg(*counts).where(F.col("hits") >= min_count)
    )
    confidence = (F.col("hits") / F.col("urls")).alias("confidence")

    # Exclude single-token rules from larger itemsets, since any superset would be redundant.
    singletons = frequent.where(confidence >= min_confidence).select(
        F.array("token").alias("tokens")
    )
    candidate_tokens = broadcast_if_small(frequent.where(confidence < min_confidence))
    blocked_tokens = url_tokens.where("blocked").join(candidate_tokens, "token")
    items = blocked_tokens.groupBy("url").agg(
        F.sort_array(F.collect_list("token")).alias("items")
    )

    def count_and_filter(itemsets: DataFrame) -> DataFrame:
        candidates = checkpoint(
            itemsets.select("tokens", F.explode("tokens").alias("token"))
            .join(broadcast_if_small(frequent), "token")
            .groupBy("tokens")
            .agg(F.min(F.struct("urls", "token"))["token"].alias("index_token"))
        )
        match_counts = (
            _join_matching_rules(urls, candidates)
            .groupBy("tokens", "index_token")
            .agg(*counts)
        )
        return checkpoint(match_counts.where(F.col("hits") >= min_count))

    size = min(max_tokens or _LISTED_TOKENS, _LISTED_TOKENS)
    initial_itemsets = singletons.union(
        _find_frequent_itemsets(_build_baskets(items, size), min_count)
    )
    levels = [count_and_filter(initial_itemsets.where(F.size("tokens") <= size))]
    low_confidence = levels[0].where(confidence < min_confidence)
    while size != max_tokens:
        longest = levels[-1].where(
            (F.size("tokens") == size) & (confidence < min_confidence)
        )
        low_confidence = checkpoint(_prune_redundant_itemsets(longest, low_confidence))
        if low_confidence.isEmpty():
            break
        levels.append(count_and_filter(_generate_candidate_itemsets(low_confidence)))
        size += 1
    support = (F.col("hits") / max(num_urls, 1)).alias("support")
    rules = checkpoint(
        union_by_name(levels)
        .where(confidence >= min_confidence)
        .select("tokens", confidence, support, "index_token")
    )
    redundant_rules = (
        _join_matching_rules(rules.select(F.col("tokens").alias("words")), rules)
        .where(F.size("tokens") < F.size("words"))
        .select(F.col("words").alias("tokens"))
    )
    return checkpoint(rules.join(redundant_rules, "tokens", "left_anti"))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    site_rules: Sequence[SiteRule] = (),
    url: str = "url",
    labelled: DataFrame | None = None,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and ``confidence``.

    ``rule`` is the longest matching site rule, with ties broken by list order, and its verdict
    takes precedence. Otherwise a URL is blocked if it contains all tokens of a mined rule.
    ``mined_rule`` is the best match by confidence, then support, then alphabetical order. Null or
    malformed URLs get an empty host and path and are allowed. All rows are preserved, including
    duplicates, and empty input produces empty output. Existing columns with these names are
    replaced.

    A URL that matches no rule is still blocked if any (url, blocked) row in ``labelled`` flags it.
    """
    url_col = F.col(url).cast("string")
    nested = nest_columns(
        pages, url=url_col, host=extract_host(url_col), path=extract_path(url_col)
    )
    best_rule = F.min(
        F.struct((-F.col("confidence")).alias("doubt"), -F.col("support"), "tokens")
    )
    matches = (
        _join_matching_rules(
            nested.select("url", tokenize_url(F.col("url")).alias("words")), rules
        )
        .groupBy("url")
        .agg(best_rule.alias("mined"))
    )
    joined = join_summary(nested, matches, "url", "left").withColumn(
        "site", _match_longest_site_rule(site_rules)
    )
    is_blocked = F.isnotnull("mined")
    if labelled is not None:
        blocklist = (
            labelled.where("blocked").groupBy("url").agg(F.count("*").alias("labels"))
        )
        joined = join_summary(joined, blocklist, "url", "left")
        is_blocked |= F.isnotnull("labels")
    return unnest_columns(
        joined,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("site.rule"),
        verdict=F.coalesce(
            "site.verdict", F.when(is_blocked, "block").otherwise("allow")
        ),
        mined_rule=F.array_join("mined.tokens", " "),
        confidence=-F.col("mined.doubt"),
    )


def _build_baskets(urls: DataFrame, max_tokens: int) -> DataFrame:
    """Build bounded-size baskets covering every ``max_tokens``-subset of a URL's ``items``.

    FP-growth enumerates every subset of a frequent basket, which is intractable for long URLs.
    Items are therefore split into small chunks, and each combination of ``max_tokens`` chunks forms
    a basket. A typical URL yields one basket. This can only overcount an itemset, and all itemsets
    are later recounted against full URLs.
    """
    num_chunks = F.greatest(
        F.ceil(F.size("items") / _TOKENS_PER_RUN).cast("int"), F.lit(max_tokens)
    )
    chunk = F.slice("items", F.col("run") * _TOKENS_PER_RUN + 1, _TOKENS_PER_RUN)
    baskets = urls.withColumns(
        {"run": F.lit(-1), "basket": F.array().cast("array<string>")}
    )
    for remaining in range(max_tokens, 0, -1):
        chunk_index = F.explode(F.sequence(F.col("run") + 1, num_chunks - remaining))
        baskets = baskets.withColumn("run", chunk_index).withColumn(
            "basket", F.concat("basket", chunk)
        )
    return checkpoint(baskets.select(F.col("basket").alias("items")))


def _find_frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return the itemsets (``tokens``) that occur in at least ``min_count`` baskets."""
    num_baskets = baskets.count()
    if num_baskets < min_count:
        return baskets.toDF("tokens").limit(0)
    fp_growth = FPGrowth(minSupport=(min_count - 0.5) / num_baskets)
    return fp_growth.fit(baskets).freqItemsets.select(
        F.sort_array("items").alias("tokens")
    )


def _prune_redundant_itemsets(itemsets: DataFrame, subsets: DataFrame) -> DataFrame:
    """Keep itemsets whose immediate subsets are all in ``subsets`` with more false positives.

    A false positive is an allowed URL containing the itemset. A token that eliminates none cannot
    raise the confidence of any superset either, so extending that itemset gives redundant rules.
    """
    false_positives = F.col("urls") - F.col("hits")
    subset = F.explode(
        F.transform("tokens", lambda token: F.array_remove("tokens", token))
    )
    subset_counts = subsets.select(
        F.col("tokens").alias("part"), false_positives.alias("part_misses")
    )
    return (
        itemsets.withColumn("part", subset)
        .join(broadcast_if_small(subset_counts), "part")
        .where(false_positives < F.col("part_misses"))
        .groupBy("tokens", "urls", "hits")
        .count()
        .where(F.col("count") == F.size("tokens"))
        .drop("count")
    )


def _generate_candidate_itemsets(itemsets: DataFrame) -> DataFrame:
    """Merge pairs of sorted itemsets that differ only in their last token (the Apriori join)."""
    split = itemsets.select(
        F.slice("tokens", 1, F.size("tokens") - 1), F.element_at("tokens", -1)
    )
    pairs = split.toDF("stem", "low").join(
        broadcast_if_small(split.toDF("stem", "high")), "stem"
    )
    tokens = F.concat("stem", F.array("low", "high"))
    return pairs.where("low < high").select(tokens.alias("tokens"))


def _join_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose ``tokens`` are a subset of its ``words``.

    The inverted index keys each rule by its rarest token only, which limits join fan-out on
    common tokens and avoids duplicate matches.
    """
    exploded = df.withColumn("index_token", F.explode("words"))
    candidates = exploded.join(broadcast_if_small(rules), "index_token")
    return candidates.where(
        F.forall("tokens", lambda token: F.array_contains("words", token))
    )


def _match_longest_site_rule(site_rules: Sequence[SiteRule]) -> Column:
    matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{host}")
            & F.col("path").startswith(path),
            F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted(
            site_rules, key=lambda rule: -len(rule.host + rule.path)
        )
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
