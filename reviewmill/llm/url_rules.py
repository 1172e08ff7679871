"""Allow or block URLs using a list of host and path rules, plus association rules mined from labelled URLs.

FP-growth finds frequent token itemsets, with the label included as an extra item. Itemsets that predict the label with
high confidence become rules. Each rule uses its rarest token as a join key, so a URL is compared only with rules that
it could match.

FP-growth enumerates every subset of a frequent itemset, so its input is pruned in ways that cannot change the rules:
tokens that always co-occur are merged into one item, and items that already form a rule on their own are excluded.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_repeat,
    arrays_overlap,
    avg,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    explode,
    flatten,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    sequence,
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

from reviewmill.llm.staging import Materializer, staging, unique_column_name
from reviewmill.sources.storage import materialize_for_application

ALLOW, BLOCK = "allow", "block"

# Minimum support of a rule, as a fraction of the labelled URLs and as an absolute count, and its minimum confidence.
MIN_SUPPORT = 0.001
MIN_EXAMPLES = 3
MIN_CONFIDENCE = 0.95

# The support threshold is raised until labels independent of the URLs produce any rule with at most this probability.
SIGNIFICANCE_LEVEL = 0.05

# Percentage of hosts held out from mining to validate rules, and the number of those hosts that a rule must match.
HELD_OUT_HOST_PERCENT = 30
MIN_CONFIRMING_HOSTS = 2

# Sentinel item for the unwanted label. All other items are token hashes.
_UNWANTED_ITEM = 0


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z. Empty without ``://``."""
    host = regexp_extract(coalesce(url, lit("")), r"://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty without ``://``."""
    return regexp_extract(coalesce(url, lit("")), r"://[^/?#]*([^?#]*)", 1)


def url_tokens(url: Column) -> Column:
    """Split a URL into distinct lowercase alphabetic tokens, prefixed with ``host:``, ``path:`` or ``query:``."""
    query = regexp_extract(coalesce(url, lit("")), r"://[^?#]*\?([^#]*)", 1)

    def tokenize(prefix: str, component: Column) -> Column:
        tokens = regexp_extract_all(lower(component), lit(r"\p{L}+"), 0)
        return transform(tokens, lambda token: concat(lit(f"{prefix}:"), token))

    return array_distinct(
        concat(
            tokenize("host", url_host(url)),
            tokenize("path", url_path(url)),
            tokenize("query", query),
        )
    )


def match_listed_rules(pages: DataFrame, listed_rules: DataFrame) -> DataFrame:
    """Return each distinct ``url`` that matches a listed rule, with the longest matching ``rule`` and its ``verdict``.

    ``listed_rules`` has ``host``, ``path`` and ``verdict``. A rule matches URLs on its host or any subdomain whose path
    starts with the rule's path. Ties in rule length are broken by the longer host, then in favour of block.
    """
    rules = listed_rules.filter(col("verdict").isin(ALLOW, BLOCK)).select(
        col("host").alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
        "verdict",
    )
    max_depth = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    urls = _distinct_urls(pages).select(
        "url", url_host(col("url")).alias("host"), url_path(col("url")).alias("path")
    )
    domains = array_distinct(
        array(
            *(substring_index("host", ".", -depth) for depth in range(1, max_depth + 1))
        )
    )
    matches = urls.withColumn("domain", explode(domains)).join(rules, "domain")
    rule = concat("domain", "prefix")
    best_match = F.max(
        struct(length(rule), length("domain"), "verdict", rule.alias("rule"))
    ).alias("best")
    matches = matches.filter(startswith("path", "prefix"))
    return (
        matches.groupBy("url")
        .agg(best_match)
        .select("url", "best.rule", "best.verdict")
    )


def build_seed_labels(
    pages: DataFrame, listed_rules: DataFrame, unwanted_words: Sequence[str]
) -> DataFrame:
    """Derive a ``label`` (1 unwanted, else 0) for each distinct ``url``, for use when no manual labels exist.

    A matching listed rule determines the label. Otherwise, a URL is unwanted if one of its host tokens is in
    ``unwanted_words``.
    """
    has_unwanted_word = arrays_overlap(
        url_tokens(col("url")), lit([f"host:{word}" for word in unwanted_words])
    )
    urls = _distinct_urls(pages).join(
        match_listed_rules(pages, listed_rules), "url", "left"
    )
    return urls.select(
        "url",
        coalesce(col("verdict") == BLOCK, has_unwanted_word).cast("int").alias("label"),
    )


def mine_rules(
    labelled: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_examples: int = MIN_EXAMPLES,
    significance_level: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Mine token sets that predict unwanted URLs from rows of ``url`` and ``label`` (1 unwanted, 0 not).

    Returns ``tokens``, ``key`` (the rarest token), ``support`` (the number of unwanted URLs containing all the tokens)
    and ``confidence`` (the unwanted fraction of all URLs containing them). Both metrics are computed over every
    labelled URL and all its tokens. Tokens that always co-occur are indistinguishable, so a rule requires all of them.
    A token set is dropped as redundant if one of its tokens, or all but one, already form a rule. The support
    threshold is also raised as needed to meet ``significance_level``.

    Duplicate rows count once; null URLs and invalid labels are ignored. The result is empty if no URL is unwanted.
    """
    examples = (
        labelled.filter(col("url").isNotNull() & col("label").isin(0, 1))
        .select("url", "label")
        .distinct()
    )
    baskets = examples.groupBy(sort_array(url_tokens(col("url"))).alias("basket")).agg(
        F.count("*").alias("urls"), F.sum(col("label").cast("int")).alias("unwanted")
    )
    with staging(labelled.sparkSession) as materialize:
        baskets = materialize(baskets.withColumn("id", xxhash64("basket")))
        n_urls, n_unwanted = (
            count or 0
            for count in baskets.agg(F.sum("urls"), F.sum("unwanted")).first()
        )
        min_count = max(min_examples, math.ceil(min_support * n_urls), 1)
        items = _find_frequent_items(baskets, min_count, materialize)
        is_confident = col("support") / col("spread") >= min_confidence
        pruned_baskets = materialize(
            _encode_baskets(baskets, items.filter(~is_confident))
        )

        n_subsets = (
            pruned_baskets.filter("unwanted > 0")
            .agg(F.sum(F.pow(2, size("items")) - 1))
            .first()[0]
            or 0
        )
        n_hypotheses = min(items.count() + n_subsets, 2.0**1000)
        min_count = max(
            min_count,
            _min_significant_support(
                n_hypotheses / significance_level,
                n_unwanted / max(n_urls, 1),
                min_confidence,
            ),
        )
        singletons = items.select(array("item").alias("items"), "support", "spread")
        itemsets = _mine_frequent_itemsets(pruned_baskets, min_count, materialize)
        rules = materialize(
            singletons.unionByName(itemsets).filter(
                is_confident & (col("support") >= min_count)
            )
        )

        rule_items = rules.withColumn("item", explode("items"))
        subrules = rules.select(col("items").alias("shorter"))
        redundant = rule_items.join(
            subrules, array_remove("items", col("item")) == col("shorter"), "left_semi"
        )
        item_tokens = items.select(
            "item",
            "tokens",
            struct("spread", col("tokens")[0].alias("token")).alias("rarity"),
        )
        decoded = rule_items.join(redundant.select("items"), "items", "left_anti").join(
            item_tokens, "item"
        )
        decoded = decoded.groupBy("items", "support", "spread").agg(
            sort_array(flatten(collect_list("tokens"))).alias("tokens"),
            F.min("rarity")["token"].alias("key"),
        )
        return materialize_for_application(
            decoded.selectExpr(
                "tokens", "key", "support", "support / spread AS confidence"
            )
        )


def add_host_evidence(rules: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``n_hosts`` (the number of matching hosts in ``labelled``) and ``host_confidence`` to each mined rule.

    ``host_confidence`` is the unwanted fraction of each host's matching URLs, averaged over those hosts, or null if
    none match. Hosts are therefore weighted equally regardless of URL count. Duplicate rows count once; null URLs and
    invalid labels are ignored.
    """
    examples = (
        labelled.filter(col("url").isNotNull() & col("label").isin(0, 1))
        .select("url", "label")
        .distinct()
    )
    examples = examples.select(
        url_host(col("url")).alias("host"),
        url_tokens(col("url")).alias("basket"),
        "label",
    )
    matches = _match_rules(examples, rules.select("tokens", "key"))
    host_rates = matches.groupBy("tokens", "host").agg(avg("label").alias("vote"))
    evidence = host_rates.groupBy("tokens").agg(
        F.count("*").alias("n_hosts"), avg("vote").alias("host_confidence")
    )
    return (
        rules.drop(*evidence.columns[1:])
        .join(evidence, "tokens", "left")
        .fillna(0, ["n_hosts"])
    )


def mine_confirmed_rules(
    labelled: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    held_out_percent: int = HELD_OUT_HOST_PERCENT,
    min_hosts: int = MIN_CONFIRMING_HOSTS,
) -> DataFrame:
    """Run ``mine_rules`` on the training hosts and keep the rules ``add_host_evidence`` confirms on held-out hosts.

    URLs from one site share tokens and usually a label, so a single large site can turn any token it uses into a
    high-confidence rule. Such a rule either matches no other host or misclassifies it. Use this function when the
    labels cover many hosts.
    """
    if not 0 < held_out_percent < 100:
        raise ValueError("held_out_percent must lie between 1 and 99")
    is_held_out = crc32(url_host(col("url"))) % 100 < held_out_percent
    mined_rules = mine_rules(labelled.filter(~is_held_out), min_support, min_confidence)
    evaluated = add_host_evidence(mined_rules, labelled.filter(is_held_out))
    return materialize_for_application(
        evaluated.filter(
            (col("n_hosts") >= min_hosts) & (col("host_confidence") >= min_confidence)
        )
    )


def classify_urls(
    pages: DataFrame, listed_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and ``confidence`` based on each row's ``url``.

    A listed ``rule`` takes precedence (see ``match_listed_rules``). Without one, the URL is blocked if it contains all
    tokens of a mined rule, and allowed otherwise. ``mined_rule`` is the highest-confidence mined match, and is reported
    even when a listed rule determines the verdict.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Long URLs are not truncated.
    Classification depends only on the URL, so ids may be null or duplicated.
    """
    urls = _distinct_urls(pages).withColumn("basket", url_tokens(col("url")))
    best_match = F.max(
        struct("confidence", "support", array_join("tokens", " ").alias("mined_rule"))
    ).alias("best")
    mined_matches = (
        _match_rules(urls, mined_rules)
        .groupBy("url")
        .agg(best_match)
        .select("url", "best.mined_rule", "best.confidence")
    )
    matches = match_listed_rules(pages, listed_rules).join(mined_matches, "url", "full")

    join_key, match_col = (
        unique_column_name(pages.columns, name) for name in ("url", "found")
    )
    matches = matches.select(
        col("url").alias(join_key),
        struct(*matches.drop("url").columns).alias(match_col),
    )
    match_fields = col(match_col)
    mined_verdict = when(match_fields["mined_rule"].isNull(), ALLOW).otherwise(BLOCK)
    new_columns = {
        "host": url_host(col("url")),
        "path": url_path(col("url")),
        "rule": match_fields["rule"],
        "verdict": coalesce(match_fields["verdict"], mined_verdict),
        "mined_rule": match_fields["mined_rule"],
        "confidence": match_fields["confidence"],
    }
    return (
        pages.join(matches, col("url") == col(join_key), "left")
        .withColumns(new_columns)
        .drop(join_key, match_col)
    )


def _distinct_urls(pages: DataFrame) -> DataFrame:
    return pages.select("url").filter(col("url").isNotNull()).distinct()


def _find_frequent_items(
    baskets: DataFrame, min_count: int, materialize: Materializer
) -> DataFrame:
    """Group frequent ``tokens`` that occur in exactly the same baskets into one ``item``, the hash of the first token.

    ``support`` counts the unwanted URLs containing the item, and ``spread`` counts all URLs containing it.
    """
    basket_tokens = baskets.select(
        explode("basket").alias("token"), "id", "urls", "unwanted"
    )
    token_stats = basket_tokens.groupBy("token").agg(
        bit_xor("id").alias("baskets"),
        F.sum("unwanted").alias("support"),
        F.sum("urls").alias("spread"),
    )
    groups = token_stats.filter(col("support") >= min_count).groupBy(
        "baskets", "support", "spread"
    )
    items = groups.agg(sort_array(collect_list("token")).alias("tokens"))
    return materialize(items.withColumn("item", xxhash64(col("tokens")[0])))


def _encode_baskets(baskets: DataFrame, items: DataFrame) -> DataFrame:
    """Encode baskets as sets of the given ``items``, summing ``urls`` and ``unwanted`` for each distinct set."""
    basket_items = (
        baskets.withColumn("token", explode("basket"))
        .drop("basket")
        .withColumn("item", xxhash64("token"))
    )
    by_basket = basket_items.join(items, "item", "left_semi").groupBy(
        "id", "urls", "unwanted"
    )
    by_itemset = by_basket.agg(sort_array(collect_list("item")).alias("items")).groupBy(
        "items"
    )
    return by_itemset.agg(
        F.sum("urls").alias("urls"), F.sum("unwanted").alias("unwanted")
    )


def _min_significant_support(
    inverse_alpha: float, base_rate: float, confidence: float
) -> int:
    """Return the support at which random labels reach ``confidence`` with probability at most ``1 / inverse_alpha``.

    Uses the Chernoff bound for labels drawn at ``base_rate``. Returns 0 if the base rate already reaches the
    confidence, since the bound is then uninformative.
    """
    if not 0 < base_rate < confidence or inverse_alpha <= 1:
        return 0
    rate_pairs = ((confidence, base_rate), (1 - confidence, 1 - base_rate))
    kl_divergence = sum(
        observed * math.log(observed / expected)
        for observed, expected in rate_pairs
        if observed > 0
    )
    return math.ceil(confidence * math.log(inverse_alpha) / kl_divergence)


def _mine_frequent_itemsets(
    baskets: DataFrame, min_count: int, materialize: Materializer
) -> DataFrame:
    """Run FP-growth and return the ``support`` and ``spread`` of each frequent set of two or more ``items``."""
    label_item = lit(_UNWANTED_ITEM).cast("bigint")
    label_variants = array(
        struct(
            array_append("items", label_item).alias("items"),
            col("unwanted").alias("copies"),
        ),
        struct("items", (col("urls") - col("unwanted")).alias("copies")),
    )
    # Expand each basket to one transaction per URL. Do it in chunks to avoid skew from one task writing a large site.
    chunk_size = 1024
    weighted = baskets.select(inline(label_variants)).filter("copies > 0")
    chunks = weighted.withColumn(
        "start", explode(sequence(lit(0), col("copies") - 1, lit(chunk_size)))
    )
    n_copies = least(col("copies") - col("start"), lit(chunk_size)).cast("int")
    transactions = materialize(
        chunks.hint("rebalance").select(
            explode(array_repeat("items", n_copies)).alias("items")
        )
    )

    fp_growth = FPGrowth(
        minSupport=min(1.0, (min_count - 0.5) / max(transactions.count(), 1))
    )
    fp_growth.setNumPartitions(
        int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    frequent_itemsets = fp_growth.fit(transactions).freqItemsets
    has_label = array_contains("items", label_item)
    antecedent = sort_array(array_remove("items", label_item))
    counts = frequent_itemsets.groupBy(antecedent.alias("combination")).agg(
        F.max(when(has_label, col("freq"))).alias("support"),
        F.max("freq").alias("spread"),
    )
    return counts.withColumnRenamed("combination", "items").filter(size("items") > 1)


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose tokens are a subset of the row's ``basket``."""
    exploded = df.withColumn("key", explode("basket"))
    return exploded.join(rules, "key").filter(
        size(array_except("tokens", "basket")) == 0
    )
