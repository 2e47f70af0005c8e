"""URL filtering with allow/block lists and mined association rules, using only DataFrame functions.

Itemsets of host, path and query tokens that are frequent among blocked URLs are grown from
conditional pattern bases, as in FP-growth, and pruned once they cannot lead to a minimal rule.
Itemsets with enough support and confidence become rules, which are matched through an inverted
index on each rule's rarest token.
"""

import math
from collections.abc import Iterator, Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwise.llm.corpus import json_literal, repartition_if_small
from termwise.operators.frames import empty_frame, union_all
from termwise.operators.joins import broadcast_if_small
from termwise.sources.storage import materialize

ALLOW, BLOCK = "allow", "block"

_LISTED_RULES_SCHEMA = (
    "array<struct<rule: string, host: string, path: string, verdict: string>>"
)
_MINED_RULES_SCHEMA = (
    "tokens array<string>, confidence double, support double, anchor string"
)
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


def apply_listed_rules(pages: DataFrame, listed_rules: Mapping[str, str]) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path`` and the best matching ``rule`` and its ``verdict`` for each row.

    ``listed_rules`` maps rules such as ``example.com/en/`` to verdicts. A rule matches its host and all
    subdomains when its path is a prefix of the URL's. The longest rule wins, with ties broken by the longer
    host; with no match, both columns are null. The host has A-Z lowercased and keeps any port. A null URL,
    or one without ``://``, has an empty host and path. Rows are evaluated independently, and other columns
    are ignored.
    """
    entries = []
    for rule, verdict in listed_rules.items():
        host, slash, path = rule.partition("/")
        entries.append(
            {"rule": rule, "host": f".{host}", "path": slash + path, "verdict": verdict}
        )
    entries.sort(key=lambda entry: (-len(entry["rule"]), -len(entry["host"])))

    def matches_url(entry: Column) -> Column:
        return F.concat(F.lit("."), "host").endswith(entry["host"]) & F.col(
            "path"
        ).startswith(entry["path"])

    matching_rules = F.filter(json_literal(entries, _LISTED_RULES_SCHEMA), matches_url)
    host = F.translate(_extract_url_part(1), ascii_uppercase, ascii_lowercase)
    parsed = pages.select(
        "page_id", "url", host.alias("host"), _extract_url_part(2).alias("path")
    )
    return parsed.withColumn("best", F.get(matching_rules, 0)).select(
        *parsed.columns, "best.rule", "best.verdict"
    )


def mine_rules(
    labelled_urls: DataFrame,
    *,
    min_support: float = 0.005,
    min_confidence: float = 0.98,
    min_urls: int = 5,
) -> DataFrame:
    """Mine rules (``tokens``, ``confidence``, ``support``, ``anchor``) that predict a block ``verdict`` from ``url``.

    Each rule holds for at least ``min_urls`` and a ``min_support`` fraction of the distinct labelled URLs,
    and is minimal: it contains no shorter rule. A URL with both verdicts counts as blocked, and null URLs
    and verdicts are ignored. The result is empty unless both verdicts occur. Every token of every URL is
    considered, and rule length is unbounded.
    """
    grouped_by_url = labelled_urls.dropna(subset=["url", "verdict"]).groupBy("url")
    urls = grouped_by_url.agg(F.max(F.col("verdict") == BLOCK).alias("blocked"))
    urls = materialize(
        urls.withColumns({"id": F.monotonically_increasing_id(), "has": url_tokens()}),
        "urls",
    )
    total_count, blocked_count = urls.agg(F.count("*"), F.count_if("blocked")).first()
    min_count = max(math.ceil(min_support * total_count), min_urls)
    if not min_count <= blocked_count < total_count:
        return empty_frame(labelled_urls.sparkSession, _MINED_RULES_SCHEMA)

    rules = _mine_confident_itemsets(urls, min_count, min_confidence).select(
        F.sort_array("members.token").alias("tokens"),
        _confidence().alias("confidence"),
        (F.col("hits") / total_count).alias("support"),
        F.array_min("members")["token"].alias("anchor"),
    )
    return materialize(rules, "rules")


def classify_urls(
    pages: DataFrame, listed_rules: Mapping[str, str], mined_rules: DataFrame
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and ``confidence`` for each row.

    Listed rules take precedence and match as in :func:`apply_listed_rules`. Any other URL is blocked if it
    contains all the tokens of a mined rule, and is otherwise allowed, as is a null URL. If several mined
    rules match, the one with the highest confidence is reported, with ties broken by highest support and
    then by name. Empty input returns no rows.
    """
    pages = apply_listed_rules(pages, listed_rules)
    unlisted_urls = (
        pages.filter("rule IS NULL")
        .select("url")
        .distinct()
        .withColumn("has", url_tokens())
    )
    rule_name = F.array_join("tokens", " & ").alias("name")
    sort_key = F.struct(
        (-F.col("confidence")).alias("doubt"), -F.col("support"), rule_name
    )
    best_matches = materialize(
        _match_rules(unlisted_urls, mined_rules)
        .groupBy("url")
        .agg(F.min(sort_key).alias("best")),
        "caught",
    )
    return pages.join(broadcast_if_small(best_matches), "url", "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce(
            "verdict", F.when(F.isnotnull("best"), BLOCK).otherwise(ALLOW)
        ).alias("verdict"),
        F.col("best.name").alias("mined_rule"),
        (-F.col("best.doubt")).alias("confidence"),
    )


def url_tokens() -> Column:
    """Split the ``url`` column into distinct tokens prefixed with their URL part, such as ``host:example`` or ``path:en``."""

    def tokenize_part(part_name: str, group: int) -> Column:
        words = F.regexp_extract_all(
            F.lower(_extract_url_part(group)), F.lit(r"\p{L}[\p{L}\p{N}]*"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{part_name}:"), word))

    return F.array_distinct(
        F.concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def _extract_url_part(group: int) -> Column:
    return F.coalesce(F.regexp_extract("url", _URL_PARTS_PATTERN, group), F.lit(""))


def _confidence() -> Column:
    """Return the fraction of matching URLs that are blocked. ``hits`` counts blocked URLs and ``misses`` allowed ones."""
    return F.col("hits") / (F.col("hits") + F.col("misses"))


def _sum_hits_and_misses(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("hits").alias("hits"), F.sum("misses").alias("misses")
    )


def _mine_confident_itemsets(
    urls: DataFrame, min_count: int, min_confidence: float
) -> DataFrame:
    """Return ``members``, ``hits`` and ``misses`` for each minimal itemset that is both frequent and confident.

    Tokens that occur in exactly the same URLs are mined as one representative, which is then expanded
    to each equivalent token in the resulting itemsets.
    """
    occurrences = urls.select("id", "blocked", F.explode("has").alias("token"))
    count_aggs = F.count_if("blocked").alias("hits"), F.count_if(
        ~F.col("blocked")
    ).alias("misses")
    token_stats = occurrences.groupBy("token").agg(
        *count_aggs, F.bit_xor(F.xxhash64("id")).alias("places")
    )
    member = F.struct((F.col("hits") + F.col("misses")).alias("urls"), "token")
    token_groups = token_stats.filter(F.col("hits") >= min_count).groupBy(
        "hits", "misses", "places"
    )
    frequent_tokens = materialize(
        token_groups.agg(
            F.min("token").alias("token"), F.collect_list(member).alias("twins")
        ),
        "tokens",
    )

    low_confidence = (
        broadcast_if_small(frequent_tokens)
        .filter(_confidence() < min_confidence)
        .select("token", member.alias("member"))
    )
    rarest_first = F.sort_array(F.collect_list("member"))["token"].alias("rest")
    transactions = (
        occurrences.join(low_confidence, "token")
        .groupBy("id", "blocked")
        .agg(rarest_first)
        .groupBy("rest")
        .agg(*count_aggs)
    )
    singletons = frequent_tokens.filter(_confidence() >= min_confidence).select(
        F.array("token").alias("tokens"), "hits", "misses"
    )
    itemsets = union_all(
        [singletons, *_grow_itemsets(transactions, min_count, min_confidence)]
    )
    itemsets = materialize(itemsets.withColumn("anchor", F.col("tokens")[0]), "strong")
    supersets = (
        _match_rules(itemsets.selectExpr("tokens AS has"), itemsets)
        .filter("has != tokens")
        .selectExpr("has AS tokens")
    )

    def expand_combinations(acc: Column, equivalents: Column) -> Column:
        return F.flatten(
            F.transform(
                acc,
                lambda prefix: F.transform(
                    equivalents, lambda item: F.array_append(prefix, item)
                ),
            )
        )

    minimal = itemsets.join(supersets, "tokens", "left_anti").withColumn(
        "token", F.explode("tokens")
    )
    minimal = minimal.join(
        broadcast_if_small(frequent_tokens).select("token", "twins"), "token"
    )
    choices = minimal.groupBy("tokens", "hits", "misses").agg(
        F.collect_list("twins").alias("choices")
    )
    initial_value = F.array(
        F.array().cast("array<struct<urls: bigint, token: string>>")
    )
    return choices.select(
        F.explode(F.aggregate("choices", initial_value, expand_combinations)).alias(
            "members"
        ),
        "hits",
        "misses",
    )


def _grow_itemsets(
    transactions: DataFrame, min_count: int, min_confidence: float
) -> Iterator[DataFrame]:
    """Yield confident itemsets (``tokens``) by increasing size, starting at two. All minimal ones are included.

    A path counts the URLs that share the prefix ``tokens`` and the same candidate extensions in ``rest``.
    Pruning never loses a minimal rule. It drops itemsets that are infrequent or already confident, tokens
    that exclude no allowed URL, and itemsets that could not reach the confidence with all remaining tokens.
    """
    is_confident = _confidence() >= min_confidence
    paths = transactions.withColumn("tokens", F.array().cast("array<string>"))
    while True:
        branches = paths.select(
            "*", F.posexplode("rest").alias("at", "token")
        ).selectExpr(
            "array_append(tokens, token) AS tokens",
            "slice(rest, at + 2, size(rest)) AS rest",
            "hits",
            "misses",
        )
        paths = repartition_if_small(
            materialize(_sum_hits_and_misses(branches, "tokens", "rest"), "paths")
        )
        # Append an empty sentinel token to every path to also count the unextended itemset.
        extensions = _sum_hits_and_misses(
            paths.withColumn("token", F.explode(F.array_append("rest", ""))),
            "tokens",
            "token",
        )
        extensions = materialize(extensions.filter(F.col("hits") >= min_count), "steps")
        yield extensions.filter(is_confident).selectExpr(
            "array_append(tokens, token) AS tokens", "hits", "misses"
        )

        extension_stats = F.collect_list(F.struct("token", "hits", "misses")).alias(
            "tried"
        )
        prefixes = (
            extensions.filter(~is_confident)
            .groupBy("tokens")
            .agg(extension_stats, F.max("misses").alias("before"))
        )
        useful_extensions = F.filter(
            "tried", lambda extension: extension["misses"] < F.col("before")
        )
        prefixes = prefixes.select(
            "tokens",
            useful_extensions["token"].alias("useful"),
            F.array_max(useful_extensions["hits"]).alias("most"),
        )
        prefixes = materialize(prefixes.filter(F.size("useful") > 1), "forks")
        if prefixes.isEmpty():
            return
        paths = paths.join(broadcast_if_small(prefixes), "tokens")
        paths = paths.withColumn(
            "rest", F.filter("rest", lambda token: F.array_contains("useful", token))
        )
        min_misses = F.expr("sum(if(size(rest) = size(useful), misses, 0)) AS misses")
        viable_prefixes = (
            paths.groupBy("tokens")
            .agg(F.max("most").alias("hits"), min_misses)
            .filter(is_confident)
        )
        paths = paths.join(
            broadcast_if_small(
                materialize(viable_prefixes.select("tokens"), "hopeful")
            ),
            "tokens",
        )


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose ``tokens`` are a subset of its ``has`` array, using ``anchor`` as the join key."""
    probes = df.withColumn("anchor", F.explode("has"))
    return probes.join(broadcast_if_small(rules), "anchor").filter(
        F.size(F.array_except("tokens", "has")) == 0
    )
