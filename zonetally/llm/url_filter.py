"""Classify URLs against a large rule set, using an inverted index to find candidate rules.

A rule is a regular expression plus the tokens (runs of ASCII letters and digits) that any matching
URL must contain. Each rule is indexed under the token that occurs in the fewest URLs, and URLs are
joined to their candidate rules on that token. Implemented entirely in Spark SQL.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonetally.functions.columns import ascii_lower, coalesce_zero
from zonetally.llm.rows import row_key
from zonetally.operators.skew import LookupTable, join_lookup

_HOST_PATH_REGEX = r"://([^/?#]*)([^?#]*)"
# A token is guaranteed to occur in matching URLs only if the rule delimits it on both sides.
_WHOLE_TOKEN_REGEX = r"(?<=[^a-z0-9*])[a-z0-9]++(?=[^*])"
# Added to every URL; rules without a guaranteed token are indexed under it.
_CATCH_ALL_TOKEN = ""


def build_site_rules(sites: DataFrame) -> DataFrame:
    """Build rules from ``action`` (allow or block), ``host`` and ``path``.

    A rule matches its host and all subdomains if its path is a case-sensitive prefix of the URL's.
    A null path is treated as empty; rows with a null host or action are dropped.
    """
    host = ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    regex = F.concat(
        F.lit(r"\A(?:[^/]*\.)?"),
        _escape_regex(host),
        F.lit("(?![^/])"),
        _escape_regex(path),
    )
    token_source = F.concat(F.lit("."), host, F.lit("/"), ascii_lower(path))
    return _build_rules(sites, F.concat(host, path), regex, token_source, is_site=True)


def build_pattern_rules(patterns: DataFrame) -> DataFrame:
    """Build rules from ``action`` and a ``pattern`` matched anywhere in a URL, ignoring ASCII case.

    ``*`` matches any text, and ``^`` matches either end of the URL or one character that is not an
    ASCII letter or digit. Rows with a null action or pattern are dropped.
    """
    pattern = ascii_lower(F.col("pattern"))
    regex = F.regexp_replace(pattern, r"[\p{Punct}&&[^*^]]", r"\\$0")
    regex = F.replace(regex, F.lit("^"), F.lit(r"(?:\A|\z|[^a-z0-9])"))
    # Atomic groups commit each part to its first occurrence, preventing catastrophic backtracking.
    regex = F.concat(
        F.lit(r"(?s)\A(?>.*?"), F.replace(regex, F.lit("*"), F.lit(")(?>.*?"))
    )
    return _build_rules(
        patterns, F.col("pattern"), F.concat(regex, F.lit(")")), pattern, is_site=False
    )


def classify_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``pattern`` for every row.

    ``rules`` is any union of ``build_site_rules`` and ``build_pattern_rules`` results. Precedence
    goes to site rules over patterns, then the longest rule, then block over allow, then the last
    name in sort order. The winning rule is reported in ``rule`` if it is a site rule and in
    ``pattern`` otherwise. If no rule matches, the verdict is allow.

    The host extends from the first ``://`` to ``/``, ``?`` or ``#``, and the path from there to
    ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    """
    url = F.coalesce("url", F.lit(""))
    urls = pages.select(
        row_key("page_id", "url"),
        ascii_lower(url).alias("url"),
        ascii_lower(F.regexp_extract(url, _HOST_PATH_REGEX, 1)).alias("host"),
        F.regexp_extract(url, _HOST_PATH_REGEX, 2).alias("path"),
    )
    tokens = F.array_union(
        F.split("url", "[^a-z0-9]+"), F.array(F.lit(_CATCH_ALL_TOKEN))
    )
    url_tokens = urls.withColumn("token", F.explode(tokens))
    is_site = F.col("is_site")
    match_target = F.when(is_site, F.concat("host", "path")).otherwise(F.col("url"))
    precedence = F.struct(is_site, F.length("name"), "action", "name")
    best_matches = LookupTable(
        join_lookup(url_tokens, index_rules(rules, url_tokens), ["token"])
        .filter(F.regexp_like(match_target, F.col("regex")))
        .groupBy("key")
        .agg(F.max(precedence).alias("winner"))
        .select("key", "winner.is_site", "winner.action", "winner.name")
    )
    return urls.join(best_matches.hinted, "key", "left").select(
        F.col("key.id").alias("page_id"),
        "host",
        "path",
        F.when(is_site, F.col("name")).alias("rule"),
        F.coalesce("action", F.lit("allow")).alias("verdict"),
        F.when(~is_site, F.col("name")).alias("pattern"),
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Key each distinct rule by its rarest ``token`` in ``url_tokens``; ties go by sort order."""
    token_counts = url_tokens.groupBy("token").count()
    rule_tokens = rules.withColumn("token", F.explode_outer("tokens")).fillna(
        {"token": _CATCH_ALL_TOKEN}
    )
    rule_token_counts = token_counts.join(
        rule_tokens.select("token").distinct(), "token"
    )
    return (
        join_lookup(rule_tokens, rule_token_counts, ["token"], "left")
        .groupBy("name", "action", "is_site", "regex")
        .agg(F.min(F.struct(coalesce_zero("count"), "token"))["token"].alias("token"))
    )


def _build_rules(
    source: DataFrame, name: Column, regex: Column, token_source: Column, is_site: bool
) -> DataFrame:
    action = F.col("action")
    action_error = F.raise_error(
        F.concat(F.lit("A rule must allow or block, not "), action)
    )
    return source.filter(name.isNotNull() & action.isNotNull()).select(
        name.alias("name"),
        F.when(action.isin("allow", "block"), action)
        .otherwise(action_error)
        .alias("action"),
        F.lit(is_site).alias("is_site"),
        regex.alias("regex"),
        F.regexp_extract_all(token_source, F.lit(_WHOLE_TOKEN_REGEX), 0).alias(
            "tokens"
        ),
    )


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")
