"""Allow or block URLs using any number of pattern rules.

A pattern has the form ``host/path``. The host part matches that host and all its subdomains, and the path part
matches by prefix; a pattern without a ``/`` matches any path. ``*`` matches any sequence of characters
within its part, and ``^`` matches a token boundary, where a token is a run of ASCII letters and digits. For example,
``example.org/fr/`` matches a section of a site, and ``*^casino^*`` matches every host containing that token.

Each rule is indexed by whichever of its literal tokens occurs in the fewest URLs. URLs are joined to
candidate rules on their tokens, and only the candidates' regular expressions are evaluated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    substring_index,
    transform,
    translate,
    when,
)

from patronage.functions.sql import named
from patronage.operators.rules import DataCheckError
from patronage.operators.skew import broadcast_if_small
from patronage.plans.execution import materialize

_ALPHABET = "abcdefghijklmnopqrstuvwxyz"
_TOKEN_PATTERN = "[A-Za-z0-9]+"
_TOKEN_BOUNDARY_PATTERN = "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"
# A pattern token is guaranteed to be a token of any matching URL unless a wildcard could extend it.
_REQUIRED_TOKEN_PATTERN = f"(?<![A-Za-z0-9*]){_TOKEN_PATTERN}(?![A-Za-z0-9*])"
# Added to every URL, and used as the index key for rules without a literal token.
_CATCH_ALL_TOKEN = ""


def _lower_ascii(text: Column) -> Column:
    return translate(text, _ALPHABET.upper(), _ALPHABET)


def parse_host_and_path(url: str) -> list[Column]:
    """Extract the ``host`` (A-Z lowercased) and ``path`` after the first ``://``; both are empty if it is missing."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return [_lower_ascii(host).alias("host"), path.alias("path")]


def _extract_tokens(host: Column, path: Column, token_pattern: str) -> Column:
    """Return the distinct host and path tokens, with path tokens prefixed by a slash."""
    host_tokens, path_tokens = (
        regexp_extract_all(part, lit(token_pattern), 0) for part in (host, path)
    )
    return array_distinct(
        concat(
            host_tokens, transform(path_tokens, lambda token: concat(lit("/"), token))
        )
    )


def _pattern_to_regex(part: Column, wildcard: str) -> Column:
    escaped = regexp_replace(
        regexp_replace(part, r"\*+", "*"), r"[\p{Punct}&&[^*^]]", r"\\$0"
    )
    return replace(
        replace(escaped, lit("^"), lit(_TOKEN_BOUNDARY_PATTERN)),
        lit("*"),
        lit(wildcard),
    )


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Compile each rule into a ``regex`` over host and path, and the ``tokens`` any matching URL must contain."""
    host = _lower_ascii(substring_index("pattern", "/", 1))
    path = regexp_extract("pattern", "(?s)/.*", 0)
    regex = concat(
        lit(r"(?s)\A(?:[^/]*\.)?"),
        _pattern_to_regex(host, "[^/]*"),
        lit(r"(?=/|\z)"),
        _pattern_to_regex(path, ".*"),
    )
    tokens = _extract_tokens(host, concat(path, lit("*")), _REQUIRED_TOKEN_PATTERN)
    priority = "coalesce(priority, 0)" if "priority" in rules.columns else "0"
    return rules.filter("pattern != ''").select(
        "pattern",
        "action",
        expr(f"{priority} AS priority"),
        regex.alias("regex"),
        when(size(tokens) > 0, tokens)
        .otherwise(array(lit(_CATCH_ALL_TOKEN)))
        .alias("tokens"),
    )


def _explode_tokens(urls: DataFrame) -> DataFrame:
    tokens = array_append(
        _extract_tokens(col("host"), col("path"), _TOKEN_PATTERN), _CATCH_ALL_TOKEN
    )
    return urls.select("host", "path", explode(tokens).alias("token"))


def index_rules(rules: DataFrame, urls: DataFrame) -> DataFrame:
    """Index each rule by its least frequent ``token`` in ``urls``, which has ``host`` and ``path`` columns."""
    rule_tokens = materialize(
        _compile_rules(rules)
        .select("*", explode("tokens").alias("token"))
        .drop("tokens")
    )
    if not rule_tokens.filter("(action IN ('allow', 'block')) IS NOT TRUE").isEmpty():
        raise DataCheckError("the action of a rule must be 'allow' or 'block'")
    url_tokens = _explode_tokens(urls).join(
        broadcast_if_small(rule_tokens.select("token")), "token", "left_semi"
    )
    token_counts = rule_tokens.join(
        url_tokens.groupBy("token").count(), "token", "left"
    )
    rarest_token = named(
        token="min(named_struct('count', coalesce(count, 0), 'token', token)).token"
    )
    return materialize(
        token_counts.groupBy("pattern", "action", "priority", "regex").agg(
            *rarest_token
        )
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default_action: str = "allow"
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, winning ``rule`` and its ``priority``, and ``verdict``.

    ``rules`` has a ``pattern``, an ``action`` (``allow`` or ``block``; anything else is an error) and an
    optional ``priority``. Among matching rules, the highest priority wins, then the longest pattern, then
    ``block``, then the pattern that sorts last. If no rule matches, the verdict is ``default_action``.

    A null or malformed ``url`` has an empty host and path. Rules without a pattern never match. Rows with null
    or duplicate ids are evaluated normally, extra columns are ignored, and empty input gives empty output.
    """
    parsed = pages.select("page_id", *parse_host_and_path("url"))
    urls = materialize(parsed.select("host", "path").distinct())
    candidates = _explode_tokens(urls).join(
        broadcast_if_small(index_rules(rules, urls)), "token"
    )
    matches = candidates.filter("rlike(concat(host, path), regex)")
    best_rule = named(
        best="max(struct(priority, length(pattern) AS size, action, pattern))"
    )
    # Materialize first so that Spark can split skewed keys in the join.
    best_matches = materialize(matches.groupBy("host", "path").agg(*best_rule))
    return parsed.join(best_matches, ["host", "path"], "left").select(
        "page_id",
        "host",
        "path",
        *named(rule="best.pattern", priority="best.priority"),
        coalesce("best.action", lit(default_action)).alias("verdict"),
    )
