"""URL filtering with allow and block rules on host suffixes and path prefixes."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from amberline.functions.sql import pushdown_barrier, literal, alias_exprs
from amberline.skew.joins import join_null_safe, skew_aware_join

_URL_PATTERN = literal("://([^/?#]*)([^?#]*)")
_PAGE_COLUMNS = ("page_id", "host", "path")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Return `page_id`, `host`, `path`, the best matching `rule` and its `verdict` for each page (`page_id`, `url`).

    A rule (`host`, `path`, `verdict`) matches its host and all subdomains if its path is a prefix of the page's
    path. The longest rule takes precedence, then the longer host, then "block" over "allow". If none matches, the
    rule is null and the verdict is `default`. A null URL or one without "://" has an empty host and path. Rules
    with a null host or verdict are ignored, and a null path matches all paths. Every input row gets a result.

    Each URL is exploded into the host suffix and path prefix combinations that could match a rule. These are
    equi-joined to the rules on the first `prefix_bytes` of their SHA-256, then verified against the full digest.
    """
    rules = rules.where("host IS NOT NULL AND verdict IS NOT NULL").select(
        "verdict",
        *alias_exprs(rule_host=_ascii_lower("host"), rule_path="coalesce(path, '')"),
    )
    parsed = pages.select(
        "page_id",
        *alias_exprs(
            host=_ascii_lower(f"coalesce(regexp_extract(url, {_URL_PATTERN}, 1), '')"),
            path=f"coalesce(regexp_extract(url, {_URL_PATTERN}, 2), '')",
        ),
    )
    hashed_rules = rules.select(
        "*", *alias_exprs(rule_digest=_digest("rule_host", "rule_path"))
    )
    matches = skew_aware_join(
        _build_lookup_keys(parsed, rules).select(
            "*", *alias_exprs(prefix=f"substring(digest, 1, {prefix_bytes})")
        ),
        hashed_rules.select(
            "*", *alias_exprs(prefix=f"substring(rule_digest, 1, {prefix_bytes})")
        ),
        ["prefix"],
        spread_by=["page_id"],
    ).where("digest = rule_digest")
    precedence = "length(rule_host || rule_path), length(rule_host), verdict, rule_host || rule_path AS rule"
    best_matches = matches.groupBy(*_PAGE_COLUMNS).agg(
        *alias_exprs(best=f"max(struct({precedence}))")
    )
    return join_null_safe(parsed, best_matches, _PAGE_COLUMNS, "left").select(
        *_PAGE_COLUMNS,
        *alias_exprs(
            rule="best.rule", verdict=f"coalesce(best.verdict, {literal(default)})"
        ),
    )


def _build_lookup_keys(parsed: DataFrame, rules: DataFrame) -> DataFrame:
    """Hash each (host suffix, path prefix) pair, limited to the host depths and path lengths used by the rules."""
    host_depths, path_lengths = (
        f"array({', '.join(map(str, sorted(sizes or [0])))})"
        for sizes in rules.selectExpr(
            "collect_set(size(split(rule_host, '[.]')))",
            "collect_set(length(rule_path))",
        ).first()
    )
    suffixes = (
        f"array_distinct(transform({host_depths}, n -> substring_index(host, '.', -n)))"
    )
    prefixes = (
        f"transform(filter({path_lengths}, n -> n <= length(path)), n -> left(path, n))"
    )
    return (
        parsed.select("*", *alias_exprs(host_suffix=f"explode({suffixes})"))
        .select("*", *alias_exprs(path_prefix=f"explode({prefixes})"))
        .select(
            pushdown_barrier(
                *_PAGE_COLUMNS, digest=_digest("host_suffix", "path_prefix")
            )
        )
    )


def _digest(host: str, path: str) -> str:
    return f"unhex(sha2(concat({host}, '?', {path}), 256))"


def _ascii_lower(text: str) -> str:
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"
