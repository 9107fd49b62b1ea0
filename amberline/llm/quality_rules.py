"""Heuristic quality rules, applied as a short-circuit cascade using only DataFrame operations.

A rule is a SQL predicate that rejects a document when true. It may reference `text`, the `words` array and any
of the `MEASURES` as `$name`. A predicate that evaluates to null doesn't reject the document.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from string import Template

from pyspark.sql import DataFrame

from amberline.functions.sql import pushdown_barrier, literal, alias_exprs
from amberline.llm.expressions import TEXT, WHITESPACE, let, split_words


def _count_matches(pattern: str) -> str:
    return f"bigint(regexp_count({TEXT}, {literal(pattern)}))"


def _count_repeated_ngram_words(width: int) -> str:
    """Build SQL that counts the words covered by repeated n-grams of `width` words.

    Each n-gram is packed into one integer (hash in the high bits, position in the low bits), so sorting makes
    equal n-grams adjacent. Adjacent entries with the same hash are then compared word by word.
    """
    offsets = range(width)
    ngram = ", ".join(f"words[i + {offset}]" for offset in offsets)
    keys = f"transform(sequence(0, size(words) - {width}), i -> (xxhash64({ngram}) & ~low) | i)"
    same_words = " AND ".join(
        f"words[int(key & low) + {n}] = words[int(keys[i - 1] & low) + {n}]"
        for n in offsets
    )
    positions = ", ".join(
        f"({key} & low) + {offset}"
        for key in ("key", "keys[i - 1]")
        for offset in offsets
    )
    repeats = f"if(i > 0 AND (key ^ keys[i - 1]) & ~low = 0 AND {same_words}, array({positions}), array())"
    count = f"size(array_distinct(flatten(transform(keys, (key, i) -> {repeats}))))"
    count_expr = let(
        "low",
        "shiftleft(2L, int(log2(size(words)))) - 1",
        let("keys", f"sort_array({keys})", count),
    )
    return f"bigint(if(size(words) > {width}, {count_expr}, 0))"


_LINES = (
    f"filter(split({TEXT}, '\\n'), line -> btrim(line, {literal(WHITESPACE)}) != '')"
)

MEASURES = {
    "n_words": "bigint(size(words))",
    "word_chars": "bigint(length(concat_ws('', words)))",
    "n_symbols": _count_matches("[#*$%&|<>]"),
    "n_dup_lines": let(
        "lines", _LINES, "bigint(size(lines) - size(array_distinct(lines)))"
    ),
    "n_repeat_words": _count_repeated_ngram_words(3),
    "n_lines": f"bigint(size({_LINES}))",
    "n_capitals": _count_matches(r"\p{Lu}"),
    "n_digits": _count_matches("[0-9]"),
}

RULES = {
    "too_short": "$n_words < 50",
    "repeated_phrases": "100 * $n_repeat_words > 50 * $n_words",
    "repeated_lines": "2 * $n_dup_lines > $n_lines",
    "symbols": "10 * $n_symbols > $n_words",
    "word_length": "try_divide($word_chars, $n_words) NOT BETWEEN 3 AND 10",
    "shouting": "2 * $n_capitals > $word_chars",
    "digits": "2 * $n_digits > $word_chars",
}

_NANO_TIME_EXPR = "bigint(reflect('java.lang.System', 'nanoTime'))"


@dataclass(frozen=True)
class RuleEstimate:
    name: str
    rejected_share: float
    nanoseconds: float

    @property
    def rejection_per_cost(self) -> float:
        return self.rejected_share / max(self.nanoseconds, 1.0)


def estimate_rules(
    docs: DataFrame, rules: Mapping[str, str] = RULES, sample_rows: int = 1000
) -> list[RuleEstimate]:
    """Estimate each rule's run time and rejection rate independently on about `sample_rows` documents.

    Rejection counts are smoothed by adding 0.5, so rules that reject nothing are still ranked by cost.
    """
    names = list(rules)
    branches = " ".join(
        f"WHEN {n} THEN {rule_to_sql(rules[name])}" for n, name in enumerate(names)
    )
    timed_expr = f"array({_NANO_TIME_EXPR}, bigint(CASE rule {branches} END IS TRUE), {_NANO_TIME_EXPR})"
    estimates = (
        docs.select("text")
        .sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=0)
        .select(pushdown_barrier("text", words=split_words(TEXT)))
        .select("*", *alias_exprs(rule=f"explode(sequence(0, {len(names) - 1}))"))
        .select("rule", *alias_exprs(trial=timed_expr))
        .groupBy("rule")
        .agg(
            *alias_exprs(
                share="(sum(trial[1]) + 0.5D) / (count(*) + 1)",
                cost="avg(trial[2] - trial[0])",
            )
        )
    )
    stats_by_rule = {
        names[index]: (rejection_rate, cost)
        for index, rejection_rate, cost in estimates.collect()
    }
    return [RuleEstimate(name, *stats_by_rule.get(name, (0.0, 0.0))) for name in names]


def order_rules(
    docs: DataFrame, rules: Mapping[str, str] = RULES, sample_rows: int = 1000
) -> dict[str, str]:
    """Sort rules by rejections per unit of time, descending. Ties and empty inputs keep the original order.

    The order only affects how early a document is rejected, not whether it is rejected.
    """
    ranked = sorted(
        estimate_rules(docs, rules, sample_rows),
        key=lambda estimate: -estimate.rejection_per_cost,
    )
    return {estimate.name: rules[estimate.name] for estimate in ranked}


def filter_by_rules(docs: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return the rows that pass every rule, with all columns. Evaluation short-circuits on the first rejection."""
    return docs.where(
        let("words", split_words(TEXT), f"{_first_rejection(rules)} IS NULL")
    )


def evaluate_rules(
    docs: DataFrame, rules: Mapping[str, str], measures: Sequence[str] = ()
) -> DataFrame:
    """Return `doc_id`, the requested `measures` and `rejected_by` (the first rejecting rule, or null) for each row.

    A null text has no words, so all its measures are 0.
    """
    return (
        docs.select(pushdown_barrier("doc_id", "text", words=split_words(TEXT)))
        .select(
            pushdown_barrier(
                "doc_id", "text", "words", **{name: MEASURES[name] for name in measures}
            )
        )
        .select(
            "doc_id",
            *measures,
            *alias_exprs(rejected_by=_first_rejection(rules, measures)),
        )
    )


def rule_to_sql(rule: str, columns: Sequence[str] = ()) -> str:
    """Render a rule as SQL, inlining any measures that aren't already available in `columns`."""
    return f"({Template(rule).safe_substitute(MEASURES | {name: name for name in columns})})"


def _first_rejection(rules: Mapping[str, str], columns: Sequence[str] = ()) -> str:
    branches = (
        f"WHEN {rule_to_sql(rule, columns)} THEN {literal(name)}"
        for name, rule in rules.items()
    )
    return f"CASE {' '.join(branches)} END"
