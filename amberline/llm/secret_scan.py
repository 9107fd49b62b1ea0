"""Credential detection by regex matching and randomness scoring, using only DataFrame operations."""

import math
from dataclasses import dataclass
from string import ascii_letters, digits

from pyspark.sql import DataFrame

from amberline.functions.sql import any_of, literal, alias_exprs
from amberline.llm.expressions import TEXT, let, prefix_sums


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose leftmost non-overlapping matches are reported if `group` has at least `min_length` characters.

    `needs` is a prefilter: texts that contain none of these substrings can't match and are skipped.
    """

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1
    needs: tuple[str, ...] = ("",)


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
        needs=(":", "="),
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}", needs=("AKIA",)),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)
CANDIDATE_PATTERN = SecretPattern("random", "[A-Za-z0-9+/_=-]{16,}")

# State 0 of the Markov models is the start of a string, or any character outside this alphabet.
ALPHABET = ascii_letters + digits + "+/_=-"
_NUM_STATES = len(ALPHABET) + 1

# Matches lowercase, uppercase or camel-case words, separators and a short numeric suffix.
_IDENTIFIER_PART_PATTERN = "[A-Z]?[a-z]{2,}|[A-Z]{2,}(?![a-z])|[/_-]|[0-9]{1,4}$"


def scan_documents(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, the pattern `matches` and the `candidates` for Markov scoring for each row.

    Both are arrays of (start, rank, end, kind, value), empty for a null text. Positions are zero-based code
    point offsets, ends are exclusive, and `rank` is the pattern's index in `SECRET_PATTERNS`.
    """
    matches = ", ".join(
        _match_spans(pattern, rank) for rank, pattern in enumerate(SECRET_PATTERNS)
    )
    return docs.select("doc_id", *alias_exprs(text=TEXT)).select(
        "doc_id",
        *alias_exprs(
            matches=f"sort_array(concat({matches}))",
            candidates=_match_spans(CANDIDATE_PATTERN, len(SECRET_PATTERNS)),
        ),
    )


def build_weak_labels(scanned: DataFrame) -> DataFrame:
    """Derive training samples (`value`, `is_random`) from the scan results of an unlabelled corpus.

    Pattern matches are labelled as random strings, and candidates made of whole words as identifiers.
    """
    positives = scanned.selectExpr(
        "explode(matches.value) AS value", "true AS is_random"
    )
    candidates = scanned.selectExpr(
        "explode(candidates.value) AS value", "false AS is_random"
    )
    return positives.union(
        candidates.where(
            f"regexp_replace(value, {literal(_IDENTIFIER_PART_PATTERN)}, '') = ''"
        )
    ).distinct()


def train_markov_models(samples: DataFrame) -> list[float]:
    """Return the log2 likelihood ratio (random string vs. identifier) of each character transition.

    Both first-order models are fitted on all `samples` (`value`, `is_random`), ignoring nulls. The random model
    is mixed 50/50 with a uniform distribution to cover alphabets missing from the samples. The identifier model
    backs off to character unigrams. With no samples, all log ratios are 0.
    """
    transitions = samples.where("is_random IS NOT NULL AND value != ''").select(
        "is_random", *alias_exprs(pair=f"explode({_transitions('value')})")
    )
    counts = {
        label: [[0] * _NUM_STATES for _ in range(_NUM_STATES)]
        for label in (True, False)
    }
    for is_random, pair, count in (
        transitions.groupBy("is_random", "pair").count().collect()
    ):
        counts[is_random][pair // _NUM_STATES][pair % _NUM_STATES] = count
    uniform = [1 / _NUM_STATES] * _NUM_STATES
    unigram = _smooth_counts([sum(column) for column in zip(*counts[False])], uniform)
    return [
        math.log2((p_random + 1 / _NUM_STATES) / 2 / p_identifier)
        for random_row, identifier_row in zip(counts[True], counts[False])
        for p_random, p_identifier in zip(
            _smooth_counts(random_row, uniform), _smooth_counts(identifier_row, unigram)
        )
    ]


def find_secrets(
    scanned: DataFrame, log_odds: list[float], min_bits: float = 20.0
) -> DataFrame:
    """Return `doc_id`, `matches` and `spans` (the matches plus candidates scored as random) for each scanned row.

    A candidate is included if its log-likelihood ratio is at least `min_bits`, it contains a letter, and no
    secret pattern matches within it. Spans are sorted by start, then by pattern rank.
    """
    lookup_table = f"CAST(split('{','.join(f'{odds:.4f}' for odds in log_odds)}', ',') AS array<double>)"
    score = f"aggregate({_transitions('span.value')}, 0D, (bits, pair) -> bits + {lookup_table}[pair])"
    matches_pattern = any_of(
        f"span.value RLIKE {literal(pattern.regex)}" for pattern in SECRET_PATTERNS
    )
    is_secret = f"{score} >= {literal(min_bits)} AND span.value RLIKE '[A-Za-z]' AND NOT {matches_pattern}"
    spans = f"sort_array(concat(matches, filter(candidates, span -> {is_secret})))"
    return scanned.select("doc_id", "matches", *alias_exprs(spans=spans))


def _match_spans(pattern: SecretPattern, rank: int) -> str:
    """Build SQL for a pattern's match spans in `text`, with offsets from prefix sums of match and gap lengths."""
    regex = literal(pattern.regex)
    value = f"regexp_extract(hit, {regex}, {pattern.group})" if pattern.group else "hit"
    lengths = f"zip_with(split(text, {regex}), hits, (gap, hit) -> length(gap) + coalesce(length(hit), 0))"
    span = (
        f"struct(ends[i] - length(hit) AS start, {rank} AS rank, ends[i] AS end,"
        f" {literal(pattern.kind)} AS kind, {value} AS value)"
    )
    hit_spans = let(
        "ends", prefix_sums(lengths), f"transform(hits, (hit, i) -> {span})"
    )
    may_match = any_of(
        f"contains(text, {literal(substring)})" for substring in pattern.needs
    )
    hits = f"if({may_match}, regexp_extract_all(text, {regex}, 0), array())"
    spans = let("hits", hits, f"if(size(hits) > 0, {hit_spans}, array())")
    return f"filter({spans}, span -> length(span.value) >= {pattern.min_length})"


def _transitions(value: str) -> str:
    """Build SQL that encodes a non-empty string as an array of Markov transition indices."""
    state_lookup = (
        f"array({', '.join(str(ALPHABET.find(chr(code)) + 1) for code in range(128))})"
    )
    states = f"transform(split({value}, ''), letter -> coalesce(get({state_lookup}, ascii(letter)), 0))"
    return let(
        "states",
        states,
        f"transform(states, (state, i) -> if(i > 0, states[i - 1], 0) * {_NUM_STATES} + state)",
    )


def _smooth_counts(counts: list[int], prior: list[float]) -> list[float]:
    total = sum(counts) + _NUM_STATES
    return [
        (count + _NUM_STATES * prior_prob) / total
        for count, prior_prob in zip(counts, prior)
    ]
