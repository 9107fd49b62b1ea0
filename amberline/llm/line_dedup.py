"""Remove near-duplicate lines across a corpus using only DataFrame operations."""

import math
import random
from dataclasses import dataclass

from pyspark.sql import DataFrame

from amberline.functions.sql import (
    sum_of,
    all_of,
    any_of,
    pushdown_barrier,
    count_true,
    literal,
    alias_exprs,
)
from amberline.llm.components import union_find
from amberline.llm.expressions import DOCUMENT_KEY, WHITESPACE, let
from amberline.llm.shuffles import join_to_texts, join_skewed, settle
from amberline.session import settings
from amberline.skew.joins import with_join_hint

_FAST_HASH_MAP = "spark.sql.codegen.aggregate.map.twolevel.enabled"
_SIGN_BIT = 1 << 31
_SHINGLES_PER_ROW = 16
_PARITY_WORDS = 16
_LINES_PER_BLOCK = 512
_LINES_WITHOUT_BITMAPS = 4


@dataclass(frozen=True)
class LineSimilarity:
    """MinHash LSH settings: lines match at `percent` Jaccard similarity on shingles of `shingle_chars` characters.

    Characters are UTF-16 code units, and a line shorter than a shingle counts as one. The number of bands, each of
    `band_rows` independent MinHash values, is chosen to find a pair at the threshold with probability `recall`.
    """

    shingle_chars: int = 8
    percent: int = 80
    band_rows: int = 4
    recall: float = 0.99

    @property
    def bands(self) -> int:
        miss_prob = 1 - (self.percent / 100) ** self.band_rows
        return math.ceil(math.log(1 - self.recall, miss_prob)) if miss_prob else 1

    @property
    def minima(self) -> int:
        return self.bands * self.band_rows

    def last_start(self, chars: str) -> str:
        return f"greatest(length({chars}) - {2 * self.shingle_chars - 1}, 1)"

    def starts(self, chars: str, every: int = 1) -> str:
        return f"sequence(1, {self.last_start(chars)}, {2 * every})"

    def shingle(self, chars: str, start: str) -> str:
        return f"xxhash64(substring({chars}, {start}, {2 * self.shingle_chars}))"

    def shingles(self, line: str) -> str:
        hashes = f"transform({self.starts('chars')}, start -> {self.shingle('chars', 'start')})"
        return let("chars", _encode_fixed_width(line), hashes)


def dedup_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Remove duplicate lines from `text` and count them in `n_removed_lines`, preserving all rows and columns.

    Lines are split on "\\n" and trimmed for comparison. In each connected component of identical or similar lines,
    the first by `doc_id` and position is kept. Blank lines and null texts are unchanged, null ids sort first, and
    rows with the same id and text get the same result. An existing `n_removed_lines` column is overwritten.
    Lines and shingles are identified by 64-bit hashes.
    """
    keyed_df = docs.select(*alias_exprs(given="struct(*)", doc=DOCUMENT_KEY))
    removed = (
        find_redundant_lines(docs, similarity)
        .groupBy("doc")
        .agg(*alias_exprs(removed="collect_set(line_no)"))
    )
    remaining_lines = (
        "transform(array_except(sequence(0, size(lines) - 1), removed), n -> lines[n])"
    )
    deduped_text = let(
        "lines", "split(given.text, '\\n')", f"concat_ws('\\n', {remaining_lines})"
    )
    updated_columns = {
        "text": f"if(removed IS NULL, given.text, {deduped_text})",
        "n_removed_lines": "bigint(coalesce(array_size(removed), 0))",
    }
    columns = {
        name: f"given.{_quote_identifier(name)}" for name in docs.columns
    } | updated_columns
    return join_to_texts(keyed_df, removed, "doc", "left").selectExpr(
        *(f"{sql} AS {_quote_identifier(name)}" for name, sql in columns.items())
    )


def find_redundant_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return the document key `doc` and zero-based `line_no` of every line except the first in each component."""
    space_codes = tuple(WHITESPACE.encode())
    needs_trim = any_of(
        [
            f"ascii(line) IN {space_codes}",
            *(f"endswith(line, char({code}))" for code in space_codes),
        ]
    )
    lines = (
        docs.select(pushdown_barrier(doc=DOCUMENT_KEY, lines="split(text, '\\n')"))
        .selectExpr("doc", "posexplode(lines) AS (line_no, line)")
        .select(
            pushdown_barrier(
                "doc",
                "line_no",
                line=f"if({needs_trim}, btrim(line, {literal(WHITESPACE)}), line)",
            )
        )
        .where("line != ''")
        .select(
            "*", *alias_exprs(node="xxhash64(line)", place="xxhash64(doc, line_no)")
        )
    )
    banded = _compute_lsh_buckets(lines, similarity)
    entries = banded.select(
        "node", "copies", "example", *alias_exprs(bucket="explode(buckets)")
    )
    # Nearly all buckets are distinct, so they would immediately overflow the fast hash map.
    with settings(docs.sparkSession, {_FAST_HASH_MAP: "false"}):
        shared_buckets = settle(
            entries.groupBy("bucket").count().where("count > 1").select("bucket")
        )
    members = settle(entries.join(with_join_hint(shared_buckets), "bucket", "semi"))

    candidates = (
        members.select("node", "example")
        .union(banded.where("copies > 1").selectExpr("node", "NULL"))
        .groupBy("node")
        .agg(*alias_exprs(example="max(example)"))
    )
    locations = lines.join(with_join_hint(settle(candidates)), "node")
    locations = settle(
        locations.select(
            "node",
            "doc",
            "line_no",
            *alias_exprs(line="if(place = example, line, NULL)"),
        )
    )
    texts = locations.where("line IS NOT NULL").select("node", "line")
    clustered = _with_root(
        locations.drop("line"), _find_connected_components(members, texts, similarity)
    )
    first_lines = clustered.groupBy("root").agg(
        *alias_exprs(first="min(struct(doc, line_no))")
    )
    return (
        join_skewed(clustered, first_lines, ["root"])
        .where("struct(doc, line_no) != first")
        .select("doc", "line_no")
    )


def _compute_lsh_buckets(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return each distinct line's count (`copies`), the location of one `example`, and its LSH `buckets`.

    Each MinHash value applies its own hash function to every shingle, so bands miss a pair independently,
    even when its lines have very few shingles.
    """
    multipliers = random.Random(0).sample(
        range(1 << 30 | 1, 1 << 31, 2), similarity.minima
    )
    products = (
        ", ".join(f"hash_{n} * {multiplier}" for n in range(_SHINGLES_PER_ROW))
        for multiplier in multipliers
    )
    minhashes = {
        f"minimum_{n}": f"min(least({row})) + {_SIGN_BIT}L"
        for n, row in enumerate(products)
    }
    band_columns = (
        list(minhashes)[n :: similarity.bands] for n in range(similarity.bands)
    )
    bands = {
        f"band_{n}": f"xxhash64({n}, {', '.join(names)})"
        for n, names in enumerate(band_columns)
    }
    first_row_only = "FILTER (WHERE start = 1)"
    # Disable ANSI overflow checks because the hashes and their products must wrap around at 32 bits.
    with settings(lines.sparkSession, {"spark.sql.ansi.enabled": "false"}):
        banded = (
            _shingle_rows(lines, similarity)
            .groupBy("node")
            .agg(
                *alias_exprs(
                    copies=f"count(*) {first_row_only}",
                    example=f"min(place) {first_row_only}",
                    **minhashes,
                )
            )
            .select("node", "copies", "example", *alias_exprs(**bands))
        )
    # A line's shingle rows are contiguous, which suits the fast hash map as long as a task's lines fit in it.
    fast_map_conf = {
        _FAST_HASH_MAP: "true",
        "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "19",
    }
    with settings(lines.sparkSession, fast_map_conf):
        return settle(banded).select(
            "node",
            "copies",
            "example",
            *alias_exprs(buckets=f"array({', '.join(bands)})"),
        )


def _shingle_rows(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return 32-bit shingle hashes, several per row because updating a min aggregate costs more than hashing.

    A line's last row is padded with its last shingle, which does not affect the MinHash values. The sign bit is
    flipped so that the hashes and their odd multiples compare as unsigned integers.
    """
    shingles = (
        similarity.shingle("chars", f"least(start + {2 * n}, last_start)")
        for n in range(_SHINGLES_PER_ROW)
    )
    hashes = {
        f"hash_{n}": f"int({shingle} ^ {_SIGN_BIT}L)"
        for n, shingle in enumerate(shingles)
    }
    starts = similarity.starts("chars", every=_SHINGLES_PER_ROW)
    return (
        lines.select(
            pushdown_barrier("node", "place", chars=_encode_fixed_width("line"))
        )
        .select(
            "*",
            *alias_exprs(
                last_start=similarity.last_start("chars"), start=f"explode({starts})"
            ),
        )
        .select("node", "place", "start", *alias_exprs(**hashes))
    )


def _find_connected_components(
    members: DataFrame, texts: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Find the same components as verifying all pairs in every bucket, with far fewer comparisons.

    Each line is first compared with its pivot, the most frequent line it shares a bucket with, which merges most
    near-duplicates. Only lines still in different components are then compared with each other.
    """
    pivots = members.groupBy("bucket").agg(
        *alias_exprs(pivot="max(struct(copies, node))")
    )
    pivot_pairs = (
        join_skewed(members, pivots, ["bucket"])
        .groupBy("node")
        .agg(*alias_exprs(other="max(pivot).node"))
    )
    pivot_pairs = settle(
        _canonicalize_pairs(pivot_pairs.where("node != other"), "other")
    )
    roots = union_find(_verify_pairs(pivot_pairs, texts, similarity))
    remaining = _remaining_candidate_pairs(members, roots, texts, similarity).join(
        pivot_pairs, ["node", "other"], "anti"
    )
    return union_find(
        roots.selectExpr("node", "root AS other").union(
            _verify_pairs(remaining, texts, similarity)
        )
    )


def _remaining_candidate_pairs(
    members: DataFrame, roots: DataFrame, texts: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return pairs that share a bucket, belong to different components and pass the parity bitmap filter.

    A bucket's largest component is never self-joined, and large buckets are joined block by block.
    Bitmaps are built only for buckets where they cost less than the comparisons they could prune.
    """
    members = _with_root(members.select("bucket", "node"), roots)
    unresolved_buckets = (
        members.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            *alias_exprs(
                roots="count(*)",
                largest="max(struct(count, root)).root",
                lines="sum(count)",
            )
        )
        .where("roots > 1")
        .select(
            "bucket",
            "largest",
            "lines",
            *alias_exprs(blocks=f"ceil(lines / {_LINES_PER_BLOCK})"),
        )
    )
    members = settle(join_skewed(members, unresolved_buckets, ["bucket"]))
    large_bucket_texts = texts.join(
        members.where(f"lines > {_LINES_WITHOUT_BITMAPS}"), "node", "semi"
    )
    members = settle(
        members.join(
            _parity_bitmaps(large_bucket_texts.distinct(), similarity), "node", "left"
        )
    )
    small_component_members = members.where("root != largest").select(
        "bucket",
        *alias_exprs(
            block="explode(sequence(0, blocks - 1))",
            outsider="struct(node, root, shingles, parity)",
        ),
    )
    hamming_distance = sum_of(
        f"bit_count(parity[{n}] ^ outsider.parity[{n}])" for n in range(_PARITY_WORDS)
    )
    distance_bound = f"{100 - similarity.percent} * (shingles + outsider.shingles)"
    return (
        members.select("*", *alias_exprs(block="pmod(node, blocks)"))
        .join(small_component_members.hint("merge"), ["bucket", "block"])
        .where("root != outsider.root AND (root = largest OR node < outsider.node)")
        .where(
            f"({100 + similarity.percent} * {hamming_distance} <= {distance_bound}) IS NOT FALSE"
        )
        .transform(_canonicalize_pairs, "outsider.node")
        .distinct()
    )


def _parity_bitmaps(texts: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Build bitmaps where each shingle flips one bit, so Hamming distance is a lower bound on differing shingles."""
    word = f"shiftright(shingle, 6) & {_PARITY_WORDS - 1}"
    bit = "int(shingle & 63)"
    words = (
        f"coalesce(bit_xor(shiftleft(1L, bit)) FILTER (WHERE word = {n}), 0)"
        for n in range(_PARITY_WORDS)
    )
    return (
        texts.select(
            "node",
            *alias_exprs(
                shingle=f"explode(array_distinct({similarity.shingles('line')}))"
            ),
        )
        .select("node", *alias_exprs(word=word, bit=bit))
        .groupBy("node")
        .agg(*alias_exprs(shingles="count(*)", parity=f"array({', '.join(words)})"))
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return the pairs (`node`, `other`) whose exact Jaccard similarity meets the threshold.

    The combined array size minus the union size is an upper bound on the intersection, and rejects most non-matches.
    """
    other_texts = texts.select(*alias_exprs(other="node", other_line="line"))
    shingles = {
        "ours": similarity.shingles("line"),
        "theirs": similarity.shingles("other_line"),
    }
    overlap_exprs = (
        "size(ours) + size(theirs) - together",
        "size(array_intersect(ours, theirs))",
    )
    meets_threshold = all_of(
        f"100L * ({overlap}) >= {similarity.percent}L * together"
        for overlap in overlap_exprs
    )
    return (
        join_skewed(join_skewed(pairs, other_texts, ["other"]), texts, ["node"])
        .select(pushdown_barrier("node", "other", **shingles))
        .where(let("together", "size(array_union(ours, theirs))", meets_threshold))
        .select("node", "other")
    )


def _canonicalize_pairs(pairs: DataFrame, other: str) -> DataFrame:
    return pairs.select(
        *alias_exprs(node=f"greatest(node, {other})", other=f"least(node, {other})")
    )


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return join_skewed(df, roots, ["node"], "left").select(
        *df.columns, *alias_exprs(root="coalesce(root, node)")
    )


def _encode_fixed_width(line: str) -> str:
    """Encode as UTF-16 to slice shingles by byte offset; with a string, Spark would scan from the start."""
    return f"encode({line}, 'UTF-16BE')"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
