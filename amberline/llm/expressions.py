"""Spark SQL expressions over a document's `text`."""

from amberline.functions.sql import literal

WHITESPACE = " \t\n\x0b\x0c\r"

TEXT = "coalesce(text, '')"

# Composite key that distinguishes rows with null or duplicate ids. It sorts by id and, as a struct, is never null.
DOCUMENT_KEY = "struct(doc_id, xxhash64(text) AS text_hash)"


def let(name: str, value: str, body: str) -> str:
    """Bind `value` to `name` in `body` so it is evaluated only once, even when referenced inside a lambda."""
    return f"transform(array({value}), {name} -> {body})[0]"


def split_words(text: str) -> str:
    """Return SQL that splits `text` on ASCII whitespace and drops empty tokens."""
    return f"array_remove(split(regexp_replace({text}, {literal(r'[\x09-\x0D]')}, ' '), ' '), '')"


def prefix_sums(array_expr: str) -> str:
    """Return SQL for the prefix sums of a non-empty array, using log n passes that each double the stride."""
    step = "transform(sums, (own, i) -> own + if(i >= shiftleft(1, pass), sums[i - shiftleft(1, pass)], 0))"
    passes = "sequence(0, int(log2(size(terms))))"
    return let(
        "terms", array_expr, f"aggregate({passes}, terms, (sums, pass) -> {step})"
    )
