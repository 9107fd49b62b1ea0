import hashlib
import random
import re
from string import ascii_letters, digits

from amberline.llm.jobs import secret_spans
from amberline.llm.secret_scan import find_secrets, scan_documents, train_markov_models
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    folder,
    make_documents_df,
    sample_texts,
    make_duplicate_and_null_id_df,
)

SECRET_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]

# All credentials in this file are synthetic test data.
SYNTHETIC_SECRET_TEXTS = [
    "🙂é API_KEY' : 'abc.def' and PassWd=12345",
    "token=token: abcdefgh toKen=abcdefgh",
    "secret=" + "0123456789abcdef" * 2,
    "AKIA" + "A" * 15 + " AKIAAKIA" + "7" * 30,
    "f" * 23 + " " + "f" * 24 + "\n" + "f" * 24,
    ("ab" * 12 + " ") * 5000,
]


def brute_force(text):
    spans = sorted(
        (match.start(), priority, match.end(), kind)
        for priority, (kind, pattern, group, min_length) in enumerate(SECRET_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [f"{kind}:{start}:{end}" for start, _, end, kind in spans]


def random_string(seed):
    return "".join(random.Random(seed).choices(ascii_letters + digits, k=32))


def test_regex_spans_match_reference_and_random_strings_are_detected(
    spark, small_dir, tmp_path
):
    texts = [
        *sample_texts(small_dir),
        *EDGE_CASE_TEXTS,
        *SYNTHETIC_SECRET_TEXTS,
        f"é {random_string(0)} 4111111111111111",
    ]
    rows = collect_sorted_by_id(secret_spans(spark, folder(tmp_path, texts)))
    extra_spans = []
    for row, expected in zip(rows, map(brute_force, texts), strict=True):
        assert list(row[1:4]) == [
            sum(span.startswith(kind) for span in expected) for kind, *_ in SECRET_RULES
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        spans = row.spans.split(",") if row.spans else []
        assert [span for span in spans if not span.startswith("random")] == expected
        extra_spans += [span for span in spans if not expected]
    assert extra_spans == ["random:2:34"]


def test_markov_models_distinguish_held_out_random_strings_from_identifiers(spark):
    vocabulary = "get set user account name file reader build config value request handler index total".split()

    def make_identifier(seed):
        first, *rest = random.Random(seed).sample(vocabulary, 5)
        return (
            "_".join([first, *rest])
            if seed % 2
            else first + "".join(map(str.title, rest))
        )

    samples = [
        (factory(n), factory is random_string)
        for n in range(400)
        for factory in (random_string, make_identifier)
    ]
    edge_cases = [(None, True), ("", False), ("ü🙂", True), ("word", None)]
    log_odds = train_markov_models(
        spark.createDataFrame(
            samples[:600] + edge_cases, "value string, is_random boolean"
        )
    )
    rows = collect_sorted_by_id(
        find_secrets(
            scan_documents(
                make_documents_df(spark, [value for value, _ in samples[600:]])
            ),
            log_odds,
        )
    )
    assert [bool(row.spans) for row in rows] == [
        is_random for _, is_random in samples[600:]
    ]


def test_handles_duplicate_rows_null_ids_and_empty_table(spark, tmp_path):
    assert [
        row.matches
        for row in scan_documents(make_duplicate_and_null_id_df(spark)).collect()
    ] == [[]] * 4
    assert secret_spans(spark, folder(tmp_path, [])).collect() == []
