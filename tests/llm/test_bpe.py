import hashlib
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from amberline.llm.arrays import Ragged
from amberline.llm.bpe import BytePairCodec, decode, encode
from amberline.llm.jobs import TOKENIZER_FILE, token_digests
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    folder,
    generate_text,
    sample_texts,
    make_duplicate_and_null_id_df,
)

TEXT_FRAGMENTS = [
    *" '\n\t\xa0\x1cstmdrevla1².!é漢🙂",
    "  ",
    "'ll",
    "'re",
    "'S",
    "aaaa",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=14
).map("".join)


@pytest.fixture(scope="module")
def vocabulary() -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE


@pytest.fixture(scope="module")
def codec(vocabulary):
    return BytePairCodec.from_file(vocabulary)


@pytest.fixture(scope="module")
def library(vocabulary):
    return Tokenizer.from_file(str(vocabulary))


@settings(max_examples=500, deadline=None)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=5))
def test_encode_matches_reference_tokenizer(codec, library, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_lists().to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert codec.decode(ids) == texts


@given(st.lists(st.integers(0, 300) | st.integers(50_200, 50_300), max_size=12))
def test_decode_matches_reference_tokenizer_for_arbitrary_ids(codec, library, ids):
    rows = Ragged.of_lengths(np.array(ids, np.uint32), [len(ids)])
    assert codec.decode(rows) == [library.decode(ids, skip_special_tokens=False)]


def test_token_digests_for_sample_and_edge_case_texts(
    spark, small_dir, library, tmp_path
):
    unicode_text = "".join(
        f"a{chr(code_point)}'s" for code_point in range(0xE000, 0x34000, 7)
    )
    texts = [
        *sample_texts(small_dir),
        *EDGE_CASE_TEXTS,
        "a" * 100_001,
        generate_text(1, 3000).replace(" ", ""),
        unicode_text,
    ]
    for row, text in zip(
        collect_sorted_by_id(token_digests(spark, folder(tmp_path, texts))),
        texts,
        strict=True,
    ):
        ids = library.encode(text or "", add_special_tokens=False).ids
        payloads = (np.array(ids, "<u4").tobytes(), (text or "").encode())
        assert row[1:] == (
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, codec):
    docs = make_duplicate_and_null_id_df(spark)
    assert sorted(map(str, decode(encode(docs, codec), codec).collect())) == sorted(
        map(str, docs.select("doc_id", "text").collect())
    )
    assert encode(docs.limit(0), codec).collect() == []


def test_rejects_non_byte_level_tokenizer(vocabulary):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec.from_file(vocabulary.with_name("word_bpe_49k.json"))
