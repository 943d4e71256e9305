import io
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from siteops.llm.pieces import read_tokenizer
from siteops.llm.seekable import CorruptFileError, SeekableReader, SeekableWriter
from siteops.llm.token_counts import TokenCounter, count_merges, count_tokens
from siteops.llm.token_store import TokenEncoder, TokenStore
from tests.llm.corpus import EDGE_CASE_ROWS, collect_multiset, documents, generate_text

ROWS = [
    (doc_id, generate_text(doc_id, doc_id % 40) + ".\n\n It's ")
    for doc_id in range(120)
] + EDGE_CASE_ROWS
WHITESPACE_CHARS = " \t\n\v\f\r\x1c\x85\xa0 ᠎    　﻿"
TEXT_FRAGMENTS = [
    *WHITESPACE_CHARS,
    *"aZ7.,!'’éàß😀日\x00",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|end",
]
TEXTS = st.lists(
    st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
    min_size=1,
)


@pytest.fixture(scope="module")
def counter(definition):
    return TokenCounter(definition)


@pytest.fixture(scope="module")
def encoder(definition):
    return TokenEncoder(definition, end_id=0)


@settings(max_examples=400, deadline=None)
@given(texts=TEXTS)
def test_piecewise_tokenization_matches_full_text_tokenization(
    counter, encoder, library_ids, texts
):
    expected, texts = list(map(library_ids, texts)), pa.array(texts, pa.string())
    assert counter.count(texts).to_pylist() == list(map(len, expected))
    assert [
        np.frombuffer(ids, "<u2").tolist()[:-1] for ids in encoder.encode(texts)
    ] == expected


def test_bpe_merges_lowest_rank_first_then_leftmost():
    assert count_merges("abcd", {("b", "c"): 0, ("a", "b"): 1, ("c", "d"): 2}) == 1
    assert count_merges("aaab", {("a", "a"): 0, ("a", "b"): 1, ("aa", "ab"): 2}) == 3
    assert count_merges("", {}) == 0


def test_token_counts_match_tokenizers_library(spark, definition, library_ids):
    expected = Counter(
        (i, len((text or "").encode()), len(library_ids(text))) for i, text in ROWS
    )
    assert (
        collect_multiset(count_tokens(documents(spark, ROWS), definition)) == expected
    )
    assert count_tokens(documents(spark, []), definition).collect() == []


def test_non_byte_level_tokenizer_supports_encoding_but_not_counting(spark):
    word_bpe_json = read_tokenizer("word_bpe_49k.json")
    text = "Some  Words, here."
    [ids] = TokenEncoder(word_bpe_json, end_id=70_000).encode(pa.array([text]))
    expected = (
        Tokenizer.from_str(word_bpe_json).encode(text, add_special_tokens=False).ids
    )
    assert np.frombuffer(ids, "<u4").tolist() == [*expected, 70_000]
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), word_bpe_json)


@pytest.fixture
def token_store(spark, tmp_path, definition):
    store = TokenStore(spark, str(tmp_path / "token store"))
    store.write(documents(spark, ROWS), definition, end_id=0, file_tokens=1000)
    return store


def test_token_files_contain_all_rows_in_order(tmp_path, token_store, library_ids):
    rows = token_store.read().orderBy("start").collect()
    ids = [tuple(np.frombuffer(row.ids, "<u4").tolist()) for row in rows]
    doc_ids = [row.doc_id for row in rows]
    assert Counter(zip(doc_ids, ids)) == Counter(
        (i, (*library_ids(t), 0)) for i, t in ROWS
    )
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    assert [row.n_tokens for row in rows] == list(map(len, ids))
    assert [row.start for row in rows] == list(
        accumulate(map(len, ids[:-1]), initial=0)
    )

    files = sorted((tmp_path / "token store").glob("*.zst"))
    compressed = b"".join(file.read_bytes() for file in files)
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert len(files) > 3
    assert np.array_equal(np.frombuffer(decompressed, "<u2"), np.concatenate(ids))


def test_corrupt_frame_fails_only_reads_that_access_it(spark, tmp_path, token_store):
    requested_ids = spark.createDataFrame([(1,), (2,), (77,), (123456,)], "doc_id long")
    expected = collect_multiset(token_store.read().join(requested_ids, "doc_id"))
    # Simulate corruption in the frame for document 0, which is first in the second file.
    file = sorted((tmp_path / "token store").glob("*.zst"))[1]
    file.write_bytes(file.read_bytes()[:10] + b"??" + file.read_bytes()[12:])
    assert (
        collect_multiset(token_store.read(requested_ids)) == expected
        and len(expected) == 3
    )
    with pytest.raises(Exception, match="frame 0 fails its checksum"):
        token_store.read().collect()


def test_seek_table_matches_zstd_seekable_format():
    stream = io.BytesIO()
    writer = SeekableWriter(stream)
    writer.add(b"")
    writer.finish()
    expected_hex = "5e2a4d18 15000000 09000000 00000000 99e9d851 01000000 80 b1ea928f"
    assert stream.getvalue()[9:] == bytes.fromhex(expected_hex)
    for truncated in (stream.getvalue()[:-1], stream.getvalue()[1:], b""):
        with pytest.raises(CorruptFileError):
            SeekableReader(io.BytesIO(truncated))


def test_empty_store_returns_no_rows_and_rejects_overwrite(spark, tmp_path, definition):
    store = TokenStore(spark, str(tmp_path / "tokens"))
    store.write(documents(spark, []), definition, end_id=0)
    assert store.read().collect() == []
    with pytest.raises(FileExistsError):
        store.write(documents(spark, ROWS), definition, end_id=0)
