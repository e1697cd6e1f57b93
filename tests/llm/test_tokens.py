"""Test token IDs against the reference tokenizer, and lossless round trips through packing and the compressed store."""

import json
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortlens.llm import packing
from cohortlens.llm.grammar import Grammar, compress
from cohortlens.llm.token_store import open_token_store, write_token_store
from cohortlens.llm.tokens import Encoder, resolve_tokenizer_path
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    reference_token_ids,
    prose,
    unpack_token_ids,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
TEXT_FRAGMENTS = [
    *"aZ9 \n\t\r.,'!é×Σİ漢🙂\x00\x1c\x7f\x85\u00a0\u0301\u1680\u2003\u2028\u3000"
]
TEXT_FRAGMENTS += [
    "'s",
    "  ",
    " the",
    "<|endoftext|>",
    "~",
    "~ ",
    *'"#$);?÷ß',
    "x" * 22,
]
REPEATED_PATTERNS = st.tuples(
    st.lists(st.integers(0, 4), max_size=5), st.integers(1, 400)
)


@cache
def forgetful_encoder(name):
    return Encoder(Path(resolve_tokenizer_path(name)).read_text(), remembered_words=64)


@pytest.mark.parametrize("name", [BYTES, WORDS])
@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(name, texts):
    ids, lengths = forgetful_encoder(name).encode(
        pa.array(["skipped", *texts], pa.string())[1:], end_id=7
    )
    expected = [reference_token_ids(name, text) + [7] for text in texts]
    assert (ids.tolist(), lengths.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )
    assert forgetful_encoder(name).cuts_at_words


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding():
    tokenizer_config = json.loads(Path(resolve_tokenizer_path(BYTES)).read_text())
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    ids, _ = Encoder(json.dumps(tokenizer_config)).encode(
        pa.array(["Hello, you.\nBye"]), end_id=0
    )
    assert ids.tolist() == reference_token_ids(BYTES, " Hello, you.\nBye") + [0]


def test_multiword_added_token_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTES))
    text = "From New York ~ with love."
    tokenizer.add_tokens(["New York"])
    ids, _ = Encoder(tokenizer.to_str()).encode(pa.array([text]), end_id=0)
    assert ids.tolist() == tokenizer.encode(text).ids + [0]


def test_splits_lengths_into_powers_of_two():
    doc_indices, lengths = packing.split_power_of_two(
        np.array([2600, 1, 1024, 7]), 1024
    )
    assert lengths.tolist() == [1024, 1024, 512, 32, 8, 1, 1024, 4, 2, 1]
    assert doc_indices.tolist() == [0, 0, 0, 0, 0, 1, 2, 3, 3, 3]


def test_written_buckets_contain_every_token_exactly_once(spark, scattered, tmp_path):
    rows = make_edge_case_rows()
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = reference_token_ids(BYTES, text) + [0]
        start = 0
        while start < len(ids):
            length = min(1024, 2 ** ((len(ids) - start).bit_length() - 1))
            expected[doc_id, start, len(ids), tuple(ids[start : start + length])] += 1
            start += length

    chunks_df = packing.decompose_documents(
        with_conflicting_columns(documents(spark, rows)),
        resolve_tokenizer_path(BYTES),
        end_id=0,
    )
    buckets_df, layout_df = packing.write_buckets(chunks_df, str(tmp_path))
    bucket_rows = buckets_df.collect()
    layout_rows = layout_df.orderBy("sequence_id").collect()
    assert (
        Counter(
            (row.doc_id, row.start, row.doc_tokens, tuple(unpack_token_ids(row.ids)))
            for row in bucket_rows
        )
        == expected
    )
    checksums = Counter(
        (row.doc_id, row.start, len(row.ids) // 4, zlib.crc32(row.ids))
        for row in bucket_rows
    )
    assert (
        Counter(
            (row.doc_id, row.start, row.length, row.ids_crc32) for row in layout_rows
        )
        == checksums
    )
    assert [(row.sequence_id, row.offset) for row in layout_rows] == [
        (seq_id, 0) for seq_id in range(len(bucket_rows))
    ]
    assert [row.length for row in layout_rows] == sorted(
        (row.length for row in bucket_rows), reverse=True
    )
    assert {path.name for path in tmp_path.glob("*/buckets/length=*")} == {
        f"length={row.length}" for row in bucket_rows
    }


def test_sequence_ids_ignore_partitioning_and_chunking_avoids_shuffle(spark):
    docs = spark.range(40).selectExpr(
        "id AS doc_id", "repeat('word ', int(id * 7)) AS text"
    )
    chunk_dfs = [
        packing.decompose_documents(df, resolve_tokenizer_path(BYTES), 0, max_length=64)
        for df in (docs, docs.repartition(5))
    ]
    with_copies_df = chunk_dfs[0].selectExpr("*", "0L AS text_hash", "2L AS copies")
    assert "Exchange" not in get_physical_plan(packing.bucket_in_place(with_copies_df))
    assert sorted(packing.bucket_sequences(chunk_dfs[0]).collect()) == sorted(
        packing.bucket_sequences(chunk_dfs[1]).collect()
    )
    with pytest.raises(ValueError, match="power of two"):
        packing.decompose_documents(
            docs, resolve_tokenizer_path(BYTES), 0, max_length=1000
        )


@settings(deadline=None)
@given(st.lists(REPEATED_PATTERNS, max_size=8), st.booleans(), st.data())
def test_grammar_round_trips_ids_and_extracts_any_range(runs, use_large_ids, data):
    ids = [
        value * (40_000 if use_large_ids else 1)
        for pattern, repeats in runs
        for value in pattern * repeats
    ]
    grammar = Grammar.from_bytes(compress(np.array(ids, np.uint32)).to_bytes())
    assert grammar.decode().tolist() == ids
    if ids:
        start = data.draw(st.integers(0, len(ids) - 1))
        count = data.draw(st.integers(1, len(ids) - start))
        assert grammar.extract(start, count).tolist() == ids[start : start + count]


def test_nested_grammar_rules_store_expansion_lengths():
    ids = np.array(reference_token_ids(WORDS, prose(1, 30_000)) + [5] * 10_000)
    grammar = compress(ids)
    expansions = [[symbol] for symbol in range(grammar.terminals)]
    for left, right in grammar.rules:
        expansions.append(expansions[left] + expansions[right])
    assert grammar.lengths.tolist() == list(map(len, expansions[grammar.terminals :]))
    assert [
        value for symbol in grammar.sequence for value in expansions[symbol]
    ] == ids.tolist()
    assert grammar.lengths.max() > 16
    assert len(grammar.to_bytes()) < 0.6 * 2 * len(ids)
    assert all(
        grammar.extract(start, 3).tolist() == ids[start : start + 3].tolist()
        for start in range(0, 9000, 7)
    )


def test_repeated_sequences_compress_into_long_rules_beyond_uint16_symbols():
    ids = np.tile(np.random.default_rng(1).permutation(49_000), 20)
    grammar = Grammar.from_bytes(compress(ids).to_bytes())
    assert grammar.lengths.max() >= 49_000
    assert len(grammar.to_bytes()) < 0.25 * 2 * len(ids)
    assert np.array_equal(grammar.decode(), ids)
    assert np.array_equal(grammar.extract(48_990, 50), ids[48_990:49_040])


def test_token_store_round_trips_all_documents_in_order(spark, scattered, tmp_path):
    rows = [(n, prose(n)) for n in range(80)] + make_edge_case_rows()
    docs = with_conflicting_columns(documents(spark, rows))
    with pytest.raises(FileNotFoundError):
        open_token_store(spark, str(tmp_path))
    write_token_store(
        docs.limit(1), str(tmp_path), resolve_tokenizer_path(WORDS), end_id=2
    )
    write_token_store(
        docs,
        str(tmp_path),
        resolve_tokenizer_path(WORDS),
        end_id=2,
        shard_text_bytes=4000,
    )

    store = open_token_store(spark, str(tmp_path))
    stored_rows = store.documents().orderBy("start").collect()
    expected = Counter(
        (doc_id, *reference_token_ids(WORDS, text), 2) for doc_id, text, *_ in rows
    )
    assert (
        Counter((row.doc_id, *unpack_token_ids(row.ids)) for row in stored_rows)
        == expected
    )
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row.start for row in stored_rows] == list(
        accumulate((row.n_tokens for row in stored_rows[:-1]), initial=0)
    )
    assert store.shards().count() > store.shards().select("part").distinct().count() > 1
    for first_id, last_id in [(17, 17), (3, 41), (1500, 2000), (500, 600)]:
        expected_rows = [
            row for row in stored_rows[2:] if first_id <= row.doc_id <= last_id
        ]
        assert (
            store.between(first_id, last_id).orderBy("start").collect() == expected_rows
        )
