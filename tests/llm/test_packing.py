"""Test sequence packing against the reference tokenizer and a brute-force best-fit search."""

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reeltally.llm import tokens
from reeltally.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
)
from reeltally.llm.queries import packed_pieces
from reeltally.llm.tokens import BlockTokenizer, read_tokenizer, tokenizer_loader
from tests.compare import explain_plan, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_dataframe,
    generate_text,
    query_sample,
    with_conflicting_columns,
)

FRAGMENTS = [*" \n\t\r'sa1.é\u00a0\u0085\u2003日😀\x1c", "  ", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def block_tokenizer():
    return BlockTokenizer(read_tokenizer())


def split(token_ids, offsets):
    return [part.tolist() for part in np.split(token_ids, offsets[1:-1])]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_cached_word_tokenization_matches_full_text_tokenization(
    block_tokenizer, encode, texts
):
    assert split(*block_tokenizer.encode(pa.array(texts))) == list(map(encode, texts))


def test_token_ids_are_correct_when_word_cache_is_full(encode, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 5000)
    tokenizer = BlockTokenizer(read_tokenizer())
    rng = random.Random(0)
    for _ in range(5):
        texts = [generate_text(rng, 100), None]
        assert split(*tokenizer.encode(pa.array(texts))) == list(map(encode, texts))


def test_byte_level_tokenizer_loads_as_block_tokenizer():
    assert isinstance(tokenizer_loader(read_tokenizer())(), BlockTokenizer)


def test_normalizing_tokenizer_encodes_full_texts(spark):
    path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(str(path))
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(2), 3000)]
    tokens_by_doc = defaultdict(list)
    for chunk in sorted(
        pack_documents(create_dataframe(spark, enumerate(texts)), path).collect()
    ):
        tokens_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for text in texts
    ]
    assert list(tokens_by_doc.values()) == expected


@settings(deadline=None, database=None)
@given(
    st.integers(1, 40).flatmap(
        lambda w: st.tuples(st.just(w), st.lists(st.integers(1, w)))
    )
)
def test_best_fit_decreasing_matches_brute_force(case):
    window, lengths = case
    capacities = []
    for length in sorted(lengths, reverse=True):
        if not any(capacity >= length for capacity in capacities):
            capacities.append(window)
        capacities[
            capacities.index(
                min(capacity for capacity in capacities if capacity >= length)
            )
        ] -= length
    bin_ids, _ = best_fit_decreasing(np.array(lengths, int), window)
    assert sorted(window - np.bincount(bin_ids, lengths)) == sorted(capacities)


def assert_gapless(chunks, window):
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= window
    return sequence_lengths


@pytest.mark.parametrize("pool_tokens", [500, 1 << 22])
def test_each_token_is_in_exactly_one_chunk(spark, encode, pool_tokens):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 60_000),
        *(generate_text(rng, size) for size in range(90)),
    ]
    packed_df = pack_documents(
        with_conflicting_columns(create_dataframe(spark, enumerate(texts))),
        window=48,
        pool_tokens=pool_tokens,
    )
    assert "Exchange" not in explain_plan(packed_df)
    chunks = sorted(packed_df.collect())
    tokens_by_doc = defaultdict(list)
    for chunk in chunks:
        assert chunk.start == len(tokens_by_doc[chunk.doc_id])
        assert chunk.length == 48 or chunk.start + chunk.length == chunk.doc_tokens
        tokens_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    assert list(tokens_by_doc.values()) == [[*encode(text), 0] for text in texts]
    sequence_lengths = assert_gapless(chunks, 48)
    assert all(
        chunk.sequence_tokens == sequence_lengths[chunk.sequence_id] for chunk in chunks
    )


def test_packs_each_row_with_null_or_duplicate_ids(spark):
    packed_df = pack_documents(
        create_dataframe(spark, [(1, "a"), (1, "a"), (None, "a"), (None, None)])
    )
    actual = collect_sorted_rows(
        packed_df.select("doc_id", "length", "sequence_id", "offset")
    )
    assert actual == [(1, 2, 0, 0), (1, 2, 0, 2), (None, 1, 0, 6), (None, 2, 0, 4)]


@pytest.mark.parametrize(
    ("shard_rows", "n_sequences", "n_mixed"), [(601, 602, 0), (3, 3, 1)]
)
def test_only_tiny_shards_share_a_sequence(spark, shard_rows, n_sequences, n_mixed):
    rows = [(shard, "a") for shard in (None, "late") for _ in range(shard_rows)]
    docs = create_dataframe(spark, rows, "part string, text string").coalesce(1)
    chunks = pack_documents(docs, window=4, carry=["part"], shard="part").collect()
    shard_counts = Counter(
        sequence_id
        for sequence_id, _ in {(row.sequence_id, row.part) for row in chunks}
    )
    assert (len(shard_counts), shard_counts.total() - len(shard_counts)) == (
        n_sequences,
        n_mixed,
    )
    assert assert_gapless(chunks, 4).total() == 2 * len(rows)


def test_handles_empty_input(spark):
    assert pack_documents(create_dataframe(spark, [])).collect() == []


def test_pads_sequences_unless_length_is_power_of_two(spark, encode):
    packed_df = pack_documents(
        create_dataframe(spark, enumerate(["a b c d", "a b c", None])),
        window=7,
        end_id=9,
    )
    actual = [
        np.frombuffer(token_ids, "<u4").tolist()
        for _, _, token_ids in collect_sorted_rows(assemble_sequences(packed_df, 7, 5))
    ]
    assert actual == [[*encode("a b c d"), 9, 9, 5], [*encode("a b c"), 9]]


def test_sequences_stay_intact_when_recomputation_reorders_rows(spark, encode):
    def permute_rows(batches):
        for batch in batches:
            yield batch.take(np.random.default_rng().permutation(len(batch)))

    texts = [f" {number}" for number in range(100)]
    docs = create_dataframe(spark, enumerate(texts)).coalesce(1)
    packed_df = pack_documents(docs.mapInArrow(permute_rows, docs.schema), window=4)
    sequences = assemble_sequences(packed_df, 4)
    halves = (
        sequences.where(f"sequence_id % 2 = {parity}").collect() for parity in range(2)
    )
    token_ids = np.frombuffer(
        b"".join(row.ids for half in halves for row in half), "<u4"
    )
    assert sorted(token_ids) == sorted(
        token for text in texts for token in [*encode(text), 0]
    )


def test_packs_sample_with_low_padding_overhead(spark, sample, encode):
    tokens_by_doc = {
        doc_id: [*encode(text), 0]
        for doc_id, text in query_sample(sample, "SELECT doc_id, text FROM documents")
    }
    chunks = packed_pieces(spark, sample).collect()
    for doc_id, start, length, checksum, doc_tokens, _, _ in chunks:
        assert doc_tokens == len(tokens_by_doc[doc_id])
        assert checksum == zlib.crc32(
            np.array(tokens_by_doc[doc_id][start : start + length], "<u4")
        )
    sequence_lengths = assert_gapless(chunks, 1024)
    assert (
        sequence_lengths.total()
        == sum(map(len, tokens_by_doc.values()))
        > 0.99 * 1024 * len(sequence_lengths)
    )
