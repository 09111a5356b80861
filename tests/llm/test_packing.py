"""Tests for sequence packing, using the reference tokenizer, a naive best-fit search and round-trip checks."""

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

from lineloom.llm import queries
from lineloom.llm.joins import number_duplicates
from lineloom.llm.packing import OpenWindows, pack_documents, to_sequences
from lineloom.llm.tokens import WordEncoder, ids_to_bytes, load_encoder
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, read_table_rows

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
WORD_LEVEL_TOKENIZER_PATH = str(TOKENIZER_DIR / queries.TOKENIZER)


def compute_expected_token_ids(rows: list[tuple]) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(WORD_LEVEL_TOKENIZER_PATH)
    return {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in rows
    }


@pytest.mark.parametrize("name", [queries.TOKENIZER, "byte_bpe_50k.json"])
def test_cached_encoding_matches_tokenizer_ids(name):
    tokenizer_json = (TOKENIZER_DIR / name).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = load_encoder(tokenizer_json)
    assert isinstance(encoder, WordEncoder) == (name == queries.TOKENIZER)
    edge_cases = st.sampled_from(
        [*"aZéÉßİΣµ'.,!)*<7 \n\x0b\x1c\x85\xa0\u0301", "'s", "word", "<|endoftext|>"]
    )

    @settings(deadline=None, database=None, derandomize=True, max_examples=1000)
    @given(
        st.lists(edge_cases | st.characters(codec="utf-8"), max_size=20).map("".join)
    )
    def check_encoding(text):
        ids = ids_to_bytes(tokenizer.encode(text, add_special_tokens=False).ids)
        assert encoder.encode(pa.array([text, "", text])) == [ids, b"", ids]

    check_encoding()


@pytest.mark.parametrize("capacity", [1, 7, 64])
def test_place_selects_best_fit_window(capacity):
    rng = random.Random(capacity)
    windows = OpenWindows(capacity)
    remaining = []
    for length in rng.choices(range(1, capacity + 1), k=500):
        best_fit = min((free for free in remaining if free >= length), default=None)
        if best_fit is None:
            remaining.append(capacity)
        window, offset = windows.place(length)
        assert remaining[window] == capacity - offset == (best_fit or capacity)
        remaining[window] -= length


def test_documents_round_trip_through_packed_sequences(spark, as_if_large):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 31,
        "a " * 32,
        "a " * 63,
        *[generate_text(n % 40, n % 40) for n in range(100)],
        generate_text(1, 50_000),
    ]
    pieces_df = pack_documents(
        documents(spark, texts),
        WORD_LEVEL_TOKENIZER_PATH,
        end_id=1,
        window=32,
        group_docs=25,
    )
    sequences = {
        row.sequence_id: row
        for row in to_sequences(pieces_df, window=32, pad_id=9).collect()
    }
    unpacked = defaultdict(list)
    for piece in sorted(pieces_df.collect(), key=lambda piece: piece.start):
        assert piece.start == len(unpacked[piece.doc_id]) and piece.length == min(
            32, piece.doc_tokens - piece.start
        )
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        unpacked[piece.doc_id] += ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert unpacked == compute_expected_token_ids(list(enumerate(texts)))
    assert all(
        row.ids[4 * row.tokens :] == ids_to_bytes([9] * (32 - row.tokens))
        for row in sequences.values()
    )


def test_packing_of_ties_and_duplicates_is_independent_of_partitioning(spark):
    docs_df = documents(
        spark,
        ["one", "two", "six"] * 5,
        more=[(0, "one"), (None, "ten"), (None, "two")],
    )
    original, repartitioned = (
        collect_sorted_rows(pack_documents(df, WORD_LEVEL_TOKENIZER_PATH, 1, window=5))
        for df in (docs_df, docs_df.repartition(5))
    )
    assert original == repartitioned and len(original) == 18
    assert (
        pack_documents(documents(spark, []), WORD_LEVEL_TOKENIZER_PATH, 1).count() == 0
    )


def test_duplicate_rows_are_numbered_across_blocks(spark):
    row_counts = {
        (None, "one"): 7,
        (None, None): 3,
        (1, "one"): 2,
        (1, "two"): 1,
        (2, "one"): 1,
    }
    numbered_df = number_duplicates(
        documents(spark, [], more=Counter(row_counts).elements()), block_rows=3
    )
    assert_rows_equal(
        numbered_df,
        [(*row, i) for row, count in row_counts.items() for i in range(count)],
    )


def test_duplicate_rows_are_distributed_across_groups(spark):
    docs_df = documents(spark, [], more=[(None, "one two six")] * 600)
    pieces_df = pack_documents(
        docs_df, WORD_LEVEL_TOKENIZER_PATH, end_id=1, window=8, group_docs=100
    )
    group_sizes = Counter(
        sequence_id % 6
        for (sequence_id,) in collect_sorted_rows(pieces_df, "sequence_id")
    )
    assert group_sizes.total() == 600 and max(group_sizes.values()) < 150


def test_query_packs_sequences_without_gaps(spark, sample_dir):
    ids = compute_expected_token_ids(
        read_table_rows(sample_dir, "documents", "doc_id", "text")
    )
    sequence_lengths = defaultdict(int)
    for piece in sorted(
        queries.packed_pieces(spark, sample_dir).collect(),
        key=lambda piece: piece.offset,
    ):
        assert piece.ids_crc32 == zlib.crc32(
            ids_to_bytes(ids[piece.doc_id][piece.start : piece.start + piece.length])
        )
        assert piece.offset == sequence_lengths[
            piece.sequence_id
        ] and piece.doc_tokens == len(ids[piece.doc_id])
        sequence_lengths[piece.sequence_id] += piece.length
    total_tokens = sum(map(len, ids.values()))
    assert (
        sum(sequence_lengths.values()) == total_tokens
        and max(sequence_lengths.values()) == 2048
    )
    assert total_tokens / (2048 * len(sequence_lengths)) > 0.99
