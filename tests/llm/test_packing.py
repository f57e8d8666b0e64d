"""Tests that encoding matches the reference tokenizer and sequence packing round-trips exactly."""

import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hourmill.llm import queries, tokens
from hourmill.llm.linear_grouping import plan_batches
from hourmill.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from hourmill.operators.reshape import create_local_dataframe
from tests.llm.corpus import create_documents_df, edge_case_rows, generate_text

FRAGMENTS = [*" \n\t\r'.,|1aséà\u00a0\u2003\u3000\u0085\x1c"]
FRAGMENTS += ["  ", "'ll", "word", "<|endoftext|>"]
odd_texts = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join)
small_or_large_ints = st.integers(1, 9) | st.integers(1, 10**11)


def tokenizer_path(filename=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module", params=[queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def encoders(request):
    path = tokenizer_path(request.param)
    return tokens.Encoder(Path(path).read_text(encoding="utf-8")), Tokenizer.from_file(
        path
    )


def assert_same_ids(encoders, texts):
    ids, counts = encoders[0].encode([text.encode() for text in texts])
    expected = [
        encoders[1].encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert (list(ids), list(counts)) == (sum(expected, []), list(map(len, expected)))


@settings(deadline=None, max_examples=400)
@given(st.lists(odd_texts, min_size=1))
def test_token_ids_match_reference_tokenizer(encoders, texts):
    assert_same_ids(encoders, texts)


def test_word_cache_eviction_preserves_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED", 100)
    for seed in range(4):
        assert_same_ids(encoders, [generate_text(seed, 400)])


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 40), small_or_large_ints), st.integers(1, 9))
def test_plan_batches_assigns_each_piece_exactly_once(counts_by_length, n_groups):
    counts = np.array([counts_by_length.get(length, 0) for length in range(41)])
    assigned_counts = Counter()
    for batch in plan_batches(counts, n_groups, 0.2):
        assert 0 < batch.n_tokens <= 40
        for length, n_copies in batch.contents:
            assigned_counts[length] += n_copies * batch.n_sequences
    assert assigned_counts == counts_by_length


def test_linear_grouping_beats_best_fit_decreasing_on_its_worst_case():
    counts = np.zeros(1001, np.int64)
    counts[[510, 270, 260, 230]] = 6000, 6000, 6000, 12_000
    grouped_plan, greedy_plan = (
        plan_batches(counts, 5, small_fraction) for small_fraction in (0.2, 1)
    )
    assert sum(batch.n_sequences for batch in grouped_plan) == 9000
    assert sum(batch.n_sequences for batch in greedy_plan) == 11_000


def test_packing_round_trip_preserves_all_pieces(spark):
    rows = [*((n, generate_text(n, n)) for n in range(150)), *edge_case_rows()]
    tokenizer_file = tokenizer_path()
    encodings = Tokenizer.from_file(tokenizer_file).encode_batch(
        [text or "" for _, text in rows], False, False
    )
    expected = Counter()
    for (doc_id, _), encoding in zip(rows, encodings):
        ids = [*encoding.ids, 0]
        expected.update(
            (doc_id, *ids[max(end - 256, 0) : end]) for end in range(len(ids), 0, -256)
        )
    packed_df = pack_pieces(
        tokenize_and_split(create_documents_df(spark, rows), tokenizer_file, 256, 0),
        256,
    )
    unpacked = Counter()
    for sequence in assemble_sequences(packed_df).collect():
        assert len(ids := np.frombuffer(sequence.ids, "<u4")) <= 256
        pieces = np.split(ids, sequence.offsets[1:])
        unpacked.update(
            (doc_id, *piece) for doc_id, piece in zip(sequence.doc_ids, pieces)
        )
    assert unpacked == expected


def test_packing_accepts_empty_tables_and_rejects_oversized_pieces(spark):
    assert queries.packing_manifest(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="1 pieces have no length from 1 to 8"):
        pack_pieces(
            create_local_dataframe(
                spark, [(1, 0, 9)], "doc_id long, piece int, length long"
            ),
            8,
        )


def test_query_packs_all_tokens_with_minimal_padding(spark, sample_dir):
    packed_pdf = (
        queries.packed_sequences(spark, sample_dir).toPandas().sort_values("offset")
    )
    docs_pdf = pd.read_parquet(f"{sample_dir}/documents.parquet")
    encodings = Tokenizer.from_file(tokenizer_path()).encode_batch(
        list(docs_pdf.text), False, False
    )
    ids_by_doc = {
        doc_id: np.array([*encoding.ids, 0], "<u4")
        for doc_id, encoding in zip(docs_pdf.doc_id, encodings)
    }
    for piece in packed_pdf.itertuples():
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
    end_offsets = packed_pdf.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets - packed_pdf.length == packed_pdf.offset
    ).all() and end_offsets.max() == 2048
    assert packed_pdf.length.sum() == sum(map(len, ids_by_doc.values()))
    assert packed_pdf.sequence_id.nunique() <= 1.005 * packed_pdf.length.sum() / 2048
