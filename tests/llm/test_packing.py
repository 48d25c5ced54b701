"""Test that sequence packing round-trips exactly to the reference tokenizer's token IDs."""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starhouse.llm import tokens
from starhouse.llm.hilbert import hilbert_keys
from starhouse.llm.packing import assemble_sequences, pack_documents
from starhouse.llm.queries import find_tokenizer_file
from starhouse.runtime import stage
from tests.llm.corpus import documents, numbered, edge_case_documents, random_text
from tests.support import assert_rows_equal

SEQUENCE_LENGTH = 64
FRAGMENTS = [
    *"aZ9 .,!)'\t\n\x1c\u00a0\u0301éΣİ日😀",
    "'re",
    "<|endoftext|>",
    "<|EndOfText|>",
]


@cache
def encoder_and_tokenizer(name):
    tokenizer_json = find_tokenizer_file().with_name(name).read_text(encoding="utf-8")
    return tokens.Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def reference_token_ids(text, name=find_tokenizer_file().name):
    return (
        encoder_and_tokenizer(name)[1].encode(text or "", add_special_tokens=False).ids
    )


def pack(spark, rows, **options):
    return pack_documents(
        documents(spark, rows), find_tokenizer_file(), 1, SEQUENCE_LENGTH, **options
    )


@pytest.fixture(scope="module")
def pieces(spark):
    return stage(pack(spark, edge_case_documents()))


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (6, 2)]
)
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), min_size=1)
)
def test_cached_encoding_matches_reference_tokenizer(name, by_word, texts):
    encoder, _ = encoder_and_tokenizer(name)
    ids = encoder.encode(pa.array(texts))
    assert [ids.at(i).tolist() for i in range(ids.size)] == [
        reference_token_ids(t, name) for t in texts
    ]
    assert encoder.by_word == by_word


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "MEMORY_BYTES", 2000)
    encoder, _ = encoder_and_tokenizer(find_tokenizer_file().name)
    for text in (random_text(seed, 300, 500) for seed in range(4)):
        assert encoder.encode(pa.array([text])).values.tolist() == reference_token_ids(
            text
        )


def test_pieces_concatenate_to_document_token_ids(pieces):
    ids_by_doc = defaultdict(list)
    for piece in pieces.orderBy("curve_rank", "start").collect():
        ids = ids_by_doc[piece.curve_rank, piece.doc_id, piece.doc_tokens]
        assert (piece.start, 4 * piece.length) == (len(ids), len(piece.ids))
        ids += np.frombuffer(piece.ids, "<u4").tolist()
    assert all(len(ids) == doc_tokens for (_, _, doc_tokens), ids in ids_by_doc.items())
    expected = Counter(
        (doc_id, *reference_token_ids(text), 1)
        for doc_id, text, _ in edge_case_documents()
    )
    assert (
        Counter((doc_id, *ids) for (_, doc_id, _), ids in ids_by_doc.items())
        == expected
    )


def test_sequences_are_contiguous_and_only_the_last_is_padded(pieces):
    stream = bytearray()
    for piece in pieces.orderBy("sequence_id", "offset").collect():
        assert divmod(len(stream) // 4, SEQUENCE_LENGTH) == (
            piece.sequence_id,
            piece.offset,
        )
        assert 0 < piece.length <= SEQUENCE_LENGTH - piece.offset
        stream += piece.ids
    sequences = (
        assemble_sequences(pieces, 7, SEQUENCE_LENGTH).orderBy("sequence_id").collect()
    )
    padding = (7).to_bytes(4, "little") * (-len(stream) // 4 % SEQUENCE_LENGTH)
    assert b"".join(row.ids for row in sequences) == stream + padding
    assert sum(len(row.doc_ids) for row in sequences) == pieces.count()


def test_groups_documents_by_topic_regardless_of_input_order(spark, shuffling_spark):
    topics = [
        "tent rope peg camp fire",
        "bank loan rate debt cash",
        "cell gene acid lab test",
    ]
    rng = np.random.default_rng(0)
    rows = numbered(
        (" ".join(rng.choice(topics[n % 3].split(), 40)) for n in range(150)), 0
    )
    packed_rows = pack(spark, rows).orderBy("sequence_id", "offset").collect()
    topic_ids = [piece.doc_id % 3 for piece in packed_rows if piece.start == 0]
    assert sum(prev != curr for prev, curr in pairwise(topic_ids)) < 15
    assert_rows_equal(pack(shuffling_spark, rows[::-1]), packed_rows)


def test_separate_repeats_packs_duplicates_in_a_later_pass(spark):
    rows = numbered(random_text(seed, 5) for seed in range(10))
    packed_df = (
        pack(spark, rows * 2, separate_repeats=True)
        .filter("start = 0")
        .orderBy("curve_rank")
    )
    doc_ids = [piece.doc_id for piece in packed_df.collect()]
    assert doc_ids[:10] == doc_ids[10:] and len(set(doc_ids)) == 10


def test_empty_input_produces_no_sequences(spark):
    assert assemble_sequences(pack(spark, []), 0, SEQUENCE_LENGTH).isEmpty()
