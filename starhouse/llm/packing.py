"""Pack documents into training sequences so that similar documents are adjacent.

Each document's token counts are feature-hashed into a vector, projected to a few dimensions and
mapped onto a Hilbert curve. Documents are range-sorted by Hilbert key and concatenated, and the
token stream is split every ``sequence_length`` tokens. Only the final sequence needs padding.

Texts are tokenised once. The sort and the running sum process only keys and counts. Ties on the
Hilbert key are broken by ``doc_id``, so a large group of duplicates spreads across many range
partitions and the result does not depend on partitioning.

A null or empty text produces only the end token, and a very long text spans multiple sequences.
Duplicate rows and rows with null ids are all packed. Other columns are ignored, and empty input
produces no chunks.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from starhouse.functions.sql import with_columns, aliased_columns
from starhouse.llm.arrays import RaggedArray, mix64, lengths_to_offsets, concat_ranges
from starhouse.llm.documents import select_id_and_text
from starhouse.llm.hilbert import hilbert_keys
from starhouse.llm.tasks import Columns, map_slices
from starhouse.llm.tokens import encoder_for
from starhouse.operators.ordering import rank_with_running_sum, add_unique_keys

SEQUENCE_LENGTH = 2048

_TEXT_SLICE_BYTES = 4 << 20
_CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint,"
    " sequence_id bigint, offset bigint, curve_rank bigint"
)


@dataclass(frozen=True)
class HilbertCurve:
    """Parameters for mapping documents onto a Hilbert curve."""

    buckets: int = 512
    dimensions: int = 6
    bits: int = 10
    seed: int = 0

    def keys(self, token_ids: RaggedArray) -> np.ndarray:
        """Return the Hilbert key for each list of token ids."""
        token_buckets = (
            mix64(np.arange(int(token_ids.values.max(initial=0)) + 1)) % self.buckets
        ).astype(int)
        flat_indices = (
            token_ids.owners() * self.buckets + token_buckets[token_ids.values]
        )
        counts = np.bincount(
            flat_indices, minlength=token_ids.size * self.buckets
        ).reshape(token_ids.size, -1)
        # Square-rooting the frequencies gives unit vectors and keeps common tokens from dominating.
        vectors = np.sqrt(counts / np.maximum(token_ids.lengths, 1)[:, None])
        projection = np.random.default_rng(self.seed).standard_normal(
            (self.buckets, self.dimensions)
        )
        projected = np.einsum(
            "db,ab->da", vectors, (projection - projection.mean(axis=0)).T.copy()
        )
        grid_coords = (1 + np.tanh(projected)) / 2 * (2**self.bits - 1)
        return hilbert_keys(grid_coords.round(), self.bits)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | os.PathLike,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    curve: HilbertCurve = HilbertCurve(),
    separate_repeats: bool = False,
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and return one row per document chunk.

    Each chunk has its ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens``, its token ``ids`` as little-endian 32-bit integers, its ``sequence_id`` and its
    ``offset`` in that sequence. ``curve_rank`` is the document's rank along the Hilbert curve.
    ``tokenizer_file`` is read on the driver.

    With ``separate_repeats``, the second occurrence of each id is placed in a second pass over the
    curve, and so on. Use it for data mixes that upsample documents a few times, where the copies
    would otherwise be adjacent.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    token_dtype = np.promote_types(
        encoder_for(tokenizer_json).dtype, np.min_scalar_type(end_id)
    )
    tokenise_fn = partial(
        _tokenise_batch,
        definition=docs.sparkSession.sparkContext.broadcast(tokenizer_json),
        end=np.array(end_id, token_dtype),
        curve=curve,
    )
    schema = "doc_id bigint, key bigint, doc_tokens bigint, ids binary"
    tokenised = map_slices(
        select_id_and_text(docs), tokenise_fn, schema, _TEXT_SLICE_BYTES
    )
    keyed_docs = add_unique_keys(tokenised, "row")

    occurrence_expr = "row_number() OVER (PARTITION BY doc_id, key ORDER BY row)"
    layout, _ = rank_with_running_sum(
        with_columns(
            keyed_docs.drop("ids"), lap=occurrence_expr if separate_repeats else "1"
        ),
        order=["lap", "key", "doc_id", "doc_tokens", "row"],
        amount="doc_tokens",
        rank="curve_rank",
        running="reached",
    )
    ranked_docs = keyed_docs.join(layout.select("row", "curve_rank", "reached"), "row")
    split_fn = partial(
        _split_into_chunks, stored_as=token_dtype, sequence_length=sequence_length
    )
    return map_slices(
        ranked_docs.select("doc_id", "ids", "curve_rank", "reached"),
        split_fn,
        _CHUNK_SCHEMA,
    )


def assemble_sequences(
    chunks: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return the padded ``ids`` and the chunks' ``doc_ids`` and ``offsets`` per ``sequence_id``."""
    grouped = chunks.groupBy("sequence_id").agg(
        *aliased_columns(parts="sort_array(collect_list(struct(offset, doc_id, ids)))")
    )
    concat_expr = "aggregate(parts.ids, X'', (held, more) -> concat(held, more))"
    pad_hex = pad_id.to_bytes(4, "little").hex()
    return grouped.selectExpr(
        "sequence_id",
        f"rpad({concat_expr}, {4 * sequence_length}, X'{pad_hex}') AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def _tokenise_batch(
    batch: pa.RecordBatch,
    definition: Broadcast[str],
    end: np.ndarray,
    curve: HilbertCurve,
) -> Columns:
    # Spark allocates one core per task, so the tokenizer must not start its own threads.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    token_ids = encoder_for(definition.value).encode(batch["text"])
    terminated_ids = RaggedArray(
        np.insert(
            token_ids.values.astype(end.dtype, copy=False), token_ids.offsets[1:], end
        ),
        lengths_to_offsets(token_ids.lengths + 1),
    )
    return (
        batch["doc_id"],
        curve.keys(token_ids),
        terminated_ids.lengths,
        terminated_ids.to_binary(),
    )


def _split_into_chunks(
    batch: pa.RecordBatch, stored_as: np.dtype, sequence_length: int
) -> Columns:
    token_ids = RaggedArray.from_binary(batch["ids"], stored_as)
    doc_ends = batch["reached"].to_numpy()
    doc_starts = doc_ends - token_ids.lengths
    first_sequence = doc_starts // sequence_length
    num_chunks = (doc_ends - 1) // sequence_length - first_sequence + 1
    rows = np.repeat(np.arange(token_ids.size), num_chunks)
    sequence_ids = concat_ranges(first_sequence, num_chunks)
    chunk_starts = np.maximum(doc_starts[rows], sequence_ids * sequence_length)
    chunk_lengths = (
        np.minimum(doc_ends[rows], (sequence_ids + 1) * sequence_length) - chunk_starts
    )
    return (
        batch["doc_id"].take(rows),
        chunk_starts - doc_starts[rows],
        chunk_lengths,
        RaggedArray(
            token_ids.values.astype("<u4"), lengths_to_offsets(chunk_lengths)
        ).to_binary(),
        token_ids.lengths[rows],
        sequence_ids,
        chunk_starts % sequence_length,
        batch["curve_rank"].take(rows),
    )
