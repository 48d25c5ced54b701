"""Score documents with a Stupid Backoff language model built from corpus n-gram counts.

The method is from Brants et al., "Large Language Models in Machine Translation" (2007). A word's
score is the relative frequency of the longest observed n-gram ending in that word, multiplied by a
constant for each backoff step. Documents are exploded into n-grams and joined to hash-partitioned,
corpus-wide count tables, and the log scores are summed per document.

Scoring is leave-one-out: a document's own n-grams are subtracted from the counts. Otherwise every
n-gram would be observed, and a text could score well just by repeating itself. Counts can also
come from a separate trusted corpus, in which case the score measures similarity to that corpus.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import chain, count, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from starhouse.functions.sql import with_columns
from starhouse.llm.arrays import RaggedArray, dense_ranks, mix64, lengths_to_offsets
from starhouse.llm.counting import CountLookup, join_counts
from starhouse.llm.documents import select_id_and_text
from starhouse.llm.tasks import (
    Columns,
    map_partitions,
    map_slices,
    compute_num_partitions,
    slices,
)
from starhouse.llm.text import ngram_hashes, word_counts, word_hashes

BLOCK_BYTES = 12 << 20

# With 10^13 distinct n-grams of one order, about 1 in 7,000 has a hash collision.
KEY_BITS = 56

_WORDS_PER_PARTITION = 2_000_000
_SCORE_SCHEMA = "doc_id bigint, n_words bigint, n_backoffs bigint, n_unseen bigint, log10_score double"


def score_documents(
    docs: DataFrame,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = BLOCK_BYTES,
    trusted: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``log10_score`` and per-word ``perplexity`` for each row.

    ``n_backoffs`` counts failed n-gram lookups, and ``n_unseen`` counts words that appear in no
    other document. An unseen word backs off once more, to ``1 / (N + 1)``, where ``N`` is the total
    word count of the other documents. Words are compared after ASCII lowercasing. A text that is
    null or has no words scores 0 with null perplexity, and long texts are not truncated. Duplicate
    rows and rows with null IDs count as separate documents. Other columns are ignored, and empty
    input produces an empty result.

    If ``trusted`` is given, all counts come from that corpus and nothing is subtracted from them.
    """
    if order < 1:
        raise ValueError("order has to be at least 1.")
    leave_one_out = trusted is None
    num_bytes, num_words = _count_bytes_and_words(docs)
    trusted_bytes, trusted_words = (
        (0, 0) if leave_one_out else _count_bytes_and_words(trusted)
    )
    num_blocks = compute_num_partitions(
        docs, max(num_bytes, trusted_bytes), block_bytes
    )
    corpus_words = num_words if leave_one_out else trusted_words
    scores_df = join_counts(
        _assign_blocks(docs, num_blocks),
        explode=partial(_iter_ngram_keys, order=order),
        finish=partial(
            _score_block,
            order=order,
            corpus_words=corpus_words,
            backoff=backoff,
            own=leave_one_out,
        ),
        schema=_SCORE_SCHEMA,
        blocks=num_blocks,
        partitions=compute_num_partitions(
            docs, num_words + trusted_words, _WORDS_PER_PARTITION
        ),
        key_bits=KEY_BITS,
        counted=None if leave_one_out else _assign_blocks(trusted, num_blocks),
    )
    return with_columns(
        scores_df, perplexity="pow(10, try_divide(-log10_score, n_words))"
    )


def _count_bytes_and_words(docs: DataFrame) -> tuple[int, int]:
    stats_df = map_slices(
        select_id_and_text(docs).select("text"),
        _measure_batch,
        "size bigint, words bigint",
    )
    return stats_df.selectExpr(
        "coalesce(sum(size), 0)", "coalesce(sum(words), 0)"
    ).first()


def _assign_blocks(docs: DataFrame, blocks: int) -> DataFrame:
    hashed_df = with_columns(select_id_and_text(docs), hash="xxhash64(doc_id, text)")
    assign_fn = partial(_assign_partition_blocks, blocks=blocks)
    return map_partitions(hashed_df, assign_fn, "block int, doc_id bigint, text binary")


def _measure_batch(batch: pa.RecordBatch) -> Columns:
    return [batch.nbytes], [word_counts(batch["text"]).sum()]


def _assign_partition_blocks(
    batches: Iterator[pa.RecordBatch], blocks: int
) -> Iterator[Columns]:
    """Assign rows to blocks by hash and input partition, distributing duplicates round-robin.

    This avoids skew from identical rows and is deterministic: a retried task produces the same
    blocks regardless of input row order.
    """
    partition_salt = int(mix64(np.array([TaskContext.get().partitionId()]))[0])
    duplicate_counters = defaultdict(count)
    for chunk in chain.from_iterable(map(slices, batches)):
        salted_hashes = (
            partition_salt + row_hash + next(duplicate_counters[row_hash])
            for row_hash in chunk["hash"].to_pylist()
        )
        yield [salted_hash % blocks for salted_hash in salted_hashes], chunk[
            "doc_id"
        ], _compress_texts(chunk["text"])


def _compress_texts(texts: pa.Array) -> list[bytes]:
    """Compress each text with Zstandard.

    Texts stay in shuffle storage for the whole job, which justifies stronger compression than the
    lightweight shuffle codec provides.
    """
    return list(
        map(zstandard.ZstdCompressor().compress, texts.cast(pa.binary()).to_pylist())
    )


def _hash_block_words(block: pa.Table) -> RaggedArray:
    """Return a block's word hashes, tokenizing one slice at a time to limit peak memory."""
    decompress = zstandard.ZstdDecompressor().decompress
    chunk_hashes = []
    for chunk in chain.from_iterable(map(slices, block.to_batches())):
        texts = pa.array(
            [decompress(text) for text in chunk["text"].to_pylist()], pa.binary()
        )
        chunk_hashes.append(word_hashes(texts.view(pa.string())))
    return RaggedArray.joined(chunk_hashes)


def _iter_complete_ngrams(
    words: RaggedArray, order: int
) -> Iterator[tuple[np.ndarray, RaggedArray]]:
    """For each order, yield a mask of words that end a full n-gram and the keys per document."""
    is_complete = np.ones(len(words.values), bool)
    for context_length, ngrams in enumerate(ngram_hashes(words, order)):
        offsets = lengths_to_offsets(np.maximum(words.lengths - context_length, 0))
        yield is_complete, RaggedArray(ngrams[is_complete] >> 64 - KEY_BITS, offsets)
        is_complete[
            words.offsets[:-1][words.lengths > context_length] + context_length
        ] = False


def _iter_ngram_keys(block: pa.Table, order: int) -> Iterator[np.ndarray]:
    return (
        keys.values
        for _, keys in _iter_complete_ngrams(_hash_block_words(block), order)
    )


def _score_block(
    block: pa.Table,
    corpus_counts: CountLookup,
    order: int,
    corpus_words: int,
    backoff: float,
    own: bool,
) -> Columns:
    """Score a block's documents, iterating from the lowest n-gram order to the highest.

    An observed n-gram overwrites the word's score, and an unseen one multiplies it by ``backoff``.
    """

    def lookup_counts(table_id: int, keys: RaggedArray) -> np.ndarray:
        counts = corpus_counts(table_id, keys.values)
        return _subtract_own_counts(counts, keys) if own else counts

    words, miss_counts = _hash_block_words(block), []
    context_counts = np.repeat(corpus_words - own * words.lengths, words.lengths)
    scores = 1 / (context_counts + 1)
    for table_id, (is_complete, keys) in enumerate(_iter_complete_ngrams(words, order)):
        counts = np.zeros(len(scores), np.int64)
        counts[is_complete] = lookup_counts(table_id, keys)
        is_unseen = is_complete & (counts == 0)
        np.multiply(scores, backoff, out=scores, where=is_unseen)
        np.divide(
            counts, np.maximum(context_counts, counts), out=scores, where=counts > 0
        )
        miss_counts.append(RaggedArray(is_unseen, words.offsets).reduce(dtype=np.int64))
        context_counts[1:] = counts[:-1]
    log10_scores = RaggedArray(np.log10(scores), words.offsets).reduce()
    return (
        block["doc_id"],
        words.lengths,
        sum(miss_counts),
        miss_counts[0],
        log10_scores,
    )


def _subtract_own_counts(counts: np.ndarray, keys: RaggedArray) -> np.ndarray:
    """Subtract each n-gram's within-document frequency from its corpus count, in place."""
    for start, end in pairwise(keys.offsets.tolist()):
        ranks = dense_ranks(keys.values[start:end])
        counts[start:end] -= np.bincount(ranks)[ranks]
    return counts
