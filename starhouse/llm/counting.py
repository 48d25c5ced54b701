"""Count hashed keys across the corpus and join the counts back to every occurrence.

This implements ``occurrences JOIN (occurrences GROUP BY key)`` for workloads with as many keys as
the corpus has words. One Spark row per key would shuffle many times the corpus size, so keys are
shuffled in packed binary batches:

1. Each block of rows is exploded into keys, pre-aggregated, and sent as one batch per hash partition.
2. Each partition sums its batches into its part of the count table and joins it back to them.
3. The counts are returned to each block in key order, so the keys are not shuffled again.

Pre-aggregation reduces a frequent key to one entry per block, which avoids partition skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starhouse.llm.arrays import RaggedArray, dense_ranks, lengths_to_offsets
from starhouse.llm.tasks import Columns, arrow_schema, ship_library

CountLookup = Callable[[int, np.ndarray], np.ndarray]

_REQUEST_SCHEMA = "block int, table int, part int, keys binary, counts binary"
_RESPONSE_SCHEMA = "asker int, table int, part int, totals binary"
# Sentinel block ID for requests that only contribute counts and need no response.
_NO_REQUESTER = -1


def join_counts(
    df: DataFrame,
    explode: Callable[[pa.Table], Iterable[np.ndarray]],
    finish: Callable[[pa.Table, CountLookup], Columns],
    schema: str,
    blocks: int,
    partitions: int,
    key_bits: int = 64,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Count keys across all rows, then apply ``finish`` to each block to produce ``schema``.

    ``df`` must have an int ``block`` column, stable across task retries, that splits it into
    ``blocks`` groups that each fit in memory. ``explode`` returns a block's keys, one array per
    count table. ``finish`` receives the block and a lookup function that maps a table index and
    those same keys to their global counts. Keys must be uniform hashes of ``key_bits`` bits, and
    each count table is split by key into ``partitions`` partitions.

    If ``counted`` is given, its keys are counted instead. It must be split into blocks like ``df``.
    """
    ship_library(df.sparkSession)
    request_schema, response_schema, output_schema = map(
        arrow_schema, (_REQUEST_SCHEMA, _RESPONSE_SCHEMA, schema)
    )
    input_weight = int(counted is None)

    def build_requests(block: pa.Table, requester_id: int, weight: int) -> pa.Table:
        requests = [
            _partition_keys(requester_id, table_id, keys, weight, partitions, key_bits)
            for table_id, keys in enumerate(explode(block))
        ]
        return pa.concat_tables(
            pa.table(list(columns), schema=request_schema) for columns in requests
        )

    def build_input_requests(block: pa.Table) -> pa.Table:
        return build_requests(block, block["block"][0].as_py(), input_weight)

    def build_reference_requests(block: pa.Table) -> pa.Table:
        return build_requests(block, _NO_REQUESTER, weight=1)

    def count_and_join(requests: pa.Table) -> pa.Table:
        totals = _pack_byte_planes(
            _sum_counts_by_key(
                requests["keys"].combine_chunks(), requests["counts"].combine_chunks()
            )
        )
        responses = pa.table(
            [requests["block"], requests["table"], requests["part"], totals],
            schema=response_schema,
        )
        return responses.filter(pc.not_equal(responses["asker"], _NO_REQUESTER))

    def finalize_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        def lookup_counts(table_id: int, keys: np.ndarray) -> np.ndarray:
            table_responses = responses.filter(
                pc.equal(responses["table"], table_id)
            ).sort_by("part")
            return _expand_counts(keys, table_responses["totals"].combine_chunks())

        return pa.table(list(finish(block, lookup_counts)), schema=output_schema)

    # Hash partitioning would be skewed with so few groups, so use the group ID as the partition ID.
    partitioned_df = df.repartitionById(blocks, "block")
    requests_df = partitioned_df.groupBy("block").applyInArrow(
        build_input_requests, _REQUEST_SCHEMA
    )
    if counted is not None:
        reference_blocks = counted.repartitionById(blocks, "block").groupBy("block")
        requests_df = requests_df.union(
            reference_blocks.applyInArrow(build_reference_requests, _REQUEST_SCHEMA)
        )
    grouped_requests = requests_df.repartitionById(partitions, "part").groupBy(
        "part", "table"
    )
    responses_df = grouped_requests.applyInArrow(
        count_and_join, _RESPONSE_SCHEMA
    ).repartitionById(blocks, "asker")
    cogrouped = partitioned_df.groupBy("block").cogroup(responses_df.groupBy("asker"))
    return cogrouped.applyInArrow(finalize_block, schema)


def _partition_keys(
    block_id: int,
    table_id: int,
    keys: np.ndarray,
    weight: int,
    partitions: int,
    key_bits: int,
) -> Columns:
    """Split a block's distinct keys and their counts by partition, delta-encoding the sorted keys."""
    unique_keys, counts = np.unique(keys, return_counts=True)
    partition_ids, starts = np.unique(
        (unique_keys >> key_bits - 32) * partitions >> 32, return_index=True
    )
    deltas = np.diff(unique_keys, prepend=np.uint64(0))
    deltas[starts] = unique_keys[starts]
    offsets = np.append(starts, len(unique_keys))
    return (
        np.full(len(partition_ids), block_id),
        np.full(len(partition_ids), table_id),
        partition_ids,
        _pack_byte_planes(RaggedArray(deltas, offsets)),
        _pack_byte_planes(RaggedArray(counts.astype(np.uint32) * weight, offsets)),
    )


def _sum_counts_by_key(packed_keys: pa.Array, packed_counts: pa.Array) -> RaggedArray:
    """Return, for each key in each request, its total count across all requests."""
    deltas = _unpack_byte_planes(packed_keys, np.uint64)
    keys = np.cumsum(deltas.values)
    keys -= np.repeat((keys - deltas.values)[deltas.offsets[:-1]], deltas.lengths)
    key_ranks = dense_ranks(keys)
    count_table = np.bincount(
        key_ranks, _unpack_byte_planes(packed_counts, np.uint32).values
    ).astype(np.int64)
    return RaggedArray(count_table[key_ranks], deltas.offsets)


def _expand_counts(keys: np.ndarray, packed_totals: pa.Array) -> np.ndarray:
    """Look up each key's count, given the totals of the distinct keys in sorted order."""
    return _unpack_byte_planes(packed_totals, np.int64).values[dense_ranks(keys)]


def _pack_byte_planes(lists: RaggedArray) -> pa.Array:
    """Serialize each list as byte planes so that unused bytes compress well in the shuffle."""
    width = lists.values.itemsize
    by_plane = lists.values.view(np.uint8).reshape(-1, width).T.ravel()
    planes = RaggedArray(
        by_plane, lengths_to_offsets(np.tile(lists.lengths, width))
    ).to_binary()
    by_list = planes.take(np.arange(len(planes)).reshape(width, lists.size).T.ravel())
    return RaggedArray(
        RaggedArray.from_binary(by_list).values, lists.offsets * width
    ).to_binary()


def _unpack_byte_planes(encoded: pa.Array, dtype: type) -> RaggedArray:
    packed = RaggedArray.from_binary(encoded)
    width = np.dtype(dtype).itemsize
    plane_offsets = lengths_to_offsets(np.repeat(packed.lengths // width, width))
    planes = RaggedArray(packed.values, plane_offsets).to_binary()
    by_plane = planes.take(np.arange(len(planes)).reshape(packed.size, width).T.ravel())
    values = (
        RaggedArray.from_binary(by_plane)
        .values.reshape(width, -1)
        .T.ravel()
        .view(dtype)
    )
    return RaggedArray(values, packed.offsets // width)
