"""Exactly-once writes of micro-batches to warehouse tables.

After a crash, Spark replays the unfinished batch with the same ID. Each batch is stored in a
partition keyed by that ID, so writes are idempotent: a replay overwrites the earlier attempt.

Older batches are compacted when a new one arrives. The compacted partition uses the ID preceding
the new batch's, so a replay cannot overwrite it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starhouse.functions.sql import with_columns, quoted
from starhouse.operators.versions import keep_latest
from starhouse.sources.layout import BEFORE_STREAM, PARTITION
from starhouse.sources.warehouse import Layer, Snapshot

# Number of batches a table accumulates before they are compacted into one partition.
COMPACTION_THRESHOLD = 16


def publish_batch(
    layer: Layer,
    name: str,
    staged: Snapshot,
    batch_id: int,
    fold_after: int = COMPACTION_THRESHOLD,
) -> None:
    """Commit a staged batch to a table, creating the table on the first batch if needed.

    Compaction is tiered: every ``fold_after`` partitions in one tier are merged into one in the
    next. Partition count and write amplification thus grow logarithmically with the batch count.
    """
    compaction_span = 1
    while batch_id and batch_id % (compaction_span * fold_after) == 0:
        compaction_span *= fold_after
    current = layer.snapshot(name)
    ids_to_compact = [
        old_id
        for old_id in (current.partitions if current else ())
        if 0 < batch_id - old_id <= compaction_span
    ]
    if len(ids_to_compact) > 1:
        rows = (
            layer[name]
            .filter(
                f"{PARTITION} BETWEEN {min(ids_to_compact)} AND {max(ids_to_compact)}"
            )
            .hint("rebalance")
        )
        layer.replace_partitions(
            name, with_columns(rows, **{PARTITION: f"{batch_id - 1}L"}), ids_to_compact
        )
    _add_batch(layer, name, staged, batch_id)


def append_batch(
    layer: Layer,
    name: str,
    rows: DataFrame,
    batch_id: int,
    fold_after: int = COMPACTION_THRESHOLD,
) -> None:
    """Append a micro-batch to a table."""
    publish_batch(layer, name, layer.write(name, rows), batch_id, fold_after)


def upsert_batch(
    layer: Layer,
    name: str,
    key: str,
    rows: DataFrame,
    batch_id: int,
    fold_after: int = COMPACTION_THRESHOLD,
) -> None:
    """Upsert rows by ``key`` using merge-on-read, so cost scales with the batch, not the table.

    Changed rows are appended to the table ``<name>_rows``. Readers query the view ``name``, which
    returns the latest row per key. Compaction drops superseded rows every ``fold_after`` batches.
    """
    table = f"{name}_rows"
    current = layer.snapshot(table)
    if current is None and batch_id > 0:
        raise ValueError(
            f"{table} is gone, and batch {batch_id} holds only the rows that changed."
        )
    if (
        current
        and len(current.partitions) >= fold_after
        and batch_id > max(current.partitions)
    ):
        compacted_df = keep_latest(layer[table], [key], [PARTITION])
        layer.replace(
            table,
            with_columns(compacted_df, **{PARTITION: f"{batch_id - 1}L"}),
            PARTITION,
        )
    _add_batch(layer, table, layer.write(table, rows), batch_id)
    if name not in layer:
        latest_expr = (
            f"max_by(struct({', '.join(map(quoted, rows.columns))}), {PARTITION})"
        )
        latest_query = f"SELECT {latest_expr} AS latest FROM {layer.full_name(table)} GROUP BY {quoted(key)}"
        layer.publish_view(name, f"SELECT latest.* FROM ({latest_query})")


def _add_batch(layer: Layer, name: str, staged: Snapshot, batch_id: int) -> None:
    current = layer.snapshot(name)
    if current is None:
        location = staged.location
        existing_partitions = {}
    elif current.partition_by is None:
        location = current.location
        existing_partitions = {BEFORE_STREAM: current.location}
    elif current.partition_by == PARTITION:
        location = current.location
        existing_partitions = current.partitions
    else:
        raise ValueError(
            f"{name} is partitioned by {current.partition_by}, not by {PARTITION}"
        )
    if batch_id < max(existing_partitions, default=batch_id):
        raise ValueError(
            f"{name} is ahead of batch {batch_id}; is the stream's checkpoint lost?"
        )
    columns = {**staged.columns, PARTITION: "bigint"}
    partitions = {**existing_partitions, batch_id: staged.location}
    layer.publish(
        name, Snapshot(columns, location, PARTITION, partitions, staged.rows_written)
    )
