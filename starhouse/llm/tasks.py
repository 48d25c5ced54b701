"""Running NumPy code in Spark tasks, on Arrow batches of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import starhouse
from starhouse.llm.arrays import run_offsets
from starhouse.runtime import new_persistent_path
from starhouse.sources import files

# Working arrays are many times the size of their text, so a slice this small stays in the cache.
SLICE_BYTES = 1 << 20

Columns = Sequence[np.ndarray | pa.Array | list]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on every executor, present and future."""
    if spark.sparkContext in _shipped_contexts:
        return
    package = Path(starhouse.__file__).parent
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package.parent)), module.read_bytes()
            )
    spark.sparkContext.addPyFile(
        _write_shared_file(spark, "library", ".zip", packed.getvalue())
    )
    _shipped_contexts.add(spark.sparkContext)


def distribute_files(contents: DataFrame, label: str) -> list[str]:
    """Have each task write a file that every executor, present and future, fetches.

    A file holds its partition's values of the one binary column, each followed by a line feed; an
    empty partition may leave an empty file. Gives the names for ``SparkFiles``.
    """
    spark = contents.sparkSession
    folder = files.qualify_path(spark, new_persistent_path(spark, label))
    # The text writer copies bytes unchanged, reaches any store and commits one attempt per task.
    contents.select(contents[0].cast("string")).write.text(folder, compression="none")
    names = [
        name for name in files.list_directory(spark, folder) if name.startswith("part-")
    ]
    for name in names:
        spark.sparkContext.addFile(f"{folder}/{name}")
    return names


def arrow_schema(schema: str) -> pa.Schema:
    """The Arrow form of a schema in Spark's notation."""
    return to_arrow_schema(StructType.fromDDL(schema))


def compute_num_partitions(rows: DataFrame, amount: int, per_part: int) -> int:
    """Into how many parts to divide some work: at least the session's shuffle partitions."""
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(usual, -(-amount // per_part))


def map_partitions(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Turn each partition's batches into columns, which come in the order of ``schema``."""
    ship_library(rows.sparkSession)
    fields = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in function(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=fields)

    run.__name__ = getattr(function, "func", function).__name__
    return rows.mapInArrow(run, schema)


def map_slices(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``function`` to runs of whole rows that hold about ``slice_bytes`` at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield from map(function, slices(batch, slice_bytes))

    run.__name__ = getattr(function, "func", function).__name__
    return map_partitions(rows, run, schema)


def map_groups(
    rows: DataFrame,
    key: str,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Shuffle by an integer ``key`` and apply ``function`` to runs of whole groups.

    Unlike ``applyInArrow``, this serves many small groups with one call. The caller has to bound
    the size of a group.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _align_batches_to_groups(batches, key):
            groups = run_offsets(batch[key].to_numpy())
            yield from map(function, slices(batch, slice_bytes, groups))

    run.__name__ = getattr(function, "func", function).__name__
    return map_partitions(rows.repartition(key).sortWithinPartitions(key), run, schema)


def slices(
    batch: pa.RecordBatch,
    slice_bytes: int = SLICE_BYTES,
    allowed: np.ndarray | None = None,
) -> Iterator[pa.RecordBatch]:
    """Cut a batch into even parts by its text and binary data, at ``allowed`` rows if given."""
    sizes = np.full(batch.num_rows, 8 * batch.num_columns)
    for column in batch.columns:
        if column.type in (pa.string(), pa.binary()):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
    before = np.cumsum(sizes) - sizes
    total = max(1, sizes.sum())
    cuts = run_offsets(before * -(-total // slice_bytes) // total)
    if allowed is not None:
        cuts = np.unique(allowed[np.searchsorted(allowed, cuts)])
    for start, end in pairwise(cuts.tolist()):
        yield batch.slice(start, end - start)
        # Arrow keeps what it has freed, and a worker lives on from task to task.
        pa.default_memory_pool().release_unused()


def _write_shared_file(
    spark: SparkSession, label: str, suffix: str, content: bytes
) -> str:
    path = files.qualify_path(spark, new_persistent_path(spark, label) + suffix)
    files.write_bytes(spark, path, content)
    return path


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Re-cut sorted batches so that no group lies in two of them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group = int(np.searchsorted(keys, keys[-1]))
        if last_group or (held and held[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*held, batch.slice(0, last_group)])
            held = []
        held.append(batch.slice(last_group))
    if held:
        yield pa.concat_batches(held)
