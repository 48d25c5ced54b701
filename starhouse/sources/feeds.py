"""Read and write CSV feeds with one header line per file, positional fields and no quoting.

Every data line must be either parsed or rejected. Spark's CSV reader cannot guarantee this,
because it skips blank lines and accepts numbers and dates that the feed format does not allow.
Files are therefore read as text, in parallel splits, and parsed with SQL expressions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from starhouse.functions.dates import date_from_text, timestamp_from_text
from starhouse.functions.sql import (
    with_columns,
    case_when,
    literal,
    quoted,
    filter_without_pushdown,
)
from starhouse.runtime import run_in_parallel
from starhouse.sources.schemas import BRONZE_SCHEMAS, Schema

# Maximum length of a string field, in characters.
MAX_TEXT_LENGTH = 50

REJECT_COLUMNS = ("file_path", "line_text", "reason")
IS_REJECTED_CONDITION = "reason IS NOT NULL"

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read data lines from a file or directory tree as ``file_path`` and ``line_text``."""
    return _drop_headers(spark.read.options(**_TEXT_OPTIONS).text(path))


def stream_lines(spark: SparkSession, folder: str, **options: str | int) -> DataFrame:
    """Stream data lines like ``read_lines``, passing ``options`` to Spark's file source."""
    return _drop_headers(
        spark.readStream.options(**_TEXT_OPTIONS, **options).text(folder)
    )


def _drop_headers(text_df: DataFrame) -> DataFrame:
    """Drop the first line of each file, regardless of content, without a shuffle or second scan.

    A task reads its splits sequentially, so the header is the first line it reads from a split
    that starts at byte offset 0.
    """

    def skip_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_path = ""
        for batch in filter(len, batches):
            first_split_paths = pc.if_else(batch["first_split"], batch["file_path"], "")
            previous_paths = pa.concat_arrays(
                [pa.array([last_path], first_split_paths.type), first_split_paths[:-1]]
            )
            is_header = pc.and_(
                batch["first_split"], pc.not_equal(first_split_paths, previous_paths)
            )
            last_path = first_split_paths[-1].as_py()
            yield batch.select(["file_path", "line_text"]).filter(pc.invert(is_header))

    with_metadata_df = text_df.selectExpr(
        "_metadata.file_path",
        "value AS line_text",
        "_metadata.file_block_start = 0 AS first_split",
    )
    return with_metadata_df.mapInArrow(
        skip_headers, "file_path string, line_text string"
    )


def parse_lines(lines: DataFrame, schema: Schema) -> DataFrame:
    """Parse lines into the schema's typed columns, populating reject columns for malformed lines.

    The reject reason is the first match among field_count, bad_value and too_long. Empty fields
    are parsed as null and are valid for any type.
    """
    strip_cr_expr = r"if(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text)"
    # Use a generator so split() runs once; otherwise a filter would inline it for every field.
    split_df = with_columns(lines, line_text=strip_cr_expr).selectExpr(
        "file_path",
        "line_text",
        f"explode(array(split(line_text, ',', {len(schema) + 1}))) AS _fields",
    )
    field_exprs = {
        name: f"get(_fields, {position})" for position, name in enumerate(schema)
    }
    typed_df = with_columns(
        split_df,
        **{
            name: _parse_field(field_exprs[name], dtype)
            for name, dtype in schema.items()
        },
    )

    string_columns = [name for name, dtype in schema.items() if dtype == "string"]
    non_string_columns = [name for name in schema if name not in string_columns]
    bad_value_conditions = [
        f"{field_exprs[name]} != '' AND {quoted(name)} IS NULL"
        for name in non_string_columns
    ]
    too_long_conditions = [
        f"length({quoted(name)}) > {MAX_TEXT_LENGTH}" for name in string_columns
    ]
    reason_expr = case_when(
        {
            "field_count": f"size(_fields) != {len(schema)}",
            "bad_value": " OR ".join(bad_value_conditions) or "false",
            "too_long": " OR ".join(too_long_conditions) or "false",
        }
    )
    return with_columns(typed_df, reason=reason_expr).selectExpr(
        *map(quoted, schema),
        *(
            f"if({IS_REJECTED_CONDITION}, {name}, NULL) AS {name}"
            for name in REJECT_COLUMNS
        ),
    )


def _parse_field(field_expr: str, dtype: str) -> str:
    match dtype:
        case "string":
            return f"if({field_expr} = '', NULL, {field_expr})"
        case "int" | "bigint":
            return rf"CASE WHEN {field_expr} RLIKE r'^-?[0-9]+\z' THEN try_cast({field_expr} AS {dtype}) END"
        case "date":
            return date_from_text(field_expr)
        case "timestamp_ntz":
            return timestamp_from_text(field_expr)
    raise ValueError(f"Feeds have no fields of type {dtype}")


def read_feed(
    spark: SparkSession, path: str, schema: Schema, strict: bool = False
) -> DataFrame:
    """Read a feed as raw typed rows. Drop malformed lines, or fail on them if ``strict``."""
    parsed_df = parse_lines(read_lines(spark, path), schema)
    error_message_expr = (
        "concat('Malformed line (', reason, ') in ', file_path, ': ', line_text)"
    )
    on_malformed_expr = f"raise_error({error_message_expr})" if strict else "false"
    return filter_without_pushdown(
        parsed_df, f"if({IS_REJECTED_CONDITION}, {on_malformed_expr}, true)"
    ).drop(*REJECT_COLUMNS)


def get_archived_lines(archive_df: DataFrame, feed: str) -> DataFrame:
    """Return one feed's data lines from an archive table with one row per source file line."""
    lines_df = archive_df.filter(f"feed = {literal(feed)} AND line_no != 1")
    return lines_df.selectExpr("file_path", "line_text")


def find_rejects(archive_df: DataFrame) -> DataFrame:
    """Return malformed lines from all six archived feeds, with feed, file path and reason."""
    reject_dfs = []
    for feed, schema in BRONZE_SCHEMAS.items():
        malformed_df = filter_without_pushdown(
            parse_lines(get_archived_lines(archive_df, feed), schema),
            IS_REJECTED_CONDITION,
        )
        reject_dfs.append(
            malformed_df.selectExpr(f"{literal(feed)} AS feed", *REJECT_COLUMNS)
        )
    return reduce(DataFrame.union, reject_dfs)


def write_feed(lines: DataFrame, folder: str, schema: Schema) -> None:
    """Write data lines to a new directory as one feed file per task, each with a header."""
    header = literal(",".join(schema))
    is_first_in_partition = (
        "monotonically_increasing_id() = shiftleft(bigint(spark_partition_id()), 33)"
    )
    text_df = with_columns(lines, _opens_file=is_first_in_partition).selectExpr(
        f"explode(if(_opens_file, array({header}, line_text), array(line_text)))"
    )
    text_df.write.option("maxRecordsPerFile", 0).text(folder, lineSep="\n")


def unpack_archive(archive_df: DataFrame, source_dir: str) -> None:
    """Write archived lines to ``source_dir`` as feed files, with one subdirectory per feed."""
    write_tasks = (
        partial(
            write_feed,
            get_archived_lines(archive_df, feed),
            f"{source_dir}/{feed}",
            schema,
        )
        for feed, schema in BRONZE_SCHEMAS.items()
    )
    run_in_parallel(archive_df.sparkSession, write_tasks)
