"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the output of the previous stage and the input table directory. Its
result is written as Parquet to shared storage and read back, so losing an executor recomputes at
most part of one stage. Every stage except the last preserves the input schema.

Null text is treated as empty, a null source is treated as a separate source, and null ids rank last
when choosing which document to keep. Texts are never truncated. Duplicate rows get the same result
in the first stage and are deduplicated in the second. Documents with no words are dropped during
source mixing. Empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starhouse.llm import exact_dedup, mixing, near_dedup, packing, quality, queries
from starhouse.runtime import scratch_scope, session_builder, stage


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in ``sf_dir``."""
    return quality.drop_low_quality(docs, queries.fit_quality_model(docs, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text match."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, at 80% similarity of five-word shingles."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match the target source weights."""
    return mixing.mix_sources(
        docs, mixing.cyclic_weights(queries.SOURCE_WEIGHTS)
    ).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and split them into sequence chunks, separating repeated documents."""
    chunks = packing.pack_documents(
        docs, queries.find_tokenizer_file(), queries.EOS_TOKEN_ID, separate_repeats=True
    )
    return chunks.selectExpr("*", "crc32(ids) AS ids_crc32")


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write its padded training sequences."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args(argv)
    spark = session_builder().getOrCreate()
    with scratch_scope(spark):
        sequences = packing.assemble_sequences(
            run(spark, args.tables), pad_id=queries.EOS_TOKEN_ID
        )
        sequences.write.parquet(args.output)


if __name__ == "__main__":
    main()
