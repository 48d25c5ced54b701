"""Test that results are unchanged when tasks fail after producing output and are retried."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark import TaskContext

from starhouse.llm import (
    exact_dedup,
    lm_scoring,
    mixing,
    near_dedup,
    packing,
    substring_dedup,
)
from starhouse.llm.queries import find_tokenizer_file
from tests.llm.corpus import documents, numbered, random_text
from tests.support import assert_rows_equal

OPERATORS = {
    "exact": exact_dedup.exact_duplicates,
    "near": near_dedup.near_duplicates,
    "substring": partial(substring_dedup.remove_repeats, min_length=50),
    "scoring": lm_scoring.score_documents,
    "mixing": lambda df: mixing.mix_sources(
        df, mixing.cyclic_weights([1]), shards=2
    ).draws,
    "packing": lambda df: packing.pack_documents(df, find_tokenizer_file(), end_id=1),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retry_does_not_change_results(spark, name):
    def fail_on_first_attempt(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() == 1
        ):
            raise RuntimeError("made-up fault")

    docs_df = documents(
        spark, numbered(f"{random_text(n % 20, 80)} {n % 30}" for n in range(90))
    )
    docs_df = docs_df.select("doc_id", "text", "source")
    retried_df = OPERATORS[name](
        docs_df.mapInArrow(fail_on_first_attempt, docs_df.schema)
    )
    assert_rows_equal(retried_df, OPERATORS[name](docs_df).collect())
