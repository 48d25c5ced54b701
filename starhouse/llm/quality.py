"""Document quality classifier using gradient-boosted trees over text statistics only.

The model is trained on a bounded sample of labelled documents. Scoring is a single pass with no
shuffle. Null or empty texts have all-zero features and are scored normally, and identical texts get
identical scores. Texts are never truncated. Duplicate rows and null ids are preserved, other columns
do not affect the score, and empty input produces empty output.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col

from starhouse.functions.sql import aliased_columns
from starhouse.llm.arrays import RaggedArray, find_true_runs
from starhouse.llm.boosting import BoostingParams, Forest, fit_forest
from starhouse.llm.documents import sample_by_hash, select_id_and_text
from starhouse.llm.tasks import Columns, map_slices, ship_library, slices
from starhouse.llm.text import (
    hash_spans,
    is_space,
    ascii_lower,
    ngram_hashes,
    to_terminated_bytes,
    in_char_range,
)
from starhouse.runtime import stage

MAX_TRAINING_ROWS = 50_000
QUALITY_THRESHOLD = 0.3


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Train a classifier for ``labels.quality`` on a hash sample of at most ``max_rows`` documents.

    Labels other than 0 and 1, and labels with no matching document, are ignored. Conflicting labels
    for a document resolve to 0. If there are no labels, the model scores every document 0.5.
    """
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(*aliased_columns(label="int(min(quality))"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = sample_by_hash(stage(valid_labels), max_rows, params.seed)
    labelled_docs = select_id_and_text(docs).join(broadcast(sampled_labels), "doc_id")
    examples_df = map_slices(
        labelled_docs,
        _build_training_examples,
        "doc_id bigint, statistics binary, label int",
    )
    # Resample because duplicate ids can fan out the join. The fixed order also makes training reproducible.
    examples = sample_by_hash(stage(examples_df), max_rows).toArrow()
    features = RaggedArray.from_binary(
        examples["statistics"].combine_chunks(), np.float64
    ).values
    features = features.reshape(len(examples), len(features) // max(1, len(examples)))
    return fit_forest(features, examples["label"].to_numpy(), params)


def score_quality(docs: DataFrame, forest: Forest) -> DataFrame:
    """Return ``doc_id`` and ``score``, the predicted probability of label 1, for each row."""
    return docs.select("doc_id", _build_score_column(docs, forest).alias("score"))


def drop_low_quality(
    docs: DataFrame, forest: Forest, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, preserving all columns."""
    return docs.filter(_build_score_column(docs, forest) >= threshold)


def compute_document_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute length, character-class and repetition features, keyed by name with one value per text."""
    data, offsets = to_terminated_bytes(texts)
    spaces = is_space(data)
    newlines = data == ord("\n")
    text_sizes = np.diff(offsets) - 1
    words, word_sizes = _units(ascii_lower(data), offsets, ~spaces)
    lines, line_sizes = _units(data, offsets, ~newlines)
    distinct_words, word_counts = words.tally()
    _, bigrams, _, _, five_grams = (
        RaggedArray(ngrams, words.offsets) for ngrams in ngram_hashes(words, 5)
    )
    distinct_bigrams, bigram_counts = bigrams.tally()

    uppercase = in_char_range(data, "A", "Z")
    digits = in_char_range(data, "0", "9")
    non_ascii = data >= 0x80
    letters = uppercase | in_char_range(data, "a", "z") | non_ascii
    periods = data == ord(".")
    commas = data == ord(",")
    exclamation_or_question = (data == ord("!")) | (data == ord("?"))
    symbols = ~(letters | digits | spaces | periods | commas | exclamation_or_question)

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

    def per_word(totals: np.ndarray) -> np.ndarray:
        return _safe_ratio(totals, words.lengths)

    return {
        "bytes": text_sizes,
        "words": words.lengths,
        "lines": lines.lengths,
        "upper_case_share": _safe_ratio(count_per_text(uppercase), text_sizes),
        "digit_share": _safe_ratio(count_per_text(digits), text_sizes),
        "non_ascii_share": _safe_ratio(count_per_text(non_ascii), text_sizes),
        "symbol_share": _safe_ratio(count_per_text(symbols), text_sizes),
        "symbols_per_word": per_word(count_per_text(symbols | exclamation_or_question)),
        "stops_per_word": per_word(count_per_text(periods)),
        "commas_per_word": per_word(count_per_text(commas)),
        "shouts_per_word": per_word(count_per_text(exclamation_or_question)),
        "words_ending_in_a_letter": per_word(count_per_text(letters[:-1] & spaces[1:])),
        "mean_word_bytes": per_word(word_sizes.reduce()),
        "longest_word_bytes": word_sizes.reduce(np.maximum),
        "short_word_share": per_word(word_sizes.keep(word_sizes.values <= 3).lengths),
        "distinct_word_share": per_word(distinct_words.lengths),
        "top_word_share": per_word(word_counts.reduce(np.maximum)),
        "distinct_pair_share": per_word(distinct_bigrams.lengths),
        "top_pair_share": per_word(bigram_counts.reduce(np.maximum)),
        "distinct_five_gram_share": per_word(five_grams.tally()[0].lengths),
        "mean_line_bytes": _safe_ratio(line_sizes.reduce(), lines.lengths),
        "short_line_share": _safe_ratio(
            line_sizes.keep(line_sizes.values < 30).lengths, lines.lengths
        ),
        "distinct_line_share": _safe_ratio(lines.tally()[0].lengths, lines.lengths),
        "lines_ending_in_a_stop": _safe_ratio(
            count_per_text(periods[:-1] & newlines[1:]), lines.lengths
        ),
    }


def _units(
    data: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> tuple[RaggedArray, RaggedArray]:
    """Return the hashes and sizes of each text's maximal runs of bytes where ``mask`` is true."""
    starts, ends = find_true_runs(mask)
    run_offsets = np.searchsorted(starts, offsets)
    sizes = ends - starts
    return RaggedArray(hash_spans(data, starts, sizes), run_offsets), RaggedArray(
        sizes, run_offsets
    )


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_document_statistics(texts).values()))


def _build_training_examples(batch: pa.RecordBatch) -> Columns:
    features = _build_feature_matrix(batch["text"])
    return batch["doc_id"], [row.tobytes() for row in features], batch["label"]


def _build_score_column(docs: DataFrame, forest: Forest) -> Column:
    ship_library(docs.sparkSession)

    @arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        batches = slices(pa.record_batch({"text": texts}))
        scores = [
            forest.predict(_build_feature_matrix(batch["text"])) for batch in batches
        ]
        return pa.array(np.concatenate([np.zeros(0), *scores]))

    return quality_score(col("text").cast("string"))
