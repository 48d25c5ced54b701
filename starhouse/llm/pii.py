"""PII detection and redaction using regex patterns and a skip-chain conditional random field.

The patterns detect 'email', 'ip', 'card' and 'phone' spans, which are always retained. The tagger
adds 'name', 'secret' and 'identifier' spans. Its skip edges propagate evidence between similar
mentions, so a name that appears once with a title is also detected without one, and a phone number
is also detected in other formats.

Each document is tagged independently and in full, in a single pass with no shuffle. A null or empty
text has no spans, and identical texts have identical spans. Duplicate rows and null ids are
preserved, other columns do not affect detection, and empty input produces an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast

from starhouse.llm.documents import sample_by_hash, select_id_and_text
from starhouse.llm.pii_examples import generate_synthetic_examples
from starhouse.llm.pii_graph import FEATURE_COUNT, find_covering_span, find_mentions
from starhouse.llm.pii_patterns import Span, find_pattern_spans
from starhouse.llm.skip_chain import CHAIN, SkipChain, fit_skip_chain
from starhouse.llm.tasks import Columns, map_slices, ship_library, slices

LABELS = ("outside", "name", "secret", "identifier")
MAX_TRAINING_DOCUMENTS = 400
MAX_TRAINING_TEXT_LENGTH = 4000

_SPAN_SCHEMA = "doc_id bigint, spans array<struct<kind: string, start: int, end: int>>"


def fit_tagger(examples: Iterable[tuple[str, Sequence[Span]]]) -> SkipChain:
    """Train a tagger on texts and their annotated spans, labelling pattern matches as identifiers."""
    texts, annotations = zip(*examples)
    pattern_spans = find_pattern_spans(pa.array(texts))
    mentions = find_mentions(pa.array(texts), pattern_spans)
    identifier_label = LABELS.index("identifier")
    span_labels = [
        LABELS.index(span.kind) if span.kind in LABELS else identifier_label
        for spans in annotations
        for span in spans
    ]
    span_indices = find_covering_span(
        annotations, mentions.rows, mentions.starts, mentions.ends
    )
    labels = np.where(
        mentions.matched, identifier_label, np.array([*span_labels, 0])[span_indices]
    )
    return fit_skip_chain(mentions.graph, labels, FEATURE_COUNT, len(LABELS))


def fit_tagger_on_synthetic_data(
    docs: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS, seed: int = 0
) -> SkipChain:
    """Sample ``max_documents`` texts, inject synthetic PII into the short ones and train on them."""
    sampled_ids = sample_by_hash(docs.select("doc_id"), max_documents, seed)
    sampled_docs = select_id_and_text(docs).join(
        broadcast(sampled_ids), "doc_id", "left_semi"
    )
    short_docs = sampled_docs.filter(f"length(text) <= {MAX_TRAINING_TEXT_LENGTH}")
    base_texts = [
        row.text
        for row in short_docs.orderBy("doc_id", "text").limit(max_documents).collect()
    ]
    return fit_tagger(generate_synthetic_examples(base_texts, max_documents, seed))


def detect_pii(docs: DataFrame, tagger: SkipChain) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` in code points, ordered by start, then kind."""
    return map_slices(
        select_id_and_text(docs), partial(_tag_batch, tagger=tagger), _SPAN_SCHEMA
    )


def redact(docs: DataFrame, tagger: SkipChain) -> DataFrame:
    """Replace each PII span in ``text`` with its kind, e.g. '[email]'. Null texts stay null."""
    ship_library(docs.sparkSession)

    @arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        results = []
        for batch_slice in slices(pa.record_batch({"text": texts})):
            spans = tag_texts(batch_slice["text"].fill_null(""), tagger)
            results += map(_replace_spans, batch_slice["text"].to_pylist(), spans)
        return pa.array(results, pa.string())

    return docs.withColumn("text", redact_udf("text"))


def tag_texts(texts: pa.Array, tagger: SkipChain) -> list[list[Span]]:
    """Return the PII spans in each text, merging adjacent tokens that have the same label."""
    if len(tagger.unary) != FEATURE_COUNT:
        raise ValueError("This tagger was fitted on other features; fit it again.")
    spans = find_pattern_spans(texts)
    mentions = find_mentions(texts, spans)
    graph = mentions.graph
    labels = np.where(mentions.matched, 0, tagger.marginals(graph)[0].argmax(axis=1))
    continues_span = np.zeros(len(labels) + 1, bool)
    chain_targets = graph.targets[graph.kinds == CHAIN]
    continues_span[chain_targets] = labels[chain_targets] == labels[chain_targets - 1]
    first_tokens = np.flatnonzero((labels > 0) & ~continues_span[:-1])
    last_tokens = np.flatnonzero((labels > 0) & ~continues_span[1:])
    for first, last in zip(first_tokens, last_tokens):
        tagged_span = Span(
            LABELS[labels[first]], int(mentions.starts[first]), int(mentions.ends[last])
        )
        spans[mentions.rows[first]].append(tagged_span)
    return [sorted(row_spans, key=lambda span: span.start) for row_spans in spans]


def _tag_batch(batch: pa.RecordBatch, tagger: SkipChain) -> Columns:
    return batch["doc_id"], tag_texts(batch["text"], tagger)


def _replace_spans(text: str | None, spans: Sequence[Span]) -> str | None:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += (text[cursor : span.start], f"[{span.kind}]")
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]]) if spans else text
