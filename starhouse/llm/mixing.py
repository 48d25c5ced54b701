"""Mix data sources to target weights and shard the result, implemented in pure Spark SQL.

Each source's documents are concatenated in a seeded random order, repeated until the source's
target is reached, and split into blocks. A binary tree then distributes the exact per-source block
quotas across shards: each node assigns its left child a multivariate hypergeometric sample of its
blocks. The result resembles a global shuffle of all blocks, although only counts are shuffled. Each
shard takes its own range of every source's permuted blocks and shuffles their documents locally.

Sizes are measured in words, and null text has size zero. Documents are never split, so a source
deviates from its target by at most half a document. Documents with no words are never sampled. A
null source is treated like any other. Every row counts as a separate document, even if it is a
duplicate or has no ID. Other columns pass through unchanged, and empty input produces an empty mix.

Sources can be of any size, but the table with one row per source must fit in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, greatest, lit, struct, xxhash64

from starhouse.functions.sql import (
    with_columns,
    literal,
    aliased_columns,
    null_safe_key,
)
from starhouse.llm.documents import LOCATOR_EXPR
from starhouse.llm.text import WORD_PATTERN
from starhouse.operators.joins import join_lookups, semi_join, anti_join
from starhouse.operators.ordering import rank_with_running_sum, add_surrogate_keys
from starhouse.runtime import stage, stage_with_metrics

BLOCK_WORDS = 4096
SHARD_WORDS = 1 << 19
MIN_SHARDS = 256

# A prime larger than any quota, so multiplying by it modulo the quota permutes a source's blocks.
_PRIME = 2**61 - 1
_SOURCE_KEY = null_safe_key("source")
_DOCUMENT_KEY = f"{LOCATOR_EXPR} || {_SOURCE_KEY}"


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a mix. It holds metadata only; no text has been shuffled yet.

    ``documents`` has ``doc_id``, ``source``, ``size``, ``source_size`` and ``target`` for every
    document. ``draws`` has one row for each time a document is sampled, with its ``epoch``,
    ``shard`` and ``position`` within the shard. Both identify documents by the ``serial`` surrogate
    key. ``shared`` lists the duplicate locators, or is None if there are none.
    """

    documents: DataFrame
    draws: DataFrame
    shared: DataFrame | None = None

    def report(self) -> DataFrame:
        """Return ``documents`` with the number of ``copies`` sampled and words ``taken``."""
        copy_counts_df = self.draws.groupBy("serial").agg(
            *aliased_columns(copies="count(*)")
        )
        joined_df = self.documents.join(copy_counts_df, "serial", "left").drop("serial")
        return with_columns(
            joined_df, copies="coalesce(copies, 0)", taken="size * coalesce(copies, 0)"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs`` once per draw, with each shard sorted in one partition."""
        keyed_df = docs.select(
            *aliased_columns(document="struct(*)", locator=_DOCUMENT_KEY)
        )
        disambiguated_df = _disambiguate_locators(keyed_df, self.shared)
        assignments_df = self.draws.select("locator", "shard", "position")
        sampled_df = join_lookups(disambiguated_df, ("locator", assignments_df)).filter(
            "shard IS NOT NULL"
        )
        sorted_df = sampled_df.repartition("shard").sortWithinPartitions(
            "shard", "position"
        )
        return sorted_df.select("document.*")


def weights_by_source(weights: Mapping[str | None, float]) -> Column:
    """Build a weight column from a mapping of source names. Unlisted sources get weight 0."""
    cases = (
        f"WHEN source <=> {literal(name)} THEN {weight}"
        for name, weight in weights.items()
    )
    return expr(f"CASE WHEN false THEN 0 {' '.join(cases)} ELSE 0 END")


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` round-robin to sources sorted by code point, with nulls last."""
    source_index = "row_number() OVER (ORDER BY source NULLS LAST) - 1"
    return expr(
        f"array({', '.join(map(literal, weights))})[({source_index}) % {len(weights)}]"
    )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    budget: float = 1.0,
    most_epochs: int = 3,
    shards: int | None = None,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the corpus word count, allocated to sources by ``weight``.

    ``weight`` is evaluated on a table with one row per ``source`` and its ``source_size``. Each
    target is capped at ``most_epochs`` times the source size, and the excess is redistributed to
    the other sources by weight. The result is deterministic for a given input and ``seed``,
    independent of partitioning.
    """
    word_counts_df = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "string(source) AS source",
        f"{_DOCUMENT_KEY} AS locator",
        f"bigint(regexp_count(coalesce(text, ''), {literal(WORD_PATTERN)})) AS size",
    )
    word_counts_df = stage(word_counts_df)
    duplicate_locators_df = _find_duplicate_locators(word_counts_df)
    sizes_df = _disambiguate_locators(word_counts_df, duplicate_locators_df)
    sources_df, metrics = stage_with_metrics(
        with_columns(
            _compute_source_targets(sizes_df, weight, budget, most_epochs),
            quota=f"ceil(target / {block_words})",
        ),
        words="coalesce(sum(target), 0)",
    )
    shards = shards or max(MIN_SHARDS, round(metrics["words"] / SHARD_WORDS))

    sort_keys = ["source", xxhash64(lit(seed), "locator"), "locator"]
    ranked_df, _ = rank_with_running_sum(
        sizes_df, sort_keys, "size", rank="serial", running="reached"
    )
    documents_df = join_lookups(
        with_columns(ranked_df, key=_SOURCE_KEY), ("key", sources_df.drop("source"))
    )

    # Assign each document to the block that contains its midpoint.
    midpoint = "epoch * source_size + reached - source_start - size / 2"
    epochs_df = with_columns(
        documents_df, epoch=f"explode(sequence(0, {most_epochs - 1}))"
    )
    sampled_df = with_columns(
        epochs_df.filter(f"size > 0 AND {midpoint} < target"),
        block=f"floor(({midpoint}) / {block_words})",
    )
    blocks_df = _permute_blocks(
        split_quotas(sources_df.select("key", "quota"), shards, seed), seed
    )
    shuffle_window = (
        f"PARTITION BY shard ORDER BY xxhash64({seed}, serial, epoch), serial, epoch"
    )
    draws_df = sampled_df.join(blocks_df, ["key", "block"]).selectExpr(
        "serial",
        "doc_id",
        "source",
        "epoch",
        "shard",
        f"row_number() OVER ({shuffle_window}) - 1 AS position",
        "locator",
    )
    metadata_df = documents_df.select(
        "serial", "doc_id", "source", "size", "source_size", "target"
    )
    return MixPlan(metadata_df, draws_df, duplicate_locators_df)


def split_quotas(quotas_df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Distribute each ``key``'s ``quota`` across shards so shard totals differ by at most one.

    Returns ``shard``, ``key``, ``quota`` and the assigned index range, given as a start index
    (``first``) and a length (``tickets``).
    """
    root_ranges = "sort_array(collect_list(struct(key, quota, 0L AS first, bigint(quota) AS tickets)))"
    nodes_df = quotas_df.filter("quota > 0").agg(*aliased_columns(held=root_ranges))
    nodes_df = nodes_df.selectExpr("0 AS shard", f"{shards} AS width", "held")
    for level in range((shards - 1).bit_length()):
        if level and level % 4 == 0:
            nodes_df = stage(
                nodes_df.repartition(min(2**level, _get_default_parallelism(nodes_df)))
            )
        nodes_df = _split_nodes(nodes_df, seed)
    return nodes_df.selectExpr("shard", "inline(held)")


def hypergeometric(population: str, successes: str, draws: str, seed: str) -> str:
    """Build a SQL expression that samples the number of successes in draws without replacement.

    Uses the Gumbel-max trick: it iterates over the outcomes, updates the log probability by
    recurrence, and picks the argmax after adding Gumbel noise. Outcomes more than ten standard
    deviations plus 20 from the mean are skipped; their combined probability is below 10^-12.
    """
    mean = f"(double({draws}) * {successes} / {population})"
    max_deviation = f"(10 * sqrt({mean} * (1 - {successes} / {population})) + 20)"
    lower_bound = f"greatest(0, {draws} + {successes} - {population}, floor({mean} - {max_deviation}))"
    upper_bound = f"least({draws}, {successes}, ceil({mean} + {max_deviation}))"
    uniform = f"(shiftrightunsigned(xxhash64({seed}, k), 12) + 0.5D) / {2**52}"
    noisy_log_prob = f"walk.weight - ln(-ln({uniform}))"
    pmf_ratio = f"double({successes} - k) * ({draws} - k) / (k + 1) / ({population} - {successes} - {draws} + k + 1)"
    return (
        f"aggregate(sequence({lower_bound}, {upper_bound}),"
        " named_struct('weight', 0D, 'best', double('-inf'), 'outcome', 0L),"
        f" (walk, k) -> named_struct('weight', walk.weight + ln({pmf_ratio}),"
        f" 'best', greatest(walk.best, {noisy_log_prob}),"
        f" 'outcome', if({noisy_log_prob} > walk.best, k, walk.outcome)), walk -> walk.outcome)"
    )


def _find_duplicate_locators(df: DataFrame) -> DataFrame | None:
    duplicates_df = df.groupBy("locator").count().filter("count > 1").select("locator")
    staged_df, metrics = stage_with_metrics(duplicates_df, locators="count(*)")
    return staged_df if metrics["locators"] else None


def _disambiguate_locators(
    df: DataFrame, duplicate_locators_df: DataFrame | None
) -> DataFrame:
    """Prefix duplicate locators with sequence numbers that are stable across scans."""
    if duplicate_locators_df is None:
        return df
    row_hash = xxhash64(struct(*df.columns).cast("string"))
    duplicates_df = add_surrogate_keys(
        semi_join(df, duplicate_locators_df), ["locator", row_hash], "twin"
    )
    rekeyed_df = with_columns(duplicates_df, locator="twin || '#' || locator").drop(
        "twin"
    )
    return anti_join(df, duplicate_locators_df).unionByName(rekeyed_df)


def _compute_source_targets(
    sizes_df: DataFrame, weight: Column, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    Sources reach their caps in order of cap-to-weight ratio. Assuming that all sources before a
    given one are capped yields a candidate words-per-weight level for the rest, and the true level
    is the maximum candidate. The unpartitioned windows only process one row per source.
    """
    sources_df = sizes_df.groupBy("source").agg(
        *aliased_columns(source_size="sum(size)")
    )
    weighted_df = with_columns(
        sources_df.withColumn("weight", greatest(weight.cast("double"), lit(0.0))),
        key=_SOURCE_KEY,
        cap=f"if(weight > 0, {max_epochs} * source_size, 0)",
        source_start="sum(source_size) OVER (ORDER BY source) - source_size",
    )
    fill_order = "ORDER BY try_divide(cap, weight), source"
    preceding_caps = f"sum(cap) OVER ({fill_order}) - cap"
    remaining_weight = f"sum(weight) OVER ({fill_order} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    word_budget = f"{literal(float(budget))} * sum(source_size) OVER ()"
    levels_df = with_columns(
        weighted_df,
        level=f"try_divide({word_budget} - ({preceding_caps}), {remaining_weight})",
    )
    return levels_df.selectExpr(
        "key",
        "source",
        "source_size",
        "source_start",
        "least(double(cap), weight * max(level) OVER ()) AS target",
    )


def _split_nodes(nodes_df: DataFrame, seed: int) -> DataFrame:
    """Split each node in two, sampling the left child source by source without replacement."""
    total = "aggregate(held, 0L, (total, part) -> total + part.tickets)"
    left_width = "int(width div 2)"
    sample_expr = hypergeometric(
        "urn.total", "part.tickets", "urn.wanted", f"{seed}, shard, width, part.key"
    )
    left_counts = (
        f"aggregate(held, named_struct('total', {total},"
        f" 'wanted', {total}::decimal(20) * {left_width} div width, 'drawn', array_repeat(0L, 0)),"
        f" (urn, part) -> transform(array({sample_expr}), n -> named_struct("
        "'total', urn.total - part.tickets, 'wanted', urn.wanted - n,"
        " 'drawn', array_append(urn.drawn, n)))[0], urn -> urn.drawn)"
    )

    def build_child_expr(shard: str, width: str, start: str, length: str) -> str:
        range_struct = (
            f"struct(part.key, part.quota, {start} AS first, {length} AS tickets)"
        )
        ranges = f"filter(zip_with(held, drawn, (part, n) -> {range_struct}), part -> part.tickets > 0)"
        return f"struct({shard} AS shard, {width} AS width, {ranges} AS held)"

    children = (
        build_child_expr("shard", left_width, "part.first", "n"),
        build_child_expr(
            f"shard + {left_width}",
            f"width - {left_width}",
            "part.first + n",
            "part.tickets - n",
        ),
    )
    return with_columns(nodes_df, drawn=left_counts).selectExpr(
        f"inline(filter(array({', '.join(children)}), node -> size(node.held) > 0))"
    )


def _permute_blocks(ranges_df: DataFrame, seed: int) -> DataFrame:
    """Map each index in the assigned ranges to a ``block`` by a per-source affine permutation."""
    indices_df = with_columns(
        ranges_df, ticket="explode(sequence(first, first + tickets - 1))"
    )
    shifted_index = f"(ticket + pmod(xxhash64({seed}, key), quota))::decimal(18)"
    return indices_df.selectExpr(
        "key", f"bigint({shifted_index} * {_PRIME}BD % quota) AS block", "shard"
    )


def _get_default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism
