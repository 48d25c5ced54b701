"""Near-duplicate clustering using a Chosen Path similarity join over word shingles.

Documents with identical shingle sets are deduplicated first. The remaining sets descend random
trees, branching on selected MinHash tokens. Within a small node all sketches are compared, and the
candidates are verified against their full shingle sets. There are therefore no false positives, and
false negatives occur only with the small probability documented in ``ChosenPath``. Each task emits
a spanning forest rather than all pairs.

A large node is split further using fresh sketches and enough new trees to keep that probability
small at any depth. Branching alone would never split a large cluster of near duplicates, so a large
node is first compared in random chunks. Every chunk includes the node's most central set, which may
be the only set the duplicates are similar to. The node's largest component then needs no internal
comparisons: once few other sets remain, they are compared with that component chunk by chunk.

A null text, or one with no words, has an empty shingle set and matches nothing. Any other text is
shingled without truncation and matches its duplicate rows. Only ``doc_id`` and ``text`` affect the
clustering, and empty input produces an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from starhouse.functions.sql import with_columns, aliased_columns
from starhouse.llm.arrays import RaggedArray, mix64, concat_ranges, run_offsets
from starhouse.llm.chosen_path import ChosenPath, union_components
from starhouse.llm.documents import LOCATOR_EXPR, select_id_and_text
from starhouse.llm.tasks import Columns, map_groups, map_partitions, map_slices, slices
from starhouse.llm.text import shingle_sets
from starhouse.operators.components import connected_components
from starhouse.operators.joins import join_lookups
from starhouse.operators.ordering import add_unique_keys
from starhouse.runtime import stage, stage_with_metrics

SHINGLE_WORDS = 5

# Per-task limits: sets per leaf, shingles per block of a candidate group, and edges.
LEAF_SIZE = 256
GROUP_SHINGLES = 1_000_000
LINKS_PER_TASK = 2_000_000

# Nodes near the root hold much of the corpus, so descend several levels between shuffles.
_INITIAL_LEVELS = 3
_SUBSEQUENT_LEVELS = 5
# Linking shuffles the texts while branching only sketches them, so link less often.
_ROUNDS_PER_LINK_STEP = 3
# Most trees find the same small groups, so merge those that share their first set for verification.
_MERGED_GROUP_SIZE = 64
_MEMBER_COLUMNS = ("id", "locator", "n_shingles", "sketch")
_DOC_ID_ORDER = "doc_id IS NULL, doc_id"


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    trees: ChosenPath = ChosenPath(),
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    ``component_id`` is the smallest id in the row's connected component, with nulls sorted last.
    Exactly one row with that id is kept, even if the id is duplicated.
    """
    return _classify_documents(docs, shingle_words, trees, leaf_size).drop("locator")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    trees: ChosenPath = ChosenPath(),
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Return the rows that ``near_duplicates`` marks as kept, with all their original columns."""
    by_locator = _classify_documents(docs, shingle_words, trees, leaf_size).groupBy(
        "locator"
    )
    keep_flags = by_locator.agg(
        *aliased_columns(all_stay="bool_and(kept)", one_stays="bool_or(kept)")
    )
    duplicates, metrics = stage_with_metrics(
        keep_flags.filter("NOT all_stay"), twins="bool_or(one_stays)"
    )
    keyed_docs = docs.selectExpr("struct(*) AS document", f"{LOCATOR_EXPR} AS locator")
    flagged_docs = join_lookups(keyed_docs, ("locator", duplicates.drop("all_stay")))
    deduplicated = flagged_docs.filter("one_stays IS NULL")
    if metrics["twins"]:
        deduplicated = deduplicated.unionByName(
            flagged_docs.filter("one_stays").dropDuplicates(["locator"])
        )
    return deduplicated.select("document.*")


def _classify_documents(
    docs: DataFrame, shingle_words: int, trees: ChosenPath, leaf_size: int
) -> DataFrame:
    texts = with_columns(select_id_and_text(docs), locator=LOCATOR_EXPR)
    schema = (
        "doc_id bigint, locator string, n_shingles bigint, digest binary, sketch binary"
    )
    sketch_fn = partial(_compute_sketches, width=shingle_words, trees=trees)
    sketched_docs = add_unique_keys(map_slices(texts, sketch_fn, schema), "row")

    first_row_expr = (
        f"min(struct({_DOC_ID_ORDER}, row AS id, locator, n_shingles, sketch))"
    )
    last_duplicate_expr = f"-min(struct({_DOC_ID_ORDER}, -row AS negated)).negated"
    unique_sets, metrics = stage_with_metrics(
        sketched_docs.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(*aliased_columns(first=first_row_expr, twin=last_duplicate_expr))
        .select(
            "digest",
            "twin",
            "first.doc_id",
            *(f"first.{name}" for name in _MEMBER_COLUMNS),
        ),
        twins="count_if(twin != id)",
    )
    join = _SimilarityJoin(
        texts, shingle_words, trees, leaf_size, repeated_rows=bool(metrics["twins"])
    )
    representatives = _assign_representatives(
        unique_sets, join.classes(unique_sets.select(*_MEMBER_COLUMNS))
    )
    return sketched_docs.join(representatives, "digest", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "if(leader IS NULL, doc_id, leader.doc_id) AS component_id",
        "coalesce(row = leader.id, true) AS kept",
        "locator",
    )


def _assign_representatives(sets: DataFrame, components: DataFrame) -> DataFrame:
    """Map each set's ``digest`` to its component's ``leader``. An unmatched set is its own leader."""
    sort_key = "struct(doc_id IS NULL AS unnamed, doc_id, id)"
    leaders = (
        sets.join(components, "id")
        .groupBy("label")
        .agg(*aliased_columns(leader=f"min({sort_key})"))
    )
    with_leaders = sets.join(components.join(stage(leaders), "label"), "id", "left")
    return with_leaders.selectExpr("digest", f"coalesce(leader, {sort_key}) AS leader")


class _SimilarityJoin:
    """Distributed similarity join. A member is a shingle set assigned to a node, without its text."""

    def __init__(
        self,
        texts: DataFrame,
        shingle_words: int,
        trees: ChosenPath,
        leaf_size: int,
        repeated_rows: bool,
    ):
        self._texts = texts.select("locator", "text")
        self._shingle_words = shingle_words
        self._trees = trees
        self._leaf_size = leaf_size
        self._repeated_rows = repeated_rows

    def classes(self, sets: DataFrame) -> DataFrame:
        """Return the ``id`` and connected component ``label`` of each set that has a match."""
        root_literals = ", ".join(f"{root}L" for root in self._trees.roots())
        with_roots = sets.selectExpr("id", "sketch", f"array({root_literals}) AS nodes")
        assignments = self._branch(with_roots, _INITIAL_LEVELS)
        node_sizes = (
            assignments.groupBy("node")
            .agg(*aliased_columns(size="count(*)"))
            .filter("size > 1")
        )
        node_sizes, metrics = stage_with_metrics(
            node_sizes, large=f"count_if(size > {self._leaf_size})"
        )
        members = stage(assignments.join(node_sizes, "node").join(sets, "id"))

        leaf_members = members.filter(f"size <= {self._leaf_size}")
        leaf_dfs = [leaf_members.selectExpr("node AS leaf", *_MEMBER_COLUMNS)]
        edge_dfs = []
        if metrics["large"]:
            split_leaf_dfs, edge_dfs = self._divide(
                members.filter(f"size > {self._leaf_size}")
            )
            leaf_dfs += split_leaf_dfs
        edge_dfs.append(
            self._compare(reduce(DataFrame.union, leaf_dfs), _MERGED_GROUP_SIZE)
        )
        return _find_connected_components(edge_dfs)

    def _divide(self, members: DataFrame) -> tuple[list[DataFrame], list[DataFrame]]:
        """Link and branch large nodes until only leaves remain. Return the leaves and the edges."""
        leaf_dfs, edge_dfs = [], []
        tree_schedule = self._trees.regrowth(_INITIAL_LEVELS, _SUBSEQUENT_LEVELS)
        for iteration in count():
            if iteration % _ROUNDS_PER_LINK_STEP == 0:
                with_centres = members.join(
                    stage(_select_node_centres(members)), "node"
                )
                chunks = self._leaves(
                    with_centres, "size", in_every_chunk="id = centre"
                )
                # Disable merging: groups that start with a centre would recombine its chunks.
                edge_dfs.append(self._compare(chunks, merged_size=0))
                labelled = members.drop("label").join(
                    _find_connected_components(edge_dfs), "id", "left"
                )
                members = with_columns(labelled, label="coalesce(label, id)")
            else:
                members = self._branch(
                    self._replant(members, *next(tree_schedule)), _SUBSEQUENT_LEVELS
                )
            members = stage(members.select("node", "label", *_MEMBER_COLUMNS))
            node_stats, metrics = stage_with_metrics(
                _compute_node_stats(members),
                large=f"count_if(size - main_size > {self._leaf_size})",
            )
            with_stats = members.join(node_stats.filter("size > main_size"), "node")
            leaf_members = with_stats.filter(f"size - main_size <= {self._leaf_size}")
            leaf_dfs.append(
                self._leaves(
                    leaf_members, "main_size", in_every_chunk="label != main_label"
                )
            )
            members = with_stats.filter(f"size - main_size > {self._leaf_size}")
            if not metrics["large"]:
                return leaf_dfs, edge_dfs

    def _replant(
        self, members: DataFrame, trees: ChosenPath, trees_per_node: int
    ) -> DataFrame:
        """Recompute member sketches with new ``trees`` and set ``nodes`` to the new roots."""
        texts = self._with_texts(stage(members.select("locator", "id").distinct()))
        sketch_fn = partial(_recompute_sketches, width=self._shingle_words, trees=trees)
        new_sketches = map_slices(
            texts.select("id", "text"), sketch_fn, "id bigint, sketch binary"
        )
        roots_expr = f"transform(sequence(1, {trees_per_node}), tree -> xxhash64(node, tree)) AS nodes"
        return (
            members.drop("sketch")
            .join(new_sketches, "id")
            .selectExpr(roots_expr, "label", *_MEMBER_COLUMNS)
        )

    def _branch(self, members: DataFrame, levels: int) -> DataFrame:
        """Descend ``levels`` levels from each member's ``nodes``, with one row per ``node`` reached."""
        passthrough_cols = (
            ["label", *_MEMBER_COLUMNS] if "label" in members.columns else ["id"]
        )
        schema = ", ".join(
            f"{name} {dtype}" for name, dtype in members.select(passthrough_cols).dtypes
        )
        descend_fn = partial(
            _descend_trees, trees=self._trees, levels=levels, carried=passthrough_cols
        )
        return map_slices(members, descend_fn, f"node bigint, {schema}")

    def _leaves(
        self, members: DataFrame, size_col: str, in_every_chunk: str
    ) -> DataFrame:
        """Hash each node's members into chunks, replicating those that match ``in_every_chunk``."""
        num_chunks = f"ceil({size_col} / {self._leaf_size})"
        hashed_chunk = f"array(pmod(xxhash64(node, id), {num_chunks}))"
        chunk_expr = f"explode(if({in_every_chunk}, sequence(0, {num_chunks} - 1), {hashed_chunk}))"
        chunked = with_columns(members, chunk=chunk_expr)
        return chunked.selectExpr("xxhash64(node, chunk) AS leaf", *_MEMBER_COLUMNS)

    def _with_texts(self, set_keys: DataFrame) -> DataFrame:
        """Join ``text`` onto staged rows that each identify a set by ``locator`` and ``id``."""
        joined = join_lookups(self._texts, ("locator", set_keys)).filter(
            "id IS NOT NULL"
        )
        return joined.distinct() if self._repeated_rows else joined

    def _compare(self, leaves: DataFrame, merged_size: int) -> DataFrame:
        """Return edges spanning each leaf's similar sets. Only candidate texts are shuffled."""
        candidate_fn = partial(
            _find_candidate_groups,
            trees=self._trees,
            group_shingles=GROUP_SHINGLES,
            merged_size=merged_size,
        )
        candidates = map_groups(
            leaves, "leaf", candidate_fn, "group bigint, id bigint, locator string"
        )
        set_keys = stage(
            candidates.groupBy("locator", "id").agg(
                *aliased_columns(groups="collect_set(group)")
            )
        )
        candidate_texts = self._with_texts(set_keys).selectExpr(
            "explode(groups) AS group", "id", "text"
        )
        verify_fn = partial(
            _verify_candidates, width=self._shingle_words, trees=self._trees
        )
        return stage(
            map_groups(candidate_texts, "group", verify_fn, "id bigint, label bigint")
        )


def _select_node_centres(members: DataFrame) -> DataFrame:
    """Select each node's ``centre``: the member whose nodes have the largest total size."""
    centrality = members.groupBy("id").agg(
        *aliased_columns(met="sum(size)", nodes="collect_list(node)")
    )
    candidates = centrality.selectExpr("explode(nodes) AS node", "met", "id")
    return candidates.groupBy("node").agg(
        *aliased_columns(centre="max(struct(met, id)).id")
    )


def _compute_node_stats(members: DataFrame) -> DataFrame:
    """Return each node's ``size``, and its largest component's ``main_label`` and ``main_size``."""
    label_counts = members.groupBy("node", "label").count()
    nodes = label_counts.groupBy("node").agg(
        *aliased_columns(size="sum(count)", main="max(struct(count, label))")
    )
    return nodes.selectExpr(
        "node", "size", "main.count AS main_size", "main.label AS main_label"
    )


def _find_connected_components(edge_dfs: list[DataFrame]) -> DataFrame:
    """Label ids by component: contract bounded edge partitions to star graphs, then merge them."""
    edges = reduce(DataFrame.union, edge_dfs)
    num_partitions = 1 + edges.count() // LINKS_PER_TASK
    stars = stage(
        map_partitions(
            edges.repartition(num_partitions),
            _contract_edges,
            "id bigint, label bigint",
        )
    )
    return (
        connected_components(stars).toDF("id", "label") if num_partitions > 1 else stars
    )


def _decode_sketches(batch: pa.RecordBatch) -> np.ndarray:
    return RaggedArray.from_binary(batch["sketch"], np.uint16).values.reshape(
        batch.num_rows, -1
    )


def _compute_sketches(batch: pa.RecordBatch, width: int, trees: ChosenPath) -> Columns:
    sets = shingle_sets(batch["text"], width)
    digests = [xxhash.xxh3_128_digest(sets.at(row)) for row in range(sets.size)]
    sketches = [row.tobytes() for row in trees.sketch(sets)]
    return batch["doc_id"], batch["locator"], sets.lengths, digests, sketches


def _recompute_sketches(
    batch: pa.RecordBatch, width: int, trees: ChosenPath
) -> Columns:
    return batch["id"], [
        row.tobytes() for row in trees.sketch(shingle_sets(batch["text"], width))
    ]


def _descend_trees(
    batch: pa.RecordBatch, trees: ChosenPath, levels: int, carried: list[str]
) -> Columns:
    row_indices = np.repeat(
        np.arange(batch.num_rows), batch["nodes"].value_lengths().to_numpy()
    )
    start_nodes = batch["nodes"].flatten().to_numpy()
    path_indices, nodes = trees.branch(
        _decode_sketches(batch)[row_indices], start_nodes, levels
    )
    return nodes, *batch.select(carried).take(row_indices[path_indices]).columns


def _find_candidate_groups(
    batch: pa.RecordBatch, trees: ChosenPath, group_shingles: int, merged_size: int
) -> Columns:
    """Group each leaf's sets by sketch similarity, splitting oversized groups into block pairs."""
    batch = batch.sort_by([("leaf", "ascending"), ("id", "ascending")])
    leaves = batch["leaf"].to_numpy()
    ids = batch["id"].to_numpy()
    labels = trees.screen(leaves, _decode_sketches(batch))
    group_sizes = np.bincount(labels)[labels]
    shingle_counts = np.bincount(labels, batch["n_shingles"])[labels]
    num_blocks = np.minimum(
        np.ceil(shingle_counts / group_shingles).astype(np.int64), group_sizes - 1
    )
    group_ids = (
        np.where((group_sizes <= merged_size) & (num_blocks == 1), 0, leaves)
        ^ ids[labels]
    )

    rows = np.repeat(np.arange(len(ids)), num_blocks)
    other_block = concat_ranges(0, num_blocks)
    own_block = np.argsort(np.argsort(labels, kind="stable"))[rows] % num_blocks[rows]
    pair_ids = np.minimum(own_block, other_block) * num_blocks[rows] + np.maximum(
        own_block, other_block
    )
    return (
        group_ids[rows] ^ mix64(pair_ids).view(np.int64),
        ids[rows],
        batch["locator"].take(rows),
    )


def _verify_candidates(batch: pa.RecordBatch, width: int, trees: ChosenPath) -> Columns:
    sets = RaggedArray.joined(
        shingle_sets(batch_slice["text"], width) for batch_slice in slices(batch)
    )
    ids = batch["id"].to_numpy()
    labels = ids.copy()
    for start, end in pairwise(run_offsets(batch["group"].to_numpy())):
        labels[start:end] = ids[start + trees.confirm(sets.take(np.arange(start, end)))]
    return ids[labels != ids], labels[labels != ids]


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    edges = [np.column_stack([batch["id"], batch["label"]]) for batch in batches]
    if edges:
        ids, endpoints = np.unique(np.concatenate(edges).ravel(), return_inverse=True)
        yield ids, ids[
            union_components(np.arange(len(ids)), endpoints[::2], endpoints[1::2])
        ]
