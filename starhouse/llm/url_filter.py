"""URL allowlist and blocklist filtering, backed by a memory-mapped array of sorted digests.

A rule consists of a ``host``, a ``path`` and a ``verdict``. It matches its host and all subdomains
when its path is a prefix of the URL's path. The longest matching rule (host plus path) takes
precedence, with ties broken by the longer host.

Spark hashes the rules, then range-partitions and sorts them into segments. Each task writes its
segment to shared storage as an uncompressed Arrow stream. Every executor fetches the segments once
and all of its workers memory-map them, so a list of many millions of rules needs only one copy per
machine and the pages are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, lit

from starhouse.functions.sql import aliased_columns, quoted
from starhouse.llm.arrays import concat_ranges
from starhouse.llm.tasks import Columns, map_partitions, distribute_files
from starhouse.runtime import stage_with_metrics

MAX_INDEX_BYTES = 8 << 30
SEGMENT_BYTES = 32 << 20

# Must match the seed of Spark's xxhash64 so that lookups produce the same digests.
_SEED = 42
# Hosts never contain this character, so appending it gives a sentinel key for "host has rules".
_HAS_RULES_MARKER = "#"
_ASCII_LOWER_TEMPLATE = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


class DigestArray:
    """Non-overlapping segments of entries sorted by ``digest``, each with its original ``key``."""

    def __init__(self, segments: Sequence[pa.RecordBatch]):
        max_digests = np.array(
            [segment["digest"][-1].as_py() for segment in segments], np.int64
        )
        self._segments = [segments[i] for i in np.argsort(max_digests)]
        self._lasts = np.sort(max_digests)

    def verdicts(self, keys: Sequence[str]) -> list[str | None]:
        """Return each key's verdict, or None. Full keys are compared to resolve hash collisions."""
        hashes = (xxhash.xxh64_intdigest(key.encode(), _SEED) for key in keys)
        digests = np.fromiter(hashes, np.uint64, len(keys)).view(np.int64)
        key_array = pa.array(keys, pa.string())
        segment_ids = np.searchsorted(self._lasts, digests)
        results = np.full(len(keys), None)
        for segment_id, segment in enumerate(self._segments):
            key_indices, segment_digests = (
                np.flatnonzero(segment_ids == segment_id),
                segment["digest"].to_numpy(),
            )
            starts, ends = (
                np.searchsorted(segment_digests, digests[key_indices], side)
                for side in ("left", "right")
            )
            probe_indices = np.repeat(key_indices, ends - starts)
            candidates = segment.take(concat_ranges(starts, ends - starts))
            matches = np.flatnonzero(
                pc.equal(candidates["key"], key_array.take(probe_indices))
            )
            results[probe_indices[matches]] = (
                candidates["verdict"].take(matches).to_pylist()
            )
        return results.tolist()


@dataclass(frozen=True)
class UrlIndex:
    """A compiled rule index that the session's executors can memory-map."""

    file_names: tuple[str, ...]
    most_labels: int
    path_lengths: tuple[int, ...]

    def best_rules(self, hosts: pa.Array, paths: pa.Array) -> pa.StructArray:
        """Return each URL's best matching ``rule`` and ``verdict``, or nulls if none matches."""
        mapped_files = (pa.memory_map(SparkFiles.get(name)) for name in self.file_names)
        streams = (pa.ipc.open_stream(file) for file in mapped_files if file.size())
        digest_array = DigestArray([stream.read_next_batch() for stream in streams])
        encoded_hosts = hosts.dictionary_encode()
        domains_by_host = self._domains_with_rules(
            digest_array, encoded_hosts.dictionary.to_pylist()
        )
        probes = [
            (row_index, domain + path[:length])
            for row_index, (host_index, path) in enumerate(
                zip(encoded_hosts.indices.to_pylist(), paths.to_pylist())
            )
            for domain in domains_by_host[host_index]
            for length in self.path_lengths
            if length <= len(path)
        ]
        best_matches: list[tuple[str | None, str | None]] = [(None, None)] * len(hosts)
        for (row_index, rule), verdict in zip(
            probes, digest_array.verdicts([rule for _, rule in probes])
        ):
            if verdict is not None and len(rule) >= len(
                best_matches[row_index][0] or ""
            ):
                best_matches[row_index] = rule, verdict
        return pa.array(
            best_matches, pa.struct({"rule": pa.string(), "verdict": pa.string()})
        )

    def _domains_with_rules(
        self, digest_array: DigestArray, hosts: list[str]
    ) -> list[list[str]]:
        """Return each host's domains (itself and its parents) that have rules, shortest first."""
        probes = [
            (host_index, domain)
            for host_index, host in enumerate(hosts)
            for domain in self._domains(host)
        ]
        markers = digest_array.verdicts(
            [domain + _HAS_RULES_MARKER for _, domain in probes]
        )
        domains_by_host: list[list[str]] = [[] for _ in hosts]
        for (host_index, domain), marker in zip(probes, markers):
            if marker is not None:
                domains_by_host[host_index].append(domain)
        return domains_by_host

    def _domains(self, host: str) -> Iterator[str]:
        labels = host.rsplit(".", self.most_labels)
        for num_labels in range(1, min(len(labels), self.most_labels) + 1):
            yield ".".join(labels[-num_labels:])


def build_index(
    rules_df: DataFrame,
    most_bytes: int = MAX_INDEX_BYTES,
    segment_bytes: int = SEGMENT_BYTES,
) -> UrlIndex:
    """Build an index from a DataFrame of rules with ``host``, ``path`` and ``verdict`` columns.

    Rules without a host or verdict are ignored. A null path matches every path, and a missing
    leading slash is added. If rules differ only in their verdict, 'block' overrides 'allow'.
    Raises ``ValueError`` if the index would exceed ``most_bytes``.
    """
    valid_rules_df = rules_df.filter("host != '' AND verdict IS NOT NULL").selectExpr(
        f"{_ASCII_LOWER_TEMPLATE.format('host')} AS host",
        "regexp_replace(coalesce(path, ''), '^(?=[^/])', '/') AS path",
        "verdict",
    )
    keyed_df = valid_rules_df.selectExpr(
        "inline(array(named_struct('key', host || path, 'verdict', verdict),"
        f" named_struct('key', host || '{_HAS_RULES_MARKER}', 'verdict', '')))",
        "size(split(host, '[.]')) AS labels",
        "length(path) AS path_length",
    )
    entries_df, metrics = stage_with_metrics(
        keyed_df.groupBy("key").agg(
            *aliased_columns(
                verdict="max(verdict)",
                labels="max(labels)",
                path_length="max(path_length)",
            )
        ),
        size="coalesce(sum(octet_length(key) + 24), 0)",
        labels="coalesce(max(labels), 0)",
        path_lengths="concat_ws(' ', sort_array(collect_set(path_length))::array<string>)",
    )
    if metrics["size"] > most_bytes:
        raise ValueError(
            f"The rules need {metrics['size']} bytes; at most {most_bytes} are allowed."
        )
    sorted_df = (
        entries_df.selectExpr("xxhash64(key) AS digest", "key", "verdict")
        .repartitionByRange(1 + metrics["size"] // segment_bytes, "digest")
        .sortWithinPartitions("digest")
    )
    segments_df = map_partitions(sorted_df, _to_arrow_stream, "content binary")
    file_names = tuple(distribute_files(segments_df, "url_rules"))
    return UrlIndex(
        file_names, metrics["labels"], tuple(map(int, metrics["path_lengths"].split()))
    )


def classify_urls(
    pages_df: DataFrame, index: UrlIndex, default: str = "allow"
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each row's ``url``.

    The host runs from the first '://' to the next '/', '?' or '#', with A-Z lowercased. The path
    runs from there to '?' or '#'. Both are empty if the URL is null or has no '://'. If no rule
    matches, ``rule`` is null and the verdict is ``default``. Duplicate rows are preserved, other
    columns are ignored, and empty input produces an empty result.
    """
    host, path = _extract_host_and_path("url")
    parsed_df = pages_df.select("page_id", host.alias("host"), path.alias("path"))
    matched_df = parsed_df.withColumn(
        "best", _match_best_rule(index, col("host"), col("path"))
    )
    verdict = coalesce("best.verdict", lit(default)).alias("verdict")
    return matched_df.select("page_id", "host", "path", "best.rule", verdict)


def drop_blocked(
    pages_df: DataFrame, index: UrlIndex, default: str = "allow"
) -> DataFrame:
    """Return the rows whose ``url`` is allowed, preserving all columns."""
    verdict = _match_best_rule(index, *_extract_host_and_path("url"))["verdict"]
    return pages_df.filter(coalesce(verdict, lit(default)) == "allow")


def _extract_host_and_path(url_column: str) -> tuple[Column, Column]:
    extract_template = f"regexp_extract(coalesce({quoted(url_column)}, ''), '://([^/?#]*)([^?#]*)', {{}})"
    return expr(_ASCII_LOWER_TEMPLATE.format(extract_template.format(1))), expr(
        extract_template.format(2)
    )


def _match_best_rule(index: UrlIndex, host: Column, path: Column) -> Column:
    @arrow_udf("rule string, verdict string")
    def best_rule(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return index.best_rules(hosts, paths)

    return best_rule(host, path)


def _to_arrow_stream(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Serialize a partition as one Arrow stream with contiguous columns; yield nothing if empty."""
    if batch_list := list(batches):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch_list[0].schema) as writer:
            writer.write_batch(pa.concat_batches(batch_list))
        yield [[sink.getvalue().to_pybytes()]]
