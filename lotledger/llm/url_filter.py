"""Allow or block URLs using host and path rules stored as sorted, memory-mapped arrays of digests.

Tasks write the index files to the shared directory, and Spark distributes them to every executor, including
replacements for lost executors. Workers memory-map the files, so they share one copy and load only the memory
pages they access. URLs are classified map-side, without a shuffle, regardless of host skew.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    floor,
    from_json,
    left,
    length,
    lit,
    min_by,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from lotledger.llm.frames import (
    expand_struct,
    named,
    materialize,
    get_unused_column_name,
)
from lotledger.llm.words import utf8_bytes
from lotledger.operators.relational import join_on
from lotledger.sources.files import list_part_files
from lotledger.workspace import resolve_job_dir

ALLOW, BLOCK = "allow", "block"

SEGMENT_BYTES = 2**26
# Fall back to a join if the index would use more than this much disk space per executor.
MAX_INDEX_BYTES = 2**33

# Per-rule overhead in a segment, excluding the rule text: digest, text offset and verdict.
_BYTES_PER_RULE = 17
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class RuleIndex:
    """Lookup index for URL rules.

    `shapes` lists the distinct (host label count, path length) pairs. `segments` is None if the rules exceed
    the index size limit.
    """

    rules: DataFrame
    shapes: list[tuple[int, int]]
    segments: list[str] | None
    digest: Callable[[Column], Column]


def _lower_ascii(text: Column) -> Column:
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _labels(host: Column) -> Column:
    return regexp_count(host, lit(r"\.")) + 1


def _serialize_segment(rules: pa.Table) -> pa.Table:
    """Serialize rules in the segment layout: rule count, sorted digests, text offsets, verdict bytes, rule texts."""
    rules = rules.sort_by([("digest", "ascending"), ("rule", "ascending")])
    texts, offsets = utf8_bytes(rules["rule"].combine_chunks())
    header = np.concatenate([[len(rules)], rules["digest"].to_numpy(), offsets]).astype(
        "<i8"
    )
    return pa.table(
        {
            "content": [
                header.tobytes()
                + rules["blocks"].to_numpy().tobytes()
                + texts.tobytes()
            ]
        }
    )


class _IndexSegment:
    """Memory-mapped index segment that holds the rules for one digest range."""

    def __init__(self, path: str):
        content = np.memmap(path, np.uint8, "r")
        count = int(content[:8].view("<i8")[0])
        digests, offsets, self.blocks, texts = np.split(
            content[8:], np.cumsum([8 * count, 8 * count + 8, count])
        )
        self.digests = digests.view("<i8")
        self.rules = pa.LargeStringArray.from_buffers(
            count, pa.py_buffer(offsets), pa.py_buffer(texts)
        )

    def find(
        self, keys: pa.Array, digests: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices and block flags of keys that match a rule. Hash collisions are resolved by rule text."""
        key_indices = np.flatnonzero(
            (digests >= self.digests[0]) & (digests <= self.digests[-1])
        )
        positions = np.searchsorted(self.digests, digests[key_indices])
        while len(key_indices):
            is_hit = (positions < len(self.digests)) & (
                self.digests.take(positions, mode="clip") == digests[key_indices]
            )
            key_indices = key_indices[is_hit]
            positions = positions[is_hit]
            is_match = pc.equal(
                self.rules.take(positions), keys.take(key_indices)
            ).to_numpy(zero_copy_only=False)
            yield key_indices[is_match], self.blocks[positions[is_match]]
            key_indices = key_indices[~is_match]
            positions = positions[~is_match] + 1


def build_index(
    rules: DataFrame,
    *,
    segment_bytes: int = SEGMENT_BYTES,
    max_index_bytes: int = MAX_INDEX_BYTES,
    digest: Callable[[Column], Column] = xxhash64,
) -> RuleIndex:
    """Build an index from a rules table with `host`, `path` and `verdict` (allow or block) columns.

    A null or empty path matches every path; any other path gets a leading slash if it lacks one. Rules with
    no host or an unknown verdict are ignored. If a rule appears with both verdicts, block takes precedence.
    """
    host = _lower_ascii(col("host"))
    path = regexp_replace(coalesce("path", lit("")), "^(?=[^/])", "/")
    valid_rules = rules.filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
    keys = concat(host, path).alias("rule"), struct(_labels(host), length(path)).alias(
        "shape"
    )
    deduped = materialize(
        valid_rules.groupBy(*keys).agg(bool_or(col("verdict") == BLOCK).alias("blocks"))
    )
    index_bytes, shapes = deduped.agg(
        F.sum(octet_length("rule") + _BYTES_PER_RULE), collect_set("shape")
    ).first()
    deduped = deduped.drop("shape")
    shapes = sorted(map(tuple, shapes))
    if not index_bytes or index_bytes > max_index_bytes:
        return RuleIndex(deduped, shapes, None if index_bytes else [], digest)

    spark = rules.sparkSession
    index_dir = resolve_job_dir(rules.sparkSession, "url-index")
    segment = floor(
        (col("digest") / 2.0**64 + 0.5) * math.ceil(index_bytes / segment_bytes)
    )
    segmented = deduped.withColumn(
        "digest", digest(col("rule")).cast("long")
    ).withColumn("segment", segment)
    serialized = segmented.groupBy("segment").applyInArrow(
        _serialize_segment, "content binary"
    )
    # The text writer outputs each value's bytes verbatim. The first task writes an empty file if it has no rows.
    serialized.select(col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    ).text(index_dir, "none")
    part_files = [
        part_file for part_file in list_part_files(spark, index_dir) if part_file.size
    ]
    for part_file in part_files:
        spark.sparkContext.addFile(part_file.path)
    return RuleIndex(
        deduped, shapes, [part_file.name for part_file in part_files], digest
    )


def _build_candidate_rules(
    host: Column, path: Column, shapes: list[tuple[int, int]]
) -> Column:
    """Return the rule keys that could match a URL, in priority order: longest rule first, then longest host."""
    all_shapes = from_json(
        lit(str([list(shape) for shape in shapes])), "array<array<int>>"
    )
    matching_shapes = F.filter(
        all_shapes,
        lambda shape: (shape[0] <= _labels(host)) & (shape[1] <= length(path)),
    )

    def build_candidate(shape: Column) -> Column:
        domain = call_function("substring_index", host, lit("."), -shape[0])
        return struct(
            length(domain) + shape[1],
            shape[0],
            concat(domain, left(path, shape[1])).alias("rule"),
        )

    return sort_array(transform(matching_shapes, build_candidate), asc=False)["rule"]


def _probe_index(candidates: Column, index: RuleIndex) -> Column:
    segment_names = index.segments

    @arrow_udf("rule string, blocks boolean")
    def find_first_match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        segments = [_IndexSegment(SparkFiles.get(name)) for name in segment_names]
        for batch in batches:
            keys, digests = batch.flatten().flatten()
            is_match, is_blocked = np.zeros((2, len(keys)), bool)
            for segment in segments:
                for key_indices, verdicts in segment.find(keys, digests.to_numpy()):
                    is_match[key_indices], is_blocked[key_indices] = True, verdicts
            first_match = np.full(len(batch), len(keys))
            np.minimum.at(
                first_match,
                pc.list_parent_indices(batch).to_numpy()[is_match],
                np.flatnonzero(is_match),
            )
            indices = pa.array(first_match, mask=first_match == len(keys))
            yield pa.StructArray.from_arrays(
                [keys.take(indices), pa.array(is_blocked).take(indices)],
                ["rule", "blocks"],
            )

    return find_first_match(
        transform(
            candidates,
            lambda rule: struct(
                rule.alias("key"), index.digest(rule).cast("long").alias("digest")
            ),
        )
    )


def classify_urls(
    pages: DataFrame, index: RuleIndex, *, default: str = ALLOW, url_column: str = "url"
) -> DataFrame:
    """Add the URL's `host` and `path`, the matching `rule` and the `verdict` to every row, preserving duplicates.

    The host runs from the first `://` to the next `/`, `?` or `#`, with ASCII letters lowercased. The path runs
    from there to a `?` or `#`. Both are empty if the URL is null or has no `://`. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest match takes precedence, with ties broken
    by the longer host. If no rule matches, `rule` is null and the verdict is `default`.
    """
    url = coalesce(named(url_column), lit(""))
    host, path = (regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    parsed = pages.withColumns({"host": _lower_ascii(host), "path": path})
    candidates = _build_candidate_rules(col("host"), col("path"), index.shapes)
    match_column = get_unused_column_name(parsed)
    if index.segments is not None:
        matched = parsed.withColumn(match_column, _probe_index(candidates, index))
    else:
        join_key = struct("host", "path").alias("place")
        exploded = (
            parsed.select("host", "path")
            .distinct()
            .select(join_key, posexplode(candidates).alias("rank", "rule"))
        )
        best_rule = min_by(struct("rule", "blocks"), "rank").alias(match_column)
        best_matches = (
            join_on(exploded, index.rules, ["rule"]).groupBy("place").agg(best_rule)
        )
        matched = join_on(
            parsed.select(join_key, struct("*").alias("row")),
            best_matches,
            ["place"],
            "left",
        )
        matched = matched.select("row.*", match_column)

    rule = col(match_column)["rule"]
    is_blocked = col(match_column)["blocks"]
    verdict = when(is_blocked, BLOCK).when(~is_blocked, ALLOW).otherwise(default)
    return expand_struct(
        matched, struct(rule.alias("rule"), verdict.alias("verdict"))
    ).drop(match_column)
