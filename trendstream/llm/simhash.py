"""SimHash near-duplicate detection using an inverted index of fingerprint bytes.

Fingerprints within Hamming distance k match in at least 8 - k of their 8 bytes. The index maps
each byte position and value to a posting list of fingerprints. Matching bytes are counted for each
pair that shares a posting list, and pairs that reach the threshold get an exact distance check.

In a single index, each posting list would hold 1/256 of the corpus. The index is therefore sharded
on bytes that a close pair must share: one half of the fingerprint contains at least half of the
required matches. For k = 3, the shard key is three bytes from one half, and each posting list is
keyed by one of the other five.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from trendstream.llm import arrays
from trendstream.llm.corpus import document_key, to_keyed_rows, sanitized_text
from trendstream.llm.sieve import split_by_bloom_filter
from trendstream.llm.workers import arrow_udf_column, prepare_workers
from trendstream.operators.graphs import connected_components
from trendstream.operators.joins import lookup
from trendstream.operators.reuse import materialize

HASH_SEED = 42

_SHINGLES_PER_PASS = 1 << 15
_TALLIES_PER_PASS = 1 << 20


def group_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return the `doc_id`, 64-bit `fingerprint` and `component_id` of each row.

    Documents are linked if their fingerprints differ in at most `max_distance` bits. The component
    id is the smallest id in the connected component, and is null only if all its ids are null.
    Null, empty and blank texts have fingerprint 0 and are linked like any other. Every row is
    returned, including duplicates. Other columns are ignored.
    """
    members = _assign_components(documents, shingle_words, max_distance)
    return members.select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each `group_near_duplicates` component.

    Ties are broken by row hash. Exactly one row is kept, even among identical rows.
    """
    members = _assign_components(documents, shingle_words, max_distance).filter(
        "has_copies"
    )
    is_leader = (F.col("key") == F.col("leader")).alias("leads")
    dup_keys = (
        members.groupBy("key", is_leader)
        .count()
        .filter(~F.col("leads") | (F.col("count") > 1))
    )
    dup_keys = materialize(dup_keys.select("key", "leads"), "contested")
    candidates, passthrough = split_by_bloom_filter(to_keyed_rows(documents), dup_keys)
    deduped = passthrough.union(candidates.join(dup_keys, "key", "left_anti"))
    if not (tied_keys := dup_keys.filter("leads")).isEmpty():
        min_row = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
        deduped = deduped.union(
            candidates.join(tied_keys, "key", "left_semi").groupBy("key").agg(min_row)
        )
    return deduped.select("row.*")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of `text` as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingle hashes. ASCII letters are lowercased
    first. A text with fewer than `shingle_words` words is treated as a single shingle.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_PASS), "<u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(chunk)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, block_size: int = 4096
) -> DataFrame:
    """Return edges (`a`, `b`) that connect distinct `fingerprint` values within `max_distance`.

    The edges yield the same connected components as the full set of close pairs.

    A shard with more than `block_size` fingerprints, such as a large cluster of near-duplicates,
    is split into blocks of about that size. Each pair of blocks forms a tile, which is searched
    independently.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError("max_distance must be between 0 and 6")
    prepare_workers(fingerprints.sparkSession)
    masks = F.array(*(F.lit(mask).cast("long") for mask in _shard_masks(max_distance)))
    postings = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    postings = postings.withColumn(
        "shard", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    sizes = postings.groupBy("mask", "shard").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    skewed_shards = materialize(sizes.filter(F.col("blocks") > 1), "crowded-shards")

    n_blocks = F.col("blocks")
    block = F.pmod(F.xxhash64("fingerprint"), "blocks")
    other_blocks = F.array_remove(F.sequence(F.lit(0), n_blocks - 1), block)
    tiles = F.transform(
        other_blocks, lambda x: F.least(block, x) * n_blocks + F.greatest(block, x)
    )
    return (
        lookup(
            postings,
            skewed_shards,
            ["mask", "shard"],
            spread_by=["fingerprint"],
            how="left",
        )
        .withColumn("tile", F.explode(F.coalesce(tiles, F.array(F.lit(0)))))
        .drop("blocks")
        .repartition("mask", "shard", "tile")
        .sortWithinPartitions("mask", "shard", "tile")
        .mapInArrow(partial(_link_tiles, max_distance), "a long, b long")
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `key`, `fingerprint`, `has_copies` and component `leader` (minimum key)."""

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [[fingerprint(text, shingle_words) for text in texts.to_pylist()]]

    spark = documents.sparkSession
    simhash = arrow_udf_column(
        spark, compute_fingerprints, [sanitized_text().cast("binary")], "value long"
    )["value"]
    df = materialize(
        documents.select(document_key(), simhash.alias("fingerprint")), "fingerprints"
    )

    # Map-side aggregation collapses exact duplicates within each task, however many there are.
    groups = df.groupBy("fingerprint").agg(
        F.min("key").alias("leader"), F.count("*").alias("n")
    )
    groups = materialize(groups, "fingerprint-classes")
    components = connected_components(link_fingerprints(groups, max_distance))
    duplicates = (
        groups.join(components.toDF("fingerprint", "component"), "fingerprint", "left")
        .filter(F.col("component").isNotNull() | (F.col("n") > 1))
        .select(
            "fingerprint",
            "leader",
            F.coalesce("component", "fingerprint").alias("component"),
        )
    )
    duplicates = materialize(duplicates, "shared-fingerprints")
    leaders = duplicates.groupBy("component").agg(F.min("leader").alias("leader"))
    leader_map = lookup(
        duplicates.drop("leader"), leaders, ["component"], spread_by=["fingerprint"]
    )
    leader_map = materialize(leader_map.drop("component"), "leaders")
    return lookup(
        df, leader_map, ["fingerprint"], spread_by=["key"], how="left"
    ).withColumns(
        {
            "has_copies": F.col("leader").isNotNull(),
            "leader": F.coalesce("leader", "key"),
        }
    )


def _shard_masks(max_distance: int) -> list[int]:
    """Return byte-aligned bit masks such that every close pair matches under at least one."""
    bytes_per_mask = (8 - max_distance + 1) // 2
    return [
        int.from_bytes(
            [255 * (position in subset) for position in range(8)], "little", signed=True
        )
        for half in (range(4), range(4, 8))
        for subset in combinations(half, bytes_per_mask)
    ]


def _link_tiles(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search sorted tiles and emit one edge per linked fingerprint rather than one per pair."""
    for tiles, masks, fingerprints in _iter_complete_tiles(batches):
        nodes, row_to_node = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        for left, right in _find_close_pairs(tiles, masks, fingerprints, max_distance):
            _union_sets(roots, row_to_node[left], row_to_node[right])
        is_child = roots != np.arange(len(nodes))
        yield pa.record_batch({"a": nodes[roots[is_child]], "b": nodes[is_child]})


def _iter_complete_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield tile ids, masks and fingerprints in chunks aligned to tile boundaries."""
    buffer = np.empty((4, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            (buffer, [batch[name] for name in ("shard", "tile", "mask", "fingerprint")])
        )
        tiles = arrays.sizes_to_offsets((buffer[:3, 1:] != buffer[:3, :-1]).any(axis=0))
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        yield np.vstack((tiles[:last_tile_start], buffer[2:, :last_tile_start]))
        buffer = buffer[:, last_tile_start:]
    yield np.vstack((np.zeros_like(buffer[0]), buffer[2:]))


def _find_close_pairs(
    tiles: np.ndarray, masks: np.ndarray, values: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of all close pairs within each tile, in chunks of bounded size."""
    is_indexed = masks.view(np.uint8).reshape(-1, 8) == 0
    rows, positions = is_indexed.nonzero()
    keys = (tiles[rows] * 8 + positions) * 256 + values.view(np.uint8)[
        rows * 8 + positions
    ]
    order = np.argsort(keys, kind="stable")
    postings, rank = rows[order], np.argsort(order)
    pair_counts = np.searchsorted(keys[order], keys, "right") - rank - 1

    row_offsets = arrays.sizes_to_offsets(is_indexed.sum(axis=1))
    for chunk in arrays.slice_by_size(
        arrays.row_sums(pair_counts, row_offsets), _TALLIES_PER_PASS
    ):
        entries = slice(row_offsets[chunk.start], row_offsets[chunk.stop])
        left = rows[entries].repeat(pair_counts[entries])
        right = postings[arrays.concat_ranges(rank[entries] + 1, pair_counts[entries])]
        pairs, match_counts = np.unique(left * len(values) + right, return_counts=True)
        shard_bytes = 8 - is_indexed[chunk.start].sum()
        left, right = np.divmod(
            pairs[shard_bytes + match_counts >= 8 - max_distance], len(values)
        )
        is_close = (
            np.bitwise_count((values[left] ^ values[right]).view(np.uint64))
            <= max_distance
        )
        yield left[is_close], right[is_close]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each pair in place (union-find).

    On entry and on return, `roots` maps each node to the smallest node in its set.
    """
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
