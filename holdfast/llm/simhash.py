"""Near-duplicate document detection using SimHash.

Fingerprints are deduplicated first, so exact duplicates collapse to one row. The distinct fingerprints are indexed by
bit partition, probed according to the ``pigeonhole`` plan, and verified by their full Hamming distance. No match is
missed, but tasks emit only enough edges to keep each component connected.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from holdfast.llm.arrays import parent_indices
from holdfast.llm.components import connected_components, local_connected_components
from holdfast.llm.pigeonhole import (
    ProbePlan,
    bit_matrix,
    partition_correlated_bits,
    slice_counts,
)
from holdfast.llm.tasks import (
    Materializer,
    document_key,
    aggregate_by_key,
    share,
    unique_column_name,
    with_computed_columns,
    working_tables,
)
from holdfast.llm.texts import flatten_lists
from holdfast.sources.scratch import materialize

# Fingerprints per probe generation batch. A fingerprint in a dense region can produce thousands of probes.
_PROBE_ROWS = 2048


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash settings. Documents match if their shingle fingerprints differ in at most ``max_distance`` bits.

    ``partitions`` and ``tile_size`` only affect performance. Fewer bit partitions mean more probes into smaller
    buckets; two suit corpora with many billions of documents. Buckets with more than ``tile_size`` fingerprints are
    split into tiles for comparison.
    """

    shingle_words: int = 3
    max_distance: int = 3
    partitions: int = 3
    tile_size: int = 256


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash as a signed integer, by strict bitwise majority vote of the XXH64 (seed 42) shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than the shingle size is treated
    as a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
    votes = bit_matrix(hashes).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(
        np.packbits(votes > len(hashes) // 2, bitorder="little"), "little", signed=True
    )


def group_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a long) and ``component_id`` for each input row.

    ``component_id`` is the smallest id in the connected component, or null if all its ids are null. Null and empty
    texts have fingerprint 0 and are matched normally. Duplicate rows are preserved, and empty input returns no rows.
    """
    fingerprints = _compute_fingerprints(docs, settings)
    return fingerprints.join(
        _select_representatives(fingerprints, settings), "fingerprint"
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate group, preserving all columns.

    Null ids sort last, and ties are broken by a hash of the text. Duplicate rows are reduced to one.
    """
    key_col = unique_column_name(docs, "key")
    representatives = (
        _select_representatives(_compute_fingerprints(docs, settings), settings)
        .filter("key = leader")
        .select(col("key").alias(key_col))
    )
    return (
        docs.withColumn(key_col, document_key())
        .dropDuplicates([key_col])
        .join(representatives, key_col, "left_semi")
        .drop(key_col)
    )


def fingerprint_components(
    fingerprints: DataFrame, settings: SimHashSettings, materializer: Materializer
) -> DataFrame:
    """Cluster distinct ``fingerprint`` values, mapping each ``node`` to the smallest in its component (``parent``)."""
    return connected_components(
        materializer(
            _build_edges(
                fingerprints,
                _build_probe_plan(fingerprints, settings),
                settings,
                materializer,
            )
        ),
        materializer,
    )


def _compute_fingerprints(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    def fingerprint_batch(texts: pa.Array) -> list[pa.Array]:
        texts = texts.cast(pa.large_binary()).to_pylist()
        return [
            pa.array(
                [fingerprint(text or b"", settings.shingle_words) for text in texts],
                pa.int64(),
            )
        ]

    keyed_docs = docs.select("doc_id", "text", document_key().alias("key"))
    return materialize(
        with_computed_columns(keyed_docs, fingerprint_batch, "fingerprint long").drop(
            "text"
        )
    )


def _select_representatives(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return each distinct fingerprint's smallest document ``key`` and its group's ``leader`` and ``component_id``."""
    with working_tables(fingerprints.sparkSession) as materializer:
        distinct_fingerprints = materializer(
            fingerprints.groupBy("fingerprint").agg(
                F.min("key").alias("key"), F.min("doc_id").alias("doc_id")
            )
        )
        components = fingerprint_components(
            distinct_fingerprints.select("fingerprint"), settings, materializer
        )
        members = distinct_fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        members = members.withColumn("root", coalesce("parent", "fingerprint"))
        representatives = aggregate_by_key(
            members, "root", leader=F.min("key"), component_id=F.min("doc_id")
        )
        return materialize(
            members.join(representatives, "root").select(
                "fingerprint", "key", "leader", "component_id"
            )
        )


def _build_probe_plan(fingerprints: DataFrame, settings: SimHashSettings) -> ProbePlan:
    def compute_bit_agreement(values: np.ndarray) -> np.ndarray:
        signs = 2.0 * bit_matrix(values) - 1
        return (signs.T @ signs).astype(np.int64)

    bit_partitions = partition_correlated_bits(
        _sum_counts(fingerprints, compute_bit_agreement), settings.partitions
    )
    counts = _sum_counts(
        fingerprints, lambda values: slice_counts(values, bit_partitions)
    )
    return ProbePlan.from_counts(bit_partitions, counts, settings.max_distance)


def _sum_counts(
    fingerprints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the fixed-shape count arrays returned by ``count_fn`` over all fingerprints."""
    total = count_fn(np.zeros(0, np.int64))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (count_fn(batch["fingerprint"].to_numpy()) for batch in batches), total
        ).ravel()
        nonzero_idx = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_idx, "n": counts[nonzero_idx]})

    cell_counts = (
        fingerprints.mapInArrow(aggregate_partition, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    total.flat[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()
    return total


def _build_edges(
    fingerprints: DataFrame,
    plan: ProbePlan,
    settings: SimHashSettings,
    materializer: Materializer,
) -> DataFrame:
    """Build edges from ``node`` to a smaller ``parent`` that connect all fingerprints within ``max_distance``."""
    get_plan = share(fingerprints.sparkSession, plan)
    bucket_cols = ["part", "bits"]

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _PROBE_ROWS):
                for part, bits, query_fingerprints in get_plan().probes(
                    batch["fingerprint"][start : start + _PROBE_ROWS].to_numpy()
                ):
                    parts = np.full(len(bits), part, np.int32)
                    yield pa.record_batch(
                        {"part": parts, "bits": bits, "fingerprint": query_fingerprints}
                    )

    def reduce_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            neighbours, offsets = flatten_lists(batch["near"])
            nodes, parents = local_connected_components(
                batch["fingerprint"].to_numpy()[parent_indices(offsets)],
                neighbours.to_numpy(),
            )
            yield pa.record_batch({"node": nodes, "parent": parents})

    masked_bits = array(
        *(col("fingerprint").bitwiseAND(lit(mask)) for mask in plan.masks)
    )
    index = fingerprints.select(
        posexplode(masked_bits).alias(*bucket_cols), "fingerprint"
    )
    n_salts = ceil(count("*") / settings.tile_size).alias("ways")
    skewed_buckets = materializer(
        index.groupBy(*bucket_cols).agg(n_salts).filter("ways > 1")
    )

    def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        """Salt rows of skewed buckets along one axis of a square tile grid and replicate them along the other."""
        n_salts = coalesce("ways", lit(1))
        salt = pmod(xxhash64("fingerprint"), n_salts)
        replica = explode(sequence(lit(0), n_salts - 1))
        return df.join(skewed_buckets, bucket_cols, "left").select(
            *bucket_cols,
            "fingerprint",
            salt.alias(salt_col),
            replica.alias(replica_col)
        )

    def is_smaller_neighbour(candidate: Column) -> Column:
        query = col("fingerprint")
        return (candidate < query) & (
            bit_count(candidate.bitwiseXOR(query)) <= settings.max_distance
        )

    tile_cols = [*bucket_cols, "row", "column"]
    tiles = (
        assign_tiles(index, "row", "column")
        .groupBy(*tile_cols)
        .agg(collect_list("fingerprint").alias("members"))
    )
    probes = assign_tiles(
        fingerprints.mapInArrow(
            generate_probes, "part int, bits long, fingerprint long"
        ),
        "column",
        "row",
    )
    matches = probes.join(tiles, tile_cols).filter(
        exists("members", is_smaller_neighbour)
    )
    adjacency_lists = matches.select(
        "fingerprint", F.filter("members", is_smaller_neighbour).alias("near")
    )
    return adjacency_lists.mapInArrow(reduce_edges, "node long, parent long")
