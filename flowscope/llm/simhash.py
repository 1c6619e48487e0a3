"""SimHash near-duplicate detection, using anchor points to generate candidate pairs.

The anchors are the codewords of a Hamming code: the 64-bit values whose set bit positions XOR to
zero. That XOR is the *syndrome*. Flipping the bit at that position maps any fingerprint to its
*home anchor*, so the covering radius is 1. Each fingerprint probes every anchor within the radius
plus the distance threshold, which by the triangle inequality includes its neighbours' home anchors.
At most 64 distinct fingerprints share a home anchor, so no anchor can become a hot key.
"""

import itertools
from collections import defaultdict

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    broadcast,
    call_function,
    col,
    count,
    explode,
    lit,
    lower,
    lpad,
    min_by,
    to_json,
)

from flowscope.llm.batches import prefer_small_batches
from flowscope.llm.components import label_components
from flowscope.llm.documents import document_key, text_bytes, join_decisions
from flowscope.llm.skew import skew_aware_left_join, get_shuffle_partitions
from flowscope.llm.storage import store
from flowscope.session import overriding
from flowscope.sources.reports import create_report_df

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_BITS = 64
_COVERING_RADIUS = 1
_SHINGLES_PER_CHUNK = 50_000

# Anchors that share these bits form a bucket (the `cell` column) handled by one task. A fingerprint
# is shuffled once per bucket instead of once per anchor: about 118 times for its 683 anchors.
_BUCKET_MASK = 0xFFFF


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster documents by transitively linking fingerprints within ``max_distance`` bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` in hex, ``component_id`` (the
    smallest id in the component) and ``kept``. Texts are never truncated, and a bit with tied votes
    is 0. Null and blank texts have fingerprint zero and are matched like any other. Duplicate rows
    are preserved, and ``component_id`` is null only if all ids in the component are null. Extra
    columns are ignored, and empty input produces empty output.
    """
    return _assign_components(docs, shingle_words, max_distance).select(
        "doc.doc_id",
        lower(lpad(F.hex("node"), _BITS // 4, "0")).alias("fingerprint"),
        "component_id",
        col("doc.doc_id").eqNullSafe(col("component_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component, with all its columns.

    The row with the smallest id is kept. Ties are broken by a hash of the text, then by the
    remaining columns.
    """
    components_df = _assign_components(docs, shingle_words, max_distance)
    min_id_groups = components_df.filter("doc.doc_id <=> component_id").groupBy("root")
    canonical_df = min_id_groups.agg(
        F.min("doc").alias("doc"), lit(True).alias("kept")
    ).drop("root")
    retained_df = join_decisions(docs, canonical_df).filter("kept")
    return (
        retained_df.groupBy("doc")
        .agg(min_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash as a signed int: the bits set in more than half of the shingle hashes.

    ASCII letters are lowercased. A text shorter than ``shingle_words`` forms a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(itertools.islice(words, i, None) for i in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED))
    votes, n_shingles = np.zeros(_BITS, np.int64), 0
    while len(
        chunk := np.fromiter(itertools.islice(hashes, _SHINGLES_PER_CHUNK), np.uint64)
    ):
        bits = np.unpackbits(chunk.view(np.uint8)).reshape(-1, _BITS)
        votes += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(chunk)
    return int(np.packbits(2 * votes > n_shingles).view(np.int64)[0])


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Find and materialize all pairs within a Hamming distance of ``max_distance``.

    ``fingerprints`` must have a single column of distinct 64-bit values.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError(
            "The distance must be 0 to 3; beyond it, each value has 100,000 anchors"
        )
    build_df = fingerprints.toDF("resident")
    home_anchor = col("resident").bitwiseXOR(_bit_mask(_syndrome(col("resident"))))
    build_df = build_df.select(
        "resident", home_anchor.alias("anchor"), _anchor_bucket(home_anchor)
    )
    probe_df = _expand_to_anchors(
        fingerprints.toDF("visitor"), _COVERING_RADIUS + max_distance
    )
    candidates = probe_df.join(
        build_df.repartition("cell").hint("shuffle_hash"), ["cell", "anchor"]
    )
    matches = candidates.filter(
        f"visitor < resident AND bit_count(visitor ^ resident) <= {max_distance}"
    )
    # Both sides are already partitioned by cell, which is enough for a join on cell and anchor.
    with overriding(
        candidates.sparkSession,
        "spark.sql.requireAllClusterKeysForCoPartition",
        "false",
    ):
        return store(matches.select("visitor", "resident"))


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``doc`` key, fingerprint (``node``), ``root`` and ``component_id``."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    prefer_small_batches(docs.sparkSession)
    hashed_df = store(
        docs.select(document_key(), fingerprint_udf(text_bytes()).alias("node"))
    )
    nodes = hashed_df.groupBy("node").agg(
        F.min("doc.doc_id").alias("first_id"), count("*").alias("n_rows")
    )
    nodes = store(nodes)
    components_df = label_components(
        nodes, find_hamming_pairs(nodes.select("node"), max_distance)
    )
    return skew_aware_left_join(hashed_df, components_df, "node", "n_rows")


def _expand_to_anchors(probe_df: DataFrame, radius: int) -> DataFrame:
    """Shuffle each ``visitor`` to its buckets, then emit each ``anchor`` within ``radius`` bits."""
    spark = probe_df.sparkSession
    probe = col("visitor")
    # The table size depends only on the radius: 43,745 bit masks for radius 3, and 679,121 for 4.
    patterns_df = create_report_df(
        spark,
        _build_flip_patterns(radius),
        "route int, syndrome int, flips array<bigint>",
    )
    first_flips_df = patterns_df.select(
        "route", "syndrome", col("flips")[0].alias("flip")
    )
    # The fingerprints come from a few small files, so repartition before the join fans out.
    return (
        probe_df.repartition(get_shuffle_partitions(spark), probe)
        .withColumn("syndrome", _syndrome(probe))
        .join(broadcast(first_flips_df), "syndrome")
        .select(probe, "route", _anchor_bucket(probe.bitwiseXOR(col("flip"))))
        .repartition("cell")
        .join(broadcast(patterns_df), "route")
        .select(probe, "cell", explode("flips").alias("flip"))
        .select(probe, "cell", probe.bitwiseXOR(col("flip")).alias("anchor"))
    )


def _build_flip_patterns(radius: int) -> list[tuple[int, int, list[int]]]:
    """Enumerate the XOR masks of at most ``radius`` bits that map a value to an anchor.

    A mask applies to the values that share its syndrome. Masks are grouped by syndrome and target
    bucket. Returns the id (``route``), syndrome and bit masks of each group.
    """
    mask_groups = defaultdict(list)
    for n_flips in range(radius + 1):
        for positions in itertools.combinations(range(_BITS), n_flips):
            syndrome = mask = 0
            for position in positions:
                syndrome ^= position
                mask |= 1 << position
            signed_mask = int.from_bytes(mask.to_bytes(8), signed=True)
            mask_groups[syndrome, mask & _BUCKET_MASK].append(signed_mask)
    return [
        (i, syndrome, masks)
        for i, ((syndrome, _), masks) in enumerate(mask_groups.items())
    ]


def _syndrome(value: Column) -> Column:
    """Compute the XOR of the set bit positions, using one parity check per syndrome bit."""
    syndrome = lit(0)
    for bit in (1, 2, 4, 8, 16, 32):
        mask = sum(1 << position for position in range(_BITS) if position & bit) - (
            1 << _BITS
        )
        syndrome += bit_count(value.bitwiseAND(lit(mask))) % 2 * bit
    return syndrome


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), position)


def _anchor_bucket(anchor: Column) -> Column:
    return anchor.bitwiseAND(_BUCKET_MASK).alias("cell")
