"""Low-cost estimates from small, mergeable sketches, for planning and initial checks."""

import math
import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
    zeroifnull,
)

from sensorferry.functions.measurements import is_finite
from sensorferry.functions.times import at
from sensorferry.operators.cleaning import clean_hits, normalize_room, require_room
from sensorferry.schema import KEY_COLUMNS

ALL_FILES = "*"

# 2^14 registers give a standard error of 0.8% in at most 16 kB per file.
_REGISTER_BITS = 14

# A split-block Bloom filter sets one bit in each word of a key's block. At 12 bits per key, the
# false positive rate is about 0.4%.
_WORDS = [f"word_{i}" for i in range(8)]
_BITS_PER_KEY = 12


def _key_sketch() -> Column:
    return hll_sketch_agg(xxhash64(*KEY_COLUMNS), _REGISTER_BITS)


def key_sketches(hits: DataFrame) -> DataFrame:
    """Count valid ``hits`` per file and build a HyperLogLog ``sketch`` of their keys."""
    by_file = clean_hits(hits).groupBy("file_name")
    return by_file.agg(count("*").alias("hits"), _key_sketch().alias("sketch"))


def estimate_readings(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct readings per file, and across all files under the scope ``*``."""
    aggregations = [
        zeroifnull(F.sum("hits")).alias("hits"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("estimated_keys"),
    ]
    per_file = sketches.groupBy(col("file_name").alias("scope")).agg(*aggregations)
    return per_file.unionByName(
        sketches.agg(lit(ALL_FILES).alias("scope"), *aggregations)
    )


def ppm_quantiles(sides: Mapping[str, DataFrame], accuracy: int = 1_000) -> DataFrame:
    """Estimate ppm p50, p90 and p99 per side and room, with relative rank error 1/``accuracy``."""
    labelled = [
        df.select(lit(side).alias("side"), "number", "ppm")
        for side, df in sides.items()
    ]
    values = reduce(DataFrame.unionByName, labelled).filter(is_finite("ppm"))
    quantiles = percentile_approx("ppm", [0.5, 0.9, 0.99], accuracy)
    return values.groupBy("side", "number").agg(
        count("*").alias("readings"),
        *(quantiles[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])),
    )


def heavy_hitter_rooms(hits: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Return the rooms that account for at least ``min_share`` of the hits that have a room.

    Counts are exact, since shuffling one count per room per task costs no more than a sketch.
    """
    hits_with_room = require_room(hits)
    counts = (
        normalize_room(hits_with_room)
        .groupBy("number")
        .agg(count("*").alias("estimated_hits"))
    )
    with_total = counts.withColumn(
        "total_hits", hits_with_room.agg(count("*")).scalar()
    )
    return with_total.filter(col("estimated_hits") >= min_share * col("total_hits"))


def _bloom_block(num_blocks: int) -> Column:
    return pmod(xxhash64(*KEY_COLUMNS), lit(num_blocks)).alias("block")


def _bloom_bit_masks() -> dict[str, Column]:
    """Return the key's single-bit mask for each word of its Bloom filter block."""
    hash_expr = f"xxhash64('bits', {', '.join(KEY_COLUMNS)})"
    return {
        word: expr(f"shiftleft(1L, int(shiftrightunsigned({hash_expr}, {6 * i}) & 63))")
        for i, word in enumerate(_WORDS)
    }


def key_filter(documents: DataFrame) -> DataFrame:
    """Build a Bloom filter of the document keys, as a table with one row per block.

    A table scales with the target, whereas a single in-memory filter would outgrow a task.
    """
    estimated_keys = documents.agg(hll_sketch_estimate(_key_sketch())).first()[0]
    num_blocks = math.ceil(estimated_keys * _BITS_PER_KEY / (64 * len(_WORDS))) + 1
    words = [bit_or(mask).alias(word) for word, mask in _bloom_bit_masks().items()]
    return (
        documents.groupBy(_bloom_block(num_blocks))
        .agg(*words)
        .withColumn("blocks", lit(num_blocks))
    )


def find_definitely_absent_keys(
    readings: DataFrame, bloom_filter: DataFrame
) -> DataFrame:
    """Return the reading keys that are definitely absent from a :func:`key_filter` Bloom filter."""
    first_block = bloom_filter.select("blocks").first()
    keys = readings.select(
        *KEY_COLUMNS, _bloom_block(first_block["blocks"] if first_block else 1)
    )
    bits_unset = [
        zeroifnull(word).bitwiseAND(mask) == 0
        for word, mask in _bloom_bit_masks().items()
    ]
    return (
        keys.join(bloom_filter, "block", "left")
        .filter(reduce(operator.or_, bits_unset))
        .select(*KEY_COLUMNS)
    )


def balanced_slices(readings: DataFrame, num_slices: int = 16) -> DataFrame:
    """Split ``jptime`` into consecutive ranges with roughly equal row counts, without sorting."""
    percentiles = [i / num_slices for i in range(1, num_slices + 1)]
    upper_bounds = (
        readings.agg(percentile_approx("jptime", percentiles)).first()[0] or []
    )
    slice_no = sum(
        ((col("jptime") > at(bound)).cast("int") for bound in upper_bounds[:-1]), lit(1)
    )
    return readings.groupBy(slice_no.alias("slice_no")).agg(
        F.min("jptime").alias("first_jptime"),
        F.max("jptime").alias("last_jptime"),
        count("*").alias("readings"),
    )
