"""Drop unmatched rows before a shuffle join, using a Bloom filter stored as a DataFrame.

The filter is split into blocks of eight 64-bit words (Putze, Sanders and Singler, 2007). One hash selects a
key's block, and eight more select one bit in each word. Each block is a row, so the filter is built with a
regular aggregation and probed with a single lookup in a broadcast join, all within Spark's generated code.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.functions.sql import quoted
from wardstat.operators.shaping import union_tables
from wardstat.session import scratch_table

FILTER_BYTES_CONFIG_KEY = "spark.wardstat.filterBytes"

_WORDS_PER_BLOCK = 8
_MAX_KEYS_PER_BLOCK = 160
# Beyond this many scans, filtering costs about as much as shuffling all the rows.
_MAX_SCANS = 4


def false_positive_rate(keys_per_block: float) -> float:
    """Return the expected false-positive rate, averaged over a Poisson distribution of keys per block."""
    rate, probability = 0.0, math.exp(-keys_per_block)
    for num_keys in range(1, 4 * _MAX_KEYS_PER_BLOCK):
        probability *= keys_per_block / num_keys
        rate += probability * (1 - (63 / 64) ** num_keys) ** _WORDS_PER_BLOCK
    return rate


def compute_num_blocks(num_keys: int, rate: float) -> int:
    """Return the minimum number of blocks for ``num_keys`` keys at a false-positive rate of at most ``rate``."""
    loads = (
        load
        for load in range(_MAX_KEYS_PER_BLOCK, 1, -1)
        if false_positive_rate(load) <= rate
    )
    return max(1, math.ceil(num_keys / next(loads, 1)))


def apply_bloom_filter(
    rows: DataFrame, build_side: DataFrame, keys: Sequence[str], rate: float = 0.01
) -> DataFrame:
    """Keep all rows whose ``keys`` occur in ``build_side`` and about ``rate`` of the others, without shuffling them.

    The filter is sized from the distinct build-side keys, at about ten bits per key by default. No broadcast
    exceeds ``spark.wardstat.filterBytes``: a larger filter is split into shards, applied in sequential scans.
    If that would take too many scans, ``rows`` is returned unfiltered for the downstream join. Null keys match.
    """
    if (
        rows.select(*map(quoted, keys)).dtypes
        != build_side.select(*map(quoted, keys)).dtypes
    ):
        raise ValueError(
            "the keys must have the same types on both sides, or they would hash differently"
        )
    hash_expr = f"xxhash64({', '.join(map(quoted, keys))}) AS _hash"
    hashes = build_side.selectExpr(hash_expr)
    num_blocks = compute_num_blocks(
        hashes.agg(F.approx_count_distinct("_hash", 0.04)).first()[0], rate
    )
    num_shards = math.ceil(
        8
        * _WORDS_PER_BLOCK
        * num_blocks
        / int(rows.sparkSession.conf.get(FILTER_BYTES_CONFIG_KEY, str(128 << 20)))
    )
    if num_shards > _MAX_SCANS:
        return rows

    block_expr = f"pmod(_hash, {num_blocks}L)"
    bits = {
        f"_word{word}": f"shiftleft(1L, int(xxhash64(_hash) >>> {6 * word} & 63))"
        for word in range(_WORDS_PER_BLOCK)
    }
    words = (F.expr(f"bit_or({bit}) AS {word}") for word, bit in bits.items())
    bloom_filter = hashes.groupBy(F.expr(f"{block_expr} AS _block")).agg(*words)
    is_member = F.expr(
        " AND ".join(
            [
                f"{block_expr} = _block",
                *(f"{word} & {bit} <> 0" for word, bit in bits.items()),
            ]
        )
    )

    def filter_by_shard(shard: int) -> DataFrame:
        shard_blocks = F.broadcast(
            bloom_filter.filter(f"_block % {num_shards} = {shard}")
        )
        return (
            rows.selectExpr("*", hash_expr)
            .join(shard_blocks, is_member, "left_semi")
            .drop("_hash")
        )

    return (
        filter_by_shard(0)
        if num_shards == 1
        else union_tables(
            scratch_table(filter_by_shard(shard)) for shard in range(num_shards)
        )
    )
