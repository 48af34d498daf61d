"""Detect exact and near-duplicate texts, so that repeated texts do not bias per-language statistics."""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.llm.arrays import mix64, lengths_to_offsets, run_start_mask
from wardstat.llm.texts import Words

SKETCH_SCHEMA = "digest binary, minima array<long>"

_SHINGLE_WORDS = 5
_NUM_MINHASHES = 16


def sketch(words: Words) -> dict[str, pa.Array]:
    """Compute each text's digest and the MinHash signature of its five-word shingles."""
    hashes, row, _, _ = words.windows(_SHINGLE_WORDS, whole_if_shorter=True)
    hashes, starts = mix64(hashes), np.flatnonzero(run_start_mask(row))
    minima = np.stack(
        [
            np.minimum.reduceat(hashes * coeff, starts)
            for coeff in mix64(np.arange(_NUM_MINHASHES)) | 1
        ],
        axis=1,
    )
    digests = [
        xxhash.xxh3_128_digest(text)
        for text in np.split(words.data, words.offsets[1:-1])
    ]
    signatures = pa.ListArray.from_arrays(
        lengths_to_offsets((words.counts > 0) * _NUM_MINHASHES),
        minima.ravel().view(np.int64),
    )
    return {"digest": pa.array(digests, pa.binary()), "minima": signatures}


def deduplicate_texts(sketches: DataFrame) -> DataFrame:
    """Return one row per ``language`` and ``digest``, with the smallest ``key`` and the row count ``n_rows``.

    ``is_original`` is true unless at least half of a text's shingles, as estimated by MinHash, occur in texts
    of the same language with smaller keys. This marks one text in a group of near-duplicates as the original.
    """
    minhashes = sketches.select("key", "language", F.explode("minima").alias("minimum"))
    min_keys = minhashes.groupBy(F.xxhash64("language", "minimum")).agg(
        F.min("key").alias("key")
    )
    original_flags = min_keys.groupBy("key").agg(
        (2 * F.count("*") > _NUM_MINHASHES).alias("is_original")
    )
    texts = sketches.groupBy("language", "digest").agg(
        F.min("key").alias("key"), F.count("*").alias("n_rows")
    )
    return texts.join(original_flags.hint("merge"), "key", "left").fillna(
        {"is_original": False}
    )
