"""Reassemble multiline CSV rows whose quoted fields contain line breaks.

A line that ends inside quotes either starts a multiline row or contains an unclosed quote. Its *stop* is
the first subsequent line that exits the quoted state. The lines up to and including the stop form one row if

* the stop closes the field correctly, before a separator or the end of the line;
* their combined field count matches the header;
* they do not look like standalone rows, and are within the size limit.

Otherwise the line is a malformed row, and parsing resumes at the next line. Each check is the difference
of two running sums, computed within each file split and then offset across splits. Lines can therefore be
classified without the preceding parser state, and no task needs more than one split. Sums are computed during
the scan, so finding row boundaries shuffles only the sums of lines that open or close a quoted field.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.operators.joins import broadcast_if_small, keys_fit_broadcast
from wardstat.session import scratch_table
from wardstat.sources.quoting import QuotingRules

# A quoted field longer than this is treated as unclosed. This bounds the size of the rows a task reassembles.
MAX_RUN_ON_BYTES = 32 << 20
# It is also treated as unclosed if its lines with the header's field count outnumber the others by this many.
MIN_EVIDENCE_ROWS = 10

_SUM_COLUMNS = ("number", "stops", "separators", "bytes", "likeness")
_CUMULATIVE_SPLIT_WINDOW = (
    "OVER (PARTITION BY file ORDER BY split ROWS UNBOUNDED PRECEDING)"
)
_SEGMENT_WINDOW = "OVER (PARTITION BY file ORDER BY stretch)"


def merge_multiline_rows(
    lines: DataFrame, quoting: QuotingRules, num_columns: int
) -> DataFrame:
    """Merge scanned lines (``file``, ``split``, ``line``) into rows with ``line`` and an ``unclosed`` quote flag."""
    line_sums = _with_running_sums(lines, quoting, num_columns)
    spans = scratch_table(
        _drop_overlapping_rows(
            scratch_table(_find_candidate_rows(line_sums, num_columns))
        )
    )
    if spans.isEmpty():
        return line_sums.selectExpr("line", "opens AS unclosed")
    span_lines = spans.selectExpr(
        "file", "explode(sequence(first, last)) AS number", "first"
    )
    joined = line_sums.select("file", "number", "line", "opens").join(
        span_lines.hint("broadcast" if keys_fit_broadcast(span_lines) else "merge"),
        ["file", "number"],
        "left",
    )
    merged_text = F.expr(
        "array_join(sort_array(collect_list(struct(number, line))).line, char(10)) AS line"
    )
    multiline_rows = (
        joined.filter("first IS NOT NULL").groupBy("file", "first").agg(merged_text)
    )
    single_line_rows = joined.filter("first IS NULL").selectExpr(
        "line", "opens AS unclosed"
    )
    return single_line_rows.union(multiline_rows.selectExpr("line", "FALSE"))


def _with_running_sums(
    lines: DataFrame, quoting: QuotingRules, num_columns: int
) -> DataFrame:
    """Add quote flags and a ``number`` to each line, and all running ``_SUM_COLUMNS`` if it opens or closes a field."""
    continuation = quoting.continuing("line")
    has_quote = """contains(line, '"')"""
    has_expected_fields = (
        f"{quoting.separators('line', unclosed_is_text=True)} + 1 = {num_columns}"
    )
    line_stats = lines.selectExpr(
        "xxhash64(file) AS file",
        "split",
        "line",
        f"{quoting.ends_inside('line')} AS opens",
        f"{quoting.cannot_continue('line')} AS closes_badly",
    ).selectExpr(
        "*",
        f"IF(opens, {quoting.separators('line')} + 1, NULL) AS values_begun",
        "1 AS number",
        f"int({has_quote} AND (closes_badly OR NOT {quoting.ends_inside(continuation)})) AS stops",
        f"IF({has_quote}, {quoting.separators(continuation)}, 0) AS separators",
        "octet_length(line) + 1 AS bytes",
        f"CASE WHEN line IN ('', char(13)) THEN 0 WHEN {num_columns} > 1 AND {has_expected_fields} THEN 1 ELSE -1 END AS likeness",
    )
    line_columns = ("file", "split", "line", "opens", "values_begun")
    deltas = line_stats.selectExpr(
        *line_columns, "stops = 1 AND NOT closes_badly AS closes", *_SUM_COLUMNS
    )
    schema = ", ".join(
        f"{name} {'bigint' if name in _SUM_COLUMNS else data_type}"
        for name, data_type in deltas.dtypes
    )
    split_sums = scratch_table(
        deltas.mapInArrow(_accumulate_within_splits, schema), compression="zstd"
    )
    non_null_sums = split_sums.filter("bytes IS NOT NULL")
    totals = non_null_sums.groupBy("file", "split").agg(
        *(F.max_by(name, "number").alias(name) for name in _SUM_COLUMNS)
    )
    offset_exprs = (
        f"sum({name}) {_CUMULATIVE_SPLIT_WINDOW} - {name} AS earlier_{name}"
        for name in _SUM_COLUMNS
    )
    offsets = broadcast_if_small(totals.selectExpr("file", "split", *offset_exprs))
    running_sum_exprs = (f"{name} + earlier_{name} AS {name}" for name in _SUM_COLUMNS)
    return split_sums.join(offsets, ["file", "split"]).selectExpr(
        *line_columns, "closes", *running_sum_exprs
    )


def _accumulate_within_splits(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute running sums of ``_SUM_COLUMNS`` within each split, in scan order.

    Sums other than ``number`` are null unless the line opens or closes a quoted field, or ends a batch or split.
    """
    previous_key, carry = None, 0
    for batch in filter(len, batches):
        file = batch["file"].to_numpy()
        split = batch["split"].to_numpy()
        ends = [
            *np.flatnonzero((file[1:] != file[:-1]) | (split[1:] != split[:-1])) + 1,
            len(batch),
        ]
        for start, end in zip([0, *ends], ends):
            lines, current_key = batch[start:end], (file[start], split[start])
            sums = np.array([lines[name].to_numpy() for name in _SUM_COLUMNS]).cumsum(
                axis=1, dtype=np.int64
            )
            sums += carry if current_key == previous_key else 0
            previous_key, carry = current_key, sums[:, -1:]
            null_mask = ~(np.asarray(lines["opens"]) | np.asarray(lines["closes"]))
            null_mask[-1] = False
            sum_arrays = {
                name: pa.array(values, mask=None if name == "number" else null_mask)
                for name, values in zip(_SUM_COLUMNS, sums)
            }
            yield pa.record_batch(
                {name: sum_arrays.get(name, lines[name]) for name in lines.schema.names}
            )


def _find_candidate_rows(line_sums: DataFrame, num_columns: int) -> DataFrame:
    """Find candidate start lines for a multiline row in each segment (``stretch``) between consecutive stops.

    ``last`` is the stop that ends the row. ``at_stop`` is the preceding stop, if it is a valid start line,
    and ``later`` is the first other valid start line.
    """
    starts = line_sums.filter("opens").selectExpr("* EXCEPT (line)", "stops AS stretch")
    ends = line_sums.filter("closes").select(
        "file", F.expr("stops - 1 AS stretch"), F.struct(*_SUM_COLUMNS).alias("stop")
    )
    candidates = starts.join(ends, ["file", "stretch"]).filter(
        f"values_begun + stop.separators - separators = {num_columns} AND stop.bytes - bytes <= {MAX_RUN_ON_BYTES}"
        f" AND stop.likeness - likeness < {MIN_EVIDENCE_ROWS}"
    )
    return candidates.groupBy("file", "stretch").agg(
        F.expr("min(number) FILTER (WHERE closes) AS at_stop"),
        F.expr("min(number) FILTER (WHERE NOT closes) AS later"),
        F.expr("min(stop.number) AS last"),
    )


def _drop_overlapping_rows(candidates: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` line of each multiline row, resolving overlaps as a sequential parser would.

    Rarely, a stop could both end one row and start the next. If the earlier row is unambiguous, it consumes the
    stop, leaving the next stop available. This alternates until a segment has a ``later`` start line.
    """
    next_segments = candidates.selectExpr(
        "file", "stretch + 1 AS stretch", "TRUE AS follows"
    )
    flagged = candidates.join(next_segments, ["file", "stretch"], "left")
    has_overlap = "at_stop IS NOT NULL AND follows IS NOT NULL"
    follows_unambiguous_row = f"NOT lag(stretch) {_SEGMENT_WINDOW} <=> stretch - 1 OR lag(later) {_SEGMENT_WINDOW} IS NOT NULL"
    resolved = (
        flagged.filter(has_overlap)
        .selectExpr("*", f"IF({follows_unambiguous_row}, stretch, NULL) AS anchor")
        .selectExpr(
            "file",
            f"IF((stretch - max(anchor) {_SEGMENT_WINDOW}) % 2 = 0, later, at_stop) AS first",
            "last",
        )
    )
    non_overlapping = flagged.filter(f"NOT ({has_overlap})").selectExpr(
        "file", "coalesce(at_stop, later) AS first", "last"
    )
    return non_overlapping.union(resolved.filter("first IS NOT NULL"))
