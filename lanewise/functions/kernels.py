"""Vectorized kernels over bounded Arrow batches, for operations that have no Spark built-in."""

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches to at least ``rows`` rows each; the last may have fewer."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= rows:
            yield pa.concat_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pa.concat_batches(buffer)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``keys`` to about ``rows`` rows each, without splitting a group."""
    buffer = []
    for chunk in coalesce_batches(batches, rows):
        last_group_start = np.flatnonzero(_is_group_start(chunk, keys))[-1]
        if last_group_start:
            yield pa.concat_batches([*buffer, chunk[:last_group_start]])
            buffer = []
        buffer.append(chunk[last_group_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def _is_group_start(rows: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return a mask of the first row and every row whose keys differ from the previous row's."""
    key_changes = [pc.not_equal(rows[name][1:], rows[name][:-1]) for name in keys]
    return np.append(True, np.any(key_changes, axis=0))


def _factorize_rows(columns: Sequence[pa.Array]) -> np.ndarray:
    """Assign a zero-based integer code to each distinct combination of column values."""
    codes = np.zeros(len(columns[0]), dtype=np.int64)
    for column in columns:
        encoded = column.dictionary_encode()
        pair_codes = codes * len(encoded.dictionary) + encoded.indices.to_numpy()
        codes = (
            pa.array(pair_codes).dictionary_encode().indices.to_numpy().astype(np.int64)
        )
    return codes


def aggregate_slides(
    samples: pa.RecordBatch, slide_s: int, tail_size: int
) -> pa.RecordBatch:
    """Return the latest sample per vehicle and slide interval, with ``reports`` and ``tail``.

    ``reports`` is the sample count, and ``tail`` lists the last ``tail_size`` samples in time order.
    """
    values = samples.select(["unix_time", "dist", "lane"])
    time, dist, lane = (column.to_numpy() for column in values.columns)
    group_ids = _factorize_rows(
        [samples["highway"], samples["plate"], pa.array(time // slide_s)]
    )
    order = np.lexsort((lane, dist, time, group_ids))

    report_counts = np.bincount(group_ids)
    group_ends = np.cumsum(report_counts)
    tail_indices = order[
        group_ends[group_ids[order]] - np.arange(len(order)) <= tail_size
    ]
    offsets = pa.array(
        np.append(0, np.cumsum(np.minimum(report_counts, tail_size))), pa.int32()
    )
    tails = pa.ListArray.from_arrays(
        offsets, values.take(tail_indices).to_struct_array()
    )
    latest = samples.take(order[group_ends - 1])
    return latest.append_column("reports", pa.array(report_counts)).append_column(
        "tail", tails
    )


def sessionize_reports(
    reports: pa.RecordBatch, keys: Sequence[str], max_gap: int
) -> pa.RecordBatch:
    """Split each key's reports into sessions wherever the gap in ``tick`` exceeds ``max_gap``.

    Return one row per session with its last time, its furthest position at that time, and its
    aggregates.
    """
    group_ids = _factorize_rows([reports[name] for name in keys])
    order = np.lexsort(
        (reports["lane"], reports["dist"], reports["unix_time"], group_ids)
    )
    tick, time, dist, is_exit = (
        np.asarray(reports[name])[order]
        for name in ("tick", "unix_time", "dist", "is_exit")
    )
    boundaries = np.flatnonzero(
        (np.diff(group_ids[order]) > 0) | (np.diff(tick) > max_gap)
    )
    first = np.append(0, boundaries + 1)
    last = np.append(boundaries, len(order) - 1)

    exit_time = np.maximum.reduceat(np.where(is_exit, time, -np.inf), first)
    aggregates = {
        "first_time": time[first],
        "ticks": tick[last] - tick[first],
        "reports": last - first + 1,
        "min_dist": np.minimum.reduceat(dist, first),
        "max_dist": np.maximum.reduceat(dist, first),
        "has_exit": np.isfinite(exit_time),
        "ends_in_exit": exit_time == time[last],
    }
    latest = reports.drop_columns(["tick", "is_exit"]).take(order[last])
    return pa.record_batch(
        [*latest.columns, *aggregates.values()],
        names=[*latest.schema.names, *aggregates],
    )


def merge_session_batches(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    max_gap: int,
    max_buffered_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Merge each key's sessions across batches if they overlap or are at most ``max_gap`` apart.

    The input is the output of :func:`sessionize_reports` plus a ``last_tick`` column. Once
    ``max_buffered_rows`` separate sessions are buffered, they are flushed as is and merging restarts.
    """
    buffer = []
    for batch in batches:
        buffer = [_merge_sessions(pa.concat_batches([*buffer, batch]), keys, max_gap)]
        if buffer[0].num_rows >= max_buffered_rows:
            yield buffer.pop()
    yield from buffer


def _merge_sessions(
    sessions: pa.RecordBatch, keys: Sequence[str], max_gap: int
) -> pa.RecordBatch:
    group_ids = _factorize_rows([sessions[name] for name in keys])
    order = np.lexsort(
        (sessions["lane"], sessions["dist"], sessions["unix_time"], group_ids)
    )

    def sort_by_end(name: str) -> np.ndarray:
        return np.asarray(sessions[name])[order]

    # With starts and ends sorted separately, every gap lies between an end and the next start.
    starts = np.subtract(sessions["last_tick"], sessions["ticks"])
    starts = starts[np.lexsort((starts, group_ids))]
    ends = sort_by_end("last_tick")
    boundaries = np.flatnonzero(
        (np.diff(group_ids[order]) > 0) | (starts[1:] - ends[:-1] > max_gap)
    )
    first = np.append(0, boundaries + 1)
    last = np.append(boundaries, len(order) - 1)

    time = sort_by_end("unix_time")
    exit_time = np.maximum.reduceat(
        np.where(sort_by_end("ends_in_exit"), time, -np.inf), first
    )
    aggregates = {
        "first_time": np.minimum.reduceat(sort_by_end("first_time"), first),
        "ticks": ends[last] - starts[first],
        "reports": np.add.reduceat(sort_by_end("reports"), first),
        "min_dist": np.minimum.reduceat(sort_by_end("min_dist"), first),
        "max_dist": np.maximum.reduceat(sort_by_end("max_dist"), first),
        "has_exit": np.logical_or.reduceat(sort_by_end("has_exit"), first),
        "ends_in_exit": exit_time == time[last],
    }
    latest = sessions.drop_columns(list(aggregates)).take(order[last])
    return pa.record_batch(
        [*latest.columns, *aggregates.values()], schema=sessions.schema
    )


def greatest_per_key(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Return the maximum row per key (the first column), ordered by the remaining columns."""
    names = rows.schema.names
    sorted_rows = rows.sort_by([(name, "descending") for name in names])
    return sorted_rows.filter(_is_group_start(sorted_rows, names[:1]))


def bundle_rows(
    rows: pa.RecordBatch, keys: Sequence[str], max_rows: int
) -> pa.RecordBatch:
    """Group by ``keys``, collecting other columns into ``bundle`` lists of up to ``max_rows`` rows."""
    group_ids = _factorize_rows([rows[name] for name in keys])
    order = np.argsort(group_ids, kind="stable")
    is_bundle_start = (np.diff(group_ids[order], prepend=-1) > 0) | (
        np.arange(len(order)) % max_rows == 0
    )
    starts = np.flatnonzero(is_bundle_start)
    values = rows.drop_columns(keys).take(order).to_struct_array()
    bundles = pa.ListArray.from_arrays(
        pa.array(np.append(starts, len(order)), pa.int32()), values
    )
    return rows.select(keys).take(order[starts]).append_column("bundle", bundles)


def find_local_roots(edges: pa.RecordBatch, keys: Sequence[str]) -> pa.RecordBatch:
    """Map each node to the lowest-ranked node of its connected component within this batch."""
    key_columns = [pa.concat_arrays([edges[name], edges[name]]) for name in keys]
    endpoints = pa.concat_arrays([edges["a"], edges["b"]])
    ranks = np.concatenate([edges["rank_a"].to_numpy(), edges["rank_b"].to_numpy()])

    codes = _factorize_rows([*key_columns, endpoints])
    first_seen = np.unique(codes, return_index=True)[1]
    rank_order = np.argsort(ranks[first_seen], kind="stable")
    a, b = np.split(np.argsort(rank_order)[codes], 2)

    root = np.arange(len(rank_order))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]

    indices = first_seen[rank_order]
    columns = [column.take(indices) for column in (*key_columns, endpoints)] + [
        endpoints.take(indices[root])
    ]
    return pa.record_batch(columns, names=[*keys, "node", "root"])


def with_flow_speed(loads: pa.RecordBatch, road_keys: Sequence[str]) -> pa.RecordBatch:
    """Return the ``is_own`` rows with ``flow_speed``, the weighted mean speed at and ahead of each.

    Weights are ``1 / (1 + gap ** 2)``. Each input row holds the number of ``vehicles`` at its dist
    and the total ``cells`` they moved. The input must contain whole roads, sorted by road and dist.
    """
    is_road_start = _is_group_start(loads, road_keys)
    is_cell_start = is_road_start | _is_group_start(loads, ["dist"])
    row_to_cell = np.cumsum(is_cell_start) - 1
    dist = loads["dist"].to_numpy()[is_cell_start].astype(np.float64)
    vehicle_counts, cells_moved = (
        np.bincount(row_to_cell, loads[name].fill_null(0))
        for name in ("vehicles", "cells")
    )
    cell_to_road = np.cumsum(is_road_start[is_cell_start]) - 1
    road_end = np.cumsum(np.bincount(cell_to_road))[cell_to_road]

    # Each iteration advances every lookahead index to the next occupied cell, until its road ends.
    is_own = loads["is_own"].to_numpy(zero_copy_only=False)
    origin = lookahead = np.unique(row_to_cell[is_own])
    weighted_vehicles, weighted_cells = np.zeros((2, len(dist)))
    while len(origin):
        weight = 1 / (1 + (dist[lookahead] - dist[origin]) ** 2)
        weighted_vehicles[origin] += weight * vehicle_counts[lookahead]
        weighted_cells[origin] += weight * cells_moved[lookahead]
        has_next = lookahead + 1 < road_end[origin]
        origin = origin[has_next]
        lookahead = lookahead[has_next] + 1

    output_cells = row_to_cell[is_own]
    flow_speed = pa.array(
        weighted_cells[output_cells] / weighted_vehicles[output_cells]
    )
    return loads.filter(is_own).append_column("flow_speed", flow_speed)
