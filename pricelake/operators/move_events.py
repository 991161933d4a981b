"""Downsample ticks to those that moved far enough from the last emitted price (the anchor).

Whether a tick is emitted depends on every earlier decision, so this cannot be a running aggregate. A skewed
symbol is still processed in parallel chunks (the `piece` column): whatever a chunk's incoming anchor, its first
event is one of the few ticks that set a new high or low within it.

1. Compute each chunk's final state for each of those candidate first events.
2. Scan these summaries in order to resolve each chunk's actual incoming anchor.
3. Emit each chunk's events starting from that anchor.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pricelake.operators.series import Series
from pricelake.operators.ticks import TIME_ORDER

_SEARCH_CHUNK_SIZE = 256

_OUTCOMES_SCHEMA = (
    "symbol string, piece int, ticks bigint, first_price array<double>, "
    "events array<bigint>, last_price array<double>, ticks_after array<bigint>"
)
_ENTRY_STATE_SCHEMA = pa.schema(
    {
        "symbol": pa.string(),
        "piece": pa.int32(),
        "anchor": pa.float64(),
        "events_before": pa.int64(),
        "ticks_before": pa.int64(),
    }
)
_EVENTS_SCHEMA = (
    "symbol string, event_number bigint, seq bigint, timestamp bigint, "
    "price double, anchor double, ticks_since bigint"
)


def price_move_events(ticks: DataFrame, threshold: float = 0.005) -> DataFrame:
    """Return each symbol's first tick and every tick that moved at least `threshold` relative to the last event.

    Expects the output of `filter_traded_ticks`.
    """
    series = Series.of(
        ticks.select("symbol", *TIME_ORDER, "price"), ["symbol"], TIME_ORDER
    )
    # Pass timestamps through Arrow as integers so that they don't pick up the session time zone.
    chunks = series.pieces.withColumn("timestamp", F.unix_micros("timestamp"))
    if series.has_pieces:
        split_chunks = chunks.where("is_split").groupBy("symbol", "piece")
        outcomes = split_chunks.applyInArrow(
            _with_sorted_input(_compute_chunk_outcomes, threshold), _OUTCOMES_SCHEMA
        )
        sorted_outcomes = outcomes.repartition("symbol").sortWithinPartitions(
            "symbol", "piece"
        )
        entry_states = sorted_outcomes.mapInArrow(
            partial(_resolve_entry_states, threshold=threshold),
            from_arrow_schema(_ENTRY_STATE_SCHEMA),
        )
        chunks = chunks.join(
            series.per_piece(entry_states), ["symbol", "piece"], "left"
        )
    events = chunks.groupBy("symbol", "piece").applyInArrow(
        _with_sorted_input(_emit_chunk_events, threshold), _EVENTS_SCHEMA
    )
    return events.withColumn("timestamp", F.timestamp_micros("timestamp"))


def _with_sorted_input(
    func: Callable[[pa.Table, float], pa.Table], threshold: float
) -> Callable:
    return lambda piece: func(
        piece.sort_by([(name, "ascending") for name in TIME_ORDER]), threshold
    )


def _find_next_event(
    prices: np.ndarray, start: int, anchor: float | None, threshold: float
) -> int | None:
    """Return the index of the first event at or after `start`, or None. The search window doubles each iteration."""
    if anchor is None:
        return start
    window_size = 64
    while start < len(prices):
        meets_threshold = (
            np.abs(prices[start : start + window_size] / anchor - 1) >= threshold
        )
        offset = int(meets_threshold.argmax())
        if meets_threshold[offset]:
            return start + offset
        start = start + window_size
        window_size = window_size * 2
    return None


def _candidate_first_events(prices: np.ndarray, threshold: float) -> np.ndarray:
    """Return the indices of new highs and lows, until no anchor can be within `threshold` of the whole range."""
    high = np.maximum.accumulate(prices)
    low = np.minimum.accumulate(prices)
    is_new_extreme = (prices[1:] > high[:-1]) | (prices[1:] < low[:-1])
    within_threshold = high[:-1] * (1 - threshold) <= low[:-1] * (1 + threshold) * (
        1 + 1e-9
    )
    return np.flatnonzero(np.r_[True, is_new_extreme & within_threshold])


def _summarize_event_chains(
    prices: np.ndarray, first_events: list[int], threshold: float
) -> list[tuple[int, int]]:
    """Return the event count and last event index of the chain starting at each first event."""
    starts = np.arange(0, len(prices), _SEARCH_CHUNK_SIZE)
    extremes = np.column_stack(
        [np.minimum.reduceat(prices, starts), np.maximum.reduceat(prices, starts)]
    ).ravel()

    def find_successor(event: int) -> int | None:
        """Find the next event, skipping segments whose min and max prices are both within the anchor's threshold."""
        segment = event // _SEARCH_CHUNK_SIZE + 1
        anchor = prices[event]
        if (
            index := _find_next_event(
                prices[: segment * _SEARCH_CHUNK_SIZE], event + 1, anchor, threshold
            )
        ) is not None:
            return index
        extreme = _find_next_event(extremes, 2 * segment, anchor, threshold)
        return (
            None
            if extreme is None
            else _find_next_event(
                prices, extreme // 2 * _SEARCH_CHUNK_SIZE, anchor, threshold
            )
        )

    # Chains from different first events converge quickly, so memoize the summary for each event.
    summaries: dict[int, tuple[int, int]] = {}
    for event in first_events:
        chain = []
        while event is not None and event not in summaries:
            chain.append(event)
            event = find_successor(event)
        count, last = (0, chain[-1]) if event is None else summaries[event]
        summaries.update(
            (index, (count + steps, last))
            for steps, index in enumerate(reversed(chain), 1)
        )
    return [summaries[first] for first in first_events]


def _compute_chunk_outcomes(piece: pa.Table, threshold: float) -> pa.Table:
    """Step 1: return one row with the chunk's outcome for each candidate first event."""
    prices = piece["price"].to_numpy()
    first_events = _candidate_first_events(prices, threshold)
    counts, last_events = np.array(
        _summarize_event_chains(prices, first_events.tolist(), threshold)
    ).T
    return pa.table(
        {
            "symbol": piece["symbol"][:1],
            "piece": piece["piece"][:1],
            "ticks": [len(prices)],
            "first_price": [prices[first_events]],
            "events": [counts],
            "last_price": [prices[last_events]],
            "ticks_after": [len(prices) - 1 - last_events],
        }
    )


def _resolve_entry_states(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Step 2: yield each chunk's incoming anchor, prior event count and tick count since the last event."""
    symbol = None
    anchor = None
    event_count = 0
    tick_count = 0
    for batch in batches:
        states = []
        for chunk in batch.to_pylist():
            if chunk["symbol"] != symbol:
                symbol = chunk["symbol"]
                anchor = None
                event_count = 0
                tick_count = 0
            states.append(
                dict(
                    zip(
                        _ENTRY_STATE_SCHEMA.names,
                        (symbol, chunk["piece"], anchor, event_count, tick_count),
                    )
                )
            )
            first = _find_next_event(
                np.array(chunk["first_price"]), 0, anchor, threshold
            )
            if first is None:
                tick_count += chunk["ticks"]
            else:
                anchor = chunk["last_price"][first]
                tick_count = chunk["ticks_after"][first]
                event_count += chunk["events"][first]
        yield pa.RecordBatch.from_pylist(states, _ENTRY_STATE_SCHEMA)


def _emit_chunk_events(piece: pa.Table, threshold: float) -> pa.Table:
    """Step 3: return the chunk's events. An unsplit symbol has no entry state and starts without an anchor."""
    state = piece.slice(0, 1).to_pylist()[0]
    anchor = state.get("anchor")
    prices = piece["price"].to_numpy()
    event_indices = []
    event = _find_next_event(prices, 0, anchor, threshold)
    while event is not None:
        event_indices.append(event)
        event = _find_next_event(prices, event + 1, prices[event], threshold)

    rows = np.array(event_indices, dtype=np.int64)
    event_numbers = (state.get("events_before") or 0) + np.arange(1, len(rows) + 1)
    events = piece.take(rows)
    return pa.table(
        {
            "symbol": events["symbol"],
            "event_number": event_numbers,
            **{name: events[name] for name in ("seq", "timestamp", "price")},
            "anchor": pa.array(
                np.r_[anchor or 0.0, prices[rows]][:-1], mask=event_numbers == 1
            ),
            "ticks_since": pa.array(
                np.diff(rows, prepend=-1 - (state.get("ticks_before") or 0)),
                mask=event_numbers == 1,
            ),
        }
    )
