"""Aggregate n-gram counts across blocks and return to each block the global totals for its own n-grams.

Counts are shuffled as messages, each holding the sorted, delta-encoded and compressed keys of one key range
along with their counts. A response holds only the totals, in request order. This shuffles a fifth as much data
as one row per n-gram. With many blocks, messages are merged over several hops, so that they stay large and no
task receives from more than `fan_out` senders, however frequent an n-gram is.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData

COUNT_MESSAGE_SCHEMA = (
    "sender int, receiver int, length int, keys binary, counts binary"
)
COUNT_RESPONSE_SCHEMA = "asker int, answerer int, answered_length int, totals binary"


def build_message_table(messages: list[tuple]) -> pa.Table:
    """Build an Arrow table from `COUNT_MESSAGE_SCHEMA` rows."""
    return _build_arrow_table(
        messages, ["sender", "receiver", "length"], ["keys", "counts"]
    )


def unpack_totals(responses: pa.Table, length: int) -> np.ndarray:
    """Decode the totals for one sender's n-grams of the given length, in key order."""
    matching = responses.filter(pc.field("answered_length") == length).sort_by(
        "answerer"
    )
    return np.concatenate(
        [np.empty(0, np.uint64), *map(_decompress_ints, matching["totals"].to_pylist())]
    ).view(np.int64)


class MergedCounts:
    """A task's messages for one n-gram length, merged into sorted distinct `keys` and summed `counts`."""

    def __init__(self, messages: pa.Table, length: int) -> None:
        matching = messages.filter(pc.field("length") == length)
        keys = [
            np.cumsum(_decompress_ints(packed))
            for packed in matching["keys"].to_pylist()
        ]
        counts = np.concatenate(
            [
                np.empty(0, np.uint64),
                *map(_decompress_ints, matching["counts"].to_pylist()),
            ]
        )
        self.length = length
        self._senders = matching["sender"].to_pylist()
        self._ends = np.cumsum(list(map(len, keys)))
        self.keys, self._slots = np.unique(
            np.concatenate([np.empty(0, np.uint64), *keys]), return_inverse=True
        )
        self.counts = np.bincount(self._slots, counts).astype(np.int64)

    def answer(self, node: int, totals: np.ndarray) -> Iterator[tuple]:
        """Yield a `COUNT_RESPONSE_SCHEMA` row for each sender, given the totals of the merged keys."""
        for sender, sender_totals in zip(
            self._senders, np.split(totals[self._slots], self._ends)
        ):
            yield sender, node, self.length, _compress_ints(sender_totals)


@dataclass(frozen=True)
class CountExchange:
    """Multi-hop shuffle among `fan_out ** hops` nodes. Each starts with a block of texts and ends with a key range."""

    fan_out: int
    hops: int

    @classmethod
    def between(cls, num_blocks: int, max_fan_out: int) -> "CountExchange":
        """Create the exchange with the fewest hops that has a node for every block."""
        hops = max(1, math.ceil(math.log(num_blocks, max_fan_out)))
        return cls(math.ceil(num_blocks ** (1 / hops)), hops)

    @property
    def nodes(self) -> int:
        return self.fan_out**self.hops

    def at_nodes(self, df: DataFrame, node_col: str) -> GroupedData:
        """Repartition and group by node id, with one partition per node.

        The columns are re-aliased so that the result can be cogrouped with a DataFrame derived from `df`.
        """
        return (
            df.repartitionById(self.nodes, node_col).toDF(*df.columns).groupBy(node_col)
        )

    def send(
        self, node: int, length: int, keys: np.ndarray, counts: np.ndarray, hop: int = 1
    ) -> Iterator[tuple]:
        """Split sorted keys and their counts into one `COUNT_MESSAGE_SCHEMA` row per next-hop receiver."""
        stride = self.fan_out ** (self.hops - hop)
        destinations = (
            (keys >> np.uint64(32)) * np.uint64(self.nodes) >> np.uint64(32)
        ).view(np.int64)
        receivers = destinations // stride * stride + node % stride
        starts = np.flatnonzero(np.diff(receivers, prepend=-1)).tolist()
        for start, stop in zip(starts, [*starts[1:], len(keys)]):
            deltas = np.diff(keys[start:stop], prepend=np.uint64(0))
            yield node, int(receivers[start]), length, _compress_ints(
                deltas
            ), _compress_ints(counts[start:stop])

    def settle(
        self, messages: DataFrame, hop: int = 1
    ) -> tuple[DataFrame, GroupedData]:
        """Return the responses to `messages` and the final hop's groups, each holding all counts for its key range."""

        def forward_messages(key: tuple[pa.Scalar], incoming: pa.Table) -> pa.Table:
            outgoing = (
                self.send(
                    key[0].as_py(), merged.length, merged.keys, merged.counts, hop + 1
                )
                for merged in _merge_counts_by_length(incoming)
            )
            return build_message_table(
                [message for batch in outgoing for message in batch]
            )

        def build_responses(key: tuple[pa.Scalar], incoming: pa.Table) -> pa.Table:
            return _build_response_table(
                [
                    row
                    for merged in _merge_counts_by_length(incoming)
                    for row in merged.answer(key[0].as_py(), merged.counts)
                ]
            )

        def relay_responses(
            key: tuple[pa.Scalar], incoming: pa.Table, responses: pa.Table
        ) -> pa.Table:
            relayed = (
                merged.answer(key[0].as_py(), unpack_totals(responses, merged.length))
                for merged in _merge_counts_by_length(incoming)
            )
            return _build_response_table([row for rows in relayed for row in rows])

        by_receiver = self.at_nodes(messages, "receiver")
        if hop == self.hops:
            return (
                by_receiver.applyInArrow(build_responses, COUNT_RESPONSE_SCHEMA),
                by_receiver,
            )
        responses, final_groups = self.settle(
            by_receiver.applyInArrow(forward_messages, COUNT_MESSAGE_SCHEMA), hop + 1
        )
        cogrouped = self.at_nodes(messages, "receiver").cogroup(
            self.at_nodes(responses, "asker")
        )
        return (
            cogrouped.applyInArrow(relay_responses, COUNT_RESPONSE_SCHEMA),
            final_groups,
        )


def _merge_counts_by_length(messages: pa.Table) -> Iterator[MergedCounts]:
    return (
        MergedCounts(messages, length)
        for length in messages["length"].unique().to_pylist()
    )


def _build_response_table(responses: list[tuple]) -> pa.Table:
    return _build_arrow_table(
        responses, ["asker", "answerer", "answered_length"], ["totals"]
    )


def _build_arrow_table(
    rows: list[tuple], int_cols: list[str], binary_cols: list[str]
) -> pa.Table:
    fields = dict.fromkeys(int_cols, pa.int32()) | dict.fromkeys(
        binary_cols, pa.binary()
    )
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(fields)))


def _compress_ints(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress integers. Grouping bytes by significance turns unused bytes into compressible runs."""
    return zstandard.compress(
        values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _decompress_ints(packed: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(packed), np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view("<u8")
        .ravel()
    )
