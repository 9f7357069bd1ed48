"""A hash-partitioned count table that is joined to the keys of every block and scales to trillions of keys.

One row per key would cost about thirty bytes in every shuffle. Instead, the keys sent from one task to another are
packed into one row of sorted, compressed columns, at about four bytes per key, and only counts are returned. To keep
those rows large, no group splits its keys more than ``fan_out`` ways: a larger table uses several shuffle steps, each
of which sums counts by key and narrows the hash range. Every group is therefore about one block in size, regardless of
key skew.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from puddlecast.llm.batches import lengths_to_offsets, find_run_offsets
from puddlecast.llm.relations import group_round_robin

REQUESTS_SCHEMA = "sender int, receiver int, size bigint, first_key bigint, steps binary, counts binary"
_REPLIES_SCHEMA = "sender int, receiver int, size bigint, counts binary"
# Hash bits per key within a partition. About one key in a million collides with another and shares its count.
_KEY_BITS = 40


@dataclass(frozen=True)
class CountTable:
    """The layout of a count table with ``fan_out ** n_steps`` partitions."""

    fan_out: int
    n_steps: int

    @classmethod
    def for_blocks(cls, n_blocks: int, max_fan_out: int) -> "CountTable":
        n_steps = next(steps for steps in count(1) if max_fan_out**steps >= n_blocks)
        return cls(
            next(fan_out for fan_out in count(1) if fan_out**n_steps >= n_blocks),
            n_steps,
        )

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Convert hashes to keys whose leading bits are the partition id."""
        return (hashes % (self.fan_out**self.n_steps << self._key_bits)).view(np.int64)

    def requests(self, block_id: int, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Build the request rows that add a block's ``counts`` to its sorted, distinct ``keys`` and query the totals."""
        return self._split(0, block_id, keys, counts)

    def replies(self, requests: DataFrame, step: int = 1) -> DataFrame:
        """Return one reply per request. Pass all replies for a ``sender`` to :func:`totals` to decode its counts."""
        grouped_requests = group_round_robin(requests, "receiver")
        if step == self.n_steps:
            return grouped_requests.applyInArrow(
                lambda rows: _lookup_counts(rows, None), _REPLIES_SCHEMA
            )

        def aggregate_and_forward(rows: pa.Table) -> pa.Table:
            keys, sort_order, run_offsets = _sort_keys(rows)
            return self._split(
                step,
                rows["receiver"][0].as_py(),
                keys[run_offsets[:-1]],
                _sum_counts_by_key(rows, sort_order, run_offsets),
            )

        grouped_replies = group_round_robin(
            self.replies(
                grouped_requests.applyInArrow(aggregate_and_forward, REQUESTS_SCHEMA),
                step + 1,
            ),
            "sender",
        )
        return grouped_requests.cogroup(grouped_replies).applyInArrow(
            lambda rows, reply_rows: _lookup_counts(rows, totals(reply_rows)),
            _REPLIES_SCHEMA,
        )

    @property
    def _key_bits(self) -> int:
        return min(_KEY_BITS, 63 - (self.fan_out**self.n_steps).bit_length())

    def _split(
        self, step: int, sender: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Partition sorted keys by hash range into one request row per receiver.

        After ``step`` steps, a group holds one of ``fan_out ** step`` hash ranges for that many adjacent blocks.
        """
        n_ranges = self.fan_out ** (step + 1)
        range_ids = (keys >> self._key_bits) // (self.fan_out**self.n_steps // n_ranges)
        rows = [
            {
                "sender": np.int32(sender),
                "receiver": np.int32(sender - sender % n_ranges + range_ids[start]),
                "size": stop - start,
                "first_key": keys[start],
                "steps": _compress_integers(
                    np.diff(keys[start:stop], prepend=keys[start])
                ),
                "counts": _compress_integers(counts[start:stop]),
            }
            for start, stop in pairwise(find_run_offsets(range_ids))
        ]
        return pa.Table.from_pylist(rows)


def totals(replies: pa.Table) -> np.ndarray:
    """Return the total count for each of a sender's keys, in key order."""
    return np.concatenate(
        list(_decompress_integers(replies.sort_by("receiver"), "counts"))
    )


def _sort_keys(requests: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted keys of all requests, their original indices, and the offsets of runs of equal keys."""
    encoded_keys = zip(
        requests["first_key"].to_pylist(),
        _decompress_integers(requests, "steps"),
        strict=True,
    )
    keys = np.concatenate(
        [first_key + deltas.cumsum() for first_key, deltas in encoded_keys]
    )
    sort_order = np.argsort(keys, kind="stable")
    keys = keys[sort_order]
    return keys, sort_order, find_run_offsets(keys)


def _sum_counts_by_key(
    requests: pa.Table, sort_order: np.ndarray, run_offsets: np.ndarray
) -> np.ndarray:
    return np.add.reduceat(
        np.concatenate(list(_decompress_integers(requests, "counts")))[sort_order],
        run_offsets[:-1],
    )


def _lookup_counts(requests: pa.Table, key_totals: np.ndarray | None) -> pa.Table:
    """Join each request to ``key_totals``, the count per distinct key. If None, sum the requests' own counts."""
    joined, sort_order, run_offsets = _sort_keys(requests)
    joined[sort_order] = np.repeat(
        (
            _sum_counts_by_key(requests, sort_order, run_offsets)
            if key_totals is None
            else key_totals
        ),
        np.diff(run_offsets),
    )
    compressed_counts = [
        _compress_integers(joined[start:stop])
        for start, stop in pairwise(lengths_to_offsets(requests["size"].to_numpy()))
    ]
    return requests.select(["sender", "receiver", "size"]).append_column(
        "counts", pa.array(compressed_counts)
    )


def _compress_integers(values: np.ndarray) -> bytes:
    """Compress non-negative integers as byte planes, least significant first, omitting all-zero high planes."""
    byte_width = -(-int(values.max()).bit_length() // 8)
    planes = values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :byte_width].T
    compressor = zlib.compressobj(strategy=zlib.Z_HUFFMAN_ONLY)
    return (
        b"".join(
            compressor.compress(plane.tobytes()) + compressor.flush(zlib.Z_BLOCK)
            for plane in planes
        )
        + compressor.flush()
    )


def _decompress_integers(rows: pa.Table, column_name: str) -> Iterator[np.ndarray]:
    for size, compressed in zip(
        rows["size"].to_pylist(), rows[column_name].to_pylist(), strict=True
    ):
        planes = np.frombuffer(zlib.decompress(compressed), np.uint8).reshape(-1, size)
        values = np.zeros((size, 8), np.uint8)
        values[:, : len(planes)] = planes.T
        yield values.view("<i8").ravel()
