"""Re-Pair compression of one shard of token ids (Larsson and Moffat, 1999), with random-access decoding."""

from typing import NamedTuple

import numpy as np

from puddlecast.llm.batches import lengths_to_offsets, find_run_offsets

# Storing a rule costs about four symbols, so it must replace more pairs than that.
MIN_RULE_USES = 5
# Compression stops when a pass shortens the sequence by less than this fraction.
MIN_GAIN = 0.04
SEEK_INDEX_INTERVAL = 1024
_HASH_BITS = 18


class Grammar(NamedTuple):
    """Token ids encoded as a ``sequence`` of grammar symbols.

    The first symbols are terminals, which map to the ids in ``alphabet``. The rest are non-terminals, each expanding to
    the two earlier symbols in its row of ``rules``. ``lengths`` holds the expanded length of each symbol. ``marks`` is
    a seek index holding the decoded offset of every ``SEEK_INDEX_INTERVAL``-th symbol of the sequence.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    marks: np.ndarray
    sequence: np.ndarray

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, expanding only the symbols that overlap that range."""
        first = np.searchsorted(self.marks, start, "right") - 1
        last = np.searchsorted(self.marks, stop)
        symbols = self.sequence[
            first * SEEK_INDEX_INTERVAL : last * SEEK_INDEX_INTERVAL
        ]
        offsets = lengths_to_offsets(self.lengths.take(symbols)) + int(
            self.marks[first]
        )
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, stop)
        base_offset = offsets[first]
        expanded = np.empty(offsets[last] - offsets[first], symbols.dtype)
        symbols = symbols[first:last]
        offsets = offsets[first:last] - base_offset
        while len(symbols):
            expanded[offsets] = symbols
            nonterminal_indices = np.flatnonzero(symbols >= len(self.alphabet))
            left, right = self.rules.take(
                symbols[nonterminal_indices] - len(self.alphabet), axis=0
            ).T
            offsets = offsets[nonterminal_indices]
            symbols = np.concatenate([left, right])
            offsets = np.concatenate([offsets, offsets + self.lengths.take(left)])
        return self.alphabet.take(expanded[start - base_offset : stop - base_offset])

    def to_bytes(self) -> dict[str, bytes]:
        return {name: array.tobytes() for name, array in self._asdict().items()}

    @classmethod
    def from_bytes(cls, buffers: dict[str, bytes]) -> "Grammar":
        alphabet, lengths, seek_index = (
            np.frombuffer(buffers[name], "<u4")
            for name in ("alphabet", "lengths", "marks")
        )
        rules, sequence = (
            np.frombuffer(buffers[name], _get_symbol_dtype(len(alphabet)))
            for name in ("rules", "sequence")
        )
        return cls(alphabet, rules.reshape(-1, 2), lengths, seek_index, sequence)


def compress(token_ids: np.ndarray) -> Grammar:
    """Iteratively replace frequent pairs with new symbols. Each pass replaces many pairs, most frequent first."""
    is_present = np.bincount(token_ids) > 0
    alphabet = np.flatnonzero(is_present).astype("<u4")
    symbol_dtype = _get_symbol_dtype(len(alphabet))
    sequence = (np.cumsum(is_present) - 1).astype(symbol_dtype).take(token_ids)
    rules = np.empty((0, 2), symbol_dtype)
    lengths = np.ones(len(alphabet), "<u4")
    gain = 1.0
    while gain >= MIN_GAIN and len(sequence) > MIN_RULE_USES:
        # Reserve half of the unused symbols for later passes, whose rules cover longer spans.
        pairs = _find_frequent_pairs(
            sequence, min(np.iinfo(symbol_dtype).max - len(lengths), 2**16 - 1) // 2
        )
        compressed, pairs = _replaced(sequence, pairs, len(lengths))
        rules = np.concatenate([rules, pairs])
        lengths = np.concatenate([lengths, lengths[pairs].sum(axis=1, dtype="<u4")])
        gain = 1 - len(compressed) / len(sequence)
        sequence = compressed
    return Grammar(
        alphabet,
        rules,
        lengths,
        lengths_to_offsets(lengths.take(sequence))[::SEEK_INDEX_INTERVAL].astype("<u4"),
        sequence,
    )


def _get_symbol_dtype(alphabet_size: int) -> np.dtype:
    return np.dtype("<u2" if alphabet_size <= 3 * 2**14 else "<u4")


def _encode_adjacent_pairs(sequence: np.ndarray) -> np.ndarray:
    """Encode each pair of adjacent symbols as one integer of twice the width."""
    width = sequence.itemsize
    return np.ndarray(
        len(sequence) - 1, f"<u{2 * width}", sequence, strides=width
    ).copy()


def _find_frequent_pairs(sequence: np.ndarray, max_pairs: int) -> np.ndarray:
    """Return the top ``max_pairs`` pairs that occur at least ``MIN_RULE_USES`` times, in ascending order of frequency."""
    sorted_pairs = _encode_adjacent_pairs(sequence)
    sorted_pairs.sort()
    frequent_pairs = sorted_pairs[MIN_RULE_USES - 1 :][
        sorted_pairs[MIN_RULE_USES - 1 :] == sorted_pairs[: 1 - MIN_RULE_USES]
    ]
    run_offsets = find_run_offsets(frequent_pairs)
    ranked_pairs = frequent_pairs[run_offsets[:-1]][
        np.argsort(np.diff(run_offsets), kind="stable")
    ]
    return ranked_pairs[max(len(ranked_pairs) - max_pairs, 0) :]


def _lookup_pair_ranks(pairs: np.ndarray, ranked_pairs: np.ndarray) -> np.ndarray:
    """Return each pair's 1-based index in ``ranked_pairs``, or 0 if absent. On a hash collision the rarer pair gets 0."""
    bits = 8 * pairs.itemsize

    def hash_to_slots(keys: np.ndarray) -> np.ndarray:
        return keys * (0x9E3779B97F4A7C15 >> (64 - bits)) >> (bits - _HASH_BITS)

    hash_table = np.zeros(2**_HASH_BITS, np.uint16)
    np.maximum.at(
        hash_table,
        hash_to_slots(ranked_pairs),
        np.arange(1, len(ranked_pairs) + 1, dtype=np.uint16),
    )
    ranks = hash_table.take(hash_to_slots(pairs))
    return ranks * (np.insert(ranked_pairs, 0, 0).take(ranks) == pairs)


def _replaced(
    sequence: np.ndarray, ranked_pairs: np.ndarray, next_symbol: int
) -> tuple[np.ndarray, np.ndarray]:
    """Replace occurrences of ``ranked_pairs`` with new symbols, and return the new sequence and the new rules."""
    ranks = _lookup_pair_ranks(_encode_adjacent_pairs(sequence), ranked_pairs)
    # In a run of one repeated symbol the same pair overlaps itself, so skip every other occurrence.
    ranks[1::2] *= ranks[1::2] != ranks[:-1:2]
    available_ranks = np.pad(ranks, 1)
    is_selected = np.zeros(len(ranks) + 2, bool)
    for _ in range(2):
        is_selected[1:-1] |= (available_ranks[1:-1] > available_ranks[:-2]) & (
            available_ranks[1:-1] >= available_ranks[2:]
        )
        available_ranks[1:-1] *= ~(is_selected[:-2] | is_selected[2:])
    positions = np.flatnonzero(is_selected[1:-1])
    ranks = ranks[positions]
    meets_min_uses = (
        np.bincount(ranks, minlength=len(ranked_pairs) + 1) >= MIN_RULE_USES
    )
    symbols = (
        ((np.cumsum(meets_min_uses) + next_symbol - 1) * meets_min_uses)
        .astype(sequence.dtype)
        .take(ranks)
    )
    positions = positions[symbols > 0]
    symbols = symbols[symbols > 0]
    result = sequence.copy()
    keep_mask = np.ones(len(sequence), bool)
    result[positions], keep_mask[positions + 1] = symbols, False
    return result.compress(keep_mask), ranked_pairs[meets_min_uses[1:]].view(
        sequence.dtype
    ).reshape(-1, 2)
