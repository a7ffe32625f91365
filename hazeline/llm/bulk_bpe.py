"""A faster BPE encoder for jobs that only need token ids. Merges of short pieces are vectorized."""

from functools import cached_property

import numpy as np

from hazeline.llm.bpe import Codec

_WIDTH = 24
_SENTINEL = -1


class BulkCodec(Codec):
    """Vectorized ``Codec`` with identical output. Each round applies one merge per short piece."""

    def merge_all(self, pieces: list[str]) -> dict[str, bytes]:
        """Map each piece to its token ids, packed as 32-bit integers."""
        short_pieces = np.array(
            [piece for piece in pieces if len(piece) < _WIDTH], f"<U{_WIDTH}"
        )
        code_points = short_pieces.view("<u4").reshape(-1, _WIDTH)
        is_last = np.arange(_WIDTH) == np.strings.str_len(short_pieces)[:, None] - 1
        symbols = self._symbol_table.take(2 * code_points + is_last, mode="clip")
        in_vocab = ((symbols != _SENTINEL) == (code_points != 0)).all(axis=1)
        symbols = symbols[in_vocab]
        self._merge_in_step(symbols)

        ids, ends = symbols[symbols != _SENTINEL].tobytes(), (symbols != _SENTINEL).sum(
            axis=1
        )
        ends = (ends.cumsum() * symbols.itemsize).tolist()
        merged = {
            p: ids[a:b]
            for p, a, b in zip(short_pieces[in_vocab].tolist(), [0, *ends], ends)
        }
        return merged | super().merge_all(
            [piece for piece in pieces if piece not in merged]
        )

    def _merge_in_step(self, rows: np.ndarray) -> None:
        """Apply BPE merges to all rows in place.

        Every row ends in padding, which also acts as the next row's leading sentinel.
        """
        pair_keys, pair_ranks, merged_id_by_rank = self._merge_tables
        no_merge_rank = len(merged_id_by_rank)

        def get_ranks(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            lookup_keys = symbols[left].astype(np.int64) << 32 | symbols[right]
            indices = np.minimum(
                np.searchsorted(pair_keys, lookup_keys), len(pair_keys) - 1
            )
            return np.where(
                pair_keys[indices] == lookup_keys, pair_ranks[indices], no_merge_rank
            )

        symbols = rows.reshape(-1)
        prev_index = np.arange(-1, rows.size - 1)
        next_index = np.arange(1, rows.size + 1)
        ranks = np.full(rows.size, no_merge_rank, np.int32)
        symbol_indices = np.flatnonzero(symbols != _SENTINEL)
        ranks[symbol_indices] = get_ranks(symbol_indices, symbol_indices + 1)
        active_rows = np.arange(len(rows))
        while len(active_rows):
            left = active_rows * _WIDTH + ranks.reshape(rows.shape)[active_rows].argmin(
                axis=1
            )
            left = left[ranks[left] != no_merge_rank]
            active_rows, right, predecessor = (
                left // _WIDTH,
                next_index[left],
                prev_index[left],
            )
            symbols[left], symbols[right] = merged_id_by_rank[ranks[left]], _SENTINEL
            next_index[left] = successor = next_index[right]
            prev_index[successor] = left
            ranks[right] = no_merge_rank
            ranks[left], ranks[predecessor] = get_ranks(left, successor), get_ranks(
                predecessor, left
            )

    @cached_property
    def _symbol_table(self) -> np.ndarray:
        """Lookup table with a character's id at ``2 * code_point``, then its end-of-word id."""
        alphabet = [token for token in self.ids if len(token) == 1 and token != "\0"]
        table = np.full(2 * ord(max(alphabet)) + 3, _SENTINEL, np.int32)
        for char in alphabet:
            table[2 * ord(char)] = self.ids[char]
            table[2 * ord(char) + 1] = self.ids.get(char + self.word_end, _SENTINEL)
        return table

    @cached_property
    def _merge_tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        merges = sorted((a << 32 | b, *merge) for (a, b), merge in self.merges.items())
        pair_keys, ranks, merged_ids = np.array(merges, np.int64).T.copy()
        merged_id_by_rank = np.zeros(ranks.max() + 1, np.int32)
        merged_id_by_rank[ranks] = merged_ids
        return pair_keys, ranks, merged_id_by_rank
