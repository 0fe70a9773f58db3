"""Array-backed SentencePiece BPE model with vectorized batch encoding and BPE-dropout."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from weirwatch.llm.batches import offsets, splitmix64_mix

SPACE_MARK = "▁"
_POSITION_MASK = 2**32 - 1
_LONG_RUN = 96
# Sized so that a window's merge candidate arrays fit in one CPU core's cache.
WINDOW_CHARS = 2**17


class PieceModel:
    """Scored BPE vocabulary. Two adjacent symbols can merge if their concatenation is a piece.

    ``vocab`` maps each normal piece's id to its text and score, and ``byte_ids`` lists the 256
    byte-fallback pieces. ``none``, one past the last id, is the sentinel for no piece.
    """

    def __init__(
        self, n_pieces: int, vocab: dict[int, tuple[str, float]], byte_ids: list[int]
    ):
        ids = {
            text.replace(SPACE_MARK, " "): piece_id
            for piece_id, (text, _) in vocab.items()
        }
        if not all(char in ids for text in ids for char in text):
            raise ValueError("every character of a piece must be a piece itself")
        self.none = n_pieces
        self.byte_ids = np.array(byte_ids, np.int32)

        self.by_code_point = np.full(0x110000, self.none, np.min_scalar_type(self.none))
        for char in (text for text in ids if len(text) == 1):
            self.by_code_point[ord(char)] = ids[char]

        self.merges = {
            self.pair(ids[text[:split]], ids[text[split:]]): piece_id
            for text, piece_id in ids.items()
            for split in range(1, len(text))
            if text[:split] in ids and text[split:] in ids
        }
        self._pairs = pd.Index(list(self.merges))
        self._merged = np.array([*self.merges.values(), self.none])
        char_bigrams = {
            self.pair(ids[a], ids[b]) for text in ids for a, b in pairwise(text)
        }
        self._inner_pairs = pd.Index(sorted(char_bigrams))

        self.ranks = np.full(n_pieces + 1, self.none)
        negated_scores = [-score for _, score in vocab.values()]
        self.ranks[list(vocab)] = np.unique(negated_scores, return_inverse=True)[1]

        piece_bytes = {piece_id: text.encode() for text, piece_id in ids.items()}
        piece_bytes |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)
        }
        self._spellings = pa.array(
            [piece_bytes.get(piece_id, b"") for piece_id in range(n_pieces)]
        )

    def pair(self, left, right):
        return left * (self.none + 1) + right

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merged[self._pairs.get_indexer(self.pair(left, right))]

    def may_join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of characters is adjacent in any piece."""
        return self._inner_pairs.get_indexer(self.pair(left, right)) >= 0

    def encode(
        self, texts: list[str | None], keys: np.ndarray, dropout: float
    ) -> pa.ListArray:
        """Encode texts as piece ids, seeding merge dropout with each text's unsigned 64-bit key."""
        prefixed_texts = [f" {text}" if text else "" for text in texts]
        code_points = np.frombuffer("".join(prefixed_texts).encode("utf-32-le"), "<u4")
        text_offsets = offsets(np.fromiter(map(len, prefixed_texts), np.int64))
        # Positions are window-relative, so adjust each key for its text's start offset.
        keys = keys - (text_offsets[:-1].astype(np.uint64) << 32)
        id_chunks = [np.empty(0, np.int32)]
        id_offsets = np.zeros(len(text_offsets), np.int64)
        for start, chars, joinable in self._windows(code_points, text_offsets):
            local_offsets = (text_offsets - start).clip(0, len(chars))
            char_keys = np.repeat(keys + (start << 32), np.diff(local_offsets))
            symbols = _MergeCandidates(
                self, chars, joinable, char_keys, dropout
            ).process()
            ids, id_counts = self._with_bytes(
                symbols, code_points[start : start + len(chars)]
            )
            id_chunks.append(ids)
            id_offsets += offsets(id_counts)[local_offsets]
        return pa.ListArray.from_arrays(id_offsets, np.concatenate(id_chunks))

    def decode(self, ids: pa.ListArray) -> list[str | None]:
        """Decode each id list to text. Control pieces are omitted; invalid UTF-8 becomes U+FFFD."""
        id_offsets = offsets(pc.fill_null(ids.value_lengths(), 0).to_numpy())
        piece_bytes = self._spellings.take(ids.flatten())
        joined = pc.binary_join(
            pa.ListArray.from_arrays(id_offsets, piece_bytes, mask=ids.is_null()), b""
        )
        return [
            None if text is None else text.decode(errors="replace").removeprefix(" ")
            for text in joined.to_pylist()
        ]

    def _windows(
        self, code_points: np.ndarray, text_offsets: np.ndarray
    ) -> Iterator[tuple]:
        """Split the input into windows at boundaries that no piece can span.

        Yields the start offset, the characters' piece ids, and a mask of which may join the next.
        """
        start, size = 0, WINDOW_CHARS
        while start < len(code_points):
            chars = self.by_code_point[code_points[start : start + size + 1]].astype(
                np.int64
            )
            joinable = np.append(self.may_join(chars[:-1], chars[1:]), True)
            joinable[
                text_offsets[
                    (text_offsets > start) & (text_offsets <= start + len(chars))
                ]
                - start
                - 1
            ] = False
            if joinable.all():
                size *= 2
                continue
            length = len(joinable) - int(joinable[::-1].argmin())
            yield start, chars[:length], joinable[:length]
            start, size = start + length, WINDOW_CHARS

    def _with_bytes(
        self, symbols: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply byte fallback to unknown characters; return the ids and id count per position."""
        unknown = np.flatnonzero(symbols == self.none)
        id_counts = (symbols >= 0).astype(np.int64)
        id_counts[unknown] += np.digitize(code_points[unknown], [0x80, 0x800, 0x10000])
        utf8 = np.frombuffer(
            code_points[unknown].tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids = np.repeat(symbols.astype(np.int32), id_counts)
        ids[ids == self.none] = self.byte_ids[utf8]
        return ids, id_counts


def is_merge_dropped(key, position, piece_id, dropout: float):
    """Return whether dropout seeded by ``key`` skips the merge into ``piece_id`` at ``position``."""
    return splitmix64_mix(key + (position << 32 | piece_id)) >> 11 < int(
        dropout * 2**53
    )


class _MergeCandidates:
    """Linked list of the symbols in a window of text, with a candidate merge for each symbol.

    No merge can span two characters that are never adjacent in a piece, so the runs between such
    pairs are independent. Each step processes the best candidate of every run: the highest score,
    with ties going to the leftmost. A sentinel after the last position never merges.
    """

    def __init__(
        self,
        model: PieceModel,
        chars: np.ndarray,
        joinable: np.ndarray,
        keys: np.ndarray,
        dropout: float,
    ) -> None:
        self.model = model
        self.keys = keys
        self.dropout = dropout
        sentinel = len(chars)
        self.symbols = np.append(chars, model.none)
        self.runs = np.flatnonzero(np.diff(joinable, prepend=False)).reshape(-1, 2)
        positions = np.flatnonzero(joinable)
        self.next, self.previous = np.full((2, sentinel + 1), sentinel)
        self.next[positions], self.previous[positions + 1] = positions + 1, positions

        self.nothing = model.none << 32
        self.offers = np.full(sentinel + 1, model.none)
        self.priorities = np.full(sentinel + 1, self.nothing)
        self._offer(positions)

    def process(self) -> np.ndarray:
        """Merge until no candidates remain. Return the symbols, with -1 at merged-away positions."""
        is_long = self.runs[:, 1] - self.runs[:, 0] > _LONG_RUN
        for start, stop in self.runs[is_long].tolist():
            self._process_alone(start, stop)
        runs = self.runs[~is_long]
        while len(runs):
            best_priorities = np.minimum.reduceat(self.priorities, runs.ravel())[::2]
            active = np.flatnonzero(best_priorities < self.nothing)
            runs = runs.take(active, axis=0)
            positions = best_priorities[active] & _POSITION_MASK
            self.priorities[positions] = self.nothing
            piece_ids = self.offers[positions].view(np.uint64)
            dropped = is_merge_dropped(
                self.keys[positions], positions.view(np.uint64), piece_ids, self.dropout
            )
            positions = positions[~dropped]
            self._merge(positions)
            predecessors = self.previous[positions]
            self._offer(
                np.concatenate([positions, predecessors[predecessors < positions]])
            )
        return self.symbols[:-1]

    def _offer(self, positions: np.ndarray) -> None:
        piece_ids = self.model.merged(
            self.symbols[positions], self.symbols[self.next[positions]]
        )
        self.offers[positions] = piece_ids
        self.priorities[positions] = self.model.ranks[piece_ids] << 32 | positions

    def _merge(self, left: np.ndarray | int) -> None:
        right = self.next[left]
        successor = self.next[right]
        self.symbols[left], self.symbols[right] = self.offers[left], -1
        self.next[left], self.previous[successor] = successor, left
        self.priorities[right] = self.nothing

    def _process_alone(self, start: int, stop: int) -> None:
        """Process one long run with a heap, since rescanning it at every step would be quadratic."""
        model = self.model
        heap = sorted(self.priorities[start:stop].tolist())
        while heap and (priority := heapq.heappop(heap)) < self.nothing:
            left = priority & _POSITION_MASK
            if self.priorities[left] != priority:
                continue
            self.priorities[left] = self.nothing
            if is_merge_dropped(
                int(self.keys[left]), left, int(self.offers[left]), self.dropout
            ):
                continue
            self._merge(left)
            for position in (left, int(self.previous[left])):
                pair = model.pair(
                    int(self.symbols[position]), int(self.symbols[self.next[position]])
                )
                self.offers[position] = piece_id = model.merges.get(pair, model.none)
                self.priorities[position] = new_priority = (
                    int(model.ranks[piece_id]) << 32 | position
                )
                heapq.heappush(heap, new_priority)
