"""Segmentation lattices over a vocabulary's pieces, with Viterbi and n-best decoding."""

import heapq
import itertools
from collections.abc import Iterator, Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa

from jobmart.llm.arrays import as_bytes, lengths_to_offsets, flatten, concat_ranges

# The margin of a string that has only one segmentation.
NO_ALTERNATIVE = 2**62

# UTF-8 never uses this byte, so no piece matches across it.
_SENTINEL_BYTE = b"\xff"

# Prune the A* agenda (priority queue) once its size exceeds this multiple of the paths still needed.
_AGENDA_SLACK = 32


class PieceTrie:
    """A trie that finds every occurrence of the pieces, vectorized over all start positions."""

    def __init__(self, pieces: Mapping[bytes, int], byte_pieces: np.ndarray) -> None:
        prefixes = sorted(
            {piece[:size] for piece in pieces for size in range(len(piece) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        transition_rows = {
            prefix: row
            for row, prefix in enumerate(
                sorted({prefix[:-1] for prefix in prefixes}), start=1
            )
        }
        self._piece = np.array(
            [pieces.get(prefix, -1) for prefix in prefixes], np.int32
        )
        self._row = np.array(
            [256 * transition_rows.get(prefix, 0) for prefix in prefixes]
        )
        self._next = np.zeros(
            256 * (len(transition_rows) + 1), np.min_scalar_type(len(prefixes))
        )
        for prefix in prefixes[1:]:
            self._next[256 * transition_rows[prefix[:-1]] + prefix[-1]] = states[prefix]
        self._byte_pieces = byte_pieces

    def matches(self, data: np.ndarray, positions: np.ndarray) -> list[np.ndarray]:
        """Return [start, end, piece] for the matches at `positions`. Out-of-vocabulary characters use byte fallback."""
        match_batches = []
        is_continuation = np.append(data & 0xC0 == 0x80, False)
        needs_fallback = np.zeros(len(data), bool)
        needs_fallback[positions] = True
        start = positions
        state = np.zeros(len(positions), np.intp)
        is_single_char = np.ones(len(positions), bool)
        for size in itertools.count(1):
            state = self._next[self._row[state] + data[start + (size - 1)]]
            active = np.flatnonzero(state)
            if not active.size:
                break
            start = start[active]
            state = state[active].astype(np.intp)
            is_single_char = is_single_char[active]
            piece = self._piece[state]
            matched = np.flatnonzero(piece >= 0)
            match_batches.append(
                (start[matched], start[matched] + size, piece[matched])
            )
            needs_fallback[
                start[matched[is_single_char[matched]], None] + np.arange(size)
            ] = False
            is_single_char &= is_continuation[start + size]
        start = np.flatnonzero(needs_fallback)
        match_batches.append((start, start + 1, self._byte_pieces[data[start]]))
        return [np.concatenate(column) for column in zip(*match_batches)]


class Lattice:
    """Lattices for a batch of strings, with a node per byte offset and an edge per matched piece.

    `forward[node]` is the Viterbi score of the best path from the string's first node. Scores are
    integers so that ties are exact; ties go to the path with the longer last piece.
    """

    def __init__(self, strings: pa.Array, trie: PieceTrie, scores: np.ndarray) -> None:
        data, offsets = flatten(as_bytes(strings, after=_SENTINEL_BYTE))
        self.first = offsets[:-1]
        self.last = offsets[1:] - 1
        self.start, self.end, self.piece = trie.matches(
            data, concat_ranges(self.first, self.last - self.first)
        )
        self.score = scores[self.piece]

        depth = np.arange(len(data)) - np.repeat(self.first, np.diff(offsets))
        depth = depth.astype(np.min_scalar_type(depth.max(initial=0)))[self.end]
        self.forward = np.full(len(data), -NO_ALTERNATIVE)
        self.forward[self.first] = 0
        by_depth = np.argsort(depth, kind="stable")
        for low, high in itertools.pairwise(lengths_to_offsets(np.bincount(depth))):
            edges = by_depth[low:high]
            np.maximum.at(
                self.forward,
                self.end[edges],
                self.forward[self.start[edges]] + self.score[edges],
            )

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (pieces, offsets, margin): each string's best path and its score margin over the second best.

        The second-best path uses one sidetrack edge, which enters a node on the best path but is not
        that node's backpointer. The margin is therefore the smallest score loss among those edges.
        """
        loss = self.forward[self.end] - self.forward[self.start] - self.score
        optimal_edges = np.flatnonzero(loss == 0)
        backpointers = np.full(len(self.forward), -1)
        np.maximum.at(backpointers, self.end[optimal_edges], optimal_edges)
        loss[backpointers[backpointers >= 0]] = NO_ALTERNATIVE
        sidetrack_loss = np.full(len(self.forward), NO_ALTERNATIVE)
        np.minimum.at(sidetrack_loss, self.end, loss)

        on_path = np.zeros(len(self.forward), bool)
        nodes = self.last
        while (nodes := nodes[backpointers[nodes] >= 0]).size:
            on_path[nodes] = True
            nodes = self.start[backpointers[nodes]]
        margin = np.minimum.reduceat(
            np.where(on_path, sidetrack_loss, NO_ALTERNATIVE), self.first
        )
        return (
            self.piece[backpointers[on_path]],
            lengths_to_offsets(np.add.reduceat(on_path, self.first, dtype=np.int64)),
            margin,
        )

    def n_best(
        self, string_range: range, num_paths: int
    ) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield (score, pieces per string) for the `num_paths` best paths through consecutive strings, best first.

        Runs A* search backward from the end. A partial path is ranked by its own score plus the
        forward score of its current node, which is an exact heuristic for the rest of the path.
        As a result, only paths leading to the next result are expanded, and the agenda only needs
        to retain as many partial paths as there are results left to yield.
        """
        first, last, offsets, *edges = self._for_search
        if not string_range:
            yield 0, []
            return
        agenda = [(0, 0, string_range[-1], last[string_range[-1]], 0, None)]
        counter = itertools.count()
        while agenda and num_paths:
            _, _, string_index, node, suffix_score, tail = heapq.heappop(agenda)
            if node == first[string_range[0]]:
                path = [[] for _ in string_range]
                num_paths = num_paths - 1
                while tail:
                    string_index, piece, tail = tail
                    path[string_index - string_range[0]].append(piece)
                yield suffix_score, path
                continue
            if node == first[string_index]:
                string_index, node = string_index - 1, last[string_index - 1]
            for start, piece, score, heuristic in zip(
                *(column[offsets[node] : offsets[node + 1]] for column in edges)
            ):
                # Break ties in LIFO order, so one path completes before equally scored paths are expanded.
                total = suffix_score + score
                heapq.heappush(
                    agenda,
                    (
                        -total - heuristic,
                        -next(counter),
                        string_index,
                        start,
                        total,
                        (string_index, piece, tail),
                    ),
                )
            if len(agenda) > _AGENDA_SLACK * num_paths:
                agenda = heapq.nsmallest(num_paths, agenda)

    @cached_property
    def _for_search(self) -> list[memoryview]:
        """Edges indexed by end node, with forward scores accumulated across consecutive strings."""
        heuristic = self.forward + np.repeat(
            lengths_to_offsets(self.forward[self.last])[:-1], self.last - self.first + 1
        )
        by_end = np.argsort(self.end, kind="stable")
        edges = (
            column[by_end]
            for column in (self.start, self.piece, self.score, heuristic[self.start])
        )
        offsets = lengths_to_offsets(np.bincount(self.end, minlength=len(self.forward)))
        return list(map(memoryview, (self.first, self.last, offsets, *edges)))
