"""A SentencePiece vocabulary, and the lattice of all segmentations of a batch of texts.

Everything operates on UTF-8 bytes, with the word boundary marker treated as a plain space. Texts
are not normalised, and bytes that no piece covers fall back to byte pieces. Every path through the
lattice therefore decodes to exactly the original text.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from wattshed.errors import SettingsError
from wattshed.llm import text

WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
NO_PIECE = -1
# This byte never occurs in valid UTF-8, so it is safe to use as a chunk separator.
_STOP_BYTE = 0xFF
# Vectorise across chunks for this many steps. The few longer chunks are then finished one by one.
_LONG_CHUNK = 255


@dataclass(frozen=True)
class Vocabulary:
    """The bytes and log probability of every piece id, and a trie for matching pieces in a text.

    Entry `i` of `steps` is the transition `parent * 256 + byte` to trie node `i + 1`. `longest`
    maps a node to the longest piece that is a prefix of its bytes, and `shorter` maps a piece to
    the longest piece that is a proper prefix of it. `is_joinable` marks the byte pairs that are
    adjacent in some piece.
    """

    pieces: pa.Array
    log_probabilities: np.ndarray
    steps: pd.Index
    longest: np.ndarray
    shorter: np.ndarray
    is_joinable: np.ndarray
    byte_ids: np.ndarray
    prefix: bytes

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a SentencePiece model, which must have byte fallback.

        A unigram model's scores are log probabilities. A BPE model's scores are only ranks, so its
        probabilities are derived from Zipf's law.
        """
        model = SentencePieceProcessor(model_file=path)
        byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(map(model.is_byte, byte_ids.tolist())):
            raise SettingsError(
                f"{path} has no byte fallback, so it cannot encode every text"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        piece_to_id = {
            model.id_to_piece(id_).replace(WORD_BOUNDARY_MARKER, " ").encode(): id_
            for id_ in range(len(model))
            if not any(is_special(id_) for is_special in special_checks)
        }
        ids = np.array(list(piece_to_id.values()))
        pieces = np.full(len(model), b"", object)
        pieces[ids] = np.array(list(piece_to_id), object)
        pieces[byte_ids] = np.array([bytes([byte]) for byte in range(256)], object)

        scores = np.array([model.get_score(id_) for id_ in ids.tolist()])
        if (scores == np.round(scores)).all():
            zipf = 1 / (np.argsort(np.argsort(-scores, kind="stable")) + 1)
            scores = np.log(zipf / zipf.sum())
        log_probabilities = np.full(len(model), scores.min())
        log_probabilities[ids] = scores

        prefixes = sorted(
            {piece[:size] for piece in piece_to_id for size in range(len(piece) + 1)}
        )
        prefix_to_node = {prefix: node for node, prefix in enumerate(prefixes)}
        longest = np.full(len(prefixes), NO_PIECE)
        is_joinable = np.zeros((256, 256), bool)
        for node, prefix in enumerate(prefixes[1:], 1):
            longest[node] = piece_to_id.get(
                prefix, longest[prefix_to_node[prefix[:-1]]]
            )
            if len(prefix) > 1:
                is_joinable[prefix[-2], prefix[-1]] = True
        shorter = np.full(len(model), NO_PIECE)
        shorter[ids] = longest[[prefix_to_node[piece[:-1]] for piece in piece_to_id]]
        return cls(
            pa.array(pieces, pa.large_binary()),
            log_probabilities,
            pd.Index(
                [
                    prefix_to_node[prefix[:-1]] * 256 + prefix[-1]
                    for prefix in prefixes[1:]
                ]
            ),
            longest,
            shorter,
            is_joinable,
            byte_ids,
            (
                b" "
                if model.encode("a", out_type=str)[0].startswith(WORD_BOUNDARY_MARKER)
                else b""
            ),
        )

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of bytes in each piece."""
        return pc.binary_length(self.pieces).to_numpy()

    def longest_at(self, data: np.ndarray) -> np.ndarray:
        """Return the longest piece starting at each byte, falling back to the byte piece.

        `data` must end with `_STOP_BYTE`.
        """
        deepest_nodes = np.zeros(len(data), np.intp)
        starts = np.arange(len(data))
        nodes = deepest_nodes.copy()
        depth = 0
        while len(starts):
            nodes = self.steps.get_indexer(nodes * 256 + data.take(starts + depth)) + 1
            active = np.flatnonzero(nodes)
            starts = starts.take(active)
            nodes = nodes.take(active)
            depth = depth + 1
            deepest_nodes[starts] = nodes
        pieces = self.longest.take(deepest_nodes)
        return np.where(pieces == NO_PIECE, self.byte_ids.take(data), pieces)

    def beginnings(self, piece: int) -> np.ndarray:
        """Return a piece and every piece that is a prefix of it, longest first."""
        pieces = [piece]
        while (shorter := self.shorter[pieces[-1]]) != NO_PIECE:
            pieces.append(shorter)
        return np.array(pieces, np.int32)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, skipping control, null and unknown ids."""
        flat_ids = ids.flatten().fill_null(NO_PIECE).to_numpy()
        valid_ids = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.pieces))
        )
        data, piece_bounds = text.to_byte_buffer(self.pieces.take(valid_ids))
        list_bounds = text.sizes_to_bounds(
            pc.list_value_length(ids).fill_null(0).to_numpy()
        )
        decoded = text.to_binary_array(data, piece_bounds[list_bounds])
        unprefixed = pc.binary_replace_slice(decoded, 0, len(self.prefix), b"")
        decoded = pc.if_else(pc.starts_with(decoded, self.prefix), unprefixed, decoded)
        return pc.if_else(ids.is_valid(), decoded, None)


@dataclass(frozen=True)
class Path:
    """Piece ids, and the log probability of each given the preceding pieces."""

    ids: np.ndarray
    log_chances: np.ndarray


class Lattice:
    """All segmentations of a batch of texts.

    A segmentation is weighted by the product of its piece probabilities to the power `alpha`.

    No piece spans a byte pair that is not joinable. Texts are split at those pairs into chunks,
    which are segmented independently, and each distinct chunk is computed once. A *node* is a byte
    or the end of a distinct chunk, and an *offset* is a byte position in the concatenated texts.
    """

    def __init__(self, vocabulary: Vocabulary, texts: pa.Array, alpha: float) -> None:
        self.vocabulary = vocabulary
        self._weights = alpha * vocabulary.log_probabilities
        texts = texts.cast(pa.large_binary())
        prefixed = pc.binary_replace_slice(texts, 0, 0, vocabulary.prefix)
        data, self.bounds = text.to_byte_buffer(
            pc.if_else(pc.equal(texts, b""), texts, prefixed)
        )
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        chunks = text.split_at_boundaries(
            data, self.bounds, ~vocabulary.is_joinable.take(byte_pairs)
        )

        chunk_bytes, chunk_bounds = text.to_byte_buffer(chunks.distinct)
        self._longest = vocabulary.longest_at(
            np.insert(chunk_bytes, chunk_bounds[1:], _STOP_BYTE)
        )
        start_nodes = chunk_bounds + np.arange(len(chunk_bounds))
        self._n_left = np.repeat(start_nodes[1:] - 1, np.diff(start_nodes)) - np.arange(
            start_nodes[-1]
        )
        self._chunk_offsets = chunks.starts
        self._chunk_nodes = start_nodes[chunks.index]
        self._log_totals = self._sum_backward()

    def _sum_backward(self) -> np.ndarray:
        """Compute the log total weight of all paths from each node to the end of its chunk."""
        log_totals = np.where(self._n_left > 0, -np.inf, 0.0)
        distances = np.minimum(self._n_left, _LONG_CHUNK).astype(np.uint8)
        nodes_by_distance = np.argsort(distances, kind="stable")
        group_ends = np.bincount(distances, minlength=_LONG_CHUNK + 1).cumsum()
        _, *near_groups, far_nodes = np.split(nodes_by_distance, group_ends[:-1])
        for nodes in filter(len, near_groups):
            pieces = self._longest.take(nodes)
            while len(nodes):
                suffix_totals = log_totals.take(
                    nodes + self.vocabulary.sizes.take(pieces)
                )
                log_totals[nodes] = np.logaddexp(
                    log_totals.take(nodes), self._weights.take(pieces) + suffix_totals
                )
                pieces = self.vocabulary.shorter.take(pieces)
                active = np.flatnonzero(pieces != NO_PIECE)
                nodes = nodes.take(active)
                pieces = pieces.take(active)
        self._sum_one_by_one(log_totals, far_nodes[::-1])
        return log_totals

    def _sum_one_by_one(self, log_totals: np.ndarray, nodes: np.ndarray) -> None:
        """Fill in sequentially dependent totals, where vectorising would only add overhead."""

        @cache
        def get_edges(longest: int) -> list[tuple[int, float]]:
            ids = self.vocabulary.beginnings(longest)
            return list(
                zip(self.vocabulary.sizes[ids].tolist(), self._weights[ids].tolist())
            )

        totals_view = memoryview(log_totals)
        for node, longest in zip(
            memoryview(nodes.copy()), memoryview(self._longest[nodes])
        ):
            scores = [
                weight + totals_view[node + size] for size, weight in get_edges(longest)
            ]
            max_score = max(scores)
            totals_view[node] = max_score + math.log(
                sum([math.exp(score - max_score) for score in scores])
            )

    def _log_chances(self, nodes: np.ndarray | int, pieces: np.ndarray) -> np.ndarray:
        suffix_totals = self._log_totals.take(
            nodes + self.vocabulary.sizes.take(pieces)
        )
        return self._weights.take(pieces) + suffix_totals - self._log_totals.take(nodes)

    def choices(self, offset: int) -> Path:
        """Return the pieces that start at an offset, with their log probabilities."""
        chunk = self._chunk_offsets.searchsorted(offset, "right") - 1
        node = self._chunk_nodes[chunk] + offset - self._chunk_offsets[chunk]
        ids = self.vocabulary.beginnings(self._longest[node])
        return Path(ids, self._log_chances(node, ids))

    def sample(self, uniforms: np.ndarray) -> tuple[Path, np.ndarray]:
        """Sample a path through all texts from one uniform draw per byte; return it and its offsets.

        All chunks advance in lockstep. Each uses inverse transform sampling, trying pieces from
        longest to shortest until their cumulative probability exceeds its draw. In the remainder of
        a long chunk, a piece is sampled at every byte at once, and only those on the path are kept.
        """
        sampled_ids = np.full(len(uniforms), NO_PIECE, np.int32)
        log_probs = np.empty(len(uniforms))

        def sample_pieces(offsets: np.ndarray, nodes: np.ndarray) -> np.ndarray:
            pending_offsets, pending_nodes = offsets, nodes
            pieces, residuals = self._longest.take(nodes), uniforms.take(offsets)
            while len(pending_offsets):
                sampled_ids[pending_offsets] = pieces
                log_probs[pending_offsets] = log_prob = self._log_chances(
                    pending_nodes, pieces
                )
                residuals, pieces = residuals - np.exp(
                    log_prob
                ), self.vocabulary.shorter.take(pieces)
                pending = np.flatnonzero((residuals >= 0) & (pieces != NO_PIECE))
                pending_offsets, pending_nodes, pieces, residuals = (
                    x.take(pending)
                    for x in (pending_offsets, pending_nodes, pieces, residuals)
                )
            return self.vocabulary.sizes.take(sampled_ids.take(offsets))

        offsets, nodes, n_steps = self._chunk_offsets, self._chunk_nodes, 0
        while len(nodes) and n_steps < _LONG_CHUNK:
            sizes = sample_pieces(offsets, nodes)
            n_steps = n_steps + 1
            active = np.flatnonzero(self._n_left.take(nodes) > sizes)
            offsets, nodes = (offsets + sizes).take(active), (nodes + sizes).take(
                active
            )
        for offset, node in zip(offsets, nodes):
            tail = np.arange(self._n_left[node])
            sampled_ids[
                offset
                + tail[
                    _find_skipped_positions(sample_pieces(offset + tail, node + tail))
                ]
            ] = NO_PIECE
        starts = np.flatnonzero(sampled_ids != NO_PIECE)
        return Path(sampled_ids.take(starts), log_probs.take(starts)), starts


def _find_skipped_positions(step_sizes: np.ndarray) -> np.ndarray:
    """Return a mask of the positions skipped when advancing from 0 by each position's step size."""
    is_skipped = np.ones(len(step_sizes), bool)
    sizes_view = memoryview(step_sizes)
    position = 0
    while position < len(step_sizes):
        is_skipped[position] = False
        position += sizes_view[position]
    return is_skipped
