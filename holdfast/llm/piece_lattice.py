"""An array-backed SentencePiece vocabulary and the segmentation lattice built from it."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from holdfast.llm.arrays import (
    to_binary_array,
    mix64,
    counts_to_offsets,
    get_byte_buffers,
    offsets_to_row_indices,
)

SPACE_SYMBOL = "▁"

# UTF-8 character length, indexed by leading byte. Continuation bytes count as 1.
_CHARACTER_BYTES = np.repeat([1, 2, 3, 4], [0xC0, 0x20, 0x10, 0x10])
_UNKNOWN_SURFACE = " ⁇ ".encode()


class Vocabulary:
    """A model's pieces, stored as surface bytes, log-probabilities and a lookup trie."""

    def __init__(self, processor: SentencePieceProcessor):
        piece_ids = range(processor.get_piece_size())
        surfaces, surface_to_id = [], {}
        self.unknown = processor.unk_id()
        self.byte_pieces = np.full(256, self.unknown, np.int32)
        for piece_id in piece_ids:
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                self.byte_pieces[int(piece[1:-1], 16)] = piece_id
                surfaces.append(bytes.fromhex(piece[3:-1]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(_UNKNOWN_SURFACE * processor.is_unknown(piece_id))
            else:
                surfaces.append(piece.replace(SPACE_SYMBOL, " ").encode())
                if not processor.is_unused(piece_id):
                    surface_to_id[surfaces[-1]] = piece_id
        self.surfaces = pa.array(surfaces, pa.binary())
        self.adds_space = processor.normalize("a").startswith(SPACE_SYMBOL)
        self.log_probabilities = _log_probabilities(
            processor, np.array(list(surface_to_id.values()))
        )
        self.joinable = np.zeros(256 * 256, bool)
        self.joinable[
            [
                256 * left + right
                for text in surface_to_id
                for left, right in zip(text, text[1:])
            ]
        ] = True
        self.joinable.reshape(256, 256)[:, 0x80:0xC0] = True
        self.bases, self.parents, self.endings = _build_double_array_trie(surface_to_id)

    def spell(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, keeping the model's leading space. Invalid ids decode as unknown."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.surfaces)), flat_ids, self.unknown
        )
        data, offsets = get_byte_buffers(self.surfaces.take(valid_ids))
        return to_binary_array(
            data,
            offsets[
                counts_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
            ],
        )


class Lattice:
    """All segmentations of a batch of normalised texts, with each edge's probability conditioned on its source node.

    Texts are split into independent chunks at byte boundaries that no piece can span, and identical chunks share
    nodes. The outgoing edges of node ``n`` have indices ``first[n]:first[n + 1]``. A segmentation's probability is
    proportional to the product of its pieces' probabilities raised to the power ``alpha``.
    """

    def __init__(self, vocabulary: Vocabulary, texts: pa.Array, alpha: float):
        data, self.bounds = get_byte_buffers(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~vocabulary.joinable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[self.bounds] = True
        self._cuts = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, self._cuts).dictionary_encode()

        # Nodes are ordered by distance from the end of their chunk, so every edge leads to a lower level.
        data, offsets = get_byte_buffers(chunks.dictionary)
        distances = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
        positions = np.argsort(
            distances.astype(np.min_scalar_type(distances.max(initial=0))),
            kind="stable",
        )
        levels = np.cumsum(np.bincount(distances, minlength=1))
        self._end = len(data)
        nodes = np.empty(len(data) + 1, np.int32)
        nodes[positions] = np.arange(len(data))
        self._entries = nodes[offsets[:-1]][chunks.indices.to_numpy()]
        nodes[offsets] = self._end

        self.source, self.piece, self.length = _build_edges(
            vocabulary, data, positions, levels
        )
        self.target = nodes.take(positions.take(self.source) + self.length)
        self.first = counts_to_offsets(np.bincount(self.source, minlength=self._end))
        self.log_probability = self._conditioned(
            alpha * vocabulary.log_probabilities.take(self.piece), levels
        )
        self._probability = np.exp(self.log_probability)
        self._probability[self.first[1:] - 1] = np.inf

    def draw(self, seeds: np.ndarray) -> np.ndarray:
        """Sample one segmentation per text, returning the edge that starts at each byte, or -1 inside a piece.

        Each choice depends only on the text's seed and the position within it, never on the rest of the batch.
        """
        sampled_edges = np.full(self.bounds[-1], -1, np.int32)
        positions, nodes = self._cuts[:-1], self._entries
        shifts = (seeds.view(np.int64) - self.bounds[:-1])[
            offsets_to_row_indices(np.searchsorted(self._cuts, self.bounds))
        ]
        while len(positions):
            edges = self.first.take(nodes)
            residuals = (mix64(positions + shifts) >> 11).view(
                np.int64
            ) * 2.0**-53 - self._probability.take(edges)
            pending = np.flatnonzero(residuals >= 0)
            residuals = residuals.take(pending)
            while len(pending):
                edges[pending] = candidates = edges.take(pending) + 1
                residuals -= self._probability.take(candidates)
                remaining = np.flatnonzero(residuals >= 0)
                pending = pending.take(remaining)
                residuals = residuals.take(remaining)
            sampled_edges[positions], nodes = edges, self.target.take(edges)
            active = np.flatnonzero(nodes != self._end)
            positions = (positions + self.length.take(edges)).take(active)
            nodes = nodes.take(active)
            shifts = shifts.take(active)
        return sampled_edges

    def step(self, node: int, random_value: float) -> int:
        """Select an outgoing edge of ``node`` by inverse transform sampling from a uniform ``random_value``."""
        edge = int(self.first[node])
        while (random_value := random_value - self._probability[edge]) >= 0:
            edge += 1
        return edge

    def _conditioned(self, scores: np.ndarray, levels: np.ndarray) -> np.ndarray:
        """Run the backward pass: weight each edge by all paths that follow it, then normalise per source node."""
        log_totals = np.zeros(self._end + 1)
        for start, stop in zip(levels[:-1], levels[1:]):
            edges = slice(self.first[start], self.first[stop])
            scores[edges] += log_totals.take(self.target[edges])
            log_totals[start:stop] = np.logaddexp.reduceat(
                scores[edges], self.first[start:stop] - edges.start
            )
        return scores - log_totals.take(self.source)


def _log_probabilities(
    processor: SentencePieceProcessor, piece_ids: np.ndarray
) -> np.ndarray:
    """Return piece log-probabilities. Unigram scores are used directly; BPE ranks are converted using Zipf's law."""
    scores = np.array([processor.get_score(int(piece_id)) for piece_id in piece_ids])
    if (scores == np.round(scores)).all():
        zipf_weights = 1 / np.arange(1, len(piece_ids) + 1)
        scores = np.log(zipf_weights / zipf_weights.sum())
    log_probabilities = np.full(processor.get_piece_size(), scores.min())
    log_probabilities[piece_ids] = scores
    return log_probabilities


def _build_double_array_trie(
    pieces: dict[bytes, int],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a trie where s moves to t = bases[s] + byte if parents[t] == s. terminals[t] is a piece id, or -1."""
    children: dict[bytes, set[int]] = {}
    for text in pieces:
        for depth, byte in enumerate(text):
            children.setdefault(text[:depth], set()).add(byte)
    size = 512 + sum(
        max(next_bytes) - min(next_bytes) + 1 for next_bytes in children.values()
    )
    bases = np.zeros(size, np.int32)
    parents = np.full(size, -1, np.int32)
    terminals = np.full(size, -1, np.int32)
    states, next_free = {b"": 0}, 256
    for prefix in sorted(children, key=len):
        bases[states[prefix]] = base = next_free - min(children[prefix])
        next_free = base + max(children[prefix]) + 1
        for byte in children[prefix]:
            states[prefix + bytes([byte])], parents[base + byte] = (
                base + byte,
                states[prefix],
            )
    terminals[[states[text] for text in pieces]] = list(pieces.values())
    return bases, parents, terminals


def _build_edges(
    vocabulary: Vocabulary, data: np.ndarray, positions: np.ndarray, levels: np.ndarray
) -> list[np.ndarray]:
    """Return the source node, piece id and byte length of every edge, sorted by node and then longest first.

    Out-of-vocabulary characters fall back to byte pieces if the model has them, and to the unknown piece otherwise.
    """
    first_bytes = data.take(positions)
    char_lengths = _CHARACTER_BYTES.take(first_bytes)
    in_vocabulary = np.zeros(len(positions), bool)
    nodes = np.arange(len(positions), dtype=np.int32)
    states = np.zeros(len(positions), np.int32)
    edges_by_depth = []
    while len(nodes):
        depth = len(edges_by_depth) + 1
        next_states = vocabulary.bases.take(states) + data.take(
            positions.take(nodes) + depth - 1
        )
        active = np.flatnonzero(vocabulary.parents.take(next_states) == states)
        nodes = nodes.take(active)
        states = next_states.take(active)
        pieces = vocabulary.endings.take(states)
        matches = np.flatnonzero(pieces >= 0)
        sources = nodes.take(matches)
        edges_by_depth.append(
            (sources, pieces.take(matches), np.full(len(matches), depth, np.int16))
        )
        in_vocabulary[sources[char_lengths.take(sources) == depth]] = True
        exhausted_count = np.searchsorted(nodes, levels[depth])
        nodes = nodes[exhausted_count:]
        states = states[exhausted_count:]

    sources = np.flatnonzero(~in_vocabulary).astype(np.int32)
    pieces = vocabulary.byte_pieces[first_bytes[sources]]
    fallback = (
        sources,
        pieces,
        np.where(pieces == vocabulary.unknown, char_lengths[sources], 1).astype(
            np.int16
        ),
    )
    columns = [
        np.concatenate(column) for column in zip(*reversed(edges_by_depth), fallback)
    ]
    order = np.argsort(columns[0], kind="stable")
    return [column.take(order) for column in columns]
