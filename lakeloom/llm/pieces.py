"""SentencePiece encoding and decoding with a weighted finite-state transducer.

The transducer maps the bytes of a text to piece ids. Three parts are compiled into
it: the normaliser (a space and the mark that pieces have for it are read alike),
the pieces (each an arc that reads its bytes) and byte fallback (a character without
a piece is read by one arc for each byte). A state is the last piece written. The move
from it along an arc weighs nothing if the model's merges leave the two pieces apart,
and infinity if they would join or redivide them.

Composed with an input, this gives a lattice of places and arcs. Its shortest path over
(min, +) is the model's own segmentation. Texts are cut wherever two characters meet that
no piece has side by side, and the lattices of many new units are relaxed together, place by place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakeloom.llm.common import map_rows

SPACE = "▁"
NORMAL, USER_DEFINED, BYTE = 1, 4, 6
INFINITE = float("inf")
CACHED_UNITS = 120_000
KNOWN_MOVES = 1 << 18  # slots for weights worked out before
RELAXED_BYTES = 1 << 15  # of units whose lattices are relaxed together
TEXT_CHARACTERS = 1 << 19  # of texts encoded together


def read_model(model: bytes) -> list[tuple[str, float, int]]:
    """(piece, score, type) by id from a serialised SentencePiece model.

    Only merge (BPE) models with byte fallback and an identity normaliser that
    adds a leading space are supported; others raise ValueError.
    """
    from sentencepiece import sentencepiece_model_pb2 as proto

    spec = proto.ModelProto()
    spec.ParseFromString(model)
    rules = spec.normalizer_spec
    if spec.trainer_spec.model_type != 2 or not spec.trainer_spec.byte_fallback:
        raise ValueError("the model must be a merge model with byte fallback")
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
        raise ValueError("the model's normaliser must be the identity with a leading space")
    pieces = [(p.piece, p.score, p.type) for p in spec.pieces]
    written = {p for p, _, kind in pieces if kind == NORMAL}
    if any(kind == USER_DEFINED for _, _, kind in pieces) or not written.issuperset({SPACE}.union(*written)):
        raise ValueError("the model must have a piece for every character of its pieces, and none that merges don't build")
    if any(SPACE in p.lstrip(SPACE) for p in written):
        raise ValueError("the model's pieces must not hold a space after another character")
    return pieces


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place in the sorted ``keys``, whether it is there) of every wanted key."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class PieceTransducer:
    """The compiled transducer: encode texts to ids, decode ids to the text."""

    def __init__(self, pieces: list[tuple[str, float, int]]):
        self.arcs = {p: i for i, (p, _, kind) in enumerate(pieces) if kind == NORMAL}
        self.scores = {p: pieces[i][1] for p, i in self.arcs.items()}
        self.start = len(pieces)  # the state before the first piece
        self.byte_ids = np.zeros(256, np.int64)
        for i, (p, _, kind) in enumerate(pieces):
            if kind == BYTE:
                self.byte_ids[int(p[1:-1], 16)] = i
        self._compile_borders()
        self._compile_arcs()
        self._compile_merges()
        self.units: dict[bytes, bytes] = {}
        self.older_units: dict[bytes, bytes] = {}
        raw = {i: bytes([b]) for b, i in enumerate(self.byte_ids.tolist())}
        self.surface = [
            raw.get(i, p.replace(SPACE, " ").encode() if p in self.arcs else b"") for i, (p, _, _) in enumerate(pieces)
        ]

    def _compile_borders(self) -> None:
        """Which characters may follow each other within a piece, by kinds of characters.

        Characters that no piece has beside another one are all of kind 0.
        """
        pairs = {p[i : i + 2] for p in self.arcs for i in range(len(p) - 1)}
        kinds = {c: i for i, c in enumerate(sorted(set("".join(pairs))), 1)}
        self.kinds = np.zeros(0x110000, np.uint16)
        self.kinds[list(map(ord, kinds))] = list(kinds.values())
        self.kinds[ord(" ")] = self.kinds[ord(SPACE)]
        self.together = np.zeros((len(kinds) + 1, len(kinds) + 1), bool)
        for a, b in pairs:
            self.together[kinds[a], kinds[b]] = True

    def _compile_arcs(self) -> None:
        """The pieces as one tree of bytes, in which a space leads where its mark does."""
        edges: dict[int, int] = {}  # node * 256 + byte: next node
        ends = {}
        for piece, i in self.arcs.items():
            node = 0
            for character in piece:
                before = node
                for byte in character.encode():
                    node = edges.setdefault(node << 8 | byte, len(edges) + 1)
                if character == SPACE:
                    edges[before << 8 | ord(" ")] = node
            ends[node] = i
        self.edges = np.array(sorted(edges), np.int64)
        self.targets = np.array([edges[e] for e in self.edges.tolist()], np.int64)
        self.pieces = np.full(self.targets.max() + 1, -1, np.int64)
        self.pieces[list(ends)] = list(ends.values())

    def _compile_merges(self) -> None:
        """What is at the borders of every piece while merges build it.

        For each end of a piece, its outermost parts follow each other; ``gone`` is the
        score of the merge that takes a part up into the next (none for the last).
        """
        sides: list[tuple[list, list, list]] = [([], [], []), ([], [], [])]
        by_id = {i: p for p, i in self.arcs.items()}
        for i in range(self.start + 1):
            stages = self._merge_stages(by_id[i]) if i in by_id else [(-INFINITE, i, i)]
            for side, (first, parts, gone) in enumerate(sides):
                first.append(len(parts))
                for n, stage in enumerate(stages, 1):
                    if n == len(stages) or stages[n][side + 1] != stage[side + 1]:
                        parts.append(stage[side + 1])
                        gone.append(stage[0])
        self.heads, self.tails = ([np.array(x) for x in side] for side in sides)
        joins = {
            self.arcs[p[:i]] * self.start + self.arcs[p[i:]]: score
            for p, score in self.scores.items()
            for i in range(1, len(p))
            if p[:i] in self.arcs and p[i:] in self.arcs
        }
        self.joins = np.array(sorted(joins), np.int64)
        self.join_scores = np.array([joins[j] for j in self.joins.tolist()])
        self.known = np.full(KNOWN_MOVES, -1, np.int64)
        self.known_weights = np.zeros(KNOWN_MOVES)

    def _merge_stages(self, piece: str) -> list[tuple[float, int, int]]:
        """(score of the next merge, first part, last part) at each stage of building
        ``piece``: the best-scored neighbours join first, leftmost of equals."""
        parts, stages = list(piece), []
        scores = [self.scores.get(a + b, -INFINITE) for a, b in zip(parts, parts[1:], strict=False)]
        while scores and (best := max(scores)) > -INFINITE:
            stages.append((best, self.arcs[parts[0]], self.arcs[parts[-1]]))
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            for i in (at - 1, at):
                if 0 <= i < len(scores):
                    scores[i] = self.scores.get(parts[i] + parts[i + 1], -INFINITE)
        return [*stages, (-INFINITE, self.arcs[parts[0]], self.arcs[parts[-1]])]

    def _new_weights(self, last: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Weights of moves from the states ``last`` along the arcs ``piece``: infinite if a
        merge across their border comes before the merge that takes up one of its sides."""
        (first, tails, tail_gone), (start, heads, head_gone) = self.tails, self.heads
        found = np.zeros(len(last))
        open_, i, j = np.arange(len(last)), first[last], start[piece]
        while len(open_):
            at, there = find(self.joins, tails[i] * self.start + heads[j])
            across = np.where(there, self.join_scores[at], -INFINITE)
            left, right = tail_gone[i], head_gone[j]
            joined = (across > left) & (across >= right)
            found[open_[joined]] = INFINITE
            go_on = ~joined & (np.maximum(left, right) > -INFINITE)
            on_left = left >= right
            open_, i, j = open_[go_on], (i + on_left)[go_on], (j + ~on_left)[go_on]
        return found

    def weights(self, last: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Weights of the moves, from those worked out before where they are still known."""
        moves = last * self.start + piece
        slots = (moves * 0x9E3779B1 >> 12) % KNOWN_MOVES
        found, new = self.known_weights[slots], np.flatnonzero(self.known[slots] != moves)
        if len(new):
            found[new] = self._new_weights(last[new], piece[new])
            self.known[slots[new]] = -1  # of several moves for one slot, the last to be written stays
            self.known[slots[new]] = moves[new]
            self.known_weights[slots[new]] = found[new]
        return found

    def _lattice(self, text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, piece) of every arc over ``text``; an arc from byte i stays below ``ends[i]``."""
        begins = (text & 0xC0) != 0x80
        characters = np.flatnonzero(begins)
        after = np.append(characters[1:], len(text))
        at, node, length, arcs = characters, np.zeros(len(characters), np.int64), 0, []
        while len(at):
            edge, there = find(self.edges, node << 8 | text[at + length])
            at, node = at[there], self.targets[edge[there]]
            length += 1
            piece = self.pieces[node]
            whole = piece >= 0
            arcs.append((at[whole], at[whole] + length, piece[whole]))
            inside = at + length < ends[at]
            at, node = at[inside], node[inside]
        start, end, piece = (np.concatenate(x) for x in zip(*arcs, strict=True))
        spelled = np.zeros(len(text), bool)
        single = np.zeros(len(text), np.int64)
        single[characters] = after
        spelled[start[single[start] == end]] = True
        rest = np.flatnonzero(~np.repeat(spelled[characters], after - characters))
        return np.append(start, rest), np.append(end, rest + 1), np.append(piece, self.byte_ids[text[rest]])

    def shortest_paths(self, units: list[bytes]) -> list[bytes]:
        """For every unit (none empty), the ids on its path of least weight, as 32-bit integers."""
        text = np.frombuffer(b"".join(units), np.uint8).astype(np.int64)
        lengths = np.fromiter(map(len, units), np.int64, len(units))
        ends = np.cumsum(lengths)
        begin = np.repeat(ends - lengths, lengths)
        start, end, piece = self._lattice(text, np.repeat(ends, lengths))
        depth = end - begin[start]
        depth = depth.astype(np.min_scalar_type(lengths.max()))  # small integers are sorted much faster
        order = np.argsort(depth, kind="stable")
        unit = np.repeat(np.arange(len(units)), lengths)[start]  # every unit has one place more than bytes
        start, end, piece = (start + unit)[order], (end + unit)[order], piece[order]
        firsts = ends - lengths + np.arange(len(units))
        distance = np.full(len(text) + len(units), INFINITE)
        distance[firsts] = 0
        state = np.full(len(distance), self.start)
        origin = np.zeros(len(distance), np.int64)
        waves = np.searchsorted(depth[order], np.arange(1, lengths.max() + 2))
        for a, b in zip(waves.tolist(), waves[1:].tolist(), strict=False):
            reached = a + np.flatnonzero(distance[start[a:b]] < INFINITE)
            here, there, arc = start[reached], end[reached], piece[reached]
            total = distance[here] + self.weights(state[here], arc)
            # At most one path of finite weight leads to a place, so the least needs no comparison.
            least = total < INFINITE
            there = there[least]
            distance[there], state[there], origin[there] = total[least], arc[least], here[least]
        passed = np.zeros(len(distance), bool)
        at = ends + np.arange(len(units))
        while len(at):
            passed[at] = True
            at = origin[at]
            at = at[state[at] != self.start]
        ids = state[passed].astype("<i4").tobytes()
        cuts = (4 * np.cumsum(passed)[ends + np.arange(len(units))]).tolist()
        return [ids[a:b] for a, b in zip([0, *cuts], cuts, strict=False)]

    def _cut(self, text: str) -> np.ndarray:
        """The bytes at which the units of ``text`` start; no piece spans two of them."""
        characters = np.frombuffer(text.encode("utf-32-le"), "<u4")
        kinds = self.kinds[characters]
        cuts = np.flatnonzero(~self.together[kinds[:-1], kinds[1:]]) + 1
        longer = np.flatnonzero(characters > 0x7F)  # than a byte
        if len(longer):
            more = np.zeros(len(characters) + 1, np.int32)
            more[longer + 1] = 1 + (characters[longer] > 0x7FF) + (characters[longer] > 0xFFFF)
            cuts += np.cumsum(more)[cuts]
        return cuts

    def _learn(self, units: list[bytes]) -> None:
        """Find the ids of every unit that is not known yet."""
        if len(self.units) > CACHED_UNITS // 2:  # units that are met again stay, the others are forgotten
            self.units, self.older_units = {}, self.units
        known, older = self.units, self.older_units
        batch, size = [], 0
        for unit in units:
            if unit in known:
                continue
            if unit in older:
                known[unit] = older[unit]
                continue
            batch.append(unit)
            size += len(unit)
            if size > RELAXED_BYTES:
                known.update(zip(batch, self.shortest_paths(batch), strict=True))
                batch, size = [], 0
        if batch:
            known.update(zip(batch, self.shortest_paths(batch), strict=True))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of every text (none for an empty text). Each distinct unit is looked up once."""
        texts = [" " + text if text else "" for text in texts]
        data = [text.encode() for text in texts]
        ends = np.cumsum([0, *map(len, data)])
        starts = [np.append(0, self._cut(text)) + at for text, at in zip(texts, ends.tolist(), strict=False) if text]
        if not starts:
            return [np.zeros(0, "<i4")] * len(texts)
        starts = np.concatenate(starts)
        buffers = [None, pa.py_buffer(np.append(starts, ends[-1])), pa.py_buffer(b"".join(data))]
        units = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).dictionary_encode()
        distinct = units.dictionary.to_pylist()
        self._learn(distinct)
        found = pa.array(map(self.units.__getitem__, distinct), pa.large_binary()).take(units.indices)
        _, places, ids = found.buffers()
        at = np.frombuffer(places, np.int64)[np.searchsorted(starts, ends)] // 4
        return np.split(np.frombuffer(ids, "<i4")[: at[-1]], at[1:-1])

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without the leading space that encoding adds."""
        joined = b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "replace")
        return joined[1:] if joined[:1] == " " else joined


def encode_and_decode(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id, its piece ids, and the text that those ids decode to, for every row.

    ``docs`` has doc_id and text; other columns are ignored, repeated rows all
    encoded. A null text gives null ids and text, an empty one no ids and an empty text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceTransducer(read_model(model)))

    def convert(rows: Iterator[tuple]) -> Iterator[tuple]:
        transducer = shared.value  # kept from task to task by the Python worker, with the units it has met
        some: list[tuple] = []
        size = 0

        def encoded() -> Iterator[tuple]:
            for (doc_id, text), ids in zip(some, transducer.encode([text or "" for _, text in some]), strict=True):
                yield (doc_id, None, None) if text is None else (doc_id, ids, transducer.decode(ids.tolist()))

        for row in rows:
            some.append(row)
            size += len(row[1] or "")
            if size > TEXT_CHARACTERS:
                yield from encoded()
                some, size = [], 0
        yield from encoded()

    return map_rows(docs.select("doc_id", "text"), convert, {"doc_id": "long", "piece_ids": "array<int>", "text": "string"})
