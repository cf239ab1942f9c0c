"""Encode text as the token ids of a byte-level BPE vocabulary, and decode ids to bytes.

A text is split by a pattern, and each piece is merged on its own. A segment
tree over the piece's bytes holds the rank of the pair that starts at each
byte, so its root names the leftmost pair of least rank, and a merge only
updates the paths above the pairs it touches. A piece of n bytes takes
O(n log n) steps, even if it is a megabyte without a space. The trees of many
short pieces are kept in one array and merged side by side.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# How the vocabularies for this module split a text.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Texts whose new words are looked up and merged together.
CHUNK_BYTES = 4 << 20
# Pieces of up to so many bytes are merged side by side.
SHORT = 64
# So many at a time, that their trees fit a processor's cache.
SIDE_BY_SIDE = 2048
# About as many words and pieces as a worker remembers, and their greatest length.
KNOWN, KNOWN_BYTES = 1 << 20, 64


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ids from a file that has, per line, a token in base64 and its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Token ids of one piece: of all neighbours, those of least rank merge first, the leftmost of equals."""
    rank_of = ranks.get
    if (whole := rank_of(piece)) is not None:
        return [whole]
    n = len(piece)
    size = 1 << (n - 1).bit_length()
    # A leaf orders the pair that starts at its byte by rank, then place.
    nothing = n << 32
    tree = [nothing] * (2 * size)
    tree[size:size + n - 1] = [nothing if (rank := rank_of(piece[at:at + 2])) is None else rank * n + at for at in range(n - 1)]
    for node in range(size - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right
    after, before = list(range(1, n + 2)), list(range(-1, n))

    while tree[1] < nothing:
        at = tree[1] % n
        gone = after[at]
        end = after[at] = after[gone]
        before[end] = at
        tree[size + gone] = nothing
        rank = rank_of(piece[at:after[end]]) if end < n else None
        tree[size + at] = nothing if rank is None else rank * n + at
        changed = [at, gone]
        if at:
            first = before[at]
            rank = rank_of(piece[first:end])
            tree[size + first] = nothing if rank is None else rank * n + first
            changed.append(first)
        # With all leaves in place, each path upwards ends where a node already has its value.
        for leaf in changed:
            node = (size + leaf) >> 1
            while node:
                left, right = tree[2 * node], tree[2 * node + 1]
                least = left if left < right else right
                if tree[node] == least:
                    break
                tree[node] = least
                node >>= 1

    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at:after[at]]])
        at = after[at]
    return ids


class ShortPieces:
    """Merges many short pieces at once, each by the steps of `merge`. Every single byte must be a token."""

    NOTHING = np.int32(2 ** 31 - 1)

    def __init__(self, ranks: Mapping[bytes, int]):
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        # Two neighbours merge if their bytes, joined, are a token.
        pairs = {ranks[token[:cut]] << 32 | ranks[token[cut:]]: rank for token, rank in ranks.items()
                 for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks}
        self.pairs = np.array([*sorted(pairs), 2 ** 63 - 1])
        self.merged = np.array([*map(pairs.get, self.pairs[:-1].tolist()), 0], np.int32)

    def _leaf(self, left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        """What the tree holds for the pair at byte `at`: its rank, then its place. A missing neighbour is -1."""
        pair = left.astype(np.int64) << 32 | right
        found = np.searchsorted(self.pairs, pair)
        return np.where((self.pairs[found] == pair) & (right >= 0), self.merged[found] * SHORT + at, self.NOTHING)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each piece, as the bytes of 32-bit numbers."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        size = 1 << int(lengths.max() - 1).bit_length()
        places = np.arange(size, dtype=np.int32)
        inside = places < lengths[:, None]
        ids = np.full((len(pieces), size + 1), -1, np.int32)  # the last column stays -1: there is nothing behind a piece
        ids[:, :-1][inside] = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        tree = np.empty((len(pieces), 2 * size), np.int32)
        tree[:, size:] = self._leaf(np.where(inside, ids[:, :-1], 0), ids[:, 1:], places)
        level = size
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        after = np.tile(np.minimum(np.arange(1, size + 2), size).astype(np.int32), (len(pieces), 1))
        before = np.tile(np.arange(-1, size, dtype=np.int32), (len(pieces), 1))

        row = np.arange(len(pieces))
        while len(row := row[tree[row, 1] < self.NOTHING]):
            rank, at = np.divmod(tree[row, 1], SHORT)
            gone = after[row, at]
            end = after[row, at] = after[row, gone]
            before[row, end] = at
            ids[row, at], ids[row, gone] = rank, -1
            tree[row, size + gone] = self.NOTHING
            tree[row, size + at] = self._leaf(rank, ids[row, end], at)
            follows = np.flatnonzero(at)
            first = at.copy()
            first[follows] = before[row[follows], at[follows]]
            tree[row[follows], size + first[follows]] = self._leaf(ids[row[follows], first[follows]], rank[follows], first[follows])
            node = size + np.stack([at, gone, first])
            while node[0, 0] > 1:
                node >>= 1
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])

        left = ids >= 0
        data = ids[left].tobytes()
        ends = (4 * np.cumsum(left.sum(axis=1))).tolist()
        return [data[start:end] for start, end in zip([0, *ends], ends)]


def _cut(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where to cut texts (UTF-8, end to end): at their edges, and before an ASCII space that follows no other space.

    No piece crosses such a cut. Characters of three and more bytes may be spaces, so none is cut off.
    """
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[1:-1] = (data[:-1] < 0x80) & ~_SPACE[data[:-1]]
    cut[2:-1] |= data[:-2] >= 0xC3  # a character of two bytes; only those from 0xC2 hold spaces
    cut[:-1] &= _SPACE[data]
    cut[offsets] = True
    return np.flatnonzero(cut)


class Encoder:
    """Encodes texts, and remembers the ids of the words met so far, with the spaces before them, and of their pieces."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = PATTERN):
        self.ranks, self.pattern = ranks, regex.compile(pattern)
        self.short = ShortPieces(ranks)
        self.known: dict[bytes, bytes] = {}  # ids as the bytes of 32-bit numbers

    def __reduce__(self):
        return Encoder, (self.ranks, self.pattern.pattern)

    def _learn(self, words: list[bytes]) -> dict[bytes, bytes]:
        split = [[piece.encode() for piece in self.pattern.findall(word.decode())] for word in words]
        ids = {piece: self.known.get(piece) for piece in chain.from_iterable(split)}
        short: dict[int, list[bytes]] = {}
        for piece in [piece for piece, data in ids.items() if data is None]:
            if piece in self.ranks or len(piece) > SHORT:
                ids[piece] = np.array(merge(piece, self.ranks), np.int32).tobytes()
            else:
                short.setdefault((len(piece) - 1).bit_length(), []).append(piece)
        for pieces in short.values():
            for start in range(0, len(pieces), SIDE_BY_SIDE):
                some = pieces[start:start + SIDE_BY_SIDE]
                ids.update(zip(some, self.short.merge(some)))
        ids.update((word, b"".join([ids[piece] for piece in pieces])) for word, pieces in zip(words, split) if len(pieces) > 1)
        self.known.update((word, data) for word, data in ids.items() if len(word) <= KNOWN_BYTES)
        return ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text; a null has none."""
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        cuts = _cut(data, offsets)
        words = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data)]).dictionary_encode()

        if len(self.known) > KNOWN:
            self.known.clear()
        distinct = words.dictionary.to_pylist()
        ids = list(map(self.known.get, distinct))
        learned = self._learn([word for word, known in zip(distinct, ids) if known is None])
        ids = [learned[word] if known is None else known for word, known in zip(distinct, ids)]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        table = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
        of_words = table.take(words.indices)
        first = np.append(0, np.cumsum(of_words.value_lengths().to_numpy(zero_copy_only=False)))
        return pa.ListArray.from_arrays(pa.array(first[np.searchsorted(cuts, offsets)], pa.int32()), of_words.flatten())


def encode(docs: DataFrame, ranks: Mapping[bytes, int], *, pattern: str = PATTERN,
           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids): the token ids of every text, whole, without special tokens.

    A null text counts as empty and has no ids. Rows stay as they are, also
    repeated ones and null ids; other columns of `docs` are ignored.
    """
    # Broadcast as an object, a worker keeps it, with the pieces it knows, from task to task.
    shared = docs.sparkSession.sparkContext.broadcast(Encoder(ranks, pattern))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        for batch in batches:
            sizes = pc.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False)
            ends, row = np.cumsum(sizes, dtype=np.int64), 0
            while row < batch.num_rows:
                some = batch.slice(row, max(1, int(np.searchsorted(ends, ends[row] + CHUNK_BYTES)) - row))
                yield pa.RecordBatch.from_arrays([some.column(0), encoder.encode(some.column(1))], names=[id_col, "ids"])
                row += some.num_rows

    rows = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, ranks: Mapping[bytes, int], *, ids_col: str = "ids") -> DataFrame:
    """Add the column `bytes`: the tokens of each row's ids, joined. Null ids give no bytes, unknown ids fail."""
    names = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        names[rank] = token

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(names, pa.binary())
        for batch in batches:
            ids = batch.column(batch.schema.get_field_index(ids_col))
            sizes = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            joined = tokens.take(ids.flatten())
            # The tokens lie end to end: a row's bytes run from its first token to the next row's.
            starts = np.frombuffer(joined.buffers()[1], np.int32)[:len(joined) + 1] if len(joined) else np.zeros(1, np.int32)
            edges = starts[np.append(0, np.cumsum(sizes))]
            whole = pa.BinaryArray.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(edges.tobytes()), joined.buffers()[2]])
            yield pa.RecordBatch.from_arrays([*batch.columns, whole], names=[*batch.schema.names, "bytes"])

    rows = encoded.drop("bytes")
    return rows.mapInArrow(run, T.StructType([*rows.schema, T.StructField("bytes", T.BinaryType())]))
