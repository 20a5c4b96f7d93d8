"""Byte-level BPE with vectorised pre-tokenisation.

Texts are split where the usual pattern for byte-level vocabularies splits them:
contractions, then runs of letters, digits or other signs with one space before
them, then white space. No regular expression is used. Every code point has a
class, every class is a function from the splitter's state before it to the
state after it, and such functions compose. As composition is associative, a
scan over blocks gives the state at every place of a whole batch of texts at
once. Each distinct slice is merged once and then looked up.
"""

from __future__ import annotations

import base64
import os
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from homestead.shipping import ship_package

#: Classes of code points. BEGIN stands between texts; SHORT and LONG are
#: apostrophes followed by a contraction's one or two letters; the last of
#: several white space characters before other text has a class of its own.
BEGIN, LETTER, DIGIT, SIGN, SHORT, LONG, SPACE, BLANK, LAST_SPACE, LAST_BLANK = range(10)
#: States: what the current slice holds and how much of a contraction is to come.
FRESH, IN_LETTERS, IN_DIGITS, IN_SIGNS, AFTER_SPACE, IN_BLANKS, ONE_LEFT, TWO_LEFT = range(8)
_RUN = {LETTER: IN_LETTERS, DIGIT: IN_DIGITS, SIGN: IN_SIGNS}
_WHITE = (0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
_BLOCK = 64
#: Slices kept merged in each worker, and bytes of text worked on at once.
CACHED_SLICES = 400_000
BATCH_CHARS = 2_000_000


def _step(state: int, kind: int) -> tuple[int, bool]:
    """The next state, and whether a slice starts at this code point."""
    if kind == BEGIN:
        return FRESH, True
    if state in (ONE_LEFT, TWO_LEFT):
        return (FRESH if state == ONE_LEFT else ONE_LEFT), False
    if kind in (SHORT, LONG):
        if state in (IN_SIGNS, AFTER_SPACE):
            return IN_SIGNS, False
        return (ONE_LEFT if kind == SHORT else TWO_LEFT), True
    if kind in _RUN:
        return _RUN[kind], state not in (_RUN[kind], AFTER_SPACE)
    if kind in (LAST_SPACE, LAST_BLANK):
        return (AFTER_SPACE if kind == LAST_SPACE else FRESH), True
    return IN_BLANKS, state != IN_BLANKS


@lru_cache(1)
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each class's function, their compositions, the state each gives from FRESH, and the starts."""
    functions = [tuple(_step(s, k)[0] for s in range(8)) for k in range(10)]
    known = list(dict.fromkeys([tuple(range(8)), *functions]))
    number = {f: i for i, f in enumerate(known)}
    for f in known:  # grows while it runs, until it is closed under composition
        for g in functions:
            if (h := tuple(g[x] for x in f)) not in number:
                number[h] = len(known)
                known.append(h)
    compose = np.array([[number[tuple(g[x] for x in f)] for g in known] for f in known], np.uint16)
    starts = np.array([[_step(s, k)[1] for k in range(10)] for s in range(8)])
    return np.array([number[f] for f in functions], np.uint16), compose, np.array([f[FRESH] for f in known], np.uint8), starts


@lru_cache(1)
def _classes() -> np.ndarray:
    table = np.full(sys.maxunicode + 1, SIGN, np.uint8)
    for point in range(sys.maxunicode + 1):
        kind = unicodedata.category(chr(point))[0]
        if kind in "LN":
            table[point] = LETTER if kind == "L" else DIGIT
    table[list(_WHITE)] = BLANK
    table[0x20] = SPACE
    return table


def _scan(functions: np.ndarray, compose: np.ndarray) -> np.ndarray:
    """Composition of all functions up to and with each place."""
    if len(functions) <= _BLOCK:
        out = functions.copy()
        for i in range(1, len(out)):
            out[i] = compose[out[i - 1], out[i]]
        return out
    padded = np.zeros(-(-len(functions) // _BLOCK) * _BLOCK, np.uint16)  # 0 changes nothing
    padded[: len(functions)] = functions
    columns = np.ascontiguousarray(padded.reshape(-1, _BLOCK).T)
    for i in range(1, _BLOCK):
        columns[i] = compose[columns[i - 1], columns[i]]
    before = _scan(columns[-1], compose)[:-1]
    columns[:, 1:] = compose[before[None, :], columns[:, 1:]]
    return columns.T.reshape(-1)[: len(functions)]


def slice_starts(points: np.ndarray) -> np.ndarray:
    """Where slices start in an array of code points. A place with -1 separates texts."""
    functions, compose, state, starts = _automaton()
    kinds = np.where(points < 0, BEGIN, _classes()[points]).astype(np.uint8)
    white = kinds >= SPACE
    last = white[:-1] & ~white[1:] & (kinds[1:] != BEGIN)
    kinds[:-1][last] += 2
    marks = np.flatnonzero(points[:-1] == ord("'"))
    if len(marks):
        after = np.append(points, [-1, -1])
        one, two = after[marks + 1], after[marks + 2]
        kinds[marks[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
        pair = np.zeros(len(marks), bool)
        for a, b in ("re", "ve", "ll"):
            pair |= (one == ord(a)) & (two == ord(b))
        kinds[marks[pair]] = LONG
    states = state[_scan(functions[kinds], compose)]
    return np.flatnonzero(starts[np.append(np.uint8(FRESH), states[:-1]), kinds])


def load_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a vocabulary file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_slice(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one slice: the neighbours whose union ranks lowest merge first."""
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) > 200:
        return _merge_long(piece, ranks)
    parts = [piece[i : i + 1] for i in range(len(piece))]
    get, none = ranks.get, len(ranks) + 1
    pairs = [get(a + b, none) for a, b in zip(parts, parts[1:])]
    while pairs and (least := min(pairs)) < none:
        i = pairs.index(least)
        parts[i] += parts.pop(i + 1)
        pairs.pop(i)
        if i:
            pairs[i - 1] = get(parts[i - 1] + parts[i], none)
        if i < len(pairs):
            pairs[i] = get(parts[i] + parts[i + 1], none)
    return [ranks[p] for p in parts]


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same merges in the same order, with a heap, so that long slices don't take quadratic time."""
    from heapq import heapify, heappop, heappush

    n = len(piece)
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))
    alive = [True] * n

    def rank(i: int) -> int | None:
        return ranks.get(piece[i : end[end[i]]]) if end[i] < n else None

    heap = [(r, i, end[end[i]]) for i in range(n - 1) if (r := rank(i)) is not None]
    heapify(heap)
    while heap:
        _, i, upto = heappop(heap)
        if not alive[i] or end[i] >= n or end[end[i]] != upto:
            continue
        alive[end[i]] = False
        end[i] = upto
        if upto < n:
            before[upto] = i
        for j in (before[i], i):
            if j >= 0 and (r := rank(j)) is not None:
                heappush(heap, (r, j, end[end[j]]))
    return [ranks[piece[i : end[i]]] for i in range(n) if alive[i]]


class _Slices(dict):
    """Packed ids of slices, merged when first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(merge_slice(piece.encode(), self.ranks), "<u4").tobytes()
        if len(piece) < 40:
            self[piece] = ids
        return ids


def encode_texts(texts: list[str], slices: dict[str, bytes]) -> list[bytes]:
    """Token ids of each text as packed little-endian unsigned 32-bit integers."""
    joined = "\0".join(texts) + "\0"
    points = np.frombuffer(joined.encode("utf-32-le"), "<i4").copy()
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    points[ends] = -1
    starts = slice_starts(points)
    bounds = np.searchsorted(starts, ends).tolist()
    starts = starts.tolist()
    pieces = [joined[a:b] for a, b in zip(starts, starts[1:])]
    first, out = 0, []
    for bound in bounds:  # the separator itself is a slice of its own
        out.append(b"".join(map(slices.__getitem__, pieces[first:bound])))
        first = bound + 1
    return out


def _portions(values: list) -> Iterator[list]:
    portion, size = [], 0
    for value in values:
        portion.append(value)
        size += len(value)
        if size >= BATCH_CHARS:
            yield portion
            portion, size = [], 0
    if portion:
        yield portion


@lru_cache(1)
def _vocabulary(path: str) -> tuple[_Slices, np.ndarray, np.ndarray]:
    """Merged slices so far; the bytes of all tokens in a row, and where each id's begin."""
    ranks = load_ranks(path)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return _Slices(ranks), np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([0, *map(len, tokens)])


def token_offsets(ids: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Byte place where each token ends."""
    return np.cumsum(begins[ids + 1] - begins[ids])


def decode_ids(ids: np.ndarray, offsets: np.ndarray, letters: np.ndarray, begins: np.ndarray) -> bytes:
    """Bytes of all tokens, each copied to the place that its offset gives."""
    if not len(ids):
        return b""
    lengths = np.diff(offsets, prepend=0)
    return letters[np.repeat(begins[ids] - (offsets - lengths), lengths) + np.arange(offsets[-1])].tobytes()


def _vocabulary_path(vocabulary: str | None) -> str:
    return vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add ``ids`` and ``offsets`` to ``doc_id``, for every whole text.

    Both are packed little-endian unsigned 32-bit integers: the token ids, and
    the byte of the text where each token ends. ``vocabulary`` is a rank file
    that every executor can open; by default one of the folder TOKENIZER_DIR.
    Null text counts as empty and has no tokens. Special tokens are plain text.
    """
    ship_package(docs.sparkSession)
    path = _vocabulary_path(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices, _, begins = _vocabulary(path)
        for batch in batches:
            done = 0
            for texts in _portions([t or "" for t in batch.column(1).to_pylist()]):
                ids = encode_texts(texts, slices)
                ends = [token_offsets(np.frombuffer(x, "<u4").astype(np.int64), begins).astype("<u4").tobytes() for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(texts)), pa.array(ids, pa.binary()), pa.array(ends, pa.binary())],
                    ["doc_id", "ids", "offsets"],
                )
                done += len(texts)
                if len(slices) > CACHED_SLICES:
                    slices.clear()

    schema = T.StructType([docs.schema["doc_id"], T.StructField("ids", T.BinaryType()), T.StructField("offsets", T.BinaryType())])
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add ``decoded``, the bytes of the text, to what ``encode_documents`` returns."""
    ship_package(encoded.sparkSession)
    path = _vocabulary_path(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, letters, begins = _vocabulary(path)
        for batch in batches:
            texts = []
            for row in zip(batch.column("ids"), batch.column("offsets")):
                ids, offsets = (np.frombuffer(x.as_buffer(), "<u4").astype(np.int64) for x in row)
                texts.append(decode_ids(ids, offsets, letters, begins))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    schema = T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())])
    return encoded.mapInArrow(decode, schema)
