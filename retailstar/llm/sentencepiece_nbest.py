"""SentencePiece encoding with the N best segmentations, and decoding.

A piece vocabulary gives each piece a log-probability, and a segmentation scores the
sum of its pieces.  For each chunk of text a forward Viterbi pass stores the best
score of every prefix.  These scores are the exact remaining cost of a backward A*
search over the lattice of pieces, which therefore completes the best segmentation
first, then the second best, and so on.

No piece crosses the start of a run of spaces or a character without a piece of its
own.  The lattice of a whole text is therefore a chain of independent lattices, one for each
word with its leading spaces.  The N best of the text depart from the best only in the N - 1
chunks whose second-best segmentation costs least, so only those are searched further.
The forward pass runs over all different chunks of a batch at once.

Encoding adds one space before the text, as SentencePiece does, and spells characters
outside the vocabulary as byte pieces.  Decoding gives back the exact text.
"""

from __future__ import annotations

import heapq
import itertools
import math
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Scores are whole millionths of a natural logarithm, so that sums are exact.
UNIT = 1_000_000
#: No other segmentation: the loss of a second best that does not exist.
NONE = 1 << 60
#: Chunks up to this length go through the forward pass together, so many at a time.
TOGETHER, LANES = 32, 1 << 12
#: N-best lists of chunks that a task remembers.
REMEMBERED = 100_000
#: Texts that are encoded at once.
TEXTS = 1000
_PRIME = np.uint64(1_099_511_628_211)


@dataclass
class Vocabulary:
    """Pieces of a SentencePiece model: text, id and score of each, and the byte pieces."""

    pieces: dict[str, tuple[int, int]]
    byte_ids: list[int]
    byte_score: int
    surface: list[bytes]
    longest: int = field(init=False)
    #: Hashes of all beginnings of pieces in order, with the piece id (or -1) and score.
    prefixes: np.ndarray = field(init=False)
    prefix_ids: np.ndarray = field(init=False)
    prefix_scores: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.longest = max(map(len, self.pieces))
        begun: dict[int, tuple[int, int]] = {}
        for piece, (i, score) in self.pieces.items():
            value = 0
            for at, char in enumerate(piece.replace(SPACE, " "), 1):
                value = (value * int(_PRIME) + ord(char) + 1) % (1 << 64)
                if at == len(piece):
                    begun[value] = (i, score)
                else:
                    begun.setdefault(value, (-1, 0))
        keys = sorted(begun)
        self.prefixes = np.array(keys, np.uint64)
        self.prefix_ids = np.array([begun[k][0] for k in keys], np.int32)
        self.prefix_scores = np.array([begun[k][1] for k in keys], np.int64)


def load_vocabulary(path: str) -> Vocabulary:
    """Read a model file with byte pieces.

    A unigram model holds log-probabilities.  A BPE model holds the negative rank of
    each piece by frequency, which Zipf's law turns into a log-probability.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    normal = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scores = {i: model.get_score(i) for i in normal}
    if all(s == int(s) for s in scores.values()):
        ranks = {i: rank for rank, i in enumerate(normal, 1)}
        total = math.log(sum(1 / rank for rank in ranks.values()))
        scores = {i: -math.log(rank) - total for i, rank in ranks.items()}
    pieces = {model.id_to_piece(i): (i, round(s * UNIT)) for i, s in scores.items()}
    if crossing := [p for p in pieces if re.search(f"[^{SPACE}]{SPACE}|\n", p)]:
        raise ValueError(f"pieces that hold more than one word are not supported: {crossing[:3]}")
    by_bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
    if len(by_bytes) < 256:
        raise ValueError("the model has no byte pieces, so it cannot encode every text")
    surface = [b"" for _ in ids]
    for piece, (i, _) in pieces.items():
        surface[i] = piece.replace(SPACE, " ").encode()
    for value, i in by_bytes.items():
        surface[i] = bytes([value])
    return Vocabulary(pieces, [by_bytes[b] for b in range(256)], min(s for _, s in pieces.values()) - 10 * UNIT, surface)


def segment(vocabulary: Vocabulary, chunk: str, n: int) -> list[tuple[int, list[int]]]:
    """The n best (score, piece ids) of one chunk, best first; fewer if there are fewer.

    Of several best segmentations, the one whose last pieces start earlier comes first.
    Among equal costs the search follows the newest path.  As the forward scores are exact,
    that path leads straight to a result, so the work is linear in the length of the chunk
    even where repeated characters give very many equally good segmentations.
    """
    if chunk in ("\n", SPACE):
        spelled = [vocabulary.byte_ids[b] for b in chunk.encode()]
        return [(vocabulary.byte_score * len(spelled), spelled)]
    text, pieces, longest = chunk.replace(" ", SPACE), vocabulary.pieces, vocabulary.longest
    best = [0] + [-(1 << 62)] * len(text)
    arriving: list[list[tuple[int, int, int | list[int]]]] = [[] for _ in best]
    for start in range(len(text)):
        so_far = best[start]
        if text[start] not in pieces:
            spelled = [vocabulary.byte_ids[b] for b in text[start].encode()]
            score = vocabulary.byte_score * len(spelled)
            arriving[start + 1].append((start, score, spelled))
            best[start + 1] = max(best[start + 1], so_far + score)
        for end in range(start + 1, min(start + longest, len(text)) + 1):
            piece = pieces.get(text[start:end])
            if piece:
                arriving[end].append((start, piece[1], piece[0]))
                if so_far + piece[1] > best[end]:
                    best[end] = so_far + piece[1]
    found: list[tuple[int, list[int]]] = []
    order = itertools.count()
    agenda: list[tuple[int, int, int, int, tuple | None]] = [(-best[-1], 0, len(text), 0, None)]
    while agenda and len(found) < n:
        cost, _, at, behind, path = heapq.heappop(agenda)
        if at == 0:
            ids: list[int] = []
            while path:
                ids.extend(path[0] if isinstance(path[0], list) else (path[0],))
                path = path[1]
            found.append((-cost, ids))
            continue
        for start, score, piece in reversed(arriving[at]):
            heapq.heappush(agenda, (-(best[start] + score + behind), -next(order), start, behind + score, (piece, path)))
    return found


def _forward(vocabulary: Vocabulary, chars: np.ndarray) -> tuple[np.ndarray, ...]:
    """Viterbi over many chunks of one length at once.

    ``chars`` has a row for each position and a column for each chunk.  Returns the
    best score of each chunk, the loss of its second best, its number of pieces, and the
    pieces in reverse, one row for each; chunks without any segmentation score below -NONE.
    """
    length, lanes = chars.shape
    best = np.full((length + 1, lanes), -2 * NONE)
    best[0] = 0
    came = np.zeros((length + 1, lanes), np.int8)
    by = np.zeros((length + 1, lanes), np.int32)
    edges = []
    for start in range(length):
        lane, value = np.arange(lanes), np.zeros(lanes, np.uint64)
        for end in range(start + 1, min(start + vocabulary.longest, length) + 1):
            value = value * _PRIME + chars[end - 1, lane] + np.uint64(1)
            at = np.searchsorted(vocabulary.prefixes, value)
            at[at == len(vocabulary.prefixes)] = 0
            known = vocabulary.prefixes[at] == value
            lane, value, at = lane[known], value[known], at[known]
            if not len(lane):
                break
            ids = vocabulary.prefix_ids[at]
            whole = ids >= 0
            on, ids, score = lane[whole], ids[whole], vocabulary.prefix_scores[at[whole]]
            total = best[start, on] + score
            better = total > best[end, on]
            best[end, on[better]], came[end, on[better]], by[end, on[better]] = total[better], start, ids[better]
            edges.append((start, end, on, score))
    chosen = np.zeros((length + 1, lanes), bool)  # whether the best path passes here
    pieces, count = np.zeros((length, lanes), np.int32), np.zeros(lanes, np.int64)
    at, lane = np.full(lanes, length), np.arange(lanes)
    while len(lane):
        chosen[at, lane] = True
        pieces[count[lane], lane] = by[at, lane]
        count[lane] += 1
        at = came[at, lane].astype(np.int64)
        lane, at = lane[at > 0], at[at > 0]
    behind = np.full((length + 1, lanes), -2 * NONE)
    behind[length] = 0
    second = np.full(lanes, -2 * NONE)
    for start, end, on, score in reversed(edges):
        rest = score + behind[end, on]
        behind[start, on] = np.maximum(behind[start, on], rest)
        other = ~(chosen[end, on] & (came[end, on] == start))
        second[on[other]] = np.maximum(second[on[other]], (best[start, on] + rest)[other])
    return best[length], np.minimum(best[length] - second, NONE), count, pieces


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes of many slices, one behind the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


class Encoder:
    """Encodes batches of texts into their n best segmentations."""

    def __init__(self, vocabulary: Vocabulary, n: int):
        self.vocabulary, self.n = vocabulary, n
        self.surface = pa.array(vocabulary.surface, pa.large_binary())
        self.known: dict[str, list[tuple[int, list[int]]]] = {}

    def _nbest(self, chunk: str) -> list[tuple[int, list[int]]]:
        found = self.known.get(chunk)
        if found is None:
            found = segment(self.vocabulary, chunk, self.n)
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            if len(chunk) <= TOGETHER:
                self.known[chunk] = found
        return found

    def _segment_all(self, chunks: pa.Array) -> tuple[np.ndarray, ...]:
        """For each chunk: best score, loss of the second best, first piece and number of pieces; and all pieces."""
        size = pc.utf8_length(chunks).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.frombuffer(chunks.buffers()[1], np.int64)
        chars = np.frombuffer(chunks.buffers()[2][: ends[len(chunks)]].to_pybytes().decode().encode("utf-32-le"), np.uint32)
        starts = np.cumsum(size) - size
        score, loss, first, count = (np.zeros(len(chunks), np.int64) for _ in range(4))
        pieces, used = [], 0
        by_size = np.argsort(size, kind="stable")
        cuts = np.searchsorted(size[by_size], np.arange(1, TOGETHER + 2))
        alone = by_size[cuts[-1] :].tolist()
        for length, (a, b) in enumerate(itertools.pairwise(cuts.tolist()), 1):
            for at in range(a, b, LANES):
                lanes = by_size[at : min(at + LANES, b)]
                own, lost, n, reverse = _forward(self.vocabulary, chars[starts[lanes] + np.arange(length)[:, None]].astype(np.uint64))
                good = own > -NONE
                alone += lanes[~good].tolist()
                lanes, n = lanes[good], n[good]
                score[lanes], loss[lanes], count[lanes] = own[good], lost[good], n
                first[lanes] = used + np.cumsum(n) - n
                column = np.repeat(np.flatnonzero(good), n)
                pieces.append(reverse[np.repeat(n, n) - 1 - _ragged(np.zeros(len(n), np.int64), n), column])
                used += len(column)
        for at in alone:  # long chunks, and those with characters that are spelled in bytes
            found = segment(self.vocabulary, chunks[at].as_py(), 2)
            score[at], first[at], count[at] = found[0][0], used, len(found[0][1])
            loss[at] = found[0][0] - found[1][0] if len(found) > 1 else NONE
            pieces.append(np.array(found[0][1], np.int32))
            used += count[at]
        return score, loss, first, count, np.concatenate(pieces)

    def encode(self, texts: pa.Array) -> tuple[pa.Array, list]:
        """The best piece ids of each text, and its n best as (score, changes to the best).

        A change (start, stop, ids) replaces the pieces from start to stop.
        """
        empty, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
        spaced = pc.binary_join_element_wise(empty, pc.fill_null(texts.cast(pa.large_string()), empty), space)
        offsets = np.frombuffer(spaced.buffers()[1], np.int64)[spaced.offset :][: len(spaced) + 1]
        data = np.frombuffer(spaced.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        cut = _chunk_starts(data, offsets[:-1] - offsets[0])
        bounds = np.append(np.flatnonzero(cut), len(data))
        chunks = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)])
        coded = chunks.dictionary_encode()
        codes = coded.indices.to_numpy()
        score, loss, first, count, pieces = self._segment_all(coded.dictionary)
        begins = np.searchsorted(bounds, offsets - offsets[0])  # the first chunk of each text
        before = np.concatenate(([0], np.cumsum(count[codes])))  # pieces before each chunk
        ids = pa.Array.from_buffers(pa.int32(), before[-1], [None, pa.py_buffer(pieces[_ragged(first[codes], count[codes])])])
        best = pa.ListArray.from_arrays(pa.array(before[begins], pa.int32()), ids)
        ranked = []
        for a, b in itertools.pairwise(begins.tolist()):
            own = loss[codes[a:b]]
            near = np.argsort(own, kind="stable")[: self.n - 1] if len(own) < 64 else _smallest(own, self.n - 1)
            found: list[tuple[int, list[tuple[int, int, list[int]]]]] = [(int(score[codes[a:b]].sum()), [])]
            for at in near.tolist():
                if own[at] < NONE:
                    start = int(before[a + at] - before[a])
                    stop = start + int(count[codes[a + at]])
                    options = self._nbest(coded.dictionary[codes[a + at]].as_py())
                    found = heapq.nsmallest(
                        self.n,
                        [(total + other - options[0][0], [*changes, (start, stop, new)] if rank else changes)
                         for total, changes in found for rank, (other, new) in enumerate(options)],
                        key=lambda option: -option[0],
                    )
            ranked.append(found)
        return best, ranked

    def decode(self, ids: pa.Array) -> pa.Array:
        """The texts of lists of piece ids, without the space that encoding adds."""
        parts = self.surface.take(ids.values)
        ends = np.frombuffer(parts.buffers()[1], np.int64)[: len(parts) + 1]
        cuts = ends[ids.offsets.to_numpy()]
        joined = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(cuts), parts.buffers()[2]])
        return pc.utf8_slice_codeunits(joined.cast(pa.large_string()), 1)


def _smallest(values: np.ndarray, n: int) -> np.ndarray:
    """The places of the n smallest values, the first of equal ones."""
    if n < 1:
        return np.zeros(0, np.int64)
    limit = np.partition(values, n - 1)[n - 1]
    near = np.flatnonzero(values <= limit)
    return near[np.argsort(values[near], kind="stable")[:n]]


def _chunk_starts(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where chunks start in UTF-8 bytes: at a run of spaces, and around line ends and ``SPACE``."""
    space, line = data == 0x20, data == 0x0A
    cut = line.copy()
    cut[1:] |= line[:-1] | (space[1:] & ~space[:-1])
    for at in np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x96) & (data[2:] == 0x81)):
        cut[at] = True
        cut[at + 3 : at + 4] = True
    cut[texts] = True
    return cut


def encode_documents(
    docs: DataFrame, model_path: str | None = None, n: int = 3, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(id, pieces, n_pieces, nbest, decoded_equal) for each row of ``docs``.

    ``nbest`` lists the n best segmentations, best first, each with its score and the
    changes that turn ``pieces`` into it.  ``decoded_equal`` says whether decoding gives
    the text back.  An empty text is one space piece; a null text has null results.
    The model defaults to ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    It is read by the session and sent to the tasks, so executors need no copy.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    sent = docs.sparkSession.sparkContext.broadcast(load_vocabulary(path))
    change = pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("pieces", pa.list_(pa.int32()))])
    nbest = pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(change))]))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(sent.value, n)
        for whole in batches:
            for at in range(0, len(whole), TEXTS):
                ids, texts = whole.slice(at, TEXTS).columns
                pieces, found = encoder.encode(texts)
                ranked = [
                    [{"score": s / UNIT, "changes": [dict(zip(("start", "stop", "pieces"), c, strict=True)) for c in changes]} for s, changes in one]
                    for one in found
                ]
                equal = pc.equal(encoder.decode(pieces), texts.cast(pa.large_string()))
                given = texts.is_valid()
                columns = [ids, *(pc.if_else(given, x, None) for x in (pieces, pc.list_value_length(pieces).cast(pa.int64()), pa.array(ranked, nbest))), equal]
                yield pa.RecordBatch.from_arrays(columns, ["id", "pieces", "n_pieces", "nbest", "decoded_equal"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = (
        f"id {rows.schema['id'].dataType.simpleString()}, pieces array<int>, n_pieces long, "
        "nbest array<struct<score:double,changes:array<struct<start:int,stop:int,pieces:array<int>>>>>, decoded_equal boolean"
    )
    return rows.mapInArrow(encode, schema).withColumnRenamed("id", id_column)
