"""SentencePiece encoding and decoding by a forward pass shared between words.

Texts repeat words, and words repeat beginnings. A word, marked where a space
precedes it, ends where no piece goes on, so most punctuation is on its own.
Each batch's distinct words are sorted, which lays them out like a depth-first
walk through their trie. The forward pass keeps one state per
character; a word takes over the states of the beginning it has in common
with the word before it and computes the rest.

With a unigram model, a state is the best score of any path to its position
and the piece that path ends with. With a byte-pair model, scores only rank
merges, so a path counts if merging would leave every two neighbouring pieces
apart; exactly one path reaches each position under that rule. Either way the
ids equal those of the ``sentencepiece`` library (except between unigram paths
of equal score), for models that change nothing in the text but the marks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from loanlens.llm.text import slices, text_bytes

MARK = "▁"
SPACE = ord(" ")
CACHED_WORDS = 500_000
UNKNOWN_COSTS = 10.0


class PieceCodec:
    """Pieces of a model file, and words encoded so far."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        names = [model.id_to_piece(i) for i in ids]
        self.ids = {names[i]: i for i in ids if i not in special}
        self.scores = {names[i]: model.get_score(i) for i in ids if i not in special}
        self.bytes = {int(names[i][1:-1], 16): i for i in ids if model.is_byte(i)}
        kind = ModelProto.FromString(model.serialized_model_proto()).trainer_spec.model_type
        self.unigram = kind == TrainerSpec.UNIGRAM
        self.unknown = model.unk_id()
        self.unknown_score = min(self.scores.values(), default=0.0) - UNKNOWN_COSTS
        self.longest = max(map(len, self.ids), default=1)
        self.texts = [b"" if i in special else names[i].replace(MARK, " ").encode() for i in ids]
        for value, i in self.bytes.items():
            self.texts[i] = bytes([value])
        self.spelled = pa.array(self.texts, pa.binary())
        self.cuts = self.between_words()
        self.apart: dict[tuple[str, str], bool] = {}
        self.words: dict[bytes, bytes] = {}

    def between_words(self) -> np.ndarray:
        """For each two bytes in a row, whether a word ends between them.

        That is before a space and wherever no piece holds both. Without byte
        pieces only spaces count, since neighbouring unknown characters share an id.
        """
        cuts = np.zeros((256, 256), bool)
        if self.bytes:
            cuts[:] = True
            joined = np.frombuffer(b"\0".join(self.texts), np.uint8)
            inside = np.ones(len(joined) + 1, bool)
            gaps = np.cumsum([len(text) + 1 for text in self.texts[:-1]], dtype=np.int64)
            inside[gaps] = inside[gaps - 1] = False
            held = np.flatnonzero(inside[1:-1])
            cuts[joined[held], joined[held + 1]] = False
            cuts[:, 0x80:0xC0] = False  # within a character
        cuts[:, SPACE] = True
        cuts[SPACE, SPACE] = False
        return cuts

    def merged(self, text: str) -> list[str]:
        """Join neighbouring pieces, best score first and then leftmost, until none can be joined."""
        parts: list[str | None] = list(text)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        options: list[tuple[float, int, str]] = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] < len(parts):
                joined = parts[left] + parts[after[left]]
                if joined in self.scores:
                    heapq.heappush(options, (-self.scores[joined], left, joined))

        for left in range(len(parts)):
            offer(left)
        while options:
            _, left, joined = heapq.heappop(options)
            right = after[left]
            # either half may have been joined with something else since
            if parts[left] is None or right == len(parts) or parts[left] + parts[right] != joined:
                continue
            parts[left], parts[right] = joined, None
            after[left] = after[right]
            if after[left] < len(parts):
                before[after[left]] = left
            offer(before[left])
            offer(left)
        return [part for part in parts if part is not None]

    def stays_apart(self, left: str, right: str) -> bool:
        """Whether merging would end with exactly these two pieces (one, if ``left`` is empty)."""
        known = self.apart.get((left, right))
        if known is None:
            known = self.merged(left + right) == ([left, right] if left else [right])
            if len(self.apart) >= CACHED_WORDS:
                self.apart.clear()
            self.apart[left, right] = known
        return known

    def best_step(self, word: str, end: int, totals: list[float]) -> tuple[float, str]:
        """Best score of a path to ``end``, and its last piece. Of equal paths, the one with the longest last piece counts."""
        best, chosen = -np.inf, word[end - 1]
        for start in range(max(0, end - self.longest), end):
            piece = word[start:end]
            score = self.scores.get(piece, self.unknown_score if start == end - 1 else None)
            if score is not None and totals[start] + score > best:
                best, chosen = totals[start] + score, piece
        return best, chosen

    def packed(self, pieces: list[str]) -> bytes:
        out: list[int] = []
        for piece in pieces:
            found = self.ids.get(piece)
            if found is not None:
                out.append(found)
            elif self.bytes:
                out += [self.bytes[b] for b in piece.encode()]
            elif out[-1:] != [self.unknown]:
                out.append(self.unknown)
        return np.array(out, "<i4").tobytes()

    def learn(self, words: list[bytes]) -> None:
        """Encode distinct words, sharing the forward pass of common beginnings."""
        last, totals = [""], [0.0]
        before = ""
        ids, apart = self.ids, self.apart
        for word, key in sorted((key.decode().replace(" ", MARK), key) for key in words):
            if not self.unigram and word.startswith(MARK * 2):
                self.words[key] = self.packed(self.merged(word))
                continue
            del last[len(commonprefix((before, word))) + 1 :]
            del totals[len(last) :]
            for end in range(len(last), len(word) + 1):
                if self.unigram:
                    total, piece = self.best_step(word, end, totals)
                    totals.append(total)
                    last.append(piece)
                    continue
                for start in range(end - 1, -1, -1):
                    piece = word[start:end]
                    if piece in ids or start == end - 1:
                        fits = apart.get((last[start], piece))
                        if fits or fits is None and self.stays_apart(last[start], piece):
                            last.append(piece)
                            break
            before, end, pieces = word, len(word), []
            while end:
                pieces.append(last[end])
                end -= len(last[end])
            self.words[key] = self.packed(pieces[::-1])

    def encode_rows(self, body: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids start and end."""
        if MARK.encode() in body.tobytes():
            plain = [body[a:b].tobytes().replace(MARK.encode(), b" ") for a, b in zip(rows[:-1].tolist(), rows[1:].tolist())]
            body, rows = text_bytes(pa.array(plain, pa.binary()))
        if not len(body):
            return np.zeros(0, np.int32), np.zeros(len(rows), np.int64)
        filled = np.diff(rows) > 0
        marked = np.insert(body, rows[:-1][filled], SPACE)
        rows = rows + np.concatenate([[0], np.cumsum(filled)])
        starts = np.ones(len(marked), bool)
        starts[1:] = self.cuts[marked[:-1], marked[1:]]
        starts[rows[:-1][filled]] = True
        begins = np.flatnonzero(starts)
        offsets = np.append(begins, len(marked)).astype(np.int32)
        numbered = pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(marked)]).dictionary_encode()
        distinct = numbered.dictionary.to_pylist()
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        self.learn([word for word in distinct if word not in self.words])
        packed = list(map(self.words.__getitem__, distinct))
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        which = numbered.indices.to_numpy()
        counts = sizes[which]
        done = np.concatenate([[0], np.cumsum(counts)])
        places = np.repeat((np.cumsum(sizes) - sizes)[which] - done[:-1], counts) + np.arange(done[-1])
        return np.frombuffer(b"".join(packed), "<i4")[places], done[np.searchsorted(begins, rows)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        ids, bounds = self.encode_rows(*text_bytes(pa.array(texts, pa.string())))
        return [ids[a:b].tobytes() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]

    def restores(self, ids: np.ndarray, bounds: np.ndarray, body: np.ndarray, rows: np.ndarray) -> list[bool]:
        """Whether the ids of each text decode to it."""
        found = self.spelled.take(pa.array(ids))
        text = found.buffers()[2].to_pybytes() if len(found) else b""
        ends = np.frombuffer(found.buffers()[1], np.int32)[bounds].tolist() if len(found) else [0] * len(bounds)
        given, at = body.tobytes(), rows.tolist()
        return [text[a + text.startswith(b" ", a, b) : b] == given[c:d] for a, b, c, d in zip(ends, ends[1:], at, at[1:])]

    def decode(self, ids: np.ndarray) -> str:
        """Text of some ids; the space that encoding puts first is taken away."""
        found = b"".join(map(self.texts.__getitem__, ids.tolist()))
        return found[found.startswith(b" ") :].decode(errors="replace")


_codecs: dict[str, PieceCodec] = {}


def codec(path: str) -> PieceCodec:
    if path not in _codecs:
        _codecs[path] = PieceCodec(path)
    return _codecs[path]


def encoded(docs: DataFrame, model: str, text_col: str = "text", ids_col: str = "ids", check: str | None = None) -> DataFrame:
    """``docs`` with the ids of each text in ``ids_col``.

    A null text counts as empty and has no ids. With ``check``, a boolean
    column of that name tells whether the ids decode to the text; only texts
    that hold the mark U+2581 themselves don't. A column that already has one
    of these names (in any case) is replaced.
    """
    new = [ids_col, *([check] if check else [])]
    docs = docs.drop(*(c for c in docs.columns if c.lower() in {n.lower() for n in new}))
    at = [c.lower() for c in docs.columns].index(text_col.lower())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(model)
        for batch in batches:
            for start, end, body, rows in slices(batch.column(at).cast(pa.string())):
                ids, bounds = pieces.encode_rows(body, rows)
                columns = [*batch.slice(start, end - start).columns, pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))]
                if check:
                    columns.append(pa.array(pieces.restores(ids, bounds, body, rows)))
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, *new])

    schema = T.StructType([*docs.schema.fields, T.StructField(ids_col, T.ArrayType(T.IntegerType())), *([T.StructField(check, T.BooleanType())] if check else [])])
    return docs.mapInArrow(run, schema)


def decoded(rows: DataFrame, model: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``rows`` with the text of each list of ids in ``text_col``; null ids give an empty text."""
    rows = rows.drop(*(c for c in rows.columns if c.lower() == text_col.lower()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(model)
        for batch in batches:
            texts = [pieces.decode(np.array(ids.as_py() or [], np.int64)) for ids in batch.column(ids_col)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, text_col])

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField(text_col, T.StringType())]))


def encoded_ids(docs: DataFrame, model: str) -> DataFrame:
    """Per document: its ids, how many there are, and whether they decode to the text."""
    rows = encoded(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")), model, check="round_trip")
    return rows.select("doc_id", "ids", F.size("ids").cast("long").alias("n_ids"), "round_trip")
