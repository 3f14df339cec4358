"""Token-id files: flat unsigned integers plus 64-bit document offsets.

Documents are written in ascending id order. Every range of ids becomes one
part: ``*.tokens`` (little-endian unsigned integers, 16 bits wide when the
vocabulary allows it), ``*.offsets`` (n + 1 unsigned 64-bit positions in the
part) and ``*.docs`` (n signed 64-bit document ids). The manifest lists the
parts with their first global position, taken from prefix sums of the part
sizes, so a reader maps any part into memory without reading the others.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanlens.llm.text import slices
from loanlens.session import checkpointed, fresh_work_dir

MANIFEST = "part int, stem string, width int, n_docs long, n_tokens long"
WORD_CACHE = 400_000
WORDS_A_CALL = 10_000
ENCODED_BYTES = 6 << 20
WORD_END = "</w>"
CODES = np.arange(256)
SPACES = np.isin(CODES, [*b" \t\n\r\v\f"])
LETTERS = (CODES >= ord("a")) & (CODES <= ord("z"))
MARKS = np.isin(CODES, [*b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"])
SMALL = np.where((CODES >= ord("A")) & (CODES <= ord("Z")), CODES + 32, CODES).astype(np.uint8)


class WordEncoder(dict):
    """Token bytes by white-space delimited word, for tokenizers that never join words across white space.

    A batch's distinct words are numbered, and each is looked up once. If the
    tokenizer ignores case and separates letters from ASCII marks, so does the
    encoder before it looks for distinct words. New words of letters go to the
    tokenizer all in one text: each of them ends with its only token that ends
    a word.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.dtype = np.dtype("<u2" if len(vocabulary) <= 2**16 else "<u4")
        self.closing = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closing[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.special = [token.content.lower().encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.splits = self.ids("Ab,").tolist() == self.ids("ab ,").tolist()

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype)

    def learn(self, words: list[bytes]) -> None:
        """Encode words that are not known yet, those of letters many at once."""
        texts = [word.decode() for word in words]
        letters = [i for i, text in enumerate(texts) if text.isalpha()]
        for at in range(0, len(letters), WORDS_A_CALL):
            part = letters[at : at + WORDS_A_CALL]
            found = self.ids(" ".join([texts[i] for i in part]))
            ends = np.flatnonzero(self.closing[found]) + 1
            if len(ends) == len(part) and ends[-1] == len(found):
                packed, bounds = found.tobytes(), [0, *(ends * found.itemsize).tolist()]
                self.update(zip([words[i] for i in part], [packed[a:b] for a, b in zip(bounds, bounds[1:])]))
        for word, text in zip(words, texts):
            if word not in self:
                self[word] = self.ids(text).tobytes()

    def words(self, body: np.ndarray, rows: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """All words of some texts, and how many there are before each text.

        If the tokenizer allows it, capitals become small, and a mark after a
        letter starts a new word; not where special tokens may stand.
        """
        small = SMALL[body]
        folds = self.splits and not any(token in small.tobytes() for token in self.special)
        inside = ~SPACES[body]
        starts = inside.copy()
        starts[1:] &= ~inside[:-1] | (folds & LETTERS[small[:-1]] & MARKS[body[1:]])
        first = rows[:-1][rows[:-1] < len(body)]
        starts[first] = inside[first]
        begins = np.flatnonzero(starts)
        text = (small if folds else body)[inside]
        offsets = np.append(np.cumsum(inside)[begins] - 1, len(text)).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(text)]), np.searchsorted(begins, rows)

    def encode(self, body: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each has."""
        words, before = self.words(body, rows)
        numbered = words.dictionary_encode()
        distinct = numbered.dictionary.to_pylist()
        if len(self) > WORD_CACHE:
            self.clear()
        self.learn([word for word in distinct if word not in self])
        packed = list(map(self.get, distinct))
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // self.dtype.itemsize
        flat = np.frombuffer(b"".join(packed), self.dtype)
        which = numbered.indices.to_numpy()
        count = sizes[which]
        done = np.concatenate([[0], np.cumsum(count)])
        ids = flat[np.repeat((np.cumsum(sizes) - sizes)[which] - done[:-1], count) + np.arange(done[-1])]
        return ids, np.diff(done[before])


_encoders: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    parsed = urlparse(uri)
    if parsed.scheme in ("", "file"):
        return fs.LocalFileSystem(), unquote(parsed.path)
    return fs.FileSystem.from_uri(uri)


def _writer(folder: str, tokenizer: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        store, root = _store(folder)
        stem = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
        at, docs = 0, 0
        tokens = offsets = ids = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if tokens is None:
                store.create_dir(root, recursive=True)
                tokens, offsets, ids = (store.open_output_stream(f"{root}/{stem}.{kind}") for kind in ("tokens", "offsets", "docs"))
                offsets.write(np.zeros(1, "<u8").tobytes())
            for _, _, body, rows in slices(batch.column("text"), ENCODED_BYTES):
                found, counts = encoder.encode(body, rows)
                ends = np.cumsum(counts)
                tokens.write(np.insert(found, ends, end_id).tobytes())
                offsets.write((at + ends + np.arange(1, len(ends) + 1)).astype("<u8").tobytes())
                at += int(ends[-1]) + len(ends)
            ids.write(batch.column("doc_id").to_numpy(zero_copy_only=False).astype("<i8").tobytes())
            docs += batch.num_rows
        if tokens is not None:
            for file in (tokens, offsets, ids):
                file.close()
            row = [TaskContext.get().partitionId(), stem, encoder.dtype.itemsize, docs, at]
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in row], ["part", "stem", "width", "n_docs", "n_tokens"]).cast(
                pa.schema([("part", pa.int32()), ("stem", pa.string()), ("width", pa.int32()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())])
            )

    return write


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every text, end it with ``end_id`` and write the ids in ascending document order.

    ``folder`` must be reachable by all executors. Returns the manifest: one
    row per part with its file stem, integer width, sizes and ``base``, the
    number of ids in all parts before it. A null text counts as empty and
    yields the end id alone. Rows with a null id are left out; rows that share
    an id follow each other in the order of their texts. Files of failed task
    attempts may remain in the folder, but no manifest names them.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")
    ).where("doc_id is not null")
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    parts = checkpointed(ordered.mapInArrow(_writer(folder, tokenizer, end_id), MANIFEST))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def open_part(folder: str, stem: str, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token ids, offsets and document ids of a part; memory-mapped where the store allows it."""
    store, root = _store(folder)

    def values(kind: str, dtype: str) -> np.ndarray:
        path = f"{root}/{stem}.{kind}"
        if isinstance(store, fs.LocalFileSystem):
            return np.memmap(path, dtype, mode="r") if os.path.getsize(path) else np.zeros(0, dtype)
        with store.open_input_file(path) as file:
            return np.frombuffer(file.read_buffer(), dtype)

    return values("tokens", f"<u{width}"), values("offsets", "<u8"), values("docs", "<i8")


def _reader(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                tokens, offsets, ids = open_part(folder, part["stem"], part["width"])
                for first in range(0, len(ids), 10_000):
                    bounds = offsets[first : first + 10_001].astype(np.int64)
                    sums = [zlib.crc32(tokens[a:b].astype("<u4")) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.array(ids[first : first + 10_000])), pa.array(bounds[:-1] + part["base"]), pa.array(np.diff(bounds)), pa.array(sums, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"],
                    )

    return read


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Per document: its first global position, number of ids and their crc32 (as 32-bit integers)."""
    spread = manifest.repartition(max(1, manifest.count()), "part")
    return spread.mapInArrow(_reader(folder), "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_index(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write token files to a new folder of the shared work area and list their documents."""
    folder = fresh_work_dir(docs.sparkSession, "tokens")
    return read_token_files(write_token_files(docs, folder, tokenizer), folder)
