"""Token files: ids equal the tokenizer's own, offsets chain over all parts."""

import os
import zlib

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loanlens.llm.text import text_bytes
from loanlens.llm.token_files import WordEncoder, open_part, read_token_files, write_token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ENCODER = WordEncoder(PATH)
TEXTS = ["Plain words, twice. plain WORDS!", "", None, "It's 2024-05-06; don't...", "Straße ÉCOLE İstanbul ΑΣ Σ x", "<|endoftext|> a <|startoftext|>b",
         "tab\tand\x1cseparator\x85next line", "é ≠ ≠", "KK ſt", "word " * 5000, "日本語 テキスト", "\x00null"]


def reference(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_files_round_trip(spark, scratch_dir):
    rows = [(i * 7 % 12, t) for i, t in enumerate(TEXTS)] + [(3, "again"), (None, "left out")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    manifest = write_token_files(docs, scratch_dir, PATH).cache()
    got = {(r.start): r for r in read_token_files(manifest, scratch_dir).collect()}
    tokenizer, at = Tokenizer.from_file(PATH), 0
    for doc_id, text in sorted(((i, t or "") for i, t in rows if i is not None)):
        ids = reference(tokenizer, text)
        row = got[at]
        assert (row.doc_id, row.n_tokens, row.ids_crc32) == (doc_id, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    assert len(got) == len(rows) - 1
    first = manifest.orderBy("part").first()
    assert open_part(scratch_dir, first.stem, first.width)[1][0] == 0
    assert read_token_files(write_token_files(docs.limit(0), scratch_dir, PATH), scratch_dir).count() == 0


PIECES = ["a", "A", "S", "s", "t", "'", ".", ",", "!", " ", "\n", "\t", "ń", "\u0301", "ß", "1", "_", "İ", "Σ", "ǆ", "日", "\x1c", "\u00a0", "\u2003", "<|endoftext|>", "’", "²", "ª"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=12).map("".join))
def test_words_encode_like_whole_texts(text):
    ids, counts = ENCODER.encode(*text_bytes(pa.array(["", text, None, text, ""])))
    expected = ENCODER.tokenizer.encode(text, add_special_tokens=False).ids
    assert ids.tolist() == 2 * expected and counts.tolist() == [0, len(expected), 0, len(expected), 0]
