"""Byte-level BPE: encode texts to token ids and decode ids to bytes.

Ranks come from a local file in tiktoken's format (one ``base64 rank`` pair a
line), which the Spark driver reads once and broadcasts: its size is that of a
vocabulary, whatever the corpus. Long texts are cut where the split pattern
can't match across the cut, so that pieces encode exactly as the whole would.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hybridrec.llm.words import row_slices
from hybridrec.sources.tables import table_path

#: How texts are split before merging: contractions, letters, numbers, symbols, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters after which a long text is cut at the next safe boundary.
PIECE_CHARS = 100_000
RANK_FILE = "byte_bpe_50k.tiktoken"

#: White space from this length on is encoded apart: the split pattern tries each of its ends, which takes memory.
LONG_GAP_CHARS = 10_000

# A run of letters always ends a match of the pattern, whatever follows it.
_LETTERS_END = regex.compile(r"\p{L}(?=\P{L})")
_LONG_GAP = regex.compile(rf"\s{{{LONG_GAP_CHARS},}}")
_ONE_PIECE = r"(?s:.+)"


@cache
def _encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=pattern, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def safe_pieces(text: str, chars: int = PIECE_CHARS) -> Iterator[tuple[str, bool]]:
    """Cut a text into pieces that encode to the same ids as the whole text.

    The flag tells pieces that are one match of the pattern as they stand: long
    white space, but for its last character if a word follows, which goes with
    that word.
    """
    begin = 0
    for gap in [*_LONG_GAP.finditer(text), None]:
        end = gap.start() if gap else len(text)
        while end - begin > chars and (found := _LETTERS_END.search(text, begin + chars - 1, end)):
            yield text[begin : found.end()], False
            begin = found.end()
        yield text[begin:end], False
        if gap:
            begin = gap.end() - (gap.end() < len(text))
            yield text[end:begin], True


def encode_text(encoding: tiktoken.Encoding, whole: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids of one text, without special tokens; ``whole`` has the same ranks and never splits."""
    parts = [(whole if single else encoding).encode_to_numpy(piece, disallowed_special=()) for piece, single in safe_pieces(text)]
    return (parts[0] if len(parts) == 1 else np.concatenate(parts)).astype("<u4", copy=False)


def encode_documents(documents: DataFrame, ranks: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode every whole text.

    Returns ``doc_id`` and ``token_ids``: the ids as little-endian unsigned
    32-bit integers, the layout of token shards. A null or empty text gives
    no ids; repeated rows are encoded each; other columns are left out.
    """
    shared = documents.sparkSession.sparkContext.broadcast(Path(ranks).read_bytes())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, whole = (_encoding(shared.value, split) for split in (pattern, _ONE_PIECE))
        for batch in batches:
            for rows in row_slices(batch):
                ids = [encode_text(encoding, whole, text or "").tobytes() for text in rows["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "token_ids"])

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, token_ids binary")


def decode_documents(encoded: DataFrame, ranks: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Turn ``token_ids`` back into the texts' raw bytes (``decoded``); keeps ``token_ids``.

    Bytes aren't checked: ids that end within a character decode to part of it.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(Path(ranks).read_bytes())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(shared.value, pattern)
        for batch in batches:
            texts = [encoding.decode_bytes(np.frombuffer(ids or b"", "<u4").tolist()) for ids in batch["token_ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    return encoded.select("doc_id", "token_ids").mapInArrow(decode, "doc_id long, token_ids binary, decoded binary")


def token_digests(spark: SparkSession, tables_dir: str, ranks: str | None = None) -> DataFrame:
    """Encode and decode all documents; per document the number of ids and SHA-256 digests of ids and decoded bytes.

    Two vocabularies, releases or machines encode alike exactly if the
    digests agree; ``decoded_sha256`` equals the text's own digest.
    """
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    return decode_documents(encode_documents(documents, ranks), ranks).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
