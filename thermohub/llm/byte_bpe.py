"""Byte-level BPE encoding and decoding with a local rank file.

Long texts are cut first where the split pattern always ends a match, so the pieces give the same
ids as the whole text. Decoding joins the raw bytes of the ids, without any text repair.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermohub.llm.storage import release_memory, table

#: The split pattern of the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PIECE_CHARS = 20_000
#: Tokens and text bytes handed back to Spark at once.
BATCH_TOKENS = 2_000_000
#: No match goes on past visible text into white space.
SAFE_CUT = re.compile(r"(?<=\S)(?=[ \n])")


def rank_file(folder: str | None = None) -> str:
    """The rank file in the tokenizer folder, which defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encoder(ranks: dict[bytes, int]):
    import tiktoken

    return tiktoken.Encoding("local", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def pieces(text: str, piece_chars: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a text into pieces of about ``piece_chars``, only at safe boundaries."""
    start = 0
    while len(text) - start > piece_chars:
        cut = SAFE_CUT.search(text, start + piece_chars)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(encoding, text: str | None) -> np.ndarray:
    parts = [encoding.encode_to_numpy(piece) for piece in pieces(text or "")]
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def _lists(column: pa.ChunkedArray | pa.Array) -> Iterator[np.ndarray]:
    for i in range(len(column)):
        values = column[i].values
        yield np.empty(0, np.int32) if values is None else values.to_numpy(zero_copy_only=False)


def encode(docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text as an array of ints, without special tokens.

    A null text gives an empty array. All other columns are kept; a column that already has the
    name of the ids is replaced.
    """
    kept = docs.drop(ids)
    at = kept.columns.index(text)
    schema = T.StructType([*kept.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType()))])
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoder(ranks.value)
        for batch in batches:
            start, rows, size = 0, [], 0
            for i, value in enumerate(batch.column(at)):
                rows.append(encode_text(encoding, value.as_py()))
                size += len(rows[-1])
                if size >= BATCH_TOKENS or i == batch.num_rows - 1:
                    offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
                    found = pa.ListArray.from_arrays(offsets, np.concatenate(rows).astype(np.int32))
                    part = batch.slice(start, len(rows))
                    yield pa.RecordBatch.from_arrays([*part.columns, found], names=[*batch.schema.names, ids])
                    start, rows, size = i + 1, [], 0
            release_memory()

    return kept.mapInArrow(encode_batches, schema)


def decode(docs: DataFrame, ranks_path: str, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Add the raw bytes that the token ids stand for. Null or no ids give no bytes.

    All other columns are kept; a column that already has the name of the result is replaced.
    An id that the rank file lacks is an error.
    """
    kept = docs.drop(out)
    at = kept.columns.index(ids)
    schema = T.StructType([*kept.schema.fields, T.StructField(out, T.BinaryType())])
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoder(ranks.value)
        for batch in batches:
            texts = pa.array([encoding.decode_bytes(row.tolist()) for row in _lists(batch.column(at))], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, out])
            release_memory()

    return kept.mapInArrow(decode_batches, schema)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded text of every document."""
    path = rank_file(tokenizer_dir)
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return digests(decode(encode(docs, path).drop("text"), path))


def digests(tokens: DataFrame) -> DataFrame:
    """Digest columns of encoded and decoded rows: the ids as decimals joined by commas, and the bytes."""
    return tokens.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
