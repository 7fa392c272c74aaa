"""SentencePiece encoding and decoding, using a max-plus parallel scan to encode large documents.

A large document is split into chunks at fixed offsets, regardless of token boundaries, and the
chunks are distributed across tasks. Each yields a transfer matrix (see `piece_model`). Max-plus
products of the matrices determine the state at every chunk boundary, after which each chunk is
backtraced independently. Smaller documents are a single chunk with one state at each end and are
encoded without a shuffle.
"""

import os
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenscope.errors import InputError
from kitchenscope.functions.columns import named
from kitchenscope.llm.batches import make_batched_udf, to_valid_utf8
from kitchenscope.llm.piece_model import PieceModel
from kitchenscope.llm.tables import pack_rows, write_checkpoint, unpack_rows
from kitchenscope.llm.text import text_or_empty
from kitchenscope.sources.files import read_bytes

MODEL_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_MODEL = "piece_bpe_32k.model"

LARGE_DOC_BYTES = 32_768
CHUNK_CHARS = 8_192


def encode(
    docs: DataFrame,
    model_path: str | None = None,
    giant_bytes: int = LARGE_DOC_BYTES,
    chunk_chars: int = CHUNK_CHARS,
    text_column: str = "text",
    decoded_column: str | None = None,
) -> DataFrame:
    """Add a `token_ids` column encoding each row's full text, without BOS or EOS tokens.

    Texts over `giant_bytes` are encoded in chunks; neither size setting affects the ids. The model
    can be on any file system Spark can read and defaults to the one in `TOKENIZER_DIR`.
    `decoded_column` adds the output of `decode` without a second Python process per task.

    Null and empty texts produce no tokens. Rows need no id and may be duplicated; identical large
    texts are encoded once. Other columns pass through, and empty input returns no rows.
    """
    model_bc = _broadcast_model(docs.sparkSession, model_path)
    model = PieceModel.cached(model_bc.value)
    if chunk_chars < 2 * model.longest_piece or giant_bytes < 0:
        raise InputError(f"a chunk needs at least {2 * model.longest_piece} characters")
    is_large = F.octet_length(text_or_empty(text_column)) > giant_bytes
    text = to_valid_utf8(text_column)

    encode_text = partial(_encode_single_chunk, decodes=decoded_column is not None)
    encoded = _make_tokenizer_udf(
        model_bc, encode_text, "struct<ids: array<int>, decoded: string>"
    )(text)
    rows = pack_rows(docs.filter(~is_large), whole=encoded).select("row", "whole.*")
    large_docs = write_checkpoint(
        pack_rows(docs.filter(is_large), document=F.unhex(F.sha2(text, 256)))
    )
    if large_docs.count:
        texts = large_docs.rows.select(
            "document", F.col("row")[text_column].alias("text")
        )
        tokenized = _tokenize_large_docs(texts, model_bc, chunk_chars, model.unknown_id)
        tokenized = decode(tokenized, model_path, "ids").join(
            large_docs.rows, "document"
        )
        rows = rows.unionByName(tokenized.drop("document"))
    results = {"token_ids": F.col("ids")}
    return unpack_rows(
        rows, results | ({decoded_column: F.col("decoded")} if decoded_column else {})
    )


def decode(
    tokens: DataFrame,
    model_path: str | None = None,
    ids_column: str = "token_ids",
    text_column: str = "decoded",
) -> DataFrame:
    """Decode each row's token ids into `text_column` in a single projection.

    A null array yields null text. Null or out-of-vocabulary ids decode as the unknown piece.
    As in SentencePiece itself, a literal U+2581 in the original text decodes as a space.
    """
    decode_udf = _make_tokenizer_udf(
        _broadcast_model(tokens.sparkSession, model_path), _decode_ids, "string"
    )
    return tokens.withColumn(text_column, decode_udf(named(ids_column)))


def best_states(matrices: Sequence[Sequence[Sequence[float]]]) -> list[int]:
    """Return the best path's state at each chunk boundary, including both ends.

    An up-sweep multiplies the matrices pairwise in a balanced tree and stores the best intermediate
    states as backpointers. A down-sweep then recovers the path. Ties go to the lowest state.
    """
    level = [np.array(matrix) for matrix in matrices]
    backpointers = []
    while len(level) > 1:
        products, level_pointers = [], []
        for left, right in zip(level[::2], level[1::2]):
            path_scores = left[:, :, None] + right[None, :, :]
            products.append(path_scores.max(axis=1))
            level_pointers.append(path_scores.argmax(axis=1).astype(np.int16))
        level = products + level[2 * len(products) :]
        backpointers.append(level_pointers)
    states = [0, 0]
    for level_pointers in reversed(backpointers):
        expanded_states = []
        for i, pointers in enumerate(level_pointers):
            expanded_states += [states[i], int(pointers[states[i], states[i + 1]])]
        states = expanded_states + states[len(level_pointers) :]
    return states


def _tokenize_large_docs(
    docs: DataFrame, model_bc: Broadcast, chunk_chars: int, unknown_id: int
) -> DataFrame:
    """Return the token `ids` for each distinct `document`."""
    chunk_schema = "array<struct<text: string, start: int, end: int>>"
    split_udf = _make_tokenizer_udf(
        model_bc, partial(_split_into_chunks, chunk_chars=chunk_chars), chunk_schema
    )
    exploded = F.posexplode(split_udf(to_valid_utf8("text"))).alias("number", "chunk")
    raw_chunks = docs.select("document", exploded)
    chunk_cols = [F.col(f"chunk.{field}") for field in ("text", "start", "end")]
    matrix = _make_tokenizer_udf(model_bc, PieceModel.transfer, "array<array<double>>")(
        *chunk_cols
    )
    chunks = write_checkpoint(
        raw_chunks.dropDuplicates(["document", "number"]).withColumn("matrix", matrix)
    ).rows

    def collect_ordered(column: str) -> Column:
        return F.sort_array(F.collect_list(F.struct("number", column)))[column]

    matrices = chunks.groupBy("document").agg(
        collect_ordered("matrix").alias("matrices")
    )
    path = make_batched_udf(lambda: best_states, "array<int>")(F.col("matrices"))
    endpoints = [F.slice("path", start, F.size("path") - 1) for start in (1, 2)]
    transitions = F.posexplode(
        F.arrays_zip(endpoints[0].alias("entry"), endpoints[1].alias("leaving"))
    )
    states = matrices.select("document", path.alias("path"))
    states = write_checkpoint(
        states.select("document", transitions.alias("number", "states"))
    )

    backtrace_udf = _make_tokenizer_udf(model_bc, PieceModel.backtrace, "array<int>")
    chunk_tokens = chunks.join(states.lookup, ["document", "number"])
    state_cols = F.col("states.entry"), F.col("states.leaving")
    chunk_tokens = chunk_tokens.withColumn(
        "ids", backtrace_udf(*chunk_cols, *state_cols)
    )
    doc_tokens = chunk_tokens.groupBy("document").agg(
        F.flatten(collect_ordered("ids")).alias("ids")
    )

    # Without byte fallback, consecutive unknown characters form one piece, even across chunks.
    def should_keep(token: Column, index: Column) -> Column:
        return (token != unknown_id) | ~F.get("ids", index - 1).eqNullSafe(unknown_id)

    collapsed_ids = F.when(
        F.array_contains("ids", unknown_id), F.filter("ids", should_keep)
    )
    return write_checkpoint(
        doc_tokens.withColumn("ids", collapsed_ids.otherwise(F.col("ids")))
    ).rows


def _split_into_chunks(
    model: PieceModel, text: str, chunk_chars: int
) -> list[tuple[str, int, int]]:
    """Split text into chunks with enough overlap to cover any piece that spans a boundary."""
    normalized = model.normalize(text)
    overlap = model.longest_piece
    boundaries = [
        0,
        *range(chunk_chars, len(normalized) - 2 * overlap, chunk_chars),
        len(normalized),
    ]
    chunks = []
    for start, end in zip(boundaries, boundaries[1:]):
        offset = max(start - overlap, 0)
        chunks.append(
            (normalized[offset : end + overlap], start - offset, end - offset)
        )
    return chunks


def _encode_single_chunk(
    model: PieceModel, text: str, decodes: bool
) -> tuple[np.ndarray, str | None]:
    ids = np.frombuffer(model.encode(text), np.int32)
    return ids, _decode_ids(model, ids) if decodes else None


def _decode_ids(model: PieceModel, ids: np.ndarray | None) -> str | None:
    if ids is None:
        return None
    valid_ids = np.where((ids >= 0) & (ids < len(model)), ids, model.unknown_id)
    return model.decode(valid_ids.astype(np.int32).tolist())


def _make_tokenizer_udf(
    model_bc: Broadcast, func: Callable, return_type: str
) -> Callable[..., Column]:
    return make_batched_udf(
        lambda: partial(func, PieceModel.cached(model_bc.value)), return_type
    )


def _broadcast_model(spark: SparkSession, path: str | None) -> Broadcast:
    """Broadcast the model file's bytes so that executors do not need a local copy."""
    if path is None:
        if MODEL_DIR_ENV_VAR not in os.environ:
            raise InputError(f"name a SentencePiece model, or set {MODEL_DIR_ENV_VAR}")
        path = (
            f"file://{os.path.abspath(os.environ[MODEL_DIR_ENV_VAR])}/{DEFAULT_MODEL}"
        )
    return spark.sparkContext.broadcast(read_bytes(spark, path))
