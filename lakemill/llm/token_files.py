"""Store token ids in Arrow stream files that a trainer can memory-map for zero-copy access.

Each row is one sequence: ``input_ids`` and ``mask`` are fixed-size lists, ``doc_ids`` lists the documents that end
in the sequence, and ``doc_ends`` holds their exclusive end positions. Documents are stored contiguously, and a
sequence may end in padding, where its mask is false. Fine-tuning files also have a ``loss_mask``.
The Parquet table ``manifest`` lists the files in order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.llm import shared_files
from lakemill.llm.ragged import (
    to_binary_array,
    get_byte_buffers,
    to_list_array,
    lengths_to_offsets,
)
from lakemill.llm.tasks import Batches, Columns, map_batches, portions, sanitize_text
from lakemill.llm.tokenizing import TokenizerConfig
from lakemill.operators.ordering import running_total
from lakemill.sources.filesystem import HadoopPath
from lakemill.sources.scratch import materialize, materialize_to_parquet

BATCH_TEXT_BYTES = 4 << 20
BATCHES_PER_FILE = 64
_MAX_OPEN_FILES = 64
_SPANS_TYPE = "array<struct<start:bigint,end:bigint>>"
_BatchTransform = Callable[[Batches], Iterator[pa.RecordBatch]]


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenization: TokenizerConfig,
    sequence_length: int = 1024,
    *,
    loss_spans: str | None = None,
    batch_text_bytes: int = BATCH_TEXT_BYTES,
    batches_per_file: int = BATCHES_PER_FILE,
) -> DataFrame:
    """Tokenize documents in ascending ``doc_id`` order, write them to a new folder, and return the manifest.

    Texts are range-partitioned by ``doc_id`` in a single shuffle, and each task writes its files one batch at a
    time. Token ids are stored as uint16 if the vocabulary fits. Only the last sequence of each file is padded. The
    output is complete once the manifest exists.

    ``loss_spans`` names a column of start and end code point offsets, such as those of formatted conversations.
    Tokens that overlap a span are set in the ``loss_mask``. A null list, span or bound marks no tokens.

    Every row is a document: a null or empty text yields only the end token, and a long text spans multiple
    sequences. Null ``doc_id`` values sort first, and ties are broken by text hash. Empty input produces no token files.
    """
    if sequence_length < 1:
        raise ValueError("A sequence needs room for at least one id")
    columns = {"doc_id": F.col("doc_id").cast("bigint"), "text": sanitize_text()}
    if loss_spans:
        columns["spans"] = _filter_valid_spans(F.col(loss_spans))
    rows = documents.select(*(expr.alias(name) for name, expr in columns.items()))

    # Range boundaries are sampled from the sort key, so it uses a hash instead of the full text. The source
    # partition id spreads duplicate rows across partitions.
    keyed_df = rows.withColumns(
        {"content": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sorted_df = keyed_df.orderBy("doc_id", "content", "origin").select(*columns)
    rebatch = partial(portions, column="text", size=batch_text_bytes)
    to_sequences = partial(
        _build_sequences, tokenization=tokenization, length=sequence_length
    )
    return _write_folder(sorted_df, folder, rebatch, to_sequences, batches_per_file)


def write_packed_files(
    sequences: DataFrame,
    folder: str,
    tokenization: TokenizerConfig,
    *,
    batches_per_file: int = BATCHES_PER_FILE,
) -> DataFrame:
    """Write the output of ``pack_documents`` to a new folder, without a shuffle, and return the manifest.

    Each piece is treated as a document, so ``doc_ends`` holds the boundaries that attention must not cross.
    """

    def to_sequences(parts: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in parts:
            ids = (
                get_byte_buffers(chunk["ids"])[0]
                .view("<u4")
                .astype(_get_id_dtype(tokenization))
            )
            length = len(ids) // len(chunk)
            mask = (np.arange(length) < chunk["n_tokens"].to_numpy()[:, None]).ravel()
            yield _as_batch(
                {"input_ids": ids, "mask": mask},
                length,
                chunk["doc_ids"],
                chunk["doc_ends"],
            )

    ends = F.transform(
        "pieces", lambda piece: (piece["offset"] + piece["length"]).cast("int")
    )
    rows = sequences.select(
        "ids",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        ends.alias("doc_ends"),
    )
    rebatch = partial(portions, column="ids", size=BATCH_TEXT_BYTES)
    return _write_folder(rows, folder, rebatch, to_sequences, batches_per_file)


def read_token_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of token files into a DataFrame with one row per document.

    The columns are ``doc_id``, ``start`` (the document's global token offset), ``n_tokens``, and ``ids`` (encoded
    as little-endian uint32).
    """
    folder = HadoopPath(spark, folder).qualified()

    def read_partition(batches: Batches) -> Iterator[Columns]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_file_documents(f"{folder}/{entry['file']}", entry["start"])

    files_df = spark.read.parquet(f"{folder}/manifest").select("file", "start")
    partitioned_df = files_df.repartitionByRange(max(files_df.count(), 1), "start")
    return map_batches(
        partitioned_df,
        read_partition,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


class TokenSequences:
    """Random-access training dataset over a folder of token files. Does not require a Spark session."""

    def __init__(self, folder: str):
        manifest = shared_files.read_parquet(f"{folder}/manifest").sort_by("place")
        self._paths = [f"{folder}/{name}" for name in manifest["file"].to_pylist()]
        self._firsts = lengths_to_offsets(manifest["sequences"].to_numpy())

    def __len__(self) -> int:
        return int(self._firsts[-1])

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and mask as zero-copy views of the memory-mapped file."""
        table, row = self._find(index)
        return (
            table["input_ids"][row].values.to_numpy(zero_copy_only=True),
            table["mask"][row].values,
        )

    def loss_mask(self, index: int) -> pa.BooleanArray:
        """Return a sequence's loss mask. For files written without spans, it includes all non-padding tokens."""
        table, row = self._find(index)
        return table["loss_mask" if "loss_mask" in table.column_names else "mask"][
            row
        ].values

    def document_ends(self, index: int) -> np.ndarray:
        """Return the exclusive end positions of documents in a sequence, for masking cross-document attention."""
        table, row = self._find(index)
        return table["doc_ends"][row].values.to_numpy(zero_copy_only=True)

    def _find(self, index: int) -> tuple[pa.Table, int]:
        if not 0 <= index < len(self):
            raise IndexError(index)
        file_index = np.searchsorted(self._firsts, index, side="right") - 1
        return (
            _read_arrow_table(self._paths[file_index]),
            index - self._firsts[file_index],
        )


@lru_cache(_MAX_OPEN_FILES)
def _read_arrow_table(path: str) -> pa.Table:
    return pa.ipc.open_stream(shared_files.read_buffer(path)).read_all()


def _filter_valid_spans(spans: Column) -> Column:
    return F.filter(
        F.coalesce(spans.cast(_SPANS_TYPE), F.array()),
        lambda span: span["start"] < span["end"],
    )


def _get_id_dtype(tokenization: TokenizerConfig) -> type:
    return np.uint16 if tokenization.highest_id() < 1 << 16 else np.uint32


def _build_sequences(
    parts: Batches, tokenization: TokenizerConfig, length: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents into fixed-length sequences, carrying leftover tokens over to the next chunk."""
    pending = []
    doc_ids = pa.array([], pa.int64())
    ends = np.zeros(0, np.int64)
    for chunk in parts:
        new_tokens, offsets = _tokenize(chunk, tokenization)
        tokens = pa.concat_batches([*pending, new_tokens])
        doc_ids = pa.concat_arrays([doc_ids, chunk["doc_id"]])
        ends = np.append(ends, len(tokens) - len(new_tokens) + offsets[1:])
        cutoff = len(tokens) - len(tokens) % length
        n_complete_docs = np.searchsorted(ends, cutoff, side="right")
        if cutoff:
            yield _split_into_sequences(
                tokens[:cutoff],
                doc_ids[:n_complete_docs],
                ends[:n_complete_docs],
                length,
            )
        pending = [tokens[cutoff:]]
        doc_ids = doc_ids[n_complete_docs:]
        ends = ends[n_complete_docs:] - cutoff
    for remainder in filter(len, pending):
        yield _split_into_sequences(remainder, doc_ids, ends, length)


def _tokenize(
    chunk: pa.RecordBatch, tokenization: TokenizerConfig
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Tokenize a chunk of documents, returning a batch with one row per token and the document offsets."""
    masks = {}
    if "spans" in chunk.column_names:
        ids, offsets, masks["loss_mask"] = tokenization.encode_marked(
            chunk["text"], chunk["spans"]
        )
    else:
        ids, offsets = tokenization.encode(chunk["text"])
    return (
        pa.record_batch(
            {"input_ids": ids.astype(_get_id_dtype(tokenization)), **masks}
        ),
        offsets,
    )


def _split_into_sequences(
    tokens: pa.RecordBatch, doc_ids: pa.Array, ends: np.ndarray, length: int
) -> pa.RecordBatch:
    columns = {
        name: tokens[name].to_numpy(zero_copy_only=False)
        for name in tokens.column_names
    }
    columns["mask"] = np.ones(len(tokens), bool)
    padded = {
        name: np.pad(values, (0, -len(tokens) % length))
        for name, values in columns.items()
    }
    list_offsets = np.searchsorted(
        ends, np.arange(0, len(tokens) + length, length), side="right"
    )
    doc_ends = ((ends - 1) % length + 1).astype(np.int32)
    return _as_batch(
        padded,
        length,
        to_list_array(doc_ids, list_offsets),
        to_list_array(doc_ends, list_offsets),
    )


def _as_batch(
    columns: dict[str, np.ndarray], length: int, doc_ids: pa.Array, doc_ends: pa.Array
) -> pa.RecordBatch:
    list_columns = {
        name: pa.FixedSizeListArray.from_arrays(values, length)
        for name, values in columns.items()
    }
    return pa.record_batch({**list_columns, "doc_ids": doc_ids, "doc_ends": doc_ends})


def _write_folder(
    rows: DataFrame,
    folder: str,
    rebatch: _BatchTransform,
    to_sequences: _BatchTransform,
    batches_per_file: int,
) -> DataFrame:
    """Write token files and their manifest. Each task chunks its rows with ``rebatch``, then applies ``to_sequences``."""
    folder = HadoopPath(rows.sparkSession, folder).qualified()
    if HadoopPath(rows.sparkSession, f"{folder}/manifest").exists():
        raise FileExistsError(f"{folder} already holds token files")

    def write_partition(batches: Batches) -> Iterator[Columns]:
        chunks = rebatch(batches)
        for first_chunk in chunks:
            sequences = to_sequences(
                chain([first_chunk], islice(chunks, batches_per_file - 1))
            )
            yield [[value] for value in _write_file(folder, sequences)]

    files_df = map_batches(
        rows, write_partition, "file string, sequences bigint, tokens bigint"
    )
    files_df = materialize(
        files_df.withColumn("place", F.monotonically_increasing_id()), "token-files"
    )
    totals_df = running_total(
        files_df.withColumn("folder", F.lit(folder)),
        ["folder"],
        ["place"],
        "tokens",
        "end",
    )
    manifest = totals_df.select(
        *files_df.columns, (F.col("end") - F.col("tokens")).alias("start")
    )
    return materialize_to_parquet(manifest, f"{folder}/manifest")


def _write_file(folder: str, batches: Iterator[pa.RecordBatch]) -> tuple[str, int, int]:
    name = shared_files.make_attempt_file_name("tokens")
    first_batch = next(batches)
    n_sequences = n_tokens = 0
    with shared_files.create(f"{folder}/{name}") as file, pa.ipc.new_stream(
        file, first_batch.schema
    ) as stream:
        for batch in chain([first_batch], batches):
            stream.write_batch(batch)
            n_sequences += len(batch)
            n_tokens += batch["mask"].values.true_count
    return name, n_sequences, n_tokens


def _read_file_documents(path: str, start: int) -> Iterable[Columns]:
    pending_ids = np.zeros(0, "<u4")
    for batch in pa.ipc.open_stream(shared_files.read_buffer(path)):
        row_indices = pc.list_parent_indices(batch["doc_ends"]).to_numpy()
        mask = batch["mask"].flatten().to_numpy(zero_copy_only=False)
        row_starts = lengths_to_offsets(
            np.count_nonzero(mask.reshape(len(batch), -1), axis=1)
        )
        ends = (
            len(pending_ids)
            + row_starts[row_indices]
            + batch["doc_ends"].flatten().to_numpy()
        )
        ids = np.append(pending_ids, batch["input_ids"].flatten().to_numpy()[mask])
        offsets = np.append(0, ends)
        yield batch["doc_ids"].flatten(), start + offsets[:-1], np.diff(
            offsets
        ), to_binary_array(ids, offsets)
        start = start + offsets[-1]
        pending_ids = ids[offsets[-1] :]
