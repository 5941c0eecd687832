"""Token ids as Arrow files of equal-length sequences.

Every part of the output is one Arrow IPC file whose batches hold two columns:
``ids`` (fixed-size lists of ``sequence_length`` token ids) and ``mask`` (the
same shape, true for real tokens).  All sequences have the same length, so any
of them is found by arithmetic and read from a memory map without copying.  A
second small file per part lists the documents, and ``manifest.parquet`` the
parts in order.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdrscope.llm.tables import read
from cdrscope.llm.text import slices
from cdrscope.llm.tokenizing import encode_texts, vocabulary
from cdrscope.session import checkpoint_root

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 512
DOCUMENT_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])
MANIFEST = "part long, tokens_file string, documents_file string, n_documents long, n_tokens long"


def _sequence_schema(length: int, id_type: pa.DataType) -> pa.Schema:
    return pa.schema([("ids", pa.list_(id_type, length)), ("mask", pa.list_(pa.bool_(), length))])


def _sequences(ids: np.ndarray, schema: pa.Schema) -> pa.RecordBatch:
    length = schema.field("ids").type.list_size
    padded = np.zeros(-(-len(ids) // length) * length, schema.field("ids").type.value_type.to_pandas_dtype())
    padded[:len(ids)] = ids
    mask = np.arange(len(padded)) < len(ids)
    return pa.record_batch([pa.FixedSizeListArray.from_arrays(pa.array(padded), length),
                            pa.FixedSizeListArray.from_arrays(pa.array(mask), length)], schema=schema)


def write_token_files(docs: DataFrame, folder: str, model: bytes, end_id: int = 0,
                      sequence_length: int = SEQUENCE_LENGTH) -> None:
    """Encode ``docs`` (doc_id, text) and write them in ascending doc_id order to ``folder``.

    ``folder`` is a path or URI that all executors share.  Documents are range
    partitioned by id, so every task writes one part, batch by batch, and only
    the last sequence of a part is padded.  A retried task writes new files;
    the manifest names those of the attempt that succeeded.  A null text is an
    empty one, null ids come first, and rows that share an id are all kept.
    Other columns are ignored; an empty table gives an empty manifest.
    """
    per_batch = sequence_length * SEQUENCES_PER_BATCH
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def write_part(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs
        from tokenizers import Tokenizer
        content = shared.value
        small = Tokenizer.from_str(content.decode()).get_vocab_size() <= 1 << 16 and end_id < 1 << 16
        schema = _sequence_schema(sequence_length, pa.uint16() if small else pa.uint32())
        part = TaskContext.get().partitionId()
        system, base = fs.FileSystem.from_uri(folder)
        name = f"part-{part:05d}-{uuid.uuid4().hex}"
        tokens, documents, pending, n_documents, written = None, None, [], 0, 0
        for batch in batches:
            for rows in slices(batch, "text"):
                if tokens is None:
                    system.create_dir(base, recursive=True)
                    sinks = [system.open_output_stream(f"{base}/{name}.{kind}.arrow")
                             for kind in ("tokens", "documents")]
                    tokens = pa.ipc.new_file(sinks[0], schema)
                    documents = pa.ipc.new_file(sinks[1], DOCUMENT_SCHEMA)
                ids, offsets = encode_texts(content, rows.column("text"), end_id)
                documents.write_batch(pa.record_batch(
                    [rows.column("doc_id").cast(pa.int64()), pa.array(written + offsets[:-1]),
                     pa.array(np.diff(offsets))], schema=DOCUMENT_SCHEMA))
                n_documents += rows.num_rows
                written += len(ids)
                ids = np.concatenate([*pending, ids])
                whole = len(ids) // per_batch * per_batch
                for at in range(0, whole, per_batch):
                    tokens.write_batch(_sequences(ids[at:at + per_batch], schema))
                pending = [ids[whole:]]
        if tokens is not None:
            if len(pending[0]):
                tokens.write_batch(_sequences(pending[0], schema))
            for file in (tokens, documents, *sinks):
                file.close()
            yield pa.RecordBatch.from_pylist([{
                "part": part, "tokens_file": f"{name}.tokens.arrow",
                "documents_file": f"{name}.documents.arrow",
                "n_documents": n_documents, "n_tokens": written}])

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id", F.xxhash64("text"))
               .sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(write_part, MANIFEST).write.parquet(f"{folder}/manifest.parquet")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of ``folder``, read from its token files.

    Returns doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32 (crc32 of its ids as little-endian unsigned 32-bit integers).
    """
    def read_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs
        system, base = fs.FileSystem.from_uri(folder)
        for part in (row for batch in batches for row in batch.to_pylist()):
            with system.open_input_file(f"{base}/{part['documents_file']}") as file:
                documents = pa.ipc.open_file(file).read_all()
            ends = np.cumsum(documents.column("n_tokens").to_numpy())
            sums, done, at = np.zeros(len(ends), np.int64), 0, 0
            with system.open_input_file(f"{base}/{part['tokens_file']}") as file:
                sequences = pa.ipc.open_file(file)
                for number in range(sequences.num_record_batches):
                    batch = sequences.get_batch(number)
                    ids = batch.column("ids").flatten().to_numpy()
                    ids = ids[batch.column("mask").flatten().to_numpy(zero_copy_only=False)]
                    ids, start = ids.astype("<u4"), done
                    while done < start + len(ids):
                        end = min(int(ends[at]), start + len(ids))
                        sums[at] = zlib.crc32(ids[done - start:end - start], int(sums[at]))
                        done = end
                        at += int(done == ends[at])
            yield pa.record_batch({
                "doc_id": documents.column("doc_id").combine_chunks(),
                "start": pa.array(documents.column("start").to_numpy() + part["before"]),
                "n_tokens": documents.column("n_tokens").combine_chunks(), "ids_crc32": pa.array(sums)})

    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest.parquet")
    # One row per file, so a single task can sum the parts before each.
    before = F.coalesce(F.sum("n_tokens").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (manifest.withColumn("before", before).repartition(max(1, manifest.count()))
            .mapInArrow(read_parts, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the byte-level token ids of all documents to Arrow files and read them back."""
    folder = f"{checkpoint_root(spark, tables_dir).rstrip('/')}/token-files-{uuid.uuid4().hex}"
    write_token_files(read(spark, tables_dir, "documents"), folder, vocabulary("byte_bpe_50k.json"))
    return read_token_files(spark, folder)
