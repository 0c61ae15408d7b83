"""Tokenized corpora as binary segments with Elias-Fano document boundaries.

A token table is a folder of Parquet files whose rows are segments of a few
million ids. Spark's writer commits them, so lost or repeated tasks leave no
trace, and every store that Spark can reach will do. A segment has

* ``ids``: the ids of its documents back to back, little-endian, two bytes each
  (four for vocabularies over 65,536);
* ``bounds``: the ends of its documents in ``ids``, Elias-Fano coded;
* ``doc_ids``: their ascending doc_ids, Elias-Fano coded (the first
  ``without_id`` documents have none);
* ``part`` and ``segment``, by which segments are in doc_id order, and ``start``, the number
  of ids in the part's earlier segments.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchcredit.llm.elias_fano import EliasFano, encode
from searchcredit.llm.tokenizing import Encoder

#: A segment is closed at so many bytes of ids; a longer document is a segment of its own.
SEGMENT_BYTES = 4_000_000
SEGMENTS = """part int, segment int, start long, width int, n_ids long, without_id int,
    ids binary, bounds binary, doc_ids binary"""
#: Readers hold about so many bytes of segments at once.
ROW_GROUP_BYTES = 16_000_000


def write_token_table(docs: DataFrame, path: str, *, tokenizer: str, end_id: int) -> None:
    """Encode the whole text of every document, append ``end_id`` to each, and write a token table.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file, read here and sent to the
    tasks. A null text has the end id alone. Documents without a doc_id come first;
    equal doc_ids stand side by side. Other columns are not written.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task has its own encoder, so that worker processes keep no words for later stages.
        enc, part = Encoder(definition.value), TaskContext.get().partitionId()
        end = enc.pack([end_id])
        texts, doc_ids, size, segment, start = [], [], 0, 0, 0

        def closed() -> pa.RecordBatch:
            known = np.array([d for d in doc_ids if d is not None], np.int64)
            ends = np.cumsum([len(t) // enc.width for t in texts])
            row = [part, segment, start, enc.width, int(ends[-1]), len(doc_ids) - len(known), b"".join(texts), encode(ends), encode(known)]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
            names = ["part", "segment", "start", "width", "n_ids", "without_id", "ids", "bounds", "doc_ids"]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], names=names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                data = enc.encode(text.as_py() or "") + end
                if texts and size + len(data) > SEGMENT_BYTES:
                    yield closed()
                    start += size // enc.width
                    texts, doc_ids, size, segment = [], [], 0, segment + 1
                texts.append(data)
                doc_ids.append(doc_id)
                size += len(data)
        if texts:
            yield closed()

    # Equal (or missing) ids are spread by their texts' hashes.
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    placed = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    placed.mapInArrow(run, SEGMENTS).write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a token table: doc_id, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids_crc32`` (of its ids as 32-bit little-endian integers)."""
    table = spark.read.schema(SEGMENTS).parquet(path)
    # One small row per part (a task of the writing job), in order.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = table.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    offsets = parts.select("part", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: batch.column(n)[i] for n in batch.schema.names}
                ends = EliasFano(row["bounds"].as_buffer()).all()
                starts = np.append(0, ends[:-1])
                ids = np.frombuffer(row["ids"].as_buffer(), f"<u{row['width'].as_py()}").astype("<u4")
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                known = pa.array(EliasFano(row["doc_ids"].as_buffer()).all(), pa.int64())
                doc_ids = pa.concat_arrays([pa.nulls(row["without_id"].as_py(), pa.int64()), known])
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, pa.array(starts + row["offset"].as_py()), pa.array(ends - starts), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    placed = table.join(F.broadcast(offsets), "part").select((F.col("before") + F.col("start")).alias("offset"), "width", "without_id", "ids", "bounds", "doc_ids")
    return placed.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
