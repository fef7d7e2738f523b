"""Token-id files: encoded documents in ascending id order, packed word-aligned.

A token table is a folder of Parquet files.  Its rows are runs of documents:
their ids, their lengths in tokens, and the tokens of all of them as packed words
with block offsets (:mod:`stationflow.llm.packed_ids`).  ``part`` and ``run``
order the rows; read in that order, the table is one stream of tokens.

A null text holds no tokens but the end id.  Documents without an id come first;
documents with equal ids keep next to each other.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationflow.llm.batches import slices
from stationflow.llm.packed_ids import pack, unpack
from stationflow.llm.pieces import vocabulary

_FILE = "part int, run long, has_id binary, doc_ids binary, lengths binary, n_ids long, words binary, blocks binary"


def write_token_table(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode ``text`` of all documents, append ``end_id`` to each, and write them by ``doc_id``."""
    spark = docs.sparkSession

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocab, part, run = vocabulary(tokenizer), TaskContext.get().partitionId(), 0
        for rows in batches:
            texts = [t or "" for t in rows["text"]]
            for piece in slices(texts):
                ids, sizes = vocab.encode(texts[piece])
                own = np.insert(ids, np.cumsum(sizes), end_id)
                words, blocks = pack(own)
                keys = rows["doc_id"].iloc[piece]
                yield pd.DataFrame([(
                    part, run, keys.notna().to_numpy().tobytes(), keys.fillna(0).astype("int64").to_numpy().tobytes(),
                    (sizes + 1).tobytes(), len(own), words.tobytes(), blocks.astype(np.int32).tobytes(),
                )], columns=[c.split()[0] for c in _FILE.split(", ")])
                run += 1

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange(parts, F.col("doc_id").asc_nulls_first()).sortWithinPartitions(F.col("doc_id").asc_nulls_first())
     .mapInPandas(encode, _FILE).write.option("compression", "zstd").parquet(path))


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """Per document: its id, where its tokens start in the stream, their number and their checksum.

    ``ids_crc32`` covers the ids as little-endian unsigned 32-bit integers.
    """

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for row in rows.itertuples():
                lengths = np.frombuffer(row.lengths, np.int64)
                ids = unpack(np.frombuffer(row.words, np.uint64), np.frombuffer(row.blocks, np.int32), row.n_ids).astype("<u4").tobytes()
                ends = np.cumsum(lengths)
                keys = pd.Series(np.frombuffer(row.doc_ids, np.int64)).astype("Int64")
                yield pd.DataFrame({
                    "part": row.part, "doc_id": keys.where(np.frombuffer(row.has_id, bool)), "before": row.before + ends - lengths,
                    "n_tokens": lengths, "ids_crc32": [zlib.crc32(ids[4 * (e - n) : 4 * e]) for e, n in zip(ends, lengths)],
                })

    table = spark.read.schema(_FILE).parquet(path)
    # running sums inside each part, then over the parts, of which there are as many as shuffle partitions
    inside = Window.partitionBy("part").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = table.select("part", "run", "n_ids").withColumn("before", F.coalesce(F.sum("n_ids").over(inside), F.lit(0)))
    parts = table.groupBy("part").agg(F.sum("n_ids").alias("n_part"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n_part").over(earlier), F.lit(0)).alias("offset"))
    offsets = starts.join(F.broadcast(parts), "part").select("part", "run", (F.col("before") + F.col("offset")).alias("before"))
    return table.join(offsets, ["part", "run"]).mapInPandas(
        decode, "part int, doc_id long, before long, n_tokens long, ids_crc32 long"
    ).select("doc_id", F.col("before").alias("start"), "n_tokens", "ids_crc32")
