"""Token counts of documents in flat token files without an index.

Files are read in blocks of equal length wherever documents end.  Each block finds its separators at
once; a running sum over the blocks of a file then joins the pieces of documents that cross edges.
"""

from __future__ import annotations

from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def count_document_tokens(
    spark: SparkSession, folder: str, separator: int, token_type: str = "uint16", block_tokens: int = 4 << 20, pattern: str = "*.bin"
) -> DataFrame:
    """(path, number, first, n_tokens) of every document in the token files of `folder`.

    A file is a run of little-endian ids in which `separator` ends each document and counts for none;
    ids after the last separator are a document too.  number counts a file's documents from 0, first
    is the place of the document's first id in the file and n_tokens its length, which may be 0.
    Empty files and folders give no rows.  Only file names and sizes are read before the blocks.
    """
    width = np.dtype(token_type).itemsize
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).schema(
        "path string, modificationTime timestamp, length long, content binary").load(folder).select("path", "length")
    blocks = files.where(F.col("length") >= width).select(
        "path", F.explode(F.expr(f"sequence(0L, (length div {width} - 1) div {block_tokens})")).alias("block")
    ).repartition(F.col("path"), F.col("block"))

    def find(batches):
        for batch in batches:
            for path, block in zip(batch["path"].to_pylist(), batch["block"].to_pylist(), strict=True):
                system, place = fs.FileSystem.from_uri(quote(path, safe=":/%"))
                with system.open_input_file(place) as file:
                    data = file.read_at(block_tokens * width, block * block_tokens * width)
                ids = np.frombuffer(data[: len(data) // width * width], dtype=np.dtype(token_type).newbyteorder("<"))
                ends = np.flatnonzero(ids == separator) + block * block_tokens
                yield pa.RecordBatch.from_pydict(
                    {"path": [path], "block": [block], "past": [block * block_tokens + len(ids)], "ends": [ends]},
                    schema=pa.schema({"path": pa.string(), "block": pa.int64(), "past": pa.int64(), "ends": pa.list_(pa.int64())}))

    found = blocks.mapInArrow(find, "path string, block long, past long, ends array<long>").checkpoint()
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    final = F.lead("block").over(Window.partitionBy("path").orderBy("block")).isNull()
    # a file's running sums are one task, so they get a few numbers of each block and not its separators
    sums = found.select("path", "block", F.element_at(F.when(F.size("ends") > 0, F.col("ends")), -1).alias("last"), F.size("ends").alias("count")).select(
        "path", "block", final.alias("final"),
        F.coalesce(F.max("last").over(earlier) + 1, F.lit(0)).alias("open"),
        F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    stitched = found.join(sums, ["path", "block"])
    # a last document without a separator ends with the file
    last = F.coalesce(F.element_at(F.when(F.size("ends") > 0, F.col("ends")), -1) + 1, F.col("open"))
    ends = F.when(F.col("final") & (last < F.col("past")), F.concat("ends", F.array("past"))).otherwise(F.col("ends"))
    starts = F.concat(F.array("open"), F.transform(ends, lambda e: e + 1))
    return (
        stitched.select("path", "before", F.posexplode(F.filter(F.arrays_zip(starts.alias("first"), ends.alias("end")), lambda x: x["end"].isNotNull())))
        .select("path", (F.col("before") + F.col("pos")).alias("number"), "col.first", (F.col("col.end") - F.col("col.first")).alias("n_tokens"))
    )
