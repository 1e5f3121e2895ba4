"""Helpers the corpus operators share: input columns, written intermediate tables, components."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delayline.session import new_workspace

COUNTED_WORDS = 400_000


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a corpus folder."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def text_of(docs: DataFrame, column: str = "text") -> Column:
    """The text as a string, empty where it is NULL."""
    return F.coalesce(docs[column].cast("string"), F.lit(""))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the cluster's shared folder and read it back.

    Cuts the lineage: what was computed survives the loss of the executors that computed it.
    """
    spark = df.sparkSession
    path = f"{new_workspace(spark, name)}/table"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def identified(df: DataFrame) -> DataFrame:
    """The table with ``_row``, a number pair that names each row and stays the same when it is read again.

    Rows of files are named by file and position; any other table is written out first.
    """
    try:
        place = df.select("*", F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index")).alias("_row"))
    except AnalysisException:
        return identified(written(df, "rows"))
    return place


def without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``_row`` is in ``rows``; always by a merge join, alike at every size."""
    return docs.join(rows.select("_row").hint("merge"), "_row", "left_anti").drop("_row")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, training: Column, rows: int, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """(``label``, ``text``) of at most ``rows`` labelled training documents, spread by a hash of their id.

    ``training`` is a condition on the ids of ``labels``.  Rows without a label are left out; where an
    id has several labels, the largest counts.
    """
    known = (labels.filter(training & F.col(label).isNotNull()).groupBy(F.col(id_column).alias("_id"))
             .agg(F.max(label).cast("int").alias("label")).orderBy(F.xxhash64("_id"), "_id").limit(rows))
    texts = docs.select(docs[id_column].alias("_id"), text_of(docs, text_column).alias("text"))
    return texts.join(F.broadcast(known), "_id").select("label", "text")  # bounded by rows


def arrow_schema(ddl: str) -> tuple[pa.Schema, T.StructType]:
    """The Arrow and Spark forms of one schema given as DDL."""
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = T.StructType.fromDDL(ddl)
    return to_arrow_schema(schema), schema


def small_batches(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Re-cut Arrow batches so that one column holds about ``max_bytes`` at most (or one row)."""
    for batch in batches:
        start = size = 0
        lengths = pc.binary_length(batch[column]).to_pylist()
        for i, n in enumerate(lengths):
            if i > start and size + (n or 0) > max_bytes:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n or 0
        if start < batch.num_rows:
            yield batch.slice(start)


def visible_bytes() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased (A-Z only) words between ASCII white space."""
    return text.lower().split()


def word_counts(texts: DataFrame, per_text: bool = False) -> DataFrame:
    """(``word``, ``n``) over all texts (``text`` as bytes), summed inside each task before the shuffle.

    ``n`` counts occurrences, or with ``per_text`` the texts that hold the word.
    """
    out, schema = arrow_schema("word binary, n long")

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
                                          schema=out)

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                words = words_of(text)
                counts.update(set(words) if per_text else words)
                if len(counts) > COUNTED_WORDS:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    return texts.select("text").mapInArrow(counted, schema).groupBy("word").agg(F.sum("n").alias("n"))


def commonest(counts: DataFrame, most: int) -> tuple[dict[bytes, int], int]:
    """At most ``most`` of the commonest words with their counts, and the count from which on all are among them.

    The cut comes from a histogram of the counts, so no task or driver ever ranks the vocabulary.
    """
    level = F.floor(F.log2("n") * 16)
    levels = counts.groupBy(level.alias("level")).agg(F.count("*").alias("words"), F.min("n").alias("n")).collect()
    cut, total = 1 << 62, 0
    for row in sorted(levels, reverse=True):
        total += row["words"]
        if total > most:
            break
        cut = row["n"]
    return {bytes(w): n for w, n in counts.filter(F.col("n") >= cut).collect()}, cut


def components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Connected components of an undirected graph: one row (``node``, ``component``) per node.

    ``edges`` holds one row per link.  Alternating large-star and small-star steps link every node
    to the smallest id of its component in a logarithmic number of steps; each step is a distributed
    aggregate and join, written out so that nothing is recomputed.  The driver learns only whether to go on.
    """
    links = (edges.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
             .filter("u <> v").distinct())
    links = written(links, "links")
    while True:
        # Done when every node is either a root or linked to one root only.
        ends = links.select(F.col("u").alias("node"), F.lit(1).alias("up")).unionByName(links.select(F.col("v").alias("node"), F.lit(0).alias("up")))
        if ends.groupBy("node").agg(F.sum("up").alias("ups"), F.min("up").alias("least")).filter("ups > 1 OR ups = 1 AND least = 0").isEmpty():
            break
        # Large star: every larger neighbour of a node is linked to the node's smallest neighbour.
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.filter("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # Small star: the smaller neighbours of a node, and the node, are linked to the smallest one.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = written(small.unionByName(least.withColumnRenamed("m", "v")).filter("u <> v").distinct(), "links")
    roots = links.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
