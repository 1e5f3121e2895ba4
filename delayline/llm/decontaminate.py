"""Benchmark passages in training documents, found by spaced seeds.

A seed is a fixed mask over a few neighbouring words that skips some of them, so a passage is still
found where words under the gaps were replaced.  Hashes of the benchmark's seeds are joined with those
of every document; around each hit the two texts are compared word by word.  Everything runs as Spark
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delayline.llm.common import documents, identified, text_of, written

#: Word offsets that a seed looks at.
MASKS = ((0, 1, 3, 5), (0, 2, 3, 6))
LEAST_WORDS = 13
#: Seeds (24 bytes each) that are sent to every machine at most; more are joined by a shuffle.
BROADCAST_SEEDS = 1_000_000


def word_hashes(text: Column) -> Column:
    """A hash of every word, without regard to case and to punctuation around it."""
    words = F.split(F.lower(text), r"\s+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(F.btrim(w, F.lit(".,;:!?\"'()"))))


def seeds(words: Column) -> Column:
    """(``at``, ``key``) for every position and mask, given an array of word hashes."""
    def under(words: Column, number: int, mask: tuple[int, ...]) -> Column:
        starts = F.when(F.size(words) > mask[-1], F.sequence(F.lit(0), F.size(words) - mask[-1] - 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.struct(i.alias("at"), F.xxhash64(F.lit(number), *(F.get(words, i + o) for o in mask)).alias("key")))

    # The array is bound to a lambda's variable, so that it is computed once and not at each position.
    return F.get(F.transform(F.array(words), lambda w: F.concat(*(under(w, n, m) for n, m in enumerate(MASKS)))), F.lit(0))


def best_stretch(agrees: Column, threshold: float, least_words: int) -> Column:
    """(``score``, ``words``, ``agreeing``) of the best stretch in an array of ones and zeros.

    A stretch has at least ``least_words`` elements, or all if there are fewer.  It scores by how many ones
    it has above the share ``threshold``, so one that reaches the threshold is found wherever it lies.
    """
    def prefix(at: Column, ones: Column) -> Column:
        return F.struct((ones - threshold * at).alias("value"), at.alias("at"), ones.alias("ones"))

    def step(state: Column, agrees: Column, least: Column) -> Column:
        # One element further: the lowest prefix that leaves enough elements, then the stretch from there.
        at, start = state["at"] + 1, state["at"] + 1 - least
        ones = state["ones"] + F.get(agrees, state["at"])
        behind = state["behind"] + F.when(start > 0, F.get(agrees, start - 1)).otherwise(0)
        low = F.when(start > 0, F.least(state["low"], prefix(start, behind))).otherwise(state["low"])
        score = F.struct((ones - threshold * at - low["value"]).alias("score"), (at - low["at"]).alias("words"), (ones - low["ones"]).alias("agreeing"))
        return F.struct(at.alias("at"), ones.alias("ones"), behind.alias("behind"), low.alias("low"),
                        F.when(start >= 0, F.greatest(state["best"], score)).otherwise(state["best"]).alias("best"))

    zero = F.lit(0)
    none = F.struct(F.lit(-1e9).alias("score"), F.lit(1).alias("words"), zero.alias("agreeing"))
    begin = F.struct(zero.alias("at"), zero.alias("ones"), zero.alias("behind"),
                     F.struct(F.lit(0.0).alias("value"), zero.alias("at"), zero.alias("ones")).alias("low"), none.alias("best"))
    return F.get(F.transform(F.array(agrees), lambda a: F.aggregate(
        a, begin, lambda state, _: step(state, a, F.least(F.lit(least_words), F.size(a))), lambda state: state["best"])), F.lit(0))


def contaminated(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, least_words: int = LEAST_WORDS,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents that hold a benchmark item or a part of one, one row per document row and item.

    Returns ``_row`` (see :func:`identified`), ``doc_id``, ``item_id``, ``words`` compared and the
    ``similarity``: the share of words that agree, at least ``threshold``, in the best stretch of at least
    ``least_words`` words or the whole item if it is shorter.  NULL, empty and very short texts (under
    seven words) match nothing; items that repeat an id are compared one by one and reported once;
    empty tables give no rows.
    """
    docs = docs if "_row" in docs.columns else identified(docs)
    items = written(benchmark.select(F.monotonically_increasing_id().alias("item"), F.col("item_id"),
                                     word_hashes(text_of(benchmark)).alias("expected")), "items")
    known = written(items.select("item", F.inline(seeds(F.col("expected")))).withColumnRenamed("at", "item_at"), "seeds")
    known = F.broadcast(known) if known.count() <= BROADCAST_SEEDS else known
    found = docs.select("_row", F.inline(seeds(word_hashes(text_of(docs, text_column))))).join(known, "key")
    span = max(m[-1] for m in MASKS) + 1
    hits = (found.groupBy("_row", "item", (F.col("at") - F.col("item_at")).alias("shift"))
            .agg(F.min("item_at").alias("first"), (F.max("item_at") + span).alias("last")))
    # All between a diagonal's first and last hit, and the least length on either side.
    start = F.greatest(F.lit(0), F.col("first") - least_words)
    end = F.least(F.size("expected"), F.col("last") + least_words)
    places = (hits.join(items, "item").withColumn("start", start).withColumn("end", end)
              .select("_row", F.struct("item_id", "shift", "start", F.expr("slice(expected, start + 1, end - start)").alias("expected")).alias("hit")))
    places = written(places.groupBy("_row").agg(F.collect_list("hit").alias("hits")), "hits")
    # Always a merge join: texts are dealt out alike at every size.
    texts = docs.select("_row", F.col(id_column).alias("doc_id"), text_of(docs, text_column).alias("text")).join(places.hint("merge"), "_row")

    def agreeing(words: Column, hit: Column) -> Column:
        return F.transform(hit["expected"], lambda x, i: F.coalesce((F.get(words, hit["shift"] + hit["start"] + i) == x).cast("int"), F.lit(0)))

    compared = F.get(F.transform(F.array(word_hashes(F.col("text"))), lambda words: F.transform(F.col("hits"), lambda hit: F.struct(
        hit["item_id"].alias("item_id"), best_stretch(agreeing(words, hit), threshold, least_words).alias("best")))), F.lit(0))
    found = texts.select("_row", "doc_id", F.inline(compared)).select(
        "_row", "doc_id", "item_id", "best.words", (F.col("best.agreeing") / F.col("best.words")).alias("similarity"))
    best = F.max(F.struct("similarity", "words"))
    return (found.filter(F.col("similarity") >= threshold)
            .groupBy("_row", "doc_id", "item_id").agg(best.alias("best")).select("_row", "doc_id", "item_id", "best.words", "best.similarity"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the corpus that holds a passage of the benchmark, with the item."""
    return contaminated(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet")).drop("_row")
