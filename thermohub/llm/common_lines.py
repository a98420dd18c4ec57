"""Dropping lines that many documents share, such as menus, notices and footers.

Documents arrive in batches. Each batch leaves a run: the hashes of its lines in sorted order, with
the number of documents that have them. Runs lie on levels, and when a level is full its runs are
merged into one run of the next. A line that a run already knows to be common is settled: a merge
join keeps it out of the runs of all later batches, however often it still comes.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermohub.llm.storage import discard, stored, table

#: Documents that make a line common.
LEAST_DOCUMENTS = 10
#: Batches that a table is taken in, and runs that fill a level.
BATCHES = 8
LEVEL_RUNS = 3
WHITE_SPACE = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """What lines are compared by: no white space at the ends, A-Z in lower case, as a 64-bit hash.

    Null for a line with nothing else in it. Among 10^12 lines, some hundred may share the hash of a
    common one.
    """
    bare = F.btrim(F.translate(line, ascii_uppercase, ascii_lowercase), F.lit(WHITE_SPACE))
    return F.when(bare != "", F.xxhash64(bare))


class LineRuns:
    """The number of documents per line (columns line and documents), kept in levelled sorted runs."""

    def __init__(self, least_documents: int = LEAST_DOCUMENTS, level_runs: int = LEVEL_RUNS):
        self.least, self.level_runs = least_documents, level_runs
        self.levels: list[list[DataFrame]] = []

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, batch: DataFrame) -> None:
        """Store the counts of a batch as a run, without the lines that are settled."""
        settled = [run.where(F.col("documents") >= self.least).select("line") for run in self.runs()]
        if settled:
            batch = batch.hint("merge").join(reduce(DataFrame.union, settled), "line", "left_anti")
        self.put(batch, 0)

    def put(self, run: DataFrame, level: int) -> None:
        """Store a run on a level; a full level becomes one run of the next."""
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(stored(run.sortWithinPartitions("line"), "line-run"))
        if len(self.levels[level]) == self.level_runs:
            full, self.levels[level] = self.levels[level], []
            self.put(self.merged(full), level + 1)
            discard(*full)

    @staticmethod
    def merged(runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.union, runs).groupBy("line").agg(F.sum("documents").alias("documents"))

    def common(self) -> DataFrame:
        """The lines found in enough documents."""
        return self.merged(self.runs()).where(F.col("documents") >= self.least).select("line")


def drop_common_lines(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, batches: int = BATCHES) -> DataFrame:
    """Drop each line that at least ``least_documents`` documents have, in all of them.

    Returns one row per document: doc_id, text (the other lines, joined by line feeds), n_lines
    (before dropping) and n_dropped. Lines are what line feeds separate; a null or empty text is one
    empty line. Lines of nothing but white space always stay. A line that a document repeats counts
    once for it. Each row counts as a document, also when rows share an id or have none. Other
    columns are ignored. An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", F.xxhash64(text).alias("text_key"), F.split(text, "\n").alias("lines"))
    batch = F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(batches)).cast("int")
    keyed = stored(
        split.select("doc_id", "text_key", F.transform("lines", line_key).alias("keys"), batch.alias("batch")),
        "line-keys",
        partition_by="batch",
    )
    runs = LineRuns(least_documents)
    for number in range(batches):
        own = keyed.where(F.col("batch") == number).select(F.explode(F.array_distinct("keys")).alias("line"))
        runs.add(own.where("line is not null").groupBy("line").agg(F.count(F.lit(1)).alias("documents")))
    common = stored(runs.common(), "common-lines")
    discard(*runs.runs())
    places = keyed.select("doc_id", "text_key", F.posexplode("keys").alias("place", "line")).join(common, "line", "left_semi")
    dropped = stored(
        places.groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set("place")).alias("dropped")), "dropped-lines"
    )
    discard(keyed, common)

    found = dropped.withColumnRenamed("doc_id", "id").withColumnRenamed("text_key", "key")
    both = split.join(found, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left")
    # what stays are the stretches between one dropped line and the next
    starts = F.concat(F.array(F.lit(0)), F.transform("dropped", lambda place: place + 1))
    ends = F.concat("dropped", F.array(F.size("lines")))
    stretches = F.zip_with(starts, ends, lambda start, end: F.slice("lines", start + 1, end - start))
    kept = F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(F.flatten(stretches))
    return both.select(
        "doc_id",
        F.array_join(kept, "\n").alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that it shares with many others: line counts and a digest."""
    kept = drop_common_lines(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
