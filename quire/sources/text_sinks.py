"""Sharded text outputs of an index, and reading them back.

`DocumentFrequencies` holds one `name<TAB>length` line per document and
`TermFrequencies` one `term<TAB>| name:tf, ...` line per term. Each key lands
in exactly one shard (a hash exchange on the key) and every shard is sorted
by its key, so a reader can merge shards or seek within one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.operators.postings import by_term
from quire.workspace import hadoop_path, stored

LENGTHS_DIR = "DocumentFrequencies"
POSTINGS_DIR = "TermFrequencies"
RUN = 1000  # postings of a term that are sorted into a given number of shards as one row
SHARE = 250_000  # postings that a task joins into runs, apart from the rest of a longer list


def _sharded(df: DataFrame, key: str, shards: int | None) -> DataFrame:
    """Hash-partition on `key` (into `shards` partitions when given), sorted by `key`.

    A given shard count partitions on a hash of the key rather than the key
    itself: a frame already grouped by the key would otherwise have its
    repartition dropped as redundant, and adaptive execution could then merge
    the shards.
    """
    parted = df.repartition(shards, F.xxhash64(key)) if shards else df.repartition(key)
    return parted.sortWithinPartitions(key)


def length_lines(lengths: DataFrame) -> DataFrame:
    """`doc_name, line` with line `name<TAB>length`."""
    return lengths.select(
        "doc_name", F.concat(F.col("doc_name"), F.lit("\t"), F.col("doc_length").cast("string")).alias("line")
    )


def write_doc_lengths(lengths: DataFrame, path: str, shards: int | None = None, mode: str = "errorifexists") -> None:
    """Write `name<TAB>length` lines, sharded by name and sorted by name per shard.

    Without `shards` Spark sizes the shards (adaptive execution may coalesce
    small ones; a name still never spans two files).
    """
    lines = _sharded(length_lines(lengths), "doc_name", shards)
    lines.select("line").write.mode(mode).text(path)


def _posting_texts(parted: DataFrame) -> DataFrame:
    """`parted(doc_name, term, tf)`, partitioned by term: each posting with its text and its `rank` in the term's list."""
    order = [F.desc("tf"), F.asc("doc_name")]
    rank = F.row_number().over(Window.partitionBy("term").orderBy(*order))
    return parted.sortWithinPartitions("term", *order).select("term", rank.alias("rank"), F.concat("doc_name", F.lit(":"), F.col("tf").cast("string")).alias("text"))


def posting_runs(tf: DataFrame) -> DataFrame:
    """`term, run, text`: the term's postings in their order, up to `RUN` of them joined in each row.

    The postings are stored and counted first, so that more of them make more
    tasks, not larger ones.
    """
    tf = stored(tf.select("doc_name", "term", "tf"), "postings")
    parted = tf.repartition(max(1, -(-tf.count() // SHARE)), "term")
    run = F.floor((F.col("rank") - 1) / RUN).alias("run")
    postings = F.sort_array(F.collect_list(F.struct("rank", "text")))
    return _posting_texts(parted).groupBy("term", run).agg(F.array_join(postings["text"], ", ").alias("text"))


def write_postings(tf: DataFrame, path: str, shards: int | None = None, mode: str = "errorifexists") -> None:
    """Write `tf(doc_name, term, tf)` as one line per term; each term in one shard, shards sorted by term.

    A line lists a term's documents by frequency, the highest first, then by
    name. Lines are written piece by piece from sorted rows, so even a
    term that most documents hold never has its list in memory; the rows'
    separator is what follows each posting, and a term's first posting opens
    its line. Therefore the last line of a file has no line end.

    With `shards` given, exactly that many files are written: shards that
    received no term are written as empty files. As few tasks then sort all
    postings, they are first joined into runs, whose rows take far less memory.
    """
    if shards:
        runs = stored(posting_runs(tf), "posting-runs").repartition(shards, "term").sortWithinPartitions("term", "run")
        pieces = runs.withColumn("rank", F.row_number().over(Window.partitionBy("term").orderBy("run")))
    else:
        pieces = _posting_texts(by_term(tf))
    # The lower 33 bits count the rows of a task, and a task writes one file.
    opens_file = F.monotonically_increasing_id().bitwiseAND(2**33 - 1) == 0
    head = F.concat(F.when(opens_file, "").otherwise("\n"), "term", F.lit("\t| "))
    lines = pieces.select(F.concat(F.when(F.col("rank") == 1, head).otherwise(""), "text").alias("line"))
    lines.write.mode(mode).option("lineSep", ", ").option("maxRecordsPerFile", 0).text(path)
    if shards:
        _fill_empty_shards(tf.sparkSession, path, shards)


def _part_files(spark: SparkSession, path: str) -> list[str]:
    fs, p = hadoop_path(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(p)]
    return sorted(n for n in names if n.startswith("part-"))


def _fill_empty_shards(spark: SparkSession, path: str, shards: int) -> None:
    """Create empty part files for shard numbers that wrote no file."""
    present = {int(n.split("-")[1]) for n in _part_files(spark, path)}
    for shard in range(shards):
        if shard not in present:
            fs, empty = hadoop_path(spark, f"{path}/part-{shard:05d}-empty.txt")
            fs.create(empty, False).close()


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text output with their file: `line, file`."""
    raw = spark.read.option("lineSep", "\n").text(path)
    return raw.select(F.col("value").alias("line"), F.col("_metadata.file_name").alias("file"))


def read_sharded_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a sharded output with `shard`, the 0-based file number in name order.

    Files are numbered over the few distinct file names (one row per file),
    which are then broadcast back to the lines.
    """
    lines = read_lines(spark, path)
    files = spark.createDataFrame([(n,) for n in _part_files(spark, path)], "file string")
    numbered = files.withColumn("shard", (F.row_number().over(Window.orderBy("file")) - 1).cast("int"))
    return lines.join(F.broadcast(numbered), "file").select("line", "shard")


def load_index(spark: SparkSession, index: str, path: str) -> DataFrame:
    """Load the text files of the index folder `index` into tables under `path`; return the postings.

    Writes `postings` (term, rank, doc_name, tf), `lengths` (doc_name,
    doc_length) and `unreadable` (part, file, line), the lines that are not
    wholly of their part's form and give no rows. A postings line that holds
    only a tab is skipped. A posting ends at the first `, ` after a colon and
    digits, and its name is all before its last colon.
    """
    postings, lengths = read_lines(spark, f"{index}/{POSTINGS_DIR}"), read_lines(spark, f"{index}/{LENGTHS_DIR}")
    postings = postings.where(F.col("line") != "\t")
    is_list = F.col("line").rlike(r"^[^\t]+\t\| ") & F.col("line").rlike(r":[0-9]{1,18}, \z")
    is_length = F.col("line").rlike(r"\t[0-9]{1,18}\z")

    term = F.substring_index("line", "\t", 1)
    entries = F.expr("substring(line, instr(line, '\t') + 3)")
    # A line holds no line end, so one can mark the end of each posting.
    entries = F.split(F.regexp_replace(entries, r"(:[0-9]{1,18}), ", "$1\n"), "\n")
    rows = postings.where(is_list).select(term.alias("term"), F.posexplode(entries).alias("at", "entry"))
    tf = F.substring_index("entry", ":", -1)
    name = F.expr("left(entry, length(entry) - length(substring_index(entry, ':', -1)) - 1)")
    rank = (F.col("at") + 1).cast("bigint").alias("rank")
    rows = rows.where("entry <> ''").select("term", rank, name.alias("doc_name"), tf.cast("bigint").alias("tf"))
    rows.write.parquet(f"{path}/postings")

    length = F.substring_index("line", "\t", -1)
    name = F.expr("left(line, length(line) - length(substring_index(line, '\t', -1)) - 1)")
    lengths.where(is_length).select(name.alias("doc_name"), length.cast("bigint").alias("doc_length")).write.parquet(f"{path}/lengths")

    bad = postings.where(~is_list).withColumn("part", F.lit(POSTINGS_DIR))
    bad = bad.unionByName(lengths.where(~is_length).withColumn("part", F.lit(LENGTHS_DIR)))
    bad.select("part", "file", "line").write.parquet(f"{path}/unreadable")
    return spark.read.parquet(f"{path}/postings")
