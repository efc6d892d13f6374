"""Table-level jobs over a corpus folder: functions of (spark, tables_dir).

They read ``documents``, ``pages``, ``labels``, ``benchmark`` and ``embeddings`` whole, apply one operator
with its production settings, and return its result. Intermediate tables go to a new
folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lawsift.llm import bpe, chunks, decontamination, hosts, lines, packing, quality, search, simhash, toxicity, warc, whitening
from lawsift.session import run_dir
from lawsift.sources.tables import table_path

URL_RULES = [
    hosts.Rule.parse("com/", "allow"),
    hosts.Rule.parse("example.com/en/", "block"),
    hosts.Rule.parse("www.example.com/en/", "allow"),
    hosts.Rule.parse("net/es/", "block"),
    hosts.Rule.parse("net/fr/", "block"),
]

WHITENED_SCHEMA = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC archives, equal payloads once, and list what reading them back gives.

    Bytes that hold no valid record are logged beside the archives (``log/kind=gap``).
    """
    folder = run_dir(spark, "archives")
    records = warc.plan_records(read(spark, tables_dir, "pages"), folder)
    path = warc.write_archives(records, f"{folder}/warc")
    found = warc.log_archives(spark, path, f"{folder}/log").where("kind = 'record'")
    return found.select(
        warc.page_of(F.col("record_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.page_of(F.col("refers_to")).alias("refers_to"),
    )


def judge_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics, posterior quality and keep-or-drop verdict of every document."""
    judged = quality.judge_quality(read(spark, tables_dir, "documents"), run_dir(spark, "quality"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )


def toxicity_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> toxicity.ToxicityModel:
    """The classifier learned from the labels of all but the held-out documents."""
    labels = read(spark, tables_dir, "labels")
    return toxicity.fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))), run_dir(spark, "toxicity"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and prediction of every document."""
    docs = read(spark, tables_dir, "documents")
    score = toxicity.toxicity_score(docs, toxicity_model(spark, docs, tables_dir))
    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.CUTOFF).cast("int"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 2048 tokens."""
    pieces = packing.tokenize(read(spark, tables_dir, "documents"), packing.default_tokenizer_file())
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and duplicate group of every document."""
    found = simhash.near_duplicates(read(spark, tables_dir, "documents"), run_dir(spark, "simhash"))
    return found.select("doc_id", simhash.hex_bits(F.col("bits")).alias("fingerprint"), "component_id")


def find_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that several documents share, with the first document that has each."""
    return chunks.repeated_passages(read(spark, tables_dir, "documents"), run_dir(spark, "chunks"))


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow-or-block verdict of every page by url rules and host reputation."""
    return hosts.judge_urls(read(spark, tables_dir, "pages"), URL_RULES, run_dir(spark, "hosts"))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark question, with the share of it they contain."""
    docs, benchmark = read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark")
    return decontamination.find_leaks(docs, benchmark, run_dir(spark, "leaks"))


def remove_boilerplate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that appear on ten or more sites."""
    docs = read(spark, tables_dir, "documents")
    return lines.remove_boilerplate(docs, run_dir(spark, "lines"), removed="removed_lines")


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the token ids of every document, and of the text that they decode to."""
    file = bpe.default_vocabulary_file()
    decoded = bpe.decode_ids(bpe.encode_texts(read(spark, tables_dir, "documents"), file), file)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding on the leading components, one row for each."""
    embeddings = read(spark, tables_dir, "embeddings")
    vectors = embeddings.select("vec_id", whitening.grid_vector(F.col("embedding")).alias("x")).where("x is not null")
    fit = whitening.fit_whitening(vectors, run_dir(spark, "whitening"))
    if fit is None:
        return spark.createDataFrame([], WHITENED_SCHEMA)
    explained = F.array(*[F.lit(float(v / fit.total_variance)) for v in fit.variances]).cast("array<double>")
    rows = whitening.whiten(vectors, fit).select("vec_id", "deviation", F.posexplode(F.arrays_zip("whitened", explained.alias("explained"))))
    return rows.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        (F.col("pos") + 1).alias("component"),
        F.lit(fit.n).cast("long").alias("n"),
        "deviation",
        "col.whitened",
        "col.explained",
        F.lit(fit.identity_error).alias("identity_error"),
    )


def search_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.search(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"), run_dir(spark, "search"))
