"""The text operators applied to whole tables, as jobs of ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mestolo.llm import chat, chat_reader, decontaminate, fill_middle, lattice_lm, periodic_runs, pieces, quality, simhash, sketches, tokens, toxicity, url_filter
from mestolo.llm.common import read_table

GOOD_QUALITY = 0.7
TOXIC = 0.5
#: (host, path, verdict): which sections of which sites to take.
SITE_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
              ("net", "/es/", "block"), ("net", "/fr/", "block")]


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to one of several folds, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word pieces of every document, to budget training tokens."""
    return tokens.count_tokens(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "n_tokens")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and the smallest id of its group of near-duplicates."""
    groups = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out to measure the model."""
    docs, held_out = read_table(spark, tables_dir, "documents").select("doc_id", "text"), in_fold(4, 2)
    model = quality.learn_quality(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return quality.score_quality(docs, model, out="score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def edit_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the fingerprint of every document follows an edit of half of its text."""
    return sketches.fingerprint_edits(read_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out to measure the lexicon."""
    docs, held_out = read_table(spark, tables_dir, "documents").select("doc_id", "text"), in_fold(5, 0)
    lexicon = toxicity.learn_lexicon(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, lexicon, out="score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which page URLs to take, by site rules."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return url_filter.filter_urls(read_table(spark, tables_dir, "pages"), rules)


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as piece ids, and the text that they decode to."""
    encoded = pieces.encode_pieces(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return pieces.decode_pieces(encoded.select("doc_id", "piece_ids"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations for training and digest what the result says when read back."""
    return chat_reader.digest_conversations(chat.format_conversations(turns))


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document; a fifth of the documents is held out from training."""
    docs, held_out = read_table(spark, tables_dir, "documents"), in_fold(5, 1)
    marked = docs.select("doc_id", "text", "lang", held_out.alias("held_out"), (~held_out).alias("trains"))
    return lattice_lm.score_documents(marked, "trains", language="lang").drop("trains", "lang")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, also with other numbers, names and units."""
    return decontaminate.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def text_digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def fill_in_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged to learn filling in, and whether its text can be rebuilt."""
    cut = fill_middle.rearrange(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n", "form", F.col("prefix_units").alias("prefix_chars"), F.col("middle_units").alias("middle_chars"),
                      text_digest(F.col("output")).alias("output_sha256"),
                      text_digest(fill_middle.restore(F.col("output"), F.col("form"))).alias("restored_sha256"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: their number, the one with the most periods, and digests of runs and collapsed text."""
    found = periodic_runs.periodic_runs(docs.select("doc_id", "text"))
    # The quotient of two word counts is exact enough to tell any two exponents apart.
    order = F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("start"),
                                                   (-r["period"]).alias("period"), r["length"].alias("length")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"),
                                                               r["period"].cast("string")), F.lit("\n")))
    top = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.array_max(order).alias("top"),
                       text_digest(F.array_join(lines, "")).alias("runs_sha256"), text_digest(F.col("collapsed")).alias("collapsed_sha256"))
    return top.select("doc_id", "n_runs", (-F.col("top.start")).alias("start"), "top.length", (-F.col("top.period")).alias("period"),
                      F.expr("1000 * top.length div -top.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
