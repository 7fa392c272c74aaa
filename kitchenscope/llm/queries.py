"""Queries that run each corpus operator with production settings on a table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenscope.llm.examples import in_fold
from kitchenscope.llm.licenses import scan_licenses
from kitchenscope.llm.line_dedup import dedup_lines
from kitchenscope.llm.mixing import MixConfig
from kitchenscope.llm.quality_classifier import train_quality_model
from kitchenscope.llm.quality_rules import assess_quality
from kitchenscope.llm.simhash import find_near_duplicate_groups
from kitchenscope.llm.style_tree import extract_main_text
from kitchenscope.llm.text import text_or_empty
from kitchenscope.llm.tokenization import encode
from kitchenscope.llm.toxicity import ToxicityModel
from kitchenscope.queries.inputs import read_table

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
TRAINING_MIX = MixConfig(weights=(3, 1, 2), budget=1.5, max_epochs=2)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, removing site boilerplate."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a fitted lexicon, holding out 20% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    model = ToxicityModel().fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _format_predictions(model.score(docs), held_out, 0.5)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on positive labels, holding out 25%."""
    held_out = in_fold(F.col("doc_id"), 4, 2)
    trusted = read_table(spark, data_dir, "labels").filter(
        ~held_out & (F.col("quality") == 1)
    )
    _, scores = train_quality_model(read_table(spark, data_dir, "documents"), trusted)
    return _format_predictions(scores, held_out, 0.7)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return TRAINING_MIX.account(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document and check whether decoding reproduces the original text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("text_sha256", F.sha2(text_or_empty("text"), 256))
    decoded = encode(docs, decoded_column="decoded")
    decoded = decoded.withColumn("decoded_sha256", F.sha2("decoded", 256))
    return decoded.select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "decoded_sha256",
        (F.col("decoded_sha256") == F.col("text_sha256")).alias("round_trip"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, rule votes and filter decision."""
    return assess_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "probability",
        "votes",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect standalone and embedded licences in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def _format_predictions(
    scores: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    extra_columns = scores.drop("doc_id", "score").columns
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *extra_columns
    )
