"""Queries that run each corpus operator with its production settings on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    ifnull,
    lit,
    octet_length,
    regexp_replace,
    sha1,
    sha2,
    struct,
    trim,
)

from fleetgauge.llm.decontamination import Decontaminator
from fleetgauge.llm.importance import ImportanceModel
from fleetgauge.llm.jaccard_join import JaccardJoin
from fleetgauge.llm.language_id import LanguageProfiles
from fleetgauge.llm.mixing import SourceMix, cyclic_weights
from fleetgauge.llm.quality import QualityModel, extract_features
from fleetgauge.llm.substring_dedup import SubstringDedup
from fleetgauge.llm.toxicity import ToxicityModel
from fleetgauge.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from fleetgauge.llm.web_archive import sha1_to_base32, read_pages, write_pages
from fleetgauge.scaling.scratch import scratch_folder

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` from its Parquet file or directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to character models trained on the rule-matched URLs."""
    classified_df = classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "p_accepted"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans of 20+ words and return each document's word counts and a digest of its remaining text."""
    deduplicated_df = SubstringDedup().remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = trim(
        regexp_replace(ifnull("text", lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on three quarters of the documents."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, 4)
    model = LanguageProfiles.fit(documents.filter(~is_held_out))
    predictions_df = documents.select(
        "doc_id", is_held_out.alias("held_out"), model.predict("text").alias("best")
    )
    return predictions_df.selectExpr(
        "doc_id", "held_out", "best.lang AS lang_pred", "best.score AS score"
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.75 or more."""
    return JaccardJoin().groups(read_table(spark, data_dir, "documents"))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality by co-training, with the labels of a fifth of the documents held out."""
    features_df = extract_features(read_table(spark, data_dir, "documents"))
    is_held_out = _in_fold(0, 5)
    model = QualityModel.co_train(
        features_df, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return model.score(features_df).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        _predicted_label(),
        "content_score",
        "metadata_score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate the total word budget across sources by weight and return the word count taken from each document."""
    mix = SourceMix.plan(
        read_table(spark, data_dir, "documents"), cyclic_weights(SOURCE_WEIGHTS)
    )
    return mix.decisions().selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, with the labels of a fifth of the documents held out."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, 5)
    model = ToxicityModel.fit(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return model.score(documents).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        _predicted_label(),
        "log_ratio",
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item and report the most similar item."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    flagged_df = Decontaminator().flag(
        documents, read_table(spark, data_dir, "benchmark")
    )
    return flagged_df.selectExpr(
        "doc_id", "n_items > 0 AS contaminated", "n_items", "item_id", "similarity"
    )


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight every document by its lexical similarity to the benchmark and rank the sampled 10%."""
    documents = read_table(spark, data_dir, "documents")
    model = ImportanceModel.fit(documents, read_table(spark, data_dir, "benchmark"))
    return model.rank(documents).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each payload's size and digest."""
    archive_dir = scratch_folder(spark, "archives")
    write_pages(read_table(spark, data_dir, "pages"), archive_dir)

    def summarize_payload(payload: Column) -> Column:
        return struct(
            octet_length(payload).cast("bigint").alias("payload_bytes"),
            sha1(payload).alias("sha1"),
        )

    return read_pages(spark, archive_dir, summarize_payload).select(
        "page_id",
        "content.payload_bytes",
        sha1_to_base32("content.sha1").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def _predicted_label() -> Column:
    return (col("score") >= 0.5).cast("int").alias("predicted")
