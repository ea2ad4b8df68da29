"""Five-stage pipeline that builds a training mix from raw documents. Each stage consumes the previous one's output.

A stage takes the session, the documents and the data directory. All but the last preserve the input columns.
Empty input produces empty output; see each stage's operator for how it handles edge cases.
"""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from fleetgauge.llm.decontamination import Decontaminator
from fleetgauge.llm.frames import document_key, select_text_columns, exclude_doc_ids
from fleetgauge.llm.jaccard_join import JaccardJoin
from fleetgauge.llm.language_id import LanguageProfiles
from fleetgauge.llm.mixing import SourceMix, cyclic_weights
from fleetgauge.llm.queries import SOURCE_WEIGHTS, read_table
from fleetgauge.llm.substring_dedup import SubstringDedup
from fleetgauge.scaling.lookup import Directory
from fleetgauge.scaling.scratch import Workspace, scratch_scope

logger = logging.getLogger(__name__)


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: LanguageProfiles | None = None,
    wanted: Collection[str] | None = None,
) -> DataFrame:
    """Keep documents that match one of the `wanted` languages (by default, any language known to `model`).

    If no model is given, one is fitted on the documents with a `lang` label. If none are labeled, a warning is logged
    and the corpus is treated as a single language, so only outliers and texts without letters are dropped.
    """
    model = model or LanguageProfiles.fit(docs)
    if not model.languages:
        logger.warning(
            "no language could be learned, so the documents are taken to be of one"
        )
        model = LanguageProfiles.fit(docs.select("text", lit("any").alias("lang")))
    return model.keep_recognised(docs, wanted=wanted)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each group."""
    return JaccardJoin().keep_one_of_each(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 20 or more words, keeping the first occurrence. Documents left empty are dropped.

    If present, the `n_chars` column is recomputed from the remaining text.
    """
    deduped = SubstringDedup().keep_first_occurrences(docs)
    return (
        deduped.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose current or original text contains an item from the benchmark in `sf_dir`.

    Substring deduplication can leave most of an item intact while preventing a match. So if a document's text differs
    from the one with the same ID in the `documents` table, the original is checked as well.
    """
    decontaminator = Decontaminator()
    benchmark = read_table(spark, sf_dir, "benchmark")
    originals = select_text_columns(read_table(spark, sf_dir, "documents"))
    before, after = (
        df.select(document_key().alias("own")).select("own.*").distinct()
        for df in (originals, docs)
    )
    changed_ids = Directory.store(
        after.subtract(before).select("doc_id").distinct(), "doc_id"
    )
    contaminated_ids = (
        decontaminator.matches(changed_ids.attach(originals, "left_semi"), benchmark)
        .select("doc_id")
        .distinct()
    )
    return decontaminator.keep_clean(
        exclude_doc_ids(docs, Directory.store(contaminated_ids, "doc_id")), benchmark
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to each source's target share of words. Returns one row per copy, with its `epoch`."""
    return SourceMix.plan(docs, cyclic_weights(SOURCE_WEIGHTS)).take(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    model: LanguageProfiles | None = None,
    wanted: Collection[str] | None = None,
) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in the shared directory.

    `model` and `wanted` are passed to the first stage, the language filter. A stage's input and intermediate tables
    are deleted as soon as its output is written.
    """
    (_, first_stage), *remaining_stages = STAGES
    with Workspace() as workspace:
        docs = workspace.store(
            first_stage(
                spark, read_table(spark, sf_dir, "documents"), sf_dir, model, wanted
            )
        )
        for _, stage in remaining_stages:
            with scratch_scope():
                docs = workspace.replace(docs, stage(spark, docs, sf_dir))
        return workspace.keep(docs)
