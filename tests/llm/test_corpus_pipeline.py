"""Tests that each pipeline stage takes effect and that clean documents pass through unchanged."""

from pathlib import Path

import corpus_pipeline
import pyarrow.parquet as pq
import pytest

from fleetgauge.llm import queries
from fleetgauge.llm.language_id import LanguageProfiles
from fleetgauge.scaling.scratch import materialize
from tests.builders import make_arrow_table, values
from tests.llm.corpus import DOCUMENT_SCHEMA, replace_random_words, generate_words, text

ITEM = generate_words(-1, 16)
PASSAGE = generate_words(-2, 55)


def write_folder(directory, rows, item: list[str] = ITEM) -> str:
    pq.write_table(
        make_arrow_table(f"{DOCUMENT_SCHEMA}, n_words string", rows),
        directory / "documents.parquet",
    )
    pq.write_table(
        make_arrow_table("item_id bigint, text string", [(1, text(item))]),
        directory / "benchmark.parquet",
    )
    return str(directory)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    texts = {
        doc_id: text(generate_words(10 + doc_id, 100)) + "\n" for doc_id in range(20)
    } | {
        20: None,
        21: "12345 ...",
        22: text(generate_words(10, 100)),
        23: text(replace_random_words(generate_words(11, 100), 1, 2)),
        24: text(generate_words(40, 80), PASSAGE),
        25: text(generate_words(41, 80), PASSAGE, generate_words(42, 5)),
        26: text(PASSAGE[:30]),
        27: text(generate_words(43, 40), ITEM, generate_words(44, 40)),
    }
    rows = [
        (
            doc_id,
            content,
            "xx" if doc_id % 5 else None,
            [None, "a"][doc_id % 2],
            len(content or ""),
            "mine",
        )
        for doc_id, content in texts.items()
    ]
    input_dir = write_folder(tmp_path, [*rows, rows[3]])
    documents_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    dropped_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, documents_df, input_dir))
        assert output_df.dtypes == documents_df.dtypes
        dropped_ids_by_stage.append(
            set(values(documents_df, "doc_id")) - set(values(output_df, "doc_id"))
        )
        documents_df = output_df
    assert dropped_ids_by_stage == [{20, 21}, {22, 23}, {26}, {27}]
    deduplicated_text = text(generate_words(41, 80), generate_words(42, 5))
    assert values(documents_df) == [
        *rows[:20],
        rows[24],
        (25, deduplicated_text, None, "a", len(deduplicated_text), "mine"),
    ]

    mixture_rows = corpus_pipeline.run(spark, input_dir).collect()
    word_counts = {
        source: sum(
            len(row.text.split()) for row in mixture_rows if row.source == source
        )
        for source in ("a", None)
    }
    assert (
        abs(word_counts["a"] - 2220 * 5 / 7) <= 70
        and abs(word_counts[None] - 2220 * 2 / 7) <= 70
    )
    assert {row.doc_id for row in mixture_rows} < set(values(documents_df, "doc_id"))


def test_pipeline_excludes_contaminated_documents_and_cleans_up_intermediates(
    spark, data_dir
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("*/*"))
    mixture_df = corpus_pipeline.run(spark, data_dir)
    assert len(set(checkpoint_dir.glob("*/*")) - existing_paths) == 1
    contaminated_ids = values(
        queries.decontamination(spark, data_dir).filter("contaminated"), "doc_id"
    )
    mixture_rows = mixture_df.collect()
    assert contaminated_ids and mixture_rows
    assert {row.doc_id for row in mixture_rows}.isdisjoint(contaminated_ids)


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_folder(tmp_path, [])).collect() == []


def test_detects_benchmark_item_after_deduplication_removes_its_prefix(spark, tmp_path):
    item = generate_words(-3, 60)
    texts = [
        text(generate_words(1, 50), item[:22]),
        text(generate_words(2, 90_000), item, generate_words(3, 9)),
        text(generate_words(4, 9), item[:22]),
    ]
    rows = [
        (doc_id, content, "xx", "a", len(content), "mine")
        for doc_id, content in enumerate(texts)
    ]
    input_dir = write_folder(tmp_path, rows, item)
    deduplicated_df = corpus_pipeline.cut_repeated_passages(
        spark, spark.read.parquet(f"{input_dir}/documents.parquet"), input_dir
    )
    clean_df = corpus_pipeline.drop_contaminated(
        spark, materialize(deduplicated_df), input_dir
    )
    assert values(clean_df, "doc_id", "text") == [
        (0, texts[0]),
        (2, text(generate_words(4, 9)) + " "),
    ]


def test_language_stage_keeps_unlabelled_texts_and_filters_by_language(
    spark, frame, caplog
):
    rows = [
        (
            n,
            text(
                generate_words(n, 60, "sk ja fø rn ul")
                if n % 2
                else generate_words(n, 60)
            ),
            "ab"[n % 2],
        )
        for n in range(6)
    ]
    labelled_df = frame(schema := "doc_id bigint, text string, lang string", rows)
    unlabelled_df = frame(
        schema,
        [(doc_id, content, None) for doc_id, content, _ in [*rows, (6, "123", None)]],
    )
    assert values(
        corpus_pipeline.keep_known_languages(spark, unlabelled_df, ""), "doc_id"
    ) == list(range(6))
    assert "no language could be learned" in caplog.text

    filtered_df = corpus_pipeline.keep_known_languages(
        spark, unlabelled_df, "", LanguageProfiles.fit(labelled_df), ["b"]
    )
    assert values(filtered_df, "doc_id") == [1, 3, 5]
    with pytest.raises(ValueError, match="nothing was learned of c"):
        corpus_pipeline.keep_known_languages(spark, labelled_df, "", wanted=["b", "c"])
