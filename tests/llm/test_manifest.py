"""Tests that stored manifests produce the same proofs as full Merkle trees and detect every change."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from fleetgauge.llm.manifest import ManifestSpec, Manifest
from fleetgauge.llm.merkle import TreeConfig, compute_root_from_proof
from tests.builders import values
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS
from tests.llm.merkle_trees import build_manifest_entries, folded, compute_leaf_hash

DOC_COUNTS_BY_LANG = {
    None: 3,
    "": 1,
    "de": 2,
    "en": 131,
    "fr": 64,
    "nl": 65,
    "￮": 8,
    "😀": 9,
}


def make_document(
    doc_id: int | None, lang: str | None = "en", **overrides: object
) -> dict:
    return {
        "doc_id": doc_id,
        "text": f"text {doc_id}",
        "lang": lang,
        "source": "web",
        "n_chars": 6,
    } | overrides


def make_edge_case_documents() -> list[dict]:
    langs = [lang for lang, count in DOC_COUNTS_BY_LANG.items() for _ in range(count)]
    rows = [make_document(i * 7919 % 1000 - 500, lang) for i, lang in enumerate(langs)]
    rows += [
        make_document(2000 + i, "odd", text=content, source=None, n_chars=None)
        for i, content in enumerate(EDGE_CASE_TEXTS)
    ]
    return [
        *rows,
        *[rows[10]] * 20,
        make_document(None),
        make_document(None, text="other"),
        make_document(2000, "odd"),
    ]


def proven(proofs_df: DataFrame) -> list[tuple]:
    return sorted(
        (
            (*row[:4], [tuple(step) for step in row.proof])
            for row in proofs_df.collect()
        ),
        key=str,
    )


@pytest.mark.parametrize(
    "shape", [TreeConfig(), TreeConfig(2, 3), TreeConfig(3, 2)], ids=str
)
def test_proofs_match_reference_merkle_trees(frame, configure, output, shape):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = make_edge_case_documents()
    manifest = Manifest.build(
        frame(f"{DOCUMENT_SCHEMA}, digest int, tree int", rows), output, shape=shape
    )
    expected = build_manifest_entries(rows, shape.arity)
    assert proven(manifest.proofs()) == sorted(expected, key=str)
    assert manifest.root() == expected[0][3]
    assert set(values(manifest.subroots(), "subroot")) == {
        entry[2] for entry in expected
    }


def test_stores_levels_at_stride_and_builds_proofs_from_relevant_subtrees(
    spark, frame, output
):
    rows = [make_document(doc_id) for doc_id in range(100)] + [make_document(100, "de")]
    Manifest.build(frame(DOCUMENT_SCHEMA, rows), output, shape=TreeConfig(stride=3))
    counts_by_level = {
        level.name: spark.read.parquet(str(level)).count()
        for level in Path(output, "documents").iterdir()
    }
    assert counts_by_level == {
        "level-000": 101,
        "level-003": 14,
        "level-006": 3,
        "level-009": 2,
    }

    reopened = Manifest.open(spark, output)
    proofs_df = reopened.proofs(
        frame("doc_id int", [(17,), (17,), (99,), (555,), (None,)])
    )
    assert proven(proofs_df) == sorted(
        (entry for entry in build_manifest_entries(rows) if entry[0] in (17, 99)),
        key=str,
    )
    assert (
        values(proofs_df.select(compute_root_from_proof("leaf", "proof")))
        == [reopened.root()] * 2
    )
    pruned = reopened.documents.around(
        reopened.documents.tiers[0].filter("doc_id = 17")
    )
    assert [tier.count() for tier in pruned.tiers] == [8, 8, 2, 1]
    with pytest.raises(FileExistsError):
        Manifest.build(frame(DOCUMENT_SCHEMA, rows), output)


def test_audit_detects_changed_missing_and_added_documents(frame, output):
    rows = [make_document(doc_id) for doc_id in range(8)] + [
        make_document(7, text="same id"),
        make_document(None),
    ]
    changes = [
        {"text": "text 0 "},
        {"lang": "de"},
        {"n_chars": None},
        {"source": "we", "lang": "ben"},
    ]
    changed_rows = [row | change for row, change in zip(rows, changes, strict=False)]
    updated_df = frame(
        f"{DOCUMENT_SCHEMA}, verified int",
        [*changed_rows, *rows[5:], rows[6], make_document(50)],
    )
    manifest = Manifest.build(frame(DOCUMENT_SCHEMA, rows), output)

    proofs = {doc_id: proof for doc_id, *_, proof in build_manifest_entries(rows)}
    assert values(
        manifest.audit(updated_df).drop("proof"), "doc_id", "folded_root", "verified"
    ) == [
        *(
            (
                row["doc_id"],
                folded(compute_leaf_hash(row), proofs[row["doc_id"]]),
                False,
            )
            for row in changed_rows
        ),
        (4, None, False),
        *((row["doc_id"], manifest.root(), True) for row in rows[5:]),
    ]
    assert values(manifest.unlisted(updated_df), "doc_id") == [0, 1, 2, 3, 50]


def test_root_is_leaf_hash_for_single_document_and_none_for_empty_input(
    spark, frame, tmp_path
):
    single_doc_manifest = Manifest.build(
        frame(DOCUMENT_SCHEMA, [make_document(1)]), f"{tmp_path}/lone"
    )
    assert proven(single_doc_manifest.proofs()) == [
        (1, *[compute_leaf_hash(make_document(1))] * 3, [])
    ]
    spec = ManifestSpec(("doc_id", "text"), "source")
    empty_manifest = Manifest.build(
        frame(DOCUMENT_SCHEMA, []), f"{tmp_path}/empty", spec
    )
    assert (empty_manifest.coverage, empty_manifest.root()) == (spec, None)
    assert (
        empty_manifest.audit(frame(DOCUMENT_SCHEMA, [make_document(1)])).collect() == []
    )


@pytest.mark.parametrize("sizes", [(1, 8), (2, 0), (16, 4)])
def test_rejects_out_of_range_subtree_width(sizes):
    with pytest.raises(ValueError, match="arity"):
        TreeConfig(*sizes)
