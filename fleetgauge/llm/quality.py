"""A semi-supervised quality classifier that learns from few labels by co-training (Blum and Mitchell, 1998).

One logistic model uses a page's bag-of-words features. The other uses only the page's metadata: columns such as its
source and language, its size and its layout. In each round both score all unlabelled documents, and each passes its
high-confidence predictions to the other as pseudo-labels. Finally, each view is calibrated on held-out labels, and
their log-odds are summed and calibrated again.

Features are computed once and scored once per round, on the executors. Only the examples needed to fit the two models
are collected to the driver, as samples of configurable size.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, lit, when, xxhash64

from fleetgauge.llm.arrays import parent_indices
from fleetgauge.llm.calibration import PlattScaler, probability
from fleetgauge.llm.frames import bounded_sample, select_text_columns
from fleetgauge.llm.kernels import Columns, map_chunks
from fleetgauge.llm.sparse import SparseLogisticModel, SparseRows
from fleetgauge.llm.words import TokenizedTexts, encode_utf8
from fleetgauge.scaling.lookup import Directory
from fleetgauge.scaling.scratch import Workspace, materialize

_VIEWS = ("content", "metadata")
_VALUE_BUCKETS = 64
# Character classes whose frequencies describe a page's layout. All other bytes fall into one additional class.
_LAYOUT_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".",
    ",;:",
    "!?",
    "\"#$%&'()*+-/<=>@[\\]^_`{|}~",
)
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_LAYOUT_CHAR_CLASSES, 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)
_OTHER_VIEW = {"content": "metadata", "metadata": "content"}
_CALIBRATION_FOLDS = 4
_L2_PENALTY = 0.02


def _build_histograms(
    row_indices: np.ndarray, hashes: np.ndarray, n_rows: int, n_buckets: int
) -> np.ndarray:
    return np.bincount(
        row_indices * n_buckets + (hashes % n_buckets).astype(np.int64),
        minlength=n_rows * n_buckets,
    ).reshape(-1, n_buckets)


def _sqrt_normalize(counts: np.ndarray) -> np.ndarray:
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _content(words: TokenizedTexts, n_buckets: int) -> SparseRows:
    """Return the square root of each text's term frequency per hash bucket, followed by its lexical diversity."""
    n_words = np.maximum(words.counts, 1)
    text_indices = np.arange(len(words.counts))
    flat_indices = parent_indices(words.counts) * n_buckets + (
        words.hashes() % n_buckets
    ).astype(np.int64)
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    rows, buckets = np.divmod(flat_indices, n_buckets)
    ends = np.searchsorted(rows, text_indices, "right")
    values = np.insert(
        np.sqrt(counts / n_words[rows]), ends, np.diff(ends, prepend=0) / n_words
    )
    return SparseRows(
        len(text_indices),
        np.insert(rows, ends, text_indices),
        np.insert(buckets, ends, n_buckets),
        values,
    )


def _extract_metadata_features(
    chunk: pa.RecordBatch, n_words: np.ndarray
) -> SparseRows:
    """Build features from each page's metadata columns, layout and size, independent of its vocabulary."""
    char_classes = (
        np.frombuffer(text.translate(_BYTE_TO_CHAR_CLASS), np.uint8)
        for text in encode_utf8(chunk["text"])
    )
    class_counts = np.array(
        [
            np.bincount(class_ids, minlength=len(_LAYOUT_CHAR_CLASSES) + 1)
            for class_ids in char_classes
        ]
    )
    n_bytes = class_counts.sum(axis=1)
    n_lines = class_counts[:, _LAYOUT_CHAR_CLASSES.index("\n") + 1] + 1
    size_features = (
        np.log1p(n_bytes) / 16,
        np.log1p(n_bytes / n_lines) / 16,
        np.log1p(n_bytes / np.maximum(n_words, 1)) / 4,
    )
    row_indices = parent_indices(chunk["values"].value_lengths().to_numpy())
    value_counts = _build_histograms(
        row_indices, chunk["values"].flatten().to_numpy(), len(chunk), _VALUE_BUCKETS
    )
    return SparseRows.of(
        np.column_stack(
            [value_counts / 4, _sqrt_normalize(class_counts), *size_features]
        ).clip(0, 1)
    )


def _extract_feature_views(chunk: pa.RecordBatch, word_buckets: int) -> Columns:
    """Compute the content and metadata views of each document. Every feature is in [0, 1]."""
    words = TokenizedTexts.lower_cased(chunk["text"])
    return (
        chunk["doc_id"],
        _content(words, word_buckets).stored(),
        _extract_metadata_features(chunk, words.counts).stored(),
    )


def _get_labels(examples: pa.Table) -> np.ndarray:
    return examples["is_good"].to_numpy().astype(bool)


def extract_features(
    documents: DataFrame,
    metadata: Sequence[str] = ("source", "lang"),
    word_buckets: int = 2**18,
) -> DataFrame:
    """Compute and materialize `doc_id` and the `content` and `metadata` feature views of each full document.

    `metadata` lists the columns that the metadata view uses in addition to size and layout. Other columns are ignored.
    Null is treated as a regular value, and null text as empty. Empty input returns no rows.

    Words are hashed into `word_buckets` features. Storage is sparse, at six bytes per nonzero feature.
    """
    metadata_hashes = array(
        *(xxhash64(lit(name), col(name).cast("string")) for name in metadata)
    )
    input_df = select_text_columns(
        documents, metadata_hashes.cast("array<bigint>").alias("values")
    )
    extract_views = partial(_extract_feature_views, word_buckets=word_buckets)
    return materialize(
        map_chunks(
            input_df, extract_views, "doc_id bigint, content binary, metadata binary"
        )
    )


@dataclass(frozen=True)
class QualityModel:
    """A classifier and calibrator for each view, plus a calibrator for their summed log-odds."""

    classifiers: dict[str, SparseLogisticModel]
    calibrations: dict[str, PlattScaler]
    combined: PlattScaler

    @classmethod
    def co_train(
        cls,
        features_df: DataFrame,
        labels: DataFrame,
        rounds: int = 3,
        confidence: float = 0.9,
        max_labelled: int = 10_000,
        exchanged_per_round: int = 1_000,
    ) -> Self:
        """Train on the output of `extract_features` and `labels`, which maps some `doc_id`s to a `quality` of 1 or 0.

        Up to `max_labelled` labelled documents are sampled by hash, and a quarter of them are held out for
        calibration. In each of the `rounds`, each view samples up to `exchanged_per_round` of the unlabelled documents
        for which it predicts either class with a probability of at least `confidence`. The total weight of a view's
        pseudo-labels never exceeds that of the true labels.

        Null ids and labels are ignored, and conflicting labels resolve to the minimum. Duplicate documents count once
        per occurrence. With single-class labels all scores are equal, and with no labels they are 0.5.
        """
        valid_labels = labels.selectExpr(
            "bigint(doc_id) AS doc_id", "boolean(quality) AS is_good"
        ).dropna()
        label_lookup = Directory.store(
            valid_labels.groupBy("doc_id").agg(F.min("is_good").alias("is_good")),
            "doc_id",
        )
        labelled = _collect_sample(
            label_lookup.attach(features_df).select(
                *_VIEWS, _sampling_hash(0), "is_good"
            ),
            max_labelled,
        )
        is_held_out = labelled["draw"].to_numpy() % _CALIBRATION_FOLDS == 0
        train_set = labelled.filter(~is_held_out)
        calibration_set = labelled.filter(is_held_out)
        unlabelled_df = label_lookup.attach(features_df, "left_anti")

        pseudo_labelled = {view: labelled.slice(0, 0) for view in _VIEWS}
        model = cls._fit(train_set, pseudo_labelled, calibration_set)
        for round_number in range(1, rounds + 1):
            new_examples = model._guesses(
                unlabelled_df.select(*_VIEWS, _sampling_hash(round_number)),
                confidence,
                exchanged_per_round,
            )
            for source_view, target_view in _OTHER_VIEW.items():
                pseudo_labelled[target_view] = pa.concat_tables(
                    [pseudo_labelled[target_view], new_examples[source_view]]
                )
            model = cls._fit(train_set, pseudo_labelled, calibration_set)
        return model

    @classmethod
    def _fit(
        cls,
        train_set: pa.Table,
        pseudo_labelled: dict[str, pa.Table],
        calibration_set: pa.Table,
    ) -> Self:
        classifiers, calibrations = {}, {}
        calibration_labels = _get_labels(calibration_set)
        unit_weights = np.ones(len(calibration_set))
        total_log_odds = np.zeros(len(calibration_set))
        for view, pseudo_examples in pseudo_labelled.items():
            examples = pa.concat_tables([train_set, pseudo_examples])
            sample_weights = np.repeat(
                [1, min(1, len(train_set) / max(len(pseudo_examples), 1))],
                [len(train_set), len(pseudo_examples)],
            )
            classifiers[view] = SparseLogisticModel.fit(
                SparseRows.read(examples[view]),
                _get_labels(examples),
                sample_weights,
                _L2_PENALTY,
            )
            raw_log_odds = classifiers[view].log_odds(
                SparseRows.read(calibration_set[view])
            )
            calibrations[view] = PlattScaler.fit(
                raw_log_odds, calibration_labels, unit_weights
            )
            total_log_odds += calibrations[view].log_odds(raw_log_odds)
        return cls(
            classifiers,
            calibrations,
            PlattScaler.fit(total_log_odds, calibration_labels, unit_weights),
        )

    def score(self, features_df: DataFrame) -> DataFrame:
        """Return `doc_id` and the combined and per-view quality probabilities for each row of `extract_features`."""
        return self._judge(features_df, "doc_id").select(
            "doc_id", "score", "content_score", "metadata_score"
        )

    def _guesses(
        self, unlabelled_df: DataFrame, confidence: float, max_rows: int
    ) -> dict[str, pa.Table]:
        """Return up to `max_rows` high-confidence documents per view, pseudo-labelled with that view's prediction.

        A single pass scores all documents for both views. Sampling uses only the predictions, and features are then
        fetched for the sampled rows.
        """

        def pseudo_label(view: str) -> Column:
            score = col(f"{view}_score")
            return when(
                (score >= confidence) | (score <= 1 - confidence), score > 0.5
            ).alias(view)

        with Workspace() as workspace:
            predictions_df = workspace.store(
                self._judge(unlabelled_df, "draw").select(
                    "draw", *map(pseudo_label, _VIEWS)
                )
            )
            samples = {
                view: _collect_sample(
                    predictions_df.select("draw", view).dropna(), max_rows
                )
                for view in _VIEWS
            }
        sample_keys = pa.concat_tables(
            sample.select(["draw"]) for sample in samples.values()
        )
        sample_keys_df = broadcast(
            unlabelled_df.sparkSession.createDataFrame(sample_keys.combine_chunks())
        )
        features = _collect_as_arrow(
            unlabelled_df.join(sample_keys_df, "draw", "left_semi")
            .distinct()
            .select(*_VIEWS, "draw")
        )
        return {
            view: features.take(
                pc.index_in(sample["draw"], features["draw"])
            ).append_column("is_good", sample[view])
            for view, sample in samples.items()
        }

    def _judge(self, features_df: DataFrame, key_column: str) -> DataFrame:
        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                scored = batch.select([key_column])
                total_log_odds = 0
                for view, classifier in self.classifiers.items():
                    log_odds = self.calibrations[view].log_odds(
                        classifier.log_odds(SparseRows.read(batch[view]))
                    )
                    scored = scored.append_column(
                        f"{view}_score", pa.array(probability(log_odds))
                    )
                    total_log_odds += log_odds
                yield scored.append_column(
                    "score",
                    pa.array(probability(self.combined.log_odds(total_log_odds))),
                )

        score_fields = "".join(f"{view}_score double, " for view in self.classifiers)
        return features_df.select(key_column, *_VIEWS).mapInArrow(
            score_batches, f"{key_column} bigint, {score_fields}score double"
        )


def _sampling_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", *_VIEWS).alias("draw")


def _collect_as_arrow(df: DataFrame) -> pa.Table:
    table = df.toArrow()
    return pa.table(table.columns, names=table.column_names)


def _collect_sample(df: DataFrame, max_rows: int) -> pa.Table:
    """Collect a sample of up to `max_rows` rows. Both the rows and their order are deterministic."""
    return _collect_as_arrow(bounded_sample(df, max_rows, "draw"))
