"""Scores toxicity by the per-word log-likelihood ratio between a toxic and a non-toxic language model.

Both Kneser-Ney models are estimated from counts over all examples and stored as a single table of log ratios.
"""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from fleetgauge.llm.arrays import to_list_array, counts_to_offsets
from fleetgauge.llm.calibration import PlattScaler
from fleetgauge.llm.frames import document_key, select_text_columns
from fleetgauge.llm.kernels import Columns, map_chunks
from fleetgauge.llm.kneser_ney import (
    UNITS_PER_NAT,
    Discount,
    get_backoff_keys,
    estimate_log_ratios,
    lookup_bigram_log_ratios,
    encode_bigrams,
)
from fleetgauge.llm.parameters import LocalParameters, ParameterTable
from fleetgauge.scaling.lookup import Directory, lookup
from fleetgauge.scaling.scratch import Workspace

_CALIBRATION_FOLDS = 5
_DEFAULT_TOXIC_RATE = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier holding the models' log `ratios` in backoff form and a default, `rest`, for other words."""

    ratios: ParameterTable
    rest: int
    calibration: PlattScaler = PlattScaler(1.0, 0.0)

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        discount: Discount = Discount(),
        calibrate: bool = True,
    ) -> Self:
        """Train on all `documents` whose `doc_id` has a `toxic` value of 1 or 0 in `labels`.

        Words are lowercased runs of letters and digits. Each bigram counts once per example, and examples are
        deduplicated by text. Null IDs and labels are ignored, and conflicting labels resolve to toxic. If `calibrate`
        is set, a fifth of the texts are held out by hash; in that case, every text scores 0.1 if there are no examples.
        """
        is_holdout = (pmod("content", lit(_CALIBRATION_FOLDS)) == 0) & lit(calibrate)
        with Workspace() as workspace:
            examples = workspace.store(_build_training_examples(documents, labels))
            ratios, default_ratio = estimate_log_ratios(
                _count_bigrams(examples.filter(~is_holdout)), discount, workspace
            )
            model = cls(ParameterTable.store(ratios), default_ratio)
            if not calibrate:
                return model
            holdout_scores = model._log_ratios(examples.filter(is_holdout)).select(
                "log_ratio", "is_toxic"
            )
            return replace(
                model,
                calibration=PlattScaler.fit_table(holdout_scores, _DEFAULT_TOXIC_RATE),
            )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each document's `doc_id`, the `log_ratio` of its full text in nats per word, and its `score`.

        The score is the calibrated probability that the text is toxic, and depends only on the text. Null text is
        scored as an empty string, using just the end token, and long text is never truncated. Rows are deduplicated,
        empty input returns no rows, and extra columns are ignored.
        """
        ratios = self._log_ratios(
            select_text_columns(documents, xxhash64("text").alias("content"))
        ).distinct()
        return ratios.select(
            "doc_id",
            "log_ratio",
            self.calibration.probability(col("log_ratio")).alias("score"),
        )

    def _log_ratios(self, texts: DataFrame) -> DataFrame:
        default_ratio = self.rest

        def get_required_keys(chunk: pa.Array) -> np.ndarray:
            return np.concatenate(get_backoff_keys(encode_bigrams(chunk)[0]))

        def compute_mean_log_ratio(
            chunk: pa.Array, ratios: LocalParameters
        ) -> np.ndarray:
            bigrams, offsets = encode_bigrams(chunk)
            sums = np.diff(
                counts_to_offsets(
                    lookup_bigram_log_ratios(bigrams, ratios.get, default_ratio)
                )[offsets]
            )
            return sums / np.diff(offsets) / UNITS_PER_NAT

        return self.ratios.evaluate(
            texts, get_required_keys, compute_mean_log_ratio, "log_ratio"
        )


def _build_training_examples(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return labelled texts with `is_toxic` and a `content` hash. Each text appears in `n_rows` rows, usually one."""
    texts = select_text_columns(documents, document_key().alias("example"))
    valid_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "boolean(toxic) AS is_toxic"
    ).dropna()
    unique_examples = (
        lookup(
            texts.drop("text"),
            valid_labels.groupBy("doc_id").agg(F.max("is_toxic").alias("is_toxic")),
            "doc_id",
        )
        .groupBy("example", "is_toxic")
        .count()
        .groupBy("example.content")
        .agg(F.min("example"), F.max("is_toxic"), min_by("count", "example"))
        .toDF("content", "example", "is_toxic", "n_rows")
    )
    labelled = Directory.store(unique_examples.drop("content"), "example").attach(texts)
    return labelled.select("doc_id", "example.content", "is_toxic", "n_rows", "text")


def _count_bigrams(examples: DataFrame) -> DataFrame:
    """Count the `toxic` and non-toxic (`ordinary`) examples that contain each bigram (`pair`)."""

    def extract_bigrams(chunk: pa.RecordBatch) -> Columns:
        return (
            chunk["is_toxic"],
            chunk["n_rows"],
            to_list_array(*encode_bigrams(chunk["text"])),
        )

    return (
        map_chunks(
            examples.select("is_toxic", "n_rows", "text"),
            extract_bigrams,
            "yes boolean, n bigint, pairs array<bigint>",
        )
        .select("yes", "n", explode(array_distinct("pairs")).alias("pair"))
        .groupBy("pair")
        .agg(
            expr("rint(sum(int(yes) / n)) AS toxic"),
            expr("rint(sum(int(NOT yes) / n)) AS ordinary"),
        )
    )
