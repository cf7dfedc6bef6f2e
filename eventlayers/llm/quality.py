"""A quality classifier that is co-trained on two views of a document (Blum and Mitchell, 1998).

One logistic model uses content features and the other uses metadata features. Both are first trained on
the labelled rows. In each co-training round, both score every unlabelled document, and each adds a quota
of high-confidence pseudo-labels to the other's training set. Each view is calibrated on a holdout set,
which is also used to fit a final logistic model that combines the two.

Features are computed and scored in Spark. Only the bounded training sets are collected to the driver.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    avg,
    broadcast,
    col,
    count_if,
    lit,
    struct,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType, DoubleType

from eventlayers.functions.json_text import typed_literal
from eventlayers.llm import arrays
from eventlayers.llm.corpus import select_keyed_texts, text_or_empty
from eventlayers.llm.quality_views import (
    extract_content_features,
    extract_metadata_features,
)
from eventlayers.llm.tasks import (
    Columns,
    bottom_k_sample,
    map_texts,
    ship_library,
    slice_batch,
    stage,
)
from eventlayers.operators.keys import aggregate_by_key
from eventlayers.scratch import scratch_scope
from eventlayers.sources import filesystem

VIEWS = ("content", "metadata")

_STUDENT_VIEW = dict(zip(VIEWS, reversed(VIEWS)))
_HOLDOUT_DIVISOR = 4
_PSEUDO_LABEL_WEIGHT = 0.5


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class LogisticModel:
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        x: np.ndarray,
        y: np.ndarray,
        sample_weight: np.ndarray | float = 1.0,
        prior: float = 0.0,
    ) -> Self:
        """Fit by Newton's method with an L2 penalty centred on `prior`. With no rows, the weights equal `prior`."""
        x = np.column_stack([x, np.ones(len(x))])
        prior_mean = np.append(np.full(x.shape[1] - 1, prior), 0.0)
        penalty = np.append(np.full(x.shape[1] - 1, 0.5), 0.05)

        def loss(theta: np.ndarray) -> float:
            log_loss = np.logaddexp(0, x @ theta) - y * (x @ theta)
            return (
                np.sum(sample_weight * log_loss)
                + penalty @ (theta - prior_mean) ** 2 / 2
            )

        theta = prior_mean
        while True:
            p = _sigmoid(x @ theta)
            gradient = x.T @ (sample_weight * (p - y)) + penalty * (theta - prior_mean)
            step = np.linalg.solve(
                (x.T * (sample_weight * p * (1 - p))) @ x + np.diag(penalty), gradient
            )
            prev_loss = loss(theta)
            while (new_loss := loss(theta - step)) > prev_loss:
                step /= 2
            theta = theta - step
            if prev_loss - new_loss < 1e-8:
                return cls(theta[:-1], float(theta[-1]))

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return x @ self.weights + self.bias

    def log_odds_of(self, features_col: str) -> Column:
        weights = typed_literal(self.weights.tolist(), ArrayType(DoubleType()))
        products = zip_with(features_col, weights, lambda value, weight: value * weight)
        return aggregate(products, lit(self.bias), lambda acc, product: acc + product)

    def calibrated(self, x: np.ndarray, y: np.ndarray) -> Self:
        """Return a copy of this model calibrated with Platt scaling on holdout data."""
        scaling = LogisticModel.fit(self.log_odds(x)[:, None], y, prior=1.0)
        return LogisticModel(
            self.weights * scaling.weights[0],
            float(self.bias * scaling.weights[0] + scaling.bias),
        )


@dataclass(frozen=True)
class QualityModel:
    """The calibrated per-view models, the model that combines them, and per-round counts of pseudo-labels received."""

    views: dict[str, LogisticModel]
    combination: LogisticModel
    exchanged: list[dict[str, int]]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a single small JSON file so that later crawls can be scored without retraining."""
        filesystem.write_text(
            spark, path, json.dumps(asdict(self), default=np.ndarray.tolist)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model. It reproduces the original model's scores exactly."""

        def parse_model(fields: dict) -> LogisticModel:
            return LogisticModel(np.array(fields["weights"]), fields["bias"])

        saved = json.loads(filesystem.read_text(spark, path))
        models = {view: parse_model(saved["views"][view]) for view in VIEWS}
        return cls(models, parse_model(saved["combination"]), saved["exchanged"])

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return each row's `doc_id`, `score` (the probability of high quality), per-view scores and `kept` flag.

        Null texts are scored as empty strings, and texts are never truncated. A null source or language
        does not contribute to the score, and a null `n_chars` falls back to the text size. Rows are scored
        independently, so duplicates and null ids need no special handling. `threshold` is inclusive.
        """
        scored = docs.select("doc_id", self._scores(docs).alias("scores"))
        return scored.select(
            "doc_id", "scores.*", (col("scores.score") >= threshold).alias("kept")
        )

    def filter(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that `score` marks as `kept`, with all their columns. Requires no shuffle."""
        return docs.filter(self._scores(docs)["score"] >= threshold)

    def _scores(self, docs: DataFrame) -> Column:
        names = ["score", *(f"{view}_score" for view in VIEWS)]

        @arrow_udf(", ".join(f"{name} double" for name in names))
        def predict_proba(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                chunks = slice_batch(pa.RecordBatch.from_struct_array(batch), ["text"])
                log_odds = np.concatenate(
                    [self._log_odds(_extract_features(chunk)) for chunk in chunks]
                )
                yield pa.StructArray.from_arrays(list(_sigmoid(log_odds.T)), names)

        ship_library(docs.sparkSession)
        return predict_proba(struct(text_or_empty().alias("text"), *_metadata()))

    def _log_odds(self, features: dict[str, np.ndarray]) -> np.ndarray:
        view_log_odds = _log_odds_by_view(self.views, features)
        return np.column_stack(
            [self.combination.log_odds(view_log_odds), view_log_odds]
        )


def co_train(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 20_000,
    exchanges: int = 3,
    quota: int = 1000,
    confidence: float = 0.9,
    seed: int = 0,
) -> QualityModel:
    """Co-train a model on `labels` (`doc_id`, `quality` 0 or 1) and the unlabelled rows of `docs`.

    Training uses a seeded sample of at most `max_labelled` labelled texts, a quarter of which is held out.
    In each of `exchanges` rounds, each view pseudo-labels up to `quota` new documents, capped at the size
    of the labelled training set. They are sampled from the predictions that meet `confidence`, preserving
    the class ratio of the labels.

    Null labels and labels for unknown ids are ignored, and labels for the same text are averaged. With no
    labels every score is 0.5, so all rows are kept. With only one class, scores are biased towards it.
    """
    with scratch_scope(docs.sparkSession):
        features = _build_feature_table(docs, labels, seed)
        labelled = features.filter(col("label").isNotNull())
        labelled = bottom_k_sample(labelled, labelled.count(), max_labelled).toArrow()
        is_holdout = labelled["draw"].to_numpy() % _HOLDOUT_DIVISOR == 0
        holdout, train = labelled.filter(is_holdout), labelled.filter(~is_holdout)
        holdout_labels, train_sets = holdout["label"].to_numpy(), {
            view: train for view in VIEWS
        }
        holdout = {view: _feature_matrix(holdout, view) for view in VIEWS}

        def fit_view(view: str) -> LogisticModel:
            sample_weight = np.where(
                np.arange(len(train_sets[view])) < len(train), 1.0, _PSEUDO_LABEL_WEIGHT
            )
            model = LogisticModel.fit(
                _feature_matrix(train_sets[view], view),
                train_sets[view]["label"].to_numpy(),
                sample_weight,
            )
            return model.calibrated(holdout[view], holdout_labels)

        models, pseudo_label_counts = {view: fit_view(view) for view in VIEWS}, []
        unlabelled, quota = features.filter(col("label").isNull()), min(
            quota, len(train)
        )
        num_positive = round(quota * train["label"].to_numpy().mean()) if quota else 0
        for _ in range(exchanges if quota else 0):
            pseudo_labels = _select_pseudo_labels(
                unlabelled,
                models,
                {1.0: num_positive, 0.0: quota - num_positive},
                confidence,
            )
            new_rows = {
                view: pseudo_labels.filter(pc.equal(pseudo_labels["pupil"], view)).drop(
                    "pupil"
                )
                for view in VIEWS
            }
            train_sets = {
                view: pa.concat_tables(
                    [train_sets[view], new_rows[view].cast(train.schema)]
                )
                for view in VIEWS
            }
            models = {view: fit_view(view) for view in VIEWS}
            pseudo_label_counts.append({view: len(new_rows[view]) for view in VIEWS})
            used_keys = docs.sparkSession.createDataFrame(
                pseudo_labels.select(["draw"])
            )
            unlabelled = unlabelled.join(broadcast(used_keys), "draw", "anti")
    return QualityModel(
        models,
        LogisticModel.fit(
            _log_odds_by_view(models, holdout), holdout_labels, prior=0.5
        ),
        pseudo_label_counts,
    )


def _metadata() -> list[Column]:
    column_types = {"source": "string", "lang": "string", "n_chars": "long"}
    return [col(name).cast(dtype).alias(name) for name, dtype in column_types.items()]


def _extract_features(docs: pa.RecordBatch) -> dict[str, np.ndarray]:
    return {
        "content": extract_content_features(docs["text"]),
        "metadata": extract_metadata_features(docs),
    }


def _extract_feature_columns(docs: pa.RecordBatch) -> Columns:
    row_offsets = np.arange(docs.num_rows + 1)
    features = {
        view: arrays.to_list_array(x.reshape(-1), row_offsets * x.shape[1])
        for view, x in _extract_features(docs).items()
    }
    return features | {"doc_id": docs["doc_id"], "text_key": docs["text_key"]}


def _build_feature_table(docs: DataFrame, labels: DataFrame, seed: int) -> DataFrame:
    """Return the features and label of each distinct text, so that duplicates cannot dominate a sample."""
    schema = "doc_id long, text_key long, content array<float>, metadata array<float>"
    features = map_texts(
        select_keyed_texts(docs, *_metadata()), _extract_feature_columns, schema
    )
    doc_labels = aggregate_by_key(
        labels,
        ["doc_id"],
        avg((col("quality").cast("int") > 0).cast("double")).alias("label"),
    )
    deduplicated = (
        features.join(doc_labels, "doc_id", "left")
        .groupBy(xxhash64(lit(seed), "text_key").alias("draw"))
        .agg(*(F.min(view).alias(view) for view in VIEWS), avg("label").alias("label"))
    )
    return stage(deduplicated)


def _select_pseudo_labels(
    unlabelled: DataFrame,
    models: dict[str, LogisticModel],
    quotas: dict[float, int],
    confidence: float,
) -> pa.Table:
    """Sample each view's high-confidence predictions as pseudo-labels. `pupil` names the view to train on them."""
    margin = math.log(confidence / (1 - confidence))
    conditions = {
        (view, label): model.log_odds_of(view) * (2 * label - 1) >= margin
        for view, model in models.items()
        for label in quotas
    }
    counts = unlabelled.agg(*map(count_if, conditions.values())).first()
    samples = [
        bottom_k_sample(unlabelled.filter(is_confident), count, quotas[label]).select(
            "draw",
            *VIEWS,
            lit(label).alias("label"),
            lit(_STUDENT_VIEW[view]).alias("pupil"),
        )
        for ((view, label), is_confident), count in zip(conditions.items(), counts)
    ]
    return reduce(DataFrame.union, samples).toArrow()


def _feature_matrix(table: pa.Table, view: str) -> np.ndarray:
    dummy_batch = pa.record_batch(
        {"text": [""], "source": [""], "lang": [""], "n_chars": [0]}
    )
    return (
        table[view]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _extract_features(dummy_batch)[view].shape[1])
    )


def _log_odds_by_view(
    models: dict[str, LogisticModel], features: dict[str, np.ndarray]
) -> np.ndarray:
    return np.column_stack([models[view].log_odds(features[view]) for view in VIEWS])
