"""Saved model artifacts: the tree ensemble and its category codes, scaling and PCA components."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from rxcadence.columns import LABEL, ROW_KEY
from rxcadence.models.reduction import PrincipalComponents
from rxcadence.models.sentiment import customer_sentiment, sentiment_feature
from rxcadence.models.trees import Ensemble
from rxcadence.operators.encoding import CategoryCodes
from rxcadence.operators.features import LineFeatures
from rxcadence.sources.outputs import OutputFolder
from rxcadence.sources.tables import OrderData, read_table, create_small_df

CUSTOMER_KEY = ("cust_no",)

_MODEL_CARD = "model_card"
_MODEL_CARD_SCHEMA = "key array<string>, features array<string>, target string"


def save_model_card(
    output: OutputFolder, key_cols: Sequence[str], features: Sequence[str], target: str
) -> None:
    """Write the model's key columns, input features and target to `output`."""
    card_df = create_small_df(
        output.spark, [(list(key_cols), list(features), target)], _MODEL_CARD_SCHEMA
    )
    output.write_table(_MODEL_CARD, card_df)


@dataclass(frozen=True)
class SavedModel:
    """A training job's saved artifacts. Without a model card, a purchase classifier is assumed."""

    folder: OutputFolder
    trees: Ensemble
    key: tuple[str, ...]
    target: str
    codes: CategoryCodes | None
    components: PrincipalComponents | None

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> SavedModel:
        folder = OutputFolder(spark, model_dir)
        trees = Ensemble.from_table(read_table(spark, folder.root, "saved_trees"))
        card = (
            folder.read_table(_MODEL_CARD).first() if folder.has(_MODEL_CARD) else None
        )
        key_cols, features, target = card or (ROW_KEY, trees.features, LABEL)
        codes = (
            CategoryCodes.load(spark, folder.root)
            if folder.has("category_codes")
            else None
        )
        pca = (
            PrincipalComponents.load(spark, folder.root)
            if folder.has("components")
            else None
        )
        # The folder may contain stale components from an earlier job that this model does not use.
        uses_pca = pca is not None and set(features) <= set(pca.names)
        return cls(
            folder, trees, tuple(key_cols), target, codes, pca if uses_pca else None
        )

    def require_key(self, key_cols: Sequence[str]) -> None:
        if self.key != tuple(key_cols):
            raise ValueError(
                f"the model scores one row per {self.key[0]}, not per {key_cols[0]}"
            )

    def line_features(self, data: OrderData, extra_cols: Sequence[str]) -> DataFrame:
        """Return the model inputs for each purchase, plus `extra_cols` from the feature table.

        Categories are encoded with the saved codes. If the model uses PCA, the `scores` array holds
        all component scores.
        """
        self.require_key(ROW_KEY)
        input_cols = (
            self.components.scaling.features if self.components else self.trees.features
        )
        sentiments = None
        if "sentiment" in input_cols:
            sentiment_model = PipelineModel.load(self.folder.current("sentiment_model"))
            sentiments = sentiment_feature(
                customer_sentiment(data.lines, sentiment_model)
            )
        df = LineFeatures.of(data, sentiments).select(
            sorted({*extra_cols, *input_cols})
        )
        df = self.codes.apply(df) if self.codes else df
        return (
            self.components.projected(df, [*extra_cols, "scores"])
            if self.components
            else df
        )
