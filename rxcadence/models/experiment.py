"""Shared workflow for model jobs: dataset splits, model persistence and standard reports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxcadence.columns import LABEL, ROW_KEY
from rxcadence.models.boosting import PATIENCE, Fit, Fitted, fit_model
from rxcadence.models.growth import Setting
from rxcadence.models.losses import LogisticLoss, Loss
from rxcadence.models.reduction import PrincipalComponents
from rxcadence.models.saved import CUSTOMER_KEY, save_model_card
from rxcadence.models.search import Ranking, rank_on_hold_out
from rxcadence.models.shapley import explain, summarize_attributions
from rxcadence.models.shards import ShardedRows
from rxcadence.models.trees import Ensemble, gain_importance
from rxcadence.operators.metrics import class_metrics, compute_exact_auc
from rxcadence.operators.training import LABELLED_ROW_COLUMNS, build_training_table
from rxcadence.sources.outputs import OutputFolder
from rxcadence.sources.tables import OrderData, create_small_df
from rxcadence.sources.workspace import materialize

TRAIN_PART, VALIDATION_PART = 0, 1
TRAIN_ROWS, ALL_ROWS = "split = 'train'", "true"


@dataclass(frozen=True)
class Experiment:
    """A numeric dataset `rows` with a `split` column, and the output folder for its artifacts.

    The unsupervised steps, category encoding and PCA, are fitted on rows matching `learn_where`.
    """

    rows: DataFrame
    features: Sequence[str]
    output: OutputFolder
    label: str = LABEL
    key: Sequence[str] = ROW_KEY
    learn_where: str = TRAIN_ROWS

    @classmethod
    def on_activity(
        cls,
        data: OrderData,
        output: OutputFolder,
        customer_features: DataFrame | None = None,
        learn_where: str = TRAIN_ROWS,
    ) -> Experiment:
        """Create an experiment from order features, split by customer, with categories encoded."""
        table = build_training_table(
            data,
            output,
            split=True,
            learn_where=learn_where,
            customer_features=customer_features,
        )
        df = materialize(table.rows.drop("transaction_dte"))
        return cls(df, table.features, output, learn_where=learn_where)

    def of(self, *splits: str) -> DataFrame:
        return self.rows.filter(F.col("split").isin(*splits))

    def reduced(self, n_components: int) -> Experiment:
        """Fit and save PCA, and return a copy projected onto the top `n_components` components."""
        pca = PrincipalComponents.fit(
            self.rows.filter(self.learn_where), self.features
        ).leading(n_components)
        pca.save(self.output)
        projected_df = materialize(
            pca.projected(self.rows, (*LABELLED_ROW_COLUMNS, "split"))
        )
        return replace(self, rows=projected_df, features=pca.names)

    def train(
        self, setting: Setting, stop_early: bool = False, loss: Loss = LogisticLoss
    ) -> tuple[Ensemble, DataFrame]:
        """Fit and save a model. Also returns its learning curve, with one row per tree."""
        with self._sharded() as sharded:
            return self._train(sharded, setting, stop_early, loss)

    def search(
        self, settings: Sequence[Setting], refit: bool
    ) -> tuple[Ensemble, Ranking]:
        """Rank settings by validation ROC AUC and save the best model, retraining it if `refit`."""
        with self._sharded() as sharded:
            ranking, model = rank_on_hold_out(sharded, settings, VALIDATION_PART)
            if refit:
                return (
                    self._train(sharded, ranking.best, True, LogisticLoss)[0],
                    ranking,
                )
        self.save_model(model, ranking.best)
        return model, ranking

    def save_model(self, model: Ensemble, setting: Setting) -> None:
        """Save the trees, model card, hyperparameters and top ten features by gain."""
        spark = self.output.spark
        trees_df = self.output.write_table(
            "saved_trees", model.to_table(spark).coalesce(1)
        )
        save_model_card(self.output, self.key, self.features, self.label)
        params = ((name, float(value)) for name, value in asdict(setting).items())
        params_df = create_small_df(spark, params, "name string, value double")
        self.output.write_report("setting", params_df)
        self.output.write_report("top_features", gain_importance(trees_df))

    def report_auc(self, scored_df: DataFrame, score_col: str) -> None:
        holdout_df = scored_df.filter("split <> 'train'")
        self.output.write_report(
            "roc_auc", compute_exact_auc(holdout_df, ["split"], score_col, self.label)
        )

    def report_classes(
        self, scored_df: DataFrame, prediction: Column, label_col: str = LABEL
    ) -> None:
        metrics = class_metrics(
            scored_df.filter("split <> 'train'"), ["split"], prediction, label_col
        )
        self.output.write_report("class_metrics", metrics)

    def report_attributions(
        self, model: Ensemble, split: str, background_split: str | None
    ) -> None:
        """Rank features by SHAP value on `split`, relative to a background split or training cover."""
        background_df = self.of(background_split) if background_split else None
        attributions = explain(model, self.of(split), self.key, background_df)
        self.output.write_report(
            "attribution_summary", summarize_attributions(attributions)
        )

    def _sharded(self) -> ShardedRows:
        """Shard the train and validation splits. The test split is never used for fitting."""
        return ShardedRows(
            self.of("train", "validation"),
            self.features,
            self.label,
            self.key,
            part=f"if(split = 'train', {TRAIN_PART}, {VALIDATION_PART})",
            binning_part=TRAIN_PART,
            alike=[name for name in CUSTOMER_KEY if name in self.rows.columns],
        )

    def _train(
        self, sharded: ShardedRows, setting: Setting, stop_early: bool, loss: Loss
    ) -> tuple[Ensemble, DataFrame]:
        patience = PATIENCE if stop_early else None
        fitted = fit_model(
            sharded, Fit(setting, loss, VALIDATION_PART, patience, score_train=True)
        )
        model = fitted.model(sharded)
        curve = self._curve(fitted)
        self.save_model(model, setting)
        self.output.write_report("learning_curve", curve)
        return model, curve

    def _curve(self, fitted: Fitted) -> DataFrame:
        curves = {"train": fitted.train_curve, "validation": fitted.held_out_curve}
        columns = [
            (split, metric) for metric in fitted.fit.loss.MEASURES for split in curves
        ]
        best_n_trees = fitted.best_size()
        rows = (
            (
                n_trees,
                *(curves[split][n_trees].get(metric) for split, metric in columns),
                n_trees == best_n_trees,
            )
            for n_trees in fitted.held_out_curve
        )
        fields = ", ".join(f"{split}_{metric} double" for split, metric in columns)
        return create_small_df(
            self.output.spark, rows, f"round_no int, {fields}, is_best boolean"
        )
