"""Pipeline estimators that train classifiers.

Training data must have finite features and, except for the multinomial model, binary (0/1) labels.
"""

from __future__ import annotations

from dataclasses import dataclass, fields
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from tallywick.functions.columns import as_column, as_columns
from tallywick.functions.numeric import all_finite
from tallywick.models.boosting import BoostedTrees, BoostingParams, fit_boosted_trees
from tallywick.models.bundling import MAX_DUMMIES, BundledBinning, BundleLayout
from tallywick.models.forest import ROWS_PER_TASK, Forest, ForestSettings, fit_forest
from tallywick.models.linear import LinearModel, Scaling
from tallywick.models.logistic import (
    MultinomialModel,
    compute_block_moments,
    fit_logistic,
    fit_multinomial,
)
from tallywick.models.pca import PrincipalComponents
from tallywick.models.svm import (
    NUM_LANDMARKS,
    Kernel,
    KernelFeatures,
    KernelModel,
    SvmSettings,
    sample_landmarks,
    fit_svm_models,
)
from tallywick.models.trees import BinnedTree, Binning, Tree, TreeSettings, fit_trees
from tallywick.models.voting import (
    BaggedModel,
    BaggingSettings,
    WeightedVote,
    fit_adaboost,
    fit_bagged,
)
from tallywick.operators.blocks import Blocks, score_column
from tallywick.operators.encoding import OneHotEncoder
from tallywick.operators.evaluation import predicted
from tallywick.operators.moments import compute_moments
from tallywick.pipelines.persistence import FittedStage
from tallywick.pipelines.steps import NamedParam, KeywordEstimator

Settings = TypeVar("Settings")


@dataclass(frozen=True)
class SeparatingMargin:
    """Wrapper for a model that is scored by its margin. A positive margin predicts label 1."""

    model: LinearModel | KernelModel


@dataclass(frozen=True)
class DummyTrees:
    """Boosted trees whose inputs are the numeric features followed by the one-hot features from ``encoder``."""

    encoder: OneHotEncoder
    model: BoostedTrees


_MODEL_TYPES = (
    BaggedModel,
    BinnedTree,
    BoostedTrees,
    Forest,
    LinearModel,
    MultinomialModel,
    WeightedVote,
)
_COMPONENT_TYPES = DummyTrees, Kernel, KernelModel, BundleLayout, SeparatingMargin, Tree
_PREPROCESSOR_TYPES = (
    Binning,
    BundledBinning,
    KernelFeatures,
    OneHotEncoder,
    PrincipalComponents,
    Scaling,
)


class FittedClassifier(FittedStage):
    """Fitted stage that adds ``score`` (the positive-class probability or vote, or the margin) and ``prediction``.

    Both are null if any numeric feature is null or non-finite. For a multinomial model, the score is an
    array of class probabilities and the prediction is the most probable class.
    """

    state_types = (*_MODEL_TYPES, *_COMPONENT_TYPES, *_PREPROCESSOR_TYPES)

    def _transform(self, df: DataFrame) -> DataFrame:
        self._require_columns(df)
        if isinstance(self.fitted, MultinomialModel):
            prediction = self.fitted.likeliest("score")
        else:
            prediction = predicted(
                "score",
                0.0 if isinstance(self.fitted, SeparatingMargin) else 0.5,
                strict=True,
            )
        return self._scored(df.drop("score")).withColumn("prediction", prediction)

    def _scored(self, df: DataFrame) -> DataFrame:
        match self.fitted:
            case Forest():
                return self.fitted.score(df, self.columns, "score")
            case DummyTrees(encoder, model):
                encoded_df = encoder.transform_sparse(
                    df.withColumn("_texts", struct(*as_columns(encoder.levels)))
                )
                scored_df = encoded_df.withColumn(
                    "score", score_column(model.probabilities, self.columns)
                )
                return scored_df.withColumns(
                    {name: col("_texts")[name] for name in encoder.levels}
                ).drop("_texts")
        return df.withColumn("score", self._score())

    def _score(self) -> Column:
        match self.fitted:
            case LinearModel():
                return when(
                    all_finite(self.columns), self.fitted.probability(self.columns)
                )
            case SeparatingMargin(LinearModel() as model):
                return when(all_finite(self.columns), model.margin(self.columns))
            case SeparatingMargin(model):
                return score_column(model.margins, self.columns)
            case WeightedVote():
                return score_column(self.fitted.votes, self.columns)
        return score_column(
            self.fitted.probabilities,
            self.columns,
            isinstance(self.fitted, MultinomialModel),
        )


class _Classifier(KeywordEstimator):
    features = NamedParam("the numeric input columns")
    label = NamedParam("the column to predict", "label")
    key = NamedParam(
        "a column of whole numbers that tells the rows apart, for models that draw rows at random"
    )

    def _blocks(self, df: DataFrame) -> Blocks:
        return Blocks(df, self.settings.features, **self._fields())

    def _fields(self) -> dict[str, Column]:
        return {"y": as_column(self.settings.label), "key": as_column(self._key())}

    def _key(self) -> str:
        if self.settings.key is None:
            raise ValueError(f"a {type(self).__name__} needs a key")
        return self.settings.key

    def _chosen(self, settings_cls: type[Settings]) -> Settings:
        """Build a ``settings_cls`` instance from the stage params that match its fields."""
        return settings_cls(
            **{
                field.name: self.getOrDefault(field.name)
                for field in fields(settings_cls)
                if self.hasParam(field.name)
            }
        )

    def _fit(self, df: DataFrame) -> FittedClassifier:
        return FittedClassifier(self._train(df), self.settings.features)


class LogisticClassifier(_Classifier):
    """Logistic regression for binary labels, or for arbitrary integer labels if ``multinomial`` is set."""

    penalty = NamedParam(
        "the weight of half the summed squared coefficients beside the summed loss", 1.0
    )
    multinomial = NamedParam("whether every class gets a probability", False)

    def _train(self, df: DataFrame) -> LinearModel | MultinomialModel:
        features = self.settings.features
        label = self.settings.label
        penalty = self.settings.penalty
        if self.settings.multinomial:
            return fit_multinomial(
                df,
                features,
                label,
                Scaling.centred(compute_moments(df, features)),
                len(features),
                penalty,
            )
        return fit_logistic(df, features, label, penalty=penalty)


class BaggedLogisticClassifier(_Classifier):
    """Bagging ensemble that averages logistic models trained on bootstrap samples of rows and features."""

    members = NamedParam("the number of models", 200)
    feature_share = NamedParam(
        "how many features a model draws, as a share of all", 0.7
    )
    row_share = NamedParam("how many rows a model draws, as a share of all", 0.8)
    seed = NamedParam("the seed of the draws", 42)

    def _train(self, df: DataFrame) -> BaggedModel:
        params = self.settings
        features_per_model = max(1, int(params.feature_share * len(params.features)))
        with self._blocks(df) as blocks:
            scaling = Scaling.centred(*compute_block_moments(blocks))
            return fit_bagged(
                blocks,
                scaling,
                [
                    BaggingSettings(
                        params.members,
                        features_per_model,
                        params.row_share,
                        seed=params.seed,
                    )
                ],
            )[0]


class AdaBoostClassifier(_Classifier):
    """AdaBoost ensemble of logistic models on standardised features. Each round upweights misclassified rows."""

    members = NamedParam("the most models", 100)

    def _train(self, df: DataFrame) -> WeightedVote:
        with Blocks(df, self.settings.features, y=self.settings.label) as blocks:
            return fit_adaboost(
                blocks,
                Scaling.standard(*compute_block_moments(blocks)),
                self.settings.members,
            )[0]


class TreeClassifier(_Classifier):
    """Shallow decision tree that splits on quantile bin boundaries."""

    max_depth = NamedParam("the most splits on a path", 4)
    criterion = NamedParam("'gini' or 'entropy'", "gini")
    splitter = NamedParam(
        "'best', or 'random' for one random threshold per feature and node", "best"
    )

    def _train(self, df: DataFrame) -> BinnedTree:
        binning = Binning.fit(df, self.settings.features)
        with binning.blocks(
            df, self.settings.features, y=self.settings.label
        ) as blocks:
            return BinnedTree(
                binning, *fit_trees(blocks, binning, [self._chosen(TreeSettings)])
            )


class ForestClassifier(_Classifier):
    """Random forest. By default, trees grow until their leaves are pure."""

    trees = NamedParam("the number of trees", ForestSettings.trees)
    features_per_split = NamedParam(
        "how many random features a split tries; by default the root of their number"
    )
    row_share = NamedParam(
        "how many rows a tree draws, as a share of all", ForestSettings.row_share
    )
    max_depth = NamedParam("the most splits on a path")
    seed = NamedParam("the seed of the draws", ForestSettings.seed)
    task_rows = NamedParam(
        "the most rows on which one task grows a subtree", ROWS_PER_TASK
    )

    def _train(self, df: DataFrame) -> Forest:
        params = self.settings
        forest_settings = self._chosen(ForestSettings)
        return fit_forest(
            df,
            params.features,
            params.label,
            self._key(),
            forest_settings,
            params.task_rows,
        )


class BoostedTreesClassifier(_Classifier):
    """Gradient-boosted trees. See ``models.boosting.BoostingParams`` for the hyperparameters."""

    texts = NamedParam(
        "text columns whose levels are further 0/1 features; null and unseen text set none",
        (),
    )
    bins = NamedParam("the most bins of a numeric feature", 32)
    stages = NamedParam("the number of trees", BoostingParams.stages)
    rate = NamedParam("the learning rate", BoostingParams.rate)
    max_depth = NamedParam("the most splits on a path", BoostingParams.max_depth)
    max_leaves = NamedParam(
        "the most leaves of a tree, which then grows best leaf first"
    )
    l1 = NamedParam("the absolute penalty on leaves", BoostingParams.l1)
    l2 = NamedParam("the squared penalty on leaves", BoostingParams.l2)
    min_hessian = NamedParam(
        "the least summed second derivative of a leaf", BoostingParams.min_hessian
    )
    features_per_split = NamedParam(
        "how many random features a split tries; by default all"
    )
    row_share = NamedParam(
        "the share of the rows that a tree draws", BoostingParams.row_share
    )
    top_share = NamedParam(
        "the share of the rows that a tree keeps for their large gradients",
        BoostingParams.top_share,
    )
    seed = NamedParam("the seed of the draws", BoostingParams.seed)
    levels_per_pass = NamedParam(
        "the most levels of a tree that one pass settles",
        BoostingParams.levels_per_pass,
    )

    @classmethod
    def like(
        cls, boosting_params: BoostingParams, **overrides: object
    ) -> BoostedTreesClassifier:
        base_params = {
            field.name: getattr(boosting_params, field.name)
            for field in fields(boosting_params)
            if hasattr(cls, field.name)
        }
        return cls(**{**base_params, **overrides})

    def _fit(self, df: DataFrame) -> FittedClassifier:
        numeric_cols = self.settings.features
        categorical_cols = self.settings.texts
        max_bins = self.settings.bins
        if not categorical_cols:
            return FittedClassifier(
                self._boosted(df, Binning.fit(df, numeric_cols, max_bins)), numeric_cols
            )
        encoder = OneHotEncoder.fit(df, categorical_cols, max_levels=MAX_DUMMIES)
        encoded_df = encoder.transform_sparse(df)
        model = self._boosted(
            encoded_df,
            BundledBinning.fit(
                encoded_df,
                numeric_cols,
                categorical_cols,
                len(encoder.outputs),
                max_bins,
            ),
        )
        return FittedClassifier(
            DummyTrees(encoder, model), [*numeric_cols, *categorical_cols]
        )

    def _boosted(
        self, df: DataFrame, binning: Binning | BundledBinning
    ) -> BoostedTrees:
        with binning.blocks(
            df, [*self.settings.features, *self.settings.texts], **self._fields()
        ) as blocks:
            return fit_boosted_trees(blocks, binning, [self._chosen(BoostingParams)])[0]


class SvmClassifier(_Classifier):
    """Support vector machine trained on standardised features."""

    kernel = NamedParam("'linear', 'poly', 'rbf' or 'sigmoid'", "linear")
    gamma = NamedParam("the factor inside the kernel", 1.0)
    c = NamedParam("the weight of the summed hinge loss", 1.0)
    landmarks = NamedParam(
        "how many rows the kernel is approximated with", NUM_LANDMARKS
    )

    def _train(self, df: DataFrame) -> SeparatingMargin:
        params = self.settings
        with Blocks(df, params.features, y=params.label) as blocks:
            feature_map = Scaling.standard(*compute_block_moments(blocks))
            if params.kernel != "linear":
                landmarks = sample_landmarks(
                    df, params.features, self._key(), params.landmarks
                )
                feature_map = KernelFeatures.around(
                    Kernel(params.kernel, params.gamma), feature_map, landmarks
                )
            return SeparatingMargin(
                *fit_svm_models(blocks, [SvmSettings(feature_map, params.c)])
            )
