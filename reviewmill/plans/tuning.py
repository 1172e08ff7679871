"""Tune hyperparameters by cross-validation, using a standard MLlib pipeline that is saved before and after fitting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from reviewmill.config import TrainingParams
from reviewmill.operators.estimator import PARAM_NAMES, ReviewClassifier
from reviewmill.operators.features import Featurizer
from reviewmill.plans.runs import (
    PARAMS_SCHEMA,
    HeldOutMetrics,
    ActiveRun,
    Run,
    compute_held_out_metrics,
    log_runs,
    tracking,
)
from reviewmill.plans.training import read_labelled_rows
from reviewmill.runtime import create_local_dataframe, log
from reviewmill.sources.registry import ModelRegistry
from reviewmill.sources.storage import join
from reviewmill.sources.warehouse import Warehouse

RESULTS_TABLE = "cross_validation"
NUM_FOLDS = 3

_FOLD_KEY = "length(review)"
_RESULTS_SCHEMA = f"{PARAMS_SCHEMA}, n_train bigint, mean_auc_roc double, std_auc_roc double, is_best boolean"


@dataclass(frozen=True)
class TuningResult:
    """The best model's run, and the paths to pass to ``Pipeline.load`` and ``PipelineModel.load``."""

    run: Run
    unfitted_path: str
    fitted_path: str


def build_tuning_pipeline(
    grid: Sequence[TrainingParams], featurizer: Featurizer, folds: int = NUM_FOLDS
) -> Pipeline:
    """Build a pipeline that cross-validates the grid and refits the parameters with the best mean ROC AUC on all rows.

    Folds are assigned by text length so duplicates cannot leak across folds. Ties go to the first parameter set.
    """
    classifier = ReviewClassifier(stopWords=featurizer.stop_words)
    cross_validator = CrossValidator(
        estimator=classifier,
        estimatorParamMaps=[
            {
                classifier.getParam(PARAM_NAMES[field]): value
                for field, value in asdict(params).items()
            }
            for params in grid
        ],
        evaluator=BinaryClassificationEvaluator(labelCol="label_idx", numBins=0),
        numFolds=folds,
        foldCol="fold",
    )
    fold_assigner = SQLTransformer(
        statement=f"SELECT *, {_FOLD_KEY} % {folds} AS fold FROM __THIS__"
    )
    return Pipeline(stages=[fold_assigner, cross_validator])


def cross_validate(
    warehouse: Warehouse,
    registry: ModelRegistry,
    grid: Sequence[TrainingParams],
    featurizer: Featurizer | None = None,
    folds: int = NUM_FOLDS,
    register: bool = False,
) -> TuningResult:
    """Tune on gold train, evaluate the best model on gold test, and log the run. ``register`` promotes it to production.

    Overwrites ``cross_validation`` with the metrics of every parameter set. Fitting and evaluation both use the saved
    pipeline, so the metrics match what another job would load. Until it finishes, the run shows the first parameter set.
    """
    active_run = ActiveRun("cross_validation", grid[0])
    unfitted_path, fitted_path = (
        join(warehouse.folder("workflows"), active_run.run_id, state)
        for state in ("unfitted", "fitted")
    )
    with tracking(warehouse, [active_run], registry.name):
        train = read_labelled_rows(warehouse, "train")
        test = read_labelled_rows(warehouse, "test")
        pipeline = build_tuning_pipeline(grid, featurizer or Featurizer(), folds)
        fold_sizes = dict(train.groupBy(expr(_FOLD_KEY) % folds).count().collect())
        if len(fold_sizes) < folds:
            log.warning(
                "the texts have too few lengths to fill %d folds, so rows are dealt at random",
                folds,
            )
            pipeline.getStages()[-1].setFoldCol("").setSeed(0)
        pipeline.save(unfitted_path)
        Pipeline.load(unfitted_path).fit(train).save(fitted_path)
        pipeline_model = PipelineModel.load(fitted_path)

        cv_model = pipeline_model.stages[-1]
        n_train = sum(fold_sizes.values())
        best_model = cv_model.bestModel.model
        best_index = grid.index(cv_model.bestModel.training_params())
        cv_metrics = zip(grid, cv_model.avgMetrics, cv_model.stdMetrics)
        results = [
            {
                **asdict(params),
                "n_train": n_train,
                "mean_auc_roc": mean,
                "std_auc_roc": std,
                "is_best": index == best_index,
            }
            for index, (params, mean, std) in enumerate(cv_metrics)
        ]
        warehouse.replace(
            RESULTS_TABLE,
            create_local_dataframe(
                warehouse.spark, results, StructType.fromDDL(_RESULTS_SCHEMA)
            ),
        )

        eval_columns = {
            "model_version": lit(0),
            "margin": vector_to_array("rawPrediction")[1],
        }
        held_out = compute_held_out_metrics(
            pipeline_model.transform(test).withColumns(eval_columns)
        ).get(0, HeldOutMetrics())
        version = (
            registry.register(
                best_model, grid[best_index], active_run.run_name, example=train
            )
            if register
            else None
        )
        run = Run(
            active_run.run_name,
            grid[best_index],
            held_out,
            len(best_model.slots),
            n_train,
            version,
            active_run.run_id,
        )
        log_runs(warehouse, [run], registry.name)
    return TuningResult(run, unfitted_path, fitted_path)
