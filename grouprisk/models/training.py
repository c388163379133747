"""Train the full and the cold-start default forests, choose their cutoffs and save them.

Steps, all on the training seasons' group rows:

1. Keep the groups that have every input. Training warns when many are lost and stops when so
   few are left that a season must have failed to merge.
2. Decide the inputs: drop features that are almost always zero and, from each pair of
   features correlated above the cutoff, the one more correlated with the rest. Both decisions
   come from one aggregation row each (schema-sized), so only column names reach the driver.
3. Fit the scaling statistics and scale (forests are invariant to it; it keeps the saved
   inputs comparable across seasons for reports and imputation).
4. Hold out exactly 25% of groups, the lowest under a seeded key hash, draw the seeded tuning sample from the training side, tune node
   size and features per split, fit the pilots on the sample and the final forests on the
   training side.
5. Choose each model's cutoff on the holdout with the cost ratio set by the training default
   rate. With the gate on, nothing is saved unless the full model's holdout AUC is above the floor.
6. Save both pipelines with their inputs, cutoffs, scaling statistics and trained districts,
   plus the importance, curve and confusion report tables.
"""

from __future__ import annotations

import json
import warnings
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grouprisk.config import DEFAULT, RiskConfig
from grouprisk.models import explain, forest
from grouprisk.models.features import CATEGORICAL, model_inputs
from grouprisk.operators import curves, stats
from grouprisk.operators.schema import numeric_columns
from grouprisk.plans.common import GROUP_KEY, shared_dir
from grouprisk.plans.features import GROUP_FEATURE_COLUMNS
from grouprisk.plans.statistics import (apply_scaler, complete, exact_split_sides,
                                        prune_correlated, sample_keys, scaler_stats,
                                        stacked_training_groups, training_groups)

MODELS = ("full", "cold_start")


class ModelGateFailed(RuntimeError):
    """The full model's holdout AUC is not above the acceptance floor."""


class TooFewCompleteGroups(RuntimeError):
    """So many groups lack an input that the training table can't be trusted."""


@dataclass
class TrainedModel:
    name: str
    pipeline: PipelineModel
    inputs: list[str]
    cutoff: float
    auc: float | None
    pilot_pauc: float | None
    base_rate: float
    min_node: int
    mtry: int
    trees: int
    #: Scores and labels of the holdout rows; only known after training.
    scores: DataFrame | None = None


@dataclass
class TrainingRun:
    models: dict[str, TrainedModel]
    scaler: DataFrame
    districts: DataFrame
    train: DataFrame
    holdout: DataFrame
    ranking: DataFrame
    dropped: dict[str, list[str]] = field(default_factory=dict)
    counts: dict[str, int] = field(default_factory=dict)
    trials: dict[str, list] = field(default_factory=dict)


def pruned_inputs(rows: DataFrame, inputs: list[str], config: RiskConfig
                  ) -> tuple[list[str], dict[str, list[str]]]:
    """Inputs left after the mostly-zero and the correlation pruning, and what each dropped."""
    numeric = [c for c in numeric_columns(rows.select(*inputs)) if c not in CATEGORICAL]
    zero_row = rows.agg(F.count(F.lit(1)).alias("__n"),
                        *[F.count(F.when(F.col(c) == 0, 1)).alias(c) for c in numeric]).first()
    n = zero_row["__n"] or 0
    zeros = [c for c in numeric if n and zero_row[c] / n > config.zero_share]
    kept = [c for c in numeric if c not in zeros]
    corr = prune_correlated(stats.pairwise_correlation(rows, kept), config.correlation_cutoff)
    correlated = sorted(r["feature"] for r in corr.filter(F.col("drop") == 1).collect())
    dropped = set(zeros) | set(correlated)
    return [c for c in inputs if c not in dropped], {"mostly_zero": zeros,
                                                     "correlated": correlated}


def training_inputs(rows: DataFrame) -> DataFrame:
    """Complete group rows with their model inputs as numbers. Infinite ones become 0."""
    inputs = model_inputs(GROUP_FEATURE_COLUMNS)
    return forest.prepare_inputs(rows, inputs).fillna(0.0, subset=[c for c in inputs if c not in CATEGORICAL])


def complete_training_groups(groups: DataFrame, config: RiskConfig = DEFAULT) -> DataFrame:
    """The rows that models are trained on, persisted.

    Warns if less than ``complete_warn_share`` of the training seasons' groups have every input.
    Stops if fewer do than the latest training season's complete groups and all those of the
    season before. The counts are taken in the pass that builds the rows.
    """
    staged, latest = stacked_training_groups(groups, config), config.calendar.training_seasons[-1]
    staged = staged.withColumn("_whole", complete(staged, GROUP_FEATURE_COLUMNS)).persist()
    whole, season = F.col("_whole"), F.col("season")
    n = staged.agg(F.count(F.lit(1)).alias("groups"), F.count_if(whole).alias("complete"),
                   F.count_if(whole & (season == latest)).alias("latest"),
                   F.count_if(season == latest - 1).alias("before")).first()
    rows = training_inputs(staged.filter(whole).select(*GROUP_FEATURE_COLUMNS)).persist()
    rows.count()
    staged.unpersist()
    if n["complete"] < n["latest"] + n["before"]:
        raise TooFewCompleteGroups(f"{n['complete']} of {n['groups']} training groups have every input")
    if n["complete"] < config.complete_warn_share * n["groups"]:
        warnings.warn(f"only {n['complete']} of {n['groups']} training groups have every input", stacklevel=2)
    return rows


def _split(rows: DataFrame, config: RiskConfig) -> tuple[DataFrame, DataFrame]:
    sided = exact_split_sides(rows, config.holdout_share, config.split_seed)
    return (sided.filter(F.col("side") == "train").drop("side"),
            sided.filter(F.col("side") == "holdout").drop("side"))


def holdout_scores(model: PipelineModel, holdout: DataFrame) -> DataFrame:
    """The score and the label of each row. Checkpointed: else every task that reads them gets a
    copy of the forest, which takes longer than the scoring."""
    shared_dir(holdout.sparkSession)  # makes sure the checkpoint folder is set
    return forest.score(model, holdout).select(
        F.col(forest.PROBABILITY).alias("score"), F.col(forest.LABEL).cast("int").alias("label")).checkpoint()


def pick_cutoff(points: DataFrame, base_rate: float, config: RiskConfig) -> float | None:
    c_fp, c_fn = curves.policy_costs(F.lit(base_rate), config.costs.bands, config.costs.above)
    row = curves.cost_cutoff(points, c_fp, c_fn).first()
    return None if row is None else row["cutoff"]


def passed(model: TrainedModel, config: RiskConfig = DEFAULT) -> bool:
    """Whether a model's holdout AUC is above the acceptance floor."""
    return model.auc is not None and model.auc > config.auc_floor


def require_auc(run: TrainingRun, config: RiskConfig = DEFAULT) -> None:
    """The acceptance gate: stop unless the full model passed."""
    if not passed(run.models["full"], config):
        raise ModelGateFailed(f"full model holdout AUC {run.models['full'].auc} is not above {config.auc_floor}")


@dataclass
class TrainingTable:
    """The scaled rows that models learn from and are judged on, and the inputs of each model."""

    train: DataFrame
    holdout: DataFrame
    sample: DataFrame
    inputs: dict[str, list[str]]
    scaler: DataFrame
    districts: DataFrame
    n_districts: int
    counts: dict[str, int]
    dropped: dict[str, list[str]]


def training_table(groups: DataFrame, config: RiskConfig = DEFAULT) -> TrainingTable:
    """Prune and scale the inputs of the training seasons' groups, hold some out, draw the tuning sample."""
    fs = config.forest
    base_inputs = model_inputs(GROUP_FEATURE_COLUMNS)
    prepared = complete_training_groups(groups, config)
    inputs_full, dropped = pruned_inputs(prepared, base_inputs, config)
    scaler = scaler_stats(prepared)
    scaled = apply_scaler(prepared, scaler)
    train, holdout = _split(scaled, config)
    # Dealt by key, so that every fit sees the same rows in each task.
    train = train.repartition(forest.fit_tasks(prepared.count(), fs), *GROUP_KEY).persist()
    holdout = holdout.persist()
    districts = training_groups(groups, config).select("district").distinct()
    n_districts = districts.count()
    n_train, n_holdout = train.count(), holdout.count()
    tasks = forest.sample_tasks(min(n_train, fs.tuning_sample), fs)
    sample = sample_keys(train, fs.tuning_sample, config.sample_seed).repartition(tasks, *GROUP_KEY).persist()
    sample.count()
    prepared.unpersist()
    cold_omit = set(base_inputs) - set(model_inputs(GROUP_FEATURE_COLUMNS, cold_start=True))
    inputs = {"full": inputs_full,
              "cold_start": [c for c in inputs_full if c not in cold_omit]}
    return TrainingTable(train, holdout, sample, inputs, scaler, districts, n_districts,
                         {"n_train": n_train, "n_holdout": n_holdout}, dropped)


def tune_models(table: TrainingTable, config: RiskConfig = DEFAULT) -> dict[str, list[forest.Trial]]:
    """The tuning trials of both models."""
    return forest.tune(table.sample, table.inputs, config.forest, table.n_districts)


def train_models(spark: SparkSession, table: TrainingTable, trials: dict[str, list[forest.Trial]],
                 config: RiskConfig = DEFAULT) -> TrainingRun:
    """Train both forests with the settings that did best in the tuning trials."""
    fs, inputs, n_districts = config.forest, table.inputs, table.n_districts
    train, holdout, sample = table.train, table.holdout, table.sample
    base_rate = float(train.agg(F.avg(forest.LABEL)).first()[0] or 0.0)

    def pilot_pauc(name: str) -> float | None:
        min_node, mtry = forest.select_params(trials[name])
        pilot = forest.fit_forest(sample, inputs[name], fs.pilot_trees, mtry, min_node, fs,
                                  n_districts)
        return curves.partial_auc(curves.roc_points(holdout_scores(pilot, holdout), "score", "label"), 0.5).first()["pauc"]

    def fit_model(name: str) -> TrainedModel:
        cols = inputs[name]
        min_node, mtry = forest.select_params(trials[name])
        trees = fs.final_trees
        final = forest.fit_forest(train, cols, trees, mtry, min_node, fs, n_districts)
        scores = holdout_scores(final, holdout)
        points = curves.roc_points(scores, "score", "label").persist()
        auc = curves.auc(points).first()["auc"]
        cutoff = pick_cutoff(points, base_rate, config)
        return TrainedModel(name, final, cols, cutoff, auc, None, base_rate, min_node, mtry,
                            trees, scores)

    # The pilots and the final models are independent, so their fits run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=2 * len(MODELS)) as pool:
        finals, pilots = pool.map(fit_model, MODELS), pool.map(pilot_pauc, MODELS)
        trained = dict(zip(MODELS, finals))
        for name, pauc in zip(MODELS, pilots):
            trained[name].pilot_pauc = pauc
    # A missing or infinite cold-start cutoff falls back to the full model's.
    full_cut = trained["full"].cutoff
    cold = trained["cold_start"]
    if cold.cutoff is None or cold.cutoff == float("inf"):
        cold.cutoff = full_cut
    shared_dir(spark)  # makes sure the checkpoint folder is set
    full = trained["full"]
    ranking = explain.permutation_importance(full.pipeline, holdout, full.inputs, repeats=3,
                                             seed=fs.seed).checkpoint()
    return TrainingRun(trained, table.scaler, table.districts, train, holdout, ranking, table.dropped,
                       table.counts, trials)


def summary_frame(spark: SparkSession, run: TrainingRun, config: RiskConfig = DEFAULT) -> DataFrame:
    rows = [(m.name, run.counts["n_train"], run.counts["n_holdout"], len(m.inputs),
             m.auc, m.base_rate, m.cutoff, passed(m, config)) for m in run.models.values()]
    return spark.createDataFrame(
        rows, "model string, n_train bigint, n_holdout bigint, n_features int, auc double, "
              "base_rate double, cutoff double, passed boolean")


def confusion_report(run: TrainingRun) -> DataFrame:
    frames = []
    for m in run.models.values():
        scored = m.scores.select((F.col("score") >= F.lit(m.cutoff)).cast("int").alias("predicted"), "label")
        frames.append(curves.confusion_metrics(scored).withColumn("model", F.lit(m.name)))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def curve_report(run: TrainingRun) -> DataFrame:
    frames = [curves.roc_curve(curves.roc_points(m.scores, "score", "label"))
              .withColumn("model", F.lit(m.name)) for m in run.models.values()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def gini_importance(spark: SparkSession, run: TrainingRun) -> DataFrame:
    rows = []
    for m in run.models.values():
        imp = m.pipeline.stages[-1].featureImportances.toArray().tolist()
        rows += [(m.name, c, float(v)) for c, v in zip(m.inputs, imp)]
    return spark.createDataFrame(rows, "model string, feature string, gini_importance double")


# ---------------------------------------------------------------------------------------------
# The saved bundle: one folder per model plus small tables, written with Spark so any shared
# file system works.


def save_bundle(spark: SparkSession, run: TrainingRun, path: str, config: RiskConfig = DEFAULT) -> None:
    path = path.rstrip("/")
    meta = []
    for m in run.models.values():
        m.pipeline.write().overwrite().save(f"{path}/{m.name}")
        meta.append((m.name, json.dumps(m.inputs), m.cutoff, m.auc, m.base_rate, m.min_node,
                     m.mtry, m.trees))
    spark.createDataFrame(meta, "model string, inputs string, cutoff double, auc double, "
                                "base_rate double, min_node int, mtry int, trees int") \
        .write.mode("overwrite").parquet(f"{path}/meta")
    run.scaler.write.mode("overwrite").parquet(f"{path}/scaler")
    run.districts.write.mode("overwrite").parquet(f"{path}/districts")
    run.ranking.write.mode("overwrite").parquet(f"{path}/ranking")
    summary_frame(spark, run, config).write.mode("overwrite").parquet(f"{path}/summary")
    gini_importance(spark, run).write.mode("overwrite").parquet(f"{path}/importance")
    curve_report(run).write.mode("overwrite").parquet(f"{path}/curves")
    confusion_report(run).write.mode("overwrite").parquet(f"{path}/confusion")


@dataclass
class Bundle:
    """All that scoring needs: the models, the scaling of their inputs, the districts that
    training saw, and the inputs ranked by importance, which choose what imputation looks at."""

    models: dict[str, TrainedModel]
    scaler: DataFrame
    districts: DataFrame
    ranking: DataFrame


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    path = path.rstrip("/")
    models = {}
    for r in spark.read.parquet(f"{path}/meta").collect():
        models[r["model"]] = TrainedModel(
            r["model"], PipelineModel.load(f"{path}/{r['model']}"), json.loads(r["inputs"]),
            r["cutoff"], r["auc"], None, r["base_rate"], r["min_node"], r["mtry"], r["trees"])
    return Bundle(models, spark.read.parquet(f"{path}/scaler"),
                  spark.read.parquet(f"{path}/districts"),
                  spark.read.parquet(f"{path}/ranking"))


def bundle_of(run: TrainingRun) -> Bundle:
    return Bundle(run.models, run.scaler, run.districts, run.ranking)
