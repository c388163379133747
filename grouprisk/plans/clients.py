"""Default risk of single clients: one who defaults blacklists the whole group, so staff need to
know whom to visit within it."""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grouprisk.config import DEFAULT, RiskConfig
from grouprisk.functions.numeric import below, is_finite, null_divide
from grouprisk.operators.ledger import client_summary
from grouprisk.operators.running import null_safe_join, range_buckets, running_sum
from grouprisk.plans.common import GROUP_KEY, load, run_folder
from grouprisk.plans.features import final_pct
from grouprisk.sources.ledger import typed_ledger
from grouprisk.sources.roster import ROSTER_KEY, typed_roster

#: What the roster and the payments up to the cutoff tell about a client.
CLIENT_INPUTS = ("total_credit", "is_new", "is_leader", "seasons_enrolled", "paid_pct", "paid",
                 "n_payments", "mean_amount", "sd_amount", "transfer_share", "span_days",
                 "days_since_first", "days_since_last", "peers_paid_pct", "peers")
#: Stands for an unknown input. No known one is as low, so trees can treat it on its own.
UNKNOWN = -1e9
LABEL = "defaulted"


class NoPastClients(ValueError):
    """No client of an earlier season has an outcome to learn from."""


def cutoff_day(config: RiskConfig) -> Column:
    """The cutoff day of a row's season."""
    cal = config.calendar
    seasons = range(cal.first_season, cal.last_season + 1)
    return F.coalesce(*[F.when(F.col("season") == s, F.lit(cal.cutoff(s))) for s in seasons])


def client_inputs(raw_roster: DataFrame, raw_ledger: DataFrame, config: RiskConfig = DEFAULT) -> DataFrame:
    """Every roster client of every season, with the model's inputs and the outcome.

    Clients without a payment by the cutoff are kept, having paid 0. Rows that repeat a client in
    a group are merged, each attribute taking its highest value. ``defaulted`` is null for
    clients without any ledger row. Peers are the other members of the group.
    """
    attributes = ("total_credit", "is_new", "is_leader", "seasons_enrolled")
    members = typed_roster(raw_roster, config).groupBy(*ROSTER_KEY).agg(*[F.max(c).alias(c) for c in attributes])
    joined = members.join(client_summary(typed_ledger(raw_ledger), config), ["season", "client_id"], "left")
    clients = joined.withColumns({
        "paid": F.coalesce("paid", F.lit(0.0)),
        "n_payments": F.coalesce("n_payments", F.lit(0)),
        "days_since_first": F.datediff(cutoff_day(config), "first_date"),
        "days_since_last": F.datediff(cutoff_day(config), "last_date"),
        LABEL: F.when(F.col("ledger_total").isNotNull(),
                      below(final_pct(F.col("ledger_total"), F.col("total_credit")), config.default_threshold,
                            config.pct_digits)),
    }).withColumn("paid_pct", null_divide(F.col("paid") * 100.0, F.col("total_credit")))
    groups = clients.groupBy(*GROUP_KEY).agg(F.sum("paid_pct").alias("_sum"), F.count("paid_pct").alias("_n"))
    own = F.col("paid_pct").isNotNull().cast("int")
    with_peers = null_safe_join(clients, groups, GROUP_KEY).withColumn("peers", F.col("_n") - own).withColumn(
        "peers_paid_pct", null_divide(F.col("_sum") - F.coalesce("paid_pct", F.lit(0.0)), F.col("peers")))
    return with_peers.select(*ROSTER_KEY, *CLIENT_INPUTS, LABEL)


def model_rows(clients: DataFrame) -> DataFrame:
    """Client rows with their inputs as the model reads them, in columns of their own."""
    values = {c: F.col(c).cast("double") for c in CLIENT_INPUTS}
    return clients.withColumns({f"in_{c}": F.when(is_finite(v), v).otherwise(UNKNOWN) for c, v in values.items()})


def fit_client_model(past: DataFrame, config: RiskConfig = DEFAULT) -> PipelineModel:
    """Boosted trees that predict from :func:`client_inputs` whether a client will default."""
    # In key order, so that reruns draw the same rows when they look for splits.
    rows = (model_rows(past.filter(F.col(LABEL).isNotNull())).repartition(*ROSTER_KEY)
            .sortWithinPartitions(*ROSTER_KEY).persist())
    if rows.isEmpty():
        raise NoPastClients("no client of an earlier season has an outcome")
    trees = GBTClassifier(labelCol=LABEL, maxDepth=4, maxIter=40, stepSize=0.1, minInstancesPerNode=20,
                          seed=config.forest.seed)
    inputs = VectorAssembler(inputCols=[f"in_{c}" for c in CLIENT_INPUTS], outputCol="features")
    model = Pipeline(stages=[inputs, trees]).fit(rows)
    rows.unpersist()
    return model


def save_client_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save a model together with the list of its inputs."""
    model.write().overwrite().save(f"{path}/model")
    spark.createDataFrame([(json.dumps(CLIENT_INPUTS),)], "inputs string").write.mode("overwrite").json(f"{path}/inputs")


def load_client_model(spark: SparkSession, path: str) -> PipelineModel:
    """A saved model; one with other inputs than this version computes is refused."""
    inputs = json.loads(spark.read.schema("inputs string").json(f"{path}/inputs").first()["inputs"])
    if tuple(inputs) != CLIENT_INPUTS:
        raise ValueError(f"the model in {path} reads other inputs: {inputs}")
    return PipelineModel.load(f"{path}/model")


def rank_in_group(scored: DataFrame) -> DataFrame:
    """Number the members of each group from the likeliest to default on, ties by client id.

    The numbers are running counts over sampled key ranges, so a very large group is no single task.
    """
    order = scored.withColumn("_safety", -F.col("p_default"))
    ranked = running_sum(range_buckets(order, [*GROUP_KEY, "_safety", "client_id"]), "_safety", {"rank": F.lit(1)},
                         partition_by=GROUP_KEY, tie_breakers=("client_id",))
    return ranked.drop("_safety").withColumn("rank", F.col("rank").cast("int"))


def client_default_predictions(spark: SparkSession, source_dir: str, model_dir: str | None = None,
                               output_dir: str | None = None, config: RiskConfig = DEFAULT) -> DataFrame:
    """How likely each current-season client is to default, and their order within the group.

    With ``model_dir`` the model saved there is used, and the folder needs only the current season.
    Otherwise one is trained on all earlier seasons and saved under ``output_dir``. The predictions
    are written there, too, under their run date. Stops if there is no earlier client to learn from.
    """
    out = (output_dir or run_folder(spark, "client-risk")).rstrip("/")
    clients = client_inputs(*load(spark, source_dir), config)
    if model_dir:
        model = load_client_model(spark, model_dir.rstrip("/"))
    else:
        model = fit_client_model(clients.filter(F.col("season").isin(*config.calendar.training_seasons)), config)
        save_client_model(spark, model, out)
    current = model_rows(clients.filter(F.col("season") == config.calendar.current_season))
    scored = model.transform(current).select(*ROSTER_KEY, "total_credit", "paid",
                                             vector_to_array("probability")[1].alias("p_default"))
    # Ranking reads the scores several times.
    scores = run_folder(spark, "client-scores")
    scored.write.parquet(scores)
    path = f"{out}/predictions/run_date={config.calendar.as_of}"
    rank_in_group(spark.read.parquet(scores)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
