"""Jobs that assemble feature matrices, train, compare, save and apply models."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property
from multiprocessing.pool import ThreadPool
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandiflow.functions.hashing import TWO_POW_32, seeded_hash
from mandiflow.models import assemble, predict, train
from mandiflow.models.bundle import TARGET_TRANSFORM, Bundle, bundle_exists
from mandiflow.operators import evaluation, splits
from mandiflow.plans.stages import PriceStages
from mandiflow.session import materialize, table_path
from mandiflow.sources.tables import publish, read_table

MATRIX_COLUMNS = ("record_id", "split", "features", "label")
PREDICTION_COLUMNS = ("config", "record_id", "actual", "predicted")
COMPARISON_COLUMNS = ("generation", "position", "model", "mae", "rmse", "r2", "training_time", "is_best")
# Holdout share of training rows for early stopping, drawn with its own seed
# so it is independent of the sampling hash.
HOLDOUT_FRACTION = 0.10
HOLDOUT_SEED = 4242


class Models:
    """Feature matrices of one data folder, built once per job run."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.st = PriceStages(spark, data_dir)

    @cached_property
    def sampled(self) -> DataFrame:
        return materialize(self.spark, self.st.sampled_featured, "sampled_featured")

    @cached_property
    def v1(self) -> DataFrame:
        return materialize(self.spark, assemble.features_v1(self.sampled, self.st.target_maps), "matrix_v1")

    @cached_property
    def v2(self) -> DataFrame:
        return materialize(self.spark, assemble.features_v2(self.sampled, self.st.target_maps), "matrix_v2")

    def matrix(self, generation: str) -> DataFrame:
        return self.v1 if generation == "v1" else self.v2


def features_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    return Models(spark, data_dir).v1.select(*MATRIX_COLUMNS)


def features_v2(spark: SparkSession, data_dir: str) -> DataFrame:
    return Models(spark, data_dir).v2.select(*MATRIX_COLUMNS)


def features_final(spark: SparkSession, data_dir: str) -> DataFrame:
    st = PriceStages(spark, data_dir)
    return assemble.features_final(st.split_rows, st.frequency_maps).select(*MATRIX_COLUMNS)


# -- single learners ----------------------------------------------------------

def _predictions(m: Models, cfg: train.Settings, config: str, started: Callable[[], None] = lambda: None):
    """The model fitted on the training rows, its fit seconds and its validation predictions."""
    matrix = m.matrix(config)
    model, seconds = train.fit(matrix.where("split = 'train'"), cfg, started)
    scored = train.predict(model, matrix.where("split = 'validation'"), keep=("record_id", "actual"))
    return model, seconds, scored.select(F.lit(config).alias("config"), "record_id", "actual", "predicted")


def train_ridge_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    return _predictions(Models(spark, data_dir), train.RIDGE_V1, "v1")[2]


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Models(spark, data_dir)
    a = _predictions(m, train.FOREST_V1, "v1")[2]
    b = _predictions(m, train.FOREST_V2, "v2")[2]
    return materialize(spark, a.unionByName(b), "forest_predictions")


def train_randomized_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Models(spark, data_dir)
    return materialize(spark, _predictions(m, train.RANDOMIZED_V2, "v2")[2], "randomized_predictions")


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Models(spark, data_dir)
    fits = [(m, train.BOOSTED_V1, "v1"), (m, train.BOOSTED_V2, "v2")]
    for _, _, generation in fits:
        m.matrix(generation)
    # One fit keeps few tasks busy, so both run at once.
    with ThreadPool(len(fits)) as pool:
        a, b = (found[2] for found in pool.starmap(_predictions, fits))
    return materialize(spark, a.unionByName(b), "boosted_predictions")


# -- comparisons --------------------------------------------------------------

CANDIDATES = {
    "v1": (("Ridge Regression", train.RIDGE_V1), ("Random Forest", train.FOREST_V1),
           ("HistGradientBoosting", train.BOOSTED_V1)),
    "v2": (("Random Forest V2", train.FOREST_V2),
           ("Extra Trees V2", train.RANDOMIZED_V2),
           ("HistGradientBoosting V2", train.BOOSTED_V2)),
}


def _metrics_row(preds: DataFrame) -> dict:
    scored = evaluation.scored(preds.withColumn("split", F.lit("validation")))
    row = scored.agg(*evaluation.metric_aggs()).select("mae", "rmse", evaluation.r2_from().alias("r2")).first()
    return row.asDict()


def fit_candidates(m: Models, generations: tuple[str, ...]) -> dict[str, list[tuple]]:
    """The model, fit seconds and validation metrics of each candidate, in order, by generation.

    Boosting keeps one core busy for long.  It therefore starts first, and the
    other candidates are fitted on the remaining cores meanwhile.
    """
    def fitted(generation: str, at: int, started: Callable[[], None] = lambda: None) -> tuple:
        model, seconds, preds = _predictions(m, CANDIDATES[generation][at][1], generation, started)
        return model, seconds, _metrics_row(preds)

    def boosted(key: tuple[str, int], begun: Event) -> tuple:
        try:
            return fitted(*key, begun.set)
        finally:
            begun.set()  # after an error too, so that nobody waits for it

    for generation in generations:
        m.matrix(generation)
    every = [(generation, at) for generation in generations for at in range(len(CANDIDATES[generation]))]
    long = {key: Event() for key in every if isinstance(CANDIDATES[key[0]][key[1]][1], train.Boosting)}
    with ThreadPool(max(1, len(long))) as pool:
        running = {key: pool.apply_async(boosted, (key, begun)) for key, begun in long.items()}
        for begun in long.values():
            begun.wait()
        found = {key: fitted(*key) for key in every if key not in long}
        found |= {key: result.get() for key, result in running.items()}
    return {generation: [found[key] for key in every if key[0] == generation] for generation in generations}


def compare_models(m: Models, generation: str, candidates: list[tuple] | None = None) -> DataFrame:
    """Fit each candidate, score validation rows, mark the best and save it.

    ``candidates`` are those of :func:`fit_candidates`, if they are fitted already.

    The best model (lowest MAE, earlier candidate on ties) is saved as a
    bundle with its target maps, and, for the first generation, scored on the
    test sample.
    """
    spark, data_dir = m.spark, m.data_dir
    rows, fitted = [], []
    candidates = candidates or fit_candidates(m, (generation,))[generation]
    for position, ((name, _), (model, seconds, met)) in enumerate(zip(CANDIDATES[generation], candidates), start=1):
        rows.append((generation, position, name, met["mae"], met["rmse"], met["r2"], float(seconds)))
        fitted.append((name, model))
    schema = ("generation string, position int, model string, mae double, rmse double, r2 double, "
              "training_time double")
    comparison = spark.createDataFrame(rows, schema)
    best = splits_best(comparison)
    comparison = comparison.join(best.select("generation", F.col("model").alias("_best")), "generation", "left") \
        .withColumn("is_best", F.coalesce(F.col("model") == F.col("_best"), F.lit(False))).drop("_best")
    out = publish(spark, comparison, data_dir, f"model_comparison_{generation}", columns=COMPARISON_COLUMNS)
    best_name = best.first()
    if best_name is not None:
        name, model = next(f for f in fitted if f[0] == best_name["model"])
        order = assemble.V1_ORDER if generation == "v1" else assemble.V2_ORDER
        meta = {"model_name": name, "generation": generation, "feature_order": list(order),
                "learner": type(model).__name__,
                "target_transform": TARGET_TRANSFORM,
                "split_years": {"train_end": 2024, "validation": 2025, "test_from": 2026},
                "validation_metrics": {k: best_name[k] for k in ("mae", "rmse", "r2")}}
        Bundle(model, meta, {"target_maps": m.st.target_maps}).save(
            spark, table_path(spark, data_dir, f"best_model_{generation}"))
        if generation == "v1":
            test = m.matrix(generation).filter(F.col("split") == "test")
            scored = train.predict(model, test, keep=("record_id", "actual"))
            publish(spark, scored, data_dir, f"best_model_{generation}_test_scores")
    return out.orderBy("position")


def splits_best(comparison: DataFrame) -> DataFrame:
    """Per generation, the lowest MAE; the earlier position on ties; NULL MAE never wins."""
    from pyspark.sql import Window
    w = Window.partitionBy("generation").orderBy(F.asc("mae"), F.asc("position"))
    return (comparison.filter(F.col("mae").isNotNull())
            .withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
            .select("generation", "model", "mae", "rmse", "r2"))


def train_and_compare_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare_models(Models(spark, data_dir), "v1")


def train_and_compare_v2(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare_models(Models(spark, data_dir), "v2")


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the candidates of both generations and name the winner of each."""
    m = Models(spark, data_dir)
    tables = [compare_models(m, generation, found) for generation, found in fit_candidates(m, tuple(CANDIDATES)).items()]
    return splits_best(tables[0].unionByName(tables[1])).select("generation", "model", "mae")


# -- the serving model --------------------------------------------------------

def fit_serving_model(rows: DataFrame) -> tuple[train.Model, float]:
    """Boosted trees that stop on a tenth of ``rows``; the model and its fit seconds."""
    held = seeded_hash("record_id", HOLDOUT_SEED) < F.lit(int(HOLDOUT_FRACTION * TWO_POW_32))
    return train.fit(rows.withColumn("is_holdout", held), train.BOOSTED_FINAL)


def _final_training(spark: SparkSession, st: PriceStages) -> DataFrame:
    rows = st.featured.join(st.capped_sample, "record_id")
    return materialize(spark, assemble.features_final(rows, st.frequency_maps), "matrix_final")


def train_final_price_model(spark: SparkSession, data_dir: str, stages: PriceStages | None = None) -> DataFrame:
    """Train the serving model, save the bundle and return its nine metrics."""
    st = stages or PriceStages(spark, data_dir)
    matrix = _final_training(spark, st)
    model, seconds = fit_serving_model(matrix.filter(F.col("split") == "train"))
    scored = train.predict(model, matrix.filter(F.col("split").isin("validation", "test")),
                           keep=("record_id", "split", "actual"))
    results = materialize(spark, evaluation.final_results(scored), "final_results")
    sizes = {r["split"]: r["count"] for r in matrix.groupBy("split").count().collect()}
    meta = {"model_name": "HistGradientBoosting (serving)", "feature_order": list(assemble.FINAL_ORDER),
            "target_transform": TARGET_TRANSFORM,
            "split_years": {"train_end": 2024, "validation": 2025, "test": 2026},
            "sample_sizes": sizes, "metrics": {r["metric"]: r["value"] for r in results.collect()},
            "fit_seconds": seconds, "trees": len(model.trees)}
    Bundle(model, meta, {"frequency_maps": st.frequency_maps, "code_map": st.code_map}).save(
        spark, table_path(spark, data_dir, "final_model_bundle"))
    return publish(spark, results, data_dir, "final_model_results_trained")


def final_bundle(spark: SparkSession, data_dir: str, stages: PriceStages | None = None) -> Bundle:
    """The saved serving bundle of this data folder; trained first if absent.

    Jobs that go on to read prices pass their ``stages``, so that these are computed once.
    """
    path = table_path(spark, data_dir, "final_model_bundle")
    if not bundle_exists(spark, path):
        train_final_price_model(spark, data_dir, stages)
    return Bundle.load(spark, path)


def score_price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every validation and test record with the serving model; written."""
    st = PriceStages(spark, data_dir)
    bundle = final_bundle(spark, data_dir, st)
    rows = st.split_rows.filter(F.col("split").isin("validation", "test"))
    names = ("state", "district", "market", "commodity", "variety", "grade", "arrival_date")
    matrix = assemble.features_final(rows, bundle.tables["frequency_maps"], keep=names)
    out = train.predict(bundle.model, matrix, keep=("record_id", *names, "split", "actual"))
    out = out.withColumn("abs_error", F.abs(F.col("actual") - F.col("predicted")))
    return publish(spark, out, data_dir, "scored_prices")


def predict_prices_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    bundle = final_bundle(spark, data_dir)
    return predict.predict_requests(read_table(spark, data_dir, "prediction_requests", spread=True), bundle)


def model_bundle_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with the bundle in memory and after a write and reload; compare."""
    bundle = final_bundle(spark, data_dir)
    path = table_path(spark, data_dir, "final_model_bundle_copy")
    bundle.save(spark, path)
    reloaded = Bundle.load(spark, path)
    for key in ("model_name", "feature_order", "target_transform", "split_years", "sample_sizes",
                "metrics", "fit_seconds"):
        if key not in reloaded.metadata:
            raise ValueError(f"reloaded bundle lacks {key}")
    requests = read_table(spark, data_dir, "prediction_requests", spread=True)
    before = predict.predict_requests(requests, bundle).select(
        "request_id", F.col("predicted_price").alias("predicted_before"))
    after = predict.predict_requests(requests, reloaded).select(
        "request_id", F.col("predicted_price").alias("predicted_after"))
    both = before.join(after, "request_id", "full")
    a, b = F.col("predicted_before"), F.col("predicted_after")
    same = (a.isNull() & b.isNull()) | (F.abs(a - b) <= 1e-9 * F.greatest(F.abs(a), F.abs(b), F.lit(1e-300)))
    return both.select("request_id", "predicted_before", "predicted_after",
                       F.coalesce(same, F.lit(False)).alias("same_prediction"))


def streaming_price_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score price requests as they arrive with the saved serving bundle."""
    from mandiflow.streaming.jobs import price_prediction_stream
    return price_prediction_stream(spark, data_dir, final_bundle(spark, data_dir))
