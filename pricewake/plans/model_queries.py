"""Named queries of the reaction models: dataset, fits, scores, evaluation and reports.

Fitted models are kept per run and saved under the run's folder with a
manifest (feature order, sector vocabulary, threshold, parameters, metrics),
so later queries of the same run reuse them and a new session can load them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewake.operators import model_store as ms
from pricewake.operators import models as md
from pricewake.operators.features import FEATURE_COLUMNS, feature_names
from pricewake.operators.metrics import predicted_class
from pricewake.operators.splits import expanding_folds
from pricewake.plans import layers
from pricewake.plans.run import Run

# Largest vocabulary accepted (one indicator slot per sector or filing kind).
MAX_VOCABULARY = 10_000
# Movers of each direction the training part needs before direction is refitted on it.
MIN_MOVERS_PER_DIRECTION = 30


def _vocabulary(run: Run) -> tuple[list[str], list[str]]:
    """(sectors, filing kinds) of the run's frozen vocabulary, a one-row table checked by size."""
    def load() -> tuple[list[str], list[str]]:
        row = layers.vocabulary(run).first()
        sectors = list(row["sectors"] or []) if row is not None else []
        kinds = list(row["filing_kinds"] or []) if row is not None else []
        if len(sectors) + len(kinds) > MAX_VOCABULARY:
            raise ValueError(f"feature vocabulary holds more than {MAX_VOCABULARY} values")
        return sectors, kinds
    return run.memo("vocabulary", load)


def _names(run: Run) -> list[str]:
    return feature_names(*_vocabulary(run))


def _manifest(run: Run, name: str, params: md.BoostParams, **metrics) -> dict:
    sectors, kinds = _vocabulary(run)
    return {"model": name, "features": feature_names(sectors, kinds), "sectors": sectors, "filing_kinds": kinds,
            "threshold": md.THRESHOLD, "params": md.params_dict(params), "metrics": metrics}


def _save(run: Run, name: str, models: dict[str, md.GBTClassificationModel], manifest: dict) -> None:
    for key, m in models.items():
        md.save_model(m, run.path(f"models/{name}/{key}"))
    md.save_manifest(run.spark, run.path(f"models/{name}/manifest"), manifest)


def production_models(run: Run) -> dict[str, md.GBTClassificationModel]:
    """Both stages fitted on all rows."""
    def build() -> dict:
        data = layers.training(run)
        return md.together(
            run.spark, gate=lambda: md.fit_binary(data, F.col("moved"), md.GATE, "weight_gate"),
            direction=lambda: md.fit_binary(data.filter("moved = 1"), (F.col("target") == 1).cast("int"), md.DIRECTION))
    return run.memo("production", build)


def published_models(run: Run, seed_store: str | None = None) -> ms.Published:
    """The models last published for this input folder; else those of ``seed_store``; else the run's, published now."""
    store = run.kept("models")
    found = ms.load(run.spark, store) or (ms.load(run.spark, seed_store) if seed_store else None)
    if found is None:
        publish_models(run)
        found = ms.load(run.spark, store)
    return found


def publish_models(run: Run, **metrics) -> str:
    """Publish the run's production models and return their version."""
    manifest = _manifest(run, "cascade", md.GATE, **metrics) | {"classes": {"up": "up", "down": "down"}}
    return ms.publish(run.spark, run.kept("models"), production_models(run), manifest)


def gate_models(run: Run) -> dict:
    """Gate fitted on the production training part (holdout) and on all rows (production)."""
    def build() -> dict:
        data = layers.training(run)
        train = data.filter(F.col("prod_split") == "train")
        test = data.filter(F.col("prod_split") == "test")
        fits = md.together(run.spark, production=lambda: production_models(run),
                           holdout=lambda: md.fit_binary(train, F.col("moved"), md.GATE, "weight_gate"))
        holdout, production = fits["holdout"], fits["production"]["gate"]
        auc = md.unrounded_auc(md.positive_probability(holdout, test, "p_move"), "moved", "p_move")
        _save(run, "gate", {"holdout": holdout, "production": production},
              _manifest(run, "gate", md.GATE, holdout_auc=auc))
        return {"holdout": holdout, "production": production, "holdout_auc": auc}
    return run.memo("gate", build)


def direction_models(run: Run) -> dict:
    """Direction fitted on the movers of the production training part and on all movers."""
    def build() -> dict:
        movers = layers.training(run).filter(F.col("moved") == 1)
        train = movers.filter(F.col("prod_split") == "train")
        up = (F.col("target") == 1).cast("int")
        fits = md.together(run.spark, production=lambda: production_models(run),
                           holdout=lambda: md.fit_binary(train, up, md.DIRECTION))
        holdout, production = fits["holdout"], fits["production"]["direction"]
        counts = train.agg(F.count_if(F.col("target") == 1).alias("ups"),
                           F.count_if(F.col("target") == -1).alias("downs")).first()
        test = movers.filter(F.col("prod_split") == "test").withColumn("up", up)
        auc = md.unrounded_auc(md.positive_probability(holdout, test, "p_up"), "up", "p_up")
        _save(run, "direction", {"holdout": holdout, "production": production},
              _manifest(run, "direction", md.DIRECTION, holdout_auc=auc))
        return {"holdout": holdout, "production": production, "holdout_auc": auc,
                "train_ups": counts["ups"], "train_downs": counts["downs"]}
    return run.memo("direction", build)


def three_class_models(run: Run) -> dict:
    """Down / flat / up models fitted on the training split; validation accuracy recorded."""
    def build() -> dict:
        data = layers.training(run)
        models = md.fit_three_class(data.filter(F.col("split") == "train"))
        val = md.three_class_probabilities(models, data.filter(F.col("split") == "validation"))
        acc = val.agg(F.avg((F.col("predicted") == F.col("target")).cast("double"))).first()[0]
        _save(run, "three_class", {md.CLASS_NAMES[c]: m for c, m in models.items()},
              _manifest(run, "three_class", md.THREE_CLASS, validation_accuracy=acc))
        return {"models": models, "validation_accuracy": acc}
    return run.memo("three_class", build)


def training_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per labelled event: all features, sector flags (in ``x``), materiality, target, moved and splits."""
    return layers.training(Run.of(spark, data_dir)).select(
        "event_id", "symbol", "event_ts", *FEATURE_COLUMNS, "sectors", "filing_kinds", "x", "target", "moved",
        "split", "prod_split", "weight_3", "weight_gate")


def train_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout scores of the gate: p_move of each production-test event from a model fitted before it."""
    run = Run.of(spark, data_dir)
    g = gate_models(run)
    test = layers.training(run).filter(F.col("prod_split") == "test")
    return md.positive_probability(g["holdout"], test, "p_move").select(
        "event_id", F.col("moved").cast("int").alias("moved"), "p_move")


def train_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout scores of the direction stage on production-test movers."""
    run = Run.of(spark, data_dir)
    d = direction_models(run)
    test = layers.training(run).filter((F.col("prod_split") == "test") & (F.col("moved") == 1))
    return md.positive_probability(d["holdout"], test, "p_up").select(
        "event_id", (F.col("target") == 1).cast("int").alias("up"), "p_up")


def train_three_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Down / flat / up probabilities and predicted class of each test event."""
    run = Run.of(spark, data_dir)
    models = three_class_models(run)["models"]
    test = layers.training(run).filter(F.col("split") == "test")
    return md.three_class_probabilities(models, test).select(
        "event_id", F.col("target").cast("int").alias("target"), "p_down", "p_flat", "p_up",
        F.col("predicted").cast("int").alias("predicted"))


def temporal_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population spread of the gate's AUC over expanding time folds (one-class folds skipped)."""
    return _cross_validation(Run.of(spark, data_dir))


def _cross_validation(run: Run) -> DataFrame:
    def build() -> DataFrame:
        data = layers.training(run)
        folds = expanding_folds(layers.labelled(run), run.cfg)

        def auc_of(f: int) -> float | None:
            part = folds.filter(F.col("fold") == f)
            tr = data.join(part.filter(F.col("role") == "train").select("event_id"), "event_id", "left_semi")
            te = data.join(part.filter(F.col("role") == "test").select("event_id"), "event_id", "left_semi")
            classes = te.agg(F.count_if(F.col("moved") == 1).alias("p"), F.count_if(F.col("moved") == 0).alias("n")).first()
            tr_classes = tr.agg(F.count_if(F.col("moved") == 1).alias("p"), F.count_if(F.col("moved") == 0).alias("n")).first()
            if not classes["p"] or not classes["n"] or not tr_classes["p"] or not tr_classes["n"]:
                return None
            m = md.fit_binary(tr, F.col("moved"), md.GATE, "weight_gate")
            return md.unrounded_auc(md.positive_probability(m, te, "p"), "moved", "p")

        found = md.together(run.spark, **{str(f): lambda f=f: auc_of(f) for f in range(1, run.cfg.n_folds + 1)})
        aucs = [(int(f), auc) for f, auc in found.items() if auc is not None]
        rows = run.spark.createDataFrame(aucs, "fold int, auc double")
        return rows.agg(F.count(F.lit(1)).cast("int").alias("folds_used"), F.avg("auc").alias("auc_mean"),
                        F.stddev_pop("auc").alias("auc_std"))

    return run.table("temporal_cv", build)


def _fit_all(run: Run) -> tuple[dict, dict, DataFrame]:
    """Gate and direction models and the cross-validation, fitted at the same time over one dataset."""
    layers.training(run)
    _vocabulary(run)
    found = md.together(run.spark, gate=lambda: gate_models(run), direction=lambda: direction_models(run),
                        folds=lambda: _cross_validation(run))
    return found["gate"], found["direction"], found["folds"]


def _cascade(gate, direction, rows: DataFrame) -> DataFrame:
    d = md.positive_probability(gate, rows, "_pm")
    d = md.positive_probability(direction, d, "_pu")
    return d.withColumn("p_move", F.bround("_pm", 4)).withColumn("p_up", F.bround("_pu", 4)).withColumn(
        "predicted_move", (F.col("_pm") >= md.THRESHOLD).cast("int")).withColumn(
        "predicted_up", (F.col("_pu") >= md.THRESHOLD).cast("int")).drop("_pm", "_pu")


def cascade_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both production stages score every event of the training dataset; models not yet published are."""
    run = Run.of(spark, data_dir)
    stages = production_models(run)
    if ms.current_version(spark, run.kept("models")) is None:
        publish_models(run)
    return _cascade(stages["gate"], stages["direction"], layers.training(run)).select(
        "event_id", "p_move", "p_up", "predicted_move", "predicted_up")


def published_model_scores(spark: SparkSession, data_dir: str, seed_store: str | None = None) -> DataFrame:
    """Scores of every event of the training dataset by the models last published; nothing is fitted if there are any."""
    run = Run.of(spark, data_dir)
    return ms.published_scores(published_models(run, seed_store), layers.training(run), _names(run))


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production-train rows scored in-sample; the last 15% by models fitted on the first 85% only."""
    run = Run.of(spark, data_dir)

    def build() -> DataFrame:
        data = layers.training(run)
        fits = md.together(run.spark, gate=lambda: gate_models(run), direction=lambda: direction_models(run))
        g, d = fits["gate"], fits["direction"]
        refit_direction = (d["train_ups"] or 0) > MIN_MOVERS_PER_DIRECTION and (
            d["train_downs"] or 0) > MIN_MOVERS_PER_DIRECTION
        ins = _cascade(g["production"], d["production"], data.filter(F.col("prod_split") == "train")).withColumn(
            "out_of_sample", F.lit(False))
        oos = _cascade(g["holdout"], d["holdout"] if refit_direction else d["production"],
                       data.filter(F.col("prod_split") == "test")).withColumn("out_of_sample", F.lit(True))
        return ins.unionByName(oos).select("event_id", "prod_split", "out_of_sample", "p_move", "p_up")

    return run.table("holdout_predictions", build)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of the production gate and direction models ranked by tree importance."""
    run = Run.of(spark, data_dir)
    names = _names(run)
    rows = []
    for stage, bundle in (("gate", gate_models(run)), ("direction", direction_models(run))):
        imp = bundle["production"].featureImportances.toArray().tolist()
        rows += [(stage, names[i], float(v)) for i, v in enumerate(imp)]
    df = spark.createDataFrame(rows, "model string, feature string, importance double")
    w = Window.partitionBy("model").orderBy(F.col("importance").desc(), F.col("feature"))
    return df.withColumn("rank", F.row_number().over(w))


def _background(run: Run) -> DataFrame:
    from pricewake.operators.attribution import background_sample
    return run.table("attribution_background", lambda: background_sample(
        layers.training(run).filter(F.col("split") == "train")))


def feature_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapley attribution of the three-class probabilities per test event, feature and class.

    Side tables of the run: mean absolute value per feature and class, and the
    top five features of each event for its predicted class.
    """
    from pricewake.operators import attribution as at
    run = Run.of(spark, data_dir)
    models = three_class_models(run)["models"]
    test = layers.training(run).filter(F.col("split") == "test")
    attr = run.table("attributions", lambda: at.three_class_attribution(models, test, _background(run), _names(run)))
    run.table("attribution_global", lambda: at.global_importance(attr))
    predicted = md.three_class_probabilities(models, test).select("event_id", "predicted")
    run.table("attribution_top", lambda: at.top_features(attr, predicted))
    return attr


def new_events(run: Run) -> DataFrame:
    """Events without a labelled outcome, whatever their age."""
    return layers.features(run).join(layers.labelled(run).select("event_id"), "event_id", "left_anti")


def score_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three probabilities and the top five attributions of each event without an outcome.

    Features come from the run's history; models, feature order and threshold are those last published.
    A move is up or down as the direction stage says, so the three probabilities add up to 1.
    """
    from pricewake.operators import attribution as at
    run = Run.of(spark, data_dir)

    def build() -> DataFrame:
        models = published_models(run)
        names = models.manifest["features"]

        def score(rows: DataFrame) -> DataFrame:
            p, up = F.col("_p_move"), F.col("_p_up")
            scored = ms.cascade(models, rows).withColumns({"p_down": p * (1 - up), "p_flat": 1 - p, "p_up": p * up})
            return scored.withColumn("predicted", predicted_class(F.col("p_down"), F.col("p_flat"), F.col("p_up")))

        rows = ms.align_features(new_events(run), names, _names(run)).select("event_id", "x").checkpoint()
        background = run.table("new_event_background", lambda: at.background_sample(
            ms.align_features(layers.training(run), names, _names(run))))
        scored = score(rows).select("event_id", "p_down", "p_flat", "p_up", "predicted")
        attr = at.class_attribution(score, rows, background, names)
        top = at.top_features(attr, scored).groupBy("event_id").agg(
            F.array_sort(F.collect_list(F.struct("rank", "feature", "value"))).alias("top_features"))
        return scored.join(top, "event_id", "left").select(
            "event_id", "p_down", "p_flat", "p_up", F.col("predicted").cast("int").alias("predicted"), "top_features")

    return run.table("new_event_scores", build)


def training_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested row: counts, move rate, period, split sizes, metrics per split, classes, categories, importances."""
    from pricewake.operators.encode import attach_row
    from pricewake.operators.marts import top_categories
    from pricewake.operators.metrics import binary_metrics
    run = Run.of(spark, data_dir)
    data = layers.training(run)
    lab = layers.labelled(run)
    g, d, cv = _fit_all(run)
    preds = holdout_predictions(spark, data_dir).join(data.select("event_id", "moved"), "event_id")
    metrics = binary_metrics(preds.select(F.col("prod_split").alias("split"), F.col("moved").alias("label"),
                                          F.col("p_move").alias("score")))
    parts = [
        data.agg(F.count(F.lit(1)).alias("rows"), F.sum("moved").alias("movers"),
                 F.avg("moved").alias("move_rate"), F.min("event_ts").alias("first_event"),
                 F.max("event_ts").alias("last_event"), F.count_distinct("symbol").alias("companies")),
        data.groupBy("split").count().agg(F.map_from_entries(F.collect_list(F.struct("split", "count"))).alias("split_sizes")),
        data.groupBy("target").count().agg(F.map_from_entries(F.collect_list(
            F.struct(F.col("target").cast("string"), "count"))).alias("class_counts")),
        metrics.agg(F.collect_list(F.struct("split", "rows", "positives", "auc", "accuracy", "hit_rate")).alias("gate_metrics")),
        top_categories(lab).agg(F.collect_list(F.struct("category", "events", "pct_moved")).alias("top_categories")),
        feature_importance(spark, data_dir).filter(F.col("rank") <= 12).groupBy().agg(
            F.collect_list(F.struct("model", "rank", "feature", "importance")).alias("importances")),
        cv.select(F.struct("folds_used", "auc_mean", "auc_std").alias("temporal_cv")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = attach_row(out, p)
    out = out.withColumn("holdout_auc", F.struct(F.lit(g["holdout_auc"]).cast("double").alias("gate"),
                                                  F.lit(d["holdout_auc"]).cast("double").alias("direction")))
    out = out.withColumn("report_json", F.to_json(F.struct(*[F.col(c) for c in out.columns])))
    return run.table("training_report", lambda: out)


def retrain_publish(spark: SparkSession, data_dir: str, labeller=None, as_of: dt.datetime | None = None) -> DataFrame:
    """The weekly job: label pending events (when a labeller is given), build the dataset, fit both
    stages, evaluate, and publish the models with their predictions and report.

    Scoring in any later session uses what was published last. Returns one row describing it.
    """
    run = Run.of(spark, data_dir)
    if labeller is not None:
        from pricewake.plans.document_queries import batch_label
        new_labels = batch_label(spark, data_dir, labeller)
        run = Run.install(Run(spark, data_dir, run.cfg, extra_rows={"label_cache": new_labels}))
    stamp = (as_of or dt.datetime.now()).strftime("%Y%m%dT%H%M")
    g, d, folds = _fit_all(run)
    cv = folds.first()
    preds = holdout_predictions(spark, data_dir)
    report = training_report(spark, data_dir)
    version = publish_models(run, gate_holdout_auc=g["holdout_auc"], direction_holdout_auc=d["holdout_auc"])
    folder = f"{run.kept('models')}/versions/{version}"
    preds.write.parquet(f"{folder}/holdout_predictions")
    report.write.json(f"{folder}/training_report")
    rows = layers.training(run).count()
    return spark.createDataFrame(
        [(stamp, folder, rows, g["holdout_auc"], d["holdout_auc"], cv["folds_used"], cv["auc_mean"], cv["auc_std"],
          labeller is not None)],
        "published string, folder string, rows long, gate_holdout_auc double, direction_holdout_auc double, "
        "cv_folds int, cv_auc_mean double, cv_auc_std double, labelled boolean")
