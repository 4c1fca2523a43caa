"""Walk-forward backtests.

Folds are a small table joined to the feature rows, never a driver-side filter loop over data.  The boosted
models and the forests of all folds are fit and scored in one Spark job (see :mod:`furrow.operators.boosting` and
:mod:`furrow.operators.forest`).  Logistic regressions are distributed MLlib fits, submitted side by side.  The
out-of-fold predictions of all folds are one DataFrame, written once to the shared work folder.
"""

from __future__ import annotations

import hashlib
import json
import math
import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, replace

from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.config import PANEL, BoostingConfig, PanelConfig

from furrow.operators.boosting import fit_and_score
from furrow.operators.cohorts import ITEM_COHORTS_SQL
from furrow.operators.features import FEATURE_MATRIX_SQL
from furrow.operators.forest import forest
from furrow.functions.keys import small
from furrow.session import checkpoint, stored

KEY = ("fold", "item", "price_date")

_FOLDS_SQL = ", ".join(f"('{s}', DATE '{s}', DATE '{e}')" for s, e in PANEL.folds)

# Reference SQL (DuckDB dialect): expanding walk-forward folds with the 10-day embargo.
FOLD_ASSIGNMENT_SQL = f"""
WITH f AS ({FEATURE_MATRIX_SQL}),
folds AS (SELECT * FROM (VALUES {_FOLDS_SQL}) t(fold, fold_start, fold_end)),
active AS (SELECT item FROM ({ITEM_COHORTS_SQL}) c WHERE cohort = 'active'),
test AS (SELECT fo.fold, f.item, f.price_date, 'test' AS role
         FROM f JOIN folds fo ON f.price_date BETWEEN fo.fold_start AND fo.fold_end
         WHERE f.item IN (SELECT item FROM active)),
train AS (SELECT fo.fold, f.item, f.price_date, 'train' AS role
          FROM f JOIN folds fo ON f.price_date < CAST(fo.fold_start - INTERVAL {PANEL.embargo_days} DAY AS DATE)
          WHERE fo.fold IN (SELECT DISTINCT fold FROM test))
SELECT * FROM train UNION ALL SELECT * FROM test
"""

# Reference SQL (DuckDB dialect): train / validation / test split with a 10-day embargo, for the
# boundaries 2025-01-01 and 2025-07-01.
HOLDOUT_SPLIT_SQL = f"""
WITH f AS ({FEATURE_MATRIX_SQL}),
s AS (SELECT item, price_date,
             CASE WHEN price_date < DATE '2024-12-22' THEN 'train'
                  WHEN price_date >= DATE '2025-01-01' AND price_date < DATE '2025-06-21' THEN 'val'
                  WHEN price_date >= DATE '2025-07-01' THEN 'test' END AS split
      FROM f)
SELECT * FROM s WHERE split IS NOT NULL
"""

# Reference SQL (DuckDB dialect): naive, drift and seasonal forecasts of the 7-row log change.
BASELINE_FORECASTS_SQL = f"""
WITH f AS ({FEATURE_MATRIX_SQL})
SELECT a.item, a.price_date, a.y, 0.0 AS naive, coalesce(a.ret20 / 20 * 7, 0.0) AS drift,
       coalesce(b.y, 0.0) AS seasonal
FROM f a LEFT JOIN f b ON b.item = a.item AND b.price_date = CAST(a.price_date - INTERVAL 364 DAY AS DATE)
"""


# ------------------------------------------------------------------ folds and splits
def fold_table(spark, folds=PANEL.folds) -> DataFrame:
    """(fold, start, end) with the fold named by its start date."""
    return spark.createDataFrame([(s, s, e) for s, e in folds], "fold string, start string, end string") \
        .select("fold", F.col("start").cast("date"), F.col("end").cast("date"))


def fold_assignment(features: DataFrame, active_items: DataFrame, config: PanelConfig = PANEL) -> DataFrame:
    """Rows of every fold: 'train' before start minus the embargo (all items), 'test' inside the fold
    (active items only); folds without test rows are dropped."""
    folds = F.broadcast(fold_table(features.sparkSession, config.folds))
    cols = ["item", "price_date"] + (["label_date"] if config.purge else [])
    labelled = features.filter(F.col("y").isNotNull()).select(*cols)
    train_cond = F.col("price_date") < F.date_sub("start", config.embargo_days)
    if config.purge:
        # Across a long closure the horizon can span more than the embargo; purging drops those rows.
        train_cond = train_cond & (F.col("label_date") < F.col("start"))
    train = labelled.join(folds, train_cond) \
        .select("fold", "item", "price_date", F.lit("train").alias("role"))
    test = labelled.join(small(active_items.select("item").distinct()), "item", "left_semi") \
        .join(folds, F.col("price_date").between(F.col("start"), F.col("end"))) \
        .select("fold", "item", "price_date", F.lit("test").alias("role"))
    with_test = test.select("fold").distinct()
    return train.join(F.broadcast(with_test), "fold", "left_semi").unionByName(test)


def holdout_split(features: DataFrame, val_start: str, test_start: str, embargo_days: int = 10) -> DataFrame:
    """Train / validation / test by date with an embargo before each boundary; other rows dropped."""
    if val_start >= test_start:
        raise ValueError("val_start must come before test_start")
    v, t, d = F.lit(val_start).cast("date"), F.lit(test_start).cast("date"), F.col("price_date")
    split = F.when(d < F.date_sub(v, embargo_days), "train") \
        .when((d >= v) & (d < F.date_sub(t, embargo_days)), "val") \
        .when(d >= t, "test")
    return features.filter(F.col("y").isNotNull()).select("item", "price_date", split.alias("split")) \
        .filter(F.col("split").isNotNull())


def baseline_forecasts(features: DataFrame, horizon: int = PANEL.horizon) -> DataFrame:
    """Naive (0), drift (ret20 / 20 x horizon) and seasonal (y of the row 364 days earlier)."""
    lab = features.filter(F.col("y").isNotNull())
    earlier = features.select("item", F.date_add("price_date", 364).alias("price_date"), F.col("y").alias("_ys"))
    return lab.join(earlier, ["item", "price_date"], "left").select(
        "item", "price_date", "y", F.lit(0.0).alias("naive"),
        F.coalesce(F.col("ret20") / 20 * horizon, F.lit(0.0)).alias("drift"),
        F.coalesce("_ys", F.lit(0.0)).alias("seasonal"))


# ------------------------------------------------------------------ model inputs
def model_frame(features: DataFrame, feature_cols, n_items: int) -> DataFrame:
    """Feature columns as doubles; categorical columns carry nominal metadata (item code shifted by 1)."""
    cols = []
    for c in feature_cols:
        if c == "item_code":
            cols.append(_nominal_expr((F.col("item_code") + 1).cast("double"), "item_code", n_items + 1))
        elif c == "month":
            cols.append(_nominal_expr(F.col("month").cast("double"), "month", 13))
        elif c == "dayofweek":
            cols.append(_nominal_expr(F.col("dayofweek").cast("double"), "dayofweek", 8))
        else:
            cols.append(F.col(c).cast("double").alias(c))
    keep = [c for c in features.columns if c not in feature_cols]
    return features.select(*keep, *cols)


def _nominal_expr(expr, name: str, n: int):
    return expr.alias(name, metadata={"ml_attr": {"type": "nominal", "num_vals": n, "name": name}})


class MedianImputer(Estimator):
    """Fill NULL and NaN with the median of the training rows, learned in one aggregate.

    MLlib's ``Imputer`` refuses a column with no value at all, which happens in early folds for
    features that need a long history (the seasonal deviation).  Such a column imputes ``fallback``.
    """

    def __init__(self, input_cols, output_cols, fallback: float = 0.0, accuracy: int = 10000):
        super().__init__()
        self.input_cols, self.output_cols = list(input_cols), list(output_cols)
        self.fallback, self.accuracy = fallback, accuracy

    def _fit(self, dataset: DataFrame) -> "MedianImputerModel":
        clean = [F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")) for c in self.input_cols]
        row = dataset.agg(*[F.percentile_approx(e, 0.5, self.accuracy).alias(f"_m{i}")
                            for i, e in enumerate(clean)]).first()
        fills = [self.fallback if row[f"_m{i}"] is None else float(row[f"_m{i}"]) for i in range(len(clean))]
        return MedianImputerModel(self.input_cols, self.output_cols, fills)


class MedianImputerModel(Model):
    def __init__(self, input_cols, output_cols, fills):
        super().__init__()
        self.input_cols, self.output_cols, self.fills = input_cols, output_cols, fills

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns({
            o: F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")), F.lit(v))
            for c, o, v in zip(self.input_cols, self.output_cols, self.fills)})


def boosted(train: DataFrame, others: DataFrame, feature_cols, classifier: bool, cfg: BoostingConfig,
            model=("fold",), categorical=PANEL.categorical) -> DataFrame:
    """``others`` with ``prediction`` added, by one boosted model per group of ``model`` columns, fit on ``train``."""
    rows = train.withColumn("_role", F.lit(True)).unionByName(others.withColumn("_role", F.lit(False)), allowMissingColumns=True)
    return fit_and_score(rows, model, feature_cols, categorical, "label", F.col("_role"), classifier, cfg).drop("_role")


def logistic_pipeline(feature_cols, rows: int, label: str = "label", strength: float = 0.1) -> Pipeline:
    """Median-impute, standardise with training mean and deviation, L2-regularised logistic regression.

    MLlib penalises the mean loss, so an inverse penalty ``strength`` on the summed loss over the training ``rows``
    is ``1 / (strength * rows)`` here: the more rows, the less the penalty weighs.
    """
    cols = list(feature_cols)
    imputed = [f"{c}__i" for c in cols]
    return Pipeline(stages=[
        MedianImputer(cols, imputed),
        VectorAssembler(inputCols=imputed, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol=label, regParam=1 / (strength * max(rows, 1)), elasticNetParam=0.0,
                           maxIter=100)])


def logistic(train: DataFrame, others: DataFrame, feature_cols) -> DataFrame:
    """``others`` with ``prediction`` added, by one logistic regression per fold, fit on that fold's rows of ``train``.

    A fit passes over its rows about a hundred times, so they are written once, and read in as few tasks as they need.
    """
    folds = _fold_names(others)
    if not folds:
        raise ValueError("no fold has test rows")
    train = stored(train)
    sizes = {r["fold"]: r["count"] for r in train.groupBy("fold").count().collect()}

    def fit_fold(fold: str) -> DataFrame:
        rows = sizes.get(fold, 0)
        own = train.where(F.col("fold") == fold).coalesce(rows // ROWS_PER_TASK + 1)
        model = fit(logistic_pipeline(feature_cols, rows), own)
        return model.transform(others.where(F.col("fold") == fold)) \
            .select(*others.columns, vector_to_array("probability")[1].alias("prediction"))

    return _union(run_folds(fit_fold, folds))


# ------------------------------------------------------------------ walk-forward loop
def split_rows(features: DataFrame, active_items: DataFrame, config: PanelConfig = PANEL):
    """(train, test) frames, each tagged with its fold; rows with a NULL label never appear."""
    assign = fold_assignment(features, active_items, config)
    rows = features.filter(F.col("y").isNotNull())
    train = rows.join(assign.filter("role = 'train'").drop("role"), ["item", "price_date"])
    test = rows.join(assign.filter("role = 'test'").drop("role"), ["item", "price_date"])
    return train, test


def _fold_names(test: DataFrame) -> list[str]:
    return sorted(r["fold"] for r in test.select("fold").distinct().collect())


# Fits in flight at once across all threads: each holds its training data and tree statistics in
# executor memory, so the bound keeps nested fold x variant concurrency within the heap.
MAX_CONCURRENT_FITS = 4
# Training rows of a logistic regression that one task reads: fewer cost more in starting tasks than they save.
ROWS_PER_TASK = 100_000
_FIT_SLOTS = threading.BoundedSemaphore(MAX_CONCURRENT_FITS)


def fit(estimator, df: DataFrame):
    """``estimator.fit(df)`` holding one of the shared fit slots."""
    with _FIT_SLOTS:
        return estimator.fit(df)


def run_folds(fn, folds: list, workers: int = 8) -> list:
    """Run one fit per fold (or per variant) concurrently; Spark interleaves their jobs.

    Fits on the item x day matrix are dominated by per-job latency, not by data volume, so keeping
    several independent fits in flight fills the executors that a single fit leaves idle.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(folds)))) as pool:
        return list(pool.map(fn, folds))


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def walk_forward(features: DataFrame, active_items: DataFrame, n_items: int, kind: str = "classifier",
                 feature_cols=None, cfg: BoostingConfig = BoostingConfig(), config: PanelConfig = PANEL,
                 learner=None, seed: int | None = None) -> DataFrame:
    """Out-of-fold predictions: one pooled model per fold, fit on that fold's training rows only.

    ``kind`` 'classifier' predicts ``up`` (columns prob_up, confidence, correct); 'regressor' predicts
    ``y`` with absolute-error loss (column pred_y).  ``learner(train, test, feature_cols)`` swaps in another
    model: it returns the test rows with the column ``prediction``.
    """
    feature_cols = list(feature_cols or config.features)
    label = "label"
    frame = model_frame(features, feature_cols, n_items).withColumn(
        label, F.col("up").cast("double") if kind == "classifier" else F.col("y"))
    train, test = split_rows(frame, active_items, config)
    if learner is None:
        preds = boosted(train, test, feature_cols, kind == "classifier", cfg if seed is None else replace(cfg, seed=seed))
    else:
        preds = learner(train, test, feature_cols)
    if kind == "classifier":
        return preds.select(
            "fold", "item", "price_date", "price_kg_avg", "future_price", "up", F.col("prediction").alias("prob_up")
        ).withColumns({"confidence": F.abs(F.col("prob_up") - 0.5),
                       "correct": (F.col("prob_up") > 0.5) == F.col("up")})
    return preds.select("fold", "item", "price_date", "y", F.col("prediction").alias("pred_y"))


def as_scored(preds: DataFrame) -> DataFrame:
    """Backtest predictions in the scoring schema (price, future, p, up)."""
    return preds.select("fold", "item", "price_date", F.col("price_kg_avg").alias("price"),
                        F.col("future_price").alias("future"), F.col("prob_up").alias("p"), "up")


# ------------------------------------------------------------------ calibration and other learners
def calibrated_walk_forward(features: DataFrame, active_items: DataFrame, n_items: int, method: str = "isotonic",
                            cfg: BoostingConfig = BoostingConfig(), config: PanelConfig = PANEL,
                            holdout_quantile: float = 0.8) -> DataFrame:
    """Per fold: fit on training dates up to their 0.8 quantile, fit a monotone (isotonic) or sigmoid map
    from raw to calibrated probability on the later training rows, and apply both to the test rows."""
    if method not in ("isotonic", "sigmoid"):
        raise ValueError("method must be 'isotonic' or 'sigmoid'")
    cols = list(config.features)
    frame = model_frame(features, cols, n_items).withColumn("label", F.col("up").cast("double"))
    train, test = split_rows(frame, active_items, config)
    day = F.unix_date("price_date").cast("double")
    cut = train.groupBy("fold").agg(F.percentile(day, F.lit(holdout_quantile)).alias("_cut"))
    dated = train.join(F.broadcast(cut), "fold")
    held = dated.where(day > F.col("_cut")).drop("_cut")
    raw = checkpoint(boosted(dated.where(day <= F.col("_cut")).drop("_cut"),
                             held.withColumn("held", F.lit(True)).unionByName(test.withColumn("held", F.lit(False))), cols, True, cfg)
                     .select("fold", "item", "price_date", "up", "label", "held", F.col("prediction").alias("raw_prob")))
    folds = _fold_names(raw.where("not held"))

    def fit_fold(fold: str) -> DataFrame:
        own = raw.where(F.col("fold") == fold)
        cal_p, test_p = own.where("held").select("raw_prob", "label"), own.where("not held").drop("held", "label")
        vec = VectorAssembler(inputCols=["raw_prob"], outputCol="_f")
        if method == "isotonic":
            iso = fit(IsotonicRegression(featuresCol="_f", labelCol="label", predictionCol="_c"), vec.transform(cal_p))
            out = iso.transform(vec.transform(test_p)).withColumn("prob_up", F.col("_c"))
        else:
            lr = fit(LogisticRegression(featuresCol="_f", labelCol="label", regParam=0.0), vec.transform(cal_p))
            out = lr.transform(vec.transform(test_p)).withColumn("prob_up", vector_to_array("probability")[1])
        return out.select("fold", "item", "price_date", "up", "raw_prob",
                          F.least(F.greatest("prob_up", F.lit(0.0)), F.lit(1.0)).alias("prob_up"))

    return _union(run_folds(fit_fold, folds))


def alternative_learner(features: DataFrame, active_items: DataFrame, n_items: int, learner: str = "forest",
                        config: PanelConfig = PANEL, seed: int = 0) -> DataFrame:
    """Walk-forward probabilities from a random forest or a scaled L2 logistic regression."""
    if learner not in ("forest", "logistic"):
        raise ValueError("learner must be 'forest' or 'logistic'")

    def grow(train: DataFrame, test: DataFrame, feature_cols) -> DataFrame:
        return forest(train, test, feature_cols, config.categorical, seed=seed)

    preds = walk_forward(features, active_items, n_items, "classifier", config=config,
                         learner=grow if learner == "forest" else logistic)
    return preds.select("fold", "item", "price_date", "up", "prob_up", F.lit(learner).alias("learner"))


def ensemble(members: list[DataFrame]) -> DataFrame:
    """Mean probability per (fold, item, date) over the members that have the row."""
    rows = _union([m.select("fold", "item", "price_date", "up", "prob_up") for m in members])
    return rows.groupBy("fold", "item", "price_date").agg(
        F.first("up", ignorenulls=True).alias("up"), F.avg("prob_up").alias("prob_up"),
        F.count(F.lit(1)).cast("bigint").alias("members"))


def feature_subset(features, seed: int, share: float = 0.8) -> list[str]:
    """A seed-chosen share of the features (deterministic: ranked by a keyed hash)."""
    ranked = sorted(features, key=lambda f: hashlib.sha256(f"{seed}:{f}".encode()).hexdigest())
    return sorted(ranked[: max(1, int(round(share * len(features))))], key=list(features).index)


def seed_ensemble(features: DataFrame, active_items: DataFrame, n_items: int, cfg: BoostingConfig = BoostingConfig(),
                  config: PanelConfig = PANEL, seeds=(0, 1, 2, 3, 4), share: float = 0.8) -> DataFrame:
    """Mean probability of one walk-forward run per seed, each on its own ``share`` of the features.

    The runs are one plan, so the folds of all members are fitted side by side.
    """
    return ensemble([walk_forward(features, active_items, n_items, feature_cols=feature_subset(config.features, seed, share),
                                  cfg=cfg, config=config, seed=seed) for seed in seeds])


# ------------------------------------------------------------------ randomised controls
def gaussian_noise(seed: int, name: str) -> F.Column:
    """Standard-normal value keyed by (seed, item, date, name): Box-Muller on two 64-bit hashes."""
    h1 = F.xxhash64(F.lit(seed), F.col("item"), F.col("price_date"), F.lit(name), F.lit(1))
    h2 = F.xxhash64(F.lit(seed), F.col("item"), F.col("price_date"), F.lit(name), F.lit(2))
    two53 = float(2 ** 53)
    u1 = (F.shiftrightunsigned(h1, 11).cast("double") + 0.5) / two53
    u2 = (F.shiftrightunsigned(h2, 11).cast("double") + 0.5) / two53
    return F.sqrt(-2.0 * F.ln(u1)) * F.cos(2 * math.pi * u2)


def with_noise(features: DataFrame, seed: int, n: int = 4) -> tuple[DataFrame, list[str]]:
    names = [f"noise{i}" for i in range(n)]
    return features.withColumns({c: gaussian_noise(seed, c) for c in names}), names


# ------------------------------------------------------------------ lineage
def spec_version(params: dict, seed: int, feature_cols, horizon: int) -> str:
    """12 hex digits of SHA-256 over the model settings, seed, ordered features and horizon."""
    text = json.dumps({"params": params, "seed": seed, "features": list(feature_cols), "horizon": horizon},
                      sort_keys=True)
    return hashlib.sha256(text.encode()).hexdigest()[:12]


def model_version(spec: str, train_end, train_rows: int) -> str:
    """12 hex digits of SHA-256 over the spec id, last training date and training row count."""
    return hashlib.sha256(f"{spec}|{train_end}|{train_rows}".encode()).hexdigest()[:12]


def boosting_params(cfg: BoostingConfig) -> dict:
    return asdict(cfg)

