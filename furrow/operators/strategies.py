"""Ways to train compared on the same test rows: how often to refit, on which items, and with which data.

All models of a comparison are fit and scored in one Spark job, one per fold and variant.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.config import PANEL, BoostingConfig, PanelConfig
from furrow.functions.keys import small
from furrow.operators import backtest, metrics


def _labelled(features: DataFrame, n_items: int, classifier: bool, columns: Sequence[str]) -> DataFrame:
    label = F.col("up").cast("double") if classifier else F.col("y")
    return backtest.model_frame(features, columns, n_items).withColumn("label", label).where("y is not null")


def refit_frequency(features: DataFrame, active_items: DataFrame, n_items: int, once: DataFrame,
                    cfg: BoostingConfig = BoostingConfig(), config: PanelConfig = PANEL) -> DataFrame:
    """Scores per fold, and over all, of one model a fold against a new model every calendar quarter.

    ``once`` holds the predictions of one model per fold.  A quarter's model learns from all rows dated before the quarter,
    less the embargo, and scores that quarter only, so both variants score the same rows.
    """
    frame = _labelled(features, n_items, True, config.features)
    test = backtest.split_rows(frame, active_items, config)[1].withColumn("quarter", F.trunc("price_date", "quarter"))
    quarters = F.broadcast(test.select("fold", "quarter").distinct())  # a few for each fold
    train = frame.join(quarters, F.col("price_date") < F.date_sub("quarter", config.embargo_days))
    often = backtest.boosted(train, test, config.features, True, cfg, model=("fold", "quarter")).withColumnRenamed("prediction", "prob_up")
    rows = (backtest.as_scored(once).withColumn("variant", F.lit("fold"))
            .unionByName(backtest.as_scored(often).withColumn("variant", F.lit("quarter"))))
    model = F.when(F.col("variant") == "fold", F.col("fold")).otherwise(F.concat("fold", F.trunc("price_date", "quarter").cast("string")))
    scored = metrics.derive(rows, config.threshold).withColumn("model", model) \
        .withColumn("fold", F.explode(F.array("fold", F.lit("all"))))
    fits = scored.groupBy("fold", "variant").agg(F.count_distinct("model").alias("fits"))
    card = metrics.finish(scored.groupBy("fold", "variant").agg(*metrics.score_aggs()), ["fold", "variant"])
    return fits.join(card, ["fold", "variant"]).select("fold", "variant", "fits", "n", "accuracy", "confident_accuracy", "coverage", "brier")


def by_scope(features: DataFrame, items: DataFrame, n_items: int, classifier: bool, cfg: BoostingConfig = BoostingConfig(),
             config: PanelConfig = PANEL) -> DataFrame:
    """Predictions for the test rows of ``items``, by models that learn from these items together (scope 'cohort') and
    from each alone ('item').  An item without training rows in a fold gets no prediction there."""
    train, test = backtest.split_rows(_labelled(features, n_items, classifier, config.features), items, config)
    train = train.join(small(items.select("item").distinct()), "item", "left_semi")
    scopes = F.inline(F.array(F.struct(F.lit("cohort").alias("scope"), F.lit("").alias("own")),
                              F.struct(F.lit("item").alias("scope"), F.col("item").alias("own"))))
    return backtest.boosted(train.select("*", scopes), test.select("*", scopes), config.features, classifier, cfg,
                            model=("fold", "scope", "own")).drop("own")


def training_scope_comparison(scoped: DataFrame, pooled: DataFrame) -> DataFrame:
    """Forecast error and direction accuracy of pooled, cohort-only and per-item training on the same test rows.

    ``scoped`` comes from :func:`by_scope` with regressors, ``pooled`` from a backtest on all items.
    """
    rows = (scoped.select("scope", "item", "fold", "price_date", "y", F.col("prediction").alias("pred_y"))
            .unionByName(pooled.select(F.lit("pooled").alias("scope"), "item", "fold", "price_date", "y", "pred_y")))

    def error(forecast) -> F.Column:  # of the price itself, in percent
        return 100 * F.avg(F.abs(F.exp(forecast - F.col("y")) - 1))

    return rows.groupBy("scope").agg(
        F.count("*").alias("n"), F.count("pred_y").alias("n_scored"), error(F.col("pred_y")).alias("mape"),
        error(F.lit(0.0)).alias("mape_naive"),
        (100 * F.avg(((F.col("pred_y") > 0) == (F.col("y") > 0)).cast("double"))).alias("direction_accuracy"))


def strategy_crossover_cost(scoped: DataFrame, pooled: DataFrame, threshold: float = PANEL.threshold) -> DataFrame:
    """Storage cost, in percent of the stored value, at which a narrower training earns the same as the pooled one.

    A strategy that stores more often gains more but pays more storage, so below this cost it is the better one.  Only
    rows that both strategies scored count.
    """
    key = ["fold", "item", "price_date"]
    ours = scoped.where("prediction is not null").select(
        "scope", *key, F.col("price_kg_avg").alias("price"), F.col("future_price").alias("future"), "up", F.col("prediction").alias("p"))
    both = ours.join(pooled.select(*key, F.col("prob_up").alias("base_p")), key)

    def card(rows: DataFrame, gain: str, held: str) -> DataFrame:
        found = metrics.derive(rows, threshold).groupBy("scope").agg(*metrics.score_aggs())
        return metrics.finish(found, ["scope", F.col("_mh").alias(held)]).select("scope", "n", held, F.col("gain_pct").alias(gain))

    joined = card(both, "gain_pct", "held_share").join(
        card(both.withColumn("p", F.col("base_p")), "base_gain_pct", "base_held_share").drop("n"), "scope")
    more = F.nullif(F.col("held_share") - F.col("base_held_share"), F.lit(0.0))
    return joined.select(F.col("scope").alias("strategy"), F.lit("pooled").alias("baseline"), "n", "gain_pct", "held_share",
                         "base_gain_pct", "base_held_share", ((F.col("gain_pct") - F.col("base_gain_pct")) / more).alias("crossover_pct"))


def supply_gain_consistency(base: DataFrame, supply: DataFrame, min_rows: int = 30, share: float = 0.4) -> DataFrame:
    """Per item: in how many folds shipment data improves the accuracy of the surest ``share`` of the calls.

    ``base`` and ``supply`` are backtests without and with the shipment columns.  Folds in which an item has fewer than
    ``min_rows`` rows don't count.
    """
    def accuracy(preds: DataFrame, name: str) -> DataFrame:
        pair = ["fold", "item"]
        cuts = preds.groupBy(*pair).agg(F.percentile("confidence", F.lit(1 - share)).alias("cut"), F.count("*").alias("rows")) \
            .where(F.col("rows") >= min_rows)
        return preds.join(small(cuts), pair).where("confidence >= cut").groupBy(*pair).agg((100 * F.avg(F.col("correct").cast("double"))).alias(name))

    gain = F.col("with_supply") - F.col("without")
    return (accuracy(supply, "with_supply").join(accuracy(base, "without"), ["fold", "item"]).groupBy("item")
            .agg(F.count("*").alias("folds"), F.avg(gain).alias("mean_diff"), F.stddev_samp(gain).alias("std_diff"),
                 F.count_if(gain > 0).alias("positive")))
