"""Walk-forward folds, embargo boundaries and a planted signal."""

import datetime as dt

from pyspark.sql import functions as F

from furrow.config import BoostingConfig, PanelConfig
from furrow.operators import backtest


def _features(spark, days=400, items=("a", "b")):
    rows = []
    d0 = dt.date(2022, 6, 1)
    for k, item in enumerate(items):
        for i in range(days):
            d = d0 + dt.timedelta(days=i)
            signal = ((i * 7 + k * 3) % 13) - 6.0          # planted: the label follows ret1's sign
            rows.append((item, d, 100.0, 101.0, signal / 100.0, signal > 0, signal,
                         d.month, (d.isoweekday() % 7) + 1, k))
    return spark.createDataFrame(
        rows, "item string, price_date date, price_kg_avg double, future_price double, y double, up boolean, "
              "ret1 double, month int, dayofweek int, item_code int")


CONFIG = PanelConfig(folds=(("2023-01-01", "2023-03-31"), ("2023-04-01", "2023-06-30")),
                     features=("ret1", "month", "dayofweek", "item_code"))


def test_embargo_boundary(spark):
    feats = _features(spark)
    active = spark.createDataFrame([("a",)], "item string")
    a = backtest.fold_assignment(feats, active, CONFIG)
    train = a.filter("role = 'train' AND fold = '2023-01-01'")
    assert train.agg(F.max("price_date")).first()[0] == dt.date(2022, 12, 21)
    test = a.filter("role = 'test'")
    assert {r.item for r in test.select("item").distinct().collect()} == {"a"}
    assert set(train.select("item").distinct().toPandas()["item"]) == {"a", "b"}


def test_planted_signal_is_learned(spark):
    feats = _features(spark)
    active = spark.createDataFrame([("a",), ("b",)], "item string")
    cfg = BoostingConfig(max_iter=10, step_size=0.3, max_leaves=8, min_instances_per_node=5)
    preds = backtest.walk_forward(feats, active, 2, "classifier", cfg=cfg, config=CONFIG)
    n_test = backtest.fold_assignment(feats, active, CONFIG).filter("role = 'test'").count()
    assert preds.count() == n_test
    assert preds.groupBy("fold", "item", "price_date").count().filter("count > 1").count() == 0
    r = preds.agg(F.min("prob_up").alias("lo"), F.max("prob_up").alias("hi"),
                  F.avg(F.col("correct").cast("double")).alias("acc")).first()
    assert 0.0 <= r.lo <= r.hi <= 1.0
    assert r.acc > 0.9


def test_all_missing_feature_in_a_fold_is_imputed(spark):
    feats = _features(spark).withColumn("ret1", F.when(F.col("price_date") >= "2023-01-01", F.col("ret1")))
    active = spark.createDataFrame([("a",)], "item string")
    cfg = BoostingConfig(max_iter=3, max_leaves=4, min_instances_per_node=5)
    preds = backtest.walk_forward(feats, active, 2, "regressor", cfg=cfg, config=CONFIG)
    assert preds.count() > 0


def test_daily_signal_lineage_and_rules(spark):
    from furrow.operators import live

    feats = _features(spark).withColumns({
        "dev5": F.lit(None).cast("double"), "days_to_major_holiday": F.lit(3)})
    cfg = BoostingConfig(max_iter=5, step_size=0.3, max_leaves=4, min_instances_per_node=5)
    config = PanelConfig(features=("ret1", "month", "dayofweek", "item_code"))
    crop = spark.createDataFrame([("a", 30), ("b", None)], "item_name string, shelf_life_days bigint")
    active = spark.createDataFrame([("a",), ("b",)], "item string")
    last = feats.agg(F.max("price_date")).first()[0]
    out = live.daily_signal(feats, active, crop, 2, as_of=last, cfg=cfg, config=config).collect()
    assert {r.item for r in out} == {"a", "b"}
    for r in out:
        assert r.price_date == last and r.train_end < last and r.horizon == 7
        assert len(r.spec_version) == 12 and len(r.model_version) == 12
        confident = abs(r.prob_up - 0.5) >= 0.2
        expected = "hold" if confident and r.prob_up > 0.5 else "sell" if confident else "abstain"
        assert r.signal == expected
    storage = {r.item: (r.storage_days, r.is_storable) for r in out}
    assert storage == {"a": (30, True), "b": (0, False)}
    assert [r.confidence for r in out] == sorted((r.confidence for r in out), reverse=True)


def test_purge_drops_labels_reaching_the_fold(spark):
    from dataclasses import replace

    rows = [("a", dt.date(2022, 12, 1), dt.date(2022, 12, 10), 0.1),    # label before the fold: kept
            ("a", dt.date(2022, 12, 23), dt.date(2023, 1, 3), 0.1),     # inside the embargo window: dropped
            ("a", dt.date(2022, 12, 15), dt.date(2023, 1, 2), 0.1),     # label reaches the fold: purged
            ("a", dt.date(2023, 1, 5), dt.date(2023, 1, 12), 0.1)]      # test row
    feats = spark.createDataFrame(rows, "item string, price_date date, label_date date, y double")
    active = spark.createDataFrame([("a",)], "item string")
    cfg = PanelConfig(folds=(("2023-01-01", "2023-03-31"),))
    plain = {r.price_date for r in backtest.fold_assignment(feats, active, cfg).filter("role = 'train'").collect()}
    purged = {r.price_date for r in backtest.fold_assignment(feats, active, replace(cfg, purge=True))
              .filter("role = 'train'").collect()}
    assert plain == {dt.date(2022, 12, 1), dt.date(2022, 12, 15)}
    assert purged == {dt.date(2022, 12, 1)}


def test_seed_ensemble_is_the_mean_of_its_members(spark):
    feats, active = _features(spark), spark.createDataFrame([("a",), ("b",)], "item string")
    cfg = BoostingConfig(max_iter=4, step_size=0.3, max_leaves=4, min_instances_per_node=5)
    names = CONFIG.features
    found = {(r.fold, r.item, r.price_date): r for r in backtest.seed_ensemble(feats, active, 2, cfg, CONFIG, seeds=(0, 3), share=0.5).collect()}
    own = [{(r.fold, r.item, r.price_date): r.prob_up for r in backtest.walk_forward(
        feats, active, 2, feature_cols=backtest.feature_subset(names, seed, 0.5), cfg=cfg, config=CONFIG, seed=seed).collect()} for seed in (0, 3)]
    assert found and found.keys() == own[0].keys() == own[1].keys()
    assert all(r.members == 2 and abs(r.prob_up - (own[0][key] + own[1][key]) / 2) < 1e-12 for key, r in found.items())


def test_logistic_penalty_follows_the_training_rows():
    few, many = (backtest.logistic_pipeline(["ret1"], n).getStages()[-1].getRegParam() for n in (100, 10_000))
    assert few == 0.1 and many == 0.001
