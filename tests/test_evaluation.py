"""Forecast evaluation on hand-made regression and classifier outputs, against pandas brute force."""

import datetime as dt
import math
import random

import pandas as pd
import pytest

from furrow.operators import evaluation


def _reg_rows(n=400, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        item = "abc"[i % 3]
        fold = ["2023-01-01", "2023-07-01", "2024-01-01"][(i // 3) % 3]
        d = dt.date(2023, 1, 1) + dt.timedelta(days=i)
        y = rng.uniform(-0.3, 0.3)
        pred = y * rng.uniform(0.0, 1.5) + rng.uniform(-0.05, 0.05)
        rows.append((fold, item, d, y, pred))
    return rows


@pytest.fixture(scope="module")
def reg(spark):
    return spark.createDataFrame(_reg_rows(), "fold string, item string, price_date date, y double, pred_y double")


def _pdf():
    df = pd.DataFrame(_reg_rows(), columns=["fold", "item", "price_date", "y", "pred_y"])
    df["ape_m"] = (df.pred_y.map(math.exp) - df.y.map(math.exp)).abs() / df.y.map(math.exp)
    df["ape_n"] = (1 - df.y.map(math.exp)).abs() / df.y.map(math.exp)
    return df


def test_mape_by_item_matches_brute_force(reg):
    got = {r.item: r for r in evaluation.mape_by_item(reg).collect()}
    df = _pdf()
    per = df.groupby("item").agg(m=("ape_m", "mean"), n=("ape_n", "mean")) * 100
    for item, row in per.iterrows():
        assert got[item].mape_model == pytest.approx(row.m)
        assert got[item].mape_naive == pytest.approx(row.n)
        assert got[item].gain_pct == pytest.approx(100 * (row.m / row.n - 1))
    assert got["ALL"].mape_model == pytest.approx(per.m.mean())


def test_fold_stability_matches_brute_force(reg):
    got = {r.item: r for r in evaluation.fold_stability(reg).collect()}
    df = _pdf()
    f = df.groupby(["item", "fold"]).agg(m=("ape_m", "mean"), n=("ape_n", "mean"))
    f["chg"] = 100 * (f.m / f.n - 1)
    for item, g in f.groupby(level=0):
        r = got[item]
        assert r.folds == len(g)
        assert r.mean_chg == pytest.approx(g.chg.mean())
        assert r.std_chg == pytest.approx(g.chg.std())
        assert r.worst_chg == pytest.approx(g.chg.max())
        win = 100 * (g.chg < 0).mean()
        assert r.win_rate == pytest.approx(win)
        want = "useful" if g.chg.mean() < 0 and win >= 70 else "harmful" if g.chg.mean() > 0 else "unstable"
        assert r.verdict == want


def test_error_diagnostics_overall_and_bands(reg):
    rows = evaluation.error_diagnostics(reg).collect()
    df = _pdf()
    overall = [r for r in rows if r.level == "all"][0]
    slope = df[["pred_y", "y"]].cov().iloc[0, 1] / df.y.var()
    assert overall.slope == pytest.approx(slope)
    assert overall.std_ratio == pytest.approx(df.pred_y.std() / df.y.std())
    assert overall.mae == pytest.approx((df.pred_y - df.y).abs().mean())
    bands = [r for r in rows if r.level == "band"]
    assert sum(r.n for r in bands) == len(df)
    months = [r for r in rows if r.level == "month"]
    assert sum(r.n for r in months) == len(df)


def test_direction_skill_cells(spark, reg):
    rng = random.Random(5)
    clf_rows = [(f, i, d, y > 0, min(1.0, max(0.0, 0.5 + y + rng.uniform(-0.1, 0.1)))) for f, i, d, y, _ in _reg_rows()]
    clf = spark.createDataFrame(clf_rows, "fold string, item string, price_date date, up boolean, prob_up double")
    out = evaluation.direction_skill(clf, reg, min_rows=5).collect()
    df = pd.DataFrame(clf_rows, columns=["fold", "item", "price_date", "up", "prob_up"])
    df["pred_y"] = [r[4] for r in _reg_rows()]
    df["month"] = [d.month for d in df.price_date]
    for r in out:
        g = df[(df.item == r.item) & (df.month == r.month)]
        assert r.n == len(g) >= 5
        assert r.clf_acc == pytest.approx(((g.prob_up > 0.5) == g.up).mean())
        assert r.reg_acc == pytest.approx(((g.pred_y > 0) == g.up).mean())
        u = g.up.mean()
        assert r.base == pytest.approx(max(u, 1 - u))
    assert sum(r.top5 for r in out) == min(5, len(out))


def test_time_routing_rules(spark, reg):
    feats = spark.createDataFrame([(i, d, 0.2 if d.day % 2 else 0.0) for _, i, d, _, _ in _reg_rows()],
                                  "item string, price_date date, seas_dev double")
    got = {r.rule: r for r in evaluation.time_routing(reg, feats).collect()}
    df = _pdf()
    macro = lambda e: (e.groupby(df.item).mean().mean()) * 100
    assert got["model"].mape == pytest.approx(macro(df.ape_m))
    assert got["naive"].mape == pytest.approx(macro(df.ape_n))
    assert got["hindsight"].mape == pytest.approx(macro(df[["ape_m", "ape_n"]].min(axis=1)))
    use = df.pred_y.abs() > 0.05
    assert got["size>0.05"].mape == pytest.approx(macro(df.ape_m.where(use, df.ape_n)))
    assert got["size>0.05"].model_share == pytest.approx(100 * use.mean())
    assert got["model"].vs_model == 0.0 and got["hindsight"].vs_model <= 0


def test_item_routing_rules(spark):
    # Item 'a' is flat in training (stale), item 'b' moves; folds are scored from hand-made errors.
    feats = spark.createDataFrame(
        [("a", dt.date(2022, 1, 1) + dt.timedelta(days=i), 100.0) for i in range(30)]
        + [("b", dt.date(2022, 1, 1) + dt.timedelta(days=i), 100.0 + i) for i in range(30)],
        "item string, price_date date, price_kg_avg double")
    rows = []
    for k, fold in enumerate(["2023-01-01", "2023-07-01", "2024-01-01"]):
        d = dt.date(2023, 1, 5) + dt.timedelta(days=180 * k)
        rows.append((fold, "a", d, 0.1, 0.1))           # model exact: wins every fold
        rows.append((fold, "b", d, 0.1, 0.5 if k < 2 else 0.1))   # model loses the first two folds
    reg = spark.createDataFrame(rows, "fold string, item string, price_date date, y double, pred_y double")
    out = {(r.fold, r.item): r for r in evaluation.item_routing(reg, feats).collect()}
    assert all(out[(f, "a")].rule_a == "naive" for f in ["2023-01-01", "2023-07-01", "2024-01-01"])
    assert [out[(f, "b")].rule_b for f in ["2023-01-01", "2023-07-01", "2024-01-01"]] == ["model", "model", "naive"]
    assert out[("2024-01-01", "b")].prior_folds == 2 and out[("2024-01-01", "b")].prior_win_rate == 0.0
    assert out[("2024-01-01", "b")].hindsight == "model"


def test_signal_spread_counts_and_passes(spark):
    d0 = dt.date(2024, 1, 1)
    rows = []
    for i in range(40):   # item a: confident every day (p = 0.9), spread over 40 days
        rows.append(("a", d0 + dt.timedelta(days=9 * i), 100.0, 110.0, 0.9, True))
    for i in range(10):   # item b: half confident
        rows.append(("b", d0 + dt.timedelta(days=30 * i), 100.0, 90.0, 0.1 if i % 2 else 0.55, False))
    rows.append(("c", d0, 100.0, 100.0, 0.5, False))   # item c: never confident
    scored = spark.createDataFrame(rows, "item string, price_date date, price double, future double, p double, up boolean")
    out = {r.item: r for r in evaluation.signal_spread(scored).collect()}
    years = (max(r[1] for r in rows) - min(r[1] for r in rows)).days / 365.25
    assert out["a"].confident_days == 40 and out["b"].confident_days == 5 and out["c"].confident_days == 0
    assert out["a"].per_year == pytest.approx(40 / years)
    assert out["a"].share_pct == pytest.approx(100 * 40 / 45) and out["c"].share_pct == 0
    assert out["a"].hit_pct == 100.0 and out["b"].hit_pct == 100.0 and out["c"].hit_pct is None
    assert out["a"].months == 12 and out["a"].spread_pass and not out["b"].spread_pass
    assert out["a"].top3_share_pct == pytest.approx(100.0) and not out["a"].concentration_pass


def test_fold_consistency_matches_brute_force(spark):
    rng = random.Random(11)
    base = [(f, "ab"[i % 2], dt.date(2023, 1, 1) + dt.timedelta(days=i), rng.random() > 0.5)
            for f in ("f1", "f2", "f3") for i in range(60)]
    a_rows = [(f, it, d, up, rng.random()) for f, it, d, up in base]
    b_rows = [(f, it, d, up, rng.random()) for f, it, d, up in base[:-10]]   # B lacks some rows
    schema = "fold string, item string, price_date date, up boolean, prob_up double"
    r = evaluation.fold_consistency(spark.createDataFrame(a_rows, schema), spark.createDataFrame(b_rows, schema)).first()
    a = pd.DataFrame(a_rows, columns=["fold", "item", "price_date", "up", "pa"])
    b = pd.DataFrame(b_rows, columns=["fold", "item", "price_date", "up", "pb"]).drop(columns="up")
    j = a.merge(b, on=["fold", "item", "price_date"])
    d = j.groupby("fold").apply(lambda g: 100 * (((g.pa > 0.5) == g.up).mean() - ((g.pb > 0.5) == g.up).mean()),
                                include_groups=False)
    assert r.folds == 3 and r.positive == int((d > 0).sum())
    assert r.mean_diff == pytest.approx(d.mean()) and r.std_diff == pytest.approx(d.std())


def test_permuted_variants_keep_each_feature_multiset(spark):
    rows = [("f1", "abc"[i % 3], dt.date(2023, 1, 1) + dt.timedelta(days=i), float(i), float(100 - i), 0.0)
            for i in range(60)]
    test = spark.createDataFrame(rows, "fold string, item string, price_date date, x1 double, x2 double, y double")
    out = evaluation._permute_each(test, ["x1", "x2"], seed=3, blocks=4, repeats=2).toPandas()
    assert len(out) == 4 * len(rows)
    for (feature, rep), g in out.groupby(["feature", "rep"]):
        other = "x2" if feature == "x1" else "x1"
        assert sorted(g[feature]) == sorted(float(r[3] if feature == "x1" else r[4]) for r in rows)
        assert sorted(g[other]) == sorted(float(r[4] if feature == "x1" else r[3]) for r in rows)
        # The untouched column still pairs with its own row.
        src = {(r[1], r[2]): (r[3], r[4]) for r in rows}
        for _, row in g.iterrows():
            assert row[other] == src[(row["item"], row["price_date"])][1 if feature == "x1" else 0]


def test_signal_month_grid_is_zero_filled(spark):
    d0 = dt.date(2024, 1, 1)
    rows = [("a", d0, 100.0, 110.0, 0.9, True), ("a", dt.date(2024, 3, 1), 100.0, 110.0, 0.8, True),
            ("b", dt.date(2024, 12, 31), 100.0, 110.0, 0.6, True)]
    scored = spark.createDataFrame(rows, "item string, price_date date, price double, future double, p double, up boolean")
    grid = {(r.item, r.month): r.confident_days for r in evaluation.signal_month_grid(scored).collect()}
    assert len(grid) == 24
    assert grid[("a", 1)] == 1 and grid[("a", 3)] == 1 and grid[("a", 2)] == 0 and grid[("b", 12)] == 0


def test_matched_comparison_counts_only_differences_beyond_the_floor(spark):
    schema = "fold string, item string, price_date date, up boolean, prob_up double"
    rng = random.Random(2)
    days = [(dt.date(2024, 1, 1) + dt.timedelta(days=i), rng.random() > 0.5, rng.uniform(0.0, 0.5)) for i in range(200)]
    sure = [("f", "a", d, up, 0.5 + c if up else 0.5 - c) for d, up, c in days]                       # always right
    worse = [("f", "a", d, up, p if i % 10 else 1 - p) for i, (_, _, d, up, p) in enumerate(sure)]    # wrong every tenth day
    a, b = spark.createDataFrame(sure, schema), spark.createDataFrame(worse, schema)
    near = evaluation.matched_comparison(a, b, (0.5,), floor=50.0).first()
    far = evaluation.matched_comparison(a, b, (0.5,), floor=1.0).first()
    cut = pd.Series([abs(r[4] - 0.5) for r in sure]).quantile(0.5)
    kept = [r[3] == (r[4] > 0.5) for r in worse if abs(r[4] - 0.5) >= cut]
    assert far.n_a == far.n_b == len(kept) == 100
    assert far.acc_a == 100.0 and far.acc_b == pytest.approx(100 * sum(kept) / len(kept))
    assert (near.verdict, far.verdict) == ("within_noise", "a_better")
    assert evaluation.matched_comparison(b, a, (0.5,), floor=1.0).first().verdict == "b_better"


def test_golden_check_tells_regressions_from_new_rows(spark):
    card = spark.createDataFrame([("a", 10, 50.0), ("b", 11, 50.0)], "grp string, n long, accuracy double")
    for name in evaluation.metrics.SCORE_COLUMNS[2:]:
        card = card.withColumn(name, card["accuracy"])
    wanted = spark.createDataFrame([("a", "accuracy", 50.005, 10), ("a", "brier", 51.0, 10), ("b", "accuracy", 51.0, 10),
                                    ("c", "accuracy", 50.0, 10)], "grp string, metric string, expected double, expected_rows long")
    found = {(r.grp, r.metric): r.status for r in evaluation.golden_metric_check(card, wanted).collect()}
    assert found == {("a", "accuracy"): "pass", ("a", "brier"): "regression", ("b", "accuracy"): "inconclusive",
                     ("c", "accuracy"): "inconclusive"}
