"""Decision metrics over scored predictions.

Input rows carry ``item, price_date, price`` (today's price), ``future`` (the price at the horizon),
``p`` (probability of a rise) and ``up`` (whether it rose).  Every metric is a conditional aggregate,
so a whole sweep (thresholds, cohorts, periods) is one grouped aggregation over an exploded row set,
never a driver loop.  Undefined values are NULL, never 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.config import PANEL, SWEEP_THRESHOLDS
from furrow.functions.keys import small
from furrow.functions.quantiles import quantiles

SCORE_COLUMNS = ("n", "accuracy", "confident_accuracy", "coverage", "gain_pct", "breakeven_pct",
                 "holds_per_item_year", "brier", "log_loss")
EPS = 1e-15


def with_period(df: DataFrame, date: str = "price_date") -> DataFrame:
    """Half-year label 'YYYYH1' / 'YYYYH2' of the date."""
    half = F.when(F.month(date) <= 6, F.lit("H1")).otherwise(F.lit("H2"))
    return df.withColumn("period", F.concat(F.year(date).cast("string"), half))


def derive(df: DataFrame, threshold=PANEL.threshold) -> DataFrame:
    """confidence, confident, held, correct and realized price at a threshold (a literal or a column)."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    conf = F.abs(F.col("p") - 0.5)
    return df.withColumns({"confidence": conf}).withColumns({
        "confident": F.col("confidence") >= t,
        "correct": (F.col("p") > 0.5) == F.col("up"),
    }).withColumns({
        "held": (F.col("p") > 0.5) & F.col("confident"),
    }).withColumns({
        "realized": F.when(F.col("held"), F.col("future")).otherwise(F.col("price")),
    })


def _pct(c: Column) -> Column:
    return 100.0 * F.avg(c.cast("double"))


def score_aggs() -> list[Column]:
    """Partial sums of the scorecard; ``finish`` turns them into the eight metrics."""
    p = F.least(F.greatest(F.col("p"), F.lit(EPS)), F.lit(1 - EPS))
    y = F.col("up").cast("double")
    return [
        F.count(F.lit(1)).alias("n"),
        _pct(F.col("correct")).alias("accuracy"),
        _pct(F.when(F.col("confident"), F.col("correct"))).alias("confident_accuracy"),
        _pct(F.col("confident")).alias("coverage"),
        F.avg("realized").alias("_mr"),
        F.avg("price").alias("_mp"),
        F.avg(F.col("held").cast("double")).alias("_mh"),
        F.count_if(F.col("held")).alias("_holds"),
        F.min("price_date").alias("_d0"),
        F.max("price_date").alias("_d1"),
        F.size(F.collect_set("item")).alias("_items"),
        F.avg((F.col("p") - y) * (F.col("p") - y)).alias("brier"),
        (-F.avg(y * F.ln(p) + (1 - y) * F.ln(1 - p))).alias("log_loss"),
    ]


def finish(agg: DataFrame, keys: list[str], items: Column | None = None) -> DataFrame:
    """Scorecard columns from ``score_aggs``; ``items`` overrides the item count (declared cohort size)."""
    gain = (F.try_divide(F.col("_mr"), F.col("_mp")) - 1) * 100
    years = F.date_diff("_d1", "_d0") / 365.25
    n_items = items if items is not None else F.col("_items")
    holds = F.when((years > 0) & (n_items > 0), F.col("_holds") / years / n_items)
    return agg.select(
        *keys,
        F.col("n").cast("bigint"), "accuracy", "confident_accuracy", "coverage",
        gain.alias("gain_pct"),
        F.when(F.col("_mh") > 0, gain / F.col("_mh")).alias("breakeven_pct"),
        holds.alias("holds_per_item_year"),
        "brier", "log_loss",
    )


def scorecard(scored: DataFrame, threshold: float = PANEL.threshold) -> DataFrame:
    """The eight decision metrics over all rows, as one row."""
    return finish(derive(scored, threshold).agg(*score_aggs()), [])


def cohort_scorecard(scored: DataFrame, cohorts: DataFrame, threshold: float = PANEL.threshold) -> DataFrame:
    """Scorecard per item (level 'item') and per cohort (level 'cohort', declared member count)."""
    d = derive(scored, threshold)
    by_item = d.groupBy(F.lit("item").alias("level"), F.col("item").alias("grp")).agg(*score_aggs())
    by_item = finish(by_item, ["level", "grp"], F.lit(1))
    size = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("_size"))
    member = small(cohorts.select("cohort", "item"))
    by_cohort = d.join(member, "item").groupBy(F.lit("cohort").alias("level"), F.col("cohort").alias("grp")) \
        .agg(*score_aggs()).join(F.broadcast(size.withColumnRenamed("cohort", "grp")), "grp")
    by_cohort = finish(by_cohort, ["level", "grp"], F.col("_size"))
    return by_item.unionByName(by_cohort)


def coverage_threshold(scored: DataFrame, coverage: float) -> DataFrame:
    """One-row frame with the interpolated (1 - coverage) quantile of confidence."""
    if not 0 < coverage <= 1:
        raise ValueError("coverage must be in (0, 1]")
    conf = F.abs(F.col("p") - 0.5)
    return quantiles(scored, {"threshold": (conf, 1.0 - coverage)})


def score_at_coverage(scored: DataFrame, coverage: float = 0.32) -> DataFrame:
    """Scorecard at the threshold selecting the requested share of rows as confident (ties kept)."""
    t = coverage_threshold(scored, coverage)
    d = derive(scored.drop("threshold").crossJoin(F.broadcast(t)), F.col("threshold"))
    return finish(d.groupBy("threshold").agg(*score_aggs()), ["threshold"])


def _sweep(scored: DataFrame, thresholds=SWEEP_THRESHOLDS) -> DataFrame:
    ts = F.array(*[F.lit(float(t)) for t in thresholds])
    return derive(scored.withColumn("t", F.explode(ts)), F.col("t"))


def confidence_sweep(scored: DataFrame, cohorts: DataFrame, min_rows: int = 50,
                     thresholds=SWEEP_THRESHOLDS) -> DataFrame:
    """Per cohort and threshold: confident rows, coverage, confident accuracy, gain and break-even.

    Thresholds run upward while the cohort keeps at least ``min_rows`` confident rows.
    """
    d = _sweep(scored.join(small(cohorts.select("cohort", "item")), "item"), thresholds)
    agg = d.groupBy("cohort", "t").agg(F.count_if("confident").alias("n"), *score_aggs()[1:])
    out = finish(agg.withColumnRenamed("n", "_nc").withColumn("n", F.col("_nc")), ["cohort", "t", "_nc"])
    w = Window.partitionBy("cohort").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    out = out.withColumn("_ok", F.min((F.col("_nc") >= min_rows).cast("int")).over(w)).filter("_ok = 1")
    return out.select("cohort", F.col("t").alias("threshold"), F.col("_nc").cast("bigint").alias("n"),
                      "coverage", "confident_accuracy", "gain_pct", "breakeven_pct")


def accuracy_breakdown(scored: DataFrame, threshold: float = PANEL.threshold) -> DataFrame:
    """Accuracy, confident accuracy, counts and up-rate overall, per half-year and per item."""
    d = derive(with_period(scored), threshold)
    cells = F.array(
        F.struct(F.lit("all").alias("level"), F.lit("all").alias("grp")),
        F.struct(F.lit("period").alias("level"), F.col("period").alias("grp")),
        F.struct(F.lit("item").alias("level"), F.col("item").alias("grp")),
    )
    return d.select("*", F.inline(cells)).groupBy("level", "grp").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.count_if("confident").cast("bigint").alias("n_confident"),
        _pct(F.col("correct")).alias("accuracy"),
        _pct(F.when(F.col("confident"), F.col("correct"))).alias("confident_accuracy"),
        _pct(F.col("up")).alias("up_rate"),
    )


def confident_by_month(scored: DataFrame, threshold: float = PANEL.threshold) -> DataFrame:
    """Confident rows per calendar month and the share of them that are holds."""
    d = derive(scored, threshold).filter("confident")
    return d.groupBy(F.month("price_date").cast("int").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_confident"),
        _pct(F.col("p") > 0.5).alias("hold_pct"))


def _bin_of(x: Column, width: float, bins: int, close_last: bool) -> Column:
    """Index k with k*width <= x < (k+1)*width, the edges computed exactly as the reported bounds."""
    b0 = F.floor(x / width).cast("int")
    b = F.when(x < b0 * width, b0 - 1).when(x >= (b0 + 1) * width, b0 + 1).otherwise(b0)
    if close_last:
        b = F.when(b == bins, F.lit(bins - 1)).otherwise(b)
    return F.when((b >= 0) & (b < bins), b)


def confidence_histogram(scored: DataFrame, bins: int = 25, top: float = 0.5) -> DataFrame:
    """Equal bins of confidence on [0, top]; the last bin holds ``top``; empty bins included."""
    width = top / bins
    spark = scored.sparkSession
    conf = F.abs(F.col("p") - 0.5)
    counts = scored.select(_bin_of(conf, width, bins, True).alias("bin")).groupBy("bin") \
        .agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return grid.join(F.broadcast(counts), "bin", "left").select(
        "bin", (F.col("bin") * width).alias("lo"), ((F.col("bin") + 1) * width).alias("hi"),
        ((F.col("bin") * width + (F.col("bin") + 1) * width) / 2).alias("mid"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def reliability_bins(scored: DataFrame, bins: int = 10, min_rows: int = 40) -> DataFrame:
    """Mean predicted probability against observed up-rate per [k/bins, (k+1)/bins) bin with n >= min_rows."""
    # The product may be off by one bin at an edge; the edges themselves are k / bins.
    near = F.floor(F.col("p") * bins).cast("int")
    exact = F.when(F.col("p") < near / bins, near - 1).when(F.col("p") >= (near + 1) / bins, near + 1).otherwise(near)
    d = derive(scored).withColumn("bin", exact).filter(F.col("bin").between(0, bins - 1))
    agg = d.groupBy("bin").agg(
        F.count(F.lit(1)).alias("n"), F.avg("p").alias("mean_p"),
        F.avg(F.col("up").cast("double")).alias("up_rate"), _pct(F.col("correct")).alias("accuracy"))
    return agg.filter(F.col("n") >= min_rows).select(
        "bin", (F.col("bin") / bins).alias("lo"), ((F.col("bin") + 1) / bins).alias("hi"),
        F.col("n").cast("bigint"), "mean_p", "up_rate", "accuracy")


def timing_value(scored: DataFrame, threshold: float = PANEL.threshold) -> DataFrame:
    """Value of waiting for sellers (confident rise) and buyers (confident fall), against always waiting."""
    d = derive(scored, threshold)
    d = d.select("*", F.explode(F.array(
        F.struct(F.lit("seller").alias("side"), ((F.col("p") > 0.5) & F.col("confident")).alias("wait")),
        F.struct(F.lit("buyer").alias("side"), ((F.col("p") < 0.5) & F.col("confident")).alias("wait")),
    )).alias("s"))
    d = d.select("*", F.explode(F.array(F.col("item"), F.lit("ALL"))).alias("grp"))
    paid = F.when(F.col("s.wait"), F.col("future")).otherwise(F.col("price"))
    agg = d.groupBy(F.col("s.side").alias("side"), "grp").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        _pct(F.col("s.wait")).alias("wait_pct"),
        F.sum(paid).alias("_sw"), F.sum("future").alias("_sf"), F.sum("price").alias("_sp"))
    seller = F.col("side") == "seller"
    sw, sf = F.try_divide(F.col("_sw"), F.col("_sp")), F.try_divide(F.col("_sf"), F.col("_sp"))
    value = F.when(seller, (sw - 1) * 100).otherwise((1 - sw) * 100)
    always = F.when(seller, (sf - 1) * 100).otherwise((1 - sf) * 100)
    return agg.select("side", "grp", "n", "wait_pct", value.alias("value_pct"), always.alias("always_pct"))


def spike_alarm(scored: DataFrame, thresholds=(0.4, 0.5, 0.6, 0.7, 0.8), spike: float = 1.1) -> DataFrame:
    """Precision, recall and base rate of the alarm ``p > t`` for rises above ``spike`` x price."""
    import math
    is_spike = F.ln(F.try_divide(F.col("future"), F.col("price"))) > math.log(spike)
    d = scored.select("p", is_spike.alias("spike"),
                      F.explode(F.array(*[F.lit(float(t)) for t in thresholds])).alias("t"))
    alarm = F.col("p") > F.col("t")
    agg = d.groupBy("t").agg(
        F.count_if(alarm).alias("alarms"), F.count_if("spike").alias("spikes"),
        F.count_if(alarm & F.col("spike")).alias("_hit"), F.count(F.lit(1)).alias("_rows"))
    return agg.select(
        "t", F.col("alarms").cast("bigint"), F.col("spikes").cast("bigint"),
        (F.col("_hit") / F.greatest(F.col("alarms"), F.lit(1))).alias("precision"),
        (F.col("_hit") / F.greatest(F.col("spikes"), F.lit(1))).alias("recall"),
        (F.col("spikes") / F.col("_rows")).alias("base_rate"))


def threshold_walk_forward(scored: DataFrame, objective: str = "accuracy", min_coverage: float = 5.0,
                           thresholds=SWEEP_THRESHOLDS) -> DataFrame:
    """Per half-year, the threshold that did best on all earlier half-years, scored on this one.

    Sums per (period, threshold) are accumulated over earlier periods with a window, so the choice
    never sees the period it is scored on.
    """
    if objective not in ("accuracy", "breakeven"):
        raise ValueError("objective must be 'accuracy' or 'breakeven'")
    d = _sweep(with_period(scored), thresholds)
    sums = d.groupBy("period", "t").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("confident").alias("conf"),
        F.count_if(F.col("confident") & F.col("correct")).alias("hit"),
        F.sum("realized").alias("sr"), F.sum("price").alias("sp"), F.count_if("held").alias("held"))

    def metrics(rows, conf, hit, sr, sp, held):
        cov = 100.0 * conf / rows
        acc = F.when(conf > 0, 100.0 * hit / conf)
        gain = (sr / sp - 1) * 100
        be = F.when(held > 0, gain / (held / rows))
        return cov, acc, be

    w = Window.partitionBy("t").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    prior = {c: F.sum(c).over(w) for c in ("rows", "conf", "hit", "sr", "sp", "held")}
    pc, pa, pb = metrics(*prior.values())
    cc, ca, cb = metrics(*[F.col(c) for c in ("rows", "conf", "hit", "sr", "sp", "held")])
    s = sums.select("period", "t", "rows", pc.alias("p_cov"), pa.alias("p_acc"), pb.alias("p_be"),
                    cc.alias("coverage"), ca.alias("confident_accuracy"), cb.alias("breakeven_pct"),
                    F.count(F.lit(1)).over(w).alias("_earlier"))
    target = "p_acc" if objective == "accuracy" else "p_be"
    eligible = s.filter((F.col("p_cov") >= min_coverage) & F.col(target).isNotNull())
    pick = eligible.withColumn("_rn", F.row_number().over(
        Window.partitionBy("period").orderBy(F.col(target).desc(), F.col("t").asc()))).filter("_rn = 1") \
        .select("period", F.col("t").alias("chosen"))
    periods = s.filter(F.col("_earlier") > 0).select("period", "rows").distinct()
    chosen = periods.join(pick, "period", "left")
    scored_at = chosen.join(s.select("period", F.col("t").alias("chosen"), "coverage", "confident_accuracy",
                                     "breakeven_pct"), ["period", "chosen"], "left")
    return scored_at.select("period", "chosen", F.col("rows").cast("bigint").alias("n"), "coverage",
                            "confident_accuracy", "breakeven_pct")
