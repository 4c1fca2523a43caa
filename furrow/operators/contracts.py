"""Farm contracts: how far growers' offers were taken up, and the contract price against the market's."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.operators.dims import canonical_items


def contract_price_gap(contracts: DataFrame, daily: DataFrame, crop_dim: DataFrame) -> DataFrame:
    """Per item and month: quantity applied for and contracted, the price agreed, and its gap to the mean daily price.

    Quantities that aren't numbers are skipped.  A missing part or a division by zero gives NULL.
    """
    def share(part: str, whole: str):
        return F.col(part) / F.nullif(F.col(whole), F.lit(0.0))

    agreed = canonical_items(contracts.where("month is not null"), crop_dim).groupBy("item", "month").agg(
        F.sum("kg_applied").alias("apply_kg"), F.sum("kg_contracted").alias("contract_kg"), F.sum("won_contracted").alias("contract_won"))
    market = daily.groupBy("item", F.trunc("price_date", "month").alias("month")).agg(F.avg("price_kg_avg").alias("market_price"))
    return (agreed.join(market, ["item", "month"], "left")
            .withColumn("uptake_pct", 100 * share("contract_kg", "apply_kg"))
            .withColumn("contract_price", share("contract_won", "contract_kg"))
            .withColumn("gap_pct", 100 * (share("contract_price", "market_price") - 1))
            .select("item", "month", "apply_kg", "contract_kg", "contract_won", "uptake_pct", "contract_price", "market_price", "gap_pct"))
