"""Find out whom to believe where sources disagree.

A claim is credible if trusted sources make it, and a source is trusted if its
claims are credible.  Both are worked out in turns until they hardly change.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanitas.session import work_dir


class Judgement(NamedTuple):
    sources: DataFrame  # source, claims, trust
    values: DataFrame  # item, value, credibility: the most credible value of each item


def judge(claims: DataFrame, rounds: int = 20) -> Judgement:
    """Trust of every source and the most credible value of every item that two or more sources make claims about.

    ``claims`` has the columns item, source and value, one row per item and
    source.  Every source starts with trust 1.  In each round a claim's credibility
    is its supporters' share of the trust of all who make a claim about the item,
    and then a source's trust is the mean credibility of its claims.  Of equally
    credible values the smaller one is returned.
    """
    spark, folder = claims.sparkSession, work_dir(claims.sparkSession, "trust")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    disputed = claims.groupBy("item").agg(F.count("*").alias("n")).where("n > 1").select("item")
    claims = stored(claims.join(disputed, "item"), "claims")
    trust = stored(claims.groupBy("source").agg(F.count("*").alias("claims"), F.lit(1.0).alias("trust")), "round-0")
    for number in range(1, rounds + 1):
        # Sources are added up per value, then per item, so an item with very many claims is one row per task.
        support = claims.join(trust, "source").groupBy("item", "value").agg(F.sum("trust").alias("support"))
        whole = support.groupBy("item").agg(F.sum("support").alias("whole"))
        credible = support.join(whole, "item").select("item", "value", F.least(F.col("support") / F.col("whole"), F.lit(1.0)).alias("credibility"))
        if number == rounds:
            credible = stored(credible, "credibility")
        trust = stored(claims.join(credible, ["item", "value"]).groupBy("source").agg(
            F.count("*").alias("claims"), F.avg("credibility").alias("trust")), f"round-{number}")
    best = F.max_by("value", F.struct("credibility", (-F.col("value")).alias("smaller"))).alias("value")
    return Judgement(trust, stored(credible.groupBy("item").agg(best, F.max("credibility").alias("credibility")), "values"))
