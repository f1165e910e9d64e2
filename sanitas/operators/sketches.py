"""Approximate aggregates that merge across tasks: quantile summaries and HLL sketches.

Both are partial aggregates: every task summarises its own rows and only the
summaries cross the shuffle, so a group holding a third of all rows costs one
summary per task, not a third of the data in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanitas.functions.predicates import is_present

# percentile_approx accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# HLL sketch size (2^12 registers, about 1.6% relative standard error).
HLL_LG_K = 12


def group_quantiles(df: DataFrame, group: str, value: str, probabilities: dict,
                    count_name: str = "n_values", accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per non-NULL group with present values: exact count and approximate quantiles.

    ``probabilities`` maps output column names to quantile levels.  Each
    quantile is one of the group's values whose rank is within
    ``n / accuracy`` of the exact rank.
    """
    names, levels = list(probabilities), list(probabilities.values())
    present = df.filter(F.col(group).isNotNull() & is_present(value))
    agg = present.groupBy(group).agg(
        F.count(F.lit(1)).alias(count_name),
        F.percentile_approx(value, levels, accuracy).alias("_q"))
    return agg.select(group, count_name, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def distinct_per_group(facts: DataFrame, fact_link: str, value: str, links: DataFrame, link_key: str,
                       group: str, out: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct ``value`` per ``group``, where facts reach groups through a link table.

    Facts are first summarised into one HLL sketch per link key (a partial
    aggregate over the facts, so only sketches cross the shuffle), the
    sketches are joined to their group, and the sketches of a group are
    merged and estimated.  Facts with a NULL value or no linked group are
    left out.
    """
    sketches = (facts.filter(F.col(value).isNotNull() & F.col(fact_link).isNotNull())
                .groupBy(F.col(fact_link).alias("_link"))
                .agg(F.hll_sketch_agg(value, lg_k).alias("_sketch")))
    grouped = links.select(F.col(link_key).alias("_link"), group).filter(F.col(group).isNotNull())
    return (sketches.join(grouped, "_link").groupBy(group)
            .agg(F.hll_sketch_estimate(F.hll_union_agg("_sketch")).alias(out)))
