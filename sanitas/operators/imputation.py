"""Learned imputation of a numeric value from categorical context, fitted with Spark aggregates.

The model is additive on the log scale:

    log(value) = mean + sum over factors f of effect_f[level of f]

Each effect is a shrunken mean of the residual of its level (ridge
regularised: sum of residuals / (rows + shrinkage)), so a level seen on few
rows stays close to zero.  Effects are fitted by backfitting: a few rounds,
each updating one factor at a time against the residual of the others.
Every update is one partial aggregate per factor and a join of small
per-level tables, so the fit scales with the data and a very common level is
summed within each task before the shuffle.  Effect tables are checkpointed
after each round to keep plans short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SHRINKAGE = 5.0


def _effect_name(factor: str) -> str:
    return f"_eff_{factor}"


def _with_effects(df: DataFrame, effects: dict) -> DataFrame:
    out = df
    for factor, table in effects.items():
        out = out.join(table, factor, "left")
    return out.fillna(0.0, subset=[_effect_name(f) for f in effects])


def fit_additive_log_model(train: DataFrame, target: str, factors: list[str], rounds: int = 2,
                           shrinkage: float | dict = DEFAULT_SHRINKAGE, checkpoint: bool = True):
    """Fit the additive log model on rows with a positive ``target``.

    Returns ``(mean, effects)``: the global mean of log(target) and, per
    factor, a DataFrame ``[factor, _eff_<factor>]``.  Rows with a NULL
    factor level contribute nothing to that factor's effect.
    """
    shrink = shrinkage if isinstance(shrinkage, dict) else {f: shrinkage for f in factors}
    data = (train.filter(F.col(target) > 0)
            .select(*factors, F.log(F.col(target)).alias("_y")))
    if checkpoint:  # every step reads them
        data = data.checkpoint()
    mean = data.agg(F.avg("_y")).first()[0]
    if mean is None:
        raise ValueError("no positive values to learn from")
    effects: dict = {}
    for _ in range(rounds):
        for factor in factors:
            others = {f: t for f, t in effects.items() if f != factor}
            base = _with_effects(data, others)
            resid = F.col("_y") - F.lit(mean)
            for f in others:
                resid = resid - F.col(_effect_name(f))
            table = (base.filter(F.col(factor).isNotNull())
                     .groupBy(factor)
                     .agg((F.sum(resid) / (F.count(F.lit(1)) + F.lit(shrink[factor]))).alias(_effect_name(factor))))
            effects[factor] = table.checkpoint() if checkpoint else table
    return mean, effects


def predict_additive_log_model(df: DataFrame, mean: float, effects: dict, out: str) -> DataFrame:
    """Add ``out`` = exp(mean + effects of the row's levels); unseen or NULL levels add nothing."""
    scored = _with_effects(df, effects)
    total = F.lit(mean)
    for f in effects:
        total = total + F.col(_effect_name(f))
    return scored.withColumn(out, F.exp(total)).drop(*[_effect_name(f) for f in effects])
