"""Model tiers, dashboard policy tiers, reporting bands and the model/rules arbitration."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.config import (
    BAND_HIGH, BAND_MEDIUM, MODEL_LOW_CUT, POLICY_APPROVE_CUT, POLICY_BLOCK_CUT,
)
from riskloom.functions.rules import decision_of


def round4(p: Column) -> Column:
    """Probability rounded to 4 decimals, half up."""
    return F.round(p, 4)


def model_risk_level(p: Column, threshold: Column | float) -> Column:
    """Tiers tested in order on the unrounded p: below 0.30 LOW, below the threshold MEDIUM,
    otherwise HIGH. A threshold at or below 0.30 therefore leaves no MEDIUM. Null p gives null."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return (F.when(p.isNull(), F.lit(None).cast("string"))
            .when(p < MODEL_LOW_CUT, F.lit("LOW"))
            .when(p < t, F.lit("MEDIUM"))
            .otherwise(F.lit("HIGH")))


def policy_tier(p: Column, approve: float = POLICY_APPROVE_CUT,
                block: float = POLICY_BLOCK_CUT) -> tuple[Column, Column, Column]:
    """(risk_level, decision, color) of the dashboard policy with two configurable cut-offs."""
    level = (F.when(p < approve, F.lit("LOW"))
             .when(p < block, F.lit("MEDIUM"))
             .otherwise(F.lit("HIGH")))
    color = (F.when(level == "LOW", F.lit("green"))
             .when(level == "MEDIUM", F.lit("orange"))
             .otherwise(F.lit("red")))
    return level, decision_of(level), color


def probability_band(p: Column) -> Column:
    """Fixed reporting band with strict bounds: above 0.7 high, above 0.3 medium, else low."""
    return (F.when(p > BAND_HIGH, F.lit("high"))
            .when(p > BAND_MEDIUM, F.lit("medium"))
            .otherwise(F.lit("low")))


def rules_take_over(model_level: Column, rule_level: Column) -> Column:
    """True when the rule result replaces the model result: there is no model result, or the
    model says LOW while the rules say MEDIUM or HIGH. A model MEDIUM or HIGH always stands."""
    return model_level.isNull() | ((model_level == "LOW") & rule_level.isin("MEDIUM", "HIGH"))
