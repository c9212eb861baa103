"""Decisions for ledger transfers: rules alone, model tiers, and the model/rules arbitration.

All decision logic is row-local Column expressions. The only shuffles are the joins of ledger
rows with their logged model scores on seq; both sides are de-duplicated on seq first, so they
arrive hash-partitioned on the join key and the join adds no further exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_THRESHOLD
from riskloom.functions.rules import decision_of, with_rule_results
from riskloom.functions.tiers import model_risk_level, round4, rules_take_over
from riskloom.operators.ranking import positions


def rule_results(df: DataFrame, with_reasons: bool = True) -> DataFrame:
    """Adds score, fraud_probability, risk_level, decision, method (and reasons) of the rules."""
    return with_rule_results(df, with_reasons=with_reasons)


def version_threshold(cards: DataFrame, version: str) -> Column:
    """The version's decision threshold as a scalar subquery; 0.50 when unset or unknown."""
    t = cards.filter(F.col("model_version") == version).select(
        F.max("optimal_threshold")).scalar()
    return F.coalesce(t, F.lit(DEFAULT_THRESHOLD))


def model_results(p: Column, threshold: Column) -> dict[str, Column]:
    level = model_risk_level(p, threshold)
    return {
        "fraud_probability": F.when(level.isNotNull(), round4(p)),
        "risk_level": level,
        "decision": decision_of(level),
        "method": F.when(level.isNotNull(), F.lit("ml")),
    }


def hybrid(df: DataFrame, p: Column, threshold: Column) -> DataFrame:
    """Combine a model probability ``p`` (null = no model result) with the rules.

    The rule result replaces the whole model record (probability, tier, decision, method) when
    there is no model result, or when the model says LOW and the rules say MEDIUM or HIGH.
    score and reasons are kept only on rule_based rows."""
    staged = with_rule_results(df, prefix="_rule_")
    model = model_results(p, threshold)
    staged = staged.withColumns({f"_model_{k}": v for k, v in model.items()})
    staged = staged.withColumn("_use_rules", rules_take_over(F.col("_model_risk_level"),
                                                            F.col("_rule_risk_level")))
    use = F.col("_use_rules")
    pick = {k: F.when(use, F.col(f"_rule_{k}")).otherwise(F.col(f"_model_{k}"))
            for k in ("risk_level", "decision", "method")}
    pick["fraud_probability"] = F.when(use, round4(F.col("_rule_fraud_probability"))) \
        .otherwise(F.col("_model_fraud_probability"))
    pick["score"] = F.when(use, F.col("_rule_score"))
    pick["reasons"] = F.when(use, F.col("_rule_reasons"))
    helper = [c for c in staged.columns if c.startswith(("_rule_", "_model_"))] + ["_use_rules"]
    return staged.withColumns(pick).drop(*helper)


def batch_ids(df: DataFrame, id_col: str = "transaction_id") -> DataFrame:
    """Keep the row's own id, else 'BATCH_' + 0-based position of seq in ascending seq order."""
    # Number the narrow seq column only, then join back on seq (the rows are already
    # partitioned on it, so only the numbered side moves).
    numbered = df.join(positions(df.select("seq"), ["seq"], out="_position"), "seq")
    return numbered.withColumn(
        id_col, F.coalesce(F.col(id_col), F.concat(F.lit("BATCH_"), F.col("_position").cast("string")))
    ).drop("_position")


# Versions are ranked inside a packed ordering key: scored_at in microseconds times this base
# plus the version's rank, so the key orders by time, then by version name.
VERSION_BASE = 1000


def earliest_scores(scores: DataFrame) -> DataFrame:
    """Per seq, the earliest-scored log row (ties by smaller model_version):
    (seq, probability, model_version).

    The version names form a small set (one per published model); with their sorted list, time
    and version pack into one long, so the choice is a min_by over primitive types, which
    aggregates by hash with a map-side combine."""
    versions = sorted(r[0] for r in scores.select("model_version").distinct().collect()
                      if r[0] is not None)
    if not versions or len(versions) >= VERSION_BASE:
        order = F.struct(F.col("scored_at"), F.col("model_version"))
        return scores.groupBy("seq").agg(
            F.min_by(F.struct("probability", "model_version"), order).alias("_first")
        ).select("seq", F.col("_first.probability").alias("probability"),
                 F.col("_first.model_version").alias("model_version"))
    names = F.array(*[F.lit(v) for v in versions])
    rank = F.array_position(names, F.col("model_version")) - 1
    key = F.unix_micros(F.col("scored_at")) * VERSION_BASE + rank
    best = scores.groupBy("seq").agg(F.min_by("probability", key).alias("probability"),
                                     F.min(key).alias("_key"))
    version = F.element_at(names, (F.pmod(F.col("_key"), F.lit(VERSION_BASE)) + 1).cast("int"))
    return best.select("seq", "probability", version.alias("model_version"))
