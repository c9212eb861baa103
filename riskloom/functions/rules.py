"""The eight additive fraud rules as Column expressions.

Each rule is a condition, a number of points and a reason sentence. The rules are independent:
the score is the sum of the points of the rules that fire, and the reasons list one sentence per
fired rule in rule order. Rules see raw money values with NaN turned into null, so a missing or
unreadable operand never fires a rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.config import (
    RULE_HIGH_SCORE, RULE_MEDIUM_SCORE, RULE_POINTS, RULE_PROBABILITY_CAP,
)
from riskloom.functions.numeric import col_of, no_nan, ratio


@dataclass(frozen=True)
class RuleInputs:
    """The operands of the rules: amount, sender and receiver balances, and the type text."""

    amount: Column
    old_orig: Column
    new_orig: Column
    old_dest: Column
    new_dest: Column
    type: Column

    @classmethod
    def from_columns(cls, amount="amount", old_orig="oldbalanceOrg", new_orig="newbalanceOrig",
                     old_dest="oldbalanceDest", new_dest="newbalanceDest", type_="type"):
        return cls(no_nan(amount), no_nan(old_orig), no_nan(new_orig), no_nan(old_dest),
                   no_nan(new_dest), col_of(type_))


def money(c: Column) -> Column:
    """'$' with comma thousands separators and two decimals, rounded from the exact double."""
    return F.concat(F.lit("$"), F.format_number(c, 2))


def percent(c: Column) -> Column:
    """The ratio times 100 with one decimal and a percent sign, no separators."""
    return F.concat(F.call_function("format_number", c * F.lit(100.0), F.lit("0.0")), F.lit("%"))


def rule_table(x: RuleInputs) -> list[tuple[int, Column, Column]]:
    """(rule number, condition, reason) for the eight rules, in rule order."""
    a, o, n, do, dn, t = x.amount, x.old_orig, x.new_orig, x.old_dest, x.new_dest, x.type
    spend_ratio = ratio(a, o)
    emptied_ratio = ratio(o - n, o)
    dest_increase = dn - do
    return [
        (1, a > 100000, F.concat(F.lit("Very high amount ("), money(a), F.lit(")"))),
        (2, (o > 0) & (spend_ratio > 0.8),
         F.concat(F.lit("Amount is "), percent(spend_ratio), F.lit(" of balance"))),
        (3, (o > 0) & (emptied_ratio > 0.9),
         F.concat(F.lit("Balance "), percent(emptied_ratio), F.lit(" emptied"))),
        (4, (t == "TRANSFER") & (a > 50000),
         F.concat(F.lit("Large transfer ("), money(a), F.lit(")"))),
        (5, (do >= 0) & (dn > do) & (dest_increase > a * F.lit(0.9)) & (a > 10000),
         F.concat(F.lit("Destination balance increased by "), money(dest_increase))),
        (6, (t == "CASH_OUT") & (a > 50000),
         F.concat(F.lit("Large cash out ("), money(a), F.lit(")"))),
        (7, (o > 0) & (F.abs(a - o) < 10), F.lit("Amount equals full balance")),
        (8, (t == "TRANSFER") & (a > 100000), F.lit("High amount transfer")),
    ]


def _fired(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def rule_score(x: RuleInputs) -> Column:
    """Sum of the points of the fired rules, 0 to 130."""
    total = F.lit(0)
    for number, cond, _ in rule_table(x):
        total = total + F.when(_fired(cond), F.lit(RULE_POINTS[number])).otherwise(F.lit(0))
    return total.cast("int")


def fired_rules(x: RuleInputs) -> Column:
    """Numbers of the fired rules, ascending; an empty array when none fires."""
    return F.array_compact(F.array(*[F.when(_fired(c), F.lit(n)) for n, c, _ in rule_table(x)]))


def rule_reasons(x: RuleInputs) -> Column:
    """One reason sentence per fired rule, in rule order; an empty array when none fires."""
    return F.array_compact(F.array(*[F.when(_fired(c), r) for _, c, r in rule_table(x)]))


def rule_probability(score: Column) -> Column:
    return F.least(score / F.lit(100.0), F.lit(RULE_PROBABILITY_CAP))


def rule_risk_level(score: Column) -> Column:
    return (F.when(score >= RULE_HIGH_SCORE, F.lit("HIGH"))
            .when(score >= RULE_MEDIUM_SCORE, F.lit("MEDIUM"))
            .otherwise(F.lit("LOW")))


def decision_of(risk_level: Column) -> Column:
    return (F.when(risk_level == "HIGH", F.lit("BLOCK"))
            .when(risk_level == "MEDIUM", F.lit("REVIEW"))
            .when(risk_level == "LOW", F.lit("APPROVE")))


RULE_FLAG = "_rule_{}"


def with_rule_results(df: DataFrame, inputs: RuleInputs | None = None,
                      with_reasons: bool = True, with_fired: bool = False,
                      prefix: str = "") -> DataFrame:
    """Add the rules' result columns in stages: one flag column per rule first, then the score
    and reasons from the flags, then the tiers from the score. Each stage refers to the columns
    of the previous one, so no rule condition is evaluated or generated twice.

    Adds ``{prefix}score``, ``{prefix}fraud_probability``, ``{prefix}risk_level``,
    ``{prefix}decision``, ``{prefix}method`` and optionally ``{prefix}reasons`` and
    ``{prefix}fired``."""
    table = rule_table(inputs or RuleInputs.from_columns())
    flags = {RULE_FLAG.format(n): _fired(cond) for n, cond, _ in table}
    staged = df.withColumns(flags)
    flag = {n: F.col(RULE_FLAG.format(n)) for n, _, _ in table}
    total = F.lit(0)
    for n, _, _ in table:
        total = total + F.when(flag[n], F.lit(RULE_POINTS[n])).otherwise(F.lit(0))
    derived = {f"{prefix}score": total.cast("int")}
    if with_reasons:
        derived[f"{prefix}reasons"] = F.array_compact(
            F.array(*[F.when(flag[n], reason) for n, _, reason in table]))
    if with_fired:
        derived[f"{prefix}fired"] = F.array_compact(
            F.array(*[F.when(flag[n], F.lit(n)) for n, _, _ in table]))
    staged = staged.withColumns(derived).drop(*flags)
    score = F.col(f"{prefix}score")
    staged = staged.withColumns({
        f"{prefix}fraud_probability": rule_probability(score),
        f"{prefix}risk_level": rule_risk_level(score),
        f"{prefix}method": F.lit("rule_based"),
    })
    return staged.withColumn(f"{prefix}decision", decision_of(F.col(f"{prefix}risk_level")))
