"""Scoring requests: JSON bodies parsed into fields, checked against the request contract, and
coerced into model inputs.

Bodies are parsed into a string map, which keeps the difference between an absent key and a
JSON null, accepts numbers written as JSON numbers or as numeric strings, and survives NaN
tokens. Everything is a row-local expression, so the same code runs on batches and streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.config import KNOWN_TYPES, MONEY_COLUMNS
from riskloom.functions.numeric import parse_decimal

BODY_MAP = "_body"
BODY_END = "<end of body>"
BALANCE_FIELDS = ("oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest")


def with_body(df: DataFrame, body: str = "body") -> DataFrame:
    """Add the parsed body as a string map, null when the body is not one JSON object and nothing
    else.

    The parser stops at the end of the first value, so the body is also read as the first of two
    array elements: whatever follows the object then breaks the array or shifts its end."""
    wrapped = F.from_json(F.concat(F.lit("["), F.col(body), F.lit(f',"{BODY_END}"]')), "array<string>")
    whole = ((F.size(wrapped) == 2) & (F.get(wrapped, F.lit(1)) == BODY_END)
             & ~F.contains(F.col(body), F.lit(f'"{BODY_END}"')))
    return df.withColumn(BODY_MAP, F.when(whole, F.from_json(F.col(body), "map<string,string>")))


def present(key: str) -> Column:
    return F.coalesce(F.map_contains_key(F.col(BODY_MAP), F.lit(key)), F.lit(False))


def text(key: str) -> Column:
    """The value of ``key`` as text; null when absent or JSON null."""
    return F.col(BODY_MAP).getItem(key)


def number(key: str) -> Column:
    """The value of ``key`` read as a number (JSON number or numeric string), else null."""
    raw = F.regexp_replace(text(key), r'^"(.*)"$', "$1")
    return parse_decimal(raw)


def is_object() -> Column:
    return F.col(BODY_MAP).isNotNull()


def violations() -> Column:
    """Contract violations in contract order; only 'body' when the body is not a JSON object."""
    step = number("step")
    amount = number("amount")
    checks = [
        ("step", step.isNull() | F.isnan(step) | ((step % 1) != 0)),
        ("type", ~F.coalesce(text("type").isin(*KNOWN_TYPES), F.lit(False))),
        ("amount", amount.isNull() | F.isnan(amount) | (amount <= 0)),
        ("nameOrig", F.coalesce(text("nameOrig") == "", F.lit(True))),
        ("nameDest", F.coalesce(text("nameDest") == "", F.lit(True))),
    ]
    for name in BALANCE_FIELDS:
        v = number(name)
        checks.append((name, v.isNull() | F.isnan(v) | (v < 0)))
    flag = number("isFlaggedFraud")
    checks.append(("isFlaggedFraud",
                   text("isFlaggedFraud").isNotNull()
                   & ~F.coalesce(flag.isin(0.0, 1.0), F.lit(False))))
    fields = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return F.when(~is_object(), F.array(F.lit("body"))).otherwise(fields)


def record_contract(df: DataFrame) -> DataFrame:
    """Adds ``violations`` (array) and ``accepted`` (no violation)."""
    checked = with_body(df).withColumn("violations", violations())
    return checked.withColumn("accepted", F.size("violations") == 0).drop(BODY_MAP)


def request_fields(df: DataFrame) -> DataFrame:
    """Typed request fields as the rules see them: numbers (NaN kept), texts as written."""
    parsed = with_body(df)
    return parsed.withColumns({
        "step": number("step"),
        "type": text("type"),
        **{c: number(c) for c in MONEY_COLUMNS},
        "nameOrig": text("nameOrig"),
        "nameDest": text("nameDest"),
        "isFlaggedFraud": number("isFlaggedFraud"),
        "transaction_id": text("transaction_id"),
    }).drop(BODY_MAP)


def coerce_defaults(df: DataFrame) -> DataFrame:
    """Model-ready fields of requests whose body is a JSON object: a missing type becomes
    TRANSFER (a JSON null stays null), numbers that are absent, null, NaN or unreadable become
    0, and absent names become the empty string."""
    parsed = with_body(df).filter(is_object())

    def num(c: str) -> Column:
        v = number(c)
        return F.when(v.isNull() | F.isnan(v), F.lit(0.0)).otherwise(v)

    def name(c: str) -> Column:
        return F.when(present(c), text(c)).otherwise(F.lit(""))

    return parsed.withColumns({
        "step": num("step"),
        "type": F.when(present("type"), text("type")).otherwise(F.lit("TRANSFER")),
        **{c: num(c) for c in MONEY_COLUMNS},
        "nameOrig": name("nameOrig"),
        "nameDest": name("nameDest"),
    }).drop(BODY_MAP)


def request_ids(received_at: str = "received_at", seq: str = "request_seq",
                own: Column | None = None) -> Column:
    """The body's transaction id, else 'TXN_' + UTC arrival time yyyyMMddHHmmss + '_' + seq."""
    stamp = F.date_format(F.to_utc_timestamp(F.col(received_at), F.current_timezone()),
                          "yyyyMMddHHmmss")
    generated = F.concat(F.lit("TXN_"), stamp, F.lit("_"), F.col(seq).cast("string"))
    return F.coalesce(own if own is not None else F.col("transaction_id"), generated)
