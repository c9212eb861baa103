"""Small frames built by tests."""

from pyspark.sql import SparkSession

TRANSFER_DDL = ("seq bigint, transaction_id string, step int, type string, amount double, "
                "nameOrig string, oldbalanceOrg double, newbalanceOrig double, nameDest string, "
                "oldbalanceDest double, newbalanceDest double, isFraud int, isFlaggedFraud int")


def transfers(spark: SparkSession, rows):
    """rows: (seq, type, amount, old_orig, new_orig, old_dest, new_dest), other columns filled."""
    full = [(seq, None, 1, t, a, "C1", o, n, "C2", od, dn, 0, 0)
            for seq, t, a, o, n, od, dn in rows]
    return spark.createDataFrame(full, TRANSFER_DDL)
