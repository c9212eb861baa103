"""riskloom: transaction-risk analytics on Spark.

Loads and validates mobile-money transfer ledgers, derives balance, account, time and velocity
features, trains and evaluates tree classifiers on imbalanced labels, and combines model scores
with explainable rules to approve, review or block each transfer, in batch or as a stream.
"""

__version__ = "0.1.0"
