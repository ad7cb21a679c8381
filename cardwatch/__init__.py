"""cardwatch: card-payment fraud analytics on Apache Spark.

Raw payment log records become clean, deduplicated transactions; transactions
become customer features (calendar flags, velocity, trailing 24-hour and
30-day spend); labelled history trains tree ensembles; stored
scores feed evaluation, threshold choice, alerting and investigator tables.
Every job is a DataFrame transformation that Spark plans and distributes.
"""

__all__ = ["session"]
