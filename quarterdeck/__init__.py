"""quarterdeck: Spark-native cleaning, auditing and quarterly reporting of sales extracts.

Every operator is a ``DataFrame -> DataFrame`` transformation built from Spark's own
functions, so Catalyst plans, prunes and pushes filters through the whole pipeline.
"""

from quarterdeck.model import DEFAULT_PERIOD, Period

__all__ = ["DEFAULT_PERIOD", "Period"]
