"""shiplens: shipping lead-time analytics and factory reassignment on Spark.

Order lines are enriched with factory-to-destination distance, a built lead
time and logistics-adjusted profit; routes are clustered by performance;
every product is re-evaluated at every factory and ranked under a chosen
balance of speed and profit. Everything is a function from Spark DataFrames
to Spark DataFrames, so the same code runs on a laptop and on a cluster.
"""

from shiplens.config import Settings

__all__ = ["Settings"]
