"""yearcast: song-year regression and bank-export analytics on Spark.

Raw delimited text lines are parsed into typed tables with Spark column
expressions, profiled with SQL aggregates, turned into labelled feature rows,
and fitted with elastic-net or gradient-descent linear regression.  Model
selection runs on per-fold sufficient statistics, so a whole grid search costs
one distributed aggregate.  Streaming variants use Structured Streaming with
checkpointed progress.
"""

__all__ = ["functions", "sources", "operators", "models", "plans", "streaming"]
