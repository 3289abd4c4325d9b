"""starkit: dimensional data warehousing on Apache Spark.

Load raw files, model them as star or normalized schemas with surrogate keys
and a generated calendar, keep them current with merges, change feeds,
streaming upserts and slowly changing dimensions, audit their integrity, and
answer revenue, ranking, trend and point-in-time questions.

Every operator is a function from DataFrames to DataFrames, written with the
DataFrame API so that Catalyst plans it and executors run it; nothing
data-sized passes through the Spark driver.
"""

__version__ = "0.1.0"
