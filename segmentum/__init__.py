"""segmentum: customer segmentation on Spark.

Profile and clean a marketing customer export, derive recency, frequency and
spend features, select and standardise them, fit and evaluate k-means, report
each segment's profile and share of revenue, and score new customers from
tables or streams.  Every operator is a function from DataFrame to DataFrame
(or to a small statistics DataFrame) built on Spark SQL, MLlib and
Structured Streaming.
"""

__version__ = "0.1.0"
