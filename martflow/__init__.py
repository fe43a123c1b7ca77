"""martflow: retail data pipelines on Apache Spark.

Landing (files, topic feeds, collection snapshots), cleansing with named quality
rules, type-2 customer history, the unified daily sales fact and the reports
built on it, all expressed with the DataFrame and Structured Streaming APIs.
"""

__version__ = "0.1.0"
