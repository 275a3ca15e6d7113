"""sparkfold: ratings, text, graph, web-log and message-feed analytics on Spark.

Every job is a function from DataFrames (or a table folder) to a DataFrame, so
Catalyst sees one declarative plan per job and decides joins, partial
aggregation and pruning on its own.
"""

__version__ = "0.1.0"
