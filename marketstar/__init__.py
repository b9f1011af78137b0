"""marketstar: marketplace order analytics on Spark.

Cleans raw order exports into a star schema, checks its quality, loads it,
and answers revenue, category, delivery and customer questions with Spark
DataFrame operators that scale with the cluster.
"""
