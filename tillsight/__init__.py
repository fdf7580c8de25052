"""tillsight: sales and profitability analytics for a coffee-shop chain on Spark.

Raw point-of-sale exports and the live till feed become a typed, costed sales
fact; reports, segments, statistical tests and pricing what-ifs are DataFrame
functions over that fact, made of Spark built-ins so they run unchanged on a
laptop or a cluster.
"""
