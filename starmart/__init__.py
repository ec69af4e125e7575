"""starmart: a retail sales warehouse on Spark.

Raw extracts are conformed into silver tables, modelled into a star schema
(five dimensions and a sales fact), gated by data-quality checks and analysed
by a set of business queries. Everything is expressed with the DataFrame API so
that Catalyst plans the work and it scales out with the cluster.
"""
