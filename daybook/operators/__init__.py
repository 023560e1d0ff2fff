"""DataFrame-to-DataFrame transformations.

Operators are independent of input and output paths. Some eagerly materialise a small intermediate
result, so that Spark can plan the rest of the query using its actual size.
"""
