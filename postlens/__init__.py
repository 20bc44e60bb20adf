"""postlens: distributed cleaning, counting, featurizing and classification of short posts.

The library is a set of functions that take and return Spark DataFrames.
``functions`` holds Column expressions, ``sources`` readers and parsers of
delivered files, ``operators`` the table-level jobs, ``plans`` the named
queries bound to a folder of tables, and ``streaming`` the incremental
versions of the counting, ingest and scoring jobs.
"""
