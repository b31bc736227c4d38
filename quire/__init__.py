"""quire: text-corpus analytics on Spark.

``functions`` holds Column-level text and header functions, ``sources`` the
readers and writers, ``operators`` the DataFrame-to-DataFrame building
blocks, ``plans`` one function per job over a folder of corpus tables, and
``streaming`` the Structured Streaming jobs.
"""
