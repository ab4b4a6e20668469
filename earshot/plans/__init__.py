"""Jobs and queries composed from operators, with one package per topic.

In each package, ``jobs.py`` contains entry points that take folder paths and write results.
``queries.py`` contains ``(spark, sf_dir)`` functions that each run one query on a data folder,
redirecting any job output to scratch space. Each ``.sql`` file is the plain SQL reference
implementation of the query with the same name; the tests compare their results.
"""
