"""lumenstat: batch analytics over weather, labor, wage, ratings, citation,
climbing and quiz data, written as PySpark DataFrame jobs.

Layout:

* ``sources``   - readers for the awkward raw formats (fixed width, header
  blocks, XML records, CSV with preambles) and CSV sinks;
* ``functions`` - Column expressions (code decoding, title parsing, dates);
* ``operators`` - generic DataFrame operators (aggregates, windows, joins,
  graph algorithms, ``pyspark.ml`` wrappers);
* ``plans``     - named analyses built from the operators, each a function of
  ``(spark, data_dir, **params)`` returning a DataFrame;
* ``streaming`` - the incremental weather load on Structured Streaming.
"""

__version__ = "0.1.0"
