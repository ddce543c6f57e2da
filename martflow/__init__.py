"""martflow: Spark jobs for a cosmetics retailer's sales workbooks and brand posts.

The library is a set of ``DataFrame -> DataFrame`` operators with I/O at the
edges:

* ``sources``   read landed tables and keep stored tables (raw, trusted, refined)
* ``functions`` column expressions: tokens, brand keys, date parts, flattening
* ``operators`` the data work: sales marts and analytics, post search,
  search-reply parsing, data-quality reports, sketches and learned models
* ``plans``     end-to-end jobs taking ``(spark, data_dir)``
* ``streaming`` Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
