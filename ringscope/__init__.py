"""ringscope: seller-network risk analytics on Spark.

Marketplace sellers and warehouses form one graph. The library scores each
seller from its attributes and graph features (PageRank, Louvain communities,
connected components over shared bank accounts), keeps the scores current with
Structured Streaming, logs first-time high-risk sellers once, and serves the
report queries a fraud team reads.

Subpackages:

* ``sources``   -- declared schemas, table reads, versioned publishing.
* ``functions`` -- column expressions (scoring, NaN handling, hashing draws).
* ``operators`` -- DataFrame-to-DataFrame building blocks (graph algorithms,
  joins, reports, generators).
* ``plans``     -- named queries: ``fn(spark, tables_dir) -> DataFrame``.
* ``streaming`` -- change feeds and the continuously refreshed tables.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
