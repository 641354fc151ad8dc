"""lumicat: enrich product-image catalogs at scale with Spark.

A catalog is any DataFrame with an ``image_url`` column. The library fetches
or reads each distinct image once, decodes it on the executors, and adds a
dominant-colour palette, a model embedding and the best class labels, then
stores the enriched rows and reads them back. Every step is a
``DataFrame -> DataFrame`` transformation built on Spark's own sources,
expressions, joins, windows and Arrow-batched inference.
"""

__version__ = "0.1.0"
