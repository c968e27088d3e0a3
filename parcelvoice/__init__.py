"""Customer-experience analytics for online marketplaces, on Apache Spark.

Storefronts deliver ZIP archives of CSV exports. This package ingests them as strings (staging), casts them to typed
tables (core) and builds the marts, reports and models that explain review scores by delivery, seller, product and
region.
"""

__version__ = "0.1.0"
