"""ridetime: travel-time distribution analytics on Spark.

The package lands taxi trip records, enriches them with zone geometry,
cleans and splits them, profiles features, fits neural networks that predict
a full travel-time distribution (LogNormal or Normal) or a set of
non-crossing quantiles, evaluates calibration and sharpness, and scores trips
from tables, JSON requests and streams.

Layout:

* ``sources``   readers and writers for trip files, zones, splits, statistics
* ``functions`` Column-level formulas (dates, distributions, projection)
* ``operators`` DataFrame-to-DataFrame building blocks
* ``ml``        the network, its Spark estimator and model persistence
* ``plans``     end-to-end jobs, each a function of ``(spark, data_dir)``
* ``streaming`` Structured Streaming versions of ingest, scoring, monitoring
"""

__version__ = "0.1.0"
