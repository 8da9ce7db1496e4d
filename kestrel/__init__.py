"""kestrel: web-log, document-collection and store-sales analytics on Spark.

Every public function takes and returns Spark DataFrames (or writes/reads
folders given as arguments).  The work is expressed with the DataFrame API and
built-in functions so that Catalyst can prune columns, push filters into the
scan and combine aggregations map-side.
"""

__version__ = "0.1.0"
