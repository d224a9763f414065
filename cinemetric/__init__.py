"""cinemetric: a Spark-native movie catalog and ratings analytics engine.

The package loads a movie catalog, its user ratings and stored metadata-service
replies, cleans and enriches the movies, normalizes genres into a dimension and
a bridge table, validates integrity rules and writes the results as Parquet
tables.  On those tables it answers ranking, trend, data-quality and
recommendation questions.  Every operator takes and returns ``DataFrame``\\ s so
that Catalyst plans the whole job and Spark runs it on a cluster.
"""

__all__ = ["schemas"]
