"""Named jobs over the project tables. Each is ``job(spark, folder) -> DataFrame``."""
