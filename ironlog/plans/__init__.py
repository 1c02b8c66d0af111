"""Named jobs: each takes ``(spark, data_dir)``, reads the tables it needs from the
data folder and returns its result as a lazy DataFrame."""
