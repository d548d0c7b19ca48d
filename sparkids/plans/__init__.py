"""Jobs: each reads the tables of a data folder (``<data_dir>/<name>.parquet``)
and returns a DataFrame; jobs that save tables write under ``out_dir``, by
default a fresh folder inside ``spark.checkpoint.dir``."""
