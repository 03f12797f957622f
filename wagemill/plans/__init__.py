"""End-to-end jobs. Each module defines DataFrame transformations and entry points that take `(spark, data_dir)`."""
