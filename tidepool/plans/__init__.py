"""The named jobs. Each is a function of a Spark session and ``root``, the
folder that holds the input tables as ``<root>/<table>.parquet``, with the
job's parameters as keyword arguments and the documented defaults."""
