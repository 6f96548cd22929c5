"""tidepool: Spark jobs for the data work behind dashboards, chat apps and app tunnels.

The package is organised by layer:

* ``functions`` - Column expressions (time parsing, geometry, hashing, slugs).
* ``operators`` - DataFrame-to-DataFrame operators (filters, histograms,
  retrieval, inference, logs, identifiers).
* ``sources`` - reading and writing tables, CSV and text folders.
* ``plans`` - the named jobs, each a function of a Spark session and the
  folder that holds the input tables.
* ``streaming`` - Structured Streaming forms of the log, pickup and
  feedback jobs.
"""

__version__ = "0.1.0"
