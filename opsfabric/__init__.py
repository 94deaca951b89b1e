"""opsfabric: Spark jobs for a claims case warehouse, a vendor ledger and a user event stream.

The package is a set of ``DataFrame -> DataFrame`` functions (``operators``,
``functions``), readers and writers at the edges (``sources``, ``sinks``),
whole jobs that read a folder of tables (``plans``) and Structured Streaming
jobs (``streaming``).  Everything runs as Spark SQL plans; the driver only
holds plans, a few scalar statistics and model coefficients.
"""

__version__ = "0.1.0"
