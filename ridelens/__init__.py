"""ridelens: ride-hailing driver analytics on Apache Spark.

The library turns three raw tables of a ride-hailing service -- a driver
roster, ride facts and a long-form ride event log -- into priced rides,
ride lifecycles and driver reports (weekly activity, tenure, retention,
engagement cohorts, daily trends and revenue by observable time).

Everything is expressed with the DataFrame API and built-in functions so
that Catalyst and adaptive query execution choose the physical plan.

Subpackages:

* ``sources``   -- schemas, table scans, loaders and table writers
* ``functions`` -- column expressions: fares, dates, bands
* ``operators`` -- reusable DataFrame operators (pricing, lifecycle,
  activity, calendars, data-quality checks)
* ``plans``     -- the reports and analyses built from the operators
* ``streaming`` -- Structured Streaming and incremental (merge) jobs
"""

__version__ = "0.1.0"
