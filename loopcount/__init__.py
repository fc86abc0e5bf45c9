"""Spark analytics for traffic-signal detector counts.

Detectors at each site (an intersection) report vehicle counts for 96 quarter-hour
slots a day. The library turns those wide daily rows into daily and hourly
aggregates, data-quality tables, a per site-day feature matrix, site clusters,
forecasts and their error measures, a network of correlated sites, and the small
summary tables a dashboard reads.

Every operator is a function of DataFrames that returns a DataFrame; the work is
planned by Catalyst and run by Spark. Sub-packages:

- ``sources``   readers and writers: volume tables, archive listings, CSV files,
                coordinate files, the load manifest, exports.
- ``functions`` column expressions shared by the operators.
- ``operators`` the data operators themselves.
- ``plans``     ready-made jobs over a folder of tables, ``job(spark, data_dir)``.
- ``streaming`` incremental, exactly-once ingestion and partial refresh.
"""

__version__ = "0.1.0"
