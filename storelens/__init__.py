"""storelens: store-operations analytics on Apache Spark.

Point-of-sale report sheets, drive-thru timer rows and guest survey mail are
reshaped into typed, de-duplicated daily fact tables and answered with
DataFrame reports: sales and product mix, dayparts, labor, tenders, cash,
period-to-date scorecards, drive-thru speed, guest satisfaction and data
audits.  Every operator takes and returns a lazy ``DataFrame`` so Catalyst
plans the whole job; nothing is collected on the driver.

Layout:

- ``sources``    reading landed feeds and tables with declared schemas
- ``functions``  column expressions (parsing, label rules, periods, bands)
- ``operators``  DataFrame-to-DataFrame building blocks
- ``plans``      named jobs ``(spark, base_dir) -> DataFrame``
- ``streaming``  incremental versions of the loads
"""

__version__ = "0.1.0"
