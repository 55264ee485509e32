"""Build small DataFrames from Python rows, turning numbers into Decimal
for DECIMAL columns."""

from decimal import Decimal

from pyspark.sql.types import DecimalType, StructType


def frame(spark, rows, ddl):
    schema = StructType.fromDDL(ddl)
    dec = [isinstance(f.dataType, DecimalType) for f in schema.fields]
    fixed = [tuple(Decimal(str(v)) if d and v is not None and not isinstance(v, Decimal) else v
                   for v, d in zip(r, dec)) for r in rows]
    return spark.createDataFrame(fixed, schema)
