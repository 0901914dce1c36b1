"""Validate and enforce DataFrame schemas."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NullType, StringType, StructField, StructType


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    columns = [
        F.lit(None).cast(f.dataType).alias(f.name, metadata=f.metadata)
        for f in _to_struct_type(schema)
    ]
    return spark.range(1).select(*columns).filter(F.lit(False))


def _lossless_cast(source_type: DataType, target: StructField) -> Column:
    value = F.col(target.name)
    if source_type.simpleString() == target.dataType.simpleString():
        return value
    cast_value = value.cast(target.dataType)
    if isinstance(source_type, StringType | NullType):
        return cast_value
    error_msg = F.concat(
        F.lit(f"{target.name} {target.dataType.simpleString()} can't hold "),
        value.cast("string"),
    )
    return F.when(cast_value.cast(source_type).eqNullSafe(value), cast_value).otherwise(
        F.raise_error(error_msg)
    )


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Reorder and cast columns by name to match ``schema``. Missing or extra columns and lossy casts raise an error."""
    target = _to_struct_type(schema)
    source_types = {field.name: field.dataType for field in df.schema}
    if set(source_types) != set(target.names):
        raise ValueError(f"expected the columns {target.names}, got {df.columns}")
    return df.select(
        *(
            _lossless_cast(source_types[field.name], field).alias(field.name)
            for field in target
        )
    )


def require_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Return ``df`` if its column names, order and types match ``schema``; otherwise raise ``ValueError``."""
    expected = _to_struct_type(schema).simpleString()
    actual = df.schema.simpleString()
    if expected != actual:
        raise ValueError(f"expected {expected}, got {actual}")
    return df
