"""Typed access to parsed JSON without coercion: the string "7" is not a number, and 7 is not a string.

Values are referenced by SQL expressions such as ``payload.id``, and a nested cast is built as a single expression.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from marquee.schemas import DOUBLE, LONG, STRING

# SQL predicate for the values each Spark type accepts. ``kind`` is the first three letters of the variant type.
_TYPE_CHECK_SQL = {
    LONG: "{kind} = 'BIG' OR ({kind} IN ('DEC', 'DOU') AND {number} = rint({number}) AND abs({number}) < 1e15)",
    DOUBLE: "{kind} IN ('BIG', 'DEC', 'DOU')",
    STRING: "{kind} = 'STR'",
}


def json_type(value_sql: str) -> Column:
    """Return a variant's JSON type: 'null', 'boolean', 'number', 'string', 'array' or 'object'."""
    return F.expr(f"""coalesce(
            map('VOI', 'null', 'BOO', 'boolean', 'STR', 'string', 'ARR', 'array', 'OBJ', 'object')
                [left(schema_of_variant({value_sql}), 3)],
            'number')""")


def to_variant_schema(schema: DataType) -> DataType:
    """Replace every leaf type with a variant, so that a missing field can be distinguished from a JSON null."""
    if isinstance(schema, StructType):
        return StructType(
            [
                StructField(field.name, to_variant_schema(field.dataType))
                for field in schema
            ]
        )
    if isinstance(schema, ArrayType):
        return ArrayType(to_variant_schema(schema.elementType))
    if isinstance(schema, MapType):
        return MapType(STRING, to_variant_schema(schema.valueType))
    return VariantType()


def _cast_variant_sql(value_sql: str, schema: DataType) -> str:
    if isinstance(schema, StructType):
        fields_sql = ", ".join(
            f"{_cast_variant_sql(f'{value_sql}.`{f.name}`', f.dataType)} AS `{f.name}`"
            for f in schema
        )
        return f"if({value_sql} IS NULL, NULL, struct({fields_sql}))"
    if isinstance(schema, ArrayType):
        return f"transform({value_sql}, element -> {_cast_variant_sql('element', schema.elementType)})"
    type_check = _TYPE_CHECK_SQL[schema].format(
        kind=f"left(schema_of_variant({value_sql}), 3)",
        number=f"try_cast({value_sql} AS double)",
    )
    return f"if({type_check}, try_cast({value_sql} AS {schema.simpleString()}), NULL)"


def cast_variant(value_sql: str, schema: DataType) -> Column:
    """Cast a value of type ``to_variant_schema(schema)`` to ``schema``. Leaves of the wrong type become null.

    Integers must be whole numbers that fit in 64 bits. Those written like 120.0 or 1e2 are limited to 15 digits.
    """
    return F.expr(_cast_variant_sql(value_sql, schema))


def missing_fields(record_sql: str, schema: StructType) -> Column:
    """List the ``schema`` fields missing from a record with variant leaves; all of them if it is not an object."""
    checks = ", ".join(
        f"if({record_sql}.`{name}` IS NULL, '{name}', NULL)" for name in schema.names
    )
    return F.expr(f"array_compact(array({checks}))")
