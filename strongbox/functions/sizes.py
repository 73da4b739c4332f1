"""Column expressions for logical sizes and their human-readable forms.

Everything here is a plain Spark column expression, so it runs inside
whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fixed widths, in bytes, of non-null primitive values in the logical size model.
FIXED_WIDTHS: dict[type, int] = {
    T.BooleanType: 1,
    T.ByteType: 1,
    T.ShortType: 2,
    T.IntegerType: 4,
    T.FloatType: 4,
    T.DateType: 4,
    T.LongType: 8,
    T.DoubleType: 8,
    T.TimestampType: 8,
    T.TimestampNTZType: 8,
    T.DayTimeIntervalType: 8,
    T.YearMonthIntervalType: 8,
    T.DecimalType: 16,
}

# Size units in ascending order, each 1024 times the one before.
SIZE_UNITS = ["B", "KB", "MB", "GB", "TB", "PB"]


def value_bytes(c: Column, dtype: T.DataType) -> Column:
    """Logical bytes of one value of type ``dtype``; NULL counts as 0.

    Strings and binaries count their byte length, arrays the sum of their
    elements, maps the sum of keys and values, structs the sum of fields.
    """
    zero = F.lit(0).cast("long")
    for kind, width in FIXED_WIDTHS.items():
        if isinstance(dtype, kind):
            return F.when(c.isNull(), zero).otherwise(F.lit(width).cast("long"))
    if isinstance(dtype, (T.StringType, T.BinaryType, T.VarcharType, T.CharType)):
        return F.coalesce(F.octet_length(c).cast("long"), zero)
    if isinstance(dtype, T.ArrayType):
        summed = F.aggregate(
            F.transform(c, lambda x: value_bytes(x, dtype.elementType)),
            zero,
            lambda acc, x: acc + x,
        )
        return F.coalesce(summed, zero)
    if isinstance(dtype, T.MapType):
        keys = value_bytes(F.map_keys(c), T.ArrayType(dtype.keyType))
        values = value_bytes(F.map_values(c), T.ArrayType(dtype.valueType))
        return F.when(c.isNull(), zero).otherwise(keys + values)
    if isinstance(dtype, T.StructType):
        if not dtype.fields:
            return zero
        total = None
        for field in dtype.fields:
            part = value_bytes(c.getField(field.name), field.dataType)
            total = part if total is None else total + part
        return F.when(c.isNull(), zero).otherwise(total)
    if isinstance(dtype, T.NullType):
        return zero
    raise TypeError(f"no logical size rule for type {dtype.simpleString()}")


def row_bytes(schema: T.StructType, exclude: tuple[str, ...] = ()) -> Column:
    """Sum of the logical bytes of every column of a row of ``schema``."""
    total: Column = F.lit(0).cast("long")
    for field in schema.fields:
        if field.name in exclude:
            continue
        total = total + value_bytes(F.col(f"`{field.name}`"), field.dataType)
    return total


def with_row_bytes(df: DataFrame, name: str = "row_bytes", exclude: tuple[str, ...] = ()) -> DataFrame:
    """Adds the logical size of each row as a bigint column."""
    return df.withColumn(name, row_bytes(df.schema, exclude))


def _half_even_hundredths(v: Column, shift: Column) -> Column:
    """round(v / 2**shift, 2) * 100 with ties to even, in exact integer arithmetic.

    The high and low bits of ``v`` are scaled separately so that nothing
    overflows a bigint for any value below 2**63.
    """
    one = F.lit(1).cast("long")
    half = F.call_function("shiftleft", one, shift)
    mask = half - 1
    high = F.call_function("shiftright", v, shift)
    low100 = v.bitwiseAND(mask) * 100
    quotient = high * 100 + F.call_function("shiftright", low100, shift)
    rest2 = low100.bitwiseAND(mask) * 2
    round_up = (rest2 > half) | ((rest2 == half) & (F.pmod(quotient, F.lit(2)) == 1))
    return F.when(round_up, quotient + 1).otherwise(quotient)


def pretty_size(bytes_col: Column | str) -> Column:
    """Formats a byte count in B, KB, MB, GB, TB or PB, base 1024.

    The value is divided by 1024 while it is at least 1024 and the unit is
    below PB, rounded to two decimals with ties to the even digit, and written
    without trailing zeros: 1152 gives '1.12 KB', 1536 gives '1.5 KB'.
    NULL stays NULL.
    """
    v = F.col(bytes_col) if isinstance(bytes_col, str) else bytes_col
    v = v.cast("long")
    level = F.lit(0)
    for k in range(1, len(SIZE_UNITS)):
        level = F.when(v >= F.lit(1 << (10 * k)), F.lit(k)).otherwise(level)
    units = F.array(*[F.lit(u) for u in SIZE_UNITS])
    unit = F.element_at(units, level + 1)
    hundredths = _half_even_hundredths(v, level * 10)
    whole = F.floor(hundredths / 100).cast("long").cast("string")
    frac = F.pmod(hundredths, F.lit(100))
    number = (
        F.when(level == 0, v.cast("string"))
        .when(frac == 0, whole)
        .when(F.pmod(frac, F.lit(10)) == 0, F.concat(whole, F.lit("."), (frac / 10).cast("int").cast("string")))
        .otherwise(F.concat(whole, F.lit("."), F.lpad(frac.cast("string"), 2, "0")))
    )
    return F.when(v.isNull(), F.lit(None).cast("string")).otherwise(F.concat(number, F.lit(" "), unit))


def bytes_to_gb(bytes_col: Column | str) -> Column:
    """Bytes as gigabytes (1024**3), rounded to two decimals, ties to even."""
    v = F.col(bytes_col) if isinstance(bytes_col, str) else bytes_col
    v = v.cast("long")
    return (_half_even_hundredths(v, F.lit(30)) / F.lit(100.0)).cast("double")
