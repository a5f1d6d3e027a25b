"""Value rendering, cleaning and comparison as native Spark column expressions.

The verdict between a gold cell and a submitted value depends only on the two
texts, so every rule is a `when` chain over built-in string and numeric
functions. Reports trim both texts first and judge the trimmed ones; numbers are
only read where the texts differ. That keeps the generated code small, which matters:
the JVM never compiles methods above 8,000 bytes. Nothing here leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from celltrace.spec import DEFAULT_SPEC, DIFERENTE, DIFERENTE_FORMATO, IGUAL, Spec

# White space as Unicode defines it (the White_Space property): tab, line feed,
# vertical tab, form feed, carriage return, space, next line, no-break space,
# ogham space mark, en quad through hair space, line and paragraph separators,
# narrow no-break space, medium mathematical space, ideographic space.
UNICODE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# A number: optional sign, digits with optional fraction or a fraction alone,
# optional exponent. 'NaN', 'inf', '1_000' and '1d' are text.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Four digits, '-', two digits, '-', two digits anywhere in the text.
DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c) -> Column:
    """Remove leading and trailing Unicode white space (a plain trim, no regex)."""
    return F.btrim(_col(c), F.lit(UNICODE_SPACE))


def is_number(c) -> Column:
    """True when the trimmed text is a plain decimal or exponent number."""
    return F.coalesce(utrim(c).rlike(NUMBER_PATTERN), F.lit(False))


def as_double(c) -> Column:
    """The number as a 64-bit float, null when the text is not a number."""
    return F.when(is_number(c), utrim(c).try_cast(T.DoubleType()))


def as_decimal(c, precision: int = 38, scale: int = 18) -> Column:
    """The number as an exact decimal, null when it is not a number or overflows."""
    return F.when(is_number(c), utrim(c).try_cast(T.DecimalType(precision, scale)))


def _near(a: Column, b: Column, tol: float) -> Column:
    return F.coalesce(F.abs(a - b) < F.lit(tol), F.lit(False))


def verdict_of_trimmed(a: Column, b: Column, spec: Spec = DEFAULT_SPEC, null_zero_is_format: bool = True,
                       exact: bool = False) -> Column:
    """The first verdict rule that holds for two trimmed texts.

    Dates and booleans need no test of their own: neither reads as a number, and other texts
    that are not equal are different anyway.
    """
    def number(t: Column, dtype: T.DataType) -> Column:
        return F.when(t.rlike(NUMBER_PATTERN), t.try_cast(dtype))

    if exact:
        fine, whole = T.DecimalType(38, 18), T.DecimalType(38, 0)
        # Beyond 20 integer digits the fine scale overflows; compare as integers.
        close = F.coalesce(F.abs(number(a, fine) - number(b, fine)) < F.lit(spec.tolerance), number(a, whole) == number(b, whole), F.lit(False))
    else:
        close = _near(number(a, T.DoubleType()), number(b, T.DoubleType()), spec.tolerance)
    one_null = F.lit(DIFERENTE)
    if null_zero_is_format:
        one_null = F.when(_near(number(F.coalesce(a, b), T.DoubleType()), F.lit(0.0), spec.tolerance), F.lit(DIFERENTE_FORMATO)).otherwise(one_null)
    return (
        F.when(a.eqNullSafe(b), F.lit(IGUAL))
        .when(a.isNull() | b.isNull(), one_null)
        .when(close, F.lit(DIFERENTE_FORMATO))
        .otherwise(F.lit(DIFERENTE))
    )


def verdict_without_nulls(a: Column, b: Column, verdict: Column) -> Column:
    """The verdict on two trimmed texts with null read as empty text, given their first `verdict`."""
    return F.when(a.isNotNull() & b.isNotNull(), verdict).when(
        F.coalesce(a, F.lit("")) == F.coalesce(b, F.lit("")), F.lit(IGUAL)).otherwise(F.lit(DIFERENTE))


def compare_null_aware(gold, json_value, spec: Spec = DEFAULT_SPEC) -> Column:
    """Two-way verdict: null against a number near zero is a format difference."""
    return verdict_of_trimmed(utrim(gold), utrim(json_value), spec)


def compare_exact_decimal(gold, json_value, spec: Spec = DEFAULT_SPEC) -> Column:
    """Two-way verdict with numbers compared as exact decimals, not floats."""
    return verdict_of_trimmed(utrim(gold), utrim(json_value), spec, exact=True)


def compare_strict(left, right, spec: Spec = DEFAULT_SPEC) -> Column:
    """Three-way verdict between cleaned values: null against any value differs."""
    return verdict_of_trimmed(utrim(left), utrim(right), spec, False)


def add_verdict(df: DataFrame, left, right, out: str, rule: str = "null_aware",
                spec: Spec = DEFAULT_SPEC) -> DataFrame:
    """Add verdict column `out` between two columns; `rule` is null_aware, exact or strict."""
    trimmed = df.withColumns({"_va": utrim(left), "_vb": utrim(right)})
    return trimmed.withColumn(out, verdict_of_trimmed(F.col("_va"), F.col("_vb"), spec, rule != "strict", rule == "exact")).drop("_va", "_vb")


def clean_value(c, spec: Spec = DEFAULT_SPEC) -> Column:
    """Trim; every spelling of "no value" becomes the text NULL."""
    c = _col(c)
    t = utrim(c)
    return F.when(
        c.isNull() | (t == "") | F.lower(t).isin(*spec.null_spellings), F.lit("NULL")
    ).otherwise(t)


def render(c, dtype: T.DataType) -> Column:
    """Render a typed cell as text, the form that decides equal or format-different.

    Decimals keep the column's scale without exponent, booleans print as
    True/False, dates as yyyy-MM-dd, timestamps as yyyy-MM-dd HH:mm:ss with six
    fraction digits only when the microseconds are not zero. Null stays null.
    """
    c = _col(c)
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("True")).when(~c, F.lit("False"))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        base = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        frac = F.date_format(c, "SSSSSS")
        return F.when(frac == "000000", base).otherwise(F.concat(base, F.lit("."), frac))
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.DecimalType) and dtype.scale > 6:  # a plain cast may write small numbers with an exponent
        return F.replace(F.format_number(c, dtype.scale), F.lit(","), F.lit(""))
    return c.cast(T.StringType())


def _with(value: Column, use) -> Column:
    """`use(value)` with the value worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def number_key(c) -> Column:
    """A text that two numbers share exactly if their decimal values are equal; null for other text.

    Sign, digits without outer zeros and power of ten are worked out on the text, so no precision is lost.
    """
    def parts(t: Column) -> Column:
        mantissa = F.substring_index(F.lower(t), "e", 1)
        exponent = F.when(F.contains(F.lower(t), F.lit("e")), F.substring_index(F.lower(t), "e", -1).try_cast(T.DecimalType(20, 0)))
        decimals = F.when(F.contains(t, F.lit(".")), F.length(F.substring_index(mantissa, ".", -1))).otherwise(0)
        return F.named_struct(F.lit("negative"), F.startswith(t, F.lit("-")), F.lit("power"), F.coalesce(exponent, F.lit(0)) - decimals,
                              F.lit("digits"), F.ltrim(F.translate(mantissa, "+-.", ""), F.lit("0")))

    def key(p: Column) -> Column:
        short = F.rtrim(p["digits"], F.lit("0"))
        power = (p["power"] + F.length(p["digits"]) - F.length(short)).cast("string")
        return F.when(short == "", F.lit("0")).otherwise(F.concat(F.when(p["negative"], F.lit("-")).otherwise(F.lit("")), short, F.lit("e"), power))

    return _with(utrim(c), lambda t: F.when(t.rlike(NUMBER_PATTERN), _with(parts(t), key)))


def parse_value(c, dtype: T.DataType) -> Column:
    """Text read as a value of a column's type, null where the type cannot hold exactly this value.

    Numbers may be written in any of the ways that comparisons accept, true and false in any case, dates as yyyy-MM-dd,
    timestamps with a 'T' or a space before the time. Text stays as it is.
    """
    c = _col(c)
    t = utrim(c)
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.BooleanType):
        return F.when(F.lower(t) == "true", F.lit(True)).when(F.lower(t) == "false", F.lit(False))
    if isinstance(dtype, T.DateType):
        return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), t.try_cast(dtype))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?$"), t.try_cast(dtype))
    if isinstance(dtype, T.NumericType):
        value = (t.try_cast(T.DecimalType(38, 0)) if isinstance(dtype, T.IntegralType) else t).try_cast(dtype)
        return F.when(is_number(c) & (number_key(render(value, dtype)) == number_key(c)), value)
    return c.try_cast(dtype)
