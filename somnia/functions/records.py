"""Intake records as JSON: the wire schema, decoding and encoding."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from somnia.spec import HEALTH, RecordSpec

# Column types of the twelve fields that scoring reads from an intake record.
INTAKE_TYPES = (
    ("person_id", T.LongType()),
    ("age", T.IntegerType()),
    ("sleep_duration", T.DoubleType()),
    ("quality_of_sleep", T.IntegerType()),
    ("physical_activity_level", T.DoubleType()),
    ("stress_level", T.IntegerType()),
    ("bmi_category", T.StringType()),
    ("gender", T.StringType()),
    ("occupation", T.StringType()),
    ("heart_rate", T.IntegerType()),
    ("daily_steps", T.IntegerType()),
    ("sleep_disorder_index", T.IntegerType()),
)

INTAKE_COLUMNS = tuple(name for name, _ in INTAKE_TYPES)


# Text that Spark gives for a JSON value that is no text: a number, true or false, a list or an object.
_OTHER_TOKEN = r'\A([\[{]|-?[0-9]|(true|false)\z|"[+-]?(NaN|Infinity)"\z)'
# Everything up to the next number outside quotes, and that number.
_NEXT_NUMBER = r'\G((?:[^"0-9-]|-(?![0-9])|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def _parsed(text: Column, schema: T.StructType) -> Column:
    """The JSON object that a whole text holds, in a list of one; null when there is none."""
    # As the only element of a list, a record is malformed when anything follows it.
    listed = F.concat(F.lit("["), text, F.lit("]"))
    records = F.from_json(listed, T.ArrayType(schema), {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    return F.transform(F.array(records), lambda r: F.when(F.size(r) == 1, F.get(r, F.lit(0))))


def _of_token(token: Column, text: Column, key: str, dtype: T.DataType) -> Column:
    """A field's value from its JSON token, or null when the token is of another type than the field."""
    kind = F.schema_of_variant(token)
    value = F.try_variant_get(token, "$", dtype.simpleString())
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return F.when(kind == "BIGINT", value)
    number = (kind == "BIGINT") | (kind == "DOUBLE") | kind.startswith("DECIMAL")
    if not isinstance(dtype, T.StringType):
        return F.when(number, value)
    # A variant keeps a number's value, not its digits; these are read from the text with its numbers quoted.
    quoted = _parsed(F.regexp_replace(text, _NEXT_NUMBER, '$1"$2"'), T.StructType([T.StructField(key, dtype)]))[0][key]
    endless = value.isin("NaN", "Infinity", "-Infinity")
    return F.when((kind == "STRING") | (number & endless), value).when(number, quoted)


def decode_records(
    df: DataFrame,
    keep: Sequence[str] = (),
    fields: Iterable[tuple[str, T.DataType]] = INTAKE_TYPES,
    spec: RecordSpec = HEALTH,
) -> DataFrame:
    """The ``keep`` columns of ``df``, and the typed, snake_case fields of the UTF-8 JSON records in its ``value``.

    Fields come from the top-level object's own keys, matched exactly; the
    last of equal keys counts.  A field of the wrong JSON type (a string or
    34.0 in an integer field, true or an object in a text field) is null on its
    own; a number in a text field is its written text.  Malformed text, an
    empty or null value and a non-object top level leave every field null.
    Bare NaN is accepted as a number.

    Every record is parsed once.  Only where that leaves a token's type open (a
    text that may be a number, a double that may be quoted, a key that occurs
    twice) is it parsed again, into values that know their type.  Fields come
    out of a generator, so that no filter on them repeats the parsing.
    """
    fields = [(name, spec.wire(name), dtype) for name, dtype in fields]
    text = F.col("value").cast("string")
    # Keys that come again, perhaps written with escapes.
    keys = F.regexp_extract_all(text, F.lit(f'"({"|".join(key for _, key, _ in fields)})"'), F.lit(1))
    again = F.transform(F.array(keys), lambda k: F.size(k) > F.size(F.array_distinct(k)))[0] | text.contains("\\u00")

    def doubtful(record: Column, key: str, dtype: T.DataType) -> Column:
        if isinstance(dtype, T.StringType):
            return F.coalesce(record[key].rlike(_OTHER_TOKEN), F.lit(False))
        return F.coalesce(F.isnan(record[key]) | (F.abs(record[key]) == F.lit(float("inf"))), F.lit(False))

    def checked(record: Column) -> Column:
        tokens = _parsed(text, T.StructType([T.StructField(key, T.VariantType()) for _, key, _ in fields]))
        typed = F.transform(tokens, lambda t: F.struct(*[_of_token(t[key], text, key, dtype).alias(key) for _, key, dtype in fields]))
        open_types = [doubtful(record, key, dtype) for _, key, dtype in fields if isinstance(dtype, (T.StringType, T.DoubleType))]
        doubt = reduce(or_, open_types, again)
        return F.when(record.isNotNull() & doubt, typed[0]).otherwise(record)

    schema = T.StructType([T.StructField(key, dtype) for _, key, dtype in fields])
    return df.select(*keep, F.inline(F.transform(_parsed(text, schema), checked)).alias(*[name for name, _, _ in fields]))


def encode_record(columns: Iterable[str], spec: RecordSpec = HEALTH) -> Column:
    """A JSON object of the given columns under their wire names.

    Nulls are written as JSON null (not dropped), and so are doubles that are
    no finite number: every value is valid JSON.
    """
    doubles = {name for name, dtype in INTAKE_TYPES if isinstance(dtype, T.DoubleType)}
    parts = []
    for name in columns:
        c = F.col(name)
        if name in doubles:
            c = F.when(F.abs(c) < F.lit(float("inf")), c)
        parts.append(c.alias(spec.wire(name)))
    return F.to_json(F.struct(*parts), {"ignoreNullFields": "false"})
