"""Transaction JSON: validation, reject reasons and the field coercions.

A transaction value is a JSON object with `amount` and `time` (and usually
`name`). The coercions are lenient, so that one oddly typed field does not
cost a transaction:

* amount: a number truncated toward zero; a string holding a decimal number
  (surrounding white space ignored) likewise; true 1, false 0; anything else 0.
* time: a string's content; JSON null as the text `null`; any other value as
  its compact JSON text.
* name: the string content, or null when missing, null or not a string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Reject reasons, in the order they are checked.
NULL_KEY = "null_key"
NULL_VALUE = "null_value"
BAD_JSON = "bad_json"
MISSING_AMOUNT = "missing_amount"
MISSING_TIME = "missing_time"

# Valid JSON text that starts with `{` (after JSON white space) is an object.
_OBJECT_START = r"\A[ \t\n\r]*\{"


def framed_json(value: Column) -> Column:
    """The text as the first element of a parsed array with a known end.

    The parser stops after the first value of a text; here anything after the object shifts or breaks the end.
    """
    return F.try_parse_json(F.concat(F.lit("["), value, F.lit(',"#end"]')))


def strict_object(value: Column, framed: Column) -> Column:
    """The value as a VARIANT when it is a strict JSON object, else null; `framed` is its `framed_json`.

    An object that repeats a field name is not strict.
    """
    whole = F.try_variant_get(framed, "$[1]", "string") == "#end"
    return F.when(value.rlike(_OBJECT_START) & whole, F.try_variant_get(framed, "$[0]", "variant"))


def field(v: Column, name: str) -> Column:
    """A field of the object as a VARIANT; SQL null when the field is absent.

    A field holding JSON null is a VARIANT null, not SQL null.
    """
    return F.try_variant_get(v, f"$.{name}", "variant")


def reason(key: Column, value: Column, v: Column) -> Column:
    """The first reject reason that applies, or null for a good record."""
    return (F.when(key.isNull(), F.lit(NULL_KEY))
            .when(value.isNull(), F.lit(NULL_VALUE))
            .when(v.isNull(), F.lit(BAD_JSON))
            .when(field(v, "amount").isNull(), F.lit(MISSING_AMOUNT))
            .when(field(v, "time").isNull(), F.lit(MISSING_TIME)))


def amount(v: Column) -> Column:
    """`amount` as a 64-bit integer, truncated toward zero; 0 when not numeric.

    A fraction in plain notation is cut off as text, since a cast to decimal
    could round it up. Other numbers, numeric text and booleans (1 and 0) are
    read through a wide decimal.
    """
    text = F.try_variant_get(v, "$.amount", "string")
    plain = F.coalesce(F.regexp_extract(text, r"^\s*([+-]?\d+)", 1).try_cast("bigint"), F.lit(0).cast("bigint"))
    dec = F.try_variant_get(v, "$.amount", "decimal(38,18)")
    return F.when(text.rlike(r"^\s*[+-]?(\d+\.\d*|\.\d+)\s*$"), plain).otherwise(F.coalesce(dec.try_cast("bigint"), F.lit(0).cast("bigint")))


# A string, or a number outside strings.
_STRING_OR_NUMBER = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(-?\d[\d.eE+-]*+)'
# A character without a meaning, which marks numbers that were put into quotes.
_MARK = "\uE000"


def _numbers_quoted(value: Column) -> Column:
    """JSON text with its numbers as strings that begin with the mark."""
    both = F.regexp_replace(value, _STRING_OR_NUMBER, f"$1{_MARK}$2{_MARK}")
    return F.regexp_replace(F.replace(both, F.lit(_MARK * 2), F.lit("")), f"{_MARK}([^{_MARK}]*){_MARK}", f'"{_MARK}$1"')


def time_text(v: Column, value: Column) -> Column:
    """`time` as text: string content, `null` for JSON null, else compact JSON with fields in their order and numbers as written.

    JSON functions rewrite numbers (7.10 to 7.1), so these pass through them as marked strings.
    """
    marked = F.get_json_object(_numbers_quoted(value), "$.time")
    as_written = F.regexp_replace(marked, f'"?{_MARK}([^"]*)"?', "$1")
    text = F.try_variant_get(v, "$.time", "string")
    return F.coalesce(F.when(F.schema_of_variant(field(v, "time")).isin("STRING", "VOID", "BOOLEAN"), text).otherwise(as_written), F.lit("null"))


def name_text(v: Column) -> Column:
    """`name` when it is a JSON string, else null."""
    n = field(v, "name")
    return F.when(F.schema_of_variant(n) == "STRING", F.try_variant_get(v, "$.name", "string"))


def with_txn_fields(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Add `reason` (null for a good record), `name`, `amount` and `time`.

    The JSON text is parsed once per row into a VARIANT column of its own, since
    a parse inside a larger expression is repeated wherever that names it, and the four
    fields are produced together by one generator over it. Jobs then filter
    on `reason`; a filter on generator output stays after the generator, so
    the parse runs once, where the rows are. With plain columns the
    optimizer would push the filter, with its own copy of the parse, down
    to the scan, and every record would be parsed twice.
    """
    v = F.col("_txn")
    fields = F.struct(reason(F.col(key), F.col(value), v).alias("reason"), name_text(v).alias("name"),
                      amount(v).alias("amount"), time_text(v, F.col(value)).alias("time"))
    others = [F.col(c) for c in df.columns]
    return (df.withColumn("_framed", framed_json(F.col(value)))
              .withColumn("_txn", strict_object(F.col(value), F.col("_framed")))
              .select(*others, F.inline(F.array(fields))))
