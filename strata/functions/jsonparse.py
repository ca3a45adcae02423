"""Parse a JSON text column strictly, and once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Reader options for JSON text: no single quotes, no NaN literals.
STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json(text: Column) -> Column:
    """Whether the whole text is one JSON value of any kind (false for null text).

    Spark's parser stops after the first value and ignores what follows.  Here
    the text is read as the first of two elements of an array, so the second
    only appears, in its place, if the text holds one value and nothing else.
    """
    both = F.from_json(F.concat(F.lit("["), text, F.lit(',"_whole"]')), "array<string>", STRICT_JSON)
    return F.coalesce((F.size(both) == 2) & (F.get(both, 1) == "_whole"), F.lit(False))


def with_parsed(df: DataFrame, column: Column, schema: T.StructType, alias: str) -> DataFrame:
    """``df`` plus ``alias``, the struct parsed from JSON text ``column``; null unless it is one whole JSON object.

    Text after the object makes it null, as for ``is_json``; a field of another
    type than the schema's is null and leaves the other fields as they are.

    The parse is produced by a one-element generator.  Filters and
    projections that use its fields then refer to the generator's output, so
    the optimizer cannot substitute the parse into each of them, and every
    row is parsed exactly once however many fields the plan reads.
    """
    marked = T.ArrayType(T.StructType([*schema.fields, T.StructField("_whole", T.BooleanType())]))
    parsed = F.from_json(F.concat(F.lit("["), column, F.lit(',{"_whole":true}]')), marked, STRICT_JSON)
    whole = (F.size(alias) == 2) & F.get(F.col(alias), 1)["_whole"]
    return df.select("*", F.explode(F.array(parsed)).alias(alias)).withColumn(alias, F.when(whole, F.get(F.col(alias), 0)))
