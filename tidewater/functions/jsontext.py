"""Strict reading of JSON text, and its canonical form.

Spark's JSON functions stop reading at the end of the first value and let anything follow it.  Here a text is read as the
first part of an array whose second part is a known mark; if the mark is not found next to it, the text was not one value.

Canonical text has its keys sorted, no blanks, and numbers and escapes as Python's json module writes them.  Content hashes of feed payloads are taken over this text, so that the same
document always gets the same hash whatever its key order or spacing, and
the hash equals the one computed by Python tools over the same payload.  The
rules (float text such as ``384.0``, ``\\uXXXX`` escapes for non-ASCII) are
Python's, so the helper runs Python's own encoder over Arrow batches.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _canonical(text):
    if text is None:
        return None
    try:
        return json.dumps(json.loads(text), separators=(",", ":"), sort_keys=True)
    except ValueError:
        return None


@F.pandas_udf(T.StringType())
def _canonical_batch(texts: pd.Series) -> pd.Series:
    return texts.map(_canonical)


def canonical_json(col: Column) -> Column:
    """The canonical text of a JSON document (NULL when it is not valid JSON)."""
    return _canonical_batch(col)


_MARK = "."
_STRICT = {"allowSingleQuotes": "false"}


def one_object(text: Column, fields: T.StructType) -> Column:
    """The fields of a text that is exactly one JSON object; NULL for any other text."""
    marked = T.ArrayType(T.StructType([*fields.fields, T.StructField("_mark", T.StringType())]))
    parts = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"_mark":"{_MARK}"}}]')), marked, _STRICT)
    whole = text.rlike(r"^\s*\{") & (F.size(parts) == 2) & (F.get(parts, F.lit(1))["_mark"] == _MARK)
    return F.when(whole, F.get(parts, F.lit(0)))


def one_array(text: Column) -> Column:
    """The elements, as text, of a text that is exactly one JSON array; NULL for any other text."""
    parts = F.from_json(F.concat(F.lit("["), text, F.lit(f',["{_MARK}"]]')), T.ArrayType(T.ArrayType(T.StringType())), _STRICT)
    whole = (F.size(parts) == 2) & (F.get(F.get(parts, F.lit(1)), F.lit(0)) == _MARK)
    return F.when(whole, F.get(parts, F.lit(0)))
