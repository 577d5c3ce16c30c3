"""JSON text handling that keeps records exactly as the provider sent them.

Spark's JSON reader accepts the bare tokens NaN, Infinity and -Infinity, but
re-serializes them as quoted strings. To hand records on with their values
unchanged, genuine strings spelled like those tokens are first marked with a
U+0001 prefix, and after parsing the quoted tokens are turned back into bare
ones and the marks removed. All of it runs as JVM regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field names of a landed record, exact case.
KNOWN_KEYS = ["symbol", "timestamp", "open", "high", "low", "close", "volume"]

NON_FINITE = "(-?Infinity|NaN)"


def _where_non_finite(text: Column, changed: Column) -> Column:
    """``changed`` where the text holds one of the tokens at all; few texts do, and finding that out is quick."""
    return F.when(text.contains("NaN") | text.contains("Infinity"), changed).otherwise(text)


def protect_non_finite(text: Column) -> Column:
    """Mark quoted strings that spell NaN or Infinity so they stay strings after parsing."""
    return _where_non_finite(text, F.regexp_replace(text, r'(?<!\\)"' + NON_FINITE + '"', r'"\\u0001$1"'))


def restore_non_finite(record: Column) -> Column:
    """Undo the quoting of bare NaN/Infinity values and remove the marks of genuine strings."""
    bare = F.regexp_replace(record, r'([:\[,])"' + NON_FINITE + r'"(?=[,}\]])', "$1$2")
    return _where_non_finite(record, F.regexp_replace(bare, r"\\u0001" + NON_FINITE, "$1"))


def framed(text: Column) -> Column:
    """The text as the field ``object`` of an object with the field ``text_ends_here`` after it."""
    return F.concat(F.lit('{"object":'), text, F.lit(',"text_ends_here":1}'))


def json_object(text: Column) -> Column:
    """The top-level JSON object as map<string,string> (values as JSON text); NULL if the text isn't just one object.

    The parser ignores what follows a value, so the text is parsed as a field with another one after it: just these two
    are found if the text ends where its object does.
    """
    parse = lambda schema: F.from_json(framed(text), schema, {"allowSingleQuotes": "false"})
    fields = F.map_keys(parse("map<string,string>"))
    return F.when(fields == F.array(F.lit("object"), F.lit("text_ends_here")), parse("object map<string,string>")["object"])


def finite_numbers(text: Column) -> Column:
    """The text with bare NaN and Infinity values as zeros, for parsers that accept only standard JSON."""
    return _where_non_finite(text, F.regexp_replace(text, r"([:\[,]\s*)" + NON_FINITE + r"(?=\s*[,}\]])", "$10"))


def object_keys(text: Column) -> Column:
    """Keys of a top-level JSON object, tolerant of NaN/Infinity tokens; NULL if not an object."""
    return F.map_keys(json_object(text))
