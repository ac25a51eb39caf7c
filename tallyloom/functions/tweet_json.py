"""Decode archived tweet JSON lines into the declared tweet columns.

The archive's declared layout is::

    createddate STRING, geolocation STRING, tweetmessage STRING,
    user STRUCT<geoenabled BOOLEAN, id INT, name STRING, screenname STRING,
                userlocation STRING>

Spark's JSON reader matches keys case-sensitively, so ``screenName`` would read
as NULL. Here each object is parsed once into ``map<string,string>`` (non-string
JSON values arrive as their JSON text); its keys are lower-cased once when
``fold_keys`` is set, and every declared field takes the value of the last
matching key, found with ``array_position`` on the reversed key list.
Everything stays inside Spark's JSON parser and code-generated expressions: no
Python runs per line.

``from_json`` writes nested values and numbers anew (``1.50`` becomes ``1.5``). Only
Spark's reader of JSON files keeps their text, so the few lines with such a value in a
text column are written to files and read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType

from tallyloom.functions.text import blank_text
from tallyloom.session import new_work_dir

# Declared field names of the tweet archive table, top level then `user`.
TWEET_FIELDS = ("createddate", "geolocation", "tweetmessage")
USER_FIELDS = ("geoenabled", "id", "name", "screenname", "userlocation")

DECODED_COLUMNS = ("createddate", "geolocation", "tweetmessage", "geoenabled",
                   "user_id", "name", "screenname", "userlocation")

_MAP = "map<string,string>"
# JSON proper: no single quotes, no NaN or Infinity.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_INTEGER_TEXT = r"^-?[0-9]+$"
# A text column, or a key with an escape in it, whose value is neither a string nor null.
_UNQUOTED = (r'(?i)(?:"(?:createddate|geolocation|tweetmessage|name|screenname|userlocation)|\\u[0-9a-f]{4}[^"]*)'
             r'"\s*+:\s*+[^"n]')
# A string that may spell an object: its first character is a brace or escaped.
_SPELLED = r':\s*+"\s*+[{\\]'
# Separates lines in files; valid JSON never holds it unescaped.
_RECORD_END = "\x1e"


def _object_map(text: Column) -> Column:
    """Key/value map of a JSON object text (last of equal keys wins), NULL otherwise."""
    return F.from_json(text, _MAP, _STRICT)


def _mark(line: Column) -> Column:
    return F.xxhash64(line).cast("string")


def _marked_parse(line: Column) -> Column:
    """The line parsed as the first of two array elements; the second holds a hash of the line."""
    return F.from_json(F.concat(F.lit("["), line, F.lit(',{"mark":"'), _mark(line), F.lit('"}]')),
                       f"array<{_MAP}>", _STRICT)


def _if_intact(line: Column, parsed: Column) -> Column:
    """The first element of a marked parse if the second came back intact, else NULL.

    ``from_json`` alone accepts trailing text after the first object. Such text, even a
    bracket that closes the array early, loses or moves the mark. A bare value is not a map.
    """
    return F.when(F.try_element_at(parsed, F.lit(2))["mark"] == _mark(line), F.element_at(parsed, 1))


def whole_line_object(line: Column | str) -> Column:
    """The line's JSON object as a map when the line is exactly one object, else NULL."""
    line = F.col(line) if isinstance(line, str) else line
    return _if_intact(line, _marked_parse(line))


def _lookup_arrays(obj: Column, fold_keys: bool) -> tuple[Column, Column]:
    """Keys (lower-cased when folding) and values of a map, last entry first."""
    keys = F.map_keys(obj)
    if fold_keys:
        keys = F.transform(keys, lambda k: F.lower(k))
    return F.reverse(keys), F.reverse(F.map_values(obj))


def _last_match(keys: Column, values: Column, name: str) -> Column:
    """Value of the last entry whose key is ``name`` (arrays are last-first)."""
    at = F.array_position(keys, F.lit(name))
    return F.when(at > 0, F.element_at(values, at.cast("int")))


def is_json_object(line: Column | str) -> Column:
    """True when the whole line is exactly one JSON object."""
    return F.coalesce(whole_line_object(line).isNotNull(), F.lit(False))


def _source_map(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``, the map of the JSON object in ``text`` with values as written; NULL if there is none."""
    path = new_work_dir(rows.sparkSession, "json-values")
    kept = F.to_json(F.struct(*rows.columns))
    lines = rows.select(F.concat(F.lit('{"kept":'), kept, F.lit(',"own":'), F.coalesce(F.col(text), F.lit("null")), F.lit("}")))
    lines.write.option("lineSep", _RECORD_END).text(path)
    fields = StructType([StructField("kept", rows.schema), StructField("own", MapType(StringType(), StringType()))])
    return (rows.sparkSession.read.schema(fields).option("lineSep", _RECORD_END).json(path)
            .select("kept.*", F.col("own").alias(name)))


def _tweet_fields(rows: DataFrame, keep: tuple[str, ...], fold_keys: bool) -> DataFrame:
    """Top-level fields from the map ``_top``, and ``_text``, the JSON text of ``user`` if it is no string."""
    keys, values = _lookup_arrays(F.col("_top"), fold_keys)
    top = rows.select(*keep, "_line", keys.alias("_tk"), values.alias("_tv"))
    tk, tv = F.col("_tk"), F.col("_tv")
    # Only where a string may spell an object are the types of the values looked up.
    typed = F.when(F.col("_line").rlike(_SPELLED), F.from_json("_line", "map<string,variant>", _STRICT))
    kind = F.schema_of_variant(_last_match(*_lookup_arrays(typed, fold_keys), "user"))
    return top.select(*keep, *[_last_match(tk, tv, f).alias(f) for f in TWEET_FIELDS],
                      F.when(F.coalesce(kind, F.lit("")) != "STRING", _last_match(tk, tv, "user")).alias("_text"))


def decode_tweet_lines(lines: DataFrame, line_col: str = "line",
                       keep: tuple[str, ...] = ("line_id",), fold_keys: bool = True,
                       wide_ids: bool = False, strict: bool = False) -> DataFrame:
    """One row per non-blank line with the declared columns, user flattened.

    * empty and white-space-only lines give no row;
    * a line that is not exactly one JSON object gives a row of NULLs, or with
      ``strict`` fails the job;
    * string fields: a JSON string gives its value, any other value its JSON text;
    * ``geoenabled``: JSON ``true``/``false``, else NULL;
    * ``user_id``: a JSON integer that fits 32 bits (64 with ``wide_ids``), else NULL;
    * a missing or NULL ``user`` makes every user column NULL.

    ``keep`` names input columns (such as the line id) carried through.
    """
    line = F.col(line_col)
    rows = lines.where(~blank_text(line)).select(*keep, line.alias("_line"))

    def checked(some: DataFrame) -> DataFrame:
        parsed = some.select(*keep, "_line", _marked_parse(F.col("_line")).alias("_parsed"))
        parsed = parsed.select(*keep, "_line", _if_intact(F.col("_line"), F.col("_parsed")).alias("_top"))
        if strict:
            refused = F.raise_error(F.concat(F.lit("malformed archive line: "), F.substring("_line", 1, 200)))
            parsed = parsed.withColumn("_top", F.coalesce("_top", refused.cast(_MAP)))
        return parsed

    unquoted = F.col("_line").rlike(_UNQUOTED)
    usual = _tweet_fields(checked(rows.where(~unquoted)), keep, fold_keys).withColumn("_user", _object_map(F.col("_text")))
    valid = checked(rows.where(unquoted)).select(*keep, "_line", F.when(F.col("_top").isNotNull(), F.col("_line")).alias("_valid"))
    written = _tweet_fields(_source_map(valid, "_valid", "_top"), keep, fold_keys)
    # A user that is an object in source text; numbers, lists and flags are none.
    written = written.withColumn("_object", F.when(F.col("_text").startswith("{"), F.col("_text")))
    with_user = usual.unionByName(_source_map(written, "_object", "_user").drop("_object"))
    # Only where an id or a flag may be a string are the types of the values looked up.
    typed = F.when(F.col("_text").rlike(r'(?i)"(id|geoenabled)"\s*:\s*"'),
                   F.from_json("_text", "map<string,variant>", _STRICT))
    with_user = with_user.select(*keep, *TWEET_FIELDS, "_user", typed.alias("_typed"))
    user_keys, user_values = _lookup_arrays(F.col("_user"), fold_keys)
    users = with_user.select(*keep, *TWEET_FIELDS, "_typed", user_keys.alias("_uk"),
                             user_values.alias("_uv"))
    uk, uv = F.col("_uk"), F.col("_uv")

    def unquoted(name: str) -> Column:
        kind = F.schema_of_variant(_last_match(*_lookup_arrays(F.col("_typed"), fold_keys), name))
        return F.when(F.col("_typed").isNull() | (kind != "STRING"), _last_match(uk, uv, name))

    flag, uid = unquoted("geoenabled"), unquoted("id")
    id_type = "bigint" if wide_ids else "int"
    row = F.struct(
        *[F.col(f) for f in TWEET_FIELDS],
        F.when(flag == "true", F.lit(True)).when(flag == "false", F.lit(False))
         .alias("geoenabled"),
        F.when(uid.rlike(_INTEGER_TEXT), uid.try_cast(id_type)).alias("user_id"),
        *[_last_match(uk, uv, f).alias(f) for f in ("name", "screenname", "userlocation")])
    # Emitting the row through a generator keeps later filters on decoded
    # columns above it: pushed below, they would repeat the JSON parsing.
    return users.select(*keep, F.inline(F.array(row)))
