"""Scoreboard feed documents: one landed JSON text per fetched document.

A body is *decodable* when it is non-null JSON text whose top level is an
object and whose read fields have the expected types, or are null:

* ``events``, ``competitions`` and ``competitors`` are arrays of objects;
* ``team``, ``status`` and ``status.type`` are objects;
* ``status.period`` is an integer;
* ``id``, ``homeAway``, ``score``, ``team.id``, ``shortDetail`` and
  ``description`` are strings or numbers (a number is kept as its JSON text).

A key may be repeated within an object; its last value counts.

Nearly all documents are decoded by a single ``from_json`` against :data:`FEED_SCHEMA`.
It cannot tell a boolean, object or array in a text field from text, and reads the
earlier values of a repeated key as well.  Documents where either may matter are
read level by level instead, with all strings marked.  Everything stays in the JVM.

Redeliveries carry the same ``doc_id`` and identical values, so each doc_id
counts once.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_body"

COMPETITOR = T.StructType([
    T.StructField("homeAway", T.StringType()),
    T.StructField("score", T.StringType()),
    T.StructField("team", T.StructType([T.StructField("id", T.StringType())])),
])
STATUS = T.StructType([
    T.StructField("period", T.LongType()),
    # A map keeps a missing key apart from an explicit null value.
    T.StructField("type", T.MapType(T.StringType(), T.StringType())),
])
COMPETITION = T.StructType([
    T.StructField("competitors", T.ArrayType(COMPETITOR)),
    T.StructField("status", STATUS),
])
EVENT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("competitions", T.ArrayType(COMPETITION)),
])
FEED_SCHEMA = T.StructType([T.StructField("events", T.ArrayType(EVENT))])
# The body stands in a list before a mark of its own; only then is it one complete value.
_WRAPPED_SCHEMA = T.StructType([
    T.StructField("values", T.ArrayType(T.StructType([*FEED_SCHEMA.fields, T.StructField("mark", T.LongType())]))),
    T.StructField(CORRUPT, T.StringType()),
])

DOC_COLUMNS = ("doc_id", "sport", "group_id", "fetched_at", "landed_at")

_MARKER = "end-of-body"

# A number with a fraction or an exponent, or -0, after all that comes before it: strings,
# whole numbers and other signs.
_NUMBER_TEXT = (r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+"|(?!-0(?![0-9.eE]))-?[0-9]++(?![.eE]))*+)'
                r'(-?[0-9]++(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)')

REASONS = ("null_body", "not_json", "not_object", "wrong_type")


# A text field that holds no text, or a number that from_json would write in another way, or a
# key that may be such a field once its escapes are read.
_NEEDS_CARE = (r'[:\\](?:(?=\s*+(?:[tf{\[]|-?+[0-9]++[.eE]|-0))'
               r'(?<=(?:"(?:id|homeAway|score|shortDetail|description)"|\s):)|u00[4-7])')

# A string; marked, it starts with an S, and so do the keys.
_STRING = r'"([^"\\]*+(?:\\.[^"\\]*+)*+")'


def last_entry(pairs: Column, key: str) -> Column:
    """The last entry of a decoded map under ``key``, or null; a repeated key has several."""
    return F.try_element_at(F.filter(F.map_entries(pairs), lambda entry: entry["key"] == key), F.lit(-1))


# The careful way of reading is written as SQL text; ``text`` is an expression there.
_Reader = Callable[[str], str]
_NUMBERS = itertools.count()


def _bound(value: str, use: _Reader) -> str:
    """``use(value)`` with ``value`` computed once."""
    name = f"v{next(_NUMBERS)}"
    return f"transform(array({value}), {name} -> {use(name)})[0]"


def _checked(value: str, bad: str) -> str:
    return f"named_struct('value', {value}, 'bad', coalesce({bad}, false))"


def _opens(text: str, sign: str) -> str:
    return f"startswith({text}, '{sign}')"


def _decoded(text: str, sign: str, schema: str) -> str:
    return f"from_json(if({_opens(text, sign)}, {text}, null), '{schema}')"


def _scalar(text: str) -> str:
    """A marked string or a number as text."""
    return _checked(f"if({_opens(text, 'S')}, substr({text}, 2), {text})", f"not {text} rlike '^[S0-9-]'")


def _period(text: str) -> str:
    return _bound(f"if({text} rlike '^-?[0-9]+$', try_cast({text} as bigint), null)",
                  lambda number: _checked(number, f"{text} is not null and {number} is null"))


def _type(text: str) -> str:
    """A marked object as a map of the texts that the status is taken from."""
    entries = _bound(f"map_entries({_decoded(text, '{', 'map<string,string>')})", lambda pairs: "filter(array({}), e -> e is not null)".format(
        ", ".join(f"try_element_at(filter({pairs}, e -> e.key = 'S{key}'), -1)" for key in ("shortDetail", "description"))))
    texts = f"transform({entries}, e -> struct(substr(e.key, 2) as key, {_scalar('e.value')} as text))"
    return _bound(texts, lambda found: _checked(
        f"map_from_entries(transform({found}, t -> struct(t.key, t.text.value)))",
        f"not {_opens(text, '{')} or exists({found}, t -> t.text.bad)"))


def _object(text: str, read: dict[str, _Reader]) -> str:
    """A marked object or null, each of its fields read by the function of that name."""
    def parts(fields: str) -> str:
        return "struct({})".format(", ".join(f"{use(f'{fields}.S{name}')} as {name}" for name, use in read.items()))

    def join(part: str) -> str:
        values = ", ".join(f"{part}.{name}.value as {name}" for name in read)
        bad = " or ".join(f"{part}.{name}.bad" for name in read)
        return _checked(f"if({text} is null, null, struct({values}))", f"{bad} or not {_opens(text, '{')}")

    schema = ", ".join(f"S{name} string" for name in read)
    return _bound(_decoded(text, "{", schema), lambda fields: _bound(parts(fields), join))


def _objects(text: str, read: _Reader) -> str:
    """A marked list of objects or nulls, each read by ``read``."""
    item = f"v{next(_NUMBERS)}"
    return _bound(f"transform({_decoded(text, '[', 'array<string>')}, {item} -> {read(item)})", lambda found: _checked(
        f"transform({found}, i -> i.value)", f"not {_opens(text, '[')} or exists({found}, i -> i.bad)"))


def _team(text: str) -> str:
    return _object(text, {"id": _scalar})


def _competitor(text: str) -> str:
    return _object(text, {"homeAway": _scalar, "score": _scalar, "team": _team})


def _status(text: str) -> str:
    return _object(text, {"period": _period, "type": _type})


def _competition(text: str) -> str:
    return _object(text, {"competitors": lambda items: _objects(items, _competitor), "status": _status})


def _event(text: str) -> str:
    return _object(text, {"id": _scalar, "competitions": lambda items: _objects(items, _competition)})


def _read_by_level(marked: str) -> Column:
    """The events of a JSON object, all strings marked, and whether a field that is read has a wrong type."""
    return F.expr(_objects(f"from_json({marked}, 'Sevents string').Sevents", _event))


def read_feed(spark: SparkSession, *paths: str) -> DataFrame:
    """Read landed feed rows; ``spark.sql.files.maxPartitionBytes`` sets how finely they are split."""
    return spark.read.parquet(*paths)


def _is_one_value(text: Column) -> Column:
    """True when the text is exactly one complete JSON value, with nothing after it.

    Spark's parsers stop after the first value.  Put into an array before a marker, the
    text is one value only if the array has two elements and the marker is the last.
    """
    items = F.from_json(F.concat(F.lit("["), text, F.lit(f',"{_MARKER}"]')), "array<string>",
                        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.coalesce((F.size(items) == 2) & (F.element_at(items, -1) == _MARKER), F.lit(False))


def decode_feed(feed: DataFrame, body: str = "body") -> DataFrame:
    """Add ``doc`` (the typed document), ``reason`` (null when decodable),
    ``decodable`` and ``event_count`` to each landed feed row.

    ``reason`` is ``null_body``, ``not_json`` (not one JSON value, such as
    an HTML page or truncated text), ``not_object`` or ``wrong_type``.
    ``event_count`` is 0 for a document without events and null when the
    document is not decodable.
    """
    text = F.col(body)
    mark = F.xxhash64(text)
    parsed = F.from_json(F.concat(F.lit('{"values":['), text, F.lit(',{"mark":'), mark, F.lit("}]}")),
                         _WRAPPED_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
    values = F.col("_parsed.values")
    is_object = text.rlike(r"^\s*\{")
    plain = F.coalesce(F.col("_parsed")[CORRUPT].isNull() & (F.size(values) == 2) & (values[1]["mark"] == mark)
                       & is_object & ~text.rlike(_NEEDS_CARE), F.lit(False))
    marked = F.when(~F.col("_plain") & F.col("_one_value") & is_object,
                    F.regexp_replace(F.regexp_replace(text, _NUMBER_TEXT, '$1"$2"'), _STRING, '"S$1'))
    read = F.when(F.col("_plain"), F.struct(values[0]["events"].alias("value"), F.lit(False).alias("bad"))).when(
        F.col("_marked").isNotNull(), _read_by_level("_marked"))
    reason = (F.when(text.isNull(), F.lit("null_body"))
              .when(~F.col("_one_value"), F.lit("not_json"))
              # Valid JSON text is an object exactly when it opens with a brace.
              .when(~is_object, F.lit("not_object"))
              .when(F.col("_read.bad"), F.lit("wrong_type")))
    decoded = (feed.withColumn("_parsed", parsed).withColumn("_plain", plain)
               .withColumn("_one_value", F.col("_plain") | _is_one_value(text))
               .withColumn("_marked", marked).withColumn("_read", read).withColumn("reason", reason))
    return (decoded
            .withColumn("decodable", F.col("reason").isNull())
            .withColumn("doc", F.when(F.col("decodable"),
                                      F.struct(F.col("_read.value").alias("events"))))
            .withColumn("event_count",
                        F.when(F.col("decodable"), F.coalesce(F.size("doc.events"), F.lit(0))).cast("int"))
            .drop("_parsed", "_plain", "_one_value", "_marked", "_read"))


def distinct_documents(feed: DataFrame, columns: tuple[str, ...] | list[str]) -> DataFrame:
    """One row per doc_id over the given columns.

    Redeliveries are identical, so a partial aggregate on doc_id keeps one of
    them; the shuffle carries only ``columns``, which should omit the body.
    """
    rest = [c for c in columns if c != "doc_id"]
    return feed.groupBy("doc_id").agg(*[F.any_value(c).alias(c) for c in rest]).select(*columns)
