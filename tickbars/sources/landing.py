"""The landing zone: newline-delimited JSON files under ``dt=YYYY-MM-DD`` folders.

A landed line is valid when it is a JSON object whose keys are all among the
seven record fields (exact case) and whose values are NULL or of the field's
type: symbol a string, timestamp ISO-8601 text (no offset means UTC), prices
JSON numbers (NaN and Infinity accepted), volume a whole number. A date loads
all or nothing, so one invalid line makes its whole date fail.

Validation is plain Spark expressions: a typed parse with a corrupt-record
column rejects type errors Spark's parser sees (quoted or malformed numbers,
fractional volumes, truncation). What it lets through (numbers given as
symbols, quoted NaN prices) is caught by a pattern of plain records, which
nearly all lines match. Any other line is parsed as a variant too, with zeros
for bare NaN and Infinity. Where that finds anything but the known keys with
values of their types, a map parse lists the keys. Each parse runs once a line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickbars.functions.columns import with_columns_once
from tickbars.functions.json_text import KNOWN_KEYS, finite_numbers, framed, json_object, object_keys
from tickbars.schemas import RECORD_FIELDS

TYPED_SCHEMA = (
    "symbol string, timestamp string, open double, high double, low double, close double, "
    "volume bigint, _corrupt_record string"
)
# A full date and time; the offset is optional and means UTC if missing.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}([.]\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$"
# The types of a framed line that is one record whose keys are all known and whose values have the types of their fields.
# Keys are in order of their names; 'VOID' is a JSON null.
_NUMBER = r"(BIGINT|DECIMAL\(\d+,\d+\)|DOUBLE|FLOAT|VOID)"
_FIELD_TYPES = {"symbol": "(STRING|VOID)", "timestamp": "(STRING|VOID)", "volume": "(BIGINT|VOID)"}
_FIELDS = "".join(f"({key}: {_FIELD_TYPES.get(key, _NUMBER)}(, |(?=>)))?" for key in sorted(KNOWN_KEYS))
RECORD_TYPES = f"^OBJECT<object: OBJECT<{_FIELDS}>, text_ends_here: BIGINT>$"
# A line with just the known keys in the order of the schema and standard JSON values of their types, without any escapes.
_TEXT = r'(?:"[^"\\\x00-\x1F]*+"|null)'
_PLAIN = {"symbol": _TEXT, "timestamp": _TEXT, "volume": r"(?:-?(?:0|[1-9]\d{0,17})|null)"}
_PRICE = r"(?:-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|null)"
PLAIN_RECORD = "^[{]" + "".join(
    f'(?:"{key}": ?{_PLAIN.get(key, _PRICE)}(?:, ?(?=")|(?=[}}])))?+' for key in RECORD_FIELDS
) + r"[}]\z"


def _typed(text: Column) -> Column:
    return F.from_json(text, TYPED_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt_record"})


def _record(typed: Column, timestamp: Column) -> Column:
    """The record fields of a typed line, with ``timestamp`` as an instant."""
    values = {name: typed[name] for name in RECORD_FIELDS} | {"timestamp": timestamp}
    return F.struct(*[value.alias(name) for name, value in values.items()])


def parse_valid_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Add ``rec``, the typed record fields, to lines that have been found valid."""
    parsed = with_columns_once(lines, _typed=_typed(F.col(column)))
    typed = F.col("_typed")
    return parsed.withColumn("rec", _record(typed, F.try_to_timestamp(typed["timestamp"]))).drop("_typed")


def validate_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Add ``reason`` (NULL for a valid line, else 'unparsable', 'unknown_key' or 'bad_type'),
    ``unknown_keys`` and the typed record fields, with ``timestamp`` as an instant."""
    text = F.col(column)
    types = F.schema_of_variant(F.try_parse_json(finite_numbers(framed(text))))
    # NULL where the types are unknown.
    as_known = F.when(text.rlike(PLAIN_RECORD), True).otherwise(types.rlike(RECORD_TYPES))
    parsed = with_columns_once(lines, _typed=_typed(text), _as_known=as_known)
    typed, good_types = F.col("_typed"), F.coalesce("_as_known", F.lit(False))
    # Only lines of other types need a list of their keys.
    parsed = with_columns_once(parsed, _keys=F.when(~good_types, object_keys(text)), _at=F.try_to_timestamp(typed["timestamp"]))
    keys, ts_text, ts = F.col("_keys"), typed["timestamp"], F.col("_at")
    unknown = F.when(good_types, F.array().cast("array<string>")).otherwise(
        F.array_except(keys, F.array(*[F.lit(k) for k in KNOWN_KEYS]))
    )
    # A key that occurs twice leaves the types unknown.
    types_ok = (
        typed["_corrupt_record"].isNull()
        & (ts_text.isNull() | (ts.isNotNull() & ts_text.rlike(ISO_INSTANT)))
        & F.coalesce("_as_known", F.lit(True))
    )
    reason = (
        F.when(unknown.isNull(), F.lit("unparsable"))
        .when(F.size(unknown) > 0, F.lit("unknown_key"))
        .when(~F.coalesce(types_ok, F.lit(False)), F.lit("bad_type"))
    )
    judged = parsed.select(
        "*", reason.alias("reason"), F.array_sort(unknown).alias("unknown_keys"), _record(typed, ts).alias("rec")
    )
    return judged.drop("_typed", "_as_known", "_keys", "_at")


def read_landed(landed: DataFrame, dt: str) -> DataFrame:
    """One landed date as typed rows under the seven-column schema; any invalid line fails the read.

    The check is a filter predicate, so it runs however the result is consumed
    (a count included) and no row of an invalid date is ever returned.
    """
    day = validate_lines(landed.where(F.col("dt") == F.lit(dt)))
    guard = F.when(
        F.col("reason").isNotNull(),
        F.raise_error(F.concat(F.lit(f"landed date {dt} has an invalid line ("), F.col("reason"), F.lit(")"))),
    ).otherwise(F.lit(True))
    return day.where(guard.cast("boolean")).select(*[F.col(f"rec.{c}").alias(c) for c in RECORD_FIELDS])


def detect_unknown_fields(landed: DataFrame) -> DataFrame:
    """Landed JSON objects with keys outside the seven record fields (case-sensitive)."""
    keyed = validate_lines(landed)
    return keyed.where(F.size("unknown_keys") > 0).select("dt", "file_path", "line_no", "unknown_keys")


def quarantine_bad_landed_lines(landed: DataFrame) -> DataFrame:
    """Landed lines the fixed schema rejects, with the first reason that applies."""
    return validate_lines(landed).where(F.col("reason").isNotNull()).select(
        "dt", "file_path", "line_no", "reason", "line"
    )


def date_status(landed: DataFrame) -> DataFrame:
    """Per landing date: lines, invalid lines and whether the date loads."""
    return status_of_judged(validate_lines(landed))


def judged_records(landed: DataFrame) -> DataFrame:
    """Each line as its typed record fields, with ``reason`` (NULL for a valid line), its date and its file.

    Stored, they tell which dates load and are then loaded, so that no line is parsed a second time.
    """
    return validate_lines(landed).select("dt", "file_path", "reason", "rec.*")


def status_of_judged(judged: DataFrame) -> DataFrame:
    """``date_status`` of lines that have been validated."""
    return judged.groupBy("dt").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNotNull()).alias("invalid_lines"),
    ).withColumn("loadable", F.col("invalid_lines") == 0)


def landing_date_mismatch(landed: DataFrame) -> DataFrame:
    """How landing dates relate to the trade dates of the ticks inside them."""
    text = json_object(F.col("line"))["timestamp"]
    ts = F.when(text.rlike(ISO_INSTANT), F.try_to_timestamp(text))
    dated = landed.select("dt", F.to_date(ts).alias("trade_date")).where(F.col("trade_date").isNotNull())
    per_pair = dated.groupBy("dt", "trade_date").agg(F.count(F.lit(1)).alias("lines"))
    return per_pair.select(
        "dt", "trade_date", F.datediff(F.to_date("dt"), F.col("trade_date")).cast("int").alias("lag_days"), "lines"
    )


def write_landing(records: DataFrame, zone_root: str, text_col: str = "record") -> int:
    """Write (dt, text) rows as NDJSON under ``zone_root/dt=YYYY-MM-DD/``, replacing only those dates.

    Dynamic partition overwrite rewrites exactly the dates present in
    ``records``; every other date of the zone is left untouched. An empty
    input therefore changes nothing. Small dates get one file, large ones are
    split over several tasks and files. Returns the number of lines, which are
    counted while they are written.
    """
    written = Observation()
    out = records.select(F.col(text_col).alias("value"), F.date_format(F.col("dt").cast("date"), "yyyy-MM-dd").alias("dt"))
    (
        out.hint("rebalance", F.col("dt"))
        .observe(written, F.count(F.lit(1)).alias("lines"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dt")
        .text(zone_root)
    )
    return written.get["lines"]


def read_landing_zone(spark: SparkSession, zone_root: str) -> DataFrame:
    """Every line of the zone as (dt, file_path, line): ``dt`` from the folder name."""
    lines = spark.read.option("basePath", zone_root).text(f"{zone_root.rstrip('/')}/dt=*")
    return lines.select(
        F.col("dt").cast("string").alias("dt"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("value").alias("line"),
    )
