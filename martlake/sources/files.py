"""Batch readers for the raw text formats: CSV sheets and JSON lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructField, StructType

_CORRUPT = "_corrupt_record"


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             infer_types: bool = True, **options: str) -> DataFrame:
    """Read CSV files with a header row.

    Pass ``schema`` to skip inference (the production choice: inference is an
    extra pass over the data).  Without it, types are inferred when
    ``infer_types`` is true and every column is text otherwise.
    """
    reader = spark.read.option("header", "true").options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer_types:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None,
              **options: str) -> DataFrame:
    """Read JSON lines; the schema is inferred unless given."""
    reader = spark.read.options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


_TEXTS = MapType(StringType(), StringType())


def _outline(kind: DataType) -> DataType | None:
    """``kind`` with its outermost structs as maps of text; None if it has no structs."""
    if isinstance(kind, StructType):
        return _TEXTS
    inner = {ArrayType: "elementType", MapType: "valueType"}.get(type(kind))
    outline = _outline(getattr(kind, inner)) if inner else None
    if outline is None:
        return None
    return ArrayType(outline) if isinstance(kind, ArrayType) else MapType(StringType(), outline)


def _has_unknown(value: Column, kind: DataType) -> Column:
    """Whether ``value``, parsed as the outline of ``kind``, has keys that ``kind`` lacks."""
    if isinstance(kind, ArrayType):
        return F.exists(value, lambda x: _has_unknown(x, kind.elementType))
    if isinstance(kind, MapType):
        return F.exists(F.map_values(value), lambda x: _has_unknown(x, kind.valueType))
    found = F.exists(F.map_keys(value), lambda k: ~k.isin(kind.fieldNames()))
    for field in kind.fields:
        inner = _unknown_keys(value[field.name], field.dataType)
        found = found if inner is None else found | inner
    return F.coalesce(found, F.lit(False))


def _unknown_keys(text: Column, kind: DataType) -> Column | None:
    """Whether JSON ``text`` has keys that ``kind`` lacks, at any depth; None if ``kind`` has no structs."""
    outline = _outline(kind)
    return None if outline is None else F.coalesce(_has_unknown(F.from_json(text, outline), kind), F.lit(False))


def _known_keys(value: Column, kind: DataType) -> Column | None:
    """How many JSON keys ``value`` was read from at least; None if values of ``kind`` have no keys."""
    if isinstance(kind, ArrayType):
        if _known_keys(value, kind.elementType) is None:
            return None
        found = F.aggregate(value, F.lit(0), lambda total, x: total + _known_keys(x, kind.elementType))
    elif isinstance(kind, MapType):
        found = F.size(F.map_keys(value))
        if _known_keys(value, kind.valueType) is not None:
            found = found + _known_keys(F.map_values(value), ArrayType(kind.valueType))
    elif isinstance(kind, StructType):
        found = F.lit(0)
        if len({name.lower() for name in kind.fieldNames()}) < len(kind):
            return found  # names that differ in case only cannot be asked for one by one
        for field in kind.fields:
            inner = _known_keys(value[field.name], field.dataType)
            found = found + value[field.name].isNotNull().cast("int")
            found = found if inner is None else found + inner
    else:
        return None
    return F.coalesce(found, F.lit(0))


def _unread_colons(text: Column, value: Column, kind: DataType) -> Column:
    """How many colons JSON ``text`` has beyond one for each key that ``value`` was read from.

    A colon follows every key, so text with none left has no key that ``kind`` lacks,
    no NULL and no repeated key.  Colons inside strings are left over too.
    """
    colons = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(":"), F.lit("")))
    return colons - _known_keys(value, kind)


def _only_known_keys(text: Column, value: Column, kind: DataType) -> Column:
    """Whether JSON ``text``, parsed as ``value``, surely has no key that ``kind`` lacks, no NULL and no repeated key."""
    return F.coalesce(_unread_colons(text, value, kind) == 0, F.lit(False))


def with_rescued_fields(lines: DataFrame, schema: StructType, text_col: str = "value",
                        rescued_col: str = "rescued_fields", broken_col: str | None = None) -> DataFrame:
    """Parse JSON text lines under a fixed schema and keep what does not fit.

    ``lines`` holds one JSON object per row in ``text_col``; blank lines are left
    out.  Fields of the schema are parsed with their declared types.  Every
    top-level key outside the schema, and every field whose value does not fit
    its type or has nested keys that the type lacks, is kept as text in the map
    ``rescued_col`` (NULL when a line has none).  A line that is no JSON object gives NULL in all columns but
    ``broken_col``, if one is named, which then holds its text.

    A line that plainly fits is parsed once, and one that only has further top-level
    keys twice; others are searched for what does not fit.
    """
    line = F.col("_line")
    whole = StructType([*schema.fields, StructField(_CORRUPT, StringType())])
    parsed = lines.select(F.col(text_col).alias("_line")).filter(F.length(F.trim(line)) > 0).select(
        "_line", F.from_json(line, whole, {"columnNameOfCorruptRecord": _CORRUPT}).alias("_row"))
    fits = F.col("_fits")
    unread = F.when(F.col(f"_row.{_CORRUPT}").isNull() & F.contains(line, F.lit(":")),
                    _unread_colons(line, F.col("_row"), schema))
    parsed = parsed.withColumn("_unread", unread).withColumn("_fits", F.coalesce(F.col("_unread") == 0, F.lit(False)))
    parsed = parsed.withColumn("_fields", F.when(~fits, F.from_json(line, _TEXTS)))
    parsed = parsed.withColumn("_others", F.map_filter("_fields", lambda k, v: ~k.isin(schema.fieldNames())))
    # If the colons after these keys are all that was left, there is no room for a key inside a field.
    known_fields_fit = fits | F.coalesce(F.col("_unread") == F.size("_others"), F.lit(False))
    keys = F.map_keys("_fields")
    repeated = F.size(F.array_distinct(keys)) < F.size(keys)

    def misfit(field: StructField) -> Column:
        # Parsed alone, the field is the only possible cause of a corrupt record.
        alone = StructType([field, StructField(_CORRUPT, StringType())])
        found = F.from_json(line, alone, {"columnNameOfCorruptRecord": _CORRUPT})[_CORRUPT].isNotNull()
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            return found
        # A simple value that is there but was not parsed does not fit.
        lost = F.col("_row")[field.name].isNull() & F.col("_fields")[field.name].isNotNull()
        return F.when(repeated, found).otherwise(lost)

    none = F.array().cast("array<string>")
    misfits = F.when(F.col(f"_row.{_CORRUPT}").isNull(), none).otherwise(
        F.array_compact(F.array(*[F.when(misfit(f), F.lit(f.name)) for f in schema.fields])))
    wider = []
    for field in schema.fields:
        text = F.col("_fields")[field.name]
        unknown = _unknown_keys(text, field.dataType)
        if unknown is not None:
            known = ~repeated & _only_known_keys(text, F.col("_row")[field.name], field.dataType)
            wider.append(F.when(~known & unknown, F.lit(field.name)))
    if wider:
        misfits = F.concat(misfits, F.array_compact(F.array(*wider)))
    # Found once a line: inside the filter of the map they would be parsed again for each of its keys.
    # Spark keeps them in a step of their own because they are used twice below.
    parsed = parsed.withColumn("_misfits", F.when(known_fields_fit, none).otherwise(misfits))
    kept = F.map_filter("_fields", lambda k, v: ~k.isin(schema.fieldNames()) | F.array_contains("_misfits", k))
    whole_line = fits | F.col("_fields").isNotNull()
    columns = [F.when(whole_line, F.col("_row").getField(name)).alias(name) for name in schema.fieldNames()]
    columns.append(F.when(F.size("_misfits") > 0, kept).when(F.size("_others") > 0, F.col("_others")).alias(rescued_col))
    if broken_col:
        columns.append(F.when(~whole_line, line).alias(broken_col))
    return parsed.select(*columns)


def read_json_with_rescue(spark: SparkSession, path: str, schema: StructType,
                          rescued_col: str = "rescued_fields") -> DataFrame:
    """Read JSON-lines files under ``schema``, rescuing what does not fit it."""
    return with_rescued_fields(spark.read.text(path), schema, "value", rescued_col)
