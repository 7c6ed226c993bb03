r"""Order tables as text exports: one line per record, fields divided by tabs.

In a field, a backslash, tab, line feed and carriage return are written ``\\``, ``\t``, ``\n`` and ``\r``;
a NULL is ``\N``, so it differs from empty text. Quotes, blanks and other separators stand for themselves.
A record never spans lines, so large files are read in many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.sources.lake import partition_overwrite, read_dataset

NULL = "\\N"
ESCAPES = {"\t": "\\t", "\n": "\\n", "\r": "\\r"}
# Types whose text needs no escapes.
PLAIN = (T.NumericType, T.TimestampNTZType)
TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"


def write_text_export(df: DataFrame, path: str) -> None:
    """Write every row of ``df`` as one record, columns in order."""
    def field(column: T.StructField) -> Column:
        text = F.col(column.name).cast("string")
        if not isinstance(column.dataType, PLAIN):
            text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
            for char, escape in ESCAPES.items():
                text = F.replace(text, F.lit(char), F.lit(escape))
        return F.coalesce(text, F.lit(NULL))

    df.select(F.concat_ws("\t", *[field(c) for c in df.schema]).alias("value")).write.mode("overwrite").text(path)


def _unescaped(field: Column) -> Column:
    """The field's text. An escape counts only after an even number of backslashes, as ``\\\\n`` is no line feed."""
    text = field
    for char, escape in ESCAPES.items():
        text = F.regexp_replace(text, rf"(?<!\\)((?:\\\\)*+)\{escape}", f"$1{char}")
    return F.when(F.contains(field, F.lit("\\")), F.replace(text, F.lit("\\\\"), F.lit("\\"))).otherwise(field)


def _value(field: Column, kind: T.DataType) -> Column:
    """``field`` as ``kind``, or NULL if it doesn't fit."""
    if isinstance(kind, T.StringType):
        return F.when(field != NULL, _unescaped(field))
    return F.when(field != NULL, field).try_cast(kind)


def _faults(field: Column, value: Column, kind: T.DataType) -> dict[str, Column]:
    """What can be wrong with a field that isn't NULL. A value is never rounded or cut to fit."""
    if isinstance(kind, T.StringType):
        return {}
    form = r"^-?[0-9]+$" if isinstance(kind, T.IntegralType) else TIMESTAMP
    if isinstance(kind, T.DecimalType):
        form = r"^-?[0-9]+(\.[0-9]+)?$"
    faults = {"malformed": ~field.rlike(form), "out of range": value.isNull()}
    if isinstance(kind, T.DecimalType):
        faults["too many decimals"] = field.rlike(rf"\.[0-9]{{{kind.scale}}}0*[1-9]")
    return faults


@dataclass(frozen=True)
class Imported:
    """Every record once: whether it ``fits`` the table, its typed ``row``, the ``record`` as it came, and the ``reasons``
    why it doesn't fit, such as ``net_price: malformed``."""

    checked: DataFrame

    @property
    def loaded(self) -> DataFrame:
        return self.checked.where("fits").select("row.*")

    @property
    def quarantined(self) -> DataFrame:
        return self.checked.where("NOT fits").select("record", "reasons")

    def stored(self, path: str) -> Imported:
        """Check the export in one pass and keep the outcome in the new folder ``path``.

        Records that fit lie apart from the others there, so using both parts neither splits nor checks a record again.
        """
        kept = self.checked.select("fits", F.when(F.col("fits"), F.col("row")).alias("row"),
                                   *[F.when(~F.col("fits"), F.col(c)).alias(c) for c in ("record", "reasons")])
        spark = kept.sparkSession
        if read_dataset(spark, path, kept.select("fits").schema).inputFiles():
            raise ValueError(f"{path} holds files already")
        partition_overwrite(kept, path, "fits", gathered=True)
        return Imported(spark.read.schema(kept.schema).parquet(path))


def read_text_export(spark: SparkSession, path: str, schema: T.StructType) -> Imported:
    """Read a text export against the types of ``schema``, whose columns its fields follow.

    Every record is either loaded or quarantined. One with an unfit value or another number of fields is
    quarantined whole, with its original line in ``record``.
    """
    # Spark copies the expression of a plain column into every use; a generated column is worked out once a record.
    once = lambda column, name: F.inline(F.array(F.struct(column.alias(name))))
    field = [F.get("fields", F.lit(at)) for at in range(len(schema))]
    records = spark.read.text(path).select(F.col("value").alias("record")).select("record", once(F.split("record", "\t", -1), "fields"))
    typed = records.select("*", once(F.struct(*[_value(f, c.dataType).alias(c.name) for f, c in zip(field, schema)]), "row"))
    fits, reasons = F.size("fields") == len(schema), []
    for f, c in zip(field, schema):
        faults = _faults(f, F.col("row")[c.name], c.dataType)
        if faults:
            fits &= F.coalesce((f == NULL) | ~reduce(Column.__or__, faults.values()), F.lit(False))
            reason = F.when(f == NULL, None)
            for name, found in faults.items():
                reason = reason.when(found, F.lit(f"{c.name}: {name}"))
            reasons.append(reason)
    wrong_size = F.when(F.size("fields") != len(schema), F.array(F.lit("number of fields")))
    return Imported(typed.select(fits.alias("fits"), "row", "record",
                                 F.coalesce(wrong_size, F.array_compact(F.array(*reasons))).alias("reasons")))
