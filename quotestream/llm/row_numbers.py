"""Tell the rows of a table apart whatever their columns hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotestream.session import work_dir

ROW = "_row"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a distinct number for each row in the column ``ROW``.

    Rows and numbers are stored in the shared folder, so every later pass, and
    every task that runs again, sees the same number on the same row.
    """
    folder = work_dir(docs.sparkSession, "numbered-rows")
    rows = docs.withColumn(ROW, F.monotonically_increasing_id())
    rows.write.option("compression", "zstd").parquet(folder)
    return docs.sparkSession.read.schema(rows.schema).parquet(folder)


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` written to the shared folder and read again, so that no later step computes them anew."""
    folder = work_dir(rows.sparkSession, "stored-rows")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


#: Bits of the filter in :func:`with_maybe`: 4 MB, whatever the size of the tables.
_FILTER_BITS, _PART_BITS = 25, 15


def with_maybe(rows: DataFrame, few: DataFrame, number: str = ROW) -> DataFrame:
    """``rows`` with a column ``maybe``, true for all rows whose number is in ``few`` and for few others.

    Rows without it need no join with ``few``, so their texts stay where they are. With very many
    numbers the filter fills up and lets more rows through; results never depend on it.
    """

    def place(column: str) -> Column:
        return F.xxhash64(column).bitwiseAND(F.lit(2**_FILTER_BITS - 1))

    def part(column: str) -> Column:
        return F.shiftright(place(column), _PART_BITS).alias("part")

    within = place(number).bitwiseAND(F.lit(2**_PART_BITS - 1))
    bits = few.groupBy(part(number)).agg(F.bitmap_construct_agg(within).alias("bits"))
    at = place(ROW).bitwiseAND(F.lit(2**_PART_BITS - 1))
    byte = F.conv(F.hex(F.substring("bits", (F.shiftright(at, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    is_set = F.getbit(byte, at.bitwiseAND(F.lit(7)).cast("int")) == 1
    # 1024 rows of 4 kB at most.
    found = rows.withColumn("part", part(ROW)).join(F.broadcast(bits), "part", "left")
    return found.select(*rows.columns, F.coalesce(is_set, F.lit(False)).alias("maybe"))


def set_aside(docs: DataFrame) -> DataFrame:
    """doc_id, text, and all other columns in one, so that no name clashes with those used in between."""
    others = [docs[f"`{c}`"].alias(f"c{i}") for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(*(others or [F.lit(None).cast("int").alias("none")])).alias("others"))


def restored(rows: DataFrame, schema: StructType) -> DataFrame:
    """The columns that :func:`set_aside` took, as they were."""
    return rows.select(
        *(F.col(c) if c in ("doc_id", "text") else F.col(f"others.c{i}").alias(c) for i, c in enumerate(schema.names))
    )
