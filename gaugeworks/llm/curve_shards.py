"""Sharding along a Hilbert curve over several metadata dimensions.

Each dimension is cut into ranges that hold about equally many rows. A row's cell in that grid
has a place on the Hilbert curve, which never leaves a neighbourhood before it has filled it.
Shards are equal runs of rows in curve order, so each covers a compact block of every
dimension, and a reader that filters on any of them can skip shards by minimum and maximum.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeworks.llm.corpus import corpus_table, running_total
from gaugeworks.session import new_warehouse

#: Each dimension has 2 ** BITS ranges.
BITS = 7
#: The curve is counted in this many stretches.
RUNS = 2**14


def text_limits(values: DataFrame, ranges: int = 2**BITS) -> list[str]:
    """Texts that end the ranges when the one column of ``values`` is cut, in order, into ranges of about equally many rows.

    A text never lies in two ranges, so there are at most ``ranges`` limits. Nulls are left out.
    """
    counts = values.toDF("_text").where("_text is not null").groupBy("_text").agg(F.count("*").alias("_rows"))
    start = F.encode("_text", "UTF-8")
    counts = counts.withColumns({"_start": F.substring(start, 1, 7), "_rest": F.substring(start, 8, 16)}).checkpoint()
    rows = max(counts.agg(F.sum("_rows")).first()[0] or 0, 1)
    placed = running_total(counts, [], ["_start", "_rest"], ["_text"], "_rows", "_before")
    ends = F.expr(f"(_before + _rows) * {ranges}L div {rows} > _before * {ranges}L div {rows}")
    return sorted(r["_text"] for r in placed.where(ends).select("_text").collect())


def _turns(n: int) -> list[int]:
    """What the Hilbert curve does in a cube of ``n`` dimensions, as a table.

    A cube is entered at one corner in one direction; that pair is its state. Seen from there, its
    2 ** n parts follow each other along a Gray code. Entry ``state * 2 ** n + part`` holds the
    part's place on the curve and the part's own state: ``place * 2 ** n * n + state``.
    """
    parts = 2**n

    def turned(value: int, by: int) -> int:
        """The lowest ``n`` bits, rotated right."""
        by %= n
        return (value >> by | value << n - by) & parts - 1

    gray = [i ^ i >> 1 for i in range(parts)]
    corner = [gray[2 * ((i - 1) // 2)] if i else 0 for i in range(parts)]
    ones = [(~i & i + 1).bit_length() - 1 for i in range(parts)]  # at the end of the number
    way = [ones[i - 1 + i % 2] % n if i else 0 for i in range(parts)]
    table = []
    for state in range(parts * n):
        entry, direction = divmod(state, n)
        for part in range(parts):
            place = gray.index(turned(part ^ entry, direction + 1))
            inner = entry ^ turned(corner[place], -direction - 1)
            table.append(place * parts * n + inner * n + (direction + way[place] + 1) % n)
    return table


def curve_index(codes: list[Column], bits: int = BITS) -> Column:
    """The place on the Hilbert curve of a grid cell given by one ``bits``-bit code (int) per dimension."""
    n = len(codes)
    parts, states = 2**n, 2**n * n
    table = F.array(*map(F.lit, _turns(n)))
    path = F.array(
        *[
            sum((F.shiftright(code, bit).bitwiseAND(1) * 2**k for k, code in enumerate(codes)), F.lit(0))
            for bit in reversed(range(bits))
        ]
    )
    # The running number holds the place so far and, in its last digit, the state.
    step = F.aggregate(
        path,
        F.lit(0).cast("long"),
        lambda at, part: F.floor(at / states) * (parts * states)
        + F.element_at(table, (at % states * parts + part + 1).cast("int")),
    )
    return F.floor(step / states)


def _range_number(value: Column, limits: list) -> Column:
    """How many of the sorted limits lie below the value, by binary search; none for null."""

    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(value <= F.lit(limits[middle]), search(low, middle)).otherwise(search(middle + 1, high))

    return F.when(value.isNull(), 0).otherwise(search(0, len(limits)))


def curve_shards(df: DataFrame, dimensions: Mapping[str, Column], shards: int, order: list[str | Column]) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1), ``slot`` (gapless from 0 in each shard) and ``curve`` to every row.

    ``dimensions`` maps names to numbers or texts; null lies in the lowest range. Shards hold
    equally many rows, give or take one. Rows of one cell are ordered by ``order``, which should end in
    a unique column; exact repeats may then trade places. Existing columns of the added names are replaced.

    Range limits come from all rows, at most 127 a dimension, so a row's cell is known in the scan.
    Cells are counted first, and whole rows are shuffled once, along the curve. ``df`` is read
    several times, only the last time with all its columns.
    """
    df = df.drop("shard", "slot", "curve")
    kinds = df.select(*[c.alias(k) for k, c in dimensions.items()]).schema
    texts = [f.name for f in kinds if f.dataType.typeName() == "string"]
    numbers = [k for k in dimensions if k not in texts]
    shares = [n / 2**BITS for n in range(1, 2**BITS)]
    found = df.select(F.count("*").alias("_rows"), *[F.percentile_approx(dimensions[k], shares, 10_000).alias(k) for k in numbers]).first()
    limits = {k: sorted(set(found[k] or [])) for k in numbers} | {k: text_limits(df.select(dimensions[k])) for k in texts}
    rows = max(found["_rows"], 1)

    # A run is a stretch of the curve; one with more rows than others is dealt over several parts. There
    # are at most RUNS runs and twice as many parts, so these counts are small at any size of the input.
    codes = [_range_number(c, limits[k]).cast("int") for k, c in dimensions.items()]
    keys = {f"order{n}": F.col(c) if isinstance(c, str) else c for n, c in enumerate(order)}
    placed = df.select(F.struct("*").alias("row"), curve_index(codes).alias("curve"), *[c.alias(k) for k, c in keys.items()])
    placed = placed.withColumn("run", F.expr(f"curve * {RUNS} div {2 ** (BITS * len(codes))}"))
    sizes = placed.groupBy("run").agg(F.expr(f"1 + count(*) * {RUNS} div {rows}").alias("parts")).checkpoint()
    placed = placed.join(F.broadcast(sizes), "run").withColumn("part", F.pmod(F.xxhash64(*keys), "parts")).drop("parts")
    before = Window.orderBy("run", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("run", "part").count()
    starts = starts.select("run", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")).checkpoint()

    along = placed.repartitionByRange("run", "part")
    within = F.row_number().over(Window.partitionBy("run", "part").orderBy("curve", *keys))
    along = along.withColumn("within", within).join(F.broadcast(starts), ["run", "part"])
    along = along.withColumn("place", F.col("start") + F.col("within") - 1)
    along = along.withColumn("shard", F.expr(f"cast(place * {shards} div {rows} as int)"))
    slot = F.expr(f"place - (shard * {rows}L + {shards - 1}) div {shards}")
    return along.select("row.*", "shard", slot.alias("slot"), "curve")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``curve_shards`` as Parquet, one folder per shard, rows in slot order within each file."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def described(stored: DataFrame) -> DataFrame:
    """The documents of a shard folder, each with its size, checksum and place."""
    return stored.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve",
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents into eight shards of equally many rows by language, source and arrival (doc_id).

    The shards go to a new folder of the shared warehouse; the result describes them as read back.
    Null languages, sources and doc_ids lie in the lowest range; repeated rows are kept each. Columns named
    shard, slot or curve are replaced, and an empty table gives no rows.
    """
    documents = corpus_table(spark, folder, "documents")
    dimensions = {name: F.col(column) for name, column in (("lang", "lang"), ("source", "source"), ("arrival", "doc_id"))}
    crc = F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8"))
    sharded = curve_shards(documents, dimensions, 8, [crc, "doc_id"])
    path = new_warehouse(spark, "shards")
    write_shards(sharded, path)
    return described(spark.read.schema(sharded.schema).parquet(path))  # without rows there is no file to infer it from
