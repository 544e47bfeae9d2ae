"""Document fingerprints that tell how many paragraphs two versions differ in.

A fingerprint is an invertible Bloom lookup table: every paragraph's digest is combined
by exclusive or into one cell of each of three tables.  Subtracting the cells of two
versions leaves the digests that only one of them has.  A cell with a single digest gives it
away; taking it out of its other cells uncovers more, until all are recovered.  If some
can't be, larger tables are built.

Everything here is DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import checkpointed

# Words of a paragraph that make up one digest; longer paragraphs have several.
PIECE = r"(?:[^\s]++[^\S\n]*+){1,32}"

# Tables of a fingerprint, and the cells of each in its printed form.
TABLES = 3
PRINTED = 8

# The low bits of a digest are a check on the others.
CHECK = 0xFFFF

# Times each table is searched for single digests before larger tables are tried.
PASSES = 3


def with_check(number: Column) -> Column:
    """``number`` with its low bits replaced by a check on the rest."""
    rest = number.bitwiseAND(F.lit(~CHECK))
    return rest.bitwiseOR(F.xxhash64(rest).bitwiseAND(F.lit(CHECK)))


def digests(text: Column) -> Column:
    """The distinct digests of a text's paragraphs; none for null."""
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PIECE), F.lit(0))
    return F.array_distinct(F.transform(F.transform(pieces, lambda p: F.xxhash64(F.rtrim(p))), with_check))


def cell(digest: Column, table: Column | int, width: Column | int) -> Column:
    """The cell of ``digest`` in a table of ``width`` cells, numbered across all tables."""
    table = F.lit(table) if isinstance(table, int) else table
    return F.pmod(F.xxhash64(digest, table), width) * TABLES + table


def fingerprint(found: Column) -> Column:
    """The tables for a text's ``digests``, at their smallest, as hexadecimal digits."""
    placed = F.flatten(
        F.transform(found, lambda d: F.array(*(F.struct(cell(d, t, PRINTED).alias("at"), d.alias("digest")) for t in range(TABLES))))
    )
    cells = F.transform(
        F.sequence(F.lit(0), F.lit(TABLES * PRINTED - 1)),
        lambda at: F.aggregate(
            F.filter(placed, lambda p: p["at"] == at), F.lit(0).cast("bigint"), lambda sum_, p: sum_.bitwiseXOR(p["digest"])
        ),
    )
    return F.lower(F.array_join(F.transform(cells, lambda value: F.lpad(F.hex(value), 16, "0")), ""))


def recovered(pairs: DataFrame, keys: list[str], growth: int) -> DataFrame:
    """Per key: ``differing``, the digests that only ``a`` or ``b`` has, and the cells ``left`` unresolved.

    At a ``growth`` of 1, texts of few paragraphs are compared by the cells of their
    fingerprints; tables grow with the digests of longer ones.  Keys without a difference are
    missing.
    """
    width = F.greatest(F.size("a") + F.size("b"), F.lit(PRINTED)).cast("bigint") * growth
    # Dealt out by key once; no later step moves rows again.
    each = pairs.repartition(*keys).select(*keys, width.alias("width"), F.explode(F.concat("a", "b")).alias("value"))
    placed = each.select(*keys, "width", "value", F.explode(F.array(*map(F.lit, range(TABLES)))).alias("table"))
    cells = (
        placed.groupBy(*keys, "width", cell(F.col("value"), F.col("table"), F.col("width")).alias("cell"))
        .agg(F.bit_xor("value").alias("value"))
        .where("value <> 0")
        .withColumn("found", F.lit(False))
    )
    entry = lambda at, value, found: F.struct(at.alias("cell"), value.alias("value"), found.alias("found"))
    for table in [*range(TABLES)] * PASSES:
        # A digest has one cell in each table, so a pass over one table finds none twice.
        value = F.col("value")
        single = ~F.col("found") & (F.col("cell") == cell(value, table, F.col("width"))) & (with_check(value) == value)
        taken_out = [entry(cell(value, other, F.col("width")), value, F.lit(False)) for other in range(TABLES) if other != table]
        # What is found is kept under its own number.
        moved = F.when(single, F.array(*taken_out, entry(value, value, F.lit(True)))).otherwise(
            F.array(entry(F.col("cell"), value, F.col("found")))
        )
        cells = (
            cells.select(*keys, "width", F.inline(moved))
            .groupBy(*keys, "width", "cell", "found")
            .agg(F.bit_xor("value").alias("value"))
            .where("value <> 0")
        )
    return cells.groupBy(*keys).agg(
        F.collect_list(F.when(F.col("found"), F.col("value"))).alias("differing"), F.count_if(~F.col("found")).alias("left")
    )


def differences(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """``pairs`` with ``differing``: the digests of the paragraphs that only one of two texts has.

    ``pairs`` has, for each key, the ``digests`` of two texts as ``a`` and ``b``.  Keys must be
    unique and not null.
    """
    pairs = checkpointed(pairs.select(*keys, "a", "b"))
    done, open_, growth = None, pairs, 1
    while True:
        found = checkpointed(recovered(open_, keys, growth))
        resolved = found.where("left = 0")
        done = resolved if done is None else done.union(resolved)
        failed = found.where("left > 0").select(*keys)
        if failed.isEmpty():
            break
        open_, growth = pairs.join(failed, keys, "left_semi"), growth * 4
    none = F.array().cast("array<bigint>")
    return pairs.join(done, keys, "left").select(*keys, "a", "b", F.coalesce("differing", none).alias("differing"))


def likeness(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``likeness``: the share of paragraphs that two texts have in common.

    The result goes from 0 to 1; two texts without words are alike.  See :func:`differences`
    for ``pairs``.
    """
    total = F.size("a") + F.size("b")
    share = F.when(total == 0, 1.0).otherwise(1 - F.size("differing") / total)
    return differences(pairs, keys).select(*keys, share.alias("likeness"))
