"""Fingerprints that tell how much two versions of a text share.

A fingerprint is an invertible Bloom lookup table of the text's paragraph
digests. Subtracting the tables of two versions cancels what they share. Cells
that then hold one digest give it away; removing it from its other cells
uncovers further ones until all differing digests are recovered. Where cells
remain, a larger table is tried.

Tables that are compared exist as one row per cell in use, so peeling is a chain
of aggregations that keep one partitioning, and a text may have any number of
paragraphs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rsvpcast.llm.common import saved

# A paragraph ends with its line and after every sentence. The second rule divides
# texts that have few lines; like the first it depends only on the text at the cut,
# so an edit leaves the other paragraphs as they are.
PARAGRAPH_END = r"\n|(?<=[.!?])\s"
BLANKS = " \t\r\n\f\x0b"
# Each digest has one cell in each of three parts of a table.
PARTS = 3
# Cells per part of the table that is shown as a text's fingerprint.
FINGERPRINT_CELLS = 3
# How often each part is peeled before a larger table is tried, and how much larger.
TURNS = 2
GROWTH = 4

PAIR = ["_row", "pair"]
CELL = [*PAIR, "width", "part", "at"]


def paragraph_digests(text: Column) -> Column:
    """Distinct 64-bit digests of the paragraphs of a text, sorted; empty for null."""
    parts = F.transform(F.split(F.coalesce(text, F.lit("")), PARAGRAPH_END, -1), lambda p: F.btrim(p, F.lit(BLANKS)))
    return F.sort_array(F.array_distinct(F.transform(F.array_remove(parts, ""), lambda p: F.xxhash64(p))))


def cell_of(digest: Column, part: int, width: Column, attempt: int = 0) -> Column:
    """The cell of a digest in a part of ``width`` cells; other cells in each attempt."""
    return F.pmod(F.xxhash64(digest, F.lit(attempt * PARTS + part)), width)


def fingerprint(digests: Column) -> Column:
    """A small table of the digests as hexadecimal text; equal texts have equal ones."""
    def cell(part: int, at: int) -> Column:
        inside = F.filter(digests, lambda d: cell_of(d, part, F.lit(FINGERPRINT_CELLS)) == at)
        total = F.aggregate(inside, F.lit(0).cast("long"), lambda all_, d: all_.bitwiseXOR(d))
        return F.concat(F.hex(F.size(inside)), F.lit("."), F.hex(total))

    return F.lower(F.concat_ws("-", *(cell(part, at) for part in range(PARTS) for at in range(FINGERPRINT_CELLS))))


def merged(cells: DataFrame) -> DataFrame:
    """One row for each cell that holds anything: number, sum and proof of its digests."""
    total = cells.groupBy(*CELL).agg(F.sum("n").alias("n"), F.bit_xor("sum").alias("sum"), F.bit_xor("proof").alias("proof"))
    return total.filter("n != 0 or sum != 0 or proof != 0")


def subtracted(pairs: DataFrame, attempt: int) -> DataFrame:
    """The cells of each pair's left table minus its right one."""
    width = (F.size("left") + F.size("right") + 4).cast("long") * (2 * GROWTH**attempt)
    sides = F.array(*(F.struct(F.lit(n).alias("n"), F.col(side).alias("digests")) for n, side in ((1, "left"), (-1, "right"))))
    digests = pairs.select(*PAIR, width.alias("width"), F.explode(sides).alias("side")).select(
        *PAIR, "width", "side.n", F.explode("side.digests").alias("sum"))
    places = F.array(*(F.struct(F.lit(part).alias("part"), cell_of(F.col("sum"), part, F.col("width"), attempt).alias("at")) for part in range(PARTS)))
    placed = digests.select("*", F.xxhash64("sum").alias("proof"), F.explode(places).alias("place"))
    return merged(placed.select(*PAIR, "width", "place.*", "n", "sum", "proof"))


def peeled(cells: DataFrame, part: int, attempt: int) -> DataFrame:
    """``cells`` without the digests that are alone in a cell of ``part``.

    A digest has one cell in a part, so none is found twice. Found digests are
    counted in a cell of their own, in part -1.
    """
    alone = (F.col("part") == part) & (F.abs("n") == 1) & (F.col("proof") == F.xxhash64("sum"))

    def cell(part: Column, at: Column, n: Column, sum_: Column, proof: Column) -> Column:
        return F.struct(part.alias("part"), at.alias("at"), n.alias("n"), sum_.alias("sum"), proof.alias("proof"))

    same = cell(*(F.col(c) for c in ("part", "at", "n", "sum", "proof")))
    none = F.lit(0).cast("long")
    found = cell(F.lit(-1), none, F.lit(1).cast("long"), none, none)
    others = [cell(F.lit(other), cell_of(F.col("sum"), other, F.col("width"), attempt), -F.col("n"), F.col("sum"), F.col("proof"))
              for other in range(PARTS) if other != part]
    rows = F.when(alone, F.array(found, *others)).otherwise(F.array(same))
    return merged(cells.select(*PAIR, "width", F.explode(rows).alias("cell")).select(*PAIR, "width", "cell.*"))


def differing(pairs: DataFrame) -> DataFrame:
    """(_row, pair, differing): how many digests only one side of each unequal pair has."""
    done, attempt = None, 0
    while True:
        cells = subtracted(pairs, attempt)
        for _ in range(TURNS):
            for part in range(PARTS):
                cells = peeled(cells, part, attempt)
        counts = saved(cells.groupBy(*PAIR).agg(
            F.sum(F.when(F.col("part") < 0, F.col("n"))).alias("differing"), F.max(F.col("part") >= 0).alias("stuck")), "peeled")
        found = counts.filter("not stuck").drop("stuck")
        done = found if done is None else done.unionByName(found)
        stuck = counts.filter("stuck").select(*PAIR)
        if stuck.isEmpty():
            return done
        pairs, attempt = saved(pairs.join(stuck, PAIR, "left_semi").repartition("_row"), "stuck-pairs"), attempt + 1


def with_likeness(rows: DataFrame, compared: dict[str, tuple[str, str]]) -> DataFrame:
    """``rows`` with the likeness of two texts for each entry of ``compared``.

    An entry maps the new column to two columns of :func:`paragraph_digests`. The
    likeness is the share (0 to 1) of the paragraphs of both texts that both have.
    Repeats of a paragraph count once. Two texts without paragraphs are alike.
    Repeated rows each keep their own result.
    """
    rows = saved(rows.withColumn("_row", F.monotonically_increasing_id()), "digests")
    sides = [F.struct(F.lit(i).alias("pair"), F.col(a).alias("left"), F.col(b).alias("right")) for i, (a, b) in enumerate(compared.values())]
    digests = {c for pair in compared.values() for c in pair}
    pairs = rows.select("_row", *digests).repartition("_row").select("_row", F.explode(F.array(*sides)).alias("sides")).select("_row", "sides.*")
    counts = differing(pairs.filter("left != right")).groupBy("_row").agg(
        *(F.sum(F.when(F.col("pair") == i, F.col("differing"))).alias(f"_differing{i}") for i in range(len(compared))))
    joined = rows.join(counts, "_row", "left")
    for i, (name, (a, b)) in enumerate(compared.items()):
        total = F.size(a) + F.size(b)
        joined = joined.withColumn(name, F.when(total == 0, 1.0).otherwise(1 - F.coalesce(f"_differing{i}", F.lit(0)) / total))
    return joined.select(*(c for c in rows.columns if c != "_row"), *compared)
