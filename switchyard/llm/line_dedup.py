"""Removal of boilerplate lines, told by how many sites they appear on.

Menus, notices and licence lines recur on many sites; real sentences seldom do.
A HyperLogLog sketch per distinct line gathers its sites; sketches merge, so a
line on a billion pages costs each task one small row. Only lines whose
estimate is near the threshold are counted exactly. Lines that reach it are
removed wherever they stand.

Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchyard.staging import Staging

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Lines on at least so many sites are boilerplate.
SITES = 10
#: Binary logarithm of the sketches' size; their error is about 1.04 / sqrt(size).
SKETCH_BITS = 8
#: Estimates within this part of the threshold are checked: four standard errors.
NEAR = 4 * 1.04 / 2 ** (SKETCH_BITS / 2)


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _line_rows(docs: DataFrame, keep: list[str]) -> DataFrame:
    """(keep..., place, line): hashes of the lines that are not blank, without the white space around them."""
    hashed = F.transform(_lines(F.col("_text")), lambda line: F.when(
        F.btrim(line, F.lit(WHITE_SPACE)) != "", F.xxhash64(F.btrim(line, F.lit(WHITE_SPACE)))))
    return docs.select(*keep, F.posexplode(hashed).alias("place", "line")).where("line is not null")


def boilerplate_lines(rows: DataFrame, staging: Staging, sites: int = SITES) -> DataFrame:
    """Hashes (column ``line``) of the lines that occur on ``sites`` sites or more."""
    spread = staging.write(
        rows.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("_site", SKETCH_BITS)).alias("estimate"))
        .where(F.col("estimate") >= sites * (1 - NEAR)))
    near = spread.where(F.col("estimate") < sites * (1 + NEAR)).select("line")
    counted = (rows.join(near, "line", "left_semi").select("line", "_site").distinct()
               .groupBy("line").agg(F.count("_site").alias("exact")).where(F.col("exact") >= sites))
    sure = spread.where(F.col("estimate") >= sites * (1 + NEAR)).select("line")
    return staging.write(sure.union(counted.select("line")))


def drop_boilerplate_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           site_column: str = "source", sites: int = SITES) -> DataFrame:
    """``docs`` without its boilerplate lines, and ``n_lines_removed``.

    Lines are compared without the white space around them; blank lines stay.
    Rows without a site add nothing to a line's spread, but lose boilerplate
    like others. A null text stays null. Rows are never dropped, null ids and
    repeated rows included; other columns are passed through, but for one already named
    ``n_lines_removed``, which is replaced.
    """
    staging = Staging(docs.sparkSession, "lines")
    named = docs.select(F.col(id_column).alias("_id"), F.xxhash64(text_column).alias("_hash"),
                        F.col(site_column).cast("string").alias("_site"), F.col(text_column).alias("_text"))
    boilerplate = boilerplate_lines(_line_rows(named, ["_site"]).where("_site is not null"), staging, sites)
    marked = staging.write(_line_rows(named, ["_id", "_hash"]).join(boilerplate, "line", "left_semi")
                           .groupBy("_id", "_hash").agg(F.collect_set("place").alias("_places")))
    same = docs[id_column].eqNullSafe(marked["_id"]) & (F.xxhash64(docs[text_column]) == marked["_hash"])
    places = marked["_places"]
    stays = F.filter(_lines(docs[text_column]), lambda line, place: ~F.array_contains(places, place))
    text = F.when(places.isNull(), docs[text_column]).otherwise(F.array_join(stays, "\n")).alias(text_column)
    removed = F.greatest(F.coalesce(F.size(places), F.lit(0)), F.lit(0)).cast("long").alias("n_lines_removed")
    kept = [text if name == text_column else docs[name] for name in docs.columns if name != "n_lines_removed"]
    return docs.join(marked, same, "left").select(*kept, removed)
