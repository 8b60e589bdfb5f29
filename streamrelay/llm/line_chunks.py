"""Removing passages of several lines that repeat across documents.

Any two lines in a row form a pair, and pairs overlap, so a passage of two or more lines is
covered by its own pairs alone: it is found whole, wherever it stands and whatever is around it.
Pairs that occur more than once are kept at their first place, and the lines of all other places go.

Repeated pairs grow with the corpus, so they are never broadcast: all joins are merge joins,
whatever the size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamrelay.session import written


def text_lines(text: Column) -> Column:
    """A text as an array of its lines, each with the blank lines after it; joined by line breaks it is the text again."""
    return F.split(text, r"\n(?=[^\S\n]*\S)")


def pairs(text: Column) -> Column:
    """The SHA-256 of each line and the next one, with the blank lines between them; null where the first is blank."""
    lines = text_lines(text)

    def pair(line: Column, after: Column) -> Column:
        both = F.concat(line, F.lit("\n"), F.substring_index(after, "\n", 1))
        return F.when(F.rlike(line, F.lit(r"\S")), F.unhex(F.sha2(both, 256)))

    # The last line has no next one, so its pair is null as well.
    return F.zip_with(lines, F.slice(lines, 2, F.greatest(F.size(lines), F.lit(1))), pair)


def drop_repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with each repeated passage of two or more lines removed from all but its first place.

    The first place is the one with the smallest id, then position.  Blank lines don't count as lines; those
    after a removed line go with it.  A line that repeats without a neighbour always stays, however long it is.
    All columns stay as they are but for the text; a text that loses all its lines becomes empty, a null text
    stays null.  Rows that repeat both id and text count as one document and are treated alike.
    """
    place = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col("at"))
    places = docs.select(id_col, text_col, F.posexplode(pairs(F.col(text_col))).alias("at", "pair")).where("pair is not null")
    places = written(places.select("pair", place.alias("place")), "pairs")  # read twice, hashed once
    firsts = places.groupBy("pair").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    firsts = written(firsts.where("first <> last").select("pair", "first"), "firsts")
    copies = written(places.join(firsts.hint("merge"), "pair").where("place <> first").select("place.*"), "copies")
    removed = copies.groupBy("id", "text_hash").agg(F.collect_set("at").alias("removed"))
    removed = written(removed, "removed").alias("r").hint("merge")

    text = F.col(f"d.{text_col}")
    same = F.col(f"d.{id_col}").eqNullSafe(F.col("r.id")) & (F.xxhash64(text) == F.col("r.text_hash"))

    def left(lines: Column) -> Column:
        gone = F.concat("r.removed", F.transform("r.removed", lambda at: at + 1))
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
        return F.array_join(F.transform(kept, lambda at: F.get(lines, at)), "\n")

    # As a lambda's argument the lines are split once, not once for each line.
    cut = F.get(F.transform(F.array(text_lines(text)), left), F.lit(0))
    text = F.when(F.col("r.removed").isNull(), text).otherwise(cut)
    columns = [text.alias(c) if c == text_col else F.col(f"d.`{c}`") for c in docs.columns]
    return docs.alias("d").join(removed, same, "left").select(columns)
