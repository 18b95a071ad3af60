"""Removal of lines that repeat what stands elsewhere in the corpus.

Every three consecutive lines form a window, and windows overlap. A window
that occurs more than once in the corpus stays where it occurs first, by
document id and then by position; each later occurrence covers its lines, and
covered lines are removed. A line is removed only if the same line stands
earlier, so no line vanishes from the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.shared import text_hash, whole_rows


def _windows(text: str, lines: int) -> Column:
    """Hash, first and last line number of each run of ``lines`` lines; blank lines don't count."""
    filled = f"""filter(transform(split(`{text}`, '\\n'), (line, i) ->
                 named_struct('at', i, 'words', trim(both ' \\t\\r' from line))), x -> x.words <> '')"""
    # Two independent hashes: 96 bits keep windows of a very large corpus apart.
    wide = ", ".join(f"f[i + {k}].words" for k in range(lines))
    return F.expr(f"""transform(array({filled}), f -> transform(
        if(size(f) >= {lines}, sequence(0, size(f) - {lines}), array()), i -> named_struct(
            'h', xxhash64({wide}), 'g', hash({wide}), 'start', f[i].at, 'end', f[i + {lines - 1}].at)))[0]""")


def drop_repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text", lines: int = 3) -> DataFrame:
    """``docs`` without the lines of repeated windows, and ``lines_removed``.

    Lines are compared without blanks, tabs and carriage returns at their ends. A text of fewer than
    ``lines`` filled lines stays as it is, and so do NULL and empty texts. A
    text of which every line repeats becomes empty. Rows that agree in id and
    text count as one document, whose copies are treated alike; a NULL id
    comes before all others. A column named ``lines_removed`` is replaced.
    """
    key = [F.col(id).alias("_id"), text_hash(text).alias("_hash")]
    windows = docs.select(*key, F.inline(_windows(text, lines)))
    place = F.struct("_id", "_hash", "start")
    repeated = (windows.groupBy("h", "g").agg(F.min(place).alias("_first"), F.max(place).alias("_last"))
                .where("_first <> _last").drop("_last"))
    later = windows.join(repeated, ["h", "g"]).where(place != F.col("_first")).select("_id", "_hash", "start", "end")

    # Windows of a document end in the order in which they start: what lies
    # between the end of one and the start of the next is kept.
    before = F.coalesce(F.lag("end").over(Window.partitionBy("_id", "_hash").orderBy("start", "end")), F.lit(-1))
    gap = F.struct((before + 2).alias("from"), (F.col("start") - before - 1).alias("n"))
    kept = (later.withColumn("gap", F.when(F.col("start") > before + 1, gap))
            .groupBy("_id", "_hash").agg(F.sort_array(F.collect_set("gap")).alias("_gaps"), F.max("end").alias("_end")))
    value = F.col(f"row.`{text}`")
    joined = whole_rows(docs, text).alias("d").join(
        kept.alias("k"), F.col(f"d.row.`{id}`").eqNullSafe(F.col("k._id")) & (F.col("d._hash") == F.col("k._hash")), "left")
    left = F.concat(F.flatten(F.transform("_gaps", lambda g: F.slice(F.col("_lines"), g["from"], g["n"]))),
                    F.slice(F.col("_lines"), F.col("_end") + 2, F.size("_lines")))
    names = [c for c in docs.columns if c.lower() != "lines_removed"]
    return (joined.select("row", "_gaps", "_end", F.when(F.col("_end").isNotNull(), F.split(value, "\n")).alias("_lines"))
            .withColumn("_left", F.when(F.col("_end").isNotNull(), left))
            .select(*[F.coalesce(F.array_join("_left", "\n"), value).alias(c) if c == text else F.col(f"row.`{c}`") for c in names],
                    F.when(F.col("_end").isNull(), 0).otherwise(F.size("_lines") - F.size("_left")).alias("lines_removed")))
