"""Removal of passages that repeat earlier text, by winnowing over line hashes.

A window is the shortest run of lines that holds a given number of words.  Short runs of lines
inside it, of half as many words, are hashed, and the smallest hash is the window's
fingerprint.  Neighbouring windows mostly share it, so few places are selected, but two
copies of a passage of the window's size always select the same one.  Only windows around
fingerprints that occur at several places go on: those with the same lines are matched with
the first such window.  Windows run forwards and backwards from every line, and overlapping
matches join, so a match extends both ways as far as the texts agree.  Everything here is
DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def _lines(docs: DataFrame) -> DataFrame:
    """Non-blank lines with their hash, their number in the text and the words before and up to their end."""
    lines = (docs.select("doc", "version", F.posexplode(F.split("text", "\n")).alias("line", "content"))
             .select("doc", "version", "line", F.trim(F.regexp_replace("content", r"[\t-\r]", " ")).alias("content"))
             .where("content != ''")
             .select("doc", "version", "line", F.xxhash64("content").alias("hash"),
                     F.size(F.split("content", " +")).cast("bigint").alias("words")))
    lines = lines.repartition("doc", "version").dropDuplicates(["doc", "version", "line"])
    upto = F.sum("words").over(Window.partitionBy("doc", "version").orderBy("line"))
    return lines.withColumn("upto", upto).withColumn("before", F.col("upto") - F.col("words"))


def repeated_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 50) -> DataFrame:
    """(doc, version, runs): the runs of lines that repeat at least ``min_words`` words of earlier text.

    Earlier is a smaller key, or the same text further up.  ``version`` is the text's hash
    and tells apart texts with the same key.  ``runs`` holds first and last line numbers.
    """
    rows = docs.select(F.col(key).alias("doc"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    lines = _lines(rows.where("text is not null"))
    document = Window.partitionBy("doc", "version")
    ahead, behind = document.orderBy("before"), document.orderBy("upto")
    run_words = (min_words + 1) // 2
    run, window = ahead.rangeBetween(0, run_words - 1), ahead.rangeBetween(0, min_words - 1)
    # Runs that start this early end inside the window, whatever follows it.
    inside = ahead.rangeBetween(0, min_words - run_words)
    lines = lines.withColumn("run", F.xxhash64(F.collect_list("hash").over(run))).withColumn(
        "chosen", F.when(F.sum("words").over(window) >= min_words, F.min(F.struct("run", "before")).over(inside)))
    places = lines.where("chosen is not null").select("doc", "version", "chosen").distinct()
    shared = places.groupBy(F.col("chosen.run").alias("fingerprint")).count().where("count > 1")

    def windows(forwards: bool, frame: WindowSpec) -> Column:
        # A window that ends at a line begins with one that starts at its first line.
        return F.struct(F.lit(forwards).alias("forwards"), F.first("chosen").over(frame)["run"].alias("fingerprint"),
                        F.xxhash64(F.collect_list("hash").over(frame)).alias("content"), F.sum("words").over(frame).alias("size"),
                        F.min("line").over(frame).alias("first"), F.max("line").over(frame).alias("last"))

    found = (lines.select("doc", "version", windows(True, window).alias("w0"), windows(False, behind.rangeBetween(1 - min_words, 0)).alias("w1"))
             .select("doc", "version", F.inline(F.array("w0", "w1"))).where(F.col("size") >= min_words).drop("size")
             .join(shared, "fingerprint", "left_semi"))
    same = ["forwards", "fingerprint", "content"]
    place = F.struct("doc", "version", "first")
    originals = found.groupBy(*same).agg(F.min(place).alias("original"), F.count("*").alias("copies")).where("copies > 1")
    repeats = found.join(originals, same).where(place > F.col("original")).select("doc", "version", "first", "last")

    ordered = document.orderBy("first", "last")
    reached = F.max("last").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    opens = (F.col("first") > F.coalesce(reached, F.lit(-2)) + 1).cast("int")
    runs = (repeats.withColumn("opens", opens).withColumn("run", F.sum("opens").over(ordered))
            .groupBy("doc", "version", "run").agg(F.min("first").alias("first"), F.max("last").alias("last")))
    return runs.groupBy("doc", "version").agg(F.collect_list(F.struct("first", "last")).alias("runs"))


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 50) -> DataFrame:
    """All rows, with the runs of :func:`repeated_runs` cut from ``text`` and ``removed_lines`` added.

    The first copy of a passage stays, in the document with the smallest key (null is
    smallest).  A text that only repeats others becomes empty; a null text stays null.
    Rows that agree in key and text are one document and are treated alike.
    """
    runs = repeated_runs(docs, key, text, min_words)
    docs = docs.drop("removed_lines")
    same = docs[key].eqNullSafe(runs["doc"]) & (F.xxhash64(docs[text]) == runs["version"])
    found = runs["runs"]
    kept = F.filter(F.split(docs[text], "\n"), lambda _, i: ~F.exists(found, lambda r: i.between(r["first"], r["last"])))
    cut = F.when(found.isNull(), docs[text]).otherwise(F.array_join(kept, "\n"))
    removed = F.aggregate(F.coalesce(found, F.array()), F.lit(0), lambda n, r: n + r["last"] - r["first"] + 1)
    return docs.join(runs, same, "left").select(
        *(cut.alias(c) if c == text else docs[c] for c in docs.columns), removed.alias("removed_lines"))
