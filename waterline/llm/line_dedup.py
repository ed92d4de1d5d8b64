"""Removal of repeated lines across a corpus, in Spark expressions only.

Two lines count as the same if at most one character in every CHARS_PER_EDIT of
the shorter one differs.  A short line cut into one segment more than the edits
allowed keeps one segment whole, so short lines are looked up by (length,
segment, substring).  That takes too many substrings for long lines.  Two of
them share a run of some length, and both pick the same piece of it: the one of
smallest hash.  Lines that meet are verified by edit distance within the band
that the threshold allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from waterline.llm.linking import linked_classes
from waterline.llm.stored import free_name, possibly_in, stored

MIN_CHARS = 20
CHARS_PER_EDIT = 20
#: Edits from which lines are looked up by pieces of shared runs.
LONG_EDITS = 3
#: Edits from which the shared runs are longer, and so are the pieces.
LONGER_EDITS = 9
#: Characters of a long line that are searched for pieces at once.
STRETCH = 256
#: Letters that are counted to tell lines apart before their texts are compared.
COUNTED = "abcdefghilmnoprstuwz"


def edits_allowed(size: Column) -> Column:
    """Edits within which a line equals another of at least its size."""
    return F.floor(size / CHARS_PER_EDIT).cast("int")


def segment_keys(line: Column, size: Column, max_edits: int) -> Column:
    """Keys of which two lines within ``max_edits`` edits share at least one.

    A line has the segments of its own length, and for each length down to
    ``max_edits`` less the substrings that a segment of such a line can match.
    """
    parts, keys = max_edits + 1, []
    for shorter in range(max_edits + 1):
        length = size - shorter
        short, long = F.floor(length / parts), F.pmod(length, F.lit(parts))
        for i in range(parts):
            longer_before = F.greatest(F.lit(0), long - (parts - i))
            start, width = short * i + longer_before, short + F.when(long >= parts - i, 1).otherwise(0)
            for shift in range(max(-i, shorter - (max_edits - i)), min(i, shorter + (max_edits - i)) + 1):
                at = (start + shift + 1).cast("int")
                keys.append(F.when((at >= 1) & (at + width - 1 <= size),
                                   F.xxhash64(length, F.lit(i), F.substring(line, at, width.cast("int")))))
    return F.array_distinct(F.array_compact(F.array(*keys)))


def piece_keys(rows: DataFrame, least_edits: int) -> DataFrame:
    """(key, node): pieces of which two lines share at least one if ``least_edits`` or more edits are allowed and suffice.

    Edits leave one run of ``run`` characters or more whole.  Of the pieces that start in each such run the one of
    smallest hash is taken, wherever the run stands.
    """
    run = -(-(CHARS_PER_EDIT - 1) * least_edits // (least_edits + 1))
    starts = 4
    piece = run - starts + 1
    stretches = (rows.select("node", "line", F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.col("size") - run + 1)
                                                                  .cast("int"), F.lit(STRETCH))).alias("at"))
                 .select("node", F.substring("line", F.col("at"), F.lit(STRETCH + run - 1)).alias("stretch")))
    hashes = F.transform(F.sequence(F.lit(1), F.char_length("stretch") - piece + 1),
                         lambda i: F.xxhash64(F.substring("stretch", i, F.lit(piece))))

    def smallest(known: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(known) - starts),
                           lambda i: F.least(*[F.get(known, i + j) for j in range(starts)]))

    # As a lambda's variable the hashes are computed once, not again for each run.
    keys = F.transform(F.array(hashes), smallest)[0]
    return stretches.select(F.explode(F.array_distinct(keys)).alias("key"), "node")


def line_keys(rows: DataFrame) -> DataFrame:
    """(key, node) of lines (node, line, size): lines that are equal but for the edits allowed share a key."""
    size = F.col("size")

    def between(low: int, high: int) -> DataFrame:
        """Lines whose shorter partner, or they themselves, may have ``low`` up to ``high`` edits."""
        return rows.where((size >= low * CHARS_PER_EDIT) & (size < high * CHARS_PER_EDIT + high - 1))

    keys = piece_keys(rows.where(size >= LONGER_EDITS * CHARS_PER_EDIT), LONGER_EDITS).union(
        piece_keys(between(LONG_EDITS, LONGER_EDITS), LONG_EDITS))
    for edits in range(1, LONG_EDITS):
        keys = keys.union(between(edits, edits + 1).select(
            F.explode(segment_keys(F.col("line"), size, edits)).alias("key"), "node"))
    return keys


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text_hash, places): the lines of each document that an earlier line makes redundant.

    Lines are ordered by id and place; of each class of equal or nearly equal lines the first stays.
    """
    text = F.col(text_col)
    rows = (docs.where(F.col(id_col).isNotNull() & text.isNotNull())
            .select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"),
                    F.posexplode(F.split(text, "\n")).alias("place", "raw"))
            .select("id", "text_hash", "place", F.trim("raw").alias("line"))
            .withColumn("size", F.char_length("line").cast("long")).where(F.col("size") >= min_chars)
            .withColumn("node", F.xxhash64("line")))
    lines = stored(rows.select("id", "text_hash", "place", "node"), "lines")
    distinct = stored(rows.groupBy("node").agg(F.min("line").alias("line"), F.min("size").alias("size")), "distinct-lines")
    by_key = stored(line_keys(distinct), "line-segments")
    shared = stored(by_key.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high"))
                    .where("low != high").select("key"), "shared-keys")
    members = stored(possibly_in(by_key, "key", shared).join(shared, "key", "left_semi").distinct(), "shared-segments")
    wanted = members.select("node").distinct()
    texts = stored(possibly_in(distinct.select("node", "line"), "node", wanted).join(wanted, "node", "left_semi"),
                   "line-texts")

    def verify(pairs: DataFrame) -> DataFrame:
        left, right = (texts.select(F.col("node").alias(k), F.col("line").alias(f"line_{k}")) for k in ("a", "b"))
        allowed = edits_allowed(F.least(F.char_length("line_a"), F.char_length("line_b")))
        return (pairs.join(left, "a").join(right, "b").withColumn("allowed", allowed)
                .where(F.expr("levenshtein(line_a, line_b, allowed) >= 0")))

    counted = [(F.char_length("line") - F.char_length(F.replace("line", F.lit(c), F.lit("")))).alias(c) for c in COUNTED]
    details = texts.select("node", F.struct(F.char_length("line").alias("size"), *counted).alias("detail"))

    def compatible(x: Column, y: Column) -> Column:
        """One edit changes the length by one at most, and the counts of two letters."""
        allowed = edits_allowed(F.least(x["size"], y["size"]))
        moved = sum((F.abs(x[c] - y[c]) for c in COUNTED), F.lit(0))
        return (F.abs(x["size"] - y["size"]) <= allowed) & (moved <= 2 * allowed)

    classes = linked_classes(members, details, compatible, verify)
    classed = (lines.join(classes, "node", "left")
               .select("id", "text_hash", "place", F.coalesce("component", "node").alias("line_class")))
    firsts = (classed.groupBy("line_class").agg(F.min(F.struct("id", "place", "text_hash")).alias("first"),
                                                F.count("*").alias("n")).where("n > 1"))
    return (classed.join(firsts, "line_class")
            .where((F.struct("id", "place", "text_hash") != F.col("first")))
            .groupBy("id", "text_hash").agg(F.collect_set("place").alias("places")))


def without_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """``docs`` with repeated lines taken out of the text, and ``n_lines`` and ``n_removed`` added.

    A line of at least ``min_chars`` characters (outer spaces aside) goes if an equal or nearly equal
    line stands earlier, in the same document or in one of smaller id.  All other text stays as it is.
    Null texts stay null with 0 lines; rows without an id stay whole; repeated rows are treated as one.
    Columns of ``docs`` named like the added ones stay, and the added ones get an underscore behind their name.
    """
    name, digest, places = (free_name(docs, c) for c in ("repeated_id", "repeated_text", "places"))
    repeated = repeated_lines(docs, min_chars, id_col, text_col).select(
        F.col("id").alias(name), F.col("text_hash").alias(digest), F.col("places").alias(places))
    text = F.col(text_col)
    joined = docs.join(repeated, (F.col(id_col) == F.col(name)) & (F.xxhash64(text) == F.col(digest)), "left")
    lines = F.split(text, "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(places))
    kept = F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")
    return joined.select(
        *[F.when(F.col(places).isNull(), text).otherwise(kept).alias(c) if c == text_col else F.col(c)
          for c in docs.columns],
        F.when(text.isNull(), 0).otherwise(F.size(lines)).cast("long").alias(free_name(docs, "n_lines")),
        F.coalesce(F.size(places), F.lit(0)).cast("long").alias(free_name(docs, "n_removed")))
