"""Drop lines that repeat across documents, with built-in functions only.

A line's key is the line without ASCII white space at both ends and with A-Z lower-cased.
Keys of ``min_length`` code points or more that at least ``min_documents`` documents hold
lose all their lines, except in the document with the smallest id that holds them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poolscope.llm.tables import ASCII_SPACE, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: The same rule for DuckDB, over a table ``documents``.
LINE_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS pos
    FROM documents
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), repeated AS (
    SELECT key, min(doc_id) AS first_id FROM keyed
    WHERE length(key) >= 10 GROUP BY key HAVING count(DISTINCT doc_id) >= 2
), judged AS (
    SELECT k.doc_id, k.pos, k.line, coalesce(k.doc_id <> r.first_id, false) AS dropped
    FROM keyed k LEFT JOIN repeated r ON k.key = r.key
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (WHERE NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def drop_repeated_lines(documents: DataFrame, min_length: int = 10, min_documents: int = 2) -> DataFrame:
    """Return every row with repeated lines removed from ``text``, plus two counts.

    Added columns: ``n_lines`` (before dropping) and ``n_dropped``; columns of these names
    in the input are replaced. A null or empty text is one empty line and stays as it is.
    Rows without ``doc_id`` keep all lines and count for nothing. Rows that share a
    ``doc_id`` are one document: a line is only repeated if another id holds it too.

    Lines are compared by two independent 64-bit hashes. Only hashes, ids and positions
    are shuffled; the count per hash combines before its shuffle, and a hash that very
    many lines share is split by the skew join.
    """
    text = F.col("text")
    hashed = (documents.where(F.col("doc_id").isNotNull() & text.isNotNull())
              .select("doc_id", F.xxhash64("text").alias("text_hash"), _lines(text).alias("lines")))
    lines = (hashed.select("doc_id", "text_hash", F.posexplode("lines").alias("pos", "line"))
             .select("doc_id", "text_hash", "pos", F.btrim("line", F.lit(ASCII_SPACE)).alias("key"))
             .where(F.char_length("key") >= min_length)
             .select("doc_id", "text_hash", "pos", F.translate("key", UPPER, LOWER).alias("key"))
             .select("doc_id", "text_hash", "pos", F.xxhash64("key").alias("h1"),
                     F.xxhash64(F.lit(1), "key").alias("h2")))
    if min_documents == 2:  # two different ids are enough, so no distinct count is needed
        held = lines.groupBy("h1", "h2").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        repeated = held.where("first_id <> last_id").drop("last_id")
    else:
        held = lines.groupBy("h1", "h2", "doc_id").agg(F.lit(1).alias("one"))
        repeated = (held.groupBy("h1", "h2").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
                    .where(F.col("n") >= min_documents).drop("n"))
    repeated = stored(repeated, "repeated-lines")
    dropped = (lines.join(repeated, ["h1", "h2"]).where("doc_id <> first_id")
               .groupBy(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"))
               .agg(F.collect_set("pos").alias("_drop")))
    rows = documents.drop("n_lines", "n_dropped")
    joined = rows.join(dropped, (rows["doc_id"] == F.col("_doc")) & (F.xxhash64(rows["text"]) == F.col("_hash")), "left")
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_drop"))
    cut = F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n")
    return joined.withColumn("_lines", _lines(text)).select(
        *(F.when(F.col("_drop").isNull(), text).otherwise(cut).alias("text") if c == "text" else F.col(f"`{c}`")
          for c in rows.columns),
        F.size("_lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("_drop"), F.lit(0)).cast("long").alias("n_dropped"))
