"""What each filter of a chain removes, for every order in which the filters could run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm import text_counts as count
from crashlens.llm.common import materialize

#: The filters; each one's place is its bit in a mask. A: under 200 words. B: under half of the words distinct. C: over 3 %
#: capitals A to Z. D: holds one of # $ % & * |. E: the same text as a document with a smaller id.
FILTERS = "ABCDE"

_METRICS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")

# Each level of the recursion adds one unused filter to every prefix of an order, joins the part's cells (how
# many documents fail which filters) and measures that step. ``applied`` holds the bits of the filters used so far.
_STEPS_SQL = """
WITH RECURSIVE steps AS (
  SELECT part, '' AS prefix, 0 AS applied, 0L AS kept, 0L AS removed, 0L AS redundant, 0L AS unique_fails, 0L AS good_lost, 0L AS toxic_lost
  FROM {cells}
  UNION ALL
  SELECT part, concat(prefix, letter), applied | bit,
    aggregate(cells, 0L, (a, c) -> a + if(c.failed & (applied | bit) = 0, c.n, 0L)),
    aggregate(cells, 0L, (a, c) -> a + if(c.failed & (applied | bit) = bit, c.n, 0L)),
    aggregate(cells, 0L, (a, c) -> a + if(c.failed & bit <> 0 AND c.failed & applied <> 0, c.n, 0L)),
    aggregate(cells, 0L, (a, c) -> a + if(c.failed = bit, c.n, 0L)),
    aggregate(cells, 0L, (a, c) -> a + if(c.failed & (applied | bit) = bit, c.good, 0L)),
    aggregate(cells, 0L, (a, c) -> a + if(c.failed & (applied | bit) = bit, c.toxic, 0L))
  FROM (
    SELECT s.part, s.prefix, s.applied, c.cells, inline(filter(c.filters, f -> s.applied & f.bit = 0))
    FROM steps s JOIN {cells} c ON s.part = c.part
  )
)
SELECT * FROM steps WHERE applied > 0
"""


def failed_filters(docs: DataFrame) -> DataFrame:
    """``failed`` of each document: the bits of the filters A to D that its text fails; also its part and a digest of its text."""
    text, words = F.col("text"), F.col("words")
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), count.text_or_empty(text).alias("text"))
    fails = [
        F.size(words) < 200,
        100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        100 * count.characters_in(text, "A-Z") > 3 * F.length(text),
        text.rlike(r"[#$%&*|]"),
    ]
    failed = reduce(lambda a, b: a + b, (F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)))
    return rows.withColumn("words", count.words_of(text)).select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), failed.alias("failed"))


def filter_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How many documents of each part fail which filters: part, failed, n, and of these ``good`` and ``toxic`` ones.

    ``docs`` has doc_id, text and lang (null: part ''); ``labels`` has doc_id, quality and toxic, 1 for good and for toxic texts.
    Texts are read once and never shuffled. Equal rows are counted before they move, and the smallest id of
    a text is an aggregate, so neither a text nor an id that many rows share gathers in one task. Documents
    that share an id and a text all count as its first; those without an id never fail E.
    """
    own = materialize(failed_filters(docs).groupBy("doc_id", "part", "digest", "failed").agg(F.count("*").alias("n")), "filter-masks")
    first = own.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = own.join(first, ["digest", "doc_id"], "left").join(marks, "doc_id", "left")
    failed = F.col("failed") + F.when(F.col("is_first") | F.col("doc_id").isNull(), 0).otherwise(1 << FILTERS.index("E"))
    return rows.groupBy("part", failed.alias("failed")).agg(
        F.sum("n").alias("n"), *(F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(c) for c in ("good", "toxic"))
    )


def measure_prefixes(cells: DataFrame, letters: str = FILTERS) -> DataFrame:
    """The step that ends each prefix of an order, for each part: part, prefix, applied and the counts of that step."""
    spark = cells.sparkSession
    filters = F.array(*(F.struct(F.lit(x).alias("letter"), F.lit(1 << i).alias("bit")) for i, x in enumerate(letters)))
    listed = cells.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("cells"))  # 2^filters entries at most
    listed = materialize(listed.withColumn("filters", filters), "filter-cells")
    limit = spark.conf.get("spark.sql.cteRecursionRowLimit")
    spark.conf.set("spark.sql.cteRecursionRowLimit", "-1")  # some 300 rows a part, however many parts there are
    try:
        return materialize(spark.sql(_STEPS_SQL, cells=listed), "filter-prefixes")
    finally:
        spark.conf.set("spark.sql.cteRecursionRowLimit", limit)


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each part, order of all filters and step of it, with what the step's filter does there.

    ``kept`` documents pass this step and all before. Of those that fail its filter, ``removed`` go here and ``redundant``
    ones went earlier; ``unique_fails`` fail no other filter; ``good_lost`` and ``toxic_lost`` are removed here and so labelled.
    ``shapley`` is the sum of what the filter removes over all orders. Null texts count as empty; an empty table has no parts.
    """
    steps = measure_prefixes(filter_cells(docs, labels))
    orders = steps.where(F.length("prefix") == len(FILTERS)).select("part", F.col("prefix").alias("filter_order"))
    orders = orders.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    orders = orders.withColumn("prefix", F.col("filter_order").substr(F.lit(1), F.col("step")))
    found = orders.join(steps, ["part", "prefix"])
    everywhere = F.sum("removed").over(Window.partitionBy("part", F.right("prefix", F.lit(1))))
    return found.withColumn("shapley", everywhere).select("part", "filter_order", "step", *_METRICS, "shapley")


#: The same result by taking every document through every order.
FILTER_AUDIT_SQL = r"""
WITH RECURSIVE texts AS (
  SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), fails AS (
  SELECT t.doc_id, part, coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic,
    map {
      'A': len(words) < 200,
      'B': 100 * len(list_distinct(words)) < 50 * len(words),
      'C': 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 3 * length(text),
      'D': regexp_matches(text, '[#$%&*|]'),
      'E': coalesce(t.doc_id > min(t.doc_id) OVER (PARTITION BY text), false)
    } AS f
  FROM texts t LEFT JOIN labels l ON t.doc_id = l.doc_id
), orders AS (
  SELECT '' AS o UNION ALL SELECT o || x FROM orders, (VALUES ('A'), ('B'), ('C'), ('D'), ('E')) v(x) WHERE NOT contains(o, x)
), steps AS (
  SELECT part, o AS filter_order, CAST(step AS INT) AS step, o[step] AS letter, good, toxic, f[o[step]] AS fails,
    len(list_filter(range(1, step), lambda i: f[o[i]])) > 0 AS gone, len(list_filter(range(1, 6), lambda i: f[o[i]])) AS n_failed
  FROM fails, orders, range(1, 6) s(step) WHERE len(o) = 5
), counted AS (
  SELECT part, filter_order, step, letter, count(*) FILTER (NOT fails AND NOT gone) AS kept, count(*) FILTER (fails AND NOT gone) AS removed,
    count(*) FILTER (fails AND gone) AS redundant, count(*) FILTER (fails AND n_failed = 1) AS unique_fails,
    count(*) FILTER (fails AND NOT gone AND good) AS good_lost, count(*) FILTER (fails AND NOT gone AND toxic) AS toxic_lost
  FROM steps GROUP BY ALL
)
SELECT * EXCLUDE (letter), CAST(sum(removed) OVER (PARTITION BY part, letter) AS BIGINT) AS shapley FROM counted
"""
