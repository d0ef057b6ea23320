"""Word-count jobs over a log of text lines.

Lines are lowercased with the Unicode default mapping and split on the
space character only, so punctuation stays attached and the empty token is
a word (see `functions.text`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import utc_week
from ..functions.text import lowercase, split_on_space, tokens
from ..functions.wire import long_to_bytes
from ..operators.ordered import SeqBuckets, global_position, running_sums
from .common import log, materialize, spread, written_once

LINES = "text_lines"


def line_tokens(lines: DataFrame) -> DataFrame:
    """One row per token: `seq` of its line, 0-based `pos`, `token`. Null lines give none."""
    lowered = lines.where(F.col("value").isNotNull()).select("seq", lowercase("value").alias("_lc"))
    return lowered.select("seq", F.posexplode(split_on_space("_lc")).alias("pos", "token"))


def count_words(lines: DataFrame) -> DataFrame:
    """`word, count` over all tokens; map-side partial counts keep hot words cheap."""
    return (line_tokens(spread(lines)).groupBy("token")
            .agg(F.count(F.lit(1)).alias("count"))
            .withColumnRenamed("token", "word"))


def lowercase_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Each non-null line with its value lowercased; key and seq unchanged."""
    lines = log(spark, tables, LINES)
    return lines.where(F.col("value").isNotNull()).select("seq", "key", lowercase("value").alias("value"))


def tokenize_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every token with its line's `seq` and its position in the line."""
    return line_tokens(spread(log(spark, tables, LINES))).select("seq", "pos", "token")


def word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of each lowercased word over the whole lines log, written as a keyed table."""
    return materialize(count_words(log(spark, tables, LINES)), "word_count")


def word_count_wire(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts as a keyed log: key the word, value the count as 8 big-endian bytes."""
    counts = count_words(log(spark, tables, LINES))
    return materialize(counts.select(F.col("word").alias("key"), long_to_bytes("count").alias("value")),
                       "word_count_wire")


def top_words(spark: SparkSession, tables: str, k: int = 100) -> DataFrame:
    """The `k` most frequent words, by count descending then word, ranked from 1.

    The top-k is taken per task before one small merge; ranks are assigned on
    those `k` rows only.
    """
    counts = count_words(log(spark, tables, LINES))
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    ranked = top.agg(F.sort_array(F.collect_list(F.struct((-F.col("count")).alias("neg"),
                                                          F.col("word"), F.col("count")))).alias("top"))
    return ranked.select(F.posexplode("top").alias("i", "row")).select(
        (F.col("i") + 1).cast("int").alias("rank"), F.col("row.word").alias("word"),
        F.col("row.count").alias("count"))


def distinct_words_approx(spark: SparkSession, tables: str, lg_config_k: int = 16) -> DataFrame:
    """Estimated number of distinct words, with the exact token total.

    Each task builds a HyperLogLog sketch (DataSketches, 2^`lg_config_k`
    buckets, about 0.4% relative standard error at the default) and only the
    sketches are merged, so memory and network stay fixed however many
    distinct words there are.
    """
    toks = line_tokens(spread(log(spark, tables, LINES)))
    # The sketch passes over empty strings, and the empty token is a word too.
    return toks.agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("."), "token"), lg_config_k)).cast("double")
                    .alias("distinct_words"),
                    F.count(F.lit(1)).alias("tokens"))


def frequent_words_approx(spark: SparkSession, tables: str, share: float = 0.001,
                          tracked: int = 200_000) -> DataFrame:
    """Words making up at least `share` of all tokens, with approximate counts.

    A frequent-items sketch (`approx_top_k`) is built per task and merged, so
    only sketches cross the network. Its count error is at most a few tokens
    per `tracked` of the total, far below the reporting margin; words are
    reported when their estimate reaches 95% of the threshold, which admits
    every word at the threshold and none well below it.
    """
    toks = line_tokens(spread(log(spark, tables, LINES)))
    # At most 1/share words can reach the threshold; twice that many are
    # returned so that no word near it is cut off by the top-k.
    max_items = 2 * int(1 / share) + 1
    sketch = toks.agg(
        F.count(F.lit(1)).alias("total"),
        F.expr(f"approx_top_k(token, {max_items}, {tracked})").alias("top"))
    items = sketch.select("total", F.explode("top").alias("item"))
    return (items.where(F.col("item.count") >= F.lit(share * 0.95) * F.col("total"))
                 .select(F.col("item.item").alias("word"), F.col("item.count").cast("double").alias("est_count")))


def word_count_changelog(spark: SparkSession, tables: str, buckets: int | None = None) -> DataFrame:
    """After each token, in (seq, pos) order, the running count of its word.

    The running count is computed per (word, seq bucket) and offset by the
    word's count in earlier buckets, so a very common word is spread over
    many tasks. The rows are written to an append-only output.
    """
    lines = log(spark, tables, LINES)
    b = SeqBuckets.of(lines, "seq", buckets)
    toks = line_tokens(spread(lines)).withColumnRenamed("token", "word")
    counted = running_sums(toks, ["word"], ["seq", "pos"], {"count": F.lit(1)}, b.column("seq"))
    return materialize(counted.select("seq", "pos", "word", "count"), "word_count_changelog")


def _line_batches(lines: DataFrame, rows_per_batch: int, buckets: int | None) -> tuple[DataFrame, int]:
    """Number consecutive runs of `rows_per_batch` lines in seq order from 1; also the line count."""
    b = SeqBuckets.of(lines, "seq", buckets)
    placed, total = global_position(lines, "seq", b)
    return placed.withColumn("batch", (F.floor(F.col("position") / rows_per_batch) + 1).cast("bigint")), total


def word_count_batch_updates(spark: SparkSession, tables: str, rows_per_batch: int = 10_000,
                             buckets: int | None = None) -> DataFrame:
    """Per arrival batch of lines, the new total of every word that occurred in it."""
    lines = log(spark, tables, LINES).select("seq", "value")
    batched, total = _line_batches(lines, rows_per_batch, buckets)
    toks = (batched.where(F.col("value").isNotNull())
            .select("batch", lowercase("value").alias("_lc"))
            .select("batch", F.explode(split_on_space("_lc")).alias("word")))
    per_batch = toks.groupBy("batch", "word").agg(F.count(F.lit(1)).alias("n"))
    nb = max(1, -(-total // rows_per_batch))
    batch_buckets = SeqBuckets(1, nb, min(nb, spark.sparkContext.defaultParallelism * 4))
    totals = running_sums(per_batch, ["word"], ["batch"], {"count": F.col("n")},
                          batch_buckets.column("batch"))
    return totals.select("batch", "word", "count")


def count_words_between(lines: DataFrame, after: int | None, upto: int | None) -> DataFrame:
    """Word counts of the lines with `after < seq <= upto` (either bound optional)."""
    sel = lines
    if after is not None:
        sel = sel.where(F.col("seq") > F.lit(after))
    if upto is not None:
        sel = sel.where(F.col("seq") <= F.lit(upto))
    return count_words(sel)


def rising_words(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """For each UTC week, the `k` words whose share of all words rose most over the week before.

    Weeks without a word in the week before are left out. Rises of one week are
    compared as whole numbers (shares over a common denominator), so ties are
    exact; they go by word.
    """
    lines = spread(log(spark, tables, LINES)).where(F.col("value").isNotNull())
    words = lines.select(utc_week("log_time").alias("week"), F.explode(tokens("value")).alias("word"))
    counts = materialize(words.groupBy("week", "word").agg(F.count(F.lit(1)).alias("n")), "weekly_words")

    def with_previous(table: DataFrame, *keys: str) -> DataFrame:
        both = F.array(F.struct(F.col("week"), F.col("n").alias("count"), F.lit(0).alias("previous")),
                       F.struct(F.date_add("week", 7).alias("week"), F.lit(0).alias("count"), F.col("n").alias("previous")))
        return table.select(*keys, F.inline(both)).groupBy("week", *keys).agg(F.sum("count").alias("count"), F.sum("previous").alias("previous"))

    totals = with_previous(counts.groupBy("week").agg(F.sum("n").alias("n"))).where("count > 0 and previous > 0").toDF("week", "total", "total_before")
    exact = lambda a, b: F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(18,0)")
    risen = (with_previous(counts, "word").where("count > 0").join(totals, "week")
             .withColumn("gain", exact("count", "total_before") - exact("previous", "total")).where("gain > 0"))
    ranked = risen.withColumn("rank", F.row_number().over(Window.partitionBy("week").orderBy(F.desc("gain"), "word"))).where(F.col("rank") <= k)
    return ranked.select("week", "rank", "word", "count", "previous",
                         (F.col("count") / F.col("total") - F.col("previous") / F.col("total_before")).alias("rise"))


#: A likelihood ratio above this has a chance below 0.1% if the two words are independent.
SURE_PAIR = 10.83


def neighbor_counts(lines: DataFrame) -> DataFrame:
    """`first, second, count` for all pairs of neighboring words of a line, empty tokens removed."""
    words = lines.where(F.col("value").isNotNull()).select(F.filter(tokens("value"), lambda w: w != "").alias("words"))
    seconds = F.slice("words", F.lit(2), F.greatest(F.size("words") - 1, F.lit(0)))
    pairs = F.transform(seconds, lambda w, i: F.struct(F.get("words", i).alias("first"), w.alias("second")))
    return words.select(F.inline(pairs)).groupBy("first", "second").agg(F.count(F.lit(1)).alias("count"))


def collocations(spark: SparkSession, tables: str, threshold: float = SURE_PAIR) -> DataFrame:
    """Word pairs that stand side by side far more often than chance would have it, with their likelihood ratio.

    The ratio compares, for the four cases of first and second word being the
    pair's or not, how often they occur with how often independent words would.
    Pairs that occur once are dropped before the joins, after they have counted in the totals.
    """
    with written_once(neighbor_counts(spread(log(spark, tables, LINES))), "neighbors") as pairs:
        total = float(pairs.agg(F.sum("count")).first()[0] or 0)
        as_first = pairs.groupBy("first").agg(F.sum("count").cast("double").alias("row"))
        as_second = pairs.groupBy("second").agg(F.sum("count").cast("double").alias("col"))
        n, both, row, col = F.lit(total), F.col("count").cast("double"), F.col("row"), F.col("col")

        def part(seen: Column, row_total: Column, col_total: Column) -> Column:
            return F.when(seen > 0, seen * F.ln(seen * n / (row_total * col_total))).otherwise(0.0)

        ratio = 2 * (part(both, row, col) + part(row - both, row, n - col) + part(col - both, n - row, col)
                     + part(n - row - col + both, n - row, n - col))
        scored = (pairs.where("count >= 2").join(as_first, "first").join(as_second, "second")
                  .where(both * n > row * col).select("first", "second", "count", ratio.alias("score")))
        return materialize(scored.where(F.col("score") > threshold), "collocations")


# Reference SQL (DuckDB dialect) over views named after the logs, used by the
# tests as an independent statement of each result. DuckDB's `lower` maps
# only single characters, so the dotted capital I and the word-final sigma
# are rewritten first to give the Unicode default full mapping.
LOWERED_LINES_SQL = r"""
SELECT seq, key,
       lower(regexp_replace(regexp_replace(value, 'İ', 'i̇', 'g'),
                            '(\p{L}\p{M}*)Σ(\P{L}|$)', '\1ς\2', 'g')) AS value
FROM text_lines WHERE value IS NOT NULL
"""

LINE_TOKENS_SQL = r"""
SELECT seq, CAST(unnest(range(0, len(toks))) AS INTEGER) AS pos, unnest(toks) AS token
FROM (SELECT seq,
             CASE WHEN value = '' THEN ['']
                  WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                  ELSE string_split(rtrim(value, ' '), ' ') END AS toks
      FROM (""" + LOWERED_LINES_SQL + r"""))
"""

TOKENIZED_LINES_SQL = "SELECT seq, pos, token FROM (" + LINE_TOKENS_SQL + ")"

WORD_COUNTS_SQL = ("SELECT token AS word, count(*) AS count FROM (" + LINE_TOKENS_SQL + ") GROUP BY token")

TOP_WORDS_SQL = ("SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count "
                 "FROM (" + WORD_COUNTS_SQL + ") ORDER BY rank LIMIT 100")

WORD_COUNT_WIRE_SQL = ("SELECT word AS key, from_hex(lpad(to_hex(count), 16, '0')) AS value "
                       "FROM (" + WORD_COUNTS_SQL + ")")

WORD_RUNNING_COUNTS_SQL = ("SELECT seq, pos, token AS word, count(*) OVER (PARTITION BY token ORDER BY seq, pos "
                           "ROWS UNBOUNDED PRECEDING) AS count FROM (" + LINE_TOKENS_SQL + ")")

WORD_COUNT_BATCH_UPDATES_SQL = r"""
WITH batched AS (
  SELECT seq, (row_number() OVER (ORDER BY seq) - 1) // 10000 + 1 AS batch FROM text_lines),
per_batch AS (
  SELECT b.batch, t.token AS word, count(*) AS n
  FROM (""" + LINE_TOKENS_SQL + r""") t JOIN batched b USING (seq) GROUP BY ALL)
SELECT CAST(batch AS BIGINT) AS batch, word,
       CAST(sum(n) OVER (PARTITION BY word ORDER BY batch ROWS UNBOUNDED PRECEDING) AS BIGINT) AS count
FROM per_batch
"""

RISING_WORDS_SQL = (
    "WITH t AS (SELECT CAST(date_trunc('week', CAST(log_time AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS DATE) AS week, token AS word, count(*) AS n "
    "FROM (" + LINE_TOKENS_SQL + ") JOIN (SELECT seq, log_time FROM text_lines) USING (seq) GROUP BY ALL), "
    "w AS (SELECT week, sum(n) AS total FROM t GROUP BY week), "
    "r AS (SELECT t.week, t.word, t.n AS count, coalesce(b.n, 0) AS previous, w.total, v.total AS before "
    "FROM t JOIN w USING (week) JOIN w v ON v.week = t.week - 7 LEFT JOIN t b ON b.week = t.week - 7 AND b.word = t.word) "
    "SELECT week, CAST(row_number() OVER (PARTITION BY week ORDER BY count * before - previous * total DESC, word) AS INTEGER) AS rank, "
    "word, count, previous, count / total - previous / before AS rise FROM r WHERE count * before > previous * total QUALIFY rank <= 20")

COLLOCATIONS_SQL = (
    "WITH p AS (SELECT first, second, count(*) AS o FROM (SELECT token AS first, lead(token) OVER (PARTITION BY seq ORDER BY pos) AS second "
    "FROM (" + LINE_TOKENS_SQL + ") WHERE token <> '') WHERE second IS NOT NULL GROUP BY ALL), "
    "t AS (SELECT *, CAST(sum(o) OVER () AS DOUBLE) AS n, CAST(sum(o) OVER (PARTITION BY first) AS DOUBLE) AS r, "
    "CAST(sum(o) OVER (PARTITION BY second) AS DOUBLE) AS c FROM p), "
    "cells AS (SELECT *, unnest([o, r - o, c - o, n - r - c + o]) AS seen, "
    "unnest([r * c, r * (n - c), (n - r) * c, (n - r) * (n - c)]) / n AS expected FROM t) "
    "SELECT first, second, o AS count, 2 * sum(CASE WHEN seen > 0 THEN seen * ln(seen / expected) ELSE 0 END) AS score "
    "FROM cells WHERE o >= 2 AND o > r * c / n GROUP BY first, second, o HAVING score > 10.83")
