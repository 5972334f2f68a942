"""Word, line and term queries over a corpus of text lines.

The corpus table ``word_lines`` holds ``path, line_no, line``: one row per line of a text
file, ``path`` relative to the corpus root. Words are the tab-separated fields of a line with
trailing empty fields dropped; they are compared as exact strings.

Each query has a reference SQL text (DuckDB dialect, tables as views under their names) that
states the same result; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline.operators import aggregates as agg
from keyline.operators.parsing import explode_tokens
from keyline.operators.sketches import approx_distinct, heavy_hitters
from keyline.plans.tables import table
from keyline.session import fresh_dir
from keyline.sources.sinks import write_delimited
from keyline.sources.text import text_lines, top_level, visible

# Terms counted by the lines-containing query.
SEARCH_TERMS = ("hello", "ello", "Hello", "hell o", "absent-term")

# Words of a line in SQL: split at tabs after removing trailing tabs; an all-tab line has none.
_SQL_WORDS = """
    SELECT {keep} unnest(string_split(rtrim(line, chr(9)), chr(9))) AS word
    FROM {source}
    WHERE NOT (rtrim(line, chr(9)) = '' AND line <> '')"""


def _corpus(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "word_lines")


WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS count
FROM ({_SQL_WORDS.format(keep='', source='word_lines')})
GROUP BY word
ORDER BY word"""


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every tab-separated word over all corpus lines, in ascending word order."""
    return agg.word_count(_corpus(spark, folder)).orderBy("word")


def word_count_combined(spark: SparkSession, folder: str) -> DataFrame:
    """Word count with partial sums before the shuffle; Spark plans the map-side combine for
    every word count, so this is the same plan and the same rows as ``word_count``."""
    return word_count(spark, folder)


def word_count_gzip(spark: SparkSession, folder: str) -> DataFrame:
    """Word count written as gzip-compressed ``word<TAB>count`` parts, read back from them."""
    out = fresh_dir(spark, "word_count_gzip")
    write_delimited(agg.word_count(_corpus(spark, folder)), out, ["word", "count"],
                    order_by=["word"], compression="gzip")
    return read_word_counts(spark, out)


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """``word, count`` rows from ``word<TAB>count`` text files (plain or compressed)."""
    lines = spark.read.text(path)
    cut = F.length("value") - F.length(F.substring_index("value", "\t", -1))
    return lines.select(F.substring("value", 1, cut - 1).alias("word"),
                        F.substring_index("value", "\t", -1).cast("bigint").alias("count"))


HELLO_COUNTER_SQL = """
SELECT count(*) FILTER (WHERE contains(line, 'hello'))::BIGINT AS hello FROM word_lines"""


def word_count_hello_counter(spark: SparkSession, folder: str) -> DataFrame:
    """Word count whose plan also counts the lines containing ``hello`` (counter group
    ``Sensitive words``) in the same scan; the count is read from ``observation.get``
    after the first action (see ``jobs.word_count_job``)."""
    observed, _ = agg.observe_lines_containing(_corpus(spark, folder))
    return agg.word_count(observed).orderBy("word")


DISTINCT_LINES_SQL = "SELECT DISTINCT line FROM word_lines ORDER BY line"


def distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct corpus line once, in ascending byte order."""
    return agg.distinct_lines(_corpus(spark, folder)).orderBy("line")


REPEATED_LINES_SQL = """
SELECT line, count(*)::BIGINT AS occurrences FROM word_lines GROUP BY line HAVING count(*) > 1"""


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each corpus line occurring more than once (boilerplate, copies) with its count."""
    return agg.repeated_lines(_corpus(spark, folder))


WORD_TOKENS_SQL = """
SELECT path, line_no, (pos - 1)::INT AS pos, word
FROM (SELECT path, line_no,
             unnest(string_split(rtrim(line, chr(9)), chr(9))) AS word,
             unnest(range(1, len(string_split(rtrim(line, chr(9)), chr(9))) + 1)) AS pos
      FROM word_lines WHERE NOT (rtrim(line, chr(9)) = '' AND line <> ''))"""


def word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per field of each line: ``path, line_no, pos, word``."""
    return explode_tokens(_corpus(spark, folder), keep=["path", "line_no"], position="pos")


LINES_CONTAINING_TERMS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS term, count(*) FILTER (WHERE contains(line, '{t}'))::BIGINT AS lines "
    f"FROM word_lines" for t in SEARCH_TERMS)


def lines_containing_terms(spark: SparkSession, folder: str) -> DataFrame:
    """For each search term, the number of lines holding it (case-sensitive), in one scan."""
    return agg.count_lines_containing(_corpus(spark, folder), SEARCH_TERMS)


WORD_COUNT_PER_FILE_SQL = f"""
SELECT path, word, count(*)::BIGINT AS count
FROM ({_SQL_WORDS.format(keep='path,', source='word_lines')})
GROUP BY path, word"""


def word_count_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each word within each file: ``path, word, count``."""
    return agg.word_count(_corpus(spark, folder), by=["path"])


HELLO_LINES_PER_FILE_SQL = """
SELECT path, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE contains(line, 'hello'))::BIGINT AS hello_lines
FROM word_lines GROUP BY path"""


def hello_lines_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: its number of lines and of lines containing ``hello``."""
    return agg.lines_per_group(_corpus(spark, folder), "path")


WORD_COUNT_DISTINCT_LINES_SQL = f"""
SELECT word, count(*)::BIGINT AS count
FROM ({_SQL_WORDS.format(keep='', source='(SELECT DISTINCT line FROM word_lines)')})
GROUP BY word"""


def word_count_distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Word count over the distinct lines, so boilerplate repeated across files counts once."""
    return agg.word_count(agg.distinct_lines(_corpus(spark, folder)))


WORD_COUNT_SPACE_SQL = """
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(string_split(rtrim(line, ' '), ' ')) AS word
      FROM word_lines WHERE NOT (rtrim(line, ' ') = '' AND line <> ''))
GROUP BY word ORDER BY word"""


def word_count_space(spark: SparkSession, folder: str) -> DataFrame:
    """Word count with a single space as the separator (tabs stay inside words)."""
    return agg.word_count(_corpus(spark, folder), sep=" ").orderBy("word")


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct words (HyperLogLog++, about 1% relative error)."""
    words = explode_tokens(_corpus(spark, folder))
    return words.agg(approx_distinct("word").alias("distinct_words"))


def approx_heavy_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words holding at least 0.1% of all words, with over-estimated counts."""
    words = explode_tokens(_corpus(spark, folder))
    return heavy_hitters(words, "word", support=0.001)


CORPUS_TREE_LINES_SQL = r"""
SELECT path, line_no, line FROM word_lines
WHERE NOT regexp_matches(path, '(^|/)[_.]')"""

CORPUS_TOP_LEVEL_LINES_SQL = r"""
SELECT path, line_no, line FROM word_lines
WHERE NOT regexp_matches(path, '(^|/)[_.]') AND NOT contains(path, '/')"""

_SQL_VISIBLE_LINES = "(SELECT line FROM word_lines WHERE NOT regexp_matches(path, '(^|/)[_.]'))"

WORD_COUNT_TREE_SQL = f"""
SELECT word, count(*)::BIGINT AS count
FROM ({_SQL_WORDS.format(keep='', source=_SQL_VISIBLE_LINES)})
GROUP BY word ORDER BY word"""


def corpus_tree_lines_of(lines: DataFrame) -> DataFrame:
    """Rows of visible files at any depth from a ``path, line_no, line`` listing."""
    return visible(lines).select("path", "line_no", "line")


def corpus_top_level_lines_of(lines: DataFrame) -> DataFrame:
    """Rows of visible files directly in the root from a ``path, line_no, line`` listing."""
    return top_level(lines).select("path", "line_no", "line")


DOCUMENTS_DISTINCT_LINES_SQL = """
SELECT DISTINCT unnest(string_split(text, chr(10))) AS line FROM documents WHERE text IS NOT NULL"""


def documents_distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct LF-separated lines over the text of the ``documents`` table."""
    return agg.distinct_lines(text_lines(table(spark, folder, "documents"), "text"))


DOCUMENTS_LINES_CONTAINING_SQL = """
SELECT 'the' AS term, count(*) FILTER (WHERE contains(line, 'the'))::BIGINT AS lines
FROM (SELECT unnest(string_split(text, chr(10))) AS line FROM documents WHERE text IS NOT NULL)"""


def documents_lines_containing(spark: SparkSession, folder: str) -> DataFrame:
    """Number of document lines containing ``the`` (case-sensitive substring)."""
    return agg.count_lines_containing(text_lines(table(spark, folder, "documents"), "text"), ["the"])



WORD_COUNT_TOP_SQL = f"""
SELECT row_number() OVER (ORDER BY count DESC, word)::INT AS rank, word, count
FROM ({WORD_COUNT_SQL}) QUALIFY rank <= 100"""


def word_count_top(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words as ``rank, word, count``; equal counts by word."""
    order = [F.desc("count"), F.asc("word")]
    # Each task keeps k words, so only the final k rows are ranked in one place.
    top = agg.word_count(_corpus(spark, folder)).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "word", "count")


WORD_TOP_PER_FILE_SQL = f"""
SELECT path, row_number() OVER (PARTITION BY path ORDER BY count DESC, word)::INT AS rank, word, count
FROM ({WORD_COUNT_PER_FILE_SQL}) QUALIFY rank <= 10"""


def word_top_per_file(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of each file as ``path, rank, word, count``; equal counts by word."""
    counts = agg.word_count(_corpus(spark, folder), by=["path"])
    return agg.top_per_group(counts, "path", [F.desc("count"), F.asc("word")], k).select("path", "rank", "word", "count")


WORD_TFIDF_SQL = f"""
SELECT path, word, count(*)::BIGINT AS count, count(*) OVER (PARTITION BY word)::BIGINT AS files,
       count(*) * ln((SELECT count(DISTINCT path) FROM word_lines) / files) AS weight
FROM ({_SQL_WORDS.format(keep='path,', source='word_lines')}) GROUP BY path, word"""


def word_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Each word of each file with its count and how characteristic it is of that file."""
    corpus = _corpus(spark, folder)
    paths = corpus.select("path").distinct().count()
    counts = agg.word_count(corpus, by=["path"])
    files = counts.groupBy("word").agg(F.count("*").alias("files"))
    return counts.join(files, "word").select(
        "path", "word", "count", "files", (F.col("count") * F.log(F.lit(float(paths)) / F.col("files"))).alias("weight"))
