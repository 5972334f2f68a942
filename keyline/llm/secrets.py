"""Find credentials in texts: fixed patterns, and strings that look drawn at random.

Long unbroken strings are judged by two character Markov models, one of random strings and one
of ordinary identifiers and words. The mean log-likelihood ratio of their character pairs tells
the two apart. The models are counted from labelled samples by Spark; their table of ratios has
a fixed size and becomes part of the expression, so a scan is one projection without a shuffle.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Kind, pattern, group that must have a least number of characters.
PATTERNS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
RANDOM = "random"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
# Weight of the frequencies of single characters, in pairs.
SMOOTHING = 5
KINDS = (*(p[0] for p in PATTERNS), RANDOM)

# Ordinary strings that are long and unbroken, as code and addresses have them.
IDENTIFIERS = """
get_user_account_by_identifier maximum_number_of_connections applicationConfigurationManager
internationalization_settings AbstractTransactionFactoryBean user-profile-settings-page
documentation/getting-started/installation src/main/resources/templates/index
spark_sql_shuffle_partitions responsibilities-and-requirements createTemporaryDirectory
DEFAULT_CONNECTION_TIMEOUT_SECONDS MAXIMUM_RETRY_ATTEMPTS customer_order_line_items
2024-01-15-quarterly-report-final chapter-12-introduction-to-statistics home/projects/website/images
notification_preferences_updated_at isAuthenticatedUserAllowed parseHttpResponseHeaders
--------------------------------------- ======================================= ______________________________
""".split()

# Words that names in code and paths are often made of.
NAME_WORDS = """
access action active address amount application array attribute available background before block body
browser build button cache callback change channel character check child class client close code column
command common complete component config connection container content context control count create current
data date debug default delete description device display document domain download duration element email
enable encrypt entry error event example execute extension factory feature field file filter first folder
format frame function global graphic group hash header height hidden hook icon identifier image import index
input instance integer interface item javascript job join journal jump key keyboard kernel label language last
layout length level library limit line link local location lock login manager map mask member memory menu
method model module mouse name native node normal number object operation option order output package page
""".split()


def matches(text: Column, pattern: str, group: int, least: int, number: int) -> Column:
    """Spans ``(start, number, end)`` of all matches whose ``group`` has ``least`` characters.

    Offsets are code points from 0, the end exclusive. The gaps between matches, from splitting
    at the same pattern, give the positions.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    part = whole if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    steps = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), part.alias("part"))
    span = lambda start, end: F.struct(start.alias("start"), F.lit(number).alias("kind"), end.alias("end"))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")

    def step(state, item):
        start = state["at"] + F.length(item["gap"])
        end = start + F.coalesce(F.length(item["whole"]), F.lit(0))
        return F.struct(end.alias("at"), F.when(
            F.length(item["part"]) >= least, F.concat(state["found"], F.array(span(start, end))))
            .otherwise(state["found"]).alias("found"))

    first = F.struct(F.lit(0).alias("at"), none.alias("found"))
    return F.when(text.rlike(pattern), F.aggregate(steps, first, step, lambda state: state["found"])).otherwise(none)


def sample_strings(spark: SparkSession, words: DataFrame, *, count: int = 2000) -> DataFrame:
    """``string, random``: labelled samples for the models.

    Random ones are digests written in base 64: with digests in base 16 among them, the model
    would expect a hexadecimal digit after each digit and miss other random strings. Ordinary
    ones are the built-in identifiers and up to ``count`` of the given ``word`` rows, the first
    by their hash, and words of names, each also in the ways in which code and paths join words.
    """
    drawn = spark.range(count).select(F.base64(F.unhex(F.sha2(F.col("id").cast("string"), 256))).alias("string"),
                                      F.lit(1).alias("random"))
    known = spark.sql("SELECT explode(split('" + " ".join(IDENTIFIERS) + "', ' ')) AS string, 0 AS random")
    names = spark.sql("SELECT explode(split('" + " ".join(NAME_WORDS) + "', ' ')) AS word")
    chosen = words.select("word").distinct().orderBy(F.xxhash64("word"), "word").limit(count).unionByName(names)
    low, up, title = F.lower("word"), F.upper("word"), F.initcap("word")
    styles = (F.col("word"), F.concat(low, title, title), F.concat_ws("_", up, up, up),
              F.concat_ws("_", low, low), F.concat_ws("/", low, low), F.concat_ws("-", low, low))
    ordinary = chosen.select(F.explode(F.array(*styles)).alias("string"), F.lit(0).alias("random"))
    return drawn.unionByName(known).unionByName(ordinary)


def character_place(string: Column, at: Column) -> Column:
    """Place of a character in the alphabet from 1; 0 for all others."""
    return F.instr(F.lit(ALPHABET), string.substr(at, F.lit(1)))


def train_random_strings(samples: DataFrame) -> Column:
    """Count character pairs of ``string, random`` rows; return the table of log ratios.

    Rare pairs are smoothed towards how often their second character occurs at all.
    """
    width = len(ALPHABET) + 1
    pairs = (samples.filter("length(string) > 1")
             .select("random", "string", F.explode(F.sequence(F.lit(1), F.length("string") - 1)).alias("at"))
             .groupBy(character_place(F.col("string"), F.col("at")).alias("a"),
                      character_place(F.col("string"), F.col("at") + 1).alias("b"))
             .agg(F.sum("random"), F.sum(1 - F.col("random"))).collect())
    counts = [[[0] * width for _ in range(width)] for _ in range(2)]
    for a, b, random, ordinary in pairs:
        counts[1][a][b] += random
        counts[0][a][b] += ordinary
    chances = []
    for table in counts:
        seen = [1 + sum(row[b] for row in table) for b in range(width)]
        chances.append([(row[b] + SMOOTHING * seen[b] / sum(seen)) / (sum(row) + SMOOTHING)
                        for row in table for b in range(width)])
    ratios = [log(random / ordinary) for ordinary, random in zip(*chances)]
    return F.expr("array(" + ",".join(f"{r:.4f}D" for r in ratios) + ")")


def randomness(string: Column, ratios: Column) -> Column:
    """Mean log-likelihood ratio of the character pairs of ``string``."""
    cell = lambda at: (character_place(string, at) * (len(ALPHABET) + 1) + character_place(string, at + 1))
    total = F.aggregate(F.sequence(F.lit(1), F.length(string) - 1), F.lit(0.0),
                        lambda sum_, at: sum_ + F.get(ratios, cell(at).cast("int")))
    return total / (F.length(string) - 1)


def find_secrets(documents: DataFrame, ratios: Column, *, text_column: str = "text",
                 threshold: float = 1.5) -> DataFrame:
    """``documents`` with ``secrets``: an array of ``(start, kind, end)``, sorted.

    ``kind`` is the place in ``KINDS``. Random strings that touch a fixed pattern are not
    repeated. Null texts have none. A column named ``secrets`` is replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    found = documents.withColumns({f"_{kind}": matches(text, pattern, group, least, number)
                                   for number, (kind, pattern, group, least) in enumerate(PATTERNS)}
                                  | {f"_{RANDOM}": matches(text, CANDIDATE, 0, 20, len(PATTERNS))})
    base = F.concat(*(F.col(f"_{p[0]}") for p in PATTERNS))
    fresh = F.filter(f"_{RANDOM}", lambda r: ~F.exists(
        base, lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"]))
        & (randomness(F.substring(text, r["start"] + 1, r["end"] - r["start"]), ratios) > threshold))
    extra = F.when(F.size(f"_{RANDOM}") > 0, fresh).otherwise(F.col(f"_{RANDOM}"))
    return (found.withColumn("secrets", F.array_sort(F.concat(base, extra)))
            .drop(*(f"_{kind}" for kind in KINDS)))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every span replaced by ``mark``; overlapping spans give one."""
    def step(state, span):
        kept = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(
            (span["start"] >= state["at"]), F.concat(state["out"], kept, F.lit(mark))).otherwise(state["out"]).alias("out"))

    clean = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                        lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, clean).otherwise(text)
