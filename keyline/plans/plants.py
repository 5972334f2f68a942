"""Factory and address records mixed in one stream of lines, and their join.

A factory line is ``name words… id`` and an address line is ``id name words…``; a token
starting with an ASCII digit is an id, and the last id of a line is its key. Lines holding
``factoryname`` or ``addressed`` are headers and are dropped, data lines included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.operators import joins
from keyline.operators.parsing import classify_records, drop_lines_containing
from keyline.plans.tables import table

HEADER_TERMS = ("factoryname", "addressed")

RECORDS_SQL_TEMPLATE = r"""
    WITH l AS (
        SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM {source}
        WHERE NOT contains(line, 'factoryname') AND NOT contains(line, 'addressed')),
    f AS (SELECT t, list_transform(t, lambda x: regexp_matches(x, '^[0-9]')) AS d FROM l),
    g AS (SELECT t, d, len(d) - list_position(list_reverse(d), true) + 1 AS last_id,
                 list_position(d, false) AS first_word
          FROM f WHERE list_position(d, true) IS NOT NULL)
    SELECT CASE WHEN first_word IS NOT NULL AND first_word < last_id THEN 'factory'
                ELSE 'address' END AS side,
           t[last_id] AS key,
           array_to_string(list_filter(t, lambda x: NOT regexp_matches(x, '^[0-9]')), ' ') AS name
    FROM g"""

LINK_SQL_TEMPLATE = """
SELECT f.name AS factoryname, a.name AS addressed
FROM ({records}) f JOIN ({records}) a ON f.key = a.key
WHERE f.side = 'factory' AND a.side = 'address'"""


def records(spark: SparkSession, folder: str) -> DataFrame:
    return classify_records(table(spark, folder, "plant_lines"), header_terms=HEADER_TERMS)


PLANT_RECORDS_SQL = RECORDS_SQL_TEMPLATE.format(source="plant_lines")


def plant_records(spark: SparkSession, folder: str) -> DataFrame:
    """``side, key, name`` per kept line."""
    return records(spark, folder)


LINES_WITHOUT_TERMS_SQL = """
SELECT line FROM plant_lines
WHERE NOT contains(line, 'factoryname') AND NOT contains(line, 'addressed')"""


def lines_without_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Lines holding neither header term, unchanged, repeats kept."""
    return drop_lines_containing(table(spark, folder, "plant_lines"), HEADER_TERMS)


def link(recs: DataFrame, *, keep_key: bool = False, **skew) -> DataFrame:
    """Every factory-address pair sharing a key: ``factoryname, addressed[, key]``.

    Both sides come from one pass over the records: distinct records with their repeat
    counts are checkpointed once and split by side.
    """
    both = joins.shared(joins.weighted(recs, ["side", "key", "name"], "n"))
    factories = both.where(F.col("side") == "factory").select(
        "key", F.col("name").alias("factoryname"), "n")
    addresses = both.where(F.col("side") == "address").select(
        "key", F.col("name").alias("addressed"), "n")
    out = joins.link_tables(factories, addresses, "key", keep_key=keep_key, weight="n", **skew)
    return out.select("factoryname", "addressed", *(["key"] if keep_key else []))


FACTORY_ADDRESS_JOIN_SQL = LINK_SQL_TEMPLATE.format(records=PLANT_RECORDS_SQL)


def factory_address_join(spark: SparkSession, folder: str) -> DataFrame:
    """Factory and address names of every pair of records with the same key."""
    return link(records(spark, folder))


FACTORY_COUNT_PER_ADDRESS_SQL = f"""
WITH r AS ({PLANT_RECORDS_SQL})
SELECT a.key, a.name AS addressed, coalesce(f.n, 0)::BIGINT AS factories
FROM (SELECT DISTINCT key, name FROM r WHERE side = 'address') a
LEFT JOIN (SELECT key, count(*) AS n FROM r WHERE side = 'factory' GROUP BY key) f
ON a.key = f.key"""


def factory_count_per_address(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct address record: the number of factory records with its key."""
    recs = records(spark, folder)
    per_key = recs.where(F.col("side") == "factory").groupBy("key").agg(
        F.count(F.lit(1)).alias("factories"))
    addresses = recs.where(F.col("side") == "address").select(
        "key", F.col("name").alias("addressed")).distinct()
    return (addresses.join(per_key, "key", "left")
            .select("key", "addressed", F.coalesce("factories", F.lit(0)).cast("bigint")
                    .alias("factories")))


PLANT_UNLINKED_RECORDS_SQL = f"""
WITH r AS ({PLANT_RECORDS_SQL})
SELECT * FROM r WHERE NOT EXISTS (SELECT 1 FROM r o WHERE o.key = r.key AND o.side <> r.side)"""


def plant_unlinked_records(spark: SparkSession, folder: str) -> DataFrame:
    """Factories without an address and addresses without a factory, repeats kept."""
    recs = records(spark, folder)
    both = recs.groupBy("key").agg(F.min("side").alias("a"), F.max("side").alias("b")).where("a <> b")
    return recs.join(both, "key", "left_anti").select("side", "key", "name")
