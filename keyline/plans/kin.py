"""Family relationship queries over child-parent lists.

``kin_space_lines`` holds ``child parent`` lines separated by runs of blanks (exactly two
tokens, else the job fails); ``kin_tab_lines`` holds ``child<TAB>parent`` lines where names
keep their spaces and short lines are skipped. In both, rows whose child is ``child`` are
headers and are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyline.operators import joins
from keyline.operators.parsing import parse_edges
from keyline.plans.tables import table

_SQL_SPACE_EDGES = r"""
    SELECT t[1] AS child, t[2] AS parent
    FROM (SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM kin_space_lines)
    WHERE t[1] <> 'child'"""

_SQL_TAB_EDGES = """
    SELECT p[1] AS child, p[2] AS parent
    FROM (SELECT string_split(rtrim(line, chr(9)), chr(9)) AS p FROM kin_tab_lines
          WHERE NOT (rtrim(line, chr(9)) = '' AND line <> ''))
    WHERE len(p) >= 2 AND p[1] <> 'child'"""

_SQL_TWO_HOP = """
SELECT a.child AS grandchild, b.parent AS grandparent
FROM ({edges}) a JOIN ({edges}) b ON a.parent = b.child"""


def space_edges(spark: SparkSession, folder: str) -> DataFrame:
    return parse_edges(table(spark, folder, "kin_space_lines"), "whitespace")


def tab_edges(spark: SparkSession, folder: str) -> DataFrame:
    return parse_edges(table(spark, folder, "kin_tab_lines"), "tab")


KIN_EDGES_SPACE_SQL = _SQL_SPACE_EDGES


def kin_edges_space(spark: SparkSession, folder: str) -> DataFrame:
    """``child, parent`` per whitespace line, headers dropped; a bad line fails the job."""
    return space_edges(spark, folder)


KIN_EDGES_TAB_SQL = _SQL_TAB_EDGES


def kin_edges_tab(spark: SparkSession, folder: str) -> DataFrame:
    """``child, parent`` per tab line with at least two fields, headers dropped."""
    return tab_edges(spark, folder)


GRANDPARENTS_SPACE_SQL = _SQL_TWO_HOP.format(edges=_SQL_SPACE_EDGES)


def grandparents_space(spark: SparkSession, folder: str) -> DataFrame:
    """Every two-edge path over the whitespace list: ``grandchild, grandparent``."""
    return joins.two_hop(space_edges(spark, folder))


GRANDPARENTS_TAB_SQL = _SQL_TWO_HOP.format(edges=_SQL_TAB_EDGES)


def grandparents_tab(spark: SparkSession, folder: str) -> DataFrame:
    """Every two-edge path over the tab list, names kept whole."""
    return joins.two_hop(tab_edges(spark, folder))


GRANDPARENTS_DISTINCT_SQL = f"SELECT DISTINCT * FROM ({GRANDPARENTS_SPACE_SQL})"


def grandparents_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Each connected ``grandchild, grandparent`` pair once."""
    return joins.distinct_two_hop(space_edges(spark, folder))


GREAT_GRANDPARENTS_SQL = f"""
SELECT a.child AS great_grandchild, c.parent AS great_grandparent
FROM ({_SQL_SPACE_EDGES}) a JOIN ({_SQL_SPACE_EDGES}) b ON a.parent = b.child
JOIN ({_SQL_SPACE_EDGES}) c ON b.parent = c.child"""


def great_grandparents(spark: SparkSession, folder: str) -> DataFrame:
    """Every three-edge path: ``great_grandchild, great_grandparent``."""
    return joins.three_hop(space_edges(spark, folder))


def ancestors_closure(spark: SparkSession, folder: str) -> DataFrame:
    """All ``descendant, ancestor`` pairs at any depth with the fewest generations between."""
    return joins.ancestors(space_edges(spark, folder))


KIN_CYCLES_SQL = f"""
WITH RECURSIVE edges AS (SELECT DISTINCT * FROM ({_SQL_SPACE_EDGES})),
reached AS (SELECT child, parent FROM edges
            UNION SELECT reached.child, edges.parent FROM reached JOIN edges ON reached.parent = edges.child)
SELECT a.child AS person, min(a.parent) AS cycle, count(*) AS people
FROM reached a JOIN reached b ON a.child = b.parent AND a.parent = b.child
GROUP BY a.child"""


def kin_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """People who are their own ancestors, with the cycle that they belong to and its size."""
    return joins.cycles(space_edges(spark, folder))
