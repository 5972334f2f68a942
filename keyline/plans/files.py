"""Binary files and SequenceFiles.

``file_objects`` holds ``path, modified, content``: a listing of a file tree with each file's
bytes, as ``load_files`` produces it from a real tree. ``seq_records`` holds ``key int,
value string`` records to be stored as SequenceFiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyline.plans.tables import table
from keyline.session import fresh_dir
from keyline.sources.files import duplicate_files, folder_sizes, inventory, visible_files
from keyline.sources.sequence import read_sequence_file, write_sequence_file

FILE_INVENTORY_SQL = "SELECT path, modified, octet_length(content)::BIGINT AS length FROM file_objects"

FILE_LOAD_SQL = r"""
SELECT path, modified, octet_length(content)::BIGINT AS length, content FROM file_objects
WHERE NOT regexp_matches(path, '(^|/)[_.]')"""


def file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """``path, modified, length`` of every file of the tree, hidden ones included."""
    return inventory(table(spark, folder, "file_objects"))


def file_load(spark: SparkSession, folder: str) -> DataFrame:
    """``path, modified, length, content`` of every visible file of the tree."""
    return visible_files(table(spark, folder, "file_objects"))


FOLDER_SIZES_SQL = """
SELECT folder, count(*) AS files, sum(length)::BIGINT AS bytes
FROM (SELECT unnest(list_transform(range(1, len(parts)), lambda n: array_to_string(parts[1:n], '/'))) AS folder, length
      FROM (SELECT string_split(path, '/') AS parts, octet_length(content) AS length FROM file_objects))
GROUP BY folder"""


def tree_folder_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Number and bytes of the files below every folder of the tree."""
    return folder_sizes(inventory(table(spark, folder, "file_objects")))


FILE_DUPLICATES_SQL = """
SELECT path, min(path) OVER same AS first_path, count(*) OVER same AS copies, octet_length(content)::BIGINT AS length
FROM file_objects WINDOW same AS (PARTITION BY content) QUALIFY copies > 1"""


def tree_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose content another file of the tree has too."""
    return duplicate_files(table(spark, folder, "file_objects"))


SEQUENCE_FILE_WRITE_SQL = "SELECT key, value FROM seq_records"


def sequence_file_write(spark: SparkSession, folder: str) -> DataFrame:
    """Store ``seq_records`` as SequenceFiles (int keys, text values) and read them back."""
    out = fresh_dir(spark, "sequence_file_write")
    write_sequence_file(table(spark, folder, "seq_records").select("key", "value"), out)
    return read_sequence_file(spark, out)
