"""Each query equals its reference SQL (DuckDB) on the shared tables, and the queries without
SQL meet their accuracy bounds against exact results."""

from collections import Counter
import datetime as dt
import os

import duckdb
import pytest

from keyline.plans import activity, files, kin, pairs, plants, traffic, words

CASES = {
    "word_count": (words.word_count, words.WORD_COUNT_SQL),
    "word_count_gzip": (words.word_count_gzip, words.WORD_COUNT_SQL),
    "word_count_hello_counter": (words.word_count_hello_counter, words.WORD_COUNT_SQL),
    "distinct_lines": (words.distinct_lines, words.DISTINCT_LINES_SQL),
    "repeated_lines": (words.repeated_lines, words.REPEATED_LINES_SQL),
    "word_tokens": (words.word_tokens, words.WORD_TOKENS_SQL),
    "lines_containing_terms": (words.lines_containing_terms, words.LINES_CONTAINING_TERMS_SQL),
    "word_count_per_file": (words.word_count_per_file, words.WORD_COUNT_PER_FILE_SQL),
    "hello_lines_per_file": (words.hello_lines_per_file, words.HELLO_LINES_PER_FILE_SQL),
    "word_count_distinct_lines": (words.word_count_distinct_lines, words.WORD_COUNT_DISTINCT_LINES_SQL),
    "word_count_space": (words.word_count_space, words.WORD_COUNT_SPACE_SQL),
    "documents_distinct_lines": (words.documents_distinct_lines, words.DOCUMENTS_DISTINCT_LINES_SQL),
    "documents_lines_containing": (words.documents_lines_containing, words.DOCUMENTS_LINES_CONTAINING_SQL),
    "traffic_records": (traffic.traffic_records, traffic.TRAFFIC_RECORDS_SQL),
    "traffic_totals": (traffic.traffic_totals, traffic.TRAFFIC_TOTALS_SQL),
    "traffic_totals_routed": (traffic.traffic_totals_routed, traffic.TRAFFIC_TOTALS_ROUTED_SQL),
    "traffic_totals_distinct_lines": (traffic.traffic_totals_distinct_lines,
                                      traffic.TRAFFIC_TOTALS_DISTINCT_LINES_SQL),
    "traffic_bucket_summary": (traffic.traffic_bucket_summary, traffic.TRAFFIC_BUCKET_SUMMARY_SQL),
    "traffic_file_summary": (traffic.traffic_file_summary, traffic.TRAFFIC_FILE_SUMMARY_SQL),
    "int_pairs": (pairs.int_pairs, pairs.INT_PAIRS_SQL),
    "max_value_per_key": (pairs.max_value_per_key, pairs.MAX_VALUE_PER_KEY_SQL),
    "max_value_per_key_sorted": (pairs.max_value_per_key_sorted, pairs.MAX_VALUE_PER_KEY_SQL),
    "sorted_distinct_pairs": (pairs.sorted_distinct_pairs, pairs.SORTED_DISTINCT_PAIRS_SQL),
    "kin_edges_space": (kin.kin_edges_space, kin.KIN_EDGES_SPACE_SQL),
    "kin_edges_tab": (kin.kin_edges_tab, kin.KIN_EDGES_TAB_SQL),
    "grandparents_space": (kin.grandparents_space, kin.GRANDPARENTS_SPACE_SQL),
    "grandparents_tab": (kin.grandparents_tab, kin.GRANDPARENTS_TAB_SQL),
    "grandparents_distinct": (kin.grandparents_distinct, kin.GRANDPARENTS_DISTINCT_SQL),
    "great_grandparents": (kin.great_grandparents, kin.GREAT_GRANDPARENTS_SQL),
    "plant_records": (plants.plant_records, plants.PLANT_RECORDS_SQL),
    "lines_without_terms": (plants.lines_without_terms, plants.LINES_WITHOUT_TERMS_SQL),
    "factory_address_join": (plants.factory_address_join, plants.FACTORY_ADDRESS_JOIN_SQL),
    "factory_count_per_address": (plants.factory_count_per_address,
                                  plants.FACTORY_COUNT_PER_ADDRESS_SQL),
    "word_count_top": (words.word_count_top, words.WORD_COUNT_TOP_SQL),
    "plant_unlinked_records": (plants.plant_unlinked_records, plants.PLANT_UNLINKED_RECORDS_SQL),
    "traffic_hourly_totals": (traffic.traffic_hourly_totals, traffic.TRAFFIC_HOURLY_TOTALS_SQL),
    "traffic_late_lines": (traffic.traffic_late_lines, traffic.TRAFFIC_LATE_LINES_SQL),
    "traffic_sessions": (activity.traffic_sessions, activity.TRAFFIC_SESSIONS_SQL),
    "traffic_previous_record": (activity.traffic_previous_record, activity.TRAFFIC_PREVIOUS_RECORD_SQL),
    "traffic_session_overlaps": (activity.traffic_session_overlaps, activity.TRAFFIC_SESSION_OVERLAPS_SQL),
    "traffic_concurrent_phones": (activity.traffic_concurrent_phones, activity.TRAFFIC_CONCURRENT_PHONES_SQL),
    "traffic_totals_cube": (activity.traffic_totals_cube, activity.TRAFFIC_TOTALS_CUBE_SQL),
    "word_top_per_file": (words.word_top_per_file, words.WORD_TOP_PER_FILE_SQL),
    "kin_cycles": (kin.kin_cycles, kin.KIN_CYCLES_SQL),
    "folder_sizes": (files.tree_folder_sizes, files.FOLDER_SIZES_SQL),
    "file_duplicates": (files.tree_duplicates, files.FILE_DUPLICATES_SQL),
    "file_inventory": (files.file_inventory, files.FILE_INVENTORY_SQL),
    "file_load": (files.file_load, files.FILE_LOAD_SQL),
    "sequence_file_write": (files.sequence_file_write, files.SEQUENCE_FILE_WRITE_SQL),
}

FOLDERS = ["sf0.01", "odd"]


def _folder(data_dir, name):
    path = os.path.join(data_dir, name)
    if not os.path.isdir(path):
        pytest.skip(f"no data folder {name}")
    return path


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{folder}/{name}'")
    return con


def _norm(value):
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _multiset(rows):
    return Counter(tuple(_norm(v) for v in row) for row in rows)


@pytest.mark.parametrize("folder_name", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_dir, folder_name, name):
    folder = _folder(data_dir, folder_name)
    query, sql = CASES[name]
    got = _multiset(query(spark, folder).collect())
    expected = _multiset(_duck(folder).execute(sql).fetchall())
    assert got == expected


def test_sorted_outputs_are_in_order(spark, data_dir):
    folder = _folder(data_dir, "sf0.01")
    counted = [r.word.encode("utf-8") for r in words.word_count(spark, folder).collect()]
    assert counted == sorted(counted)
    pairs_sorted = [(r.k, r.v) for r in pairs.sorted_distinct_pairs(spark, folder).collect()]
    assert pairs_sorted == sorted(pairs_sorted)


def test_approximate_distinct_counts(spark, data_dir):
    folder = _folder(data_dir, "sf0.01")
    exact_words = words.word_count(spark, folder).count()
    est_words = words.approx_distinct_words(spark, folder).first()[0]
    assert abs(est_words - exact_words) <= 0.05 * exact_words
    exact_phones = traffic.traffic_totals(spark, folder).count()
    est_phones = traffic.approx_distinct_phones(spark, folder).first()[0]
    assert abs(est_phones - exact_phones) <= 0.05 * exact_phones


def test_heavy_words_bounds(spark, data_dir):
    folder = _folder(data_dir, "sf0.01")
    exact = {r.word: r["count"] for r in words.word_count(spark, folder).collect()}
    n = sum(exact.values())
    got = {r.word: r.count_estimate for r in words.approx_heavy_words(spark, folder).collect()}
    assert {w for w, c in exact.items() if c >= 0.001 * n} <= set(got)
    for word, est in got.items():
        assert exact[word] >= 0.0005 * n
        assert exact[word] <= est <= exact[word] + 0.0005 * n


def test_ancestor_closure_laws(spark, data_dir):
    folder = _folder(data_dir, "sf0.01")
    closure = {(r.descendant, r.ancestor): r.generations
               for r in kin.ancestors_closure(spark, folder).collect()}
    edges = {tuple(r) for r in kin.kin_edges_space(spark, folder).collect()}
    assert {p for p, g in closure.items() if g == 1} == edges
    two = {tuple(r) for r in kin.grandparents_distinct(spark, folder).collect()}
    assert {p for p, g in closure.items() if g == 2} == two - edges
    # Every chain of length g+1 from a pair at generation g reaches a pair of generation <= g+1.
    parents = {}
    for child, parent in edges:
        parents.setdefault(child, set()).add(parent)
    for (d, a), g in closure.items():
        for p in parents.get(a, ()):
            assert closure[(d, p)] <= g + 1
