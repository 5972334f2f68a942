"""Corpus operators on small rows that the tests make up."""

import base64
import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from keyline.llm import langid, mixing, packing, quality, secrets, toxicity, urls, warc
from keyline.llm.storage import possible_matches
from keyline.session import fresh_dir

ODD_TEXTS = [None, "", " \n\t", "x", "word " * 3000, "naïve café \U0001f600 text", "same", "same"]


def documents(spark, texts, source="s"):
    rows = [(i, t, source, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long")


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ODD_TEXTS + ["a  b\n\n c <|endoftext|> it's 12,5 % ", "z" * 5000] + [f"text {i} " * i for i in range(40)]
    pieces = packing.pack_documents(documents(spark, texts), path, length=256, part=64).collect()
    ids = [[*e.ids, 0] for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    covered = {i: [] for i in range(len(texts))}
    sequences = {}
    for p in pieces:
        part = np.array(ids[p.doc_id][p.start:p.start + p.length], "<u4")
        assert len(part) == p.length and zlib.crc32(part) == p.ids_crc32 and p.doc_tokens == len(ids[p.doc_id])
        covered[p.doc_id].append((p.start, p.length))
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for spans, size in ((*covered.items(),) and [(covered[i], len(ids[i])) for i in covered]) + [(s, None) for s in sequences.values()]:
        at = 0
        for start, length in sorted(spans):
            assert start == at
            at += length
        assert at == size if size else at <= 256
    assert packing.pack_documents(documents(spark, []), path).count() == 0


def test_packing_of_a_long_blank_run(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "a" + " " * 2_000_000 + "b"
    ids = np.array([*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 0], "<u4")
    pieces = packing.pack_documents(documents(spark, [text, "short"]), path).filter("doc_id = 0").collect()
    assert sum(p.length for p in pieces) == len(ids) and {p.doc_tokens for p in pieces} == {len(ids)}
    assert all(zlib.crc32(ids[p.start:p.start + p.length]) == p.ids_crc32 for p in pieces)


def test_mix_comes_near_targets(spark):
    rows = [(i, " ".join(["w"] * (i * 37 % 90 + 1)), s, 0) for i, s in enumerate(["a", "b", None, "c"] * 300)]
    rows += [(5000, None, "a", 0), (5001, "", None, 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, size long")
    mix = mixing.mix_sources(table, group_rows=50).join(table.select("doc_id", "source"), "doc_id")
    found = mix.collect()
    assert len(found) == len(rows)
    total = sum(r.size for r in found)
    by_source = {r.source: [x for x in found if x.source == r.source] for r in found}
    assert abs(sum(v[0].target for v in by_source.values()) - 1.5 * total) < 1e-6 * total
    for own in by_source.values():
        assert own[0].target <= 2 * own[0].source_size and abs(sum(r.taken for r in own) - own[0].target) <= 91
    assert all(r.taken <= 2 * r.size and r.taken == r.copies * r.size for r in found)
    again = mixing.mix_sources(table, group_rows=50).collect()
    assert {r.doc_id: r.taken for r in again} == {r.doc_id: r.taken for r in found}
    assert mixing.mix_sources(table.limit(0)).count() == 0


def test_toxicity_finds_learned_insults(spark):
    # "grobnik" is a made-up insult for this test.
    texts = [f"the river {i} runs past hill {i * 7 % 13} and wood" + (" you grobnik" if i % 4 == 0 else " to town")
             for i in range(400)]
    table = documents(spark, texts).withColumn("toxic", (F.col("doc_id") % 4 == 0).cast("int"))
    model = toxicity.train_toxicity(table.filter("doc_id < 300"))
    scored = toxicity.score_toxicity(table.filter("doc_id >= 300"), model).collect()
    assert sum((r.score >= 0.5) == (r.toxic == 1) for r in scored) >= 0.97 * len(scored)
    odd = toxicity.score_toxicity(documents(spark, ODD_TEXTS), model).collect()
    assert len(odd) == len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in odd)
    assert len(toxicity.train_toxicity(table.limit(0)).words) == 0
    clashing = toxicity.score_toxicity(table.withColumns({"score": F.lit("x"), "score_ratio": F.lit(1)}), model)
    assert clashing.count() == 400 and clashing.columns.count("score") == 1


def test_toxicity_finds_few_insults_in_long_texts(spark):
    # All words are made up for the test: random syllables, and "grobnik" as an insult.
    draw = np.random.default_rng(5)
    syllables = ["ba", "do", "ke", "lu", "mi", "no", "ra", "si", "tu", "ve", "grob", "nik"]
    texts = []
    for i in range(600):
        words = ["".join(w) for w in draw.choice(syllables, (draw.integers(100, 900), 3))]
        for at in draw.integers(0, len(words), 3 if i % 6 == 0 else 0):
            words[at] = "Grobnik!"
        texts.append(" ".join(words))
    table = documents(spark, texts).withColumn("toxic", (F.col("doc_id") % 6 == 0).cast("int"))
    model = toxicity.train_toxicity(table.filter("doc_id < 400"))
    scored = toxicity.score_toxicity(table.filter("doc_id >= 400"), model).collect()
    assert sum((r.score >= 0.5) == (r.toxic == 1) for r in scored) >= 0.97 * len(scored)


def test_toxicity_tables_grow_with_the_texts(spark):
    # Made-up words, each in four toxic texts: every one of them must be kept.
    rows = spark.range(160_000).select(
        F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("toxic"),
        F.concat(F.lit("w"), F.col("id") % 2, F.lit("x"), F.floor(F.col("id") / 8)).alias("text"))
    assert len(toxicity.learn_words(rows, 2.0).words) == 20_000


def test_word_evidence_is_that_of_two_kneser_ney_models(spark):
    # Texts made up for the test; the probabilities are computed here word by word.
    draw, rows = np.random.default_rng(8), []
    for i in range(300):
        words = [f"w{int(w)}" for w in draw.geometric(0.05, draw.integers(1, 30))] + ["grobnik"] * (i % 3 == 0)
        rows.append((" ".join(words), int(i % 3 == 0)))
    counts, before = {0: {}, 1: {}}, {}
    for text, toxic in rows:
        words = text.split()
        for word in set(words):
            counts[toxic][word] = counts[toxic].get(word, 0) + 1
        for last, word in zip(words, words[1:]):
            before.setdefault(word, set()).add(last)
    vocabulary, pairs = {*counts[0], *counts[1]}, sum(map(len, before.values()))
    expected = []
    for word in vocabulary:
        shared = (len(before.get(word, ())) + 0.5) / (pairs + len(vocabulary) / 2 + 1)
        likelihood = []
        for c in (1, 0):
            texts = sum(counts[c].values())
            freed = sum(min(n, 2) for n in counts[c].values()) / texts
            likelihood.append((max(counts[c].get(word, 0) - 2, 0) / texts + freed * shared) / freed)
        expected.append(likelihood[0] / likelihood[1] - 1)
    model = toxicity.learn_words(spark.createDataFrame(rows, "text string, toxic int").repartition(4), 2.0)
    assert np.allclose(np.sort(model.evidence), np.sort([e for e in expected if e > 1e-9]), rtol=1e-5)


def test_rows_without_a_match_are_left_out_before_a_join(spark):
    keys = spark.range(0, 40_000, 8).toDF("id")
    kept = possible_matches(spark.range(40_000), keys, "id")
    assert kept.join(keys, "id").count() == 5_000 and kept.count() < 5_100
    assert possible_matches(keys, keys.limit(0), "id").count() == 0


def test_warc_round_trip(spark):
    pages = [(1, "http://a.example/", "<p>one</p>"), (2, None, None), (3, "u", ""), (4, "u\r\nv", "<p>one</p>"),
             (9, "ü", "café\r\n\r\nContent-Length: 3")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    folder = fresh_dir(spark, "warc")
    index = warc.archive_pages(table, folder)
    found = {int(r.record_id.split(":")[-1]): r for r in warc.read_records(index, folder).collect()}
    assert {i: (r.record_type, r.payload_bytes, r.refers_to) for i, r in found.items()} == {
        1: ("response", 10, None), 2: ("response", 0, None), 3: ("revisit", 0, "urn:page:2"),
        4: ("revisit", 10, "urn:page:1"), 9: ("response", 26, None)}
    assert bytes(found[9].payload).decode() == pages[4][2]
    assert all(r.payload_digest == warc.payload_digest((dict((p[0], p[2]) for p in pages)[i] or "").encode())
               for i, r in found.items())
    files, path = warc.open_folder(folder)
    for name in {r.bundle for r in index.collect()}:
        with files.open_input_file(f"{path}/{name}") as source:
            frames = warc.read_seek_table(lambda at, n: source.read_at(n, at), source.size())
        assert frames[0][0] == 0
    assert warc.archive_pages(table.limit(0), fresh_dir(spark, "warc")).count() == 0


def test_warc_of_repeated_and_missing_ids(spark):
    pages = [(1, "u", "p"), (2, "u", "p"), (2, "u", "p"), (2, "u", "other"), (None, "u", "p"), (None, "u", "q")]
    folder = fresh_dir(spark, "warc")
    index = warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    found = warc.read_records(index, folder, task_bytes=50)
    assert found.rdd.getNumPartitions() > 1
    assert Counter((r.record_id[9:], r.record_type, r.refers_to) for r in found.collect()) == {
        ("1", "response", None): 1, ("2", "revisit", "urn:page:1"): 2, ("2", "response", None): 1,
        ("null", "response", None): 2}


def test_languages_held_out(spark):
    kinds = {"xa": "bado kede lumo ", "xb": "striph wendth koarg ", "xc": "éàu èlié où "}
    rows = [(i, " ".join(np.random.default_rng(i).permutation((text * 20).split())), lang, 0)
            for i in range(90) for lang, text in [list(kinds.items())[i % 3]]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, size long")
    network = langid.train_languages(table.filter("doc_id < 60"), steps=150)
    found = langid.identify_languages(table.filter("doc_id >= 60"), network).collect()
    assert all(r.lang == r.lang_pred for r in found)
    odd = langid.identify_languages(documents(spark, [None, "", "12 !", "bado"]), network).collect()
    assert [r.lang_pred for r in odd][:3] == ["und"] * 3 and odd[3].lang_pred in kinds
    assert langid.train_languages(table.limit(0)) is None
    clashing = table.withColumns({"score": F.lit("x"), "lang_pred": F.lit(1), "_lettered": F.lit("y")})
    again = langid.identify_languages(clashing, network)
    assert again.filter("lang = lang_pred AND score > 0.5 AND _lettered = 'y'").count() == 90


def test_url_rules_and_verdicts(spark):
    pages = [(1, "http://A.Casino-King.example/en/7", 0), (2, "https://x.org/de/", 0), (3, "http://org", 0), (4, None, 0),
             (5, "no host", 0), (6, "http://www.example.org/es/5?q=/x", 0), (7, "https://library.example/en/3", 0)]
    table = spark.createDataFrame(pages, "page_id long, url string, host int")
    rules = {"org/": "allow", "example.org/es/": "block"}
    found = {r.page_id: r for r in urls.filter_urls(table, urls.train_urls(urls.labelled_urls(spark)), rules=rules).collect()}
    assert (found[1].host, found[1].path, found[1].rule, found[1].verdict) == ("a.casino-king.example", "/en/7", None, "block")
    assert (found[2].rule, found[2].verdict) == ("org/", "allow") and found[3].rule is None
    assert (found[4].host, found[4].path) == (found[5].host, found[5].path) == ("", "")
    assert (found[6].rule, found[6].verdict) == ("example.org/es/", "block") and found[7].verdict == "allow"


# Made up for the test; none of these names is among the built-in examples.
UNWANTED_HOSTS = """bestcasino lucky-poker-night cheapviagra onlinepharmacy-pills livesexcams clicktrack-ads
replica-rolex-bags keygens-warez linkfarm-backlinks sportsbet-odds payday-loan-cash""".split()
HARMLESS_HOSTS = """pillsbury free-software farm-links betterhealth readability adelaide-university
shadows-theatre scunthorpe-news classicalmusic soundtrack-reviews spinach-recipes popular-mechanics essexpolice
bookshop kxqzvw""".split()


def test_url_model_on_unseen_hosts(spark):
    rows = [(f"https://www.{h}.test/en/{i}", label) for label, hosts in (("block", UNWANTED_HOSTS), ("allow", HARMLESS_HOSTS))
            for i, h in enumerate(hosts)]
    table = spark.createDataFrame(rows, "url string, expected string")
    judged = urls.filter_urls(table, urls.train_urls(urls.labelled_urls(spark)), rules={})
    assert judged.filter("verdict = expected").count() >= 0.9 * len(rows)
    assert "Python" not in judged._jdf.queryExecution().optimizedPlan().toString()


def test_url_model_from_own_labels(spark):
    # "zorblat" is a made-up word that only unwanted hosts of this test hold.
    own = spark.createDataFrame([(f"http://{w}{i}.test/", float(w == "zorblat")) for w in ("zorblat", "meadow", "harbour")
                                 for i in range(20)], "url string, blocked double")
    pages = spark.createDataFrame([("http://my-zorblat.test/",), ("http://casino.test/",)], "url string")
    judged = urls.filter_urls(pages, urls.train_urls(own), rules={}).collect()
    assert [r.verdict for r in judged] == ["block", "allow"]


def test_secret_spans(spark):
    # All credentials here are made up for the test.
    texts = [None, "", "\U0001f600 Password: 'abc123' x", "token=ab secret=longer1", "AKIA" + "Z" * 16 + " AKIAX",
             "id " + "0123456789abcdef" * 2, "see kJ8sPq2ZxVb7LmN4tRw9YcD3 now", "get_user_account_by_identifier"]
    words = spark.createDataFrame([("ordinary",), ("documentation",)], "word string")
    ratios = secrets.train_random_strings(secrets.sample_strings(spark, words))
    found = secrets.find_secrets(documents(spark, texts), ratios)
    spans = found.select(secrets.span_text(F.col("secrets")), secrets.redact(F.col("text"), F.col("secrets"))).collect()
    assert [s[0] for s in spans] == ["", "", "assign:2:19", "assign:9:23", "access:0:20", "hex:3:35", "random:4:28", ""]
    assert spans[3][1] == "token=ab [secret]" and spans[6][1] == "see [secret] now" and spans[0][1] is None


def test_random_strings_differ_from_names_of_unseen_words(spark):
    ratios = secrets.train_random_strings(secrets.sample_strings(spark, spark.createDataFrame([], "word string")))
    words = "weather station employee invoice shipping replica quarterly forecast worker payment".split()
    threes = list(zip(words, words[3:] + words[:3], words[7:] + words[:7]))
    names = [style(t) for t in threes for style in (
        "_".join, "/".join, "-".join, lambda t: "_".join(t).upper(), lambda t: t[0] + t[1].title() + t[2].title())]
    names = [n for n in names if len(n) >= 20]
    # Made up for the test: digests of small numbers stand for random keys.
    keys = [base64.b64encode(hashlib.md5(b"%d" % i).digest()).decode()[:22] for i in range(50)]
    found = {r.text: len(r.secrets) for r in secrets.find_secrets(documents(spark, names + keys), ratios).collect()}
    assert [n for n in names if found[n]] == [] and all(found[k] == 1 for k in keys)


def test_mixing_stage_keeps_repeated_and_missing_ids_apart(spark):
    rows = [(1, "a b c", "x"), (1, "d e f g", "x"), (None, "h i", "x"), (None, None, None), (2, "j k", "y"), (3, "", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = Counter(map(tuple, corpus_pipeline.mix(spark, docs, "").collect()))
    assert set(mixed) <= set(rows) and max(mixed.values()) <= 2
    assert mixed[(None, None, None)] == mixed[(3, "", "y")] == 1


def test_near_copies_stage_keeps_one_of_each_group(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(1, long, "x"), (2, long + " end", "x"), (2, "another text of its own", "x"), (None, "no id here", "y"),
            (None, None, "y"), (3, "said twice", "y"), (3, "said twice", "y"), (4, "", "z"), (5, "", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = Counter(map(tuple, corpus_pipeline.drop_near_copies(spark, docs, "").collect()))
    assert kept == Counter(r for r in set(rows) if r != rows[1])


def test_statistics_against_plain_python(spark):
    texts = ODD_TEXTS + ["a b c a b c a b c", "x\nx\n\nx y\n#|<", "one two three four one two three", "A! b? " * 9]
    for row in quality.text_statistics(documents(spark, texts)).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        runs = list(zip(words, words[1:], words[2:]))
        covered = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(3)} if len(runs) < 99 else set(range(len(words)))
        lines = [line for line in (row.text or "").split("\n") if line.strip(" \t\n\x0b\f\r")]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines, row.n_symbols) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)),
            len(re.findall(r"[#*$%&|<>]", row.text or "")))


def test_decision_list_learns_a_threshold(spark):
    texts = [("good words without marks %d " % i) * 2 if i % 3 else ("bad *** text ### %d" % i) for i in range(300)]
    table = quality.text_statistics(documents(spark, texts).withColumn("quality", (F.col("doc_id") % 3 != 0).cast("int")))
    rules = quality.learn_rules(table)
    assert rules and table.filter(quality.decide(rules) != (F.col("quality") == 1)).count() == 0
    assert quality.learn_rules(table.limit(0)) == []
