"""Corpus operators on small made-up texts, odd rows included."""

import collections
import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from dropzone.llm import (credentials, decontamination, language_model, mixing, pairwise_quality, quality_rules, repeated_text,
                          simhash, toxicity, warc)
from dropzone.llm.components import connected_components
from dropzone.llm.labelled import labelled_sample
from dropzone.llm.rolling import PrefixHashes, merge_sorted

# The columns besides doc_id and text carry names that the operators use inside.
SCHEMA = "doc_id bigint, text string, source string, n_chars bigint, key string, spans string, `row` string, id string, start int"


def prose(seed: int, words: int) -> str:
    """Made-up words in random order."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnopqrstuvwxyzé") for _ in range(rng.randint(2, 9))) for _ in range(words))


def table(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, None if n % 4 == 3 else f"s{n % 3}", None if t is None else len(t), "k", "s", "r", "i", 1) for n, (i, t) in enumerate(zip(ids, texts))]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and blank texts, one very long text, repeated rows and ties."""
    base = prose(1, 120)
    texts = [base, base, None, "", " \n\t ", "one", "one two", base + " end", "a" * 3000, prose(2, 60_000), prose(3, 80), None]
    return table(spark, texts + [texts[0]], [*range(len(texts) - 1), None, 0]).cache()


OPERATORS = {
    "near-duplicates": lambda docs: simhash.near_duplicates(docs),
    "repeats": lambda docs: repeated_text.without_repeats(docs),
    "language model": lambda docs: language_model.score_texts(docs, F.lit(True)),
    "credentials": lambda docs: credentials.find_credentials(docs),
    "redaction": lambda docs: credentials.redact(docs, length_col="n_chars"),
    "rules": lambda docs: quality_rules.judge(docs),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_per_document_also_for_odd_and_empty_tables(odd, name):
    result = OPERATORS[name](odd)
    assert collections.Counter(r.doc_id for r in result.collect()) == collections.Counter(r.doc_id for r in odd.collect())
    assert OPERATORS[name](odd.limit(0)).count() == 0


def test_connected_components_match_union_find(spark):
    rng = random.Random(4)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(n, n + 1) for n in range(1000, 1100)] + [(7, 7)]
    parent = {n: n for link in links for n in link}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    linked = {n for a, b in links if a != b for n in (a, b)}
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {(r.node, r.component) for r in found} == {(n, root(n)) for n in linked} and len(found) == len(linked)


def test_near_duplicates_match_all_pairs(spark):
    base = prose(5, 400).split()
    texts = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in range(0, 400, 5)] + [prose(s, 50) for s in range(20)]
    docs = table(spark, texts)
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = [simhash.fingerprint(t.encode()) % 2**64 for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        component = [min(component[j] for j in range(len(texts)) if bin(prints[i] ^ prints[j]).count("1") <= 2) for i in range(len(texts))]
    assert [found[i].component_id for i in range(len(texts))] == component
    assert len(set(component)) < len(texts) - 20


def test_anchor_meets_every_close_pair(spark):
    rng = random.Random(6)
    words = [rng.getrandbits(64) for _ in range(40)] + [0, 2**63, 2**64 - 1]
    close = [(w, w ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64))) for w in words]
    pairs = spark.createDataFrame([tuple(simhash._signed(x) for x in pair) for pair in close], "a bigint, b bigint")
    met = pairs.select(F.arrays_overlap(simhash.anchors(F.col("a"), 2), simhash.anchors(F.col("b"), 2)).alias("met"))
    assert all(r.met for r in met.collect())


def test_leaks_are_found_with_edits_and_clean_texts_are_not(spark):
    passage, other = prose(7, 30), prose(8, 30)
    edited = passage[:50] + "XY" + passage[53:90] + passage[91:]
    texts = [prose(9, 100) + " " + passage.upper().replace("É", "é") + " " + prose(10, 50), "x " + edited, other[:60], prose(11, 300), None, "", passage]
    benchmark = spark.createDataFrame([(1, passage), (2, other), (3, None), (4, "short"), (5, "")], "item_id bigint, text string")
    docs = table(spark, texts)
    found = {r.doc_id: r for r in decontamination.leaked_passages(docs, benchmark).collect()}
    assert set(found) == {0, 1, 6} and {r.item_id for r in found.values()} == {1}
    assert texts[0][found[0].start:found[0].end].lower() == passage and found[0].edits == 0 < found[1].edits <= 6
    assert {r.doc_id for r in decontamination.without_leaks(docs, benchmark).collect()} == {2, 3, 4, 5}
    assert decontamination.leaked_passages(docs, benchmark.limit(0)).count() == 0


def test_leaks_with_characters_inserted_near_the_start_are_found(spark):
    passage = prose(16, 40)[:70]
    edited = passage[:7] + "#" * 5 + passage[7:]
    docs = table(spark, ["~" * before + edited for before in range(20)])
    benchmark = spark.createDataFrame([(1, passage)], "item_id bigint, text string")
    found = decontamination.leaked_passages(docs, benchmark).collect()
    assert {r.doc_id for r in found} == set(range(20))


def brute_force_repeats(texts, size=repeated_text.LENGTH):
    seen = collections.Counter(t[i:i + size] for t in texts for i in range(len(t) - size + 1))
    return [bytes(b for at, b in enumerate(t) if not any(seen[t[i:i + size]] > 1 for i in range(max(0, at - size + 1), min(at, len(t) - size) + 1))) for t in texts]


@pytest.mark.parametrize("crowd", [repeated_text.CROWD, 1])
def test_repeated_strings_match_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeated_text, "CROWD", crowd)
    passage = prose(12, 60)
    texts = [prose(20 + i, 15 * i) + passage[i * 7:300 + i * 3] + prose(40 + i, 30) for i in range(8)]
    texts += [("line of text %d " % 3) * 40, "b" * 450, passage[:199], passage[:200], texts[3], None, ""]
    plain = [(t or "").encode() for t in texts]
    found = {r.doc_id: r for r in repeated_text.without_repeats(table(spark, texts)).collect()}
    assert [bytes(found[i].kept) for i in range(len(texts))] == brute_force_repeats(plain)
    assert all(found[i].n_bytes - len(found[i].kept) == sum(s.end - s.start for s in found[i].removed) for i in found)


def test_mergesort_orders_suffixes():
    data = np.frombuffer((b"banana bandana " * 9 + b"an")[::1], np.uint8)
    starts = np.arange(len(data) - 20)
    ordered = merge_sorted(PrefixHashes(data), starts, np.zeros(len(starts), int), 20)
    keys = [data[s:s + 20].tobytes() for s in ordered]
    assert keys == sorted(keys) and sorted(ordered) == list(starts)


def test_language_model_base_score_and_held_out_gain(spark):
    rng = random.Random(13)
    sentence = lambda: " ".join(f"{rng.choice(['the', 'a'])} {rng.choice(['cat', 'dog', 'Bird'])} {rng.choice(['runs', 'sleeps'])}" for _ in range(12))
    texts = [sentence() for _ in range(300)] + ["the unseen zebra", None]
    scores = {r.doc_id: r for r in language_model.score_texts(table(spark, texts), F.col("doc_id") < 200).collect()}
    words = [language_model.tokens((t or "").encode()) for t in texts]
    counts = collections.Counter(w for ws in words[:200] for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    for i, ws in enumerate(words):
        assert scores[i].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in ws))
        assert (scores[i].n_tokens, scores[i].n_known, scores[i].train_tokens) == (len(ws), sum(counts[w] > 0 for w in ws), total)
    held_out = range(200, 300)
    assert sum(scores[i].score for i in held_out) > sum(scores[i].base_score for i in held_out)


def test_language_model_learns_which_word_follows_which(spark, monkeypatch):
    monkeypatch.setattr(language_model, "MIN_BITS", 22)
    rng = random.Random(14)
    pairs = [(f"first{n}", f"second{n}") for n in range(30)]
    texts = [" ".join(" ".join(rng.choice(pairs)) for _ in range(40)) for _ in range(600)]
    right = " ".join(" ".join(pair) for pair in pairs)
    swapped = " ".join(f"{pairs[n][0]} {pairs[(n + 7) % 30][1]}" for n in range(30))
    scores = {r.doc_id: r for r in language_model.score_texts(table(spark, [*texts, right, swapped]), F.col("doc_id") < 600).collect()}
    assert scores[600].base_score == pytest.approx(scores[601].base_score)
    assert scores[600].score > scores[601].score + 10


def test_language_model_chances_add_up_to_one(spark, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON_WORDS", 20)
    words = sorted(set(prose(15, 60).split()))
    texts = [" ".join(random.Random(n).choices(words, range(1, len(words) + 1), k=50)) for n in range(80)]
    counts = language_model.word_counts(table(spark, texts).select(F.col("text").cast("binary"))).cache()
    vocabulary = language_model.fit_vocabulary(counts)
    model = language_model.Model(vocabulary)
    model.weights += np.random.default_rng(1).normal(size=model.weights.shape)
    before = vocabulary.look_up([b"some", b"words", b"before"])
    total, rare = 10 ** vocabulary.unseen, 0
    for row in counts.collect():
        codes = np.append(before, vocabulary.look_up([bytes(row.word)]))
        chance = model.chances(codes[3:], language_model.context_features(codes)[:, 3:])[0]
        total += row.n * np.exp(chance) * 10 ** vocabulary.shares[vocabulary.groups_of(codes[3:])[0]]
        rare += codes[3] < 0
    # Groups without any word keep a trace of the mass.
    assert rare > 10 and total == pytest.approx(1, abs=1e-3)


def test_credentials_base_spans_and_links(spark):
    # All of these credentials are made up for the test.
    key = "Ab3dEf6hIj9kLmN0pQrStUv4xYz1"
    texts = [f"é client_id=abcd1234 and {key} at https://db.example.com", f"only {key} here", "client_id=abcd1234 alone",
             "password: short token=token: abcdefghijkl API_KEY = 'x.y/z+1234'", "AKIAABCDEFGHIJKL " + "0a" * 20, f"client_id=abcd1234 {'far ' * 80}{key}"]
    spans = {r.doc_id: [(credentials.KINDS[s.kind], texts[r.doc_id][s.start:s.end]) for s in r.spans]
             for r in credentials.find_credentials(table(spark, texts)).collect()}
    assert [kind for kind, _ in spans[0]] == ["identifier", "key", "endpoint"] and spans[0][1][1] == key
    assert spans[1] == spans[2] == spans[5] == []
    assigned = [m[0] for m in re.finditer(credentials.ASSIGNMENT, texts[3]) if len(m[2]) >= 8]
    assert [text for _, text in spans[3]] == assigned
    assert [kind for kind, _ in spans[4]] == ["access", "hex"]
    links = ["See https://news.example.com/World/2024/ElectionResults and https://docs.example.com/Guide/v2/GettingStarted2024.",
             "account_id=Ab3dEf6hIj9kLmN0pQrStUv4xYz1", "https://a.example.com/x " * 50 + "login=somebody"]
    assert all(r.spans == [] for r in credentials.find_credentials(table(spark, links)).collect())
    clean = {r.doc_id: r for r in credentials.redact(table(spark, texts), length_col="n_chars").collect()}
    assert clean[4].text == "[redacted] [redacted]" and clean[4].n_chars == 21 and clean[1].text == texts[1]


def test_rules_reject_symbols_and_keep_prose(spark):
    texts = [prose(i, 80) for i in range(200, 300)] + [" | ".join(prose(i, 60).split()) for i in range(20)] + ["few words", "same words again " * 60]
    verdicts = {r.doc_id: r for r in quality_rules.judge(table(spark, texts)).collect()}
    assert all(verdicts[i].kept for i in range(100)) and not any(verdicts[i].kept for i in range(100, 122))
    assert verdicts[120].base_failed and verdicts[121].base_failed and not verdicts[100].base_failed
    assert verdicts[121].n_repeat_words == 180


def labelled(spark, texts, values, column):
    return table(spark, texts), spark.createDataFrame([*enumerate(values), (5, None), (None, 1)], f"doc_id bigint, {column} int")


def test_samples_are_chosen_among_the_documents_at_hand(spark):
    docs, labels = labelled(spark, [f"text {i}" for i in range(40)], [i % 2 for i in range(2000)], "quality")
    sample = labelled_sample(docs, labels, "doc_id", "text", "quality", 30).collect()
    assert len(sample) == 30 and all(r.label == r.id % 2 for r in sample)


def test_pairwise_quality_on_unseen_texts(spark):
    texts = [" | ".join(prose(i, 50).split()) if i % 5 == 0 else prose(i, 50) for i in range(300)]
    docs, labels = labelled(spark, texts, [int(i % 5 != 0) for i in range(200)], "quality")
    model = pairwise_quality.fit_quality(docs, labels)
    assert sum((model.score(t.encode()) >= 0.5) == (i % 5 != 0) for i, t in enumerate(texts[200:])) >= 98
    assert 0 <= model.score(b"") <= 1
    assert pairwise_quality.fit_quality(docs, labels.limit(0)).score(b"text") == 0.5


def test_quality_threshold_covers_all_labels(spark):
    texts = [" | ".join(prose(i, 50).split()) if i % 5 == 0 else prose(i, 50) for i in range(300)]
    docs, labels = labelled(spark, texts, [int(i % 5 != 0) for i in range(300)], "quality")
    model = pairwise_quality.fit_quality(docs, labels.where("doc_id is not null and quality is not null"), sample_size=30)
    margins = sorted(float(pairwise_quality.features(t.encode()) @ model.weights) for t in texts)
    assert margins[58] <= model.threshold <= margins[61]


def test_toxicity_on_unseen_texts(spark):
    texts = [prose(i, 40) + (" you Idiot, " if i % 4 == 0 else " ") + prose(i + 1000, 40) for i in range(500)]
    docs, labels = labelled(spark, texts, [int(i % 4 == 0) for i in range(400)], "toxic")
    model = toxicity.fit_toxicity(docs, labels)
    assert sum((model.score(t.encode()) >= 0.5) == (i % 4 == 0) for i, t in enumerate(texts[400:])) >= 98
    assert len(model.index) < 1000 and 0 <= model.score(b"") <= 1
    assert toxicity.fit_toxicity(docs, labels.limit(0)).score(b"text") == 0.5


def test_mixing_reaches_target_weights(spark, odd):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 6 == 0, "small").otherwise("large").alias("source"), F.lit("x").alias("copy"))
    copies = mixing.replicate(docs, mixing.repetition_rates(docs, "source", {"small": 3, "large": 1}), "source")
    counts = {r.source: r["count"] for r in copies.groupBy("source").count().collect()}
    assert counts["small"] == pytest.approx(4500, rel=0.06) and counts["large"] == pytest.approx(1500, rel=0.1)
    chances = collections.Counter(r["count"] for r in copies.where("source = 'small'").groupBy("doc_id").count().collect())
    assert 1 - sum(chances.values()) / 1000 == pytest.approx(math.exp(-4.5), abs=0.02) and copies.columns == docs.columns
    one = spark.createDataFrame([(1, None)], "doc_id int, source string")
    many = mixing.replicate(one, mixing.repetition_rates(one, "source", epochs=1000), "source").count()
    assert 850 < many < 1150
    assert mixing.replicate(odd, mixing.repetition_rates(odd, "source"), "source").columns == [*odd.columns, "copy"]
    assert mixing.replicate(odd.limit(0), mixing.repetition_rates(odd.limit(0), "source"), "source").count() == 0


def test_archives_round_trip_and_lookup(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 3)
    html = ["<p>" + "é" * 80, "tiny", "", None, "a\r\n\r\nWARC/1.1\r\n" * 20]
    rows = [(i, f"https://WWW.Site{i % 7}.example.com/p?q={i % 3}", html[i % 5], "x") for i in range(40)] + [(None, None, None, "x"), (99, "no url", "tiny", "x")]
    rows += [(i, "https://busy.example.com/", f"page {i}", "x") for i in range(100, 130)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, digest string")
    files = warc.write_index(warc.write_archives(pages, str(tmp_path / "w")), str(tmp_path / "w"))
    records = warc.look_up(files, pages, str(tmp_path / "w")).collect()
    found = {r.page_id: r for r in records}
    assert len(records) == len(rows) and found[None].payload_bytes == 0
    assert all(found[i].payload_digest == hashlib.sha256((text or "").encode()).hexdigest() for i, _, text, _ in rows)
    for i, _, text, _ in rows[:40]:
        first = i % 5 if i % 5 in (0, 4) and i >= 5 else None
        assert (found[i].payload_bytes, found[i].refers_to) == (len((text or "").encode()), first)
        assert found[i].record_type == ("response" if first is None else "revisit")
    urls = spark.createDataFrame([("http://www.site3.example.com/p?q=1",), ("http://none.example",), (None,)], "url string")
    here = {r.page_id for r in warc.look_up(files, urls, str(tmp_path / "w")).collect()}
    assert here == {None} | {i for i in range(40) if i % 7 == 3 and i % 3 == 1}
    empty = warc.write_index(warc.write_archives(pages.limit(0), str(tmp_path / "e")), str(tmp_path / "e"))
    assert warc.look_up(empty, pages, str(tmp_path / "e")).count() == 0
