"""Operators that compare documents with each other, against plain restatements on built rows."""

from __future__ import annotations

import random
import re

import corpus_pipeline
import pytest
from txnlens.llm import decontamination, fingerprints, line_dedup, mixing, near_dedup
from txnlens.workspace import shared_dir

WORDS = [f"w{i}" for i in range(400)]


@pytest.fixture(scope="module")
def rows() -> list[tuple[int | None, str | None]]:
    """Random texts, exact and near copies, shared lines, and odd rows; all invented for these tests."""
    choose = random.Random(5)
    sentence = lambda n: " ".join(choose.choices(WORDS, k=n))
    texts = ["\n".join(sentence(choose.randint(3, 40)) + "." for _ in range(choose.randint(1, 5))) for _ in range(60)]
    texts += [texts[0]] * 12 + [texts[1] + " more"] * 2
    for _ in range(30):
        words = texts[2].split(" ")
        words[choose.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts = [t + "\n  Shared LINE " * (i % 3 == 0) for i, t in enumerate(texts)]
    return [*enumerate(texts), (500, None), (501, ""), (502, "\n"), (503, "two words"), (504, "two words"), (505, "É " * 3000)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    shared_dir(spark)
    return spark.createDataFrame([(i, t, "en", "s", 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")


def test_near_duplicate_groups_equal_all_pairs(rows, docs):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[a : a + 5]) for a in range(max(1, len(words) - 4))} if words else set()
    smallest = {i: i for i in sets}
    for _ in range(5):
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicate_groups(docs).collect()}
    assert found == {i: (len(s), smallest[i]) for i, s in sets.items()}


def test_block_comparison_in_small_blocks(docs, monkeypatch):
    whole = {r.doc_id: r.component_id for r in near_dedup.near_duplicate_groups(docs).collect()}
    monkeypatch.setattr(near_dedup, "HUB_ROUNDS", 0)
    monkeypatch.setattr(near_dedup, "BLOCK", 500)
    assert {r.doc_id: r.component_id for r in near_dedup.near_duplicate_groups(docs).collect()} == whole


def test_repeated_lines(rows, docs):
    keys = lambda text: [line.strip(" \t\n\v\f\r").lower() for line in (text or "").split("\n")]
    counts: dict[str, int] = {}
    for _, text in rows:
        for key in set(keys(text)):
            counts[key] = counts.get(key, 0) + 1
    for found in line_dedup.drop_repeated_lines(docs).collect():
        text = dict(rows)[found.doc_id] or ""
        kept = [line for line, key in zip(text.split("\n"), keys(text)) if not key or counts[key] < 10]
        assert (found.text, found.n_lines) == ("\n".join(kept), len(keys(text)))
        assert sum(run.length for run in found.kept) == len(kept)


def test_first_occurrence_can_stay(spark):
    docs = spark.createDataFrame([(i, f"same\nown {i}") for i in range(12)], "doc_id long, text string")
    left = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs, keep_first=True).collect()}
    assert left == {0: "same\nown 0", **{i: f"own {i}" for i in range(1, 12)}}


def test_lines_are_hashed_in_one_pass(spark):
    passed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            passed.add(batch.num_rows)
            yield batch

    docs = spark.createDataFrame([(i, f"same\nown {i}") for i in range(20)], "doc_id long, text string")
    left = line_dedup.drop_repeated_lines(docs.mapInArrow(count, docs.schema)).collect()
    assert sorted((r.doc_id, r.text) for r in left) == [(i, f"own {i}") for i in range(20)]
    assert passed.value == 2 * 20  # once for the hashes and once for the texts that are returned


def test_contamination_equals_window_search(spark, rows, docs):
    items = [(1, " ".join(rows[3][1].split()[:20])), (2, " ".join(rows[3][1].split()[:14])), (3, "Two, words!"), (4, None), (5, "unseen " * 20), (None, "changed")]
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower().replace("é", "É"))
    windows = [(i, words(t)[a : a + 13]) for i, t in items for a in range(max(1, len(words(t)) - 12)) if words(t)]
    for found in decontamination.find_contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect():
        text, hit, ids = words(dict(rows)[found.doc_id]), set(), set()
        for i, window in windows:
            for a in range(len(text) - len(window) + 1):
                if text[a : a + len(window)] == window:
                    hit |= set(range(a, a + len(window)))
                    ids |= {str(i)} if i is not None else set()
        assert (found.n_words, found.n_hit, found["items"]) == (len(text), len(hit), sorted(ids))


def test_fingerprints(rows, docs):
    texts, order = dict(rows), sorted((i for i, _ in rows), reverse=True)
    found = {r.doc_id: r for r in fingerprints.compare_with_edits(docs).collect()}
    for i, after in zip(order, order[1:] + order[:1]):
        text, following = texts[i] or "", texts[after] or ""
        third = len(text) // 3
        assert found[i].edited == text[: len(text) - third] + following[:third]
        assert (found[i].near_next == 1) == (text == following)
    assert len({r.fingerprint for r in found.values()}) == len({t or "" for t in texts.values()})


def test_changed_paragraphs_are_located(spark):
    row = spark.createDataFrame([("a.\nb. c.\n\nd", "a.\nb. x.\n\nd")], "a string, b string")
    marks = row.select(fingerprints.fingerprint(row.a).alias("a"), fingerprints.fingerprint(row.b).alias("b"))
    assert [tuple(p) for p in marks.select(fingerprints.changed_paragraphs(marks.a, marks.b)).first()[0]] == [(0, 1)]


def test_budget_flows_to_siblings_first(spark):
    leaves = [("d1", "x", "small", 10), ("d1", "x", "large", 1000), ("d1", "y", "other", 1000), ("d2", "z", "last", 1000)]
    table = spark.createDataFrame(leaves, "domain string, lang string, source string, tokens long")
    shares = {r.source: r.share for r in mixing.source_budgets(table, 800.0, {}, 1).collect()}
    assert shares == pytest.approx({"small": 10, "large": 190, "other": 200, "last": 400})


def test_mixture_spends_its_budget(docs):
    mixture = mixing.mix_sources(docs.withColumn("domain", mixing.text_form(docs.text)), budget=3000.0).collect()
    spent = sum(r.n_tokens * r.epochs + r.part for r in mixture)
    assert len(mixture) == docs.count() and 2998 <= spent <= 3000
    assert mixing.mix_sources(docs.limit(0).withColumn("domain", mixing.text_form(docs.text))).count() == 0


def test_pipeline_stages(spark, rows, docs):
    columns = docs.columns
    known = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert {r.doc_id for r in known.collect()} == {i for i, t in rows if re.search("[^\\W\\d_]", t or "")}
    one_each = corpus_pipeline.keep_one_of_each_group(spark, corpus_pipeline.drop_repeated_lines(spark, docs, ""), "")
    assert one_each.columns == columns and one_each.where("doc_id IN (503, 504)").count() == 1
    assert corpus_pipeline.mix_to_weights(spark, one_each, "").columns == [*columns, "epochs", "part"]
    for stage in (corpus_pipeline.keep_known_languages, corpus_pipeline.drop_repeated_lines, corpus_pipeline.keep_one_of_each_group):
        assert stage(spark, docs.limit(0), "").count() == 0


def test_one_of_many_copies_keeps_its_text(spark, docs):
    text = "\n".join(" ".join(WORDS[a : a + 9]) for a in (0, 9, 18))
    copies = spark.createDataFrame([(i, text, "en", "s", len(text)) for i in range(15)], docs.schema)
    left = corpus_pipeline.keep_one_of_each_group(spark, corpus_pipeline.drop_repeated_lines(spark, copies, ""), "")
    assert [(r.doc_id, r.text, r.n_chars) for r in left.collect()] == [(0, text, len(text))]


def test_copies_are_removed_by_row(spark, docs):
    text, other = " ".join(WORDS[:40]), " ".join(WORDS[50:90])
    rows = [(1, text), (2, text + " more"), (2, other), (3, WORDS[7]), (3, WORDS[7]), (None, text), (None, text)]
    repeated = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], docs.schema)
    left = [(r.doc_id, r.text) for r in corpus_pipeline.keep_one_of_each_group(spark, repeated, "").collect()]
    assert sorted(left, key=str) == sorted([(1, text), (2, other), (3, WORDS[7]), (None, text), (None, text)], key=str)


def test_documents_stay_where_no_language_is_known(spark, docs):
    unlabelled = spark.createDataFrame([(1, "some words", None, "s", 10), (2, "12 !", None, "s", 4), (3, None, None, "s", 0), (4, "é", None, "s", 1)], docs.schema)
    left = corpus_pipeline.keep_known_languages(spark, unlabelled, "")
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [1, 4]


def test_edits_in_one_long_sentence_leave_likeness(spark):
    choose = random.Random(6)
    words = choose.choices(["river", "runs", "north", "the", "old", "stone", "wall", "turns"], k=300)
    texts = [" ".join(words), " ".join(words[:200]), " ".join(["new", "start", *words]), "same " * 300, "same " * 200]
    frame = spark.createDataFrame([tuple(texts)], [f"t{i}" for i in range(5)])
    marks = [fingerprints.fingerprint(frame[f"t{i}"]) for i in range(5)]
    near = frame.select(*(fingerprints.likeness(marks[a], marks[b]).alias(f"n{a}{b}") for a, b in ((0, 1), (0, 2), (3, 4), (0, 3)))).first()
    assert near.n01 > 0.6 and near.n02 > 0.6 and near.n34 > 0.5 and near.n03 == 0
