"""Quality rules, the filter audit and whitening, against plain restatements on built rows."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from txnlens.llm import filter_audit, quality_rules, whitening

SPACE = r"\x20\x09-\x0D"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Random texts of few words, with copies, signs and odd white space; all invented for these tests."""
    choose = random.Random(8)
    words = ["the", "und", "Élan", "A", "$9", "x|y", "漢字", "WORD", "end.", "wow!"]
    made = ["".join(w + choose.choice([" ", " ", "\n", "\t ", " ", "\x85"]) for w in choose.choices(words, k=choose.choice([1, 3, 30, 60, 250]))) for _ in range(120)]
    prose = [" ".join(f"w{choose.randrange(400)}" if choose.random() < 0.7 else "the" for _ in range(n)) for n in (60, 60, 300, 300)]
    return [*made, *made[:20], *prose, "one two three one two three " * 20, None, "", " \n ", "long " * 70_000, "ab" * 600_000 + " cd"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Every third document has no language; one id stands twice with one text and once with another."""
    rows = [(i, t, ["de", "fr", None][i % 3], -1, "taken") for i, t in enumerate(texts)] + [(7, texts[7], "fr", -1, "taken"), (7, "other", "fr", -1, "taken"), (None, texts[7], "", -1, "taken")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words long, part string").repartition(5)


def words_of(text: str | None) -> list[str]:
    return re.findall(f"[^{SPACE}]+", text or "")


def test_counts_of_quality_rules(docs):
    for r in quality_rules.apply_quality_rules(docs.withColumn("whole", docs.text)).collect():
        text, words = r.whole or "", words_of(r.whole)
        runs: dict[tuple, list[int]] = {}
        for i in range(len(words) - 2):
            runs.setdefault(tuple(words[i : i + 3]), []).append(i)
        repeated = {i + k for found in runs.values() if len(found) > 1 for i in found for k in range(3)}
        lines = [line for line in text.split("\n") if words_of(line)]
        counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert (len(r.base_broken) > 0) == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert r.kept == (not r.base_broken and not r.broken) and r.part == "taken"


def test_quality_rules_name_what_is_wrong(spark):
    prose = " ".join(f"word{i} the" if i % 3 else f"word{i}" for i in range(60))
    rows = {"good": prose, "signs": prose.replace("word", "# word"), "loud": prose.replace(" the", "!! the"), "rare": re.sub("the", "zzz", prose), "lines": prose + "\nsame line" * 9, "short": "the end"}
    judged = quality_rules.apply_quality_rules(spark.createDataFrame(list(rows.items()), "name string, text string"))
    found = {r.name: r.base_broken + r.broken for r in judged.collect()}
    assert found == {"good": [], "signs": ["symbols"], "loud": ["shouting"], "rare": ["stop words"], "lines": ["repeated lines"], "short": ["short"]}
    assert quality_rules.apply_quality_rules(judged.limit(0)).count() == 0


def test_quality_rules_are_one_projection_without_python(docs):
    plan = quality_rules.apply_quality_rules(docs.select("doc_id", "text"))._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search("Python|Aggregate|Join|Window", plan.split("LogicalRDD")[0])


def plain_audit(rows: list, labels: dict) -> dict:
    """Every document walked through every chain."""
    smallest: dict = {}
    for r in rows:
        if r.doc_id is not None:
            smallest[r.text or ""] = min(smallest.get(r.text or "", r.doc_id), r.doc_id)
    kinds: Counter = Counter()
    for r in rows:
        text, words = r.text or "", words_of(r.text)
        tests = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": r.doc_id is not None and r.doc_id > smallest[text],
        }
        kinds[r.lang or "", "".join(k for k, failed in tests.items() if failed), *labels.get(r.doc_id, (0, 0))] += 1
    result, removed = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for (part, fails, good, toxic), n in kinds.items():
            first = next((letter for letter in order if letter in fails), None)
            for step, letter in enumerate(order, 1):
                row = result.setdefault((part, order, step), [0] * 6)
                gone = first is not None and order.index(first) < step - 1
                here, fails_it = letter == first, letter in fails
                row[0] += n * (not gone and not here)
                row[1] += n * here
                row[2] += n * (gone and fails_it)
                row[3] += n * (fails == letter)
                row[4] += n * here * good
                row[5] += n * here * toxic
                removed[part, letter] += n * here
    return {key: (*row, removed[key[0], key[1][key[2] - 1]]) for key, row in result.items()}


def test_filter_audit_equals_a_walk_through_all_orders(spark, docs):
    labels = {i: (i % 2, int(i % 5 == 0)) for i in range(0, 150, 3)}
    table = spark.createDataFrame([(i, *marks) for i, marks in [*labels.items(), (3, (0, 0))]], "doc_id long, quality int, toxic int")
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audit_filters(docs, table).collect()}
    assert found == plain_audit(docs.collect(), labels)
    assert filter_audit.audit_filters(docs.limit(0), table).count() == 0


def test_filter_audit_with_other_filters(spark, docs):
    table = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(docs, table, {"S": "n_words < 2", "L": "n_words > 50"}).where("step = 2").collect()
    assert len(found) == 6 and sum(r.kept for r in found) == 2 * docs.where("size(regexp_extract_all(text, '[^\\\\x20\\\\x09-\\\\x0D]+', 0)) BETWEEN 2 AND 50").count()


def test_words_across_stretches(monkeypatch, texts):
    monkeypatch.setattr(filter_audit, "STRETCH", 7)
    for text in [t for t in texts if t and len(t) < 3000]:
        words = words_of(text)
        assert filter_audit.count_text(text)[:5] == (len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(re.findall(r"[#$%&*|]", text)), len(text))


def test_whitening_equals_plain_covariance(spark):
    make = np.random.default_rng(3)
    points = (make.normal(size=(400, 6)) * [5, 4, 3, 2, 1, 0]).astype(np.float32)
    points[100:300] = points[0]  # one very common vector
    odd = [None, [], [1.0] * 5, [None] + [0.0] * 5, [float("nan")] * 6, [float("inf")] + [0.0] * 5]
    rows = [(i, v, -1) for i, v in enumerate([*points.tolist(), *odd])] + [(7, points[7].tolist(), -1), (None, points[8].tolist(), -1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int").repartition(6)
    steps = np.floor(64 * points.astype(float)).astype(np.int64) + 1_000_000
    fit = np.unique(steps, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    covariance = np.cov(fit.T, bias=True)
    found: dict = {}
    for r in whitening.whiten(table).collect():
        found.setdefault(r.vec_id, []).append(r)
    assert found.keys() == {None, *range(400)} and len(found[7]) == 2 * len(found[8])
    for i in (0, 8, 250, 399):
        r = sorted(found[i], key=lambda r: r.component)
        assert [x.component for x in r] == [1, 2, 3, 4, 5]  # the sixth dimension never varies
        assert r[0].n == n and r[0].deviation == ((n * steps[i] - total) ** 2).sum() and r[0].identity_error < 1e-9
        assert np.allclose([x.explained for x in r], np.linalg.eigvalsh(covariance)[:0:-1] / np.trace(covariance))
    white = np.array([list({r.component: r.whitened for r in sorted(found[i], key=lambda r: r.component)}.values()) for i in range(400)])
    values, directions = np.linalg.eigh(covariance)
    plain = (steps - total / n) @ directions[:, :0:-1] / np.sqrt(values[:0:-1])
    assert np.allclose(np.abs(white), np.abs(plain))
    assert whitening.whiten(table.limit(0)).count() == 0 and whitening.whiten(table.where("vec_id = 0")).count() == 0


def test_sums_of_far_vectors_are_exact():
    far = np.array([[1 << 40, -(1 << 40)], [0, 3]], np.int64)
    assert whitening.squares(far, np.zeros(2, np.int64)).tolist() == [1 << 80, (1 << 80) + 9, 9]
    model = whitening.Whitening(3, [3, 4], np.eye(2), np.ones(2), 2.0)
    assert model.deviations(np.array([[5, 1], [1 << 40, 0]])) == [12**2 + 1, None]
