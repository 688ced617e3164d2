"""Operators that read each text on its own, against plain restatements on odd texts."""

from __future__ import annotations

import os
import random
import re

import pytest
from tokenizers import Tokenizer

from txnlens.llm import folds, language, licenses, pii, quality, token_counts
from txnlens.llm.shingles import STRETCH, shingles, word_hashes

#: Invented rows for these tests: null, empty, repeated and very long texts, and a column named like a result.
ODD = [(1, None, 7), (2, "", 7), (3, "  \n ", 7), (4, "a b", 7), (4, "a b", 7), (None, "é MIT License", 7), (6, "word " * 60_000, 7)]
ODD_SCHEMA = "doc_id long, text string, score long"


def regex_spans(text: str) -> list[tuple[str, int, int]]:
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 16 <= len(digits) <= 19 and pii.passes_luhn(digits):
            found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


def test_personal_data_spans_equal_whole_text_search():
    choose, spans = random.Random(1), pii.parser()
    texts = ["".join(choose.choice("a1.2@-+ ()0b25_%é") for _ in range(choose.randint(0, 60))) for _ in range(20_000)]
    texts += ["card 4111 1111 1111 1111, call +1 (386) 555-3733", "x" * 10_000 + "@a.b"]  # a well-known test card and an invented number
    assert all([s for s in spans(t) if s[0] in pii.BASE_KINDS] == regex_spans(t) for t in texts)


def test_cued_numbers_and_urls():
    found = pii.parser()("see https://a.example/x?y=1. IBAN: GB82 WEST 1234 5698 7654 32, account no. 12345678")  # a specimen number
    assert [kind for kind, _, _ in found] == ["url", "iban", "account"]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_token_counts_equal_the_library(tokenizer_file):
    tokenizer, count = token_counts.counter(tokenizer_file, 50)
    whole = lambda t: len(tokenizer.encode(t, add_special_tokens=False))
    choose = random.Random(2)
    signs = ["a", "bc", "'s", "1", "é", "é", "İ", " ", "\t", "\x1c", "\x85", "　", "漢字", "<|endoftext|>", "!?"]
    texts = ["".join(choose.choice(signs) for _ in range(choose.randint(0, 80))) for _ in range(1500)] + ["a" * 400, "漢" * 300 + " b" * 40]
    assert all(count(t) == whole(t) for t in texts)
    assert all(token_counts.spliced_count(tokenizer, t, 20, 3) == whole(t) for t in texts)


def test_odd_rows_have_defined_results(spark, tokenizer_file):
    docs = spark.createDataFrame(ODD, ODD_SCHEMA)
    counted = token_counts.count_tokens(docs, tokenizer_file).collect()
    assert [r.n_tokens for r in counted] == [0, 0, 0, 2, 2, Tokenizer.from_file(tokenizer_file).encode("é MIT License").__len__(), 60_000]
    assert [r.spans for r in pii.find_personal_data(docs).collect()] == [[]] * len(ODD)
    named = licenses.find_licenses(docs).collect()
    assert [r.n_words for r in named] == [0, 0, 0, 2, 2, 3, 60_000]
    assert (named[5].families, named[5].first_word) == (["mit"], 1)
    for empty in (docs.limit(0),):
        assert licenses.find_licenses(empty).count() == pii.find_personal_data(empty).count() == 0


def test_license_templates():
    automaton, begins = licenses.compile_templates((("x", "under the [terms of the] license {2} end"),))
    labels = lambda text: {x for m in begins.finditer(text) for x in automaton.accepted(text, m.start())}
    assert labels(b"under the license end") == labels(b"under the terms of the license a b end") == {"x"}
    assert labels(b"under the terms license end") == labels(b"under the license a b c end") == set()


@pytest.mark.parametrize(
    ("notice", "label"),
    [
        ("you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.", "gpl-3.0"),
        ("you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by\n * the Free Software Foundation; either version 2 of the License, or", "gpl-2.0"),
        ("you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation.", "gpl-2.0"),
        ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "cc-by"),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.", "cc-by-sa"),
        ("This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.", "cc-by-nd"),
        ("This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.", "cc-by-nc"),
        ("distributed under the terms of the Creative Commons Attribution 4.0 International License", "cc-by"),
        ("you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License", "lgpl-2.1"),
        ("you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License", "agpl-3.0"),
        ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mpl-2.0"),
        ("// SPDX-License-Identifier: MIT", "mit-notice"),
        ("This text is licensed under CC BY-SA 4.0.", "cc-by-sa"),
    ],
)
def test_published_notices(notice, label):
    automaton, begins = licenses.compile_templates(licenses.NOTICES)
    text = notice.lower().encode()
    assert {x for m in begins.finditer(text) for x in automaton.accepted(text, m.start())} == {label}


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
%s
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used
   to endorse or promote products derived from this software without specific prior written permission."""


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        (MIT, {"mit-notice"}),
        (BSD % "", {"bsd-2-clause"}),
        (BSD % NAMES, {"bsd-3-clause"}),
        # Made-up changes of the conditions: none of these is the published license any more.
        (MIT.replace("without restriction", "without restriction, except that commercial use is forbidden"), set()),
        (MIT.replace("shall be included", "need not be included"), set()),
        ((BSD % "").replace("provided that the following conditions are met", "for evaluation only"), set()),
        ((BSD % "3. Commercial use needs a contract."), set()),
    ],
)
def test_license_texts_need_all_their_conditions(text, labels):
    automaton, begins = licenses.compile_templates(licenses.NOTICES)
    data = text.lower().encode()
    assert {x for m in begins.finditer(data) for x in automaton.accepted(data, m.start())} == labels


def test_language_is_learnt_and_odd_texts_are_undetermined(spark):
    words = {"aa": ["that", "with", "thing"], "bb": ["että", "kään", "jöki"]}
    choose = random.Random(3)
    rows = [(i, " ".join(choose.choices(words[lang], k=12)), lang) for i, lang in enumerate(["aa", "bb"] * 100)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !", "bb"), (902, "that", None)], "doc_id long, text string, lang string")
    model = language.fit_language_model(docs.where(~folds.held_out()))
    found = {r.doc_id: r.lang_pred for r in language.identify_language(docs, model).collect()}
    assert all(found[i] == lang for i, _, lang in rows)
    assert found[900] == found[901] == "und"
    unlearnt = language.fit_language_model(docs.limit(0))
    assert {r.lang_pred for r in language.identify_language(docs, unlearnt).collect()} == {"und"}


def test_rare_languages_are_in_the_sample(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "if(id % 10000 = 7, 'että kään jöki', 'that with thing') AS text", "if(id % 10000 = 7, 'bb', 'aa') AS lang")
    model = language.fit_language_model(docs, sample_rows=100)
    assert model.languages == ["aa", "bb"] and model.predict("että kään jöki")[0] == "bb"
    assert folds.about_of_each(docs, 100, "lang").count() < 200


def test_quality_is_learnt(spark):
    choose = random.Random(4)
    text = lambda good: " ".join(choose.choice(["the", "river", "runs", "north"]) + ("" if good else "$$$") for _ in range(30))
    rows = [(i, text(i % 2)) for i in range(400)]
    docs = spark.createDataFrame([*rows, (999, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, quality int")
    model = quality.fit_quality_model(docs, labels.where(~folds.held_out()))
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(400)) and 0 <= scores[999] <= 1
    assert {r.score for r in quality.score_quality(docs, quality.fit_quality_model(docs, labels.limit(0))).collect()} == {0.5}


def test_word_hashes_do_not_depend_on_where_a_word_stands():
    long_word = "x" * (STRETCH + 5)
    text = f"one {'two ' * (STRETCH // 3)}{long_word} one"
    found = word_hashes(text.encode())
    assert len(found) == len(text.split()) and found[0] == found[-1]
    assert word_hashes(long_word.encode())[0] == found[-2]
    assert len(shingles(None)) == len(shingles(" \n")) == 0 and len(shingles("a b")) == 1
