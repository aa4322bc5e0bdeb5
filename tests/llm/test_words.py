"""Phrases, spelling variants and personal data, against plain readings of whole texts. All texts are made up."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest

from inkwell.llm import personal, phrases, spelling


def _plain_phrases(rows, least, longest, share):
    counts = {}
    for text, lang in rows:
        seen = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\n\v\f\r]", (text or "").lower()):
            words = re.findall(r"[^ \t]+", piece)
            seen.update(tuple(words[i : i + m]) for m in range(1, longest + 1) for i in range(len(words) - m + 1))
    found = set()
    for lang, seen in counts.items():
        common = {p: a for p, a in seen.items() if len(p) > 1 and a >= least}
        inner = {p[i : i + m] for p, a in common.items() for m in range(2, len(p)) for i in range(len(p) - m + 1) if 100 * a >= share * seen[p[i : i + m]]}
        for p in common.keys() - inner:
            score, _, left, right = min((2000000 * seen[p] // (seen[p[:k]] + seen[p[k:]]), k, seen[p[:k]], seen[p[k:]]) for k in range(1, len(p)))
            found.add((lang, " ".join(p), seen[p], left, right, sum(a for q, a in seen.items() if len(q) == 1), score))
    return found


@pytest.mark.parametrize("ranked", [phrases.RANKED, 6])
def test_phrases_equal_a_plain_count(spark, ranked):
    rng = random.Random(1)
    rows = [("".join(rng.choice(["a", "A", "bé", "c", "d", "e1", " "]) + rng.choice([" ", " ", "  ", "\t", " ", ", ", "\n"]) for _ in range(60)), rng.choice(["x", "y", None])) for _ in range(60)]
    rows += [("one two three four five", "x")] * 9 + [("", "x"), (None, None), ("..", "y"), (" ", "z")]
    docs = spark.createDataFrame(rows, "text string, lang string")
    found = {tuple(r) for r in phrases.find_phrases(docs, least=8, ranked=ranked).collect()}
    assert found == _plain_phrases(rows, 8, 4, 80) and len(found) > 50
    assert any(r[1] == "one two three four" for r in found) and not any(r[1] == "one two" for r in found)


def test_without_texts_there_are_no_phrases(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert phrases.top_phrases(phrases.find_phrases(docs), 5).count() == 0


def test_the_best_phrases_are_ranked_by_language(spark):
    rows = [("x", p, a, s) for p, a, s in [("b", 3, 9), ("a", 3, 9), ("c", 4, 9), ("d", 9, 1)]] + [("y", "a", 1, 1)]
    best = phrases.top_phrases(spark.createDataFrame(rows, "lang string, phrase string, a long, score long"), 3).collect()
    assert sorted((r.lang, r["rank"], r.phrase) for r in best) == [("x", 1, "c"), ("x", 2, "a"), ("x", 3, "b"), ("y", 1, "a")]


def test_pairs_are_counted_alike_in_tiles_and_by_sorting():
    rng = np.random.default_rng(2)
    first = np.concatenate([rng.integers(0, 40, 200_000), rng.integers(0, phrases.RANKED, 5000), -rng.integers(1, 9, 500)])
    second = np.concatenate([rng.integers(1000, 1100, 200_000), rng.integers(0, phrases.RANKED, 5000), rng.integers(-5, 5, 500)])
    a, b, n = phrases.count_pairs(first, second)
    assert len(a) == len(set(zip(a.tolist(), b.tolist())))
    assert dict(zip(zip(a.tolist(), b.tolist()), n.tolist())) == Counter(zip(first.tolist(), second.tolist()))


def _one_apart(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[start + (len(a) >= len(b)) :] == b[start + (len(b) >= len(a)) :]


def test_near_words_equal_those_of_all_pairs(spark):
    rng = random.Random(3)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 9))) for _ in range(700)} | {"z" * 300, "z" * 301, "z" * 299 + "y"}
    rows = [(w, rng.choice([1, 1, 2, 15, 15, 200, 3000])) for w in sorted(words)]
    counts, near = dict(rows), {w: set() for w in words}
    for a, b in itertools.combinations(words, 2):
        if _one_apart(a, b):
            near[a].add(b)
            near[b].add(a)
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in words if near[w]}
    form = {w: b for w, b in best.items() if counts[b] >= 10 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    found = spelling.spelling_variants(spark.createDataFrame([*rows, (None, 5)], "word string, n long")).collect()
    assert {tuple(r) for r in found} == {(w, form.get(w), root(w), counts[w], len(near[w]), counts[form[w]] if w in form else None) for w in words}
    assert len(found) == len(words) and sum(root(w) != form[w] for w in form) > 20


def test_words_are_runs_of_letters_in_any_text(spark):
    rows = [("Wörter, WÖRTER wörter 123", 1), ("wörterß", 1), (None, 1), ("", 1), ("ab " * 5000, 1)]
    docs = spark.createDataFrame(rows, "text string, word int")
    assert {tuple(r) for r in spelling.word_counts(docs, shortest=6, least=1).collect()} == {("wörter", 2), ("wÖrter", 1), ("wörterß", 1)}
    empty = spelling.word_counts(docs.limit(0))
    assert spelling.spelling_variants(empty).count() == 0


def _plain_personal(text):
    found = []
    for rank, (pattern, confirmed) in enumerate([
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) <= 255 for x in s.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", personal.passes_luhn),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(re.findall("[0-9]", s)) <= 15),
    ]):
        found += [(m.start(), rank, m.end()) for m in re.finditer(pattern, text) if confirmed(m[0])]
    return [(start, end, personal.KINDS[rank].name) for start, rank, end in sorted(found)]


def test_certain_kinds_equal_plain_patterns():
    rng = random.Random(4)
    parts = ["@", ".", "a", "b.c", "-", "_", "1", "23", "255", "256", "+", "4111111111111111", "(", ")", " ", "é", "%", "a@b.c", "+49 30 1234567", "1.2.3.4"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 25)))
        assert [s[:3] for s in personal.personal_spans(text, 1.1)] == _plain_personal(text)


def test_checksums_confirm_and_words_nearby_decide(spark):
    # All numbers are made up or published test numbers.
    texts = [
        "IBAN DE89 3704 0044 0532 0130 00 please", "IBAN DE88 3704 0044 0532 0130 00", "SSN: 078-05-1120", "part 078-05-1120",
        "card 4111 1111 1111 1111", "order 4111 1111 1111 1111", "4111 1111 1111 1112", "é mail ann@example.org", None, "",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "personal long, text string").withColumn("doc_id", personal.F.col("personal"))
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end], s.score) for s in r.personal] for r in personal.find_personal_data(docs).collect()}
    assert found == {
        0: [("iban", "DE89 3704 0044 0532 0130 00", 1.0)], 1: [], 2: [("ssn", "078-05-1120", 0.5)], 3: [],
        4: [("card", "4111 1111 1111 1111", 0.9)], 5: [("card", "4111 1111 1111 1111", 0.4)], 6: [], 7: [("email", "ann@example.org", 1.0)], 8: [], 9: [],
    }


def test_long_runs_are_read_once():
    for text in ("a" * 10**6, "1" * 10**6, "@ a" * 10**5, "1.2." * 10**4, "AB12" * 10**5):
        assert all(s[2] == "ip" for s in personal.personal_spans(text, 0.5))
