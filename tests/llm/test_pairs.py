"""Near duplicates, repeated lines and benchmark passages, against plain comparisons of all rows. All texts are made up."""

import itertools
import random

import pytest

from inkwell.llm import ngram_join
from inkwell.llm.decontamination import mark_leaks
from inkwell.llm.line_dedup import drop_repeated_lines
from inkwell.llm.ngram_join import keep_one_per_group, similar_documents


def _texts(seed, count):
    """Random texts, with copies that have a few words changed, and some odd ones."""
    rng = random.Random(seed)
    word = lambda: "w%d" % rng.randrange(400)
    out = [[word() for _ in range(rng.choice([1, 2, 5, 30, 60, 120]))] for _ in range(count)]
    for base in out[: count // 3]:
        for changes in (0, 1, 2, 4, 9):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = word()
            out.append(copy)
    return [" ".join(t) for t in out] + ["", "  \n ", None, "Same\tWORDS here", "same words  here"]


def _shingles(text, width):
    words = (text or "").lower().split()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80), (2, 60)])
def test_groups_equal_those_of_all_pairs(spark, width, percent):
    rows = list(enumerate(_texts(percent, 40)))
    sets = {i: _shingles(t, width) for i, t in rows}
    group, links = {i: i for i in sets}, dict.fromkeys(sets, 0)
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in found} == {i: (len(sets[i]), group[i], links[i]) for i in sets}


def test_a_large_group_is_compared_without_multiplying_its_texts(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 4)
    words = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join([*words[:i], "changed", *words[i + 1 :]])) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    handed, plain = [], type(docs).mapInArrow

    def counted(df, *args, **options):
        if "text" in df.columns:
            handed.append(df.count())
        return plain(df, *args, **options)

    monkeypatch.setattr(type(docs), "mapInArrow", counted)
    found = similar_documents(docs, 3, 90).collect()
    assert {(r.component_id, r.n_links) for r in found} == {(0, 59)} and len(found) == 60
    assert sum(handed) <= 2 * len(rows)  # once to read the n-grams, once to compare


def test_one_row_of_each_group_stays_with_its_columns(spark):
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(1, text, "a"), (1, text, "a"), (2, text, "b"), (3, None, "c"), (4, "other", "d")], "doc_id long, text string, same string")
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns and sorted((r.doc_id, r.same) for r in kept.collect()) == [(1, "a"), (3, "c"), (4, "d")]
    assert keep_one_per_group(docs.limit(0)).count() == 0


def test_lines_within_one_word_of_an_earlier_line_go(spark):
    ten = "a b c d e f g h i j"
    docs = spark.createDataFrame(
        [
            (1, f"{ten}\nshort line\n\nshort line", "x"),
            (2, "a b c d X f g h i j\nshort lime", "x"),
            (3, "A  b c d e f g h i j k", "x"),
            (4, "a b c d e f g h j i", "x"),
            (5, None, "x"),
            (6, "", "x"),
        ],
        "doc_id long, text string, same string",
    )
    kept = drop_repeated_lines(docs)
    assert kept.columns == [*docs.columns, "lines_removed"]
    assert {r.doc_id: (r.text, r.lines_removed) for r in kept.collect()} == {
        1: (f"{ten}\nshort line\n", 1),
        2: ("short lime", 1),
        3: ("", 1),
        4: ("a b c d e f g h j i", 0),
        5: (None, 0),
        6: ("", 0),
    }
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def _word_edits(a, b):
    """Plain edit distance of two lists of words."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_long_lines_go_as_plain_edit_distances_say(spark):
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(5000)}"
    lines, copies = [], []
    for n in (12, 19, 20, 21, 45, 65, 65, 240):
        base = [word() for _ in range(n)]
        lines.append(base)
        for changed, added in ((1, 0), (0, 1), (0, -1), (3, 0), (1, 1), (1, -1), (n // 10 + 2, 0), (n // 2, 0)):
            if n < 45 and changed + abs(added) > 1:  # the parts of shorter lines may all be edited
                changed = n // 2
            copy = list(base)
            for at in rng.sample(range(n), changed):
                copy[at] = word()
            at = rng.randrange(n)
            copy[at : at + (added < 0)] = [word()] * (added > 0)
            copies.append(copy)
    lines += rng.sample(copies, len(copies))
    gone = set()
    for a, b in itertools.combinations(range(len(lines)), 2):
        alike = 2 * len(set(lines[a]) & set(lines[b])) > len(lines[a])
        if alike and _word_edits(lines[a], lines[b]) <= max(len(lines[a]), len(lines[b])) // 10:
            gone.add(b)
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(lines)], "doc_id long, text string")
    assert {r.doc_id for r in drop_repeated_lines(docs).where("lines_removed > 0").collect()} == gone


def test_a_long_line_goes_if_it_is_near_any_earlier_line_with_the_same_beginning(spark):
    rng = random.Random(8)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    start = words(10)
    lines = [start + words(30) for _ in range(6)]
    for base in lines[1:4]:
        copy = list(base)
        copy[15] = copy[25] = copy[35] = "changed"  # leaves no part but the common beginning
        lines.append(copy)
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(lines)], "doc_id long, text string")
    assert {r.doc_id for r in drop_repeated_lines(docs).where("lines_removed > 0").collect()} == {6, 7, 8}


def test_passages_are_found_with_their_place_despite_edits(spark):
    item = "The quick brown fox jumps over the lazy dog, while éleven sailors sing about the distant sea."
    edited = item.replace("brown", "brawn").upper().replace("É", "é").replace(" ", "  ")
    docs = spark.createDataFrame([(1, f"été {item} end"), (2, f"x\n{edited}"), (3, item[:50]), (4, None), (5, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, "tiny"), (9, None)], "item_id long, text string")
    found = {r.doc_id: r.leaks for r in mark_leaks(docs, benchmark).collect()}
    assert {i: len(x) for i, x in found.items()} == {1: 1, 2: 1, 3: 0, 4: 0, 5: 0}
    leak = found[1][0]
    assert (leak.item_id, leak.start, leak.edits) == (7, 4, 0) and f"été {item}"[leak.start : leak.end] == item[:-1]
    assert found[2][0].edits == 1
    assert mark_leaks(docs, benchmark.limit(0)).where("size(leaks) > 0").count() == 0


@pytest.mark.parametrize("words", [40, 250, 1500])
def test_a_long_line_goes_up_to_the_last_allowed_edit(spark, words):
    most = min(words // 10, 100)
    line = [f"w{i % 150}" for i in range(words)]

    def edited(edits):
        return " ".join([*line[:10], *(f"new{i}" for i in range(edits)), *line[10 + edits :]])

    for edits, removed in ((most, 1), (most + 1, 0)):
        docs = spark.createDataFrame([(1, " ".join(line)), (2, edited(edits))], "doc_id long, text string")
        assert {r.doc_id: r.lines_removed for r in drop_repeated_lines(docs).collect()} == {1: 0, 2: removed}
