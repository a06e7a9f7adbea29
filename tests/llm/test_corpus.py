"""Operators that depend on the whole corpus, against plain versions."""

import math
import random
import zlib
from collections import Counter

import numpy as np

from custodia.llm.language_model import earlier_times, learn_contexts, score_documents, score_grams, score_new, tokens_of
from custodia.llm.line_runs import deduplicate_lines
from custodia.llm.mixing import mix, mixture, source_targets
from custodia.llm.ppm import END, START, Trie, count_grams, longest_grams

SCHEMA = "doc_id bigint, text string, source string, n_lines string"


def plain_targets(sizes: dict, weights=(3, 1, 2)) -> dict:
    """Share the budget by weight, stop the full sources, share the excess again."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % 3] for i, name in enumerate(names)}
    target, budget = {}, 1.5 * sum(sizes.values())
    while len(target) < len(names):
        left, rest = [n for n in names if n not in target], budget - sum(target.values())
        share = {n: rest * weight[n] / sum(weight[m] for m in left) for n in left}
        full = [n for n in left if share[n] > 2 * sizes[n]]
        target |= {n: 2.0 * sizes[n] for n in full} if full else share
    return target


def test_mix_meets_its_targets(spark):
    rng = random.Random(9)
    names = ["a", "b", "c", "B", "é", None]
    rows = [(i, " ".join("w" * rng.randint(1, 2) for _ in range(int(rng.paretovariate(1.2) * 9))), names[min(5, int(rng.expovariate(0.6)))], None) for i in range(2500)]
    rows += [(5001, None, "a", None), (5002, " \n", "c", None), (5003, None, "nothing else", None), (None, "one two", "b", None)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = mixture(table).collect()
    assert len(found) == len(rows)
    sizes, taken, target = Counter(), Counter(), {}
    source = {i: s for i, _, s, _ in rows}
    for row in found:
        name = source[row.doc_id]
        sizes[name] += row.size
        taken[name] += row.taken
        target[name] = row.target
        assert row.size == len((next(t for i, t, _, _ in rows if i == row.doc_id) or "").split())
        assert row.taken in (0, row.size, 2 * row.size)
    want = plain_targets(sizes)
    for name, value in want.items():
        assert abs(target[name] - value) < 1e-6
        assert abs(taken[name] - value) <= max(20, 0.01 * value)
    assert sorted(map(repr, found)) == sorted(map(repr, mixture(table.repartition(5)).collect()))
    assert mix(spark.createDataFrame([], SCHEMA)).collect() == []


def test_targets_of_many_like_sources(spark):
    rng = random.Random(5)
    for count in (1, 2, 20):
        sizes = {f"src{i}": rng.randint(900, 1100) for i in range(count)}
        table = spark.createDataFrame(list(sizes.items()), "source string, size bigint")
        found = {row.source: row.target for row in source_targets(table, (3, 1, 2), 1.5, 2).collect()}
        want = plain_targets(sizes)
        assert all(abs(found[name] - want[name]) < 1e-6 for name in sizes)
        assert abs(sum(found.values()) - 1.5 * sum(sizes.values())) < 1e-3


def passage(rng, lines, words=20):
    return [" ".join(f"w{rng.randrange(9999)}" for _ in range(words)) for _ in range(lines)]


def plain_runs(texts: list[str], least: int) -> dict:
    """Lines to delete: of later copies of the shortest runs with ``least`` words, after or before a line."""
    runs = {}
    for doc, text in enumerate(texts):
        words = [len(line.split()) for line in text.split("\n")]
        lines = [" ".join(line.split()) for line in text.split("\n")]
        for start in range(len(lines)):
            for end in range(start, len(lines)):
                total = sum(words[start : end + 1])
                if total >= least and min(total - words[start], total - words[end]) < least:
                    runs.setdefault(tuple(lines[start : end + 1]), set()).add((doc, start, end))
    gone = {doc: set() for doc in range(len(texts))}
    for copies in runs.values():
        first, *later = sorted(copies)
        for doc, start, end in later:
            gone[doc] |= set(range(max(start, first[2] + 1) if doc == first[0] else start, end + 1))
    return gone


def test_overlapping_copies_leave_the_first_whole(spark):
    rng = random.Random(2)
    line = " ".join(["word"] * 11)
    texts = ["\n".join([line] * 30), "\n".join(["one two three", "four five", "six"] * 40)]
    texts += ["\n".join(rng.choices(["a b c d", "e f", "g h i"], k=rng.randint(1, 30))) for _ in range(25)]
    for least in (50, 9):
        rows = [(i, text, None, None) for i, text in enumerate(texts)]
        found = {row.doc_id: row for row in deduplicate_lines(spark.createDataFrame(rows, SCHEMA), least).collect()}
        for doc, gone in plain_runs(texts, least).items():
            kept = [own for i, own in enumerate(texts[doc].split("\n")) if i not in gone]
            assert found[doc].text == "\n".join(kept), (doc, least)
        assert len(found[0].text.split()) >= least


def test_later_copies_of_runs_go(spark):
    rng = random.Random(1)
    shared, own = passage(rng, 5), [passage(rng, 4) for _ in range(5)]
    boiler = ["All rights reserved."]
    spaced = shared[:2] + [""] + [shared[2] + "  "] + shared[3:]
    texts = {
        1: own[0] + shared + boiler,
        2: own[1][:2] + spaced + own[1][2:] + boiler,
        3: shared[:2] + own[2],
        4: shared + boiler,
        5: own[3] + own[4] + own[3],
        6: ["one " * 60],
        7: ["one " * 60],
    }
    rows = [(i, "\n".join(lines), "s", "kept out") for i, lines in texts.items()] + [(8, None, None, None), (9, "", None, None)]
    rows.append(rows[0])
    found = {row.doc_id: row for row in deduplicate_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    lines = {i: None if row.text is None else row.text.split("\n") for i, row in found.items()}
    assert lines[1] == texts[1] and lines[3] == texts[3] and lines[6] == texts[6]
    assert lines[2] == own[1] + boiler
    assert lines[4] == [""]
    assert lines[5] == own[3] + own[4]
    assert lines[7] == [""] and lines[8] is None and lines[9] == [""]
    assert [tuple(run) for run in found[2].removed] == [(2, 7)]
    assert found[1].removed is None and found[1].n_lines == 10
    assert deduplicate_lines(spark.createDataFrame([], SCHEMA)).collect() == []


def test_trie_gives_probabilities():
    rng = random.Random(7)
    tokens = Counter("".join(rng.choices("abc", k=rng.randint(1, 4))).encode() for _ in range(300))
    tokens[END] = 40
    grams, counts = count_grams(list(tokens), list(tokens.values()))
    for least in (1, 5):
        trie = Trie.build(grams[counts >= least], counts[counts >= least])
        symbols = [bytes([b]) for b in range(256) if b not in b"\t\n "]
        for start in (b"", b"a", b"abca", b"zq"):
            # All that can follow: any byte, or the token's end.
            prefix = trie.score([start + b"a"])[0]
            follow = trie.score([start + s + b"a" for s in symbols])
            assert np.isfinite(follow).all() and math.isfinite(prefix)
        total = sum(10 ** trie.score([END]))
        assert 0 < total < 1
    frequent = max((t for t in tokens if t != END), key=tokens.get)
    assert trie.score([frequent])[0] > trie.score([b"zzzz"])[0]


def test_symbols_of_a_context_sum_to_one():
    """The first byte of a token, or the end mark, take up the whole probability."""
    tokens = {b"ab": 5, b"ac": 3, b"b": 2, END: 4}
    trie = Trie.build(*count_grams(list(tokens), list(tokens.values())))
    known = [10 ** trie.score([t])[0] for t in tokens]
    assert sum(known) < 1
    assert known[0] > known[1] > 10 ** trie.score([b"ad"])[0] > 0


def test_document_scores(spark):
    rng = random.Random(3)
    words = [("".join(rng.choices("aeilnorst", k=rng.randint(2, 7)))) for _ in range(300)]
    rows = [(i, " ".join(rng.choices(words[i % 5 :: 5], weights=range(60, 0, -1), k=rng.randint(1, 900))).title(), "s", None) for i in range(200)]
    rows += [(500, None, None, None), (501, "zzz qqq zzz é", None, None), (502, " \n", None, None), (None, "one", None, None)]
    held_out = {i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2 for i, *_ in rows}
    counts = Counter(t for i, text, *_ in rows if not held_out[i] for t in tokens_of(text))
    total, kinds = sum(counts.values()), len(counts)
    table = spark.createDataFrame(rows, SCHEMA)
    for share in (1e-6, 0.003):
        found = {row.doc_id: row for row in score_documents(table, share=share).collect()}
        assert len(found) == len(rows)
        for i, text, *_ in rows:
            tokens = tokens_of(text)
            assert found[i].held_out == held_out[i] and found[i].train_tokens == total
            assert (found[i].n_tokens, found[i].n_known) == (len(tokens), sum(counts[t] > 0 for t in tokens))
            assert abs(found[i].base_score - sum(math.log10((counts[t] + 1) / (total + kinds + 1)) for t in tokens)) < 1e-6
            assert found[i].score < 0
    unseen = [found[i] for i in found if held_out[i] and found[i].n_tokens > 10]
    assert sum(row.score for row in unseen) > sum(row.base_score for row in unseen)
    empty = score_documents(spark.createDataFrame([], SCHEMA))
    assert empty.collect() == []


def test_new_words_meet_every_gram(spark):
    """A word's spelling is judged by all training words, however rare its n-grams are."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 9))) for _ in range(3000)]
    held_out = next(i for i in range(99) if zlib.crc32(str(i).encode()) % 7 == 2)
    new = sorted({word[::-1] + "x" for word in words[:50]} - set(words))
    learned = [i for i in range(100, 160) if zlib.crc32(str(i).encode()) % 7 != 2]
    rows = [(i, " ".join(words[k :: len(learned)]), None, None) for k, i in enumerate(learned)] + [(held_out, " ".join(new), None, None)]
    known = [w.encode() for w in {*words, "\n"}]
    plain = Trie.build(*count_grams(known, [1] * len(known)))
    counts = count_grams([*known, *[w.encode() for w in new]], [1] * len(known) + [0] * len(new))
    grams = spark.createDataFrame([(int(gram), int(n)) for gram, n in zip(*counts)], "gram bigint, n bigint")
    unseen = grams.filter("n = 0")
    for lots in (1, 10):
        found = {row.gram: row.score for row in score_new(unseen, grams, learn_contexts(grams), lots).collect()}
        assert len(found) == unseen.count() > 50
        assert np.allclose(list(found.values()), plain.code(np.array(list(found))))
    scores = {row.gram: row.score for row in score_grams(grams).collect()}
    for w in new:
        assert math.isclose(sum(scores[gram] for gram in longest_grams([w.encode()])[0][1:].tolist()), plain.score([w.encode()])[0])
    table = spark.createDataFrame(rows, SCHEMA)
    one, other = ({row.doc_id: row.score for row in score_documents(table, share=share).collect()} for share in (1e-6, 0.01))
    assert abs(one[held_out] - other[held_out]) < 1e-6


def test_every_byte_is_coded_after_those_before_it(spark):
    """Known words too: a document's score is that of one trie over the whole training texts."""
    rng = random.Random(4)
    words = ["".join(rng.choices("aeinrst", k=rng.randint(1, 6))) for _ in range(80)]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(0, 60))), None, None) for i in range(60)] + [(None, None, None, None), (7, "Ab\t é", None, None)]
    coded = [b" ".join(tokens_of(text)) for _, text, *_ in rows]
    learned = [text for (i, *_), text in zip(rows, coded) if i is None or zlib.crc32(str(i).encode()) % 7 != 2]
    trie = Trie.build(*count_grams(learned, [1] * len(learned)))
    for share in (1e-6, 0.02):
        found = sorted(row.score for row in score_documents(spark.createDataFrame(rows, SCHEMA), share=share).collect())
        assert np.allclose(found, np.sort(trie.score(coded)))


def test_word_order_counts(spark):
    rng = random.Random(5)
    pairs = [f"{a}en {b}ul" for a in "bcdf" for b in "klmn"]
    usual = " ".join(rng.choices(pairs, k=200))
    turned = " ".join(sorted(usual.split(), key=lambda word: word[1:]))
    rows = [(i, " ".join(rng.choices(pairs, k=200)), None, None) for i in range(1000, 1040)] + [(1, usual, None, None), (2, turned, None, None)]
    found = {row.doc_id: row for row in score_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert abs(found[1].base_score - found[2].base_score) < 1e-6
    assert found[1].score > found[2].score + 10


def test_first_bytes_after_a_context_sum_to_one():
    """What follows the end of a word takes up the whole probability, and depends on that word."""
    texts = [b"xy a \n", b"xy b \n", b"zy c \n"]
    trie = Trie.build(*count_grams(texts, [5, 1, 2]))
    context = int.from_bytes(b"\x01" + START + b"xy ")
    after = 10 ** trie.code(np.array([context << 8 | byte for byte in range(256) if byte != START[0]]))
    # The bytes of the shorter contexts are excluded once seen; those never seen share the rest.
    assert 0.9 < after.sum() <= 1 + 1e-9
    other = 10 ** trie.code(np.array([int.from_bytes(b"\x01" + START + b"zy ") << 8 | byte for byte in b"abc"]))
    assert after[ord("a") - 1] > other[0] and other[2] > after[ord("c") - 1]


def test_earlier_times():
    assert earlier_times(np.array([5, -1, 5, 5, -1, 2])).tolist() == [0, 0, 1, 2, 1, 0]
