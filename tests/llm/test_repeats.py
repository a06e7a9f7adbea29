"""Removal of repeated byte strings against a plain version."""

import hashlib
import random
from collections import defaultdict

import pytest

from custodia.llm import repeats as ops


def plain(texts, least):
    places = defaultdict(set)
    raws = [(text or "").encode() for text in texts]
    for i, raw in enumerate(raws):
        for at in range(len(raw) - least + 1):
            places[raw[at : at + least]].add((i, at))
    covered = [bytearray(len(raw)) for raw in raws]
    for found in places.values():
        if len(found) > 1:
            for i, at in found:
                covered[i][at : at + least] = b"\1" * least
    for i, (raw, own) in enumerate(zip(raws, covered)):
        kept = bytes(byte for byte, gone in zip(raw, own) if not gone)
        n_spans = sum(own[at] and (at == 0 or not own[at - 1]) for at in range(len(own)))
        yield i, len(raw), sum(own), n_spans, hashlib.sha256(kept).hexdigest()


def corpus():
    rng = random.Random(8)
    make = lambda n: "".join(rng.choices("abcdefgh éß漢\n", k=n))
    passages = [make(n) for n in (150, 199, 200, 201, 260, 700)]
    texts = [make(rng.randrange(900)) for _ in range(40)]
    for _ in range(60):
        parts = [make(rng.randrange(300))]
        for _ in range(rng.randint(1, 3)):
            parts += [rng.choice(passages)[rng.randrange(60) :], make(rng.choice([0, 1, 5, 300]))]
        texts.append("".join(parts))
    edited = make(2000)
    texts += [edited, edited[:900] + "!" + edited[900:], edited[:400] + edited[700:], texts[0], texts[50]]
    return texts + [None, "", "a" * 1500, "ab" * 130, "a" * 199, "a" * 200, "xy" + "a" * 200, make(250) * 3]


# With few contexts for a task, anchors are compared window by window too.
@pytest.mark.parametrize("most", [2000, 3])
def test_removal_equals_a_plain_version(spark, monkeypatch, most):
    monkeypatch.setattr(ops, "MOST_CONTEXTS", most)
    monkeypatch.setattr(ops, "PIECE", 500)
    texts = corpus()
    table = spark.createDataFrame([(i, text, "row", i) for i, text in enumerate(texts)], "doc_id bigint, text string, row string, start int")
    found = sorted(map(tuple, ops.removal_digests(table).collect()))
    assert found == list(plain(texts, 200))


def test_maximal_repeats_have_all_occurrences():
    rng = random.Random(3)
    for _ in range(200):
        texts = ["".join(rng.choices("ab", k=rng.randint(0, 14))).encode() for _ in range(4)]
        want = set()
        for string in {text[a:b] for text in texts for a in range(len(text)) for b in range(a + 3, len(text) + 1)}:
            places = [(i, at) for i, text in enumerate(texts) for at in range(len(text)) if text.startswith(string, at)]
            sides = [{(texts[i][at - 1] if at else -1 - i) for i, at in places}]
            sides.append({(texts[i][at + len(string)] if at + len(string) < len(texts[i]) else -1 - i) for i, at in places})
            if len(places) > 1 and all(len(side) > 1 for side in sides):
                want.add((len(string), tuple(sorted(places))))
        assert {(length, tuple(sorted(group))) for length, group in ops.maximal_repeats(texts, 3)} == want


def test_no_documents(spark):
    assert ops.removal_digests(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
