"""Token alignment against a plain version."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from custodia.llm import alignment as ops

SCHEMA = "doc_id bigint, text string, row string, pairs string"


def texts():
    rng = random.Random(4)
    syllables = ["an", "ter", "qu", "é", "ß", "ing", "漢", "🙂", "0", "42", "'s", "-", "."]
    words = ["".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(60)]
    made = [rng.choice([" ", "\n", "  "]).join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(80)]
    odd = [None, "", " ", "a", "a \n b\n\t c\u3000 d", "two  spaces", "end ", "<|endoftext|> <s> </s>", "▁ marks", "tab\tand\r\nlines", "\x00", "a" * 3000, "é́ ﬁ"]
    return made + odd + made[:5]


def plain_groups(text):
    """Both encodings and their groups, by comparing all ends."""
    a = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    # The printable characters that stand for bytes in the vocabulary file.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(i): i for i in shown} | {chr(256 + n): i for n, i in enumerate(i for i in range(256) if i not in shown)}
    sides = []
    ids = a.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
    sides.append([(i, bytes(byte[c] for c in a.id_to_token(i))) for i in ids])
    pieces = [(i, b.id_to_piece(i)) for i in (b.encode(text) if text else [])]
    sides.append([(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces])
    if not text or any(b"".join(t for _, t in side) != (" " + text).encode() for side in sides):
        return []
    ends = [[sum(len(t) for _, t in side[: n + 1]) for n in range(len(side))] for side in sides]
    common, groups, start = sorted(set(ends[0]) & set(ends[1])), [], 0
    for end in common:
        groups.append([[i for (i, _), e in zip(side, own) if start < e <= end] for side, own in zip(sides, ends)])
        start = end
    return groups


def written(groups):
    return ";".join("|".join(",".join(map(str, side)) for side in sides) for sides in groups)


# With few frequent pairs, most counts come from the join.
@pytest.mark.parametrize("frequent", [2**21, 300])
def test_scores_equal_a_plain_version(spark, monkeypatch, frequent):
    monkeypatch.setattr(ops, "FREQUENT", frequent)
    docs = texts()
    groups = [plain_groups(text) for text in docs]
    links = [Counter((a, b) for side_a, side_b in group for a in side_a for b in side_b) for group in groups]
    counts = Counter(pair for own in links for pair in own)
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    want = []
    for i, (group, own) in enumerate(zip(groups, links)):
        best = sum(n for pair, n in own.items() if counts[pair] == most[pair[0]])
        total = sum(n * counts[pair] for pair, n in own.items())
        sizes = [sum(len(sides[s]) for sides in group) for s in (0, 1)]
        digest = hashlib.sha256(written(group).encode()).hexdigest() if group else ""
        want.append((i, *sizes, len(group), sum(own.values()), best, total, digest))
    table = spark.createDataFrame([(i, text, "x", None) for i, text in enumerate(docs)], SCHEMA)
    found = ops.alignment_scores(table, ops.read_tokenizers()).collect()
    assert sum(row[1] > 0 for row in want) > 80
    assert sorted(map(tuple, found)) == want


def test_groups_are_written_out(spark):
    rows = [(None, "some text, é"), (1, None), (1, "other words  here")]
    found = ops.aligned_groups(spark.createDataFrame(rows, "doc_id bigint, text string"), ops.read_tokenizers()).collect()
    assert [row.doc_id for row in found] == [None, 1, 1]
    assert [row.groups for row in found] == [written(plain_groups(text)) for _, text in rows]
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert ops.alignment_scores(empty, ops.read_tokenizers()).collect() == []


def test_runs_of_any_length_are_skipped():
    rng = random.Random(1)
    for _ in range(300):
        total = rng.randint(1, 80)
        ends = [sorted({*rng.sample(range(1, total + 1), rng.randint(1, total)), total}) for _ in range(2)]
        common = sorted(set(ends[0]) & set(ends[1]))
        found = ops.align(*map(np.array, ends))
        assert [cuts.tolist() for cuts in found] == [[own.index(end) + 1 for end in common] for own in ends]
