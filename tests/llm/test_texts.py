"""Vectorised word splitting and the corpus operators' pure functions against plain Python."""

import random

import numpy as np
import pyarrow as pa
import pytest

from lyceum.llm import chat_format, decontamination, language_id, ppm, repeated_passages
from lyceum.llm.texts import lower_ascii, text_bytes, word_spans

# Made up: empty, blank, accented and control-character texts.
ODD = ["Ab  cd\n", None, "", " ", "É\tx\x0by", "a" * 50]


def test_words_follow_python_split():
    data, offsets = text_bytes(pa.array(ODD, pa.string()))
    starts, ends, bounds = word_spans(data, offsets)
    raw = lower_ascii(data).tobytes()
    words = [[raw[s:e] for s, e in zip(starts[a:b], ends[a:b])] for a, b in zip(bounds, bounds[1:])]
    assert words == [(t or "").encode().lower().split() for t in ODD]


# Made up: texts that hold the template's own marks.
@pytest.mark.parametrize("text", [r"\### Assistant: </turn> ok", "", "\\", "</turn>\n### user: x\n</turn>\n", r"a\\</turn>", "####  "])
@pytest.mark.parametrize("role", ["user", "", "a: b\n", "</turn>"])
def test_turns_survive_rendering(role, text):
    assert list(chat_format.parse_turns(chat_format.render_turn(role, text) * 2)) == [(role, text)] * 2


def test_next_byte_probabilities_add_up_to_one():
    codes = ppm.byte_strings(*text_bytes(pa.array(["abracadabra", "abrade", "the cat", ""])))[0]
    trie = ppm.Trie(*np.unique(codes, return_counts=True))
    for context in (b"\xfe\xfeabr", b"acada", b"zzzzz", b"zabra"):
        following = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)], np.uint64)
        assert (10 ** trie.log10(following)).sum() == pytest.approx(1)


def test_forward_backward_in_pieces_equals_one_pass():
    rng = np.random.default_rng(1)
    scores, bounds = rng.normal(size=(400, 3)), np.array([0, 5, 5, 300, 400])
    step = rng.random((3, 3))
    step /= step.sum(axis=1, keepdims=True)
    got = language_id.word_probabilities(scores, bounds, np.log(step))
    for a, b in zip(bounds, bounds[1:]):
        forward, backward, state = [], [], np.ones(3) / 3
        for t in range(a, b):
            state = (state @ step) * np.exp(scores[t])
            state /= state.sum()
            forward.append(state)
        state = np.ones(3)
        for t in range(b - 1, a - 1, -1):
            backward.insert(0, state)
            state = step @ (state * np.exp(scores[t]))
            state /= state.sum()
        if b > a:
            joint = np.array(forward) * np.array(backward)
            assert np.allclose(got[a:b], joint / joint.sum(axis=1, keepdims=True))


def test_edit_distance_finds_the_best_part():
    rng = random.Random(3)
    for _ in range(200):
        item, text = (bytes(rng.choice(b"abc") for _ in range(rng.randint(1, 12))) for _ in range(2))
        row = [0] * (len(text) + 1)
        for i, x in enumerate(item):
            below = [i + 1]
            for j, y in enumerate(text):
                below.append(min(row[j] + (x != y), row[j + 1] + 1, below[j] + 1))
            row = below
        assert decontamination.edit_distance(item, text)[0] == min(row)


def test_merged_runs_are_sorted_with_true_prefix_lengths():
    rng = random.Random(1)
    runs = [sorted(bytes(rng.choice(b"ab") for _ in range(12)) for _ in range(rng.randint(1, 40))) for _ in range(7)]
    coded = [repeated_passages.read_run(*repeated_passages.front_code(run), 12) for run in runs]
    before = b""
    merged = list(repeated_passages.merge_runs(coded))
    assert [key for _, key, _ in merged] == sorted(sum(runs, []))
    for shared, key, _ in merged:
        assert shared == next((i for i, (x, y) in enumerate(zip(before, key)) if x != y), min(len(before), 12))
        before = key
