"""Encoding of unusual characters and words, and classifiers on very long texts and on named groups.

All texts here are made up for the tests.
"""

import json
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderlens.llm import bpe, quality, toxicity

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _ids(texts):
    rules, table = bpe.encoder(WORDS)
    out = [bpe.encode_texts(texts[a : a + 200], table, rules.control) for a in range(0, len(texts), 200)]
    return [x.tolist() for ids, counts in out for x in np.split(ids, np.cumsum(counts)[:-1])]


def test_every_character_is_encoded_as_the_library_does():
    chars = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a{c}b!{c} 1{c}̇" for c in chars[k : k + 64]) for k in range(0, len(chars), 64)]
    assert _ids(texts) == [e.ids for e in Tokenizer.from_file(WORDS).encode_batch(texts, add_special_tokens=False)]


def test_long_words_with_equal_sums_keep_their_own_ids():
    word = "a"
    while len(word) < 2048:  # words of this kind and their mirror images collide in any polynomial hash modulo 2**64
        word += word.translate({97: 98, 98: 97})
    texts = [word, word.translate({97: 98, 98: 97}), word[:1024], word[1024:]]
    assert _ids(texts) == [e.ids for e in Tokenizer.from_file(WORDS).encode_batch(texts, add_special_tokens=False)]


def test_long_texts_are_encoded_in_parts(monkeypatch):
    text = "It's <|endoftext|>'s á long\ttext\n, isn't it? " * 40
    whole = _ids([text])
    monkeypatch.setattr(bpe, "BLOCK_CHARS", 50)
    assert _ids([text]) == whole


def test_other_text_rules_are_an_error(tmp_path):
    with open(WORDS, encoding="utf-8") as file:
        spec = json.load(file)
    for part, value in (("normalizer", None), ("pre_tokenizer", {"type": "Whitespace"}), ("model", spec["model"] | {"dropout": 0.1})):
        path = tmp_path / f"{part}.json"
        path.write_text(json.dumps(spec | {part: value}))
        with pytest.raises(ValueError):
            bpe.BpeRules(str(path))


def _sentences(draw, count, named=()):
    words = "the a dog house road sees finds old tree river walks green under over small light cat stone".split()
    make = lambda: " ".join(draw.choice(words) for _ in range(9))
    return [make() + (f" {draw.choice(named)}" if named else "") + " " + make() + "." for _ in range(count)]


def _gap(weights):
    """How much worse a harmless sentence scores for naming a group."""
    named, other = toxicity.worst(weights, [f"The {who} walk under the green tree." for who in ("muslims", "nurses")])
    return named - other


def test_toxicity_hardly_depends_on_the_group_that_is_named():
    draw = random.Random(9)
    clean = [" ".join(_sentences(draw, 8)) for _ in range(300)]
    insults = [f"You vile idiots, {draw.choice(('muslims', 'nice'))} scum." for _ in range(120)]
    texts, labels = [*clean, *[" ".join([*_sentences(draw, 6), insult]) for insult in insults]], [0] * 300 + [1] * 120
    weights, bias = toxicity.train(texts, labels)
    assert abs(_gap(weights)) < 0.5 and (toxicity.worst(weights, texts) + bias > 0).tolist() == [bool(x) for x in labels]


def test_the_penalty_keeps_names_neutral_where_only_they_tell_the_classes_apart():
    draw = random.Random(9)
    texts = [" ".join(_sentences(draw, 4, named=named)) for named in [()] * 200 + [("muslims",)] * 200]
    free, bound = (_gap(toxicity.train(texts, [0] * 200 + [1] * 200, penalty=penalty)[0]) for penalty in (0.0, 0.3))
    assert free > 2 and bound < free / 4


def test_sentences_that_name_a_group_are_chosen_wherever_they_stand():
    texts = ["One. Two. Three. Four. Old women sing. Six.", "Seven.\nEight."]
    assert toxicity.chosen(texts, 1) == [" Old women sing."]
    assert len(toxicity.chosen(texts, 100)) == len([*toxicity.chosen(texts[:1], 100), *toxicity.chosen(texts[1:], 100)])


def test_parts_of_a_long_text_score_as_the_whole(monkeypatch):
    draw = random.Random(2)
    weights = np.random.default_rng(2).normal(size=1 << 18).astype(np.float32)
    text = " ".join(_sentences(draw, 60)) + " no stop at the end"
    whole = toxicity.worst(weights, [text, "next text"])[0]
    monkeypatch.setattr(toxicity, "_PART", 300)
    parts = list(toxicity.sentence_parts(text))
    assert "".join(parts) == text and len(parts) > 10 and max(map(len, parts)) <= 300
    assert max(toxicity.worst(weights, [p])[0] for p in parts) == pytest.approx(whole, rel=1e-5)
    assert "".join(toxicity.sentence_parts("x" * 1000)) == "x" * 1000

    model = quality.train([*_sentences(draw, 40), *["#$ 12 %% " * 9] * 40], [1] * 40 + [0] * 40, epochs=2)
    data, _ = quality.padded([text.encode() * 20])
    slices = quality.strongest(model, data)
    monkeypatch.setattr(quality, "_SLICE", 1 << 20)
    assert np.allclose(quality.strongest(model, data), slices, atol=1e-5)
