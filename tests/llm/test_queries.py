"""The text queries' own columns and the stages of the corpus pipeline against brute force; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pitwall.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
A_TO_Z = {c: c + 32 for c in range(65, 91)}
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def _sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(12)
    words = lambda n: [rng.choice(["Ab", "cdé", "ef", "über"]) + str(rng.randrange(300)) for _ in range(n)]
    passage = words(80)
    out = [None, "", " \n", "one", "ONE", "x " * 900, " ".join(passage), "\t".join(passage), "password: hunter2hunter and token=abc", "AKIA" + "Z" * 20 + " key",
           "İ secret = 'abcdef0123456789abcdef0123456789' ", "f" * 24 + "g" + "0" * 23, "<|endoftext|> naïve 漢字 🏁\r\n"]
    for _ in range(25):
        own = words(rng.randint(1, 150))
        at = rng.randint(0, len(own))
        out.append(rng.choice([" ", "\n", "  "]).join(own[:at] + passage[rng.randint(0, 29):] + own[at:]))
    for _ in range(8):
        near = passage * 3
        near[rng.randrange(240)] = "other"
        out.append(" ".join(near))
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("texts"))
    rows = [(i, t, None, "s", len(t or ""), "clash") for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, n_words string").repartition(4).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, " ".join(WORD.findall(texts[6])[10:50])), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def _rows(frame) -> dict:
    return {r[0]: tuple(r[1:]) for r in frame.collect()}


def test_repeated_passages(spark, folder, texts):
    first, expected = {}, {}
    for i, text in texts.items():
        words = WORD.findall(text or "")
        gone = {k + s for k in range(len(words) - 49) if first.setdefault(tuple(words[k:k + 50]), i) < i for s in range(50)}
        expected[i] = len(words), len(gone), _sha(" ".join(w for k, w in enumerate(words) if k not in gone))
    assert _rows(queries.repeated_passages_removed(spark, folder)) == expected


def test_repeated_strings(spark, folder, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    count, expected = Counter(d[k:k + 400] for d in data.values() for k in range(len(d) - 399)), {}
    for i, d in data.items():
        gone = {k + s for k in range(len(d) - 399) if count[d[k:k + 400]] > 1 for s in range(400)}
        expected[i] = len(d), len(gone), sum(k - 1 not in gone for k in gone), _sha(bytes(b for k, b in enumerate(d) if k not in gone))
    assert _rows(queries.repeated_strings_removed(spark, folder)) == expected


def _shingles(text: str | None) -> set:
    words = WORD.findall((text or "").translate(A_TO_Z))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def _groups(texts: dict) -> dict:
    sets, group = {i: _shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for i in sets:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


def test_near_duplicate_groups(spark, folder, texts):
    assert _rows(queries.near_duplicate_groups(spark, folder)) == _groups(texts)


def test_secrets(spark, folder, texts):
    found = _rows(queries.secrets_found(spark, folder))
    for i, text in texts.items():
        text = text or ""
        spans = [("assign", m) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
        spans += [("access", m) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [("hex", m) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
        order = ["assign", "access", "hex"]
        joined = ",".join(f"{k}:{m.start()}:{m.end()}" for k, m in sorted(spans, key=lambda s: (s[1].start(), order.index(s[0]))))
        kinds = Counter(k for k, _ in spans)
        assert found[i][:4] == (*(kinds[k] for k in order), _sha(joined)), text


def test_token_round_trip(spark, folder, texts):
    from tokenizers import Tokenizer

    tokenizer, expected = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), {}
    for i, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected[i] = len(ids), _sha(",".join(map(str, ids))), _sha(tokenizer.decode(ids, skip_special_tokens=False))
    assert _rows(queries.token_round_trip(spark, folder)) == expected


def test_each_stage_of_the_pipeline(spark, folder, texts):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    ids = lambda frame: {r.doc_id for r in frame.select("doc_id").collect()}
    with_letters = {i for i, t in texts.items() if re.search(r"[^\W\d_]", t or "")}
    assert ids(stages["language"](spark, docs, folder)) == with_letters
    assert ids(stages["near duplicates"](spark, docs, folder)) == {g for _, g in _groups(texts).values()}
    item = _shingles(" ".join(WORD.findall(texts[6])[10:50]))
    assert ids(stages["benchmark leaks"](spark, docs, folder)) == {i for i, t in texts.items() if len(item & _shingles(t)) < 0.8 * len(item)}
    masked = {r.doc_id: r.text for r in stages["secrets"](spark, docs, folder).collect()}
    assert masked.keys() == texts.keys() and masked[0] is None and "hunter2" not in masked[8] and masked[3] == "one"
    tokens = stages["tokens"](spark, docs, folder)
    assert tokens.where(F.size("token_ids") != F.col("n_tokens")).isEmpty() and tokens.count() == len(texts)


def test_the_whole_pipeline(spark, folder, texts):
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert {3, 5} <= kept.keys() and not {0, 1, 2, 4, 6, 7} & kept.keys()
    assert all(r.n_tokens == len(r.token_ids) > 0 for r in kept.values())
