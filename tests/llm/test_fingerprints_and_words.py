"""SimHash groups, spelling variants and token alignment against brute force; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from pitwall.llm import meeting_groups, simhash, spelling
from pitwall.llm.queries import similar_fingerprints, tokenizer_agreement
from pitwall.llm.simhash import simhash_groups, tiled_labels
from pitwall.llm.spelling import single_edits, spelling_variants
from pitwall.llm.token_alignment import common_ends

WORD = re.compile(r"[^\x20\x09-\x0D]+")
A_TO_Z = {c: c + 32 for c in range(65, 91)}


@pytest.fixture()
def small_groups(monkeypatch):
    """Groups so small that the tests' tables have to be split several times."""
    monkeypatch.setattr(meeting_groups.bounded_groups, "__defaults__", (8,))


def _write(spark, scratch, rows, columns):
    spark.createDataFrame(rows, columns).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    return scratch


def _components(ids, linked):
    group = {i: i for i in ids}
    for i in ids:
        for j in ids:
            if j < i and group[i] != group[j] and linked(i, j):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def _simhash(text):
    words = WORD.findall((text or "").translate(A_TO_Z))
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _near_texts():
    rng = random.Random(3)
    words = [rng.choice(["Über", "ab", "C", "d　e", "ffff"]) + str(rng.randrange(99)) for _ in range(400)]
    out = [None, "", " \n ", "one", "ONE", "one two", "x " * 5000, " ".join(words), "\n".join(words)]
    for _ in range(60):
        near = words.copy()
        for _ in range(rng.randint(1, 12)):
            near[rng.randrange(400)] = str(rng.random())
        out.append(" ".join(near))
    return out + [" ".join(str(rng.random()) for _ in range(rng.randint(1, 30))) for _ in range(60)]


def test_simhash_groups_match_all_pairs(spark, scratch, small_groups):
    texts = dict(enumerate(_near_texts()))
    prints = {i: _simhash(t) for i, t in texts.items()}
    group = _components(list(texts), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 3)
    folder = _write(spark, scratch, [(i, t, "x", 1) for i, t in texts.items()], "doc_id long, text string, bits string, part int")
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in similar_fingerprints(spark, folder).collect()}
    assert found == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}
    assert 1 < len(set(group.values())) < len(group)


def test_tiles_link_as_all_pairs_do():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 63, 12, np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (300, 2), np.uint64), axis=1)
    bits = np.unique(np.concatenate((base[rng.integers(0, 12, 300)] ^ flips, [np.uint64(0), np.uint64(7), np.uint64((1 << 64) - 1)])))
    ordered, label = tiled_labels(bits, tile=16)
    expected = _components(range(len(bits)), lambda i, j: int(ordered[i] ^ ordered[j]).bit_count() <= 3)
    assert label.tolist() == list(expected.values())


def test_parts_of_free_bits_end():
    masks = {0}
    for _ in range(8):
        masks = {m for mask in list(masks)[:3] for m in simhash._finer_masks(mask)}
    assert all(64 - m.bit_count() <= 11 for m in masks)


def test_empty_tables_give_no_rows(spark):
    assert simhash_groups(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
    assert spelling_variants(spark.createDataFrame([], "text string")).isEmpty()


def _one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) == len(b) + 1 and any(a[:k] + a[k + 1:] == b for k in range(len(a)))


def test_spelling_variants_match_all_pairs(spark, small_groups):
    rng = random.Random(8)
    counts = Counter({"rarelong": 4, "short": 90, "aaaaaa": 5, "aaaaaaa": 25, "aaaaaaaa": 24, "élégant": 30, "elégant": 6, "Élégant": 7, "x" * 3000: 5, "x" * 3001: 26})
    for _ in range(25):
        word = "".join(rng.choices("abÿ", k=rng.randint(6, 9)))
        counts[word] += rng.choice([5, 30, 200])
        for _ in range(6):
            k = rng.randrange(len(word))
            counts[word[:k] + rng.choice(["", "a", "b", "cé"]) + word[k + rng.randint(0, 1):]] += rng.randint(4, 12)
    words = [w.upper().replace("Ÿ", "ÿ").replace("É", "é") if w.isascii() and rng.random() < 0.3 else w for w in counts.elements()]
    rng.shuffle(words)
    texts = [rng.choice([" ", "\n", "1", "-Ω"]).join(words[k::40]) for k in range(40)]
    kept = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in kept if _one_edit(w, v)] for w in kept}
    best = {w: min(near[w], key=lambda v: (-kept[v], v), default=None) for w in kept}
    form = {w: v if v and kept[v] >= 5 * kept[w] else None for w, v in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    docs = spark.createDataFrame([(t, 1, "n") for t in [*texts, None, ""]], "text string, n int, word string").repartition(5)
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(docs).collect()}
    assert found == {w: (form[w], root(w), n, len(near[w]), kept.get(form[w])) for w, n in kept.items()}
    assert any(form[w] and form[form[w]] for w in kept) or any(form.values())


def test_single_edits_across_blocks():
    words = sorted({f"{a}{b}{c}word"[:n] for a in "abc" for b in "abc" for c in "ab" for n in (6, 7)}, key=lambda w: -len(w))
    i, j = single_edits(words, block=5)
    expected = {(x, y) for x in range(len(words)) for y in range(x + 1, len(words)) if len(words[x]) == 7 and _one_edit(words[x], words[y])}
    assert set(zip(i.tolist(), j.tolist(), strict=True)) == expected


def test_common_ends_on_random_cuts():
    rng = random.Random(1)
    for n in [1, 2, 5, 40, 300]:
        for share in [0.02, 0.5, 0.98]:
            both = [k for k in range(1, n) if rng.random() < share]
            one, other = (sorted({*both, *rng.sample(range(1, n + 1), rng.randint(0, n // 3)), n}) for _ in range(2))
            common = sorted({*one} & {*other})
            found = [stops.tolist() for stops in common_ends(np.array(one), np.array(other))]
            assert found == [[one.index(e) + 1 for e in common], [other.index(e) + 1 for e in common]]


def test_tokenizer_agreement_matches_a_direct_count(spark, scratch):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    one, other = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    one.encode_special_tokens = True
    letters = {chr(b): b for b in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    letters |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if chr(b) not in letters)}
    texts = [None, "", " ", "the quick brown fox jumps over the lazy dog", "the quick brown fox", "<|endoftext|> <s> </s> <0x41>", "a▁b", "Ünïcödé 漢字 🏁\n\n\ttabs  ", "x" * 3000 + " " * 3000, "the fox, " * 900]
    links, expected = {}, {}
    for i, text in enumerate(texts):
        whole = f" {text or ''}".encode()
        a, b = one.encode(whole.decode(), add_special_tokens=False).ids, other.encode(text or "")
        a_bytes = [bytes(letters[c] for c in one.id_to_token(t)) for t in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in map(other.id_to_piece, b)]
        links[i], expected[i] = [], [0, 0, 0, ""]
        if text and b"".join(a_bytes) == b"".join(b_bytes) == whole:
            a_at, b_at = ({int(e): k + 1 for k, e in enumerate(np.cumsum([len(p) for p in pieces]))} for pieces in (a_bytes, b_bytes))
            stops = [(0, 0), *((a_at[e], b_at[e]) for e in sorted(a_at.keys() & b_at.keys()))]
            groups = [f"{','.join(map(str, a[p:r]))}|{','.join(map(str, b[q:s]))}" for (p, q), (r, s) in zip(stops, stops[1:], strict=False)]
            links[i] = [(a[r - 1], b[s - 1]) for r, s in stops[1:]]
            expected[i] = [len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest()]
    counts, highest = Counter(x for found in links.values() for x in found), defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    _write(spark, scratch, [(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_best int, links string")
    found = {r.doc_id: r for r in tokenizer_agreement(spark, scratch).collect()}
    assert {i: [r.n_a, r.n_b, r.n_groups, r.groups_sha256] for i, r in found.items()} == expected
    assert {i: (r.n_links, r.n_best, r.count_sum) for i, r in found.items()} == {
        i: (len(x), sum(counts[p] == highest[p[1]] for p in x), sum(counts[p] for p in x)) for i, x in links.items()}
    assert expected[6] == [0, 0, 0, ""] and expected[5][0] > 0
