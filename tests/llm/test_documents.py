"""Document operators against brute force on small made-up rows."""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from turnstats.llm.exact_dedup import exact_duplicates
from turnstats.llm.mixing import mix_documents, repeat_documents
from turnstats.llm.packing import pack_sequences, plan_packing
from turnstats.llm.simhash import fingerprint, fingerprint_links, near_duplicates
from turnstats.llm.token_counts import count_tokens, prefix_counts
from turnstats.llm.tokens import load_tokenizer, token_ids
from turnstats.operators.graph import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n", "It's <|endoftext|> don't\x1cx", "naïve É́ 123 ٣٤ 日本語🙂", "a" * 3000, "one", "one", "o n e"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 9))) for _ in range(400)]
    long = " ".join(rng.choices(words, k=5000))
    near = " ".join(rng.choices(words, k=300))
    made = [" ".join(rng.choices(words, k=rng.randrange(1, 200))) for _ in range(60)]
    return ODD + made + [long, near, near + " end", near.upper()]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 9 == 0 else f"s{i % 5}", "clash", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, keep_id string, size int").cache()


def _roots(n, links):
    label = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


@pytest.mark.parametrize("hashed", [F.md5, lambda text: F.substring(F.md5(text), 1, 1)])
def test_exact_duplicates(docs, texts, hashed):
    """Also with a hash so short that different texts collide."""
    bare = [re.sub("[\x20\x09-\x0d]", "", t or "") for t in texts]
    for r in exact_duplicates(docs, content_hash=hashed).collect():
        same = [i for i, b in enumerate(bare) if b == bare[r.doc_id]]
        keep = min(same, key=lambda i: (-len(texts[i] or ""), i))
        assert (r.keep_id, r.group_size, r.kept) == (keep, len(same), keep == r.doc_id)
        assert r.text_sha256 == hashlib.sha256(bare[r.doc_id].encode()).hexdigest()


def test_exact_duplicates_with_odd_ids(spark):
    rows = [("b2", "x y"), ("a1", "xy "), (None, "x y"), (None, "z"), ("c", "q"), ("c", "q")]
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    assert got == {("b2", "a1", 3, False), ("a1", "a1", 3, True), (None, "a1", 3, False), (None, None, 1, True), ("c", "c", 2, True)}


def test_fingerprints_and_components(docs, texts):
    def plain(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        if not words:
            return 0
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))

    marks = [plain(t) for t in texts]
    assert marks == [fingerprint(t) for t in texts]
    near = [(a, b) for a in range(len(marks)) for b in range(a) if (marks[a] ^ marks[b]).bit_count() <= 2]
    roots = _roots(len(marks), near)
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {i: (marks[i], roots[i]) for i in range(len(marks))}


@pytest.mark.parametrize(("max_bits", "pairwise"), [(1, 0), (2, 0), (2, 64), (3, 0), (3, 64)])
def test_links_by_pairs_and_by_shared_points(spark, max_bits, pairwise):
    rng = random.Random(max_bits)
    marks = {rng.getrandbits(63) for _ in range(6)}
    for _ in range(60):
        marks.add(rng.choice(sorted(marks)) ^ sum(1 << b for b in rng.sample(range(63), rng.randrange(1, 5))))
    marks = sorted(marks)
    near = [(a, b) for a in range(len(marks)) for b in range(a) if (marks[a] ^ marks[b]).bit_count() <= max_bits]
    links = fingerprint_links(spark.createDataFrame([(m,) for m in marks], "bits long"), max_bits, pairwise)
    found = {r.id: r.component for r in connected_components(links).collect()}
    assert [found.get(m, m) for m in marks] == [marks[r] for r in _roots(len(marks), near)]


def test_mix_meets_targets(spark, docs):
    rng = random.Random(5)
    rows = [(i, "w " * rng.randrange(0, 400), f"s{i % 4}" if i % 7 else None) for i in range(400)]
    many = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_documents(many)[0].collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, mix_documents(many)[0].collect()))
    sizes, taken, targets = Counter(), Counter(), {}
    for r in got:
        assert r.size == len(WORD.findall(rows[r.doc_id][1])) and 0 <= r.taken <= 3 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights, full = dict(zip(order, (5, 2, 1, 5, 2), strict=True)), set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        unit = left / sum(w for s, w in weights.items() if s not in full)
        want = {s: 3 * sizes[s] if s in full else unit * w for s, w in weights.items()}
        over = {s for s in want if want[s] > 3 * sizes[s] + 1e-6}
        if not over:
            break
        full |= over
    for s in order:
        assert targets[s] == pytest.approx(want[s])
        assert taken[s] == pytest.approx(want[s], rel=0.05)
    assert repeat_documents(docs, mix_documents(docs)[0]).columns == docs.columns


def test_mix_is_made_of_document_spans(docs, texts):
    mixed, spans = mix_documents(docs, block_words=16, shard_slots=64)
    slots, taken = {}, Counter()
    for r in spans.collect():
        slots.setdefault((r.shard, r.slot), []).append(r)
        taken[r.doc_id] += r.words
        assert 0 <= r.start and r.start + r.words <= len(WORD.findall(texts[r.doc_id]))
    for held in slots.values():
        held.sort(key=lambda r: r.position)
        assert [r.position for r in held] == [sum(h.words for h in held[:i]) for i in range(len(held))]
        assert sum(r.words for r in held) <= 16 and len({(r.source_no, r.block) for r in held}) == 1
    assert sorted(slots) == [(i // 64, i % 64) for i in range(len(slots))]
    assert {r.doc_id: r.taken for r in mixed.collect() if r.taken} == taken


def test_repeated_documents_meet_the_targets(spark):
    """Sources with few documents, some of them very long."""
    rng = random.Random(9)
    rows = [(i, "w " * min(20_000, int(rng.lognormvariate(5, 1.6)) + 1), f"s{i % 5}") for i in range(300)]
    many = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_documents(many)[0]
    targets = {r.source: r.target for r in mixed.collect()}
    got = Counter()
    for r in repeat_documents(many, mixed).collect():
        got[r.source] += len(r.text) // 2
    for source, target in targets.items():
        assert got[source] == pytest.approx(target, rel=0.02)


def test_token_counts_and_cuts(docs, texts):
    tokenizer = load_tokenizer()
    length = lambda t: len(tokenizer.encode(t or "", add_special_tokens=False).ids)
    for r in count_tokens(docs, limit=100).collect():
        text = texts[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), length(text), length(text) > 100)
        assert length(text[: r.limit_chars]) <= 100
    table = prefix_counts()
    for word in ("internationalisation", "abcdeabcde", "don"):
        assert [table.of(word[:i]) for i in range(len(word) + 1)] == [length(word[:i]) for i in range(len(word) + 1)]


def test_tokens_of_letters_from_all_scripts():
    """Random strings over every letter up to the Greek and Cyrillic ones, and some beyond."""
    rng = random.Random(8)
    letters = [chr(c) for c in range(0x21, 0x530) if chr(c).isprintable()] + list("KÅẞßİıǅ日ﬁ𝔄'’")
    made = ["Ɗan Ɓangare Ɛna Ɔman ȺȾ"] + ["".join(rng.choices(letters[: rng.choice([94, 500, None])], k=rng.randrange(1, 9))) for _ in range(6000)]
    tokenizer, ids, counts = load_tokenizer(), token_ids(), prefix_counts()
    for text in made + letters:
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids.of(text), "<u4").tolist() == expected, text
        assert counts.of(text) == len(expected), text


def test_packed_pieces_hold_the_tokens(docs, texts):
    packed = pack_sequences(docs, capacity=128)
    rows = pack_sequences(docs, capacity=128, with_ids=False).collect()
    held = {(r.doc_id, r.piece): r.ids for r in packed.collect()}
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, {})[r.piece] = r
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.array([*load_tokenizer().encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        parts = [ids[a : a + 128] for a in range(0, len(ids), 128)]
        assert [(by_doc[i][k].start, by_doc[i][k].length, by_doc[i][k].ids_crc32) for k in range(len(by_doc[i]))] == [
            (128 * k, len(p), zlib.crc32(p.tobytes())) for k, p in enumerate(parts)
        ]
        assert [held[i, k] for k in range(len(parts))] == [p.tolist() for p in parts]
    for places in by_sequence.values():
        end = 0
        for offset, n in sorted(places):
            assert offset == end
            end += n
        assert end <= 128


def test_plan_is_close_to_the_bound():
    rng = random.Random(1)
    counts = Counter(min(2048, int(rng.lognormvariate(6, 1)) + 1) for _ in range(20_000))
    placed = plan_packing(dict(counts), 2048)
    held = Counter()
    for p in placed:
        held[p.length] += p.count * p.each
    used = max(p.first + p.count for p in placed)
    assert held == counts and used <= 1.01 * sum(n * c for n, c in counts.items()) / 2048


def test_empty_tables(docs):
    none = docs.limit(0)
    for made in (exact_duplicates(none), near_duplicates(none), mix_documents(none)[0], count_tokens(none), pack_sequences(none)):
        assert made.count() == 0
