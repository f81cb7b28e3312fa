"""Classifiers by held-out accuracy, embeddings by brute force, pages and chats by round trips."""

import hashlib
import math
import random

import numpy as np

from turnstats.llm.chat import CONTROL, escape, format_conversations, parse_turns, read_back, unescape
from turnstats.llm.embedding_dedup import link_vectors
from turnstats.llm.html_text import extract_pages, main_text
from turnstats.llm.quality import drop_rejected, score_quality, train_quality
from turnstats.llm.toxicity import BlockMaxIndex, score_toxicity

MADE_UP_INSULTS = ["blarg", "snorf", "quib"]  # invented words that mark toxic texts


def _corpus(spark):
    rng = random.Random(2)
    words = ["".join(rng.choice("aeioklmnst") for _ in range(rng.randrange(2, 8))) for _ in range(500)]
    rows = []
    for i in range(600):
        own = rng.choices(words, k=rng.randrange(20, 120))
        poor, toxic = i % 3 == 0, i % 4 == 0
        if toxic:
            own[:: max(1, len(own) // 4)] = rng.choices(MADE_UP_INSULTS, k=len(own[:: max(1, len(own) // 4)]))
        rows.append((i, " ".join(f"{w}$$#" if poor else w for w in own), int(not poor), int(toxic)))
    rows += [(1000, None, None, None), (1001, "", None, None), (1002, "x" * 200_000, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")


def test_quality_on_held_out_documents(spark):
    docs = _corpus(spark)
    model = train_quality(docs.drop("quality"), docs.filter("doc_id % 2 = 0").select("doc_id", "quality"))
    want = {r.doc_id: r.quality for r in docs.collect()}
    got = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    held = [i for i in want if i % 2 and want[i] is not None]
    assert np.mean([(got[i] >= 0.5) == want[i] for i in held]) > 0.97
    assert all(0 <= s <= 1 for s in got.values()) and got[1000] == got[1001]
    kept = drop_rejected(docs, model)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, s in got.items() if s >= 0.5}
    blank = train_quality(docs, docs.limit(0).select("doc_id", "quality"))
    assert {r.score for r in score_quality(docs, blank).collect()} == {0.5}


def test_toxicity_on_held_out_documents(spark):
    docs = _corpus(spark)
    known = docs.filter("doc_id % 3 < 2").select("doc_id", "toxic")
    want = {r.doc_id: r.toxic for r in docs.collect()}
    got = {r.doc_id: r.score for r in score_toxicity(docs.drop("toxic"), known).collect()}
    held = [i for i in want if i % 3 == 2 and want[i] is not None]
    assert np.mean([(got[i] >= 0.3) == want[i] for i in held]) > 0.97
    assert all(0 <= s <= 1 for s in got.values()) and got[1000] == got[1001] < 0.3
    assert score_toxicity(docs.limit(0), known).count() == 0


def test_toxicity_by_words_of_few_examples(spark):
    """Each toxic word is in five labelled examples only, as in a language that few examples have."""
    rng = random.Random(8)
    words = ["".join(rng.choice("aeioklmnst") for _ in range(6)) for _ in range(300)]
    rows = [(i, " ".join(rng.choices(words, k=40)), 0) for i in range(900)]
    for i in range(120):  # invented words, six texts for each
        rows.append((900 + i, " ".join([*rng.choices(words, k=40), f"zzq{chr(97 + i // 6)}"]), 1))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    held = {i for i, _, _ in rows if i % 6 == 0}
    got = {r.doc_id: r for r in score_toxicity(docs.drop("toxic"), docs.filter("doc_id % 6 > 0").select("doc_id", "toxic")).collect()}
    found = [got[i].score >= 0.3 for i in held if i >= 900]
    assert np.mean(found) > 0.9 and np.mean([got[i].score >= 0.3 for i in held if i < 900]) < 0.05


def test_block_max_search_is_exact():
    rng = np.random.default_rng(4)
    dense = rng.random((500, 30)) * (rng.random((500, 30)) < 0.15)
    dense = dense[dense.any(axis=1)]
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    index = BlockMaxIndex([(np.flatnonzero(r), r[r > 0]) for r in dense], 30, block=16)
    for query in dense[:40]:
        _, scores = index.nearest(np.flatnonzero(query), query[query > 0], 10)
        assert np.allclose(scores, np.sort(dense @ query)[::-1][:10])
    for common in (0, 5):
        few = BlockMaxIndex([(np.flatnonzero(r), r[r > 0]) for r in dense], 30, block=16, common=common)
        for query, (_, scores) in zip(dense, few.search([(np.flatnonzero(r), r[r > 0]) for r in dense], 10), strict=True):
            assert np.allclose(scores, np.sort(dense @ query)[::-1][:10])


def test_links_between_vectors(spark):
    """Loose and tight groups, and vectors that can link with nothing."""
    rng = np.random.default_rng(6)
    rows = []
    for group, spread in enumerate((0.02, 0.04, 0.05, 0.06)):
        centre = rng.normal(size=32)
        centre /= np.linalg.norm(centre)
        rows += [(len(rows) + i, (centre + rng.normal(size=32) * spread).tolist(), group % 2) for i in range(40)]
    bad = [None, [0.0] * 32, [math.nan] * 32, [None] * 32, [math.inf] * 32, [], [1.0] * 8]
    rows += [(1000 + i, v, 0) for i, v in enumerate(bad)] + [(2000, rows[0][1], None), (2001, rows[0][1], 0)]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if label is not None and (i < 1000 or i == 2001)}
    label = {i: x for i, _, x in rows}
    near = {i: {j for j in unit if j != i and label[i] == label[j] and unit[i] @ unit[j] >= 0.93} for i in unit}
    got = {r.vec_id: r for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    assert len(got) == len(rows)
    exact = sum(len(n) for n in near.values())
    found = sum(got[i].n_links for i in unit)
    assert 0.97 * exact <= found <= exact + 2  # components read floats, the test doubles
    for i, n in near.items():
        assert all(got[j].component_id == got[i].component_id for j in n)
    assert all(r.n_links == 0 and r.kept for i, r in got.items() if i not in unit)


def test_page_text(spark):
    menu = '<div class="box"><ul><li>Home<li>News</ul></div>'
    page = lambda i: (
        f"<html><head><title>t</title><script>if (a < b) '</p>'</script></head><body><nav>menu</nav>{menu}"
        f"<div class='ad'>buy</div><article><h1>Title {i}</h1><p><b>One &amp; two.<br><p>Same line.<p>Part\n {i}</p>"
        "<div class=comments><p>first!</p></div></article><footer>end</footer>"
    )
    rows = [(i, f"http://site.test/{i}", page(i)) for i in range(30)]
    plain = f"<body>{menu}<p>No article here.</p></body>"
    rows += [(100 + i, f"http://site.test/p{i}", plain.replace("here", f"here {i}")) for i in range(3)]
    rows += [(200, None, None), (201, "odd", "<<p>a<b =\"x>y</b"), (202, "odd", "")]
    got = {r.page_id: r for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i].text for i in range(30)] == [f"Title {i}\nOne & two.\nSame line.\nPart {i}" for i in range(30)]
    assert got[101].text == "No article here 1." and "Home" in main_text(plain)
    assert got[200].text == "" and got[200].n_chars == 0 and len(got) == len(rows)


def test_chat_round_trip(spark):
    texts = ["", "\\", *CONTROL, "<\\s>", "\\\\[INST]", "hi<", "".join(CONTROL)]  # made up to look like control strings
    for text in texts:
        assert unescape(escape(text)) == text and not any(c in escape(text) for c in CONTROL)
    rng = random.Random(1)
    rows = [(c, t, rng.choice(["user", "assistant", "system", "a\nb", None]), rng.choice([*texts, None])) for c in range(20) for t in range(c)]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    examples = format_conversations(chats).collect()
    assert sum(r.loss_end > r.loss_start or r.text[: r.loss_start].endswith("assistant<|im_sep|>") for r in examples) == sum(
        r[2] == "assistant" for r in rows
    )
    assert all(parse_turns(r.text) for r in examples)
    for r in read_back(format_conversations(chats)).collect():
        own = [(role or "", text or "") for c, _, role, text in rows if c == r.conv_id]
        loss = "".join(t for role, t in own if role == "assistant")
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(own), len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert read_back(format_conversations(chats.limit(0))).count() == 0
