"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pytest

from clickcredit.llm import context_tree
from clickcredit.llm.chat_windows import digests, escape, formatted, read_turns, unescape
from clickcredit.llm.decontamination import common_subsequence, leaks
from clickcredit.llm.language_model import likelihoods
from clickcredit.llm.licences import licences
from clickcredit.llm.main_text import extracted, main_text
from clickcredit.llm.mixing import mixed, targets
from clickcredit.llm.near_copies import near_copies
from clickcredit.llm.quality_classifier import scored
from clickcredit.llm.quality_rules import gram_ratios, judged
from clickcredit.llm.web_archives import arc_records

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, node string"


def prose(rng: random.Random, n: int) -> str:
    syllables = "ka lo mi ne tu ra si po de ga".split()
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up prose with copies, near-copies, junk, blanks, ties and one very long text."""
    rng = random.Random(3)
    base = [prose(rng, rng.choice((3, 8, 40, 150, 400))) for _ in range(60)]
    found: list[str | None] = [*base, *base[:8], None, "", " \n\t ", "one", "One", prose(rng, 20_000)]
    for text in base[10:40]:
        words = text.split()
        for _ in range(rng.randint(1, 1 + len(words) // 25)):
            words[rng.randrange(len(words))] = "changed"
        found.append(" ".join(words))
    found += [f"{k}### $$$ %%% &&& " * 30 for k in range(12)]
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, text, "en", f"s{k % 3}" if k % 7 else None, "extra") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def labels(spark, texts):
    rows = [(k, 0 if text and "###" in text else 1, None) for k, text in enumerate(texts) if k % 5]
    return spark.createDataFrame([*rows, (None, 1, 0), (3, None, 0)], "doc_id long, quality int, toxic int")


def shingles(text: str | None) -> set:
    words = [w.lower() for w in WORD.findall(text or "")]
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_match_brute_force(docs, texts):
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                root = [root[j] if r == root[i] else r for r in root] if root[i] != root[j] else root
    smallest = {r: min(k for k, x in enumerate(root) if x == r) for r in set(root)}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(docs).collect()}
    assert found == {k: (len(s), smallest[root[k]]) for k, s in enumerate(sets)}


def test_quality_learned_and_ruled(docs, labels, texts):
    junk = {k for k, t in enumerate(texts) if t and "###" in t}
    clean = {k for k, t in enumerate(texts) if t and len(t.split()) >= 40} - junk
    scores = {r.doc_id: r for r in scored(docs, labels).collect()}
    assert len(scores) == len(texts) and all(0 <= r.score <= 1 for r in scores.values())
    assert all(scores[k].predicted == 1 for k in clean) and all(scores[k].predicted == 0 for k in junk)
    rules = {r.doc_id: r for r in judged(docs, labels).collect()}
    for k, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)} if len(words) < 1000 else set()
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        expected = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)
        r = rules[k]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
    assert all(rules[k].kept for k in clean) and not any(rules[k].kept for k in junk)


def test_quality_rules_count_every_trusted_document(spark):
    rows = spark.range(20_500).selectExpr("id as doc_id", "concat('text ', id) as text", "1 as quality")
    assert not gram_ratios(rows.select("doc_id", "text"), rows.select("doc_id", "quality")).any()


def test_leaks_found_whole_and_reworded(spark, texts):
    rng = random.Random(9)
    passages = [prose(rng, n) for n in (16, 30, 55)]
    words = passages[2].split()
    reworded = " ".join(w for k, w in enumerate(words) if k % 9)
    hosts = [prose(rng, 200) for _ in range(30)]
    rows = [(k, text) for k, text in enumerate(hosts)]
    rows += [(100 + k, f"{hosts[k]} {passages[k]} {hosts[k + 1]}") for k in range(3)] + [(200, hosts[5] + " " + reworded), (201, None)]
    bench = spark.createDataFrame([*enumerate(passages), (7, None), (8, "")], "item_id long, text string")
    found = leaks(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(100, 0), (101, 1), (102, 2), (200, 2)}
    assert common_subsequence([1, 2, 3, 4], [9, 2, 9, 4, 1]) == 2


def test_mix_meets_targets(docs, texts):
    rows = mixed(docs).collect()
    assert len(rows) == len(texts) and rows and mixed(docs).exceptAll(mixed(docs)).isEmpty()
    assert all(r.size == len(WORD.findall(texts[r.doc_id] or "")) and r.taken <= 3 * r.size for r in rows)
    assert targets({"a": 10, "b": 100, None: 100}) == pytest.approx({"a": 30.0, "b": 120.0, None: 60.0})


def test_language_model_counts_and_sums_to_one(docs, texts):
    rows = {r.doc_id: r for r in likelihoods(docs).collect()}
    tokens = {k: [w.lower() for w in WORD.findall(t or "")] + [None] for k, t in enumerate(texts)}
    counts: dict = {}
    for k, r in rows.items():
        for w in tokens[k] if not r.held_out else ():
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for k, r in rows.items():
        base = sum(math.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in tokens[k])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens[k]), sum(w in counts for w in tokens[k]), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    grams = np.array([0x616263, 0x616264, 0x626364], np.uint64)
    tree = context_tree.build(grams, np.array([5, 1, 3]), 2)
    for context in (0x616200, 0x7A7A00):  # one that was seen and one that wasn't
        assert (10 ** tree.log10(np.uint64(context) + np.arange(256, dtype=np.uint64))).sum() == pytest.approx(1)


def test_language_model_keeps_long_contexts_of_a_large_corpus(spark):
    # Made-up texts with over 700,000 different byte runs, and one pattern that only five bytes of context tell apart.
    rng = np.random.default_rng(4)
    noise = ["".join(map(chr, rng.integers(97, 123, 25_000))) for _ in range(40)]
    rows = [*enumerate(noise), *((100 + k, f"{'17'[k % 2]}0000{'28'[k % 2]}" * 300) for k in range(40))]
    found = {r.doc_id: r for r in likelihoods(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    grams: dict[int, int] = {}
    for k, text in rows:
        data = bytes(5) + text.encode() + b"\0"
        for at in range(len(data) - 5) if not found[k].held_out else ():
            gram = int.from_bytes(data[at : at + 6], "big")
            grams[gram] = grams.get(gram, 0) + 1
    assert len(grams) > 700_000
    tree = context_tree.build(np.array(list(grams), np.uint64), np.array(list(grams.values())), 5)
    for k, text in rows[::9]:
        data = bytes(5) + text.encode() + b"\0"
        own = np.array([int.from_bytes(data[at : at + 6], "big") for at in range(len(data) - 5)], np.uint64)
        assert found[k].score == pytest.approx(tree.log10(own).sum())


def test_chat_windows_read_back(spark):
    # Made-up turns, some of which imitate the template.
    rng = random.Random(1)
    tricky = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|", "<\\\\|x", "", None]
    turns = [(0, 0, "system", "Be brief."), (2, 0, "user", None), (None, None, None, "lost")]
    turns += [(c, k + 1, ("user", "assistant")[k % 2], rng.choice([*tricky, prose(rng, 300)])) for c in (0, 1) for k in range(40)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = formatted(table)
    assert windows.where("conv_id = 0").count() > 3
    for r in digests(windows).collect():
        own = [(t[2] or "", t[3] or "") for t in turns if t[0] == r.conv_id]
        learned = "".join(text for role, text in own if role == "assistant")
        assert r.n_turns == len(own) and r.loss_chars == len(learned)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert all(unescape(escape(t)) == t and "<|" not in escape(t) for t in tricky if t)


def test_chat_windows_repeat_long_system_turns_within_the_budget(spark):
    # Made-up turns: conversation 0 has a system turn of about 900 tokens, conversation 1 turns that fit only without history.
    rows = [(0, 0, "system", "s" * 3600), *((0, k, ("assistant", "user")[k % 2], "t" * 200) for k in range(1, 9))]
    rows += [(1, 0, "system", "Be brief."), *((1, k, ("assistant", "user")[k % 2], "t" * (900, 3900)[k % 2]) for k in range(1, 9))]
    windows = formatted(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert len(windows) > 6
    for window in windows:
        turns = read_turns(window.text)
        assert turns[0] == next((role, text) for conv, _, role, text in rows if conv == window.conv_id)
        assert sum(-(-(len(role) + len(text)) // 4) + 4 for role, text in turns) <= 1024


def test_main_text_without_surroundings(spark):
    page = (
        "<html><body><header>Site</header><ul class='menu'><li>Home</ul><div id=main><div class=post><h2>A &amp; B</h2>"
        "<p>First,  long\nparagraph, with <b>bold<br>words</b>, that goes on.<p>Short.</div><div class='comments'><p>I, for one, "
        "like, this, a, lot, really</div></div><form>Name</form><script>'</p>'</script><footer>End</footer>"
    )
    assert main_text(page) == "A & B\nFirst, long paragraph, with bold words, that goes on.\nShort."
    rows = extracted(spark.createDataFrame([(1, None, None), (2, "u", "")], "page_id long, url string, html string")).collect()
    assert [(r.page_id, r.text, r.n_chars) for r in rows] == [(1, "", 0), (2, "", 0)]


def test_main_text_inside_wrappers_named_like_surroundings():
    article = "<article><p>A first, long paragraph of the article.</p><p>And a second one.</p></article>"
    text = "A first, long paragraph of the article.\nAnd a second one."
    for start, end in (
        ("<div class='content has-sidebar'>", "</div>"), ("<div class=elementor-widget-text-editor>", "</div>"), ("<form id=page>", "</form>"),
        ("<div class='widget'>", "</div>"),
    ):
        assert main_text(f"<body>{start}<div class=menu>Home</div>{article}{end}<div class=sidebar><p>Other</p></div></body>") == text
    assert main_text("<body><form><div>Text without paragraphs, and<br>a second line.</div></form></body>") == "Text without paragraphs, and a second line."
    comments = "<div class=comments>" + "<article><p>A made-up comment, longer than the article itself.</p></article>" * 9 + "</div>"
    assert main_text(f"<body><div>{article}</div>{comments}</body>") == text


def test_main_text_keeps_anchored_parts_and_reads_attributes_whole():
    body = "<p>A long paragraph, with a comma, that is the article's text and goes on for a while.</p>"
    text = "A long paragraph, with a comma, that is the article's text and goes on for a while."
    for heading in ('<h2 id="search">Search</h2>', '<h2 id="login"><svg class="i"/>Search</h2>', '<section id="search"><h2>Search</h2></section>'):
        assert main_text(f"<body><article>{heading}{body}</article></body>") == f"Search\n{text}"
    for shown in ('data-title="The hidden cost of x"', "data-style='display: none'", 'title="none hidden"'):
        assert main_text(f"<body><article {shown}>{body}</article></body>") == text
    for gone in ("hidden", 'hidden=""', 'style="color: red; display : none"', "aria-hidden=true"):
        assert main_text(f"<body><article>{body}<div {gone}><p>Not shown, not part of it.</p></div></article></body>") == text
    assert main_text(f'<body><article>{body}</article><section id="comments"><p>First, nice!</p></section></body>') == text


def test_main_text_keeps_short_parts_beside_long_ones():
    items = [f"Item {k}, with some words, that are not, so few" for k in range(9)]
    page = "<body><div><p>Short start.</p><ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul><p>Short end.</p></div></body>"
    assert main_text(page) == "\n".join(["Short start.", *items, "Short end."])
    long = "A long sentence, with commas, that goes on, and on, for a while. " * 5
    for tag in ("section", "div"):
        parts = [long.strip(), long.strip(), "Short part."]
        page = "<body><div>" + "".join(f"<{tag}><p>{x}</p></{tag}>" for x in parts) + "</div></body>"
        assert main_text(page) == "\n".join(parts)


def test_licences_are_stated_or_inherited(spark):
    rows = [
        (1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c/x.txt", "Plain text."), (3, "a/b/LICENSE", "Licensed under CC BY-NC 4.0."),
        (4, "a/y.txt", "Licensed under the Apache License, Version 2.0.\nMore."), (5, "z/w.txt", None), (6, None, "text"), (7, "a/q.txt", ""),
    ]
    found = {r.file_no: (r.licence, r.stated_in) for r in licences(spark.createDataFrame(rows, "file_no long, path string, text string")).collect()}
    assert found == {
        1: ("MIT", "a/LICENSE"), 2: ("CC-BY-NC-4.0", "a/b"), 3: ("CC-BY-NC-4.0", "a/b/LICENSE"), 4: ("Apache-2.0", "a/y.txt"),
        5: (None, None), 6: (None, None), 7: ("MIT", "a"),
    }


def test_top_licence_covers_all_folders(spark):
    rows = [
        (1, "LICENSE", "Released under the MIT License."), (2, "src/a.c", "int a;"), (3, "src/deep/b.c", None), (4, "c.c", ""), (5, None, "text"),
        (6, "/usr/d.c", ""), (7, "lib/COPYING", "Licensed under CC BY 4.0."), (8, "lib/x/e.c", ""),
    ]
    schema = "file_no long, path string, text string"
    found = {r.file_no: (r.licence, r.stated_in) for r in licences(spark.createDataFrame(rows, schema)).collect()}
    assert found == {
        1: ("MIT", "LICENSE"), 2: ("MIT", ""), 3: ("MIT", ""), 4: ("MIT", ""), 5: (None, None), 6: (None, None),
        7: ("CC-BY-4.0", "lib/COPYING"), 8: ("CC-BY-4.0", "lib"),
    }
    absolute = spark.createDataFrame([(1, "/LICENSE", "Released under the MIT License."), (2, "/a/b.c", ""), (3, "a/b.c", "")], schema)
    assert {r.file_no: r.stated_in for r in licences(absolute).collect()} == {1: "/LICENSE", 2: "/", 3: None}


def test_archive_records_of_both_versions():
    # A made-up archive whose body contains a line that looks like a header.
    body = b"HTTP/1.1 200 OK\r\n\r\nhttp://x 1.1.1.1 20000101000000 text/html 3\nabc"
    for fields, more in (("URL IP-address Archive-date Content-type Archive-length", b""), ("URL IP-address Archive-date Content-type Result-code Archive-length", b"200 ")):
        block = f"1 0 Org\n{fields}\n".encode()
        content = b"filedesc://a 0.0.0.0 20000101000000 text/plain %d\n%s\n" % (len(block), block)
        content += b"http://a b 1.2.3.4 20010203040506 text/html %s%d\n%s\n" % (more, len(body), body)
        assert [(f["URL"], f["Archive-date"], b) for _, f, b in arc_records(content)] == [("http://a b", "20010203040506", body)]


def test_empty_tables(spark, docs, labels):
    none, bench = docs.where("false"), spark.createDataFrame([(1, "some benchmark words here")], "item_id long, text string")
    for result in (near_copies(none), scored(none, labels), judged(none, labels), mixed(none), likelihoods(none), leaks(none, bench)):
        assert result.isEmpty()
