"""Rules that work on one text, against plain statements of the same rules.

All pages, words and texts here are made up for the tests.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from edgelens.llm import token_store
from edgelens.llm.jobs import tokenizer_json
from edgelens.llm.main_text import main_text
from edgelens.llm.piece_counts import counter_of, vocabulary_pieces
from edgelens.llm.simhash import fingerprint, join_tries
from edgelens.llm.token_store import chunk_ids
from edgelens.llm.toxicity import Channel, ToxicityModel, _count_letters, tokens

needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")

PROSE = "A long enough sentence, with commas, that reads like the text of an article."


@pytest.mark.parametrize(
    "page, text",
    [
        (None, ""),
        ("", ""),
        ("<script>var a = '<p>no</p>';</script><p", ""),
        ("just text &amp; more", "just text & more"),
        (f"<nav><a href='/'>Home</a></nav><article><h1>Title</h1><p>{PROSE}<p>So  it\n is.</article><footer>x</footer>",
         f"Title\n{PROSE}\nSo it is."),
        (f"<body><div class='cookie-notice'>{PROSE}</div><div id=main><p>{PROSE}</p><p>a &lt; b<br>c</p></div>"
         f"<div class='comments'><p>{PROSE}</p></div><form>{PROSE}</form></body>", f"{PROSE}\na < b c"),
        (f"<div><p>{PROSE}</p></div><div><p>{PROSE}</p></div><div><a href='/'>one</a> <a href='/'>two</a></div>",
         f"{PROSE}\n{PROSE}"),
        (f"<article><p>{PROSE}<!-- gone --></p><aside>{PROSE}</aside><table><tr><td>1<td>2</table>", f"{PROSE}\n1\n2"),
        (f"<article style='overflow:hidden' title='a hidden gem'><p>{PROSE}</p><p hidden>{PROSE}</p></article>", PROSE),
        (f"<div class='post no-comments'><p>{PROSE}</p></div><div class='post no-comments'><p>{PROSE}</p></div>",
         f"{PROSE}\n{PROSE}"),
        (f"<form><div class='content sidebar-right'><div class=widget-text>{f'<p>{PROSE}</p>' * 3}</div>"
         f"<div class=sidebar>{PROSE}</div></div></form><div>About us</div>", f"{PROSE}\n{PROSE}\n{PROSE}\nAbout us"),
        (f"<div class=ad>{PROSE}</div><article>Brief.</article>", "Brief."),
        (f"<body><h1><a href='/'>Title</a></h1>By <a href='/'>Jo</a>, today<div><a href='/'>Home</a> <a href='/'>Up</a>"
         f"<p>Short lead.</p><div>{f'<p>{PROSE}</p>' * 5}</div><ul><li>one<li>two</ul><table><tr><td>3</table>"
         f"<ul><li><a href='/'>More</a></ul></div></body>",
         "\n".join(["Title", "By Jo, today", "Short lead.", *[PROSE] * 5, "one", "two", "3"])),
        (f"<div><p>{PROSE}</p></div><div id=comments>{f'<p>{PROSE}</p>' * 9}</div>", PROSE),
    ],
)  # every page is made up
def test_main_text(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("piece", ["<div>", '<a "', "</b>", "<p><b>", "<", "<!--", "&amp;", "<li>"])
def test_broken_markup_takes_linear_time(piece):
    main_text(piece * 20_000)


@needs_tokenizer
@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from([b"the", b"ing", b" ", b"un", b"\xc3\xa9", b"tion", b"q", b"!!", b"=", b"--"]), max_size=9))
def test_piece_counts_equal_greedy_matching(parts):
    content = tokenizer_json()
    pieces = set(vocabulary_pieces(content)) | {bytes([b]) for b in range(256)}
    text, rest, expected = b"".join(parts), b"".join(parts), 0
    while rest:
        rest = rest[next(n for n in range(len(rest), 0, -1) if rest[:n] in pieces) :]
        expected += 1
    assert counter_of(content).count(text) == expected


@needs_tokenizer
@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["the", "Ab", " ", "  ", "\n", "\t", "é", "'s", "!!", "12", "<|endoftext|>", "漢字", "\r\n", " ", "x."])))
def test_chunks_have_the_ids_of_the_whole_text(parts):
    content, text = tokenizer_json(), "".join(parts)
    expected = Tokenizer.from_str(content).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(chunk_ids(content).encode(text), "<u4").tolist() == expected


PARTS = ["the", "Ab", "été", " ", " ", " ", "  ", "\n", "\t", "'s", ",", "!!", "12", "<|endoftext|>", "漢字", "\r\n", "\u00a0", "x."]


@needs_tokenizer
@settings(max_examples=500, deadline=None)
@given(st.lists(st.none() | st.lists(st.sampled_from(PARTS)).map("".join), min_size=1, max_size=5))
def test_texts_encoded_together_have_their_own_ids(texts):
    known = chunk_ids(tokenizer_json())
    ids, ends = known.encode_all(pa.array(texts, pa.string()))
    found = [part.tolist() for part in np.split(ids, ends)]
    assert found == [*(known.tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts), []]


@needs_tokenizer
def test_words_that_come_again_are_encoded_once(monkeypatch):
    monkeypatch.setattr(token_store, "REMEMBERED_WORDS", 8)
    known, asked = token_store.ChunkIds(tokenizer_json()), []
    encode = known.letters_only
    monkeypatch.setattr(known, "letters_only", lambda text: asked.append(text) or encode(text))
    for new in ("one two three", "four five six", "seven eight nine", "ten eleven twelve"):
        known.encode_all(pa.array([f"- again, {new}", f"- again. {new}! (again) again"]))
    assert asked.count(" again") == 1 and len(asked) == 13 and len(known.words) <= 8
    known.encode_all(pa.array(["- " + "long" * 100]))
    assert max(map(len, known.words.to_pylist())) < 10


@given(st.text(alphabet="aB \t é,", max_size=40))
def test_fingerprint_is_the_majority_of_the_shingle_hashes(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text) % (1 << 64) == expected


@pytest.mark.parametrize("seed", range(5))
def test_trie_join_links_what_comparing_all_pairs_links(seed):
    random = np.random.default_rng(seed)
    values = np.repeat(random.integers(0, 1 << 63, 5, dtype=np.uint64), 30)
    for _ in range(seed):
        values ^= np.uint64(1) << random.integers(0, 64, len(values)).astype(np.uint64)
    values = np.unique(values)
    near = (np.bitwise_count(values[:, None] ^ values) <= 3) & ((values[:, None] ^ values) >> np.uint64(48) == 0)
    expected = np.arange(len(values))
    for _ in values:
        expected = np.array([expected[row].min() for row in near])
    assert (join_tries(values, 16, 3) == expected).all()


def test_disguised_words_are_restored():
    channel = Channel.of(_count_letters(["you are an idiot and a loser", "the moron said so", "trash"] * 20))
    for token, word in {"1d10t": "idiot", "l00000ser": "loser", "m0r0n!!": "moron", "tr@sh": "trash", "plain": "plain", "42": ""}.items():
        assert channel.restore(token) == word
    assert "idiot" in tokens("an i d i o t here") and tokens(None) == set()


def test_stretched_words_are_restored():
    channel = Channel.of(_count_letters(["the moron said so", "a letter, all better"] * 20))
    # Made-up spellings.
    words = {"m" + "o" * 90 + "ron": "moron", "mooron": "moron", "letter": "letter", "x1" * 30 + "m0r0n": None, "дуууурак": "дурак"}
    for token, word in words.items():
        restored = channel.restore(token)
        assert restored == word if word else restored.endswith("moron")
    assert len(channel.restore("a1" * 50_000)) == 100_000 and channel.restore(";:" * 50_000 + "a") == "a"


def test_words_written_apart_are_found():
    channel = Channel.of(_count_letters(["you are an idiot and a loser", "such a moron said so", "more on that"] * 20))
    model = ToxicityModel(channel, {"idiot": 5.0, "moron": 5.0, "moron-": 5.0})
    # Made-up insults.
    for text in ("an i d i o t here", "such a m o r o n", "y o u a r e a n i d i o t", "a m 0 r 0 n", "two mo rons", "a m o o o r o n"):
        assert model.strength(text) == 5, text
    for text in ("more on that", "a b c d e f", "an id", None):
        assert model.strength(text) == 0, text


def test_parts_are_weighed_only_if_they_could_tell_more(monkeypatch):
    channel = Channel.of(_count_letters(["such a moron said so", "an idiot"] * 20))
    model, weighed = ToxicityModel(channel, {"moron": 5.0, "moron-": 5.0, "idiot": 6.0}), []
    is_one_word = Channel.is_one_word
    monkeypatch.setattr(Channel, "is_one_word", lambda self, parts: weighed.append(parts) or is_one_word(self, parts))
    # Made-up insults.
    assert model.strength("two mo rons and a moron") == 5 and not weighed
    assert model.strength("an id iot and a moron") == 6 and weighed == [["id", "iot"]]


def test_articles_keep_parts_whose_names_only_sound_like_chrome():
    parts = ['<div class="social-history">One</div>', '<section id="menu-of-the-day">Two</section>',
             '<p class="share-price">Three</p>', '<p class="notice-period">Four</p>']
    chrome = ['<div class="share-buttons">x</div>', '<div class="ad">x</div>', '<div id="user-comments">x</div>',
              '<ul class="related-reading"><li><a href="/">x</a></li></ul>', '<p class="cookie-notice">x</p>']
    line = '<p>An <svg class="icon"><g><path d=""/></g></svg> icon and a <button>x</button> button <select><option>x</select> here</p>'
    page = f"<body><article><p>{'Long text, with commas. ' * 9}</p>{''.join(parts + chrome)}{line}</article></body>"
    assert main_text(page).split("\n")[1:] == ["One", "Two", "Three", "Four", "An icon and a button here"]
