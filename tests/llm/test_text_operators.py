"""Fingerprints, secret scan, BPE, text statistics and HTML extraction against
plain versions of the same rules. All texts, keys and tokens are made up."""

from __future__ import annotations

import base64
import json
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from reviewgate.llm import bpe, fingerprints, html_extraction, secret_scan, text_statistics
from reviewgate.llm.text_arrays import blocks, from_arrow, shingle_sets

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n\t ", "one", "a b c d", "a b c d e", "a b c d e " * 40, "é ü\x0bñ\r\nß 漢字 😀 x",
             "same line here\nsame line here\n\nsame line here", "x" * 70_000, "## $$ %% &&"]


def shingles(text: str | None, size: int = 5) -> set:
    words = WORD.findall(text or "")
    return {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


def random_texts(n: int, seed: int = 1) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(rng.choice("ab cd éf gh ij\n kl\t mn".split(" ")) for _ in range(rng.randint(0, 60))) for _ in range(n)]


def test_shingle_sets_have_one_hash_for_each_shingle():
    texts = ODD_TEXTS + random_texts(200)
    sets = [*shingle_sets(from_arrow(pa.array(texts)), 5)]
    assert [len(s) for s in sets] == [len(shingles(t)) for t in texts]
    for a, b, s, t in zip(texts, texts[1:], sets, sets[1:]):
        assert len(np.intersect1d(s, t)) == len(shingles(a) & shingles(b))


def test_statistics_match_a_plain_count():
    for text in ODD_TEXTS + random_texts(200):
        words = WORD.findall(text or "")
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
        want = {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
                "n_lines": len(lines), "n_dup_lines": len(lines) - len({*lines}), "n_repeat_words": len(repeated),
                "n_distinct_words": len({*words})}
        [block] = blocks(from_arrow(pa.array([text], pa.string())))
        found = text_statistics.statistics(block)
        assert {k: int(found[k][0]) for k in want} == want


def test_fingerprints_estimate_and_merge(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(4000)]
    base = [rng.choice(words) for _ in range(1500)]
    edited = base[:1000] + [rng.choice(words) for _ in range(500)]
    rows = [(1, " ".join(base)), (1, " ".join(edited)), (2, "a b c"), (2, "a b c"), (3, None), (None, "")]
    df = spark.createDataFrame(rows, "key int, text string").withColumn("fingerprint", fingerprints.fingerprint("text"))
    got = [r.fingerprint for r in df.collect()]
    a, b = (fingerprints.unpack(x) for x in got[:2])
    real = len(shingles(rows[0][1]) & shingles(rows[1][1])) / len(shingles(rows[0][1]) | shingles(rows[1][1]))
    assert abs(fingerprints.resemblance_of(a, b, 128) - real) < 0.15
    assert abs(fingerprints.containment_of(a, b, 128) - 996 / 1496) < 0.15
    assert abs(fingerprints.count_of(a, 128) / len(shingles(rows[0][1])) - 1) < 0.3
    assert got[2] == got[3] and got[4] == got[5] == ""
    merged = {r.key: r.fingerprint for r in fingerprints.merge_fingerprints(df, "key").collect()}
    union = np.union1d(a, b)[:128]
    assert merged == {1: fingerprints.pack(union), 2: got[2], 3: "", None: ""}


def der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    size = bytes([len(body)]) if len(body) < 128 else bytes([0x82]) + len(body).to_bytes(2, "big")
    return bytes([tag]) + size + body


def encoded(data: bytes) -> str:
    return base64.urlsafe_b64encode(data).decode().rstrip("=")


# Made-up keys and tokens: they have the right structure and random content.
RSA_KEY = der(0x30, der(2, b"\0"), *(der(2, bytes([1 + i]) * 40) for i in range(8)))
SHORT_END = der(0x30, der(2, b"\0"), *(der(2, bytes([1 + i]) * 40) for i in range(7)), der(2, b"\7" * 48))
SIGNED = ".".join([encoded(json.dumps({"alg": "HS256", "typ": "JWT"}).encode()), encoded(b'{"sub": "nobody"}'), "c2lnbmF0dXJl"])


@pytest.mark.parametrize("text, kinds", [
    (None, []), ("", []), ("plain words, nothing else", []), ("token = abc", []),
    ('Api_Key: "abcdef" and PASSWORD=12345', ["assign"]), ("AKIA" + "Q" * 16, ["access"]), ("AKIA" + "Q" * 15, []),
    ("0123456789abcdef01234567", ["hex"]), ('token = "' + "ab" * 20 + '"', ["assign", "hex"]), (f"see {SIGNED} here", ["signed_token"]),
    ("ey" + "Ab" * 20 + ".ey" + "Cd" * 10 + ".x", []), (base64.b64encode(RSA_KEY).decode(), ["private_key"]),
    (base64.encodebytes(RSA_KEY).decode(), ["private_key"]), (base64.b64encode(RSA_KEY[:-3]).decode(), []),
    (RSA_KEY.hex(), ["hex", "private_key"]),
    *((f'"key": "-----BEGIN RSA PRIVATE KEY-----{end}{wrapped.replace(chr(10), end)}-----END RSA PRIVATE KEY-----{end}"', ["private_key"])
      for wrapped in (base64.encodebytes(RSA_KEY).decode(), base64.encodebytes(SHORT_END).decode())
      for end in ("\\n", "\\r\\n", "\\\\n", "\n")),
])
def test_secrets_are_found_by_form_or_structure(text, kinds):
    assert [kind for _, _, kind in secret_scan.find_secrets(text)] == kinds
    if kinds:
        assert secret_scan.find_secrets(secret_scan.redacted(f"é {text}", "[SECRET]")) == []


@pytest.mark.parametrize("longer", [0, 1, 2])
@pytest.mark.parametrize("wrapped", [False, True])
@pytest.mark.parametrize("padded", [False, True])
def test_private_keys_end_where_their_length_says(longer, wrapped, padded):
    """Made-up keys of all three padding lengths, next to words, paths and each other."""
    key = der(0x30, der(2, b"\0"), *(der(2, bytes([1 + i]) * 40) for i in range(7)), der(2, b"\7" * (40 + longer)))
    text = (base64.encodebytes(key) if wrapped else base64.b64encode(key)).decode().strip()
    text = text if padded else text.rstrip("=")
    for before, between, after in (("", "\n", ""), ("MAPPEDintoAverylongword ", " ", " extraordinarilylongword"), ("a\n", "\n", "\n/usr/local/share/certificates")):
        found = secret_scan.find_secrets(before + text + between + text + after)
        second = len(before + text + between)
        assert found == [(len(before), len(before + text), "private_key"), (second, second + len(text), "private_key")]


def test_signed_tokens_may_have_an_indented_header():
    # A made-up token.
    token = ".".join([*(encoded(json.dumps(part, indent=1).encode()) for part in ({"alg": "HS256"}, {"sub": "nobody"})), "c2lnbmF0dXJl"])
    assert secret_scan.find_secrets(f"see {token}") == [(4, 4 + len(token), "signed_token")]


def test_secret_scan_ignores_other_columns_and_keeps_rows(spark):
    rows = [(1, "token: abcdefgh", "x"), (1, "token: abcdefgh", "x"), (None, None, None)]
    found = secret_scan.scan(spark.createDataFrame(rows, "doc_id bigint, text string, spans string")).collect()
    assert [(r.doc_id, r.n_assign, r.spans) for r in found] == [(1, 1, "assign:0:15")] * 2 + [(None, 0, "")]
    assert secret_scan.scan(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_bpe_equals_the_tokenizers_library():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)
    library, own = Tokenizer.from_file(path), bpe.Vocabulary(path)
    library.no_padding()
    library.no_truncation()
    rng = random.Random(5)
    texts = [t or "" for t in ODD_TEXTS] + ["x<|endoftext|> Y<|startoftext|>", "ΑΣ ΟΔΟΣ", "it's é \x1c a\x85b"]
    texts += ["".join(rng.choice("the quick brownsing's éÉ!?.,0123 ") for _ in range(rng.randint(1, 80))) for _ in range(3000)]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text).tolist() == ids
        assert own.decode(own.encode(text)).decode() == library.decode(ids, skip_special_tokens=False)


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><header>Top</header>
<nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies</div><article><h1>A &amp; B</h1>
<p>One <b>bold</b>\n  word<br>more<p>Two &lt;x&gt;<script>var a = "<p>no</p>";</script></p><ul><li>i<li>ii</ul>
<div class="comments"><p>First!</p></div></article><aside>Side</aside><form>Name</form><footer>&copy; all</footer></body>"""


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("just text", "just text"), (PAGE, "A & B\nOne bold word more\nTwo <x>\ni\nii"),
    ("<body><p>a<p>b<div class=sidebar>c</div>", "a\nb"), ("<article>cut of<p>here <a href='x", "cut of\nhere"), ("<!-- open", ""),
    ("a < b <!-- c --> d", "a < b d"),
    ("<div class=content-sidebar-wrap><p>a</p><div class='left-sidebar'>b</div></div>", "a"),
    ("<div id=page class=has-sidebar><main><p>a</main></div>", "a"),
    ("<div class=widget><article><p>a</p><div class=share>b</div></article><div id=comments><article>c</article></div></div>", "a"),
    ("<main><div class=widget><article>a</article></div></main>", "a"),
])
def test_main_text_of_odd_pages(html, text):
    assert html_extraction.main_text(html) == text


def test_style_tree_cuts_what_all_pages_of_a_site_repeat(spark):
    pages = [(i, f"https://Site.example:80/{i}", f"<body><div class=x>Same on all</div><p>Own text {i}</p><p>Also {i * i}</p>")
             for i in range(20)]
    pages += [(20, "https://other.example/", "<div class=x>Same on all</div>"), (21, None, "<div class=x>Same on all</div>"), (22, "x", None)]
    rows = {r.page_id: (r.text, r.n_chars) for r in html_extraction.extract(
        spark.createDataFrame(pages, "page_id bigint, url string, html string").selectExpr("*", "url AS host", "1 AS text")).collect()}
    assert all(rows[i][0] == f"Own text {i}\nAlso {i * i}" for i in range(20))
    assert rows[20] == rows[21] == ("Same on all", 11) and rows[22] == ("", 0)


def test_style_tree_keeps_articles_that_a_site_repeats(spark):
    copies = [(i, f"https://mirror.example/{i}", f"<div class=x>Menu</div><p>Article {i % 3}</p>") for i in range(60)]
    marked = [(i, f"https://news.example/{i}", f"<div>Menu</div><article><h2>Background</h2><p>Same</p></article><div>{i}</div>")
              for i in range(60, 80)]
    headed = [(i, f"https://blog.example/{i}", f"<div><h2>Menu</h2><p class=m>Same</p></div><div class=t><h2>Background</h2><p>Own {i}</p></div>")
              for i in range(80, 100)]
    rows = {r.page_id: r.text for r in html_extraction.extract(
        spark.createDataFrame(copies + marked + headed, "page_id bigint, url string, html string")).collect()}
    assert all(rows[i] == f"Menu\nArticle {i % 3}" for i in range(60))
    assert all(rows[i] == "Background\nSame" for i in range(60, 80))
    assert all(rows[i] == f"Background\nOwn {i}" for i in range(80, 100))
