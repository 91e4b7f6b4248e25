"""Near duplicates, repeated text, line de-duplication, packing, the quality
models and the pipeline on small made-up corpora."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from reviewgate.llm import line_dedup, near_dedup, packing, quality_classifier, quality_rules, repeated_text
from reviewgate.llm.burrows_wheeler import repeated, transform
from reviewgate.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def made_up_corpus(n: int = 160, seed: int = 2) -> list[tuple]:
    """Documents with exact and near copies, shared passages, repeated rows,
    nulls, empty and short texts."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9))) for _ in range(900)]

    def lines(k: int) -> str:
        return "\n".join(" ".join(rng.choice(words) for _ in range(rng.randint(6, 14))) for _ in range(k))

    passage, texts = lines(9), [None, "", " \n ", "few words", "few words"]
    while len(texts) < n:
        text, kind = lines(rng.randint(6, 14)), rng.random()
        if kind < 0.15:
            text = f"{lines(2)}\n{passage}\n{lines(2)}"
        elif kind < 0.5 and texts[-1] and len(texts[-1]) > 200:
            text = texts[-1]
            for _ in range(rng.choice([0, 1, 3, 8])):
                at = rng.randrange(len(text))
                text = text[:at] + rng.choice("xyzé") + text[at + 1:]
        texts.append(text)
    rows = [(3 * i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    return rows + rows[20:22]


@pytest.fixture(scope="module")
def corpus(spark):
    return spark.createDataFrame(made_up_corpus(), DOCS).repartition(3)


def test_components_of_paths_stars_and_pairs(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 5), (5, 7), (3, 3)]
    found = dict(tuple(r) for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect())
    assert found == {**{i: 10 for i in range(11, 41)}, **{i: 100 for i in range(101, 130)}, 7: 5}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_a_common_licence_text_makes_no_candidates(spark, monkeypatch):
    """400 documents of which 43 % is one licence text, and one pair that is really near."""
    rng, compared = random.Random(8), []
    licence = " ".join(f"clause{i}" for i in range(130))
    texts = [f"{licence} {' '.join(str(rng.random()) for _ in range(170))}" for _ in range(400)]
    texts.append(texts[17] + " more")
    links = near_dedup._links
    monkeypatch.setattr(near_dedup, "_links", lambda placed, *rest: compared.append(placed.count()) or links(placed, *rest))
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    assert {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs).where("not kept").collect()} == {400: 17}
    assert sum(compared) < 20


@pytest.mark.parametrize("block_shingles", [300_000, 4_000])
def test_near_duplicates_equal_brute_force(spark, corpus, monkeypatch, block_shingles):
    """Also with blocks so small that clusters need several tiles."""
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", block_shingles)
    monkeypatch.setattr(near_dedup, "BLOCK_SIGNATURES", 50_000 if block_shingles > 4_000 else 3)
    sets = defaultdict(set)
    for doc_id, text, *_ in made_up_corpus():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] |= {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    component = {i: i for i in sets}
    for _ in range(len(sets)):
        before = dict(component)
        for a in sets:
            for b in sets:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
        if before == component:
            break
    rows = near_dedup.near_duplicates(corpus).collect()
    assert len(rows) == len(made_up_corpus())
    assert {r.doc_id: r.component_id for r in rows} == component
    assert all(r.kept == (r.doc_id == r.component_id) and r.n_shingles == len(sets[r.doc_id]) for r in rows)
    assert len({*component.values()}) < len(component) - 10


def test_merged_transforms_find_what_occurs_twice():
    rng = random.Random(1)
    for _ in range(100):
        texts = [bytes(rng.choice(b"ab") for _ in range(rng.randint(8, 30))) for _ in range(rng.randint(2, 8))]
        counts = Counter(t[i:i + 8] for t in texts for i in range(len(t) - 7))
        found = set()
        cut = rng.randint(1, len(texts) - 1)
        for first, shard, starts in zip((0, cut), (texts[:cut], texts[cut:]), repeated([transform(s, 4) for s in (texts[:cut], texts[cut:])], 8)):
            edges = np.concatenate(([0], np.cumsum([len(t) + 1 for t in shard])))
            owner = np.searchsorted(edges, starts, side="right") - 1
            found |= {(first + int(o), int(s - edges[o])) for o, s in zip(owner, starts) if s - edges[o] <= len(shard[o]) - 8}
        assert found == {(k, i) for k, t in enumerate(texts) for i in range(len(t) - 7) if counts[t[i:i + 8]] > 1}


@pytest.mark.parametrize("length", [200, 60])
def test_repeated_text_is_exact_to_the_byte(spark, corpus, length):
    rows = made_up_corpus() + [(9_000, "ab" * 300, "en", "s", 600), (9_001, "é" * 150, "en", "s", 150)]
    data = [(i, (t or "").encode()) for i, t, *_ in rows]
    counts = Counter(b[k:k + length] for _, b in data for k in range(len(b) - length + 1))
    want = Counter()
    for i, b in data:
        covered = [False] * len(b)
        for k in range(len(b) - length + 1):
            if counts[b[k:k + length]] > 1:
                covered[k:k + length] = [True] * length
        runs = sum(c and not p for c, p in zip(covered, [False, *covered]))
        want[i, len(b), sum(covered), runs, bytes(x for x, c in zip(b, covered) if not c)] += 1
    got = repeated_text.remove_repeated_text(spark.createDataFrame(rows, DOCS), length).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == want
    assert sum(n > 0 for _, _, n, _, _ in want) > 20


def test_line_dedup_keeps_one_copy_and_clean_documents(spark, corpus):
    texts = {i: t for i, t, *_ in made_up_corpus()}
    rows = line_dedup.remove_repeated_lines(corpus, removed_column="removed").collect()
    assert len(rows) == len(made_up_corpus()) and rows[0].asDict().keys() == {*corpus.columns, "removed"}
    whole = Counter(line for t in texts.values() for line in (t or "").split("\n"))
    for r in rows:
        lines = (texts[r.doc_id] or "").split("\n")
        assert r.removed == len(lines) - len((r.text or "").split("\n")) or not r.text
        if max(whole[line] for line in lines) == 1:
            assert r.text == texts[r.doc_id]
    left = {line for r in rows for line in (r.text or "").split("\n")}
    assert {line for line in whole if line.strip()} <= left  # nothing is lost from the corpus
    assert sum(r.removed for r in rows) > 50


def cleaned_lines(spark, texts: list) -> dict[int, tuple]:
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    rows = line_dedup.remove_repeated_lines(docs, removed_column="n").collect()
    assert len(rows) == len(texts)
    return {r.doc_id: (r.text, r.n) for r in rows}


def test_line_dedup_finds_passages_and_long_lines_inside_other_text(spark):
    long, pair = " ".join(f"w{k}" for k in range(50)), " ".join(f"v{k}" for k in range(47)) + "\n\nthree more words"
    texts = [f"a {i}\n{part}\nb {i}" for part in (pair, long) for i in range(30)] + ["one\nb 7", None, ""]
    got = cleaned_lines(spark, texts)
    assert got[0] == (texts[0], 0) and got[30] == (texts[30], 0)
    assert all(got[i] == (f"a {i % 30}\nb {i % 30}", 3 if i < 30 else 1) for i in range(60) if i % 30)
    assert [got[i] for i in (60, 61, 62)] == [(texts[60], 0), (None, 0), ("", 0)]


def test_line_dedup_leaves_source_code_with_common_lines(spark):
    """Small made-up functions with different bodies and the same ends."""
    end = "        }\n    }\n    return total;\n}"
    texts = [f"int f{i}(int n) {{\n    for (;;) {{\n        if (n > {i}) {{\n            total += {i};\n{end}" for i in range(20)]
    assert cleaned_lines(spark, texts) == {i: (t, 0) for i, t in enumerate(texts)}


def test_line_dedup_keeps_every_passage_whole_somewhere(spark):
    """Passages that overlap, nest and repeat, against a search through all texts."""
    rng = random.Random(12)
    stock = [[" ".join(f"{p}.{k}.{w}" for w in range(rng.choice([3, 12, 30]))) for k in range(6)] for p in range(8)]
    docs = []
    for i in range(90):
        lines = [f"own {i} start"]
        for _ in range(rng.randint(1, 4)):
            passage = rng.choice(stock)
            at = rng.randrange(4)
            lines += passage[at:at + rng.randint(2, 6)] + [f"own {i} {rng.random()}"] * rng.randint(0, 1)
        docs.append(lines)
    left = {i: text.split("\n") for i, (text, _) in cleaned_lines(spark, ["\n".join(d) for d in docs]).items()}
    whole = {pair for lines in left.values() for pair in zip(lines, lines[1:])}
    first = {}
    for i, lines in enumerate(docs):
        for k, pair in enumerate(zip(lines, lines[1:])):
            first.setdefault(pair, (i, k))
    removed = 0
    for i, lines in enumerate(docs):
        kept = Counter(left[i])
        earlier = "\n".join(["", *("\n".join([*d, ""]) for d in docs[:i])])
        for k, line in enumerate(lines):
            if not kept[line]:
                removed += 1
                assert {(lines[k - 1], line), (line, (lines + [""])[k + 1])} & whole
            elif lines.count(line) == 1:
                spans = [lines[a:b] for a in range(k + 1) for b in range(k + 1, len(lines) + 1)]
                found = any(sum(len(x.split()) for x in s) >= 50 and len({first[p][0] for p in zip(s, s[1:])} | {i}) == 2
                            and "\n" + "\n".join(s) + "\n" in earlier for s in spans if len(s) > 1)
                keeps = any(0 <= a < len(lines) - 1 and first[lines[a], lines[a + 1]] == (i, a) for a in (k - 1, k))
                assert keeps or not found
    assert removed > 100


def test_packing_is_lossless(spark, corpus):
    capacities = (16, 64, 128)
    rows = packing.pack(corpus, capacities).collect()
    pieces = defaultdict(list)
    for r in rows:
        assert r.n_words == sum(r.piece_words) <= r.capacity and r.capacity in capacities
        assert r.capacity == min(c for c in capacities if c >= r.n_words)
        for doc_id, first, n, text in zip(r.doc_ids, r.first_words, r.piece_words, r.texts):
            assert len(WORD.findall(text)) == n
            pieces[doc_id].append((first, text))
    for doc_id, text, *_ in made_up_corpus():
        found = "".join(t for _, t in sorted({*pieces[doc_id]}))
        assert found == (text if WORD.search(text or "") else "")
    assert packing.pack(corpus.limit(0)).count() == 0


def test_best_fit_leaves_little_room():
    lengths = np.random.default_rng(1).integers(1, 1_500, 3_000)
    place, sizes = packing.best_fit(lengths)
    used = np.bincount(place, lengths)
    assert (used <= sizes).all() and {*sizes.tolist()} <= {*packing.CAPACITIES}
    assert used.sum() > 0.98 * sizes.sum()


def labelled_corpus(spark, n: int = 600):
    """Made-up prose labelled good, and text full of signs or capitals labelled bad."""
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9))) for _ in range(900)]
    docs, labels = [], []
    for i in range(n):
        good = i % 3 > 0
        text = " ".join(rng.choice(words) + ("" if good else rng.choice(["##", "!!", "%%%"])) for _ in range(rng.randint(60, 200)))
        docs.append((i, text if good or i % 2 else text.upper()))
        labels.append((i, int(good)))
    return (spark.createDataFrame(docs + [(n, None), (n + 1, "")], "doc_id bigint, text string"),
            spark.createDataFrame(labels + [(5_000, None), (5_001, 7)], "doc_id bigint, quality int"))


def test_quality_models_judge_unseen_documents(spark):
    docs, labels = labelled_corpus(spark)
    seen = labels.where(~quality_classifier.held_out("doc_id"))
    truth = {r.doc_id: r.quality for r in labels.subtract(seen).join(docs, "doc_id").collect()}
    model = quality_classifier.fit(docs, seen)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", quality_classifier.score("text", model).alias("s")).collect()}
    assert np.mean([(scores[i] >= 0.3) == q for i, q in truth.items()]) > 0.95 and None not in scores.values()
    judged = {r.doc_id: r for r in quality_rules.judge(docs, quality_rules.fit(docs, seen)).collect()}
    assert np.mean([judged[i].kept == q for i, q in truth.items()]) > 0.95
    assert judged[600].base_failed and not judged[601].kept


def test_quality_models_without_labels_decide_by_limits_alone(spark):
    docs, labels = labelled_corpus(spark, 30)
    assert quality_rules.fit(docs, labels.limit(0)) is None
    assert all(r.kept != r.base_failed for r in quality_rules.judge(docs, None).collect())
    scored = docs.select(quality_classifier.score("text", quality_classifier.fit(docs, labels.limit(0))).alias("s"))
    assert {r.s for r in scored.collect()} == {0.5}


def test_pipeline_leaves_nothing_of_later_copies(spark):
    rng = random.Random(3)
    texts = ["\n".join(f"{i} " + " ".join(rng.choices("abcdefgh", k=rng.randint(1, 70))) for _ in range(i + 2)) + "\n\n" for i in range(20)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate(texts + texts)], DOCS)
    short = {(i + 20, t) for i, t in enumerate(texts) if len(t.split()) < line_dedup.PASSAGE_WORDS}  # left to near de-duplication
    assert {(r.doc_id, r.text) for r in corpus_pipeline.remove_repeated_lines(spark, docs, "").collect()} == {*enumerate(texts)} | short


def test_pipeline_stages_keep_the_columns_and_end_in_sequences(spark, tiny_root):
    docs = spark.read.parquet(f"{tiny_root}/documents.parquet")
    columns = docs.columns
    sequences = corpus_pipeline.run(spark, tiny_root)
    assert 4 <= len(corpus_pipeline.STAGES) <= 5
    assert 0 < len({i for r in sequences.collect() for i in r.doc_ids}) < docs.count()
    assert corpus_pipeline.drop_near_duplicates(spark, docs, tiny_root).columns == columns
    assert corpus_pipeline.redact_secrets(spark, docs, tiny_root).columns == columns
