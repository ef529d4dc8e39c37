"""The corpus operators on small tables built here, against brute force, libraries and exact round trips.

All texts and pages are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from geotrail.llm import decontamination, fingerprints, languages, licenses, main_text, mixing, near_duplicates, quality, token_counts, token_files

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, id long, size long, rest string"
LONG = " ".join(f"w{i % 997}x" for i in range(60_000))


def documents(spark, rows):
    """Rows of (doc_id, text, source), with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), 7, 8, "r") for i, t, s in rows], COLUMNS)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    vocabulary = [f"{a}{b}" for a in ("ba", "ko", "ri", "té", "Mu") for b in ("n", "lo", "st", "ve.")]
    base = [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(1, 120))) for _ in range(25)]
    near = [t.replace(" ", "  ", 1) + " end" for t in base[:8]]
    texts = [*base, *near, base[0], base[0], None, "", " \n\t", "one", "two words", LONG]
    return [(i * 3 + 1, t, rng.choice(["a", "b", None])) for i, t in enumerate(texts)]


def test_near_duplicates_equal_brute_force(spark, rows):
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for i, text, _ in rows:
        w = words((text or "").translate(low))
        sets[i] = {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates.near_duplicates(documents(spark, rows), width=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_repeated_rows_stay_once(spark, scratch):
    a, b = "one two three four five six seven", "a text of its own that is unlike the others"
    rows = [(1, a, "x"), (1, a, "x"), (2, a, "x"), (2, a, "x"), (3, b, "x"), (4, None, "x"), (4, None, "x"), (None, b, "x"), (None, a, "x")]
    docs = documents(spark, rows)
    left = corpus_pipeline.without_near_duplicates(spark, docs, scratch)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in left.collect()) == sorted([(0, a), (0, b), (1, a), (3, b), (4, "")])


def test_passages_equal_brute_force_and_go(spark, rows):
    text = rows[3][1] + " padding of ten words that the item has as well too"
    items = spark.createDataFrame([(1, text), (2, "Two... WORDS"), (2, None), (None, "one"), (3, "")], "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.find_passages(documents(spark, rows), items).collect()}
    two, one = got[rows[-2][0]], got[rows[-3][0]]
    assert (two.n_words, two["items"], [tuple(s) for s in two.spans]) == (2, ["2"], [(0, 2)])
    assert (one["items"], [tuple(s) for s in one.spans]) == ([], [(0, 1)])
    phrases = [decontamination.split_words(t.encode()) for t in (text, "two words", "one")]
    windows = {tuple(p[k : k + min(10, len(p))]) for p in phrases for k in range(max(1, len(p) - 9))}
    for i, t, _ in rows:
        w, hit = decontamination.split_words((t or "").encode()), set()
        for n in {len(x) for x in windows}:
            hit.update(j for k in range(len(w) - n + 1) if tuple(w[k : k + n]) in windows for j in range(k, k + n))
        assert (got[i].n_words, sum(s.end - s.start for s in got[i].spans)) == (len(w), len(hit))
    clean = decontamination.remove_passages(documents(spark, rows), items)
    assert clean.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    assert decontamination.find_passages(clean, items).where("size(spans) > 0").isEmpty()


def test_cuts_do_not_depend_on_the_number_of_passes(spark, monkeypatch):
    first, second = (" ".join(f"{c}{i}" for i in range(10)) for c in "ab")
    around = f"Before, {first[:14]} {second} {first[15:]} after."
    docs = documents(spark, [(1, around, "x"), (2, "Other text", "x"), (3, None, "x")])
    items = spark.createDataFrame([(1, first), (2, second)], "item_id long, text string").coalesce(1)
    texts = lambda: {r.doc_id: r.text for r in decontamination.remove_passages(docs, items).collect()}
    once = texts()
    monkeypatch.setattr(decontamination, "PASS_WORDS", 10)
    assert texts() == once
    assert once[1].split() == ["Before,", "after."] and once[2] == "Other text" and once[3] is None


def test_mix_reaches_targets(spark):
    rows = [(i, "word " * (1 + i % 9), s) for i, s in enumerate(["a"] * 900 + ["b"] * 60 + [None] * 200)] + [(5000, None, "c")]
    got = mixing.taken_copies(documents(spark, rows)).collect()
    taken = {s: sum(r.size * r.copies for r in got if r.source == s) for s in ("a", "b", None)}
    target = {r.source: r.target for r in got}
    total = sum(len(words(t)) for _, t, _ in rows)
    assert abs(sum(target.values()) - total) < 1e-6 * total
    assert all(abs(taken[s] - target[s]) <= 0.03 * target[s] for s in taken)
    assert max(r.copies for r in got) <= 3
    mixed = mixing.mix_sources(documents(spark, rows))
    assert mixed.count() == sum(r.copies for r in got)


def test_token_files_round_trip(spark, rows, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = token_files.write_token_files(documents(spark, rows), scratch, path, end_id=2, length=64)
    got = sorted(tuple(r) for r in token_files.read_token_digests(files, scratch).collect())
    tokenizer, at, want = Tokenizer.from_file(path), 0, []
    for i, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((i, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    assert got == want


def test_fingerprints(spark, rows):
    got = {r.doc_id: r for r in fingerprints.compare_neighbours(documents(spark, rows)).collect()}
    down = sorted(rows, reverse=True, key=lambda r: r[0])
    for (i, a, _), (_, b, _) in zip(down, down[1:] + down[:1]):
        a, b = a or "", b or ""
        edited = a[: len(a) - len(a) // 2] + b[: len(a) // 2]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(a), hashlib.sha256(edited.encode()).hexdigest())
    by_text = {}
    for i, text, _ in rows:
        by_text.setdefault(text or "", set()).add(got[i].fingerprint)
    assert all(len(x) == 1 for x in by_text.values())


def test_fingerprints_without_spaces():
    rng = random.Random(6)
    for letters, n in (("".join(map(chr, range(0x4E00, 0x5200))), 600), ("ABCDEFabcdef0123456789+/", 3000), ("abcdefgh ", 24)):
        a, b = ("".join(rng.choice(letters) for _ in range(n)) for _ in range(2))
        marks = fingerprints.fingerprints([x.encode() for x in (a, a[: n // 2] + b[: n // 2], b, a, "words of another text " * 9)])
        half, other = fingerprints.likeness(marks[[0, 0]], marks[[1, 2]])
        assert 0.1 < half < 0.7 and other < 0.1 and (marks[0] == marks[3]).all(), (letters[:9], half, other)


def test_fingerprints_change_gradually_with_length():
    rng = random.Random(7)
    text = "".join(rng.choice("abcdefghij klmnop") for _ in range(90))
    for n in range(40, 88):
        marks = fingerprints.fingerprints([text[:n].encode(), text[: n + 2].encode()])
        assert fingerprints.likeness(marks[:1], marks[1:])[0] > 0.7, n


def test_fingerprints_agree_with_order_minhash_by_many_hashes():
    """The mean difference to 200 separate hash functions stays within 0.05, that of one pair within 0.25."""

    def selected(text, seed):
        seen, runs = {}, []
        for i in range(len(text) - fingerprints.WIDTH + 1):
            run = text[i : i + fingerprints.WIDTH]
            seen[run] = seen.get(run, -1) + 1
            runs.append((hashlib.blake2b(f"{seed} {seen[run]} {run}".encode(), digest_size=8).digest(), i, run, seen[run]))
        return [r[2:] for r in sorted(sorted(runs)[:2], key=lambda r: r[1])]

    rng = random.Random(8)
    differences = []
    for part in (0.02, 0.1, 0.3, 0.5, 0.8):
        a, b = ("".join(rng.choice("abcdé 中") for _ in range(900)) for _ in range(2))
        cut = int(len(a) * part)
        for other in (a[:-cut] + b[:cut], a[cut:] + a[:cut]):
            want = sum(selected(a, seed) == selected(other, seed) for seed in range(200)) / 200
            marks = fingerprints.fingerprints([a.encode(), other.encode()])
            differences.append(fingerprints.likeness(marks[:1], marks[1:])[0] - want)
    assert max(map(abs, differences)) < 0.25 and abs(sum(differences)) / len(differences) < 0.05, differences


def test_token_counts_equal_the_library():
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    rng = random.Random(3)
    vocabulary = {"▁": -3.0} | {"".join(rng.choice("▁abc" if k == 0 else "abc") for k in range(rng.randint(1, 4))): -float(rng.randint(1, 6)) for _ in range(60)}
    library = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary.items()], 0, False))
    library.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.Split(Regex("[ \t-\r]+"), "removed"), pre_tokenizers.Metaspace("▁", "always", False)])
    counter = token_counts.PieceCounter(vocabulary)
    for _ in range(500):
        text = "".join(rng.choice("aabbcc é") for _ in range(rng.randint(0, 30)))
        assert counter.total(text.encode()) == len(library.encode(text).ids), text


def test_white_space_and_bytes_are_tokens(spark):
    from tokenizers import Tokenizer, models, normalizers

    rng = random.Random(4)
    vocabulary = {"▁" * n: -float(n) for n in (1, 2, 4)} | {rng.choice(["", "▁"]) + "".join(rng.choice("abc\r") for _ in range(rng.randint(1, 3))): -float(rng.randint(1, 6)) for _ in range(60)}
    pieces = [("<unk>", 0.0), *vocabulary.items(), *((f"<0x{b:02X}>", 0.0) for b in range(256))]
    library = Tokenizer(models.Unigram(pieces, 0, True))
    library.normalizer = normalizers.Sequence([normalizers.Prepend("▁"), normalizers.Replace(" ", "▁")])
    counter = token_counts.PieceCounter(vocabulary, lambda text: b" " + text if text else text, byte_pieces=True)
    for _ in range(500):
        text = "".join(rng.choice("aabbcc   \n\t\ré😀") for _ in range(rng.randint(0, 30)))
        assert counter.total(text.encode()) == len(library.encode(text).ids), text

    texts = {"": 0, "the": 1, "the\n\n\tthe": 5, "\U00013000\U00013001": 9, "the" + " " * 9 + "the": 3}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counts = token_counts.count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert {r.doc_id: r.n_tokens for r in counts.collect()} == dict(enumerate(texts.values()))


def test_languages_and_quality_learn(spark):
    rng = random.Random(1)
    speak = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(60))
    docs = spark.createDataFrame([(i, speak("aeiost" if i % 2 else "uäöprk"), "x" if i % 2 else "y") for i in range(200)] + [(900, None, "x"), (901, "12 !", None)], "doc_id long, text string, lang string")
    got = languages.identify_languages(docs, languages.learn_profiles(docs.where("doc_id < 100"))).collect()
    assert all(r.lang_pred == ("und" if r.doc_id >= 900 else "x" if r.doc_id % 2 else "y") for r in got)
    texts = docs.selectExpr("doc_id", "if(doc_id % 4 = 0, upper(text), text) AS text")
    labels = docs.where("doc_id < 100").selectExpr("doc_id", "if(doc_id % 4 = 0, 0, 1) AS quality")
    scored = quality.score_quality(texts, quality.train(texts, labels)).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 4 != 0) for r in scored if 100 <= r.doc_id < 900)


def test_quality_sees_pairs_of_words():
    rng = random.Random(2)
    pairs = {1: ["red apple", "blue sky", "old house"], 0: ["red sky", "blue house", "old apple"]}
    text = lambda label: " and ".join(rng.choice(pairs[label]) for _ in range(40)).encode()
    model = quality.Leader()
    for k in range(200):
        model.learn(quality.features([text(k % 2)])[0], k % 2)
    assert ((quality.scores(model.weights(), [text(k % 2) for k in range(100)]) >= 0.5) == np.arange(100) % 2).all()


def test_licenses(spark):
    docs = documents(spark, [(1, "Text. Released under the MIT\nLicense, and under the MIT License", "a"), (2, "the mit licence under GNU General Public License", "a"), (3, None, "a")])
    got = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert [(p.label, p.start) for p in got[1].places] == [("mit", 4), ("mit", 9)] and got[1].places[0].score == 1.0
    assert [p.label for p in got[2].places] == ["gpl"] and got[3].places == [] and got[3].n_words == 0


def test_main_text(spark):
    page = """<html><head><title>T</title><script>if (a<b) "</p>"</script></head><body><header><a href=/>Home</a></header>
    <div class="ad">Buy now</div><article><h1>A &amp; B</h1><p>One <b>two</b>
    three<br>four<p>Short.<div class="comments"><p>I disagree with all of this</p></div></article><footer>&copy; us</footer>"""
    pages = spark.createDataFrame([(1, "u", page), (2, "u", None), (3, "u", "<p")], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert got == {1: "A & B\nOne two three four\nShort.", 2: "", 3: ""}


def test_main_text_without_article_tags(spark):
    say = lambda n, links=0: " ".join([f"<a href=/{i}>link{i}</a>" for i in range(links)] + [f"word{i}" for i in range(n - links)])
    menu = "<ul>" + "<li><a href=/>Some place</a></li>" * 4 + "</ul>"
    article = [say(7), say(60), say(80, 25), say(6), say(70), say(3), say(50, 10), say(30)]
    bodies = {1: f"<div id=content>{{}}</div>{menu}", 2: f"<div role=main>{{}}</div><div>{menu}</div>", 3: "{}"}
    pages = [(i, f"<body>{menu}{b.format(''.join(f'<p>{p}</p>' for p in article))}</body>") for i, b in bodies.items()]
    got = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(pages, "page_id long, html string")).collect()}
    assert got == dict.fromkeys(bodies, "\n".join(re.sub("<[^>]*>", "", p) for p in article))


def test_main_text_inside_wrappers(spark):
    article = "<article class='post social'><h1>Title</h1><p>Some text<form><p>Your address</form></article>"
    plain = "<div id=content><p>" + "word " * 30 + "</div>"
    rows = [
        (f"<form id=f>{article}</form>", "Title\nSome text"),
        (f"{article}<form>{plain}</form>", "Title\nSome text"),
        (f"<div class='layout has-sidebar'>{article}</div>", "Title\nSome text"),
        (f"<div class=widget><div id=search>{article}</div></div>", "Title\nSome text"),
        (f"<form>{plain}</form>", "word " * 29 + "word"),
        (f"<div class='layout has-sidebar'>{plain}</div>", "word " * 29 + "word"),
        (f"{article}<div class=comments><article>I disagree</article></div><aside><article>Buy now</article></aside>", "Title\nSome text"),
    ]
    pages = spark.createDataFrame([(i, page) for i, (page, _) in enumerate(rows)], "page_id long, html string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert got == {i: text for i, (_, text) in enumerate(rows)}


def test_empty_tables(spark, scratch):
    docs = documents(spark, [(1, "x", "a")]).where("doc_id > 1")
    items = spark.createDataFrame([], "item_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert near_duplicates.near_duplicates(docs).isEmpty()
    assert decontamination.find_passages(docs, items).isEmpty() and mixing.mix_sources(docs).isEmpty()
    assert fingerprints.compare_neighbours(docs).isEmpty() and licenses.scan_licenses(docs).isEmpty()
    assert token_files.read_token_digests(token_files.write_token_files(docs, scratch, path, end_id=2), scratch).isEmpty()


def test_main_text_keeps_articles_whatever_their_topics_are(spark):
    # made-up pages: names that speak of a post's topics or of what is missing, and things that are no article
    story = "<p>" + "Many words of one long story stand here. " * 6 + "</p>"
    links = "<ul><li><a href=x>More story</a></li><li><a href=x>Print</a></li><li><a href=x>Mail</a></li></ul>"
    kept = [
        f'<article class="post tag-advertising">{story}</article>', f'<article class="post category-comments">{story}</article>',
        f'<article class="hentry tag-related">{story}</article>', f'<div class="ad-free"><article>{story}</article></div>',
        f'<div class="page sponsored"><article>{story}</article></div>', f'<article><section id="related-work">{story}</section></article>',
        f"<article>{links}{story}{links}</article>", f'<article>{story}</article><div id="comments"><article class="comment">{story}</article></div>',
        f'<article>{story}<div class="ad">{story}</div></article>', f'<article>{story}</article><section class="related-posts"><article>{story}</article></section>',
    ]
    pages = spark.createDataFrame(list(enumerate(kept)), "page_id long, html string")
    text = ("Many words of one long story stand here. " * 6).strip()
    assert {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()} == dict.fromkeys(range(len(kept)), text)


def test_main_text_keeps_links_between_paragraphs(spark):
    page = "<article>" + "<p>Some words of a story that goes on for a while.</p>" + "<p><a href=x>Read the full report</a></p>" + "<p>And then it ends with a few words more.</p></article>"
    (row,) = main_text.extract_main_text(spark.createDataFrame([(1, page)], "page_id long, html string")).collect()
    assert row.text.split("\n")[1] == "Read the full report"


def test_language_vectors_of_short_texts_take_little_memory():
    import tracemalloc

    # made-up short texts in two scripts, about a megabyte each, and one long text of many different letters
    draw = random.Random(4)
    latin = [" ".join(draw.choice(["river", "stone", "house", "under"]) + draw.choice("abcdef") for _ in range(3)) for _ in range(50_000)]
    han = ["".join(chr(draw.randint(0x4E00, 0x6FFF)) for _ in range(40)) for _ in range(9_000)]
    for texts in (latin, han, ["".join(han)]):
        batch = pa.RecordBatch.from_pydict({"text": texts})
        tracemalloc.start()
        n = sum(len(languages.text_vectors(piece["text"].to_pylist())[0]) for piece in languages.small_pieces([batch]))
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert n == len(texts) and peak < 300e6


def test_language_vectors_are_the_sum_of_their_runs():
    text = "Ab c"
    letter = lambda c: languages.letter_vector(ord(c) if c else 0).astype(int)
    runs = [("", "a", "b"), ("a", "b", ""), ("", "c", "")]
    want = sum(np.roll(letter(a), 2) * np.roll(letter(b), 1) * letter(c) for a, b, c in runs)
    assert (languages.text_vectors([text, ""])[0] == [want, 0 * want]).all()


def test_fingerprints_of_many_texts_take_little_memory():
    import tracemalloc

    from geotrail.llm.fingerprints import fingerprints

    # made-up texts, 2 MB in all
    texts = [f"{i} is the number of this text and {i * i} is its square. ".encode() * 20 for i in range(2_000)]
    tracemalloc.start()
    found = fingerprints(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30e6
    assert (found[[0, 999, 1999]] == [fingerprints([texts[i]])[0] for i in (0, 999, 1999)]).all()
