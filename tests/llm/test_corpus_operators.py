"""The corpus operators on small rows that the tests build, odd rows included.

All texts, credentials and personal data here are made up for the tests.
"""

from __future__ import annotations

import random
import zlib
from pathlib import Path

import numpy as np
import pytest

from bourse.llm import near_duplicates as near
from bourse.llm import packing
from bourse.llm.boosting import fit
from bourse.llm.components import connected_components
from bourse.llm.decontamination import common_words, find_benchmark_passages
from bourse.llm.language import fit_network, identify_languages, labelled_pieces
from bourse.llm.licenses import scan_licenses
from bourse.llm.license_texts import TEXTS
from bourse.llm.main_text import extract_main_text
from bourse.llm.packing import balance, pack_documents, tokenizer_file, word_tokens
from bourse.llm.pseudonyms import Pseudonyms, luhn_digit, pseudonymise
from bourse.llm.quality import fit_quality, score_quality
from bourse.llm.repeated_lines import remove_repeated_lines
from bourse.llm.secrets import find_secrets, labelled_credentials

COMMON_LICENSES = Path("/usr/share/common-licenses")
SCHEMA = "doc_id long, text string, id string, size int"


def words(draw: random.Random, n: int, letters: str = "abcdefghij") -> str:
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Missing, empty, blank, short and long texts, a repeated row, and clashing column names."""
    texts = [None, "", " \n\t ", "one", "é ß 漢字 \x1c\x85 x", words(random.Random(0), 30_000), "same words here", "same words here"]
    return spark.createDataFrame([(min(i, 6), t, "x", i) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def test_every_operator_takes_odd_rows_and_empty_tables(spark, odd):
    labels = spark.createDataFrame([(3, 1), (5, 0), (None, 1)], "doc_id long, quality int")
    items = spark.createDataFrame([(1, None), (2, ""), (3, "a passage of the benchmark")], "item_id long, text string")
    network = fit_network(*labelled_pieces(odd.selectExpr("text", "'en' as lang")))
    model = fit_quality(odd, labels)
    runs = {
        "licences": scan_licenses,
        "packing": lambda d: pack_documents(d, tokenizer_file()),
        "near": near.near_duplicates,
        "quality": lambda d: score_quality(d, model, keep=("id", "size")),
        "lines": remove_repeated_lines,
        "languages": lambda d: identify_languages(d, network),
        "secrets": find_secrets,
        "pseudonyms": lambda d: pseudonymise(d, "key"),
    }
    for name, run in runs.items():
        got = [r.doc_id for r in run(odd).select("doc_id").collect()]
        assert set(got) == set(range(7)), name
        assert name == "packing" or len(got) == 8, name
        assert run(odd.limit(0)).count() == 0, name
    assert find_benchmark_passages(odd, items).count() == 0
    assert find_benchmark_passages(odd.limit(0), items.limit(0)).count() == 0
    pages = extract_main_text(odd, id_col="doc_id", html_col="text")
    assert pages.count() == 8 and extract_main_text(odd.limit(0), id_col="doc_id", html_col="text").count() == 0


def test_whole_licence_texts_match_in_other_spellings(spark):
    mit = TEXTS["MIT"].upper().replace("\n", "\n  ").replace("LICENSE", "LICENCE")
    found = scan_licenses(docs(spark, [f"Copyright (c) 2020 A. Writer\n\n{mit}", TEXTS["MIT"][:-90], "my words"])).collect()
    assert {r.doc_id: r.license for r in found} == {0: "MIT", 1: None, 2: None}


def test_licence_texts_match_under_usual_titles(spark):
    titles = {
        "MIT": ["The MIT License (MIT)", "# Licence", "MIT License\n===========", "SPDX-License-Identifier: MIT"],
        "ISC": ["ISC License", "The ISC License (ISC)", "License"],
        "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD", "0BSD"],
        "BSD-2-Clause": ["BSD 2-Clause License", "The Simplified BSD License", "LICENSE"],
        "BSD-3-Clause": ["BSD 3-Clause License", "The New BSD License", "Modified BSD License"],
        "Apache-2.0": ["Apache License", "The Apache License, Version 2.0", "License"],
    }
    assert titles.keys() == TEXTS.keys()
    rows = [(name, f"{title}\n\nCopyright (c) 2021 A. Writer\n\n{TEXTS[name]}") for name in TEXTS for title in titles[name]]
    rows += [(None, f"Why I like the MIT License\n\n{TEXTS['MIT']}"), (None, f"{TEXTS['MIT']}\nMIT License too"), (None, "MIT License")]
    found = scan_licenses(docs(spark, [text for _, text in rows])).collect()
    assert {r.doc_id: r.license for r in found} == {i: name for i, (name, _) in enumerate(rows)}


@pytest.mark.skipif(not COMMON_LICENSES.is_dir(), reason="needs the licence texts of a Debian system")
def test_long_licence_texts_match(spark):
    files = {"GPL-3": "GPL-3.0", "GPL-2": "GPL-2.0", "LGPL-3": "LGPL-3.0", "Apache-2.0": "Apache-2.0", "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0"}
    texts = [(COMMON_LICENSES / name).read_text() for name in files]
    terms = texts[0][: texts[0].index("END OF TERMS")]
    found = scan_licenses(docs(spark, [*texts, terms.upper(), texts[0][:-300], f"# License\n{texts[3]}"])).collect()
    assert {r.doc_id: r.license for r in found} == dict(enumerate([*files.values(), "GPL-3.0", None, "Apache-2.0"]))


def test_altered_benchmark_items_are_found(spark):
    draw = random.Random(2)
    items = [words(draw, 30) for _ in range(40)]
    texts = [words(draw, 200) for _ in range(60)]
    for i in range(40):
        changed = items[i].upper().split()
        for at in draw.sample(range(30), 4):
            changed[at] = "other"
        texts[i] = f"{texts[i]} {' '.join(changed)}, {words(draw, 50)}"
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_benchmark_passages(docs(spark, texts), benchmark).collect()}
    assert found <= {(i, i) for i in range(40)} and len(found) >= 38


def test_short_and_much_altered_benchmark_items_are_found(spark):
    draw = random.Random(12)
    common = words(draw, 30, "xyz").split()  # in every text, so never an item's rare words
    items = [words(draw, n) for n in (5, 6, 8, 10) for _ in range(25)]
    items += [" ".join(f"{draw.choice(common)} {draw.choice(common)} {words(draw, 1)}" for _ in range(8)) for _ in range(50)]
    texts = []
    for item in items:
        changed = item.split()
        if len(changed) == 24:
            for at in draw.sample([i for i in range(24) if i % 3 < 2], 8):
                changed[at] = words(draw, 1)
        texts.append(f"{words(draw, draw.randint(60, 90))} {' '.join(changed)} {words(draw, 50)} {' '.join(common)}")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_benchmark_passages(docs(spark, texts), benchmark).collect()}
    assert {(i, i) for i in range(len(items))} <= found


def test_common_words_is_the_longest_common_subsequence():
    draw = np.random.default_rng(1)
    for _ in range(50):
        a, b = draw.integers(0, 5, 12), draw.integers(0, 5, 15)
        table = np.zeros((13, 16), dtype=int)
        for i in range(12):
            for j in range(15):
                table[i + 1, j + 1] = table[i, j] + 1 if a[i] == b[j] else max(table[i, j + 1], table[i + 1, j])
        assert common_words(a, b) == table[-1, -1]


def test_packing_is_an_exact_round_trip(spark):
    draw = random.Random(3)
    texts = [words(draw, draw.choice([1, 20, 300, 3000]), "abcé, .A1") for _ in range(80)] + [None]
    pieces = pack_documents(docs(spark, texts), tokenizer_file(), capacity=512).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        assert zlib.crc32(p.ids) == p.ids_crc32 and len(p.ids) == 4 * p.length
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    tokenizer = word_tokens(tokenizer_file()).tokenizer
    for i, text in enumerate(texts):
        ids = b"".join(bytes(p.ids) for p in sorted(by_doc[i], key=lambda p: p.start))
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == [sum(q.length for q in parts[:k]) for k in range(len(parts))]
        total = sum(p.length for p in parts)
        assert total == 512 or total < 512 and total & (total - 1) == 0


def test_remembered_token_ids_are_exact_and_bounded(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_UNITS", 300)
    tokens, draw = packing.WordTokens(tokenizer_file()), random.Random(5)
    latin = [chr(i) for i in range(256)]
    # Texts made up for the test.
    alphabets = [latin, latin + list("’œİΣσ中😀\u0301\u3000½"), list("'stmredvl aBC1.\n")]
    texts = ["".join(draw.choices(alphabets[i % 3], k=draw.randint(0, 40))) for i in range(3000)]
    for text in [*texts, "a<|endoftext|>b", "long" * 100]:
        expected = tokens.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(tokens.ids(text), "<u4").tolist() == expected, text
        assert len(tokens) + len(tokens.earlier) <= 2 * 340
    assert "long" * 100 not in tokens


def test_differencing_balances_bins():
    sizes = random.Random(1).choices(range(1, 100), k=60)
    bins = balance(sizes, 5)
    loads = [sum(sizes[i] for i in b) for b in bins]
    assert sorted(i for b in bins for i in b) == list(range(60)) and max(loads) - min(loads) <= 3


def test_page_text_leaves_out_the_frame(spark):
    page = (
        "<html><body><nav class='menu'><ul><li><a href='/'>Home</a></li></ul></nav><article><h1>A title</h1>"
        "<p>First   words &amp; more words of the story, which goes on for a while.</p><script>var x = '<p>';</script>"
        "<p>Second part of the story, with an ending that is long enough.</p></article><footer>About us</footer></body></html>"
    )
    pages = spark.createDataFrame([(1, page)], "page_id long, html string")
    (row,) = extract_main_text(pages).collect()
    assert row.text.split("\n") == [
        "A title", "First words & more words of the story, which goes on for a while.",
        "Second part of the story, with an ending that is long enough.",
    ]
    assert row.n_chars == len(row.text)


def shingles(text):
    found = text.lower().split()
    return {tuple(found[i : i + 5]) for i in range(len(found) - 4)} or ({tuple(found)} if found else set())


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(4)
    texts = []
    for _ in range(12):
        base = words(draw, draw.choice([8, 60, 150])).split()
        for _ in range(12):
            copy = list(base)
            for at in draw.sample(range(len(copy)), draw.randint(0, len(copy) // 15)):
                copy[at] = words(draw, 1)
            texts.append(" ".join(copy))
    draw.shuffle(texts)
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near.near_duplicates(docs(spark, texts)).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_texts_meet_once_however_many_differences_they_share(spark, monkeypatch):
    # Two texts that differ from the centre of their key in 300 shingles each, 290 of them the same.
    rows = [(i, 9, 9, 600, 10, [0] * 8, list(range(10 * i, 10 * i + 300)), False, i) for i in (1, 2)]
    columns = "id long, centre long, middle long, size long, alone long, sketch array<long>, differ array<long>, near boolean"
    monkeypatch.setattr(near, "_ordered", lambda pairs: pairs)
    met = near._sharing_differences(spark.createDataFrame(rows, f"{columns}, component long"), 75)
    assert [tuple(r) for r in met.collect()] == [(1, 2)]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.id: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_boosted_trees_keep_their_constraints():
    draw = np.random.default_rng(5)
    rows = draw.random((600, 3))
    labels = (rows[:, 0] + 0.3 * np.sin(9 * rows[:, 1]) + 0.2 * draw.random(600) > 0.6).astype(float)
    model = fit(rows, labels, np.array([1, 0, -1]))
    assert ((model.scores(rows) > 0) == labels).mean() > 0.9
    for feature, sign in ((0, 1), (2, -1)):
        line = np.repeat(rows[:20], 30, axis=0)
        line[:, feature] = np.tile(np.linspace(0, 1, 30), 20)
        steps = np.diff(model.scores(line).reshape(20, 30), axis=1)
        assert (sign * steps >= -1e-9).all()


def earlier_runs(texts, least):
    """The texts without runs of lines that occur earlier, by comparing all runs."""
    runs, first, cuts = [], {}, [set() for _ in texts]
    for doc, text in enumerate(texts):
        lines = text.split("\n")
        filled = [i for i, line in enumerate(lines) if line.split()]
        for a in range(len(filled)):
            for b in range(a, len(filled)):
                run = tuple(lines[i].strip() for i in filled[a : b + 1])
                if sum(len(line.split()) for line in run) >= least:
                    runs.append((doc, filled[a], filled[b], run))
                    first.setdefault(run, runs[-1])
    for doc, a, b, run in runs:
        origin = first[run]
        if doc > origin[0] or a > origin[2]:
            cuts[doc] |= set(range(a, b + 1))
    return ["\n".join(line for i, line in enumerate(t.split("\n")) if i not in cuts[d]) for d, t in enumerate(texts)]


def test_line_removal_equals_a_comparison_of_all_runs(spark):
    draw = random.Random(6)
    pool = [words(draw, draw.choice([1, 2, 5, 9]), "ab") for _ in range(25)] + ["", "  "]
    texts = []
    for _ in range(60):
        lines = draw.choices(pool, k=draw.randint(1, 14))
        if texts and draw.random() < 0.7:
            source, at = draw.choice(texts).split("\n"), draw.randint(0, len(lines))
            lines[at:at] = source[draw.randint(0, len(source)) :]
        texts.append("\n".join(lines))
    got = {r.doc_id: r.text for r in remove_repeated_lines(docs(spark, texts), min_words=10).collect()}
    assert [got[i] for i in range(60)] == earlier_runs(texts, 10) != texts


def test_languages_of_held_out_texts(spark):
    draw = random.Random(7)
    sounds = {"one": "aeioulmnr", "two": "kztpsxyu", "three": "éèàçüöpt"}
    rows = [(i, words(draw, 40, letters), lang) for i in range(150) for lang, letters in sounds.items()]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = fit_network(*labelled_pieces(texts.where("doc_id >= 50")), passes=8)
    held_out = texts.where("doc_id < 50").selectExpr("lang as doc_id", "text")
    found = identify_languages(held_out, network).collect()
    assert np.mean([r.doc_id == r.lang_pred for r in found]) > 0.95
    # Fractions, circled digits and Roman numeral signs are numbers, not letters.
    marks = identify_languages(docs(spark, ["123 !?", "½ ² ① Ⅷ"]), network).collect()
    assert [(m.lang_pred, m.score) for m in marks] == [("und", 0.0)] * 2


def test_copies_do_not_crowd_out_training_texts(spark):
    copies = spark.range(20_000).selectExpr("'the same text again' as text", "'one' as lang")
    others = spark.range(3000).selectExpr("concat('text ', id) as text", "if(id < 30, 'one', 'two') as lang")
    pieces, langs = labelled_pieces(copies.union(others))
    assert (langs.count("one"), langs.count("two")) == (31, 400)
    assert len({p.tobytes() for p in pieces}) == 431


def test_secrets_by_pattern_and_by_format(spark):
    fresh = {label: examples[0] for label, examples in labelled_credentials(1, seed=99).items()}
    texts = [f"é my key is {value} now" for value in fresh.values()]
    texts += ['Password = "abcdefgh1" and password: short', f"id {'0f' * 16}", "AKIA" + "Q7" * 8, words(random.Random(8), 500)]
    found = {r.doc_id: r for r in find_secrets(docs(spark, texts)).collect()}
    for i, (label, value) in enumerate(fresh.items()):
        assert f"{label}:12:{12 + len(value)}" in found[i].spans
    n = len(fresh)
    assert [found[n + i].spans for i in range(4)] == ["assign:0:21", "hex:3:35", "access:0:20", ""]


def test_secrets_within_urls_and_assignments(spark):
    fresh = {label: examples[0] for label, examples in labelled_credentials(1, seed=97).items()}
    frames = ["see https://example.com/a/b?key={}&x=1", "GITHUB_PAT={}", "STRIPE={}\n", "https://example.com/hooks/{}/send", "a?to=%2Fb%3D{}"]
    cases = [(label, value, frame) for label, value in fresh.items() for frame in frames]
    found = {r.doc_id: r.spans for r in find_secrets(docs(spark, [frame.format(value) for _, value, frame in cases])).collect()}
    at = [frame.index("{}") for _, _, frame in cases]
    assert [found[i] for i in range(len(cases))] == [f"{c[0]}:{a}:{a + len(c[1])}" for c, a in zip(cases, at)]


def test_pseudonyms_keep_formats_and_links(spark):
    card = "411111111111111"
    card += luhn_digit(card)
    text = f"Born 1980-02-29, card {card}, mail ann.b@example.com, phone +49 30 1234567, host 10.0.0.1."
    one, two = pseudonymise(docs(spark, [text, f"Again {card} and 1980-02-29"]), "key").orderBy("doc_id").collect()
    assert [len(w) for w in one.text.split()] == [len(w) for w in text.split()] or one.text.count(" ") == text.count(" ")
    fresh = one.text.split("card ")[1].split(",")[0]
    assert fresh != card and luhn_digit(fresh[:-1]) == fresh[-1] and fresh in two.text
    assert one.text.split()[1].rstrip(",") in two.text and card not in one.text and "ann.b" not in one.text


def test_pseudonyms_of_dates_and_numbers_in_other_forms(spark):
    dates = ["12/31/1985", "1/5/1985", "5/31/1985", "31.5.1985", "1985-1-5", "1985/12/31", "31-12-1985"]
    phones = ["555.123.4567", "06.12.34.56.78", "+1.555.123.4567", "(555) 123.4567", "030.123.456.789"]
    same = ["3.14159265", "0.25 0.50 0.75", "1.2.10", "52.520008"]
    found = {r.doc_id: r for r in pseudonymise(docs(spark, [f"on {v}, so" for v in dates + phones + same]), "key").collect()}
    for i, value in enumerate(dates + phones + same):
        row = found[i]
        fresh = row.text[3:-4]
        assert [c.isdigit() for c in fresh] == [c.isdigit() for c in value]
        assert (row.n_dates, row.n_numbers) == (int(value in dates), int(value in phones)), value
        assert (fresh == value) == (value in same)


def test_pseudonyms_of_dates_differ():
    names = Pseudonyms("key")
    dates = [f"{a}/{b}/{year}" for year in range(1980, 1990) for a in range(1, 32) for b in range(1, 32) if min(a, b) <= 12]
    fresh = [new for new in map(names.date, dates) if new]
    assert len(set(fresh)) == len(fresh) > 5000
