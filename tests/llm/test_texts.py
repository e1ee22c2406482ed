"""Licences, token ids, packing, page texts and the corpus pipeline on made-up rows."""

import itertools
import os
import random
from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from textcurrent.llm import licence_texts, licences, main_text, packing, piece_codec, repeated_spans


def test_licences(spark):
    mit = licence_texts.LICENCES[0][1]
    given = [(0, None, "x"), (1, "", "x"), (2, "MIT LICENSE\nCopyright (c) 2020 A. Nobody\n\n" + mit.replace("\n", " ").upper(), "x"),
             (3, "Prose.\n  Licenced under the APACHE licence, version 2.0\nreleased under the mit license", "x"),
             (4, "He spoke of the MIT License at length.", "x"), (4, "He spoke of the MIT License at length.", "x")]
    docs = spark.createDataFrame(given, "doc_id long, text string, licence string")
    known = spark.createDataFrame(licence_texts.LICENCES, "licence string, text string")
    rows = {r.doc_id: (r.licence, r.notices) for r in licences.scan_licences(docs, known).collect()}
    assert rows == {0: (None, []), 1: (None, []), 2: ("MIT", ["MIT"]), 3: (None, ["Apache-2.0", "MIT"]), 4: (None, [])}
    assert licences.scan_licences(docs.limit(0), known).collect() == []


def test_whole_texts_of_long_licences(spark, scratch_dir):
    files = {f.stem: f.read_text() for f in Path(licence_texts.__file__).with_name("licence_files").glob("*.txt")}
    names = ["Apache-2.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"]
    docs = spark.createDataFrame([(i, files.get(name, "").upper()) for i, name in enumerate(names)],
                                 "doc_id long, text string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    rows = licences.document_licences(spark, scratch_dir).collect()
    assert {r.doc_id: r.licence for r in rows} == dict(enumerate(names))


def test_ids_and_text_equal_the_library(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(os.environ["TOKENIZER_DIR"], piece_codec.MODEL_FILE)
    draw = random.Random(7)
    parts = [" ", "  ", "▁", "the", "ion", "é", "😀", "\n", "\x00", "<s>", "漢字", ".", "Wörter"]
    texts = [None, "", " ", *("".join(draw.choices(parts, k=draw.randint(1, 30))) for _ in range(500))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    library = piece_codec.SentencePieceProcessor(model_file=path)
    for row in piece_codec.encode_texts(docs, path).collect():
        ids = library.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(bytes(row.ids), "<u4").tolist() == ids
        assert row.decoded == library.decode(ids)


def test_boundaries_pad_least():
    draw = np.random.default_rng(8)
    for _ in range(20):
        widths = np.unique(draw.integers(1, 60, 7))
        counts = draw.integers(1, 20, len(widths))
        padded = lambda ends: sum(n * min(e for e in ends if e >= w) for w, n in zip(widths, counts))
        least = min(padded((*ends, widths[-1])) for ends in itertools.combinations(widths[:-1], min(2, len(widths) - 1)))
        assert padded(packing.best_boundaries(widths, counts, 3)) == least


def test_packing_keeps_every_row_within_the_budget(spark):
    draw = random.Random(9)
    texts = [None, "", "w " * 40_000, *("w " * draw.choice([3, 3, 3, 50, 700, 2000]) for _ in range(1500))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(5, texts[5], "x")],
                                 "doc_id long, text string, batch_id string")
    rows = packing.pack_documents(docs).collect()
    assert sorted(r.doc_id for r in rows) == sorted([*range(len(texts)), 5])
    batches = {}
    for row in rows:
        assert row.n_tokens == len((texts[row.doc_id] or "").split()) and row.n_tokens <= row.padded_length
        batches.setdefault((row.batch_id, row.padded_length), []).append(row.position)
    for (_, width), places in batches.items():
        assert sorted(places) == list(range(1, len(places) + 1))
        assert len(places) == 1 or width * len(places) <= packing.BATCH_TOKENS
    assert packing.pack_documents(docs.limit(0)).collect() == []


def test_packing_counts_the_ids_of_texts_without_spaces(spark, scratch_dir):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    texts = [None, "", "two words", "漢字" * 2000, "Donaudampfschifffahrt " * 50]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    library = piece_codec.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], piece_codec.MODEL_FILE))
    rows = packing.document_batches(spark, scratch_dir).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {
        i: len(library.encode(t or "", add_bos=True, add_eos=True)) for i, t in enumerate(texts)}
    assert all(r.n_tokens <= r.padded_length for r in rows)


def page(title, body):
    """An invented page with the usual parts around its article."""
    return (f"<!DOCTYPE html><html><head><title>{title}</title><script>var t='</p>';</script></head><body>"
            f"<nav><ul><li><a href='/'>{title[:3]}</a><li>more</ul></nav><div class='cookie notice'>We use {title}</div>"
            f"<article><h1>{title}</h1>{body}<p class=imprint>Printed by Nobody Press</p></article>"
            f"<section id=comments><p>I liked {title}</p></section><footer>&copy; {title}</footer>")


def test_main_texts(spark):
    pages = [(i, f"https://one.example/{i}", page(f"Title {i}", f"<p>First&nbsp;&amp; <b>bold\n {i}<p>Second {i}"), "x")
             for i in range(6)]
    pages += [(10, "https://two.example/a", "<p>Plain <i>text</i><br>here<div>and there</div>", "x"),
              (11, None, None, "x"), (12, "odd", "", "x"), (12, "odd", "", "x"),
              (13, "https://two.example/b", "<form>Name</form><!-- no end", "x")]
    rows = main_text.main_texts(spark.createDataFrame(pages, "page_id long, url string, html string, text string"))
    found = {r.page_id: r.text for r in rows.collect()}
    for i in range(6):  # the line that all pages of the host share is template
        assert found[i] == f"Title {i}\n\nFirst & bold {i}\n\nSecond {i}"
    assert (found[10], found[11], found[12], found[13]) == ("Plain text here\n\nand there", "", "", "")
    assert rows.count() == len(pages) and rows.limit(0).count() == 0


def test_main_texts_of_pages_that_differ_in_structure(spark):
    """Invented pages of one host: no two have the same elements, and some have no article."""
    pages = [(i, f"<html><body class='post-{i} has-sidebar'><div class='with-comments'><article id=post-{i}>"
                 f"<h1>Title {i}</h1><div class=part{'x' * i}><p>Text {i}</div><p class=imprint>Nobody Press</p>"
                 f"</article></div><section id=comments><article><p>Fine</article></section>") for i in range(8)]
    pages += [(20, "<body class=has-sidebar><div><h1>Plain</h1><p>No article element</div>")]
    pages += [(i, "<body><article><h2>Copied</h2><p>Everywhere</article>") for i in range(30, 60)]
    docs = spark.createDataFrame([(i, f"https://three.example/{i}", html) for i, html in pages],
                                 "page_id long, url string, html string")
    found = {r.page_id: r.text for r in main_text.main_texts(docs).collect()}
    assert found == ({i: f"Title {i}\n\nText {i}" for i in range(8)} | {20: "Plain\n\nNo article element"}
                     | {i: "Copied\n\nEverywhere" for i in range(30, 60)})


def test_only_constant_texts_of_a_place_are_template(spark):
    """Invented pages: most have no summary, and all share a heading of another level."""
    pages = [(i, f"<article><h1>Title {i}</h1><h2>In short</h2><p class=summary>"
                 f"{'No summary' if i < 7 else f'Summary {i}'}</p><div><p>Text {i}</p></div>"
                 f"<figure><figcaption>Figure {i}</figcaption></figure></article>") for i in range(10)]
    docs = spark.createDataFrame([(i, "https://four.example/", html) for i, html in pages],
                                 "page_id long, url string, html string")
    assert {r.page_id: r.text.split("\n\n") for r in main_text.main_texts(docs).collect()} == {
        i: [f"Title {i}", *([f"Summary {i}"] if i > 6 else []), f"Text {i}", f"Figure {i}"] for i in range(10)}


def test_rights_line_is_no_part_of_a_licence(spark):
    text = dict(licence_texts.LICENCES)["BSD-3-Clause"]
    docs = spark.createDataFrame([(1, f"Copyright (c) 2020, Nobody\nAll rights reserved.\n\n{text}")],
                                 "doc_id long, text string")
    known = spark.createDataFrame([("BSD-3-Clause", text)], "licence string, text string")
    assert licences.scan_licences(docs, known).first().licence == "BSD-3-Clause"


def test_repeated_passages_are_cut_from_51_words_on(spark):
    draw = random.Random(3)
    prose = lambda n, k: " ".join("".join(draw.choices("abcdefghijklmnop", k=k)) for _ in range(n))
    short, usual, tiny, chinese = prose(50, 5), prose(51, 5), prose(51, 1), "".join(map(chr, range(0x4E00, 0x4E00 + 140)))
    texts = [f"{prose(30, 6)} {passage} {prose(30, 6)}" for passage in (short, usual, tiny, chinese) for _ in "ab"]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    left = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert left[0] == texts[0] and left[1] == texts[1]
    for i, passage in zip(range(2, 8), (usual, usual, tiny, tiny, chinese, chinese)):
        assert passage not in left[i] and len(left[i]) <= len(texts[i]) - len(passage)


def test_neighbouring_short_repeats_stay(spark):
    """Two passages of 30 words from other documents don't add up to one of over 50."""
    draw = random.Random(12)
    prose = lambda n: " ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(n))
    one, two, long = prose(30), prose(30), prose(51)
    texts = [f"{one} {prose(9)}", f"{prose(9)} {two}", f"{prose(5)} {one} {two}", f"{one}  {long}", long.replace(" ", "\n")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in repeated_spans.cut_repeated_passages(docs, 50).collect()}
    assert [rows[i].kept for i in range(5)] == [*texts[:3], one + "  ", ""]
    assert [rows[i].n_spans for i in range(5)] == [0, 0, 0, 1, 1]


def test_pipeline_stages(spark, scratch_dir):
    draw = random.Random(10)
    prose = lambda n: " ".join("".join(draw.choices("aeioustrnl", k=6)) for _ in range(n))
    shared = prose(90)
    texts = {i: prose(120) for i in range(30)}
    texts |= {40: texts[1], 41: texts[2] + " end", 42: prose(50) + " " + shared, 43: shared + " " + prose(50),
              44: None, 45: ""}
    rows = [(i, t, "en", "s", len(t or ""), "extra") for i, t in texts.items()]
    rows.append(rows[0])
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch_dir)
        assert kept.columns == docs.columns, name
    left = {r.doc_id: r for r in kept.collect()}
    assert kept.count() == len(left)
    assert set(left) == set(texts) - {1, 41, 44}  # the later exact copy stays, the first near copy
    assert shared[50:-50] not in left[42].text + left[43].text
    assert left[3].text == texts[3] and left[42].n_chars == len(left[42].text)
    assert corpus_pipeline.run(spark, scratch_dir).count() == len(left)
