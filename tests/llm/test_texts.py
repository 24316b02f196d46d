import os
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from revlens.llm import chat, personal_data
from revlens.llm.decontamination import benchmark_overlaps, without_benchmark_items
from revlens.llm.line_chunks import remove_repeated_passages
from revlens.llm.packing import SEQUENCE_LENGTHS, best_fit, pack_documents, read_ranks
from revlens.llm.page_text import extract_main_text, page_blocks
from revlens.llm.quality import score_quality, train_quality_model
from revlens.llm.toxicity import score_toxicity, train_toxicity_chain


def prose(seed, words=60):
    rng = random.Random(seed)
    return " ".join(rng.choice("abcdefgh") + str(rng.randrange(90)) for _ in range(words))


def without_repeats(texts, least):
    """The texts without runs of lines of ``least`` words or more that an earlier text holds."""
    lines = [text.split("\n") for text in texts]
    left = []
    for n, own in enumerate(lines):
        gone = set()
        for other in lines[:n]:
            for i in range(len(own)):
                for j in range(len(other)):
                    k = 0
                    while i + k < len(own) and j + k < len(other) and own[i + k] == other[j + k]:
                        k += 1
                    if sum(line.count(" ") + 1 for line in own[i:i + k]) >= least:
                        gone.update(range(i, i + k))
        left.append("\n".join(line for i, line in enumerate(own) if i not in gone))
    return left


def test_repeated_passages_go_whole(spark):
    texts = ["", "x", "\n\n", "a b\nc\n\nd", "\n".join(prose(i, i % 70 + 1) for i in range(40))]
    rng = random.Random(5)
    for n, (count, words) in enumerate([(2, 30), (3, 20), (5, 12), (6, 10), (4, 25), (7, 7),
                                      (1, 50), (13, 4), (17, 3), (25, 2), (52, 1)]):
        passage = [prose(1000 * n + i, words) for i in range(count)]
        for copy in range(3):
            around = [[prose(rng.random(), rng.randrange(1, rng.choice([4, 40]))) for _ in range(rng.randrange(4))]
                      for _ in range(2)]
            texts.append("\n".join([f"start {n} {copy}", *around[0], *passage, *around[1], "end",
                                    *passage * (copy == n % 3)]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in remove_repeated_passages(docs).collect()}
    assert [found[i] for i in range(len(texts))] == without_repeats(texts, 50)


def test_only_later_copies_of_long_passages_go(spark):
    line, lines = prose(1), "\n".join(prose(i, 12) for i in range(20, 40))
    rows = [(1, f"first\n{line}\nend"), (2, f"second\n{line}\nlast"), (3, lines),
            (4, f"own start\n{lines}\nown end"), (5, "first\nend"), (6, None), (7, ""), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("position", F.lit(1))
    found = {r.doc_id: r.text for r in remove_repeated_passages(docs).collect()}
    assert found[2] == "second\nlast"
    assert found[4] == "own start\nown end"
    assert all(found[i] == text for i, text in rows if i not in (2, 4))
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_leaks_are_found_despite_replaced_words(spark):
    items = spark.createDataFrame([(1, prose(1, 40)), (2, prose(2, 30)), (3, "too short"), (4, None)],
                                  "item_id long, text string")
    changed = prose(1, 40).split()
    changed[13] = changed[29] = "other"
    rows = [(10, f"{prose(9)} {prose(1, 40).upper()}. {prose(8)}"), (11, " ".join(changed)),
            (12, prose(7, 400)), (13, None), (14, ""), (None, prose(2, 30)),
            (15, " ".join(prose(2, 30).split()[:8]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("seed", F.lit(0))
    found = {(r.doc_id, r.item_id): r.overlap for r in benchmark_overlaps(docs, items).collect()}
    assert set(found) == {(10, 1), (11, 1), (None, 2)}
    assert found[10, 1] == 1.0 and 0.8 < found[11, 1] < 1.0
    left = without_benchmark_items(docs, items)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [12, 13, 14, 15]


def test_short_items_and_items_with_other_words_between_leak(spark):
    short, long = [prose(i, i) for i in range(1, 12)], prose(50, 45)
    items = spark.createDataFrame([*enumerate(short), (50, long), (51, "")],
                                  "item_id long, text string")
    words = long.split()
    rows = [(i, f"{'x ' * i}{text}? yes") for i, text in enumerate(short)]
    rows += [(50, " ".join([*words[:15], "one", *words[15:30], "more", *words[30:]])),
             (51, " ".join(words[:15] + ["far"] * 100 + words[15:30] + ["off"] * 100)),
             (52, " ".join(short[7].split()[:-1]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.item_id): r.overlap for r in benchmark_overlaps(docs, items).collect()}
    holds = {(d, i) for d, text in rows for i, item in enumerate(short)
             if f" {item} " in f" {text} ".replace("?", "")}
    assert set(found) == holds | {(50, 50)}
    assert all(found[i, i] == 1.0 for i in range(len(short))) and found[50, 50] > 0.8


def test_single_and_common_words_remove_nothing(spark):
    rows = [(i, f"the cat and the dog {prose(i, 40)}", "x") for i in range(60)]
    rare = " ".join(prose(70, 7).split())
    docs = spark.createDataFrame(rows + [(99, f"a {rare} b", "x")],
                                 "doc_id long, text string, `document key` string")
    items = spark.createDataFrame([(1, "The"), (2, "and the"), (3, rare), (None, "cat")],
                                  "item_id long, text string")
    left = without_benchmark_items(docs, items)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == list(range(60))


def test_quality_and_toxicity_are_learned(spark):
    # Texts and labels are made up for this test.
    rows = []
    for i in range(300):
        bad, toxic = i % 3 == 0, i % 5 == 0
        body = "\n".join(("## %% " * 20 if bad else prose(i * 9 + k, 15)) for k in range(4))
        rows.append((i, body + ("\nyou idiot, what trash" if toxic else "\nthe end"), int(not bad),
                     int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    docs, labels = table.select("doc_id", "text"), table.drop("text")
    seen = labels.where("doc_id < 200")
    odd = spark.createDataFrame([(900, None), (901, "")], docs.schema)
    scored = score_quality(docs.union(odd), train_quality_model(docs, seen)).join(
        labels, "doc_id", "left").collect()
    assert all(0 <= r.score <= 1 for r in scored) and len(scored) == 302
    assert all(r.predicted == r.quality for r in scored if r.doc_id in range(200, 300))
    chain = train_toxicity_chain(docs, seen)
    judged = score_toxicity(docs.union(odd), chain).drop("toxic").join(labels, "doc_id").collect()
    assert all(r.is_toxic == r.toxic for r in judged if r.doc_id >= 200)
    for train, score in ((train_quality_model, score_quality), (train_toxicity_chain, score_toxicity)):
        assert score(docs.limit(0), train(docs.limit(0), labels.limit(0))).count() == 0


def test_toxicity_learns_hundreds_of_telling_words(spark):
    # Words and labels are made up for this test.
    rng = random.Random(6)
    rude = ["".join(rng.choices("klmnopqrstuvwxyz", k=9)) for _ in range(400)]
    rows = []
    for i in range(6000):
        toxic = i % 4 == 0
        half = rude[:200] if i % 8 else rude[200:]
        rows.append((i, f"{prose(i, 30)} {' '.join(rng.sample(half, 4)) if toxic else ''}", int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    chain = train_toxicity_chain(table, table.where("doc_id < 4500"))
    judged = score_toxicity(table.where("doc_id >= 4500"), chain).collect()
    right = [r.is_toxic for r in judged if r.doc_id % 4 == 0]
    assert sum(right) >= 0.9 * len(right)
    assert sum(r.is_toxic for r in judged if r.doc_id % 4) <= 0.02 * len(judged)
    found = [r for r in judged if r.doc_id % 4 == 0]
    kinds = [(r.first_kind > r.second_kind) == (r.doc_id % 8 == 0) for r in found]
    assert max(sum(kinds), len(kinds) - sum(kinds)) > 0.8 * len(kinds)


def test_every_token_is_packed_once(spark):
    rows = [(i, prose(i, i * 37 % 900)) for i in range(60)] + [(60, None), (61, ""), (62, prose(1, 9000))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    packed = pack_documents(docs, window_tokens=20_000).collect()
    import tokenizers
    reader = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = {}
    for row in packed:
        assert row.capacity in SEQUENCE_LENGTHS and row.n_tokens == len(row.tokens) <= row.capacity
        at = 0
        for piece in row.pieces:
            pieces[piece.doc_id, piece.start] = row.tokens[at:at + piece.n_tokens]
            at += piece.n_tokens
    for doc, text in rows:
        tokens = [t for key in sorted(k for k in pieces if k[0] == doc) for t in pieces[key]]
        assert tokens.pop() == 50256
        assert reader.decode(tokens) == (text or "")
    assert len({r.sequence_id for r in packed}) == len(packed)


def test_endless_runs_are_packed_and_decode_unchanged(spark):
    size = 10_000_000
    texts = [" " * size, "a" * size, "a\u0301-" * 5 + "." * size, "1" * size, "\n " * 2000 + "x"]
    docs = spark.createDataFrame([(i, i) for i in range(len(texts))], "doc_id long, kind long")
    runs = F.when(F.col("kind") < 4, F.concat(
        F.when(F.col("kind") == 2, "a\u0301-" * 5).otherwise(""), F.repeat(
            F.element_at(F.array(*map(F.lit, " a.1")), F.least(F.col("kind") + 1, F.lit(4)).cast("int")),
            size))).otherwise(texts[4])
    packed = pack_documents(docs.withColumn("text", runs)).select(
        F.posexplode("pieces").alias("at", "piece"), "pieces", "tokens")
    start = F.aggregate(F.slice("pieces", 1, F.col("at")), F.lit(0), lambda n, p: n + p["n_tokens"])
    pieces = packed.select("piece.doc_id", "piece.start", F.slice(
        "tokens", start + 1, F.col("piece.n_tokens")).alias("tokens")).toPandas()
    words = {rank: token for token, rank in read_ranks().items()}
    for i, text in enumerate(texts):
        own = pieces[pieces.doc_id == i].sort_values("start")
        tokens = [t for part in own["tokens"] for t in part]
        assert b"".join(map(words.__getitem__, tokens[:-1])).decode() == text


def test_best_fit_fills_and_shrinks_sequences():
    assert best_fit([], (4, 8)) == []
    assert sorted(c for c, _ in best_fit([8, 5, 3, 2, 1, 1], (4, 8))) == [4, 8, 8]


def test_chats_survive_control_strings(spark):
    # Turns are made up of the template's own control strings.
    rng = random.Random(2)
    parts = ["### ", "</turn>", "\n", "\\", ": ", "assistant", "<", "/", "é", " "]
    rows = [(c, t, rng.choice(["user", "assistant", "a: b", "x:", None]),
             "".join(rng.choices(parts, k=rng.randrange(9))) if t else None)
            for c in range(60) for t in range(5)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = chat.format_chats(turns).withColumn("turns", chat.parse(F.col("formatted")))
    for row in found.collect():
        source = [(r or "", t or "") for c, _, r, t in rows if c == row.conv_id]
        assert [(t.role, t.text) for t in row.turns] == source
        masked = [re.sub(r"(?s)\\(.)", r"\1", row.formatted[s.start:s.start + s.length])
                  for s in row.loss_spans]
        assert masked == [t for r, t in source if r == "assistant"]


def plain_spans(text):
    found = [(m.start(), 0, m.end()) for m in
             re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text)
              if all(int(p) < 256 for p in m[0].split("."))]
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text)
              if 9 <= len(re.sub(r"\D", "", m[0])) <= 15]
    return sorted(found)


def test_formats_equal_plain_patterns():
    rng = random.Random(4)
    for _ in range(20_000):
        text = "".join(rng.choices("aB@@..%-+ ()019é", k=rng.randrange(45)))
        assert [s for s in personal_data.base_spans(text) if s[1] != 2] == plain_spans(text)
    assert personal_data.base_spans("4111 1111-1111 1111, 4111111111111112") == [(0, 2, 19)]
    assert len(personal_data.base_spans("9" * 50_000 + "a" * 50_000)) == 0


def test_contexts_reveal_unknown_identifiers(spark):
    # Addresses and numbers are made up for this test.
    rows = [(i, f"Please write: contact me at user{i}@mail.example today") for i in range(9)]
    rows += [(20, "You may contact me at KX-99812 or not"), (21, "built in the year 2019-2020"),
             (22, None), (23, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.spans]
             for r in personal_data.find_personal_data(docs, least_trust=0.8).collect()}
    assert found[20] == [(22, 4, 30)] and not found[21] and not found[22] and not found[23]
    assert all(len(found[i]) == 1 for i in range(9))


def test_later_rounds_lead_to_further_contexts(spark):
    # Addresses, numbers and keys are made up for this test.
    key = "".join(random.Random(1).choices("0123456789abcdef", k=400))
    rows = [(i, f"mail:\nu{i}@mail.example\nWrite to u{i}@mail.example") for i in range(4)]
    rows += [(10 + i, f"Write to AB-7731{i}\nmember no: AB-7731{i}") for i in range(1)]
    rows += [(20 + i, f"so token = \"{key[40 * i:40 * i + 40]}\"") for i in range(5)]
    rows += [(30 + i, f"token = \"short{i}1\" and code 20{i}0-2021") for i in range(1)]
    rows += [(40 + i, f"Write to AB-8{i}118 or member no: AB-8{i}118") for i in range(20)]
    rows += [(70, "new\nmember no: QQ-52341"), (71, "version 10.2.3333-beta of x")]
    more = [(100 + i, f"Write to w{i}@mail.example") for i in range(300)]
    docs = spark.createDataFrame(rows + more, "doc_id long, text string")
    found = {r.doc_id: [docs_text[s.start:s.end] for s in r.spans if s.kind == 4] for r in
             personal_data.find_personal_data(docs).collect() for docs_text in [dict(rows + more)[r.doc_id]]}
    assert all(found[20 + i] == [key[40 * i:40 * i + 40]] for i in range(5))
    assert found[70] == ["QQ-52341"] and found[71] == []
    assert found[30] == ["short01"]


@pytest.mark.parametrize("layout", [
    "<div class='sidebar'><p>{side}</p></div><article><h1>Title</h1><p>{a}<p>{b}</article>",
    "<article><h1>Title</h1><p>{a}</p><div class='ad'>{side}</div><p>{b}</p></article>"
    "<section id='comments'><p>{side}</p></section>",
    "<div id='content'><h1>Title</h1><p>{a}</p><p>{b}</p></div><form><p>{side}</p></form>"])
def test_main_text_without_its_surroundings(spark, layout):
    a, b, side = prose(1, 50), prose(2, 70), prose(3, 40)
    html = ("<html><head><title>No</title><script>if (a < b) {}</script></head><body>"
            "<nav><ul><li><a href='/'>Home</a></li><li><a href='/x'>News</a></li></ul></nav>"
            + layout.format(a=a + " &amp; <b>more</b>\n  text", b=b, side=side)
            + "<footer>&copy; us</footer>")
    pages = spark.createDataFrame([(1, html), (2, None), (3, "")], "page_id long, html string")
    found = {r.page_id: r for r in extract_main_text(pages).collect()}
    assert found[1].text == f"Title\n{a} & more text\n{b}"
    assert found[1].n_chars == len(found[1].text) and found[2].text == found[3].text == ""


@pytest.mark.parametrize("page", [
    "<div class='site has-sidebar'><article>{text}</article>{side}</div>",
    "<div class='content no-sidebar'><div>{text}</div></div>{side}",
    "<div class='left-sidebar'><main>{text}</main>{side}</div>",
    "<form id='search'><div class='widget'><article>{text}</article></div></form>{side}",
    "<div class='sidebar'><div>{text}</div></div>{side}"])
def test_names_around_and_inside_an_article_do_not_hide_it(spark, page):
    a, b, c = prose(1, 80), prose(2, 70), prose(3, 50)
    topic = "notices" if "<article>" in page or "<main>" in page else "after-sales"
    text = (f"<h1>Title</h1><p>{a}</p><section id='side-effects'><h2 id='related-work'>Effects</h2>"
            f"<p>{b}</p></section><section id='{topic}'><p>{c}</p></section>")
    side = ("<nav><a href='/'>Home</a></nav><div id='comments' class='comment-list'>"
            f"<article class='comment'><p>{prose(4, 30)}</p></article></div>")
    pages = spark.createDataFrame([(1, page.format(text=text, side=side))], "page_id int, html string")
    assert extract_main_text(pages).first().text.split("\n") == ["Title", a, "Effects", b, c]


PAGE = ("<body><nav><a href='/'>Home</a> <a href='/x'>More</a></nav><div>{text}</div>"
        "<footer><a href='/imprint'>Imprint</a></footer></body>")


def test_short_titles_and_closing_lines_stay(spark):
    a, b = prose(1, 45), prose(2, 60)
    text = f"<h1>A walk</h1><h2>Day one</h2><p>{a}</p><h2>Day two</h2><p>{b}</p><p>See you soon.</p>"
    pages = spark.createDataFrame([(1, PAGE.format(text=text))], "page_id int, html string")
    assert extract_main_text(pages).first().text.split("\n") == [
        "A walk", "Day one", a, "Day two", b, "See you soon."]


@pytest.mark.parametrize("broken", ["<button class='x'>", "<svg>", "<!-- no end ", "<select>",
                                    "<button>Open <p>", "</section>", "<script>var a = 1;"])
def test_unclosed_elements_lose_nothing(spark, broken):
    a, b = prose(1, 45), prose(2, 60)
    text = f"<p>{a}</p>{broken}<p>{b}</p><button>Send</button><svg><text>Icon</text></svg>"
    pages = spark.createDataFrame([(1, f"<article>{text}</article>")], "page_id int, html string")
    assert extract_main_text(pages).first().text.split("\n") == [a, b]


@pytest.mark.parametrize("piece", ["<a ", "<a '", "<!--", "<div>", "</p>", "<svg>", "<div></b>",
                                   "<script>", "<div></section>", "&", "<a href=\"x>"])
def test_broken_markup_takes_time_in_proportion(piece):
    start = time.process_time()
    page_blocks(piece * (1_000_000 // len(piece)) + "text > end")
    assert time.process_time() - start < 20
