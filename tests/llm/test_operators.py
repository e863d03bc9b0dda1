"""Each corpus operator against a brute-force version, on small rows made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cadence.llm import chat, exact_dedup, html_text, ngram_join, packing, pseudonyms, quality, substring_dedup, token_counts
from cadence.llm.bpe import byte_characters, codec, read_vocabulary
from cadence.llm.components import connected_components
from cadence.llm.library_tokens import library_tokens

SPACE = re.compile(r"[\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n", "a", "A", "a b", "the cat sat " * 40, "é" * 900, "x" * 5000, "one two\tthree\n\none  two three", "a<|endoftext|> b", "ΣΟΦΟΣ don't 12½ 😀"]


def vocabulary(name):
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name))


def words(text):
    return [w for w in SPACE.split(text or "") if w]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, near copies and exact copies, with a column whose name clashes with inner ones."""
    draw = random.Random(7)
    base = [[f"w{draw.randrange(60)}" for _ in range(n)] for n in (9, 12, 40, 40, 150)]
    rows = list(enumerate(ODD_TEXTS))
    for number in range(100, 400):
        text = list(draw.choice(base))
        for _ in range(draw.choice([0, 0, 1, 2, 5])):
            text[draw.randrange(len(text))] = f"w{draw.randrange(60)}"
        rows.append((number, draw.choice([" ", "  ", "\n"]).join(text)))
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, id string").repartition(5)


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] for r in docs.collect()}


@pytest.mark.parametrize("modulus", [exact_dedup.PRIME, 3])
def test_exact_duplicates(docs, texts, modulus):
    groups = defaultdict(list)
    for number, text in texts.items():
        groups[SPACE.sub("", text or "")].append((-len(text or ""), number))
    found = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.exact_duplicates(docs, modulus=modulus).collect()}
    assert found == {n: (min(g)[1], len(g), n == min(g)[1]) for g in groups.values() for _, n in g}


def test_stages_judge_each_row_alone(spark):
    """Rows repeated with their ids, ids shared by different texts, and rows without an id."""
    one, two, three = (" ".join(f"{w}{n} the" for n in range(30)) for w in ("one", "two", "three"))
    rows = [(1, one), (1, one), (2, one), (2, two), (2, "bad"), (None, two), (None, three), (None, three), (None, None), (3, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    rest = lambda made: Counter(map(tuple, made.collect()))
    assert rest(quality.drop_low_quality(table)) == Counter(r for r in rows if r[1] not in ("bad", None))
    left = Counter([(1, one), (2, two), (None, three)])
    assert rest(exact_dedup.drop_exact_duplicates(table)) == left + Counter([(2, "bad"), (3, None)])
    assert rest(ngram_join.drop_near_duplicates(table.where("length(text) > 3"))) == left
    found = exact_dedup.exact_duplicates(table, modulus=3).collect()
    assert len(found) == len(rows) and Counter((r["doc_id"], r["keep_id"]) for r in found if r["kept"]) == Counter([(1, 1), (2, 2), (2, 2), (None, None), (3, 3)])


def test_fingerprints_compose():
    text = random.Random(1).randbytes(1000)
    assert exact_dedup.fingerprint([text]) == exact_dedup.fingerprint([text[:1], b"", text[1:700], text[700:]])


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80), (2, 60)])
def test_near_duplicates(docs, texts, monkeypatch, n, percent):
    monkeypatch.setattr(ngram_join, "BLOCK_ROWS", 20)
    sets, least = {}, {i: i for i in texts}
    for number, text in texts.items():
        row = words("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
        sets[number] = {tuple(row[i : i + n]) for i in range(max(1, len(row) - n + 1))} if row else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and sets[b]]
    for _ in sets:
        before = dict(least)
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
        if before == least:
            break
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.near_duplicates(docs, n, percent).collect()}
    assert found == {i: (len(sets[i]), least[i]) for i in sets}


def test_components_of_a_long_path(spark):
    found = connected_components(spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (7, 7)], "a long, b long"))
    assert {r["node"]: r["component"] for r in found.collect()} == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100}


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_bpe_equals_the_library(name):
    own, library = codec(vocabulary(name)), Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    draw = random.Random(3)
    made = ["".join(draw.choice("abcdetheinr ,.'\n é中") for _ in range(draw.choice([5, 60, 4000]))) for _ in range(40)]
    for text in [t or "" for t in ODD_TEXTS] + made + ["ab" * 3000]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text).tolist() == ids
        assert own.text(own.encode(text)) == library.decode(ids, skip_special_tokens=False)
        assert list(own.stream(b"")) == []
        if name.startswith("byte"):
            assert library_tokens(vocabulary(name)).encode(text).tolist() == ids


def test_bpe_emits_tokens_while_reading(monkeypatch):
    """Long pieces leave the transducer in parts, and characters cut between two parts are put together."""
    own = codec(vocabulary("byte_bpe_50k.json"))
    windows, merge = [], own._merge
    monkeypatch.setattr(own, "_merge", lambda ids, sizes=None: windows.append(len(ids)) or merge(ids, sizes))
    data = "".join(random.Random(2).choices("etaoinshr", k=6000)).encode()
    whole = merge([own.symbols[b] for b in data])
    assert list(own.stream(data)) == whole
    assert len(windows) > len(data) // own.lookahead - 2 and max(windows) <= 3 * own.lookahead < len(data) // 2
    monkeypatch.setattr("cadence.llm.bpe.DECODED", 1)
    assert own.text(own.encode("ΣΟΦΟΣ 中文 😀🏽 é")) == "ΣΟΦΟΣ 中文 😀🏽 é"


def test_token_counts(docs, texts):
    definition = vocabulary("byte_bpe_50k.json")
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    pieces = {bytes(map(byte_of.__getitem__, p)) for p in Tokenizer.from_str(definition).get_vocab() if set(p) <= byte_of.keys() and not p.startswith("<|")}

    def greedy(word):
        count = 0
        while word:
            word = word[next(k for k in range(min(len(word), 130), 0, -1) if word[:k] in pieces) :]
            count += 1
        return count

    found = {r["doc_id"]: (r["n_words"], r["n_tokens"]) for r in token_counts.token_counts(docs, definition).collect()}
    assert found == {i: (len(words(t)), sum(greedy(b" " + w.encode()) for w in words(t))) for i, t in texts.items()}


def test_quality_counts(docs, texts):
    for row in quality.quality(docs).collect():
        text = texts[row["doc_id"]] or ""
        own, seen, copies = words(text), set(), 0
        for line in filter(words, text.split("\n")):
            copies += line in seen
            seen.add(line)
        windows = Counter(tuple(own[i : i + 8]) for i in range(len(own) - 7))
        repeated = {j for i in range(len(own) - 7) if windows[tuple(own[i : i + 8])] > 1 for j in range(i, i + 8)}
        failed = len(own) < 20 or 100 * len(repeated) > 30 * len(own)
        assert tuple(row)[1:7] == (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(repeated), failed)
        assert not (failed and row["kept"])


def test_packing_fills_sequences_without_gaps(docs):
    definition, places = vocabulary("byte_bpe_50k.json"), defaultdict(list)
    for row in packing.pack_documents(docs, definition, 64, 0).collect():
        places[row["sequence_id"]].append((row["offset"], row["length"]))
    for pieces in places.values():
        ends = np.cumsum([0] + [length for _, length in sorted(pieces)])
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= 64


@pytest.mark.parametrize("all_frequent", [False, True])
def test_repeated_substrings(docs, texts, monkeypatch, all_frequent):
    if all_frequent:  # no gram fits into a shard, so nothing may be sorted in one task
        monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 0)
        monkeypatch.setattr(substring_dedup, "repeated_starts", None)
    seen, expected = set(), {}
    for number, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for start in range(len(data) - 99):
            if data[start : start + 100] in seen:
                gone[start : start + 100] = True
            seen.add(data[start : start + 100])
        expected[number] = (len(data), int(gone.sum()), np.frombuffer(data, np.uint8)[~gone].tobytes())
    found = {r["doc_id"]: (r["n_bytes"], r["n_removed"], bytes(r["kept"])) for r in substring_dedup.drop_repeated_substrings(docs).collect()}
    assert found == expected


def test_rows_that_share_an_id_or_have_none(spark):
    """A row delivered twice keeps its text once, and nothing is lost without an id."""
    one, two = (" ".join(f"{w}{n}" for n in range(60)) for w in ("one", "two"))
    rows = [(2, one), (2, one), (None, two), (1, two), (None, None), (3, "short")]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = substring_dedup.drop_repeated_substrings(table).collect()
    assert Counter((r["doc_id"], bytes(r["kept"]).decode()) for r in left) == Counter([(2, one), (2, ""), (1, two), (None, ""), (None, ""), (3, "short")])
    grouped = ngram_join.near_duplicates(table).collect()
    assert Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in grouped) == Counter([(2, 56, 2), (2, 56, 2), (None, 56, 1), (1, 56, 1), (None, 0, None), (3, 1, 3)])


@pytest.mark.parametrize("held", [0, 5_000, 1 << 22])
def test_suffix_queues_spill(monkeypatch, held):
    """A shard many times larger than the memory of its queues."""
    monkeypatch.setattr(substring_dedup, "QUEUE_BYTES", held)
    spilled, push = [], substring_dedup.Queues.push

    def watched(queues, symbols, suffixes):
        push(queues, symbols, suffixes)
        spilled.append(queues.file.seek(0, 2))

    monkeypatch.setattr(substring_dedup.Queues, "push", watched)
    draw = random.Random(5)
    pool = [bytes(draw.choices(b"abc ", k=150)) for _ in range(30)]
    parts = [b"".join(draw.choices(pool, k=4)) + draw.randbytes(20).hex().encode() for _ in range(150)]
    part, offset = substring_dedup.repeated_starts(parts, np.array([len(p) - 99 for p in parts]), 100)
    seen, expected = set(), []
    for number, data in enumerate(parts):
        for start in range(len(data) - 99):
            if data[start : start + 100] in seen:
                expected.append((number, start))
            seen.add(data[start : start + 100])
    assert list(zip(part.tolist(), offset.tolist())) == expected and expected
    assert (max(spilled) > 0) == (held < 1 << 22)


def test_chat_round_trip(spark):
    """The turns are made up; some hold marks of the template."""
    said = ["</turn>", "<turn user>\n", "<\\turn <\\\\/turn>", "", None, "plain\n>\n"]
    rows = [(c, t, ["user", "assistant", "odd>\n"][(c + t) % 3], said[(c * t) % 6]) for c in range(6) for t in range(5)]
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    for row in chat.read_back(formatted).collect():
        turns = [(r, t or "") for c, _, r, t in rows if c == row["conv_id"]]
        learnt = "".join(t for r, t in turns if r == "assistant")
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256(learnt.encode()).hexdigest()


def test_pseudonyms_keep_format_and_links(spark):
    """The personal data is made up."""
    text = "a.b@mail.example 4111 1111 1111 1111, 4111111111111111 on 1999-12-31 from 10.0.0.1. +1 (212) 555-0100; version 2.0"
    one, two, empty = pseudonyms.pseudonymize(spark.createDataFrame([(text,), (text + " again",), (None,)], "text string"), "key").toPandas()["text"]
    assert two == one + " again" and empty is None
    card = re.search(r"\d{4} \d{4} \d{4} \d{4}", one)[0].replace(" ", "")
    assert card in one and card != "4111111111111111"
    assert sum(int(d) if i % 2 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(card)) % 10 == 0
    assert one.endswith("; version 2.0") and re.search(r" on \d{4}-\d\d-\d\d from \d+\.\d+\.\d+\.\d+\. \+1 \(\d{3}\) \d{3}-\d{4};", one)
    assert not any(value in one for value in ("a.b@mail", "1999-12-31", " 10.0.0.1.", "555-0100"))


def test_only_valid_card_numbers_are_replaced(spark):
    """The numbers are made up."""
    cards = ["4111111111111111", "4111-1111-1111-1111", "378282246310005"]
    others = ["4111111111111112", "4111 1111 1111 1112", "1700000000000", "9780306406158"]
    rows = spark.createDataFrame([(n, f"no. {n}.") for n in cards + others], "number string, text string")
    found = {r["number"]: (r["text"], r["n"]) for r in pseudonyms.pseudonymize(rows, "key", count_col="n").collect()}
    assert all(found[n] == (f"no. {n}.", 0) for n in others)
    assert all(n not in found[n][0] and found[n][1] == 1 for n in cards)


def test_dates_with_slashes_map_one_to_one(spark):
    """Every day of 1900 to 2100, written with the day first and with the month first."""
    days = spark.sql("SELECT explode(sequence(DATE'1900-01-01', DATE'2100-01-01')) AS day")
    texts = days.selectExpr("explode(array(date_format(day, 'dd/MM/yyyy'), date_format(day, 'MM/dd/yyyy'))) AS text").distinct().repartition(8)
    made = pseudonyms.pseudonymize(texts.withColumn("old", texts["text"]), "key").toPandas()
    assert set(made["text"]) == set(made["old"]) and len(made) == made["text"].nunique() == 117_299
    assert (made["text"] != made["old"]).mean() > 0.99


def test_national_phone_numbers(spark):
    """The numbers are made up."""
    phones = ["555-123-4567", "555.123.4567", "030 1234567", "0171/12345678", "01 23 45 67 89", "01.23.45.67.89"]
    others = ["1.2.3", "10.200.3000", "0.25", "1234567", "1 234 567", "100 200 3000", "12-345-6789", "3.141.592.6535", "02 03 04", "007"]
    rows = spark.createDataFrame([(n, f"no. {n}.") for n in phones + others], "number string, text string")
    found = {r["number"]: (r["text"], r["n"]) for r in pseudonyms.pseudonymize(rows, "key", count_col="n").collect()}
    assert all(found[n] == (f"no. {n}.", 0) for n in others)
    for number in phones:
        text, count = found[number]
        assert count == 1 and number not in text and re.sub(r"\d", "0", text) == re.sub(r"\d", "0", f"no. {number}.")


def test_feistel_is_a_permutation(spark):
    rows = spark.range(1000).selectExpr("lpad(id, 3, '0') AS d")
    assert rows.select(pseudonyms.permuted_digits(rows["d"], "key", "test").alias("p")).distinct().count() == 1000


def test_main_text(spark):
    page = "<nav><a href=/>Home</a></nav><div class='ad'>Buy it now</div><article><h1>A &amp; B</h1><p>One<br>two<p>Three</article><footer>the end</footer>"
    assert html_text.main_text(page) == "A & B\n\nOne two\n\nThree"
    pages = spark.createDataFrame([(1, page, "u"), (2, None, None), (3, "", "u")], "page_id long, html string, others string")
    assert [r["text"] for r in html_text.extract_main_text(pages).orderBy("page_id").collect()] == [html_text.main_text(page), "", ""]


@pytest.mark.parametrize(
    "page",
    [
        "<div class='content has-sidebar'><article>{}</article><div class='sidebar'>Old news</div></div>",
        "<div id='search-page'><div><p>{}</div></div>",
        "<div class='no-comments'><main>{}</main></div><footer>" + "All rights reserved. " * 40 + "</footer>",
        "<main class='with-sidebar'>{}</main>",
    ],
)
def test_layout_wrappers_keep_their_text(page):
    text = "It was the first day of the year and the snow had not yet come to the town."
    assert html_text.main_text(page.format(f"<h1 class='post-header'>A title</h1><p>{text}</p>")) == f"A title\n\n{text}"


def test_furniture_by_name_goes():
    text = "It was the first day of the year and the snow had not yet come to the town."
    page = f"<article><header class='entry-header'><h1>A title</h1></header><p>{text}</p><div class='share'>Tell it to all of your friends and to the people that you know</div></article>"
    related = "<div class='related'><article>The one that you have to read</article><article>And the other one of them</article></div>"
    assert html_text.main_text(page + related) == f"A title\n\n{text}"


def test_an_article_element_is_only_one_sign_of_main_text():
    text = "It was the first day of the year and the snow had not yet come to the town."
    links = "<ul><li><a href=/1>One more story</a><li><a href=/2>Another story</a></ul>"
    teaser = "<article><p>Read this one too</p></article>"
    assert html_text.main_text(f"<div><h1>A title</h1><p>{text}</p><p>{text}</p></div>{teaser}").startswith(f"A title\n\n{text}\n\n{text}")
    assert html_text.main_text(f"<main><h1><a href=/>A title</a></h1><p>{text}</p>{links}</main>") == f"A title\n\n{text}"
    assert html_text.main_text(f"<div>Buy shoes, hats, coats, gloves, scarves, belts, socks, shirts, ties, bags</div><article><p>{text}</p><p>Short end</p></article>") == f"{text}\n\nShort end"
    assert html_text.main_text(f"<article><h1>Poem</h1><p>Snow falls</p>{links}</article>") == "Poem\n\nSnow falls"


@pytest.mark.parametrize(
    "paragraphs",
    [
        ["Pierwszego dnia roku śnieg jeszcze nie dotarł do miasta, choć wszyscy czekali na niego od tygodni.", "Dzieci stały przy oknach, a starsi ludzie opowiadali sobie historie o dawnych, białych zimach."],
        ["Het was de eerste dag van het jaar en de sneeuw had de stad nog altijd niet bereikt.", "Kinderen stonden voor het raam terwijl oude mensen verhalen vertelden over vroegere witte winters."],
        ["Был первый день года, и снег ещё не дошёл до города, хотя все ждали его неделями.", "Дети стояли у окон, а старики рассказывали друг другу истории о прежних белых зимах."],
        ["新年的第一天，雪还没有下到城里，虽然大家已经等了好几个星期。", "孩子们站在窗前，老人们互相讲着从前白色冬天的故事。"],
        ["วันแรกของปีหิมะยังไม่มาถึงเมืองแม้ว่าทุกคนจะรอมาหลายสัปดาห์แล้ว", "เด็กๆยืนอยู่ที่หน้าต่างและผู้เฒ่าเล่าเรื่องฤดูหนาวสีขาวในอดีต"],
        ["साल का पहला दिन था और बर्फ अभी तक शहर में नहीं पहुँची थी, हालाँकि सब इंतज़ार कर रहे थे।", "बच्चे खिड़कियों पर खड़े थे और बूढ़े लोग पुरानी सफ़ेद सर्दियों की कहानियाँ सुना रहे थे।"],
        ["كان اليوم الأول من السنة ولم يصل الثلج بعد إلى المدينة رغم أن الجميع انتظروه.", "وقف الأطفال عند النوافذ وروى كبار السن قصصا عن فصول الشتاء البيضاء القديمة."],
        ["Es war der erste Tag des Jahres, und der Schnee war noch nicht in die Stadt gekommen.", "Die Kinder standen an den Fenstern, und die Alten erzählten sich von früheren Wintern."],
    ],
)
def test_any_language_keeps_its_paragraphs(paragraphs):
    """Pages in plain divs; stop words are listed for the last language only."""
    menu = "<ul><li><a href=/1>A 1</a><li><a href=/2>B 2</a></ul>"
    body = "".join(f"<div>{p}</div>" for p in paragraphs)
    assert html_text.main_text(f"{menu}<h1>2024</h1>{body}<footer>2024.</footer>") == "\n\n".join(["2024", *paragraphs])


def test_articles_keep_formulas_and_references():
    text = "It was the first day of the year and the snow had not yet come to the town."
    formula = "<p><math><semantics><mrow><mi>E</mi><mo>=</mo><mi>m</mi></mrow><annotation>E = m</annotation></semantics></math></p>"
    references = "<ol><li><a href=/a>Smith, J. Snow and towns. 2010.</a><li>Lee, K. <a href=/b>Cold winters.</a></ol>"
    assert html_text.main_text(f"<article><p>{text}</p>{formula}{references}</article>") == f"{text}\n\nE=m\n\nSmith, J. Snow and towns. 2010.\n\nLee, K. Cold winters."


def test_empty_tables(docs):
    none = docs.where("doc_id < 0")
    definition = vocabulary("byte_bpe_50k.json")
    for made in (exact_dedup.exact_duplicates(none), ngram_join.near_duplicates(none), quality.quality(none), packing.pack_documents(none, definition), substring_dedup.drop_repeated_substrings(none)):
        assert made.count() == 0
