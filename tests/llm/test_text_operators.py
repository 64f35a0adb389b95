"""Operators over texts against plain versions, on small rows that the tests make up."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fxmart.llm import language, mixing, packing, personal_data, secrets, text_copies, tokens, toxicity, words

SYLLABLES = ["ka", "lo", "mi", "ner", "to", "va", "shu", "pel"]
SCHEMA = "doc_id long, text string, source string, lang string, n_chars long"


def prose(seed: int, n_words: int) -> str:
    """Made-up words, the same for each seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(n_words))


def table(spark, texts, **columns):
    rows = [(i, t, columns.get("source", ["a"] * len(texts))[i], "en", 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", " \n\t", "x", prose(1, 30), prose(1, 30), "\u0000 \U0001f600 é İΣ", prose(2, 20_000)]


# --- packing -------------------------------------------------------------------


@pytest.fixture(scope="module")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no tokenizer files")
    return os.path.join(folder, "word_bpe_49k.json")


def test_ids_equal_the_tokenizers_own(tokenizer_file):
    encoder = tokens.TextEncoder(tokenizer_file)
    assert encoder.by_piece
    for text in [*ODD, "It's <|endoftext|> IT'LL 3½ naïve--CAFÉ\x85ª", "'s'S 'sam don't"]:
        ids = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text or ""), "<u4").tolist() == ids


def test_remembered_pieces_are_few(tokenizer_file):
    encoder = tokens.TextEncoder(tokenizer_file)
    letters = str.maketrans("0123456789", "abcdefghij")
    encoder.encode(" ".join(str(i).translate(letters) for i in range(120_000)))
    assert 0 < len(encoder.known) <= 100_000


def test_packed_sequences_hold_every_token_once(spark, tokenizer_file):
    docs = table(spark, ODD + [prose(i, i % 90) for i in range(300)])
    pieces = tokens.token_pieces(docs, tokenizer_file, capacity=128)
    packed = packing.pack(pieces, capacity=128, group_rows=100)
    rows = packed.toPandas().sort_values(["sequence_id", "offset"])
    end = rows.groupby("sequence_id")["length"].cumsum()
    assert (end - rows["length"] == rows["offset"]).all() and end.max() <= 128
    whole = rows.sort_values(["doc_id", "start"]).groupby("doc_id")["ids"].apply(b"".join)
    encoder = tokens.TextEncoder(tokenizer_file)
    for doc_id, text in [(r["doc_id"], r["text"]) for r in docs.collect()]:
        assert whole[doc_id] == encoder.encode(text or "") + (1).to_bytes(4, "little")
    joined = {r["sequence_id"]: bytes(r["ids"]) for r in packing.sequences(packed).collect()}
    assert joined == rows.groupby("sequence_id")["ids"].apply(b"".join).to_dict()
    fewest = packing.sequence_bound(rows["length"].to_numpy(), 128)
    assert fewest <= len(joined) <= fewest + 3


def test_sequence_bound_never_exceeds_a_packing():
    draw = np.random.default_rng(4)
    for _ in range(300):
        lengths = draw.integers(1, 61, draw.integers(1, 60))
        sequence, offset, room = packing.best_fit_decreasing(lengths, 60)
        assert packing.sequence_bound(lengths, 60) <= len(room)
        assert (np.bincount(sequence, lengths) + room == 60).all()
    assert packing.sequence_bound(np.array([31] * 10), 60) == 10


def test_packing_an_empty_table(spark, tokenizer_file):
    pieces = tokens.token_pieces(table(spark, []), tokenizer_file)
    assert packing.pack(pieces).count() == 0


# --- mixing --------------------------------------------------------------------


def test_targets_stop_at_twice_the_size():
    assert mixing.share_targets([100, 100, 100], [3, 1, 2], 450, 2) == pytest.approx([200, 250 / 3, 500 / 3])
    assert mixing.share_targets([0, 10], [3, 1], 15, 2) == pytest.approx([0, 15])
    assert mixing.share_targets([], [], 0, 2) == []


def test_permutation_is_one_to_one():
    for count in (1, 2, 3, 5, 64, 1000):
        assert sorted(mixing.permuted(np.arange(count), count, 7).tolist()) == list(range(count))


def test_mix_meets_its_targets(spark):
    texts = ODD + [prose(i, 40 + i % 50) for i in range(400)]
    sources = [("b", "a", None, "é")[i % 4] for i in range(len(texts))]
    docs = table(spark, texts, source=sources).withColumn("row_id", F.monotonically_increasing_id())
    mix = mixing.mix_sources(docs, block_words=16)
    rows = mix.documents.toPandas()
    assert len(rows) == len(texts) and (rows["taken"] <= 2 * rows["size"]).all()
    sizes = {r["doc_id"]: len(re.findall(mixing.WORD, r["text"] or "")) for r in docs.collect()}
    assert rows.set_index("doc_id")["size"].to_dict() == sizes
    by_source = rows.groupby("source", dropna=False).agg({"size": "sum", "target": "first", "taken": "sum"})
    assert ((by_source["taken"] - by_source["target"]).abs() <= 1).all()
    assert by_source["target"].sum() == pytest.approx(1.5 * rows["size"].sum())
    mixed = mixing.mixed_documents(docs, mix).toPandas()
    words_of = mixed["text"].map(lambda t: len(re.findall(mixing.WORD, t))).groupby(mixed["doc_id"]).sum()
    taken = rows.set_index("doc_id")["taken"]
    assert words_of.to_dict() == taken[taken > 0].to_dict()
    again = mixing.mix_sources(docs.repartition(3, "doc_id"), block_words=16).documents.toPandas()
    assert again.set_index("doc_id")["taken"].to_dict() == taken.to_dict()


def test_mixing_an_empty_table(spark):
    docs = table(spark, []).withColumn("row_id", F.lit(0).cast("long"))
    assert mixing.mix_sources(docs).documents.count() == 0


# --- near-copies -----------------------------------------------------------------


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_banded_alignment_equals_plain_edit_distance():
    draw = random.Random(3)
    a = [[draw.randrange(20) for _ in range(draw.randrange(50))] for _ in range(200)]
    b = [[w if draw.random() < 0.8 else draw.randrange(20) for w in x if draw.random() < 0.9] for x in a]
    most = np.array([draw.randrange(30) for _ in a])
    found = text_copies.edit_distances([np.array(x, np.uint16) for x in a], [np.array(x, np.uint16) for x in b], most)
    right = np.array([edit_distance(x, y) for x, y in zip(a, b, strict=True)])
    assert (np.where(right <= most, found == right, found > most)).all()


def test_word_hashes_depend_on_the_word_alone():
    text = "Alpha, beta " * 20_000 + "ALPHA gamma"
    found = words.word_hashes(text)
    assert len(found) == 40_002 and len(set(found.tolist())) == 3 and found[0] == found[-2]


def test_near_copies_share_a_class(spark):
    originals = [prose(100 + i, 120) for i in range(20)]
    changed = [" ".join("new" if j % 40 == 7 else w for j, w in enumerate(t.split())) for t in originals]
    others = [prose(500 + i, 120) for i in range(20)] + [None, "", "?!"]
    docs = table(spark, originals + changed + [t.upper() for t in originals] + others)
    rows = text_copies.near_copy_classes(docs).toPandas().set_index("doc_id")
    assert rows["class_id"].to_dict() == {i: i % 20 if i < 60 else i for i in range(83)}
    assert rows["kept"].sum() == 20 + 23
    assert text_copies.near_copy_classes(table(spark, [])).count() == 0


def test_many_near_copies_of_one_text(spark):
    base = prose(9, 200).split()
    texts = [" ".join("odd" if j == i % 200 else w for j, w in enumerate(base)) + f" {i}" for i in range(600)]
    rows = text_copies.near_copy_classes(table(spark, texts)).toPandas()
    assert set(rows["class_id"]) == {0}


def test_copies_that_are_near_only_to_their_original(spark):
    base = prose(11, 300).split()
    copies = [" ".join([*base[: i * 2], prose(2000 + i, 60), *base[i * 2 :]]) for i in range(150)]
    texts = [*copies[:75], " ".join(base), *copies[75:], prose(12, 300)]
    rows = text_copies.near_copy_classes(table(spark, texts)).toPandas().set_index("doc_id")
    assert rows["class_id"].to_dict() == {i: 0 if i < 151 else i for i in range(152)}


def test_sketches_meet_when_a_fifth_of_the_words_is_replaced():
    draw, met = np.random.default_rng(6), 0
    for _ in range(200):
        text = draw.integers(1, 1 << 62, 300, dtype=np.uint64)
        edited = text.copy()
        edited[draw.choice(300, 60, replace=False)] = draw.integers(1, 1 << 62, 60, dtype=np.uint64)
        met += (text_copies.order_sketches(text_copies.shingles(text)) == text_copies.order_sketches(text_copies.shingles(edited))).any()
    assert met >= 180


def test_texts_of_one_sketch_are_all_compared():
    """Texts 0 to 5 are unlike; 6 to 11 are near-copies of them, in either block."""
    texts = [prose(i % 6, 60).split() + ["end"] * (i // 6) for i in range(12)]
    hashed = [words.word_hashes(" ".join(t)).astype(np.uint16) for t in texts]
    every, sketches = np.arange(12), np.arange(24).reshape(12, 2)
    for left, right in ((every, every), (every[:6], every[6:]), (every[6:], every[:6])):
        links = text_copies.joining_links(hashed, sketches, every, left, right, 1, 0.8)
        assert {tuple(sorted(map(int, x))) for x in links} == {(i, i + 6) for i in range(6)}


# --- personal data and secrets (all made up for these tests) ----------------------


def test_a_mistyped_card_number_is_marked_with_and_without_an_address():
    usual = {"16": np.array([0.0, 0, 90, 0, 10])}
    field = personal_data.EntityField(usual, np.ones((5, 5)))
    card = "4111111111111112"
    for text in (f"pay {card} now", f"jo@mail.example pay {card} now", f"pay {card} now, jo@mail.example"):
        start = text.index(card)
        assert (start, start + 16, "card", False) in field.spans(text)
    assert field.spans("order 123456789012 came") == []


def test_shapes_are_few():
    draw = random.Random(9)
    numbers = {"".join(draw.choices("0123456789 .-()", k=draw.randrange(9, 60))) for _ in range(20_000)}
    assert len({personal_data.shape_of(n) for n in numbers}) <= 32 * 21
    assert personal_data.shape_of("1" * 10**6) == personal_data.shape_of("2" * 20)


def test_numbers_of_any_length_and_many_addresses():
    assert personal_data.pattern_spans("9" * 6000 + ".1.2.3") == []
    assert personal_data.pattern_spans("0" * 6000 + "7.1.2.3") == [(0, 1, 6007)]
    text = " ".join(f"person{i}@mail.example person{i}." for i in range(20_000))
    found = personal_data.tokens_of(text)
    assert [text[t.start : t.end] for t in found[:2]] == ["person0@mail.example", "person0"]
    assert len(found) == 40_000


def test_a_repeated_number_gets_the_label_of_the_first(spark):
    text = "Call +1 (162) 555-6820 or write to jo.smith7@example.com. Later: 162-555-6820, jo.smith7. Room 12."
    docs = table(spark, [text, None, "", "nothing here"])
    rows = personal_data.find_personal_data(docs, personal_data.learn(docs)).orderBy("doc_id").collect()
    spans = [(text[s["start"] : s["end"]], s["kind"], s["by_pattern"]) for s in rows[0]["personal_data"]]
    assert spans == [
        ("+1 (162) 555-6820", "phone", True),
        ("jo.smith7@example.com", "email", True),
        ("162-555-6820", "phone", False),
        ("jo.smith7", "email", False),
    ]
    assert [r["personal_data"] for r in rows[1:]] == [[], [], []]
    hidden = personal_data.mask_personal_data(docs, personal_data.learn(docs)).orderBy("doc_id").collect()
    assert hidden[0]["text"] == "Call <phone> or write to <email>. Later: <phone>, <email>. Room 12."
    assert hidden[1]["text"] is None


@pytest.mark.parametrize("repeats", [1, 2, 3, 20])
def test_every_repeat_is_found(repeats):
    neutral = personal_data.EntityField({}, np.zeros((5, 5)))
    for first, again, kind in (("jo.smith7@example.com", "jo.smith7", "email"), ("+1 (162) 555-6820", "162-555-6820", "phone")):
        for text in (f"{first} is it. " + f"So {again} it is. " * repeats, f"So {again} it is. " * repeats + first):
            assert [s[2] for s in neutral.spans(text)] == [kind] * (repeats + 1)


def test_repeats_are_found_where_most_texts_repeat(spark):
    texts = [f"person{i}@mail.example " + f"and person{i} " * 20 for i in range(50)]
    docs = table(spark, texts)
    hidden = personal_data.mask_personal_data(docs, personal_data.learn(docs)).toPandas()["text"]
    assert set(hidden) == {"<email> " + "and <email> " * 20}


def test_patterns_equal_plain_regular_expressions():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    phone = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
    draw = random.Random(1)
    for _ in range(5000):
        text = "".join(draw.choices("0123456789 .-()+@aB_%", k=draw.randrange(60)))
        right = [(m.start(), 0, m.end()) for m in email.finditer(text)]
        right += [
            (m.start(), 3, m.end()) for m in phone.finditer(text) if 10 <= sum(c.isdigit() for c in m.group()) <= 15
        ]
        assert [s for s in personal_data.pattern_spans(text) if s[1] in (0, 3)] == sorted(right)


def test_secrets_by_pattern_and_by_model(spark):
    draw = random.Random(8)
    hexes = ["".join(draw.choices("0123456789abcdef", k=40)) for _ in range(60)]
    texts = [f"é {prose(i, 30)} token = \"{h}\" end" for i, h in enumerate(hexes)]
    loose = "".join(draw.choices("0123456789ABCDEF", k=40)).lower()[:23] + "G7f3A90b2c4e61d8f0"
    texts += [f"see {loose} there", "kalomineratoshupelvakalominer is a word", None, "", "token=ab token: longenough"]
    rows = secrets.find_secrets(table(spark, texts)).toPandas().set_index("doc_id")["secrets"]
    first = [(s["kind"], texts[0][s["start"] : s["end"]]) for s in rows[0]]
    assert first == [("assign", f'token = "{hexes[0]}'), ("hex", hexes[0])]
    assert [(s["kind"], s["value"]) for s in rows[60]] == [("random", loose)]
    assert [len(rows[i]) for i in (61, 62, 63)] == [0, 0, 0]
    assert [s["value"] for s in rows[64]] == ["longenough"]


def test_character_pairs_of_any_string(spark):
    values = ["ab", "x", "", "aéb", "a" * 1_000_000]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value string")
    pairs = secrets.pairs_of(F.col("value"))
    found = rows.orderBy("i").select(F.slice(pairs, 1, 3), F.size(pairs)).collect()
    a, b, far = ord("a"), ord("b"), 127
    assert [r[0] for r in found] == [[a * 128 + b], [], [], [a * 128 + far, far * 128 + b], [a * 129] * 3]
    assert found[-1][1] == 999_999


# --- toxicity and language ----------------------------------------------------------


def test_maximal_passages_equal_brute_force():
    draw = random.Random(5)
    model = toxicity.ToxicityModel({chr(97 + i): s for i, s in enumerate((-2.0, -1.0, 0.5, 1.0, 2.5))})

    def best(scores, start, end):
        """The highest-scoring run, then the best on either side of it."""
        runs = [(sum(scores[i:j]), i - j, i, j) for i in range(start, end) for j in range(i + 1, end + 1)]
        top = max(runs, default=(0,), key=lambda r: (r[0], r[1]))
        if top[0] <= 0:
            return []
        return best(scores, start, top[2]) + [(top[0], top[2], top[3])] + best(scores, top[3], end)

    for _ in range(300):
        letters = draw.choices("abcde", k=draw.randrange(12))
        found, n = model.passages(" ".join(letters))
        scores = [model.terms[c] for c in letters]
        assert n == len(letters)
        assert sum(s for s, _, _ in found) == pytest.approx(sum(s for s, _, _ in best(scores, 0, n)))


def test_best_passages_are_scored_once(spark):
    model = toxicity.ToxicityModel({"bad": 1.0, "good": -1.0})
    texts = spark.createDataFrame([("bad bad good",), ("",), (" .",), ("good",)], "text string")
    best = toxicity.best_passages(texts, model)
    assert sorted(map(tuple, best.collect())) == [(0.0, 1), (2.0, 3)]
    plan = best._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall("ArrowEvalPython|MapInPandas", plan)) == 1


def test_toxicity_is_learned_from_labels(spark):
    texts = [prose(i, 80) + (" grubble snark grubble" if i % 4 == 0 else "") for i in range(600)] + [None, ""]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    scored = toxicity.score(docs, toxicity.train(docs, labels)).toPandas().set_index("doc_id")["toxicity"]
    assert all((scored[i] >= 0.3) == (i % 4 == 0) for i in range(400, 600))
    assert scored[600] == scored[601] < 0.3
    few = labels.where("doc_id < 3").repartition(8)  # most tasks have no labelled row
    assert toxicity.score(docs, toxicity.train(docs, few)).count() == 602
    unlabelled = toxicity.train(docs, labels.where("false"))
    assert toxicity.score(docs, unlabelled).select("toxicity").distinct().count() == 1


def test_language_weighs_host_and_markup(spark):
    known = spark.createDataFrame(
        [("the cat sat on the mat with the hat", "en"), ("die katze sitzt auf der matte und dem hut", "de")] * 50,
        "text string, lang string",
    )
    model = language.train(known)
    html = '<html lang="{}"><script>var the = 1</script><p>{}</p></html>'
    pages = [(i, "https://a.example.de/x", html.format("de", "die katze und der hut")) for i in range(30)]
    pages += [(30, "https://a.example.de/y", html.format("de", "12 34")), (31, None, None), (32, "x", "the mat")]
    table_ = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = language.identify(language.page_evidence(table_), model).toPandas().set_index("page_id")
    assert found.loc[30, "language"] == "de" and found.loc[32, "language"] == "en"
    assert len(found) == 33 and isinstance(found, pd.DataFrame)
