"""The corpus operators agree with plain brute-force versions on small made-up rows."""

import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from payguard.llm import article, decontamination, language, likelihood, packing, quality, repeats, simhash, toxicity, vectors

SCHEMA = "doc_id long, text string, lang string, source string"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def words_of(text):
    return (text or "").encode().lower().split()


def sentence(rng, words, size):
    return " ".join(rng.choice(words, size))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents in two invented languages, with copies, nulls, blanks and a long text."""
    rng = np.random.default_rng(11)
    north = ["".join(rng.choice(list("aeknst"), rng.integers(2, 7))) for _ in range(300)]
    south = ["".join(rng.choice(list("bilmoru"), rng.integers(2, 7))) for _ in range(300)]
    made = [(sentence(rng, north if i % 2 else south, 20 + i % 60), "no" if i % 2 else "so") for i in range(120)]
    made += [made[3], (made[3][0] + " end", "no"), (None, "so"), ("", None), (" \t\n", "no"), ("1 2, 3", None)]
    made += [(sentence(rng, north, 6000), "no"), ("x" * 5000, "no"), ("One\x1ctwo Éé é b", "so")]
    return [(i, text, lang, f"s{i % 3}") for i, (text, lang) in enumerate(made)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5, "doc_id").cache()


def test_simhash_groups(documents, rows):
    marks = {}
    for doc, text, *_ in rows:
        w = words_of(text)
        grams = [b" ".join(w[i : i + 3]) for i in range(max(len(w) - 2, 1))] if w else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        marks[doc] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {d: d for d in marks}
    changed = True
    while changed:
        changed = False
        for a in marks:
            least = min(group[b] for b in marks if (marks[a] ^ marks[b]).bit_count() <= 3)
            changed |= least < group[a]
            group[a] = min(group[a], least)
    found = {r.id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicate_groups(documents).collect()}
    assert found == {d: (marks[d], group[d]) for d in marks}


def test_fingerprints_of_a_large_batch_take_little_memory():
    texts = pa.array(["a bc d " * 20000] * 80)
    rows = pa.RecordBatch.from_arrays([pa.array(range(80)), texts], ["id", "text"])
    usual = pa.default_memory_pool()
    counted = pa.proxy_memory_pool(usual)
    pa.set_memory_pool(counted)
    try:
        marks = [m for batch in simhash.marked_batches([rows], 3) for m in batch.column("fingerprint").to_pylist()]
    finally:
        pa.set_memory_pool(usual)
    assert len(marks) == 80 and len(set(marks)) == 1
    assert counted.max_memory() < 3 * texts.nbytes


def test_spanning_links_connect_a_dense_group():
    marks = np.random.default_rng(2).integers(0, 256, 200)
    left, right = simhash.spanning_links(marks, 3)
    assert len(left) == 199 and (np.bitwise_count(marks[left] ^ marks[right]) <= 3).all()


@pytest.mark.parametrize("bucket", [4096, 3])
def test_repeated_passages(spark, monkeypatch, bucket):
    rng = np.random.default_rng(5)

    def noise(size):
        return "".join(map(chr, rng.integers(97, 123, size)))

    shared = noise(900)
    texts = [noise(200) + shared[:450] + noise(50), shared[30:440], shared[100:800] + shared[100:550], "ab" * 500]
    texts += ["é" * 300, None, "", shared[:399], *[noise(120) + shared[200 : 610 + i] + noise(90) for i in range(9)]]
    encoded = [(t or "").encode() for t in texts]
    times = Counter(t[i : i + 400] for t in encoded for i in range(len(t) - 399))
    real = repeats.repeated_spans
    monkeypatch.setattr(repeats, "repeated_spans", lambda t, length, seed: real(t, length, seed, bucket))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4, "doc_id")
    found = {r.doc_id: r for r in repeats.remove_repeats(table).collect()}
    assert len(found) == len(texts)
    for doc, text in enumerate(encoded):
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 399):
            if times[text[i : i + 400]] > 1:
                gone[i : i + 400] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        runs = int((np.diff(gone, prepend=False) & gone).sum())
        row = found[doc]
        assert (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) == (len(text), gone.sum(), runs, kept)


def test_words_of_repeated_passages(spark):
    words = [f"w{i}" for i in range(300)]
    texts = [words[:80], words[20:75] + ["end"], words[100:180] * 2, words[200:250] + ["x"] + words[200:250], None]
    table = spark.createDataFrame([(i, t and " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.n_repeated_words for r in repeats.repeated_word_counts(table, 51).collect()}
    assert found == {0: 55, 1: 55, 2: 160}


def test_the_pipeline_cuts_shared_passages_of_51_short_words(spark):
    rng = np.random.default_rng(8)
    words = ["".join(rng.choice(list("aeknst"), 3)) for _ in range(200)]
    shared, short = sentence(rng, words, 51), sentence(rng, words, 50)
    own = [sentence(rng, words, 30) for _ in range(6)]
    texts = [f"{own[0]} {shared} {own[1]}", f"{own[2]}\n{shared}", f"{own[3]} {short} {own[4]}", f"{short} {own[5]}", None, shared]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, table, "").collect()}
    assert found == {0: f"{own[0]}  {own[1]}", 1: f"{own[2]}\n", 2: texts[2], 3: texts[3], 4: None}


def test_the_pipeline_keeps_one_of_repeated_rows(spark):
    rng = np.random.default_rng(12)
    words = ["".join(rng.choice(list("aeknst"), 5)) for _ in range(300)]
    text, other = sentence(rng, words, 90), sentence(rng, words, 90)
    table = spark.createDataFrame([(1, text), (1, text), (2, text), (3, other)], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, table, "")
    cut = corpus_pipeline.cut_repeated_passages(spark, kept, "")
    assert sorted((r.doc_id, r.text) for r in cut.collect()) == [(1, text), (3, other)]


def test_packing_is_an_exact_round_trip(documents, rows):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    rng = np.random.default_rng(1)
    assert all(sum(packing.cuts(int(n), 4096)) == n for n in rng.integers(1, 20000, 500))
    packed = packing.pack_documents(documents, TOKENIZER, keep_ids=True).toPandas()
    for doc, own in packed.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == [*tokenizer.encode(rows[doc][1] or "", add_special_tokens=False).ids, 2]
        assert (own["start"] == own["length"].cumsum() - own["length"]).all() and (own["doc_tokens"] == len(ids)).all()
        assert [zlib.crc32(x) for x in own["ids"]] == own["ids_crc32"].tolist()
    packed = packed.sort_values(["sequence_id", "offset"])
    lengths = packed.groupby("sequence_id")["length"]
    assert (packed["offset"] == lengths.cumsum() - packed["length"]).all() and lengths.sum().max() <= 4096
    assert packed["doc_id"].nunique() == len(rows)


def test_tokenizer_on_unusual_letters():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    rng = np.random.default_rng(3)
    alphabet = [*"ab cİIıßéǅΣς.,!?'-()<|>\u0301\u0307\u0130\u1e9e\ufb01½٣中🙂\u200d\ufe0f\t", "<|endoftext|>", "it's ", "ALİ, VELİ."]
    texts = ["".join(rng.choice(alphabet, rng.integers(1, 14))) for _ in range(20000)]
    encode = packing.WordTokenizer(TOKENIZER, remembered=1 << 20)
    for start in range(0, len(texts), 4000):
        own = texts[start : start + 4000]
        expected = [e.ids for e in tokenizer.encode_batch(own, add_special_tokens=False)]
        assert [ids.tolist() for ids in encode(pa.array(own))] == expected


def test_words_of_letters_are_encoded_together(monkeypatch):
    encode, given = packing.WordTokenizer(TOKENIZER), []
    plain = encode._tokenizer

    class Counting:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return plain.encode_batch_fast(texts, **options)

    monkeypatch.setattr(encode, "_tokenizer", Counting())
    words = [f"{a}{b}{c}ing" for a in "abcdefghij" for b in "aeiouäé" for c in "klmnopß"]
    text = " ".join([*words, "it's", "x1,y2", *words[:3]])
    assert next(encode(pa.array([text]))).tolist() == plain.encode(text, add_special_tokens=False).ids
    assert len(given) < 10


def test_likelihoods(documents, rows):
    model = likelihood.train(documents)
    counts = Counter(w for _, text, *_ in rows for w in [*words_of(text), None])
    total, distinct = sum(counts.values()), len(counts)
    assert (model.train_tokens, model.distinct) == (total, distinct)
    found = {r.doc_id: r for r in likelihood.score(documents, model).collect()}
    for doc, text, *_ in rows:
        own = [*words_of(text), None]
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own)
        assert found[doc].base_score == pytest.approx(base) and found[doc].n_tokens == found[doc].n_known == len(own)
    assert sum(r.score for r in found.values()) > sum(r.base_score for r in found.values())


def test_every_training_pass_covers_all_texts(spark, monkeypatch):
    table = spark.range(6500).selectExpr("id AS doc_id", "concat('a b c ', id % 7) AS text")
    seen = []
    real = likelihood._expected
    monkeypatch.setattr(likelihood, "_expected", lambda part, model: seen.append(part.count()) or real(part, model))
    likelihood.train(table, passes=2, parts=3)
    assert len(seen) == 6 and sum(seen[:3]) == sum(seen[3:]) == 6500 and min(seen) > 2000


def test_a_corpus_of_empty_texts(spark):
    model = likelihood.train(spark.createDataFrame([(1, ""), (2, None), (3, " ")], "doc_id long, text string"))
    assert (model.train_tokens, model.distinct) == (3, 1)


def test_forward_recursion_sums_over_all_paths():
    rng = np.random.default_rng(4)
    start, moves, emissions = rng.random(3), rng.random((3, 3)), rng.random((5, 3))
    model = likelihood.StateModel(
        start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emissions / emissions.sum(axis=0)
    )
    symbols, offsets = rng.integers(0, 5, 9), np.array([0, 4, 5, 9])

    def plain(own):
        paths = np.stack(np.meshgrid(*[range(3)] * len(own)), -1).reshape(-1, len(own))
        steps = [model.moves[paths[:, i], paths[:, i + 1]] for i in range(len(own) - 1)]
        return (model.start[paths[:, 0]] * np.prod(steps, axis=0) * np.prod(model.emissions[own, paths], axis=1)).sum()

    expected = [np.log(plain(symbols[a:b])) for a, b in zip(offsets[:-1], offsets[1:])]
    assert likelihood.log_likelihoods(model, symbols, offsets) == pytest.approx(expected)
    starts, moved, emitted = likelihood.expected_counts(model, symbols, offsets)
    assert (starts.sum(), moved.sum(), emitted.sum()) == pytest.approx((3, 6, 9))


def test_languages(documents, rows):
    models = language.train(documents.filter("doc_id % 4 != 2"))
    found = {r.doc_id: r for r in language.predict(documents, models).collect()}
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found.values())
    assert all(found[d].lang_pred == lang for d, text, lang, _ in rows[:120])
    assert {found[d].lang_pred for d, text, *_ in rows if not any(c.isalpha() for c in text or "")} == {"und"}


def test_texts_without_a_letter_have_no_language(spark, documents):
    texts = ["❤️", "1️⃣", "\u0301", "12 \u0301a", None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.lang_pred == "und" for r in language.predict(table, language.train(documents)).collect()}
    assert found == {0: True, 1: True, 2: True, 3: False, 4: True}


def test_a_language_model_spreads_one_over_what_may_follow():
    words = ["abab", "abba", "baab", "aab"]
    models = language.fit(pa.array(words * 5), np.array(["x"] * 20))
    # After the start of a word: every letter that may come first, unseen ones by the rest of the alphabet.
    costs, _ = models.word_costs(pa.array(["a", "b"]))
    assert 0 < np.exp(-costs).sum() < 1


@pytest.mark.parametrize("kind", ["toxic", "quality"])
def test_classifiers_on_held_out_rows(spark, kind):
    # Made-up texts: the marked ones hold an invented slur in many spellings, or shout.
    rng = np.random.default_rng(8)
    words = ["".join(rng.choice(list("abcdefghilmnoprstu"), rng.integers(2, 8))) for _ in range(400)]
    rows = []
    for i in range(600):
        text = sentence(rng, words, 30)
        if i % 3 == 0:
            odd = f" grumblewort{rng.choice(['', 's', 'y', 'er', 'ish'])}" * 2
            text = text + odd if kind == "toxic" else text.upper().replace(" ", "!! ")
        rows.append((i, text, "en", "s", int((i % 3 == 0) == (kind == "toxic"))))
    documents = spark.createDataFrame(rows, SCHEMA + ", label int")
    module = toxicity if kind == "toxic" else quality
    labels = documents.filter("doc_id % 5 != 0 AND doc_id % 7 != 0").select("doc_id", "label")
    model = module.train(documents, labels, label="label")
    found = {r.doc_id: r.predicted for r in module.score(documents, model).collect()}
    held = [r for r in rows if r[0] % 5 == 0]
    assert np.mean([found[r[0]] == r[4] for r in held]) > 0.95


def test_leaked_items(spark):
    rng = np.random.default_rng(9)
    items = ["".join(map(chr, rng.integers(97, 123, 100 + i))) for i in range(5)]
    edited = items[1][:20] + "#" + items[1][22:60] + "??" + items[1][60:]
    texts = [f"Before {items[0].upper()} after", f"x {edited} y", items[2][:50], None, "", f"{items[3]} {items[4]}"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (7, None), (8, "before")], "item_id int, text string")
    for block_chars in (8 << 20, 150):
        found = decontamination.leaked_items(table, benchmark, block_chars=block_chars).collect()
        assert sorted((r.doc_id, r.item_id, r.distance) for r in found) == [(0, 0, 0), (1, 1, 4), (5, 3, 0), (5, 4, 0)]
        kept = decontamination.without_leaks(table, benchmark, block_chars=block_chars)
        assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4]


def test_a_leaked_item_that_repeats_its_own_wording():
    rng = np.random.default_rng(10)
    item = "".join(map(chr, rng.integers(97, 123, 100)))
    item = item[:22] + item[:11] + item[33:]
    edited = item[:5] + "#" + item[6:15] + "#" + item[16:]
    leaks = decontamination.Leaks([(1, item)], 0.08)
    assert leaks.find("0" * 50 + edited + "0" * 50) == {0: (2, 50)}
    assert leaks.find("0" * 50 + edited + "0" * 50 + item) == {0: (0, 200)}


def test_main_text():
    # A made-up page with what usually surrounds an article.
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header>
    <nav><a href=1>Home</a></nav><div class="notice">We use cookies, many.</div><main><article><h1>Head &amp; line</h1>
    <p>First, with <b>bold</b>
      words &lt;here&gt;<p>Second one, <a href=2>linked</a>.<script>var t = "</p>";</script><form><p>Mail</p></form>
    <ul><li>Point<li>Other</ul></article><section id="comments"><p>Nice, very nice, really.</p></section></main>
    <aside>Read more</aside><footer>&copy; us</footer>"""
    expected = "Head & line\nFirst, with bold words <here>\nSecond one, linked.\nPoint\nOther"
    assert article.main_text(page) == expected
    assert article.main_text(None) == article.main_text("") == article.main_text("<div") == ""


@pytest.mark.parametrize("name", ["content has-sidebar", "no-comments", "layout-sidebar-left", "widget"])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_names_of_the_layout_do_not_drop_the_article(name, tag):
    # A made-up page whose wrapper and heading have names that also mark other things.
    page = f"""<body><div class="{name}"><{tag}><h2 id="search">How to search</h2><p>One, two, three.</p>
    <p>More <span class="ad">Buy!</span>text.</p></{tag}><div class="sidebar"><p>Beside it.</p></div></div>
    <div id="comments"><article><p>Nice, very, very, very, very, very nice.</p></article></div></body>"""
    assert article.main_text(page) == "How to search\nOne, two, three.\nMore text."


@pytest.mark.parametrize("tag", ["article", "main"])
def test_short_parts_of_an_article_stay_beside_a_long_one(tag):
    # A made-up page with one long part, short ones beside it, and links to other pages.
    long = "<p>Long, long, long text, with commas, and more.</p>" * 9
    links = "<ul><li><a href=1>Another page</a><li><a href=2>One more page</a></ul>" if tag == "main" else ""
    page = f"""<body><div><p>Outside.</p></div><{tag}><h1>Title</h1><p>Short intro.</p><div>{long}</div>
    <section><h2>Part</h2><p>Short end.</p></section>{links}</{tag}></body>"""
    lines = article.main_text(page).split("\n")
    assert lines == ["Title", "Short intro.", *["Long, long, long text, with commas, and more."] * 9, "Part", "Short end."]


def test_parts_of_an_article_with_unusual_markup():
    # Made-up pages: a name that only begins like a share bar, a formula, and a quote too many.
    body = "<p>Long, long, long text, with commas, and more.</p>" * 5
    page = f"""<article><h1>T</h1>{body}<section id="social-impact"><p>Some impact.</p></section>
    <div class="share-buttons"><p>Share it.</p></div><p class="x"">Area <math><mi>r</mi><mo>=</mo><mn>2</mn>
    <annotation>r=2</annotation></math>.</p></article>"""
    assert article.main_text(page).split("\n")[-2:] == ["Some impact.", "Area r=2 ."]
    page = f"<body><div class='a'><h1>Headline</h1></div><div class='b'>{body}</div></body>"
    assert article.main_text(page).split("\n")[0] == "Headline"


def test_vectors_link_within_their_label_and_length(spark):
    rows = [(i, [1.0, 2.0, 3.0], label) for i, label in enumerate([2, -2, 2, -2, 7])]
    rows += [(10 + i, [1.0, 2.0], 2) for i in range(2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = vectors.near_duplicate_vectors(table, sample_size=1)
    assert {r.vec_id: r.component_id for r in found.collect()} == {0: 0, 1: 1, 2: 0, 3: 1, 4: 4, 10: 10, 11: 10}


def test_linked_vectors(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(6, 16))
    points = [centres[i % 6] * rng.uniform(0.5, 2) + rng.normal(size=16) * 0.12 for i in range(150)]
    rows = [(i, [float(x) for x in p], i % 2) for i, p in enumerate(points)]
    rows += [(200, rows[0][1], 0), (201, rows[0][1], None), (202, None, 0), (203, [0.0] * 16, 0), (204, [1.0], 0)]
    rows += [(205, [float("nan")] * 16, 1), (206, [None] * 16, 1), (207, [], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: r for r in vectors.near_duplicate_vectors(table, shard_size=20).collect()}
    usable = [r for r in rows if r[0] < 201]
    units = np.array([np.float32(r[1]) for r in usable], np.float64)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = (units @ units.T >= 0.93) & np.equal.outer(*[[r[2] for r in usable]] * 2)
    true = near.sum(axis=1) - 1
    links = np.array([found[r[0]].n_links for r in usable])
    assert (links <= true).all() and links.sum() >= 0.9 * true.sum() > 0
    assert len(found) == len(rows) and all(found[i].n_links == 0 and found[i].kept for i in range(201, 208))


OPERATORS = {
    "simhash": simhash.near_duplicate_groups,
    "repeats": repeats.remove_repeats,
    "packing": lambda d: packing.pack_documents(d, TOKENIZER),
    "likelihood": lambda d: likelihood.score(d, likelihood.train(d, passes=1)),
    "language": lambda d: language.predict(d, language.train(d)),
    "toxicity": lambda d: toxicity.score(d, toxicity.train(d, d.selectExpr("doc_id", "doc_id % 2 AS toxic"))),
    "quality": lambda d: quality.score(d, quality.train(d, d.selectExpr("doc_id", "doc_id % 2 AS quality"))),
    "leaks": lambda d: decontamination.leaked_items(d, d, item_column="doc_id"),
    "clean": lambda d: decontamination.without_leaks(d, d.limit(0), item_column="doc_id"),
    "cut": repeats.without_repeats,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_empty_tables_and_clashing_columns(spark, name):
    clashing = ", id string, row string, spans string, component_id string, fingerprint string, key string, word string"
    odd = [(None, None), (None, "a b c"), (1, "a b c"), (1, "a b c"), (1, "other words"), (2, ""), (3, "\x00 ퟿"), (4, "z")]
    rows = [(i, t, None if i == 4 else "l", None, *["x"] * 7) for i, t in odd]
    result = OPERATORS[name](spark.createDataFrame(rows, SCHEMA + clashing)).collect()
    if name != "leaks":
        assert len(result) == len(rows)
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA + clashing)).collect() == []


def test_found_passages_are_kept_as_compressed_columns(spark):
    texts = spark.createDataFrame([(n, "made up " * 60) for n in (1, 2)], "id long, text string")
    spans = repeats.repeated_spans(texts)
    assert spans.inputFiles() and {r.id for r in spans.collect()} == {1, 2}
