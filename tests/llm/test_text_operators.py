"""The text operators on small made-up rows, odd ones included."""

import os
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from creditflow.llm import attention, factorisation, page_text, simhash
from creditflow.llm.components import connected_components
from creditflow.llm.contamination import find_contamination
from creditflow.llm.language import LONGEST_WORD, LanguageModel, Pieces, count_words, identify_language
from creditflow.llm.line_rules import apply_line_rules
from creditflow.llm.line_runs import drop_shared_lines
from creditflow.llm.mixing import mix_sources
from creditflow.llm.toxicity import score_toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, lang=None, source="s"):
    return spark.createDataFrame([(i, t, lang, source, len(t or "")) for i, t in enumerate(texts)], DOCS)


def prose(seed, words=80):
    chance = random.Random(seed)
    return " ".join(chance.choice("alpha beta gamma delta river stone cloud light walk green".split()) + str(chance.randrange(40)) for _ in range(words)) + "."


def test_mix_meets_targets_and_repeats_agree(spark):
    rows = [(i, "w " * (i % 40 + 1), None, source, None) for i, source in enumerate(["a", "b", None, "b"] * 200)]
    docs = spark.createDataFrame(rows + [(900, None, None, "a", None), (901, "", None, "c", None)], DOCS)
    mix = mix_sources(docs).toPandas()
    assert len(mix) == 802 and (mix["taken"] <= 3 * mix["size"]).all()
    sums = mix.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert abs(sums["target"].sum() - sums["size"].sum()) < 1e-6
    assert (abs(sums["taken"] - sums["target"]) <= 40).all()
    assert sorted(mix_sources(docs).select("doc_id", "taken").toPandas().values.tolist()) == sorted(mix[["doc_id", "taken"]].values.tolist())
    assert mix_sources(docs.limit(0)).count() == 0


def test_contamination_marks_words_inside_windows(spark):
    item = "one two three four five six seven eight nine ten eleven"
    texts = [f"Zero {item.upper()}, twelve", "one two three four five six seven eight nine", None, "x short item y", item]
    items = spark.createDataFrame([("a", item), ("b", "Short item"), ("c", None), (None, "y")], "item_id string, text string")
    found = find_contamination(documents(spark, texts), items).orderBy("doc_id").collect()
    assert [(r["n_words"], r["n_hit"], r["matched_items"]) for r in found] == [
        (13, 11, ["a"]), (9, 0, []), (0, 0, []), (4, 3, ["b"]), (11, 11, ["a"])]
    assert find_contamination(documents(spark, texts), items.limit(0)).filter("n_hit > 0").count() == 0


def test_contamination_finds_greek_capitals_before_a_dot(spark):
    items = spark.createDataFrame([("a", "ΟΔΟΣ")], "item_id string, text string")
    found = find_contamination(documents(spark, ["x ΟΔΟΣ.ΑΒ y"]), items).first()
    assert (found["n_hit"], found["matched_items"]) == (1, ["a"])


def test_line_rules_remove_junk_lines_and_reject_junk_documents(spark):
    menu = "Home | About | News | Contact | Help"
    texts = [prose(1) + "\n" + menu, "\n".join([menu + f" | {i}" for i in range(30)]), "word " * 90, None, prose(2)]
    got = apply_line_rules(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["kept"] for r in got] == [True, False, False, False, True]
    assert got[0]["clean_text"] == texts[0].split("\n")[0] and got[2]["n_repeat_words"] == 90 and got[2]["base_failed"]


def test_shared_lines_stay_in_the_last_document(spark):
    line = "This long line stands in every one of these documents."
    texts = [f"{i}\n  {line.upper() if i % 2 else line}\t" for i in range(6)] + [None, "a\n\n"]
    got = drop_shared_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["n_dropped"] for r in got] == [1] * 5 + [0] * 3
    assert [r["text"] for r in got] == ["0", "1", "2", "3", "4", texts[5], "", "a\n\n"]
    assert drop_shared_lines(documents(spark, texts[:4])).filter("n_dropped > 0").count() == 0


def test_trie_join_finds_all_close_fingerprints(spark):
    chance = np.random.default_rng(4)
    codes = [int(x) for x in chance.integers(0, 2**63, 60)]
    codes += [c ^ (1 << int(b)) for c in codes for b in chance.integers(0, 63, 2)] + [c ^ 0b1011 for c in codes[:20]]
    codes = sorted(set(codes))
    near = [(i, j) for i in range(len(codes)) for j in range(i) if (codes[i] ^ codes[j]).bit_count() <= 3]
    root = simhash.smallest_linked(len(codes), *np.array(near).T)
    rows = spark.createDataFrame(list(enumerate(codes)), "doc long, fingerprint long")
    groups = {r["node"]: r["component"] for r in connected_components(simhash.fingerprint_links(rows)).collect()}
    assert [groups.get(i, i) for i in range(len(codes))] == list(root)


def test_near_duplicates_of_odd_texts(spark):
    text = prose(3, 300)
    got = simhash.near_duplicates(documents(spark, [text, None, text + " end", "", prose(4), "Two words"])).orderBy("doc_id")
    rows = got.collect()
    assert [r["component_id"] for r in rows] == [0, 1, 0, 1, 4, 5] and rows[1]["fingerprint"] == 0
    assert rows[5]["fingerprint"] % 2**64 == xxhash.xxh64_intdigest(b"two words", 42)


def test_quality_model_learns_pairs_and_scores_empty_text(spark):
    texts = [prose(i) if i % 2 else prose(i).upper().replace(" ", "!! ") for i in range(120)] + [None, ""]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id long, quality int")
    got = factorisation.score_quality(docs, docs, labels).orderBy("doc_id").toPandas()["score"]
    assert ((got[80:120] >= 0.5) == [i % 2 == 1 for i in range(80, 120)]).all() and got.between(0, 1).all()


def test_toxicity_model_catches_one_insult_in_a_text(spark):
    # "vilgrot" stands for an insult; it is made up for the test.
    texts = [prose(i) + (" you vilgrot" + "aeiou"[i % 5] if i % 4 == 0 else "") for i in range(400)] + [None]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    got = score_toxicity(docs, docs, labels).orderBy("doc_id").toPandas()["score"]
    assert ((got[300:400] >= 0.3) == [i % 4 == 0 for i in range(300, 400)]).all() and 0 <= got[400] < 0.3


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_languages_are_told_apart(spark, vocabulary):
    english = "the weather is nice and we walk through the old town in the morning"
    german = "das wetter ist schön und wir gehen am morgen durch die alte stadt"
    train = documents(spark, [english] * 3, "en").union(documents(spark, [german] * 3, "de"))
    texts = ["the old town is nice", "die alte Stadt ist schön", None, "123 !!", "x" * 5000]
    got = identify_language(documents(spark, texts), train, vocabulary).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in got[:4]] == ["en", "de", "und", "und"] and got[4]["lang_pred"] != "und"
    nothing = identify_language(documents(spark, texts), train.limit(0), vocabulary)
    assert {r["lang_pred"] for r in nothing.collect()} == {"und"}


def test_long_pieces_take_part_in_segmentations():
    pieces = Pieces(["▁", "▁information", "info", "rmation", "Info"])
    model = LanguageModel(pieces, ["en"], np.array([[0.0], [0.1], [0.2], [0.3], [0.4]]))
    assert np.allclose(np.exp(model.word_scores(["▁information"])), 0.2 + 0.1 * 0.3 * 0.4)


def test_every_piece_counts_in_one_window():
    sizes = np.array([1, 4, 32, 33, 59, 60, 61, 499])
    stream = np.arange((sizes + 1).sum())
    pieces, counted = attention.windows(stream, sizes)
    start_signs = np.cumsum(sizes + 1) - sizes - 1
    assert list(pieces[:, 1:][counted]) == list(np.delete(stream, start_signs))
    before = np.broadcast_to(np.arange(1, attention.WINDOW + 1), counted.shape)[counted]
    in_text = np.concatenate([np.arange(1, n + 1) for n in sizes])
    assert (before >= np.minimum(in_text, 16)).all()


def test_likelihood_model_trains_on_every_word(spark, vocabulary):
    with open(vocabulary, "rb") as file:
        proto = file.read()
    words = attention.WordPieces(proto)
    names = [words.model.id_to_piece(i)[1:] for i in range(2000, 6000) if words.opening[i]]
    text = " ".join([n for n in names if n.isascii() and n.isalpha() and n.islower()][:500])
    model = attention.train_model(documents(spark, [text]), proto)
    start = attention.AttentionModel.start(len(words.opening))
    read = words.streams(words.read([attention.tokens_of(text)]))[0][:-1]
    assert len(set(read)) > 400 and (model.embed[read] != start.embed[read]).any(axis=1).all()


def test_words_cut_together_have_the_pieces_of_each_word(vocabulary):
    with open(vocabulary, "rb") as file:
        words = attention.WordPieces(file.read())
    plain = "the Straße x </s> don't наука 言語 %%% internationalisation".split()
    # Made up: characters that normalise to a space or to nothing.
    for new in (plain, [*plain, "a\u00a0b", "\u200b", "\u00a8"]):
        pieces, lengths = words._cut([w.encode() for w in new])
        cut = [words.model.encode(w) or [words.model.unk_id()] for w in new]
        assert list(pieces) == [i for ids in cut for i in ids] and list(lengths) == [len(ids) for ids in cut]


def test_slopes_equal_the_change_of_the_loss():
    chance = np.random.default_rng(1)
    model = attention.AttentionModel.start(50)
    pieces = chance.integers(0, 50, (3, attention.WINDOW + 1))
    counted = chance.random((3, attention.WINDOW)) < 0.8
    after = model.distributions(pieces[:, 1:].reshape(-1), model.explained.sum(0, dtype=float))
    assert np.allclose(after, model.distributions()[pieces[:, 1:].reshape(-1)])

    def loss():
        mix = model.forward(model.enter(model.embed[pieces[:, :-1].reshape(-1)]))[0]
        return -np.log((after * mix).sum(1) / mix.sum(1))[counted.reshape(-1)].mean(dtype=float)

    _, slopes, shares = model.slopes(pieces, counted, after)
    assert np.allclose(shares.sum(1), counted.reshape(-1), atol=1e-4)
    for weights, slope in zip(model.layers, slopes):
        direction = slope / np.linalg.norm(slope)
        weights += 0.01 * direction
        more = loss()
        weights -= 0.02 * direction
        less = loss()
        weights += 0.01 * direction
        assert np.isclose((more - less) / 0.02, np.linalg.norm(slope), rtol=0.02, atol=1e-4)


def test_places_read_from_the_middle_equal_those_of_the_whole_window():
    model = attention.AttentionModel.start(50)
    entered = model.enter(model.embed[np.random.default_rng(2).integers(0, 50, 2 * attention.WINDOW)])
    whole, late = model.forward(entered)[0].reshape(2, attention.WINDOW, -1), model.forward(entered, begin=16)[0]
    assert np.allclose(whole[:, 16:].reshape(late.shape), late, rtol=1e-4)


def test_frequent_words_are_bounded_also_when_many_tie(spark):
    counts = spark.createDataFrame([("a", 900), ("b", 500), *[(f"w{i}", 3) for i in range(50)]], "word string, n long")
    assert sorted(r.word for r in attention.most_frequent(counts, 30).collect()) == ["a", "b"]
    assert attention.most_frequent(counts, 52).count() == 52
    assert attention.most_frequent(counts, 1).count() == 1 and attention.most_frequent(counts.limit(0), 9).isEmpty()


def test_copies_of_many_training_tasks_become_one_model(spark, vocabulary):
    with open(vocabulary, "rb") as file:
        proto = file.read()
    docs = documents(spark, [prose(i) for i in range(140)]).repartition(70)
    model = attention.train_model(docs, proto, words=140 * 81, task_words=81)
    start = attention.AttentionModel.start(len(model.embed))
    assert model.embed.shape == start.embed.shape and np.isfinite(model.embed).all() and (model.embed != start.embed).any()


def test_text_likelihood_counts_words_like_the_base_formula(spark, vocabulary):
    docs = documents(spark, ["a b a", None, "A zzz"])
    got = attention.score_texts(docs, docs.filter("doc_id < 2"), vocabulary, frequent=2).orderBy("doc_id").collect()
    below = 5 + 0.1 * 4
    expected = [np.log10(2.1 / below) * 3 + np.log10(1.1 / below), np.log10(2.1 / below)]
    expected.append(np.log10(2.1 / below) * 2 + np.log10(0.1 / below))
    assert np.allclose([r["base_score"] for r in got], expected) and all(r["score"] < 0 for r in got)
    assert [(r["n_tokens"], r["n_known"], r["train_tokens"]) for r in got] == [(4, 4, 5), (1, 1, 5), (3, 2, 5)]


def test_page_text_without_and_with_an_article(spark):
    frame = "<div>Read more of our daily news on this site</div>{}<div class='ad'>Buy now</div>"
    pages = [
        (1, "http://a.b/1", frame.format("<div>First <b>st</b>ory &amp; more<br>here</div>")),
        (2, "http://a.b/2", frame.format("<div>Second story</div>")),
        (3, "http://a.b/3", "<nav>Menu</nav><article><h1>Title</h1><p>Body<p>End<script>x</script></article><footer>f</footer>"),
        (4, None, None),
    ]
    got = page_text.extract_page_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert [r["text"] for r in got.orderBy("page_id").collect()] == ["First story & more here", "Second story", "Title Body End", ""]


def test_shared_phrases_stay_and_long_repeats_go(spark):
    phrase, notice = "at the end of the day it was", " ".join(f"notice{i}" for i in range(25))
    texts = [f"Snow fell and {phrase} cold {{}} in town", f"Our team lost but {phrase} fun {{}} for all"]
    pages = [(i, f"http://a.b/{i}", f"<div>{t.format(notice)}</div>") for i, t in enumerate(texts)]
    got = page_text.extract_page_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert [r["text"].split() for r in got.orderBy("page_id").collect()] == [t.format("").split() for t in texts]


def test_joined_blocks_lose_the_same_repeats():
    chance = random.Random(8)
    for _ in range(300):
        blocks = [(chance.choice([0, 1, 2, 2]), " ".join(chance.choices("abcdef", k=chance.randint(1, 9)))) for _ in range(12)]
        repeats = {chance.randrange(60): chance.randint(6, 20) for _ in range(3)}
        joined = page_text.joined_blocks(blocks)
        assert len(joined) <= len(blocks)
        assert page_text.unique_text(joined, repeats, 15) == page_text.unique_text(blocks, repeats, 15)


def test_repeat_lengths_equal_those_of_all_pairs():
    chance = random.Random(5)
    pages = {(h, p): [chance.choice("abc") for _ in range(25)] for h in "xy" for p in range(4)}
    owners = {}
    for (host, page), words in pages.items():
        for i in range(len(words)):
            owners.setdefault((host, tuple(words[i : i + 6])), set()).add(page)
    rows = [(host, " ".join(words), min(own), max(own)) for (host, words), own in sorted(owners.items())]
    expected = {
        (host, text): max(
            page_text.common_words(text, other)
            for at, other, low, high in rows
            if at == host and (low != high or low != one or one != two)
        )
        for host, text, one, two in rows
    }
    assert {(host, text): n for host, text, n in page_text.repeat_lengths(rows)} == expected


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<div class='layout with-sidebar'><article><p>Main text</p></article><div class=sidebar>Side</div></div>", "Main text"),
        ("<form action=x><header>Top</header><main>Main <b>text</b></main><footer>End</footer></form>", "Main text"),
        ("<div class=page-header><main>Main text</main></div>", "Main text"),
        ("<article>Sum <math><mi>a</mi><mo>+</mo><mn>1</mn></math> here</article>", "Sum a + 1 here"),
        ("<article><div class='section-header'><h2>Part one</h2></div>Text</article>", "Part one Text"),
        ("<article>Text</article><div class=sidebar><article>Teaser</article></div>", "Text"),
        ("<article>Text<section class=comments><article>I agree</article></section></article>", "Text"),
        ("<nav><article>Menu</article></nav><aside><main>Side</main></aside>", ""),
    ],
)
def test_articles_win_over_what_wraps_them(spark, html, text):
    page = spark.createDataFrame([(1, "http://a/1", html)], "page_id long, url string, html string")
    assert page_text.extract_page_text(page).first()["text"] == text


def test_language_of_texts_without_letters_or_spaces(spark, vocabulary):
    rows = [(i, t, lang) for lang, t in {"en": "the house and the garden were there", "de": "das haus und der garten waren hier"}.items() for i in range(30)]
    train = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    texts = ["½ ² 7", "", None, "thehouseandthegardenwerethere" * 9, "dashausunddergartenwarenhier" * 9]
    found = identify_language(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), train, vocabulary)
    assert [r["lang_pred"] for r in found.orderBy("doc_id").collect()] == ["und", "und", "und", "en", "de"]


def test_windows_of_a_long_word_count_every_character_once():
    word = "".join(chr(0x4E00 + i) for i in range(500))
    counts = Counter()
    for window, n in count_words(word).items():
        assert len(window) <= LONGEST_WORD
        counts.update({c: n for c in window})
    assert set(counts.values()) == {1} and len(counts) == len(set(word)) + 1
