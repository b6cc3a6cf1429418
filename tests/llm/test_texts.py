"""Text operators against the tokenizer library, brute force and exact round trips, on small made-up rows."""

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash

from corpus_pipeline import keep_known_languages
from staygate.llm.decontaminate import find_benchmark, remove_spans
from staygate.llm.language_id import byte_runs, learn_languages, predict_language
from staygate.llm.line_dedup import drop_common_lines
from staygate.llm.line_quality import learn_quality, score_quality
from staygate.llm.rows import SLICE_BYTES, add_columns
from staygate.llm.sampled_pieces import sample_pieces, sample_texts, WordLattices, Vocabulary
from staygate.llm.simhash import near_duplicates
from staygate.llm.token_counts import count_tokens, split_words

LONG = "a line that is long enough to be compared with others"
ODD = [None, "", " ", "  two  spaces ", "a\n\n b", "▁mark ▁", "x" * 30_000, "中文 \x00 é😀", "Same text", "Same text"]


@pytest.fixture(scope="module")
def model():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def docs(spark, texts):
    """Documents numbered from 1, with further columns that the operators must leave alone or replace."""
    rows = [(i, t, "old", -1) for i, t in enumerate(texts, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, n_tokens int")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_token_counts_equal_the_library(spark, model):
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    found = by_id(count_tokens(docs(spark, ODD), model))
    assert [found[i]["n_tokens"] for i in range(1, len(ODD) + 1)] == [len(library.encode(t or "")) for t in ODD]
    assert found[8]["n_bytes"] == len(ODD[7].encode()) and found[1]["score"] == "old"
    assert count_tokens(docs(spark, []), model).count() == 0


def test_segmentations_differ_and_spell_their_text(spark, model):
    rows = by_id(sample_pieces(docs(spark, ODD), model, k=3))
    for i, text in enumerate(ODD, 1):
        pieces = [tuple(s["pieces"]) for s in rows[i]["segmentations"]]
        assert len(set(pieces)) == len(pieces) and rows[i]["decoded"] == (text or "").replace("▁", " ")
    assert [len(s["pieces"]) for s in rows[1]["segmentations"]] == [0]
    again = by_id(sample_pieces(docs(spark, ODD).repartition(5), model, k=3))
    assert all(again[i]["segmentations"] == rows[i]["segmentations"] for i in rows)


def test_first_two_segmentations_have_the_chances_of_draws_without_replacement(model):
    with open(model, "rb") as f:
        lattices = WordLattices(Vocabulary(f.read()))
    words = split_words("then a")
    lattices.add(set(words))
    starts = np.array([lattices.starts[w] for w in words])

    def ways(node):
        if node < 0:
            return {(): 1.0}
        return {(e, *rest): float(np.exp(lattices.log_prob.values[e])) * p
                for e in range(*lattices.first.values[node:node + 2].tolist())
                for rest, p in ways(lattices.next.values[e]).items()}

    chance = {a + b: p * q for a, p in ways(starts[0]).items() for b, q in ways(starts[1]).items()}
    assert sum(chance.values()) == pytest.approx(1, abs=1e-5)
    n = 20_000
    seeds = [xxhash.xxh64_intdigest(str(i)) for i in range(n)]
    drawn = Counter(tuple(tuple(path.tolist()) for path, _, _ in found) for found in sample_texts([starts] * n, seeds, lattices, 2))
    for (a, b), times in drawn.most_common(4):
        expected = chance[a] * chance[b] / (1 - chance[a])
        assert times / n == pytest.approx(expected, abs=5 * (expected / n) ** 0.5)


def test_common_lines_stay_in_one_document(spark):
    texts = [f"own {i}\n  {LONG.upper()}\t\nshort" for i in range(5)] + [f"{LONG}\n{LONG}\n", None, "", LONG + "!"]
    rows = by_id(drop_common_lines(docs(spark, texts)))
    assert [rows[i]["text"] for i in range(1, 6)] == [f"own {i}\nshort" for i in range(5)]
    assert rows[6]["text"] == texts[5] and (rows[6]["n_lines"], rows[6]["n_dropped"]) == (3, 0)
    assert (rows[7]["text"], rows[7]["n_lines"], rows[8]["text"], rows[9]["text"]) == ("", 1, "", texts[8])
    few = by_id(drop_common_lines(docs(spark, texts[:4])))
    assert all(r["n_dropped"] == 0 for r in few.values())
    assert drop_common_lines(docs(spark, [])).count() == 0


def test_common_lines_equal_brute_force(spark):
    random = np.random.default_rng(4)
    pool = [f"{'  ' * (i % 2)}{LONG} {i // 2}" for i in range(40)] + ["", "short", LONG[:39], LONG[:40], "\x0b" + LONG[:40].upper()]
    texts = ["\n".join(random.choice(pool, int(random.integers(1, 12)))) for _ in range(60)] + [None, "\n\n", "\n".join(pool * 500)]
    key = lambda line: line.strip(" \t\n\x0b\f\r").lower()
    holders = {}
    for i, text in enumerate(texts, 1):
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    stays = lambda i, k: len(k) < 40 or len(holders[k]) < 5 or max(holders[k]) == i
    # Further columns with names that the work itself could use.
    clashing = docs(spark, texts).selectExpr("doc_id", "text", "1 AS id", "2 AS _id", "3 AS N_LINES", "4 AS lines", "5 AS lost", "6 AS hash")
    rows = by_id(drop_common_lines(clashing))
    for i, text in enumerate(texts, 1):
        lines = (text or "").split("\n")
        kept = [line for line in lines if stays(i, key(line))]
        assert (rows[i]["text"], rows[i]["n_lines"], rows[i]["n_dropped"]) == ("\n".join(kept), len(lines), len(lines) - len(kept))
        assert (rows[i]["id"], rows[i]["_id"], rows[i]["lost"]) == (1, 2, 5)


def test_simhash_groups_equal_brute_force(spark):
    random = np.random.default_rng(3)
    base = [" ".join(random.choice(list("abcdefghij"), 4)) + " tail" for _ in range(60)]
    texts = base + [None, "", " \t", "one", "One"] + [b + f"  {b}" for b in base[:20]] + [" ".join([b] * 40 + ["x"]) for b in base[:10]] \
        + [" ".join([b] * 40 + ["y"]) for b in base[:10]]

    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for t in texts]
    least = list(range(len(texts)))
    while True:
        new = [min(least[j] for j in range(len(texts)) if bin(prints[i] ^ prints[j]).count("1") <= 3) for i in range(len(texts))]
        if new == least:
            break
        least = new
    rows = by_id(near_duplicates(docs(spark, texts)))
    assert [rows[i + 1]["fingerprint"] % (1 << 64) for i in range(len(texts))] == prints
    assert [rows[i + 1]["component_id"] - 1 for i in range(len(texts))] == least
    assert len(set(least)) < len(texts) - 10
    assert near_duplicates(docs(spark, [])).count() == 0


def test_benchmark_passages_are_found_and_cut(spark):
    item = "One two three four five six seven eight nine ten eleven"
    benchmark = spark.createDataFrame([(1, item), (10, "tiny Item"), (2, None), (None, "free text"), (3, "...")], "item_id long, text string")
    texts = [f"Before. {item.upper()}! After", "so tiny, item; tiny", item.replace("six", "6"), None, "", "free text",
             f"{item} tiny item twelve " * 2]
    found = find_benchmark(docs(spark, texts), benchmark)
    rows = by_id(found)
    spans = {i: [tuple(s) for s in r["hit_spans"]] for i, r in rows.items()}
    assert spans == {1: [(1, 11)], 2: [(1, 2)], 3: [], 4: [], 5: [], 6: [(0, 1)], 7: [(0, 12), (14, 26)]}
    assert rows[6]["hit_items"] == []  # an item without an id
    assert rows[7]["hit_items"] == ["1", "10"] and rows[4]["n_words"] == 0
    cut = by_id(remove_spans(found))
    assert [cut[i]["text"] for i in (1, 2, 3, 4)] == ["Before. ! After", "so ; tiny", texts[2], None]
    assert all(r["hit_spans"] == [] for r in find_benchmark(docs(spark, texts), benchmark.limit(0)).collect())


def test_benchmark_hits_equal_brute_force(spark):
    random = np.random.default_rng(8)
    draw = lambda n: " ".join(random.choice(["a", "B", "c"], n))
    items = [(i, draw(n)) for i, n in enumerate([1, 2, 3, 4, 5, 6, 7, 9, 12, 12, 0, 3])]
    texts = [draw(int(n)) for n in random.integers(0, 60, 50)]
    rows = by_id(find_benchmark(docs(spark, texts), spark.createDataFrame(items[3:], "item_id int, text string"), window_words=4))
    for i, text in enumerate(texts, 1):
        words, hit, found = text.lower().split(), set(), set()
        for item, passage in items[3:]:
            passage = passage.lower().split()
            for window in {tuple(passage[j:j + 4]) for j in range(max(1, len(passage) - 3))} - {()}:
                for at in range(len(words) - len(window) + 1):
                    if tuple(words[at:at + len(window)]) == window:
                        hit |= set(range(at, at + len(window)))
                        found.add(str(item))
        assert {w for s in rows[i]["hit_spans"] for w in range(s["first"], s["last"] + 1)} == hit
        assert rows[i]["hit_items"] == sorted(found)


def test_code_lengths_equal_those_of_plain_counts(spark):
    texts = {"a": "Überall abba, cabal 中文 abba", "b": "баобаб и баба abc"}
    model = learn_languages(spark.createDataFrame([(i, t, lang) for i, (lang, t) in enumerate(texts.items())],
                                                  "doc_id long, text string, lang string"))
    counts = {lang: Counter() for lang in texts}
    for lang, text in texts.items():
        data = b"   " + text.lower().encode()
        for i in range(3, len(data)):
            counts[lang].update((data[i - n:i], data[i]) for n in range(4))

    def bits(lang, context, byte):
        followers = {b: n for (c, b), n in counts[lang].items() if c == context}
        whole = sum(followers.values()) + len(followers)
        if byte in followers:
            return np.log2(whole / followers[byte])
        escape = np.log2(whole / len(followers)) if followers else 0
        return escape + (bits(lang, context[1:], byte) if context else 8)

    asked = "abba баба 中é!"
    data = b"   " + asked.encode()
    lengths = [sum(bits(lang, data[i - 3:i], data[i]) for i in range(3, len(data))) for lang in "ab"]
    assert model.trees[-1].bits(byte_runs(asked)).sum(axis=0) == pytest.approx(lengths)


def test_languages_of_held_out_texts(spark):
    random = np.random.default_rng(5)
    words = {"one": ["the", "and", "thing", "with", "that"], "two": ["der", "und", "nicht", "für", "über"]}
    rows = [(i, " ".join(random.choice(words[lang], 12)), lang) for i, lang in enumerate(["one", "two"] * 40)]
    model = learn_languages(spark.createDataFrame([*rows, (99, None, "one"), (98, "text", None)], "doc_id long, text string, lang string"))
    asked = ["that thing and the", "nicht der über", None, "", "123 !?", "THE THING " * 20_000]
    found = by_id(predict_language(docs(spark, asked), model))
    assert [found[i]["lang_pred"] for i in range(1, 7)] == ["one", "two", "und", "und", "und", "one"]
    assert all(0 <= r["score"] <= 1 for r in found.values())
    nothing = learn_languages(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert by_id(predict_language(docs(spark, asked), nothing))[1]["lang_pred"] == "und"


def test_quality_of_held_out_texts(spark):
    random = np.random.default_rng(6)
    line = lambda mark: " ".join(f"{w}{mark}" for w in random.choice(["some", "words", "of", "plain", "text"], 9))
    text = lambda mark: "\n".join(line(mark) for _ in range(int(random.integers(1, 6))))
    labelled = [(i, text("" if i % 2 else "&&&"), i % 2) for i in range(120)] + [(500, None, None), (501, "x", None)]
    field = learn_quality(spark.createDataFrame(labelled, "doc_id long, text string, quality int"))
    rows = by_id(score_quality(docs(spark, [text(""), text("&&&"), None, "", "\n" * 5000]), field))
    assert rows[1]["score"] > 0.9 and rows[2]["score"] < 0.1 and all(0 <= r["score"] <= 1 for r in rows.values())
    assert rows[3]["score"] == rows[4]["score"]


def test_documents_without_language_labels_are_kept(spark):
    schema = "doc_id long, text string, lang string"
    unlabelled = spark.createDataFrame([(1, "some words", None), (2, "more words", None)], schema)
    assert keep_known_languages(spark, unlabelled, "").count() == 2
    labelled = spark.createDataFrame([(1, "some words", "en"), (2, "more words", None), (3, "12 34", None)], schema)
    assert {r["doc_id"] for r in keep_known_languages(spark, labelled, "").collect()} == {1, 2}


def test_slices_of_long_texts_have_few_rows(spark):
    docs = spark.range(64, numPartitions=1).selectExpr("id", "repeat('word ', 10000) AS text")
    together = add_columns(docs, ["text"], "n int", lambda: lambda texts: [pa.array([len(texts)] * len(texts), pa.int32())])
    sizes = [r.n for r in together.collect()]
    assert len(sizes) == 64 and max(sizes) * 50_000 <= SLICE_BYTES


def test_known_words_are_forgotten_without_new_memory(model):
    with open(model, "rb") as f:
        lattices = WordLattices(Vocabulary(f.read()))
    held = lattices.piece._held
    for n in range(3):
        lattices.add({f"word{n}x{i}" for i in range(20_000)})
        lattices.clear()
    assert lattices.piece._held is held
