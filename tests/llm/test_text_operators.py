"""Text operators against brute force, the tokenizers' own libraries and held-out labels."""

from __future__ import annotations

import hashlib
import os
import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from barlens.llm import languages, lines, packing, pieces, repeats, simhash

# Texts made up for these tests.
ODD = [
    (1, None), (2, ""), (3, " \n"), (4, "ab" * 300), (5, "ab" * 300), (6, "x" * 250), (7, "y" + "x" * 150 + "é" * 80), (8, "é" * 90),
    (9, "One  two\tTHREE x\x85y"), (10, "J̌ it's <|endoftext|> a,b ... c., \x00 "), (11, "▁ x▁ "), (None, "no id " * 40), (12, "word " * 5000),
]


@pytest.fixture(scope="module")
def docs(spark):
    rnd = random.Random(7)
    words = ["".join(rnd.choices("abcdefgh", k=rnd.randint(1, 8))) for _ in range(300)]
    passages = [" ".join(rnd.choices(words, k=40)) for _ in range(6)]
    texts = ["\n".join(rnd.choice(passages) if rnd.random() < 0.3 else " ".join(rnd.choices(words, k=30)) for _ in range(4)) for _ in range(80)]
    texts += texts[:10] + [t.replace("a", "b", 1) for t in texts[:10]]
    rows = ODD + [(100 + i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame([(*r, 1, "q") for r in rows], "doc_id long, text string, row int, kept string")


def rows_of(docs):
    return [(r["doc_id"], r["text"]) for r in docs.collect()]


@pytest.mark.parametrize(("crowd", "sorted_"), [(2000, repeats.SORTED), (2000, 300), (1, 300)])
def test_repeats_match_brute_force(docs, crowd, sorted_, monkeypatch):
    monkeypatch.setattr(repeats, "SORTED", sorted_)
    seen, want = set(), {}
    for i, text in sorted((r for r in rows_of(docs) if r[0] is not None)):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone[p : p + 100] = b"\1" * 100
            seen.add(data[p : p + 100])
        runs = sum(1 for k, g in enumerate(gone) if g and (not k or not gone[k - 1]))
        want[i] = (bytes(x for x, g in zip(data, gone, strict=True) if not g), sum(gone), runs)
    got = {r["row"]["doc_id"]: (bytes(r["kept"]), r["n_removed"], r["n_spans"]) for r in repeats.remove_repeats(docs, crowd).collect()}
    assert got.pop(None) == (b"no id " * 40, 0, 0)
    assert got == want


@pytest.mark.parametrize("meeting", [4000, 1])
def test_simhash_matches_brute_force(docs, meeting):
    rows = [r for r in rows_of(docs) if r[0] is not None]
    prints = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[k : k + 4]) for k in range(max(len(words) - 3, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    component = {i: i for i in prints}
    for _ in prints:
        moved = {i: min(component[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
        if moved == component:
            break
        component = moved
    got = {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in simhash.near_duplicates(docs.where("doc_id IS NOT NULL"), meeting=meeting).collect()}
    assert got == {i: (prints[i], component[i]) for i in prints}


def longest_order(matches):
    """How many of the places rise in both, by trying all orders of the first coordinate."""
    longest = {}
    for a, b in sorted(matches):
        longest[a, b] = 1 + max((n for (c, d), n in longest.items() if c < a and d < b), default=0)
    return max(longest.values(), default=0)


def test_common_order_is_the_longest():
    rnd = random.Random(3)
    for _ in range(500):
        matches = [(rnd.randrange(9), rnd.randrange(9)) for _ in range(rnd.randrange(15))]
        chain = lines.common_order(matches)
        assert set(chain) <= set(matches) and len(chain) == longest_order(set(matches))
        assert all(a < c and b < d for (a, b), (c, d) in zip(chain, chain[1:]))


def test_repeated_lines_match_plain_loops(docs):
    # Every line of these texts is long enough for a block of its own, so it goes if an earlier text has it as often.
    rows = {i: (t or "").split("\n") for i, t in rows_of(docs) if i is not None and i >= 100}
    found = dict(tuple(r) for r in lines.remove_repeated_lines(docs.where("doc_id >= 100")).select("doc_id", "text").collect())
    earlier = []
    for i, own in sorted(rows.items()):
        kept = found[i].split("\n") if found[i] else []
        seen = {line for other in earlier for line in other}
        assert set(own) - seen <= set(kept)  # what is new stays
        if own in earlier or not earlier:
            assert kept == ([] if earlier else own)  # copies go whole
        assert all(line not in seen or own.count(line) > 1 or len(seen & set(own)) > 1 for line in kept)
        earlier.append(own)


def test_long_documents_that_share_many_lines(spark):
    # Texts made up for this test: 20,000 lines each, every second one shared with both others, one line repeated throughout.
    texts = ["\n".join("the same five words here" if k % 10 == 1 else f"line number {k} of {'all' if k % 2 else f'document {i}'} texts" for k in range(20_000)) for i in range(3)]
    got = dict(tuple(r) for r in lines.remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect())
    assert got[0] == texts[0]
    for i in (1, 2):
        assert got[i].split("\n") == [line for line in texts[i].split("\n") if f"document {i}" in line]


def test_repeated_lines_go_from_the_later_document(spark):
    # Texts made up for this test; two rows share an id, one has none.
    texts = [(1, "a b c d e\n\nx"), (2, None), (3, ""), (4, "new\n a  b c d e "), (4, "a b c d e\nother words of its own"), (None, "a b c d e")]
    docs = spark.createDataFrame([(i, t, 5, True) for i, t in texts], "doc_id long, text string, n_chars int, gone boolean")
    got = sorted((tuple(r) for r in lines.remove_repeated_lines(docs).collect()), key=str)
    assert (1, "a b c d e\n\nx", 12, True) in got and (None, "a b c d e", 9, True) in got and (2, None, None, True) in got
    assert all("a b c" not in r[1] and r[2] == len(r[1]) for r in got if r[0] == 4)


def test_a_line_goes_however_many_documents_have_it(spark):
    # Texts made up for this test: a notice before different text each time.
    notice = "all rights reserved by the publisher"
    docs = spark.createDataFrame([(i, f"{notice}\nchapter{i} begins") for i in range(40)], "doc_id long, text string")
    got = dict(tuple(r) for r in lines.remove_repeated_lines(docs).collect())
    assert got == {i: f"chapter{i} begins" if i else f"{notice}\nchapter0 begins" for i in range(40)}


def test_languages_of_held_out_documents(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = languages.document_languages(spark, sf_dir).where("held_out").join(docs, "doc_id").selectExpr("avg(int(lang = lang_pred))").first()[0]
    assert found > 0.98
    samples = {"en": "the cat and the dog", "fr": "le chat et le chien"}
    odd = spark.createDataFrame([(None,), ("",), ("12 !",), ("the dog",)], "text string")
    assert [r[0]["lang_pred"] for r in odd.select(languages.language_of("text", samples)).collect()] == ["und", "und", "und", "en"]
    assert odd.select(languages.language_of("text", {})).first()[0]["lang_pred"] == "und"


def test_languages_with_large_scripts(spark):
    # Sentences written for this test.
    samples = {
        "zh": "今天天气很好我们一起去公园散步然后回家吃饭他说明天还要上班所以不能太晚睡觉这本书是我昨天买的",
        "ja": "今日は天気がいいので一緒に公園を散歩してから家に帰ってご飯を食べます明日も仕事があるので早く寝ます",
        "ko": "오늘은 날씨가 좋아서 함께 공원을 산책하고 집에 돌아가 밥을 먹습니다 내일도 일이 있어서 일찍 잡니다",
    }
    texts = [("zh", "明天我们去公园吃饭"), ("ja", "明日は公園でご飯を食べます"), ("ko", "내일은 공원에서 밥을 먹습니다"), ("zh", "他昨天说今天要上班"), ("ja", "今日は仕事が早く終わります")]
    found = spark.createDataFrame(texts, "lang string, text string").select("lang", languages.language_of("text", samples).alias("found")).collect()
    assert all(r["lang"] == r["found"]["lang_pred"] for r in found)


def test_phrases_are_the_longest_matches():
    rng, letters = random.Random(4), "abcdefghijklmnopqrstuvwxyzäöüß"
    sample = "".join(rng.choices(letters[:6], k=400))
    samples = (("x", sample), ("y", letters))
    classes, automata = languages._models(samples)
    texts = ["".join(rng.choices(letters[:7], k=60)) for _ in range(50)]
    columns = np.ascontiguousarray(np.stack([classes[languages._points(t)] for t in texts]).T)
    want = []
    for text in texts:
        n, phrase = 1, ""
        for c in text:
            phrase, n = (phrase + c, n) if phrase + c in sample else (c if c in sample else "", n + 1)
        want.append(n)
    assert languages._phrases(automata[0], columns).tolist() == want


def test_sentencepiece_matches_the_library(docs):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as f:
        got = sorted((tuple(r) for r in pieces.encode_and_decode(docs, f.read()).collect()), key=str)
    want = [(i, model.encode(t or "")) for i, t in rows_of(docs)]
    assert got == sorted(((i, len(x), x, model.decode(x) if x else "") for i, x in want), key=str)


def test_packing_keeps_every_token_and_fills_sequences(docs):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as f:
        definition = f.read()
    model = Tokenizer.from_str(definition.decode())
    rows = packing.pack(docs, definition, capacity=256, with_ids=True).collect()
    texts, sequences = defaultdict(bytes), defaultdict(list)
    for r in sorted(rows, key=lambda r: r["piece"]):
        assert r["start"] * 4 == len(texts[r["doc_id"]]) and r["length"] * 4 == len(r["ids"])
        texts[r["doc_id"]] += r["ids"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in rows_of(docs):
        assert np.frombuffer(texts[i], "<u4").tolist() == [*model.encode(text or "", add_special_tokens=False).ids, 1]
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= 1.05 * sum(r["length"] for r in rows) / 256 + 1


def test_empty_tables(docs):
    none = docs.limit(0)
    assert repeats.remove_repeats(none).count() == simhash.near_duplicates(none).count() == lines.remove_repeated_lines(none).count() == 0
    definitions = []
    for name in ("piece_bpe_32k.model", "word_bpe_49k.json"):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
            definitions.append(f.read())
    assert pieces.encode_and_decode(none, definitions[0]).count() == packing.pack(none, definitions[1]).count() == 0
    assert languages.learn(none.withColumn("lang", F.lit("en"))) == {}


def test_tables_of_few_characters_give_the_same_ids(docs, monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        definition = f.read()
    whole = sorted(map(str, pieces.encode_and_decode(docs, definition, digests=True).collect()))
    monkeypatch.setattr(pieces, "_run", small_tables(pieces._run))
    assert sorted(map(str, pieces.encode_and_decode(docs, definition, digests=True).collect())) == whole


def small_tables(run):
    """The same encoder, with a table for each text; set where it runs, in Spark's workers."""

    def with_small_tables(*args):
        encode = run(*args)

        def encoded(batches):
            before, pieces.TABLE_CHARS = pieces.TABLE_CHARS, 1
            try:
                yield from encode(batches)
            finally:
                pieces.TABLE_CHARS = before

        return encoded

    return with_small_tables


def test_digests_of_repeats(spark, sf_dir):
    row = repeats.document_repeats(spark, sf_dir).orderBy("doc_id").first()
    text = spark.read.parquet(f"{sf_dir}/documents.parquet").orderBy("doc_id").first()["text"]
    if not row["n_removed"]:
        assert row["kept_sha256"] == hashlib.sha256(text.encode()).hexdigest()
