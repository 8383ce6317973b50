"""Corpus operators on small made-up rows, against brute force, round trips and held-out labels."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from threadlens.llm import language_id, toxicity
from threadlens.llm.byte_bpe import PATTERN, BytePairEncoder, encode_documents, read_ranks
from threadlens.llm.components import connected_components
from threadlens.llm.curriculum import mix_sources
from threadlens.llm.embedding_dedup import link_embeddings
from threadlens.llm.inner_products import largest_products
from threadlens.llm.line_dedup import remove_repeated_lines
from threadlens.llm.ngram_join import near_duplicate_classes
from threadlens.llm.secret_scan import scan_secrets
from threadlens.llm.surrogates import find_entities, replace_personal_data

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
# Columns of the caller that share names with those the operators use inside.
CLASHING = ("n", "doc", "line", "mark", "window", "size", "key", "component", "node")


def documents(spark, texts, langs=None, first=0):
    rows = [(first + i, t, langs[i] if langs else "en", f"s{i % 3}" if i % 7 else None, None) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, DOCS)
    return df.select("*", *[F.lit("x").alias(c) for c in CLASHING])


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(4)) for _ in range(n))


ODD_TEXTS = [None, "", " \n\t ", "!!! 123", "one", "one", "Zwei\nZeilen", "é" * 3, "word " * 30_000, "a\n\n\n\n\na", "\x00 \U0001f600"]


def near_classes(texts):
    sets = {}
    for i, text in enumerate(texts):
        found = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        sets[i] = {tuple(found[j:j + 5]) for j in range(len(found) - 4)} if len(found) > 4 else {tuple(found)} - {()}
    low = {i: i for i in sets}
    for _ in range(6):
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    low[a] = low[b] = min(low[a], low[b])
    return {i: (len(sets[i]), low[i]) for i in sets}


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(2)
    base, passage = words(rng, 120).split(), words(rng, 60)
    texts = list(ODD_TEXTS) + [passage + " " + words(rng, rng.randint(5, 60)) for _ in range(90)]
    for edits in [0, 0, 1, 2, 3, 4, 5, 6] * 12:  # more copies than make a token frequent
        copy = list(base)
        for _ in range(edits):
            copy[rng.randrange(len(copy))] = words(rng, 1)
        texts.append(" ".join(copy).upper() if edits == 1 else " ".join(copy))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_classes(documents(spark, texts)).collect()}
    assert got == near_classes(texts)


def test_many_variants_that_hardly_link_match_brute_force(spark):
    rng = random.Random(12)
    base = words(rng, 90).split()
    others = [words(rng, 1) for _ in range(40)]
    texts = []
    for i in range(260):  # most are too far from the base, but some are close to each other
        copy = list(base if i < 160 else texts[rng.randrange(i)].split())
        for _ in range(rng.randint(1, 7) if i < 160 else rng.randint(0, 3)):
            copy[rng.randrange(len(copy))] = rng.choice(others) if i % 2 else words(rng, 1)
        texts.append(" ".join(copy[:rng.randint(70, 90)]))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_classes(documents(spark, texts)).collect()}
    assert got == near_classes(texts)
    assert 20 < len({c for _, c in got.values()}) < 250


def test_repeated_and_missing_ids_have_a_class(spark):
    text = words(random.Random(1), 20)
    df = spark.createDataFrame([(5, text), (5, text), (5, "a"), (None, text), (9, text)], "doc_id long, text string")
    rows = {(r.doc_id, r.component_id) for r in near_duplicate_classes(df).collect() if r.doc_id is not None}
    assert rows == {(5, 5), (9, 5)}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(3, 60)] + [(70, 70), (90, 80), (None, 3)], "u long, v long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 3 for i in range(3, 61)}, 90: 80, 80: 80}


def test_later_copies_of_three_lines_go(spark):
    passage = "p1\np2\np3\np4"
    texts = [f"a\n{passage}\nb", f"c\n{passage}\nd\n", "p1\np2", "x\np2\np3\ny", passage, *ODD_TEXTS]
    rows = {r.doc_id: (r.text, r.removed_lines) for r in remove_repeated_lines(documents(spark, texts)).collect()}
    assert rows[0] == (texts[0], 0) and rows[1] == ("c\nd\n", 4) and rows[4] == ("", 4)
    assert rows[2] == (texts[2], 0) and rows[3] == (texts[3], 0)
    assert [rows[5 + i][0] for i in range(len(ODD_TEXTS))] == ODD_TEXTS


def test_later_copies_of_sentences_in_long_lines_go(spark):
    rng = random.Random(9)
    first, second, third, fourth = (words(rng, 17).capitalize() + end for end in (".", "!", "?!", "."))
    passage = f"{first} {second} {third}"
    texts = [f"Before J. R. it. {passage} {fourth}", passage, f"top\n{passage} {fourth[::-1]}\nend", f"top\n{fourth} {passage}",
             "A. B. C. " + words(rng, 30), "A. B. C. " + words(rng, 30), f"{first} {second}", f"{first} {second}"]
    rows = {r.doc_id: (r.text, r.removed_lines) for r in remove_repeated_lines(documents(spark, texts)).collect()}
    # Text 0 opens with words too short for a sentence; they stay with its first one, which thus has no copy.
    want = {i: (text, 0) for i, text in enumerate(texts)}
    want[2], want[3] = (f"top\n{fourth[::-1]}\nend", 3), (f"top\n{fourth} ", 3)
    assert rows == want


def test_mix_meets_targets_in_every_source(spark):
    rng = random.Random(3)
    sized = spark.createDataFrame([(i, "w " * rng.randint(0, 40), rng.choice("aaaaaabc") if i % 50 else None) for i in range(3000)],
                                  "doc_id long, text string, source string")
    rows = mix_sources(sized).collect()
    assert len(rows) == 3000 and all(r.taken <= 2 * r.size and len(r.positions) * r.size == r.taken for r in rows)
    by_source = {}
    for r in rows:
        held = by_source.setdefault(r.target, [r.source_size, 0])
        held[1] += r.taken
    total = sum(size for size, _ in by_source.values())
    assert sum(by_source) == pytest.approx(1.5 * total)
    assert all(abs(taken - target) <= 40 and target <= 2 * size for target, (size, taken) in by_source.items())
    firsts = [r.positions[0] for r in rows if r.positions]
    assert firsts == sorted(firsts) and 0 <= firsts[0] and firsts[-1] <= 1


def test_byte_bpe_equals_the_reference_library_and_decodes(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokens = read_ranks(path)
    ours = BytePairEncoder(tokens)
    theirs = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    rng = random.Random(4)
    texts = [t or "" for t in ODD_TEXTS] + ["".join(rng.choice("aabcé \n\t'sß日ñ🙂01.,") for _ in range(rng.randint(0, 80))) for _ in range(2000)]
    for text in texts:
        ids = ours.encode(text)
        assert ids.tolist() == theirs.encode_ordinary(text) and ours.decode(ids) == text.encode()
    rows = {r.doc_id: r for r in encode_documents(documents(spark, ODD_TEXTS), path).collect()}
    assert rows[0].n_tokens == 0 and rows[1].ids == [] and rows[4].ids == theirs.encode_ordinary("one")


def test_languages_are_told_apart(spark):
    rng = random.Random(5)
    letters = {"xx": "aeioubdg", "yy": "çéèrstln"}
    make = lambda lang: " ".join("".join(rng.choice(letters[lang]) for _ in range(5)) for _ in range(30))
    langs = ["xx", "yy"] * 60
    texts = [make(lang) for lang in langs]
    network = language_id.train_language_network(texts[:80], langs[:80], steps=60)
    rows = {r.doc_id: r for r in language_id.identify_languages(documents(spark, texts[80:] + ODD_TEXTS), network).collect()}
    assert [rows[i].lang_pred for i in range(40)] == langs[80:]
    assert [rows[40 + i].lang_pred for i in range(4)] == ["und"] * 4 and all(0 <= r.score <= 1 for r in rows.values())
    assert {r.lang_pred for r in language_id.identify_languages(documents(spark, texts[:3]), None).collect()} == {"und"}


def test_texts_of_signs_have_no_language(spark):
    network = language_id.train_language_network(["aeiou " * 20, "çéèr " * 20], ["xx", "yy"], steps=5)
    signs = ["\U0001f600 — \U0001f680", "– “” …", "€ 5", "١٢٣", ODD_TEXTS[-1]]
    rows = {r.doc_id: r for r in language_id.identify_languages(documents(spark, [*signs, "— é", "µ", "日"]), network).collect()}
    assert [(rows[i].lang_pred, rows[i].score) for i in range(5)] == [("und", 0)] * 5
    assert all(rows[i].lang_pred in ("xx", "yy") and rows[i].score > 0 for i in (5, 6, 7))


def test_toxic_words_are_found_in_unseen_forms(spark):
    rng = random.Random(6)
    # Made-up insults: one stem with changing ends.
    insult = lambda: "grobnak" + rng.choice(["", "s", "ed", "ish", "o", "ful"])
    labels = [i % 2 for i in range(400)]
    texts = [words(rng, 30) + (f" {insult()} {insult()} " if y else " ") + words(rng, 10) for y in labels]
    field = toxicity.train_toxic_field(texts, labels)
    test = [words(rng, 20) + " Grobnakly " + insult() + " end", words(rng, 5000), *ODD_TEXTS]
    rows = {r.doc_id: r for r in toxicity.score_toxicity(documents(spark, test), field).collect()}
    assert rows[0].predicted == 1 and sum(r.predicted for r in rows.values()) == 1
    assert test[0][rows[0].spans[0].start: rows[0].spans[0].end].startswith("Grobnakly")
    assert toxicity.train_toxic_field(texts[:1], labels[:1]) is None


def test_a_toxic_word_of_few_documents_is_learnt():
    rng = random.Random(10)
    # Made-up insults: a common one, and one that only 5 of 600 toxic documents hold.
    labels = [i % 2 for i in range(1200)]
    texts = [words(rng, 30) + (" zirpolt " if i < 10 else " grobnak ") * y + words(rng, 10) for i, y in enumerate(labels)]
    field = toxicity.train_toxic_field(texts, labels)
    test = [words(rng, 30) + insult for insult in [" zirpolt"] * 10 + [""] * 200]
    for _, _, data, offsets in toxicity.text_slices(pa.array(test)):
        _, _, counts, features = toxicity._tokens(data, offsets)
        scores = field.document_scores(field.marginals(features, counts), counts)
        assert (scores[:10] >= 0.7).all() and (scores[10:] < 0.7).all()


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(7)
    base = rng.normal(size=(60, 16))
    near = np.repeat(base[:20], 6, axis=0) + rng.normal(size=(120, 16)) * 0.12
    vectors = np.concatenate((base, near, base[:5])).astype(np.float32)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], [2.0, 4.0]]
    df = spark.createDataFrame([(i, v) for i, v in enumerate([*vectors.tolist(), *odd])], "vec_id long, embedding array<float>")
    got = {r.vec_id: r for r in link_embeddings(df).collect()}
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    close = units @ units.T >= 0.9
    assert [got[i].n_links for i in range(len(vectors))] == (close.sum(axis=1) - 1).tolist()
    reach = np.linalg.matrix_power(close.astype(float), 8) > 0
    assert [got[i].component_id for i in range(len(vectors))] == reach.argmax(axis=1).tolist()
    assert [got[len(vectors) + i].n_links for i in range(7)] == [0] * 5 + [1, 1]


@pytest.mark.parametrize("pairs, probes", [(500, None), (2000, None), (8000, None), (2000, 2)])
def test_most_links_are_found_and_count_for_both_vectors(spark, pairs, probes):
    rng = np.random.default_rng(11)
    one, aside = rng.normal(size=(2, pairs, 32))
    aside -= (aside * one).sum(axis=1, keepdims=True) / (one ** 2).sum(axis=1, keepdims=True) * one
    other = one + 0.46 * aside * np.linalg.norm(one, axis=1, keepdims=True) / np.linalg.norm(aside, axis=1, keepdims=True)
    vectors = np.concatenate((one, other))
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    true = sum(int((units[i:i + 1000] @ units.T >= 0.9).sum()) for i in range(0, len(units), 1000)) - len(units)
    df = spark.createDataFrame(pa.table({"vec_id": np.arange(2 * pairs), "embedding": vectors.tolist()}))
    rows = link_embeddings(df, probes=probes).toArrow().sort_by("vec_id")
    links, component = np.asarray(rows["n_links"]), np.asarray(rows["component_id"])
    assert true == 2 * pairs and (links[:pairs] == links[pairs:]).all()
    assert (links[pairs:] == (component[pairs:] == np.arange(pairs))).all()
    assert probes or links.sum() >= 0.9 * true


def test_largest_products_match_brute_force(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(300, 6)) * rng.choice([0.01, 1, 50], size=(300, 1))
    vectors[100:200] = vectors[0]  # ties
    df = spark.createDataFrame([(i, v) for i, v in enumerate([*vectors.tolist(), None, [float("inf")] * 6])], "vec_id long, embedding array<double>")
    whole = np.floor(256 * vectors).astype(int)
    want = set()
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        want |= {(q, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(order)}
    assert {tuple(r) for r in largest_products(df, df.where("vec_id % 50 = 0")).collect()} == want


def test_products_are_found_without_broadcasting_the_queries_of_every_block(spark):
    vectors = spark.range(6000).select(F.col("id").alias("vec_id"), F.array(F.sin("id"), F.cos("id")).alias("embedding"))
    found = largest_products(vectors, vectors.where("vec_id % 50 = 0"))
    assert len(found.collect()) == 600
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_surrogates_keep_type_distinctness_and_coreference(spark):
    # Invented people and addresses.
    texts = ["Anna Huber wrote to bob.x1@mail.example.com from 10.20.30.40.", "ANNA HUBER and Peter Huber called +1 (212) 555-0199.",
             "bob.x1@mail.example.com, bob.x2@mail.example.com", "Мария Петрова", "4111 1111 1111 1111", *ODD_TEXTS]
    rows = {r.doc_id: r for r in replace_personal_data(documents(spark, texts), b"key").collect()}
    new = [rows[i].text for i in range(len(texts))]
    for text, changed in zip(texts, new):
        values = {value for *_, value in find_entities(text or "")}
        assert not values & {value for *_, value in find_entities(changed or "")}
    person = re.match(r"(\w+ \w+) wrote to (\S+) from", new[0])
    assert person[1].upper() in new[1] and person[2] in new[2]
    assert len(set(new[2].split(", "))) == 2 and re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}", new[1])
    assert re.fullmatch("[А-Я][а-я]+ [А-Я][а-я]+", new[3]) and new[5:] == ODD_TEXTS


def test_forest_removes_false_findings(spark):
    # Invented hashes; none is a credential.
    key = F.sha1(F.col("id").cast("string"))
    made = spark.range(400).select(key.alias("candidate"), F.when(F.col("id") % 2 == 0, 'token = "').otherwise("commit ").alias("before"),
                                   F.lit("").alias("after"), F.lit(None).cast("string").alias("path"), (1 - F.col("id") % 2).alias("label"))
    sha = "0beec7b5ea3f0fdbc95d0dd47f3c5bc275da8a33"
    docs = documents(spark, [f'the token = "{sha}" here', f"see commit {sha} there", *ODD_TEXTS]).withColumn("path", F.lit(None).cast("string"))
    rows = {r.doc_id: r.is_secret for r in scan_secrets(docs, made, spark.createDataFrame([("word",)], "word string")).collect()}
    assert rows == {0: True, 1: False}


def test_every_dictionary_word_counts_in_a_secret_scan(spark):
    # Made-up findings that differ only in whether a dictionary word is in them; none is a credential.
    kinds = {"zebrafishes": 0, "zqxwvkjhgfd": 1}
    made = spark.createDataFrame([(f"{word}{10000 + i}", "", "", None, label) for i in range(100) for word, label in kinds.items()],
                                 "candidate string, before string, after string, path string, label int")
    filler = spark.range(21_000).select(F.translate(F.format_string("a%05d", "id"), "0123456789", "bcdefghijk").alias("word"))
    docs = documents(spark, [f"{word}99999" for word in kinds]).withColumn("path", F.lit(None).cast("string"))
    found = scan_secrets(docs, made, filler.union(spark.createDataFrame([("zebrafishes",)], "word string")))
    assert {r.doc_id: r.is_secret for r in found.collect()} == {0: False, 1: True}


@pytest.mark.parametrize("rows", [[], [None, ""], [t for t in ODD_TEXTS for _ in range(2)]])
def test_pipeline_stages_take_empty_and_odd_tables(spark, rows):
    docs = documents(spark, rows)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        docs = spark.createDataFrame(kept.collect(), docs.schema)
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() == docs.count()


def test_operators_take_empty_tables(spark):
    docs = documents(spark, [])
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert replace_personal_data(docs, b"k").count() == link_embeddings(vectors).count() == largest_products(vectors, vectors).count() == 0
    assert toxicity.score_toxicity(docs, None).count() == 0


def test_training_order_can_be_restored_from_several_files(spark, tmp_path):
    rng = random.Random(13)
    docs = documents(spark, [words(rng, rng.randint(1, 300)) for _ in range(400)]).drop(*CLASHING)
    mixed = corpus_pipeline.order_by_curriculum(spark, docs, "")
    order = [r.doc_id for r in mixed.collect()]
    mixed.write.option("maxRecordsPerFile", 60).parquet(str(tmp_path / "mix"))
    encoded = corpus_pipeline.encode_tokens(spark, spark.read.parquet(str(tmp_path / "mix")), "")
    assert [r.doc_id for r in encoded.orderBy("place").collect()] == order
