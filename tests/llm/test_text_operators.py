"""Text operators against brute force, exact round trips and planted cases, on small made-up rows."""

import hashlib
import os
import random

import pytest

from linkrank.llm import (
    bpe,
    decontaminate,
    fingerprints,
    language_model,
    ngram_join,
    quality,
    secrets,
    toxicity,
    warc,
)
from linkrank.llm.components import connected_components, discard, saved, with_ids

SCHEMA = "doc_id BIGINT, text STRING"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 7))) for _ in range(words))


def changed(text: str, *places: int) -> str:
    words = text.split(" ")
    for place in places:
        words[place] = "changed"
    return " ".join(words)


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Made-up documents: nulls, blanks, repeated rows, ties and one very long text."""
    long = prose(1, 60)
    rows = [
        (1, None), (2, ""), (3, " \n\t "), (4, "one two"), (5, "One  TWO"), (6, long), (7, long), (8, changed(long, 30)),
        (9, changed(long, 5, 20, 40)), (10, prose(2, 60)), (10, prose(2, 60)), (11, prose(3, 30_000)), (None, None),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def no_rows(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_of_a_chain_a_star_and_a_loop(spark):
    chain = [(n, n + 1) for n in range(1, 40)]
    star = [(100, 50 + n) for n in range(30)]
    links = spark.createDataFrame(chain + star + [(7, 7), (200, 200), (2, 1)], "a BIGINT, b BIGINT")
    found = dict(tuple(r) for r in connected_components(links).collect())
    assert found == {n: 1 for n in range(1, 41)} | {n: 50 for n in [100, *range(50, 80)]}


def test_similar_documents_match_brute_force(odd_rows, no_rows):
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.similar_documents(odd_rows).collect()}
    sets = {}
    for doc_id, text in odd_rows.collect():
        words = (text or "").lower().split()
        sets[doc_id] = {tuple(words[n : n + 4]) for n in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    assert found == {i: (len(s), group[i]) for i, s in sets.items()}
    assert ngram_join.similar_documents(no_rows).count() == 0


@pytest.mark.parametrize("few", [1, 16])
def test_large_groups_of_near_copies_match_brute_force(spark, monkeypatch, few):
    monkeypatch.setattr(ngram_join, "FEW_DOCUMENTS", few)
    rng = random.Random(5)
    # Copies drift apart: many are linked only through others.
    texts = [prose(900 + n, 90) for n in range(3)]
    for n in range(70):
        texts.append(changed(texts[rng.randrange(len(texts))], *rng.sample(range(90), rng.randint(1, 3))))
    rows = list(enumerate(texts))
    sets = {n: {tuple(text.split()[k : k + 4]) for k in range(87)} for n, text in rows}
    linked = [(a, b) for a in sets for b in range(a) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    group = {n: n for n in sets}
    for _ in sets:
        for a, b in linked:
            group[a] = group[b] = min(group[a], group[b])
    found = ngram_join.similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == group
    assert 3 < len(set(group.values())) < len(rows) - 20


def test_one_document_of_a_group_stays_with_all_its_columns(spark):
    text = prose(4, 80)
    rows = [(3, text, "x"), (5, changed(text, 40), "y"), (9, prose(5, 80), None)]
    documents = spark.createDataFrame(rows, f"{SCHEMA}, component STRING")
    assert sorted(map(tuple, ngram_join.keep_one_per_group(documents).collect())) == [rows[0], rows[2]]


def test_tokens_equal_those_of_the_whole_text(spark, odd_rows, no_rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)
    with open(path, encoding="utf-8") as f:
        tokenizer = bpe._tokenizer(f.read())
    awkward = ["x" * 700, "end<|endoftext|>start" * 30, "Ünïcödé  　字" * 50, "it's 'tis 1234567 " * 40]
    awkward += ["<|ENDOFTEXT|>. A<|endoftext|>, B!", "K. ı. İ, ǅ: Σας. ΑΣ, É. e\u0301.", "A_.b, _. a.'s .'S x,\u0338y ²,³. 3.14"]
    documents = odd_rows.unionByName(spark.createDataFrame([(100 + n, t) for n, t in enumerate(awkward)], SCHEMA))
    for leaf_chars in (64, 1000):
        got = bpe.encode_documents(documents, path, ("token_ids", "decoded"), leaf_chars=leaf_chars).collect()
        texts = {r["doc_id"]: r["text"] or "" for r in documents.collect()}
        assert len(got) == documents.count()
        for doc_id, ids, decoded in got:
            want = tokenizer.encode(texts[doc_id], add_special_tokens=False).ids
            assert ids == want and decoded == tokenizer.decode(want, skip_special_tokens=False)
    assert bpe.encode_documents(no_rows, path).count() == 0


def test_fingerprints_follow_the_edit(odd_rows, no_rows):
    rows = fingerprints.compare_with_next(odd_rows).collect()
    assert len(rows) == odd_rows.count()
    by_id = {r["doc_id"]: r for r in rows}
    assert by_id[6]["fingerprint"] == by_id[7]["fingerprint"] and by_id[6]["near_next"] == 1.0
    assert by_id[6]["edited_sha256"] == hashlib.sha256(fingerprints.half_replaced(prose(1, 60), prose(1, 60)).encode()).hexdigest()
    assert fingerprints.likeness(by_id[6]["fingerprint"], by_id[8]["fingerprint"]) > fingerprints.likeness(by_id[6]["fingerprint"], by_id[10]["fingerprint"])
    assert fingerprints.compare_with_next(no_rows).count() == 0


def test_language_model_knows_its_training_text(spark, odd_rows, no_rows):
    rows = {r["doc_id"]: r for r in language_model.score_texts(odd_rows, odd_rows.where("doc_id <> 10")).collect()}
    assert rows[1]["n_tokens"] == 1 and rows[4]["n_tokens"] == 3
    assert rows[6]["n_known"] == 61 and rows[10]["n_known"] < 61
    assert rows[10]["score"] < rows[6]["score"] < 0
    assert language_model.score_texts(no_rows, odd_rows).count() == 0
    assert language_model.score_texts(odd_rows, no_rows).where("score < 0").count() == odd_rows.count()


def test_every_training_text_foretells_its_words(spark):
    texts = [prose(500 + n, 50) for n in range(40)]
    table, _ = language_model.learn_sequences(spark.createDataFrame([*enumerate(texts)], SCHEMA))
    lexicon = language_model.Lexicon()
    for text in texts:
        _, numbers, place = lexicon.read([text])
        hit, _ = language_model.foretell(lexicon.hashes[numbers], place, table.array())
        assert hit.mean() > 0.8


def test_word_counts_beyond_32_bits_are_kept(spark):
    counted = spark.createDataFrame([(b"one", 3_000_000_000), (b"two", 3_000_000_000)], "word BINARY, times BIGINT")
    counts = language_model.fit_language_model(counted, 2).counts
    # Both words begin with the same bit.
    assert language_model.COUNT_STEPS[counts.max()] == pytest.approx(6_000_000_000, rel=0.1)


def test_refinement_learns_from_every_word(spark):
    words = sorted({w.encode() for w in prose(9, 60).split()})
    counted = spark.createDataFrame([(w, 2) for w in words], "word BINARY, times BIGINT")
    refined = language_model.fit_language_model(counted, len(words)).refined
    # Eight bits for each byte and for the end of the word, twice.
    assert refined.sum() == sum(16 * (len(w) + 1) for w in words)


def test_secrets_are_found_where_they_stand():
    automaton = secrets.build_automaton()
    body = "0123456789abcdefghijABCDEFGHIJ"
    # Credentials made up for the test.
    token = f"ghp_{body}{secrets.checksum62(body)}"
    text = f"é password = 'hunter22' AKIA{'Z' * 16} {token} ghp_{body}000000 {'0af' * 8} token: abc"
    found = [(kind, text[a:b]) for a, b, kind in secrets.find_secrets(text, automaton)]
    assert found == [("assign", "password = 'hunter22"), ("access", "AKIA" + "Z" * 16), ("checked", token), ("hex", "0af" * 8)]
    assert secrets.find_secrets("", automaton) == []


def test_leaks_with_typing_errors_are_found(spark, no_rows):
    item = prose(6, 30)
    rows = [(1, f"before {item} after"), (2, "x " + item[:50] + item[51:].upper().replace(" ", "\n") + " y"), (3, prose(7, 90)), (4, None), (5, "")]
    documents = spark.createDataFrame(rows, SCHEMA)
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, None), (3, "  ")], "item_id BIGINT, text STRING")
    assert sorted(r["doc_id"] for r in decontaminate.remove_leaks(documents, benchmark).collect()) == [3, 4, 5]
    assert decontaminate.remove_leaks(documents, benchmark.limit(0)).count() == 5
    assert decontaminate.remove_leaks(no_rows, benchmark).count() == 0


def test_bit_parallel_distance_matches_the_table():
    def distance(item, passage):
        row = [0] * (len(passage) + 1)
        for n, a in enumerate(item, 1):
            above, row = row, [n]
            for m, b in enumerate(passage, 1):
                row.append(min(above[m] + 1, row[-1] + 1, above[m - 1] + (a != b)))
        return min(row)

    rng = random.Random(3)
    for _ in range(300):
        item, passage = ("".join(rng.choices("abc", k=rng.randint(1, 12))) for _ in range(2))
        masks = {c: sum(1 << n for n, x in enumerate(item) if x == c) for c in set(item)}
        for errors in range(len(item)):
            assert decontaminate.within_distance(item, masks, passage, errors) == (distance(item, passage) <= errors)


def test_classifiers_tell_new_texts_apart(spark, monkeypatch):
    # Made-up insults stand for toxic text; digits and repeats for bad writing.
    clean = [prose(n, 40) for n in range(120)]
    toxic = [changed(t, 10).replace("changed", "stupidhead you stupidhead") for t in clean[::2]]
    model = toxicity.fit_toxicity(clean[1::2] + toxic[:40], [0] * 60 + [1] * 40)
    value = model.projected()
    assert all(toxicity.text_score(t.replace("stupid", "stuupid"), value, model.bias) > 0.5 for t in toxic[40:])
    assert toxicity.text_score("", value, model.bias) == 0
    # Scored in blocks, a long text has the same runs.
    long_text = " ".join([*clean, toxic[50], *clean])
    whole = toxicity.text_score(long_text, value, model.bias)
    monkeypatch.setattr(toxicity, "BLOCK_WORDS", 10)
    assert abs(toxicity.text_score(long_text, value, model.bias) - whole) < 1e-6
    bad = ["click 000 buy 111 now " * 9 + str(n) for n in range(60)]
    judge = quality.fit_quality(clean[:60] + bad[:40], [1] * 60 + [0] * 40)
    rows = spark.createDataFrame([(1, clean[80]), (0, bad[50]), (1, clean[90]), (0, bad[55])], SCHEMA)
    scored = rows.select("doc_id", quality.quality_score("text", judge).alias("score")).collect()
    assert all((r["score"] >= 0.5) == (r["doc_id"] == 1) for r in scored)


def test_good_documents_are_kept_with_columns_of_any_name(spark):
    # Digits and repeats stand for bad writing.
    rows = [(n, prose(n, 40) if n % 2 else f"click 000 buy 111 now {n} " * 9, n) for n in range(200)]
    rows += [(900, None, 0), (901, prose(901, 40), None), (901, prose(901, 40), None)]
    documents = spark.createDataFrame(rows, f"{SCHEMA}, picked_id BIGINT").selectExpr("*", "'kept' AS id_in_list")
    labels = documents.where("doc_id < 150").selectExpr("doc_id", "CAST(doc_id % 2 AS INT) AS quality")
    kept = quality.keep_good_documents(documents, labels)
    assert kept.columns == documents.columns
    assert {r["doc_id"] for r in kept.where("text IS NOT NULL").collect()} == {n for n in range(200) if n % 2} | {901}
    assert kept.where("doc_id = 901").count() == 2
    assert with_ids(documents, labels.select("doc_id"), "left_anti").count() == 53
    assert quality.keep_good_documents(documents.limit(0), labels).count() == 0


def test_archives_store_a_payload_once(spark, scratch):
    page = "<p>é" + "x" * 120
    rows = [(4, "http://a/ b", page), (2, None, page), (9, "u", "short"), (10, "u", "short"), (11, "u", None)]
    pages = spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING")
    warc.write_archives(pages, f"{scratch}/archives")
    got = {r["page_id"]: tuple(r)[1:] for r in warc.read_archives(spark, f"{scratch}/archives").collect()}
    digest = {i: hashlib.sha256((h or "").encode()).hexdigest() for i, _, h in rows}
    assert got == {
        2: (125, digest[2], "response", None), 4: (125, digest[4], "revisit", 2),
        9: (5, digest[9], "response", None), 10: (5, digest[10], "response", None), 11: (0, digest[11], "response", None),
    }


def test_only_tables_written_here_are_discarded(spark, tmp_path):
    foreign = str(tmp_path / "kept")
    spark.range(3).write.parquet(foreign)
    discard(spark.read.parquet(foreign))
    assert spark.read.parquet(foreign).count() == 3
    own = saved(spark.range(3), "own")
    folder = own.inputFiles()[0].removeprefix("file://").rsplit("/", 1)[0]
    discard(own)
    assert not os.path.exists(folder)
