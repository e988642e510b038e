"""Text-corpus operators on small tables made up for these tests, odd rows included."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablesync.llm import (
    decontaminate,
    fingerprints,
    language,
    near_duplicates,
    packing,
    repeated_lines,
    sharding,
    surrogates,
    token_files,
    toxicity,
)
from tablesync.llm.token_ids import Encoder, as_binary
from tablesync.llm.words import word_hashes
from tablesync.session import new_table_path, storage_dir

SCHEMA = "doc_id long, text string, lang string, source string"
RNG = random.Random(4)
VOCABULARY = ["".join(RNG.choices("abcdefghijklmnop", k=RNG.randint(2, 8))) for _ in range(4000)]


def prose(words: int) -> str:
    return " ".join(RNG.choices(VOCABULARY, k=words))


def table(spark, texts):
    """Documents with ids from 1, two sources, and a row without any value."""
    rows = [(k, t, "en", "a" if k % 3 else "b") for k, t in enumerate(texts, 1)]
    return spark.createDataFrame([*rows, (None, None, None, None)], SCHEMA)


def odd(spark):
    """Null and empty texts, equal and repeated rows, and one very long text."""
    return table(spark, [None, "", "one two", "one two", prose(60_000), "..."]).unionByName(
        spark.createDataFrame([(3, "one two", "en", "a")], SCHEMA)
    )


def test_shards_differ_by_one_row_and_hold_the_mixture(spark):
    docs = spark.range(1003).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "x").alias("source"))
    rows = sharding.interleave(docs, 8).collect()
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(8)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert {len(v) for v in slots.values()} == {125, 126}
    shares = Counter(r["shard"] for r in rows if r["source"] == "x")
    assert max(shares.values()) - min(shares.values()) <= 2


def test_packing_keeps_every_piece_and_fills_sequences():
    rng = np.random.default_rng(0)
    for _ in range(100):
        size = int(rng.integers(8, 60))
        counts = dict(zip(rng.integers(1, size + 1, 12).tolist(), rng.integers(1, 9, 12).tolist(), strict=True))
        fixed, left = packing.reduce_by_dominance(counts, size)
        groups = fixed + packing.best_fit(left, size)
        used = Counter()
        for times, held in groups:
            assert times > 0 and sum(n * k for n, k in held) <= size
            for n, k in held:
                used[n] += times * k
        assert used == counts


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_remembered_chunks_give_the_tokenizers_ids(name):
    encoder = Encoder(packing.tokenizer_text(name))
    texts = ["".join(RNG.choices("ab C1.,_-!  \n\t'sé²½ßİ\x1f", k=RNG.randint(0, 14))) for _ in range(2000)]
    parts = ["don't", "'LL", "<|endoftext|>", "<|", "привет", "Σ", "中文", "\u0301", "\xa0", "\u2003", "\u3000", "×", "÷", "\r\n", *"aÉ7_ \t "]
    texts += ["".join(RNG.choices(parts, k=RNG.randint(0, 14))) for _ in range(5000)]
    end = (2).to_bytes(4, "little")
    coded = as_binary(*encoder.encode(pa.array([*texts, None]), 2))
    assert coded.to_pylist() == [encoder.whole(t) + end for t in [*texts, ""]]


def test_packed_pieces_join_to_the_documents(spark):
    docs = odd(spark)
    tokenizer = packing.tokenizer_text("byte_bpe_50k.json")
    packed = packing.pack(docs, tokenizer)
    rows = packed.filter("doc_id = 5").orderBy("piece").collect()
    text = docs.filter("doc_id = 5").first()["text"]
    assert b"".join(r["ids"] for r in rows) == Encoder(tokenizer).whole(text) + (2).to_bytes(4, "little")
    whole = packing.sequences(packed)
    assert whole.agg(F.max("length")).first()[0] == 1024
    assert whole.agg(F.sum("length")).first()[0] == packed.agg(F.sum("length")).first()[0]
    assert packing.pack(docs.limit(0), tokenizer).count() == 0


def test_codes_are_optimal_within_their_limit():
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21])
    assert (counts * token_files.code_lengths(counts, 12)).sum() == 132
    lengths = token_files.code_lengths(counts, 3)
    assert (0.5**lengths).sum() <= 1 and lengths.max() == 3


def test_token_files_return_what_was_written(spark):
    docs, tokenizer = odd(spark), packing.tokenizer_text("word_bpe_49k.json")
    path = new_table_path(spark, "tokens")
    token_files.write_token_files(docs, path, tokenizer)
    rows = token_files.with_start(token_files.read_token_files(spark, path)).orderBy("start").collect()
    encoder, start = Encoder(tokenizer), 0
    texts = sorted(((r["doc_id"] or 0, r["text"] or "") for r in docs.collect()))
    for row, (doc, text) in zip(rows, texts, strict=True):
        ids = encoder.whole(text) + (1).to_bytes(4, "little")
        assert (row["doc_id"] or 0, row["start"], zlib.crc32(bytes(row["ids"]))) == (doc, start, zlib.crc32(ids))
        start += row["n_tokens"]


def shingle_counts(text: str) -> Counter:
    words = re.findall(r"[a-z0-9]+", text.lower())
    return Counter(tuple(words[k : k + 5]) for k in range(max(len(words) - 4, min(len(words), 1))))


def test_near_duplicate_classes_match_brute_force(spark):
    texts = []
    for _ in range(12):
        base = prose(120).split()
        for changes in (0, 0, 1, 2, 3, 5, 8):
            copy = list(base)
            for at in RNG.sample(range(120), changes):
                copy[at] = "changed"
            texts.append(" ".join(copy))
    counts, parent = [shingle_counts(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(counts):
            for b, y in enumerate(counts[:a]):
                if (x & y).total() >= 0.8 * (x | y).total():
                    parent[a] = parent[b] = min(parent[a], parent[b])
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(table(spark, texts)).collect()}
    assert [found[k + 1] for k in range(len(texts))] == [p + 1 for p in parent]


def test_one_of_each_near_duplicate_group_stays(spark):
    kept = near_duplicates.drop_near_duplicates(odd(spark)).collect()
    assert sorted(r["doc_id"] or 0 for r in kept) == [0, 1, 2, 3, 5, 6]


def test_signatures_estimate_weighted_similarity():
    cells = np.arange(1000, dtype=np.uint64)
    both = np.concatenate([cells[:800], cells[200:]])
    doc = np.repeat([0, 1], 800)
    a, b = near_duplicates.dart_signatures(both, doc, 2, 2000)
    assert abs((a == b).mean() - 0.6) < 0.05


def test_later_repeats_of_a_passage_are_cut(spark):
    passage = ". ".join(prose(20).capitalize() for _ in range(4)) + "."
    texts = [f"{prose(300)}. {passage} {prose(300)}." for _ in range(3)]
    rows = repeated_lines.drop_repeated_runs(table(spark, [*texts, texts[0]])).orderBy("doc_id").collect()[1:]
    assert [passage in r["text"] for r in rows] == [True, False, False, False]
    assert rows[0]["text"] == texts[0] and rows[1]["text"] == texts[1].replace(passage + " ", "")
    assert rows[3]["text"] == ""
    kept = repeated_lines.drop_repeated_runs(table(spark, [*texts, texts[0]]), keep_copies=True)
    assert kept.filter("doc_id = 4").first()["text"] == texts[0]
    assert repeated_lines.drop_repeated_runs(odd(spark)).count() == 8


def test_only_near_duplicates_keep_what_they_share(spark):
    def sentences(n):
        return [prose(10).capitalize() + "." for _ in range(n)]

    passage, whole, common = sentences(6), sentences(30), sentences(20)
    texts = [passage + sentences(4), passage + sentences(4), whole, whole[:-1] + sentences(1)]
    # The last two are near duplicates only as long as they hold what the document before them has too.
    ends = sentences(5)
    texts += [common + sentences(40), common + ends + sentences(2), common + ends + sentences(2)]
    docs = table(spark, [" ".join(t) for t in texts])
    rows = {r["doc_id"]: r["text"] for r in repeated_lines.drop_repeated_runs(docs, keep_copies=True).collect()}
    assert rows[2] == " ".join(texts[1][6:])
    assert rows[4] == " ".join(texts[3])
    assert rows[7] == " ".join(texts[6][25:])


def test_possible_copies_are_cut_and_compared_by_one_worker(spark, monkeypatch):
    plans, write = {}, repeated_lines.materialize

    def written(df, name):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return write(df, name)

    monkeypatch.setattr(repeated_lines, "materialize", written)
    text = prose(60)
    kept = repeated_lines.drop_repeated_runs(table(spark, [text, text]), keep_copies=True)
    assert [r["text"] for r in kept.filter("text IS NOT NULL").collect()] == [text, text]
    assert plans["copy-shingles"].count("MapInArrow") == 1


def test_tables_of_lines_and_shingles_are_removed_after_their_last_use(spark):
    before = set(os.listdir(storage_dir(spark)))
    text = prose(60)
    docs = table(spark, [text, text, f"{text} {prose(2)}", prose(40)])
    cut = repeated_lines.drop_repeated_runs(docs, keep_copies=True)
    kept = near_duplicates.drop_near_duplicates(docs)
    left = {name[:-33] for name in set(os.listdir(storage_dir(spark))) - before}
    assert {"repeats", "sketches"} <= left
    assert not left & {"fingerprints", "frequent", "runs", "first-runs", "copy-shingles", "bands", "buckets", "shingles"}
    assert cut.count() == 5 and kept.filter("doc_id > 0").count() == 2


def test_benchmark_passages_are_compared_by_one_worker(spark):
    item = prose(30)
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    found = decontaminate.contaminated_passages(table(spark, [f"{prose(20)} {item}", prose(50)]), benchmark)
    assert [(r["doc_id"], r["words"]) for r in found.collect()] == [(1, 30)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1


def test_placing_pieces_starts_no_python_worker(spark):
    packed = packing.pack(table(spark, [prose(60), prose(2000)]), packing.tokenizer_text("byte_bpe_50k.json"))
    assert packed.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 1024
    plan = packed._jdf.queryExecution().optimizedPlan().toString()
    assert "LogicalRDD" not in plan and "InArrow" not in plan


def test_texts_without_spaces_are_read_by_character(spark):
    assert [np.diff(word_hashes(pa.array([t]))[1])[0] for t in ("今天，天气好。", "«Да»\u00a0— нет", "ไทย ok", "né 3")] == [5, 2, 4, 2]
    rng = random.Random(6)
    first, second, shared = ("".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(n)) for n in (120, 90, 30))
    near = first[:60] + "变" + first[61:]
    assert near_duplicates.drop_near_duplicates(table(spark, [first, near, second])).filter("doc_id > 0").count() == 2
    benchmark = spark.createDataFrame([(7, shared)], "item_id long, text string")
    docs = table(spark, [f"{first}。{shared}。{second}", f"{second[::-1]}。{shared}。「{first[::-1]}」"])
    assert {r["doc_id"] for r in decontaminate.contaminated_passages(docs, benchmark).collect()} == {1, 2}
    cut = {r["doc_id"]: r["text"] for r in repeated_lines.drop_repeated_runs(docs).collect()}
    assert cut[2] == f"{second[::-1]}。「{first[::-1]}」"


def test_masks_hit_every_stretch_with_three_changed_words(spark):
    item = prose(15)
    texts = []
    for _ in range(40):
        words = item.split()
        for at in RNG.sample(range(15), 3):
            words[at] = "changed"
        texts.append(f"{prose(50)} {' '.join(words)} {prose(50)}")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "of the")], "item_id long, text string")
    exact = f"{prose(30)} {item} {prose(9)}"
    found = decontaminate.contaminated_passages(table(spark, [exact, *texts, prose(400)]), benchmark).collect()
    whole = {r["doc_id"] for r in found if r["words"] >= 13}
    assert 1 in whole and 42 not in whole and len(whole) > 20
    assert decontaminate.drop_contaminated(odd(spark), benchmark).count() == 8


def test_benchmark_overlaps_match_brute_force(spark):
    items = [prose(n) for n in (5, 20, 40, 60, 15)]
    common = prose(6)
    items = [*items, f"{common} {prose(20)}", f"{common} {prose(9)}", None, ""]
    benchmark = spark.createDataFrame([*enumerate(items), (1, items[3] + " more")], "item_id long, text string")
    texts = [None, "", items[0], f"{common} {prose(9)}"]
    for item in filter(None, items):
        words = item.split()
        for changed in range(0, 5):
            new = [w if k % 6 or k // 6 >= changed else "other" for k, w in enumerate(words)]
            texts.append(" ".join([prose(RNG.randint(0, 30)), *new[: RNG.randint(4, len(new))], prose(30)]).strip())

    def longest(text, item):
        """The longest stretch with four fifths of its words equal, of alignments that a mask fits."""
        a, b, best = text.split(), item.split(), 0
        for shift in range(-len(b) + 1, len(a)):
            same = [a[k + shift] == b[k] for k in range(max(0, -shift), min(len(b), len(a) - shift))]
            if not any(all(same[k + step] for step in m) for m in decontaminate.MASKS for k in range(len(same) - m[-1])):
                continue
            for start in (k for k, s in enumerate(same) if s):
                ends = [e for e in range(start + 1, len(same) + 1) if sum(same[start:e]) >= 0.8 * (e - start) - 1e-9]
                best = max([best, *(e - start for e in ends)])
        return best

    expected = {
        (d, i)
        for d, text in enumerate(texts, 1)
        for i, item in [*enumerate(items), (1, items[3] + " more")]
        if text and item and longest(text, item) >= min(13, len(item.split()))
    }
    found = decontaminate.contaminated_passages(table(spark, texts), benchmark)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == expected and len(expected) > 15


def test_fingerprints_in_one_and_in_many_partitions(spark):
    docs = table(spark, [prose(30) for _ in range(20)] + [None, ""])
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    found = []
    for n in ("1", "50"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        found.append(fingerprints.edited_likeness(docs.filter("doc_id > 0")).orderBy("doc_id").collect())
    spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert found[0] == found[1] and len(found[0]) == 22


def test_fingerprints_estimate_similarity(spark):
    texts = [prose(400) for _ in range(20)]
    rows = fingerprints.edited_likeness(table(spark, [*texts, texts[0]])).filter("doc_id > 0").orderBy("doc_id").collect()
    assert rows[0]["fingerprint"] == rows[20]["fingerprint"]
    assert abs(np.mean([r["near_edited"] for r in rows[:19]]) - 1 / 3) < 0.05
    assert max(r["near_next"] for r in rows[:19]) < 0.05
    assert fingerprints.edited_likeness(odd(spark)).count() == 8


def test_entities_get_consistent_surrogates_of_their_format(spark):
    text = "Mr. John Smith, Mr Smith: +1 (988) 555-2485 or +19885552485, 4111 1111 1111 1111, a.b@mail.com, 10.0.0.7"
    rows = surrogates.replace_entities(table(spark, [text, "year 2024, 3.5 of 12"]), "key").orderBy("doc_id").collect()
    new = rows[1]["text"]
    assert not re.search("Smith|988|4111 1111|mail.com|10.0.0.7", new) and rows[2]["text"] == "year 2024, 3.5 of 12"
    full, short = re.search(r"\+1 \((\d{3})\) (\d{3})-(\d{4})", new), re.search(r"\+1(\d{10})", new)
    assert "".join(full.groups()) == short[1]
    card = [int(c) for c in re.search(r"4\d{3} \d{4} \d{4} \d{4}", new)[0] if c != " "][::-1]
    assert sum(card[0::2] + [2 * d - 9 * (d > 4) for d in card[1::2]]) % 10 == 0
    assert surrogates.replace_entities(odd(spark), "key").count() == 8


def test_names_and_secrets_of_all_forms_are_replaced(spark):
    # All of these people, addresses and passwords are made up for this test.
    texts = [
        "Dr Anna Weber met Mrs O'Brien. Weber left; the weber stayed.", "Mr John Smith came. Later Smith said that John Smithson knew.",
        "write to jörg@mail.com", "Η κυρία Μαρία Παππά ήρθε", "password: ********", "password: ////",
        *(f"{letter}@mail.com" for letter in "abcdefghijklmnopqrstuvwxyz"),
    ]
    rows = {r["doc_id"]: r["text"] for r in surrogates.replace_entities(table(spark, texts), "key").filter("doc_id > 0").collect()}
    assert not re.search("Anna|Weber|Brien", rows[1]) and "the weber stayed" in rows[1]
    said = re.fullmatch(r"Mr (\w+) (\w+) came\. Later (\w+) said that (\w+) Smithson knew\.", rows[2])
    assert said[1] == said[4] != "John" and said[2] == said[3] != "Smith"
    assert re.fullmatch(r"write to \w{4}@\w+\.example", rows[3]) and "jörg" not in rows[3]
    assert re.fullmatch(r"Η κυρία [Α-Ωα-ω]+ [Α-Ωα-ω]+ ήρθε", rows[4]) and "Παππά" not in rows[4]
    new = [rows[k] for k in range(5, len(texts) + 1)]
    assert len(set(new)) == len(new) and not set(new) & set(texts)


def test_secrets_get_longer_where_all_short_ones_are_taken(spark):
    found = spark.range(10_000).select(F.format_string("pin secret=%04d", "id").alias("text"), F.col("id").alias("doc_id"))
    rows = [r["text"] for r in surrogates.replace_entities(found, "key").collect()]
    assert len(set(rows)) == 10_000 and min(map(len, rows)) == len("pin secret=12345")


def test_language_is_learned_from_labelled_texts(spark):
    rows = [(k, " ".join(RNG.choices(w, k=30)), lang, "a") for lang, w in (("aa", ["kaja", "ala"]), ("zz", ["zoro", "ümü"])) for k in range(60)]
    model = language.train(spark.createDataFrame(rows, SCHEMA))
    found = language.identify(table(spark, ["ala kaja ala", "zoro ümü", "12 !", None]), model, ["doc_id"]).orderBy("doc_id")
    assert [r["lang_pred"] for r in found.collect()] == ["und", "aa", "zz", "und", "und"]


def test_copies_and_rare_languages_are_drawn_fairly(spark):
    rows = [(k, f"copy {k % 3}", "aa", "a") for k in range(3000)] + [(k, f"text {k}", "bb", "a") for k in range(3000)]
    drawn = language.draw_texts(spark.createDataFrame([*rows, (1, "rare", "cc", "a")], SCHEMA), 100)
    found = Counter(r["lang"] for r in drawn)
    assert found["aa"] == 3 and found["cc"] == 1 and 60 < found["bb"] < 140


def test_texts_stay_when_no_language_is_named(spark):
    docs = table(spark, ["some text", "текст", "12 !", None]).withColumn("lang", F.lit(None).cast("string"))
    assert {r["doc_id"] for r in language.drop_unidentified(docs).collect()} == {1, 2}


def test_toxic_words_are_found_in_long_texts():
    clean = [prose(80) for _ in range(300)]
    toxic = np.array([k % 3 == 0 for k in range(300)])
    texts = [t + " scumbag " + prose(20) if bad else t for t, bad in zip(clean, toxic, strict=True)]
    model = toxicity.ToxicityModel()
    model.fit(texts, toxic)
    low, high, empty = model.scores(pa.array([prose(500), prose(500) + " scumbag " + prose(300), None]))
    assert low < 0.3 < high and empty == 0


def test_languages_are_learned_from_whole_texts(spark):
    same = "0123 " * 240
    rows = [(k, same + " ".join(RNG.choices(w, k=300)), lang, "a") for lang, w in (("aa", ["kaja", "ala"]), ("zz", ["zoro", "ümü"])) for k in range(60)]
    model = language.train(spark.createDataFrame(rows, SCHEMA))
    found = language.identify(table(spark, ["ala kaja ala", "zoro ümü"]), model, ["doc_id"]).filter("doc_id > 0").orderBy("doc_id")
    assert [r["lang_pred"] for r in found.collect()] == ["aa", "zz"]


def test_long_and_altered_toxic_texts_are_learned_and_found(spark):
    rows = [(f"{prose(6000)} {'scumbag' if k % 3 == 0 else 'friend'} {prose(10)}", int(k % 3 == 0)) for k in range(60)]
    assert min(len(text) for text, _ in rows) > 30_000
    model = toxicity.train(spark.createDataFrame(rows, "text string, toxic int"))
    clean, plain, altered = model.scores(pa.array([prose(40), f"{prose(20)} scumbag {prose(20)}", f"{prose(20)} zcumbag {prose(20)}"]))
    assert clean < 0.3 < plain and clean < altered


def test_short_benchmark_texts_are_found_word_for_word(spark):
    benchmark = spark.createDataFrame([(1, "Rare words, here"), (2, "common"), (3, "four words are enough")], "item_id long, text string")
    texts = ["some rare words here and there", "a common word", "Common!", "four words were enough", "four words are enough", "rare words"]
    found = decontaminate.contaminated_passages(table(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 1), (3, 2), (5, 3)}


def test_token_files_lie_in_document_order(spark):
    path = new_table_path(spark, "tokens")
    token_files.write_token_files(table(spark, [prose(5) for _ in range(200)]), path, packing.tokenizer_text("word_bpe_49k.json"))
    names = sorted(n for n in os.listdir(f"{path}/blocks") if n.endswith(".parquet"))
    ids = [r["doc_id"] or 0 for n in names for r in spark.read.parquet(f"{path}/blocks/{n}").collect()]
    assert len(names) > 4 and ids == sorted(ids) and len(ids) == 201


def test_stages_accept_columns_named_like_their_own(spark):
    import corpus_pipeline

    names = ["lang_pred", "score", "text_read", "class_id", "node", "band", "size", "item_id", "words", "ids", "length", "removed_runs", "_n", "part"]
    folder = new_table_path(spark, "benchmark")
    spark.createDataFrame([(1, prose(20))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = odd(spark).withColumns({n: F.lit(7) for n in names})
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder)
        assert name == "training_sequences" or out.columns == docs.columns
        assert out.count() > 0 and stage(spark, docs.limit(0), folder).count() == 0


def test_text_left_in_any_script_stays(spark):
    import corpus_pipeline

    passage = "Восемь слов этого отрывка есть в обоих текстах сразу."
    texts = [f"{passage} Первый текст кончается так.", f"{passage} Второй текст длиннее и кончается совсем иначе.", passage]
    rows = corpus_pipeline.without_repeated_lines(spark, table(spark, texts), "").filter("doc_id > 1").collect()
    assert [r["text"] for r in rows] == ["Второй текст длиннее и кончается совсем иначе."]


def test_pipeline_gives_training_sequences(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = corpus_pipeline.run(spark, folder)
    assert rows.agg(F.max("length")).first()[0] <= 1024
